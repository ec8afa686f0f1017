"""URL allowlists and blocklists, matched by hashed host suffixes and path prefixes.

Each URL is expanded into the few suffix/prefix pairs that a rule could match. An equi-join on the
first four bytes of their SHA-256 digests finds candidate rules, and the full digests confirm them.
This avoids a cross join, so the cost per URL does not grow with the number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.joins import join_salted
from rosterlake.sources.workspace import store

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_KEY = ["host", "path"]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, *, prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each page's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased,
    and the path from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule takes precedence, with ties going
    to block rules and then the longer host. If no rule matches, ``rule`` is null and the verdict
    is ``default``. A null rule path matches every path. Rules with no host or verdict are ignored.

    ``prefix_bytes`` (1 to 7) trades join key width against hash collisions.
    """
    parsed_pages = pages.drop("rule", "verdict").withColumns(
        {"host": _lower_ascii(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    rules = store(
        rules.filter("host <> '' AND verdict IS NOT NULL")
        .select(
            _lower_ascii("host").alias("host"),
            F.expr("ifnull(path, '') AS path"),
            "verdict",
        )
        .distinct()
    )
    hashed_rules = _with_url_hash(rules, "host", "path", prefix_bytes).selectExpr(
        "hash_prefix",
        "digest AS rule_digest",
        f"""struct(
            length(host || path), verdict = '{BLOCK}', length(host), host || path AS rule, verdict
        ) AS precedence""",
    )
    candidates = _expand_match_candidates(
        parsed_pages.select(*_URL_KEY).distinct(), rules
    )
    candidates = _with_url_hash(candidates, "suffix", "prefix", prefix_bytes)
    # least() keeps Spark from adding the full digest to the join key.
    digest_matches = "least(true, digest = rule_digest)"
    verdicts = (
        join_salted(candidates, hashed_rules, ["hash_prefix"], "inner", digest_matches)
        .groupBy(*_URL_KEY)
        .agg(F.max("precedence").alias("winner"))
        .select(*_URL_KEY, "winner.rule", "winner.verdict")
    )
    salt_columns = [name for name in ("page_id", "url") if name in pages.columns]
    joined = join_salted(
        parsed_pages, store(verdicts), _URL_KEY, "left", spread_by=salt_columns
    )
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _lower_ascii(host: Column | str) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _expand_match_candidates(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each URL into one host ``suffix`` and path ``prefix`` per applicable rule shape.

    A shape is a (host label count, path length) pair, so the longest rule bounds their number.
    """
    shapes = (
        rules.selectExpr(r"size(split(host, '\\.'))", "length(path)")
        .distinct()
        .collect()
    )
    shapes_sql = ", ".join(
        f"struct({labels}, {length})" for labels, length in shapes or [(1, 0)]
    )
    return (
        urls.selectExpr("*", f"inline(array({shapes_sql})) AS (labels, path_length)")
        .filter(r"labels <= size(split(host, '\\.')) AND path_length <= length(path)")
        .selectExpr(
            *_URL_KEY,
            "substring_index(host, '.', -labels) AS suffix",
            "left(path, path_length) AS prefix",
        )
    )


def _with_url_hash(
    df: DataFrame, host_col: str, path_col: str, prefix_bytes: int
) -> DataFrame:
    """Add the ``digest`` of a host and path, and its first bytes as the integer ``hash_prefix``."""
    digest = F.expr(f"unhex(sha2({host_col} || '?' || {path_col}, 256))")
    prefix = F.expr(f"bigint(conv(hex(substr(digest, 1, {prefix_bytes:d})), 16, 10))")
    return df.withColumn("digest", digest).withColumn("hash_prefix", prefix)
