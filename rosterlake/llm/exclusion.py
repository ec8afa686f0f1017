"""Drop documents on an exclusion list while shuffling as little text as possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.joins import is_broadcastable, join_null_safe
from rosterlake.sources.workspace import store

# The prefilter bitmap uses one 64-bit word per two excluded keys, up to this many words.
_MAX_SIEVE_WORDS = 1 << 20


def anti_join_exclusions(docs: DataFrame, exclusions: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is not in the materialized ``exclusions`` table (null-safe).

    If the exclusions are too large to broadcast, a plain join would shuffle all text. Instead, a
    bitmap of the excluded keys' hashes lets definite non-matches skip the shuffle, and only the
    remaining rows are joined. The result is exact even if the bitmap is saturated.
    """
    exclusions = exclusions.select(key)
    if (
        is_broadcastable(exclusions)
        or (n_keys := exclusions.count()) > 64 * _MAX_SIEVE_WORDS
    ):
        return join_null_safe(docs, exclusions, [key], "left_anti")
    is_candidate = _build_key_prefilter(
        exclusions, key, min(n_keys // 2 + 1, _MAX_SIEVE_WORDS)
    )
    false_positives = join_null_safe(
        docs.filter(is_candidate), exclusions, [key], "left_anti"
    )
    return docs.filter(~is_candidate).union(false_positives)


def _build_key_prefilter(exclusions: DataFrame, key: str, n_words: int) -> Column:
    """Build a predicate on ``key`` that matches every excluded value, with few false positives."""
    bit_pos = f"pmod(xxhash64({key}), {64 * n_words})"
    bits = exclusions.selectExpr(
        f"{bit_pos} DIV 64 AS word", f"shiftleft(1L, int({bit_pos} % 64)) AS bits"
    )
    zeros = exclusions.sparkSession.range(n_words).selectExpr("id", "0L")
    words = bits.union(zeros).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap = store(
        words.selectExpr("sort_array(collect_list(struct(word, bits))).bits AS words")
    )
    return (
        F.getbit(
            bitmap.scalar()[F.expr(f"int({bit_pos} DIV 64)")],
            F.expr(f"int({bit_pos} % 64)"),
        )
        == 1
    )
