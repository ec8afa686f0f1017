"""Tests for URL filtering rules. All URLs are synthetic."""

import random

from rosterlake.llm import queries
from rosterlake.llm.url_filter import apply_url_rules
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.session import temporary_settings
from tests.llm.support import NO_BROADCASTS, run_reference_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

PAGES_SCHEMA = "page_id BIGINT, url STRING"
RULES_SCHEMA = "host STRING, path STRING, verdict STRING"


def test_host_and_path_matching_and_rule_precedence(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/en/19?x#y",
            "www.example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "ask"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "ask"),
        ("x://com/de/a\nb://org/", "com", "/de/a\nb://org/", "com/de/", "block"),
        (
            "http://É..com/fr/" + "é" * 50_000,
            "É..com",
            "/fr/" + "é" * 50_000,
            "com/fr/",
            "allow",
        ),
        ("http://tie.net/a", "tie.net", "/a", "tie.net/a", "block"),
        ("http://any.net", "any.net", "", "any.net", "block"),
        ("file:///es/", "", "/es/", None, "ask"),
        ("example.org/es/", "", "", None, "ask"),
        ("", "", "", None, "ask"),
        (None, "", "", None, "ask"),
    ] * 2
    rules = [
        *queries.URL_RULES * 2,
        ("tie.net", "/a", "allow"),
        ("TIE.net", "/a", "block"),
    ]
    rules += [("any.net", None, "block"), (None, "/", "block"), ("org", "/EN", None)]
    pages = create_local_dataframe(
        spark, [(None, url) for url, *_ in cases], PAGES_SCHEMA
    )
    pages = with_conflicting_columns(
        pages, "host", "rule", "verdict", "digest", "_right_host"
    )
    result = apply_url_rules(
        pages, create_local_dataframe(spark, rules, RULES_SCHEMA), default="ask"
    )
    assert_same_rows(
        collect_tuples(result, "url", "host", "path", "rule", "verdict"), cases
    )


def test_matches_brute_force_with_hash_prefix_collisions_and_skewed_urls(spark):
    rng = random.Random(3)

    def random_host_and_path(max_labels, max_path_chars):
        path = "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))
        return ".".join(rng.choices("abcd", k=rng.randint(2, max_labels))), path

    rules = [
        (*random_host_and_path(3, 4), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    url_parts = [random_host_and_path(5, 6) for _ in range(1200)] + [rules[0][:2]] * 600

    def evaluate_rules(host, path):
        matching_rules = [
            (len(h + p), v, len(h), h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matching_rules)[1::2] if matching_rules else ("allow", None)

    pages = create_local_dataframe(
        spark,
        [(n, f"ftp://{h}{p}") for n, (h, p) in enumerate(url_parts)],
        PAGES_SCHEMA,
    )
    with temporary_settings(spark, NO_BROADCASTS):
        result = apply_url_rules(
            pages, create_local_dataframe(spark, rules, RULES_SCHEMA), prefix_bytes=1
        )
        assert_same_rows(
            collect_tuples(result, "page_id", "verdict", "rule"),
            [(n, *evaluate_rules(*pair)) for n, pair in enumerate(url_parts)],
        )


def test_empty_tables(spark):
    page = create_local_dataframe(spark, [(1, "a://b/c")], PAGES_SCHEMA)
    empty_rules = create_local_dataframe(spark, [], RULES_SCHEMA)
    assert collect_tuples(apply_url_rules(page, empty_rules)) == [
        (1, "a://b/c", "b", "/c", None, "allow")
    ]
    assert apply_url_rules(
        page.limit(0), create_local_dataframe(spark, queries.URL_RULES, RULES_SCHEMA)
    ).isEmpty()


def test_report_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.url_verdicts(spark, sample), run_reference_sql(sample, "url_verdicts")
    )
