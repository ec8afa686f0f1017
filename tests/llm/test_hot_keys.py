"""Inputs supported by broadcast joins must also be supported when hot keys are split."""

import pytest

from rosterlake.llm.quality_rules import apply_quality_rules
from rosterlake.llm.simhash import drop_near_duplicates
from rosterlake.llm.url_filter import BLOCK, apply_url_rules
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.session import temporary_settings
from tests.llm.support import NO_BROADCASTS
from tests.support import collect_tuples

NUM_ROWS = 2000


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with temporary_settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture
def copies_with_metadata(spark):
    return spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "7L AS doc_id",
        "array_join(sequence(1, 60), ' ') AS text",
        "'web' AS source",
        "map('crawl', id) AS meta",
        "array(CAST(id AS VARIANT)) AS notes",
    )


def test_quality_rules_preserve_map_and_variant_columns(copies_with_metadata):
    valid_docs = apply_quality_rules(copies_with_metadata, host="source").filter("kept")
    assert sorted(collect_tuples(valid_docs.selectExpr("meta.crawl"))) == [
        (row,) for row in range(NUM_ROWS)
    ]


def test_deduplication_preserves_map_and_variant_columns(copies_with_metadata):
    deduplicated = drop_near_duplicates(copies_with_metadata)
    assert (
        deduplicated.columns == copies_with_metadata.columns
        and deduplicated.count() == 1
    )


def test_url_rules_do_not_require_page_id(spark):
    urls = spark.range(NUM_ROWS).selectExpr(
        "concat('https://example.org/a?', id) AS url"
    )
    rules = create_local_dataframe(
        spark, [("org", "/a", BLOCK)], "host STRING, path STRING, verdict STRING"
    )
    assert collect_tuples(apply_url_rules(urls, rules).groupBy("verdict").count()) == [
        (BLOCK, NUM_ROWS)
    ]
