import numpy as np
import pyarrow as pa

from rosterlake.llm import lookups
from rosterlake.llm.key_filter import KeyFilter
from rosterlake.llm.suffix_tree import SuffixTreeParams, SuffixTreeModel
from tests.llm.support import documents
from tests.support import assert_same_rows
from tests.volume.support import measure_shuffle_records


def test_lookup_sums_handle_hot_duplicate_and_missing_keys(spark, monkeypatch):
    monkeypatch.setattr(lookups, "KEYS_PER_BUCKET", 50)
    values = {key: key / 4 for key in range(-20, 20)}
    keys_by_doc = {
        n * 40_000 + (n % 3 << 33): [-7] * 9 + [n - 25, 99] for n in range(60)
    }
    docs = spark.createDataFrame(
        [*keys_by_doc.items(), (1, []), (2, [99])],
        "document BIGINT, lookups ARRAY<BIGINT>",
    ).coalesce(2)
    lookup_table = spark.createDataFrame(
        pa.table({"key": list(values), "value": list(values.values())})
    )
    assert lookups._plan_hot_bucket_splits(docs, 128) == {121: 10}
    assert_same_rows(
        lookups.sum_lookups_by_document(docs, lookup_table),
        [
            (n, sum(values.get(key, 0) for key in keys))
            for n, keys in keys_by_doc.items()
        ],
    )


def test_bucketed_lookup_avoids_shuffling_one_row_per_document(spark):
    num_documents, results = 70_000, []
    docs = spark.range(num_documents, numPartitions=2).selectExpr(
        "id AS document", "sequence(id % 7, id % 7 + 19) AS lookups"
    )
    lookup_table = spark.range(30).selectExpr("id AS key", "1 AS one", "id / 2 AS half")
    shuffle_records = measure_shuffle_records(
        spark,
        lambda: results.append(lookups.sum_lookups_by_document(docs, lookup_table)),
    )
    assert shuffle_records < num_documents / 100
    assert results[0].count() == num_documents
    assert (
        results[0].filter("one = 20 AND half = 95 + document % 7 * 10").count()
        == num_documents
    )


def test_scoring_does_not_explode_ngrams(spark, monkeypatch):
    monkeypatch.setattr("rosterlake.llm.suffix_tree.CACHED_WEIGHTS", 0)
    docs = documents(spark, ["a b a"])
    scores = SuffixTreeModel.fit(docs, SuffixTreeParams(max_depth=0)).score(docs)
    assert "Generate" not in scores._jdf.queryExecution().executedPlan().toString()
    assert scores.first()["n_known"] == 4


def test_key_filter_scales_with_key_count(spark, monkeypatch):
    monkeypatch.setattr("rosterlake.llm.key_filter._LEAST_CELLS", 256)
    keys = spark.range(50_000).selectExpr("xxhash64(id) AS key")
    key_filter = KeyFilter.of(keys)
    assert key_filter.may_hold(keys.toArrow()["key"].to_numpy()).all()
    assert (
        key_filter.may_hold(
            np.random.default_rng(0).integers(1 << 62, size=10_000)
        ).mean()
        < 0.06
    )
