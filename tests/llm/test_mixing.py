from collections import Counter

import pytest

from rosterlake.llm import mixing, queries
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.session import temporary_settings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    documents,
    spaced_words,
    uses_python,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def make_ten_word_documents(spark, counts_by_source):
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return create_local_dataframe(
        spark,
        [(n, "w " * 10, name) for n, name in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    docs = make_ten_word_documents(
        spark, {"tiny": 10, "small": 80, None: 600, "big": 300, "banned": 10}
    )
    weights = [
        ("tiny", 4),
        ("small", 1),
        ("small", 1),
        (None, 1),
        ("big", 3),
        ("banned", None),
    ]
    weights = create_local_dataframe(spark, [*weights, ("absent", 9)], WEIGHTS_SCHEMA)
    with temporary_settings(spark, NO_BROADCASTS):
        docs_with_sizes = mixing.measure(docs)
        docs_with_repeats = mixing.with_repeats(
            docs_with_sizes, mixing.plan_mix(docs_with_sizes, weights)
        )
        # "tiny" is allocated 4,000 of the 10,000 words but is capped at 300. "small" exceeds
        # its cap of 2,400 only after that excess is redistributed.
        assert_same_rows(
            docs_with_repeats.groupBy("source", "target", "repeats").count(),
            [
                ("tiny", 300.0, 3, 10),
                ("small", 2400.0, 3, 80),
                (None, 1825.0, 1, 182),
                (None, 1825.0, 0, 418),
                ("big", 5475.0, 2, 247),
                ("big", 5475.0, 1, 53),
                ("banned", 0.0, 0, 10),
            ],
        )
    assert not uses_python(docs_with_repeats)


def test_partial_epoch_sampling_depends_only_on_seed(spark):
    docs = make_ten_word_documents(spark, {"a": 100})
    weights = create_local_dataframe(spark, [("a", 1)], WEIGHTS_SCHEMA)

    def collect_mix(df, seed):
        return sorted(
            collect_tuples(
                mixing.mix(df, weights, budget=1.5, seed=seed), "doc_id", "epoch"
            )
        )

    baseline = collect_mix(docs, 0)
    assert Counter(epoch for _, epoch in baseline) == {1: 100, 2: 50}
    assert baseline == collect_mix(docs.repartition(3), 0) != collect_mix(docs, 1)


def test_handles_budget_exceeding_caps_and_edge_case_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c " * 200_000, "x"),
        (2, None, "blank"),
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        "size",
        "draw",
        "epoch",
        "row",
    )
    weights = create_local_dataframe(spark, [("x", 1), ("blank", 1)], WEIGHTS_SCHEMA)
    mixed = mixing.mix(docs, weights, budget=9, max_epochs=2)
    assert mixed.columns == ["doc_id", "text", "source", "size", "draw", "row", "epoch"]
    expected = [(doc_id, "extra", epoch) for doc_id in (1, 1, None) for epoch in (1, 2)]
    assert_same_rows(collect_tuples(mixed, "doc_id", "size", "epoch"), expected)
    assert mixing.mix(docs.limit(0), weights).isEmpty()


def test_size_equals_word_count(spark):
    sizes = collect_tuples(mixing.measure(documents(spark, EDGE_CASE_TEXTS)), "size")
    assert sizes == [(len(spaced_words(text)),) for text in EDGE_CASE_TEXTS]


def test_weights_cycle_by_code_point_with_null_last(spark):
    names = ["", "Z", "src10", "src2", "\uffff", "😀", None]
    docs = make_ten_word_documents(spark, dict.fromkeys(reversed(names), 2))
    weights = dict(collect_tuples(mixing.assign_cyclic_weights(docs, (1, 2, 3))))
    assert [weights[name] for name in names] == [1, 2, 3, 1, 2, 3, 1]


def test_source_totals_are_within_half_a_document_of_targets(spark, sample):
    report = queries.source_mix(spark, sample).toPandas()
    sources = report.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert sources["target"].sum() == pytest.approx(report["size"].sum())
    assert ((sources["taken"] - sources["target"]).abs() <= sources["size"] / 2).all()
    assert report["doc_id"].is_unique and (report["taken"] <= 3 * report["size"]).all()
