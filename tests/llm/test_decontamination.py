import pytest

from rosterlake.llm import queries
from rosterlake.llm.decontamination import PhraseIndex, drop_contaminated
from rosterlake.operators.summaries import create_local_dataframe
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    run_reference_sql,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_contamination(text, items, window, slop):
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in enumerate(map(alphanumeric_words, items)):
        width = min(window, len(item))
        for phrase in (
            item[n : n + width] for n in range(len(item) - width + 1) if item
        ):
            for start in (n for n, word in enumerate(words) if word == phrase[0]):
                remaining_words = list(phrase)
                for position in range(start, min(start + width + slop, len(words))):
                    if words[position] == remaining_words[0] and not (
                        remaining_words := remaining_words[1:]
                    ):
                        matched_positions.update(range(start, position + 1))
                        matched_item_ids.add(item_id)
                        break
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize(("window", "slop"), [(10, 0), (4, 0), (5, 2)])
def test_search_matches_brute_force_across_segments_and_blocks(spark, window, slop):
    items = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, 3 + n, vocabulary=4) for n in range(12)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n + 5, n % 40, vocabulary=4) for n in range(150)),
    ]
    index = PhraseIndex.build(documents(spark, texts), segment_bytes=200)
    benchmark = create_local_dataframe(spark, enumerate(items), ITEMS_SCHEMA)
    report = index.contamination(index.search(benchmark, window, slop, block_bytes=200))
    expected = [
        (n, *brute_force_contamination(text, items, window, slop))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(report, expected)


def test_reopened_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = [
        "So: the QUICK, brown fox jumps!",
        "the quick old brown fox",
        "the quick",
        "brown fox",
    ]
    PhraseIndex.build(documents(spark, texts).coalesce(1), str(tmp_path / "index"))
    index = PhraseIndex(spark, str(tmp_path / "index"))
    items = create_local_dataframe(
        spark, [("q1", "the quick brown fox jumps")], "item_id STRING, text STRING"
    )

    def search_passages(slop):
        matches = index.search(items, window=4, slop=slop)
        return sorted(
            collect_tuples(matches, "doc_id", "item_id", "start", "stop", "windows")
        )

    assert search_passages(slop=0) == [(0, "q1", 1, 6, 2)]
    assert search_passages(slop=1) == [(0, "q1", 1, 6, 2), (1, "q1", 0, 5, 1)]


def test_finds_matches_at_end_of_long_text_and_in_repeated_words(spark):
    item = random_text(1, 12)
    index = PhraseIndex.build(
        documents(spark, [f"{random_text(2, 600_000)} {item}", "la " * 100_000])
    )
    passages = index.search(
        create_local_dataframe(spark, enumerate([item, "la " * 14]), ITEMS_SCHEMA)
    )
    assert sorted(collect_tuples(passages, "doc_id", "start", "stop")) == [
        (0, 600_000, 600_012),
        (1, 0, 100_000),
    ]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    rows = [
        (1, "a leak"),
        (1, "a leak"),
        (1, "fine"),
        (None, "leak"),
        (None, None),
        (None, None),
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        "identity",
        "segment",
        "n_hit",
    )
    items = create_local_dataframe(
        spark, [(None, "Leak"), (None, "Leak"), (3, None)], ITEMS_SCHEMA
    )
    index = PhraseIndex.build(docs)
    report = index.contamination(index.search(items))
    assert_same_rows(
        collect_tuples(report, "doc_id", "n_hit", "item_ids"),
        [
            (1, 1, []),
            (1, 1, []),
            (1, 0, []),
            (None, 1, []),
            (None, 0, []),
            (None, 0, []),
        ],
    )
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        collect_tuples(clean_docs, "doc_id", "text"),
        [(1, "fine"), (None, None), (None, None)],
    )


def test_handles_empty_tables(spark):
    no_items = create_local_dataframe(spark, [], ITEMS_SCHEMA)
    item = create_local_dataframe(spark, [(1, "a")], ITEMS_SCHEMA)
    assert drop_contaminated(documents(spark, ["a"]), no_items).count() == 1
    index = PhraseIndex.build(documents(spark, []))
    assert index.contamination(index.search(item)).isEmpty()


def test_report_matches_reference_sql(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    expected = run_reference_sql(data_dir, "benchmark_contamination")
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)
