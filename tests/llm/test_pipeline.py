"""Tests for the five pipeline stages on a corpus seeded with known cases.

All texts, including the toxic example, are synthetic.
"""

import pytest

import corpus_pipeline
from rosterlake.errors import IncompleteTableError
from rosterlake.llm.__main__ import main as write_report
from rosterlake.llm.corpus import DOCUMENT_COLUMNS
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.sources.workspace import save, store
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
QUESTION = random_text(9001, 25)
TOXIC_DOC_IDS = set(range(0, 100, 5))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [
        f"{random_text(n, 70)} {'zorblat' * (n in TOXIC_DOC_IDS)} {random_text(n + 500, 9)}"
        for n in range(100)
    ]
    texts += [
        "too short",
        "spam " * 80,
        texts[1].upper(),
        f"{random_text(800, 70)} {QUESTION.title()}.",
    ]
    texts += [f"Accept our cookies\n{random_text(n, 60)}" for n in range(104, 124)]
    docs = [(n, text, "en", "ab"[n % 2], len(text)) for n, text in enumerate(texts)]
    labels = [(n, 1, int(n in TOXIC_DOC_IDS)) for n in range(80)]
    path = str(tmp_path_factory.mktemp("corpus"))
    save(create_local_dataframe(spark, docs, SCHEMA), "documents", path)
    save(
        create_local_dataframe(spark, labels, "doc_id BIGINT, quality INT, toxic INT"),
        "labels",
        path,
    )
    save(
        create_local_dataframe(spark, [(1, QUESTION)], "item_id BIGINT, text STRING"),
        "benchmark",
        path,
    )
    return path


def test_each_stage_removes_only_expected_documents(spark, folder, tmp_path):
    mix = corpus_pipeline.run(spark, folder, str(tmp_path)).toPandas()
    remaining_ids = set(range(124))
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [TOXIC_DOC_IDS, {100, 101}, {102}, {103}]
    ):
        stage_output = spark.read.parquet(f"{tmp_path}/{name}.parquet").toPandas()
        remaining_ids -= removed_ids
        assert tuple(stage_output.columns) == DOCUMENT_COLUMNS
        assert sorted(stage_output["doc_id"]) == sorted(remaining_ids)

    assert (
        set(mix["doc_id"]) <= remaining_ids
        and not mix["text"].str.contains("cookies").any()
    )
    assert (mix["n_chars"] == mix["text"].str.len()).all()
    word_counts = mix["text"].str.split().str.len().groupby(mix["source"]).sum()
    assert word_counts["b"] / word_counts["a"] == pytest.approx(2, rel=0.05)


def test_pipeline_resumes_only_after_completed_stage(spark, folder, tmp_path, capsys):
    with pytest.raises(IncompleteTableError, match="near_duplicates"):
        corpus_pipeline.run(spark, folder, str(tmp_path), start_at="decontamination")

    upstream_output = create_local_dataframe(
        spark, [(1, "a short text", "en", "a"), (2, QUESTION, "en", "a")], SCHEMA
    )
    for name, _ in corpus_pipeline.STAGES[:3]:
        save(upstream_output, name, str(tmp_path))
    corpus_pipeline.main(
        [folder, str(tmp_path), "--start-at", "decontamination"], spark
    )
    stdout_lines = capsys.readouterr().out.splitlines()
    assert [int(line.split()[1]) for line in stdout_lines] == [2, 2, 2, 1, 1]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/mixing.parquet"), "doc_id"
    ) == [(1,)]


def test_cli_writes_report(spark, folder, tmp_path):
    write_report(["benchmark_contamination", folder, f"{tmp_path}/report"], spark)
    contaminated = spark.read.parquet(f"{tmp_path}/report").where("contaminated")
    assert collect_tuples(contaminated, "doc_id") == [(103,)]


def test_all_stages_handle_nulls_duplicates_long_texts_and_extra_columns(spark, folder):
    valid_row = (None, random_text(1, 60), None, None, None)
    long_row = (1, random_text(2, 200_000), "en", None, 7)
    rows = [
        valid_row,
        valid_row,
        long_row,
        (1, None, None, "a", None),
        (2, "", "en", "a", 0),
        (None,) * 5,
    ]
    expected_by_stage = [
        rows,
        rows[:3],
        [valid_row, long_row],
        [valid_row, long_row],
        [(*valid_row, 1), (*long_row, 1)],
    ]
    docs = create_local_dataframe(spark, rows, SCHEMA)
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = store(
            stage(
                spark,
                with_conflicting_columns(docs, "score", "kept", "identity", "epoch"),
                folder,
            )
        )
        assert_same_rows(docs, expected)


def test_downstream_stages_handle_null_and_empty_texts(spark, folder):
    docs = create_local_dataframe(spark, [(1, None), (2, ""), (None, None)], SCHEMA)
    counts = [
        stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES[2:]
    ]
    assert counts == [1, 3, 0]


def test_handles_empty_corpus(spark, folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        save(
            spark.read.parquet(f"{folder}/{table}.parquet").limit(0),
            table,
            str(tmp_path),
        )
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.isEmpty() and mix.columns == [*DOCUMENT_COLUMNS, "epoch"]
