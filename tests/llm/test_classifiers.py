"""Tests for the quality and toxicity classifiers. All toxic examples are synthetic."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from rosterlake.llm import queries
from rosterlake.llm.compression import CompressionClassifier
from rosterlake.llm.crf import compute_chain_marginals
from rosterlake.llm.labelled import draw_sample
from rosterlake.llm.toxicity import ToxicityTagger
from rosterlake.operators.summaries import create_local_dataframe
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def evaluate_column(spark, column, texts):
    df = (
        with_conflicting_columns(documents(spark, texts), "score", "spans")
        .coalesce(1)
        .select(column)
    )
    return [row[0] for row in df.collect()]


def held_out_scores(report, data_dir):
    return (
        report.toPandas()
        .query("held_out")
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    )


def test_sample_is_bounded_and_ignores_ids_duplicates_and_invalid_labels(spark):
    texts = [random_text(n, 20) for n in range(60)] + [
        random_text(0, 20),
        None,
        "",
        random_text(0, 5000),
        "x",
        "y",
    ]
    labels = [n % 2 for n in range(60)] + [0, 1, 1, 1, None, 7]

    def sample_with_ids(ids):
        docs = create_local_dataframe(
            spark, [*zip(ids, texts), (None, "no id")], DOCUMENTS_SCHEMA
        )
        return draw_sample(
            docs,
            create_local_dataframe(
                spark, [*zip(ids, labels), (None, 1)] * 2, LABELS_SCHEMA
            ),
            1000,
        )

    sample = sample_with_ids(range(66))
    assert sample == sample_with_ids(range(900, 0, -1)[:66])
    for label, sampled_texts in enumerate(
        (sample.negatives.to_pylist(), sample.positives.to_pylist())
    ):
        assert 900 < len("".join(sampled_texts)) <= 1000
        assert len(set(sampled_texts)) == len(sampled_texts) and set(
            sampled_texts
        ) <= set(texts[label:60:2])


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 9.0])
def test_forward_backward_matches_brute_force_enumeration(coupling):
    emission_scores = np.random.default_rng(1).normal(-2, 4, 11)
    has_predecessor = np.array([0, 1, 1, 1, 1, 1, 1, 0, 0, 1, 1], bool)
    tags = np.array(list(product((0, 1), repeat=11)))
    pairs = tags[:, 1:] * tags[:, :-1] * has_predecessor[1:]
    weights = np.exp(tags @ emission_scores + coupling * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = compute_chain_marginals(
        emission_scores, coupling, has_predecessor
    )
    assert unary_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_tagger_learns_spans_and_context_from_token_labels(spark):
    rows = [
        (["you", "Grubby", "turnip", "go"], [0, 1, 1, 0]),
        (["grubby", "one"], [1, None]),
    ] * 30
    rows += [(["a", "turnip", "soup", None], [0, 0, 0, 0])] * 90 + [
        (None, None),
        (["a"], [1, 1]),
    ]
    rows += [(["grubby", "and", "grubby"], [1, 0, 1])] * 30
    sentences = create_local_dataframe(
        spark, rows, "tokens ARRAY<STRING>, tags ARRAY<INT>"
    )
    texts = ["Été 😀, you GRUBBY turnip! So grubby", "grubby", "turnip soup"]
    toxic_sentence, toxic_word, benign_phrase = evaluate_column(
        spark, ToxicityTagger.from_tokens(sentences).tag(), texts
    )
    assert [texts[0][span.start : span.stop] for span in toxic_sentence.spans] == [
        "GRUBBY turnip",
        "grubby",
    ]
    assert len(toxic_word.spans) == 1 and not benign_phrase.spans
    assert toxic_sentence.score > 0.99 and benign_phrase.score < 0.1


def test_tagger_learns_word_variants_from_document_labels_and_is_robust_to_length(
    spark,
):
    texts = [
        random_text(n, 80) + (f" zorblat{n} {random_text(n, 9)}" if n % 5 == 0 else "")
        for n in range(200)
    ]
    # Near-duplicates of one toxic text must not make its rare benign word a toxicity signal.
    texts += [f"{random_text(n, 3)} so very quaint a zorblatty day" for n in range(30)]
    labels = [(n, int(n % 5 == 0 or n >= 200)) for n in range(230)]
    tagger = ToxicityTagger.from_documents(
        documents(spark, texts), create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    long_text = random_text(1, 300_000)
    *clean, toxic = evaluate_column(
        spark,
        tagger.tag(),
        [*EDGE_CASE_TEXTS, "quaint", long_text, f"{long_text} Zorblats"],
    )
    assert clean[0].score == clean[1].score == 0
    assert all(prediction.score < 0.1 and not prediction.spans for prediction in clean)
    assert toxic.score > 0.9 and [span.start for span in toxic.spans] == [
        len(long_text) + 1
    ]


def test_compression_classifier_separates_junk_from_prose_at_any_length(spark):
    def make_junk(seed, num_words):
        return random_text(seed, num_words).upper().replace(" ", "!! ")

    texts = [
        make_junk(n, 200) if n % 4 == 0 else random_text(n, 200) for n in range(160)
    ]
    labels = create_local_dataframe(
        spark, [(n, int(n % 4 > 0)) for n in range(160)], LABELS_SCHEMA
    )
    quality_col = CompressionClassifier.fit(documents(spark, texts), labels).judge()
    unseen = [
        random_text(901, 100),
        random_text(902, 300_000),
        make_junk(903, 200),
        make_junk(904, 300_000),
        *EDGE_CASE_TEXTS,
    ]
    results = evaluate_column(spark, quality_col, unseen)
    assert [round(prediction.score) for prediction in results[:4]] == [1, 1, 0, 0]
    assert results[4] == results[5] and results[4].bytes_as_good == 0
    assert all(0 <= prediction.score <= 1 for prediction in results)


@pytest.mark.parametrize(
    "labels", [[], [(0, 0)], [(0, 1)], [(0, 0), (1, 1)], [(0, 0), (0, 1)]]
)
def test_handles_insufficient_labels_and_empty_tables(spark, labels):
    docs = documents(spark, ["some words", "?"])
    labels = create_local_dataframe(spark, labels, LABELS_SCHEMA)
    quality_col = CompressionClassifier.fit(docs, labels).judge()
    toxicity_col = ToxicityTagger.from_documents(docs, labels).tag()
    assert all(
        0 <= prediction.score <= 1
        for prediction in evaluate_column(spark, quality_col, EDGE_CASE_TEXTS)
    )
    assert all(
        prediction.score < 0.01
        for prediction in evaluate_column(spark, toxicity_col, EDGE_CASE_TEXTS)
    )
    assert (
        evaluate_column(spark, quality_col, [])
        == evaluate_column(spark, toxicity_col, [])
        == []
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_and_calibration(spark, large_sample, query, label):
    scores = held_out_scores(query(spark, large_sample), large_sample)
    is_correct = scores["predicted"] == scores[label]
    assert (
        is_correct.mean() > 0.97
        and is_correct.groupby(scores[label]).mean().min() > 0.85
    )
    assert ((scores["score"] - scores[label]) ** 2).mean() < 0.025


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample, tmp_path, query
):
    before = query(spark, sample).toPandas().set_index("doc_id").sort_index()
    labels = pd.read_parquet(f"{sample}/labels.parquet")
    labels.loc[
        before["held_out"][labels["doc_id"]].to_numpy(), ["quality", "toxic"]
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{sample}/documents.parquet").assign(
        lang="xx", source="other"
    )
    docs.to_parquet(tmp_path / "documents.parquet")
    after = query(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    pd.testing.assert_frame_equal(before, after)
