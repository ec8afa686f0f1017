import math
import random
import zlib
from collections import Counter
from types import SimpleNamespace

import pytest

from rosterlake.llm import queries
from rosterlake.llm.key_filter import KeyFilter
from rosterlake.llm.suffix_tree import END, SuffixTreeParams, SuffixTreeModel
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.session import temporary_settings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    random_text,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table, collect_tuples


def tokens(text):
    return (*spaced_words(ascii_lower(text)), END)


class ReferenceSuffixTree:
    """Pure Python reference implementation of the model, using dictionaries and recursion."""

    def __init__(self, texts, params):
        self.counts = Counter(
            text[start : start + length]
            for text in map(tokens, texts)
            for length in range(1, params.max_depth + 2)
            for start in range(len(text) - length + 1)
        )
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[token,] for token in self.vocabulary)
        self.depth, self.nodes = params.max_depth, {}
        for context in sorted(self.counts, key=len):
            context_count = self.counts[context]
            if len(context) <= self.depth and context_count >= params.min_count:
                self.try_context(context, context_count, params)

    def try_context(self, context, context_count, params):
        next_counts = {token: self.counts[*context, token] for token in self.vocabulary}
        parent_probs = {
            t: self.chance(context[1:], t)
            for t in next_counts
            if next_counts[t] >= params.min_count
        }
        explicit_probs = {
            token: (
                next_counts[token] - params.discount * (1 - len(parent_probs) * prob)
            )
            / context_count
            for token, prob in parent_probs.items()
        }
        self.nodes[context] = explicit_probs, (1 - sum(explicit_probs.values())) / (
            1 - sum(parent_probs.values())
        )
        probs = {
            token: self.chance(context, token) for token in [*self.vocabulary, "unseen"]
        }
        assert sum(probs.values()) == pytest.approx(1)
        divergence = sum(
            p * math.log(p / self.chance(context[1:], t)) for t, p in probs.items()
        )
        if divergence < max(
            params.min_divergence,
            len(explicit_probs) * math.log(context_count) / 2 / context_count,
        ):
            del self.nodes[context]

    def chance(self, context, token):
        if not context:
            return (self.counts[token,] + 0.5) / (
                self.total + 0.5 * (len(self.vocabulary) + 1)
            )
        explicit_probs, backoff = self.nodes.get(context, ({}, 1))
        return explicit_probs.get(token) or backoff * self.chance(context[1:], token)

    def describe(self, text):
        text = tokens(text)
        contexts = [text[max(n - self.depth, 0) : n] for n in range(len(text))]
        return (
            len(text),
            sum(self.counts[token,] > 0 for token in text),
            sum(
                any(context[n:] in self.nodes for n in range(len(context)))
                for context in contexts
            ),
            sum(math.log10(self.chance((), token)) for token in text),
            sum(
                math.log10(self.chance(context, token))
                for context, token in zip(contexts, text)
            ),
        )


def phrased(seed, phrases=30):
    """Mix random words with phrases whose last word depends on the previous one to three words."""
    rng = random.Random(seed)
    fixed_phrases = [
        "red pen ink",
        "blue pen cap",
        "one of the best",
        "top of the hill",
        "x" * 70,
    ]
    return " ".join(
        rng.choice([*fixed_phrases, random_text(rng.random(), 2, vocabulary=300)])
        for _ in range(phrases)
    )


@pytest.mark.parametrize("outgrown", [False, True])
def test_scores_match_reference(spark, monkeypatch, outgrown):
    if outgrown:
        empty_filter = KeyFilter.of(spark.range(0).toDF("key"))
        monkeypatch.setattr("rosterlake.llm.suffix_tree.CACHED_WEIGHTS", 10)
        saturated_filter = KeyFilter(~empty_filter.cells)
        monkeypatch.setattr(
            "rosterlake.llm.suffix_tree.KeyFilter",
            SimpleNamespace(of=lambda _: saturated_filter),
        )
    params = SuffixTreeParams()
    training = [*EDGE_CASE_TEXTS, *map(phrased, range(80))]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(phrased, range(70, 100)),
        "never seen",
        phrased(0, 30_000),
    ]
    reference = ReferenceSuffixTree(training, params)
    assert {("pen",), ("red", "pen"), ("top", "of", "the")} <= reference.nodes.keys()
    assert ("of", "the") not in reference.nodes

    with temporary_settings(spark, NO_BROADCASTS):
        model = SuffixTreeModel.fit(documents(spark, training), params)
        scores = model.score(documents(spark, texts))
        assert_same_rows(
            scores, [(n, *reference.describe(text)) for n, text in enumerate(texts)]
        )


def test_rare_context_is_not_pruned_in_large_corpus(spark):
    filler = spark.range(600).selectExpr("repeat('la ', 10000) AS text")
    phrases = ["hong kong", f"{'x' * 70} ray"]
    training = filler.union(
        documents(spark, phrases * SuffixTreeParams().min_count).select("text")
    )
    scores = SuffixTreeModel.fit(training).score(documents(spark, phrases)).collect()
    assert [row["n_in_context"] for row in scores] == [2, 2]
    assert all(row["score"] > row["base_score"] + 9 for row in scores)


def test_model_without_context_nodes_scores_duplicate_and_null_rows(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, None), (None, "b z")]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "key",
        "count",
        "document",
    )
    model = SuffixTreeModel.fit(docs.where("doc_id = 1"))
    reference = ReferenceSuffixTree(["a b", "a b", "c"], SuffixTreeParams())
    assert_same_rows(
        model.score(docs), [(n, *reference.describe(text)) for n, text in rows]
    )


def test_empty_tables(spark):
    model = SuffixTreeModel.fit(documents(spark, []))
    assert collect_tuples(model.score(documents(spark, ["a b"]))) == [
        (0, 3, 0, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, [])).isEmpty()


def test_report_baseline_matches_reference_and_model_beats_it_on_held_out_text(
    spark, sample
):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample, "documents")}
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 5 == 1}
    unigram_model = ReferenceSuffixTree(
        [texts[n] for n in texts.keys() - held_out], SuffixTreeParams(max_depth=0)
    )
    report = queries.language_model_scores(spark, sample).toArrow()
    baseline_stats = {n: unigram_model.describe(text) for n, text in texts.items()}
    assert_same_rows(
        collect_tuples(
            report,
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
        ),
        [
            (n, n in held_out, *row[:2], unigram_model.total, row[3])
            for n, row in baseline_stats.items()
        ],
    )
    totals = report.to_pandas().query("held_out").sum()
    assert totals["score"] > totals["base_score"] + 0.05 * totals["n_tokens"]
