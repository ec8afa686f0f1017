"""Toxic span detection with a word-level conditional random field (CRF).

The model is fitted on a bounded sample. Tagging is one pass over the texts, without a shuffle.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.arrays import build_list_array, factorize_rows, build_struct_array
from rosterlake.llm.crf import ChainCrf, extract_feature
from rosterlake.llm.labelled import draw_sample
from rosterlake.llm.model_files import load_arrays, save_arrays
from rosterlake.llm.words import ALPHANUMERIC_MASK, Words, map_texts, split_words

# A span is a run of consecutive words whose toxicity probabilities all exceed this threshold.
SPAN_THRESHOLD = 0.5

# Marginals below this are not accumulated, or long clean documents would score as toxic.
NOISE_FLOOR = 0.1

# A cue is a word or word prefix that is over _CUE_RATIO times as frequent in toxic text.
_CUE_TEMPLATES = ((0, None), (0, 7), (0, 6), (0, 5), (0, 4))
_CUE_RATIO = 8
_MAX_OCCURRENCES_PER_DOCUMENT = 3

_PREDICTION_SCHEMA = "score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT, probability: DOUBLE>>"


@dataclass(frozen=True)
class ToxicityTagger:
    """Scores documents for toxicity and locates their toxic spans."""

    crf: ChainCrf

    @classmethod
    def from_tokens(cls, sentences: DataFrame, *, max_sentences: int = 50_000) -> Self:
        """Train on at most ``max_sentences`` rows of ``tokens`` and their aligned 0/1 ``tags``.

        Rows whose arrays are null or differ in length are ignored. Null tags are treated as 0.
        """
        valid_df = sentences.select("tokens", "tags").filter(
            "array_size(tokens) = array_size(tags)"
        )
        sample = (
            valid_df.orderBy(F.xxhash64("tokens", "tags"))
            .limit(max_sentences)
            .toArrow()
        )
        tokens, tags = (column.combine_chunks() for column in sample.columns)
        words = pc.ascii_lower(tokens.flatten().fill_null(""))
        is_toxic = tags.flatten().fill_null(0).to_numpy() == 1
        return cls(ChainCrf.fit(words, tokens.value_lengths().to_numpy(), is_toxic))

    @classmethod
    def from_documents(
        cls, docs: DataFrame, labels: DataFrame, *, sample_bytes: int = 2 << 20
    ) -> Self:
        """Train on at most ``sample_bytes`` each of toxic (``label`` 1) and clean (0) documents.

        Word labels come from weak supervision: a word in a toxic document is labelled toxic if it
        matches a cue that distinguishes toxic documents. With no cues, every score is near zero.
        """
        sample = draw_sample(docs, labels, sample_bytes)
        words = split_words(
            pa.concat_arrays([sample.negatives, sample.positives]), ALPHANUMERIC_MASK
        )
        is_toxic = np.arange(len(words.counts)) >= len(sample.negatives)
        tags = _label_words(words, is_toxic)
        sample_weights = np.take(sample.weights, is_toxic)
        return cls(ChainCrf.fit(words.values, words.counts, tags, sample_weights))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a tagger written by ``save``."""
        weights, grades, *features = load_arrays(spark, path).values()
        return cls(ChainCrf(tuple(features), weights.to_numpy(), grades.to_numpy()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tagger to a new ``path``."""
        features = {
            f"features_{i}": vocabulary
            for i, vocabulary in enumerate(self.crf.features)
        }
        save_arrays(
            spark, path, weights=self.crf.weights, grades=self.crf.grades, **features
        )

    def tag(self, text: Column | str = "text") -> Column:
        """Return a struct column with the document's ``score`` and its toxic ``spans``.

        The score is the probability that at least one word is toxic: the noisy-OR of marginals at
        or above ``NOISE_FLOOR``, bounded below by the largest marginal. Spans are ``[start, stop)``
        in code points. A text with no words has a score of 0 and no spans.
        """
        return map_texts(partial(_tag_texts, self.crf), text, _PREDICTION_SCHEMA)


def _tag_texts(crf: ChainCrf, texts: pa.Array) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC_MASK)
    marginals = crf.marginals(words.values, words.counts)
    doc_ids = words.owners()

    max_prob = np.zeros(len(texts))
    clean_prob = np.ones(len(texts))
    np.maximum.at(max_prob, doc_ids, marginals)
    above_floor = marginals >= NOISE_FLOOR
    np.multiply.at(clean_prob, doc_ids[above_floor], 1 - marginals[above_floor])
    return build_struct_array(
        score=np.maximum(max_prob, 1 - clean_prob),
        spans=_extract_spans(words, marginals),
    )


def _extract_spans(words: Words, marginals: np.ndarray) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals > SPAN_THRESHOLD)
    doc_ids = words.owners()[toxic_indices]
    is_start = np.diff(toxic_indices + doc_ids, prepend=-2) > 1
    starts, stops = words.character_spans(toxic_indices)
    max_probs = np.maximum.reduceat(marginals[toxic_indices], np.flatnonzero(is_start))
    spans = build_struct_array(
        start=starts[is_start], stop=stops[np.roll(is_start, -1)], probability=max_probs
    )
    return build_list_array(spans, doc_ids[is_start], len(words.counts))


def _label_words(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Infer word-level toxicity labels from document-level labels."""
    word_ids, vocabulary = words.encoded()
    doc_ids = words.owners()
    cue_features = [
        pc.utf8_replace_slice(
            extract_feature(vocabulary, template), 0, 0, f"{template_id} "
        )
        for template_id, template in enumerate(_CUE_TEMPLATES)
    ]
    cue_ids = pa.concat_arrays(cue_features).dictionary_encode().indices.to_numpy()
    cue_ids = cue_ids.reshape(len(cue_features), len(vocabulary))

    # Deduplicate occurrences by label and trigram context. Otherwise every rare word in a heavily
    # duplicated toxic text would look like a cue.
    contexts = factorize_rows(
        is_toxic[doc_ids], np.roll(word_ids, 1), word_ids, np.roll(word_ids, -1)
    )
    first_idx = np.unique(contexts, return_index=True)[1]
    pairs, counts = np.unique_counts(
        doc_ids[first_idx] << 32 | cue_ids[:, word_ids[first_idx]]
    )
    counts = np.minimum(counts, _MAX_OCCURRENCES_PER_DOCUMENT)
    doc_sizes = np.bincount(doc_ids[first_idx], minlength=len(is_toxic))
    selected_cues = _choose_cues(
        pairs >> 32, pairs & 0xFFFFFFFF, counts, is_toxic, doc_sizes
    )
    return np.isin(cue_ids, selected_cues).any(axis=0)[word_ids] & is_toxic[doc_ids]


def _choose_cues(
    doc_ids: np.ndarray,
    cue_ids: np.ndarray,
    counts: np.ndarray,
    is_toxic: np.ndarray,
    doc_sizes: np.ndarray,
) -> list[int]:
    """Greedily select cues that cover the toxic documents, given counts per (document, cue).

    Each round accepts all highly significant cues, or else the best one if its adjusted p-value
    bound is below 1. Covered documents are then excluded so that rarer cues can be detected.
    """

    def count_cues(doc_mask: np.ndarray) -> np.ndarray:
        return np.bincount(cue_ids, counts * doc_mask[doc_ids]).astype(np.int64)

    clean_size = doc_sizes[~is_toxic].sum()
    toxic_size = doc_sizes[is_toxic].sum()
    clean_freq = count_cues(~is_toxic)
    toxic_freq = count_cues(is_toxic)
    eligible = toxic_freq * clean_size > _CUE_RATIO * clean_freq * toxic_size
    eligible &= np.bincount(cue_ids, is_toxic[doc_ids]) > 1
    n_at_least_as_frequent = np.cumsum(np.bincount(clean_freq + toxic_freq)[::-1])[::-1]

    selected_cues, uncovered = [], is_toxic.copy()
    while len(
        candidates := np.flatnonzero(
            eligible & ((toxic_freq := count_cues(uncovered)) > 1)
        )
    ):
        base_rate = doc_sizes[uncovered].sum() / (
            doc_sizes[uncovered].sum() + clean_size
        )
        hits = toxic_freq[candidates]
        misses = clean_freq[candidates]
        adjusted_p = n_at_least_as_frequent[hits + misses] * _chernoff_bound(
            hits, misses, base_rate
        )
        if adjusted_p.min() >= 1:
            break
        accepted = candidates[adjusted_p <= max(adjusted_p.min(), 0.01)]
        selected_cues += accepted.tolist()
        uncovered[doc_ids[np.isin(cue_ids, accepted)]] = False
    return selected_cues


def _chernoff_bound(
    hits: np.ndarray, misses: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the Chernoff bound on P(X >= hits) for X ~ Binomial(hits + misses, base_rate)."""
    rate = np.clip(hits / (hits + misses), base_rate, 1 - 1e-12)
    return np.exp(
        hits * np.log(base_rate / rate) + misses * np.log((1 - base_rate) / (1 - rate))
    )
