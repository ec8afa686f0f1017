"""A binary linear-chain conditional random field (CRF), vectorised over many word sequences.

The score of a tag sequence is the sum of its tagged words' emission scores, plus a transition
weight for each adjacent pair of tagged words. A word's emission score is a bias plus the weights
of its features.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterlake.llm.arrays import sizes_to_offsets
from rosterlake.llm.words import lookup_word_indices

# Slice bounds for each word feature: the full word, its prefixes and its suffix.
FEATURE_TEMPLATES = ((0, None), (0, 4), (0, 5), (0, 6), (0, 7), (-5, None))

# Features are graded benign, ambiguous or certain by the fraction of occurrences that are tagged.
_GRADE_THRESHOLDS = (0.4, 0.98)
_AMBIGUOUS_GRADE = 1

# An ambiguous word is a weaker signal in isolation, so two extra features indicate zero or one
# other candidate word (graded ambiguous or higher) within this many words on either side.
_CONTEXT_WINDOW_WORDS = 250

# Weight vector offsets: transition weight, bias, two isolation features, then word features.
_COUPLING = 0
_BIAS = 1
_LONELY = 2
_FIRST_FEATURE = 4


@dataclass(frozen=True)
class ChainCrf:
    """A fitted CRF: a vocabulary of ``features`` per template, with their weights and grades."""

    features: tuple[pa.Array, ...]
    weights: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls,
        words: pa.Array,
        lengths: np.ndarray,
        tags: np.ndarray,
        sample_weight: np.ndarray | float = 1.0,
        *,
        penalty: float = 0.1,
        steps: int = 40,
    ) -> Self:
        """Maximise the log-likelihood of the boolean ``tags`` with an L2 ``penalty``.

        ``sample_weight`` applies per sequence. Only features seen on a tagged word get a weight.
        Uses resilient backpropagation (Rprop): each weight has its own step size, which grows
        while the sign of its gradient stays the same.
        """
        tagged_words = words.filter(tags)
        features = tuple(
            pc.unique(extract_feature(tagged_words, template))
            for template in FEATURE_TEMPLATES
        )
        weights = np.zeros(_FIRST_FEATURE + sum(map(len, features)))
        weights[_BIAS] = np.log((len(tagged_words) + 0.1) / (len(words) + 100))

        positions, feature_ids = _lookup_word_features(features, words)
        counts, tagged_counts = (
            np.bincount(feature_ids, w, len(weights)) for w in (None, tags[positions])
        )
        grades = np.digitize(tagged_counts / np.maximum(counts, 1), _GRADE_THRESHOLDS)
        positions, feature_ids = _add_isolation_features(
            positions, feature_ids, grades, lengths
        )

        has_previous = _has_previous_word(lengths)
        tagged_pairs = tags[1:] & tags[:-1] & has_previous[1:]
        sample_weight = np.repeat(np.broadcast_to(sample_weight, len(lengths)), lengths)
        step_sizes = np.full(len(weights), 0.2)
        prev_signs = np.zeros(len(weights))
        for _ in range(steps if len(tagged_words) else 0):
            emissions = weights[_BIAS] + np.bincount(
                positions, weights[feature_ids], len(words)
            )
            word_probs, pair_probs = compute_chain_marginals(
                emissions, weights[_COUPLING], has_previous
            )
            errors = sample_weight * (tags - word_probs)
            gradient = (
                np.bincount(feature_ids, errors[positions], len(weights))
                - penalty * weights
            )
            gradient[_BIAS] += errors.sum()
            gradient[_COUPLING] += np.sum(
                sample_weight[1:] * (tagged_pairs - pair_probs)
            )

            sign_products = np.sign(gradient) * prev_signs
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_products > 0, sign_products < 0], [1.2, 0.5], 1),
                1,
            )
            prev_signs = np.where(sign_products < 0, 0, np.sign(gradient))
            weights += step_sizes * prev_signs
        return cls(features, weights, grades)

    def marginals(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each word is tagged, given its full sequence."""
        positions, feature_ids = _add_isolation_features(
            *_lookup_word_features(self.features, words), self.grades, lengths
        )
        emissions = self.weights[_BIAS] + np.bincount(
            positions, self.weights[feature_ids], len(words)
        )
        return compute_chain_marginals(
            emissions, self.weights[_COUPLING], _has_previous_word(lengths)
        )[0]


def extract_feature(words: pa.Array, template: tuple[int, int | None]) -> pa.Array:
    """Return the substring of each word selected by the feature template."""
    return words if template == (0, None) else pc.utf8_slice_codeunits(words, *template)


def compute_chain_marginals(
    emissions: np.ndarray, transition_weight: float, has_previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute tag marginals for each word and adjacent pair with the forward-backward algorithm.

    ``has_previous`` is false for the first word of a sequence, keeping sequences independent.
    """
    unary = np.exp(np.clip(emissions, -60, 60))
    pairwise = np.where(has_previous, np.exp(transition_weight), 1.0)
    forward = _scan_odds(unary, unary * pairwise, np.ones(len(unary)))
    backward = _scan_odds(
        unary[::-1], (unary * np.roll(pairwise, -1))[::-1], np.ones(len(unary))
    )[::-1]
    odds = forward * backward / unary
    joint = forward[:-1] * pairwise[1:] * backward[1:]
    return odds / (1 + odds), has_previous[1:] * joint / (
        1 + forward[:-1] + backward[1:] + joint
    )


def _scan_odds(p: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Evaluate ``odds = (p + q * odds) / (1 + r * odds)`` as a prefix scan starting from zero.

    Two steps compose into one of the same form. Combining adjacent steps halves the chain, so a
    text of n words takes O(log n) array operations and no per-word loop.
    """
    if len(p) <= 1:
        return p
    even = slice(0, len(p) // 2 * 2, 2)
    odd = slice(1, None, 2)
    scale = 1 + r[odd] * p[even]
    odds = p.copy()
    odds[odd] = _scan_odds(
        (p[odd] + q[odd] * p[even]) / scale,
        (p[odd] * r[even] + q[odd] * q[even]) / scale,
        (r[even] + r[odd] * q[even]) / scale,
    )
    prev_odds = odds[1:-1:2]
    odds[2::2] = (p[2::2] + q[2::2] * prev_odds) / (1 + r[2::2] * prev_odds)
    return odds


def _has_previous_word(lengths: np.ndarray) -> np.ndarray:
    has_previous = np.ones(lengths.sum() + 1, bool)
    has_previous[sizes_to_offsets(lengths)] = False
    return has_previous[:-1]


def _lookup_word_features(
    features: tuple[pa.Array, ...], words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word positions and their feature IDs (weight vector indices)."""
    encoded = words.dictionary_encode()
    positions = []
    feature_ids = []
    feature_offset = _FIRST_FEATURE
    for template, vocab in zip(FEATURE_TEMPLATES, features):
        vocab_indices = lookup_word_indices(
            vocab, extract_feature(encoded.dictionary, template)
        )[encoded.indices.to_numpy()]
        positions.append(np.flatnonzero(vocab_indices >= 0))
        feature_ids.append(feature_offset + vocab_indices[positions[-1]])
        feature_offset += len(vocab)
    return np.concatenate(positions), np.concatenate(feature_ids)


def _add_isolation_features(
    positions: np.ndarray,
    feature_ids: np.ndarray,
    grades: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Append a feature for each isolated ambiguous word to the ``_lookup_word_features`` output."""
    candidates = np.unique(positions[grades[feature_ids] >= _AMBIGUOUS_GRADE])
    offsets = sizes_to_offsets(lengths)
    end_indices = np.searchsorted(offsets, candidates, "right")
    starts = np.maximum(candidates - _CONTEXT_WINDOW_WORDS, offsets[end_indices - 1])
    stops = np.minimum(candidates + _CONTEXT_WINDOW_WORDS + 1, offsets[end_indices])
    isolation_ids = (
        _LONELY
        + np.searchsorted(candidates, stops)
        - np.searchsorted(candidates, starts)
        - 1
    )
    is_isolated = (isolation_ids < _FIRST_FEATURE) & np.isin(
        candidates, positions[grades[feature_ids] == _AMBIGUOUS_GRADE]
    )
    return np.append(positions, candidates[is_isolated]), np.append(
        feature_ids, isolation_ids[is_isolated]
    )
