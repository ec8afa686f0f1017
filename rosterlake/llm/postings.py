"""Positional inverted index segments and phrase matching over their posting lists.

Word positions run consecutively across a segment's documents. Each posting is packed as
``term << 32 | position``, so all posting lists share one sorted array that supports binary search.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from rosterlake.llm.arrays import expand_ranges, sizes_to_offsets
from rosterlake.llm.words import ALPHANUMERIC_MASK, lookup_word_indices, split_words

_POSITION_MASK = 0xFFFFFFFF
_POSITION_SENTINEL = 1 << 31


class Phrases(NamedTuple):
    """Sliding windows over the ``words`` of benchmark items, encoded as indices into ``terms``."""

    terms: pa.Array
    words: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window_size: int) -> Self:
        """Build all windows of ``window_size`` words. A shorter non-empty text is one window."""
        words = split_words(texts, ALPHANUMERIC_MASK)
        term_ids, terms = words.encoded()
        items = words.owners()
        lengths = np.minimum(words.counts, window_size)[items]
        in_bounds = (
            np.arange(len(term_ids)) + lengths
            <= sizes_to_offsets(words.counts)[items + 1]
        )
        return cls(
            terms,
            term_ids,
            items[in_bounds],
            np.flatnonzero(in_bounds),
            lengths[in_bounds],
        )


class Passages(NamedTuple):
    """Segment spans ``[start, stop)`` that match an item, with counts of matching ``windows``."""

    items: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    windows: np.ndarray

    def merged(self) -> Self:
        """Return the passages with each item's overlapping spans merged."""
        order = np.lexsort((self.starts, self.items))
        items, starts, stops, windows = (column[order] for column in self)
        max_stops = np.maximum.accumulate(items << 32 | stops)
        run_starts = np.flatnonzero(
            items << 32 | starts >= np.concatenate([[0], max_stops])[:-1]
        )
        stops = np.maximum.reduceat(stops, run_starts)
        windows = np.add.reduceat(windows, run_starts)
        return Passages(items[run_starts], starts[run_starts], stops, windows)


def build_inverted_index(texts: pa.Array) -> dict[str, pa.Array | bytes]:
    """Index ``texts`` and return the serialized fields used to construct a ``Segment``.

    Positions are delta-encoded and split into byte planes to improve compression.
    """
    words = split_words(texts, ALPHANUMERIC_MASK)
    term_ids, terms = words.encoded()
    postings = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
    gaps = np.diff(postings & _POSITION_MASK, prepend=0).astype("<i4")
    return {
        "lengths": pa.array(words.counts, pa.int64()),
        "terms": terms.cast(pa.string()),
        "frequencies": pa.array(np.bincount(term_ids), pa.int32()),
        "gaps": gaps.view(np.uint8).reshape(-1, 4).T.tobytes(),
    }


class Segment:
    """Searchable posting lists for a batch of documents."""

    def __init__(
        self, lengths: pa.Array, terms: pa.Array, frequencies: pa.Array, gaps: bytes
    ) -> None:
        self.document_starts = sizes_to_offsets(lengths.to_numpy())
        self._terms = terms
        self._frequencies = frequencies.to_numpy()
        self._list_starts = sizes_to_offsets(self._frequencies)
        byte_planes = np.frombuffer(gaps, np.uint8).reshape(4, len(gaps) // 4)
        positions = np.cumsum(byte_planes.T.flatten().view("<i4"))
        term_ids = np.repeat(np.arange(len(terms)), self._frequencies)
        self._postings = np.append(term_ids << 32 | positions, len(terms) + 1 << 32)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each position."""
        return np.searchsorted(self.document_starts, positions, "right") - 1

    def search(self, phrases: Phrases, slop: int) -> Passages:
        """Find in-order phrase matches, allowing up to ``slop`` intervening words per match."""
        empty = Passages(*[np.zeros(0, np.int64)] * 4)
        matches = [empty, *(batch.merged() for batch in self._matches(phrases, slop))]
        return Passages(*map(np.concatenate, zip(*matches))).merged()

    def _matches(self, phrases: Phrases, slop: int) -> Iterator[Passages]:
        term_ids = lookup_word_indices(self._terms, phrases.terms).astype(np.int64)[
            phrases.words
        ]
        oov_cumsum = sizes_to_offsets(term_ids < 0)
        has_all_terms = (
            oov_cumsum[phrases.starts + phrases.lengths] == oov_cumsum[phrases.starts]
        )
        if not has_all_terms.any():
            return
        items = phrases.items[has_all_terms]
        lengths = phrases.lengths[has_all_terms]
        # One row per phrase. Pad short phrases by repeating their last word.
        offsets = np.minimum(np.arange(lengths.max()), lengths[:, None] - 1)
        terms = term_ids[phrases.starts[has_all_terms, None] + offsets]

        for phrase_ids, starts in self._intersect(terms, offsets, slop):
            # Greedily match each word at its earliest position after the previous word.
            first_term_matches = self._next(terms[phrase_ids, 0], starts) == starts
            stops = starts + 1
            for word_idx in range(1, terms.shape[1]):
                next_stops = self._next(terms[phrase_ids, word_idx], stops) + 1
                stops = np.where(word_idx < lengths[phrase_ids], next_stops, stops)
            is_match = first_term_matches & (
                stops - starts <= lengths[phrase_ids] + slop
            )
            is_match &= self.document_at(starts) == self.document_at(stops - 1)
            counts = np.ones(is_match.sum(), np.int64)
            yield Passages(
                items[phrase_ids[is_match]], starts[is_match], stops[is_match], counts
            )

    def _intersect(
        self, terms: np.ndarray, offsets: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate phrase indices and start positions.

        Every term must occur at most ``slop`` words after its expected position. Candidate starts
        are the rarest term's positions minus its offset in the phrase. The other posting lists
        filter them in ascending frequency order, so common terms are rarely probed.
        """
        freq_order = np.argsort(self._frequencies[terms], axis=1)
        terms, offsets = (
            np.take_along_axis(rows, freq_order, 1) for rows in (terms, offsets)
        )
        rarest_terms = terms[:, 0]
        for phrase_ids, posting_idx in expand_ranges(
            self._list_starts[rarest_terms], self._list_starts[rarest_terms + 1]
        ):
            max_starts = (self._postings[posting_idx] & _POSITION_MASK) - offsets[
                phrase_ids, 0
            ]
            starts = max_starts[:, None] - np.arange(slop + 1)
            candidates = (phrase_ids[:, None] << 32 | starts)[starts >= 0]
            for rank in range(1, terms.shape[1]):
                phrase_ids = candidates >> 32
                expected = (candidates & _POSITION_MASK) + offsets[phrase_ids, rank]
                candidates = candidates[
                    self._next(terms[phrase_ids, rank], expected) <= expected + slop
                ]
            candidates = np.unique(candidates)
            yield candidates >> 32, candidates & _POSITION_MASK

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position >= the given one, or ``_POSITION_SENTINEL`` if none."""
        term_prefixes = terms << 32
        next_postings = self._postings[
            np.searchsorted(self._postings, term_prefixes | positions)
        ]
        return np.minimum(next_postings - term_prefixes, _POSITION_SENTINEL)
