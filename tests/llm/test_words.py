import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm.arrays import expand_ranges, slice_by_budget
from rosterlake.llm.words import ALPHANUMERIC_MASK, NON_SPACE_MASK, split_words
from tests.llm.support import alphanumeric_words, ascii_lower, spaced_words

TEXTS = st.lists(st.none() | st.text("aZ9 \n\t\x00_.éÉ😀\u00a0"), max_size=6)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(TEXTS)
def test_split_words_matches_regex_tokenizers(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    for mask, tokenize in (
        (NON_SPACE_MASK, spaced_words),
        (ALPHANUMERIC_MASK, alphanumeric_words),
    ):
        words = split_words(sliced, mask)
        expected = [tokenize(ascii_lower(text)) for text in texts]
        assert words.values.to_pylist() == sum(expected, [])
        assert words.counts.tolist() == list(map(len, expected))


@hypothesis_settings
@given(TEXTS)
def test_character_spans_locate_words_in_source_text(texts):
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC_MASK, lower=False)
    spans = words.character_spans(np.arange(len(words.values)))
    substrings = [
        texts[text_index][start:stop]
        for text_index, start, stop in zip(words.owners(), *spans)
    ]
    assert substrings == words.values.to_pylist()


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9))), st.integers(1, 12))
def test_ranges_are_fully_expanded_for_any_batch_size(ranges, batch_size):
    starts, stops = np.array(ranges, np.int64).reshape(-1, 2).T
    pairs = [
        pair
        for batch in expand_ranges(starts, stops, batch_size)
        for pair in zip(*batch)
    ]
    assert pairs == [(i, n) for i, bounds in enumerate(ranges) for n in range(*bounds)]


def test_oversized_item_gets_its_own_slice():
    slices = slice_by_budget(np.array([2, 2, 9, 1, 3]), 4)
    assert [(part.start, part.stop) for part in slices] == [(0, 2), (2, 3), (3, 5)]
