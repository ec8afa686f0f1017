"""Word tokenisation on Arrow buffers, without allocating a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.llm.arrays import sizes_to_offsets, slice_by_budget

# Lookup tables for the two tokenisation modes: 1 for each byte that can be part of a word.
NON_SPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_MASK = bytes(bytes([byte]).isalnum() or byte > 0x7F for byte in range(256))

# Tasks process text in chunks of this size to bound memory use and improve CPU cache locality.
CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order into a single array."""

    values: pa.LargeStringArray
    counts: np.ndarray
    """The word count of each text."""
    starts: np.ndarray
    """The byte offset of each word in ``content``."""
    content: bytes
    """The concatenated UTF-8 texts, each preceded by a newline."""
    text_starts: np.ndarray
    """The byte offset of each text in ``content``."""

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encoded(self) -> tuple[np.ndarray, pa.LargeStringArray]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        dict_array = self.values.dictionary_encode()
        return dict_array.indices.to_numpy(), dict_array.dictionary

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return np.diff(sizes_to_offsets(word_values)[sizes_to_offsets(self.counts)])

    def character_spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' start and end offsets within their texts, in code points."""
        continuations = np.flatnonzero(
            np.frombuffer(self.content, np.uint8) & 0xC0 == 0x80
        )
        text_indices = (
            np.searchsorted(self.text_starts, self.starts[indices], "right") - 1
        )
        start, base = (
            byte_offsets - np.searchsorted(continuations, byte_offsets)
            for byte_offsets in (self.starts[indices], self.text_starts[text_indices])
        )
        return (
            start - base,
            start - base + pc.utf8_length(self.values.take(indices)).to_numpy(),
        )


def split_words(texts: pa.Array, byte_mask: bytes, *, lower: bool = True) -> Words:
    """Split texts into maximal runs of bytes set in ``byte_mask``, lowercasing A-Z by default."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    content = b"\n".join([b"", *encoded, b""])
    if lower:
        content = content.lower()
    is_word_byte = np.frombuffer(content.translate(byte_mask), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, stops = boundaries[::2], boundaries[1::2]

    word_data = content.translate(
        None, bytes(byte for byte in range(256) if not byte_mask[byte])
    )
    values = pa.LargeStringArray.from_buffers(
        len(starts),
        pa.py_buffer(sizes_to_offsets(stops - starts)),
        pa.py_buffer(word_data),
    )
    offsets = sizes_to_offsets(byte_sizes(texts) + 1) + 1
    return Words(
        values, np.diff(np.searchsorted(starts, offsets)), starts, content, offsets[:-1]
    )


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 for out-of-vocabulary words."""
    return (
        pc.index_in(words, value_set=vocabulary.cast(words.type))
        .fill_null(-1)
        .to_numpy()
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return slice_by_budget(byte_sizes(texts), chunk_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, schema: str
) -> Column:
    """Apply ``func`` to a text column in chunks, as an Arrow UDF with return type ``schema``."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_chunks(texts)]
        )

    # Mark the UDF nondeterministic so the optimiser does not evaluate it again for a filter.
    return F.arrow_udf(apply_in_chunks, schema).asNondeterministic()(text)
