"""Quality rules for repetition within a document and boilerplate lines across a host's documents.

A single pass reduces each text to a compact profile with one hash per line. The rules aggregate
and join these profiles, so the full text is only needed again to remove boilerplate lines.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.arrays import factorize_rows, build_struct_array
from rosterlake.llm.batches import store_in_batches
from rosterlake.llm.words import NON_SPACE_MASK, Words, map_texts, split_words
from rosterlake.operators.joins import join_null_safe, join_salted
from rosterlake.operators.keyed import unique_column_name
from rosterlake.sources.workspace import store

SYMBOLS = b"#*$%&|<>"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Normalize lines for comparison: lowercase A-Z, map digits to 0, drop ASCII punctuation/whitespace.
_NORMALISATION_TABLE = bytes(range(256)).lower().replace(b"0123456789", b"0" * 10)
_IGNORED_BYTES = (string.punctuation + string.whitespace).encode()

_LINE_TYPE = pa.struct(
    [("number", pa.int32()), ("line_hash", pa.int64()), ("words", pa.int32())]
)
_PROFILE_SCHEMA = (
    f"{' BIGINT, '.join(STATISTIC_COLUMNS)} BIGINT, "
    "lines ARRAY<STRUCT<number: INT, line_hash: BIGINT, words: INT>>"
)
_DOCUMENT_KEY = ["host", "digest"]
_HOST_LINE_KEY = ["host", "line_hash"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for ``apply_quality_rules``.

    Attributes:
        min_words: Minimum word count for a document to pass.
        max_repeat_percent: Maximum percentage of a document's words in repeated trigrams.
        max_line_documents: A line that appears in more than this many documents of one host is
            boilerplate, regardless of the host's total document count.
        max_removed_percent: Maximum percentage of words removed as boilerplate in a kept document.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, host: str, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Evaluate the quality rules on each ``text`` and remove boilerplate lines per ``host``.

    Returns the input columns plus:

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of ``SYMBOLS``),
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
      in a repeated trigram). All are 0 for null or empty text.
    * ``base_failed``: whether the text is too short or too repetitive.
    * ``removed_lines`` (zero-based), ``removed_words`` and ``clean_text`` (null for null text).
      Lines containing only ASCII punctuation and whitespace are never removed.
    * ``kept``: whether the text passes the base rules and is within ``max_removed_percent``.

    Exact duplicates on a host count as one document, so their content is not removed as boilerplate
    before deduplication selects a copy. Null hosts are treated as a single host.
    """
    profiles = store_in_batches(
        docs.select(
            F.col(host).alias("host"),
            F.unhex(F.md5("text")).alias("digest"),
            map_texts(_profile_texts, "text", _PROFILE_SCHEMA).alias("profile"),
        ).select(*_DOCUMENT_KEY, "profile.*")
    )
    rule_results = store(_evaluate_rules(profiles.distinct(), thresholds))

    join_keys = {name: unique_column_name(name, docs) for name in _DOCUMENT_KEY}
    keyed_docs = docs.withColumns(
        {join_keys["host"]: F.col(host), join_keys["digest"]: F.unhex(F.md5("text"))}
    )
    annotated_docs = join_salted(
        keyed_docs.drop(
            *(name for name in rule_results.columns if name not in join_keys)
        ),
        rule_results.withColumnsRenamed(join_keys),
        list(join_keys.values()),
        "inner",
        skewed_like=profiles.withColumnsRenamed(join_keys),
    )
    filtered_text_sql = r"""array_join(
        transform(array(split(text, '\n')), lines -> transform(
            array_except(sequence(0, size(lines) - 1), removed_lines), number -> lines[number]
        ))[0], '\n')"""
    clean_text = F.expr(f"if(removed_words = 0, text, {filtered_text_sql})")
    return annotated_docs.drop(*join_keys.values()).withColumn("clean_text", clean_text)


def _evaluate_rules(profiles: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    profiles = store(profiles)
    lines = profiles.select(*_DOCUMENT_KEY, F.inline("lines"))
    removals = (
        join_salted(
            lines,
            _find_boilerplate_lines(profiles, thresholds),
            _HOST_LINE_KEY,
            "left_semi",
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list("number")).alias("numbers"),
            F.sum("words").alias("words"),
        )
    )
    exceeds_repeat_limit = (
        f"100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    )
    exceeds_removal_limit = (
        f"100 * removed_words > {thresholds.max_removed_percent} * n_words"
    )
    return (
        join_null_safe(profiles, removals, _DOCUMENT_KEY, "left")
        .selectExpr(
            *_DOCUMENT_KEY,
            *STATISTIC_COLUMNS,
            f"n_words < {thresholds.min_words} OR {exceeds_repeat_limit} AS base_failed",
            "coalesce(numbers, array()) AS removed_lines",
            "coalesce(words, 0) AS removed_words",
        )
        .withColumn("kept", F.expr(f"NOT (base_failed OR {exceeds_removal_limit})"))
    )


def _find_boilerplate_lines(
    profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the line hashes whose per-host document frequency exceeds ``max_line_documents``."""
    frequent_lines = (
        profiles.select(
            "host", F.explode(F.array_distinct("lines.line_hash")).alias("line_hash")
        )
        .groupBy(*_HOST_LINE_KEY)
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") > thresholds.max_line_documents)
    )
    return store(frequent_lines.select(*_HOST_LINE_KEY))


def _profile_texts(texts: pa.Array) -> pa.Array:
    words = split_words(texts, NON_SPACE_MASK, lower=False)
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lines_per_text = [content.split(b"\n") for content in contents]
    non_blank_lines = [
        [line for line in lines if line.strip()] for lines in lines_per_text
    ]
    return build_struct_array(
        n_words=words.counts,
        word_chars=words.sum_per_text(pc.utf8_length(words.values).to_numpy()),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in contents]
        ),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in non_blank_lines]
        ),
        n_repeat_words=words.sum_per_text(_in_repeated_window(words)),
        lines=pa.array(map(_hash_lines, lines_per_text), pa.list_(_LINE_TYPE)),
    )


def _hash_lines(lines: list[bytes]) -> list[tuple[int, int, int]]:
    return [
        (
            line_number,
            xxhash.xxh3_64_intdigest(normalised) - (1 << 63),
            len(line.split()),
        )
        for line_number, line in enumerate(lines)
        if (normalised := line.translate(_NORMALISATION_TABLE, _IGNORED_BYTES))
    ]


def _in_repeated_window(words: Words) -> np.ndarray:
    ids, text_idx = words.encoded()[0], words.owners()
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    trigram_ids = factorize_rows(
        text_idx[starts], ids[starts], ids[starts + 1], ids[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    in_repeated_trigram = np.zeros(len(ids), bool)
    in_repeated_trigram[repeated_starts[:, None] + np.arange(3)] = True
    return in_repeated_trigram
