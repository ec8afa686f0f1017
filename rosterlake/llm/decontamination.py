"""Detect benchmark contamination in a corpus using a persisted positional inverted index.

The index is partitioned by document, as in search engines: each row is a segment holding the
posting lists for a few megabytes of text. Indexing and searching therefore never shuffle postings,
and even the most frequent term's posting list is bounded by the segment size. Build the index
once and reuse it for each new benchmark.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.llm.batches import limit_arrow_batch_size, store_in_batches
from rosterlake.llm.exclusion import anti_join_exclusions
from rosterlake.llm.postings import Phrases, Segment, build_inverted_index
from rosterlake.llm.words import iter_text_chunks
from rosterlake.operators.keyed import union_all, unique_column_name
from rosterlake.sources.workspace import resolve_output_folder, store

WINDOW_WORDS = 10

_DOCUMENT_KEY = ["segment", "place"]

# Each row is megabytes in size, so Parquet must check the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class PhraseIndex:
    """Positional inverted index over a corpus.

    A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters, with A-Z
    lowercased. Each input row is a separate document, identified by ``segment`` and ``place``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open the index that ``build`` wrote at ``path``."""
        self.segments = spark.read.parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, *, segment_bytes: int = 2 << 20
    ) -> Self:
        """Index ``doc_id`` and ``text`` at a new ``path``, by default in the shared folder."""
        path = resolve_output_folder(docs.sparkSession, path)
        schema = (
            f"doc_ids ARRAY<{_get_sql_type(docs, 'doc_id')}>, lengths ARRAY<BIGINT>, "
            "terms ARRAY<STRING>, frequencies ARRAY<INT>, gaps BINARY"
        )
        invert_fn = partial(_invert_batches, segment_bytes=segment_bytes)
        segments = docs.select("doc_id", "text").mapInArrow(invert_fn, schema)
        segments_with_id = segments.withColumn(
            "segment", F.monotonically_increasing_id()
        )
        with limit_arrow_batch_size(docs.sparkSession):
            segments_with_id.write.options(**_PARQUET_OPTIONS).parquet(path)
        return cls(docs.sparkSession, path)

    def search(
        self,
        items: DataFrame,
        window: int = WINDOW_WORDS,
        slop: int = 0,
        *,
        block_bytes: int = 2 << 20,
    ) -> DataFrame:
        """Find passages that match ``window`` consecutive words of an item's ``text``.

        A non-empty item with fewer words is treated as a single window. ``slop`` allows up to that
        many extra words within a match, as long as word order is preserved. Overlapping matches
        for an item are merged into one passage: a row with the document's ``segment``, ``place``
        and ``doc_id``, the ``item_id``, the word range ``[start, stop)`` and the ``windows`` count.

        Items are sent to tasks in blocks of about ``block_bytes``, with one index scan per block.
        """
        items = items.select("item_id", "text").distinct()
        total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        n_blocks = math.ceil(total_bytes / block_bytes)
        schema = (
            f"segment BIGINT, place INT, doc_id {_get_sql_type(self.documents(), 'doc_id')}, "
            f"item_id {_get_sql_type(items, 'item_id')}, start BIGINT, stop BIGINT, windows BIGINT"
        )

        def search_block(block_id: int) -> DataFrame:
            block = items.filter(
                F.pmod(F.xxhash64("*"), F.lit(n_blocks)) == block_id
            ).toArrow()
            item_ids, texts = (column.combine_chunks() for column in block.columns)
            search_fn = partial(
                _search_batches, item_ids, Phrases.of(texts, window), slop
            )
            return store_in_batches(self.segments.mapInArrow(search_fn, schema))

        return union_all(map(search_block, range(n_blocks)))

    def documents(self) -> DataFrame:
        """Return each document's ``segment``, ``place``, ``doc_id`` and ``n_words``."""
        entries = F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias(
            "place", "entry"
        )
        return self.segments.select("segment", entries).selectExpr(
            *_DOCUMENT_KEY, "entry.doc_ids AS doc_id", "entry.lengths AS n_words"
        )

    def contamination(self, passages: DataFrame) -> DataFrame:
        """Summarize ``search`` results per document, alongside its ``doc_id`` and ``n_words``.

        ``n_hit`` counts the words covered by any passage, ``item_ids`` holds the sorted, distinct,
        non-null ids of the matched items, and ``contaminated`` is true if any word matched.
        """
        doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "stop")
        prev_max_stop = F.max("stop").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_words = F.greatest(
            F.col("stop") - F.greatest("start", prev_max_stop), F.lit(0)
        )
        hits = (
            passages.withColumn("new_words", new_words)
            .groupBy(*_DOCUMENT_KEY)
            .agg(
                F.sum("new_words").alias("n_hit"),
                F.collect_set("item_id").alias("item_ids"),
            )
        )
        return (
            self.documents()
            .join(hits, _DOCUMENT_KEY, "left")
            .selectExpr(
                "doc_id",
                "n_words",
                "coalesce(n_hit, 0) AS n_hit",
                "coalesce(sort_array(item_ids), array()) AS item_ids",
                "n_hit IS NOT NULL AS contaminated",
            )
        )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows whose ``text`` matches a window of any benchmark item, preserving all columns."""
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("digest"))
    index = PhraseIndex.build(docs.select(doc_key.alias("doc_id"), "text"))
    key = unique_column_name("identity", docs)
    exclusions = store(
        index.search(items, window, slop).select(F.col("doc_id").alias(key)).distinct()
    )
    return anti_join_exclusions(docs.withColumn(key, doc_key), exclusions, key).drop(
        key
    )


def _get_sql_type(df: DataFrame, column: str) -> str:
    return df.select(column).dtypes[0][1]


def _invert_batches(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    def to_single_row(value: pa.Array | bytes) -> pa.Array:
        if isinstance(value, bytes):
            return pa.array([value], pa.binary())
        return pa.ListArray.from_arrays([0, len(value)], value)

    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], segment_bytes):
            fields = {
                "doc_ids": batch["doc_id"][chunk],
                **build_inverted_index(batch["text"][chunk]),
            }
            yield pa.record_batch(
                {name: to_single_row(value) for name, value in fields.items()}
            )


def _search_batches(
    item_ids: pa.Array, phrases: Phrases, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            arrays = (row[name].values for name in ("lengths", "terms", "frequencies"))
            segment = Segment(*arrays, row["gaps"].as_py())
            matches = segment.search(phrases, slop)
            doc_indices = segment.document_at(matches.starts)
            yield pa.record_batch(
                {
                    "segment": pa.repeat(row["segment"], len(doc_indices)),
                    "place": pa.array(doc_indices, pa.int32()),
                    "doc_id": row["doc_ids"].values.take(doc_indices),
                    "item_id": item_ids.take(matches.items),
                    "start": matches.starts - segment.document_starts[doc_indices],
                    "stop": matches.stops - segment.document_starts[doc_indices],
                    "windows": matches.windows,
                }
            )
