"""Look up each document's 64-bit hash keys in a large table and sum the matching values.

This is a join and aggregation optimized for keys that far outnumber the documents. Keys are
shuffled as one packed list per bucket rather than one row each, and only one shard occupies shuffle
storage at a time. Partial sums are packed the same way until they are merged across all buckets.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rosterlake.llm.arrays import sizes_to_offsets, build_struct_array
from rosterlake.llm.batches import (
    enable_shuffle_cleanup,
    limit_arrow_batch_size,
    store_in_batches,
)
from rosterlake.operators.keyed import union_all

# Approximate number of keys a task holds in memory. Buckets with at least twice as many are salted.
KEYS_PER_BUCKET = 1 << 18

_NUM_SHARDS = 4

# A document's keys are packed into one binary field per shard, so shards can be read independently.
_SHARD_FIELDS = [f"share_{shard}" for shard in range(_NUM_SHARDS)]
PACKED_LOOKUPS_TYPE = (
    f"STRUCT<{', '.join(f'{field}: BINARY' for field in _SHARD_FIELDS)}>"
)

# A request encodes each key's document id as a 16-bit offset from the base id ``first``.
_REQUEST_SCHEMA = (
    "bucket BIGINT, piece BIGINT, first BIGINT, keys BINARY, distances BINARY"
)
_DOCUMENTS_PER_RUN = 1 << 16

# A row of partial sums lists each document once. ``sums`` holds doubles in column-major order.
_PARTIAL_SUMS_SCHEMA = "first BIGINT, distances BINARY, sums BINARY"


def pack_lookups(
    keys: np.ndarray, doc_indices: np.ndarray, n_documents: int
) -> pa.StructArray:
    """Group unordered keys by document index into one ``PACKED_LOOKUPS_TYPE`` struct each."""
    slots = keys % _NUM_SHARDS * n_documents + doc_indices
    n_slots = _NUM_SHARDS * n_documents
    order = np.argsort(slots.astype(np.min_scalar_type(n_slots)), kind="stable")
    lists = _pack_lists(
        keys[order], sizes_to_offsets(np.bincount(slots, minlength=n_slots))
    )
    shards = (
        lists.slice(shard * n_documents, n_documents) for shard in range(_NUM_SHARDS)
    )
    return build_struct_array(**dict(zip(_SHARD_FIELDS, shards)))


def sum_lookups_by_document(documents: DataFrame, table: DataFrame) -> DataFrame:
    """Sum each value column of ``table`` over the keys in ``lookups``, per ``document``.

    ``table`` has one row per ``key``. Repeated keys count once per occurrence, and documents with
    no matching key are omitted. Both inputs are scanned several times and should be materialized.
    ``lookups`` is either an array of keys or ``PACKED_LOOKUPS_TYPE``, which is faster to read.
    """
    spark, documents = documents.sparkSession, _ensure_packed_lookups(
        documents.select("document", "lookups")
    )
    value_columns = [name for name in table.columns if name != "key"]
    schema = ", ".join(
        ["document BIGINT", *(f"{name} DOUBLE" for name in value_columns)]
    )
    sums = [F.sum(name).alias(name) for name in value_columns]
    n_rows = table.count()
    n_bytes_sql = " + ".join(
        f"octet_length(lookups.{field})" for field in _SHARD_FIELDS
    )
    n_keys = n_rows and documents.selectExpr(f"sum({n_bytes_sql}) div 8").first()[0]
    if not n_keys:
        return spark.createDataFrame([], schema).limit(0)

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = _NUM_SHARDS * max(
        n_partitions, (n_keys + n_rows) // KEYS_PER_BUCKET // _NUM_SHARDS
    )
    hot_buckets = _plan_hot_bucket_splits(documents, n_buckets)
    table = table.withColumn("bucket", F.pmod("key", F.lit(n_buckets)))
    table = table.withColumn("piece", F.expr(_explode_salts_sql(hot_buckets)))

    def join_shard(shard: int) -> DataFrame:
        keys = documents.selectExpr(
            "document", f"lookups.{_SHARD_FIELDS[shard]} AS keys"
        )
        partition_fn = partial(_partition_keys, n_buckets=n_buckets, hot=hot_buckets)
        requests = keys.mapInArrow(partition_fn, _REQUEST_SCHEMA).groupBy(
            "bucket", "piece"
        )
        table_groups = table.where(F.col("bucket") % _NUM_SHARDS == shard).groupBy(
            "bucket", "piece"
        )
        partial_sums = requests.cogroup(table_groups).applyInArrow(
            _join_bucket, _PARTIAL_SUMS_SCHEMA
        )
        sorted_sums = partial_sums.repartition("first").sortWithinPartitions("first")
        return store_in_batches(
            sorted_sums.mapInArrow(
                partial(_merge_partial_sums, names=value_columns), schema
            )
        )

    with enable_shuffle_cleanup(spark):
        return (
            union_all(map(join_shard, range(_NUM_SHARDS)))
            .groupBy("document")
            .agg(*sums)
        )


def _ensure_packed_lookups(documents: DataFrame) -> DataFrame:
    def pack(lists: pa.Array) -> pa.Array:
        doc_indices = np.repeat(
            np.arange(len(lists)), lists.value_lengths().fill_null(0)
        )
        return pack_lookups(lists.flatten().to_numpy(), doc_indices, len(lists))

    if not isinstance(documents.schema["lookups"].dataType, ArrayType):
        return documents
    return documents.withColumn(
        "lookups", F.arrow_udf(pack, PACKED_LOOKUPS_TYPE)("lookups")
    )


def _plan_hot_bucket_splits(documents: DataFrame, n_buckets: int) -> dict[int, int]:
    def count_bucket_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for shard in batch.columns:
                sizes += np.bincount(
                    _unpack_keys(shard)[0] % n_buckets, minlength=n_buckets
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(sizes), "size": sizes[sizes > 0]}
        )

    shards = _ensure_packed_lookups(documents).select("lookups.*")
    sizes = shards.mapInArrow(count_bucket_keys, "bucket BIGINT, size BIGINT").groupBy(
        "bucket"
    )
    salt_counts = sizes.agg(F.expr(f"sum(size) div {KEYS_PER_BUCKET} AS pieces"))
    with limit_arrow_batch_size(documents.sparkSession):
        return dict(salt_counts.where("pieces > 1").collect())


def _explode_salts_sql(hot: dict[int, int]) -> str:
    cases = " ".join(
        f"WHEN {bucket} THEN {n_salts - 1}" for bucket, n_salts in hot.items()
    )
    return f"explode(sequence(0L, CASE bucket {cases} ELSE 0L END))" if hot else "0L"


def _partition_keys(
    batches: Iterator[pa.RecordBatch], n_buckets: int, hot: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    """Partition a shard's keys into one packed list per bucket, salt and document id range."""
    n_salts = np.ones(n_buckets, np.int64)
    n_salts[list(hot)] = list(hot.values())
    for batch in batches:
        keys, sizes = _unpack_keys(batch["keys"])
        doc_ids = np.repeat(batch["document"].to_numpy(), sizes)
        buckets = keys % n_buckets
        salted_buckets = doc_ids % n_salts[buckets] * n_buckets + buckets
        base_ids = doc_ids >> 16 << 16
        for base_id in pd.unique(base_ids):
            indices = np.flatnonzero(base_ids == base_id)
            codes, unique_buckets = pd.factorize(salted_buckets[indices])
            indices = indices[
                np.argsort(
                    codes.astype(np.min_scalar_type(len(unique_buckets))), kind="stable"
                )
            ]
            offsets = sizes_to_offsets(np.bincount(codes))
            yield pa.record_batch(
                {
                    "bucket": unique_buckets % n_buckets,
                    "piece": unique_buckets // n_buckets,
                    "first": np.full(len(unique_buckets), base_id),
                    "keys": _pack_lists(keys[indices], offsets),
                    "distances": _encode_distances(doc_ids[indices] - base_id, offsets),
                }
            )


def _join_bucket(lists: pa.Table, offered: pa.Table) -> pa.Table:
    """Join packed keys to ``offered`` and return partial sums per matched document id range."""
    lists = lists.sort_by("first")
    keys, sizes = _unpack_keys(lists["keys"])
    doc_ids = np.repeat(lists["first"].to_numpy(), sizes)
    doc_ids += np.frombuffer(b"".join(_decode_distances(lists["distances"])), np.uint16)
    indices = pd.Index(offered["key"].to_numpy()).get_indexer(keys)
    doc_codes, matched_ids = pd.factorize(doc_ids[indices >= 0])
    values = offered.drop_columns(["key", "bucket", "piece"]).take(
        indices[indices >= 0]
    )
    sums = np.array(
        [np.bincount(doc_codes, column.to_numpy()) for column in values.columns], float
    )
    distances = matched_ids % _DOCUMENTS_PER_RUN
    range_codes, base_ids = pd.factorize(matched_ids - distances)
    offsets = sizes_to_offsets(np.bincount(range_codes))
    return pa.table(
        {
            "first": base_ids,
            "distances": _encode_distances(distances, offsets),
            "sums": _compress_lists(sums, offsets),
        }
    )


def _merge_partial_sums(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Merge partial sums, sorted by ``first``, into one row per document.

    Totals are held in memory for only one document id range at a time.
    """
    partial_sums = chain.from_iterable(
        zip(base_ids.to_pylist(), _decode_distances(distances), _decompress_lists(sums))
        for base_ids, distances, sums in (batch.columns for batch in batches)
    )
    for base_id, group in groupby(partial_sums, itemgetter(0)):
        totals, has_match = np.zeros((len(names), _DOCUMENTS_PER_RUN)), np.zeros(
            _DOCUMENTS_PER_RUN, bool
        )
        for _, distances, sums in group:
            indices = distances.astype(np.intp)
            has_match[indices] = True
            for total, column in zip(
                totals, np.frombuffer(sums).reshape(len(names), -1)
            ):
                total[indices] += column
        columns = [
            base_id + np.flatnonzero(has_match),
            *(total[has_match] for total in totals),
        ]
        yield pa.record_batch(columns, ["document", *names])


def _pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_keys(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened keys and the length of each packed list."""
    packed = lists.to_pylist()
    keys = np.frombuffer(b"".join(packed), np.int64)
    return keys, np.fromiter(map(len, packed), np.int64) // keys.itemsize


def _encode_distances(distances: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode non-empty lists modulo 2 ** 16, since small deltas compress well."""
    deltas = np.diff(distances, prepend=0)
    deltas[offsets[:-1]] = distances[offsets[:-1]]
    return _compress_lists(deltas.astype(np.uint16), offsets)


def _decode_distances(lists: pa.Array) -> Iterator[np.ndarray]:
    for deltas in _decompress_lists(lists):
        yield np.frombuffer(deltas, np.uint16).cumsum(dtype=np.uint16)


def _compress_lists(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    lists = (values[..., start:stop].tobytes() for start, stop in pairwise(offsets))
    return pa.array(map(zstandard.ZstdCompressor(level=1).compress, lists), pa.binary())


def _decompress_lists(lists: pa.Array) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, lists.to_pylist())
