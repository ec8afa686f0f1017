"""Equi-joins that are robust to key skew on the left side."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.parsing import quote_identifier
from rosterlake.operators.keyed import unique_column_name
from rosterlake.session import temporary_settings

# Fraction of rows sampled to plan a join's partitioning. Results never depend on the sample.
SAMPLE_FRACTION = 0.02

# Limit each salt bucket to 1/N of an average task, so that random placement balances the load.
_SALTS_PER_TASK = 4

# Minimum number of sampled rows needed to estimate a key's frequency.
_MIN_SAMPLE_COUNT = 5

# Target number of rows sorted per task, which keeps task memory bounded as the table grows.
ROWS_PER_TASK = 1_000_000

# Unless this is disabled, Spark reshuffles tables partitioned by only a subset of the join keys.
_REQUIRE_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"

# Bloom filter size in 64-bit words, one per row. It is fixed, so the filter is always broadcastable.
_BLOOM_FILTER_SIZE = 1 << 20

_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b(?!:)")


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: str = "true",
) -> DataFrame:
    """Perform a null-safe inner or left-sided join on ``keys``, whose types must match.

    Rows are shuffled and sorted by a 64-bit hash of the keys, and the keys themselves are then
    compared exactly. This lets Spark use radix sort instead of comparing IDs with a common prefix.
    It also forces a dedicated shuffle on each side, which adaptive query execution (AQE) needs to
    split skewed partitions. A right side just grouped by the keys would otherwise have none.
    """
    right_keys = {key: unique_column_name(f"_right_{key}", left, right) for key in keys}
    hashes_match = f"xxhash64({', '.join(right_keys)}) = xxhash64({', '.join(right_keys.values())})"
    # least() acts as an AND that Spark does not split into additional join keys.
    keys_match = (
        f"least(true, {', '.join(f'{a} <=> {b}' for a, b in right_keys.items())})"
    )
    join_condition = F.expr(f"{hashes_match} AND {keys_match} AND ({condition})")
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: str = "true",
    *,
    spread_by: Sequence[str] = (),
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` with ``join_null_safe``, salting hot keys.

    Unless Spark will broadcast the lookup, hot keys are detected by sampling. A key's number of
    salt buckets depends on its frequency and the number of shuffle partitions, and only the lookup
    rows of hot keys are replicated. AQE alone can miss such a key, because it detects skew by size
    in bytes and repeated values compress well.

    A row's salt is a hash of its ``spread_by`` columns (by default, all hashable columns), so it
    is deterministic across task retries. ``skewed_like`` is a cheaper DataFrame with the same hot
    keys to sample instead.
    """
    if is_broadcastable(lookup):
        return join_null_safe(df, lookup, keys, how, condition)
    df, lookup, salted_keys = with_salt(df, lookup, keys, spread_by, skewed_like)
    return join_null_safe(df, lookup, salted_keys, how, condition).drop(
        *salted_keys[len(keys) :]
    )


def with_salt(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    skewed_like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and the join keys for ``join_salted``, adding a salt if any key is hot."""
    n_salts, _ = _layout(df if skewed_like is None else skewed_like, keys)
    if n_salts is None:
        return df, lookup, list(keys)
    salt_col = unique_column_name("_salt", df, lookup)
    row_salt, lookup_salts = _build_salt_columns(df, n_salts, spread_by)
    return (
        df.withColumn(salt_col, row_salt),
        lookup.withColumn(salt_col, lookup_salts),
        [*keys, salt_col],
    )


def with_join_groups(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    keys: Sequence[str],
    group_col: str,
    skewed_like: DataFrame | None = None,
) -> tuple[list[DataFrame], list[int | str]]:
    """Add ``group_col`` to ``df`` and the lookups, and return them with ``repartition`` arguments.

    A group is the hash of a key and, for hot keys, a salt as in ``join_salted``. A large table
    gets one task per ``ROWS_PER_TASK`` rows. AQE would size tasks by compressed bytes instead, and
    never create more tasks than the session has shuffle partitions.
    """
    tables, group_hash, partition_args = _salt_hot_keys(
        df, lookups, keys, group_col, skewed_like
    )
    return [table.withColumn(group_col, group_hash) for table in tables], [
        *partition_args,
        group_col,
    ]


def copartition_by_group(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    keys: Sequence[str],
    group_col: str,
    skewed_like: DataFrame | None = None,
) -> list[DataFrame]:
    """Co-partition ``df`` and the lookups by the groups described in ``with_join_groups``.

    Hashes do not compress, so ``group_col`` is computed after the shuffle to reduce shuffle size.
    """
    tables, group_hash, partition_args = _salt_hot_keys(
        df, lookups, keys, group_col, skewed_like
    )
    return [
        table.repartition(*partition_args, group_hash).withColumn(group_col, group_hash)
        for table in tables
    ]


def join_copartitioned(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    group_col: str,
    extra_keys: Sequence[str] = (),
    condition: str = "true",
) -> DataFrame:
    """Perform a null-safe left join of tables partitioned on ``keys`` by ``copartition_by_group``.

    Under ``shuffle_reuse``, any number of these joins run without another shuffle, regardless of
    their ``extra_keys``.
    """
    right_keys = {
        key: unique_column_name(f"_right_{key}", df, lookup)
        for key in (group_col, *extra_keys, *keys)
    }
    keys_match = (
        f"least(true, {', '.join(f'{key} <=> {right_keys[key]}' for key in keys)})"
    )
    predicates = [
        f"{group_col} = {right_keys[group_col]}",
        *(f"{key} <=> {right_keys[key]}" for key in extra_keys),
    ]
    join_condition = F.expr(" AND ".join([*predicates, keys_match, f"({condition})"]))
    return df.join(lookup.withColumnsRenamed(right_keys), join_condition, "left").drop(
        *right_keys.values()
    )


def shuffle_reuse(spark: SparkSession) -> AbstractContextManager[None]:
    """Let joins built and executed inside a ``with`` block reuse a shuffle on a shared key."""
    return temporary_settings(spark, {_REQUIRE_ALL_KEYS_SETTING: "false"})


def is_shuffle_reuse_enabled(spark: SparkSession) -> bool:
    """Return whether ``shuffle_reuse`` is active."""
    return spark.conf.get(_REQUIRE_ALL_KEYS_SETTING).lower() == "false"


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` if its keys can be broadcast; otherwise return ``df``.

    Before a join with a small batch, this keeps a large table's unmatched rows out of the shuffle.
    """
    keys_df = keys_df.select(*keys)
    return (
        join_null_safe(df, keys_df, keys, "left_semi")
        if is_broadcastable(keys_df)
        else df
    )


def prefilter_by_keys_any_size(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``prefilter_by_keys``, or a Bloom filter if neither side can be broadcast.

    ``keys_df`` is scanned one extra time, so it should be materialised.
    """
    if is_broadcastable(keys_df.select(*keys)) or is_broadcastable(df):
        return prefilter_by_keys(df, keys_df, keys)
    return _split_by_bloom_filter(df, keys_df, keys)[0]


def split_anti_join(
    df: DataFrame, exclusions: DataFrame, keys: Sequence[str], condition: str = "true"
) -> tuple[DataFrame, DataFrame]:
    """Perform a null-safe anti-join and return its unshuffled and shuffled rows separately.

    Only rows whose keys may be in ``exclusions`` are shuffled, so a small batch shuffles little of
    a large table.
    """
    if is_broadcastable(exclusions):
        return join_null_safe(df, exclusions, keys, "left_anti", condition), df.limit(0)
    candidates, unmatched = _split_by_bloom_filter(df, exclusions, keys)
    return unmatched, join_null_safe(
        candidates, exclusions, keys, "left_anti", condition
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Spark's own test: the estimated size against ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, based on file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and non-matches using a Bloom filter on ``keys_df``."""
    index_col = unique_column_name("_cell", df, keys_df)
    bits_col = unique_column_name("_bits", df)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"{key_hash} & {_BLOOM_FILTER_SIZE - 1}")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (40, 46)
    )
    bloom_filter = keys_df.groupBy(word_index.alias(index_col)).agg(
        F.expr(f"bit_or({bitmask}) AS {bits_col}")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col(index_col), "left")
    might_match = F.expr(f"(({bitmask}) & ~ifnull({bits_col}, 0L)) = 0")
    candidates = probed.filter(might_match)
    unmatched = probed.filter(~might_match)
    return candidates.drop(index_col, bits_col), unmatched.drop(index_col, bits_col)


def _hashable_columns(df: DataFrame) -> list[str]:
    """Return the quoted names of hashable columns. Spark rejects maps and variants at any depth."""
    return [
        quote_identifier(name)
        for name, sql_type in df.dtypes
        if not _UNHASHABLE_TYPE_PATTERN.search(sql_type)
    ]


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_hot_keys(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    keys: Sequence[str],
    salt_col: str,
    skewed_like: DataFrame | None,
) -> tuple[list[DataFrame], Column, list[int]]:
    """Return the tables (salted if any key is hot), the group hash and an optional partition count.

    The count is a one-element list if it exceeds the default parallelism or the number of shuffle
    partitions, and an empty list otherwise.
    """
    n_salts, n_tasks = _layout(df if skewed_like is None else skewed_like, keys)
    min_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, _shuffle_partitions(df)
    )
    partition_args = [n_tasks] if n_tasks > min_tasks else []
    if n_salts is None:
        return [df, *lookups], F.xxhash64(*keys, F.lit(0)), partition_args
    row_salt, lookup_salts = _build_salt_columns(df, n_salts)
    salted = [
        df.withColumn(salt_col, row_salt),
        *(t.withColumn(salt_col, lookup_salts) for t in lookups),
    ]
    return salted, F.xxhash64(*keys, salt_col), partition_args


def _build_salt_columns(
    df: DataFrame, n_salts: Column, spread_by: Sequence[str] = ()
) -> tuple[Column, Column]:
    """Build expressions that assign each row a salt and replicate lookup rows across all salts."""
    row_hash = F.hash(*(spread_by or _hashable_columns(df)))
    row_salt = F.when(n_salts > 1, F.pmod(row_hash, n_salts)).otherwise(0)
    return row_salt, F.explode(F.sequence(F.lit(0), n_salts - 1))


def _layout(df: DataFrame, keys: Sequence[str]) -> tuple[Column | None, int]:
    """Sample ``df`` to estimate each key's salt count (a power of two) and the total task count.

    The salt count is None if no key needs salting.
    """
    total_buckets = _SALTS_PER_TASK * _shuffle_partitions(df)
    sample = df.select(F.xxhash64(*keys).alias("hash")).sample(SAMPLE_FRACTION, seed=0)
    sorted_counts = sample.rollup("hash").count().orderBy(F.desc("count"), "hash")
    key_counts = dict(sorted_counts.take(total_buckets + 1))
    sample_size = key_counts.pop(None, 0)
    n_tasks = math.ceil(sample_size / SAMPLE_FRACTION / ROWS_PER_TASK)
    total_buckets = max(total_buckets, _SALTS_PER_TASK * n_tasks)

    hot_hashes = defaultdict(list)
    for key_hash, count in key_counts.items():
        required_salts = total_buckets * count / sample_size
        if required_salts > 1 and count >= _MIN_SAMPLE_COUNT:
            hot_hashes[2 ** math.ceil(math.log2(required_salts))].append(key_hash)
    cases = [
        F.when(F.xxhash64(*keys).isin(hashes), n_salts)
        for n_salts, hashes in hot_hashes.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None, n_tasks
