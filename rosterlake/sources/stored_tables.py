"""Parquet tables updated by incremental and streaming jobs.

Overwriting a partition in place loses it if the job fails between the delete and the rename.
These tables instead write new data alongside the active data and commit it with a single small
manifest. Commits are atomic, so a failure leaves the table in either its old or its new state.
Each table supports only one writer at a time.
"""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlake.errors import MissingTableError
from rosterlake.operators.joins import estimate_size_bytes, split_anti_join
from rosterlake.session import temporary_settings
from rosterlake.sources.filesystem import Folder
from rosterlake.sources.parquet_files import write_parquet

# Partition expressions: SQL that maps each row to a non-null integer.
UNPARTITIONED = "0"
BY_MONTH = "coalesce(year(year_month) * 100 + month(year_month), 0)"

# An upsert copies unchanged rows to new files without a shuffle. If the partitions average less
# than this size, they are shuffled anyway to compact their small files.
LARGE_FILE_BYTES = 8 * 1024 * 1024

# An upsert with less than one key per this many stored bytes is written as a delta layer.
# A partition that has reached MAX_LAYERS is compacted into a single layer.
BYTES_PER_CHANGED_KEY = 2048
MAX_LAYERS = 8

# A DataFrame returned by ``read`` stays valid for this many subsequent commits.
RETAINED_VERSIONS = 8

# An append-only table compacts this many folders into one, unless their average size exceeds
# LARGE_FILE_BYTES.
COMPACTION_INTERVAL = 16

NO_BATCH = -1

# Delta layer metadata: the version that wrote a row, and whether the row is a tombstone for a key.
_LAYER_COLUMNS = StructType().add("_layer", "long").add("_replaces", "boolean")


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which tasks keep a file open per partition instead of sorting rows."""
    return temporary_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "48"})


def hash_partition_expr(
    spark: SparkSession, column: str, num_buckets: int | None = None
) -> str:
    """Return a hash partition expression for a column, with one bucket per core by default."""
    return f"pmod(xxhash64({column}), {num_buckets or spark.sparkContext.defaultParallelism})"


def month_partition_filter(months: Iterable[int]) -> Column:
    """Return a predicate for the given ``BY_MONTH`` partitions that supports pushdown."""
    months = set(months)
    dates_sql = ", ".join(
        f"make_date({m // 100}, {m % 100}, 1)" for m in sorted(months - {0})
    )
    predicates = [f"year_month IN ({dates_sql})"] if dates_sql else []
    predicates += ["year_month IS NULL"] if 0 in months else []
    return F.expr(" OR ".join(predicates) or "false")


class _ManifestTable:
    """A table that alternates between two manifest files and reads the latest complete one."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest().get("version", 0)

    @property
    def batch_id(self) -> int:
        """The ID of the last committed micro-batch, or ``NO_BATCH``."""
        return self._manifest().get("batch_id", NO_BATCH)

    def exists(self) -> bool:
        return self.version > 0

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(schema=schema.jsonValue())

    def _manifest(self) -> dict[str, Any]:
        manifests = (
            self._folder.read_json(f"_manifest_{slot}.json") or {} for slot in (0, 1)
        )
        return max(manifests, key=lambda manifest: manifest.get("version", 0))

    def _commit(self, **updates: Any) -> None:
        manifest = self._manifest()
        version = manifest.get("version", 0) + 1
        new_manifest = {**manifest, **updates, "version": version}
        self._folder.write_json(f"_manifest_{version % 2}.json", new_manifest)

    def _read_folders(
        self,
        manifest: dict[str, Any],
        folders: Iterable[str],
        metadata_schema: StructType = StructType(),
    ) -> DataFrame:
        if not manifest:
            raise MissingTableError(f"There is no table at {self._folder.uri}")
        schema = StructType(
            [*StructType.fromJson(manifest["schema"]), *metadata_schema]
        )
        return self.spark.read.schema(schema).parquet(*map(self._folder.path, folders))


class StoredTable(_ManifestTable):
    """A partitioned table that can atomically overwrite any set of partitions.

    A partition consists of a base folder and up to ``MAX_LAYERS`` - 1 delta folders, all named
    ``part=<partition>_<slot>``. Writes go to a slot unused by the last ``kept_versions``
    versions, so reads stay valid for that many commits and the table never needs vacuuming.
    ``partition_by`` applies only to a new table; an existing table keeps its partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str = UNPARTITIONED,
        kept_versions: int = RETAINED_VERSIONS,
    ) -> None:
        super().__init__(spark, root)
        self._partition_by = self._manifest().get("partition_by", partition_by)
        self._kept_versions = kept_versions

    @property
    def partition(self) -> Column:
        """The expression that computes each row's partition."""
        return F.expr(self._partition_by)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Collect the partitions in ``df``: calendar periods or a fixed number of buckets."""
        if self._partition_by == UNPARTITIONED:
            return [0]
        return sorted(row[0] for row in df.select(self.partition).distinct().collect())

    def changed_since(self, version: int) -> list[int]:
        """Return the partitions written or emptied after the given version."""
        last_modified = self._manifest().get("changed", {})
        return sorted(
            int(partition) for partition, v in last_modified.items() if v > version
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read committed rows from some or all partitions, pruning the rest before file listing."""
        return self._read(self._manifest(), partitions)

    def snapshot(self) -> tuple[DataFrame, int]:
        """Return all committed rows and the last micro-batch ID from the same table version."""
        manifest = self._manifest()
        return self._read(manifest, None), manifest.get("batch_id", NO_BATCH)

    def fill_once(self, df: DataFrame, *, balanced: bool = False) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists():
            self.replace(df, balanced=balanced)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[int] | None = None,
        batch_id: int | None = None,
        *,
        balanced: bool = False,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``.

        ``df`` may be derived from this table. A target partition that receives no rows is dropped.
        Set ``balanced`` to skip the shuffle if rows are already evenly distributed across tasks.
        """
        self._write(df if balanced else self._balanced(df), partitions, batch_id)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Sequence[int] | None = None,
        *,
        replacing: DataFrame | None = None,
        batch_id: int | None = None,
        to_purge: Iterable[int] = (),
    ) -> None:
        """Delete the existing rows whose keys occur in ``replacing`` and insert ``df``.

        ``replacing`` defaults to ``df``; keys found only in ``replacing`` are deleted. The keys
        must determine the partition. Only affected partitions are written; pass them if known.
        A relatively small upsert is written as a delta layer without rewriting existing files.
        ``to_purge`` marks partitions whose old rows the next ``purge`` must physically delete.
        """
        replacing = (df if replacing is None else replacing).select(*keys)
        partitions = self.partitions_of(replacing) if partitions is None else partitions
        manifest = self._manifest()
        metadata = {"to_purge": sorted({*manifest.get("to_purge", []), *to_purge})}
        layers = _get_partition_layers(manifest, partitions)
        existing_df = self._read_folders(
            manifest, [folder for group in layers for folder in group]
        )
        size_bytes = estimate_size_bytes(existing_df)

        can_add_layer = manifest.get("keys", list(keys)) == list(keys)
        can_add_layer &= (
            len(layers) == len(partitions) > 0 and max(map(len, layers)) < MAX_LAYERS
        )
        if can_add_layer and size_bytes > BYTES_PER_CHANGED_KEY * replacing.count():
            tombstones_df = replacing.distinct().withColumn("_replaces", F.lit(True))
            delta_df = df.unionByName(tombstones_df, allowMissingColumns=True)
            delta_df = delta_df.withColumn(
                "_layer", F.lit(self.version + 1).cast("long")
            )
            self._write(
                self._balanced(delta_df),
                partitions,
                batch_id,
                keys=list(keys),
                **metadata,
            )
            return

        passthrough_df, shuffle_df = split_anti_join(
            self._read(manifest, partitions), replacing, keys
        )
        shuffle_df = shuffle_df.unionByName(df)
        if size_bytes >= LARGE_FILE_BYTES * len(layers):
            merged_df = passthrough_df.unionByName(self._balanced(shuffle_df))
        else:
            merged_df = self._balanced(passthrough_df.unionByName(shuffle_df))
        self._write(merged_df, partitions, batch_id, **metadata)

    def purge(self) -> None:
        """Physically remove deleted rows from the partitions marked ``to_purge``, if any.

        This is the only operation that invalidates reads of retained versions.
        """
        if partitions := self._manifest().get("to_purge"):
            self.replace(self.read(partitions), partitions)
            active = {
                folder
                for group in _get_partition_layers(self._manifest(), partitions)
                for folder in group
            }
            stale = (
                self._folders_of({str(partition) for partition in partitions}) - active
            )
            part_values = F.lit(
                sorted(folder.removeprefix("part=") for folder in stale)
            )
            placeholder_df = self.spark.range(1).withColumn(
                "part", F.explode(part_values.cast("ARRAY<STRING>"))
            )
            self._write_folders(placeholder_df)
            self._commit(to_purge=[])

    def _read(
        self, manifest: dict[str, Any], partitions: Iterable[int] | None
    ) -> DataFrame:
        layers = _get_partition_layers(manifest, partitions)
        folders = [folder for group in layers for folder in group]
        if not (delta_folders := [folder for group in layers for folder in group[1:]]):
            return self._read_folders(manifest, folders)
        df = self._read_folders(manifest, folders, _LAYER_COLUMNS).filter(
            "_replaces IS NULL"
        )
        tombstones_df = self._read_folders(
            manifest, delta_folders, _LAYER_COLUMNS
        ).filter("_replaces")
        tombstones_df = tombstones_df.selectExpr(
            *manifest["keys"], "_layer AS _replaced_in"
        )
        is_superseded = "_replaced_in > ifnull(_layer, 0)"
        passthrough_df, shuffle_df = split_anti_join(
            df, tombstones_df, manifest["keys"], is_superseded
        )
        return passthrough_df.unionByName(shuffle_df).drop(*_LAYER_COLUMNS.names)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that large partitions span many tasks and small ones use one."""
        return (
            df.withColumn("part", self.partition).hint("rebalance", "part").drop("part")
        )

    def _write(
        self,
        df: DataFrame,
        partitions: Iterable[int] | None,
        batch_id: int | None,
        **metadata: Any,
    ) -> None:
        """Commit ``df`` as a partition overwrite, or as a delta layer if ``keys`` is given."""
        manifest = self._manifest()
        version = manifest.get("version", 0) + 1
        active = _get_active_folders(manifest)
        targets = (
            None if partitions is None else {str(partition) for partition in partitions}
        )
        retired = {
            folder: retired_version
            for folder, retired_version in manifest.get("retired", {}).items()
            if version - retired_version < self._kept_versions
        }
        in_use = {*retired, *(folder for group in active.values() for folder in group)}

        # File names are unique per write, which distinguishes new folders from stale ones.
        before = self._first_files(self._folders_of(targets) - in_use)
        self._write_folders(df.withColumn("part", self._free_folder(in_use, targets)))
        after = self._first_files(self._folders_of(targets) - in_use)
        written = {
            _parse_partition(name): [name]
            for name in after
            if after[name] != before.get(name)
        }

        if "keys" in metadata:
            written = {
                partition: active[partition] + layer
                for partition, layer in written.items()
            }
            replaced = set()
        else:
            metadata["schema"] = df.schema.jsonValue()
            replaced = active.keys() if targets is None else active.keys() & targets
        self._commit(
            live={
                partition: active[partition] for partition in active.keys() - replaced
            }
            | written,
            retired=retired
            | {name: version for partition in replaced for name in active[partition]},
            changed=manifest.get("changed", {})
            | dict.fromkeys({*replaced, *written}, version),
            partition_by=self._partition_by,
            batch_id=(
                manifest.get("batch_id", NO_BATCH) if batch_id is None else batch_id
            ),
            **metadata,
        )

    def _write_folders(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("part").parquet(self._folder.uri)

    def _free_folder(self, in_use: set[str], targets: set[str] | None) -> Column:
        """Build the output folder expression, which fails on rows outside the target partitions."""

        def build_predicate(partitions: Iterable[str]) -> str:
            return (
                f"({self._partition_by}) IN ({', '.join(sorted(partitions)) or 'NULL'})"
            )

        by_slot = {0: []}
        for partition in set(map(_parse_partition, in_use)):
            slot = next(
                slot for slot in count() if f"part={partition}_{slot}" not in in_use
            )
            by_slot.setdefault(slot, []).append(partition)
        cases = " ".join(
            f"WHEN {build_predicate(group)} THEN {slot}"
            for slot, group in by_slot.items()
        )
        folder = f"concat({self._partition_by}, '_', CASE {cases} ELSE 0 END)"
        if targets is None:
            return F.expr(folder)
        error_expr = "raise_error('A row lies outside the partitions being replaced')"
        return F.expr(f"if({build_predicate(targets)}, {folder}, {error_expr})")

    def _folders_of(self, partitions: set[str] | None) -> set[str]:
        folders = (name for name in self._folder.names() if name.startswith("part="))
        return {
            name
            for name in folders
            if partitions is None or _parse_partition(name) in partitions
        }

    def _first_files(self, folders: set[str]) -> dict[str, str | None]:
        return {name: self._folder.first_file_in(name) for name in folders}


class _BatchSegment(NamedTuple):
    """A range of micro-batches stored in one folder, with its partitions and compaction level."""

    first: int
    last: int
    holds: list[int] | None
    merges: int = 0

    @property
    def folder(self) -> str:
        return (
            f"batch_id={self.first}_{self.last}"
            if self.merges
            else f"batch_id={self.first}"
        )


class AppendTable(_ManifestTable):
    """An append-only table with one folder per micro-batch and idempotent writes by batch ID.

    Every ``merge_every`` small folders are compacted into one, recursively, so reads open few
    folders however many small batches were appended. The originals are kept for existing readers.

    If ``index_by`` is set to a partition expression, the table records which partitions each
    folder contains, so that reads of specific partitions can skip the other folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        index_by: str | None = None,
        merge_every: int = COMPACTION_INTERVAL,
    ) -> None:
        if merge_every < 2:
            raise ValueError("It takes at least two folders to merge")
        super().__init__(spark, root)
        self._index_by = index_by
        self._merge_every = merge_every

    def append(self, df: DataFrame, batch_id: int) -> None:
        manifest = self._manifest()
        if batch_id <= manifest.get("batch_id", NO_BATCH):
            return
        segment = _BatchSegment(batch_id, batch_id, holds=None)
        stored_df = write_parquet(df, self._folder.path(segment.folder))
        if self._index_by:
            partition_rows = stored_df.selectExpr(self._index_by).distinct().collect()
            segment = segment._replace(holds=sorted(row[0] for row in partition_rows))
        segments = [*self._merge_small(manifest), segment]
        self._commit(schema=df.schema.jsonValue(), batch_id=batch_id, runs=segments)

    def latest_partitions(self) -> list[int]:
        """Return the partitions in the latest batch of an indexed table."""
        return self._runs(self._manifest())[-1].holds

    def read(
        self,
        through: int | None = None,
        after: int = NO_BATCH,
        holding: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the committed batches with ``after < batch_id <= through``, or all by default.

        Folders known to contain none of the partitions in ``holding`` are skipped.
        """
        manifest, folders = self._manifest(), []
        through = manifest.get("batch_id", NO_BATCH) if through is None else through
        for segment in self._runs(manifest):
            if (
                holding is None
                or segment.holds is None
                or {*holding} & {*segment.holds}
            ):
                first = max(segment.first, after + 1)
                last = min(segment.last, through)
                is_full_range = (first, last) == (segment.first, segment.last)
                parts = (
                    [segment]
                    if is_full_range
                    else self._single_batches(manifest, first, last)
                )
                folders += [part.folder for part in parts]
        return self._read_folders(manifest, folders)

    def _merge_small(self, manifest: dict[str, Any]) -> list[_BatchSegment]:
        """Return the committed segments, compacting the latest ones if enough share a level."""
        segments = self._runs(manifest)
        merge_factor = self._merge_every
        while (
            len(latest := segments[-merge_factor:]) == merge_factor
            and len({s.merges for s in latest}) == 1
        ):
            df = self._read_folders(manifest, [s.folder for s in latest])
            if estimate_size_bytes(df) > merge_factor * LARGE_FILE_BYTES:
                break
            partition_lists = [s.holds for s in latest]
            partitions = (
                None
                if None in partition_lists
                else sorted(set().union(*partition_lists))
            )
            compacted = _BatchSegment(
                latest[0].first, latest[-1].last, partitions, latest[0].merges + 1
            )
            write_parquet(df.hint("rebalance"), self._folder.path(compacted.folder))
            segments[-merge_factor:] = [compacted]
        return segments

    def _runs(self, manifest: dict[str, Any]) -> list[_BatchSegment]:
        """Return committed segments, oldest first. A manifest may record only the last batch ID."""
        if "runs" in manifest:
            return [_BatchSegment(*entry) for entry in manifest["runs"]]
        return self._single_batches(manifest, 0, manifest.get("batch_id", NO_BATCH))

    def _single_batches(
        self, manifest: dict[str, Any], first: int, last: int
    ) -> list[_BatchSegment]:
        index = manifest.get("index", {})
        segments = (
            _BatchSegment(batch, batch, index.get(str(batch)))
            for batch in range(first, last + 1)
        )
        return [segment for segment in segments if self._folder.has(segment.folder)]


def _get_active_folders(manifest: dict[str, Any]) -> dict[str, list[str]]:
    """Return each partition's folders, oldest first. A manifest entry may be a string or a list."""
    active = manifest.get("live", {})
    return {
        p: [folders] if isinstance(folders, str) else folders
        for p, folders in active.items()
    }


def _get_partition_layers(
    manifest: dict[str, Any], partitions: Iterable[int] | None
) -> list[list[str]]:
    """Return the folders of each requested partition that exists, or of all if ``None``."""
    active = _get_active_folders(manifest)
    return [
        active[p]
        for p in (active if partitions is None else map(str, partitions))
        if p in active
    ]


def _parse_partition(folder: str) -> str:
    return folder.removeprefix("part=").rpartition("_")[0]
