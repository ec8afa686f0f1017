"""Tests for atomic partition replacement and idempotent appends."""

import pytest

from rosterlake.errors import MissingTableError
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.session import temporary_settings
from rosterlake.sources.filesystem import Folder
from rosterlake.sources.stored_tables import AppendTable, StoredTable
from tests.support import SimulatedCrash, stop_at_call, collect_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, "slot INT, key STRING")


@pytest.fixture
def table(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), "slot")
    table.replace(rows((-1, "a"), (2, "b"), (3, "c")))
    return table


def content(table, *args):
    return sorted(collect_tuples(table.read(*args)), key=repr)


def test_replace_rewrites_only_specified_partitions(table, rows):
    original_files = table.read([-1]).inputFiles()
    table.replace(rows((2, "x"), (4, "y")), [2, 3, 4])
    assert content(table) == [(-1, "a"), (2, "x"), (4, "y")]
    assert table.read([-1]).inputFiles() == original_files


def test_emptied_partition_returns_no_stale_rows(table, rows):
    table.replace(rows((2, "x")), [2])
    table.replace(rows(), [2])
    assert content(table, [2]) == []


def test_crash_before_commit_leaves_table_unchanged(table, rows):
    original_rows = content(table)
    with stop_at_call(Folder, "write_json"), pytest.raises(SimulatedCrash):
        table.replace(rows((2, "lost"), (5, "lost")), [2, 5])
    assert content(table) == original_rows
    table.replace(rows((2, "x")), [2, 5])
    assert content(table) == [(-1, "a"), (2, "x"), (3, "c")]


def test_truncated_manifest_is_ignored(table, tmp_path):
    original_rows = content(table)
    # Simulate a partially written manifest from a second commit.
    (tmp_path / "_manifest_0.json").write_text('{"version": 2, "li')
    assert content(table) == original_rows


def test_existing_table_keeps_its_partitioning(spark, table, rows, tmp_path):
    StoredTable(spark, str(tmp_path), "slot + 1").upsert(
        rows((2, "b"), (2, None)), ["slot", "key"]
    )
    table.upsert(rows((2, None)), ["slot", "key"])
    assert content(table, [2]) == [(2, "b"), (2, None)]


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["small load", "large load"])
def test_upsert_inserts_updates_and_deletes(spark, table, rows, monkeypatch, threshold):
    monkeypatch.setattr("rosterlake.sources.stored_tables.LARGE_FILE_BYTES", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        table.upsert(
            rows((2, "x"), (4, "y")),
            ["slot"],
            replacing=rows((2, ""), (3, ""), (4, "")),
        )
    assert content(table) == [(-1, "a"), (2, "x"), (4, "y")]


def test_repeated_upserts_do_not_accumulate_small_files(table, rows):
    for key in "wxyz":
        table.upsert(rows((2, key), (3, key)), ["slot", "key"])
    assert len(content(table)) == 11 and len(table.read().inputFiles()) == 3


def test_small_upserts_add_delta_layers_until_compaction(table, rows, monkeypatch):
    monkeypatch.setattr("rosterlake.sources.stored_tables.BYTES_PER_CHANGED_KEY", 0)
    monkeypatch.setattr("rosterlake.sources.stored_tables.MAX_LAYERS", 4)
    steps = [
        (None, None, {"b", None}),
        ("x", "b", {"x", None}),
        ("b", None, {"x", "b"}),
    ]
    for file_count, (added, removed, keys) in zip(
        (2, 3, 4, 1), [*steps, ("x", "x", {"x", "b"})]
    ):
        table.upsert(
            rows((2, added)), ["slot", "key"], replacing=rows((2, added), (2, removed))
        )
        assert content(table, [2]) == sorted(((2, key) for key in keys), key=repr)
        assert len(table.read([2]).inputFiles()) == file_count


def test_snapshot_stays_readable_within_version_retention(spark, table, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), kept_versions=3)
    snapshot_df = table.read([2])
    for key in "xyz":
        table.replace(rows((2, key)), [2])
    assert collect_tuples(snapshot_df) == [(2, "b")]
    table.replace(rows((2, "last")), [2])
    assert len(list(tmp_path.glob("part=2_*"))) == 4
    assert table.changed_since(1) == [2] and table.changed_since(table.version) == []


def test_index_skips_batches_without_requested_partitions(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), index_by="slot")
    for batch_id in range(3):
        table.append(rows((batch_id % 2, "a")), batch_id)
    assert collect_tuples(table.read(holding=[1, 5])) == [(1, "a")]


def test_replace_raises_on_row_outside_target_partitions(table, rows):
    with pytest.raises(Exception, match="outside the partitions"):
        table.replace(rows((2, "x"), (3, "stray")), [2])
    assert table.version == 1


def test_read_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(MissingTableError):
        StoredTable(spark, str(tmp_path)).read()


def test_append_is_idempotent_and_atomic(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path))
    table.create(rows().schema)
    assert content(table) == []
    table.append(rows((1, "a")), 0)
    table.append(rows((1, "again")), 0)
    with stop_at_call(Folder, "write_json"), pytest.raises(SimulatedCrash):
        table.append(rows((2, "lost")), 1)
    assert content(table) == [(1, "a")]
    table.append(rows((2, "b")), 1)
    assert content(table) == [(1, "a"), (2, "b")]
    assert content(table, 0) == [(1, "a")]


def test_compaction_merges_small_batches_and_preserves_range_reads(
    spark, tmp_path, rows
):
    table = AppendTable(spark, str(tmp_path), index_by="slot", merge_every=2)
    batch_ids = [0, 1, 3, 4, 5, 8]
    table.append(rows((0, "a")), 0)
    snapshot_df = table.read()
    for batch_id in batch_ids[1:]:
        table.append(rows((batch_id, "a")), batch_id)

    folders = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert folders == {"batch_id=0_4", "batch_id=5", "batch_id=8"}
    assert content(table) == [(batch_id, "a") for batch_id in batch_ids]
    assert sorted(collect_tuples(table.read(through=3, after=0))) == [
        (1, "a"),
        (3, "a"),
    ]
    assert (3, "a") in collect_tuples(table.read(holding=[3]))
    assert collect_tuples(table.read(holding=[5])) == [(5, "a")]
    assert table.latest_partitions() == [8]
    assert collect_tuples(snapshot_df) == [(0, "a")]


def test_crash_during_compaction_does_not_lose_or_duplicate_batches(
    spark, tmp_path, rows
):
    table = AppendTable(spark, str(tmp_path), merge_every=2)
    for batch_id in range(2):
        table.append(rows((batch_id, "a")), batch_id)
    with stop_at_call(Folder, "write_json"), pytest.raises(SimulatedCrash):
        table.append(rows((2, "lost")), 2)
    assert content(table) == [(0, "a"), (1, "a")]
    table.append(rows((2, "a")), 2)
    assert content(table) == [(0, "a"), (1, "a"), (2, "a")]


def test_append_supports_manifest_with_only_last_batch_id(spark, tmp_path, rows):
    rows((1, "a")).write.parquet(f"{tmp_path}/batch_id=1")
    manifest = {"version": 1, "batch_id": 1, "schema": rows().schema.jsonValue()}
    Folder(spark, str(tmp_path)).write_json("_manifest_1.json", manifest)
    table = AppendTable(spark, str(tmp_path))
    table.append(rows((2, "b")), 2)
    assert content(table) == [(1, "a"), (2, "b")]
