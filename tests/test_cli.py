"""Tests for the CLI, run in the shared test Spark session."""

import shutil

import pytest

from rosterlake.cli import main
from rosterlake.registry import discover_batch_queries
from rosterlake.streaming.jobs import STREAM_JOBS
from rosterlake.streaming.staff import LiveHeadcount
from tests.support import assert_same_rows, run_reference_sql, write_exports


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = [line.split(maxsplit=2) for line in capsys.readouterr().out.splitlines()]
    assert [name for _, name, _ in lines] == [*discover_batch_queries(), *STREAM_JOBS]


def test_refresh_staging_reports_table_status(spark, messy, tmp_path, capsys):
    raw_dir = write_exports(messy, tmp_path / "raw")
    command = [
        "refresh-staging",
        raw_dir,
        str(tmp_path / "staging"),
        "--as-of",
        "2025-01-01",
    ]
    for extra_args, status in (([], "rebuilt"), (["--resume"], "kept")):
        main(command + extra_args, spark)
        lines = [line.split() for line in capsys.readouterr().out.splitlines()]
        assert len(lines) == 5 and ["staging", "stores", "22", "rows", status] in lines


def test_stream_processes_available_data_and_stops(spark, messy, tmp_path):
    (tmp_path / "employee_changes").mkdir()
    shutil.copy(f"{messy}/employee_changes.parquet", tmp_path / "employee_changes")
    main(
        ["stream", "store_headcount", messy, str(tmp_path), str(tmp_path / "table")],
        spark,
    )
    headcount = LiveHeadcount(spark, str(tmp_path / "table")).read()
    assert_same_rows(headcount, run_reference_sql(messy, "store_headcount"))


@pytest.mark.parametrize(
    "extra, message", [([], "stores is missing"), (["--seed", "1"], "takes no --seed")]
)
def test_user_errors_exit_with_error_message(spark, tmp_path, capsys, extra, message):
    with pytest.raises(SystemExit) as exc_info:
        main(["query", "dim_store", str(tmp_path), *extra], spark)
    assert exc_info.value.code == 1 and message in capsys.readouterr().err
