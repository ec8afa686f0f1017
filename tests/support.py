"""Helpers for building small test inputs and comparing results."""

import csv
import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rosterlake.crosscheck import build_duckdb_sql
from rosterlake.dataset import EXPORT_DATE
from rosterlake.sources.layouts import EXPORTS, SCHEMAS
from rosterlake.staging.tables import stage

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build partial rows from space-separated column names. Omitted trailing values become null."""
    return [dict(zip(columns.split(), row)) for row in values]


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build a raw table from partial rows. Missing columns are null; ``row_no`` starts at 1."""
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in columns)
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"{table} has no columns {unknown_columns}"
    return pa.Table.from_pylist(
        [{"row_no": n, **row} for n, row in enumerate(rows, 1)], schema
    )


def raw(spark, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def staged(spark, table: str, rows: list[dict]) -> DataFrame:
    return stage(table, raw(spark, table, rows), EXPORT_DATE)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all eight tables as Parquet and return the directory. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_exports(data_dir: str, raw_dir: Path) -> str:
    """Write each raw export as a single CSV file, using a non-Spark writer."""
    raw_dir.mkdir()
    for table in EXPORTS:
        rows = read_table(data_dir, table)
        with open(raw_dir / f"{table}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file)
            writer.writerow(name.title() for name in reversed(rows[0]))
            writer.writerows(reversed(row.values()) for row in rows)
    return str(raw_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the library's named SQL file in DuckDB against the tables in ``data_dir``."""
    return run_sql(data_dir, build_duckdb_sql(name))


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in their current order, optionally selecting only ``columns``."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_same_rows(actual, expected) -> None:
    """Assert multiset equality with float tolerance. If both are tables, schemas must also match."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert _column_types(actual) == _column_types(expected), (
            _column_types(actual),
            _column_types(expected),
        )
    actual, expected = (
        sorted(collect_tuples(t) if isinstance(t, pa.Table) else t, key=_sort_key)
        for t in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_call(owner, method: str, call: int = 1):
    """Patch a method to raise ``SimulatedCrash`` instead of running, from its n-th call onward."""
    original = getattr(owner, method)
    call_counter = count(1)

    def maybe_crash(*args, **kwargs):
        if next(call_counter) >= call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, method, maybe_crash):
        yield


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    ]
    return exact_values, rounded_floats


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
