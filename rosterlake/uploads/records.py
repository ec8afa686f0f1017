"""Validate uploaded records, then cast and stage the valid ones."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions import parsing
from rosterlake.sources.layouts import Kind, Layout
from rosterlake.staging.tables import stage


def check_records(records: DataFrame, layouts: Iterable[Layout]) -> DataFrame:
    """Add a ``problem`` column with each record's first validation error, or null if it is valid.

    A record is invalid only if it has too many fields or an unparseable number. Malformed dates,
    months and flags are handled in staging, as they are for the exports.
    """
    layout_cases = " ".join(
        f"WHEN layout = '{layout.name}' THEN {_first_invalid_number_expr(layout)}"
        for layout in layouts
    )
    too_many_fields = _error_struct_expr(
        "'too_many_fields'", "string(NULL)", "string(NULL)"
    )
    error_expr = f"CASE WHEN size(fields) > header_size THEN {too_many_fields} {layout_cases} END"
    return records.withColumn("problem", F.expr(error_expr))


def rejected_records(checked_records: DataFrame) -> DataFrame:
    """Return invalid records with the error's reason, column and value, plus all raw fields."""
    # A filter would be pushed below the field split and repeat that split for every column.
    inline_errors_expr = "inline(CASE WHEN problem IS NOT NULL THEN array(problem) END)"
    return checked_records.selectExpr(
        "file_id", "record_no", "layout", inline_errors_expr, "file_name", "fields"
    )


def stage_valid_records(
    checked_records: DataFrame, layout: Layout, as_of: date | None = None
) -> DataFrame:
    """Cast and stage the valid records, which must all have the given layout."""
    column_exprs = (
        f"{_cast_expr(f'cells[{index}]', kind)} AS {name}"
        for index, (name, kind) in enumerate(layout.columns.items())
    )
    valid_records = checked_records.filter("problem IS NULL").selectExpr(
        "file_id", "record_no", *column_exprs
    )
    return stage(layout.name, valid_records, as_of)


def _cast_expr(cell: str, kind: Kind) -> str:
    return parsing.number(cell, kind.raw_type) if kind.is_number else cell


def _first_invalid_number_expr(layout: Layout) -> str:
    cases = []
    for index, (name, kind) in enumerate(layout.columns.items()):
        cell, error_conditions = f"cells[{index}]", {}
        if kind.is_number:
            error_conditions["not_a_number"] = f"NOT {parsing.is_decimal(cell)}"
        if kind in (Kind.INT, Kind.BIGINT):
            error_conditions["not_an_integer"] = (
                f"{parsing.parse_integer(cell, kind.raw_type)} IS NULL"
            )
        for reason, condition in error_conditions.items():
            error_expr = _error_struct_expr(f"'{reason}'", f"'{name}'", cell)
            cases.append(
                f"WHEN {condition} AND {parsing.text(cell)} IS NOT NULL THEN {error_expr}"
            )
    return f"CASE {' '.join(cases)} END"


def _error_struct_expr(reason: str, column_name: str, raw_value: str) -> str:
    return f"struct({reason} AS reason, {column_name} AS column_name, {raw_value} AS raw_value)"
