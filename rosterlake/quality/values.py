"""Checks for raw values that are out of range or coerced in staging, and staged column profiles."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rosterlake.functions import parsing
from rosterlake.functions.measures import MEASURE_RANGES
from rosterlake.functions.statistics import SKETCH_BITS
from rosterlake.operators.keyed import union_all
from rosterlake.sources.layouts import EXPORTS, Kind
from rosterlake.staging.tables import stage


class Check(NamedTuple):
    """A validation rule. ``fails`` is a SQL predicate on staged columns and the ``raw`` struct."""

    column_name: str
    issue: str
    fails: str

    @property
    def label(self) -> str:
        return f"struct('{self.column_name}' AS column_name, '{self.issue}' AS issue)"


def build_checks(table: str, as_of: date) -> list[Check]:
    """Build the checks for an export, mostly derived from its layout and ``MEASURE_RANGES``."""
    checks = []
    for name, kind in EXPORTS[table].columns.items():
        is_missing = f"{parsing.text(f'raw.{name}')} IS NULL"
        if kind in (Kind.DATE, Kind.MONTH):
            checks.append(
                Check(name, "unparsed", f"{name} IS NULL AND NOT {is_missing}")
            )
        elif kind is Kind.FLAG:
            checks.append(Check(name, "defaulted", is_missing))
        elif name in MEASURE_RANGES:
            low, high = MEASURE_RANGES[name]
            checks.append(
                Check(name, "out_of_range", f"{name} NOT BETWEEN {low} AND {high}")
            )
    table_specific_checks = {
        "employees": [
            Check("exit_date", "before_hire", "exit_date < hire_date"),
            Check("exit_date", "future", f"exit_date > DATE '{as_of.isoformat()}'"),
        ],
        "business_outcomes": [Check("sales_target", "zero", "sales_target = 0")],
    }
    return checks + table_specific_checks.get(table, [])


def find_violations(raw_tables: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Return one row per raw record and failed check, including the raw record as JSON."""
    return union_all(
        _find_table_violations(table, df, as_of) for table, df in raw_tables.items()
    )


def count_violations(
    raw_tables: Mapping[str, DataFrame], violations_df: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per check, with its ``find_violations`` count and its table's row count."""
    join_keys = ["table_name", "column_name", "issue"]
    checks_df = union_all(
        df.selectExpr("count(*) AS total_rows").selectExpr(
            f"'{table}' AS table_name",
            f"inline(array({', '.join(check.label for check in build_checks(table, as_of))}))",
            "total_rows",
        )
        for table, df in raw_tables.items()
    )
    return checks_df.join(
        violations_df.groupBy(*join_keys).count(), join_keys, "left"
    ).select(*join_keys, F.coalesce("count", F.lit(0)).alias("bad_rows"), "total_rows")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count, numeric range and approximate distinct count.

    Each table is scanned once.
    """
    return union_all(_profile_table(table, df) for table, df in tables.items())


def _find_table_violations(table: str, raw_df: DataFrame, as_of: date) -> DataFrame:
    checks = build_checks(table, as_of)
    violation_exprs = ", ".join(
        f"CASE WHEN {check.fails} THEN {check.label} END" for check in checks
    )
    return (
        stage(table, raw_df.withColumn("raw", F.struct("*")), as_of)
        .filter(" OR ".join(f"({check.fails})" for check in checks))
        .selectExpr(
            f"'{table}' AS table_name",
            f"inline(array_compact(array({violation_exprs})))",
            "to_json(raw) AS raw_row",
        )
    )


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    # Sketch aggregates evaluate their argument in interpreted mode, so hash in a projection first.
    input_exprs, profile_exprs = [], []
    for i, field in enumerate(df.schema):
        column = parsing.quote_identifier(field.name)
        input_exprs.append(
            f"CASE WHEN {column} IS NOT NULL THEN xxhash64({column}) END AS hash_{i}"
        )
        min_max_exprs = "double(NULL) AS min_value, double(NULL) AS max_value"
        if isinstance(field.dataType, NumericType):
            input_exprs.append(f"double({column}) AS number_{i}")
            min_max_exprs = (
                f"min(number_{i}) AS min_value, max(number_{i}) AS max_value"
            )
        profile_exprs.append(f"""struct(
            {parsing.quote_literal(field.name)} AS column_name,
            count(*) AS row_count,
            count(*) - count(hash_{i}) AS null_count,
            {min_max_exprs},
            hll_sketch_estimate(hll_sketch_agg(hash_{i}, {SKETCH_BITS})) AS distinct_estimate
        )""")
    return (
        df.selectExpr(*input_exprs)
        .selectExpr(f"array({', '.join(profile_exprs)}) AS profiles")
        .select(F.lit(table).alias("table_name"), F.inline("profiles"))
    )
