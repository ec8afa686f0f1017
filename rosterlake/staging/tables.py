"""Staging: parse raw columns and add derived columns without dropping or shuffling rows.

The same functions handle exports, uploads and streams. Columns not defined in the layout are
passed through.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions import parsing
from rosterlake.functions.measures import age_band
from rosterlake.functions.numbers import percentage, round_half_even
from rosterlake.operators.keyed import first_per_key, drop_nulls
from rosterlake.sources import layouts
from rosterlake.sources.layouts import ROW_NUMBER, Kind, Layout

_PARSERS = {
    Kind.TEXT: parsing.text,
    Kind.DATE: parsing.day_first_date,
    Kind.MONTH: parsing.month_start,
    Kind.FLAG: parsing.flag,
    Kind.DOUBLE: parsing.without_nan,
}
_FALLBACK_KINDS = {"string": Kind.TEXT, "double": Kind.DOUBLE}


def stage_employees(raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Parse employee columns and add ``is_active``, ``tenure_days`` and ``age_band``.

    An employee is active if they have no parseable exit date, so a future exit date counts as
    inactive. Tenure ends at the exit date, or at ``as_of`` (today by default) if there is none.
    """
    parsed_df = _parse_columns(raw, layouts.EMPLOYEES).withColumn(
        "is_active", F.isnull("exit_date")
    )
    return with_tenure(parsed_df, as_of or date.today()).withColumn(
        "age_band", age_band("age")
    )


def with_tenure(employees_df: DataFrame, as_of: date) -> DataFrame:
    """Set ``tenure_days`` to the days from hire to exit, or to ``as_of`` if there is no exit."""
    end_date = F.coalesce("exit_date", F.lit(as_of))
    return employees_df.withColumn("tenure_days", F.datediff(end_date, "hire_date"))


def stage_stores(raw: DataFrame) -> DataFrame:
    """Normalise missing values and parse the opening date."""
    return _parse_columns(raw, layouts.STORES)


def stage_monthly_performance(raw: DataFrame) -> DataFrame:
    """Parse the month and both flags (true if missing), and add ``year`` and ``month``."""
    return _with_year_and_month(_parse_columns(raw, layouts.MONTHLY_PERFORMANCE))


def stage_role_kpis(raw: DataFrame) -> DataFrame:
    """Parse the month and add ``year`` and ``month``. The three KPI slots stay in wide format."""
    return _with_year_and_month(_parse_columns(raw, layouts.ROLE_KPIS))


def stage_business_outcomes(raw: DataFrame) -> DataFrame:
    """Parse the month, and add ``year``, ``month`` and sales as a percentage of the target."""
    achievement_pct = round_half_even(percentage("sales_actual", "sales_target"), 2)
    outcomes_df = _with_year_and_month(_parse_columns(raw, layouts.BUSINESS_OUTCOMES))
    return outcomes_df.withColumn("sales_achievement_pct", achievement_pct)


def stage(table: str, raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Apply the staging function for the given table name."""
    staging_functions = {
        "employees": lambda df: stage_employees(df, as_of),
        "stores": stage_stores,
        "monthly_performance": stage_monthly_performance,
        "role_kpis": stage_role_kpis,
        "business_outcomes": stage_business_outcomes,
    }
    return staging_functions[table](raw)


def deduplicate_by_id(staged_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row per ID in source order, dropping rows with a null ID."""
    return first_per_key(drop_nulls(staged_df, id_column), [id_column], [ROW_NUMBER])


def _parse_columns(raw: DataFrame, layout: Layout) -> DataFrame:
    layout.require_columns(raw.columns, layout.name)
    expressions = []
    for name, sql_type in raw.dtypes:
        parser = _PARSERS.get(layout.columns.get(name) or _FALLBACK_KINDS.get(sql_type))
        column = parsing.quote_identifier(name)
        expressions.append(f"{parser(column)} AS {column}" if parser else column)
    return raw.selectExpr(*expressions)


def _with_year_and_month(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"year": F.year("year_month"), "month": F.month("year_month")}
    )
