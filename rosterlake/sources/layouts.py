"""Schema definitions for the five raw exports and the three feeds."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from enum import Enum

from rosterlake.errors import MissingColumnsError

ROW_NUMBER = "row_no"


class Kind(Enum):
    """Logical type of a raw column. Dates, months and flags remain strings until staging."""

    TEXT = "text"
    DATE = "date"
    MONTH = "month"
    FLAG = "flag"
    INT = "int"
    BIGINT = "bigint"
    DOUBLE = "double"

    @property
    def is_number(self) -> bool:
        return self in (Kind.INT, Kind.BIGINT, Kind.DOUBLE)

    @property
    def raw_type(self) -> str:
        return self.name if self.is_number else "STRING"


@dataclass(frozen=True)
class Layout:
    """Schema definition for a raw export.

    Attributes:
        name: Name of both the raw and the staged table.
        columns: Business columns, in order.
        key: Natural key columns. Uniqueness and non-nullability are not enforced.
        numbered: Whether rows have a ``row_no``, used as the tiebreaker for duplicate keys.
    """

    name: str
    columns: Mapping[str, Kind]
    key: tuple[str, ...]
    numbered: bool = False

    @property
    def stored_columns(self) -> dict[str, Kind]:
        """The business columns, preceded by ``row_no`` if the export has one."""
        row_number_column = {ROW_NUMBER: Kind.BIGINT} if self.numbered else {}
        return {**row_number_column, **self.columns}

    @property
    def schema(self) -> str:
        """The raw table's schema as a DDL string."""
        return ", ".join(
            f"{name} {kind.raw_type}" for name, kind in self.stored_columns.items()
        )

    def require_columns(self, actual_columns: Collection[str], source: str) -> None:
        """Raise ``MissingColumnsError`` listing any business columns missing from the source."""
        if missing_columns := [
            name for name in self.columns if name not in actual_columns
        ]:
            raise MissingColumnsError(
                f"{source} lacks the columns {', '.join(missing_columns)}"
            )


EMPLOYEES = Layout(
    "employees",
    {
        "employee_id": Kind.TEXT,
        "full_name": Kind.TEXT,
        "age": Kind.INT,
        "education_level": Kind.TEXT,
        "hire_date": Kind.DATE,
        "exit_date": Kind.DATE,
        "department": Kind.TEXT,
        "job_role": Kind.TEXT,
        "job_level": Kind.TEXT,
        "employment_type": Kind.TEXT,
        "base_salary_annual": Kind.DOUBLE,
        "store_location": Kind.TEXT,
        "store_location_latitude": Kind.DOUBLE,
        "store_location_longitude": Kind.DOUBLE,
        "store_id": Kind.TEXT,
        "manager_id": Kind.TEXT,
        "manager_name": Kind.TEXT,
        "manager_status": Kind.TEXT,
    },
    key=("employee_id",),
    numbered=True,
)

STORES = Layout(
    "stores",
    {
        "store_id": Kind.TEXT,
        "store_name": Kind.TEXT,
        "city": Kind.TEXT,
        "city_latitude": Kind.DOUBLE,
        "city_longitude": Kind.DOUBLE,
        "store_type": Kind.TEXT,
        "opening_date": Kind.DATE,
    },
    key=("store_id",),
    numbered=True,
)

MONTHLY_PERFORMANCE = Layout(
    "monthly_performance",
    {
        "employee_id": Kind.TEXT,
        "year_month": Kind.MONTH,
        "performance_rating": Kind.DOUBLE,
        "training_hours": Kind.DOUBLE,
        "overtime_hours": Kind.DOUBLE,
        "absenteeism_days": Kind.DOUBLE,
        "promotion_flag": Kind.FLAG,
        "salary_increase_flag": Kind.FLAG,
        "monthly_bonus": Kind.DOUBLE,
        "benefits_cost": Kind.DOUBLE,
        "employee_satisfaction": Kind.DOUBLE,
        "engagement_index": Kind.DOUBLE,
        "manager_evaluation": Kind.DOUBLE,
    },
    key=("employee_id", "year_month"),
)

ROLE_KPIS = Layout(
    "role_kpis",
    {
        "employee_id": Kind.TEXT,
        "year_month": Kind.MONTH,
        "kpi_1_value": Kind.DOUBLE,
        "kpi_1_name": Kind.TEXT,
        "kpi_2_value": Kind.DOUBLE,
        "kpi_2_name": Kind.TEXT,
        "kpi_3_value": Kind.DOUBLE,
        "kpi_3_name": Kind.TEXT,
        "productivity_index": Kind.DOUBLE,
    },
    key=("employee_id", "year_month"),
)

BUSINESS_OUTCOMES = Layout(
    "business_outcomes",
    {
        "store_id": Kind.TEXT,
        "department": Kind.TEXT,
        "year_month": Kind.MONTH,
        "sales_target": Kind.BIGINT,
        "sales_actual": Kind.DOUBLE,
        "customer_satisfaction": Kind.DOUBLE,
        "nps_score": Kind.DOUBLE,
        "waste_percentage": Kind.DOUBLE,
        "on_time_delivery": Kind.DOUBLE,
    },
    key=("store_id", "department", "year_month"),
)

EXPORTS = {
    layout.name: layout
    for layout in (EMPLOYEES, STORES, MONTHLY_PERFORMANCE, ROLE_KPIS, BUSINESS_OUTCOMES)
}

# Feeds use at-least-once delivery: exact duplicates may arrive with the same ID (first column).
FEED_SCHEMAS = {
    "employee_changes": (
        "change_id BIGINT, recorded_at TIMESTAMP_NTZ, employee_id STRING, change_type STRING, "
        "effective_date DATE, department STRING, job_role STRING, job_level STRING, "
        "base_salary_annual DOUBLE, store_id STRING, manager_id STRING"
    ),
    "performance_corrections": (
        "correction_id BIGINT, received_at TIMESTAMP_NTZ, withdrawn BOOLEAN, "
        + MONTHLY_PERFORMANCE.schema
    ),
    "upload_files": (
        "file_id BIGINT, received_at TIMESTAMP_NTZ, layout STRING, file_name STRING, "
        "csv_text STRING"
    ),
}

SCHEMAS = {**{name: layout.schema for name, layout in EXPORTS.items()}, **FEED_SCHEMAS}
