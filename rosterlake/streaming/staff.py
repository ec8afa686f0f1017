"""Headcount and staff movements from a stream of ``employee_changes``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.numbers import total
from rosterlake.history.job_history import change_precedence_order
from rosterlake.operators.joins import join_null_safe
from rosterlake.operators.keyed import first_per_key
from rosterlake.sources.stored_tables import StoredTable, hash_partition_expr
from rosterlake.sources.workspace import cached
from rosterlake.streaming.live_table import LiveTable

MOVEMENT_TYPES = ("hire", "promotion", "transfer", "exit")
BACKDATED_AFTER_DAYS = 30

_EMPLOYEE_KEY = ["employee_id"]
_TEAM_KEY = ("store_id", "department")
_WEEK_KEY = ("week_start", "department")


class LiveHeadcount(LiveTable):
    """Headcount and payroll per store and department.

    Each employee's highest-precedence change is stored twice: partitioned by employee for lookups,
    and by store for team aggregation. A micro-batch recomputes only its employees' previous and
    current teams, reading the ``buckets`` of their stores. Recomputing instead of applying deltas
    keeps rounding errors and mistyped salaries from persisting in the payroll totals.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, root)
        by_employee, by_store = (
            hash_partition_expr(spark, key, buckets)
            for key in ("employee_id", "store_id")
        )
        self._positions = StoredTable(spark, f"{root}/positions", by_employee)
        self._members = StoredTable(spark, f"{root}/members", by_store)
        self._teams = StoredTable(spark, f"{root}/headcount", by_store)

    def read(self) -> DataFrame:
        return self._teams.read()

    def _updates(self, changes: DataFrame) -> DataFrame:
        return changes.drop("job_role", "job_level", "manager_id")

    def _create(self, empty_batch: DataFrame) -> None:
        self._positions.create(empty_batch.schema)
        self._members.fill_once(self._positions.read())
        self._teams.create(_team_totals(empty_batch).schema)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        employee_buckets = self._positions.partitions_of(batch)
        previous = join_null_safe(
            self._positions.read(employee_buckets),
            batch.select(_EMPLOYEE_KEY),
            _EMPLOYEE_KEY,
            "left_semi",
        )
        with (
            cached(
                first_per_key(
                    previous.unionByName(batch),
                    _EMPLOYEE_KEY,
                    change_precedence_order(),
                )
            ) as current,
            cached(
                previous.unionByName(current).select(*_EMPLOYEE_KEY, *_TEAM_KEY)
            ) as affected_keys,
        ):
            store_buckets = self._members.partitions_of(affected_keys)
            self._members.upsert(
                current,
                [*_EMPLOYEE_KEY, "store_id"],
                store_buckets,
                replacing=affected_keys,
            )
            affected_teams = affected_keys.select(*_TEAM_KEY).distinct()
            members = join_null_safe(
                self._members.read(store_buckets),
                affected_teams,
                _TEAM_KEY,
                "left_semi",
            )
            self._teams.upsert(
                _team_totals(members), _TEAM_KEY, replacing=affected_teams
            )
            # Upsert positions last: a retry needs the old ones to find employees' previous teams.
            self._positions.upsert(current, _EMPLOYEE_KEY, employee_buckets)


class LiveWeeklyMovements(LiveTable):
    """Hires, promotions, transfers and exits per week and department, deduplicated by change id.

    Seen change ids and running counts are kept in streaming state. The table grows only with
    the number of weeks and departments, so it is not partitioned.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._weeks = StoredTable(spark, f"{root}/weeks")

    def read(self) -> DataFrame:
        return self._weeks.read()

    def _updates(self, changes: DataFrame) -> DataFrame:
        delay_days = F.datediff(F.to_date("recorded_at"), "effective_date")
        movements = changes.filter(F.col("change_type").isin(*MOVEMENT_TYPES)).select(
            "change_id",
            "change_type",
            "department",
            F.trunc("effective_date", "week").alias("week_start"),
            (delay_days > BACKDATED_AFTER_DAYS).alias("is_backdated"),
        )
        return (
            movements.dropDuplicates(["change_id"])
            .groupBy(*_WEEK_KEY)
            .agg(
                *(
                    F.expr(f"count_if(change_type = '{change_type}') AS {change_type}s")
                    for change_type in MOVEMENT_TYPES
                ),
                F.count_if("is_backdated").alias("backdated"),
            )
        )

    def _create(self, empty_batch: DataFrame) -> None:
        self._weeks.create(empty_batch.schema)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self._weeks.upsert(batch, _WEEK_KEY)


def _team_totals(positions: DataFrame) -> DataFrame:
    active_employees = positions.filter("change_type NOT IN ('exit', 'erase')")
    return active_employees.groupBy(*_TEAM_KEY).agg(
        F.count("*").alias("headcount"),
        total("base_salary_annual").alias("annual_payroll"),
    )
