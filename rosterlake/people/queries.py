"""Workforce analytics queries that run against a data directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.dataset import DEFAULT_SEED, EXPORT_DATE, Dataset
from rosterlake.history.job_history import job_history
from rosterlake.people import extracts, organisation, pay, retention, surveys
from rosterlake.sources.layer import Layer
from rosterlake.sources.workspace import resolve_output_folder, store

logger = logging.getLogger(__name__)

SECRET_SETTING = "spark.rosterlake.secret"
SAMPLE_SECRET = "for sample data only"


def monthly_headcount_flow(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Report monthly headcount, hires, exits and turnover per department."""
    return retention.headcount_flow(Dataset(spark, data_dir).roster, as_of)


def hire_cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Report retention of each quarterly hire cohort at 90, 180, 365 and 730 days."""
    return retention.cohort_retention(Dataset(spark, data_dir).roster, as_of)


def tenure_survival(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Estimate tenure survival curves per department, treating current employees as censored."""
    return retention.tenure_survival(Dataset(spark, data_dir).roster, as_of)


def pre_exit_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare leavers' review measures with those of retained peers in the year before exit."""
    dataset = Dataset(spark, data_dir)
    return retention.pre_exit_signals(dataset.roster, dataset.reviews)


def pay_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each active employee's salary among peers in the same job level and department."""
    return pay.pay_position(Dataset(spark, data_dir).roster)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per job level and department."""
    return pay.salary_quantiles(Dataset(spark, data_dir).employees)


def turnover_and_pay_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report turnover and salary with all subtotals by department, level and employment type."""
    return pay.turnover_and_pay_cube(Dataset(spark, data_dir).employees)


def reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root of each employee's reporting chain and flag broken or cyclic chains."""
    return organisation.reporting_chains(Dataset(spark, data_dir).roster)


def org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up size, leavers and mean rating over each manager's direct and indirect reports."""
    dataset = Dataset(spark, data_dir)
    return organisation.org_rollup(dataset.roster, dataset.reviews)


def career_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency, time in role and pay change for each role transition."""
    return organisation.career_moves(job_history(Dataset(spark, data_dir).changes))


def approx_distinct_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, rolling 12-month and cumulative distinct employees per department."""
    return organisation.estimate_distinct_staff(Dataset(spark, data_dir).fact)


def staff_survey_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible 10% sample of active staff, stratified by store, with weights."""
    return surveys.survey_sample(Dataset(spark, data_dir).roster, seed)


def satisfaction_confidence_intervals(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate uncertainty in the department satisfaction ranking by bootstrapping employees."""
    dataset = Dataset(spark, data_dir)
    return surveys.satisfaction_intervals(dataset.roster, dataset.reviews, seed)


def pseudonymised_review_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
    min_group: int = extracts.MIN_GROUP_SIZE,
) -> DataFrame:
    """Publish pseudonymised reviews with k-anonymous quasi-identifiers (k = 5 by default).

    ``secret`` defaults to the ``spark.rosterlake.secret`` setting. If that is unset, it falls back
    to a public secret that is only suitable for sample data.
    """
    secret = secret or spark.conf.get(SECRET_SETTING, SAMPLE_SECRET)
    if secret == SAMPLE_SECRET:
        logger.warning(
            "Anyone can trace these pseudonyms; set %s for real data", SECRET_SETTING
        )
    dataset = Dataset(spark, data_dir)
    reviewed_employees = dataset.roster.join(
        dataset.reviews.select("employee_id").distinct(), "employee_id"
    )
    generalised = store(extracts.generalise(store(reviewed_employees), min_group))
    for level, count in sorted(generalised.groupBy("hidden_columns").count().collect()):
        status = (
            "withheld"
            if level == extracts.SUPPRESSED_LEVEL
            else f"released at level {level}"
        )
        logger.info("%d employees %s", count, status)

    layer = Layer(spark, resolve_output_folder(spark, output_dir))
    # Sort the output, since the source row order could be used to re-identify employees.
    sort_cols = [
        F.col("person_key"),
        F.col("year_month"),
        *map(F.col, extracts.MEASURES),
    ]
    layer.publish(
        "review_extract",
        extracts.review_extract(generalised, dataset.reviews, secret),
        sort_cols,
    )
    return layer.read("review_extract")
