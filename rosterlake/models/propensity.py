"""Propensity models for promotion and attrition within one year.

An example is one employee at year end: features from that year's reviews, labelled with the next
year's ``outcome``. To predict year Y, the model trains on examples from Y-2, whose labels are
complete, and scores examples from Y-1. No data from Y leaks into the model, so that year is a
true holdout.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rosterlake.concurrency import run_concurrently
from rosterlake.functions.measures import MEASURE_RANGES
from rosterlake.models import classifier
from rosterlake.operators.keyed import drop_nulls
from rosterlake.sources.workspace import checkpoint, save

# Measures whose yearly means are used as features. Values outside these bounds are excluded.
_VALID_RANGES = {
    "performance_rating": MEASURE_RANGES["performance_rating"],
    "employee_satisfaction": MEASURE_RANGES["employee_satisfaction"],
    "engagement_index": (0, 10),
    "manager_evaluation": (0, 5),
    "overtime_hours": (0, 200),
    "absenteeism_days": (0, 31),
}

PROMOTION_FEATURES = (
    *_VALID_RANGES,
    "productivity_index",
    "was_promoted",
    "reviewed_lately",
)
ATTRITION_FEATURES = (*_VALID_RANGES, "satisfaction_drift", "log_tenure")


def build_promotion_examples(
    reviews: DataFrame, kpis: DataFrame, year: int
) -> DataFrame:
    """Build one example per rated employee for each of the two years before ``year``.

    The employee export is excluded because its level, pay and exit fields would leak the label.
    """
    yearly_features = _group_by_employee_year(reviews, year - 2, year).agg(
        *_in_range_mean_aggs(_VALID_RANGES),
        F.avg("performance_rating").alias("rating"),
        F.max(F.expr("double(promotion_flag)")).alias("was_promoted"),
        F.expr("double(max(month) = 12)").alias("reviewed_lately"),
    )
    productivity = _group_by_employee_year(kpis, year - 2, year - 1).agg(
        *_in_range_mean_aggs(
            {"productivity_index": MEASURE_RANGES["productivity_index"]}
        )
    )
    next_year = Window.partitionBy("employee_id").orderBy("year").rangeBetween(1, 1)
    examples = yearly_features.withColumn(
        "outcome", F.max("was_promoted").over(next_year).eqNullSafe(1)
    )
    return (
        drop_nulls(examples, "rating")
        .filter(F.col("year") < year)
        .join(productivity, ["employee_id", "year"], "left")
    )


def build_attrition_examples(
    roster: DataFrame, reviews: DataFrame, year: int
) -> DataFrame:
    """Build one example per employee active at the end of each of the two years before ``year``."""
    satisfaction = _null_if_out_of_range(
        "employee_satisfaction", MEASURE_RANGES["employee_satisfaction"]
    )
    q4_satisfaction = F.avg(F.when(F.col("month") >= 10, satisfaction))
    features = _group_by_employee_year(reviews, year - 2, year - 1).agg(
        *_in_range_mean_aggs(_VALID_RANGES),
        F.avg("employee_satisfaction").alias("satisfaction"),
        (q4_satisfaction - F.avg(satisfaction)).alias("satisfaction_drift"),
    )
    active_at_year_end = (
        roster.withColumn("year", F.explode(F.lit([year - 2, year - 1])))
        .filter(
            "year(hire_date) <= year AND (exit_date IS NULL OR year(exit_date) > year)"
        )
        .selectExpr(
            "employee_id",
            "year",
            "log1p(datediff(make_date(year, 12, 31), hire_date)) AS log_tenure",
            "year(exit_date) <=> year + 1 AS outcome",
        )
    )
    return active_at_year_end.join(features, ["employee_id", "year"], "left")


def train_and_score(
    examples: DataFrame,
    feature_cols: Sequence[str],
    year: int,
    baseline: Column,
    folder: str,
) -> DataFrame:
    """Train on ``year - 2`` and return the ``year - 1`` examples with a predicted ``probability``.

    The fitted pipeline is saved to ``<folder>/model`` for ``PipelineModel.load``. The holdout
    ROC AUC of the model and of ``baseline`` is written to ``<folder>/quality.parquet``.
    """
    examples = checkpoint(examples)
    model = classifier.train(examples.filter(F.col("year") == year - 2), feature_cols)
    scored = classifier.predict(
        model, examples.filter(F.col("year") == year - 1), "probability"
    )
    scored = checkpoint(scored)
    scorers = {"model": F.col("probability"), "baseline": baseline}
    metrics = classifier.area_under_roc(scored, scorers)
    write_tasks = [
        partial(model.write().overwrite().save, f"{folder}/model"),
        partial(save, metrics, "quality", folder),
    ]
    run_concurrently(examples.sparkSession, write_tasks)
    return scored


def _group_by_employee_year(
    monthly_df: DataFrame, start_year: int, end_year: int
) -> GroupedData:
    filtered = monthly_df.filter(F.col("year").isin(*range(start_year, end_year + 1)))
    return drop_nulls(filtered, "employee_id").groupBy("employee_id", "year")


def _null_if_out_of_range(measure: str, bounds: tuple[int, int]) -> Column:
    return F.expr(f"if({measure} BETWEEN {bounds[0]} AND {bounds[1]}, {measure}, NULL)")


def _in_range_mean_aggs(ranges: Mapping[str, tuple[int, int]]) -> list[Column]:
    return [
        F.avg(_null_if_out_of_range(name, bounds)).alias(name)
        for name, bounds in ranges.items()
    ]
