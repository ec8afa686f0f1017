"""Fit and apply the models to a data folder.

Models and their evaluation metrics are written under ``output_dir``, which defaults to a new
subfolder of the shared folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.dataset import DEFAULT_SEED, EXPORT_DATE, Dataset
from rosterlake.models import forecast, propensity, regressions, segments
from rosterlake.models.training_effect import estimate_training_effect
from rosterlake.sources.workspace import resolve_output_folder, save

# The latest year and half year of the exports, held out for evaluation.
HELD_OUT_YEAR = 2024
HELD_OUT_FROM = date(2024, 7, 1)


def promotion_likelihood(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = HELD_OUT_YEAR,
) -> DataFrame:
    """Predict each employee's promotion probability and evaluate on a held-out year."""
    dataset = Dataset(spark, data_dir)
    scored = propensity.train_and_score(
        propensity.build_promotion_examples(dataset.reviews, dataset.kpis, year),
        propensity.PROMOTION_FEATURES,
        year,
        baseline=F.col("rating"),
        folder=f"{resolve_output_folder(spark, output_dir)}/promotion_likelihood",
    )
    return scored.selectExpr(
        "employee_id",
        f"rating AS rating_{year - 1}",
        f"outcome AS promoted_{year}",
        "probability",
    )


def attrition_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = HELD_OUT_YEAR,
) -> DataFrame:
    """Predict each employee's attrition risk and evaluate on a held-out year."""
    dataset = Dataset(spark, data_dir)
    scored = propensity.train_and_score(
        propensity.build_attrition_examples(dataset.roster, dataset.reviews, year),
        propensity.ATTRITION_FEATURES,
        year,
        baseline=-F.col("satisfaction"),
        folder=f"{resolve_output_folder(spark, output_dir)}/attrition_risk",
    )
    return scored.selectExpr(
        "employee_id",
        f"satisfaction AS satisfaction_{year - 1}",
        f"outcome AS left_{year}",
        "probability AS risk",
    )


def rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple linear regression of performance rating on six measures."""
    return regressions.rating_drivers(Dataset(spark, data_dir).fact)


def expected_pay_gaps(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Compare each active employee's salary with the expected salary for their job and tenure."""
    return regressions.estimate_expected_pay(Dataset(spark, data_dir, as_of).roster)


def training_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the causal effect of training on later ratings, controlling for ability."""
    return estimate_training_effect(Dataset(spark, data_dir).reviews)


def store_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster stores into four segments by their service measures and save segment profiles."""
    dataset = Dataset(spark, data_dir)
    segmented = segments.segment_stores(dataset.store_list, dataset.outcomes, seed)
    save(segments.describe_segments(segmented), "segment_profiles", output_dir)
    return segmented


def store_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date = HELD_OUT_FROM,
) -> DataFrame:
    """Forecast six months of sales per store and evaluate against a seasonal naive baseline."""
    folder = f"{resolve_output_folder(spark, output_dir)}/store_sales_forecast"
    outcomes = Dataset(spark, data_dir).outcomes
    forecasts = save(
        forecast.forecast_sales(outcomes, first_month), "forecasts", folder
    )
    save(forecast.compute_forecast_errors(forecasts), "quality", folder)
    return forecasts
