"""Test exact fits against NumPy, and trained models for holdout quality and data leakage."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from rosterlake.dataset import Dataset
from rosterlake.errors import RosterlakeError
from rosterlake.models import classifier, propensity, queries, regressions, segments
from rosterlake.models.training_effect import estimate_training_effect
from rosterlake.operators import kmeans
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.sources.layouts import EXPORTS
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    read_table,
    staged,
    collect_tuples,
    write_tables,
)

SERVICE_METRICS = [
    "customer_satisfaction",
    "nps_score",
    "waste_percentage",
    "on_time_delivery",
]


@pytest.fixture(params=["large_sample", "sample", "messy"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_as_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return run_reference_sql(data_dir, name).to_pandas(date_as_object=False)


def to_row_tuples(table: pd.DataFrame) -> list[tuple]:
    return list(table.astype(object).where(table.notna(), None).itertuples(name=None))


def employee_means_2023(reviews: pd.DataFrame, measure: str) -> pd.DataFrame:
    return reviews[reviews.year == 2023].groupby("employee_id")[[measure]].mean()


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = scores[labels].to_numpy()
    negatives = scores[~labels].to_numpy()
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def assert_beats_baseline(
    predictions: pd.DataFrame, baseline: pd.Series, report_dir
) -> None:
    """Check the reported AUCs and, given enough data, calibration and AUC against the baseline.

    The last two columns of ``predictions`` must be the label and its predicted probability.
    """
    assert predictions.iloc[:, -1].between(0, 1).all()
    baseline = baseline.dropna()
    labels, probabilities = (
        predictions.loc[baseline.index].iloc[:, column] for column in (-2, -1)
    )
    expected_aucs = {
        "model": auc(probabilities, labels),
        "baseline": auc(baseline, labels),
    }
    reported_aucs = {
        row["scorer"]: row["auc"] for row in read_table(report_dir, "quality")
    }
    assert reported_aucs == pytest.approx(expected_aucs)
    if labels.value_counts().min() >= 200:
        assert expected_aucs["model"] >= expected_aucs["baseline"] - 0.03
        assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.05)


def copy_exports_with_edits(data_dir: str, output_dir, **edits) -> str:
    """Copy the exports, applying each function in ``edits`` to the rows of the named table."""
    tables = {table: read_table(data_dir, table) for table in EXPORTS}
    edited = {
        table: [edit(row) for row in tables[table]] for table, edit in edits.items()
    }
    assert all(repr(edited[table]) != repr(tables[table]) for table in edits)
    return write_tables(output_dir, **tables | edited)


def upset_2024_review(row: dict) -> dict:
    overrides = {
        "promotion_flag": "True",
        "performance_rating": 1.0,
        "employee_satisfaction": 1.0,
    }
    return row | overrides if (row["year_month"] or "").startswith("2024") else row


def test_holdout_year_does_not_leak_into_scores(spark, sample, tmp_path):
    def clear_exit_after_2023(row: dict) -> dict:
        exited_after_2023 = (row["exit_date"] or "").endswith(("/2024", "/2025"))
        return row | {"exit_date": None} if exited_after_2023 else row

    perturbed_dir = copy_exports_with_edits(
        sample,
        tmp_path,
        monthly_performance=upset_2024_review,
        employees=clear_exit_after_2023,
    )
    scorers = {
        "probability": queries.promotion_likelihood,
        "risk": queries.attrition_risk,
    }
    for score_column, query in scorers.items():
        before, after = (
            collect_tuples(query(spark, d), "employee_id", score_column)
            for d in (sample, perturbed_dir)
        )
        assert sorted(before) == sorted(after)


def test_reloaded_model_reproduces_scores(spark, sample, tmp_path):
    scored_df = queries.attrition_risk(spark, sample, str(tmp_path))
    model = PipelineModel.load(str(tmp_path / "attrition_risk" / "model"))
    data = Dataset(spark, sample)
    examples = propensity.build_attrition_examples(
        data.roster, data.reviews, 2024
    ).where("year = 2023")
    rescored_df = classifier.predict(model, examples, "risk")
    assert_same_rows(
        collect_tuples(rescored_df, "employee_id", "risk"),
        collect_tuples(scored_df, "employee_id", "risk"),
    )


@pytest.mark.parametrize(
    ("second_predictor", "rating", "expected"),
    [
        (lambda x: x * x, lambda x: 1 + 2 * x, [1.0, 2.0, 0.0, 1.0]),
        (lambda x: x * x, lambda x: 3.3, [3.3, 0.0, 0.0, None]),
        (lambda x: 0.1 * x + 7, lambda x: x % 3, [None] * 4),
        (lambda x: 0.1, lambda x: x % 3, [None] * 4),
    ],
    ids=["exact", "constant rating", "collinear", "constant predictor"],
)
def test_rating_drivers_on_degenerate_rows(spark, second_predictor, rating, expected):
    rows = [(x, second_predictor(x), rating(x)) for x in map(float, range(23))]
    fact = create_local_dataframe(
        spark, rows, "a DOUBLE, b DOUBLE, performance_rating DOUBLE"
    )
    expected_rows = [
        (*term, 23, expected[-1]) for term in zip(["intercept", "a", "b"], expected)
    ]
    assert_same_rows(regressions.rating_drivers(fact, ["a", "b"]), expected_rows)


def expected_pay_by_numpy(data_dir: str) -> list[tuple]:
    categorical_columns = list(regressions.PAY_CATEGORICAL_FEATURES)
    employees = query_as_pandas(data_dir, "roster").dropna(
        subset=[*categorical_columns, "tenure_days"]
    )
    employees = employees[employees.is_active & (employees.base_salary_annual > 0)]
    design_matrix = np.column_stack(
        [pd.get_dummies(employees[categorical_columns]), employees.tenure_days / 1000]
    )
    pay = employees.base_salary_annual
    expected_pay = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(pay))[0]
    )
    return list(zip(employees.employee_id, pay, expected_pay, pay / expected_pay))


def test_expected_pay(spark, data_dir):
    assert_same_rows(
        queries.expected_pay_gaps(spark, data_dir), expected_pay_by_numpy(data_dir)
    )


def test_expected_pay_with_too_many_categories_for_direct_solver(spark, sample):
    fitted = regressions.estimate_expected_pay(
        Dataset(spark, sample).roster, max_direct_terms=0
    )
    assert_same_rows(fitted, expected_pay_by_numpy(sample))


def best_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(100):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_store_segments(spark, data_dir, tmp_path):
    outcomes = query_as_pandas(data_dir, "stage_business_outcomes")
    features = outcomes.groupby("store_id")[SERVICE_METRICS].mean().dropna()
    features = features[
        features.index.isin(query_as_pandas(data_dir, "stage_stores").store_id)
    ]
    segments_df = queries.store_segments(spark, data_dir, str(tmp_path))
    assert_same_rows(segments_df.drop("segment"), to_row_tuples(features))

    assignments = features.index.map(
        dict(collect_tuples(segments_df, "store_id", "segment"))
    ).to_numpy()
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    assert set(assignments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == assignments
    ).mean() >= 0.98
    assert ((points - centroids[assignments]) ** 2).sum() <= 1.1 * best_kmeans_cost(
        points
    )

    segment_sizes = {
        row["segment"]: row["stores"]
        for row in read_table(tmp_path, "segment_profiles")
    }
    assert segment_sizes == dict(enumerate(np.bincount(assignments)))
    data = Dataset(spark, data_dir)
    rerun_df = segments.segment_stores(
        data.store_list, data.outcomes.repartition(5), seed=42
    )
    assert_same_rows(rerun_df, segments_df)


@pytest.mark.parametrize("slip", [1e6, 1e7, 3e7])
def test_no_segment_is_empty_with_extreme_outlier(spark, slip):
    waste = {f"S{i}": float(i) for i in range(30)} | {"slip": slip}
    default_metrics = dict.fromkeys(SERVICE_METRICS, 1.0)
    rows = [
        default_metrics | {"store_id": store, "waste_percentage": pct}
        for store, pct in waste.items()
    ]
    stores = staged(spark, "stores", [{"store_id": store} for store in waste])
    segments_df = segments.segment_stores(
        stores, staged(spark, "business_outcomes", rows), seed=1
    )
    sizes = sorted(
        size
        for (size,) in collect_tuples(segments.describe_segments(segments_df), "stores")
    )
    assert (
        sizes[0] == 1 and all(9 <= size <= 11 for size in sizes[1:]) and len(sizes) == 4
    )


def test_sales_forecast(spark, data_dir, tmp_path):
    outcomes = (
        run_reference_sql(data_dir, "stage_business_outcomes")
        .to_pandas()
        .dropna(subset="sales_actual")
    )
    sales = outcomes.groupby(["store_id", "year_month"]).sales_actual.sum().to_dict()
    expected = [
        (
            store,
            month,
            sales.get((store, month)),
            sales.get((store, month.replace(year=2023))),
        )
        for store in {store for store, month in sales if month < date(2024, 7, 1)}
        for month in (date(2024, month_number, 1) for month_number in range(7, 13))
    ]
    forecasts = queries.store_sales_forecast(spark, data_dir, str(tmp_path))
    assert_same_rows(forecasts.drop("forecast_sales"), expected)

    forecasts = forecasts.toArrow().to_pandas()
    assert forecasts.forecast_sales.between(0, 1e12).all()
    complete_rows = forecasts.dropna()
    predictions = {
        "model": complete_rows.forecast_sales,
        "baseline": complete_rows.sales_year_before,
    }
    errors = {
        name: (predicted - complete_rows.actual_sales).abs().sum()
        for name, predicted in predictions.items()
    }
    report = read_table(tmp_path / "store_sales_forecast", "quality")
    assert {row["scorer"]: row["absolute_error"] for row in report} == pytest.approx(
        errors
    )
    assert errors["model"] < errors["baseline"] or len(complete_rows) < 200


def test_holdout_months_do_not_leak_into_forecast(spark, sample, tmp_path):
    holdout_months = {
        f"2024-{month:{fmt}}" for month in range(7, 13) for fmt in ("d", "02d")
    }

    def perturb_sales(row: dict) -> dict:
        return (
            row | {"sales_actual": 1.0} if row["year_month"] in holdout_months else row
        )

    def collect_forecasts(data_dir: str) -> list[tuple]:
        forecast_df = queries.store_sales_forecast(spark, data_dir)
        return sorted(
            collect_tuples(forecast_df, "store_id", "year_month", "forecast_sales")
        )

    assert collect_forecasts(sample) == collect_forecasts(
        copy_exports_with_edits(sample, tmp_path, business_outcomes=perturb_sales)
    )


def test_recovers_true_training_effect_despite_ability_and_seasonal_confounding(spark):
    rng, reviews = random.Random(1), []
    for employee in range(400):
        ability, previous_hours = rng.random(), 0.0
        for month in range(employee % 5, 24):
            is_peak = month % 12 == 10
            hours = 20 * ability + 10 * rng.random() + 8 * is_peak
            rating = (
                1
                + 2 * ability
                + 0.02 * previous_hours
                + 0.5 * is_peak
                + rng.gauss(0, 0.1)
            )
            previous_hours = hours
            year_month = f"{2022 + month // 12}-{month % 12 + 1}"
            review = {"employee_id": f"E{employee}", "year_month": year_month}
            if rng.random() < 0.95:
                reviews.append(
                    review | {"training_hours": hours, "performance_rating": rating}
                )

    effects = estimate_training_effect(
        staged(spark, "monthly_performance", reviews)
    ).collect()
    assert sorted(row.months_later for row in effects) == [-1, 0, 1, 2, 3]
    for row in effects:
        true_effect = 0.2 if row.months_later == 1 else 0.0
        assert 0.003 < row.standard_error < 0.015
        assert abs(row.effect - true_effect) < 3 * row.standard_error
        assert row.naive_effect > true_effect + 0.4
        assert row.employee_months + row.months_left_out == len(reviews)
        assert row.naive_months > row.employee_months
        assert row.months_later != 0 or row.naive_months == len(reviews)


def test_kmeans_raises_on_non_convergence(spark, monkeypatch):
    def shift_centroids(points, coordinates, centroids, sizes):
        return centroids + 1, sizes

    monkeypatch.setattr(kmeans, "_refine", shift_centroids)
    with pytest.raises(RosterlakeError, match="did not settle"):
        kmeans.fit_centres(
            spark.range(4).selectExpr("double(id) AS x"), ["x"], k=2, seed=0
        )
