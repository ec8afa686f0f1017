"""Business definitions used in reports: buckets, named means and the promotion score."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.numbers import round_aggregate

# Age bands as (label, min age, max age), both inclusive.
AGE_BANDS = (
    ("<25", 0, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55+", 55, 99),
)

# Monthly training hours as (label, exclusive min, inclusive max). Zero hours has no bucket.
TRAINING_BUCKETS = (
    ("0-5h", 0, 5),
    ("6-10h", 5, 10),
    ("11-20h", 10, 20),
    ("21-40h", 20, 40),
    ("40h+", 40, 200),
)

# Valid ranges assumed by the reports, as inclusive bounds.
MEASURE_RANGES = {
    "age": (0, 99),
    "performance_rating": (0, 5),
    "training_hours": (0, 200),
    "employee_satisfaction": (0, 10),
    "productivity_index": (0, 2),
}

# Maps each mean's output column to its source column.
MEAN_SOURCE_COLUMNS = {
    "avg_performance": "performance_rating",
    "avg_productivity": "productivity_index",
    "avg_satisfaction": "employee_satisfaction",
    "avg_engagement": "engagement_index",
    "avg_manager_eval": "manager_evaluation",
    "avg_training_hours": "training_hours",
    "avg_customer_satisfaction": "customer_satisfaction",
    "avg_nps_score": "nps_score",
    "avg_waste_pct": "waste_percentage",
    "avg_on_time_delivery": "on_time_delivery",
}

# Points, out of 100, that a mean at the top of its range contributes to the promotion score.
PROMOTION_WEIGHTS = {
    "avg_performance": 40,
    "avg_satisfaction": 30,
    "avg_productivity": 30,
}


def age_band(age: str) -> Column:
    """Return the age band label, or null if no band matches."""
    cases = (
        f"WHEN {age} BETWEEN {low} AND {high} THEN '{label}'"
        for label, low, high in AGE_BANDS
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def training_bucket(hours: str) -> Column:
    """Return the training hours bucket label, or null if no bucket matches."""
    cases = (
        f"WHEN {hours} > {low} AND {hours} <= {high} THEN '{label}'"
        for label, low, high in TRAINING_BUCKETS
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def is_in_range(measure: str) -> Column:
    """Check whether the measure is within its valid range. Null input returns null."""
    return F.col(measure).between(*MEASURE_RANGES[measure])


def means(*names: str, places: int | None = None) -> list[Column]:
    """Build mean aggregates for ``MEAN_SOURCE_COLUMNS`` keys, rounded if ``places`` is given."""
    return _named({name: F.avg(MEAN_SOURCE_COLUMNS[name]) for name in names}, places)


def partial_mean_aggs(*names: str) -> list[Column]:
    """Build ``<name>_sum`` and ``<name>_count`` aggregates for ``MEAN_SOURCE_COLUMNS`` keys."""
    return [
        F.expr(f"{agg_func}({MEAN_SOURCE_COLUMNS[name]}) AS {name}_{agg_func}")
        for name in names
        for agg_func in ("sum", "count")
    ]


def merge_partial_means(*names: str, places: int | None = None) -> list[Column]:
    """Build aggregates that merge ``partial_mean_aggs`` sums and counts into overall means."""
    merged = {
        name: F.expr(f"try_divide(sum({name}_sum), sum({name}_count))")
        for name in names
    }
    return _named(merged, places)


def promotion_score() -> Column:
    """Compute the unrounded weighted score from the three means, or null if any is null."""
    first_term, *other_terms = (
        F.col(name) / MEASURE_RANGES[MEAN_SOURCE_COLUMNS[name]][1] * weight
        for name, weight in PROMOTION_WEIGHTS.items()
    )
    return sum(other_terms, first_term)


def _named(averages: dict[str, Column], places: int | None) -> list[Column]:
    if places is not None:
        averages = {
            name: round_aggregate(mean, places) for name, mean in averages.items()
        }
    return [mean.alias(name) for name, mean in averages.items()]
