"""Store segmentation by customer, waste and delivery measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.measures import means
from rosterlake.functions.numbers import round_for_comparison
from rosterlake.functions.statistics import varies
from rosterlake.operators.keyed import group_by_non_null, drop_nulls
from rosterlake.operators.kmeans import fit_centres, nearest
from rosterlake.sources.workspace import checkpoint
from rosterlake.warehouse.views import SERVICE_MEANS


def segment_stores(
    stores: DataFrame, outcomes: DataFrame, seed: int, n_clusters: int = 4
) -> DataFrame:
    """Return the four mean service measures and the k-means ``segment`` of each listed store.

    Features are standardised first so that they carry equal weight. Segments are numbered from 0
    in descending order of customer satisfaction.
    """
    features = group_by_non_null(outcomes, "store_id").agg(*means(*SERVICE_MEANS))
    features = checkpoint(
        drop_nulls(features, *SERVICE_MEANS).join(stores, "store_id", "left_semi")
    )
    store_count, *moments = features.agg(
        F.count("*"),
        *(
            F.struct(F.avg(name), F.stddev_pop(name), varies(name, ignore_noise=True))
            for name in SERVICE_MEANS
        ),
    ).first()
    if not store_count:
        return features.withColumn("segment", F.lit(0))

    z_scores = {
        f"z_{name}": (
            (round_for_comparison(name) - mean) / stddev
            if has_variance and stddev > 0
            else F.lit(0.0)
        )
        for name, (mean, stddev, has_variance) in zip(SERVICE_MEANS, moments)
    }
    scaled_features = features.withColumns(z_scores)
    centres = fit_centres(scaled_features, list(z_scores), n_clusters, seed)
    sorted_centres = centres[(-centres[:, 0]).argsort(kind="stable")]
    segment = nearest(list(z_scores), sorted_centres)["number"]
    return scaled_features.select(*features.columns, segment.alias("segment"))


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the store count and feature means for each segment."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("stores"),
        *(F.avg(name).alias(name) for name in SERVICE_MEANS),
    )
