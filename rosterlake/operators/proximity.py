"""Geospatial radius aggregation that avoids an all-pairs join in dense areas.

Points are converted to unit vectors, so the poles and antimeridian need no special handling, and
are aggregated into cubic grid cells. A cell fully inside a point's radius contributes its totals,
and a cell fully outside is pruned. Only the point's own cell and cells that intersect the radius
boundary are subdivided, first into finer cells and finally into individual points.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.keyed import union_all
from rosterlake.sources.workspace import store

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
_CELLS_PER_SPLIT = 4
_SITES_PER_LEAF = 32

# Stop below a millimetre: finer cells cannot separate sites such as a pole at many longitudes.
_MIN_CELL_WIDTH = 1e-10


def totals_within_radius(
    points: DataFrame,
    radius_km: float,
    weight_cols: Sequence[str],
    leaf_size: int = _SITES_PER_LEAF,
) -> DataFrame:
    """Sum each weight within ``radius_km`` of every distinct ``latitude`` and ``longitude``.

    Uses great-circle distance and excludes points at the location itself.
    """
    chord_radius = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    sum_exprs = [F.sum(name).alias(name) for name in weight_cols]
    sites = store(
        points.groupBy("latitude", "longitude").agg(*sum_exprs).transform(_with_vector)
    )

    # The initial cell width is twice the radius, so each search spans two cells per axis.
    width = 2 * chord_radius
    candidates = sites.select("site")
    for axis in _AXES:
        low, high = (
            f"floor((site.{axis} {sign} {chord_radius!r}D) / {width!r}D)"
            for sign in "-+"
        )
        candidates = candidates.withColumn(
            axis, F.expr(f"explode(sequence({low}, {high}))")
        )
    candidates = candidates.select("site", F.struct(*_AXES).alias("cell"))

    partial_totals = []
    while width > _MIN_CELL_WIDTH and _has_crowded_cell(
        candidates, sites, width, leaf_size
    ):
        subcells = _aggregate_subcells(sites, width, weight_cols)
        refined = store(
            _refine_cell_pairs(
                candidates.join(subcells, "cell"),
                chord_radius,
                width / _CELLS_PER_SPLIT,
                weight_cols,
            )
        )
        partial_totals.append(refined.filter("cell IS NULL").drop("cell"))
        candidates = refined.filter("cell IS NOT NULL").select("site", "cell")
        width /= _CELLS_PER_SPLIT

    neighbours = sites.selectExpr(
        "site AS other", f"{_cell(width)} AS cell", *weight_cols
    )
    sq_distance = _squared_length(f"site.{axis} - other.{axis}" for axis in _AXES)
    close_pairs = candidates.join(neighbours, "cell").filter(
        f"site <> other AND {sq_distance} <= {chord_radius**2!r}D"
    )
    partial_totals.append(close_pairs.select("site", *weight_cols))
    return (
        union_all(partial_totals)
        .groupBy("site.latitude", "site.longitude")
        .agg(*sum_exprs)
    )


def _with_vector(places: DataFrame) -> DataFrame:
    site_expr = """struct(
        latitude,
        longitude,
        cos(radians(latitude)) * cos(radians(longitude)) AS x,
        cos(radians(latitude)) * sin(radians(longitude)) AS y,
        sin(radians(latitude)) AS z
    )"""
    return places.withColumn("site", F.expr(site_expr)).drop("latitude", "longitude")


def _cell(width: float) -> str:
    return "struct({})".format(
        ", ".join(f"floor(site.{a} / {width!r}D) AS {a}" for a in _AXES)
    )


def _squared_length(components: Iterable[str]) -> str:
    return " + ".join(f"({component}) * ({component})" for component in components)


def _has_crowded_cell(
    candidates: DataFrame, sites: DataFrame, width: float, leaf_size: int
) -> bool:
    cell_counts = sites.groupBy(F.expr(_cell(width)).alias("cell")).count()
    oversized_cells = cell_counts.filter(F.col("count") > leaf_size)
    return not oversized_cells.join(
        candidates.select("cell").distinct(), "cell"
    ).isEmpty()


def _aggregate_subcells(
    sites: DataFrame, width: float, weight_cols: Sequence[str]
) -> DataFrame:
    """Return the weight totals and bounding box of the sites in each non-empty subcell."""
    subcell = _cell(width / _CELLS_PER_SPLIT)
    return sites.groupBy(
        F.expr(f"{_cell(width)} AS cell"), F.expr(f"{subcell} AS part")
    ).agg(
        *(F.min(f"site.{axis}").alias(f"min_{axis}") for axis in _AXES),
        *(F.max(f"site.{axis}").alias(f"max_{axis}") for axis in _AXES),
        *(F.sum(name).alias(name) for name in weight_cols),
    )


def _refine_cell_pairs(
    pairs: DataFrame, chord_radius: float, width: float, weight_cols: Sequence[str]
) -> DataFrame:
    """Return each site's unresolved subcells, plus a null-cell row summing fully contained ones."""
    min_sq_distance = _squared_length(
        f"greatest(min_{a} - site.{a}, site.{a} - max_{a}, 0)" for a in _AXES
    )
    max_sq_distance = _squared_length(
        f"greatest(site.{a} - min_{a}, max_{a} - site.{a})" for a in _AXES
    )
    needs_split = f"{max_sq_distance} > {chord_radius**2!r}D OR part = {_cell(width)}"
    return (
        pairs.filter(f"{min_sq_distance} <= {chord_radius**2!r}D")
        .groupBy("site", F.expr(f"if({needs_split}, part, NULL) AS cell"))
        .agg(*(F.sum(name).alias(name) for name in weight_cols))
    )
