"""Test the generic operators against brute-force results on adversarial inputs."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlake.operators.components import connected_components
from rosterlake.operators.hierarchy import resolve_hierarchy
from rosterlake.operators.joins import estimate_size_bytes, join_null_safe
from rosterlake.operators.proximity import totals_within_radius
from rosterlake.operators.ranking import exact_median, value_positions
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.sources.workspace import store
from tests.support import assert_same_rows, collect_tuples

RNG = random.Random(3)
VALUE_GROUPS = {
    "one": [7.0],
    "far apart": [-1e300, 1e300],
    "ties": [1.0] * 5 + [2.0] * 5,
    "around zero": [-1e-300, -0.0, 0.0, 1e-300, 5.0, -5.0],
    "one band": [30000 + RNG.random() for _ in range(200)],
    "infinite": [math.inf, 3.0, 4.0, -math.inf],
    None: [RNG.gauss(0, 1000) for _ in range(1001)],
}


@pytest.fixture
def grouped_values(spark):
    rows = [
        (key, value)
        for key, values in VALUE_GROUPS.items()
        for value in [*values, None]
    ]
    return create_local_dataframe(
        spark, [*rows, ("no values", None)], "key STRING, value DOUBLE"
    )


def test_exact_median(grouped_values):
    expected = [
        (key, statistics.median(values)) for key, values in VALUE_GROUPS.items()
    ]
    assert dict(collect_tuples(exact_median(grouped_values, ["key"], "value"))) == dict(
        expected
    )


def test_value_positions(grouped_values):
    expected = {
        (
            key,
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for key, values in VALUE_GROUPS.items()
        for value in values
    }
    positions = value_positions(grouped_values, ["key"], "value")
    actual = collect_tuples(
        positions, "key", "value", "ties", "rows_before", "group_size"
    )
    assert len(actual) == len(expected) and set(actual) == expected


def test_null_join_keys_match_each_other_but_not_empty_strings(spark):
    left = create_local_dataframe(spark, [(None, 1), ("", 2)], "key STRING, a INT")
    right = create_local_dataframe(spark, [(None, 3)], "key STRING, b INT")
    assert_same_rows(
        join_null_safe(left, right, ["key"], "left"), [(None, 1, 3), ("", 2, None)]
    )


def test_resolve_hierarchy_on_long_chains_cycles_and_stars(spark):
    node_ids = iter(random.Random(5).sample([f"n{i:04d}" for i in range(2000)], 2000))
    parents = {}

    def add_chain(length: int, parent_id: str | None) -> list[str]:
        nodes = [next(node_ids) for _ in range(length)]
        parents.update(zip(nodes, [parent_id, *nodes]))
        return nodes

    rooted_chain = add_chain(130, None)
    add_chain(17, "nobody")
    for _ in range(300):
        add_chain(1, rooted_chain[1])
    for size in (1, 2, 3, 8, 37, 64):
        cycle = add_chain(size, None)
        parents[cycle[0]] = cycle[-1]
        for length in (1, 5, 70):
            add_chain(length, cycle[length % size])

    expected = {}
    descendant_weights = dict.fromkeys(parents, 0)
    for node in parents:
        path = [node]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
            descendant_weights[parent] += int(node[1:])
        if parent in path:
            status = "in_loop" if parent == node else "under_loop"
            expected[node] = (status, min(path[path.index(parent) :]), None)
        else:
            expected[node] = ("broken" if parent else "rooted", path[-1], len(path) - 1)

    rows = [(node, parent, int(node[1:])) for node, parent in parents.items()]
    edges = create_local_dataframe(
        spark, rows, "node STRING, parent STRING, weight BIGINT"
    )
    assert_same_rows(
        resolve_hierarchy(edges, ["weight"]),
        [(n, *expected[n], descendant_weights[n]) for n in parents],
    )


def test_connected_components_on_long_path_star_and_cycle(spark):
    path = [(i, i + 1) for i in range(300)]
    star = [(leaf, 1000) for leaf in range(1001, 1200)]
    cycle = [(2000 + i, 2000 + (i + 1) % 9) for i in range(9)]
    ignored_edges = [(5000, 5000), (6000, None)]
    edges = create_local_dataframe(
        spark, [*path, *star, *cycle, *cycle, *ignored_edges], "a INT, b INT"
    )
    members = F.collect_list("node").alias("nodes")
    components = connected_components(edges).groupBy("component").agg(members)
    actual = sorted(sorted(nodes) for (nodes,) in collect_tuples(components, "nodes"))
    assert actual == [
        list(range(301)),
        list(range(1000, 1200)),
        list(range(2000, 2009)),
    ]


def test_size_estimate_stays_bounded_across_iterations_on_deep_chain(
    spark, monkeypatch
):
    estimates = []

    def store_and_check_size(df):
        estimates.append(estimate_size_bytes(stored_df := store(df)))
        assert estimates[-1] <= 4 * estimates[0]
        return stored_df

    monkeypatch.setattr("rosterlake.operators.components.store", store_and_check_size)
    components = connected_components(
        spark.range(49_999).selectExpr("id AS a", "id + 1 AS b")
    )
    assert collect_tuples(components.groupBy("component").count(), "count") == [
        (50_000,)
    ]
    assert len(estimates) > 20


@pytest.mark.parametrize("leaf_size", [2, 10_000])
def test_totals_within_radius_handles_dense_clusters_poles_and_antimeridian(
    spark, leaf_size
):
    rng = random.Random(11)
    locations = [(48 + rng.gauss(0, 0.3), 2 + rng.gauss(0, 0.4)) for _ in range(400)]
    locations += [(90 - rng.random() * 0.6, rng.uniform(-180, 180)) for _ in range(40)]
    locations += [(rng.random(), sign * (180 - rng.random())) for sign in [-1, 1] * 20]
    locations += [(0.0, 0.0)] * 3 + [(0.0, 180.0), (0.0, -180.0), (-90.0, 0.0)]

    def haversine_km(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = np.radians(a), np.radians(b)
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        )
        return (
            2
            * 6371
            * math.asin(
                min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
            )
        )

    neighbour_weights = {
        location: [
            n
            for n, other in enumerate(locations)
            if other != location and haversine_km(location, other) <= 50
        ]
        for location in locations
    }
    expected = [
        (*location, sum(weights))
        for location, weights in neighbour_weights.items()
        if weights
    ]
    rows = [(*location, weight) for weight, location in enumerate(locations)]
    points = create_local_dataframe(
        spark, rows, "latitude DOUBLE, longitude DOUBLE, weight INT"
    )
    assert_same_rows(totals_within_radius(points, 50, ["weight"], leaf_size), expected)
