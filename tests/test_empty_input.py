"""Tests that every batch query runs on empty input tables."""

import pytest

from rosterlake.registry import discover_batch_queries
from tests.support import write_tables

# These queries return one row per predefined check, column or term, even on empty input.
FIXED_ROW_COUNTS = {
    "raw_value_audit": 16,
    "key_integrity_audit": 5,
    "view_reconciliation": 11,
    "staged_column_profile": 68,
    "training_performance_fit": 1,
    "age_performance_fit": 1,
    "measure_correlations": 45,
    "staff_vs_store_outcomes": 64,
    "rating_drivers": 7,
    "training_causal_effect": 5,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", discover_batch_queries())
def test_query_runs_on_empty_tables(spark, empty, name):
    assert len(
        discover_batch_queries()[name](spark, empty).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
