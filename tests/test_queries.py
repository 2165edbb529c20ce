"""Test the built-in queries against their reference SQL."""

from pathlib import Path

import pytest

import vitrine
from tests.support import assert_matches_sql, collect_rows
from vitrine.crosscheck import load_sql
from vitrine.queries import find_queries

QUERIES = find_queries()
STATEMENTS = {
    path.stem: f"{path.parents[1].name}/{path.stem}"
    for path in sorted(Path(vitrine.__file__).parent.glob("*/sql/*.sql"))
    if path.stem in QUERIES
}

# Expected row counts for queries that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_profile_distinct": 11,
    "cleaning_funnel": 5,
    "layered_load": 5,
    "prediction_quality": 3,
    "profile_catalog": 11,
    "profile_drift": 11,
    "publish_views": 5,
    "quality_gate": 1,
    "quality_suite": 10,
    "quality_summary": 1,
    "table_create_only": 3,
    "warehouse_summary": 1,
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), load_sql(STATEMENTS[name]), data_dir
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_and_hot_keys(spark, awkward_dir, as_if_large, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), load_sql(STATEMENTS[name]), awkward_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_dir, name):
    assert len(
        collect_rows(QUERIES[name](spark, empty_dir))
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
