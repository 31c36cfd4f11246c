"""Tests that every query succeeds on empty exports and returns its documented columns."""

import re
from pathlib import Path

import pytest

from shoplore.queries import all_queries
from tests.side_by_side import started

QUERIES = all_queries()
DOCUMENTATION = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()

# Expected row counts for queries that return rows on empty input. All others return none.
FIXED_ROW_COUNTS = {
    "bronze_landing": 30,
    "bronze_schema_inference": 30,
    "key_integrity_report": 9,
    "silver_to_gold": 2,
    "training_stage_counts": 9,
    "full_refresh_with_restart": 10,
    "one_time_buyer_share": 2,
    "churn_feature_auc": 5,
    "churn_model_report": 4,
    "sales_tail_detection": 1,
    "forecast_quality": 1,
    "clickstream_augmentation": 50_000,
    "served_model_rmse": 1,
}


@pytest.fixture(scope="module")
def results(request, spark, empty_shop):
    with started(
        request, lambda name: QUERIES[name](spark, empty_shop).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_exports(results, name):
    result = results[name].result()
    returns_doc = re.search(
        rf"^### {name}$.*?^Returns ([^.]*)", DOCUMENTATION, re.MULTILINE | re.DOTALL
    ).group(1)
    assert result.column_names == re.findall(r"`(\w+)`", returns_doc)
    assert result.num_rows == FIXED_ROW_COUNTS.get(name, 0)
