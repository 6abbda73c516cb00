"""Tests that compare each plan with its reference SQL on sample, edge-case and empty datasets."""

import sys

import pytest

from blotter.plans import find_plans
from tests.support import assert_matches_sql

PLANS = find_plans()
SQL_BY_PLAN = {
    name: getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None)
    for name, plan in PLANS.items()
}
STREAMING_PLANS = [
    *("calculate_batch_job", "calculate_all_job", "custom_metric_set"),
    *("archive_feed_stream", "combined_sources_totals"),
    *(name for name in PLANS if name.startswith("stream_")),
]


@pytest.mark.parametrize("folder", ["sample_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", [name for name in PLANS if SQL_BY_PLAN[name]])
def test_plan_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(PLANS[name](spark, data_dir), data_dir, SQL_BY_PLAN[name])


@pytest.mark.parametrize("name", STREAMING_PLANS)
def test_streaming_plan_is_independent_of_row_order_and_micro_batch_boundaries(
    spark, scattered_data, name
):
    assert_matches_sql(
        PLANS[name](spark, scattered_data), scattered_data, SQL_BY_PLAN[name]
    )


@pytest.mark.parametrize("name", [name for name in PLANS if not SQL_BY_PLAN[name]])
def test_plan_without_sql_handles_empty_input(spark, empty_data, name):
    result_df = PLANS[name](spark, empty_data)
    assert result_df.dropna().isEmpty()
