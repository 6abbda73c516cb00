"""Tests for the contents and query cost of the views published over the metric tables."""

import uuid
from dataclasses import replace

import pytest

from blotter.metrics import CITIES, STATES
from blotter.storage.tables import batch_table, totals_table
from blotter.storage.views import publish_views
from tests.support import to_multiset, batch, executed_plans, make_df

STATE_BATCH_TABLE = batch_table(STATES)


@pytest.fixture
def named(settings):
    return replace(settings, dataset=f"named_{uuid.uuid4().hex[:12]}")


def test_base_rows_are_read_without_shuffle_and_never_overwritten(
    spark, warehouse, named
):
    base_rows = [
        ("A", 1, batch(0)),
        ("A", 1, batch(0)),
        (None, 2, batch(1)),
        ("B", None, None),
    ]
    warehouse.replace(
        {STATE_BATCH_TABLE: make_df(spark, base_rows, STATE_BATCH_TABLE.schema)}
    )
    publish_views(spark, named)
    view_name = f"{named.dataset}.state_batch"
    with executed_plans(spark) as plans:
        assert to_multiset(spark.table(view_name)) == to_multiset(base_rows)
    assert plans and not any("Exchange" in plan for plan in plans)

    first_update = [("A", 3, batch(0)), (None, 4, batch(1)), ("C", 5, None)]
    second_update = [("B", 6, batch(0)), ("B", 6, batch(0)), ("D", 7, None)]
    for rows in (first_update, second_update, []):
        warehouse.merge(
            {STATE_BATCH_TABLE: make_df(spark, rows, STATE_BATCH_TABLE.schema)}
        )
        publish_views(spark, named)
    assert to_multiset(spark.table(view_name)) == to_multiset(
        [*base_rows, first_update[1], *second_update]
    )


def test_only_stale_and_missing_views_are_recreated(spark, warehouse, named):
    warehouse.create(
        STATE_BATCH_TABLE,
        batch_table(CITIES),
        totals_table(STATES),
        totals_table(CITIES),
    )
    publish_views(spark, named)
    warehouse.merge(
        {
            STATE_BATCH_TABLE: make_df(
                spark, [("A", 1, batch(0))], STATE_BATCH_TABLE.schema
            )
        }
    )
    spark.sql(f"DROP VIEW {named.dataset}.state")
    with executed_plans(spark) as plans:
        for _ in range(2):
            publish_views(spark, named)
    assert sum("CreateViewCommand" in plan for plan in plans) == 2
    assert spark.table(f"{named.dataset}.state_batch").count() == 1
    assert spark.table(f"{named.dataset}.state").isEmpty()
