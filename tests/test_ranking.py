"""Tests that compare distributed ranks and running aggregates with sequential reference results."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from blotter.metrics import KeyCount
from blotter.operators.history import running_top_n
from blotter.operators.ranking import order_by_count_desc, add_row_numbers
from blotter.operators.timeline import RunningAggregate, with_preceding_aggregates
from tests.support import at, to_multiset, batch, make_df

pytestmark = pytest.mark.usefixtures("many_partitions")

# Hour offsets that fall within a single day and cross day and year boundaries.
HOURS = sorted(
    day * 24 + hour for day in (0, 1, 56, 57, 58, 900) for hour in (0, 7, 23)
)


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("abc"), f"p{n}", rng.choice([1, 1, 1, 2, n])) for n in range(2000)
    ]
    counts_df = make_df(spark, rows, "metric string, place string, count long")
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))

    overall_df = add_row_numbers(counts_df, order_by_count_desc("place"))
    assert to_multiset(overall_df) == to_multiset(
        [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )

    metric_groups = [
        [row for row in sorted_rows if row[0] == metric] for metric in "abc"
    ]
    per_metric_df = add_row_numbers(
        counts_df, order_by_count_desc("place"), per_metric=True
    )
    assert to_multiset(per_metric_df) == to_multiset(
        [(*row, n) for rows in metric_groups for n, row in enumerate(rows, 1)]
    )


def test_running_aggregates_span_day_and_year_boundaries(spark):
    batches_df = make_df(
        spark, [(batch(hour), hour) for hour in HOURS], "time string, count long"
    )
    expected = zip(map(batch, HOURS), HOURS, [None, *accumulate(HOURS)])
    assert to_multiset(
        with_preceding_aggregates(batches_df, RunningAggregate("count", F.sum))
    ) == to_multiset(list(expected))


def test_running_top_n_matches_sequential_replay(spark):
    rng = random.Random(2)
    states_by_hour = {hour: rng.choices([None, *"abcdefgh"], k=6) for hour in HOURS}
    states_by_hour[HOURS[4]] = [None]
    totals, top_states, expected = Counter(), [], []
    for hour, states in states_by_hour.items():
        totals.update(filter(None, states))
        previous_top = top_states
        top_states = sorted(totals, key=lambda state: (-totals[state], state))[:3]
        for rank, state in enumerate(top_states, 1):
            expected.append(
                (batch(hour), rank, state, totals[state], state not in previous_top)
            )
    rows = [
        {"state": x, "received_at": at(hour)}
        for hour in states_by_hour
        for x in states_by_hour[hour]
    ]
    actual_df = running_top_n(make_df(spark, rows), KeyCount("state", top_n=3))
    assert to_multiset(actual_df) == to_multiset(expected)
