"""Tests that compare sketches with exact results and evaluate models on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest

from blotter.models.state_from_position import StateMap
from blotter.models.stolen_gun import StolenGunModel
from blotter.plans import estimates
from blotter.plans.streams import approx_frequent_cities
from tests.odd_feed import SCHEMAS
from tests.support import (
    at,
    to_multiset,
    batch,
    make_df,
    run_duckdb_query,
    read_rows,
    write_rows,
)


@pytest.fixture(params=["large_sample_data", "scattered_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_frequent_cities_finds_all_heavy_hitters_within_error_bound(
    spark, data_dir
):
    exact = Counter(row["city_or_county"] for row in read_rows(data_dir, "incidents"))
    del exact[None]
    total = exact.total()
    actual = approx_frequent_cities(spark, data_dir).collect()
    assert {row[0] for row in actual} >= {
        name for name in exact if exact[name] >= 0.005 * total
    }
    for name, estimate, reported_total in actual:
        assert reported_total == total
        assert exact[name] >= 0.003 * total
        assert 0 <= exact[name] - estimate <= 0.001 * total


def test_approx_distinct_incidents_is_within_tolerance(spark, data_dir):
    query = """
        SELECT state, coalesce(day, 'all'), count(*), count(DISTINCT incident_id)
        FROM (SELECT *, strftime(received_at, '%Y-%m-%d') AS day FROM incidents)
        WHERE incident_id IS NOT NULL GROUP BY state, ROLLUP (day)"""
    exact = {row[:3]: row[3] for row in to_multiset(run_duckdb_query(data_dir, query))}
    actual = {
        row[:3]: row[3]
        for row in to_multiset(estimates.approx_distinct_incidents(spark, data_dir))
    }
    assert actual == pytest.approx(exact, rel=0.05, abs=2)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    delays = defaultdict(list)
    for row in read_rows(data_dir, "feed_messages"):
        delay = (row["received_at"] - row["published_at"]) // timedelta(microseconds=1)
        delays[f"{row['received_at']:%Y-%m-%d %H}:00:00"].append(delay)
    actual = estimates.approx_delivery_delay(spark, data_dir).collect()
    assert sorted(row["time"] for row in actual) == sorted(delays)
    for row in actual:
        exact = sorted(delays[row["time"]])
        assert (row["deliveries"], row["max_us"]) == (len(exact), exact[-1])
        for percentile in (50, 95, 99):
            quantile = row[f"p{percentile}_us"]
            assert quantile in exact
            assert bisect_left(exact, quantile) < math.ceil(
                (percentile + 0.5) / 100 * len(exact)
            )
            assert bisect_right(exact, quantile) >= math.floor(
                (percentile - 0.5) / 100 * len(exact)
            )


def test_stolen_gun_model_meets_auc_threshold_on_held_out_records(
    spark, large_sample_data
):
    scored = (
        estimates.learn_stolen_status(spark, large_sample_data).toArrow().to_pandas()
    )
    assert scored["score"].between(0, 1).all()
    held_out = scored[scored["held_out"] & scored["label"].notna()]
    positive_ranks = held_out["score"].rank()[held_out["label"] == 1]
    num_positives = len(positive_ranks)
    num_negatives = len(held_out) - len(positive_ranks)
    assert (positive_ranks.mean() - (num_positives + 1) / 2) / num_negatives >= 0.75


def test_every_record_with_a_status_is_scored(spark, odd_data):
    query = """
        SELECT incident_id, received_at,
            CASE WHEN '::Stolen' IN gun_stolen THEN 1 WHEN '::Not-stolen' IN gun_stolen THEN 0 END,
            incident_id % 5 = 0
        FROM incidents WHERE incident_id IS NOT NULL AND gun_stolen IS NOT NULL"""
    scored_df = estimates.learn_stolen_status(spark, odd_data).where(
        "score BETWEEN 0 AND 1"
    )
    assert to_multiset(scored_df.drop("score")) == to_multiset(
        run_duckdb_query(odd_data, query)
    )


def test_stolen_gun_model_learns_synthetic_signal(spark):
    positive = {
        "gun_stolen": "0::Not-stolen||1::Stolen",
        "incident_characteristics": "Hold-up||",
    }
    negative = {"gun_stolen": "0::Not-stolen", "incident_characteristics": "Accident"}
    model = StolenGunModel.fit(
        make_df(spark, [positive, negative] * 20 + [{}, {"gun_stolen": ""}])
    )
    test_df = make_df(
        spark, [{"incident_characteristics": x} for x in ("Hold-up", None, "Accident")]
    )
    scores = dict(
        model.score(test_df).select("incident_characteristics", "score").collect()
    )
    assert scores["Hold-up"] > 0.8 > scores[None] > 0.2 > scores["Accident"]


def test_single_class_training_data_yields_base_rate(spark):
    records_df = make_df(
        spark, [{"gun_stolen": "0::Stolen"}] * 2 + [{"gun_stolen": "0::Unknown"}]
    )
    assert to_multiset(
        StolenGunModel.fit(records_df).score(records_df).select("score")
    ) == to_multiset([(0.75,)] * 3)


def test_state_model_meets_accuracy_threshold_on_held_out_records(spark, sample_data):
    predictions = (
        estimates.learn_missing_state(spark, sample_data).toArrow().to_pandas()
    )
    assert (
        predictions["predicted_state"].notna().all()
        and predictions["state"].isna().any()
    )
    held_out = predictions.dropna(subset="state")
    assert (held_out["predicted_state"] == held_out["state"]).mean() >= 0.85


def test_state_model_learns_boundary_despite_label_noise_and_invalid_coordinates(
    spark, tmp_path
):
    def make_record(
        incident_id: int | None, longitude: float | None, state: str | None
    ) -> dict:
        coordinates = {"latitude": 40.0, "longitude": longitude}
        return {
            "incident_id": incident_id,
            "state": state,
            "received_at": at(0),
            **coordinates,
        }

    train_rows = [
        make_record(None, x / 50, "East" if x >= 0 else "West") for x in range(-50, 50)
    ]
    test_rows = [
        make_record(5, -0.05, "West"),
        *[make_record(1, 0.3, None)] * 2,
        make_record(-10, 0.9, ""),
    ]
    invalid_rows = [
        make_record(5, longitude, None) for longitude in (None, math.nan, 181.0)
    ]
    rows = [*train_rows, make_record(2, 0.3, "Stray"), *test_rows, *invalid_rows]
    write_rows(tmp_path / "incidents.parquet", rows, SCHEMAS["incidents"])
    predictions_df = estimates.learn_missing_state(spark, str(tmp_path)).drop(
        "received_at"
    )
    expected = [(5, "West", "West"), *[(1, None, "East")] * 2, (-10, "", "East")]
    assert to_multiset(predictions_df) == to_multiset(expected)


def test_state_is_predicted_for_coordinates_far_from_training_data(spark):
    schema = "latitude double, longitude double, state string"
    model = StateMap.fit(make_df(spark, [(-90.0, -180.0, "A")], schema))
    predictions_df = model.predict(make_df(spark, [(90.0, 180.0, None)] * 2, schema))
    assert to_multiset(predictions_df.select("predicted_state")) == to_multiset(
        [("A",)] * 2
    )


def test_forecast_outperforms_mean_baseline(spark, sample_data):
    actual = (
        pd.DataFrame(read_rows(sample_data, "gun_stolen_batch"))
        .groupby("time")["count"]
        .max()
    )
    latest_time = datetime.fromisoformat(actual.index.max())
    is_held_out = actual.index > str(latest_time - timedelta(days=14))
    forecast = estimates.forecast_status_count(spark, sample_data).toArrow().to_pandas()
    assert (
        dict(zip(forecast["time"], forecast["actual"])) == actual[is_held_out].to_dict()
    )
    baseline_error = (forecast["actual"] - actual[~is_held_out].mean()).abs().median()
    assert (
        forecast["actual"] - forecast["predicted"]
    ).abs().median() <= 0.8 * baseline_error


def test_forecast_recovers_seasonality_despite_outliers_and_invalid_timestamps(
    spark, tmp_path
):
    timestamps = [at(hours) for hours in range(0, 42 * 24, 6)]
    seasonal_counts = {
        str(ts): (10 + ts.hour) * (3 if ts.weekday() == 5 else 1) for ts in timestamps
    }
    rows = [(count, time) for time, count in seasonal_counts.items()]
    rows += [
        (10**6, batch(6)),
        (0, str(timestamps[-1])),
        (1, "2099-02-30 00:00:00"),
        (1, "later"),
    ]
    write_rows(tmp_path / "gun_stolen_batch.parquet", rows, SCHEMAS["gun_stolen_batch"])
    expected = [(time, count, float(count)) for time, count in seasonal_counts.items()][
        -14 * 4 :
    ]
    assert to_multiset(
        estimates.forecast_status_count(spark, str(tmp_path))
    ) == to_multiset(expected)


def has_held_out_id(row: dict) -> bool:
    return row["incident_id"] is not None and row["incident_id"] % 5 == 0


def is_of_the_last_days(row: dict) -> bool:
    return row["time"] > "2024-10-10"


@pytest.mark.parametrize(
    ("plan", "table", "is_held_out", "field", "lie"),
    [
        (
            estimates.learn_stolen_status,
            "incidents",
            has_held_out_id,
            "gun_stolen",
            "0::Stolen",
        ),
        (
            estimates.learn_missing_state,
            "incidents",
            has_held_out_id,
            "state",
            "Nowhere",
        ),
        (
            estimates.forecast_status_count,
            "gun_stolen_batch",
            is_of_the_last_days,
            "count",
            10**6,
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample_data, tmp_path, plan, table, is_held_out, field, lie
):
    rows = read_rows(sample_data, table)
    corrupted_rows = [
        x | {field: lie} if is_held_out(x) and x[field] is not None else x for x in rows
    ]
    write_rows(tmp_path / f"{table}.parquet", corrupted_rows, SCHEMAS[table])
    original_result, corrupted_result = (
        to_multiset(plan(spark, str(path))) for path in (sample_data, tmp_path)
    )
    assert original_result != corrupted_result
    predictions = [
        sorted(row[-1] for row in rows.elements())
        for rows in (original_result, corrupted_result)
    ]
    assert predictions[0] == pytest.approx(predictions[1])
