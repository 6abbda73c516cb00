"""Plans with approximate results, from sketches or from models evaluated on a holdout set."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.positions import has_valid_coordinates
from blotter.functions.times import DAY, parse_timestamp, shift_time
from blotter.metrics import STOLEN_OR_UNKNOWN
from blotter.models.rhythm import Rhythm
from blotter.models.state_from_position import StateMap
from blotter.models.stolen_gun import StolenGunModel, stolen_label
from blotter.operators import sketches
from blotter.sources.datasets import read_incidents, read_messages
from blotter.storage.parquet import read_if_exists, overwrite_partitions
from blotter.storage.scratch import materialize, new_scratch_path
from blotter.storage.tables import batch_table
from blotter.storage.warehouse import Warehouse


def approx_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incidents per state, by day and overall, from stored daily sketches."""
    path = new_scratch_path(spark, "sketches")
    daily_sketches = sketches.build_daily_incident_sketches(
        read_incidents(spark, data_dir), "state"
    )
    overwrite_partitions(daily_sketches, path, "batch_date")
    return sketches.estimate_distinct_incidents(
        read_if_exists(spark, path, daily_sketches.schema), "state"
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly median and tail delivery latency, to help choose the allowed lateness."""
    return sketches.delivery_latency_quantiles(read_messages(spark, data_dir))


def learn_stolen_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record that lists guns with the probability that at least one was stolen."""
    has_id_and_gun_status = "incident_id IS NOT NULL AND gun_stolen IS NOT NULL"
    records = read_incidents(spark, data_dir).filter(has_id_and_gun_status)
    model = StolenGunModel.fit(records.filter(~_is_holdout()))
    return model.score(records).select(
        "incident_id",
        "received_at",
        stolen_label().alias("label"),
        _is_holdout().alias("held_out"),
        "score",
    )


def learn_missing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the state for records where it is null, and for holdout records for evaluation."""
    records = read_incidents(spark, data_dir).filter(has_valid_coordinates())
    needs_prediction = F.col("state").isNull() | _is_holdout()
    predictions = StateMap.fit(records.filter(~needs_prediction)).predict(
        records.filter(needs_prediction)
    )
    return predictions.select("incident_id", "received_at", "state", "predicted_state")


def forecast_status_count(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Forecast stolen-or-unknown counts for the last ``days`` days from earlier seasonality."""
    stored_counts = Warehouse(spark, data_dir).read(batch_table(STOLEN_OR_UNKNOWN))
    actuals = stored_counts.groupBy("time").agg(F.max("count").alias("actual"))
    timestamped = actuals.withColumn("moment", parse_timestamp(F.col("time"))).dropna(
        subset="moment"
    )
    batches = materialize(timestamped, "batches")
    latest_time = batches.agg(F.max("time")).first()[0]
    is_holdout = (
        F.col("time") > shift_time(latest_time, -days * DAY)
        if latest_time
        else F.lit(False)
    )
    forecast = Rhythm.fit(batches.filter(~is_holdout)).forecast(F.col("moment"))
    return batches.filter(is_holdout).select(
        "time", "actual", forecast.alias("predicted")
    )


def _is_holdout() -> Column:
    """Flag all reports of every fifth incident ID; these are scored but excluded from training."""
    return (F.col("incident_id") % 5).eqNullSafe(0)
