"""Breakdowns of the standard metrics by state, location, gun type and month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.packed import contains_status, status_pattern
from blotter.functions.times import extract_month, parse_date
from blotter.metrics import STOLEN_OR_UNKNOWN
from blotter.operators.ranking import (
    max_row_per_key,
    order_by_count_desc,
    top_n_per_group,
)


def stolen_share(records: DataFrame, key: str) -> DataFrame:
    """Count stolen-or-unknown records per key as ``flagged``, split into stolen and unknown-only."""
    is_stolen = F.col("gun_stolen").rlike(status_pattern("Stolen"))
    counts = (
        records.filter(F.col("incident_id").isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("records"),
            F.count(F.when(STOLEN_OR_UNKNOWN.passes(), 1)).alias("flagged"),
            F.count(F.when(is_stolen, 1)).alias("stolen"),
        )
    )
    return counts.selectExpr(
        "*", "flagged - stolen AS unknown_only", "flagged / records AS flagged_share"
    )


def find_unmatched_statuses(records: DataFrame) -> DataFrame:
    """Find status values that indicate stolen or unknown but do not match the strict pattern."""
    is_loose_match = contains_status(F.col("gun_stolen"), "Unknown", "Stolen")
    return (
        records.filter(~STOLEN_OR_UNKNOWN.passes() & is_loose_match)
        .groupBy("gun_stolen")
        .agg(F.count("*").alias("records"), F.count("incident_id").alias("with_id"))
    )


def status_by_gun_type(guns: DataFrame) -> DataFrame:
    """Count guns by type and status. ``stolen_share`` considers only guns with a known status."""
    counts = guns.groupBy("gun_type").agg(
        F.count("*").alias("guns"),
        F.count_if(F.col("status") == "Stolen").alias("n_stolen"),
        F.count_if(F.col("status") == "Not-stolen").alias("n_not_stolen"),
        F.count_if(F.col("status") == "Unknown").alias("n_unknown"),
    )
    n_known = F.col("n_stolen") + F.col("n_not_stolen")
    return counts.withColumn("stolen_share", F.try_divide("n_stolen", n_known))


def leading_cities_per_state(records: DataFrame, n: int) -> DataFrame:
    """Return each state's top ``n`` cities, with overall record and state counts per city name."""
    with_location = records.filter("state IS NOT NULL AND city_or_county IS NOT NULL")
    counts = with_location.groupBy("state", "city_or_county").count()
    name_totals = counts.groupBy("city_or_county").agg(
        F.sum("count").alias("name_count"), F.count("*").alias("name_states")
    )
    top_cities = top_n_per_group(
        counts, ["state"], order_by_count_desc("city_or_county"), n
    )
    return top_cities.join(name_totals, "city_or_county").select(
        "state", "rank", "city_or_county", "count", "name_count", "name_states"
    )


def count_participant_outcomes(participants: DataFrame, *keys: str) -> DataFrame:
    """Count exploded participant rows per group, in total (``people``) and for each outcome.

    A status can list several outcomes, such as ``Injured, Arrested``.
    """
    outcome_counts = [
        F.count_if(F.col("participant_status").contains(outcome)).alias(outcome.lower())
        for outcome in ("Killed", "Injured", "Arrested")
    ]
    return participants.groupBy(*keys).agg(
        F.count("*").alias("people"), *outcome_counts
    )


def count_casualty_mismatches(records: DataFrame, key: str) -> DataFrame:
    """Count records per key whose casualty counts disagree with the participant statuses.

    Only records with both counts and a participant status are included in ``compared``.
    """
    complete_records = records.dropna(
        subset=["n_killed", "n_injured", "participant_status"]
    )
    mismatch_flags = complete_records.selectExpr(
        key,
        "n_killed <> regexp_count(participant_status, 'Killed') AS killed",
        "n_injured <> regexp_count(participant_status, 'Injured') AS injured",
    )
    return mismatch_flags.groupBy(key).agg(
        F.count("*").alias("compared"),
        F.count_if("killed").alias("killed_differs"),
        F.count_if("injured").alias("injured_differs"),
        F.expr("count_if(killed OR injured) / count(*) AS mismatch_share"),
    )


def monthly_casualties(records: DataFrame) -> DataFrame:
    """Aggregate incidents and casualties by state and ``month`` of occurrence.

    Only the latest report of each incident is counted. Records without an id cannot be
    deduplicated, so each counts as a separate incident.
    """
    order_cols = ["received_at", "n_killed", "n_injured", "state", "date"]
    reports = records.select("incident_id", *order_cols)
    has_id = F.col("incident_id").isNotNull()
    latest = max_row_per_key(reports.filter(has_id), "incident_id", order_cols)
    month = F.when(parse_date(F.col("date")).isNotNull(), extract_month("date"))
    incidents = latest.unionByName(reports.filter(~has_id))
    return incidents.groupBy("state", month.alias("month")).agg(*casualty_sums())


def casualty_sums(weight: str = "1") -> list[Column]:
    """Return weighted sums for ``incidents``, ``killed`` and ``injured``.

    Null and negative casualty counts are treated as 0.
    """
    return [
        F.expr(f"sum({weight}) AS incidents"),
        F.expr(f"sum({weight} * greatest(n_killed, 0)) AS killed"),
        F.expr(f"sum({weight} * greatest(n_injured, 0)) AS injured"),
    ]
