"""Incident report statistics: lag of the first report and corrections in later reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import parse_date
from blotter.operators.ranking import top_n_per_group


def reporting_lag(records: DataFrame, key: str, horizons: Sequence[int]) -> DataFrame:
    """Summarize, per key, the lag in days between ``incidents`` and their first reports.

    ``within_<n>_days`` counts the incidents reported within each of the ``horizons``. The key and
    date come from the first report; incidents with an invalid or future date are excluded.
    """
    reports = records.filter("incident_id IS NOT NULL")
    first_reports = top_n_per_group(
        reports, ["incident_id"], [*map(F.asc, ("received_at", "date", key))], 1
    )
    lag_days = F.datediff(F.col("received_at").cast("date"), parse_date(F.col("date")))
    lags = first_reports.select(key, lag_days.alias("days")).filter("days >= 0")
    return lags.groupBy(key).agg(
        F.count("*").alias("incidents"),
        *(F.count_if(F.col("days") <= n).alias(f"within_{n}_days") for n in horizons),
        F.max("days").alias("max_days"),
    )


def count_field_corrections(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per ``field``, count the incidents ``reported_again`` and those where its value ``changed``.

    A field has changed if its minimum and maximum hashes differ, which avoids comparing reports
    pairwise or shuffling text. Populating a null field also counts as a change.
    """
    by_incident = records.filter("incident_id IS NOT NULL").groupBy("incident_id")
    change_flags = by_incident.agg(
        F.count("*").alias("reports"),
        *(
            F.expr(f"min(xxhash64({field})) < max(xxhash64({field})) AS {field}")
            for field in fields
        ),
    )
    stat_exprs = [
        f"struct('{name}' AS field, count(*) AS reported_again, count_if({name}) AS changed)"
        for name in fields
    ]
    return change_flags.filter("reports > 1").selectExpr(
        f"inline(array({', '.join(stat_exprs)}))"
    )
