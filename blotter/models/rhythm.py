"""Daily and weekly seasonality of a per-batch count.

A forecast is the median count for the hour of day multiplied by a day-of-week factor. Both use
medians because the burst after each outage would skew a mean upwards.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rhythm:
    """Seasonal model with a level per hour of day and a factor per day of week (Monday first)."""

    hour_levels: list[float]
    weekday_factors: list[float]

    @classmethod
    def fit(cls, batches: DataFrame) -> "Rhythm":
        """Fit on rows with a ``moment`` and an ``actual`` count. Empty input forecasts 0."""
        actual = F.col("actual")
        hour = F.hour("moment")
        weekday = F.weekday("moment")
        initial_levels = _median_per_slot(batches, actual, hour, 24, default=0.0)
        ratio = F.try_divide(actual, F.lit(initial_levels)[hour])
        factors = _median_per_slot(batches, ratio, weekday, 7, default=1.0)
        weekday_adjusted = F.try_divide(actual, F.lit(factors)[weekday])
        return cls(
            _median_per_slot(batches, weekday_adjusted, hour, 24, default=0.0), factors
        )

    def forecast(self, timestamp: Column) -> Column:
        """Return the expected batch count at ``timestamp``; never negative."""
        level = F.lit(self.hour_levels)[F.hour(timestamp)]
        return F.greatest(
            level * F.lit(self.weekday_factors)[F.weekday(timestamp)], F.lit(0.0)
        )


def _median_per_slot(
    df: DataFrame, value: Column, slot: Column, n_slots: int, default: float
) -> list[float]:
    """Return the median value per slot. Empty slots fall back to the overall median."""
    values = df.select(slot.alias("slot"), value.cast("double").alias("value")).dropna()
    medians = dict(
        values.rollup("slot").agg(F.percentile_approx("value", 0.5)).collect()
    )
    return [medians.get(index, medians.get(None, default)) for index in range(n_slots)]
