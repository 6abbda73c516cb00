"""Metric definitions: the two metric types and the feed's three standard metrics."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.packed import status_pattern
from blotter.schema import validate_identifier


@dataclass(frozen=True)
class KeyCount:
    """Record count per field value. Per-batch tables keep the ``top_n`` most frequent values."""

    field: str
    top_n: int = 10
    heading: str = ""

    def __post_init__(self) -> None:
        validate_identifier(self.field)
        if self.top_n < 1:
            raise ValueError(f"top_n of {self.field} must be at least 1")

    @property
    def name(self) -> str:
        """The metric name, which is the same as the field name."""
        return self.field


@dataclass(frozen=True)
class ConditionCount:
    """Count of records that have an ``incident_id`` and whose field satisfies a predicate.

    ``test`` is either a regular expression matched anywhere in the field, or a function (such as a
    pandas UDF) that maps the field's column to a boolean column. A null field never matches.
    """

    name: str
    field: str
    test: str | Callable[[Column], Column]
    heading: str = ""

    def __post_init__(self) -> None:
        validate_identifier(self.name)

    def passes(self) -> Column:
        """Return whether the record's field satisfies the predicate; never null."""
        value = F.col(self.field)
        matches = (
            value.rlike(self.test) if isinstance(self.test, str) else self.test(value)
        )
        return F.isnotnull(value) & matches.eqNullSafe(True)

    def counts(self) -> Column:
        """Return whether the record counts towards the metric; never null."""
        return F.isnotnull("incident_id") & self.passes()


Metric = KeyCount | ConditionCount

# The standard metrics, with their established report headings.
STATES = KeyCount("state", heading="Top states: ")
CITIES = KeyCount("city_or_county", heading="Top city or county: ")
STOLEN_OR_UNKNOWN = ConditionCount(
    name="gun_stolen",
    field="gun_stolen",
    test=status_pattern("Unknown", "Stolen"),
    heading="The number of cases when the weapon was stolen or the status is unknown: ",
)
STANDARD_METRICS = (STATES, CITIES, STOLEN_OR_UNKNOWN)


def filter_key_metrics(metrics: Iterable[Metric]) -> list[KeyCount]:
    """Return the metrics that produce a count per key."""
    return [metric for metric in metrics if isinstance(metric, KeyCount)]


def filter_condition_metrics(metrics: Iterable[Metric]) -> list[ConditionCount]:
    """Return the metrics that produce a single conditional count."""
    return [metric for metric in metrics if isinstance(metric, ConditionCount)]
