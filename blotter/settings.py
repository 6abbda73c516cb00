"""Job settings, built in code or read from a TOML file."""

import tomllib
from dataclasses import dataclass
from enum import StrEnum
from pathlib import Path
from typing import Any

from blotter.functions.times import HOUR, MINUTE
from blotter.metrics import STANDARD_METRICS, ConditionCount, KeyCount, Metric
from blotter.schema import RECORD_FIELDS, validate_identifier
from blotter.sources.streams import SOURCE_KINDS, Source

_PATH_SETTINGS = ("warehouse", "archive", "set_aside", "checkpoint")


class Mode(StrEnum):
    """How per-key counts are stored. Condition counts are always stored per batch."""

    BATCH = "batch"
    """Store each batch's top keys. Compact, but sums across batches are only lower bounds."""

    ALL = "all"
    """Store exact running totals for all keys."""

    STATUS = "status"
    """Skip per-key counts and write only the archive and the condition counts."""


@dataclass(frozen=True)
class Settings:
    """Job configuration: sources, output paths, batching and windowing.

    Attributes:
        warehouse: Directory for the metric tables.
        archive: Directory for the record archive.
        set_aside: Directory for side outputs, such as rejected messages and late records.
        checkpoint: Directory for streaming checkpoints.
        sources: Input sources for the streaming jobs.
        metrics: Metrics computed by ``calculate`` and reported by ``show``.
        batch_seconds: Batch interval.
        live: Run continuously and batch by processing time. Otherwise a stream batches by the
            recorded arrival times and stops once it has processed all available input.
        strict: Fail on an invalid message instead of quarantining it.
        report_rows: Number of rows per report section.
        window_seconds: Sliding window duration.
        slide_seconds: Interval between the starts of consecutive sliding windows.
        lateness_seconds: Allowed lateness of a message after the end of its publish-time batch.
        dataset: Spark catalog database in which the metric tables are registered.
        earlier_warehouse: Directory containing the metric tables of a legacy deployment to migrate.
        earlier_archive: Directory containing the legacy deployment's archive.
        earlier_zone: Time zone of the legacy deployment's batch timestamps.
        app_name: Name of the Spark application started by the CLI.
    """

    warehouse: str
    archive: str
    set_aside: str
    checkpoint: str
    sources: tuple[Source, ...] = ()
    metrics: tuple[Metric, ...] = STANDARD_METRICS
    batch_seconds: int = HOUR
    live: bool = False
    strict: bool = False
    report_rows: int = 10
    window_seconds: int = 2 * HOUR
    slide_seconds: int = HOUR
    lateness_seconds: int = 30 * MINUTE
    dataset: str | None = None
    earlier_warehouse: str | None = None
    earlier_archive: str | None = None
    earlier_zone: str = "UTC"
    app_name: str = "blotter"

    def __post_init__(self) -> None:
        for name in ("batch_seconds", "report_rows", "window_seconds", "slide_seconds"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.slide_seconds > self.window_seconds:
            raise ValueError("slide_seconds must not exceed window_seconds")
        if self.dataset is not None:
            validate_identifier(self.dataset)
        if not self.metrics:
            raise ValueError("at least one metric is needed")
        if unknown_fields := {metric.field for metric in self.metrics} - set(
            RECORD_FIELDS
        ):
            raise ValueError(
                f"records have no field {', '.join(sorted(unknown_fields))}"
            )
        for kind, entries in (("sources", self.sources), ("metrics", self.metrics)):
            if len({entry.name for entry in entries}) < len(entries):
                raise ValueError(f"{kind} need distinct names")

    @classmethod
    def under(cls, root: str, **overrides: Any) -> "Settings":
        """Create settings with all directories under ``root``, unless set in ``overrides``."""
        return cls(**{name: f"{root}/{name}" for name in _PATH_SETTINGS} | overrides)

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a TOML file whose keys match the class attributes.

        An optional ``root`` key sets the default parent of the four output directories. Each
        ``[[sources]]`` entry has a ``kind``: ``bus``, ``folder``, ``lines``, ``records`` or
        ``quarantine``. A ``[[metrics]]`` entry is a ``ConditionCount`` if it has a ``test`` key,
        and a ``KeyCount`` otherwise.
        """
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        config["sources"] = tuple(
            _build_source(**entry) for entry in config.get("sources", ())
        )
        if "metrics" in config:
            config["metrics"] = tuple(
                ConditionCount(**entry) if "test" in entry else KeyCount(**entry)
                for entry in config["metrics"]
            )
        return cls.under(**config) if "root" in config else cls(**config)


def _build_source(kind: str, **options: Any) -> Source:
    if kind not in SOURCE_KINDS:
        raise ValueError(
            f"source kind {kind!r} is not one of {', '.join(SOURCE_KINDS)}"
        )
    return SOURCE_KINDS[kind](**options)
