"""Shared fixtures for the Spark session and test data directories."""

import os
import random
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from blotter.settings import Settings
from blotter.sources import streams
from blotter.storage.archive import Archive
from blotter.storage.warehouse import Warehouse
from tests.odd_feed import SCHEMAS, make_edge_case_tables
from tests.support import add_stream_file, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a daylight saving time zone to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


@pytest.fixture
def settings(tmp_path: Path, inbox: Path) -> Settings:
    """Return settings for a fresh deployment that reads ``inbox``, one file per micro-batch."""
    source = streams.MessageBusSource(str(inbox), options={"maxFilesPerTrigger": "1"})
    return Settings.under(str(tmp_path), sources=(source,))


@pytest.fixture
def warehouse(spark: SparkSession, settings: Settings) -> Warehouse:
    return Warehouse(spark, settings.warehouse)


@pytest.fixture
def archive(spark: SparkSession, settings: Settings) -> Archive:
    return Archive(spark, settings.archive)


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so small inputs spread across shuffle partitions like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in make_edge_case_tables().items():
        write_rows(data_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return str(data_dir)


@pytest.fixture
def scattered_data(tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> str:
    """Write edge-case rows in random order to three files per table, streamed one per trigger."""
    monkeypatch.setattr(streams, "MAX_TRIGGER_BYTES_PER_CORE", 1)
    for name, rows in make_edge_case_tables().items():
        random.Random(name).shuffle(rows)
        for part in range(3):
            add_stream_file(tmp_path / f"{name}.parquet", rows[part::3], SCHEMAS[name])
    return str(tmp_path)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", [], schema)
    return str(data_dir)
