"""Helpers for building small test inputs and comparing results regardless of row order."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.schema import MESSAGE_SCHEMA, RECEIVED_RECORD_SCHEMA

Rows = Sequence[Mapping[str, Any] | tuple]


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after midnight on the base date used by most tests."""
    return datetime(2024, 11, 5) + timedelta(hours=hours)


def batch(hours: int) -> str:
    """Return the ``time`` string of the batch that starts at the given hour offset."""
    return str(at(hours))


def make_message(
    message_number: int, hours: float, published: float | None = None, **fields: Any
) -> dict:
    """Build a message row whose JSON payload contains the given record fields."""
    return {
        "message_id": message_number,
        "published_at": at(hours if published is None else published),
        "received_at": at(hours),
        "payload": json.dumps(fields).encode(),
    }


def make_df(
    spark: SparkSession, rows: Rows, schema: StructType | str = RECEIVED_RECORD_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns omitted from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(path: Path, rows: Rows, schema: StructType) -> None:
    """Write rows to a single Parquet file atomically."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(rows, schema), temp_path)
    temp_path.rename(path)


def add_stream_file(
    source_dir: Path | str, rows: Rows, schema: StructType = MESSAGE_SCHEMA
) -> None:
    """Add a Parquet file to a streaming source directory."""
    write_rows(Path(source_dir) / f"{uuid.uuid4().hex}.parquet", rows, schema)


def simulate_crash_before_commit(checkpoint_dir: str) -> None:
    """Delete the checkpoint's latest commit to simulate a crash just after the last writes."""
    (commits_dir,) = Path(checkpoint_dir).glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table from a data directory without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_multiset(rows: DataFrame | pa.Table | Sequence[tuple]) -> Counter:
    """Convert rows to a multiset of tuples in which NaN values compare equal."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = list(zip(*(column.to_pylist() for column in rows.columns)))
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the result has the query's columns (in order) and rows (in any order)."""
    expected_table = run_duckdb_query(data_dir, query)
    assert result_df.columns == expected_table.column_names
    actual = to_multiset(result_df)
    expected = to_multiset(expected_table)
    assert (
        actual == expected
    ), f"extra: {[*actual - expected][:3]}, missing: {[*expected - actual][:3]}"


def get_data_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Map each Parquet data file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*.parquet")
    }


def collect_local_paths(paths_df: DataFrame) -> set[Path]:
    """Collect a single-column DataFrame of file URIs as local paths."""
    return {Path(path.removeprefix("file:")) for (path,) in paths_df.collect()}


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    plans = []
    prior_ids = {x.executionId() for x in list_executions()}
    yield plans
    plans += [
        x.physicalPlanDescription()
        for x in list_executions()
        if x.executionId() not in prior_ids
    ]


def _to_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _to_comparable(value: Any) -> Any:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 12)
    return tuple(value) if isinstance(value, list) else value
