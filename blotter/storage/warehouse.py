"""Merge-on-read Parquet metric tables with atomic commits and snapshot isolation.

Parquet has no ``MERGE``, and overwriting a table in place breaks concurrent readers and loses data
on a crash. Instead, each change is written to a new directory, and a small versioned manifest lists
the committed directories::

    <root>/_commits/0000000007.json
    <root>/state_totals/commit=0000000007-<random>/part-*.parquet

A micro-batch therefore updates all its tables atomically. The manifest also records each writer's
last step, which makes replays idempotent. An existing ``<root>/<name>.parquet`` from earlier runs
is used as the table's base data. Files are never modified or deleted once written.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.parallel import run_concurrently
from blotter.schema import columns
from blotter.storage import files
from blotter.storage.parquet import create_empty_df
from blotter.storage.steps import Step


class MissingTableError(LookupError):
    """The table is not registered in this warehouse and has no base data from earlier runs."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the same table first. Nothing was committed; safe to retry."""


def append_rows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Append the changes to the stored rows. This is the default merge strategy."""
    return stored.unionByName(changes.drop("commit"))


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and merge strategy.

    ``merge(stored, changes)`` returns the current rows. ``changes`` has an extra ``commit`` column
    that sorts in write order. Each commit's changes must be valid table content on their own (for
    example, one row per key), and the result must not depend on how commits are grouped.
    Non-nullable columns in the schema are validated on every write.
    """

    name: str
    schema: StructType = field(compare=False)
    merge: Callable[[DataFrame, DataFrame], DataFrame] = field(
        default=append_rows, compare=False
    )


TableRows = Mapping[Table, DataFrame]


@dataclass(frozen=True)
class Snapshot:
    """A consistent view of all tables as of one commit, isolated from later commits.

    ``tables`` maps each table name to its base directory (or None), then its change directories.
    """

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, Sequence[str | None]] = field(default_factory=dict)
    steps: Mapping[str, int] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        """Return whether the table is registered or has base data from earlier runs."""
        return table.name in self.tables or any(self.folders(table))

    def folders(self, table: Table) -> Sequence[str | None]:
        """Return the table's entry in ``tables``, or its initial entry if not yet registered."""
        if table.name in self.tables:
            return self.tables[table.name]
        base_dir = f"{table.name}.parquet"
        return [
            base_dir if files.exists(self.spark, f"{self.root}/{base_dir}") else None
        ]

    def read(self, table: Table) -> DataFrame:
        """Read the table as of this snapshot."""
        if not self.has(table):
            raise MissingTableError(f"no table {table.name} in {self.root}")
        if len(active_dirs := [*filter(None, self.folders(table))]) < 2:
            return self._scan(table.schema, active_dirs)
        return table.merge(*self.parts(table)).selectExpr(*table.schema.names)

    def parts(self, table: Table) -> tuple[DataFrame, DataFrame]:
        """Return the table's base data and changes, the two inputs to ``table.merge``."""
        base_dir, *change_dirs = self.folders(table)
        schema = StructType([*table.schema, *columns(commit="string")])
        changes_df = self._scan(
            schema, change_dirs, basePath=f"{self.root}/{table.name}"
        )
        return self._scan(table.schema, [base_dir] if base_dir else []), changes_df

    def includes(self, step: Step) -> bool:
        """Return whether the step has already been committed."""
        return step.writer in self.steps and self.steps[step.writer] >= step.number

    def latest(self) -> "Snapshot":
        """Return the snapshot of the latest commit."""
        version = files.find_last_sequence_number(
            self.spark, self._commit_path, self.version
        )
        if version == self.version:
            return self
        manifest = json.loads(files.read_text(self.spark, self._commit_path(version)))
        tables = {
            name: [x["stored"], *x["changes"]] for name, x in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, manifest["steps"])

    def create(self, *tables: Table, writer: str | None = None) -> None:
        """Create any missing tables and register the writer, if new, with no committed steps."""
        missing = {t.name: self.folders(t) for t in tables if t.name not in self.tables}
        step = Step(writer, -1) if writer and writer not in self.steps else None
        if missing or step:
            self._point_to(missing, step)

    def commit(
        self,
        step: Step | None = None,
        merge: TableRows | None = None,
        replace: TableRows | None = None,
    ) -> None:
        """Overwrite the ``replace`` tables, then apply the ``merge`` changes, in one atomic commit.

        This is a no-op if the step has already been committed.
        """
        if step and self.includes(step):
            return
        replace, merge = replace or {}, merge or {}
        writes = (
            partial(self._write, *entry) for entry in [*replace.items(), *merge.items()]
        )
        new_dirs = iter(run_concurrently(self.spark, *writes))
        updates = {table.name: [next(new_dirs)] for table in replace}
        for table in merge:
            updates[table.name] = [
                *(updates.get(table.name) or self.folders(table)),
                next(new_dirs),
            ]
        self._point_to(updates, step)

    def _write(self, table: Table, df: DataFrame) -> str:
        def require_not_null(name: str) -> str:
            return f"nvl(`{name}`, raise_error('{table.name}.{name} must not be null')) AS `{name}`"

        exprs = [
            f"`{f.name}`" if f.nullable else require_not_null(f.name)
            for f in table.schema
        ]
        directory = (
            f"{table.name}/commit={self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        )
        df.selectExpr(*exprs).write.parquet(f"{self.root}/{directory}")
        return directory

    def _point_to(
        self, updates: Mapping[str, Sequence[str | None]], step: Step | None
    ) -> None:
        """Write the next manifest, preserving concurrent commits to other tables."""
        current = self.latest()
        if any(current.tables.get(name) != self.tables.get(name) for name in updates):
            raise ConcurrentWriteError(f"another writer changed {', '.join(updates)}")
        entries = {**current.tables, **updates}.items()
        tables = {
            name: {"stored": dirs[0], "changes": dirs[1:]} for name, dirs in entries
        }
        steps = {**current.steps, step.writer: step.number} if step else current.steps
        manifest_json = json.dumps({"tables": tables, "steps": steps}, indent=1)
        try:
            files.publish_text(
                self.spark, self._commit_path(current.version + 1), manifest_json
            )
        except FileExistsError:
            self._point_to(updates, step)

    def _scan(
        self, schema: StructType, directories: Sequence[str], **options: str
    ) -> DataFrame:
        if not directories:
            return create_empty_df(self.spark, schema)
        paths = (f"{self.root}/{directory}" for directory in directories)
        return self.spark.read.schema(schema).options(**options).parquet(*paths)

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"


@dataclass(frozen=True)
class Warehouse:
    """The tables under one root directory. Every operation uses the latest commit."""

    spark: SparkSession
    root: str

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, for consistent multi-table reads or read-modify-write."""
        return Snapshot(self.spark, self.root).latest()

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit."""
        return self.snapshot().read(table)

    def create(self, *tables: Table, writer: str | None = None) -> None:
        """Create any missing tables and register the writer, if new, with no committed steps."""
        self.snapshot().create(*tables, writer=writer)

    def merge(self, changes: TableRows, step: Step | None = None) -> None:
        """Atomically merge changes into the given tables, unless the step is already committed."""
        self.snapshot().commit(step, merge=changes)

    def replace(self, contents: TableRows, step: Step | None = None) -> None:
        """Atomically overwrite the given tables, unless the step is already committed."""
        self.snapshot().commit(step, replace=contents)
