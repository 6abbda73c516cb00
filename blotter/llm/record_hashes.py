"""Compute the SHA-256 of every record in WARC files stored in a column or on a file system.

Files on a file system are read in *splits*: byte ranges that are processed in parallel. A task
cannot know where its split's first record begins, so it scans for the first likely record start.
That guess is wrong if a payload embeds a record or a header is corrupt. Each guess is therefore
validated against the end offset of the preceding records, and misaligned splits are re-read from
that offset. The result matches a sequential read of the whole file, regardless of split size.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import batched
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.llm.warc import (
    Content,
    FileByteView,
    Frame,
    find_record_start,
    iter_frames,
)
from blotter.schema import columns
from blotter.storage.scratch import Materializer

_RECORD_SCHEMA = columns(
    position="long",
    digest="binary",
    length="long",
    record_id="string",
    target_uri="string",
)
_FILE_SCHEMA = columns(replica="string", archive="string")
_SPLIT_SCHEMA = StructType([*_FILE_SCHEMA, *columns(path="string", start="long")])

_RECORDS_PER_BATCH = 10_000


def hash_records_from_content(files: DataFrame) -> DataFrame:
    """Return one row per WARC record in ``content``, with its file's ``replica`` and ``archive``.

    Each row has the record's ``position``, ``digest``, ``length``, ``record_id`` and
    ``target_uri``. An empty file yields one row of length 0. Input rows with a null are skipped.
    """
    schema = StructType([*_FILE_SCHEMA, *_RECORD_SCHEMA])
    arrow_schema = to_arrow_schema(schema)

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _iter_rows(batches):
            content = file["content"]
            yield from _iter_hash_batches(file, content, 0, len(content), arrow_schema)

    return (
        files.select(*_FILE_SCHEMA.names, "content")
        .dropna()
        .mapInArrow(hash_files, schema)
    )


def hash_records_from_paths(
    files: DataFrame, split_bytes: int, materializer: Materializer
) -> DataFrame:
    """Hash the records of files listed by ``path`` (a URI) and ``length``.

    Returns the same rows as :func:`hash_records_from_content`, materialized. Executors open the
    files with PyArrow and raise an error if a file's size no longer matches ``length``.
    """
    if split_bytes < 1:
        raise ValueError("a split needs a byte")
    listing = (
        files.select(*_FILE_SCHEMA.names, "path", F.col("length").alias("size"))
        .dropna()
        .distinct()
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits = listing.withColumn("start", F.explode(starts))
    splits = materializer(
        splits.withColumn("stop", F.least(F.col("start") + split_bytes, "size"))
    )

    initial_splits = splits.withColumn("entry", F.when(F.col("start") == 0, 0))
    records = materializer(_hash_splits(initial_splits, split_bytes))
    # Each iteration fixes at least the first misaligned split of every file.
    while not (
        misaligned := materializer(_find_misaligned_splits(splits, records))
    ).isEmpty():
        aligned_records = records.join(misaligned, _SPLIT_SCHEMA.names, "left_anti")
        records = materializer(
            aligned_records.unionByName(_hash_splits(misaligned, split_bytes))
        )
    return records.select(*_FILE_SCHEMA.names, *_RECORD_SCHEMA.names)


def _hash_splits(splits: DataFrame, split_bytes: int) -> DataFrame:
    """Hash the records that start in each split, from its ``entry`` offset (guessed if null)."""
    schema = StructType([*_SPLIT_SCHEMA, *_RECORD_SCHEMA])
    arrow_schema = to_arrow_schema(schema)

    def hash_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _iter_rows(batches):
            filesystem, path = FileSystem.from_uri(
                re.sub("^s3a:", "s3:", split["path"])
            )
            with filesystem.open_input_file(path) as file:
                content, entry_offset, stop = (
                    FileByteView(file),
                    split["entry"],
                    split["stop"],
                )
                if len(content) != split["size"]:
                    raise OSError(f"{split['path']} has changed since it was listed")
                if entry_offset is None:
                    entry_offset = find_record_start(
                        content, _is_compressed(split), split["start"], stop
                    )
                yield from _iter_hash_batches(
                    split, content, entry_offset, stop, arrow_schema
                )

    n_bytes = splits.selectExpr("nvl(sum(stop - start), 0)").first()[0]
    n_partitions = max(
        n_bytes // split_bytes, splits.sparkSession.sparkContext.defaultParallelism
    )
    return splits.repartition(n_partitions).mapInArrow(hash_ranges, schema)


def _find_misaligned_splits(splits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the splits whose first record is not at ``entry``, where the preceding records end."""
    record_bounds = records.groupBy(*_SPLIT_SCHEMA.names).agg(
        F.min("position").alias("first"),
        F.max(F.expr("position + length")).alias("end"),
    )
    file_window = Window.partitionBy(*_FILE_SCHEMA.names, "path").orderBy("start")
    previous_end = F.max("end").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_entry = splits.join(record_bounds, _SPLIT_SCHEMA.names, "left").withColumn(
        "entry", previous_end
    )
    misaligned = with_entry.where(
        "entry >= start AND NOT first <=> if(entry < stop, entry, NULL)"
    )
    return misaligned.drop("first", "end")


def _iter_hash_batches(
    file: Mapping[str, Any], content: Content, start: int, stop: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    # Emit one zero-length record for an empty file so that it still appears in the output.
    frames = [Frame(0, 0, None, None)]
    if len(content):
        frames = iter_frames(content, _is_compressed(file), start, stop)
    key_values = [file[name] for name in schema.names[: -len(_RECORD_SCHEMA)]]
    rows = (
        (*key_values, x.start, x.sha256(content), x.end - x.start, *x[2:])
        for x in frames
    )
    for batch in batched(rows, _RECORDS_PER_BATCH):
        yield pa.record_batch([*map(list, zip(*batch))], schema=schema)


def _is_compressed(file: Mapping[str, Any]) -> bool:
    return file["archive"].endswith(".gz")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())
