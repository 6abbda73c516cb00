"""Look up the corpus-wide frequency of each text's n-grams.

A table of all n-grams is too large to broadcast, and joining it to one row per token would shuffle
many times the corpus size. Instead, texts are packed into blocks of a few megabytes. Each block
pre-aggregates its keys and hash-partitions the distinct ones into shards. Each shard sums the
counts and responds to each block with only the totals, in request order. The number of shards is
chosen so that each covers about two blocks of data.

A key is sent to its shard once per block, however frequent it is. All keys from one block to one
shard are shuffled as a single row, so the worst case is one row per key.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.llm.memory import release_memory
from blotter.llm.texts import Ragged, Texts, iter_chunk_slices, is_run_start
from blotter.operators.joins import union_all
from blotter.storage.scratch import Materializer

BLOCK_BYTES = 4 << 20
# Per-row overhead added to the text size, so that empty texts also count toward the block size.
_ROW_BYTES = 32


@dataclass(frozen=True)
class CountSpec:
    """Defines the keys to count. ``count`` returns a block's sorted distinct keys and their counts.

    The high bits of a 64-bit key select its shard, and its low ``key_bytes`` bytes distinguish it
    from the million or so other keys in that shard. Keys that collide in both are counted as one.
    """

    count: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    key_bytes: int = 8


@dataclass(frozen=True)
class CorpusCounts:
    """Corpus-wide counts of a block's keys, plus the corpus's total and distinct key counts."""

    counts: np.ndarray
    n_occurrences: int
    n_distinct: int


def map_with_counts(
    rows: DataFrame,
    specs: Sequence[CountSpec],
    map_fn: Callable[[pa.RecordBatch, list[CorpusCounts]], pa.RecordBatch],
    schema: StructType | str,
    store: Materializer,
) -> DataFrame:
    """Apply ``map_fn`` to each block of ``rows``, passing one :class:`CorpusCounts` per spec.

    ``rows`` must have a ``text`` column. Blocks and shard responses are materialized with
    ``store``, so they stay consistent if an executor is lost.
    """
    blocks_df = store(_serialize_blocks(rows))
    n_shards = math.ceil(
        (blocks_df.agg(F.sum("size")).first()[0] or 1) / (2 * BLOCK_BYTES)
    )
    responses_df = union_all(
        store(_count(blocks_df, spec, n_shards)).withColumn("tally", F.lit(spec_index))
        for spec_index, spec in enumerate(specs)
    )
    stats_df = responses_df.groupBy("tally").agg(
        F.sum("n_occurrences"), F.sum("n_distinct")
    )
    corpus_stats = [tuple(row[1:]) for row in sorted(stats_df.collect())]

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        responses, totals = responses.sort_by("shard"), []
        for spec_index, stats in enumerate(corpus_stats):
            encoded_counts = responses.filter(pc.equal(responses["tally"], spec_index))[
                "counts"
            ].combine_chunks()
            totals.append(
                CorpusCounts(_decode_varints(Texts.of(encoded_counts).data), *stats)
            )
        result = map_fn(_deserialize_block(block["rows"][0]), totals)
        release_memory()
        return pa.table(result)

    responses_by_block = responses_df.select(
        "block", "tally", "shard", "counts"
    ).groupBy("block")
    return (
        blocks_df.groupBy("block")
        .cogroup(responses_by_block)
        .applyInArrow(process_block, schema)
    )


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in key order, and every key's dense rank."""
    order, sorted_keys = sort_keys(keys)
    is_first = is_run_start(sorted_keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order[is_first], ranks


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of non-negative 64-bit keys, and the sorted keys.

    Sorting values is much faster than an argsort, so each index is packed into the low bits of its
    key. A second, cheap sort on the nearly sorted result orders any keys that differ only in the
    bits dropped by packing.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys.view(np.uint64) >> dropped_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    sorted_keys = keys[order]
    if np.any(sorted_keys[1:] < sorted_keys[:-1]):
        tiebreak_order = np.argsort(sorted_keys, kind="stable")
        return order[tiebreak_order], sorted_keys[tiebreak_order]
    return order, sorted_keys


def _serialize_blocks(rows: DataFrame) -> DataFrame:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            row_sizes = pc.add(pc.binary_length(batch["text"]).fill_null(0), _ROW_BYTES)
            for block_slice in iter_chunk_slices(row_sizes, BLOCK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch[block_slice])
                block_size = pc.sum(row_sizes[block_slice]).as_py()
                yield pa.record_batch(
                    {"size": [block_size], "rows": [sink.getvalue().to_pybytes()]}
                )
        release_memory()

    blocks_df = rows.mapInArrow(serialize, "size long, rows binary")
    return blocks_df.withColumn("block", F.monotonically_increasing_id())


def _deserialize_block(block: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(block.as_buffer(), options=options).read_next_batch()


def _count(blocks_df: DataFrame, spec: CountSpec, n_shards: int) -> DataFrame:
    key_bytes = spec.key_bytes

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"], batch["rows"]):
                keys, counts = spec.count(_deserialize_block(payload))
                shard_ids = (keys >> 32) * np.uint64(n_shards) >> 32
                shard_offsets = np.append(
                    np.flatnonzero(is_run_start(shard_ids)), len(keys)
                )
                truncated_keys = (
                    keys.astype("<u8")
                    .view(np.uint8)
                    .reshape(-1, 8)[:, :key_bytes]
                    .ravel()
                )
                requests = {
                    "block": pa.repeat(block_id, len(shard_offsets) - 1),
                    "shard": shard_ids[shard_offsets[:-1]].astype(np.int64),
                    "keys": _to_binary_array(truncated_keys, shard_offsets * key_bytes),
                    "counts": _encode_varints(counts, shard_offsets),
                }
                yield pa.record_batch(requests)
        release_memory()

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        requested_keys = Texts.of(requests["keys"].combine_chunks())
        keys = np.zeros((len(requested_keys.data) // key_bytes, 8), np.uint8)
        keys[:, :key_bytes] = np.frombuffer(requested_keys.data, np.uint8).reshape(
            -1, key_bytes
        )
        _, ranks = factorize_keys(keys.view("<u8").ravel())
        counts = _decode_varints(Texts.of(requests["counts"].combine_chunks()).data)
        totals = np.bincount(ranks, counts).astype(np.int64)
        is_first_row = np.arange(len(requests)) == 0
        responses = {
            "block": requests["block"],
            "shard": requests["shard"],
            "counts": _encode_varints(
                totals[ranks], requested_keys.bounds // key_bytes
            ),
            "n_occurrences": is_first_row * totals.sum(),
            "n_distinct": is_first_row * np.count_nonzero(totals),
        }
        return pa.table(responses)

    requests_df = blocks_df.mapInArrow(
        build_requests, "block long, shard long, keys binary, counts binary"
    )
    schema = (
        "block long, shard long, counts binary, n_occurrences long, n_distinct long"
    )
    return requests_df.groupBy("shard").applyInArrow(aggregate_shard, schema)


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice between consecutive offsets as LEB128, where most counts take one byte."""
    byte_lengths = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >> shift > 0
    encoded = Ragged.of_sizes(np.empty(byte_lengths.sum(), np.uint8), byte_lengths)
    positions = encoded.bounds[:-1]
    while len(values):
        has_more = values > 127
        encoded.values[positions] = values & 127 | has_more * 128
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return _to_binary_array(encoded.values, encoded.bounds[offsets])


def _decode_varints(data: bytes) -> np.ndarray:
    encoded = np.frombuffer(data, np.uint8)
    positions = np.flatnonzero(encoded < 128)
    values = encoded[positions].astype(np.int64)
    pending = np.arange(len(values))
    while len(pending):
        has_more = encoded[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << 7 | encoded[positions] & 127
    return values


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
