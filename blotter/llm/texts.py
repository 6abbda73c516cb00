"""Vectorized tokenization and hashing of a task's texts, a few megabytes at a time."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.memory import release_memory

CHUNK_BYTES = 1 << 20
DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
# Byte classes for Texts.tokens. Class 0 marks delimiters; all non-ASCII bytes count as letters.
WORD_MASK = bytes(byte not in WHITESPACE_BYTES for byte in range(256))
TERM_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
TERM_AND_PUNCTUATION_CLASSES = bytes(
    term or 2 * word for term, word in zip(TERM_MASK, WORD_MASK)
)

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_TOKEN_BYTES = 48


@dataclass(frozen=True)
class Ragged:
    """A ragged array stored contiguously: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(), sizes)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Return the per-row sums of an array aligned with ``values``."""
        totals = np.zeros(len(self), per_value[:0].sum().dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            per_value, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def take(self, rows: np.ndarray) -> "Ragged":
        sizes = self.sizes[rows]
        return Ragged.of_sizes(self.values[ranges(self.bounds[rows], sizes)], sizes)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts concatenated in a single buffer. Nulls are treated as empty strings."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        bounds = self.bounds.tolist()
        return (self.data[start:end] for start, end in zip(bounds, bounds[1:]))

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds)

    def count(self, classes: bytes) -> np.ndarray:
        """Count the bytes with a nonzero class in each text."""
        matches = np.frombuffer(self.data.translate(classes), np.uint8) > 0
        return Ragged(matches, self.bounds).sums(matches)

    def tokens(self, classes: bytes = WORD_MASK) -> tuple[Ragged, np.ndarray]:
        """Return token start offsets, grouped by text, and a flat array of end offsets.

        A token is a maximal run of bytes with the same nonzero class.
        """
        byte_classes = np.frombuffer(self.data.translate(classes), np.uint8)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        token_indices = np.flatnonzero(byte_classes[boundaries[:-1]] > 0)
        starts = boundaries[token_indices]
        return (
            Ragged(starts, np.searchsorted(starts, self.bounds)),
            boundaries[token_indices + 1],
        )

    def hashed(self, classes: bytes = WORD_MASK) -> Ragged:
        """Return a 64-bit hash of every token, grouped by text."""
        starts, ends = self.tokens(classes)
        return Ragged(hash_spans(self.data, starts.values, ends), starts.bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(prefix_hash: np.ndarray, item_hash: np.ndarray) -> np.ndarray:
    """Return a sequence's hash, given the hashes of its prefix and its last item."""
    return mix(prefix_hash * _HASH_MULTIPLIER + item_hash)


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the uint64 at each byte offset, including ``len(data)``, zero-padded past the end."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``."""
    words, sizes = sliding_uint64(data), ends - starts
    hashes = combine_hashes(
        sizes.astype(np.uint64), words[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_TOKEN_BYTES, 8):
        remaining = sizes[pending] - offset
        next_words = (
            words[starts[pending] + offset] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = combine_hashes(hashes[pending], next_words)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def windows(tokens: Ragged, width: int) -> Ragged:
    """Hash every n-gram of ``width`` consecutive tokens in each row."""
    hashes = tokens.values
    for offset in range(1, width):
        hashes = combine_hashes(hashes[:-1], tokens.values[offset:])
    sizes = np.maximum(tokens.sizes - width + 1, 0)
    return Ragged.of_sizes(hashes[ranges(tokens.bounds[:-1], sizes)], sizes)


def distinct_per_row(*arrays: Ragged) -> Ragged:
    """Return each row's sorted distinct values across arrays. Values must be in ``0..2**31 - 1``."""
    pairs = np.sort(
        np.concatenate([x.rows << 32 | x.values.astype(np.int64) for x in arrays])
    )
    pairs = pairs[is_run_start(pairs)]
    bounds = np.searchsorted(pairs, np.arange(len(arrays[0]) + 1) << 32)
    return Ragged(pairs.astype(np.int32), bounds)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return whether each row differs from the previous row in any of the columns."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return differs


def iter_chunk_slices(sizes: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into slices whose total size exceeds ``limit`` by at most their last row."""
    sizes = sizes.fill_null(0).to_numpy()
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    chunk_starts = np.flatnonzero(is_run_start(offsets // limit)).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(sizes)])


def map_text_column(func: Callable[[Texts], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the ``text`` column in chunks, using an Arrow UDF."""

    @F.arrow_udf(result_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(pc.binary_length(batch)):
                yield func(Texts.of(batch[chunk_slice]))
        release_memory()

    return map_chunks(text_bytes())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same names."""
    names = df.select(struct_col).schema[0].dataType.names
    struct_df = df.withColumn(names[0], struct_col).drop(*names[1:])
    return struct_df.withColumns({name: F.col(names[0])[name] for name in names})


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes."""
    return F.col("text").cast("binary")


def document_key() -> Column:
    """Return the ``doc`` key, which distinguishes documents even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text")).cast(DOCUMENT_KEY_TYPE).alias("doc")
