"""Exact substring deduplication using sparse suffix arrays built in parallel.

A *window* is ``min_bytes`` consecutive bytes of a text. Its *core* is its minimizer, the k-mer with
the smallest hash, and its *anchor* is the position where the core starts. Equal windows have their
anchor at the same offset, so only suffixes at anchors need sorting (Grabowski and Raniszewski,
"Sampling the suffix array with minimizers", 2015). A *segment* spans all windows sharing an anchor.

1. Count the cores. A segment with a unique core contains no duplicate and is never shuffled.
2. Partition the other segments into buckets by core. Each bucket deep-shallow sorts the suffixes
   that start at its anchors, and the matching suffixes of the reversed text.
3. Two windows are equal if their anchors fall in the same interval of both LCP arrays.

Hashes only decide which segments are compared; every match is byte-exact. A core that is too
frequent for one task is salted across buckets, and its distinct segments go through the same steps
again with longer cores, which spreads them out. The longest core is the whole window, at which
point only equal segments share a core.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.memory import release_memory
from blotter.llm.suffix_sort import sort_suffixes
from blotter.llm.texts import (
    DOCUMENT_KEY_TYPE,
    LOW_BYTE_MASKS,
    Texts,
    combine_hashes,
    iter_chunk_slices,
    document_key,
    sliding_uint64,
    mix,
    map_text_column,
    ranges,
    is_run_start,
    text_bytes,
    with_struct_fields,
)
from blotter.operators.joins import union_all
from blotter.storage.scratch import (
    Materializer,
    materialize,
    materialize_bucketed,
    working_tables,
)

# Average segments per bucket, and the segment count above which a skewed core is salted.
BUCKET_SEGMENTS = 12_000
CORE_SEGMENTS = 40_000
# Texts are scanned in overlapping chunks of this many windows.
PIECE_WINDOWS = 1 << 16

_DOC = f"doc {DOCUMENT_KEY_TYPE}"
_SPANS = "array<struct<start: long, end: long>>"
_HASH_BYTES = 8


@dataclass(frozen=True)
class BucketedDocuments:
    """A materialized copy of the documents that can be reused across searches.

    Each search joins the texts with its results. Bucketing by that join key avoids shuffling the
    full documents.
    """

    rows: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> "BucketedDocuments":
        return cls(materialize_bucketed(_key_documents(docs), "doc", "documents"))


def remove_duplicate_substrings(
    docs: DataFrame | BucketedDocuments,
    min_bytes: int = 400,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences count, including overlapping ones and those within a single text. Matches never
    cross text boundaries. Adds ``n_bytes``, ``spans`` (maximal removed ranges as UTF-8 byte
    offsets), ``n_removed`` and ``kept`` (the remaining bytes) to every row. With
    ``whole_characters``, spans are expanded to character boundaries so ``kept`` is valid UTF-8.

    Null text is treated as empty. IDs may be null or duplicated; the entire text of a duplicate
    row counts as repeated.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    rows = _key_documents(docs)
    with working_tables(rows.sparkSession, "suffixes") as materializer:
        matches = _find_repeated_spans(rows, text_bytes(), min_bytes, materializer)
        spans_by_doc = matches.groupBy("doc").agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
        spans = materialize(spans_by_doc, "repeated_spans")

    @F.arrow_udf(f"n_bytes long, spans {_SPANS}, n_removed long, kept binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for chunk in iter_chunk_slices(pc.binary_length(texts)):
                yield _remove_spans(
                    Texts.of(texts[chunk]), spans[chunk], whole_characters
                )
        release_memory()

    with_spans = rows.join(spans, "doc", "left").select(
        F.col("row").withField("spans", F.col("spans"))
    )
    return with_struct_fields(
        with_spans.toDF("row").select("row.*"), remove_spans_udf(text_bytes(), "spans")
    )


def drop_repeated_passages(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove repeated passages from ``text`` and drop documents that lose all their words."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduped = remove_duplicate_substrings(
        rows.withColumn("row", F.col("row").dropFields("text")), min_bytes, True
    )
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    remaining = deduped.withColumn("text", text).filter(
        r"n_removed = 0 OR text RLIKE '\\S'"
    )
    original_columns = {name: F.col("row")[name].alias(name) for name in docs.columns}
    return remaining.select(*(original_columns | {"text": F.col("text")}).values())


def find_repeated_words(
    docs: DataFrame | BucketedDocuments, min_words: int
) -> DataFrame:
    """Find every word covered by a sequence of ``min_words`` words that occurs more than once.

    Runs the search from :func:`remove_duplicate_substrings` over 64-bit word hashes, so word length
    and whitespace do not matter. Returns one row per maximal span of repeated words, with the
    document key ``doc`` and the ``start`` and ``end`` word offsets.

    Null text has no words. Duplicate rows count as fully repeated and share one set of spans.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    rows = _key_documents(docs)
    hashes = map_text_column(_hash_words, "binary")
    with working_tables(rows.sparkSession, "suffixes") as materializer:
        byte_spans = _find_repeated_spans(
            rows, hashes, min_words * _HASH_BYTES, materializer
        )
        # Round inward: a match can extend by chance into the hashes of adjacent, different words.
        start = F.ceil(F.col("start") / _HASH_BYTES)
        end = F.floor(F.col("end") / _HASH_BYTES)
        word_spans = byte_spans.withColumns({"start": start, "end": end}).filter(
            "end > start"
        )
        return materialize(_merge_spans(word_spans), "repeated_words")


def _key_documents(docs: DataFrame | BucketedDocuments) -> DataFrame:
    """Return each document's key as ``doc`` and all its columns as the struct ``row``."""
    if isinstance(docs, BucketedDocuments):
        return docs.rows
    return docs.select(document_key(), F.struct("*").alias("row"))


def _hash_words(texts: Texts) -> pa.Array:
    words = texts.hashed()
    return pa.array(
        list(Texts(words.values.tobytes(), words.bounds * _HASH_BYTES)), pa.binary()
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans.withColumn("after_gap", F.col("start") > previous_end)
    runs = gaps.withColumn("run", F.count_if("after_gap").over(doc_window)).groupBy(
        "doc", "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


@dataclass(frozen=True)
class _Search:
    """Parameters for one search round: window length, core length and minimizer hash seed."""

    window: int
    core: int
    seed: int = 0

    def narrower(self) -> "_Search":
        return _Search(
            self.window, self.window - (self.window - self.core) // 5, self.seed + 1
        )


def _find_repeated_spans(
    rows: DataFrame, bytes_col: Column, min_bytes: int, materializer: Materializer
) -> DataFrame:
    """Return possibly overlapping repeated spans in ``bytes_col``, an expression over ``text``."""
    # Each row of ``texts`` is a slice of a ``doc`` at offset ``start``, initially the full text.
    texts = rows.select("doc", F.lit(0).alias("start"), "row.text")
    keys = ["doc"]
    search = _Search(min_bytes, min(32, (min_bytes + 1) // 2))
    span_dfs = []
    while True:
        anchors = materializer(
            _find_anchors(texts.withColumn("text", bytes_col), search)
        )
        counts = anchors.groupBy("core").agg(
            F.count("*").alias("n"), F.max("echo").alias("echo")
        )
        repeated_cores = materializer(counts.filter("n > 1 OR echo > 0").drop("echo"))
        n_segments, max_core_count = repeated_cores.selectExpr(
            "nvl(sum(n), 0)", "nvl(max(n), 0)"
        ).first()

        segments = _extract_segments(
            texts, bytes_col, anchors.join(repeated_cores, "core"), keys
        )
        salt = F.pmod(F.xxhash64("doc", "start"), F.ceil(F.col("n") / CORE_SEGMENTS))
        bucket = F.pmod(
            F.xxhash64("core") % 2**40 + salt, n_segments // BUCKET_SEGMENTS + 1
        )
        results = materializer(
            _search_buckets(segments.withColumn("bucket", bucket), search)
        )
        span_dfs.append(results.filter("end > start").select("doc", "start", "end"))
        if max_core_count <= CORE_SEGMENTS:
            return union_all(span_dfs)
        texts = results.filter("text IS NOT NULL").selectExpr(
            "doc", "origin AS start", "text"
        )
        search = search.narrower()
        bytes_col = F.col("text")
        keys = ["doc", "start"]


def _find_anchors(texts: DataFrame, search: _Search) -> DataFrame:
    """Return one row of metadata per segment, without the segment's bytes."""

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(
                pc.binary_length(batch["text"]), PIECE_WINDOWS
            ):
                batch_texts = Texts.of(batch["text"][rows])
                text_keys = batch[rows].select(["doc", "start"])
                for chunk_start in range(
                    0, len(batch_texts.data) - search.window + 1, PIECE_WINDOWS
                ):
                    data = batch_texts.data[
                        chunk_start : chunk_start + PIECE_WINDOWS + search.window - 1
                    ]
                    chunk = Texts(
                        data, np.clip(batch_texts.bounds - chunk_start, 0, len(data))
                    )
                    text_indices, columns = _compute_segments(chunk, search)
                    columns["offset"] += chunk_start - batch_texts.bounds[text_indices]
                    segment_keys = text_keys.take(text_indices)
                    yield pa.record_batch(
                        {"doc": segment_keys["doc"], "start": segment_keys["start"]}
                        | columns
                    )
        release_memory()

    segment_fields = "core long, offset long, size long, lead long, echo long"
    return texts.mapInArrow(find_segments, f"{_DOC}, start int, {segment_fields}")


def _compute_segments(
    texts: Texts, search: _Search
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each segment's text index and its metadata columns.

    The columns are ``core``, ``offset``, ``size``, ``lead`` (the anchor's offset in the segment)
    and ``echo``. Periodic text produces an identical segment for each period. Only the first is
    returned, and its ``echo`` is the number of bytes the others extend beyond it.
    """
    n_windows = np.maximum(np.diff(texts.bounds) - search.window + 1, 0)
    offsets = ranges(texts.bounds[:-1], n_windows)
    cores = _hash_cores(texts.data, search)
    anchors = _sliding_argmin(cores, search.window - search.core + 1)[offsets]
    first_windows = np.flatnonzero(is_run_start(anchors))
    sizes = np.diff(first_windows, append=len(offsets)) + search.window - 1
    offsets = offsets[first_windows]
    anchors = anchors[first_windows]
    text_indices = np.searchsorted(texts.bounds, offsets, "right") - 1
    cores = cores[anchors].view(np.int64)
    anchor_offsets = anchors - offsets

    data = np.frombuffer(texts.data, np.uint8)
    periodic_bytes = np.zeros(len(offsets), np.int64)
    keep_mask = np.ones(len(offsets), bool)
    run_starts = np.flatnonzero(
        is_run_start(text_indices, cores, anchor_offsets, sizes)
    )
    run_lengths = np.diff(run_starts, append=len(offsets))
    for first, length in zip(run_starts[run_lengths > 1], run_lengths[run_lengths > 1]):
        period = sizes[first] - search.window + 1
        run_data = data[offsets[first] : offsets[first + length - 1] + sizes[first]]
        n_periodic = np.append(run_data[period:] != run_data[:-period], True).argmax()
        n_equal = max((n_periodic - sizes[first]) // period + 1, 0)
        periodic_bytes[first], keep_mask[first + 1 : first + 1 + n_equal] = (
            n_equal * period,
            False,
        )
    columns = {
        "core": cores,
        "offset": offsets,
        "size": sizes,
        "lead": anchor_offsets,
        "echo": periodic_bytes,
    }
    return text_indices[keep_mask], {
        name: column[keep_mask] for name, column in columns.items()
    }


def _hash_cores(data: bytes, search: _Search) -> np.ndarray:
    """Hash the core-length substring at every position using prefix doubling."""
    covered = min(search.core, 8)
    hashes = sliding_uint64(data)[: len(data) - covered + 1] & LOW_BYTE_MASKS[covered]
    hashes = mix(hashes + np.uint64(search.seed + 1))
    while covered < search.core:
        step = min(covered, search.core - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of every ``width`` consecutive hashes, comparing their upper 32 bits."""
    minima = hashes & ~LOW_BYTE_MASKS[4] | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & LOW_BYTE_MASKS[4]).view(np.int64)


def _extract_segments(
    texts: DataFrame, bytes_col: Column, anchors: DataFrame, keys: list[str]
) -> DataFrame:
    """Return each segment with its bytes as ``text`` and its document offset as ``start``."""

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(pc.binary_length(batch["text"])):
                batch_texts, segment_lists = (
                    Texts.of(batch["text"][rows]),
                    batch["wanted"][rows],
                )
                segments = pa.RecordBatch.from_struct_array(segment_lists.flatten())
                text_indices = np.repeat(
                    np.arange(len(batch_texts)), pc.list_value_length(segment_lists)
                )
                offsets = segments["offset"].to_numpy()
                byte_ranges = zip(
                    (batch_texts.bounds[text_indices] + offsets).tolist(),
                    segments["size"].to_pylist(),
                )
                columns = {
                    "doc": batch["doc"][rows].take(text_indices),
                    "start": (
                        batch["start"][rows].to_numpy()[text_indices] + offsets
                    ).astype(np.int32),
                    "text": [
                        batch_texts.data[start : start + size]
                        for start, size in byte_ranges
                    ],
                }
                yield pa.record_batch(
                    columns | {name: segments[name] for name in passthrough_columns}
                )
        release_memory()

    passthrough_columns = ("core", "n", "lead", "echo")
    segments_agg = F.collect_set(
        F.struct("offset", "size", *passthrough_columns)
    ).alias("wanted")
    # Compute the bytes after the join, because Spark loses bucketing information after a Python UDF.
    joined = (
        anchors.groupBy(*keys)
        .agg(segments_agg)
        .join(texts, keys)
        .withColumn("text", bytes_col)
    )
    schema = f"{_DOC}, start int, text binary, core long, n long, lead long, echo long"
    return joined.mapInArrow(slice_segments, schema)


def _search_buckets(segments: DataFrame, search: _Search) -> DataFrame:
    """Return each segment's span of repeated windows, and its ``text`` if it needs another round."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        encoded = bucket["text"].combine_chunks().dictionary_encode()
        texts = Texts.of(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        origins, anchor_offsets, periodic_bytes, n = (
            bucket[x].to_numpy() for x in ("start", "lead", "echo", "n")
        )
        _, first_rows = np.unique(codes, return_index=True)
        starts, ends = _find_repeat_bounds(texts, anchor_offsets[first_rows], search)
        has_duplicate = np.bincount(codes, 1 + (periodic_bytes > 0)) > 1
        starts[has_duplicate], ends[has_duplicate] = (
            0,
            np.diff(texts.bounds)[has_duplicate],
        )

        needs_next_round = (n > CORE_SEGMENTS) & (
            first_rows[codes] == np.arange(len(codes))
        )
        columns = {
            "doc": bucket["doc"],
            "start": origins + starts[codes],
            "end": origins + ends[codes] + periodic_bytes,
            "origin": origins,
            "text": encoded.dictionary.take(pa.array(codes, mask=~needs_next_round)),
        }
        release_memory()
        return pa.table(columns).filter(needs_next_round | (ends > starts)[codes])

    schema = f"{_DOC}, start long, end long, origin int, text binary"
    return segments.groupBy("bucket").applyInArrow(search_bucket, schema)


def _find_repeat_bounds(
    segments: Texts, anchor_offsets: np.ndarray, search: _Search
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each segment's first repeated window and the end of its last one."""
    starts = segments.bounds[:-1]
    ends = segments.bounds[1:]
    size = len(segments.data)
    anchors = starts + anchor_offsets
    forward_order, forward_lcp = sort_suffixes(segments.data, anchors, ends)
    reverse_order, reverse_lcp = sort_suffixes(
        segments.data[::-1], size - anchors - search.core, size - starts
    )
    reverse_ranks = np.argsort(reverse_order)[forward_order]
    max_forward_lcp = np.maximum(forward_lcp, np.append(forward_lcp[1:], 0))
    max_reverse_lcp = np.maximum(reverse_lcp, np.append(reverse_lcp[1:], 0))[
        reverse_ranks
    ]

    repeat_starts, repeat_ends = np.zeros((2, len(segments)), np.int64)
    for core_offset in range(search.window - search.core + 1):
        forward_len = search.window - core_offset
        reverse_len = search.core + core_offset
        candidates = np.flatnonzero(
            (max_forward_lcp >= forward_len) & (max_reverse_lcp >= reverse_len)
        )
        intervals = np.cumsum(forward_lcp < forward_len)[candidates] << 32
        intervals |= np.cumsum(reverse_lcp < reverse_len)[reverse_ranks[candidates]]
        interval_order = np.argsort(intervals, kind="stable")
        is_first = is_run_start(intervals[interval_order])
        repeated = forward_order[
            candidates[interval_order[~(is_first & np.roll(is_first, -1))]]
        ]
        repeat_starts[repeated] = anchor_offsets[repeated] - core_offset
        repeat_ends[repeated] = np.maximum(
            repeat_ends[repeated], repeat_starts[repeated] + search.window
        )
    return repeat_starts, repeat_ends


def _remove_spans(
    texts: Texts, span_lists: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(span_lists).fill_null(0)
    )
    # A padding byte after each text prevents spans of adjacent texts from merging.
    text_offsets = texts.bounds[:-1] + np.arange(len(texts))
    starts, ends = (
        column.to_numpy() + text_offsets[text_indices]
        for column in span_lists.flatten().flatten()
    )
    data = np.insert(np.frombuffer(texts.data, np.uint8), texts.bounds[1:], 0)
    for _ in range(3 if whole_characters else 0):
        starts = starts - (
            (data[starts] >> 6 == 2) & (starts > text_offsets[text_indices])
        )
        ends = ends + (data[ends] >> 6 == 2)

    order = np.argsort(starts)
    starts, ends, text_indices = (
        starts[order],
        np.maximum.accumulate(ends[order]),
        text_indices[order],
    )
    is_first = starts > np.append(-1, ends)[:-1]
    starts, ends, text_indices = (
        starts[is_first],
        ends[np.roll(is_first, -1)],
        text_indices[is_first],
    )
    n_removed = np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)

    keep_mask = np.ones(len(data), bool)
    keep_mask[ranges(starts, ends - starts)] = keep_mask[
        text_offsets + np.diff(texts.bounds)
    ] = False
    remaining = Texts(
        data[keep_mask].tobytes(), texts.bounds - np.append(0, n_removed.cumsum())
    )
    merged_spans = {
        "start": starts - text_offsets[text_indices],
        "end": ends - text_offsets[text_indices],
    }
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32)
    columns = {
        "n_bytes": np.diff(texts.bounds),
        "spans": pa.ListArray.from_arrays(
            bounds, pa.record_batch(merged_spans).to_struct_array()
        ),
        "n_removed": n_removed,
        "kept": pa.array(list(remaining), pa.binary()),
    }
    return pa.record_batch(columns).to_struct_array()
