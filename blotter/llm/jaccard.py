"""An exact Jaccard similarity self-join on word shingles, using vertical partitioning.

All shingles in the corpus are sorted by document frequency, and that global order is partitioned
into fragments, which splits each document into one segment per fragment. For each candidate pair,
the overlap is computed per fragment and the partial overlaps are summed (Rong et al., "Fast and
scalable distributed set similarity joins for big data analytics", 2017).

The first fragment holds shingles unique to one document. It cannot contribute to any overlap, so it
is never shuffled. Candidate pairs must share a prefix (rarest) shingle and pass length, positional
and bitmap filters. None of the filters causes false negatives. Shingles are compared by their
64-bit hashes.

A document's shingle set is its distinct ``width``-word n-grams, split on ASCII whitespace and with
A to Z lowercased. A document with fewer words has one shingle. A document with no words or a null
text matches nothing.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.corpus_counts import (
    CountSpec,
    CorpusCounts,
    map_with_counts,
    factorize_keys,
)
from blotter.llm.texts import (
    DOCUMENT_KEY_TYPE,
    Ragged,
    Texts,
    distinct_per_row,
    document_key,
    mix,
    ranges,
    text_bytes,
    windows,
)
from blotter.operators.components import connected_components
from blotter.operators.joins import union_all
from blotter.storage.scratch import Materializer, materialize, working_tables

# The document frequency at which each fragment starts.
FRAGMENT_PIVOTS = (2, 8, 64, 1024)

_BITMAP_WORDS = 16
_SETS_SCHEMA = (
    f"doc {DOCUMENT_KEY_TYPE}, size long, digest array<long>, rarity double, "
    "prefix array<long>, n_shared long, bitmap array<long>, segments array<array<long>>"
)


def similarity_groups(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents into connected components of pairs with similarity at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in the group) and ``kept``, which is true for exactly one row per group, a row with that id.
    Rows with a null or duplicate id are treated like any other, and a group with only null ids has
    a null ``component_id``.

    Pairs already known to be connected are skipped, so a large group of near-duplicates costs about
    one comparison per member.
    """
    groups_df = _compute_groups(docs_df, width, threshold)
    return groups_df.select("doc.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the row that :func:`similarity_groups` keeps for each group, with all its columns."""
    representatives_df = _compute_groups(docs_df, width, threshold).filter("kept")
    keyed_df = docs_df.select(document_key(), F.struct("*").alias("row"))
    return (
        keyed_df.dropDuplicates(["doc"])
        .join(representatives_df, "doc", "left_semi")
        .select("row.*")
    )


def similar_pairs(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents that share each set.

    The first DataFrame has ``left_id``, ``right_id`` and ``similarity``. The second maps each
    ``doc_id`` to the ``representative_id`` of its set. The number of pairs is quadratic in the size
    of a near-duplicate group; :func:`similarity_groups` avoids enumerating them.
    """
    with working_tables(docs_df.sparkSession, "shingles") as store:
        set_join = _SetJoin.of(docs_df, width, threshold, store)
        self_labeled_df = set_join.postings.withColumns(
            {"label": F.col("node"), "is_led": F.lit(False)}
        )
        edges_df = set_join.verify(set_join.candidates(self_labeled_df))
        ids_df = set_join.sets.select("node", "doc.doc_id")
        pairs_df = edges_df.join(ids_df.toDF("a", "left_id"), "a").join(
            ids_df.toDF("b", "right_id"), "b"
        )
        representatives_df = set_join.originals.select(
            "digest", F.col("doc_id").alias("representative_id")
        )
        members_df = set_join.sets.join(representatives_df, "digest").select(
            "doc.doc_id", "representative_id"
        )
        pairs_df = pairs_df.select("left_id", "right_id", "similarity")
        return materialize(pairs_df, "similar_pairs"), materialize(
            members_df, "set_members"
        )


def _compute_groups(docs_df: DataFrame, width: int, threshold: float) -> DataFrame:
    with working_tables(docs_df.sparkSession, "shingles") as store:
        set_join = _SetJoin.of(docs_df, width, threshold, store)
        labels_df = connected_components(
            union_all([set_join.copies(), *_find_spanning_edges(set_join)])
        )
        labeled_df = set_join.sets.join(labels_df, "node", "left").select(
            "node", "doc", "size", F.coalesce("label", "node").alias("label")
        )
        labeled_df = store(labeled_df)
        representatives_df = store(
            labeled_df.groupBy("label").agg(_min_id_row().alias("first"))
        )
        groups_df = labeled_df.join(representatives_df, "label").select(
            "doc",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
            (F.col("first.node") == F.col("node")).alias("kept"),
        )
        return materialize(groups_df, "similarity_groups")


def _find_spanning_edges(set_join: "_SetJoin") -> list[DataFrame]:
    """Find a subset of edges that yields the same connected components as the full join.

    The first pass compares each set with the leader (the set with the lowest ``rarity``) of each
    shingle in its prefix, and labels it with the lowest-rarity leader it matches. The second pass
    compares only the candidate pairs whose labels differ.
    """
    postings_df = set_join.postings
    store = set_join.store
    posting = F.struct("rarity", "node", "size", "position")
    leaders_df = postings_df.groupBy("shingle").agg(
        F.min(posting).alias("leader"), F.count("*").alias("n")
    )
    with_leader_df = store(
        postings_df.join(store(leaders_df.filter("n > 1").drop("n")), "shingle")
    )

    leader_pairs_df = with_leader_df.select(posting.alias("own"), "leader").filter(
        "own.node != leader.node"
    )
    star_candidates_df = leader_pairs_df.filter(
        set_join.may_reach("own", "leader")
    ).select(
        F.col("own.node").alias("a"), F.col("leader.node").alias("b"), "leader.rarity"
    )
    star_edges_df = store(set_join.verify(star_candidates_df.distinct()))
    labels_df = store(
        star_edges_df.groupBy("a").agg(
            F.min_by("b", F.struct("rarity", "b")).alias("b")
        )
    )

    def add_label(df: DataFrame, node_col: str, label_col: str) -> DataFrame:
        joined_df = df.join(
            labels_df.toDF("labelled", label_col),
            F.col(node_col) == F.col("labelled"),
            "left",
        )
        return joined_df.withColumn(label_col, F.coalesce(label_col, node_col)).drop(
            "labelled"
        )

    labeled_df = add_label(
        add_label(with_leader_df, "leader.node", "leading"), "node", "label"
    )
    labeled_df = labeled_df.withColumn("is_led", F.col("label") == F.col("leading"))
    non_leaders_df = labeled_df.filter("node != leader.node").drop("leader", "leading")
    cross_edges_df = set_join.verify(store(set_join.candidates(non_leaders_df)))
    return [edges_df.select("a", "b") for edges_df in (star_edges_df, cross_edges_df)]


@dataclass(frozen=True)
class _SetJoin:
    """Intermediate tables of a set similarity join. ``node`` is a surrogate key for an input row.

    Attributes:
        sets: The shingle set of each node, in the global order.
        originals: The representative node of each distinct set.
        postings: An inverted index of each representative's prefix ``shingle`` and ``position``.
    """

    threshold: Fraction
    store: Materializer
    sets: DataFrame
    originals: DataFrame
    postings: DataFrame

    @classmethod
    def of(
        cls, docs_df: DataFrame, width: int, threshold: float, store: Materializer
    ) -> "_SetJoin":
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "the width must be at least 1, and the threshold in (0, 1]"
            )
        threshold_ratio = Fraction(threshold).limit_denominator(10**6)
        texts_df = docs_df.select(document_key(), text_bytes().alias("text"))
        # Key collisions only move a shingle in the global order, equally for all documents.
        doc_freq_spec = CountSpec(
            partial(_count_document_frequencies, width), key_bytes=4
        )
        build_sets = partial(_build_ordered_sets, width, threshold_ratio)
        sets_df = map_with_counts(
            texts_df, [doc_freq_spec], build_sets, _SETS_SCHEMA, store
        )
        sets_df = store(sets_df.withColumn("node", F.monotonically_increasing_id()))

        min_rows_df = (
            sets_df.filter("size > 0")
            .groupBy("digest")
            .agg(_min_id_row().alias("first"))
        )
        representatives_df = store(
            min_rows_df.select("digest", "first.node", "first.doc_id")
        )
        prefixes_df = sets_df.join(representatives_df, "node", "left_semi").select(
            "*", F.posexplode("prefix")
        )
        postings_df = prefixes_df.selectExpr(
            "node",
            "size",
            "rarity",
            "size - n_shared + pos AS position",
            "col AS shingle",
        )
        return cls(threshold_ratio, store, sets_df, representatives_df, postings_df)

    def copies(self) -> DataFrame:
        """Return an edge from each node to the representative of its set."""
        members_df = self.sets.select("digest", F.col("node").alias("a"))
        return members_df.join(self.originals, "digest").select(
            "a", F.col("node").alias("b")
        )

    def candidates(self, postings_df: DataFrame) -> DataFrame:
        """Return pairs ``a``, ``b`` that share a prefix shingle and pass the similarity filters.

        Pairs with the same ``label`` are excluded. Two postings that are both flagged ``is_led``
        have the same label, so they are never joined.
        """
        bitmaps_df = self.sets.filter("size(prefix) > 0").select(
            "node", "n_shared", "bitmap"
        )
        postings_df = self.store(postings_df.join(bitmaps_df, "node"))
        # In the smaller set of a pair, the first common shingle must fall within a shorter prefix.
        in_short_prefix = self.suffices(
            F.col("size") - F.col("position"), 2 * F.col("size")
        )
        smaller_df = postings_df.filter(in_short_prefix).select(
            "shingle", "is_led", F.struct("*").alias("x")
        )
        is_led_key = F.expr(
            "explode(if(is_led, array(false), array(false, true)))"
        ).alias("is_led")
        larger_df = postings_df.select(
            "shingle", is_led_key, F.struct(*postings_df.columns).alias("y")
        )

        # Each shingle flips one bit, so the Hamming distance is at most the symmetric difference.
        hamming_distance = " + ".join(
            f"bit_count(x.bitmap[{word}] ^ y.bitmap[{word}])"
            for word in range(_BITMAP_WORDS)
        )
        max_overlap = F.expr(f"(x.n_shared + y.n_shared - ({hamming_distance})) DIV 2")
        pairs_df = smaller_df.join(larger_df, ["shingle", "is_led"]).filter(
            F.expr("x.label != y.label AND (x.size, x.node) < (y.size, y.node)")
            & self.may_reach("x", "y")
            & self.suffices(max_overlap, F.expr("x.size + y.size"))
        )
        return pairs_df.selectExpr("x.node AS a", "y.node AS b").distinct()

    def verify(self, pairs_df: DataFrame) -> DataFrame:
        """Return the pairs whose total overlap meets the threshold, with their ``similarity``."""
        exploded_segments = F.posexplode("segments").alias("fragment", "segment")
        segments_df = self.sets.select("node", "size", exploded_segments).filter(
            "size(segment) > 0"
        )
        left_df = segments_df.toDF("a", "left_size", "fragment", "left_segment")
        right_df = segments_df.toDF("b", "right_size", "fragment", "right_segment")
        partial_overlaps_df = (
            pairs_df.join(left_df, "a")
            .join(right_df, ["b", "fragment"])
            .select(
                *pairs_df.columns,
                F.expr("left_size + right_size").alias("sizes"),
                F.size(F.array_intersect("left_segment", "right_segment")).alias(
                    "overlap"
                ),
            )
        )
        overlaps_df = partial_overlaps_df.groupBy(*pairs_df.columns, "sizes").agg(
            F.sum("overlap").alias("overlap")
        )
        matches_df = overlaps_df.filter(self.suffices(F.col("overlap"), F.col("sizes")))
        return matches_df.selectExpr(
            *pairs_df.columns, "overlap / (sizes - overlap) AS similarity"
        )

    def may_reach(self, left: str, right: str) -> Column:
        """Check the positional filter, assuming the postings are the first shared shingle."""
        max_overlap = F.expr(
            f"least({left}.size - {left}.position, {right}.size - {right}.position)"
        )
        return self.suffices(max_overlap, F.expr(f"{left}.size + {right}.size"))

    def suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, using exact integer arithmetic."""
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )


def _min_id_row() -> Column:
    """Return an aggregate that selects the row with the minimum id, ordering nulls last."""
    return F.min(
        F.struct(F.isnull("doc.doc_id"), "doc.doc_id", "doc.text_hash", "node")
    )


def _build_shingle_sets(width: int, block: pa.RecordBatch) -> tuple[np.ndarray, Ragged]:
    """Return the block's sorted distinct shingles, and each document's set as indices into them."""
    word_hashes = Texts.of(block["text"]).lower().hashed()
    padded_sizes = np.where(
        word_hashes.sizes > 0, np.maximum(word_hashes.sizes, width), 0
    )
    padded = Ragged.of_sizes(np.zeros(padded_sizes.sum(), np.uint64), padded_sizes)
    padded.values[ranges(padded.bounds[:-1], word_hashes.sizes)] = word_hashes.values
    shingles = windows(padded, width)
    first_indices, ranks = factorize_keys(shingles.values)
    return shingles.values[first_indices], distinct_per_row(
        Ragged(ranks, shingles.bounds)
    )


def _count_document_frequencies(
    width: int, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    shingles, sets = _build_shingle_sets(width, block)
    return shingles, np.bincount(sets.values, minlength=len(shingles))


def _build_ordered_sets(
    width: int, threshold: Fraction, block: pa.RecordBatch, totals: list[CorpusCounts]
) -> pa.RecordBatch:
    """Compute each set's size and digest, plus its prefix and segments if it can have a match."""
    shingles, sets = _build_shingle_sets(width, block)
    doc_freqs = totals[0].counts
    set_shingles = shingles[sets.values]
    set_doc_freqs = doc_freqs[sets.values]
    digests = np.column_stack([sets.sums(set_shingles), sets.sums(mix(~set_shingles))])
    n_shared = sets.sums(set_doc_freqs > 1)
    min_overlap = -(-sets.sizes * threshold.numerator // threshold.denominator)
    can_match = (sets.sizes > 0) & (n_shared >= min_overlap)

    order = np.argsort(doc_freqs, kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    shared_indices = sets.values[np.repeat(can_match, sets.sizes) & (set_doc_freqs > 1)]
    ranked_sets = distinct_per_row(
        Ragged.of_sizes(ranks[shared_indices], n_shared * can_match)
    )
    sorted_shingles = shingles[order[ranked_sets.values]].view(np.int64)
    row_indices = ranked_sets.rows

    n_fragments = len(FRAGMENT_PIVOTS)
    fragment_ids = (
        np.searchsorted(FRAGMENT_PIVOTS, doc_freqs[order[ranked_sets.values]], "right")
        - 1
    )
    segment_sizes = np.bincount(
        row_indices * n_fragments + fragment_ids, minlength=len(sets) * n_fragments
    )
    segments = Ragged.of_sizes(
        sorted_shingles, segment_sizes[np.repeat(can_match, n_fragments)]
    ).to_lists()

    n_bits = 64 * _BITMAP_WORDS
    bitmaps = np.zeros((len(sets), _BITMAP_WORDS), np.int64)
    np.bitwise_xor.at(
        bitmaps.ravel(),
        (row_indices * n_bits + sorted_shingles % n_bits) >> 6,
        1 << sorted_shingles % 64,
    )

    prefix_sizes = (n_shared - min_overlap + 1) * can_match
    prefixes = sorted_shingles[ranges(ranked_sets.bounds[:-1], prefix_sizes)]
    columns = {
        "doc": block["doc"],
        "size": sets.sizes,
        "digest": Ragged(
            digests.view(np.int64).ravel(), 2 * np.arange(len(sets) + 1)
        ).to_lists(),
        "rarity": sets.sums(1 / set_doc_freqs) / np.maximum(sets.sizes, 1),
        "prefix": Ragged.of_sizes(prefixes, prefix_sizes).to_lists(),
        "n_shared": n_shared,
        "bitmap": Ragged.of_sizes(
            bitmaps[can_match].ravel(), can_match * _BITMAP_WORDS
        ).to_lists(),
        "segments": Ragged.of_sizes(segments, can_match * n_fragments).to_lists(),
    }
    return pa.record_batch(columns)
