"""Audit the fixity of replicated WARC files using Merkle trees.

Each record is hashed in the task that reads its file, so only hashes are shuffled. Records that
start in the same offset range are hashed, in order, into one node. Adjacent nodes are hashed into a
parent, and so on up to one root per replica of each file. If all roots match, the file needs no
further comparison. Otherwise the audit descends only the mismatched branches down to the records,
where a majority vote among the replicas identifies the corrupt copy.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.record_hashes import hash_records_from_content, hash_records_from_paths
from blotter.operators.joins import union_all
from blotter.storage.scratch import Materializer, materialize, working_tables


@dataclass(frozen=True)
class MerkleTrees:
    """The Merkle trees of all files, as one DataFrame per level from the records up to the roots.

    Each level has ``replica``, ``archive``, ``position`` and ``digest`` columns. A record's
    position is its offset, and the parent of a level-``n`` node is at ``position DIV spans[n]``.
    """

    levels: Sequence[DataFrame]
    spans: Sequence[int]

    @classmethod
    def of(
        cls, leaves_df: DataFrame, range_bytes: int, fanout: int, store: Materializer
    ) -> "MerkleTrees":
        if range_bytes < 1 or fanout < 2:
            raise ValueError("a range needs a byte, and a node two children")
        levels, spans = [leaves_df], []
        max_position = leaves_df.agg(F.max("position")).first()[0] or 0
        while max_position or not spans:
            spans.append(fanout if spans else range_bytes)
            levels.append(store(_hash_parent_level(levels[-1], spans[-1])))
            max_position //= spans[-1]
        return cls(levels, spans)

    def compare_roots(self) -> DataFrame:
        """Return each ``archive`` with its replicas (``holders``) and if any root ``differs``."""
        return (
            self.levels[-1]
            .groupBy("archive", "position")
            .agg(
                F.sort_array(F.collect_set("replica")).alias("holders"),
                (F.size(F.collect_set("digest")) > 1).alias("differs"),
            )
        )

    def descend(self, store: Materializer) -> DataFrame:
        """Return the offsets where a file's replicas disagree, with the ``records`` at each."""
        mismatches_df = self.compare_roots().filter("differs")
        for level_df, span in zip(self.levels[-2::-1], self.spans[::-1]):
            parents_df = store(
                mismatches_df.selectExpr("archive", "position AS parent", "holders")
            )
            children_df = level_df.withColumn("parent", F.expr(f"position DIV {span}"))
            candidates_df = children_df.join(parents_df, ["archive", "parent"])
            replica_node = F.struct(*level_df.drop("archive", "position").columns)
            grouped_df = candidates_df.groupBy("archive", "position", "holders").agg(
                F.sort_array(F.collect_set(replica_node)).alias("records")
            )
            mismatches_df = grouped_df.filter(
                "size(records) != size(holders) OR size(array_distinct(records.digest)) > 1"
            )
        return mismatches_df


def read_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under each replica's directory.

    Files are identified by name in ``archive``, since WARC writers keep names unique. Each row also
    has ``replica``, ``path``, ``length`` and ``content``. The content is read only if selected, and
    must then be under 2 GB. Spark skips empty files.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    reader = reader.option("pathGlobFilter", "*.{warc,warc.gz}")
    archive = F.substring_index("path", "/", -1).alias("archive")
    file_cols = (
        archive,
        F.col("_metadata.file_path").alias("path"),
        "length",
        "content",
    )
    return union_all(
        reader.load(directory).select(F.lit(replica).alias("replica"), *file_cols)
        for replica, directory in replica_dirs.items()
    )


def audit_folders(
    spark: SparkSession,
    replica_dirs: Mapping[str, str],
    range_bytes: int = 1 << 16,
    fanout: int = 32,
    split_bytes: int = 256 << 20,
) -> DataFrame:
    """Audit files of any size under each replica's directory, as in :func:`audit_replicas`.

    Each task reads about ``split_bytes`` of a file and buffers a few megabytes at a time. The
    directories must be on a file system that PyArrow supports. An empty file counts as ``absent``.
    """
    with working_tables(spark, "merkle") as store:
        leaves_df = hash_records_from_paths(
            read_replicas(spark, replica_dirs), split_bytes, store
        )
        return _build_audit_report(
            MerkleTrees.of(leaves_df, range_bytes, fanout, store),
            list(replica_dirs),
            store,
        )


def audit_replicas(
    files_df: DataFrame,
    replicas: Sequence[str],
    range_bytes: int = 1 << 16,
    fanout: int = 32,
) -> DataFrame:
    """Find the records that differ between the ``replicas`` of each file.

    ``files_df`` has ``replica``, ``archive`` (the file name) and ``content`` columns. A name ending
    in ``.gz`` implies one gzip member per record. Each replica of each file gets one row per
    finding, or a single ``intact`` row if there are none. A finding has the replica's
    ``root_sha256`` and one of these values as ``verdict``:

    - ``absent``: the replica does not have the file.
    - ``altered``: the record at ``offset`` differs from the majority version.
    - ``missing``: the majority has the record, but this replica does not.
    - ``extra``: only a minority of replicas has the record.
    - ``moved``: the record is intact, but bytes were inserted or deleted before it.
    - ``disputed``: the replicas differ at that offset, and no version has a majority.

    Rows with a null name, null content or an unlisted replica are ignored. Duplicate rows count
    once, and an empty file is treated as a file with no records.
    """
    selected_df = files_df.filter(F.col("replica").isin(*replicas))
    with working_tables(files_df.sparkSession, "merkle") as store:
        leaves_df = store(hash_records_from_content(selected_df))
        return _build_audit_report(
            MerkleTrees.of(leaves_df, range_bytes, fanout, store), replicas, store
        )


def _build_audit_report(
    trees: MerkleTrees, replicas: Sequence[str], store: Materializer
) -> DataFrame:
    findings_df = _classify_findings(
        store(_find_quorum_mismatches(trees.descend(store)))
    )
    replica_col = F.explode(F.lit(sorted(set(replicas))).cast("array<string>")).alias(
        "replica"
    )
    expected_df = (
        trees.levels[-1].select("archive").distinct().select("archive", replica_col)
    )
    roots_df = trees.levels[-1].select(
        "archive", "replica", _to_hex("digest").alias("root_sha256")
    )
    with_roots_df = expected_df.join(roots_df, ["archive", "replica"], "left")
    report_df = with_roots_df.join(findings_df, ["archive", "replica"], "left")
    verdict = F.expr("nvl(verdict, if(root_sha256 IS NULL, 'absent', 'intact'))")
    return materialize(report_df.withColumn("verdict", verdict), "fixity_report")


def _hash_parent_level(nodes_df: DataFrame, span: int) -> DataFrame:
    """Build the parent level by hashing each parent's child positions and digests, in order."""
    children = F.sort_array(F.collect_set(F.struct("position", "digest")))
    serialized = F.transform(
        children, lambda x: F.concat_ws(":", x.position, F.hex(x.digest))
    )
    digest = F.unhex(F.sha2(F.concat_ws(",", F.lit("range"), serialized), 256))
    by_parent = nodes_df.groupBy(
        "replica", "archive", F.expr(f"position DIV {span}").alias("parent")
    )
    return by_parent.agg(digest.alias("digest")).withColumnRenamed("parent", "position")


def _find_quorum_mismatches(candidates_df: DataFrame) -> DataFrame:
    """Return the ``found`` and ``expected`` records for each replica and offset lacking a quorum.

    A replica with no record starting at the offset counts as a vote for no record.
    """
    votes_df = candidates_df.withColumn(
        "records", F.expr("filter(records, x -> x.length > 0)")
    )
    has_majority = (
        "x -> 2 * size(filter(records, y -> y.digest = x.digest)) > size(holders)"
    )
    majority_df = votes_df.selectExpr(
        "*", f"get(filter(records, {has_majority}), 0) AS expected"
    )
    is_decided = "expected IS NOT NULL OR 2 * size(records) < size(holders)"
    per_replica_df = majority_df.selectExpr(
        "*", f"{is_decided} AS is_decided", "explode(holders) AS replica"
    )
    per_replica_df = per_replica_df.withColumn(
        "found", F.expr("get(filter(records, x -> x.replica = replica), 0)")
    )
    mismatches_df = per_replica_df.filter(
        "NOT (is_decided AND found.digest <=> expected.digest)"
    )
    return mismatches_df.drop("records", "holders")


def _classify_findings(mismatches_df: DataFrame) -> DataFrame:
    """Assign a verdict to each mismatch.

    A record has only moved if its digest is among both the found and the expected digests of that
    replica of the file.
    """
    digests_df = mismatches_df.selectExpr(
        "archive",
        "replica",
        "stack(2, found.digest, 1, expected.digest, 2) AS (digest, side)",
    )
    side_masks_df = (
        digests_df.dropna()
        .groupBy("archive", "replica", "digest")
        .agg(F.bit_or("side"))
    )
    shifted_df = side_masks_df.toDF("archive", "replica", "digest", "sides").filter(
        "sides = 3"
    )
    for side in ("found", "expected"):
        shift_flags_df = shifted_df.toDF(
            "archive", "replica", f"{side}_digest", f"{side}_shifted"
        )
        mismatches_df = mismatches_df.withColumn(
            f"{side}_digest", F.col(f"{side}.digest")
        )
        mismatches_df = mismatches_df.join(
            shift_flags_df, ["archive", "replica", f"{side}_digest"], "left"
        )
    is_extra, is_missing = (
        F.isnotnull(side) & F.isnull(f"{side}_shifted")
        for side in ("found", "expected")
    )
    verdict = (
        F.when(~F.col("is_decided"), "disputed")
        .when(is_extra & is_missing, "altered")
        .when(is_missing, "missing")
        .when(is_extra, "extra")
        .when(F.col("found").isNotNull(), "moved")
    )
    record = F.when(is_missing, F.col("expected")).otherwise(F.col("found"))
    findings_df = mismatches_df.select(
        "archive",
        "replica",
        verdict.alias("verdict"),
        F.col("position").alias("offset"),
        *(record[name].alias(name) for name in ("length", "record_id", "target_uri")),
        *(
            _to_hex(f"{side}_digest").alias(f"{side}_sha256")
            for side in ("found", "expected")
        ),
    )
    return findings_df.dropna(subset="verdict")


def _to_hex(digest_col: str) -> Column:
    return F.lower(F.hex(digest_col))
