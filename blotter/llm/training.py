"""Shared classifier utilities: bounded sampling of labelled documents and logistic helpers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.texts import Texts, map_text_column
from blotter.storage.scratch import working_tables


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the document count and total text size of a training sample.

    Documents are sampled by a hash of their id and are never truncated.
    """

    rows: int = 10_000
    text_bytes: int = 32 << 20


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    extract_features: Callable[[Texts], pa.Array],
    feature_type: str,
) -> tuple[pa.Array, np.ndarray]:
    """Sample labelled documents, extract features on the executors and collect features and labels.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``. Rows with a null id or
    a label other than 0 or 1 are ignored. Ids are deduplicated, keeping the maximum label and text.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("mark")
    ).filter("mark IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("mark").alias("mark"))
    id_hash = F.xxhash64("doc_id")
    with working_tables(docs.sparkSession, "sample") as store:
        matched = store(
            valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        # Downsample first so that the sort stays small regardless of the number of labels.
        candidates = matched.filter(
            F.pmod(id_hash, max(matched.count(), 1)) < 2 * limits.rows
        )
        sampled_labels = F.broadcast(candidates.orderBy(id_hash).limit(limits.rows))
        texts = docs.select("doc_id", F.nvl("text", F.lit("")).alias("text")).join(
            sampled_labels, "doc_id"
        )
        texts = texts.filter(F.octet_length("text") <= limits.text_bytes)
        texts = texts.groupBy("doc_id", "mark").agg(F.max("text").alias("text"))
        features = map_text_column(extract_features, feature_type).alias("features")
        size = F.octet_length("text").alias("size")
        examples = store(texts.select(id_hash.alias("lot"), "mark", size, features))

        cumulative_bytes = F.sum("size").over(Window.orderBy("lot")).alias("so_far")
        within_limit = examples.select("lot", cumulative_bytes).filter(
            F.col("so_far") <= limits.text_bytes
        )
        sample = (
            examples.join(F.broadcast(within_limit), "lot", "left_semi")
            .toArrow()
            .sort_by("lot")
        )
    return sample["features"].combine_chunks(), sample["mark"].to_numpy().astype(
        np.float64
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(logits, np.float64))


def prior_logit(targets: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed to stay finite for single-class or empty input."""
    return float(np.log((targets.sum() + 0.5) / (len(targets) - targets.sum() + 0.5)))
