"""Pipeline stages that apply the operators to documents with their production settings.

Each stage takes ``(spark, docs, data_dir)`` and returns documents. Documents have ``doc_id``,
``text``, ``lang``, ``source`` and ``n_chars``, and ``data_dir`` contains their ``labels.parquet``.
Stages that run Python UDFs set the session's Arrow batch byte limit if it is not already set.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.jaccard import drop_near_duplicates
from blotter.llm.mixing import Marginal, count_words, sample_mixture, infer_topic
from blotter.llm.pieces import Vocabulary, encode_texts
from blotter.llm.quality_classifier import score_quality, train_quality_model
from blotter.llm.repeats import drop_repeated_passages
from blotter.storage.parquet import table_path

MIN_QUALITY = 0.3
# About 35 words of prose, so passages of over 50 words are found even if the words are short.
MIN_PASSAGE_BYTES = 200
# Downweight large sources the most, and slightly flatten the language and topic distributions.
TARGET_MIX = (
    Marginal("topic", exponent=0.95),
    Marginal("lang", exponent=0.8),
    Marginal("source", exponent=0.5),
)
# Size the mixture by the scarcest 5% of tokens so that a single outlier document cannot decide it.
SCARCE_SHARE = 0.05
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"
# Executors hold several off-heap copies of each batch, and no operator needs larger batches.
ARROW_BATCH_BYTES = 8_000_000


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that the quality classifier rejects. With no labels, all are kept.

    Null text is scored as empty, and duplicate rows are scored independently.
    """
    _limit_arrow_batches(spark)
    model = train_quality_model(docs, read_training_labels(spark, data_dir))
    rows = docs.select("text", F.struct("*").alias("row"))
    return (
        score_quality(rows, model).filter(F.col("score") >= MIN_QUALITY).select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates (0.8 Jaccard similarity on 5-word shingles), keeping the lowest ID.

    Duplicate rows are kept once. Texts with no words match nothing and are kept.
    """
    _limit_arrow_batches(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, and drop documents that lose all their words.

    Documents with no repeats, including null and empty texts, pass through unchanged. ``n_chars``
    is recomputed.
    """
    _limit_arrow_batches(spark)
    deduped = drop_repeated_passages(docs, MIN_PASSAGE_BYTES)
    return deduped.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def sample_to_target_mix(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Sample documents to the target mixture. A null source or language is its own category.

    Groups too small to reach their target share are kept in full.
    """
    rows = docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("row"))
    return add_sampling_rates(rows).filter("copies > 0").select("row.*")


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``. Null or empty text has no tokens.

    The model is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
    variable.
    """
    _limit_arrow_batches(spark)
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE
    )
    return encode_texts(docs, Vocabulary.load(path))


def add_sampling_rates(docs: DataFrame) -> DataFrame:
    """Add each document's ``topic``, ``n_tokens`` (word count), sampling ``rate`` and ``copies``."""
    text = F.col("text")
    annotated = docs.withColumns(
        {"topic": infer_topic(text), "n_tokens": count_words(text)}
    )
    return sample_mixture(
        annotated, TARGET_MIX, F.col("n_tokens"), scarce_share=SCARCE_SHARE
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier training labels, excluding the 20% held out for evaluation."""
    return spark.read.parquet(table_path(data_dir, "labels")).filter(~is_in_fold(0, 5))


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string, which any tool can reproduce."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _limit_arrow_batches(spark: SparkSession) -> None:
    """Set the Arrow batch byte limit if unset. It is not restored, as stages are evaluated lazily."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, ARROW_BATCH_BYTES)
