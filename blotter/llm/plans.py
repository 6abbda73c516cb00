"""Plans that run each operator on a full table, as functions of ``(spark, data_dir)``.

Where a plan's result, or its leading columns, can be expressed exactly in SQL, the constant next to
the plan holds a reference query in DuckDB's dialect, and the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import stages
from blotter.llm.jaccard import similarity_groups
from blotter.llm.language_model import score_texts
from blotter.llm.quality_classifier import score_quality, train_quality_model
from blotter.llm.quality_rules import judge_documents, train_rule_forest
from blotter.llm.repeats import (
    BucketedDocuments,
    find_repeated_words,
    remove_duplicate_substrings,
)
from blotter.llm.semantic_dedup import group_near_duplicates
from blotter.llm.stages import is_in_fold, read_training_labels
from blotter.llm.texts import document_key
from blotter.llm.toxicity import score_toxicity, train_toxicity_model
from blotter.parallel import repartition_small_scan
from blotter.storage.parquet import table_path

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS_SQL = _WORDS_SQL.format(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings at a cosine similarity threshold of 0.93, keeping one per group."""
    return group_near_duplicates(
        spark.read.parquet(table_path(data_dir, "embeddings")), 0.93
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with a trigram model trained on six sevenths of the documents."""
    scores = score_texts(
        repartition_small_scan(_read_documents(spark, data_dir)),
        ~is_in_fold(2, 7),
        order=3,
    )
    metric_cols = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    perplexity = "pow(10, -score / n_tokens) AS perplexity"
    return scores.selectExpr(
        "doc_id", "NOT trained_on AS held_out", *metric_cols, perplexity
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for toxicity with a model trained on four fifths of the labels."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity_model(docs, read_training_labels(spark, data_dir))
    return _select_predictions(score_toxicity(repartition_small_scan(docs), model), 0.5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 400-byte substrings, and report what each document loses and retains.

    ``n_repeated_words`` counts the document's words in repeated passages of more than 50 words.
    Many of those passages are shorter than 400 bytes, so they are not removed.
    """
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    bucketed = BucketedDocuments.of(docs)
    passages = find_repeated_words(bucketed, min_words=51)
    word_counts = passages.groupBy("doc").agg(
        F.sum(F.col("end") - F.col("start")).alias("n")
    )
    deduplicated = remove_duplicate_substrings(bucketed, min_bytes=400).select(
        "*", document_key()
    )
    summary_exprs = ("bigint(size(spans)) AS n_spans", "sha2(kept, 256) AS kept_sha256")
    stats = deduplicated.selectExpr(
        "doc", "doc_id", "n_bytes", "n_removed", *summary_exprs
    )
    joined = stats.join(word_counts, "doc", "left").withColumn(
        "n_repeated_words", F.zeroifnull("n")
    )
    return joined.drop("doc", "n")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    forest = train_rule_forest(docs, read_training_labels(spark, data_dir))
    return judge_documents(repartition_small_scan(docs), forest).drop("text")


DOCUMENT_STATISTICS_SQL = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL.format("text")} AS words,
            list_filter(string_split(body, chr(10)),
                lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    runs AS (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS first,
            unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS run
        FROM split),
    repeated AS (
        SELECT doc_id, count(DISTINCT word) AS n FROM (
            SELECT doc_id, unnest([first, first + 1, first + 2]) AS word
            FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN repeated USING (doc_id)"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for quality with a model trained on four fifths of the labels."""
    docs = _read_documents(spark, data_dir)
    model = train_quality_model(docs, read_training_labels(spark, data_dir))
    return _select_predictions(
        score_quality(repartition_small_scan(docs), model), stages.MIN_QUALITY
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text as SentencePiece ids, and check that it round-trips."""
    docs = repartition_small_scan(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return stages.tokenize(spark, docs, data_dir).drop("text")


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of 3-word shingles have a Jaccard similarity of at least 0.9."""
    return similarity_groups(
        repartition_small_scan(_read_documents(spark, data_dir)), width=3, threshold=0.9
    )


SHINGLE_GROUPS_SQL = f"""
    WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 1, 2)),
            lambda i: array_to_string(words[i:i + 2], ' '))) AS shingle
        FROM split WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
        GROUP BY x.doc_id, y.doc_id, x.size, y.size
        HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
        doc_id = min(other) AS kept
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
    GROUP BY doc_id"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability under the target mixture and whether it was sampled."""
    with_rates = stages.add_sampling_rates(_read_documents(spark, data_dir))
    metadata_cols = ("doc_id", "source", "lang", "topic", "n_tokens")
    return with_rates.selectExpr(
        *metadata_cols, "rate AS probability", "copies > 0 AS selected"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_in_fold(0, 5).alias("held_out"), "score", predicted
    )
