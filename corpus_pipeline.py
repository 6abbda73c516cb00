"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents into token ids."""

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import stages
from blotter.storage.parquet import table_path
from blotter.storage.scratch import materialize, working_tables

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("repeated_passages", stages.cut_repeated_passages),
    ("source_mix", stages.sample_to_target_mix),
    ("sentence_pieces", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    docs_df = spark.read.parquet(table_path(sf_dir, "documents"))
    *upstream_stages, (final_name, final_stage) = STAGES
    with working_tables(spark, "corpus") as write_intermediate:
        for _, stage in upstream_stages:
            docs_df = write_intermediate(stage(spark, docs_df, sf_dir))
        return materialize(final_stage(spark, docs_df, sf_dir), final_name)
