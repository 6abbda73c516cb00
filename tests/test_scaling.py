"""Tests for the scalability properties that are visible in physical plans and output file layout."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import join_group_summary
from blotter.operators.ranking import max_row_per_key
from blotter.plans import counts, deliveries, estimates, intake, unpack
from blotter.sources.datasets import read_export
from blotter.sources.landing import cast_export
from blotter.storage.parquet import rebalance_and_overwrite_partitions
from tests.support import get_data_file_mtimes


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows share one key.

    Its session disables auto-broadcast and lowers AQE thresholds so small data triggers skew handling.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    key_expr = "IF(id % 3 = 0, -1, id % 1000) AS key"
    return session.range(300_000, numPartitions=8).selectExpr(
        key_expr, "xxhash64(id) AS value"
    )


@pytest.mark.parametrize(
    ("plan", "needed"),
    [
        (counts.stolen_or_unknown_count, {"incident_id", "gun_stolen"}),
        (counts.top_cities_per_state, {"state", "city_or_county"}),
        (unpack.gun_status_by_type, {"gun_stolen", "gun_type"}),
        (estimates.approx_delivery_delay, {"published_at", "received_at"}),
    ],
)
def test_scan_prunes_unused_columns(spark, sample_data, explain, plan, needed):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", explain(plan(spark, sample_data)))
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == needed


@pytest.mark.parametrize(
    "plan", [unpack.unpack_guns, unpack.unpack_participants, intake.sanitize_nan_lines]
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(
    spark, sample_data, explain, plan
):
    assert not re.search("Exchange|Python|Arrow", explain(plan(spark, sample_data)))


@pytest.mark.parametrize(
    "plan", [intake.parse_feed_records, deliveries.repeat_inflation_by_state]
)
def test_filters_on_parsed_records_do_not_reparse_json(
    spark, sample_data, explain, plan
):
    plan_nodes = explain(plan(spark, sample_data)).split("\n\n")
    assert sum("from_json" in node for node in plan_nodes) == 1


def test_cast_export_codegen_stays_below_jit_method_size_limit(
    spark, sample_data, explain
):
    code = explain(cast_export(read_export(spark, sample_data)), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_max_row_per_key_applies_group_limit_before_shuffle(skewed, explain):
    plan = explain(max_row_per_key(skewed, "key", ["value"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit", plan)


def test_join_group_summary_splits_skewed_partition(skewed, explain):
    joined_df = join_group_summary(skewed, skewed.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 300_000
    assert "skew=true" in explain(joined_df)


def test_skewed_partition_is_written_by_multiple_tasks(skewed, tmp_path):
    df = skewed.withColumn("key", F.col("key") % 10)
    rebalance_and_overwrite_partitions(df, str(tmp_path / "table"), "key")
    assert len(get_data_file_mtimes(tmp_path / "table" / "key=-1")) > 3


def test_small_partitions_are_written_in_parallel_with_one_file_each(spark, tmp_path):
    df = spark.range(100_000).selectExpr("id % 20 AS key", "xxhash64(id) AS value")
    rebalance_and_overwrite_partitions(df, str(tmp_path / "table"), "key")
    data_files = get_data_file_mtimes(tmp_path)
    assert len(data_files) == 20 and len({path.name for path in data_files}) > 1
