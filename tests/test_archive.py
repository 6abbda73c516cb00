"""Tests for the archive: idempotent writes, partition pruning, rewrites, compaction and expiry."""

import pytest
from pyspark.sql import functions as F

from blotter.functions.times import batch_time
from blotter.jobs.archive import compact, drop_repeats, expire, import_local_archive
from blotter.plans.archive import archive_compact_days
from blotter.schema import RECORD_FIELDS, RECORD_SCHEMA, columns
from blotter.storage.archive import (
    ARCHIVED_COLUMNS,
    IncompleteArchiveError,
    summarize_files_per_day,
)
from blotter.storage.steps import Step
from tests.odd_feed import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    batch,
    get_data_file_mtimes,
    add_stream_file,
    executed_plans,
    make_df,
    collect_local_paths,
)


@pytest.fixture
def records(spark):
    def make_records(*hours: float):
        rows = [{"incident_id": int(hour), "received_at": at(hour)} for hour in hours]
        return make_df(spark, rows).withColumn("time", batch_time("received_at"))

    return make_records


@pytest.fixture
def odd_records(spark):
    return make_df(spark, make_edge_case_tables()["incidents"]).withColumn(
        "time", batch_time("received_at")
    )


def sizes(archive) -> dict[str, int]:
    return dict(archive.batch_sizes().collect())


def test_records_round_trip_unchanged(archive, odd_records):
    archive.add(odd_records)
    assert to_multiset(archive.read().select(*ARCHIVED_COLUMNS)) == to_multiset(
        odd_records
    )


def test_replay_overwrites_only_its_own_records(archive, records):
    archive.add(records(0, 1), Step("a", 0))
    for _ in range(2):
        archive.add(records(1.5, 2), Step("a", 1))
    assert sizes(archive) == {batch(0): 1, batch(1): 2, batch(2): 1}


def test_read_prunes_partitions_by_date_and_hour(archive, records):
    archive.add(records(0, 1, 25))
    assert len(archive.read("2024-11-05").inputFiles()) == 2
    hour_df = archive.read("2024-11-05", "01")
    assert len(hour_df.inputFiles()) == 1
    assert to_multiset(hour_df.select("batch_hour", "time")) == to_multiset(
        [("01", batch(1))]
    )
    assert archive.read("2024-11-07").isEmpty()


def test_import_converts_local_time_to_utc(archive, tmp_path):
    local_to_utc = {
        "2024-11-03 00:59:50": "2024-11-03 05:59:50",
        "2024-11-03 01:00:00": "2024-11-03 07:00:00",
        "2024-11-03 23:00:00": "2024-11-04 05:00:00",
    }
    for local in local_to_utc:
        batch_dir = tmp_path / "old" / local[:10] / local[11:13] / f"{local}.parquet"
        add_stream_file(
            batch_dir, [(7, local)], columns(incident_id="integer", notes="string")
        )
    for _ in range(2):
        import_local_archive(archive, str(tmp_path / "old"), "America/Chicago")
    actual = archive.read().select("incident_id", "notes", "time")
    assert to_multiset(actual) == to_multiset(
        [(7, local, utc) for local, utc in local_to_utc.items()]
    )


def test_import_writes_edge_case_records_without_shuffle(
    spark, archive, odd_records, tmp_path
):
    source_df = odd_records.select(*RECORD_FIELDS)
    rows = source_df.toArrow().to_pylist()
    for hour, file_rows in [
        (0, rows),
        (0, rows),
        (1, []),
        *((n, [{}, {}]) for n in range(2, 9)),
    ]:
        add_stream_file(
            tmp_path / "old" / f"{batch(hour)}.parquet", file_rows, RECORD_SCHEMA
        )
    with executed_plans(spark) as plans:
        for _ in range(2):
            import_local_archive(archive, str(tmp_path / "old"), "UTC")
    write_plans = [plan for plan in plans if "WriteFiles" in plan]
    assert len(write_plans) == 2 and not any(
        "Exchange" in plan or "Sort" in plan for plan in write_plans
    )
    assert sizes(archive) == {batch(0): 2 * len(rows)} | {
        batch(n): 2 for n in range(2, 9)
    }
    assert to_multiset(
        archive.read("2024-11-05", "00").select(*RECORD_FIELDS)
    ) == to_multiset(source_df.union(source_df))


def test_import_compacts_small_files_per_batch(archive, tmp_path):
    for incident_id in range(12):
        batch_dir = tmp_path / "old" / f"{batch(incident_id % 2)}.parquet"
        add_stream_file(batch_dir, [{"incident_id": incident_id}], RECORD_SCHEMA)
    import_local_archive(archive, str(tmp_path / "old"), "UTC")
    assert (
        sizes(archive) == {batch(0): 6, batch(1): 6}
        and len(get_data_file_mtimes(archive.root)) == 2
    )


def test_import_of_empty_directory_adds_nothing(archive, inbox):
    import_local_archive(archive, str(inbox), "UTC")
    assert archive.read().isEmpty()


def test_deduplication_rewrites_only_the_target_day(archive, records):
    archive.add(records(0, 0, 24, 24), Step("a", 0))
    archive.add(records(24, 25), Step("a", 1))
    other_day_mtimes = get_data_file_mtimes(f"{archive.root}/batch_date=2024-11-05")
    expected = [
        (batch(0), False, 2, 2),
        (batch(24), True, 3, 1),
        (batch(25), True, 1, 1),
    ]
    assert to_multiset(drop_repeats(archive)) == to_multiset(expected)
    drop_repeats(archive)
    assert sizes(archive) == {batch(0): 2, batch(24): 1, batch(25): 1}
    assert (
        get_data_file_mtimes(f"{archive.root}/batch_date=2024-11-05")
        == other_day_mtimes
    )


def test_rewrite_can_empty_a_batch(archive, records):
    archive.add(records(0, 1))
    archive.rewrite_day("2024-11-05", lambda df: df.filter("incident_id = 1"))
    assert sizes(archive) == {batch(1): 1}


def test_emptied_batch_can_be_archived_again(archive, records):
    archive.add(records(0, 1))
    archive.rewrite_day("2024-11-05", lambda df: df.limit(0))
    archive.add(records(0))
    assert sizes(archive) == {batch(0): 1}


def test_failed_rewrite_leaves_day_unchanged(archive, records):
    archive.add(records(0, 1))
    with pytest.raises(Exception, match="broken"):
        archive.rewrite_day(
            "2024-11-05", lambda df: df.filter("isnull(raise_error('broken'))")
        )
    assert sizes(archive) == {batch(0): 1, batch(1): 1}


def test_expiry_soft_deletes_and_logs_old_batches_without_modifying_files(
    archive, records
):
    archive.add(records(0, 0.5, 7, 30, 31))
    mtimes_before = get_data_file_mtimes(archive.root)
    expected = [(batch(0), 2, False, 0), (batch(7), 1, False, 0)]
    expected += [(batch(30), 1, True, 1), (batch(31), 1, True, 1)]
    for _ in range(2):
        assert to_multiset(expire(archive, newest=2)) == to_multiset(expected)
    assert to_multiset(archive.retired()) == to_multiset([(batch(0), 2), (batch(7), 1)])
    assert mtimes_before.items() <= get_data_file_mtimes(archive.root).items()


def test_late_record_is_retained_until_next_expiry(archive, records):
    archive.add(records(5, 6, 7))
    archive.retire_all_but(1)
    expired_files = collect_local_paths(archive.unused_files())
    archive.add(records(1, 1, 5), Step("late"))
    assert sizes(archive) == {batch(1): 2, batch(5): 1, batch(7): 1}
    assert collect_local_paths(archive.unused_files()) == expired_files
    expired_rows = [
        (batch(1), 2, False, 0),
        (batch(5), 2, False, 0),
        (batch(6), 1, False, 0),
    ]
    assert to_multiset(expire(archive, newest=1)) == to_multiset(
        [*expired_rows, (batch(7), 1, True, 1)]
    )


def test_expired_and_superseded_files_are_unused(archive, records):
    assert archive.unused_files().isEmpty()
    archive.add(records(0, 24, 25))
    archive.retire_all_but(2)
    archive.rewrite_day("2024-11-06", lambda df: df.filter("incident_id = 25"))
    midnight_files = {
        path
        for path in get_data_file_mtimes(archive.root)
        if "batch_hour=00" in path.parts
    }
    assert (
        len(midnight_files) == 2
        and collect_local_paths(archive.unused_files()) == midnight_files
    )


def test_full_history_read_raises_if_archive_is_incomplete(archive, records):
    with pytest.raises(IncompleteArchiveError, match="no archive"):
        archive.whole_history()
    archive.add(records(0, 1))
    archive.retire_all_but(1)
    with pytest.raises(IncompleteArchiveError, match="retired"):
        archive.whole_history()


def test_compaction_preserves_records(archive, odd_records, tmp_path):
    archive.add(odd_records)
    archive.compact_into(str(tmp_path / "days"))
    compacted_df = archive.compact_into(str(tmp_path / "days"), "2024-03-10")
    assert to_multiset(compacted_df.select(*ARCHIVED_COLUMNS)) == to_multiset(
        odd_records
    )
    assert {
        len(get_data_file_mtimes(day_dir))
        for day_dir in (tmp_path / "days").glob("batch_date=*")
    } == {1}


def test_compaction_rejects_archive_root_as_destination(archive):
    with pytest.raises(ValueError, match="outside the archive"):
        archive.compact_into(archive.root)


def test_large_day_is_compacted_by_multiple_tasks(archive, odd_records, tmp_path):
    archive.add(odd_records)
    stats_before = (
        summarize_files_per_day(archive.files_in_use())
        .filter("batch_date = '2024-03-10'")
        .first()
    )
    archive.compact_into(
        str(tmp_path / "days"), "2024-03-10", stats_before["bytes"] // 2
    )
    assert 1 < len(get_data_file_mtimes(tmp_path / "days")) < stats_before["files"]


def test_compaction_job_count_does_not_scale_with_days(
    spark, archive, records, tmp_path
):
    sc, job_counts = spark.sparkContext, []
    for n_days in (2, 12):
        archive.add(records(*range(0, 24 * n_days, 24)))
        sc.setJobGroup(job_group := f"compact {n_days} days", "")
        archive.compact_into(str(tmp_path / "days"))
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    assert 0 < job_counts[1] <= job_counts[0] + 1


def test_compaction_excludes_expired_and_emptied_batches(archive, records, tmp_path):
    archive.add(records(0, 1, 2, 3))
    archive.retire_all_but(3)
    archive.rewrite_day("2024-11-05", lambda df: df.filter("incident_id <> 2"))
    assert to_multiset(compact(archive, str(tmp_path / "days"))) == to_multiset(
        [("2024-11-05", 2, 2, 2, 2, 1)]
    )


def test_compaction_report_matches_sql_on_sample_data(spark, sample_data):
    report_df = archive_compact_days(spark, sample_data)
    query = """
        SELECT strftime(received_at, '%Y-%m-%d') AS batch_date,
            count(DISTINCT hour(received_at)) AS batches, count(*) AS records,
            count(DISTINCT incident_id) AS incidents, 1 AS files_after
        FROM incidents GROUP BY 1"""
    actual = report_df.filter(F.col("files_before") >= F.col("batches")).drop(
        "files_before"
    )
    assert_matches_sql(actual, sample_data, query)
