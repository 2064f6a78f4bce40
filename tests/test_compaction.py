"""Tests that log compaction reduces the file count and preserves rows despite interruptions and concurrent appends."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, size, xxhash64

from chalkline.operators.logs import append_to_log, compact_log
from chalkline.operators.publishing import ColumnTypeChanged
from chalkline.plans import ingest
from chalkline.plans.audit import (
    AUDIT_LOGS,
    Run,
    audit_trail,
    compact_audit_trail,
    log_finish,
    log_start,
)
from chalkline.reports.pages import operations_page
from chalkline.sources.datasets import table_path
from chalkline.sources.tables import read_table
from tests.tables import corrupt_files, listed, collect_sorted, week, write_table


def append(spark, log_path, *record_ids):
    for record_id in record_ids:
        append_to_log(spark.range(record_id, record_id + 1, numPartitions=1), log_path)


def get_ids_and_file_count(spark, log_path):
    log_df = read_table(spark, log_path)
    return sorted(row.id for row in log_df.collect()), len(log_df.inputFiles())


def test_compaction_merges_all_appends_into_one_file(spark, warehouse):
    for iteration in range(3):
        append(spark, warehouse, 1, 1, 2, 3)
        assert compact_log(spark, warehouse, "id") == 4
        assert get_ids_and_file_count(spark, warehouse) == (
            sorted([1, 1, 2, 3] * (iteration + 1)),
            1,
        )
    assert spark.read.parquet(warehouse).count() == 12

    corrupt_files(warehouse, "segment=*/*.parquet")
    files = set(Path(warehouse).rglob("*"))
    assert (
        compact_log(spark, warehouse, "id") == 0
        and set(Path(warehouse).rglob("*")) == files
    )
    assert read_table(spark, warehouse).count() == 12


def test_records_appended_during_compaction_appear_exactly_once(spark, warehouse):
    append(spark, warehouse, 5, 6)
    snapshot_df = read_table(spark, warehouse)
    compact_log(spark, warehouse, "id", on_written=lambda: append(spark, warehouse, 1))
    append(spark, warehouse, 2)
    assert get_ids_and_file_count(spark, warehouse) == ([1, 2, 5, 6], 3)
    assert compact_log(spark, warehouse, "id") == 2
    assert (
        get_ids_and_file_count(spark, warehouse) == ([1, 2, 5, 6], 1)
        and snapshot_df.count() == 2
    )


def test_interrupted_compaction_does_not_affect_reads_and_can_be_retried(
    spark, warehouse
):
    append(spark, warehouse, 1, 2)
    with pytest.raises(ZeroDivisionError):
        compact_log(spark, warehouse, "id", on_written=lambda: 1 / 0)
    assert list(Path(warehouse).glob("_compacted/*/*.parquet"))
    assert get_ids_and_file_count(spark, warehouse) == ([1, 2], 2)
    compact_log(spark, warehouse, "id")
    assert get_ids_and_file_count(spark, warehouse) == ([1, 2], 1)


def test_full_size_files_are_not_recompacted(spark, warehouse):
    append_to_log(spark.range(50_000).select(xxhash64("id").alias("id")), warehouse)
    compact_log(spark, warehouse, "id", file_bytes=100_000)
    full_files = set(read_table(spark, warehouse).inputFiles())
    for record_id in (1, 2):
        append(spark, warehouse, record_id)
        compact_log(spark, warehouse, "id", file_bytes=100_000)
    log_df = read_table(spark, warehouse)
    assert (
        len(full_files) > 1
        and len(set(log_df.inputFiles()) ^ full_files) == 1
        and log_df.count() == 50_002
    )


def test_converting_parquet_directory_to_log_preserves_all_columns(spark, warehouse):
    spark.range(1, numPartitions=1).withColumn("old", lit("a")).write.parquet(warehouse)
    append_to_log(spark.range(1, 2).withColumn("new", lit("b")), warehouse)
    for record_id in (2, 3):
        compact_log(spark, warehouse, "id")
        spark.range(record_id, record_id + 1, numPartitions=1).write.mode(
            "append"
        ).parquet(warehouse)
    assert collect_sorted(read_table(spark, warehouse)) == [
        (0, "a", None),
        (1, None, "b"),
        (2, None, None),
        (3, None, None),
    ]
    with pytest.raises(ColumnTypeChanged):
        append_to_log(spark.range(1).withColumn("new", lit(1)), warehouse)


def test_ingestion_and_reports_work_after_audit_trail_compaction(
    spark, tmp_path, warehouse
):
    assert compact_audit_trail(spark, warehouse) == dict.fromkeys(AUDIT_LOGS, 0)
    input_path = write_table(tmp_path / "w.parquet", "player_stats", [week("a", 1)])
    slow_run = Run("slow", None, {})
    log_start(spark, warehouse, slow_run)
    ingest.ingest_player_weeks(spark, warehouse, input_path, min_rows=1)

    before = [
        collect_sorted(read_table(spark, table_path(warehouse, log)))
        for log in AUDIT_LOGS
    ]
    assert compact_audit_trail(spark, warehouse)["audit.run_event"] == 3
    assert [
        collect_sorted(read_table(spark, table_path(warehouse, log)))
        for log in AUDIT_LOGS
    ] == before
    assert len(audit_trail(spark, warehouse).inputFiles()) == 3

    log_finish(
        spark,
        warehouse,
        Run("slow", None, {}, run_id=slow_run.run_id, outcome="partial"),
    )
    ingest.ingest_player_weeks(spark, warehouse, input_path, min_rows=1)
    lineage_df = operations_page(spark, warehouse)["lineage"]
    assert listed(lineage_df, "outcome", size("files")) == [
        ("ok", 1),
        ("ok", 1),
        ("partial", 0),
    ]


def test_run_logging_triggers_no_spark_jobs(spark, warehouse):
    sc = spark.sparkContext
    run = Run("load", None, {}, error=OSError("no executor is left"))
    run.wrote("core.game", 3, 5)
    sc.setLocalProperty("spark.jobGroup.id", run.run_id)
    try:
        log_start(spark, warehouse, run)
        log_finish(spark, warehouse, run)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    audit_rows = collect_sorted(
        audit_trail(spark, warehouse), "kind", "outcome", "row_count", "recorded_at"
    )
    assert audit_rows[0][:2] == ("run", "fail")
    assert audit_rows[1:] == [
        ("stat", None, 3, run.table_stats[0]["captured_at"].replace(tzinfo=None))
    ]
    assert sc.statusTracker().getJobIdsForGroup(run.run_id) == []
