"""Tests for stored schemas, input completeness checks and SQL access through the session catalog."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from chalkline.operators.publishing import replace_table
from chalkline.plans import backfill, ingest, maintenance
from chalkline.plans.audit import (
    Run,
    compact_audit_trail,
    current_runs,
    log_start,
    upsert_runs,
)
from chalkline.reports.pages import player_explorer
from chalkline.reports.players import player_careers
from chalkline.sources.datasets import list_tables
from chalkline.sources.session_catalog import (
    OPEN_WAREHOUSE_KEY,
    close_warehouse,
    open_warehouse,
    warehouse_sql,
)
from chalkline.sources.tables import LoadRejected, read_delivery, read_table
from tests.tables import (
    SMALL_SAMPLE,
    corrupt_files,
    listed,
    collect_sorted,
    play,
    week,
    write_table,
)


@pytest.fixture(autouse=True)
def no_open_warehouse(spark):
    yield
    close_warehouse(spark)


def test_read_table_includes_new_columns_without_triggering_spark_job(
    spark, tmp_path, warehouse
):
    initial_path = write_table(tmp_path / "first.parquet", "pbp", [play(1, 2011)])
    evolved_path = write_table(
        tmp_path / "later.parquet", "pbp_reload", [play(1, no_huddle=1)]
    )
    maintenance.publish_season(spark, warehouse, initial_path, 2011)
    maintenance.publish_season(spark, warehouse, evolved_path, 2024)

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "opening")
    plays_df = read_table(spark, f"{warehouse}/core/pbp")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("opening") == []
    assert collect_sorted(plays_df, "season", "no_huddle") == [(2011, None), (2024, 1)]


@pytest.mark.parametrize("writer", ["library", "other tool"])
def test_corrupt_partition_does_not_affect_queries_for_other_seasons(
    spark, tmp_path, warehouse, writer
):
    weeks = [
        week(name, 1, season, player_name=name)
        for name, season in [("old", 2011), ("new", 2024)]
    ]
    source_path = write_table(tmp_path / "w.parquet", "player_stats", weeks)
    table_path = f"{warehouse}/core/player_week_stats"
    if writer == "library":
        maintenance.publish_snapshot(spark, warehouse, source_path)
    else:
        spark.read.parquet(source_path).write.partitionBy("season").parquet(table_path)
    corrupt_files(f"{table_path}/season=2011")

    assert listed(
        player_explorer(spark, warehouse, season=2024)["players"], "player_id"
    ) == [("new",)]
    query = "SELECT player_id FROM core.player_week_stats WHERE season = 2024"
    assert listed(warehouse_sql(spark, warehouse, query)) == [("new",)]
    with pytest.raises((PySparkException, Py4JJavaError)):
        player_careers(spark, warehouse).collect()


def test_adopt_tables_merges_schemas_of_externally_written_files(spark, warehouse):
    for name in ("pbp", "pbp_reload"):
        write_table(
            f"{warehouse}/core/pbp/season=2024/{name}.parquet",
            name,
            [play(1, no_huddle=1)],
            ["season"],
        )
    assert maintenance.adopt_tables(spark, warehouse) == ["core.pbp"]
    assert collect_sorted(
        read_table(spark, f"{warehouse}/core/pbp"), "season", "no_huddle"
    ) == [(2024, None), (2024, 1)]
    assert maintenance.adopt_tables(spark, warehouse) == []


@pytest.mark.parametrize(
    "hidden", ["_west.parquet", ".west.parquet", "_west/part.parquet"]
)
@pytest.mark.parametrize(
    "job, table, arguments",
    [
        (backfill.backfill_plays, "pbp", []),
        (backfill.sync_plays, "pbp", []),
        (maintenance.publish_season, "pbp", [2024]),
        (maintenance.publish_snapshot, "player_stats", []),
        (maintenance.upsert_player_weeks, "player_stats", [1]),
        (maintenance.version_player_weeks, "player_stats", [1]),
        (maintenance.refresh_player_seasons, "player_stats", [1]),
    ],
)
def test_writers_reject_input_with_hidden_data_files(
    spark, tmp_path, warehouse, job, table, arguments, hidden
):
    for name in ("east.parquet", hidden):
        write_table(tmp_path / "delivery" / name, table, [play(1) | week(name, 1)])
    with pytest.raises(LoadRejected, match="1 files"):
        job(spark, warehouse, f"{tmp_path}/delivery", *arguments)
    assert not Path(warehouse, "core").exists()


def test_published_table_with_metadata_files_is_valid_input(spark, tmp_path, warehouse):
    source_path = write_table(tmp_path / "w.parquet", "player_stats", [week("a", 1)])
    ingest.ingest_player_weeks(spark, warehouse, source_path, min_rows=1)
    assert listed(
        read_delivery(spark, f"{warehouse}/core/player_week_stats"), "player_id"
    ) == [("a",)]


def test_catalog_refreshes_after_loads_and_reopens_in_new_session(spark, tmp_path):
    warehouse = str(tmp_path / "the analysts' warehouse")
    ingest.ingest_plays(
        spark,
        warehouse,
        write_table(tmp_path / "a.parquet", "pbp", [play(1, 2023)]),
        2023,
        1,
    )
    mtimes = {path: path.stat().st_mtime_ns for path in Path(warehouse).rglob("*")}
    assert open_warehouse(spark, warehouse) == sorted(
        ["audit.ingest_run", *list_tables(spark, warehouse)]
    )
    assert collect_sorted(spark.sql("SHOW TABLES IN core"), "tableName") == [
        ("pbp",),
        ("scoring_event",),
    ]
    assert {
        path: path.stat().st_mtime_ns for path in Path(warehouse).rglob("*")
    } == mtimes
    assert listed(spark.sql("SELECT season FROM core.pbp")) == [(2023,)]

    compact_audit_trail(spark, warehouse)
    evolved_path = write_table(
        tmp_path / "b.parquet",
        "pbp_reload",
        [play(1, no_huddle=1), play(2, touchdown=1)],
    )
    ingest.ingest_plays(spark, warehouse, evolved_path, 2024, 1)
    maintenance.publish_table(
        spark, warehouse, "core.game", f"{SMALL_SAMPLE}/games.parquet"
    )
    query = """
        SELECT (SELECT count(*) > 0 FROM core.game), (SELECT count(no_huddle) FROM core.pbp),
               (SELECT count(*) FROM stg.pbp), (SELECT sum(points) FROM core.scoring_event),
               (SELECT count(*) FROM audit.ingest_source_file), count(*), min(outcome)
        FROM audit.ingest_run JOIN audit.ingest_table_stat USING (run_id)
    """
    assert listed(spark.sql(query)) == [(True, 1, 2, 6, 2, 6, "ok")]
    assert ("no_huddle", "int") in listed(
        spark.sql("DESCRIBE core.pbp"), "col_name", "data_type"
    )

    close_warehouse(spark)
    with pytest.raises(AnalysisException):
        spark.sql("SELECT * FROM core.pbp")
    assert listed(warehouse_sql(spark.newSession(), warehouse, query)) == [
        (True, 1, 2, 6, 2, 6, "ok")
    ]


def test_ingest_run_view_matches_registry_after_external_loads(spark, warehouse):
    upsert_runs(spark.read.parquet(f"{SMALL_SAMPLE}/ingest_runs.parquet"), warehouse)
    initial_count = warehouse_sql(
        spark, warehouse, "SELECT * FROM audit.ingest_run"
    ).count()
    spark.conf.unset(OPEN_WAREHOUSE_KEY)
    log_start(spark, warehouse, Run("elsewhere", None, {}))

    runs = collect_sorted(
        warehouse_sql(spark, warehouse, "SELECT * FROM audit.ingest_run")
    )
    assert len(runs) == initial_count + 1 and runs == collect_sorted(
        current_runs(spark, warehouse)
    )


def test_results_stay_bound_to_source_warehouse_and_drop_preserves_data(
    spark, tmp_path
):
    for size in (1, 2):
        replace_table(
            spark.range(size).selectExpr("id", "2024 AS season"),
            f"{tmp_path}/{size}/core/t",
            by_season=True,
        )
    results = [
        warehouse_sql(spark, f"{tmp_path}/{size}", "SELECT * FROM core.t")
        for size in (1, 2)
    ]
    spark.sql("DROP SCHEMA core CASCADE")
    assert [result.count() for result in results] == [1, 2]


def test_open_warehouse_does_not_replace_managed_tables(spark, warehouse):
    replace_table(spark.range(1), f"{warehouse}/core/other")
    open_warehouse(spark, warehouse)
    spark.range(5).write.saveAsTable("core.game")
    close_warehouse(spark)
    replace_table(spark.range(1), f"{warehouse}/core/game")
    with pytest.raises(ValueError, match="of its own"):
        open_warehouse(spark, warehouse)
    assert spark.table("core.game").count() == 5
    spark.sql("DROP TABLE core.game")
