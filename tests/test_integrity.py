"""Tests for detecting and repairing corruption in core and the raw zone. All corruption is simulated."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, lit, substring_index

from chalkline.operators.digests import replace_changed_seasons
from chalkline.operators.publishing import replace_table, upsert
from chalkline.plans import ingest, maintenance
from chalkline.plans.audit import current_runs
from chalkline.plans.backfill import backfill_plays, sync_plays
from chalkline.plans.injuries import ingest_injuries
from chalkline.plans.integrity import (
    RAW_FILE_STATES,
    audit_raw_zone,
    repair_core,
    verify_core,
)
from chalkline.sources.session_catalog import close_warehouse, open_warehouse
from chalkline.sources.tables import read_table
from tests.tables import (
    corrupt_files,
    collect_sorted,
    play,
    week,
    write_files,
    write_table,
    write_tables,
)
from tests.test_history import snapshot_core_tables


def first_parquet_file(base_dir, subdir):
    return min(Path(base_dir, subdir).glob("*.parquet"))


def overwrite_column(file, column, value):
    """Rewrite a Parquet file in place, setting ``column`` to ``value`` in every row."""
    table = pq.ParquetFile(file).read()
    column_index = table.column_names.index(column)
    pq.write_table(
        table.set_column(
            column_index, table.field(column_index), [[value] * len(table)]
        ),
        file,
    )
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def get_last_run_result(spark, warehouse):
    run = current_runs(spark, warehouse).orderBy(desc("started_at")).first()
    return run.outcome, json.loads(run.counts_json)


def test_verify_reports_each_corruption_type_only_for_affected_partition(
    spark, warehouse
):
    table_dir = f"{warehouse}/core/figures"
    df = spark.range(14).selectExpr(
        "id", "int(nullif(2018 + id % 7, 2018)) AS season", "array(id, NULL) AS nested"
    )
    replace_changed_seasons(df, table_dir)
    replace_table(df.union(df), f"{warehouse}/core/whole")
    replace_table(df.limit(0), f"{warehouse}/core/void")

    overwrite_column(first_parquet_file(table_dir, "season=2019"), "id", 99)
    corrupt_files(table_dir, "season=2020/*.parquet")
    corrupt_files(warehouse, "core/void/*.parquet")
    first_parquet_file(table_dir, "season=2021").unlink()
    Path(table_dir, "season=2022/more.parquet").write_bytes(
        first_parquet_file(table_dir, "season=2022").read_bytes()
    )
    upsert(
        df.filter("season = 2023").withColumn("added", lit(1)),
        table_dir,
        ["id"],
        "season",
    )

    files_before = set(Path(warehouse).rglob("*"))
    assert set(collect_sorted(verify_core(spark, warehouse))) == {
        ("core.figures", None, 2, 2, "intact"),
        ("core.figures", 2019, 2, 2, "altered"),
        ("core.figures", 2020, 2, None, "unreadable"),
        ("core.figures", 2021, 2, 0, "altered"),
        ("core.figures", 2022, 2, 4, "altered"),
        ("core.figures", 2023, None, None, "unverified"),
        ("core.figures", 2024, 2, 2, "intact"),
        ("core.void", None, 0, None, "unreadable"),
        ("core.whole", None, 28, 28, "intact"),
    }
    assert collect_sorted(verify_core(spark, warehouse, [2024]), "season", "state") == [
        (2024, "intact")
    ]
    assert set(Path(warehouse).rglob("*")) == files_before


def test_repair_restores_rows_and_key_digests_and_skips_intact_partitions(
    spark, tmp_path, warehouse
):
    plays = [
        play(play_id, season, touchdown=play_id % 2)
        for season in (2022, 2023, 2024)
        for play_id in (1, 2)
    ]
    backfill_plays(
        spark, warehouse, write_table(tmp_path / "plays.parquet", "pbp", plays)
    )
    reload_path = write_table(
        tmp_path / "later.parquet", "pbp_reload", [play(7, no_huddle=1)]
    )
    ingest.ingest_plays(spark, warehouse, reload_path, 2024, min_rows=1)
    expected_tables = snapshot_core_tables(spark, warehouse)
    intact_file = first_parquet_file(warehouse, "core/pbp/season=2022")

    corrupt_files(warehouse, "core/pbp/season=2024/*.parquet")
    first_parquet_file(
        warehouse, "core/scoring_event/season=2023/_digests/keys"
    ).unlink()
    open_warehouse(spark, warehouse)
    try:
        repaired_df = repair_core(spark, warehouse).filter("is_repaired")
        assert spark.sql(
            "SELECT play_id FROM core.pbp WHERE no_huddle = 1"
        ).collect() == [(7,)]
    finally:
        close_warehouse(spark)

    assert collect_sorted(repaired_df, "table_fqn", "season", "state") == [
        ("core.pbp", 2024, "unreadable"),
        ("core.scoring_event", 2023, "altered"),
    ]
    assert get_last_run_result(spark, warehouse) == (
        "ok",
        {"intact": 4, "unreadable": 1, "altered": 1, "repaired": 2},
    )
    assert (
        snapshot_core_tables(spark, warehouse) == expected_tables
        and intact_file.exists()
    )

    files_before = set(Path(warehouse, "core").rglob("*"))
    assert set(
        collect_sorted(repair_core(spark, warehouse), "state", "is_repaired")
    ) == {("intact", False)}
    ingest.ingest_plays(spark, warehouse, reload_path, 2024, min_rows=1)
    assert set(Path(warehouse, "core").rglob("*")) == files_before


def test_missing_partitions_and_tables_are_detected_from_audit_trail_and_restored(
    spark, tmp_path, warehouse
):
    plays = [
        play(play_id, season, touchdown=play_id % 2)
        for season in (2022, 2023, 2024)
        for play_id in (1, 2)
    ]
    backfill_plays(
        spark, warehouse, write_table(tmp_path / "plays.parquet", "pbp", plays)
    )
    reload_path = write_table(
        tmp_path / "later.parquet", "pbp_reload", [play(7, no_huddle=1)]
    )
    ingest.ingest_plays(spark, warehouse, reload_path, 2024, min_rows=1)
    weeks_path = write_table(
        tmp_path / "weeks.parquet", "player_stats", [week("a", 1, 2023), week("a", 1)]
    )
    ingest.ingest_player_weeks(spark, warehouse, weeks_path, min_rows=1)
    expected_tables = snapshot_core_tables(spark, warehouse)
    intact_file = first_parquet_file(warehouse, "core/pbp/season=2022")

    for index, subdir in enumerate(
        ["pbp/season=2024", "scoring_event", "player_week_stats"]
    ):
        Path(warehouse, "core", subdir).rename(tmp_path / f"lost-{index}")
    expected_missing = [
        ("core.pbp", 2024, 1, 0, "missing"),
        ("core.player_week_stats", None, 2, 0, "missing"),
        ("core.scoring_event", 2022, 1, 0, "missing"),
        ("core.scoring_event", 2023, 1, 0, "missing"),
        ("core.scoring_event", 2024, 0, 0, "missing"),
    ]
    assert (
        collect_sorted(verify_core(spark, warehouse).filter("state != 'intact'"))
        == expected_missing
    )
    assert collect_sorted(verify_core(spark, warehouse, [2023]), "state") == [
        ("intact",),
        ("missing",),
    ]

    assert (
        collect_sorted(
            repair_core(spark, warehouse).filter("is_repaired").drop("is_repaired")
        )
        == expected_missing
    )
    assert get_last_run_result(spark, warehouse) == (
        "ok",
        {"intact": 2, "missing": 5, "repaired": 5},
    )
    assert (
        snapshot_core_tables(spark, warehouse) == expected_tables
        and intact_file.exists()
    )
    assert set(collect_sorted(verify_core(spark, warehouse), "state")) == {("intact",)}


@pytest.mark.parametrize("lost", [[2023], [2023, 2024]])
def test_repair_restores_missing_partitions_only_if_in_latest_snapshot(
    spark, tmp_path, warehouse, lost
):
    for seasons in ([2022, 2023, 2024], [2023, 2024]):
        weeks_path = write_table(
            tmp_path / "weeks.parquet",
            "player_stats",
            [week("a", 1, season) for season in seasons],
        )
        ingest.ingest_player_weeks(spark, warehouse, weeks_path, min_rows=1)
    expected_tables = snapshot_core_tables(spark, warehouse)
    for season in lost:
        Path(warehouse, f"core/player_week_stats/season={season}").rename(
            tmp_path / f"lost-{season}"
        )

    assert collect_sorted(
        repair_core(spark, warehouse).filter("state != 'intact'")
    ) == [("core.player_week_stats", season, 1, 0, "missing", True) for season in lost]
    assert snapshot_core_tables(spark, warehouse) == expected_tables
    assert collect_sorted(verify_core(spark, warehouse), "season", "state") == [
        (2023, "intact"),
        (2024, "intact"),
    ]


def test_repair_does_not_restore_missing_partition_from_stale_snapshot(
    spark, tmp_path, warehouse
):
    def write_player_weeks(carries):
        rows = [week("a", 1, 2023), week("a", 1, carries=carries)]
        return write_table(tmp_path / "weeks.parquet", "player_stats", rows)

    ingest.ingest_player_weeks(
        spark, warehouse, write_player_weeks(carries=1), min_rows=1
    )
    maintenance.publish_snapshot(spark, warehouse, write_player_weeks(carries=2))
    Path(warehouse, "core/player_week_stats/season=2024").rename(tmp_path / "lost")

    report_df = repair_core(spark, warehouse).filter("state != 'intact'")
    assert collect_sorted(report_df) == [
        ("core.player_week_stats", 2024, 1, 0, "missing", False)
    ]
    assert get_last_run_result(spark, warehouse)[0] == "partial"


def test_repair_leaves_sole_partition_missing_if_raw_snapshot_is_corrupt(
    spark, tmp_path, warehouse
):
    ingest.ingest_plays(
        spark,
        warehouse,
        write_table(tmp_path / "plays.parquet", "pbp", [play(1)]),
        2024,
        min_rows=1,
    )
    Path(warehouse, "core/pbp/season=2024").rename(tmp_path / "lost")
    corrupt_files(warehouse, "raw/pbp*/*/*.parquet")

    report_df = repair_core(spark, warehouse).filter("state != 'intact'")
    assert collect_sorted(report_df) == [("core.pbp", 2024, 1, 0, "missing", False)]
    assert get_last_run_result(spark, warehouse)[0] == "partial"


def test_repair_skips_partitions_not_recoverable_from_raw_zone(
    spark, tmp_path, warehouse
):
    def write_player_weeks(carries):
        rows = [week("a", 1, 2023), week("a", 1, carries=carries)]
        return write_table(tmp_path / "weeks.parquet", "player_stats", rows)

    ingest.ingest_plays(
        spark,
        warehouse,
        write_table(tmp_path / "plays.parquet", "pbp", [play(1)]),
        2024,
        min_rows=1,
    )
    ingest.ingest_player_weeks(
        spark, warehouse, write_player_weeks(carries=1), min_rows=1
    )
    # This correction to 2024 is not logged as a run, so replaying the load would revert it.
    maintenance.publish_snapshot(spark, warehouse, write_player_weeks(carries=2))
    for pattern in ("core/p*/season=*/*.parquet", "raw/pbp*/*/*.parquet"):
        corrupt_files(warehouse, pattern)

    assert collect_sorted(
        repair_core(spark, warehouse).filter("state != 'intact'"),
        "table_fqn",
        "season",
        "is_repaired",
    ) == [
        ("core.pbp", 2024, False),
        ("core.player_week_stats", 2023, True),
        ("core.player_week_stats", 2024, False),
    ]
    assert get_last_run_result(spark, warehouse)[0] == "partial"


def test_injury_repair_uses_players_and_games_as_of_original_load(
    spark, tmp_path, warehouse
):
    games_csv = (
        "game_id,season,gameday,home_team,away_team\ng,2024,2024-09-01,OAK,ELM\n"
    )
    landing_dir = write_files(
        tmp_path / "landing",
        {"games/a.csv": games_csv, "teams/a.csv": "team,season\nOAK,2024\n"},
    )
    ingest.ingest_schedule(spark, warehouse, landing_dir, min_games=1, min_teams=1)

    # The injury report is synthetic test data.
    player_ref = {"source": "wire", "external_id": "7"}
    game_date = date(2024, 9, 1)
    source_dir = write_tables(
        tmp_path,
        players=[{"player_id": "a", "external_ids": [player_ref]}],
        injury_reports=[
            {
                "report_id": 1,
                "team": "ELM",
                "opponent": "OAK",
                "game_date": game_date,
                **player_ref,
            }
        ],
    )
    ingest.ingest_league_feeds(
        spark, warehouse, {"players": f"{source_dir}/players.parquet"}
    )
    ingest_injuries(
        spark,
        warehouse,
        f"{source_dir}/injury_reports.parquet",
        f"{source_dir}/preseason_events.parquet",
    )
    new_players_path = write_table(
        tmp_path / "others.parquet", "players", [{"player_id": "z"}]
    )
    ingest.ingest_league_feeds(spark, warehouse, {"players": new_players_path})

    expected_tables = snapshot_core_tables(spark, warehouse)
    first_parquet_file(warehouse, "core/injury").unlink()
    report_df = repair_core(spark, warehouse).filter("state != 'intact'")
    assert collect_sorted(report_df) == [("core.injury", None, 1, 0, "altered", True)]
    assert snapshot_core_tables(spark, warehouse) == expected_tables


def test_raw_zone_audit_reports_integrity_errors_per_snapshot(
    spark, tmp_path, warehouse
):
    for season in range(2020, 2025):
        write_table(
            tmp_path / f"seasons/year={season}/part.parquet", "pbp", [play(1, season)]
        )
    sync_plays(spark, warehouse, f"{tmp_path}/seasons", min_rows=1)
    ingest.ingest_plays(
        spark,
        warehouse,
        write_table(tmp_path / "new.parquet", "pbp", [play(2, 2020)]),
        2020,
        1,
    )

    raw_files = {
        path.parent.name: path for path in Path(warehouse, "raw").rglob("part.parquet")
    }
    raw_files["year=2020"].unlink()
    raw_files["year=2021"].write_bytes(raw_files["year=2021"].read_bytes()[::-1])
    raw_files["year=2022"].write_bytes(b"short")
    raw_files["year=2023"].with_name("more.parquet").touch()
    raw_files["year=2024"].with_name(".unfinished.tmp").touch()
    write_files(Path(warehouse, "raw/pbp"), {"stopped/part.parquet": "never logged"})

    snapshot_name, first_invalid_file = (
        substring_index(column, "/", -1) for column in ("raw_snapshot", "first_fault")
    )
    assert collect_sorted(
        audit_raw_zone(spark, warehouse),
        snapshot_name,
        *RAW_FILE_STATES,
        first_invalid_file,
        "is_sound",
        "in_effect",
    ) == [
        ("new.parquet", 1, 0, 0, 0, None, True, True),
        ("year=2020", 0, 1, 0, 0, "part.parquet", False, False),
        ("year=2021", 0, 0, 1, 0, "part.parquet", False, True),
        ("year=2022", 0, 0, 1, 0, "part.parquet", False, True),
        ("year=2023", 1, 0, 0, 1, "more.parquet", False, True),
        ("year=2024", 1, 0, 0, 0, None, True, True),
    ]
    assert get_last_run_result(spark, warehouse) == (
        "partial",
        {"intact": 3, "missing": 1, "altered": 2, "unlogged": 2},
    )


def test_integrity_jobs_return_empty_reports_for_empty_warehouse(spark, warehouse):
    assert [
        job(spark, warehouse).collect()
        for job in (verify_core, repair_core, audit_raw_zone)
    ] == [[], [], []]
    assert collect_sorted(current_runs(spark, warehouse), "outcome") == [
        ("ok",),
        ("ok",),
    ]
