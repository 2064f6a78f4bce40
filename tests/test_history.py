"""Tests for syncing play history from season files and rebuilding core from the raw zone."""

import hashlib
import json
import re
from contextlib import suppress
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc

from chalkline.plans import backfill, ingest
from chalkline.plans.audit import (
    Run,
    compact_audit_trail,
    current_runs,
    log_start,
    source_files,
)
from chalkline.plans.backfill import backfill_plays, sync_plays
from chalkline.plans.injuries import ingest_injuries
from chalkline.plans.rebuild import rebuild_core
from chalkline.sources.datasets import list_tables, table_path
from chalkline.sources.tables import LoadRejected, read_table
from tests.tables import (
    corrupt_files,
    listed,
    collect_sorted,
    play,
    week,
    write_files,
    write_table,
    write_tables,
)


def snapshot_core_tables(spark, warehouse):
    names = [name for name in list_tables(spark, warehouse) if name.startswith("core.")]
    tables = {name: read_table(spark, table_path(warehouse, name)) for name in names}
    return {
        name: (sorted(df.dtypes), collect_sorted(df, *sorted(df.columns)))
        for name, df in tables.items()
    }


def test_sync_detects_changes_by_checksum_and_continues_after_failures(
    spark, tmp_path, warehouse
):
    def write_season_file(name, rows, schema_name="pbp", without=()):
        write_table(tmp_path / "seasons" / name, schema_name, rows, without)

    def run_sync():
        urls = {
            path.name: f"https://feeds.example/{path.stem}"
            for path in (tmp_path / "seasons").iterdir()
        }
        return sync_plays(
            spark, warehouse, f"{tmp_path}/seasons", urls, last_season=2020, min_rows=2
        )

    for season in (2010, 2011, 2012, 2021):
        write_season_file(
            f"plays_{season}.parquet",
            [play(1, season, touchdown=1), play(2, season), play(9, 2013)],
        )
    write_season_file("plays_2013.parquet", [play(1, 2013)])
    write_season_file(
        "plays_2014.parquet", [play(1, 2014)] * 2, schema_name="pbp_reload"
    )
    write_season_file("plays_2015.parquet", [play(1, 2015)] * 2, without=["play_id"])
    write_files(tmp_path / "seasons", {"plays_2016.parquet.tmp": "unfinished"})
    assert run_sync() == {
        2011: "ok",
        2012: "ok",
        2013: "fail",
        2014: "fail",
        2015: "fail",
    }

    run_files_df = current_runs(spark, warehouse).join(
        source_files(spark, warehouse), "run_id"
    )
    error_codes = [None, None, "TOO_FEW_ROWS", "DUPLICATE_KEYS", "MISSING_KEY_COLUMN"]
    assert collect_sorted(run_files_df, "url", "error_code", "sha256") == [
        (
            f"https://feeds.example/{path.stem}",
            code,
            hashlib.sha256(path.read_bytes()).hexdigest(),
        )
        for path, code in zip(sorted((tmp_path / "seasons").iterdir())[1:], error_codes)
    ]
    plays_df = read_table(spark, f"{warehouse}/core/pbp")
    assert "no_huddle" not in plays_df.columns and collect_sorted(
        plays_df.groupBy("season").count()
    ) == [(2011, 2), (2012, 2)]

    unchanged_files = set(Path(warehouse).glob("core/*/season=2011/*"))
    (tmp_path / "seasons/plays_2011.parquet").rename(
        tmp_path / "seasons/oldest.parquet"
    ).touch()
    write_season_file(
        "plays_2012.parquet", [play(1, 2012, safety=1), play(3, 2012), play(4, 2012)]
    )
    write_season_file(
        "plays_2013.parquet", [play(1, 2013), play(2, 2013)], without=["season"]
    )
    assert run_sync() == {
        2011: "unchanged",
        2012: "ok",
        2013: "ok",
        2014: "fail",
        2015: "fail",
    }

    assert set(Path(warehouse).glob("core/*/season=2011/*")) == unchanged_files
    stats_df = read_table(spark, f"{warehouse}/audit/ingest_table_stat").filter(
        col("note").contains("2012")
    )
    assert listed(
        stats_df.orderBy("captured_at"),
        "table_fqn",
        "row_count",
        "delta_row_count",
        "note",
    )[3:] == [
        ("stg.pbp", 3, None, "loaded from raw snapshot (season=2012)"),
        ("core.pbp", 3, 1, "season=2012; ins=2 upd=1 del=1"),
        ("core.scoring_event", 1, 0, "season=2012; ins=1 upd=0 del=1"),
    ]


def test_sync_stages_season_files_unmodified(spark, tmp_path, warehouse):
    source_paths = [
        write_table(
            tmp_path / "seasons/2023.parquet", "pbp", [play(1, 2023), play(2, 2024)]
        ),
        write_table(
            tmp_path / "seasons/2024/part.parquet", "pbp_reload", [play(1, no_huddle=1)]
        ),
    ]
    assert sync_plays(spark, warehouse, f"{tmp_path}/seasons", min_rows=1) == {
        2023: "ok",
        2024: "ok",
    }

    staged_files = sorted(Path(warehouse, "stg").rglob("*.parquet"))
    assert [file.read_bytes() for file in staged_files] == [
        Path(file).read_bytes() for file in source_paths
    ]
    rows = collect_sorted(
        read_table(spark, f"{warehouse}/stg/pbp"), "file_season", "play_id", "no_huddle"
    )
    assert rows == [(2023, 1, None), (2023, 2, None), (2024, 1, 1)]
    assert collect_sorted(
        read_table(spark, f"{warehouse}/core/pbp"), "season", "play_id"
    ) == [(2023, 1), (2024, 1)]


def test_sync_does_not_reread_new_season_files_after_staging(
    spark, tmp_path, warehouse, monkeypatch
):
    def stage_and_corrupt(*args, original_copy=backfill.copy_into_staging, **kwargs):
        staged = original_copy(*args, **kwargs)
        for zone in ("raw", "stg"):
            corrupt_files(warehouse, f"{zone}/**/*.parquet")
        return staged

    for season in (2023, 2024):
        write_table(
            tmp_path / f"seasons/{season}.parquet",
            "pbp",
            [play(1, season, touchdown=1), play(2, season)],
        )
    monkeypatch.setattr(backfill, "copy_into_staging", stage_and_corrupt)
    assert sync_plays(spark, warehouse, f"{tmp_path}/seasons", min_rows=1) == {
        2023: "ok",
        2024: "ok",
    }
    row_counts = {
        name: len(rows)
        for name, (_, rows) in snapshot_core_tables(spark, warehouse).items()
    }
    assert row_counts == {"core.pbp": 4, "core.scoring_event": 2}


def test_sync_applies_quality_gates_to_new_seasons_with_invalid_rows(
    spark, tmp_path, warehouse
):
    plays_by_season = {
        2011: [
            play(None, 2011, touchdown=1),
            play(1, 2011, game_id=None),
            play(2, None),
            play(3, 2012),
        ],
        2012: [play(1, None), play(2, 2011)],
        2013: [play(None, 2013, safety=1)] * 2,
        2014: [play(1, 2014, safety=1)],
        2015: [],
    }
    for season, plays in plays_by_season.items():
        write_table(tmp_path / f"seasons/{season}.parquet", "pbp", plays)
    sync_plays(spark, warehouse, f"{tmp_path}/seasons", min_rows=2)

    runs = current_runs(spark, warehouse).orderBy("params_json").collect()
    assert [run.error_code for run in runs] == [
        None,
        None,
        "DUPLICATE_KEYS",
        "TOO_FEW_ROWS",
        "TOO_FEW_ROWS",
    ]
    assert [json.loads(run.counts_json)["stg_rows"] for run in runs] == [4, 2, 2, 1, 0]
    assert not any(run.retry_count for run in runs)
    assert collect_sorted(
        read_table(spark, f"{warehouse}/core/pbp"), "season", "play_id"
    ) == [(2011, None), (2011, 1)]
    assert collect_sorted(
        read_table(spark, f"{warehouse}/core/scoring_event"), "season", "play_id"
    ) == [(2011, None)]


def test_sync_does_not_stage_file_with_corrupt_column(spark, tmp_path, warehouse):
    file = write_table(
        tmp_path / "seasons/2011.parquet", "pbp", [play(1, 2012, yards_gained=3)]
    )
    column_index = pq.read_schema(file).names.index("yards_gained")
    column_chunk = pq.read_metadata(file).row_group(0).column(column_index)
    # Simulate corruption in a row that the season filter would drop.
    with open(file, "r+b") as stream:
        stream.seek(column_chunk.data_page_offset)
        stream.write(b"\xff" * 8)

    assert sync_plays(spark, warehouse, f"{tmp_path}/seasons", min_rows=1) == {
        2011: "fail"
    }
    assert not Path(warehouse, "stg").exists()


def test_sync_logs_unreadable_file_and_fails_only_its_season(
    spark, tmp_path, warehouse
):
    for season in (2011, 2012):
        write_table(tmp_path / f"seasons/{season}.parquet", "pbp", [play(1, season)])
    corrupt_files(tmp_path / "seasons", "2011.parquet")
    assert sync_plays(spark, warehouse, f"{tmp_path}/seasons", min_rows=1) == {
        2011: "fail",
        2012: "ok",
    }
    assert collect_sorted(source_files(spark, warehouse), "dataset") == [
        ("pbp_2011",),
        ("pbp_2012",),
    ]


def test_sync_repairs_season_partially_written_by_interrupted_load(
    spark, tmp_path, warehouse
):
    write_table(tmp_path / "seasons/2024.parquet", "pbp", [play(1)])
    sync_plays(spark, warehouse, f"{tmp_path}/seasons", min_rows=1)
    other_path = write_table(tmp_path / "other.parquet", "pbp", [play(2)])
    with pytest.raises(ZeroDivisionError):
        ingest.ingest_plays(
            spark,
            warehouse,
            other_path,
            2024,
            min_rows=1,
            on_published=lambda table: 1 / 0,
        )
    assert sync_plays(spark, warehouse, f"{tmp_path}/seasons", min_rows=1) == {
        2024: "ok"
    }
    assert listed(read_table(spark, f"{warehouse}/core/pbp"), "play_id") == [(1,)]


def test_backfill_enforces_min_rows_and_records_lineage_and_change_counts(
    spark, tmp_path, warehouse
):
    source_path = write_table(
        tmp_path / "all.parquet", "pbp", [play(1, 2011), play(2, 2011), play(1, 2012)]
    )
    outcomes = backfill_plays(
        spark,
        warehouse,
        source_path,
        origin_url="https://feeds.example/all",
        min_rows=2,
    )
    assert outcomes == {2011: "ok", 2012: "fail"}
    assert (
        listed(source_files(spark, warehouse), "url", "local_path")
        == [("https://feeds.example/all", source_path)] * 2
    )
    stats = collect_sorted(
        read_table(spark, f"{warehouse}/audit/ingest_table_stat"), "table_fqn", "note"
    )
    assert stats[0] == ("core.pbp", "season=2011; ins=2 upd=0 del=0")


def test_staging_replaces_previous_file_with_unmodified_source_file(
    spark, tmp_path, warehouse
):
    for play_id in (1, 2):
        source_path = write_table(
            tmp_path / f"{play_id}.parquet", "pbp", [play(play_id), play(9, 2023)]
        )
        staged_df, row_count = ingest.stage_delivery(
            spark, warehouse, Run("ingest_plays", None, {}), "pbp", source_path
        )

    assert (
        Path(warehouse, "stg/pbp/2.parquet").read_bytes()
        == Path(source_path).read_bytes()
    )
    assert (row_count, collect_sorted(staged_df, "play_id")) == (2, [(2,), (9,)])
    assert collect_sorted(read_table(spark, f"{warehouse}/stg/pbp"), "play_id") == [
        (2,),
        (9,),
    ]


def test_point_in_time_rebuild_does_not_need_core_staging_or_source_files(
    spark, tmp_path, warehouse
):
    def write_source_file(schema_name, rows):
        return write_table(tmp_path / "delivery.parquet", schema_name, rows)

    backfill_plays(
        spark,
        warehouse,
        write_source_file(
            "pbp", [play(1, 2023, touchdown=1), play(1), play(2, safety=1)]
        ),
    )
    weeks = [week("a", 1, 2012), week("a", 1), week("b", 1)]
    earlier_run_id = ingest.ingest_player_weeks(
        spark, warehouse, write_source_file("player_stats", weeks), 2020, min_rows=1
    )
    expected_by_run_id = {earlier_run_id: snapshot_core_tables(spark, warehouse)}

    ingest.ingest_plays(
        spark,
        warehouse,
        write_source_file("pbp_reload", [play(7, no_huddle=1), play(8, 2023)]),
        2024,
        1,
    )
    compact_audit_trail(spark, warehouse)
    with suppress(LoadRejected):
        ingest.ingest_player_weeks(
            spark, warehouse, write_source_file("player_stats", weeks * 2), min_rows=1
        )
    unfinished_run = Run("ingest_plays", None, {"season": 2023})
    log_start(spark, warehouse, unfinished_run)
    expected_by_run_id[unfinished_run.run_id] = snapshot_core_tables(spark, warehouse)

    for pattern in ("core/**/*.parquet", "stg/**/*.parquet", "../delivery.parquet"):
        corrupt_files(warehouse, pattern)
    for run_id, expected_tables in expected_by_run_id.items():
        rebuild_id = rebuild_core(spark, warehouse, run_id, f"{tmp_path}/{run_id}")
        assert snapshot_core_tables(spark, f"{tmp_path}/{run_id}") == expected_tables
    run = current_runs(spark, warehouse).filter(col("run_id") == rebuild_id).first()
    replayed_seasons = [
        load["season"] for load in json.loads(run.counts_json)["replayed"]
    ]
    assert (run.outcome, replayed_seasons) == ("ok", [2023, None, 2024])


def test_rebuild_reads_plays_snapshot_only_to_write_season_partition(
    spark, tmp_path, warehouse, monkeypatch
):
    plays = [
        play(1, touchdown=1),
        play(None, safety=1, posteam=None),
        play(2, game_id=None),
        play(9, None),
    ]
    run_id = ingest.ingest_plays(
        spark, warehouse, write_table(tmp_path / "plays.parquet", "pbp", plays), 2024, 1
    )
    dataframe_cls = type(spark.range(0))

    def assert_not_raw_and_count(df, original_count=dataframe_cls.count):
        assert not any("/raw/" in path for path in df.inputFiles())
        return original_count(df)

    def corrupt_raw_and_count_changes(
        *reloads, original_count_changes=ingest.count_reload_changes
    ):
        corrupt_files(warehouse, "raw/**/*.parquet")
        original_count_changes(*reloads)

    monkeypatch.setattr(dataframe_cls, "count", assert_not_raw_and_count)
    monkeypatch.setattr(ingest, "count_reload_changes", corrupt_raw_and_count_changes)
    rebuild_core(spark, warehouse, run_id, f"{tmp_path}/rebuilt")
    rebuilt_tables = snapshot_core_tables(spark, f"{tmp_path}/rebuilt")
    assert rebuilt_tables == snapshot_core_tables(spark, warehouse)
    assert {name: len(rows) for name, (_, rows) in rebuilt_tables.items()} == {
        "core.pbp": 3,
        "core.scoring_event": 2,
    }


def test_rebuild_includes_schedule_league_feeds_and_injuries(
    spark, tmp_path, warehouse
):
    games_csv = "game_id,season,gameday,home_team,away_team\ng,2024,2024-09-01,OAK,ELM\nbad,x,,,\nold,2001,,,\n"
    landing_dir = write_files(
        tmp_path / "landing",
        {"games/_a.csv": games_csv, "teams/a.csv": "team,season\nOAK,2024\n"},
    )
    ingest.ingest_schedule(spark, warehouse, landing_dir, min_games=1, min_teams=1)

    # The injury report is synthetic test data.
    player_ref = {"source": "wire", "external_id": "7"}
    game_date = date(2024, 9, 1)
    source_dir = write_tables(
        tmp_path,
        players=[{"player_id": "a", "external_ids": [player_ref]}, {"player_id": ""}],
        injury_reports=[
            {
                "report_id": 1,
                "team": "ELM",
                "opponent": "OAK",
                "game_date": game_date,
                **player_ref,
            }
        ],
        preseason_events=[
            {
                "event_id": 1,
                "home_team": "ASH",
                "away_team": "OAK",
                "game_date": game_date,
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

    last_run_id = (
        current_runs(spark, warehouse).orderBy(desc("started_at")).first().run_id
    )
    rebuild_core(spark, warehouse, last_run_id, f"{tmp_path}/rebuilt")
    rebuilt_tables = snapshot_core_tables(spark, f"{tmp_path}/rebuilt")
    assert (
        rebuilt_tables == snapshot_core_tables(spark, warehouse)
        and len(rebuilt_tables["core.injury"][1]) == 1
    )


def test_rebuild_fails_before_writing_if_raw_file_is_altered_added_or_missing(
    spark, tmp_path, warehouse
):
    source_path = Path(
        write_table(tmp_path / "weeks/part.parquet", "player_stats", [week("a", 1)])
    )
    run_id = ingest.ingest_player_weeks(
        spark, warehouse, str(source_path.parent), min_rows=1
    )
    raw_path = source_files(spark, warehouse).first().raw_path
    raw_file = Path(warehouse, raw_path)
    assert re.fullmatch(
        r"raw/player_stats/\d{8}T\d{6}Z-\w+/weeks/part.parquet", raw_path
    )
    assert raw_file.read_bytes() == source_path.read_bytes()

    # Simulate tampering with the snapshot. Integrity errors are reported in path order.
    tamper_steps = [
        lambda: raw_file.write_bytes(b"other"),
        raw_file.unlink,
        lambda: raw_file.with_name("more.parquet").touch(),
    ]
    for tamper in tamper_steps:
        tamper()
        with pytest.raises(LoadRejected):
            rebuild_core(spark, warehouse, run_id, f"{tmp_path}/rebuilt")
    with pytest.raises(LoadRejected):
        rebuild_core(spark, warehouse, run_id, warehouse)
    with pytest.raises(LookupError):
        rebuild_core(spark, warehouse, "no such run", f"{tmp_path}/rebuilt")

    assert not (tmp_path / "rebuilt").exists()
    error_codes = [
        run.error_code
        for run in current_runs(spark, warehouse).orderBy("started_at").collect()
    ]
    assert error_codes == [
        None,
        "SNAPSHOT_ALTERED",
        "SNAPSHOT_MISSING",
        "SNAPSHOT_ALTERED",
        "TARGET_NOT_EMPTY",
        "EXCEPTION",
    ]
