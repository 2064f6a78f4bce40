"""Tests for audited ingestion: published tables, rejected loads and the audit trail."""

import hashlib
import json
from contextlib import suppress
from datetime import UTC, datetime
from pathlib import Path

import pytest

from chalkline.operators.publishing import ColumnTypeChanged
from chalkline.plans import backfill, ingest
from chalkline.plans.audit import (
    Run,
    current_runs,
    log_finish,
    log_start,
    upsert_runs,
    update_run_registry,
)
from chalkline.plans.quality import PLAYER_WEEKS_GATE, TEAMS_GATE
from chalkline.reports.pages import dashboard_page, operations_page
from chalkline.reports.teams import roster_preview
from chalkline.sources.tables import LoadRejected
from tests.tables import (
    listed,
    collect_sorted,
    play,
    week,
    write_files,
    write_table,
    write_tables,
)

SCHEDULE_FILES = {
    "games/east.csv": (
        "game_id,season,week,gametime,home_team,home_score,away_team,away_score\n"
        "g1,2024,1,13:00,OAK,20,ELM,10\ng2,2024,2,13:00,ELM,,OAK,\nbad,2024,2,13:00,ELM,ten,OAK,3\n"
        "old,2005,1,,ELM,3,OAK,0\nold,2005,1,,ELM,3,OAK,0\n"
    ),
    "games/west.csv.tmp": "game_id,season\nunfinished,2024\n",
    "teams/east.csv": "team_abbr,season,team_name\nOAK,2024,Oaks\nELM,2024,Elms\nELM,2024,Elms\n",
}


def collect_runs_by_start_time(spark, warehouse, *columns):
    return listed(current_runs(spark, warehouse).orderBy("started_at"), *columns)


def collect_table_stats(spark, warehouse, run_id):
    stats_df = spark.read.parquet(f"{warehouse}/audit/ingest_table_stat")
    columns = [
        "table_fqn",
        "row_count",
        "previous_row_count",
        "delta_row_count",
        "note",
    ]
    return collect_sorted(stats_df.filter(stats_df.run_id == run_id), *columns)


def test_schedule_load_publishes_valid_rows_quarantines_invalid_and_rejects_duplicate_ids(
    spark, tmp_path, warehouse
):
    landing_dir = write_files(tmp_path / "landing zone", SCHEDULE_FILES)
    run_id = ingest.ingest_schedule(
        spark, warehouse, landing_dir, min_games=4, min_teams=3
    )

    expected_games = [("g1", "13:00", 20), ("g2", "13:00", None)]
    assert (
        collect_sorted(
            spark.read.parquet(f"{warehouse}/core/game"),
            "game_id",
            "gametime",
            "home_score",
        )
        == expected_games
    )
    assert collect_table_stats(spark, warehouse, run_id) == [
        ("core.game", 2, None, None, "season >= 2011; ins=2 upd=0 del=0"),
        ("core.team_season", 3, None, None, "season >= 2011; ins=3 upd=0 del=0"),
        ("stg.games", 4, None, None, "loaded from raw snapshot"),
        ("stg.teams", 3, None, None, "loaded from raw snapshot"),
    ]
    quarantine_df = spark.read.parquet(f"{warehouse}/audit/quarantine_record")
    assert listed(quarantine_df, "run_id", "local_path", "reason_code") == [
        (run_id, "games/east.csv", "type:home_score")
    ]
    files = operations_page(spark, warehouse)["lineage"].first().files
    assert [(file.local_path, file.size_bytes, file.sha256) for file in files] == [
        (
            f"{landing_dir}/{path}",
            len(SCHEDULE_FILES[path]),
            hashlib.sha256(SCHEDULE_FILES[path].encode()).hexdigest(),
        )
        for path in ("games/east.csv", "teams/east.csv")
    ]

    extra_teams_csv = "team_abbr,season,team_name\nASH,2024,Ashes\n"
    write_files(
        landing_dir,
        {
            "games/again.csv": SCHEDULE_FILES["games/east.csv"],
            "teams/west.csv": extra_teams_csv,
        },
    )
    with pytest.raises(LoadRejected, match="2 game ids repeat"):
        ingest.ingest_schedule(spark, warehouse, landing_dir, min_games=1, min_teams=1)
    assert spark.read.parquet(f"{warehouse}/core/game").count() == 2
    assert spark.read.parquet(f"{warehouse}/core/team_season").count() == 3
    assert collect_runs_by_start_time(spark, warehouse, "outcome", "error_code") == [
        ("ok", None),
        ("fail", "DUPLICATE_KEYS"),
    ]


def test_hidden_and_empty_schedule_files_are_loaded_and_logged(
    spark, tmp_path, warehouse
):
    files = {
        f"games/{name}.csv": f"game_id,season\n{name},2024\n"
        for name in ("east", "_west", ".north")
    }
    files |= {"games/empty.csv": "", "teams/_all.csv": "team,season\nOAK,2024"}
    landing_dir = write_files(tmp_path / "landing", files)
    ingest.ingest_schedule(
        spark,
        warehouse,
        landing_dir,
        min_games=1,
        min_teams=1,
        games_url="https://feeds.example/g",
    )

    assert collect_sorted(spark.read.parquet(f"{warehouse}/core/game"), "game_id") == [
        (".north",),
        ("_west",),
        ("east",),
    ]
    source_files_df = spark.read.parquet(f"{warehouse}/audit/ingest_source_file")
    assert collect_sorted(source_files_df.groupBy("dataset", "url").count()) == [
        ("games", "https://feeds.example/g", 4),
        ("teams", None, 1),
    ]


def test_load_fails_on_parquet_file_that_spark_treats_as_hidden(
    spark, tmp_path, warehouse
):
    for name in ("east", "_west"):
        write_table(
            tmp_path / "weeks" / f"{name}.parquet", "player_stats", [week(name, 1)]
        )
    with pytest.raises(LoadRejected, match="1 files"):
        ingest.ingest_player_weeks(spark, warehouse, f"{tmp_path}/weeks", min_rows=1)


def test_play_reload_stays_within_spark_job_limit(spark, tmp_path, warehouse):
    source_path = write_table(tmp_path / "plays.parquet", "pbp", [play(1, touchdown=1)])
    for job_group in ("first load", "reload"):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        ingest.ingest_plays(spark, warehouse, source_path, 2024, min_rows=1)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("reload")) <= 16


def test_dashboard_distinguishes_published_load_from_rejected_load(
    spark, tmp_path, warehouse
):
    for name, rows in [
        ("good", [play(1), play(1, 2023)]),
        ("repeats", [play(1)] * 3),
        ("empty", []),
    ]:
        source_path = write_table(tmp_path / f"{name}.parquet", "pbp", rows)
        with suppress(LoadRejected):
            ingest.ingest_plays(
                spark,
                warehouse,
                source_path,
                2024,
                1,
                origin_url=f"https://feeds.example/{name}",
            )

    columns = [
        "label",
        "current_rows",
        "origin_url",
        "last_outcome",
        "staged_rows",
        "staging_note",
    ]
    assert listed(dashboard_page(spark, warehouse)["coverage"], *columns)[:2] == [
        ("Games", None, None, None, None, None),
        (
            "Play-by-play",
            1,
            "https://feeds.example/good",
            "fail",
            3,
            "loaded from raw snapshot (season=2024)",
        ),
    ]


def test_league_feeds_quarantine_invalid_rows_and_fail_independently(
    spark, tmp_path, warehouse
):
    base_row = week("a", 1, team="OAK")
    rosters = [base_row, base_row, base_row | {"team": ""}]
    rosters += [
        week("b", 1, team="OAK", status=status) for status in ("ACT", "ACT", None)
    ]
    source_dir = write_tables(
        tmp_path,
        players=[{"player_id": ""}],
        rosters=rosters,
        team_week_stats=[base_row],
    )
    source_paths = {
        feed: f"{source_dir}/{feed}.parquet" for feed in ingest.LEAGUE_FEEDS
    }

    outcomes = ingest.ingest_league_feeds(spark, warehouse, source_paths)
    assert outcomes == {
        "players": "fail",
        "rosters": "partial",
        "team_week_stats": "ok",
    }
    assert not Path(warehouse, "core/players").exists()
    assert listed(roster_preview(spark, warehouse), "team_code", "player_id") == [
        ("OAK", "a")
    ]
    quarantine_df = spark.read.parquet(f"{warehouse}/audit/quarantine_rosters")
    assert collect_sorted(quarantine_df, "player_id", "reason_code") == [
        ("a", "missing_key"),
        *[("b", "conflicting_rows")] * 3,
    ]


def test_play_reload_counts_changes_and_preserves_other_seasons(
    spark, tmp_path, warehouse
):
    plays = [
        play(1, 2023, safety=1),
        play(1, touchdown=1),
        play(2),
        play(3, field_goal_result="made"),
    ]
    initial_path = write_table(tmp_path / "first.parquet", "pbp", plays)
    corrected_plays = [
        play(1, touchdown=1, play_desc="corrected"),
        play(2),
        play(4, no_huddle=1),
        play(5),
    ]
    reload_path = write_table(tmp_path / "later.parquet", "pbp_reload", corrected_plays)
    for source_path, season in [
        (initial_path, 2023),
        (initial_path, 2024),
        (reload_path, 2024),
    ]:
        run_id = ingest.ingest_plays(spark, warehouse, source_path, season, min_rows=1)

    plays_df = spark.read.option("mergeSchema", True).parquet(f"{warehouse}/core/pbp")
    assert collect_sorted(plays_df, "season", "play_id", "no_huddle") == [
        (2023, 1, None),
        (2024, 1, None),
        (2024, 2, None),
        (2024, 4, 1),
        (2024, 5, None),
    ]
    events_df = spark.read.parquet(f"{warehouse}/core/scoring_event")
    assert collect_sorted(events_df, "season", "scoring_type") == [
        (2023, "SAFETY"),
        (2024, "TD"),
    ]
    assert collect_table_stats(spark, warehouse, run_id) == [
        ("core.pbp", 4, 3, 1, "season=2024; ins=2 upd=1 del=1"),
        ("core.scoring_event", 1, 2, -1, "season=2024; ins=0 upd=1 del=1"),
        ("stg.pbp", 4, None, None, "loaded from raw snapshot (season=2024)"),
    ]
    params, counts = map(
        json.loads,
        collect_runs_by_start_time(spark, warehouse, "params_json", "counts_json")[-1],
    )
    assert params == {"delivery": reload_path, "season": 2024}
    assert (
        counts["raw_sha256"]
        == hashlib.sha256(Path(reload_path).read_bytes()).hexdigest()
    )


@pytest.mark.parametrize(
    "rows, without, min_rows, code",
    [
        ([play(1)], [], None, "TOO_FEW_ROWS"),
        ([play(1)], ["play_id"], 1, "MISSING_KEY_COLUMN"),
        ([play(1), play(1)], [], 1, "DUPLICATE_KEYS"),
    ],
)
def test_quality_gates_reject_plays_before_writing_to_core(
    spark, tmp_path, warehouse, rows, without, min_rows, code
):
    source_path = write_table(tmp_path / "plays.parquet", "pbp", rows, without)
    with pytest.raises(LoadRejected):
        ingest.ingest_plays(spark, warehouse, source_path, 2024, min_rows)
    assert not Path(warehouse, "core").exists()
    assert collect_runs_by_start_time(
        spark, warehouse, "outcome", "error_class", "error_code"
    ) == [("fail", "LoadRejected", code)]


def test_play_load_adds_missing_season_column_and_rejects_type_changes(
    spark, tmp_path, warehouse
):
    plays_df = spark.createDataFrame(
        [("g", 1, 1.0)], "game_id string, play_id int, touchdown double"
    )
    plays_df.write.parquet(f"{tmp_path}/plays")
    ingest.ingest_plays(spark, warehouse, f"{tmp_path}/plays", 2019, min_rows=1)
    plays_df.withColumn("touchdown", plays_df.touchdown.cast("int")).write.parquet(
        f"{tmp_path}/retyped"
    )
    with pytest.raises(ColumnTypeChanged):
        ingest.ingest_plays(spark, warehouse, f"{tmp_path}/retyped", 2020, min_rows=1)
    assert listed(
        spark.read.parquet(f"{warehouse}/core/scoring_event"), "season", "points"
    ) == [(2019, 6)]


def test_rerun_recovers_load_interrupted_between_writes(spark, tmp_path, warehouse):
    def simulate_crash(table):
        raise SystemExit

    source_path = write_table(
        tmp_path / "plays.parquet", "pbp", [play(1, touchdown=1), play(2)]
    )
    with pytest.raises(SystemExit):
        ingest.ingest_plays(
            spark, warehouse, source_path, 2024, min_rows=1, on_published=simulate_crash
        )
    assert [path.name for path in Path(warehouse, "core").iterdir()] == ["pbp"]

    ingest.ingest_plays(spark, warehouse, source_path, 2024, min_rows=1)
    assert spark.read.parquet(f"{warehouse}/core/pbp").count() == 2
    assert spark.read.parquet(f"{warehouse}/core/scoring_event").count() == 1
    assert collect_runs_by_start_time(spark, warehouse, "outcome") == [
        ("fail",),
        ("ok",),
    ]


@pytest.mark.parametrize(
    "gate, columns, key",
    [
        (
            PLAYER_WEEKS_GATE,
            "player_id game_id week game_type season_type season",
            "season season_type week player_id",
        ),
        (
            PLAYER_WEEKS_GATE,
            "player_id game_id game_type season",
            "season game_type game_id player_id",
        ),
        (PLAYER_WEEKS_GATE, "player_id season", "season player_id"),
        (PLAYER_WEEKS_GATE, "season week", None),
        (TEAMS_GATE, "team_id abbr season", "season abbr"),
        (TEAMS_GATE, "club season", None),
    ],
)
def test_find_key_resolves_key_from_available_columns(gate, columns, key):
    assert gate.find_key(columns.split()) == (key and key.split())


def test_player_weeks_load_overwrites_entire_table(spark, tmp_path, warehouse):
    initial_rows = [
        week("a", 1, 2012),
        week("a", 1),
        week("b", None, carries=1),
        week("x", 1, 2009),
        week("x", 1, 2009),
    ]
    for name, rows in [
        ("first", initial_rows),
        ("later", [week("a", 1), week("b", None, carries=2)]),
    ]:
        source_path = write_table(tmp_path / f"{name}.parquet", "player_stats", rows)
        run_id = ingest.ingest_player_weeks(spark, warehouse, source_path, min_rows=1)

    player_weeks_df = spark.read.parquet(f"{warehouse}/core/player_week_stats")
    assert collect_sorted(player_weeks_df, "player_id", "season", "carries") == [
        ("a", 2024, None),
        ("b", 2024, 2),
    ]
    note = "season >= 2011; keys=season,season_type,week,player_id; ins=0 upd=1 del=1"
    assert collect_table_stats(spark, warehouse, run_id)[0] == (
        "core.player_week_stats",
        2,
        3,
        -1,
        note,
    )


def test_backfill_isolates_failed_season_and_skips_loaded_seasons_on_resume(
    spark, tmp_path, warehouse
):
    plays = [play(1, season, touchdown=1) for season in (2010, 2011, 2012, 2012, 2013)]
    source_path = write_table(tmp_path / "plays.parquet", "pbp", plays)
    outcomes = backfill.backfill_plays(
        spark, warehouse, source_path, last_season=2012, seasons_per_batch=1
    )
    assert outcomes == {2011: "ok", 2012: "fail"}
    files_before = set(Path(warehouse).rglob("*.parquet"))

    assert backfill.backfill_plays(spark, warehouse, source_path) == {
        2012: "fail",
        2013: "ok",
    }
    assert files_before < set(Path(warehouse).rglob("*.parquet"))
    assert collect_sorted(
        spark.read.parquet(f"{warehouse}/core/scoring_event"), "season"
    ) == [(2011,), (2013,)]


@pytest.mark.parametrize(
    "damaged", [slice(4, 60), slice(-60, None)], ids=["page", "footer"]
)
def test_backfill_fails_only_corrupt_season_partition(
    spark, tmp_path, warehouse, damaged
):
    for season in (2011, 2012, 2013):
        write_table(
            tmp_path / f"plays/season={season}/part.parquet",
            "pbp",
            [play(1, season)],
            without=["season"],
        )
    # Simulate a corrupt Parquet page or footer.
    file = tmp_path / "plays/season=2012/part.parquet"
    content = bytearray(file.read_bytes())
    content[damaged] = b"\xff" * len(content[damaged])
    file.write_bytes(content)

    assert backfill.backfill_plays(spark, warehouse, f"{tmp_path}/plays") == {
        2011: "ok",
        2012: "fail",
        2013: "ok",
    }
    assert collect_sorted(spark.read.parquet(f"{warehouse}/core/pbp"), "season") == [
        (2011,),
        (2013,),
    ]


def test_weekly_refresh_continues_after_failed_load(spark, tmp_path, warehouse):
    landing_dir = write_files(tmp_path / "landing", SCHEDULE_FILES)
    weeks_path = write_table(
        tmp_path / "w.parquet",
        "player_stats",
        [week("a", 1, recent_team="OAK", passing_yards=210)],
    )
    outcomes = ingest.weekly_refresh(
        spark,
        warehouse,
        landing_dir,
        f"{tmp_path}/absent",
        weeks_path,
        2024,
        min_rows=1,
    )

    assert outcomes == {
        "ingest_schedule": "ok",
        "ingest_plays": "fail",
        "ingest_player_weeks": "ok",
    }
    assert collect_runs_by_start_time(spark, warehouse, "component", "outcome") == list(
        outcomes.items()
    )
    assert collect_sorted(ingest.season_team_figures(spark, warehouse, 2024)) == [
        ("ELM", 2, 0, 0, 0),
        ("OAK", 2, 1, 0, 210),
    ]


def test_run_must_start_before_finishing_and_has_no_outcome_until_finished(
    spark, warehouse
):
    run = Run("load", None, {"season": 2020})
    with pytest.raises(LookupError):
        log_finish(spark, warehouse, run)
    log_start(spark, warehouse, run)
    assert collect_runs_by_start_time(
        spark, warehouse, "outcome", "params_json", "retry_count"
    ) == [(None, '{"season":2020}', 0)]

    run.outcome, run.retry_count, run.counts = "partial", 2, {"rows": 5}
    log_finish(spark, warehouse, run)
    finished_run = current_runs(spark, warehouse).first()
    assert (
        abs(
            finished_run.ended_at - datetime.now(UTC).replace(tzinfo=None)
        ).total_seconds()
        < 600
    )
    assert (
        finished_run.outcome,
        finished_run.retry_count,
        finished_run.counts_json,
    ) == ("partial", 2, '{"rows":5}')
    assert finished_run.duration_ms == int(
        (finished_run.ended_at - finished_run.started_at).total_seconds() * 1000
    )


def test_run_registry_update_is_idempotent_and_quarantines_invalid_events(
    spark, tmp_path, warehouse
):
    existing_runs = [
        {
            "run_id": run_id,
            "component": "load",
            "started_at": datetime(2024, 3, 10, 1),
            "outcome": "fail",
        }
        | {"params_json": "{}", "retry_count": 4, "error_class": "Timeout"}
        for run_id in ("kept", "redone")
    ]
    upsert_runs(
        spark.read.parquet(
            write_table(tmp_path / "runs.parquet", "ingest_runs", existing_runs)
        ),
        warehouse,
    )

    def make_event(event_type, run_id, time, **fields):
        return json.dumps(
            {
                "event": event_type,
                "run_id": run_id,
                "at": f"2024-03-10T{time}",
                **fields,
            }
        )

    # The malformed lines are synthetic test data.
    lines = [
        make_event("finish", "redone", "03:00:00.0019", outcome="partial"),
        make_event("finish", "redone", "03:00:00.0019", outcome="ok"),
        make_event("finish", "redone", "02:30:00", outcome="fail"),
        make_event("start", "kept", "00:00:00", component="other"),
        make_event("start", "new", "05:00:00", component="late"),
        make_event(
            "start", "new", "04:00:00", component="early", params_json='{"a":1}'
        ),
        make_event("finish", "ghost", "05:00:00", outcome="ok"),
        make_event("finish", "new", "25:00:00", outcome="ok"),
        make_event("finish", "new", "06:00:00", outcome="ok")[:-1],
        make_event("finish", "new", "06:00:00", outcome="ok") + "{",
        make_event("pause", "new", "06:00:00"),
    ]
    landing_dir = write_files(
        tmp_path / "landing", {"runlog/a.jsonl": "\n".join(lines)}
    )
    for _ in range(2):
        update_run_registry(spark, warehouse, landing_dir)
        registry_df = spark.read.parquet(f"{warehouse}/audit/ingest_run")
        columns = [
            "run_id",
            "component",
            "params_json",
            "outcome",
            "duration_ms",
            "retry_count",
            "error_class",
        ]
        assert collect_sorted(registry_df, *columns) == [
            ("kept", "load", "{}", "fail", None, 4, "Timeout"),
            ("new", "early", '{"a":1}', None, None, 0, None),
            ("redone", "load", "{}", "ok", 7_200_001, 0, None),
        ]
        errors = collect_sorted(
            spark.read.parquet(f"{warehouse}/audit/quarantine_run_event"), "reason_code"
        )
        expected_reasons = [
            "invalid_json",
            "invalid_json",
            "missing_field",
            "unknown_event",
            "unknown_run",
        ]
        assert [reason for (reason,) in errors] == expected_reasons
