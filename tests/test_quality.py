"""Tests for the warehouse output of the quality, maintenance and secondary-source jobs."""

import hashlib
import json
from datetime import date, datetime
from pathlib import Path

import pytest

from chalkline.plans import injuries, maintenance, quality, second_sources
from chalkline.plans.audit import current_runs
from chalkline.reports.games import game_results, week_summary
from chalkline.reports.pages import game_page
from chalkline.reports.plays import plays_per_season
from chalkline.sources.store import Store
from tests.tables import (
    SMALL_SAMPLE,
    listed,
    collect_sorted,
    write_files,
    write_table,
    write_tables,
)


def week(player_id, season=2024, **overrides):
    return {
        "player_id": player_id,
        "season": season,
        "season_type": "REG",
        "week": 1,
        **overrides,
    }


def game(game_id, day=1, **overrides):
    matchup = {"home_team": "OAK", "away_team": "ELM", "home_score": 6, "away_score": 0}
    return {
        "game_id": game_id,
        "season": 2024,
        "gameday": date(2024, 9, day),
        "status": "final",
        **matchup,
        **overrides,
    }


def event(day, home_score=6, **overrides):
    matchup = {
        "home": {"team": "OAK", "score": home_score},
        "away": {"team": "ELM", "score": 0},
    }
    return {"date": f"2024-09-{day:02}", "status": "final", **matchup, **overrides}


def player(player_id, *external_ids, source="wire"):
    return {
        "player_id": player_id,
        "external_ids": [
            {"source": source, "external_id": id_} for id_ in external_ids
        ],
    }


def test_union_of_accepted_and_quarantined_weeks_equals_input(spark, warehouse):
    quality.quarantine_player_weeks(spark, SMALL_SAMPLE, warehouse)
    input_df = spark.read.parquet(f"{SMALL_SAMPLE}/player_stats.parquet")
    accepted_df = spark.read.parquet(f"{warehouse}/stg/player_stats_accepted")
    quarantine_df = spark.read.parquet(f"{warehouse}/audit/quarantine_player_week")

    assert collect_sorted(
        accepted_df.unionByName(quarantine_df.select(*input_df.columns))
    ) == collect_sorted(input_df)
    with_metadata_df = quarantine_df.dropna(
        subset=["reason_code", "source_snapshot", "discovered_at"]
    )
    assert with_metadata_df.count() == quarantine_df.count() > 0


def test_check_history_retains_every_run(spark, tmp_path, warehouse):
    tables_dir = write_tables(tmp_path, games=[game("g"), game("g", away_team="OAK")])
    for run_id in ("monday", "tuesday"):
        report_df = quality.quality_check_report(spark, tables_dir, warehouse, run_id)
        expected_rates = [
            ("game_unique", 0.0),
            ("gameday_plausible", 1.0),
            ("teams_differ", 0.5),
        ]
        assert collect_sorted(report_df, "check_name", "pass_rate") == expected_rates
    history_df = spark.read.parquet(f"{warehouse}/audit/check_history")
    assert collect_sorted(history_df.groupBy("run_id").count()) == [
        ("monday", 3),
        ("tuesday", 3),
    ]


def test_conflicting_scores_are_quarantined_with_failed_checks(
    spark, tmp_path, warehouse
):
    def play(game_id, play_id, home_score, touchdown=0):
        totals = {"total_home_score": home_score, "total_away_score": 0}
        return {
            "game_id": game_id,
            "play_id": play_id,
            "posteam": "OAK",
            "touchdown": touchdown,
            **totals,
        }

    plays = [
        play("fine", 1, 6, 1),
        play("unflagged", 1, 6),
        play("falls", 1, 6, 1),
        play("falls", 2, 0),
    ]
    games = [
        game("fine"),
        game("unflagged"),
        game("falls"),
        game("twice"),
        game("twice", home_score=7),
    ]
    tables_dir = write_tables(
        tmp_path, pbp=[*plays, play("twice", 1, 6, 1)], games=games
    )

    verdicts = collect_sorted(
        quality.score_reconciliation(spark, tables_dir, warehouse), "game_id", "verdict"
    )
    assert verdicts == [
        ("falls", "conflict"),
        ("fine", "ok"),
        ("twice", "no_result"),
        ("unflagged", "conflict"),
    ]
    quarantined_rows = collect_sorted(
        spark.read.parquet(f"{warehouse}/audit/quarantine_game_score"),
        "game_id",
        "checks_failed",
    )
    assert quarantined_rows == [
        ("falls", ["final_board", "board_fell"]),
        ("unflagged", ["event_points"]),
    ]


def test_repeated_upsert_quarantines_each_row_once(spark, tmp_path, warehouse):
    reload_rows = [
        week("a", carries=2),
        week("a", carries=3),
        week("b"),
        week("b"),
        week(None),
        week(None),
    ]
    tables_dir = write_tables(
        tmp_path, player_stats=[week("a", carries=1)], player_stats_reload=reload_rows
    )
    for table, snapshot_id in [
        ("player_stats", 1),
        ("player_stats_reload", 2),
        ("player_stats_reload", 2),
    ]:
        maintenance.upsert_player_weeks(
            spark, warehouse, f"{tables_dir}/{table}.parquet", snapshot_id
        )

    stored_df = spark.read.parquet(f"{warehouse}/core/player_week_stats")
    assert collect_sorted(stored_df, "player_id", "carries") == [("a", 1), ("b", None)]
    quarantine_df = spark.read.parquet(
        f"{warehouse}/audit/quarantine_player_week_merge"
    )
    expected_reasons = [
        (None, "missing_key"),
        (2, "conflicting_rows"),
        (3, "conflicting_rows"),
    ]
    assert collect_sorted(quarantine_df, "carries", "reason_code") == expected_reasons


def test_refresh_rewrites_only_changed_seasons(spark, tmp_path, warehouse):
    initial_rows = [
        week("a", 2022),
        week("a", 2023),
        week("a"),
        week("b", rushing_yards=5),
    ]
    reload_rows = [week("a", 2023), week("a"), week("b", rushing_yards=9)]
    tables_dir = write_tables(
        tmp_path, player_stats=initial_rows, player_stats_reload=reload_rows
    )
    maintenance.refresh_player_seasons(
        spark, warehouse, f"{tables_dir}/player_stats.parquet", 1
    )
    maintenance.refresh_player_seasons(
        spark, warehouse, f"{tables_dir}/player_stats_reload.parquet", 2
    )
    files_before = set(Path(warehouse).rglob("*.parquet"))

    rerun_df = maintenance.refresh_player_seasons(
        spark, warehouse, f"{tables_dir}/player_stats_reload.parquet", 3
    )
    lineage = collect_sorted(rerun_df, "player_id", "season", "source_snapshot_id")
    assert lineage == [("a", 2023, 1), ("a", 2024, 1), ("b", 2024, 2)]
    assert set(Path(warehouse).rglob("*.parquet")) == files_before


def test_history_can_be_read_as_of_any_snapshot(spark, tmp_path, warehouse):
    first_rows = [
        week("kept"),
        week("kept"),
        week("changed", carries=1),
        week("gone"),
        week("disputed"),
        week(None),
    ]
    second_rows = [
        week("kept"),
        week("changed"),
        week("disputed", carries=1),
        week("disputed", carries=2),
    ]
    for snapshot_id, rows in [
        (1, first_rows),
        (2, second_rows),
        (2, second_rows),
        (3, []),
    ]:
        snapshot_path = write_table(
            tmp_path / f"{snapshot_id}.parquet", "player_stats", rows
        )
        history_df = maintenance.version_player_weeks(
            spark, warehouse, snapshot_path, snapshot_id
        )

    assert collect_sorted(
        history_df, "player_id", "valid_from", "valid_to", "carries"
    ) == [
        ("changed", 1, 2, 1),
        ("changed", 2, 3, None),
        ("disputed", 1, 3, None),
        ("gone", 1, 2, None),
        ("kept", 1, 3, None),
    ]
    as_of_df = maintenance.player_week_history(spark, warehouse, as_of=2)
    assert collect_sorted(as_of_df, "player_id", "valid_from") == [
        ("changed", 2),
        ("disputed", 1),
        ("kept", 1),
    ]
    quarantine_df = spark.read.parquet(
        f"{warehouse}/audit/quarantine_player_week_version"
    )
    expected_reasons = [
        (1, "missing_key"),
        (2, "conflicting_rows"),
        (2, "conflicting_rows"),
    ]
    assert (
        collect_sorted(quarantine_df, "source_snapshot_id", "reason_code")
        == expected_reasons
    )
    with pytest.raises(ValueError, match="older"):
        maintenance.version_player_weeks(spark, warehouse, snapshot_path, 2)


def test_history_survives_reused_snapshot_id_and_interrupted_write(
    spark, tmp_path, warehouse, monkeypatch
):
    def apply_snapshot(carries, snapshot_id):
        rows = [week("a", carries=carries), week("a", 2023)]
        snapshot_path = write_table(
            tmp_path / f"{carries}.parquet", "player_stats", rows
        )
        return maintenance.version_player_weeks(
            spark, warehouse, snapshot_path, snapshot_id
        )

    columns = ["season", "carries", "valid_from", "valid_to"]
    apply_snapshot(1, 1)
    history_before = collect_sorted(apply_snapshot(2, 2), *columns)
    files_before = set(Path(warehouse, "core").rglob("*.parquet"))
    with pytest.raises(ValueError, match="other content"):
        apply_snapshot(3, 2)

    def fail_on_final_move(store, source, target, original_move=Store.move):
        return (
            original_move(store, source, target)
            if "valid_from=3" not in target
            else 1 / 0
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "move", fail_on_final_move)
        apply_snapshot(3, 3)
    assert (
        collect_sorted(maintenance.player_week_history(spark, warehouse), *columns)
        == history_before
    )

    expected_versions = [
        (2023, None, 1, None),
        (2024, 1, 1, 2),
        (2024, 2, 2, 3),
        (2024, 3, 3, None),
    ]
    assert collect_sorted(apply_snapshot(3, 3), *columns) == expected_versions
    (new_file,) = set(Path(warehouse, "core").rglob("*.parquet")) ^ files_before
    assert listed(spark.read.parquet(str(new_file)), "season", "carries") == [(2024, 3)]


def test_weekly_rows_are_joined_to_entity_game_and_roster_position(
    spark, tmp_path, warehouse
):
    matchup = {"recent_team": "ELM", "opponent_team": "OAK", "week": 3}
    weeks = [week(player_id, **matchup) for player_id in ("a", "a", "b", "c", "x")] + [
        week("a", **matchup | {"week": 4})
    ]
    roster_positions = [(1, "K"), (2, "WR"), (2, "TE"), (3, ""), (4, "QB")]
    tables_dir = write_tables(
        tmp_path,
        player_stats=weeks,
        players=[player("a"), player("b", "7"), player("c", "7")],
        games=[
            game(game_id, season_type="reg", week=week_num)
            for game_id, week_num in [("g", 3), ("g", 3), ("h", 4), ("i", 4)]
        ],
        rosters=[
            week("a", team="ELM", week=week_num, position=position)
            for week_num, position in roster_positions
        ],
    )
    facts_df = second_sources.player_game_facts(spark, tables_dir, warehouse)
    assert collect_sorted(
        facts_df, "player_id", "entity_id", "game_id", "roster_position", "verdict"
    ) == [
        ("a", "a", None, "QB", "unknown_game"),
        ("a", "a", "g", "TE", "mapped"),
        ("b", "b", "g", None, "conflict"),
        ("c", "b", "g", None, "conflict"),
        ("x", None, "g", None, "unknown_player"),
    ]
    stored_df = spark.read.parquet(f"{warehouse}/core/player_game")
    assert listed(stored_df, "entity_id", "source_snapshot") == [
        ("a", f"{tables_dir}/player_stats.parquet")
    ]
    assert spark.read.parquet(f"{warehouse}/audit/quarantine_player_game").count() == 4


def test_null_keys_in_weekly_rows_affect_only_joins_on_those_keys(
    spark, tmp_path, warehouse
):
    complete_row = week("b", recent_team="OAK", opponent_team="OAK")
    join_keys = [
        "player_id",
        "season",
        "recent_team",
        "week",
        "opponent_team",
        "season_type",
    ]
    null_key_rows = [
        complete_row | {key: None, "fantasy_points_ppr": float(i)}
        for i, key in enumerate(join_keys)
    ]
    roster_row = week("b", team="OAK", position="K")
    tables_dir = write_tables(
        tmp_path,
        player_stats=[complete_row, *null_key_rows] * 2,
        players=[
            player("a", "7"),
            player("b", "7"),
            player("b", "8"),
            player("b", "8"),
            player(None, "8"),
        ],
        games=[
            game(game_id, week=1, season_type="REG", away_team=team)
            for game_id, team in [("g", "OAK"), ("h", None)]
        ],
        rosters=[
            roster_row,
            *(
                roster_row | {key: None}
                for key in ("player_id", "season", "team", "week")
            ),
        ],
    )
    facts_df = second_sources.player_game_facts(spark, tables_dir, warehouse).orderBy(
        "fantasy_points_ppr"
    )
    assert listed(facts_df, "entity_id", "game_id", "roster_position", "verdict") == [
        ("a", "g", "K", "mapped"),
        (None, "g", None, "unknown_player"),
        *[("a", None, None, "unknown_game")] * 3,
        *[("a", None, "K", "unknown_game")] * 2,
    ]
    stored_lineage, quarantined_lineage = (
        listed(
            spark.read.parquet(f"{warehouse}/{table}"),
            "source",
            "source_snapshot",
            "retrieved_at",
        )
        for table in ("core/player_game", "audit/quarantine_player_game")
    )
    assert quarantined_lineage == stored_lineage * 6 and all(stored_lineage[0])


def test_category_tables_are_typed_and_omit_unrelated_columns(
    spark, tmp_path, warehouse
):
    tables_dir = write_tables(
        tmp_path, player_stats=[week("a", carries=3, rushing_tds=0, attempts=0)]
    )
    stats_df = maintenance.player_category_stats(spark, tables_dir, warehouse)
    expected_json = '{"carries":3,"rushing_yards":null,"rushing_tds":0}'
    assert listed(stats_df, "stat_category", "stats_json") == [
        ("rushing", expected_json)
    ]
    rushing_dtypes = dict(
        spark.read.parquet(f"{warehouse}/core/player_week_rushing").dtypes
    )
    assert rushing_dtypes["carries"] == "int" and "attempts" not in rushing_dtypes


def test_reports_run_on_warehouse_export(spark, tmp_path, warehouse):
    plays = [
        {"game_id": "g", "play_id": 1, "season": season} for season in (2015, 2023)
    ]
    tables_dir = write_tables(tmp_path / "delivered", pbp=plays)
    for season in (2015, 2023):
        maintenance.publish_season(
            spark, warehouse, f"{tables_dir}/pbp.parquet", season
        )
    assert maintenance.export_tables(
        spark, warehouse, f"{tmp_path}/export", season_min=2020
    ) == ["pbp", "ingest_runs"]
    assert listed(plays_per_season(spark, f"{tmp_path}/export")) == [(2023, 1)]


def test_result_reconciliation_excludes_malformed_files(spark, tmp_path, warehouse):
    events = [
        event(1),
        event(1),
        event(2, 9),
        event(3),
        event(3, 9),
        event(4, "six"),
        event(4, status="live"),
        None,
    ]
    # The malformed files are synthetic test data.
    files = {
        "scoreboard/year=2024/whole.json": json.dumps({"events": events}, indent=2),
        "scoreboard/year=2024/cut.json": json.dumps({"events": [event(5), event(6)]})[
            :-9
        ],
        "scoreboard/trailing.json": json.dumps({"events": [event(5)]}) + "}",
        "scoreboard/_cut.json": "{",
        "scoreboard/.empty.json": "",
    }
    tables_dir = write_tables(
        tmp_path / "tables", games=[game(f"g{day}", day) for day in range(1, 6)]
    )
    reconciled_df = second_sources.result_reconciliation(
        spark, tables_dir, write_files(tmp_path / "landing", files), warehouse
    )

    assert collect_sorted(
        reconciled_df, "game_id", "reports", "other_home_score", "verdict"
    ) == [
        ("g1", 1, 6, "confirmed"),
        ("g2", 1, 9, "conflict"),
        ("g3", 2, None, "conflict"),
        ("g4", 0, None, "unconfirmed"),
        ("g5", 0, None, "unconfirmed"),
    ]
    conflicts = collect_sorted(
        spark.read.parquet(f"{warehouse}/audit/quarantine_game_result"),
        "game_id",
        "reason_code",
    )
    assert conflicts == [("g2", "different_score"), ("g3", "contradictory_reports")]
    quarantined_rows = spark.read.parquet(
        f"{warehouse}/audit/quarantine_scoreboard_file"
    ).collect()
    file_names = sorted(Path(row.source_file).name for row in quarantined_rows)
    assert file_names == [".empty.json", "_cut.json", "cut.json", "trailing.json"]


def test_weather_window_is_inclusive_and_ties_use_earlier_reading(spark, tmp_path):
    readings = [
        "22:29:59,-9,99",
        "22:30:00,4,",
        "23:00:00,12,5",
        "23:00:00,11,5",
        "23:00:00,11,5",
        "23:30:00,,7",
    ]
    lines = [
        f"w,s,2024-09-01T{reading}"
        for reading in [*readings, "23:30:00,warm,1", "23:30:00,1"]
    ]
    lines += [
        f"w,s,2024-09-02T{reading}"
        for reading in ["00:00:00,10,5", "02:30:00,8,30", "02:30:01,-9,99"]
    ]
    files = {
        "weather/a.csv": "\n".join(
            ["station_id,stadium_id,observed_at,temp_c,wind_kmh", *lines]
        )
    }
    games = [
        game("late", gametime="23:30", stadium_id="s"),
        game("open", gametime="TBD", stadium_id="s"),
    ]
    tables_dir = write_tables(
        tmp_path / "tables", games=[*games, game("nowhere", gametime="23:30")]
    )

    assert collect_sorted(
        second_sources.kickoff_weather(
            spark, tables_dir, write_files(tmp_path / "landing", files)
        )
    ) == [
        ("late", datetime(2024, 9, 1, 23, 30), 6, 11.0, 4.0, 30),
        ("nowhere", datetime(2024, 9, 1, 23, 30), 0, None, None, None),
        ("open", None, 0, None, None, None),
    ]


def test_entity_resolution_handles_long_chains_and_skewed_ids(
    spark, tmp_path, warehouse
):
    chained_players = [player(f"c{i:03}", str(i), str(i + 1)) for i in range(200)]
    shared_id_players = [player(f"s{i:04}", "1", source="scouts") for i in range(3000)]
    tables_dir = write_tables(
        tmp_path,
        players=[
            *chained_players,
            *shared_id_players,
            player("x", ""),
            player("y", ""),
        ],
    )

    identities_df = second_sources.player_identities(spark, tables_dir, warehouse)
    expected_entities = [
        ("c000", 200, 200),
        ("s0000", 3000, 3000),
        ("x", 1, 1),
        ("y", 1, 1),
    ]
    assert (
        collect_sorted(identities_df.groupBy("entity_id", "player_ids").count())
        == expected_entities
    )
    id_map_df = spark.read.parquet(f"{warehouse}/core/entity_external_id")
    assert collect_sorted(id_map_df.groupBy("source", "entity_id").count()) == [
        ("scouts", "s0000", 1),
        ("wire", "c000", 201),
    ]


def test_injury_reports_are_mapped_to_entities_and_games(spark, tmp_path, warehouse):
    def report(external_id, game_day, status=" Out ", report_day=1, team="ELM"):
        matchup = {
            "team": team,
            "opponent": "OAK",
            "game_date": game_day and date(2024, 9, game_day),
        }
        player_key = {"source": "wire", "external_id": external_id}
        return {
            **player_key,
            **matchup,
            "status": status,
            "reported_at": report_day and datetime(2024, 9, report_day),
        }

    def preseason_event(week_num, day, **overrides):
        return game("", week=week_num, game_date=date(2024, 9, day)) | overrides

    chained_players = [player("c", "9"), player("b", "7", "9"), player("a", "7")]
    write_table(f"{warehouse}/core/players/part.parquet", "players", chained_players)
    write_table(
        f"{warehouse}/core/game/part.parquet",
        "games",
        [game("known", 2), game("y", 25), game("x", 25)],
    )

    swapped = {"home_team": "ELM", "away_team": "OAK", "home_score": 0, "away_score": 6}
    events = [
        preseason_event(1, 2, home_score=7),
        preseason_event(2, 8, home_score=None),
        preseason_event(2, 8, **swapped),
    ]
    events += [
        preseason_event(2, 8, home_team=""),
        preseason_event(3, 15),
        preseason_event(3, 15, home_score=9),
    ]
    # The injury reports are synthetic test data.
    reports = [
        report("7", 8, "doubtful", report_day=5),
        report("9", 8, report_day=5),
        report("7", 8, report_day=None),
        report("9", 25),
    ]
    reports += [
        report("07", 8),
        report("7", 9),
        report("7", None),
        report("7", 8, team="elm"),
    ]
    tables_dir = write_tables(
        tmp_path,
        preseason_events=[row | {"event_id": i} for i, row in enumerate(events)],
        injury_reports=[row | {"report_id": i} for i, row in enumerate(reports)],
    )
    input_paths = [
        f"{tables_dir}/{name}.parquet"
        for name in ("injury_reports", "preseason_events")
    ]
    injuries.ingest_injuries(
        spark, warehouse, *input_paths, "https://wire.example/reports"
    )

    assert collect_sorted(injuries.injury_feed_verdicts(spark, warehouse)) == [
        ("event", 0, "known", None, None, "conflict", False),
        ("event", 1, "PRE_1", None, None, "mapped", False),
        ("event", 2, "PRE_1", None, None, "mapped", False),
        ("event", 3, None, None, None, "unknown_game", False),
        ("event", 4, "PRE_4", None, None, "conflict", False),
        ("event", 5, "PRE_4", None, None, "conflict", False),
        ("report", 0, "PRE_1", "a", "doubtful", "mapped", False),
        ("report", 1, "PRE_1", "a", "out", "mapped", True),
        ("report", 2, "PRE_1", "a", "out", "mapped", False),
        ("report", 3, "x", "a", "out", "mapped", True),
        ("report", 4, "PRE_1", None, "out", "unknown_player", False),
        *[
            ("report", report_id, None, "a", "out", "unknown_game", False)
            for report_id in (5, 6, 7)
        ],
    ]
    page_games = collect_sorted(
        game_page(spark, warehouse)["game"], "game_id", "home_score"
    )
    assert page_games[:3] == [("PRE_1", 6), ("PRE_4", None), ("known", 6)]
    lineage_df = spark.read.parquet(f"{warehouse}/core/injury").select(
        "external_source", "source", "source_snapshot"
    )
    checksum = hashlib.sha256(Path(input_paths[0]).read_bytes()).hexdigest()
    assert listed(lineage_df.distinct()) == [("wire", "injury_feed", checksum)]

    files_before = set(Path(warehouse, "core").rglob("*"))
    Path(input_paths[0]).touch()
    injuries.ingest_injuries(spark, warehouse, *input_paths)
    assert set(Path(warehouse, "core").rglob("*")) == files_before
    assert listed(current_runs(spark, warehouse), "outcome") == [("partial",)] * 2


def test_reports_include_added_preseason_games_until_superseded_by_schedule(
    spark, warehouse
):
    write_table(
        f"{warehouse}/core/team_season/part.parquet",
        "teams",
        [{"team": "OAK", "season": 2024}],
    )
    write_table(
        f"{warehouse}/core/game/first.parquet",
        "games",
        [game("known", 1, season_type="PRE", week=1)],
    )
    added_games = [
        game(f"added {week}", 7 * week, season_type="PRE", week=week) for week in (2, 3)
    ]
    write_table(f"{warehouse}/core/preseason_game/part.parquet", "games", added_games)
    assert collect_sorted(game_results(spark, warehouse), "game_id") == [
        ("added 2",),
        ("added 3",),
        ("known",),
    ]

    swapped = game("listed", 14, season_type="pre", week=2) | {
        "home_team": "ELM",
        "away_team": "OAK",
    }
    write_table(
        f"{warehouse}/core/game/later.parquet",
        "games",
        [swapped, game("regular", 28, week=3)],
    )
    assert collect_sorted(game_results(spark, warehouse), "game_id") == [
        ("added 3",),
        ("known",),
        ("listed",),
        ("regular",),
    ]
    assert collect_sorted(week_summary(spark, warehouse), "week", "games") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
