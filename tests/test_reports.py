"""Report tests on small inputs with hand-computed results, focusing on ties, nulls and duplicates."""

import hashlib
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from chalkline.operators import changes
from chalkline.plans import ingest, maintenance, quality
from chalkline.reports import documents, games, operations, pages, players, plays, teams
from tests.tables import SMALL_SAMPLE, listed, collect_sorted, write_table, write_tables


def play(play_id, **values):
    return {
        "game_id": "g",
        "play_id": play_id,
        "season": 2024,
        "season_type": "REG",
        "week": 1,
        **values,
    }


def disputed(play_id, **values):
    """Return two conflicting rows for the same play, both of which should be excluded."""
    return [play(play_id, **values), play(play_id, **values, penalty=1)]


def board(play_id, home_score, away_score):
    return play(play_id, total_home_score=home_score, total_away_score=away_score)


def week(player_id, week_num=1, **values):
    return {
        "player_id": player_id,
        "season": 2024,
        "season_type": "REG",
        "week": week_num,
        **values,
    }


def game(game_id, **values):
    return {"game_id": game_id, "season": 2024, "week": 1, "status": "final", **values}


def run(run_id, second, outcome, **values):
    started_at = datetime(2024, 12, 31, 23, 59, int(second), round(second % 1 * 1e6))
    return {
        "run_id": run_id,
        "component": "load",
        "started_at": started_at,
        "outcome": outcome,
        **values,
    }


# Play-by-play reports. Play IDs above 10,000 split a game across multiple buckets.


def test_lead_changes(spark, tmp_path):
    rows = [
        board(1, 7, 0),
        board(2, 7, 7),
        board(3, 10, 7),
        board(4, None, 99),
        board(20_000, 10, 0),
    ]
    rows += [board(20_000, 0, 14), board(30_000, 14, 14), board(40_000, 17, 14)]
    assert collect_sorted(
        plays.lead_changes(spark, write_tables(tmp_path, pbp=rows))
    ) == [
        ("g", 1, 20_000, "away", 10, 14, 1),
        ("g", 2, 40_000, "home", 17, 14, 20_000),
    ]


def test_scoreboard_changes(spark, tmp_path):
    rows = [
        board(1, 3, 7),
        board(1, 2, 7),
        board(2, 50, None),
        board(3, 0, 7),
        board(20_000, 3, 7),
    ]
    assert collect_sorted(
        plays.scoreboard_changes(spark, write_tables(tmp_path, pbp=rows))
    ) == [
        ("g", 1, 1, "away", 7, 3, 7),
        ("g", 2, 1, "home", 3, 3, 7),
        ("g", 3, 20_000, "home", 3, 3, 7),
    ]


def test_scoring_sequence(spark, tmp_path):
    touchdown = play(1, touchdown=1, posteam="ELM", td_team="OAK")
    extra_point = {"extra_point_result": "good"}
    rows = [
        touchdown,
        touchdown,
        *disputed(2, safety=1),
        play(10_001, posteam="OAK", **extra_point),
    ]
    rows += [
        play(10_002, posteam="OAK", **extra_point),
        play(20_000, touchdown=1),
        play(20_001, **extra_point),
    ]
    tables = write_tables(
        tmp_path,
        pbp=rows,
        teams=[{"team": "OAK", "team_name": name} for name in ("Oaks", "Zoaks")],
    )
    assert collect_sorted(plays.scoring_sequence(spark, tables)) == [
        ("g", 1, 1, "OAK", "Oaks", "TD", "XP", 7, 7),
        ("g", 2, 10_002, "OAK", "Oaks", "XP", None, 1, 8),
        ("g", 3, 20_000, None, None, "TD", None, 6, 6),
        ("g", 4, 20_001, None, None, "XP", None, 1, 7),
    ]


def test_win_probability_curve(spark, tmp_path):
    win_probs = [
        (1, "OAK", 0.5),
        (1, "OAK", 0.5),
        (2, "oak", 0.9),
        (3, "OAK", 1.5),
        (4, "OAK", None),
    ]
    win_probs += [
        (5, "OAK", 0.0),
        (5, "OAK", 1.0),
        (10_000, "ELM", 0.75),
        (20_000, "OAK", 0.5),
    ]
    rows = [
        play(play_id, home_team="OAK", away_team="ELM", posteam=team, wp=wp, qtr=2)
        for play_id, team, wp in win_probs
    ]
    assert collect_sorted(
        plays.win_probability_curve(spark, write_tables(tmp_path, pbp=rows))
    ) == [
        ("g", 1, 2, None, 0.5, None, False),
        ("g", 10_000, 2, None, 0.25, -0.25, True),
        ("g", 20_000, 2, None, 0.5, 0.25, False),
    ]


def test_drive_summary(spark, tmp_path):
    first_play = play(
        2,
        drive=1,
        down=1,
        qtr=1,
        yardline_100=75,
        game_seconds_remaining=2710,
        yards_gained=5,
    )
    last_play = play(
        3,
        drive=1,
        down=2,
        qtr=2,
        posteam="OAK",
        game_seconds_remaining=2690,
        interception=1,
        touchdown=1,
    )
    rows = [
        play(1, drive=1, yards_gained=30),
        first_play,
        first_play,
        last_play,
        *disputed(4, drive=1, down=3, safety=1),
    ]
    rows += [
        play(5, drive=2, down=4, first_down=0),
        play(6, drive=3, down=4, play_type="PUNT"),
        play(7, down=1),
    ]
    assert collect_sorted(
        plays.drive_summary(spark, write_tables(tmp_path, pbp=rows))
    ) == [
        ("g", 1, None, 1, 75, 2, None, 2, 5, 20, "INT"),
        ("g", 2, None, None, None, None, None, 1, 0, None, "DOWNS"),
        ("g", 3, None, None, None, None, None, 1, 0, None, "UNKNOWN"),
    ]


def test_team_game_stats(spark, tmp_path):
    third_down = {"posteam": "OAK", "play_type": "pass", "down": 3}
    conversion = play(
        1, **third_down, drive=1, yardline_100=20, yards_gained=8, epa=0.5, first_down=1
    )
    turnover = play(
        2,
        **third_down,
        drive=1,
        yardline_100=12,
        epa=0.0,
        sack=1,
        interception=1,
        fumble_lost=1,
    )
    rows = [
        conversion,
        conversion,
        turnover,
        *disputed(3, **third_down),
        play(4, **third_down | {"posteam": ""}),
    ]
    rows.append(play(1, **third_down | {"down": 1}, game_id="h", yardline_100=5))
    assert collect_sorted(
        plays.team_game_stats(spark, write_tables(tmp_path, pbp=rows))
    ) == [
        ("OAK", 2024, None, 3, 8, 0.5, 1, 1, 0.5, 1),
        ("OAK", 2024, "g", 2, 8, 0.5, 1, 1, 0.5, 1),
        ("OAK", 2024, "h", 1, 0, None, 0, 0, None, 0),
    ]


def test_player_game_advanced(spark, tmp_path):
    self_pass = play(1, passer_player_id="a", receiver_player_id="a", epa=1.0, wpa=0.25)
    rows = [
        self_pass,
        self_pass,
        play(2, rusher_player_id="a", epa=-0.5),
        play(3, rusher_player_id="A"),
    ]
    tables = write_tables(tmp_path, pbp=[*rows, *disputed(4, rusher_player_id="b")])
    assert collect_sorted(plays.player_game_advanced(spark, tables)) == [
        ("g", "A", 1, 0.0, 0.0, 0.0, 0.0, 0.0, None),
        ("g", "a", 3, 1.0, -0.5, 1.0, 1.5, 0.5, 2 / 3),
    ]


def test_passer_game_log(spark, tmp_path):
    passer = {"passer_player_id": "a", "posteam": "OAK"}
    passing_td = play(
        1, **passer, complete_pass=1, touchdown=1, yards_gained=30, epa=3.0
    )
    defensive_td = play(2, **passer, complete_pass=1, touchdown=1, td_team="ELM")
    rows = [
        passing_td,
        passing_td,
        defensive_td,
        play(3, **passer, sack=1, yards_gained=-7, epa=-1.0),
    ]
    tables = write_tables(
        tmp_path,
        pbp=[*rows, play(4, **passer, interception=1), *disputed(5, **passer), play(6)],
    )
    assert listed(plays.passer_game_log(spark, tables)) == [
        ("a", "g", 2024, 1, 3, 2, 30, 1, 1, 1, 1.0)
    ]


def test_game_documents(spark, tmp_path):
    td_play = play(
        5, touchdown=1, wpa=0.25, play_desc="dives in", home_team="OAK", away_team="ELM"
    )
    rows = [
        td_play,
        td_play,
        play(2, wpa=-0.25, play_desc="fumbles"),
        play(9, wpa=0.25, safety=1),
        play(10, wpa=0.25),
    ]
    rows += [
        play(1, wpa=float("nan")),
        *disputed(3, wpa=0.9),
        play(1, game_id="h", week=None),
    ]
    tables = write_tables(
        tmp_path, pbp=rows, teams=[{"team": "OAK", "team_name": "Oaks"}]
    )
    expected_text = "Game g\nAway: ELM\nHome: Oaks\nSeason 2024, week 1\n"
    expected_text += "Scoring plays:\nTD: dives in\nKey plays:\nfumbles\ndives in"
    assert collect_sorted(documents.game_documents(spark, tables)) == [
        ("g", "Oaks", "ELM", [5, 9], [2, 5, 9], expected_text),
        ("h", None, None, [], [], "Game h\nScoring plays:\nKey plays:"),
    ]


# Players, teams and games


def test_roster_periods(spark, tmp_path):
    entries = [
        (2023, 1, "OAK", None),
        (2023, 9, "OAK", None),
        (2024, 1, "OAK", None),
        (2024, 2, "OAK", "ACT"),
    ]
    entries += [
        (2024, 2, "ELM", None),
        (2024, 2, "ELM", "RES"),
        (2024, 3, "OAK", None),
        (2024, 4, "", "CUT"),
    ]
    rows = [
        week("a", week_num, season=season, team=team, status=status)
        for season, week_num, team, status in entries
    ]
    assert collect_sorted(
        teams.roster_periods(spark, write_tables(tmp_path, rosters=rows + rows[:1]))
    ) == [
        ("a", 1, 2023, "OAK", None, 1, 9, 2, False),
        ("a", 2, 2024, "OAK", None, 1, 1, 1, False),
        ("a", 3, 2024, "ELM", "RES", 2, 2, 1, False),
        ("a", 4, 2024, "OAK", None, 3, 3, 1, True),
    ]


def test_season_leaders(spark, tmp_path):
    rows = [
        week("b", fantasy_points_ppr=0.1, player_name=name, rushing_yards=4)
        for name in ("Z", "Z", "Bo")
    ]
    rows += [
        week("a", season_type="reg", fantasy_points_ppr=0.3),
        week("c", season_type="POST", passing_yards=9),
    ]
    tables = write_tables(tmp_path, player_stats=[*rows, week(None, receiving_yards=9)])
    assert collect_sorted(players.season_leaders(spark, tables, limit=1)) == [
        (2024, "fantasy_points_ppr", 1, "a", None, 1, 0.3),
        (2024, "passing_yards", 1, "a", None, 1, 0.0),
        (2024, "receiving_yards", 1, "a", None, 1, 0.0),
        (2024, "rushing_yards", 1, "b", "Bo", 3, 12.0),
    ]


def test_weekly_logs(spark, tmp_path):
    newest_first = [
        (2024, 2, 3),
        (2024, 2, 3),
        (2024, 2, None),
        (2024, 1, 0),
        (2024, None, 0),
        (2023, 9, 0),
    ]
    newest_first.append((None, 20, 0))
    rows = [
        week(
            "a",
            week_num,
            season=season,
            team="a",
            points_for=stat_value,
            passing_yards=stat_value,
        )
        for season, week_num, stat_value in reversed(newest_first)
    ] + [week(None, team="")]
    tables = write_tables(tmp_path, team_week_stats=rows, player_stats=rows)

    expected = [("a", seq, *row) for seq, row in enumerate(newest_first, start=1)]
    cols = ["seq", "season", "week"]
    assert (
        collect_sorted(
            teams.team_weekly_log(spark, tables), "team_code", *cols, "points_for"
        )
        == expected
    )
    assert (
        collect_sorted(
            players.player_weekly_log(spark, tables),
            "player_id",
            *cols,
            "passing_yards",
        )
        == expected
    )


def test_season_calendar(spark, tmp_path):
    week_start = date(2024, 8, 1)
    week_end = date(2024, 8, 4)
    season_end = date(2025, 2, 28)
    rows = [
        game("g", season_type="REG", gameday=day)
        for day in (week_start, week_start, None, date(2024, 7, 31))
    ]
    rows += [
        game("h", season_type="reg", gameday=week_end),
        game("i", week=22, gameday=season_end),
        game("j", week=None),
    ]
    assert collect_sorted(
        games.season_calendar(spark, write_tables(tmp_path, games=rows))
    ) == [
        (2024, None, 22, season_end, season_end, 1, 0, week_start, season_end),
        (2024, "REG", 1, week_start, week_end, 5, 2, week_start, season_end),
    ]


def test_venue_directory(spark, tmp_path):
    def make_home_game(home_score, **values):
        return (
            game(
                "g",
                stadium_id="s",
                location="Home",
                home_score=home_score,
                away_score=7,
            )
            | values
        )

    win = make_home_game(9, season=2020, stadium="Old Park", roof="open")
    rows = [
        win,
        win,
        make_home_game(3, stadium="New Park"),
        make_home_game(7, week=2, stadium=" "),
        make_home_game(3, location="Neutral"),
    ]
    tables = write_tables(
        tmp_path, games=[*rows, game("h", stadium_id="t"), game("i", stadium_id="")]
    )
    assert collect_sorted(games.venue_directory(spark, tables)) == [
        ("s", "New Park", "open", None, 2020, 2024, 5, 2 / 3),
        ("t", None, None, None, 2024, 2024, 1, None),
    ]


@pytest.mark.parametrize(
    "roster_team, known", [("", [("OAK", ["a"])]), ("ELM", [("ELM", [])])]
)
def test_team_detail_falls_back_to_weekly_stats_only_without_rosters(
    spark, tmp_path, roster_team, known
):
    tables = write_tables(
        tmp_path,
        player_stats=[week("a", recent_team="OAK")],
        rosters=[{"team": roster_team}],
    )
    assert (
        listed(pages.team_detail(spark, tables), "team_code", "rushing_leaders")
        == known
    )


# Change detection and data quality checks


def test_row_fingerprint(spark, tmp_path):
    row = play(7, posteam="", play_desc=" a|b ", yards_gained=-3)
    hash_input = "2024§REG§1§§<NULL>§<NULL>§<NULL>§<NULL>§<NULL>§<NULL>§ a|b §-3§<NULL>§<NULL>§<NULL>"
    fingerprints = listed(
        changes.row_fingerprint(spark, write_tables(tmp_path, pbp=[row, row]))
    )
    assert fingerprints == [("g|7", hashlib.md5(hash_input.encode()).hexdigest())] * 2


def test_inserted_updated_and_deleted_player_weeks(spark, tmp_path):
    conflicting = [week("same", carries=1), week("same", carries=2)]
    original = [
        *conflicting,
        week("gone"),
        week("gone"),
        week(None, carries=1),
        week("fixed"),
        week("fixed", sacks=1),
    ]
    reloaded = [
        *conflicting,
        *conflicting,
        week("new"),
        week("new"),
        week(None, targets=1),
        week("fixed"),
    ]
    tables = write_tables(tmp_path, player_stats=original, player_stats_reload=reloaded)

    assert (
        listed(changes.inserted_player_weeks(spark, tables), "player_id")
        == [("new",)] * 2
    )
    assert (
        listed(changes.deleted_player_weeks(spark, tables), "player_id")
        == [("gone",)] * 2
    )
    assert collect_sorted(changes.updated_player_weeks(spark, tables)) == [
        (2024, "REG", 1, None, 1, 1, ["carries", "targets"]),
        (2024, "REG", 1, "fixed", 2, 1, ["sacks"]),
    ]


def test_identical_snapshots_produce_no_updates(spark, tmp_path):
    for name in ("player_stats", "player_stats_reload"):
        pq.write_table(
            pq.read_table(f"{SMALL_SAMPLE}/player_stats.parquet"),
            tmp_path / f"{name}.parquet",
        )
    assert changes.updated_player_weeks(spark, str(tmp_path)).isEmpty()


def test_duplicate_keys(spark, tmp_path):
    rows = [
        play(1, touchdown=1),
        play(1, touchdown=1),
        play(1, touchdown=1, safety=1),
        play(1, season=None),
    ]
    weeks = [week(None), week(None, carries=1), week("<NULL>"), week("a"), week("A")]
    tables = write_tables(
        tmp_path,
        games=[game("g"), game("g", week=2), game("G")],
        pbp=rows,
        player_stats=weeks,
    )
    assert collect_sorted(quality.duplicate_keys(spark, tables)) == [
        ("games", "g", 2),
        ("pbp", "2024|g|1", 3),
        ("player_stats", "2024|REG|1|<NULL>", 2),
        ("scoring_event", "2024|g|1|TD", 2),
    ]


def test_player_stat_crosscheck(spark, tmp_path):
    completion = play(
        1, complete_pass=1, passer_player_id="a", receiver_player_id="b", yards_gained=9
    )
    rows = [
        completion,
        completion,
        play(2, passer_player_id="a", yards_gained=-5),
        play(3, rusher_player_id="a"),
    ]
    rows += [
        *disputed(4, rusher_player_id="c"),
        play(5, rusher_player_id="c", week=None),
    ]
    weeks = [
        week("a", passing_yards=9),
        week("a", passing_yards=2),
        week("b", receiving_yards=8),
        week("d", carries=1),
    ]
    assert collect_sorted(
        quality.player_stat_crosscheck(
            spark, write_tables(tmp_path, pbp=rows, player_stats=weeks)
        )
    ) == [
        (2024, "REG", 1, "a", "rushing_yards", 0, None, "missing"),
        (2024, "REG", 1, "b", "receiving_yards", 9, 8, "differs"),
    ]


def test_team_week_crosscheck(spark, tmp_path):
    # The two mismatches in week 3 would cancel out if only totals were compared.
    game_scores = [
        (1, 10),
        (1, 10),
        (2, 10),
        (3, 10),
        (3, 20),
        (4, 10),
        (6, 10),
        (7, None),
    ]
    feed_scores = [
        (1, 10),
        (2, 10),
        (2, 10),
        (3, 11),
        (3, 19),
        (5, 10),
        (6, None),
        (None, 10),
    ]
    tables = write_tables(
        tmp_path,
        games=[
            game(
                f"g{score}",
                week=week_num,
                home_team="OAK",
                home_score=score,
                away_score=0,
            )
            for week_num, score in game_scores
        ],
        team_week_stats=[
            week(None, week_num, team="OAK", points_for=score, points_against=0)
            for week_num, score in feed_scores
        ],
    )
    assert collect_sorted(
        quality.team_week_crosscheck(spark, tables).drop("team_code", "season")
    ) == [
        (2, 1, 2, 0, 0, 1, "repeated"),
        (3, 2, 2, 2, 2, 0, "differs"),
        (4, 1, 0, 1, 0, 0, "not_in_feed"),
        (5, 0, 1, 0, 1, 0, "not_in_schedule"),
        (6, 1, 1, 1, 1, 0, "differs"),
    ]


def test_staging_and_publishing_overwrite_table_and_keep_duplicates(
    spark, tmp_path, warehouse
):
    batches = {
        "first": [week("old", season=2015)],
        "later": [week("a"), week("a"), week(None, season=None)],
    }
    for name, rows in batches.items():
        tables = write_tables(
            tmp_path / name,
            player_stats=rows,
            pbp_reload=[row | {"no_huddle": 1} for row in rows],
        )
        staged_df = maintenance.stage_parquet(spark, tables, warehouse)
        published_df = maintenance.publish_snapshot(
            spark, warehouse, f"{tables}/player_stats.parquet"
        )
    assert collect_sorted(staged_df, "season", "no_huddle") == [
        (None, 1),
        (2024, 1),
        (2024, 1),
    ]
    assert collect_sorted(published_df, "season", "player_id") == [
        (None, None),
        (2024, "a"),
        (2024, "a"),
    ]


# Operations


def test_run_reliability(spark, tmp_path):
    ended_at = datetime(2024, 12, 31, 23, 59, 50, 100_000)
    rows = [
        run("a", 1, "ok", ended_at=ended_at, retry_count=2),
        run("b", 2, "ok", retry_count=0),
    ]
    rows += [
        run("c", 3, "partial", ended_at=datetime(2025, 1, 1), retry_count=0),
        run("d", 4, None, retry_count=1),
    ]
    tables = write_tables(
        tmp_path, ingest_runs=[*rows, run("e", 5, "OK", source="", retry_count=0)]
    )
    assert collect_sorted(operations.run_reliability(spark, tables)) == [
        ("load", None, 4, 0.5, 0.25, 0.75, ended_at, 9),
        ("load", "", 1, 0.0, 0.0, 0.0, None, None),
    ]


def test_run_recovery_times(spark, tmp_path):
    earlier = [
        run("x", 0, "fail", started_at=datetime(2024, 1, 1)),
        run("y", 0, "ok", started_at=datetime(2024, 1, 2)),
    ]
    rows = [
        run("b", 1.5, "fail"),
        run("a", 1.5, "ok"),
        run("c", 2, "partial"),
        run("d", 3, "fail"),
        run("e", 4, None),
    ]
    rows += [
        run("f", 9.25, "ok"),
        run("g", 9.25, "fail"),
        run("h", 10, "ok", source="other"),
    ]
    start_times = {row["run_id"]: row["started_at"] for row in earlier + rows}
    assert collect_sorted(
        operations.run_recovery_times(
            spark, write_tables(tmp_path, ingest_runs=earlier + rows)
        )
    ) == [
        ("b", "load", None, start_times["b"], 2, start_times["f"], 7),
        ("g", "load", None, start_times["g"], 1, None, None),
        ("x", "load", None, start_times["x"], 1, start_times["y"], 86_400),
    ]


def test_shrink_warnings(spark, tmp_path):
    counts = {"a": (0, None), "b": (0, 0), "c": (3, 4), "d": (4, 4), "e": (1, None)}
    rows = [
        {
            "stat_id": name,
            "run_id": name,
            "row_count": current,
            "previous_row_count": previous,
            "delta_row_count": -9,
        }
        for name, (current, previous) in counts.items()
    ]
    tables = write_tables(
        tmp_path, ingest_table_stats=rows, ingest_runs=[run("c", 1, "ok")]
    )
    assert collect_sorted(
        operations.shrink_warnings(spark, tables),
        "stat_id",
        "warning",
        "lost_share",
        "outcome",
    ) == [
        ("a", "empty", None, None),
        ("b", "empty", None, None),
        ("c", "shrunk", 0.25, "ok"),
    ]


# Alternative layouts and schemas


def test_reports_read_a_warehouse_with_renamed_and_missing_columns(
    spark, tmp_path, warehouse
):
    rows = [play(1, drive=1, down=1, touchdown=1, play_desc="dives in")]
    source_paths = {
        "pbp": write_table(tmp_path / "plays", "pbp", rows, without=["safety", "wpa"]),
        "weeks": write_table(
            tmp_path / "weeks",
            "player_stats",
            [week("a", recent_team="OAK", rushing_yards=5)],
        ),
    }
    column_aliases = {
        "play_desc": "desc",
        "qtr": "quarter",
        "season_type": "game_type",
        "recent_team": "team",
    }
    for name, path in source_paths.items():
        spark.read.parquet(path).withColumnsRenamed(column_aliases).write.parquet(
            f"{tmp_path}/renamed_{name}"
        )
    ingest.ingest_plays(spark, warehouse, f"{tmp_path}/renamed_pbp", 2024, min_rows=1)
    ingest.ingest_player_weeks(
        spark, warehouse, f"{tmp_path}/renamed_weeks", min_rows=1
    )
    write_table(
        f"{warehouse}/core/team_season/part.parquet",
        "teams",
        [{"team": "OAK", "team_name": "Oaks"}],
    )

    assert listed(plays.drive_summary(spark, warehouse), "plays", "result") == [
        (1, "TD")
    ]
    assert "TD: dives in" in documents.game_documents(spark, warehouse).first().document
    assert listed(
        documents.player_season_documents(spark, warehouse), "team_names"
    ) == [(["Oaks"],)]
    assert max(listed(players.season_leaders(spark, warehouse), "value")) == (5.0,)
