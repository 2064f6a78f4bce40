"""Tests for pages and catalog reports on warehouses with renamed, missing or corrupt tables and columns."""

import json
from datetime import date, datetime

import pytest

from chalkline.__main__ import main
from chalkline.reports import catalog, operations, pages
from chalkline.reports.games import game_box_score, game_search, game_team_epa
from chalkline.reports.players import player_careers, player_leaderboard, player_search
from chalkline.reports.plays import derive_scoring_events
from chalkline.reports.teams import roster_preview, team_leaders, team_season_record
from chalkline.sources.datasets import GAMES, TABLE_STATS, conform_schema, has_fields
from tests.tables import SMALL_SAMPLE, listed, collect_sorted, write_files, write_tables

LEAGUE_TABLES = {
    "core/games": (
        "game_id string, season_year int, game_type string, week int, home_team_abbr string, away_team_abbr string,"
        " home_score int, away_score int, venue string",
        [
            ("g1", 2023, "POST", 19, "OAK", "ELM", 13, 13, "Acorn Park"),
            ("g2", 2024, "REG", 1, "ELM", "OAK", 3, 30, "The Grove"),
            ("g3", 2024, "REG", 2, "OAK", "ASH", None, None, "Acorn Park"),
        ],
    ),
    "core/team_season": (
        "abbr string, name string",
        [("OAK", "Northern Oaks"), ("ELM", "River Elms")],
    ),
    "core/player_week_stats": (
        "player_id string, display_name string, team string, position string, season int, week int,"
        " rushing_yards int, fantasy_points_ppr double, injury_status string",
        [
            ("p1", "Rue Tamm", "ELM", "RB", 2023, 19, 80, 8.1, "out"),
            ("p1", "Rue Tamm", "OAK", "RB", 2024, 1, 120, 18.2, "active"),
            ("p2", "Ivo Lund", "ELM", "QB", 2024, 1, None, 20.0, None),
        ],
    ),
    "core/player": (
        "player_id string, dob date, college_name string, college string",
        [("p1", date(1999, 4, 5), " ", "Hill")],
    ),
    "core/play_by_play": (
        "game_id string, season int, week int, play_index int, offense_team string, home_team string,"
        " away_team string, desc string, epa double",
        [
            ("g2", 2024, 1, 20, "OAK", "ELM", "OAK", "second", None),
            ("g2", 2024, 1, 10, "OAK", "ELM", "OAK", "first", 0.75),
            ("g2", 2024, 1, 30, "ELM", "ELM", "OAK", "third", -0.5),
        ],
    ),
}


def populate_warehouse(spark, warehouse, tables):
    for table, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{warehouse}/{table}")
    return str(warehouse)


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    return populate_warehouse(spark, tmp_path_factory.mktemp("league"), LEAGUE_TABLES)


def test_conform_schema_prefers_first_alias_even_when_null(spark):
    games_df = conform_schema(
        spark.createDataFrame([(None, 2024)], "season_year int, season int"), GAMES
    )
    assert listed(games_df, "season", "week") == [(None, None)]
    assert has_fields(games_df, "season") and not has_fields(games_df, "season", "week")


def test_team_page_without_rosters_or_team_weeks(spark, league):
    page = pages.team_page(spark, league, "oak")
    assert listed(page["directory"]) == [("OAK", "Northern Oaks", 3, 3, 1)]
    assert listed(page["totals"]) == [("OAK", 2, 3, 43, 16, 1, 0)]
    assert listed(page["seasons"]) == [
        ("OAK", 2024, 2, 1, 0, 30, 3),
        ("OAK", 2023, 1, 0, 0, 13, 13),
    ]
    recent_games = listed(
        page["recent_games"], "matchup", "score_display", "winner_team"
    )
    assert recent_games == [
        ("ASH @ OAK", "", None),
        ("OAK @ ELM", "30 - 3", "OAK"),
        ("ELM @ OAK", "13 - 13", None),
    ]
    assert listed(page["recent_games"], "away_team_name") == [
        ("ASH",),
        ("Northern Oaks",),
        ("River Elms",),
    ]
    assert listed(page["leaders"], "metric", "value") == [
        ("fantasy_points_ppr", 18.2),
        ("rushing_yards", 120.0),
    ]
    assert all(
        section.isEmpty()
        for section in pages.team_page(spark, league, "nobody").values()
    )


def test_player_page_combines_all_sources(spark, league):
    page = pages.player_page(spark, league, "p1")
    career = listed(
        page["career"],
        "team_code",
        "passing_yards_total",
        "rushing_yards_total",
        "fantasy_points_ppr_avg",
    )
    assert career == [("OAK", None, 200, 13.15)]
    expected_profile = [
        ("birth_date", "1999-04-05"),
        ("college", "Hill"),
        ("status", "active"),
    ]
    assert listed(page["profile"], "field", "value") == expected_profile
    assert listed(page["totals"], "label", "value")[0] == ("Rushing Yards", 200.0)
    assert listed(page["teams"], "team_name") == [("Northern Oaks",), ("River Elms",)]
    assert listed(page["weekly_log"], "season", "week") == [(2024, 1), (2023, 19)]
    assert all(
        section.isEmpty()
        for section in pages.player_page(spark, league, "nobody").values()
    )


def test_game_page(spark, league):
    page = pages.game_page(spark, league, "g2")
    assert listed(page["game"], "winner_team_name", "margin", "venue") == [
        ("Northern Oaks", 27, "The Grove")
    ]
    assert listed(page["first_plays"], "description") == [
        ("first",),
        ("second",),
        ("third",),
    ]
    assert listed(page["possession"], "team_code", "plays", "avg_epa") == [
        ("OAK", 2, 0.375),
        ("ELM", 1, -0.5),
    ]
    assert listed(page["box_score"], "player_id") == [("p2",), ("p1",)]
    assert listed(page["spotlight"], "side", "player_id") == [
        ("away", "p1"),
        ("home", "p2"),
    ]


def test_season_and_week_pages(spark, league):
    assert listed(pages.season_page(spark, league, 2024)["summary"]) == [
        (2024, 2, 2, ["REG"], [("REG", 2)])
    ]
    assert listed(pages.season_page(spark, league)["weeks"], "week") == [
        (1,),
        (2,),
        (19,),
    ]
    assert listed(pages.week_page(spark, league, 2024, 2)["summary"]) == [
        (2024, 2, 1, 2)
    ]


def test_explorers_summarize_filtered_results_and_list_all_facet_values(spark, league):
    page = pages.game_explorer(spark, league, team="oak", text=" acorn ", limit=1)
    assert listed(page["games"], "game_id") == [("g3",)]
    assert dict(listed(page["summary"], "measure", "value")) == {
        "rows": 1,
        "seasons": 1,
        "teams": 2,
        "scored": 0,
    }
    labels = [
        label
        for _, _, label in collect_sorted(page["filters"], "facet", "rank", "label")
    ]
    assert labels == [
        "2024",
        "2023",
        "POST",
        "REG",
        "ASH",
        "River Elms",
        "Northern Oaks",
        "1",
        "2",
        "19",
    ]

    assert listed(
        pages.team_explorer(spark, league, "RIVER")["teams"],
        "team_code",
        "players_visible",
    ) == [("ELM", 2)]
    players_df = pages.player_explorer(spark, league, team="elm", sort="rushing_yards")[
        "players"
    ]
    assert listed(players_df, "player_id", "rushing_yards_total") == [
        ("p1", 80),
        ("p2", 0),
    ]
    assert pages.player_explorer(spark, league, text="%")["players"].isEmpty()


def test_pages_fall_back_to_plays_and_rosters_without_schedule_or_stats(
    spark, warehouse
):
    rosters = ("player_id string, team string", [("p9", "OAK")])
    populate_warehouse(
        spark,
        warehouse,
        {"core/pbp": LEAGUE_TABLES["core/play_by_play"], "core/roster": rosters},
    )

    games_df = pages.week_page(spark, warehouse, 2024, 1)["games"]
    assert listed(games_df, "matchup", "home_team_name", "score_display", "margin") == [
        ("OAK @ ELM", "ELM", "", None)
    ]
    assert listed(pages.season_page(spark, warehouse)["weeks"]) == [(2024, None, 1, 1)]
    players_df = pages.player_explorer(spark, warehouse, position="QB", season=1990)[
        "players"
    ]
    assert listed(players_df, "player_id", "weekly_rows", "rushing_yards_total") == [
        ("p9", 0, None)
    ]


def test_pages_handle_empty_warehouse(spark, warehouse):
    summary = pages.dashboard_page(spark, warehouse)["summary"].first()
    assert (
        summary.table_count,
        summary.coverage_pct,
        len(summary.missing_datasets),
    ) == (0, 0.0, 6)
    assert catalog.table_inventory(spark, warehouse).isEmpty()
    assert listed(pages.operations_page(spark, warehouse)["datasets"]) == [(7, 0, 0)]
    for build_page in (
        pages.season_page,
        pages.team_page,
        pages.player_page,
        pages.game_page,
    ):
        assert all(
            section.isEmpty() for section in build_page(spark, warehouse).values()
        )
    for build_page in (pages.game_explorer, pages.team_explorer, pages.player_explorer):
        assert set(listed(build_page(spark, warehouse)["summary"], "value")) == {(0,)}


def test_catalog_reports_corrupt_and_empty_tables_as_present(spark, warehouse):
    populate_warehouse(spark, warehouse, {"core/rosters": ("player_id string", [])})
    # Simulate a corrupt Parquet file and temporary output left by a failed write.
    write_files(
        warehouse,
        {
            "core/game/part-0.parquet": "not parquet at all",
            "stg/pbp/_temporary/0/part": "",
        },
    )

    inventory = collect_sorted(
        catalog.table_inventory(spark, warehouse),
        "table_name",
        "column_name",
        "row_count",
    )
    assert inventory == [("game", None, None), ("rosters", "player_id", 0)]
    coverage_df = catalog.dataset_coverage(spark, warehouse)
    present_datasets = collect_sorted(
        coverage_df.filter(coverage_df.present), "label", "current_rows", "coverage_pct"
    )
    assert present_datasets == [("Games", None, 33.3), ("Rosters", 0, 33.3)]


def test_schema_diagnostics_reports_resolved_columns_and_missing_fields(spark, league):
    fields = {
        (row.dataset, row.field): row
        for row in catalog.schema_diagnostics(spark, league).collect()
    }
    assert fields["games", "season"][2:6] == ("core.games", 3, 9, "season_year")
    assert fields["rosters", "player_id"][2:6] == (None, None, 0, None)
    assert [name for name, row in fields.items() if row.is_missing] == [
        ("players", "player_name")
    ]


def test_latest_table_stats_supports_legacy_audit_schema(spark):
    rows = [(datetime(2024, 1, day), "load", "core", "game", day) for day in (1, 3, 2)]
    stats_df = spark.createDataFrame(
        rows,
        "started_at timestamp_ntz, component string, table_schema string, table_name string, rows bigint",
    )
    latest_df = operations.get_latest_table_stats(conform_schema(stats_df, TABLE_STATS))
    assert listed(latest_df, "fqn", "component", "row_count", "note") == [
        ("core.game", "load", 3, None)
    ]
    assert operations.get_latest_table_stats(
        conform_schema(stats_df.drop("table_name"), TABLE_STATS)
    ).isEmpty()


def test_latest_runs_handles_missing_table_and_columns(spark, tmp_path):
    assert operations.latest_runs(spark, str(tmp_path)).isEmpty()
    runs = [
        {"run_id": f"r{day}", "started_at": datetime(2024, 1, day), "component": "load"}
        for day in (1, 2)
    ]
    data_dir = write_tables(tmp_path, without=["outcome"], ingest_runs=runs)
    assert listed(
        operations.latest_runs(spark, data_dir, limit=1), "run_id", "outcome"
    ) == [("r2", None)]


def test_missing_column_is_null_in_totals_and_ignored_in_filters(spark, tmp_path):
    base_row = {"season": 2024, "week": 1, "recent_team": "OAK"}
    data_dir = write_tables(
        tmp_path,
        without=[
            "home_score",
            "season_type",
            "position",
            "fantasy_points_ppr",
            "epa",
            "full_name",
        ],
        games=[
            {
                "game_id": "g",
                "season": 2024,
                "week": 1,
                "home_team": "OAK",
                "away_score": 3,
            }
        ],
        player_stats=[
            base_row | {"player_id": "a", "player_name": "A"},
            base_row | {"player_id": "b", "passing_yards": 9},
        ],
        pbp=[{"game_id": "g", "play_id": 1}],
        rosters=[{"player_id": "a", "team": "OAK"}],
    )
    assert listed(
        team_season_record(spark, data_dir), "games", "wins", "points_against"
    ) == [(1, None, None)]
    totals = collect_sorted(
        player_careers(spark, data_dir),
        "passing_yards_total",
        "fantasy_points_ppr_total",
    )
    assert totals == [(0, None), (9, None)]
    assert listed(game_team_epa(spark, data_dir), "plays", "total_epa") == [(1, None)]
    assert ("fantasy_points_ppr",) not in listed(
        team_leaders(spark, data_dir), "metric"
    )
    assert collect_sorted(game_box_score(spark, data_dir), "rank", "player_id") == [
        (1, "b"),
        (2, "a"),
    ]
    assert listed(roster_preview(spark, data_dir), "player_name") == [("a",)]
    assert game_search(spark, data_dir, [{"season_type": "POST"}]).count() == 1
    assert listed(
        player_search(spark, data_dir, [{"position": "K", "limit": 1}]), "player_id"
    ) == [("a",)]
    assert listed(
        player_leaderboard(spark, data_dir, ["shoe_size"], limit=1),
        "player_id",
        "value",
    ) == [("a", None)]


def test_scoring_rules_skip_missing_columns_and_resolve_score_columns_as_pair(spark):
    schema = "game_id string, touchdown double, posteam string, desc string, total_home_score int, home_score int"
    plays_df = spark.createDataFrame(
        [("g", 1.0, "OAK", "runs it in", 6, 20), ("g", None, "OAK", "", 6, 20)], schema
    )
    columns = ["scoring_team", "points", "play_desc", "home_score", "week"]
    assert listed(derive_scoring_events(plays_df), *columns) == [
        ("OAK", 6, "runs it in", None, None)
    ]
    assert listed(
        derive_scoring_events(plays_df.withColumn("away_score", plays_df.home_score)),
        "home_score",
    ) == [(20,)]
    assert derive_scoring_events(plays_df.drop("touchdown")).isEmpty()


@pytest.mark.parametrize(
    "detail", [pages.team_detail, pages.player_detail, pages.game_detail]
)
def test_detail_filtered_by_id_matches_unfiltered_row(spark, detail):
    first_row = min(detail(spark, SMALL_SAMPLE).collect(), key=lambda row: row[0])
    assert detail(spark, SMALL_SAMPLE, first_row[0]).collect() == [first_row]
    assert detail(spark, SMALL_SAMPLE, "nobody").isEmpty()


def test_cli_prints_results_writes_output_and_exits_nonzero_on_failure(
    spark, league, tmp_path, warehouse, capsys
):
    main(["team_explorer", "--warehouse", league, "--text", "oak"])
    assert "Northern Oaks" in capsys.readouterr().out

    options = [
        "--sort-keys",
        "latest",
        "rushing_yards",
        "--limit",
        "3",
        "--output",
        f"{tmp_path}/board",
    ]
    main(["player_leaderboard", "--data-dir", SMALL_SAMPLE, *options])
    assert spark.read.parquet(f"{tmp_path}/board").count() == 6

    data_dir = write_tables(
        tmp_path / "tables", pbp=[{"game_id": "g", "play_id": 1, "season": 2024}] * 2
    )
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "backfill_plays",
                "--warehouse",
                warehouse,
                "--delivery",
                f"{data_dir}/pbp.parquet",
            ]
        )
    assert json.loads(capsys.readouterr().out) == {"2024": "fail"}
