"""Warehouse report pages: dashboard, operations, seasons, teams, players, games and the explorers.

A page is a dictionary of lazy DataFrames, one per section, so a long section such as a weekly log is
never collected into a single row. Pages work with whichever tables the warehouse has. The team, player
and game pages cover all entities unless filtered to one, and the ``_detail`` jobs read a directory of
tables and aggregate the short sections into one row per entity.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    flatten,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
)

from chalkline.functions.expressions import (
    METRICS,
    NOT_BLANK,
    YARD_METRICS,
    metric_totals,
)
from chalkline.operators.ordered import with_preceding_aggregates
from chalkline.plans.audit import current_runs, source_files
from chalkline.reports import catalog, operations
from chalkline.reports.games import (
    top_player_stats_by_game,
    count_played_games,
    count_scheduled_games,
    enrich_games,
    epa_by_possession,
    first_plays,
    latest_games_by_team,
    game_sort_order,
    deduplicate_games,
    rebuild_schedule,
    search_games,
    top_players_by_side,
    summarize_seasons,
    summarize_weeks,
)
from chalkline.reports.players import (
    build_player_profiles,
    unpivot_career_totals,
    latest_row_agg,
    search_players,
    summarize_careers,
    build_team_history,
    aggregate_season_totals,
    with_profile_fields,
)
from chalkline.reports.teams import (
    aggregate_all_time_totals,
    build_team_directory,
    count_positions,
    get_roster_preview,
    get_known_teams,
    matches_team_search,
    build_team_name_lookup,
    rank_team_leaders,
    aggregate_season_records,
    get_team_members,
)
from chalkline.sources.datasets import (
    GAMES,
    PLAYERS,
    PLAYER_WEEKS,
    PLAYS,
    PROFILE_FIELDS,
    ROSTERS,
    TABLE_STATS,
    TEAMS,
    TEAM_WEEKS,
    conform_schema,
    find_dataset,
    has_fields,
    list_tables,
    resolve_dataset_path,
    read_dataset,
    read_games,
    with_supplemental_games,
)
from chalkline.sources.tables import read_table


def _collect_by_rank(value_col: str, condition: Column | None = None) -> Column:
    """Collect ``value_col`` into an array ordered by ``rank``. Wrapping each value in a struct preserves nulls."""
    entry = struct("rank", value_col)
    return sort_array(
        collect_list(entry if condition is None else when(condition, entry))
    )[value_col]


def _load_schedule(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the warehouse's conformed games, rebuilding them from plays if no schedule has been loaded."""
    stored_games = with_supplemental_games(
        find_dataset(spark, warehouse, GAMES), warehouse
    )
    if stored_games.columns:
        return conform_schema(stored_games, GAMES)
    return rebuild_schedule(
        conform_schema(find_dataset(spark, warehouse, PLAYS), PLAYS)
    )


def _build_season_overview(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build the season overview, newest season first. Fall back to plays if the schedule lacks season or week."""
    games = conform_schema(
        with_supplemental_games(find_dataset(spark, warehouse, GAMES), warehouse), GAMES
    )
    if has_fields(games, "season", "week"):
        overview = count_scheduled_games(games)
    else:
        overview = count_played_games(
            conform_schema(find_dataset(spark, warehouse, PLAYS), PLAYS)
        )
    return overview.orderBy(
        desc("season"), asc_nulls_last("season_type"), asc_nulls_last("week")
    )


# Dashboard, operations and calendar


def dashboard_page(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """Build the warehouse dashboard from the available tables. Its ``summary`` is a single row.

    The latest success is deliberately limited to the ten most recent runs, so the page shows when none
    of them succeeded.
    """
    table_names = list_tables(spark, warehouse)
    tables = catalog.measure_tables(
        spark, catalog.open_tables(spark, warehouse, table_names)
    ).drop("columns")
    runs = operations.get_latest_runs(current_runs(spark, warehouse), limit=10)
    freshness = operations.get_latest_table_stats(
        conform_schema(find_dataset(spark, warehouse, TABLE_STATS), TABLE_STATS)
    )
    seasons = _build_season_overview(spark, warehouse)

    expected = catalog.EXPECTED_DATASETS
    missing = [
        dataset.label
        for dataset in expected
        if not set(dataset.tables) & set(table_names)
    ]
    latest_success = F.min(
        when(col("outcome") == "ok", struct("rank", "run_id", "started_at"))
    )
    # Union the sections, each with its own columns, so a single aggregation summarizes them all.
    summary = (
        tables.select(col("fqn").alias("table"), "row_count")
        .unionByName(runs, allowMissingColumns=True)
        .unionByName(
            freshness.select(col("fqn").alias("audited_table")),
            allowMissingColumns=True,
        )
        .unionByName(
            seasons.select(col("games").alias("games_of_week")),
            allowMissingColumns=True,
        )
        .agg(
            count("table").alias("table_count"),
            coalesce(F.sum("row_count"), lit(0)).alias("total_rows"),
            lit(round(100 * (1 - len(missing) / len(expected)), 1)).alias(
                "coverage_pct"
            ),
            lit(missing).cast("array<string>").alias("missing_datasets"),
            _collect_by_rank("run_id", col("rank").isNotNull()).alias("recent_run_ids"),
            latest_success["run_id"].alias("latest_success_run_id"),
            latest_success["started_at"].alias("latest_success_at"),
            count("audited_table").alias("audited_tables"),
            count("games_of_week").alias("season_weeks"),
        )
    )
    return {
        "summary": summary,
        "tables": tables.orderBy("fqn"),
        "coverage": catalog.dataset_provenance(spark, warehouse).orderBy("label"),
        "runs": runs,
        "seasons": seasons,
        "freshness": freshness.orderBy("fqn"),
    }


def operations_page(
    spark: SparkSession, warehouse: str, limit: int = 25
) -> dict[str, DataFrame]:
    """Build the operations page: the latest runs with their lineage, coverage, freshness and warnings."""
    runs = current_runs(spark, warehouse)
    table_stats = conform_schema(
        find_dataset(spark, warehouse, TABLE_STATS), TABLE_STATS
    )

    latest_runs = operations.get_latest_runs(runs, limit)
    lineage = operations.build_run_lineage(
        latest_runs, source_files(spark, warehouse), table_stats
    )
    diagnostics = catalog.schema_diagnostics(spark, warehouse)
    return {
        "runs": latest_runs,
        "lineage": lineage.orderBy(desc("started_at")),
        "coverage": catalog.dataset_coverage(spark, warehouse),
        "freshness": operations.get_latest_table_stats(table_stats).orderBy("fqn"),
        "warnings": operations.find_row_count_drops(table_stats, runs).orderBy(
            desc("captured_at")
        ),
        "fields": diagnostics.orderBy("dataset", "field"),
        "datasets": diagnostics.agg(
            count_distinct("dataset").alias("datasets"),
            count_distinct("resolved_fqn").alias("resolved"),
            count_distinct(when(col("is_missing"), col("dataset"))).alias(
                "with_missing_fields"
            ),
        ),
    }


def season_page(
    spark: SparkSession, warehouse: str, season: int | None = None
) -> dict[str, DataFrame]:
    """Return the ``summary`` and ``weeks`` sections for one season, or for all seasons by default."""
    weeks = _build_season_overview(spark, warehouse)
    if season is not None:
        weeks = weeks.filter(col("season") == season)
    return {"summary": summarize_seasons(weeks).orderBy(desc("season")), "weeks": weeks}


def week_page(
    spark: SparkSession, warehouse: str, season: int, week: int
) -> dict[str, DataFrame]:
    """Return the ``summary`` and all ``games`` for one week."""
    teams = conform_schema(find_dataset(spark, warehouse, TEAMS), TEAMS)
    games = search_games(
        _load_schedule(spark, warehouse), teams, season=season, week=week, limit=None
    )
    return {"summary": summarize_weeks(games), "games": games}


# Team, player and game pages


def build_team_sections(
    teams: DataFrame,
    games: DataFrame,
    rosters: DataFrame,
    player_weeks: DataFrame,
    team_weeks: DataFrame,
    members: DataFrame,
    team: str | None = None,
) -> dict[str, DataFrame]:
    """Build the page sections for all teams, or for ``team`` (case-insensitive). An unknown team yields no rows.

    ``members`` maps players to teams.
    """
    if team is not None:
        # Filter early: once games are exploded into one row per side, the predicate cannot be pushed down.
        games = games.filter(
            (col("home_team") == team.upper()) | (col("away_team") == team.upper())
        )
    known_teams = get_known_teams(teams, games, members)
    roster = get_roster_preview(rosters)
    weekly_log = team_weeks.select(
        "team_code", "season", "week", "points_for", "points_against"
    )
    sections = {
        "team": known_teams,
        "directory": build_team_directory(teams, games, members),
        "totals": aggregate_all_time_totals(known_teams, games, team_weeks),
        "seasons": aggregate_season_records(games),
        "recent_games": enrich_games(
            latest_games_by_team(games), teams, keep=["team_code", "rank"]
        ),
        "weekly_log": weekly_log.join(
            known_teams.hint("rebalance"), "team_code", "left_semi"
        ),
        "roster": roster,
        "positions": count_positions(roster),
        "leaders": rank_team_leaders(player_weeks).join(
            known_teams.select("team_code"), "team_code"
        ),
    }
    if team is None:
        return sections
    return {
        name: df.filter(col("team_code") == team.upper())
        for name, df in sections.items()
    }


def team_page(
    spark: SparkSession, warehouse: str, team: str | None = None
) -> dict[str, DataFrame]:
    """Build the team page: directory entry, totals, season records, recent games, weekly log, roster and leaders."""
    teams = conform_schema(find_dataset(spark, warehouse, TEAMS), TEAMS)
    rosters = conform_schema(find_dataset(spark, warehouse, ROSTERS), ROSTERS)
    player_weeks = conform_schema(
        find_dataset(spark, warehouse, PLAYER_WEEKS), PLAYER_WEEKS
    )
    team_weeks = conform_schema(find_dataset(spark, warehouse, TEAM_WEEKS), TEAM_WEEKS)

    members = get_team_members(rosters, player_weeks)
    sections = build_team_sections(
        teams,
        _load_schedule(spark, warehouse),
        rosters,
        player_weeks,
        team_weeks,
        members,
        team,
    )
    sort_keys = {
        "seasons": [desc("season")],
        "recent_games": ["rank"],
        "weekly_log": [desc("season"), desc("week")],
        "roster": ["rank"],
        "positions": ["position"],
        "leaders": ["metric", "rank"],
    }
    return {
        name: df.orderBy("team_code", *sort_keys.get(name, []))
        for name, df in sections.items()
    }


def team_detail(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """Return one row per team: name, all-time record, recent games, roster preview and yardage leaders."""
    teams = read_dataset(spark, data_dir, TEAMS)
    games = read_games(spark, data_dir)
    rosters = read_dataset(spark, data_dir, ROSTERS)
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    if team is not None:
        games = games.filter(
            (col("home_team") == team.upper()) | (col("away_team") == team.upper())
        )

    # Union the sections, each with its own columns, so a single aggregation combines them all. Weekly
    # statistics mark a team as known only when the rosters identify no teams.
    is_known = lit(True)
    is_known_from_stats = lit(get_team_members(rosters, player_weeks) is player_weeks)
    count_cols = ["games", "wins", "losses"]
    list_tags = {
        "recent_game_ids": "recent",
        "roster_ids": "roster",
        **{metric.replace("_yards", "_leaders"): metric for metric in YARD_METRICS},
    }
    entry_cols = ["team_code", "is_known", "list", "rank", "id"]
    sections = [
        teams.select("team_code", is_known.alias("is_known"), "team_name"),
        aggregate_season_records(games).select(
            "team_code", is_known.alias("is_known"), *count_cols
        ),
        latest_games_by_team(games)
        .select("team_code", is_known, lit("recent"), "rank", "game_id")
        .toDF(*entry_cols),
        get_roster_preview(rosters)
        .select("team_code", is_known, lit("roster"), "rank", "player_id")
        .toDF(*entry_cols),
        rank_team_leaders(player_weeks, metrics=YARD_METRICS)
        .select("team_code", is_known_from_stats, "metric", "rank", "player_id")
        .toDF(*entry_cols),
    ]
    return (
        reduce(
            lambda acc, section: acc.unionByName(section, allowMissingColumns=True),
            sections,
        )
        .filter(col("team_code") != "")
        .filter(lit(True) if team is None else col("team_code") == team.upper())
        .groupBy("team_code")
        .agg(
            bool_or("is_known").alias("is_known"),
            coalesce(F.min("team_name"), "team_code").alias("team_name"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols),
            *(
                _collect_by_rank("id", col("list") == tag).alias(name)
                for name, tag in list_tags.items()
            ),
        )
        .filter(col("is_known"))
        .drop("is_known")
    )


def build_player_sections(
    player_weeks: DataFrame,
    players: DataFrame,
    rosters: DataFrame,
    teams: DataFrame,
    player_id: str | None = None,
) -> dict[str, DataFrame]:
    """Build the page sections for all players with weekly statistics, or for ``player_id``.

    ``players`` has its raw stored schema; the other tables are conformed.
    """
    weeks = player_weeks.filter(col("player_id").isNotNull())
    if player_id is not None:
        weeks = weeks.filter(col("player_id") == player_id)
    careers = summarize_careers(weeks)
    return {
        "career": careers,
        "profile": build_player_profiles(weeks, players, rosters),
        "totals": unpivot_career_totals(careers),
        "teams": build_team_history(weeks, teams),
        "seasons": aggregate_season_totals(weeks),
        "weekly_log": weeks.select(
            "player_id", "season", "week", "team_code", "position", *METRICS
        ),
    }


def player_page(
    spark: SparkSession, warehouse: str, player_id: str | None = None
) -> dict[str, DataFrame]:
    """Build the player page: career, profile, totals, teams, seasons and weekly log."""
    player_weeks = conform_schema(
        find_dataset(spark, warehouse, PLAYER_WEEKS), PLAYER_WEEKS
    )
    players = find_dataset(spark, warehouse, PLAYERS)
    rosters = conform_schema(find_dataset(spark, warehouse, ROSTERS), ROSTERS)
    teams = conform_schema(find_dataset(spark, warehouse, TEAMS), TEAMS)

    sections = build_player_sections(player_weeks, players, rosters, teams, player_id)
    sort_keys = {
        "profile": ["field"],
        "totals": ["rank"],
        "teams": [desc("last_season"), asc_nulls_last("team_code")],
        "seasons": [desc("season")],
        "weekly_log": [desc("season"), desc("week")],
    }
    return {
        name: df.orderBy("player_id", *sort_keys.get(name, []))
        for name, df in sections.items()
    }


def player_detail(
    spark: SparkSession, data_dir: str, player_id: str | None = None
) -> DataFrame:
    """Return one row per player: latest team, birth date, team history and season totals."""
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    players = read_table(spark, resolve_dataset_path(spark, data_dir, PLAYERS))
    rosters = read_dataset(spark, data_dir, ROSTERS)

    # Aggregate by season in one pass, then derive the rest from the array of seasons sorted newest first.
    seasons = (
        player_weeks.filter(
            col("player_id").isNotNull()
            if player_id is None
            else col("player_id") == player_id
        )
        .groupBy("player_id", "season")
        .agg(
            latest_row_agg().alias("latest"),
            F.min("player_name").alias("any_name"),
            sort_array(collect_set("team_code")).alias("teams"),
            count("*").alias("games"),
            *metric_totals(player_weeks),
        )
    )
    season_struct = struct(
        struct("season", "games", *YARD_METRICS).alias("totals"), "latest", "teams"
    )
    latest = col("history")[0]["latest"]
    careers = seasons.groupBy("player_id").agg(
        sort_array(collect_list(season_struct), asc=False).alias("history"),
        F.min("any_name").alias("any_name"),
        F.sum("games").alias("weekly_rows"),
    )
    birth_date_fields = [
        field for field in PROFILE_FIELDS if field.name == "birth_date"
    ]
    return with_profile_fields(
        careers, player_weeks, players, rosters, birth_date_fields
    ).select(
        "player_id",
        coalesce(latest["player_name"], "any_name").alias("player_name"),
        latest["team_code"].alias("team_code"),
        latest["position"].alias("position"),
        "weekly_rows",
        col("birth_date").try_cast("date").alias("birth_date"),
        array_distinct(flatten("history.teams")).alias("team_history"),
        col("history.totals").alias("seasons"),
    )


def build_game_sections(
    games: DataFrame,
    plays: DataFrame,
    player_weeks: DataFrame,
    teams: DataFrame,
    game_id: str | None = None,
) -> dict[str, DataFrame]:
    """Build the page sections for all games, or for ``game_id``. Plays are included even for an unscheduled game."""
    if game_id is not None:
        games = games.filter(col("game_id") == game_id)
        plays = plays.filter(col("game_id") == game_id)
        # Look up the game's season and week so the filter can be pushed down to the weekly statistics scan.
        season, week = deduplicate_games(games).select("season", "week").first() or (
            None,
            None,
        )
        player_weeks = player_weeks.filter(
            (col("season") == season) & (col("week") == week)
        )
    box_scores = top_player_stats_by_game(games, player_weeks)
    return {
        "game": enrich_games(deduplicate_games(games), teams),
        "first_plays": first_plays(plays),
        "possession": epa_by_possession(plays, teams),
        "box_score": box_scores,
        "spotlight": top_players_by_side(box_scores, teams),
    }


def game_page(
    spark: SparkSession, warehouse: str, game_id: str | None = None
) -> dict[str, DataFrame]:
    """Build the game page: result, opening plays, expected points added (EPA) per side, box score and spotlight."""
    plays = conform_schema(find_dataset(spark, warehouse, PLAYS), PLAYS)
    player_weeks = conform_schema(
        find_dataset(spark, warehouse, PLAYER_WEEKS), PLAYER_WEEKS
    )
    teams = conform_schema(find_dataset(spark, warehouse, TEAMS), TEAMS)

    sections = build_game_sections(
        _load_schedule(spark, warehouse), plays, player_weeks, teams, game_id
    )
    sort_keys = {
        "first_plays": ["rank"],
        "possession": [desc("plays"), asc_nulls_last("team_code")],
        "box_score": ["rank"],
        "spotlight": ["side", "rank"],
    }
    return {
        name: df.orderBy("game_id", *sort_keys.get(name, []))
        for name, df in sections.items()
    }


def game_detail(
    spark: SparkSession, data_dir: str, game_id: str | None = None
) -> DataFrame:
    """Return one row per game: margin, play count, EPA per side, opening plays and top players."""
    games = read_games(spark, data_dir)
    plays = read_dataset(spark, data_dir, PLAYS)
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    teams = read_dataset(spark, data_dir, TEAMS)
    # Only play IDs are reported, so replace the tiebreaker columns with constants to prune them from the scan.
    plays = plays.withColumns(
        dict.fromkeys(
            ["quarter", "down", "ydstogo", "yardline_100", "description"], lit(0)
        )
    )
    sections = build_game_sections(games, plays, player_weeks, teams, game_id)

    epa_aggs = [
        F.max(when(col("team_code") == col(f"{side}_team"), col("total_epa"))).alias(
            f"{side}_epa"
        )
        for side in ("home", "away")
    ]
    opening_plays = (
        sections["first_plays"]
        .groupBy("game_id")
        .agg(_collect_by_rank("play_id").alias("first_play_ids"))
    )
    top_players = (
        sections["box_score"]
        .groupBy("game_id")
        .agg(_collect_by_rank("player_id").alias("top_player_ids"))
    )
    return (
        sections["game"]
        .join(sections["possession"], "game_id", "left")
        .groupBy("game_id", "home_team", "away_team", "margin")
        .agg(coalesce(F.sum("plays"), lit(0)).alias("plays"), *epa_aggs)
        .join(opening_plays, "game_id", "left")
        .join(top_players, "game_id", "left")
        .withColumns(
            {
                name: coalesce(name, array())
                for name in ("first_play_ids", "top_player_ids")
            }
        )
    )


# Explorers


def summarize_listing(explorer: str, listing: DataFrame) -> DataFrame:
    """Summarize a ``games``, ``teams`` or ``players`` explorer listing as ``measure, value`` rows."""

    def count_distinct_non_blank(name: str) -> Column:
        return count_distinct(
            when(col(name).cast("string").rlike(NOT_BLANK), col(name))
        )

    if explorer == "games":
        listing = listing.select(
            "*", posexplode(array("home_team", "away_team")).alias("side", "team_code")
        )
        is_home_row = col("side") == 0
        measures = {
            "rows": count_if(is_home_row),
            "seasons": count_distinct_non_blank("season"),
            "teams": count_distinct_non_blank("team_code"),
            "scored": count_if(
                is_home_row & coalesce("home_score", "away_score").isNotNull()
            ),
        }
    elif explorer == "teams":
        sums = {
            name: coalesce(F.sum(f"{name}_visible"), lit(0))
            for name in ("games", "weeks", "players")
        }
        measures = {"rows": count("*"), **sums}
    else:
        measures = {
            "rows": count("*"),
            "teams": count_distinct_non_blank("team_code"),
            "positions": count_distinct_non_blank("position"),
            "seasons": count_distinct_non_blank("latest_season"),
        }
    summary = listing.agg(
        lit(explorer).alias("explorer"),
        *(expr.alias(name) for name, expr in measures.items()),
    )
    return summary.unpivot("explorer", list(measures), "measure", "value")


def explorer_summaries(
    spark: SparkSession, data_dir: str, limit: int = 200
) -> DataFrame:
    """Return the summary measures for the default, unfiltered view of the three explorers.

    The measures cover the displayed rows: all teams, but only the first ``limit`` games and players.
    """
    games = read_games(spark, data_dir)
    teams = read_dataset(spark, data_dir, TEAMS)
    rosters = read_dataset(spark, data_dir, ROSTERS)
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)

    listings = {
        "games": games.orderBy(*game_sort_order("home_score", "away_score")).limit(
            limit
        ),
        "teams": build_team_directory(teams, games, rosters),
        "players": search_players(player_weeks, rosters, limit=limit),
    }
    return reduce(
        DataFrame.unionByName,
        [summarize_listing(name, df) for name, df in listings.items()],
    )


def _extract_facet_values(explorer: str, rows: DataFrame, **facets: str) -> DataFrame:
    """Unpivot ``rows`` into ``explorer, facet, value`` rows. Each keyword maps a facet name to its source column."""
    string_cols = [
        col(column).cast("string").alias(facet) for facet, column in facets.items()
    ]
    labelled = rows.select(lit(explorer).alias("explorer"), *string_cols)
    return labelled.unpivot("explorer", list(facets), "facet", "value")


def rank_facets(facet_values: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the distinct values of each facet with their ``rank`` and ``label``. Teams are labelled by name.

    Seasons sort descending, weeks ascending, and other facets alphabetically.
    """
    distinct_values = facet_values.filter(col("value").isNotNull()).distinct()

    facet = col("facet")
    numeric_value = col("value").try_cast("bigint")
    time_sort_key = when(facet == "season", -numeric_value).when(
        facet == "week", numeric_value
    )
    # The number of teams grows with the league, so even a single facet can be too large for one task.
    ranked = with_preceding_aggregates(
        distinct_values,
        ["explorer", "facet"],
        [time_sort_key, "value"],
        stretch=struct(time_sort_key, substring("value", 1, 2)),
        total={"earlier": lit(1)},
    )
    team_names = build_team_name_lookup(teams)
    return ranked.join(
        team_names, (facet == "team") & (col("value") == col("team_code")), "left"
    ).select(
        "explorer",
        "facet",
        "value",
        (col("earlier") + 1).cast("int").alias("rank"),
        coalesce("team_name", "value").alias("label"),
    )


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options for the game and player explorers."""
    games = read_games(spark, data_dir)
    teams = read_dataset(spark, data_dir, TEAMS)
    rosters = read_dataset(spark, data_dir, ROSTERS)
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)

    facet_values = (
        _extract_facet_values(
            "games", games, season="season", week="week", season_type="season_type"
        )
        .unionByName(
            _extract_facet_values(
                "games", get_known_teams(teams, games, rosters), team="team_code"
            )
        )
        .unionByName(
            _extract_facet_values(
                "players",
                player_weeks,
                season="season",
                position="position",
                team="team_code",
            )
        )
    )
    return rank_facets(facet_values, teams)


def game_explorer(
    spark: SparkSession,
    warehouse: str,
    season: int | None = None,
    week: int | None = None,
    season_type: str | None = None,
    team: str | None = None,
    text: str | None = None,
    limit: int | None = 200,
) -> dict[str, DataFrame]:
    """Return the matching games, their summary, and the filter options, which ignore the active filters."""
    games = _load_schedule(spark, warehouse)
    teams = conform_schema(find_dataset(spark, warehouse, TEAMS), TEAMS)
    rosters = conform_schema(find_dataset(spark, warehouse, ROSTERS), ROSTERS)
    player_weeks = conform_schema(
        find_dataset(spark, warehouse, PLAYER_WEEKS), PLAYER_WEEKS
    )

    listing = search_games(
        games,
        teams,
        season=season,
        week=week,
        season_type=season_type,
        team=team,
        text=text,
        limit=limit,
    )
    facet_values = _extract_facet_values(
        "games", games, season="season", week="week", season_type="season_type"
    ).unionByName(
        _extract_facet_values(
            "games",
            get_known_teams(teams, games, get_team_members(rosters, player_weeks)),
            team="team_code",
        )
    )
    return {
        "summary": summarize_listing("games", listing),
        "games": listing,
        "filters": rank_facets(facet_values, teams),
    }


def team_explorer(
    spark: SparkSession, warehouse: str, text: str = ""
) -> dict[str, DataFrame]:
    """Return the team directory entries whose code or name contains ``text``, and their summary."""
    teams = conform_schema(find_dataset(spark, warehouse, TEAMS), TEAMS)
    rosters = conform_schema(find_dataset(spark, warehouse, ROSTERS), ROSTERS)
    player_weeks = conform_schema(
        find_dataset(spark, warehouse, PLAYER_WEEKS), PLAYER_WEEKS
    )

    directory = build_team_directory(
        teams, _load_schedule(spark, warehouse), get_team_members(rosters, player_weeks)
    )
    listing = directory.filter(matches_team_search(text))
    return {
        "summary": summarize_listing("teams", listing),
        "teams": listing.orderBy("team_code"),
    }


def player_explorer(
    spark: SparkSession,
    warehouse: str,
    team: str | None = None,
    position: str | None = None,
    season: int | None = None,
    text: str | None = None,
    sort: str = "player_name",
    limit: int | None = 200,
) -> dict[str, DataFrame]:
    """Return the matching players, their summary, and the filter options, which ignore the active filters."""
    player_weeks = conform_schema(
        find_dataset(spark, warehouse, PLAYER_WEEKS), PLAYER_WEEKS
    )
    rosters = conform_schema(find_dataset(spark, warehouse, ROSTERS), ROSTERS)
    teams = conform_schema(find_dataset(spark, warehouse, TEAMS), TEAMS)

    listing = search_players(
        player_weeks,
        rosters,
        team=team,
        position=position,
        season=season,
        text=text,
        sort=sort,
        limit=limit,
    )
    facet_values = _extract_facet_values(
        "players", player_weeks, season="season", position="position", team="team_code"
    )
    return {
        "summary": summarize_listing("players", listing),
        "players": listing,
        "filters": rank_facets(facet_values, teams),
    }
