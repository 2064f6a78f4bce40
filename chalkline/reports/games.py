"""Game reports: results, search, the season calendar, venues, play previews and box scores.

Each report covers all games in one pass. Functions that take ``(spark, data_dir)`` are job entry points
and read the Parquet tables in that directory. Those that take DataFrames expect conformed schemas (see
``chalkline.sources.datasets``) and are also used by the game page and the explorers.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    try_divide,
    upper,
    when,
)

from chalkline.functions.expressions import (
    METRICS,
    NOT_BLANK,
    SURROUNDING_WHITESPACE,
    is_day_in_season,
)
from chalkline.operators.lookup import salted_lookup
from chalkline.reports.teams import with_team_name
from chalkline.sources.datasets import (
    GAMES,
    PLAYER_WEEKS,
    PLAYS,
    TEAMS,
    conform_schema,
    has_fields,
    resolve_dataset_path,
    read_dataset,
    read_games,
    with_supplemental_games,
)
from chalkline.sources.tables import read_table

logger = logging.getLogger(__name__)

GAME_COLUMNS = [field.name for field in GAMES.fields]

SAVED_GAME_SEARCHES = (
    {"season": 2024, "season_type": "reg"},
    {"team": "guest", "text": " PARK "},
    {"week": 1, "text": "1_g"},
)


def game_sort_order(*tie_breakers: str) -> list[Column]:
    """Return the sort order for game listings. Game ids may be duplicated, so additional columns break ties."""
    ascending_cols = ["game_id", "home_team", "away_team", *tie_breakers]
    return [desc("season"), desc("week"), *map(asc_nulls_last, ascending_cols)]


# Results and search


def with_outcome(games: DataFrame) -> DataFrame:
    """Add ``matchup, score_display, winner_team, margin``. A missing team code or score is left blank."""
    home = coalesce("home_team", lit(""))
    away = coalesce("away_team", lit(""))
    home_margin = col("home_score") - col("away_score")
    has_any_score = coalesce("home_score", "away_score").isNotNull()
    score = concat_ws(" ", "away_score", lit("-"), "home_score")
    return games.withColumns(
        {
            "matchup": regexp_replace(
                concat(away, lit(" @ "), home), SURROUNDING_WHITESPACE, ""
            ),
            "score_display": when(has_any_score, score).otherwise(""),
            "winner_team": when(home_margin > 0, home).when(home_margin < 0, away),
            "margin": F.abs(home_margin),
        }
    )


def enrich_games(
    games: DataFrame, teams: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Add the outcome and both team names to each game. Extra columns in ``keep`` come first in the output.

    The team name falls back to the team code if the code is not in ``teams``.
    """
    enriched = with_outcome(games.select(*keep, *GAME_COLUMNS))
    for side in ("home_team", "away_team"):
        enriched = with_team_name(
            enriched, teams, "game_id", side, f"{side}_name"
        ).fillna({f"{side}_name": ""})

    winner = nullif("winner_team", lit(""))
    winner_name = when(winner == col("home_team"), col("home_team_name")).when(
        winner == col("away_team"), col("away_team_name")
    )
    return enriched.select(
        *keep,
        *GAME_COLUMNS,
        "home_team_name",
        "away_team_name",
        "matchup",
        "score_display",
        "winner_team",
        winner_name.alias("winner_team_name"),
        "margin",
    )


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scheduled game with team names, matchup, formatted score, winner and margin."""
    games = read_games(spark, data_dir)
    teams = read_dataset(spark, data_dir, TEAMS)
    return enrich_games(games, teams)


def search_games(
    games: DataFrame,
    teams: DataFrame,
    *,
    season: int | None = None,
    week: int | None = None,
    season_type: str | None = None,
    team: str | None = None,
    text: str | None = None,
    limit: int | None = 200,
) -> DataFrame:
    """Return the latest games matching all the given filters, with the columns from ``enrich_games``.

    ``text`` is a case-insensitive substring match on the id, season, week, team codes, team names, venue and
    status. Filters on columns missing from the schedule are ignored. ``limit=None`` returns all matches.
    """
    team = (team or "").upper()
    season_type = (season_type or "").upper()
    text = (text or "").strip().lower()
    filters = [
        (season, ["season"], col("season") == season),
        (week, ["week"], col("week") == week),
        (season_type, ["season_type"], upper("season_type") == season_type),
        (
            team,
            ["home_team", "away_team"],
            (col("home_team") == team) | (col("away_team") == team),
        ),
    ]
    for filter_value, fields, condition in filters:
        if filter_value in (None, ""):
            continue
        if has_fields(games, *fields):
            games = games.filter(condition)
        else:
            logger.warning(
                "The games have no %s, so the filter %r is ignored",
                " or ".join(fields),
                filter_value,
            )

    results = enrich_games(games, teams)
    if text:
        search_cols = ["game_id", "season", "week", "home_team", "away_team"]
        search_cols += ["home_team_name", "away_team_name", "venue", "status"]
        parts = [coalesce(col(name).cast("string"), lit("")) for name in search_cols]
        results = results.filter(lower(concat_ws(" ", *parts)).contains(text))

    results = results.orderBy(*game_sort_order("venue", "home_score", "away_score"))
    return results if limit is None else results.limit(limit)


def game_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[Mapping] = SAVED_GAME_SEARCHES,
) -> DataFrame:
    """Return ranked results for several searches, each given as keyword arguments to ``search_games``."""
    games = read_games(spark, data_dir)
    teams = read_dataset(spark, data_dir, TEAMS)

    result_dfs = [
        search_games(games, teams, **filters).withColumn("search_no", lit(search_no))
        for search_no, filters in enumerate(searches, start=1)
    ]
    search_window = Window.partitionBy("search_no").orderBy(*game_sort_order("venue"))
    return reduce(DataFrame.unionByName, result_dfs).select(
        "search_no",
        row_number().over(search_window).alias("rank"),
        "game_id",
        "season",
        "week",
        "home_team",
        "away_team",
        col("venue").alias("stadium"),
    )


def rebuild_schedule(plays: DataFrame) -> DataFrame:
    """Derive conformed games from play-by-play data, for a warehouse with no schedule loaded.

    Returns one row per game id, season and week. Fields that plays do not provide, such as the final
    score, are marked as missing.
    """
    team_aggs = [
        F.min(side).alias(side)
        for side in ("home_team", "away_team")
        if has_fields(plays, side)
    ]
    schedule = plays.groupBy("game_id", "season", "week").agg(
        count("*").alias("plays"), *team_aggs
    )
    return conform_schema(schedule, GAMES)


def games_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the games derived from play-by-play data."""
    plays = read_dataset(spark, data_dir, PLAYS)
    teams = read_dataset(spark, data_dir, TEAMS)
    return enrich_games(rebuild_schedule(plays), teams).select(
        "game_id",
        "season",
        "week",
        "home_team",
        "away_team",
        "home_team_name",
        "away_team_name",
        "matchup",
    )


def latest_games_by_team(games: DataFrame, limit: int = 12) -> DataFrame:
    """Return the latest games per ``team_code``, including unplayed games, with their ``rank``.

    Each task keeps only its local top N games per team, so a skewed team code does not increase shuffle size.
    """
    team_codes = array_distinct(array("home_team", "away_team"))
    team_window = Window.partitionBy("team_code").orderBy(
        *game_sort_order("home_score", "away_score")
    )
    return (
        games.withColumn("team_code", explode(team_codes))
        .filter(col("team_code").rlike(NOT_BLANK))
        .withColumn("rank", row_number().over(team_window))
        .filter(col("rank") <= limit)
    )


def team_recent_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's 12 latest games with their winners."""
    games = read_games(spark, data_dir)
    return with_outcome(latest_games_by_team(games)).select(
        "team_code",
        "rank",
        "game_id",
        "season",
        "week",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
        "winner_team",
        "margin",
    )


# Calendar and venues


def count_scheduled_games(games: DataFrame) -> DataFrame:
    """Count scheduled ``games`` per ``season, season_type, week``."""
    return games.groupBy("season", "season_type", "week").agg(count("*").alias("games"))


def count_played_games(plays: DataFrame) -> DataFrame:
    """Approximate ``count_scheduled_games`` from plays, with a null season type. Count rows if there is no game id."""
    game_count = (
        count_distinct("game_id") if has_fields(plays, "game_id") else count("*")
    )
    return (
        plays.groupBy("season", "week")
        .agg(game_count.alias("games"))
        .select(
            "season", lit(None).cast("string").alias("season_type"), "week", "games"
        )
    )


def season_week_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per season, type and week for each ``basis``: the schedule and its play-by-play fallback."""
    games = read_games(spark, data_dir)
    plays = read_dataset(spark, data_dir, PLAYS)

    scheduled = count_scheduled_games(games).select(lit("games").alias("basis"), "*")
    played = count_played_games(plays).select(lit("plays").alias("basis"), "*")
    return scheduled.unionByName(played)


def summarize_seasons(week_counts: DataFrame) -> DataFrame:
    """Aggregate weekly game counts by season. Weeks without a season type are listed under ``UNK``."""
    season_type = nullif("season_type", lit(""))
    by_type = (
        week_counts.filter(col("season").isNotNull())
        .groupBy("season", coalesce(season_type, lit("UNK")).alias("label"))
        .agg(
            F.sum("games").alias("games"),
            count("*").alias("weeks"),
            F.max(season_type).alias("named_type"),
        )
    )
    type_week_count = struct(col("label").alias("season_type"), "weeks")
    return by_type.groupBy("season").agg(
        F.sum("games").alias("games"),
        F.sum("weeks").alias("weeks"),
        sort_array(collect_list("named_type")).alias("season_types"),
        sort_array(collect_list(type_week_count)).alias("weeks_by_type"),
    )


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's game count, week count, season types and weeks per type."""
    games = read_games(spark, data_dir)
    return summarize_seasons(count_scheduled_games(games))


def summarize_weeks(games: DataFrame) -> DataFrame:
    """Count ``games`` and distinct ``teams`` per season and week, across all season types."""
    game_teams = games.dropna(subset=["season", "week"]).select(
        "season",
        "week",
        posexplode(array("home_team", "away_team")).alias("side", "team_code"),
    )
    return game_teams.groupBy("season", "week").agg(
        count_if(col("side") == 0).alias("games"),
        count_distinct(when(col("team_code") != "", col("team_code"))).alias("teams"),
    )


def week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of games and participating teams for each week."""
    games = read_games(spark, data_dir)
    return summarize_weeks(games)


def season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end date of each week of each season, for mapping between dates and weeks.

    A date outside August to February of its season is treated as a typo, since it would stretch a week across
    a year. Such games are counted as ``undated``, along with games that have no date.
    """
    games = read_games(spark, data_dir)

    valid_date = when(is_day_in_season(), col("gameday"))
    weeks = (
        games.dropna(subset=["season", "week"])
        .groupBy("season", upper("season_type").alias("season_type"), "week")
        .agg(
            F.min(valid_date).alias("week_start"),
            F.max(valid_date).alias("week_end"),
            count("*").alias("games"),
            count_if(valid_date.isNull()).alias("undated"),
        )
    )
    season_window = Window.partitionBy("season")
    return weeks.withColumns(
        {
            "season_start": F.min("week_start").over(season_window),
            "season_end": F.max("week_end").over(season_window),
        }
    )


def venue_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stadium in the schedule, with its latest known name, roof and surface, and home win rate.

    ``home_win_rate`` covers only games that had a winner and were played at the home team's own venue.
    """
    raw_games = with_supplemental_games(
        read_table(spark, resolve_dataset_path(spark, data_dir, GAMES)), data_dir
    )

    # The logical venue field falls back to any location column, but here name and location must stay separate.
    venue_cols = [
        (col(name) if name in raw_games.columns else lit(None).cast("string")).alias(
            name
        )
        for name in ("stadium_id", "roof", "surface", "location")
    ]
    games = conform_schema(
        raw_games.withColumn("place", struct(*venue_cols)).drop("location"), GAMES
    ).select(
        "season",
        "week",
        "home_score",
        "away_score",
        col("venue").alias("stadium"),
        "place.*",
    )
    latest_value_aggs = [
        F.max(when(col(name).rlike(NOT_BLANK), struct("season", "week", name)))[
            name
        ].alias(name)
        for name in ("stadium", "roof", "surface")
    ]
    home_margin = when(
        lower("location") == "home", col("home_score") - col("away_score")
    )
    return (
        games.filter(col("stadium_id").rlike(NOT_BLANK))
        .groupBy("stadium_id")
        .agg(
            *latest_value_aggs,
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            count("*").alias("games"),
            try_divide(count_if(home_margin > 0), count_if(home_margin != 0)).alias(
                "home_win_rate"
            ),
        )
    )


# Game details


def first_plays(plays: DataFrame, limit: int = 25) -> DataFrame:
    """Return each game's first plays by play id, with their ``rank``. The other columns break ties."""
    play_cols = [
        "play_id",
        "quarter",
        "posteam",
        "down",
        "ydstogo",
        "yardline_100",
        "description",
        "epa",
    ]
    game_window = Window.partitionBy("game_id").orderBy(*map(asc_nulls_last, play_cols))
    ranked = plays.select(
        "game_id", row_number().over(game_window).alias("rank"), *play_cols
    )
    return ranked.filter(col("rank") <= limit)


def play_preview(
    spark: SparkSession, data_dir: str, game_id: str | None = None
) -> DataFrame:
    """Return the first 25 plays of each game, optionally filtered to ``game_id``."""
    plays = read_dataset(spark, data_dir, PLAYS)
    if game_id is not None:
        plays = plays.filter(col("game_id") == game_id)
    return first_plays(plays).withColumnsRenamed(
        {"quarter": "qtr", "description": "play_desc"}
    )


def epa_by_possession(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate play counts and expected points added (EPA) by game and possession team.

    A null EPA counts as 0, including in the mean; if the source has no EPA column, the EPA metrics are null.
    Events such as timeouts have no team and form a separate group.
    """
    total_epa = (
        coalesce(F.sum("epa"), lit(0.0)) if has_fields(plays, "epa") else F.sum("epa")
    )
    team_totals = plays.groupBy("game_id", col("posteam").alias("team_code")).agg(
        count("*").alias("plays"), total_epa.alias("epa")
    )
    return with_team_name(team_totals, teams, "game_id").select(
        "game_id",
        "team_code",
        "team_name",
        "plays",
        F.round(col("epa") / col("plays"), 3).alias("avg_epa"),
        F.round("epa", 3).alias("total_epa"),
    )


def game_team_epa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play count and expected points added for each team in each game."""
    plays = read_dataset(spark, data_dir, PLAYS)
    teams = read_dataset(spark, data_dir, TEAMS)
    return epa_by_possession(plays, teams)


def deduplicate_games(games: DataFrame) -> DataFrame:
    """Deduplicate by game id, keeping the first row according to ``game_sort_order``."""
    order = game_sort_order(
        "home_score",
        "away_score",
        "season_type",
        "status",
        "gameday",
        "kickoff",
        "venue",
    )
    ranked = games.withColumn(
        "_copy", row_number().over(Window.partitionBy("game_id").orderBy(*order))
    )
    return ranked.filter(col("_copy") == 1).drop("_copy")


def top_player_stats_by_game(
    games: DataFrame, player_weeks: DataFrame, limit: int = 24
) -> DataFrame:
    """Return each game's top weekly player stats, with their ``rank`` and the home and away team codes.

    Weekly stats have no game id, so they join to every game with the same team, season and week. They are
    ranked by fantasy points, falling back to passing yards and then name if the source lacks those columns.
    """
    player_cols = ["player_name", "player_id", "team_code", "position", *METRICS]
    rank_metrics = [
        name
        for name in ("fantasy_points_ppr", "passing_yards")
        if has_fields(player_weeks, name)
    ]
    rank_order = [
        desc(rank_metrics[0] if rank_metrics else "player_name"),
        *map(asc_nulls_last, player_cols),
    ]

    # A team code with many games in a week also has many player rows, so the many-to-many join would explode.
    # A game's top N rows must be among its teams' top N rows, so filter to those before joining.
    join_keys = ["season", "week", "team_code"]
    team_week_window = Window.partitionBy(*join_keys).orderBy(*rank_order)
    candidates = (
        player_weeks.select("season", "week", *player_cols)
        .withColumn("place", row_number().over(team_week_window))
        .filter(col("place") <= limit)
    )
    game_teams = deduplicate_games(games).select(
        "game_id",
        "season",
        "week",
        "home_team",
        "away_team",
        explode(array_distinct(array("home_team", "away_team"))).alias("team_code"),
    )
    return (
        salted_lookup(
            game_teams, candidates, join_keys, ["game_id"], "inner", copy_on_demand=True
        )
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("game_id").orderBy(*rank_order)),
        )
        .filter(col("rank") <= limit)
        .select("game_id", "rank", "home_team", "away_team", *player_cols)
    )


def game_box_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 24 player stat lines for each game."""
    games = read_games(spark, data_dir)
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    return top_player_stats_by_game(games, player_weeks).select(
        "game_id",
        "rank",
        "player_id",
        "player_name",
        col("team_code").alias("recent_team"),
        "position",
        *METRICS,
    )


def top_players_by_side(
    box_scores: DataFrame, teams: DataFrame, limit: int = 12
) -> DataFrame:
    """Return each game's top home and away players from ``top_player_stats_by_game``, omitting sides with no rows."""
    sides = array(
        *(
            when(col(f"{side}_team") == col("team_code"), side)
            for side in ("away", "home")
        )
    )
    ranked = (
        box_scores.filter(col("team_code") != "")
        .withColumn("side", explode(array_compact(sides)))
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("game_id", "side").orderBy("rank")),
        )
        .filter(col("rank") <= limit)
    )
    cols = ["player_id", "player_name", "position", *METRICS]
    return with_team_name(ranked, teams, "game_id").select(
        "game_id", "side", "rank", "team_code", "team_name", *cols
    )


def game_spotlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 12 players per side from each game's top 24 player stat lines."""
    games = read_games(spark, data_dir)
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    teams = read_dataset(spark, data_dir, TEAMS)

    top_players = top_players_by_side(
        top_player_stats_by_game(games, player_weeks), teams
    )
    return top_players.drop(
        "position", "passing_yards", "rushing_yards", "receiving_yards"
    )
