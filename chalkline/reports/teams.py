"""Team reports: names, directory, records, totals, leaders, weekly logs and rosters.

Each report covers all teams in one pass. Functions that take ``(spark, data_dir)`` are job entry points
and read the Parquet tables in that directory. Functions that take DataFrames expect conformed schemas (see
``chalkline.sources.datasets``) and are also used by the team page.

The data can be skewed on team code, since many clubs can share one code. Every report aggregates or
applies its rank limit before the shuffle, so no single task receives all of a team's rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    lower,
    row_number,
    struct,
    when,
)

from chalkline.functions.expressions import (
    METRICS,
    NOT_BLANK,
    metric_totals,
    week_recency_sort_key,
)
from chalkline.operators.lookup import salted_lookup
from chalkline.operators.ordered import number_rows
from chalkline.sources.datasets import (
    PLAYER_WEEKS,
    ROSTERS,
    TEAMS,
    TEAM_WEEKS,
    has_fields,
    read_dataset,
    read_games,
)

# Names and directory


def build_team_name_lookup(teams: DataFrame) -> DataFrame:
    """Return one ``team_code, team_name`` row per code, using the minimum name or falling back to the code."""
    return (
        teams.filter(col("team_code") != "")
        .groupBy("team_code")
        .agg(coalesce(F.min("team_name"), "team_code").alias("team_name"))
    )


def with_team_name(
    rows: DataFrame,
    teams: DataFrame,
    spread_by: str,
    code: str = "team_code",
    name: str = "team_name",
) -> DataFrame:
    """Add the team name as column ``name``, joining on ``code``. Unmatched rows fall back to the code.

    The lookup table grows with the league, so a broadcast is not forced. To mitigate skew, the join is
    salted by the ``spread_by`` column, such as a game or player ID.
    """
    joined = salted_lookup(
        rows, build_team_name_lookup(teams).toDF(code, name), [code], [spread_by]
    )
    return joined.withColumn(name, coalesce(name, code))


def team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single display name for each team in the teams table, even if it has been renamed."""
    teams = read_dataset(spark, data_dir, TEAMS)
    return build_team_name_lookup(teams)


def get_team_members(rosters: DataFrame, player_weeks: DataFrame) -> DataFrame:
    """Return the rosters, falling back to weekly player stats if no roster row has a team code."""
    return player_weeks if rosters.filter(col("team_code") != "").isEmpty() else rosters


def get_known_teams(
    teams: DataFrame, games: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``team_code, team_name`` for every team found in ``teams``, ``games`` or ``members``."""
    listed_teams = teams.select("team_code", "team_name")
    scheduled_teams = games.select(
        explode(array("home_team", "away_team")).alias("team_code")
    )
    return (
        listed_teams.unionByName(
            scheduled_teams.filter(col("team_code").rlike(NOT_BLANK)),
            allowMissingColumns=True,
        )
        .unionByName(members.select("team_code"), allowMissingColumns=True)
        .filter(col("team_code") != "")
        .groupBy("team_code")
        .agg(coalesce(F.min("team_name"), "team_code").alias("team_name"))
    )


def team_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and name of every team across datasets, since the teams table alone is incomplete."""
    teams = read_dataset(spark, data_dir, TEAMS)
    games = read_games(spark, data_dir)
    rosters = read_dataset(spark, data_dir, ROSTERS)
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    return get_known_teams(teams, games, get_team_members(rosters, player_weeks))


def build_team_directory(
    teams: DataFrame, games: DataFrame, members: DataFrame
) -> DataFrame:
    """Return every known team with its name and its counts of appearances, distinct weeks and players.

    Games and members are pre-aggregated, then unioned with the teams for a single final aggregation.
    """
    weekly_appearances = (
        games.select(
            "season",
            "week",
            explode(array("home_team", "away_team")).alias("team_code"),
        )
        .filter(col("team_code").rlike(NOT_BLANK))
        .groupBy("team_code", "season", "week")
        .agg(count("*").alias("appearances"))
    )
    players = members.select("team_code", "player_id").distinct()
    return (
        teams.select("team_code", "team_name")
        .unionByName(weekly_appearances, allowMissingColumns=True)
        .unionByName(players, allowMissingColumns=True)
        .filter(col("team_code") != "")
        .groupBy("team_code")
        .agg(
            coalesce(F.min("team_name"), "team_code").alias("team_name"),
            coalesce(F.sum("appearances"), lit(0)).alias("games_visible"),
            count_if(col("season").isNotNull() & col("week").isNotNull()).alias(
                "weeks_visible"
            ),
            count("player_id").alias("players_visible"),
        )
    )


def matches_team_search(text: str) -> Column:
    """Return a predicate matching ``text`` as a literal, case-insensitive substring of the team code and name."""
    return lower(concat_ws(" ", "team_code", "team_name")).contains(
        text.strip().lower()
    )


def team_directory(spark: SparkSession, data_dir: str, search: str = "ER") -> DataFrame:
    """Return the directory of all teams, with ``is_match`` flagging those that match ``search``."""
    teams = read_dataset(spark, data_dir, TEAMS)
    games = read_games(spark, data_dir)
    rosters = read_dataset(spark, data_dir, ROSTERS)
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)

    directory = build_team_directory(
        teams, games, get_team_members(rosters, player_weeks)
    )
    return directory.withColumn("is_match", matches_team_search(search))


# Records and totals


def aggregate_season_records(games: DataFrame) -> DataFrame:
    """Aggregate ``games, wins, losses, points_for, points_against`` by ``team_code`` and ``season``.

    Ties and unplayed games count as games but not as wins or losses. A game with the same home and away code
    counts once, with the home side's points and, if it had a winner, as both a win and a loss. All four
    measures are null if the schedule has no score columns.
    """

    def build_side_struct(side: str, opponent_side: str) -> Column:
        return struct(
            col(f"{side}_team").alias("team_code"),
            col(f"{side}_score").alias("scored"),
            col(f"{opponent_side}_score").alias("conceded"),
        )

    home = build_side_struct("home", "away")
    away = build_side_struct("away", "home")
    is_same_team = col("home_team") == col("away_team")
    team_games = games.select(
        "season",
        is_same_team.alias("against_itself"),
        inline(when(is_same_team, array(home)).otherwise(array(home, away))),
    )

    is_win = col("scored") > col("conceded")
    is_loss = col("scored") < col("conceded")
    measures = {
        "wins": count_if(is_win | (col("against_itself") & is_loss)),
        "losses": count_if(is_loss | (col("against_itself") & is_win)),
        "points_for": F.sum("scored"),
        "points_against": F.sum("conceded"),
    }
    if not has_fields(games, "home_score", "away_score"):
        measures = dict.fromkeys(measures, lit(None).cast("bigint"))
    return (
        team_games.filter(col("team_code").rlike(NOT_BLANK))
        .groupBy("team_code", "season")
        .agg(
            count("*").alias("games"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
    )


def team_season_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games, wins, losses and points per team and season, across all season types."""
    games = read_games(spark, data_dir)
    teams = read_dataset(spark, data_dir, TEAMS)

    records = aggregate_season_records(games).join(
        build_team_name_lookup(teams), "team_code", "left"
    )
    return records.select(
        "team_code",
        "season",
        coalesce("team_name", "team_code").alias("team_name"),
        "games",
        "wins",
        "losses",
        "points_for",
        "points_against",
    )


def aggregate_all_time_totals(
    known_teams: DataFrame, games: DataFrame, team_weeks: DataFrame
) -> DataFrame:
    """Aggregate seasons, weeks, points, wins and losses for each team in ``known_teams``.

    Wins and losses always come from the schedule. If the team-week feed is available, it takes precedence
    for seasons and weeks, even for teams missing from it, and for points wherever its totals are non-null.
    """
    schedule_totals = (
        aggregate_season_records(games)
        .groupBy("team_code")
        .agg(
            *(
                coalesce(F.sum(measure), lit(0)).alias(measure)
                for measure in ("wins", "losses", "points_for", "points_against")
            )
        )
    )
    if has_fields(
        team_weeks, "team_code", "season", "week", "points_for", "points_against"
    ):
        team_week_totals = team_weeks.groupBy("team_code").agg(
            count_distinct("season").alias("seasons"),
            count("*").alias("weeks"),
            F.sum("points_for").alias("feed_for"),
            F.sum("points_against").alias("feed_against"),
        )
    else:
        team_week_totals = (
            games.select(
                "season",
                "week",
                explode(array("home_team", "away_team")).alias("team_code"),
            )
            .filter(col("team_code").rlike(NOT_BLANK))
            .groupBy("team_code")
            .agg(
                # Wrap in a struct so a null season is counted, since it has its own season record.
                count_distinct(struct("season")).alias("seasons"),
                count_distinct("season", "week").alias("weeks"),
                lit(None).alias("feed_for"),
                lit(None).alias("feed_against"),
            )
        )
    return (
        known_teams.join(team_week_totals, "team_code", "left")
        .join(schedule_totals, "team_code", "left")
        .select(
            "team_code",
            coalesce("seasons", lit(0)).alias("seasons_visible"),
            coalesce("weeks", lit(0)).alias("weeks_visible"),
            coalesce("feed_for", "points_for").alias("points_for_total"),
            coalesce("feed_against", "points_against").alias("points_against_total"),
            col("wins").alias("wins_total"),
            col("losses").alias("losses_total"),
        )
    )


def team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's all-time totals, preferring the team-week feed over the schedule."""
    teams = read_dataset(spark, data_dir, TEAMS)
    games = read_games(spark, data_dir)
    rosters = read_dataset(spark, data_dir, ROSTERS)
    team_weeks = read_dataset(spark, data_dir, TEAM_WEEKS)
    return aggregate_all_time_totals(
        get_known_teams(teams, games, rosters), games, team_weeks
    )


def team_weekly_log(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """Return the full weekly points history for all teams or one ``team``, numbered by ``seq``, latest first."""
    team_weeks = read_dataset(spark, data_dir, TEAM_WEEKS)
    if team is not None:
        team_weeks = team_weeks.filter(col("team_code") == team.upper())

    log_cols = ["season", "week", "points_for", "points_against"]
    weekly_points = team_weeks.filter(col("team_code") != "").select(
        "team_code", *log_cols
    )
    sort_order = [desc("season"), desc("week"), *map(asc_nulls_last, log_cols[2:])]
    numbered = number_rows(
        weekly_points, ["team_code"], sort_order, stretch=week_recency_sort_key()
    )
    return numbered.select("team_code", "seq", *log_cols)


def rank_team_leaders(
    player_weeks: DataFrame, limit: int = 5, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Rank each team's top players for each of the ``metrics`` present in the feed, using a single aggregation.

    Players are grouped by both ID and name, so a renamed player is ranked separately under each name.
    """
    totals = (
        player_weeks.filter(col("team_code") != "")
        .groupBy("team_code", "player_id", "player_name")
        .agg(*metric_totals(player_weeks))
        .unpivot(
            ["team_code", "player_id", "player_name"], list(metrics), "metric", "value"
        )
        .filter(col("value").isNotNull())
    )
    rank_window = Window.partitionBy("team_code", "metric").orderBy(
        desc("value"), asc_nulls_last("player_name"), asc_nulls_last("player_id")
    )
    return (
        totals.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= limit)
        .select("team_code", "metric", "rank", "player_id", "player_name", "value")
    )


def team_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's five all-time leaders in passing, rushing, receiving and fantasy points."""
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    return rank_team_leaders(player_weeks)


# Rosters


def get_roster_preview(rosters: DataFrame, limit: int = 30) -> DataFrame:
    """Return each team's first roster rows by name across all weeks, using the ID if there is no name column."""
    if not has_fields(rosters, "player_name"):
        rosters = rosters.withColumn("player_name", col("player_id"))
    sort_cols = ["player_name", "player_id", "position"]
    rank_window = Window.partitionBy("team_code").orderBy(
        *map(asc_nulls_last, sort_cols)
    )
    return (
        rosters.filter(col("team_code") != "")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= limit)
        .select("team_code", "rank", "player_id", "player_name", "position")
    )


def roster_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's first 30 roster rows, ordered by player name."""
    rosters = read_dataset(spark, data_dir, ROSTERS)
    return get_roster_preview(rosters)


def count_positions(preview: DataFrame) -> DataFrame:
    """Count roster preview rows by team and position, using ``n/a`` for a missing position."""
    position = when(col("position") != "", col("position")).otherwise("n/a")
    return preview.groupBy("team_code", position.alias("position")).agg(
        count("*").alias("players")
    )


def roster_position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts by position for each team's roster preview."""
    rosters = read_dataset(spark, data_dir, ROSTERS)
    return count_positions(get_roster_preview(rosters))


def roster_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse weekly roster rows into validity periods (SCD Type 2) of each player's team and status.

    Periods never span seasons. Missing weeks do not close a period, and returning to an earlier team or
    status starts a new one.
    """
    rosters = read_dataset(spark, data_dir, ROSTERS)

    # Deduplicate to one row per player and week, so the number of weeks bounds each window partition's size.
    tiebreaker = struct("team", col("status").isNull().alias("lacks_status"), "status")
    deduplicated = (
        rosters.withColumnRenamed("team_code", "team")
        .dropna(subset=["player_id", "season", "week"])
        .filter(col("team") != "")
        .groupBy("player_id", "season", "week")
        .agg(F.min(tiebreaker).alias("listing"))
        .select("player_id", "season", "week", "listing.team", "listing.status")
    )

    player_window = Window.partitionBy("player_id").orderBy("season", "week")
    state = struct("season", "team", "status")
    flagged = deduplicated.withColumns(
        {
            "starts_period": ~state.eqNullSafe(lag(state).over(player_window)),
            "is_latest": lead("week").over(player_window).isNull(),
        }
    )
    return (
        flagged.withColumn(
            "period_no", count_if("starts_period").over(player_window).cast("int")
        )
        .groupBy("player_id", "period_no", "season", "team", "status")
        .agg(
            F.min("week").alias("valid_from_week"),
            F.max("week").alias("valid_to_week"),
            count("*").alias("weeks_listed"),
            bool_or("is_latest").alias("is_current"),
        )
    )
