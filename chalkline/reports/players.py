"""Player reports: careers, listings, leaderboards, season totals, team history and profiles.

Each report covers all players in one pass. Functions that take ``(spark, data_dir)`` are job entry points
and read the Parquet tables in that directory. Those that take DataFrames expect conformed schemas (see
``chalkline.sources.datasets``) and are also used by the player page and the explorers.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    isnull,
    lit,
    lower,
    min_by,
    row_number,
    size,
    struct,
    upper,
    when,
)

from chalkline.functions.expressions import (
    METRICS,
    NOT_BLANK,
    YARD_METRICS,
    metric_totals,
    week_recency_sort_key,
)
from chalkline.operators.ordered import number_rows, with_preceding_aggregates
from chalkline.reports.teams import with_team_name
from chalkline.scratch import ensure_checkpoint_dir
from chalkline.sources.datasets import (
    PLAYERS,
    PLAYER_WEEKS,
    PROFILE_FIELDS,
    ROSTERS,
    TEAMS,
    Field,
    has_fields,
    resolve_dataset_path,
    read_dataset,
)
from chalkline.sources.tables import read_table

logger = logging.getLogger(__name__)

SORT_KEYS = ("player_name", "latest", *METRICS)

# Display label for each career total, in the default order.
STAT_LABELS = {
    "passing_yards": "Passing Yards",
    "rushing_yards": "Rushing Yards",
    "receiving_yards": "Receiving Yards",
    "fantasy_points_ppr": "Fantasy PPR",
}

# Metrics listed first for each position. The rest follow in the default order.
METRIC_ORDER_BY_POSITION = {
    "QB": ("passing_yards", "fantasy_points_ppr", "rushing_yards"),
    "RB": ("rushing_yards", "receiving_yards", "fantasy_points_ppr"),
    "WR": ("receiving_yards", "fantasy_points_ppr", "rushing_yards"),
    "TE": ("receiving_yards", "fantasy_points_ppr"),
    "K": ("fantasy_points_ppr",),
}

SAVED_PLAYER_SEARCHES = (
    {"team": "guest", "position": "qb"},
    {"season": 2024, "text": " VAR "},
    {"text": "É"},
)
SAVED_ROSTER_SEARCHES = ({}, {"team": "guest", "position": "wr", "text": " AR "})


# Careers


def latest_row_agg() -> Column:
    """Return an aggregate that selects a player's latest weekly row, breaking ties by team, name and position.

    Unlike a ranking window, it shares one scan and one shuffle with the player's totals.
    """
    recency_order = [
        -col("season"),
        -col("week"),
        *map(col, ["team_code", "player_name", "position"]),
    ]
    nulls_last_order = [
        key for column in recency_order for key in (column.isNull(), column)
    ]
    return min_by(
        struct("player_name", "team_code", "position", "season", "week"),
        struct(*nulls_last_order),
    )


def player_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's name, team and position as of the latest week in which they appear."""
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    return (
        player_weeks.filter(col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(latest_row_agg().alias("latest"))
        .select("player_id", "latest.*")
        .withColumnsRenamed({"season": "latest_season", "week": "latest_week"})
    )


def summarize_careers(player_weeks: DataFrame) -> DataFrame:
    """Aggregate to one row per player with the latest team and position, season range and metric totals.

    Rows with a null ``player_id`` are kept as a single group so that the totals reconcile with the input.
    That group mixes many players, so it has no latest row.
    """
    careers = player_weeks.groupBy("player_id").agg(
        when(col("player_id").isNotNull(), latest_row_agg()).alias("latest"),
        F.min("player_name").alias("any_name"),
        # The set of seasons stays small and, unlike a distinct count, needs no extra shuffle.
        size(collect_set("season")).cast("bigint").alias("seasons_visible"),
        F.min("season").alias("first_season"),
        count("*").alias("weekly_rows"),
        *metric_totals(player_weeks, "_total"),
    )
    avg_fantasy_points = col("fantasy_points_ppr_total").cast("decimal(20,2)") / col(
        "weekly_rows"
    )
    return careers.select(
        "player_id",
        coalesce("latest.player_name", "any_name").alias("player_name"),
        "latest.team_code",
        "latest.position",
        "seasons_visible",
        "first_season",
        col("latest.season").alias("latest_season"),
        col("latest.week").alias("latest_week"),
        "weekly_rows",
        *(f"{metric}_total" for metric in METRICS),
        F.round(avg_fantasy_points, 2).cast("double").alias("fantasy_points_ppr_avg"),
    )


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest team and position, season range and career totals."""
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    return summarize_careers(player_weeks)


def unpivot_career_totals(careers: DataFrame) -> DataFrame:
    """Unpivot the four career totals into ``label, value`` rows, ranked by relevance to the latest position."""

    def build_label_array(priority_metrics: Sequence[str]) -> Column:
        return lit(
            [
                STAT_LABELS[metric]
                for metric in dict.fromkeys([*priority_metrics, *STAT_LABELS])
            ]
        )

    label_order = build_label_array([])
    for position, metrics in METRIC_ORDER_BY_POSITION.items():
        label_order = when(
            upper("position") == position, build_label_array(metrics)
        ).otherwise(label_order)

    total_cols = [
        col(f"{metric}_total").alias(label) for metric, label in STAT_LABELS.items()
    ]
    rank = array_position("label_order", col("label")).cast("int")
    return (
        careers.select("player_id", label_order.alias("label_order"), *total_cols)
        .unpivot(
            ["player_id", "label_order"], list(STAT_LABELS.values()), "label", "value"
        )
        .select("player_id", "label", rank.alias("rank"), "value")
    )


def player_stat_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's four career totals, ranked by relevance to their position."""
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    return unpivot_career_totals(
        summarize_careers(player_weeks.filter(col("player_id").isNotNull()))
    )


# Listings


def _apply_player_filters(
    rows: DataFrame,
    team: str | None,
    position: str | None,
    season: int | None,
    text: str | None,
) -> DataFrame:
    """Filter weekly or roster rows, ignoring any filter on a missing column."""
    team = (team or "").upper()
    position = (position or "").upper()
    text = (text or "").strip().lower()
    filters = [
        (team, "team_code", col("team_code") == team),
        (position, "position", upper("position") == position),
        (season, "season", col("season") == season),
    ]
    for filter_value, field, condition in filters:
        if filter_value in (None, ""):
            continue
        if has_fields(rows, field):
            rows = rows.filter(condition)
        else:
            logger.warning(
                "The players have no %s, so the filter %r is ignored",
                field,
                filter_value,
            )
    if text:
        rows = rows.filter(
            lower("player_id").contains(text)
            | lower("player_name").contains(text)
            | lower("team_code").contains(text)
        )
    return rows


def sort_careers(careers: DataFrame, sort: str, limit: int | None) -> DataFrame:
    """Sort careers by one of ``SORT_KEYS`` and apply ``limit``. An unknown ``sort`` falls back to name order."""
    if sort == "latest":
        primary_order = [desc("latest_season"), desc("latest_week")]
    else:
        primary_order = [desc(f"{sort}_total")] if sort in METRICS else []
    tiebreakers = map(
        asc_nulls_last, ["player_name", "player_id", "team_code", "position"]
    )
    sorted_careers = careers.orderBy(*primary_order, *tiebreakers)
    return sorted_careers if limit is None else sorted_careers.limit(limit)


def search_players(
    player_weeks: DataFrame | None,
    rosters: DataFrame | None = None,
    *,
    team: str | None = None,
    position: str | None = None,
    season: int | None = None,
    text: str | None = None,
    sort: str = "player_name",
    limit: int | None = 200,
) -> DataFrame:
    """Return matching players with the schema of ``summarize_careers``. ``limit=None`` returns all matches.

    Filters are applied to weekly rows before aggregation, so the totals cover only the matching weeks.
    ``text`` is matched as a literal, case-insensitive substring of the id, name or team.

    Falls back to ``rosters`` when weekly statistics are missing or lack an id or name column. Roster rows
    are returned unaggregated, sorted by name and with null totals; ``season`` and ``sort`` are ignored.
    """
    if rosters is None or (
        player_weeks is not None
        and has_fields(player_weeks, "player_id", "player_name")
    ):
        filtered_weeks = _apply_player_filters(
            player_weeks, team, position, season, text
        )
        return sort_careers(summarize_careers(filtered_weeks), sort, limit)

    null_col = lit(None)
    roster_matches = _apply_player_filters(rosters, team, position, None, text).select(
        "player_id",
        "player_name",
        "team_code",
        "position",
        lit(0).cast("bigint").alias("seasons_visible"),
        *(
            null_col.cast("int").alias(name)
            for name in ("first_season", "latest_season", "latest_week")
        ),
        lit(0).cast("bigint").alias("weekly_rows"),
        *(null_col.cast("bigint").alias(f"{metric}_total") for metric in YARD_METRICS),
        null_col.cast("double").alias("fantasy_points_ppr_total"),
        null_col.cast("double").alias("fantasy_points_ppr_avg"),
    )
    return sort_careers(roster_matches, "player_name", limit)


def player_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[Mapping] = SAVED_PLAYER_SEARCHES,
) -> DataFrame:
    """Run each search, given as ``search_players`` filters and limit, and rank its results by name."""
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)

    search_results = [
        search_players(player_weeks, **filters).withColumn("search_no", lit(search_no))
        for search_no, filters in enumerate(searches, start=1)
    ]
    rank_window = Window.partitionBy("search_no").orderBy(
        *map(asc_nulls_last, ["player_name", "player_id"])
    )
    return reduce(DataFrame.unionByName, search_results).select(
        "search_no",
        row_number().over(rank_window).alias("rank"),
        "player_id",
        "player_name",
        "team_code",
        "weekly_rows",
        "passing_yards_total",
        "fantasy_points_ppr_total",
    )


def roster_players(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[Mapping] = SAVED_ROSTER_SEARCHES,
) -> DataFrame:
    """Run each player search against the rosters, the fallback used before any statistics are loaded."""
    rosters = read_dataset(spark, data_dir, ROSTERS)

    search_results = [
        search_players(None, rosters, **filters).withColumn("search_no", lit(search_no))
        for search_no, filters in enumerate(searches, start=1)
    ]
    rank_window = Window.partitionBy("search_no").orderBy(
        *map(asc_nulls_last, ["player_name", "player_id", "team_code", "position"])
    )
    return reduce(DataFrame.unionByName, search_results).select(
        "search_no",
        row_number().over(rank_window).alias("rank"),
        "player_id",
        "player_name",
        "team_code",
        "position",
        "seasons_visible",
        "weekly_rows",
        "latest_season",
        "fantasy_points_ppr_total",
    )


def player_leaderboard(
    spark: SparkSession,
    data_dir: str,
    sort_keys: Sequence[str] = SORT_KEYS,
    limit: int = 200,
) -> DataFrame:
    """Return the top players for each player explorer sort key. ``value`` is the total being ranked."""
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)

    # Checkpoint so that careers are aggregated once; each leaderboard is then a top-k pass over them.
    ensure_checkpoint_dir(spark)
    careers = (
        summarize_careers(player_weeks)
        .drop("seasons_visible", "fantasy_points_ppr_avg")
        .checkpoint()
    )
    leaderboards = [
        sort_careers(careers, sort, limit).select(
            lit(sort).alias("sort_key"),
            "player_id",
            "player_name",
            "latest_season",
            "latest_week",
            (col(f"{sort}_total") if sort in METRICS else lit(None))
            .cast("double")
            .alias("value"),
        )
        for sort in sort_keys
    ]

    recency = when(col("sort_key") == "latest", struct("latest_season", "latest_week"))
    rank_window = Window.partitionBy("sort_key").orderBy(
        desc("value"),
        recency.desc(),
        asc_nulls_last("player_name"),
        asc_nulls_last("player_id"),
    )
    return (
        reduce(DataFrame.unionByName, leaderboards)
        .withColumn("rank", row_number().over(rank_window))
        .select(
            "sort_key",
            "rank",
            "player_id",
            "player_name",
            "latest_season",
            "latest_week",
            "value",
        )
    )


def season_leaders(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top passers, rushers, receivers and fantasy scorers per regular season, across all teams.

    If the feed has no ``season_type`` column, every week is treated as regular season.
    """
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)

    if has_fields(player_weeks, "season_type"):
        player_weeks = player_weeks.filter(upper("season_type") == "REG")
    totals = (
        player_weeks.dropna(subset=["player_id", "season"])
        .groupBy("season", "player_id")
        .agg(
            F.min("player_name").alias("player_name"),
            count("*").alias("games"),
            *metric_totals(player_weeks),
        )
        .unpivot(
            ["season", "player_id", "player_name", "games"],
            list(METRICS),
            "metric",
            "value",
        )
    )
    # Spark applies the rank limit in every task before the shuffle, so no task gets a whole season.
    rank_window = Window.partitionBy("season", "metric").orderBy(
        desc("value"), "player_id"
    )
    return (
        totals.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= limit)
        .select(
            "season", "metric", "rank", "player_id", "player_name", "games", "value"
        )
    )


# Player history


def aggregate_season_totals(player_weeks: DataFrame) -> DataFrame:
    """Aggregate ``games`` and metric totals per player and season, across teams and season types."""
    return (
        player_weeks.filter(col("player_id").isNotNull())
        .groupBy("player_id", "season")
        .agg(count("*").alias("games"), *metric_totals(player_weeks))
    )


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's games, yards and fantasy points per season."""
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    return aggregate_season_totals(player_weeks)


def build_team_history(player_weeks: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the first season, last season and weekly row count per player and team, merging separate stints."""
    player_teams = (
        player_weeks.filter(col("player_id").isNotNull())
        .groupBy("player_id", "team_code")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            count("*").alias("weekly_rows"),
        )
    )
    history = with_team_name(player_teams, teams, "player_id")
    return history.select(
        "player_id",
        "team_code",
        "team_name",
        "first_season",
        "last_season",
        "weekly_rows",
    )


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams each player has played for, ranked most recent first."""
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    teams = read_dataset(spark, data_dir, TEAMS)

    history = with_preceding_aggregates(
        build_team_history(player_weeks, teams),
        ["player_id"],
        [desc("last_season"), asc_nulls_last("team_code")],
        stretch=struct(isnull("last_season"), -col("last_season")),
        total={"later_teams": lit(1)},
    )
    return history.withColumn("rank", (col("later_teams") + 1).cast("int")).drop(
        "later_teams"
    )


def player_weekly_log(
    spark: SparkSession, data_dir: str, player_id: str | None = None
) -> DataFrame:
    """Return the full weekly history for one or all players, numbered by ``seq`` from the latest week."""
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    if player_id is not None:
        player_weeks = player_weeks.filter(col("player_id") == player_id)

    log_cols = ["season", "week", "recent_team", "position", *METRICS]
    weeks = (
        player_weeks.filter(col("player_id").isNotNull())
        .withColumnRenamed("team_code", "recent_team")
        .select("player_id", *log_cols)
    )
    recency_order = [desc("season"), desc("week"), *map(asc_nulls_last, log_cols[2:])]
    numbered_weeks = number_rows(
        weeks, ["player_id"], recency_order, stretch=week_recency_sort_key()
    )
    return numbered_weeks.select("player_id", "seq", *log_cols)


def with_profile_fields(
    df: DataFrame,
    player_weeks: DataFrame,
    players: DataFrame,
    rosters: DataFrame,
    fields: Sequence[Field] = PROFILE_FIELDS,
) -> DataFrame:
    """Add the profile ``fields`` as string columns to ``df``, which has one row per ``player_id``.

    Sources in priority order are the player list, the latest roster row and the latest weekly row. Unlike
    ``conform_schema``, this coalesces by value: a blank ``college_name`` falls back to ``college``, and then
    to the next source. ``players`` must therefore be passed with its raw schema.
    """
    profiles = df
    candidates_by_field = {field.name: [] for field in fields}
    for source_name, source in {
        "listed": players,
        "rostered": rosters,
        "played": player_weeks,
    }.items():
        source_cols = [
            column for column in source.columns if has_fields(source, column)
        ]
        profile_cols = [
            column for field in fields for column in field.candidates(source_cols)
        ]
        if "player_id" not in source_cols or not profile_cols:
            continue
        recency_order = [
            desc(column) for column in ("season", "week") if column in source_cols
        ]
        rank_window = Window.partitionBy("player_id").orderBy(
            *recency_order, *map(asc_nulls_last, profile_cols)
        )
        latest_rows = (
            source.withColumn("place", row_number().over(rank_window))
            .filter(col("place") == 1)
            .select("player_id", struct(*profile_cols).alias(source_name))
        )
        profiles = profiles.join(latest_rows, "player_id", "left")
        for field in fields:
            values = [
                col(source_name)[column].cast("string")
                for column in field.candidates(source_cols)
            ]
            candidates_by_field[field.name] += [
                when(value.rlike(NOT_BLANK), value) for value in values
            ]

    null_col = lit(None).cast("string")
    field_cols = [
        coalesce(*candidates, null_col).alias(name)
        for name, candidates in candidates_by_field.items()
    ]
    return profiles.select(*df.columns, *field_cols)


def build_player_profiles(
    player_weeks: DataFrame, players: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Unpivot non-null ``with_profile_fields`` values to ``player_id, field, value`` for players with weekly rows."""
    player_ids = (
        player_weeks.select("player_id").filter(col("player_id").isNotNull()).distinct()
    )
    return (
        with_profile_fields(player_ids, player_weeks, players, rosters)
        .unpivot(
            "player_id", [field.name for field in PROFILE_FIELDS], "field", "value"
        )
        .filter(col("value").isNotNull())
    )


def player_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's birth date, college, status, measurements and draft details, where available."""
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    players = read_table(spark, resolve_dataset_path(spark, data_dir, PLAYERS))
    rosters = read_dataset(spark, data_dir, ROSTERS)
    return build_player_profiles(player_weeks, players, rosters)
