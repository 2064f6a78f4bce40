"""Logical dataset definitions and helpers for resolving them to warehouse tables.

A warehouse is a directory on any file system that Spark can read. The table ``core.game`` is the Parquet
directory ``<warehouse>/core/game``; the schemas are ``stg`` (raw), ``core`` (validated and
published) and ``audit``. Source table and column names change over time, so reports are written
against the logical fields declared here, and ``conform_schema`` maps the source columns onto them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from chalkline.sources.store import Store
from chalkline.sources.tables import read_table, table_exists

SCHEMAS = ("audit", "stg", "core")


@dataclass(frozen=True)
class Field:
    """A logical column. ``aliases`` lists its source column names in priority order, defaulting to ``name``."""

    name: str
    data_type: str
    aliases: tuple[str, ...] = ()
    required: bool = False

    def candidates(self, columns: Sequence[str]) -> list[str]:
        """Return the source ``columns`` that can map to this field, in priority order."""
        return [alias for alias in self.aliases or (self.name,) if alias in columns]


@dataclass(frozen=True)
class Dataset:
    """A logical table. ``tables`` lists its candidate warehouse tables in priority order."""

    name: str
    label: str
    tables: tuple[str, ...]
    fields: tuple[Field, ...]


_PLAYER_NAMES = ("player_name", "full_name", "display_name", "name")
_AUDIT_TIMES = ("started_at", "captured_at", "created_at", "updated_at")

GAMES = Dataset(
    "games",
    "Games",
    ("core.game", "core.games"),
    (
        Field("game_id", "string", required=True),
        Field("season", "int", ("season_year", "season"), required=True),
        Field("season_type", "string", ("season_type", "game_type")),
        Field("week", "int", required=True),
        Field("home_team", "string", ("home_team", "home_team_abbr"), required=True),
        Field("away_team", "string", ("away_team", "away_team_abbr"), required=True),
        Field("home_score", "int"),
        Field("away_score", "int"),
        Field("status", "string", ("status", "game_status")),
        Field("gameday", "date", ("gameday", "game_date", "event_date")),
        Field(
            "kickoff",
            "string",
            ("kickoff", "kickoff_time", "kickoff_utc", "gametime", "start_time"),
        ),
        Field("venue", "string", ("stadium", "venue", "stadium_name", "location")),
    ),
)

TEAMS = Dataset(
    "teams",
    "Teams",
    ("core.team", "core.teams", "core.team_season"),
    (
        Field(
            "team_code",
            "string",
            ("team_abbr", "team", "team_code", "abbr"),
            required=True,
        ),
        Field(
            "team_name",
            "string",
            ("team_name", "name", "team_full_name"),
            required=True,
        ),
        Field("conference", "string", ("conference", "conf")),
        Field("division", "string"),
    ),
)

PROFILE_FIELDS = (
    Field("birth_date", "date", ("birth_date", "dob")),
    Field("college", "string", ("college_name", "college")),
    Field("status", "string", ("status", "injury_status", "game_status")),
    Field("height", "int", ("height", "height_inches", "height_cm")),
    Field("weight", "int", ("weight", "weight_lb", "weight_kg")),
    Field("rookie_year", "int", ("rookie_year", "entry_year")),
    Field("draft_team", "string", ("draft_team", "draft_team_abbr", "draft_club")),
    Field("draft_round", "int"),
    Field("draft_pick", "int", ("draft_pick", "draft_number", "draft_overall")),
)

PLAYERS = Dataset(
    "players",
    "Players",
    ("core.players", "core.player"),
    (
        Field("player_id", "string", required=True),
        Field("player_name", "string", _PLAYER_NAMES, required=True),
        *PROFILE_FIELDS,
    ),
)

PLAYER_WEEKS = Dataset(
    "player_stats",
    "Player week stats",
    ("core.player_week_stats",),
    (
        Field("player_id", "string", required=True),
        Field("player_name", "string", _PLAYER_NAMES, required=True),
        Field(
            "team_code",
            "string",
            ("recent_team", "team", "team_abbr", "team_code"),
            required=True,
        ),
        Field("position", "string"),
        Field("season", "int", required=True),
        Field("season_type", "string", ("season_type", "game_type")),
        Field("week", "int", required=True),
        Field("passing_yards", "int"),
        Field("rushing_yards", "int"),
        Field("receiving_yards", "int"),
        Field("fantasy_points_ppr", "double"),
    ),
)

TEAM_WEEKS = Dataset(
    "team_week_stats",
    "Team week stats",
    ("core.team_week_stats",),
    (
        Field("team_code", "string", ("team", "team_abbr", "team_code"), required=True),
        Field("season", "int", required=True),
        Field("week", "int", required=True),
        Field("points_for", "int"),
        Field("points_against", "int"),
    ),
)

ROSTERS = Dataset(
    "rosters",
    "Rosters",
    ("core.rosters", "core.rosters_weekly", "core.roster"),
    (
        Field("player_id", "string", required=True),
        Field("player_name", "string", _PLAYER_NAMES),
        Field(
            "team_code",
            "string",
            ("team", "recent_team", "team_abbr", "team_code"),
            required=True,
        ),
        Field("position", "string"),
        Field("jersey_number", "int", ("jersey_number", "jersey_no")),
        Field("season", "int"),
        Field("week", "int"),
        Field("status", "string"),
    ),
)

# Play-by-play columns that have no aliases but are missing from older feeds.
_PLAY_NUMBERS = (
    "drive game_seconds_remaining yards_gained shotgun complete_pass interception fumble_lost sack first_down"
    " touchdown safety total_home_score total_away_score"
).split()
_PLAY_TEXTS = (
    "play_type td_team field_goal_result extra_point_result two_point_conv_result"
    " passer_player_id rusher_player_id receiver_player_id"
).split()

PLAYS = Dataset(
    "pbp",
    "Play-by-play",
    ("core.pbp", "core.play_by_play"),
    (
        Field("game_id", "string", required=True),
        Field("season", "int", ("season_year", "season"), required=True),
        Field("week", "int", required=True),
        Field("play_id", "bigint", ("play_id", "play_index")),
        Field("quarter", "int", ("qtr", "quarter")),
        Field("posteam", "string", ("posteam", "offense_team")),
        Field("down", "int"),
        Field("ydstogo", "int"),
        Field("yardline_100", "int"),
        Field(
            "description",
            "string",
            ("desc", "play_description", "play_desc", "description"),
            required=True,
        ),
        Field("epa", "double"),
        Field("home_team", "string", ("home_team", "home_team_abbr")),
        Field("away_team", "string", ("away_team", "away_team_abbr")),
        Field("season_type", "string", ("season_type", "game_type")),
        Field("defteam", "string", ("defteam", "defense_team")),
        *(Field(name, "int") for name in _PLAY_NUMBERS),
        *(Field(name, "string") for name in _PLAY_TEXTS),
        Field("wp", "double"),
        Field("wpa", "double"),
        Field("time_of_day", "timestamp_ntz"),
    ),
)

RUNS = Dataset(
    "ingest_runs",
    "Runs",
    ("audit.ingest_run",),
    (
        Field("run_id", "string"),
        Field("started_at", "timestamp_ntz", _AUDIT_TIMES),
        Field("component", "string"),
        Field("source", "string"),
        Field("outcome", "string"),
        Field("duration_ms", "bigint", ("duration_ms", "duration_millis")),
        Field("counts_json", "string", ("counts_json", "counts")),
        Field("error_class", "string"),
        Field("error_message", "string", ("error_message", "error")),
        Field("ended_at", "timestamp_ntz"),
        Field("params_json", "string"),
        Field("retry_count", "int"),
        Field("error_code", "string"),
    ),
)

TABLE_STATS = Dataset(
    "ingest_table_stats",
    "Table statistics",
    ("audit.ingest_table_stat",),
    (
        Field("stat_id", "string", ("stat_id", "id")),
        Field("run_id", "string"),
        Field("captured_at", "timestamp_ntz", _AUDIT_TIMES),
        Field("component", "string"),
        Field("source", "string"),
        Field("table_schema", "string"),
        Field("table_name", "string"),
        Field("table_fqn", "string"),
        Field("row_count", "bigint", ("row_count", "rows")),
        Field("previous_row_count", "bigint"),
        Field("delta_row_count", "bigint"),
        Field("note", "string"),
    ),
)

CORE_DATASETS = (GAMES, TEAMS, PLAYERS, PLAYER_WEEKS, TEAM_WEEKS, ROSTERS, PLAYS)


def conform_schema(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Map source columns to the dataset's logical fields, preserving other columns and all values.

    Each field maps to the first of its aliases present in ``df``, even if that column's values are null.
    Missing fields are added as typed nulls, tagged so ``has_fields`` can distinguish them from all-null columns.
    """
    columns = df.columns
    rename_map, missing_fields = {}, []
    for field in dataset.fields:
        candidates = field.candidates(columns)
        if not candidates:
            missing_fields.append(field)
        elif candidates[0] != field.name:
            rename_map[candidates[0]] = field.name

    # To avoid name collisions, drop any column that has a field's name but is not its source.
    conformed = df.drop(
        *rename_map.values(), *(field.name for field in missing_fields)
    ).withColumnsRenamed(rename_map)
    null_cols = [
        lit(None).cast(field.data_type).alias(field.name, metadata={"absent": True})
        for field in missing_fields
    ]
    return conformed.select("*", *null_cols)


def has_fields(conformed: DataFrame, *field_names: str) -> bool:
    """Return whether all of the given logical fields are backed by source columns."""
    return {
        field.name for field in conformed.schema if not field.metadata.get("absent")
    }.issuperset(field_names)


def table_path(warehouse: str, table_name: str) -> str:
    """Return the directory for a fully qualified table name such as ``core.game``."""
    return f"{warehouse}/{table_name.replace('.', '/', 1)}"


def list_tables(spark: SparkSession, warehouse: str) -> list[str]:
    """Return the fully qualified names of all tables in the warehouse."""
    store = Store(spark, warehouse)
    return [
        f"{schema}.{name}"
        for schema in SCHEMAS
        for name in store.visible(f"{warehouse}/{schema}")
        if store.visible(f"{warehouse}/{schema}/{name}", at_most=1)
    ]


def resolve_dataset_path(spark: SparkSession, data_dir: str, dataset: Dataset) -> str:
    """Return the path of the dataset's first existing candidate table.

    Falls back to ``<data_dir>/<name>.parquet`` if ``data_dir`` is not a warehouse or no candidate exists.
    """
    if table_exists(spark, f"{data_dir}/core"):
        for table in dataset.tables:
            if table_exists(spark, path := table_path(data_dir, table)):
                return path
    return f"{data_dir}/{dataset.name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset from a warehouse or plain directory and conform its schema. Raises if it is missing."""
    return conform_schema(
        read_table(spark, resolve_dataset_path(spark, data_dir, dataset)), dataset
    )


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the schedule plus any supplemental games from a secondary source, and conform the schema."""
    return conform_schema(
        with_supplemental_games(
            read_table(spark, resolve_dataset_path(spark, data_dir, GAMES)), data_dir
        ),
        GAMES,
    )


def find_dataset(spark: SparkSession, warehouse: str, dataset: Dataset) -> DataFrame:
    """Read the dataset's first existing warehouse table without conforming its schema.

    Several datasets come from optional feeds, so a missing one is not an error. It is returned as a DataFrame
    with no rows or columns, which conforms to an empty table with every field marked absent.
    """
    for table in dataset.tables:
        if table_exists(spark, path := table_path(warehouse, table)):
            return read_table(spark, path)
    return spark.range(0).drop("id")


def game_match_key(date_col: str, team_col: str, opponent_col: str) -> Column:
    """Build a join key for matching games across sources from the date and the unordered pair of teams.

    Codes are compared exactly. The key is null and never matches unless there is a date and two distinct,
    non-empty codes.
    """
    team = col(team_col)
    opponent = col(opponent_col)
    is_complete = (
        col(date_col).isNotNull() & (team != "") & (opponent != "") & (team != opponent)
    )
    sorted_teams = [
        least(team, opponent).alias("first_team"),
        greatest(team, opponent).alias("second_team"),
    ]
    return when(
        is_complete, struct(col(date_col).try_cast("date").alias("day"), *sorted_teams)
    )


def with_supplemental_games(schedule: DataFrame, data_dir: str) -> DataFrame:
    """Append preseason games from a secondary source to the schedule, if ``data_dir`` is a warehouse with any.

    Supplemental columns are renamed to match the schedule. Games that have since been added to the schedule
    itself are excluded to avoid double counting.
    """
    spark = schedule.sparkSession
    if not table_exists(spark, f"{data_dir}/core/preseason_game"):
        return schedule

    join_key = game_match_key("gameday", "home_team", "away_team").alias("_fixture")
    rename_map = {
        field.name: name
        for field in GAMES.fields
        for name in field.candidates(schedule.columns)[:1]
    }
    supplemental_games = (
        read_table(spark, f"{data_dir}/core/preseason_game")
        .select("*", join_key)
        .join(conform_schema(schedule, GAMES).select(join_key), "_fixture", "left_anti")
        .drop("_fixture")
        .withColumnsRenamed(rename_map)
    )
    return schedule.unionByName(supplemental_games, allowMissingColumns=True)
