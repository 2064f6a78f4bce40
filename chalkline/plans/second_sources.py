"""Integration of secondary sources: scores, weather and external player IDs.

The primary feeds always take precedence. Secondary sources confirm or enrich them, and conflicting or
unmatched records are quarantined with a reason code.

Lookup tables grow with the data, so none has a broadcast hint. Those that were just grouped by their
join key get a rebalance hint, because Spark only splits a skewed key if both sides come from a shuffle.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    current_timestamp,
    explode,
    from_json,
    hour,
    inline,
    json_array_length,
    lit,
    lower,
    make_dt_interval,
    size,
    struct,
    to_date,
    upper,
    when,
)

from chalkline.operators.components import connected_components
from chalkline.operators.publishing import Layout, overwrite_table, replace_table
from chalkline.scratch import ensure_checkpoint_dir, new_scratch_path
from chalkline.sources.datasets import (
    GAMES,
    PLAYERS,
    PLAYER_WEEKS,
    ROSTERS,
    resolve_dataset_path,
    read_dataset,
)
from chalkline.sources.landing import parse_text, read_csv_records, read_documents
from chalkline.sources.tables import read_table

SCOREBOARD_EVENT_SCHEMA = (
    "id string, date string, status string,"
    " home struct<team: string, score: int>, away struct<team: string, score: int>"
)
WEATHER_TYPES = {
    "station_id": "string",
    "stadium_id": "string",
    "observed_at": "timestamp_ntz",
    "temp_c": "double",
    "wind_kmh": "int",
}

# Sources have no common game ID, so games are joined on date, home team and away team.
FIXTURE_KEY = ["gameday", "home_team", "away_team"]


def result_reconciliation(
    spark: SparkSession, data_dir: str, landing_dir: str, warehouse: str
) -> DataFrame:
    """Reconcile the schedule's final scores with the JSON scoreboards under ``<landing_dir>/scoreboard``.

    A game is ``confirmed`` if the secondary source reports only the matching score, ``unconfirmed`` if it reports
    none, and otherwise a ``conflict``. Overwrites ``audit.result_check`` with all verdicts,
    ``audit.quarantine_game_result`` with the conflicts and ``audit.quarantine_scoreboard_file`` with malformed files.
    """
    games = read_dataset(spark, data_dir, GAMES)

    # Spark's JSON parser stops after the first value. Wrapping the text in an array forces it to parse the whole file.
    is_valid_json = json_array_length(concat(lit("["), "text", lit(",0]"))).eqNullSafe(
        2
    )
    raw_events = from_json(
        "text", "events array<string>", {"allowSingleQuotes": "false"}
    )["events"]
    ensure_checkpoint_dir(spark)
    files = (
        read_documents(spark, f"{landing_dir}/scoreboard", ".json")
        .select(
            "local_path", is_valid_json.alias("is_json"), raw_events.alias("events")
        )
        .checkpoint()
    )
    malformed_files = files.filter(~col("is_json")).select(
        concat(lit("scoreboard/"), "local_path").alias("source_file"),
        lit("invalid_json").alias("reason_code"),
        current_timestamp().alias("discovered_at"),
    )
    overwrite_table(
        malformed_files.hint("rebalance"),
        f"{warehouse}/audit/quarantine_scoreboard_file",
    )

    # Parse each event separately, because a single malformed value would otherwise null the file's entire array.
    events = (
        files.filter(col("is_json"))
        .select(explode("events").alias("event"))
        .select(from_json("event", SCOREBOARD_EVENT_SCHEMA).alias("event"))
        .filter(col("event.status") == "final")
    )
    reported_scores = (
        events.select(
            parse_text(col("event.date"), "date").alias("gameday"),
            col("event.home.team").alias("home_team"),
            col("event.away.team").alias("away_team"),
            col("event.home.score").alias("home_score"),
            col("event.away.score").alias("away_score"),
        )
        .dropna()
        .distinct()
        .groupBy(*FIXTURE_KEY)
        .agg(
            count("*").alias("reports"),
            when(count("*") == 1, F.min("home_score")).alias("other_home_score"),
            when(count("*") == 1, F.min("away_score")).alias("other_away_score"),
        )
    )

    result_cols = ["game_id", *FIXTURE_KEY, "home_score", "away_score"]
    is_match = (col("other_home_score") == col("home_score")) & (
        col("other_away_score") == col("away_score")
    )
    verdict = (
        when(col("reports") == 0, "unconfirmed")
        .when(is_match, "confirmed")
        .otherwise("conflict")
    )
    reconciled = (
        games.filter(lower("status") == "final")
        .dropna(subset=["home_score", "away_score"])
        .select(*result_cols)
        .distinct()
        .join(reported_scores.hint("rebalance"), FIXTURE_KEY, "left")
        .fillna({"reports": 0})
        .select(
            *result_cols,
            "reports",
            "other_home_score",
            "other_away_score",
            verdict.alias("verdict"),
        )
    )
    result_checks = overwrite_table(reconciled, f"{warehouse}/audit/result_check")
    reason_code = when(col("reports") > 1, "contradictory_reports").otherwise(
        "different_score"
    )
    conflicts = result_checks.filter(col("verdict") == "conflict").withColumns(
        {"reason_code": reason_code, "discovered_at": current_timestamp()}
    )
    overwrite_table(conflicts, f"{warehouse}/audit/quarantine_game_result")
    return result_checks


def kickoff_weather(spark: SparkSession, data_dir: str, landing_dir: str) -> DataFrame:
    """Summarize each game's stadium weather from one hour before kickoff to three hours after.

    Readings are the valid records in ``<landing_dir>/weather/*.csv``. ``kickoff_temp_c`` is the temperature
    observed closest to kickoff; ties are broken by the earlier reading, then by the lower value.
    """
    games = read_dataset(spark, data_dir, GAMES)
    records = read_csv_records(spark, landing_dir, "weather", WEATHER_TYPES)

    is_valid_time = col("kickoff").rlike(r"\A([01]\d|2[0-3]):[0-5]\d\z")
    kickoff_ts = concat(col("gameday").cast("string"), lit(" "), "kickoff").try_cast(
        "timestamp_ntz"
    )
    games = games.select(
        "game_id", "stadium_id", when(is_valid_time, kickoff_ts).alias("kickoff_utc")
    )

    # Implement the range join as an equi-join on stadium and hourly bucket. Kickoffs are distinct and on whole
    # minutes, so a reading matches at most 300 of them, regardless of how many games a stadium has.
    kickoff_buckets = (
        games.select("stadium_id", "kickoff_utc")
        .dropna()
        .distinct()
        .withColumn("offset", explode(lit([-1, 0, 1, 2, 3])))
        .withColumn("moment", col("kickoff_utc") + make_dt_interval(hours="offset"))
        .select(
            "stadium_id",
            "kickoff_utc",
            to_date("moment").alias("day"),
            hour("moment").alias("hour"),
        )
    )
    readings = (
        records.filter(size("checks_failed") == 0)
        .select(*WEATHER_TYPES)
        .distinct()
        .withColumns({"day": to_date("observed_at"), "hour": hour("observed_at")})
    )

    time_since_kickoff = col("observed_at") - col("kickoff_utc")
    one_hour = make_dt_interval(hours=lit(1))
    proximity_sort_key = struct(
        F.abs(time_since_kickoff).alias("distance"), "observed_at", "temp_c"
    )
    weather = (
        readings.join(kickoff_buckets, ["stadium_id", "day", "hour"])
        .filter(time_since_kickoff.between(-one_hour, one_hour * 3))
        .groupBy("stadium_id", "kickoff_utc")
        .agg(
            count("*").alias("readings"),
            F.min(when(col("temp_c").isNotNull(), proximity_sort_key))["temp_c"].alias(
                "kickoff_temp_c"
            ),
            F.min("temp_c").alias("min_temp_c"),
            F.max("wind_kmh").alias("max_wind_kmh"),
        )
    )
    return (
        games.join(weather.hint("rebalance"), ["stadium_id", "kickoff_utc"], "left")
        .fillna({"readings": 0})
        .select(
            "game_id",
            "kickoff_utc",
            "readings",
            "kickoff_temp_c",
            "min_temp_c",
            "max_wind_kmh",
        )
    )


def player_identities(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Resolve player IDs that share an external ID, directly or transitively, to a single entity.

    The ``entity_id`` is the smallest of the entity's player IDs. Overwrites and returns
    ``core.player_identity``. Also overwrites ``core.entity_external_id``, which maps each external
    ID to its entity.
    """
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    players = read_table(spark, resolve_dataset_path(spark, data_dir, PLAYERS))

    # Link players that share an external ID to one anchor player rather than pairwise, so a widely shared ID
    # adds only one edge per record. Most IDs belong to a single player and produce no edges.
    external_ids = players.select("player_id", inline("external_ids"))
    external_ids = external_ids.filter(
        (col("source") != "") & (col("external_id") != "")
    )
    anchors = external_ids.groupBy("source", "external_id").agg(
        F.min("player_id").alias("anchor"),
        (F.min("player_id") != F.max("player_id")).alias("is_shared"),
    )
    edges = external_ids.join(
        anchors.filter(col("is_shared")).hint("rebalance"), ["source", "external_id"]
    ).select(col("player_id").alias("a"), col("anchor").alias("b"))

    nodes = (
        players.select("player_id")
        .distinct()
        .join(
            connected_components(edges).toDF("player_id", "component"),
            "player_id",
            "left",
        )
        .withColumn("component", coalesce("component", "player_id"))
        .checkpoint()
    )
    entities = nodes.groupBy("component").agg(
        F.min("player_id").alias("entity_id"), count("*").alias("player_ids")
    )
    identities = nodes.join(entities.hint("rebalance"), "component").select(
        "player_id", "entity_id", "player_ids"
    )
    replace_table(identities, f"{warehouse}/core/player_identity")

    stored = read_table(spark, f"{warehouse}/core/player_identity")
    id_map = anchors.join(stored, col("anchor") == col("player_id")).select(
        "source", "external_id", "entity_id"
    )
    replace_table(id_map, f"{warehouse}/core/entity_external_id")
    return stored


def player_game_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    source: str = "player_stats_feed",
) -> DataFrame:
    """Map each distinct weekly statistics row to its game, its entity and its roster position as of that week.

    Rows do not identify a game, so each is matched to the only game between its two teams that week. The verdict is
    the first match among ``unknown_player``, ``unknown_game``, ``conflict`` (another row has the same entity, game
    and team) and ``mapped``. Mapped rows overwrite ``core.player_game``, with all their statistics and lineage
    columns; the rest overwrite ``audit.quarantine_player_game``. Returns the verdicts.
    """
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    snapshot = resolve_dataset_path(spark, data_dir, PLAYER_WEEKS)
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    games = read_dataset(spark, data_dir, GAMES)
    rosters = read_dataset(spark, data_dir, ROSTERS)
    entities = player_identities(spark, data_dir, warehouse).select(
        "player_id", "entity_id"
    )

    def build_fixture_key(team_col: str, opponent_col: str) -> dict[str, Column]:
        is_sorted = col(team_col) <= col(opponent_col)
        return {
            "fixture_side": when(is_sorted, col(team_col)).otherwise(col(opponent_col)),
            "fixture_other_side": when(is_sorted, col(opponent_col)).otherwise(
                col(team_col)
            ),
            "fixture_season": col("season"),
            "fixture_week": col("week"),
            "fixture_type": upper("season_type"),
        }

    game_lookup = (
        games.dropna(subset=["season", "week", "season_type", "home_team", "away_team"])
        .groupBy(
            *(
                expr.alias(name)
                for name, expr in build_fixture_key("home_team", "away_team").items()
            )
        )
        .agg(
            when(F.min("game_id") == F.max("game_id"), F.min("game_id")).alias(
                "game_id"
            )
        )
    )
    # Keeping one roster entry per week bounds the size of each stint's array. Searching it avoids a range join.
    stint_key = ["player_id", "season", "team_code"]
    stints = (
        rosters.filter((col("position") != "") & col("week").isNotNull())
        .groupBy(*stint_key, "week")
        .agg(F.min("position").alias("position"))
        .groupBy(*stint_key)
        .agg(collect_list(struct("week", "position")).alias("listings"))
    )
    # Look up the entity and roster entries once per stint, so the wide weekly rows get both from a single join.
    # That join is null-safe, because a row without a season or team still maps to an entity.
    lookup = (
        player_weeks.select(*stint_key)
        .distinct()
        .join(entities, "player_id", "left")
        .join(stints, stint_key, "left")
    )
    stint_join_condition = [
        col(f"weekly.{name}").eqNullSafe(col(f"played.{name}")) for name in stint_key
    ]
    fixture_key = build_fixture_key("team_code", "opponent_team")
    as_of_roster_entry = array_max(
        F.filter("listings", lambda entry: entry["week"] <= col("week"))
    )
    enriched = (
        player_weeks.distinct()
        .withColumnRenamed("game_id", "reported_game_id")
        .alias("weekly")
        .join(lookup.alias("played"), stint_join_condition, "left")
        .select("weekly.*", "entity_id", "listings")
        .withColumn("roster_position", as_of_roster_entry["position"])
        .drop("listings")
        .join(
            game_lookup.hint("rebalance"),
            [expr == col(name) for name, expr in fixture_key.items()],
            "left",
        )
        .drop(*fixture_key)
        .checkpoint()
    )

    fact_key = ["season", "game_id", "team_code", "entity_id"]
    conflicts = (
        enriched.dropna(subset=fact_key)
        .groupBy(*fact_key)
        .count()
        .filter(col("count") > 1)
    )
    # Materialize the conflicts so Spark knows their size and can broadcast a small result instead of shuffling.
    scratch_path = new_scratch_path(spark, "conflicts")
    conflicts.hint("rebalance").write.parquet(scratch_path)
    verdict = (
        when(col("entity_id").isNull(), "unknown_player")
        .when(col("game_id").isNull(), "unknown_game")
        .when(col("count").isNotNull(), "conflict")
        .otherwise("mapped")
    )
    classified = (
        enriched.join(
            spark.read.schema(conflicts.schema).parquet(scratch_path), fact_key, "left"
        )
        .withColumn("verdict", verdict)
        .withColumnRenamed("team_code", "recent_team")
        .drop("count")
        .checkpoint()
    )
    # The lineage columns are constant, so add them only after the shuffle and sort.
    lineage = {
        "source": lit(source),
        "source_snapshot": lit(snapshot),
        "retrieved_at": lit(datetime.now(UTC)),
    }
    is_mapped = col("verdict") == "mapped"
    layout = Layout(spread="as_read")
    mapped = (
        classified.filter(is_mapped)
        .drop("verdict")
        .hint("rebalance", "season")
        .sortWithinPartitions("season")
    )
    replace_table(
        mapped.withColumns(lineage),
        f"{warehouse}/core/player_game",
        by_season=True,
        layout=layout,
    )
    rejected = classified.filter(~is_mapped).withColumnRenamed("verdict", "reason_code")
    overwrite_table(
        rejected.hint("rebalance").withColumns(lineage),
        f"{warehouse}/audit/quarantine_player_game",
    )

    player_week_cols = [
        "season",
        "season_type",
        "week",
        "player_id",
        "recent_team",
        "fantasy_points_ppr",
    ]
    return classified.select(
        *player_week_cols, "entity_id", "game_id", "roster_position", "verdict"
    )
