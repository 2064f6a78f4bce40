"""Data quality: pre-load quality gates, row-level validation with quarantine, and reconciliation checks.

A quality gate rejects an entire delivery. A row-level check quarantines individual rows. A reconciliation
check compares two tables that should agree. Jobs that write take a ``warehouse``; if it is omitted, they
write to a new scratch directory, which amounts to a dry run.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    desc,
    greatest,
    inline,
    lit,
    lower,
    size,
    struct,
    when,
)

from chalkline.functions.expressions import (
    NOT_BLANK,
    NULL_TEXT,
    YARD_METRICS,
    is_day_in_season,
    row_digest,
    scoring_columns,
)
from chalkline.operators.changes import PLAYER_WEEK_KEY
from chalkline.operators.logs import append_to_log
from chalkline.operators.ordered import with_preceding_aggregates
from chalkline.operators.publishing import overwrite_table
from chalkline.reports.plays import deduplicate_plays
from chalkline.scratch import new_scratch_path
from chalkline.sources.datasets import (
    GAMES,
    PLAYER_WEEKS,
    PLAYS,
    TEAM_WEEKS,
    read_dataset,
)
from chalkline.sources.tables import LoadRejected, read_delivery, read_table

# Quality gates


@dataclass(frozen=True)
class QualityGate:
    """Requirements that a staged delivery must meet before it is published.

    A delivery with fewer than ``min_rows`` rows is most likely an incomplete download. ``key`` lists the
    candidate columns for each key part in order of preference; a trailing ``None`` makes that part optional.
    """

    min_rows: int
    key: tuple[tuple[str | None, ...], ...]

    def find_key(self, columns: Sequence[str]) -> list[str] | None:
        """Return the key columns found in ``columns``, or ``None`` if a required key part is missing."""
        candidates = [
            [name for name in part if name is None or name in columns]
            for part in self.key
        ]
        return (
            [matches[0] for matches in candidates if matches[0]]
            if all(candidates)
            else None
        )

    def admit(
        self, table: str, columns: Sequence[str], rows: int, min_rows: int | None = None
    ) -> list[str]:
        """Validate the staged ``table`` and return its key columns, or raise ``LoadRejected``."""
        required_rows = self.min_rows if min_rows is None else min_rows
        if rows < required_rows:
            raise LoadRejected(
                "TOO_FEW_ROWS",
                f"{table} has {rows} rows, but a whole delivery has {required_rows} or more",
            )
        key_cols = self.find_key(columns)
        if key_cols is None:
            required_cols = ", ".join(
                " or ".join(part) for part in self.key if None not in part
            )
            raise LoadRejected(
                "MISSING_KEY_COLUMN", f"{table} needs the columns {required_cols}"
            )
        return key_cols


GAMES_GATE = QualityGate(1_000, (("game_id",),))
TEAMS_GATE = QualityGate(
    100, (("season",), ("team", "team_abbr", "abbr", "team_id", "gsis_abbr"))
)
PLAYS_GATE = QualityGate(10_000, (("game_id",), ("play_id",)))
PLAYER_WEEKS_GATE = QualityGate(
    10_000,
    (
        ("season",),
        ("season_type", "game_type", None),
        ("week", "game_id", None),
        ("player_id",),
    ),
)


def load_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered table has enough rows and its key columns, without loading it.

    The team-week feed is validated against the gate for player statistics, which it resembles, to show that
    a file routed to the wrong load would be rejected.
    """
    gates = {
        "games": GAMES_GATE,
        "teams": TEAMS_GATE,
        "pbp": PLAYS_GATE,
        "player_stats": PLAYER_WEEKS_GATE,
        "team_week_stats": PLAYER_WEEKS_GATE,
    }
    gate_results = []
    for dataset, gate in gates.items():
        staged = read_delivery(spark, f"{data_dir}/{dataset}.parquet")
        key_cols = gate.find_key(staged.columns)
        gate_results.append(
            staged.agg(
                lit(dataset).alias("dataset"),
                count("*").alias("staged_rows"),
                lit(gate.min_rows).cast("bigint").alias("min_rows"),
                (count("*") >= gate.min_rows).alias("size_ok"),
                lit(",".join(key_cols) if key_cols else None)
                .cast("string")
                .alias("key_columns"),
            )
        )
    passed = col("size_ok") & col("key_columns").isNotNull()
    return reduce(DataFrame.unionByName, gate_results).withColumn("passed", passed)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated keys that would fail a load of games, plays, scoring events or player weeks."""
    games = read_dataset(spark, data_dir, GAMES)
    plays = read_dataset(spark, data_dir, PLAYS)
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)

    scoring_events = plays.withColumns(scoring_columns(plays.columns)).filter(
        col("scoring_type").isNotNull()
    )
    datasets = {
        "games": (games, ["game_id"]),
        "pbp": (plays, ["season", "game_id", "play_id"]),
        "scoring_event": (
            scoring_events,
            ["season", "game_id", "play_id", "scoring_type"],
        ),
        "player_stats": (player_weeks, PLAYER_WEEK_KEY),
    }
    duplicate_dfs = []
    for dataset, (df, key_cols) in datasets.items():
        # Group by the typed key columns. Only duplicate keys are cast to strings.
        row_key = concat_ws(
            "|",
            *(coalesce(col(name).cast("string"), lit(NULL_TEXT)) for name in key_cols),
        )
        duplicate_dfs.append(
            df.groupBy(*key_cols)
            .agg(count("*").alias("copies"))
            .filter(col("copies") > 1)
            .select(lit(dataset).alias("dataset"), row_key.alias("row_key"), "copies")
        )
    return reduce(DataFrame.unionByName, duplicate_dfs)


# Row-level checks


def split_valid_and_rejected(
    rows: DataFrame, keys: Sequence[str], lacks_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split a delivery into valid rows, deduplicated by key, and rejected rows with a ``reason_code``.

    The reason is ``missing_key`` where ``lacks_key``, a predicate on the key columns, is true, and
    ``conflicting_rows`` for every row of a key whose rows are not all identical. Comparisons are null-safe.
    Rejected rows are not deduplicated.
    """
    spark = rows.sparkSession

    # Most keys are complete and unique, and the rest can be found from keys and row hashes alone. Materializing
    # them gives Spark size statistics, so it can broadcast a small result instead of shuffling the delivery.
    reason_code = when(lacks_key, "missing_key").when(
        col("lowest") != col("highest"), "conflicting_rows"
    )
    flagged_keys = (
        rows.select(*keys, row_digest(rows, rows.columns).alias("digest"))
        .groupBy(*keys)
        .agg(
            count("*").alias("copies"),
            F.min("digest").alias("lowest"),
            F.max("digest").alias("highest"),
        )
        .filter(lacks_key | (col("copies") > 1))
        .select(struct(*keys).alias("_key"), reason_code.alias("reason_code"))
    )
    scratch_path = new_scratch_path(spark, "doubtful-keys")
    flagged_keys.write.parquet(scratch_path)
    flagged_keys = spark.read.schema(flagged_keys.schema).parquet(scratch_path)

    # Wrap the key in a struct to make the joins null-safe.
    keyed_rows = rows.withColumn("_key", struct(*keys))
    flagged_rows = keyed_rows.join(flagged_keys, "_key").drop("_key")
    deduplicated = (
        flagged_rows.filter(col("reason_code").isNull()).drop("reason_code").distinct()
    )
    valid_rows = (
        keyed_rows.join(flagged_keys, "_key", "left_anti")
        .drop("_key")
        .unionByName(deduplicated)
    )
    return valid_rows, flagged_rows.filter(col("reason_code").isNotNull())


def quarantine_player_weeks(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Split weekly player statistics into valid and quarantined rows, and return the quarantined rows.

    Valid rows overwrite ``stg.player_stats_accepted``. The rest overwrite ``audit.quarantine_player_week``
    with all their columns and a list of failed checks. Every row is written to exactly one of the two tables.
    """
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    snapshot_path = f"{data_dir}/player_stats.parquet"
    player_weeks = read_delivery(spark, snapshot_path)

    # Wrap the key in a struct to make the join null-safe. Aggregating and joining, rather than counting over
    # a window, avoids sending all duplicates of a key to a single task.
    keyed_rows = player_weeks.withColumn("key", struct(*PLAYER_WEEK_KEY))
    duplicates = (
        keyed_rows.groupBy("key")
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = overwrite_table(
        duplicates, f"{warehouse}/stg/player_stats_repeated_key"
    )

    checks = {
        "missing_key": col("player_id").isNull() | col("season").isNull(),
        "duplicate_key": col("copies").isNotNull(),
        "completions": col("completions") > col("attempts"),
        "field_goals": col("fg_made") > col("fg_att"),
        "extra_points": col("pat_made") > col("pat_att"),
        "negative_yards": (col("passing_yards") < 0) | (col("receiving_yards") < 0),
    }
    failures = array_compact(
        array(*(when(is_invalid, name) for name, is_invalid in checks.items()))
    )
    checked = keyed_rows.join(duplicates, "key", "left").select(
        *player_weeks.columns, failures.alias("checks_failed")
    )

    valid_rows = checked.filter(size("checks_failed") == 0).drop("checks_failed")
    overwrite_table(valid_rows, f"{warehouse}/stg/player_stats_accepted")
    rejected_rows = (
        checked.filter(size("checks_failed") > 0)
        .withColumn("reason_code", col("checks_failed")[0])
        .withColumns(
            {
                "source_snapshot": lit(snapshot_path),
                "discovered_at": current_timestamp(),
            }
        )
    )
    quarantine = overwrite_table(
        rejected_rows.hint("rebalance"), f"{warehouse}/audit/quarantine_player_week"
    )
    return quarantine.select(*PLAYER_WEEK_KEY, "reason_code", "checks_failed")


def quality_check_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the game and play checks, append the results to ``audit.check_history`` and return the pass rates.

    Games: the ID is unique, the teams differ, and the date falls between August and February of its
    season. Plays: the key is unique, the game is in the schedule, and within a quarter the time remaining
    never exceeds that of an earlier play.
    """
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    run_id = run_id or str(uuid4())
    games = read_dataset(spark, data_dir, GAMES)
    plays = read_dataset(spark, data_dir, PLAYS)

    def build_check(name: str, is_applicable: Column, is_invalid: Column) -> Column:
        checked_count = when(is_applicable, col("copies")).otherwise(0)
        failed_count = when(is_applicable & is_invalid, col("copies")).otherwise(0)
        return struct(
            lit(name).alias("check_name"),
            checked_count.alias("checked"),
            failed_count.alias("failed"),
        )

    # The rebalance hint lets Spark split skewed partitions in the joins below if one game ID dominates.
    game_id_counts = (
        games.groupBy("game_id").agg(count("*").alias("game_rows")).hint("rebalance")
    )
    same_teams = col("home_team") == col("away_team")
    in_season = is_day_in_season()
    game_checks = array(
        build_check("game_unique", lit(True), col("game_rows") > 1),
        build_check("teams_differ", same_teams.isNotNull(), same_teams),
        build_check("gameday_plausible", in_season.isNotNull(), ~in_season),
    )
    game_check_counts = (
        games.join(game_id_counts, "game_id")
        .withColumn("copies", lit(1))
        .select("season", inline(game_checks))
    )

    # Pre-aggregate duplicate rows, which reduces each key to its few distinct clock readings.
    clock_readings = (
        plays.groupBy(
            "game_id",
            "play_id",
            "season",
            "quarter",
            col("game_seconds_remaining").alias("clock"),
        )
        .agg(count("*").alias("copies"))
        .withColumn(
            "is_repeated",
            F.sum("copies").over(Window.partitionBy("game_id", "play_id")) > 1,
        )
    )
    # Order by clock descending within a play, so a play never fails against its own readings.
    clock_readings = with_preceding_aggregates(
        clock_readings,
        ["game_id", "quarter"],
        ["play_id", desc("clock")],
        minimum={"lowest": col("clock")},
    )
    play_checks = array(
        build_check("play_unique", lit(True), col("is_repeated")),
        build_check("game_known", lit(True), col("game_rows").isNull()),
        build_check("clock_order", col("has_clock"), col("clock_rose")),
    )
    play_check_counts = (
        clock_readings.groupBy(
            "game_id",
            "season",
            "is_repeated",
            (col("quarter").isNotNull() & col("clock").isNotNull()).alias("has_clock"),
            (col("clock") > col("lowest")).alias("clock_rose"),
        )
        .agg(F.sum("copies").alias("copies"))
        .join(game_id_counts, "game_id", "left")
        .select("season", inline(play_checks))
    )

    results = (
        game_check_counts.unionByName(play_check_counts)
        .groupBy("season", "check_name")
        .agg(F.sum("checked").alias("checked"), F.sum("failed").alias("failed"))
        .filter(col("checked") > 0)
        .withColumn("pass_rate", 1 - col("failed") / col("checked"))
        .withColumns({"run_id": lit(run_id), "checked_at": current_timestamp()})
    )
    append_to_log(results, f"{warehouse}/audit/check_history")

    history = read_table(spark, f"{warehouse}/audit/check_history")
    return history.filter(col("run_id") == run_id).drop("run_id", "checked_at")


# Reconciliation checks


def score_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile each game's scoring plays and scoreboard with its final score in the schedule.

    The verdict is ``no_result`` unless the schedule has exactly one final result, ``ok`` if the summed play
    points and the last scoreboard both match it and the total score never decreased, otherwise ``conflict``.
    Overwrites ``audit.score_check`` with all verdicts and ``audit.quarantine_game_score`` with the conflicts.
    """
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    plays = read_dataset(spark, data_dir, PLAYS)
    games = read_dataset(spark, data_dir, GAMES)

    home_score = col("total_home_score")
    away_score = col("total_away_score")
    total_score = home_score.cast("bigint") + away_score
    plays = plays.withColumns(scoring_columns(plays.columns))
    play_scores = deduplicate_plays(
        plays, ["scoring_team", "points", "total_home_score", "total_away_score"]
    )
    play_scores = with_preceding_aggregates(
        play_scores, ["game_id"], ["play_id"], last={"on_board_before": total_score}
    )
    team_scores = play_scores.groupBy("game_id", "scoring_team").agg(
        F.sum("points").alias("points"),
        F.max(
            when(total_score.isNotNull(), struct("play_id", home_score, away_score))
        ).alias("last_board"),
        count_if(total_score < col("on_board_before")).alias("falls"),
    )

    result_cols = ["home_team", "away_team", "home_score", "away_score"]
    final_scores = (
        games.filter(lower("status") == "final")
        .dropna(subset=result_cols)
        .groupBy("game_id")
        .agg(
            F.min(struct(*result_cols)).alias("result"),
            F.max(struct(*result_cols)).alias("other"),
        )
        .filter(col("result") == col("other"))
        .select("game_id", "result.*")
    )

    def sum_event_points(side: str) -> Column:
        team_points = when(col("scoring_team") == col(f"{side}_team"), col("points"))
        return F.sum(team_points.when(col(f"{side}_team").isNotNull(), 0)).alias(
            f"event_{side}"
        )

    def differs_from_final_score(prefix: str) -> Column:
        matches = [
            col(f"{prefix}_{side}").eqNullSafe(col(f"{side}_score"))
            for side in ("home", "away")
        ]
        return ~(matches[0] & matches[1])

    failures = array(
        when(differs_from_final_score("event"), "event_points"),
        when(differs_from_final_score("board"), "final_board"),
        when(~col("monotonic"), "board_fell"),
    )
    verdict = when(col("home_score").isNull(), "no_result").when(
        size("checks_failed") == 0, "ok"
    )
    reconciled = (
        team_scores.join(final_scores, "game_id", "left")
        .groupBy("game_id", "home_score", "away_score")
        .agg(
            sum_event_points("home"),
            sum_event_points("away"),
            F.max("last_board")["total_home_score"].alias("board_home"),
            F.max("last_board")["total_away_score"].alias("board_away"),
            (F.sum("falls") == 0).alias("monotonic"),
        )
        .withColumn("checks_failed", array_compact(failures))
        .withColumn("verdict", verdict.otherwise("conflict"))
    )
    score_checks = overwrite_table(reconciled, f"{warehouse}/audit/score_check")
    conflicts = score_checks.filter(col("verdict") == "conflict").withColumns(
        {"reason_code": col("checks_failed")[0], "discovered_at": current_timestamp()}
    )
    overwrite_table(conflicts, f"{warehouse}/audit/quarantine_game_score")
    return score_checks.drop("checks_failed")


def player_stat_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly player yardage that disagrees with the plays, with a verdict of ``differs`` or ``missing``.

    A completed pass is credited to its passer and receiver, and a run to its rusher. Only players
    credited with a play are checked, because many games have statistics but no play-by-play.
    """
    plays = read_dataset(spark, data_dir, PLAYS)
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)

    is_complete_pass = col("complete_pass") == 1
    player_by_metric = {
        "passing_yards": when(is_complete_pass, col("passer_player_id")),
        "receiving_yards": when(is_complete_pass, col("receiver_player_id")),
        "rushing_yards": col("rusher_player_id"),
    }
    attributions = [
        struct(lit(metric).alias("metric"), player.alias("player_id"))
        for metric, player in player_by_metric.items()
    ]
    required_cols = ["season", "season_type", "week", "yards_gained", "complete_pass"]
    required_cols += ["passer_player_id", "receiver_player_id", "rusher_player_id"]
    play_yards = (
        deduplicate_plays(plays, required_cols)
        .select(
            "season",
            "season_type",
            "week",
            "yards_gained",
            inline(array(*attributions)),
        )
        .dropna(subset=PLAYER_WEEK_KEY)
        .groupBy(*PLAYER_WEEK_KEY, "metric")
        .agg(coalesce(F.sum("yards_gained"), lit(0)).alias("play_yards"))
    )
    reported_stats = player_weeks.groupBy(*PLAYER_WEEK_KEY).agg(
        *(F.max(name).alias(name) for name in YARD_METRICS)
    )

    reported_yards = coalesce(
        *(when(col("metric") == name, col(name)) for name in YARD_METRICS)
    )
    return (
        play_yards.join(reported_stats, PLAYER_WEEK_KEY, "left")
        .select(
            *PLAYER_WEEK_KEY,
            "metric",
            "play_yards",
            reported_yards.alias("reported_yards"),
        )
        .filter(~col("play_yards").eqNullSafe(col("reported_yards")))
        .withColumn(
            "verdict",
            when(col("reported_yards").isNull(), "missing").otherwise("differs"),
        )
    )


def team_week_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team weeks where the external team-week feed disagrees with the schedule's final scores.

    Team totals prefer the feed over the schedule, so this indicates how reliable they are. A team code can
    have several games in a week, so games and feed rows are matched on score. The verdict is the first match
    among ``differs`` (a game has no feed row and a feed row matches no game), ``not_in_feed``,
    ``not_in_schedule`` and ``repeated`` (all scores match, but the feed has extra duplicates).
    """
    games = read_dataset(spark, data_dir, GAMES)
    team_weeks = read_dataset(spark, data_dir, TEAM_WEEKS)

    team_week_key = ["team_code", "season", "week"]
    score_cols = ["points_for", "points_against"]
    team_score_structs = [
        struct(
            col(f"{side}_team").alias("team_code"),
            col(f"{side}_score").alias("points_for"),
            col(f"{opponent_side}_score").alias("points_against"),
        )
        for side, opponent_side in [("home", "away"), ("away", "home")]
    ]
    schedule_scores = (
        games.filter(lower("status") == "final")
        .dropna(subset=["home_score", "away_score"])
        .select("game_id", "season", "week", inline(array(*team_score_structs)))
        .distinct()
        .select(*team_week_key, *score_cols, lit(True).alias("is_game"))
    )

    n_games = col("games")
    n_feed_rows = col("feed_rows")
    has_unmatched_games = col("unmatched_games") > 0
    has_unmatched_rows = col("unmatched_rows") > 0
    verdict = (
        when(has_unmatched_games & has_unmatched_rows, "differs")
        .when(has_unmatched_games, "not_in_feed")
        .when(has_unmatched_rows, "not_in_schedule")
        .when(col("repeated_rows") > 0, "repeated")
    )
    return (
        schedule_scores.unionByName(
            team_weeks.select(*team_week_key, *score_cols, lit(False).alias("is_game"))
        )
        .dropna(subset=team_week_key)
        .filter(col("team_code").rlike(NOT_BLANK))
        .groupBy(*team_week_key, *score_cols)
        .agg(
            count_if("is_game").alias("games"),
            count_if(~col("is_game")).alias("feed_rows"),
        )
        .groupBy(*team_week_key)
        .agg(
            F.sum(n_games).alias("games"),
            F.sum(n_feed_rows).alias("feed_rows"),
            F.sum(greatest(n_games - n_feed_rows, lit(0))).alias("unmatched_games"),
            F.sum(when(n_games == 0, n_feed_rows).otherwise(0)).alias("unmatched_rows"),
            F.sum(
                when(n_games.between(1, n_feed_rows), n_feed_rows - n_games).otherwise(
                    0
                )
            ).alias("repeated_rows"),
        )
        .withColumn("verdict", verdict)
        .filter(col("verdict").isNotNull())
    )
