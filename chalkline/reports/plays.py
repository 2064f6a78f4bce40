"""Play-by-play reports: scoring, lead changes, drives, win probability and efficiency.

Plays are the largest table, so every job here reads them once and shuffles only the columns it needs.
A game normally has a few hundred plays, but a malformed feed can assign a large share of all plays to one
game id. To handle this skew, the jobs aggregate before shuffling and process each game in play id ranges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from chalkline.functions.expressions import row_digest, scoring_columns
from chalkline.operators.ordered import find_run_starts, with_preceding_aggregates
from chalkline.reports.teams import with_team_name
from chalkline.sources.datasets import PLAYS, TEAMS, resolve_dataset_path, read_dataset
from chalkline.sources.tables import read_table

# Play columns included in each scoring event, with the data type to use when the feed lacks the column.
EVENT_CONTEXT = {
    "season": "int",
    "season_type": "string",
    "week": "int",
    "game_id": "string",
    "play_id": "bigint",
    "qtr": "int",
    "game_seconds_remaining": "int",
    "quarter_seconds_remaining": "int",
    "posteam": "string",
    "defteam": "string",
    "play_desc": "string",
    "home_score": "int",
    "away_score": "int",
}


def deduplicate_plays(plays: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the key and ``columns`` of each play, collapsing exact duplicates and dropping conflicting rows.

    There is no way to tell which conflicting row is correct, so all are dropped. Rows are compared by a hash
    of all their columns, so only the requested ones are shuffled. These are packed into one struct, which
    lets every consumer of the result share one scan and one shuffle.
    """
    return (
        plays.withColumn("digest", row_digest(plays, plays.columns))
        .groupBy("game_id", "play_id")
        .agg(
            (F.min("digest") == F.max("digest")).alias("is_settled"),
            first(struct(*columns)).alias("play"),
        )
        .filter(col("is_settled"))
        .select("game_id", "play_id", "play.*")
    )


def plays_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored play rows per season, as a quick check for missing seasons."""
    plays = read_dataset(spark, data_dir, PLAYS)
    return plays.groupBy("season").agg(count("*").alias("plays"))


# Scoring


def derive_scoring_events(plays: DataFrame) -> DataFrame:
    """Return one event per scoring play row, with its ``EVENT_CONTEXT``, scoring team, type and points.

    Home and away scores always come from the same column pair: the running totals if the feed has
    both, otherwise ``home_score`` and ``away_score``.
    """
    source_cols = plays.columns
    col_mapping = {
        name: name for name in EVENT_CONTEXT if name not in ("home_score", "away_score")
    }
    if "desc" in source_cols:
        col_mapping["play_desc"] = "desc"
    for home_col, away_col in [
        ("total_home_score", "total_away_score"),
        ("home_score", "away_score"),
    ]:
        if home_col in source_cols and away_col in source_cols:
            col_mapping |= {"home_score": home_col, "away_score": away_col}
            break

    context_cols = [
        (
            col(col_mapping[name])
            if col_mapping.get(name) in source_cols
            else lit(None).cast(data_type)
        ).alias(name)
        for name, data_type in EVENT_CONTEXT.items()
    ]
    scoring_cols = [
        expr.alias(name) for name, expr in scoring_columns(source_cols).items()
    ]
    return plays.select(*context_cols, *scoring_cols).filter(
        col("scoring_type").isNotNull()
    )


def scoring_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team, type and time of each scoring event. Requires no shuffle."""
    plays = read_table(spark, resolve_dataset_path(spark, data_dir, PLAYS))
    return derive_scoring_events(plays)


def scoring_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a compact scoring summary per game, with each team's running total.

    An extra point or two-point conversion is merged into the preceding event if that is a touchdown by
    the same team. Otherwise it remains a separate event, so no points are lost.
    """
    plays = read_dataset(spark, data_dir, PLAYS)
    teams = read_dataset(spark, data_dir, TEAMS)

    scoring_cols = scoring_columns(plays.columns)
    events = deduplicate_plays(
        plays.withColumns(scoring_cols), list(scoring_cols)
    ).dropna(subset=["scoring_type"])
    event_struct = struct("play_id", "scoring_team", "scoring_type")
    events = with_preceding_aggregates(
        events, ["game_id"], ["play_id"], last={"before": event_struct}
    )

    is_td_conversion = (
        col("scoring_type").isin("XP", "2P")
        & (col("before.scoring_type") == "TD")
        & (col("before.scoring_team") == col("scoring_team"))
    )
    scores = (
        events.withColumn("converts", coalesce(is_td_conversion, lit(False)))
        .withColumn(
            "play_id",
            when(col("converts"), col("before.play_id")).otherwise(col("play_id")),
        )
        .groupBy("game_id", "play_id", "scoring_team")
        .agg(
            F.max(when(~col("converts"), col("scoring_type"))).alias("scoring_type"),
            F.max(when(col("converts"), col("scoring_type"))).alias("conversion"),
            F.sum("points").cast("int").alias("points"),
        )
    )
    scores = with_preceding_aggregates(
        scores, ["game_id"], ["play_id"], total={"earlier_scores": lit(1)}
    )
    scores = with_preceding_aggregates(
        scores,
        ["game_id", "scoring_team"],
        ["play_id"],
        total={"earlier_points": col("points")},
    )

    return with_team_name(scores, teams, "game_id", "scoring_team").select(
        "game_id",
        (col("earlier_scores") + 1).cast("int").alias("seq"),
        "play_id",
        "scoring_team",
        "team_name",
        "scoring_type",
        "conversion",
        "points",
        (col("earlier_points") + col("points")).alias("team_total"),
    )


# Scoreboard


def _get_scores_by_play(plays: DataFrame) -> DataFrame:
    """Return ``home_score, away_score`` per play where both are non-null, taking the maximum over duplicates."""
    plays_with_scores = plays.dropna(subset=["total_home_score", "total_away_score"])
    return plays_with_scores.groupBy("game_id", "play_id").agg(
        F.max("total_home_score").alias("home_score"),
        F.max("total_away_score").alias("away_score"),
    )


def scoreboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive scoring events from score increases, for use when the scoring flags are unreliable.

    A game starts at 0-0. A decrease emits no event, but the next play is compared with the lower total.
    """
    plays = read_dataset(spark, data_dir, PLAYS)

    scores = with_preceding_aggregates(
        _get_scores_by_play(plays),
        ["game_id"],
        ["play_id"],
        last={"home_before": col("home_score"), "away_before": col("away_score")},
    )
    deltas = [
        struct(
            lit(side).alias("side"),
            (col(f"{side}_score") - coalesce(f"{side}_before", lit(0))).alias("points"),
        )
        for side in ("away", "home")
    ]
    increases = scores.select(
        "game_id", "play_id", "home_score", "away_score", inline(array(*deltas))
    ).filter(col("points") > 0)
    increases = with_preceding_aggregates(
        increases, ["game_id"], ["play_id", "side"], total={"earlier": lit(1)}
    )
    return increases.select(
        "game_id",
        (col("earlier") + 1).cast("int").alias("scoring_seq"),
        "play_id",
        "side",
        "points",
        col("home_score").alias("score_home_after"),
        col("away_score").alias("score_away_after"),
    )


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every play on which the lead changed from one team to the other.

    Taking the first lead of a game does not count, nor does the same team retaking the lead after a tie.
    """
    plays = read_dataset(spark, data_dir, PLAYS)

    plays_with_leader = (
        _get_scores_by_play(plays)
        .filter(col("home_score") != col("away_score"))
        .withColumn(
            "leader",
            when(col("home_score") > col("away_score"), "home").otherwise("away"),
        )
    )
    lead_starts = find_run_starts(plays_with_leader, ["game_id"], "play_id", "leader")
    return lead_starts.filter(col("earlier_runs") > 0).select(
        "game_id",
        col("earlier_runs").cast("int").alias("change_no"),
        "play_id",
        "leader",
        "home_score",
        "away_score",
        col("previous_start").alias("previous_lead_play_id"),
    )


def win_probability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home team's win probability per play and flag each game's biggest swing."""
    plays = read_dataset(spark, data_dir, PLAYS)

    # The feed reports win probability for the team in possession.
    home_wp = when(col("posteam") == col("home_team"), col("wp")).when(
        col("posteam") == col("away_team"), 1 - col("wp")
    )
    plays = plays.withColumn("home_wp", when(col("wp").between(0, 1), home_wp))
    curve = deduplicate_plays(
        plays, ["quarter", "game_seconds_remaining", "home_wp"]
    ).dropna(subset=["home_wp"])
    curve = with_preceding_aggregates(
        curve, ["game_id"], ["play_id"], last={"wp_before": col("home_wp")}
    )
    curve = curve.withColumn("swing", col("home_wp") - col("wp_before"))

    biggest_swings = (
        curve.dropna(subset=["swing"])
        .groupBy("game_id")
        .agg(min_by("play_id", struct(-F.abs("swing"), "play_id")).alias("play_id"))
        .withColumn("is_biggest_swing", lit(True))
    )
    return (
        curve.join(biggest_swings, ["game_id", "play_id"], "left")
        .fillna({"is_biggest_swing": False})
        .withColumnRenamed("quarter", "qtr")
        .drop("wp_before")
    )


# Drives and efficiency


def drive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each drive's start, end, length, time of possession and result from its snaps.

    Snaps are plays with a non-null down, which excludes kickoffs, conversions and marker rows.
    """
    plays = read_dataset(spark, data_dir, PLAYS)

    # The drive's result if this is its last play. A turnover returned for a touchdown counts as a turnover.
    drive_result = (
        when(col("safety") == 1, "SAFETY")
        .when(col("interception") == 1, "INT")
        .when(col("fumble_lost") == 1, "FUMBLE")
        .when(col("touchdown") == 1, "TD")
        .when(col("field_goal_result") == "made", "FG")
        .when(col("play_type") == "field_goal", "MISSED_FG")
        .when(col("play_type") == "punt", "PUNT")
        .when((col("down") == 4) & (col("first_down") == 0), "DOWNS")
        .when(col("quarter") == 2, "END_HALF")
        .when(col("quarter") >= 4, "END_GAME")
        .otherwise("UNKNOWN")
    )
    snap_cols = [
        "posteam",
        "quarter",
        "yardline_100",
        "game_seconds_remaining",
        "result",
    ]
    drives = (
        deduplicate_plays(
            plays.withColumn("result", drive_result),
            ["drive", "down", "yards_gained", *snap_cols],
        )
        .dropna(subset=["drive", "down"])
        .groupBy("game_id", "drive")
        .agg(
            min_by(struct(*snap_cols), "play_id").alias("opening"),
            max_by(struct(*snap_cols), "play_id").alias("closing"),
            count("*").alias("plays"),
            coalesce(F.sum("yards_gained"), lit(0)).alias("yards_gained"),
        )
    )
    elapsed_seconds = col("opening.game_seconds_remaining") - col(
        "closing.game_seconds_remaining"
    )
    return drives.select(
        "game_id",
        "drive",
        "opening.posteam",
        col("opening.quarter").alias("start_qtr"),
        col("opening.yardline_100").alias("start_yards_to_goal"),
        col("closing.quarter").alias("end_qtr"),
        col("closing.yardline_100").alias("end_yards_to_goal"),
        "plays",
        "yards_gained",
        elapsed_seconds.alias("time_of_possession_sec"),
        "closing.result",
    )


def team_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's pass and run statistics per game, with season rollup rows that have a null game id.

    A play is a success if it added expected points, and a drive reached the red zone if it had a snap
    within twenty yards of the goal.
    """
    plays = read_dataset(spark, data_dir, PLAYS)

    context_cols = ["season", "posteam", "drive", "down", "yardline_100", "play_type"]
    outcome_cols = [
        "yards_gained",
        "epa",
        "first_down",
        "sack",
        "interception",
        "fumble_lost",
    ]
    is_third_down = col("down") == 3
    drives = (
        deduplicate_plays(plays, context_cols + outcome_cols)
        .dropna(subset=["season", "down"])
        .filter(col("play_type").isin("pass", "run") & (col("posteam") != ""))
        .groupBy(col("posteam").alias("team_code"), "season", "game_id", "drive")
        .agg(
            count("*").alias("plays"),
            coalesce(F.sum("yards_gained"), lit(0)).alias("yards"),
            count("epa").alias("rated_plays"),
            count_if(col("epa") > 0).alias("successes"),
            count_if((col("interception") == 1) | (col("fumble_lost") == 1)).alias(
                "turnovers"
            ),
            count_if(col("sack") == 1).alias("sacks"),
            count_if(is_third_down).alias("third_downs"),
            count_if(is_third_down & (col("first_down") == 1)).alias("conversions"),
            F.min("yardline_100").alias("closest"),
        )
    )
    game_keys = ["team_code", "season", "game_id"]
    season_keys = ["team_code", "season"]
    return drives.groupingSets([game_keys, season_keys], *game_keys).agg(
        F.sum("plays").alias("plays"),
        F.sum("yards").alias("yards"),
        try_divide(F.sum("successes"), F.sum("rated_plays")).alias("success_rate"),
        F.sum("turnovers").alias("turnovers"),
        F.sum("sacks").alias("sacks"),
        try_divide(F.sum("conversions"), F.sum("third_downs")).alias("third_down_rate"),
        count_if(col("drive").isNotNull() & (col("closest") <= 20)).alias(
            "red_zone_drives"
        ),
    )


def player_game_advanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expected points added (EPA) and win probability added (WPA) per game and player.

    The passer, the rusher and the receiver of a play each get full credit for it.
    """
    plays = read_dataset(spark, data_dir, PLAYS)

    role_cols = {
        "pass": "passer_player_id",
        "rush": "rusher_player_id",
        "receive": "receiver_player_id",
    }
    role_structs = [
        struct(lit(role).alias("role"), col(column).alias("player_id"))
        for role, column in role_cols.items()
    ]
    player_plays = (
        deduplicate_plays(plays, ["epa", "wpa", *role_cols.values()])
        .select("game_id", "epa", "wpa", inline(array(*role_structs)))
        .filter(col("player_id").isNotNull())
    )
    epa = coalesce("epa", lit(0.0))
    return player_plays.groupBy("game_id", "player_id").agg(
        count("*").alias("credits"),
        *(
            F.sum(when(col("role") == role, epa).otherwise(0.0)).alias(f"epa_{role}")
            for role in role_cols
        ),
        F.sum(epa).alias("epa_total"),
        coalesce(F.sum("wpa"), lit(0.0)).alias("wpa_total"),
        avg((col("epa") > 0).cast("int")).alias("success_rate"),
    )


def passer_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each passer's per-game statistics from plays, including expected points added per dropback.

    A sack counts as a dropback but not as an attempt. Yards and touchdowns count only on completed
    passes, and touchdowns scored by the opposing team are excluded.
    """
    plays = read_dataset(spark, data_dir, PLAYS)

    context_cols = ["season", "week", "posteam", "passer_player_id"]
    outcome_cols = [
        "complete_pass",
        "sack",
        "interception",
        "touchdown",
        "td_team",
        "yards_gained",
        "epa",
    ]
    is_completion = col("complete_pass") == 1
    is_sack = col("sack").eqNullSafe(1)
    is_offensive_td = (col("touchdown") == 1) & coalesce(
        col("td_team") == col("posteam"), lit(True)
    )
    return (
        deduplicate_plays(plays, context_cols + outcome_cols)
        .filter(col("passer_player_id").isNotNull())
        .groupBy(col("passer_player_id").alias("player_id"), "game_id")
        .agg(
            F.min("season").alias("season"),
            F.min("week").alias("week"),
            count_if(~is_sack).alias("attempts"),
            count_if(is_completion).alias("completions"),
            coalesce(F.sum(when(is_completion, col("yards_gained"))), lit(0)).alias(
                "passing_yards"
            ),
            count_if(is_completion & is_offensive_td).alias("passing_tds"),
            count_if(col("interception") == 1).alias("interceptions"),
            count_if(is_sack).alias("sacks"),
            avg("epa").alias("epa_per_dropback"),
        )
    )


def epa_percentiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of expected points added for each team's passes and runs.

    Tasks build mergeable sketches, so a team's plays are never collected or sorted. Each percentile is
    an observed value with a rank error of at most about ``plays / accuracy``.
    """
    plays = read_dataset(spark, data_dir, PLAYS)

    # NaN sorts above infinity in Spark, so one comparison excludes both.
    is_finite = F.abs("epa") < float("inf")
    epa_stats = (
        plays.filter(
            col("play_type").isin("pass", "run") & (col("posteam") != "") & is_finite
        )
        .groupBy(col("posteam").alias("team_code"), "play_type")
        .agg(
            count("*").alias("plays"),
            percentile_approx("epa", [0.1, 0.5, 0.9], accuracy).alias("cuts"),
        )
    )
    percentile_cols = [
        col("cuts")[index].alias(name)
        for index, name in enumerate(["p10", "p50", "p90"])
    ]
    return epa_stats.select("team_code", "play_type", "plays", *percentile_cols)
