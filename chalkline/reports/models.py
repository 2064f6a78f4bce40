"""Fitted models: team ratings, pass probability, and weekly fantasy projections.

The two predictive models train on the seasons before the target season, and use only features available
before the snap or week being predicted. Both are linear, so MLlib fits them and their coefficients are
then applied as a plain column expression, which needs no vectors and stays in whole-stage codegen.
"""

from itertools import count

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    struct,
    tanh,
    trim,
    upper,
    when,
)

from chalkline.functions.expressions import NOT_BLANK
from chalkline.operators.ordered import with_preceding_aggregates
from chalkline.reports.plays import deduplicate_plays
from chalkline.scratch import ensure_checkpoint_dir, working_folder
from chalkline.sources.datasets import PLAYS, read_dataset, read_games

AVERAGE_RATING = 100
# Regularization: every team is treated as if it had also tied this many games against an average opponent.
PRIOR_GAMES = 4

FANTASY_POSITIONS = ("QB", "RB", "FB", "WR", "TE", "K", "P", "LB")


# Team ratings


def team_ratings(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-5
) -> DataFrame:
    """Rate every team in every season by its scoring margins, adjusted for strength of schedule.

    A team's strength is its rating minus the average, and solves

        strength * (games + PRIOR_GAMES) = margin_total + the sum of its opponents' strengths.

    This gives one sparse linear system per season. All are solved together by conjugate gradients with a
    Jacobi (diagonal) preconditioner; fixed-point iteration would converge slowly for teams with many games. In
    the Chronopoulos-Gear variant, each iteration is one join, one aggregation and one write, which also collects
    the inner products. The matrix is diagonally dominant by ``PRIOR_GAMES`` in every row, so every rating's
    error is within ``tolerance`` once the maximum absolute residual divided by ``PRIOR_GAMES`` is.
    """
    games = read_games(spark, data_dir)

    home = col("home_team")
    away = col("away_team")
    home_margin = col("home_score") - col("away_score")
    both_sides = array(
        struct(
            home.alias("team_code"), away.alias("opponent"), home_margin.alias("margin")
        ),
        struct(
            away.alias("team_code"),
            home.alias("opponent"),
            (-home_margin).alias("margin"),
        ),
    )
    ensure_checkpoint_dir(spark)
    matchups = (
        games.filter(
            (lower("status") == "final")
            & home.rlike(NOT_BLANK)
            & away.rlike(NOT_BLANK)
            & (home != away)
        )
        .select(
            "game_id", "season", "home_team", "away_team", "home_score", "away_score"
        )
        .dropna()
        .distinct()
        .select("season", inline(both_sides))
        .groupBy("season", "team_code", "opponent")
        .agg(F.count("*").alias("games"), F.sum("margin").alias("margin_total"))
        .checkpoint()
    )

    team_keys = ["season", "team_code"]
    residual = col("residual")
    correction = residual / (col("games") + PRIOR_GAMES)
    state = (
        matchups.groupBy(*team_keys)
        .agg(F.sum("games").alias("games"), F.sum("margin_total").alias("margin_total"))
        .withColumn("residual", col("margin_total").cast("double"))
        .withColumns(
            dict.fromkeys(["strength", "direction", "direction_effect"], lit(0.0))
        )
    )
    passthrough_aggs = [
        F.max(name).alias(name) for name in state.columns if name not in team_keys
    ]
    prev_gamma, alpha = float("inf"), 1.0

    with working_folder(spark, "ratings") as scratch_dir:
        for iteration in count():
            # Each *_effect column is a matrix-vector product: the matrix times a change in strengths.
            corrections = state.select(
                "season",
                col("team_code").alias("opponent"),
                correction.alias("correction"),
            )
            # Force a sort-merge join: the default broadcast would collect every team on the driver in each iteration.
            opponent_terms = matchups.join(
                corrections.hint("merge"), ["season", "opponent"]
            ).select(*team_keys, (col("games") * col("correction")).alias("pull"))
            state = (
                state.unionByName(opponent_terms, allowMissingColumns=True)
                .groupBy(*team_keys)
                .agg(
                    *passthrough_aggs,
                    (F.max(residual) - F.sum("pull")).alias("correction_effect"),
                )
            )

            # Writing to Parquet truncates the lineage and, unlike a checkpoint, resets Spark's growing size estimate.
            # Each iteration reads only the previous one's output, so alternate between two paths.
            metrics = Observation()
            state.observe(
                metrics,
                F.max(F.abs(residual)).alias("largest"),
                F.sum(correction * residual).alias("energy"),
                F.sum(correction * col("correction_effect")).alias("curvature"),
            ).write.mode("overwrite").parquet(f"{scratch_dir}/{iteration % 2}")
            state = spark.read.schema(state.schema).parquet(
                f"{scratch_dir}/{iteration % 2}"
            )
            max_residual, gamma, delta = map(
                metrics.get.get, ["largest", "energy", "curvature"]
            )
            if (max_residual or 0) / PRIOR_GAMES <= tolerance:
                rating = AVERAGE_RATING + col("strength")
                return state.select(
                    *team_keys, "games", "margin_total", rating.alias("rating")
                ).checkpoint()

            beta = gamma / prev_gamma
            prev_gamma, alpha = gamma, gamma / (delta - beta * gamma / alpha)
            state = state.withColumns(
                {
                    "direction": correction + beta * col("direction"),
                    "direction_effect": col("correction_effect")
                    + beta * col("direction_effect"),
                }
            ).withColumns(
                {
                    "strength": col("strength") + alpha * col("direction"),
                    "residual": residual - alpha * col("direction_effect"),
                }
            )


# Pass or run


def play_call_model(
    spark: SparkSession, data_dir: str, season: int = 2024
) -> DataFrame:
    """Predict the pass probability for each snap of ``season``, by logistic regression on earlier seasons.

    The features are down, distance, field position, formation, game clock and pre-snap score. Missing
    inputs are imputed with typical values. Without training data the probability is 0.5.
    """
    plays = read_dataset(spark, data_dir, PLAYS)

    situation_cols = [
        "season",
        "play_type",
        "down",
        "ydstogo",
        "yardline_100",
        "shotgun",
        "game_seconds_remaining",
    ]
    side = when(col("posteam") == col("home_team"), 1).when(
        col("posteam") == col("away_team"), -1
    )
    plays = plays.withColumns(
        {"side": side, "home_lead": col("total_home_score") - col("total_away_score")}
    )
    deduped = deduplicate_plays(plays, [*situation_cols, "side", "home_lead"])
    # A play's score already includes its outcome, so take the lead from the previous play to avoid leakage.
    deduped = with_preceding_aggregates(
        deduped, ["game_id"], ["play_id"], last={"lead_before": col("home_lead")}
    )

    distance = least(greatest(coalesce("ydstogo", lit(10)), lit(1)), lit(30))
    lead = coalesce(col("lead_before") * col("side"), lit(0))
    seconds_left = coalesce("game_seconds_remaining", lit(1500))
    features = {
        "shotgun": coalesce((col("shotgun") == 1).cast("double"), lit(0.5)),
        **{f"down_{down}": col("down") == down for down in (2, 3, 4)},
        "distance": distance,
        "log_distance": log(distance),
        "near_goal": coalesce("yardline_100", lit(50)) <= 10,
        "lead": tanh(lead / 14),
        "late_lead": when(seconds_left <= 900, tanh(lead / 7)).otherwise(0),
        "two_minute_drill": seconds_left % 1800 <= 120,
    }
    ensure_checkpoint_dir(spark)
    snaps = (
        deduped.filter(
            col("play_type").isin("pass", "run")
            & col("down").isNotNull()
            & (col("season") <= season)
        )
        .select(
            "game_id",
            "play_id",
            "season",
            (col("play_type") == "pass").alias("is_pass"),
            *(expr.cast("double").alias(name) for name, expr in features.items()),
        )
        .checkpoint()
    )
    training = snaps.filter(col("season") < season).withColumn(
        "label", col("is_pass").cast("double")
    )

    log_odds = lit(0.0)
    if not training.isEmpty():
        # Many snaps share the same features and label, so train on distinct rows weighted by their counts.
        weighted = (
            training.groupBy("label", *features)
            .agg(F.count("*").alias("snaps"))
            .checkpoint()
        )
        regression = LogisticRegression(
            weightCol="snaps", regParam=1e-3, maxIter=30, tol=1e-4
        )
        model = regression.fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                weighted
            )
        )
        coefficients = zip(features, model.coefficients.toArray().tolist(), strict=True)
        log_odds = model.intercept + sum(
            col(name) * coef for name, coef in coefficients
        )

    # Clip the probability away from 0 and 1, however imbalanced the training data.
    probability = least(greatest(1 / (1 + exp(-log_odds)), lit(0.001)), lit(0.999))
    target_snaps = snaps.filter(col("season") == season)
    return target_snaps.select(
        "game_id", "play_id", "is_pass", probability.alias("pass_probability")
    )


# Fantasy points


def fantasy_projection(
    spark: SparkSession, data_dir: str, season: int = 2024
) -> DataFrame:
    """Return projected and actual fantasy points for each player and regular-season week of ``season``.

    A ridge regression on earlier seasons combines a player's career mean and recent form with a position
    baseline. Players with less history are shrunk more toward the baseline, so new players also get a
    projection. Without training data the projection is 0.
    """
    player_weeks = spark.read.parquet(f"{data_dir}/player_stats.parquet")

    # Deduplicate to one row per player and week, so the number of weeks bounds each player's window partition.
    is_finite = F.abs("fantasy_points_ppr") < float("inf")
    weeks = (
        player_weeks.filter(
            (col("season_type") == "REG") & (col("season") <= season) & is_finite
        )
        .dropna(subset=["player_id", "week"])
        .groupBy("player_id", "season", "week")
        .agg(
            F.max("fantasy_points_ppr").alias("actual_points"),
            F.max(upper(trim("position"))).alias("position"),
        )
    )

    window = Window.partitionBy("player_id").orderBy("season", "week")
    career_window = window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = window.rowsBetween(-4, -1)
    weeks = weeks.withColumns(
        {
            "trust": F.count("*").over(career_window)
            / (F.count("*").over(career_window) + 2),
            "career_mean": coalesce(avg("actual_points").over(career_window), lit(0.0)),
            "recent_mean": coalesce(avg("actual_points").over(recent_window), lit(0.0)),
        }
    )
    history_weight = col("trust")
    features = {
        "career": history_weight * col("career_mean"),
        "form": history_weight * col("recent_mean"),
    }
    for position in FANTASY_POSITIONS:
        is_position = col("position").eqNullSafe(position).cast("double")
        features |= {
            f"is_{position}": is_position,
            f"new_{position}": is_position * (1 - history_weight),
        }

    ensure_checkpoint_dir(spark)
    weeks = weeks.checkpoint().withColumns(features)
    training = weeks.filter(col("season") < season)

    projection = lit(0.0)
    if not training.isEmpty():
        # The normal-equation solver needs only a single pass over the training data.
        regression = LinearRegression(
            labelCol="actual_points", solver="normal", regParam=0.01
        )
        model = regression.fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                training
            )
        )
        coefficients = zip(features, model.coefficients.toArray().tolist(), strict=True)
        projection = model.intercept + sum(
            col(name) * coef for name, coef in coefficients
        )

    target_weeks = weeks.filter(col("season") == season)
    return target_weeks.select(
        "player_id", "week", "actual_points", projection.alias("projected_points")
    )
