"""Streaming jobs that maintain the scoring event, scoreboard, run health and provenance tables.

Each job reads Parquet files from ``arrivals_dir`` and returns its running query. By default it processes
all available files and stops, to be restarted by a scheduler; with an ``interval`` it keeps running.
Progress is checkpointed in ``<warehouse>/_checkpoints``, so a restarted job resumes where it stopped.

The feeds resend rows and correct games long after they were played, and late data must never be dropped.
The jobs therefore use no watermark, and state grows with the result. Use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) to keep state off the heap. Results are independent
of arrival order, batch size and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    format_string,
    lit,
    pmod,
    regexp_substr,
    struct,
    trunc,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from chalkline.functions.expressions import scoring_columns
from chalkline.operators.publishing import upsert
from chalkline.reports.operations import describe_landed_files

# Read schemas for each feed. Source files may contain additional columns.
PLAY_SCHEMA = """
    game_id string, play_id bigint, posteam string, defteam string, td_team string, touchdown int, safety int,
    field_goal_result string, extra_point_result string, two_point_conv_result string,
    total_home_score int, total_away_score int, time_of_day timestamp_ntz
"""
RUN_SCHEMA = (
    "component string, started_at timestamp_ntz, outcome string, retry_count int"
)
LANDED_FILE_SCHEMA = """
    local_path string, run_id string, source string, dataset string, url string, retrieved_at timestamp_ntz,
    content binary
"""


def stream_scoring_events(
    spark: SparkSession,
    arrivals_dir: str,
    warehouse: str,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each scoring event to ``core.live_scoring_event`` once, however often its play is sent."""
    plays = (
        spark.readStream.schema(PLAY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals_dir)
    )

    # Unlike dropDuplicates, an aggregation combines duplicate plays before the shuffle. In a stream,
    # current_timestamp() is the micro-batch timestamp, so an event is new if its min and max seen_at are equal.
    events = (
        plays.withColumns(
            {**scoring_columns(plays.columns), "seen_at": current_timestamp()}
        )
        .filter(col("scoring_type").isNotNull())
        .groupBy("game_id", "play_id", "scoring_type", "scoring_team", "points")
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    )

    # Each batch overwrites its own partition, so replaying a batch after a crash is idempotent.
    def write_new_events(batch_df: DataFrame, batch_id: int) -> None:
        new_events = batch_df.filter(col("is_new")).drop("is_new")
        new_events.write.mode("overwrite").parquet(
            f"{warehouse}/core/live_scoring_event/batch_id={batch_id}"
        )

    return (
        events.writeStream.outputMode("update")
        .foreachBatch(write_new_events)
        .option("checkpointLocation", f"{warehouse}/_checkpoints/live_scoring_event")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
    )


def stream_scoreboard(
    spark: SparkSession,
    arrivals_dir: str,
    warehouse: str,
    files_per_batch: int = 1000,
    interval: str | None = None,
    buckets: int = 1024,
) -> StreamingQuery:
    """Maintain one up-to-date row per game in ``core.live_scoreboard``.

    The score comes from the highest play ID seen, so a late play is counted but never reverts the score.
    Concurrent games share the season and week prefix of their IDs. The table is partitioned by that prefix,
    so a batch rewrites the current week's rows rather than the full history. IDs in any other format are
    hashed into ``buckets`` partitions; never change that number for an existing table.
    """
    plays = (
        spark.readStream.schema(PLAY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals_dir)
    )

    has_score = (
        col("total_home_score").isNotNull() & col("total_away_score").isNotNull()
    )
    score_struct = struct(
        col("play_id").alias("last_play_id"),
        col("total_home_score").alias("home_score"),
        col("total_away_score").alias("away_score"),
    )
    season_week = regexp_substr("game_id", lit(r"^\d{4}_[A-Z]*\d+(?=_)"))
    bucket = coalesce(
        season_week, format_string("other_%d", pmod(F.hash("game_id"), buckets))
    )
    scoreboard = (
        plays.groupBy("game_id")
        .agg(
            count("*").alias("rows_seen"),
            F.max("time_of_day").alias("last_seen_at"),
            F.max(when(has_score, score_struct)).alias("board"),
        )
        .select(
            "game_id", "rows_seen", "last_seen_at", "board.*", bucket.alias("bucket")
        )
    )

    # Each batch contains full rows rather than deltas, so replaying it after a crash is idempotent.
    def upsert_batch(changed_games: DataFrame, batch_id: int) -> None:
        # Repartition to discard the aggregation's sort order, which prevents cache reuse in Spark 4.1.
        updates = changed_games.repartition("bucket", "game_id").persist()
        upsert(updates, f"{warehouse}/core/live_scoreboard", ["game_id"], "bucket")
        updates.unpersist()

    return (
        scoreboard.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{warehouse}/_checkpoints/live_scoreboard")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
    )


def stream_run_health(
    spark: SparkSession,
    arrivals_dir: str,
    warehouse: str,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each job's run, failure and retry counts over a sliding window in ``audit.run_health``.

    A seven-day window starts every day at midnight UTC. Windows are written while they are still open, and a
    batch rewrites only the month partitions that contain an updated window.
    """
    runs = (
        spark.readStream.schema(RUN_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals_dir)
    )

    health_metrics = (
        runs.groupBy(window("started_at", "7 days", "1 day"), "component")
        .agg(
            count("*").alias("runs"),
            count_if(col("outcome") == "ok").alias("ok_runs"),
            count_if(col("outcome") == "fail").alias("failed_runs"),
            F.sum("retry_count").alias("retries"),
        )
        .select(
            col("window.start").alias("window_start"),
            "component",
            "runs",
            "ok_runs",
            "failed_runs",
            "retries",
        )
        .withColumns(
            {
                "success_rate": col("ok_runs") / col("runs"),
                "month": trunc("window_start", "month"),
            }
        )
    )

    def upsert_batch(changed_windows: DataFrame, batch_id: int) -> None:
        upsert(
            changed_windows.persist(),
            f"{warehouse}/audit/run_health",
            ["window_start", "component"],
            "month",
        )
        changed_windows.unpersist()

    return (
        health_metrics.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{warehouse}/_checkpoints/run_health")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
    )


def stream_source_file_log(
    spark: SparkSession,
    arrivals_dir: str,
    warehouse: str,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the provenance of each fetched file to ``audit.live_source_file`` as it lands.

    Files not fetched by a run have no provenance. Landed files are immutable, so entries are deduplicated by path.
    """
    landed_files = (
        spark.readStream.schema(LANDED_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals_dir)
    )

    fetched_files = landed_files.dropna(subset=["run_id", "source", "dataset", "url"])
    log_entries = describe_landed_files(fetched_files).dropDuplicates(["local_path"])

    # The file sink commits each batch's files to its metadata log, so readers never see output from a failed batch.
    return (
        log_entries.writeStream.format("parquet")
        .option("checkpointLocation", f"{warehouse}/_checkpoints/live_source_file")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start(f"{warehouse}/audit/live_source_file")
    )
