"""Ingestion monitoring: recent runs, lineage, reliability, outages, freshness and row count drops.

Functions that take ``(spark, data_dir)`` are the jobs and read an archived audit trail from that
directory. Those that take DataFrames also serve the pages of a live warehouse.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    length,
    lit,
    row_number,
    sha2,
    sort_array,
    split_part,
    struct,
    to_date,
    try_divide,
    when,
)

from chalkline.operators.ordered import with_preceding_aggregates
from chalkline.sources.datasets import (
    RUNS,
    TABLE_STATS,
    conform_schema,
    has_fields,
    read_dataset,
)
from chalkline.sources.tables import table_exists

# Runs


def get_latest_runs(runs: DataFrame, limit: int = 25) -> DataFrame:
    """Return the latest conformed runs, including unfinished ones, with their ``rank``."""
    newest_first = [desc("started_at"), asc_nulls_last("component"), "run_id"]
    # The unpartitioned window is safe because it is applied after the limit.
    return (
        runs.orderBy(*newest_first)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*newest_first)).alias("rank"),
            "run_id",
            "started_at",
            "component",
            "source",
            "outcome",
            "duration_ms",
            "counts_json",
            "error_class",
            "error_message",
        )
    )


def latest_runs(spark: SparkSession, data_dir: str, limit: int = 25) -> DataFrame:
    """Return the latest runs with their outcome, counts and error. The result is empty before the first load."""
    runs_path = f"{data_dir}/ingest_runs.parquet"
    runs = (
        spark.read.parquet(runs_path)
        if table_exists(spark, runs_path)
        else spark.range(0)
    )
    return get_latest_runs(conform_schema(runs, RUNS), limit)


def describe_landed_files(landed_files: DataFrame) -> DataFrame:
    """Return the provenance of completed files, batch or streaming, replacing content with size and SHA-256."""
    return landed_files.filter(~col("local_path").endswith(".tmp")).select(
        "local_path",
        sha2("local_path", 256).alias("file_id"),
        "run_id",
        "source",
        "dataset",
        "url",
        "retrieved_at",
        sha2("content", 256).alias("sha256"),
        length("content").cast("bigint").alias("size_bytes"),
    )


def build_run_lineage(
    runs: DataFrame, source_files: DataFrame, table_stats: DataFrame
) -> DataFrame:
    """Return every run with arrays of its ``files``, sorted by dataset, and ``table_stats``, sorted by table."""
    file_struct = struct("dataset", "local_path", "size_bytes", "sha256")
    sortable_file = struct(
        col("dataset").isNull().alias("lacks_dataset"), file_struct.alias("entry")
    )
    files_by_run = (
        source_files.filter(col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(sort_array(collect_list(sortable_file))["entry"].alias("files"))
    )

    stat_struct = struct(
        "table_fqn", "row_count", "previous_row_count", "delta_row_count", "note"
    )
    sortable_stat = struct("table_fqn", "stat_id", stat_struct.alias("entry"))
    stats_by_run = table_stats.groupBy("run_id").agg(
        sort_array(collect_list(sortable_stat))["entry"].alias("table_stats")
    )
    return (
        runs.select("run_id", "started_at", "component", "source", "outcome")
        .join(files_by_run, "run_id", "left")
        .join(stats_by_run, "run_id", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("files", "table_stats")}
        )
    )


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run with the files it fetched and the tables it loaded. Contents are hashed before the shuffle."""
    runs = spark.read.parquet(f"{data_dir}/ingest_runs.parquet")
    landed_files = spark.read.parquet(f"{data_dir}/landed_files.parquet")
    table_stats = spark.read.parquet(f"{data_dir}/ingest_table_stats.parquet")
    return build_run_lineage(runs, describe_landed_files(landed_files), table_stats)


def run_reliability(
    spark: SparkSession, data_dir: str, now: str = "2025-01-01 00:00:00"
) -> DataFrame:
    """Compute success rate, partial rate, retries per run and data freshness for each job and source.

    Freshness is the time from the end of the latest successful run to ``now``, a UTC timestamp. ``now`` is
    a parameter so that the report for a past day can be reproduced.
    """
    runs = spark.read.parquet(f"{data_dir}/ingest_runs.parquet")

    succeeded = col("outcome") == "ok"
    data_age = lit(now).cast("timestamp_ntz") - col("latest_success_at")
    return (
        runs.groupBy("component", "source")
        .agg(
            count("*").alias("runs"),
            (count_if(succeeded) / count("*")).alias("success_rate"),
            (count_if(col("outcome") == "partial") / count("*")).alias("partial_rate"),
            (F.sum("retry_count") / count("*")).alias("retry_pressure"),
            F.max(when(succeeded, col("ended_at"))).alias("latest_success_at"),
        )
        .withColumn("freshness_seconds", data_age.cast("bigint"))
    )


def run_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every outage per job and source, with the time from its first failure to the next success.

    An outage is a sequence of consecutive failed runs. Partial and unfinished runs neither start nor end one.
    """
    runs = spark.read.parquet(f"{data_dir}/ingest_runs.parquet")

    job_keys = ["component", "source"]
    failed = col("outcome") == "fail"
    outcomes = runs.filter(col("outcome").isin("ok", "fail")).select(
        *job_keys, "started_at", "run_id", "outcome"
    )
    # Gaps and islands: an outage's failures and the success that ends it share the same count of prior successes.
    with_success_counts = with_preceding_aggregates(
        outcomes,
        job_keys,
        ["started_at", "run_id"],
        stretch=to_date("started_at"),
        total={"earlier_successes": (~failed).cast("int")},
    )
    outages = (
        with_success_counts.groupBy(*job_keys, "earlier_successes")
        .agg(
            F.min(when(failed, struct("started_at", "run_id"))).alias("first_failure"),
            count_if(failed).alias("failed_runs"),
            F.min(when(~failed, col("started_at"))).alias("recovered_at"),
        )
        .filter(col("failed_runs") > 0)
    )
    return outages.select(
        col("first_failure.run_id").alias("first_run_id"),
        *job_keys,
        col("first_failure.started_at").alias("failed_at"),
        "failed_runs",
        "recovered_at",
        (col("recovered_at") - col("first_failure.started_at"))
        .cast("bigint")
        .alias("recovery_seconds"),
    )


# Tables


def get_latest_table_stats(table_stats: DataFrame) -> DataFrame:
    """Return the latest conformed statistics row for each table, keyed by ``fqn``.

    Older audit trails identify a table by ``table_schema`` and ``table_name``, newer ones by ``table_fqn``.
    If neither is present, the result is empty.
    """
    if has_fields(table_stats, "table_schema", "table_name"):
        with_fqn = table_stats.withColumn(
            "fqn", concat("table_schema", lit("."), "table_name")
        )
    else:
        with_fqn = table_stats.withColumns(
            {
                "fqn": col("table_fqn"),
                "table_schema": split_part("table_fqn", lit("."), lit(1)),
                "table_name": split_part("table_fqn", lit("."), lit(2)),
            }
        )
    # The statistics are skewed toward a few tables, but each task shuffles only its latest row per table.
    latest_window = Window.partitionBy("fqn").orderBy(
        desc("captured_at"), desc("stat_id")
    )
    return (
        with_fqn.filter(col("fqn").isNotNull())
        .withColumn("place", row_number().over(latest_window))
        .filter(col("place") == 1)
        .select(
            "fqn",
            "table_schema",
            "table_name",
            col("captured_at").alias("started_at"),
            "component",
            "source",
            "row_count",
            "delta_row_count",
            "note",
        )
    )


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time, row count and row count delta of each table's latest load."""
    table_stats = read_dataset(spark, data_dir, TABLE_STATS)
    return get_latest_table_stats(table_stats).drop("component", "source")


def find_row_count_drops(table_stats: DataFrame, runs: DataFrame) -> DataFrame:
    """Return statistics flagged as ``empty`` or ``shrunk``, with the fraction of rows lost and the run's details."""
    row_count = col("row_count")
    previous_count = col("previous_row_count")
    flagged = table_stats.select(
        "run_id",
        "stat_id",
        "table_fqn",
        "captured_at",
        when(row_count == 0, "empty")
        .when(row_count < previous_count, "shrunk")
        .alias("warning"),
        row_count,
        previous_count,
        try_divide(previous_count - row_count, previous_count).alias("lost_share"),
    ).filter(col("warning").isNotNull())
    return flagged.join(
        runs.select("run_id", "component", "source", "outcome"), "run_id", "left"
    ).drop("run_id")


def shrink_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that left a table empty or smaller than before, which usually indicates truncated source data."""
    table_stats = spark.read.parquet(f"{data_dir}/ingest_table_stats.parquet")
    runs = spark.read.parquet(f"{data_dir}/ingest_runs.parquet")
    return find_row_count_drops(table_stats, runs)
