"""The audit trail for every load: its run, the files it read and the tables it wrote.

Parquet rows cannot be updated, so a run is logged as two events in ``audit.run_event``, a start and a
finish. ``current_runs`` merges those with the stored registry ``audit.ingest_run`` to give one row per
run. A load that crashes before logging its finish event has a null outcome.

Each delivery is also copied byte for byte to a unique, timestamped path in the raw zone, ``<warehouse>/raw``.
Loads read that snapshot, so the data they publish is the data that was hashed and logged.

All timestamps are UTC, stored without a time zone.
"""

import json
import posixpath
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    current_timestamp,
    from_json,
    inline,
    json_array_length,
    lit,
    nullif,
    sha2,
    struct,
    trunc,
    when,
)

from chalkline.functions.expressions import NOT_BLANK
from chalkline.operators.logs import (
    FILE_BYTES,
    append_records,
    append_to_log,
    compact_log,
)
from chalkline.operators.publishing import overwrite_table, upsert
from chalkline.scratch import ensure_checkpoint_dir
from chalkline.sources.datasets import (
    RUNS,
    TABLE_STATS,
    conform_schema,
    find_dataset,
    table_path,
)
from chalkline.sources.landing import (
    resolve_arrow_path,
    hash_files,
    list_files,
    parse_text,
    read_lines,
)
from chalkline.sources.run_events import runs_from_events_sql
from chalkline.sources.tables import INTERNAL_PATH_PATTERN, read_table, table_exists

OUTCOMES = ("ok", "partial", "fail")

RUN_COLUMNS = [column.name for column in RUNS.fields]

RUN_EVENT_SCHEMA = pa.schema(
    {
        "event": pa.string(),
        "run_id": pa.string(),
        "at": pa.timestamp("us"),
        "component": pa.string(),
        "source": pa.string(),
        "params_json": pa.string(),
        "outcome": pa.string(),
        "retry_count": pa.int32(),
        "counts_json": pa.string(),
        "error_class": pa.string(),
        "error_code": pa.string(),
        "error_message": pa.string(),
    }
)

TABLE_STAT_SCHEMA = pa.schema(
    {
        "stat_id": pa.string(),
        "run_id": pa.string(),
        "table_fqn": pa.string(),
        "captured_at": pa.timestamp("us"),
        "row_count": pa.int64(),
        "previous_row_count": pa.int64(),
        "delta_row_count": pa.int64(),
        "note": pa.string(),
    }
)

SOURCE_FILE_SCHEMA = """
    file_id string, run_id string, source string, dataset string, url string, local_path string,
    retrieved_at timestamp_ntz, sha256 string, size_bytes bigint, raw_snapshot string, raw_path string
"""

# The three logs that grow with every load, each mapped to its most common filter column.
AUDIT_LOGS = {
    "audit.run_event": "run_id",
    "audit.ingest_source_file": "run_id",
    "audit.ingest_table_stat": "table_fqn",
}


# Writing the audit trail


@dataclass
class Run:
    """The state and metrics of one load attempt. The outcome defaults to ``fail`` until explicitly set."""

    component: str
    source: str | None
    params: Mapping
    run_id: str = field(default_factory=lambda: str(uuid4()))
    outcome: str = "fail"
    error: Exception | None = None
    retry_count: int = 0
    counts: dict = field(default_factory=dict)
    table_stats: list[dict] = field(default_factory=list)
    is_started: bool = False

    def wrote(
        self,
        table_fqn: str,
        rows: int,
        previous_rows: int | None = None,
        note: str | None = None,
    ) -> None:
        """Record row counts for a table the run wrote. Staging tables and initial loads have no previous count."""
        self.table_stats.append(
            {
                "stat_id": str(uuid4()),
                "run_id": self.run_id,
                "table_fqn": table_fqn,
                "captured_at": datetime.now(UTC),
                "row_count": rows,
                "previous_row_count": previous_rows,
                "delta_row_count": (
                    None if previous_rows is None else rows - previous_rows
                ),
                "note": note,
            }
        )


def log_start(spark: SparkSession, warehouse: str, *runs: Run) -> None:
    """Log a start event for each run, with its parameters and the current time."""
    start_events = [
        {
            "event": "start",
            "run_id": run.run_id,
            "at": datetime.now(UTC),
            "component": run.component,
            "source": run.source,
            "params_json": json.dumps(
                run.params, separators=(",", ":"), ensure_ascii=False, default=str
            ),
        }
        for run in runs
    ]
    append_records(
        spark,
        pa.Table.from_pylist(start_events, RUN_EVENT_SCHEMA),
        f"{warehouse}/audit/run_event",
    )
    for run in runs:
        run.is_started = True


def log_finish(spark: SparkSession, warehouse: str, *runs: Run) -> None:
    """Append the runs' table statistics to ``audit.ingest_table_stat``, then log their finish events.

    An error's ``code`` attribute, if present, is stored as ``error_code``. Finishing a run that was never
    started raises ``LookupError``.
    """
    if invalid_outcomes := {run.outcome for run in runs} - set(OUTCOMES):
        raise ValueError(
            f"an outcome must be one of {OUTCOMES}, not {invalid_outcomes.pop()!r}"
        )
    # Only runs started by another process need to be looked up.
    unknown_ids = {run.run_id for run in runs if not run.is_started}
    if unknown_ids and table_exists(spark, f"{warehouse}/audit/run_event"):
        logged_df = read_table(spark, f"{warehouse}/audit/run_event").select("run_id")
        unknown_ids -= {
            row.run_id
            for row in logged_df.filter(col("run_id").isin(unknown_ids)).collect()
        }
    if unknown_ids:
        raise LookupError(f"no run with the id {unknown_ids.pop()} was started")

    if table_stats := [stat for run in runs for stat in run.table_stats]:
        records = pa.Table.from_pylist(table_stats, TABLE_STAT_SCHEMA)
        append_records(spark, records, f"{warehouse}/audit/ingest_table_stat")

    now = datetime.now(UTC)
    finish_events = [
        {
            "event": "finish",
            "run_id": run.run_id,
            "at": now,
            "outcome": run.outcome,
            "retry_count": run.retry_count,
            "counts_json": json.dumps(
                run.counts, separators=(",", ":"), ensure_ascii=False
            ),
            "error_class": run.error and type(run.error).__name__,
            "error_code": run.error and str(getattr(run.error, "code", "EXCEPTION")),
            "error_message": run.error and str(run.error),
        }
        for run in runs
    ]
    append_records(
        spark,
        pa.Table.from_pylist(finish_events, RUN_EVENT_SCHEMA),
        f"{warehouse}/audit/run_event",
    )


@contextmanager
def audited(spark: SparkSession, warehouse: str, run: Run) -> Iterator[Run]:
    """Log the start of ``run`` on entry and its finish on exit. Exceptions are recorded and re-raised."""
    log_start(spark, warehouse, run)
    try:
        yield run
    except Exception as error:
        run.outcome, run.error = "fail", error
        raise
    finally:
        log_finish(spark, warehouse, run)


# Delivered files and the raw zone


class Snapshot(NamedTuple):
    """A raw-zone copy of a delivery: its source path, its warehouse-relative path and its hashed files."""

    delivery: str
    raw_path: str
    files: DataFrame


class Receipt(NamedTuple):
    """Links a run to the ``part`` of a delivery it reads: a file, a directory or, by default, the whole delivery."""

    run: Run
    dataset: str
    origin_url: str | None = None
    part: str = ""


def is_within(subpath: str) -> Column:
    """Build a predicate matching the files at or under ``subpath`` in a delivery."""
    return (
        concat("local_path", lit("/")).startswith(f"{subpath}/")
        if subpath
        else lit(True)
    )


def list_delivered_files(
    spark: SparkSession, delivery: str, suffix: str | None = None
) -> DataFrame:
    """List a delivery's data files, repartitioned for parallel processing.

    With a ``suffix``, the delivery is a directory and all matching files are listed, including empty and hidden
    ones. Otherwise it is a Parquet file or table, and marker and checksum files are excluded.
    """
    path = concat(lit("/"), "local_path")
    if suffix:
        files_df = list_files(spark, delivery, recursive=False, missing_ok=True).filter(
            path.endswith(suffix)
        )
    else:
        is_data = path.endswith(".parquet") & ~path.rlike(INTERNAL_PATH_PATTERN.pattern)
        files_df = list_files(spark, delivery).filter(~path.rlike("/[_.]") | is_data)
    file_system, base_path, _ = resolve_arrow_path(delivery, spark)
    is_single_file = file_system.get_file_info(base_path).is_file
    return (
        files_df
        if is_single_file
        else files_df.repartition(spark.sparkContext.defaultParallelism, "local_path")
    )


def create_raw_snapshot(
    files: DataFrame, delivery: str, warehouse: str, dataset: str
) -> Snapshot:
    """Create a snapshot from the output of ``list_delivered_files``.

    Files are hashed and copied lazily, in a single pass, when the snapshot's ``files`` DataFrame is evaluated.
    """
    _, base_path, _ = resolve_arrow_path(delivery, files.sparkSession)
    name = posixpath.basename(base_path).lstrip("_.") or dataset
    raw_path = (
        f"raw/{dataset}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid4().hex[:8]}/{name}"
    )
    return Snapshot(
        base_path,
        raw_path,
        hash_files(files, delivery, copy_to=f"{warehouse}/{raw_path}").drop("content"),
    )


def log_snapshot(
    snapshot: Snapshot, warehouse: str, usages: Sequence[Receipt]
) -> list[dict]:
    """Append the files of each receipt to ``audit.ingest_source_file``, with their origin, size and SHA-256.

    ``local_path`` is where a file was delivered. ``raw_path`` is its copy, and ``raw_snapshot`` the file or folder
    that the run read, both within the warehouse. Returns for each receipt that ``snapshot``, the number of
    ``files``, their ``bytes``, and the ``sha256`` if there is just one.
    """
    raw_paths = [
        posixpath.join(snapshot.raw_path, usage.part).rstrip("/") for usage in usages
    ]
    usage_structs, metrics = [], []
    for (run, dataset, origin_url, subpath), raw_path in zip(
        usages, raw_paths, strict=True
    ):
        metadata = dict(
            run_id=run.run_id,
            source=run.source,
            dataset=dataset,
            url=origin_url,
            raw_snapshot=raw_path,
        )
        columns = [
            lit(value).cast("string").alias(name) for name, value in metadata.items()
        ]
        usage_structs.append(when(is_within(subpath), struct(*columns)))
        size, sha256 = (
            when(col("run_id") == run.run_id, col(name))
            for name in ("size_bytes", "sha256")
        )
        summary = struct(
            count(size).alias("files"),
            coalesce(F.sum(size), lit(0)).alias("bytes"),
            when(count(size) == 1, F.min(sha256)).alias("sha256"),
        )
        metrics.append(summary.alias(run.run_id))

    def build_file_path(root: str) -> Column:
        return concat_ws("/", lit(root), nullif("local_path", lit("")))

    observation = Observation()
    files_df = snapshot.files.select(
        "*", inline(array_compact(array(*usage_structs)))
    ).hint("rebalance")
    entries_df = files_df.observe(observation, *metrics).select(
        sha2(concat_ws(" ", "run_id", build_file_path(snapshot.delivery)), 256).alias(
            "file_id"
        ),
        "run_id",
        "source",
        "dataset",
        "url",
        build_file_path(snapshot.delivery).alias("local_path"),
        col("modified_at").alias("retrieved_at"),
        "sha256",
        "size_bytes",
        "raw_snapshot",
        build_file_path(snapshot.raw_path).alias("raw_path"),
    )
    append_to_log(entries_df, f"{warehouse}/audit/ingest_source_file")
    summaries = observation.get
    return [
        {"snapshot": raw_path} | summaries[usage.run.run_id].asDict()
        for usage, raw_path in zip(usages, raw_paths, strict=True)
    ]


def log_source_files(
    spark: SparkSession,
    warehouse: str,
    run: Run,
    dataset: str,
    path: str,
    suffix: str | None = None,
    origin_url: str | None = None,
) -> dict:
    """Copy the delivered files at ``path`` to the raw zone and log them for one run; see ``log_snapshot``."""
    snapshot = create_raw_snapshot(
        list_delivered_files(spark, path, suffix), path, warehouse, dataset
    )
    return log_snapshot(snapshot, warehouse, [Receipt(run, dataset, origin_url)])[0]


def source_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all logged source files. Files logged without a raw copy have a null ``raw_path``."""
    empty_df = (
        spark.range(0)
        .select(inline(lit(None).cast(f"array<struct<{SOURCE_FILE_SCHEMA}>>")))
        .limit(0)
    )
    if not table_exists(spark, f"{warehouse}/audit/ingest_source_file"):
        return empty_df
    return read_table(spark, f"{warehouse}/audit/ingest_source_file").unionByName(
        empty_df, allowMissingColumns=True
    )


# Reading and compacting the audit trail


def audit_trail(spark: SparkSession, warehouse: str) -> DataFrame:
    """Union all audit records into one timeline, with ``kind`` set to ``run``, ``stat`` or ``file``."""
    runs_df = current_runs(spark, warehouse).select(
        lit("run").alias("kind"),
        col("run_id").alias("record_id"),
        "run_id",
        col("started_at").alias("recorded_at"),
        "ended_at",
        "outcome",
    )
    stats_df = conform_schema(
        find_dataset(spark, warehouse, TABLE_STATS), TABLE_STATS
    ).select(
        lit("stat").alias("kind"),
        col("stat_id").alias("record_id"),
        "run_id",
        col("captured_at").alias("recorded_at"),
        "row_count",
    )
    files_df = source_files(spark, warehouse).select(
        lit("file").alias("kind"),
        col("local_path").alias("record_id"),
        "run_id",
        col("retrieved_at").alias("recorded_at"),
        "size_bytes",
    )
    return runs_df.unionByName(stats_df, allowMissingColumns=True).unionByName(
        files_df, allowMissingColumns=True
    )


def compact_audit_trail(
    spark: SparkSession,
    warehouse: str,
    file_bytes: int = FILE_BYTES,
    on_written: Callable[[str], None] | None = None,
) -> dict[str, int]:
    """Compact the small files appended to the ``AUDIT_LOGS`` and return their count per log.

    After compaction, a read returns the same rows but opens about one file per ``file_bytes``, regardless of the
    number of loads. Loads can run concurrently, and an interrupted compaction is safe to rerun. ``on_written`` is
    called with each log's name after its compacted files are written but before they are committed.
    """
    file_counts = {}
    for name, sort_by in AUDIT_LOGS.items():
        callback = on_written and partial(on_written, name)
        file_counts[name] = compact_log(
            spark, table_path(warehouse, name), sort_by, file_bytes, callback
        )
    return file_counts


# The run registry


def apply_run_events(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Apply start and finish events to the ``stored`` runs. ``is_touched`` flags runs with at least one event.

    The earliest start event inserts a run unless it is already stored. The latest finish event determines its
    outcome. Timestamp ties are broken by the smallest ``line``. The operation is idempotent and unaffected by
    event order or duplicates. Finish events for unknown runs are dropped.
    """
    query = runs_from_events_sql(
        "{events}", "{stored}", stored.columns, has_lines="line" in events.columns
    )
    return events.sparkSession.sql(
        query, events=events, stored=stored if stored.columns else stored.limit(0)
    )


def current_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return one row per run recorded in the warehouse, with the schema of the ``RUNS`` dataset."""
    stored_df = find_dataset(spark, warehouse, RUNS)
    if not table_exists(spark, f"{warehouse}/audit/run_event"):
        return conform_schema(stored_df, RUNS).select(*RUN_COLUMNS)
    return apply_run_events(
        stored_df, read_table(spark, f"{warehouse}/audit/run_event")
    ).drop("is_touched")


def upsert_runs(runs: DataFrame, warehouse: str) -> None:
    """Merge whole runs into ``audit.ingest_run``, for instance to take over the history of another system.

    The table is partitioned by the month in which a run started, which no later event changes.
    """
    df = runs.select(*RUN_COLUMNS).withColumn(
        "started_month", trunc("started_at", "month")
    )
    upsert(df, f"{warehouse}/audit/ingest_run", ["run_id"], "started_month")


def update_run_registry(
    spark: SparkSession, warehouse: str, landing_dir: str
) -> DataFrame:
    """Apply the events that other jobs logged in ``runlog/*.jsonl`` and return the updated registry.

    Invalid lines, and finish events for runs that were neither stored nor started, are quarantined in
    ``audit.quarantine_run_event``.
    """
    ensure_checkpoint_dir(spark)
    lines_df = read_lines(spark, f"{landing_dir}/runlog", ".jsonl")

    # Spark's JSON parser stops after the first value. Wrapping the line in an array forces it to parse the
    # whole line, so trailing content is detected too.
    is_json = json_array_length(concat(lit("["), "line", lit(",0]"))) == 2
    string_schema = ", ".join(f"{name} string" for name in RUN_EVENT_SCHEMA.names)
    parsed = when(
        is_json, from_json("line", string_schema, {"allowSingleQuotes": "false"})
    )
    reason_code = (
        when(~col("is_utf8"), "invalid_utf8")
        .when(col("is_broken"), "invalid_json")
        .when(
            col("event").isNull() | col("run_id").isNull() | col("at").isNull(),
            "missing_field",
        )
        .when(~col("event").isin("start", "finish"), "unknown_event")
    )
    events_df = (
        lines_df.filter(col("line").rlike(NOT_BLANK))
        .withColumns(
            {"parsed": parsed, "source_file": concat(lit("runlog/"), "local_path")}
        )
        .select(
            "source_file",
            "line",
            "is_utf8",
            col("parsed").isNull().alias("is_broken"),
            "parsed.*",
        )
        .withColumn("at", parse_text(col("at"), "timestamp_ntz"))
        .withColumn("retry_count", parse_text(col("retry_count"), "int"))
        .withColumn("reason_code", reason_code)
        .checkpoint()
    )
    valid_df = events_df.filter(col("reason_code").isNull())
    updated_runs_df = (
        apply_run_events(current_runs(spark, warehouse), valid_df)
        .filter(col("is_touched"))
        .checkpoint()
    )

    orphans_df = valid_df.filter(col("event") == "finish").join(
        updated_runs_df, "run_id", "left_anti"
    )
    rejected_df = (
        events_df.filter(col("reason_code").isNotNull())
        .unionByName(orphans_df.withColumn("reason_code", lit("unknown_run")))
        .select(
            "source_file",
            "line",
            "reason_code",
            current_timestamp().alias("discovered_at"),
        )
    )
    overwrite_table(
        rejected_df.hint("rebalance"), f"{warehouse}/audit/quarantine_run_event"
    )
    upsert_runs(updated_runs_df, warehouse)
    return current_runs(spark, warehouse)
