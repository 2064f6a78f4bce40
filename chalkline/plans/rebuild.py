"""Point-in-time rebuild of the core tables as of any past run, using only the audit trail and the raw zone.

Every audited load overwrites an entire table or season, so the state after a run is determined by the latest
successful load of each. Only those loads are replayed, using the same code that published them. The warehouse's
staging and core tables are never read, so a rebuild also recovers from their loss. Tables written by the jobs in
``chalkline.plans.maintenance`` have no audited runs and are not rebuilt.
"""

import posixpath
from collections.abc import Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    nullif,
    size,
    struct,
    when,
)

from chalkline.plans import ingest, injuries
from chalkline.plans.audit import Run, audited, current_runs, source_files
from chalkline.scratch import ensure_checkpoint_dir
from chalkline.sources.landing import hash_files, list_files, read_csv_records
from chalkline.sources.tables import LoadRejected, read_delivery, table_exists

FEED_LOADS = {f"ingest_{feed}": feed for feed in ingest.LEAGUE_FEEDS}
REPLAYED_LOADS = (
    *ingest.PLAY_LOADS,
    *FEED_LOADS,
    "ingest_schedule",
    "ingest_player_weeks",
    "ingest_injuries",
)

# Loads that produce the games and players that injury reports are mapped to.
INJURY_UPSTREAM_LOADS = ("ingest_schedule", "ingest_players")


def rebuild_core(spark: SparkSession, warehouse: str, run_id: str, target: str) -> str:
    """Rebuild the core tables as of the end of run ``run_id`` in ``target``, which must have no core tables yet.

    Failed and unfinished runs are ignored. All required snapshots are first verified against their logged files and
    checksums, so a missing or altered snapshot fails the rebuild before anything is written. The rebuild is logged
    as a run in the audit trail of ``warehouse``, with the replayed runs and their row counts. Returns its run ID.
    """
    with audited(
        spark,
        warehouse,
        Run("rebuild_core", None, {"as_of_run": run_id, "target": target}),
    ) as run:
        if table_exists(spark, f"{target}/core"):
            raise LoadRejected("TARGET_NOT_EMPTY", f"{target} has core tables already")
        loads = loads_in_effect(spark, warehouse, run_id)
        snapshots = verified_snapshots(
            spark, warehouse, [load.run_id for load in loads]
        )

        run.counts["replayed"] = []
        for load in loads:
            replayed_run = replay_load(
                spark, warehouse, target, load, snapshots[load.run_id]
            )
            row_counts = {
                stat["table_fqn"]: stat["row_count"]
                for stat in replayed_run.table_stats
            }
            run.counts["replayed"].append(
                {"run_id": load.run_id, "season": load.season, "rows": row_counts}
            )
        run.outcome = "ok"
    return run.run_id


def loads_in_effect(
    spark: SparkSession, warehouse: str, run_id: str | None = None
) -> list[Row]:
    """Return the loads that produced the current core tables, or those as of ``run_id``, oldest first.

    There are at most a few per table and season. Injury reports were mapped to the players and games available
    at load time, so those upstream loads are included too.
    """
    ensure_checkpoint_dir(spark)
    runs = current_runs(spark, warehouse)
    runs = runs.filter(
        col("component").isin(*REPLAYED_LOADS) | (col("run_id") == run_id)
    ).checkpoint()
    run_end_df = runs.filter(col("run_id") == run_id).select(
        coalesce("ended_at", "started_at")
    )
    cutoff_row = [datetime.max] if run_id is None else run_end_df.first()
    if cutoff_row is None:
        raise LookupError(f"the audit trail has no run {run_id}")

    def get_latest_loads(as_of: datetime, condition: Column) -> set[Row]:
        params = from_json("params_json", "season int, season_min int")
        staged_rows = from_json("counts_json", "stg_rows bigint")["stg_rows"].alias(
            "staged_rows"
        )
        load_struct = struct(
            "ended_at",
            "run_id",
            "component",
            "source",
            "started_at",
            "params.*",
            staged_rows,
        )
        load_group = when(col("component").isin(*ingest.PLAY_LOADS), "plays").otherwise(
            col("component")
        )
        latest_loads = (
            runs.filter(condition & col("outcome").isin("ok", "partial"))
            .filter(col("ended_at") <= lit(as_of.isoformat()).cast("timestamp_ntz"))
            .withColumn("params", params)
            .groupBy(load_group, "params.season")
            .agg(F.max(load_struct).alias("load"))
        )
        return {row.load for row in latest_loads.collect()}

    loads = get_latest_loads(cutoff_row[0], col("component").isin(*REPLAYED_LOADS))
    for started_at in [
        load.started_at for load in loads if load.component == "ingest_injuries"
    ]:
        loads |= get_latest_loads(
            started_at, col("component").isin(*INJURY_UPSTREAM_LOADS)
        )
    return sorted(loads, key=lambda load: (load.ended_at, load.run_id))


def verify_raw_files(
    manifest: DataFrame, warehouse: str, folders: Collection[str]
) -> DataFrame:
    """Return ``raw_path, state`` for each file logged in ``manifest`` or found in the given warehouse ``folders``.

    The state is ``intact``, ``missing``, ``altered`` or ``unlogged``. A file is hashed only if its size matches the
    logged size, and only once regardless of how many runs logged it.
    """
    spark = manifest.sparkSession
    ensure_checkpoint_dir(spark)
    listings = [
        list_files(spark, f"{warehouse}/{folder}", missing_ok=True).select(
            concat_ws("/", lit(folder), nullif("local_path", lit(""))).alias(
                "local_path"
            ),
            "size_bytes",
        )
        for folder in folders
    ]
    # Ignore partial temp files left by lost tasks, as they are hidden from all readers.
    actual = reduce(DataFrame.union, listings).filter(
        ~col("local_path").rlike(r"/\.\w+\.tmp\z")
    )
    expected = manifest.select("raw_path", "size_bytes", "sha256").toDF(
        "local_path", "logged_bytes", "logged_sha256"
    )
    files = actual.join(expected.distinct(), "local_path", "full").checkpoint()

    size_matches = col("size_bytes").eqNullSafe(col("logged_bytes"))
    to_hash = files.filter(size_matches).repartition(
        spark.sparkContext.defaultParallelism, "local_path"
    )
    state = (
        when(col("size_bytes").isNull(), "missing")
        .when(col("logged_sha256").isNull(), "unlogged")
        .when(col("sha256") == col("logged_sha256"), "intact")
        .otherwise("altered")
    )
    checked = hash_files(to_hash, warehouse).unionByName(
        files.filter(~size_matches), allowMissingColumns=True
    )
    return checked.select(col("local_path").alias("raw_path"), state.alias("state"))


def verified_snapshots(
    spark: SparkSession, warehouse: str, run_ids: list[str]
) -> dict[str, dict[str, str]]:
    """Return snapshot paths by run ID and dataset. Raises unless every snapshot exactly matches its logged files."""
    manifest = (
        source_files(spark, warehouse)
        .filter(col("run_id").isin(run_ids))
        .dropna(subset=["raw_path"])
    )
    snapshots = {run_id: {} for run_id in run_ids}
    for run_id, dataset, path in (
        manifest.select("run_id", "dataset", "raw_snapshot").distinct().collect()
    ):
        snapshots[run_id][dataset] = path
    if runs_without_snapshot := [
        run_id for run_id, paths in snapshots.items() if not paths
    ]:
        raise LoadRejected(
            "SNAPSHOT_MISSING",
            f"the run {runs_without_snapshot[0]} has no snapshot in the raw zone",
        )
    if not run_ids:
        return {}

    states = verify_raw_files(
        manifest,
        warehouse,
        {path for paths in snapshots.values() for path in paths.values()},
    )
    bad_file = (
        states.filter(col("state") != "intact")
        .agg(F.min(struct("raw_path", "state")))
        .first()[0]
    )
    if bad_file and bad_file.state == "missing":
        raise LoadRejected("SNAPSHOT_MISSING", f"{bad_file.raw_path} is missing")
    if bad_file:
        raise LoadRejected(
            "SNAPSHOT_ALTERED",
            f"{bad_file.raw_path} is not a file that was logged with that checksum",
        )
    return {
        run_id: {name: f"{warehouse}/{path}" for name, path in paths.items()}
        for run_id, paths in snapshots.items()
    }


def replay_load(
    spark: SparkSession,
    warehouse: str,
    target: str,
    load: Row,
    snapshots: dict[str, str],
) -> Run:
    """Publish a load's ``snapshots`` to ``target`` and return an unlogged run describing what was written.

    The row count gates are skipped, because the snapshots already passed them in the original load.
    """
    run = Run(load.component, load.source, {}, run_id=load.run_id)
    if load.component == "ingest_schedule":
        staged = {}
        for dataset, (_, column_types, _) in ingest.SCHEDULE_FEEDS.items():
            records = read_csv_records(
                spark, posixpath.dirname(snapshots[dataset]), dataset, column_types
            )
            staged[dataset] = (
                records.filter(size("checks_failed") == 0)
                .drop("checks_failed", "record")
                .checkpoint()
            )
        ingest.publish_schedule(staged, target, run, load.season_min)
    elif load.component == "ingest_injuries":
        staged = {
            dataset: read_delivery(spark, path) for dataset, path in snapshots.items()
        }
        injuries.publish_injuries(staged, target, run, source_files(spark, warehouse))
    else:
        (path,) = snapshots.values()
        snapshot_df = read_delivery(spark, path)
        # A verified snapshot has the row count that its load staged. Backfills skip staging, so they log no count.
        row_count = (
            snapshot_df.count() if load.staged_rows is None else load.staged_rows
        )
        if load.component in FEED_LOADS:
            ingest.publish_league_feed(
                snapshot_df, target, run, FEED_LOADS[load.component], path, row_count
            )
        elif load.component == "ingest_player_weeks":
            ingest.publish_player_weeks(
                snapshot_df, target, run, load.season_min, row_count
            )
        else:
            plays = ingest.with_season(snapshot_df, load.season)
            ingest.publish_plays(
                plays, target, {load.season: run}, row_count, is_replay=True
            )
    if run.error:
        raise run.error
    return run
