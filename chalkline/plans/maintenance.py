"""Table maintenance jobs that apply new deliveries: staging, overwrites, upserts and versioning.

These jobs provide the write patterns without the quality gates of ``chalkline.plans.ingest``. Each is idempotent
and returns the table as read back from storage. Where ``warehouse`` is optional, omitting it performs a dry run
that writes to a new scratch directory.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from chalkline.functions.expressions import METRICS, content_digest
from chalkline.operators.changes import PLAYER_WEEK_KEY
from chalkline.operators.digests import replace_changed_seasons
from chalkline.operators.publishing import (
    Layout,
    check_schema_compatible,
    overwrite_table,
    replace_partition,
    replace_seasons,
    replace_table,
    store_schema,
    upsert,
)
from chalkline.plans.audit import Run, audited, current_runs
from chalkline.plans.ingest import FIRST_SEASON, LAYOUTS, stage_delivery
from chalkline.plans.quality import split_valid_and_rejected
from chalkline.reports.players import aggregate_season_totals
from chalkline.scratch import ensure_checkpoint_dir, new_scratch_path, working_folder
from chalkline.sources.datasets import (
    CORE_DATASETS,
    GAMES,
    PLAYER_WEEKS,
    TABLE_STATS,
    conform_schema,
    find_dataset,
    list_tables,
    table_path,
    with_supplemental_games,
)
from chalkline.sources.session_catalog import refresh_catalog_entry
from chalkline.sources.store import Store
from chalkline.sources.tables import (
    describe_table,
    read_delivery,
    read_table,
    infer_merged_schema,
    table_exists,
)

# The player-week change log is partitioned by snapshot, with one row per changed key. Each row opens a new
# version, unless it is a tombstone for a deleted key, and references the version it closes, if any.
VERSION_TABLE = "core.player_week_change"

# Stat columns for each category, in the order they appear in the unified view.
STAT_CATEGORIES = {
    "passing": (
        "attempts",
        "completions",
        "passing_yards",
        "passing_tds",
        "interceptions",
        "sacks",
    ),
    "rushing": ("carries", "rushing_yards", "rushing_tds"),
    "receiving": ("targets", "receptions", "receiving_yards", "receiving_tds"),
    "kicking": ("fg_made", "fg_att", "pat_made", "pat_att"),
}


def stage_parquet(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite ``stg.pbp`` with the play-by-play reload, preserving all source columns."""
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    with audited(
        spark, warehouse, Run("stage_parquet", "plays_feed", {"data_dir": data_dir})
    ) as run:
        staged_df, _ = stage_delivery(
            spark, warehouse, run, "pbp", f"{data_dir}/pbp_reload.parquet"
        )
        run.outcome = "ok"
    return staged_df


def season_slice(
    spark: SparkSession,
    data_dir: str,
    season_min: int = FIRST_SEASON,
    season_max: int | None = None,
) -> DataFrame:
    """Return the delivered plays in an inclusive season range, or all plays if there is no season column."""
    plays = read_table(spark, f"{data_dir}/pbp.parquet")
    if "season" not in plays.columns:
        return plays
    plays = plays.filter(col("season") >= season_min)
    return plays if season_max is None else plays.filter(col("season") <= season_max)


def publish_snapshot(spark: SparkSession, warehouse: str, delivery: str) -> DataFrame:
    """Make a delivery the whole of ``core.player_week_stats``. Rows and seasons that it lacks disappear.

    Seasons that are delivered as they are stored, in whatever order, are not rewritten.
    """
    snapshot_df = read_delivery(spark, delivery)
    table_dir = f"{warehouse}/core/player_week_stats"
    replace_changed_seasons(snapshot_df, table_dir, LAYOUTS["player_week_stats"])
    return read_table(spark, table_dir).select(*snapshot_df.columns)


def publish_table(
    spark: SparkSession, warehouse: str, name: str, delivery: str
) -> DataFrame:
    """Overwrite the table ``name``, e.g. ``core.game``, with an unmodified delivery.

    Tables that are loaded by season are partitioned by season. No quality gates apply and no run is logged.
    """
    source_df = read_delivery(spark, delivery)
    table_dir = table_path(warehouse, name)
    layout = LAYOUTS.get(name.removeprefix("core."), Layout())
    if name in ("core.pbp", "core.scoring_event", "core.player_week_stats"):
        replace_changed_seasons(source_df, table_dir, replace(layout, spread="range"))
    else:
        replace_table(source_df, table_dir, layout=layout)
    return read_table(spark, table_dir)


def adopt_tables(spark: SparkSession, warehouse: str) -> list[str]:
    """Infer and store the schema of each externally written table, and return the names of those tables."""
    adopted = []
    for name in list_tables(spark, warehouse):
        if (
            describe_table(spark, table_dir := table_path(warehouse, name)).schema
            is None
        ):
            store_schema(spark, table_dir, infer_merged_schema(spark, table_dir))
            refresh_catalog_entry(spark, table_dir)
            adopted.append(name)
    return adopted


def publish_season(
    spark: SparkSession, warehouse: str, delivery: str, season: int
) -> DataFrame:
    """Overwrite one season partition of ``core.pbp`` from a play-by-play delivery, creating the table if needed.

    Other partitions are not rewritten and return null for any new columns. If the delivery has no
    rows for the season, its partition is cleared.
    """
    replace_seasons(
        read_delivery(spark, delivery),
        f"{warehouse}/core/pbp",
        [season],
        LAYOUTS["pbp"],
    )
    return read_table(spark, f"{warehouse}/core/pbp")


def upsert_player_weeks(
    spark: SparkSession, warehouse: str, delivery: str, snapshot_id: int
) -> DataFrame:
    """Merge a delivery into ``core.player_week_stats`` by key. Stored keys that it lacks stay.

    Identical rows count once. Rows without a player or season, and rows that share a key but differ,
    change nothing and go to ``audit.quarantine_player_week_merge``. That table has a folder for each
    ``snapshot_id``, so a repeated merge quarantines nothing twice.
    """
    source_df = read_delivery(spark, delivery)
    table_dir = f"{warehouse}/core/player_week_stats"
    valid_df, rejected_df = split_valid_and_rejected(
        source_df, PLAYER_WEEK_KEY, lacks_key=isnull("player_id") | isnull("season")
    )

    rejected_df = rejected_df.distinct().withColumn(
        "discovered_at", current_timestamp()
    )
    replace_partition(
        rejected_df,
        f"{warehouse}/audit/quarantine_player_week_merge",
        "source_snapshot_id",
        snapshot_id,
    )
    upsert(valid_df, table_dir, PLAYER_WEEK_KEY, "season")
    return read_table(spark, table_dir)


def version_player_weeks(
    spark: SparkSession,
    warehouse: str,
    delivery: str,
    snapshot_id: int,
    source: str = "player_stats_feed",
) -> DataFrame:
    """Apply a full snapshot of weekly stats to their SCD Type 2 history and return ``player_week_history``.

    A new or changed row opens a version and closes the key's current version, if any. Keys absent from the
    snapshot are closed. Rows with a null player or season, and conflicting rows for the same key, are written to
    ``audit.quarantine_player_week_version`` and leave that key's history unchanged.

    Only keys and digests are compared. The history is append-only and changes are committed in a single step, so an
    interrupted job loses no data and can be rerun. Snapshot ids must increase. Reapplying the latest snapshot is
    a no-op, but raises an error if its content would change the history.
    """
    source_df = read_delivery(spark, delivery)
    table_dir = table_path(warehouse, VERSION_TABLE)
    applied_ids = [
        int(name.removeprefix("valid_from="))
        for name in Store(spark, table_dir).visible(table_dir)
    ]
    if snapshot_id < max(applied_ids, default=snapshot_id):
        raise ValueError(
            f"snapshot {snapshot_id} is older than snapshot {max(applied_ids)}, which is already applied"
        )
    check_schema_compatible(source_df, table_dir, "valid_from")
    valid_df, rejected_df = split_valid_and_rejected(
        source_df, PLAYER_WEEK_KEY, lacks_key=isnull("player_id") | isnull("season")
    )

    # A struct key makes comparisons null-safe. A tombstone has a null digest, the same as an absent key.
    key = struct(*PLAYER_WEEK_KEY).alias("_key")
    digest = col("content_digest")
    latest = col("last")
    source_digests = valid_df.select(
        key, content_digest(valid_df).alias("content_digest")
    )
    existing_df = source_digests.select(
        "_key.*", digest, lit(0).alias("valid_from")
    ).limit(0)
    existing_df = read_table(spark, table_dir) if applied_ids else existing_df
    changes = (
        source_digests.unionByName(
            rejected_df.select(key, lit(True).alias("is_held")),
            allowMissingColumns=True,
        )
        .unionByName(
            existing_df.select(key, struct("valid_from", digest).alias("last")),
            allowMissingColumns=True,
        )
        .groupBy("_key")
        .agg(
            *(F.max(name).alias(name) for name in ("content_digest", "is_held", "last"))
        )
        .filter(col("is_held").isNull() & ~digest.eqNullSafe(latest["content_digest"]))
        .select(
            "_key",
            digest,
            when(latest["content_digest"].isNotNull(), latest["valid_from"]).alias(
                "closes"
            ),
        )
    )
    if snapshot_id in applied_ids:
        if not changes.isEmpty():
            raise ValueError(
                f"snapshot {snapshot_id} was applied with other content; give this one a new id"
            )
        return player_week_history(spark, warehouse)

    rejected_df = rejected_df.withColumn("discovered_at", current_timestamp())
    replace_partition(
        rejected_df,
        f"{warehouse}/audit/quarantine_player_week_version",
        "source_snapshot_id",
        snapshot_id,
    )
    with working_folder(spark, "versions") as work_dir:
        # Materialize the changes so Spark knows their size and, if small, broadcasts them to avoid shuffling the source.
        changes.write.parquet(f"{work_dir}/changes")
        changes = spark.read.schema(changes.schema).parquet(f"{work_dir}/changes")
        new_versions = valid_df.select("*", key).join(changes, "_key").drop("_key")
        tombstones = changes.filter(digest.isNull()).select("_key.*", "closes")
        log_entries = new_versions.unionByName(tombstones, allowMissingColumns=True)
        lineage_cols = {"source": lit(source), "retrieved_at": current_timestamp()}
        replace_partition(
            log_entries.withColumns(lineage_cols), table_dir, "valid_from", snapshot_id
        )
    return player_week_history(spark, warehouse)


def player_week_history(
    spark: SparkSession, warehouse: str, as_of: int | None = None
) -> DataFrame:
    """Return all versions of the weekly stats, or only those current as of snapshot ``as_of``.

    ``valid_from`` and ``valid_to`` are the ids of the snapshots that opened and closed a version.
    ``valid_to`` is null for current versions.
    """
    log_entries = read_table(spark, table_path(warehouse, VERSION_TABLE)).withColumn(
        "_key", struct(*PLAYER_WEEK_KEY)
    )
    closed_versions = log_entries.select(
        "_key", col("closes").alias("valid_from"), col("valid_from").alias("valid_to")
    )
    history = (
        log_entries.filter(col("content_digest").isNotNull())
        .join(closed_versions, ["_key", "valid_from"], "left")
        .drop("_key", "content_digest", "closes")
    )
    if as_of is None:
        return history
    return history.filter(
        (col("valid_from") <= as_of)
        & (col("valid_to").isNull() | (col("valid_to") > as_of))
    )


def refresh_player_seasons(
    spark: SparkSession, warehouse: str, delivery: str, snapshot_id: int
) -> DataFrame:
    """Recompute ``core.player_season`` totals from a full snapshot of weekly rows and return the table.

    A row's ``source_snapshot_id`` is updated only when its stats change, so it identifies the delivery
    that last modified the row. Only changed seasons are rewritten.
    """
    snapshot_df = conform_schema(read_delivery(spark, delivery), PLAYER_WEEKS)
    table_dir = f"{warehouse}/core/player_season"
    stat_cols = ["games", *METRICS]
    new_totals = aggregate_season_totals(snapshot_df.filter(col("season").isNotNull()))
    new_totals = new_totals.withColumn("source_snapshot_id", lit(snapshot_id))
    existing_df = (
        spark.read.schema(new_totals.schema).parquet(table_dir)
        if table_exists(spark, table_dir)
        else new_totals.limit(0)
    )

    previous_totals = existing_df.select(
        "player_id",
        "season",
        struct(*stat_cols).alias("before"),
        col("source_snapshot_id").alias("since"),
    )
    ensure_checkpoint_dir(spark)
    comparison_df = (
        new_totals.join(previous_totals, ["player_id", "season"], "full")
        .withColumn("is_same", col("before").eqNullSafe(struct(*stat_cols)))
        .withColumn(
            "source_snapshot_id",
            when(col("is_same"), col("since")).otherwise(snapshot_id),
        )
        .select(*new_totals.columns, "is_same")
        .checkpoint()
    )
    changed_seasons = [
        row.season
        for row in comparison_df.filter(~col("is_same"))
        .select("season")
        .distinct()
        .collect()
    ]
    if not changed_seasons:
        return existing_df.select(*new_totals.columns)
    replace_seasons(
        comparison_df.filter(col("games").isNotNull()).drop("is_same"),
        table_dir,
        changed_seasons,
    )
    return (
        spark.read.schema(new_totals.schema)
        .parquet(table_dir)
        .select(*new_totals.columns)
    )


def player_category_stats(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write a narrow, typed ``core.player_week_<category>`` table per category and return their union.

    A player appears in every category in which they have a nonzero stat, regardless of position. The unified view
    serializes the stats as JSON, so consumers do not need to know each category's schema.
    """
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    player_weeks = read_delivery(spark, f"{data_dir}/player_stats.parquet")

    common_cols = [*PLAYER_WEEK_KEY, "recent_team", "opponent_team", "position"]
    category_dfs = []
    for category, stat_cols in STAT_CATEGORIES.items():
        table_dir = f"{warehouse}/core/player_week_{category}"
        has_nonzero_stat = greatest(*(col(stat_col) != 0 for stat_col in stat_cols))
        category_df = overwrite_table(
            player_weeks.filter(has_nonzero_stat).select(*common_cols, *stat_cols),
            table_dir,
        )

        stats_json = to_json(struct(*stat_cols), {"ignoreNullFields": "false"})
        category_dfs.append(
            category_df.select(
                *common_cols,
                lit(category).alias("stat_category"),
                stats_json.alias("stats_json"),
            )
        )
    return reduce(DataFrame.unionByName, category_dfs)


def export_tables(
    spark: SparkSession, warehouse: str, data_dir: str, season_min: int | None = None
) -> list[str]:
    """Export the warehouse datasets to a new directory for reporting and return their names.

    Parquet tables have no snapshot isolation, so a long-running analysis should not read files that the next
    load may replace. Seasons before ``season_min`` are excluded.
    """
    tables = {
        dataset.name: find_dataset(spark, warehouse, dataset)
        for dataset in (*CORE_DATASETS, TABLE_STATS)
    }
    tables["ingest_runs"] = current_runs(spark, warehouse)
    tables["games"] = with_supplemental_games(
        find_dataset(spark, warehouse, GAMES), warehouse
    )

    exported = []
    for name, df in tables.items():
        if season_min is not None and "season" in df.columns:
            df = df.filter(col("season") >= season_min)
        if df.columns:
            df.write.parquet(f"{data_dir}/{name}.parquet")
            exported.append(name)
    return exported
