"""Warehouse catalog reports: table and column inventory, dataset mappings, and coverage.

These reports inspect the warehouse directly instead of relying on the audit trail. Names and types come
from the stored schemas; row counts for all tables are computed in a single Spark job.
"""

import logging
from collections.abc import Iterable, Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    max_by,
    posexplode_outer,
    regexp_replace,
    struct,
    substring_index,
    when,
    xxhash64,
)

from chalkline.plans.audit import current_runs, source_files
from chalkline.reports.operations import get_latest_table_stats
from chalkline.sources.datasets import (
    CORE_DATASETS,
    GAMES,
    PLAYER_WEEKS,
    PLAYS,
    ROSTERS,
    TABLE_STATS,
    TEAMS,
    TEAM_WEEKS,
    conform_schema,
    find_dataset,
    list_tables,
    read_dataset,
    table_path,
)
from chalkline.sources.tables import read_table, infer_merged_schema

logger = logging.getLogger(__name__)

# Datasets required for full coverage. The player list is optional because it only enriches profiles.
EXPECTED_DATASETS = (GAMES, PLAYS, TEAMS, PLAYER_WEEKS, TEAM_WEEKS, ROSTERS)

# Ingestion jobs that populate each expected dataset.
LOADS = {
    "games": ("ingest_schedule",),
    "teams": ("ingest_schedule",),
    "pbp": ("ingest_plays", "backfill_plays", "sync_plays"),
    "player_stats": ("ingest_player_weeks",),
    "team_week_stats": ("ingest_team_week_stats",),
    "rosters": ("ingest_rosters",),
}

PROFILED_PLAY_COLUMNS = (
    "game_id",
    "posteam",
    "play_type",
    "play_desc",
    "passer_player_id",
    "rusher_player_id",
    "receiver_player_id",
    "time_of_day",
)


def open_tables(
    spark: SparkSession, warehouse: str, names: Iterable[str]
) -> dict[str, DataFrame | None]:
    """Read the named tables, mapping unreadable ones to ``None`` so a corrupt table does not fail the report.

    Counting rows reads every Parquet footer, so merging the schema first ensures each returned table can be counted.
    """
    tables = {}
    for name in names:
        try:
            infer_merged_schema(spark, table_path(warehouse, name))
            tables[name] = read_table(spark, table_path(warehouse, name))
        except (PySparkException, Py4JJavaError) as error:
            logger.warning("Cannot read %s: %s", name, str(error).splitlines()[0])
            tables[name] = None
    return tables


def measure_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return identifiers, ``row_count`` (null if unreadable) and ``columns`` for each table from ``open_tables``."""
    columns_type = (
        "array<struct<column_name: string, data_type: string, is_nullable: boolean>>"
    )
    if not tables:
        name_fields = "fqn string, table_schema string, table_name string"
        count_fields = "row_count bigint, column_count int, schema_tables int"
        return spark.createDataFrame(
            [], f"{name_fields}, {count_fields}, columns {columns_type}"
        )

    stats_dfs = []
    for fqn, table in tables.items():
        fields = [] if table is None else table.schema.fields
        columns = arrays_zip(
            lit([field.name for field in fields]),
            lit([field.dataType.simpleString() for field in fields]),
            lit([field.nullable for field in fields]),
        )
        count_df = (
            spark.range(1).select(lit(None).cast("bigint"))
            if table is None
            else table.groupBy().count()
        )
        schema, name = fqn.split(".", 1)
        stats_dfs.append(
            count_df.toDF("row_count").select(
                lit(fqn).alias("fqn"),
                lit(schema).alias("table_schema"),
                lit(name).alias("table_name"),
                "row_count",
                lit(len(fields)).alias("column_count"),
                lit(
                    sum(other_fqn.startswith(f"{schema}.") for other_fqn in tables)
                ).alias("schema_tables"),
                columns.cast(columns_type).alias("columns"),
            )
        )
    return reduce(DataFrame.unionByName, stats_dfs)


def table_inventory(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return one row per column of every table, with the table's size. An unreadable table gets a single row."""
    tables = measure_tables(
        spark, open_tables(spark, warehouse, list_tables(spark, warehouse))
    )
    return tables.select(
        "*", posexplode_outer("columns").alias("place", "column")
    ).select(
        "table_schema",
        "table_name",
        "column.column_name",
        (col("place") + 1).alias("ordinal"),
        "column.data_type",
        "column.is_nullable",
        "row_count",
        "column_count",
        "schema_tables",
    )


def schema_diagnostics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Map each field of each logical dataset to its physical table and column.

    Use this to debug a report that is unexpectedly empty or null. ``is_missing`` flags a required field
    with no matching column in an existing table; a dataset without a table has a null ``resolved_fqn``.
    """
    existing = list_tables(spark, warehouse)
    resolved = {
        dataset: next((fqn for fqn in dataset.tables if fqn in existing), None)
        for dataset in CORE_DATASETS
    }
    tables = open_tables(spark, warehouse, filter(None, resolved.values()))

    field_mappings = []
    for dataset, fqn in resolved.items():
        columns = [] if tables.get(fqn) is None else tables[fqn].columns
        for field in dataset.fields:
            column = next(iter(field.candidates(columns)), None)
            field_mappings.append(
                (
                    dataset.name,
                    list(dataset.tables),
                    field.name,
                    field.required,
                    fqn,
                    column,
                )
            )
    schema = "dataset string, candidates array<string>, field string, is_required boolean, fqn string, column_name string"
    return (
        spark.createDataFrame(field_mappings, schema)
        .join(measure_tables(spark, tables), "fqn", "left")
        .select(
            "dataset",
            "field",
            col("fqn").alias("resolved_fqn"),
            "row_count",
            coalesce("column_count", lit(0)).alias("column_count"),
            "column_name",
            (
                col("is_required")
                & col("fqn").isNotNull()
                & col("column_name").isNull()
            ).alias("is_missing"),
            "is_required",
            "candidates",
            F.slice("columns.column_name", 1, 16).alias("first_columns"),
        )
    )


def dataset_coverage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report whether each expected dataset is present, with its row count and latest audit stats.

    An empty table counts as present. Plays are audited per season, so their ``audited_rows`` covers
    only the most recently loaded season.
    """
    existing = list_tables(spark, warehouse)
    resolved = [
        (dataset.label, next((fqn for fqn in dataset.tables if fqn in existing), None))
        for dataset in EXPECTED_DATASETS
    ]
    present_fqns = [fqn for _, fqn in resolved if fqn]
    table_stats = measure_tables(spark, open_tables(spark, warehouse, present_fqns))
    audit_stats = get_latest_table_stats(
        conform_schema(find_dataset(spark, warehouse, TABLE_STATS), TABLE_STATS)
    )
    return (
        spark.createDataFrame(resolved, "label string, fqn string")
        .join(
            table_stats.select("fqn", col("row_count").alias("current_rows")),
            "fqn",
            "left",
        )
        .join(audit_stats.filter(col("fqn").isin(present_fqns)), "fqn", "left")
        .select(
            "label",
            col("fqn").isNotNull().alias("present"),
            "fqn",
            "current_rows",
            col("row_count").alias("audited_rows"),
            col("started_at").alias("last_seen"),
            lit(round(100 * len(present_fqns) / len(resolved), 1)).alias(
                "coverage_pct"
            ),
        )
    )


def dataset_provenance(spark: SparkSession, warehouse: str) -> DataFrame:
    """Extend ``dataset_coverage`` with each dataset's source URL and latest load status.

    ``origin_url`` comes from the latest successful load, so it describes the stored rows. ``last_outcome``
    comes from the latest load regardless of status. ``staged_rows`` and ``staging_note`` come from the latest
    non-empty staged batch, even if that batch was rejected.
    """
    loads = [
        (dataset.label, dataset.name, load)
        for dataset in EXPECTED_DATASETS
        for load in LOADS[dataset.name]
    ]
    datasets = spark.createDataFrame(
        loads, "label string, dataset string, component string"
    )
    runs = current_runs(spark, warehouse).join(broadcast(datasets), "component")

    staging_stats = (
        conform_schema(find_dataset(spark, warehouse, TABLE_STATS), TABLE_STATS)
        .filter(col("table_fqn").startswith("stg.") & (col("row_count") > 0))
        .select(
            "run_id",
            substring_index("table_fqn", ".", -1).alias("dataset"),
            "row_count",
            "note",
        )
    )
    # Play-by-play files are logged with a season suffix, so strip it to get the dataset name.
    source_urls = (
        source_files(spark, warehouse)
        .groupBy("run_id", regexp_replace("dataset", r"_\d+$", "").alias("dataset"))
        .agg(F.min("url").alias("url"))
    )
    runs = runs.join(staging_stats, ["run_id", "dataset"], "left").join(
        source_urls, ["run_id", "dataset"], "left"
    )

    run_order = struct("started_at", "run_id")
    staged_run_order = when(col("row_count").isNotNull(), run_order)
    latest_loads = runs.groupBy("label").agg(
        max_by("url", when(col("outcome").isin("ok", "partial"), run_order)).alias(
            "origin_url"
        ),
        max_by("outcome", run_order).alias("last_outcome"),
        max_by("row_count", staged_run_order).alias("staged_rows"),
        max_by("note", staged_run_order).alias("staging_note"),
    )
    return dataset_coverage(spark, warehouse).join(latest_loads, "label", "left")


def play_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts of the main play columns, per season.

    A single pass builds a HyperLogLog sketch for each column and season, with a standard error below 1%, so
    only sketches are shuffled. Values are hashed first because the sketch would ignore empty strings.
    """
    plays = read_dataset(spark, data_dir, PLAYS)
    plays = plays.withColumnRenamed("description", "play_desc")

    profiles = []
    for name in PROFILED_PLAY_COLUMNS:
        sketch = hll_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), lgConfigK=14
        )
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(col(name).isNull()).alias("null_count"),
                hll_sketch_estimate(sketch).alias("distinct_estimate"),
            )
        )
    by_season = plays.groupBy("season").agg(array(*profiles).alias("profiles"))
    return by_season.select("season", inline("profiles"))
