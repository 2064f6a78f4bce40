"""Idempotent writes to Parquet tables and their partitions.

New files are staged next to the table and swapped in only after every task has succeeded, so lost executors
and failed jobs leave existing data intact. Replaced files are archived in ``_versions`` next to the table and
are not deleted, so set a retention policy on that directory. Plain Parquet has no transactions: the swap takes
two steps per table or partition, and a table supports only one writer at a time.

Every write also stores the table's schema and refreshes its catalog entry if the warehouse is open.
"""

import posixpath
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, spark_partition_id
from pyspark.sql.types import StructField, StructType

from chalkline.functions.expressions import content_digest, aggregate_digest
from chalkline.scratch import working_folder
from chalkline.sources.session_catalog import refresh_catalog_entry
from chalkline.sources.store import Store
from chalkline.sources.tables import infer_merged_schema, table_exists

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ColumnTypeChanged(ValueError):
    """Raised when an incoming column's type differs from its type in the stored table."""


@dataclass(frozen=True)
class Layout:
    """A table's physical file layout, tuned for data skipping.

    Files are sorted by ``sort_by``, which makes row group min/max statistics selective. ``spread`` controls how
    rows are distributed across files: ``range`` range-partitions on the sort order, ``rebalance`` only evens out
    file sizes, and ``as_read`` avoids a shuffle. ``bloom_filters`` lists columns that get a Bloom filter, to skip
    row groups that statistics alone cannot rule out.
    """

    sort_by: Sequence[str] = ()
    spread: str = "rebalance"
    bloom_filters: Sequence[str] = ()
    row_group_bytes: int = 32 << 20

    def write(
        self, df: DataFrame, output_dir: str, by_season: bool, *metrics: Column
    ) -> dict:
        """Write ``df`` to a new directory and return the aggregate ``metrics`` observed during the write."""
        partition_columns = ["season"] if by_season else []
        sort_keys = [
            *partition_columns,
            *(name for name in self.sort_by if name in df.columns),
        ]
        if self.spread == "range":
            # Break ties by input partition id so that a hot key cannot skew a range partition.
            df = (
                df.withColumn("_task", spark_partition_id())
                .repartitionByRange(*sort_keys, "_task")
                .drop("_task")
            )
        elif self.spread == "rebalance":
            df = df.hint("rebalance", *partition_columns)
        observation = Observation()
        df = df.observe(observation, *metrics) if metrics else df

        options = {
            "parquet.block.size": self.row_group_bytes,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        options |= {
            f"parquet.bloom.filter.enabled#{name}": True for name in self.bloom_filters
        }
        writer = (df.sortWithinPartitions(*sort_keys) if sort_keys else df).write
        writer.partitionBy(*partition_columns).options(**options).parquet(output_dir)
        return observation.get if metrics else {}


def season_folder(season: int | None) -> str:
    return f"season={NULL_PARTITION if season is None else season}"


# Stored schemas


def to_stored_schema(
    schema: StructType, partition_column: str | None = None
) -> StructType:
    """Normalize ``schema`` to its form on read: nullable, without metadata, and with the partition column last."""
    fields = sorted(
        schema.toNullable(), key=lambda field: field.name == partition_column
    )
    return StructType([StructField(field.name, field.dataType) for field in fields])


def store_schema(
    spark: SparkSession, table: str, schema: StructType, is_log: bool = False
) -> None:
    """Write a new version of the table's schema metadata, unless it is unchanged."""
    store = Store(spark, table)
    metadata = {"schema": to_stored_schema(schema).jsonValue(), "is_log": is_log}
    version, latest_metadata = store.latest_note(f"{table}/_schema")
    if latest_metadata != metadata:
        store.add_note(f"{table}/_schema", version + 1, metadata)


def table_schema(spark: SparkSession, table: str) -> StructType:
    """Return the table's stored schema, or infer it from the files. A missing table has an empty schema."""
    if metadata := Store(spark, table).latest_note(f"{table}/_schema")[1]:
        return StructType.fromJson(metadata["schema"])
    return (
        infer_merged_schema(spark, table)
        if table_exists(spark, table)
        else StructType()
    )


def widen(stored: StructType, delivered: StructType) -> StructType:
    """Merge new ``delivered`` columns into ``stored`` by name. Raise ``ColumnTypeChanged`` on a type mismatch."""
    types = {field.name.lower(): field.dataType.simpleString() for field in stored}
    for field in delivered:
        incoming_type = field.dataType.simpleString()
        if (
            stored_type := types.get(field.name.lower(), incoming_type)
        ) != incoming_type:
            raise ColumnTypeChanged(
                f"{field.name} is stored as {stored_type}, but was delivered as {incoming_type}"
            )
    return StructType(
        [*stored, *(field for field in delivered if field.name.lower() not in types)]
    )


def check_schema_compatible(
    df: DataFrame, table: str, partition_column: str = "season"
) -> StructType:
    """Return the merged schema, raising if ``df`` cannot replace partitions of ``table``."""
    spark = df.sparkSession
    if not all(
        name.startswith(f"{partition_column}=")
        for name in Store(spark, table).visible(table)
    ):
        raise ValueError(
            f"{table} is not partitioned by {partition_column}, so no part of it can be replaced"
        )
    stored_schema = StructType(
        [
            field
            for field in table_schema(spark, table)
            if field.name != partition_column
        ]
    )
    return to_stored_schema(widen(stored_schema, df.schema), partition_column)


# Full-table writes


def swap_partitions(
    spark: SparkSession, table: str, staged_paths: dict[str, str | None]
) -> None:
    """Archive the named partitions and swap in their staged directories. A ``None`` path only archives.

    An empty partition name refers to the whole table.
    """
    store, (parent, name) = Store(spark, table), posixpath.split(table)
    archive_dir = f"{parent}/_versions/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    for partition, staged_path in staged_paths.items():
        target_path = posixpath.join(table, partition).rstrip("/")
        if store.exists(target_path):
            store.move(target_path, posixpath.join(archive_dir, partition).rstrip("/"))
        if staged_path:
            store.move(staged_path, target_path)


def overwrite_table(
    df: DataFrame, table: str, partition_column: str | None = None
) -> DataFrame:
    """Overwrite a rebuildable table, such as a staging table, and return a DataFrame that reads from it.

    This uses Spark's native overwrite, which keeps no previous version and leaves no table if the job fails.
    """
    spark = df.sparkSession
    df.write.option("partitionOverwriteMode", "static").parquet(
        table, "overwrite", partition_column
    )
    store_schema(spark, table, df.schema)
    refresh_catalog_entry(spark, table)
    return spark.read.schema(df.schema).parquet(table)


def replace_table(
    df: DataFrame, table: str, by_season: bool = False, layout: Layout = Layout()
) -> int:
    """Replace the contents of ``table`` with ``df`` and return the row count.

    The existing version stays in place until the new one is fully written. The swap is skipped if both have the
    same schema and rows, regardless of row order.
    """
    spark = df.sparkSession
    store = Store(df.sparkSession, table)
    schema = to_stored_schema(df.schema, "season" if by_season else None)
    with working_folder(spark, "_incoming", posixpath.dirname(table)) as staging_dir:
        staged_path = f"{staging_dir}/rows"
        metrics = [
            count("*").alias("rows"),
            aggregate_digest(content_digest(df)).alias("digest"),
        ]
        summary = layout.write(df, staged_path, by_season, *metrics) | {
            "schema": schema.json(),
            "by_season": by_season,
        }
        if by_season and not summary["rows"]:
            # Write an empty file to distinguish an empty table from one that was never loaded.
            df.drop("season").limit(0).write.parquet(f"{staged_path}/season=0")

        season_glob = "/season=*" if by_season else ""
        if store.latest_note(f"{table}/_digests")[1] != summary | {
            "files": store.fingerprint(table + season_glob)
        }:
            store_schema(spark, staged_path, schema)
            store.add_note(
                f"{staged_path}/_digests",
                1,
                summary | {"files": store.fingerprint(staged_path + season_glob)},
            )
            swap_partitions(spark, table, {"": staged_path})
            refresh_catalog_entry(spark, table)
    return summary["rows"]


# Partition-level writes


def replace_seasons(
    df: DataFrame,
    table: str,
    seasons: Collection[int | None],
    layout: Layout = Layout(spread="as_read"),
    withdrawn: Collection[int | None] = (),
    written: str | None = None,
) -> None:
    """Replace the partitions for ``seasons`` with the matching rows of ``df``, creating the table if needed.

    A listed season with no rows is truncated, and ``withdrawn`` seasons are dropped. Other seasons are not
    rewritten and return null for new columns. If the job has already staged the rows partitioned by season,
    pass that directory as ``written`` to swap in those files.
    """
    spark = df.sparkSession
    store = Store(df.sparkSession, table)
    df = df.filter(is_in_null_safe("season", seasons)).withColumn(
        "season", col("season").cast("int")
    )
    schema = check_schema_compatible(df, table)

    with working_folder(spark, "_incoming", table) as staging_dir:
        data_dir = written or f"{staging_dir}/rows"
        if seasons and not written:
            layout.write(df, data_dir, by_season=True)
        staged_paths = {
            name: f"{data_dir}/{name}" for name in map(season_folder, seasons)
        }
        for staged_path in staged_paths.values():
            if not store.exists(staged_path):
                df.drop("season").limit(0).write.parquet(staged_path)
        store_schema(spark, table, schema)
        swap_partitions(
            spark, table, staged_paths | dict.fromkeys(map(season_folder, withdrawn))
        )
    refresh_catalog_entry(spark, table)


def replace_partition(
    df: DataFrame, table: str, partition_column: str, partition_value: int
) -> None:
    """Replace one partition of ``table`` with ``df``. A new partition is published in a single step."""
    spark = df.sparkSession
    schema = check_schema_compatible(
        df.withColumn(partition_column, lit(partition_value)), table, partition_column
    )
    with working_folder(spark, "_incoming", table) as staging_dir:
        df.hint("rebalance").write.parquet(f"{staging_dir}/rows")
        store_schema(spark, table, schema)
        swap_partitions(
            spark,
            table,
            {f"{partition_column}={partition_value:d}": f"{staging_dir}/rows"},
        )
    refresh_catalog_entry(spark, table)


def is_in_null_safe(column: str, values: Collection) -> Column:
    """Build a null-safe ``isin`` predicate over a small set of ``values`` that allows partition pruning."""
    is_listed = col(column).isin([value for value in values if value is not None])
    return is_listed | col(column).isNull() if None in values else is_listed


def upsert(
    df: DataFrame, table: str, keys: Sequence[str], partition_column: str
) -> None:
    """Upsert ``df`` into ``table``, replacing all existing rows with a matching key and keeping the rest.

    Key comparison is null-safe, and the key must determine the partition. ``df`` is read several times, so
    persist or checkpoint it if it is expensive to compute. Streams call this for every micro-batch, so it uses
    Spark's dynamic partition overwrite, which keeps no previous versions.
    """
    spark = df.sparkSession
    merged_df = df
    schema = check_schema_compatible(df, table, partition_column)
    if table_exists(spark, table):
        # There are few partitions, and filtering on their literal values enables partition pruning.
        affected_partitions = [
            row[0] for row in df.select(partition_column).distinct().collect()
        ]
        stored_df = (
            spark.read.schema(schema)
            .parquet(table)
            .filter(is_in_null_safe(partition_column, affected_partitions))
        )

        join_condition = [
            col(f"stored.{key}").eqNullSafe(col(f"incoming.{key}")) for key in keys
        ]
        unmatched_df = stored_df.alias("stored").join(
            df.select(*keys).alias("incoming"), join_condition, "left_anti"
        )
        merged_df = unmatched_df.unionByName(df, allowMissingColumns=True)

    store_schema(spark, table, schema)
    # Both branches coalesce small partitions into few files and split large ones across tasks. Stateful streaming
    # micro-batches run without adaptive query execution, so Spark would ignore the rebalance hint and every task
    # would write a file to every partition.
    if spark.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        merged_df = merged_df.hint("rebalance", partition_column)
    else:
        merged_df = merged_df.repartitionByRange(partition_column, *keys)
    writer = merged_df.write.partitionBy(partition_column)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)
    refresh_catalog_entry(spark, table)
