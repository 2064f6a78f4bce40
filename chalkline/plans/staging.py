"""Overwrite staging tables with Parquet deliveries from the raw zone.

Encoding Parquet costs several times as much as reading it, and a staging table holds the delivered data unchanged.
The source files are therefore copied directly whenever they contain all of the table's columns.
"""

import posixpath
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation

from chalkline.operators.publishing import overwrite_table, to_stored_schema
from chalkline.scratch import working_folder
from chalkline.sources.landing import hash_files
from chalkline.sources.session_catalog import refresh_catalog_entry
from chalkline.sources.store import Store


def rewrite_into_staging(
    rows: DataFrame, table: str, *figures: Column
) -> tuple[DataFrame, dict]:
    """Overwrite ``table`` with ``rows``, and return the written table and the observed metrics for ``figures``."""
    observation = Observation()
    return overwrite_table(rows.observe(observation, *figures), table), observation.get


def _force_full_scan(rows: DataFrame) -> None:
    rows.write.format("noop").mode("overwrite").save()


def copy_into_staging(
    rows: DataFrame,
    table: str,
    *figures: Column,
    snapshots: Mapping[int | None, str],
    numbered_by: str | None = None,
    read_by: Callable[[DataFrame], None] = _force_full_scan,
) -> tuple[DataFrame, dict]:
    """Like ``rewrite_into_staging``, but copy the files. ``rows`` must be the unmodified content of ``snapshots``.

    The snapshots are files or directories with a common parent. If there are several, ``rows`` must hold each row's
    snapshot key in the added partition column ``numbered_by``. A full scan still runs first, so a corrupt file fails
    here and is never staged. To reuse that scan, pass an action that reads all rows and columns as ``read_by``.
    Snapshots with subdirectories are rewritten without calling it, as directory names may encode partition columns.
    """
    spark = rows.sparkSession
    store = Store(rows.sparkSession, table)
    dest_paths = {}
    for key, snapshot in snapshots.items():
        name, dest_dir = posixpath.basename(snapshot), (
            f"{table}/{numbered_by}={key}" if numbered_by else table
        )
        source_paths = (
            [f"{name}/{file}" for file in store.visible(snapshot)]
            if store.is_folder(snapshot)
            else [name]
        )
        dest_paths |= {
            path: f"{dest_dir}/{posixpath.basename(path)}" for path in source_paths
        }
    if len(dest_paths) != len(rows.inputFiles()) or any(
        "=" in posixpath.basename(path) for path in dest_paths
    ):
        return rewrite_into_staging(rows, table, *figures)

    observation = Observation()
    schema = to_stored_schema(rows.schema, numbered_by)
    read_by(rows.observe(observation, *figures))

    (source_root,) = {posixpath.dirname(snapshot) for snapshot in snapshots.values()}
    files = spark.createDataFrame(pa.table({"local_path": list(dest_paths)}))
    files = files.repartition(
        min(len(dest_paths), spark.sparkContext.defaultParallelism)
    )
    with working_folder(spark, "_incoming", posixpath.dirname(table)) as temp_dir:
        hash_files(files, source_root, copy_to=temp_dir).write.format("noop").mode(
            "overwrite"
        ).save()
        overwrite_table(
            rows.select(*(f"`{name}`" for name in schema.names)).limit(0),
            table,
            numbered_by,
        )
        for path, dest_path in dest_paths.items():
            store.move(f"{temp_dir}/{path}", dest_path)
    refresh_catalog_entry(spark, table)
    return spark.read.schema(schema).parquet(table), observation.get
