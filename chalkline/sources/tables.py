"""Readers for Parquet tables and deliveries.

A job that publishes a table stores its schema in the table's hidden ``_schema`` directory. Readers use that schema
and open no data files until after partition pruning, so one season's files can neither slow down nor break a
query for another season. Columns are resolved by name, and a column that is missing from a file is read
as null.

A *log* is an append-only table. New records are written to the directory of the open segment, ``segment=N``.
Compaction merges them into a few files under ``_compacted`` and advances the high-water mark N. Readers then scan
the compacted files and only the segments at or above the mark.
"""

import re
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chalkline.sources.store import Store

# Hidden directories where Spark and this library keep internal Parquet files, separate from regular table data.
INTERNAL_PATH_PATTERN = re.compile(
    r"/_(temporary|compacted|digests|versions|incoming-\w+)/|/\.spark-staging-"
)


class LoadRejected(ValueError):
    """Raised when a delivery fails validation. ``code`` identifies the failed check and is stored with the run."""

    def __init__(self, code: str, message: str):
        super().__init__(message)
        self.code = code


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether any data has been committed at ``path``. Failed writes leave only hidden files."""
    return bool(Store(spark, path).visible(path, at_most=1))


@dataclass(frozen=True)
class LogState:
    """File layout of a log table, with paths relative to its directory.

    The ``compacted`` files contain the segments below the high-water ``mark``, except for the ``late`` files: those
    that arrived during the last compaction or that another tool wrote to the table root. ``absorbed`` lists the
    files in those same locations that are already included in the compacted files.
    """

    mark: int
    compacted: list[str]
    absorbed: list[str]
    late: list[str]

    @property
    def open_segment(self) -> str:
        return f"segment={self.mark}"


def read_log_state(store: Store, log_path: str) -> LogState:
    high_water_mark, manifest = store.latest_note(f"{log_path}/_compacted")
    sealed_segment = f"segment={high_water_mark - 1}"
    merged_files = manifest.get("absorbed", [])
    files = [
        name for name in store.visible(log_path) if not name.startswith("segment=")
    ]
    files += [
        f"{sealed_segment}/{name}"
        for name in store.visible(f"{log_path}/{sealed_segment}")
    ]
    return LogState(
        high_water_mark,
        manifest.get("files", []),
        merged_files,
        sorted(set(files) - set(merged_files)),
    )


@dataclass(frozen=True)
class Table:
    """Table metadata: the stored ``schema``, if any, and the ``paths`` of its data files and directories."""

    schema: StructType | None
    paths: list[str]


def describe_table(spark: SparkSession, table_path: str) -> Table:
    store = Store(spark, table_path)
    metadata = (
        store.latest_note(f"{table_path}/_schema")[1]
        if store.is_folder(table_path)
        else {}
    )
    paths = [table_path]
    if metadata.get("is_log"):
        state = read_log_state(store, table_path)
        open_segments = (
            [state.open_segment]
            if store.exists(f"{table_path}/{state.open_segment}")
            else []
        )
        paths = [
            f"{table_path}/{subpath}"
            for subpath in state.compacted + state.late + open_segments
        ]
    return Table(StructType.fromJson(metadata["schema"]) if metadata else None, paths)


def build_location_glob(base_dir: str, subpaths: Sequence[str]) -> str:
    """Build a single catalog location for ``subpaths`` under ``base_dir``, using a glob if there are several."""
    return (
        f"{base_dir}/{{{','.join(subpaths)}}}"
        if len(subpaths) > 1
        else "/".join([base_dir, *subpaths])
    )


def infer_merged_schema(spark: SparkSession, table_path: str) -> StructType:
    """Merge the schemas of all files in a table. Reads every Parquet footer and fails if any is corrupt."""
    return (
        spark.read.option("mergeSchema", True)
        .parquet(*describe_table(spark, table_path).paths)
        .schema
    )


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a table using its stored schema.

    A table written by another tool has no stored schema until ``adopt_tables`` is run. In that case, the schema
    is inferred from one readable file per partition.
    """
    metadata = describe_table(spark, table_path)
    if metadata.schema is not None:
        return spark.read.schema(metadata.schema).parquet(*metadata.paths)

    store = Store(spark, table_path)
    if not any("=" in name for name in store.visible(table_path, at_most=1)):
        return spark.read.parquet(table_path)
    partitions = [f"{table_path}/{name}" for name in store.visible(table_path)]
    samples = [
        f"{partition}/{name}"
        for partition in partitions
        for name in store.visible(partition, at_most=1)
    ]

    def infer_schema(*files: str) -> StructType | None:
        with suppress(PySparkException, Py4JJavaError):
            return (
                spark.read.options(basePath=table_path, mergeSchema=True)
                .parquet(*files)
                .schema
            )

    schema = (
        infer_schema(*samples)
        or infer_schema(*filter(infer_schema, samples))
        or infer_merged_schema(spark, table_path)
    )
    return spark.read.schema(schema).parquet(table_path)


def reject_hidden_files(spark: SparkSession, delivery_path: str) -> None:
    """Raise if a delivery has data files that Spark would skip as hidden, since their rows would appear deleted."""
    store = Store(spark, delivery_path)
    hidden_files = []
    for depth in count(1):
        entries = [
            "/" + "/".join(path.split("/")[-depth:])
            for path in store.glob(delivery_path + "/*" * depth)
        ]
        if not entries:
            break
        hidden_files += [
            path
            for path in entries
            if re.search(r"/[_.].*\.parquet\Z", path)
            and not INTERNAL_PATH_PATTERN.search(path)
        ]
    if hidden_files:
        message = f"{len(hidden_files)} files in {delivery_path} have a name with . or _ first, such as {hidden_files[0][1:]}"
        raise LoadRejected("HIDDEN_FILES", message)


def read_delivery(spark: SparkSession, delivery_path: str) -> DataFrame:
    """Read a delivered Parquet file or directory with schema merging, rejecting it if any data files are hidden."""
    reject_hidden_files(spark, delivery_path)
    return spark.read.option("mergeSchema", True).parquet(delivery_path)
