"""Append and compaction operations for log tables. See ``chalkline.sources.tables`` for the layout.

Log files are immutable and are never moved or deleted. A compaction writes new files and commits them with one
small manifest, so it can be interrupted at any point and blocks neither readers nor appends. The records it
covers are determined by file name, never by timestamp. Compactions of the same log must not run concurrently.
Readers in this library only need the last two segments.
"""

import math
from collections.abc import Callable
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from chalkline.operators.publishing import store_schema, table_schema, widen
from chalkline.scratch import working_folder
from chalkline.sources.session_catalog import refresh_catalog_entry
from chalkline.sources.store import Store
from chalkline.sources.tables import read_log_state

FILE_BYTES = 128 << 20


def append_to_log(df: DataFrame, log_path: str) -> None:
    """Append ``df`` to a log, creating it if needed. New columns are allowed, but type changes are not."""
    spark = df.sparkSession
    store = Store(df.sparkSession, log_path)
    schema = widen(table_schema(spark, log_path), df.schema)
    with working_folder(spark, "_incoming", log_path) as staging_dir:
        df.write.parquet(f"{staging_dir}/rows")
        store_schema(spark, log_path, schema, is_log=True)
        # Resolve the segment after the write, since compactions may have committed while the job was running.
        segment, _ = store.latest_note(f"{log_path}/_compacted")
        for name in store.visible(f"{staging_dir}/rows"):
            store.move(
                f"{staging_dir}/rows/{name}", f"{log_path}/segment={segment}/{name}"
            )
    refresh_catalog_entry(spark, log_path)


def append_records(spark: SparkSession, records: pa.Table, log_path: str) -> None:
    """Append a small batch of driver-side records, such as run start events, to a log.

    Unlike ``append_to_log``, this runs no Spark job, so a load can record its failure even with no executors left.
    """
    store = Store(spark, log_path)
    buffer = pa.BufferOutputStream()
    pq.write_table(records, buffer)
    schema = widen(
        table_schema(spark, log_path),
        from_arrow_schema(records.schema, prefer_timestamp_ntz=True),
    )
    store_schema(spark, log_path, schema, is_log=True)
    segment, _ = store.latest_note(f"{log_path}/_compacted")
    store.write_bytes(
        f"{log_path}/segment={segment}/part-{uuid4()}.parquet",
        buffer.getvalue().to_pybytes(),
    )
    refresh_catalog_entry(spark, log_path)


def compact_log(
    spark: SparkSession,
    log_path: str,
    sort_by: str,
    file_bytes: int = FILE_BYTES,
    on_written: Callable[[], None] | None = None,
) -> int:
    """Compact the files appended since the last compaction and return their count.

    Previously compacted files are rewritten only if they are smaller than half of ``file_bytes``, so the cost
    scales with the new records and the file count scales with the log's size. This is a no-op if there are no
    new files. ``on_written`` is called after the compacted files are written but before they are committed.
    """
    store = Store(spark, log_path)
    state = read_log_state(store, log_path)
    segment_files = [
        f"{state.open_segment}/{name}"
        for name in store.visible(f"{log_path}/{state.open_segment}")
    ]
    if not (new_files := state.late + segment_files):
        return 0

    sizes = {
        name: store.size(f"{log_path}/{name}") for name in state.compacted + new_files
    }
    retained_files = [name for name in state.compacted if 2 * sizes[name] >= file_bytes]
    files_to_compact = sorted(sizes.keys() - retained_files)
    schema = table_schema(spark, log_path)
    output_dir = f"_compacted/{uuid4().hex}"
    (
        spark.read.schema(schema)
        .parquet(*(f"{log_path}/{name}" for name in files_to_compact))
        .repartition(
            max(1, math.ceil(sum(map(sizes.get, files_to_compact)) / file_bytes))
        )
        .sortWithinPartitions(sort_by if sort_by in schema.names else schema.names[0])
        .write.parquet(f"{log_path}/{output_dir}")
    )
    if on_written:
        on_written()

    files = retained_files + [
        f"{output_dir}/{name}" for name in store.visible(f"{log_path}/{output_dir}")
    ]
    root_files = [name for name in state.absorbed + state.late if "/" not in name]
    store_schema(spark, log_path, table_schema(spark, log_path), is_log=True)
    store.add_note(
        f"{log_path}/_compacted",
        state.mark + 1,
        {"files": files, "absorbed": root_files + segment_files},
    )
    refresh_catalog_entry(spark, log_path)
    return len(new_files)
