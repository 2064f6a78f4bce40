"""Integrity checks for the raw zone and core tables, and repair of core tables from the raw zone.

Loads rely on stored digests and never read the stored rows, so they neither detect nor replace a corrupted,
truncated or modified file. These jobs scan all the data and validate it against the metadata recorded at write
time, using the audit trail to determine what should exist.

Run them periodically, between loads. They delete nothing: data replaced by a repair is moved to ``_versions``.
"""

import logging
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    explode,
    lit,
    split,
    transform,
    when,
)

from chalkline.functions.expressions import content_digest, aggregate_digest
from chalkline.operators.lookup import salted_lookup
from chalkline.operators.publishing import (
    NULL_PARTITION,
    check_schema_compatible,
    overwrite_table,
    season_folder,
    store_schema,
    swap_partitions,
    table_schema,
)
from chalkline.plans.audit import Run, audited, source_files
from chalkline.plans.rebuild import (
    INJURY_UPSTREAM_LOADS,
    loads_in_effect,
    verify_raw_files,
    replay_load,
    verified_snapshots,
)
from chalkline.scratch import working_folder
from chalkline.sources.datasets import (
    TABLE_STATS,
    conform_schema,
    find_dataset,
    table_path,
)
from chalkline.sources.session_catalog import refresh_catalog_entry
from chalkline.sources.store import Store
from chalkline.sources.tables import LoadRejected, read_table

logger = logging.getLogger(__name__)

RAW_FILE_STATES = ("intact", "missing", "altered", "unlogged")


# Raw zone


def audit_raw_zone(spark: SparkSession, warehouse: str) -> DataFrame:
    """Verify every raw file against its logged checksum and report which loads can still be replayed.

    Returns one row per run and snapshot, with a file count for each of the ``RAW_FILE_STATES`` and the first failing
    path in ``first_fault``. ``is_sound`` means the snapshot exactly matches its logged files, and ``in_effect`` means
    current core data derives from it. Re-fetch any snapshot that is in effect but not sound, as it cannot restore
    its tables.

    Overwrites ``audit.raw_file_check`` with the state of each file, including orphaned files left by a load that
    stopped before logging them. The audit is logged as a run, with outcome ``partial`` if any file is not intact.
    """
    with audited(spark, warehouse, Run("audit_raw_zone", None, {})) as run:
        logged_files = source_files(spark, warehouse).dropna(subset=["raw_path"])
        file_states = verify_raw_files(logged_files, warehouse, ["raw"]).hint(
            "rebalance"
        )
        file_states = overwrite_table(file_states, f"{warehouse}/audit/raw_file_check")
        run.counts |= dict.fromkeys(RAW_FILE_STATES, 0) | dict(
            file_states.groupBy("state").count().collect()
        )
        active_run_ids = [
            load.run_id for load in loads_in_effect(spark, warehouse, run.run_id)
        ]
        run.outcome = (
            "ok" if run.counts["intact"] == sum(run.counts.values()) else "partial"
        )

    # An unlogged file invalidates a snapshot in any ancestor directory, since a replay would read it too.
    snapshot_cols = ["run_id", "dataset", "raw_snapshot"]
    segments = split("raw_path", "/")
    path_prefixes = transform(
        segments, lambda _, depth: array_join(F.slice(segments, 1, depth + 1), "/")
    )
    unlogged_files = file_states.filter(col("state") == "unlogged").withColumn(
        "raw_snapshot", explode(path_prefixes)
    )
    unlogged_files = salted_lookup(
        unlogged_files,
        logged_files.select(*snapshot_cols).distinct(),
        ["raw_snapshot"],
        ["raw_path"],
        "inner",
    )
    return (
        logged_files.select(*snapshot_cols, "raw_path")
        .join(file_states, "raw_path")
        .unionByName(unlogged_files)
        .groupBy(*snapshot_cols)
        .agg(
            *(
                count_if(col("state") == state).alias(state)
                for state in RAW_FILE_STATES
            ),
            F.min(when(col("state") != "intact", col("raw_path"))).alias("first_fault"),
        )
        .withColumns(
            {
                "is_sound": col("first_fault").isNull(),
                "in_effect": col("run_id").isin(active_run_ids),
            }
        )
    )


# Core tables


@dataclass
class TablePartition:
    """A unit of publication: one season partition of a core table, or the whole table if ``folder`` is ``""``."""

    table_fqn: str
    folder: str
    season: int | None
    published_rows: int | None = None
    found_rows: int | None = None
    state: str = "unverified"
    published_digest: str | None = None
    is_repaired: bool = False

    @property
    def is_damaged(self) -> bool:
        return self.state in ("altered", "unreadable", "missing")

    def path(self, warehouse: str) -> str:
        return f"{table_path(warehouse, self.table_fqn)}/{self.folder}".rstrip("/")

    def summary(self, store: Store, warehouse: str) -> dict:
        """Return the metadata recorded when this partition was published to ``warehouse``."""
        return store.latest_note(f"{self.path(warehouse)}/_digests")[1]


def _parse_season(partition_dir: str) -> int | None:
    value = partition_dir.removeprefix("season=")
    return None if value in ("", NULL_PARTITION) else int(value)


def _list_core_partitions(store: Store, warehouse: str) -> Iterator[TablePartition]:
    for table in store.visible(f"{warehouse}/core"):
        table_dir = f"{warehouse}/core/{table}"
        partition_dirs = [
            path.rpartition("/")[2] for path in store.glob(f"{table_dir}/season=*")
        ]
        is_partitioned = partition_dirs or store.exists(f"{table_dir}/_seasons")
        if not is_partitioned and (
            store.visible(table_dir, at_most=1) or store.exists(f"{table_dir}/_digests")
        ):
            partition_dirs = [""]
        for partition_dir in partition_dirs:
            yield TablePartition(
                f"core.{table}", partition_dir, _parse_season(partition_dir)
            )


def _find_missing_seasons(
    store: Store, warehouse: str, known_seasons: Collection[tuple[str, int | None]]
) -> Iterator[TablePartition]:
    """Yield the seasons in the manifest of each table's last full publish that are not in ``known_seasons``."""
    for table in store.visible(f"{warehouse}/core"):
        for partition_dir, entry in store.latest_note(
            f"{warehouse}/core/{table}/_seasons"
        )[1].items():
            part = TablePartition(
                f"core.{table}",
                partition_dir,
                _parse_season(partition_dir),
                entry["rows"],
                0,
                "missing",
                entry["digest"],
            )
            if (part.table_fqn, part.season) not in known_seasons:
                yield part


def _get_logged_writes(
    spark: SparkSession, warehouse: str
) -> dict[Row, dict[str, int]]:
    """Return the row count written to each core table by each load in effect, oldest load first."""
    loads_by_run_id = {load.run_id: load for load in loads_in_effect(spark, warehouse)}
    writes = {load: {} for load in loads_by_run_id.values()}
    table_stats = conform_schema(
        find_dataset(spark, warehouse, TABLE_STATS), TABLE_STATS
    )
    table_stats = table_stats.filter(
        col("run_id").isin(list(loads_by_run_id)) & col("table_fqn").startswith("core.")
    )
    for run_id, table_fqn, row_count in (
        table_stats.select("run_id", "table_fqn", "row_count").distinct().collect()
    ):
        writes[loads_by_run_id[run_id]][table_fqn] = row_count
    return writes


def _find_missing_partitions(
    writes: Mapping[Row, Mapping[str, int]], stored: Sequence[TablePartition]
) -> Iterator[TablePartition]:
    """Yield the season partitions and whole tables that appear in ``writes`` but have no match in ``stored``."""
    published_counts = {
        (table, load.season): row_count
        for load, tables in writes.items()
        for table, row_count in tables.items()
    }
    for (table_fqn, season), row_count in published_counts.items():
        table_parts = [part for part in stored if part.table_fqn == table_fqn]
        if not any(
            season in (None, part.season) or not part.folder for part in table_parts
        ):
            yield TablePartition(
                table_fqn,
                "" if season is None else season_folder(season),
                season,
                row_count,
                0,
                "missing",
            )


def _verify_partition(
    spark: SparkSession, warehouse: str, part: TablePartition
) -> TablePartition:
    """Set the state of ``part`` from a single scan of its rows and key digests, shuffling only partial aggregates."""
    store = Store(spark, warehouse)
    path = part.path(warehouse)
    if not (summary := part.summary(store, warehouse)):
        return part
    part.published_rows, part.published_digest = summary["rows"], summary["digest"]

    df = spark.read.schema(
        table_schema(spark, table_path(warehouse, part.table_fqn))
    ).parquet(path)
    df = df.withColumn("season", lit(part.season).cast("int")) if part.folder else df
    digests = df.select(lit("rows").alias("of"), content_digest(df).alias("digest"))
    if store.exists(f"{path}/_digests/keys"):
        key_digests = spark.read.schema("digest bigint").parquet(
            f"{path}/_digests/keys"
        )
        digests = digests.union(key_digests.select(lit("keys"), "digest"))
    try:
        totals = (
            digests.groupBy("of")
            .agg(F.count("*"), aggregate_digest(col("digest")))
            .collect()
        )
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        part.state = "unreadable"
        return part

    actual = dict.fromkeys(["rows", "keys"] if "key" in summary else ["rows"], (0, "0"))
    actual |= {kind: (count, digest) for kind, count, digest in totals}
    matches_summary = set(actual.values()) == {(summary["rows"], summary["digest"])}
    part.found_rows = actual["rows"][0]
    part.state = (
        "intact"
        if matches_summary and summary["files"] == store.fingerprint(path)
        else "altered"
    )
    return part


def _verify_core_partitions(
    spark: SparkSession,
    warehouse: str,
    writes: Mapping[Row, Mapping[str, int]],
    seasons: Sequence[int] | None,
) -> list[TablePartition]:
    store = Store(spark, warehouse)
    parts = list(_list_core_partitions(store, warehouse))
    # The table's manifest may be stale for a season that was loaded individually, so use the audit trail instead.
    loaded_seasons = {
        (table, load.season)
        for load, tables in writes.items()
        for table in tables
        if load.season is not None
    }
    parts += _find_missing_seasons(
        store,
        warehouse,
        loaded_seasons | {(part.table_fqn, part.season) for part in parts},
    )
    parts = [*parts, *_find_missing_partitions(writes, parts)]
    return [
        _verify_partition(spark, warehouse, part)
        for part in parts
        if seasons is None or part.season in seasons
    ]


def _build_report(spark: SparkSession, parts: Sequence[TablePartition]) -> DataFrame:
    schema = "table_fqn string, season int, published_rows bigint, found_rows bigint, state string, is_repaired boolean"
    return spark.createDataFrame([vars(part) for part in parts], schema)


def verify_core(
    spark: SparkSession, warehouse: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Verify every season partition and unpartitioned table in core against its published digest.

    Returns one row for each, optionally limited to ``seasons``, with ``published_rows``, ``found_rows`` and ``state``:

    - ``intact``: the files, rows and key digests match what was published.
    - ``altered``: a file was added or removed, or a value differs.
    - ``unreadable``: a file cannot be read as Parquet with the table's schema.
    - ``missing``: written by a load in effect or by the table's last snapshot, but the directory no longer exists,
      e.g. after an interrupted swap. A season deleted by a later snapshot does not count as missing.
    - ``unverified``: written without a digest, e.g. by a merge or an external tool, and therefore not scanned.

    Nothing is written to the warehouse.
    """
    parts = _verify_core_partitions(
        spark, warehouse, _get_logged_writes(spark, warehouse), seasons
    )
    return _build_report(spark, parts).drop("is_repaired")


def repair_core(
    spark: SparkSession, warehouse: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Restore damaged partitions from the raw zone and return the ``verify_core`` report plus ``is_repaired``.

    Only the loads needed to rebuild the damaged partitions are replayed, in a working directory. A partition is
    swapped in only if its rebuilt digest matches the published one, so a repair never reverts an unaudited write.
    Other partitions are untouched. A file added by an external tool counts as damage and is moved out with the old
    partition. A missing partition whose digest is also lost is restored as of its last audited load, and must match
    that load's logged row count. The repair is logged as a run, with outcome ``partial`` if any damage remains,
    e.g. because the raw snapshot is also corrupted.
    """
    with audited(
        spark, warehouse, Run("repair_core", None, {"seasons": seasons})
    ) as run:
        writes = _get_logged_writes(spark, warehouse)
        parts = _verify_core_partitions(spark, warehouse, writes, seasons)
        run.counts |= Counter(part.state for part in parts)
        if damaged := [part for part in parts if part.is_damaged]:
            with working_folder(spark, "_repair", warehouse) as rebuilt:
                for load in _find_upstream_loads(writes, damaged):
                    try:
                        snapshots = verified_snapshots(spark, warehouse, [load.run_id])[
                            load.run_id
                        ]
                        replay_load(spark, warehouse, rebuilt, load, snapshots)
                    except LoadRejected as error:
                        logger.warning(
                            "Cannot replay the run %s: %s", load.run_id, error
                        )
                for part in damaged:
                    part.is_repaired = _restore_partition(
                        spark, warehouse, rebuilt, part
                    )
        run.counts["repaired"] = sum(part.is_repaired for part in damaged)
        run.outcome = "ok" if run.counts["repaired"] == len(damaged) else "partial"
    return _build_report(spark, parts)


def _restore_partition(
    spark: SparkSession, warehouse: str, rebuilt: str, part: TablePartition
) -> bool:
    """Swap in a partition from the ``rebuilt`` warehouse if it matches what was published; return whether it did."""
    store = Store(spark, warehouse)
    table_dir = table_path(warehouse, part.table_fqn)
    rebuilt_summary = part.summary(store, rebuilt)
    if rebuilt_summary.get(
        "rows"
    ) != part.published_rows or part.published_digest not in (
        None,
        rebuilt_summary["digest"],
    ):
        return False
    if part.state == "missing" and part.folder:
        # The stored schema may have been lost along with the partition.
        store_schema(
            spark,
            table_dir,
            check_schema_compatible(
                read_table(spark, table_path(rebuilt, part.table_fqn)), table_dir
            ),
        )
    swap_partitions(spark, table_dir, {part.folder: part.path(rebuilt)})
    refresh_catalog_entry(spark, table_dir)
    return True


def _find_upstream_loads(
    writes: Mapping[Row, Mapping[str, int]], parts: Sequence[TablePartition]
) -> list[Row]:
    """Return the loads in ``writes`` that wrote any of ``parts``, plus their upstream dependencies."""
    direct_loads = [
        load
        for load, tables in writes.items()
        if any(
            part.table_fqn in tables and load.season in (None, part.season)
            for part in parts
        )
    ]
    needs_mapping = any(load.component == "ingest_injuries" for load in direct_loads)
    return [
        load
        for load in writes
        if load in direct_loads
        or (needs_mapping and load.component in INJURY_UPSTREAM_LOADS)
    ]
