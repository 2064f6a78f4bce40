"""Reload season partitions without scanning the stored data or rewriting unchanged partitions.

Each season's hidden ``_digests`` directory holds a summary: its row count and an order-independent digest of its
rows. An incoming season with the same summary is not written. If the season was loaded by key, the directory also
holds every key with its row digest, bucketed by key. Incoming digests are bucketed the same way, so counting the
changes is a shuffle-free join of two narrow tables. The incoming digests then replace the stored ones.

Digests are stored inside their partition and fingerprint its files, so any other overwrite or append removes or
invalidates them. A season without valid digests falls back to a one-time content comparison. A full refresh also
writes a manifest of seasons to ``_seasons``, to distinguish a lost partition from one that was deleted on purpose.
"""

from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from chalkline.functions.expressions import content_digest, aggregate_digest
from chalkline.operators.changes import CHANGE_COUNTS, changes_by_key
from chalkline.operators.publishing import (
    NULL_PARTITION,
    Layout,
    is_in_null_safe,
    replace_seasons,
    replace_table,
    season_folder,
    to_stored_schema,
    swap_partitions,
    table_schema,
)
from chalkline.scratch import working_folder
from chalkline.sources.store import Store
from chalkline.sources.tables import build_location_glob

# The bucket count is the power of two that keeps each bucket within this many keys. One task sorts, writes and compares
# a bucket, so buckets are kept small enough for a single season to use several cores.
KEYS_PER_BUCKET = 500_000

Season = int | None


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield an external table name, dropped on exit. Bucketing needs a catalog entry, but a plan outlives it."""
    name = f"default.digests_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _read_bucketed_table(
    spark: SparkSession, location: str, schema: StructType, buckets: int
) -> DataFrame:
    with _temporary_table_name(spark) as name:
        layout = f"CLUSTERED BY (key) SORTED BY (key) INTO {buckets:d} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {layout} LOCATION :path",
            {"path": location},
        )
        return spark.table(name)


def _read_season_summaries(
    spark: SparkSession, table: str, seasons: Collection[Season] | None
) -> dict[Season, dict] | None:
    """Read each stored season's summary, optionally limited to ``seasons``. Missing or stale summaries are empty.

    Returns ``None`` if the table is not partitioned by season.
    """
    store, summaries = Store(spark, table), {}
    for name in store.visible(table):
        column, _, value = name.partition("=")
        if column != "season":
            return None
        season = None if value == NULL_PARTITION else int(value)
        if seasons is None or season in seasons:
            _, meta = store.latest_note(f"{table}/{name}/_digests")
            summaries[season] = (
                meta
                if meta and meta.pop("files") == store.fingerprint(f"{table}/{name}")
                else {}
            )
    return summaries


def _publish_changed_seasons(
    rows: DataFrame,
    table: str,
    summaries: dict[Season, dict],
    full_refresh: bool,
    layout: Layout,
    digests_dir: str,
    written: str | None = None,
) -> list[Season]:
    """Replace the seasons whose ``summaries`` tell of other content than is stored, and return them.

    Each season then gets its summary, and the key digests in its folder below ``digests``, if any.
    """
    spark = rows.sparkSession
    store = Store(rows.sparkSession, table)
    stored = _read_season_summaries(spark, table, None if full_refresh else summaries)
    if full_refresh and not (
        stored
        and summaries
        and table_schema(spark, table) == to_stored_schema(rows.schema, "season")
    ):
        # A full refresh may drop columns or change their types, in which case every file must be rewritten.
        stored, changed = {}, list(summaries)
        replace_table(rows, table, by_season=True, layout=layout)
    else:
        stored = stored or {}
        changed = [
            season
            for season, summary in summaries.items()
            if any(
                stored.get(season, {}).get(stat) != summary[stat]
                for stat in ("rows", "digest")
            )
        ]
        replace_seasons(
            rows,
            table,
            changed,
            layout,
            withdrawn=stored.keys() - summaries.keys(),
            written=written,
        )

    staged_digests = {}
    for season, summary in summaries.items():
        if summary != stored.get(season):
            partition = season_folder(season)
            staging_path = staged_digests[f"{partition}/_digests"] = (
                f"{digests_dir}/summaries/{partition}"
            )
            store.add_note(
                staging_path,
                1,
                summary | {"files": store.fingerprint(f"{table}/{partition}")},
            )
            if store.exists(f"{digests_dir}/{partition}"):
                store.move(f"{digests_dir}/{partition}", f"{staging_path}/keys")
    swap_partitions(spark, table, staged_digests)
    if full_refresh:
        _write_season_manifest(store, table, summaries)
    return changed


def _write_season_manifest(
    store: Store, table: str, summaries: dict[Season, dict]
) -> None:
    """Write a new manifest version with every season's row count and digest, unless the latest one matches."""
    manifest = {
        season_folder(season): {"rows": summary["rows"], "digest": summary["digest"]}
        for season, summary in summaries.items()
    }
    version, latest_manifest = store.latest_note(f"{table}/_seasons")
    if latest_manifest != manifest:
        store.add_note(f"{table}/_seasons", version + 1, manifest)


def replace_changed_seasons(
    rows: DataFrame, table: str, layout: Layout = Layout()
) -> list[Season]:
    """Replace the full contents of ``table`` with ``rows``, which need no key. Return the seasons that were written."""
    rows = rows.withColumn("season", col("season").cast("int"))
    stats = (
        rows.groupBy("season")
        .agg(F.count("*"), aggregate_digest(content_digest(rows)))
        .collect()
    )
    summaries = {
        season: {"rows": count, "digest": digest} for season, count, digest in stats
    }
    with working_folder(
        rows.sparkSession, "_incoming", table.rpartition("/")[0]
    ) as work_dir:
        return _publish_changed_seasons(rows, table, summaries, True, layout, work_dir)


@dataclass
class Reload:
    """A pending load of keyed ``rows`` that replaces ``seasons`` of ``table``, or the whole table if ``None``.

    ``count_reload_changes`` populates ``changes``, which the caller uses to decide what to ``publish``. ``folder`` is
    an unused staging path on the table's file system, and ``expected_rows`` only determines the bucket count.
    """

    rows: DataFrame
    table: str
    key: Sequence[str]
    seasons: Collection[Season] | None
    folder: str
    expected_rows: int
    changes: dict[Season, dict] = field(default_factory=dict, init=False)
    _summaries: dict[Season, dict] = field(default_factory=dict, init=False)
    _buckets: int = field(default=1, init=False)
    _written: str | None = field(default=None, init=False)

    def __post_init__(self) -> None:
        if self.seasons is not None:
            self.rows = self.rows.filter(is_in_null_safe("season", self.seasons))
        self.rows = self.rows.withColumn("season", col("season").cast("int"))
        self.key = ["season", *(name for name in self.key if name != "season")]

    def write_ahead(self, layout: Layout) -> None:
        """Stage the rows in ``folder`` in their final layout, so that the source is read only once.

        Digests are then computed from the staged files, and ``publish`` swaps those in. The write is wasted for an
        unchanged or rejected season, so use this when the rows are few relative to the source or sure to be published.
        """
        layout.write(self.rows, f"{self.folder}/rows", by_season=True)
        self.use_written(f"{self.folder}/rows")

    def use_written(self, written: str) -> None:
        """Like ``write_ahead``, for rows already staged by season at ``written`` in the job's working directory."""
        staged = self.rows.sparkSession.read.schema(self.rows.schema).parquet(written)
        self.rows = (
            staged
            if self.seasons is None
            else staged.filter(is_in_null_safe("season", self.seasons))
        )
        self._written = written

    def _write_digests(self) -> DataFrame:
        """Write and return ``key, copies, digest`` for the incoming rows. Duplicate keys are combined map-side."""
        spark = self.rows.sparkSession
        keys_path = Store(spark, self.folder).full_name(f"{self.folder}/keys")
        digests = (
            self.rows.select(
                struct(*self.key).alias("key"),
                content_digest(self.rows).alias("digest"),
            )
            .groupBy("key")
            .agg(F.count("*").alias("copies"), F.min("digest").alias("digest"))
            .repartition(self._buckets, "key")
        )
        with _temporary_table_name(spark) as name:
            writer = digests.withColumn("season", col("key.season")).write.partitionBy(
                "season"
            )
            writer.bucketBy(self._buckets, "key").sortBy("key").saveAsTable(
                name, "parquet", path=keys_path
            )
        return _read_bucketed_table(
            spark, keys_path, to_stored_schema(digests.schema), self._buckets
        ).select(*digests.columns)

    def changes_by_key(self) -> DataFrame:
        """Write the incoming digests, and return each key's ``season``, ``digest`` and ``CHANGE_COUNTS``."""
        spark = self.rows.sparkSession
        store = Store(self.rows.sparkSession, self.table)
        stored = _read_season_summaries(spark, self.table, self.seasons)
        stored_schema = table_schema(spark, self.table)
        non_empty = {
            season: summary
            for season, summary in (stored or {}).items()
            if summary.get("rows") != 0
        }
        stored_buckets = {summary.get("buckets", 1) for summary in non_empty.values()}
        self._buckets = max(
            {1 << (self.expected_rows // KEYS_PER_BUCKET).bit_length(), *stored_buckets}
        )

        new = self._write_digests()
        row_count = col("copies")
        season = col("key.season")
        incoming_cols = [
            season,
            "digest",
            row_count.alias("incoming_rows"),
            (row_count > 1).cast("int").alias("duplicate_keys"),
        ]
        if stored is not None and not non_empty:
            return new.select(*incoming_cols, row_count.alias("inserted"))

        stored_types = {
            column.name.lower(): column.dataType.simpleString()
            for column in stored_schema
        }
        has_type_change = any(
            stored_types.get(name.lower(), dtype) != dtype
            for name, dtype in self.rows.dtypes
        )
        if (
            stored is None
            or has_type_change
            or any(summary.get("key") != self.key for summary in non_empty.values())
        ):
            existing = spark.read.schema(stored_schema).parquet(self.table)
            existing = (
                existing
                if self.seasons is None
                else existing.filter(is_in_null_safe("season", self.seasons))
            )
            content_diff = changes_by_key(self.rows, existing, self.key).select(
                "_key.season", *CHANGE_COUNTS
            )
            return content_diff.unionByName(
                new.select(season, "digest"), allowMissingColumns=True
            )

        location = (
            build_location_glob(
                store.full_name(self.table), [*map(season_folder, non_empty)]
            )
            + "/_digests/keys"
        )
        if stored_buckets == {self._buckets}:
            old = _read_bucketed_table(spark, location, new.schema, self._buckets)
        else:
            old = spark.read.schema(new.schema).parquet(location)
        is_stored = col("stored_digest").isNotNull()
        return new.join(
            old.select("key", col("digest").alias("stored_digest")), "key", "full"
        ).select(
            *incoming_cols,
            is_stored.cast("int").alias("existing_rows"),
            when(~is_stored, row_count).alias("inserted"),
            (col("digest") != col("stored_digest")).cast("int").alias("updated"),
            row_count.isNull().cast("int").alias("deleted"),
        )

    def note_changes(self, season: Season, stats: dict) -> None:
        self.changes[season] = {name: stats.get(name) or 0 for name in CHANGE_COUNTS}
        summary = {
            "rows": self.changes[season]["incoming_rows"],
            "digest": stats.get("digest", "0"),
        }
        self._summaries[season] = summary | {"key": self.key, "buckets": self._buckets}

    def total_changes(self) -> dict:
        return {
            name: sum(counts[name] for counts in self.changes.values())
            for name in CHANGE_COUNTS
        }

    def publish(
        self, layout: Layout, seasons: Collection[Season] | None = None
    ) -> list[Season]:
        """Publish the reload, optionally limited to ``seasons``. Return the seasons that were written."""
        full_refresh = self.seasons is None and seasons is None
        summaries = {
            season: summary
            for season, summary in self._summaries.items()
            if (seasons is None or season in seasons)
            and (summary["rows"] or not full_refresh)
        }
        if any(self.changes[season]["duplicate_keys"] for season in summaries):
            raise ValueError(
                f"rows with repeated keys cannot be published to {self.table}"
            )
        return _publish_changed_seasons(
            self.rows,
            self.table,
            summaries,
            full_refresh,
            layout,
            f"{self.folder}/keys",
            self._written,
        )


def count_reload_changes(*reloads: Reload) -> None:
    """Populate each reload's ``changes`` with its per-season ``CHANGE_COUNTS``, computed in one shared job.

    For a duplicate incoming key, which every load rejects, only one of its rows is compared for ``updated``.
    """
    # Write the tables' digests concurrently. Each thread needs its own copy of the caller's job group.
    spark = reloads[0].rows.sparkSession
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(reload.changes_by_key))
            for reload in reloads
        ]
    per_key = [
        future.result().withColumn("reload", lit(index))
        for index, future in enumerate(futures)
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), per_key
    )
    totals = [
        F.sum(name).alias(name) for name in CHANGE_COUNTS if name in combined.columns
    ]
    for reload in reloads:
        for season in reload.seasons or ():
            reload.note_changes(season, {})
    digest = aggregate_digest(col("digest")).alias("digest")
    for row in combined.groupBy("reload", "season").agg(digest, *totals).collect():
        reloads[row.reload].note_changes(row.season, row.asDict())
