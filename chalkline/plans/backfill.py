"""Loading many seasons of plays at once: from one table of all history, or from a folder of season files.

Every season is a run of its own, with its files, gates and change counts, and one that fails holds up no other.
The seasons of a batch share their scans and writes; if those fail, each season is tried again by itself. What is
done already is learned from the audit trail, so after a stop the same call carries on.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_and,
    coalesce,
    col,
    count_if,
    from_json,
    lit,
    max_by,
    mode,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from chalkline.operators.changes import PLAY_KEY
from chalkline.operators.publishing import season_folder, widen
from chalkline.plans.audit import (
    Receipt,
    Run,
    current_runs,
    list_delivered_files,
    is_within,
    create_raw_snapshot,
    log_finish,
    log_snapshot,
    log_start,
    source_files,
)
from chalkline.plans.ingest import (
    FIRST_SEASON,
    LAYOUTS,
    PLAY_LOADS,
    STAGING_NOTE,
    publish_plays,
    with_season,
)
from chalkline.plans.quality import PLAYS_GATE
from chalkline.plans.staging import copy_into_staging, rewrite_into_staging
from chalkline.scratch import ensure_checkpoint_dir, working_folder
from chalkline.sources.landing import hash_files
from chalkline.sources.store import Store
from chalkline.sources.tables import (
    LoadRejected,
    read_delivery,
    reject_hidden_files,
    table_exists,
)

logger = logging.getLogger(__name__)

SEASON_IN_NAME = re.compile(r"(?<![0-9A-Za-z])(?:19|20)\d\d(?![0-9A-Za-z])")


def backfill_plays(
    spark: SparkSession,
    warehouse: str,
    delivery: str,
    first_season: int = FIRST_SEASON,
    last_season: int | None = None,
    seasons_per_batch: int = 10,
    source: str = "plays_feed",
    origin_url: str | None = None,
    min_rows: int = 1,
) -> dict[int, str]:
    """Load a range of seasons from one Parquet table of plays; return the outcome of each attempt.

    A season needs ``min_rows`` plays and unique keys. Seasons that the registry shows as loaded from this path are
    skipped. If the table is partitioned by season, each run keeps and logs only its own partition.
    """
    reject_hidden_files(spark, delivery)
    names = Store(spark, delivery).visible(delivery)
    parts = {
        int(match[1]): name
        for name in names
        if (match := re.fullmatch(r"season=(\d+)", name))
    }
    if not parts:
        # Damaged files are passed over while looking for seasons, but never while loading.
        lenient = spark.read.options(mergeSchema=True, ignoreCorruptFiles=True).parquet(
            delivery
        )
        parts = {
            row.season: ""
            for row in lenient.select(col("season").cast("int"))
            .dropna()
            .distinct()
            .collect()
        }

    loaded = (
        _get_play_load_runs(spark, warehouse)
        .filter(
            (col("component") == "backfill_plays")
            & (col("delivery") == delivery)
            & (col("outcome") == "ok")
        )
        .select("season")
    )
    receipts = {}
    for season in sorted(
        _filter_season_range(parts, first_season, last_season)
        - {row[0] for row in loaded.distinct().collect()}
    ):
        run = Run(
            "backfill_plays",
            source,
            {"delivery": delivery, "season": season},
            counts={"season": season},
        )
        receipts[season] = Receipt(run, f"pbp_{season}", origin_url, parts[season])

    def load(runs: Mapping[int, Run]) -> None:
        seasons_by_path = {
            run.counts["raw_snapshot"]: season for season, run in runs.items()
        }
        plays = _union_deliveries(
            [
                _read_season(spark, warehouse, path, season)
                for path, season in seasons_by_path.items()
            ]
        )
        rows = plays.count()
        PLAYS_GATE.admit(delivery, plays.columns, rows, 0)
        publish_plays(plays, warehouse, runs, rows, min_rows)

    return _load_in_batches(
        spark, warehouse, delivery, receipts, seasons_per_batch, load
    )


def sync_plays(
    spark: SparkSession,
    warehouse: str,
    folder: str,
    origin_urls: Mapping[str, str] | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int | None = None,
    min_rows: int | None = None,
    seasons_per_batch: int = 16,
    source: str = "plays_feed",
) -> dict[int, str]:
    """Bring the plays in step with a ``folder`` that has one Parquet file, or one folder of them, per season.

    An entry's season is the year in its name, as in ``plays_2024.parquet`` or ``season=2024``, or else that of most
    rows. ``origin_urls`` say by name where each was fetched from. A season is ``unchanged``, and is neither
    read nor rewritten, if its files have the checksums that its last successful load logged, whatever their names
    and times. Each other season is tried, with the gates of ``ingest_plays``, and ends ``ok`` or ``fail``.
    """
    reject_hidden_files(spark, folder)
    parts = _list_season_entries(spark, folder)
    parts = {
        season: parts[season]
        for season in sorted(_filter_season_range(parts, first_season, last_season))
    }
    receipts = {}
    for season in sorted(
        parts.keys() - _find_unchanged_seasons(spark, warehouse, folder, parts)
    ):
        run = Run(
            "sync_plays",
            source,
            {"delivery": f"{folder}/{parts[season]}", "season": season},
        )
        receipts[season] = Receipt(
            run, f"pbp_{season}", (origin_urls or {}).get(parts[season]), parts[season]
        )

    def load(runs: Mapping[int, Run]) -> None:
        snapshots = {
            season: f"{warehouse}/{run.counts['raw_snapshot']}"
            for season, run in runs.items()
        }
        kept = {
            season: read_delivery(spark, snapshot)
            for season, snapshot in snapshots.items()
        }
        files = {season: with_season(rows, season) for season, rows in kept.items()}
        delivered = _union_deliveries(
            [
                rows.withColumn("file_season", lit(season))
                for season, rows in files.items()
            ]
        )
        sizes = [
            count_if(col("file_season") == season).alias(str(season)) for season in runs
        ]
        with working_folder(spark, "_incoming", warehouse) as incoming:
            written = f"{incoming}/pbp"
            stage = partial(
                copy_into_staging, snapshots=snapshots, numbered_by="file_season"
            )
            if not all("season" in rows.columns for rows in kept.values()):
                stage = rewrite_into_staging
            elif _can_write_ahead(files, warehouse):
                # Staging reads every value, and the same pass can write the seasons. They enter core after the gates.
                stage = partial(
                    stage,
                    read_by=partial(_write_seasons, files[min(files)].columns, written),
                )
            staged, staged_rows = stage(delivered, f"{warehouse}/stg/pbp", *sizes)
            written_to = written if table_exists(spark, written) else None

            # Files with the same columns are published together, so a rejected file's new column stays out of core.
            admitted = defaultdict(dict)
            for season, run in runs.items():
                rows = run.counts["stg_rows"] = staged_rows[str(season)]
                try:
                    PLAYS_GATE.admit(
                        parts[season], files[season].columns, rows, min_rows
                    )
                except LoadRejected as rejection:
                    run.error = rejection
                else:
                    run.wrote("stg.pbp", rows, note=f"{STAGING_NOTE} (season={season})")
                    admitted[tuple(files[season].columns)][season] = run
            for columns, alike in admitted.items():
                plays, expected_rows = _select_matching_season_plays(
                    staged, columns
                ), sum(staged_rows.values())
                publish_plays(
                    plays,
                    warehouse,
                    alike,
                    expected_rows,
                    is_filed_by_season=True,
                    written_to=written_to,
                )

    outcomes = _load_in_batches(
        spark, warehouse, folder, receipts, seasons_per_batch, load
    )
    return {season: outcomes.get(season, "unchanged") for season in parts}


def _filter_season_range(
    seasons: Collection[int], first: int, last: int | None
) -> set[int]:
    return {season for season in seasons if first <= season <= (last or season)}


def _read_season(
    spark: SparkSession, warehouse: str, raw_path: str, season: int
) -> DataFrame:
    return with_season(read_delivery(spark, f"{warehouse}/{raw_path}"), season)


def _union_deliveries(deliveries: list[DataFrame]) -> DataFrame:
    """All rows, by column name. Deliveries that disagree on a type are an error rather than being cast."""
    reduce(widen, (delivery.schema for delivery in deliveries))
    return reduce(
        lambda first, second: first.unionByName(second, allowMissingColumns=True),
        deliveries,
    )


def _select_matching_season_plays(
    filed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Those ``columns`` of the plays that lie in the file of their own season."""
    return filed.filter(col("season") == col("file_season")).select(
        *(f"`{name}`" for name in columns)
    )


def _can_write_ahead(files: Mapping[int, DataFrame], warehouse: str) -> bool:
    """Whether the seasons' ``files`` fit one table of plays, and none can turn out to be stored just so already."""
    first, *others = files.values()
    stored = Store(first.sparkSession, warehouse).visible(f"{warehouse}/core/pbp")
    return (
        set(PLAY_KEY) <= set(first.columns)
        and isinstance(first.schema["season"].dataType, NumericType)
        and all(rows.columns == first.columns for rows in others)
        and not any(season_folder(season) in stored for season in files)
    )


def _write_seasons(columns: Sequence[str], folder: str, filed: DataFrame) -> None:
    plays = _select_matching_season_plays(filed, columns).withColumn(
        "season", col("season").cast("int")
    )
    LAYOUTS["pbp"].write(plays, folder, by_season=True)


def _get_play_load_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """The runs that tried to load a season of plays, with their ``delivery`` and ``season``."""
    runs = current_runs(spark, warehouse).filter(col("component").isin(*PLAY_LOADS))
    return runs.withColumn(
        "params", from_json("params_json", "delivery string, season int")
    ).select("*", "params.*")


def _list_season_entries(spark: SparkSession, folder: str) -> dict[int, str]:
    """The name of each season's file or folder. Unfinished downloads and other kinds of file are no entries."""
    entries = {}
    for name in Store(spark, folder).visible(folder):
        if "." in name and not name.endswith(".parquet"):
            continue
        seasons = set(map(int, SEASON_IN_NAME.findall(name)))
        if len(seasons) != 1:
            commonest = mode(col("season").cast("int"), deterministic=True)
            seasons = set(
                read_delivery(spark, f"{folder}/{name}").agg(commonest).first()
            ) - {None}
        if len(seasons) != 1 or seasons & entries.keys():
            raise LoadRejected(
                "UNCLEAR_SEASON", f"{folder}/{name} is not the only entry of one season"
            )
        entries[seasons.pop()] = name
    return entries


def _find_unchanged_seasons(
    spark: SparkSession, warehouse: str, folder: str, parts: Mapping[int, str]
) -> set[int]:
    """The seasons whose files have just the checksums, each as often, that their last successful load logged.

    A later load that was stopped or broke, rather than being rejected, may have written. Its season is tried again.
    """
    may_have_written = _get_play_load_runs(spark, warehouse).filter(
        ~col("error_class").eqNullSafe(LoadRejected.__name__)
    )
    latest = (
        may_have_written.groupBy("season")
        .agg(max_by(struct("run_id", "outcome"), "started_at"))
        .collect()
    )
    run_ids = {
        season: run.run_id
        for season, run in latest
        if season in parts and run.outcome == "ok"
    }
    if not run_ids:
        return set()

    def by_season(files: DataFrame, belongs: Callable[[int], Column]) -> DataFrame:
        season = coalesce(*(when(belongs(season), season) for season in run_ids))
        return files.withColumn("season", season).dropna(subset=["season"])

    delivered = hash_files(
        by_season(
            list_delivered_files(spark, folder), lambda season: is_within(parts[season])
        ),
        folder,
    )
    logged = by_season(
        source_files(spark, warehouse), lambda season: col("run_id") == run_ids[season]
    )
    compared = (
        delivered.select("season", "sha256", lit(1).alias("surplus"))
        .union(logged.select("season", "sha256", lit(-1)))
        .groupBy("season", "sha256")
        .agg(F.sum("surplus").alias("surplus"))
        .groupBy("season")
        .agg(bool_and(col("surplus") == 0))
    )
    return {season for season, is_same in compared.collect() if is_same}


def _load_in_batches(
    spark: SparkSession,
    warehouse: str,
    delivery: str,
    receipts: Mapping[int, Receipt],
    seasons_per_batch: int,
    load: Callable[[Mapping[int, Run]], None],
) -> dict[int, str]:
    """Keep the seasons' files in the raw zone, and have ``load`` publish them, each within its audited run."""
    if not receipts:
        return {}
    ensure_checkpoint_dir(spark)
    is_wanted = array_contains(
        array(*(is_within(receipt.part) for receipt in receipts.values())), True
    )
    snapshot = create_raw_snapshot(
        list_delivered_files(spark, delivery).filter(is_wanted),
        delivery,
        warehouse,
        "pbp",
    )
    snapshot = snapshot._replace(files=snapshot.files.checkpoint())

    seasons = list(receipts)
    for offset in range(0, len(seasons), seasons_per_batch):
        runs = {
            season: receipts[season].run
            for season in seasons[offset : offset + seasons_per_batch]
        }
        log_start(spark, warehouse, *runs.values())
        try:
            logged = log_snapshot(
                snapshot, warehouse, [receipts[season] for season in runs]
            )
            for run, raw in zip(runs.values(), logged, strict=True):
                run.counts |= {f"raw_{name}": value for name, value in raw.items()}
            _load_with_per_season_fallback(runs, load)
        except Exception as error:
            for run in runs.values():
                run.error = error
            raise
        finally:
            log_finish(spark, warehouse, *runs.values())
    return {season: receipt.run.outcome for season, receipt in receipts.items()}


def _load_with_per_season_fallback(
    runs: Mapping[int, Run], load: Callable[[Mapping[int, Run]], None]
) -> None:
    try:
        load(runs)
    except Exception as error:
        logger.warning(
            "The load of the seasons %s failed: %s",
            list(runs),
            str(error).partition("\n")[0],
        )
        for season, run in runs.items():
            if len(runs) == 1:
                run.error = error
            elif run.outcome != "ok":
                run.error, run.table_stats, run.retry_count = (
                    None,
                    [],
                    run.retry_count + 1,
                )
                _load_with_per_season_fallback({season: run}, load)
