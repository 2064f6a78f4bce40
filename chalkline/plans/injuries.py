"""Ingestion of injury reports and preseason games from a secondary source, mapped to warehouse persons and games.

The source shares no ids with the primary feeds. Games are matched on a fixture key (the date and both teams), and
persons on any of their external ids. The schedule is the source of truth: its games are never modified, and records
that cannot be mapped or that conflict with it are quarantined.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    conv,
    current_timestamp,
    format_string,
    greatest,
    lit,
    lower,
    struct,
    substring,
    trim,
    when,
)

from chalkline.operators.lookup import salted_lookup
from chalkline.operators.publishing import overwrite_table, replace_table
from chalkline.plans.audit import Run, audited, source_files
from chalkline.plans.ingest import stage_delivery
from chalkline.plans.second_sources import player_identities
from chalkline.sources.datasets import (
    GAMES,
    PLAYERS,
    conform_schema,
    find_dataset,
    game_match_key,
    table_path,
)
from chalkline.sources.tables import LoadRejected, read_table, table_exists

# Maps each feed to its record type, id column, core table (mapped records) and quarantine table (all other records).
INJURY_FEEDS = {
    "preseason_events": (
        "event",
        "event_id",
        "core.preseason_event",
        "audit.quarantine_preseason_event",
    ),
    "injury_reports": (
        "report",
        "report_id",
        "core.injury",
        "audit.quarantine_injury_report",
    ),
}


def ingest_injuries(
    spark: SparkSession,
    warehouse: str,
    reports_delivery: str,
    events_delivery: str,
    reports_url: str | None = None,
    events_url: str | None = None,
    source: str = "injury_feed",
) -> str:
    """Load injury reports and preseason events and return the run id. Players and games must already be loaded.

    - ``core.preseason_game`` holds one row per fixture missing from the schedule, keyed by ``PRE_`` plus its minimum
      event id. Scores are null if its events conflict. Pages and reports show these alongside the other games.
    - ``core.preseason_event`` and ``core.injury`` hold the full mapped records with their ``game_id``. Reports
      also get the person's ``entity_id``, and ``is_latest`` flags the latest report for each person and game.
    - All other records overwrite the two quarantine tables in ``INJURY_FEEDS`` and mark the run ``partial``.

    Each row records its source, its snapshot checksum and the time that content was first
    retrieved, so reloading the same delivery is idempotent for the core tables.
    """
    params = {"reports": reports_delivery, "events": events_delivery}
    deliveries = {
        "preseason_events": (events_delivery, events_url),
        "injury_reports": (reports_delivery, reports_url),
    }
    with audited(spark, warehouse, Run("ingest_injuries", source, params)) as run:
        staged = {}
        for dataset, delivery in deliveries.items():
            staged[dataset], row_count = stage_delivery(
                spark, warehouse, run, dataset, *delivery
            )
            run.counts[f"stg_{dataset}_rows"] = row_count
        publish_injuries(staged, warehouse, run, source_files(spark, warehouse))
    return run.run_id


def publish_injuries(
    staged: Mapping[str, DataFrame], warehouse: str, run: Run, files: DataFrame
) -> None:
    """Map and write the records staged by ``ingest_injuries``. ``files`` is the source file log that includes the run."""
    spark = files.sparkSession
    if "external_ids" not in find_dataset(spark, warehouse, PLAYERS).columns:
        raise LoadRejected(
            "MISSING_KEY_COLUMN",
            "reports cannot be mapped without the players' external ids",
        )
    lineage_cols = {dataset: _origin(files, run, dataset) for dataset in staged}
    player_identities(spark, warehouse, warehouse)

    events = staged["preseason_events"].withColumn(
        "fixture", game_match_key("game_date", "home_team", "away_team")
    )
    reports = staged["injury_reports"].withColumn(
        "fixture", game_match_key("game_date", "team", "opponent")
    )
    fixtures = _reconcile_fixtures(
        events, conform_schema(find_dataset(spark, warehouse, GAMES), GAMES)
    ).checkpoint()
    validated = {
        "preseason_events": _validate_events(events, fixtures),
        "injury_reports": _validate_reports(
            reports, fixtures, read_table(spark, f"{warehouse}/core/entity_external_id")
        ),
    }

    def publish_table(name: str, df: DataFrame) -> None:
        path = table_path(warehouse, name)
        previous_rows = (
            read_table(spark, path).count() if table_exists(spark, path) else None
        )
        run.counts[f"{name.removeprefix('core.')}_rows"] = stored_rows = replace_table(
            df, path
        )
        run.wrote(name, stored_rows, previous_rows)

    publish_table(
        "core.preseason_game",
        _build_new_games(fixtures).withColumns(lineage_cols["preseason_events"]),
    )
    run.counts["quarantined"] = 0
    for dataset, (_, _, table, quarantine) in INJURY_FEEDS.items():
        df, is_mapped = (
            validated[dataset].withColumns(lineage_cols[dataset]),
            col("reason_code").isNull(),
        )
        publish_table(table, df.filter(is_mapped).drop("reason_code"))
        audit_cols = {"run_id": lit(run.run_id), "discovered_at": current_timestamp()}
        rejected = overwrite_table(
            df.filter(~is_mapped).withColumns(audit_cols),
            table_path(warehouse, quarantine),
        )
        run.counts["quarantined"] += rejected.count()
    run.outcome = "partial" if run.counts["quarantined"] else "ok"


def injury_feed_verdicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the validation result of each event and report in the last load: ``mapped`` or its quarantine reason."""
    results = []
    for kind, id_col, table, quarantine in INJURY_FEEDS.values():
        mapped, rejected = (
            read_table(spark, table_path(warehouse, name))
            for name in (table, quarantine)
        )
        df = mapped.unionByName(rejected, allowMissingColumns=True)
        if kind == "event":
            null_string = lit(None).cast("string")
            df = df.withColumns(
                {
                    "entity_id": null_string,
                    "status": null_string,
                    "is_latest": lit(False),
                }
            )
        result_col = coalesce("reason_code", lit("mapped")).alias("verdict")
        record_cols = [
            lit(kind).alias("kind"),
            col(id_col).alias("record_id"),
            "game_id",
            "entity_id",
        ]
        results.append(
            df.select(
                *record_cols,
                lower(trim("status")).alias("status"),
                result_col,
                "is_latest",
            )
        )
    return reduce(DataFrame.unionByName, results)


def _origin(files: DataFrame, run: Run, dataset: str) -> dict[str, Column]:
    """Return a delivery's lineage columns ``source, source_snapshot, retrieved_at``, which are stable across reloads.

    The snapshot is identified by its file's SHA-256, or by the XOR of the distinct checksums if it has several files.
    """
    run_checksums = (
        files.filter(col("dataset") == dataset)
        .groupBy("sha256")
        .agg(
            F.min("retrieved_at").alias("retrieved_at"),
            bool_or(col("run_id") == run.run_id).alias("is_own"),
        )
        .filter(col("is_own"))
    )
    words = [
        bit_xor(conv(substring("sha256", start, 8), 16, 10).cast("bigint"))
        for start in range(1, 64, 8)
    ]
    checksum, ts = run_checksums.agg(
        format_string("%08x" * 8, *words), F.max("retrieved_at").cast("string")
    ).first()
    return {
        "source": lit(run.source).cast("string"),
        "source_snapshot": lit(checksum),
        "retrieved_at": lit(ts).cast("timestamp_ntz"),
    }


def _reconcile_fixtures(events: DataFrame, games: DataFrame) -> DataFrame:
    """Return one row per fixture in either input, with its ``game_id``, first ``listing`` and each team's final score.

    ``is_conflict`` is true if rows with a final status disagree on a team's score.
    """
    is_final = lower("status") == "final"
    is_home_first = col("home_team") < col("away_team")
    home_score = when(is_final, col("home_score"))
    away_score = when(is_final, col("away_score"))
    scores = {
        "first_score": when(is_home_first, home_score).otherwise(away_score),
        "second_score": when(is_home_first, away_score).otherwise(home_score),
    }
    listing = struct(
        "event_id", "season", "week", "home_team", "away_team", "status"
    ).alias("listing")
    games = games.withColumn(
        "fixture", game_match_key("gameday", "home_team", "away_team")
    )
    has_score_conflict = greatest(
        *(~F.min(name).eqNullSafe(F.max(name)) for name in scores)
    )
    return (
        events.withColumns(scores)
        .select("fixture", *scores, listing)
        .unionByName(
            games.withColumns(scores).select("fixture", *scores, "game_id"),
            allowMissingColumns=True,
        )
        .dropna(subset=["fixture"])
        .groupBy("fixture")
        .agg(
            coalesce(
                F.min("game_id"), concat(lit("PRE_"), F.min("listing.event_id"))
            ).alias("game_id"),
            F.min("game_id").isNull().alias("is_new"),
            F.min("listing").alias("listing"),
            has_score_conflict.alias("is_conflict"),
            *(when(~has_score_conflict, F.max(name)).alias(name) for name in scores),
        )
    )


def _build_new_games(fixtures: DataFrame) -> DataFrame:
    is_home_first = col("listing.home_team") == col("fixture.first_team")
    return fixtures.filter(col("is_new")).select(
        "game_id",
        "listing.season",
        lit("PRE").alias("season_type"),
        "listing.week",
        col("fixture.day").alias("gameday"),
        "listing.home_team",
        "listing.away_team",
        when(is_home_first, col("first_score"))
        .otherwise(col("second_score"))
        .alias("home_score"),
        when(is_home_first, col("second_score"))
        .otherwise(col("first_score"))
        .alias("away_score"),
        lower("listing.status").alias("status"),
    )


def _validate_events(events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Add ``game_id`` and ``reason_code`` to the events. ``reason_code`` is null for valid events."""
    game_lookup = fixtures.select("fixture", "game_id", "is_conflict")
    reason = when(col("game_id").isNull(), "unknown_game").when(
        col("is_conflict"), "conflict"
    )
    joined = salted_lookup(
        events, game_lookup, ["fixture"], ["event_id"], copy_on_demand=True
    )
    return (
        joined.withColumn("reason_code", reason)
        .drop("fixture", "is_conflict")
        .checkpoint()
    )


def _validate_reports(
    reports: DataFrame, fixtures: DataFrame, id_map: DataFrame
) -> DataFrame:
    """Add ``game_id, entity_id, is_latest, reason_code`` to the reports. ``reason_code`` is null for valid reports.

    The ``source`` column, which identifies the issuer of the external id, is renamed to ``external_source``.
    """
    game_lookup = fixtures.select("fixture", "game_id")
    joined = salted_lookup(
        reports, game_lookup, ["fixture"], ["report_id"], copy_on_demand=True
    )
    reason = when(col("game_id").isNull(), "unknown_game").when(
        col("entity_id").isNull(), "unknown_player"
    )
    joined = (
        salted_lookup(
            joined.checkpoint(),
            id_map,
            ["source", "external_id"],
            ["report_id"],
            copy_on_demand=True,
        )
        .select(
            *reports.drop("fixture").columns,
            "game_id",
            "entity_id",
            reason.alias("reason_code"),
        )
        .withColumnRenamed("source", "external_source")
        .checkpoint()
    )
    latest_reports = (
        joined.filter(col("reason_code").isNull())
        .groupBy("game_id", "entity_id")
        .agg(F.max(struct("reported_at", "report_id")).alias("last"))
        .select("last.report_id", lit(True).alias("is_latest"))
    )
    return joined.join(latest_reports, "report_id", "left").fillna({"is_latest": False})
