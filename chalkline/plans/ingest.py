"""Audited ingestion of schedules, plays and weekly player statistics into the warehouse.

Every load follows the same steps: register a run, snapshot and log the source files, overwrite a staging table,
run the quality gates, count the changes, publish to core, log the table statistics and close the run. All gates
run before the first core write, so a rejected delivery leaves core unchanged. Failures are recorded
with their error and re-raised. The steps after staging are implemented by the ``publish_`` functions, which
backfills and rebuilds also use.

Plain Parquet has no multi-table transactions. A load interrupted between two writes leaves the tables
inconsistent, but is never recorded as ok, and rerunning it restores consistency without any cleanup. Run one
load at a time per warehouse.
"""

import logging
import posixpath
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    inline,
    lit,
    struct,
)

from chalkline.operators.changes import PLAY_KEY, count_changes
from chalkline.operators.digests import Reload, count_reload_changes
from chalkline.operators.logs import append_to_log
from chalkline.operators.publishing import (
    Layout,
    check_schema_compatible,
    replace_table,
    season_folder,
)
from chalkline.plans.audit import Run, audited, log_source_files
from chalkline.plans.quality import (
    GAMES_GATE,
    PLAYER_WEEKS_GATE,
    PLAYS_GATE,
    TEAMS_GATE,
    split_valid_and_rejected,
)
from chalkline.plans.staging import copy_into_staging
from chalkline.reports.plays import derive_scoring_events
from chalkline.scratch import working_folder
from chalkline.sources.datasets import (
    GAMES,
    PLAYER_WEEKS,
    PLAYS,
    conform_schema,
    find_dataset,
)
from chalkline.sources.landing import stage_csv
from chalkline.sources.tables import (
    LoadRejected,
    read_delivery,
    read_table,
    table_exists,
)

logger = logging.getLogger(__name__)

FIRST_SEASON = 2011

# Column types of the schedule feed. The types of any additional columns are inferred.
GAME_TYPES = {
    "game_id": "string",
    "season": "int",
    "season_type": "string",
    "week": "int",
    "gameday": "date",
    "gametime": "string",
    "away_team": "string",
    "away_score": "int",
    "home_team": "string",
    "home_score": "int",
    "overtime": "int",
    "status": "string",
    "location": "string",
    "roof": "string",
    "surface": "string",
    "stadium_id": "string",
    "stadium": "string",
}
TEAM_TYPES = {
    "team": "string",
    "season": "int",
    "team_name": "string",
    "conference": "string",
    "division": "string",
}

# Maps each schedule CSV feed to its core table, column types and quality gate.
SCHEDULE_FEEDS = {
    "games": ("game", GAME_TYPES, GAMES_GATE),
    "teams": ("team_season", TEAM_TYPES, TEAMS_GATE),
}

# Maps each league feed to its core table and key columns.
LEAGUE_FEEDS = {
    "players": ("players", ["player_id"]),
    "rosters": ("rosters_weekly", ["season", "week", "team", "player_id"]),
    "team_week_stats": ("team_week_stats", ["season", "week", "team"]),
}

# Component names of the runs that publish a season of plays.
PLAY_LOADS = ("ingest_plays", "backfill_plays", "sync_plays")

# Core table layouts are optimized for lookups of one game, player or team. Plays, by far the largest table, arrive
# grouped by game and are not worth a shuffle; where file key ranges still overlap, the Bloom filter allows skipping.
LAYOUTS = {
    "pbp": Layout(PLAY_KEY, "as_read", bloom_filters=["game_id"]),
    "scoring_event": Layout(PLAY_KEY, "rebalance", bloom_filters=["game_id"]),
    "player_week_stats": Layout(
        ["player_id", "week"], "range", bloom_filters=["player_id", "recent_team"]
    ),
    "players": Layout(["player_id"], "range", bloom_filters=["player_id"]),
    "rosters_weekly": Layout(
        ["team", "player_id", "season", "week"], "range", bloom_filters=["player_id"]
    ),
    "team_week_stats": Layout(["team", "season", "week"], "range"),
}

STAGING_NOTE = "loaded from raw snapshot"


def _format_change_note(scope: str, changes: Mapping[str, int]) -> str:
    """Format the load scope and change counts as a note for a core table's statistics."""
    return f"{scope}; ins={changes['inserted']} upd={changes['updated']} del={changes['deleted']}"


def stage_delivery(
    spark: SparkSession,
    warehouse: str,
    run: Run,
    dataset: str,
    delivery: str,
    origin_url: str | None = None,
    season: int | None = None,
) -> tuple[DataFrame, int]:
    """Snapshot and log a Parquet delivery for ``run``, and overwrite ``stg.<dataset>`` with its full contents.

    Returns the staging table and its row count.
    """
    log_name = dataset if season is None else f"{dataset}_{season}"
    raw = log_source_files(
        spark, warehouse, run, log_name, delivery, origin_url=origin_url
    )
    run.counts |= {f"raw_{name}": value for name, value in raw.items()}

    snapshot = f"{warehouse}/{raw['snapshot']}"
    count_expr = count("*").alias("rows")
    raw_df = read_delivery(spark, snapshot)
    staged, metrics = copy_into_staging(
        raw_df, f"{warehouse}/stg/{dataset}", count_expr, snapshots={None: snapshot}
    )
    row_count = run.counts["stg_rows"] = metrics["rows"]
    run.wrote(
        f"stg.{dataset}",
        row_count,
        note=STAGING_NOTE if season is None else f"{STAGING_NOTE} (season={season})",
    )
    return staged, row_count


# Schedule


def ingest_schedule(
    spark: SparkSession,
    warehouse: str,
    landing_dir: str,
    season_min: int = FIRST_SEASON,
    min_games: int | None = None,
    min_teams: int | None = None,
    source: str = "schedule_feed",
    games_url: str | None = None,
    teams_url: str | None = None,
) -> str:
    """Replace ``core.game`` and ``core.team_season`` from ``games/*.csv`` and ``teams/*.csv``.

    The gates ask for 1,000 games and 100 team rows unless told otherwise, and for unique game ids; team
    rows may repeat. Seasons before ``season_min`` are staged but not published. The URLs say where the
    files were fetched from, and are logged with them. Returns the run id.
    """
    min_rows = {"games": min_games, "teams": min_teams}
    urls = {"games": games_url, "teams": teams_url}
    params = {"landing_dir": landing_dir, "season_min": season_min}
    with audited(spark, warehouse, Run("ingest_schedule", source, params)) as run:
        staged = {}
        for dataset, (_, types, gate) in SCHEDULE_FEEDS.items():
            raw = log_source_files(
                spark,
                warehouse,
                run,
                dataset,
                f"{landing_dir}/{dataset}",
                ".csv",
                urls[dataset],
            )
            run.counts |= {
                f"raw_{dataset}_{name}": value for name, value in raw.items()
            }

            snapshot_dir = posixpath.dirname(f"{warehouse}/{raw['snapshot']}")
            staged[dataset] = stage_csv(
                spark, warehouse, snapshot_dir, dataset, types, run.run_id
            )
            staged_rows = run.counts[f"stg_{dataset}_rows"] = staged[dataset].count()
            run.wrote(f"stg.{dataset}", staged_rows, note=STAGING_NOTE)
            gate.admit(
                f"stg.{dataset}",
                staged[dataset].columns,
                staged_rows,
                min_rows[dataset],
            )
        publish_schedule(staged, warehouse, run, season_min)
    return run.run_id


def publish_schedule(
    staged: Mapping[str, DataFrame], warehouse: str, run: Run, season_min: int
) -> None:
    """Replace the core table of each feed in ``SCHEDULE_FEEDS``, rejecting the load on duplicate game ids."""
    pending_writes = []
    for dataset, (table, _, gate) in SCHEDULE_FEEDS.items():
        spark = staged[dataset].sparkSession
        path = f"{warehouse}/core/{table}"
        incoming = (
            staged[dataset].drop("local_path").filter(col("season") >= season_min)
        )
        existing = read_table(spark, path) if table_exists(spark, path) else None
        changes = (
            count_changes(incoming, existing, gate.find_key(incoming.columns))
            .first()
            .asDict()
        )
        run.counts |= {f"{table}_{name}": value for name, value in changes.items()}
        pending_writes.append(
            (
                table,
                incoming,
                changes,
                None if existing is None else changes["existing_rows"],
            )
        )
    if duplicate_count := run.counts["game_duplicate_keys"]:
        raise LoadRejected("DUPLICATE_KEYS", f"{duplicate_count} game ids repeat")

    for table, incoming, changes, previous_rows in pending_writes:
        replace_table(incoming, f"{warehouse}/core/{table}")
        note = _format_change_note(f"season >= {season_min}", changes)
        run.wrote(f"core.{table}", changes["incoming_rows"], previous_rows, note)
    run.outcome = "ok"


# Plays


def ingest_plays(
    spark: SparkSession,
    warehouse: str,
    delivery: str,
    season: int,
    min_rows: int | None = None,
    source: str = "plays_feed",
    origin_url: str | None = None,
    on_published: Callable[[str], None] | None = None,
) -> str:
    """Replace one season of ``core.pbp`` and ``core.scoring_event`` from the Parquet at ``delivery``.

    The gates ask for 10,000 rows unless told otherwise, and for unique play keys within the season. A
    delivery without a season column is taken to be all of that season. New columns are added to the
    table, but no column may change its type. ``on_published`` is called with the name of each core
    table once it is current, for instance to notify its readers. Returns the run id.
    """
    run = Run(
        "ingest_plays",
        source,
        {"delivery": delivery, "season": season},
        counts={"season": season},
    )
    with audited(spark, warehouse, run):
        staged, staged_rows = stage_delivery(
            spark, warehouse, run, "pbp", delivery, origin_url, season
        )
        PLAYS_GATE.admit("stg.pbp", staged.columns, staged_rows, min_rows)
        publish_plays(
            with_season(staged, season),
            warehouse,
            {season: run},
            staged_rows,
            on_published=on_published,
        )
        if run.error:
            raise run.error
    return run.run_id


def with_season(plays: DataFrame, season: int) -> DataFrame:
    return (
        plays if "season" in plays.columns else plays.withColumn("season", lit(season))
    )


def publish_plays(
    plays: DataFrame,
    warehouse: str,
    runs: Mapping[int, Run],
    expected_rows: int,
    min_rows: int = 0,
    on_published: Callable[[str], None] | None = None,
    is_filed_by_season: bool = False,
    is_replay: bool = False,
    written_to: str | None = None,
) -> None:
    """Replace the season of each of the ``runs`` in ``core.pbp`` and ``core.scoring_event``, if it has changed.

    A season with repeated keys or under ``min_rows`` plays is left as it is, and its run gets that ``error``.
    The other runs get their statistics and end ``ok``. ``is_filed_by_season`` says that no file of ``plays`` gives
    rows to two seasons, which spares them a shuffle. ``is_replay`` says that the plays passed the gates before and
    are not stored here. They are then written first, and all else is taken from those files. ``written_to`` is the
    caller's working folder with such files, if it has written them itself.
    """
    spark = plays.sparkSession
    with working_folder(spark, "_digests", warehouse) as temp_dir:

        def prepare_reload(table: str, rows: DataFrame, key: list[str]) -> Reload:
            check_schema_compatible(rows, f"{warehouse}/core/{table}")
            return Reload(
                rows,
                f"{warehouse}/core/{table}",
                key,
                runs,
                f"{temp_dir}/{table}",
                expected_rows,
            )

        pbp = prepare_reload("pbp", plays, PLAY_KEY)
        if written_to:
            pbp.use_written(written_to)
        elif is_replay:
            pbp.write_ahead(LAYOUTS["pbp"])
        events = prepare_reload(
            "scoring_event",
            derive_scoring_events(pbp.rows),
            [*PLAY_KEY, "scoring_type"],
        )
        # Deriving events requires a full scan of the plays. Existing seasons may need no write, so compare them first.
        if not any(
            table_exists(spark, f"{events.table}/{season_folder(season)}")
            for season in runs
        ):
            events.write_ahead(LAYOUTS["scoring_event"])
        reloads = {"pbp": pbp, "scoring_event": events}
        count_reload_changes(*reloads.values())

        for season, run in runs.items():
            for table, reload in reloads.items():
                run.counts |= {
                    f"{table}_{name}": value
                    for name, value in reload.changes[season].items()
                }
            if (row_count := run.counts["pbp_incoming_rows"]) < min_rows:
                run.error = LoadRejected(
                    "TOO_FEW_ROWS",
                    f"{season} has {row_count} plays, but needs {min_rows} or more",
                )
            elif duplicate_count := run.counts["pbp_duplicate_keys"]:
                run.error = LoadRejected(
                    "DUPLICATE_KEYS", f"{duplicate_count} play keys repeat in {season}"
                )
        if not (
            valid_seasons := [season for season, run in runs.items() if not run.error]
        ):
            return

        for table, reload in reloads.items():
            # Without a shuffle, every task might write a file for each season.
            needs_shuffle = len(valid_seasons) > 1 and not is_filed_by_season
            layout = (
                replace(LAYOUTS[table], spread="rebalance")
                if needs_shuffle
                else LAYOUTS[table]
            )
            is_first_load = not table_exists(spark, reload.table)
            written_seasons = reload.publish(layout, valid_seasons)
            for season in valid_seasons:
                run, changes = runs[season], reload.changes[season]
                run.counts[f"{table}_written_seasons"] = written_seasons.count(season)
                note = _format_change_note(f"season={season}", changes)
                previous_rows = None if is_first_load else changes["existing_rows"]
                run.wrote(
                    f"core.{table}", changes["incoming_rows"], previous_rows, note
                )
            if on_published:
                on_published(f"core.{table}")
    for season in valid_seasons:
        runs[season].outcome = "ok"


# Weekly player statistics


def ingest_player_weeks(
    spark: SparkSession,
    warehouse: str,
    delivery: str,
    season_min: int = FIRST_SEASON,
    min_rows: int | None = None,
    source: str = "player_stats_feed",
    origin_url: str | None = None,
) -> str:
    """Replace ``core.player_week_stats`` from the Parquet snapshot at ``delivery``.

    The feed has changed its layout over time, so the key is found among the delivered columns. The gates
    ask for 10,000 rows unless told otherwise, and for unique keys. Seasons before ``season_min`` are
    staged but not published, and those that the snapshot leaves as they are, are not rewritten. Returns the run id.
    """
    params = {"delivery": delivery, "season_min": season_min}
    with audited(spark, warehouse, Run("ingest_player_weeks", source, params)) as run:
        staged, staged_rows = stage_delivery(
            spark, warehouse, run, "player_stats", delivery, origin_url
        )
        PLAYER_WEEKS_GATE.admit(
            "stg.player_stats", staged.columns, staged_rows, min_rows
        )
        publish_player_weeks(staged, warehouse, run, season_min, staged_rows)
    return run.run_id


def publish_player_weeks(
    staged: DataFrame, warehouse: str, run: Run, season_min: int, expected_rows: int
) -> None:
    """Make the rows since ``season_min`` the whole of ``core.player_week_stats``, unless a key repeats."""
    spark = staged.sparkSession
    table = f"{warehouse}/core/player_week_stats"
    key = PLAYER_WEEKS_GATE.find_key(staged.columns)
    incoming = staged.filter(col("season") >= season_min)
    with working_folder(spark, "_digests", warehouse) as temp_dir:
        reload = Reload(
            incoming, table, key, None, f"{temp_dir}/player_week_stats", expected_rows
        )
        count_reload_changes(reload)
        changes = reload.total_changes()
        run.counts["key_cols"] = ",".join(key)
        run.counts |= {
            f"player_week_stats_{name}": value for name, value in changes.items()
        }
        if changes["duplicate_keys"]:
            raise LoadRejected(
                "DUPLICATE_KEYS",
                f"{changes['duplicate_keys']} keys ({', '.join(key)}) repeat",
            )

        previous_rows = changes["existing_rows"] if table_exists(spark, table) else None
        run.counts["player_week_stats_written_seasons"] = len(
            reload.publish(LAYOUTS["player_week_stats"])
        )
    note = _format_change_note(f"season >= {season_min}; keys={','.join(key)}", changes)
    run.wrote("core.player_week_stats", changes["incoming_rows"], previous_rows, note)
    run.outcome = "ok"


# Players, rosters and weekly team statistics


def ingest_league_feeds(
    spark: SparkSession,
    warehouse: str,
    deliveries: Mapping[str, str],
    origin_urls: Mapping[str, str] | None = None,
    source: str = "league_feed",
) -> dict[str, str]:
    """Replace the core table of each feed in ``LEAGUE_FEEDS`` that has a Parquet path in ``deliveries``.

    These feeds only enrich the reports, so a few invalid rows do not block the load. Rows with a null
    or empty key column, and all conflicting rows that share a key, are appended to
    ``audit.quarantine_<feed>`` and mark the run ``partial``. Identical rows are deduplicated. A feed with
    no valid rows fails and leaves its table unchanged, without stopping the others. Returns each feed's outcome.
    """
    outcomes = {}
    for feed, delivery in deliveries.items():
        run = Run(
            f"ingest_{feed}",
            source,
            {"delivery": delivery, "table_fqn": f"core.{LEAGUE_FEEDS[feed][0]}"},
        )
        try:
            with audited(spark, warehouse, run):
                staged, row_count = stage_delivery(
                    spark, warehouse, run, feed, delivery, (origin_urls or {}).get(feed)
                )
                publish_league_feed(staged, warehouse, run, feed, delivery, row_count)
        except Exception as error:
            logger.error("%s failed: %s", run.component, error)
            run.outcome = "fail"
        outcomes[feed] = run.outcome
    return outcomes


def publish_league_feed(
    staged: DataFrame, warehouse: str, run: Run, feed: str, snapshot: str, rows: int
) -> None:
    """Replace a feed's core table with its valid rows and quarantine the rest. ``rows`` is the staged row count."""
    spark, (table, key) = staged.sparkSession, LEAGUE_FEEDS[feed]
    if not set(key) <= set(staged.columns):
        raise LoadRejected(
            "MISSING_KEY_COLUMN", f"stg.{feed} needs the columns {', '.join(key)}"
        )
    key_strings = array(*(coalesce(col(name).cast("string"), lit("")) for name in key))
    valid, rejected = split_valid_and_rejected(
        staged, key, lacks_key=array_contains(key_strings, "")
    )

    observation = Observation()
    lacks_key = col("reason_code") == "missing_key"
    metrics = [
        count_if(lacks_key).alias("missing_key_rows"),
        count_if(~lacks_key).alias("conflict_rows"),
    ]
    rejected = rejected.withColumns(
        {
            "run_id": lit(run.run_id),
            "source_snapshot": lit(snapshot),
            "discovered_at": current_timestamp(),
        }
    )
    append_to_log(
        rejected.hint("rebalance").observe(observation, *metrics),
        f"{warehouse}/audit/quarantine_{feed}",
    )
    run.counts |= observation.get
    valid_rows = rows - sum(observation.get.values())
    if not valid_rows:
        raise LoadRejected("TOO_FEW_ROWS", f"stg.{feed} has no row that can be stored")

    path = f"{warehouse}/core/{table}"
    previous_rows = (
        read_table(spark, path).count() if table_exists(spark, path) else None
    )
    stored_rows = replace_table(valid, path, layout=LAYOUTS[table])
    run.counts |= {
        "stored_rows": stored_rows,
        "repeated_rows": valid_rows - stored_rows,
    }
    note = f"keys={','.join(key)}; quarantined={rows - valid_rows} repeated={valid_rows - stored_rows}"
    run.wrote(f"core.{table}", stored_rows, previous_rows, note)
    run.outcome = "ok" if valid_rows == rows else "partial"


# Weekly refresh


def weekly_refresh(
    spark: SparkSession,
    warehouse: str,
    landing_dir: str,
    plays_delivery: str,
    player_weeks_delivery: str,
    season: int,
    season_min: int = FIRST_SEASON,
    min_rows: int | None = None,
) -> dict[str, str]:
    """Run the three weekly loads and return the outcome of each. A failed load does not stop the others.

    ``min_rows`` overrides the default minimum row count of each load's quality gate.
    """
    loads = {
        "ingest_schedule": partial(
            ingest_schedule,
            spark,
            warehouse,
            landing_dir,
            season_min,
            min_rows,
            min_rows,
        ),
        "ingest_plays": partial(
            ingest_plays, spark, warehouse, plays_delivery, season, min_rows
        ),
        "ingest_player_weeks": partial(
            ingest_player_weeks,
            spark,
            warehouse,
            player_weeks_delivery,
            season_min,
            min_rows,
        ),
    }
    outcomes = {}
    for component, load in loads.items():
        try:
            load()
            outcomes[component] = "ok"
        except Exception as error:
            logger.error("%s failed: %s", component, error)
            outcomes[component] = "fail"
    return outcomes


def season_team_figures(spark: SparkSession, warehouse: str, season: int) -> DataFrame:
    """Aggregate games, wins, plays and passing yards from the core tables for each team with a game in ``season``.

    The result depends on all three loads, so it is a useful sanity check after a weekly refresh.
    """
    in_season = col("season") == season
    games = conform_schema(find_dataset(spark, warehouse, GAMES), GAMES).filter(
        in_season
    )
    plays = conform_schema(find_dataset(spark, warehouse, PLAYS), PLAYS).filter(
        in_season
    )
    player_weeks = conform_schema(
        find_dataset(spark, warehouse, PLAYER_WEEKS), PLAYER_WEEKS
    ).filter(in_season)

    home_margin = col("home_score") - col("away_score")
    team_results = array(
        struct(col("home_team").alias("team_code"), (home_margin > 0).alias("won")),
        struct(col("away_team").alias("team_code"), (home_margin < 0).alias("won")),
    )
    team_games = games.select(lit("game").alias("kind"), inline(team_results))
    team_plays = plays.select(
        lit("play").alias("kind"), col("posteam").alias("team_code")
    )
    return (
        team_games.unionByName(team_plays, allowMissingColumns=True)
        .unionByName(
            player_weeks.select("team_code", "passing_yards"), allowMissingColumns=True
        )
        .filter(col("team_code") != "")
        .groupBy("team_code")
        .agg(
            count_if(col("kind") == "game").alias("games"),
            count_if("won").alias("wins"),
            count_if(col("kind") == "play").alias("plays"),
            coalesce(F.sum("passing_yards"), lit(0)).alias("passing_yards"),
        )
        .filter(col("games") > 0)
    )
