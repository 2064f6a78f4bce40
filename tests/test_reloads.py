"""Tests for incremental reloads: stored digests, skipping unchanged seasons, and file layouts for point lookups."""

import random
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from chalkline.functions.expressions import content_digest
from chalkline.operators import digests
from chalkline.operators.digests import Reload, count_reload_changes
from chalkline.operators.publishing import Layout, upsert
from chalkline.plans import ingest, maintenance
from chalkline.reports.games import play_preview
from chalkline.reports.players import player_weekly_log
from chalkline.scratch import working_folder
from chalkline.sources.tables import read_table
from tests.tables import corrupt_files, listed, collect_sorted, play, week, write_table


def list_files_by_partition(table_path):
    return {
        path.parent.name: sorted(path.parent.glob("*.parquet"))
        for path in Path(table_path).glob("season=*/*.parquet")
    }


def reload(df, table_path, key=("id",), seasons=None, expected_rows=0):
    """Publish ``df`` and return the ``(inserted, updated, deleted)`` row counts and the set of seasons written."""
    with working_folder(
        df.sparkSession, "reload", str(Path(table_path).parent)
    ) as scratch_dir:
        pending = Reload(
            df, table_path, key, seasons, f"{scratch_dir}/digests", expected_rows
        )
        count_reload_changes(pending)
        changes = pending.total_changes()
        return (changes["inserted"], changes["updated"], changes["deleted"]), set(
            pending.publish(Layout())
        )


def test_digest_ignores_column_order_and_null_columns_but_detects_value_changes(spark):
    variants = [
        "1 a, 'x' b",
        "'x' B, NULL::int c, 1 a",
        "1 c, 'x' b",
        "1 a, '' b",
        "1 a, NULL::string b",
    ]
    row_digests = [
        df.select(content_digest(df)).first()
        for df in (spark.sql(f"SELECT {variant}") for variant in variants)
    ]
    assert row_digests[0] == row_digests[1] and len(set(row_digests)) == 4


def test_successive_reloads_match_reference_dict_diff(spark, warehouse, monkeypatch):
    monkeypatch.setattr(digests, "KEYS_PER_BUCKET", 1)
    rng, stored = random.Random(1), {}
    for step, changed_seasons in enumerate(
        [(2022, 2023, None), (2024,), (), (None, 2023), (2022,), (2024,)]
    ):
        incoming = {
            key: value for key, value in stored.items() if key[0] not in changed_seasons
        }
        ids = rng.sample([None, *range(8)], 0 if step == 4 else 6)
        incoming |= {
            (season, row_id): rng.choice(["a", "", None])
            for season in changed_seasons
            for row_id in ids
        }
        df = spark.createDataFrame(
            [(*key, value) for key, value in incoming.items()],
            "season int, id int, v string",
        )

        updated_keys = {
            key
            for key in stored.keys() & incoming.keys()
            if stored[key] != incoming[key]
        }
        changes = [
            incoming.keys() - stored.keys(),
            updated_keys,
            stored.keys() - incoming.keys(),
        ]
        written_seasons = {season for keys in changes for season, _ in keys} & {
            season for season, _ in incoming
        }
        # Increasing expected_rows makes the bucket count grow across reloads.
        assert reload(df, warehouse, expected_rows=step) == (
            tuple(map(len, changes)),
            written_seasons,
        )
        assert collect_sorted(
            read_table(spark, warehouse), *df.columns
        ) == collect_sorted(df)
        stored = incoming


def test_digest_join_avoids_shuffle_and_data_file_reads(
    spark, tmp_path, warehouse, capsys
):
    df = spark.range(1000).selectExpr(
        "id", "2023 + id % 2 AS season", "id * 3 AS content"
    )
    reload(df, warehouse, expected_rows=3 * digests.KEYS_PER_BUCKET)
    changes_df = Reload(
        df, warehouse, ["id"], None, f"{tmp_path}/digests", 0
    ).changes_by_key()

    changes_df.explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and "content" not in plan
        and plan.count("SelectedBucketsCount: 4 out of 4") == 2
    )
    assert all(re.search("/_?digests/", path) for path in changes_df.inputFiles())


def test_play_reload_counts_changes_without_reading_stored_data_files(
    spark, tmp_path, warehouse
):
    initial_path = write_table(
        tmp_path / "first.parquet", "pbp", [play(1, touchdown=1), play(2), play(3)]
    )
    reload_path = write_table(
        tmp_path / "later.parquet", "pbp_reload", [play(1, safety=1), play(2), play(4)]
    )
    ingest.ingest_plays(spark, warehouse, initial_path, 2024, min_rows=1)
    corrupt_files(warehouse, "core/*/season=2024/*.parquet")
    run_id = ingest.ingest_plays(spark, warehouse, reload_path, 2024, min_rows=1)

    stats_df = read_table(spark, f"{warehouse}/audit/ingest_table_stat").filter(
        col("run_id") == run_id
    )
    assert collect_sorted(stats_df, "table_fqn", "note")[:2] == [
        ("core.pbp", "season=2024; ins=1 upd=1 del=1"),
        ("core.scoring_event", "season=2024; ins=1 upd=0 del=1"),
    ]
    files_before = set(Path(warehouse, "core").rglob("*"))
    ingest.ingest_plays(spark, warehouse, reload_path, 2024, min_rows=1)
    assert set(Path(warehouse, "core").rglob("*")) == files_before


def test_scoring_events_are_published_without_rescanning_plays(
    spark, tmp_path, warehouse
):
    input_path = write_table(
        tmp_path / "plays.parquet",
        "pbp",
        [play(1, touchdown=1), play(2), play(3, 2023, safety=1)],
    )
    ingest.ingest_plays(
        spark,
        warehouse,
        input_path,
        2024,
        1,
        on_published=lambda _: corrupt_files(f"{warehouse}/stg/pbp"),
    )
    assert listed(
        read_table(spark, f"{warehouse}/core/scoring_event"), "play_id", "scoring_type"
    ) == [(1, "TD")]


def test_digests_are_invalidated_when_partition_data_key_or_column_type_changes(
    spark, warehouse
):
    df = spark.range(4).selectExpr("id", "2024 AS season", "int(id * 2) AS v")
    reload(df, warehouse)
    upsert(df.filter("id = 0").withColumn("v", lit(-1)), warehouse, ["id"], "season")
    assert reload(df, warehouse) == ((0, 1, 0), {2024})
    df.filter("id = 0").withColumn("id", col("id") + 9).write.mode(
        "append"
    ).partitionBy("season").parquet(warehouse)
    assert reload(df, warehouse, seasons=[2024]) == ((0, 0, 1), {2024})
    assert reload(df, warehouse, key=["v"]) == ((0, 0, 0), set())
    assert reload(
        df.withColumn("v", col("v").cast("bigint")), warehouse, key=["v"]
    ) == ((0, 0, 0), {2024})
    assert dict(read_table(spark, warehouse).dtypes)["v"] == "bigint"
    with pytest.raises(ValueError, match="repeated keys"):
        reload(df.union(df), warehouse)


@pytest.mark.parametrize(
    "job, options",
    [(maintenance.publish_snapshot, {}), (ingest.ingest_player_weeks, {"min_rows": 1})],
)
def test_snapshot_load_writes_only_changed_seasons(
    spark, tmp_path, warehouse, job, options
):
    def load_snapshot(rows, excluded_columns=()):
        job(
            spark,
            warehouse,
            write_table(
                tmp_path / "weeks.parquet", "player_stats", rows, excluded_columns
            ),
            **options,
        )

    table_path = f"{warehouse}/core/player_week_stats"
    weeks = [
        week(player_id, 1, season, carries=1)
        for season in (2022, 2023, 2024)
        for player_id in "ab"
    ]
    load_snapshot(weeks)
    files_before = set(Path(warehouse, "core").rglob("*"))
    partitions_before = list_files_by_partition(table_path)
    load_snapshot(weeks[::-1])
    assert set(Path(warehouse, "core").rglob("*")) == files_before

    load_snapshot([*weeks[2:5], week("b", 1, carries=2)])
    partitions_after = list_files_by_partition(table_path)
    assert {
        season: files == partitions_before[season]
        for season, files in partitions_after.items()
    } == {
        "season=2023": True,
        "season=2024": False,
    }
    assert collect_sorted(read_table(spark, table_path), "season", "carries") == [
        (2023, 1),
        (2023, 1),
        (2024, 1),
        (2024, 2),
    ]
    load_snapshot(weeks[2:], excluded_columns=["sacks"])
    assert "sacks" not in read_table(spark, table_path).columns


def test_duplicate_rows_count_as_changes_in_keyless_table(spark, warehouse):
    unique_df = spark.range(2).selectExpr("id", "2024 AS season")
    snapshots = [
        unique_df.union(unique_df),
        unique_df.withColumn("id", col("id") * 0).union(unique_df),
        unique_df,
    ]
    assert [
        digests.replace_changed_seasons(df, warehouse) for df in [*snapshots, unique_df]
    ] == [[2024]] * 3 + [[]]


# Data skipping for point lookups


def count_scanned_rows(df):
    """Execute ``df`` and return the largest row count read by any scan after row group pruning."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [
        scans.apply(i).metrics().get("numOutputRows") for i in range(scans.size())
    ]
    return max(metric.get().value() for metric in metrics if metric.isDefined())


@pytest.fixture
def small_row_groups(monkeypatch, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    for table, layout in ingest.LAYOUTS.items():
        monkeypatch.setitem(
            ingest.LAYOUTS, table, replace(layout, row_group_bytes=32 << 10)
        )


def test_player_weekly_log_skips_most_row_groups(
    spark, tmp_path, warehouse, small_row_groups
):
    columns = [
        "md5(string(id % 10000)) AS player_id",
        "2023 + id DIV 50000 AS season",
        "int(id DIV 10000) AS week",
    ]
    spark.range(100_000).selectExpr(*columns).write.parquet(f"{tmp_path}/weeks")
    ingest.ingest_player_weeks(spark, warehouse, f"{tmp_path}/weeks")

    files = list_files_by_partition(f"{warehouse}/core/player_week_stats")[
        "season=2024"
    ]
    ids_by_file = sorted(
        pq.ParquetFile(file).read(["player_id"])[0].to_pylist() for file in files
    )
    assert len(ids_by_file) > 1 and sum(ids_by_file, []) == sorted(sum(ids_by_file, []))
    log_df = player_weekly_log(spark, warehouse, ids_by_file[1][500])
    assert count_scanned_rows(log_df) < 5000 and listed(
        log_df.orderBy("seq"), "week"
    ) == [(9 - offset,) for offset in range(10)]


def test_bloom_filters_skip_files_when_min_max_statistics_cannot(
    spark, tmp_path, warehouse, settings
):
    # Every file spans the full range of game IDs and has too many distinct values for dictionary encoding.
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "parquet.filter.columnindex.enabled": "false",
        }
    )
    plays_df = spark.range(80_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS game_id", "1 AS play_id", "2024 season"
    )
    plays_df.write.parquet(f"{tmp_path}/plays")
    settings({"spark.sql.files.minPartitionNum": "8"})
    maintenance.publish_season(spark, warehouse, f"{tmp_path}/plays", 2024)

    game_id = plays_df.first().game_id
    assert count_scanned_rows(play_preview(spark, warehouse, game_id)) == 10_000
    settings({"parquet.filter.bloom.enabled": "false"})
    assert count_scanned_rows(play_preview(spark, warehouse, game_id)) == 80_000
