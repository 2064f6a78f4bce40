"""Tests for change detection, ordered scans and partial table updates against brute-force reference results."""

from collections import Counter
from itertools import groupby
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    floor,
    least,
    lit,
    nullif,
    raise_error,
    spark_partition_id,
    when,
)

from chalkline.operators.changes import count_changes, list_changes
from chalkline.operators.components import connected_components
from chalkline.operators.lookup import salted_lookup, with_group_aggregates
from chalkline.operators.ordered import (
    number_rows,
    find_run_starts,
    with_preceding_aggregates,
)
from chalkline.operators.publishing import (
    ColumnTypeChanged,
    replace_seasons,
    replace_table,
    upsert,
)
from chalkline.scratch import new_scratch_path, working_folder
from tests.tables import collect_sorted

TEXTS = st.sampled_from(["x", "", "<NULL>", None])
SNAPSHOTS = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), TEXTS, TEXTS), max_size=8
)


@hypothesis_settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(existing=SNAPSHOTS, incoming=SNAPSHOTS)
def test_changes_match_pairwise_comparison(spark, existing, incoming):
    pairs = [(old, new) for old in existing for new in incoming if old[0] == new[0]]
    expected = Counter(
        [
            ("inserted", new[0], None, new[1:])
            for new in incoming
            if new[0] not in {old[0] for old in existing}
        ]
        + [
            ("deleted", old[0], old[1:], None)
            for old in existing
            if old[0] not in {new[0] for new in incoming}
        ]
        + [("updated", new[0], old[1:], new[1:]) for old, new in pairs if old != new]
    )
    snapshot_dfs = [
        spark.createDataFrame(rows, "id int, a string, b string")
        for rows in (incoming, existing)
    ]

    assert (
        Counter(map(tuple, list_changes(*snapshot_dfs, ["id"], ["a", "b"]).collect()))
        == expected
    )
    by_type = Counter(change[0] for change in expected.elements())
    duplicate_keys = sum(
        count > 1 for count in Counter(row[0] for row in incoming).values()
    )
    counts = (
        len(incoming),
        len(existing),
        by_type["inserted"],
        by_type["updated"],
        by_type["deleted"],
        duplicate_keys,
    )
    assert count_changes(*snapshot_dfs, ["id"]).first() == counts


@pytest.mark.parametrize(
    "data_type, before, after, updates",
    [
        ("array<string>", ["a", None], [None, "a"], 1),
        ("map<string, int>", {"a": 1, "b": 2}, {"b": 2, "a": 1}, 0),
        ("array<map<string, int>>", [{"a": 1}], [{"a": None}], 1),
        ("struct<a: int, b: int>", (1, None), (None, 1), 1),
        ("struct<a: int>", (None,), None, 1),
        ("double", float("nan"), float("nan"), 0),
        ("double", 0.0, -0.0, 0),
    ],
)
def test_count_changes_compares_nested_types_and_floats_by_value(
    spark, data_type, before, after, updates
):
    existing_df, incoming_df = (
        spark.createDataFrame([(1, v)], f"id int, `a.b` {data_type}")
        for v in (before, after)
    )
    assert count_changes(incoming_df, existing_df, ["id"]).first().updated == updates


def test_count_changes_handles_added_retyped_and_ignored_columns(spark):
    existing_df = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "id int, size int")
    incoming_df = spark.createDataFrame(
        [(1, "7", None), (2, "big", None), (3, "7", 1)], "id int, size string, new int"
    )
    assert count_changes(incoming_df, existing_df, ["id"]).first().updated == 2
    assert (
        count_changes(incoming_df, existing_df, ["id"], compared=["size"])
        .first()
        .updated
        == 1
    )


@pytest.mark.parametrize("keys, compared", [([], None), (["id"], [])])
def test_count_changes_requires_keys_and_compared_columns(spark, keys, compared):
    with pytest.raises(ValueError):
        count_changes(spark.range(1), None, keys, compared)


def test_duplicate_rows_do_not_cause_join_explosion(spark):
    duplicates_df = spark.range(1_000_000).select(
        lit(1).alias("id"), (col("id") < 0).alias("flag")
    )
    incoming_df = duplicates_df.union(
        spark.createDataFrame([(1, True)], duplicates_df.schema)
    )
    assert (
        count_changes(incoming_df, duplicates_df, ["id"]).first().updated == 1_000_000
    )
    assert (
        list_changes(incoming_df, duplicates_df, ["id"], ["flag"]).count() == 1_000_000
    )


@pytest.mark.parametrize("stretch_steps", [1000, 25])
def test_preceding_aggregates_match_python_reference(spark, stretch_steps):
    # The hot key spans several range buckets, some of which contain only nulls.
    rows = [
        ("hot", step, None if 20 < step < 150 else step * 37 % 23)
        for step in range(200)
    ]
    rows += [(key, step, step % 3 or None) for key in (None, "z") for step in range(60)]
    expected = {}
    for key, step, _ in rows:
        preceding = [
            value
            for row_key, row_step, value in rows
            if row_key == key and row_step < step and value is not None
        ]
        expected[key, step] = (
            preceding[-1] if preceding else None,
            sum(preceding),
            min(preceding, default=None),
        )

    value = col("value")
    result_df = with_preceding_aggregates(
        spark.createDataFrame(rows, "key string, step int, value int"),
        ["key"],
        ["step"],
        stretch=floor(col("step") / stretch_steps),
        last={"latest": value},
        total={"running": value},
        minimum={"lowest": value},
    )
    assert {(row.key, row.step): row[3:] for row in result_df.collect()} == expected


@pytest.mark.parametrize("stretch_steps", [1000, 25, 1])
def test_run_starts_match_python_reference(spark, stretch_steps):
    # Cover runs that end inside a range bucket, end on a bucket boundary, or span several buckets.
    values_by_key = {
        "hot": [
            None if 20 < step < 150 else step * 37 % 23 // 12 for step in range(200)
        ],
        None: [step // 25 % 2 for step in range(110)],
        "z": [7] * 60,
    }
    expected = set()
    for key, values in values_by_key.items():
        starts = [
            next(run)[0]
            for _, run in groupby(enumerate(values), key=lambda row: row[1])
        ]
        expected |= {
            (key, step, values[step], i, [None, *starts][i])
            for i, step in enumerate(starts)
        }

    rows = [
        (key, step, value)
        for key, values in values_by_key.items()
        for step, value in enumerate(values)
    ]
    rows = spark.createDataFrame(rows, "key string, step int, value int")
    result_df = find_run_starts(
        rows, ["key"], "step", "value", stretch=floor(col("step") / stretch_steps)
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_find_run_starts_distributes_skewed_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    plays_df = spark.range(800_000).selectExpr(
        "id < 0 AS game_id", "id AS play_id", "id DIV 3 % 2 AS leader"
    )
    runs_df = find_run_starts(plays_df, ["game_id"], "play_id", "leader")
    per_partition_df = runs_df.groupBy(spark_partition_id()).agg(
        count_if(3 * col("earlier_runs") == col("play_id"))
    )
    correct_counts = [count for _, count in per_partition_df.collect()]
    assert (
        sum(correct_counts) == runs_df.count() == 266_667
        and max(correct_counts) <= 70_000
    )


def test_duplicate_rows_get_unique_numbers_across_partitions(spark):
    duplicates_df = spark.range(80_000, numPartitions=16).select(
        (col("id") < 0).alias("key"), (col("id") < 0).alias("at")
    )
    numbered_df = number_rows(duplicates_df, ["key"], ["at"], stretch=col("at"))
    assert numbered_df.agg(count_distinct("seq"), F.max("seq")).first() == (
        80_000,
        80_000,
    )
    assert (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 20_000
    )


def test_preceding_aggregates_distribute_skewed_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    plays_df = spark.range(800_000).select(
        (col("id") < 0).alias("game_id"), col("id").alias("play_id")
    )
    numbered_df = with_preceding_aggregates(
        plays_df, ["game_id"], ["play_id"], total={"earlier": lit(1)}
    )
    per_partition_df = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(col("earlier") == col("play_id"))
    )
    correct_counts = [count for _, count in per_partition_df.collect()]
    assert sum(correct_counts) == 800_000 and max(correct_counts) <= 200_000


def test_connected_components_handles_chains_stars_self_loops_and_nulls(spark):
    chain = [node * 37 % 101 for node in range(101)]
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
        (900, 900),
        (901, None),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges + edges[:5], "a int, b int")
    )
    assert collect_sorted(components_df.groupBy("component").count()) == [
        (0, 101),
        (200, 101),
    ]


@pytest.mark.parametrize("copy_on_demand", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how, copy_on_demand):
    df = spark.range(300).select(
        nullif(col("id") % 7, lit(6)).alias("key"), (col("id") % 100).alias("game")
    )
    lookup_df = spark.range(8).select(
        nullif(col("id") % 5 * 2, lit(0)).alias("key"), "id"
    )
    joined_df = salted_lookup(
        df, lookup_df, ["key"], ["game"], how, copy_on_demand=copy_on_demand
    )
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))


def test_group_aggregates_match_window_function_and_distribute_skewed_key(
    spark, settings
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(9000).select(
        "id", least(col("id") % 1000, col("id") % 1001, lit(9)).alias("key")
    )
    result_df = with_group_aggregates(
        df, "key", ["id"], F.count("*").alias("n"), having=col("n") > 9
    )
    expected_df = df.selectExpr(
        "key", "id", "count(*) OVER (PARTITION BY key) AS n"
    ).filter("n > 9")
    assert collect_sorted(result_df) == collect_sorted(expected_df)
    assert (
        result_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3000
    )


def test_replace_seasons_adds_columns_and_overwrites_only_target_partitions(
    spark, warehouse
):
    history_df = spark.createDataFrame(
        [(2022, "a"), (2023, "b"), (2024, "c")], "season int, name string"
    )
    replace_seasons(history_df, warehouse, [2022, 2023, 2024])
    original_files = sorted(Path(warehouse, "season=2022").iterdir())

    incoming_df = spark.createDataFrame(
        [(1, "d", 2024), (1, "ignored", 2022)], "flag int, name string, season bigint"
    )
    replace_seasons(incoming_df, warehouse, [2023, 2024])

    stored_df = spark.read.option("mergeSchema", True).parquet(warehouse)
    assert collect_sorted(stored_df, "season", "name", "flag") == [
        (2022, "a", None),
        (2024, "d", 1),
    ]
    assert sorted(Path(warehouse, "season=2022").iterdir()) == original_files
    with pytest.raises(ColumnTypeChanged):
        replace_seasons(incoming_df.withColumn("name", lit(5)), warehouse, [2024])


def test_replace_seasons_rejects_unpartitioned_table(spark, warehouse):
    df = spark.range(3).withColumn("season", lit(2024))
    df.write.parquet(warehouse)
    with pytest.raises(ValueError, match="not partitioned"):
        replace_seasons(df, warehouse, [2024])


def test_replace_seasons_preserves_partition_on_write_failure(spark, warehouse):
    df = spark.range(10).withColumn("season", lit(2024))
    replace_seasons(df, warehouse, [2024])
    failing_df = df.withColumn(
        "id", when(col("id") < 9, -col("id")).otherwise(raise_error("lost"))
    )
    with pytest.raises(PySparkException):
        replace_seasons(failing_df, warehouse, [2024])
    assert collect_sorted(spark.read.parquet(warehouse)) == collect_sorted(df)


@pytest.mark.parametrize("by_season", [False, True])
def test_replace_table_preserves_table_on_write_failure(spark, warehouse, by_season):
    table_path = f"{warehouse}/core/game"
    df = spark.range(10).withColumn("season", lit(2024))
    assert replace_table(df, table_path, by_season) == 10
    failing_df = df.withColumn(
        "id", when(col("id") < 9, -col("id")).otherwise(raise_error("lost"))
    )
    with pytest.raises(PySparkException):
        replace_table(failing_df, table_path, by_season)
    assert collect_sorted(spark.read.parquet(table_path)) == collect_sorted(df)

    assert replace_table(df.filter(col("id") < 0), table_path, by_season) == 0
    assert spark.read.parquet(table_path).isEmpty()
    (previous_version,) = Path(warehouse).glob("core/_versions/game/*[0-9]")
    assert spark.read.parquet(str(previous_version)).count() == 10


def test_upsert_preserves_columns_missing_from_some_files(spark, warehouse):
    for row_id, column in enumerate("abc"):
        df = spark.createDataFrame(
            [(row_id, 1, 2024)], f"id int, {column} int, season int"
        )
        df.write.partitionBy("season").mode("append").parquet(warehouse)
    upsert(
        spark.createDataFrame([(3, 2024)], "id int, season int"),
        warehouse,
        ["id"],
        "season",
    )
    assert spark.read.parquet(warehouse).agg(*map(F.count, ["id", *"abc"])).first() == (
        4,
        1,
        1,
        1,
    )


def test_upsert_matches_null_keys_and_is_idempotent(spark, warehouse):
    schema = "id string, value int, season int"
    existing_rows = [
        ("a", 1, 2024),
        ("a", 2, 2024),
        ("b", 3, 2024),
        (None, 4, None),
        ("c", 5, None),
        ("a", 6, 2023),
    ]
    upsert(
        spark.createDataFrame(existing_rows, schema),
        warehouse,
        ["season", "id"],
        "season",
    )
    for _ in range(2):
        upsert(
            spark.createDataFrame([("a", 7, 2024), (None, 8, None)], schema),
            warehouse,
            ["season", "id"],
            "season",
        )
        assert collect_sorted(spark.read.parquet(warehouse), "value") == [
            (3,),
            (5,),
            (6,),
            (7,),
            (8,),
        ]


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "step").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )

    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "step")


def test_working_folder_cleans_up_only_its_own_files_on_error(spark):
    other_path = new_scratch_path(spark, "step")
    spark.range(3).write.parquet(other_path)
    with pytest.raises(ZeroDivisionError), working_folder(spark, "step") as folder:
        spark.range(3).write.parquet(f"{folder}/table")
        raise ZeroDivisionError
    assert (
        not Path(folder.removeprefix("file:")).exists()
        and spark.read.parquet(other_path).count() == 3
    )
