"""Skew-resistant window operations: previous values, running totals, run detection and row numbers.

A window function sends a whole group to one task, and a broken feed can assign a large share of all rows to one
game or team. These operators split each group into ordered buckets, such as ranges of play ids. Each bucket is
processed independently, then combined with the aggregates carried over from the group's preceding buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

# A normal game's play ids stay below this, so it fits in one bucket and needs no carry-over.
PLAY_IDS_PER_BUCKET = 10_000


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    *,
    stretch: Column | None = None,
    last: Mapping[str, Column] | None = None,
    total: Mapping[str, Column] | None = None,
    minimum: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, excluding the current row.

    ``last``, ``total`` and ``minimum`` map output column names to input expressions. They compute the last
    non-null value, the sum (0 for a group's first row) and the minimum, respectively. With ``last``,
    ``order_by`` must contain only plain ascending columns.

    ``stretch`` is the bucket expression and must be non-decreasing in sort order. It defaults to ranges of
    ``play_id``. ``df`` is read twice, so it should come from a table or directly from a shuffle, which Spark reuses.
    """
    last, total, minimum = last or {}, total or {}, minimum or {}
    if stretch is None:
        stretch = floor(col("play_id") / PLAY_IDS_PER_BUCKET)

    def build_window_aggs(
        values: Mapping[str, Column], window: Window
    ) -> dict[str, Column]:
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            **{
                name: F.last(values[name], ignorenulls=True).over(window)
                for name in last
            },
            **{name: F.sum(values[name]).over(window) for name in total},
            **{name: F.min(values[name]).over(window) for name in minimum},
        }

    # _piece identifies one bucket of one group. Using a struct makes the join key null-safe.
    df = df.withColumn(
        "_piece", struct(struct(*keys).alias("group"), stretch.alias("stretch"))
    )
    buckets_df = df.groupBy("_piece").agg(
        *(
            max_by(value, when(value.isNotNull(), struct(*order_by))).alias(name)
            for name, value in last.items()
        ),
        *(F.sum(value).alias(name) for name, value in total.items()),
        *(F.min(value).alias(name) for name, value in minimum.items()),
    )
    carry_aggs = build_window_aggs(
        buckets_df, Window.partitionBy("_piece.group").orderBy("_piece.stretch")
    )
    carry_df = buckets_df.select(
        "_piece", *(value.alias(f"_{name}") for name, value in carry_aggs.items())
    ).dropna(how="all", subset=[f"_{name}" for name in carry_aggs])

    local_aggs = build_window_aggs(
        {**last, **total, **minimum}, Window.partitionBy("_piece").orderBy(*order_by)
    )
    return (
        df.withColumns(local_aggs)
        .join(carry_df, "_piece", "left")
        .withColumns(
            {
                **{name: coalesce(name, f"_{name}") for name in last},
                **{
                    name: coalesce(name, lit(0)) + coalesce(f"_{name}", lit(0))
                    for name in total
                },
                **{name: least(name, f"_{name}") for name in minimum},
            }
        )
        .drop(*carry_df.columns)
    )


def find_run_starts(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    value_column: str,
    stretch: Column | None = None,
) -> DataFrame:
    """Return the first row of each run of equal values in a group, adding ``earlier_runs`` and ``previous_start``.

    ``order_column`` must be unique within a group. Comparisons of ``value_column`` are null-safe. Each bucket
    (``stretch``) is filtered to its own run starts. One summary row per bucket then determines whether its first
    run is a continuation from the previous bucket.
    """
    if stretch is None:
        stretch = floor(col(order_column) / PLAY_IDS_PER_BUCKET)
    current_value = struct(value_column)
    sort_key = struct(order_column)
    bucket_window = Window.partitionBy("_piece").orderBy(order_column)
    run_starts_df = (
        df.withColumn(
            "_piece", struct(struct(*keys).alias("group"), stretch.alias("stretch"))
        )
        .withColumn("_before", lag(current_value).over(bucket_window))
        .filter(~current_value.eqNullSafe(col("_before")))
    )

    group_window = Window.partitionBy("_piece.group").orderBy("_piece.stretch")
    prior_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    new_runs = col("runs") - col("_continues").cast("int")
    carry_df = (
        run_starts_df.groupBy("_piece")
        .agg(
            count("*").alias("runs"),
            min_by(current_value, sort_key).alias("first"),
            max_by(current_value, sort_key).alias("last"),
            F.max(order_column).alias("last_start"),
        )
        .withColumn(
            "_continues", lag("last").over(group_window).eqNullSafe(col("first"))
        )
        .select(
            "_piece",
            "_continues",
            F.sum(new_runs).over(prior_buckets).alias("_runs"),
            F.last(when(new_runs > 0, col("last_start")), ignorenulls=True)
            .over(prior_buckets)
            .alias("_start"),
        )
        .dropna(subset=["_runs"])
    )
    return (
        run_starts_df.join(carry_df, "_piece", "left")
        .filter(col("_before").isNotNull() | ~coalesce("_continues", lit(False)))
        .select(
            *df.columns,
            (row_number().over(bucket_window) - 1 + coalesce("_runs", lit(0))).alias(
                "earlier_runs"
            ),
            coalesce(lag(order_column).over(bucket_window), "_start").alias(
                "previous_start"
            ),
        )
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    stretch: Column,
) -> DataFrame:
    """Add ``seq``, a 1-based row number within each group, to data that may be heavily duplicated.

    Bucketing cannot split identical rows. Instead, duplicates are counted per input partition, each count is
    assigned a range of row numbers, and the ranges are repartitioned and exploded back into rows.
    """
    counts_df = (
        df.withColumn("_origin", spark_partition_id())
        .groupBy(*df.columns, "_origin")
        .count()
    )
    offsets_df = with_preceding_aggregates(
        counts_df,
        keys,
        [*order_by, "_origin"],
        stretch=stretch,
        total={"earlier": col("count")},
    )
    row_numbers = sequence(col("earlier") + 1, col("earlier") + col("count"))
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return offsets_df.repartition(num_partitions).select(
        *df.columns, explode(row_numbers).alias("seq")
    )
