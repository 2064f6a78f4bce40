"""Split a corpus into shards of similar byte size, co-locating duplicate texts. Uses only DataFrame operations.

Identical texts form an atomic group, and the groups are ordered by their hash. A binary search finds the
minimum capacity at which greedy packing fits them into the requested number of shards. This minimizes
the size of the largest shard over all contiguous partitions of that order.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from chalkline.llm.expressions import constant_array, bucket_index
from chalkline.scratch import ensure_checkpoint_dir

# Bytes that a record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 8

# Refining a cut point also covers this many known end offsets on each side, since the cut will shift slightly.
NEIGHBOURING_ENDS = 16


def assign_shards(
    docs: DataFrame,
    shards: int,
    carry: Sequence[Column] = (),
    tolerance_bytes: int = 0,
    summary_rows: int = 8192,
) -> DataFrame:
    """Return ``doc_id, size, shard, slot`` and the ``carry`` expressions for each row of ``docs``.

    ``size`` is the text's UTF-8 byte length plus 8; a null text counts as empty. Slots are consecutive from 0
    within each shard, in a deterministic pseudorandom order. Duplicate rows and rows with a null ID each get a
    slot. A shard is empty only if there are fewer distinct texts than shards, and an empty input returns no
    rows. Columns other than ``doc_id`` and ``text`` are read only by ``carry``. A ``carry`` column whose name
    collides with one of the four output columns (case-insensitively) is renamed to ``carried_<name>``.

    The largest shard exceeds the optimum by at most ``tolerance_bytes``. With many thousands of shards, a
    tolerance of a few documents saves passes. ``summary_rows`` controls the granularity: it is the number of
    buckets used to compute running sums and slots, and roughly the number of rows each pass collects to the
    driver (at least a few hundred per shard), regardless of the corpus.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    ensure_checkpoint_dir(docs.sparkSession)

    # Hash collisions put different texts in the same group, which is harmless.
    text = coalesce("text", lit(""))
    passthrough_cols = [
        column.alias(
            f"carried_{name}"
            if name.lower() in ("doc_id", "size", "shard", "slot")
            else name
        )
        for column, name in zip(carry, docs.select(*carry).columns, strict=True)
    ]
    hashed_df = docs.select(
        struct("doc_id", *passthrough_cols).alias("kept"),
        (octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        shiftrightunsigned(xxhash64(text), 2).alias("group"),
    ).checkpoint()

    # A group's end offset is the total bytes of all earlier hash ranges plus a running sum within its own range.
    hash_range = floor(col("group") / (2**62 / summary_rows)).cast("int")
    range_bytes = dict(hashed_df.groupBy(hash_range).sum("size").collect())
    range_offsets = list(
        accumulate(
            (range_bytes.get(idx, 0) for idx in range(summary_rows + 1)), initial=0
        )
    )
    sum_window = (
        Window.partitionBy(hash_range)
        .orderBy("group")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_ends = (
        hashed_df.groupBy("group")
        .agg(F.sum("size").alias("size"))
        .select(
            "group",
            (
                get(constant_array(range_offsets), hash_range)
                + F.sum("size").over(sum_window)
            ).alias("end"),
        )
        .checkpoint()
    )

    last_groups = _find_shard_boundaries(
        group_ends, range_offsets[-1], shards, tolerance_bytes, summary_rows
    )
    row_hash = xxhash64("kept.doc_id", "group")
    sharded_df = hashed_df.withColumns(
        {
            "shard": bucket_index(col("group"), [group + 1 for group in last_groups]),
            "lane": pmod(row_hash, lit(summary_rows // shards + 1)),
        }
    )

    # Slots are numbered per salt bucket ("lane"), so no single task gets a whole shard or large duplicate group.
    # There are at most summary_rows + shards lanes in total, which bounds the broadcast size.
    offset_window = (
        Window.partitionBy("shard")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slot_offsets = (
        sharded_df.groupBy("shard", "lane")
        .count()
        .select(
            "shard",
            "lane",
            coalesce(F.sum("count").over(offset_window), lit(0)).alias("first_slot"),
        )
    )
    slot_window = Window.partitionBy("shard", "lane").orderBy(row_hash, "kept.doc_id")
    return sharded_df.join(broadcast(slot_offsets), ["shard", "lane"]).select(
        "kept.*",
        "size",
        "shard",
        (col("first_slot") + row_number().over(slot_window) - 1).alias("slot"),
    )


def _find_shard_boundaries(
    group_ends: DataFrame, total: int, shards: int, tolerance: int, summary_rows: int
) -> list[int]:
    """Return the last group of each shard except the final one.

    There are too many group end offsets to collect, so the search uses a summary: a subset of known offsets
    with unexplored intervals between them. Cutting only at known offsets gives an upper bound on the optimal
    capacity. Allowing cuts anywhere within unexplored intervals gives a lower bound. While the bounds differ
    by more than ``tolerance``, another pass refines the intervals around the lower bound's cut points.
    """
    end = col("end")
    group_by_end = {0: -1}
    unexplored = {0: total}
    starts_to_refine = [0]
    while True:
        # Split each selected interval into buckets and collect the first and last end offset of each bucket.
        n_buckets = max(16, summary_rows // len(starts_to_refine))
        interval_idx = bucket_index(end, starts_to_refine) - 1
        low = get(constant_array(starts_to_refine), col("stretch"))
        high = get(
            constant_array([unexplored.pop(start) for start in starts_to_refine]),
            col("stretch"),
        )
        summary = (
            group_ends.withColumn("stretch", interval_idx)
            .filter(end <= high)
            .groupBy("stretch", floor((end - low) / (high - low + 1) * n_buckets))
            .agg(F.min(end), F.max(end), F.min("group"), F.max("group"), count("*"))
        )
        for (
            _,
            _,
            first_end,
            last_end,
            first_group,
            last_group,
            n_groups,
        ) in summary.collect():
            group_by_end.update({first_end: first_group, last_end: last_group})
            if n_groups > 2:
                unexplored[first_end] = last_end

        ends = sorted(group_by_end)
        upper_bound = _find_min_capacity(ends, (), shards)
        lower_bound = _find_min_capacity(ends, unexplored, shards)
        if upper_bound - lower_bound <= tolerance:
            return [
                group_by_end[cut] for cut in _balanced_cuts(ends, shards, upper_bound)
            ]

        nearby_ends = set()
        for cut in _greedy_cuts(ends, unexplored, shards, lower_bound):
            idx = bisect_right(ends, cut)
            nearby_ends.update(
                ends[max(0, idx - NEIGHBOURING_ENDS) : idx + NEIGHBOURING_ENDS]
            )
        starts_to_refine = sorted(nearby_ends & unexplored.keys())


def _greedy_cuts(
    ends: Sequence[int], unexplored: Collection[int], shards: int, capacity: int
) -> list[int]:
    """Return the cut points from greedy packing up to ``capacity``, allowing cuts anywhere in unexplored intervals."""
    cuts, position = [], 0
    for _ in range(shards):
        limit = position + capacity
        last_end = ends[bisect_right(ends, limit) - 1]
        position = limit if last_end in unexplored else last_end
        cuts.append(position)
    return cuts


def _find_min_capacity(
    ends: Sequence[int], unexplored: Collection[int], shards: int
) -> int:
    """Binary search for the minimum capacity at which greedy packing reaches the last end offset."""
    low, high = ends[-1] // shards, ends[-1]
    while low < high:
        mid = (low + high) // 2
        if _greedy_cuts(ends, unexplored, shards, mid)[-1] == ends[-1]:
            high = mid
        else:
            low = mid + 1
    return low


def _balanced_cuts(ends: Sequence[int], shards: int, capacity: int) -> list[int]:
    """Return cut points that respect ``capacity`` and spread the slack greedy packing leaves in the last shards."""
    # Greedy packing from the end gives each shard's earliest cut point that still lets the remaining data fit.
    last_idx = len(ends) - 1
    min_indices, idx = [], last_idx
    for _ in range(shards - 1):
        idx = bisect_left(ends, ends[idx] - capacity)
        min_indices.append(idx)

    cuts, idx = [], 0
    for remaining_shards in range(shards - 1, 0, -1):
        target = ends[idx] + (ends[last_idx] - ends[idx]) // (remaining_shards + 1)
        nearest_idx = bisect_left(ends, target)
        if nearest_idx and target - ends[nearest_idx - 1] < ends[nearest_idx] - target:
            nearest_idx -= 1
        max_idx = min(
            bisect_right(ends, ends[idx] + capacity) - 1, last_idx - remaining_shards
        )
        idx = max(
            min(nearest_idx, max_idx),
            min_indices[remaining_shards - 1],
            min(idx + 1, last_idx),
        )
        cuts.append(ends[idx])
    return cuts


def write_shards(
    spark: SparkSession, data_dir: str, shards_dir: str, shards: int = 24
) -> None:
    """Write the documents to the new directory ``shards_dir``, partitioned by shard and sorted by slot.

    Each shard is a single file written by one task, so choose ``shards`` based on the target file size.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sharded_df = assign_shards(docs, shards, carry=[col("text")])
    sorted_df = sharded_df.repartitionById(shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(shards_dir)


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's shard and slot, with a checksum that readers can use to verify its text.

    ``law`` names the balancing strategy. Byte-balanced boundaries are all recomputed when the shard count
    changes, so ``grown_shard``, a document's shard after adding one more, is not guaranteed and is left null.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    return assign_shards(docs, shards, carry=[checksum]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
