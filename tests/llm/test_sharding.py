"""Tests for sharding, checked against the optimal contiguous partitioning found by dynamic programming."""

import random
import runpy
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from chalkline.llm.sharding import assign_shards, shard_manifest
from tests.llm.corpus import corpus, load_sample_texts
from tests.tables import MEDIUM_SAMPLE, SMALL_SAMPLE, collect_sorted


def optimal_shard_capacity(sizes, num_shards):
    offsets = np.cumsum([0, *sizes])
    best = offsets
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], end - offsets[: i + 1]).min()
                for i, end in enumerate(offsets)
            ]
        )
    return best[-1]


def get_shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are consecutive from zero."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


@pytest.mark.parametrize(
    "shards, hot_copies, summary_rows",
    [(1, 0, 8192), (7, 0, 16), (24, 0, 64), (9, 1000, 16)],
)
def test_contiguous_partitioning_minimizes_max_shard_size(
    spark, shards, hot_copies, summary_rows
):
    rng = random.Random(shards)
    texts = [f"{i} " * int(rng.lognormvariate(2, 1.3)) for i in range(2000)] + [
        "hot " * 40
    ] * hot_copies
    group_key = shiftrightunsigned(xxhash64("text"), 2).alias("text_hash")
    rows = assign_shards(
        corpus(spark, texts), shards, [group_key], summary_rows=summary_rows
    ).collect()

    group_sizes = Counter()
    for row in rows:
        group_sizes[row.text_hash, row.shard] += row.size
    sorted_keys = sorted(group_sizes)
    assert len(group_sizes) == len(set(texts))
    assert [shard for _, shard in sorted_keys] == sorted(
        shard for _, shard in sorted_keys
    )
    shard_sizes = get_shard_sizes(rows)
    assert sorted(shard_sizes) == list(range(shards))
    assert max(shard_sizes.values()) == optimal_shard_capacity(
        [group_sizes[key] for key in sorted_keys], shards
    )


def test_sample_manifest_matches_documents_and_balances_shards(spark):
    encoded = {doc_id: text.encode() for doc_id, text in load_sample_texts().items()}
    rows = shard_manifest(spark, MEDIUM_SAMPLE).collect()
    manifest = {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    }
    assert manifest == {
        doc_id: (len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded.items()
    }
    shard_sizes = get_shard_sizes(rows)
    assert (
        len(shard_sizes) == 24
        and max(shard_sizes.values()) < 1.15 * sum(shard_sizes.values()) / 24
    )


def test_edge_case_rows_and_fewer_texts_than_shards(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, "é"), (3, "x" * 2_000_000)]
    assignments = collect_sorted(assign_shards(corpus(spark, rows), 5))
    assert [row[:2] for row in assignments] == [
        (None, 10),
        (1, 8),
        (2, 8),
        (2, 8),
        (3, 2_000_008),
    ]
    assert sorted(Counter(row[2] for row in assignments).values()) == [1, 1, 3]
    assert sorted(row[3] for row in assignments) == [0, 0, 0, 1, 2]
    assert (
        collect_sorted(assign_shards(corpus(spark, rows[::-1], partitions=1), 5))
        == assignments
    )
    assert assign_shards(corpus(spark, []), 5).collect() == []
    with pytest.raises(ValueError):
        assign_shards(corpus(spark, rows), 0)


def test_each_shard_is_written_as_one_file_in_slot_order(spark, tmp_path, monkeypatch):
    options = [
        "--data-dir",
        SMALL_SAMPLE,
        "--shards-dir",
        f"{tmp_path}/shards",
        "--shards",
        "4",
    ]
    monkeypatch.setattr("sys.argv", ["chalkline.llm", "write_shards", *options])
    runpy.run_module("chalkline.llm", run_name="__main__")
    files = [
        pq.ParquetFile(path).read().to_pydict()
        for path in Path(tmp_path).glob("shards/shard=*/*.parquet")
    ]
    assert len(files) == 4 and all(
        file["slot"] == list(range(len(file["slot"]))) for file in files
    )
    written = {
        doc_id: text
        for file in files
        for doc_id, text in zip(file["doc_id"], file["text"], strict=True)
    }
    assert written == load_sample_texts(SMALL_SAMPLE)


def test_passthrough_columns_are_prefixed_on_name_collision(spark):
    sharded_df = assign_shards(
        corpus(spark, ["abc"]),
        1,
        carry=[col(name) for name in ("size", "SLOT", "lane")],
    )
    assert sharded_df.columns == [
        "doc_id",
        "carried_size",
        "carried_SLOT",
        "lane",
        "size",
        "shard",
        "slot",
    ]
    assert collect_sorted(sharded_df, "carried_size", "size") == [("extra", 11)]
