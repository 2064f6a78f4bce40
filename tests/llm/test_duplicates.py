"""Test exact and near-duplicate detection against reference SQL and brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, spark_partition_id

from chalkline import llm
from chalkline.llm import jaccard
from chalkline.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import corpus, generate_text
from tests.tables import MEDIUM_SAMPLE, assert_matches_sql, collect_sorted


@pytest.mark.parametrize("job", [exact_duplicates, jaccard.near_duplicate_components])
def test_job_matches_reference_sql(spark, job):
    sql = (
        Path(llm.__file__).with_name("sql").joinpath(f"{job.__name__}.sql").read_text()
    )
    assert_matches_sql(job(spark, MEDIUM_SAMPLE), sql, MEDIUM_SAMPLE)


# Exact duplicates

DUPLICATE_DOCS = [
    *[(1, "ab"), (2, "a\tb"), (3, "a b"), (None, "a\nb"), (4, "a b"), (5, "Ab")],
    *[
        (6, None),
        (7, ""),
        (8, "\r\v\f"),
        (9, "twice"),
        (9, "twice"),
        (None, "nameless"),
    ],
    *[(10, "x" * 2_000_000), (11, "x" * 1_999_999 + "y")],
]


@pytest.mark.parametrize(
    "digest", [lambda content: sha2(content, 256), F.length], ids=["sound", "colliding"]
)
def test_keeps_longest_text_then_smallest_id_regardless_of_digest(spark, digest):
    assert collect_sorted(
        find_exact_duplicates(
            corpus(spark, DUPLICATE_DOCS), salts=2, digest=digest
        ).drop("digest")
    ) == [
        (None, None, 1, True),
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 8, 3, False),
        (7, 8, 3, False),
        (8, 8, 3, True),
        (9, 9, 2, True),
        (9, 9, 2, True),
        (10, 10, 1, True),
        (11, 11, 1, True),
    ]


def test_exact_duplicates_match_brute_force_on_random_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a", "b", " ", "\n", "\u00a0", "😀"], k=rng.randrange(5)))
        for _ in range(300)
    ]
    expected = []
    contents = [b"".join(text.encode().split()) for text in texts]
    for doc_id, content in enumerate(contents):
        duplicate_ids = [i for i, other in enumerate(contents) if other == content]
        keep_id = max(duplicate_ids, key=lambda i: len(texts[i]))
        expected.append((doc_id, keep_id, len(duplicate_ids), doc_id == keep_id))
    assert (
        collect_sorted(
            find_exact_duplicates(corpus(spark, texts), salts=3).drop("digest")
        )
        == expected
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = corpus(spark, DUPLICATE_DOCS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "rank") == [
        (doc_id, "extra") for doc_id in (None, 2, 4, 5, 8, 9, 10, 11)
    ]
    assert drop_exact_duplicates(corpus(spark, [])).collect() == []


def test_skewed_key_is_spread_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    docs_df = spark.range(40_000, numPartitions=8).select(
        col("id").alias("doc_id"), lit("same").alias("text")
    )
    partition_counts = (
        find_exact_duplicates(docs_df)
        .groupBy(spark_partition_id(), "keep_id", "group_size")
        .count()
        .collect()
    )
    assert {(row.keep_id, row.group_size) for row in partition_counts} == {(0, 40_000)}
    assert max(row["count"] for row in partition_counts) < 12_000


# Near duplicates


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def generate_near_duplicate_clusters(seed):
    """Generate clusters in which each text is a small edit of an earlier one, plus texts that only share a passage."""
    rng, texts = random.Random(seed), []
    for cluster_id, (length, size) in enumerate(
        [(3, 6), (9, 12), (31, 25), (62, 40), (130, 90), (700, 20)]
    ):
        members = [generate_text(cluster_id, length).split()]
        while len(members) < size:
            words = list(rng.choice(members))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2 + length // 25)] = generate_text(
                rng.random(), rng.randrange(3)
            ).split()
            members.append(words)
        texts += map(" ".join, members)
    texts += [
        f"{generate_text('passage', 60)} {generate_text(rng.random(), rng.randrange(30))}"
        for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


def brute_force_clusters(sets, threshold):
    links = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b])
        >= round(100 * threshold) * len(sets[a] | sets[b])
    ]
    component_ids = list(range(len(sets)))
    for a, b in links:
        min_label, max_label = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_label if label == max_label else label for label in component_ids
        ]
    return links, component_ids


@pytest.mark.parametrize(
    "width, threshold, tile_entries",
    [(3, 0.9, 1500), (5, 0.8, 400_000), (1, 0.4, 8000)],
)
def test_links_and_components_match_brute_force(spark, width, threshold, tile_entries):
    texts = generate_near_duplicate_clusters(width)
    shingle_sets = [get_shingles(text, width) for text in texts]
    links, component_ids = brute_force_clusters(shingle_sets, threshold)

    docs_df = corpus(spark, texts)
    actual = collect_sorted(
        jaccard.jaccard_components(docs_df, width, threshold, tile_entries)
    )
    assert actual == [
        (i, len(shingle_sets[i]), component_ids[i]) for i in range(len(shingle_sets))
    ]
    representatives = {shingle_sets.index(shingles) for shingles in shingle_sets}
    assert collect_sorted(
        jaccard.jaccard_links(docs_df, width, threshold, tile_entries)
    ) == [
        (a, b, shingle_sets[a] == shingle_sets[b])
        for a, b in links
        if a in representatives
        and (b in representatives or shingle_sets[a] == shingle_sets[b])
    ]


def generate_form_text(form_id, unique_words, form_words=90):
    """Return ``form_words`` shared template words followed by ``unique_words`` words specific to ``form_id``."""
    return [f"form{i}" for i in range(form_words)] + [
        f"entry{form_id}.{i}" for i in range(unique_words)
    ]


@pytest.mark.parametrize("short_forms", [0, 1])
def test_finds_links_at_exact_threshold_among_many_near_misses(spark, short_forms):
    # Forms with 6 unique words score 90 / 102 with each other (no link) and exactly 90 / 100 with one that has 4.
    forms = [generate_form_text(form_id, 6 + form_id % 2) for form_id in range(200)]
    forms += [generate_form_text("short", 4)] * short_forms
    # These forms link only in pairs, with a similarity of exactly 99 / 110.
    for pair_id in range(200, 220):
        forms += [
            generate_form_text(pair_id, 9)
            + generate_form_text(f"{pair_id}.{side}", 5 + side, form_words=0)
            for side in (0, 1)
        ]
    _, component_ids = brute_force_clusters(list(map(set, forms)), 0.9)
    assert len(set(component_ids)) == (121 if short_forms else 220)

    components_df = jaccard.jaccard_components(
        corpus(spark, map(" ".join, forms)), 1, 0.9, tile_entries=4000
    )
    assert collect_sorted(components_df, "doc_id", "component_id") == list(
        enumerate(component_ids)
    )


def test_near_misses_are_not_compared_with_entire_cluster(spark, monkeypatch):
    original_multiply_tiles = jaccard._multiply_tiles
    doc_counts = []

    def spy_multiply_tiles(tiled_df, *args, **kwargs):
        doc_counts.append(tiled_df.select("doc_id").distinct().count())
        return original_multiply_tiles(tiled_df, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_multiply_tiles", spy_multiply_tiles)
    forms = [
        generate_form_text(form_id, 2 if form_id % 2 else 9) for form_id in range(600)
    ]
    components_df = jaccard.jaccard_components(
        corpus(spark, map(" ".join, forms)), 1, 0.9, tile_entries=40_000
    )
    assert collect_sorted(components_df, "doc_id", "component_id") == [
        (form_id, 1 if form_id % 2 else form_id) for form_id in range(600)
    ]
    assert doc_counts == [600]


def generate_templated_pages(num_pages, num_values):
    """Generate pages from a 200-word template with ten slots, each filled with one of ``num_values`` values."""
    rng = random.Random(num_pages)
    template = generate_text("template", 200).split()
    return [
        " ".join(
            f"{word}{rng.randrange(num_values)}" if i % 20 == 10 else word
            for i, word in enumerate(template)
        )
        for _ in range(num_pages)
    ]


@pytest.mark.parametrize("width, threshold, values", [(3, 0.9, 5), (5, 0.8, 7)])
def test_templated_page_components_match_brute_force(
    spark, monkeypatch, width, threshold, values
):
    monkeypatch.setattr(jaccard, "FAN_OUT", 3)
    pages = generate_templated_pages(400, values)
    links, component_ids = brute_force_clusters(
        [set(map(hash, get_shingles(page, width))) for page in pages], threshold
    )
    assert 30 < len(links) < 300
    components_df = jaccard.jaccard_components(
        corpus(spark, pages), width, threshold, tile_entries=30_000
    )
    assert collect_sorted(components_df, "doc_id", "component_id") == list(
        enumerate(component_ids)
    )


def test_shared_template_alone_creates_no_candidate_block(spark, monkeypatch):
    original_multiply_tiles = jaccard._multiply_tiles
    partner_counts = []

    def spy_multiply_tiles(tiled_df, *args, **kwargs):
        partner_counts.append(tiled_df.agg(F.sum(F.size("partners"))).first()[0])
        return original_multiply_tiles(tiled_df, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_multiply_tiles", spy_multiply_tiles)
    jaccard.jaccard_components(
        corpus(spark, generate_templated_pages(4000, 30)), 3, 0.9
    )
    # A page's 20 rarest shingles come from seven of its slots.
    assert partner_counts[1] <= 7 * 4000


@hypothesis_settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    union=st.integers(1, 600),
    percent=st.integers(10, 100),
    lopsided=st.floats(0, 1),
    spread=st.booleans(),
)
def test_sets_at_threshold_share_enough_band_keys(union, percent, lopsided, spread):
    # Worst case: evenly spaced hashes with evenly distributed differences maximise the number of mismatched bands.
    rng = np.random.default_rng(union)
    evenly_spaced = np.arange(union, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // union
    ) + np.uint64(1)
    hashes = (
        evenly_spaced if spread else np.sort(rng.integers(0, 2**64, union, np.uint64))
    )
    diff_indices = np.linspace(0, union - 1, union * (100 - percent) // 100).astype(int)
    split_index = round(lopsided * len(diff_indices))
    (keys, min_matches), (other_keys, other_min_matches) = (
        jaccard.band_keys(np.delete(hashes, missing_indices), Fraction(percent, 100))
        for missing_indices in (diff_indices[:split_index], diff_indices[split_index:])
    )
    assert len(np.intersect1d(keys, other_keys)) >= max(min_matches, other_min_matches)


def test_components_handle_edge_cases_and_exact_threshold(spark):
    words = generate_text(1, 12).split()
    long_text = generate_text(2, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (5, "two\tWORDS"),
        (None, "two words"),
    ]
    rows += [
        (6, "É"),
        (7, "é"),
        (8, " ".join(words)),
        (9, " ".join(words[:11])),
        (10, " ".join(words[:9])),
    ]
    docs_df = corpus(spark, [*rows, (11, long_text), (12, long_text[:-30_000])])

    actual = collect_sorted(jaccard.jaccard_components(docs_df, 3, 0.9))
    assert [row[2] for row in actual] == [
        None,
        1,
        2,
        3,
        4,
        4,
        4,
        6,
        7,
        8,
        8,
        10,
        11,
        11,
    ]
    assert [row[1] for row in actual[:-1]] == [
        1,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        10,
        9,
        7,
        99_998,
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = generate_text(1, 100)
    docs_df = corpus(
        spark,
        [
            (1, text),
            (1, text),
            (2, f"{text} more"),
            (3, None),
            (4, None),
            (4, "other"),
            (None, text),
        ],
    )
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "component_id") == [
        (doc_id, "extra") for doc_id in (None, 1, 3, 4, 4)
    ]
    assert jaccard.drop_near_duplicates(corpus(spark, [])).collect() == []
