"""Test SimHash against a bit-by-bit reference and fingerprint search against brute-force pairwise comparison."""

import hashlib
import random
import re
from statistics import mean

import pytest
from xxhash import xxh64_intdigest

from chalkline.llm.fingerprints import (
    fingerprint_sensitivity,
    find_near_fingerprints,
    simhash,
    with_next_document,
)
from tests.llm.corpus import corpus, generate_text, load_sample_texts
from tests.tables import collect_sorted, write_tables


def reference_simhash(text):
    terms = [
        (xxh64_intdigest(term, 42), min(len(term), 10))
        for term in set(re.findall(r"[^\W_]+", text.lower()))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if sum(weight if h >> bit & 1 else -weight for h, weight in terms) > 0
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_simhash_matches_reference_on_edge_cases(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "a tie"),
        (4, "a tie"),
        (5, "Même même, ab cd"),
    ]
    rows.append((6, generate_text(1, 20_000)))
    expected = {
        doc_id: to_signed_int64(reference_simhash(text or "")) for doc_id, text in rows
    }
    assert collect_sorted(simhash(corpus(spark, rows))) == list(expected.items())
    assert simhash(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("radius, blocks, tile_size", [(3, 6, 16), (5, 6, 512)])
def test_every_neighbour_is_found_exactly_once(spark, radius, blocks, tile_size):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(600)
    ]
    values = [rng.choice(centres) ^ mask for mask in flip_masks]
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in values] + [(None,)],
        "fingerprint bigint",
    )

    actual = find_near_fingerprints(
        fingerprints_df, radius, blocks, tile_size
    ).collect()
    assert sorted(
        (fingerprint, neighbour)
        for fingerprint, neighbours in actual
        for neighbour in neighbours
    ) == sorted(
        (to_signed_int64(a), to_signed_int64(b))
        for a in set(values)
        for b in set(values)
        if 0 < (a ^ b).bit_count() <= radius
    )


def test_next_document_wraps_around_and_handles_id_gaps_and_duplicates(spark):
    rows = [
        (-(2**63), "a"),
        (-5, "b"),
        (-5, "c"),
        (None, "d"),
        (2**53 + 1, None),
        (2**63 - 1, "e"),
        (2**63 - 1, "e"),
    ]
    pairs = [
        row[1::2] for row in collect_sorted(with_next_document(corpus(spark, rows)))
    ]
    assert pairs == [("a", "b"), ("b", ""), ("", "e"), ("e", "a")]
    assert collect_sorted(with_next_document(corpus(spark, ["alone"]))) == [
        (0, "alone", 0, "alone")
    ]


def test_sensitivity_report_matches_reference(spark, tmp_path):
    raw_texts = [*load_sample_texts().values(), None, "😀 x", ""]
    data_dir = write_tables(
        tmp_path,
        documents=[{"doc_id": i**2, "text": text} for i, text in enumerate(raw_texts)],
    )
    texts = [text or "" for text in raw_texts]
    fingerprints = [reference_simhash(text) for text in texts]

    expected = []
    for i, (text, fingerprint) in enumerate(zip(texts, fingerprints, strict=True)):
        half, next_index = len(text) // 2, (i + 1) % len(texts)
        edited = text[: len(text) - half] + texts[next_index][:half]
        edited_fingerprint, digest = (
            reference_simhash(edited),
            hashlib.sha256(edited.encode()).hexdigest(),
        )
        similarities = [
            1 - (fingerprint ^ other).bit_count() / 64
            for other in (edited_fingerprint, fingerprints[next_index])
        ]
        num_neighbours = sum(
            0 < (fingerprint ^ other).bit_count() <= 3 for other in set(fingerprints)
        )
        expected.append(
            (
                i**2,
                len(text),
                digest,
                f"{fingerprint:016x}",
                f"{edited_fingerprint:016x}",
                *similarities,
                num_neighbours,
            )
        )

    assert collect_sorted(fingerprint_sensitivity(spark, data_dir)) == expected
    assert (
        mean(row[5] for row in expected) > 0.66
        and mean(row[6] for row in expected) < 0.53
    )
    assert (
        fingerprint_sensitivity(spark, write_tables(tmp_path / "empty")).collect() == []
    )
