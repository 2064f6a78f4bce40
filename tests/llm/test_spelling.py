"""Tests for spelling variants, checked against a brute-force pairwise comparison and reference SQL."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import array_repeat, col, explode, length

from chalkline import llm
from chalkline.llm.spelling import (
    extract_words,
    group_spelling_variants,
    spelling_variants,
)
from tests.llm.corpus import corpus, generate_text
from tests.tables import MEDIUM_SAMPLE, assert_matches_sql, collect_sorted


def is_one_edit_apart(word, other):
    shorter, longer = sorted((word, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(word, other)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_corrections(counts):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in best.items()
        if counts[candidate] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def occurrences(spark, counts):
    docs_df = corpus(spark, [(n, word) for word, n in counts.items()])
    return docs_df.withColumn(
        "word", explode(array_repeat("text", col("doc_id").cast("int")))
    )


@pytest.mark.parametrize(
    "spelled_out", [64, 3], ids=["spelled out", "partly abbreviated"]
)
def test_dense_vocabulary_matches_brute_force(spark, spelled_out):
    # A small alphabet yields many neighbors, doubled letters and ties. The last two characters sort in reverse in UTF-16.
    rng = random.Random(1)
    alphabet = "ab$\n\uff5e\U0001f600"
    words = [
        "".join(rng.choices(alphabet, [6, 6, 1, 1, 2, 2], k=rng.randrange(7)))
        for _ in range(2000)
    ]
    counts = {word: rng.choice([1, 2, 2, 3, 4, 8, 16, 32, 64]) for word in words}
    result_df = group_spelling_variants(
        occurrences(spark, counts), min_length=0, min_count=1, spelled_out=spelled_out
    )
    assert collect_sorted(result_df) == brute_force_corrections(counts)


def test_thresholds_ties_and_transitive_corrections(spark):
    counts = {
        "letter": 24,
        "better": 24,
        "leter": 12,
        "later": 6,
        "lazer": 3,
        "setter": 12,
        "wetter": 13,
        "lettre": 3,
    }
    result_df = group_spelling_variants(
        occurrences(spark, counts | {"late": 99, "laser": 2, None: 50})
    )
    assert collect_sorted(result_df) == [
        ("better", None, "better", 24, 3, None),
        ("later", "leter", "letter", 6, 2, 12),
        ("lazer", "later", "letter", 3, 1, 6),
        ("leter", "letter", "letter", 12, 2, 24),
        ("letter", None, "letter", 24, 4, None),
        ("lettre", None, "lettre", 3, 0, None),
        ("setter", "better", "better", 12, 3, 24),
        ("wetter", None, "wetter", 13, 3, None),
    ]


def test_finds_variants_of_very_long_words(spark):
    word = generate_text(1, 10_000).replace(" ", "")
    counts = {
        word: 6,
        word[:30_000] + word[30_001:]: 3,
        word[:-1] + "z": 3,
        "zz" + word: 3,
    }
    result_df = group_spelling_variants(occurrences(spark, counts))
    assert collect_sorted(
        result_df, length("word") - len(word), "n_near", col("root") == word
    ) == [
        (-1, 1, True),
        (0, 1, True),
        (0, 2, True),
        (2, 0, False),
    ]


def test_extracts_words_from_edge_case_documents(spark):
    docs_df = corpus(
        spark,
        [
            (None, "ÉCOLE d'Été, 3Straße×Łódź"),
            (1, "Go go"),
            (1, "Go go"),
            (2, None),
            (3, ""),
        ],
    )
    assert Counter(row.word for row in extract_words(docs_df).collect()) == Counter(
        ["École", "d", "Été", "straße×", "ód", "go", "go", "go", "go"]
    )
    assert group_spelling_variants(extract_words(corpus(spark, []))).collect() == []
    with pytest.raises(ValueError):
        group_spelling_variants(extract_words(docs_df), min_ratio=1)


def test_job_matches_reference_sql(spark):
    sql = (
        Path(llm.__file__)
        .with_name("sql")
        .joinpath("spelling_variants.sql")
        .read_text()
    )
    assert_matches_sql(spelling_variants(spark, MEDIUM_SAMPLE), sql, MEDIUM_SAMPLE)
