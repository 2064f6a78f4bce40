"""Test periodic run detection against a brute-force search over all periods and word offsets."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from chalkline.llm import periodic_runs
from chalkline.llm.periodic_runs import (
    NTT_PRIMES,
    collapse_periodic_runs,
    document_runs,
    find_periodic_runs,
)
from tests.llm.corpus import corpus, get_query_plan, generate_text, load_sample_texts
from tests.tables import SMALL_SAMPLE, collect_sorted


def brute_force_runs(words, min_length=12):
    """Return ``(start, length, period)`` for every run, sorted by start and period."""
    word_ids = np.unique(words, return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.concatenate(
            ([False], word_ids[:-period] == word_ids[period:], [False])
        )
        spans = np.flatnonzero(np.diff(matches)).reshape(-1, 2)
        for start, end in spans[
            np.diff(spans)[:, 0] + period >= max(min_length, 2 * period)
        ].tolist():
            min_periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*run, period) for run, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def expected_run_summary(text, min_length=12):
    """Return the expected ``find_periodic_runs`` row for ``text``, excluding the document id."""
    words = [word.decode() for word in (text or "").encode().split()]
    runs = brute_force_runs(words, min_length)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    return len(words), runs, collapsed, max(runs, key=lambda run: run[1], default=None)


def detect_runs(word_ids, min_length=12):
    sentinel = max(word_ids, default=0) + 1
    words = np.array([sentinel, *word_ids, sentinel + 1])
    text_indices = np.array([-1, *[0] * len(word_ids), -1])
    runs = periodic_runs.find_runs(words, text_indices, min_length)
    return [(start - 1, end - start, period) for start, end, period in runs]


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def looped(parts, length):
    return (sum(parts, []) * length)[:length]


NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 3), min_size=1, max_size=5),
    lambda inner: st.builds(
        looped, st.lists(inner, min_size=1, max_size=3), st.integers(1, 200)
    ),
    max_leaves=8,
)


@hypothesis_settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    parts=st.lists(NESTED_REPEATS, max_size=3),
    min_length=st.sampled_from([2, 3, 5, 12, 13, 14, 30]),
)
def test_nested_and_overlapping_runs_match_brute_force(parts, min_length):
    word_ids = sum(parts, [])
    assert detect_runs(word_ids, min_length) == brute_force_runs(word_ids, min_length)


@pytest.mark.parametrize("min_length", [12, 13])
def test_finds_shortest_run_for_each_period_and_alignment(min_length):
    for period in range(1, 67):
        length = max(min_length, 2 * period)
        for start in range(0, 17, 1 if period < 35 else 5):
            prefix = list(range(100, 100 + start))
            run = [i % period for i in range(length)]
            assert detect_runs(prefix + run, min_length) == [(start, length, period)]
            assert detect_runs(prefix + run[:-1], min_length) == []


@pytest.mark.parametrize("prime, generator", NTT_PRIMES)
def test_ntt_matches_matrix_definition(prime, generator):
    values = np.random.default_rng(1).integers(0, prime, (16, 3))
    root = pow(generator, (prime - 1) // 16, prime)
    matrix = np.array(
        [[pow(root, row * column, prime) for column in range(16)] for row in range(16)],
        object,
    )
    assert (
        periodic_runs.ntt(values, root, prime) == matrix @ values.astype(object) % prime
    ).all()
    assert (
        pow(generator, (prime - 1) // 2, prime) == prime - 1
        and (prime - 1) % 2**26 == 0
    )


def test_mismatch_divisible_by_one_prime_is_not_a_match():
    remainder, differences = NTT_PRIMES[0][0], []
    while len(differences) < 8:
        differences.append(int(remainder**0.5))
        remainder -= differences[-1] ** 2
    assert remainder == 0
    window = np.array(differences + [0] * 8)[:, None]
    assert (
        np.flatnonzero(
            periodic_runs.zero_mismatch_shifts(np.zeros((8, 1), int), window, 9)
        )[0]
        > 0
    )


def test_runs_are_detected_only_through_convolution(monkeypatch):
    def stub_no_matches(blocks, windows, shifts):
        return np.zeros((shifts, blocks.shape[1]), bool)

    assert detect_runs(fibonacci_word(300))
    monkeypatch.setattr(periodic_runs, "zero_mismatch_shifts", stub_no_matches)
    assert detect_runs(fibonacci_word(300)) == []


def test_runs_match_brute_force_and_do_not_cross_document_boundaries(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "b", "é\u00a0c"], [8, 2, 1], k=rng.randrange(300)))
        for _ in range(60)
    ]
    texts += [
        " ".join(map(str, fibonacci_word(1500))),
        *["one two three four five six"] * 4,
        "x\ty\n" * 6 + "\r",
    ]
    texts += ["x X " * 5 + "x x", "p " * 12 + "and " + "q r " * 6, None, "", " \n"]
    runs_df = find_periodic_runs(corpus(spark, texts, partitions=1))
    assert collect_sorted(runs_df) == [
        (doc_id, *expected_run_summary(text)) for doc_id, text in enumerate(texts)
    ]


def test_sample_documents_match_brute_force_without_a_shuffle(spark, capsys):
    runs_df = document_runs(spark, SMALL_SAMPLE)
    plan = get_query_plan(runs_df, capsys)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert collect_sorted(runs_df) == [
        (doc_id, *expected_run_summary(text))
        for doc_id, text in sorted(load_sample_texts(SMALL_SAMPLE).items())
    ]


def test_very_long_and_very_repetitive_texts(spark):
    passage = generate_text(1, 70_001)
    texts = [
        "la " * 300_000,
        ("la " * 40_000 + "di ") * 3,
        f"Intro {passage} {passage} end",
    ]
    assert collect_sorted(
        find_periodic_runs(corpus(spark, texts)), "doc_id", "runs", "collapsed"
    ) == [
        (0, [(0, 300_000, 1)], "la"),
        (
            1,
            [
                (0, 40_000, 1),
                (0, 120_003, 40_001),
                (40_001, 40_000, 1),
                (80_002, 40_000, 1),
            ],
            "la di",
        ),
        (2, [(1, 140_002, 70_001)], f"Intro {passage} end"),
    ]


def test_collapse_preserves_schema_and_texts_without_runs(spark):
    docs_df = corpus(
        spark, [(None, "so " * 20), (1, "two\nlines"), (1, "two\nlines"), (2, None)]
    )
    collapsed_df = collapse_periodic_runs(docs_df)
    assert collapsed_df.dtypes == docs_df.dtypes
    assert collect_sorted(collapsed_df, "doc_id", "text") == [
        (None, "so"),
        (1, "two\nlines"),
        (1, "two\nlines"),
        (2, None),
    ]
    assert find_periodic_runs(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_periodic_runs(docs_df, min_length=1)
