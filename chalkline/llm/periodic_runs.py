"""Detect consecutive repetitions of a word sequence in a text and collapse each to a single occurrence.

A *run* is a maximal repetition: a span of words that is at least twice as long as its smallest period q and
cannot be extended in either direction. Within it, at least q consecutive words each equal the word q positions
later. So if the text is split into blocks of at most half a period, one whole block recurs exactly q words later.

1. At each scale 2, 4, 8, ... the text is split into blocks of that many words. Each scale covers the periods
   of two to four times its block size, so each block is searched for in a single window that follows it.
2. The sum of squared differences between the word IDs of a block and those at each offset of its window
   reduces to a convolution. A number-theoretic transform (NTT) computes it in exact integers, and it is zero
   exactly where the block matches. Blocks with a word that does not recur in range cannot match and are skipped.
3. The distance to each match is a candidate period, and the match is extended word by word in both directions.

The worst-case time is O(n log^2 n) for n words. No hashing is used, so there are no false negatives or false
positives. Each document is processed independently, without a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    col,
    get,
    inline,
    when,
)

from chalkline.llm.expressions import bind

# Primes below 2^31 with 2^26 dividing p - 1, each with a primitive root. Their product exceeds 2^90.
NTT_PRIMES = ((2_013_265_921, 31), (1_811_939_329, 13), (469_762_049, 3))

# Approximate number of text bytes a task processes at a time. A longer text is still processed whole.
CHUNK_BYTES = 1 << 20

NO_NEXT_OCCURRENCE = np.iinfo(np.int64).max


def _powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            (powers, powers * pow(base, len(powers), prime) % prime)
        )
    return powers


def ntt(columns: np.ndarray, root: int, prime: int) -> np.ndarray:
    """Compute the NTT of each column. Its length must be a power of two and ``root`` a root of unity of that order."""
    size, n_columns = columns.shape
    twiddles = _powers(root, size // 2, prime)
    # Row k holds frequency k of every subsequence. Each pass merges the subsequences in pairs.
    spectra = (columns % prime).reshape(1, size * n_columns)
    while len(spectra) < size:
        even, odd = np.hsplit(spectra, 2)
        odd = odd * twiddles[:: size // 2 // len(spectra), None]
        spectra = np.concatenate((even + odd, even - odd)) % prime
    return spectra


def zero_mismatch_shifts(
    blocks: np.ndarray, windows: np.ndarray, n_shifts: int
) -> np.ndarray:
    """Return whether each column of ``blocks`` matches that column of ``windows`` at the first ``n_shifts`` offsets.

    The sum of squared differences is computed modulo enough primes for their product to exceed its upper
    bound, so a sum that is zero modulo all of them is exactly zero.
    """
    block_size = len(blocks)
    window_size = len(windows)
    max_sum = block_size * int(max(blocks.max(), windows.max())) ** 2
    is_match = np.ones((n_shifts, blocks.shape[1]), bool)
    modulus = 1
    for prime, generator in NTT_PRIMES:
        candidates = np.flatnonzero(is_match.any(axis=0))
        if modulus > max_sum or not len(candidates):
            break
        block = blocks[:, candidates] % prime
        window = windows[:, candidates] % prime
        root = pow(generator, (prime - 1) // window_size, prime)

        reversed_block = np.pad(block[::-1], ((0, window_size - block_size), (0, 0)))
        product = ntt(reversed_block, root, prime) * ntt(window, root, prime)
        convolution = (
            ntt(product, pow(root, -1, prime), prime)
            * pow(window_size, -1, prime)
            % prime
        )
        cumulative_squares = np.pad(window * window % prime, ((1, 0), (0, 0))).cumsum(
            axis=0
        )
        squared_distances = (
            (block * block % prime).sum(axis=0)
            + (
                cumulative_squares[block_size : block_size + n_shifts]
                - cumulative_squares[:n_shifts]
            )
            - 2 * convolution[block_size - 1 : block_size - 1 + n_shifts]
        )
        is_match[:, candidates] &= squared_distances % prime == 0
        modulus *= prime
    return is_match


def _distances_to_next_occurrence(
    word_ids: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the distance from each word to its next occurrence in the same text."""
    positions = np.sort(word_ids << 32 | np.arange(len(word_ids))) & 0xFFFF_FFFF
    pos, next_pos = positions[:-1], positions[1:]
    has_next = (word_ids[pos] == word_ids[next_pos]) & (
        text_ids[pos] == text_ids[next_pos]
    )
    distances = np.full(len(word_ids), NO_NEXT_OCCURRENCE)
    distances[pos[has_next]] = (next_pos - pos)[has_next]
    return distances


def _find_run_seeds(
    word_ids: np.ndarray, starts: np.ndarray, scale: int, periods: range
) -> tuple[np.ndarray, ...]:
    """Return ``start, end, period`` for each sequence of adjacent blocks that all recur one period later."""
    window_size = 1 << (len(periods) + scale - 2).bit_length()
    blocks = word_ids[np.arange(scale)[:, None] + starts]
    windows = word_ids.take(
        np.arange(window_size)[:, None] + starts + periods.start, mode="clip"
    )
    shift, block_idx = np.nonzero(zero_mismatch_shifts(blocks, windows, len(periods)))

    start = starts[block_idx]
    period = shift + periods.start
    is_first = np.ones(len(start), bool)
    is_first[1:] = (period[1:] != period[:-1]) | (start[1:] != start[:-1] + scale)
    return start[is_first], start[np.roll(is_first, -1)] + scale, period[is_first]


def _known_extension(
    runs: np.ndarray, block: np.ndarray, period: np.ndarray, scale: int
) -> tuple[np.ndarray, ...]:
    """Return how many words before and after a block are already known to match those one period later.

    A block that is itself periodic matches at many offsets. In that case the block and each match lie within
    ``runs`` found at a smaller scale, and their surroundings agree until one of those runs ends.
    """
    starts, ends, periods = runs.T
    can_contain_block = (2 * periods <= scale) & (ends - starts >= scale)
    starts = np.append(0, starts[can_contain_block])
    ends = np.append(0, ends[can_contain_block])

    positions = np.stack((block, block + period))
    run_idx = starts.searchsorted(positions, "right") - 1
    before = (positions - starts[run_idx]).min(axis=0)
    after = (ends[run_idx] - positions - scale).min(axis=0)
    return np.where(after >= 0, before, 0), np.maximum(after, 0)


def _first_mismatch(
    word_ids: np.ndarray, at: np.ndarray, period: np.ndarray, direction: int
) -> np.ndarray:
    """Scan from ``at`` in ``direction`` for the first position whose word differs from the one a ``period`` later."""
    at, active, stride = at.copy(), np.arange(len(at)), 1
    while len(active):
        positions = at[active, None] + direction * np.arange(stride)
        differs = word_ids.take(positions, mode="clip") != word_ids.take(
            positions + period[active, None], mode="clip"
        )
        has_mismatch = differs.any(axis=1)
        at[active] += direction * np.where(has_mismatch, differs.argmax(axis=1), stride)
        active, stride = active[~has_mismatch], 2 * stride
    return at


def find_runs(
    word_ids: np.ndarray, text_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a ``start, end, period`` row for each run in a sequence of word IDs, ordered by start and period.

    The sequence may hold several texts, identified by ``text_ids``. Each text must be preceded and followed
    by a unique sentinel ID, so that no run crosses a text boundary.
    """
    # Even in the shortest run, consecutive matches span half its length, which covers a block of this size.
    scale = 1 << ((min_length + 3) // 4).bit_length() - 1
    distances = _distances_to_next_occurrence(word_ids, text_ids)
    max_distances = (
        distances[: len(word_ids) // scale * scale].reshape(-1, scale).max(axis=1)
    )

    runs = np.empty((0, 3), np.int64)
    periods = range(1, 4 * scale - 1)
    while (max_distances < NO_NEXT_OCCURRENCE).any():
        if len(starts := np.flatnonzero(max_distances < periods.stop) * scale):
            start, end, period = _find_run_seeds(word_ids, starts, scale, periods)
            before, _ = _known_extension(runs, start, period, scale)
            _, after = _known_extension(runs, end - scale, period, scale)
            start = _first_mismatch(word_ids, start - before - 1, period, -1) + 1
            end = _first_mismatch(word_ids, end + after, period, 1) + period

            # A run is also found at multiples of its period. Deduplicate, keeping the first (smallest) period.
            new_runs = np.stack((start, end, period), axis=1)[
                end - start >= np.maximum(min_length, 2 * period)
            ]
            runs = np.concatenate((runs, new_runs))
            runs = runs[np.unique(runs[:, 0] << 32 | runs[:, 1], return_index=True)[1]]
        scale *= 2
        periods = range(periods.stop, 4 * scale - 1)
        max_distances = np.maximum(max_distances[:-1:2], max_distances[1::2])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _analyse_texts(texts: pa.Array, min_length: int) -> pa.StructArray:
    """Compute ``n_words, runs, collapsed`` for each text in a batch."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    word_text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    encoded = words.dictionary_encode()

    text_offsets = word_text_ids.searchsorted(np.arange(len(texts) + 1))
    sentinels = len(encoded.dictionary) + np.arange(len(text_offsets))
    word_ids = np.insert(
        encoded.indices.to_numpy().astype(np.int64), text_offsets, sentinels
    )
    text_ids = np.insert(word_text_ids, text_offsets, -1)
    start, end, period = find_runs(word_ids, text_ids, min_length).T

    run_text_ids = text_ids[start]
    length = end - start
    start = start - run_text_ids - 1
    deltas = np.bincount(start + period, minlength=len(word_ids)) - np.bincount(
        start + length, minlength=len(word_ids)
    )
    retained_idx = np.flatnonzero(deltas.cumsum()[: len(words)] == 0)

    runs = pa.StructArray.from_arrays(
        [start - text_offsets[run_text_ids], length, period],
        ["start", "length", "period"],
    )
    retained_words = pa.ListArray.from_arrays(
        retained_idx.searchsorted(text_offsets), words.take(retained_idx)
    )
    return pa.StructArray.from_arrays(
        [
            np.diff(text_offsets),
            pa.ListArray.from_arrays(
                run_text_ids.searchsorted(np.arange(len(texts) + 1)), runs
            ),
            pc.binary_join(retained_words, pa.scalar(" ", words.type)),
        ],
        ["n_words", "runs", "collapsed"],
    )


def periodic_runs(text: Column, min_length: int = 12) -> Column:
    """Return a struct with the full text's ``n_words``, its ``runs`` and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a ``start``,
    ``length`` and smallest ``period`` measured in words, and spans at least ``min_length`` words and two periods.
    Runs may overlap or nest; all are returned, ordered by start and then period. Collapsing drops every word
    that lies in a run past its first period, and joins the rest with single spaces. A null or blank text has
    no words or runs, and collapses to an empty string.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")

    @arrow_udf(
        "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    )
    def analyse(texts: pa.Array) -> pa.Array:
        chunk_ids = (
            pc.binary_length(texts).fill_null(0).to_numpy().cumsum() // CHUNK_BYTES
        )
        edges = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
        return pa.concat_arrays(
            [
                _analyse_texts(texts[start:end], min_length)
                for start, end in zip(edges, edges[1:])
            ]
        )

    return analyse(text)


def find_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Return ``doc_id, n_words, runs, collapsed`` and the ``longest`` run for each row; see ``periodic_runs``.

    Ties for ``longest`` go to the first run, and it is null if there are no runs. Texts are never truncated.
    Duplicate rows, null IDs and empty inputs pass through, and other columns are ignored.
    """
    # Unlike star-expanding the struct, a generator keeps the optimizer from re-evaluating the UDF for each field.
    runs_df = docs.select(
        "doc_id", inline(array(periodic_runs(col("text"), min_length)))
    )
    lengths = col("runs.length")
    return runs_df.withColumn(
        "longest",
        get("runs", (array_position(lengths, array_max(lengths)) - 1).cast("int")),
    )


def collapse_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Collapse the runs in ``text``. Texts without runs, including nulls, and all other columns are unchanged."""

    def collapse(analysis: Column) -> Column:
        return when(F.size(analysis["runs"]) > 0, analysis["collapsed"]).otherwise(
            col("text")
        )

    return docs.withColumn(
        "text", bind(periodic_runs(col("text"), min_length), collapse)
    )


def document_runs(
    spark: SparkSession, data_dir: str, min_length: int = 12
) -> DataFrame:
    """Return the periodic runs and the collapsed text of each document."""
    return find_periodic_runs(
        spark.read.parquet(f"{data_dir}/documents.parquet"), min_length
    )
