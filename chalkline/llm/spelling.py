"""Group spelling variants by mapping each rare word to a more frequent word at edit distance 1.

Neighbours are found with a permuterm index. Each word gets a terminator and is rotated so that each of its
characters comes last once, and all rotations are sorted. Words that differ at only one position then share
all of a rotation except its last character, so they form one prefix range:

    rd$w      wrd      the full rotation: the word without the character
    rd$wa     ward     rotations that end in the edited character
    rd$wo     word

A range holds at most one word per character of the alphabet plus one shorter word, so there are no hot keys
however skewed the corpus is. A single scan gives each rotation its neighbour count and most frequent
neighbour within its range. Pairs are never materialized, and nothing is sampled or capped.
"""

import hashlib
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    get,
    inline,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    struct,
    substr,
    transform,
    translate,
    when,
)

from chalkline.llm.expressions import bind
from chalkline.scratch import new_scratch_path, working_folder

LATIN_LETTERS = r"A-Za-z\u00C0-\u00FF"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# This byte never occurs in valid UTF-8, so words may contain any character.
TERMINATOR = b"\xff"

# Rotations need space quadratic in the word length, so those longer than this many characters are hashed.
MAX_UNHASHED_LENGTH = 64


def extract_words(docs: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return ``doc_id, word`` for each maximal run of ``letters`` in each full text, with A to Z lowercased.

    ``letters`` is the body of a regex character class. Null texts have no words, and rows are not deduplicated.
    """
    lowercased = translate("text", ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    return docs.select(
        "doc_id",
        explode(regexp_extract_all(lowercased, lit(f"[{letters}]+"), 0)).alias("word"),
    )


def _literal_prefixes(word: Column, skipped: int) -> Column:
    """Return the rotations of ``word`` without their last ``skipped`` characters, one per split position."""

    def build_prefix(split_pos: Column) -> Column:
        tail = substr(word, split_pos + skipped + 1)
        head = left(word, split_pos)
        return concat(tail.cast("binary"), lit(TERMINATOR), head.cast("binary"))

    return transform(sequence(lit(0), length(word) - skipped), build_prefix)


def _hashed_prefixes(word: Column, skipped: int) -> Column:
    """Return ``_literal_prefixes`` with each side of the terminator hashed to 128 bits, in linear time and space."""

    def compute_running_digests(characters: str) -> list[bytes]:
        hasher = hashlib.blake2b(digest_size=16)
        digests = [hasher.digest()]
        for character in characters:
            hasher.update(character.encode())
            digests.append(hasher.digest())
        return digests

    def build_prefixes(token: str) -> list[bytes]:
        heads = compute_running_digests(token)
        tails = compute_running_digests(token[::-1])[::-1]
        return [tail + TERMINATOR + head for tail, head in zip(tails[skipped:], heads)]

    @arrow_udf("array<binary>")
    def hash_prefixes(words: pa.Array) -> pa.Array:
        return pa.array(
            (build_prefixes(token.as_py()) for token in words),
            pa.list_(pa.binary()),
            size=len(words),
        )

    return hash_prefixes(word)


def _build_permuterm_index(vocabulary: DataFrame, spelled_out: int) -> DataFrame:
    """Build the permuterm index as ``prefix, rank, is_whole, shortens``, keying each rotation by its range prefix.

    Each rotation is indexed both in full and without its last character. Deleting any one of several identical
    consecutive characters gives the same shorter word, so ``shortens`` is set only for the first of them.
    """
    word = col("word")
    differs_from_previous = bind(
        regexp_extract_all(word, lit("(?s)."), 0),
        lambda characters: transform(
            characters, lambda char, idx: ~char.eqNullSafe(get(characters, idx - 1))
        ),
    )

    def build_entries(skipped: int, shortens: Column) -> DataFrame:
        # Either both words of a pair are hashed or neither is, so decide by prefix length rather than word length.
        is_short = length(word) - skipped <= spelled_out
        literal_df, hashed_df = (
            vocabulary.filter(condition & (length(word) >= skipped)).select(
                "rank",
                lit(skipped == 0).alias("is_whole"),
                inline(
                    arrays_zip(
                        prefix_fn(word, skipped).alias("prefix"),
                        shortens.alias("shortens"),
                    )
                ),
            )
            for condition, prefix_fn in [
                (is_short, _literal_prefixes),
                (~is_short, _hashed_prefixes),
            ]
        )
        return literal_df.unionByName(hashed_df)

    return build_entries(0, array().cast("array<boolean>")).unionByName(
        build_entries(1, differs_from_previous)
    )


def _scan_ranges(rotations: DataFrame) -> DataFrame:
    """Return ``rank, n_near, best`` for each word with neighbours, giving their count and their lowest rank."""
    rank, is_whole = col("rank"), col("is_whole")
    rank_window = Window.partitionBy("prefix").orderBy(rank)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_shorter = count_if(is_whole).over(full_window)
    n_longer = count_if("shortens").over(full_window)
    n_substitutions = count_if(~is_whole).over(full_window) - 1
    min_rank = F.min(rank).over(full_window)
    next_rank = lead(rank).over(rank_window)

    n_near = (
        when(is_whole, n_longer)
        .when(col("shortens"), n_substitutions + n_shorter)
        .otherwise(n_substitutions)
    )
    return (
        rotations.select(
            rank,
            n_near.alias("n_near"),
            when(rank == min_rank, next_rank).otherwise(min_rank).alias("best"),
        )
        .filter(col("best").isNotNull())
        .groupBy(rank)
        .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )


def _resolve_roots(links: DataFrame, work_dir: str) -> DataFrame:
    """Return ``rank, root`` for each row of ``links``; the root is the ``word`` ending its ``form_rank`` chain.

    Roots are propagated one level at a time. To avoid skew, the join key is a word's direct parent (its form),
    which few words share, rather than its root, which most of the vocabulary may share. Counts grow
    geometrically along a chain, so few iterations are needed.
    """
    spark = links.sparkSession
    frontier = links.filter(col("form_rank").isNull()).select(
        "rank", col("word").alias("root")
    )
    schema = frontier.schema
    for depth in count():
        observation = Observation()
        frontier.observe(observation, F.count("*").alias("words")).write.parquet(
            f"{work_dir}/depth={depth}"
        )
        if not observation.get["words"]:
            return spark.read.schema(schema).parquet(work_dir).select("rank", "root")
        parents = (
            spark.read.schema(schema)
            .parquet(f"{work_dir}/depth={depth}")
            .withColumnRenamed("rank", "form_rank")
        )
        frontier = links.join(parents, "form_rank").select("rank", "root")


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    spelled_out: int = MAX_UNHASHED_LENGTH,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for the vocabulary of a table with one ``word`` per occurrence.

    The vocabulary consists of words of at least ``min_length`` code points that occur ``n >= min_count`` times.
    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form``
    is the most frequent of its ``n_near`` neighbours, with ties broken by code point order, provided that it is
    at least ``min_ratio`` times as frequent as the word; otherwise ``form`` and its count ``form_n`` are null.
    Following the chain of forms from a word leads to its ``root``, which identifies the group.

    Null words and other columns are ignored. Words of any length are compared; ``spelled_out`` is the maximum
    unhashed prefix length and does not affect the result. An empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, so min_ratio must be above 1"
        )
    spark = occurrences.sparkSession
    with working_folder(spark, "spelling") as work_dir:
        # Ranks increase as frequency decreases, so one integer serves as both a word's ID and its sort key.
        vocabulary = (
            occurrences.filter(length("word") >= min_length)
            .groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter(col("n") >= min_count)
            .orderBy(desc("n"), "word")
            .withColumn("rank", monotonically_increasing_id())
        )
        vocabulary.write.parquet(f"{work_dir}/vocabulary")
        vocabulary = spark.read.schema(vocabulary.schema).parquet(
            f"{work_dir}/vocabulary"
        )

        # The index is about 20x the vocabulary's size. Repartition so its few input files don't limit parallelism.
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        neighbours = _scan_ranges(
            _build_permuterm_index(
                vocabulary.repartition(n_partitions, "rank"), spelled_out
            )
        )
        candidates = vocabulary.select(
            col("rank").alias("best"), struct("rank", "word", "n").alias("candidate")
        )
        form = when(col("candidate.n") >= col("n") * min_ratio, col("candidate"))
        links = vocabulary.join(
            neighbours.join(candidates, "best"), "rank", "left"
        ).select(
            "rank",
            "word",
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            form["rank"].alias("form_rank"),
            form["word"].alias("form"),
            form["n"].alias("form_n"),
        )
        links.write.parquet(f"{work_dir}/links")
        links = spark.read.schema(links.schema).parquet(f"{work_dir}/links")

        roots = _resolve_roots(links, f"{work_dir}/roots")
        output_path = new_scratch_path(spark, "variants")
        groups = links.join(roots, "rank").select(
            "word", "form", "root", "n", "n_near", "form_n"
        )
        groups.write.parquet(output_path)
    return spark.read.schema(groups.schema).parquet(output_path)


def spelling_variants(
    spark: SparkSession, data_dir: str, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return the vocabulary of all documents, with each word mapped to its canonical spelling."""
    return group_spelling_variants(
        extract_words(spark.read.parquet(f"{data_dir}/documents.parquet"), letters)
    )
