"""Score documents for toxicity and locate the offending sentences, training on document-level labels only.

This is multiple-instance learning. A document is a bag of sentences and is toxic if any one of them is:
its score is the noisy-OR of the sentence scores, 1 - (1 - leak) * product(1 - score), where the leak accounts
for toxicity that no feature explains. A sentence's score is logistic in the weights of its features ("cues"), which
are its distinct words and their stems, and is 0 without any. Length alone therefore cannot make a clean text toxic.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from chalkline.llm.jaccard import shingle_set
from chalkline.scratch import working_folder

SENTENCE = re.compile(r"[^\s.!?][^.!?\n]*[.!?]*")
WORD = re.compile(r"\w+")

# A word's features are its prefixes of these lengths plus the full word, so inflected forms share evidence.
STEM_LENGTHS = range(3, 10)
WORD_END = "$"

# The intercept of a sentence's log-odds. Feature weights must roughly cancel it for the score to reach 0.5.
SENTENCE_BIAS = -5.0

# Search grids for training. A single feature with one of these weights gives a sentence a score of 0 to 0.95.
WEIGHT_LEVELS = (0.0, 3.0, 4.0, 4.5, 4.9, 5.5, 6.5, 8.0)
LEAK_LEVELS = np.geomspace(1e-4, 0.3, 20)

# A feature that always co-occurs with others must explain this fraction of the label entropy on its own.
MIN_SHARE_ALONE = 0.015

# Two examples are near-duplicates if their sets of three-word shingles have at least this Jaccard similarity.
NEAR_DUPLICATE_THRESHOLD = 0.5


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    leak: float


def extract_word_features(word: str) -> set[str]:
    return {word[:length] for length in STEM_LENGTHS if length < len(word)} | {
        word + WORD_END
    }


def _make_sentence_featurizer(
    vocab: Collection[str],
) -> Callable[[str | None], list[tuple[int, int, list[str]]]]:
    """Build a function that returns ``(start, end, features)`` for each sentence with a feature in ``vocab``."""
    prefixes = {feature.removesuffix(WORD_END)[: STEM_LENGTHS[0]] for feature in vocab}
    # Few words share a prefix with a feature, and the regex skips the rest much faster than a Python loop would.
    initials = "".join({prefix[0] for prefix in prefixes})
    candidate_re = re.compile(
        rf"\b(?=[{initials}])(?:{'|'.join(sorted(prefixes))})\w*"
        if vocab
        else r"\A(?!)"
    )

    @lru_cache(maxsize=100_000)
    def lookup_features(word: str) -> list[str]:
        return [feature for feature in extract_word_features(word) if feature in vocab]

    def find_features(text: str) -> list[str]:
        return [
            feature
            for word in set(candidate_re.findall(text.casefold()))
            for feature in lookup_features(word)
        ]

    def featurize(text: str | None) -> list[tuple[int, int, list[str]]]:
        if not text or not find_features(text):
            return []
        return [
            (*match.span(), features)
            for match in SENTENCE.finditer(text)
            if (features := find_features(match[0]))
        ]

    return featurize


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return -log(1 - score) for sentences whose feature weights sum to ``evidence``. Additive under noisy-OR."""
    return np.logaddexp(0, SENTENCE_BIAS + evidence) - np.logaddexp(0, SENTENCE_BIAS)


def _fit_noisy_or(
    bags: pa.Table, cues: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and leak to maximize the likelihood of the ``bags`` labels by greedy coordinate descent.

    Each step tries all ``WEIGHT_LEVELS`` for every feature and applies the single best update. A new feature must
    improve the log-likelihood by ``penalty``, which excludes those that appear in toxic documents by chance.
    """
    sentences = pc.list_flatten(bags["sentences"])
    sentence_bag = pc.list_parent_indices(bags["sentences"]).to_numpy()
    is_toxic, bag_weights = bags["toxic"].to_numpy(), bags["stands_for"].to_numpy()
    bag_weights = (
        bag_weights
        * bags["share"].to_numpy()
        / np.average(bag_weights, weights=bags["share"].to_numpy())
    )

    # Sparse indices: an entry is a (feature, sentence) with its count, and a pair is a (feature, document).
    occurrences = (
        pc.list_flatten(sentences).to_numpy() * len(sentences)
        + pc.list_parent_indices(sentences).to_numpy()
    )
    entries, counts = np.unique(occurrences, return_counts=True)
    entry_feature, entry_sentence = np.divmod(entries, len(sentences))
    pairs, entry_pair = np.unique(
        entry_feature * len(bags) + sentence_bag[entry_sentence], return_inverse=True
    )
    pair_feature, pair_bag = np.divmod(pairs, len(bags))

    def loss(hazard: np.ndarray, bag: np.ndarray | slice = slice(None)) -> np.ndarray:
        return bag_weights[bag] * np.where(
            is_toxic[bag], -np.log(-np.expm1(-hazard)), hazard
        )

    def find_best_update(
        weights: np.ndarray, counts: np.ndarray, min_gain: float
    ) -> tuple[int | None, float, float]:
        """Return the feature to update (``None`` if none helps), its new weight, and the best pre-update leak."""
        evidence = np.bincount(
            entry_sentence, weights[entry_feature] * counts, len(sentences)
        )
        hazard = np.bincount(sentence_bag, _hazard(evidence), len(bags))
        leak = min(LEAK_LEVELS, key=lambda level: loss(hazard - np.log1p(-level)).sum())
        hazard = hazard - np.log1p(-leak)

        # A new feature's gain is bounded by the loss of its toxic documents. Most cannot beat min_gain and are pruned.
        is_present = np.bincount(entry_pair, counts) > 0
        gain_bound = np.bincount(
            pair_feature, (loss(hazard) * is_toxic)[pair_bag] * is_present, cues
        )
        active = np.flatnonzero(
            ((gain_bound > min_gain) | (weights > 0))[entry_feature] & (counts > 0)
        )
        active_pairs, active_pair_idx = np.unique(
            entry_pair[active], return_inverse=True
        )
        bag = pair_bag[active_pairs]
        entry_evidence = evidence[entry_sentence[active]]
        entry_hazard = _hazard(entry_evidence)
        pair_loss = loss(hazard[bag], bag)

        gains = np.zeros((len(WEIGHT_LEVELS), cues))
        for i, level in enumerate(WEIGHT_LEVELS):
            delta = (
                _hazard(
                    entry_evidence
                    + (level - weights[entry_feature[active]]) * counts[active]
                )
                - entry_hazard
            )
            pair_gain = pair_loss - loss(
                hazard[bag] + np.bincount(active_pair_idx, delta), bag
            )
            gains[i] = np.bincount(
                pair_feature[active_pairs], pair_gain, cues
            ) - min_gain * (weights == 0)
        if gains.max(initial=0) < 0.1:
            return None, 0.0, leak
        i, feature = np.unravel_index(gains.argmax(), gains.shape)
        return feature, WEIGHT_LEVELS[i], leak

    # Toxic terms tend to co-occur, so a few of them explain nearly all toxic documents and the rest would never
    # be learned. To avoid this, first fit each feature on its own, on the sentences not covered by a better one.
    weights = np.zeros(cues)
    is_covered = np.zeros(len(sentences), bool)
    entropy = loss(
        np.full(len(bags), -np.log1p(-np.average(is_toxic, weights=bag_weights)))
    ).sum()
    while True:
        uncovered = counts * ~is_covered[entry_sentence]
        feature, weight, _ = find_best_update(
            np.zeros(cues), uncovered, max(penalty, MIN_SHARE_ALONE * entropy)
        )
        if feature is None:
            break
        weights[feature], is_covered[entry_sentence[entry_feature == feature]] = (
            weight,
            True,
        )

    # Then fit them jointly, which also picks up rare features in the documents that remain unexplained.
    while True:
        feature, weight, leak = find_best_update(weights, counts, penalty)
        if feature is None:
            return weights, float(leak)
        weights[feature] = weight


def _compute_duplicate_weights(sample: DataFrame) -> dict[int, float]:
    """Map each ``example`` in a cluster of n near-duplicates with the same label to the weight 1 / n.

    For each of its four lowest shingle hashes, an example is paired with the first example sharing it. Candidate
    pairs are then verified on the full shingle sets, so a shared line or passage alone does not make a duplicate.
    """

    @arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(text.as_py(), 3).view(np.int64) for text in texts],
            pa.list_(pa.int64()),
        )

    shingled = sample.select(
        "example", "toxic", hash_shingles(col("text").cast("binary")).alias("shingles")
    )
    first_seen, matches = {}, set()
    for example, toxic, min_hashes in sorted(
        shingled.select("example", "toxic", F.slice("shingles", 1, 4)).collect()
    ):
        matches |= {
            (example, first_seen.setdefault((toxic, min_hash), example))
            for min_hash in min_hashes
        }
    pairs = sample.sparkSession.createDataFrame(
        [(a, b) for a, b in matches if a != b], "example long, original long"
    )

    originals = shingled.select(
        col("example").alias("original"), col("shingles").alias("others")
    )
    # Each example has at most four candidate pairs. Joining on both ids avoids skew when an original is a hot key.
    left = shingled.join(broadcast(pairs), "example")
    right = originals.join(broadcast(pairs), "original")
    candidates = left.join(right.hint("merge"), ["example", "original"])
    overlap = size(array_intersect("shingles", "others"))
    duplicates = candidates.filter(
        overlap * (1 + NEAR_DUPLICATE_THRESHOLD)
        >= (size("shingles") + size("others")) * NEAR_DUPLICATE_THRESHOLD
    )

    cluster_ids = {}
    for example, original in sorted(duplicates.select("example", "original").collect()):
        cluster_ids.setdefault(example, cluster_ids.setdefault(original, original))
    cluster_sizes = Counter(cluster_ids.values())
    return {
        example: 1 / cluster_sizes[cluster_id]
        for example, cluster_id in cluster_ids.items()
    }


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, penalty: float = 6.5
) -> ToxicityModel:
    """Train on a sample of at most ``max_examples`` documents covered by ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Up to half of the sample is toxic, and each example is weighted by its inverse sampling rate. Near-duplicates
    are kept but share the weight of one text; otherwise every word of a repeated toxic text would look predictive.
    Spark counts features over the full texts. Occurrences of those associated with the toxic class are collected
    to the driver, where the weights are fitted.

    Null ids and labels are ignored, a document with conflicting labels counts as toxic, and duplicate rows count
    once. If either class is missing, the model scores every text 0.
    """
    spark = docs.sparkSession
    toxic = col("toxic")
    labels = (
        labels.select("doc_id", toxic)
        .dropna()
        .groupBy("doc_id")
        .agg((F.max(toxic) == 1).alias("toxic"))
    )
    class_counts = dict(labels.groupBy(toxic).count().collect())
    class_size = when(toxic, class_counts.get(True, 0)).otherwise(
        class_counts.get(False, 0)
    )
    uniform_hash = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    sampled_labels = (
        labels.withColumn(
            "stands_for", greatest(class_size / (max_examples / 2), lit(1.0))
        )
        .filter(uniform_hash * col("stands_for") < 1)
        .orderBy(uniform_hash * col("stands_for"))
        .limit(max_examples)
    )

    with working_folder(spark, "toxicity") as work_dir:
        # The sample is small but expensive to process, so repartition it rather than let its size limit parallelism.
        sample = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .distinct()
        )
        sample = sample.withColumn("example", xxhash64("doc_id", "text"))
        sample.repartition(
            spark.sparkContext.defaultParallelism, "example"
        ).write.parquet(f"{work_dir}/sample")
        sample = spark.read.schema(sample.schema).parquet(f"{work_dir}/sample")
        dup_weights = spark.createDataFrame(
            list(_compute_duplicate_weights(sample).items()),
            "example bigint, share double",
        )
        sample = sample.join(broadcast(dup_weights), "example", "left").fillna(
            {"share": 1.0}
        )

        # Sum as decimals so that the result does not depend on row order.
        share = col("share").cast("decimal(8,7)")
        toxic_count, clean_count = (
            coalesce(F.sum(when(cond, share)), lit(0)) for cond in (toxic, ~toxic)
        )
        count_aggs = [
            toxic_count.cast("double").alias("hits"),
            clean_count.cast("double").alias("misses"),
        ]
        total_toxic, total_clean = sample.agg(*count_aggs).first()
        if not total_toxic or not total_clean:
            return ToxicityModel({}, 0.0)

        @arrow_udf("array<string>")
        def extract_distinct_words(texts: pa.Array) -> pa.Array:
            words = [
                list(set(WORD.findall((text.as_py() or "").casefold())))
                for text in texts
            ]
            return pa.array(words, pa.list_(pa.string()))

        def featurize_word(word: Column) -> Column:
            stems = [
                when(F.length(word) > length, F.left(word, lit(length)))
                for length in STEM_LENGTHS
            ]
            return array(*stems, concat(word, lit(WORD_END)))

        # Keep features that occur in several toxic texts, at three or more times their rate in clean ones.
        # Sort longest first so that ties between indistinguishable features go to the most specific one.
        toxic_count, clean_count = col("hits"), col("misses")
        features = array_distinct(
            flatten(transform(extract_distinct_words("text"), featurize_word))
        )
        candidates = (
            sample.select(toxic, "share", explode(features).alias("cue"))
            .dropna()
            .groupBy("cue")
            .agg(*count_aggs)
            .filter(
                (toxic_count >= 1.5)
                & (toxic_count * total_clean >= 3 * clean_count * total_toxic)
            )
            .collect()
        )
        candidates.sort(key=lambda row: (-len(row.cue), row.cue))
        vocab = {row.cue: index for index, row in enumerate(candidates)}

        @arrow_udf("array<array<bigint>>")
        def encode_sentences(texts: pa.Array) -> pa.Array:
            featurize = _make_sentence_featurizer(vocab)
            bags = [
                [
                    sorted(map(vocab.get, matched))
                    for _, _, matched in featurize(text.as_py())
                ]
                for text in texts
            ]
            return pa.array(bags, pa.list_(pa.list_(pa.int64())))

        sentences = encode_sentences("text").alias("sentences")
        bags = sample.select(
            "example", toxic, "stands_for", "share", sentences
        ).toArrow()

    weights, leak = _fit_noisy_or(
        bags.sort_by("example").combine_chunks(), len(vocab), penalty
    )
    return ToxicityModel(
        {feature: float(weight) for feature, weight in zip(vocab, weights) if weight},
        leak,
    )


def toxicity_verdict(text: Column, model: ToxicityModel) -> Column:
    """Return a struct of the whole text's ``score`` and its ``offending`` sentences as ``start, end, score``.

    A sentence is flagged if it scores 0.5 or more. If a text reaches 0.5 only through several sentences combined,
    its highest-scoring sentence is flagged, including ties. Offsets are zero-based code points and ends are exclusive.
    A null or empty text scores the model's leak.
    """
    weights, leak = model
    span_type = pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]
    )
    verdict_type = pa.struct(
        [("score", pa.float64()), ("offending", pa.list_(span_type))]
    )

    def score_document(
        sentences: list[tuple[int, int, list[str]]],
    ) -> tuple[float, list[tuple]]:
        if not sentences:
            return leak, []
        hazards = _hazard(
            np.array(
                [math.fsum(map(weights.get, features)) for _, _, features in sentences]
            )
        )
        score = 1 - (1 - leak) * math.exp(-hazards.sum())
        probs = -np.expm1(-hazards)
        cutoff = min(0.5, probs.max()) if score >= 0.5 else 0.5
        return score, [
            (start, end, prob)
            for (start, end, _), prob in zip(sentences, probs.tolist())
            if prob >= cutoff
        ]

    @arrow_udf("score double, offending array<struct<start:int,end:int,score:double>>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        featurize = _make_sentence_featurizer(weights)
        for texts in batches:
            yield pa.array(
                [score_document(featurize(text.as_py())) for text in texts],
                verdict_type,
            )

    return score_batches(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, offending`` for every row of ``docs``; see ``toxicity_verdict``.

    Rows are scored independently, without a shuffle, so duplicate rows, null ids and empty tables pass
    through. Other columns are ignored.
    """
    return docs.select(
        "doc_id", toxicity_verdict(col("text"), model).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all their columns unchanged."""
    return docs.filter(toxicity_verdict(col("text"), model)["score"] < threshold)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document. The labels of 20% are ``held_out`` from training to evaluate accuracy."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity_model(docs, labels.filter(~is_held_out))
    spans = transform(
        "offending", lambda sentence: concat_ws(":", sentence["start"], sentence["end"])
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(spans, ",").alias("offending_sentences"),
    )
