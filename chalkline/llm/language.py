"""Identify the language of documents hierarchically: first the family, then the language within that family.

Both levels use one-vs-one linear support vector machines (SVMs) over hashed character n-grams. An SVM
trained on only two related languages learns the features that distinguish that pair.
Training uses a bounded sample; prediction is a single pass over all texts with no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, create_map, lit, pmod, xxhash64

UNDETERMINED = "und"
LONGEST_NGRAM = 3
FEATURE_BITS = 15

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "ur"),
    "austronesian": ("id", "ms", "tl"),
}


class OneVsOneClassifier(NamedTuple):
    """Class labels (``rivals``) and a weight matrix with one column per class pair, in ``combinations`` order."""

    rivals: list[str]
    weights: np.ndarray


class LanguageModel(NamedTuple):
    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]


def ngram_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of a text's sparse feature vector, which is empty if the text has no letters.

    Each run of non-letters is collapsed to one space. Counts are square-root scaled, so that heavily
    repeated lines do not dominate, and then L2-normalised.
    """
    codepoints = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(codepoints.view("U1"))
    if not is_letter.any():
        return np.empty(0, np.int32), np.empty(0, np.float32)
    codepoints = np.where(is_letter, codepoints, ord(" "))[
        is_letter | np.append(True, is_letter[:-1])
    ]

    hashes = np.zeros(len(codepoints) + 1, np.uint32)
    ngrams = []
    for offset in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] + codepoints[offset:]) * np.uint32(0x9E3779B1)
        ngrams.append(hashes >> (32 - FEATURE_BITS))
    counts = np.bincount(np.concatenate(ngrams))
    indices = np.flatnonzero(counts > 0)
    counts = counts[indices]
    return indices.astype(np.int32), np.sqrt(counts / counts.sum(), dtype=np.float32)


def fit_svm(
    first: Sequence[tuple],
    second: Sequence[tuple],
    cost: float = 4.0,
    max_epochs: int = 30,
) -> np.ndarray:
    """Fit a linear SVM and return its weights, with ``first`` as the positive examples and ``second`` as the negative.

    Minimises the hinge loss by dual coordinate descent (Hsieh et al., "A dual coordinate descent method
    for large-scale linear SVM"). Feature vectors have unit length, so steps need no scaling.
    """
    examples = [(1.0, *vector) for vector in first] + [
        (-1.0, *vector) for vector in second
    ]
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            label, indices, values = examples[i]
            margin_violation = 1 - label * float(weights.take(indices) @ values)
            if step := min(max(duals[i] + margin_violation, 0.0), cost) - duals[i]:
                duals[i] += step
                weights[indices] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < 0.05:
            break
    return weights


def _fit_one_vs_one(
    vectors_by_class: Mapping[str, Sequence[tuple]],
) -> OneVsOneClassifier:
    classes = sorted(vectors_by_class)
    weights = [
        fit_svm(vectors_by_class[first], vectors_by_class[second])
        for first, second in combinations(classes, 2)
    ]
    return OneVsOneClassifier(
        classes, np.array(weights, np.float32).reshape(-1, 1 << FEATURE_BITS).T.copy()
    )


def _predict_one_vs_one(
    classes: Sequence[str], weights: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> tuple[str, float]:
    """Return the class with the most pairwise votes and a confidence based on its minimum margin.

    Ties are broken by the largest minimum margin, then by class name.
    """
    votes = [0] * len(classes)
    min_margins = [np.inf] * len(classes)
    margins = (values @ weights.take(indices, axis=0)).tolist()
    for (first, second), margin in zip(combinations(range(len(classes)), 2), margins):
        votes[first if margin >= 0 else second] += 1
        min_margins[first], min_margins[second] = min(min_margins[first], margin), min(
            min_margins[second], -margin
        )
    best_index = max(range(len(classes)), key=lambda i: (votes[i], min_margins[i]))
    return classes[best_index], float(1 + np.tanh(1.5 * min_margins[best_index])) / 2


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 4000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_examples`` rows, sampled evenly across languages.

    Rows are sampled by a hash of ``doc_id``. Rows with a null language or no letters are skipped; if none
    remain, the model has no classes. Duplicate rows count as separate examples, and other columns are ignored.
    Only feature vectors are collected to the driver, each with at most 2^15 entries regardless of text length.
    """
    labelled_docs = labelled_docs.select("doc_id", "text", "lang").filter(
        col("lang").isNotNull()
    )
    language_counts = dict(labelled_docs.groupBy("lang").count().collect())
    # Sample keys are uniform from 0 to n for a language with n rows, so the lowest keys form a balanced sample.
    count_map = create_map(
        *[lit(item) for pair in language_counts.items() for item in pair]
    ).cast("map<string,bigint>")
    sample_key = (
        pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52) * count_map[col("lang")]
    )

    @arrow_udf("places array<int>, values array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        vector_type = pa.struct(
            [("places", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]
        )
        return pa.array([ngram_features(text.as_py()) for text in texts], vector_type)

    sample = (
        labelled_docs.withColumn("draw", sample_key)
        .filter(col("draw") < max_examples / max(1, len(language_counts)))
        .select("draw", "lang", extract_features("text").alias("vector"))
        .orderBy("draw", "lang")
        .limit(max_examples)
        .toArrow()
    )
    vectors = {}
    for language, vector in zip(sample["lang"].to_pylist(), sample["vector"]):
        if len(vector["places"]):
            vectors.setdefault(language, []).append(
                tuple(field.values.to_numpy() for field in vector.values())
            )

    language_to_family = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    vectors_by_family = {}
    for language in sorted(vectors):
        vectors_by_family.setdefault(language_to_family.get(language, language), {})[
            language
        ] = vectors[language]
    return LanguageModel(
        families=_fit_one_vs_one(
            {
                family: sum(members.values(), [])
                for family, members in vectors_by_family.items()
            }
        ),
        languages={
            family: _fit_one_vs_one(members)
            for family, members in vectors_by_family.items()
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify the full ``text`` of every row in ``docs`` and return ``doc_id, family, lang_pred, score``.

    ``score`` ranges from 0 to 1 and is the product of the family and language confidences. If the text is null or
    has no letters, or the model has no classes, the prediction is ``und`` with a null family and a score of 0.
    Duplicate rows, null ids and empty input pass through, and other columns are ignored. Tied votes are broken
    by the largest minimum margin, then by class name.
    """
    # The broadcast size depends only on the number of languages: 128 KB per class pair.
    classifiers = {None: model.families, **model.languages}
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        {name: tuple(clf) for name, clf in classifiers.items()}
    )

    def predict(text: str | None) -> tuple[str | None, str, float]:
        indices, values = ngram_features(text)
        if not len(indices) or len(broadcast_model.value) == 1:
            return None, UNDETERMINED, 0.0
        family, family_confidence = _predict_one_vs_one(
            *broadcast_model.value[None], indices, values
        )
        language, language_confidence = _predict_one_vs_one(
            *broadcast_model.value[family], indices, values
        )
        return family, language, family_confidence * language_confidence

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prediction_type = pa.struct(
            [
                ("family", pa.string()),
                ("lang_pred", pa.string()),
                ("score", pa.float64()),
            ]
        )
        for batch in batches:
            predictions = pa.array(
                [predict(text.as_py()) for text in batch["text"]], prediction_type
            )
            yield pa.RecordBatch.from_struct_array(predictions).add_column(
                0, "doc_id", batch["doc_id"]
            )

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        predict_batches, "doc_id bigint, family string, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A 20% holdout set, flagged ``held_out``, is reserved for evaluation."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_language_model(docs.filter(~is_held_out))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )
