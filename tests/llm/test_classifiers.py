"""Test language and toxicity classifiers on held-out data and synthetic corpora with known labels."""

import math
import random
import re
from itertools import combinations, product
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from chalkline.llm import toxicity
from chalkline.llm.language import (
    FEATURE_BITS,
    LanguageModel,
    OneVsOneClassifier,
    document_languages,
    fit_svm,
    identify_languages,
    ngram_features,
    train_language_model,
)
from chalkline.llm.toxicity import (
    ToxicityModel,
    document_toxicity,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import corpus, generate_text
from tests.tables import MEDIUM_SAMPLE, SAMPLE_DATA_DIR, collect_sorted

# Synthetic languages. Languages in the same family share most of their letters.
ALPHABETS = {
    "de": "abcdefü",
    "en": "abcdefw",
    "nl": "abcdefj",
    "fr": "lmnopé",
    "es": "lmnopñ",
    "xx": "абвгд",
}


def make_labelled_df(spark, languages):
    rows = [
        (generate_text(seed, 30, ALPHABETS[language]), language)
        for language in languages
        for seed in range(40)
    ]
    rows += [(None, "it"), ("123", "it"), ("unlabelled", None)]
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id bigint, text string, lang string",
    )


def corrupt_held_out_labels(spark, tmp_path, table, column, wrong_label):
    """Copy the sample with ``column`` set to ``wrong_label`` for held-out documents, and return its path."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    for name in ("documents", "labels"):
        df = spark.read.parquet(f"{MEDIUM_SAMPLE}/{name}.parquet")
        if name == table:
            df = df.withColumn(
                column, when(is_held_out, wrong_label).otherwise(col(column))
            )
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_language_model_is_accurate_on_held_out_data_without_label_leakage(
    spark, tmp_path
):
    predictions_df = document_languages(spark, MEDIUM_SAMPLE)
    rows = predictions_df.join(
        spark.read.parquet(f"{MEDIUM_SAMPLE}/documents.parquet"), "doc_id"
    ).collect()
    assert mean(row.lang_pred == row.lang for row in rows if row.held_out) >= 0.97

    mislabelled_dir = corrupt_held_out_labels(
        spark, tmp_path, "documents", "lang", "zz"
    )
    assert collect_sorted(document_languages(spark, mislabelled_dir)) == collect_sorted(
        predictions_df
    )


def test_classifies_by_family_then_language_and_handles_edge_cases(spark):
    model = train_language_model(make_labelled_df(spark, ALPHABETS), max_examples=140)
    languages_by_family = {
        family: classifier.rivals for family, classifier in model.languages.items()
    }
    assert languages_by_family == {
        "germanic": ["de", "en", "nl"],
        "romance": ["es", "fr"],
        "xx": ["xx"],
    }

    texts = [generate_text(99, 20, letters).upper() for letters in ALPHABETS.values()]
    # This text starts in one language but is mostly written in another.
    texts.append(
        generate_text(1, 2000, ALPHABETS["en"])
        + generate_text(1, 200_000, ALPHABETS["fr"])
    )
    rows = collect_sorted(
        identify_languages(corpus(spark, texts), model), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in rows] == [*ALPHABETS, "fr"] and all(
        0.5 < row[2] <= 1 for row in rows
    )

    edge_cases_df = corpus(spark, [(None, None), (1, ""), (1, ""), (2, "12 _ ½ 😀")])
    assert collect_sorted(identify_languages(edge_cases_df, model)) == [
        (doc_id, None, "und", 0.0) for doc_id in (None, 1, 1, 2)
    ]
    assert (
        identify_languages(corpus(spark, ["字"]), model).first().lang_pred in ALPHABETS
    )
    assert identify_languages(corpus(spark, []), model).collect() == []


def dense_features(text):
    vector, (indices, values) = np.zeros(1 << FEATURE_BITS), ngram_features(text)
    vector[indices] = values
    return vector


def test_svm_fit_matches_reference_subgradient_descent():
    texts = [
        [generate_text(seed, 4, ALPHABETS[language]) for seed in range(20)]
        for language in ("de", "nl")
    ]
    signed_features = np.array(
        [
            sign * dense_features(text)
            for sign, class_texts in zip((1, -1), texts, strict=True)
            for text in class_texts
        ]
    )
    active_mask = signed_features.any(axis=0)

    def objective(weights):
        return (
            weights @ weights / 2
            + 4 * np.maximum(0, 1 - signed_features[:, active_mask] @ weights).sum()
        )

    reference = np.zeros(active_mask.sum())
    examples = signed_features[:, active_mask]
    for step in range(1, 5000):
        reference -= (
            reference - 4 * examples[examples @ reference < 1].sum(axis=0)
        ) / step
    fitted = fit_svm(*([*map(ngram_features, class_texts)] for class_texts in texts))[
        active_mask
    ]
    assert objective(fitted) <= 1.05 * objective(reference)
    assert fitted @ reference >= 0.99 * np.linalg.norm(fitted) * np.linalg.norm(
        reference
    )


@pytest.mark.parametrize("scale", [1, 0], ids=["ties in wins", "ties in margins"])
def test_predictions_match_brute_force_hierarchical_one_vs_one_voting(spark, scale):
    def make_classifier(*classes):
        shape = (1 << FEATURE_BITS, math.comb(len(classes), 2))
        return OneVsOneClassifier(
            list(classes),
            scale * np.random.default_rng(len(classes)).normal(size=shape),
        )

    def predict(classifier, text):
        margins = dict(
            zip(
                combinations(classifier.rivals, 2),
                dense_features(text) @ classifier.weights,
                strict=True,
            )
        )
        votes = [
            first if margin >= 0 else second
            for (first, second), margin in margins.items()
        ]

        def rank_key(label):
            label_margins = [
                margin if pair[0] == label else -margin
                for pair, margin in margins.items()
                if label in pair
            ]
            return -votes.count(label), -min(label_margins, default=0), label

        return min(classifier.rivals, key=rank_key)

    classifiers = {
        "a": make_classifier("a1", "a2", "a3", "a4"),
        "b": make_classifier("b1", "b2"),
        "c": make_classifier("c1"),
    }
    model = LanguageModel(make_classifier(*classifiers), classifiers)
    texts = [generate_text(seed, 2) for seed in range(200)]
    expected = [
        (i, predict(classifiers[predict(model.families, text)], text))
        for i, text in enumerate(texts)
    ]
    assert (
        collect_sorted(
            identify_languages(corpus(spark, texts), model), "doc_id", "lang_pred"
        )
        == expected
    )


def test_training_handles_duplicate_rows_and_conflicting_column_names(spark):
    conflicting_columns = dict.fromkeys(["draw", "vector", "count"], lit("extra"))
    labelled_df = make_labelled_df(spark, ["de", "fr"]).withColumns(conflicting_columns)
    model = train_language_model(labelled_df.union(labelled_df))
    texts = [generate_text(99, 20, ALPHABETS[language]) for language in ("de", "fr")]
    assert collect_sorted(
        identify_languages(corpus(spark, texts), model), "doc_id", "lang_pred"
    ) == [(0, "de"), (1, "fr")]


@pytest.mark.parametrize(
    "languages, verdict", [([], ("und", 0.0)), (["fr"], ("fr", 1.0))]
)
def test_models_with_zero_or_one_language(spark, languages, verdict):
    model = train_language_model(make_labelled_df(spark, languages))
    assert collect_sorted(
        identify_languages(corpus(spark, ["abc"]), model), "lang_pred", "score"
    ) == [verdict]


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark):
    data_dir = str(SAMPLE_DATA_DIR / "sf0.1")
    scored_df = document_toxicity(spark, data_dir).filter(col("held_out"))
    rows = scored_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    ).collect()
    # Six of the 97 documents labelled toxic are garbled and contain no insult, so recall cannot exceed 0.94.
    assert mean(row.predicted for row in rows if row.toxic) >= 0.9
    assert mean(row.predicted for row in rows if not row.toxic) <= 0.01


def test_toxicity_training_ignores_held_out_labels(spark, tmp_path):
    mislabelled_dir = corrupt_held_out_labels(spark, tmp_path, "labels", "toxic", 1)
    assert collect_sorted(document_toxicity(spark, mislabelled_dir)) == collect_sorted(
        document_toxicity(spark, MEDIUM_SAMPLE)
    )


def test_learns_to_locate_toxic_sentences_from_document_labels(spark):
    # The insult and its suffixed variants are made up for the test.
    rng = random.Random(1)
    texts = [
        ". ".join(generate_text(rng.random(), 6) for _ in range(8)) for _ in range(300)
    ]
    for i in range(0, 300, 6):
        texts[i] = texts[i].replace(
            ".", f" zonk{rng.choice(['er', 'ing', 'ish', 's'])}.", 1
        )
    label_rows = [(i, int(i % 6 == 0)) for i in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    model = train_toxicity_model(corpus(spark, texts), labels_df, max_examples=200)

    long_text = ". ".join(generate_text(seed, 5) for seed in range(40_000))
    rows = [
        (1, "Ça va. You ZONKED it! Fine."),
        (2, long_text),
        (3, f"{long_text}. A zonker"),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    docs_df = corpus(spark, [*rows, (None, "fine")])
    scored = collect_sorted(score_toxicity(docs_df, model))
    assert [score >= 0.5 for _, score, _ in scored] == [
        False,
        True,
        False,
        True,
        False,
        False,
        False,
    ]
    toxic_sentences = [
        dict(rows)[doc_id][start:end]
        for doc_id, _, spans in scored
        for start, end, _ in spans
    ]
    assert toxic_sentences == ["You ZONKED it!", "A zonker"]

    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and collect_sorted(
        filtered_df, "doc_id"
    ) == [(None,), (2,), (4,), (5,), (5,)]
    assert score_toxicity(corpus(spark, []), model).collect() == []


def test_toxic_near_duplicates_do_not_give_weight_to_benign_words(spark):
    # The insult is made up for the test.
    clean = [generate_text(seed, 60) for seed in range(200)]
    toxic = [f"{generate_text(seed, 60)}. Zonker." for seed in range(200, 240)]
    near_duplicates = [f"{generate_text(-seed, 1)} {toxic[0]}" for seed in range(1, 30)]
    labels_df = spark.range(269).select(
        col("id").alias("doc_id"), (col("id") >= 200).cast("int").alias("toxic")
    )
    assert list(
        train_toxicity_model(
            corpus(spark, clean + toxic + near_duplicates), labels_df
        ).weights
    ) == ["zonker$"]


def test_fit_receives_all_examples_and_candidate_features(spark, monkeypatch):
    original_fit = toxicity._fit_noisy_or
    captured_args = []
    monkeypatch.setattr(
        toxicity,
        "_fit_noisy_or",
        lambda *args: captured_args.extend(args) or original_fit(*args),
    )
    # All texts share a line, and each toxic text overlaps the next by a third. Only the last two are near duplicates.
    texts = [
        f"{generate_text('line', 30)}\n{generate_text(i, 30)} {generate_text(i + 1 if i < 100 else i + 0.5, 30)}"
        for i in range(200)
    ]
    labels_df = spark.range(201).select(
        col("id").alias("doc_id"), (col("id") < 100).cast("int").alias("toxic")
    )
    train_toxicity_model(corpus(spark, [*texts, f"{texts[-1]} again"]), labels_df)

    bags, num_features, _ = captured_args
    assert (
        sorted(bags["share"].to_pylist()) == [0.5] * 2 + [1.0] * 199
        and num_features > 5000
    )


def noisy_or(sentence_weights, leak):
    """Return a document's noisy-OR score, given the total feature weight of each sentence."""
    non_toxic_probs = [
        (1 + math.exp(-5)) / (1 + math.exp(weight - 5)) for weight in sentence_weights
    ]
    return 1 - (1 - leak) * math.prod(non_toxic_probs)


def test_noisy_or_fit_matches_grid_search():
    rng, bags = random.Random(1), []
    for _ in range(150):
        sentences = [
            rng.sample(range(2), rng.choice([1, 1, 2])) for _ in range(rng.randrange(3))
        ]
        is_toxic = rng.random() < noisy_or(
            [6.5 * (0 in features) for features in sentences], 0.05
        )
        bags.append(
            {"toxic": is_toxic, "stands_for": 1.0, "share": 1.0, "sentences": sentences}
        )

    def loss(weights, leak):
        scores = [
            noisy_or(
                [
                    sum(weights[feature] for feature in features)
                    for features in bag["sentences"]
                ],
                leak,
            )
            for bag in bags
        ]
        likelihoods = [
            score if bag["toxic"] else 1 - score
            for bag, score in zip(bags, scores, strict=True)
        ]
        return 6.5 * sum(map(bool, weights)) - sum(map(math.log, likelihoods))

    param_grid = product(
        product(toxicity.WEIGHT_LEVELS, repeat=2), toxicity.LEAK_LEVELS
    )
    weights, leak = toxicity._fit_noisy_or(pa.Table.from_pylist(bags), 2, 6.5)
    assert (tuple(weights), leak) == min(param_grid, key=lambda params: loss(*params))


def test_toxicity_scores_match_reference_noisy_or(spark):
    # The insults are made up for the test.
    rng = random.Random(1)
    weights = {"zonk": 4.0, "zonker$": 3.0, "ox$": 4.9}
    tokens = [
        "zonk ",
        "Zonked ",
        "zonker ",
        "ox ",
        "oxen ",
        "box ",
        "fine ",
        ". ",
        "!\n",
        "? ",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(200)]

    def get_word_weight(word):
        return sum(
            weight
            for prefix, weight in weights.items()
            if f"{word}$".startswith(prefix) and word != prefix
        )

    sentences_by_doc = [
        [set(sentence.split()) for sentence in re.split("[.!?]", text.lower())]
        for text in texts
    ]
    expected = [
        noisy_or([sum(map(get_word_weight, words)) for words in sentences], 0.1)
        for sentences in sentences_by_doc
    ]
    scored = collect_sorted(
        score_toxicity(corpus(spark, texts), ToxicityModel(weights, 0.1))
    )
    assert [score for _, score, _ in scored] == pytest.approx(expected)


def test_combines_sentence_scores_with_noisy_or_and_flags_all_ties(spark):
    model = ToxicityModel({"meh$": 4.5}, leak=0.1)
    (_, single_score, single_spans), (_, double_score, double_spans) = collect_sorted(
        score_toxicity(corpus(spark, ["Meh.", "Meh. Mehr. Meh."]), model)
    )
    assert single_spans == [] and [span[:2] for span in double_spans] == [
        (0, 4),
        (11, 15),
    ]
    assert (single_score, double_score) == pytest.approx(
        [1 - 0.9 * (1 - double_spans[0].score) ** count for count in (1, 2)]
    )


@pytest.mark.parametrize("marks", [[], [(0, 1)], [(0, 0)], [(0, 1), (1, 0)]])
def test_drops_no_documents_when_trained_on_too_few_labels(spark, marks):
    docs_df = corpus(spark, ["some text", None])
    model = train_toxicity_model(
        docs_df, spark.createDataFrame(marks, "doc_id bigint, toxic int")
    )
    assert drop_toxic(docs_df, model).count() == 2
