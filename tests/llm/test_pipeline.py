"""Integration tests for the corpus pipeline. The insult and the email address are made up."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import BYTE_TOKENIZER, corpus, generate_text
from tests.tables import collect_sorted, write_tables


def decode_documents(chunks_df):
    """Decode each document from all of its token chunks, so duplicate chunks show up in the text."""
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER)
    token_ids_by_doc = {}
    for doc_id, _, chunk in collect_sorted(chunks_df, "doc_id", "start", "ids"):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(chunk, "<u4").tolist()
        )
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {seed: generate_text(seed, 80) for seed in range(100)}
    toxic = {
        seed: f"{generate_text(seed, 80)}. You zonker." for seed in range(100, 140)
    }
    dirty = {
        200: f"{generate_text(200, 80)}. Zonker!",
        201: clean[1].replace(" ", "\n"),
        202: f"{clean[2]} and more",
        203: "Write to j@example.org today",
        204: None,
        205: "",
    }
    texts = clean | toxic | dirty
    data_dir = write_tables(
        tmp_path, documents=[{"doc_id": i, "text": text} for i, text in texts.items()]
    )
    label_rows = [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic]
    spark.createDataFrame(label_rows, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )

    assert decode_documents(corpus_pipeline.run(spark, data_dir)) == clean | {
        203: "Write to <EMAIL> today",
        204: "",
    }


def test_each_stage_handles_duplicate_rows_long_text_and_conflicting_column_names(
    spark, tmp_path
):
    training_rows = [
        {"doc_id": i, "text": generate_text(i, 40) + ". You zonker." * (i < 30)}
        for i in range(100)
    ]
    data_dir = write_tables(tmp_path, documents=training_rows)
    spark.range(100).selectExpr("id AS doc_id", "int(id < 30) AS toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    long_text = generate_text(1000, 60_000)
    rows = [
        (None, None),
        (1, "twice"),
        (1, "twice"),
        (2, f"{long_text} j@example.org"),
        (3, f"{long_text}. Zonker!"),
    ]
    docs_df = corpus(spark, rows)

    expected = {
        "toxicity": rows[:4],
        "exact_dedup": [rows[0], *rows[2:]],
        "near_dedup": [rows[0], *rows[2:4]],
        "pii": [*rows[:3], (2, f"{long_text} <EMAIL>"), rows[4]],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, data_dir)
        assert (
            result_df.dtypes == docs_df.dtypes
            and collect_sorted(result_df, "doc_id", "text") == expected[name]
        )
    chunks_df = corpus_pipeline.pack(spark, docs_df, data_dir)
    assert chunks_df.filter("doc_id = 1").count() == 2 and decode_documents(
        chunks_df.filter("doc_id > 1")
    ) == dict(rows[3:])


def test_stages_preserve_schema_of_empty_corpus(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.collect() == [] and (
            name == "packing" or result_df.dtypes == docs_df.dtypes
        )
