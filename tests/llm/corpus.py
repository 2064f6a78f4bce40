"""Helpers that build small corpora for the corpus operator tests."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.tables import MEDIUM_SAMPLE

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Column names that the operators use internally. Every test corpus includes them to catch name collisions.
CLASHING_COLUMNS = (
    "a b best block component_id content digest draw end fingerprint group ids kept key lane offset rank row score"
    " shard size slot spans start toxic verdict"
).split() + ["odd.name"]


def corpus(spark, rows, partitions=3):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs, or from plain texts with IDs assigned from 0."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **dict.fromkeys(CLASHING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def generate_text(seed, num_words, alphabet="abcdefghij"):
    """Generate a text of random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(num_words)
    )


def load_sample_texts(data_dir=MEDIUM_SAMPLE):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
