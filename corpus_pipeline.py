"""Pipeline that turns raw documents into packed token sequences for training.

    spark-submit --conf spark.checkpoint.dir=<shared directory> corpus_pipeline.py <data_dir> <output>

``data_dir`` contains ``documents.parquet`` and ``labels.parquet``; the ``TOKENIZER_DIR`` environment variable
points to the directory containing ``byte_bpe_50k.json``. Each stage consumes the previous stage's output, and all
but the last preserve the input columns. Every stage accepts an empty DataFrame.

No stage truncates text, regardless of length, and extra input columns may have any name. Duplicate rows are
processed independently, except in the two deduplication stages, which keep only one of them.
"""

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from chalkline.llm.exact_dedup import drop_exact_duplicates
from chalkline.llm.jaccard import drop_near_duplicates
from chalkline.llm.packing import assemble_sequences, pack_documents
from chalkline.llm.privacy import redact_personal_data
from chalkline.llm.toxicity import drop_toxic, train_toxicity_model
from chalkline.scratch import new_scratch_path, working_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled data and drop the documents it flags. Null and empty texts are kept.

    Labels for 20% of the documents are held out from training so that the filter can be evaluated on them.
    """
    labelled_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_holdout = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    return drop_toxic(
        docs, train_toxicity_model(labelled_docs, labels.filter(~is_holdout))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest ID. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest ID in each cluster of near-duplicates. Rows with no words or a null ID are always kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document and assign each chunk, with its token IDs, a position in a 2,048-token sequence."""
    return pack_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the documents in ``input_dir`` and return the packed chunks.

    Each stage's output is written to shared storage and read back, so losing an executor recomputes at most part
    of one stage. Only the final output is retained.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    with working_folder(spark, "corpus") as work_dir:
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            path = (
                new_scratch_path(spark, name)
                if stage_number == len(STAGES)
                else f"{work_dir}/{name}"
            )
            result = stage(spark, docs, input_dir)
            result.write.parquet(path)
            docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    session = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    assemble_sequences(run(session, data_dir)).write.parquet(output)
