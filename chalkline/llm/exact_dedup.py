"""Deduplicate documents by exact text match, ignoring whitespace. Uses only DataFrame operations.

To avoid skew, duplicates are aggregated in three stages: within each input partition, then by digest and salt,
and finally across salts. Even a billion copies of a text are never sent to a single task.
The digest is only a partitioning key. Every stage compares the full content, so hash collisions cannot merge texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    getbit,
    isnull,
    length,
    lit,
    pmod,
    replace,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from chalkline.scratch import working_folder

WHITESPACE = " \t\n\v\f\r"

# Number of salt buckets (``lane`` values) for joining rows to their duplicate group: one per bit of a long bitmask.
LANES = 64


def _sha256(content: Column) -> Column:
    return sha2(content, 256)


def _with_dedup_keys(
    docs_df: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Wrap each record in a ``row`` struct and add its comparison, partitioning and ranking keys."""
    content = text = coalesce("text", lit(""))
    for character in WHITESPACE:
        content = replace(content, lit(character))
    return docs_df.select(
        struct("*").alias("row"),
        "doc_id",
        content.alias("content"),
        struct(
            (-length(text)).alias("shortness"),
            isnull("doc_id").alias("unnamed"),
            "doc_id",
        ).alias("rank"),
        pmod(F.hash("doc_id"), lit(LANES)).alias("lane"),
    ).withColumn("digest", digest(col("content")))


def _with_duplicate_groups(
    docs_df: DataFrame, salts: int, digest: Callable[[Column], Column]
) -> DataFrame:
    """Join each row of ``_with_dedup_keys`` to the ``best`` rank and ``group_size`` of its duplicate group."""
    keyed_df = _with_dedup_keys(docs_df, digest)

    # All rows in an input partition share a salt, so the map-side partial aggregation emits one row
    # per text and partition. The shuffle then merges the partitions that share a salt.
    salted_agg_df = (
        keyed_df.withColumn("salt", spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(
            F.min("rank").alias("best"),
            count("*").alias("group_size"),
            bit_or(
                call_function("shiftleft", lit(1).cast("bigint"), col("lane"))
            ).alias("lanes"),
        )
    )
    final_agg_df = (
        salted_agg_df.repartition("digest")
        .groupBy("digest", "content")
        .agg(
            F.min("best").alias("best"),
            F.sum("group_size").alias("group_size"),
            bit_or("lanes").alias("lanes"),
        )
    )

    # A digest with no collision identifies its content, so keep the content only for colliding digests.
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    with working_folder(docs_df.sparkSession, "copies"):
        groups_df = final_agg_df.select(
            col("digest").alias("group_digest"),
            when(has_collision, col("content")).alias("group_content"),
            "best",
            "group_size",
            "lanes",
        ).checkpoint()

    # Salted join: replicate each group for every salt bucket it has rows in, to spread a hot key across tasks.
    used_buckets = F.filter(
        sequence(lit(0), lit(LANES - 1)), lambda bucket: getbit("lanes", bucket) == 1
    )
    join_condition = (col("digest") == col("group_digest")) & (
        col("lane") == col("group_lane")
    )
    if groups_df.filter(col("group_content").isNotNull()).count():
        join_condition &= col("group_content").isNull() | (
            col("content") == col("group_content")
        )
    return keyed_df.join(
        groups_df.withColumn("group_lane", explode(used_buckets)), join_condition
    )


def find_exact_duplicates(
    docs_df: DataFrame, salts: int = 256, digest: Callable[[Column], Column] = _sha256
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest`` for every row of ``docs_df``.

    Full texts are compared ignoring spaces, tabs and line breaks; null is treated as empty. Each group keeps
    its longest text in code points, with ties broken by the smallest id, nulls last.
    Rows with the same id and text are each counted and returned with the same result. Other columns
    are ignored, and empty input returns no rows.
    """
    return _with_duplicate_groups(
        docs_df.select("doc_id", "text"), salts, digest
    ).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("rank") == col("best")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs_df: DataFrame, salts: int = 256) -> DataFrame:
    """Keep the top-ranked row of each ``find_exact_duplicates`` group, with all columns unchanged.

    If that row occurs more than once, only one copy is kept.
    """
    top_ranked_df = _with_duplicate_groups(docs_df, salts, _sha256).filter(
        col("rank") == col("best")
    )
    return top_ranked_df.dropDuplicates(
        ["digest", "lane", "rank", "group_content"]
    ).select("row.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document id, duplicate group size and content digest for every document."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_exact_duplicates(docs_df).withColumnRenamed("digest", "text_sha256")
