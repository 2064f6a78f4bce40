"""Pack tokenized documents into fixed-length training sequences with little padding.

Each document is split into full-length chunks and one remainder. Documents are hash-partitioned into groups of
bounded size, and each group is bin-packed independently using first-fit decreasing. A group of a thousand
documents has chunks of nearly every length, so packing the whole corpus at once would bring negligible benefit.

Token ids are stored as 4-byte little-endian integers, the layout that trainers memory-map.
"""

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    explode,
    floor,
    greatest,
    least,
    lit,
    nullifzero,
    octet_length,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from chalkline.llm import bpe

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
ID_BYTES = 4

# Pre-tokenization regex that a byte-level tokenizer uses to split text into words.
BYTE_LEVEL_WORDS = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s"
)


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    eod_id: int = END_OF_DOCUMENT,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Encode each row's full ``text`` with a byte-level tokenizer, append ``eod_id``, and return ``doc_id, ids``.

    The ids match the ``tokenizers`` library, but are computed several times faster by ``tiktoken`` from the
    same vocabulary. This requires the file's token ids to be in merge order, as they usually are. Columns in
    ``carry`` are passed through unchanged; ``doc_id``, ``text`` and ``ids`` are ignored if listed.
    """
    carry = [name for name in carry if name not in ("doc_id", "text", "ids")]
    tokenizer = bpe.read_tokenizer(tokenizer_file)
    if not tokenizer["is_plain_byte_level"] or tokenizer["merged_ids"] != sorted(
        tokenizer["merged_ids"]
    ):
        raise ValueError(
            f"{tokenizer_file} is not a byte-level tokenizer with its ids in the order of its merges"
        )
    alphabet = bpe.byte_alphabet()
    ranks = {
        bytes(map(alphabet.get, token)): token_id
        for token, token_id in tokenizer["vocabulary"].items()
    }
    special_tokens = tokenizer["special"]
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=BYTE_LEVEL_WORDS,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens=special_tokens,
        )

        def encode(text: str) -> bytes:
            try:
                ids = encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # tiktoken's regex engine fails on a run of a million spaces, so fall back to our BPE encoder.
                ids = bpe.make_text_encoder(broadcast_tokenizer.value)(
                    pa.array([text])
                ).values.to_numpy()
            return ids.astype("<u4").tobytes() + eod_id.to_bytes(ID_BYTES, "little")

        for batch in batches:
            for start in range(0, len(batch), bpe.OUTPUT_BATCH_ROWS):
                rows = batch.slice(start, bpe.OUTPUT_BATCH_ROWS)
                ids = [encode(text.as_py() or "") for text in rows["text"]]
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "ids": ids}
                    | {name: rows[name] for name in carry}
                )

    docs = docs.select(col("doc_id").cast("bigint"), "text", *carry)
    fields = [
        docs.schema["doc_id"],
        StructField("ids", BinaryType()),
        *(docs.schema[name] for name in carry),
    ]
    return docs.mapInArrow(tokenize_batches, StructType(fields).toNullable())


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Run first-fit bin packing on ``lengths`` in order, returning each item's bin index and offset within the bin.

    Uses a tournament tree whose leaves hold each bin's remaining capacity and whose internal nodes hold the
    maximum of their children. The first bin that fits is found by descending left whenever there is enough capacity.
    """
    n_leaves = 1 << len(lengths).bit_length()
    remaining = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node if remaining[2 * node] >= length else 2 * node + 1
        bins.append(node - n_leaves)
        offsets.append(capacity - remaining[node])
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins, offsets


def _row_bytes() -> Column:
    # Add a fixed per-row overhead so that empty texts cannot produce an oversized group.
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 64


def _number_copies(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return every row as ``doc_id, text, copy``, where ``copy`` is a zero-based index among identical rows.

    Duplicates are aggregated before the shuffle, then expanded again in blocks of ``block_bytes`` that are
    repartitioned across tasks, so no single task has to collect or write all copies of a row.
    """
    last_index = col("count") - 1
    rows_per_block = greatest(floor(block_bytes / _row_bytes()), lit(1))
    return (
        docs.groupBy("doc_id", "text")
        .count()
        .withColumn("first", explode(sequence(lit(0), last_index, rows_per_block)))
        .repartition("doc_id", "text", "first")
        .withColumn(
            "copy",
            explode(
                sequence("first", least(col("first") + rows_per_block - 1, last_index))
            ),
        )
        .select("doc_id", "text", "copy")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    group_bytes: int = 4 << 20,
    seed: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Split documents into chunks and pack them into sequences, returning one row per chunk.

    ``doc_id, start, length, ids_crc32, doc_tokens`` and ``ids`` describe the chunk's tokens;
    ``sequence_id, offset`` give its position. Chunks in a sequence are contiguous from offset 0. Sequence ids are
    unique but not consecutive. If ``keep_ids`` is false, only the packing plan is shuffled, not the tokens.

    Each group holds about ``group_bytes`` of text, and ``seed`` controls group assignment. Chunks of equal length
    are ordered by id and start, so the result is independent of input partitioning. A null or empty text encodes
    to just the end-of-document id. Duplicate rows and rows with a null id are all packed, and duplicates are
    distributed across groups like any other rows. Other columns are ignored, and empty input returns no rows.
    """
    stats_by_id = docs.groupBy("doc_id").agg(
        F.sum(_row_bytes()).alias("bytes"), count("*").alias("rows")
    )
    total_bytes, has_duplicate_ids = stats_by_id.agg(
        F.sum("bytes"), F.max("rows") > 1
    ).first()
    n_groups = (total_bytes or 0) // group_bytes + 1
    # If ids are unique, every row has copy index 0, so skip shuffling the texts to number them.
    docs = (
        _number_copies(docs, group_bytes)
        if has_duplicate_ids
        else docs.select("doc_id", "text", lit(0).alias("copy"))
    )

    group_hash = xxhash64(lit(seed), "doc_id", "ids", nullifzero("copy"))
    start = col("start")
    doc_tokens = col("doc_tokens")
    chunks = (
        tokenize(docs, tokenizer_file, carry=["copy"])
        .withColumn("doc_tokens", (octet_length("ids") / ID_BYTES).cast("bigint"))
        .withColumn("group", pmod(group_hash, lit(n_groups)))
        .withColumn(
            "start", explode(sequence(lit(0), doc_tokens - 1, lit(sequence_tokens)))
        )
        .withColumn(
            "ids",
            substring(
                "ids", (start * ID_BYTES + 1).cast("int"), sequence_tokens * ID_BYTES
            ),
        )
        .select(
            "group",
            "doc_id",
            "start",
            least(doc_tokens - start, lit(sequence_tokens)).alias("length"),
            crc32("ids").alias("ids_crc32"),
            "doc_tokens",
            *(["ids"] if keep_ids else []),
        )
    )

    def pack_group(group: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in ("doc_id", "start", "ids_crc32")]
        group = group.sort_by([("length", "descending"), *tiebreakers])
        bins, offsets = first_fit(group["length"].to_pylist(), sequence_tokens)
        sequence_ids = np.array(bins, np.int64) * n_groups + group["group"].to_numpy()
        return group.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    position_fields = [
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
    return (
        chunks.groupBy("group")
        .applyInArrow(pack_group, StructType([*chunks.schema, *position_fields]))
        .drop("group")
    )


def assemble_sequences(
    chunks: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks from ``pack_documents`` into ``sequence_id, doc_ids, lengths, ids``, padded to full length.

    ``lengths`` gives the chunk boundaries, which the trainer uses to mask attention across chunks.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    packed_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            rpad(
                packed_ids,
                sequence_tokens * ID_BYTES,
                lit(pad_id.to_bytes(ID_BYTES, "little")),
            ).alias("ids"),
        )
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of every document chunk in 2,048-token sequences, with a checksum of its token ids.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_file, keep_ids=False)
