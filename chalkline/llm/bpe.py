"""Encode text to token ids with byte-pair encoding (BPE), and decode ids back to text.

The vocabulary and merges come from a tokenizer file in the JSON format of the ``tokenizers`` library.
That library also handles normalization and pre-tokenization, which depend on its own Unicode tables.
Merging and decoding are implemented here. Rows are processed independently, without a shuffle.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, sha2
from tokenizers import Tokenizer

# Entry limit for each of a worker's chunk and word caches (about 180 MB), and the longest key they store.
MAX_CACHE_ENTRIES = 600_000
MAX_CACHE_KEY_LENGTH = 64

# Return small batches to Spark, because token ids use more memory than the text they encode.
OUTPUT_BATCH_ROWS = 512

# Sentinel for a symbol removed by a merge. As an index it selects the last rank table, which is empty.
REMOVED_SYMBOL = -1


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of a byte-level vocabulary.

    Printable bytes keep their own code points. The rest are assigned characters in order from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def merge_symbols(
    symbols: list[int], ranks: Sequence[Mapping[int, int]], merged_ids: Sequence[int]
) -> list[int]:
    """Apply BPE merges to the symbols of one word: lowest rank first, then leftmost.

    ``ranks[left][right]`` is the rank of a mergeable pair, and ``merged_ids[rank]`` is the resulting token id.
    The symbols form a doubly linked list, and a min-heap holds the candidate pairs. A merge invalidates the
    entries of adjacent pairs. Stale entries stay in the heap and are skipped when popped (lazy deletion), so
    a word of n symbols takes O(n log n) time.
    """
    # Encode heap entries as rank * size + position, because integers compare much faster than tuples.
    size = len(symbols)
    heap = [
        rank * size + left
        for left in range(size - 1)
        if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
    ]
    heapify(heap)

    # A single trailing sentinel marks both ends of the linked list.
    symbols = [*symbols, REMOVED_SYMBOL]
    prev_index = [*range(-1, size)]
    next_index = [*range(1, size + 1)]
    while heap:
        rank, left = divmod(heappop(heap), size)
        right = next_index[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        merged_id = symbols[left] = merged_ids[rank]
        symbols[right] = REMOVED_SYMBOL
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if (rank := ranks[symbols[before]].get(merged_id)) is not None:
            heappush(heap, rank * size + before)
        if (rank := ranks[merged_id].get(symbols[after])) is not None:
            heappush(heap, rank * size + left)
    return [symbol for symbol in symbols if symbol != REMOVED_SYMBOL]


class _MemoCache(dict):
    """Bounded memoization cache for short string keys. A hit is a dict lookup, much cheaper than ``lru_cache``."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        # No eviction: frequent words appear early, so replacing entries in a full cache gains little.
        if len(self) < MAX_CACHE_ENTRIES and len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


def read_tokenizer(tokenizer_file: str) -> dict:
    """Load a tokenizer file into a plain dict that can be broadcast for encoding and decoding.

    Raises ``ValueError`` if the file requires features beyond plain BPE merges within words.
    """
    spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = spec["model"]
    decoder_type = (spec["decoder"] or {}).get("type")
    unsupported_model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or decoder_type not in (None, "ByteLevel")
        or not spec["pre_tokenizer"]
        or spec["pre_tokenizer"].get("add_prefix_space")
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
        or any(re.search(r"\s", token["content"]) for token in spec["added_tokens"])
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-pair tokenizer")

    vocabulary = model["vocab"]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    ranks = [{} for _ in range(max(vocabulary.values()) + 2)]
    for rank, (left, right) in enumerate(merges):
        ranks[vocabulary[left]][vocabulary[right]] = rank
    return {
        "vocabulary": vocabulary,
        "ranks": ranks,
        "merged_ids": [vocabulary[left + right] for left, right in merges],
        "special": {token["content"]: token["id"] for token in spec["added_tokens"]},
        "word_end": model.get("end_of_word_suffix") or "",
        "decodes_bytes": decoder_type == "ByteLevel",
        "is_plain_byte_level": not spec["normalizer"]
        and spec["pre_tokenizer"].get("use_regex", False),
        "rules": json.dumps(
            {
                **spec,
                "added_tokens": [],
                "model": {"type": "BPE", "vocab": {}, "merges": []},
            }
        ),
    }


def _split_into_chunks(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into zero-copy chunks, before spaces and newlines that follow a word.

    Tokens never span these boundaries, so chunks can be encoded and cached independently.
    """
    _, offsets, data = pa.concat_arrays(
        [texts.fill_null("").cast(pa.string())]
    ).buffers()
    text_offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    utf8 = np.frombuffer(data, np.uint8, text_offsets[-1])

    # Only split after printable ASCII or a two-byte character from U+00C0 up, as these are never whitespace.
    candidates = np.flatnonzero((utf8[2:] == ord(" ")) | (utf8[2:] == ord("\n"))) + 2
    prev_byte = utf8[candidates - 1]
    lead_byte = utf8[candidates - 2]
    split_offsets = candidates[
        ((prev_byte > 0x20) & (prev_byte < 0x7F))
        | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    ]

    insert_indices = split_offsets.searchsorted(text_offsets)
    chunk_offsets = np.insert(split_offsets, insert_indices, text_offsets).astype(
        np.int32
    )
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data
    )
    return pa.ListArray.from_arrays(
        insert_indices + np.arange(len(insert_indices)), chunks
    )


def make_text_encoder(tokenizer: dict) -> Callable[[pa.StringArray], pa.ListArray]:
    """Build a function that encodes texts to token ids, caching results per word and per chunk."""
    vocabulary = tokenizer["vocabulary"]
    special_tokens = tokenizer["special"]
    word_suffix = tokenizer["word_end"]
    ranks = tokenizer["ranks"]
    merged_ids = tokenizer["merged_ids"]
    preprocessor = Tokenizer.from_str(tokenizer["rules"])
    normalize = (
        preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
    )
    pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str
    special_regex = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
    )

    def encode_word(word: str) -> bytes:
        symbols = [
            symbol
            for symbol in map(vocabulary.get, (*word[:-1], word[-1] + word_suffix))
            if symbol is not None
        ]
        return array("i", merge_symbols(symbols, ranks, merged_ids)).tobytes()

    word_cache = _MemoCache(encode_word)

    def encode_chunk(chunk: str) -> bytes:
        packed = []
        for part in special_regex.split(chunk):
            if part in special_tokens:
                packed.append(array("i", [special_tokens[part]]))
            else:
                packed += [
                    word_cache[word] for word, _ in pre_tokenize(normalize(part))
                ]
        return b"".join(packed)

    chunk_cache = _MemoCache(encode_chunk)

    def encode(texts: pa.StringArray) -> pa.ListArray:
        # Dictionary-encode so Python handles each distinct chunk once. Arrow copies its ids to every occurrence.
        chunks = _split_into_chunks(texts)
        dict_array = chunks.values.dictionary_encode()
        packed = [
            chunk_cache[chunk]
            for chunk in dict_array.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        by_chunk = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, packed)]) // ids.itemsize, ids
        ).take(dict_array.indices)
        return pa.ListArray.from_arrays(
            by_chunk.offsets.take(chunks.offsets), by_chunk.values
        )

    return encode


def _make_decoder(tokenizer: dict) -> Callable[[pa.ListArray], pa.StringArray]:
    """Build a function that decodes lists of valid token ids by joining their vocabulary strings."""
    if tokenizer["decodes_bytes"]:
        alphabet, separator = byte_alphabet(), b""
        id_to_bytes = {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in tokenizer["vocabulary"].items()
        }
    else:
        separator = b" "
        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in tokenizer["vocabulary"].items()
        }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in tokenizer["special"].items()
    }
    lookup_table = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
    )

    def decode(ids: pa.ListArray) -> pa.StringArray:
        joined = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, lookup_table.take(ids.values)),
            separator,
        )
        return pa.array(
            [utf8.decode(errors="replace") for utf8 in joined.to_pylist()], pa.string()
        )

    return decode


def encode_documents(
    docs_df: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text`` into ``doc_id, ids``, without extra tokens, truncation or padding.

    Null or empty text yields an empty list. Special token strings in the text are encoded as those tokens.
    ``with_decoded`` adds a ``decoded`` text column in the same pass. Duplicate rows, null document ids and
    empty input pass through, and other columns are ignored. Only the driver needs access to
    ``tokenizer_file``; its contents (a few megabytes) are broadcast.
    """
    tokenizer = docs_df.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse the broadcast value across tasks, so storing the encoder in it preserves its caches.
        if "encoder" not in tokenizer.value:
            tokenizer.value["encoder"] = make_text_encoder(tokenizer.value)
        encode = tokenizer.value["encoder"]
        decode = _make_decoder(tokenizer.value)
        for batch in batches:
            for start in range(0, len(batch), OUTPUT_BATCH_ROWS):
                sub_batch = batch.slice(start, OUTPUT_BATCH_ROWS)
                columns = {
                    "doc_id": sub_batch["doc_id"],
                    "ids": encode(sub_batch["text"]),
                }
                if with_decoded:
                    columns["decoded"] = decode(columns["ids"])
                yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return docs_df.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id, text``.

    A byte-level tokenizer restores the original text. A tokenizer without a decoder returns space-separated
    tokens. Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    tokenizer = encoded_df.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _make_decoder(tokenizer.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decode(batch["ids"])}
            )

    max_id = max(
        *tokenizer.value["vocabulary"].values(), *tokenizer.value["special"].values()
    )
    ids = coalesce(
        F.filter("ids", lambda token_id: token_id.between(0, max_id)), F.array()
    ).alias("ids")
    return encoded_df.select(col("doc_id").cast("bigint"), ids).mapInArrow(
        decode_batches, "doc_id bigint, text string"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text.

    Use the digests to check that two runs or implementations tokenize a corpus identically. The tokenizer
    defaults to ``$TOKENIZER_DIR/word_bpe_49k.json``.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_documents(docs_df, tokenizer_file, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
