"""Tests for byte-pair encoding and sequence packing, checked against the tokenizers library and naive first-fit."""

import hashlib
import json
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chalkline.llm.bpe import (
    decode_documents,
    encode_documents,
    read_tokenizer,
    token_digests,
)
from chalkline.llm.packing import (
    assemble_sequences,
    first_fit,
    pack_documents,
    packing_plan,
    tokenize,
)
from tests.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, corpus, load_sample_texts
from tests.tables import MEDIUM_SAMPLE, collect_sorted


def generate_edge_case_texts():
    fragments = [
        *[
            "a",
            "The",
            "'s",
            "'LL",
            "'",
            "12",
            "½",
            "...",
            "_",
            "ΟΔΟΣ",
            "İ",
            "ß",
            "é",
            "́",
            "日本語",
            "😀",
        ],
        *[" ", "  ", "\n", "\r\n", "\t", " ", "\u0085", "　", "\x1c", "\x00", "​", "﻿"],
        *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>", "՘", "Ɤ", "가"],
    ]
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ]
    return [None, "", " ", "ab" * 30_000, "word " * 100_000, *random_texts]


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "tokenizer_file", [WORD_TOKENIZER, BYTE_TOKENIZER], ids=["words", "bytes"]
)
def test_encoding_and_decoding_match_tokenizers_library(spark, tokenizer_file):
    texts = generate_edge_case_texts()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    ids = reference_token_ids(tokenizer, texts)
    decoded = tokenizer.decode_batch(ids, skip_special_tokens=False)

    encoded_df = encode_documents(
        corpus(spark, texts), tokenizer_file, with_decoded=True
    )
    assert collect_sorted(encoded_df) == list(
        zip(range(len(texts)), ids, decoded, strict=True)
    )
    assert collect_sorted(decode_documents(encoded_df, tokenizer_file)) == list(
        enumerate(decoded)
    )
    assert tokenizer_file != BYTE_TOKENIZER or decoded == [text or "" for text in texts]


def test_sample_digests_match_reference(spark):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = load_sample_texts()
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    assert collect_sorted(token_digests(spark, MEDIUM_SAMPLE)) == sorted(
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(
            texts, reference_token_ids(tokenizer, texts.values()), strict=True
        )
    )


def test_edge_case_rows_unknown_ids_and_empty_tables(spark):
    docs_df = corpus(spark, [(None, "a"), (1, "b"), (1, "b")])
    assert collect_sorted(encode_documents(docs_df, BYTE_TOKENIZER)) == [
        (None, [64]),
        (1, [65]),
        (1, [65]),
    ]
    assert encode_documents(corpus(spark, []), BYTE_TOKENIZER).collect() == []
    rows = [(1, None), (2, [64, None, -1, 10**6, 65]), (3, [127])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    assert collect_sorted(decode_documents(encoded_df, BYTE_TOKENIZER)) == [
        (1, ""),
        (2, "ab"),
        (3, "�"),
    ]


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    spec = json.loads(Path(BYTE_TOKENIZER).read_text("utf-8"))
    spec["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError):
        read_tokenizer(tmp_path / "other.json")
    with pytest.raises(ValueError):
        tokenize(corpus(spark, []), WORD_TOKENIZER)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_sizes = [0] * len(lengths)
    bins = []
    offsets = []
    for length in lengths:
        bins.append(next(i for i, size in enumerate(bin_sizes) if size + length <= 20))
        offsets.append(bin_sizes[bins[-1]])
        bin_sizes[bins[-1]] += length
    assert first_fit(lengths, 20) == (bins, offsets)


def test_packing_plan_covers_every_token_once_with_little_padding(spark):
    texts = load_sample_texts()
    encoded = reference_token_ids(Tokenizer.from_file(BYTE_TOKENIZER), texts.values())
    ids_by_doc = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in zip(texts, encoded, strict=True)
    }
    chunks = packing_plan(spark, MEDIUM_SAMPLE).collect()

    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = ids_by_doc[chunk.doc_id]
        checksum = zlib.crc32(ids[chunk.start : chunk.start + chunk.length])
        assert (chunk.start, chunk.ids_crc32, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            checksum,
            len(ids),
        )
        doc_offsets[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.995 * 2048 * len(sequence_lengths)


def test_tokenize_matches_tokenizers_library_on_edge_cases(spark):
    texts = [*generate_edge_case_texts(), " " * 1_100_000 + "a"]
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for _, ids in collect_sorted(tokenize(corpus(spark, texts), BYTE_TOKENIZER))
    ]
    assert actual == [
        [*ids, 1]
        for ids in reference_token_ids(Tokenizer.from_file(BYTE_TOKENIZER), texts)
    ]


def test_edge_case_rows_are_assembled_into_padded_sequences(spark):
    docs_df = corpus(
        spark, [(1, "a b c d e f"), (2, None), (None, ""), (3, "a"), (3, "a")]
    )
    sequences = collect_sorted(
        assemble_sequences(
            pack_documents(docs_df, BYTE_TOKENIZER, sequence_tokens=4), 4, pad_id=9
        )
    )
    assert [
        (doc_ids, lengths, np.frombuffer(ids, "<u4").tolist())
        for _, doc_ids, lengths, ids in sequences
    ] == [
        ([1], [4], [64, 275, 269, 288]),
        ([1, 2], [3, 1], [304, 277, 1, 1]),
        ([3, 3], [2, 2], [64, 1, 64, 1]),
        ([None], [1], [1, 9, 9, 9]),
    ]
    assert pack_documents(corpus(spark, []), BYTE_TOKENIZER).collect() == []


def test_groups_depend_on_seed_but_not_on_partitioning(spark):
    def pack(num_partitions, seed):
        docs_df = corpus(spark, ["a b c"] * 200, num_partitions)
        return collect_sorted(
            pack_documents(
                docs_df, BYTE_TOKENIZER, sequence_tokens=16, group_bytes=2000, seed=seed
            )
        )

    chunks = pack(1, seed=0)
    assert chunks == pack(4, seed=0) != pack(4, seed=1)
    assert len({chunk[-2:] for chunk in chunks}) == 200


def test_heavily_duplicated_rows_do_not_skew_groups(spark):
    rows = (
        [(7, "a b c")] * 2000
        + [(None, None)] * 2000
        + [(doc_id, "a b c") for doc_id in range(2000)]
    )

    def pack(num_partitions):
        docs_df = corpus(spark, rows, num_partitions).selectExpr(
            "*", "'extra' AS copy", "'extra' AS count", "1 AS first"
        )
        chunks_df = pack_documents(
            docs_df, BYTE_TOKENIZER, sequence_tokens=16, group_bytes=20_000
        )
        return collect_sorted(chunks_df, "doc_id", "length", "sequence_id", "offset")

    chunks = pack(1)
    assert chunks == pack(5) and len({chunk[2:] for chunk in chunks}) == len(rows)
    assert Counter(chunk[:2] for chunk in chunks) == Counter(
        (doc_id, 4 if text else 1) for doc_id, text in rows
    )

    # The rows total 404,000 bytes, giving 21 groups of about 286 rows. The group is the sequence ID modulo 21.
    group_sizes = Counter(sequence_id % 21 for _, _, sequence_id, _ in chunks)
    assert len(group_sizes) == 21 and max(group_sizes.values()) < 400
