"""Tests for landing zone listing, hashing, content indexing, redaction and CSV ingestion."""

import csv
import hashlib
import io
import os
from datetime import date, datetime
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from chalkline.sources import landing
from tests.tables import (
    MEDIUM_SAMPLE,
    listed,
    collect_sorted,
    write_files,
    write_tables,
)

# The credentials and malformed text are synthetic test data.
FILES = {
    "top.txt": b"at the top",
    "notes/a b+c%20 übergabe.txt": "grüße".encode(),
    "notes/windows.txt": "5 € “quoted”".encode("cp1252"),
    "notes/latin.txt": b"\x80\x81\xe9",
    "notes/cut.txt": ("x" * 19 + "é").encode(),
    "notes/deep/er/_SUCCESS": b"",
    "notes/docs/x/_snapshot/skipped.txt": b"skipped",
    "notes/builds/kept.PNG": b"abc\x00",
    "notes/late_nul.log": b"a" * 4096 + b"\x00",
    "notes/three_in_ten.dat": b"\x01\x02\x03abcd\t\x1b\n",
    "notes/four_in_ten.dat": b"\x01\x02\x03\x0babcdef",
    ".hidden/.env": b"TOKEN=made-up",
    "games/table.csv": b"a,b",
    "games/table.csv.tmp": b"a,",
}


def expected_index_entry(path, content, modified_at, max_bytes):
    """Return the expected content index row for a file, or None if the file is excluded."""
    parts = path.split("/")
    if any(set(folder.split("/")) <= set(parts) for folder in landing.EXCLUDED_FOLDERS):
        return None
    if path.endswith(tuple(landing.EXCLUDED_SUFFIXES)):
        return None
    control_byte_count = sum(
        byte < 32 and byte not in b"\a\b\t\n\f\r\x1b" for byte in content[:4096]
    )
    is_binary = 0 in content[:4096] or 10 * control_byte_count > 3 * len(content[:4096])
    head = content[:max_bytes]
    valid_codecs = [
        codec
        for codec in ("utf-8", "cp1252", "latin-1")
        if head.decode(codec, "ignore").encode(codec) == head
    ]
    text = (
        None
        if is_binary or parts[-1] in landing.SENSITIVE_NAMES
        else head.decode(valid_codecs[0])
    )
    return (
        path,
        len(content),
        modified_at.replace(microsecond=0),
        hashlib.sha256(content).hexdigest(),
        is_binary,
        text,
    )


@pytest.fixture(scope="module")
def landing_dir(tmp_path_factory):
    folder = write_files(tmp_path_factory.mktemp("zone") / "landing zone", FILES)
    for path in FILES:
        os.utime(f"{folder}/{path}", (86_400.75, 86_400.75))
    return folder


def test_manifest_includes_hidden_and_empty_files_and_excludes_temp_files(
    spark, landing_dir
):
    expected = [
        (path, len(content), hashlib.sha256(content).hexdigest())
        for path, content in FILES.items()
    ]
    assert collect_sorted(landing.file_manifest(spark, landing_dir)) == sorted(
        expected[:-1]
    )


def test_usage_counts_every_file_once_per_folder_and_once_overall(spark, landing_dir):
    expected = []
    for folder, prefix in [
        (None, ""),
        (".hidden", ".hidden/"),
        ("games", "games/"),
        ("notes", "notes/"),
    ]:
        sizes = [
            len(content) for path, content in FILES.items() if path.startswith(prefix)
        ]
        expected.append((folder, len(sizes), sum(sizes)))
    assert (
        collect_sorted(landing.landing_zone_usage(spark, f"file:{landing_dir}"))
        == expected
    )


def test_empty_landing_zone_has_zero_usage_and_empty_manifest(spark, tmp_path):
    assert listed(landing.landing_zone_usage(spark, str(tmp_path))) == [(None, 0, 0)]
    assert landing.file_manifest(spark, str(tmp_path)).isEmpty()


def test_manifest_hashes_all_blocks_of_large_file(spark, tmp_path):
    content = bytes(range(251)) * 40_000
    manifest_df = landing.file_manifest(
        spark, write_files(tmp_path, {"big.gz": content})
    )
    assert manifest_df.first().sha256 == hashlib.sha256(content).hexdigest()


def test_folder_and_archive_indexes_match_python_reference(
    spark, landing_dir, tmp_path
):
    mtime = datetime(1970, 1, 2, microsecond=750_000)
    expected = sorted(
        filter(
            None,
            (
                expected_index_entry(path, content, mtime, 20)
                for path, content in FILES.items()
            ),
        )
    )
    rows = [
        {"local_path": path, "content": content, "retrieved_at": mtime}
        for path, content in FILES.items()
    ]

    assert (
        collect_sorted(landing.folder_content_index(spark, landing_dir, max_bytes=20))
        == expected
    )
    archive = write_tables(tmp_path, landed_files=rows)
    assert (
        collect_sorted(landing.file_content_index(spark, archive, max_bytes=20))
        == expected
    )
    assert (
        landing.file_content_index(
            spark, archive, excluded_folders=["notes"], excluded_suffixes=[]
        ).count()
        == 4
    )


def test_sample_archive_index_matches_python_reference(spark):
    files = pq.read_table(f"{MEDIUM_SAMPLE}/landed_files.parquet").to_pylist()
    entries = [
        expected_index_entry(
            file["local_path"], file["content"], file["retrieved_at"], 1_000_000
        )
        for file in files
    ]
    assert collect_sorted(landing.file_content_index(spark, MEDIUM_SAMPLE)) == sorted(
        filter(None, entries)
    )


def test_redact_masks_only_secret_values(spark):
    # The secrets are synthetic test data.
    expected = {
        "a=1\nMY_API-KEY = abc # note\nb=2": "a=1\nMY_API-KEY = <REDACTED>\nb=2",
        "pwd=abc\r\nnext": "pwd=<REDACTED>\nnext",
        "token =\nabc\nkept": "token =\n<REDACTED>\nkept",
        '{"Secret": "a", "pwd": "b", "token": ""}': '{"Secret": "<REDACTED>", "pwd": "b", "token": ""}',
        "x" * 300_000 + " password=abc": "x" * 300_000 + " password=<REDACTED>",
        "the token expired": "the token expired",
        None: None,
    }
    text_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(landing.redact(text_df, "text").collect()) == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_text(spark, tmp_path, warehouse, line_end):
    names = [
        "plain",
        "a, b",
        'The "Bowl"',
        '"',
        "two\nlines",
        " padded ",
        "#1",
        "back\\",
        "Łódź",
        "NULL",
        "null",
        None,
    ]
    names.append("two\r\nlines")
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("name", "id"), *((name, 7) for name in names)]
    )
    folder = write_files(
        tmp_path / "landing",
        {"parks/a b+ü.csv": buffer.getvalue(), "parks/empty.csv": ""},
    )

    for _ in range(2):
        staged_df = landing.stage_csv(
            spark, warehouse, folder, "parks", {"name": "string", "id": "int"}
        )
        assert listed(staged_df) == [("parks/a b+ü.csv", name, 7) for name in names]


def test_invalid_csv_records_are_quarantined_with_failed_checks(
    spark, tmp_path, warehouse
):
    lines = [
        "day,score",
        "2024-09-01,7",
        ",",
        "2024-09-01",
        "2024-09-01,7,",
        "2024,3.5",
        "2024-02-30,1",
    ]
    folder = write_files(tmp_path / "landing", {"games/a.csv": "\n".join(lines)})
    staged_df = landing.stage_csv(
        spark, warehouse, folder, "games", {"day": "date", "score": "int"}
    )

    assert collect_sorted(staged_df, "day", "score") == [
        (None, None),
        (date(2024, 9, 1), 7),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{warehouse}/audit/quarantine_record"),
        "record",
        "checks_failed",
    ) == [
        ("2024,3.5", ["type:day", "type:score"]),
        ("2024-02-30,1", ["type:day"]),
        ("2024-09-01", ["field_count"]),
        ("2024-09-01,7,", ["field_count"]),
    ]


def test_infers_types_of_undeclared_columns(spark, tmp_path):
    text = "n;big;ratio;day;clock;flag;blank\n1;3000000000;1;2024-09-01;13:00;TRUE;\n;1;2.5;;20:15;false;\n"
    records_df = landing.read_csv_records(
        spark, write_files(tmp_path, {"x/a.csv": text}), "x", {}, separator=";"
    )
    types = [data_type for _, data_type in records_df.dtypes[1:-2]]
    assert types == ["int", "bigint", "double", "date", "string", "boolean", "string"]


@pytest.mark.parametrize(
    "files", [{}, {"x/a.csv.tmp": "id\n1\n"}, {"x/a.csv": ""}, {"x/a.csv": "id\n"}]
)
def test_empty_input_has_declared_schema(spark, tmp_path, warehouse, files):
    staged_df = landing.stage_csv(
        spark, warehouse, write_files(tmp_path / "landing", files), "x", {"id": "int"}
    )
    assert (staged_df.dtypes, staged_df.count()) == (
        [("local_path", "string"), ("id", "int")],
        0,
    )


def test_mismatched_csv_headers_raise_error(spark, tmp_path):
    folder = write_files(
        tmp_path, {"x/a.csv": "home,away\n1,2\n", "x/b.csv": "away,home\n2,1\n"}
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        landing.read_csv_records(
            spark, folder, "x", {"home": "int", "away": "int"}
        ).collect()


def test_stage_csv_handles_hidden_files_and_mixed_line_endings(
    spark, tmp_path, warehouse
):
    # The malformed records are synthetic test data.
    files = {
        "x/_a.csv": "id,name\n1,a\r\n\r\n2,b\r\n",
        "x/.b.csv": '\ufeffid,name\r\n3,c\n4,stray\rreturn\n5,""\n"6,unclosed\n',
        "x/deeper/c.csv": "id,name\n7,elsewhere\n",
    }
    staged_df = landing.stage_csv(
        spark, warehouse, write_files(tmp_path / "landing", files), "x", {"id": "int"}
    )
    assert collect_sorted(staged_df) == [
        ("x/.b.csv", 3, "c"),
        ("x/.b.csv", 5, None),
        ("x/_a.csv", 1, "a"),
        ("x/_a.csv", 2, "b"),
    ]
    quarantine_df = spark.read.parquet(f"{warehouse}/audit/quarantine_record")
    assert collect_sorted(quarantine_df, "record") == [
        ('"6,unclosed',),
        ("4,stray\rreturn",),
    ]


def test_large_flat_folder_is_listed_in_bounded_batches(spark, tmp_path, monkeypatch):
    folder = write_files(tmp_path, {str(i): "" for i in range(250)})
    monkeypatch.setattr(landing, "BATCH_ROWS", 100)
    assert landing.list_files(spark, folder).count() == 250

    # Capture the function passed to mapInArrow and run it on the driver.
    map_in_arrow = Mock()
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", map_in_arrow)
    landing.list_files(spark, folder, recursive=False)
    list_folders = map_in_arrow.call_args.args[0]
    assert [
        len(batch) for batch in list_folders([pa.record_batch({"local_path": [""]})])
    ] == [100, 100, 50]
