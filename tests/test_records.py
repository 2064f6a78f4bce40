"""Tests for byte-range file reads, using Python's CSV reader as a reference. All malformed input is synthetic."""

import csv
import io
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    length,
    spark_partition_id,
)

from chalkline.plans.audit import update_run_registry
from chalkline.sources import landing, records
from tests.tables import listed, collect_sorted, write_files

CSV_FRAGMENTS = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", "é", " ", "\ufeff"]
TEXT_COLUMNS = {"x": "string", "y": "string"}


def reference_csv_records(text):
    """Parse ``text`` sequentially with ``csv.reader`` and return the fields of each non-blank record.

    Lines after an unclosed quote are parsed separately, as the reader would otherwise include them in that field.
    """
    *_, last_record = csv.reader(io.StringIO(f"{text}\nend", newline="\n"))
    if (num_trailing_lines := last_record[-1].count("\n") - 1) > 0:
        head, *tail = text.rsplit("\n", num_trailing_lines)
        return reference_csv_records(head) + reference_csv_records("\n".join(tail))
    return [
        [field or None for field in fields]
        for fields in csv.reader(io.StringIO(text, newline="\n"))
        if fields
    ]


@hypothesis_settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(text=st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=30).map("".join))
def test_parsed_records_and_fields_match_reference_reader(text):
    raw_records, field_counts, defects = records._inspect_records(text.encode(), ",")
    expected = reference_csv_records(text)
    assert list(field_counts) == [len(fields) for fields in expected]
    for i in np.flatnonzero(~defects["open_quote"]):
        columns = records._split_fields(raw_records[i : i + 1], field_counts[i], ",")
        assert [column[0].as_py() for column in columns] == expected[i]


@hypothesis_settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    text=st.lists(st.sampled_from(CSV_FRAGMENTS[:-1]), max_size=40).map("".join),
    size=st.integers(1, 12),
)
def test_every_byte_belongs_to_exactly_one_range(text, size):
    stream = pa.BufferReader(text.encode())
    is_quoted = False
    blocks = []
    quotes_end = int(records._QuoteState(text.encode(), ",").marks.max(initial=-1)) + 1
    for start in range(0, stream.size(), size):
        blocks.append(
            records._read_complete_records(
                stream, start, start + size, ",", is_quoted, quotes_end
            ).decode()
        )
        is_quoted = records._QuoteState(
            records._read_complete_lines(stream, start, start + size), ",", is_quoted
        ).ends_quoted
    assert "".join(blocks) == text
    assert [
        fields for block in blocks for fields in reference_csv_records(block)
    ] == reference_csv_records(text)


@pytest.mark.parametrize("range_bytes", [7, 200, records.RANGE_BYTES])
def test_records_are_independent_of_range_size(spark, tmp_path, range_bytes):
    rng = random.Random(1)
    bodies = {
        f"t/{i}.csv": "".join(rng.choices(CSV_FRAGMENTS, k=600)) + 'a"\n'
        for i in range(3)
    }
    landing_dir = write_files(
        tmp_path,
        {
            name: "\ufeff" + "\r\n" * 9 + '"x",y\n' + body
            for name, body in bodies.items()
        },
    )

    records_df = landing.read_csv_records(
        spark, landing_dir, "t", TEXT_COLUMNS, range_bytes=range_bytes
    ).drop("record")
    expected = [
        (name, *fields, []) if len(fields) == 2 else (name, None, None, ["field_count"])
        for name, body in bodies.items()
        for fields in reference_csv_records(body)
    ]
    assert sorted(listed(records_df), key=repr) == sorted(expected, key=repr)


def test_large_file_is_split_evenly_across_partitions(spark, tmp_path):
    body = "".join(f'{i},"line one\n{i},""two""\n"\r\n' for i in range(100_000))
    landing_dir = write_files(tmp_path, {"t/all.csv": "x,y\n" + body})
    records_df = landing.read_csv_records(
        spark, landing_dir, "t", {"x": "int", "y": "string"}, range_bytes=50_000
    )

    is_intact = col("y") == format_string('line one\n%d,"two"\n', "x")
    partition_stats = listed(
        records_df.groupBy(spark_partition_id()).agg(count_if(is_intact), F.sum("x"))
    )
    assert (
        sum(row[1] for row in partition_stats),
        sum(row[2] for row in partition_stats),
    ) == (100_000, sum(range(100_000)))
    assert (
        max(row[1] for row in partition_stats)
        <= 100_000 / spark.sparkContext.defaultParallelism + 2500
    )


def test_field_can_exceed_range_size(spark, tmp_path):
    landing_dir = write_files(
        tmp_path, {"t/a.csv": 'x,y\n1,"' + ("z" * 999 + "\n") * 18_000 + '"\n2,short\n'}
    )
    records_df = landing.read_csv_records(spark, landing_dir, "t", TEXT_COLUMNS)
    assert collect_sorted(records_df, "x", length("y"), "checks_failed") == [
        ("1", 18_000_000, []),
        ("2", 5, []),
    ]


def test_only_malformed_records_are_quarantined_with_reason_codes(
    spark, tmp_path, warehouse
):
    content = b'x,y\n1,M\xfcnchen\n2,5\'11"\n3,K\xc3\xb6ln?\n4,a\rb\n5,twice\r\r\n6\n7,"cut off'
    staged_df = landing.stage_csv(
        spark, warehouse, write_files(tmp_path, {"t/a.csv": content}), "t", TEXT_COLUMNS
    )

    assert collect_sorted(staged_df, "x", "y") == [
        ("2", "5'11\""),
        ("3", "Köln?"),
        ("5", "twice"),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{warehouse}/audit/quarantine_record"),
        "record",
        "reason_code",
    ) == [
        ("1,München", "invalid_utf8"),
        ("4,a\rb", "stray_return"),
        ("6", "field_count"),
        ('7,"cut off', "open_quote"),
    ]


@pytest.mark.parametrize("range_bytes", [1, 7, 60, records.RANGE_BYTES])
def test_unclosed_quote_does_not_affect_subsequent_records(
    spark, tmp_path, range_bytes
):
    trailing_text = "".join(f'{i},""\r\n' for i in range(3, 30))
    files = {
        "t/a.csv": f'\ufeffx,y\n1,"two\nlines"\n2,"cut, off\r\n{trailing_text}',
        "t/b.csv": f'x,y\n"closed\nlater","never\n{trailing_text}',
        "t/c.csv": 'x,y\n"\n1,z',
    }
    records_df = landing.read_csv_records(
        spark, write_files(tmp_path, files), "t", TEXT_COLUMNS, range_bytes=range_bytes
    )
    trailing_rows = [
        (name, str(i), None, [], None)
        for name in ("t/a.csv", "t/b.csv")
        for i in range(3, 30)
    ]
    expected = [
        ("t/a.csv", "1", "two\nlines", [], None),
        ("t/a.csv", None, None, ["open_quote"], '2,"cut, off'),
        ("t/b.csv", None, None, ["open_quote"], '"closed\nlater","never'),
        ("t/c.csv", None, None, ["open_quote"], '"'),
        ("t/c.csv", "1", "z", [], None),
    ]
    assert sorted(listed(records_df), key=repr) == sorted(
        expected + trailing_rows, key=repr
    )


def test_file_with_unclosed_quote_is_still_split_across_partitions(spark, tmp_path):
    text = 'x,y\n0,"cut off\n' + "".join(f"{i},plain\n" for i in range(1, 200_000))
    stream = pa.BufferReader(text.encode())
    assert (
        records.read_csv_header(stream, ",") == ["x", "y"]
        and stream.tell() < 2 * records.READ_AHEAD
    )

    landing_dir = write_files(tmp_path, {"t/all.csv": text})
    records_df = landing.read_csv_records(
        spark, landing_dir, "t", TEXT_COLUMNS, range_bytes=50_000
    )
    partition_stats = listed(
        records_df.groupBy(spark_partition_id()).agg(count("x"), count("record"))
    )
    assert (
        sum(row[1] for row in partition_stats),
        sum(row[2] for row in partition_stats),
    ) == (199_999, 1)
    assert (
        max(row[1] for row in partition_stats)
        <= 200_000 / spark.sparkContext.defaultParallelism + 6000
    )


def test_header_can_exceed_read_ahead_size():
    column_name = "long\n" * records.READ_AHEAD
    assert records.read_csv_header(
        pa.BufferReader(f'\n\nx,"{column_name}"\n1,"2\n'.encode()), ","
    ) == ["x", column_name]


@pytest.mark.parametrize("header", [b"x,x\n", b"x,\xff\n", b'x,"y\n'])
def test_invalid_header_raises(spark, tmp_path, header):
    with pytest.raises(ValueError, match="header"):
        landing.read_csv_records(
            spark,
            write_files(tmp_path, {"t/a.csv": header + b"1,2\n"}),
            "t",
            TEXT_COLUMNS,
        )


@pytest.mark.parametrize("range_bytes", [1, 5, records.RANGE_BYTES])
def test_lines_are_read_once_regardless_of_range_size(spark, tmp_path, range_bytes):
    files = {
        "_a.log": b'\xef\xbb\xbfone\r\n\n"two\nthr\ree\nf\xfcnf',
        "b.log": b"",
        "c.txt": b"other",
    }
    assert collect_sorted(
        landing.read_lines(spark, write_files(tmp_path, files), ".log", range_bytes),
        "line",
        "is_utf8",
    ) == [
        ("", True),
        ('"two', True),
        ("fünf", False),
        ("one", True),
        ("thr\ree", True),
    ]


def test_run_event_with_invalid_utf8_is_quarantined(spark, tmp_path, warehouse):
    line = b'{"event": "start", "run_id": "r", "at": "2024-03-10T01:00:00", "component": "M\xfcnchen"}'
    assert update_run_registry(
        spark, warehouse, write_files(tmp_path, {"runlog/a.jsonl": line})
    ).isEmpty()
    assert listed(
        spark.read.parquet(f"{warehouse}/audit/quarantine_run_event"), "reason_code"
    ) == [("invalid_utf8",)]
