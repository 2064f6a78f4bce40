"""Read text files in byte ranges, so that large files are split across tasks and parsed without per-record loops.

Each record belongs to the range in which it starts. This is simple for lines, but a CSV record can contain quoted
line breaks, so a range must know whether it starts inside a quoted field, which depends on all preceding bytes.
A first pass computes each range's quote state transition, and a window over the file's ranges composes those
transitions. Each range can then be parsed independently. The first pass also locates the file's last quote.
An unclosed quote is terminated at the end of its line, so it neither consumes the following records nor forces
one task to read the rest of the file.

Within a range, NumPy finds record boundaries and defects, and Arrow's CSV parser splits valid records into fields.
"""

import codecs
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    crc32,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task keeps one range in memory at a time, plus a few arrays of that size. It processes about TASK_BYTES in total.
RANGE_BYTES = 8 << 20
TASK_BYTES = 128 << 20

# Chunk size for reading past the end of a range to complete its last record.
READ_AHEAD = 64 << 10

QUOTE, CR, LF = b'"\r\n'

# Opens a file for random access, given its ``local_path``.
Opener = Callable[[str], pa.NativeFile]


def split_into_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split each listed file into ``local_path, range_no, start, end`` rows. Empty files produce no ranges."""
    start = col("start")
    return (
        files.filter(col("size_bytes") > 0)
        .select(
            "*", posexplode(sequence(lit(0), col("size_bytes") - 1, lit(range_bytes)))
        )
        .withColumnsRenamed({"pos": "range_no", "col": "start"})
        .select(
            "local_path",
            "range_no",
            start,
            least(start + range_bytes, "size_bytes").alias("end"),
        )
    )


def _map_ranges(
    ranges: DataFrame,
    total_bytes: int,
    open_file: Opener,
    reader: Callable[..., Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``reader(stream, row)`` to each range, returning ``local_path`` plus the columns in ``schema``."""

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open_file(row["local_path"]) as stream:
                for table in map(pa.table, reader(stream, row)):
                    yield from table.add_column(
                        0, "local_path", pa.repeat(row["local_path"], len(table))
                    ).to_batches()

    # Base the task count on the file sizes, since the listing itself is tiny. Assign each file's ranges to
    # partitions round-robin, which causes less skew than hash partitioning.
    num_tasks = max(
        ranges.sparkSession.sparkContext.defaultParallelism, total_bytes // TASK_BYTES
    )
    repartitioned = ranges.repartitionById(
        num_tasks,
        pmod(crc32("local_path") + col("range_no"), lit(num_tasks)).cast("int"),
    )
    return repartitioned.mapInArrow(read_ranges, f"local_path string, {schema}")


# Lines


def _read_complete_lines(stream: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the complete lines that start in the byte range ``[start, end)``, stripping the byte order mark.

    The stream is left positioned at the end of the last line.
    """
    stream.seek(max(start - 1, 0))
    block = stream.read(end - stream.tell())
    parts = [block.partition(b"\n")[2] if start else block]
    while parts[-1] and not parts[-1].endswith(b"\n"):
        line_tail, newline, overread = stream.read(READ_AHEAD).partition(b"\n")
        stream.seek(stream.tell() - len(overread))
        parts.append(line_tail + newline)
    return b"".join(parts).removeprefix(b"" if start else codecs.BOM_UTF8)


def _to_byte_array(block: bytes) -> np.ndarray:
    """Convert a block of lines to a byte array, appending a line feed if the last line lacks one."""
    return np.frombuffer(
        block if not block or block.endswith(b"\n") else block + b"\n", np.uint8
    )


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive ``offsets`` as an Arrow binary array."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def read_line_records(
    ranges: DataFrame, total_bytes: int, open_file: Opener
) -> DataFrame:
    """Return ``local_path, record`` for every line, where ``record`` is the raw bytes including the line feed."""

    def read_range(stream: pa.NativeFile, row: dict) -> Iterator[dict]:
        data = _to_byte_array(_read_complete_lines(stream, row["start"], row["end"]))
        yield {
            "record": _split_at_offsets(
                data, np.append(0, np.flatnonzero(data == LF) + 1)
            )
        }

    return _map_ranges(ranges, total_bytes, open_file, read_range, "record binary")


def read_whole_files(
    files: DataFrame, total_bytes: int, open_file: Opener
) -> DataFrame:
    """Return one ``local_path, record`` row per file, for single-record files such as JSON documents."""

    def read_file(stream: pa.NativeFile, row: dict) -> Iterator[dict]:
        yield {"record": pa.array([stream.read()], pa.binary())}

    whole_files = files.select("local_path", lit(0).alias("range_no"))
    return _map_ranges(whole_files, total_bytes, open_file, read_file, "record binary")


# CSV


class _QuoteState:
    """Tracks which bytes in a block of complete lines are inside a quoted field.

    An even-length run of quotes leaves the state unchanged. An odd-length run after a separator or line ending
    toggles it. Anywhere else, an odd-length run either closes the open field or is literal text, as in ``5'11"``,
    and so resets the state to unquoted. The state is therefore the parity of the toggles since the last reset.
    """

    def __init__(self, block: bytes, separator: str, starts_quoted: bool = False):
        self.data = data = _to_byte_array(block)
        quote_offsets = np.flatnonzero(data == QUOTE)
        run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        self.marks = marks = quote_offsets[
            run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
        ]

        is_toggle = (data[marks - 1] == ord(separator)) | (data[marks - 1] == LF)
        run_numbers = np.arange(1, len(marks) + 1)
        last_reset = np.maximum.accumulate(
            np.where(is_toggle, -int(starts_quoted), run_numbers)
        )
        self.is_quoted = np.append(starts_quoted, (run_numbers - last_reset) % 2 == 1)
        self.ends_quoted = bool(self.is_quoted[-1])

    def unquoted(self, byte: int) -> np.ndarray:
        """Return the offsets where ``byte`` occurs outside quoted fields."""
        offsets = np.flatnonzero(self.data == byte)
        return offsets[~self.is_quoted[self.marks.searchsorted(offsets)]]

    def close_at_line_end(self) -> np.ndarray:
        """Close a final unclosed quote at the end of its line. Return its offset in an array, empty if none."""
        unclosed = self.marks[-1:] if self.ends_quoted else self.marks[:0]
        if len(unclosed):
            close_offset = unclosed + np.argmax(self.data[unclosed[0] :] == LF) - 1
            self.marks, self.is_quoted = np.append(self.marks, close_offset), np.append(
                self.is_quoted, False
            )
            self.ends_quoted = False
        return unclosed


def _read_complete_records(
    stream: pa.NativeFile,
    start: int,
    end: int,
    separator: str,
    starts_quoted: bool,
    quotes_end: int,
) -> bytes:
    """Read the complete CSV records that start in the byte range ``[start, end)``.

    ``quotes_end`` is the offset just past the file's last quote that can open or close a field. If it is
    unknown, the file size can be used for a range at the start of the file.
    """
    block = _read_complete_lines(stream, start, end)
    quote_state = _QuoteState(block, separator, starts_quoted)
    if end >= quotes_end:
        if not len(quote_state.marks):
            return block
        quote_state.close_at_line_end()
    if starts_quoted:
        if not len(line_ends := quote_state.unquoted(LF)):
            return b""
        block = block[line_ends[0] + 1 :]

    parts = [block]
    in_quotes = quote_state.ends_quoted
    while in_quotes and end < quotes_end:
        next_block = _read_complete_lines(
            stream, end, min(end + READ_AHEAD, quotes_end)
        )
        line_ends = _QuoteState(next_block, separator, starts_quoted=True).unquoted(LF)
        in_quotes = not len(line_ends)
        end = end + READ_AHEAD
        parts.append(next_block if in_quotes else next_block[: line_ends[0] + 1])
    return b"".join(parts)


def _inspect_records(
    block: bytes, separator: str
) -> tuple[pa.Array, np.ndarray, dict[str, np.ndarray]]:
    """Return a block's non-blank records, their field counts and a boolean mask for each defect type."""
    quote_state = _QuoteState(block, separator)
    data = quote_state.data
    unclosed = quote_state.close_at_line_end()
    offsets = np.append(0, quote_state.unquoted(LF) + 1)

    def count_per_record(positions: np.ndarray) -> np.ndarray:
        return np.diff(positions.searchsorted(offsets))

    # This round trip replaces each invalid UTF-8 byte with one question mark and leaves the rest unchanged.
    cleaned = (
        block
        if block.isascii()
        else block.decode(errors="surrogateescape").encode(errors="replace")
    )
    cr_offsets = quote_state.unquoted(CR)
    defects = {
        "invalid_utf8": count_per_record(
            np.flatnonzero(data != _to_byte_array(cleaned))
        )
        > 0,
        "open_quote": count_per_record(unclosed) > 0,
        "stray_return": count_per_record(
            cr_offsets[~np.isin(data[cr_offsets + 1], [CR, LF])]
        )
        > 0,
    }
    is_non_blank = np.diff(offsets) > count_per_record(cr_offsets) + 1
    field_counts = count_per_record(quote_state.unquoted(ord(separator))) + 1
    records = _split_at_offsets(data, offsets).filter(is_non_blank)
    return (
        records,
        field_counts[is_non_blank],
        {name: mask[is_non_blank] for name, mask in defects.items()},
    )


def _split_fields(
    records: pa.Array, field_count: int, separator: str
) -> list[pa.ChunkedArray]:
    """Parse valid records with ``field_count`` fields each into string columns. Empty fields become null."""
    names = [str(index) for index in range(field_count)]
    # Prepend a blank line so that the parser cannot mistake the start of a record for a byte order mark.
    text = pa.concat_arrays([pa.array([b"\n"]), records]).buffers()[2]
    return csv.read_csv(
        pa.BufferReader(text),
        csv.ReadOptions(
            column_names=names, use_threads=False, block_size=text.size + 1
        ),
        csv.ParseOptions(delimiter=separator, newlines_in_values=True),
        csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    ).columns


def _parse_header(
    records: pa.Array, field_counts: np.ndarray, defects: dict, separator: str
) -> list[str] | None:
    """Parse column names from the first record returned by ``_inspect_records``; ``None`` if it is malformed."""
    if any(mask[0] for mask in defects.values()):
        return None
    return [
        column[0].as_py() or ""
        for column in _split_fields(records[:1], field_counts[0], separator)
    ]


def read_csv_header(stream: pa.NativeFile, separator: str) -> list[str] | None:
    """Return the column names in a file's first record, ``[]`` if there is none, or ``None`` if it is malformed."""
    for start in range(0, stream.size(), READ_AHEAD):
        inspection = _inspect_records(
            _read_complete_lines(stream, start, start + READ_AHEAD), separator
        )
        if inspection[2]["open_quote"][:1].any():
            block = _read_complete_records(
                stream, start, start + READ_AHEAD, separator, False, stream.size()
            )
            inspection = _inspect_records(block, separator)
        if len(inspection[0]):
            return _parse_header(*inspection, separator)
    return []


def with_quote_states(
    ranges: DataFrame, total_bytes: int, open_file: Opener, separator: str
) -> DataFrame:
    """Add the per-range ``starts_quoted`` and ``is_past_header`` flags and the per-file ``quotes_end`` offset."""

    def scan_range(stream: pa.NativeFile, row: dict) -> Iterator[dict]:
        # A single-range file has no state to propagate, so skip the scan to avoid reading it twice.
        is_whole_file = row["end"] - row["start"] >= stream.size()
        block = (
            b""
            if is_whole_file
            else _read_complete_lines(stream, row["start"], row["end"])
        )
        from_unquoted, from_quoted = (
            _QuoteState(block, separator, state) for state in (False, True)
        )
        quotes_end = from_unquoted.marks[-1:] + 1 + stream.tell() - len(block)
        yield {name: [row[name]] for name in ("range_no", "start", "end")} | {
            "toggles": [from_unquoted.ends_quoted],
            "resets": [from_unquoted.ends_quoted == from_quoted.ends_quoted],
            "has_text": [bool(block.lstrip(b"\r\n"))],
            "quotes_end": [
                row["end"] if is_whole_file else int(quotes_end.max(initial=0))
            ],
        }

    schema = """
        range_no bigint, start bigint, end bigint, toggles boolean, resets boolean, has_text boolean, quotes_end bigint
    """
    file_window = Window.partitionBy("local_path").orderBy("start")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    whole_file = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    toggles_at_reset = coalesce(
        F.max(when(col("resets"), col("earlier_toggles"))).over(preceding), lit(0)
    )
    return (
        _map_ranges(ranges, total_bytes, open_file, scan_range, schema)
        .withColumn("earlier_toggles", count_if("toggles").over(preceding))
        .select(
            *ranges.columns,
            ((col("earlier_toggles") - toggles_at_reset) % 2 == 1).alias(
                "starts_quoted"
            ),
            (count_if("has_text").over(preceding) > 0).alias("is_past_header"),
            F.max("quotes_end").over(whole_file).alias("quotes_end"),
        )
    )


def read_csv_fields(
    ranges: DataFrame,
    total_bytes: int,
    open_file: Opener,
    header: Sequence[str],
    separator: str,
) -> DataFrame:
    """Return ``local_path, record, defect, field_0, field_1, ...`` for every record after each file's ``header``.

    ``record`` holds the raw bytes. A malformed record has null fields, and its ``defect`` is the first match among
    ``invalid_utf8``, ``open_quote`` (an unclosed quote; the record ends with that quote's line), ``stray_return``
    (a carriage return within a line) and ``field_count``. Ranges that cover only part of a file must come from
    ``with_quote_states``. A file with a mismatched header fails the job.
    """
    names = [f"field_{index}" for index in range(len(header))]

    def read_range(stream: pa.NativeFile, row: dict) -> Iterator[dict]:
        starts_quoted = row.get("starts_quoted", False)
        quotes_end = row.get("quotes_end", row["end"])
        block = _read_complete_records(
            stream, row["start"], row["end"], separator, starts_quoted, quotes_end
        )
        records, field_counts, defects = _inspect_records(block, separator)
        is_valid = np.ones(len(records), bool)
        if len(records) and not row.get("is_past_header"):
            if _parse_header(records, field_counts, defects, separator) != list(header):
                raise ValueError(
                    f"the header of {row['local_path']} differs from that of the other files"
                )
            is_valid[0] = False

        for defect, mask in (
            defects | {"field_count": field_counts != len(names)}
        ).items():
            if len(rejected := records.filter(is_valid & mask)):
                null_fields = dict.fromkeys(names, pa.nulls(len(rejected), pa.string()))
                yield {
                    "record": rejected,
                    "defect": pa.repeat(defect, len(rejected)),
                } | null_fields
                is_valid &= ~mask
        if len(valid_records := records.filter(is_valid)):
            fields = dict(
                zip(
                    names,
                    _split_fields(valid_records, len(names), separator),
                    strict=True,
                )
            )
            yield {
                "record": valid_records,
                "defect": pa.nulls(len(valid_records), pa.string()),
            } | fields

    schema = ", ".join(
        ["record binary", "defect string", *(f"{name} string" for name in names)]
    )
    return _map_ranges(ranges, total_bytes, open_file, read_range, schema)
