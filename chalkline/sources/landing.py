"""Landing zone utilities: list and hash files, index their text content, and stage CSV records.

Spark's built-in file sources skip empty files and names that start with ``.`` or ``_``, and load a whole
file into one row, which limits it to 2 GB. They also normalize line endings. Ingestion needs every file
unmodified, so listing, hashing and reading use Arrow file systems (POSIX, HDFS, S3, GCS, Azure) inside
Spark tasks and stream the bytes.
"""

import hashlib
import posixpath
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    current_timestamp,
    decode,
    extract,
    is_valid_utf8,
    isnull,
    left,
    length,
    lit,
    ltrim,
    make_dt_interval,
    nullif,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from chalkline.operators.logs import append_to_log
from chalkline.operators.publishing import overwrite_table
from chalkline.scratch import ensure_checkpoint_dir
from chalkline.sources import listing, records

# Excluded from the content index: tool and build folders, compiled code, archives, media and data
# files. A folder entry containing a slash matches paths that contain all of its segments.
EXCLUDED_FOLDERS = (
    ".git",
    ".venv",
    "__pycache__",
    "data",
    "docs/_snapshot",
    "node_modules",
    ".pytest_cache",
    ".mypy_cache",
    ".ruff_cache",
    "dist",
    "build",
)
EXCLUDED_SUFFIXES = (
    ".pyc",
    ".pyo",
    ".pyd",
    ".dll",
    ".exe",
    ".so",
    ".dylib",
    ".zip",
    ".7z",
    ".rar",
    ".tar",
    ".gz",
    ".png",
    ".jpg",
    ".jpeg",
    ".webp",
    ".mp4",
    ".mov",
    ".avi",
    ".db",
    ".duckdb",
    ".sqlite",
    ".sqlite3",
    ".parquet",
    ".csv",
)

# Credential files, which are indexed without their content.
SENSITIVE_NAMES = (".env", ".env.local", ".env.prod", ".env.production")

# Secret patterns: ``name = value`` up to the end of the line, and ``"name": "value"``.
ASSIGNED_SECRET = r"^(.*?(?:api[_-]?key|secret|token|password|pwd)\s*=\s*)(.+)$"
QUOTED_SECRET = r'((?:api[_-]?key|secret|token|password)"?\s*:\s*")([^"]+)"'

# Accepted text format for each data type, narrowest type first. A cast alone is too lenient: for
# example, it would parse "2024" as a date.
TEXT_FORMATS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "boolean": r"(?i:true|false)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?",
}

# Maximum number of folder entries per batch that a listing task returns to Spark.
BATCH_ROWS = 10_000


# Listing, hashing and reading


def resolve_arrow_path(
    path: str, spark: SparkSession
) -> tuple[fs.FileSystem, str, str]:
    """Resolve ``path`` as Spark would. Return the Arrow file system, the path within it and the qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    qualified_path = hadoop_path.getFileSystem(
        spark._jsc.hadoopConfiguration()
    ).makeQualified(hadoop_path)
    uri = qualified_path.toUri()
    if uri.getScheme() == "file":
        file_system = fs.LocalFileSystem()
        base = uri.getPath()
    else:
        file_system, base = fs.FileSystem.from_uri(
            re.sub(r"^s3a:", "s3:", uri.toASCIIString())
        )
    return file_system, base, qualified_path.toString()


def list_files(
    spark: SparkSession, root: str, recursive: bool = True, missing_ok: bool = False
) -> DataFrame:
    """Return ``local_path, size_bytes, modified_at`` for every file under ``root``.

    If ``root`` is a file, its ``local_path`` is empty. The tree is traversed breadth-first, with each level's
    folders distributed across the cluster and their entries emitted in bounded batches. If the store supports
    resumable listing, the remainder of a large folder is redistributed along with the next level; see
    ``chalkline.sources.listing``.
    """
    file_system, base, _ = resolve_arrow_path(root, spark)
    root_type = file_system.get_file_info(base).type.name
    if root_type == "NotFound" and not missing_ok:
        raise FileNotFoundError(root)
    lister = listing.page_lister(file_system)
    pages_per_task = listing.PAGES_PER_TASK
    columns = {"local_path": pa.string(), "kind": pa.string(), "size_bytes": pa.int64()}
    columns |= {
        "modified_at": pa.timestamp("us"),
        "after": pa.string(),
        "until": pa.string(),
    }

    def entry_to_row(entry: fs.FileInfo | listing.NameRange, folder: str) -> dict:
        if not isinstance(entry, fs.FileInfo):
            return {"local_path": folder, "kind": "Rest", **entry._asdict()}
        local_path = entry.path[len(base) :].lstrip("/")
        return {
            "local_path": local_path,
            "kind": entry.type.name,
            "size_bytes": entry.size,
            "modified_at": entry.mtime,
        }

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        list_page = lister and lister()
        for row in (row for batch in batches for row in batch.to_pylist()):
            folder = posixpath.join(base, row["local_path"])
            if root_type != "Directory":
                pages = [file_system.get_file_info([base])]
            elif list_page:
                name_range = listing.NameRange(row.get("after") or "", row.get("until"))
                pages = listing.iter_range_pages(
                    list_page, folder, name_range, BATCH_ROWS, pages_per_task
                )
            else:
                pages = listing.iter_folder_pages(file_system, folder, BATCH_ROWS)
            for page in pages:
                entry_rows = [entry_to_row(entry, row["local_path"]) for entry in page]
                yield pa.RecordBatch.from_pylist(entry_rows, pa.schema(columns))

    schema = "local_path string, kind string, size_bytes bigint, modified_at timestamp_ntz, after string, until string"
    entries = (
        spark.range(1, numPartitions=1)
        .select(lit("").alias("local_path"))
        .mapInArrow(list_folders, schema)
    )
    if root_type == "Directory" and (recursive or lister):
        ensure_checkpoint_dir(spark)
        is_pending = col("kind").isin(["Rest", "Directory"] if recursive else ["Rest"])
        level = entries = entries.checkpoint()
        while folder_count := (folders := level.filter(is_pending)).count():
            num_tasks = min(folder_count, spark.sparkContext.defaultParallelism)
            level = (
                folders.repartition(num_tasks, "local_path", "after")
                .mapInArrow(list_folders, schema)
                .checkpoint()
            )
            entries = entries.unionByName(level)
    return entries.filter(col("kind") == "File").select(
        "local_path", "size_bytes", "modified_at"
    )


class _TextFiles(NamedTuple):
    """Input files: their listing, total size, largest file and a function that opens a file by path."""

    listing: DataFrame
    total_bytes: int
    largest: Row | None
    open: records.Opener


def _find_text_files(
    spark: SparkSession, folder: str, suffix: str, recursive: bool = False
) -> _TextFiles:
    file_system, base, _ = resolve_arrow_path(folder, spark)
    files = list_files(spark, folder, recursive, missing_ok=True).filter(
        col("local_path").endswith(suffix)
    )
    total_bytes, largest = files.agg(
        F.sum("size_bytes"), F.max(struct("size_bytes", "local_path"))
    ).first()

    def open_file(local_path: str) -> pa.NativeFile:
        return file_system.open_input_file(posixpath.join(base, local_path))

    return _TextFiles(files, total_bytes or 0, largest, open_file)


def _decode_record(record: Column) -> Column:
    """Decode a record and strip its line ending. Invalid UTF-8 falls back to Latin-1, which preserves every byte."""
    text = coalesce(
        try_validate_utf8(record.cast("string")), decode(record, "ISO-8859-1")
    )
    line_ending_length = when(text.endswith("\r\n"), 2).otherwise(
        text.endswith("\n").cast("int")
    )
    return left(text, length(text) - line_ending_length)


def read_lines(
    spark: SparkSession,
    folder: str,
    suffix: str,
    range_bytes: int = records.RANGE_BYTES,
) -> DataFrame:
    """Return ``local_path, line, is_utf8`` for every line of the files in ``folder`` ending in ``suffix``.

    Files are split into ranges of ``range_bytes`` so that large files are read in parallel. LF is the only line
    delimiter. An unreadable file fails the job; a missing folder returns no rows.
    """
    files = _find_text_files(spark, folder, suffix)
    lines = records.read_line_records(
        records.split_into_byte_ranges(files.listing, range_bytes),
        files.total_bytes,
        files.open,
    )
    is_utf8 = is_valid_utf8(col("record").cast("string"))
    return lines.select(
        "local_path",
        _decode_record(col("record")).alias("line"),
        is_utf8.alias("is_utf8"),
    )


def read_documents(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return ``local_path, text`` for each file under ``folder`` ending in ``suffix``. Non-UTF-8 text is null."""
    files = _find_text_files(spark, folder, suffix, recursive=True)
    text = ltrim(try_validate_utf8(col("record").cast("string")), lit("\ufeff"))
    return records.read_whole_files(
        files.listing, files.total_bytes, files.open
    ).select("local_path", text.alias("text"))


def hash_files(
    listed: DataFrame, root: str, keep_bytes: int = 0, copy_to: str | None = None
) -> DataFrame:
    """Add the ``sha256`` of each ``local_path`` under ``root``, and its first ``keep_bytes`` bytes as ``content``.

    Files are streamed in blocks, so they can be any size. Reads use the existing partitioning of ``listed``. If
    ``copy_to`` is set, the exact bytes that are hashed are also written to the same relative path under it. A copy
    is moved into place only once complete, so task retries and concurrent attempts are safe.
    """
    file_system, base, _ = resolve_arrow_path(root, listed.sparkSession)
    target_fs, target_base, _ = resolve_arrow_path(copy_to or root, listed.sparkSession)
    files_per_batch = max(1, (32 << 20) // max(1, keep_bytes))

    def hash_file(local_path: str) -> tuple[str, bytes]:
        checksum, head = hashlib.sha256(), b""
        target_path = posixpath.join(target_base, local_path).rstrip("/")
        temp_path = f"{posixpath.dirname(target_path)}/.{uuid4().hex}.tmp"
        with ExitStack() as stack:
            stream = stack.enter_context(
                file_system.open_input_file(
                    posixpath.join(base, local_path).rstrip("/")
                )
            )
            if copy_to:
                target_fs.create_dir(posixpath.dirname(target_path))
                output_stream = stack.enter_context(
                    target_fs.open_output_stream(temp_path, compression=None)
                )
            while block := stream.read(min(8 << 20, stream.size())):
                checksum.update(block)
                head += block[: keep_bytes - len(head)]
                if copy_to:
                    output_stream.write(block)
        if copy_to:
            target_fs.move(temp_path, target_path)
        return checksum.hexdigest(), head

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, files_per_batch):
                files = batch.slice(start, files_per_batch)
                checksums, heads = zip(
                    *map(hash_file, files["local_path"].to_pylist()), strict=True
                )
                files = files.append_column("sha256", pa.array(checksums, pa.string()))
                yield files.append_column("content", pa.array(heads, pa.binary()))

    added_fields = [
        StructField("sha256", StringType()),
        StructField("content", BinaryType()),
    ]
    return listed.mapInArrow(hash_batches, StructType([*listed.schema, *added_fields]))


def file_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the path, size and SHA-256 of every file, skipping incomplete downloads (suffix ``.tmp``)."""
    complete_files = list_files(spark, landing_dir).filter(
        ~col("local_path").endswith(".tmp")
    )
    repartitioned = complete_files.repartition(
        spark.sparkContext.defaultParallelism, "local_path"
    )
    return hash_files(repartitioned, landing_dir).select(
        "local_path", "size_bytes", "sha256"
    )


def landing_zone_usage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the file count and size per top-level folder, plus a grand total row with a null ``folder``.

    No file is opened. Empty, hidden and incomplete files are included. Root-level files count only toward the total.
    """
    files = list_files(spark, landing_dir)

    usage_aggs = [
        count("*").alias("files"),
        coalesce(F.sum("size_bytes"), lit(0)).alias("size_bytes"),
    ]
    by_folder = (
        files.filter(col("local_path").contains("/"))
        .groupBy(substring_index("local_path", "/", 1).alias("folder"))
        .agg(*usage_aggs)
    )
    return by_folder.unionByName(files.agg(*usage_aggs), allowMissingColumns=True)


# Content index and redaction


def _is_excluded(folders: Sequence[str], suffixes: Sequence[str]) -> Column:
    segments = split("local_path", "/")
    excluded = lit(False)
    for folder in folders:
        excluded |= size(array_except(lit(folder.split("/")), segments)) == 0
    for suffix in suffixes:
        excluded |= col("local_path").endswith(suffix)
    return excluded


def _with_text(files: DataFrame, max_bytes: int) -> DataFrame:
    """Replace ``content`` with ``is_binary`` and ``content_text`` (null for binary and sensitive files)."""
    # Latin-1 maps each byte to the same code point, so a regex can match raw bytes.
    sample = decode(substring("content", 1, 4096), "ISO-8859-1")
    control_byte_count = regexp_count(
        sample, lit(r"[\x00-\x1f&&[^\x07\x08\t\n\f\r\x1b]]")
    )
    is_binary = sample.contains("\x00") | (control_byte_count * 10 > length(sample) * 3)

    # Windows-1252 is Latin-1 with printable characters for all but five of the bytes 0x80 to 0x9F.
    c1_bytes = bytes(range(0x80, 0xA0))
    cp1252_map = dict(
        zip(
            c1_bytes.decode("latin-1"),
            c1_bytes.decode("cp1252", "replace"),
            strict=True,
        )
    )
    undefined = "".join(
        latin1_char
        for latin1_char, cp1252_char in cp1252_map.items()
        if cp1252_char == "\ufffd"
    )
    head = substring("content", 1, max_bytes)
    as_latin1 = decode(head, "ISO-8859-1")
    as_cp1252 = translate(as_latin1, "".join(cp1252_map), "".join(cp1252_map.values()))
    text = coalesce(
        try_validate_utf8(head.cast("string")),
        when(~as_latin1.rlike(f"[{undefined}]"), as_cp1252),
        as_latin1,
    )

    omit_text = col("is_binary") | substring_index("local_path", "/", -1).isin(
        *SENSITIVE_NAMES
    )
    fractional_seconds = extract(lit("second"), "modified_at") % 1
    return files.withColumn("is_binary", is_binary).select(
        "local_path",
        "size_bytes",
        (col("modified_at") - make_dt_interval(secs=fractional_seconds)).alias(
            "modified_at"
        ),
        "sha256",
        "is_binary",
        when(~omit_text, text).alias("content_text"),
    )


def file_content_index(
    spark: SparkSession,
    data_dir: str,
    excluded_folders: Sequence[str] = EXCLUDED_FOLDERS,
    excluded_suffixes: Sequence[str] = EXCLUDED_SUFFIXES,
    max_bytes: int = 1_000_000,
) -> DataFrame:
    """Index the archived landing zone: size, timestamp truncated to seconds, checksum, binary flag and text.

    A file is binary if its first 4,096 bytes contain a NUL or over 30% control characters. The text is
    decoded from the first ``max_bytes`` bytes, trying UTF-8, Windows-1252 and Latin-1 in that order.
    Size and checksum always cover the whole file.
    """
    landed_files = spark.read.parquet(f"{data_dir}/landed_files.parquet")

    files = landed_files.filter(
        ~_is_excluded(excluded_folders, excluded_suffixes)
    ).select(
        "local_path",
        length("content").cast("bigint").alias("size_bytes"),
        col("retrieved_at").alias("modified_at"),
        sha2("content", 256).alias("sha256"),
        "content",
    )
    return _with_text(files, max_bytes)


def folder_content_index(
    spark: SparkSession,
    landing_dir: str,
    excluded_folders: Sequence[str] = EXCLUDED_FOLDERS,
    excluded_suffixes: Sequence[str] = EXCLUDED_SUFFIXES,
    max_bytes: int = 1_000_000,
) -> DataFrame:
    """Build the same index as ``file_content_index`` from a landing folder. Excluded files are never opened."""
    files = list_files(spark, landing_dir).filter(
        ~_is_excluded(excluded_folders, excluded_suffixes)
    )
    repartitioned = files.repartition(
        spark.sparkContext.defaultParallelism, "local_path"
    )
    return _with_text(
        hash_files(repartitioned, landing_dir, keep_bytes=max(max_bytes, 4096)),
        max_bytes,
    )


def redact(df: DataFrame, column: str) -> DataFrame:
    """Add a ``redacted`` column: the text in ``column`` with key, token and password values masked."""
    df = df.withColumn("redacted", col(column))
    rules = [
        ("=", ASSIGNED_SECRET, "$1<REDACTED>"),
        ('"', QUOTED_SECRET, '$1<REDACTED>"'),
    ]
    for required_char, pattern, replacement in rules:
        # Regex flags: case-insensitive, multiline, LF-only line endings and Unicode whitespace.
        masked = regexp_replace("redacted", f"(?imdU){pattern}", replacement)
        # Most rows lack the required character, and checking for it is much cheaper than running the regex.
        may_match = col("redacted").contains(required_char)
        df = df.withColumn(
            "redacted", when(may_match, masked).otherwise(col("redacted"))
        )
    return df


def redact_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact secrets from run parameters, error messages, configuration files and documents.

    Non-UTF-8 files cannot be scanned reliably, so their text is set to null.
    """
    runs = spark.read.parquet(f"{data_dir}/ingest_runs.parquet")
    landed_files = spark.read.parquet(f"{data_dir}/landed_files.parquet")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")

    run_texts = runs.select(
        col("run_id").alias("item_id"),
        col("params_json").alias("params"),
        col("error_message").alias("error"),
    ).unpivot("item_id", ["params", "error"], "origin", "text")
    file_texts = landed_files.filter(col("local_path").startswith("config/")).select(
        lit("file").alias("origin"),
        col("local_path").alias("item_id"),
        try_validate_utf8(col("content").cast("string")).alias("text"),
    )
    document_texts = documents.select(
        lit("document").alias("origin"),
        col("doc_id").cast("string").alias("item_id"),
        "text",
    )

    texts = redact(
        run_texts.unionByName(file_texts).unionByName(document_texts), "text"
    )
    changed = ~col("redacted").eqNullSafe(col("text"))
    return texts.select("origin", "item_id", "redacted", changed.alias("changed"))


# CSV records


def parse_text(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``; null if the cast fails or the type's ``TEXT_FORMATS`` pattern does not match."""
    if data_type not in TEXT_FORMATS:
        return text.try_cast(data_type)
    return when(
        text.rlike(rf"\A *{TEXT_FORMATS[data_type]} *\z"), text.try_cast(data_type)
    )


def _infer_type(text: Column) -> Column:
    """Build an aggregate that returns the narrowest type that parses all non-null values, defaulting to string."""
    non_null_count = nullif(count(text), lit(0))
    matches = [
        when(count(parse_text(text, data_type)) == non_null_count, data_type)
        for data_type in TEXT_FORMATS
    ]
    return coalesce(*matches, lit("string"))


def read_csv_records(
    spark: SparkSession,
    landing_dir: str,
    dataset: str,
    types: Mapping[str, str],
    separator: str = ",",
    range_bytes: int = records.RANGE_BYTES,
) -> DataFrame:
    """Read ``<landing_dir>/<dataset>/*.csv`` into typed columns, flagging invalid records instead of dropping them.

    Returns ``local_path``, the header columns, ``checks_failed`` and ``record``. For a valid record,
    ``checks_failed`` is empty. Otherwise it contains a defect from ``records.read_csv_fields``, or
    ``type:<column>`` for each value that fails to parse, and ``record`` holds the raw text. Files are read in
    ranges of ``range_bytes``, which neither affects the result nor limits record size.

    Columns missing from ``types`` are inferred as the narrowest type that fits all their values, at the cost
    of an extra pass. Time-only values stay strings, whereas Spark's schema inference would add today's date.
    If there are no files, the result is empty and takes its columns from ``types``. A file with a mismatched
    header raises an error instead of being read by position.
    """
    if len(separator.encode()) != 1 or separator in '"\r\n':
        raise ValueError(
            f"the separator must be one ASCII character and no quote or line end, not {separator!r}"
        )
    files = _find_text_files(spark, f"{landing_dir}/{dataset}", ".csv")
    ranges, header = records.split_into_byte_ranges(files.listing, range_bytes), []
    if files.largest:
        # Read the header from the largest file, which is the least likely to be blank.
        with files.open(files.largest.local_path) as stream:
            header = records.read_csv_header(stream, separator)
        if header is None or len(set(header)) < len(header):
            raise ValueError(
                f"{dataset}/{files.largest.local_path} has no header of distinct, readable names"
            )
        if files.largest.size_bytes > range_bytes:
            ranges = records.with_quote_states(
                ranges, files.total_bytes, files.open, separator
            )
    header = header or list(types)
    df = records.read_csv_fields(
        ranges, files.total_bytes, files.open, header, separator
    )

    raw_columns = {name: col(f"field_{index}") for index, name in enumerate(header)}
    if inference_aggs := [
        _infer_type(text).alias(name)
        for name, text in raw_columns.items()
        if name not in types
    ]:
        types = {**types, **df.agg(*inference_aggs).first().asDict()}

    # Store parsed values in separate columns so that validation does not parse them a second time.
    value_columns = {name: f"value_{index}" for index, name in enumerate(header)}
    df = df.withColumns(
        {
            value_columns[name]: parse_text(raw_columns[name], types[name])
            for name in header
        }
    )
    type_errors = [
        when(
            raw_columns[name].isNotNull() & isnull(value_columns[name]), f"type:{name}"
        )
        for name in header
        if types[name] != "string"
    ]
    is_invalid = col("failures") != ""
    return df.withColumn("failures", concat_ws("\0", "defect", *type_errors)).select(
        concat(lit(f"{dataset}/"), "local_path").alias("local_path"),
        *(col(value_columns[name]).alias(name) for name in header),
        when(is_invalid, split("failures", "\0"))
        .otherwise(array())
        .alias("checks_failed"),
        when(is_invalid, _decode_record(col("record"))).alias("record"),
    )


def stage_csv(
    spark: SparkSession,
    warehouse: str,
    landing_dir: str,
    dataset: str,
    types: Mapping[str, str],
    run_id: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Overwrite ``stg.<dataset>`` with the valid records from the dataset's CSV files and return the table.

    Invalid records are appended to ``audit.quarantine_record`` with their source file and reason code.
    """
    df = read_csv_records(spark, landing_dir, dataset, types, separator).persist()
    try:
        valid_rows = df.filter(size("checks_failed") == 0).drop(
            "checks_failed", "record"
        )
        staged = overwrite_table(valid_rows, f"{warehouse}/stg/{dataset}")

        invalid_rows = df.filter(size("checks_failed") > 0).select(
            lit(run_id).cast("string").alias("run_id"),
            lit(dataset).alias("dataset"),
            "local_path",
            col("checks_failed")[0].alias("reason_code"),
            "checks_failed",
            "record",
            current_timestamp().alias("discovered_at"),
        )
        append_to_log(
            invalid_rows.hint("rebalance"), f"{warehouse}/audit/quarantine_record"
        )
    finally:
        df.unpersist()
    return staged
