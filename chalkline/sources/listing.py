"""Paginated folder listing, with very large folders split across tasks.

POSIX folders are streamed. Object stores return names in sorted order and can resume after any name, so each
task lists a limited number of pages and returns the rest of its folder as name ranges for other tasks.
"""

import importlib.util
import os
import sys
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGES_PER_TASK = 200


class Page(NamedTuple):
    """A page of folder entries keyed by name (subfolder names end in a slash), and whether more pages follow."""

    entries: dict[str, fs.FileInfo]
    has_more: bool


class NameRange(NamedTuple):
    """A range of names from ``after`` (exclusive) to ``until`` (inclusive); ``None`` means no upper bound."""

    after: str = ""
    until: str | None = None


# A factory that connects to a store and returns a ``list_page(folder, after, size)`` function.
PageLister = Callable[[], Callable[[str, str, int], Page]]


def s3_page_lister(client_factory: Callable) -> PageLister:
    """Return a lister backed by S3 ``ListObjectsV2``. ``client_factory`` creates the client inside each task."""

    def open_lister() -> Callable[[str, str, int], Page]:
        client = client_factory()

        def list_page(folder: str, after: str, size: int) -> Page:
            bucket, _, prefix = f"{folder.rstrip('/')}/".partition("/")
            start_args = {"StartAfter": prefix + after} if prefix + after else {}
            response = client.list_objects_v2(
                Bucket=bucket, Prefix=prefix, Delimiter="/", MaxKeys=size, **start_args
            )
            entries = {}
            for item in response.get("Contents", []):
                key = item["Key"]
                metadata = {"size": item["Size"], "mtime": item["LastModified"]}
                entries[key.removeprefix(prefix)] = fs.FileInfo(
                    f"{bucket}/{key}", fs.FileType.File, **metadata
                )
            for key in (item["Prefix"] for item in response.get("CommonPrefixes", [])):
                entries[key.removeprefix(prefix)] = fs.FileInfo(
                    f"{bucket}/{key[:-1]}", fs.FileType.Directory
                )
            return Page(entries, response["IsTruncated"])

        return list_page

    return open_lister


def page_lister(file_system: fs.FileSystem) -> PageLister | None:
    """Return a resumable lister, or ``None`` if unsupported. S3 requires ``boto3`` because Arrow cannot resume."""
    if file_system.type_name == "s3" and importlib.util.find_spec("boto3"):
        return s3_page_lister(lambda: importlib.import_module("boto3").client("s3"))
    return None


def split_name_range(remaining: NameRange, listed: list[str]) -> list[NameRange]:
    """Split a range at keys formed from a prefix of its lower bound plus a character from the ``listed`` names.

    The split points only estimate the key distribution, but every name falls into exactly one subrange.
    """
    prefix = os.path.commonprefix(listed)
    alphabet = set("".join(listed))
    bounds = sorted(
        {
            remaining.after[:length] + char
            for length in range(len(prefix) + 1)
            for char in alphabet
        }
    )
    bounds = [
        key
        for key in bounds
        if remaining.after < key
        and (remaining.until is None or key < remaining.until)
        and "/" not in key
    ]
    return list(map(NameRange, [remaining.after, *bounds], [*bounds, remaining.until]))


def iter_range_pages(
    list_page: Callable[[str, str, int], Page],
    folder: str,
    names: NameRange,
    size: int,
    pages: int,
) -> Iterator[list[fs.FileInfo] | list[NameRange]]:
    """Yield up to ``pages`` pages of folder entries in the range ``names``, then any subranges left to list."""
    after, page_start_names = names.after, []
    for _ in range(pages):
        page = list_page(folder, after, size)
        page_names = sorted(
            name for name in page.entries if names.until is None or name <= names.until
        )
        yield [page.entries[name] for name in page_names]
        if not page.has_more or len(page_names) < len(page.entries):
            return
        if not page_names:
            raise OSError(f"the listing of {folder} does not get past {after!r}")
        after = page_names[-1]
        page_start_names.append(page_names[0])
    yield split_name_range(NameRange(after, names.until), page_start_names + page_names)


def iter_folder_pages(
    file_system: fs.FileSystem, folder: str, size: int
) -> Iterator[list[fs.FileInfo]]:
    """Yield all pages of a non-resumable listing. Non-POSIX listings are fetched in full, an Arrow limitation."""
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            while page := [entry.path for entry in islice(entries, size)]:
                yield file_system.get_file_info(page)
    else:
        entries = iter(file_system.get_file_info(fs.FileSelector(folder)))
        while page := list(islice(entries, size)):
            yield page
