"""Tests for resumable, paginated listing against a fake object store."""

import os
import sys
from datetime import UTC, datetime
from pathlib import Path

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark import TaskContext, cloudpickle

from chalkline.sources import landing, listing
from chalkline.sources.listing import NameRange, Page
from tests.tables import collect_sorted, write_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeS3Client:
    """Serve ``ListObjectsV2`` from local disk and track the number of keys returned in one counter file per task."""

    def __init__(self, counter_dir):
        self.tally = Path(counter_dir, str(TaskContext.get().taskAttemptId()))

    def list_objects_v2(self, **request):
        keys = sorted(
            entry.path[1:] + "/" * entry.is_dir()
            for entry in os.scandir("/" + request["Prefix"])
        )
        keys = [key for key in keys if key > request["StartAfter"]]
        page = keys[: request["MaxKeys"]]
        now = datetime.now(UTC)
        with self.tally.open("a") as counter_file:
            counter_file.write("." * len(page))
        files = [key for key in page if not key.endswith("/")]
        return {
            "Contents": [
                {"Key": key, "Size": os.path.getsize(f"/{key}"), "LastModified": now}
                for key in files
            ],
            "CommonPrefixes": [{"Prefix": key} for key in page if key.endswith("/")],
            "IsTruncated": len(page) < len(keys),
        }


@hypothesis_settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    names=st.sets(st.text("ab0é.", min_size=1, max_size=5), max_size=60),
    size=st.integers(1, 4),
)
def test_ranges_cover_every_name_exactly_once(names, size):
    def list_page(folder, after, size):
        remaining = sorted(name for name in names if name > after)
        return Page({name: name for name in remaining[:size]}, len(remaining) > size)

    pending_ranges, listed_names = [NameRange()], []
    while pending_ranges:
        for page in listing.iter_range_pages(
            list_page, "folder", pending_ranges.pop(), size, pages=2
        ):
            for item in page:
                (
                    pending_ranges if isinstance(item, NameRange) else listed_names
                ).append(item)
    assert sorted(listed_names) == sorted(names)


def test_object_store_folder_listing_is_split_across_tasks(
    spark, tmp_path, monkeypatch
):
    files = {f"games/part-{i:03}.csv": "x" * (i % 7) for i in range(600)}
    folder = write_files(
        tmp_path / "zone",
        files | {"games/part-3/deep": "", "games/über": "ü", "_top": "t"},
    )
    expected = [
        collect_sorted(job(spark, folder))
        for job in (landing.file_manifest, landing.landing_zone_usage)
    ]

    counter_dir = write_files(tmp_path / "tally", {"none": ""})
    monkeypatch.setattr(
        listing,
        "page_lister",
        lambda _: listing.s3_page_lister(lambda: FakeS3Client(counter_dir)),
    )
    monkeypatch.setattr(listing, "PAGES_PER_TASK", 4)
    monkeypatch.setattr(landing, "BATCH_ROWS", 30)
    assert [
        collect_sorted(job(spark, folder))
        for job in (landing.file_manifest, landing.landing_zone_usage)
    ] == expected
    assert landing.list_files(spark, f"{folder}/games", recursive=False).count() == 601
    assert max(path.stat().st_size for path in Path(counter_dir).iterdir()) < 600
