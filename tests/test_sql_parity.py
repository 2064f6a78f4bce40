"""Check that each job with a reference SQL query returns the same results as that query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from chalkline.__main__ import JOB_MODULES
from tests.tables import (
    MEDIUM_SAMPLE,
    assert_matches_sql,
    write_messy_tables,
    write_tables,
)

PACKAGES = sorted({Path(module.__file__).parent for module in JOB_MODULES})
SQL_FILES = {
    path.stem: path
    for package in PACKAGES
    for path in sorted(package.glob("sql/*.sql"))
}
JOBS = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if name in SQL_FILES and getattr(job, "__module__", None) == module.__name__
}


@pytest.fixture(scope="module")
def messy(tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", SQL_FILES)
def test_job_matches_sql_on_sample_messy_and_empty_tables(spark, messy, empty, name):
    def assert_parity(data_dir):
        assert_matches_sql(
            JOBS[name](spark, data_dir), SQL_FILES[name].read_text("utf-8"), data_dir
        )

    # These small inputs leave most cores idle, so run the three comparisons concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_parity, [MEDIUM_SAMPLE, messy, empty]))
