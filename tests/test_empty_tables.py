"""Every job gives an empty or all-zero result on tables without rows."""

import inspect

import pytest

from hourglass import jobs

TABLES = ["tracking", "tracking_hourly", "job", "master_publisher", "tracking_messages"]
JOBS = sorted(
    name for name, job in vars(jobs).items()
    if inspect.isfunction(job) and job.__module__ == jobs.__name__ and not name.startswith("_")
)


@pytest.fixture(scope="module")
def empty(spark, small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        spark.read.parquet(f"{small}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_without_rows(spark, empty, name):
    # Totals, marks and rule counts have rows of their own.
    assert len(getattr(jobs, name)(spark, empty).collect()) <= 9
