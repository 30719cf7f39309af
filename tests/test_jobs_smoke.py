"""Every report job runs on the smallest exports and keeps a stable schema."""

import inspect
import os

import pytest

from ledgerline import jobs

JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == "ledgerline.jobs"
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, data_root, name):
    source = os.path.join(data_root, "sf0.001")
    df = getattr(jobs, name)(spark, source)
    assert df.count() >= 0
    assert df.columns == getattr(jobs, name)(spark, source).columns
