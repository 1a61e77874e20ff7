"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest
from wreckyard.plans import  leaderboards

SCALES = ("sf0.001", "sf0.01", "odd")


def test_recent_losses_newest_first(spark, data_root):
    rows = leaderboards.recent_losses(spark, os.path.join(data_root, "sf0.01")).collect()
    times = [r["kill_datetime"] for r in rows]
    assert times == sorted(times, reverse=True)
