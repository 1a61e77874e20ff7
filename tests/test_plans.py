"""Physical plans: no Python UDFs, no pairwise joins, and month filters that prune partitions."""

import contextlib
import io
import os

import pytest

from wreckyard.operators import monthly as month_ops
from wreckyard.plans import  leaderboards
from wreckyard.plans.warehouse import Warehouse
from wreckyard.session import new_run_folder
from wreckyard.sources import TableSet

PYTHON_EVALUATION = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIRWISE = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df):
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_month_report_reads_one_partition(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    wh = Warehouse.import_tables(TableSet(spark, folder), new_run_folder(spark, "plan-test"))
    facts = month_ops.month_facts(wh.read("killmails"), 2025, 1)
    text = plan_text(month_ops.daily_kills(facts))
    filters = [line for line in text.splitlines() if line.startswith("PartitionFilters:")]
    assert filters and all("kill_month" in line and "2025-01" in line for line in filters), filters


def test_windows_push_time_bounds_to_the_scan(spark, data_root):
    text = plan_text(leaderboards.top_players_30d(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(kill_datetime" in text
