"""Jobs that write: reruns change nothing, repairs stick, deletes cascade, publishing replaces."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from wreckyard.operators import monthly as month_ops
from wreckyard.plans import ingest, reports
from wreckyard.plans.warehouse import Warehouse
from wreckyard.session import new_run_folder
from wreckyard.sources import TableSet


def writable_copy(spark, folder):
    """A fresh warehouse migrated from the stored tables of ``folder``."""
    return Warehouse.import_tables(TableSet(spark, folder), new_run_folder(spark, "warehouse-test")).root


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_rescan_rerun_stores_nothing_new(spark, folder):
    src, wh = ingest.open_warehouse(spark, folder, writable_copy(spark, folder))
    first = ingest.run_ingest(src, wh).accepted.count()
    assert first > 0
    rejects = wh.read("ingest_rejects").count()
    assert ingest.run_ingest(src, wh).accepted.count() == 0
    assert wh.read("ingest_rejects").count() == rejects
    facts = wh.read("killmails")
    assert facts.count() == src.killmails.count() + first
    assert facts.groupBy("killmail_id").count().where("count > 1").count() == 0
    assert facts.groupBy("kill_hash").count().where("count > 1").count() == 0


def test_rescan_writes_attackers_of_every_new_fact(spark, folder):
    src, wh = ingest.open_warehouse(spark, folder, writable_copy(spark, folder))
    result = ingest.run_ingest(src, wh)
    expected = result.accepted.agg(F.sum("attacker_rows")).first()[0] or 0
    stored = wh.read("killmail_attackers").join(result.accepted.select("killmail_id"), "killmail_id", "left_semi")
    assert stored.count() == expected
    rejects = wh.read("ingest_rejects")
    assert rejects.where(F.col("reason").isNull()).count() == 0


def test_publishing_a_period_again_replaces_it(spark, folder):
    t = TableSet(spark, folder)
    out = new_run_folder(spark, "reports-test")
    cards = month_ops.monthly_cards(t.killmails)
    reports.publish_cards(cards, out)
    reports.publish_cards(cards.where(F.col("month") == "2025-01"), out)
    published = spark.read.parquet(f"{out}/cards.parquet")
    assert published.count() == cards.count()
    assert published.groupBy("period").count().where("count > 1").count() == 0
    catalog = reports.report_catalog(spark, out).collect()
    periods = [r.period for r in catalog]
    assert periods == sorted(periods, reverse=True)
    assert all(r.label == r.period[:7] for r in catalog)


def test_leaderboard_report_republishes_in_place(spark, folder):
    t = TableSet(spark, folder)
    out = new_run_folder(spark, "leaderboard-test")
    first = reports.publish_loss_ranking(t, out)
    again = reports.publish_loss_ranking(t, out)
    names = sorted((r.name, r.type) for r in again.collect())
    assert names == sorted((r.name, r.type) for r in first.collect())
    assert names == [
        ("chart_points", "section"), ("ranking_totals", "section"), ("top_30d", "chart"), ("top_all_time", "chart"),
        ("top_players_30d", "section"), ("top_players_all_time", "section"), ("top_players_trend", "section"),
    ]
    top = spark.read.parquet(f"{out}/top_players_all_time.parquet")
    assert top.count() == leaderboards_top(spark, folder).count()
    charts = spark.read.parquet(f"{out}/charts.parquet").collect()
    assert sorted(r.chart for r in charts) == ["top_30d", "top_all_time"]


def test_leaderboards_of_two_ships_lie_side_by_side(spark, folder):
    out = new_run_folder(spark, "leaderboard-test")
    both = {tuple(r) for r in reports.publish_leaderboards(spark, folder, out).collect()}
    day = dt.date(2025, 3, 1)
    reports.publish_leaderboards(spark, folder, out, ("Veyra",), day)
    again = {tuple(r) for r in reports.publish_leaderboards(spark, folder, out, ("Veyra",)).collect()}
    assert again == {r for r in both if r[0] == "Veyra"} and len(again) < len(both)
    trend = [r for r in again if r[1] == "trend"]
    assert {(r[3], r[5]) for r in trend} >= {(1, "2024-05"), (12, "2025-04")}
    listed = [(r.ship_name, r.period) for r in reports.report_catalog(spark, out).collect()]
    assert listed == [("Mobile Salvage Beacon", "2025-04-25"), ("Veyra", "2025-04-25"), ("Veyra", "2025-03-01")]


def leaderboards_top(spark, folder):
    from wreckyard.plans import leaderboards

    return leaderboards.top_players_all_time(spark, folder)
