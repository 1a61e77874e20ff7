"""Steps that several later ones need run once, and small results are not joined by shuffling large tables."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from wreckyard import defaults, schemas
from wreckyard.plans import ingest as ingest_plans
from wreckyard.plans.ingest import apply_ingest, plan_ingest, plan_ledger, plan_since_watermark
from wreckyard.plans.reports import KEY, monthly_report, refresh_reports
from wreckyard.plans.warehouse import Warehouse
from wreckyard.sources import Landing

T0 = dt.datetime(2025, 1, 1)


def landed(spark, kills, corporation=7):
    """One made-up feed page with ``kills`` and their documents."""
    body = json.dumps([{"killmail_id": k, "zkb": {"hash": f"h{k}", "totalValue": k}} for k in kills])
    pages = spark.createDataFrame([(1, 7, 1, T0, body)], schemas.FEED_PAGES)
    rows = [(k, f"h{k}", "2025-01-01T00:00:00Z", 3, (4, corporation, 9), [(5, 7, True, None)], T0) for k in kills]
    return pages, spark.createDataFrame(rows, schemas.DETAILS), spark.createDataFrame([], schemas.CATALOG)


def warehouse(spark, tmp_path, kills):
    """A warehouse that has ``kills`` stored."""
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    apply_ingest(wh, plan_ingest(*landed(spark, kills), wh.read("killmails"), 7))
    return wh


def ids(frame):
    return sorted(r.killmail_id for r in frame.select("killmail_id").collect())


def test_early_stop_searches_the_stored_kills_once(spark, tmp_path):
    facts = warehouse(spark, tmp_path, [10]).read("killmails")
    plan = plan_since_watermark(*landed(spark, [30, 20, 10]), facts, 7, dt.datetime(2024, 1, 1))
    assert ids(plan.accepted) == [20, 30]
    for frame in (plan.entries, plan.unknown, plan.paired, plan.accepted, plan.attackers):
        assert not set(frame.inputFiles()) & set(facts.inputFiles())


def test_ledger_searches_the_stored_kills_once(spark, tmp_path):
    facts = warehouse(spark, tmp_path, [10]).read("killmails")
    pages, details, catalog = landed(spark, [10, 20])
    ledger = plan_ledger(plan_ingest(pages, details, catalog, facts, 7), details)
    assert sorted((r.killmail_id, r.status) for r in ledger.collect()) == [(10, "known"), (20, "stored")]
    assert not set(ledger.inputFiles()) & set(facts.inputFiles())


def test_a_load_with_ledger_works_out_names_and_accepted_kills_once(spark, tmp_path, monkeypatch):
    pages, details, _ = landed(spark, [10, 20])
    details = details.unionByName(details.withColumn("landed_at", F.lit(T0 + dt.timedelta(days=1)).cast("timestamp_ntz")))
    catalog = spark.createDataFrame([("corporation", 7, defaults.HOME_CORPORATION, None, T0), ("character", 5, None, None, T0)], schemas.CATALOG)
    wh, folders = Warehouse.create(spark, str(tmp_path / "warehouse")), {}
    wh.append("pilots", spark.createDataFrame([(1, defaults.UNKNOWN), (2, None)], schemas.PILOTS))
    reads = lambda rows: {file.split("/")[-2].rpartition("-")[0] for file in rows.inputFiles()}
    for name in ("add_members", "ids_by_name"):
        call = getattr(wh, name)
        monkeypatch.setattr(wh, name, lambda dimension, names=None, call=call, name=name: (names is not None and folders.update({(name, dimension): reads(names)}), call(dimension, names))[1])
    plan_of_ledger = ingest_plans.plan_ledger
    monkeypatch.setattr(ingest_plans, "plan_ledger", lambda plan, docs: (folders.update(ledger=reads(plan.accepted)), plan_of_ledger(plan, docs))[1])
    _, result, ledger = ingest_plans.ingest_with_ledger(Landing(pages, details, catalog, None), wh)
    assert folders["ledger"] == {"accepted"}
    for name in ("add_members", "ids_by_name"):
        assert folders[name, "pilots"] == {"pilot_names"} and folders[name, "corporations"] == {"corporation_names"}
    assert sorted((r.killmail_id, r.status) for r in ledger.collect()) == [(10, "stored"), (20, "stored")]
    assert ids(result.accepted) == ids(wh.read("killmails")) == ids(wh.read("killmail_attackers")) == [10, 20]
    assert {(r.pilot_id, r.pilot_name) for r in wh.read("killmail_attackers").collect()} == {(1, defaults.UNKNOWN)}
