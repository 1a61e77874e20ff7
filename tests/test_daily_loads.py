"""Loads from JSON files day by day against a sequential model; reports over a warehouse without rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.test_writes import folder
from wreckyard import schemas
from wreckyard.plans import scheduled
from wreckyard.plans.warehouse import Warehouse
from wreckyard.session import new_run_folder
from wreckyard.sources import TableSet

NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def landed(spark, tables, names=("feed_pages", "details", "catalog")):
    landing = new_run_folder(spark, "landing-test")
    for name in names:
        tables.read(name).write.option("timestampNTZFormat", NTZ).json(f"{landing}/{name}")
    return landing


def model(spark, tables):
    """(date, added, attackers, waiting, stored) by walking all entries seen so far at the end of each date."""
    pages = sorted(tables.feed_pages.collect(), key=lambda p: (p.run_id, p.corporation_id, p.page))
    docs = {}
    flat = {(d.killmail_id, d.kill_hash): d for d in scheduled_documents(tables).collect()}
    for d in tables.details.groupBy("killmail_id", "kill_hash").agg(F.min("landed_at").alias("landed_at")).collect():
        docs[d.killmail_id, d.kill_hash] = (d.landed_at, flat[d.killmail_id, d.kill_hash])
    entries, ended = [], set()
    for p in pages:
        feed = (p.run_id, p.corporation_id)
        if p.body.strip() == "[]":
            ended.add(feed)
        body = json.loads(p.body)
        if feed in ended or not isinstance(body, list):
            continue
        for pos, e in enumerate(body):
            zkb = e.get("zkb") or {} if isinstance(e, dict) else {}
            if isinstance(e, dict) and "error" not in e and e.get("killmail_id") and zkb.get("hash") and zkb.get("totalValue") is not None:
                entries.append(((p.fetched_at, p.page, pos, *feed), (e["killmail_id"], zkb["hash"])))
    entries.sort()
    ids, hashes, rows, attackers = set(), set(), [], 0
    for day in sorted({p.fetched_at.date() for p in pages}):
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        before, attackers = len(ids), 0
        seen = [key for order, key in entries if order[0] < end]
        for key in seen:
            doc = docs.get(key)
            if doc and doc[0] < end and doc[1].reason is None and key[0] not in ids and key[1] not in hashes:
                ids.add(key[0])
                hashes.add(key[1])
                attackers += doc[1].attacker_count
        waiting = {k[0] for k in seen if not (k in docs and docs[k][0] < end) and k[0] not in ids and k[1] not in hashes}
        rows.append((day, len(ids) - before, attackers, len(waiting), len(ids)))
    return rows


def scheduled_documents(tables):
    from wreckyard.sources import flatten_details

    return flatten_details(tables.details)


def test_daily_loads_equal_a_sequential_model(spark, folder):
    tables = TableSet(spark, folder)
    landing, root = landed(spark, tables), new_run_folder(spark, "warehouse-test")
    got = [tuple(r) for r in scheduled.daily_loads(spark, landing, root).orderBy("load_date").collect()]
    assert got == model(spark, tables)
    again = [tuple(r) for r in scheduled.daily_loads(spark, landing, root).orderBy("load_date").collect()]
    assert [r[1:3] for r in again] == [(0, 0)] * len(got)
    assert again[-1][3:] == got[-1][3:]
    wh = Warehouse(spark, root)
    ledger = wh.read("killmail_tracker")
    assert ledger.groupBy("killmail_id").count().where("count > 1").count() == 0
    assert wh.read("killmails").join(ledger.where("is_processed"), "killmail_id", "left_anti").count() == 0


def test_a_table_survives_any_interruption_of_its_replacement(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    rows = lambda name: spark.createDataFrame([(1, name, None)], schemas.SHIPS)
    names = lambda: [r.ship_name for r in Warehouse(spark, str(tmp_path)).read("ships").collect()]
    wh.replace("ships", rows("old"))
    rename, calls = wh._rename, []
    for fails_at in (1, 2):
        def failing(old, new, fails_at=fails_at):
            calls.append(old)
            if len(calls) == fails_at:
                raise OSError("storage is away")
            rename(old, new)

        calls.clear()
        monkeypatch.setattr(wh, "_rename", failing)
        with pytest.raises(OSError):
            wh.replace("ships", rows("new"))
        assert names() == ["old"]
    monkeypatch.setattr(wh, "_rename", rename)
    wh.replace("ships", rows("new"))
    assert names() == ["new"]
