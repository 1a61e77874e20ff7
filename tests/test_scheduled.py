"""The first load equals an ingest of the same tables; a second nightly update changes nothing."""

from pyspark.sql import functions as F

from tests.test_writes import folder, writable_copy
from wreckyard.plans import ingest, scheduled
from wreckyard.plans.warehouse import Warehouse
from wreckyard.session import new_run_folder
from wreckyard.sources import TableSet


def test_first_load_from_json_files(spark, folder):
    tables, landing = TableSet(spark, folder), new_run_folder(spark, "landing-test")
    for name in ("feed_pages", "details", "catalog"):
        tables.read(name).repartition(3).write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(f"{landing}/{name}")
    root = new_run_folder(spark, "warehouse-test")
    stored = scheduled.first_load(spark, landing, root)
    direct = ingest.run_ingest(tables, Warehouse(spark, new_run_folder(spark, "warehouse-test"))).accepted
    assert stored.count() > 0
    assert stored.exceptAll(direct.select(*stored.columns)).count() == 0 == direct.select(*stored.columns).exceptAll(stored).count()
    wh = Warehouse(spark, root)
    assert wh.read("killmails").count() == stored.count()
    assert wh.read("killmail_attackers").count() == stored.agg(F.sum("attacker_rows")).first()[0]
    assert scheduled.first_load(spark, landing, root).count() == 0


def test_second_nightly_update_changes_nothing(spark, folder):
    root, out = writable_copy(spark, folder), new_run_folder(spark, "reports-test")
    before = {n: Warehouse(spark, root).read(n).count() for n in ("killmails", "killmail_attackers")}
    first = {r.month: r for r in scheduled.nightly_update(spark, folder, root, out).collect()}
    wh = Warehouse(spark, root)
    assert wh.read("killmails").count() == before["killmails"] + sum(r.added for r in first.values())
    assert wh.read("killmail_attackers").count() == before["killmail_attackers"] + sum(r.attackers_added for r in first.values())
    assert spark.read.parquet(f"{out}/manifest.parquet").where("period = '2025-03'").count() > 0
    second = {r.month: r for r in scheduled.nightly_update(spark, folder, root, out).collect()}
    assert all(r.added == r.attackers_added == r.corporations_filled == 0 for r in second.values())
    assert {m: r[4:] for m, r in second.items()} == {m: r[4:] for m, r in first.items()}
