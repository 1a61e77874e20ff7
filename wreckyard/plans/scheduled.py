"""Whole runs of an installation: the first load, daily loads and the nightly update."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckyard import defaults, schemas
from wreckyard.operators.monthly import monthly_cards
from wreckyard.plans.backfill import repair_attackers, repair_corporations
from wreckyard.plans.ingest import ACCEPTED_COLUMNS, ingest_with_ledger, open_warehouse, run_ingest
from wreckyard.plans.reports import publish_monthly
from wreckyard.plans.warehouse import Warehouse
from wreckyard.session import configure, new_run_folder
from wreckyard.sources import read_landing_json
from wreckyard.sources.details import DETAIL_KEY


def record_corrupt(wh: Warehouse, corrupt: DataFrame) -> None:
    """Keep documents that are no valid JSON in the table ``corrupt_details``, each once."""
    if wh.has("corrupt_details"):
        corrupt = corrupt.join(wh.read("corrupt_details").select("file", "line"), ["file", "line"], "left_anti")
    wh.append("corrupt_details", wh.stage(corrupt, "corrupt_details"))


def first_load(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Create the warehouse and load every usable kill from landed JSON files.

    ``landing`` holds the folders ``feed_pages``, ``details`` and ``catalog`` of JSON lines.
    Every warehouse table exists afterwards, even without a kill to load. Returns the kills
    stored; a second run stores nothing new.
    """
    wh, src = Warehouse.create(configure(spark), warehouse), read_landing_json(spark, landing)
    _, result, _ = ingest_with_ledger(src, wh)
    record_corrupt(wh, src.corrupt)
    return result.accepted.select(*ACCEPTED_COLUMNS)


def daily_loads(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Take up what landed as JSON files since the last load, as one load at the end of each fetch date.

    A load sees the pages fetched and documents landed by the end of its date, and stores what
    isn't stored yet; entries without a document wait for a later load. However many dates a
    run catches up with, they are one pass over the landing: each entry belongs to the first
    load that has both the entry and its document. Creates the warehouse if it is missing.

    Returns for each ``load_date``: ``added``, the kills it stored; ``attackers_added``;
    ``waiting``, ids of valid entries whose document had not landed; ``stored``, all kills after it.
    """
    wh, src = Warehouse.create(configure(spark), warehouse), read_landing_json(spark, landing)
    days = sorted(r.day for r in src.feed_pages.select(F.to_date("fetched_at").alias("day")).where("day IS NOT NULL").distinct().collect())
    loads = spark.createDataFrame(list(enumerate(days)), "load int, load_date date")
    if not days:
        return loads.select("load_date", *[F.lit(0).cast("bigint").alias(c) for c in ("added", "attackers_added", "waiting", "stored")])
    dates = F.array(*map(F.lit, days))
    load_of = lambda time: F.size(F.filter(dates, lambda day: day < F.to_date(time)))
    src, before = src.until(days[-1]), wh.read("killmails").count()
    plan, result, _ = ingest_with_ledger(src, wh, load_of)
    record_corrupt(wh, src.corrupt)

    added = result.accepted.select("killmail_id", "kill_hash", "attacker_rows", F.col("feed_seq.load").alias("load"))
    figures = added.groupBy("load").agg(F.count("*").alias("added"), F.sum("attacker_rows").alias("attackers_added"))
    landed = src.details.groupBy(*DETAIL_KEY).agg(load_of(F.min("landed_at")).alias("landed"))
    seen = plan.entries.where("NOT known").groupBy(*DETAIL_KEY).agg(load_of(F.min("fetched_at")).alias("begin"))
    waits = (
        seen.join(landed, DETAIL_KEY, "left")
        .join(added.select("killmail_id", F.col("load").alias("id_stored")), "killmail_id", "left")
        .join(added.select("kill_hash", F.col("load").alias("hash_stored")), "kill_hash", "left")
        .select("killmail_id", "begin", F.coalesce(F.least("landed", "id_stored", "hash_stored"), F.lit(len(days))).alias("end"))
    )
    rows = loads.join(figures, "load", "left").join(waiting_at(waits), "load", "left").select(
        "load", "load_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("added", "attackers_added", "waiting")]
    )
    # One row for each date from here on.
    so_far = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "load_date", "added", "attackers_added", F.sum("waiting").over(so_far).alias("waiting"), (F.sum("added").over(so_far) + before).alias("stored")
    )


def waiting_at(waits: DataFrame) -> DataFrame:
    """By how much the number of waiting ids changes with each load.

    ``waits`` has spans of loads (``begin`` up to, but without, ``end``) for each
    ``killmail_id``. Spans of one id that overlap count once.
    """
    earlier = Window.partitionBy("killmail_id").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    rest = waits.where("begin < end").withColumn("begin", F.greatest("begin", F.max("end").over(earlier))).where("begin < end")
    changes = F.explode(F.array(F.struct(F.col("begin").alias("load"), F.lit(1).alias("n")), F.struct(F.col("end").alias("load"), F.lit(-1).alias("n"))))
    return rest.select(changes.alias("change")).groupBy("change.load").agg(F.sum("change.n").alias("waiting"))


def nightly_update(
    spark: SparkSession, landing: str, warehouse: str, reports: str | None = None, run_date: dt.date = defaults.AS_OF
) -> DataFrame:
    """Load new kills, repair stored gaps and publish the report of the month before ``run_date``.

    Returns one row per stored month: what this run added and filled, and the month's
    kills, losses and their values after it. The report goes to the folder ``reports``.
    """
    src, wh = open_warehouse(spark, landing, warehouse)
    loaded = run_ingest(src, wh)
    repaired = repair_attackers(wh, src.details, src.catalog)
    filled = repair_corporations(wh, src.details, src.catalog).where("filled")
    last_month = run_date.replace(day=1) - dt.timedelta(days=1)
    publish_monthly(wh, reports or new_run_folder(spark, "reports"), last_month.year, last_month.month)

    kinds = ["added", "attackers_added", "corporations_filled"]
    changes = None
    for kind, rows in zip(kinds, (loaded.accepted, loaded.attackers.select("killmail_id").unionByName(repaired.select("killmail_id")), filled), strict=True):
        counts = rows.groupBy("killmail_id").agg(F.count("*").alias("n")).select("killmail_id", *[(F.col("n") if k == kind else F.lit(0)).alias(k) for k in kinds])
        changes = counts if changes is None else changes.unionByName(counts)
    facts = wh.read("killmails")
    by_month = facts.select("killmail_id", F.col(schemas.MONTH_PARTITION).alias("month")).join(changes, "killmail_id").groupBy("month").agg(*[F.sum(k).alias(k) for k in kinds])
    cards = monthly_cards(facts).select("month", "kills", "losses", "destroyed_value", "lost_value")
    return cards.join(by_month, "month", "left").select(
        "month", *[F.coalesce(k, F.lit(0)).cast("bigint").alias(k) for k in kinds], "kills", "losses", "destroyed_value", "lost_value"
    )
