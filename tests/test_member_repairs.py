"""Renames merge split members, and partial attacker lists become whole; a second run changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_writes import folder, writable_copy
from wreckyard.plans import ingest, renames
from wreckyard.plans.renames import plan_renames


def test_rename_rules(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    catalog = spark.createDataFrame(
        [
            ("character", 1, "Old", None, day(1)), ("character", 1, "New", None, day(2)),
            ("character", 2, "Twice", None, day(1)), ("character", 3, "Twice", None, day(1)), ("character", 3, "Later", None, day(2)),
            ("character", 4, "Lost", None, day(1)), ("character", 4, None, None, day(2)),
            ("character", 5, "Unknown", None, day(1)), ("character", 5, "Known", None, day(2)),
            ("corporation", 6, "Plain", None, day(1)), ("corporation", 6, "Other", None, day(2)),
        ],
        "kind string, id long, name string, group_id long, fetched_at timestamp_ntz",
    )
    members = spark.createDataFrame(
        [(20, "Old"), (10, "New"), (30, "Twice"), (40, "Lost"), (50, "Unknown"), (60, "Plain"), (70, "old")], "id long, name string"
    )
    rows = {tuple(r) for r in plan_renames(members, catalog, "character").collect()}
    assert rows == {(20, "Old", "New", 10)}


def test_renames_reach_every_table_once(spark, folder):
    src, wh = ingest.open_warehouse(spark, folder, writable_copy(spark, folder))
    before = {n: wh.read(n).count() for n in ("killmails", "killmail_attackers")}
    changes = renames.rename_members(wh, src.catalog)
    assert changes.count() > 0
    assert {n: wh.read(n).count() for n in before} == before
    for dimension, key, label in (("pilots", "pilot_id", "pilot_name"), ("corporations", "corporation_id", "corporation_name")):
        merged = changes.where((F.col("dimension") == dimension) & (F.col("surviving_id") != F.col("member_id")))
        assert wh.read(dimension).join(merged, F.col(key) == F.col("member_id")).count() == 0
        assert wh.read(dimension).groupBy(label).count().where("count > 1").count() == 0
    pilots = wh.read("pilots").select("pilot_id", F.col("pilot_name").alias("current"))
    renamed = changes.where("dimension = 'pilots'").select(F.col("surviving_id").alias("pilot_id")).distinct()
    attackers = wh.read("killmail_attackers").join(renamed, "pilot_id", "left_semi").join(pilots, "pilot_id", "left")
    assert attackers.where("current IS NULL OR pilot_name <> current").count() == 0
    assert renames.rename_members(wh, src.catalog).count() == 0
