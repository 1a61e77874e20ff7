"""Column expressions on small hand-built values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wreckyard.functions import elapsed_days, isk_label, parse_event_time, period_label


@pytest.mark.parametrize("text,expected", [
    ("2025-01-02T20:15:00Z", dt.datetime(2025, 1, 2, 20, 15)),
    ("2025-1-02T20:15:00Z", None),
    ("2025-01-02T20:15:00.5Z", None),
    ("2025-02-30T00:00:00Z", None),
    ("2025-01-02 20:15:00", None),
    (None, None),
])
def test_parse_event_time(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_event_time(F.col("t")).alias("v")).first()
    assert row.v == expected


@pytest.mark.parametrize("value,with_t,label", [
    ("500", False, "0.50K"),
    ("999999", False, "1000.00K"),
    ("1500000", False, "1.50M"),
    ("2950000000000", False, "2950.00B"),
    ("2950000000000", True, "2.95T"),
    ("39990000000", True, "39.99B"),
    ("0", False, "0.00K"),
])
def test_isk_label(spark, value, with_t, label):
    df = spark.createDataFrame([(Decimal(value),)], "v decimal(30,2)")
    assert df.select(isk_label(F.col("v"), with_t).alias("l")).first().l == label


def test_elapsed_days_counts_whole_24_hour_periods(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 23), dt.datetime(2025, 1, 3, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(elapsed_days(F.col("a"), F.col("b")).alias("d")).first().d == 1


def test_period_label(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 23), dt.datetime(2025, 1, 3, 1)), (None, dt.datetime(2025, 1, 3))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r.p for r in df.select(period_label(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == ["2025-01-01 à 2025-01-03", "N/A"]


def test_lookup_by_name_is_exact(spark):
    from wreckyard.plans.warehouse import lookup_by_name

    dim = spark.createDataFrame([(1, "Alpha"), (2, "alpha"), (3, " Alpha"), (4, "Beta")], "id bigint, name string")
    names = spark.createDataFrame([("Alpha",), ("Alpha",), (None,), ("Gamma",)], "name string")
    assert sorted(r.id for r in lookup_by_name(dim, names).collect()) == [1]
    assert sorted(r.id for r in lookup_by_name(dim, ["alpha", "Beta"]).collect()) == [2, 4]


def test_wall_clock_ignores_the_process_time_zone(spark):
    import os
    import time

    from wreckyard.functions import wall_clock

    moment = dt.datetime(2025, 3, 26, 0, 0)
    old = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        got = spark.range(1).select(wall_clock(moment).alias("t")).first().t
    finally:
        if old is None:
            os.environ.pop("TZ")
        else:
            os.environ["TZ"] = old
        time.tzset()
    assert got == moment
