"""Jobs over the landed inputs: feed elements, documents, catalog and name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard import defaults
from wreckyard.operators import feed as feed_ops
from wreckyard.operators import names as name_ops
from wreckyard.operators.warehouse import time_bounds
from wreckyard.session import configure
from wreckyard.sources import (
    TableSet,
    dedupe_details,
    explode_attackers as _explode_attackers,
    flatten_details as _flatten_details,
    read_catalog as _read_catalog,
    read_feed as _read_feed,
)
from wreckyard.functions import parse_event_time, wall_clock
from wreckyard.sources.details import DETAIL_KEY


def _tables(spark: SparkSession, path: str) -> TableSet:
    configure(spark)
    return TableSet(spark, path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """One row per element of every landed feed page; an error page is one row at position 0."""
    return _read_feed(_tables(spark, path).feed_pages).select(
        "run_id", "corporation_id", "page", "pos", "is_object", "has_error", "error",
        "killmail_id", "kill_hash", "total_value",
    )


def validate_feed(spark: SparkSession, path: str) -> DataFrame:
    """Every feed element with its first rejection reason (null when valid)."""
    elements = _read_feed(_tables(spark, path).feed_pages)
    return feed_ops.validate_feed(elements).select("run_id", "corporation_id", "page", "pos", "killmail_id", "reason")


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Current catalog entry per kind and id."""
    return _read_catalog(_tables(spark, path).catalog)


def flatten_details(spark: SparkSession, path: str) -> DataFrame:
    """Documents to typed fact columns with a rejection reason."""
    return _flatten_details(_tables(spark, path).details).select(
        "killmail_id", "kill_hash", "kill_datetime", "solar_system_id", "victim_character_id",
        "victim_corporation_id", "ship_type_id", "attacker_count", "reason",
    )


def explode_attackers(spark: SparkSession, path: str) -> DataFrame:
    """One row per attacker of every deduplicated document."""
    return _explode_attackers(dedupe_details(_tables(spark, path).details))


def classify_kills(spark: SparkSession, path: str) -> DataFrame:
    """KILL or LOSS per document by the victim's corporation."""
    t = _tables(spark, path)
    return name_ops.classify_kills(t.details, name_ops.home_corporation_id(t.feed_pages, t.catalog))


def resolve_names(spark: SparkSession, path: str) -> DataFrame:
    """Name of every id the documents reference, ``Unknown`` where the catalog has none."""
    t = _tables(spark, path)
    return name_ops.resolve_names(t.details, t.catalog)


def resolve_ship_type(spark: SparkSession, path: str) -> DataFrame:
    """Ship and group name of each victim ship type id."""
    t = _tables(spark, path)
    return name_ops.resolve_ship_type(t.details, t.catalog)


def catalog_misses(spark: SparkSession, path: str) -> DataFrame:
    """Referenced ids the catalog cannot name: the next lookup fetch."""
    t = _tables(spark, path)
    return name_ops.catalog_misses(t.details, t.catalog)


# -- feed diagnostics -----------------------------------------------------------


def _entries(t: TableSet) -> DataFrame:
    """Valid entries of all pages."""
    return feed_ops.valid_entries(_read_feed(t.feed_pages).where(F.col("pos") > 0))


def new_killmails(spark: SparkSession, path: str) -> DataFrame:
    """Valid entries whose id and hash are unseen and not claimed by an earlier accepted entry."""
    t = _tables(spark, path)
    fresh = feed_ops.drop_known(_entries(t), t.killmails)
    return feed_ops.first_accepted(fresh).select(
        "killmail_id", "kill_hash", "total_value", "run_id", "corporation_id", "page", "pos"
    )


def attach_details(spark: SparkSession, path: str) -> DataFrame:
    """New entries with whether a detail of equal id and hash has landed, and when first."""
    t = _tables(spark, path)
    fresh = feed_ops.first_accepted(feed_ops.drop_known(_entries(t), t.killmails)).select(*DETAIL_KEY)
    landed = (
        t.details.join(fresh, DETAIL_KEY, "left_semi")
        .groupBy(*DETAIL_KEY)
        .agg(F.min("landed_at").alias("first_landed_at"))
    )
    return fresh.join(landed, DETAIL_KEY, "left").select(
        *DETAIL_KEY,
        F.col("first_landed_at").isNotNull().alias("has_detail"),
        "first_landed_at",
    )


def limit_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages the rescan reads."""
    return feed_ops.limit_pages(_tables(spark, path).feed_pages, defaults.MAX_FEED_PAGES)


def ingest_stats(spark: SparkSession, path: str) -> DataFrame:
    """Per page read by the rescan: valid, known and invalid counts, plus a total row."""
    t = _tables(spark, path)
    pages = feed_ops.limit_pages(t.feed_pages, defaults.MAX_FEED_PAGES)
    return feed_ops.page_stats(pages, _read_feed(t.feed_pages), t.killmails).select(
        "run_id", "corporation_id", "page", "valid", "known", "invalid"
    )


def value_mismatches(spark: SparkSession, path: str) -> DataFrame:
    """Stored kills whose value differs from a value the feed reported."""
    t = _tables(spark, path)
    return feed_ops.value_mismatches(_entries(t), t.killmails).select(
        "killmail_id", "stored_value", "differing_entries", "min_feed_value", "max_feed_value"
    )


def newest_stored(killmails: DataFrame):
    """The watermark: newest stored event time (one scalar), or None when empty."""
    return time_bounds(killmails).first()["newest"]


def late_entries(spark: SparkSession, path: str) -> DataFrame:
    """New entries whose kill is at or before the newest stored kill.

    These are the rows an early-stop ingest by watermark never loads.
    """
    t = _tables(spark, path)
    watermark = newest_stored(t.killmails)
    fresh = feed_ops.drop_known(_entries(t), t.killmails)
    carried = fresh.groupBy(*DETAIL_KEY).agg(F.min("fetched_at").alias("first_fetched"))
    timed = (
        t.details.join(carried.select(*DETAIL_KEY), DETAIL_KEY, "left_semi")
        .select(*DETAIL_KEY, "landed_at", parse_event_time(F.col("killmail_time")).alias("kill_datetime"))
        .where(F.col("kill_datetime").isNotNull())
        .groupBy(*DETAIL_KEY)
        .agg(F.min_by("kill_datetime", F.struct("landed_at", "kill_datetime")).alias("kill_datetime"))
    )
    wm = wall_clock(watermark)
    return (
        carried.join(timed, DETAIL_KEY)
        .where(F.col("kill_datetime") <= wm)
        .select(
            *DETAIL_KEY, "kill_datetime", "first_fetched",
            F.timestamp_diff("HOUR", F.col("kill_datetime"), wm).alias("hours_late"),
        )
    )
