"""Feed entries: validation, page limits, known entries and first-accepted deduplication.

Feed order is (fetched_at, page, pos), with run and corporation as final
tie-breakers so that the order is total.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckyard.session import save
from wreckyard.sources.feed import feed_page_kinds

FEED_KEY = ["run_id", "corporation_id"]
FEED_ORDER = ["fetched_at", "page", "pos", "run_id", "corporation_id"]

# Rejection reasons of a feed element, in the order they are tested.
NOT_OBJECT, ERROR, MISSING_ID, MISSING_HASH, MISSING_VALUE = (
    "not_object", "error", "missing_id", "missing_hash", "missing_value",
)


def feed_order() -> Column:
    """A struct that sorts entries in feed order."""
    return F.struct(*FEED_ORDER)


def validation_reason() -> Column:
    """First rejection reason of an element, or null for a valid entry."""
    return (
        F.when(~F.col("is_object"), F.lit(NOT_OBJECT))
        .when(F.col("has_error"), F.lit(ERROR))
        .when(F.coalesce(F.col("killmail_id"), F.lit(0)) == 0, F.lit(MISSING_ID))
        .when(F.coalesce(F.col("kill_hash"), F.lit("")) == "", F.lit(MISSING_HASH))
        .when(F.col("total_value_double").isNull(), F.lit(MISSING_VALUE))
    )


def validate_feed(elements: DataFrame) -> DataFrame:
    """Every element with its ``reason`` (null when valid)."""
    return elements.withColumn("reason", validation_reason())


def valid_entries(elements: DataFrame) -> DataFrame:
    """Entries that pass validation: an object with no error key, an id, a hash and a numeric value."""
    return validate_feed(elements).where(F.col("reason").isNull()).drop("reason")


def limit_pages(feed_pages: DataFrame, max_pages: int | None) -> DataFrame:
    """Pages read per run and corporation: ``run_id, corporation_id, page``.

    Pages 1..max_pages (all when ``None``), ending before the first empty array
    page or the first gap in the numbering; an error page is kept and does not
    end the feed. The window runs over one small row per page, never over bodies.
    """
    return limit_pages_from_kinds(feed_page_kinds(feed_pages), max_pages)


def limit_pages_from_kinds(kinds: DataFrame, max_pages: int | None) -> DataFrame:
    """:func:`limit_pages` over a page index (``run_id, corporation_id, page, is_empty``)."""
    kinds = kinds.where(F.col("page") >= 1)
    if max_pages is not None:
        kinds = kinds.where(F.col("page") <= max_pages)
    w = Window.partitionBy(*FEED_KEY).orderBy("page")
    stop_here = F.col("is_empty") | (F.col("page") != F.row_number().over(w))
    running = Window.partitionBy(*FEED_KEY).orderBy("page").rowsBetween(Window.unboundedPreceding, 0)
    return (
        kinds.withColumn("_stop", stop_here.cast("int"))
        .withColumn("_stopped", F.max("_stop").over(running))
        .where(F.col("_stopped") == 0)
        .select(*FEED_KEY, "page")
    )


def entries_of_pages(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Elements of the given pages (a semi-join on the page key)."""
    return elements.join(pages, [*FEED_KEY, "page"], "left_semi")


def stored_keys(entries: DataFrame, killmails: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored ids and stored hashes among those the entries carry.

    Each is a semi-join of the stored facts against the entries' distinct keys:
    the key set is the small side, so adaptive execution broadcasts it and the
    fact table is scanned once without being shuffled.
    """
    ids = entries.select("killmail_id").where(F.col("killmail_id").isNotNull()).distinct()
    hashes = entries.select("kill_hash").where(F.col("kill_hash").isNotNull()).distinct()
    stored_ids = killmails.select("killmail_id").join(ids, "killmail_id", "left_semi").distinct()
    stored_hashes = killmails.select("kill_hash").join(hashes, "kill_hash", "left_semi").distinct()
    return stored_ids, stored_hashes


def stored_rivals(keys: DataFrame, killmails: DataFrame) -> DataFrame:
    """Ids and hashes of the stored kills that share either with ``keys``; some may come twice."""
    kills = killmails.select("killmail_id", "kill_hash")
    shared = [kills.join(keys.select(key).distinct(), key, "left_semi").select(*kills.columns) for key in kills.columns]
    return shared[0].unionByName(shared[1])


def mark_known(entries: DataFrame, killmails: DataFrame) -> DataFrame:
    """Adds ``known``: the entry's id or hash is already stored."""
    stored_ids, stored_hashes = stored_keys(entries, killmails)
    return (
        entries.join(stored_ids.withColumn("_id_known", F.lit(True)), "killmail_id", "left")
        .join(stored_hashes.withColumn("_hash_known", F.lit(True)), "kill_hash", "left")
        .withColumn("known", F.coalesce("_id_known", F.lit(False)) | F.coalesce("_hash_known", F.lit(False)))
        .drop("_id_known", "_hash_known")
    )


def drop_known(entries: DataFrame, killmails: DataFrame) -> DataFrame:
    """Entries whose id and hash are both unseen in storage (two equi anti-joins)."""
    stored_ids, stored_hashes = stored_keys(entries, killmails)
    return entries.join(stored_ids, "killmail_id", "left_anti").join(stored_hashes, "kill_hash", "left_anti")


def first_accepted(candidates: DataFrame, order: Column | None = None) -> DataFrame:
    """Entries accepted by a walk in ``order`` that takes an entry only when no earlier
    accepted entry shares its id or its hash.

    Set-based form of that walk:

    1. Of several entries with the same id *and* hash only the earliest can ever be
       taken, so each pair is collapsed to its earliest entry first. This is a
       grouped ``min_by`` with a map-side partial step, so a pair repeated across
       thousands of polls is reduced before it shuffles and no task receives all
       of its copies.
    2. An entry whose id and hash no other pair has is accepted at once. Nearly all are.
    3. Rounds over the disputed rest: an entry that comes first among the remaining
       ones for both its id and its hash is accepted; entries sharing a key with an
       accepted one are removed. The earliest remaining entry always wins, so every
       round makes progress; each chain of entries linked by shared keys adds one round.

    Results are saved in the session's shared work folder, which cuts the lineage between
    rounds. The shared keys are few and saved too, so that Spark can broadcast them instead
    of shuffling every entry.
    """
    seq = order if order is not None else feed_order()
    keyed = candidates.withColumn("_seq", seq)
    columns = keyed.columns
    pairs = save(
        keyed.groupBy("killmail_id", "kill_hash")
        .agg(F.min_by(F.struct(*[F.col(c) for c in columns]), F.col("_seq")).alias("_first"))
        .select("_first.*"),
        "claims",
    )
    accepted: list[DataFrame] = []
    remaining = pairs
    for key in ("killmail_id", "kill_hash"):
        shared = save(pairs.groupBy(key).count().where("count > 1").select(key), "shared_keys")
        remaining = remaining.join(shared.withColumn(f"_shared_{key}", F.lit(True)), key, "left")
    disputed = F.col("_shared_killmail_id").isNotNull() | F.col("_shared_kill_hash").isNotNull()
    accepted.append(remaining.where(~disputed).select(*columns))
    remaining = save(remaining.where(disputed).select(*columns), "disputed")
    while not remaining.isEmpty():
        by_id = Window.partitionBy("killmail_id").orderBy("_seq")
        by_hash = Window.partitionBy("kill_hash").orderBy("_seq")
        winners = save(
            remaining.withColumn("_first_id", F.row_number().over(by_id) == 1)
            .withColumn("_first_hash", F.row_number().over(by_hash) == 1)
            .where(F.col("_first_id") & F.col("_first_hash"))
            .drop("_first_id", "_first_hash"),
            "winners",
        )
        accepted.append(winners)
        remaining = save(
            remaining.join(winners.select("killmail_id"), "killmail_id", "left_anti")
            .join(winners.select("kill_hash"), "kill_hash", "left_anti"),
            "disputed",
        )
    return reduce(DataFrame.unionByName, accepted).select(*columns).drop("_seq")


def page_stats(pages: DataFrame, elements: DataFrame, killmails: DataFrame) -> DataFrame:
    """Per read page: valid, known and invalid element counts, plus a total row.

    Error pages (position 0) count nothing. The total row has null keys and is there
    even if no page was read.
    """
    entries = entries_of_pages(elements.where(F.col("pos") > 0), pages)
    tagged = mark_known(validate_feed(entries), killmails)
    per_page = tagged.groupBy(*FEED_KEY, "page").agg(
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNull() & F.col("known")).alias("known"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid"),
    )
    filled = pages.join(per_page, [*FEED_KEY, "page"], "left").select(
        *FEED_KEY, "page",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("valid", "known", "invalid")],
    )
    total = filled.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("valid", "known", "invalid")])
    return filled.unionByName(total, allowMissingColumns=True)


def cut_at_known_run(entries: DataFrame, run_length: int = 3) -> DataFrame:
    """Valid entries of each feed before its ``run_length``-th consecutive known entry.

    ``entries`` are the valid entries with ``known``; invalid entries are absent, so
    they neither count nor reset a run. The window covers one capped feed.
    """
    w = Window.partitionBy(*FEED_KEY).orderBy("page", "pos")
    streak = F.sum(F.col("known").cast("int")).over(w.rowsBetween(-(run_length - 1), 0))
    flags = entries.select(*FEED_KEY, "page", "pos", "known").withColumn("_streak", streak)
    return _cut_from(entries, flags.where(F.col("_streak") == run_length))


def cut_at_stale(entries: DataFrame) -> DataFrame:
    """Valid entries before the first unknown entry whose time is at or before the watermark.

    ``entries`` carry ``known`` and ``stale`` (detail time at or before the watermark).
    """
    return _cut_from(entries, entries.where(~F.col("known") & F.coalesce(F.col("stale"), F.lit(False))))


def _cut_from(entries: DataFrame, cuts: DataFrame) -> DataFrame:
    """Entries of each feed before the first of its ``cuts``."""
    at = F.struct("page", "pos")
    ends = cuts.groupBy(*FEED_KEY).agg(F.min(at).alias("_end"))
    return entries.join(ends, FEED_KEY, "left").where(F.col("_end").isNull() | (at < F.col("_end"))).drop("_end")


def cut_at_exhausted_page(entries: DataFrame) -> DataFrame:
    """Drops pages after the first page that has known entries and loads nothing.

    ``entries`` carry ``known`` and ``loads`` (accepted as new). Per-page flags are
    computed first, so the window runs over pages, not entries.
    """
    pages = entries.groupBy(*FEED_KEY, "page").agg(
        (F.max(F.col("known").cast("int")) == 1).alias("_has_known"),
        (F.max(F.col("loads").cast("int")) == 1).alias("_loads"),
    )
    exhausted = pages.where(F.col("_has_known") & ~F.col("_loads")).groupBy(*FEED_KEY).agg(
        F.min("page").alias("_last_page")
    )
    return (
        entries.join(exhausted, FEED_KEY, "left")
        .where(F.col("_last_page").isNull() | (F.col("page") <= F.col("_last_page")))
        .drop("_last_page")
    )


def value_mismatches(entries: DataFrame, killmails: DataFrame) -> DataFrame:
    """Stored facts whose value differs from a value the feed reported for the same id.

    ``entries`` are valid entries of all pages; repeated entries each count.
    """
    facts = killmails.select("killmail_id", F.col("value").alias("stored_value"))
    differing = (
        entries.select("killmail_id", "total_value_double", "total_value")
        .join(facts, "killmail_id")
        .where(
            (F.col("total_value_double") != F.col("stored_value").cast("double"))
            | (F.col("total_value") != F.col("stored_value"))
        )
    )
    return differing.groupBy("killmail_id", "stored_value").agg(
        F.count("*").alias("differing_entries"),
        F.min("total_value_double").alias("min_feed_value"),
        F.max("total_value_double").alias("max_feed_value"),
    )
