"""Incremental ingest of landed feed pages and detail documents into the warehouse.

The rescan ingest loads every valid feed entry that is not yet stored, has a
usable detail and is the first in feed order to claim its id and its hash. It
accepts late entries, and a rerun stores nothing new. The early-stop variant ends
each feed at the first run of known entries, stale entry or exhausted page, as a
watermark-driven poller would, and so misses late entries.

Planning is pure DataFrame work (:func:`plan_ingest`); :func:`apply_ingest`
stages the accepted batch and writes dimensions, then attackers, then facts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard import defaults, schemas
from wreckyard.functions import month_label, wall_clock
from wreckyard.operators import feed as feed_ops
from wreckyard.operators.names import (
    CHARACTER,
    CORPORATION,
    SYSTEM,
    kill_type,
    lookup,
    ship_type_names,
    union_all,
)
from wreckyard.plans.warehouse import Warehouse, surrogate_key
from wreckyard.session import configure, save
from wreckyard.sources import Landing, TableSet, dedupe_details, explode_attackers, open_landing, read_feed
from wreckyard.sources.catalog import read_catalog
from wreckyard.sources.details import DETAIL_KEY, flatten_documents

BELOW_FLOOR = "below_floor"

ACCEPTED_COLUMNS = [
    "killmail_id", "kill_hash", "kill_datetime", "system_name", "victim_name", "ship_name",
    "ship_type_name", "value", "kill_type", "victim_corporation_name", "attacker_rows",
]
ATTACKER_COLUMNS = [
    "killmail_id", "attacker_pos", "pilot_name", "has_character", "corporation_name", "final_blow", "damage_done",
]


@dataclass
class IngestPlan:
    """Outcome of planning one ingest run; all lazy until staged."""

    entries: DataFrame  # valid entries of the pages read, with ``known``
    rejected_entries: DataFrame  # elements of the pages read that failed validation
    unknown: DataFrame  # valid entries whose id and hash are unseen
    paired: DataFrame  # unknown entries with their flattened detail and its ``reason``
    accepted: DataFrame  # accepted entries with resolved names (``ACCEPTED_COLUMNS`` and more)
    attackers: DataFrame  # attacker rows of accepted entries (``ATTACKER_COLUMNS`` and more)
    docs: DataFrame  # documents of the unknown entries, one for each


def read_entries(feed_pages: DataFrame, max_pages: int | None) -> tuple[DataFrame, DataFrame]:
    """Elements of the pages read, split into (valid entries, rejected elements with ``reason``)."""
    elements = read_feed(feed_pages).where(F.col("pos") > 0)
    pages = save(feed_ops.limit_pages(feed_pages, max_pages), "pages")
    # Parsed once: every later step of the run reads these elements, not the JSON.
    read = save(feed_ops.validate_feed(feed_ops.entries_of_pages(elements, pages)), "elements")
    return read.where(F.col("reason").isNull()).drop("reason"), read.where(F.col("reason").isNotNull())


def plan_ingest(
    feed_pages: DataFrame,
    details: DataFrame,
    catalog: DataFrame,
    killmails: DataFrame,
    home_id: int,
    max_pages: int | None = None,
    floor: dt.datetime | None = None,
    load_of: Callable[[Column], Column] | None = None,
) -> IngestPlan:
    """Plan a rescan: read pages, validate, drop known, pair, reject, accept first claims."""
    valid, rejected = read_entries(feed_pages, max_pages)
    return plan_entries(valid, rejected, details, catalog, killmails, home_id, floor, load_of=load_of)


def pair_entries(
    valid: DataFrame, details: DataFrame, killmails: DataFrame, floor: dt.datetime | None = None
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """``entries``, ``unknown``, ``paired`` and ``docs`` of an :class:`IngestPlan`."""
    # Saved: the stored facts are searched once, not again for every later use of the entries.
    entries = save(feed_ops.mark_known(valid, killmails), "entries")
    unknown = entries.where(~F.col("known")).drop("known")

    wanted = unknown.select(*DETAIL_KEY).distinct()
    # The documents of this run, materialised once for the facts and the attackers.
    docs = save(dedupe_details(details.join(wanted, DETAIL_KEY, "left_semi")), "documents")
    flat = flatten_documents(docs)
    paired = unknown.join(flat, DETAIL_KEY)
    if floor is not None:
        below = F.col("kill_datetime") < wall_clock(floor)
        paired = paired.withColumn("reason", F.when(F.col("reason").isNull() & below, F.lit(BELOW_FLOOR)).otherwise(F.col("reason")))
    paired = save(paired, "paired")
    return entries, unknown, paired, docs


def plan_entries(
    valid: DataFrame,
    rejected: DataFrame,
    details: DataFrame,
    catalog: DataFrame,
    killmails: DataFrame,
    home_id: int,
    floor: dt.datetime | None = None,
    blocking: bool = False,
    load_of: Callable[[Column], Column] | None = None,
) -> IngestPlan:
    """Plan from valid entries: drop known, pair with documents, reject, accept first claims.

    Documents are first semi-joined to the unknown entries' keys and only then
    deduplicated, so the document table is scanned once and never shuffled whole.
    With ``blocking``, an entry still waiting for its document holds its id and
    hash: later entries sharing either key wait too (a stream uses this so that
    late documents cannot change which entry wins).

    With ``load_of``, the result is that of several loads in turn: it gives the number of
    the first load after a time. An entry belongs to the load that first has both the entry
    and its document, and entries of earlier loads are accepted first.
    """
    entries, unknown, paired, docs = pair_entries(valid, details, killmails, floor)
    flat = flatten_documents(docs)
    good = paired.where(F.col("reason").isNull())
    order = feed_ops.feed_order()
    if load_of is not None:
        order = F.struct(F.greatest(load_of(F.col("fetched_at")), load_of(F.col("first_landed_at"))).alias("load"), *feed_ops.FEED_ORDER)
    if blocking:
        waiting = unknown.join(flat.select(*DETAIL_KEY), DETAIL_KEY, "left_anti")
        contenders = good.withColumn("_blocker", F.lit(False)).unionByName(
            waiting.withColumn("_blocker", F.lit(True)), allowMissingColumns=True
        )
        accepted_entries = feed_ops.first_accepted(contenders, order).where(~F.col("_blocker")).drop("_blocker")
    else:
        accepted_entries = feed_ops.first_accepted(good, order)

    resolved = resolve_accepted(accepted_entries, catalog, home_id, order)
    attackers = resolve_attackers(docs.join(accepted_entries.select(*DETAIL_KEY), DETAIL_KEY, "left_semi"), catalog)
    return IngestPlan(entries, rejected, unknown, paired, resolved, attackers, docs)


def _current(catalog: DataFrame, kind: str, ids: DataFrame | None = None) -> DataFrame:
    """Current ``id, name, group_id`` of one kind.

    With ``ids`` (a one-column frame of wanted ids), catalog rows are first
    semi-joined to those ids, so picking the latest row per id aggregates only
    the rows a batch needs, not the whole growing catalog.
    """
    rows = catalog.where(F.col("kind") == kind)
    if ids is not None:
        wanted = ids.select(F.col(ids.columns[0]).alias("id")).where(F.col("id").isNotNull()).distinct()
        rows = rows.join(wanted, "id", "left_semi")
    return read_catalog(rows).select("id", "name", "group_id")


def resolve_accepted(accepted: DataFrame, catalog: DataFrame, home_id: int, order: Column) -> DataFrame:
    """Names of an accepted entry's system, victim, corporation, ship and ship group.

    No join is hinted: Spark broadcasts a side whose measured size is under the
    broadcast threshold (systems and ship types, which are fixed game content)
    and shuffle-joins the rest (characters and corporations, which grow).
    """
    rows = lookup(accepted, "solar_system_id", _current(catalog, SYSTEM), "system_name")
    rows = lookup(rows, "victim_character_id",
                  _current(catalog, CHARACTER, accepted.select("victim_character_id")), "victim_name")
    rows = lookup(rows, "victim_corporation_id",
                  _current(catalog, CORPORATION, accepted.select("victim_corporation_id")), "victim_corporation_name")
    types = ship_type_names(accepted.select("ship_type_id").distinct(), catalog)
    rows = rows.join(types, "ship_type_id", "left").withColumnRenamed("group_name", "ship_type_name")
    return rows.select(
        *[c for c in ACCEPTED_COLUMNS if c not in ("value", "kill_type", "attacker_rows")],
        F.col("total_value").alias("value"),
        kill_type(F.col("victim_corporation_id"), home_id).alias("kill_type"),
        F.col("attacker_count").cast("bigint").alias("attacker_rows"),
        "victim_character_id", "victim_corporation_id", "solar_system_id", "ship_type_id",
        order.alias("feed_seq"),
        "run_id", "corporation_id", "page", "pos",
    )


def resolve_attackers(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attacker rows of documents with pilot and corporation names (``Unknown`` on a miss)."""
    rows = explode_attackers(docs)
    rows = lookup(rows, "character_id", _current(catalog, CHARACTER, rows.select("character_id")), "pilot_name")
    rows = lookup(rows, "corporation_id", _current(catalog, CORPORATION, rows.select("corporation_id")), "corporation_name")
    return rows.select(
        "killmail_id", "attacker_pos", "pilot_name",
        F.col("character_id").isNotNull().alias("has_character"),
        "corporation_name", "final_blow", "damage_done", "kill_hash",
    )


@dataclass
class IngestResult:
    """What one applied ingest stored, read back from its staged batch."""

    accepted: DataFrame
    attackers: DataFrame
    new_members: DataFrame  # ``dimension, name``
    ships: DataFrame  # the ships dimension after the load: ``ship_id, ship_name, type_name``


def apply_ingest(wh: Warehouse, plan: IngestPlan, loaded_at: dt.datetime | None = None) -> IngestResult:
    """Stage the accepted batch, then write dimensions, ships, attackers, facts and rejects."""
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    accepted = wh.stage(plan.accepted, "accepted")
    attackers = wh.stage(plan.attackers, "attackers")
    rejects = record_rejects(plan, loaded_at)
    if wh.has("ingest_rejects"):
        # A rerun meets the same rejected entries again; each is recorded once.
        entry = ["run_id", "corporation_id", "page", "pos", "reason"]
        rejects = rejects.join(wh.read("ingest_rejects").select(*entry), entry, "left_anti")
    rejects = wh.stage(rejects, "rejects")

    # Each name once: new members and stored ids are looked up by these, not by every attacker again.
    pilot_names = wh.stage(
        accepted.select(F.col("victim_name").alias("name"), F.lit(True).alias("is_member"))
        .unionByName(attackers.select(F.col("pilot_name").alias("name"), F.col("has_character").alias("is_member")))
        .distinct(),
        "pilot_names",
    )
    corporation_names = wh.stage(
        accepted.select(F.col("victim_corporation_name").alias("name"))
        .unionByName(attackers.select(F.col("corporation_name").alias("name")))
        .distinct(),
        "corporation_names",
    )
    new_members = union_all([
        wh.add_members("systems", accepted.select(F.col("system_name").alias("name"))).select(
            F.lit("systems").alias("dimension"), F.col("system_name").alias("name")),
        wh.add_members("pilots", pilot_names.where("is_member")).select(
            F.lit("pilots").alias("dimension"), F.col("pilot_name").alias("name")),
        wh.add_members("corporations", corporation_names).select(
            F.lit("corporations").alias("dimension"), F.col("corporation_name").alias("name")),
        wh.add_members("ship_types", accepted.select(F.col("ship_type_name").alias("name"))).select(
            F.lit("ship_types").alias("dimension"), F.col("type_name").alias("name")),
    ])

    ships = merge_ships(wh, accepted.select("ship_name", F.col("ship_type_name").alias("group_name"), "feed_seq"))

    months = accepted.select("killmail_id", month_label(F.col("kill_datetime")).alias(schemas.MONTH_PARTITION))
    # Replay guards: a batch kill already stored (by an earlier, interrupted run
    # of this batch) lies in its own month partition, so only the batch's months
    # are read. The month list is one short label per month.
    batch_months = [r[0] for r in months.select(schemas.MONTH_PARTITION).distinct().collect()]
    in_batch_months = F.col(schemas.MONTH_PARTITION).isin(batch_months)
    stored_facts = wh.read("killmails").where(in_batch_months).select("killmail_id")
    stored_attackers = (
        wh.read("killmail_attackers").where(in_batch_months).select("killmail_id")
        .join(accepted.select("killmail_id"), "killmail_id", "left_semi")
        .distinct()
    )
    pilot_ids = wh.ids_by_name("pilots", pilot_names)
    corp_ids = wh.ids_by_name("corporations", corporation_names)

    attacker_rows = (
        attackers.join(months, "killmail_id")
        .join(stored_facts, "killmail_id", "left_anti")
        .join(stored_attackers, "killmail_id", "left_anti")
        .join(pilot_ids.select(F.col("name").alias("pilot_name"), F.col("id").alias("_pilot_id")), "pilot_name", "left")
        .join(corp_ids.select(F.col("name").alias("corporation_name"), F.col("id").alias("attacker_corporation_id")),
              "corporation_name", "left")
        .select(
            surrogate_key(F.col("killmail_id"), F.col("attacker_pos")).alias("killmail_attacker_id"),
            "killmail_id",
            F.when(F.col("has_character"), F.col("_pilot_id")).alias("pilot_id"),
            "pilot_name", "attacker_corporation_id", "final_blow", "damage_done",
            schemas.MONTH_PARTITION,
        )
    )
    wh.append("killmail_attackers", wh.stage(attacker_rows, "attacker_rows"))

    fact_rows = (
        accepted.select(
            "killmail_id", "kill_hash", "kill_datetime", "value", "kill_type",
            "system_name", "victim_name", "ship_name", "victim_corporation_name",
        )
        .join(stored_facts, "killmail_id", "left_anti")
        .join(wh.ids_by_name("systems").select(F.col("name").alias("system_name"), F.col("id").alias("system_id")),
              "system_name", "left")
        .join(pilot_ids.select(F.col("name").alias("victim_name"), F.col("id").alias("pilot_id")), "victim_name", "left")
        .join(ships.select("ship_name", "ship_id"), "ship_name", "left")
        .join(corp_ids.select(F.col("name").alias("victim_corporation_name"), F.col("id").alias("victim_corporation_id")),
              "victim_corporation_name", "left")
        .select(
            "killmail_id", "kill_hash", "kill_datetime", "system_id", "pilot_id", "ship_id", "value", "kill_type",
            wall_clock(loaded_at).alias("created_at"),
            "victim_corporation_id",
            month_label(F.col("kill_datetime")).alias(schemas.MONTH_PARTITION),
        )
    )
    wh.append("killmails", wh.stage(fact_rows, "facts"))

    wh.append("ingest_rejects", rejects)
    return IngestResult(accepted, attackers, new_members, ships)


def record_rejects(plan: IngestPlan, at: dt.datetime) -> DataFrame:
    """Quarantine rows: rejected feed elements and unknown entries whose detail failed."""
    cols = ["run_id", "corporation_id", "page", "pos", "killmail_id", "kill_hash", "reason"]
    return plan.rejected_entries.select(*cols).unionByName(
        plan.paired.where(F.col("reason").isNotNull()).select(*cols)
    ).withColumn("recorded_at", wall_clock(at))


def merge_ships(wh: Warehouse, seen: DataFrame) -> DataFrame:
    """Type-1 update of the ships dimension from (ship_name, group_name, feed_seq) rows.

    A ship's type becomes the group of its last accepted kill whose group is not
    ``Unknown``; ``Unknown`` never replaces a known type but is set when no type
    was known. New ships are added; existing ids never change. Missing ship types
    are created first. Returns the rewritten dimension with type names.
    """
    wh.add_members("ship_types", seen.select(F.col("group_name").alias("name")))
    types = wh.read("ship_types")
    current = wh.read("ships").join(types, "ship_type_id", "left").select(
        "ship_id", "ship_name", F.col("type_name").alias("_old_type")
    )
    known = seen.where(F.col("group_name") != F.lit(defaults.UNKNOWN)).groupBy("ship_name").agg(
        F.max_by("group_name", "feed_seq").alias("_last_known")
    )
    touched = seen.select("ship_name").distinct().withColumn("_seen", F.lit(True)).join(known, "ship_name", "left")
    merged = current.join(touched, "ship_name", "full_outer").select(
        F.coalesce("ship_id", surrogate_key(F.lit("ships"), F.col("ship_name"))).alias("ship_id"),
        "ship_name",
        F.coalesce(
            F.col("_last_known"), F.col("_old_type"), F.when(F.col("_seen"), F.lit(defaults.UNKNOWN))
        ).alias("type_name"),
    )
    rows = merged.join(types.select("type_name", "ship_type_id"), "type_name", "left").select(
        "ship_id", "ship_name", "ship_type_id"
    )
    wh.replace("ships", rows)
    return wh.read("ships").join(wh.read("ship_types"), "ship_type_id", "left").select(
        "ship_id", "ship_name", "type_name"
    )


# -- jobs ----------------------------------------------------------------------


def open_warehouse(spark: SparkSession, landing: str, warehouse: str) -> tuple[TableSet | Landing, Warehouse]:
    """Landed inputs (feed pages, details, catalog) at ``landing`` and the writable warehouse at ``warehouse``.

    The inputs are Parquet tables or folders of JSON lines (see :func:`open_landing`).
    The warehouse is written in place; it must already be in the warehouse layout
    (see :meth:`Warehouse.import_tables` for a one-time migration of stored tables).
    """
    configure(spark)
    return open_landing(spark, landing), Warehouse(spark, warehouse)


def home_id_of(src: TableSet | Landing) -> int:
    from wreckyard.operators.names import home_corporation_id

    return home_corporation_id(src.feed_pages, src.catalog)


def run_ingest(
    src: TableSet | Landing, wh: Warehouse, max_pages: int | None = None, floor: dt.datetime | None = None
) -> IngestResult:
    """Plan against the warehouse's facts and apply the plan."""
    plan = plan_ingest(src.feed_pages, src.details, src.catalog, wh.read("killmails"), home_id_of(src), max_pages, floor)
    return apply_ingest(wh, plan)


def ingest_rescan(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Load new feed entries (pages 1..10 per run and corporation); returns the stored kills."""
    src, wh = open_warehouse(spark, landing, warehouse)
    return run_ingest(src, wh, defaults.MAX_FEED_PAGES).accepted.select(*ACCEPTED_COLUMNS)


def ingest_rescan_attackers(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Attacker rows that the rescan writes for the kills it stores."""
    src, wh = open_warehouse(spark, landing, warehouse)
    return run_ingest(src, wh, defaults.MAX_FEED_PAGES).attackers.select(*ATTACKER_COLUMNS)


def ingest_rejects(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Run the rescan and return the quarantine rows it recorded.

    One row per rejected feed element of the pages read (with the validation
    reason) and per unknown entry whose document failed (with the document's
    reason): ``run_id, corporation_id, page, pos, killmail_id, kill_hash, reason``.
    """
    src, wh = open_warehouse(spark, landing, warehouse)
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    plan = plan_ingest(src.feed_pages, src.details, src.catalog, wh.read("killmails"), home_id_of(src))
    apply_ingest(wh, plan, at)
    return wh.read("ingest_rejects").where(F.col("recorded_at") == wall_clock(at)).select(
        "run_id", "corporation_id", "page", "pos", "killmail_id", "kill_hash", "reason"
    )


def ingest_historical(
    spark: SparkSession, landing: str, warehouse: str, floor: dt.datetime = defaults.HISTORICAL_FLOOR
) -> DataFrame:
    """Bulk load with no page cap of entries at or after ``floor``; returns the stored kills."""
    src, wh = open_warehouse(spark, landing, warehouse)
    return run_ingest(src, wh, max_pages=None, floor=floor).accepted.select(*ACCEPTED_COLUMNS)


def upsert_dimensions(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Dimension members the rescan creates: ``dimension, name``."""
    src, wh = open_warehouse(spark, landing, warehouse)
    return run_ingest(src, wh, defaults.MAX_FEED_PAGES).new_members.distinct()


def upsert_ships(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """The ships dimension after the rescan: ``ship_name, type_name``."""
    src, wh = open_warehouse(spark, landing, warehouse)
    return run_ingest(src, wh, defaults.MAX_FEED_PAGES).ships.select("ship_name", "type_name")


# -- early stop ----------------------------------------------------------------


def early_stop_entries(entries: DataFrame, paired: DataFrame, accepted: DataFrame, watermark: dt.datetime | None) -> DataFrame:
    """Valid read entries with the three flags that end an early-stop feed.

    ``known``: stored, or claimed by an accepted entry earlier in the order.
    ``stale``: not known, and its detail's time is at or before ``watermark``.
    ``loads``: accepted as new.

    ``entries`` and ``accepted`` have ``poll_seq``, the order in which entries are met.
    """
    keys = ["run_id", "corporation_id", "page", "pos"]
    # At most one accepted entry has an id, and at most one a hash.
    by_id = accepted.select("killmail_id", F.struct(*keys).alias("_taken"), F.col("poll_seq").alias("_id_seq"))
    by_hash = accepted.select("kill_hash", F.col("poll_seq").alias("_hash_seq"))
    times = paired.select(*keys, F.col("kill_datetime").alias("_detail_time"))
    earlier = [F.coalesce(F.col(c) < F.col("poll_seq"), F.lit(False)) for c in ("_id_seq", "_hash_seq")]
    return (
        entries.join(by_id, "killmail_id", "left")
        .join(by_hash, "kill_hash", "left")
        .join(times, keys, "left")
        .withColumn("loads", F.coalesce(F.col("_taken") == F.struct(*keys), F.lit(False)))
        .withColumn("known", F.col("known") | ((earlier[0] | earlier[1]) & ~F.col("loads")))
        .withColumn("stale", ~F.col("known") & (F.col("_detail_time") <= wall_clock(watermark)))
        .drop("_taken", "_id_seq", "_hash_seq", "_detail_time", "poll_seq")
    )


def early_stop_survivors(flagged: DataFrame) -> DataFrame:
    """Keys of the entries before the earliest cut of their feed (known run, stale entry, exhausted page)."""
    keys = ["run_id", "corporation_id", "page", "pos"]
    kept = flagged.select(*keys)
    for cut in (feed_ops.cut_at_known_run, feed_ops.cut_at_stale, feed_ops.cut_at_exhausted_page):
        kept = kept.join(cut(flagged).select(*keys), keys, "left_semi")
    return kept


def default_watermark(killmails: DataFrame, now: dt.datetime) -> dt.datetime:
    """Newest stored event time, or ``now`` minus 7 days for an empty warehouse."""
    newest = killmails.agg(F.max("kill_datetime").alias("w")).first()["w"]
    return newest if newest is not None else now - dt.timedelta(days=7)


def plan_since_watermark(
    feed_pages: DataFrame, details: DataFrame, catalog: DataFrame, killmails: DataFrame, home_id: int,
    watermark: dt.datetime, max_pages: int | None = None,
) -> IngestPlan:
    """The rescan plan restricted to entries an early-stop poller reaches.

    The poller takes feeds one after the other, by their first fetch, and an entry that it
    never reaches claims nothing: a later feed may load the same kill. So acceptance and cuts
    are worked out in turns, each from the last one's result, until neither changes. Every
    turn settles at least one more feed; feeds that share no disputed entry settle together.
    """
    valid, rejected = read_entries(feed_pages, max_pages)
    known, unknown, paired, docs = pair_entries(valid, details, killmails)
    keys = ["run_id", "corporation_id", "page", "pos"]
    starts = known.groupBy(*feed_ops.FEED_KEY).agg(F.min("fetched_at").alias("_start"))
    poll_seq = F.struct("_start", *keys).alias("poll_seq")
    starts = save(starts, "feed_starts")
    entries = known.join(starts, feed_ops.FEED_KEY).select(*known.columns, poll_seq)
    good = paired.where(F.col("reason").isNull()).join(starts, feed_ops.FEED_KEY).select(*paired.columns, poll_seq)
    reached = entries.select(*keys)
    while True:
        accepted = feed_ops.first_accepted(good.join(reached, keys, "left_semi"), F.col("poll_seq"))
        flagged = save(early_stop_entries(entries, paired, accepted, watermark), "flagged")
        survivors = save(early_stop_survivors(flagged), "reached")
        if survivors.count() == reached.count() and survivors.join(reached, keys, "left_anti").isEmpty():
            break
        reached = survivors
    resolved = resolve_accepted(accepted, catalog, home_id, feed_ops.feed_order())
    attackers = resolve_attackers(docs.join(accepted.select(*DETAIL_KEY), DETAIL_KEY, "left_semi"), catalog)
    return IngestPlan(entries, rejected, unknown, paired, resolved, attackers, docs)


def ingest_since_watermark(
    spark: SparkSession, landing: str, warehouse: str, now: dt.datetime | None = None
) -> DataFrame:
    """Early-stop ingest; returns the kills it stores (late entries are not among them)."""
    src, wh = open_warehouse(spark, landing, warehouse)
    facts = wh.read("killmails")
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    plan = plan_since_watermark(src.feed_pages, src.details, src.catalog, facts, home_id_of(src), default_watermark(facts, now))
    return apply_ingest(wh, plan).accepted.select(*ACCEPTED_COLUMNS)


def _cut_frame(spark: SparkSession, path: str) -> DataFrame:
    configure(spark)
    src = TableSet(spark, path)
    facts = src.killmails
    watermark = facts.agg(F.max("kill_datetime").alias("w")).first()["w"]
    plan = plan_ingest(src.feed_pages, src.details, src.catalog, facts, home_id_of(src))
    entries = plan.entries.withColumn("poll_seq", feed_ops.feed_order())
    return early_stop_entries(entries, plan.paired, plan.accepted.withColumnRenamed("feed_seq", "poll_seq"), watermark)


_CUT_COLUMNS = ["run_id", "corporation_id", "page", "pos", "killmail_id", "kill_hash"]


def cut_at_known_run(spark: SparkSession, path: str) -> DataFrame:
    """Entries of the pages read, before each feed's third consecutive known entry."""
    return feed_ops.cut_at_known_run(_cut_frame(spark, path)).select(*_CUT_COLUMNS)


def cut_at_stale(spark: SparkSession, path: str) -> DataFrame:
    """Entries before the first unknown entry at or before the newest stored kill."""
    return feed_ops.cut_at_stale(_cut_frame(spark, path)).select(*_CUT_COLUMNS)


def cut_at_exhausted_page(spark: SparkSession, path: str) -> DataFrame:
    """Entries of pages up to the first page with known entries that loads nothing."""
    return feed_ops.cut_at_exhausted_page(_cut_frame(spark, path)).select(*_CUT_COLUMNS)


# -- ledger --------------------------------------------------------------------

KNOWN, STORED, PENDING, REJECTED = "known", "stored", "pending", "rejected"

#: Ids in one partition of the ledger.
LEDGER_RANGE = 1_000_000


def plan_ledger(plan: IngestPlan, details: DataFrame) -> DataFrame:
    """Outcome per valid feed killmail id: known, stored, pending or rejected with a reason.

    An id takes its most advanced outcome (known, stored, rejected, pending) and
    the earliest entry in feed order with that outcome supplies hash and time.
    """
    keys = ["run_id", "corporation_id", "page", "pos"]
    loads = plan.accepted.select(*keys).withColumn("_stored", F.lit(True))
    checked = plan.paired.select(*keys, F.col("reason").alias("_reason"), F.lit(True).alias("_has_detail"))
    wanted = plan.entries.select(*DETAIL_KEY).distinct()
    times = (
        dedupe_details(details.select(*DETAIL_KEY, "killmail_time", "landed_at").join(wanted, DETAIL_KEY, "left_semi"))
        .select(*DETAIL_KEY, parse_event_time_col().alias("_time"))
    )
    e = (
        plan.entries.join(loads, keys, "left")
        .join(checked, keys, "left")
        .join(times, DETAIL_KEY, "left")
        .withColumn("_seq", feed_ops.feed_order())
    )
    status = (
        F.when(F.col("known"), F.lit(KNOWN))
        .when(F.coalesce("_stored", F.lit(False)), F.lit(STORED))
        .when(F.coalesce("_has_detail", F.lit(False)), F.lit(REJECTED))
        .otherwise(F.lit(PENDING))
    )
    rank = F.when(status == KNOWN, 0).when(status == STORED, 1).when(status == REJECTED, 2).otherwise(3)
    error = F.when(status == REJECTED, F.when(F.col("_reason") == "bad_time", F.lit("bad_time"))
                   .when(F.col("_reason").isNull(), F.lit("duplicate_hash"))
                   .otherwise(F.lit("missing_field")))
    outcome = F.struct(
        status.alias("status"), F.col("kill_hash"),
        F.when(status != PENDING, F.col("_time")).alias("kill_datetime"), error.alias("error_message"),
    )
    per_id = e.groupBy("killmail_id").agg(F.min_by(outcome, F.struct(rank.alias("r"), F.col("_seq"))).alias("o"))
    return per_id.select(
        "killmail_id", "o.kill_hash", "o.status",
        F.col("o.status").isin(KNOWN, STORED).alias("is_processed"),
        "o.kill_datetime", "o.error_message",
    )


def parse_event_time_col():
    from wreckyard.functions import parse_event_time

    return parse_event_time(F.col("killmail_time"))


def write_ledger(wh: Warehouse, ledger: DataFrame, processed_at: dt.datetime) -> None:
    """Merge outcomes into the ``killmail_tracker`` table, keeping the latest per id.

    The table is partitioned by ranges of ids. Upstream ids rise with time, so a run
    rewrites the few ranges it has outcomes for and leaves older ones as they are.
    """
    columns, part = schemas.KILLMAIL_TRACKER.fieldNames(), schemas.ID_PARTITION
    id_range = F.expr(f"killmail_id div {LEDGER_RANGE}").alias(part)
    new = ledger.withColumn("processed_at", wall_clock(processed_at)).select(*columns, id_range)
    touched = [r[0] for r in new.select(part).distinct().collect()]
    merged = wh.read("killmail_tracker").where(F.col(part).isin(touched)).unionByName(new)
    latest = merged.groupBy(part, "killmail_id").agg(F.max_by(F.struct(*columns[1:]), "processed_at").alias("t"))
    wh.replace_partitions("killmail_tracker", latest.select("killmail_id", "t.*", part))


def ingest_with_ledger(
    src: TableSet | Landing, wh: Warehouse, load_of: Callable[[Column], Column] | None = None
) -> tuple[IngestPlan, IngestResult, DataFrame]:
    """Run the uncapped rescan and record each feed id's outcome; also returns the outcomes."""
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    plan = plan_ingest(src.feed_pages, src.details, src.catalog, wh.read("killmails"), home_id_of(src), load_of=load_of)
    result = apply_ingest(wh, plan, at)
    # The load has saved the accepted kills, so the ledger doesn't work them out again.
    ledger = wh.stage(plan_ledger(replace(plan, accepted=result.accepted), src.details), "ledger")
    write_ledger(wh, ledger, at)
    return plan, result, ledger


def ingest_ledger(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Run the uncapped rescan and return the outcome it records for each feed id."""
    _, _, ledger = ingest_with_ledger(*open_warehouse(spark, landing, warehouse))
    return ledger.select("killmail_id", "kill_hash", "status", "is_processed", "kill_datetime", "error_message")
