"""Stored kills against the documents they were loaded from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckyard import defaults
from wreckyard.operators.monthly import KILL, LOSS
from wreckyard.operators.names import CHARACTER, CORPORATION, SYSTEM, TYPE
from wreckyard.sources.details import DETAIL_KEY, flatten_details
from wreckyard.sources.tables import TableSet


def catalog_names(catalog: DataFrame) -> DataFrame:
    """``kind, id, names, latest``: all names the catalog has ever given an id, and the last one."""
    return (
        catalog.where(F.col("name").isNotNull()).groupBy("kind", "id")
        .agg(F.collect_set("name").alias("names"), F.max_by("name", F.struct("fetched_at", "name")).alias("latest"))
    )


def difference(field: str, stored: Column, landed: Column) -> Column:
    """One compared field of a kill, null where both values are equal."""
    text = F.struct(F.lit(field).alias("field"), stored.cast("string").alias("stored"), landed.cast("string").alias("landed"))
    return F.when(~stored.eqNullSafe(landed), text)


def reconcile(t: TableSet, corporation: str = defaults.HOME_CORPORATION) -> DataFrame:
    """``killmail_id, field, stored, landed`` for every stored field that its document contradicts.

    Covers kills whose document can be loaded. A stored name is right if the catalog has ever
    given it to the document's id, so renames are no errors; ids that the catalog never named
    aren't compared. Kills are losses where ``corporation`` is the victim's latest name.
    """
    docs = flatten_details(t.details).where("reason IS NULL").withColumnRenamed("kill_datetime", "landed_time")
    facts = t.killmails.select(*DETAIL_KEY, "kill_datetime", "system_id", "ship_id", "pilot_id", F.col("victim_corporation_id").alias("member_id"), "kill_type")
    rows = facts.join(docs, DETAIL_KEY)
    for dimension, key, label, reference in (
        (t.systems, "system_id", "system_name", "system_id"), (t.ships, "ship_id", "ship_name", "ship_id"),
        (t.pilots, "pilot_id", "pilot_name", "pilot_id"), (t.corporations, "corporation_id", "corporation_name", "member_id"),
    ):
        rows = rows.join(dimension.select(F.col(key).alias(reference), label), reference, "left")
    catalog = catalog_names(t.catalog)

    part = lambda field, kind, id, stored: F.struct(F.lit(field).alias("field"), F.lit(kind).alias("kind"), F.col(id).alias("id"), F.col(stored).alias("stored"))
    named = rows.select("killmail_id", F.explode(F.array(
        part("system", SYSTEM, "solar_system_id", "system_name"), part("ship", TYPE, "ship_type_id", "ship_name"),
        part("victim", CHARACTER, "victim_character_id", "pilot_name"), part("corporation", CORPORATION, "victim_corporation_id", "corporation_name"),
    )).alias("part")).select("killmail_id", "part.*").join(catalog, ["kind", "id"], "left")
    # Victims and corporations without an id are stored as the unknown member.
    landed = F.when(F.col("id").isNull(), F.lit(defaults.UNKNOWN)).otherwise(F.col("latest"))
    right = F.coalesce(F.when(F.col("id").isNull(), F.col("stored") == defaults.UNKNOWN).otherwise(F.array_contains("names", F.col("stored"))), F.lit(False))
    wrong_names = named.select("killmail_id", "field", "stored", landed.alias("landed"), right.alias("right")).where("landed IS NOT NULL AND NOT right").drop("right")

    home = catalog.where((F.col("kind") == CORPORATION) & (F.col("latest") == corporation)).select(F.col("id").alias("victim_corporation_id"), F.lit(LOSS).alias("loss"))
    attackers = t.killmail_attackers.groupBy("killmail_id").agg(F.count("*").alias("attackers"))
    rows = rows.join(home, "victim_corporation_id", "left").join(attackers, "killmail_id", "left")
    shown = lambda time: F.date_format(time, "yyyy-MM-dd HH:mm:ss")
    others = rows.select("killmail_id", F.explode(F.array_compact(F.array(
        difference("time", shown("kill_datetime"), shown("landed_time")),
        difference("kill_type", F.col("kill_type"), F.coalesce("loss", F.lit(KILL))),
        difference("attackers", F.coalesce("attackers", F.lit(0)), F.col("attacker_count").cast("bigint")),
    ))).alias("part")).select("killmail_id", "part.*")
    return wrong_names.unionByName(others)
