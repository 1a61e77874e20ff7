"""Current names for stored pilots and corporations.

The warehouse knows members by the name they had when they were loaded. After a
rename, new kills create a second member and split the record of one pilot in two;
this job renames the first and merges the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard import defaults, schemas
from wreckyard.operators.names import CHARACTER, CORPORATION
from wreckyard.plans.ingest import open_warehouse
from wreckyard.plans.warehouse import DIMENSIONS, Warehouse
from wreckyard.sources.catalog import latest_catalog

KINDS = {"pilots": CHARACTER, "corporations": CORPORATION}


def plan_renames(members: DataFrame, catalog: DataFrame, kind: str) -> DataFrame:
    """``member_id, stored_name, new_name, surviving_id`` of members that a rename changes.

    ``members`` has ``id`` and ``name``. A member is renamed only if exactly one upstream
    id ever had its name; members that then share a name survive as the smallest id.
    """
    known = catalog.where((F.col("kind") == kind) & F.col("name").isNotNull() & F.col("id").isNotNull())
    owners = known.groupBy("name").agg(F.min("id").alias("owner"), F.max("id").alias("other")).where("owner = other")
    current = latest_catalog(catalog, kind).select(F.col("id").alias("owner"), F.col("name").alias("current"))
    named = (
        members.join(owners.select("name", "owner"), "name", "left")
        .join(current, "owner", "left")
        .select(
            F.col("id").alias("member_id"), F.col("name").alias("stored_name"),
            F.when(F.col("name") == defaults.UNKNOWN, F.col("name")).otherwise(F.coalesce("current", "name")).alias("new_name"),
        )
    )
    survivors = named.groupBy("new_name").agg(F.min("member_id").alias("surviving_id"))
    changed = (F.col("new_name") != F.col("stored_name")) | (F.col("surviving_id") != F.col("member_id"))
    return named.join(survivors, "new_name").where(changed).select("member_id", "stored_name", "new_name", "surviving_id")


def point_at_survivors(wh: Warehouse, table: str, changes: dict[str, DataFrame], columns: dict[str, str]) -> None:
    """Rewrite the months of ``table`` that refer to a changed member.

    ``columns`` maps the table's member columns to their dimension. Attacker rows
    also keep their pilot's name, which changes with it.
    """
    rows = wh.read(table)
    touched = set()
    for column, dimension in columns.items():
        ids = changes[dimension].select(F.col("member_id").alias(column))
        months = rows.select(column, schemas.MONTH_PARTITION).join(ids, column, "left_semi").select(schemas.MONTH_PARTITION)
        touched |= {r[0] for r in months.distinct().collect()}
    if not touched:
        return
    month = F.col(schemas.MONTH_PARTITION)
    # Attackers of kills that are not stored lie in the partition without a month.
    moved = rows.where(month.isin([m for m in touched if m is not None]) | (month.isNull() & F.lit(None in touched)))
    for column, dimension in columns.items():
        change = changes[dimension].select(F.col("member_id").alias(column), F.col("surviving_id").alias("_id"), F.col("new_name").alias("_name"))
        moved = moved.join(change, column, "left").withColumn(column, F.coalesce("_id", column))
        if dimension == "pilots" and "pilot_name" in rows.columns:
            moved = moved.withColumn("pilot_name", F.coalesce("_name", "pilot_name"))
        moved = moved.drop("_id", "_name")
    wh.replace_partitions(table, moved.select(*rows.columns))


def rename_members(wh: Warehouse, catalog: DataFrame) -> DataFrame:
    """Rename and merge members everywhere; one row per changed member.

    Facts are rewritten before the dimensions, from which the changes follow, so a
    run that dies on the way finds the same changes again.
    """
    changes = {d: wh.stage(plan_renames(wh.ids_by_name(d), catalog, kind), f"{d}_renamed") for d, kind in KINDS.items()}
    point_at_survivors(wh, "killmail_attackers", changes, {"pilot_id": "pilots", "attacker_corporation_id": "corporations"})
    point_at_survivors(wh, "killmails", changes, {"pilot_id": "pilots", "victim_corporation_id": "corporations"})
    for dimension, change in changes.items():
        key, label = DIMENSIONS[dimension]
        if change.isEmpty():
            continue
        members = wh.read(dimension).join(change.withColumnRenamed("member_id", key), key, "left")
        members = members.where(F.col("surviving_id").isNull() | (F.col("surviving_id") == F.col(key)))
        wh.replace(dimension, members.select(key, F.coalesce("new_name", label).alias(label)))
    pilots, corporations = (changes[d].select(F.lit(d).alias("dimension"), "*") for d in KINDS)
    return pilots.unionByName(corporations)


def apply_renames(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Give stored pilots and corporations the names the catalog at ``landing`` has last."""
    src, wh = open_warehouse(spark, landing, warehouse)
    return rename_members(wh, src.catalog)
