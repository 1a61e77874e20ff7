"""Upstream id-to-name resolution against the catalog, and kill classification."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckyard import defaults
from wreckyard.sources.catalog import read_catalog
from wreckyard.sources.details import dedupe_details, nonzero

CHARACTER, CORPORATION, SYSTEM, TYPE, GROUP = "character", "corporation", "system", "type", "group"


def named(c: Column) -> Column:
    """A looked-up name, ``Unknown`` when the lookup failed or the name is null."""
    return F.coalesce(c, F.lit(defaults.UNKNOWN))


def referenced_ids(details: DataFrame) -> DataFrame:
    """Every id occurrence in the documents: ``kind, id`` (null and 0 are not ids).

    Each victim field and each attacker element counts once per detail row, so
    duplicate rows count again.
    """
    victim = details.select(
        F.col("victim.character_id").alias(CHARACTER),
        F.col("victim.corporation_id").alias(CORPORATION),
        F.col("solar_system_id").alias(SYSTEM),
        F.col("victim.ship_type_id").alias(TYPE),
    )
    victim_refs = victim.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("id")) for k in (CHARACTER, CORPORATION, SYSTEM, TYPE)])).alias("r")
    ).select("r.kind", "r.id")
    attackers = details.select(F.explode("attackers").alias("a"))
    attacker_refs = attackers.select(
        F.explode(F.array(
            F.struct(F.lit(CHARACTER).alias("kind"), F.col("a.character_id").alias("id")),
            F.struct(F.lit(CORPORATION).alias("kind"), F.col("a.corporation_id").alias("id")),
        )).alias("r")
    ).select("r.kind", "r.id")
    refs = victim_refs.unionByName(attacker_refs)
    return refs.where(nonzero(F.col("id")).isNotNull())


def resolve_names(details: DataFrame, catalog: DataFrame) -> DataFrame:
    """Name of every referenced (kind, id): the latest catalog name, else ``Unknown``."""
    ids = referenced_ids(details).distinct()
    current = read_catalog(catalog).select("kind", "id", "name")
    return ids.join(current, ["kind", "id"], "left").select("kind", "id", named(F.col("name")).alias("name"))


def catalog_misses(details: DataFrame, catalog: DataFrame) -> DataFrame:
    """Referenced ids the catalog cannot name, with reason and reference count.

    Groups are referenced through the latest row of each referenced type; a group
    counts the referenced type ids pointing at it.
    """
    current = read_catalog(catalog).select("kind", "id", "name", "group_id")
    counts = referenced_ids(details).groupBy("kind", "id").agg(F.count("*").alias("references"))
    groups = (
        counts.where(F.col("kind") == TYPE)
        .join(current.where(F.col("kind") == TYPE).select("id", "group_id"), "id")
        .where(nonzero(F.col("group_id")).isNotNull())
        .groupBy(F.col("group_id").alias("id"))
        .agg(F.count("*").alias("references"))
        .select(F.lit(GROUP).alias("kind"), "id", "references")
    )
    wanted = counts.unionByName(groups)
    looked_up = wanted.join(current.select("kind", "id", "name", F.lit(True).alias("_found")), ["kind", "id"], "left")
    return looked_up.where(F.col("name").isNull()).select(
        "kind", "id",
        F.when(F.col("_found").isNull(), F.lit("missing")).otherwise(F.lit("unnamed")).alias("reason"),
        F.col("references").cast("bigint").alias("references"),
    )


def ship_type_names(type_ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """``ship_type_id, ship_name, group_name`` by two hops: type to group to group name.

    Types and groups are fixed game content; Spark broadcasts both hops when
    their measured size is under the broadcast threshold.
    """
    current = read_catalog(catalog)
    types = current.where(F.col("kind") == TYPE).select(
        F.col("id").alias("ship_type_id"), F.col("name").alias("_type_name"), "group_id"
    )
    groups = current.where(F.col("kind") == GROUP).select(F.col("id").alias("group_id"), F.col("name").alias("_group_name"))
    return (
        type_ids.join(types, "ship_type_id", "left")
        .join(groups, "group_id", "left")
        .select(
            "ship_type_id",
            named(F.col("_type_name")).alias("ship_name"),
            named(F.col("_group_name")).alias("group_name"),
        )
    )


def resolve_ship_type(details: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ship and group name of every distinct victim ship type id in the documents."""
    ids = details.select(F.col("victim.ship_type_id").alias("ship_type_id")).where(
        F.col("ship_type_id").isNotNull()
    ).distinct()
    return ship_type_names(ids, catalog)


def kill_type(victim_corporation_id: Column, home_id: int) -> Column:
    """``LOSS`` when the victim's corporation is the home one, else ``KILL`` (null included)."""
    return F.when(victim_corporation_id.eqNullSafe(F.lit(home_id)), F.lit("LOSS")).otherwise(F.lit("KILL"))


def classify_kills(details: DataFrame, home_id: int) -> DataFrame:
    """KILL or LOSS per deduplicated document."""
    d = dedupe_details(details)
    return d.select("killmail_id", "kill_hash", kill_type(F.col("victim.corporation_id"), home_id).alias("kill_type"))


def home_corporation_id(feed_pages: DataFrame, catalog: DataFrame, name: str = defaults.HOME_CORPORATION) -> int:
    """Id of the feed corporation whose latest catalog name is ``name``.

    It decides which deaths are losses, so a name that fits none or several of the feed's
    corporations is an error. At most two ids reach the driver.
    """
    named = (
        catalog.where((F.col("kind") == CORPORATION) & F.col("name").isNotNull())
        .join(feed_pages.select(F.col("corporation_id").alias("id")).distinct(), "id", "left_semi")
        .groupBy("id")
        .agg(F.max_by("name", F.struct("fetched_at", "name")).alias("name"))
        .where(F.col("name") == F.lit(name))
    )
    found = [int(r["id"]) for r in named.limit(2).collect()]
    if len(found) != 1:
        raise ValueError(f"{len(found) or 'no'} feed corporations are called {name!r}; one must be")
    return found[0]


def lookup(ids: DataFrame, id_col: str, catalog_kind: DataFrame, out: str) -> DataFrame:
    """Left-join the current name of ``id_col`` as ``out`` (``Unknown`` on a miss or a 0 id)."""
    names = catalog_kind.select(F.col("id").alias(f"_{out}_id"), F.col("name").alias(f"_{out}_name"))
    joined = ids.join(names, nonzero(ids[id_col]) == names[f"_{out}_id"], "left")
    return joined.withColumn(out, named(F.col(f"_{out}_name"))).drop(f"_{out}_id", f"_{out}_name")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
