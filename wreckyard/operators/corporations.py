"""One month of any number of corporations: kills and losses by day, hour, ship type, pilot and player."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wreckyard import defaults, schemas
from wreckyard.operators.monthly import month_attackers, month_facts, zero
from wreckyard.operators.names import CORPORATION, union_all
from wreckyard.sources.catalog import read_catalog
from wreckyard.sources.roster import read_roster
from wreckyard.sources.tables import TableSet

#: Labels that a ranked section keeps, and what they are ranked by.
RANKED = {"ship_type": (defaults.TOP_SHIP_TYPES, "destroyed_value", "kills"), "pilot": (defaults.TOP_PILOTS, "kills", "destroyed_value"), "player": (defaults.TOP_PLAYERS, "losses", "lost_value")}


def tracked_corporations(t: TableSet, ids: list[int] | None = None) -> DataFrame:
    """``corporation_id, member_id``: upstream ids with the stored members of their latest name, ignoring case."""
    wanted = t.feed_pages.select("corporation_id").distinct() if ids is None else t.spark.createDataFrame([(i,) for i in ids], "corporation_id long")
    names = read_catalog(t.catalog).where(F.col("kind") == CORPORATION).select(F.col("id").alias("corporation_id"), F.lower("name").alias("name"))
    members = t.corporations.select(F.lower("corporation_name").alias("name"), F.col("corporation_id").alias("member_id"))
    return wanted.join(names, "corporation_id").join(members, "name").select("corporation_id", "member_id").distinct()


def corporation_report(t: TableSet, tracked: DataFrame, roster_lines: DataFrame, year: int, month: int) -> DataFrame:
    """Rows of every section, numbered by ``position`` within each corporation and section.

    A kill counts once for each label: as a loss of its victim's corporation, else as a kill
    of each corporation among its attackers.
    """
    facts = month_facts(t.killmails, year, month).select("killmail_id", "kill_datetime", "ship_id", "pilot_id", "victim_corporation_id", "value")
    lost = facts.join(tracked, F.col("victim_corporation_id") == F.col("member_id")).select("corporation_id", *facts.columns, F.lit(True).alias("loss"))
    took_part = month_attackers(t.killmail_attackers, year, month).select("killmail_id", "attacker_corporation_id", F.when(F.col("pilot_id").isNotNull(), F.col("pilot_name")).alias("pilot_name"))
    took_part = took_part.join(tracked, F.col("attacker_corporation_id") == F.col("member_id")).select("corporation_id", "killmail_id", "pilot_name").distinct()
    took_part = took_part.join(facts, "killmail_id").join(lost.select("corporation_id", "killmail_id"), ["corporation_id", "killmail_id"], "left_anti").checkpoint()
    won = took_part.drop("pilot_name").distinct().withColumn("loss", F.lit(False))
    each = won.select(*lost.columns).unionByName(lost).checkpoint()

    figures = ["corporation_id", "killmail_id", "loss", "value"]
    label = lambda rows, section, name, key=None: rows.select(*figures, F.lit(section).alias("section"), F.col(key or name).cast("string").alias("key"), F.col(name).cast("string").alias("label"))
    period = f"{year:04d}-{month:02d}"
    ships = t.ships.join(t.ship_types, "ship_type_id").select("ship_id", "type_name")
    pilots = took_part.where("pilot_name IS NOT NULL").withColumn("loss", F.lit(False)).select(*figures, "pilot_name").unionByName(
        lost.join(t.pilots, "pilot_id").select(*figures, "pilot_name")
    )
    players = pilots.join(read_roster(roster_lines), F.lower("pilot_name") == F.col("alias_key")).select(*figures, "player_id", "player_name").distinct()
    labelled = union_all([
        label(each.withColumn("month", F.lit(period)), "total", "month"),
        label(each.withColumn("day", F.to_date("kill_datetime")), "day", "day"),
        label(each.withColumn("hour", F.date_format("kill_datetime", "HH")), "hour", "hour"),
        label(each.join(ships, "ship_id"), "ship_type", "type_name"),
        label(pilots, "pilot", "pilot_name"),
        label(players, "player", "player_name", "player_id"),
    ])
    # Months and hours are reported without a kill, too.
    always = F.array(F.struct(F.lit("total").alias("section"), F.lit(period).alias("key")), *[F.struct(F.lit("hour").alias("section"), F.lit(f"{h:02d}").alias("key")) for h in range(24)])
    blank = tracked.select("corporation_id").distinct().select("corporation_id", F.explode(always).alias("at")).select(
        "corporation_id", F.lit(None).cast("long").alias("killmail_id"), F.lit(None).cast("boolean").alias("loss"), F.lit(None).cast(schemas.KILLMAILS["value"].dataType).alias("value"),
        "at.section", "at.key", F.col("at.key").alias("label"),
    )
    money = lambda which: F.coalesce(F.sum(F.when(which, F.col("value"))), zero()).cast(schemas.SUM_VALUE)
    sums = labelled.unionByName(blank).groupBy("corporation_id", "section", "key", "label").agg(
        F.count_if(~F.col("loss")).alias("kills"), F.count_if("loss").alias("losses"), money(~F.col("loss")).alias("destroyed_value"), money(F.col("loss")).alias("lost_value"),
    )
    parts = []
    within = Window.partitionBy("corporation_id", "section")
    for section, (most, first, second) in RANKED.items():
        rows = sums.where((F.col("section") == section) & (F.col("losses" if section == "player" else "kills") > 0))
        order = [F.desc(first), *([F.desc(second)] if section != "ship_type" else []), "key"]
        parts.append(rows.withColumn("position", F.row_number().over(within.orderBy(*order))).where(F.col("position") <= most))
    parts.append(sums.where(~F.col("section").isin(*RANKED)).withColumn("position", F.row_number().over(within.orderBy("key"))))
    return union_all(parts).select("corporation_id", "section", "position", "label", "kills", "losses", "destroyed_value", "lost_value")
