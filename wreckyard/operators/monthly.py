"""Monthly activity: cards, daily and hourly series, top ship types and pilots.

Facts are counted once each. ``KILL`` rows are destroyed value, ``LOSS`` rows lost
value. Month filters are half-open time ranges; on a warehouse partitioned by
``kill_month`` the same filter also prunes partitions.

The parts of a report take the columns ``by``: given those, they are worked out for each
group of facts at once instead of for all facts together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckyard import schemas
from wreckyard.functions import isk_label, month_label, wall_clock

KILL, LOSS = "KILL", "LOSS"


def zero() -> Column:
    """0.00 typed like a summed value."""
    return F.lit(0).cast(schemas.SUM_VALUE)


def month_range(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def month_facts(killmails: DataFrame, year: int, month: int, *others: tuple[int, int]) -> DataFrame:
    """Facts of one calendar month, and of ``others``, by a range predicate that reaches the Parquet scan."""
    months = sorted({(year, month), *others})
    start, end = month_range(*months[0])[0], month_range(*months[-1])[1]
    ts = F.col("kill_datetime")
    cond = (ts >= wall_clock(start)) & (ts < wall_clock(end))
    if len(months) > 1:
        cond = cond & month_label(ts).isin(_labels(months))
    if schemas.MONTH_PARTITION in killmails.columns:
        cond = cond & F.col(schemas.MONTH_PARTITION).isin(_labels(months))
    return killmails.where(cond)


def month_attackers(attackers: DataFrame, year: int, month: int, *others: tuple[int, int]) -> DataFrame:
    """Attackers that can belong to kills of these months: those of their partitions, if the table has any."""
    if schemas.MONTH_PARTITION not in attackers.columns:
        return attackers
    return attackers.where(F.col(schemas.MONTH_PARTITION).isin(_labels([(year, month), *others])))


def _labels(months: list[tuple[int, int]]) -> list[str]:
    return [f"{year:04d}-{month:02d}" for year, month in months]


def _top(rows: DataFrame, by: Sequence[str], order: tuple[Column, ...], k: int) -> DataFrame:
    """The first ``k`` rows of each group."""
    if not by:
        return rows.orderBy(*order).limit(k)
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")


def _sum_of(kind: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("kill_type") == kind, F.col("value"))), zero()).cast(schemas.SUM_VALUE)


def _count_of(kind: str) -> Column:
    return F.count_if(F.col("kill_type") == kind)


def kd_ratio_of(kills: Column, losses: Column) -> Column:
    """kills ÷ losses rounded half up to cents, computed in decimal; null without losses."""
    ratio = kills.cast("decimal(20,0)") / losses.cast("decimal(20,0)")
    return F.when(losses > 0, F.round(ratio, 2)).cast("decimal(20,2)")


def efficiency_of(destroyed: Column, lost: Column) -> Column:
    """100 × destroyed ÷ (destroyed + lost), half up to one decimal; null when both are 0."""
    total = destroyed + lost
    pct = F.lit(100).cast("decimal(3,0)") * destroyed / total
    return F.when(total != 0, F.round(pct, 1)).cast("decimal(10,1)")


def daily_kills(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per calendar day with a kill: kill count and destroyed value."""
    return (
        facts.where(F.col("kill_type") == KILL)
        .groupBy(*by, F.to_date("kill_datetime").alias("day"))
        .agg(F.count("*").alias("kills"), F.sum("value").cast(schemas.SUM_VALUE).alias("destroyed_value"))
    )


def daily_kills_vs_losses(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per day with any fact: destroyed and lost value, 0.00 when a side is absent."""
    return (
        facts.where(F.col("kill_type").isin(KILL, LOSS))
        .groupBy(*by, F.to_date("kill_datetime").alias("day"))
        .agg(_sum_of(KILL).alias("destroyed_value"), _sum_of(LOSS).alias("lost_value"))
    )


def kd_ratio(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row: kills, losses and their ratio."""
    agg = facts.groupBy(*by).agg(_count_of(KILL).alias("kills"), _count_of(LOSS).alias("losses"))
    return agg.select(*by, "kills", "losses", kd_ratio_of(F.col("kills"), F.col("losses")).alias("ratio"))


def isk_efficiency(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row: destroyed and lost value, efficiency and their money labels (with T)."""
    agg = facts.groupBy(*by).agg(_sum_of(KILL).alias("destroyed_value"), _sum_of(LOSS).alias("lost_value"))
    return agg.select(
        *by,
        "destroyed_value",
        "lost_value",
        efficiency_of(F.col("destroyed_value"), F.col("lost_value")).alias("efficiency"),
        isk_label(F.col("destroyed_value"), with_trillions=True).alias("destroyed_label"),
        isk_label(F.col("lost_value"), with_trillions=True).alias("lost_label"),
    )


def hourly_kills(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Kills per hour of day, all 24 hours present.

    The per-hour counts (at most 24) are folded into one map and read back along
    the fixed 0..23 axis, so missing hours come out as 0 without a join.
    """
    # Losses are counted as 0, not left out: a group without any kill has its 24 hours, too.
    counts = facts.groupBy(*by, F.hour("kill_datetime").alias("hour")).agg(_count_of(KILL).alias("kills"))
    folded = counts.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("hour", "kills"))).alias("m"))
    return folded.select(*by, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), "m").select(
        *by,
        F.col("hour").cast("int").alias("hour"),
        F.coalesce(F.try_element_at(F.coalesce("m", F.create_map().cast("map<int,bigint>")), F.col("hour")), F.lit(0))
        .cast("bigint")
        .alias("kills"),
    )


def peak_hour(hourly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The hour with most kills, earliest on a tie, as ``HH:00``."""
    top = _top(hourly, by, (F.col("kills").desc(), F.col("hour").asc()), 1)
    return top.select(
        *by,
        F.concat(F.lpad(F.col("hour").cast("string"), 2, "0"), F.lit(":00")).alias("peak_hour"), "kills"
    )


def top_ship_types(
    facts: DataFrame, systems: DataFrame, pilots: DataFrame, ships: DataFrame, ship_types: DataFrame, k: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Ship types by destroyed value, with kill count and rounded share of the leader.

    Only kills whose system, pilot, ship and ship type all exist count. Systems,
    ships and types are fixed game content, broadcast by Spark's size check;
    pilots grow, so the pilot check is a semi-join that shuffles unless one side
    is measured small.
    """
    typed = ships.join(ship_types, "ship_type_id").select("ship_id", "type_name")
    kills = (
        facts.where(F.col("kill_type") == KILL)
        .select(*by, "system_id", "pilot_id", "ship_id", "value")
        .join(systems.select("system_id"), "system_id", "left_semi")
        .join(typed, "ship_id")
        .join(pilots.select("pilot_id"), "pilot_id", "left_semi")
    )
    per_type = kills.groupBy(*by, "type_name").agg(
        F.count("*").alias("kills"), F.sum("value").cast(schemas.SUM_VALUE).alias("destroyed_value")
    )
    order = (F.col("destroyed_value").desc(), F.col("type_name").asc())
    top = _top(per_type, by, order, k)
    w = Window.partitionBy(*by).orderBy(*order)
    leader = F.first("destroyed_value").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.when(leader != 0, F.round(F.lit(100).cast("decimal(3,0)") * F.col("destroyed_value") / leader, 0))
    return top.select(
        *by,
        F.row_number().over(w).cast("int").alias("rank"),
        "type_name",
        "kills",
        "destroyed_value",
        share.cast("int").alias("share"),
    )


def home_attackers(attackers: DataFrame, corporations: DataFrame, corporation: str) -> DataFrame:
    """Attacker rows with a pilot whose corporation's name lower-cases to ``corporation``."""
    home = corporations.where(F.lower("corporation_name") == F.lit(corporation.lower())).select(
        F.col("corporation_id").alias("attacker_corporation_id")
    )
    return attackers.where(F.col("pilot_id").isNotNull()).join(
        home, "attacker_corporation_id", "left_semi"
    )


def top_pilots(
    facts: DataFrame, attackers: DataFrame, corporations: DataFrame, corporation: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Home pilots by kills taken part in; each participant gets full credit.

    A (kill, pilot) pair counts once. Ties: value desc, then name.
    """
    kills = facts.where(F.col("kill_type") == KILL).select(*by, "killmail_id", "value")
    pairs = (
        home_attackers(attackers, corporations, corporation)
        .select("killmail_id", "pilot_name")
        .distinct()
        .join(kills, "killmail_id")
    )
    per_pilot = pairs.groupBy(*by, "pilot_name").agg(
        F.count("*").alias("kills"), F.sum("value").cast(schemas.SUM_VALUE).alias("destroyed_value")
    )
    order = (F.col("kills").desc(), F.col("destroyed_value").desc(), F.col("pilot_name").asc())
    top = _top(per_pilot, by, order, k)
    return top.select(
        *by,
        F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("int").alias("rank"),
        "pilot_name", "kills", "destroyed_value",
    )


def monthly_cards(killmails: DataFrame) -> DataFrame:
    """Headline cards for every month with a fact."""
    agg = killmails.groupBy(month_label(F.col("kill_datetime")).alias("month")).agg(
        _count_of(KILL).alias("kills"),
        _count_of(LOSS).alias("losses"),
        _sum_of(KILL).alias("destroyed_value"),
        _sum_of(LOSS).alias("lost_value"),
    )
    return agg.select(
        "month", "kills", "losses", "destroyed_value", "lost_value",
        kd_ratio_of(F.col("kills"), F.col("losses")).alias("kd_ratio"),
        efficiency_of(F.col("destroyed_value"), F.col("lost_value")).alias("efficiency"),
    )


def system_activity_monthly(killmails: DataFrame, systems: DataFrame) -> DataFrame:
    """Per system (null its own group) and month: kills, losses and their values.

    The aggregation combines map-side first, so a system holding a large share of
    all kills costs one partial row per task before the shuffle.
    """
    agg = killmails.groupBy("system_id", month_label(F.col("kill_datetime")).alias("month")).agg(
        _count_of(KILL).alias("kills"),
        _count_of(LOSS).alias("losses"),
        _sum_of(KILL).alias("destroyed_value"),
        _sum_of(LOSS).alias("lost_value"),
    )
    return agg.join(systems, "system_id", "left").select(
        "system_id", "month", "system_name", "kills", "losses", "destroyed_value", "lost_value"
    )


def pilot_activity_monthly(
    killmails: DataFrame, attackers: DataFrame, corporations: DataFrame, corporation: str
) -> DataFrame:
    """Per home pilot name and month: kills, final blows, damage and destroyed value.

    First collapses each (pilot, kill) to one row, so repeated attacker rows add
    damage but never count a kill or its value twice.
    """
    kills = killmails.where(F.col("kill_type") == KILL).select(
        "killmail_id", "value", month_label(F.col("kill_datetime")).alias("month")
    )
    per_kill = (
        home_attackers(attackers, corporations, corporation)
        .select("killmail_id", "pilot_name", "final_blow", "damage_done")
        .groupBy("killmail_id", "pilot_name")
        .agg(
            F.max(F.coalesce(F.col("final_blow"), F.lit(False))).alias("fb"),
            F.sum("damage_done").alias("damage"),
        )
        .join(kills, "killmail_id")
    )
    return per_kill.groupBy("pilot_name", "month").agg(
        F.count("*").alias("kills"),
        F.count_if("fb").alias("final_blows"),
        F.coalesce(F.sum("damage"), zero()).cast(schemas.SUM_VALUE).alias("damage"),
        F.sum("value").cast(schemas.SUM_VALUE).alias("destroyed_value"),
    )


def loss_attackers_monthly(killmails: DataFrame, attackers: DataFrame, corporations: DataFrame) -> DataFrame:
    """Per attacker corporation and month: the stored losses it took part in.

    ``losses`` counts distinct ``LOSS`` killmails with at least one attacker row of
    the corporation, ``final_blows`` those where one of its rows landed the final
    blow, ``pilots`` its distinct characters involved and ``lost_value`` the summed
    value of those killmails, each counted once however many of its pilots were
    there. Rows without a known corporation are left out. Every step is a grouped
    aggregation with a map-side partial step, so a corporation present on a large
    share of losses does not gather its rows into one task.
    """
    losses = killmails.where(F.col("kill_type") == LOSS).select(
        "killmail_id", "value", month_label(F.col("kill_datetime")).alias("month")
    )
    named = corporations.select(F.col("corporation_id").alias("attacker_corporation_id"), "corporation_name")
    rows = (
        attackers.select("killmail_id", "attacker_corporation_id", "pilot_id", "final_blow")
        .join(named, "attacker_corporation_id")
        .join(losses.select("killmail_id", "month"), "killmail_id")
    )
    per_kill = (
        rows.groupBy("corporation_name", "killmail_id")
        .agg(F.max(F.coalesce(F.col("final_blow"), F.lit(False))).alias("fb"))
        .join(losses, "killmail_id")
    )
    counted = per_kill.groupBy("corporation_name", "month").agg(
        F.count("*").alias("losses"),
        F.count_if("fb").alias("final_blows"),
        F.sum("value").cast(schemas.SUM_VALUE).alias("lost_value"),
    )
    pilots = (
        rows.where(F.col("pilot_id").isNotNull())
        .groupBy("corporation_name", "month")
        .agg(F.count_distinct("pilot_id").alias("pilots"))
    )
    return counted.join(pilots, ["corporation_name", "month"], "left").select(
        "corporation_name", "month", "losses", "final_blows",
        F.coalesce(F.col("pilots"), F.lit(0)).cast("bigint").alias("pilots"), "lost_value",
    )


def monthly_active_pilots(killmails: DataFrame, attackers: DataFrame, pilots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct characters per month: attackers and named victims together.

    HyperLogLog++ (``approx_count_distinct``) keeps a fixed-size sketch per month,
    so memory does not grow with the number of characters.
    """
    months = killmails.select("killmail_id", "pilot_id", month_label(F.col("kill_datetime")).alias("month"))
    unknown = pilots.where(F.col("pilot_name") == F.lit("Unknown")).select("pilot_id")
    victims = months.join(unknown, "pilot_id", "left_anti").select("month", "pilot_id")
    attacking = (
        attackers.where(F.col("pilot_id").isNotNull())
        .select("killmail_id", "pilot_id")
        .join(months.select("killmail_id", "month"), "killmail_id")
        .select("month", "pilot_id")
    )
    everyone = victims.where(F.col("pilot_id").isNotNull()).unionByName(attacking)
    per_month = everyone.groupBy("month").agg(F.approx_count_distinct("pilot_id", rsd).cast("double").alias("active_pilots"))
    return months.select("month").distinct().join(per_month, "month", "left").select(
        "month", F.coalesce("active_pilots", F.lit(0.0)).alias("active_pilots")
    )


def isk_labels(killmails: DataFrame) -> DataFrame:
    """Money label of every stored fact's value."""
    return killmails.select("killmail_id", isk_label(F.col("value")).alias("value_label"))


def changes_since(killmails: DataFrame, published: DataFrame) -> DataFrame:
    """Months with kills stored since their report, ``published`` (month, published_at), and their figures then and now.

    A kill without a load time counts as stored before.
    """
    facts = killmails.withColumn("month", month_label(F.col("kill_datetime"))).join(published, "month")
    late = F.coalesce(F.col("created_at") >= F.col("published_at"), F.lit(False))
    figures = []
    for kind, count, value in ((KILL, "kills", "destroyed_value"), (LOSS, "losses", "lost_value")):
        for prefix, among in (("published_", (F.col("kill_type") == kind) & ~late), ("", F.col("kill_type") == kind)):
            figures += [F.count_if(among).alias(prefix + count), F.coalesce(F.sum(F.when(among, F.col("value"))), zero()).cast(schemas.SUM_VALUE).alias(prefix + value)]
    months = facts.groupBy("month").agg(F.count_if(late).alias("late_killmails"), *figures).where("late_killmails > 0")
    return months.select("month", "late_killmails", *[p + c for c in ("kills", "losses", "destroyed_value", "lost_value") for p in ("published_", "")])
