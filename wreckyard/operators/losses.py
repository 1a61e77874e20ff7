"""Loss leaderboards: home-corporation losses of one ship, rolled up to players.

The base is a star join of the facts with pilots, ships, ship types and the victim
corporation. Losses are selected by the victim corporation's name (case-insensitive)
and the ship's name (exact) or type name (case-insensitive); ``kill_type`` is not
used. Per-pilot aggregates come first; players are then formed through the roster,
so unlisted characters drop out of every player figure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckyard import schemas
from wreckyard.functions import (
    character_list,
    elapsed_days,
    isk_label,
    month_label,
    period_label,
    wall_clock,
)
from wreckyard.sources import read_roster, roster_aliases

LOSS_COLUMNS = ["killmail_id", "kill_hash", "kill_datetime", "system_id", "pilot_name", "value"]


def window_start_days(as_of: dt.date, days: int) -> dt.datetime:
    """Midnight ``days`` days before ``as_of``: the inclusive lower bound of a trailing window."""
    d = as_of - dt.timedelta(days=days)
    return dt.datetime(d.year, d.month, d.day)


def window_start_months(as_of: dt.date, months: int) -> dt.datetime:
    """Midnight ``months`` calendar months before ``as_of`` (day clamped to the month end)."""
    total = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    day = min(as_of.day, (next_first - dt.timedelta(days=1)).day)
    return dt.datetime(year, month, day)


def ship_losses(
    killmails: DataFrame,
    pilots: DataFrame,
    ships: DataFrame,
    ship_types: DataFrame,
    corporations: DataFrame,
    corporation: str,
    ship: str | None = None,
    ship_type: str | None = None,
    since: dt.datetime | None = None,
) -> DataFrame:
    """Selected losses: one row per fact, with the victim's pilot name.

    Ships and ship types are fixed game content (hundreds of rows), and the victim
    corporation filter keeps the few ids whose name lower-cases to ``corporation``,
    so those sides are small and Spark's size check broadcasts them. Pilots grow
    with the data; that join shuffles unless adaptive execution measures the
    filtered losses as small and broadcasts them instead.
    The optional ``since`` bound is a plain range predicate pushed to the scan.
    """
    typed_ships = ships.join(ship_types, "ship_type_id").select("ship_id", "ship_name", "type_name")
    if ship is not None:
        typed_ships = typed_ships.where(F.col("ship_name") == F.lit(ship))
    if ship_type is not None:
        typed_ships = typed_ships.where(F.lower("type_name") == F.lit(ship_type.lower()))
    home = corporations.where(F.lower("corporation_name") == F.lit(corporation.lower())).select(
        F.col("corporation_id").alias("victim_corporation_id")
    )
    if since is not None and schemas.MONTH_PARTITION in killmails.columns:
        # Opens only the month folders that can hold such losses.
        killmails = killmails.where(F.col(schemas.MONTH_PARTITION) >= F.lit(f"{since:%Y-%m}"))
    facts = killmails.select(
        "killmail_id", "kill_hash", "kill_datetime", "system_id", "pilot_id", "ship_id",
        "value", "victim_corporation_id",
    )
    if since is not None:
        facts = facts.where(F.col("kill_datetime") >= wall_clock(since))
    return (
        facts.join(typed_ships.select("ship_id"), "ship_id")
        .join(home, "victim_corporation_id")
        .join(pilots, "pilot_id")
        .select(*LOSS_COLUMNS)
    )


def pilot_losses(losses: DataFrame) -> DataFrame:
    """Per pilot name: losses, total, exact average rounded to cents, first and last loss."""
    agg = losses.groupBy("pilot_name").agg(
        F.count("*").alias("losses"),
        F.sum("value").cast(schemas.SUM_VALUE).alias("total_value"),
        F.min("kill_datetime").alias("first_loss"),
        F.max("kill_datetime").alias("last_loss"),
    )
    return agg.withColumn("average_value", average(F.col("total_value"), F.col("losses")))


def average(total: Column, count: Column) -> Column:
    """``total ÷ count`` in decimal, rounded half up to cents."""
    return F.round(total / count.cast("decimal(20,0)"), 2).cast(schemas.SUM_VALUE)


def pilot_losses_with_period(losses: DataFrame) -> DataFrame:
    """:func:`pilot_losses` plus whole days from first to last loss."""
    return pilot_losses(losses).withColumn(
        "period_days", elapsed_days(F.col("first_loss"), F.col("last_loss"))
    )


def pilot_losses_monthly(losses: DataFrame) -> DataFrame:
    """Per month label and pilot name: losses and total value."""
    return losses.groupBy(month_label(F.col("kill_datetime")).alias("month"), "pilot_name").agg(
        F.count("*").alias("losses"),
        F.sum("value").cast(schemas.SUM_VALUE).alias("total_value"),
    )


def attribute_to_players(pilot_rows: DataFrame, roster_lines: DataFrame) -> DataFrame:
    """Attach ``player_id`` and ``main_character`` by lower-cased pilot name; unlisted rows drop."""
    roster = read_roster(roster_lines).select(
        "alias_key", "player_id", F.col("player_name").alias("main_character")
    )
    return pilot_rows.join(roster, F.lower(pilot_rows["pilot_name"]) == roster["alias_key"]).drop(
        "alias_key"
    )


def player_losses(pilot_stats: DataFrame, roster_lines: DataFrame) -> DataFrame:
    """Per player: main, losses, value, first and last loss, characters and best pilot.

    ``best`` is the player's highest (pilot losses, pilot value) pair, the tie-break
    of the leaderboards. Decimal sums keep results independent of partitioning.
    """
    rows = attribute_to_players(pilot_stats, roster_lines)
    return rows.groupBy("player_id").agg(
        F.first("main_character").alias("main_character"),
        F.sum("losses").cast("bigint").alias("losses"),
        F.sum("total_value").cast(schemas.SUM_VALUE).alias("total_value"),
        F.min("first_loss").alias("first_loss"),
        F.max("last_loss").alias("last_loss"),
        F.count("*").alias("character_count"),
        character_list(F.collect_list("pilot_name")).alias("characters"),
        F.max(F.struct(F.col("losses").alias("l"), F.col("total_value").alias("v"))).alias("best"),
    )


def rank_top(rows: DataFrame, k: int, order: tuple[Column, ...]) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in a ``rank`` column, no shared ranks.

    ``orderBy().limit()`` plans as one top-k step in which each task keeps only k
    rows; the numbering window then runs over at most k rows.
    """
    top = rows.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def leaderboard_order() -> tuple[Column, ...]:
    """Losses desc, then the best pilot's (count, value) desc, then player id asc."""
    return (
        F.col("losses").desc(),
        F.col("best.l").desc(),
        F.col("best.v").desc(),
        F.col("player_id").asc(),
    )


def top_players(players: DataFrame, k: int) -> DataFrame:
    """Leaderboard rows: rank, player, main, losses, value, characters, first and last loss."""
    return rank_top(players, k, leaderboard_order()).select(
        "rank", "player_id", "main_character", "losses", "total_value", "characters",
        "first_loss", "last_loss", "character_count",
    )


def top_players_all_time(players: DataFrame, k: int) -> DataFrame:
    """Top ``k`` players over all time, with the first-to-last loss period."""
    return top_players(players, k).select(
        "rank", "player_id", "main_character", "losses", "total_value", "characters",
        period_label(F.col("first_loss"), F.col("last_loss")).alias("period"),
    )


def top_players_recent(players: DataFrame, k: int) -> DataFrame:
    """Top ``k`` players of a trailing window, with average value and money label."""
    return top_players(players, k).select(
        "rank", "player_id", "main_character", "losses", "total_value",
        average(F.col("total_value"), F.col("losses")).alias("average_value"),
        isk_label(F.col("total_value")).alias("value_label"),
        "characters",
    )


def ranking_totals(players: DataFrame) -> DataFrame:
    """One row: summed losses and value and the number of players with a loss.

    A global aggregate always yields one row; empty input gives 0, 0.00, 0, 0.00K.
    """
    agg = players.agg(
        F.coalesce(F.sum("losses"), F.lit(0)).cast("bigint").alias("total_losses"),
        F.coalesce(F.sum("total_value"), F.lit(0)).cast(schemas.SUM_VALUE).alias("total_value"),
        F.count_if(F.col("losses") > 0).alias("players"),
    )
    return agg.withColumn("value_label", isk_label(F.col("total_value")))


def unlisted_pilots(pilot_stats: DataFrame, roster_lines: DataFrame) -> DataFrame:
    """Pilots whose lower-cased name matches no roster alias: losses and value."""
    aliases = roster_aliases(roster_lines)
    return pilot_stats.join(
        aliases, F.lower(pilot_stats["pilot_name"]) == aliases["alias_key"], "left_anti"
    ).select("pilot_name", "losses", "total_value")


def player_losses_monthly(monthly: DataFrame, roster_lines: DataFrame) -> DataFrame:
    """Per player and month: summed losses of the player's listed pilots."""
    rows = attribute_to_players(monthly, roster_lines)
    return rows.groupBy("player_id", "month").agg(F.sum("losses").cast("bigint").alias("losses"))


def trend_months(as_of: dt.date, months: int) -> list[str]:
    """The ``months`` month labels ending with the month of ``as_of``, oldest first."""
    labels = []
    total = as_of.year * 12 + as_of.month - 1
    for back in range(months - 1, -1, -1):
        year, month = divmod(total - back, 12)
        labels.append(f"{year:04d}-{month + 1:02d}")
    return labels


def top_players_trend(
    monthly: DataFrame, roster_lines: DataFrame, as_of: dt.date, months: int, k: int
) -> DataFrame:
    """:func:`ranked_trend` without the players' ranks."""
    return ranked_trend(monthly, roster_lines, as_of, months, k).drop("rank")


def ranked_trend(monthly: DataFrame, roster_lines: DataFrame, as_of: dt.date, months: int, k: int) -> DataFrame:
    """Dense monthly loss counts of the ``k`` players with most losses in the window.

    ``monthly`` holds per-pilot monthly rows of the whole trailing window. Players
    rank by losses, then by their best (month, pilot monthly count), then id. The
    axis is the ``months`` labels ending at ``as_of``; each chosen player's row is
    expanded over that fixed axis, so no join against a month table is needed.
    """
    rows = attribute_to_players(monthly, roster_lines)
    players = rows.groupBy("player_id").agg(
        F.first("main_character").alias("main_character"),
        F.sum("losses").alias("losses"),
        F.max(F.struct(F.col("month").alias("m"), F.col("losses").alias("c"))).alias("best"),
    )
    order = (F.col("losses").desc(), F.col("best.m").desc(), F.col("best.c").desc(), F.col("player_id").asc())
    chosen = rank_top(players, k, order)
    axis = F.array(*[F.lit(m) for m in trend_months(as_of, months)])
    grid = chosen.select("player_id", "main_character", "rank", F.explode(axis).alias("month"))
    counts = rows.groupBy("player_id", "month").agg(F.sum("losses").alias("n"))
    return grid.join(counts, ["player_id", "month"], "left").select(
        "player_id", "main_character", "month", F.coalesce("n", F.lit(0)).cast("bigint").alias("losses"), "rank"
    )


def recent_losses(losses: DataFrame, systems: DataFrame) -> DataFrame:
    """Each selected loss with its system name (null when absent), newest first."""
    return (
        losses.join(systems, "system_id", "left")
        .select("killmail_id", "kill_datetime", "pilot_name", "system_name", "value", "kill_hash")
        .orderBy(F.col("kill_datetime").desc(), F.col("killmail_id").desc())
    )
