"""Loss leaderboard jobs of the home corporation, with the report defaults.

Every job takes ``(spark, path)`` plus optional parameters: the ship (or ship
type), the report date ``as_of`` and the list sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wreckyard import defaults
from wreckyard.operators import losses as ops
from wreckyard.session import configure
from wreckyard.sources import TableSet
from wreckyard.sources.roster import roster_conflicts as _roster_conflicts


def _tables(spark: SparkSession, path: str) -> TableSet:
    configure(spark)
    return TableSet(spark, path)


def selected_losses(
    t: TableSet,
    ship: str | None = defaults.LEADERBOARD_SHIP,
    ship_type: str | None = None,
    since: dt.datetime | None = None,
    corporation: str = defaults.HOME_CORPORATION,
) -> DataFrame:
    """Home-corporation losses of one ship (or ship type) from the stored star schema."""
    return ops.ship_losses(
        t.killmails, t.pilots, t.ships, t.ship_types, t.corporations,
        corporation, ship=ship, ship_type=ship_type, since=since,
    )


def _players(t: TableSet, losses: DataFrame) -> DataFrame:
    return ops.player_losses(ops.pilot_losses(losses), t.roster_lines)


def top_players_all_time(
    spark: SparkSession, path: str, ship: str = defaults.LEADERBOARD_SHIP, k: int = defaults.TOP_PLAYERS
) -> DataFrame:
    """Top players by all-time losses of ``ship``, characters rolled up through the roster."""
    t = _tables(spark, path)
    return ops.top_players_all_time(_players(t, selected_losses(t, ship)), k)


def beacon_top_players_all_time(spark: SparkSession, path: str) -> DataFrame:
    """The deployable leaderboard: :func:`top_players_all_time` for the salvage beacon."""
    return top_players_all_time(spark, path, ship=defaults.BEACON_SHIP)


def top_players_by_ship_type(
    spark: SparkSession, path: str, ship_type: str = defaults.LEADERBOARD_SHIP_TYPE,
    k: int = defaults.TOP_PLAYERS,
) -> DataFrame:
    """All-time leaderboard selecting losses by ship type name, case-insensitive."""
    t = _tables(spark, path)
    return ops.top_players_all_time(_players(t, selected_losses(t, None, ship_type=ship_type)), k)


def top_players_30d(
    spark: SparkSession, path: str, ship: str = defaults.LEADERBOARD_SHIP,
    as_of: dt.date = defaults.AS_OF, days: int = defaults.RECENT_DAYS, k: int = defaults.TOP_PLAYERS,
) -> DataFrame:
    """Top players by losses since midnight ``days`` days before ``as_of`` (no upper bound)."""
    t = _tables(spark, path)
    since = ops.window_start_days(as_of, days)
    return ops.top_players_recent(_players(t, selected_losses(t, ship, since=since)), k)


def ranking_totals(spark: SparkSession, path: str, ship: str = defaults.LEADERBOARD_SHIP) -> DataFrame:
    """Totals over all roster players of the all-time leaderboard."""
    t = _tables(spark, path)
    return ops.ranking_totals(_players(t, selected_losses(t, ship)))


def player_losses(spark: SparkSession, path: str, ship: str = defaults.LEADERBOARD_SHIP) -> DataFrame:
    """All-time losses per roster player, no top-k cut."""
    t = _tables(spark, path)
    return _players(t, selected_losses(t, ship)).select(
        "player_id", "main_character", "losses", "total_value", "first_loss", "last_loss",
        "character_count", "characters",
    )


def pilot_losses_all_time(spark: SparkSession, path: str, ship: str = defaults.LEADERBOARD_SHIP) -> DataFrame:
    """Per pilot: all-time losses, value, average, first and last loss, whole days between."""
    t = _tables(spark, path)
    return ops.pilot_losses_with_period(selected_losses(t, ship)).select(
        "pilot_name", "losses", "total_value", "average_value", "first_loss", "last_loss", "period_days"
    )


def pilot_losses_30d(
    spark: SparkSession, path: str, ship: str = defaults.LEADERBOARD_SHIP,
    as_of: dt.date = defaults.AS_OF, days: int = defaults.RECENT_DAYS,
) -> DataFrame:
    """Per pilot: losses of the trailing ``days`` window."""
    t = _tables(spark, path)
    since = ops.window_start_days(as_of, days)
    return ops.pilot_losses(selected_losses(t, ship, since=since)).select(
        "pilot_name", "losses", "total_value", "average_value", "first_loss", "last_loss"
    )


def pilot_losses_monthly(
    spark: SparkSession, path: str, ship: str = defaults.LEADERBOARD_SHIP,
    as_of: dt.date = defaults.AS_OF, months: int = defaults.TREND_MONTHS,
) -> DataFrame:
    """Per month and pilot: losses of the trailing ``months`` window, no roster."""
    t = _tables(spark, path)
    since = ops.window_start_months(as_of, months)
    return ops.pilot_losses_monthly(selected_losses(t, ship, since=since)).select(
        "month", "pilot_name", "losses", "total_value"
    )


def player_losses_monthly(
    spark: SparkSession, path: str, ship: str = defaults.LEADERBOARD_SHIP,
    as_of: dt.date = defaults.AS_OF, months: int = defaults.TREND_MONTHS,
) -> DataFrame:
    """Per roster player and month with a loss, over the trailing window."""
    t = _tables(spark, path)
    since = ops.window_start_months(as_of, months)
    monthly = ops.pilot_losses_monthly(selected_losses(t, ship, since=since))
    return ops.player_losses_monthly(monthly, t.roster_lines).select("player_id", "month", "losses")


def top_players_trend(
    spark: SparkSession, path: str, ship: str = defaults.LEADERBOARD_SHIP,
    as_of: dt.date = defaults.AS_OF, months: int = defaults.TREND_MONTHS, k: int = defaults.TREND_PLAYERS,
) -> DataFrame:
    """Dense 12-month loss series of the five players with most losses in the window."""
    t = _tables(spark, path)
    since = ops.window_start_months(as_of, months)
    monthly = ops.pilot_losses_monthly(selected_losses(t, ship, since=since))
    return ops.top_players_trend(monthly, t.roster_lines, as_of, months, k)


def recent_losses(
    spark: SparkSession, path: str, ship: str = defaults.LEADERBOARD_SHIP,
    as_of: dt.date = defaults.AS_OF, days: int = defaults.RECENT_DAYS,
) -> DataFrame:
    """Losses of the trailing window with their system, newest first."""
    t = _tables(spark, path)
    since = ops.window_start_days(as_of, days)
    return ops.recent_losses(selected_losses(t, ship, since=since), t.systems)


def unlisted_loss_pilots(spark: SparkSession, path: str, ship: str = defaults.LEADERBOARD_SHIP) -> DataFrame:
    """Pilots with leaderboard losses whom the roster does not list."""
    t = _tables(spark, path)
    return ops.unlisted_pilots(ops.pilot_losses(selected_losses(t, ship)), t.roster_lines)


def roster_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Roster names listed on more than one line, with the winning player."""
    t = _tables(spark, path)
    return _roster_conflicts(t.roster_lines)


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """The roster as one row per alias key."""
    from wreckyard.sources import read_roster as _read_roster

    t = _tables(spark, path)
    return _read_roster(t.roster_lines)
