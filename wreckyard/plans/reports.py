"""Report jobs and their publication.

A report is a set of named sections (DataFrames) plus chart series, published for
one subject (a ship, a month's report or its cards) and period. Each section is its
own Parquet table under the output folder, partitioned by ``kind``, ``subject`` and
``period``; publishing overwrites exactly that partition, so a rerun replaces its
earlier output and leaves other subjects and periods alone. A manifest table records
what each of them holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard import defaults
from wreckyard.functions import chart_series, month_label, wall_clock
from wreckyard.operators import losses as loss_ops
from wreckyard.operators import monthly as month_ops
from wreckyard.operators.corporations import corporation_report, tracked_corporations
from wreckyard.plans.leaderboards import selected_losses
from wreckyard.session import configure, new_run_folder
from wreckyard.sources import TableSet
from wreckyard.sources.roster import read_roster_text

LEADERBOARD, MONTHLY, CORPORATION = "leaderboard", "monthly", "corporation"
#: Subjects of the monthly reports.
WHOLE_REPORT, CARDS = "report", "cards"
KEY = ["kind", "subject", "period"]


def _overwrite_period(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*KEY)
        .parquet(path)
    )


def write_report(
    sections: dict[str, DataFrame], charts: dict[str, DataFrame], out: str, kind: str, subject: str, period: str | list[str],
    at: dt.datetime | None = None,
) -> DataFrame:
    """Publish sections and chart series of one report; returns the manifest rows.

    With a list of periods, the frames hold all of them, told apart by a column ``period``,
    and each section is written once for all.

    ``charts`` maps a chart name to a frame with ``labels`` and ``values`` columns
    (see :func:`wreckyard.functions.chart_series`). ``at`` is the recorded time of publication, now by default.
    """
    spark = next(iter(sections.values())).sparkSession
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def tagged(df: DataFrame) -> DataFrame:
        key = {"kind": F.lit(kind), "subject": F.lit(subject)}
        return df.withColumns(key if isinstance(period, list) else key | {"period": F.lit(period)})

    manifest_rows = []
    for name, df in sections.items():
        _overwrite_period(tagged(df), f"{out}/{name}.parquet")
        manifest_rows.append((name, "section"))
    if charts:
        series = None
        for name, df in charts.items():
            one = df.select(F.lit(name).alias("chart"), "labels", "values", *(["period"] if isinstance(period, list) else []))
            series = one if series is None else series.unionByName(one)
        _overwrite_period(tagged(series), f"{out}/charts.parquet")
        manifest_rows.extend((name, "chart") for name in charts)
    manifest = spark.createDataFrame(manifest_rows, "name string, type string").withColumn(
        "published_at", wall_clock(at)
    )
    if isinstance(period, list):
        manifest = manifest.withColumn("period", F.explode(F.lit(period)))
    _overwrite_period(tagged(manifest), f"{out}/manifest.parquet")
    # The rows just written, not a reader over the folder: a later republish of
    # this period replaces those files.
    return tagged(manifest)


def published(spark: SparkSession, out: str) -> DataFrame:
    """Manifest of every published section and chart."""
    manifest = spark.read.parquet(f"{out}/manifest.parquet")
    return manifest.withColumn("period", F.col("period").cast("string"))


def report_catalog(spark: SparkSession, out: str) -> DataFrame:
    """Published periods newest first, labelled ``yyyy-MM``; leaderboards listed apart, each with its ship."""
    is_leaderboard = F.col("kind") == LEADERBOARD
    periods = published(spark, out).select("kind", F.when(is_leaderboard, F.col("subject")).alias("ship_name"), "period").distinct()
    return periods.select(
        "kind",
        "ship_name",
        "period",
        F.substring("period", 1, 7).alias("label"),
        is_leaderboard.alias("is_leaderboard"),
    ).orderBy("is_leaderboard", F.col("period").desc(), "ship_name")


def ranking_points(top: DataFrame, chart: str) -> DataFrame:
    """A leaderboard as chart points: one bar for each player, in rank order."""
    return top.select(
        F.lit(chart).alias("chart"), F.lit(1).alias("series"), F.col("rank").alias("position"),
        F.lit(None).cast("string").alias("series_label"), F.col("main_character").alias("label"), F.col("losses").alias("value"),
    )


def trend_points(trend: DataFrame, months: list[str]) -> DataFrame:
    """A trend as chart points: one line for each player, in rank order, over ``months``."""
    return trend.select(
        F.lit("trend").alias("chart"), F.col("rank").alias("series"),
        F.array_position(F.lit(months), F.col("month")).cast("int").alias("position"),
        F.col("main_character").alias("series_label"), F.col("month").alias("label"), F.col("losses").alias("value"),
    )


# -- report contents ------------------------------------------------------------


def loss_ranking_sections(
    t: TableSet, ship: str, as_of: dt.date, k: int = defaults.TOP_PLAYERS,
    trend_k: int = defaults.TREND_PLAYERS, days: int = defaults.RECENT_DAYS, months: int = defaults.TREND_MONTHS,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """Totals, both top tens and the trend, from one persisted base of selected losses.

    The base (losses of one ship by one corporation) is small relative to the
    facts and is read by four aggregations; it is persisted once and released by
    the caller (third element).
    """
    base = selected_losses(t, ship).persist(StorageLevel.MEMORY_AND_DISK)
    roster = t.roster_lines
    all_time = loss_ops.player_losses(loss_ops.pilot_losses(base), roster)
    recent_since = wall_clock(loss_ops.window_start_days(as_of, days))
    trend_since = wall_clock(loss_ops.window_start_months(as_of, months))
    recent = loss_ops.player_losses(loss_ops.pilot_losses(base.where(F.col("kill_datetime") >= recent_since)), roster)
    monthly = loss_ops.pilot_losses_monthly(base.where(F.col("kill_datetime") >= trend_since))
    top_all = loss_ops.top_players_all_time(all_time, k)
    top_recent = loss_ops.top_players_recent(recent, k)
    trend = loss_ops.ranked_trend(monthly, roster, as_of, months, trend_k)
    sections = {
        "ranking_totals": loss_ops.ranking_totals(all_time),
        "top_players_30d": top_recent,
        "top_players_all_time": top_all,
        "top_players_trend": trend,
        "chart_points": ranking_points(top_recent, "last_30_days")
        .unionByName(ranking_points(top_all, "all_time"))
        .unionByName(trend_points(trend, loss_ops.trend_months(as_of, months))),
    }
    charts = {
        "top_30d": chart_series(top_recent, "rank", "main_character", "losses"),
        "top_all_time": chart_series(top_all, "rank", "main_character", "losses"),
    }
    return sections, charts, base


def monthly_sections(
    t: TableSet, year: int, month: int, *others: tuple[int, int], corporation: str = defaults.HOME_CORPORATION,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """Cards, daily and hourly series, top ship types and pilots of one month.

    With ``others``, the sections have all these months, told apart by a column ``period``,
    as far as they have a kill. The facts are read and persisted once and feed every section.
    """
    by = ["period"] if others else []
    facts = month_ops.month_facts(t.killmails, year, month, *others).withColumn("period", month_label(F.col("kill_datetime")))
    facts = facts.select(*by, "killmail_id", "kill_datetime", "system_id", "pilot_id", "ship_id", "value", "kill_type")
    facts = facts.persist(StorageLevel.MEMORY_AND_DISK)
    hourly = month_ops.hourly_kills(facts, by)
    daily = month_ops.daily_kills(facts, by)
    versus = month_ops.daily_kills_vs_losses(facts, by)
    attackers = month_ops.month_attackers(t.killmail_attackers, year, month, *others)
    sections = {
        "kd_ratio": month_ops.kd_ratio(facts, by),
        "isk_efficiency": month_ops.isk_efficiency(facts, by),
        "daily_kills": daily,
        "daily_kills_vs_losses": versus,
        "hourly_kills": hourly,
        "peak_hour": month_ops.peak_hour(hourly, by),
        "top_ship_types": month_ops.top_ship_types(facts, t.systems, t.pilots, t.ships, t.ship_types, defaults.TOP_SHIP_TYPES, by),
        "top_pilots": month_ops.top_pilots(facts, attackers, t.corporations, corporation, defaults.TOP_PILOTS, by),
    }
    day, hour = F.date_format("day", "MM-dd"), F.format_string("%02d:00", "hour")
    charts = {
        "daily_kills": chart_series(daily.withColumn("label", day), "day", "label", "kills", *by),
        "daily_destroyed": chart_series(versus.withColumn("label", day), "day", "label", "destroyed_value", *by),
        "daily_lost": chart_series(versus.withColumn("label", day), "day", "label", "lost_value", *by),
        "hourly_kills": chart_series(hourly.withColumn("label", hour), "hour", "label", "kills", *by),
    }
    if by:
        # A month without a point, such as one of losses only, has an empty chart.
        periods = facts.select(*by).distinct()
        charts = {
            name: periods.join(chart, by, "left").select(*by, *[F.coalesce(c, F.lit("[]")).alias(c) for c in ("labels", "values")])
            for name, chart in charts.items()
        }
    return sections, charts, facts


def publish_loss_ranking(t: TableSet, out: str, ship: str = defaults.LEADERBOARD_SHIP, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    sections, charts, base = loss_ranking_sections(t, ship, as_of)
    try:
        return write_report(sections, charts, out, LEADERBOARD, ship, as_of.isoformat())
    finally:
        base.unpersist()


def publish_monthly(
    t: TableSet, out: str, year: int = defaults.REPORT_YEAR, month: int = defaults.REPORT_MONTH, *others: tuple[int, int],
    at: dt.datetime | None = None,
) -> DataFrame:
    """Publish the report of one month, and of ``others``, which must have kills, in the same pass."""
    sections, charts, facts = monthly_sections(t, year, month, *others)
    periods = [f"{y:04d}-{m:02d}" for y, m in [(year, month), *others]]
    try:
        return write_report(sections, charts, out, MONTHLY, WHOLE_REPORT, periods if others else periods[0], at)
    finally:
        facts.unpersist()


def _reports_folder(spark: SparkSession) -> str:
    return new_run_folder(spark, "reports")


# -- jobs ----------------------------------------------------------------------


def loss_ranking_report(
    spark: SparkSession, path: str, out: str | None = None,
    ship: str = defaults.LEADERBOARD_SHIP, as_of: dt.date = defaults.AS_OF,
) -> DataFrame:
    """Publish the leaderboard report of one ship and date; returns its manifest."""
    configure(spark)
    return publish_loss_ranking(TableSet(spark, path), out or _reports_folder(spark), ship, as_of)


def publish_leaderboards(
    spark: SparkSession, path: str, out: str | None = None,
    ships: tuple[str, ...] = (defaults.LEADERBOARD_SHIP, defaults.BEACON_SHIP), as_of: dt.date = defaults.AS_OF,
) -> DataFrame:
    """Publish the leaderboard reports of several ships side by side in the folder ``out``.

    Returns the chart points of these reports, read back: one row per bar or line point.
    Reports of other ships and dates in ``out`` stay as they are.
    """
    configure(spark)
    out = out or _reports_folder(spark)
    for ship in ships:
        publish_loss_ranking(TableSet(spark, path), out, ship, as_of)
    points = spark.read.parquet(f"{out}/chart_points.parquet")
    ours = F.col("subject").isin(list(ships)) & (F.col("period").cast("string") == as_of.isoformat())
    return points.where(ours).select(
        F.col("subject").alias("ship_name"), "chart", "series", "position", "series_label", "label", "value"
    )


def monthly_report(
    spark: SparkSession, path: str, out: str | None = None,
    year: int = defaults.REPORT_YEAR, month: int = defaults.REPORT_MONTH,
) -> DataFrame:
    """Publish the report of one month; returns its manifest."""
    configure(spark)
    return publish_monthly(TableSet(spark, path), out or _reports_folder(spark), year, month)


def publish_monthly_cards(spark: SparkSession, path: str) -> DataFrame:
    """Publish the headline cards of every stored month, each month its own period.

    Publishing again replaces those periods' output rather than adding to it.
    Returns the published cards read back.
    """
    configure(spark)
    t = TableSet(spark, path)
    out = _reports_folder(spark)
    publish_cards(month_ops.monthly_cards(t.killmails), out)
    return spark.read.parquet(f"{out}/cards.parquet")


def publish_cards(cards: DataFrame, out: str) -> None:
    """Write monthly cards (one row per ``month``) as the ``cards`` section of each month.

    All months go out in one dynamic-overwrite write; the manifest records one
    section per period.
    """
    periods = cards.withColumnRenamed("month", "period").withColumns({"kind": F.lit(MONTHLY), "subject": F.lit(CARDS)})
    _overwrite_period(periods, f"{out}/cards.parquet")
    manifest = periods.select(
        *KEY, F.lit("cards").alias("name"), F.lit("section").alias("type"),
        F.current_timestamp().cast("timestamp_ntz").alias("published_at"),
    )
    _overwrite_period(manifest, f"{out}/manifest.parquet")


def refresh_reports(spark: SparkSession, path: str, out: str, at: dt.datetime | None = None) -> DataFrame:
    """Publish again the monthly reports in ``out`` that kills stored since have made stale.

    Returns one row for each of those months: how many kills came late, and the month's
    figures as published and now. Other reports stay as they are. ``at`` is the time of this
    run, now by default; kills stored from then on are left for the next run.
    """
    configure(spark)
    t, at = TableSet(spark, path), at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    whole = published(spark, out).where((F.col("kind") == MONTHLY) & (F.col("subject") == WHOLE_REPORT))
    times = whole.groupBy(F.col("period").alias("month")).agg(F.max("published_at").cast("timestamp_ntz").alias("published_at"))
    # Fixed before publishing, which changes the times that it is computed from.
    stale = month_ops.changes_since(t.killmails, times).checkpoint()
    months = [tuple(map(int, row.month.split("-"))) for row in stale.select("month").collect()]
    if months:
        publish_monthly(t, out, *months[0], *months[1:], at=at)
    return stale


def corporation_reports(
    spark: SparkSession, path: str, roster: str, out: str, year: int, month: int, corporations: list[int] | None = None
) -> DataFrame:
    """Publish one month's report of several corporations, with losses merged by player.

    ``roster`` is the roster text file; ``corporations`` are upstream ids, by default all that
    the feed tracks. Each corporation and month is a report of its own in ``out`` and its
    manifest; all others there stay. Returns the published rows, read back.
    """
    t, period = TableSet(configure(spark), path), f"{year:04d}-{month:02d}"
    tracked = tracked_corporations(t, corporations).checkpoint()
    report = corporation_report(t, tracked, read_roster_text(spark, roster), year, month)
    key = {"kind": F.lit(CORPORATION), "subject": F.col("corporation_id").cast("string"), "period": F.lit(period)}
    _overwrite_period(report.withColumns(key), f"{out}/corporation_report.parquet")
    entry = tracked.select("corporation_id").distinct().withColumns(key).select(
        *KEY, F.lit("corporation_report").alias("name"), F.lit("section").alias("type"), F.current_timestamp().cast("timestamp_ntz").alias("published_at")
    )
    _overwrite_period(entry, f"{out}/manifest.parquet")
    rows = spark.read.parquet(f"{out}/corporation_report.parquet").where(F.col("period").cast("string") == period)
    return rows.join(tracked.select("corporation_id").distinct(), "corporation_id", "left_semi").select(*report.columns)


def report_catalog_job(spark: SparkSession, path: str) -> DataFrame:
    """Publish the leaderboard and every stored month's cards, then list what is published."""
    configure(spark)
    t = TableSet(spark, path)
    out = _reports_folder(spark)
    publish_cards(month_ops.monthly_cards(t.killmails), out)
    publish_loss_ranking(t, out)
    return report_catalog(spark, out)
