"""Read-only views and integrity reports over the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckyard.operators import warehouse as ops
from wreckyard.operators.reconcile import reconcile
from wreckyard.session import configure
from wreckyard.sources import TableSet


def _tables(spark: SparkSession, path: str) -> TableSet:
    configure(spark)
    return TableSet(spark, path)


def kill_details(spark: SparkSession, path: str) -> DataFrame:
    """Readable facts with system, pilot, ship, ship type, value and kill type."""
    t = _tables(spark, path)
    return ops.kill_details(t.killmails, t.systems, t.pilots, t.ships, t.ship_types)


def time_bounds(spark: SparkSession, path: str) -> DataFrame:
    """Oldest and newest stored event time: the watermark source."""
    return ops.time_bounds(_tables(spark, path).killmails)


def missing_attackers(spark: SparkSession, path: str) -> DataFrame:
    """Stored facts without any attacker row."""
    t = _tables(spark, path)
    return ops.missing_attackers(t.killmails, t.killmail_attackers)


def missing_corporation(spark: SparkSession, path: str) -> DataFrame:
    """Stored facts whose victim corporation is null."""
    return ops.missing_corporation(_tables(spark, path).killmails)


def repeated_attackers(spark: SparkSession, path: str) -> DataFrame:
    """Facts whose attacker rows repeat an identical attacker."""
    return ops.repeated_attackers(_tables(spark, path).killmail_attackers)


def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    """Violation counts of the warehouse's declared rules."""
    t = _tables(spark, path)
    return ops.check_constraints(
        t.killmails, t.killmail_attackers, t.pilots, t.corporations, t.systems, t.ships, t.ship_types
    )


def evolved_facts(spark: SparkSession, path: str) -> DataFrame:
    """Stored facts read under the current schema, older files included.

    Facts written before ``victim_corporation_id`` existed read it as null; such
    rows are what :func:`wreckyard.plans.backfill.backfill_corporations` repairs.
    """
    return TableSet(configure(spark), path).read_evolved("killmails")


def reconcile_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """Stored fields that the landed document of their kill contradicts: errors a load left behind."""
    return reconcile(_tables(spark, path))
