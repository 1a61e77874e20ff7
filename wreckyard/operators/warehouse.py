"""Views and integrity checks over the stored warehouse tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckyard import defaults


def kill_details(
    killmails: DataFrame, systems: DataFrame, pilots: DataFrame, ships: DataFrame, ship_types: DataFrame
) -> DataFrame:
    """Readable facts; a null or dangling system, pilot, ship or ship type drops the row.

    Systems, ships and types are fixed game content, so Spark's size check
    (the broadcast threshold, at planning and again at run time) broadcasts them.
    Pilots grow with the data: that join shuffles on ``pilot_id`` unless one side
    is measured small.
    """
    typed = ships.join(ship_types, "ship_type_id").select("ship_id", "ship_name", "type_name")
    return (
        killmails.select("killmail_id", "kill_datetime", "system_id", "pilot_id", "ship_id", "value", "kill_type")
        .join(systems, "system_id")
        .join(typed, "ship_id")
        .join(pilots, "pilot_id")
        .select("killmail_id", "kill_datetime", "system_name", "pilot_name", "ship_name", "type_name", "value", "kill_type")
    )


def time_bounds(killmails: DataFrame) -> DataFrame:
    """Oldest and newest event time; both null for an empty table."""
    return killmails.agg(F.min("kill_datetime").alias("oldest"), F.max("kill_datetime").alias("newest"))


def missing_attackers(killmails: DataFrame, attackers: DataFrame) -> DataFrame:
    """Facts with no attacker row at all (a partial list does not count).

    Attacker ids are made distinct before the anti-join; the map-side partial
    aggregation collapses each kill's rows, shrinking the shuffle about tenfold.
    """
    stored = attackers.select("killmail_id").where(F.col("killmail_id").isNotNull()).distinct()
    return killmails.select("killmail_id", "kill_hash").join(stored, "killmail_id", "left_anti")


def missing_corporation(killmails: DataFrame) -> DataFrame:
    """Facts whose victim corporation is null."""
    return killmails.where(F.col("victim_corporation_id").isNull()).select("killmail_id", "kill_hash")


ATTACKER_IDENTITY = ["killmail_id", "pilot_id", "pilot_name", "attacker_corporation_id", "final_blow", "damage_done"]


def repeated_attackers(attackers: DataFrame) -> DataFrame:
    """Kills whose attacker rows repeat an identical attacker (nulls equal to nulls).

    Two grouping steps instead of a distinct count: identical rows collapse first,
    then each kill counts rows and distinct attackers.
    """
    identical = attackers.groupBy(*ATTACKER_IDENTITY).agg(F.count("*").alias("n"))
    per_kill = identical.groupBy("killmail_id").agg(
        F.sum("n").cast("bigint").alias("attacker_rows"), F.count("*").alias("distinct_attackers")
    )
    return per_kill.where(F.col("attacker_rows") > F.col("distinct_attackers")).select(
        "killmail_id", "attacker_rows", "distinct_attackers",
        (F.col("attacker_rows") - F.col("distinct_attackers")).alias("extra_rows"),
    )


def _check(df: DataFrame, table: str, rule: str, column: str, violations: Column) -> DataFrame:
    return df.agg(F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), "violations"
    )


def _repeats(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    """Rows beyond the first per non-null value of ``column``."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    return _check(counts, table, rule, column, F.sum(F.col("count") - 1))


def _orphans(df: DataFrame, column: str, target: DataFrame, target_column: str, table: str) -> DataFrame:
    """Non-null references in ``column`` with no row in ``target``."""
    refs = df.select(F.col(column).alias("_ref")).where(F.col("_ref").isNotNull())
    keys = target.select(F.col(target_column).alias("_ref")).distinct()
    missing = refs.join(keys, "_ref", "left_anti")
    return _check(missing, table, "foreign_key", column, F.count("*"))


def _row_rules(df: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Per-row rules of one table, ``(rule, column, offending)``, counted in one scan.

    One global aggregation counts every rule (partial counts per task, one small
    final merge); the counts are then turned into one row per rule.
    """
    counts = df.agg(*[F.count_if(cond).alias(f"_r{i}") for i, (_, _, cond) in enumerate(rules)])
    entries = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col(f"_r{i}").alias("violations"))
        for i, (rule, column, _) in enumerate(rules)
    ])
    return counts.select(F.explode(entries).alias("r")).select(
        F.lit(table).alias("table_name"), "r.rule", "r.column_name", F.col("r.violations").cast("bigint").alias("violations")
    )


def _not_null(column: str) -> tuple[str, str, Column]:
    return "not_null", column, F.col(column).isNull()


def _longer_than(column: str, limit: int) -> tuple[str, str, Column]:
    return "length", column, F.length(column) > limit


def check_constraints(
    killmails: DataFrame,
    attackers: DataFrame,
    pilots: DataFrame,
    corporations: DataFrame,
    systems: DataFrame,
    ships: DataFrame,
    ship_types: DataFrame,
) -> DataFrame:
    """Violation counts per (table, rule, column): keys, uniqueness, not-null, references, enum, length.

    Every check is an aggregate or an anti-join over one table, unioned into one
    result; nothing is collected on the way.
    """
    dims = [
        (systems, "systems", "system_id", "system_name"),
        (ship_types, "ship_types", "ship_type_id", "type_name"),
        (ships, "ships", "ship_id", "ship_name"),
        (pilots, "pilots", "pilot_id", "pilot_name"),
        (corporations, "corporations", "corporation_id", "corporation_name"),
    ]
    checks: list[DataFrame] = []
    for df, table, key, name in dims:
        checks.append(_repeats(df, table, "primary_key", key))
        checks.append(_repeats(df, table, "unique", name))
        checks.append(_row_rules(df, table, [_not_null(key), _not_null(name), _longer_than(name, defaults.MAX_NAME_LENGTH)]))
    checks.append(_repeats(killmails, "killmails", "primary_key", "killmail_id"))
    checks.append(_repeats(killmails, "killmails", "unique", "kill_hash"))
    checks.append(_row_rules(killmails, "killmails", [
        *[_not_null(c) for c in ("killmail_id", "kill_hash", "kill_datetime", "value", "kill_type")],
        _longer_than("kill_hash", defaults.MAX_HASH_LENGTH),
        ("enum", "kill_type", F.col("kill_type").isNotNull() & ~F.col("kill_type").isin("KILL", "LOSS")),
    ]))
    checks.append(_orphans(killmails, "system_id", systems, "system_id", "killmails"))
    checks.append(_orphans(killmails, "pilot_id", pilots, "pilot_id", "killmails"))
    checks.append(_orphans(killmails, "ship_id", ships, "ship_id", "killmails"))
    checks.append(_orphans(killmails, "victim_corporation_id", corporations, "corporation_id", "killmails"))
    checks.append(_repeats(attackers, "killmail_attackers", "primary_key", "killmail_attacker_id"))
    checks.append(_row_rules(attackers, "killmail_attackers", [
        _not_null("killmail_attacker_id"), _not_null("pilot_name"), _longer_than("pilot_name", defaults.MAX_NAME_LENGTH),
    ]))
    checks.append(_orphans(attackers, "killmail_id", killmails, "killmail_id", "killmail_attackers"))
    checks.append(_orphans(attackers, "attacker_corporation_id", corporations, "corporation_id", "killmail_attackers"))
    checks.append(_orphans(ships, "ship_type_id", ship_types, "ship_type_id", "ships"))
    return reduce(DataFrame.unionByName, checks)
