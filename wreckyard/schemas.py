"""Declared schemas of landed inputs and warehouse tables.

Schemas are never inferred: a scan selects and casts to these columns, so a file
written by another tool with wider types still yields the warehouse types.
"""

from __future__ import annotations

from pyspark.sql import types as T

VALUE = T.DecimalType(20, 2)
SUM_VALUE = T.DecimalType(30, 2)

ATTACKER = T.StructType([
    T.StructField("character_id", T.LongType()),
    T.StructField("corporation_id", T.LongType()),
    T.StructField("final_blow", T.BooleanType()),
    T.StructField("damage_done", VALUE),
])

VICTIM = T.StructType([
    T.StructField("character_id", T.LongType()),
    T.StructField("corporation_id", T.LongType()),
    T.StructField("ship_type_id", T.LongType()),
])

# Landed inputs.
FEED_PAGES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("corporation_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

DETAILS = T.StructType([
    T.StructField("killmail_id", T.LongType()),
    T.StructField("kill_hash", T.StringType()),
    T.StructField("killmail_time", T.StringType()),
    T.StructField("solar_system_id", T.LongType()),
    T.StructField("victim", VICTIM),
    T.StructField("attackers", T.ArrayType(ATTACKER)),
    T.StructField("landed_at", T.TimestampNTZType()),
])

CATALOG = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

ROSTER_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Warehouse.
SYSTEMS = T.StructType([
    T.StructField("system_id", T.LongType()),
    T.StructField("system_name", T.StringType()),
])
SHIP_TYPES = T.StructType([
    T.StructField("ship_type_id", T.LongType()),
    T.StructField("type_name", T.StringType()),
])
SHIPS = T.StructType([
    T.StructField("ship_id", T.LongType()),
    T.StructField("ship_name", T.StringType()),
    T.StructField("ship_type_id", T.LongType()),
])
PILOTS = T.StructType([
    T.StructField("pilot_id", T.LongType()),
    T.StructField("pilot_name", T.StringType()),
])
CORPORATIONS = T.StructType([
    T.StructField("corporation_id", T.LongType()),
    T.StructField("corporation_name", T.StringType()),
])
KILLMAILS = T.StructType([
    T.StructField("killmail_id", T.LongType()),
    T.StructField("kill_hash", T.StringType()),
    T.StructField("kill_datetime", T.TimestampNTZType()),
    T.StructField("system_id", T.LongType()),
    T.StructField("pilot_id", T.LongType()),
    T.StructField("ship_id", T.LongType()),
    T.StructField("value", VALUE),
    T.StructField("kill_type", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("victim_corporation_id", T.LongType()),
])
KILLMAIL_ATTACKERS = T.StructType([
    T.StructField("killmail_attacker_id", T.LongType()),
    T.StructField("killmail_id", T.LongType()),
    T.StructField("pilot_id", T.LongType()),
    T.StructField("pilot_name", T.StringType()),
    T.StructField("attacker_corporation_id", T.LongType()),
    T.StructField("final_blow", T.BooleanType()),
    T.StructField("damage_done", VALUE),
])
KILLMAIL_TRACKER = T.StructType([
    T.StructField("killmail_id", T.LongType()),
    T.StructField("kill_hash", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("is_processed", T.BooleanType()),
    T.StructField("kill_datetime", T.TimestampNTZType()),
    T.StructField("processed_at", T.TimestampNTZType()),
    T.StructField("error_message", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "feed_pages": FEED_PAGES,
    "details": DETAILS,
    "catalog": CATALOG,
    "roster_lines": ROSTER_LINES,
    "systems": SYSTEMS,
    "ship_types": SHIP_TYPES,
    "ships": SHIPS,
    "pilots": PILOTS,
    "corporations": CORPORATIONS,
    "killmails": KILLMAILS,
    "killmail_attackers": KILLMAIL_ATTACKERS,
    "killmail_tracker": KILLMAIL_TRACKER,
}

LANDED = ("feed_pages", "details", "catalog", "roster_lines")
WAREHOUSE = tuple(name for name in TABLES if name not in LANDED)

# Facts are stored partitioned by the month label of their kill time, the ledger by ranges of ids.
MONTH_PARTITION = "kill_month"
ID_PARTITION = "id_range"
PARTITIONED = {"killmails": MONTH_PARTITION, "killmail_attackers": MONTH_PARTITION, "killmail_tracker": ID_PARTITION}


def stored(name: str) -> T.StructType:
    """The declared columns of a table and its partition column, if it has one."""
    kinds = {MONTH_PARTITION: T.StringType(), ID_PARTITION: T.LongType()}
    partition = [T.StructField(PARTITIONED[name], kinds[PARTITIONED[name]])] if name in PARTITIONED else []
    return T.StructType([*TABLES[name].fields, *partition])
