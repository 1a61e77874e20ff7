"""Landed detail documents: deduplication, flattening to fact rows, attacker rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard import schemas
from wreckyard.functions import parse_event_time

DETAIL_KEY = ["killmail_id", "kill_hash"]

# Rejection reasons of a detail document, in the order they are tested.
BAD_TIME, MISSING_SYSTEM, MISSING_VICTIM, MISSING_SHIP = (
    "bad_time", "missing_system", "missing_victim", "missing_ship",
)


def nonzero(c: Column) -> Column:
    """Upstream ids of 0 mean absent."""
    return F.when(c != F.lit(0), c)


def dedupe_details(details: DataFrame) -> DataFrame:
    """One document per (killmail_id, kill_hash): the earliest landed copy.

    Re-landed copies of one kill are alike, so the earliest is as good as any and
    makes the choice deterministic. ``first_landed_at`` keeps that landing time.
    A grouped ``min_by`` does the choice with a map-side partial step, so a
    document landed thousands of times is reduced before it shuffles and no task
    receives all of its copies.
    """
    others = [c for c in details.columns if c not in (*DETAIL_KEY, "landed_at")]
    earliest = F.min_by(F.struct(*others, "landed_at"), F.col("landed_at"))
    return (
        details.where(F.col("killmail_id").isNotNull() & F.col("kill_hash").isNotNull())
        .groupBy(*DETAIL_KEY)
        .agg(earliest.alias("_doc"))
        .select(*DETAIL_KEY, *[F.col(f"_doc.{c}").alias(c) for c in others], F.col("_doc.landed_at").alias("first_landed_at"))
    )


def rejection_reason(d: DataFrame) -> Column:
    """First failed requirement of a detail, or null when it can be loaded."""
    return (
        F.when(parse_event_time(d["killmail_time"]).isNull(), F.lit(BAD_TIME))
        .when(d["solar_system_id"].isNull(), F.lit(MISSING_SYSTEM))
        .when(d["victim"].isNull(), F.lit(MISSING_VICTIM))
        .when(d["victim"]["ship_type_id"].isNull(), F.lit(MISSING_SHIP))
    )


def flatten_details(details: DataFrame) -> DataFrame:
    """Landed documents, one for each kill, to typed fact columns (see :func:`flatten_documents`)."""
    return flatten_documents(dedupe_details(details))


def flatten_documents(d: DataFrame) -> DataFrame:
    """Deduplicated documents to typed fact columns with a rejection ``reason``.

    Columns: killmail_id, kill_hash, kill_datetime, solar_system_id,
    victim_character_id, victim_corporation_id, ship_type_id, attacker_count,
    reason, first_landed_at.
    """
    return d.select(
        "killmail_id",
        "kill_hash",
        parse_event_time(F.col("killmail_time")).alias("kill_datetime"),
        "solar_system_id",
        nonzero(F.col("victim.character_id")).alias("victim_character_id"),
        nonzero(F.col("victim.corporation_id")).alias("victim_corporation_id"),
        F.col("victim.ship_type_id").alias("ship_type_id"),
        F.coalesce(F.size("attackers"), F.lit(-1)).alias("_n"),
        rejection_reason(d).alias("reason"),
        "first_landed_at",
    ).select(
        "*", F.when(F.col("_n") < 0, F.lit(0)).otherwise(F.col("_n")).cast("int").alias("attacker_count")
    ).drop("_n")


def explode_attackers(details: DataFrame) -> DataFrame:
    """One row per element of each document's attacker list, numbered from 1.

    Absent or zero ids become null, a null final blow false and null damage 0.00.
    A null or empty list gives no rows; identical elements all appear. ``details``
    must already hold one document per key.
    """
    return details.select(
        *DETAIL_KEY, F.posexplode("attackers").alias("_pos", "a")
    ).select(
        *DETAIL_KEY,
        (F.col("_pos") + 1).cast("int").alias("attacker_pos"),
        nonzero(F.col("a.character_id")).alias("character_id"),
        nonzero(F.col("a.corporation_id")).alias("corporation_id"),
        F.coalesce(F.col("a.final_blow"), F.lit(False)).alias("final_blow"),
        F.coalesce(F.col("a.damage_done"), F.lit(0).cast("decimal(20,2)")).alias("damage_done"),
    )


CORRUPT = "_corrupt_record"


def read_details_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Landed detail documents (JSON lines) to ``(details, corrupt)``.

    Each line is one document with the ``details`` fields; without ``landed_at``, it
    landed at the file's modification time. The schema is declared, never sampled.
    Lines that are not valid JSON, or whose fields have the wrong JSON type, are
    kept whole in ``corrupt`` (``file``, ``killmail_id`` when it could be read,
    ``line``) for quarantine instead of failing the read or vanishing.
    """
    schema = schemas.T.StructType([*schemas.DETAILS.fields, schemas.T.StructField(CORRUPT, schemas.T.StringType())])
    raw = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
        .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("_modified"))
        .withColumn("landed_at", F.coalesce("landed_at", "_modified"))
    )
    # The parse is saved once to the shared checkpoint folder: Spark answers a
    # query on the corrupt-record column only from saved parse results, and both
    # outputs then read the saved rows instead of parsing the JSON twice.
    raw = raw.checkpoint()
    good = raw.where(F.col(CORRUPT).isNull()).select(*schemas.DETAILS.fieldNames())
    bad = raw.where(F.col(CORRUPT).isNotNull()).select(
        F.col("_file").alias("file"), "killmail_id", F.col(CORRUPT).alias("line")
    )
    return good, bad
