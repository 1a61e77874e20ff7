"""Landed kill-feed pages to one row per array element.

A page body is the JSON text of one fetched feed page: an array of entries, or an
error object in its place. Each element keeps its run, corporation, page and
1-based position; an error page becomes a single row at position 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard import schemas

FEED_COLUMNS = (
    "run_id", "corporation_id", "page", "pos", "fetched_at",
    "is_object", "has_error", "error", "killmail_id", "kill_hash", "total_value", "total_value_double",
)


def _of_type(entry: Column, path: str, json_type: str, target: str) -> Column:
    """The value at ``path`` if its JSON type matches the pattern ``json_type``, else null."""
    found = F.schema_of_variant(F.try_variant_get(entry, path, "variant"))
    return F.when(found.rlike(json_type), F.try_variant_get(entry, path, target))


def read_feed(feed_pages: DataFrame) -> DataFrame:
    """One row per element of every page (see ``FEED_COLUMNS``).

    Each body is parsed once, keeping JSON types: a field of another type than its
    own reads as null, and text that looks like an object is not one. Exploding is a
    narrow, per-row step, so pages stay where they were read and no shuffle runs. An
    empty array gives no rows. ``total_value`` is null for numbers beyond its digits.
    """
    keys = ["run_id", "corporation_id", "page", "fetched_at"]
    body = F.col("json")
    entries = F.transform(
        F.try_variant_get(body, "$", "array<variant>"),
        lambda entry, i: F.struct((i + 1).cast("int").alias("pos"), entry.alias("entry")),
    )
    error_page = F.when(_is_object(body), F.array(F.struct(F.lit(0).alias("pos"), body.alias("entry"))))
    parsed = feed_pages.select(*keys, F.try_parse_json("body").alias("json"))
    entry = F.col("entry")
    number = r"^(BIGINT|DECIMAL|DOUBLE|FLOAT)"
    return parsed.select(*keys, F.inline(F.coalesce(entries, error_page))).select(
        *keys, "pos",
        _is_object(entry).alias("is_object"),
        F.coalesce(F.map_contains_key(_members(entry), "error"), F.lit(False)).alias("has_error"),
        F.try_variant_get(entry, "$.error", "string").alias("error"),
        _of_type(entry, "$.killmail_id", "^BIGINT$", "bigint").alias("killmail_id"),
        _of_type(entry, "$.zkb.hash", "^STRING$", "string").alias("kill_hash"),
        _of_type(entry, "$.zkb.totalValue", number, schemas.VALUE.simpleString()).alias("total_value"),
        _of_type(entry, "$.zkb.totalValue", number, "double").alias("total_value_double"),
    ).select(*FEED_COLUMNS)


def _members(value: Column) -> Column:
    """The members of a JSON object; null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def _is_object(value: Column) -> Column:
    return _members(value).isNotNull()


def feed_page_kinds(feed_pages: DataFrame) -> DataFrame:
    """Per page: whether the body is an empty array (``is_empty``) or an object (``is_error``)."""
    return feed_pages.select(
        "run_id", "corporation_id", "page", "fetched_at",
        F.col("body").rlike(r"^\s*\[\s*\]\s*$").alias("is_empty"),
        F.coalesce(F.col("body").rlike(r"^\s*\{"), F.lit(False)).alias("is_error"),
    )


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed page files to the ``feed_pages`` shape.

    Layout: ``<path>/run_id=<r>/corporation_id=<c>/page=<n>/<file>.json``, one page
    per file. The fetch time is the file's modification time.
    """
    raw = spark.read.option("wholetext", "true").text(path).select(
        F.col("run_id").cast("bigint"),
        F.col("corporation_id").cast("bigint"),
        F.col("page").cast("int"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("body"),
    )
    return raw


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed pages in JSON lines with the ``feed_pages`` fields, each body as the text that was fetched."""
    return spark.read.schema(schemas.FEED_PAGES).json(path)
