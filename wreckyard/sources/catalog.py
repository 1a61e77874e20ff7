"""Upstream lookups: the current entry per kind and id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard import schemas


def read_catalog(catalog: DataFrame) -> DataFrame:
    """One row per (kind, id): the row with the latest ``fetched_at``.

    ``max_by`` over a struct picks the latest row in one hash aggregation with a
    map-side partial step; exact duplicates collapse because they are equal rows.
    Equal fetch times with different content are broken by name, then group, so
    the result does not depend on partitioning.
    """
    latest = F.max_by(
        F.struct("name", "group_id", "fetched_at"),
        F.struct("fetched_at", "name", "group_id"),
    )
    return (
        catalog.where(F.col("kind").isNotNull() & F.col("id").isNotNull())
        .groupBy("kind", "id")
        .agg(latest.alias("r"))
        .select("kind", "id", "r.name", "r.group_id", "r.fetched_at")
    )


def latest_catalog(catalog: DataFrame, kind: str) -> DataFrame:
    """Current ``(id, name, group_id)`` of one kind."""
    return (
        read_catalog(catalog.where(F.col("kind") == kind))
        .select("id", "name", "group_id")
    )


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed lookup answers (JSON lines with the ``catalog`` fields) in the ``catalog`` shape.

    Fields of the wrong JSON type read as null; a line without ``kind`` or ``id``
    is dropped later by :func:`read_catalog`.
    """
    return spark.read.schema(schemas.CATALOG).option("mode", "PERMISSIVE").json(path)
