"""A landing folder: what the fetchers bring, as Parquet tables or as the JSON they fetched."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard import schemas
from wreckyard.functions import wall_clock
from wreckyard.sources.catalog import read_catalog_json
from wreckyard.sources.details import read_details_json
from wreckyard.sources.feed import read_feed_lines
from wreckyard.sources.tables import TableSet, is_missing


@dataclass(frozen=True)
class Landing:
    """Landed inputs of an ingest; ``corrupt`` has the documents that are no valid JSON."""

    feed_pages: DataFrame
    details: DataFrame
    catalog: DataFrame
    corrupt: DataFrame

    def until(self, day: dt.date) -> Landing:
        """What had been fetched and landed by the end of ``day``; catalog answers all count."""
        end = wall_clock(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
        return replace(self, feed_pages=self.feed_pages.where(F.col("fetched_at") < end), details=self.details.where(F.col("landed_at") < end))


def read_landing_json(spark: SparkSession, path: str) -> Landing:
    """The folders ``feed_pages``, ``details`` and ``catalog`` of JSON lines; each is parsed once."""
    details, corrupt = read_details_json(spark, f"{path}/details")
    pages = read_feed_lines(spark, f"{path}/feed_pages").checkpoint()
    return Landing(pages, details, read_catalog_json(spark, f"{path}/catalog").checkpoint(), corrupt)


def open_landing(spark: SparkSession, path: str) -> TableSet | Landing:
    """The landed inputs at ``path``: tables if it holds ``feed_pages.parquet``, else folders of JSON lines."""
    tables = TableSet(spark, path)
    try:
        spark.read.schema(schemas.FEED_PAGES).parquet(tables.path("feed_pages"))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return read_landing_json(spark, path.rstrip("/"))
    return tables
