"""A folder of named Parquet tables, each at ``<folder>/<name>.parquet``.

The path may be a single Parquet file (an export) or a folder written by Spark,
partitioned or not; both read the same way. Every scan projects and casts to the
declared schema, so pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard import schemas


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored at its path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class TableSet:
    """Named tables stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Scan one table with its declared columns and types.

        A table's partition column, such as the facts' ``kill_month``, is kept if it is there.
        A folder without files is an empty table.
        """
        declared = schemas.TABLES.get(name)
        try:
            df = self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            if declared is None or error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            df = self.spark.read.schema(schemas.stored(name)).parquet(self.path(name))
        if declared is None:
            return df
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]
        if (partition := schemas.PARTITIONED.get(name)) in df.columns:
            cols.append(F.col(partition).cast(schemas.stored(name)[partition].dataType).alias(partition))
        return df.select(*cols)

    def read_evolved(self, name: str) -> DataFrame:
        """Scan one table under its current declared schema, whatever its files hold.

        Files written before a column was added lack it; the Parquet reader,
        given the declared schema, returns null for it in those files instead of
        failing or widening the schema by sampling. The month partition column is
        declared too, so partition pruning still applies.
        """
        return self.spark.read.schema(schemas.stored(name)).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)
