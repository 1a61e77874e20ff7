"""A writable Parquet warehouse: dimensions, month-partitioned facts, staged rewrites.

Layout under ``root``: one ``<table>.parquet`` folder per table; ``killmails`` and
``killmail_attackers`` are partitioned by ``kill_month`` (``yyyy-MM`` of the kill).
Writes follow a replay-safe order: dimensions, then attackers, then facts, each
anti-joined on its own key, so a job that dies part-way can simply be rerun.
Rewritten months are staged in the session's work folder first and then replace only
what they touch, since a path cannot be overwritten while it is being read. A whole
table is replaced by writing the new copy beside the old one and then renaming both, so
one of them is whole at any moment. The old copy stays in ``_replaced``, where its owner
may remove it.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard import schemas
from wreckyard.functions import month_label
from wreckyard.session import save
from wreckyard.sources import TableSet
from wreckyard.sources.tables import is_missing

DIMENSIONS = {
    "systems": ("system_id", "system_name"),
    "ship_types": ("ship_type_id", "type_name"),
    "pilots": ("pilot_id", "pilot_name"),
    "corporations": ("corporation_id", "corporation_name"),
}

_POSITIVE = 0x7FFFFFFFFFFFFFFF


def surrogate_key(*parts: Column) -> Column:
    """Deterministic positive 64-bit key from natural-key parts.

    The same name always maps to the same id, so a replayed load creates no new
    members; collisions would show up in the primary-key check.
    """
    return F.xxhash64(*parts).bitwiseAND(F.lit(_POSITIVE))


class Warehouse(TableSet):
    """Tables under ``root`` that jobs append to and rewrite."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)

    # -- setup -----------------------------------------------------------------
    @classmethod
    def import_tables(cls, source: TableSet, root: str) -> Warehouse:
        """One-time migration of stored tables into the warehouse layout under ``root``.

        Dimensions are copied as they are. Facts gain the ``kill_month`` partition
        column; attacker rows take their kill's month through a join on
        ``killmail_id`` (rows of unknown kills land in the null partition). Jobs
        then append to and rewrite the warehouse in place.
        """
        wh = cls(source.spark, root)
        for name in ("systems", "ship_types", "ships", "pilots", "corporations"):
            source.read(name).write.mode("errorifexists").parquet(wh.path(name))
        facts = source.read("killmails")
        facts = facts.withColumn(schemas.MONTH_PARTITION, month_label(F.col("kill_datetime")))
        facts.write.partitionBy(schemas.MONTH_PARTITION).parquet(wh.path("killmails"))
        months = facts.select("killmail_id", schemas.MONTH_PARTITION)
        attackers = source.read("killmail_attackers").join(months, "killmail_id", "left")
        attackers.select(*schemas.KILLMAIL_ATTACKERS.fieldNames(), schemas.MONTH_PARTITION).write.partitionBy(
            schemas.MONTH_PARTITION
        ).parquet(wh.path("killmail_attackers"))
        return wh

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> Warehouse:
        """The warehouse at ``root``, with an empty, typed table for each one it lacks."""
        wh = cls(spark, root)
        for name in schemas.WAREHOUSE:
            if not wh.has(name):
                # Partitioned tables keep their schema in an empty file of the partition for null.
                nowhere = f"/{schemas.PARTITIONED[name]}=__HIVE_DEFAULT_PARTITION__" if name in schemas.PARTITIONED else ""
                spark.createDataFrame([], schemas.TABLES[name]).write.mode("append").parquet(wh.path(name) + nowhere)
        return wh

    # -- generic writes --------------------------------------------------------
    def has(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return not self._exists(self.path(name)) and self._restored(name)
        return True

    def read(self, name: str) -> DataFrame:
        """Scan one table; one that no job has written yet is empty."""
        if name not in schemas.TABLES or self.has(name):
            return super().read(name)
        return self.spark.createDataFrame([], schemas.stored(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, each into its partition if the table has any."""
        writer = df.write.mode("append")
        if name in schemas.PARTITIONED:
            writer = writer.partitionBy(schemas.PARTITIONED[name])
        writer.parquet(self.path(name))

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to a fresh folder of the session's work folder and return it read back.

        Materialising a batch before writing keeps later appends from changing
        what the batch is (lazy plans would otherwise re-read their own output).
        """
        return save(df, label)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a whole unpartitioned table; a run that dies on the way leaves the old copy or the new one."""
        version = f"{name}-{time.time_ns():020d}"
        df.write.parquet(new := f"{self.root}/_new/{version}")
        if self._exists(self.path(name)):
            self._rename(self.path(name), f"{self.root}/_replaced/{version}")
        self._rename(new, self.path(name))

    def _files(self, path: str):
        """Hadoop's file system of ``path`` and the path in its form."""
        jvm = self.spark.sparkContext._jvm
        at = jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), at

    def _exists(self, path: str) -> bool:
        files, at = self._files(path)
        return files.exists(at)

    def _rename(self, old: str, new: str) -> None:
        files, source = self._files(old)
        _, target = self._files(new)
        files.mkdirs(target.getParent())
        if not files.rename(source, target):
            raise OSError(f"cannot rename {old} to {new}")

    def _restored(self, name: str) -> bool:
        """Put back the last copy of a table whose replacement was interrupted between its two renames."""
        files, pattern = self._files(f"{self.root}/_replaced/{name}-{'[0-9]' * 20}")
        copies = sorted(status.getPath().toString() for status in files.globStatus(pattern) or [])
        if copies:
            self._rename(copies[-1], self.path(name))
        return bool(copies)

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Overwrite exactly the partitions present in ``df`` (dynamic overwrite)."""
        staged = self.stage(df, name)
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(schemas.PARTITIONED[name])
            .parquet(self.path(name))
        )

    # -- dimensions ------------------------------------------------------------
    def add_members(self, dimension: str, names: DataFrame) -> DataFrame:
        """Append names (column ``name``) not yet stored in a dimension; returns the new members.

        Matching is exact, case and white space included. Existing ids never change.
        """
        key, label = DIMENSIONS[dimension]
        wanted = names.select("name").where(F.col("name").isNotNull()).distinct()
        # The dimension is first narrowed to the batch's names, so the anti-join
        # works on a handful of rows however large the dimension has grown.
        stored = lookup_by_name(self.read(dimension).select(F.col(label).alias("name")), wanted)
        new = wanted.join(stored, "name", "left_anti")
        members = new.select(surrogate_key(F.lit(dimension), F.col("name")).alias(key), F.col("name").alias(label))
        staged = self.stage(members, dimension)
        self.append(dimension, staged)
        return staged

    def ids_by_name(self, dimension: str, names: DataFrame | None = None) -> DataFrame:
        """``name, id`` of a dimension, read fresh.

        With ``names`` (a frame with a ``name`` column), only members with those
        exact names are returned (see :func:`lookup_by_name`), so a batch joins
        the few members it needs rather than the whole growing dimension.
        """
        key, label = DIMENSIONS[dimension]
        members = self.read(dimension).select(F.col(label).alias("name"), F.col(key).alias("id"))
        return members if names is None else lookup_by_name(members, names)


def lookup_by_name(dimension: DataFrame, names: DataFrame | list[str], column: str = "name") -> DataFrame:
    """Dimension rows whose ``column`` equals one of ``names`` exactly (case and spaces matter).

    A list of names becomes an ``IN`` filter that reaches the Parquet scan; a frame
    of names is a left semi-join on its distinct names, which Spark broadcasts
    when the name set is measured small and shuffles otherwise.
    """
    if isinstance(names, list):
        return dimension.where(F.col(column).isin(names))
    wanted = names.select(F.col("name").alias(column)).where(F.col(column).isNotNull()).distinct()
    return dimension.join(wanted, column, "left_semi")
