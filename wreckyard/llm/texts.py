"""Reading documents and running Arrow-batched functions over their whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Characters handed to a text function at once; a longer text is handed over alone.
SLICE_CHARS = 2_000_000
#: Strata of a sample that are broadcast; more of them are joined by shuffling.
SMALL_STRATA = 10_000


def documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/documents.parquet")


def remainder(column: str, divisor: int) -> Column:
    """The split of labelled rows: CRC-32 of an id's decimal text, modulo ``divisor``."""
    return F.crc32(F.col(column).cast("string")) % divisor


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_texts(
    rows: DataFrame,
    keep: list[str],
    text: str,
    prepare: Callable[[], Callable[[list], Iterable[Iterable]]],
    fields: str,
    binary: bool = False,
) -> DataFrame:
    """Add columns computed from the whole text of each row, without a shuffle.

    ``prepare`` runs once in each task and returns a function from a list of texts
    (bytes if ``binary``; None for null) to one list of values for each of
    ``fields``, a DDL string. The result has the columns ``keep``, then ``fields``.
    """
    source = rows.select(*keep) if text in keep else rows.select(*keep, F.col(text).cast("string").alias(text))
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([*(source.schema[c] for c in keep), *added.fields])
    kinds = [f.type for f in to_arrow_schema(added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            texts = (column.cast(pa.binary()) if binary else column).to_pylist()
            start = 0
            while start < len(texts):
                stop, size = start, 0
                while stop < len(texts) and (stop == start or size + len(texts[stop] or "") <= SLICE_CHARS):
                    size += len(texts[stop] or "")
                    stop += 1
                values = [pa.array(v, kind) for v, kind in zip(work(texts[start:stop]), kinds, strict=True)]
                part = batch.slice(start, stop - start)
                kept = [part.column(part.schema.get_field_index(c)) for c in keep]
                yield pa.RecordBatch.from_arrays([*kept, *values], names=schema.names)
                start = stop

    return source.mapInArrow(run, schema)


def bounded_sample(rows: DataFrame, stratum: str, key: str, per_stratum: int) -> DataFrame:
    """About ``per_stratum`` rows of each value of ``stratum``, chosen by a hash of ``key``.

    The choice is the same whenever it is computed, so a lost executor does not change it.
    """
    sizes = rows.groupBy(F.col(stratum).alias("stratum")).count()
    share = F.least(F.lit(1.0), F.lit(float(per_stratum)) / F.col("count"))
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    limits = sizes.select("stratum", share.alias("share")).checkpoint()
    # Few strata go to each worker, so that whole texts need not be shuffled to meet them.
    limits = F.broadcast(limits) if limits.count() <= SMALL_STRATA else limits
    joined = rows.join(limits, F.col(stratum) == F.col("stratum"))
    return joined.where(draw < F.col("share")).select(*[rows[c] for c in rows.columns])
