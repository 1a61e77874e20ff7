"""Interleaving sources to target weights by proportionate-fair scheduling.

The documents of each source are gathered into blocks of about equal size. With a share
w of the mixture, block i of a source is released at slot i / w and due before slot
(i + 1) / w; the earliest deadline among released blocks takes each slot. At every slot
each source is then less than one block from its share. Releases and deadlines come from
the exact weights, so this holds for any number of sources and blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckyard.llm.texts import documents, unused_name

#: Characters in a block, and documents that one task puts in order.
BLOCK_CHARS = 100_000
RUN_CHARS = 8_000_000
#: The exponent that evens out source sizes when no weights are given.
TEMPER = 0.5
SCHEDULE = "of long, block long, slot long, balanced boolean"


def schedule(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int, int, bool]]:
    """(source, block, slot, balanced) of every block, in order of slots.

    ``balanced`` is false from the slot that a source without further blocks should get.
    From there on the others keep their proportions among themselves.
    """
    exact = [Fraction(w) for w in weights]
    unit = math.lcm(*(w.denominator for w in exact))
    parts = [int(w * unit) for w in exact]
    total = sum(parts)
    done = [0] * len(parts)
    waiting = [(0, i) for i in range(len(parts))]
    released: list[tuple[int, int]] = []
    slot = now = 0
    balanced = True
    while waiting or released:
        if not released:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, i = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(done[i] + 1) * total // parts[i]), i))
        _, i = heapq.heappop(released)
        if done[i] == blocks[i]:
            balanced = False
            continue
        yield i, done[i], slot, balanced
        done[i] += 1
        heapq.heappush(waiting, (done[i] * total // parts[i], i))
        slot += 1
        now += 1


def schedule_table(spark: SparkSession, weights: list[float], blocks: list[int]) -> DataFrame:
    """The schedule as rows, made by one task that holds a batch of them at a time."""

    def run(batches):
        for _ in batches:
            for rows in batched(schedule(weights, blocks), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["of", "block", "slot", "balanced"])

    return spark.range(0, 1, 1, 1).mapInArrow(run, SCHEDULE)


def tempered_weights(docs: DataFrame) -> dict[str | None, float]:
    """Each source's characters to the power ``TEMPER``: small sources weigh more than their size."""
    size = F.sum(F.greatest(F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))), F.lit(1))).cast("double")
    return {r[0]: r[1] ** TEMPER for r in docs.groupBy(F.col("source").cast("string")).agg(size).collect()}


def interleave(docs: DataFrame, weights: dict[str | None, float] | None = None, block_chars: int = BLOCK_CHARS, run_chars: int = RUN_CHARS) -> DataFrame:
    """Place every document in the mixture; reading by ``slot``, then ``place``, gives the mixture.

    Adds ``block`` (its number within the source), ``slot``, ``place`` (order within the
    block) and ``balanced``: false once some source has run out, from where the others
    no longer follow the weights. If ``docs`` has such a name, the added one is longer.
    Rows without a source form a source of their own, sources without a weight
    get the least one given, and a document longer than a block begins one that it
    overfills. No row is dropped or repeated; an empty table gives no rows.

    Documents are ordered by a hash of id and text. A large source is ordered in several
    runs, whose offsets come from their sizes, so that no task holds a whole source.
    """
    names = {n: unused_name(docs, n) for n in ("block", "slot", "place", "balanced")}
    size = F.greatest(F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))), F.lit(1)).cast("long")
    sizes = {r[0]: r[1] for r in docs.groupBy(F.col("source").cast("string")).agg(F.sum(size)).collect()}
    if not sizes:
        return docs.select("*", *(F.lit(None).cast(t).alias(names[n]) for n, t in (("block", "long"), ("slot", "long"), ("place", "long"), ("balanced", "boolean"))))
    given = weights or {s: float(n) ** TEMPER for s, n in sizes.items()}
    least = min(w for w in given.values() if w > 0)
    order = sorted(sizes, key=lambda s: (s is None, str(s)))
    slots = schedule_table(docs.sparkSession, [given.get(s) or least for s in order], [-(-sizes[s] // block_chars) for s in order])

    plan = docs.sparkSession.createDataFrame([(s, i, -(-sizes[s] // run_chars)) for i, s in enumerate(order)], "name string, number long, runs long")
    key = F.xxhash64(F.col("row.doc_id").cast("string"), F.col("row.text").cast("string"))
    rows = docs.select(F.struct("*").alias("row"), size.alias("size"), F.col("source").cast("string").alias("name"))
    # One row for each source, of bounded length.
    rows = rows.join(F.broadcast(plan), rows["name"].eqNullSafe(plan["name"])).drop("name")
    rows = rows.withColumn("key", key).withColumn("run", F.pmod(F.shiftright("key", 20), F.col("runs")))
    runs = rows.groupBy("number", "run").agg(F.sum("size").alias("run_size"))
    before = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("number").alias("of"), F.col("run").alias("nth"), "run_size", F.coalesce(F.sum("run_size").over(before), F.lit(0)).alias("offset"))
    # Each run gets the slots of its own blocks, so that the documents are joined only once.
    first, last = F.floor(F.col("offset") / block_chars), F.floor((F.col("offset") + F.col("run_size") - 1) / block_chars)
    runs = runs.select("of", "nth", "offset", F.explode(F.sequence(first, last)).alias("block")).join(slots.hint("merge"), ["of", "block"])
    runs = runs.groupBy("of", "nth", "offset").agg(F.min("block").alias("first"), F.array_sort(F.collect_list(F.struct("block", "slot", "balanced"))).alias("slots"))
    within = Window.partitionBy("number", "run").orderBy("key", "row.doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(runs, (F.col("number") == F.col("of")) & (F.col("run") == F.col("nth")))
    start = F.col("ahead") + F.col("offset")
    own = F.element_at("slots", (F.floor(start / block_chars) - F.col("first") + 1).cast("int"))
    added = {"block": own["block"], "slot": own["slot"], "place": F.pmod(start, F.lit(block_chars)), "balanced": own["balanced"]}
    return rows.select("row.*", *(c.alias(names[n]) for n, c in added.items()))


def document_mixture(spark: SparkSession, path: str) -> DataFrame:
    """The place of every document in a mixture that evens out the sizes of the sources."""
    docs = documents(spark, path).select("doc_id", "source", "text")
    return interleave(docs).select("doc_id", "source", "block", "slot", "place", "balanced")
