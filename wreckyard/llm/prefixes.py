"""The trie of all conversation beginnings, with what a shared prefix cache would save.

A node is a distinct sequence of first turns, known by a digest of those turns. Spark
counts nodes by digest. Sums over subtrees are made in shards of whole stretches of
conversations: a minimal perfect hash gives each digest of a shard its slot in flat arrays,
and each slot hands its sum to the slot of its parent, deepest turns first. The shards' sums
are then added up by digest, so no shard needs a whole subtree, however common its root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns of one conversation that stay together; a longer conversation is spread over several tasks.
STRETCH = 4096

#: Rows of one shard, about, which one task holds in memory.
SHARD_ROWS = 1 << 18

#: Ids of conversations that are joined to one text before the texts of a node meet.
ID_RANGE = 10_000

NODE = ["high", "low"]


def numbered(rows: DataFrame) -> DataFrame:
    """Rows of turns with ``position``, 1 for the first turn of a conversation.

    Turns are ordered by ``turn`` (null first), then role and text. ``stretch`` groups them
    by turn number, so that a long conversation is numbered in several tasks.
    """
    rows = rows.withColumn("stretch", F.expr(f"turn div {STRETCH}"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"))
    sizes = sizes.select("conv_id", F.col("stretch").alias("s"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    rows = rows.withColumn("position", F.row_number().over(within))
    rows = rows.join(sizes.withColumnRenamed("conv_id", "c"), F.col("conv_id").eqNullSafe(F.col("c")) & F.col("stretch").eqNullSafe(F.col("s")))
    return rows.select("conv_id", (F.col("position") + F.col("before")).alias("position"), "role", "text")


def memberships(turns: DataFrame) -> DataFrame:
    """One row for each conversation and node it passes, the root included.

    The digest of the first turns is the exclusive or of hashes of each turn with its
    position, 128 bits wide, so stretches of a long conversation are digested apart.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashes = [F.when(F.col("position").isNotNull(), F.xxhash64(F.lit(salt), "position", role, text)).otherwise(0).alias(f"turn_{side}") for salt, side in enumerate(NODE)]
    stretch = F.expr(f"(coalesce(position, 1) - 1) div {STRETCH}").alias("stretch")
    steps = turns.select("conv_id", F.coalesce("position", F.lit(0)).cast("long").alias("depth"), stretch, *hashes, F.octet_length(text).cast("long").alias("n_bytes"))
    steps = steps.checkpoint()  # read twice below; the texts are not needed again

    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = steps.groupBy("conv_id", "stretch").agg(*(F.bit_xor(f"turn_{side}").alias(side) for side in NODE))
    before = [F.coalesce(F.bit_xor(side).over(earlier), F.lit(0)).alias(f"before_{side}") for side in NODE]
    more = F.lead("stretch").over(Window.partitionBy("conv_id").orderBy("stretch")).isNotNull()
    steps = steps.join(whole.select("conv_id", "stretch", *before, more.alias("more")), ["conv_id", "stretch"])

    order = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    digest = [F.col(f"before_{side}").bitwiseXOR(F.bit_xor(f"turn_{side}").over(upto)).alias(side) for side in NODE]
    last = F.lead("depth").over(order).isNull() & ~F.col("more")
    steps = steps.select("conv_id", "depth", *digest, *(f"turn_{side}" for side in NODE), "n_bytes", last.alias("ends"))
    parent = [F.col(side).bitwiseXOR(F.col(f"turn_{side}")).alias(f"parent_{side}") for side in NODE]
    nothing = F.lit(0).cast("long")
    roots = steps.where("depth <= 1").select("conv_id", nothing.alias("depth"), *(nothing.alias(c) for c in ("high", "low", "parent_high", "parent_low", "n_bytes")), (F.col("depth") == 0).alias("ends"))
    return steps.where("depth > 0").select("conv_id", "depth", *NODE, *parent, "n_bytes", "ends").unionByName(roots)


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests: each has its own slot in 0 .. n-1."""

    def __init__(self, digests: np.ndarray):
        self.levels, self.digests, first, rest = [], np.zeros_like(digests), 0, digests
        while len(rest):
            places = self._places(rest, len(self.levels), size := 2 * len(rest))
            alone = np.bincount(places, minlength=size) == 1
            ranks = np.where(alone, first + np.cumsum(alone) - 1, -1)
            self.levels.append(ranks)
            settled = alone[places]
            self.digests[ranks[places[settled]]] = rest[settled]
            first, rest = first + int(alone.sum()), rest[~settled]

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        h = digests[:, 0] + digests[:, 1] * np.uint64(2 * level + 1)
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        return ((h ^ (h >> np.uint64(33))) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1: what a slot holds is compared with the digest."""
        found = np.full(len(digests), -1)
        for level, ranks in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            found[open_] = ranks[self._places(digests[open_], level, len(ranks))]
        if len(self.digests):
            found[(self.digests[found] != digests).any(axis=1)] = -1
        return found


def subtree_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums of ``leaves`` and ``saved`` over what each node of a shard has below it there.

    The first turn of a later stretch hands nothing up, as its parent gets that sum by itself.
    """
    digests = rows[NODE].to_numpy().view(np.uint64)
    nodes, first = np.unique(digests, axis=0, return_index=True)
    table = SlotTable(nodes)
    slots = table.slots(digests)
    sums = np.zeros((len(nodes), 2), np.int64)
    np.add.at(sums, slots, rows[["leaves", "saved"]].to_numpy())

    parents, depths = np.full(len(nodes), -1), np.zeros(len(nodes), np.int64)
    depths[slots[first]] = rows["depth"].to_numpy()[first]
    parents[slots[first]] = table.slots(rows[["parent_high", "parent_low"]].to_numpy()[first].view(np.uint64))
    order = np.argsort(-depths, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        level = level[(parents[level] >= 0) & ((depths[level] == 1) | (depths[level] % STRETCH != 1)) & (depths[level] > 0)]
        np.add.at(sums, parents[level], sums[level])
    held = sums.any(axis=1)
    sides = table.digests[held].view(np.int64)
    return pd.DataFrame({"high": sides[:, 0], "low": sides[:, 1], "leaves": sums[held, 0], "saved": sums[held, 1]})


def below_nodes(passed: DataFrame, nodes: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` of each node's whole subtree, by digest.

    Each node counts once, in the shard of its smallest member. What later stretches of a
    long conversation add is put on the last node of the stretch before.
    """
    stretch = F.expr(f"(greatest(depth, 1) - 1) div {STRETCH}")
    path = passed.select("conv_id", "depth", *NODE, "parent_high", "parent_low", F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    own = nodes.select(*path.columns)
    late = path.unionByName(own).where(f"depth > {STRETCH}").groupBy("conv_id", stretch.alias("stretch")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    after = Window.partitionBy("conv_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = late.select("conv_id", (F.col("stretch") * STRETCH).alias("depth"), *(F.sum(c).over(after).alias(c) for c in ("leaves", "saved")))
    carried = path.where(f"depth % {STRETCH} = 0").drop("leaves", "saved").join(carried, ["conv_id", "depth"]).select(*path.columns)

    shards = max(1, -(-2 * passed.count() // SHARD_ROWS))
    rows = path.unionByName(own).unionByName(carried).withColumn("shard", F.pmod(F.xxhash64("conv_id", stretch), F.lit(shards)))
    made = rows.groupBy("shard").applyInPandas(subtree_sums, "high long, low long, leaves long, saved long")
    return made.groupBy(*NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def ended_ids(passed: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending, joined by commas.

    Ids are joined to texts by ranges first; the texts of one node are then hashed in a
    stream, one batch at a time.
    """
    ranges = passed.where("ends").groupBy(*NODE, F.expr(f"conv_id div {ID_RANGE}").alias("range"))
    texts = ranges.agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    names = [*NODE, "ends_sha256"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for high, low, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3)), strict=True):
                if (high, low) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (high, low), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))], names=names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])], names=names)

    ordered = texts.repartition(*NODE).sortWithinPartitions(*NODE, "range")
    return ordered.mapInArrow(hashed, "high long, low long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, with its members and subtree.

    ``turns`` has ``conv_id`` (an integer), ``position`` (1, 2, ... in each conversation, as
    ``numbered`` gives it), ``role`` and ``text``; null roles and texts count as empty. A row
    with a null position stands for a conversation without turns; rows without ``conv_id`` are
    left out. Returns for each node:
    ``conv_id``, its smallest member; ``depth``, its number of turns; ``parent_conv_id``, the
    parent's ``conv_id`` (null for the root); ``n_convs``, its members; ``n_children``;
    ``n_leaves``, nodes without children in its subtree; ``saved_tokens``, the bytes of last
    turns in its subtree that members after the first need not process again; and
    ``ends_sha256`` of the ids that end at it. An empty table gives no rows.
    """
    passed = memberships(turns.where("conv_id IS NOT NULL")).checkpoint()
    nodes = passed.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        *(F.min(c).alias(c) for c in ("depth", "parent_high", "parent_low")),
        F.count("*").alias("n_convs"),
        F.min(F.col("ends").cast("long")).alias("leaves"),
        ((F.count("*") - 1) * F.min("n_bytes")).alias("saved"),
    ).checkpoint()
    parts = below_nodes(passed, nodes).withColumn("children", F.lit(0).cast("long"))
    born = nodes.where("depth > 0").groupBy("parent_high", "parent_low").agg(F.count("*").alias("children"))
    nothing = F.lit(0).cast("long")
    born = born.select(F.col("parent_high").alias("high"), F.col("parent_low").alias("low"), nothing.alias("leaves"), nothing.alias("saved"), "children")
    sums = parts.unionByName(born).groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"), F.sum("children").alias("n_children"))
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.select("conv_id", "depth", *NODE, "parent_high", "parent_low", "n_convs")
    found = found.join(sums, NODE, "left").join(ended_ids(passed), NODE, "left").join(parents, ["parent_high", "parent_low"], "left")
    return found.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
