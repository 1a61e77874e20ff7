"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves of one tree for each value of a column; the roots of these trees are leaves
of a tree above them. A node is the SHA-256 of the digests of up to eight children. Trees
are built in blocks of thousands of neighbouring leaves. Where a block's parents are hashed,
a copy of the hash state is retained before each child, so that folding a changed leaf up
to the root goes on from there and reads only the siblings to its right.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 8

#: Levels that one task builds, and the leaves below them.
LEVELS = 4
BLOCK = FANOUT**LEVELS

UPPER = "tree string, position long, lefts array<string>, rights array<string>, subroot string, root string"


def leaf_digest(*columns: str) -> Column:
    """SHA-256 over all values, each with its length in bytes before it; null differs from empty."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def placed(leaves: DataFrame) -> DataFrame:
    """Leaves (``tree``, ``id``, ``digest``) with their ``position`` in the tree and its size ``n``.

    Leaves are in the order of their ids, then digests. They are sorted over all tasks by
    ranges; only the number of leaves of each range and tree is added up.
    """
    rows = leaves.repartitionByRange("tree", "id", "digest").sortWithinPartitions("tree", "id", "digest")
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("row", 33).alias("part")
    sizes = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    sizes = sizes.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    joined = rows.withColumn("part", part).join(sizes, ["tree", "part"])
    return joined.select("tree", "id", "digest", (F.col("row") + F.col("shift")).alias("position"), "n")


def levels_above(n: int) -> int:
    """Levels that a block of a tree with ``n`` nodes has above them."""
    levels = 0
    while FANOUT**levels < min(n, BLOCK):
        levels += 1
    return levels


def slots(digests: list[bytes], levels: int) -> tuple[bytes, list[list[tuple]]]:
    """The root of a block and, for each level and node, what its parent retains for its slot.

    That is the state of the parent's hash before this child, the left and the right siblings.
    """
    made = []
    for _ in range(levels):
        level, parents = [], []
        for start in range(0, len(digests), FANOUT):
            run, state = digests[start : start + FANOUT], hashlib.sha256()
            for i, child in enumerate(run):
                level.append((state.copy(), b"".join(run[:i]), b"".join(run[i + 1 :])))
                state.update(child)
            parents.append(state.hexdigest().encode())
        made.append(level)
        digests = parents
    return digests[0], made


def _block(part: pd.DataFrame) -> tuple[pd.DataFrame, bytes, list[list[tuple]]]:
    part = part.sort_values("position")
    return part, *slots([d.encode() for d in part["digest"]], levels_above(int(part["n"].iloc[0])))


def block_roots(nodes: DataFrame) -> DataFrame:
    """The next stage of all trees: one node for each block."""

    def root(part: pd.DataFrame) -> pd.DataFrame:
        part, digest, _ = _block(part)
        first = part.iloc[0]
        return pd.DataFrame({"tree": [first["tree"]], "digest": [digest.decode()], "position": [first["position"] // BLOCK], "n": [-(-first["n"] // BLOCK)]})

    grouped = nodes.select("tree", "digest", "position", "n").groupBy("tree", F.expr(f"position div {BLOCK}"))
    return grouped.applyInPandas(root, "tree string, digest string, position long, n long")


def stages(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the roots of their blocks, the roots of the blocks of those, ... up to one node for each tree."""
    made, n = [leaves], leaves.agg(F.max("n")).first()[0] or 1
    while len(made) == 1 or n > 1:
        made.append(block_roots(made[-1]).checkpoint())
        n = -(-n // BLOCK)
    return made


def with_siblings(nodes: DataFrame, upper: DataFrame) -> DataFrame:
    """The siblings on the way from each node to the root, given those of the blocks (``UPPER``)."""

    def extend(part: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        part, _, levels = _block(part)
        up, rows = above.iloc[0], []
        for i, place in enumerate(part["position"]):
            own = [level[i // FANOUT**k] for k, level in enumerate(levels)]
            lefts, rights = ([s[side].decode() for s in own] for side in (1, 2))
            rows.append((up["tree"], place, [*lefts, *up["lefts"]], [*rights, *up["rights"]], up["subroot"], up["root"]))
        return pd.DataFrame(rows, columns=above.columns)

    blocks = nodes.select("tree", "digest", "position", "n").groupBy("tree", F.expr(f"position div {BLOCK}"))
    return blocks.cogroup(upper.groupBy("tree", "position")).applyInPandas(extend, UPPER)


@dataclass(frozen=True)
class Manifest:
    """``leaves``: tree, id, digest, position and n; ``blocks``: siblings above each block of leaves, in the form ``UPPER``."""

    leaves: DataFrame
    blocks: DataFrame


def build_manifest(rows: DataFrame, key: str, tree: str, fields: list[str]) -> Manifest:
    """The manifest of all rows, in a tree for each value of ``tree``, ordered by ``key``.

    A leaf covers ``fields``; other columns do not matter. Trees are ordered by the bytes of
    their value in UTF-8, null first. Repeated rows are leaves of their own. A table without
    rows has no root.
    """
    name = F.coalesce(F.concat(F.lit(":"), F.col(tree).cast("string")), F.lit(""))
    leaves = placed(rows.select(name.alias("tree"), F.col(key).alias("id"), leaf_digest(*fields).alias("digest")))
    lower = stages(leaves)
    top = stages(placed(lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest")))
    none = F.array().cast("array<string>")
    upper = top[-1].select("tree", "position", none.alias("lefts"), none.alias("rights"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(top[:-1]):
        upper = with_siblings(nodes, upper)
    upper = upper.join(top[0].select("position", F.col("id"), "digest"), "position")
    upper = upper.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("position"), "lefts", "rights", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(lower[1:-1]):
        upper = with_siblings(nodes, upper)
    return Manifest(leaves, upper.checkpoint())


def verify(manifest: Manifest, received: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Fold each row of a received copy up to the root, with the manifest's own siblings.

    Returns for each leaf of the manifest: ``id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (over the siblings from the leaf to the root, left to right),
    ``folded_root`` and ``verified``, whether it equals the root. A leaf whose id is missing
    in the copy has no folded root and is not verified. Of several rows with its id, one
    equal to the leaf counts, else the one with the smallest digest.
    """
    copies = received.select(F.col(key).alias("copy"), leaf_digest(*fields).alias("found")).distinct().checkpoint()
    least = copies.groupBy(F.col("copy").alias("other")).agg(F.min("found").alias("least"))
    leaves = manifest.leaves.join(copies, F.col("id").eqNullSafe(F.col("copy")) & (F.col("digest") == F.col("found")), "left")
    leaves = leaves.join(least, F.col("id").eqNullSafe(F.col("other")), "left")
    leaves = leaves.select("tree", "id", "digest", "position", "n", F.coalesce("found", "least").alias("found"))

    def fold(part: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        part, _, levels = _block(part)
        up = above.iloc[0]
        shared = [(hashlib.sha256(left.encode()), left.encode(), right.encode()) for left, right in zip(up["lefts"], up["rights"], strict=True)]
        proofs, roots = [], []
        for i, found in enumerate(part["found"]):
            way = [level[i // FANOUT**k] for k, level in enumerate(levels)] + shared
            proof = hashlib.sha256()
            for _, left, right in way:
                proof.update(left + right)
            proofs.append(proof.hexdigest())
            for before, _, right in way if found else ():
                state = before.copy()
                state.update(found.encode() + right)
                found = state.hexdigest()
            roots.append(found)
        made = part[["id"]].assign(leaf=part["digest"], subroot=up["subroot"], root=up["root"], proof_sha256=proofs, folded_root=roots)
        return made.assign(verified=made["folded_root"] == made["root"])

    kind = manifest.leaves.schema["id"].dataType.simpleString()
    blocks = leaves.groupBy("tree", F.expr(f"position div {BLOCK}")).cogroup(manifest.blocks.groupBy("tree", "position"))
    return blocks.applyInPandas(fold, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
