"""Exact duplicates between an immutable snapshot of documents and a new batch.

Each bucket of the snapshot's digests has a static binary fuse filter. The new batch
is grouped by digest on its own, and its distinct digests are screened by the filters:
those the filters exclude are new; the others meet the snapshot in exact groups by
digest. Within every group of more than one row, texts are compared byte for byte, so
the result does not rest on the digest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard.llm.texts import documents

#: Digests behind one filter: what one task builds and holds.
FILTER_KEYS = 1 << 18


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit keys."""
    h = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h


class FuseFilter:
    """A static filter of 64-bit keys: no false negatives, one false positive in 256."""

    def __init__(self, seed: int, segment: int, cells: np.ndarray):
        self.seed, self.segment, self.cells = seed, segment, cells

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Three cells in neighbouring segments for each key, and its fingerprint."""
        h = _mixed(keys, seed)
        first = ((h >> np.uint64(32)) * np.uint64(size // segment - 2) >> np.uint64(32)).astype(np.int64)
        inner = [(h >> np.uint64(s)).astype(np.int64) & (segment - 1) for s in (0, 18, 36)]
        inner[2] ^= (h * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) & (segment - 1)
        return np.stack([(first + j) * segment + inner[j] for j in range(3)]), (h ^ (h >> np.uint64(29))).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        segment = 1 << max(2, int(np.log(max(len(keys), 2)) / np.log(3.33) + 2.25))
        size = (max(1, int(np.ceil(len(keys) * 1.25 / segment))) + 2) * segment
        for seed in range(1, 1000):
            if seed % 20 == 0:
                size += segment * max(1, size // segment // 10)
            places, prints = cls._places(keys, seed, segment, size)
            if (order := cls._peel(places, size)) is not None:
                cells = np.zeros(size, np.uint8)
                for key, place in reversed(order):
                    cells[place] = 0
                    cells[place] = prints[key] ^ cells[places[0, key]] ^ cells[places[1, key]] ^ cells[places[2, key]]
                return cls(seed, segment, cells)
        raise RuntimeError("no seed gives a filter for these keys")

    @staticmethod
    def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Rounds of (keys, the cell only that key still has), or None if keys remain."""
        n = places.shape[1]
        degree = np.bincount(places.ravel(), minlength=size)
        owners = np.zeros(size, np.int64)
        for row in places:
            np.bitwise_xor.at(owners, row, np.arange(n))
        order, left, cells = [], n, np.flatnonzero(degree == 1)
        while len(cells):
            keys, first = np.unique(owners[cells], return_index=True)
            order.append((keys, cells[first]))
            left -= len(keys)
            for row in places:
                np.subtract.at(degree, row[keys], 1)
                np.bitwise_xor.at(owners, row[keys], keys)
            touched = np.unique(places[:, keys])
            cells = touched[degree[touched] == 1]
        return order if left == 0 else None

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys, self.seed, self.segment, len(self.cells))
        return self.cells[places[0]] ^ self.cells[places[1]] ^ self.cells[places[2]] == prints


def _groups(rows: DataFrame) -> DataFrame:
    """One row for each digest; copies are combined before the shuffle."""
    return rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.withColumn("key", F.xxhash64("digest")).withColumn("bucket", F.pmod("key", F.lit(buckets)))


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """One binary fuse filter for each bucket of the snapshot's digests."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(part["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"bucket": part["bucket"].iloc[:1], "seed": made.seed, "segment": made.segment, "cells": [made.cells.tobytes()]})

    keys = _bucketed(groups, buckets).select("bucket", "key")
    return keys.groupBy("bucket").applyInPandas(build, "bucket long, seed int, segment int, cells binary")


def screened(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The batch's groups with ``seen``: whether the snapshot may hold the digest."""

    def screen(part: pd.DataFrame, made: pd.DataFrame) -> pd.DataFrame:
        seen = np.zeros(len(part), bool)
        if len(part) and len(made):
            row = made.iloc[0]
            held = FuseFilter(int(row["seed"]), int(row["segment"]), np.frombuffer(row["cells"], np.uint8))
            seen = held.may_hold(part["key"].to_numpy().view(np.uint64))
        return part[["digest", "keep_id", "n"]].assign(seen=seen)

    pairs = _bucketed(groups, buckets).groupBy("bucket").cogroup(filters.groupBy("bucket"))
    kind = groups.schema["keep_id"].dataType.simpleString()
    return pairs.applyInPandas(screen, f"digest string, keep_id {kind}, n long, seen boolean")


def equal_texts(snapshot: DataFrame, batch: DataFrame, digest: Column | None = None) -> DataFrame:
    """Group the documents of a snapshot and a new batch by equal text.

    Both need ``doc_id`` and ``text``; a null text counts as empty. Returns one row
    for each input row: ``doc_id``, ``digest`` (SHA-256 in hex unless given),
    ``keep_id`` (the largest id among equal texts), ``group_size`` and ``kept``. Rows
    that repeat an id with its text are all ``kept``; an empty input gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(text, 256) if digest is None else digest
    rows = [d.select("doc_id", text.alias("text")).withColumn("digest", digest) for d in (snapshot, batch)]
    stored, new = (_groups(r.select("doc_id", "digest")) for r in rows)
    buckets = max(1, -(-snapshot.count() // FILTER_KEYS))
    new = screened(new, snapshot_filters(stored, buckets), buckets)
    met = stored.unionByName(new.where("seen").drop("seen")).groupBy("digest").agg(F.sum("n").alias("n"))
    repeated = met.unionByName(new.where("NOT seen").select("digest", "n")).where("n > 1").select("digest", F.lit(True).alias("repeated"))

    marked = rows[0].unionByName(rows[1]).join(repeated, "digest", "left")
    marked = marked.withColumn("text", F.when(F.col("repeated"), F.col("text"))).checkpoint()
    alone = marked.where("repeated IS NULL").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    shared = marked.where("repeated")
    same_bytes = shared.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    together = shared.join(same_bytes, ["digest", "text"]).select("doc_id", "digest", "keep_id", "group_size")
    return alone.unionByName(together).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def halves(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A table in its two arrivals: ids up to the median as snapshot, later ones as batch."""
    middle = docs.select(F.percentile_approx("doc_id", 0.5, 1000)).first()[0]
    older = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    return docs.where(older), docs.where(~older)


def equal_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document with the id of the equal text that stays."""
    found = equal_texts(*halves(documents(spark, path)))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """One document of each equal text, with all its columns."""
    dropped = equal_texts(*halves(docs)).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
