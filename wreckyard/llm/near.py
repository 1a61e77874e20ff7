"""Near-duplicate documents by SetSketch registers.

A document is its set of word shingles. Each register of its sketch holds the smallest
of exponentially distributed hash values of the set, rounded down on a logarithmic scale
and truncated; the sketch of a union is the registers' maximum. Similar sets agree in
many registers, so documents meet wherever a band of registers is equal. The likelihood
of the registers' order under each similarity, given both set sizes, estimates the
similarity of a pair, and likely pairs are confirmed on their full sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckyard.llm.components import connected_components
from wreckyard.llm.texts import documents, map_texts
from wreckyard.session import new_run_folder

SHINGLE_WORDS = 5
#: Linked from so many hundredths of the union on.
SIMILAR_PERCENT = 75
#: The first BANDS * BAND_REGISTERS registers form bands; a link of similarity 0.75 shares none once in 200,000.
REGISTERS, BANDS, BAND_REGISTERS = 256, 32, 4
#: Base of the registers' logarithmic scale, and the rate of the exponential values.
BASE, RATE = 1.05, 20.0
#: Estimates may fall short of the similarity by four standard errors.
LIKELY = SIMILAR_PERCENT / 100 - 0.11

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_random = np.random.default_rng(5)
FACTORS = _random.integers(1 << 62, size=REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(1 << 63, size=REGISTERS, dtype=np.uint64)
PLACES = _random.integers(1 << 62, size=SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; one for a text of fewer words, none without words."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    mixed = np.full(count, np.uint64(size) * PLACES[-1], np.uint64)
    for i in range(size):
        mixed += hashes[i : i + count] * PLACES[i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sketch(elements: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(elements), 512):
        part = elements[start : start + 512, None] * FACTORS + OFFSETS
        np.minimum(least, part.min(axis=0), out=least)
    smallest = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(smallest, 1e-300)) / np.log(BASE)), 0, 65535).astype(np.uint16)


def sketch_texts(docs: DataFrame) -> DataFrame:
    """For each document: size and digest of its set, and its registers.

    The low bytes of all registers come before the high ones, which are nearly all
    equal, so that Spark's compression halves what is shuffled.
    """

    def work(texts):
        out = [], [], []
        for text in texts:
            elements = shingles(text)
            registers = sketch(elements).astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes() if len(elements) else b""
            for column, value in zip(out, (len(elements), xxhash.xxh3_128_digest(elements.tobytes()), registers), strict=True):
                column.append(value)
        return out

    ids = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return map_texts(ids, ["doc_id"], "text", lambda: work, "n_shingles long, content binary, registers binary", binary=True)


def band_keys(registers: str) -> Column:
    """One key for each band of a sketch, equal where all registers of the band are."""
    part = lambda band, plane: F.substring(registers, plane * REGISTERS + band * BAND_REGISTERS + 1, BAND_REGISTERS)
    return F.array(*[F.xxhash64(F.lit(band), part(band, 0), part(band, 1)) for band in range(BANDS)])


def likely_similarity(ahead: np.ndarray, behind: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The similarity of most likelihood for pairs of sketches.

    ``ahead`` and ``behind`` count the registers in which the first sketch is larger or
    smaller; ``n_a`` and ``n_b`` are the sizes of the sets.
    """
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    most = np.minimum(u / v, v / u)
    steps = np.linspace(0, 1, 101)[:, None] * most
    chance = lambda x: np.clip(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
    more, less = chance(u - v * steps), chance(v - u * steps)
    fit = ahead * np.log(more) + behind * np.log(less) + (REGISTERS - ahead - behind) * np.log(np.clip(1 - more - less, 1e-9, 1))
    return np.take_along_axis(steps, fit.argmax(axis=0)[None], axis=0)[0]


def likely_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose estimated similarity can still be a link, with ``likely``."""
    sides = [sketches.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("registers").alias(f"registers_{s}")) for s in ("a", "b")]

    def estimate(batches):
        for part in batches:
            if len(part):
                planes = (np.frombuffer(b"".join(part[f"registers_{s}"]), np.uint8).reshape(-1, 2, REGISTERS) for s in ("a", "b"))
                a, b = (p[:, 0] + p[:, 1].astype(np.uint16) * 256 for p in planes)
                likely = likely_similarity((a > b).sum(axis=1), (a < b).sum(axis=1), part["n_a"].to_numpy(float), part["n_b"].to_numpy(float))
                yield pd.DataFrame({"a": part["a"], "b": part["b"], "likely": likely})[likely >= LIKELY]

    return pairs.join(sides[0], "a").join(sides[1], "b").mapInPandas(estimate, "a long, b long, likely double")


def written(rows: DataFrame) -> DataFrame:
    """``rows`` from a table of their own.

    Unlike a checkpoint's, its size is known to Spark, which then broadcasts narrow rows
    where they are few, instead of shuffling whole texts and sets to meet them.
    """
    folder = new_run_folder(rows.sparkSession, "similar")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def full_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents in ``ids``, read from their texts again."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi")
    as_set = lambda: lambda texts: [[shingles(t).view(np.int64).tolist() for t in texts]]
    return map_texts(texts, ["doc_id"], "text", as_set, "shingles array<long>", binary=True).checkpoint()


def confirmed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that are similar enough by their full sets."""
    sides = [sets.select(F.col("doc_id").alias(s), F.col("shingles").alias(f"set_{s}")) for s in ("a", "b")]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= SIMILAR_PERCENT * (F.size("set_a") + F.size("set_b") - shared)).select(*pairs.columns)


def pairs_apart(sets: DataFrame, component: DataFrame) -> DataFrame:
    """All pairs (a, b) of different components whose sets can be similar enough, with both components.

    With shingles in one order, rarest first, the first one that two sets share is followed
    in both by at least the rest of their intersection. Only pairs for which that leaves
    room for a link meet, so the shingles that a whole group shares bring few together.
    """
    sizes = component.join(sets.select("doc_id", F.size("shingles").alias("n")), "doc_id")
    each = sets.join(component, "doc_id", "left_semi").select("doc_id", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("owners")).where("owners > 1")
    common_first = Window.partitionBy("doc_id").orderBy(F.desc("owners"), F.desc("shingle"))
    early = each.join(shared, "shingle").withColumn("room", F.row_number().over(common_first))
    early = early.join(sizes, "doc_id").where(100 * F.col("room") >= SIMILAR_PERCENT * F.col("n"))
    a, b = early.alias("a"), early.alias("b")
    room = F.least("a.room", "b.room")
    could = (F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.component") != F.col("b.component")) & (100 * room >= SIMILAR_PERCENT * (F.col("a.n") + F.col("b.n") - room))
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & could).select(
        F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), F.col("a.component").alias("component_a"), F.col("b.component").alias("component_b")
    ).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents by links of similar sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead
    to) and ``kept`` for every row with an id. Texts without words have no links; rows
    that repeat an id belong together and are all kept or all dropped.

    Equal sets are one node. Within each bucket of equal bands every member first meets
    one star, drawn anew for each bucket, and confirmed links make components. Members of
    buckets that these leave apart are then joined on their rarest shingles, which finds
    every remaining link without comparing a large group of near copies in pairs.
    """
    sketches = sketch_texts(docs).checkpoint()
    nodes = sketches.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("node"), F.any_value("registers").alias("registers"))
    banded = nodes.select(F.col("node").alias("doc_id"), F.explode(band_keys("registers")).alias("band"))
    # Exclusive-or with a number of the bucket's own puts its members in an order of its own.
    order = F.shiftrightunsigned(F.xxhash64("band"), 1)
    stars = banded.groupBy("band").agg(F.min(F.col("doc_id").bitwiseXOR(order)).alias("first"), F.count("*").alias("n")).where("n > 1")
    stars = stars.select("band", F.col("first").bitwiseXOR(order).alias("star"))
    members = banded.join(stars, "band").checkpoint()
    met = members.where("doc_id <> star").select(F.col("doc_id").alias("a"), F.col("star").alias("b")).distinct()
    likely = written(likely_pairs(met, sketches.where("n_shingles > 0")).select("a", "b"))
    # Every member ends up in a likely pair or among those left apart, so texts are read once for both.
    sets = full_sets(written(members.select("doc_id").distinct()), docs)
    joined = connected_components(confirmed_links(likely, sets)).checkpoint()

    parts = members.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    apart = parts.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    rest = parts.join(apart, "band", "left_semi").select("doc_id", "component").distinct()
    left = confirmed_links(written(pairs_apart(sets, written(rest))), sets)
    # What these links add is a graph of whole components, far smaller than that of the documents.
    merged = connected_components(left.select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))

    groups = nodes.join(joined, "node", "left").select("content", F.coalesce("component", "node").alias("component"))
    groups = groups.join(merged.select(F.col("node").alias("component"), F.col("component").alias("merged")), "component", "left")
    component = groups.select("content", F.coalesce("merged", "component").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "content").join(component, "content", "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return near_duplicates(documents(spark, path))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
