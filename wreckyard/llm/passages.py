"""Passages that several documents share, found by content-defined chunks.

A gear hash rolls over the bytes of a text. Of every few words in a row, a chunk ends after
the one where the hash is least. The cuts depend on nearby bytes only, so text inserted
before a passage does not move the cuts inside it, and every long passage holds whole
chunks. Runs of neighbouring chunks are matched between documents by digest. Where matched
runs overlap, they make one stretch; at both of its ends the words themselves are compared
with those of another document, to find where exactly the passage begins and ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckyard.llm.texts import documents, map_texts

#: Of so many words in a row, one ends a chunk.
CUT_WORDS = 12
#: The hash has 16 bits, so the latest 16 bytes decide: 8 words at most.
GEAR_BITS = 16
#: Words in a row that make a passage: over 50.
PASSAGE_WORDS = 51

#: A fixed random 16-bit number for each byte.
GEAR = np.array([xxhash.xxh64_intdigest(bytes([b]), 7) & 0xFFFF for b in range(256)], np.uint16)

BEFORE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
AFTER = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")


def run_words(passage_words: int) -> int:
    """Words that a run of chunks must have, so that each passage holds at least one run.

    At either end a passage can lose all but one of the words of a chunk, and at its start
    those whose hash still depends on the bytes before.
    """
    return max(1, passage_words - GEAR_BITS // 2 - 2 * (CUT_WORDS - 1))


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word of a text, and the byte after it."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank, [True]))))
    return edges[::2], edges[1::2]


def chunk_edges(data: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Numbers of the words that begin a chunk, and the number of words at the end."""
    rolled, width = GEAR[data], 1
    while width < GEAR_BITS:
        longer = rolled.copy()
        longer[width:] += rolled[:-width] << np.uint16(width)
        rolled, width = longer, 2 * width
    ends = rolled[stops - 1]
    least = np.lib.stride_tricks.sliding_window_view(ends, min(CUT_WORDS, len(ends))).argmin(axis=1)
    return np.unique(np.concatenate(([0], least + np.arange(len(least)) + 1, [len(ends)])))


def chunk_runs(text: bytes | None, n_words: int) -> tuple[list, list, list, list]:
    """First word, words and digest of the shortest run of chunks with ``n_words`` from each chunk on.

    The last list tells whether the digest is new in this text.
    """
    data = np.frombuffer(text or b"", np.uint8)
    starts, stops = word_edges(data)
    if len(starts) < n_words:
        return [], [], [], []
    edges = chunk_edges(data, stops)
    ends = np.searchsorted(edges, edges + n_words)
    firsts = edges[ends < len(edges)]
    ends = edges[ends[ends < len(edges)]]
    digest = xxhash.xxh3_64_intdigest
    found = np.array([digest(text[a:b]) for a, b in zip(starts[firsts].tolist(), stops[ends - 1].tolist(), strict=True)], np.uint64)
    new = np.zeros(len(found), bool)
    new[np.unique(found, return_index=True)[1]] = True
    return firsts.tolist(), (ends - firsts).tolist(), found.view(np.int64).tolist(), new.tolist()


def matched_runs(known: DataFrame, n_words: int) -> DataFrame:
    """Runs of chunks that several documents have, each with its place in one other document."""
    find = lambda: lambda texts: zip(*(chunk_runs(t, n_words) for t in texts), strict=True)
    fields = "words array<int>, lengths array<int>, digests array<long>, news array<boolean>"
    runs = map_texts(known, ["doc_id"], "text", find, fields, binary=True)
    runs = runs.select("doc_id", F.explode(F.arrays_zip("words", "lengths", "digests", "news")).alias("run"))
    runs = runs.select("doc_id", F.col("run.words").alias("word"), F.col("run.lengths").alias("n"), F.col("run.digests").alias("digest"), F.col("run.news").alias("new"))
    spots = runs.where("new").groupBy("digest").agg(
        F.min("doc_id").alias("first_doc"), F.min_by("word", "doc_id").alias("first_word"), F.max("doc_id").alias("last_doc"), F.max_by("word", "doc_id").alias("last_word")
    ).where("first_doc < last_doc").checkpoint()  # apart, so that a common digest can be split in the join
    first = F.col("doc_id") == F.col("first_doc")
    other = [F.when(first, F.col(f"last_{c}")).otherwise(F.col(f"first_{c}")).alias(f"other_{c}") for c in ("doc", "word")]
    return runs.drop("new").join(spots, "digest").select("doc_id", "word", "n", "first_doc", *other)


def stretches(matched: DataFrame) -> DataFrame:
    """Overlapping runs joined: words ``first`` to ``last`` of a document, and where their ends lie in others.

    Runs that an earlier document has are joined apart from those that only later ones have.
    """
    matched = matched.withColumn("repeat", F.col("first_doc") < F.col("doc_id"))
    in_order = Window.partitionBy("doc_id", "repeat").orderBy("word")
    ended = F.max(F.col("word") + F.col("n")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = matched.withColumn("begins", F.coalesce(F.col("word") >= ended, F.lit(True)).cast("int"))
    rows = rows.withColumn("stretch", F.sum("begins").over(in_order))
    return rows.groupBy("doc_id", "repeat", "stretch").agg(
        F.min("word").alias("first"),
        F.max(F.col("word") + F.col("n")).alias("last"),
        F.min("first_doc").alias("first_doc"),
        F.min_by(F.struct(F.col("other_doc").alias("doc"), F.col("other_word").alias("word")), "word").alias("left"),
        F.max_by(F.struct(F.col("other_doc").alias("doc"), (F.col("other_word") + F.col("n")).alias("word")), "word").alias("right"),
    )


def surroundings(known: DataFrame, places: DataFrame, n_words: int) -> DataFrame:
    """The words before or after places of documents (``doc``, ``word``, ``after``), and the byte where they meet it."""
    asked = places.distinct().groupBy("doc").agg(F.collect_list(F.struct("word", "after")).alias("places"))
    texts = known.join(asked, known["doc_id"] == asked["doc"]).select("doc", "text", "places")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, text, places in frame.itertuples(index=False):
                text = text.encode()
                starts, stops = word_edges(np.frombuffer(text, np.uint8))
                for place in places:
                    word, after = place["word"], place["after"]
                    if after:
                        at, end = stops[word - 1], stops[min(word + n_words, len(stops)) - 1]
                        rows.append((doc, word, after, int(at), text[at:end]))
                    else:
                        at = starts[word]
                        rows.append((doc, word, after, int(at), text[starts[max(0, word - n_words)] : at]))
            yield pd.DataFrame(rows, columns=["doc", "word", "after", "at", "near"])

    kind = known.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(cut, f"doc {kind}, word int, after boolean, at int, near binary")


def in_common(own: bytes, other: bytes, after: bool) -> tuple[int, int]:
    """Words, and their bytes with blanks, that two surroundings share next to their places."""
    pairs = zip(*((AFTER.findall(s) if after else BEFORE.findall(s)[::-1]) for s in (own, other)), strict=False)
    words = size = 0
    for a, b in pairs:
        if a != b:
            break
        words, size = words + 1, size + len(a)
    return words, size


def shared_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of ``passage_words`` or more words that other documents have too.

    Returns ``doc_id``, ``start`` and ``stop`` (bytes of the UTF-8 text), ``n_words``,
    ``first_doc`` (the smallest id with words of the passage) and ``repeat``: whether the
    passage stays in other documents, so that this copy can go. A document has a row for
    each such passage, and passages shared with different documents may overlap; null and empty texts, rows without an id, and repetitions within
    one document give none. Inside a passage, overlapping runs of chunks are equal by their
    64-bit digests, so a false passage needs several collisions in one place; its ends are
    compared byte by byte with one other document.
    """
    n_words = run_words(passage_words)
    # So many words and the blanks between them need so many bytes.
    known = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= 2 * passage_words - 1))
    found = stretches(matched_runs(known, n_words)).checkpoint()
    place = lambda doc, word, after, own: F.struct(F.col(doc).alias("doc"), F.col(word).cast("int").alias("word"), F.lit(after).alias("after"), F.lit(own).alias("own"))
    ends = F.array(place("doc_id", "first", False, True), place("left.doc", "left.word", False, False), place("doc_id", "last", True, True), place("right.doc", "right.word", True, False))
    ends = found.select(F.col("doc_id").alias("of"), "repeat", "stretch", F.explode(ends).alias("end")).select("of", "repeat", "stretch", "end.*")
    near = ends.join(surroundings(known, ends.select("doc", "word", "after"), passage_words - n_words), ["doc", "word", "after"])
    side = lambda column, after, own: F.max(F.when((F.col("after") == after) & (F.col("own") == own), F.col(column)))
    near = near.groupBy(F.col("of").alias("doc_id"), "repeat", "stretch").agg(
        side("at", False, True).alias("start"), side("at", True, True).alias("stop"),
        *(side("near", after, own).alias(f"near_{int(after)}{int(own)}") for after in (False, True) for own in (False, True)),
    )
    rows = found.join(near, ["doc_id", "repeat", "stretch"]).select("doc_id", "start", "stop", (F.col("last") - F.col("first")).cast("int").alias("n_words"), "first_doc", "repeat", "near_01", "near_00", "near_11", "near_10")

    def extend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            left = np.array([in_common(a, b, False) for a, b in zip(frame["near_01"], frame["near_00"], strict=True)], np.int64).reshape(-1, 2)
            right = np.array([in_common(a, b, True) for a, b in zip(frame["near_11"], frame["near_10"], strict=True)], np.int64).reshape(-1, 2)
            frame["start"] -= left[:, 1]
            frame["stop"] += right[:, 1]
            frame["n_words"] += left[:, 0] + right[:, 0]
            yield frame.iloc[:, :6]

    kind = docs.schema["doc_id"].dataType.simpleString()
    made = rows.mapInPandas(extend, f"doc_id {kind}, start int, stop int, n_words int, first_doc {kind}, repeat boolean")
    made = made.where(F.col("n_words") >= passage_words)
    return made.groupBy("doc_id", "start", "stop", "n_words").agg(F.min("first_doc").alias("first_doc"), F.max("repeat").alias("repeat"))


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Long passages of documents that other documents repeat."""
    return shared_passages(documents(spark, path))
