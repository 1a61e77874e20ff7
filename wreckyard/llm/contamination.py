"""Benchmark passages inside training documents.

An item is the set of its windows of consecutive words, and a document contains a
window only if it has all of the window's words in order. Full containment needs a
prefix of one word when a window's words are ordered by rarity, so the join runs on
each window's rarest word. The position of that word fixes where the window would
begin; occurrences that would cross an end of the document are discarded, and the rest
are compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard.llm.texts import documents, map_texts, unused_name

WINDOW_WORDS = 13
#: Benchmark text sent to the executors at once; a larger benchmark goes in more blocks.
BLOCK_BYTES = 16_000_000
#: Lower-cases A-Z and blanks every byte that is not a digit, a letter or part of a non-ASCII character.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

FOUND = "struct<n_words:long,hits:array<struct<start:int,stop:int>>,items:array<string>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def item_windows(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(words[i : i + WINDOW_WORDS]) for i in range(max(1, len(words) - WINDOW_WORDS + 1))} if words else set()


def word_rarity(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each word of ``vocabulary`` occurs; the vocabulary bounds the result."""

    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in batch.column(0).cast("binary").to_pylist():
                seen.update(vocabulary.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def window_index(items: list[tuple[str | None, list[bytes]]], rarity: dict[bytes, int]) -> dict:
    """Rarest word -> {(offset of that word, window length): {window: item ids}}."""
    index: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item_id, words in items:
        for window in item_windows(words):
            at = min(range(len(window)), key=lambda i: (rarity.get(window[i], 0), window[i], i))
            index[window[at]][at, len(window)][window].add(item_id)
    return {w: {k: dict(v) for k, v in places.items()} for w, places in index.items()}


def occurrences(words: list[bytes], index: dict) -> tuple[list[tuple[int, int]], set]:
    """Merged ranges of words inside occurring windows, and the items with such windows."""
    starts, items = [], set()
    if not index.keys() & set(words):
        return [], items
    for at, word in enumerate(words):
        for (offset, length), windows in index.get(word, {}).items():
            start = at - offset
            if start >= 0 and start + length <= len(words) and (ids := windows.get(tuple(words[start : start + length]))):
                starts.append((start, start + length))
                items |= ids
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(starts):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged, items


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The benchmark's items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary"))
    for item_id, text in rows.toLocalIterator():
        if words := words_of(text and bytes(text)):
            block.append((item_id, words))
            size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def find_benchmark(docs: DataFrame, benchmark: DataFrame, keep: list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Search whole documents for the windows of every benchmark item, without shuffling them.

    Returns the columns ``keep`` of ``docs`` and a last column, named ``found`` or longer
    if ``docs`` has that name: a struct of ``n_words``, ``n_hit`` (words inside occurring
    windows), ``items`` (sorted ids of items with such windows) and ``contaminated`` (hits
    make up at least a twentieth of the words). Null texts have no words; items without an
    id mark words but are not listed; an item repeated in the benchmark counts once.
    """
    name = unused_name(docs, "found")
    rows, blocks = docs, []
    for block in benchmark_blocks(benchmark, block_bytes):
        index = window_index(block, word_rarity(docs, frozenset(w for _, words in block for w in words)))

        def prepare(index=index):
            def search(texts):
                found = []
                for words in map(words_of, texts):
                    hits, items = occurrences(words, index)
                    found.append({"n_words": len(words), "hits": [{"start": a, "stop": b} for a, b in hits], "items": list(items - {None})})
                return [found]

            return search

        blocks.append(f"{name}_block_{len(blocks)}")
        rows = map_texts(rows, [*dict.fromkeys([*keep, "text"]), *blocks[:-1]], "text", prepare, f"{blocks[-1]} {FOUND}", binary=True)
    hits = F.concat(*(F.col(b)["hits"] for b in blocks))
    n_hit = F.size(F.array_distinct(F.flatten(F.transform(hits, lambda h: F.sequence(h["start"], h["stop"] - 1))))).cast("long")
    n_words = F.col(blocks[0])["n_words"]
    items = F.array_sort(F.array_distinct(F.concat(*(F.col(b)["items"] for b in blocks))))
    found = F.struct(n_words.alias("n_words"), n_hit.alias("n_hit"), items.alias("items"), ((n_hit > 0) & (20 * n_hit >= n_words)).alias("contaminated"))
    return rows.select(*keep, found.alias(name))


def contaminated_documents(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document is covered by benchmark windows, and of which items."""
    found = find_benchmark(documents(spark, path), spark.read.parquet(f"{path}/benchmark.parquet"), ["doc_id"])
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), "found.contaminated",
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    found = find_benchmark(docs, benchmark, docs.columns)
    return found.where(~F.col(found.columns[-1])["contaminated"]).select(*docs.columns)
