"""Token counts under a byte-level BPE vocabulary, merged in numpy.

The distinct pre-tokens of a slice of texts are held as one ragged array. In each
round every sequence merges all occurrences of its own lowest-ranked pair at once;
sequences without a mergeable pair leave the array with their count.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard.llm.texts import documents, map_texts

VOCABULARY = "byte_bpe_50k.json"
#: The vocabulary's split of text into pre-tokens.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Tokens above which a document does not fit one training sequence.
SEQUENCE_TOKENS = 1024
#: Pre-tokens whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000
NO_MERGE = np.iinfo(np.int32).max


def byte_letters() -> dict[str, int]:
    """The printable letter by which the vocabulary file writes each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeTable:
    """The ranks of mergeable symbol pairs as sorted arrays, small enough to send to every task."""

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        ids = model["vocab"]
        self.byte_ids = np.zeros(256, np.int32)
        for letter, byte in byte_letters().items():
            self.byte_ids[byte] = ids[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        self.special = [t["content"] for t in vocabulary["added_tokens"]]

    @classmethod
    def read(cls, path: str) -> MergeTable:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_MERGE)

    def count(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty pre-token after all merges."""
        lengths = np.array([len(p) for p in pre_tokens], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        counts, alive = lengths.copy(), np.arange(len(lengths))
        while len(alive):
            starts = np.cumsum(lengths) - lengths
            ranks = np.full(len(symbols), NO_MERGE, np.int32)
            ranks[:-1] = self.pair_ranks(symbols[:-1], symbols[1:])
            ranks[starts + lengths - 1] = NO_MERGE
            lowest = np.minimum.reduceat(ranks, starts)
            going = lowest != NO_MERGE
            counts[alive] = lengths
            inside = np.repeat(going, lengths)
            symbols, ranks, lowest = symbols[inside], ranks[inside], lowest[going]
            alive, lengths = alive[going], lengths[going]
            if not len(alive):
                break
            chosen = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # In a run of overlapping pairs (a symbol repeated), every other pair merges, from the left.
            new_run = np.diff(chosen, prepend=-2) != 1
            run_start = chosen[np.flatnonzero(new_run)][np.cumsum(new_run) - 1]
            chosen = chosen[(chosen - run_start) % 2 == 0]
            symbols[chosen] = self.merged[ranks[chosen]]
            rest = np.ones(len(symbols), bool)
            rest[chosen + 1] = False
            lengths = np.add.reduceat(rest, np.cumsum(lengths) - lengths, dtype=np.int64)
            symbols = symbols[rest]
        return counts


def token_counter(table: MergeTable) -> Callable[[list[str | None]], list[int]]:
    """A function from texts to their token counts that remembers the pre-tokens it has met."""
    split = regex.compile(PRE_TOKENS).findall
    special = regex.compile("|".join(map(regex.escape, sorted(table.special, key=len, reverse=True)))) if table.special else None
    known: dict[str, int] = {}

    def count(texts: list[str | None]) -> list[int]:
        if len(known) > REMEMBERED:
            known.clear()
        parts, extra = [], []
        for text in texts:
            pieces = special.split(text or "") if special else [text or ""]
            extra.append(len(pieces) - 1)
            parts.append(split(pieces[0]) if len(pieces) == 1 else [p for piece in pieces for p in split(piece)])
        if new := list({p for tokens in parts for p in tokens if p not in known}):
            known.update(zip(new, table.count([p.encode() for p in new]).tolist(), strict=True))
        return [n + sum(map(known.__getitem__, tokens)) for n, tokens in zip(extra, parts, strict=True)]

    return count


def count_tokens(docs: DataFrame, keep: list[str], table: MergeTable) -> DataFrame:
    """Add ``n_tokens`` to the columns ``keep``: the tokens of the whole ``text``.

    Special tokens written out in a text count as one token each. A null or empty text
    has none.
    """
    return map_texts(docs, keep, "text", lambda: lambda texts, count=token_counter(table): [count(texts)], "n_tokens long")


def document_tokens(spark: SparkSession, path: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    table = MergeTable.read(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = documents(spark, path).withColumn("n_bytes", F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long"))
    return count_tokens(docs, ["doc_id", "n_bytes"], table).withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)
