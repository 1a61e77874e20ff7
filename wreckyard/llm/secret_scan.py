"""Secrets in documents: fixed patterns, and random-looking strings by Markov models.

Two character models, one of random strings and one of ordinary identifiers, are
trained on labelled samples. A token is reported when the models' log-likelihood
ratio for each of its characters speaks for a random string.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard.llm.texts import documents, map_texts

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
#: One of these is in every text that the pattern matches.
ASSIGNED_HINTS = "passw", "secret", "token", "api"
#: An access key and a hexadecimal string, with their least lengths of 18 and 16.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
ASSIGNED_LENGTH = 12
KINDS = "assign", "access", "hex", "random"

#: Strings that the models judge.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
#: The place of each byte in the alphabet, or its length for all others.
CODES = bytes(ALPHABET.find(chr(b)) % (len(ALPHABET) + 1) for b in range(256))
#: Documents that labelled strings are taken from.
SAMPLE_DOCUMENTS = 5_000
#: Log-likelihood ratio for each character above which a token counts as random.
RATIO = 0.5


def fixed_spans(text: str, tokens: list[re.Match]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns' matches, in order; ``tokens`` are the text's ``TOKEN`` matches."""
    found = []
    if (":" in text or "=" in text) and (low := text.lower()) and any(hint in low for hint in ASSIGNED_HINTS):
        found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    # Keys and hexadecimal strings have token characters only, and no fewer than a token.
    for token in tokens:
        found += [(m.start(), kind, m.end()) for kind, p in ((1, ACCESS), (2, HEXADECIMAL)) for m in p.finditer(text, token.start(), token.end())]
    return sorted(found)


def labelled_strings(text: str) -> tuple[list[str], list[str]]:
    """Strings known as secrets by the fixed patterns, and the other long words of a text."""
    spans = fixed_spans(text, list(TOKEN.finditer(text)))
    random, at, rest = [], 0, []
    for start, kind, end in spans:
        random.append(ASSIGNED.match(text, start)[2] if kind == 0 else text[start:end])
        rest.append(text[at:start])
        at = max(at, end)
    return random, re.findall(r"[A-Za-z0-9_-]{8,}", " ".join([*rest, text[at:]]))


class CharacterModels:
    """Transition log-probabilities of random strings minus those of ordinary identifiers."""

    def __init__(self, random: np.ndarray, ordinary: np.ndarray):
        logs = []
        for counts in (random, ordinary):
            smooth = counts + 0.5
            logs.append(np.log(smooth / smooth.sum(axis=1, keepdims=True)))
        self.ratio = logs[0] - logs[1]

    @classmethod
    def fit(cls, samples: DataFrame) -> CharacterModels:
        """Train on the strings of ``text`` labelled by ``is_random``."""

        size = len(ALPHABET) + 1

        def count(batches):
            for batch in batches:
                labels, texts = (c.to_pylist() for c in batch.columns)
                for label in (False, True):
                    # Strings are parted by a character outside the alphabet, whose transitions are left out.
                    joined = "\n".join(t for t, own in zip(texts, labels, strict=True) if own == label).encode("ascii", "replace").translate(CODES)
                    codes = np.frombuffer(joined, np.uint8).astype(np.int64)
                    n = np.bincount(codes[:-1] * size + codes[1:], minlength=size * size)
                    used = np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays([pa.array([label] * len(used), pa.bool_()), pa.array(used), pa.array(n[used])], names=["label", "pair", "n"])

        pairs = samples.where("text IS NOT NULL AND is_random IS NOT NULL").select("is_random", "text")
        counts = np.zeros((2, size * size))
        for r in pairs.mapInArrow(count, "label boolean, pair long, n long").groupBy("label", "pair").agg(F.sum("n").alias("n")).collect():
            counts[int(r["label"]), r["pair"]] = r["n"]
        counts = counts.reshape(2, size, size)
        counts[:, -1, :] = counts[:, :, -1] = 0
        return cls(counts[1], counts[0])

    def score(self, token: str) -> float:
        """Mean log-likelihood ratio of the token's transitions; above 0 speaks for random."""
        codes = np.frombuffer(token.encode("ascii", "replace").translate(CODES), np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def string_samples(docs: DataFrame) -> DataFrame:
    """Labelled strings of a bounded number of documents, chosen by a hash of their text."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))).select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def split(texts):
        return [[[{"text": s, "is_random": r} for r, strings in zip((True, False), labelled_strings(t), strict=True) for s in strings] for t in texts]]

    strings = map_texts(chosen, ["text"], "text", lambda: split, "strings array<struct<text:string,is_random:boolean>>")
    return strings.select(F.inline("strings"))


def find_secrets(docs: DataFrame, keep: list[str], models: CharacterModels, ratio: float = RATIO) -> DataFrame:
    """Add ``found``, the spans of secrets in each whole text, to the columns ``keep``.

    Each span has a ``kind`` (assign, access, hex, random), ``start`` and ``stop`` in code
    points; spans are in order of start, then kind. A random string that overlaps a fixed
    pattern is not reported again. A null or empty text has none.
    """

    def scan(texts):
        found = []
        for text in texts:
            tokens = list(TOKEN.finditer(text or ""))
            spans = fixed_spans(text or "", tokens)
            taken = [(start, stop) for start, _, stop in spans]
            for m in tokens:
                if models.score(m[0]) > ratio and not any(a < m.end() and m.start() < b for a, b in taken):
                    spans.append((m.start(), 3, m.end()))
            found.append([{"kind": KINDS[kind], "start": start, "stop": stop} for start, kind, stop in sorted(spans)])
        return [found]

    return map_texts(docs, keep, "text", lambda: scan, "found array<struct<kind:string,start:int,stop:int>>")


def span_list(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """The secrets of every document, as counts of each kind and as positions."""
    docs = documents(spark, path)
    found = find_secrets(docs, ["doc_id"], CharacterModels.fit(string_samples(docs)))
    number = [F.size(F.filter("found.kind", F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in KINDS]
    base = span_list(F.filter("found", lambda s: s["kind"] != "random"))
    return found.select("doc_id", *number[:3], F.sha2(base, 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"), number[3])
