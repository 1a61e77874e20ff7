"""Languages of a document as a mixture, from character n-gram likelihoods.

A text is cut into short segments, and each segment has a likelihood under every
language's trigram model. Expectation-maximisation finds the proportions of languages
that explain the segments best. The number of languages is the one with the best
likelihood after a penalty for each language beyond the first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard.llm.texts import bounded_sample, documents, map_texts, remainder

#: Cells that trigrams are hashed into.
CELLS = 1 << 15
#: Trigrams in one segment.
SEGMENT = 24
#: Labelled documents of each language that the trigram models are fitted on.
SAMPLE_PER_LANGUAGE = 4000
ROUNDS = 8
UNDETERMINED = "und"


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def trigram_cells(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all trigrams of the texts in order, and how many each text has (one at least)."""
    padded = [f" {(t or '').lower()}  " for t in texts]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = points[:-2] * np.uint32(0x9E3779B1) ^ points[1:-1] * np.uint32(0x85EBCA77) ^ points[2:] * np.uint32(0xC2B2AE3D)
    mixed = mixed * np.uint32(0x27D4EB2F) >> np.uint32(17)
    lengths = np.array([len(p) for p in padded])
    inside = np.ones(len(points), bool)
    ends = np.cumsum(lengths)
    inside[ends - 1] = inside[ends - 2] = False
    return mixed[inside[:-2]].astype(np.int64) % CELLS, lengths - 2


class LanguageMixture:
    """Trigram log-likelihoods of each language, and the mixtures they imply for texts."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.1
        self.logs = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32) if languages else counts

    @classmethod
    def fit(cls, labelled: DataFrame) -> LanguageMixture:
        """Count the trigrams of each value of ``lang`` over the rows given."""

        def count(batches):
            for batch in batches:
                langs, texts = (c.to_pylist() for c in batch.columns)
                for lang in set(langs):
                    cells, _ = trigram_cells([t for t, own in zip(texts, langs, strict=True) if own == lang])
                    n = np.bincount(cells, minlength=CELLS)
                    used = np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(n[used])], names=["lang", "cell", "n"])

        parts = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(count, "lang string, cell long, n long")
        rows = parts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
        languages = sorted(rows["lang"].unique())
        counts = np.zeros((len(languages), CELLS))
        counts[np.searchsorted(languages, rows["lang"].to_numpy(str)) if languages else [], rows["cell"].to_numpy(int)] = rows["n"]
        return cls(languages, counts)

    def _maximise(self, likelihood: np.ndarray, doc: np.ndarray, starts: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        """Language shares of each document within ``allowed``, and the log-likelihood they give."""
        shares = allowed / allowed.sum(axis=0)
        sizes = np.diff(starts, append=len(doc))
        for _ in range(rounds):
            weighted = shares[:, doc] * likelihood
            total = weighted.sum(axis=0) + 1e-30
            shares = np.add.reduceat(weighted / total, starts, axis=1) / sizes
        total = (shares[:, doc] * likelihood).sum(axis=0) + 1e-30
        return shares, np.add.reduceat(np.log(total), starts)

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """The proportion of each language in each text: one row a language, one column a text."""
        cells, lengths = trigram_cells(texts)
        first = np.cumsum(lengths) - lengths
        segments = -(-lengths // SEGMENT)
        starts = np.cumsum(segments) - segments
        doc = np.repeat(np.arange(len(texts)), segments)
        cuts = first[doc] + (np.arange(len(doc)) - starts[doc]) * SEGMENT
        logs = np.add.reduceat(self.logs[:, cells], cuts, axis=1)
        likelihood = np.exp(logs - logs.max(axis=0))
        shares, _ = self._maximise(likelihood, doc, starts, np.ones((len(self.languages), len(texts))), ROUNDS)
        rank = np.argsort(np.argsort(-shares, axis=0, kind="stable"), axis=0, kind="stable")
        penalty = 2 + np.log(segments + 1)
        best, best_score = shares, np.full(len(texts), -np.inf)
        for k in range(1, len(self.languages) + 1):
            # No likelihood is above 1, so a text whose score beats the penalty alone needs no more languages.
            left = -(k - 1) * penalty > best_score
            if not left.any():
                break
            at, sizes = np.flatnonzero(left), segments[left]
            own = np.repeat(np.arange(len(at)), sizes)
            fitted, fit = self._maximise(likelihood[:, left[doc]], own, np.cumsum(sizes) - sizes, (rank[:, at] < k) * 1.0, ROUNDS if k > 1 else 1)
            score = fit - (k - 1) * penalty[at]
            better = score > best_score[at]
            best[:, at[better]], best_score[at[better]] = fitted[:, better], score[better]
        return best


def infer_languages(docs: DataFrame, keep: list[str], model: LanguageMixture) -> DataFrame:
    """Add ``lang_pred``, its share ``score`` and the whole ``mixture`` to the columns ``keep``.

    A text that is null or has no letter is ``und`` with score 0 and an empty mixture,
    as is every text when the model was fitted on no rows.
    """

    def infer(texts):
        out: tuple[list, list, list] = [], [], []
        shares = model.shares(texts) if model.languages else None
        for i, text in enumerate(texts):
            if shares is None or not has_letter(text):
                values = UNDETERMINED, 0.0, []
            else:
                order = np.argsort(-shares[:, i], kind="stable")
                top = [(model.languages[j], float(min(1.0, shares[j, i]))) for j in order if shares[j, i] > 0.005]
                values = *top[0], top
            for column, value in zip(out, values, strict=True):
                column.append(value)
        return out

    return map_texts(docs, keep, "text", lambda: infer, "lang_pred string, score double, mixture map<string,double>")


def fit_languages(docs: DataFrame) -> LanguageMixture:
    """Fit on a bounded sample of the labelled documents outside the held-out quarter."""
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").where(remainder("doc_id", 4) != 2)
    return LanguageMixture.fit(bounded_sample(known.select("doc_id", "lang", "text"), "lang", "doc_id", SAMPLE_PER_LANGUAGE))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, inferred from its text alone."""
    docs = documents(spark, path)
    rows = docs.withColumn("held_out", F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)))
    return infer_languages(rows, ["doc_id", "held_out"], fit_languages(docs))


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose text has a language, with all their columns.

    If no document says its language, every text with a letter may have one.
    """
    rows = docs.select("text", F.struct("*").alias("document"))
    model = fit_languages(docs)
    if not model.languages:
        legible = lambda: lambda texts: [list(map(has_letter, texts))]
        return map_texts(rows, ["document"], "text", legible, "legible boolean").where("legible").select("document.*")
    found = infer_languages(rows, ["document"], model)
    return found.where(F.col("lang_pred") != UNDETERMINED).select("document.*")
