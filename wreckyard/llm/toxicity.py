"""Toxicity of documents by a weighted grammar over their clauses.

A lexicon transducer turns the words of a clause into insults, threats, targets,
negations and reporting verbs; a grammar transducer reads those in order and emits the
pattern that each insult or threat takes part in, such as a negated or a targeted
insult. Insulting word stems and the weights of the patterns are learned from labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckyard.llm.near import shingles
from wreckyard.llm.texts import bounded_sample, documents, map_texts, remainder

#: Labelled documents of each label that the stems and weights are learned from.
SAMPLE_PER_LABEL = 8000
#: Lengths of word stems.
STEM_LETTERS = range(3, 9)
#: Stems expected to be learned by mere chance.
CHANCE_STEMS = 0.1
#: Least share of toxic documents among those with the stem, for insults and for slights.
STEM_PRECISION = {"insult": 0.95, "slight": 0.3}
TOXIC = 0.7

#: Words of the grammar in English, German, French and Spanish.
WORDS = {
    "threat": "kill hurt destroy beat burn shoot stab töten verprügeln vernichten tuer frapper brûler matar golpear quemar",
    "target": "you your yourself he she him her they them these those du dich ihr sie er tu toi vous il elle ils elles usted ustedes ellos ellas",
    "negation": "not no never none nobody isn't aren't don't nicht kein keine nie ne pas jamais aucun nunca nadie ningún",
    "report": "said says called calls wrote writes quoted reported alleged claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
#: Patterns and the weights they have before labels speak.
PATTERNS = {"insult": 2.0, "targeted insult": 3.0, "negated insult": 0.5, "reported insult": 0.5, "threat": 1.0, "negated threat": 0.0, "reported threat": 0.0, "slight": 0.5}
TOKENS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:,\n]")
CLAUSE_ENDS = frozenset(".!?;:,\n")


def grammar() -> dict[tuple[str, str], tuple[str, str | None]]:
    """(state, word class) -> (next state, emitted pattern).

    A negation or a report colours the rest of its clause. A target before or a threat
    before its target is remembered until the clause ends. Slights, words that clean texts
    use too, count alike in every state.
    """
    rules: dict[tuple[str, str], tuple[str, str | None]] = {}
    for state in ("plain", "targeted", "negated", "reported"):
        coloured = state in ("negated", "reported")
        rules[state, "negation"] = ("negated", None)
        rules[state, "report"] = ("reported", None)
        rules[state, "target"] = (state if coloured else "targeted", None)
        rules[state, "insult"] = (state, "insult" if state == "plain" else f"{state} insult")
        rules[state, "threat"] = (f"{state} threat" if coloured else "threat", None)
    for state in ("threat", "negated threat", "reported threat"):
        back = "targeted" if state == "threat" else state.split()[0]
        rules[state, "target"] = (back, state)
        rules[state, "insult"] = (back, "insult" if state == "threat" else f"{back} insult")
        rules |= {(state, k): (state, None) for k in ("negation", "report", "threat")}
    return rules | {(state, "slight"): (state, "slight") for state, _ in list(rules)}


class ClauseGrammar:
    """The lexicon composed with the grammar: counts of each pattern in a text."""

    def __init__(self, stems: dict[str, str]):
        self.stems = stems
        self.rules = grammar()
        self.classes = {w: kind for kind, words in WORDS.items() for w in words.split()}

    def word_class(self, word: str) -> str | None:
        found = {self.stems.get(word[:n]) for n in STEM_LETTERS if n <= len(word)}
        return next((kind for kind in STEM_PRECISION if kind in found), self.classes.get(word))

    def patterns(self, text: str | None, known: dict[str, str | None]) -> list[int]:
        """How often each of ``PATTERNS`` occurs; ``known`` remembers classes of words."""
        state, found = "plain", Counter()
        words = TOKENS.findall((text or "").lower())
        for word in set(words).difference(known):
            known[word] = "end" if word in CLAUSE_ENDS else self.word_class(word)
        for kind in filter(None, map(known.__getitem__, words)):
            if kind == "end":
                state = "plain"
            else:
                state, pattern = self.rules[state, kind]
                found[pattern] += 1
        return [found[p] for p in PATTERNS]


def learn_stems(labelled: DataFrame) -> dict[str, str]:
    """Word stems of insults, which toxic documents use almost alone, and of slights, which they use more.

    Documents with the same least shingle count once, so that a group of near copies does
    not pass its rare words off as insults.
    """
    least = lambda: lambda texts: [[int(min(shingles(t), default=0) >> 1) for t in texts]]
    labelled = map_texts(labelled, ["toxic", "text"], "text", least, "least long", binary=True)
    unlike = labelled.dropDuplicates(["toxic", "least"]).select("toxic", "text")

    def count(batches):
        for batch in batches:
            seen, toxic = Counter(), Counter()
            for label, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                stems = {w[:n] for w in set(TOKENS.findall(text.lower())) for n in STEM_LETTERS if n <= len(w)}
                seen.update(stems)
                if label:
                    toxic.update(stems)
            columns = [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64()), pa.array([toxic[s] for s in seen], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["stem", "n", "toxic"])

    counts = unlike.mapInArrow(count, "stem string, n long, toxic long").groupBy("stem").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).checkpoint()
    share = min(0.5, max(0.001, unlike.agg(F.avg((F.col("toxic") > 0).cast("double"))).first()[0] or 0.0))
    # So many toxic documents and no other hold a stem by chance less than once in all stems.
    support = max(3, math.ceil(math.log(max(2, counts.count()) / CHANCE_STEMS) / -math.log(share)))
    # A slight must also be several times as frequent in toxic documents as among all.
    least = {"insult": STEM_PRECISION["insult"], "slight": max(STEM_PRECISION["slight"], min(0.9, 2.5 * share))}
    precise = lambda kind: F.col("toxic") >= least[kind] * F.col("n")
    kinds = F.when(precise("insult"), "insult").when(precise("slight"), "slight")
    found = counts.where(F.col("toxic") >= support).select("stem", kinds.alias("kind")).where("kind IS NOT NULL")
    # A stem adds nothing to a shorter one of its kind, nor a slight to an insult.
    longer = found.where(F.length("stem") > STEM_LETTERS[0]).select("stem", "kind", F.explode(F.sequence(F.lit(STEM_LETTERS[0]), F.length("stem") - 1)).alias("letters"))
    longer = longer.select("stem", "kind", F.expr("left(stem, letters)").alias("shorter"))
    shorter = found.select(F.col("stem").alias("shorter"), F.col("kind").alias("shorter_kind"))
    needless = longer.join(shorter, "shorter").where("shorter_kind = 'insult' OR kind = 'slight'").select("stem")
    # The labelled sample bounds how many are left.
    return {r["stem"]: r["kind"] for r in found.join(needless, "stem", "left_anti").collect()}


class ToxicityModel:
    def __init__(self, stems: dict[str, str], bias: float, weights: np.ndarray):
        self.grammar, self.bias, self.weights = ClauseGrammar(stems), bias, weights

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + np.log1p(counts) @ self.weights, -30, 30)))

    @classmethod
    def fit(cls, labelled: DataFrame, stems: dict[str, str]) -> ToxicityModel:
        """Logistic weights of the patterns, held near their prior values where labels are few."""
        found = find_patterns(labelled, ["toxic"], ClauseGrammar(stems)).select("toxic", "patterns").collect()
        prior = np.array([-2.0, *PATTERNS.values()])
        w = prior.copy()
        if found:
            x = np.column_stack([np.ones(len(found)), np.log1p(np.array([r["patterns"] for r in found], float))])
            y = np.array([float(r["toxic"] > 0) for r in found])
            for _ in range(50):
                p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
                step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), x.T @ (y - p) - 0.05 * (w - prior))
                w = w + np.clip(step, -2, 2)
        return cls(stems, float(w[0]), w[1:])


def find_patterns(docs: DataFrame, keep: list[str], clauses: ClauseGrammar) -> DataFrame:
    """Add ``patterns``, the count of each pattern in the whole text, to the columns ``keep``."""

    def prepare():
        known: dict[str, str | None] = {}

        def read(texts):
            if len(known) > 1_000_000:
                known.clear()
            return [[clauses.patterns(t, known) for t in texts]]

        return read

    return map_texts(docs, keep, "text", prepare, "patterns array<int>")


def score_toxicity(docs: DataFrame, keep: list[str], model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``patterns`` to the columns ``keep``.

    A null or empty text gets the score of a text without any pattern.
    """
    found = find_patterns(docs, keep, model.grammar)
    total = sum((F.log1p(F.col("patterns")[i]) * float(w) for i, w in enumerate(model.weights)), F.lit(model.bias))
    return found.withColumn("score", 1 / (1 + F.exp(-total)))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of the labels outside the held-out third."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(remainder("doc_id", 3) != 1).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    sample = bounded_sample(known, "toxic", "doc_id", SAMPLE_PER_LABEL)
    # The sample's bound is also the bound of what is broadcast.
    labelled = docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id").select("toxic", "text").checkpoint()
    return ToxicityModel.fit(labelled, learn_stems(labelled))


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """The toxicity of every document, scored from its text alone."""
    docs = documents(spark, path)
    model = learn_toxicity(docs, spark.read.parquet(f"{path}/labels.parquet"))
    rows = docs.withColumn("held_out", F.coalesce(remainder("doc_id", 3) == 1, F.lit(False)))
    scored = score_toxicity(rows, ["doc_id", "held_out"], model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "patterns")
