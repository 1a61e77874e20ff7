"""From raw documents to a training mixture, in stages that each read what the last one kept.

Documents without a language go first, then equal texts, near copies and texts that hold
benchmark passages; the last stage gives every remaining document its place in a mixture
of the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckyard.llm.contamination import without_benchmark
from wreckyard.llm.exact import without_copies
from wreckyard.llm.language import with_known_language
from wreckyard.llm.mixing import interleave
from wreckyard.llm.near import without_near_copies
from wreckyard.llm.texts import documents
from wreckyard.session import new_run_folder


def identify_languages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    return with_known_language(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    return without_near_copies(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    return without_benchmark(docs, spark.read.parquet(f"{path}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    return interleave(docs)


STAGES = [
    ("language", identify_languages),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark texts", drop_benchmark_texts),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents in ``path``; each result is written and read again."""
    folder = new_run_folder(spark, "corpus")
    docs = documents(spark, path)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, path).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
