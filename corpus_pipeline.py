"""Preparation of a training corpus in stages.

Each stage takes the documents that the stage before it kept. The stages write
their result to the shared folder in ``spark.checkpoint.dir``, so that a run
survives lost executors and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.llm import decontamination, jobs, line_dedup, simhash, toxicity
from railspark.llm.text import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Documents that the classifier chain doesn't take for toxic."""
    labels = spark.read.parquet(f"{store}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.fit_chain(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """All documents, without the lines that an earlier document or line has."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, jobs.SIMHASH_WORDS, jobs.SIMHASH_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{store}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Token counts and digests of the documents that are left."""
    return jobs.token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, store: str) -> DataFrame:
    """Apply all stages to the store's documents and return the last one's result."""
    docs = spark.read.parquet(f"{store}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, store), name.lower().replace(" ", "-"))
    return docs
