"""Benchmark items inside training documents, found by containment.

An item counts as found when at least ``containment`` of its distinct word
shingles occur in the document, however long the document is. The search is a
MinHash search in partitions of item size. Each item is known by its smallest
shingle hashes, one more than an item of its partition may miss, so that a
document holding the item shares at least one of them. Documents that do are
then checked against all shingles of the items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.llm.text import let, shingle_hashes, stored, words
from railspark.operators.joins import bounded_broadcast

SHINGLE_WORDS = 5


def _shingles(rows: DataFrame, key: str, sizes: list[int]) -> DataFrame:
    hashes = let(words(F.col("text")), lambda w: F.concat(*[shingle_hashes(w, size) for size in sizes]))
    return rows.select(key, F.explode(F.array_distinct(hashes)).alias("shingle"))


def short_sizes(benchmark: DataFrame, size: int) -> list[int]:
    """The different numbers of words below ``size`` that items have."""
    counted = benchmark.select(F.size(words(F.col("text"))).alias("n")).filter(F.col("n").between(1, size - 1))
    return sorted(r["n"] for r in counted.distinct().collect())


def item_shingles(benchmark: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``item_id, shingle, n_shingles``; an item of fewer than ``size`` words is one shingle."""
    shingles = _shingles(benchmark.filter("item_id is not null"), "item_id", [size]).distinct()
    counts = shingles.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_shingles"))
    return shingles.join(counts, "item_id")


def search_keys(shingles: DataFrame, containment: float) -> DataFrame:
    """The smallest shingle hashes of each item, as many as its size partition needs.

    Partition p holds items of 2^p to 2^(p+1)-1 shingles. Of the largest of
    them, a match may miss the share 1 - ``containment``; one hash more than
    that is sure to meet.
    """
    largest = F.pow(2.0, F.floor(F.log2("n_shingles")) + 1) - 1
    needed = F.floor(largest * (1 - containment) + 1e-9) + 1
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("shingle"))
    return shingles.withColumn("rank", rank).filter(F.col("rank") <= needed).select("item_id", "shingle")


def contained_items(
    docs: DataFrame, benchmark: DataFrame, size: int = SHINGLE_WORDS, containment: float = 0.8
) -> DataFrame:
    """``doc_id, item_id, containment`` for every item found in a document.

    Case and white space are ignored. Items of fewer than ``size`` words are found
    where all their words follow each other. NULL and blank texts match nothing;
    rows without a key are left out, and rows that share one count as one text.
    """
    sizes = [size, *short_sizes(benchmark, size)]
    shingles = stored(item_shingles(benchmark, size), "benchmark-shingles")
    keys = bounded_broadcast(search_keys(shingles, containment))
    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    met = _shingles(texts, "doc_id", sizes).join(keys, "shingle").select("doc_id", "item_id").distinct()
    met = stored(met, "benchmark-candidates")

    near = texts.join(met.select("doc_id").distinct(), "doc_id", "left_semi")
    shared = (
        _shingles(near, "doc_id", sizes)
        .distinct()
        .join(bounded_broadcast(shingles), "shingle")
        .groupBy("doc_id", "item_id")
        .agg((F.count(F.lit(1)) / F.first("n_shingles")).alias("containment"))
    )
    found = shared.filter(F.col("containment") >= containment)
    return found.join(met, ["doc_id", "item_id"], "left_semi")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without a ``doc_id`` stay."""
    found = contained_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
