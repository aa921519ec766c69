"""Runnable jobs over the text tables of a store: functions of (spark, store)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.llm import alignment, byte_pairs, decontamination, language_model, licenses, line_dedup
from railspark.llm import repeats, secrets, shards, simhash, sketches, toxicity
from railspark.llm.text import let, small_batches

VOCABULARY = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
SIMHASH_WORDS = 4
SIMHASH_BITS = 4


def _table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{store}/{name}.parquet")


def _tokenizer_bytes(name: str, folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _tokenizer_file(name: str, folder: str | None) -> str:
    return _tokenizer_bytes(name, folder).decode()


def toxicity_scores(spark: SparkSession, store: str) -> DataFrame:
    """Each document's probabilities of good quality and toxicity, and the verdict."""
    docs = _table(spark, store, "documents").select("doc_id", "text")
    chain = toxicity.fit_chain(docs, _table(spark, store, "labels"))
    scored = chain.transform(docs).drop("text")
    return scored.withColumn("toxic", chain.is_toxic())


def deduplicated_lines(spark: SparkSession, store: str) -> DataFrame:
    """The documents without lines that repeat, or nearly repeat, an earlier line."""
    return line_dedup.without_repeated_lines(_table(spark, store, "documents"))


def near_duplicate_groups(spark: SparkSession, store: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id of its group."""
    docs = _table(spark, store, "documents")
    groups = simhash.near_duplicates(docs, SIMHASH_WORDS, SIMHASH_BITS)
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", digits, "component_id")


def benchmark_leaks(spark: SparkSession, store: str) -> DataFrame:
    """Benchmark items found inside documents, with the share of the item that is there."""
    return decontamination.contained_items(
        _table(spark, store, "documents"), _table(spark, store, "benchmark")
    )


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each text, and digests of its token ids and of the text decoded from them."""
    vocabulary = _tokenizer_file(VOCABULARY, tokenizer_dir)
    encoded = small_batches(docs).select("doc_id", byte_pairs.encoder(vocabulary)("text").alias("ids"))
    decoded = encoded.withColumn("decoded", byte_pairs.decoder(vocabulary)("ids"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, store: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return token_digests(_table(spark, store, "documents"))


def document_sketches(spark: SparkSession, store: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are.

    The edited copy has its second half replaced by the start of the next
    document. The likeness to that next document is given for comparison.
    """
    docs = _table(spark, store, "documents")
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = F.length("text")
    kept = n - F.floor(n / 2)
    edited = F.concat(F.substring("text", F.lit(1), kept), F.substring("next_text", F.lit(1), n - kept))
    rows = sketches.with_next_text(docs, groups).select(
        "doc_id", n.cast("bigint").alias("n_chars"), "text", "next_text", edited.alias("edited")
    )

    def measures(s: Column) -> Column:
        own, new, following = s[0], s[1], s[2]
        return F.struct(
            sketches.encoded(own).alias("fingerprint"),
            sketches.encoded(new).alias("edited_fingerprint"),
            sketches.resemblance(own, new).alias("near_edited"),
            sketches.resemblance(own, following).alias("near_next"),
            sketches.distinct_shingles(own).alias("n_shingles"),
            sketches.containment(new, own).alias("edited_in_own"),
        )

    three = F.array(*[sketches.sketch(F.col(c)) for c in ("text", "edited", "next_text")])
    digest = F.sha2("edited", 256).alias("edited_sha256")
    return rows.select("doc_id", "n_chars", digest, let(three, measures).alias("m")).select(
        "doc_id", "n_chars", "edited_sha256", "m.*"
    )


def credential_spans(spark: SparkSession, store: str) -> DataFrame:
    """Where each document holds credentials: counts, a digest and the list of spans."""
    found = secrets.credentials(_table(spark, store, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: ~s["weak"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in secrets.STRONG]
    return found.select(
        "doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def language_model_scores(spark: SparkSession, store: str) -> DataFrame:
    """Log-probabilities of all documents under a model that never saw a seventh of them."""
    docs = _table(spark, store, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = language_model.scored(docs, ~held_out)
    return scores.withColumn("held_out", held_out)


def training_sequences(spark: SparkSession, store: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token sequences in training order, with shard and byte offset."""
    return shards.training_shards(_table(spark, store, "documents"), _tokenizer_file(RANKS, tokenizer_dir))


def license_notices(spark: SparkSession, store: str) -> DataFrame:
    """The licence notices in each document."""
    return licenses.licenses(_table(spark, store, "documents"), licenses.notices(spark))


def aligned_tokens(spark: SparkSession, store: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer fall on each other in every document."""
    ranks, pieces = _tokenizer_file(RANKS, tokenizer_dir), _tokenizer_bytes(PIECES, tokenizer_dir)
    return alignment.aligned(_table(spark, store, "documents"), ranks, pieces)


def without_repeated_passages(spark: SparkSession, store: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that occur elsewhere too."""
    spans = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return repeats.without_repeats(_table(spark, store, "documents")).select(
        "doc_id",
        "n_bytes",
        spans.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
