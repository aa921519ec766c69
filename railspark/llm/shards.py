"""Token sequences in training order, in shards of fixed-size records.

Texts are encoded, each closed by an end token, and packed into sequences of
one length. A keyed Feistel permutation with cycle-walking gives every sequence
a slot of its own in the training order, so no list of all slots is shuffled.
Each shard is a file of sequences in slot order. Every sequence takes the same
number of bytes, so a reader can go on at any slot.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railspark.llm.text import let, shuffles_dropped, small_batches, stored_meanwhile
from railspark.operators.joins import bounded_broadcast
from railspark.session import scratch_dir

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 6
PART_TEXTS = 2000
CODEC = "zstd"
COMPRESSION_LEVEL = 9
#: Shards up to which their document ids are broadcast on reading; some 100 KB each.
BROADCAST_SHARDS = 400


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 .. ``size`` - 1 sends each index.

    The Feistel rounds permute the numbers of an even count of bits. An index
    that leaves the range is permuted again until it is back inside.
    """
    half = max(1, -(-max(size - 1, 1).bit_length() // 2))
    shift, mask = np.uint64(half), np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            left, right = right, left ^ (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)) & mask
        out[walking] = left << shift | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def encoded(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, tokens``: the texts as 16-bit numbers, lowest byte first, each closed by an end token."""
    lines = [line.split() for line in ranks.split("\n") if line]
    if len(lines) >= 1 << 16:
        raise ValueError("the vocabulary has more tokens than 16 bits can tell apart")
    end = len(lines)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=known, special_tokens={})
        for batch in batches:
            texts = batch.column(1).to_pylist()
            data = [np.array([*encoding.encode_ordinary(t or ""), end], "<u2").tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())], ["doc_id", "tokens"])

    rows = small_batches(docs.filter("doc_id is not null")).select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(encode, "doc_id bigint, tokens binary")


def packed(docs: DataFrame, ranks: str, length: int) -> DataFrame:
    """``part, number, doc_ids, tokens``: the texts as sequences of ``length`` tokens.

    Texts are dealt to parts by their hash and go on in the order of their ids,
    so the sequences are the same however the input is partitioned. Only the last
    sequence of a part is filled up with end tokens. ``tokens`` are compressed, as they
    are stored and moved once more before they reach their shard.
    """
    parts = docs.filter("doc_id is not null").count() // PART_TEXTS + 1

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("tokens", "ascending")])
        texts = [np.frombuffer(t, "<u2") for t in table["tokens"].to_pylist()]
        codec = pa.Codec(CODEC, COMPRESSION_LEVEL)
        owners = np.repeat(table["doc_id"].to_numpy(), [len(t) for t in texts])
        tokens, missing = np.concatenate(texts), -len(owners) % length
        # Each text ends with an end token, and so does the last one.
        tokens = np.pad(tokens, (0, missing), "edge").reshape(-1, length)
        ids = [pd.unique(o).tolist() for o in np.pad(owners, (0, missing), "edge").reshape(-1, length)]
        columns = {
            "part": pa.array(np.full(len(ids), table["part"][0].as_py())),
            "number": pa.array(np.arange(len(ids))),
            "doc_ids": pa.array(ids, pa.list_(pa.int64())),
            "tokens": pa.array([codec.compress(t.tobytes(), asbytes=True) for t in tokens], pa.binary()),
        }
        return pa.table(columns)

    part = F.pmod(F.xxhash64("doc_id", "tokens"), F.lit(parts)).alias("part")
    dealt = encoded(docs, ranks).select(part, "doc_id", "tokens")
    return dealt.groupBy("part").applyInArrow(
        pack, "part bigint, number bigint, doc_ids array<bigint>, tokens binary"
    )


def write_shards(
    docs: DataFrame, ranks: str, path: str, length: int = 1024, per_shard: int = 4096, key: int = 1
) -> None:
    """Write all sequences in training order to the new folder ``path``.

    ``tokens/shard=<number>`` has one file for each shard, in which every
    sequence takes ``2 * length`` bytes; a line end closes the file.
    ``documents`` is a table of the document ids of each shard's sequences.
    """
    with stored_meanwhile(packed(docs, ranks, length), "sequences") as sequences:
        write_sequences(sequences, path, length, per_shard, key)


def write_sequences(sequences: DataFrame, path: str, length: int, per_shard: int, key: int) -> None:
    """Give every packed sequence its slot and write the shards."""
    sizes = sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    total = sequences.count()

    @F.pandas_udf("bigint")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, key))

    def joined(table: pa.Table) -> pa.Table:
        records = table.sort_by("slot")["tokens"].to_pylist()
        content = b"".join(pa.decompress(t, 2 * length, CODEC, asbytes=True) for t in records)
        return pa.table({"shard": table["shard"][:1], "content": pa.array([content], pa.binary())})

    placed = sequences.join(F.broadcast(starts), "part").withColumn("slot", slot(F.col("start") + F.col("number")))
    shards = placed.withColumn("shard", F.floor(F.col("slot") / per_shard))
    whole = shards.select("shard", "slot", "tokens").groupBy("shard").applyInArrow(joined, "shard bigint, content binary")
    in_order = F.sort_array(F.collect_list(F.struct("slot", "doc_ids")))
    documents = shards.groupBy("shard").agg(F.transform(in_order, lambda s: s["doc_ids"]).alias("doc_ids"))
    with shuffles_dropped(sequences.sparkSession):
        # The text writer puts the bytes into the file as they are, on any store that Spark can write to.
        whole.select("shard", F.col("content").cast("string")).write.partitionBy("shard").text(f"{path}/tokens")
        documents.write.parquet(f"{path}/documents")


def read_shards(spark: SparkSession, path: str, length: int = 1024, per_shard: int = 4096) -> DataFrame:
    """``shard, slot, offset, doc_ids, tokens`` of all sequences that ``write_shards`` put into ``path``, in order."""
    files = spark.read.format("binaryFile").load(f"{path}/tokens")
    shard = F.regexp_extract("path", r"/shard=(\d+)/[^/]*$", 1).cast("bigint").alias("shard")
    ids = spark.read.schema("shard bigint, doc_ids array<array<bigint>>").parquet(f"{path}/documents")

    def records(content: Column) -> Column:
        def record(doc_ids: Column, at: Column) -> Column:
            offset = at * length * 2
            return F.struct(
                (F.col("shard") * per_shard + at).alias("slot"),
                offset.cast("bigint").alias("offset"),
                doc_ids.alias("doc_ids"),
                F.substring(content, offset + 1, F.lit(length * 2)).alias("tokens"),
            )

        return F.transform("doc_ids", record)

    whole = files.select(shard, "content").join(bounded_broadcast(ids, BROADCAST_SHARDS), "shard").orderBy("shard")
    return whole.select("shard", F.explode(let(F.col("content"), records)).alias("r")).select("shard", "r.*")


def sequences_from(
    spark: SparkSession, path: str, slot: int, length: int = 1024, per_shard: int = 4096
) -> Iterator[np.ndarray]:
    """The token sequences in ``path`` from ``slot`` on, read from that place in its shard's file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    size = length * 2
    while True:
        folder = hadoop.Path(f"{path}/tokens/shard={slot // per_shard}")
        store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        if not store.exists(folder):
            return
        file = next(f for f in store.listStatus(folder) if f.getPath().getName().startswith("part-"))
        first, count = slot % per_shard, file.getLen() // size
        if first >= count:
            return
        stream = store.open(file.getPath())
        try:
            stream.seek(first * size)
            for _ in range(first, count):
                yield np.frombuffer(stream.readNBytes(size), "<u2")
        finally:
            stream.close()
        slot += per_shard - first


def training_shards(
    docs: DataFrame, ranks: str, length: int = 1024, per_shard: int = 4096, key: int = 1, path: str | None = None
) -> DataFrame:
    """``shard, slot, offset, doc_ids, tokens``: all sequences in training order, as stored in shards.

    ``ranks`` is the text of a rank file of the ``tiktoken`` kind. ``slot`` runs
    from 0 without gaps, a shard holds ``per_shard`` of them in order, and
    ``offset`` is the sequence's first byte in the shard's file. NULL and
    empty texts are an end token alone; rows without a ``doc_id`` are left out.
    The files go to ``path`` or else to a new folder under ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    path = path or f"{scratch_dir(spark)}/training-shards-{uuid.uuid4().hex}"
    write_shards(docs, ranks, path, length, per_shard, key)
    return read_shards(spark, path, length, per_shard)
