"""Alignment of two tokenizers over the same texts.

Both tokenizers start anew at a single space before a word, so a text is cut there
and each distinct word of a chunk of texts is aligned once. Within a chunk all work is
done on Arrow columns: flattened lists with the index of their parent, sums of token
lengths that restart with each word, and a join of both token tables on the word and
the byte where a token ends. Chunks hand on partial counts, which Spark adds up.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.llm.shards import WORDS
from railspark.llm.text import small_batches, stored

CHUNK_BYTES = 3_000_000
#: White space after a space, or a space at the end: there a cut could change the tokens.
UNCUT = r" ([\t-\r \x{85}\p{Z}]|$)"
SPACE_MARK = "▁"

CHUNKS = (
    "chunk bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "words array<int>, word_links array<array<int>>, pairs array<struct<a: int, b: int, docs: bigint>>"
)
CHUNK_SCHEMA = pa.schema(
    [(n, pa.int64()) for n in ("chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links")]
    + [
        ("groups_sha256", pa.string()),
        ("words", pa.list_(pa.int32())),
        ("word_links", pa.list_(pa.list_(pa.int32()))),
        ("pairs", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int64())]))),
    ]
)
ALIGNED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
    "groups_sha256 string"
)


class Tokenizers:
    """Both tokenizers, and how many bytes each of their tokens stands for."""

    def __init__(self, ranks: str, pieces: bytes):
        known = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.split("\n") if line)}
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=known, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace(SPACE_MARK, " ").encode()
            for i, n in enumerate(names)
        ]
        self.size_a = np.zeros(max(known.values()) + 1, np.int64)
        self.size_a[list(known.values())] = [len(t) for t in known]
        self.size_b = np.array([len(t) for t in self.bytes_b], np.int64)
        #: Whether no piece has a space mark after another letter, so that words don't share pieces.
        self.separable = not any(SPACE_MARK in n.lstrip(SPACE_MARK) for n in names)

    def encode(self, words: list[str]) -> tuple[pa.Array, pa.Array]:
        """The token ids of each word with a space before it; none where the tokens don't give back the word."""
        a = [self.a.encode_ordinary(" " + w) for w in words]
        b = self.b.encode(words, num_threads=1) if words else []
        for i, (w, ids) in enumerate(zip(words, b)):
            if b"".join(map(self.bytes_b.__getitem__, ids)) != b" " + w.encode():
                a[i] = b[i] = None
        return pa.array(a, pa.list_(pa.int32())), pa.array(b, pa.list_(pa.int32()))


def segments(values: pa.Array, parents: pa.Array, count: int) -> np.ndarray:
    """The sum of ``values`` for each parent from 0 to ``count`` - 1."""
    return np.bincount(parents, weights=values, minlength=count).astype(np.int64)


def token_ends(ids: pa.Array, sizes: np.ndarray, name: str) -> pa.Table:
    """``word, end`` and the position of every token: its word, and the byte of the word where it ends."""
    word = pc.list_parent_indices(ids)
    reached = pc.cumulative_sum(pa.array(sizes).take(ids.flatten()))
    before = np.concatenate([[0], reached])[ids.offsets.to_numpy()[:-1]]
    end = pc.subtract(reached, pa.array(before).take(word))
    return pa.table({"word": word, "end": end, name: pa.array(np.arange(len(word)))})


def joined(parts: pa.Array, bounds: np.ndarray, mark: str) -> pa.Array:
    """The strings between two bounds each as one string."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts), mark)


def aligned_words(
    a: pa.Array, b: pa.Array, size_a: np.ndarray, size_b: np.ndarray
) -> tuple[pa.Table, pa.Array, np.ndarray]:
    """``word, a, b`` of all links, the groups of each word as text, and how many groups it has."""
    count, ids_a, ids_b = len(a), a.flatten(), b.flatten()
    left, right = token_ends(a, size_a, "at_a"), token_ends(b, size_b, "at_b")
    ends = left.join(right, ["word", "end"], join_type="full outer", use_threads=False)
    ends = ends.sort_by([("word", "ascending"), ("end", "ascending")]).combine_chunks()
    # Where only one tokenizer has an end, the token of the other goes on; both end where a group does.
    both = ends.filter(pc.and_(ends["at_a"].is_valid(), ends["at_b"].is_valid()))
    at_a, at_b = pc.fill_null_backward(ends["at_a"]), pc.fill_null_backward(ends["at_b"])
    links = pa.table({"word": ends["word"], "a": ids_a.take(at_a), "b": ids_b.take(at_b)})

    texts = [
        joined(ids.cast(pa.string()), np.concatenate([[0], both[at].to_numpy() + 1]), ",")
        for ids, at in ((ids_a, "at_a"), (ids_b, "at_b"))
    ]
    n_groups = np.bincount(both["word"], minlength=count)
    groups = pc.binary_join_element_wise(*texts, "|")
    return links, joined(groups, np.concatenate([[0], np.cumsum(n_groups)]), ";"), n_groups


def aligned_chunk(ids: pa.Array, texts: pa.Array, chunk: int, tokenizers: Tokenizers) -> pa.Table:
    """One row for each text; the first one also carries what the chunk's texts have in common."""
    texts = pc.if_else(pc.equal(texts, ""), None, texts)
    uncut = pc.match_substring_regex(pc.binary_join_element_wise(" ", texts, ""), UNCUT)
    uncut = pc.or_(pc.fill_null(uncut, False), pa.scalar(not tokenizers.separable))
    whole = texts.filter(uncut)
    lists = [
        pc.split_pattern(texts.filter(pc.invert(uncut)), " "),
        pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1), pa.int32()), whole),
    ]
    ids = pa.concat_arrays([ids.filter(pc.invert(uncut)), ids.filter(uncut)])
    cut, count = pa.concat_arrays(lists), len(ids)
    coded, text = cut.flatten().dictionary_encode(), pc.list_parent_indices(cut)
    a, b = tokenizers.encode(coded.dictionary.to_pylist())
    links, groups, n_groups = aligned_words(a, b, tokenizers.size_a, tokenizers.size_b)

    # A text in which a word's tokens don't give back the word has no tokens at all.
    word = coded.indices
    failed = np.unique(text.filter(a.is_null().take(word)))
    kept = pc.invert(pc.is_in(text, pa.array(failed, text.type)))
    word, text = word.filter(kept), text.filter(kept)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=count))])
    n_words = len(coded.dictionary)
    n_links = np.bincount(links["word"], minlength=n_words)

    def total(of_word: np.ndarray) -> np.ndarray:
        return segments(pa.array(of_word).take(word), text, count)

    # How many texts of the chunk have each pair of tokens linked.
    key = links["a"].to_numpy().astype(np.int64) << 32 | links["b"].to_numpy()
    pairs, pair = np.unique(key, return_inverse=True)
    links = links.append_column("pair", pa.array(pair, pa.int32()))
    present = pa.table({"text": text, "word": pc.cast(word, links["word"].type)})
    present = present.group_by(["text", "word"], use_threads=False).aggregate([])
    held = present.join(links.select(["word", "pair"]), "word", join_type="inner", use_threads=False)
    held = held.group_by(["text", "pair"], use_threads=False).aggregate([])
    docs = np.bincount(held["pair"], minlength=len(pairs))

    def first_only(values: list, kind: str) -> pa.Array:
        return pa.array([values] + [None] * (count - 1), CHUNK_SCHEMA.field(kind).type)

    spelled = joined(groups.take(word), bounds, ";").to_pylist()
    link_bounds = pa.array(np.concatenate([[0], np.cumsum(n_links)]), pa.int32())
    word_links = pa.ListArray.from_arrays(link_bounds, pa.array(pair, pa.int32()))
    counted = [{"a": k >> 32, "b": k & 0xFFFFFFFF, "docs": n} for k, n in zip(pairs.tolist(), docs.tolist())]
    columns = [
        pa.array(np.full(count, chunk)),
        ids,
        *map(pa.array, map(total, (token_counts(a), token_counts(b), n_groups, n_links))),
        pa.array([t and sha256(t.encode()).hexdigest() for t in spelled]),
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pc.cast(word, pa.int32())),
        first_only(word_links.to_pylist(), "word_links"),
        first_only(counted, "pairs"),
    ]
    return pa.table(columns, schema=CHUNK_SCHEMA)


def token_counts(ids: pa.Array) -> np.ndarray:
    """How many tokens each word has."""
    return pc.fill_null(pc.list_value_length(ids), 0).to_numpy()


def chunks(docs: DataFrame, ranks: str, pieces: bytes) -> DataFrame:
    """The texts' own figures, their words as numbers, and each chunk's links and pair counts."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, part = Tokenizers(ranks, pieces), TaskContext.get().partitionId() << 32
        waiting: list[pa.RecordBatch] = []

        def aligned() -> list[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting).combine_chunks()
            columns = [table[k].combine_chunks() for k in (0, 1)]
            return aligned_chunk(*columns, part, tokenizers).to_batches()

        for batch in batches:
            for start in range(0, len(batch), 100):
                waiting.append(batch.slice(start, 100))
                if sum(b.nbytes for b in waiting) >= CHUNK_BYTES:
                    yield from aligned()
                    waiting, part = [], part + 1
        if waiting:
            yield from aligned()

    rows = small_batches(docs).select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(align, CHUNKS)


def aligned(docs: DataFrame, ranks: str, pieces: bytes) -> DataFrame:
    """How the tokens of two tokenizers fall on each other in every text.

    ``ranks`` is the text of a rank file of the ``tiktoken`` kind (A), ``pieces`` the content of a
    ``sentencepiece`` model (B). A space is put before each text. The bytes where a token of A
    and one of B both end cut the tokens into groups; two tokens are linked where their bytes
    overlap. ``n_best`` counts the links to the token of B that shares most documents with
    the token of A (ties included), ``count_sum`` adds up those numbers of documents over all links.
    NULL and empty texts, and texts that the tokens don't give back byte by byte, have
    no tokens: zeros and an empty ``groups_sha256``. Each row counts as a document.
    """
    found = stored(chunks(docs, ranks, pieces), "token-chunks")
    partial = found.filter("pairs is not null").select("chunk", F.posexplode("pairs").alias("at", "p"))
    partial = partial.select("chunk", "at", "p.*")
    totals = partial.groupBy("a", "b").agg(F.sum("docs").alias("total"))
    most = F.max("total").over(Window.partitionBy("a"))
    totals = totals.withColumn("best", (F.col("total") == most).cast("bigint"))
    counts = partial.join(totals, ["a", "b"]).select(F.col("chunk").alias("chunk"), "at", "total", "best")

    def summed(texts: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("at")
        shared = texts.filter(texts["word_links"].is_valid())["word_links"].combine_chunks()
        links = shared.flatten()
        pair, link_word = links.flatten(), pc.list_parent_indices(links)
        words = texts["words"].combine_chunks()
        word, text = words.flatten(), pc.list_parent_indices(words)

        def total(name: str) -> pa.Array:
            of_word = segments(counts[name].combine_chunks().take(pair), link_word, len(links))
            return pa.array(segments(pa.array(of_word).take(word), text, len(words)))

        own = texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        out = own.append_column("n_best", total("best")).append_column("count_sum", total("total"))
        return out.append_column("groups_sha256", texts["groups_sha256"])

    texts = found.drop("pairs").groupBy("chunk")
    return texts.cogroup(counts.groupBy("chunk")).applyInArrow(summed, ALIGNED)
