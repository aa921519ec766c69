"""Removal of long byte strings that occur more than once in a corpus, with suffix arrays.

One suffix array of a whole corpus fits no machine, so suffixes are first dealt out by
content. The smallest hash of all stretches of ``ANCHOR`` bytes inside a window of the
searched length is the window's anchor. Equal windows have equal anchors, so what can be
equal meets under one anchor; neighbouring windows with one anchor travel as one
stretch of text. Equal stretches are repeats as they stand. Stretches that share an
anchor but differ are cut into words of eight bytes and sorted with a suffix array,
where equal windows stand side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.text import small_batches, stored

LENGTH = 400
ANCHOR = 200
WINDOWS_AT_ONCE = 1 << 19
#: Different stretches under one anchor up to which they are sorted in one task.
SORTED_TOGETHER = 4000
STRETCHES_IN_BLOCK = 2000
#: Copies of one string up to which they may meet in one task.
COPIES_TOGETHER = 10_000
WORD = 8

SPAN = "doc_id bigint, text_hash int, start bigint, end bigint"
STRETCH = "doc_id bigint, text_hash int, key bigint, content bigint, start bigint, size int, anchor int"
LETTERS = np.random.default_rng(400).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def suffix_order(symbols: np.ndarray) -> list[int]:
    """The suffixes of ``symbols`` in ascending order; the last symbol must be the only smallest one.

    Suffixes are grouped by the Lyndon word they start with. Groups are done from the
    largest down. Each suffix of a group looks for the previous suffix of a smaller group,
    whose word it extends: those with equally many followers leave their group together for
    a new one just above. At the end the words are final, and every suffix, from the smallest up, puts
    those before it whose word ends there next in their groups.
    """
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    first = np.flatnonzero(np.diff(symbols[by_symbol], prepend=symbols.min() - 1))
    ends, starts, places = np.zeros(n, np.int64), np.empty(n, np.int64), np.empty(n, np.int64)
    ends[first] = np.append(first[1:], n)
    starts[by_symbol] = np.repeat(first, ends[first] - first)
    places[by_symbol] = np.arange(n)
    # A group is named by where it starts in ``rows``.
    rows, place, group, end = by_symbol.tolist(), places.tolist(), starts.tolist(), ends.tolist()
    smaller = [-1] * n
    high = n
    while high:
        low = group[rows[high - 1]]
        followers: dict[int, int] = {}
        for i in sorted(rows[low:high]):
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                followers[j] = followers.get(j, 0) + 1
        high = low
        leaving: dict[int, list[int]] = {}
        for j, count in followers.items():
            leaving.setdefault(count, []).append(j)
        for count in sorted(leaving, reverse=True):
            cut: dict[int, int] = {}
            for j in leaving[count]:
                g, p = group[j], place[j]
                last = cut[g] = cut.get(g, end[g]) - 1
                rows[p], rows[last] = rows[last], j
                place[rows[p]], place[j] = p, last
            for g, new in cut.items():
                if new > g:
                    end[new], end[g] = end[g], new
                    for r in range(new, end[new]):
                        group[rows[r]] = new

    following, put = list(range(n)), [False] * n
    out = [n - 1] * n
    put[n - 1] = True
    for k in range(n):
        j = out[k] - 1
        while j >= 0 and not put[j]:
            g = group[j]
            out[following[g]], put[j] = j, True
            following[g] += 1
            j = smaller[j]
    return out


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2 to the 64; kept for the next text."""
    if n not in POWERS:
        both = [np.full(n, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))]
        for p in both:
            p[0] = 1
        POWERS[n] = tuple(np.multiply.accumulate(p) for p in both)
    return POWERS[n]


class Hashes:
    """64-bit hashes of any stretches of one byte string."""

    def __init__(self, data: np.ndarray):
        self.up, down = powers(1 << len(data).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTERS[data] * down[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.up[start]
        found = (found ^ found >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        return found ^ found >> np.uint64(29)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def stretches_in(data: np.ndarray, inside: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``key, content, start, size, anchor`` of neighbouring windows that share an anchor.

    ``inside`` tells of each window whether it lies within one text.
    """
    hashes = Hashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    keys = hashes.of(at, at + ANCHOR)
    # Of equal hashes the first one counts.
    ranked = keys & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    anchor = (window_minima(ranked, length - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(inside, prepend=~inside[:1])))
    end = np.append(first[1:], len(anchor)) + length - 1
    first, end = first[inside[first]], end[inside[first]]
    return keys[anchor[first]], hashes.of(first, end), first, end - first, anchor[first] - first


def stretches(docs: DataFrame, length: int) -> DataFrame:
    """All stretches of the texts (``doc_id, text_hash, text``) with their anchors."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            inside = np.ones(max(len(data) - length + 1, 0), bool)
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                inside[max(a, b - length + 1) : b] = False
            for low in range(0, len(inside), WINDOWS_AT_ONCE):
                here = inside[low : low + WINDOWS_AT_ONCE]
                if not here.any():
                    continue
                found = stretches_in(data[low : low + len(here) + length - 1], here, length)
                key, content, start, size, anchor = found
                text = np.searchsorted(offsets, start + low, "right") - 1
                columns = [
                    batch["doc_id"].take(pa.array(text)),
                    batch["text_hash"].take(pa.array(text)),
                    pa.array(key.view(np.int64)),
                    pa.array(content.view(np.int64)),
                    pa.array(start + low - offsets[text]),
                    pa.array(size.astype(np.int32)),
                    pa.array(anchor.astype(np.int32)),
                ]
                names = ["doc_id", "text_hash", "key", "content", "start", "size", "anchor"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return small_batches(docs).select("doc_id", "text_hash", "text").mapInArrow(find, STRETCH)


def repeated_windows(texts: list[bytes], anchors: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each text, which of its windows also occur elsewhere in the texts.

    Equal windows are as far from their anchors, so words are cut at the anchors.
    """
    lead = -anchors % WORD
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum((lead + sizes + WORD - 1) // WORD * WORD + WORD)
    begins = np.concatenate([[0], ends[:-1]]) + lead
    data = np.zeros(ends[-1], np.uint8)
    for begin, text in zip(begins.tolist(), texts):
        data[begin : begin + len(text)] = np.frombuffer(text, np.uint8)
    words = data.view(">u8").astype(np.uint64)
    symbols = np.unique(words, return_inverse=True)[1] + len(texts)
    symbols[ends // WORD - 1] = np.arange(len(texts))[::-1]  # no suffix is read past its text
    rank = np.empty(len(words), np.int64)
    rank[suffix_order(symbols)] = np.arange(len(words))

    counts = sizes - length + 1
    window = np.repeat(begins - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    # A window starts with the rest of a word; behind that, it goes on as a sorted suffix.
    rest = -window % WORD
    left = words[window // WORD] & ((np.uint64(1) << (8 * rest).astype(np.uint64)) - np.uint64(1))
    order = np.lexsort((rank[(window + rest) // WORD], left, rest))
    content = Hashes(data).of(window[order], window[order] + length)
    same = content[1:] == content[:-1]
    repeated = np.zeros(len(window), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    yield from np.split(repeated, np.cumsum(counts)[:-1])


def recurring(rows: DataFrame, likely: DataFrame, counts: DataFrame, same: list[str]) -> DataFrame:
    """The ``rows`` that share the columns ``same`` with others, by their ``counts``; all of them are ``likely``.

    Copies of very frequent ones are found where they lie. Shuffled for a join, they would all
    meet in one task. So many copies have few originals, which every task can hold.
    """
    frequent = F.broadcast(counts.filter(f"n > {COPIES_TOGETHER}").select(same))
    others = counts.filter(f"n > 1 AND n <= {COPIES_TOGETHER}").select(same)
    rest = likely.join(frequent, same, "left_anti").join(others, same, "left_semi")
    return rows.join(frequent, same, "left_semi").unionByName(rest)


def sorted_spans(found: DataFrame, length: int) -> DataFrame:
    """Repeats between different stretches that share an anchor, from suffix arrays of many anchors each."""
    blocks = found.count() // STRETCHES_IN_BLOCK + 1

    def spans(block: pa.Table) -> pa.Table:
        texts, starts = block["bytes"].to_pylist(), block["start"].to_numpy()
        rows, low, high = [], [], []
        for i, repeated in enumerate(repeated_windows(texts, block["anchor"].to_numpy(), length)):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]])))
            rows += [i] * (len(edges) // 2)
            low += (starts[i] + edges[::2]).tolist()
            high += (starts[i] + edges[1::2] + length - 1).tolist()
        own = block.select(["doc_id", "text_hash"]).take(pa.array(rows, pa.int64()))
        return own.append_column("start", pa.array(low, pa.int64())).append_column("end", pa.array(high, pa.int64()))

    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block")
    return found.groupBy(block).applyInArrow(spans, SPAN)


def counted_spans(found: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many different stretches for one task: their windows are counted."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = np.arange(len(row["bytes"]) - length + 1)
                content = Hashes(np.frombuffer(row["bytes"], np.uint8)).of(start, start + length)
                same = [pa.array(np.full(len(start), row[n]), batch[n].type) for n in ("doc_id", "text_hash", "key")]
                at = pa.array(start + row["start"]), pa.array(start + row["start"] + length)
                columns = [*same, pa.array(content.view(np.int64)), *at]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "key", "content", "start", "end"])

    schema = "doc_id bigint, text_hash int, key bigint, content bigint, start bigint, end bigint"
    every = stored(small_batches(found).mapInArrow(windows, schema), "repeat-windows")
    same = ["key", "content"]
    counts = stored(every.groupBy(same).agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "window-counts")
    return recurring(every, every, counts, same).select("doc_id", "text_hash", "start", "end")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_hash, start, end``: bytes covered by strings of ``length`` bytes that occur elsewhere too."""
    same = ["key", "content", "size", "anchor"]
    every = stored(stretches(texts, length), "stretches")
    often = every.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Read back, the keys are shuffled for the join alone, and Spark can split the stretches of a hot key.
    often = stored(often.select("key"), "shared-anchors")
    shared = stored(every.join(often, "key", "left_semi"), "shared-stretches")
    first = F.min(F.struct("doc_id", "text_hash", "start")).alias("first")
    kinds = stored(shared.groupBy(same).agg(F.count(F.lit(1)).alias("n"), first), "stretch-kinds")
    whole = recurring(every, shared, kinds, same)
    whole = whole.select("doc_id", "text_hash", "start", (F.col("start") + F.col("size")).alias("end"))

    # Only stretches that differ from others under their anchor are looked up in the texts.
    variety = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    place = F.struct("key", "kinds", "first.start", "size", "anchor")
    wanted = kinds.join(variety, "key").groupBy("first.doc_id", "first.text_hash")
    wanted = wanted.agg(F.collect_list(place).alias("places"))
    cut = F.transform(
        "places", lambda p: p.withField("bytes", F.substring("text", p["start"].cast("int") + 1, p["size"]))
    )
    compared = texts.join(wanted, ["doc_id", "text_hash"]).select("doc_id", "text_hash", F.explode(cut).alias("p"))
    compared = stored(compared.select("doc_id", "text_hash", "p.*"), "compared-stretches")
    few, many = (compared.filter(f"kinds {sign} {SORTED_TOGETHER}") for sign in ("<=", ">"))
    found = whole.union(sorted_spans(few, length))
    return found if many.isEmpty() else found.union(counted_spans(many, length))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: the texts in UTF-8 without any byte that a repeated string covers.

    A string of ``length`` bytes is repeated if it starts at any other place of the corpus too,
    also within the same text and also overlapping itself; all copies go, the first one as well. ``spans`` are
    the longest runs of removed bytes, ``kept`` are the bytes that are left. NULL counts as an empty text. Repeated rows
    are repeats of each other; rows with one ``doc_id`` and different texts are told apart.
    """
    own_id = F.col("doc_id").cast("bigint")
    rows = docs.select(
        F.coalesce(own_id, F.lit(0)).alias("doc_id"),
        F.hash("text").alias("text_hash"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
        own_id.alias("own_id"),
    )
    found = stored(repeated_spans(rows.drop("own_id"), length), "repeats")
    spans = found.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged, kept = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                runs: list[list[int]] = []
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    if runs and span["start"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], span["end"])
                    else:
                        runs.append([span["start"], span["end"]])
                edges = [0, *(e for run in runs for e in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                merged.append([{"start": a, "end": b} for a, b in runs])
            sizes = pc.binary_length(batch["text"]).cast(pa.int64())
            columns = [batch["doc_id"], sizes, pa.array(merged, batch["spans"].type), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])

    joined = rows.join(spans, ["doc_id", "text_hash"], "left")
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return small_batches(joined.select(F.col("own_id").alias("doc_id"), "text", "spans")).mapInArrow(keep, schema)
