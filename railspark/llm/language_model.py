"""Text scores from a bigram model laid out as a weighted backoff automaton.

Every word is a state with a smoothed probability of its own. An arc carries the
discounted probability of a successor seen in training, and a failure arc leads
to the root, where any word may follow. A text is scored in one pass from left
to right that carries the state along and adds up the weights.

The model grows with the corpus and is never gathered in one place. Texts are
tokenised once and stored in chunks. Each chunk asks for the corpus-wide totals
of its own words and pairs of words, and builds the part of the automaton that
its texts can reach. Keys are spread over tasks by their hash, and a chunk names
each key once, so a frequent word costs one entry a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.llm.text import batches_of, stored

CHUNK_TEXTS = 1000
TOKENS_PER_TASK = 2_000_000
DISCOUNT = 0.5
END = np.uint64(xxhash.xxh64_intdigest(b"")).astype(np.int64)

# The key of the corpus-wide totals, and what turns the hashes of two words into a pair's key.
CORPUS = np.int64(1)
PAIR_FACTOR = np.int64(0x2545F4914F6CDD1D)

CHUNK = (
    "docs array<bigint>, trained array<boolean>, sizes array<bigint>, "
    "n_words bigint, words binary, n_tokens bigint, tokens binary"
)
QUESTION = "chunk bigint, part int, n bigint, keys binary, amounts binary"
ANSWER = "chunk bigint, part int, n bigint, totals binary"
SCORE = (
    "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, and each token's text number.

    Tokens are the words between ASCII white space, A-Z in lower case, and one
    end after each text. NULL counts as an empty text.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat, owner = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    full = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    coded = pc.dictionary_encode(flat)
    known = [xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()]
    hashes = np.array(known, np.uint64).astype(np.int64)[coded.indices.to_numpy()][full]
    owner = owner[full]
    sizes = np.bincount(owner, minlength=len(texts)) + 1
    out = np.full(sizes.sum(), END)
    out[np.arange(len(owner)) + owner] = hashes
    return out, np.repeat(np.arange(len(texts)), sizes)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, compressed with the bytes of equal weight side by side."""
    planes = values.astype("<i8").reshape(-1, 1).view(np.uint8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * 8, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def tokenized(docs: DataFrame, training: Column, texts: int = CHUNK_TEXTS) -> DataFrame:
    """The texts as numbers of distinct words, stored with one row for each chunk of them."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            hashes, owner = token_hashes(batch.column(2))
            words, tokens = np.unique(hashes, return_inverse=True)
            lists = [batch.column(0), batch.column(1), pa.array(np.bincount(owner))]
            numbers = [len(words), packed(np.diff(words, prepend=0)), len(tokens), packed(tokens)]
            columns = [pa.ListArray.from_arrays([0, len(batch)], c) for c in lists] + [pa.array([v]) for v in numbers]
            yield pa.RecordBatch.from_arrays(
                columns, ["docs", "trained", "sizes", "n_words", "words", "n_tokens", "tokens"]
            )

    trained = F.coalesce(training, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("bigint"), trained.alias("trained"), "text")
    with batches_of(docs.sparkSession, texts):
        numbered = rows.mapInArrow(chunks, CHUNK).withColumn("chunk", F.monotonically_increasing_id())
        return stored(numbered, "tokenized")


class Chunk:
    """The texts of one chunk, laid end to end, with their distinct words and pairs of words."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row.column("chunk")[0].as_py()
        self.docs = pc.list_flatten(row.column("docs"))
        self.sizes = pc.list_flatten(row.column("sizes")).to_numpy()
        self.words, self.tokens = (
            unpacked(row.column(c)[0].as_py(), row.column(f"n_{c}")[0].as_py()) for c in ("words", "tokens")
        )
        self.words = np.cumsum(self.words)
        self.learned = np.repeat(pc.list_flatten(row.column("trained")).to_numpy(zero_copy_only=False), self.sizes)
        # Before a text's first token comes the end of the last text.
        end = np.searchsorted(self.words, END)
        before = np.concatenate([[end], self.tokens[:-1]]).astype(np.int64)
        self.pairs, self.steps = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.first, self.second = np.divmod(self.pairs, len(self.words))

    def keys(self) -> np.ndarray:
        """Keys of the chunk's words, then of its pairs."""
        return np.concatenate([self.words, self.words[self.first] * PAIR_FACTOR ^ self.words[self.second]])

    def amounts(self) -> np.ndarray:
        """How often each of them occurs in the chunk's training texts."""
        words = np.bincount(self.tokens[self.learned], minlength=len(self.words))
        return np.concatenate([words, np.bincount(self.steps[self.learned], minlength=len(self.pairs))])

    def follower_keys(self) -> np.ndarray:
        """Keys of the totals that need the counts of words and pairs: the corpus, then the words."""
        return np.concatenate([[CORPUS], self.words])

    def follower_amounts(self, counts: np.ndarray, opened: np.ndarray) -> np.ndarray:
        """What the chunk adds to them, counting words and pairs here that it is the first to have.

        For the corpus that is its tokens and its new words; for a word its new
        successors and the sum of their counts, each raised by one.
        """
        size = len(self.words)
        new = np.flatnonzero(opened[size:])
        weight = np.zeros(size, np.int64)
        np.add.at(weight, self.first[new], counts[self.second[new]] + 1)
        kinds = np.bincount(self.first[new], minlength=size)
        return np.column_stack([[self.learned.sum(), *kinds], [opened[:size].sum(), *weight]])


def questions(chunk: int, keys: np.ndarray, amounts: np.ndarray, parts: int, offset: int = 0) -> pa.RecordBatch:
    """The keys in ascending order with their rows of amounts, cut into ``parts`` equal ranges of the key space."""
    order = np.argsort(keys)
    bounds = np.array([(k * 2**64) // parts - 2**63 for k in range(1, parts)], np.int64)
    cuts = np.searchsorted(keys[order], bounds)
    rows = [
        (chunk, offset + part, len(inside), packed(np.diff(keys[inside], prepend=0)), packed(amounts[inside]))
        for part, inside in enumerate(np.split(order, cuts))
        if len(inside)
    ]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays(columns, ["chunk", "part", "n", "keys", "amounts"])


def answers(asked: DataFrame, width: int) -> DataFrame:
    """For each question the totals of its keys over all chunks, in the same order.

    Keys have ``width`` amounts each. The totals are followed by a mark that is 1
    in one of the chunks that add to a key's first amount.
    """

    def total(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_numpy()
        keys = np.concatenate([np.cumsum(unpacked(k.as_py(), n)) for k, n in zip(table["keys"], sizes)])
        amounts = np.concatenate([unpacked(a.as_py(), n * width) for a, n in zip(table["amounts"], sizes)])
        amounts = amounts.reshape(-1, width)
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        sums = np.add.reduceat(amounts[order], starts)
        group = np.empty(len(keys), np.int64)
        group[order] = np.repeat(np.arange(len(starts)), np.diff([*starts, len(keys)]))
        adding = order[amounts[order, 0] > 0]
        opened = np.zeros(len(keys), np.int64)
        opened[adding[np.diff(group[adding], prepend=-1) != 0]] = 1
        ends = np.cumsum(sizes)
        told = [
            packed(np.column_stack([sums[group[a:b]], opened[a:b]])) for a, b in zip(ends - sizes, ends)
        ]
        return pa.table([table["chunk"], table["part"], table["n"], pa.array(told)], ["chunk", "part", "n", "totals"])

    return stored(asked.groupBy("part").applyInArrow(total, ANSWER), "totals")


def _answered(keys: np.ndarray, answer: pa.Table, width: int) -> np.ndarray:
    """Rows of ``width`` totals and the mark, in the order of ``keys``."""
    answer = answer.take(pc.sort_indices(answer["part"]))
    values = [unpacked(t.as_py(), n.as_py() * (width + 1)) for t, n in zip(answer["totals"], answer["n"])]
    out = np.empty((len(keys), width + 1), np.int64)
    out[np.argsort(keys)] = np.concatenate(values).reshape(-1, width + 1)
    return out


class Automaton:
    """One state for each word, with weighted arcs and failure arcs to the root (log10).

    ``followers`` has the number of different successors of each word in training,
    and ``weight`` the sum of the successors' counts, each raised by one.
    """

    def __init__(
        self, counts: np.ndarray, followers: np.ndarray, weight: np.ndarray, n_tokens: int, n_words: int
    ):
        self.counts = counts
        all_ = n_tokens + n_words + 1
        self.root = np.log10((counts + 1) / all_)
        # A word is followed as often as it occurs, so each kind of successor leaves DISCOUNT over.
        left = np.where(counts > 0, followers * DISCOUNT / np.maximum(counts, 1), 1.0)
        self.failure = np.log10(left / (1 - weight / all_))

    def weights(self, first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Weights of the ways from ``first`` to ``second``: the arc if training has the pair, else over the root."""
        arc = np.log10(np.maximum(counts - DISCOUNT, DISCOUNT) / np.maximum(self.counts[first], 1))
        return np.where(counts > 0, arc, self.failure[first] + self.root[second])


def scored(docs: DataFrame, training: Column, texts: int = CHUNK_TEXTS) -> DataFrame:
    """Score every text with a model of the rows where ``training`` is true.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (words independent of each other) and
    ``score`` (the automaton), both log10 probabilities of the whole text. NULL
    and empty texts have one token, the end. Repeated rows are scored and learned
    from one by one, and a NULL in ``training`` counts as false. ``texts`` is the
    number of texts in a chunk and has no effect on the result.
    """
    spark = docs.sparkSession
    chunks = tokenized(docs, training, texts)
    parts = 1 + (chunks.agg(F.sum("n_tokens")).first()[0] or 0) // TOKENS_PER_TASK

    def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                chunk = Chunk(batch.slice(i, 1))
                yield questions(chunk.number, chunk.keys(), chunk.amounts()[:, None], parts)

    def ask_followers(row: pa.Table, answer: pa.Table) -> pa.Table:
        chunk = Chunk(row)
        amounts = chunk.follower_amounts(*_answered(chunk.keys(), answer, 1).T)
        return pa.Table.from_batches([questions(chunk.number, chunk.follower_keys(), amounts, parts, parts)])

    def score(row: pa.Table, answer: pa.Table) -> pa.Table:
        chunk, early = Chunk(row), pc.less(answer["part"], parts)
        size = len(chunk.words)
        counts = _answered(chunk.keys(), answer.filter(early), 1)[:, 0]
        followers, weight, _ = _answered(chunk.follower_keys(), answer.filter(pc.invert(early)), 2).T
        n_tokens, n_words = followers[0], weight[0]
        model = Automaton(counts[:size], followers[1:], weight[1:], n_tokens, n_words)
        steps = model.weights(chunk.first, chunk.second, counts[size:])[chunk.steps]
        starts = np.cumsum(chunk.sizes) - chunk.sizes

        def by_text(values: np.ndarray) -> pa.Array:
            return pa.array(np.add.reduceat(values, starts))

        columns = [
            chunk.docs,
            pa.array(chunk.sizes),
            by_text((counts[:size] > 0).astype(np.int64)[chunk.tokens]),
            pa.array(np.full(len(starts), n_tokens)),
            by_text(model.root[chunk.tokens]),
            by_text(steps),
        ]
        return pa.table(columns, [f.split()[0] for f in SCORE.split(", ")])

    # Chunks are large rows, so few of them go to Python at a time.
    with batches_of(spark, 8):
        counted = answers(chunks.mapInArrow(ask_counts, QUESTION), 1)
    by_chunk = chunks.groupBy("chunk")
    followed = answers(by_chunk.cogroup(counted.groupBy("chunk")).applyInArrow(ask_followers, QUESTION), 2)
    return by_chunk.cogroup(counted.union(followed).groupBy("chunk")).applyInArrow(score, SCORE)
