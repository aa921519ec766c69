"""Byte-pair encoding and decoding by speculation and verification.

The words of a text are first cut greedily into the longest vocabulary tokens.
Whether two adjacent tokens can stand side by side in a true encoding depends
on these two alone, so one vectorised check over all adjacent pairs tells which
proposals are right. Only words with a failing pair are merged step by step.

The vocabulary file is a ``tokenizers`` JSON file of the byte-level BPE kind.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\p{White_Space}"
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|{SPACE}+(?![^{SPACE}])|{SPACE}+"
)
CACHED_WORDS = 600_000
SHORT_WORD = 64
WORDS_AT_ONCE = 1 << 17


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others in order for the
    letters from code point 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(model: dict) -> list[bytes]:
    """The bytes of each token id of a vocabulary file."""
    letters, ids = byte_letters(), model["model"]["vocab"]
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    found = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in ids.items():
        found[i] = bytes(letters[c] for c in token)
    for token, i in special.items():
        found[i] = token.encode()
    return found


def decoded(tokens: list[bytes], ids: np.ndarray) -> str:
    """The text of token ids; bytes that form no letter become U+FFFD."""
    return b"".join(map(tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


class BytePairs:
    """Encoder for one vocabulary."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        letters = byte_letters()
        ids = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.bytes_of = token_bytes(model)
        size = len(self.bytes_of)
        self.single = [ids[c] for c in sorted(letters, key=letters.get)]
        self.split = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})").split
        self.find = regex.compile(WORDS).findall

        merges = [tuple(m.split(" ")) if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.left, self.right = np.arange(size), np.arange(size)
        self.rank = np.full(size, -1)
        self.merged: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for rank, (a, b) in enumerate(merges):
            token = ids[a + b]
            self.left[token], self.right[token], self.rank[token] = ids[a], ids[b], rank
            self.merged[ids[a], ids[b]] = rank
            self.made.append(token)
        keys = np.array([a * size + b for a, b in self.merged] + [size * size])
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([*self.merged.values(), len(merges)])[order]

        self.known: dict[bytes, int] = {}
        whole = np.flatnonzero(self.rank >= 0)
        stands = self.compatible(self.left[whole], self.right[whole], 2 * self.rank[whole])
        for i in [*self.single, *whole[stands].tolist()]:
            self.known[self.bytes_of[i]] = i
        self.longest = max(map(len, self.known))
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.flat, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def compatible(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether each pair of adjacent tokens stays apart while merges go on.

        The merges that made the two tokens are undone from the last to the
        first. At each step the symbols that face each other must not have a
        merge that comes before the one just undone; of equal merges, the one
        further left comes first. ``limit`` is twice the rank of the merge that
        joins the tokens in the end, if there is one.
        """
        size = len(self.rank)
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), 4 * size) if limit is None else limit.copy()
        good, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * size + y
            at = np.searchsorted(self.pair_keys, key)
            rank = np.where(self.pair_keys[at] == key, self.pair_ranks[at], 2 * size)
            joined = 2 * rank < limit[open_]
            good[open_[joined]] = False
            left_last = self.rank[x] > self.rank[y]
            undone = np.maximum(self.rank[x], self.rank[y])
            a[open_] = np.where(left_last, self.right[x], x)
            b[open_] = np.where(left_last, y, self.left[y])
            limit[open_] = 2 * undone + ~left_last
            open_ = open_[~joined & (undone >= 0)]
        return good

    def propose(self, word: bytes) -> list[int]:
        """The word cut into the longest known tokens, from left to right."""
        out, start = [], 0
        while start < len(word):
            end = min(len(word), start + self.longest)
            while word[start:end] not in self.known:
                end -= 1
            out.append(self.known[word[start:end]])
            start = end
        return out

    def merge(self, word: bytes) -> list[int]:
        """The word's tokens by merging neighbours in the order of the merge ranks."""
        tokens = [self.single[b] for b in word]
        if len(tokens) > SHORT_WORD:
            return self._merge_long(tokens)
        rank, never = self.merged.get, len(self.made)
        ranks = [rank(pair, never) for pair in zip(tokens, tokens[1:])]
        while ranks and (first := min(ranks)) < never:
            i = ranks.index(first)
            tokens[i : i + 2] = [self.made[first]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((tokens[i], tokens[i + 1]), never)
            if i:
                ranks[i - 1] = rank((tokens[i - 1], tokens[i]), never)
        return tokens

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """The same with a queue of possible merges, for words of any length."""
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        waiting: list[tuple[int, int, int]] = []

        def look(i: int) -> None:
            j = after[i]
            if j < len(tokens) and (rank := self.merged.get((tokens[i], tokens[j]))) is not None:
                heapq.heappush(waiting, (rank, i, j))

        for i in range(len(tokens)):
            look(i)
        while waiting:
            rank, i, j = heapq.heappop(waiting)
            if tokens[i] < 0 or after[i] != j or self.merged.get((tokens[i], tokens[j])) != rank:
                continue
            tokens[i], tokens[j], after[i] = self.made[rank], -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            look(i)
            if before[i] >= 0:
                look(before[i])
        return [t for t in tokens if t >= 0]

    def learn(self, words: Iterable[str]) -> None:
        """Encode words that have not been met yet and keep their tokens."""
        new = list(words)
        raw = [w.encode() for w in new]
        found = [[self.special[w]] if w in self.special else self.propose(r) for w, r in zip(new, raw)]
        sizes = np.array([len(t) for t in found], np.int64)
        flat = np.array([i for t in found for i in t], np.int64)
        owner = np.repeat(np.arange(len(new)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = inside[~self.compatible(flat[inside], flat[inside + 1])]
        for k in np.unique(owner[wrong]).tolist():
            found[k] = self.merge(raw[k])
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.flat = np.concatenate([self.flat, np.array([i for t in found for i in t], np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(t) for t in found], dtype=np.int64)])

    def cut(self, text: str) -> list[str]:
        """The words of a text in order; special tokens are words of their own."""
        if not self.special:
            return self.find(text)
        pieces = self.split(text)
        words = self.find(pieces[0])
        for token, piece in zip(pieces[1::2], pieces[2::2]):
            words += [token, *self.find(piece)]
        return words

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text; none for NULL. Special tokens in a text count as such."""
        waiting, n = [], 0
        for text in texts:
            waiting.append(self.cut(text or ""))
            n += len(waiting[-1])
            if n >= WORDS_AT_ONCE:
                yield from self._encode_words(waiting)
                waiting, n = [], 0
        yield from self._encode_words(waiting)

    def _encode_words(self, texts: list[list[str]]) -> list[np.ndarray]:
        if len(self.number) > CACHED_WORDS:
            self._forget()
        bounds = np.cumsum([0, *map(len, texts)])
        coded = pa.array(chain.from_iterable(texts), pa.string(), size=bounds[-1]).dictionary_encode()
        words = coded.dictionary.to_pylist()
        self.learn([w for w in words if w not in self.number])
        numbers = np.array([self.number[w] for w in words], np.int64)[coded.indices.to_numpy()]
        starts = self.ends[numbers]
        sizes = self.ends[numbers + 1] - starts
        reached = np.concatenate([[0], np.cumsum(sizes)])
        tokens = self.flat[np.repeat(starts - reached[:-1], sizes) + np.arange(reached[-1])]
        return np.split(tokens, reached[bounds[1:-1]]) if texts else []


def encoder(vocabulary: str) -> Callable[[Column], Column]:
    """A column function from texts to arrays of token ids."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = BytePairs(vocabulary)
        for texts in batches:
            yield pd.Series(list(pairs.encode(texts)), dtype=object)

    return encode


def decoder(vocabulary: str) -> Callable[[Column], Column]:
    """A column function from arrays of token ids back to texts; NULL gives NULL."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = token_bytes(json.loads(vocabulary))
        for lists in batches:
            yield lists.map(lambda ids: decoded(tokens, ids), na_action="ignore")

    return decode
