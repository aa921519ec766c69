"""Token alignment against a plain version; all texts are made up for the tests."""

from __future__ import annotations

import collections
import os
import random
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from railspark.llm import alignment

ODD = [
    None, "", " ", "  ", "\n", "one", "one", " lead", "end ", "a  b", "a \n b", "a\n b", "a\n \nb", "tab\t x", "a  b",
    "x▁y", "▁", "é é 漢字 🎉 \x00", "don't 's 12ab", "<|endoftext|> <s> </s>", "word " * 3000, "a" * 5000, "\r\n\r\n",
]


def plain(texts):
    """For each text the columns after its id, token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    held = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or 174 <= b)]
    letters = {chr(b): b for b in range(256) if b not in held} | {chr(256 + i): b for i, b in enumerate(held)}
    cut, links = [], []
    for text in texts:
        a, b = [], []
        for token in first.encode(" " + text, add_special_tokens=False).ids if text else []:
            a.append((token, bytes(letters[c] for c in first.id_to_token(token))))
        for token in second.encode(text) if text else []:
            piece = second.id_to_piece(token)
            b.append((token, bytes([int(piece[3:5], 16)]) if second.is_byte(token) else piece.replace("▁", " ").encode()))
        if any(b"".join(t[1] for t in side) != b" " + (text or "").encode() for side in (a, b)):
            a = b = []
        groups, pairs, i, j, end_a, end_b, start_a, start_b = [], [], 0, 0, 0, 0, 0, 0
        while i < len(a):
            end_a, end_b = end_a or len(a[i][1]), end_b or len(b[j][1])
            pairs.append((a[i][0], b[j][0]))
            if end_a == end_b:
                groups.append((a[start_a : i + 1], b[start_b : j + 1]))
                start_a, start_b = i + 1, j + 1
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a:
                i += 1
                end_a += len(a[i][1]) if i < len(a) else 0
            if step_b:
                j += 1
                end_b += len(b[j][1]) if j < len(b) else 0
        cut.append((len(a), len(b), groups))
        links.append(pairs)
    counts = collections.Counter(p for pairs in links for p in set(pairs))
    best = collections.defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    rows = []
    for (n_a, n_b, groups), pairs in zip(cut, links):
        text = ";".join("|".join(",".join(str(t[0]) for t in side) for side in g) for g in groups)
        n_best = sum(counts[p] == best[p[0]] for p in pairs)
        digest = sha256(text.encode()).hexdigest() if pairs else ""
        rows.append((n_a, n_b, len(groups), len(pairs), n_best, sum(counts[p] for p in pairs), digest))
    return rows


@pytest.fixture(scope="module")
def files(ranks):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return ranks, file.read()


@pytest.mark.parametrize("chunk_bytes", [1, 10_000_000])
def test_alignment_matches_a_plain_version(docs_of, files, monkeypatch, chunk_bytes):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk_bytes)
    rnd = random.Random(4)
    parts = ["the ", "running ", "Straße, ", "naïve", "\n", "  ", "2024-11 ", "поезд ", "http://x.org/a_b ", "'ll ", "…", "　"]
    texts = ODD + ["".join(rnd.choices(parts, k=rnd.randint(1, 40))) for _ in range(400)]
    got = alignment.aligned(docs_of(texts, 0).repartition(5), *files).orderBy("doc_id").collect()
    for text, row, wanted in zip(texts, got, plain(texts), strict=True):
        assert tuple(row)[1:] == wanted, text


def test_no_texts(docs_of, files):
    assert alignment.aligned(docs_of([]), *files).count() == 0
    rows = alignment.aligned(docs_of([None, ""]), *files).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 0, 0, 0, "")] * 2
