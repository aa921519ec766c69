"""The dataset manifest against a plain tree over all rows; all rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from railspark.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(values) -> str:
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return h("".join(parts))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf its siblings on the left and right, level by level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, place):
            run = nodes[k // 3 * 3 : k // 3 * 3 + 3]
            path.append(("".join(run[: k % 3]), "".join(run[k % 3 + 1 :])))
        nodes = [h("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        place = [k // 3 for k in place]
    return nodes[0], paths


def expected(rows) -> dict:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    built = {s: plain_tree([plain_leaf(r) for r in trees[s]]) for s in sources}
    root, above = plain_tree([built[s][0] for s in sources])
    out = {}
    for s, outer in zip(sources, above):
        subroot, paths = built[s]
        for row, path in zip(trees[s], paths):
            whole = path + outer
            node = plain_leaf([*row[:4], row[4] and row[4].replace("\n", "")])
            for left, right in whole:
                node = h(left + node + right)
            proof = h("".join(left + right for left, right in whole))
            out[row[0]] = (plain_leaf(row), subroot, root, proof, node, node == root)
    return out


def checked(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string")
    copy = F.replace("text", F.lit("\n"), F.lit(""))
    return manifest.verified(
        docs.select(
            "doc_id", "source", manifest.leaf(COLUMNS).alias("leaf"), manifest.leaf([*COLUMNS[:4], copy]).alias("presented")
        )
    )


@pytest.mark.parametrize("superblock_levels", [2, 7])
def test_proofs_match_a_plain_tree(spark, monkeypatch, superblock_levels):
    monkeypatch.setattr(manifest, "LEVELS", superblock_levels)
    monkeypatch.setattr(manifest, "SUPERBLOCK", 3**superblock_levels)
    texts = [None, "", "a\nb", "plain", "é 漢字\n", "word " * 2000]
    sizes = {None: 4, "": 1, "b": 28, "a": 9, "é": 3, "c": 10, "z": 1}
    rows = [(i * 7, s, None if i % 5 else "en", i, texts[i % 6]) for s, n in sizes.items() for i in range(1000, 1000 + n)]
    rows = [(k, *r[1:]) for k, r in enumerate(rows)]
    got = {r.doc_id: tuple(r)[1:] for r in checked(spark, rows).collect()}
    assert got == expected(rows)


def test_a_single_row_is_its_own_root(spark):
    (row,) = checked(spark, [(1, "a", "en", 1, "x")]).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == h("")


def test_no_rows_and_repeated_rows(spark):
    assert checked(spark, []).count() == 0
    rows = [(1, "a", "en", 1, "x")] * 2 + [(None, None, None, None, None)] * 2
    got = checked(spark, rows).collect()
    assert len(got) == 4 and all(r.verified for r in got) and len({r.root for r in got}) == 1
