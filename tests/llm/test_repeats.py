"""Removal of repeated passages against a plain search; all texts are made up for the tests."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from railspark.llm import repeats


def plain(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def found(docs, length: int) -> list[tuple]:
    rows = repeats.without_repeats(docs, length).orderBy("doc_id").collect()
    return [(r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in rows]


def test_suffix_order_matches_sorting():
    rnd = random.Random(3)
    for _ in range(3000):
        symbols = [rnd.randint(1, rnd.choice([1, 2, 4])) for _ in range(rnd.randint(0, 30))] + [0]
        assert repeats.suffix_order(np.array(symbols)) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


@pytest.mark.parametrize("together", [4000, 1])
def test_repeats_match_a_plain_search(docs_of, monkeypatch, together):
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", together)
    monkeypatch.setattr(repeats, "STRETCHES_IN_BLOCK", 50)
    monkeypatch.setattr(repeats, "WINDOWS_AT_ONCE", 1000)
    rnd = random.Random(5)

    def text(n: int) -> str:
        return "".join(rnd.choices("abcdé 漢\n", k=n))

    passages = [text(rnd.randint(250, 900)) for _ in range(8)]
    texts: list[str | None] = [None, "", "short", "x" * 399, "y" * 400, "z" * 401, "ab" * 700, text(600)]
    for _ in range(60):
        parts = []
        for _ in range(rnd.randint(1, 4)):
            passage = rnd.choice(passages)
            start, end = sorted(rnd.choices(range(len(passage) + 1), k=2)) if rnd.random() < 0.5 else (0, len(passage))
            parts += [text(rnd.randint(0, 80)), passage[start:end]]
        texts.append("".join(parts))
    texts += [texts[-1], texts[-1], texts[-2] + "!"]
    assert found(docs_of(texts).repartition(4), 400) == plain(texts, 400)


def test_repeated_ids_and_no_texts(spark, docs_of):
    assert found(docs_of([]), 400) == []
    one, other = "".join(map(str, range(300))), "".join(map(str, range(5000, 5300)))
    rows = [(1, one), (1, other), (None, other), (None, None)]
    got = found(spark.createDataFrame(rows, "doc_id bigint, text string"), 400)
    assert sorted(got) == sorted(plain([t for _, t in rows], 400))


def test_copies_of_a_frequent_string_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COPIES_TOGETHER", 100)
    # Made-up keys: 0 has 3,000 copies, 1 to 500 have two each, the others one.
    key = F.when(F.col("id") < 3000, 0).when(F.col("id") < 4000, F.col("id") % 500 + 1).otherwise(F.col("id"))
    rows = spark.range(0, 5000, 1, 1).repartition(8).select("id", key.alias("key"))
    rows = rows.localCheckpoint()
    counts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = repeats.recurring(rows, rows, counts, ["key"]).select("id", "key", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(i for i, _, _ in got) == list(range(4000))
    assert max(collections.Counter(task for _, key, task in got if key == 0).values()) < 600
