"""Near-duplicate documents by SimHash fingerprints of at most a few differing bits.

The search for close fingerprints generalises the pigeonhole principle. The 64
bits are divided into partitions, correlated bits together, and partition i
gets its own threshold t_i. If the t_i + 1 add up to more than the allowed
distance, two close fingerprints are within t_i bits of each other in at least
one partition. Dynamic programming chooses the thresholds with the fewest
expected candidates. A fingerprint then emits, for each partition, its value
there with every choice of t_i bits blanked out; fingerprints that meet in
such a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.components import connected_components
from railspark.llm.text import small_batches, stored

BITS = 64
BLOCK = 4096


def fingerprint(text: str | None, size: int, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, 0 for a text without words.

    A bit is set when it is set in more than half of the shingles' XXH64
    hashes. Words stand between ASCII white space, A-Z count as a-z, and a
    text of fewer than ``size`` words is a single shingle.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts, last = (ends - [len(w) + 1 for w in found]).tolist(), (ends - 1).tolist()
    size = min(size, len(found))
    counts, total = np.zeros(BITS, np.int64), len(found) - size + 1
    for k in range(0, total, BLOCK):
        spans = zip(starts[k : min(k + BLOCK, total)], last[k + size - 1 :])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > total).tolist())


def with_fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, fp`` with the fingerprint's 64 bits as a signed number."""

    @F.pandas_udf("bigint")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, size) for t in texts], np.uint64).view(np.int64))

    return small_batches(docs).select("doc_id", signed("text").alias("fp"))


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how often each two bits are set together."""

    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            flat = batch["fp"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(flat, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pd.DataFrame({"bit": range(BITS), "n": n, "together": list(total)})

    parts = distinct.select("fp").mapInPandas(gram, "bit int, n bigint, together array<double>")
    sums = [F.sum(F.col("together")[i]).alias(f"b{i}") for i in range(BITS)]
    rows = parts.groupBy("bit").agg(F.sum("n").alias("n"), *sums).orderBy("bit").collect()
    if not rows:
        return 0, np.zeros((BITS, BITS))
    return rows[0]["n"], np.array([[r[f"b{i}"] for i in range(BITS)] for r in rows])


def partition_bits(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bits into ``parts`` equal groups, each grown from its most correlated bits."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = -(-len(left) // (parts - k))
        group = [min(left, key=lambda b: (spread[b], b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (alike[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(n: int, share: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Thresholds for the groups with the least expected work, and that work per fingerprint.

    The work is the keys that a fingerprint emits and the candidates that it
    meets, where the bits of two texts are taken to differ independently. A
    threshold of -1 leaves a group out.
    """
    costs = []
    for group in groups:
        differ = np.ones(1)
        for bit in group:
            p = 2 * share[bit] * (1 - share[bit])
            differ = np.convolve(differ, [1 - p, p])
        keys = [len(list(combinations(group, t))) for t in range(min(distance, 2) + 1)]
        costs.append([0.0] + [k + n * differ[: t + 1].sum() / 50 for t, k in enumerate(keys)])
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (work, chosen) in best.items():
            for units, more in enumerate(cost):
                total = min(spent + units, distance + 1)
                if total not in step or work + more < step[total][0]:
                    step[total] = (work + more, [*chosen, units - 1])
        best = step
    return best.get(distance + 1, (float("inf"), []))


def search_plan(n: int, together: np.ndarray, distance: int) -> list[tuple[int, list[int]]]:
    """``(mask, blanked-out masks)`` of each partition in the cheapest division of the bits."""
    share = np.diag(together) / max(n, 1)
    options = []
    for parts in range(2, distance + 2):
        groups = partition_bits(n, together, parts)
        options.append((*allocate(n, share, groups, distance), groups))
    _, thresholds, groups = min(options, key=lambda o: o[0])
    plan = []
    for group, t in zip(groups, thresholds):
        if t >= 0:
            blanks = [sum(1 << b for b in c) for c in combinations(group, t)]
            plan.append((sum(1 << b for b in group), blanks))
    return plan


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(distinct: DataFrame, distance: int) -> DataFrame:
    """``a, b``: links that join all fingerprints within ``distance`` bits into their groups.

    Within a key, fingerprints are compared in blocks and only the links of a
    spanning forest leave the task, so that a large group of near copies never
    turns into all of its pairs. A key with more than ``BLOCK`` fingerprints
    is dealt out as pairs of blocks to many tasks.
    """
    plan = search_plan(*bit_statistics(distinct), distance)
    keys = F.concat(
        *[
            F.transform(
                F.array(*[F.lit(_signed(mask & ~blank)) for blank in blanks]),
                lambda kept: F.xxhash64(kept, F.col("fp").bitwiseAND(kept)),
            )
            for mask, blanks in plan
        ]
    )
    met = distinct.select("fp", F.explode(keys).alias("key"))
    sizes = met.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda o: F.struct(F.least(own, o).alias("r"), F.greatest(own, o).alias("s"))
    )
    dealt = met.join(sizes, "key").select("fp", "key", own.alias("own"), F.explode(cells).alias("cell"))
    gathered = dealt.groupBy("key", "cell").agg(F.collect_set("fp").alias("values")).select("values")

    def forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            two = batch["values"].str.len() == 2
            pairs = np.array([*batch["values"][two], *np.empty((0, 2))], np.int64).reshape(-1, 2)
            links = [pairs[_apart(pairs[:, 0], pairs[:, 1]) <= distance]]
            links += [spanning_links(np.asarray(v, np.int64), distance) for v in batch["values"][~two]]
            yield pd.DataFrame(np.concatenate(links), columns=["a", "b"])

    return gathered.mapInPandas(forests, "a bigint, b bigint").distinct()


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(values: np.ndarray, distance: int) -> np.ndarray:
    """Links between close values, enough to join each connected group of them."""
    found, left = [], values
    while len(left):
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            origin, frontier = frontier[0], frontier[1:]
            near = _apart(left, origin) <= distance
            new, left = left[near], left[~near]
            found.append(np.column_stack([np.full(len(new), origin), new]))
            frontier = np.concatenate([frontier, new])
    return np.concatenate([*found, np.empty((0, 2), np.int64)])


def near_duplicates(docs: DataFrame, size: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fp, component_id``: the group of each document under close fingerprints.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits, and ``component_id`` is the smallest ``doc_id`` that links lead to.
    NULL and empty texts have fingerprint 0 and are linked like any other.
    """
    prints = stored(with_fingerprints(docs, size), "fingerprints")
    groups = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("smallest")), "fingerprint-groups")
    labels = connected_components(close_pairs(groups, distance)).withColumnRenamed("node", "fp")
    joined = groups.join(labels, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = joined.join(smallest, "component").select("fp", "component_id")
    return prints.join(found, "fp").select("doc_id", "fp", "component_id")


def one_of_each_group(docs: DataFrame, size: int = 4, distance: int = 4) -> DataFrame:
    """The documents with the smallest ``doc_id`` of their near-duplicate group."""
    groups = near_duplicates(docs, size, distance)
    repeated = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
