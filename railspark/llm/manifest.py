"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each row.

The rows of every source form a tree of their own, whose nodes are digests of up
to three nodes below. The roots of the sources form one more tree. Trees are
cut into superblocks of a fixed number of rows. A superblock sends its top node
up, gets back the outer nodes that stand beside its way to the root, and then
finishes the proofs of all its rows at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.llm.text import stored
from railspark.operators.keys import dense_positions

FANOUT = 3
LEVELS = 7
SUPERBLOCK = FANOUT**LEVELS
NODE = "tree bigint, at bigint, n bigint, node string"
PATH = "path array<struct<before: string, after: string>>"

Siblings = tuple[str, str]


def leaf(columns: Sequence[str | Column]) -> Column:
    """SHA-256 over the values of a row; each carries its length, so values can't run into each other."""

    def part(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(c) for c in columns]), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climbed(nodes: Sequence[str], levels: int | None = None) -> tuple[list[list[Siblings]], str]:
    """The siblings before and after each node, level by level, and the top node.

    Without ``levels`` it goes up until one node is left.
    """
    sides: list[list[Siblings]] = []
    count = len(nodes)
    while len(nodes) > 1 if levels is None else len(sides) < levels:
        runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        sides.append([("".join(r[:k]), "".join(r[k + 1 :])) for r in runs for k in range(len(r))])
        nodes = [digest("".join(r)) for r in runs]
    return [[side[i // FANOUT**k] for k, side in enumerate(sides)] for i in range(count)], nodes[0]


def folded(node: str, path: Sequence[Siblings]) -> str:
    """The root that follows from a node and its siblings."""
    for before, after in path:
        node = digest(before + node + after)
    return node


def _levels(block: pd.DataFrame) -> int | None:
    return LEVELS if block["n"].iloc[0] > SUPERBLOCK else None


def _joined(block: pd.DataFrame, outer: pd.DataFrame) -> tuple[list[list[Siblings]], str]:
    """Whole paths of a superblock's nodes, and the root of their tree."""
    paths, top = climbed(block["node"].tolist(), _levels(block))
    if outer.empty:
        return paths, top
    above = [(s["before"], s["after"]) for s in outer["path"].iloc[0]]
    return [path + above for path in paths], outer["top"].iloc[0]


def _superblock() -> Column:
    return F.floor(F.col("at") / SUPERBLOCK).alias("superblock")


def outer_paths(nodes: DataFrame) -> DataFrame:
    """``tree, superblock, path, top``: the way from each superblock's top node to the top of its tree.

    ``nodes`` has ``tree, at, n, node``. Trees of one superblock have no row.
    The top nodes are fewer by a factor of ``SUPERBLOCK``, and so on upwards.
    """

    def top_node(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        first = block.iloc[0]
        top = climbed(block["node"].tolist(), LEVELS)[1]
        row = (first["tree"], first["at"] // SUPERBLOCK, -(-first["n"] // SUPERBLOCK), top)
        return pd.DataFrame([row], columns=["tree", "at", "n", "node"])

    def paths(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        found, top = _joined(block, outer)
        ways = [[{"before": b, "after": a} for b, a in path] for path in found]
        return pd.DataFrame({"tree": block["tree"], "superblock": block["at"], "path": ways, "top": top})

    schema = f"tree bigint, superblock bigint, {PATH}, top string"
    tall = nodes.filter(F.col("n") > SUPERBLOCK)
    if tall.isEmpty():
        return nodes.sparkSession.createDataFrame([], schema)
    tops = stored(tall.groupBy("tree", _superblock()).applyInPandas(top_node, NODE), "tree-tops")
    outer = outer_paths(tops).groupBy("tree", "superblock")
    return stored(tops.groupBy("tree", _superblock()).cogroup(outer).applyInPandas(paths, schema), "tree-paths")


def source_roots(leaves: DataFrame, outer: DataFrame) -> DataFrame:
    """``tree, top``: the root of each source's tree."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        root = climbed(block.sort_values("at")["node"].tolist())[1]
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "top": [root]})

    low = leaves.filter(F.col("n") <= SUPERBLOCK).groupBy("tree").applyInPandas(top, "tree bigint, top string")
    return low.union(outer.groupBy("tree").agg(F.first("top").alias("top")))


def verified(rows: DataFrame) -> DataFrame:
    """Check a copy of each row against the manifest of the originals.

    ``rows`` has ``doc_id``, ``source``, ``leaf`` (digest of the original row) and
    ``presented`` (digest of the copy). Rows are ordered by ``doc_id`` within a source,
    NULL first and equal ids by ``leaf``; a NULL source is a source of its own.
    Returned are ``doc_id, leaf, subroot, root``, the digest ``proof_sha256`` of all siblings of
    the row, ``folded_root`` as it follows from the copy, and whether it equals the root. Repeated rows
    are rows of their own; no rows give no rows.
    """
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    placed = dense_positions(stored(rows.select("doc_id", "source", "leaf", "presented"), "leaves"), order, "place")
    sources = placed.groupBy("source").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("n"))
    own = F.broadcast(sources) if sources.count() <= 100_000 else sources
    leaves = placed.join(own.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("at"), "n", F.col("leaf").alias("node"), "doc_id", "presented"
    )
    nodes = leaves.select("tree", "at", "n", "node")
    within = outer_paths(nodes)

    # The roots of the sources are the leaves of one more tree, in the order of the sources.
    roots = dense_positions(source_roots(nodes, within), [F.col("tree")], "at")
    roots = stored(roots.withColumnRenamed("tree", "source_tree"), "source-roots")
    tops = roots.select(F.lit(0).cast("bigint").alias("tree"), "at", F.lit(roots.count()).alias("n"), F.col("top").alias("node"), "source_tree")
    above = outer_paths(tops.drop("source_tree"))

    def source_paths(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        found, root = _joined(block, outer)
        ways = [[{"before": b, "after": a} for b, a in path] for path in found]
        return pd.DataFrame({"tree": block["source_tree"], "subroot": block["node"], "source_path": ways, "root": root})

    ways = stored(
        tops.groupBy("tree", _superblock())
        .cogroup(above.groupBy("tree", "superblock"))
        .applyInPandas(source_paths, f"tree bigint, subroot string, source_{PATH}, root string"),
        "source-paths",
    )
    # One row for each superblock: what stands beside its way to the root of everything.
    blocks = leaves.select("tree", _superblock()).distinct().join(ways, "tree").join(within, ["tree", "superblock"], "left")
    outside = blocks.select(
        F.col("tree").alias("tree"),
        F.col("superblock").alias("superblock"),
        F.concat(F.coalesce("path", F.array().cast(PATH.split(" ", 1)[1])), "source_path").alias("path"),
        "subroot",
        F.col("root").alias("top"),
    )

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        paths, root = _joined(block, outer)
        ends = [folded(copy, path) for copy, path in zip(block["presented"], paths)]
        return pd.DataFrame(
            {
                "doc_id": block["doc_id"],
                "leaf": block["node"],
                "subroot": outer["subroot"].iloc[0],
                "root": root,
                "proof_sha256": [digest("".join(b + a for b, a in path)) for path in paths],
                "folded_root": ends,
                "verified": [end == root for end in ends],
            }
        )

    schema = (
        "doc_id bigint, leaf string, subroot string, root string, "
        "proof_sha256 string, folded_root string, verified boolean"
    )
    return leaves.groupBy("tree", _superblock()).cogroup(outside.groupBy("tree", "superblock")).applyInPandas(finish, schema)
