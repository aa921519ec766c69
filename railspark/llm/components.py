"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of the links ``a, b``.

    The component is its smallest node. Each round points all neighbours of a
    node to the smallest of them, first the larger and then the smaller ones,
    until every node points straight to its component (the alternating
    large-star, small-star method). The number of links never grows.
    """
    links = stored(_distinct_links(links), "links")
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _distinct_links(_star(both, larger=True))
        links = stored(_distinct_links(_star(links, larger=False)), "links")
        new = _state(links)
        if new == state:
            break
        state = new
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _distinct_links(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ordered.filter("a != b").distinct()


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours ``b`` of each ``a`` to the smallest of them and ``a``."""
    centre = links.groupBy("a").agg(F.min("b").alias("least"))
    centre = centre.select("a", F.least("a", "least").alias("least"))
    joined = links.join(centre, "a")
    if larger:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(centre.select("a", F.col("least").alias("b")))


def _state(links: DataFrame) -> tuple:
    spread = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), spread).first())
