"""Seeded, partitioning-independent sampling.

Randomness comes from ``xxhash64`` of the seed and the row's key, so the same
seed and input give the same draw whatever the number of partitions or the
order rows arrive in, and a task re-run after an executor loss draws the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.operators.keys import dense_positions


# Largest n drawn with an in-memory top-n; larger draws number the rows by
# a distributed sort instead of holding n rows in one task's heap.
TOP_N_LIMIT = 100_000


def sample_n(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement.

    Rows are ranked by a seeded hash of their key (the key breaks hash
    ties) and the first ``n`` are kept. Up to ``TOP_N_LIMIT`` this is a
    bounded top-n (each task keeps at most ``n`` rows before the merge);
    beyond it, rows are numbered in hash order by partition offsets and
    filtered, so no task ever holds ``n`` rows.
    """
    order = [F.xxhash64(F.lit(seed), F.col(key)), F.col(key)]
    if n <= TOP_N_LIMIT:
        return df.orderBy(*order).limit(n)
    return dense_positions(df, order, "_draw").filter(F.col("_draw") < n).drop("_draw")


def floyd_sample(size: str, count: str, salt: list) -> F.Column:
    """Array of ``min(count, size)`` distinct indexes in ``[0, size)`` (Floyd's algorithm).

    For ``j`` from ``size - m`` to ``size - 1`` draw ``t`` uniformly in
    ``[0, j]`` from a seeded hash; keep ``t`` unless already drawn, else keep
    ``j``. Every ``m``-subset is equally likely, no candidate is rejected,
    and the loop runs exactly ``m`` steps as a JVM higher-order function.
    """
    s, c = F.col(size), F.col(count)
    m = F.least(s, c)
    steps = F.when(m > 0, F.sequence(s - m, s - 1)).otherwise(F.array().cast("array<bigint>"))

    def step(acc, j):
        t = F.pmod(F.xxhash64(*salt, j), j + 1)
        return F.when(F.array_contains(acc, t), F.array_append(acc, j)).otherwise(
            F.array_append(acc, t)
        )

    return F.aggregate(steps.cast("array<bigint>"), F.array().cast("array<bigint>"), step)


def sample_per_group(groups: DataFrame, candidates: DataFrame, seed: int) -> DataFrame:
    """Per group, ``min(k, |candidates|)`` distinct candidates numbered 1.. in draw order.

    ``groups`` has ``group_id`` and ``k``; ``candidates`` has ``candidate_id``
    (distinct). Candidates get dense indexes ``0..S-1``; each group draws its
    indexes with :func:`floyd_sample` (salted by seed and group id, so groups
    draw independently) and the indexes are joined back to candidate ids.
    No group is ever paired with all candidates.
    """
    indexed = dense_positions(candidates.select("candidate_id").distinct(), [F.col("candidate_id")], "_idx")
    size = indexed.count()
    draws = groups.withColumn("_size", F.lit(size).cast("bigint")).select(
        "group_id",
        F.posexplode(
            floyd_sample("_size", "k", [F.lit(seed), F.col("group_id")])
        ).alias("_p", "_idx"),
    )
    return draws.join(indexed, "_idx").select(
        "group_id", (F.col("_p") + 1).cast("int").alias("position"), "candidate_id"
    )


def route_station_draws(routes_info: DataFrame, stations: DataFrame, seed: int) -> DataFrame:
    """Per route header, as many distinct stations as its stop count.

    A route id on several header rows is one group using the largest count;
    headers without an id or with a count below 1 draw nothing.
    """
    groups = (
        routes_info.filter(F.col("route_id").isNotNull() & (F.col("count_stations") > 0))
        .groupBy(F.col("route_id").alias("group_id"))
        .agg(F.max("count_stations").cast("bigint").alias("k"))
    )
    cands = stations.select(F.col("id").alias("candidate_id")).filter(F.col("candidate_id").isNotNull())
    return sample_per_group(groups, cands, seed).select(
        F.col("group_id").alias("route_id"), "position", F.col("candidate_id").alias("station_id")
    )
