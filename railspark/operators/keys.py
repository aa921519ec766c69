"""Key allocation: high-water marks, used ids, serial ids and gap filling.

Dense, consecutive numbering is done with partition offsets rather than a
global ``row_number`` (which would pull every row into one task): rows are
range-sorted, each partition numbers its own rows, and a tiny per-partition
count table (one row per partition) gives every partition its starting
offset. The sorted, numbered rows are checkpointed first so that the counts
and the numbering see exactly the same placement, also when a task is re-run
after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.session import scratch_dir
from railspark.sources.schemas import PRIMARY_KEYS
from railspark.sources.tables import Store


def dense_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 0-based, gap-free position following ``order`` to every row.

    Rows that tie on ``order`` get distinct positions in no fixed order.
    The numbered rows are checkpointed to ``spark.checkpoint.dir``.
    """
    scratch_dir(df.sparkSession)
    indexed = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = indexed.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        indexed.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def max_key(df: DataFrame, key: str) -> DataFrame:
    """One row, ``max_key``: the largest non-NULL key, 0 when there is none."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("max_key"))


def key_high_water(store: Store, keys: dict[str, str] = PRIMARY_KEYS) -> DataFrame:
    """``table_name, max_key`` for every keyed table."""
    frames = [
        max_key(store[table], key).select(F.lit(table).alias("table_name"), "max_key")
        for table, key in keys.items()
    ]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def used_route_ids(routes_info: DataFrame, ride_info: DataFrame) -> DataFrame:
    """Distinct non-NULL route ids of route headers and rides (orphans included)."""
    return (
        routes_info.select("route_id")
        .union(ride_info.select("route_id"))
        .filter(F.col("route_id").isNotNull())
        .distinct()
    )


def _batch_order() -> list[Column]:
    """By stop count; a random tie-breaker spreads equal counts over the sorting tasks."""
    return [F.col("count_stations").asc_nulls_last(), F.rand(seed=1)]


def assign_serial_ids(batch: DataFrame, existing: DataFrame, key: str = "route_id") -> DataFrame:
    """Give batch rows consecutive ids ``m + 1 .. m + k`` above the largest existing key.

    Batch rows are numbered in ``count_stations`` order (NULLs last); the
    result has the batch columns with ``key`` filled in.
    """
    high = max_key(existing, key).first()["max_key"]
    numbered = dense_positions(batch.drop(key), _batch_order(), "_pos")
    return numbered.select(
        (F.lit(high) + F.col("_pos") + 1).cast("bigint").alias(key),
        *[c for c in batch.columns if c != key],
    )


def fill_route_ids(batch: DataFrame, used: DataFrame) -> DataFrame:
    """Give batch rows the smallest positive ids not in ``used``, ascending.

    The ``k`` smallest free ids never exceed ``|used| + k``, so candidates
    are the distributed range ``1 .. |used| + k`` minus the used ids; gaps
    below the largest used id fill first, then ids continue past it. Batch
    rows take the free ids in ``count_stations`` order (NULLs last).
    """
    spark = batch.sparkSession
    k = batch.count()
    if k == 0:
        return batch.select(F.col("route_id").cast("bigint"), "count_stations")
    u = used.count()
    candidates = spark.range(1, u + k + 1).withColumnRenamed("id", "route_id")
    free = candidates.join(used.select("route_id"), "route_id", "left_anti")
    free_pos = dense_positions(free, [F.col("route_id").asc()], "_pos").filter(F.col("_pos") < k)
    rows = dense_positions(batch.drop("route_id"), _batch_order(), "_pos")
    return rows.join(free_pos, "_pos").select(
        F.col("route_id").cast("bigint").alias("route_id"),
        *[c for c in batch.columns if c != "route_id"],
    )
