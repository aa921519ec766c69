"""Join helpers.

Broadcasting is only safe for a side whose size is bounded. Tables of fixed
size (stations, crews, employees, wagon types) are broadcast directly; for
tables that grow with the data, :func:`bounded_broadcast` counts at most
``max_rows + 1`` rows first and only then adds the hint. Beyond the bound the
join stays a shuffle join, where adaptive execution splits skewed partitions
(one route or train may carry a large share of all rides).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows up to which a dimension may be broadcast to every executor. With the
# narrow projections used here (a few longs per row) this is well under the
# executors' broadcast memory.
DEFAULT_BROADCAST_ROWS = 2_000_000


# Session setting that overrides the bound (0 disables checked broadcasts).
MAX_ROWS_CONF = "railspark.broadcast.maxRows"


def broadcast_limit(spark: SparkSession) -> int:
    """Rows up to which a side may be broadcast in this session."""
    return int(spark.conf.get(MAX_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    The bound defaults to the session setting ``railspark.broadcast.maxRows``
    or :data:`DEFAULT_BROADCAST_ROWS`. The check counts at most
    ``max_rows + 1`` rows, so it stops early on a large side.
    """
    if max_rows is None:
        max_rows = broadcast_limit(df.sparkSession)
    if max_rows <= 0:
        return df
    size = df.limit(max_rows + 1).count()
    return F.broadcast(df) if size <= max_rows else df


def fixed_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a table whose size does not grow with the data."""
    return F.broadcast(df)
