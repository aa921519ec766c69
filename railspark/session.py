"""Session settings the operators are written for.

The operators are plain DataFrame code and run on any session, but they are
planned with these settings in mind:

* Adaptive query execution re-plans joins at run time: it turns a sort-merge
  join into a broadcast join only when the shuffled side proves small, splits
  skewed join partitions (one route or train may carry a large share of all
  rides) and coalesces small shuffle partitions.
* Timestamps are zone-free (``timestamp_ntz``); the session time zone is pinned
  to UTC anyway so that any cast to a zoned timestamp is reproducible.
* ``spark.sql.requireAllClusterKeysForCoPartition`` is off so that a join on
  ``(ride_id, station_order)`` between two sides that are already hash
  partitioned by ``ride_id`` reuses that partitioning instead of shuffling the
  ticket and timetable facts a second time.
* ``spark.sql.unionOutputPartitioning`` is off: a union never claims its
  children's partitioning, so a consumer never zips two children whose
  partition counts adaptive execution coalesced differently.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


# Settings the jobs apply to the session they run in. The first two change only
# which existing partitioning a join may reuse; with the third, a JSON object that
# repeats a name is well-formed and its last value counts.
PLANNING_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply_planning_conf(spark: SparkSession) -> None:
    """Let joins on ``(ride_id, x)`` reuse a partitioning by ``ride_id``."""
    for key, value in PLANNING_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def build_session(
    master: str | None = None,
    app_name: str = "railspark",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    ``master`` is left to the cluster manager when ``None``. On a cluster,
    size ``shuffle_partitions`` so that one partition of the largest shuffle
    (tickets by ride) stays near 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def scratch_dir(spark: SparkSession, create_local: bool | None = None) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session (the cluster's shared
    folder) and registers it for ``DataFrame.checkpoint``. When it is unset, a
    fresh folder is created only if ``create_local`` is true, which defaults
    to "the session runs in local mode" (one machine, so a local folder is
    shared by every task); on a cluster an unset setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if create_local is None:
        create_local = spark.sparkContext.master.startswith("local")
    if not create_local:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder the "
            "executors can reach"
        )
    local = tempfile.mkdtemp(prefix="railspark-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_subdir(base: str, name: str) -> str:
    """Path of a fresh sub-folder name under ``base`` (not created)."""
    return os.path.join(base, name)
