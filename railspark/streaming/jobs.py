"""Structured Streaming jobs over arriving tickets and timetable rows.

Every job reads its stream with the declared schema, keeps its progress in a
checkpoint folder (restart after a stop resumes from saved offsets and
state, without losing or repeating rows), and writes idempotently per
micro-batch, so a batch replayed after a failure rewrites the same output.

Timestamps are zone-free, and rows may arrive months late, so no job uses an
event-time watermark: nothing is ever dropped for lateness. The state this
costs is keyed and spread over the executors (one entry per service day,
per (day, ride) or per distinct alert); use the RocksDB state store
provider on a cluster so that it lives on local disk rather than the heap.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railspark.operators import journeys as J
from railspark.operators import network as N
from railspark.operators import timetable as TT
from railspark.operators.joins import bounded_broadcast
from railspark.sources.schemas import SCHEMAS, TIMETABLE_COLUMNS
from railspark.sources.tables import Store, table_path

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("quarter", T.IntegerType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("rides", T.LongType(), True),
        T.StructField("passengers", T.LongType(), True),
        T.StructField("distance", T.LongType(), True),
    ]
)


def stream_source(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a stored table as a stream of its files, with the declared schema.

    A table stored as one file is read through a glob of its path (the file
    source lists folders).
    """
    path = table_path(root, name)
    local = "://" not in path or path.startswith("file:")
    if local and os.path.isfile(path.replace("file:", "")):
        path = path + "*"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


# ---------------------------------------------------------------- ridership


def ridership_updates(journeys: DataFrame) -> DataFrame:
    """Per-day ridership as a streaming aggregation (update mode).

    Distinct rides cannot be counted by a streaming aggregate directly, so a
    ride is counted once when its (day, ride) pair is first seen: the stream
    of first sightings (a keyed deduplication) and the stream of journeys
    are unioned and summed per day. State: one key per (day, ride) and one
    per day.
    """
    j = journeys.filter(F.col("date").isNotNull()).select("date", "ride_id", "distance")
    firsts = j.select("date", "ride_id").dropDuplicates(["date", "ride_id"]).select(
        "date", F.lit(1).alias("_new"), F.lit(0).alias("_j"), F.lit(0).cast("bigint").alias("_km")
    )
    every = j.select("date", F.lit(0).alias("_new"), F.lit(1).alias("_j"), F.col("distance").alias("_km"))
    return (
        firsts.unionByName(every)
        .groupBy("date")
        .agg(
            F.sum("_new").cast("bigint").alias("rides"),
            F.sum("_j").cast("bigint").alias("passengers"),
            F.sum("_km").cast("bigint").alias("distance"),
        )
        .select(
            "date",
            F.quarter("date").alias("quarter"),
            F.year("date").alias("year"),
            "rides",
            "passengers",
            "distance",
        )
    )


def _write_changed_days(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(path)
        )

    return write


def run_ridership_stream(
    spark: SparkSession, root: str, out_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Keep a per-day ridership table up to date while tickets stream in.

    Tickets stream; rides, timetable and routes are static. Each micro-batch
    rewrites only the day partitions whose totals changed (dynamic partition
    overwrite), which is idempotent. Runs until the available tickets are
    processed and returns the day table.
    """
    store = Store(spark, root)
    tickets = stream_source(spark, root, "tickets", max_files)
    journeys = J.ticket_journeys(tickets, store.ride_info, store.timetable, store.routes)
    query = (
        ridership_updates(journeys)
        .writeStream.outputMode("update")
        .foreachBatch(_write_changed_days(out_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_day_table(spark, out_path)


def read_day_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(path).select(*DAILY_SCHEMA.fieldNames())


# ---------------------------------------------------------------- delay alerts


def delay_alerts(timetable: DataFrame, threshold_minutes: int = 15) -> DataFrame:
    """One alert per distinct late row (ride, stop, planned and actual arrival).

    Exact repeats collapse; a corrected copy with another actual time is a
    new alert. The deduplication key includes the actual time, so state
    holds one entry per alert and never expires: late rows are never dropped.
    """
    return TT.late_arrivals(timetable, threshold_minutes).dropDuplicates(
        ["ride_id", "station_order", "planned_arrival_time", "actual_arrival_time"]
    )


def run_delay_alert_stream(
    spark: SparkSession, root: str, out_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Append alerts to a Parquet table; the file sink commits exactly once per batch."""
    query = (
        delay_alerts(stream_source(spark, root, "timetable", max_files))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out_path).select(
        "ride_id", "station_order", "planned_arrival_time", "actual_arrival_time", "delay_minutes"
    )


# ---------------------------------------------------------------- timetable ingest


def _accepted_before(spark: SparkSession, accepted_path: str, batch_id: int) -> DataFrame | None:
    """Rows accepted by earlier micro-batches (a replayed batch excludes itself)."""
    try:
        prior = spark.read.parquet(accepted_path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return prior.filter(F.col("batch_id") != batch_id).select(*TIMETABLE_COLUMNS)


def _of_batch_rides(prior: DataFrame, batch: DataFrame) -> DataFrame:
    """The accepted rows of the rides that a micro-batch touches."""
    return prior.join(bounded_broadcast(batch.select("ride_id").distinct()), "ride_id", "left_semi")


def against_accepted(labelled: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Apply the insert path's key rules across micro-batches.

    Rows equal in all six columns to a row already accepted are dropped (the
    store holds them); other rows whose stop key is already accepted fail
    'duplicate_key'.
    """
    if prior is None:
        return labelled
    same = F.lit(True)
    for c in TIMETABLE_COLUMNS:
        same = same & labelled[c].eqNullSafe(prior[c])
    fresh = labelled.join(prior, same, "left_anti")
    keys = prior.select("ride_id", "station_order", F.lit(True).alias("_taken")).distinct()
    flagged = fresh.join(keys, ["ride_id", "station_order"], "left")
    rules = F.when(
        F.col("_taken") & ~F.array_contains("failed_rules", "duplicate_key"),
        F.array_sort(F.array_append("failed_rules", F.lit("duplicate_key"))),
    ).otherwise(F.col("failed_rules"))
    return flagged.withColumn("failed_rules", rules).withColumn(
        "accepted", F.size("failed_rules") == 0
    ).drop("_taken")


def _ingest_batch(store: Store, accepted_path: str, rejected_path: str):
    rides = N.ride_routes(store.ride_info, store.routes_info)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = _accepted_before(spark, accepted_path, batch_id)
        if prior is not None:
            prior = _of_batch_rides(prior, batch).checkpoint(eager=True)
        labelled = TT.ingest_timetable(
            batch, store.ride_info, store.routes_info, rides, store.routes, prior
        ).checkpoint(eager=True)
        labelled = against_accepted(labelled, prior)
        labelled = labelled.withColumn("batch_id", F.lit(batch_id).cast("bigint")).checkpoint(eager=True)
        part = f"batch_id={batch_id}"
        labelled.filter("accepted").select(*TIMETABLE_COLUMNS).write.mode("overwrite").parquet(
            os.path.join(accepted_path, part)
        )
        labelled.filter(~F.col("accepted")).select(*TIMETABLE_COLUMNS, "failed_rules").write.mode(
            "overwrite"
        ).parquet(os.path.join(rejected_path, part))

    return write


def run_timetable_stream_ingest(
    spark: SparkSession, root: str, accepted_path: str, rejected_path: str, checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Run the timetable insert path on each micro-batch of arriving rows.

    Each batch is collapsed, repaired (with the accepted rows of its rides as
    previous stops and peers) and validated; rows already accepted by an earlier batch are dropped and
    rows reusing an accepted stop key fail 'duplicate_key'. Accepted rows go
    to ``accepted_path``, rejected rows with their rules to
    ``rejected_path``, each under a ``batch_id=<n>`` folder that a replay of
    the batch overwrites. Returns accepted and rejected rows with
    ``failed_rules`` and ``accepted``.
    """
    store = Store(spark, root)
    query = (
        stream_source(spark, root, "timetable", max_files)
        .writeStream.foreachBatch(_ingest_batch(store, accepted_path, rejected_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    ok = spark.read.parquet(accepted_path).select(
        *TIMETABLE_COLUMNS, F.array().cast("array<string>").alias("failed_rules"), F.lit(True).alias("accepted")
    )
    bad = spark.read.parquet(rejected_path).select(
        *TIMETABLE_COLUMNS, "failed_rules", F.lit(False).alias("accepted")
    )
    return ok.unionByName(bad)
