"""Train deletes with restrict or cascade semantics and the deletion audit log.

Requested ids may be any set, so they are joined, never inlined as literals.
Counts per train are pre-aggregated per ride before meeting the trains, so
a train with a large share of all rides costs one row per ride.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.operators.joins import bounded_broadcast
from railspark.operators.keys import dense_positions, max_key
from railspark.sources.schemas import SCHEMAS
from railspark.sources.tables import Store, conform, table_path


def _requested(store: Store, ids: DataFrame) -> DataFrame:
    """Distinct requested train ids that exist, with their stored number."""
    wanted = ids.select(F.col("train_id").cast("bigint").alias("train_id")).distinct()
    trains = store.trains.select(F.col("id").alias("train_id"), "train_number")
    return trains.join(wanted, "train_id", "left_semi")


def _ride_counts(store: Store, ids: DataFrame) -> DataFrame:
    """Per requested ride: its train, ticket rows and timetable rows."""
    rides = store.ride_info.select("ride_id", "train_id").join(
        _requested(store, ids).select("train_id"), "train_id", "left_semi"
    )
    wanted = bounded_broadcast(rides.select("ride_id"))
    tickets, stops = (
        store[table].join(wanted, "ride_id", "left_semi").groupBy("ride_id").agg(F.count(F.lit(1)).alias(name))
        for table, name in (("tickets", "_tickets"), ("timetable", "_stops"))
    )
    return (
        rides.join(tickets, "ride_id", "left")
        .join(stops, "ride_id", "left")
        .select(
            "ride_id",
            "train_id",
            F.coalesce("_tickets", F.lit(0)).alias("_tickets"),
            F.coalesce("_stops", F.lit(0)).alias("_stops"),
        )
    )


def delete_outcomes(store: Store, ids: DataFrame, mode: str = "restrict") -> DataFrame:
    """``train_id, outcome, rides, tickets, stops`` per requested, existing train.

    ``restrict`` blocks trains that still have rides; ``cascade`` removes
    every requested train together with its rides, tickets and stops.
    """
    if mode not in ("restrict", "cascade"):
        raise ValueError("mode must be 'restrict' or 'cascade'")
    per_train = _ride_counts(store, ids).groupBy("train_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("_tickets").alias("tickets"),
        F.sum("_stops").alias("stops"),
    )
    out = _requested(store, ids).select("train_id").join(per_train, "train_id", "left").select(
        "train_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rides", "tickets", "stops")],
    )
    if mode == "restrict":
        outcome = F.when(F.col("rides") > 0, F.lit("blocked")).otherwise(F.lit("removed"))
    else:
        outcome = F.lit("removed")
    return out.select("train_id", outcome.alias("outcome"), "rides", "tickets", "stops")


def audit_rows(
    store: Store, ids: DataFrame, author: str | None = None, at=None, threshold: int = 300, first_id: int = 1
) -> DataFrame:
    """Deletion-log rows for requested trains with more than ``threshold`` tickets.

    Tickets are counted over all rides of the train before anything is
    removed. Log ids run ``first_id, first_id + 1, ...`` by train id.
    ``author`` defaults to the session's current user and ``at`` to the
    local timestamp at run time.
    """
    per_train = _ride_counts(store, ids).groupBy("train_id").agg(
        F.sum("_tickets").alias("count_deleted_tickets")
    )
    heavy = (
        _requested(store, ids)
        .join(per_train, "train_id")
        .filter(F.col("count_deleted_tickets") > threshold)
    )
    numbered = dense_positions(heavy, [F.col("train_id").asc()], "_pos")
    return numbered.select(
        (F.col("_pos") + first_id).cast("bigint").alias("id"),
        "train_id",
        "train_number",
        F.col("count_deleted_tickets").cast("bigint").alias("count_deleted_tickets"),
        (F.current_user() if author is None else F.lit(author)).alias("author"),
        (F.localtimestamp() if at is None else F.lit(at)).cast("timestamp_ntz").alias("data_of_change"),
    )


def write_deletes(store: Store, outcomes: DataFrame, out_root: str, mode: str) -> None:
    """Write new snapshots without the removed trains (and, on cascade, their rows).

    New folders under ``out_root``; inputs are never touched.
    """
    removed = outcomes.filter(F.col("outcome") == "removed").select(F.col("train_id"))
    trains = store.trains.join(removed.withColumnRenamed("train_id", "id"), "id", "left_anti")
    trains.write.mode("errorifexists").parquet(table_path(out_root, "trains"))
    if mode == "cascade":
        gone_rides = store.ride_info.join(removed, "train_id", "left_semi").select("ride_id")
        rides = store.ride_info.join(removed, "train_id", "left_anti")
        rides.write.mode("errorifexists").parquet(table_path(out_root, "ride_info"))
        for name in ("tickets", "timetable"):
            kept = store[name].join(gone_rides, "ride_id", "left_anti")
            kept.write.mode("errorifexists").parquet(table_path(out_root, name))


def delete_trains(store: Store, ids: DataFrame, out_root: str, mode: str = "restrict") -> DataFrame:
    """Compute outcomes, write the new snapshots and return the outcomes."""
    outcomes = delete_outcomes(store, ids, mode)
    outcomes.write.mode("errorifexists").parquet(os.path.join(out_root, "_outcomes"))
    written = store.spark.read.parquet(os.path.join(out_root, "_outcomes"))
    write_deletes(store, written, out_root, mode)
    return written


def audited_delete(
    store: Store,
    ids: DataFrame,
    author: str | None,
    at,
    log_root: str,
    out_root: str,
    threshold: int = 300,
) -> DataFrame:
    """Append audit rows to the deletion log, then cascade-delete the trains.

    The log is written first: if the delete fails, the audit rows already
    describe what was requested. Log ids continue after the log's largest id.
    """
    log_path = table_path(log_root, "log_trains")
    try:
        existing = store.spark.read.schema(SCHEMAS["log_trains"]).parquet(log_path)
        first = max_key(existing, "id").first()["max_key"] + 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        first = 1
    rows = audit_rows(store, ids, author, at, threshold, first)
    conform(rows, "log_trains").write.mode("append").parquet(log_path)
    delete_trains(store, ids, out_root, "cascade")
    return store.spark.read.parquet(log_path)
