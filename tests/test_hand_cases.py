"""Small hand-worked cases; all records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from railspark.operators import network
from railspark.operators import timetable as TT
from railspark.operators.checks import json_object_ok
from railspark.sources.schemas import SCHEMAS
from railspark.session import apply_planning_conf
from railspark.sources.tables import SchemaMismatch, verify_stored_schema


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 5, 1, hour, minute)


def test_json_object_with_anything_behind_it_is_refused(spark):
    apply_planning_conf(spark)
    texts = {
        '{"a": 1}': True,
        ' {"a": {"b": [1]}} ': True,
        '{"a": 1} {"b": 2}': False,
        '{"a": 1}}': False,
        '{"a": 1} junk}': False,
        '{"a": 1},"end"': False,
        '{"a":1},"end"] junk': False,
        '{"a":1},0] junk': False,
        '{"a":1}] junk': False,
        '{"a":1},null': False,
        '{"a":1,"a":2}': True,
        "[1]": False,
        "": False,
        None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in rows.select("t", json_object_ok(F.col("t")).alias("ok")).collect()}
    assert got == texts


def test_segments_of_forward_rides_stay_as_they_are(spark):
    rides = spark.createDataFrame([(1, "forward", 6), (2, "reverse", 6)], "ride_id long, direction string, n int")
    segments = spark.createDataFrame(
        [(1, 1, 5, 2), (2, 1, 2, 5), (3, 2, 1, 3)], "ticket_id long, ride_id long, a int, b int"
    )
    found = network.normalize_segments(segments, rides).orderBy("ticket_id").collect()
    assert [(r["start"], r["end"]) for r in found] == [(5, 2), (2, 5), (4, 6)]


def test_one_part_file_of_another_type_is_found(spark, scratch):
    path = os.path.join(scratch, "crews")
    good = spark.range(4).select("id", F.col("id").alias("head_station_id"))
    good.repartition(3).write.parquet(path)
    good.select("id", F.col("head_station_id").cast("int")).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        verify_stored_schema(spark, path, SCHEMAS["crews"], every_file=True)


def test_stored_stop_repairs_a_stop_that_arrives_later(spark):
    schema = SCHEMAS["timetable"]
    rides = spark.createDataFrame([(1, 9, "forward", 3)], "ride_id long, route_id long, direction string, n int")
    routes = spark.createDataFrame(
        [(9, 100 + i, 10, i) for i in (1, 2, 3)],
        "route_id long, station_id long, distance int, station_order int",
    )
    stored = spark.createDataFrame([(1, 1, at(10), at(10, 5), None, None)], schema)
    new = spark.createDataFrame(
        [(1, 2, at(9), at(9, 5), None, None), (1, 1, at(11), at(11, 5), None, None)], schema
    )
    found = TT.repair_timetable(new, rides, routes, stored=stored).orderBy("station_order").collect()
    assert [(r.station_order, r.planned_arrival_time, r.planned_departure_time) for r in found] == [
        (1, at(11), at(11, 5)),
        (2, at(10, 15), at(10, 18)),
    ]
