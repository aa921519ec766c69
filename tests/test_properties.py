"""Properties: plan shape, report agreement, idempotence, time-zone independence."""

from __future__ import annotations

import datetime as dt

import pytest

from railspark.operators import timetable as TT
from railspark.plans import jobs
from railspark.sources.tables import Store

from helpers import rows_of

FACT_JOBS = [
    "ticket_distance",
    "daily_ridership",
    "ridership_report",
    "daily_counts",
    "daily_revenue",
    "route_ridership",
    "passenger_travel_summary",
    "tickets_per_train",
    "check_unique",
    "check_foreign_keys",
    "check_ticket_seat",
    "check_stop_on_route",
    "adjacent_stops",
    "leg_run_time",
    "repair_timetable",
    "ingest_timetable",
    "dedupe_tickets",
    "double_booked_seats",
    "leg_load",
    "seat_occupancy",
    "seat_inventory",
    "station_departures_daily",
    "approx_delay_quantiles",
    "delay_propagation",
]

SLOW_PATHS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRINGS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", FACT_JOBS)
def test_plan_has_no_python_or_pairing(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in SLOW_PATHS + PAIRINGS:
        assert marker not in plan, (name, marker)


def test_fact_join_has_no_single_partition_window(spark, sf0001):
    plan = jobs.daily_ridership(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_calendar_and_active_reports_agree_on_active_days(spark, sf001):
    start, end = dt.date(2022, 1, 1), dt.date(2022, 12, 31)
    dense = {r["date"]: tuple(r) for r in jobs.calendar_report(spark, sf001, start, end).collect() if r["level"] == "day"}
    active = [tuple(r) for r in jobs.active_day_report(spark, sf001, start, end).collect()]
    for row in active:
        if row[0] == "day":
            assert dense[row[1]] == row
    dense_totals = sorted(
        (tuple(r) for r in jobs.calendar_report(spark, sf001, start, end).collect() if r["level"] != "day"),
        key=str,
    )
    assert dense_totals == sorted((r for r in active if r[0] != "day"), key=str)


def test_absorb_delays_is_idempotent(spark, odd, scratch):
    tt = Store(spark, odd).timetable
    day = dt.date(2023, 4, 16)
    once = TT.absorb_delays(tt, day)
    path = scratch + "/once"
    once.write.parquet(path)
    stored = spark.read.parquet(path)
    assert _sorted(rows_of(TT.absorb_delays(stored, day))) == _sorted(rows_of(stored))
    assert TT.delayed_stops(stored, day).count() == 0


def test_results_ignore_session_time_zone(spark, sf001):
    before = _sorted(rows_of(jobs.ridership_report(spark, sf001)))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Novosibirsk")
    try:
        after = _sorted(rows_of(jobs.ridership_report(spark, sf001)))
        delays = _sorted(rows_of(jobs.delay_summary_daily(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert delays == _sorted(rows_of(jobs.delay_summary_daily(spark, sf001)))


def test_fill_route_ids_never_reuse(spark, odd):
    s = Store(spark, odd)
    new = {r["route_id"] for r in jobs.fill_route_ids(spark, odd).collect()}
    used = {r["route_id"] for r in jobs.used_route_ids(spark, odd).collect()}
    assert len(new) == s.routes_info.filter("route_id is null").count()
    assert not (new & used)
    assert min(new) >= 1
