"""Hand-worked results on the golden store."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from railspark.operators import checks as C
from railspark.operators import deletes as D
from railspark.operators import keys as K
from railspark.operators import network as N
from railspark.operators import timetable as TT
from railspark.plans import jobs
from railspark.sources.schemas import SCHEMAS
from railspark.sources.tables import Store

from golden import golden_root

D_ = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def groot(spark, tmp_path_factory):
    return golden_root(spark, str(tmp_path_factory.mktemp("golden")))


def test_ridership_report(spark, groot):
    rows = [tuple(r) for r in jobs.ridership_report(spark, groot).collect()]
    assert rows == [
        ("day", D_(2022, 12, 30), 4, 2022, 1, 2, 140),
        ("day", D_(2022, 12, 31), 4, 2022, 2, 3, 200),
        ("quarter", None, 4, 2022, 2, 3, 200),
        ("year", None, None, 2022, 2, 3, 200),
        ("day", D_(2023, 1, 2), 1, 2023, 1, 1, 100),
        ("day", D_(2023, 1, 4), 1, 2023, 2, 2, 160),
        ("quarter", None, 1, 2023, 2, 2, 160),
        ("year", None, None, 2023, 2, 2, 160),
        ("day", D_(2024, 1, 10), 1, 2024, 1, 1, 25),
        ("quarter", None, 1, 2024, 1, 1, 25),
        ("year", None, None, 2024, 1, 1, 25),
        ("total", None, None, None, 5, 6, 385),
    ]


def test_calendar_report_fills_empty_days(spark, groot):
    rows = jobs.calendar_report(spark, groot, D_(2022, 12, 30), D_(2023, 1, 4)).collect()
    days = {r["date"]: (r["rides"], r["passengers"], r["distance"]) for r in rows if r["level"] == "day"}
    assert len(days) == 6
    assert days[D_(2023, 1, 1)] == (0, 0, 0)
    assert days[D_(2023, 1, 3)] == (1, 1, 100)
    assert sum(1 for r in rows if r["level"] == "quarter") == 2
    assert sum(1 for r in rows if r["level"] == "year") == 2
    assert not any(r["level"] == "total" for r in rows)


def test_calendar_report_empty_range(spark, groot):
    assert jobs.calendar_report(spark, groot, D_(2023, 1, 4), D_(2023, 1, 1)).count() == 0


def test_active_day_report_is_report_without_total(spark, groot):
    active = {tuple(r) for r in jobs.active_day_report(spark, groot, D_(2022, 12, 30), D_(2024, 1, 10)).collect()}
    full = {tuple(r) for r in jobs.ridership_report(spark, groot).collect() if r["level"] != "total"}
    assert active == full


def test_report_lines_format(spark, groot):
    lines = [r["line"] for r in jobs.report_lines(spark, groot).orderBy("line_no").collect()]
    assert lines[0] == "     2022-12-30 |               2 |               1 |             140"
    assert lines[2] == "Q4         |          3 |               2 |             200"
    assert lines[3] == "Y2022      |               3 |          2 |             200"


def test_empty_input_gives_one_null_total(spark, groot):
    daily = jobs._daily(Store(spark, groot)).filter(F.lit(False))
    from railspark.plans import reports as R

    rows = R.ridership_report(daily).collect()
    assert [tuple(r) for r in rows] == [("total", None, None, None, None, None, None)]


def test_absorb_delays_changes_only_the_late_stop(spark, groot):
    tt = Store(spark, groot).timetable
    out = {(r["ride_id"], r["station_order"]): r for r in TT.absorb_delays(tt, D_(2023, 1, 4)).collect()}
    assert out[(3, 2)]["planned_arrival_time"] == T(2023, 1, 4, 8, 52)
    assert out[(3, 2)]["planned_departure_time"] == T(2023, 1, 4, 8, 57)
    assert out[(3, 1)]["planned_arrival_time"] == T(2023, 1, 4, 8, 0)
    assert out[(1, 1)]["planned_arrival_time"] == T(2022, 12, 30, 23, 40)


def _batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["timetable"])


def test_repair_chains_with_peer_means(spark, groot):
    s = Store(spark, groot)
    rides = spark.createDataFrame([(5, 1, 1, 1, "forward")], SCHEMAS["ride_info"]).unionByName(s.ride_info)
    d = dt.date(2023, 3, 1)
    def at(h, m, sec=0):
        return T(d.year, d.month, d.day, h, m, sec)

    batch = _batch(
        spark,
        [
            (5, 1, at(10, 0), at(10, 5), None, None),
            (5, 2, at(9, 0), at(9, 5), None, None),
            (5, 3, at(10, 20), at(10, 25), None, None),
        ],
    )
    routes_rides = N.ride_routes(rides, s.routes_info)
    out = TT.repair_timetable(batch, routes_rides, s.routes, peers=s.timetable.unionByName(batch))
    got = {r["station_order"]: (r["planned_arrival_time"], r["planned_departure_time"]) for r in out.collect()}
    assert got[1] == (at(10, 0), at(10, 5))
    assert got[2] == (at(10, 30), at(10, 33))
    assert got[3] == (at(11, 5, 30), at(11, 8, 30))


def test_repair_route_scope(spark, groot):
    s = Store(spark, groot)
    rides = spark.createDataFrame([(5, 1, 1, 1, "forward")], SCHEMAS["ride_info"]).unionByName(s.ride_info)
    d = dt.date(2023, 3, 1)

    def at(h, m):
        return T(d.year, d.month, d.day, h, m)

    batch = _batch(
        spark,
        [
            (5, 1, at(10, 0), at(10, 5), None, None),
            (5, 2, at(9, 0), at(9, 5), None, None),
            (5, 3, at(10, 20), at(10, 25), None, None),
        ],
    )
    out = TT.repair_timetable(
        batch, N.ride_routes(rides, s.routes_info), s.routes, peers=s.timetable.unionByName(batch), scope="route"
    )
    got = {r["station_order"]: (r["planned_arrival_time"], r["planned_departure_time"]) for r in out.collect()}
    assert got[2] == (at(10, 30), at(10, 33))
    assert got[3] == (at(10, 58), at(11, 1))


def test_repair_without_peers_uses_ten_minutes(spark, groot):
    s = Store(spark, groot)
    rides = spark.createDataFrame([(6, 5, 1, 2, "reverse")], SCHEMAS["ride_info"]).unionByName(s.ride_info)
    d = dt.date(2023, 3, 2)
    def at(h, m):
        return T(d.year, d.month, d.day, h, m)

    batch = _batch(spark, [(6, 2, at(10, 0), at(10, 5), None, None), (6, 1, at(9, 0), at(9, 5), None, None)])
    out = TT.repair_timetable(batch, N.ride_routes(rides, s.routes_info), s.routes, peers=s.timetable.unionByName(batch))
    got = {r["station_order"]: (r["planned_arrival_time"], r["planned_departure_time"]) for r in out.collect()}
    assert got[1] == (at(10, 15), at(10, 18))
    assert got[2] == (at(10, 0), at(10, 5))


def test_fill_route_ids_fills_gaps_first(spark, groot):
    s = Store(spark, groot)
    batch = spark.createDataFrame([(None, 4), (None, 2), (None, None)], SCHEMAS["routes_info"])
    out = K.fill_route_ids(batch, K.used_route_ids(s.routes_info, s.ride_info))
    assert sorted((r["route_id"], r["count_stations"]) for r in out.collect()) == [(3, 2), (4, 4), (6, None)]


def test_assign_serial_ids_continue_above_max(spark, groot):
    s = Store(spark, groot)
    batch = spark.createDataFrame([(None, 4), (None, 2), (None, None)], SCHEMAS["routes_info"]).repartition(3)
    out = K.assign_serial_ids(batch, s.routes_info)
    assert sorted((r["route_id"], r["count_stations"]) for r in out.collect()) == [(6, 2), (7, 4), (8, None)]


def test_audit_counts_before_cascade(spark, groot):
    s = Store(spark, groot)
    ids = spark.createDataFrame([(1,), (2,)], "train_id bigint")
    rows = D.audit_rows(s, ids, "ops", T(2024, 12, 31, 12, 0), threshold=2).collect()
    assert [(r["id"], r["train_id"], r["count_deleted_tickets"]) for r in rows] == [(1, 1, 4)]


def test_restrict_blocks_trains_with_rides(spark, groot):
    s = Store(spark, groot)
    ids = spark.createDataFrame([(1,), (3,), (99,)], "train_id bigint")
    out = {r["train_id"]: r["outcome"] for r in D.delete_outcomes(s, ids, "restrict").collect()}
    assert out == {1: "blocked", 3: "removed"}


def test_stop_check_accepts_only_stops_on_route(spark, groot):
    s = Store(spark, groot)
    batch = _batch(spark, [(3, k, None, None, None, None) for k in (0, 2, 3, 100)])
    bad = C.stop_on_route_reason(batch, s.ride_info, s.routes_info).filter(F.col("reason").isNull())
    assert [r["station_order"] for r in bad.collect()] == [2]


def test_ticket_prices_are_exact(spark, groot):
    rows = jobs.daily_revenue(spark, groot).collect()
    assert sum(r["revenue"] for r in rows) == decimal.Decimal("600.00")
