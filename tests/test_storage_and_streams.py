"""Write steps, storage round trips, streaming restarts, approximations and sampling."""

from __future__ import annotations

import collections
import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from railspark.operators import checks as C
from railspark.operators import deletes as D
from railspark.operators import journeys as J
from railspark.operators import sampling as S
from railspark.plans import jobs
from railspark.sources import tables as io
from railspark.sources.schemas import SCHEMAS
from railspark.sources.tables import SchemaMismatch, Store
from railspark.streaming import jobs as ST

from helpers import rows_of


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_typed_read_rejects_drifted_type(spark, scratch):
    path = io.table_path(scratch, "crews")
    spark.createDataFrame([(1, "x")], "id bigint, head_station_id string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        io.read_table(spark, scratch, "crews")


def test_typed_scan_counts(spark, sf001):
    rows = {r["table_name"]: (r["rows"], r["columns"]) for r in jobs.typed_scan(spark, sf001).collect()}
    assert len(rows) == 12
    assert rows["timetable"][1] == 6
    assert rows["tickets"][0] == spark.read.parquet(os.path.join(sf001, "tickets.parquet")).count()


def test_append_keeps_existing_files(spark, sf0001, scratch):
    src = Store(spark, sf0001)
    src.timetable.write.parquet(io.table_path(scratch, "timetable"))
    before = set(os.listdir(io.table_path(scratch, "timetable")))
    batch = src.timetable.limit(5)
    io.append_table(batch, scratch, "timetable")
    after = set(os.listdir(io.table_path(scratch, "timetable")))
    assert before <= after
    out = io.read_table(spark, scratch, "timetable")
    assert out.count() == src.timetable.count() + 5
    assert out.schema == SCHEMAS["timetable"]


def test_materialize_replaces(spark, sf0001, scratch):
    path = os.path.join(scratch, "dist")
    a = jobs.materialize_distances(spark, sf0001, path)
    n = a.count()
    b = jobs.materialize_distances(spark, sf0001, path)
    assert b.count() == n
    assert _sorted(rows_of(b)) == _sorted(rows_of(jobs.route_cumulative_distance(spark, sf0001)))


def test_timetable_by_day_prunes_months(spark, sf001, scratch):
    path = os.path.join(scratch, "tt")
    df = jobs.timetable_by_day(spark, sf001, dt.date(2022, 3, 15), store_path=path)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "arrival_month" in plan
    months = [d for d in os.listdir(path) if d.startswith("arrival_month=")]
    assert len(months) > 12
    assert df.count() == Store(spark, sf001).timetable.filter(
        F.to_date("planned_arrival_time") == F.lit("2022-03-15").cast("date")
    ).count()


def test_write_ridership_report_and_lines(spark, sf0001, scratch):
    out = jobs.write_ridership_report(spark, sf0001, os.path.join(scratch, "report"))
    assert out.count() == jobs.ridership_report(spark, sf0001).count()
    lines = jobs.write_report_lines(spark, sf0001, os.path.join(scratch, "lines"))
    text = spark.read.text(os.path.join(scratch, "lines")).collect()
    assert [r["value"] for r in text] == [r["line"] for r in lines.orderBy("line_no").collect()]


def test_integrity_audit_writes_violations_and_strict_fails(spark, odd, scratch):
    store = Store(spark, odd)
    counts = C.run_integrity_audit(store, os.path.join(scratch, "v1"))
    assert _sorted(rows_of(counts)) == _sorted(rows_of(C.integrity_audit(store)))
    with pytest.raises(C.IntegrityError):
        C.run_integrity_audit(store, os.path.join(scratch, "v2"), strict=True)


def test_every_violating_row_is_written_with_its_key(spark, odd, scratch):
    store = Store(spark, odd)
    C.run_integrity_audit(store, os.path.join(scratch, "v"))
    found = spark.read.parquet(os.path.join(scratch, "v"))

    def keys(rule: str) -> list:
        return sorted(r.row_key for r in found.filter(F.col("rule") == rule).collect())

    tickets = store.tickets.select("id", "ride_id", "price", "start_station_order", "end_station_order").collect()
    rides = {r.ride_id for r in store.ride_info.collect()}
    times = collections.Counter(t.id for t in tickets)
    assert keys("price") == sorted(str(t.id) for t in tickets if t.price is None)
    assert keys("tickets.ride_id") == sorted(str(t.id) for t in tickets if t.ride_id not in rides)
    assert found.filter("table_name = 'tickets' and check = 'unique'").count() == sum(n for n in times.values() if n > 1)
    assert keys("start_before_end") == sorted(str(t.id) for t in tickets if t.start_station_order >= t.end_station_order)


def test_cascade_delete_writes_snapshots(spark, sf0001, scratch):
    store = Store(spark, sf0001)
    ids = store.ride_info.select("train_id").limit(1)
    log_root = os.path.join(scratch, "log")
    out_root = os.path.join(scratch, "after")
    D.audited_delete(store, ids, "ops", dt.datetime(2024, 12, 31, 12), log_root, out_root, threshold=0)
    train = ids.first()["train_id"]
    new = Store(spark, out_root)
    assert new.trains.filter(F.col("id") == train).count() == 0
    assert new.ride_info.filter(F.col("train_id") == train).count() == 0
    gone = store.ride_info.filter(F.col("train_id") == train).select("ride_id")
    assert new.tickets.join(gone, "ride_id").count() == 0
    assert store.tickets.count() == new.tickets.count() + store.tickets.join(gone, "ride_id").count()
    log = spark.read.parquet(io.table_path(log_root, "log_trains"))
    assert log.count() == 1 and log.first()["train_id"] == train


def test_ingest_write_splits_and_reruns(spark, odd, scratch):
    feed = Store(spark, odd).timetable
    a, r = os.path.join(scratch, "ok"), os.path.join(scratch, "bad")
    ok, bad = jobs.write_ingest_timetable(spark, odd, feed, a, r)
    n_ok, n_bad = ok.count(), bad.count()
    assert n_ok + n_bad == feed.distinct().count()
    ok2, bad2 = jobs.write_ingest_timetable(spark, odd, feed, a, r)
    assert (ok2.count(), bad2.count()) == (n_ok, n_bad)


def test_dedupe_write(spark, odd, scratch):
    c, q = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    marked = jobs.write_dedupe_tickets(spark, odd, c, q)
    clean = spark.read.parquet(c)
    assert clean.count() == marked.filter("status = 'kept'").count()
    assert clean.groupBy("id").count().filter("count > 1").count() == 0


def test_ridership_stream_restarts_without_double_counting(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    for name in ("ride_info", "timetable", "routes"):
        shutil.copytree(io.table_path(sf0001, name), io.table_path(src, name)) if os.path.isdir(
            io.table_path(sf0001, name)
        ) else (os.makedirs(src, exist_ok=True), shutil.copy(io.table_path(sf0001, name), io.table_path(src, name)))
    tickets = Store(spark, sf0001).tickets
    tdir = io.table_path(src, "tickets")
    tickets.filter("id % 2 = 0").coalesce(1).write.parquet(tdir)
    out, ck = os.path.join(scratch, "days"), os.path.join(scratch, "ck")
    ST.run_ridership_stream(spark, src, out, ck)
    tickets.filter("id % 2 = 1").coalesce(1).write.mode("append").parquet(tdir)
    result = ST.run_ridership_stream(spark, src, out, ck)
    expected = J.daily_ridership(
        J.ticket_journeys(tickets, *(Store(spark, sf0001)[n] for n in ("ride_info", "timetable", "routes")))
    )
    assert _sorted(rows_of(result)) == _sorted(rows_of(expected))


def test_delay_alerts_stream_matches_batch(spark, odd, scratch):
    out = ST.run_delay_alert_stream(spark, odd, os.path.join(scratch, "a"), os.path.join(scratch, "ck"))
    tt = Store(spark, odd).timetable
    late = tt.filter(F.timestamp_diff("MINUTE", "planned_arrival_time", "actual_arrival_time") >= 15)
    keys = late.select("ride_id", "station_order", "planned_arrival_time", "actual_arrival_time").distinct()
    assert out.count() == keys.count()
    again = ST.run_delay_alert_stream(spark, odd, os.path.join(scratch, "a"), os.path.join(scratch, "ck"))
    assert again.count() == keys.count()


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {r["month"]: r["approx_passengers"] for r in jobs.approx_distinct_passengers_monthly(spark, sf001).collect()}
    s = Store(spark, sf001)
    j = J.ticket_journeys(s.tickets, s.ride_info, s.timetable, s.routes, ("passenger_id",))
    exact = {
        r["month"]: r["n"]
        for r in j.filter("date is not null and passenger_id is not null")
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.count_distinct("passenger_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_delay_quantiles_rank_error(spark, odd):
    s = Store(spark, odd)
    got = {r["route_id"]: r for r in jobs.approx_delay_quantiles(spark, odd).collect()}
    rides = s.ride_info.filter("route_id is not null").select("ride_id", "route_id")
    d = (
        s.timetable.filter("planned_arrival_time is not null and actual_arrival_time is not null")
        .join(rides, "ride_id")
        .select("route_id", (F.timestamp_diff("MICROSECOND", "planned_arrival_time", "actual_arrival_time") / 1e6).alias("d"))
    )
    by_route = {}
    for r in d.collect():
        by_route.setdefault(r["route_id"], []).append(r["d"])
    assert got.keys() == by_route.keys()
    for route, values in by_route.items():
        n = len(values)
        assert got[route]["stops"] == n
        for q, col in ((0.5, "p50_delay_seconds"), (0.95, "p95_delay_seconds")):
            v = got[route][col]
            assert v in values
            share = sum(1 for x in values if x <= v) / n
            assert q - 0.01 - 1 / n <= share and sum(1 for x in values if x < v) / n <= q + 0.01


def test_sample_n_is_stable_across_partitionings(spark, sf001):
    p = Store(spark, sf001).passengers
    a = {r["passenger_id"] for r in S.sample_n(p, "passenger_id", 100, 42).collect()}
    b = {r["passenger_id"] for r in S.sample_n(p.repartition(7), "passenger_id", 100, 42).collect()}
    c = {r["passenger_id"] for r in S.sample_n(p, "passenger_id", 100, 43).collect()}
    assert a == b and len(a) == 100 and a != c
    assert S.sample_n(p, "passenger_id", 10**9, 1).count() == p.count()


def test_sample_per_group_draws_distinct_stations(spark, odd):
    s = Store(spark, odd)
    out = S.route_station_draws(s.routes_info, s.stations, 42)
    again = S.route_station_draws(s.routes_info.repartition(5), s.stations.repartition(3), 42)
    assert _sorted(rows_of(out)) == _sorted(rows_of(again))
    stations = s.stations.select("id").distinct().count()
    k = {
        r["route_id"]: min(r["k"], stations)
        for r in s.routes_info.filter("route_id is not null and count_stations > 0")
        .groupBy("route_id")
        .agg(F.max("count_stations").alias("k"))
        .collect()
    }
    got = {}
    for r in out.collect():
        got.setdefault(r["route_id"], []).append((r["position"], r["station_id"]))
    assert got.keys() == k.keys()
    for route, picks in got.items():
        assert sorted(p for p, _ in picks) == list(range(1, k[route] + 1))
        assert len({sid for _, sid in picks}) == k[route]


def test_manager_chains_statuses(spark, scratch):
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 5), (8, 3)]
    emp = spark.createDataFrame(
        [(i, "a", "b", None, None, 1, m, None, None) for i, m in rows], SCHEMAS["employees"]
    )
    from railspark.operators.staff import manager_chains

    got = {r["employee_id"]: (r["depth"], r["top_manager_id"], r["status"]) for r in manager_chains(emp).collect()}
    assert got == {
        1: (0, 1, "ok"),
        2: (1, 1, "ok"),
        3: (2, 1, "ok"),
        4: (None, None, "broken"),
        5: (None, None, "cycle"),
        6: (None, None, "cycle"),
        7: (None, None, "cycle"),
        8: (3, 1, "ok"),
    }


def test_results_ignore_partition_count(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = rows_of(jobs.ridership_report(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    b = rows_of(jobs.ridership_report(spark, sf001))
    assert _sorted(a) == _sorted(b)


def test_quarter_end_equals_quarter_total(spark, sf001):
    report = jobs.ridership_report(spark, sf001).collect()
    last_day = {}
    for r in report:
        if r["level"] == "day":
            last_day[(r["year"], r["quarter"])] = (r["rides"], r["passengers"], r["distance"])
    for r in report:
        if r["level"] == "quarter":
            assert last_day[(r["year"], r["quarter"])] == (r["rides"], r["passengers"], r["distance"])


def test_command_line_runner_writes_result(spark, sf0001, scratch):
    from railspark.__main__ import main, runnable_jobs

    assert "ridership_report" in runnable_jobs() and "write_ridership_report" not in runnable_jobs()
    out = os.path.join(scratch, "cli")
    main(["daily_ridership", sf0001, out])
    assert _sorted(rows_of(spark.read.parquet(out))) == _sorted(rows_of(jobs.daily_ridership(spark, sf0001)))


def test_stream_ingest_checks_keys_across_batches(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    for name in ("ride_info", "routes_info", "routes"):
        Store(spark, sf0001)[name].write.parquet(io.table_path(src, name))
    tt = Store(spark, sf0001).timetable.distinct()
    first = tt.orderBy("ride_id", "station_order").limit(200)
    tdir = io.table_path(src, "timetable")
    first.coalesce(1).write.parquet(tdir)
    a, r, ck = (os.path.join(scratch, x) for x in ("ok", "bad", "ck"))
    ST.run_timetable_stream_ingest(spark, src, a, r, ck)
    accepted_first = spark.read.parquet(a).count()
    rejected_first = spark.read.parquet(r).count()
    moved = first.withColumn("planned_arrival_time", F.timestamp_add("MINUTE", F.lit(1), "planned_arrival_time"))
    first.unionByName(moved).coalesce(1).write.mode("append").parquet(tdir)
    out = ST.run_timetable_stream_ingest(spark, src, a, r, ck)
    assert spark.read.parquet(a).count() == accepted_first
    second = spark.read.parquet(r).filter("batch_id = 1")
    # Every moved row and every repeat not equal to a stored row is rejected
    # for its key; repeats equal to accepted rows are dropped.
    assert first.count() + rejected_first <= second.count() <= 2 * first.count()
    assert second.filter(F.array_contains("failed_rules", "duplicate_key")).count() == second.count()
    assert out.filter("accepted").count() == accepted_first


def test_absorb_delays_writes_new_snapshot(spark, sf0001, scratch):
    out = os.path.join(scratch, "tt")
    written = jobs.write_absorb_delays(spark, sf0001, out, dt.date(2021, 1, 20))
    assert written.count() == Store(spark, sf0001).timetable.count()
    with pytest.raises(Exception):
        jobs.write_absorb_delays(spark, sf0001, out, dt.date(2021, 1, 20))


def test_restrict_delete_writes_only_trains(spark, sf0001, scratch):
    store = Store(spark, sf0001)
    ids = store.trains.select(F.col("id").alias("train_id"))
    out_root = os.path.join(scratch, "after")
    outcomes = D.delete_trains(store, ids, out_root, "restrict")
    removed = outcomes.filter("outcome = 'removed'").count()
    assert Store(spark, out_root).trains.count() == store.trains.count() - removed
    assert not os.path.exists(io.table_path(out_root, "tickets"))
    blocked = {r["train_id"] for r in outcomes.filter("outcome = 'blocked'").collect()}
    with_rides = {r["train_id"] for r in store.ride_info.select("train_id").distinct().collect()}
    assert blocked == with_rides & {r["id"] for r in store.trains.collect()}
