"""Chained repair and the insert path against a row-by-row Python walk."""

from __future__ import annotations

import collections
import contextlib
import datetime as dt
import io
import os

import pandas as pd
import pytest

from railspark.plans import jobs

from helpers import rows_of

COLS = [
    "ride_id",
    "station_order",
    "planned_arrival_time",
    "planned_departure_time",
    "actual_arrival_time",
    "actual_departure_time",
]
TEN_MIN = 600_000_000


def _load(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _nat(v):
    return None if v is None or pd.isna(v) else pd.Timestamp(v).to_pydatetime()


def _us(t):
    return int(pd.Timestamp(t).value // 1000)


def brute_repair(tt_rows, ride_info, routes_info, routes, peers_rows=None):
    """Walk every ride in travel order, exactly as the rule is stated."""
    direction = {}
    for r in ride_info.itertuples():
        d = None if r.direction is None else str(r.direction).strip().lower()
        direction[r.ride_id] = (
            "forward" if d in ("forward", "прямое") else "reverse" if d in ("reverse", "обратное") else None,
            None if pd.isna(r.route_id) else int(r.route_id),
        )
    counts = collections.defaultdict(list)
    for r in routes_info.itertuples():
        if not pd.isna(r.route_id) and not pd.isna(r.count_stations):
            counts[int(r.route_id)].append(int(r.count_stations))
    length = {k: v[0] for k, v in counts.items() if len(v) == 1}
    st = collections.defaultdict(list)
    for r in routes.itertuples():
        st[(int(r.route_id), int(r.station_order))].append(int(r.station_id))
    station = {k: v[0] for k, v in st.items() if len(v) == 1}

    def pos(ride, order):
        d, route = direction.get(ride, (None, None))
        n = length.get(route)
        if d is None or n is None:
            return None
        return order if d == "forward" else n - order + 1

    def stops_by_ride(rows):
        by = collections.defaultdict(list)
        for row in rows:
            p = pos(row[0], row[1])
            if p is not None:
                by[row[0]].append((p, row))
        return by

    peer_rows = tt_rows if peers_rows is None else peers_rows
    pair_runs = collections.defaultdict(list)
    for ride, stops in stops_by_ride(peer_rows).items():
        route = direction[ride][1]
        at = collections.defaultdict(list)
        for p, row in stops:
            at[p].append(row)
        for p, row in stops:
            if p < 2:
                continue
            for prev in at.get(p - 1, []):
                a, b = station.get((route, prev[1])), station.get((route, row[1]))
                if a is None or b is None or row[2] is None or prev[3] is None:
                    continue
                run = _us(row[2]) - _us(prev[3])
                if run > 0:
                    pair_runs[(a, b)].append((ride, run))

    out = []
    by = stops_by_ride(tt_rows)
    done = set()
    for ride, stops in by.items():
        positions = [p for p, _ in stops]
        if len(positions) != len(set(positions)):
            continue
        done.add(ride)
        route = direction[ride][1]
        d, _ = direction[ride]
        n = length[route]
        prev_pos, prev_dep = None, None
        for p, row in sorted(stops, key=lambda x: x[0]):
            arr, dep = row[2], row[3]
            if p >= 2 and prev_pos is not None and prev_pos == p - 1 and arr is not None and prev_dep is not None and arr < prev_dep:
                prev_order = p - 1 if d == "forward" else n - (p - 1) + 1
                a, b = station.get((route, prev_order)), station.get((route, row[1]))
                runs = [run for r2, run in pair_runs.get((a, b), []) if r2 != ride] if a is not None and b is not None else []
                mean = sum(runs) // len(runs) if runs else TEN_MIN
                arr = prev_dep + dt.timedelta(microseconds=mean)
                if dep is not None and dep <= arr:
                    dep = arr + dt.timedelta(minutes=3)
            out.append((row[0], row[1], arr, dep, row[4], row[5]))
            prev_pos, prev_dep = p, dep
    out.extend(row for row in tt_rows if row[0] not in done)
    return out


def _rows(df):
    return [tuple(_nat(v) if i >= 2 else int(v) for i, v in enumerate(r)) for r in df[COLS].itertuples(index=False)]


def _key(r):
    return tuple((x is None, x if x is not None else 0) for x in r)


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_repair_matches_walk(spark, request, store):
    root = request.getfixturevalue(store)
    tt = _rows(_load(root, "timetable"))
    expected = brute_repair(tt, _load(root, "ride_info"), _load(root, "routes_info"), _load(root, "routes"))
    got = rows_of(jobs.repair_timetable(spark, root))
    assert sorted(got, key=_key) == sorted(expected, key=_key)


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_repair_is_idempotent(spark, request, store, scratch):
    from railspark.operators import network as N
    from railspark.operators import timetable as TT
    from railspark.sources.tables import Store

    root = request.getfixturevalue(store)
    s = Store(spark, root)
    rides = N.ride_routes(s.ride_info, s.routes_info)
    once = TT.repair_timetable(s.timetable, rides, s.routes)
    path = os.path.join(scratch, "once")
    once.write.parquet(path)
    stored = spark.read.parquet(path)
    twice = TT.repair_timetable(stored, rides, s.routes)
    assert sorted(rows_of(twice), key=_key) == sorted(rows_of(stored), key=_key)


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_ingest_rules(spark, request, store):
    root = request.getfixturevalue(store)
    tt = sorted(set(_rows(_load(root, "timetable"))), key=_key)
    ride_info, routes_info = _load(root, "ride_info"), _load(root, "routes_info")
    repaired = brute_repair(tt, ride_info, routes_info, _load(root, "routes"))
    rides = {int(r.ride_id): (None if pd.isna(r.route_id) else int(r.route_id)) for r in ride_info.itertuples()}
    counts = collections.defaultdict(list)
    for r in routes_info.itertuples():
        if not pd.isna(r.route_id) and not pd.isna(r.count_stations):
            counts[int(r.route_id)].append(int(r.count_stations))
    keys = collections.Counter((r[0], r[1]) for r in repaired)
    expected = []
    for r in repaired:
        rules = []
        if r[0] not in rides:
            rules.append("unknown_ride")
        else:
            c = counts.get(rides[r[0]], [])
            if rides[r[0]] is None or len(c) != 1 or not (1 <= r[1] <= c[0]):
                rules.append("stop_not_on_route")
        if keys[(r[0], r[1])] > 1:
            rules.append("duplicate_key")
        if r[2] is not None and r[3] is not None and r[3] <= r[2]:
            rules.append("planned_order")
        if r[4] is not None and r[5] is not None and r[5] <= r[4]:
            rules.append("actual_order")
        expected.append(r + (tuple(sorted(rules)), not rules))
    got = rows_of(jobs.ingest_timetable(spark, root))
    assert sorted(got, key=_key) == sorted(expected, key=_key)
    assert len(got) == len(tt)


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_updated_stops_match_a_walk_of_the_changed_rides(spark, request, store):
    """All changes are entered one after the other; then only rides with a change are repaired."""
    root = request.getfixturevalue(store)
    new = {}
    for change in _load(root, "timetable_changes").sort_values("change_id").itertuples():
        times = new.setdefault((change.ride_id, change.station_order), {})
        times |= {i: t for i, t in ((2, _nat(change.planned_arrival_time)), (3, _nat(change.planned_departure_time))) if t}
    tables = [_load(root, name) for name in ("ride_info", "routes_info", "routes")]
    before = _rows(_load(root, "timetable"))
    updated = [tuple(new.get(row[:2], {}).get(i, v) for i, v in enumerate(row)) for row in before]
    changed = {row[0] for row in before if row[:2] in new}
    touched = [row for row in updated if row[0] in changed]
    repaired = brute_repair(touched, *tables, peers_rows=updated)
    assert sorted(repaired, key=_key) != sorted(touched, key=_key)
    got = rows_of(jobs.update_stops(spark, root))
    assert sorted(got, key=_key) == sorted([*repaired, *(r for r in updated if r[0] not in changed)], key=_key)


@pytest.mark.parametrize("store", ["sf0001", "odd"])
def test_revised_timetable_matches_a_walk(spark, request, store, scratch):
    """Stop by stop, with the mean actual run of each pair of stations; a second revision changes nothing."""
    root = request.getfixturevalue(store)
    places = {(r.ride_id, r.station_order): r.position for r in jobs.travel_position(spark, root).collect()}
    routes = {r.ride_id: r.route_id for r in _load(root, "ride_info").itertuples()}
    stations = collections.defaultdict(list)
    for r in _load(root, "routes").itertuples():
        stations[r.route_id, r.station_order].append(r.station_id)

    def station(row):
        found = stations.get((routes.get(row[0]), row[1]), [])
        return found[0] if len(found) == 1 else None

    by_stop = collections.defaultdict(list)
    for row in set(_rows(_load(root, "timetable"))):
        by_stop[row[0], places[row[:2]]].append(row)
    runs = collections.defaultdict(list)
    for (ride, place), rows in by_stop.items():
        for row in rows if place is not None and place >= 2 else []:
            for before in by_stop.get((ride, place - 1), []):
                pair = station(before), station(row)
                if None not in (*pair, row[4], before[5]) and row[4] > before[5]:
                    runs[pair].append(_us(row[4]) - _us(before[5]))
    repeated = {ride for (ride, place), rows in by_stop.items() if place is None or len(rows) > 1}
    expected, revised = [], {}
    for (ride, place), rows in sorted(by_stop.items(), key=lambda x: (x[0][0], x[0][1] or 0)):
        for row in rows:
            before = by_stop.get((ride, place - 1), [None])[0] if ride not in repeated and place >= 2 else None
            if before and None not in (row[2], row[3], before[3]):
                known = runs.get((station(before), station(row)))
                run = dt.timedelta(microseconds=sum(known) // len(known)) if known else row[2] - before[3]
                arrival = revised[ride, place - 1] + run
                row = (*row[:2], arrival, arrival + (row[3] - row[2]), *row[4:])
            revised[ride, place] = row[3]
            expected.append(row)
    first = jobs.write_revised_timetable(spark, root, os.path.join(scratch, "timetable.parquet"))
    assert sorted(rows_of(first), key=_key) == sorted(expected, key=_key)

    from railspark.operators import network as N
    from railspark.operators import timetable as TT
    from railspark.sources.tables import Store

    s = Store(spark, root)
    again = TT.revise_timetable(first, N.ride_routes(s.ride_info, s.routes_info), s.routes)
    assert sorted(rows_of(again), key=_key) == sorted(expected, key=_key)


def test_the_task_that_folds_rides_holds_few_sorted_or_grouped_tables(spark):
    """Each of them keeps its memory until the task ends."""
    from railspark.operators import timetable as TT

    def at(minute):
        return dt.datetime(2024, 5, 1, 8) + dt.timedelta(minutes=minute)

    # Two rides over three stops; the change sends the first one off from its second stop after it reached the third.
    rows = [(ride, k, at(20 * k + ride), at(20 * k + ride + 5), None, None) for ride in (1, 2) for k in (1, 2, 3)]
    times = "planned_arrival_time timestamp_ntz, planned_departure_time timestamp_ntz"
    stop = f"ride_id bigint, station_order int, {times}"
    timetable = spark.createDataFrame(
        rows, f"{stop}, actual_arrival_time timestamp_ntz, actual_departure_time timestamp_ntz"
    )
    changes = spark.createDataFrame([(1, 2, None, at(70))], stop)
    rides = spark.createDataFrame(
        [(1, 7, "forward", 3), (2, 7, "forward", 3)], "ride_id bigint, route_id bigint, direction string, n int"
    )
    routes = spark.createDataFrame(
        [(7, k, 100 + k) for k in (1, 2, 3)], "route_id bigint, station_order int, station_id bigint"
    )
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    plan = io.StringIO()
    try:
        spark.conf.set(threshold, "-1")
        updated = TT.update_stops(timetable, changes, rides, routes)
        with contextlib.redirect_stdout(plan):
            updated.explain()
        got = {(r.ride_id, r.station_order): (r.planned_arrival_time, r.planned_departure_time) for r in updated.collect()}
    finally:
        spark.conf.set(threshold, before)

    expected = {row[:2]: row[2:4] for row in rows} | {(1, 2): (at(41), at(70)), (1, 3): (at(85), at(88))}
    assert got == expected
    lines = plan.getvalue().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    fold = next(i for i, line in enumerate(lines) if "Generate inline" in line)
    held, shuffled = 0, None
    for line, d in zip(lines[fold + 1 :], depth[fold + 1 :]):
        if d <= depth[fold]:
            break
        if shuffled is None or d <= shuffled:
            shuffled = d if "Exchange" in line else None
            held += shuffled is None and ("Sort [" in line or "Aggregate(" in line)
    assert 1 <= held <= 5, plan.getvalue()
