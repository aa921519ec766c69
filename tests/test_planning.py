"""Journey search, reseating and roster conflicts against plain versions on small random tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from railspark.operators import roster, search
from railspark.operators.seating import reseat_double_bookings
from railspark.sources.schemas import SCHEMAS

START = dt.datetime(2024, 5, 1)


def minute(n: int | None) -> dt.datetime | None:
    return None if n is None else START + dt.timedelta(minutes=n)


def plain_search(stops: dict[int, list[tuple]], origin: int) -> dict[int, tuple]:
    """Earliest arrivals with at most 1, 2, ... boardings until nothing changes; stops are (position, station, arr, dep)."""
    best, rounds = {origin: (0, 0)}, 0
    while True:
        rounds += 1
        new = dict(best)
        for ride in stops.values():
            for p, station, _, departure in ride:
                if departure is None or station not in best or departure < best[station][0]:
                    continue
                for q, other, arrival, _ in ride:
                    if q > p and arrival is not None and arrival >= departure and arrival < new.get(other, (1e9,))[0]:
                        new[other] = arrival, rounds
        if new == best:
            return best
        best = new


@pytest.mark.parametrize("seed", range(4))
def test_earliest_arrivals_match_a_plain_search(spark, seed):
    rnd = random.Random(seed)
    routes = {r: rnd.sample(range(1, 16), rnd.randint(2, 6)) for r in range(1, 9)}
    rides, timetable, stops = [], [], {}
    for ride in range(1, 31):
        route, direction = rnd.choice(list(routes)), rnd.choice(["forward", " Reverse", "forward", "sideways"])
        rides.append((ride, route, None, None, direction))
        n, time = len(routes[route]), rnd.randint(-100, 600)
        stops[ride] = []
        for position in range(1, n + 1):
            order = position if "f" in direction else n - position + 1
            arrival, departure = time, time + rnd.randint(-3, 5)
            time = departure + rnd.randint(-2, 40)
            arrival, departure = (None if rnd.random() < 0.05 else t for t in (arrival, departure))
            rows = [(ride, order, minute(arrival), minute(departure), None, None)] * rnd.choice([1, 1, 2])
            timetable += rows
            if direction != "sideways":
                keep = [t if t is not None and t >= 0 else None for t in (arrival, departure)]
                stops[ride].append((position, routes[route][order - 1], *keep))
    frames = [
        spark.createDataFrame(timetable, SCHEMAS["timetable"]),
        spark.createDataFrame(rides, SCHEMAS["ride_info"]),
        spark.createDataFrame([(r, len(s)) for r, s in routes.items()], SCHEMAS["routes_info"]),
        spark.createDataFrame([(r, s, 5, i) for r, p in routes.items() for i, s in enumerate(p, 1)], SCHEMAS["routes"]),
    ]
    for origin in (1, 99):
        got = {r.station_id: (r.arrival, r.rides) for r in search.earliest_arrivals(*frames, origin, START).collect()}
        assert got == {s: (minute(t), k) for s, (t, k) in plain_search(stops, origin).items()}


def plain_seats(tickets: list[tuple], seats: dict[int, list[tuple]]) -> list[tuple]:
    """Tickets one after the other; every seat is tried in order."""
    nulls_last = [(tuple((v is None, v or 0) for v in t), t) for t in set(tickets) if t[4] < t[5]]
    order, taken, out, rest = [t for _, t in sorted(nulls_last)], [], [], []

    def free(ride, seat, start, end):
        return not any(r == ride and x == seat and start < e and s < end for r, x, s, e in taken)

    for t in order:
        ride, seat, start, end = t[3], (t[1], t[2]), t[4], t[5]
        if seat in seats.get(ride, []) and free(ride, seat, start, end):
            taken.append((ride, seat, start, end))
            out.append((t[0], ride, start, end, *seat, "kept"))
        else:
            rest.append(t)
    for t in rest:
        ride, start, end = t[3], t[4], t[5]
        seat = next((s for s in seats.get(ride, []) if free(ride, s, start, end)), None)
        if seat:
            taken.append((ride, seat, start, end))
        out.append((t[0], ride, start, end, *(seat or (None, None)), "moved" if seat else "unseated"))
    return out


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_reseating_matches_a_plain_loop(spark, broadcast_rows):
    rnd = random.Random(7)
    types, wagons = [(1, "a", 2), (2, "b", 1), (3, "none", 0)], [(i, 1 + i % 3) for i in range(6)] + [(9, 8)]
    trains = [(1, "x", 1, 1, [0, 1, None, 3]), (2, "y", 1, 1, [2, 9]), (3, "z", 1, 1, [4, 4]), (4, "w", 1, 1, None)]
    rides = [(r, 1, 1, rnd.choice([1, 2, 3, 4, 5, None]), "forward") for r in range(1, 15)]
    capacity = {i: dict((t[0], t[2]) for t in types).get(k, 0) for i, k in wagons}
    consists = {t[0]: [(n, s) for n, w in enumerate(t[4] or [], 1) for s in range(1, capacity.get(w, 0) + 1)] for t in trains}
    tickets = []
    for i in range(500):
        start = rnd.randint(0, 5)
        seat = rnd.choice([None, 1, 1, 2, 3, 4]), rnd.choice([None, 1, 1, 2, 2, 9])
        tickets.append((i // 2 + i % 3, *seat, rnd.randint(1, 16), start, start + rnd.randint(-1, 4), rnd.choice([None, 3]), None))
    tickets += tickets[:40]
    spark.conf.set("railspark.broadcast.maxRows", broadcast_rows)
    try:
        frames = zip(("tickets", "ride_info", "trains", "wagons", "wagon_types"), (tickets, rides, trains, wagons, types))
        got = reseat_double_bookings(*[spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames]).collect()
    finally:
        spark.conf.unset("railspark.broadcast.maxRows")
    wanted = plain_seats(tickets, {r[0]: consists.get(r[3], []) for r in rides})
    assert sorted(map(tuple, got), key=repr) == sorted(wanted, key=repr)
    assert {r.status for r in got} == {"kept", "moved", "unseated"}


def test_no_conflict_between_touching_rides(spark):
    rides = [(i, 1, None, 5, "forward") for i in range(1, 6)]
    spans = {1: (0, 10), 2: (10, 20), 3: (20_000, 40_000), 4: (25_000, 40_000), 5: (40_000, 40_000)}
    stops = [(r, k, minute(t) if k else None, None if k else minute(t), None, None) for r, s in spans.items() for k, t in enumerate(s)]
    frames = spark.createDataFrame(rides, SCHEMAS["ride_info"]), spark.createDataFrame(stops, SCHEMAS["timetable"])
    got = [tuple(r) for r in roster.roster_conflicts(*frames).collect()]
    assert got == [("train", 5, minute(25_000), minute(40_000), 2, 2)]
