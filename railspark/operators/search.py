"""Journey search over the planned timetable.

The search goes in rounds: round ``k`` finds the earliest arrival at every station
with at most ``k`` boardings, and only stations that the last round improved are
boarded from in the next one. Rides are stored once as one row each with their
stops, so that a round is a scan without a shuffle. What it compares with are the
arrivals found so far, one number for each station of the network. Stations are a
table of fixed size, so these numbers fit into the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.functions.columns import micros_between
from railspark.operators.joins import bounded_broadcast
from railspark.operators.network import positioned_stops, ride_routes, route_station_at
from railspark.session import scratch_dir

NEVER = 2**63 - 1


def station_stops(timetable: DataFrame, rides: DataFrame, routes: DataFrame, start: dt.datetime) -> DataFrame:
    """One row per ride: ``stops`` with position, station, arrival and departure in microseconds after ``start``.

    Stops without a travel position or without exactly one station, and times
    before ``start``, are left out.
    """
    at = bounded_broadcast(route_station_at(routes))
    stops = positioned_stops(timetable, rides).join(at, ["route_id", "station_order"])
    since = F.lit(start).cast("timestamp_ntz")

    def after(time: str) -> Column:
        micros = micros_between(since, time)
        return F.when(micros >= 0, micros).alias(time.split("_")[1])

    times = after("planned_arrival_time"), after("planned_departure_time")
    rows = stops.select("ride_id", "position", "station_id", *times)
    stop = F.struct("position", "station_id", "arrival", "departure")
    return (
        rows.filter("station_id is not null and (arrival is not null or departure is not null)")
        .groupBy("ride_id")
        .agg(F.collect_set(stop).alias("stops"))
        .select("stops")
    )


def _times(times: dict[int, int], count: int) -> Column:
    """The time of each station by its number, as one constant."""
    return F.split(F.lit(",".join(str(times.get(i, NEVER)) for i in range(count))), ",").cast("array<bigint>")


def earliest_arrivals(
    timetable: DataFrame,
    ride_info: DataFrame,
    routes_info: DataFrame,
    routes: DataFrame,
    origin: int,
    start: dt.datetime,
) -> DataFrame:
    """``station_id, arrival, rides``: the earliest arrival at each station reachable from ``origin`` after ``start``.

    A passenger boards a ride at any stop whose planned departure isn't before the
    arrival there, and leaves it at any later stop whose planned arrival isn't
    before that departure. Changing takes no time. ``rides`` is the fewest boardings with
    which that arrival is possible. The origin has ``start`` and 0 rides.
    """
    spark = timetable.sparkSession
    scratch_dir(spark)
    served = routes.select("station_id").filter("station_id is not null").distinct()
    ids = sorted(r.station_id for r in served.collect())
    if origin not in ids:
        ids.append(origin)
    number = {station: i for i, station in enumerate(ids)}
    known = F.broadcast(spark.createDataFrame(list(number.items()), "station_id bigint, number int"))
    numbered = routes.join(known, "station_id").drop("station_id").withColumnRenamed("number", "station_id")
    rides = station_stops(timetable, ride_routes(ride_info, routes_info), numbered, start).checkpoint()

    arrivals, boardings = {number[origin]: 0}, {number[origin]: 0}
    improved, rounds = dict(arrivals), 0
    while improved:
        rounds += 1
        from_time, best = _times(improved, len(ids)), _times(arrivals, len(ids))
        boarded = F.filter("stops", lambda s: s["departure"] >= F.get(from_time, s["station_id"]))

        def reached(stop: Column) -> Column:
            earlier = F.exists(
                "boarded", lambda b: (b["position"] < stop["position"]) & (b["departure"] <= stop["arrival"])
            )
            return (stop["arrival"] < F.get(best, stop["station_id"])) & earlier

        found = (
            rides.withColumn("boarded", boarded)
            .filter(F.size("boarded") > 0)
            .select(F.explode(F.filter("stops", reached)).alias("s"))
            .groupBy("s.station_id")
            .agg(F.min("s.arrival").alias("arrival"))
        )
        improved = {r.station_id: r.arrival for r in found.collect()}
        arrivals |= improved
        boardings |= dict.fromkeys(improved, rounds)
    rows = [(ids[i], start + dt.timedelta(microseconds=t), boardings[i]) for i, t in arrivals.items()]
    return spark.createDataFrame(rows, "station_id bigint, arrival timestamp_ntz, rides int")
