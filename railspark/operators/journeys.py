"""Ticket journeys and the ridership measures built on them.

A journey is a ticket with ``start_station_order < end_station_order`` joined
to its ride, to the timetable row at its start stop (which dates it) and to
its route's cumulative distances at both ends. Every matching combination is
one journey, so repeated rows on any side multiply, as an inner join does.

Plan shape (the tickets are the largest table, the timetable the second):

* tickets, rides and timetable are all joined on keys that start with
  ``ride_id``; each is hash-partitioned once by ``ride_id`` and, with the
  recommended session settings, the ``(ride_id, station_order)`` joins and
  the per-(day, ride) partial aggregation reuse that partitioning instead
  of shuffling the tickets again for each key;
* the per-route cumulative distances are joined to the rides, not to the
  tickets: every ride gets its ``(station_order, cum_distance)`` profile
  keyed by ride, which is broadcast only after a bounded size check and
  otherwise shuffled with skew splitting (one route carries a large share of
  the rides);
* daily measures aggregate partially on each task before any shuffle, so
  the busiest day or passenger never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions.columns import day_bounds, service_date
from railspark.operators.joins import bounded_broadcast
from railspark.operators.network import route_distances


def ride_stop_distances(ride_info: DataFrame, routes: DataFrame) -> DataFrame:
    """``(ride_id, station_order, cum_distance)`` for every stop of each ride's route.

    Repeated (route, order) pairs keep one row each, so they multiply
    journeys exactly as a join on the routes rows would.
    """
    dist = bounded_broadcast(
        route_distances(routes).select("route_id", "station_order", "cum_distance")
    )
    rides = ride_info.filter(F.col("route_id").isNotNull()).select("ride_id", "route_id")
    return (
        rides.join(dist, "route_id")
        .select("ride_id", "station_order", "cum_distance")
        .repartition("ride_id")
    )


def planned_between(tickets: DataFrame, timetable: DataFrame, start, end) -> tuple[DataFrame, DataFrame]:
    """The stops planned from day ``start`` to day ``end``, and the tickets of their rides.

    The time range reaches the scan of the timetable. The rides found there are broadcast after a
    size check, so tickets of other rides are dropped where they are read.
    """
    lo, hi = day_bounds(start)[0], day_bounds(end)[1]
    stops = timetable.filter((F.col("planned_arrival_time") >= lo) & (F.col("planned_arrival_time") < hi))
    rides = bounded_broadcast(stops.select("ride_id").distinct())
    return tickets.join(rides, "ride_id", "left_semi"), stops


def ticket_journeys(
    tickets: DataFrame,
    ride_info: DataFrame,
    timetable: DataFrame,
    routes: DataFrame,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """One row per matching journey: ``ticket_id, ride_id, date, distance`` (+ ``extra``).

    ``date`` is the calendar day of the start stop's planned arrival (NULL
    when that time is NULL). ``extra`` names further ticket columns to carry,
    such as ``passenger_id`` or ``price``.
    """
    t = tickets.filter(F.col("start_station_order") < F.col("end_station_order")).select(
        F.col("id").alias("ticket_id"),
        "ride_id",
        "start_station_order",
        "end_station_order",
        *[c for c in extra if c != "stops_travelled"],
    )
    stops = timetable.select(
        "ride_id",
        F.col("station_order").alias("start_station_order"),
        service_date("planned_arrival_time").alias("date"),
    )
    profile = ride_stop_distances(ride_info, routes)
    start = profile.select(
        "ride_id",
        F.col("station_order").alias("start_station_order"),
        F.col("cum_distance").alias("_cum_start"),
    )
    end = profile.select(
        "ride_id",
        F.col("station_order").alias("end_station_order"),
        F.col("cum_distance").alias("_cum_end"),
    )
    joined = (
        t.repartition("ride_id")
        .join(stops.repartition("ride_id"), ["ride_id", "start_station_order"])
        .join(start, ["ride_id", "start_station_order"])
        .join(end, ["ride_id", "end_station_order"])
    )
    derived = {
        "stops_travelled": (F.col("end_station_order") - F.col("start_station_order")).cast("int"),
    }
    return joined.select(
        "ticket_id",
        "ride_id",
        "date",
        (F.col("_cum_end") - F.col("_cum_start")).cast("bigint").alias("distance"),
        *[derived[c].alias(c) if c in derived else F.col(c) for c in extra],
    )


def daily_ridership(journeys: DataFrame) -> DataFrame:
    """Per service day: distinct rides, journeys (``passengers``) and passenger-km.

    Days with a NULL date are dropped. One row per day with a journey.
    """
    return (
        journeys.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count_distinct("ride_id").alias("rides"),
            F.count(F.lit(1)).alias("passengers"),
            F.sum("distance").alias("distance"),
        )
        .select(
            "date",
            F.quarter("date").alias("quarter"),
            F.year("date").alias("year"),
            F.col("rides").cast("bigint").alias("rides"),
            F.col("passengers").cast("bigint").alias("passengers"),
            F.col("distance").cast("bigint").alias("distance"),
        )
    )


def day_totals(journeys: DataFrame, day) -> DataFrame:
    """The three measures for one day; exactly one row, zeros when the day is empty.

    A keyless aggregate always yields one row. The date predicate is applied
    to the journeys, so with a stored timetable it reaches the scan.
    """
    d = F.lit(day).cast("date")
    return (
        journeys.filter(F.col("date") == d)
        .agg(
            F.count_distinct("ride_id").alias("rides"),
            F.count(F.lit(1)).alias("passengers"),
            F.sum("distance").alias("distance"),
        )
        .select(
            d.alias("day"),
            F.col("rides").cast("bigint").alias("rides"),
            F.col("passengers").cast("bigint").alias("passengers"),
            F.coalesce(F.col("distance"), F.lit(0)).cast("bigint").alias("distance"),
        )
    )


def boardings(tickets: DataFrame, ride_info: DataFrame, timetable: DataFrame) -> DataFrame:
    """Tickets joined to their ride and the timetable rows at their start stop.

    No rule on ``start < end`` and no route join: every ticket whose ride and
    start stop exist counts, repeated rows multiplying.
    """
    t = tickets.select(
        F.col("id").alias("ticket_id"),
        "ride_id",
        F.col("start_station_order").alias("station_order"),
        "price",
    )
    rides = ride_info.select("ride_id")
    stops = timetable.select(
        "ride_id", "station_order", service_date("planned_arrival_time").alias("date")
    )
    return (
        t.repartition("ride_id")
        .join(rides.repartition("ride_id"), "ride_id")
        .join(stops.repartition("ride_id"), ["ride_id", "station_order"])
    )


def daily_counts(
    tickets: DataFrame, ride_info: DataFrame, timetable: DataFrame, start, end
) -> DataFrame:
    """Rides and tickets per planned-arrival day within ``[start, end]``."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    return (
        boardings(tickets, ride_info, timetable)
        .filter(F.col("date").between(lo, hi))
        .groupBy("date")
        .agg(
            F.count_distinct("ride_id").cast("bigint").alias("rides"),
            F.count(F.lit(1)).cast("bigint").alias("passengers"),
        )
    )


def daily_revenue(tickets: DataFrame, ride_info: DataFrame, timetable: DataFrame) -> DataFrame:
    """Ticket count and exact revenue per service day (start-stop planned arrival)."""
    return (
        boardings(tickets, ride_info, timetable)
        .filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("tickets"),
            F.sum("price").cast("decimal(20,2)").alias("revenue"),
        )
    )


def route_ridership(journeys: DataFrame, ride_info: DataFrame) -> DataFrame:
    """Journeys, distinct rides and passenger-km per route over the whole history.

    Journeys are first reduced to one row per ride (partial counts), then
    joined to the ride's route: the hot route's rows are pre-aggregated before
    they meet, so the join carries rides, not tickets.
    """
    per_ride = journeys.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("journeys"), F.sum("distance").alias("distance")
    )
    routes = ride_info.select("ride_id", "route_id")
    return (
        per_ride.join(routes, "ride_id")
        .groupBy("route_id")
        .agg(
            F.sum("journeys").cast("bigint").alias("journeys"),
            F.count(F.lit(1)).cast("bigint").alias("rides"),
            F.sum("distance").cast("bigint").alias("distance"),
        )
    )


def passenger_travel_summary(tickets: DataFrame, journeys: DataFrame) -> DataFrame:
    """Tickets, distinct rides, spend and passenger-km per passenger.

    The group-booking desk alone buys about a tenth of all tickets; every
    aggregate here is combinable, so each task pre-aggregates before the
    shuffle and the hot passenger costs one row per task.
    """
    bought = (
        tickets.filter(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("tickets"),
            F.count_distinct("ride_id").cast("bigint").alias("rides"),
            F.sum("price").cast("decimal(20,2)").alias("spend"),
        )
    )
    travelled = (
        journeys.filter(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(F.sum("distance").alias("_km"))
    )
    return bought.join(travelled, "passenger_id", "left").select(
        "passenger_id",
        "tickets",
        "rides",
        "spend",
        F.coalesce(F.col("_km"), F.lit(0)).cast("bigint").alias("distance"),
    )


def approx_distinct_passengers_monthly(journeys: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct passengers per month of travel.

    ``approx_count_distinct`` merges fixed-size sketches, so a month's state
    does not grow with its passengers. ``rsd = 0.01`` keeps the estimate well
    inside a 5% relative error.
    """
    return (
        journeys.filter(F.col("date").isNotNull() & F.col("passenger_id").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.approx_count_distinct("passenger_id", rsd).cast("double").alias("approx_passengers"))
    )


def top_passengers(tickets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` passengers with the most ticket rows (ties broken by id).

    Counting pre-aggregates per task; the final ranking is a top-k over one
    row per passenger, which Spark runs as a bounded per-task heap.
    """
    counts = (
        tickets.filter(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("tickets"))
    )
    top = counts.orderBy(F.col("tickets").desc(), F.col("passenger_id").asc()).limit(k)
    w = Window.orderBy(F.col("tickets").desc(), F.col("passenger_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "passenger_id", "tickets"
    )


def tickets_per_train(trains: DataFrame, ride_info: DataFrame, tickets: DataFrame) -> DataFrame:
    """Ticket rows over all rides of each train; 0 for trains without any.

    Tickets are first counted per ride (pre-aggregated per task), so the hot
    train's join carries one row per ride rather than per ticket.
    """
    per_ride = tickets.groupBy("ride_id").agg(F.count(F.lit(1)).alias("_n"))
    per_train = (
        ride_info.select("ride_id", "train_id")
        .join(per_ride, "ride_id")
        .groupBy("train_id")
        .agg(F.sum("_n").alias("_n"))
    )
    return (
        trains.select(F.col("id").alias("train_id"))
        .join(per_train, "train_id", "left")
        .select("train_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("tickets"))
    )


def segment_mix(journeys: DataFrame, ride_info: DataFrame) -> DataFrame:
    """Journeys and passenger-km per route by the number of stops travelled.

    ``journeys`` must carry ``stops_travelled`` (end minus start stop order).
    Journeys are first counted per (ride, stops travelled), so the hot route
    meets its rides pre-aggregated.
    """
    per_ride = journeys.groupBy("ride_id", "stops_travelled").agg(
        F.count(F.lit(1)).alias("_j"), F.sum("distance").alias("_km")
    )
    return (
        per_ride.join(ride_info.select("ride_id", "route_id"), "ride_id")
        .groupBy("route_id", "stops_travelled")
        .agg(
            F.sum("_j").cast("bigint").alias("journeys"),
            F.sum("_km").cast("bigint").alias("distance"),
        )
    )
