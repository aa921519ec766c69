"""Trains and crews planned on several rides at once.

Rides become events, one more ride under way at their start and one less at their
end, and the running number of rides tells where periods begin and end. A busy train
may have a large share of all rides, so running values are taken in slices of
a week each, and every slice starts from what the slices before it came to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions.columns import seconds_between
from railspark.operators.joins import bounded_broadcast
from railspark.operators.network import ride_routes, route_station_at

RESOURCE = ["resource", "resource_id"]
SLICE_DAYS = 7


def ride_spans(timetable: DataFrame) -> DataFrame:
    """``ride_id, span_start, span_end``: from the first planned departure to the last planned arrival.

    Rides that lack either, or that end no later than they start, are left out.
    """
    spans = timetable.groupBy("ride_id").agg(
        F.min("planned_departure_time").alias("span_start"), F.max("planned_arrival_time").alias("span_end")
    )
    return spans.filter("span_end > span_start")


def week(time: str) -> Column:
    return F.floor(F.datediff(F.col(time), F.lit("1970-01-01")) / SLICE_DAYS)


def running(
    events: DataFrame,
    by: list[str],
    value: Column,
    total: Callable[[Column], Column],
    name: str,
    order: tuple[str, ...] = ("time",),
    last: int = 0,
) -> DataFrame:
    """Add ``total`` of ``value`` over the events with the same ``by`` up to each one, in ``order``.

    ``total`` is ``F.sum`` or ``F.max``. ``slice`` must follow the order. With ``last=-1`` the
    event itself doesn't count.
    """
    rows = events.withColumn("_value", value)
    before = Window.partitionBy(by).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(*by, "slice").agg(total(F.col("_value")).alias("_own"))
    slices = slices.select(*by, "slice", total(F.col("_own")).over(before).alias("_before"))
    so_far = Window.partitionBy(*by, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    joined = rows.join(slices, [*by, "slice"]).withColumn("_here", total(F.col("_value")).over(so_far))
    both = F.array("_before", "_here")
    merged = F.array_max(both) if total is F.max else F.coalesce("_before", F.lit(0)) + F.coalesce("_here", F.lit(0))
    return joined.withColumn(name, merged).drop("_value", "_before", "_here")


def roster_conflicts(ride_info: DataFrame, timetable: DataFrame) -> DataFrame:
    """``resource, resource_id, period_start, period_end, rides, peak`` of all conflict periods.

    A conflict period is a longest unbroken stretch of time in which a train or crew has at
    least two rides under way. ``rides`` counts the rides under way at some moment of it, ``peak``
    the most at one moment. A ride that starts when another one ends is no conflict.
    """
    spans = ride_info.join(ride_spans(timetable), "ride_id")
    kinds = [F.struct(F.lit(r).alias("resource"), F.col(f"{r}_id").alias("resource_id")) for r in ("train", "crew")]
    ends = F.array(
        F.struct(F.col("span_start").alias("time"), F.lit(1).alias("starts"), F.lit(1).alias("change")),
        F.struct(F.col("span_end").alias("time"), F.lit(0).alias("starts"), F.lit(-1).alias("change")),
    )
    rides = spans.select("span_start", "span_end", F.explode(F.array(*kinds)).alias("r")).filter("r.resource_id is not null")
    events = (
        rides.select("r.*", F.explode(ends).alias("e"))
        .select(*RESOURCE, "e.*")
        .groupBy(*RESOURCE, "time")
        .agg(F.sum("starts").alias("starts"), F.sum("change").alias("change"))
        .withColumn("slice", week("time"))
    )
    events = running(events, RESOURCE, F.col("change"), F.sum, "under_way")
    before = F.col("under_way") - F.col("change")
    opens, goes_on = (before < 2) & (F.col("under_way") >= 2), F.col("under_way") >= 2
    events = running(events, RESOURCE, F.when(opens, F.col("time")), F.max, "period_start")
    return (
        events.filter(goes_on | (before >= 2))
        .groupBy(*RESOURCE, "period_start")
        .agg(
            F.max(F.when(~goes_on, F.col("time"))).alias("period_end"),
            F.sum(F.when(opens, F.col("under_way")).when(goes_on, F.col("starts"))).alias("rides"),
            F.max("under_way").alias("peak"),
        )
        .select(*RESOURCE, "period_start", "period_end", "rides", "peak")
    )


def empty_runs(ride_info: DataFrame, timetable: DataFrame, routes_info: DataFrame, routes: DataFrame) -> DataFrame:
    """Two rides that a train runs one after the other, the second from another station than where the first ended.

    Columns: ``train_id, from_ride_id, to_ride_id, from_station_id, to_station_id, available_seconds``.
    The rides of a train follow each other by start and id. Rides with an unknown first
    or last station keep their place in that order but have no row of their own.
    """
    spans = timetable.groupBy("ride_id").agg(
        F.min("planned_departure_time").alias("span_start"), F.max("planned_arrival_time").alias("span_end")
    )
    at = bounded_broadcast(route_station_at(routes))
    ends = [
        at.select("route_id", F.col("station_order").alias(f"{end}_order"), F.col("station_id").alias(f"{end}_station"))
        for end in ("first", "last")
    ]
    forward = F.col("direction") == "forward"
    rides = (
        ride_routes(ride_info, routes_info)
        .filter("train_id is not null")
        .join(spans.filter("span_start is not null and span_end is not null"), "ride_id")
        .withColumn("first_order", F.when(forward, F.lit(1)).when(~forward, F.col("n")))
        .withColumn("last_order", F.when(forward, F.col("n")).when(~forward, F.when(F.col("n").isNotNull(), F.lit(1))))
        .join(ends[0], ["route_id", "first_order"], "left")
        .join(ends[1], ["route_id", "last_order"], "left")
        .withColumn("slice", week("span_start"))
    )
    # The latest ride before each one is the largest by start and id.
    ride = F.struct("span_start", "ride_id", "span_end", F.when(F.col("n").isNotNull(), F.col("last_station")).alias("station"))
    rides = running(rides, ["train_id"], ride, F.max, "previous", ("span_start", "ride_id"), last=-1)
    starts_at = F.when(F.col("n").isNotNull(), F.col("first_station"))
    return rides.filter(F.col("previous.station") != starts_at).select(
        "train_id",
        F.col("previous.ride_id").alias("from_ride_id"),
        F.col("ride_id").alias("to_ride_id"),
        F.col("previous.station").alias("from_station_id"),
        F.col("first_station").alias("to_station_id"),
        seconds_between("previous.span_end", "span_start").alias("available_seconds"),
    )


EMPTY_RUNS_SQL = """
WITH lengths AS (
  SELECT route_id, max(count_stations) AS n FROM routes_info WHERE route_id IS NOT NULL
  GROUP BY route_id HAVING count(count_stations) = 1
), stops AS (
  SELECT route_id, station_order, max(station_id) AS station_id FROM routes GROUP BY ALL HAVING count(*) = 1
), rides AS (
  SELECT train_id, r.ride_id, s, e, r.route_id,
         CASE WHEN lower(trim(direction)) IN ('forward', 'прямое') THEN 1
              WHEN lower(trim(direction)) IN ('reverse', 'обратное') THEN n END AS first_order,
         CASE WHEN lower(trim(direction)) IN ('forward', 'прямое') THEN n
              WHEN lower(trim(direction)) IN ('reverse', 'обратное') AND n IS NOT NULL THEN 1 END AS last_order, n
  FROM ride_info r
  JOIN (SELECT ride_id, min(planned_departure_time) AS s, max(planned_arrival_time) AS e
        FROM timetable GROUP BY ride_id) t ON t.ride_id = r.ride_id AND s IS NOT NULL AND e IS NOT NULL
  LEFT JOIN lengths l ON l.route_id = r.route_id
  WHERE train_id IS NOT NULL
), placed AS (
  SELECT rides.*, a.station_id AS first_station, b.station_id AS last_station
  FROM rides LEFT JOIN stops a ON a.route_id = rides.route_id AND a.station_order = first_order AND n IS NOT NULL
  LEFT JOIN stops b ON b.route_id = rides.route_id AND b.station_order = last_order
), following AS (
  SELECT train_id, ride_id AS from_ride_id, lead(ride_id) OVER w AS to_ride_id, last_station AS from_station_id,
         lead(first_station) OVER w AS to_station_id, epoch_us(lead(s) OVER w) - epoch_us(e) AS us
  FROM placed WINDOW w AS (PARTITION BY train_id ORDER BY s, ride_id)
)
SELECT train_id, from_ride_id, to_ride_id, from_station_id, to_station_id, us / 1000000.0 AS available_seconds
FROM following WHERE from_station_id <> to_station_id
"""


ROSTER_CONFLICTS_SQL = """
WITH spans AS (
  SELECT ride_id, min(planned_departure_time) AS s, max(planned_arrival_time) AS e
  FROM timetable GROUP BY ride_id HAVING max(planned_arrival_time) > min(planned_departure_time)
), used AS (
  SELECT 'train' AS resource, train_id AS resource_id, s, e FROM ride_info JOIN spans USING (ride_id)
  WHERE train_id IS NOT NULL
  UNION ALL
  SELECT 'crew', crew_id, s, e FROM ride_info JOIN spans USING (ride_id) WHERE crew_id IS NOT NULL
), changes AS (
  SELECT resource, resource_id, t, sum(d) AS d
  FROM (SELECT resource, resource_id, s AS t, 1 AS d FROM used
        UNION ALL SELECT resource, resource_id, e, -1 FROM used)
  GROUP BY ALL
), counted AS (
  SELECT *, sum(d) OVER (PARTITION BY resource, resource_id ORDER BY t) AS n,
         lead(t) OVER (PARTITION BY resource, resource_id ORDER BY t) AS until
  FROM changes
), busy AS (
  SELECT *, coalesce(lag(until) OVER (PARTITION BY resource, resource_id ORDER BY t) < t, true) AS opens
  FROM counted WHERE n >= 2
), periods AS (
  SELECT resource, resource_id, min(t) AS period_start, max(until) AS period_end, max(n) AS peak
  FROM (SELECT *, sum(opens::int) OVER (PARTITION BY resource, resource_id ORDER BY t) AS k FROM busy)
  GROUP BY resource, resource_id, k
)
SELECT p.resource, p.resource_id, period_start, period_end, count(*)::bigint AS rides, max(peak)::bigint AS peak
FROM periods p JOIN used u ON u.resource = p.resource AND u.resource_id = p.resource_id
  AND u.s < period_end AND u.e > period_start
GROUP BY p.resource, p.resource_id, period_start, period_end
"""
