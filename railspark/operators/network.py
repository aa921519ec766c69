"""Route network, fleet and travel-order operators.

Stop orders are stored in route coordinates (1..n along the route). A reverse
ride visits them backwards, so its travel position of stop ``k`` is
``n - k + 1``. Everything here is keyed by route, ride or train; the largest
inputs are the timetable and the rides, which are only ever shuffled by
``ride_id`` (short, bounded groups) or joined to small per-route frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions.columns import (
    micros_between,
    normalized_direction,
    travel_position,
)
from railspark.operators.joins import bounded_broadcast


# ---------------------------------------------------------------- routes


def route_distances(routes: DataFrame) -> DataFrame:
    """Cumulative distance from the route origin to each routes row.

    One row per routes row (repeats kept). ``cum_distance`` sums the
    distances of every row of the same route whose stop order is less than or
    equal to this one (a RANGE frame, so rows tied on order share a value);
    NULL distances count as 0. The window is partitioned by route, and a
    route has a few dozen stops, so no partition grows with the data.
    """
    w = Window.partitionBy("route_id").orderBy("station_order")
    return routes.select(
        "route_id",
        "station_order",
        "station_id",
        F.sum(F.coalesce(F.col("distance"), F.lit(0)).cast("bigint"))
        .over(w)
        .alias("cum_distance"),
    )


def route_lengths(routes_info: DataFrame) -> DataFrame:
    """``(route_id, n)`` for routes with exactly one header row carrying a count.

    A route whose headers carry no count, or carry counts on several rows
    (even equal ones), has no defined length and is left out.
    """
    return (
        routes_info.filter(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count("count_stations").alias("_headers"),
            F.max("count_stations").alias("n"),
        )
        .filter(F.col("_headers") == 1)
        .select("route_id", F.col("n").cast("int").alias("n"))
    )


def ride_routes(ride_info: DataFrame, routes_info: DataFrame) -> DataFrame:
    """Rides with their normalized direction and their route's stop count ``n``.

    One row per ride_info row; ``direction`` and ``n`` are NULL when unknown.
    Route lengths (one row per route) are broadcast after a size check, so
    the route with the most rides does not skew the join.
    """
    return ride_info.select(
        "ride_id",
        "route_id",
        "train_id",
        "crew_id",
        normalized_direction("direction").alias("direction"),
    ).join(bounded_broadcast(route_lengths(routes_info)), "route_id", "left")


def route_station_at(routes: DataFrame) -> DataFrame:
    """``(route_id, station_order, station_id)`` where the stop maps to one station.

    Stops whose (route, order) pair is repeated with several rows are dropped.
    """
    return (
        routes.groupBy("route_id", "station_order")
        .agg(F.count(F.lit(1)).alias("_rows"), F.max("station_id").alias("station_id"))
        .filter(F.col("_rows") == 1)
        .drop("_rows")
    )


def collect_ordered(df: DataFrame, by: str, order: list[str], value: str, name: str) -> DataFrame:
    """Gather ``value`` per ``by`` into one array sorted by ``order`` (then value).

    Repeated rows appear as often as they occur. The array is built by
    ``collect_list`` of structs and a JVM-side sort; the grouping shuffle
    pre-aggregates per task. Groups here are a route's stops or a train's
    wagons, bounded by the size of one route or consist.
    """
    return (
        df.groupBy(by)
        .agg(F.array_sort(F.collect_list(F.struct(*order, value))).alias("_items"))
        .select(by, F.transform("_items", lambda x: x[value]).alias(name))
    )


def collect_route_stations(routes: DataFrame) -> DataFrame:
    """Each route's station ids as one array in stop order (station id breaks ties)."""
    return collect_ordered(routes, "route_id", ["station_order"], "station_id", "station_ids").select(
        "route_id", F.size("station_ids").cast("int").alias("stops"), "station_ids"
    )


def expand_route_stops(paths: DataFrame) -> DataFrame:
    """Numbered route stop rows from ordered station and distance arrays.

    ``paths`` has ``route_id``, ``station_ids`` and the aligned ``distances``.
    Stop orders are the 1-based array positions; the first stop's distance is
    0 and the others keep their aligned value (NULL stays NULL).
    """
    return paths.select(
        "route_id",
        F.posexplode(F.arrays_zip("station_ids", "distances")).alias("_pos", "_stop"),
    ).select(
        "route_id",
        (F.col("_pos") + 1).cast("int").alias("station_order"),
        F.col("_stop.station_ids").alias("station_id"),
        F.when(F.col("_pos") == 0, F.lit(0))
        .otherwise(F.col("_stop.distances"))
        .cast("int")
        .alias("distance"),
    )


# ---------------------------------------------------------------- travel order


def travel_positions(timetable: DataFrame, rides: DataFrame) -> DataFrame:
    """Each timetable row with its ride's direction and its travel position.

    ``rides`` is :func:`ride_routes`. Unknown rides, directions or lengths
    give a NULL position; the row is kept either way.
    """
    r = rides.select("ride_id", "direction", "n")
    return timetable.join(r, "ride_id", "left").select(
        "ride_id",
        "station_order",
        "direction",
        travel_position("station_order", "n", "direction").alias("position"),
    )


def normalize_segments(segments: DataFrame, rides: DataFrame) -> DataFrame:
    """Mirror travel-order segments of reverse rides into route coordinates.

    ``segments`` has ``ticket_id``, ``ride_id`` and travel positions ``a`` and
    ``b``. Forward rides keep them as they are; reverse rides map both through
    ``n - x + 1`` and order the pair so that ``start <= end``. Unknown ride,
    direction or length gives NULL ends.
    """
    r = rides.select("ride_id", "direction", "n")
    s = segments.join(r, "ride_id", "left")
    ma = travel_position("a", "n", "direction")
    mb = travel_position("b", "n", "direction")
    return s.select(
        "ticket_id",
        "ride_id",
        F.when(F.col("direction") == "reverse", F.least(ma, mb)).otherwise(ma).alias("start"),
        F.when(F.col("direction") == "reverse", F.greatest(ma, mb)).otherwise(mb).alias("end"),
    )


def positioned_stops(timetable: DataFrame, rides: DataFrame) -> DataFrame:
    """Timetable rows of rides with a known direction and length, with ``position``.

    Carries every timetable column plus ``route_id``, ``direction``, ``n``
    and ``position``. Rows of unknown rides, directions or lengths are dropped.
    """
    r = rides.filter(F.col("direction").isNotNull() & F.col("n").isNotNull()).select(
        "ride_id", "route_id", "direction", "n"
    )
    return timetable.join(r, "ride_id").withColumn(
        "position", travel_position("station_order", "n", "direction")
    )


def adjacent_stops(timetable: DataFrame, rides: DataFrame) -> DataFrame:
    """Pair each stop with every row of the same ride at the previous travel position.

    An equi-join on ``(ride_id, position - 1)``, so gaps never pair and
    repeated rows multiply. It is a shuffle join keyed by ride, so even a
    ride key carrying a large share of all rows is never gathered into one
    task: adaptive execution splits a skewed join partition.
    """
    stops = positioned_stops(timetable, rides)
    cur = stops.select(
        "ride_id",
        "route_id",
        "station_order",
        "position",
        F.col("planned_arrival_time").alias("planned_arrival"),
    ).filter(F.col("position") >= 2)
    prev = stops.select(
        "ride_id",
        (F.col("position") + 1).alias("position"),
        F.col("station_order").alias("prev_station_order"),
        F.col("planned_departure_time").alias("prev_planned_departure"),
    )
    return cur.join(prev, ["ride_id", "position"])


def leg_stations(legs: DataFrame, routes: DataFrame) -> DataFrame:
    """Attach ``from_station_id`` and ``to_station_id`` to legs from :func:`adjacent_stops`.

    Legs whose stop maps to no station or to several are dropped. The
    station lookup is per route and small next to the legs.
    """
    at = bounded_broadcast(route_station_at(routes))
    frm = at.select(
        "route_id",
        F.col("station_order").alias("prev_station_order"),
        F.col("station_id").alias("from_station_id"),
    )
    to = at.select(
        "route_id",
        "station_order",
        F.col("station_id").alias("to_station_id"),
    )
    return legs.join(frm, ["route_id", "prev_station_order"]).join(
        to, ["route_id", "station_order"]
    )


def leg_runs(timetable: DataFrame, rides: DataFrame, routes: DataFrame) -> DataFrame:
    """Legs with their station pair and positive planned run in microseconds."""
    legs = leg_stations(adjacent_stops(timetable, rides), routes)
    return legs.withColumn(
        "run_us", micros_between("prev_planned_departure", "planned_arrival")
    ).filter(F.col("run_us") > 0)


def leg_run_times(timetable: DataFrame, rides: DataFrame, routes: DataFrame) -> DataFrame:
    """Mean planned run time per ordered station pair, floored to the microsecond.

    Partial aggregation before the shuffle keeps the busiest station pairs
    (the hot route's legs) from landing whole on one task.
    """
    return (
        leg_runs(timetable, rides, routes)
        .groupBy("from_station_id", "to_station_id")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.sum(F.col("run_us").cast("decimal(38,0)")).alias("_sum_us"),
        )
        .select(
            "from_station_id",
            "to_station_id",
            "legs",
            (F.expr("_sum_us div legs") / F.lit(1_000_000.0)).alias("mean_run_seconds"),
        )
    )


# ---------------------------------------------------------------- fleet


def resolved_positions(trains: DataFrame, wagons: DataFrame, wagon_types: DataFrame) -> DataFrame:
    """Each position of each train's wagon list with what it resolves to.

    ``wagon_known`` says whether the element is a stored wagon; ``seats`` is
    NULL when the wagon or its type is unknown. Wagon types are a fixed
    five-row table and are broadcast; wagons are joined by key.
    """
    positions = trains.select(
        F.col("id").alias("train_id"),
        F.posexplode("wagons_ids").alias("_pos", "wagon_id"),
    ).select(
        "train_id",
        (F.col("_pos") + 1).cast("int").alias("wagon_number"),
        "wagon_id",
    )
    w = wagons.select(
        F.col("id").alias("wagon_id"), "wagon_type_id", F.lit(True).alias("wagon_known")
    )
    t = F.broadcast(
        wagon_types.select(
            F.col("id").alias("wagon_type_id"), F.col("max_seat_number").alias("seats")
        )
    )
    return positions.join(w, "wagon_id", "left").join(t, "wagon_type_id", "left").select(
        "train_id",
        "wagon_number",
        "wagon_id",
        "wagon_type_id",
        "seats",
        F.coalesce(F.col("wagon_known"), F.lit(False)).alias("wagon_known"),
    )


def train_consist(trains: DataFrame, wagons: DataFrame, wagon_types: DataFrame) -> DataFrame:
    """One row per position of each train's wagon list, resolved to type and seats.

    ``wagon_number`` is the 1-based position. NULL elements, unknown wagons
    and unknown types keep their row with NULL attributes; empty or NULL lists
    give no rows.
    """
    return resolved_positions(trains, wagons, wagon_types).select(
        "train_id", "wagon_number", "wagon_id", "wagon_type_id", "seats"
    )


def train_capacity(trains: DataFrame, wagons: DataFrame, wagon_types: DataFrame) -> DataFrame:
    """Resolved wagons, seats and unresolved positions of every train."""
    consist = train_consist(trains, wagons, wagon_types)
    per_train = consist.groupBy("train_id").agg(
        F.count("seats").cast("int").alias("wagons"),
        F.sum(F.col("seats").cast("bigint")).alias("seats"),
        F.count(F.when(F.col("seats").isNull(), F.lit(1))).cast("int").alias("unresolved"),
    )
    return (
        trains.select(F.col("id").alias("train_id"))
        .join(per_train, "train_id", "left")
        .select(
            "train_id",
            F.coalesce("wagons", F.lit(0)).cast("int").alias("wagons"),
            F.coalesce("seats", F.lit(0)).cast("bigint").alias("seats"),
            F.coalesce("unresolved", F.lit(0)).cast("int").alias("unresolved"),
        )
    )


def seat_inventory(
    ride_info: DataFrame,
    trains: DataFrame,
    wagons: DataFrame,
    wagon_types: DataFrame,
    stride: int = 1,
) -> DataFrame:
    """Every sellable seat of every ride: ``(ride_id, wagon_number, seat_number)``.

    Seats ``1, 1 + stride, ...`` up to the wagon's seat count. The consist is
    resolved once per train (small), then joined to the rides by train; the
    seat rows are produced by ``explode(sequence(...))`` after the join, so
    the shuffle carries one row per ride and wagon, not per seat. The
    consist is broadcast after a size check, so the train with the most
    rides does not skew the join.
    """
    if stride < 1:
        raise ValueError("stride must be at least 1")
    consist = bounded_broadcast(
        train_consist(trains, wagons, wagon_types)
        .filter(F.col("seats").isNotNull() & (F.col("seats") >= 1))
        .select("train_id", "wagon_number", "seats")
    )
    rides = ride_info.select("ride_id", "train_id")
    return rides.join(consist, "train_id").select(
        "ride_id",
        "wagon_number",
        F.explode(F.sequence(F.lit(1), F.col("seats"), F.lit(stride))).alias("seat_number"),
    )
