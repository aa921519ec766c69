"""Timetable changes, validation and schedule summaries.

Changes never update in place: each operator returns a new snapshot of the
rows it was given (one output row per input row unless stated otherwise).

The chained repair is the one operator that cannot be a single join or
window: fixing a stop moves the departure that the next stop is tested
against. Each ride's stops are folded in travel order with the built-in
``aggregate`` higher-order function, so the fold stays in the JVM. A ride has
a bounded number of stops (its route's length), so collecting one ride's
stops never gathers an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions.columns import (
    add_micros,
    add_minutes,
    day_bounds,
    micros_between,
    route_order,
    service_date,
    travel_position,
)
from railspark.operators.checks import stop_on_route_reason
from railspark.operators.joins import bounded_broadcast
from railspark.operators.network import route_station_at
from railspark.session import scratch_dir
from railspark.sources.schemas import TIMETABLE_COLUMNS

DEFAULT_RUN_MICROS = 10 * 60 * 1_000_000
DWELL_FIX_MINUTES = 3
PLANNED = ("planned_arrival_time", "planned_departure_time")


# ---------------------------------------------------------------- delays


def delayed_stops(timetable: DataFrame, day) -> DataFrame:
    """Stops planned on ``day`` whose actual arrival differs from the planned one.

    Early arrivals count; a NULL in either arrival time excludes the row. The
    half-open time range on the planned arrival reaches the Parquet scan.
    """
    lo, hi = day_bounds(day)
    pa, aa = F.col("planned_arrival_time"), F.col("actual_arrival_time")
    return timetable.filter((pa >= lo) & (pa < hi) & (aa != pa)).select(*TIMETABLE_COLUMNS)


def absorb_delays(timetable: DataFrame, day) -> DataFrame:
    """Reschedule one day: delayed stops take their actual times as planned.

    Rows of ``day`` whose actual arrival differs from the planned one get
    planned arrival = actual arrival and planned departure = actual departure
    (even if NULL); both columns test the old values. Departure-only delays
    stay. Idempotent: changed rows no longer differ.
    """
    lo, hi = day_bounds(day)
    pa, aa = F.col("planned_arrival_time"), F.col("actual_arrival_time")
    changed = F.coalesce((pa >= lo) & (pa < hi) & (aa != pa), F.lit(False))
    return timetable.select(
        "ride_id",
        "station_order",
        F.when(changed, aa).otherwise(pa).alias("planned_arrival_time"),
        F.when(changed, F.col("actual_departure_time"))
        .otherwise(F.col("planned_departure_time"))
        .alias("planned_departure_time"),
        "actual_arrival_time",
        "actual_departure_time",
    )


def apply_delays(timetable: DataFrame, delays: DataFrame) -> DataFrame:
    """Actual times = planned times + the stop's delay in minutes (0 when absent).

    ``delays`` holds one ``delay_minutes`` per ``(ride_id, station_order)``.
    Both sides are keyed by stop, so the join is a co-partitioned equi-join.
    """
    d = delays.select("ride_id", "station_order", "delay_minutes")
    j = timetable.join(d, ["ride_id", "station_order"], "left")
    delay = F.coalesce(F.col("delay_minutes"), F.lit(0))
    return j.select(
        "ride_id",
        "station_order",
        "planned_arrival_time",
        "planned_departure_time",
        add_minutes("planned_arrival_time", delay).alias("actual_arrival_time"),
        add_minutes("planned_departure_time", delay).alias("actual_departure_time"),
    )


# ---------------------------------------------------------------- expansion


def build_timetable(starts: DataFrame, rides: DataFrame, step_minutes: int = 30, dwell_minutes: int = 5) -> DataFrame:
    """Expand rides into planned stops.

    ``starts`` has ``ride_id`` and ``start`` (timestamp_ntz); ``rides`` is
    :func:`railspark.operators.network.ride_routes`. For travel position
    ``p`` in 1..n: arrival = start + ``step_minutes`` x p, departure =
    arrival + ``dwell_minutes``; actual times equal planned. Rides without a
    known direction or length give no rows.
    """
    r = rides.filter(F.col("direction").isNotNull() & F.col("n").isNotNull() & (F.col("n") >= 1))
    j = starts.select("ride_id", "start").join(r.select("ride_id", "direction", "n"), "ride_id")
    expanded = j.select(
        "ride_id", "start", "direction", "n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("p")
    )
    arrival = add_minutes("start", F.col("p") * step_minutes)
    departure = add_minutes(arrival, dwell_minutes)
    return expanded.select(
        "ride_id",
        route_order("p", "n", "direction").alias("station_order"),
        arrival.alias("planned_arrival_time"),
        departure.alias("planned_departure_time"),
        arrival.alias("actual_arrival_time"),
        departure.alias("actual_departure_time"),
    )


# ---------------------------------------------------------------- repair


def _stops_with_legs(timetable: DataFrame, rides: DataFrame, station_at: DataFrame) -> DataFrame:
    """Timetable rows by ride, with travel position and the stations of their leg.

    Adds ``route_id``, ``direction``, ``n``, ``position`` (NULL for unknown
    rides, directions or lengths), ``to_station_id`` (the stop's station)
    and ``from_station_id`` (the station at the previous travel position).
    The rows are hash-partitioned by ``ride_id`` once here; every later step
    of the repair groups or joins on keys that start with ``ride_id`` and
    reuses that partitioning.
    """
    r = rides.select("ride_id", "route_id", "direction", "n")
    frm = station_at.select(
        "route_id",
        F.col("station_order").alias("_prev_order"),
        F.col("station_id").alias("from_station_id"),
    )
    to = station_at.select("route_id", "station_order", F.col("station_id").alias("to_station_id"))
    pos = travel_position("station_order", "n", "direction")
    return (
        timetable.join(r, "ride_id", "left")
        .withColumn("position", pos)
        .withColumn("_prev_order", route_order(F.col("position") - 1, "n", "direction"))
        .join(frm, ["route_id", "_prev_order"], "left")
        .join(to, ["route_id", "station_order"], "left")
        .drop("_prev_order")
        .repartition("ride_id")
    )


# Peer sets of the repair: legs between the same ordered pair of stations,
# or legs into the same travel position of the same route and direction.
PEER_KEYS = {
    "stations": ("from_station_id", "to_station_id"),
    "route": ("route_id", "direction", "position"),
}


_ROW_TYPE = (
    "struct<ride_id:bigint,station_order:int,planned_arrival_time:timestamp_ntz,"
    "planned_departure_time:timestamp_ntz,actual_arrival_time:timestamp_ntz,"
    "actual_departure_time:timestamp_ntz,_stored:boolean>"
)


def _fold(stops):
    """Repaired rows of one ride from its stops sorted by travel position."""

    def step(acc, e):
        prev_ok = F.coalesce((e["pos"] >= 2) & (acc["pos"] == e["pos"] - 1), F.lit(False))
        early = ~e["_stored"] & prev_ok & (e["planned_arrival_time"] < acc["dep"])
        late = F.coalesce(early, F.lit(False))
        new_arr = F.when(late, add_micros(acc["dep"], e["mean_us"])).otherwise(e["planned_arrival_time"])
        fix_dep = late & F.coalesce(e["planned_departure_time"] <= new_arr, F.lit(False))
        new_dep = F.when(fix_dep, add_minutes(new_arr, DWELL_FIX_MINUTES)).otherwise(
            e["planned_departure_time"]
        )
        row = F.struct(
            e["ride_id"].alias("ride_id"),
            e["station_order"].alias("station_order"),
            new_arr.alias("planned_arrival_time"),
            new_dep.alias("planned_departure_time"),
            e["actual_arrival_time"].alias("actual_arrival_time"),
            e["actual_departure_time"].alias("actual_departure_time"),
            e["_stored"].alias("_stored"),
        )
        return F.struct(
            e["pos"].alias("pos"), new_dep.alias("dep"), F.array_append(acc["out"], row).alias("out")
        )

    init = F.struct(
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("timestamp_ntz").alias("dep"),
        F.array().cast(f"array<{_ROW_TYPE}>").alias("out"),
    )
    return F.aggregate(stops, init, step)["out"]


def _ride_classes(stops: DataFrame) -> DataFrame:
    """Per ride: ``_walk``, whether the repair can walk it.

    A ride can be walked when every row has a travel position and no
    position repeats, so it holds one row per stop. Counted with partial
    aggregation, so a hot ride key costs one row per task.
    """
    return stops.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("position").alias("_known"),
        F.count_distinct("position").alias("_distinct"),
    ).select(
        "ride_id",
        ((F.col("_rows") == F.col("_known")) & (F.col("_known") == F.col("_distinct"))).alias("_walk"),
    )


def _leg_rows(stops: DataFrame, times: str = "planned") -> DataFrame:
    """Every leg with both times: ride, route, direction, position, station pair and run.

    A leg pairs a stop at travel position 2 or later with each row of the
    same ride at the previous position (repeated rows multiply); the run is
    the planned (or ``actual``) arrival minus the previous departure, negative where a
    stop is too early. A shuffle join by ride, so a hot ride key is split by adaptive
    execution, never gathered.
    """
    cur = stops.filter(F.col("position") >= 2).select(
        "ride_id", "route_id", "direction", "position", "from_station_id", "to_station_id", f"{times}_arrival_time"
    )
    prev = stops.filter(F.col("position").isNotNull()).select(
        "ride_id", (F.col("position") + 1).alias("position"), F.col(f"{times}_departure_time").alias("_pd")
    )
    return (
        cur.join(prev, ["ride_id", "position"])
        .select(
            "ride_id",
            "route_id",
            "direction",
            "position",
            "from_station_id",
            "to_station_id",
            micros_between("_pd", f"{times}_arrival_time").alias("run_us"),
        )
        .filter(F.col("run_us").isNotNull())
    )


def repair_timetable(
    timetable: DataFrame,
    rides: DataFrame,
    routes: DataFrame,
    peers: DataFrame | None = None,
    scope: str = "stations",
    stored: DataFrame | None = None,
) -> DataFrame:
    """Repair planned arrivals that precede the previous stop's planned departure.

    Walking each ride in travel order: when a stop's planned arrival is
    earlier than the previous stop's (already repaired) planned departure,
    arrival = that departure + the leg's peer mean run; then, when the
    planned departure is not after the new arrival, departure = arrival + 3
    minutes. A stop without a row at the previous position, or with a NULL
    time on either side, is not repaired. Actual times never change. Rides
    with an unknown direction or route, or with a repeated travel position,
    pass unchanged. ``peers`` are the timetable rows whose legs give the peer
    means (default: ``timetable`` itself). ``scope`` picks the peer legs:
    ``'stations'`` (same ordered station pair, any route) or ``'route'``
    (same route, direction and travel position). ``stored`` are rows already
    in the store for the same rides: they count as previous stops and as
    peers, but never change and are not returned. Rows that reuse a stored
    stop's key pass unchanged.

    Plan: the first stop that a ride needs repaired is too early by its own
    stored times, so a plain comparison with the previous stop finds the rides to
    work on. All others pass through as rows and are never collected, like
    those that cannot be walked. Pair totals (one row per peer key) are stored, and
    broadcast after a size check; the ride's own share is subtracted instead of
    pairing rides. A suspect ride that can be walked holds one row per stop; its stops
    are gathered and folded in travel order by ``aggregate`` in the JVM. One
    output row per input row.

    Every sort and aggregate keeps its memory until its task ends. So the stops of
    suspect rides, their own shares and their classes are stored one after the other,
    and the task that folds a ride has little more to hold than its stops.
    """
    scratch_dir(timetable.sparkSession)
    keys = list(PEER_KEYS[scope])
    timetable = timetable.select(*TIMETABLE_COLUMNS, F.lit(False).alias("_stored"))
    reused = None
    if stored is not None:
        stored = stored.select(*TIMETABLE_COLUMNS, F.lit(True).alias("_stored"))
        stop = ["ride_id", "station_order"]
        taken = stored.select(*stop).distinct()
        reused = timetable.join(taken, stop, "left_semi").select(*TIMETABLE_COLUMNS)
        timetable = timetable.join(taken, stop, "left_anti").unionByName(stored)
    station_at = bounded_broadcast(route_station_at(routes))
    stops = _stops_with_legs(timetable, rides, station_at)
    peer_stops = stops if peers is None else _stops_with_legs(peers, rides, station_at)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    early = _leg_rows(stops).filter(F.col("run_us") < 0).select("ride_id").distinct()
    suspects = bounded_broadcast(early.checkpoint())

    def of_suspects(rows: DataFrame) -> DataFrame:
        return _stops_with_legs(rows.join(suspects, "ride_id", "left_semi"), rides, station_at)

    def peer_legs(peer_rows: DataFrame) -> DataFrame:
        return _leg_rows(peer_rows).filter(not_null & (F.col("run_us") > 0))

    run = F.col("run_us").cast("decimal(38,0)")
    totals = peer_legs(peer_stops).groupBy(*keys).agg(F.sum(run).alias("_s"), F.count(F.lit(1)).alias("_c"))
    totals = bounded_broadcast(totals.checkpoint())
    suspect_stops = of_suspects(timetable).checkpoint()
    own = peer_legs(suspect_stops if peers is None else of_suspects(peers)).groupBy("ride_id", *keys)
    own = own.agg(F.sum(run).alias("_so"), F.count(F.lit(1)).alias("_co")).checkpoint()
    tagged = suspect_stops.join(bounded_broadcast(_ride_classes(suspect_stops).checkpoint()), "ride_id")
    fine = stops.join(suspects, "ride_id", "left_anti")
    passthrough = fine.select(*TIMETABLE_COLUMNS, "_stored").unionByName(
        tagged.filter(~F.col("_walk")).select(*TIMETABLE_COLUMNS, "_stored")
    )
    with_means = (
        tagged.filter("_walk")
        .join(totals, keys, "left")
        .join(own, ["ride_id", *keys], "left")
        .withColumn("_peer_c", F.coalesce("_c", F.lit(0)) - F.coalesce("_co", F.lit(0)))
        .withColumn("_peer_s", F.coalesce("_s", F.lit(0)) - F.coalesce("_so", F.lit(0)))
    )
    mean = (
        F.when(F.col("_peer_c") > 0, F.expr("_peer_s div _peer_c"))
        .otherwise(F.lit(DEFAULT_RUN_MICROS))
        .cast("bigint")
    )
    item = F.struct(
        F.col("position").alias("pos"),
        *[F.col(c).alias(c) for c in (*TIMETABLE_COLUMNS, "_stored")],
        mean.alias("mean_us"),
    )
    per_ride = with_means.groupBy("ride_id").agg(F.array_sort(F.collect_list(item)).alias("_stops"))
    repaired = per_ride.select(F.inline(_fold(F.col("_stops"))))
    rows = repaired.unionByName(passthrough).filter(~F.col("_stored")).select(*TIMETABLE_COLUMNS)
    return rows if reused is None else rows.unionByName(reused)


def revise_timetable(timetable: DataFrame, rides: DataFrame, routes: DataFrame) -> DataFrame:
    """The planned times that follow from how long trains really took.

    Every leg gets the mean actual run between its two stations; first departures and
    dwell times stay. A leg without such a mean keeps its planned run. A stop without a row at the
    previous travel position, with a NULL planned time or behind a NULL planned departure
    keeps its times, and so do rides with a repeated position. Exact repeats collapse.

    A changed run moves all stops behind it by the same amount, up to the next stop
    that keeps its times, so the new times are running sums of these differences.
    """
    stops = _stops_with_legs(
        timetable.select(*TIMETABLE_COLUMNS).distinct(), rides, bounded_broadcast(route_station_at(routes))
    )
    pair = list(PEER_KEYS["stations"])
    runs = _leg_rows(stops, "actual").filter("run_us > 0").groupBy(*pair)
    means = runs.agg(F.sum(F.col("run_us").cast("decimal(38,0)")).alias("_sum"), F.count(F.lit(1)).alias("_legs"))
    means = means.select(*pair, F.expr("cast(_sum div _legs as bigint)").alias("mean_us"))

    tagged = stops.join(_ride_classes(stops), "ride_id").join(bounded_broadcast(means), pair, "left")
    ride = Window.partitionBy("ride_id").orderBy("position")
    arrival, departure = (F.col(time) for time in PLANNED)
    run = micros_between(F.lag(departure).over(ride), arrival)
    follows = (F.col("position") >= 2) & (F.lag("position").over(ride) == F.col("position") - 1)
    legs = tagged.filter("_walk").withColumn("_run", F.when(follows & departure.isNotNull(), run))
    legs = legs.withColumn("_fixed", F.count_if(F.col("_run").isNull()).over(ride))
    behind = Window.partitionBy("ride_id", "_fixed").orderBy("position")
    moved = F.sum(F.coalesce(F.col("mean_us") - F.col("_run"), F.lit(0))).over(behind)
    times = [add_micros(time, F.col("_moved")).alias(time) for time in PLANNED]
    revised = legs.withColumn("_moved", moved).select("ride_id", "station_order", *times, *TIMETABLE_COLUMNS[4:])
    return revised.unionByName(tagged.filter("not _walk").select(*TIMETABLE_COLUMNS))


# ---------------------------------------------------------------- ingest


def validate_timetable(rows: DataFrame, ride_info: DataFrame, routes_info: DataFrame) -> DataFrame:
    """Add ``failed_rules`` (sorted names) and ``accepted`` to timetable rows.

    Rules: 'unknown_ride', 'stop_not_on_route', 'duplicate_key' (another row
    has the same ride and stop: all such rows fail), 'planned_order' and
    'actual_order' (departure not after arrival; NULL times pass).
    """
    reasons = stop_on_route_reason(rows, ride_info, routes_info)
    keys = rows.groupBy("ride_id", "station_order").agg(F.count(F.lit(1)).alias("_rows"))
    j = reasons.join(keys, ["ride_id", "station_order"], "left")
    rules = F.array(
        F.when(F.col("reason") == "unknown_ride", F.lit("unknown_ride")),
        F.when(F.col("reason").isin("unknown_route", "out_of_range"), F.lit("stop_not_on_route")),
        F.when(F.col("_rows") > 1, F.lit("duplicate_key")),
        F.when(F.col("planned_departure_time") <= F.col("planned_arrival_time"), F.lit("planned_order")),
        F.when(F.col("actual_departure_time") <= F.col("actual_arrival_time"), F.lit("actual_order")),
    )
    failed = F.array_sort(F.filter(rules, lambda r: r.isNotNull()))
    return j.select(*TIMETABLE_COLUMNS, failed.alias("failed_rules")).withColumn(
        "accepted", F.size("failed_rules") == 0
    )


def ingest_timetable(
    feed: DataFrame,
    ride_info: DataFrame,
    routes_info: DataFrame,
    rides: DataFrame,
    routes: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """The insert path: collapse exact repeats, repair, then validate.

    ``stored`` are the rows that the store already holds for the feed's rides.

    One output row per distinct feed row: the six repaired columns,
    ``failed_rules`` and ``accepted``.
    """
    collapsed = feed.select(*TIMETABLE_COLUMNS).distinct()
    repaired = repair_timetable(collapsed, rides, routes, stored=stored)
    return validate_timetable(repaired, ride_info, routes_info)


def latest_changes(changes: DataFrame) -> DataFrame:
    """One row per changed stop with the last new value of each planned time.

    ``changes`` were entered in the order of ``change_id``; a NULL time leaves that time as it was.
    """

    def last(time: str) -> Column:
        entered = F.when(F.col(time).isNotNull(), F.struct("change_id", time))
        return F.max(entered)[time].alias(time)

    return changes.groupBy("ride_id", "station_order").agg(*[last(time) for time in PLANNED])


def update_stops(timetable: DataFrame, changes: DataFrame, rides: DataFrame, routes: DataFrame) -> DataFrame:
    """Apply planned-time changes by stop key, then repair the changed rides.

    ``changes`` has ``ride_id``, ``station_order`` and the new
    ``planned_arrival_time`` / ``planned_departure_time`` (NULL keeps the
    stored value), at most one change per key. Every row with a changed key
    takes the new values; only rides with a change are repaired, with peer
    means from the whole updated snapshot. Other rows pass unchanged.

    The changes and the changed rides are stored, as every step of the repair needs them.
    """
    scratch_dir(timetable.sparkSession)
    c = changes.select(
        "ride_id",
        "station_order",
        F.col("planned_arrival_time").alias("_new_arr"),
        F.col("planned_departure_time").alias("_new_dep"),
        F.lit(True).alias("_changed"),
    )
    updated = timetable.join(bounded_broadcast(c.checkpoint()), ["ride_id", "station_order"], "left").select(
        "ride_id",
        "station_order",
        F.coalesce("_new_arr", "planned_arrival_time").alias("planned_arrival_time"),
        F.coalesce("_new_dep", "planned_departure_time").alias("planned_departure_time"),
        "actual_arrival_time",
        "actual_departure_time",
        F.coalesce("_changed", F.lit(False)).alias("_changed"),
    )
    changed_rides = bounded_broadcast(updated.filter("_changed").select("ride_id").distinct().checkpoint())
    snapshot = updated.drop("_changed")
    touched = snapshot.join(changed_rides, "ride_id", "left_semi")
    rest = snapshot.join(changed_rides, "ride_id", "left_anti")
    return repair_timetable(touched, rides, routes, peers=snapshot).unionByName(rest)


# ---------------------------------------------------------------- summaries


def ride_schedule_summary(timetable: DataFrame) -> DataFrame:
    """Per ride: stop rows, first planned departure, last planned arrival, duration."""
    per_ride = timetable.groupBy("ride_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("stops"),
        F.min("planned_departure_time").alias("first_departure"),
        F.max("planned_arrival_time").alias("last_arrival"),
    )
    return per_ride.withColumn(
        "duration_seconds", micros_between("first_departure", "last_arrival") / F.lit(1_000_000.0)
    )


def crew_monthly_rides(ride_info: DataFrame, timetable: DataFrame) -> DataFrame:
    """Distinct rides per crew and month of the ride's first planned arrival."""
    starts = timetable.groupBy("ride_id").agg(F.min("planned_arrival_time").alias("_start"))
    rides = ride_info.filter(F.col("crew_id").isNotNull()).select("ride_id", "crew_id")
    return (
        rides.join(starts.filter(F.col("_start").isNotNull()), "ride_id")
        .groupBy("crew_id", F.trunc(service_date("_start"), "month").alias("month"))
        .agg(F.count_distinct("ride_id").cast("bigint").alias("rides"))
    )


def _arrival_delays(timetable: DataFrame) -> DataFrame:
    return timetable.filter(
        F.col("planned_arrival_time").isNotNull() & F.col("actual_arrival_time").isNotNull()
    ).withColumn(
        "delay_s", micros_between("planned_arrival_time", "actual_arrival_time") / F.lit(1_000_000.0)
    )


def delay_summary_daily(timetable: DataFrame) -> DataFrame:
    """Arrival punctuality per planned day: stops, late, early, mean and largest delay."""
    return (
        _arrival_delays(timetable)
        .groupBy(service_date("planned_arrival_time").alias("date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("stops"),
            F.count(F.when(F.col("delay_s") > 0, F.lit(1))).cast("bigint").alias("late"),
            F.count(F.when(F.col("delay_s") < 0, F.lit(1))).cast("bigint").alias("early"),
            F.avg("delay_s").alias("mean_delay_seconds"),
            F.max("delay_s").alias("max_delay_seconds"),
        )
    )


def approx_delay_quantiles(timetable: DataFrame, ride_info: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of arrival delay per route.

    ``percentile_approx`` merges fixed-size sketches per task, so the busiest
    route is summarised without gathering its rows; with ``accuracy = 1000``
    the rank error is at most 0.1% of the route's stops.
    """
    rides = ride_info.filter(F.col("route_id").isNotNull()).select("ride_id", "route_id")
    d = _arrival_delays(timetable).join(rides, "ride_id")
    q = F.percentile_approx("delay_s", [0.5, 0.95], accuracy)
    return (
        d.groupBy("route_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("stops"), q.alias("_q"))
        .select(
            "route_id",
            "stops",
            F.col("_q")[0].cast("double").alias("p50_delay_seconds"),
            F.col("_q")[1].cast("double").alias("p95_delay_seconds"),
        )
    )


def station_departures_daily(timetable: DataFrame, ride_info: DataFrame, routes: DataFrame) -> DataFrame:
    """Planned departures and distinct rides per station and day.

    A row's station is the ride's route stop at its order; rows of unknown
    rides or of stops mapping to no station or to several are dropped.
    """
    rides = ride_info.select("ride_id", "route_id")
    at = bounded_broadcast(route_station_at(routes))
    return (
        timetable.filter(F.col("planned_departure_time").isNotNull())
        .join(rides, "ride_id")
        .join(at, ["route_id", "station_order"])
        .groupBy("station_id", service_date("planned_departure_time").alias("date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("departures"),
            F.count_distinct("ride_id").cast("bigint").alias("rides"),
        )
    )


def late_arrivals(timetable: DataFrame, threshold_minutes: int = 15) -> DataFrame:
    """Rows arriving at least ``threshold_minutes`` late, with the whole-minute delay."""
    diff = micros_between("planned_arrival_time", "actual_arrival_time")
    return timetable.filter(diff >= threshold_minutes * 60 * 1_000_000).select(
        "ride_id",
        "station_order",
        "planned_arrival_time",
        "actual_arrival_time",
        F.floor(diff / F.lit(60 * 1_000_000)).cast("bigint").alias("delay_minutes"),
    )


def _stop_stations(timetable: DataFrame, ride_info: DataFrame, routes: DataFrame) -> DataFrame:
    """Timetable rows of known rides with the station their stop maps to (one station only)."""
    rides = ride_info.select("ride_id", "route_id")
    at = bounded_broadcast(route_station_at(routes))
    return timetable.join(rides, "ride_id").join(at, ["route_id", "station_order"])


def station_dwell_summary(timetable: DataFrame, ride_info: DataFrame, routes: DataFrame) -> DataFrame:
    """Planned and actual dwell per station and month of planned arrival.

    Dwell is departure minus arrival. ``stops`` counts rows with both
    planned times; the actual mean uses rows with both actual times, and the
    overrun (actual minus planned dwell) rows with all four. Stations come
    from the ride's route stop at the row's order (one station only). All
    aggregates are combinable, so busy stations pre-aggregate per task.
    """
    s = _stop_stations(timetable, ride_info, routes).filter(F.col("planned_arrival_time").isNotNull())
    planned = micros_between("planned_arrival_time", "planned_departure_time") / F.lit(1_000_000.0)
    actual = micros_between("actual_arrival_time", "actual_departure_time") / F.lit(1_000_000.0)
    return s.groupBy("station_id", F.trunc(service_date("planned_arrival_time"), "month").alias("month")).agg(
        F.count(planned).cast("bigint").alias("stops"),
        F.avg(planned).alias("mean_planned_dwell_seconds"),
        F.avg(actual).alias("mean_actual_dwell_seconds"),
        F.avg(actual - planned).alias("mean_dwell_overrun_seconds"),
    )


def delay_propagation(timetable: DataFrame, rides: DataFrame) -> DataFrame:
    """Arrival delay per route split into delay inherited from the previous stop and new delay.

    For each leg (a stop and the same ride's row at the previous travel
    position, as in adjacent stops) with all four times known: the arrival
    delay ``a`` (actual minus planned arrival, floored at 0) and the previous
    departure delay ``d`` (floored at 0). Inherited = min(a, d), created =
    a - inherited. One row per route: legs, late legs (a > 0), and the summed
    inherited and created delay in seconds.
    """
    stops = rides.filter(F.col("direction").isNotNull() & F.col("n").isNotNull()).select(
        "ride_id", "route_id", "direction", "n"
    )
    s = timetable.join(stops, "ride_id").withColumn("position", travel_position("station_order", "n", "direction"))
    cur = s.filter(F.col("position") >= 2).select(
        "ride_id",
        "route_id",
        "position",
        micros_between("planned_arrival_time", "actual_arrival_time").alias("_a"),
    )
    prev = s.select(
        "ride_id",
        (F.col("position") + 1).alias("position"),
        micros_between("planned_departure_time", "actual_departure_time").alias("_d"),
    )
    legs = cur.join(prev, ["ride_id", "position"]).filter(F.col("_a").isNotNull() & F.col("_d").isNotNull())
    a = F.greatest(F.col("_a"), F.lit(0))
    inherited = F.least(a, F.greatest(F.col("_d"), F.lit(0)))
    return legs.groupBy("route_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("legs"),
        F.count(F.when(F.col("_a") > 0, F.lit(1))).cast("bigint").alias("late_legs"),
        (F.sum(inherited) / F.lit(1_000_000.0)).alias("inherited_delay_seconds"),
        (F.sum(a - inherited) / F.lit(1_000_000.0)).alias("created_delay_seconds"),
    )
