"""Runnable jobs: each takes a session and a store folder and returns a DataFrame.

These are the entry points a data team schedules. Each one reads only the
tables it needs, with their declared schemas, and composes the operators of
:mod:`railspark.operators` and :mod:`railspark.plans.reports`. Functions whose
name starts with ``write_`` also persist their result (new snapshot folders,
never over an input).

Default parameter values are example days and ranges inside the stored
history; pass your own.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from railspark.functions.passport import parse_passports
from railspark.operators import checks as C
from railspark.operators import journeys as J
from railspark.operators import keys as K
from railspark.operators import loading
from railspark.operators import network as N
from railspark.operators import roster
from railspark.operators import sampling as S
from railspark.operators import search
from railspark.operators import seating
from railspark.operators import staff
from railspark.operators import tickets as TK
from railspark.operators import timetable as TT
from railspark.operators import usage
from railspark.plans import reports as R
from railspark.session import scratch_dir
from railspark.streaming import jobs as ST
from railspark.sources import tables as io
from railspark.sources.tables import Store

EXAMPLE_DAY = dt.date(2023, 4, 16)


def _journeys(store: Store, extra: tuple[str, ...] = ()) -> DataFrame:
    return J.ticket_journeys(store.tickets, store.ride_info, store.timetable, store.routes, extra)


def _between(store: Store, start: dt.date, end: dt.date) -> Store:
    """The store as far as journeys that start in ``[start, end]`` need it."""
    tickets, timetable = J.planned_between(store.tickets, store.timetable, start, end)
    return store.with_tables(tickets=tickets, timetable=timetable)


def _daily(store: Store) -> DataFrame:
    return J.daily_ridership(_journeys(store))


def _daily_once(store: Store) -> DataFrame:
    """The daily measures, computed once and checkpointed.

    Reports read the daily frame several times (running rows and each level
    of totals); it is one row per service day, so checkpointing it is cheap
    and keeps the ticket join from running once per branch.
    """
    scratch_dir(store.spark)
    return _daily(store).checkpoint(eager=True)


# ---------------------------------------------------------------- planning


def earliest_arrivals(
    spark: SparkSession, root: str, origin: int = 1, start: dt.datetime = dt.datetime(2022, 1, 1)
) -> DataFrame:
    """Earliest arrival at every station reachable from ``origin`` after ``start``."""
    store = Store(spark, root)
    tables = store.timetable, store.ride_info, store.routes_info, store.routes
    return search.earliest_arrivals(*tables, origin, start)


def roster_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a train or crew is planned on several rides at once."""
    store = Store(spark, root)
    return roster.roster_conflicts(store.ride_info, store.timetable)


def reseat_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Tickets with their seats after seats sold twice have been given to one ticket each."""
    store = Store(spark, root)
    fleet = store.ride_info, store.trains, store.wagons, store.wagon_types
    return seating.reseat_double_bookings(store.tickets, *fleet)


def empty_runs(spark: SparkSession, root: str) -> DataFrame:
    """Transfers that a train makes empty between the end of one ride and the start of the next."""
    store = Store(spark, root)
    return roster.empty_runs(store.ride_info, store.timetable, store.routes_info, store.routes)


def origin_destination_demand(spark: SparkSession, root: str) -> DataFrame:
    """Tickets and revenue per boarding and alighting station."""
    store = Store(spark, root)
    return usage.origin_destination_demand(store.tickets, store.ride_info, store.routes)


def wagon_mileage(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres run by every wagon, per month and to date."""
    store = Store(spark, root)
    return usage.wagon_mileage(store.timetable, store.ride_info, store.trains, store.routes)


def unsold_seat_stretches(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of every ride's seats that no ticket covers."""
    store = Store(spark, root)
    fleet = store.trains, store.wagons, store.wagon_types
    return usage.unsold_seat_stretches(store.tickets, store.ride_info, store.routes_info, *fleet)


# ---------------------------------------------------------------- ridership


def ticket_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per ticket journey: service date and distance travelled."""
    return _journeys(Store(spark, root))


def daily_ridership(spark: SparkSession, root: str) -> DataFrame:
    """Per service day: distinct rides, journeys and passenger-km."""
    return _daily(Store(spark, root))


def ridership_report(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-to-date day rows with quarter, year and grand totals."""
    return R.ridership_report(_daily_once(Store(spark, root)))


def write_ridership_report(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Compute the ridership report and store it as a Parquet table at ``out_path``."""
    report = ridership_report(spark, root)
    report.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def quarter_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Running daily measures restarting at each quarter."""
    return R.running_totals(_daily(Store(spark, root)), "quarter")


def report_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Running daily measures from the first day with no reset."""
    return R.running_totals(_daily(Store(spark, root)), None).drop("quarter", "year")


def period_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Quarter, year and grand totals of the daily measures."""
    return R.period_totals(_daily_once(Store(spark, root)), grand_total=True)


def calendar_report(
    spark: SparkSession, root: str, start=dt.date(2022, 1, 1), end: dt.date | None = dt.date(2023, 6, 30)
) -> DataFrame:
    """Dense period report for every calendar day in ``[start, end]``; without an end up to today."""
    end = end or dt.date.today()
    return R.calendar_report(_daily_once(_between(Store(spark, root), start, end)), start, end)


def active_day_report(
    spark: SparkSession, root: str, start=dt.date(2021, 1, 1), end: dt.date | None = dt.date(2024, 12, 31)
) -> DataFrame:
    """Period report over the active days in ``[start, end]``; without an end up to today."""
    end = end or dt.date.today()
    return R.active_day_report(_daily_once(_between(Store(spark, root), start, end)), start, end)


def report_lines(
    spark: SparkSession, root: str, start=dt.date(2021, 1, 1), end=dt.date(2024, 12, 31)
) -> DataFrame:
    """Fixed-width text lines of the active-day report."""
    return R.report_lines(active_day_report(spark, root, start, end))


def write_report_lines(
    spark: SparkSession, root: str, out_path: str, start=dt.date(2021, 1, 1), end=dt.date(2024, 12, 31)
) -> DataFrame:
    """Write the report lines as a text file, in line order."""
    lines = report_lines(spark, root, start, end)
    lines.orderBy("line_no").select("line").write.mode("errorifexists").text(out_path)
    return lines


def daily_counts(
    spark: SparkSession, root: str, start=dt.date(2023, 1, 1), end=dt.date(2023, 12, 31)
) -> DataFrame:
    """Rides and tickets per planned-arrival day, without the distance joins."""
    s = Store(spark, root)
    return J.daily_counts(s.tickets, s.ride_info, s.timetable, start, end)


def day_totals(spark: SparkSession, root: str, day=EXAMPLE_DAY) -> DataFrame:
    """The three ridership measures of one day, always one row."""
    return J.day_totals(_journeys(_between(Store(spark, root), day, day)), day)


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Ticket revenue and count per service day."""
    s = Store(spark, root)
    return J.daily_revenue(s.tickets, s.ride_info, s.timetable)


def route_ridership(spark: SparkSession, root: str) -> DataFrame:
    """Journeys, rides and passenger-km per route."""
    s = Store(spark, root)
    return J.route_ridership(_journeys(s), s.ride_info)


def passenger_travel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tickets, rides, spend and passenger-km per passenger."""
    s = Store(spark, root)
    return J.passenger_travel_summary(s.tickets, _journeys(s, ("passenger_id",)))


def approx_distinct_passengers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct travelling passengers per month."""
    return J.approx_distinct_passengers_monthly(_journeys(Store(spark, root), ("passenger_id",)))


def passenger_segment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Journeys and passenger-km per route by the number of stops travelled."""
    s = Store(spark, root)
    return J.segment_mix(_journeys(s, ("stops_travelled",)), s.ride_info)


def top_passengers(spark: SparkSession, root: str) -> DataFrame:
    """The ten passengers with the most tickets."""
    return J.top_passengers(Store(spark, root).tickets, 10)


def tickets_per_train(spark: SparkSession, root: str) -> DataFrame:
    """Ticket rows over all rides of each train."""
    s = Store(spark, root)
    return J.tickets_per_train(s.trains, s.ride_info, s.tickets)


# ---------------------------------------------------------------- integrity


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Primary and unique key values occurring more than once."""
    return C.check_unique(Store(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphan references over the model's foreign keys."""
    return C.check_foreign_keys(Store(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every required column."""
    return C.check_not_null(Store(spark, root))


def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the model's row rules."""
    return C.check_row_rules(Store(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Values outside their domain."""
    return C.check_domains(Store(spark, root))


def check_stop_on_route(spark: SparkSession, root: str) -> DataFrame:
    """Timetable rows whose stop is not on the ride's route."""
    return C.check_stop_on_route(Store(spark, root))


def check_ticket_seat(spark: SparkSession, root: str) -> DataFrame:
    """Tickets whose wagon or seat does not exist in the ride's train."""
    return C.check_ticket_seat(Store(spark, root))


def check_crew_station(spark: SparkSession, root: str) -> DataFrame:
    """Employees away from their crew's home station."""
    return C.check_crew_station(Store(spark, root))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per check and table."""
    return C.integrity_audit(Store(spark, root))


def write_integrity_audit(
    spark: SparkSession, root: str, violations_path: str, strict: bool = False
) -> DataFrame:
    """Write all violating rows to ``violations_path``; strict mode fails on any."""
    return C.run_integrity_audit(Store(spark, root), violations_path, strict)


def passport_json(spark: SparkSession, root: str) -> DataFrame:
    """Parsed and canonical passport documents of all passengers."""
    return parse_passports(Store(spark, root).passengers)


# ---------------------------------------------------------------- network and fleet


def _rides(store: Store) -> DataFrame:
    return N.ride_routes(store.ride_info, store.routes_info)


def route_cumulative_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance from the route origin to each routes row."""
    return N.route_distances(Store(spark, root).routes)


def collect_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each route's station ids in stop order."""
    return N.collect_route_stations(Store(spark, root).routes)


def train_consist(spark: SparkSession, root: str) -> DataFrame:
    """One row per wagon position of each train."""
    s = Store(spark, root)
    return N.train_consist(s.trains, s.wagons, s.wagon_types)


def train_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Wagons, seats and unresolved positions of each train."""
    s = Store(spark, root)
    return N.train_capacity(s.trains, s.wagons, s.wagon_types)


def seat_inventory(spark: SparkSession, root: str, stride: int = 1) -> DataFrame:
    """Every sellable seat of every ride."""
    s = Store(spark, root)
    return N.seat_inventory(s.ride_info, s.trains, s.wagons, s.wagon_types, stride)


def travel_position(spark: SparkSession, root: str) -> DataFrame:
    """Timetable stop orders converted to visiting order."""
    s = Store(spark, root)
    return N.travel_positions(s.timetable, _rides(s))


def adjacent_stops(spark: SparkSession, root: str) -> DataFrame:
    """Each stop paired with the ride's previous stop in travel order."""
    s = Store(spark, root)
    return N.adjacent_stops(s.timetable, _rides(s)).select(
        "ride_id", "station_order", "prev_station_order", "prev_planned_departure", "planned_arrival"
    )


def leg_run_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean planned run time per ordered station pair."""
    s = Store(spark, root)
    return N.leg_run_times(s.timetable, _rides(s), s.routes)


# ---------------------------------------------------------------- keys, deletes, sampling, staff


def key_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Largest key of each keyed table."""
    return K.key_high_water(Store(spark, root))


def used_route_ids(spark: SparkSession, root: str) -> DataFrame:
    """Route ids in use by route headers or rides."""
    s = Store(spark, root)
    return K.used_route_ids(s.routes_info, s.ride_info)


def _new_route_headers(store: Store) -> DataFrame:
    return store.routes_info.filter(F.col("route_id").isNull())


def assign_serial_ids(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive new ids above the largest route id for headers lacking one."""
    s = Store(spark, root)
    return K.assign_serial_ids(_new_route_headers(s), s.routes_info, "route_id")


def fill_route_ids(spark: SparkSession, root: str) -> DataFrame:
    """Smallest unused route ids for headers lacking one."""
    s = Store(spark, root)
    return K.fill_route_ids(_new_route_headers(s), K.used_route_ids(s.routes_info, s.ride_info))


def sample_n(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly n passengers drawn without replacement, repeatable by seed."""
    return S.sample_n(Store(spark, root).passengers, "passenger_id", n, seed)


def sample_per_group(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Per route header, as many distinct stations as its stop count."""
    s = Store(spark, root)
    return S.route_station_draws(s.routes_info, s.stations, seed)


def manager_chain_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth, top manager and chain status of every employee."""
    return staff.manager_chains(Store(spark, root).employees)


# ---------------------------------------------------------------- storage


def typed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Row and declared column counts of the twelve stored tables."""
    return io.typed_scan(spark, root)


def lookup_tables(spark: SparkSession, root: str) -> DataFrame:
    """Categories, positions and wagon types."""
    return io.lookup_tables(spark, Store(spark, root).wagon_types)


def materialize_distances(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Store the cumulative route distances (replacing any earlier copy) and read them back."""
    path = out_path or os.path.join(scratch_dir(spark), "route_distances.parquet")
    return io.materialize(N.route_distances(Store(spark, root).routes), path)


def timetable_by_day(spark: SparkSession, root: str, day=dt.date(2022, 3, 15), store_path: str | None = None) -> DataFrame:
    """Store the timetable by planned-arrival month, then fetch one day's stops."""
    path = store_path or os.path.join(scratch_dir(spark), f"timetable_by_month-{uuid.uuid4().hex}")
    io.write_timetable_by_month(Store(spark, root).timetable, path)
    return io.stops_on(spark, path, day)


# ---------------------------------------------------------------- timetable


def delayed_stops(spark: SparkSession, root: str, day=EXAMPLE_DAY) -> DataFrame:
    """Stops planned on a day whose actual arrival differs from the plan."""
    return TT.delayed_stops(Store(spark, root).timetable, day)


def absorb_delays(spark: SparkSession, root: str, day=EXAMPLE_DAY) -> DataFrame:
    """The timetable with one day's delays absorbed into the plan."""
    return TT.absorb_delays(Store(spark, root).timetable, day)


def write_absorb_delays(spark: SparkSession, root: str, out_path: str, day=EXAMPLE_DAY) -> DataFrame:
    """Write the rescheduled timetable as a new snapshot at ``out_path``."""
    result = absorb_delays(spark, root, day)
    io.write_snapshot(result, out_path)
    return spark.read.parquet(out_path)


def repair_timetable(spark: SparkSession, root: str) -> DataFrame:
    """The timetable with early planned arrivals repaired along each ride."""
    s = Store(spark, root)
    return TT.repair_timetable(s.timetable, _rides(s), s.routes)


def write_revised_timetable(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Re-plan all legs from the runs that trains really took, as a new snapshot at ``out_path``."""
    s = Store(spark, root)
    io.write_snapshot(TT.revise_timetable(s.timetable, _rides(s), s.routes), out_path)
    return spark.read.schema(s.timetable.schema).parquet(out_path)


def stored_revised_timetable(spark: SparkSession, root: str) -> DataFrame:
    """Write the timetable re-planned from actual runs as a new snapshot and return it."""
    return write_revised_timetable(spark, root, os.path.join(_run_dir(spark, "revise_timetable"), "timetable"))


def update_stops(spark: SparkSession, root: str) -> DataFrame:
    """The timetable after all entered changes of planned times, with the changed rides repaired."""
    s = Store(spark, root)
    return TT.update_stops(s.timetable, TT.latest_changes(s.timetable_changes), _rides(s), s.routes)


def ingest_timetable(spark: SparkSession, root: str, feed: DataFrame | None = None) -> DataFrame:
    """Repair and validate a timetable feed (default: the stored timetable)."""
    s = Store(spark, root)
    rows = s.timetable if feed is None else feed
    return TT.ingest_timetable(rows, s.ride_info, s.routes_info, _rides(s), s.routes)


def write_ingest_timetable(
    spark: SparkSession, root: str, feed: DataFrame, accepted_path: str, rejected_path: str
) -> tuple[DataFrame, DataFrame]:
    """Ingest a feed: accepted rows become the new timetable, rejected rows go to quarantine.

    The labelled rows are computed once and checkpointed, then split into the
    two tables; both writes replace their folder, so a rerun after a stop
    leaves the same two tables.
    """
    scratch_dir(spark)
    labelled = ingest_timetable(spark, root, feed).checkpoint(eager=True)
    accepted = labelled.filter("accepted").select(*TT.TIMETABLE_COLUMNS)
    rejected = labelled.filter(~F.col("accepted")).drop("accepted")
    accepted.write.mode("overwrite").parquet(accepted_path)
    rejected.write.mode("overwrite").parquet(rejected_path)
    return spark.read.parquet(accepted_path), spark.read.parquet(rejected_path)


def ride_schedule_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stops, first departure, last arrival and duration per ride."""
    return TT.ride_schedule_summary(Store(spark, root).timetable)


def crew_monthly_rides(spark: SparkSession, root: str) -> DataFrame:
    """Rides worked per crew and month."""
    s = Store(spark, root)
    return TT.crew_monthly_rides(s.ride_info, s.timetable)


def delay_summary_daily(spark: SparkSession, root: str) -> DataFrame:
    """Arrival punctuality per planned day."""
    return TT.delay_summary_daily(Store(spark, root).timetable)


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile arrival delay per route."""
    s = Store(spark, root)
    return TT.approx_delay_quantiles(s.timetable, s.ride_info)


def station_departures_daily(spark: SparkSession, root: str) -> DataFrame:
    """Planned departures and distinct rides per station and day."""
    s = Store(spark, root)
    return TT.station_departures_daily(s.timetable, s.ride_info, s.routes)


# ---------------------------------------------------------------- tickets


def dedupe_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ticket rows marked kept or conflict."""
    return TK.dedupe_tickets(Store(spark, root).tickets)


def write_dedupe_tickets(spark: SparkSession, root: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write kept rows as the clean tickets table and conflicts to quarantine."""
    scratch_dir(spark)
    marked = dedupe_tickets(spark, root).checkpoint(eager=True)
    marked.filter(F.col("status") == "kept").drop("status").write.mode("overwrite").parquet(clean_path)
    marked.filter(F.col("status") == "conflict").write.mode("overwrite").parquet(quarantine_path)
    return marked


def double_booked_seats(spark: SparkSession, root: str) -> DataFrame:
    """Ticket pairs selling one seat over overlapping segments."""
    return TK.double_booked_seats(Store(spark, root).tickets)


def leg_load(spark: SparkSession, root: str) -> DataFrame:
    """Passengers on board per leg of every ride."""
    s = Store(spark, root)
    return TK.leg_load(s.tickets, s.ride_info, s.routes_info)


def seat_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Share of offered seat-legs sold per ride."""
    s = Store(spark, root)
    return TK.seat_occupancy(s.tickets, s.ride_info, s.routes_info, s.trains, s.wagons, s.wagon_types)


# ---------------------------------------------------------------- streaming


def _stream_dirs(spark: SparkSession, name: str) -> str:
    return os.path.join(scratch_dir(spark), f"{name}-{uuid.uuid4().hex}")


def ridership_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-day ridership maintained from tickets read as a stream."""
    base = _stream_dirs(spark, "ridership_stream")
    return ST.run_ridership_stream(spark, root, os.path.join(base, "days"), os.path.join(base, "checkpoint"))


def delay_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for stops arriving 15 minutes or more late, from the timetable as a stream."""
    base = _stream_dirs(spark, "delay_alert_stream")
    return ST.run_delay_alert_stream(spark, root, os.path.join(base, "alerts"), os.path.join(base, "checkpoint"))


def timetable_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The timetable insert path run continuously on arriving timetable rows."""
    base = _stream_dirs(spark, "timetable_stream_ingest")
    return ST.run_timetable_stream_ingest(
        spark,
        root,
        os.path.join(base, "accepted"),
        os.path.join(base, "rejected"),
        os.path.join(base, "checkpoint"),
    )


# ---------------------------------------------------------------- punctuality


def station_dwell_summary(spark: SparkSession, root: str) -> DataFrame:
    """Planned and actual dwell per station and month."""
    s = Store(spark, root)
    return TT.station_dwell_summary(s.timetable, s.ride_info, s.routes)


def delay_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Inherited versus newly created arrival delay per route."""
    s = Store(spark, root)
    return TT.delay_propagation(s.timetable, _rides(s))


# ---------------------------------------------------------------- stored runs
#
# The jobs below perform a query's storage steps into a fresh run folder
# under spark.checkpoint.dir and return what they stored.


def _run_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(scratch_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stored_ridership_report(spark: SparkSession, root: str) -> DataFrame:
    """Compute the ridership report, store it as a table and return the stored rows."""
    return write_ridership_report(spark, root, os.path.join(_run_dir(spark, "ridership_report"), "report"))


def stored_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the report lines as a text file in line order; return the numbered lines."""
    return write_report_lines(spark, root, os.path.join(_run_dir(spark, "report_lines"), "lines"))


def stored_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Write every violation to a violations table; return the counts per check and table."""
    return write_integrity_audit(spark, root, os.path.join(_run_dir(spark, "integrity_audit"), "violations"))


def stored_absorb_delays(spark: SparkSession, root: str, day=EXAMPLE_DAY) -> DataFrame:
    """Write the rescheduled timetable as a new snapshot and return it."""
    return write_absorb_delays(spark, root, os.path.join(_run_dir(spark, "absorb_delays"), "timetable"), day)


def stored_ingest_timetable(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the stored timetable as a feed into new accepted and quarantine tables.

    Returns the stored rows of both tables with ``failed_rules`` and ``accepted``.
    """
    base = _run_dir(spark, "ingest_timetable")
    feed = Store(spark, root).timetable
    ok, bad = write_ingest_timetable(
        spark, root, feed, os.path.join(base, "timetable"), os.path.join(base, "quarantine")
    )
    return ok.select(
        *TT.TIMETABLE_COLUMNS, F.array().cast("array<string>").alias("failed_rules"), F.lit(True).alias("accepted")
    ).unionByName(bad.select(*TT.TIMETABLE_COLUMNS, "failed_rules", F.lit(False).alias("accepted")))


def write_clean_tables(spark: SparkSession, root: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Load the raw tables into a new store of accepted rows and a quarantine; return the counts per table."""
    work_path = os.path.join(_run_dir(spark, "load_clean_tables"), "work")
    return loading.load_clean_tables(Store(spark, root), clean_path, quarantine_path, work_path)


def stored_clean_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw tables into a new clean store with a quarantine; return the counts per table."""
    base = _run_dir(spark, "clean_tables")
    return write_clean_tables(spark, root, os.path.join(base, "tables"), os.path.join(base, "quarantine"))


def stored_dedupe_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean tickets table and the conflict quarantine; return all marked rows."""
    base = _run_dir(spark, "dedupe_tickets")
    return write_dedupe_tickets(spark, root, os.path.join(base, "tickets"), os.path.join(base, "quarantine"))
