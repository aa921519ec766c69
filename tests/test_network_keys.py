"""Network, key, timetable and ticket jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from railspark.plans import duckdb_sql as Q
from railspark.plans import jobs

from helpers import assert_matches_sql

CASES = [
    ("route_cumulative_distance", Q.ROUTE_CUMULATIVE_DISTANCE_SQL),
    ("collect_ids", Q.COLLECT_IDS_SQL),
    ("train_consist", Q.TRAIN_CONSIST_SQL),
    ("train_capacity", Q.TRAIN_CAPACITY_SQL),
    ("seat_inventory", Q.SEAT_INVENTORY_SQL),
    ("travel_position", Q.TRAVEL_POSITION_SQL),
    ("adjacent_stops", Q.ADJACENT_STOPS_SQL),
    ("leg_run_time", Q.LEG_RUN_TIME_SQL),
    ("key_high_water", Q.KEY_HIGH_WATER_SQL),
    ("used_route_ids", Q.USED_ROUTE_IDS_SQL),
    ("assign_serial_ids", Q.ASSIGN_SERIAL_IDS_SQL),
    ("fill_route_ids", Q.FILL_ROUTE_IDS_SQL),
    ("typed_scan", Q.TYPED_SCAN_SQL),
    ("lookup_tables", Q.LOOKUP_TABLES_SQL),
    ("delayed_stops", Q.DELAYED_STOPS_SQL),
    ("absorb_delays", Q.ABSORB_DELAYS_SQL),
    ("timetable_by_day", Q.TIMETABLE_BY_DAY_SQL),
    ("ride_schedule_summary", Q.RIDE_SCHEDULE_SUMMARY_SQL),
    ("crew_monthly_rides", Q.CREW_MONTHLY_RIDES_SQL),
    ("delay_summary_daily", Q.DELAY_SUMMARY_DAILY_SQL),
    ("station_departures_daily", Q.STATION_DEPARTURES_DAILY_SQL),
    ("dedupe_tickets", Q.DEDUPE_TICKETS_SQL),
    ("double_booked_seats", Q.DOUBLE_BOOKED_SEATS_SQL),
    ("leg_load", Q.LEG_LOAD_SQL),
    ("seat_occupancy", Q.SEAT_OCCUPANCY_SQL),
    ("manager_chain_depth", Q.MANAGER_CHAIN_DEPTH_SQL),
    ("station_dwell_summary", Q.STATION_DWELL_SUMMARY_SQL),
    ("delay_propagation", Q.DELAY_PROPAGATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_job_matches_sql(spark, request, store, name, sql):
    root = request.getfixturevalue(store)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, sql)
