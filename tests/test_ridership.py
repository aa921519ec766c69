"""Ridership jobs against independent DuckDB statements, on clean and odd stores."""

from __future__ import annotations

import datetime as dt

import pytest

from railspark.plans import duckdb_sql as Q
from railspark.plans import jobs

from helpers import assert_matches_sql

CASES = [
    ("ticket_distance", Q.TICKET_DISTANCE_SQL),
    ("daily_ridership", Q.DAILY_RIDERSHIP_SQL),
    ("ridership_report", Q.RIDERSHIP_REPORT_SQL),
    ("quarter_to_date", Q.QUARTER_TO_DATE_SQL),
    ("report_to_date", Q.REPORT_TO_DATE_SQL),
    ("period_rollup", Q.PERIOD_ROLLUP_SQL),
    ("calendar_report", Q.CALENDAR_REPORT_SQL),
    ("active_day_report", Q.ACTIVE_DAY_REPORT_SQL),
    ("report_lines", Q.REPORT_LINES_SQL),
    ("daily_counts", Q.DAILY_COUNTS_SQL),
    ("day_totals", Q.DAY_TOTALS_SQL),
    ("daily_revenue", Q.DAILY_REVENUE_SQL),
    ("route_ridership", Q.ROUTE_RIDERSHIP_SQL),
    ("passenger_travel_summary", Q.PASSENGER_TRAVEL_SUMMARY_SQL),
    ("top_passengers", Q.TOP_PASSENGERS_SQL),
    ("passenger_segment_mix", Q.PASSENGER_SEGMENT_MIX_SQL),
    ("tickets_per_train", Q.TICKETS_PER_TRAIN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_job_matches_sql(spark, request, store, name, sql):
    root = request.getfixturevalue(store)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, sql)


def test_open_range_ends_today(spark, sf0001):
    start = dt.date.today() - dt.timedelta(days=2)
    days = jobs.calendar_report(spark, sf0001, start, None).filter("level = 'day'").select("date").collect()
    assert sorted(r.date for r in days) == [start + dt.timedelta(days=n) for n in range(3)]
