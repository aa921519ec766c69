"""Integrity checks against independent DuckDB statements, on clean and odd stores."""

from __future__ import annotations

import pytest

from railspark.plans import duckdb_sql as Q
from railspark.plans import jobs

from helpers import assert_matches_sql

CASES = [
    ("check_unique", Q.CHECK_UNIQUE_SQL),
    ("check_foreign_keys", Q.CHECK_FOREIGN_KEYS_SQL),
    ("check_not_null", Q.CHECK_NOT_NULL_SQL),
    ("check_row_rules", Q.CHECK_ROW_RULES_SQL),
    ("check_domains", Q.CHECK_DOMAINS_SQL),
    ("check_stop_on_route", Q.CHECK_STOP_ON_ROUTE_SQL),
    ("check_ticket_seat", Q.CHECK_TICKET_SEAT_SQL),
    ("check_crew_station", Q.CHECK_CREW_STATION_SQL),
    ("integrity_audit", Q.INTEGRITY_AUDIT_SQL),
    ("passport_json", Q.PASSPORT_JSON_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_check_matches_sql(spark, request, store, name, sql):
    root = request.getfixturevalue(store)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, sql)
