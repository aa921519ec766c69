"""Loading clean tables against a plain version that rejects rows until nothing changes."""

from __future__ import annotations

import collections
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from railspark.operators.checks import FOREIGN_KEYS, REQUIRED_COLUMNS, UNIQUE_KEYS
from railspark.plans import jobs
from railspark.sources.schemas import SCHEMAS, STORED_TABLES, TEXT_LIMITS
from railspark.sources.tables import table_path


def is_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def breaks_rule(table: str, row: dict) -> bool:
    def late(first: str, second: str) -> bool:
        return row[first] is not None and row[second] is not None and row[first] >= row[second]

    return (
        any(row[c] is None for t, c in REQUIRED_COLUMNS if t == table)
        or any(len(row[c] or "") > n for t, c, n in TEXT_LIMITS if t == table)
        or (table == "ride_info" and row["direction"] not in (None, "forward", "reverse"))
        or (table == "passengers" and row["passport_info"] is not None and not is_object(row["passport_info"]))
        or (table == "routes" and row["station_order"] <= 0)
        or (table == "tickets" and late("start_station_order", "end_station_order"))
        or (table == "timetable" and any(not_after(row, kind) for kind in ("planned", "actual")))
    )


def not_after(row: dict, kind: str) -> bool:
    arrival, departure = row[f"{kind}_arrival_time"], row[f"{kind}_departure_time"]
    return arrival is not None and departure is not None and departure <= arrival


def plain_load(tables: dict[str, list[dict]]) -> tuple[dict, dict]:
    """The counts of each table and its accepted rows."""
    state, counts = {}, {}
    for name, rows in tables.items():
        distinct = list({repr(r): r for r in rows}.values())
        valid = [r for r in distinct if not breaks_rule(name, r)]
        keep = valid
        for _, columns in (k for k in UNIQUE_KEYS if k[0] == name):
            seen = collections.Counter(tuple(r[c] for c in columns) for r in valid)
            keep = [r for r in keep if seen[tuple(r[c] for c in columns)] == 1]
        state[name] = keep
        counts[name] = [len(rows), len(rows) - len(distinct), len(distinct) - len(valid), len(valid) - len(keep)]
    before = {name: len(rows) for name, rows in state.items()}
    changed = True
    while changed:
        changed = False
        for name, column, target, key in FOREIGN_KEYS:
            known = range(key[0], key[1] + 1) if target is None else {r[key] for r in state[target]}
            keep = [r for r in state[name] if r[column] is None or r[column] in known]
            changed |= len(keep) < len(state[name])
            state[name] = keep
    return {n: (*c, before[n] - len(state[n]), len(state[n])) for n, c in counts.items()}, state


def check(spark, root: str, scratch: str) -> dict:
    tables = {t: pq.read_table(table_path(root, t)).to_pylist() for t in STORED_TABLES}
    clean, quarantine = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    got = jobs.write_clean_tables(spark, root, clean, quarantine).collect()
    counts, accepted = plain_load(tables)
    assert {r.table_name: tuple(r)[1:] for r in got} == counts
    for name, rows in accepted.items():
        stored = spark.read.parquet(table_path(clean, name)).select(*SCHEMAS[name].fieldNames()).collect()
        assert sorted(map(repr, (tuple(r) for r in stored))) == sorted(repr(tuple(r.values())) for r in rows)
        rejected = spark.read.parquet(table_path(quarantine, name))
        assert rejected.count() == sum(counts[name][2:5])
    return counts


def test_odd_tables_match_a_plain_load(spark, odd, scratch):
    counts = check(spark, odd, scratch)
    assert all(sum(c[column] for c in counts.values()) > 0 for column in range(1, 5))


def test_rejections_spread_but_not_within_a_circle(spark, scratch):
    """A long chain below an unknown manager goes with all that depends on it; a circle of managers stays."""
    root = os.path.join(scratch, "raw")
    staff = [(i, "a", "b", None, None, 1, i - 1 if i > 1 else 99, None, None) for i in range(1, 20)]
    staff += [(i, "a", "b", None, None, 1, 30 + (i - 29) % 4, None, None) for i in range(30, 34)]
    staff += [(40, "a", "b", None, None, 1, 33, None, None), (41, "a", "b", None, None, 11, None, None, None)]
    staff += [(42, "a", "b", None, None, 2, 41, None, None)]
    rows = {
        "stations": [(1, "x"), (2, "y" * 101)],
        "crews": [(1, 1), (2, 2)],
        "employees": staff,
        "routes_info": [(1, 2), (2, 2), (2, 3)],
        "ride_info": [(1, 1, 2, None, "forward"), (2, 1, 1, None, None), (3, 2, 1, None, "forward")],
        "tickets": [(i, 1, 1, i, 1, 2, None, Decimal(5)) for i in (1, 2, 3, 4)],
    }
    for name in STORED_TABLES:
        spark.createDataFrame(rows.get(name, []), SCHEMAS[name]).coalesce(1).write.parquet(table_path(root, name))
    counts = check(spark, root, scratch)
    assert counts["employees"] == (26, 0, 0, 0, 21, 5)
    assert counts["ride_info"][4:] == (2, 1) and counts["tickets"][4:] == (3, 1)
