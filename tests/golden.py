"""A hand-sized store whose results are worked out by hand.

Routes as (station, distance) in stop order: route 1 = (1, 0) (2, 40) (3, 60);
route 2 = (2, 0) (3, 60); route 5 = (4, 0) (1, 25). Ride 1 runs route 1
forward, ride 2 route 1 in reverse (both train 1), ride 3 route 2 and ride 4
route 5 (both train 2). Train 3 has no rides. Departure is arrival + 5
minutes; actual times equal planned except ride 3, 7 minutes late at stop 2.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from railspark.sources.schemas import SCHEMAS
from railspark.sources.tables import table_path

T = dt.datetime

ARRIVALS = {
    1: {1: T(2022, 12, 30, 23, 40), 2: T(2022, 12, 31, 0, 10), 3: T(2022, 12, 31, 0, 40)},
    2: {3: T(2023, 1, 1, 23, 10), 2: T(2023, 1, 1, 23, 40), 1: T(2023, 1, 2, 0, 10)},
    3: {1: T(2023, 1, 4, 8, 0), 2: T(2023, 1, 4, 8, 45)},
    4: {1: T(2024, 1, 10, 9, 0), 2: T(2024, 1, 10, 9, 30)},
}
FIVE = dt.timedelta(minutes=5)


def timetable_rows():
    rows = []
    for ride, stops in ARRIVALS.items():
        for order, arr in stops.items():
            late = dt.timedelta(minutes=7) if (ride, order) == (3, 2) else dt.timedelta(0)
            rows.append((ride, order, arr, arr + FIVE, arr + late, arr + FIVE + late))
    return rows


# Names, passport and train numbers below are made up for the test.
TABLES = {
    "stations": [(1, "Alpha"), (2, "Beta"), (3, "Gamma"), (4, "Delta")],
    "passengers": [(1, '{"fullName": "Test Person", "passport": "P1"}', None, None)],
    "crews": [(1, 1)],
    "employees": [(1, "Ann", "Lee", None, None, 1, None, 1, 1)],
    "routes_info": [(1, 3), (2, 2), (5, 2)],
    "routes": [(1, 1, 0, 1), (1, 2, 40, 2), (1, 3, 60, 3), (2, 2, 0, 1), (2, 3, 60, 2), (5, 4, 0, 1), (5, 1, 25, 2)],
    "wagon_types": [(1, "seated", 4)],
    "wagons": [(1, 1), (2, 1)],
    "trains": [(1, "T1", 1, 1, [1, 2]), (2, "T2", 2, 2, [2]), (3, "T3", 3, 3, [])],
    "ride_info": [(1, 1, 1, 1, "forward"), (2, 1, 1, 1, "reverse"), (3, 2, 1, 2, "forward"), (4, 5, 1, 2, "forward")],
    "tickets": [
        (101, 1, 1, 1, 1, 3, 1, Decimal("100.00")),
        (102, 1, 2, 1, 1, 2, 1, Decimal("100.00")),
        (103, 1, 3, 1, 2, 3, 1, Decimal("100.00")),
        (201, 1, 1, 2, 1, 3, 1, Decimal("100.00")),
        (301, 1, 1, 3, 1, 2, 1, Decimal("100.00")),
        (401, 1, 2, 4, 1, 2, 1, Decimal("100.00")),
    ],
}


def write_golden(spark, root: str, extra: dict | None = None) -> str:
    tables = dict(TABLES)
    tables["timetable"] = timetable_rows()
    tables.update(extra or {})
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name]) if rows else spark.createDataFrame([], SCHEMAS[name])
        df.coalesce(1).write.parquet(table_path(root, name))
    return root


def golden_root(spark, base: str) -> str:
    return write_golden(spark, os.path.join(base, "golden"))
