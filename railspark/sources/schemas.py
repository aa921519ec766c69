"""Declared schemas of the railway operations tables.

Every table is read with these types, never inferred. Keys are 64-bit,
measures 32-bit, timestamps zone-free with microsecond precision, and every
column is nullable because the raw extracts are not validated.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "stations": _struct(("id", L), ("station_name", S)),
    "passengers": _struct(
        ("passenger_id", L), ("passport_info", S), ("email", S), ("phone_number", S)
    ),
    "positions": _struct(("id", L), ("name", S)),
    "crews": _struct(("id", L), ("head_station_id", L)),
    "employees": _struct(
        ("id", L),
        ("first_name", S),
        ("last_name", S),
        ("email", S),
        ("phone_number", S),
        ("position_id", L),
        ("manager_id", L),
        ("assigned_station_id", L),
        ("crew_id", L),
    ),
    "routes_info": _struct(("route_id", L), ("count_stations", I)),
    "routes": _struct(
        ("route_id", L), ("station_id", L), ("distance", I), ("station_order", I)
    ),
    "categories": _struct(("category_id", L), ("category_name", S)),
    "wagon_types": _struct(("id", L), ("type_name", S), ("max_seat_number", I)),
    "wagons": _struct(("id", L), ("wagon_type_id", L)),
    "trains": _struct(
        ("id", L),
        ("train_number", S),
        ("category_id", L),
        ("head_station_id", L),
        ("wagons_ids", T.ArrayType(L, True)),
    ),
    "ride_info": _struct(
        ("ride_id", L), ("route_id", L), ("crew_id", L), ("train_id", L), ("direction", S)
    ),
    "tickets": _struct(
        ("id", L),
        ("wagon_number", I),
        ("seat_number", I),
        ("ride_id", L),
        ("start_station_order", I),
        ("end_station_order", I),
        ("passenger_id", L),
        ("price", T.DecimalType(10, 2)),
    ),
    "timetable": _struct(
        ("ride_id", L),
        ("station_order", I),
        ("planned_arrival_time", TS),
        ("planned_departure_time", TS),
        ("actual_arrival_time", TS),
        ("actual_departure_time", TS),
    ),
    "timetable_changes": _struct(
        ("change_id", L),
        ("ride_id", L),
        ("station_order", I),
        ("planned_arrival_time", TS),
        ("planned_departure_time", TS),
    ),
    "log_trains": _struct(
        ("id", L),
        ("train_id", L),
        ("train_number", S),
        ("count_deleted_tickets", L),
        ("author", S),
        ("data_of_change", TS),
    ),
}

# The twelve stored tables of the operations store (lookups and the audit log
# are produced by the library itself).
STORED_TABLES = (
    "stations",
    "passengers",
    "crews",
    "employees",
    "routes_info",
    "routes",
    "wagon_types",
    "wagons",
    "trains",
    "ride_info",
    "tickets",
    "timetable",
)

# Length limits of the model's bounded text columns, in characters.
TEXT_LIMITS = (
    ("stations", "station_name", 100),
    ("employees", "first_name", 50),
    ("employees", "last_name", 50),
    ("employees", "email", 50),
    ("employees", "phone_number", 15),
    ("passengers", "email", 50),
    ("passengers", "phone_number", 15),
    ("trains", "train_number", 50),
    ("wagon_types", "type_name", 50),
)

# Primary key column of each keyed table.
PRIMARY_KEYS = {
    "stations": "id",
    "passengers": "passenger_id",
    "crews": "id",
    "employees": "id",
    "routes_info": "route_id",
    "wagon_types": "id",
    "wagons": "id",
    "trains": "id",
    "ride_info": "ride_id",
    "tickets": "id",
}

TIMETABLE_COLUMNS = tuple(SCHEMAS["timetable"].fieldNames())
TICKET_COLUMNS = tuple(SCHEMAS["tickets"].fieldNames())
