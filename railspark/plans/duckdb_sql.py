"""Independent SQL statements (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the store's tables registered as
views under their table names. The test suite runs them with DuckDB and
compares the rows with the Spark jobs of the same name. They share a few
common table expressions, spelled out once below.
"""

# Cumulative route distance per routes row and the journey rows built on it:
# tickets with start < end joined to ride, start-stop timetable row and the
# route stops at both ends.
_JOURNEYS = """
WITH dist AS (
    SELECT route_id, station_order, station_id,
           SUM(COALESCE(distance, 0)) OVER (PARTITION BY route_id ORDER BY station_order) AS cum
    FROM routes
),
j AS (
    SELECT t.id AS ticket_id, t.ride_id, CAST(tt.planned_arrival_time AS DATE) AS date,
           CAST(de.cum - ds.cum AS BIGINT) AS distance, t.passenger_id, r.route_id
    FROM tickets t
    JOIN ride_info r ON t.ride_id = r.ride_id
    JOIN timetable tt ON tt.ride_id = t.ride_id AND tt.station_order = t.start_station_order
    JOIN dist ds ON ds.route_id = r.route_id AND ds.station_order = t.start_station_order
    JOIN dist de ON de.route_id = r.route_id AND de.station_order = t.end_station_order
    WHERE t.start_station_order < t.end_station_order
)
"""

_DAILY = _JOURNEYS + """,
daily AS (
    SELECT date, CAST(quarter(date) AS INTEGER) AS quarter, CAST(year(date) AS INTEGER) AS year,
           COUNT(DISTINCT ride_id) AS rides, COUNT(*) AS passengers,
           CAST(SUM(distance) AS BIGINT) AS distance
    FROM j WHERE date IS NOT NULL GROUP BY date
)
"""

TICKET_DISTANCE_SQL = _JOURNEYS + """
SELECT ticket_id, ride_id, date, distance FROM j
"""

ROUTE_CUMULATIVE_DISTANCE_SQL = """
SELECT route_id, station_order, station_id,
       CAST(SUM(COALESCE(distance, 0)) OVER (PARTITION BY route_id ORDER BY station_order) AS BIGINT)
           AS cum_distance
FROM routes
"""

DAILY_RIDERSHIP_SQL = _DAILY + """
SELECT date, quarter, year, rides, passengers, distance FROM daily
"""

QUARTER_TO_DATE_SQL = _DAILY + """
SELECT date, quarter, year,
       CAST(SUM(rides) OVER w AS BIGINT) AS rides,
       CAST(SUM(passengers) OVER w AS BIGINT) AS passengers,
       CAST(SUM(distance) OVER w AS BIGINT) AS distance
FROM daily
WINDOW w AS (PARTITION BY year, quarter ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

REPORT_TO_DATE_SQL = _DAILY + """
SELECT date,
       CAST(SUM(rides) OVER w AS BIGINT) AS rides,
       CAST(SUM(passengers) OVER w AS BIGINT) AS passengers,
       CAST(SUM(distance) OVER w AS BIGINT) AS distance
FROM daily
WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_TOTALS = """
SELECT 'quarter' AS level, quarter, year, CAST(SUM(rides) AS BIGINT) AS rides,
       CAST(SUM(passengers) AS BIGINT) AS passengers, CAST(SUM(distance) AS BIGINT) AS distance
FROM daily GROUP BY year, quarter
UNION ALL
SELECT 'year', NULL, year, CAST(SUM(rides) AS BIGINT), CAST(SUM(passengers) AS BIGINT),
       CAST(SUM(distance) AS BIGINT)
FROM daily GROUP BY year
"""

_GRAND_TOTAL = """
UNION ALL
SELECT 'total', NULL, NULL, CAST(SUM(rides) AS BIGINT), CAST(SUM(passengers) AS BIGINT),
       CAST(SUM(distance) AS BIGINT)
FROM daily
"""

PERIOD_ROLLUP_SQL = _DAILY + _TOTALS + _GRAND_TOTAL

_DAY_ROWS = """
SELECT 'day' AS level, date, quarter, year,
       CAST(SUM(rides) OVER w AS BIGINT) AS rides,
       CAST(SUM(passengers) OVER w AS BIGINT) AS passengers,
       CAST(SUM(distance) OVER w AS BIGINT) AS distance
FROM daily
WINDOW w AS (PARTITION BY year, quarter ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_TOTAL_ROWS = """
SELECT level, CAST(NULL AS DATE) AS date, quarter, year, rides, passengers, distance FROM (
""" + _TOTALS

RIDERSHIP_REPORT_SQL = _DAILY + _DAY_ROWS + "UNION ALL" + _TOTAL_ROWS + _GRAND_TOTAL + ")"


def _ranged(daily_cte: str, start: str, end: str) -> str:
    return daily_cte.replace(
        "FROM j WHERE date IS NOT NULL GROUP BY date",
        f"FROM j WHERE date BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY date",
    )


ACTIVE_DAY_REPORT_SQL = _ranged(_DAILY, "2021-01-01", "2024-12-31") + _DAY_ROWS + "UNION ALL" + _TOTAL_ROWS + ")"

CALENDAR_REPORT_SQL = _ranged(_DAILY, "2022-01-01", "2023-06-30").replace(
    "daily AS (", "measured AS ("
) + """,
daily AS (
    SELECT CAST(d.day AS DATE) AS date, CAST(quarter(d.day) AS INTEGER) AS quarter,
           CAST(year(d.day) AS INTEGER) AS year,
           COALESCE(m.rides, 0) AS rides, COALESCE(m.passengers, 0) AS passengers,
           COALESCE(m.distance, 0) AS distance
    FROM (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2023-06-30', INTERVAL 1 DAY)) AS day) d
    LEFT JOIN measured m ON m.date = CAST(d.day AS DATE)
)
""" + _DAY_ROWS + "UNION ALL" + _TOTAL_ROWS + ")"

REPORT_LINES_SQL = _ranged(_DAILY, "2021-01-01", "2024-12-31") + """,
report AS (""" + _DAY_ROWS + "UNION ALL" + _TOTAL_ROWS + """)
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY year NULLS LAST, quarter NULLS LAST, date NULLS LAST) AS BIGINT)
           AS line_no,
       CASE level
           WHEN 'day' THEN lpad(CAST(date AS VARCHAR), 15, ' ') || ' | '
               || lpad(CAST(passengers AS VARCHAR), 15, ' ') || ' | '
               || lpad(CAST(rides AS VARCHAR), 15, ' ') || ' | ' || lpad(CAST(distance AS VARCHAR), 15, ' ')
           WHEN 'quarter' THEN rpad('Q' || CAST(quarter AS VARCHAR), 10, ' ') || ' | '
               || lpad(CAST(passengers AS VARCHAR), 10, ' ') || ' | '
               || lpad(CAST(rides AS VARCHAR), 15, ' ') || ' | ' || lpad(CAST(distance AS VARCHAR), 15, ' ')
           ELSE rpad('Y' || CAST(year AS VARCHAR), 10, ' ') || ' | '
               || lpad(CAST(passengers AS VARCHAR), 15, ' ') || ' | '
               || lpad(CAST(rides AS VARCHAR), 10, ' ') || ' | ' || lpad(CAST(distance AS VARCHAR), 15, ' ')
       END AS line
FROM report
"""

DAILY_COUNTS_SQL = """
SELECT CAST(tt.planned_arrival_time AS DATE) AS date, COUNT(DISTINCT t.ride_id) AS rides,
       COUNT(*) AS passengers
FROM tickets t
JOIN ride_info r ON t.ride_id = r.ride_id
JOIN timetable tt ON tt.ride_id = t.ride_id AND tt.station_order = t.start_station_order
WHERE CAST(tt.planned_arrival_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
GROUP BY 1
"""

DAY_TOTALS_SQL = _JOURNEYS + """
SELECT DATE '2023-04-16' AS day, COUNT(DISTINCT ride_id) AS rides, COUNT(*) AS passengers,
       CAST(COALESCE(SUM(distance), 0) AS BIGINT) AS distance
FROM j WHERE date = DATE '2023-04-16'
"""

DAILY_REVENUE_SQL = """
SELECT CAST(tt.planned_arrival_time AS DATE) AS date, COUNT(*) AS tickets,
       CAST(SUM(t.price) AS DECIMAL(20, 2)) AS revenue
FROM tickets t
JOIN ride_info r ON t.ride_id = r.ride_id
JOIN timetable tt ON tt.ride_id = t.ride_id AND tt.station_order = t.start_station_order
WHERE tt.planned_arrival_time IS NOT NULL
GROUP BY 1
"""

ROUTE_RIDERSHIP_SQL = _JOURNEYS + """
SELECT route_id, COUNT(*) AS journeys, COUNT(DISTINCT ride_id) AS rides,
       CAST(SUM(distance) AS BIGINT) AS distance
FROM j GROUP BY route_id
"""

PASSENGER_TRAVEL_SUMMARY_SQL = _JOURNEYS + """,
bought AS (
    SELECT passenger_id, COUNT(*) AS tickets, COUNT(DISTINCT ride_id) AS rides,
           CAST(SUM(price) AS DECIMAL(20, 2)) AS spend
    FROM tickets WHERE passenger_id IS NOT NULL GROUP BY passenger_id
),
km AS (SELECT passenger_id, SUM(distance) AS km FROM j GROUP BY passenger_id)
SELECT b.passenger_id, b.tickets, b.rides, b.spend, CAST(COALESCE(km.km, 0) AS BIGINT) AS distance
FROM bought b LEFT JOIN km ON km.passenger_id = b.passenger_id
"""

PASSENGER_SEGMENT_MIX_SQL = _JOURNEYS.replace(
    "t.passenger_id, r.route_id", "t.passenger_id, r.route_id, t.end_station_order - t.start_station_order AS k"
) + """
SELECT route_id, CAST(k AS INTEGER) AS stops_travelled, COUNT(*) AS journeys,
       CAST(SUM(distance) AS BIGINT) AS distance
FROM j GROUP BY route_id, k
"""

TOP_PASSENGERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, passenger_id) AS INTEGER) AS rank, passenger_id,
       n AS tickets
FROM (SELECT passenger_id, COUNT(*) AS n FROM tickets WHERE passenger_id IS NOT NULL GROUP BY 1)
ORDER BY n DESC, passenger_id LIMIT 10
"""

TICKETS_PER_TRAIN_SQL = """
SELECT tr.id AS train_id, COUNT(t.ride_id) AS tickets
FROM trains tr
LEFT JOIN ride_info r ON r.train_id = tr.id
LEFT JOIN tickets t ON t.ride_id = r.ride_id
GROUP BY tr.id
"""


# ---------------------------------------------------------------- integrity checks

_UNIQUE_KEYS = (
    ("stations", ("id",)),
    ("passengers", ("passenger_id",)),
    ("crews", ("id",)),
    ("employees", ("id",)),
    ("routes_info", ("route_id",)),
    ("routes", ("route_id", "station_order")),
    ("wagon_types", ("id",)),
    ("wagon_types", ("type_name",)),
    ("wagons", ("id",)),
    ("trains", ("id",)),
    ("ride_info", ("ride_id",)),
    ("tickets", ("id",)),
    ("timetable", ("ride_id", "station_order")),
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(c)}' AS key_columns, "
    + " || '|' || ".join(f"CAST({x} AS VARCHAR)" for x in c)
    + " AS key_value, COUNT(*) AS occurrences FROM "
    + t
    + " WHERE "
    + " AND ".join(f"{x} IS NOT NULL" for x in c)
    + " GROUP BY "
    + ", ".join(c)
    + " HAVING COUNT(*) > 1"
    for t, c in _UNIQUE_KEYS
)

_FKS = (
    ("crews", "head_station_id", "SELECT id FROM stations"),
    ("employees", "assigned_station_id", "SELECT id FROM stations"),
    ("routes", "station_id", "SELECT id FROM stations"),
    ("trains", "head_station_id", "SELECT id FROM stations"),
    ("employees", "crew_id", "SELECT id FROM crews"),
    ("ride_info", "crew_id", "SELECT id FROM crews"),
    ("employees", "manager_id", "SELECT id FROM employees"),
    ("employees", "position_id", "SELECT * FROM range(1, 11)"),
    ("trains", "category_id", "SELECT * FROM range(1, 4)"),
    ("routes", "route_id", "SELECT route_id FROM routes_info"),
    ("ride_info", "route_id", "SELECT route_id FROM routes_info"),
    ("wagons", "wagon_type_id", "SELECT id FROM wagon_types"),
    ("ride_info", "train_id", "SELECT id FROM trains"),
    ("tickets", "ride_id", "SELECT ride_id FROM ride_info"),
    ("timetable", "ride_id", "SELECT ride_id FROM ride_info"),
    ("tickets", "passenger_id", "SELECT passenger_id FROM passengers"),
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS fk, CAST({c} AS BIGINT) AS value, COUNT(*) AS rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT * FROM ({ref}) WHERE 1=1 AND #1 IS NOT NULL) "
    f"GROUP BY {c}".replace("#1", "COLUMNS(*)")
    for t, c, ref in _FKS
)

_REQUIRED = (
    ("stations", "id"), ("stations", "station_name"), ("passengers", "passenger_id"),
    ("crews", "id"), ("employees", "id"), ("employees", "first_name"), ("employees", "last_name"),
    ("routes_info", "route_id"), ("routes", "route_id"), ("routes", "station_order"),
    ("routes", "distance"), ("wagon_types", "id"), ("wagon_types", "type_name"), ("wagons", "id"),
    ("wagons", "wagon_type_id"), ("trains", "id"), ("trains", "train_number"),
    ("ride_info", "ride_id"), ("tickets", "id"), ("tickets", "start_station_order"),
    ("tickets", "end_station_order"), ("tickets", "price"), ("timetable", "ride_id"),
    ("timetable", "station_order"),
)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {t}"
    for t, c in _REQUIRED
)

CHECK_ROW_RULES_SQL = """
SELECT 'routes' AS table_name, 'stop_order_positive' AS rule, route_id AS ref_id, station_order AS ref_order
FROM routes WHERE NOT (station_order > 0)
UNION ALL
SELECT 'tickets', 'start_before_end', id, CAST(NULL AS INTEGER) FROM tickets
WHERE NOT (start_station_order < end_station_order)
UNION ALL
SELECT 'timetable', 'planned_order', ride_id, station_order FROM timetable
WHERE NOT (planned_departure_time > planned_arrival_time)
UNION ALL
SELECT 'timetable', 'actual_order', ride_id, station_order FROM timetable
WHERE NOT (actual_departure_time > actual_arrival_time)
"""

_LENGTHS = (
    ("stations", "station_name", 100, "id"), ("employees", "first_name", 50, "id"),
    ("employees", "last_name", 50, "id"), ("employees", "email", 50, "id"),
    ("employees", "phone_number", 15, "id"), ("passengers", "email", 50, "passenger_id"),
    ("passengers", "phone_number", 15, "passenger_id"), ("trains", "train_number", 50, "id"),
    ("wagon_types", "type_name", 50, "id"),
)

CHECK_DOMAINS_SQL = """
SELECT 'ride_info' AS table_name, 'direction' AS column_name, 'enum' AS rule, ride_id AS row_id
FROM ride_info WHERE direction IS NOT NULL AND direction NOT IN ('forward', 'reverse')
UNION ALL
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}', '{c}', 'length', {k} FROM {t} WHERE length({c}) > {n}" for t, c, n, k in _LENGTHS
) + """
UNION ALL
SELECT 'passengers', 'passport_info', 'json', passenger_id FROM passengers
WHERE passport_info IS NOT NULL
  AND NOT (CASE WHEN json_valid(passport_info) THEN json_type(passport_info) = 'OBJECT' ELSE FALSE END)
"""

_ROUTE_N = """
    SELECT route_id, MAX(count_stations) AS n FROM routes_info
    WHERE route_id IS NOT NULL GROUP BY route_id HAVING COUNT(count_stations) = 1
"""

CHECK_STOP_ON_ROUTE_SQL = f"""
WITH n AS ({_ROUTE_N}),
x AS (
    SELECT tt.ride_id, tt.station_order,
           CASE WHEN r.ride_id IS NULL THEN 'unknown_ride'
                WHEN n.n IS NULL THEN 'unknown_route'
                WHEN tt.station_order < 1 OR tt.station_order > n.n THEN 'out_of_range' END AS reason
    FROM timetable tt
    LEFT JOIN ride_info r ON r.ride_id = tt.ride_id
    LEFT JOIN n ON n.route_id = r.route_id
)
SELECT ride_id, station_order, reason FROM x WHERE reason IS NOT NULL
"""

CHECK_TICKET_SEAT_SQL = """
WITH x AS (
    SELECT t.id AS ticket_id, t.ride_id, t.wagon_number, t.seat_number, tr.id AS train_id,
           CASE WHEN t.wagon_number BETWEEN 1 AND COALESCE(len(tr.wagons_ids), 0)
                THEN tr.wagons_ids[t.wagon_number] END AS wagon_id
    FROM tickets t
    JOIN ride_info r ON r.ride_id = t.ride_id
    LEFT JOIN trains tr ON tr.id = r.train_id
),
y AS (
    SELECT x.*, w.id AS known_wagon, wt.max_seat_number AS seats
    FROM x LEFT JOIN wagons w ON w.id = x.wagon_id
    LEFT JOIN wagon_types wt ON wt.id = w.wagon_type_id
)
SELECT ticket_id, ride_id,
       CASE WHEN train_id IS NULL THEN 'unknown_train'
            WHEN wagon_number IS NOT NULL AND known_wagon IS NULL THEN 'no_such_wagon'
            WHEN wagon_number IS NOT NULL AND seat_number IS NOT NULL
                 AND (seats IS NULL OR seat_number < 1 OR seat_number > seats) THEN 'no_such_seat'
       END AS reason
FROM y
WHERE CASE WHEN train_id IS NULL THEN 1
           WHEN wagon_number IS NOT NULL AND known_wagon IS NULL THEN 1
           WHEN wagon_number IS NOT NULL AND seat_number IS NOT NULL
                AND (seats IS NULL OR seat_number < 1 OR seat_number > seats) THEN 1 END = 1
"""

CHECK_CREW_STATION_SQL = """
SELECT e.id AS employee_id, e.crew_id, e.assigned_station_id, c.head_station_id
FROM employees e JOIN crews c ON c.id = e.crew_id
WHERE e.assigned_station_id IS NOT NULL AND c.head_station_id IS NOT NULL
  AND e.assigned_station_id <> c.head_station_id
"""

INTEGRITY_AUDIT_SQL = f"""
WITH v AS (
    SELECT 'unique' AS "check", table_name, COUNT(*) AS n FROM ({CHECK_UNIQUE_SQL}) GROUP BY table_name
    UNION ALL
    SELECT 'foreign_key', split_part(fk, '.', 1), SUM(rows) FROM ({CHECK_FOREIGN_KEYS_SQL}) GROUP BY 2
    UNION ALL
    SELECT 'not_null', table_name, SUM(nulls) FROM ({CHECK_NOT_NULL_SQL}) GROUP BY table_name
    UNION ALL
    SELECT 'row_rule', table_name, COUNT(*) FROM ({CHECK_ROW_RULES_SQL}) GROUP BY table_name
    UNION ALL
    SELECT 'domain', table_name, COUNT(*) FROM ({CHECK_DOMAINS_SQL}) GROUP BY table_name
    UNION ALL
    SELECT 'stop_on_route', 'timetable', COUNT(*) FROM ({CHECK_STOP_ON_ROUTE_SQL})
    UNION ALL
    SELECT 'ticket_seat', 'tickets', COUNT(*) FROM ({CHECK_TICKET_SEAT_SQL})
    UNION ALL
    SELECT 'crew_station', 'employees', COUNT(*) FROM ({CHECK_CREW_STATION_SQL})
)
SELECT "check", table_name, CAST(n AS BIGINT) AS violations FROM v WHERE n > 0
"""

PASSPORT_JSON_SQL = """
WITH p AS (
    SELECT passenger_id, passport_info AS s,
           CASE WHEN json_valid(passport_info) THEN json_type(passport_info) = 'OBJECT' ELSE FALSE END AS obj
    FROM passengers
),
m AS (
    SELECT passenger_id, obj,
           CASE WHEN obj THEN CASE WHEN json_type(s, '$.fullName') = 'VARCHAR' THEN json_extract_string(s, '$.fullName') END END
               AS full_name,
           CASE WHEN obj THEN CASE WHEN json_type(s, '$.passport') = 'VARCHAR' THEN json_extract_string(s, '$.passport') END END
               AS passport
    FROM p
)
SELECT passenger_id, full_name, passport,
       obj AND full_name IS NOT NULL AND passport IS NOT NULL AS valid,
       CASE WHEN obj AND full_name IS NOT NULL AND passport IS NOT NULL
            THEN CAST(json_object('fullName', full_name, 'passport', passport) AS VARCHAR) END AS document
FROM m
"""


# ---------------------------------------------------------------- network and fleet

_RIDES = f"""
n AS ({_ROUTE_N}),
rides AS (
    SELECT r.ride_id, r.route_id, r.train_id, r.crew_id,
           CASE WHEN lower(trim(r.direction)) IN ('forward', 'прямое') THEN 'forward'
                WHEN lower(trim(r.direction)) IN ('reverse', 'обратное') THEN 'reverse' END AS direction,
           n.n
    FROM ride_info r LEFT JOIN n ON n.route_id = r.route_id
)
"""

_POSITIONED = _RIDES + """,
stops AS (
    SELECT tt.*, rides.route_id, rides.direction, rides.n,
           CAST(CASE WHEN rides.direction = 'forward' THEN tt.station_order
                     ELSE rides.n - tt.station_order + 1 END AS INTEGER) AS position
    FROM timetable tt JOIN rides ON rides.ride_id = tt.ride_id
    WHERE rides.direction IS NOT NULL AND rides.n IS NOT NULL
)
"""

COLLECT_IDS_SQL = """
SELECT route_id, CAST(COUNT(*) AS INTEGER) AS stops,
       list(station_id ORDER BY station_order, station_id) AS station_ids
FROM routes GROUP BY route_id
"""

_CONSIST = """
consist AS (
    SELECT tr.id AS train_id, CAST(u.i AS INTEGER) AS wagon_number, tr.wagons_ids[u.i] AS wagon_id
    FROM trains tr, LATERAL (SELECT unnest(generate_series(1, len(tr.wagons_ids))) AS i) u
    WHERE tr.wagons_ids IS NOT NULL AND len(tr.wagons_ids) > 0
),
resolved AS (
    SELECT c.train_id, c.wagon_number, c.wagon_id, w.wagon_type_id, wt.max_seat_number AS seats,
           w.id IS NOT NULL AS wagon_known
    FROM consist c LEFT JOIN wagons w ON w.id = c.wagon_id
    LEFT JOIN wagon_types wt ON wt.id = w.wagon_type_id
)
"""

TRAIN_CONSIST_SQL = "WITH " + _CONSIST + """
SELECT train_id, wagon_number, wagon_id, wagon_type_id, seats FROM resolved
"""

TRAIN_CAPACITY_SQL = "WITH " + _CONSIST + """
SELECT tr.id AS train_id, CAST(COUNT(r.seats) AS INTEGER) AS wagons,
       CAST(COALESCE(SUM(r.seats), 0) AS BIGINT) AS seats,
       CAST(COUNT(r.train_id) - COUNT(r.seats) AS INTEGER) AS unresolved
FROM trains tr LEFT JOIN resolved r ON r.train_id = tr.id
GROUP BY tr.id
"""

SEAT_INVENTORY_SQL = "WITH " + _CONSIST + """
SELECT ri.ride_id, r.wagon_number, CAST(unnest(generate_series(1, r.seats)) AS INTEGER) AS seat_number
FROM ride_info ri JOIN resolved r ON r.train_id = ri.train_id
WHERE r.seats IS NOT NULL AND r.seats >= 1
"""

TRAVEL_POSITION_SQL = "WITH " + _RIDES + """
SELECT tt.ride_id, tt.station_order, rides.direction,
       CAST(CASE WHEN rides.n IS NULL THEN NULL
                 WHEN rides.direction = 'forward' THEN tt.station_order
                 WHEN rides.direction = 'reverse' THEN rides.n - tt.station_order + 1 END AS INTEGER)
           AS position
FROM timetable tt LEFT JOIN rides ON rides.ride_id = tt.ride_id
"""

ADJACENT_STOPS_SQL = "WITH " + _POSITIONED + """
SELECT c.ride_id, c.station_order, p.station_order AS prev_station_order,
       p.planned_departure_time AS prev_planned_departure, c.planned_arrival_time AS planned_arrival
FROM stops c JOIN stops p ON p.ride_id = c.ride_id AND p.position = c.position - 1
WHERE c.position >= 2
"""

_LEG_RUNS = _POSITIONED + """,
station_at AS (
    SELECT route_id, station_order, MAX(station_id) AS station_id FROM routes
    GROUP BY route_id, station_order HAVING COUNT(*) = 1
),
legs AS (
    SELECT c.ride_id, f.station_id AS from_station_id, t.station_id AS to_station_id,
           epoch_us(c.planned_arrival_time) - epoch_us(p.planned_departure_time) AS run_us
    FROM stops c JOIN stops p ON p.ride_id = c.ride_id AND p.position = c.position - 1
    JOIN station_at f ON f.route_id = c.route_id AND f.station_order = p.station_order
    JOIN station_at t ON t.route_id = c.route_id AND t.station_order = c.station_order
    WHERE c.position >= 2
      AND epoch_us(c.planned_arrival_time) - epoch_us(p.planned_departure_time) > 0
)
"""

LEG_RUN_TIME_SQL = "WITH " + _LEG_RUNS + """
SELECT from_station_id, to_station_id, COUNT(*) AS legs,
       CAST(floor(SUM(run_us) / COUNT(*)) AS DOUBLE) / 1000000.0 AS mean_run_seconds
FROM legs GROUP BY 1, 2
"""

# ---------------------------------------------------------------- keys

KEY_HIGH_WATER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COALESCE(MAX({k}), 0) AS BIGINT) AS max_key FROM {t}"
    for t, k in (
        ("stations", "id"), ("passengers", "passenger_id"), ("crews", "id"), ("employees", "id"),
        ("routes_info", "route_id"), ("wagon_types", "id"), ("wagons", "id"), ("trains", "id"),
        ("ride_info", "ride_id"), ("tickets", "id"),
    )
)

USED_ROUTE_IDS_SQL = """
SELECT route_id FROM routes_info WHERE route_id IS NOT NULL
UNION
SELECT route_id FROM ride_info WHERE route_id IS NOT NULL
"""

ASSIGN_SERIAL_IDS_SQL = """
SELECT CAST((SELECT COALESCE(MAX(route_id), 0) FROM routes_info)
            + ROW_NUMBER() OVER (ORDER BY count_stations NULLS LAST) AS BIGINT) AS route_id,
       count_stations
FROM routes_info WHERE route_id IS NULL
"""

FILL_ROUTE_IDS_SQL = """
WITH used AS (""" + USED_ROUTE_IDS_SQL + """),
batch AS (
    SELECT count_stations, ROW_NUMBER() OVER (ORDER BY count_stations NULLS LAST) AS k
    FROM routes_info WHERE route_id IS NULL
),
free AS (
    SELECT c.id AS route_id, ROW_NUMBER() OVER (ORDER BY c.id) AS k
    FROM range(1, (SELECT COUNT(*) FROM used) + (SELECT COUNT(*) FROM batch) + 1) c(id)
    WHERE c.id NOT IN (SELECT route_id FROM used)
)
SELECT CAST(f.route_id AS BIGINT) AS route_id, b.count_stations FROM batch b JOIN free f ON f.k = b.k
"""

TYPED_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows, {c} AS columns FROM {t}"
    for t, c in (
        ("stations", 2), ("passengers", 4), ("crews", 2), ("employees", 9), ("routes_info", 2),
        ("routes", 4), ("wagon_types", 3), ("wagons", 2), ("trains", 5), ("ride_info", 5),
        ("tickets", 8), ("timetable", 6),
    )
)

LOOKUP_TABLES_SQL = """
SELECT lookup, CAST(id AS BIGINT) AS id, name, CAST(seats AS INTEGER) AS seats FROM (VALUES
    ('category', 1, 'express', NULL), ('category', 2, 'passenger', NULL), ('category', 3, 'freight', NULL),
    ('position', 1, 'signaller', NULL),
    ('position', 2, 'track inspector', NULL),
    ('position', 3, 'station manager', NULL),
    ('position', 4, 'ticket inspector', NULL),
    ('position', 5, 'shunter', NULL),
    ('position', 6, 'catering steward', NULL),
    ('position', 7, 'platform attendant', NULL),
    ('position', 8, 'timetable planner', NULL),
    ('position', 9, 'rolling stock fitter', NULL),
    ('position', 10, 'freight loader', NULL)
) v(lookup, id, name, seats)
UNION ALL
SELECT 'wagon_type', id, type_name, max_seat_number FROM wagon_types
"""

# ---------------------------------------------------------------- timetable

DELAYED_STOPS_SQL = """
SELECT * FROM timetable
WHERE CAST(planned_arrival_time AS DATE) = DATE '2023-04-16'
  AND actual_arrival_time <> planned_arrival_time
"""

ABSORB_DELAYS_SQL = """
SELECT ride_id, station_order,
       CASE WHEN c THEN actual_arrival_time ELSE planned_arrival_time END AS planned_arrival_time,
       CASE WHEN c THEN actual_departure_time ELSE planned_departure_time END AS planned_departure_time,
       actual_arrival_time, actual_departure_time
FROM (SELECT *, COALESCE(CAST(planned_arrival_time AS DATE) = DATE '2023-04-16'
                         AND actual_arrival_time <> planned_arrival_time, FALSE) AS c FROM timetable)
"""

TIMETABLE_BY_DAY_SQL = """
SELECT * FROM timetable
WHERE planned_arrival_time >= TIMESTAMP '2022-03-15' AND planned_arrival_time < TIMESTAMP '2022-03-16'
"""

RIDE_SCHEDULE_SUMMARY_SQL = """
SELECT ride_id, COUNT(*) AS stops, MIN(planned_departure_time) AS first_departure,
       MAX(planned_arrival_time) AS last_arrival,
       (epoch_us(MAX(planned_arrival_time)) - epoch_us(MIN(planned_departure_time))) / 1000000.0
           AS duration_seconds
FROM timetable GROUP BY ride_id
"""

CREW_MONTHLY_RIDES_SQL = """
WITH s AS (SELECT ride_id, MIN(planned_arrival_time) AS start FROM timetable GROUP BY ride_id)
SELECT r.crew_id, CAST(date_trunc('month', s.start) AS DATE) AS month, COUNT(DISTINCT r.ride_id) AS rides
FROM ride_info r JOIN s ON s.ride_id = r.ride_id
WHERE r.crew_id IS NOT NULL AND s.start IS NOT NULL
GROUP BY 1, 2
"""

DELAY_SUMMARY_DAILY_SQL = """
WITH d AS (
    SELECT CAST(planned_arrival_time AS DATE) AS date,
           (epoch_us(actual_arrival_time) - epoch_us(planned_arrival_time)) / 1000000.0 AS delay
    FROM timetable WHERE planned_arrival_time IS NOT NULL AND actual_arrival_time IS NOT NULL
)
SELECT date, COUNT(*) AS stops, COUNT(*) FILTER (WHERE delay > 0) AS late,
       COUNT(*) FILTER (WHERE delay < 0) AS early, AVG(delay) AS mean_delay_seconds,
       MAX(delay) AS max_delay_seconds
FROM d GROUP BY date
"""

STATION_DEPARTURES_DAILY_SQL = """
WITH station_at AS (
    SELECT route_id, station_order, MAX(station_id) AS station_id FROM routes
    GROUP BY route_id, station_order HAVING COUNT(*) = 1
)
SELECT station_at.station_id, CAST(tt.planned_departure_time AS DATE) AS date, COUNT(*) AS departures,
       COUNT(DISTINCT tt.ride_id) AS rides
FROM timetable tt JOIN ride_info r ON r.ride_id = tt.ride_id
JOIN station_at ON station_at.route_id = r.route_id AND station_at.station_order = tt.station_order
WHERE tt.planned_departure_time IS NOT NULL
GROUP BY 1, 2
"""

# ---------------------------------------------------------------- tickets

DEDUPE_TICKETS_SQL = """
WITH d AS (SELECT DISTINCT * FROM tickets),
c AS (SELECT id, COUNT(*) AS n FROM d GROUP BY id)
SELECT d.*, CASE WHEN c.n > 1 THEN 'conflict' ELSE 'kept' END AS status
FROM d JOIN c ON c.id = d.id
"""

DOUBLE_BOOKED_SEATS_SQL = """
WITH t AS (
    SELECT DISTINCT id, ride_id, wagon_number, seat_number, start_station_order AS s, end_station_order AS e
    FROM tickets
    WHERE wagon_number IS NOT NULL AND seat_number IS NOT NULL AND start_station_order < end_station_order
)
SELECT a.ride_id, a.wagon_number, a.seat_number, LEAST(a.id, b.id) AS ticket_a,
       GREATEST(a.id, b.id) AS ticket_b
FROM t a JOIN t b ON a.ride_id = b.ride_id AND a.wagon_number = b.wagon_number
    AND a.seat_number = b.seat_number AND a.id <> b.id AND a.s < b.e AND b.s < a.e
QUALIFY row_number() OVER (
    PARTITION BY LEAST(a.id, b.id), GREATEST(a.id, b.id) ORDER BY a.ride_id, a.wagon_number, a.seat_number
) = 1
"""

LEG_LOAD_SQL = f"""
WITH n AS ({_ROUTE_N}),
rides AS (SELECT r.ride_id, n.n FROM ride_info r JOIN n ON n.route_id = r.route_id WHERE n.n >= 2),
legs AS (SELECT ride_id, CAST(unnest(generate_series(1, n - 1)) AS INTEGER) AS leg FROM rides)
SELECT l.ride_id, l.leg, COUNT(t.ride_id) AS load
FROM legs l LEFT JOIN tickets t ON t.ride_id = l.ride_id AND t.start_station_order < t.end_station_order
    AND t.start_station_order <= l.leg AND t.end_station_order >= l.leg + 1
GROUP BY 1, 2
"""

SEAT_OCCUPANCY_SQL = f"""
WITH n AS ({_ROUTE_N}),
""" + _CONSIST + """,
seats AS (
    SELECT tr.id AS train_id, COALESCE(SUM(CASE WHEN r.wagon_known AND r.seats >= 1 THEN r.seats END), 0) AS seats
    FROM trains tr LEFT JOIN resolved r ON r.train_id = tr.id GROUP BY tr.id
),
rides AS (
    SELECT ri.ride_id, n.n, s.seats FROM ride_info ri JOIN n ON n.route_id = ri.route_id
    JOIN seats s ON s.train_id = ri.train_id
),
sold AS (
    SELECT t.ride_id, SUM(t.end_station_order - t.start_station_order) AS sold
    FROM tickets t JOIN rides r ON r.ride_id = t.ride_id
    WHERE t.start_station_order >= 1 AND t.start_station_order < t.end_station_order
      AND t.end_station_order <= r.n
    GROUP BY 1
)
SELECT r.ride_id, CAST(r.seats AS BIGINT) AS seats, CAST(r.seats * (r.n - 1) AS BIGINT) AS offered,
       CAST(COALESCE(s.sold, 0) AS BIGINT) AS sold,
       CASE WHEN r.seats * (r.n - 1) <> 0 THEN COALESCE(s.sold, 0) / (r.seats * (r.n - 1)) END AS occupancy
FROM rides r LEFT JOIN sold s ON s.ride_id = r.ride_id
"""

MANAGER_CHAIN_DEPTH_SQL = """
WITH RECURSIVE walk(employee_id, cur, depth, visited, status) AS (
    SELECT id, id, 0, [id], CAST(NULL AS VARCHAR) FROM employees
    UNION ALL
    SELECT w.employee_id, e.manager_id, w.depth + 1, list_append(w.visited, e.manager_id),
           CASE WHEN m.id IS NULL THEN 'broken'
                WHEN list_contains(w.visited, e.manager_id) THEN 'cycle' END
    FROM walk w JOIN employees e ON e.id = w.cur
    LEFT JOIN employees m ON m.id = e.manager_id
    WHERE w.status IS NULL AND e.manager_id IS NOT NULL
),
last AS (
    SELECT employee_id, arg_max(cur, depth) AS cur, MAX(depth) AS depth, arg_max(status, depth) AS status
    FROM walk GROUP BY employee_id
)
SELECT employee_id,
       CASE WHEN status IS NULL THEN CAST(depth AS INTEGER) END AS depth,
       CASE WHEN status IS NULL THEN cur END AS top_manager_id,
       COALESCE(status, 'ok') AS status
FROM last
"""


# ---------------------------------------------------------------- punctuality

STATION_DWELL_SUMMARY_SQL = """
WITH station_at AS (
    SELECT route_id, station_order, MAX(station_id) AS station_id FROM routes
    GROUP BY route_id, station_order HAVING COUNT(*) = 1
),
s AS (
    SELECT station_at.station_id, CAST(date_trunc('month', tt.planned_arrival_time) AS DATE) AS month,
           (epoch_us(tt.planned_departure_time) - epoch_us(tt.planned_arrival_time)) / 1000000.0 AS planned,
           (epoch_us(tt.actual_departure_time) - epoch_us(tt.actual_arrival_time)) / 1000000.0 AS actual
    FROM timetable tt JOIN ride_info r ON r.ride_id = tt.ride_id
    JOIN station_at ON station_at.route_id = r.route_id AND station_at.station_order = tt.station_order
    WHERE tt.planned_arrival_time IS NOT NULL
)
SELECT station_id, month, COUNT(planned) AS stops, AVG(planned) AS mean_planned_dwell_seconds,
       AVG(actual) AS mean_actual_dwell_seconds, AVG(actual - planned) AS mean_dwell_overrun_seconds
FROM s GROUP BY 1, 2
"""

DELAY_PROPAGATION_SQL = "WITH " + _POSITIONED + """,
legs AS (
    SELECT c.route_id,
           epoch_us(c.actual_arrival_time) - epoch_us(c.planned_arrival_time) AS a,
           epoch_us(p.actual_departure_time) - epoch_us(p.planned_departure_time) AS d
    FROM stops c JOIN stops p ON p.ride_id = c.ride_id AND p.position = c.position - 1
    WHERE c.position >= 2
),
x AS (
    SELECT route_id, a, GREATEST(a, 0) AS pa, LEAST(GREATEST(a, 0), GREATEST(d, 0)) AS inh
    FROM legs WHERE a IS NOT NULL AND d IS NOT NULL
)
SELECT route_id, COUNT(*) AS legs, COUNT(*) FILTER (WHERE a > 0) AS late_legs,
       SUM(inh) / 1000000.0 AS inherited_delay_seconds, SUM(pa - inh) / 1000000.0 AS created_delay_seconds
FROM x GROUP BY route_id
"""
