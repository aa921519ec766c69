"""Integrity checks over the operations tables.

Each check returns the violating rows (or values) in a fixed shape; an empty
result means the rule holds. The checks mirror the model's constraints
(keys, foreign keys, required columns, row rules, domains) plus the
cross-table rules the model states but cannot enforce (stop on the ride's
route, ticket seat in the train's consist, employee at the crew's home
station).

Scale notes: key and reference checks pre-aggregate the referencing values
per task before any shuffle, so a hot value (the group-booking passenger,
the busiest route) costs one row per task; anti-joins then run against the
distinct referenced keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.operators.joins import bounded_broadcast, broadcast_limit
from railspark.operators.network import resolved_positions, route_lengths
from railspark.session import scratch_dir
from railspark.sources.schemas import TEXT_LIMITS
from railspark.sources.tables import Store

# Primary and unique keys checked for repeats, as (table, columns).
UNIQUE_KEYS = (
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

# Foreign keys as (table, column, referenced table, referenced column); a
# referenced table of None means a fixed code range (low, high) instead.
FOREIGN_KEYS = (
    ("crews", "head_station_id", "stations", "id"),
    ("employees", "assigned_station_id", "stations", "id"),
    ("routes", "station_id", "stations", "id"),
    ("trains", "head_station_id", "stations", "id"),
    ("employees", "crew_id", "crews", "id"),
    ("ride_info", "crew_id", "crews", "id"),
    ("employees", "manager_id", "employees", "id"),
    ("employees", "position_id", None, (1, 10)),
    ("trains", "category_id", None, (1, 3)),
    ("routes", "route_id", "routes_info", "route_id"),
    ("ride_info", "route_id", "routes_info", "route_id"),
    ("wagons", "wagon_type_id", "wagon_types", "id"),
    ("ride_info", "train_id", "trains", "id"),
    ("tickets", "ride_id", "ride_info", "ride_id"),
    ("timetable", "ride_id", "ride_info", "ride_id"),
    ("tickets", "passenger_id", "passengers", "passenger_id"),
)

# Required (NOT NULL or key) columns of the model.
REQUIRED_COLUMNS = (
    ("stations", "id"),
    ("stations", "station_name"),
    ("passengers", "passenger_id"),
    ("crews", "id"),
    ("employees", "id"),
    ("employees", "first_name"),
    ("employees", "last_name"),
    ("routes_info", "route_id"),
    ("routes", "route_id"),
    ("routes", "station_order"),
    ("routes", "distance"),
    ("wagon_types", "id"),
    ("wagon_types", "type_name"),
    ("wagons", "id"),
    ("wagons", "wagon_type_id"),
    ("trains", "id"),
    ("trains", "train_number"),
    ("ride_info", "ride_id"),
    ("tickets", "id"),
    ("tickets", "start_station_order"),
    ("tickets", "end_station_order"),
    ("tickets", "price"),
    ("timetable", "ride_id"),
    ("timetable", "station_order"),
)

# Conditions that no row may meet, as (table, rule, condition). One that involves NULL isn't met.
ROW_RULES = (
    ("routes", "stop_order_positive", "station_order <= 0"),
    ("tickets", "start_before_end", "start_station_order >= end_station_order"),
    ("timetable", "planned_order", "planned_departure_time <= planned_arrival_time"),
    ("timetable", "actual_order", "actual_departure_time <= actual_arrival_time"),
)

# Columns that name a row in the results of the checks.
ROW_KEYS = {
    "stations": ("id",),
    "passengers": ("passenger_id",),
    "crews": ("id",),
    "employees": ("id",),
    "routes_info": ("route_id",),
    "routes": ("route_id", "station_order"),
    "wagon_types": ("id",),
    "wagons": ("id",),
    "trains": ("id",),
    "ride_info": ("ride_id",),
    "tickets": ("id",),
    "timetable": ("ride_id", "station_order"),
}

DIRECTIONS = ("forward", "reverse")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def check_unique(store: Store, keys=UNIQUE_KEYS) -> DataFrame:
    """Key values occurring on more than one row: ``table_name, key_columns, key_value, occurrences``.

    A key value with a NULL part is never a duplicate. Values are rendered
    as text joined by '|'.
    """
    frames = []
    for table, cols in keys:
        df = store[table]
        not_null = F.lit(True)
        for c in cols:
            not_null = not_null & F.col(c).isNotNull()
        frames.append(
            df.filter(not_null)
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                F.col("occurrences").cast("bigint").alias("occurrences"),
            )
        )
    return _union_all(frames)


def check_foreign_keys(store: Store, keys=FOREIGN_KEYS) -> DataFrame:
    """Orphan references: ``fk, value, rows`` per referencing value found nowhere.

    NULL references pass. Referencing values are counted first (partial
    aggregation per task), then anti-joined to the distinct referenced keys.
    """
    frames = []
    for table, col, ref_table, ref in keys:
        counts = (
            store[table]
            .filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        if ref_table is None:
            low, high = ref
            orphans = counts.filter(~F.col("value").between(low, high))
        else:
            referenced = (
                store[ref_table].select(F.col(ref).alias("value")).filter(F.col("value").isNotNull())
            )
            orphans = counts.join(referenced, "value", "left_anti")
        frames.append(
            orphans.select(
                F.lit(f"{table}.{col}").alias("fk"),
                F.col("value").cast("bigint").alias("value"),
                F.col("rows").cast("bigint").alias("rows"),
            )
        )
    return _union_all(frames)


def check_not_null(store: Store, columns=REQUIRED_COLUMNS) -> DataFrame:
    """NULL counts of every required column, zero counts included.

    One scan per table computes all of its columns' counts at once.
    """
    by_table: dict[str, list[str]] = {}
    for table, col in columns:
        by_table.setdefault(table, []).append(col)
    frames = []
    for table, cols in by_table.items():
        counts = store[table].agg(
            *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in cols]
        )
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])
        ).alias("_c")
        frames.append(
            counts.select(stacked).select(
                F.lit(table).alias("table_name"),
                F.col("_c.column_name").alias("column_name"),
                F.col("_c.nulls").cast("bigint").alias("nulls"),
            )
        )
    return _union_all(frames)


def json_object_ok(text: Column) -> Column:
    """True when ``text`` is one well-formed JSON object (NULL stays NULL).

    The parser ignores whatever follows a complete value. So the text is read as an array's only
    element, and again with a 0 behind it: a text that ended the array early would
    hide the 0. Repeated names are well-formed; the session setting for them is made by
    :func:`railspark.session.apply_planning_conf`.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    is_object = F.schema_of_variant(F.variant_get(alone, "$[0]", "variant")).startswith("OBJECT")
    one_value = F.variant_get(alone, "$[1]", "variant").isNull() & (F.try_variant_get(followed, "$[1]", "int") == 0)
    return F.when(text.isNotNull(), F.coalesce(is_object & one_value, F.lit(False)))


def row_rules(table: str) -> list[tuple[str, str, Column]]:
    """All rules that a row of the table can break by itself: check, rule and when it is broken."""
    rules = [("not_null", c, F.col(c).isNull()) for t, c in REQUIRED_COLUMNS if t == table]
    rules += [("row_rule", rule, F.expr(condition)) for t, rule, condition in ROW_RULES if t == table]
    if table == "ride_info":
        rules.append(("domain", "enum:direction", ~F.col("direction").isin(*DIRECTIONS)))
    rules += [("domain", f"length:{c}", F.char_length(c) > limit) for t, c, limit in TEXT_LIMITS if t == table]
    if table == "passengers":
        rules.append(("domain", "json:passport_info", ~json_object_ok(F.col("passport_info"))))
    return rules


def broken_rules(store: Store, check: str) -> DataFrame:
    """``table_name, rule, key``: one row for each row and rule of one check that it breaks; one scan per table."""
    frames = []
    for table, keys in ROW_KEYS.items():
        broken = [F.when(condition, F.lit(rule)) for c, rule, condition in row_rules(table) if c == check]
        if broken:
            key = F.array(*[F.col(k).cast("bigint") for k in keys]).alias("key")
            rows = store[table].filter(F.coalesce(*broken, F.lit(None)).isNotNull())
            rule = F.explode(F.array_compact(F.array(*broken))).alias("rule")
            frames.append(rows.select(F.lit(table).alias("table_name"), rule, key))
    return _union_all(frames)


def check_row_rules(store: Store) -> DataFrame:
    """Rows breaking a row rule; a rule whose inputs include NULL passes.

    Rules: stop order positive (routes), ticket start before end (tickets),
    departure strictly after arrival, planned and actual (timetable).
    """
    return broken_rules(store, "row_rule").select(
        "table_name", "rule", F.get("key", F.lit(0)).alias("ref_id"), F.get("key", F.lit(1)).cast("int").alias("ref_order")
    )


def check_domains(store: Store) -> DataFrame:
    """Values outside their domain: ``table_name, column_name, rule, row_id``.

    'enum': ride direction not exactly 'forward' or 'reverse'; 'length':
    more characters than the column allows; 'json': passport text that is
    not one well-formed JSON object. NULL passes every rule.
    """
    rule = F.split("rule", ":")
    return broken_rules(store, "domain").select(
        "table_name", rule[1].alias("column_name"), rule[0].alias("rule"), F.get("key", F.lit(0)).alias("row_id")
    )


def stop_on_route_reason(timetable: DataFrame, ride_info: DataFrame, routes_info: DataFrame) -> DataFrame:
    """Every timetable row with the reason its stop is not on the ride's route, or NULL.

    'unknown_ride', then 'unknown_route' (NULL route or no single header
    count), then 'out_of_range' (order outside 1..count). Keeps all timetable
    columns.
    """
    rides = ride_info.select("ride_id", "route_id", F.lit(True).alias("_ride_known"))
    lengths = bounded_broadcast(route_lengths(routes_info))
    joined = timetable.join(rides, "ride_id", "left").join(lengths, "route_id", "left")
    reason = (
        F.when(F.col("_ride_known").isNull(), F.lit("unknown_ride"))
        .when(F.col("n").isNull(), F.lit("unknown_route"))
        .when(
            (F.col("station_order") < 1) | (F.col("station_order") > F.col("n")),
            F.lit("out_of_range"),
        )
    )
    return joined.withColumn("reason", reason).drop("_ride_known", "route_id", "n")


def check_stop_on_route(store: Store) -> DataFrame:
    """Timetable rows whose stop does not lie on the ride's own route."""
    return (
        stop_on_route_reason(store.timetable, store.ride_info, store.routes_info)
        .filter(F.col("reason").isNotNull())
        .select("ride_id", "station_order", "reason")
    )


def ticket_seat_reason(store: Store) -> DataFrame:
    """Every tickets row with the reason its seat is not in the ride's train, or NULL.

    First failing reason of 'unknown_train', 'no_such_wagon', 'no_such_seat'.
    The consist (one row per train and wagon position) is small next to the
    tickets and broadcast after a size check, so the hot train does not skew
    the join. Keeps all ticket columns.
    """
    rides = store.ride_info.select("ride_id", "train_id", F.lit(True).alias("_ride_known"))
    known_trains = bounded_broadcast(
        store.trains.select(F.col("id").alias("train_id"), F.lit(True).alias("_train_known")).dropDuplicates(["train_id"])
    )
    consist = bounded_broadcast(
        resolved_positions(store.trains, store.wagons, store.wagon_types).select(
            "train_id", "wagon_number", "wagon_known", "seats"
        )
    )
    joined = (
        store.tickets.join(rides, "ride_id", "left")
        .join(known_trains, "train_id", "left")
        .join(consist, ["train_id", "wagon_number"], "left")
    )
    wagon_ok = F.coalesce(F.col("wagon_known"), F.lit(False))
    seat_bad = F.col("seats").isNull() | ~F.col("seat_number").between(F.lit(1), F.col("seats"))
    reason = (
        F.when(F.col("_ride_known").isNull(), F.lit(None))
        .when(F.col("_train_known").isNull(), F.lit("unknown_train"))
        .when(F.col("wagon_number").isNotNull() & ~wagon_ok, F.lit("no_such_wagon"))
        .when(
            F.col("wagon_number").isNotNull() & F.col("seat_number").isNotNull() & seat_bad,
            F.lit("no_such_seat"),
        )
    )
    return joined.select(*store.tickets.columns, reason.alias("reason"))


def check_ticket_seat(store: Store) -> DataFrame:
    """Tickets whose wagon is not in the ride's train or whose seat is not in that wagon."""
    return ticket_seat_reason(store).filter("reason is not null").select(F.col("id").alias("ticket_id"), "ride_id", "reason")


def check_crew_station(store: Store) -> DataFrame:
    """Employees whose assigned station differs from their crew's home station.

    Crews are a fixed, small table and are broadcast.
    """
    crews = F.broadcast(
        store.crews.select(F.col("id").alias("crew_id"), "head_station_id")
    )
    return (
        store.employees.select(F.col("id").alias("employee_id"), "crew_id", "assigned_station_id")
        .join(crews, "crew_id")
        .filter(
            F.col("assigned_station_id").isNotNull()
            & F.col("head_station_id").isNotNull()
            & (F.col("assigned_station_id") != F.col("head_station_id"))
        )
        .select("employee_id", "crew_id", "assigned_station_id", "head_station_id")
    )


def _with_reason(store: Store, table: str) -> DataFrame:
    """The table with the rule across tables that each row breaks, or NULL, as ``reason``."""
    if table == "timetable":
        return stop_on_route_reason(store.timetable, store.ride_info, store.routes_info)
    if table == "tickets":
        return ticket_seat_reason(store)
    if table == "employees":
        homes = F.broadcast(store.crews.select(F.col("id").alias("crew_id"), F.col("head_station_id").alias("_home")))
        away = F.when(F.col("assigned_station_id") != F.col("_home"), F.lit("crew_station"))
        return store.employees.join(homes, "crew_id", "left").withColumn("reason", away).drop("_home")
    return store[table].withColumn("reason", F.lit(None).cast("string"))


CROSS_CHECKS = {"timetable": "stop_on_route", "tickets": "ticket_seat", "employees": "crew_station"}


def offending_values(store: Store) -> DataFrame:
    """``check, rule, value``: repeated keys and references that lead nowhere, each value once."""
    unique = check_unique(store).select(
        F.lit("unique").alias("check"), F.concat_ws(".", "table_name", "key_columns").alias("rule"), F.col("key_value").alias("value")
    )
    orphans = check_foreign_keys(store).select(
        F.lit("foreign_key").alias("check"), F.col("fk").alias("rule"), F.col("value").cast("string").alias("value")
    )
    return unique.union(orphans)


def table_violations(store: Store, table: str, offending: DataFrame, counts: dict[str, int]) -> DataFrame:
    """``check, table_name, rule, row_key, value``: every row of a table with every rule that it breaks.

    ``offending`` has the values of :func:`offending_values`, and ``counts`` how many
    there are for each rule. The table itself is read once; offending values, few next to
    it, are looked up for each row.
    """
    rows, limit = _with_reason(store, table), broadcast_limit(store.spark)

    def violation(check: str, rule: Column, value: Column) -> Column:
        return F.struct(F.lit(check).alias("check"), rule.alias("rule"), value.cast("string").alias("value"))

    # Unlike concat_ws, concat gives NULL for a key with a NULL part.
    references = [("unique", f"{t}.{','.join(c)}", c) for t, c in UNIQUE_KEYS if t == table]
    references += [("foreign_key", f"{t}.{c}", (c,)) for t, c, *_ in FOREIGN_KEYS if t == table]
    broken = [F.when(condition, violation(check, F.lit(rule), F.lit(None))) for check, rule, condition in row_rules(table)]
    for check, rule, columns in references:
        if rule in counts:
            name = f"_found_{len(broken)}"
            found = offending.filter(F.col("rule") == rule).select(F.col("value").alias(name))
            found = F.broadcast(found) if counts[rule] <= limit else found
            value = F.concat(*[x for c in columns for x in (F.lit("|"), F.col(c).cast("string"))][1:])
            rows = rows.withColumn("_value", value).join(found, F.col("_value") == F.col(name), "left").drop("_value")
            broken.append(F.when(F.col(name).isNotNull(), violation(check, F.lit(rule), F.col(name))))
    if table in CROSS_CHECKS:
        across = violation(CROSS_CHECKS[table], F.col("reason"), F.lit(None))
        broken.append(F.when(F.col("reason").isNotNull(), across))
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in ROW_KEYS[table]])
    found = rows.filter(F.coalesce(*broken, F.lit(None)).isNotNull())
    found = found.select(key.alias("row_key"), F.explode(F.array_compact(F.array(*broken))).alias("v"))
    return found.select("v.check", F.lit(table).alias("table_name"), "v.rule", "row_key", "v.value")


def all_violations(store: Store) -> DataFrame:
    """Every violating row of every table: ``check, table_name, rule, row_key, value``.

    ``row_key`` has the row's key columns joined by '|', ``value`` the repeated key or the
    reference that leads nowhere.
    """
    scratch_dir(store.spark)
    offending = offending_values(store).checkpoint()
    counts = {r.rule: r["count"] for r in offending.groupBy("rule").count().collect()}
    return _union_all([table_violations(store, table, offending, counts) for table in ROW_KEYS])


def integrity_counts(violations: DataFrame) -> DataFrame:
    """Violation counts per (check, table_name), only counts above 0; a repeated key counts once."""
    key = F.when(F.col("check") == "unique", F.col("value"))
    rules = violations.groupBy("check", "table_name", "rule", key.alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    counted = F.when(F.col("check") == "unique", F.lit(1)).otherwise(F.col("rows"))
    return rules.groupBy("check", "table_name").agg(F.sum(counted).cast("bigint").alias("violations"))


class IntegrityError(RuntimeError):
    """Raised by a strict integrity run that found violations."""


def integrity_audit(store: Store) -> DataFrame:
    """Violation counts per check and table for the whole store."""
    return integrity_counts(all_violations(store))


def run_integrity_audit(store: Store, violations_path: str, strict: bool = False) -> DataFrame:
    """Write every violating row to ``violations_path`` and return the counts.

    The violations are written once and the counts are computed from the
    written table, so the checks run a single time. ``strict=True`` raises
    :class:`IntegrityError` when any violation exists.
    """
    all_violations(store).write.mode("errorifexists").parquet(violations_path)
    written = store.spark.read.parquet(violations_path)
    counts = integrity_counts(written)
    if strict and written.limit(1).count() > 0:
        raise IntegrityError(f"integrity violations found; see {violations_path}")
    return counts
