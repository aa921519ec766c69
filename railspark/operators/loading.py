"""Loading raw tables into the model: rows that satisfy all its rules, and a quarantine for the rest.

Tables are taken in the order of their references, so that a rejected row is known
before the rows that refer to it are judged. The only table that refers to itself is the
staff table. There a row goes if its chain of managers runs into a rejected or
unknown one; managers in a circle keep each other.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.operators.checks import FOREIGN_KEYS, UNIQUE_KEYS, row_rules
from railspark.operators.joins import bounded_broadcast
from railspark.operators.staff import manager_chains
from railspark.sources.tables import Store, table_path, write_snapshot

LOAD_ORDER = (
    "stations",
    "crews",
    "wagon_types",
    "routes_info",
    "passengers",
    "employees",
    "wagons",
    "trains",
    "routes",
    "ride_info",
    "tickets",
    "timetable",
)


def distinct_rows(store: Store, table: str) -> DataFrame:
    """Each different row once, with its ``_copies`` and whether it breaks a ``_rule`` by itself."""
    broken = reduce(or_, [F.coalesce(condition, F.lit(False)) for _, _, condition in row_rules(table)])
    rows = store[table].groupBy(*store[table].columns).agg(F.count(F.lit(1)).alias("_copies"))
    return rows.withColumn("_rule", broken)


def flag_repeated_keys(rows: DataFrame, table: str) -> DataFrame:
    """Add ``_key``: whether another row that breaks no rule has the same value of a key."""
    flags = []
    for columns in (c for t, c in UNIQUE_KEYS if t == table):
        flag = f"_key_{len(flags)}"
        valid = rows.filter("not _rule").dropna(subset=list(columns))
        repeated = valid.groupBy(*columns).agg(F.count(F.lit(1)).alias(flag)).filter(F.col(flag) > 1)
        rows = rows.join(bounded_broadcast(repeated), list(columns), "left")
        flags.append(flag)
    return rows.withColumn("_key", reduce(or_, [F.col(f).isNotNull() for f in flags])).drop(*flags)


def flag_lost_references(rows: DataFrame, table: str, accepted: Store) -> DataFrame:
    """Add ``_reference``: whether a reference leads to no accepted row or listed code."""
    lost = [F.lit(False)]
    for i, (t, column, target, key) in enumerate(FOREIGN_KEYS):
        if t != table or target == table:
            continue
        if target is None:
            lost.append(F.coalesce(~F.col(column).between(*key), F.lit(False)))
        else:
            name = f"_target_{i}"
            known = bounded_broadcast(accepted[target].select(F.col(key).alias(name)))
            rows = rows.join(known, F.col(column) == F.col(name), "left")
            lost.append(F.col(column).isNotNull() & F.col(name).isNull())
    rows = rows.withColumn("_reference", reduce(or_, lost))
    return rows.select([c for c in rows.columns if not c.startswith("_target_")])


def flag_lost_managers(employees: DataFrame) -> DataFrame:
    """Extend ``_reference`` to employees whose chain of managers leads to one who isn't accepted."""
    left = employees.filter("not (_rule or _key or _reference)")
    broken = manager_chains(left).filter("status = 'broken'").select(F.col("employee_id").alias("id"), F.lit(True).alias("_lost"))
    rows = employees.join(broken, "id", "left")
    # A rejected employee may share its id with an accepted one; its reason comes first anyway.
    return rows.withColumn("_reference", F.col("_reference") | F.coalesce("_lost", F.lit(False))).drop("_lost")


def load_clean_tables(store: Store, clean_path: str, quarantine_path: str, work_path: str) -> DataFrame:
    """Write the accepted rows of all tables as a new store, and the others with their reason.

    Exact repeats collapse to one row. A row is rejected for the first reason that holds: ``rule`` (a
    required value is missing, or the row breaks a rule of its own), ``key`` (another such row has the same
    key) or ``reference`` (it refers to no accepted row). Returned is one row per table with ``table_name, input_rows,
    repeats, rule, key, reference, accepted``. ``work_path`` takes the judged rows in between.
    """
    spark, accepted, counts = store.spark, Store(store.spark, clean_path, verify=False), []
    for table in LOAD_ORDER:
        distinct_rows(store, table).write.parquet(table_path(work_path, f"{table}-distinct"))
        rows = spark.read.parquet(table_path(work_path, f"{table}-distinct"))
        rows = flag_lost_references(flag_repeated_keys(rows, table), table, accepted)
        if table == "employees":
            rows = flag_lost_managers(rows)
        reason = F.when(F.col("_rule"), "rule").when(F.col("_key"), "key").when(F.col("_reference"), "reference")
        columns = store[table].columns
        judged_path = table_path(work_path, f"{table}-judged")
        rows.select(*columns, "_copies", reason.alias("reason")).write.parquet(judged_path)
        judged = spark.read.parquet(judged_path)
        write_snapshot(judged.filter("reason is null").select(*columns), table_path(clean_path, table))
        write_snapshot(judged.filter("reason is not null").select(*columns, "reason"), table_path(quarantine_path, table))
        rejected = [F.count_if(F.col("reason") == r).alias(r) for r in ("rule", "key", "reference")]
        counts.append(
            judged.agg(
                F.coalesce(F.sum("_copies"), F.lit(0)).alias("input_rows"),
                F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeats"),
                *rejected,
                F.count_if(F.col("reason").isNull()).alias("accepted"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, counts)
