"""Typed reads and writes of the operations store.

A store is a folder holding one Parquet dataset per table, ``<root>/<name>.parquet``
(a file or a folder of part files). Reads always apply the declared schema
and refuse a stored column whose type differs from the declared one, so a
drifted extract fails loudly instead of being silently re-cast. Changes never
rewrite an input in place: they write a new snapshot folder or append files.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railspark.session import apply_planning_conf
from railspark.sources.schemas import SCHEMAS, STORED_TABLES


class SchemaMismatch(ValueError):
    """A stored column's type differs from the declared schema."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields]
        )
    return dt


def verify_stored_schema(
    spark: SparkSession, path: str, declared: T.StructType, every_file: bool = False
) -> None:
    """Compare the Parquet footer schema with the declared one.

    One footer is read or, with ``every_file``, that of every part file, so
    that a single file of another type is found. Missing declared columns and
    type differences raise :class:`SchemaMismatch`; extra stored columns are
    ignored.
    """
    try:
        fields = spark.read.option("mergeSchema", every_file).parquet(path).schema.fields
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{path}: part files differ in type") from error
    stored = {f.name: f.dataType for f in fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif _strip_nullability(stored[field.name]) != _strip_nullability(field.dataType):
            problems.append(
                f"{field.name}: stored {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, verify: bool = True) -> DataFrame:
    """Read one table with its declared schema."""
    schema = SCHEMAS[name]
    path = table_path(root, name)
    if verify:
        verify_stored_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


class Store:
    """Lazily loaded, declared-schema tables of one store folder.

    Opening a store applies the planning settings of
    :data:`railspark.session.PLANNING_CONF` to the session, so the ride-keyed
    joins share one partitioning whatever session runs them.
    """

    def __init__(self, spark: SparkSession, root: str, verify: bool = True):
        apply_planning_conf(spark)
        self.spark = spark
        self.root = root
        self.verify = verify
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name, self.verify)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Store":
        """A copy whose named tables are replaced by the given frames."""
        other = Store(self.spark, self.root, self.verify)
        other._frames = {**self._frames, **frames}
        return other


def typed_scan(spark: SparkSession, root: str, names: Iterable[str] = STORED_TABLES) -> DataFrame:
    """Row and column counts of each table, read with its declared schema.

    Each table is counted by its own scan (Parquet answers a bare count from
    footers); the per-table one-row counts are unioned, so nothing but the
    counts reaches the result.
    """
    frames = []
    for name in names:
        verify_stored_schema(spark, table_path(root, name), SCHEMAS[name], every_file=True)
        df = read_table(spark, root, name, verify=False)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"),
                F.col("rows").cast("bigint").alias("rows"),
                F.lit(len(SCHEMAS[name].fields)).cast("int").alias("columns"),
            )
        )
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df`` to the declared columns of table ``name``."""
    schema = SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_table(df: DataFrame, root: str, name: str) -> None:
    """Append rows to a stored table without rewriting its existing files.

    The batch is conformed to the declared schema first, so the appended part
    files carry exactly the declared names and types.
    """
    conform(df, name).write.mode("append").parquet(table_path(root, name))


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a full new snapshot folder; refuses to write over an existing one."""
    df.write.mode("errorifexists").parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store a derived table, replacing any earlier copy, and read it back.

    The write replaces the folder as a whole (``overwrite``), so a rerun never
    appends to the previous copy. The frame returned reads the stored files,
    cutting the lineage of the computation that produced them.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_timetable_by_month(timetable: DataFrame, path: str) -> None:
    """Store timetable rows partitioned by planned-arrival month.

    Rows are dealt out by ranges of planned arrival and sorted within them, so
    a busy month is written by many tasks and day lookups prune whole month folders and then skip row groups by
    their min/max statistics. Rows with a NULL planned arrival are kept under
    the NULL partition.
    """
    (
        timetable.withColumn(
            "arrival_month", F.date_format(F.col("planned_arrival_time"), "yyyy-MM")
        )
        .repartitionByRange("planned_arrival_time")
        .sortWithinPartitions("planned_arrival_time")
        .write.mode("overwrite")
        .partitionBy("arrival_month")
        .parquet(path)
    )


def stops_on(spark: SparkSession, path: str, day) -> DataFrame:
    """Timetable rows planned to arrive on ``day``, read from a month-partitioned store.

    The month predicate prunes partitions; the half-open time range on
    ``planned_arrival_time`` is pushed to the Parquet reader.
    """
    day_col = F.lit(day).cast("date")
    start = day_col.cast("timestamp_ntz")
    end = F.date_add(day_col, 1).cast("timestamp_ntz")
    schema = T.StructType(
        SCHEMAS["timetable"].fields + [T.StructField("arrival_month", T.StringType(), True)]
    )
    df = spark.read.schema(schema).parquet(path)
    return df.filter(
        (F.col("arrival_month") == F.date_format(day_col, "yyyy-MM"))
        & (F.col("planned_arrival_time") >= start)
        & (F.col("planned_arrival_time") < end)
    ).drop("arrival_month")


# Train categories and job titles by id: the small literal dimensions.
CATEGORIES = ((1, "express"), (2, "passenger"), (3, "freight"))
POSITIONS = (
    (1, "signaller"),
    (2, "track inspector"),
    (3, "station manager"),
    (4, "ticket inspector"),
    (5, "shunter"),
    (6, "catering steward"),
    (7, "platform attendant"),
    (8, "timetable planner"),
    (9, "rolling stock fitter"),
    (10, "freight loader"),
)


def lookup_tables(spark: SparkSession, wagon_types: DataFrame) -> DataFrame:
    """Categories, positions and wagon types as one (lookup, id, name, seats) frame.

    The literal rows are built as a JVM-side array of structs, so no Python
    rows are serialised.
    """
    literal_rows = [("category", i, n) for i, n in CATEGORIES] + [
        ("position", i, n) for i, n in POSITIONS
    ]
    literals = spark.range(1).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(kind).alias("lookup"),
                        F.lit(i).cast("bigint").alias("id"),
                        F.lit(name).alias("name"),
                        F.lit(None).cast("int").alias("seats"),
                    )
                    for kind, i, name in literal_rows
                ]
            )
        )
    )
    types = wagon_types.select(
        F.lit("wagon_type").alias("lookup"),
        F.col("id"),
        F.col("type_name").alias("name"),
        F.col("max_seat_number").alias("seats"),
    )
    return literals.unionByName(types)
