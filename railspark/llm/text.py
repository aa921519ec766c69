"""Column expressions and storage helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.session import scratch_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ASCII_SPACES = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside an array function's lambda, Spark computes an outer expression
    again for every element. Bound as a lambda variable it is computed once.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Lower-cased words between ASCII white space; none for NULL or blank text."""
    bare = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(ASCII_SPACES))
    return F.filter(F.split(bare, r"\s+"), lambda w: w != "")


def shingle_hashes(tokens: Column, size: int) -> Column:
    """64-bit hashes of all runs of ``size`` tokens, in text order.

    A text with fewer tokens has one shingle, the whole sequence; a text with
    none has no shingle.
    """

    def runs(hashed: Column) -> Column:
        last = F.greatest(F.size(hashed) - size, F.lit(0))
        return F.when(
            F.size(hashed) > 0,
            F.transform(
                F.sequence(F.lit(0), last),
                lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(size)]),
            ),
        ).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), runs)


def small_batches(df: DataFrame, rows: int = 500) -> DataFrame:
    """``df``, with whole texts passing to Python at most ``rows`` at a time from now on."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(df.sparkSession.conf.get(key)) > rows:
        df.sparkSession.conf.set(key, str(rows))
    return df


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """What runs in here passes at most ``rows`` rows to Python at a time."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Whatever is written in here gives up its shuffle files as soon as it is written."""
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def _written(df: DataFrame, path: str) -> DataFrame:
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _new_folder(df: DataFrame, name: str) -> str:
    return f"{scratch_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage in a place that every executor can reach, and gives
    later joins the true size of the table. The shuffle files behind ``df`` go
    as soon as it is written.
    """
    return _written(df, _new_folder(df, name))


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """The same for a table that isn't needed any more after this; its new folder is removed in the end."""
    spark, path = df.sparkSession, _new_folder(df, name)
    try:
        yield _written(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
