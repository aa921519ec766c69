"""Cumulative ridership reports.

All reports start from the daily measures (one row per service day, see
:func:`railspark.operators.journeys.daily_ridership`), so after the journey
join every further step works on at most one row per calendar day: running
totals, quarter and year totals and text rendering never touch the facts
again. Windows here are partitioned by (year, quarter) or, for the
no-reset variant, unpartitioned over days; both are bounded by the calendar,
not by the data volume.

Totals sum the daily values: a ride with journeys on two days counts on
both, and passengers are journeys, not people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("rides", "passengers", "distance")


def _sums(prefix: str = "") -> list[Column]:
    return [F.sum(m).cast("bigint").alias(prefix + m) for m in MEASURES]


def running_totals(daily: DataFrame, reset: str | None = "quarter") -> DataFrame:
    """Running rides, passengers and distance per day.

    ``reset='quarter'`` restarts at each (year, quarter); ``reset=None`` runs
    from the first day with no reset. Explicit ROWS frame.
    """
    if reset == "quarter":
        w = Window.partitionBy("year", "quarter").orderBy("date")
    elif reset is None:
        w = Window.orderBy("date")
    else:
        raise ValueError("reset must be 'quarter' or None")
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "date",
        "quarter",
        "year",
        *[F.sum(m).over(w).cast("bigint").alias(m) for m in MEASURES],
    )


def period_totals(daily: DataFrame, grand_total: bool = True) -> DataFrame:
    """Quarter, year and (optionally) grand totals of the daily measures.

    Returns ``level, quarter, year`` and the measures. The grand total comes
    from a keyless aggregate, so it exists (with NULL measures) even when
    there are no days at all.
    """
    quarters = daily.groupBy("year", "quarter").agg(*_sums()).select(
        F.lit("quarter").alias("level"), "quarter", "year", *MEASURES
    )
    years = daily.groupBy("year").agg(*_sums()).select(
        F.lit("year").alias("level"),
        F.lit(None).cast("int").alias("quarter"),
        "year",
        *MEASURES,
    )
    out = quarters.unionByName(years)
    if grand_total:
        total = daily.agg(*_sums()).select(
            F.lit("total").alias("level"),
            F.lit(None).cast("int").alias("quarter"),
            F.lit(None).cast("int").alias("year"),
            *MEASURES,
        )
        out = out.unionByName(total)
    return out


def _report_order(df: DataFrame) -> DataFrame:
    """Year, quarter, date ascending with NULLs last: each total follows its days."""
    return df.orderBy(
        F.col("year").asc_nulls_last(),
        F.col("quarter").asc_nulls_last(),
        F.col("date").asc_nulls_last(),
    )


def _with_days(days: DataFrame, totals: DataFrame) -> DataFrame:
    day_rows = days.select(
        F.lit("day").alias("level"), "date", "quarter", "year", *MEASURES
    )
    total_rows = totals.select(
        "level", F.lit(None).cast("date").alias("date"), "quarter", "year", *MEASURES
    )
    return _report_order(day_rows.unionByName(total_rows))


def ridership_report(daily: DataFrame) -> DataFrame:
    """Quarter-to-date day rows plus quarter, year and grand totals.

    Columns: level ('day', 'quarter', 'year', 'total'), date, quarter, year,
    rides, passengers, distance. Date is NULL on totals, quarter on year and
    total rows, year on the total row.
    """
    return _with_days(running_totals(daily, "quarter"), period_totals(daily, True))


def _in_range(daily: DataFrame, start, end) -> DataFrame:
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    return daily.filter(F.col("date").between(lo, hi))


def calendar_days(spark_df: DataFrame, start, end) -> DataFrame:
    """One row per calendar day in ``[start, end]``; no rows when start > end.

    Built from a one-row frame by ``explode(sequence(...))``: the calendar is
    bounded by the range, not by the data.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    one = spark_df.sparkSession.range(1).select(lo.alias("lo"), hi.alias("hi"))
    # sequence() rejects a descending range, so it runs to max(lo, hi) and
    # the filter drops what lies past hi (everything when start > end).
    days = one.select(
        F.explode(F.sequence("lo", F.greatest("lo", "hi"), F.expr("INTERVAL 1 DAY"))).alias("date"), "hi"
    )
    return days.filter(F.col("date") <= F.col("hi")).select("date")


def calendar_report(daily: DataFrame, start, end) -> DataFrame:
    """Dense period report: a running row for every calendar day in the range.

    Days without journeys add 0. A total follows each quarter and each year
    touched by the range; there is no grand total.
    """
    days = calendar_days(daily, start, end)
    measured = _in_range(daily, start, end).select("date", *MEASURES)
    dense = days.join(F.broadcast(measured), "date", "left").select(
        "date",
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES],
    )
    return _with_days(running_totals(dense, "quarter"), period_totals(dense, False))


def active_day_report(daily: DataFrame, start, end) -> DataFrame:
    """Period report over the days with journeys in ``[start, end]``; no grand total."""
    active = _in_range(daily, start, end)
    return _with_days(running_totals(active, "quarter"), period_totals(active, False))


def report_lines(report: DataFrame) -> DataFrame:
    """Render period report rows as fixed-width text, ``(line_no, line)``.

    Fields are label, passengers, rides, distance joined by ' | '. Day rows
    right-align all four fields to 15 characters; quarter rows left-align
    'Q<n>' to 10 and right-align 10/15/15; year rows left-align 'Y<yyyy>' to
    10 and right-align 15/10/15. Padding also cuts longer values to the
    width. Line numbers follow the report order (year, quarter, date, NULLs
    last); the numbering window runs over report rows, one per day or
    period.
    """

    def right(c: Column, width: int) -> Column:
        return F.lpad(c.cast("string"), width, " ")

    def left(c: Column, width: int) -> Column:
        return F.rpad(c.cast("string"), width, " ")

    p, r, d = F.col("passengers"), F.col("rides"), F.col("distance")
    sep = " | "
    line = (
        F.when(
            F.col("level") == "day",
            F.concat_ws(sep, right(F.col("date").cast("string"), 15), right(p, 15), right(r, 15), right(d, 15)),
        )
        .when(
            F.col("level") == "quarter",
            F.concat_ws(
                sep, left(F.concat(F.lit("Q"), F.col("quarter")), 10), right(p, 10), right(r, 15), right(d, 15)
            ),
        )
        .when(
            F.col("level") == "year",
            F.concat_ws(
                sep,
                left(F.concat(F.lit("Y"), F.lpad(F.col("year").cast("string"), 4, "0")), 10),
                right(p, 15),
                right(r, 10),
                right(d, 15),
            ),
        )
    )
    w = Window.orderBy(
        F.col("year").asc_nulls_last(),
        F.col("quarter").asc_nulls_last(),
        F.col("date").asc_nulls_last(),
    )
    return report.select(
        F.row_number().over(w).cast("bigint").alias("line_no"), line.alias("line")
    )
