"""Column expressions: ride direction, travel order and zone-free time arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of the two ride directions accepted after trimming and
# lower-casing: the English words and the Russian ones ("прямое" = forward,
# "обратное" = reverse).
FORWARD_WORDS = ("forward", "прямое")
REVERSE_WORDS = ("reverse", "обратное")

# Fixed codes the model refers to without a table of its own.
DEFAULT_CODES = {"positions": (1, 10), "categories": (1, 3)}


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalized_direction(direction: str | Column) -> Column:
    """'forward', 'reverse' or NULL for anything else (NULL included)."""
    word = F.lower(F.trim(_c(direction)))
    return (
        F.when(word.isin(*FORWARD_WORDS), F.lit("forward"))
        .when(word.isin(*REVERSE_WORDS), F.lit("reverse"))
        .otherwise(F.lit(None).cast("string"))
    )


def travel_position(order: str | Column, n: str | Column, direction: str | Column) -> Column:
    """Position in visiting order of a stop given in route coordinates.

    ``direction`` must already be normalized. Forward rides visit stops in
    route order; reverse rides visit stop ``k`` of an ``n``-stop route at
    position ``n - k + 1``. NULL when the direction or ``n`` is unknown
    (also on forward rides: a route without a defined length has no
    defined travel order).
    Out-of-range orders are converted arithmetically, not rejected.
    """
    order, n, direction = _c(order), _c(n), _c(direction)
    return (
        F.when(n.isNull(), F.lit(None))
        .when(direction == "forward", order)
        .when(direction == "reverse", n - order + 1)
        .cast("int")
    )


def route_order(position: str | Column, n: str | Column, direction: str | Column) -> Column:
    """Inverse of :func:`travel_position` (the mapping is its own inverse)."""
    return travel_position(position, n, direction)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds as a long (NULL if either is NULL)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def add_micros(ts: str | Column, micros: str | Column | int) -> Column:
    """Zone-free timestamp plus a number of microseconds."""
    amount = micros if isinstance(micros, Column) else (
        F.col(micros) if isinstance(micros, str) else F.lit(micros)
    )
    return F.timestamp_add("MICROSECOND", amount, _c(ts))


def add_minutes(ts: str | Column, minutes: str | Column | int) -> Column:
    amount = minutes if isinstance(minutes, Column) else (
        F.col(minutes) if isinstance(minutes, str) else F.lit(minutes)
    )
    return F.timestamp_add("MINUTE", amount, _c(ts))


def service_date(ts: str | Column) -> Column:
    """Calendar day of a zone-free timestamp."""
    return F.to_date(_c(ts))


def day_bounds(day) -> tuple[Column, Column]:
    """Half-open ``[day 00:00, next day 00:00)`` as zone-free timestamps.

    Filtering a timestamp column on this range (rather than on its cast to
    date) lets the Parquet reader skip row groups by min/max statistics.
    """
    d = F.lit(day).cast("date")
    return d.cast("timestamp_ntz"), F.date_add(d, 1).cast("timestamp_ntz")
