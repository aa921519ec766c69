"""Column expressions shared by the operators (all built-in, JVM-side)."""

from railspark.functions.columns import (
    DEFAULT_CODES,
    add_micros,
    micros_between,
    normalized_direction,
    service_date,
    travel_position,
)

__all__ = [
    "DEFAULT_CODES",
    "add_micros",
    "micros_between",
    "normalized_direction",
    "service_date",
    "travel_position",
]
