"""Declared schemas and typed reads and writes of the operations store."""

from railspark.sources.schemas import SCHEMAS, STORED_TABLES
from railspark.sources.tables import (
    SchemaMismatch,
    Store,
    append_table,
    lookup_tables,
    materialize,
    read_table,
    stops_on,
    typed_scan,
    write_timetable_by_month,
)

__all__ = [
    "SCHEMAS",
    "STORED_TABLES",
    "SchemaMismatch",
    "Store",
    "append_table",
    "lookup_tables",
    "materialize",
    "read_table",
    "stops_on",
    "typed_scan",
    "write_timetable_by_month",
]
