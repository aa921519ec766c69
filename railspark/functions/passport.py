"""The passenger passport document: a JSON object ``{fullName, passport}``.

Parsing uses Spark's variant type, so it is done once per row inside the
JVM; key order and white space in the source do not matter, and member
values are kept exactly (case and Unicode included). The canonical form has
no spaces, the two members in a fixed order and standard JSON escaping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.operators.checks import json_object_ok


def _string_member(parsed: Column, name: str) -> Column:
    member = F.variant_get(parsed, f"$.{name}", "variant")
    return F.when(
        F.schema_of_variant(member) == "STRING", F.variant_get(parsed, f"$.{name}", "string")
    )


def passport_document(fullname: Column, passport: Column) -> Column:
    """Canonical ``{"fullName":...,"passport":...}`` text."""
    return F.to_json(F.struct(fullname.alias("fullName"), passport.alias("passport")))


def parse_passports(passengers: DataFrame) -> DataFrame:
    """``passenger_id, full_name, passport, valid, document`` per passengers row.

    ``valid`` means one well-formed JSON object whose ``fullName`` and
    ``passport`` members are both strings; ``document`` is the canonical text
    only for valid rows.
    """
    parsed = F.try_parse_json(F.col("passport_info"))
    with_members = passengers.select(
        "passenger_id",
        F.coalesce(json_object_ok(F.col("passport_info")), F.lit(False)).alias("_object"),
        parsed.alias("_v"),
    ).select(
        "passenger_id",
        "_object",
        F.when(F.col("_object"), _string_member(F.col("_v"), "fullName")).alias("full_name"),
        F.when(F.col("_object"), _string_member(F.col("_v"), "passport")).alias("passport"),
    )
    valid = F.col("_object") & F.col("full_name").isNotNull() & F.col("passport").isNotNull()
    return with_members.select(
        "passenger_id",
        "full_name",
        "passport",
        valid.alias("valid"),
        F.when(valid, passport_document(F.col("full_name"), F.col("passport"))).alias("document"),
    )
