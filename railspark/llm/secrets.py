"""Credentials in texts, with weak candidates that only count in company.

Passwords, access keys and long hexadecimal strings are reported wherever they
stand. User names, addresses of services and long random-looking strings are
common in harmless text. They are reported only when complementary parts of a
credential stand near them: an identifier or an address near a secret, a
random-looking string near an identifier or an address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.llm.text import let, stored

SCOPE = 200

# kind: pattern, group whose length counts, least length, role in a credential
# No pattern looks further than its own token from a place where it can't start, so
# the time grows with the length of the text, whatever it consists of.
STRONG = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        "secret",
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    "hex": (r"[0-9a-f]{24,}+", 0, 24, "secret"),
}
WEAK = {
    "user": (
        r"""(?<![A-Za-z0-9_])(?i:(user|username|login|client_id|account))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@-]+)""",
        2,
        3,
        "identifier",
    ),
    "endpoint": (r"""[a-z][a-z0-9+]{0,30}+://[^\s"'<>]+""", 0, 8, "endpoint"),
    "random": (
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])"
        r"[A-Za-z0-9+/_-]{32,}+",
        0,
        32,
        "secret",
    ),
}
ORDER = [*STRONG, *WEAK]
SPAN = "struct<start:int,rank:int,end:int,weak:boolean,role:string>"


def running_sum(values: Column) -> Column:
    """Each element plus all elements before it; every pass doubles the reach."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int"))

    def widened(reached: Column, k: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(reached, lambda x, i: x + F.coalesce(F.get(reached, i - step), F.lit(0)))

    return F.aggregate(passes, values, widened)


def spans(text: Column, kind: str) -> Column:
    """Spans of one kind in code points, end exclusive.

    The gaps between the matches and the lengths of the matches add up to
    their places.
    """
    pattern, group, least, role = {**STRONG, **WEAK}[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    none = F.array().cast(f"array<{SPAN}>")

    def placed(matches: Column) -> Column:
        steps = F.zip_with(
            F.slice(F.split(text, pattern), F.lit(1), F.size(matches)),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        listed = F.arrays_zip(
            running_sum(steps).alias("end"),
            F.transform(matches, lambda m: F.length(m)).alias("length"),
            F.transform(counted, lambda m: F.length(m)).alias("counted"),
        )
        return F.transform(
            F.filter(listed, lambda m: m["counted"] >= least),
            lambda m: F.struct(
                (m["end"] - m["length"]).alias("start"),
                F.lit(ORDER.index(kind)).alias("rank"),
                m["end"].alias("end"),
                F.lit(kind in WEAK).alias("weak"),
                F.lit(role).alias("role"),
            ).cast(SPAN),
        )

    return let(found, lambda matches: F.when(F.size(matches) == 0, none).otherwise(placed(matches)))


def _in_company(parts: DataFrame, scope: int) -> DataFrame:
    """``doc_id, span`` of weak parts with a complementary part within ``scope`` characters.

    The spans are joined on stretches of ``scope`` characters that they touch
    after being widened by ``scope``, so a document of any length is spread out.
    """

    def stretches(margin: int) -> Column:
        first = F.floor(F.greatest(F.col("span.start") - margin, F.lit(0)) / scope)
        return F.explode(F.sequence(first, F.floor((F.col("span.end") + margin) / scope))).alias("stretch")

    roles = parts.select(
        "doc_id",
        stretches(0),
        F.col("span.start").alias("other_start"),
        F.col("span.end").alias("other_end"),
        F.col("span.role").alias("other_role"),
    )
    weak = parts.filter("span.weak").select("doc_id", "span", stretches(scope))
    near = (F.col("other_start") <= F.col("span.end") + scope) & (
        F.col("other_end") >= F.col("span.start") - scope
    )
    complementary = (F.col("span.role") == "secret") != (F.col("other_role") == "secret")
    other = roles.withColumnsRenamed({"doc_id": "other_doc", "stretch": "other_stretch"})
    same = (F.col("doc_id") == F.col("other_doc")) & (F.col("stretch") == F.col("other_stretch"))
    return weak.join(other, same & near & complementary, "left_semi").select("doc_id", "span").distinct()


def credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id, spans``: all credential spans of each document, by start and kind.

    A span has ``kind``, ``start``, ``end`` and ``weak``. NULL and empty texts
    have none. ``doc_id`` must tell the rows apart; rows without one keep their
    strong spans only.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id",
        F.concat(*[spans(text, k) for k in STRONG]).alias("strong"),
        F.concat(*[spans(text, k) for k in WEAK]).alias("weak"),
    )
    found = stored(found, "credentials")
    some = found.filter(F.size("weak") > 0)
    parts = some.select("doc_id", F.explode(F.concat("strong", "weak")).alias("span"))
    linked = _in_company(parts, scope).groupBy("doc_id").agg(F.collect_list("span").alias("linked"))
    joined = found.select("doc_id", "strong").join(linked, "doc_id", "left")
    every = F.concat("strong", F.coalesce("linked", F.array().cast(f"array<{SPAN}>")))
    names = F.array(*[F.lit(k) for k in ORDER])
    named = F.transform(
        F.sort_array(every),
        lambda s: F.struct(F.get(names, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["weak"].alias("weak")),
    )
    return joined.select("doc_id", named.alias("spans"))
