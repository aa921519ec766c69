"""Document fingerprints: the smallest hashes of a text's word shingles.

The ``k`` smallest distinct hashes (a bottom-k sketch) stand for the whole set
of shingles. Sketches of parts merge into the sketch of their union, and two
sketches give estimates of resemblance, containment and distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.llm.text import let, shingle_hashes, words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: Column, k: int = SKETCH_SIZE, size: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest distinct shingle hashes, ascending; empty for a text without words."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(words(text), size))), 1, k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of the two texts' shingles."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both texts.

    It is the share of the union's sketch that both sketches hold. Two texts
    without words are alike (1), one without words is unlike any other (0).
    """

    def shared(union: Column) -> Column:
        both = F.size(F.array_intersect(F.array_intersect(union, a), b))
        return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(both / F.size(union))

    return let(merged(a, b, k), shared)


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    reached = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reached)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; NULL if it has none."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    share = F.least(F.lit(1.0), common / distinct_shingles(a, k))
    return F.when(F.size(a) > 0, share)


def encoded(a: Column) -> Column:
    """A sketch as text: Base64 over its hashes of eight bytes each."""
    digits = F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))


def with_next_text(docs: DataFrame, groups: int) -> DataFrame:
    """``doc_id, text, next_text``: each text beside that of the next larger ``doc_id``.

    The last document is followed by the first. Ids are cut into ``groups``
    ranges at quantiles, and each range also receives the first row of the
    next one, so that all ranges are ordered at once and every text moves once.
    Rows without a ``doc_id`` are left out; NULL texts count as empty.
    """
    rows = docs.filter("doc_id is not null")
    rows = rows.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / groups for i in range(groups)]
    cuts = rows.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 10_000)).first()
    starts = sorted({cuts[0], *(cuts[1] or [])}) if cuts[0] is not None else []
    count = max(len(starts), 1)
    bounds = F.array(*[F.lit(s) for s in starts]).cast("array<bigint>")
    own = F.size(F.filter(bounds, lambda s: s <= F.col("doc_id"))) - 1
    first = F.array_contains(bounds, F.col("doc_id"))
    before = F.struct(F.pmod(own - 1, F.lit(count)).alias("range"), F.lit(True).alias("follows"))
    here = F.struct(own.alias("range"), F.lit(False).alias("follows"))
    placed = rows.withColumn("at", F.explode(F.when(first, F.array(here, before)).otherwise(F.array(here))))
    order = Window.partitionBy("at.range").orderBy("at.follows", "doc_id", "text")
    paired = placed.withColumn("next_text", F.lead("text").over(order))
    return paired.filter(~F.col("at.follows")).select("doc_id", "text", "next_text")
