"""Removal of lines that repeat, or nearly repeat, an earlier line of the corpus.

Two lines are alike when one becomes the other by at most one word inserted,
deleted or replaced. The search joins deletion neighbourhoods: every line emits
a hashed key for each way to leave out one word, and lines that meet in a key
are compared. Lines without a near copy would emit almost all of the keys, so
a screen comes first: one edit leaves either the first or the last half of the
shorter line as it was, and only lines that share such a half go on.

The earliest line by (doc_id, line number) stays, all later ones go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.llm.text import let, stored

MIN_NEAR_WORDS = 8


def line_words(line: Column) -> Column:
    """A line's lower-cased words, split at spaces, tabs and carriage returns."""
    # Plain replacements and a split at one character are far faster than a pattern.
    spaced = F.replace(F.replace(F.lower(line), F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def half_keys(words: Column) -> Column:
    """Keys of the half lines that a line shares with all lines one edit away."""
    n = F.size(words)

    def keys(shorter: Column) -> Column:
        half = F.floor(shorter / 2).cast("int")
        first, last = F.slice(words, F.lit(1), half), F.slice(words, n - half + 1, half)
        return F.array(F.xxhash64(F.lit("first"), shorter, first), F.xxhash64(F.lit("last"), shorter, last))

    # A lambda keeps the generated code below the size that the JVM compiles.
    return F.flatten(F.transform(F.array(n, n - 1), keys))


def running_xor(values: Column) -> Column:
    """Each element combined by XOR with all elements before it.

    Every pass doubles the reach, so the time grows with n log n.
    """
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int"))

    def widened(reached: Column, k: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(
            reached, lambda x, i: x.bitwiseXOR(F.coalesce(F.get(reached, i - step), F.lit(0).cast("bigint")))
        )

    return F.aggregate(passes, values, widened)


def deletion_keys(hashed: Column) -> Column:
    """``(key, role)`` of a line with each word left out, and of the whole line.

    Lines that meet as ``replaced`` differ in one word at the same place. A
    ``longer`` line meets the ``whole`` line that it becomes by a deletion.

    A line's key is the XOR of its words' hashes, each taken with its place, so
    the next deletion's key follows from the last one by exchanging one word.
    """
    n = F.size(hashed)
    zero = F.lit(0).cast("bigint")

    def total(values: Column) -> Column:
        return F.aggregate(values, zero, lambda x, y: x.bitwiseXOR(y))

    def keyed(placed: Column) -> Column:
        whole = total(placed)
        moved = F.transform(hashed, lambda h, i: F.when(i > 0, F.xxhash64(h, i - 1)).otherwise(zero))

        def exchanged(moved: Column) -> Column:
            left = F.concat(F.array(total(moved)), F.slice(placed, F.lit(1), n - 1))
            return F.zip_with(moved, left, lambda x, y: x.bitwiseXOR(y))

        changes = let(moved, exchanged)
        replaced = let(
            whole, lambda all_: F.transform(placed, lambda p, i: F.xxhash64(all_.bitwiseXOR(p), n, i))
        )
        return F.concat(
            F.array(F.struct(whole.alias("key"), F.lit("whole").alias("role"))),
            F.transform(replaced, lambda k: F.struct(k.alias("key"), F.lit("replaced").alias("role"))),
            F.transform(running_xor(changes), lambda k: F.struct(k.alias("key"), F.lit("longer").alias("role"))),
        )

    return let(F.transform(hashed, lambda h, i: F.xxhash64(h, i)), keyed)


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether the word lists differ by at most one insertion, deletion or replacement."""
    longest = F.greatest(F.size(a), F.size(b)) + 1
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))

    def rest_is_equal(position: Column) -> Column:
        def tail(x: Column, start: Column) -> Column:
            return F.slice(x, start, longest)

        return (
            (position == 0)
            | (tail(a, position + 1) == tail(b, position + 1))
            | (tail(a, position + 1) == tail(b, position))
            | (tail(a, position) == tail(b, position + 1))
        )

    return let(F.array_position(same, F.lit(False)).cast("int"), rest_is_equal)


def _lines(docs: DataFrame) -> DataFrame:
    """Place, identity, number of words and half keys of each line."""
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    words = F.col("words")
    place = F.struct("doc_id", "line_no").alias("place")
    return split.select(place, line_words(F.col("line")).alias("words")).select(
        "place",
        F.xxhash64(words).alias("h1"),
        F.xxhash64(F.lit("second"), words).alias("h2"),
        F.size(words).alias("size"),
        F.when(F.size(words) >= MIN_NEAR_WORDS, half_keys(words)).alias("halves"),
    )


def _near_copies(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Places of first occurrences that are one edit away from an earlier line."""
    halves = distinct.filter(F.col("halves").isNotNull()).select(
        "first", F.explode("halves").alias("half")
    )
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("half")
    screened = halves.join(shared, "half", "left_semi").groupBy("first.doc_id").agg(
        F.collect_set("first.line_no").alias("numbers")
    )
    screened = stored(screened, "lines-screened")

    chosen = docs.select("doc_id", "text").join(screened, "doc_id")
    numbered = chosen.select(
        "doc_id",
        let(
            F.split("text", "\n"),
            lambda lines: F.transform(
                "numbers", lambda i: F.struct(i.alias("line_no"), F.get(lines, i).alias("line"))
            ),
        ).alias("lines"),
    )
    rows = numbered.select("doc_id", F.explode("lines").alias("l")).select(
        F.struct("doc_id", "l.line_no").alias("place"),
        F.transform(line_words(F.col("l.line")), lambda w: F.xxhash64(w)).alias("hashed"),
    )
    rows = stored(rows, "lines-near")

    keys = rows.select("place", F.explode(deletion_keys(F.col("hashed"))).alias("k")).select(
        "place", "k.*"
    )
    earliest = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        *[
            F.min(F.when(F.col("role") == role, F.col("place"))).alias(role)
            for role in ("replaced", "longer", "whole")
        ],
    )
    partner = (
        F.when(F.col("role") == "replaced", F.col("replaced"))
        .when(F.col("role") == "longer", F.col("whole"))
        .otherwise(F.col("longer"))
    )
    pairs = (
        keys.join(earliest.filter("n > 1"), "key")
        .select("place", partner.alias("earlier"))
        .filter(F.col("earlier") < F.col("place"))
        .distinct()
    )
    other = rows.select(F.col("place").alias("earlier"), F.col("hashed").alias("other"))
    verified = pairs.join(rows, "place").join(other, "earlier")
    return verified.filter(within_one_edit(F.col("hashed"), F.col("other"))).select("place").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, numbers``: for each document the 0-based numbers of the lines that go.

    Blank lines always stay, and below ``MIN_NEAR_WORDS`` words only exact
    repeats count. Case and the amount of space between words are ignored.
    Documents with nothing to remove have no row.
    """
    lines = stored(_lines(docs), "lines").filter(F.col("size") > 0)
    distinct = lines.groupBy("h1", "h2").agg(
        F.min("place").alias("first"),
        F.count(F.lit(1)).alias("n"),
        F.first("halves").alias("halves"),
    )
    distinct = stored(distinct, "lines-distinct")
    near = _near_copies(docs, distinct).select(F.col("place").alias("first"), F.lit(True).alias("near"))
    groups = distinct.select("h1", "h2", "first", "n").join(near, "first", "left")
    groups = groups.filter("n > 1 or near")
    gone = (
        lines.select("place", "h1", "h2")
        .join(groups, ["h1", "h2"])
        .filter(F.coalesce("near", F.lit(False)) | (F.col("place") != F.col("first")))
    )
    return gone.groupBy("place.doc_id").agg(F.collect_list("place.line_no").alias("numbers"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated line taken out of ``text``; all rows and columns stay.

    A document that only repeats earlier lines keeps its row with an empty
    text. NULL texts stay NULL, and rows without a ``doc_id`` stay as they are.
    A column ``n_chars`` follows the new text.
    """
    gone = repeated_lines(docs).withColumnsRenamed({"doc_id": "_gone_doc", "numbers": "_gone"})

    def kept(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), kept))
    out = docs.join(gone, docs["doc_id"] == gone["_gone_doc"], "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
