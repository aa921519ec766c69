"""Licence notices in texts, found by MinHash over windows and checked by containment.

Templates are grouped by size. For a group of at most u shingles, texts are cut
into windows of 2u shingles that overlap by half, so that a notice lies whole
in one of them. A window and a template that share a minimum in one of
``BANDS`` hash functions are compared; a true match is missed with a chance of
one in a million at most. Only windows that hold some template's minimum can
meet it in a band, and only those have their minima computed.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.llm.text import let, shingle_hashes, stored, words
from railspark.operators.joins import bounded_broadcast

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# The least likeness of a window of 2u shingles to a template of over u/2 that it holds.
LEAST_LIKENESS = CONTAINMENT * 0.5 / (2 + (1 - CONTAINMENT) * 0.5)
BANDS = math.ceil(math.log(1e-6) / math.log(1 - LEAST_LIKENESS))

GNU_HEADER = (
    "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
)
CREATIVE_COMMONS = "licensed under a Creative Commons {} 4.0 International License"

# Headers and telling passages with their SPDX identifiers. Where licences share
# most of their text, the passage is one in which they differ.
NOTICES = [
    ("0BSD", "for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED AS IS"),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", "3")),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived"),
    ("BSL-1.0", "to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("CC-BY-4.0", CREATIVE_COMMONS.format("Attribution")),
    ("CC-BY-NC-4.0", CREATIVE_COMMONS.format("Attribution-NonCommercial")),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-ND-4.0", CREATIVE_COMMONS.format("Attribution-NonCommercial-NoDerivatives")),
    ("CC-BY-NC-SA-4.0", CREATIVE_COMMONS.format("Attribution-NonCommercial-ShareAlike")),
    ("CC-BY-ND-4.0", CREATIVE_COMMONS.format("Attribution-NoDerivatives")),
    ("CC-BY-SA-4.0", CREATIVE_COMMONS.format("Attribution-ShareAlike")),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("GPL-2.0", GNU_HEADER.format("General Public License", "2")),
    ("GPL-2.0", "terms of the GNU General Public License version 2 as published by the Free Software"),
    ("GPL-3.0", GNU_HEADER.format("General Public License", "3")),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("ISC", "without fee is hereby granted, provided that the above copyright notice and this permission notice"),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", "3")),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software"),
]
TEXTS = Path(__file__).with_name("license_texts")


def whole_texts() -> list[tuple[str, str]]:
    """SPDX identifiers and texts of longer licences.

    The GNU licences have most of their terms in common and are told apart by
    their preambles.
    """
    found = []
    for file in sorted(TEXTS.glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        preamble = text.partition("Preamble")[2].partition("TERMS AND CONDITIONS")[0]
        found.append((file.stem, preamble if text.lstrip().startswith("GNU") and preamble else text))
    return found


def notices(spark: SparkSession) -> DataFrame:
    """``license_id, text`` of the notices above and of whole licences."""
    return spark.createDataFrame(NOTICES + whole_texts(), "license_id string, text string")


def _hashes(text: Column) -> Column:
    """Shingle hashes without the punctuation around words."""
    bare = F.transform(words(text), lambda w: F.btrim(w, F.lit(".,;:()[]\"'*#")))
    return shingle_hashes(F.filter(bare, lambda w: w != ""), SHINGLE_WORDS)


def _minima(hashes: Column) -> Column:
    """``(band, least)``: the smallest value of each hash function over the hashes."""

    def least(band: Column) -> Column:
        return F.struct(
            band.alias("band"),
            F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, band))).alias("least"),
        )

    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), least)


def _holder(hashes: Column) -> Column:
    """The shingle that is the minimum of each hash function."""
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.lit(BANDS)),
            lambda band: F.array_min(
                F.transform(hashes, lambda h: F.struct(F.xxhash64(h, band).alias("v"), h.alias("h")))
            )["h"],
        )
    )


def licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``doc_id, license_id, containment, first_shingle`` for every notice in a document.

    ``containment`` is the largest share of the template's word shingles in one
    window, and ``first_shingle`` the start of the first such window. Case,
    white space and punctuation around words are ignored. NULL and empty texts
    and templates match nothing; rows without a ``doc_id`` are left out.
    """
    known = templates.select("license_id", F.array_distinct(_hashes(F.col("text"))).alias("template"))
    known = known.filter(F.size("template") > 0).withColumn(
        "reach", F.pow(F.lit(2.0), F.ceil(F.log2(F.size("template")))).cast("int")
    )
    known = stored(known.withColumn("minima", _minima(F.col("template"))), "license-templates")
    holders = known.select("reach", F.explode(_holder(F.col("template"))).alias("shingle")).distinct()

    texts = docs.filter("doc_id is not null").select("doc_id", "text")
    shingles = texts.select("doc_id", F.posexplode(_hashes(F.col("text"))).alias("at", "shingle"))
    number = F.floor(F.col("at") / F.col("reach")).cast("int")
    spots = shingles.join(bounded_broadcast(holders), "shingle").select(
        "doc_id", F.explode(F.array(number, number - 1)).alias("number"), "reach"
    )
    found = spots.filter("number >= 0").groupBy("doc_id").agg(F.collect_set(F.struct("number", "reach")).alias("spots"))
    found = stored(found, "license-windows")

    def cut(hashes: Column) -> Column:
        return F.transform(
            "spots",
            lambda s: F.struct(
                s["reach"].alias("reach"),
                (s["number"] * s["reach"]).alias("first"),
                F.slice(hashes, s["number"] * s["reach"] + 1, s["reach"] * 2).alias("window"),
            ),
        )

    windows = texts.join(found, "doc_id").select("doc_id", F.explode(let(_hashes(F.col("text")), cut)).alias("w"))
    bands = windows.select("doc_id", "w.*").withColumn("m", F.explode(_minima(F.col("window"))))
    templates_by_band = known.select("license_id", "template", "reach", F.explode("minima").alias("m"))
    met = bands.join(bounded_broadcast(templates_by_band), ["reach", "m"])
    share = F.size(F.array_intersect("template", "window")) / F.size("template")
    return (
        met.select("doc_id", "license_id", "first", share.alias("share"))
        .filter(F.col("share") >= CONTAINMENT)
        .groupBy("doc_id", "license_id")
        .agg(F.max("share").alias("containment"), F.min("first").alias("first_shingle"))
    )
