"""Licence notices in texts, by diagonal voting against templates.

Every run of a few words of every text is hashed, and Spark joins the hashes to
the places where they stand in known notices. Hits of one copy of a notice lie
on one diagonal (place in the notice minus place in the text); where a copy adds
or leaves out words, it moves to a neighbouring diagonal. Hits are gathered by
diagonal, neighbouring diagonals merged, and a span counts as the notice when its
hits cover enough of the notice's words.

Creative Commons licences differ in a word or two. Before words are hashed, those
that state the terms ("by-nc", "Attribution-Non Commercial") are replaced by the
label of that licence, and a copy must hold the label of its notice. Short
identifiers, as in ``SPDX-License-Identifier: MIT``, are replaced in the same way.

A few telling phrases are also looked for as they stand. Null texts count as
empty: no words, no labels, score 0. Repeated rows each get their own result.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.tables import load

#: Phrases that name a licence by themselves, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Creative Commons licences by the terms after "by". Their notices name no version, so they hold for all.
CREATIVE_COMMONS = {
    "": "Attribution",
    "-nc": "Attribution-NonCommercial",
    "-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "-nd": "Attribution-NoDerivatives",
    "-sa": "Attribution-ShareAlike",
}

#: Short identifiers that follow a heading such as "License:", with their labels; a suffix like "-only" makes no difference.
IDENTIFIERS = {
    "AGPL-3.0": "agpl", "Apache-2.0": "apache", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "CC0-1.0": "cc0", "GPL-2.0": "gpl",
    "GPL-3.0": "gpl", "ISC": "isc", "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl", "MIT": "mit", "MPL-2.0": "mpl", "Unlicense": "unlicense",
}

#: Licence notices as they are commonly placed in works, by label.
NOTICES = {
    "agpl": ["GNU Affero General Public License"],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    **{
        f"cc-by{terms}": [
            f"CC BY{terms}",
            f"Creative Commons {name}",
            f"creativecommons.org/licenses/by{terms}",
            f"This work is licensed under a Creative Commons {name} License.",
        ]
        for terms, name in CREATIVE_COMMONS.items()
    },
    "cc0": [
        "CC0 1.0 Universal",
        "Creative Commons Zero",
        "creativecommons.org/publicdomain/zero",
        "has waived all copyright and related or neighboring rights to this work",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License"],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "reserved": ["All rights reserved."],
    "unlicense": [
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
    ],
}
for identifier, own_label in IDENTIFIERS.items():
    NOTICES[own_label].append(f"License: {identifier}")

# Every ASCII byte but letters and digits parts words; A-Z read as a-z.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
# The terms of a Creative Commons licence, in words parted by single blanks.
LONG_TERM = rb"(?:non ?commercial|share ?alike|no ?deriv(?:s|atives?)?(?: works?)?)(?= )"
TERMS = re.compile(
    rb"(?<= )((?:%b )?(?:creative )?(?:cc (?=by )|(?:cc|commons|licen[cs]es?) (?=by (?:nc|nd|sa|[0-9]) |attribution ))"
    rb"|(?=attribution ))(?:by|attribution)"
    rb"((?: (?:nc|sa|nd)(?= )| (?:(?:and|international|unported|[0-9]+) ){0,4}%b)*)(?= )" % (LONG_TERM, LONG_TERM))
TERM_STARTS = {"nc": re.compile(rb" (?:nc|non)"), "nd": re.compile(rb" (?:nd|no ?d)"), "sa": re.compile(rb" (?:sa|share)")}
# An identifier under its heading, in words parted by single blanks.
HEADED = re.compile(rb"(?<= )licen[cs]es? (?:identifier |expression )?(%b)(?= )" % b"|".join(
    re.sub("[^a-z0-9]+", " ", i.lower()).encode() for i in IDENTIFIERS))
EVERY_ROW = 0  # stands in each row's hashes, so that rows without hits stay


def words_of(raw: bytes) -> list[bytes]:
    return raw.translate(WORD_BYTES).split()


def with_terms_named(words: list[bytes]) -> list[bytes]:
    """The words, with a label, twice, in place of those that state a Creative Commons licence's terms or an identifier."""
    joined = b" %b " % b" ".join(words)
    if b" licen" in joined:
        joined = HEADED.sub(lambda m: b"license %b %b" % ((b"id-" + m[1].replace(b" ", b"-"),) * 2), joined)
        words = joined.split()
    if not any(name in joined for name in (b" cc ", b" creative commons ", b" creativecommons ")):
        return words

    def named(stated: re.Match) -> bytes:
        terms = b" " + stated[1] + stated[2]
        label = "-".join(["cc-by", *(term for term, start in TERM_STARTS.items() if start.search(terms))]).encode()
        return b"%b%b %b" % (stated[1], label, label)

    return TERMS.sub(named, joined).split()


def gram_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words."""
    each = np.fromiter(map(crc32, words), np.uint64, len(words))
    spots = max(len(words) - size + 1, 0)
    total = np.zeros(spots, np.uint64)
    for i in range(size):
        total = (total ^ each[i : i + spots]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def phrase_places(words: list[bytes], phrase: str) -> list[int]:
    """Numbers of the words at which the phrase starts, overlaps included."""
    joined, wanted, places = b" %b " % b" ".join(words), f" {phrase} ".encode(), []
    at, counted, seen = joined.find(wanted), 0, 0
    while at >= 0:
        seen += joined.count(b" ", counted, at)
        counted = at
        places.append(seen)
        at = joined.find(wanted, at + 1)
    return places


def described(text: Column, size: int) -> Column:
    """A struct of word and phrase counts and of the hashes of all word runs."""
    shape = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                       ("last_word", pa.int64()), ("base_labels", pa.list_(pa.string())), ("grams", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
                 "base_labels:array<string>,grams:array<bigint>>")
    def describe(texts: pa.Array) -> pa.Array:
        rows, grams = [], []
        for raw in texts.cast(pa.binary()).to_pylist():
            words = words_of(raw or b"")
            found = {label: phrase_places(words, phrase) for phrase, label in PHRASES.items()}
            places = [p for spots in found.values() for p in spots]
            rows.append((len(words), len(places), min(places, default=None), max(places, default=None),
                         sorted(label for label, spots in found.items() if spots)))
            grams.append(np.concatenate([[EVERY_ROW], gram_hashes(with_terms_named(words), size)]))
        offsets = np.cumsum([0, *map(len, grams)])
        hashes = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(grams)))
        plain = [pa.array(c, shape[i].type) for i, c in enumerate(zip(*rows))]
        return pa.StructArray.from_arrays([*plain, hashes], fields=list(shape))

    return describe(text)


def template_places(spark: SparkSession, notices: dict[str, list[str]], size: int) -> DataFrame:
    """``(gram, notice, label, length, needed, place)`` of every word run of every notice.

    ``needed`` is the place of the word that a copy must hold, -1 for none.
    """
    rows = [(EVERY_ROW, -1, "", 0, -1, 0)]
    for number, (label, text) in enumerate((label, t) for label, texts in notices.items() for t in texts):
        words = with_terms_named(words_of(text.encode()))
        needed = next((i for i, word in enumerate(words) if b"-" in word), -1)  # plain words hold no hyphen
        rows += [(int(g), number, label, len(words), needed, i) for i, g in enumerate(gram_hashes(words, size))]
    return spark.createDataFrame(rows, "gram bigint, notice int, label string, length int, needed int, place int")


def scan_licences(
    docs: DataFrame, keep: list[str], notices: dict[str, list[str]] = NOTICES, size: int = 3,
    shift: int = 3, coverage: float = 0.8, long_span: int = 25,
) -> DataFrame:
    """Licence labels of each row of ``docs``, next to the columns to ``keep``.

    A notice counts when the hits on diagonals at most ``shift`` apart cover
    the share ``coverage`` of its words, or ``long_span`` words of it, and the
    word that tells it from its variants is among them.
    ``score`` is the highest share covered, 1 where a phrase stands.
    """
    facts = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
    row = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("kept"),
                      described(F.col("text"), size).alias("d"))
    grams = row.select("row", "kept", *(f"d.{f}" for f in facts),
                       F.posexplode("d.grams").alias("spot", "gram"))
    # the notices are a fixed list, so their places are broadcast
    hits = grams.join(F.broadcast(template_places(docs.sparkSession, notices, size)), "gram").repartition("row")
    facts = ["kept", *facts]
    first = [F.first(f).alias(f) for f in facts]
    notice = ["row", "notice", "label", "length", "needed"]
    diagonals = hits.groupBy(*notice, (F.col("place") - F.col("spot")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), *first)
    order = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(order) > shift).cast("int")
    bands = diagonals.withColumn("apart", F.coalesce(apart, F.lit(0))).withColumn("band", F.sum("apart").over(order))
    spans = bands.groupBy(*notice, "band").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), *first)
    held = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + size - 1))))
    covered, complete = F.size(held), (F.col("needed") < 0) | F.array_contains(held, F.col("needed"))
    share = F.when(F.col("notice") >= 0, covered / F.col("length")).otherwise(0.0)
    verified = spans.withColumn("share", share).withColumn(
        "found", (F.col("notice") >= 0) & complete & ((share >= coverage) | (covered >= long_span)))
    found = verified.groupBy("row").agg(
        *first, F.collect_set(F.when(F.col("found"), F.col("label"))).alias("labels"),
        F.max(F.when(F.col("found"), F.col("share")).otherwise(0.0)).alias("score"))
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return found.select(
        "kept.*", *facts[1:-1], joined(F.col("base_labels")).alias("base_labels"),
        joined(F.concat("base_labels", "labels")).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.col("score")).alias("score"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels and phrase places of every document."""
    return scan_licences(load(spark, data_dir, "documents"), ["doc_id"])
