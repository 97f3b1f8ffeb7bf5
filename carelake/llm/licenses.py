"""Licence notices in texts, whole or edited, with DataFrame functions alone.

Runs of a few words of every document are joined to the places where they stand in known notices. A notice
that a document holds gives many such pairs with one offset between the two places (a diagonal); an edit that
adds or drops words moves the rest of it to a diagonal nearby.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in lower-cased text; words are ASCII letters and digits, and all beyond ASCII
DOCUMENT = -1  # stands for the document itself where others are places in it

# Short phrases that name a licence wherever they stand.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

# Opening or central sentences of well-known licences and of the notices that refer to them.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met"""),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("mit", "released under the MIT License"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""),
    ("mpl-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"""),
]


def seeds(notices: list[tuple[str, str]], seed_words: int) -> list[tuple]:
    """(notice, label, size, at, seed): every run of seed_words words, or all words if fewer, of each notice."""
    out = []
    for number, (label, text) in enumerate(notices):
        lower = text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
        words = [w for w in re.split(BETWEEN_WORDS, lower) if w]
        length = min(seed_words, len(words))
        out += [(number, label, len(words), at, words[at : at + length]) for at in range(len(words) - length + 1) if length]
    return out


def find_notices(
    documents: DataFrame, notices: list[tuple[str, str]] = PHRASES + NOTICES, id_column: str = "doc_id",
    text_column: str = "text", seed_words: int = 3, min_share: float = 0.75, max_words: int = 100_000,
) -> DataFrame:
    """Per document: its id, n_words and places, an array of (notice, label, start, end, share) by notice and start.

    A place is where at least min_share of a notice's words stand, in runs of seed_words or more and in order,
    within a span that they fill by half at least; share is exact, start and end count words from 0, end exclusive.
    notice is the number of the notice in the list. A notice of up to seed_words words has to stand there unchanged,
    and each of its places is given. Every row gives a row, repeated ones too; a null text has no words. Other columns
    are not carried. All notices together have max_words words at most, so that every task can hold their runs.
    """
    known = seeds(notices, seed_words)
    if len(known) > max_words:
        raise ValueError(f"the notices have more than {max_words} words")
    hashed = min((len(seed) for *_, seed in known), default=1)
    run_hash = lambda words, first, i: F.xxhash64(first, *[F.get(words, i + j) for j in range(1, hashed)])
    schema = "notice int, label string, size int, at int, seed array<string>"
    places = documents.sparkSession.createDataFrame([*known, (DOCUMENT, None, 0, 0, [])], schema)
    seed_hash = F.when(F.size("seed") > 0, run_hash("seed", F.get("seed", F.lit(0)), F.lit(0))).otherwise(0)

    text = F.translate(F.coalesce(text_column, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = F.array_remove(F.split(text, BETWEEN_WORDS), "")
    split = documents.select(F.monotonically_increasing_id().alias("_row"), F.col(id_column).alias("_id"), words.alias("words"))
    # The hash at 0 stands for the document and always matches, so that it stays where nothing is found. The array
    # is thus never empty; an outer generator spares the filter that would compute it twice.
    runs = F.concat(F.array(F.lit(0).cast("long")), F.transform("words", lambda word, i: run_hash("words", word, i)))
    hits = (
        split.withColumn("runs", runs).select("_row", "_id", "words", F.posexplode_outer("runs").alias("pos", "hash"))
        .join(F.broadcast(places.withColumn("hash", seed_hash)), "hash")
        .where(F.when(F.col("pos") == 0, F.col("notice") == DOCUMENT).otherwise(F.slice("words", F.col("pos"), F.size("seed")) == F.col("seed")))
        .select("_row", "_id", F.size("words").cast("long").alias("n_words"), "notice", "label", "size",
                F.size("seed").alias("length"), "at", (F.col("pos") - 1 - F.col("at")).alias("diagonal"))
    )
    document = ["_row", "_id", "n_words"]
    notice = [*document, "notice", "label", "size", "length"]
    diagonals = hits.groupBy(*notice, "diagonal").agg(F.collect_set("at").alias("at")).where(
        F.size("at") >= 0.1 * (F.col("size") - F.col("length") + 1))
    order = Window.partitionBy(*notice).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.floor(F.col("size") / 4)
    merged = diagonals.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_group", F.sum("_new").over(order))
    spans = merged.groupBy(*notice, "_group").agg(
        F.flatten(F.collect_list("at")).alias("at"),
        F.min(F.col("diagonal") + F.array_min("at")).alias("start"),
        F.max(F.col("diagonal") + F.array_max("at") + F.col("length")).alias("end"))
    found = F.size(F.array_distinct(F.flatten(F.transform("at", lambda a: F.sequence(a, a + F.col("length") - 1)))))
    share = F.when(F.col("size") > 0, found / F.col("size"))
    place = F.struct("notice", "label", F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), "share")
    filled = (F.col("share") >= min_share) & (2 * F.col("share") * F.col("size") >= F.col("end") - F.col("start"))
    return spans.withColumn("share", share).groupBy(*document).agg(
        F.sort_array(F.collect_list(F.when(filled, place))).alias("places")
    ).select(F.col("_id").alias(id_column), "n_words", "places")
