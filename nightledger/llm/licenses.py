"""Find licence notices in documents by MinHash over overlapping windows.

A notice of n shingles (five words each; a shorter notice is one shingle) is looked for in all windows of n shingles. A window and a notice meet if
one of BANDS MinHash values agrees. A window with 0.75 of a notice's shingles has a similarity of 0.6, where that fails once
in 60,000 times. Exact containment of
the notice's shingles in the window then decides, and of several licences with like wording the closest one stays.

A MinHash value is the value of one shingle, so a window can only meet a notice if it contains the shingle behind
one of the notice's values. Windows without any of these few shingles are skipped unhashed, which changes nothing
in the result. Everything is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BANDS = 12
SHINGLE_WORDS = 5
SIMILAR = 0.75

#: Public notices by the licence they state.
NOTICES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "All rights reserved": ["All rights reserved."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
        "execute, and transmit the Software",
    ],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": [
        "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and "
        "related or neighboring rights to this work.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    ],
    "LGPL-3.0": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def _words(text: Column) -> Column:
    return F.split(F.lower(text), "[^a-z0-9]+")


def _shingle(words: Column, at: Column, width: Column) -> Column:
    """Hash of the `width` words from a place on; nulls don't change a hash."""
    return F.xxhash64(*[F.when(k < width, F.get(words, at + k)) for k in range(SHINGLE_WORDS)])


def _shingles(words: Column, start: Column, count: Column, width: Column) -> Column:
    return F.transform(F.sequence(start, start + count - 1), lambda at: _shingle(words, at, width))


def _band(shingles: Column, band: Column) -> Column:
    """The shingle with the smallest value under the band's hash function."""
    return F.array_min(F.transform(shingles, lambda s: F.struct(F.xxhash64(s, band).alias("value"), s.alias("shingle"))))["shingle"]


def license_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, license, containment, first_word): the best window for each document and licence found in it.

    Where windows of two licences share at least half of the longer one, only the one with more of its notice counts.

    Words are runs of a-z and digits after lower-casing, so punctuation and line breaks don't matter. A text shorter than
    a notice is one window; null has none. Rows that repeat an id are reported together.
    """
    spark = docs.sparkSession
    rows = [(name, text.strip(" .")) for name, texts in notices.items() for text in texts]
    templates = spark.createDataFrame(rows, "license string, notice string").withColumn("words", _words(F.col("notice")))
    templates = templates.withColumn("width", F.least(F.size("words"), F.lit(SHINGLE_WORDS))).withColumn("length", F.size("words") - F.col("width") + 1)
    templates = templates.withColumn("notice", _shingles(F.col("words"), F.lit(0), F.col("length"), F.col("width")))
    bands = templates.select("license", "notice", "length", "width", F.explode(F.sequence(F.lit(1), F.lit(BANDS))).alias("band"))
    # One row for each notice and band: a stated, short list.
    bands = bands.withColumn("anchor", _band(F.col("notice"), F.col("band"))).collect()
    anchors = {width: sorted({row["anchor"] for row in bands if row["width"] == width}) for width in sorted({row["width"] for row in bands})}
    longest = max(row["length"] for row in bands)
    lookup = spark.createDataFrame(bands, "license string, notice array<long>, length int, width int, band int, anchor long")

    def near_anchors(words: Column, width: int) -> Column:
        """The places of anchors, with only the words that a window around the place can reach."""
        last = F.greatest(F.size(words) - width, F.lit(0))
        places = F.filter(F.sequence(F.lit(0), last), lambda at: F.xxhash64(*[F.get(words, at + k) for k in range(width)]).isin(anchors[width]))
        return F.transform(
            places,
            lambda at: F.struct(
                _shingle(words, at, F.lit(width)).alias("anchor"),
                F.lit(width).alias("width"),
                at.alias("at"),
                F.greatest(at - longest + 1, F.lit(0)).alias("from"),
                F.slice(words, F.greatest(at - longest + 1, F.lit(0)) + 1, F.lit(2 * longest + SHINGLE_WORDS)).alias("words"),
            ),
        )

    # A column used inside a lambda may be computed for each element; a lambda's own argument is computed once.
    words = F.array(_words(F.coalesce(text_col, F.lit(""))))
    near = F.transform(words, lambda w: F.concat(*[near_anchors(w, width) for width in anchors]))[0]
    # Rows may repeat an id, but places are compared within one text.
    found = docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_hash"), F.explode(near).alias("near"))
    hits = found.select(id_col, "text_hash", "near.*").join(F.broadcast(lookup), ["anchor", "width"])
    first = F.greatest(F.col("at") - F.col("length") + 1, F.lit(0))
    last = F.least(F.col("at"), F.col("from") + F.size("words") - F.col("width") - F.col("length") + 1)
    windows = hits.select("*", F.explode(F.sequence(first, F.greatest(first, last))).alias("start"))
    windows = windows.withColumn("window", _shingles(F.col("words"), F.col("start") - F.col("from"), F.col("length"), F.col("width")))
    met = windows.where(_band(F.col("window"), F.col("band")) == F.col("anchor"))
    containment = F.size(F.array_intersect("window", "notice")) / F.size(F.array_distinct("notice"))
    sure = met.withColumn("containment", containment).where(F.col("containment") >= SIMILAR)
    stop = F.col("start") + F.col("length") + F.col("width") - 1
    sure = sure.groupBy(id_col, "text_hash", "license", "start", stop.alias("stop")).agg(F.max("containment").alias("containment"))
    reach = longest + SHINGLE_WORDS
    around = Window.partitionBy(id_col, "text_hash").orderBy("start").rangeBetween(-reach, reach)
    sure = sure.withColumn("around", F.collect_list(F.struct("license", "start", "stop", "containment")).over(around))

    def closer(other: Column) -> Column:
        shared = F.least(F.col("stop"), other["stop"]) - F.greatest(F.col("start"), other["start"])
        longer = F.greatest(F.col("stop") - F.col("start"), other["stop"] - other["start"])
        return (other["license"] != F.col("license")) & (other["containment"] > F.col("containment")) & (2 * shared >= longer)

    sure = sure.where(~F.exists("around", closer))
    best = F.max(F.struct("containment", (-F.col("start")).alias("before"))).alias("best")
    return sure.groupBy(id_col, "license").agg(best).select(id_col, "license", "best.containment", (-F.col("best.before")).alias("first_word"))
