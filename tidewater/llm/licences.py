"""Licence statements in texts, found by MinHash bands over overlapping windows.

Windows that share a band with a template are verified by exact containment of the template's
shingles. Everything runs as built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTH, PERCENT = 5, 75
#: Bands of one MinHash each. A window is at most three times a template's shingles, so one that
#: holds it entirely is missed with a probability of (2/3)^32, about two in a million.
BANDS = 32
#: Templates up to this size in all their bands are sent to every task; beyond that windows are shuffled to them.
BROADCAST_BYTES = 64_000_000

#: Names that short notices give to licences.
NAMES = [
    ("MIT", "the MIT License"), ("ISC", "the ISC License"), ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("Apache-2.0", "the Apache License, Version 2.0"), ("Apache-2.0", "the Apache License 2.0"), ("Apache-2.0", "the Apache 2.0 License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"), ("BSD-2-Clause", "the 2-Clause BSD License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"), ("BSD-3-Clause", "the 3-Clause BSD License"),
    *((f"{short}-{number}", f"the {name}{version}{number.removesuffix('.0')}{end}")
      for short, name, numbers in (("GPL", "GNU General Public License", ("2.0", "3.0")), ("AGPL", "GNU Affero General Public License", ("3.0",)),
                                   ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")))
      for number in numbers for version in (", version ", " v") for end in (("", ".0") if number.endswith(".0") else ("",))),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"), ("MPL-2.0", "the Mozilla Public License, v. 2.0"),
    *((f"CC-{kind}-4.0", text) for kind, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for text in (f"CC {kind} 4.0", f"a Creative Commons {name} 4.0 International License", f"the Creative Commons {name} 4.0 International License")),
]
_GNU = "{} as published by the Free Software Foundation, either version {} of the License"
#: File headers and the passages that tell the licences' own texts apart.
PASSAGES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
             "for any damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without "
                     "specific prior written permission."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", _GNU.format("GNU General Public License", 2)), ("GPL-3.0", _GNU.format("GNU General Public License", 3)),
    ("LGPL-2.1", _GNU.format("GNU Lesser General Public License", 2.1)), ("LGPL-3.0", _GNU.format("GNU Lesser General Public License", 3)),
    ("AGPL-3.0", _GNU.format("GNU Affero General Public License", 3)),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"), ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    *((name, f"SPDX-License-Identifier: {name}") for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "GPL-2.0", "GPL-3.0",
                                                              "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0")),
]
NOTICES = PASSAGES + [(licence, f"{verb} {name}") for licence, name in NAMES for verb in (
    "licensed under", "released under", "distributed under", "available under", "published under", "under the terms of")]


def templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, "licence string, text string")


def _least(licence: str, held: set[int], known: list[tuple[str, list[int]]]) -> float:
    """The share of a template above which a text holds it, and not just the similar statement of another licence."""
    others = (len(held.intersection(x)) / len(held) for name, x in known if name != licence)
    return max((x for x in others if x < 1), default=0.0)


def shingles(rows: DataFrame) -> DataFrame:
    """``rows`` with ``text`` replaced by ``shingles``, hashes of all runs of ``WIDTH`` words in order."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), "[^a-z0-9]+"), "")

    def hashed(words: Column) -> Column:
        runs = F.slice(words, 1, F.greatest(F.size(words) - WIDTH + 1, F.lit(0)))
        return F.transform(runs, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WIDTH))))

    # As an element of an array the words are split once, not for each run, wherever the optimizer moves this.
    return rows.withColumn("shingles", F.get(F.transform(F.array(words), hashed), F.lit(0))).drop("text")


def _bands(values: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda k: F.struct(
        k.alias("band"), F.array_min(F.transform(values, lambda s: F.xxhash64(s, k))).alias("low")))


def licences(docs: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """``doc_id, licence, containment, first_word`` of every licence statement held by a row of ``docs``.

    ``notices`` (``licence, text``) is a small table of templates of five words or more; shorter ones are never
    found. ``containment`` is the share, 0.75 or more, of its distinct shingles in the best window, which starts at
    ``first_word`` (from 0, words being runs of a-z and 0-9). Of similar templates of several licences a text must hold
    more than they have in common. Null texts hold none; repeated rows give one result.
    """
    notices = templates(docs.sparkSession) if notices is None else notices
    known = shingles(notices.select("licence", "text")).withColumn("shingles", F.array_distinct("shingles")).where(
        F.size("shingles") > 0)
    rows = [(r.licence, r.shingles) for r in known.collect()]
    spark = docs.sparkSession
    if not rows:
        return spark.createDataFrame([], "doc_id long, licence string, containment double, first_word int")
    known = spark.createDataFrame([(name, x, _least(name, set(x), rows)) for name, x in rows],
                                  "licence string, shingles array<long>, least double")
    wanted = F.split(F.lit(",".join(str(x) for x in sorted({s for _, x in rows for s in x}))), ",").cast("array<long>")
    # A window that holds a template must hold some of its shingles; most texts hold none of any.
    near = shingles(docs.select("doc_id", "text")).where(F.arrays_overlap("shingles", wanted))
    spans = sorted({1 << math.ceil(math.log2(len(x))) for _, x in rows})
    steps = F.array(*(F.lit(max(1, span // 2)) for span in spans))
    starts = near.select("doc_id", "shingles", F.explode(steps).alias("step")).select(
        "doc_id", "shingles", "step", F.explode(F.sequence(F.lit(0), F.size("shingles") - 1, F.col("step"))).alias("first_word"))
    windows = starts.select("doc_id", "step", "first_word", F.slice("shingles", F.col("first_word") + 1, F.col("step") * 3)
                            .alias("window")).where(F.arrays_overlap("window", wanted))
    banded = windows.select("*", F.explode(_bands(F.col("window"))).alias("key"))
    step = F.greatest(F.lit(1), F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int") / 2).cast("int")
    keys = known.select("licence", "shingles", "least", step.alias("step"), F.explode(_bands(F.col("shingles"))).alias("key"))
    share = F.size(F.array_intersect("shingles", "window")) / F.size("shingles")
    if 8 * BANDS * sum(len(x) for _, x in rows) <= BROADCAST_BYTES:
        keys = F.broadcast(keys)
    found = banded.join(keys, ["step", "key"]).select("doc_id", "licence", "first_word", "least", share.alias("containment"))
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("at"))).alias("best")
    return found.where((F.col("containment") * 100 >= PERCENT) & (F.col("containment") > F.col("least"))).groupBy("doc_id", "licence").agg(best).select(
        "doc_id", "licence", "best.containment", (-F.col("best.at")).alias("first_word"))
