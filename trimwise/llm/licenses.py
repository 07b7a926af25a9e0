"""Licence notices in documents, found by their overlap with known licence texts, file headers and short notices.

A notice is compared as its set of word pairs. MinHash bands over overlapping windows of the text fetch likely
notices, long ones by their passages. Then the stretch of the text that holds most of a notice's pairs is measured exactly. Only
Spark's own functions are used.
"""

from __future__ import annotations

import math
import re
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trimwise.llm.graph import stored

#: Common short notices by SPDX licence identifier. Longer ones are in ``license_texts``.
NOTICES = {
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.", "Licensed under the AGPL-3.0 license."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "under the Apache 2.0 license", "under the Apache-2.0 license"],
    "BSD-2-Clause": ["under the BSD 2-Clause License", "under the 2-clause BSD license", "under the simplified BSD license"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "under the BSD 3-Clause License", "under the 3-clause BSD license", "under the new BSD license"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "under the GNU General Public License v2.0", "Licensed under the GPL-2.0 license.", "Licensed under the GPLv2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "under the GNU General Public License v3.0", "Licensed under the GPL-3.0 license.", "Licensed under the GPLv3."],
    "ISC": ["under the ISC License"],
    "LGPL-2.1": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "under the MIT License", "under the terms of the MIT License", "under MIT license"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "under the Mozilla Public License 2.0"],
}
TEXTS = Path(__file__).with_name("license_texts")
PASSAGE = 32
BANDS, ROWS = 12, 2
#: Chance that a window with the least containment shares a band: similarity is then at least 2/3.
GUARANTEE = 1 - (1 - (2 / 3) ** ROWS) ** BANDS


@cache
def known_notices() -> dict[str, list[str]]:
    """All notices by licence: the short ones, tags in source files, standard headers and full texts."""
    found = {k: list(v) for k, v in NOTICES.items()}
    for path in sorted(TEXTS.glob("*/*.txt")):
        found.setdefault(path.parent.name, []).append(path.read_text(encoding="utf-8"))
    return {k: [*v, f"SPDX-License-Identifier: {k}"] for k, v in found.items()}


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _pairs(words: Column) -> Column:
    """The two words from each word on; the last word stands alone."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))


def _hashes(pairs: Column) -> Column:
    return F.array_distinct(F.transform(pairs, lambda p: F.xxhash64(p)))


def _least(pairs: Column, seed: int) -> Column:
    return F.array_min(F.transform(pairs, lambda x: F.xxhash64(x, F.lit(seed))))


def _bands(pairs: Column) -> Column:
    least = [_least(pairs, k) for k in range(BANDS * ROWS)]
    return F.array(*[F.xxhash64(F.lit(b), *least[b * ROWS: (b + 1) * ROWS]) for b in range(BANDS)])


def _word_pairs(words: list[str]) -> set[str]:
    return {" ".join(words[i: i + 2]) for i in range(len(words) - 1)}


def _needed(words: list[str], containment: float) -> set[str]:
    """Word pairs of which every sufficient match holds at least one (the longest are rarest)."""
    pairs = sorted(_word_pairs(words), key=lambda p: (-len(p), p))
    return set(pairs[: len(pairs) - math.ceil(containment * len(pairs)) + 1])


def _passages(words: list[str]) -> list[list[str]]:
    """``words`` in passages of up to PASSAGE words that together hold every word pair."""
    last = max(len(words) - PASSAGE, 0)
    return [words[min(at, last): min(at, last) + PASSAGE] for at in range(0, len(words) - 1, PASSAGE - 1)]


def _one_of(pairs: set[str]) -> str:
    return f"in ({', '.join(repr(p) for p in sorted(pairs)) or 'null'})"


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, id_col: str = "doc_id", text_col: str = "text",
                  containment: float = 0.8) -> DataFrame:
    """One row per document and licence: ids, ``word`` (where the best match begins) and ``containment``.

    A notice of two or more words matches where a stretch of the text holds at least ``containment`` of its word pairs, in
    any case and punctuation. The stretch may be longer than the notice by the same share, for words put in. Where notices of
    several licences match at one place, the one that explains most of it counts. Documents without any of the word pairs
    that each match must have are not searched further. Null and empty texts match nothing. Other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    texts = [(k, re.sub(r"[\W_]+", " ", x.lower()).split()) for k, v in (known_notices() if notices is None else notices).items() for x in v]
    texts = [(number, k, words) for number, (k, words) in enumerate(texts) if len(words) > 1]
    anchors: dict[int, set[str]] = {}
    passages = [(number, p) for number, _, words in texts for p in _passages(words)]
    for _, p in passages:
        anchors.setdefault(len(p), set()).update(_needed(p, containment))
    known = spark.createDataFrame([(n, " ".join(p)) for n, p in passages], "notice int, passage string")
    known = known.select("notice", _hashes(F.slice(_pairs(F.split("passage", " ")), 1, F.size(F.split("passage", " ")) - 1)).alias("passage"))
    known = known.withColumn("band", F.explode(_bands(F.col("passage"))))

    rows = docs.select(F.col(id_col).alias("id"), F.split(_plain(F.col(text_col)), " ").alias("words")).filter(F.size("words") > 1)
    rows = rows.withColumn("pairs", _pairs(F.col("words"))).filter(F.expr(f"exists(pairs, p -> p {_one_of(set().union(*anchors.values()))})"))
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), "id", F.slice("pairs", 1, F.size("pairs") - 1).alias("pairs")))

    starts = [F.expr(f"flatten(transform(filter(sequence(1, size(pairs)), i -> pairs[i - 1] {_one_of(pairs)}), "
                     f"i -> transform(sequence(greatest(i - {n - 2}, 1), i), s -> struct(s as word, {n - 1} as length))))") for n, pairs in sorted(anchors.items())]
    windows = rows.select("row", "pairs", F.explode(F.array_distinct(F.concat(*starts))).alias("at")) if starts else rows.select("row", "pairs", F.lit(None).alias("at")).filter("false")
    windows = windows.select("row", _hashes(F.slice("pairs", F.col("at.word"), F.col("at.length"))).alias("pairs"))
    met = windows.select("row", "pairs", F.explode(_bands(F.col("pairs"))).alias("band")).join(F.broadcast(known), "band")
    likely = met.filter(F.size(F.array_intersect("pairs", "passage")) >= containment * F.size("passage")).select("row", "notice").distinct()

    whole = spark.createDataFrame([(n, k, len(w), sorted(_word_pairs(w))) for n, k, w in texts], "notice int, license string, length int, pairs array<string>")
    whole = whole.select("notice", "license", "length", F.ceil((F.col("length") - 1) / containment).cast("int").alias("room"), F.size("pairs").alias("size"), F.explode("pairs").alias("pair"))
    held = rows.join(likely, "row").select("row", "notice", F.posexplode("pairs").alias("word", "pair")).join(F.broadcast(whole), ["notice", "pair"])
    # a pair counts once in each stretch that holds it: for those that begin after the pair's occurrence before. A match begins with
    # a pair that the next words of the notice's length don't repeat
    same, upto = Window.partitionBy("row", "notice", "pair").orderBy("word"), Window.partitionBy("row", "notice").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    held = held.withColumns({"first": F.greatest(F.col("word") - F.col("room") + 1, F.coalesce(F.lag("word").over(same) + 1, F.lit(0))),
                             "tight": F.coalesce(F.lead("word").over(same) >= F.col("word") + F.col("length") - 1, F.lit(True))})
    change = lambda at, by, begins: F.struct(at.alias("at"), F.lit(by).alias("by"), begins.alias("begins"))
    steps = F.array(change(F.col("first"), 1, F.lit(False)), change(F.col("word") + 1, -1, F.lit(False)), change(F.col("word"), 0, F.col("tight")))
    found = held.select("row", "notice", "license", "room", "size", F.inline(steps)).withColumn("n", F.sum("by").over(upto)).filter(F.col("begins") & (F.col("n") >= containment * F.col("size")))
    # of the pairs of a notice, those found less those missing tell how well it explains the place
    best = found.groupBy("row", "license").agg(F.max(F.struct((2 * F.col("n") - F.col("size")).alias("fit"), (-F.col("at")).alias("begin"), (F.col("n") / F.col("size")).alias("share"), "room")).alias("best"))
    best = best.select("row", F.struct("license", (-F.col("best.begin")).alias("word"), "best.share", "best.fit", (F.col("best.room") - F.col("best.begin")).alias("end")).alias("match"))
    best = best.groupBy("row").agg(F.collect_list("match").alias("matches"))
    better = lambda m: F.exists("matches", lambda o: (o["fit"] > m["fit"]) & (o["word"] < m["end"]) & (m["word"] < o["end"]))
    best = best.select("row", F.inline(F.filter("matches", lambda m: ~better(m))))
    return best.join(rows.select("row", "id"), "row").select(F.col("id").alias(id_col), "license", F.col("word").cast("int").alias("word"), F.col("share").alias("containment"))
