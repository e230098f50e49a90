"""Licence notices found by their likeness to templates.

A passage and a template are sets of word pairs, compared by their Dice
coefficient. The coefficient can only reach the bound if both sets are of
similar size, so each passage meets only the templates of fitting size.
Passages are sentences, lines and paragraphs, and windows of each template's
length that run over the whole text, whatever stands around a notice.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm.text import let
from grainline.session import workspace

LEAST_DICE = 0.8

# How one-sentence notices name each licence.
LICENSE_NAMES = {
    "MIT": ["MIT License", "MIT licence"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}
# Words that most texts have; they say least about a licence.
FREQUENT_WORDS = set("the by of to and is in a or this for with be that you not 0 1 2 3 4".split())
SENTENCES = ["Licensed under {}", "Released under {}", "Available under {}", "This work is licensed under {}", "Distributed under the terms of {}"]

# Longer notices, as they stand at the head of files.
NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
        version.""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later
        version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means.""",
}

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN
    NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
    OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
NOTICES["BSD-3-Clause"] = f"""{NOTICES["BSD-2-Clause"]} Neither the name of the copyright holder nor the names of its contributors may be used
    to endorse or promote products derived from this software without specific prior written permission."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
    HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
    OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
FULL_TEXTS = {
    "MIT": f"{NOTICES['MIT']} {_MIT_DISCLAIMER}",
    "BSD-2-Clause": f"{NOTICES['BSD-2-Clause']} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{NOTICES['BSD-3-Clause']} {_BSD_DISCLAIMER}",
}


def standard_templates(spark: SparkSession) -> DataFrame:
    """``(license, template)``: the longer notices and full texts, and each name in each sentence."""
    named = [
        (license, sentence.format(article + name))
        for license, names in LICENSE_NAMES.items()
        for name in names
        for sentence in SENTENCES
        for article in ("", "the ")
    ]
    return spark.createDataFrame([*NOTICES.items(), *FULL_TEXTS.items(), *named], "license string, template string")


def _pairs_in_order(text: Column) -> Column:
    """The pairs of neighbouring words, as hashes; words are letters and digits in lower case."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    pairs = lambda w: F.zip_with(F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, 1 << 30), lambda a, b: F.xxhash64(a, b))
    return let(words, pairs)


def word_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring words, as hashes."""
    return F.array_distinct(_pairs_in_order(text))


def anchor_words(templates: list[str], least_dice: float = LEAST_DICE) -> list[str]:
    """Words of which every text with a passage like one of the templates has at least one.

    To reach the bound, a passage shares a certain part of a template's word
    pairs. Words that lie in more pairs than may be missing cannot all be
    absent. Long words are taken first, as they are rare elsewhere.
    """
    anchors: set[str] = set()
    for template in templates:
        words = re.findall(r"[^\W_]+", template.lower())
        pairs = set(zip(words, words[1:]))
        may_miss = len(pairs) * (1 - least_dice / (2 - least_dice)) + 1e-9
        for word in sorted(set(words), key=lambda word: (word in FREQUENT_WORDS, word not in anchors, -len(word), word)):
            if sum(bool({*pair} & anchors) for pair in pairs) > may_miss:
                break
            anchors.add(word)
    return sorted(anchors)


def _has_any(lower: Column, words: list[str]) -> Column:
    """Whether a lower-case text has one of the words, standing alone."""
    return lower.rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(words)})(?![\p{{L}}\p{{N}}])") if words else F.lit(False)


def _passages(text: Column) -> Column:
    """Sentences, lines and paragraphs: a notice can be any of them, and the last may be the whole text."""
    lines = F.split(text, "\n")
    sentences = F.flatten(F.transform(lines, lambda line: F.split(line, r"(?<=[.!?])\s+")))
    return F.array_distinct(F.concat(sentences, lines, F.split(text, r"\n[ \t\r]*\n")))


def _likest_windows(stating: DataFrame, templates: DataFrame, least_dice: float) -> DataFrame:
    """``doc_id, license, dice, passage``: stretches of a template's length that are like it, wherever they begin and end.

    Where stretches of several licences overlap, the one that shares most with its template counts.
    """
    in_order = _pairs_in_order(F.col("template"))
    wanted = templates.distinct().select("license", F.xxhash64("template").alias("template"), in_order.alias("all")).select(
        "license", "template", F.size("all").alias("length"), F.size(F.array_distinct("all")).alias("size"), F.explode(F.array_distinct("all")).alias("pair")
    )
    texts = stating.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")).dropDuplicates(["row"])
    pairs = texts.select("row", _pairs_in_order(F.col("text")).alias("pairs"))
    hits = (
        pairs.select("row", F.size("pairs").alias("n"), F.posexplode("pairs").alias("at", "pair"))
        .join(F.broadcast(wanted), "pair")
        .groupBy("row", "n", "license", "template", "length", "size")
        .agg(F.array_sort(F.collect_list(F.struct("at", "pair"))).alias("hits"))
    )
    least = F.ceil(F.col("size") * (least_dice / (2 - least_dice))).cast("int")
    span = F.least("length", "n")

    def window(hit: Column, i: Column) -> Column:
        # The last window of a text begins before its first hit, if need be.
        inside = F.filter(F.slice("hits", i + 1, F.col("length")), lambda other: other["at"] < hit["at"] + span)
        shared = lambda found: F.size(F.array_distinct(found["pair"]))
        dice = lambda found: 2 * shared(found) / (shared(found) + span - F.size(found) + F.col("size"))
        return let(inside, lambda found: F.struct(F.least(hit["at"], F.col("n") - span).alias("at"), dice(found).alias("dice"), shared(found).alias("shared")))

    enough = lambda hit, i: F.get("hits", i + least - 1)["at"] < hit["at"] + span
    windows = hits.where(F.size("hits") >= least).select(
        "row", "license", span.alias("span"), F.explode(F.array_compact(F.transform("hits", lambda hit, i: F.when(enough(hit, i), window(hit, i))))).alias("w")
    )
    alike = windows.where(F.col("w.dice") >= least_dice).groupBy("row", "license", "w.at").agg(
        F.max(F.struct((F.col("w.dice") * F.col("w.shared")).alias("weight"), F.col("w.dice").alias("dice"), "span")).alias("best")
    )
    found = alike.select("row", F.struct("license", "at", "best.*").alias("one"))
    stronger = lambda one, other: (
        (other["license"] != one["license"]) & (other["at"] < one["at"] + one["span"]) & (one["at"] < other["at"] + other["span"]) & (other["weight"] > one["weight"])
    )
    per_text = found.groupBy("row").agg(F.collect_list("one").alias("all"))
    kept = per_text.select("row", F.explode(F.filter("all", lambda one: ~F.exists("all", lambda other: stronger(one, other)))).alias("one"))
    best = kept.groupBy("row", "one.license").agg(F.min_by("one", F.struct(-F.col("one.dice"), "one.at")).alias("one"))
    tokens = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
    passage = F.trim(F.array_join(F.slice(tokens, F.col("one.at") + 1, F.col("one.span") + 1), ""))
    return best.join(texts, "row").select("doc_id", "license", F.col("one.dice").alias("dice"), passage.alias("passage"))


def find_licenses(docs: DataFrame, templates: DataFrame, least_dice: float = LEAST_DICE) -> DataFrame:
    """``doc_id, license, dice, passage``: each licence that a document states, with its likest passage.

    ``templates`` has columns ``license`` and ``template`` and is sent to every
    task; it is a list kept by hand. A passage is given to its likest licence
    (of equally like ones, the first by name). Null and empty texts state
    none; rows that repeat a ``doc_id`` are taken together.
    """
    size = F.size("pairs")
    fits = F.sequence(
        F.ceil(F.size("template_pairs") * (least_dice / (2 - least_dice))).cast("int"),
        F.floor(F.size("template_pairs") * ((2 - least_dice) / least_dice)).cast("int"),
    )
    by_size = (
        templates.select("license", word_pairs(F.col("template")).alias("template_pairs"))
        .where("size(template_pairs) > 0")
        .distinct()
        .withColumn("fitting", F.explode(fits))
    )
    anchors = anchor_words([row["template"] for row in templates.select("template").collect()], least_dice)
    path = workspace(docs.sparkSession, "license-notices")
    docs.select("doc_id", "text").where(_has_any(F.lower("text"), anchors)).write.parquet(f"{path}/stating")
    stating = docs.sparkSession.read.parquet(f"{path}/stating")
    passages = stating.select("doc_id", F.explode(_passages(F.col("text"))).alias("passage")).withColumn("pairs", word_pairs(F.col("passage")))
    dice = 2 * F.size(F.array_intersect("pairs", "template_pairs")) / (size + F.size("template_pairs"))
    likest = (
        passages.join(F.broadcast(by_size), size == F.col("fitting"))
        .withColumn("dice", dice)
        .where(F.col("dice") >= least_dice)
        .groupBy("doc_id", "passage")
        .agg(F.min(F.struct((-F.col("dice")).alias("unlike"), "license")).alias("best"))
    )
    whole = likest.select("doc_id", "best.license", (-F.col("best.unlike")).alias("dice"), "passage")
    return (
        whole.unionByName(_likest_windows(stating, templates, least_dice))
        .groupBy("doc_id", "license")
        .agg(F.min(F.struct((-F.col("dice")).alias("unlike"), "passage")).alias("best"))
        .select("doc_id", "license", (-F.col("best.unlike")).alias("dice"), "best.passage")
    )
