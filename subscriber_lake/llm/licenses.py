"""Finding licence texts and notices in documents."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_lake.llm.license_templates import common_templates
from subscriber_lake.llm.text_batches import documents

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
details. You should have received a copy of the GNU General Public License along with this program. If not, see
<https://www.gnu.org/licenses/>.
"""

# Licence texts and the one-line notices that name a licence, as published by their stewards.
TEMPLATES = [
    ("MIT", _MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("ISC", _ISC_GRANT),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", _GPL_HEADER),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("All rights reserved", "All rights reserved."),
    *common_templates(),
]
MIN_DICE = 0.8


# Words that are frequent in any text; pairs of them, or of them and numbers, tell nothing.
FREQUENT = set("a an and any as be by for in is it not of on or that the this to under with work".split())
LONG = 30  # word pairs from which on single words, not pairs of them, tell a template


def normalised(text: Column) -> Column:
    """Lower-case words with one blank between them, whatever line ends, comment signs and punctuation stood there."""
    return F.btrim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " "))


def word_pairs(words: Column) -> Column:
    """The pairs of neighbouring words in text order, as 64-bit hashes."""
    pairs = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))
    return F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))


def telling_phrases(templates: list[list[str]], min_dice: float) -> list[str]:
    """Words and word pairs of which every passage that matches one of the templates, given as words, has at least one.

    A match holds at least the share min_dice / (2 - min_dice) of the
    template's word pairs.  So phrases that make up more than the rest of its
    pairs cannot all be missing.  Those of other templates are taken first,
    then the longest, as they are the rarest elsewhere.
    """
    found = set()
    for words in sorted(templates, key=len):
        with_phrase = defaultdict(set)
        for pair in zip(words, words[1:], strict=False):
            for phrase in (pair, pair[:1], pair[1:]):
                with_phrase[phrase].add(pair)
        left = set(zip(words, words[1:], strict=False))
        may_miss = (1 - min_dice / (2 - min_dice)) * len(left) + 1e-9
        least = len(left) - may_miss
        phrases = [phrase for phrase in with_phrase if len(phrase) == (1 if len(left) > LONG else 2)]
        for phrase in sorted(phrases, key=lambda p: (
                all(w in FREQUENT or w.isdigit() for w in p), p not in found, -len("".join(p)), p)):
            if len(left) < least:
                break
            left -= with_phrase[phrase]
            found.add(phrase)
    return sorted(" ".join(phrase) for phrase in found)


def lookup_row(license: str, pairs: list[int]) -> tuple:
    """A template with its distinct pairs, also in slots by remainder, with the place of those that occur once."""
    often, slots = Counter(pairs), [[] for _ in pairs]
    once = [pair for pair in often if often[pair] == 1] or list(often)
    places = dict.fromkeys(often) | {pair: pairs.index(pair) for pair in once}
    for pair, place in places.items():
        slots[pair % len(pairs)].append((pair, -1 if place is None else place))
    return license, len(pairs), len(often), list(often), slots


def matches(pairs: Column, t: Column, min_dice: float) -> Column:
    """Passages of a text, given as word pairs, that match template ``t``.

    Each pair that occurs once in the template says where in the text a copy
    would begin; for long templates near beginnings count as one.  The passage
    from there over the template's length is compared, and the one up to the
    end that the last beginning within that length implies, as words may have
    been put in.  Both are cut to their first and last pair of the template.
    """
    step = F.greatest(F.floor(t["length"] / 16), F.lit(1)).cast("int")

    def place(pair):
        slot = F.get(t["slots"], F.pmod(pair, F.size(t["slots"])).cast("int"))
        return F.get(F.filter(slot, lambda s: s["pair"] == pair), F.lit(0))["place"]

    def passages(found):  # ``at``: positions of the template's pairs; ``begins``: where a copy would begin
        def part(name, begin, end):
            first = F.greatest(begin, F.lit(0))
            return F.slice(found[name], first + 1, F.greatest(end - first, F.lit(0)))

        def cut(begin):
            later = F.array_distinct(part("begins", begin, begin + 2 * t["length"]))
            ends = F.transform(F.array(step - 1, t["length"]), lambda reach: F.coalesce(
                F.array_max(F.filter(later, lambda other: other <= begin + reach)), begin) + t["length"])
            parts = F.transform(F.array_distinct(ends), lambda end: part("at", begin, end))
            return F.transform(parts, lambda at: F.struct(
                F.array_min(at).alias("first"), F.array_max(at).alias("last")))

        begins = F.filter(F.array_distinct(found["begins"]), F.isnotnull)
        begins = F.array_distinct(F.transform(begins, lambda begin: begin - F.pmod(begin, step)))
        return F.array_distinct(F.flatten(F.transform(begins, cut)))

    def compared(p):
        held = F.array_distinct(F.slice(pairs, p["first"] + 1, p["last"] - p["first"] + 1))
        return F.transform(F.array(held), lambda h: F.struct(
            (2 * F.size(F.array_intersect(h, t["pairs"]))).alias("common"), (F.size(h) + t["n"]).alias("all")))[0]

    def result(p):
        return F.transform(F.array(compared(p)), lambda c: F.struct(
            (min_dice * c["all"] - c["common"]).alias("order"), t["license"].alias("license"),
            p["first"].alias("first"), p["last"].alias("last"), (c["common"] / c["all"]).alias("dice")))[0]

    places = F.transform(F.array(F.transform(pairs, place)), lambda p: F.struct(
        F.transform(p, lambda at, i: F.when(at.isNotNull(), i)).alias("at"),
        F.transform(p, lambda at, i: F.when(at >= 0, i - at)).alias("begins")))
    found = F.transform(places, passages)[0]
    return F.filter(F.transform(found, result), lambda m: m["dice"] >= min_dice)


def find_licenses(df: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text", min_dice: float = MIN_DICE) -> DataFrame:
    """Passages that match a licence: id, ``passage`` number, ``license``, ``dice`` and the normalised ``notice``.

    A passage is any run of words, across lines and paragraphs, and matches a
    template if the Dice coefficient 2 |A and B| / (|A| + |B|) over distinct
    word pairs is at least ``min_dice``.  Of passages that share words only one
    stays: the one with the most common pairs beyond those that ``min_dice``
    asks for, which for an exact copy is always its own template's; of equal
    ones the first name wins.  They are numbered in text order.

    A match holds at least min_dice / (2 - min_dice) of the template's pairs,
    so only templates of which a text has that many are looked for in it, and
    texts without any of the telling phrases are not divided at all.  Texts
    without a licence, NULL and empty texts give no row; repeated rows repeat
    their matches.
    """
    spark = df.sparkSession
    ratio = min_dice / (2 - min_dice)
    given = spark.createDataFrame(templates, "license string, text string").select(
        "license", F.split(normalised(F.col("text")), " ").alias("words")).select(
        "license", "words", word_pairs(F.col("words")).alias("pairs")).where("size(pairs) > 0").collect()
    telling = "|".join(telling_phrases([row["words"] for row in given], min_dice))
    every = {pair for row in given for pair in row["pairs"]}
    slots = [[] for _ in every]
    for pair in every:
        slots[pair % len(slots)].append(pair)
    known = spark.createDataFrame(
        [(slots, [lookup_row(row["license"], row["pairs"]) for row in given])],
        "slots array<array<bigint>>, templates array<struct<license string, length int, n int, pairs array<bigint>, "
        "slots array<array<struct<pair bigint, place int>>>>>")

    text = normalised(F.coalesce(text_col, F.lit("")))
    possible = df.where(text.rlike(rf"(?:^| )(?:{telling})(?: |$)")).select(id_col, F.split(text, " ").alias("words"))
    paired = possible.select(id_col, "words", word_pairs(F.col("words")).alias("pairs")).join(F.broadcast(known))
    own = F.filter(F.array_distinct("pairs"), lambda pair: F.array_contains(
        F.get("slots", F.pmod(pair, F.size("slots")).cast("int")), pair))
    near = F.transform(F.array(own), lambda pairs: F.filter("templates", lambda t: F.when(
        F.size(pairs) >= ratio * t["n"] - 1e-9,
        F.size(F.array_intersect(t["pairs"], pairs)) >= ratio * t["n"] - 1e-9)))[0]
    found = paired.select(id_col, "words", F.array_sort(F.flatten(F.transform(
        near, lambda t: matches(F.col("pairs"), t, min_dice)))).alias("found"))

    def add_if_apart(kept, m):
        shared = F.exists(kept, lambda k: (k["first"] <= m["last"] + 1) & (m["first"] <= k["last"] + 1))
        return F.when(shared, kept).otherwise(F.concat(kept, F.array(m)))

    kept = F.aggregate("found", F.slice("found", 1, 1), add_if_apart)  # the first one shares words with itself
    in_order = F.array_sort(F.transform(kept, lambda m: F.struct(*(
        m[name].alias(name) for name in ("first", "last", "license", "dice")))))
    notice = F.array_join(F.slice("words", F.col("m.first") + 1, F.col("m.last") - F.col("m.first") + 2), " ")
    return found.select(id_col, "words", F.posexplode(in_order).alias("passage", "m")).select(
        id_col, "passage", "m.license", "m.dice", notice.alias("notice"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return find_licenses(documents(spark, folder))
