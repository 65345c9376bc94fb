"""Licences in texts, found by the likeness of their passages to templates.

A passage is any run of consecutive words, across line breaks.  It is compared
with a template by the Dice coefficient of their word bigrams: twice the
distinct shared ones over the sum of both counts.  The best passages begin and
end where a stretch of shared bigrams does, so only those are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: SPDX identifier and the notice that applies the licence to a work.
NOTICES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", "Released under the ISC License."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Proprietary", "All rights reserved."),
]

_AS_PUBLISHED = ("under the terms of the GNU {} as published by the Free Software Foundation, "
                 "either version {} of the License, or (at your option) any later version.")
_CREATIVE_COMMONS = "Creative Commons {} 4.0 International Public License"
_PROVIDED = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. ")

#: SPDX identifier and the licence's own words: short licences in full, of long ones the title that heads every
#: copy and the notice that they ask authors to put into their files.
LICENSE_TEXTS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all "
            'copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY '
            "KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
            "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
            "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
            "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
            'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
            "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE "
            "FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS "
            "OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING "
            "OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("BSD-2-Clause", _REDISTRIBUTION + _PROVIDED),
    ("BSD-3-Clause", _REDISTRIBUTION + "3. Neither the name of the copyright holder nor the names of its contributors "
                     "may be used to endorse or promote products derived from this software without specific prior "
                     "written permission. " + _PROVIDED),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("GPL-2.0", _AS_PUBLISHED.format("General Public License", "2")),
    ("GPL-3.0", _AS_PUBLISHED.format("General Public License", "3")),
    ("LGPL-2.1", _AS_PUBLISHED.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _AS_PUBLISHED.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _AS_PUBLISHED.format("Affero General Public License", "3")),
    ("CC-BY-4.0", _CREATIVE_COMMONS.format("Attribution")),
    ("CC-BY-NC-4.0", _CREATIVE_COMMONS.format("Attribution-NonCommercial")),
    ("CC-BY-NC-ND-4.0", _CREATIVE_COMMONS.format("Attribution-NonCommercial-NoDerivatives")),
    ("CC-BY-NC-SA-4.0", _CREATIVE_COMMONS.format("Attribution-NonCommercial-ShareAlike")),
    ("CC-BY-ND-4.0", _CREATIVE_COMMONS.format("Attribution-NoDerivatives")),
    ("CC-BY-SA-4.0", _CREATIVE_COMMONS.format("Attribution-ShareAlike")),
]


def license_templates(spark: SparkSession, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Templates as a table of ``license`` and ``template``; the built-in notices and texts by default."""
    rows = [F.struct(F.lit(name).alias("license"), F.lit(notice).alias("template"))
            for name, notice in notices or NOTICES + LICENSE_TEXTS]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _bigrams(text: Column) -> Column:
    """Hashes of the pairs of neighbouring words."""
    return _with(_words(text), lambda words: F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b)))


def _passages(grams: Column, template: Column, min_dice: float) -> Column:
    """The passages of a text that are near enough to one template."""
    own, size = template["grams"], F.size(template["grams"])
    longest = F.floor(size * ((2 - min_dice) / min_dice)).cast("int")

    def compare(start, end):
        # A passage shorter than the template is compared with the words that follow it.
        passage = F.slice(grams, start, F.greatest(end - start + 1, size))
        dice = 2 * F.size(F.array_intersect(passage, own)) / (F.size(F.array_distinct(passage)) + size)
        return F.struct(dice.alias("dice"), template["license"].alias("license"), start.alias("start"),
                        end.alias("end"), F.xxhash64(F.slice(grams, start, end - start + 1)).alias("passage"))

    def from_stretches(shared):
        starts = F.array_except(shared, F.transform(shared, lambda i: i + 1))
        ends = F.array_except(shared, F.transform(shared, lambda i: i - 1))
        return _with(ends, lambda ends: F.flatten(F.transform(starts, lambda start, k: F.transform(
            F.filter(F.slice(ends, k + 1, longest), lambda end, j: (j == 0) | (end - start < longest)),
            lambda end: compare(start, end)))))

    shared = F.filter(F.transform(grams, lambda gram, i: F.when(F.array_contains(own, gram), i + 1)),
                      lambda i: i.isNotNull())
    return F.filter(_with(shared, from_stretches), lambda found: found["dice"] >= min_dice)


def _nearest(found: Column) -> Column:
    """Those passages that no overlapping one beats; equally near ones of other licences stay."""
    def beats(a, b):
        same = (a["dice"] == b["dice"]) & (a["license"] == b["license"])
        return (a["start"] <= b["end"]) & (b["start"] <= a["end"]) & (
            (a["dice"] > b["dice"]) | (same & (F.struct(a["start"], a["end"]) < F.struct(b["start"], b["end"]))))
    return F.filter(found, lambda b: ~F.exists(found, lambda a: beats(a, b)))


def scan_licenses(texts: DataFrame, templates: DataFrame, key: str, text: str,
                  min_dice: float = 0.8) -> DataFrame:
    """The licences that each text names or contains, with the best coefficient of each.

    Returns ``key``, license, dice and n_lines (distinct passages that match).
    A passage counts for the template nearest to it, ties for all of them.  Null
    and empty texts, and templates of under two words, match nothing; texts that
    share a key are reported together.
    """
    known = templates.select("license", F.array_distinct(_bigrams(F.col("template"))).alias("grams")).where(
        F.size("grams") > 0).agg(F.collect_list(F.struct("license", "grams")).alias("templates")).withColumn(
        "known", F.array_distinct(F.flatten("templates.grams")))
    least = min_dice / (2 - min_dice)  # the share of a template's bigrams that any near passage has

    def search(grams):
        return _with(F.array_intersect(grams, F.col("known")), lambda seen: F.flatten(F.transform(
            F.filter(F.when(F.size(seen) > 0, F.col("templates")),
                     lambda t: F.size(F.array_intersect(seen, t["grams"])) >= least * F.size(t["grams"])),
            lambda t: _passages(grams, t, min_dice))))

    found = _with(_with(_bigrams(F.col("text")), search), _nearest)
    # The one row of templates is as large as they are, and they are a parameter.
    return (texts.select(F.col(key).alias("key"), F.col(text).alias("text")).crossJoin(F.broadcast(known))
            .select("key", F.explode_outer(found).alias("found")).where("found is not null")
            .groupBy(F.col("key").alias(key), F.col("found.license").alias("license"))
            .agg(F.max("found.dice").alias("dice"), F.count_distinct("found.passage").alias("n_lines")))
