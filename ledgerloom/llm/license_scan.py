"""Find known licence texts and notices by a digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines and spelling.
The canonical form has none of these, so a known text is found by an exact join on its digest. The
whole text of a document is looked up, and each of its lines and paragraphs, which is how notices and
file headers appear. The folder ``licenses`` holds full texts, each named by its SPDX identifier.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_table

# Spellings that count as equal, in canonical form: found, put in its place.
SPELLINGS = [
    ("licence", "license"), ("copyright owner", "copyright holder"), ("noncommercial", "non commercial"),
    ("acknowledgement", "acknowledgment"), ("organisation", "organization"), ("authorised", "authorized"),
    ("favour", "favor"), ("fulfilment", "fulfillment"), ("judgement", "judgment"), ("programme", "program"),
    ("sub license", "sublicense"), ("whilst", "while"), ("percent", "per cent"), ("https", "http"),
]
# Where the terms begin after a copyright statement on the same line.
TERMS = r"permission is hereby|permission to use|redistribution and use|licensed under|this software is provided"
# A wrapped sentence may start with "copyright holders", so a statement needs a sign, a year or "by".
# "(c) You must" is a clause of a licence.
COPYRIGHT_LINE = (
    rf"^\W*((copyright\s*)?(\(c\)(?!\s+you must)|©)|copyright\s+(by\b|\d{{4}})).*?(?={TERMS}|$)|^\W*all rights reserved\W*$"
    rf"|\bcopyright\s+(\(c\)|©|\d{{4}}).{{1,200}}?(?={TERMS})"
)
STATEMENT_MARKS = ("copyright", "(c)", "©", "all rights reserved")

PERMISSION = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""
GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."""


def full_texts() -> list[tuple[str, str]]:
    """SPDX identifiers with whole licences, also without the advice that follows their terms."""
    texts = [(x.name.removesuffix(".txt"), x.read_text("utf-8")) for x in files(__package__).joinpath("licenses").iterdir() if x.name.endswith(".txt")]
    end = "END OF TERMS AND CONDITIONS"
    texts += [(spdx, text[: text.index(end) + cut]) for spdx, text in texts if end in text for cut in (0, len(end))]
    bsd = dict(texts)["BSD-3-Clause"].replace("the University", "the copyright holder").replace("THE REGENTS OR", "THE COPYRIGHT HOLDER OR")
    bsd = bsd.replace("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND")
    third, rest = bsd.index("3. Neither"), bsd.index("THIS SOFTWARE IS")
    for spdx, text in (("BSD-3-Clause", bsd), ("BSD-2-Clause", bsd[:third] + bsd[rest:])):
        texts += [(spdx, text), (spdx, text.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "))]
    return texts


def file_headers() -> list[tuple[str, str]]:
    """SPDX identifiers with the paragraphs that licences ask to be put at the top of files."""
    url = "http://mozilla.org/MPL/2.0/"
    found = [("Apache-2.0", APACHE_HEADER), ("Apache-2.0", f"{APACHE_HEADER} http://www.apache.org/licenses/LICENSE-2.0")]
    found += [("MPL-2.0", f"{MPL_HEADER} {url}")]
    for short, name, versions in (
        ("GPL", "GNU General Public License", ("2", "3")),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
        ("AGPL", "GNU Affero General Public License", ("3",)),
    ):
        for v in versions:
            spdx = f"{short}-{v if '.' in v else v + '.0'}-or-later"
            found += [(spdx, GNU_HEADER.format(work=x, name=name, version=v)) for x in ("program", "library", "file", "software")]
    return found


def known_texts() -> list[tuple[str, str]]:
    """SPDX identifiers with the licence texts and one-line notices that stand for them."""
    named = [("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-2-Clause", "BSD 2-Clause License")]
    named += [("Apache-2.0", "Apache License, Version 2.0"), ("Apache-1.1", "Apache License, Version 1.1")]
    named += [("MPL-2.0", "Mozilla Public License, version 2.0"), ("Zlib", "zlib License"), ("Unlicense", "Unlicense")]
    for short, name, versions in (
        ("GPL", "GNU General Public License", ("2", "3")),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
        ("AGPL", "GNU Affero General Public License", ("3",)),
    ):
        named += [(f"{short}-{v if '.' in v else v + '.0'}-only", f"{name}, version {v}") for v in versions]
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        named += [(f"CC-{kind}-{v}", f"CC {kind} {v}") for v in ("2.0", "2.5", "3.0", "4.0")]
    named += [("CC0-1.0", "CC0 1.0")]
    starts = ("Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under", "This software is licensed under")
    notices = [(spdx, f"{start} {the}{name}") for spdx, name in named for start in starts for the in ("", "the ")]
    notices += [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx, _ in named]
    keep = ", provided that the above copyright notice and this permission notice appear in all copies."
    full = [("MIT", MIT), ("ISC", f"{PERMISSION}{keep}\n{ISC_END}"), ("0BSD", f"{PERMISSION}.\n{ISC_END}")]
    return notices + full_texts() + file_headers() + full + [(spdx, f"{name}\n{text}") for spdx, text in full for name in (f"{spdx} License", f"The {spdx} License")]


def _may_state(text: Column) -> Column:
    """Whether lower-case text may hold a copyright statement; much cheaper than looking for one."""
    return reduce(or_, (F.contains(text, F.lit(x)) for x in STATEMENT_MARKS))


def _plain(line: Column) -> Column:
    """Words of a lower-case line with single spaces; nothing of a copyright statement."""
    stated = F.when(_may_state(line), F.regexp_replace(line, COPYRIGHT_LINE, "")).otherwise(line)
    return F.btrim(F.regexp_replace(stated, r"[^\p{L}\p{N}]+", " "))


def _spelled(text: Column) -> Column:
    for found, put in SPELLINGS:
        text = F.replace(text, F.lit(found), F.lit(put))
    return text


def _paragraph_text(text: Column) -> Column:
    """Canonical text whose copyright statements go with their whole paragraph, wherever its lines break."""
    joined = F.transform(F.split(text, r"\n[ \t\r]*\n"), lambda x: _plain(F.translate(x, "\r\n", "  ")))
    return F.array_join(F.filter(joined, lambda x: x != ""), " ")


def canonical_units(documents: DataFrame, *carried: str) -> DataFrame:
    """A row for each whole text, and for each line and longer paragraph of several: ``digest``, ``whole`` and what is carried.

    A whole text with copyright statements has a second row, ``again``, if cleaning it by paragraphs
    instead of lines leaves other words: one copy of a licence is wrapped, another isn't.
    """
    unit = lambda whole, text, again=False: F.struct(F.lit(whole).alias("whole"), text.alias("text"), F.lit(again).alias("again"))
    low = F.lower("text")
    plain = F.btrim(F.array_join(F.transform(F.split(low, "\n"), _plain), "\n"), F.lit("\n"))
    other = F.when(_may_state(low), _paragraph_text(low))
    split = documents.select(*carried, plain.alias("_plain"), other.alias("_other")).filter("_plain != '' OR _other != ''")
    split = split.select(*carried, "_other", F.split("_plain", "\n+").alias("_lines"), F.split("_plain", "\n\n+").alias("_parts"))
    whole = F.array(unit(True, F.array_join("_lines", " ")), unit(True, F.col("_other"), again=True))
    whole = F.filter(whole, lambda x: (x["text"] != "") & (~x["again"] | (x["text"] != F.array_join("_lines", " "))))
    lines = F.when(F.size("_lines") > 1, F.transform("_lines", lambda x: unit(False, x))).otherwise(F.array())
    longer = F.filter("_parts", lambda x: F.contains(x, F.lit("\n")))
    parts = F.when(F.size("_parts") > 1, F.transform(longer, lambda x: unit(False, F.replace(x, F.lit("\n"), F.lit(" "))))).otherwise(F.array())
    rows = split.select(*carried, F.inline(F.concat(whole, lines, parts)))
    return rows.select(*carried, "whole", "again", F.sha2(_spelled(F.col("text")), 256).alias("digest"))


def scan_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``license_id``, ``whole_text`` and ``n_found`` for each licence in a document.

    ``known`` has ``license_id`` and ``text``. ``whole_text`` is true where the document is nothing
    but the licence. Documents without a match, with a null or empty text, give no rows; repeated
    rows add to ``n_found``.
    """
    digests = canonical_units(known, "license_id").filter("whole").select("license_id", "digest").distinct()
    found = canonical_units(documents, "doc_id").join(digests, "digest")
    places = F.greatest(F.count_if(~F.col("again")), F.lit(1))
    return found.groupBy("doc_id", "license_id").agg(F.max("whole").alias("whole_text"), places.alias("n_found"))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that the texts and lines of all documents state."""
    known = spark.createDataFrame(known_texts(), "license_id string, text string")
    return scan_licenses(read_table(spark, tables_dir, "documents"), known)
