import re
import textwrap

from ledgerloom.llm.license_scan import APACHE_HEADER, MIT, full_texts, known_texts, scan_licenses


def test_finds_licences_in_any_dress(spark):
    dressed = "The MIT Licence\n\nCopyright (c) 2020 Someone\n\n" + MIT.lower().replace(",", " ,").replace("\n", " ")
    docs = {
        1: dressed, 2: MIT, 3: "Some prose.\n  RELEASED under the M.I.T. license\nReleased under the MIT Licence.",
        4: "Licensed under CC BY-NC 4.0.", 5: MIT + " and more", 6: None, 7: "", 8: "© 2020 me\n", 9: "MIT",
    }
    rows = [(i, t, "x") for i, t in docs.items()]
    df = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, license_id string")
    known = spark.createDataFrame(known_texts(), "license_id string, text string")
    got = {(r.doc_id, r.license_id, r.whole_text, r.n_found) for r in scan_licenses(df, known).collect()}
    assert got == {(1, "MIT", True, 2), (2, "MIT", True, 1), (3, "MIT", False, 1), (4, "CC-BY-NC-4.0", True, 2)}
    assert scan_licenses(df.limit(0), known).count() == 0


def test_no_text_stands_for_two_licences(spark):
    known = spark.createDataFrame(known_texts(), "license_id string, text string")
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(known_texts())], "doc_id long, text string")
    got = scan_licenses(docs, known).filter("whole_text").groupBy("doc_id").count()
    assert got.filter("count > 1").count() == 0 and got.count() == len(known_texts())


def test_finds_whole_licences_and_wrapped_file_headers(spark):
    texts = full_texts()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "LGPL-2.1-only", "MPL-2.0"} <= {x for x, _ in texts}
    header = "# Copyright 2020 Someone\n#\n# " + APACHE_HEADER.replace("\n", "\n# ") + "\n#\n#   http://example.org\n\nimport os\n"
    rows = [(i, text.upper()) for i, (_, text) in enumerate(texts)] + [(-1, header)]
    known = spark.createDataFrame(known_texts(), "license_id string, text string")
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert {(r.doc_id, r.license_id) for r in got if r.whole_text} == {(i, spdx) for i, (spdx, _) in enumerate(texts)}
    assert [(r.license_id, r.n_found) for r in got if r.doc_id == -1] == [("Apache-2.0", 1)]


def test_line_breaks_do_not_matter(spark):
    """Each licence with a paragraph on one line, with and without blank lines between, and wrapped anew."""
    texts = full_texts()
    rows = []
    for i, (_, text) in enumerate(texts):
        paragraphs = [" ".join(x.split()) for x in re.split(r"\n\s*\n", text)]
        narrow = "\n\n".join(textwrap.fill(x, 50) for x in paragraphs)
        rows += [(i * 3 + k, x) for k, x in enumerate(("\n\n".join(paragraphs), "\n".join(paragraphs), narrow))]
    one_line = " ".join(f"MIT License Copyright (c) 2020 Jane Doe {MIT}".split())
    rows += [(-1, one_line), (-2, one_line.removeprefix("MIT License "))]
    known = spark.createDataFrame(known_texts(), "license_id string, text string")
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).filter("whole_text").collect()
    want = {(i * 3 + k, spdx) for i, (spdx, _) in enumerate(texts) for k in range(3)} | {(-1, "MIT"), (-2, "MIT")}
    assert {(r.doc_id, r.license_id) for r in got} == want
