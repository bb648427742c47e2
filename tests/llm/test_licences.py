"""Licences in the forms they take in real projects. Names of holders and projects are made up."""

from __future__ import annotations

from eventlake.llm.licences import SENTENCES, scan_licences

BSD = [SENTENCES[name] for name in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]


def test_forms_of_licences(spark):
    grant, notice = SENTENCES["mit-grant"], SENTENCES["mit-notice"]
    texts = {
        "BSD-3-Clause": " ".join([*BSD[:3], BSD[3].replace("the copyright holder", "Made Up Widgets Inc.")]),
        "BSD-2-Clause": " ".join(BSD[:3]),
        "MIT": "This project is licensed under the MIT License - see the LICENSE file for details.",
        "MIT ": f"{grant} {notice.replace('permission notice', 'permission notice (including the next paragraph)')}",
        "MIT  ": "\n".join(["A list without any full stop", *["an entry"] * 40, *notice.join([grant + " ", ""]).split()]),
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Apache-2.0": "The made-up tool is released under the terms of the Apache License 2.0; see LICENSE.txt.",
        "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
        "": "This story is about a licensed driver. The MIT License is mentioned. This house is built under the hill.",
    }
    rows = [(i, text, "x") for i, text in enumerate(texts.values())] + [(100, None, "x"), (101, "", "x"), (None, "Licensed under the MIT License.", "x")]
    found = scan_licences(spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, licence string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, name.strip()) for i, name in enumerate(texts) if name]


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
