import pytest

from roadrisk.llm import licenses


def test_alignment_keeps_order_and_fills_gaps():
    text = "x a b noise c d e the f the g".split()
    template = "a b c d q e the f the g".split()
    pairs = licenses.align(text, template)
    assert [text[p] for p, _ in pairs] == "a b c d e the f the g".split()
    assert all(text[p] == template[q] for p, q in pairs)
    assert pairs == sorted(pairs) and len({q for _, q in pairs}) == len(pairs)


def test_notices_in_documents(documents):
    mit = licenses.GRANTS["MIT"].replace("*", "")
    texts = [None, "", "no notice", "Intro. Licensed under CC BY-NC 4.0. End",
             "long " * 5000 + mit.replace("this software", "this\nprogram").upper() + " more",
             "Licensed under the Apache License, Version 2.0. Then: licensed under the Apache License, Version 2.0"]
    got = sorted((r.doc_id, r.start, r.license, r.coverage) for r in
                 licenses.license_notices(documents(texts).selectExpr("*", "1 as license")).collect())
    assert [(d, name) for d, _, name, _ in got] == [
        (3, "CC-BY-NC-4.0"), (4, "MIT"), (5, "Apache-2.0"), (5, "Apache-2.0")]
    assert got[0][1] == 7 and got[1][1] == 25_000 and 0.8 <= got[1][3] < 1
    assert not licenses.license_notices(documents([])).collect()


@pytest.mark.parametrize("text, expected", [
    ("Released under the BSD License", []), ("the ISC License applies", []),
    ("Distributed under the ISC License.", ["ISC"]), ("Licensed under CC BY-ND 4.0", ["CC-BY-ND-4.0"]),
    ("licensed under the Creative Commons Attribution-NonCommercial 3.0 Unported", ["CC-BY-NC-3.0"]),
    ("licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
    ("released under GPLv3", ["GPL-3.0"]), ("licensed under the GNU General Public License", []),
    ("is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public"
     " License as published by the Free Software Foundation; either version 2.1 of the License", ["LGPL-2.1"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("# SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
    ("Er kommt mit License Plates, released under MIT supervision", []),
])
def test_licences_are_told_apart_by_name_version_and_variant(text, expected):
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.COVERAGE)
    assert [name for _, _, name, _ in scanner.scan(text)] == expected


def test_whole_licence_texts_count_once():
    two, three = (licenses.GRANTS[f"BSD-{k}-Clause"].replace("*", "") for k in (2, 3))
    both = two[:two.index("Redistributions in binary")] + three
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.COVERAGE)
    assert [name for _, _, name, _ in scanner.scan(f"{two}. {'word ' * 99}{both}")] == ["BSD-2-Clause", "BSD-3-Clause"]
