"""Licence texts inside documents, by patience alignment with templates.

Words that both sides hold exactly once are anchors. The longest sequence of anchors in the same
order on both sides is kept, and the gaps between them are aligned in the same way. The part
of the template's words that find a partner is the coverage, which survives changed names,
years and line breaks.

Licences differ in few words, so each template marks the phrase that tells it from the others, such
as name and version. The phrase must stand in the text whole; it is the first anchor.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COVERAGE = 0.8

# What notices call the licences; the first words of a name are seldom found elsewhere.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "EPL 2.0"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0"],
}

# Grants that make up the licence text itself. The marked phrase stands between asterisks.
GRANTS = {
    "MIT": "Permission is hereby granted, *free of charge, to any person obtaining a copy* of this software"
           " and associated documentation files, to deal in the Software without restriction",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose *with or without"
           " fee is hereby granted*, provided that the above copyright notice and this permission notice appear"
           " in all copies",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted"
                    " provided that the following conditions are met: Redistributions of source code must retain the"
                    " above copyright notice. *Redistributions in binary form must reproduce* the above copyright notice",
    "BSD-3-Clause": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions"
                    " and the following disclaimer in the documentation and/or other materials provided with the"
                    " distribution. Neither the name of the copyright holder nor the names of its contributors may be"
                    " used to *endorse or promote products derived from this software* without specific prior written"
                    " permission",
    "MPL-2.0": "This Source Code Form is subject to the terms of the *Mozilla Public License, v. 2.0*",
    "Unlicense": "This is free and *unencumbered software released into the public domain*",
}


def _templates() -> dict[str, list[str]]:
    names = {licence: list(known) for licence, known in NAMES.items()}
    found: dict[str, list[str]] = {}
    for short, kind, versions in (("GPL", "General", "2.0 3.0"), ("AGPL", "Affero General", "3.0"),
                                  ("LGPL", "Lesser General", "2.1 3.0"), ("LGPL", "Library General", "2.0")):
        for version in versions.split():
            number = version.removesuffix(".0")
            full = f"GNU {kind} Public License"
            names[f"{short}-{version}"] = [f"{full}, version {number}", f"{full} v{number}", f"GNU {short} version {number}",
                                           f"{short} version {number}", f"{short}v{number}", f"{short}-{version}"]
            found[f"{short}-{version}"] = [
                "This program is free software: you can redistribute it and/or modify it under the terms of the"
                f" *{full} as published by the Free Software Foundation, either version {number}* of the License"]
    for short, full in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        for version in ("2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{short}-{version}"] = [f"CC {short} {version}", f"Creative Commons {full} {version}"]
    for licence, known in names.items():
        found.setdefault(licence, []).extend(
            f"{verb} under *{name}*" for name in known for verb in ("Licensed", "Released", "Distributed", "Available"))
        found[licence].append(f"*SPDX-License-Identifier: {licence}*")
    for licence, grant in GRANTS.items():
        found[licence].append(grant)
    return found


TEMPLATES = _templates()

_WORD = re.compile(r"[^\W\d_]+|\d+")


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal words ``(place in text, place in template)``, rising on both sides."""
    pairs, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        places = {w: k for k, w in enumerate(text[a:b], a) if here[w] == there[w] == 1}
        anchors = _rising([(places[w], k) for k, w in enumerate(template[c:d], c) if w in places])
        if anchors:
            pairs += anchors
            cuts = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(cuts, cuts[1:])]
    return sorted(pairs)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest part of ``pairs`` whose first numbers rise."""
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for k, (place, _) in enumerate(pairs):
        at = bisect_left(ends, place)
        before.append(last[at - 1] if at else -1)
        ends[at:at + 1] = [place]
        last[at:at + 1] = [k]
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


class Scanner:
    """Finds the templates' notices in texts; only those that hold the start of a phrase are split."""

    def __init__(self, templates: dict[str, list[str]], coverage: float):
        self._coverage = coverage
        self._notices: dict[tuple[str, ...], list] = {}
        for name, texts in templates.items():
            for text in texts:
                before, phrase, after = map(_split, text.split("*"))
                if len(phrase) < 2:
                    raise ValueError(f"A template needs a marked phrase of two words or more: {text}")
                self._notices.setdefault(tuple(phrase[:2]), []).append((name, before, phrase, after))
        starts = sorted({r"[\W_]*".join(map(re.escape, start)) for start in self._notices})
        self._start = re.compile("|".join(starts) or r"(?!)")

    def scan(self, text: str) -> list[tuple[int, int, str, float]]:
        """``(start, end, licence, coverage)`` of every notice, the best where several overlap."""
        if not self._start.search(text.lower()):
            return []
        found = list(_WORD.finditer(text))
        words = [m[0].lower() for m in found]
        matches = []
        for at, start in enumerate(zip(words, words[1:])):
            for name, before, phrase, after in self._notices.get(start, ()):
                end = at + len(phrase)
                if words[at:end] != phrase:
                    continue
                low = max(0, at - 2 * len(before))
                places = [low + k for k, _ in align(words[low:at], before)] + [at, end - 1]
                places += [end + k for k, _ in align(words[end:end + 2 * len(after)], after)]
                held, size = len(places) - 2 + len(phrase), len(before) + len(phrase) + len(after)
                if held >= self._coverage * size:
                    matches.append((held, held / size, found[places[0]].start(), found[places[-1]].end(), name))
        best: list[tuple[int, int, str, float]] = []
        for _, part, start, end, name in sorted(matches, key=lambda m: (-m[0], -m[1], m[2:])):
            if all(end <= s or start >= e for s, e, _, _ in best):
                best.append((start, end, name, part))
        return sorted(best)


def _split(text: str) -> list[str]:
    return [m[0].lower() for m in _WORD.finditer(text)]


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    templates: dict[str, list[str]] = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """Find licence notices in every whole text.

    Returns a row per notice: ``id_col``, ``license``, ``coverage`` (the part of the template's words
    found in order), and ``start`` and ``end``, places in characters, ``end`` exclusive. Of notices
    that overlap, the one with most words found stays, then the best covered. A name without the version
    or variant that tells licences apart gives nothing. Null and empty texts have none; repeated rows
    give their notices each. ``templates`` lists texts by licence, each with one phrase of two words or
    more between asterisks, which a notice must hold as it is.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, coverage)
        for batch in batches:
            rows = [(k, *match) for k, text in enumerate(batch.column(1))
                    for match in scanner.scan(text.as_py() or "")]
            at, start, end, name, part = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int32())), pa.array(name, pa.string()),
                 pa.array(part, pa.float64()), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                [id_col, "license", "coverage", "start", "end"])

    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all stored documents."""
    return license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
