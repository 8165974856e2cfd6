"""Licence notices in documents, found by comparing word bigrams with licence templates.

A passage matches a template if the Dice coefficient of their normalised word bigrams is
high enough.  That bounds how much longer or shorter a passage can be than a template it
matches, so most passages are passed over on their size alone.  Within longer passages, every
run of words as long as a template is compared with it.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices and grant texts by SPDX licence identifier, in their published wording.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
}

_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_PARAGRAPH = re.compile(r"\n[^\S\n]*\n")


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    """Neighbouring words of the lower-cased text, marks aside; a lone word is paired with nothing."""
    words = _WORD.findall(text.lower())
    return frozenset(zip(words, words[1:] or [""]))


def _passages(text: str) -> list[tuple[int, str]]:
    """Start and text of every line, and of every paragraph of several lines."""
    found, at = [], 0
    for line in text.split("\n"):
        found.append((at, line))
        at += len(line) + 1
    at = 0
    for gap in [*_PARAGRAPH.finditer(text), None]:
        end = gap.start() if gap else len(text)
        if "\n" in text[at:end].strip("\n"):
            found.append((at, text[at:end]))
        at = gap.end() if gap else end
    return found


def find_licenses(documents: DataFrame, templates: dict[str, list[str]] | None = None,
                  least: float = 0.8) -> DataFrame:
    """Per document: doc_id, license, score, start, length and matches.

    `matches` has every passage (a line, or a paragraph of several) that reaches a Dice
    coefficient of `least` with a template, in order, with the best licence for it, and the
    best such runs of words within other passages, as far as they overlap no match; the
    other columns give the best match, the first of equals, and are null without one.
    Null and empty texts have no matches; rows that repeat a doc_id are judged each.
    """
    known = [(name, bigrams(t)) for name, texts in (templates or TEMPLATES).items() for t in texts]
    known = sorted(((len(b), name, b) for name, b in known if b), key=lambda x: x[:2])
    sizes = {bigrams(t): len(_WORD.findall(t)) - 1 for texts in (templates or TEMPLATES).values() for t in texts}
    anchors = frozenset().union(*(b for _, _, b in known))
    #: Dice >= least needs 2 min(a, b) >= least (a + b).
    fewest = min((n for n, _, _ in known), default=1) * least / (2 - least)
    most = max((n for n, _, _ in known), default=0) * (2 - least) / least

    def scan(text: str | None) -> list[dict]:
        found, runs = [], []
        for start, passage in _passages(text or ""):
            if len(passage) < fewest:
                continue
            own = bigrams(passage)
            whole = match(start, passage, own)
            found += whole
            if not whole:
                runs += within(start, passage, own)
        taken = bytearray(len(text) if runs else 0)
        for m in found if runs else []:
            taken[m["start"]:m["start"] + m["length"]] = b"\1" * m["length"]
        for m in sorted(runs, key=lambda m: (-m["score"], -m["length"], m["start"])):
            if taken.find(1, m["start"], m["start"] + m["length"]) < 0:
                taken[m["start"]:m["start"] + m["length"]] = b"\1" * m["length"]
                found.append(m)
        return sorted(found, key=lambda m: (m["start"], m["length"]))

    def match(start: int, passage: str, own: frozenset) -> list[dict]:
        if not fewest <= len(own) <= most:
            return []
        best = max(((2 * len(own & b) / (len(own) + n), name) for n, name, b in known
                    if 2 * min(n, len(own)) >= least * (n + len(own))), default=(0.0, ""), key=lambda x: x[0])
        return [{"license": best[1], "score": best[0], "start": start, "length": len(passage)}] if (
            best[0] >= least) else []

    def within(start: int, passage: str, own: frozenset) -> list[dict]:
        """Every run of words as long as a template that matches it."""
        own = anchors & own
        near = [(n, name, b) for n, name, b in known if len(own) >= least * n and len(own & b) >= least * n]
        if not near:
            return []
        places = [m.span() for m in _WORD.finditer(passage)]
        words = [passage[low:high].lower() for low, high in places]
        pairs, found = list(zip(words, words[1:])), []
        for n, name, b in near:
            hits = [i for i, pair in enumerate(pairs) if pair in b]
            for i in hits:
                run = set(pairs[i:i + sizes[b]])
                score = 2 * len(run & b) / (max(len(run), n) + n)
                if score >= least:
                    low, high = places[i][0], places[hits[bisect_left(hits, i + sizes[b]) - 1] + 1][1]
                    found.append({"license": name, "score": score, "start": start + low, "length": high - low})
        return found

    @F.pandas_udf("array<struct<license string, score double, start int, length int>>")
    def scanned(texts: pd.Series) -> pd.Series:
        return pd.Series([scan(t) for t in texts], dtype=object)

    best = F.array_sort("matches", lambda a, b: F.when(a.score > b.score, -1).when(
        a.score < b.score, 1).otherwise(a.start - b.start))
    return documents.select("doc_id", scanned("text").alias("matches")).select(
        "doc_id", F.get(best, F.lit(0)).alias("best"), "matches").select("doc_id", "best.*", "matches")
