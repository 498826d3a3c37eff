"""Licence notices in texts, by patience alignment with notice templates.

Every stretch of a text that holds enough of a template's words is aligned with it: words
that are unique on both sides are anchors, the longest increasing subsequence of them stays,
and the gaps between anchors are aligned in the same way. The share of template words that
find their place is the coverage. Licences have similar notices, so one whose words all
belong to a better fitting notice of another licence doesn't count.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cakeledger.llm.storage import with_id
from cakeledger.llm.words import split_words

_GNU = ("This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
        "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_GNU_ONLY = ("This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
             "version {version} as published by the Free Software Foundation.")
_GNU_SHORT = "This work is licensed under the GNU {name}, version {version}."
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.")


def _gnu(name: str, version: str, work: str = "program") -> list[str]:
    return [text.format(name=name, version=version, work=work) for text in (_GNU, _GNU_ONLY, _GNU_SHORT)]


def _creative_commons() -> dict[str, list[str]]:
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    return {f"CC-{kind}-{version}": [f"Licensed under CC {kind} {version}.",
                                     f"licensed under a Creative Commons {name} {version} {scope} License",
                                     f"licensed under the Creative Commons {name} License {version}"]
            for kind, name in kinds.items() for version, scope in (("4.0", "International"), ("3.0", "Unported"))}


#: Notices by licence; a licence may have several.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004",
    ],
    "GPL-2.0": [*_gnu("General Public License", "2"), "GNU General Public License Version 2, June 1991"],
    "GPL-3.0": [*_gnu("General Public License", "3"), "GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.1": [*_gnu("Lesser General Public License", "2.1", "library"),
                 "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": [*_gnu("Lesser General Public License", "3", "library"),
                 "GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": [*_gnu("Affero General Public License", "3"),
                 "GNU Affero General Public License Version 3, 19 November 2007"],
    "BSD-2-Clause": [_BSD],
    "BSD-3-Clause": [
        f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
    "CC0-1.0": [
        "has waived all copyright and related or neighboring rights to this work",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
    ],
    **_creative_commons(),
}


def patience_matches(text: list[int], template: list[int], at: int = 0, place: int = 0) -> list[tuple[int, int]]:
    """``(text place, template place)`` of the aligned words, ascending on both sides."""
    out = []
    while text and template and text[0] == template[0]:
        out.append((at, place))
        text, template, at, place = text[1:], template[1:], at + 1, place + 1
    tail = []
    while text and template and text[-1] == template[-1]:
        text, template = text[:-1], template[:-1]
        tail.append((at + len(text), place + len(template)))
    counts: dict[int, list[int]] = {}
    for side, words in enumerate((text, template)):
        for i, word in enumerate(words):
            entry = counts.setdefault(word, [0, 0, 0, 0])
            entry[side] += 1
            entry[2 + side] = i
    anchors = sorted((e[2], e[3]) for e in counts.values() if e[0] == 1 and e[1] == 1)
    tops, piles, links = [], [], []
    for i, (_, y) in enumerate(anchors):  # longest run that ascends in the template
        pile = bisect_left(tops, y)
        links.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [y], [i]
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(anchors[i])
        i = links[i]
    x0 = y0 = 0
    if chain:
        for x, y in [*reversed(chain), (len(text), len(template))]:
            out += patience_matches(text[x0:x], template[y0:y], at + x0, place + y0)
            if x < len(text):
                out.append((at + x, place + y))
            x0, y0 = x + 1, y + 1
    return out + tail[::-1]


def _aligned(text: list[int], template: list[int], starts: list[int], least: float) -> list[tuple]:
    """``(fit, coverage, places)`` of the separate stretches of ``text`` that hold ``template``, best first.

    ``fit`` counts the words in place, less those that either side has besides.
    """
    found, done = [], 0
    for start in starts:
        if start < done:  # inside a whole notice
            continue
        for length in (len(template), _reach(len(template))):
            pairs = patience_matches(text[start:start + length], template)
            if len(pairs) >= least * len(template):
                places = [start + place for place, _ in pairs]
                span = places[-1] + 1 - places[0]
                found.append((3 * len(pairs) - len(template) - span, len(pairs) / len(template), places))
                if len(pairs) == len(template) == span:
                    done = places[-1] + 1
                    break
    kept: list[tuple] = []
    for one in sorted(found, key=lambda f: (-f[0], f[2][0])):
        if all(one[2][-1] < k[2][0] or one[2][0] > k[2][-1] for k in kept):
            kept.append(one)
    return kept


def _reach(length: int) -> int:
    """Words over which a notice of ``length`` words may spread."""
    return length * 3 // 2 + 1


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", least_coverage: float = 0.8) -> DataFrame:
    """Licence notices found in each text, one row per text and licence.

    Columns: ``id_col``, ``license``, ``coverage`` (share of the notice's words found in
    order, ``least_coverage`` at least), ``start`` and ``end`` (numbers of words between
    blanks and punctuation, end excluded). Of a repeated notice the first copy counts, of
    several notices of a licence the best covered one. Null and empty texts have none;
    repeated rows give repeated results.
    """
    templates = []
    for name, texts in (notices or NOTICES).items():
        for words in split_words(pa.array(texts), lower=True, bare=True):
            templates += [(name, words.hashes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:]) if b > a]
    known = np.unique(np.concatenate([t for _, t in templates]))
    holds = [np.append(np.isin(known, t), False) for _, t in templates]

    def scanned(batches):
        for batch in batches:
            rows, found = [], []
            for words in split_words(batch.column(1), lower=True, bare=True):
                at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                at[known[at] != words.hashes] = len(known)
                owner = np.repeat(np.arange(len(words)), np.diff(words.bounds))
                last, places = words.bounds[owner + 1], np.arange(len(owner))
                notices: dict[int, list[tuple]] = {}
                for (name, template), held in zip(templates, holds):
                    present = held[at]
                    sums = np.append(0, np.cumsum(present))
                    # Only from where enough of the notice's words follow can it stand.
                    follow = sums[np.minimum(places + _reach(len(template)), last)] - sums[:-1]
                    enough = np.flatnonzero(present & (follow >= least_coverage * len(template)))
                    for own in np.split(enough, np.flatnonzero(np.diff(owner[enough])) + 1):
                        if len(own):
                            text = int(owner[own[0]])
                            a, b = words.bounds[text], words.bounds[text + 1]
                            notices.setdefault(text, []).extend((name, *one) for one in _aligned(
                                words.hashes[a:b].tolist(), template.tolist(), (own - a).tolist(), least_coverage))
                for text, several in sorted(notices.items()):
                    best: dict[str, tuple] = {}
                    for name, fit, coverage, own in several:
                        if any(other != name and more > fit and set(own) <= set(its) for other, more, _, its in several):
                            continue
                        if name not in best or (coverage, -own[0]) > (best[name][0], -best[name][1]):
                            best[name] = (coverage, own[0], own[-1] + 1)
                    for name, value in sorted(best.items()):
                        rows.append(words.first + text)
                        found.append((name, *value))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 *(pa.array([f[i] for f in found], t) for i, t in
                   enumerate((pa.string(), pa.float64(), pa.int64(), pa.int64())))],
                ["id", "license", "coverage", "start", "end"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    columns = "license string, coverage double, start long, end long"
    return texts.mapInArrow(scanned, with_id(texts.schema["id"], columns)).withColumnRenamed("id", id_col)
