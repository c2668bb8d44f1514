"""Finds license notices in texts by patience alignment with templates.

Words that occur once in both the text and the template anchor the alignment. The
longest increasing run of anchors stays, and the gaps between them are aligned in the
same way. The share of the template's words that find a partner is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from courtline.llm.common import map_batches

#: What all GNU headers say after naming their license.
NO_WARRANTY = (
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
)
#: The two conditions and the disclaimer that the BSD licenses share.
BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED.",
)
#: SPDX identifiers and notices, as projects print them: whole texts, standard headers and single sentences.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied."
    )),
    ("MIT", "Released under the MIT License"),
    ("MIT", (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction"
    )),
    ("ISC", (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    )),
    ("BSD-2-Clause", " ".join(BSD_TERMS)),
    ("BSD-3-Clause", BSD_TERMS[0]),
    ("BSD-3-Clause", " ".join((*BSD_TERMS[:2], (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ), BSD_TERMS[2]))),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    *(
        (name, (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{title} as published by the Free Software Foundation, either version {version} of the License, or (at "
            f"your option) any later version. {NO_WARRANTY} See the GNU {title} for more details."
        ))
        for name, title, version in (
            ("GPL-2.0", "General Public License", "2"),
            ("GPL-3.0", "General Public License", "3"),
            ("LGPL-2.1", "Lesser General Public License", "2.1"),
            ("LGPL-3.0", "Lesser General Public License", "3"),
            ("AGPL-3.0", "Affero General Public License", "3"),
        )
    ),
    ("MPL-2.0", (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    )),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("all-rights-reserved", "All rights reserved"),
)
WORD = re.compile(r"[^\W_]+")


def aligned(text: Sequence[str], template: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of places with equal words, increasing in both sequences."""
    found: list[tuple[int, int]] = []
    todo = [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        places = {text[i]: i for i in range(a, b) if here[text[i]] == 1}
        anchors = [(places[template[j]], j) for j in range(c, d) if there[template[j]] == 1 and template[j] in places]
        last, low, high = increasing(anchors), a, c
        for i, j in last:
            found.append((i, j))
            todo.append((low, i, high, j))
            low, high = i + 1, j + 1
        if last:
            todo.append((low, b, high, d))
    return sorted(found)


def increasing(pairs: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose first parts increase, by dealing the pairs onto piles."""
    tops: list[int] = []
    piles: list[int] = []
    back: list[int] = []
    for at, (place, _) in enumerate(pairs):
        pile = bisect_left(tops, place)
        back.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [place]
        piles[pile : pile + 1] = [at]
    chain, at = [], piles[-1] if piles else -1
    while at >= 0:
        chain.append(pairs[at])
        at = back[at]
    return chain[::-1]


def notices(words: list[str], template: list[str], least: float) -> Iterator[tuple[int, int, float]]:
    """Places (first word, word after the last) and coverages of all notices like the template.

    A notice has many of the template's words close together, so only stretches that do are aligned.
    """
    size = len(template)
    held = set(template)
    hits = np.concatenate(([0], np.cumsum(np.fromiter((word in held for word in words), np.int64, len(words)))))
    start = 0
    dense = hits[np.minimum(np.arange(len(words)) + size, len(words))] - hits[:-1] >= least * size * 0.8
    for at in np.flatnonzero(dense):
        if at < start:
            continue
        stretch = words[at : at + size + size // 2 + 2]
        pairs = aligned(stretch, template)
        if len(pairs) >= least * size:
            start = int(at) + pairs[-1][0] + 1
            yield int(at) + pairs[0][0], start, len(pairs) / size


def find_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    least_coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per notice found: the id column, ``license``, ``coverage``, ``first_word`` and ``last_word``.

    Words are runs of letters and digits, without regard to case, numbered from 0. Texts
    without a notice, empty and null ones give no row; repeated rows give theirs again.
    ``templates`` are names and texts; a name may have several. Where notices overlap, the one
    with the most words aligned, less those of its template that are missing, is returned.
    """
    split = [(name, WORD.findall(text.lower())) for name, text in templates]

    def scanned(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            words = WORD.findall((text or "").lower())
            distinct = set(words)
            found = []
            for name, template in split:
                # Too few shared words bar the coverage, wherever they stand.
                if template and sum(word in distinct for word in template) >= least_coverage * len(template):
                    for first, after, coverage in notices(words, template, least_coverage):
                        found.append(((1 - 2 * coverage) * len(template), name, coverage, first, after))
            taken = np.zeros(len(words) if found else 0, bool)
            for _, name, coverage, first, after in sorted(found):
                if not taken[first:after].any():
                    taken[first:after] = True
                    yield doc_id, name, coverage, first, after - 1

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        docs.select(id_col, text_col), scanned,
        f"`{id_col}` {kind}, license string, coverage double, first_word int, last_word int",
    )
