"""License notices in documents: MinHash bands over text windows, then exact shingle containment.

A template with m shingles of five words is searched in windows of one and a half times
the next power of two, starting every half of it, so some window holds any copy whole.
Each of the BANDS hash functions is a band of one row: a window is checked against a
template if both have the same smallest shingle under any of them.  A whole copy fills
at least a third of its window, and one with 80% of the shingles a quarter, so it is
missed with a chance of at most 0.75 ** BANDS, one in ten thousand.

A notice of fewer than five words is one shingle of its own length, looked up at every
word.  Where notices of several licenses fit the same words, the closest one counts, or
the longest of equally close ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.words import Words, hashed_words, mix

SHINGLE = 5
CONTAINED = 0.8
BANDS = 32
_LEADING_BITS = 12
_LARGEST = np.uint64(2**64 - 1)

# SPDX names and the public notices by which works name these licenses.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.",
    ),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    (
        "LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
        "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    (
        "LGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    (
        "AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Licensed under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.",
    ),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "is marked with CC0 1.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("All rights reserved", "All rights reserved."),
    ("MIT", "MIT License"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("ISC", "ISC License"),
)

# SPDX names that source files state in a line of their own
IDENTIFIERS = (
    "MIT ISC Apache-2.0 MPL-2.0 BSD-2-Clause BSD-3-Clause CC0-1.0 Unlicense GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later "
    "LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later AGPL-3.0-only AGPL-3.0-or-later"
).split()
NOTICES += tuple((name, f"SPDX-License-Identifier: {name}") for name in IDENTIFIERS)

CREATIVE_COMMONS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
NOTICES += tuple((f"CC-{terms}-{version}", f"CC {terms} {version}") for terms in CREATIVE_COMMONS for version in ("1.0", "2.0", "2.5", "3.0", "4.0"))

FOUND = "array<struct<license: string, containment: double, excerpt: string>>"


def shingle_hashes(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """One hash for each run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mix(total)


@dataclass
class Templates:
    """Notices grouped by the step of their windows, which are three steps long."""

    names: list[str]
    shingles: list[np.ndarray]
    least: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by step: numbers of templates, their minima, these minima's leading bits
    short: list[tuple[str, int, np.uint64]]  # name, number of words and hash of each notice shorter than a shingle

    @classmethod
    def of(cls, notices: tuple[tuple[str, str], ...]) -> Templates:
        words = [next(hashed_words(pa.array([text]))).hashes for _, text in notices]
        if empty := [name for (name, _), w in zip(notices, words, strict=True) if not len(w)]:
            raise ValueError(f"a template needs a word: {empty[0]!r}")
        short = [(name, len(w), shingle_hashes(w, len(w))[0]) for (name, _), w in zip(notices, words, strict=True) if len(w) < SHINGLE]
        names = [name for (name, _), w in zip(notices, words, strict=True) if len(w) >= SHINGLE]
        shingles = [np.unique(shingle_hashes(w)) for w in words if len(w) >= SHINGLE]
        steps = [max(1, (1 << (len(s) - 1).bit_length()) // 2) for s in shingles]
        least = {}
        for step in sorted(set(steps)):
            own = np.array([i for i, s in enumerate(steps) if s == step])
            minima = np.array([[band_hash(shingles[i], band).min() for band in range(BANDS)] for i in own])
            leading = np.zeros((BANDS, 1 << _LEADING_BITS), bool)
            leading[np.arange(BANDS), minima >> np.uint64(64 - _LEADING_BITS)] = True
            least[step] = own, minima, leading
        return cls(names, shingles, least, short)

    def retrieve(self, words: Words, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(template, first shingle, end) of each window that shares a band with a template."""
        found: dict[int, set[tuple[int, int]]] = {step: set() for step in self.least}
        for band in range(BANDS):
            minima, step = band_hash(shingles, band), 1
            while step <= max(self.least, default=0):
                if step in self.least:
                    own, least, leading = self.least[step]
                    padded = np.append(minima, np.full(2, _LARGEST))
                    windows = np.minimum(np.minimum(minima, padded[1:-1]), padded[2:])
                    likely = np.flatnonzero(leading[band][windows >> np.uint64(64 - _LEADING_BITS)])
                    for window, template in np.argwhere(windows[likely, None] == least[None, :, band]).tolist():
                        found[step].add((int(own[template]), int(likely[window])))
                if len(minima) % 2:
                    minima = np.append(minima, _LARGEST)
                minima, step = np.minimum(minima[::2], minima[1::2]), 2 * step
        for step, hits in found.items():
            for template, window in sorted(hits):
                yield template, window * step, min((window + 3) * step, len(shingles))

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, float, int, int]]:
        """(row, license, containment, first byte, end byte): the best window of each license in each text."""
        for words in hashed_words(texts):
            best: dict[tuple[int, str], tuple[float, int, int]] = {}
            shingles = shingle_hashes(words.hashes)
            found, closest = [], np.zeros(len(shingles))
            for template, lo, hi in self.retrieve(words, shingles) if len(shingles) else ():
                hits = lo + np.flatnonzero(np.isin(shingles[lo:hi], self.shingles[template]))
                rows = np.searchsorted(words.bounds, hits, "right") - 1
                for row in np.unique(rows).tolist():  # a window may reach over several short texts
                    own = hits[(rows == row) & (hits + SHINGLE <= words.bounds[row + 1])]
                    share = len(np.unique(shingles[own])) / len(self.shingles[template])
                    if share >= CONTAINED:
                        rank = share + min(len(own), 999) * 1e-6
                        found.append((row, self.names[template], share, rank, own))
                        closest[own] = np.maximum(closest[own], rank)
            for row, name, share, rank, own in sorted(found, key=lambda f: -f[3]):
                if share > best.get((row, name), (0.0,))[0] and 2 * np.count_nonzero(closest[own] > rank) <= len(own):
                    best[row, name] = share, int(words.starts[own[0]]), int(words.ends[own[-1] + SHINGLE - 1])
            for name, size, notice in self.short:
                at = np.flatnonzero(shingle_hashes(words.hashes, size) == notice)
                rows = np.searchsorted(words.bounds, at, "right") - 1
                inside = at + size <= words.bounds[rows + 1]
                for row, first in zip(*np.unique(rows[inside], return_index=True), strict=True):
                    place = at[inside][first]
                    best.setdefault((int(row), name), (1.0, int(words.starts[place]), int(words.ends[place + size - 1])))
            for (row, name), (share, start, end) in sorted(best.items()):
                yield words.first + row, name, share, start, end


def band_hash(shingles: np.ndarray, band: int) -> np.ndarray:
    x = (shingles ^ np.uint64(0xA0761D6478BD642F * (2 * band + 1) % 2**64)) * np.uint64(0xE7037ED1A0B428DB)
    return x ^ (x >> np.uint64(32))


def license_notices(text: Column | str, notices: tuple[tuple[str, str], ...] = NOTICES) -> Column:
    """Array of (license, containment, excerpt) per text, one entry for each license it names.

    ``containment`` is the share of the notice's five-word shingles found close together;
    0.8 is the least, and shorter notices are found whole.  Null and empty texts name none.
    """
    templates = Templates.of(notices)

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, name, share, start, end in templates.scan(texts):
            excerpt = texts[row].as_py().encode()[start:end].decode()
            rows[row].append({"license": name, "containment": share, "excerpt": excerpt})
        return pa.array(rows, pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64()), ("excerpt", pa.string())])))

    return scan(text)


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and license that it names; documents without a notice have none."""
    found = docs.select(F.col(id_column).alias("doc_id"), F.explode(license_notices(F.col(text_column), notices)).alias("found"))
    return found.select("doc_id", "found.*")
