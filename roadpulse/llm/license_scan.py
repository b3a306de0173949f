"""License scans: find known license notices in documents.

MinHash values of short overlapping text windows retrieve the notices that a
window may belong to; the share of a notice's word shingles that really stand
there decides.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.hashing import batches_of, hash_words, mix

#: Notices as their licenses ask for them, or as authors commonly write them.
NOTICES = {
    "all-rights-reserved": "All rights reserved.",
    "mit-short": "Released under the MIT License.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "apache-2.0-short": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "gpl-3.0-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "mit-named": "under the MIT License",
    "mit-terms": "under the terms of the MIT License",
    "apache-2.0-named": "under the Apache License, Version 2.0",
    "apache-2.0-brief": "under the Apache License 2.0",
    "bsd-named": "under the BSD License",
    "bsd-style": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "gpl-named": "under the GNU General Public License",
    "gpl-terms": "under the terms of the GNU General Public License",
    "gpl-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
               "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-2.0-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                    "License version 2 as published by the Free Software Foundation.",
    "gpl-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
               "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
            "License as published by the Free Software Foundation",
    "lgpl-program": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                    "Public License as published by the Free Software Foundation",
    "lgpl-named": "under the GNU Lesser General Public License",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
            "License as published by the Free Software Foundation",
    "agpl-named": "under the GNU Affero General Public License",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
                 "compile, sell, or distribute this software",
    "spdx": "SPDX-License-Identifier",
} | {
    f"cc-{code}-{version}{form}": text
    for code, name in (("by", "Attribution"), ("by-sa", "Attribution-ShareAlike"), ("by-nd", "Attribution-NoDerivatives"),
                       ("by-nc", "Attribution-NonCommercial"), ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
                       ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"))
    for version, kind in (("4.0", "International"), ("3.0", "Unported"))
    for form, text in (("-long", f"licensed under a Creative Commons {name} {version} {kind} License"),
                       ("-code", f"under CC {code.upper()} {version}"))
} | {
    f"spdx-{name.lower()}": f"SPDX-License-Identifier: {name}"
    for name in ("MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "Unlicense", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0",
                 *(f"{family}-{form}" for family in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for form in ("only", "or-later")))
}

#: Letters, digits and characters beyond ASCII make words.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_SHINGLE, _STEP = 3, 4
#: A window of 8 shingles that holds a notice of a single one is found with a chance of 1 - (7/8)**64, over 99.9 %; longer notices surely.
_BANDS = 64


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all three-word runs of the column, the first of each text by index; runs across texts are among them."""
    words, bounds = hash_words(column, _SEPARATORS)
    padded = np.concatenate([words, np.zeros(_SHINGLE - 1, np.uint64)])
    run = padded[:len(words)].copy()
    for k in range(1, _SHINGLE):
        run = run * np.uint64(0x100000001B3) + padded[k:len(words) + k]
    return mix(run, 40), bounds


def _smallest(shingles: np.ndarray, starts: np.ndarray, band: int) -> np.ndarray:
    """The band's MinHash value of the shingles from each start to the next."""
    mixed = shingles * np.uint64(2 * band + 0x9E3779B97F4A7C15) ^ (shingles >> np.uint64(29))
    return np.minimum.reduceat(mixed * np.uint64(0xD1342543DE82EF95), starts)


@lru_cache(maxsize=2)
def _index(notices: tuple[tuple[str, str], ...]) -> tuple[dict[str, np.ndarray], list[dict[int, set[str]]], np.ndarray]:
    """Each notice's shingles in order; for each band the notices by MinHash value; which upper 16 bits of a value occur."""
    sets, tables, upper = {}, [defaultdict(set) for _ in range(_BANDS)], np.zeros((_BANDS, 1 << 16), bool)
    for name, text in notices:
        own, bounds = _shingles(pa.array([text]))
        own = own[:max(0, bounds[1] - _SHINGLE + 1)]
        if not len(own):
            continue
        sets[name] = own
        for i in range(max(1, len(own) - 2 * _STEP + 1)):
            for band in range(_BANDS):
                value = int(_smallest(own[i:i + 2 * _STEP], np.zeros(1, np.int64), band)[0])
                tables[band][value].add(name)
                upper[band, value >> 48] = True
    return sets, tables, upper


def _retrieve(shingles: np.ndarray, bounds: np.ndarray, index: tuple) -> dict[tuple[int, str], list[int]]:
    """By text and notice, the first shingles of the windows that share a MinHash value with the notice."""
    _, tables, upper = index
    counts = np.maximum(np.diff(bounds) - _SHINGLE + 1, 0)
    blocks = -(-counts // _STEP)
    text = np.repeat(np.arange(len(counts)), blocks)
    starts = bounds[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * _STEP
    found = defaultdict(list)
    if not len(starts):
        return found
    # The last block of a text ends where its shingles do: what lies beyond is left out by a value no minimum takes.
    ends = np.minimum(starts + _STEP, (bounds[:-1] + counts)[text])
    edges = np.stack([starts, ends], axis=1).ravel()
    same = np.append(text[1:] == text[:-1], False)
    padded = np.append(shingles, np.uint64(0))
    for band in range(_BANDS):
        least = _smallest(padded, edges, band)[::2]
        window = np.where(same, np.minimum(least, np.append(least[1:], np.uint64(0))), least)
        for i in np.flatnonzero(upper[band, (window >> np.uint64(48)).astype(np.int64)]):
            for name in tables[band].get(int(window[i]), ()):
                found[int(text[i]), name].append(int(starts[i] - bounds[text[i]]))
    return found


def _copies(found: list[int], order: dict[int, list[int]], need: float) -> Iterator[tuple[int, int, int]]:
    """First, last and number of distinct shingles of each copy of a notice among its ``found`` shingles.

    A new part begins where the notice's order steps back.  Parts that hold
    enough are copies; others count together with their neighbours, as the
    sentences of a notice may stand in another order.
    """
    starts, last = [], float("inf")
    for i, shingle in enumerate(found):
        later = [k for k in order[shingle] if k > last]
        if not later:
            starts.append(i)
        last = later[0] if later else order[shingle][0]
    weak, seen = [], Counter()
    for a, b in pairwise([*starts, len(found)]):
        own = Counter(found[a:b])
        if len(own) >= need:
            yield a, b - 1, len(own)
            weak, seen = [], Counter()
            continue
        weak.append((a, own))
        seen.update(own)
        if len(seen) >= need:
            while all(seen[x] > n for x, n in weak[0][1].items()):
                seen -= weak.pop(0)[1]
            yield weak[0][0], b - 1, len(seen)
            weak, seen = [], Counter()


def _confirm(own: np.ndarray, notice: np.ndarray, near: list[int], share: float) -> Iterator[tuple[int, int, float]]:
    """First and last shingle, and share of the notice, of each place near the retrieved windows that holds enough of it."""
    order = defaultdict(list)
    for k, shingle in enumerate(notice.tolist()):
        order[shingle].append(k)
    reach = 2 * len(notice) + 2 * _STEP
    marks = np.unique(near)
    for group in np.split(marks, np.flatnonzero(np.diff(marks) > reach) + 1):
        low = max(0, group[0] - reach)
        at = low + np.flatnonzero(np.isin(own[low:group[-1] + reach], notice))
        # A changed word, or up to three added ones, don't part a short notice.
        for place in np.split(at, np.flatnonzero(np.diff(at) > max(2 * _SHINGLE, len(notice) // 4)) + 1):
            for first, last, n in _copies(own[place].tolist(), order, share * len(order)):
                yield int(place[first]), int(place[last]), n / len(order)


def _best(places: list[tuple[int, str, int, int, float]]) -> list[tuple[int, str, int, int, float]]:
    """Of places ``(found shingles, notice, first, last, share)`` that mostly cover each other, the one with the most of a notice."""
    taken = np.zeros(max((p[3] for p in places), default=0) + 1, bool)
    kept = []
    for place in sorted(places, key=lambda p: (-p[0], -p[4], p[1], p[2])):
        own = taken[place[2]:place[3] + 1]
        if 2 * np.count_nonzero(own) <= len(own):
            own[:] = True
            kept.append(place)
    return sorted(kept, key=lambda p: p[2])


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text",
                  share: float = 0.8) -> DataFrame:
    """Every license notice in the documents: ``(id, license, containment, begin, end)``, one row per place.

    A notice is found where at least ``share`` of its three-word shingles stand
    together; where several fit one place, the one with the most shingles there
    is reported.  ``containment`` is that share, ``begin`` and ``end`` are character
    offsets in the text.  Case and punctuation don't matter.  ``notices`` maps
    names to texts, by default :data:`NOTICES`; those of fewer than three words
    are ignored.  They are sent to every task, so they should be a list of
    templates, not a corpus.  Null and empty texts have no notices; repeated
    rows give repeated results.  Other columns are ignored.
    """
    known = tuple(sorted((NOTICES if notices is None else notices).items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(known)
        for batch in batches:
            rows = []
            for a, b in batches_of(batch.column(1)):
                texts = batch.column(1).slice(a, b - a)
                shingles, bounds = _shingles(texts)
                by_text = defaultdict(list)
                for (i, name), near in _retrieve(shingles, bounds, index).items():
                    own, notice = shingles[bounds[i]:max(bounds[i], bounds[i + 1] - _SHINGLE + 1)], index[0][name]
                    size = len(np.unique(notice))
                    by_text[i] += [(round(have * size), name, x, y, have) for x, y, have in _confirm(own, notice, near, share)]
                for i, places in sorted(by_text.items()):
                    words = [m.span() for m in _WORD.finditer(texts[i].as_py())] if places else []
                    rows += [(a + i, name, have, words[x][0], words[y + _SHINGLE - 1][1]) for _, name, x, y, have in _best(places)]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.int32())],
                names=["id", "license", "containment", "begin", "end"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, license string, containment double, begin int, end int").withColumnRenamed("id", id_col)
