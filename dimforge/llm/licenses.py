"""Licence notices inside texts.

Windows as long as a notice slide over every text, word by word.  Each band of
a MinHash signature is one minimum over the window's shingles; a window whose
minimum agrees with the notice's in any band retrieves it.  For a similarity of
0.8, one of eight bands agrees with a probability of 1 - 0.2 ** 8, more than
0.99999.  The shingles around a retrieved window then decide exactly how much of
the notice is there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.texts import PUNCTUATION, Rolling, blocks, mixed, words

#: Wording of common notices: name of the licence, text.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
BANDS = 8


def _signature(names: np.ndarray, band: int) -> np.ndarray:
    return mixed(names + np.uint64((band + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - width + reach], values[width - reach:]) if reach < width else values


def notice_shingles(notices: tuple[tuple[str, str], ...], size: int) -> list[np.ndarray]:
    out = []
    for texts in blocks([pa.RecordBatch.from_arrays([pa.array([t for _, t in notices], pa.string())], ["text"])]):
        found = words(texts, lower=True, between=PUNCTUATION)
        rolling = Rolling(mixed(found.names))
        for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
            if b - a < size:
                raise ValueError(f"a notice needs at least {size} words")
            at = np.arange(a, b - size + 1)
            out.append(rolling.name(at, at + size))
    return out


def licence_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, size: int = 5,
                    containment: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every place in ``docs`` where a notice stands.

    Words are compared in lower case and without punctuation.  A notice is
    there if at least ``containment`` of its ``size``-word shingles are.
    Returns the id, ``licence``, ``notice`` (its number in ``notices``),
    ``start`` and ``length`` (bytes of the UTF-8 text from the first to the last
    word found) and ``containment``.  A document can give several rows or none;
    NULL and empty texts give none, and rows that share an id are scanned
    separately.
    """
    wanted = notice_shingles(notices, size)
    names = [name for name, _ in notices]
    kind = docs.schema[id_column]

    def task(batches) -> Iterator[pa.RecordBatch]:
        minima = [[_signature(w, band).min() for band in range(BANDS)] for w in wanted]
        for texts in blocks(batches):
            found = words(texts, lower=True, between=PUNCTUATION)
            if len(found.names) < size:
                continue
            all_at = np.arange(len(found.names) - size + 1)
            shingles = Rolling(mixed(found.names)).name(all_at, all_at + size)
            hits: list[list[np.ndarray]] = [[] for _ in wanted]
            for band in range(BANDS):
                signed = _signature(shingles, band)
                least: dict[int, np.ndarray] = {}
                for i, own in enumerate(wanted):
                    if len(own) <= len(signed):
                        if len(own) not in least:
                            least[len(own)] = _minima(signed, len(own))
                        hits[i].append(np.flatnonzero(least[len(own)] == minima[i][band]))
            rows = []
            for i, own in enumerate(wanted):
                at = np.unique(np.concatenate(hits[i])) if hits[i] else np.zeros(0, np.int64)
                # Overlapping windows are one place.
                cut = np.flatnonzero(np.diff(at) > len(own)) + 1
                for place in np.split(at, cut) if len(at) else []:
                    doc_of = np.searchsorted(found.first, [place[0], place[-1] + len(own) - 1], side="right") - 1
                    for doc in range(doc_of[0], doc_of[1] + 1):
                        first = max(int(place[0]), int(found.first[doc]))
                        last = min(int(place[-1]) + len(own), int(found.first[doc + 1]) - size + 1)
                        there = np.flatnonzero(np.isin(shingles[first:last], own)) + first
                        share = len(np.unique(shingles[there])) / len(np.unique(own))
                        if share >= containment:
                            start = int(found.start[there[0]])
                            rows.append((doc, i, start - int(texts.offsets[doc]),
                                         int(found.stop[there[-1] + size - 1]) - start, share))
            if rows:
                doc, notice, start, length, share = zip(*sorted(rows))
                yield pa.RecordBatch.from_arrays(
                    [texts.rows.column(id_column).take(pa.array(doc)), pa.array([names[i] for i in notice]),
                     pa.array(notice, pa.int32()), pa.array(start, pa.int32()), pa.array(length, pa.int32()),
                     pa.array(share, pa.float64())],
                    [kind.name, "licence", "notice", "start", "length", "containment"])

    schema = docs.selectExpr(f"`{id_column}`", "'' AS licence", "0 AS notice", "0 AS start", "0 AS length",
                             "0D AS containment").schema
    return docs.select(f"`{id_column}`", f"`{text_column}`").withColumnRenamed(text_column, "text").mapInArrow(task, schema)
