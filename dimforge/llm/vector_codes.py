"""Short codes for vectors: each part of a vector is replaced by the number of
the nearest entry of that part's codebook.

Codebooks are fitted by ball k-means.  The parts assigned to an entry lie in a
ball around it.  Only entries within twice the ball's radius can be nearer to
any of them; these are its neighbours, sorted by distance.  A part at distance
``a`` from its own entry is compared with neighbours up to distance ``2a``: none
in the stable core of the ball, one more in every ring further out.  Components
are whole numbers, so the bounds are exact and so are ties.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.texts import saved

#: No neighbour is as far away as this.
FAR = np.iinfo(np.int64).max


class Codebooks(NamedTuple):
    """Whole-number components by part, entry and position within the part."""
    entries: np.ndarray

    def sha256(self) -> str:
        """Digest of all components in order, as decimals joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


class Balls(NamedTuple):
    """Entries of all codebooks end to end; for each its neighbours, nearest
    first, and the squared distances to them (``FAR`` beyond the ball's reach)."""
    entries: np.ndarray
    near: np.ndarray
    gaps: np.ndarray


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.einsum("...i,...i->...", difference, difference)


def balls(books: np.ndarray, reach: np.ndarray | None) -> Balls:
    """``reach``: by part and entry, a distance that no member of the ball exceeds;
    ``None`` if that isn't known yet."""
    parts, count, width = books.shape
    gaps = _squared(books[:, :, None], books[:, None])
    gaps[:, np.arange(count), np.arange(count)] = -1  # first in order, then left out
    near = np.argsort(gaps, axis=2, kind="stable")[:, :, 1:]
    gaps = np.take_along_axis(gaps, near, axis=2)
    if reach is not None:
        gaps[gaps > 4 * reach[:, :, None] ** 2] = FAR
    near = near + count * np.arange(parts)[:, None, None]
    return Balls(books.reshape(-1, width), near.reshape(parts * count, -1), gaps.reshape(parts * count, -1))


def nearest_entries(points: np.ndarray, own: np.ndarray, known: Balls) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, found from the
    entry that the part had before.  Equally near ones: the first."""
    best, least = own.copy(), _squared(points, known.entries[own])
    limit, left = 4 * least, np.arange(len(points))
    for ring in range(known.near.shape[1]):
        left = left[known.gaps[own[left], ring] <= limit[left]]
        if not len(left):
            break
        other = known.near[own[left], ring]
        distance = _squared(points[left], known.entries[other])
        nearer = (distance < least[left]) | ((distance == least[left]) & (other < best[left]))
        best[left[nearer]], least[left[nearer]] = other[nearer], distance[nearer]
    return best, least


def _points(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    values = batch.column("values").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows * parts, -1)


def _numbers(batch: pa.RecordBatch, parts: int, count: int) -> np.ndarray:
    """Entries of a batch's parts, counted through all codebooks."""
    codes = batch.column("codes").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return codes + np.tile(np.arange(parts) * count, batch.num_rows)


def _assigning(known: Balls, parts: int, count: int) -> Callable:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            best, least = nearest_entries(_points(batch, parts), _numbers(batch, parts, count), known)
            ends = pa.array(np.arange(batch.num_rows + 1) * parts, pa.int32())
            codes = pa.ListArray.from_arrays(ends, pa.array((best % count).astype(np.int16)))
            yield pa.record_batch({"row": batch.column("row"), "values": batch.column("values"), "codes": codes,
                                   "error": pa.array(least.reshape(-1, parts).sum(axis=1))})
    return assign


def _summing(entries: np.ndarray, parts: int, count: int) -> Callable:
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = np.zeros(len(entries), np.int64)
        radius, sums = members.copy(), np.zeros_like(entries)
        for batch in batches:
            points, own = _points(batch, parts), _numbers(batch, parts, count)
            members += np.bincount(own, minlength=len(entries))
            np.maximum.at(radius, own, _squared(points, entries[own]))
            np.add.at(sums, own, points)
        used = np.flatnonzero(members)
        width = entries.shape[1]
        yield pa.record_batch({
            "entry": pa.array(np.repeat(used, width)), "place": pa.array(np.tile(np.arange(width), len(used))),
            "total": pa.array(sums[used].ravel()), "members": pa.array(np.repeat(members[used], width)),
            "radius": pa.array(np.repeat(radius[used], width))})
    return add_up


def _moved(coded: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codebooks whose entries are the means of their parts, rounded down, and
    a distance from each that none of its parts exceeds."""
    parts, count, width = books.shape
    entries = books.reshape(-1, width)
    sums = coded.mapInArrow(_summing(entries, parts, count),
                            "entry long, place long, total long, members long, radius long")
    sums = sums.groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members"),
                                              F.max("radius").alias("radius"))
    moved, reach = entries.copy(), np.zeros(len(entries), np.int64)
    for row in sums.collect():  # one row for each component of the codebooks
        moved[row.entry, row.place] = row.total // row.members
        reach[row.entry] = isqrt(row.radius) + 1
    reach += [isqrt(int(d)) + 1 for d in _squared(moved, entries)]
    return moved.reshape(books.shape), reach.reshape(parts, count)


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks that they refer to.

    Returns ``row`` (the other columns of ``vectors``, as a struct, so no names
    clash), ``codes`` (an entry for each part, counted from 0) and ``error``
    (squared distance between the scaled vector and its entries).  Components
    are multiplied by ``scale`` and rounded down.  Codebooks start as the
    vectors with the smallest ids (equal ids: the smaller vector) and move
    ``rounds`` times; entries without members stay.

    NULL and empty vectors and those with NULL or non-finite components are left
    out; repeated rows are coded one by one; an empty table gives no rows and
    empty codebooks.  Vectors of several lengths, a length that ``parts`` doesn't
    divide, and components too large for exact 64-bit distances are errors.

    Every round writes the table with its codes and reads it back; only sums by
    codebook entry come to the driver.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rest = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != vector_column])
    clean = vectors.where(usable & (F.size(vector) > 0)).select(rest.alias("row"), vector.alias("vector"))
    shape = clean.agg(F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most"),
                      F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))).alias("height")).first()
    width = (shape.most or parts) // parts
    if shape.most is not None:
        if shape.least != shape.most or shape.most % parts:
            raise ValueError(f"vectors of {shape.least} to {shape.most} components don't have {parts} equal parts")
        if 64 * shape.most * (shape.height * scale + 1) ** 2 >= 1 << 63:
            raise ValueError(f"components of up to {shape.height} are too large for whole-number distances")
    whole = clean.select("row", F.transform("vector", lambda x: F.floor(x * scale)).alias("values"))
    first = whole.sort(F.col(f"row.`{id_column}`").asc_nulls_last(), "values").limit(entries).select("values")
    seeds = np.array([r[0] for r in first.collect()], np.int64).reshape(-1, parts, width)
    books, reach = seeds.transpose(1, 0, 2), None
    coded = whole.withColumn("codes", F.array_repeat(F.lit(0).cast("short"), parts))
    if not len(seeds):
        return coded.select("row", "codes", F.lit(0).cast("long").alias("error")), Codebooks(books)
    for turn in range(rounds + 1):
        schema = coded.select("row", "values", "codes", F.lit(0).cast("long").alias("error")).schema
        assign = _assigning(balls(books, reach), parts, len(seeds))
        coded = saved(coded.select("row", "values", "codes").mapInArrow(assign, schema), "vector-codes")
        if turn < rounds:
            books, reach = _moved(coded.select("values", "codes"), books)
    return coded.select("row", "codes", "error"), Codebooks(books)
