"""Shared ground of the text operators: stable row keys, tables written once
in the shared folder, and NumPy views of UTF-8 text inside Arrow tasks.

Words are the maximal runs of bytes other than the six ASCII white-space
characters (0x20, 0x09-0x0D), which never occur inside a longer UTF-8
character, so word boundaries can be found on bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.session import fresh_folder

#: Text bytes that a task looks at together, each of which takes up to 100 bytes of memory; a
#: longer document is a block of its own.
BLOCK_BYTES = 1 << 19

_random = np.random.default_rng(20240229)
#: A random odd 64-bit number for each byte value, and the base of the rolling sums.
BYTE_NAMES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: White space and ASCII punctuation, for comparing texts by their letters and digits alone.
PUNCTUATION = WHITE.copy()
PUNCTUATION[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Later jobs start from the files, so a lost executor costs only its own
    tasks and nothing upstream is computed twice.  The exchange files behind
    the table are no longer needed then; Spark deletes them once the JVM has
    collected their plan, which is asked for here, as a driver with memory to
    spare might not do so for half an hour.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``key`` (long, unique, ascending with the id), ``text`` and ``row``
    (the other columns, as a struct) of every document.

    The id itself is the key when it is a unique whole number.  Otherwise
    (NULL or repeated ids, or text ids) rows are sorted by id, NULLs last,
    numbered and written once, so every row stays a document of its own.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    text = F.col(f"`{text_column}`").cast("string").alias("text")
    whole = dict(docs.dtypes)[id_column] in ("tinyint", "smallint", "int", "bigint")
    ident = F.col(f"`{id_column}`")
    if whole:
        rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct(ident)).first()
        if rows == ids:
            return docs.select(ident.cast("long").alias("key"), text, F.struct(*rest).alias("row"))
    packed = docs.select(text, F.struct(*rest).alias("row"))
    ordered = packed.sort(F.col(f"row.`{id_column}`").asc_nulls_last(), F.monotonically_increasing_id())
    return saved(ordered.select(F.monotonically_increasing_id().alias("key"), "text", "row"), "keyed")


def restored(df: DataFrame, columns: list[str], text_column: str) -> list:
    """Column expressions that give ``keyed`` rows their first form again."""
    return [F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in columns]


class Texts(NamedTuple):
    """Documents of one block: UTF-8 bytes end to end, and where each begins."""
    data: np.ndarray
    offsets: np.ndarray
    rows: pa.RecordBatch


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           most: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Blocks of whole documents with about ``most`` bytes; NULL text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        _, ends, data = texts.buffers()
        offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
            stop = min(max(stop, start + 1), len(texts))
            own = offsets[start:stop + 1]
            yield Texts(data[own[0]:own[-1]], own - own[0], batch.slice(start, stop - start))
            start = stop


_powers: dict[int, np.ndarray] = {}


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """The first ``n`` + 1 powers of ``base``, kept for the next block."""
    known = _powers.get(int(base))
    if known is None or len(known) <= n:
        known = np.full(2 * n + 1, base, np.uint64)
        known[0] = 1
        _powers[int(base)] = np.multiply.accumulate(known)
    return _powers[int(base)][:n + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    """The numbers with every bit depending on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Names of any stretch of a sequence of 64-bit numbers, equal for equal stretches."""

    def __init__(self, names: np.ndarray):
        n = len(names)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(names * powers(n)[:n], out=self.sums[1:])
        self.back = powers(n, INVERSE)

    def name(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.back[start])


class Words(NamedTuple):
    """Words of a block: byte range, 64-bit name, and each document's first word."""
    start: np.ndarray
    stop: np.ndarray
    names: np.ndarray
    first: np.ndarray


def bounds(texts: Texts, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a block start and stop, and each document's first word."""
    data, offsets = texts.data, texts.offsets
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    # A word also ends where its document ends.
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins[filled] = inside[1:-1][filled]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    ends[last] = inside[1:-1][last]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, stop, np.searchsorted(start, offsets)


def words(texts: Texts, lower: bool = False, between: np.ndarray = WHITE) -> Words:
    """Words are what stands between the bytes that ``between`` marks."""
    start, stop, first = bounds(texts, between)
    names = Rolling(BYTE_NAMES[LOWER[texts.data] if lower else texts.data]).name(start, stop)
    return Words(start, stop, names, first)


def stretches(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the given stretches, one after another."""
    total = int(length.sum())
    ends = np.cumsum(length)
    return np.arange(total) + np.repeat(start - (ends - length), length)


def covered(size: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in at least one half-open stretch."""
    steps = np.bincount(start, minlength=size + 1) - np.bincount(stop, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
