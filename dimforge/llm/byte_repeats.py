"""Removal of every long byte string that occurs more than once.

Equal strings are found with a Burrows-Wheeler order built column by column,
as for a suffix array of many documents: each round puts one more byte in
front of every string, re-sorts the strings by that byte (a stable sort keeps
the order of what follows) and updates the common prefixes of neighbours.

Ordering whole documents that way would take one round for each byte of the
longest one.  Here a window's anchor, the 32-byte string with the smallest
name in it, lines equal windows up first: strings with one anchor are placed
with it in the same column, so 368 rounds suffice for texts of any length,
each group is ordered on its own, and only strings whose anchor occurs again
in different surroundings are read at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.repeats import (list_column, piece_classes, pieces, shared_pieces, window_names,
                                  with_stretches)
from dimforge.llm.texts import (BYTE_NAMES, Rolling, Texts, blocks, covered, keyed, restored, saved,
                                stretches)

#: Bytes of an anchor.
ANCHOR = 32
#: Most strings that are ordered together; each takes about 400 bytes.
GROUP_ROWS = 1 << 16


def find(texts: Texts, window: int) -> tuple[np.ndarray, ...]:
    """Pieces of a block: neighbouring windows that one anchor stands for."""
    offsets = texts.offsets
    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    at = stretches(offsets[:-1], n_windows)
    row = np.repeat(np.arange(len(n_windows)), n_windows)
    if not len(at):
        return row, at, at, at.astype(np.uint64), at.astype(np.uint64)
    rolling = Rolling(BYTE_NAMES[texts.data])
    total = len(texts.data) - ANCHOR + 1
    name = rolling.name(slice(0, total), slice(ANCHOR, None))
    # High bits of the name decide, the position breaks ties: the first wins.
    bits = np.uint64(total.bit_length())
    best = (name >> bits << bits) | np.arange(total, dtype=np.uint64)
    width, reach = window - ANCHOR + 1, 1
    while 2 * reach <= width:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    if reach < width:
        best = np.minimum(best[:len(best) - (width - reach)], best[width - reach:])
    chosen = (best[at] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    heads = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])])
    n = np.diff(np.r_[heads, len(at)])
    begin, row = at[heads], row[heads]
    return row, begin - offsets[row], n, name[chosen[heads]], rolling.name(begin, begin + n + window - 1)


def repeated_windows(group: np.ndarray, column: np.ndarray, n: np.ndarray, strings: list[bytes],
                     window: int) -> np.ndarray:
    """Which windows of which strings occur in another string of the same group.

    ``column`` places each string so that its group's anchor stands in one
    column.  Returns a table of strings by columns, true where a repeated
    window starts.
    """
    rows, width = len(strings), 2 * window
    sizes = np.fromiter(map(len, strings), np.int64, rows)
    text = np.full((width, rows), 0xFF, np.uint8)  # a byte that UTF-8 never uses
    cell = stretches(column, sizes)
    text[cell, np.repeat(np.arange(rows), sizes)] = np.frombuffer(b"".join(strings), np.uint8)
    order = np.argsort(group, kind="stable")
    same = np.r_[False, group[order][1:] == group[order][:-1]]
    # How many bytes each string shares with the one before it in the order.
    common = np.where(same, 0, -1).astype(np.int32)
    found = np.zeros((width, rows), bool)
    for at in range(width - 1, -1, -1):
        # Within a group: stable by the new byte.  A group's strings stay together.
        place = np.cumsum(common < 0)
        new = text[at][order]
        turn = np.argsort(place * 256 + new, kind="stable")
        before = turn[:-1]
        # The common prefix of two strings is the least one between their old places.
        least = _least_between(common, before, turn[1:])
        apart = place[turn[1:]] != place[before]
        equal = (new[turn[1:]] == new[before]) & (new[before] != 0xFF)
        order = order[turn]
        common = np.r_[np.int32(-1), np.where(apart, -1, np.where(equal, least + 1, 0))].astype(np.int32)
        long = common >= window
        hit = long | np.r_[long[1:], False]
        starts = (at >= column) & (at < column + n)
        found[at, order[hit]] = True
        found[at] &= starts
    return found


def _least_between(values: np.ndarray, after: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Minimum of ``values`` over (after, upto] for each pair with after < upto."""
    span = np.maximum(upto - after, 1)
    level = np.log2(span).astype(np.int64)
    out = np.zeros(len(after), values.dtype)
    table = values
    for k in range(int(level.max(initial=0)) + 1):
        own = np.flatnonzero((level == k) & (upto > after))
        out[own] = np.minimum(table[after[own] + 1], table[upto[own] - (1 << k) + 1])
        if len(table) <= 1 << k:
            break
        table = np.minimum(table[:-(1 << k)], table[1 << k:])
    return out


def _strings(docs: DataFrame, edges: DataFrame, window: int) -> DataFrame:
    """The bytes of the given pieces, and the place of the anchor in each."""
    def task(batches) -> Iterator[pa.RecordBatch]:
        for texts in blocks(batches):
            row, piece = list_column(texts.rows)
            start, n, anchor = (piece.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            begin, sizes = start + texts.offsets[row], n.astype(np.int64) + window - 1
            at = stretches(begin, sizes - ANCHOR + 1)
            owner = np.repeat(np.arange(len(row)), sizes - ANCHOR + 1)
            names = Rolling(BYTE_NAMES[texts.data]).name(at, at + ANCHOR)
            hits = np.flatnonzero(names == anchor.view(np.uint64)[owner])
            _, firsts = np.unique(owner[hits], return_index=True)
            place = at[hits[firsts]] - begin
            data = texts.data.tobytes()
            held = [data[a:b] for a, b in zip(begin.tolist(), (begin + sizes).tolist())]
            keys = texts.rows.column("key").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[row]), pa.array(start), pa.array(n), pa.array(anchor),
                 pa.array(place.astype(np.int32)), pa.array(held, pa.binary())],
                ["key", "start", "n", "anchor", "place", "held"])

    held = with_stretches(docs.select("key", "text"), edges.select("key", "start", "n", "anchor"), "inner")
    return held.mapInArrow(task, "key long, start int, n int, anchor long, place int, held binary")


def _ordered(strings: DataFrame, window: int) -> DataFrame:
    """``key, start, n`` of the windows that strings of one anchor share."""
    def task(batches) -> Iterator[pa.RecordBatch]:
        def settle(rows: pa.Table) -> pa.RecordBatch:
            key, start, n, anchor, place = (rows.column(i).to_numpy() for i in range(5))
            column = window - ANCHOR - place.astype(np.int64)
            found = repeated_windows(anchor, column, n, rows.column("held").to_pylist(), window).T
            edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, first = np.nonzero(edge == 1)
            _, last = np.nonzero(edge == -1)
            return pa.RecordBatch.from_arrays(
                [pa.array(key[row]), pa.array((start[row] + first - column[row]).astype(np.int32)),
                 pa.array((last - first).astype(np.int32))], ["key", "start", "n"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) < GROUP_ROWS:
                continue
            rows = pa.Table.from_batches(waiting)
            # The last group may go on in the next batch.
            anchor = rows.column("anchor").to_numpy()
            whole = int(np.argmax(anchor == anchor[-1]))
            if whole:
                yield settle(rows.slice(0, whole))
            waiting = rows.slice(whole).to_batches()
        if waiting and sum(b.num_rows for b in waiting):
            yield settle(pa.Table.from_batches(waiting))

    return (strings.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(task, "key long, start int, n int"))


def repeated_stretches(docs: DataFrame, window: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``key, start, n`` of windows that also start anywhere else in the corpus."""
    shared = shared_pieces(pieces(docs, lambda texts: find(texts, window)))
    classes = piece_classes(shared)
    whole = (shared.join(classes.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi")
             .select("key", "start", "n"))
    varied = classes.where("varied").select("first.*", "anchor")
    crowded = (varied.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
               .where(F.col("kinds") > group_rows).select("anchor"))
    ordered = saved(_ordered(_strings(docs, varied.join(crowded, "anchor", "left_anti"), window), window), "ordered")
    # A passage that very many texts surround differently: its windows are
    # compared by name, which spreads them over all tasks.
    single = saved(window_names(docs, varied.join(crowded, "anchor", "left_semi"), window,
                                lambda texts: (BYTE_NAMES[texts.data], texts.offsets)), "windows")
    common = single.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    named = (single.join(common, ["anchor", "digest"], "left_semi")
             .select("key", "start", F.lit(1).alias("n")))
    return saved(whole.unionByName(ordered).unionByName(named), "repeated")


def remove_repeated_bytes(docs: DataFrame, window: int = 200, id_column: str = "doc_id",
                          text_column: str = "text", group_rows: int = GROUP_ROWS) -> DataFrame:
    """``docs`` without the bytes of strings that occur more than once.

    A byte goes when one of the ``window``-byte strings that cover it also
    starts anywhere else, in another document or the same one, overlaps
    included; strings are judged on the input and never cross documents.

    Returns the columns of ``docs`` but the text, then ``kept`` (binary: a cut
    can fall inside a character), ``n_bytes``, ``n_removed`` (long) and
    ``removed`` (array of ``start, length``, the maximal removed runs).  A NULL
    text is empty.  Rows that share an id are documents of their own.  An
    empty table gives an empty one.
    """
    rows = keyed(docs, id_column, text_column)
    run = pa.struct([("start", pa.int32()), ("length", pa.int32())])

    def task(batches) -> Iterator[pa.RecordBatch]:
        for texts in blocks(batches):
            row, piece = list_column(texts.rows)
            start, n = (piece.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
            start = start + texts.offsets[row]
            gone = covered(len(texts.data), start, start + n + window - 1)
            edges = gone.copy()
            edges[1:] &= ~gone[:-1]
            opens = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            edges[opens] = gone[opens]
            heads = np.flatnonzero(edges)
            total = np.r_[0, np.cumsum(gone)]
            ends = np.minimum(np.r_[heads[1:], len(gone)],
                              texts.offsets[np.searchsorted(texts.offsets, heads, side="right")])
            lengths = total[ends] - total[heads]
            removed = np.diff(total[texts.offsets])
            owner = np.searchsorted(heads, texts.offsets)
            inside = heads - texts.offsets[np.searchsorted(texts.offsets, heads, side="right") - 1]
            kept = texts.data[~gone]
            left = texts.offsets - total[texts.offsets]
            runs = pa.StructArray.from_arrays(
                [pa.array(inside.astype(np.int32)), pa.array(lengths.astype(np.int32))], fields=list(run))
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("row"),
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(removed), [
                     None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(kept)]).cast(pa.binary()),
                 pa.array(np.diff(texts.offsets)), pa.array(removed),
                 pa.ListArray.from_arrays(pa.array(owner.astype(np.int32)), runs)],
                ["row", "kept", "n_bytes", "n_removed", "removed"])

    schema = rows.select("row", F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("n_bytes"),
                         F.lit(0).cast("long").alias("n_removed"),
                         F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("length"))).alias("removed")).schema
    done = with_stretches(rows, repeated_stretches(rows, window, group_rows), "left").mapInArrow(task, schema)
    made = ["kept", "n_bytes", "n_removed", "removed"]
    named = [c for c in docs.columns if c not in made and c != text_column]
    return done.select(*restored(done, named, text_column), *made)
