"""Finding text that occurs more than once, in one pass over the corpus.

A *window* is a fixed number of consecutive units (words or bytes).  Each
window picks an *anchor*: a name that depends on nothing but the window's own
content, so equal windows pick equal anchors.  Neighbouring windows with the
same anchor form a *piece*.  Only pieces, about one for every ten words, are
exchanged; a piece whose anchor occurs once in the corpus can't hold a repeat.

Columns of pieces: ``key`` (document), ``start`` (first unit), ``n``
(windows), ``anchor`` and ``digest`` (name of the piece's whole content).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.texts import Rolling, Texts, blocks, saved, stretches

PIECES = "key long, start int, n int, anchor long, digest long"
#: What a finder returns for a block: document row, start, n, anchor, digest.
Finder = Callable[[Texts], tuple[np.ndarray, ...]]


def pieces(docs: DataFrame, find: Finder) -> DataFrame:
    def task(batches) -> Iterator[pa.RecordBatch]:
        for texts in blocks(batches):
            row, start, n, anchor, digest = find(texts)
            keys = texts.rows.column("key").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[row]), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64))],
                ["key", "start", "n", "anchor", "digest"])

    return docs.select("key", "text").mapInArrow(task, PIECES)


def shared_pieces(found: DataFrame) -> DataFrame:
    """Pieces whose anchor occurs more than once, written to the shared folder.

    ``varied`` tells whether the anchor's pieces differ.  Anchors are counted
    with partial sums, written, and joined back: adaptive execution can split
    an anchor that a third of the corpus holds only if neither side of the join
    is the aggregate itself.
    """
    seen = found.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("pieces"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    seen = seen.where("pieces > 1").select("anchor", (F.col("low") != F.col("high")).alias("varied"))
    return saved(found.join(saved(seen, "shared-anchors"), "anchor"), "shared-pieces")


def piece_classes(shared: DataFrame) -> DataFrame:
    """One row for each distinct piece: its copies and the first of them."""
    return saved(shared.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.max("varied").alias("varied"),
        F.min(F.struct("key", "start", "n")).alias("first")), "piece-classes")


def with_stretches(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with the array ``stretches`` of the structs that belong to each
    document; an array is bounded by its document's length."""
    values = [c for c in found.columns if c != "key"]
    lists = found.groupBy("key").agg(F.collect_list(F.struct(*values)).alias("stretches"))
    return docs.join(lists, "key", how)


def list_column(batch: pa.RecordBatch, name: str = "stretches") -> tuple[np.ndarray, pa.StructArray]:
    """Row of each list element, and the elements."""
    lists = batch.column(name)
    return lists.value_parent_indices().to_numpy(), lists.flatten()


def window_names(docs: DataFrame, edges: DataFrame, window: int,
                 units: Callable[[Texts], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``key, start, anchor, digest`` of every single window of the given pieces.

    ``units`` names the units of a block and tells each document's first one.
    """
    def task(batches):
        for texts in blocks(batches):
            names, first = units(texts)
            row, piece = list_column(texts.rows)
            start, n, anchor = (piece.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            at = stretches(start + first[row], n.astype(np.int64))
            row = np.repeat(row, n)
            keys = texts.rows.column("key").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[row]), pa.array((at - first[row]).astype(np.int32)),
                 pa.array(np.repeat(anchor, n)),
                 pa.array(Rolling(names).name(at, at + window).view(np.int64))],
                ["key", "start", "anchor", "digest"])

    held = with_stretches(docs.select("key", "text"), edges.select("key", "start", "n", "anchor"), "inner")
    return held.mapInArrow(task, "key long, start int, anchor long, digest long")
