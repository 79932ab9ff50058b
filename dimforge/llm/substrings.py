"""Removal of long word sequences that occur earlier in the corpus.

The method is recompression.  Each round renames the corpus: runs of one
symbol become a symbol, then neighbouring pairs whose left part is in one half
of the alphabet and whose right part is in the other become a symbol.  A new
name is a 64-bit mix of the names it replaces, so every task gives equal
sequences equal interior symbols without exchanging a dictionary.  Each symbol
carries its *context*, the words that decided its shape; a symbol whose
context lies inside a window is formed alike wherever that window occurs.
Such shared symbols reveal the candidates, and names of the whole windows
verify them.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.repeats import (list_column, piece_classes, pieces, shared_pieces, window_names,
                                  with_stretches)
from dimforge.llm.texts import (Rolling, Texts, blocks, covered, keyed, mixed, restored, saved,
                                stretches, words)

#: Rounds of pairing: symbols span up to four words, well inside a window of 20.
ROUNDS = 2


def symbols(names: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Names of the last round's symbols and their contexts (half-open, in words).

    ``first`` holds the first word of each document.  No symbol crosses a
    document's end, and one that the end has shaped gets a context beyond it.
    """
    n = len(names)
    left, right = np.arange(n), np.arange(1, n + 1)
    opens = np.zeros(n + 1, bool)
    opens[first] = True
    # Runs of one word.
    heads = np.flatnonzero(opens[:-1] | np.r_[True, names[1:] != names[:-1]][:n])
    length = np.diff(np.r_[heads, n])
    name = np.where(length > 1, mixed(names[heads] + length.astype(np.uint64)), names[heads])
    left, right = heads - 1, heads + length + 1
    opens = np.r_[opens[heads], True]
    for level in range(rounds):
        half = (mixed(name + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        joins = half[:-1] & ~half[1:] & ~opens[1:-1]
        pair = np.r_[joins, False]
        second = np.r_[False, joins]
        # A symbol that stays alone does so because of the neighbour on its open side.
        after = np.r_[right[1:], right[-1:]]
        before = np.r_[left[:1], left[:-1]]
        last, leads = opens[1:], opens[:-1]
        right = np.where(half, np.where(last, right + 1, np.maximum(after, right)), right)
        left = np.where(half, left, np.where(leads, left - 1, np.minimum(before, left)))
        joined = mixed(name * np.uint64(3) + np.r_[name[1:], name[-1:]])
        right = np.where(pair, after, right)
        keep = ~second
        name, left, right = np.where(pair, joined, name)[keep], left[keep], right[keep]
        opens = np.r_[opens[:-1][keep], True]
    return name, left, right


def anchors(names: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols' contexts, and for each word the symbol that stands for the
    window that starts there: of those with their context in it, the first with
    the smallest rank.  -1 marks windows without one (inside a long run)."""
    n = len(names)
    name, left, right = symbols(names, first)
    # The rank's high bits decide, the symbol's number breaks ties.
    bits = np.uint64(len(name).bit_length())
    rank = (mixed(name ^ np.uint64(0x5851F42D4C957F2D)) >> bits << bits) | np.arange(len(name), dtype=np.uint64)
    low, high = np.maximum(right - window, 0), left
    fits = (high >= low) & (high < n)
    rank, low, high = rank[fits], low[fits], high[fits]
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    level = np.log2(high - low + 1).astype(np.int64)
    best = np.full(n, none)
    for k in range(int(np.log2(window)), -1, -1):
        own = level == k
        np.minimum.at(best, low[own], rank[own])
        np.minimum.at(best, high[own] - (1 << k) + 1, rank[own])
        if k:  # a minimum over 2^k starts holds for both halves
            half = 1 << (k - 1)
            best[half:] = np.minimum(best[half:], best[:-half].copy())
    chosen = (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return left, right, np.where(best == none, -1, chosen)


def find(texts: Texts, window: int) -> tuple[np.ndarray, ...]:
    """Pieces of a block: neighbouring windows that one symbol stands for."""
    found = words(texts)
    size = np.diff(found.first)
    n_windows = np.maximum(size - window + 1, 0)
    at = stretches(found.first[:-1], n_windows)
    row = np.repeat(np.arange(len(size)), n_windows)
    if not len(at):
        return row, at, at, at.astype(np.uint64), at.astype(np.uint64)
    left, right, chosen = anchors(found.names, found.first[:-1][size > 0], window)
    rolling = Rolling(mixed(found.names))
    chosen = chosen[at]
    # A window inside a run is a piece and an anchor of its own.
    heads = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (chosen[1:] < 0) | (row[1:] != row[:-1])])
    n = np.diff(np.r_[heads, len(at)])
    begin, row = at[heads], row[heads]
    digest = rolling.name(begin, begin + n + window - 1)
    # Named by the words of its context, as a symbol alone may be a common phrase.
    symbol = chosen[heads]
    anchor = np.where(symbol < 0, digest, rolling.name(np.maximum(left[symbol], 0), np.minimum(right[symbol], len(found.names))))
    return row, begin - found.first[row], n, anchor, digest


def _units(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    found = words(texts)
    return mixed(found.names), found.first


def later_copies(docs: DataFrame, window: int) -> DataFrame:
    """``key, start, n`` of windows whose words also start earlier in the corpus."""
    shared = shared_pieces(pieces(docs, lambda texts: find(texts, window)))
    classes = piece_classes(shared)
    place = F.struct("key", "start")
    earlier = place > F.struct("first.key", "first.start")
    whole = (shared.join(classes.where("copies > 1").select("anchor", "digest", "first"), ["anchor", "digest"])
             .where(earlier).select("key", "start", "n"))
    # Different pieces with one anchor can still share windows: compare those one by one.
    edges = classes.where("varied").select("first.*", "anchor")
    single = saved(window_names(docs, edges, window, _units), "windows")
    firsts = single.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(place).alias("first")).where("copies > 1")
    parts = (single.join(firsts, ["anchor", "digest"]).where(earlier)
             .select("key", "start", F.lit(1).alias("n")))
    return saved(whole.unionByName(parts), "later-copies")


def remove_repeated_sequences(docs: DataFrame, window: int = 20, id_column: str = "doc_id",
                              text_column: str = "text") -> DataFrame:
    """``docs`` without the words of sequences that occur earlier in the corpus.

    A word goes when one of the windows of ``window`` words that cover it also
    starts earlier: in a document with a smaller id, or before in the same
    document.  Windows are judged on the input, so the first copy always stays
    whole.  Kept words are joined by single spaces.

    Returns the columns of ``docs`` with the text replaced, then ``n_words``
    and ``n_removed`` (long).  A NULL text counts as no words and becomes
    empty.  Rows that share an id are documents of their own, in the order of
    their numbering; a NULL id comes last.  An empty table gives an empty one.
    """
    rows = keyed(docs, id_column, text_column)
    spans = later_copies(rows, window)

    def task(batches):
        for texts in blocks(batches):
            found = words(texts)
            row, piece = list_column(texts.rows)
            start, n = (piece.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
            start = start + found.first[row]
            gone = covered(len(found.start), start, start + n + window - 1)
            total = np.r_[0, np.cumsum(gone)]
            removed = np.diff(total[found.first])
            data, kept = texts.data.tobytes(), []
            for i, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
                own = data[a:b].split()
                if removed[i]:
                    own = compress(own, (~gone[found.first[i]:found.first[i + 1]]).tolist())
                kept.append(b" ".join(own))
            columns = {"key": texts.rows.column("key"), "text": pa.array(kept, pa.binary()).cast(pa.string()),
                       "n_words": pa.array(np.diff(found.first)), "n_removed": pa.array(removed)}
            yield pa.RecordBatch.from_arrays(
                [columns.get(c, texts.rows.column(c) if c == "row" else None) for c in
                 ("text", "row", "n_words", "n_removed")], ["text", "row", "n_words", "n_removed"])

    schema = rows.select("text", "row", F.lit(0).cast("long").alias("n_words"),
                         F.lit(0).cast("long").alias("n_removed")).schema
    done = with_stretches(rows, spans, "left").mapInArrow(task, schema)
    named = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return done.select(*restored(done, named, text_column), "n_words", "n_removed")
