"""Ranked search of whole documents for the terms of query items, by scanning.

There is no index of the documents.  An Aho-Corasick automaton of all item
terms, each between two spaces as guards of its boundaries, reads every text
once and yields the terms in it.  Each term leads to the items that hold it, so
one reading scores a document for all items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from math import log
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.texts import blocks

#: ASCII letters become small, all other ASCII characters but digits become spaces.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Stands for a missing document id: after all others.
NO_ID = (1 << 63) - 1


class Items(NamedTuple):
    """The automaton, and for each term the stretch of ``item`` and ``times``
    that says which items hold it how often."""
    automaton: ahocorasick.Automaton
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray
    count: int


def build_items(texts: list[str | None]) -> Items | None:
    """``None`` if no text has a term."""
    numbers: dict[bytes, int] = {}
    pairs = [(numbers.setdefault(term, len(numbers)), item)
             for item, text in enumerate(texts) for term in (text or "").encode().translate(PLAIN).split()]
    if not pairs:
        return None
    automaton = ahocorasick.Automaton()
    for term, number in numbers.items():
        # One character for each byte, as in the texts.
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    pairs, times = np.unique(np.array(pairs), axis=0, return_counts=True)
    return Items(automaton, np.searchsorted(pairs[:, 0], np.arange(len(numbers) + 1)), pairs[:, 1], times, len(texts))


def _read(batches: Iterable[pa.RecordBatch], automaton: ahocorasick.Automaton) -> Iterator[tuple]:
    """Id and number of terms of every document that has any, with the item
    terms in it and how often each occurs."""
    for texts in blocks(batches):
        plain = texts.data.tobytes().translate(PLAIN)
        ids = texts.rows.column("id").to_numpy()
        letters = np.frombuffer(plain, np.uint8) != 32
        begins = letters.copy()
        begins[1:] &= ~letters[:-1]
        heads = texts.offsets[:-1][texts.offsets[1:] > texts.offsets[:-1]]
        begins[heads] = letters[heads]
        terms = np.concatenate([[0], np.cumsum(begins)])[texts.offsets]
        plain = plain.decode("latin-1")
        for k in np.flatnonzero(np.diff(terms)):
            text = f" {plain[texts.offsets[k]:texts.offsets[k + 1]]} "
            found = np.fromiter(map(itemgetter(1), automaton.iter(text)), np.int64)
            yield int(ids[k]), int(terms[k + 1] - terms[k]), *np.unique(found, return_counts=True)


def _counting(shared) -> Callable:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = shared.value
        holding = np.zeros(len(items.first) + 1, np.int64)  # by term, then all documents and all their terms
        for _, length, found, _ in _read(batches, items.automaton):
            holding[found] += 1
            holding[-2:] += 1, length
        yield pa.record_batch({"term": pa.array(np.arange(len(holding))), "number": pa.array(holding)})
    return count


def _ranking(shared, weights: np.ndarray, documents: int, terms: int, k: int) -> Callable:
    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = shared.value
        scores = np.zeros((items.count, k), np.int64)
        ids = np.full((items.count, k), NO_ID)
        for ident, length, found, times in _read(batches, items.automaton):
            damping = 25 + 75 * length * documents // terms
            worth = weights[found] * (1_000_000_000 * times // (1000 * times + 8 * damping))
            span = items.first[found + 1] - items.first[found]
            place = np.repeat(items.first[found] - np.cumsum(span) + span, span) + np.arange(span.sum())
            score = np.zeros(items.count, np.int64)
            np.add.at(score, items.item[place], np.repeat(worth, span) * items.times[place])
            last = scores[:, -1]
            better = np.flatnonzero((score > last) | ((score == last) & (score > 0) & (ident < ids[:, -1])))
            if len(better):
                scores[better, -1], ids[better, -1] = score[better], ident
                order = np.lexsort((ids[better], -scores[better]), axis=1)
                scores[better] = np.take_along_axis(scores[better], order, axis=1)
                ids[better] = np.take_along_axis(ids[better], order, axis=1)
        item, place = np.nonzero(scores)
        yield pa.record_batch({"item": pa.array(item), "doc_id": pa.array(ids[item, place]),
                               "score": pa.array(scores[item, place])})
    return rank


def ranked_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     item_column: str = "item_id", item_text_column: str = "text", k: int = 10,
                     most_item_bytes: int = 8 << 20) -> DataFrame:
    """The ``k`` documents that score highest for each item, best first.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  A term is
    a run of characters other than ASCII punctuation, white space and control
    characters, with A-Z made small.  Rare terms count more, repeated ones less
    and less, those of long documents less (BM25 in whole numbers).  Equal
    scores: the smaller id first.

    Document ids are whole numbers; a NULL one comes last.  Texts that are NULL
    or without terms score nothing; items without terms, and documents that
    share no term with an item, give no row.  Repeated documents and items
    count one by one.  Other columns are ignored, whatever their names.

    Every task sends its best ``k`` for each item, no more.  Items are gathered
    and sent to all tasks in portions of about ``most_item_bytes``; portions
    don't change a score, as all statistics are those of the whole corpus.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(NO_ID)).alias("id"),
                        F.col(f"`{text_column}`").cast("string").alias("text")).where("text is not null")
    items = items.select(F.col(f"`{item_column}`").alias("item_id"), F.col(f"`{item_text_column}`").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = -(-size // most_item_bytes)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = [spark.createDataFrame([], items.select(
        "item_id", F.lit(1).alias("rank"), F.lit(1).cast("long").alias("doc_id"),
        F.lit(1).cast("long").alias("score")).schema)]
    for portion in range(portions):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == portion).collect()
        known = build_items([row.text for row in own])
        if known is None:
            continue
        shared = spark.sparkContext.broadcast(known)
        counts = texts.mapInArrow(_counting(shared), "term long, number long")
        counts = dict(counts.groupBy("term").agg(F.sum("number")).collect())
        *holding, documents, terms = [counts.get(n, 0) for n in range(len(known.first) + 1)]
        weights = np.array([int(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in holding])
        ranked = texts.mapInArrow(_ranking(shared, weights, documents, terms, k), "item long, doc_id long, score long")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(n, row.item_id) for n, row in enumerate(own)],
                                      f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(ranked.join(F.broadcast(names), "item").select(
            "item_id", "rank", F.expr(f"nullif(doc_id, {NO_ID})").alias("doc_id"), "score"))
    return reduce(DataFrame.unionAll, found)
