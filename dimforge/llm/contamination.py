"""Training documents that give away items of a benchmark.

The items form a small BM25 index.  Every passage of the corpus is a query
against it, and all items above a threshold are retrieved.  As in block-max
WAND, upper bounds spare most of the work: a passage is scored against a block
of items only if the largest weights of its words, first over all items and
then over the block, add up to the threshold.  Retrieved items count as leaked
if both their question and their answer are found in the passage, by their word
sequences or, so that an edit does not hide a short part, word by word in order.

Words are compared in lower case and without punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.texts import PUNCTUATION, Rolling, blocks, keyed, mixed, restored, saved, words

#: Items of one index; a larger benchmark is searched in several passes.
INDEX_ITEMS = 20_000
#: Items that share an upper bound.
BLOCK_ITEMS = 64
K1, B = 1.2, 0.75


class Index(NamedTuple):
    terms: np.ndarray           #: sorted word names
    filter: np.ndarray          #: which 20-bit word name endings occur
    bound: np.ndarray           #: largest weight of each term
    blocks: list[tuple[np.ndarray, np.ndarray]]  #: terms of a block, and their weights by item
    parts: list[tuple[tuple[np.ndarray, np.ndarray], ...]]  #: shingles and words of each item's question and answer
    idents: list
    longest: int                #: words of the longest item


class Frequencies(NamedTuple):
    """How often words occur in a benchmark, all its items taken together."""
    items: int
    mean_words: float
    terms: np.ndarray  #: sorted word names
    df: np.ndarray     #: how many items hold each of them


def build_index(idents: list, texts: list[str | None], known: Frequencies, size: int, answer_share: float) -> Index:
    """BM25 weights, divided by what an item scores against itself."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    names, parts = [], []
    for block in blocks([batch]):
        found = words(block, lower=True, between=PUNCTUATION)
        mixed_names = mixed(found.names)
        rolling = Rolling(mixed_names)
        for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
            names.append(mixed_names[a:b])
            answer = b - max(min(size, b - a), int((b - a) * answer_share))
            cut = [(a, max(answer, min(a + size, b))), (answer, b)]
            parts.append(tuple(
                (np.unique(rolling.name(np.arange(x, max(y - size, x) + 1), np.minimum(np.arange(x, max(y - size, x) + 1) + size, y))),
                 mixed_names[x:y]) for x, y in cut))
    sizes = np.array([len(n) for n in names])
    item = np.repeat(np.arange(len(names)), sizes)
    terms, term = np.unique(np.concatenate(names), return_inverse=True)
    pair, count = np.unique(item * max(len(terms), 1) + term, return_counts=True)
    item, term = np.divmod(pair, max(len(terms), 1))
    df = known.df[np.searchsorted(known.terms, terms)]
    idf = np.log(1 + (known.items - df + 0.5) / (df + 0.5))
    weight = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[item] / max(known.mean_words, 1)))
    weight /= np.bincount(item, weight, len(names))[item]
    held = []
    for start in range(0, len(names), BLOCK_ITEMS):
        own = (item >= start) & (item < start + BLOCK_ITEMS)
        local, place = np.unique(term[own], return_inverse=True)
        table = np.zeros((len(local), min(BLOCK_ITEMS, len(names) - start)), np.float32)
        table[place, item[own] - start] = weight[own]
        held.append((local, table))
    bound = np.zeros(len(terms), np.float32)
    np.maximum.at(bound, term, weight)
    endings = np.zeros(1 << 20, bool)
    endings[terms & np.uint64((1 << 20) - 1)] = True
    return Index(terms, endings, bound, held, parts, idents, int(sizes.max(initial=1)))


def retrieved(index: Index, passage: np.ndarray, term: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float]]:
    """Passage, item and score of all pairs above the threshold.

    ``passage`` is sorted and comes with its distinct terms.
    """
    def kept(values: np.ndarray, passage: np.ndarray) -> np.ndarray:
        heads = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        return np.repeat(np.add.reduceat(values, heads) >= threshold, np.diff(np.r_[heads, len(passage)]))

    if len(passage):
        possible = kept(index.bound[term], passage)
        passage, term = passage[possible], term[possible]
    for number, (local, table) in enumerate(index.blocks):
        if not len(passage) or not len(local):
            continue
        place = np.minimum(np.searchsorted(local, term), len(local) - 1)
        known = local[place] == term
        own, place = passage[known], place[known]
        if not len(own):
            continue
        possible = kept(table.max(axis=1)[place], own)
        own, place = own[possible], place[possible]
        if not len(own):
            continue
        heads = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        scores = np.add.reduceat(table[place], heads, axis=0)
        for row, item in zip(*np.nonzero(scores >= threshold)):
            yield int(own[heads[row]]), number * BLOCK_ITEMS + int(item), float(scores[row, item])


def in_order(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the part's words that stand in the best matching place of the
    passage; each changed, missing or added word counts against it."""
    steps = np.arange(len(passage) + 1)
    edits = np.zeros(len(passage) + 1, np.int64)  # a match may begin anywhere
    for word in part:
        now = edits + 1
        now[1:] = np.minimum(now[1:], edits[:-1] + (passage != word))
        edits = np.minimum.accumulate(now - steps) + steps
    return float(len(part) - edits.min()) / max(len(part), 1)


def found_share(part: tuple[np.ndarray, np.ndarray], shingles: np.ndarray, passage: np.ndarray, overlap: float) -> float:
    """Share of the part's shingles in the passage or, if that is less than
    ``overlap``, of its words in order."""
    share = float(np.isin(part[0], shingles).mean())
    if share >= overlap or np.isin(part[1], passage).mean() < overlap:
        return share
    return max(share, in_order(part[1], passage))


def _leaks(rows: DataFrame, index: Index, size: int, threshold: float, overlap: float) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def task(batches) -> Iterator[pa.RecordBatch]:
        index = shared.value
        step = max(index.longest + index.longest // 4, 32)  # leaves room for added words
        for texts in blocks(batches):
            found = words(texts, lower=True, between=PUNCTUATION)
            names, first = mixed(found.names), found.first
            if not len(names) or not len(index.terms):
                continue
            # Passages of two steps start at every step, so an item lies whole in one of them.
            steps = np.r_[0, np.cumsum(-(-np.diff(first) // step))]
            hit = np.flatnonzero(index.filter[names & np.uint64((1 << 20) - 1)])
            term = np.minimum(np.searchsorted(index.terms, names[hit]), len(index.terms) - 1)
            known = index.terms[term] == names[hit]
            hit, term = hit[known], term[known]
            doc = np.searchsorted(first, hit, side="right") - 1
            inside = (hit - first[doc]) // step
            passage = steps[doc] + inside
            second = inside > 0
            pair = np.unique(np.r_[passage, passage[second] - 1] * len(index.terms) + np.r_[term, term[second]])
            rolling, best = Rolling(names), {}
            for p, item, score in retrieved(index, *np.divmod(pair, len(index.terms)), threshold):
                doc = int(np.searchsorted(steps, p, side="right")) - 1
                start = int(first[doc] + (p - steps[doc]) * step)
                stop = int(min(start + 2 * step, first[doc + 1]))
                at = np.arange(start, max(stop - size, start) + 1)
                shingles = rolling.name(at, np.minimum(at + size, stop))
                question, answer = (found_share(part, shingles, names[start:stop], overlap) for part in index.parts[item])
                if min(question, answer) >= overlap:
                    leak = (min(question, answer), question, answer, score, start - int(first[doc]))
                    best[doc, item] = max(best.get((doc, item), leak), leak)
            if best:
                keys = texts.rows.column("key").to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [{"key": keys[doc], "item": index.idents[item], "score": leak[3], "question_overlap": leak[1],
                      "answer_overlap": leak[2], "first_word": leak[4]} for (doc, item), leak in best.items()], schema)

    ident = pa.int64() if all(isinstance(i, int) for i in index.idents) else pa.string()
    schema = pa.schema([("key", pa.int64()), ("item", ident), ("score", pa.float64()), ("question_overlap", pa.float64()),
                        ("answer_overlap", pa.float64()), ("first_word", pa.int32())])
    kind = "long" if ident == pa.int64() else "string"
    return rows.select("key", "text").mapInArrow(
        task, f"key long, item {kind}, score double, question_overlap double, answer_overlap double, first_word int")


def item_words(items: DataFrame) -> DataFrame:
    """The distinct words (``term``) of each item, with its ``part`` and how
    often it has them (``n``)."""
    def task(batches) -> Iterator[pa.RecordBatch]:
        for texts in blocks(batches):
            found = words(texts, lower=True, between=PUNCTUATION)
            names, item = mixed(found.names), np.repeat(np.arange(texts.rows.num_rows), np.diff(found.first))
            order = np.lexsort((names, item))
            names, item = names[order], item[order]
            new = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | (item[1:] != item[:-1])][:len(names)])
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("part").take(pa.array(item[new])), pa.array(names[new].view(np.int64)),
                 pa.array(np.diff(np.r_[new, len(names)]))], ["part", "term", "n"])

    return items.select("part", "text").mapInArrow(task, "part long, term long, n long")


def _all_leaks(rows: DataFrame, benchmark: DataFrame, item_id: str, item_text: str, size: int, threshold: float,
               overlap: float, answer_share: float) -> DataFrame:
    items = benchmark.select(F.col(f"`{item_id}`").alias("item"), F.col(f"`{item_text}`").cast("string").alias("text"))
    if items.schema["item"].dataType.typeName() not in ("byte", "short", "integer", "long"):
        items = items.withColumn("item", F.col("item").cast("string"))
    items = items.where("item IS NOT NULL AND length(trim(text)) > 0")
    total = items.count()
    passes = max(1, -(-total // INDEX_ITEMS))
    items = items.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(passes)).cast("long"))
    # Weights come from the whole benchmark, so scores don't depend on the number of parts.
    terms = saved(item_words(items), "item-words")
    mean_words = (terms.agg(F.sum("n")).first()[0] or 0) / max(total, 1)
    df = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    found = None
    for part in range(passes):
        own = items.where(F.col("part") == part).toPandas()
        known = df.join(terms.where(F.col("part") == part).select("term").distinct(), "term").toPandas()
        names = known["term"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(names)
        index = build_index(own["item"].tolist(), own["text"].tolist() or [""],
                            Frequencies(total, mean_words, names[order], known["df"].to_numpy(np.int64)[order]),
                            size, answer_share)
        more = _leaks(rows, index, size, threshold, overlap)
        found = more if found is None else found.unionByName(more)
    return found


def leaked_items(docs: DataFrame, benchmark: DataFrame, size: int = 5, threshold: float = 0.4, overlap: float = 0.8,
                 answer_share: float = 0.25, id_column: str = "doc_id", text_column: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents of ``docs`` and the items of ``benchmark`` that they contain.

    The last ``answer_share`` of an item's words is its answer, the rest its
    question.  An item is retrieved by passages that reach ``threshold`` times
    the BM25 score of its own text, and leaked if of both parts at least
    ``overlap`` of the ``size``-word sequences, or of the words in order at one
    place, occur in the passage.

    Returns the document's id, ``item_id``, ``score``, ``question_overlap``,
    ``answer_overlap`` and ``first_word`` (of the passage, in words of letters
    and digits), one row for each document and item.  NULL or empty texts and
    items match nothing; rows that share an id are separate documents.
    """
    rows = docs.select(F.col(f"`{id_column}`"), F.col(f"`{text_column}`"))
    rows = keyed(rows, id_column, text_column)
    found = _all_leaks(rows, benchmark, item_id, item_text, size, threshold, overlap, answer_share)
    idents = rows.select("key", F.col(f"row.`{id_column}`").alias("ident"))
    return found.join(idents, "key").select(
        F.col("ident").alias(id_column), F.col("item").alias("item_id"), "score", "question_overlap", "answer_overlap",
        "first_word")


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  **settings) -> DataFrame:
    """``docs`` without the documents that contain an item of ``benchmark``;
    see ``leaked_items`` for what counts."""
    rows = keyed(docs, id_column, text_column)
    limits = {"item_id": "item_id", "item_text": "text", "size": 5, "threshold": 0.4, "overlap": 0.8,
              "answer_share": 0.25} | settings
    found = _all_leaks(rows, benchmark, **limits).select("key").distinct()
    return rows.join(found, "key", "left_anti").select(*restored(rows, docs.columns, text_column))
