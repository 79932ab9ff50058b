"""Language of texts and of the spans within them.

A word's script, found from ranges of code points, leaves only the languages
that are written in it.  Each word is scored for those by the naive Bayes log
odds of its byte strings of length 2 to 4, word ends included.  A Viterbi
search then labels the words of a document so that the scores less a penalty
for every switch are largest, which gives spans of one language each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.texts import BYTE_NAMES, LOWER, Texts, blocks, restored, stretches, words

#: First code point of each range, and the script of its letters; Latin to begin with.
SCRIPT_RANGES = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0B80, "Tamil"), (0x0E00, "Thai"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x3040, "Kana"),
    (0x3400, "Han"), (0xAC00, "Hangul"), (0xF900, "Han"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"),
)
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_RANGES))
#: Byte strings are counted under this many names.
BUCKETS = 1 << 16
LENGTHS = (2, 3, 4)
#: Text bytes labelled together; each takes up to 150 bytes of memory.
LABELLED_BYTES = 1 << 19
#: Log odds that a change of language costs.
SWITCH = 12.0


@lru_cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


class Scored(NamedTuple):
    """Byte-string names of a block, and its words with letters."""
    grams: list[np.ndarray]
    start: np.ndarray
    stop: np.ndarray
    script: np.ndarray
    first: np.ndarray


def measured(texts: Texts) -> Scored:
    found = words(texts)
    data = np.r_[LOWER[texts.data], np.zeros(4, np.uint8)]
    # Letters and scripts: ASCII bytes directly, other characters from their code points.
    letter = (data >= 97) & (data <= 122)
    script = np.zeros(len(data), np.int8)
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        one, two, three, four = (data[lead + i].astype(np.int64) for i in range(4))
        point = np.where(one < 0xE0, (one & 31) << 6 | two & 63,
                         np.where(one < 0xF0, (one & 15) << 12 | (two & 63) << 6 | three & 63,
                                  (one & 7) << 18 | (two & 63) << 12 | (three & 63) << 6 | four & 63))
        letter[lead] = _letters()[np.minimum(point, 0x10FFFF)]
        ranges = np.array([a for a, _ in SCRIPT_RANGES])
        names = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES], np.int8)
        script[lead] = np.where(letter[lead], names[np.searchsorted(ranges, point, side="right") - 1], 0)
    count = np.r_[0, np.cumsum(letter)]
    spelt = count[found.stop] > count[found.start]
    start, stop = found.start[spelt], found.stop[spelt]
    by_word = np.maximum.reduceat(script, start) if len(start) else np.zeros(0, np.int8)
    first = np.r_[0, np.cumsum(spelt)][found.first]
    # Byte strings from the byte before a word, taken as a space, to the one after it.
    names = BYTE_NAMES[data]
    grams, total = [], names
    for n in range(2, max(LENGTHS) + 1):
        total = total[:-1] * np.uint64(0x9E3779B97F4A7C15) + names[n - 1:]
        if n in LENGTHS:
            grams.append((total >> np.uint64(48)).astype(np.int32) & (BUCKETS - 1))
    return Scored(grams, start, stop, by_word, first)


class Model(NamedTuple):
    languages: list[str]
    #: Log odds by string length, language and name.
    odds: np.ndarray
    #: Whether a language uses a script.
    written: np.ndarray


def learn(labelled: DataFrame, label_column: str = "lang", text_column: str = "text",
          id_column: str = "doc_id", docs_per_language: int = 4000) -> Model:
    """Counts byte strings by language over a bounded sample of labelled texts.

    About ``docs_per_language`` texts of each language are used, picked by a
    hash of text and id (if there is one), so that copies don't all come or all stay out; the fit costs the same for any corpus.  The counts,
    at most three times 65,536 for each language, are gathered on the driver.
    """
    drawn_by = [F.col(f"`{c}`") for c in (text_column, id_column) if c in labelled.columns]
    rows = labelled.select(F.col(f"`{label_column}`").alias("lang"), F.col(f"`{text_column}`").alias("text"),
                           F.xxhash64(*drawn_by).alias("draw"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((len(LENGTHS), 0, BUCKETS), np.float32), np.zeros((len(SCRIPTS), 0), bool))
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, docs_per_language / sizes[lang])])
    picked = rows.where(F.pmod("draw", F.lit(1_000_000)) < F.element_at(shares, F.col("lang")) * 1_000_000)
    picked = picked.select("lang", "text")

    def task(batches) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for texts in blocks(batches, most=LABELLED_BYTES):
            scored = measured(texts)
            for i, lang in enumerate(texts.rows.column("lang").to_pylist()):
                own = slice(scored.first[i], scored.first[i + 1])
                at = stretches(scored.start[own], scored.stop[own] - scored.start[own])
                counts = total.setdefault(lang, np.zeros(len(LENGTHS) * BUCKETS + len(SCRIPTS), np.int64))
                for k, grams in enumerate(scored.grams):
                    np.add.at(counts, k * BUCKETS + grams[at], 1)
                np.add.at(counts, len(LENGTHS) * BUCKETS + scored.script[own].astype(np.int64), 1)
        for lang, counts in total.items():
            slot = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slot)), pa.array(slot.astype(np.int32)), pa.array(counts[slot])],
                ["lang", "slot", "n"])

    summed = (picked.mapInArrow(task, "lang string, slot int, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((len(languages), len(LENGTHS) * BUCKETS + len(SCRIPTS)))
    place = {lang: i for i, lang in enumerate(languages)}
    counts[summed["lang"].map(place).to_numpy(int), summed["slot"].to_numpy(int)] = summed["n"]
    grams = counts[:, :len(LENGTHS) * BUCKETS].reshape(len(languages), len(LENGTHS), BUCKETS) + 0.5
    logs = np.log(grams / grams.sum(axis=2, keepdims=True))
    scripts = counts[:, len(LENGTHS) * BUCKETS:]
    written = (scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)).T
    return Model(languages, (logs - logs.mean(axis=0)).transpose(1, 0, 2).astype(np.float32), written)


def best_labels(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Label of each word on the best path of its document.

    ``scores`` is words by labels, ``first`` the first word of each document.
    All documents of the block take their next step together.
    """
    n, labels = scores.shape
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), side="right")
    came = np.zeros((n, labels), np.uint8)
    stay = np.arange(labels, dtype=np.uint8)
    total = np.zeros((len(sizes), labels), np.float32)
    for step, k in enumerate(active.tolist()):
        at, now = begin[:k] + step, total[:k]
        top = now.argmax(axis=1)
        other = now[np.arange(k), top][:, None] - np.float32(switch)
        came[at] = np.where(now >= other, stay, top[:, None])
        # Only differences count: less the best, the sums keep their precision.
        total[:k] = np.maximum(now, other) - other + scores[at]
    out = np.zeros(n, np.int64)
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        k = active[step]
        at = begin[:k] + step
        out[at] = state[:k]
        state[:k] = came[at, state[:k]]
    return out


def label_languages(docs: DataFrame, model: Model, switch: float = SWITCH, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``docs`` with the language of every text.

    Returns the columns of ``docs``, then ``lang_pred`` (the language of most
    of the text's letters-bearing bytes, ties to the first in the alphabet),
    ``lang_score`` (its share of them, 0 to 1) and ``lang_spans``, an array of
    ``start, length, lang`` with byte positions in the UTF-8 text.

    A text that is NULL or has no letter is ``und`` with score 0 and no spans,
    and so is every text if the model knows no language.  Documents are judged
    one by one, so repeated ids don't matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    made = ["lang_pred", "lang_score", "lang_spans"]
    kept = [c for c in docs.columns if c not in made]
    rest = [F.col(f"`{c}`") for c in kept if c != text_column]
    packed = docs.select(F.struct(*rest, F.lit(0).alias("__text")).alias("row"),
                         F.col(f"`{text_column}`").cast("string").alias("text"))
    span = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("lang", pa.string())])

    def task(batches) -> Iterator[pa.RecordBatch]:
        languages, odds, written = shared.value
        for texts in blocks(batches, most=LABELLED_BYTES):
            size, passed = len(texts.offsets) - 1, [texts.rows.column("row"), texts.rows.column("text")]
            scored = measured(texts)
            n = len(scored.start) if languages else 0
            if not n:
                yield pa.RecordBatch.from_arrays(
                    [*passed, pa.array(["und"] * size), pa.array(np.zeros(size)),
                     pa.array([[]] * size, pa.list_(span))], ["row", "text", *made])
                continue
            scores = np.zeros((n, len(languages)), np.float32)
            edges = np.c_[scored.start, scored.stop].ravel()
            for k, grams in enumerate(scored.grams):
                for i in range(len(languages)):
                    scores[:, i] += np.add.reduceat(odds[k, i][grams], edges[:-1])[::2]
            fits = written[scored.script]
            scores[~fits & fits.any(axis=1, keepdims=True)] = -1e4
            label = best_labels(scores, scored.first, switch)
            doc = np.repeat(np.arange(size), np.diff(scored.first))
            weight = np.bincount(doc * len(languages) + label, scored.stop - scored.start,
                                 size * len(languages)).reshape(size, -1)
            total, best = weight.sum(axis=1), weight.argmax(axis=1)
            heads = np.flatnonzero(np.r_[True, (label[1:] != label[:-1]) | (doc[1:] != doc[:-1])])
            tails = np.r_[heads[1:], n] - 1
            begin = scored.start[heads]
            spans = pa.StructArray.from_arrays(
                [pa.array((begin - texts.offsets[doc[heads]]).astype(np.int32)),
                 pa.array((scored.stop[tails] - begin).astype(np.int32)),
                 pa.array(np.array(languages, object)[label[heads]], pa.string())], fields=list(span))
            names = np.where(total > 0, np.array(languages, object)[best], "und")
            yield pa.RecordBatch.from_arrays(
                [*passed, pa.array(names, pa.string()),
                 pa.array(weight.max(axis=1) / np.maximum(total, 1)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[heads], np.arange(size + 1)).astype(np.int32)),
                                          spans)], ["row", "text", *made])

    schema = packed.selectExpr("row", "text", "'' AS lang_pred", "0D AS lang_score",
                               "array(struct(0 AS start, 0 AS length, '' AS lang)) AS lang_spans").schema
    return packed.mapInArrow(task, schema).select(*restored(docs, kept, text_column), *made)
