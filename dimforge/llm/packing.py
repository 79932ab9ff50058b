"""Packing of tokenised documents into training sequences without padding.

Sequences come in several context sizes (*tiers*).  A document fills as many
of the largest windows as it can; what is left is routed to the smallest tier
that holds it, its window's gap is filled with the largest shorter pieces that
fit, and a piece is cut only when none does.  So every sequence of a task is
exactly full but its last one.  Sequences of one tier are then dealt to steps
of equal size, such that each step gets an even share of attention cost.

Tokenising and packing happen in the task that reads the documents: nothing is
exchanged, and memory holds one shelf of pieces at a time.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dimforge.llm.texts import Texts, blocks, stretches, words

TIERS = (256, 512, 1024, 2048)
#: Pieces that are fitted together.
SHELF = 4096
#: Tokens of a training step.
STEP_TOKENS = 64 * 2048
#: New words after which those unused since the last time are forgotten.
KNOWN_WORDS = 1 << 20
#: New words that the tokenizer gets at once.
ENCODED_WORDS = 4096
#: Text bytes that are encoded together.
ENCODED_BYTES = 1 << 19


class WordEncoder:
    """Ids of texts as little-endian 32-bit numbers, looked up word by word.

    For tokenizers whose tokens never span white space.  The ids of known words
    stand in one array, found by the word's name, at about 30 bytes a word.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.names = np.zeros(0, np.uint64)  # sorted; the next three go with it
        self.start = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int32)
        self.used = np.zeros(0, bool)
        self.ids = np.zeros(0, "<u4")

    def _forget(self) -> None:
        """Keep the words used since the last time."""
        kept = self.used
        self.ids = self.ids[stretches(self.start[kept], self.size[kept])]
        self.names, self.size = self.names[kept], self.size[kept]
        self.start = np.cumsum(self.size, dtype=np.int64) - self.size
        self.used = np.zeros(len(self.names), bool)

    def _learn(self, names: np.ndarray, spelt: list[str]) -> None:
        encoded = []
        for i in range(0, len(spelt), ENCODED_WORDS):
            part = self.tokenizer.encode_batch_fast(spelt[i:i + ENCODED_WORDS], add_special_tokens=False)
            encoded += [e.ids for e in part]
        size = np.fromiter(map(len, encoded), np.int32, len(encoded))
        start = len(self.ids) + np.cumsum(size, dtype=np.int64) - size
        place = np.searchsorted(self.names, names)
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(encoded), "<u4", int(size.sum()))]
        self.names, self.start = np.insert(self.names, place, names), np.insert(self.start, place, start)
        self.size, self.used = np.insert(self.size, place, size), np.insert(self.used, place, False)

    def encode(self, texts: Texts) -> list[bytes]:
        found = words(texts)
        if len(self.names) > KNOWN_WORDS:
            self._forget()
        distinct, place = np.unique(found.names, return_inverse=True)
        new = np.searchsorted(self.names, distinct) == np.searchsorted(self.names, distinct, side="right")
        if new.any():
            one = np.zeros(len(distinct), np.int64)  # a place where each word stands
            one[place] = np.arange(len(place))
            data, one = texts.data.tobytes(), one[new]
            self._learn(distinct[new], [data[a:b].decode() for a, b in zip(found.start[one].tolist(), found.stop[one].tolist())])
        at = np.searchsorted(self.names, distinct)
        self.used[at] = True
        size = self.size[at][place]
        ids = self.ids[stretches(self.start[at][place], size)].tobytes()
        ends = 4 * np.r_[0, np.cumsum(size, dtype=np.int64)][found.first]
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> WordEncoder:
    """The encoder that this Python worker keeps from task to task."""
    return WordEncoder(definition)


class Shelf:
    """Pieces waiting for a sequence, and the sequences made of them."""

    def __init__(self, tiers: tuple[int, ...], first_sequence: int, first_step: int, step_tokens: int):
        self.tiers, self.step_tokens = tiers, step_tokens
        self.sequence, self.step = first_sequence, first_step
        self.waiting: list[tuple[int, int, int]] = []  # length, document, start
        self.full: list[tuple[int, list[tuple[int, int, int]]]] = []  # tier, pieces

    def add(self, doc: int, size: int) -> None:
        longest, start = self.tiers[-1], 0
        while size - start >= longest:
            self.full.append((longest, [(longest, doc, start)]))
            start += longest
        if start < size:
            insort(self.waiting, (size - start, doc, start))

    def fit(self, last: bool) -> None:
        """Fills sequences from the longest piece down; an unfinished sequence
        goes back to wait unless this is the ``last`` call."""
        waiting = self.waiting
        while waiting:
            held = [waiting.pop()]
            tier = next(t for t in self.tiers if t >= held[0][0])
            gap = tier - held[0][0]
            while gap and waiting:
                fits = bisect_right(waiting, (gap, float("inf"), 0))
                if fits:
                    held.append(waiting.pop(fits - 1))
                else:
                    length, doc, start = waiting.pop(0)
                    held.append((gap, doc, start))
                    insort(waiting, (length - gap, doc, start + gap))
                gap -= held[-1][0]
            if gap and not last:
                self.waiting = sorted(held)
                return
            self.full.append((tier, held))

    def take(self) -> Iterator[tuple[int, int, int, int, int, int, int]]:
        """Document, start, length, sequence, offset, tier and step of each
        piece of the full sequences."""
        by_tier = defaultdict(list)
        for tier, held in self.full:
            by_tier[tier].append(held)
        self.full = []
        for tier, sequences in sorted(by_tier.items()):
            # Longer pieces attend to more tokens: dealt out to and fro by that cost.
            sequences.sort(key=lambda held: sum(p[0] ** 2 for p in held))
            steps = -(-len(sequences) * tier // self.step_tokens)
            for i, held in enumerate(sequences):
                turn, place = divmod(i, steps)
                step, offset = self.step + (place if turn % 2 == 0 else steps - 1 - place), 0
                for length, doc, start in held:
                    yield doc, start, length, self.sequence, offset, tier, step
                    offset += length
                self.sequence += 1
            self.step += steps


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``tiers[-1]`` tokens.

    A document is its text's ids and then ``end_id``.  Returns one row for each
    piece: the id column, ``start`` and ``length`` in the document,
    ``doc_tokens``, ``ids`` (binary, little-endian 32-bit), ``sequence_id``,
    ``offset`` in the sequence, ``tier`` (its context size) and ``step_id``.
    Offsets run from 0 without gaps.  Only the last sequence of a task can be
    shorter than its tier.

    A NULL or empty text is a document of one token, ``end_id``.  Rows that
    share an id are packed separately.  An empty table gives an empty one.
    The tokenizer's file is read on the driver; its tokens must not span white
    space.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    out = docs.selectExpr(f"`{id_column}`", "0L AS start", "0L AS length", "0L AS doc_tokens", "X'' AS ids",
                          "0L AS sequence_id", "0L AS offset", "0 AS tier", "0L AS step_id").schema
    ident = docs.schema[id_column]

    def task(batches) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        base = TaskContext.get().partitionId() << 36
        shelf = Shelf(tiers, base, base, step_tokens)
        held: dict[int, tuple[object, bytes]] = {}  # document number: id, ids
        count = 0

        def settled() -> pa.RecordBatch:
            rows = list(shelf.take())
            columns = [np.array(c, np.int64) for c in zip(*rows)] if rows else [np.zeros(0, np.int64)] * 7
            doc, start, length, sequence, offset, tier, step = columns
            idents = pa.array([held[d][0] for d in doc.tolist()], kind)
            ids = [held[d][1][4 * s:4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            total = np.array([len(held[d][1]) // 4 for d in doc.tolist()], np.int64)
            still = {d for _, d, _ in shelf.waiting}
            for d in [d for d in held if d not in still]:
                del held[d]
            return pa.RecordBatch.from_arrays(
                [idents, pa.array(start), pa.array(length), pa.array(total), pa.array(ids, pa.binary()),
                 pa.array(sequence), pa.array(offset), pa.array(tier.astype(np.int32)), pa.array(step)], names)

        kind = None
        for texts in blocks(batches, text_column, ENCODED_BYTES):
            kind = texts.rows.column(id_column).type
            for ident_value, ids in zip(texts.rows.column(id_column).to_pylist(), encoder.encode(texts)):
                ids += end
                held[count] = ident_value, ids
                shelf.add(count, len(ids) // 4)
                count += 1
            if len(shelf.waiting) >= SHELF:
                shelf.fit(last=False)
            if len(shelf.full) >= 512:
                yield settled()
        if kind is not None:
            shelf.fit(last=True)
            yield settled()

    names = [ident.name, *out.names[1:]]
    return docs.select(f"`{id_column}`", f"`{text_column}`").mapInArrow(task, out)
