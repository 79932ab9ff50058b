"""A probabilistic suffix tree over running text, and text scores.

A word is predicted in two steps.  Its first three bytes are predicted one by
one; the context of each is the longest suffix of the text before it, the end
of the previous word included, for which the tree has a state.  Then comes the
word itself among those that begin so: by its frequency, smoothed with the
tree's probability of the remaining bytes, which also covers new words.

A suffix gets a state if it occurs more than once and if the bytes that follow
it diverge from those that follow its own longest suffix; distributions are
smoothed with those of the shorter state.  So the tree grows with the corpus and
is never held in one place: contexts that end in the same three bytes are grown
together, apart from all others.  One pass over each *chunk* of documents gives
its distinct words and *moves* (a context and the byte after it), and each of
them is looked up and scored once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.texts import LOWER, WHITE, Texts, blocks, bounds, keyed, restored, saved, stretches

#: Longest context in bytes, the word's beginning included.
DEPTH = 5
#: Bytes that a context must precede to get a state: one alone shows no habit.
LEAST = 2
#: Bits that a state must save, for each of the bytes that can follow it.
DIVERGENCE = 4.0
#: Text bytes of a chunk.
CHUNK_BYTES = 1 << 24
#: Words that a task spells out together.
PART_WORDS = 40_000
BREAK = b" "
#: Moves that are grown together, if their contexts allow it.
GROUP_MOVES = 1 << 12

#: Bytes that are predicted across the word's beginning.
HEAD = 3
#: Stands for the previous word at a text's beginning.
START = 0x0A


def spelled(words: Sequence[bytes] | pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the words, each between two breaks, and where each begins and ends."""
    joined = pc.binary_join_element_wise(BREAK, words, BREAK, b"").cast(pa.large_binary())
    _, ends, data = joined.buffers()
    return np.frombuffer(data, np.uint8), np.frombuffer(ends, np.int64)[joined.offset:joined.offset + len(joined) + 1]


def tails(words: Sequence[bytes] | pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of the words after the first HEAD, and the break after each:
    the bytes before it (the last one lowest), how many of them count as its
    context, the byte and the word's number."""
    data, ends = spelled(words)
    start = ends[:-1]
    n = np.maximum(np.diff(ends) - 1 - HEAD, 0)
    at = stretches(start + 1 + HEAD, n)
    word = np.repeat(np.arange(len(words)), n)
    depth = np.minimum(at - start[word], DEPTH)
    padded = np.r_[np.zeros(DEPTH, np.uint8), data].astype(np.int64)
    before = np.zeros(len(at), np.int64)
    for i in range(DEPTH, 0, -1):
        before = before << 8 | padded[at + DEPTH - i]
    return before, depth, data[at].astype(np.int64), word


def read(texts: Texts) -> tuple[pa.DictionaryArray, pa.DictionaryArray, np.ndarray]:
    """The words of a block in lower case; for each of them, the last two bytes
    of the word before it and its own first HEAD, the break included, as one
    number; and each document's number of words."""
    start, stop, first = bounds(texts)
    lower = LOWER[texts.data]
    ends = np.r_[0, np.cumsum(stop - start)].astype(np.int32)
    names = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(lower[~WHITE[lower]])])
    data = np.r_[lower, np.zeros(HEAD, np.uint8)].astype(np.int64)
    one, two = (np.where(stop - start >= i, data[stop - i], 0x20) for i in (1, 2))
    out = np.r_[START, two[:-1]][:len(two)] << 8 | np.r_[START, one[:-1]][:len(one)]
    out[first[:-1][np.diff(first) > 0]] = START << 8 | START
    for i in range(HEAD):
        at = start + i
        out = out << 8 | np.where(at < stop, data[at], 0x20 * (at == stop))
    return names.dictionary_encode(), pa.array(out).dictionary_encode(), np.diff(first)


def together(parts: Sequence[pa.DictionaryArray]) -> pa.DictionaryArray:
    """What ``read`` told of several blocks, with each distinct value once."""
    return pa.chunked_array(parts).unify_dictionaries().combine_chunks()


def head_moves(key: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, bytes before, context depth and byte of each predicted first byte."""
    before = (key >> 8 * HEAD) << 8 | 0x20
    for i in range(HEAD):
        byte = key >> 8 * (HEAD - 1 - i) & 255
        rows = np.flatnonzero(byte)  # none after a break
        yield rows, before[rows], np.full(len(rows), min(HEAD + i, DEPTH)), byte[rows]
        before = before << 8 | byte


def beginning(words: Sequence[bytes] | pa.BinaryArray) -> np.ndarray:
    """The first HEAD bytes of each word and its break, as ``read`` has them."""
    data, ends = spelled(words)
    out = np.zeros(len(words), np.int64)
    for i in range(1, HEAD + 1):
        at = ends[:-1] + i
        out = out << 8 | np.where(at < ends[1:], data[np.minimum(at, len(data) - 1)], 0)
    return out


class Tree(NamedTuple):
    """For each context length, sorted: states with the log10 weight they leave
    to the shorter state, and moves (context and byte) with log10 probabilities."""
    states: list[np.ndarray]
    back: list[np.ndarray]
    moves: list[np.ndarray]
    logs: list[np.ndarray]


def _find(table: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Places of the names in the sorted table, -1 where there is none."""
    if not len(table):
        return np.full(len(names), -1)
    place = np.minimum(np.searchsorted(table, names), len(table) - 1)
    return np.where(table[place] == names, place, -1)


def log_probability(tree: Tree, before: np.ndarray, depth: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """log10 probability of each byte after its context, from the longest state."""
    out, left = np.zeros(len(before)), np.arange(len(before))
    for length in range(len(tree.states) - 1, -1, -1):
        deep = depth[left] >= length
        rows = left[deep]
        context = before[rows] & ((1 << 8 * length) - 1)
        hit = _find(tree.moves[length], context << 8 | byte[rows])
        out[rows[hit >= 0]] += tree.logs[length][hit[hit >= 0]]
        rows, context = rows[hit < 0], context[hit < 0]
        state = _find(tree.states[length], context)
        out[rows[state >= 0]] += tree.back[length][state[state >= 0]]
        left = np.r_[left[~deep], rows]
    out[left] -= np.log10(256)  # bytes never seen: all alike
    return out


def grow(length: np.ndarray, move: np.ndarray, n: np.ndarray, shorter: Tree = Tree([], [], [], []),
         depth: int = DEPTH) -> Tree:
    """The tree for counted moves, built from the shortest contexts up to
    ``depth`` bytes, or on from a tree of ``shorter`` ones."""
    tree = Tree(*map(list, shorter))
    for size in range(len(tree.states), depth + 1):
        own = length == size
        order = np.argsort(move[own])
        moves, counts = move[own][order], n[own][order].astype(float)
        context = moves >> 8
        heads = np.flatnonzero(np.r_[True, context[1:] != context[:-1]][:len(context)])
        kinds = np.diff(np.r_[heads, len(context)])
        total = np.add.reduceat(counts, heads) if len(heads) else np.zeros(0)
        known = log_probability(tree, context, np.full(len(context), size - 1), moves & 255)
        saving = counts * (np.log2(counts / np.repeat(total, kinds)) - known * np.log2(10))
        keep = np.add.reduceat(saving, heads) > DIVERGENCE * kinds if len(heads) else np.zeros(0, bool)
        keep &= total >= LEAST
        # Witten-Bell: the more kinds of bytes follow, the more weight the shorter state has.
        logs = np.log10((counts + np.repeat(kinds, kinds) * 10 ** known) / np.repeat(total + kinds, kinds))
        held = np.repeat(keep, kinds)
        tree.states.append(context[heads][keep])
        tree.back.append(np.log10(kinds / (total + kinds))[keep])
        tree.moves.append(moves[held])
        tree.logs.append(logs[held])
    return tree


def named(before: np.ndarray, depth: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """One number for each move: context length, context and byte."""
    return depth << 8 * (DEPTH + 1) | (before & ((1 << 8 * depth) - 1)) << 8 | byte


def summed(names: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct names, sorted, with the sum of their counts."""
    coded = pa.array(names).dictionary_encode()
    names = coded.dictionary.to_numpy()
    order = np.argsort(names)
    return names[order], np.bincount(coded.indices.to_numpy(), n, len(names)).astype(np.int64)[order]


def move_scores(moves: DataFrame, size: int) -> DataFrame:
    """log10 probability (``log``) of each distinct ``move`` in a suffix tree of
    them all.

    ``seen`` counts them in the training texts and may be 0; ``size`` is the
    number of moves.  All have contexts of at least HEAD bytes.  Only states of
    fewer bytes are gathered, at most one row for each HEAD bytes of text.
    """
    ends = (F.col("move").bitwiseAND((1 << 8 * HEAD) - 1)).alias("end")
    short = moves.where("seen > 0").groupBy(ends).agg(F.sum("seen").alias("n")).toPandas()
    move, n = short["end"].to_numpy(np.int64), short["n"].to_numpy(np.int64)
    lengths = [summed(move & ((1 << 8 * (k + 1)) - 1), n) for k in range(HEAD)]
    shared = moves.sparkSession.sparkContext.broadcast(grow(
        np.repeat(np.arange(HEAD), [len(m) for m, _ in lengths]), *map(np.concatenate, zip(*lengths)), depth=HEAD - 1))

    def score(rows: pa.Table) -> pa.Table:
        move, n = rows.column("move").to_numpy(), rows.column("seen").to_numpy()
        depth = move >> 8 * (DEPTH + 1)
        lengths = []
        for k in range(HEAD, DEPTH + 1):
            own = (depth >= k) & (n > 0)
            lengths.append(summed(move[own] & ((1 << 8 * (k + 1)) - 1), n[own]))
        tree = grow(np.repeat(np.arange(HEAD, DEPTH + 1), [len(m) for m, _ in lengths]),
                    *map(np.concatenate, zip(*lengths)), shorter=shared.value)
        context = move >> 8 & ((1 << 8 * DEPTH) - 1)
        return pa.table({"move": move, "log": log_probability(tree, context, depth, move & 255)})

    context = F.shiftright("move", 8).bitwiseAND((1 << 8 * HEAD) - 1)
    group = F.pmod(F.xxhash64(context), F.lit(1 + size // GROUP_MOVES)).alias("part")
    return moves.select("move", "seen", group).groupBy("part").applyInArrow(
        score, "move long, log double")


def _chunked(rows: DataFrame, train: str) -> DataFrame:
    """Documents with the number of the chunk they are read in, written once."""
    def task(batches) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        for texts in blocks(batches, most=CHUNK_BYTES):
            chunk = pa.array([next(numbers)] * texts.rows.num_rows)
            yield pa.RecordBatch.from_arrays([*texts.rows.columns, chunk], [*texts.rows.schema.names, "chunk"])

    flagged = rows.select("key", "text", F.coalesce(F.col(f"row.`{train}`"), F.lit(False)).alias("train"))
    return saved(flagged.mapInArrow(task, "key long, text string, train boolean, chunk long"), "chunks")


def _chunk_parts(chunks: DataFrame) -> DataFrame:
    """Distinct words and moves of each chunk, in rows of their own, and how
    often training texts there have them."""
    def told(chunk: int, found: list, seen: list, begun: list, trained: list) -> Iterator[pa.RecordBatch]:
        keys, often = summed(np.concatenate(begun), np.concatenate(trained))
        coded = pa.chunked_array(found).dictionary_encode().combine_chunks()
        names = coded.dictionary
        n = np.bincount(coded.indices.to_numpy(), np.concatenate(seen), len(names)).astype(np.int64)
        moves, counts = [], []
        for rows, before, depth, byte in head_moves(keys):
            moves.append(named(before, depth, byte))
            counts.append(often[rows])
        for start in range(0, len(names), PART_WORDS):
            before, depth, byte, word = tails(names[start:start + PART_WORDS])
            own, often = summed(named(before, depth, byte), n[start + word])
            moves.append(own)
            counts.append(often)
        moves, counts = summed(np.concatenate(moves), np.concatenate(counts))
        pa.default_memory_pool().release_unused()  # else the worker keeps it beside the next chunk
        columns = ["chunk", "word", "move", "n"]
        yield pa.RecordBatch.from_arrays([pa.array([chunk] * len(names), pa.int64()), names,
                                          pa.nulls(len(names), pa.int64()), pa.array(n)], columns)
        yield pa.RecordBatch.from_arrays([pa.array([chunk] * len(moves), pa.int64()), pa.nulls(len(moves), pa.binary()),
                                          pa.array(moves), pa.array(counts)], columns)

    def task(batches) -> Iterator[pa.RecordBatch]:
        now, held = None, ([], [], [], [])
        for batch in batches:
            chunk = batch.column("chunk").to_numpy()
            first = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1]][:len(chunk)]).tolist()
            for a, b in zip(first, [*first[1:], len(chunk)]):
                if chunk[a] != now:
                    if held[0]:
                        yield from told(now, *held)
                    now, held = int(chunk[a]), ([], [], [], [])
                for texts in blocks([batch.slice(a, b - a)]):
                    names, head, sizes = read(texts)
                    train = np.repeat(texts.rows.column("train").to_numpy(zero_copy_only=False), sizes)
                    if len(names):
                        own = [np.bincount(c.indices.to_numpy(), train, len(c.dictionary)) for c in (names, head)]
                        for parts, part in zip(held, (names.dictionary, own[0], head.dictionary.to_numpy(), own[1])):
                            parts.append(part)
        if held[0]:
            yield from told(now, *held)

    return chunks.select("text", "train", "chunk").mapInArrow(task, "chunk long, word binary, move long, n long")


class Scorer(NamedTuple):
    moves: pa.Array      #: distinct
    logs: np.ndarray     #: their log10 probabilities
    begins: np.ndarray   #: word beginnings, sorted
    seen: np.ndarray     #: how many training words begin so
    kinds: np.ndarray    #: how many distinct ones

    def of_moves(self, names: np.ndarray) -> np.ndarray:
        return self.logs[pc.index_in(pa.array(names), value_set=self.moves).to_numpy()]

    def of_words(self, words: pa.BinaryArray, seen: np.ndarray) -> np.ndarray:
        """log10 probability of each word among those with its beginning."""
        before, depth, byte, word = tails(words)
        spelled = np.bincount(word, self.of_moves(named(before, depth, byte)), len(words))
        place = _find(self.begins, beginning(words))
        known = place >= 0
        kinds = np.where(known, self.kinds[place] if len(self.kinds) else 0, 1)
        total = np.where(known, self.seen[place] if len(self.seen) else 0, 0)
        short = pc.binary_length(words).to_numpy() < HEAD  # the beginning tells all
        return np.where(short, 0, np.log10((seen + kinds * 10 ** spelled) / (total + kinds)))

    def of_heads(self, key: np.ndarray) -> np.ndarray:
        """log10 probability of each word beginning after the word before it."""
        out = np.zeros(len(key))
        for rows, before, depth, byte in head_moves(key):
            out[rows] += self.of_moves(named(before, depth, byte))
        return out


def score_texts(docs: DataFrame, train_column: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the log10 probability of every text.

    Learns from the texts whose boolean ``train_column`` is true.  A-Z count as
    lower case; a text is its words and one end.  Returns the columns of
    ``docs``, then ``n_tokens`` and ``n_known`` (tokens that training texts
    have), ``train_tokens``, ``base_score`` (single-token frequencies with 0.1
    added) and ``score`` (the suffix tree).  NULL and empty texts are one end.
    Without any training text all tokens are unknown.  Rows that share an id
    are scored separately; an empty table gives an empty one.
    """
    rows = keyed(docs, id_column, text_column)
    chunks = _chunked(rows, train_column)
    # One sort serves both columns; most rows differ in its first number.
    name = F.coalesce("move", F.xxhash64("word"))
    alike = Window.partitionBy(name, "word", "move").orderBy("chunk")
    every = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lexicon = saved(_chunk_parts(chunks).select(
        "chunk", "word", "move", F.sum("n").over(every).alias("seen"),
        (F.row_number().over(alike) == 1).alias("once")), "lexicon")
    vocabulary = lexicon.where("once AND word IS NOT NULL AND seen > 0")
    kinds, tokens = vocabulary.agg(F.count(F.lit(1)), F.coalesce(F.sum("seen"), F.lit(0))).first()
    moves = lexicon.where("once AND move IS NOT NULL").select("move", "seen")
    logs = move_scores(moves, moves.count())
    ends = chunks.where("train").count()
    total, kinds = tokens + ends, kinds + (ends > 0)
    # At most one row for each three-byte beginning.
    first = (vocabulary.select(F.rpad(F.substring(F.concat("word", F.lit(BREAK)), 1, HEAD), HEAD, b"\0").alias("begins"), "seen")
             .groupBy("begins").agg(F.sum("seen").alias("seen"), F.count(F.lit(1)).alias("kinds")).toPandas())
    begins = np.array([int.from_bytes(bytes(b), "big") for b in first["begins"]], np.int64)
    order = np.argsort(begins)
    shared = docs.sparkSession.sparkContext.broadcast(
        (begins[order], first["seen"].to_numpy()[order], first["kinds"].to_numpy()[order]))
    going, ending = np.log10((tokens + 0.5) / (total + 1)), np.log10((ends + 0.5) / (total + 1))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        moves = known.select(["move", "log"]).filter(pc.is_valid(known.column("move"))).combine_chunks()
        scorer = Scorer(pa.array(moves.column("move").to_numpy()), moves.column("log").to_numpy(), *shared.value)
        known = known.select(["word", "seen"]).filter(pc.is_valid(known.column("word")))
        names = pa.concat_arrays(known.column("word").chunks or [pa.array([], pa.binary())])
        seen = known.column("seen").to_numpy()
        base = np.log10((np.r_[seen, ends] + 0.1) / (total + 0.1 * (kinds + 1)))
        own = np.zeros(len(names))
        for start in range(0, len(names), PART_WORDS):
            part = slice(start, start + PART_WORDS)
            own[part] = scorer.of_words(names[part], seen[part]) + going
        found, head, sizes = zip(*map(read, blocks(texts.to_batches())))
        found, head = together(found), together(head)
        at = pc.index_in(found.dictionary, value_set=names).to_numpy()[found.indices.to_numpy()]
        head = scorer.of_heads(head.dictionary.to_numpy())[head.indices.to_numpy()]
        stops = np.cumsum(np.concatenate(sizes)).tolist()
        out = []
        for a, b in zip([0, *stops], stops):
            word = at[a:b]
            out.append((b - a + 1, int((seen[word] > 0).sum()) + (ends > 0), float(base[word].sum() + base[-1]),
                        float(own[word].sum() + head[a:b].sum() + ending)))
        pa.default_memory_pool().release_unused()
        n, n_known, base_score, full = zip(*out)
        return pa.table({"key": texts.column("key"), "n_tokens": pa.array(n, pa.int64()),
                         "n_known": pa.array(n_known, pa.int64()), "base_score": pa.array(base_score, pa.float64()),
                         "score": pa.array(full, pa.float64())})

    # Written, so that what the join exchanged is gone before texts are.
    told = saved(lexicon.where("move IS NOT NULL").select("chunk", "move").join(
        logs.select("move", F.col("log").cast("float").alias("log")), "move"), "move-scores")
    known = lexicon.where("word IS NOT NULL").select("chunk", "word", "seen").unionByName(told, allowMissingColumns=True)
    scored = (chunks.select("key", "text", "chunk").groupBy("chunk").cogroup(known.groupBy("chunk"))
              .applyInArrow(score, "key long, n_tokens long, n_known long, base_score double, score double"))
    made = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    named = [c for c in docs.columns if c not in made]
    return (rows.join(scored.withColumn("train_tokens", F.lit(total).cast("long")), "key")
            .select(*restored(rows, named, text_column), *made))
