"""Vector codes, source mixes and ranked search against plain versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm.mixing import cycled_weights, mix_sources, repetitions
from dimforge.llm.ranked_search import ranked_documents
from dimforge.llm.vector_codes import compress_vectors

VECTORS = "vec_id long, embedding array<float>, codes string, row int"


def plain_codes(vectors, parts, entries, rounds):
    """Every part compared with every entry."""
    values = [[math.floor(256 * float(np.float32(x))) for x in v] for _, v in vectors]
    width = len(values[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in values]
    first = sorted(range(len(vectors)), key=lambda i: (vectors[i][0] is None, vectors[i][0] or 0, values[i]))[:entries]
    books = [[cut[i][p] for i in first] for p in range(parts)]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    for turn in range(rounds + 1):
        codes = [[min(range(len(books[p])), key=lambda e: (distance(v[p], books[p][e]), e)) for p in range(parts)]
                 for v in cut]
        if turn < rounds:
            for p in range(parts):
                members = defaultdict(list)
                for v, code in zip(cut, codes):
                    members[code[p]].append(v[p])
                for e, own in members.items():
                    books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    errors = [sum(distance(v[p], books[p][code[p]]) for p in range(parts)) for v, code in zip(cut, codes)]
    return codes, errors, ",".join(str(x) for book in books for entry in book for x in entry)


@pytest.mark.parametrize("spread", [0.004, 1.0])  # many ties, and few
def test_vector_codes(spark, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, spread, (9, 12))
    vectors = [(int(i) if i else None, (centres[i % 9] + rng.normal(0, spread / 5, 12)).astype(np.float32).tolist())
               for i in rng.permutation(300)]
    vectors += [(5, vectors[0][1]), (5, vectors[0][1]), (1000, [0.0] * 12)]
    unusable = [(-1, None), (-2, []), (-3, [None] * 12), (-4, [float("nan")] * 12), (-5, [float("-inf")] + [1.0] * 11)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors + unusable], VECTORS).repartition(4)
    coded, books = compress_vectors(table, parts=4, entries=20, rounds=2)
    codes, errors, text = plain_codes(vectors, 4, 20, 2)
    got = Counter((r.row.vec_id, tuple(r.codes), r.error) for r in coded.collect())
    assert got == Counter((i, tuple(c), e) for (i, _), c, e in zip(vectors, codes, errors))
    assert books.sha256() == hashlib.sha256(text.encode()).hexdigest()
    assert coded.select("row.*").columns == ["vec_id", "codes", "row"]


def test_vector_codes_of_odd_tables(spark):
    coded, books = compress_vectors(spark.createDataFrame([], VECTORS))
    assert coded.count() == 0 and books.entries.size == 0
    coded, _ = compress_vectors(spark.createDataFrame([(1, [0.5] * 32, "", 0)], VECTORS))
    assert [(r.codes, r.error) for r in coded.collect()] == [([0] * 16, 0)]
    for wrong in ([[1.0] * 16, [1.0] * 32], [[1.0] * 17], [[1e30] * 16]):
        with pytest.raises(ValueError):
            compress_vectors(spark.createDataFrame([(1, v, "", 0) for v in wrong], VECTORS))


def mixed_rows(docs, **options):
    return mix_sources(docs, cycled_weights(docs), **options)


def test_mix(spark):
    rng = random.Random(4)
    rows = [(i, " \t".join(["wörd"] * rng.randint(0, 60)), rng.choice(["a"] * 9 + ["é", "Z", "zz", None]), 1, 2)
            for i in range(900)]
    rows += [(2000, "long " * 30000, "huge", 1, 2), (2001, None, "a", 1, 2), (2002, " \n", None, 1, 2),
             (2003, None, "empty", 1, 2), (7, "same id", "a", 1, 2), (None, "no id", "a", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, taken int").repartition(5)
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    # Shared out in turns: whoever is above the cap stays there.
    capped = set()
    while True:
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in capped)) / sum(weights[s] for s in names if s not in capped)
        more = {s for s in names if s not in capped and level * weights[s] > 3 * sizes[s]}
        if not more:
            break
        capped |= more
    done = mixed_rows(docs).collect()
    taken = Counter()
    assert len(done) == len(rows)
    for r in done:
        want = 3 * sizes[r.row.source] if r.row.source in capped else level * weights[r.row.source]
        assert r.target == pytest.approx(want) and r.source_size == sizes[r.row.source]
        assert r["size"] == len((r.row.text or "").split())
        assert r.taken == r.repeats * r["size"] + r.extra <= 3 * r["size"] and 0 <= r.extra <= r["size"]
        taken[r.row.source] += r.taken
    for source in names:  # rows with one id may each round down
        assert abs(taken[source] - next(r.target for r in done if r.row.source == source)) <= 1.5
    assert sorted(map(str, mixed_rows(docs.repartition(2)).collect())) == sorted(map(str, done))
    assert sorted(map(str, mixed_rows(docs, seed=12).collect())) != sorted(map(str, done))
    words = Counter()
    for r in repetitions(mixed_rows(docs)).collect():
        words[r.row.source] += len(r.text.split())
    assert words == +taken


def test_mix_of_tables_without_words(spark):
    ddl = "doc_id long, text string, source string"
    assert mixed_rows(spark.createDataFrame([], ddl)).count() == 0
    done = mixed_rows(spark.createDataFrame([(1, None, "a"), (2, "", None)], ddl)).collect()
    assert {(r.row.doc_id, r.source_size, r.target, r.taken) for r in done} == {(1, 0, 0.0, 0), (2, 0, 0.0, 0)}


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs, items, k):
    own = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if terms(t)]
    total = sum(n for *_, n in own)
    holding = Counter(term for _, counts, _ in own for term in counts)
    out = Counter()
    for item, text in items:
        scored = []
        for ident, counts, n in own:
            m = 25 + 75 * n * len(own) // total
            score = sum(int(1000 * math.log((2 * len(own) + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if t in counts)
            if score:
                scored.append((-score, ident is None, ident or 0))
        for rank, (score, missing, ident) in enumerate(sorted(scored)[:k], 1):
            out[item, rank, None if missing else ident, -score] += 1
    return out


@pytest.mark.parametrize("portion", [8 << 20, 60])
def test_ranked_documents(spark, portion):
    rng = random.Random(6)
    common = ["the", "Été", "naïve", "x", "7", "été", "ÉTÉ", "a-b", "don't", "日本", "ka\x00ro", "tail end"]
    words = common + [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 50)))) for i in range(250)]
    docs += [(400 + i, docs[3][1]) for i in range(30)] + [(9, docs[3][1]), (None, docs[3][1]), (500, None), (501, ""),
                                                         (502, " ... "), (503, "the " * 9000), (504, "the"), (505, "then")]
    items = [(i, " ".join(rng.choices(words, k=9))) for i in range(12)]
    items += [(20, docs[3][1]), (20, docs[3][1]), (21, None), (22, "?!"), (23, "absent"), (None, "the THE the"), (24, "w1")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, score string, item_id int")
    asked = spark.createDataFrame([(i, t, 3) for i, t in items], "item_id long, text string, rank int")
    found = ranked_documents(table.repartition(6), asked, most_item_bytes=portion)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == plain_ranks(docs, items, 10)


def test_ranked_documents_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_documents(docs.where("false"), items).count() == 0
    assert ranked_documents(docs, items.where("false")).count() == 0
    assert ranked_documents(docs, items.select("item_id", F.lit("?").alias("text"))).count() == 0
    assert ranked_documents(docs, items).count() == 1
