"""Text operators against brute force over small rows made up for these tests."""

from __future__ import annotations

import os
import random
import sys
import zlib
from collections import Counter

import numpy as np
import pytest

from dimforge.llm import byte_repeats, contamination, extraction, language, licenses, near_copies, neighbours
from dimforge.llm import packing, substrings, suffix_model

rng = random.Random(5)
WORDS = [a + b for a in ("ka", "mo", "ti", "re", "su", "lo") for b in ("n", "ra", "vel", "", "dis")]


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, shared passages, runs of one word, other scripts, odd white space,
    NULL and empty texts, repeated and missing ids."""
    base, passage = prose(150), prose(40)
    out = [(i, prose(rng.randint(1, 120))) for i in range(25)]
    out += [(100 + i, base.replace("kan", "kan" if i % 3 else "kon", i)) for i in range(9)]
    out += [(200 + i, f"{prose(30)}\n{passage}\t {prose(i * 9)}") for i in range(6)]
    out += [(300, "hum " * 90), (301, "hum " * 60 + prose(5)), (302, "été  " + passage), (303, None), (304, ""),
            (305, " \x0b\x0c\r\n"), (306, "12 34"), (307, base), (307, base), (None, passage), (None, None)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns named like those that the operators make."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows],
                                 "doc_id long, text string, key int, row string").repartition(3)


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))


def test_repeated_sequences(docs, rows):
    seen, want = set(), Counter()
    for ident, text in in_order([r for r in rows if r[0] is not None and r[0] != 307] + [(307, rows[-4][1])] * 2):
        own = (text or "").encode().split()
        gone = np.zeros(len(own), bool)
        for i in range(len(own) - 19):
            window = tuple(own[i:i + 20])
            gone[i:i + 20] |= window in seen
            seen.add(window)
        kept = b" ".join(w for w, g in zip(own, gone) if not g).decode()
        want[ident, kept, len(own), int(gone.sum())] += 1
    done = substrings.remove_repeated_sequences(docs.where("doc_id is not null"))
    assert done.columns == [*docs.columns, "n_words", "n_removed"]
    assert Counter(map(tuple, done.select("doc_id", "text", "n_words", "n_removed").collect())) == want


@pytest.mark.parametrize("group_rows", [1 << 16, 1])
def test_repeated_bytes(docs, rows, group_rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    count = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    want = Counter()
    for ident, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if count[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        want[ident, bytes(np.frombuffer(text, np.uint8)[~gone]), len(text), int(gone.sum()), runs] += 1
    done = byte_repeats.remove_repeated_bytes(docs, group_rows=group_rows)
    got = done.selectExpr("doc_id", "kept", "n_bytes", "n_removed", "size(removed)").collect()
    assert Counter((r[0], bytes(r[1]), *r[2:]) for r in got) == want


def test_near_copies(docs, rows):
    rows = in_order(rows)
    sets = []
    for _, text in rows:
        own = (text or "").encode().lower().split()
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    done = near_copies.near_copy_groups(docs)
    want = Counter((rows[i][0], len(sets[i]), rows[group[i]][0]) for i in range(len(rows)))
    assert Counter(map(tuple, done.select("doc_id", "n_shingles", "component_id").collect())) == want
    assert done.where("is_first").count() == len(set(group))


def test_packing(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    done = packing.pack_documents(docs, path, tiers=(16, 32, 64)).toPandas()
    tokens = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    assert done.length.sum() == tokens
    by_sequence = done.sort_values("offset").groupby("sequence_id")
    assert all((g.offset == g.length.cumsum() - g.length).all() and g.length.sum() <= 64 for _, g in by_sequence)
    assert (by_sequence.length.sum() < by_sequence.tier.first()).sum() <= 3  # one a task
    own = done[done.doc_id == 302].sort_values("start")
    ids = np.array(tokenizer.encode(dict(rows)[302], add_special_tokens=False).ids + [1], "<u4").tobytes()
    assert zlib.crc32(b"".join(map(bytes, own.ids))) == zlib.crc32(ids)


def test_ids_stay_right_when_words_are_forgotten(monkeypatch):
    import pyarrow as pa
    from tokenizers import Tokenizer
    from dimforge.llm.texts import blocks
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    monkeypatch.setattr(packing, "KNOWN_WORDS", 8)
    whole, encoder = Tokenizer.from_str(definition), packing.WordEncoder(definition)
    texts = [prose(30), None, "", " \t", "καλημέρα κόσμε " * 9, prose(60)[90:], prose(30)] * 3
    for block in blocks([pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])], most=200):
        for text, ids in zip(block.rows.column("text").to_pylist(), encoder.encode(block)):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids
    assert len(encoder.names) < 100


def test_languages(spark, docs):
    greek, latin = "καλημέρα κόσμε όλα είναι εδώ", "buongiorno mondo tutto quanto sta qui"
    labelled = spark.createDataFrame([("el", greek), ("it", latin), ("it", None), (None, latin)], "lang string, text string")
    model = language.learn(labelled)
    asked = spark.createDataFrame([(1, greek + " " + latin * 3), (2, "12 !"), (3, None), (4, "κόσμε")], "id int, text string")
    got = {r.id: r for r in language.label_languages(asked, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["it", "und", "und", "el"]
    assert [s.lang for s in got[1].lang_spans] == ["el", "it"]
    assert language.label_languages(docs, language.learn(labelled.limit(0))).where("lang_pred != 'und'").count() == 0


def test_best_labels_equal_a_search_over_all_paths():
    from itertools import product
    scores = np.random.default_rng(1).normal(size=(6, 3)).astype(np.float32) * 3
    cost = lambda path: sum(scores[i, s] for i, s in enumerate(path)) - 2 * sum(a != b for a, b in zip(path, path[1:]))
    best = max(product(range(3), repeat=6), key=cost)
    assert tuple(language.best_labels(scores, np.array([0, 0, 6, 6]), 2.0)) == best


def test_leaks(spark, docs):
    item = prose(30) + " marvel ends here with this answer"
    more = spark.createDataFrame([(900, prose(99) + " " + item.upper() + "! " + prose(50)), (901, item[:60])],
                                 "doc_id long, text string")
    every = docs.select("doc_id", "text").unionByName(more)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "one two")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contamination.leaked_items(every, benchmark).collect()] == [(900, 1)]
    assert contamination.without_leaks(every, benchmark).count() == every.count() - 1
    assert contamination.leaked_items(every, benchmark.limit(0)).count() == 0


def test_edited_leaks(spark):
    """Invented items with one word changed in each part, and a very short one."""
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in (16, 24, 35)} | {3: ["tiny", "little", "item"]}
    rows = []
    for n, words in items.items():
        own = list(words)
        if n > 3:
            own[n // 3] = own[n - 3] = "other"
        rows.append((n, f"{prose(50)} {' '.join(own)} {prose(50)}"))
    rows.append((99, f"{prose(50)} {' '.join(items[24][:18])} {prose(50)}"))  # the question alone
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    got = contamination.leaked_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(n, n) for n in sorted(items)]


def test_leak_scores_do_not_depend_on_the_index_size(spark, monkeypatch):
    """Invented items that share half of their words, searched at once and in parts."""
    items = [" ".join([f"shared{i} own{n}x{i}" for i in range(10)]) for n in range(9)]
    docs = spark.createDataFrame([(n, f"{prose(40)} {text} {prose(40)}") for n, text in enumerate(items)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = []
    for most in (100, 2):
        monkeypatch.setattr(contamination, "INDEX_ITEMS", most)
        found.append({(r.doc_id, r.item_id): round(r.score, 5) for r in contamination.leaked_items(docs, benchmark).collect()})
    assert found[0] == found[1] and set(found[0]) == {(n, n) for n in range(9)}


def test_unlabelled_documents_stay(spark):
    from corpus_pipeline import keep_known_languages
    docs = spark.createDataFrame([(1, "kan mora", None), (2, "12 !", None), (3, None, None), (4, "κόσμε", None)],
                                 "doc_id long, text string, lang string")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]
    assert all(r.lang is None for r in kept.collect())


def test_licences(spark, docs):
    texts = [(1, prose(20) + " released under the MIT license. " + prose(9)), (2, licenses.NOTICES[1][1]), (3, "MIT License")]
    every = docs.select("doc_id", "text").unionByName(spark.createDataFrame(texts, "doc_id long, text string"))
    got = licenses.licence_notices(every).collect()
    assert sorted((r.doc_id, r.notice) for r in got) == [(1, 0), (2, 1)]
    first = next(r for r in got if r.doc_id == 1)
    assert texts[0][1][first.start:first.start + first.length] == "released under the MIT license"


def test_neighbours(spark):
    points = np.random.default_rng(3).normal(size=(1500, 12))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(2000 + i, points[0].tolist()) for i in range(40)]
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (None, [1.0] * 12), (5003, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    ids, matrix = np.array([i for i, _ in rows]), np.array([p for _, p in rows])
    hits = 0
    queries = [i for i, _ in rows if i % 20 == 0]
    for query in queries:
        score = matrix @ matrix[ids == query][0]
        score[ids == query] = -np.inf
        best = ids[np.lexsort((ids, -score.round(9)))[:10]]
        own = got[got.query_id == query].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11))
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.9 * 10 * len(queries)


def test_page_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=/a>Home</a></nav><{0}><h1>A &amp; B</h1>"
            "<p>First  line.<br>Goes <b>on</b>.<p>Second one, longer.</p><div class='ad'>Buy now</div></{0}>"
            "<script>if (a < b) '</p>'</script><footer>Imprint</footer></body></html>")
    pages = spark.createDataFrame([(i, page.format("article")) for i in range(30)] + [(50, None), (51, ""), (52, "<p")],
                                  "page_id int, html string")
    got = dict(extraction.main_text(pages, extraction.learn_field(pages)).collect())
    assert got[0] == "A & B\nFirst line. Goes on.\nSecond one, longer."
    assert got[50] == got[51] == ""


def test_scores(spark, docs, rows):
    train = [(i, t) for i, t in rows if i is not None and i % 4]
    flagged = docs.withColumn("train", docs.doc_id % 4 != 0)
    got = suffix_model.score_texts(flagged, "train").toPandas()
    seen = Counter(w for _, t in train for w in [*(t or "").encode().lower().split(), b" end"])
    total = sum(seen.values())
    assert len(got) == len(rows) and set(got.train_tokens) == {total}
    text = dict(rows)[302].encode().lower().split() + [b" end"]
    base = sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in text)
    own = got[got.doc_id == 302].iloc[0]
    assert own.base_score == pytest.approx(base) and own.n_known == sum(seen[w] > 0 for w in text)
    assert (got.score < 0).all()


def test_word_beginnings_take_no_call_for_each_word():
    words = [b"a", b"ab", b"abc", "é".encode(), *(f"w{i}".encode() for i in range(10_000))]
    calls = Counter()
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    try:
        got = suffix_model.beginning(words)
    finally:
        sys.setprofile(None)
    assert got.tolist() == [int.from_bytes((w + b" ")[:3].ljust(3, b"\0"), "big") for w in words]
    assert sum(calls.values()) < 1_000


def test_rare_contexts_count_in_large_tables(spark):
    """Invented words: ten sightings teach a spelling, however much other text there is."""
    rows = [("borzilkum " * 10, True), ("gorzilkum", False), ("gorzulkim", False)] + [("hex " * 40_000, True)] * 10
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, train boolean")
    score = {r.doc_id: r.score for r in suffix_model.score_texts(docs, "train").collect()}
    assert score[1] > score[2] + 2


def test_tree_is_a_distribution():
    before, depth, byte, _ = suffix_model.tails([w.encode() * 3 for w in WORDS])
    moves = [((before[depth >= n] & ((1 << 8 * n) - 1)) << 8 | byte[depth >= n]) for n in range(6)]
    length = np.concatenate([np.full(len(m), n) for n, m in enumerate(moves)])
    pairs, count = np.unique(np.c_[length, np.concatenate(moves)], axis=0, return_counts=True)
    tree = suffix_model.grow(pairs[:, 0], pairs[:, 1], count)
    for context in before[:20]:
        logs = suffix_model.log_probability(tree, np.full(256, context), np.full(256, 5), np.arange(256))
        assert (10 ** logs).sum() == pytest.approx(1)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert substrings.remove_repeated_sequences(none).count() == 0
    assert byte_repeats.remove_repeated_bytes(none).count() == 0
    assert near_copies.near_copy_groups(none).count() == 0
    assert suffix_model.score_texts(none.selectExpr("*", "true AS train"), "train").count() == 0
