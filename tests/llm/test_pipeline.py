"""The stages of the corpus pipeline, on documents made up for these tests."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline", exc_type=ModuleNotFoundError)

DDL = "doc_id long, text string, lang string, n_words string, lang_pred string, is_first int, own int"
rng = random.Random(8)


def prose(n: int) -> str:
    return " ".join("".join(rng.choice(["ka", "mo", "ti", "re", "su", "lo"]) for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Near copies, a shared passage, a leaked item and texts without words."""
    path = str(tmp_path_factory.mktemp("tables"))
    base, passage, item = prose(200), prose(60), prose(40)
    texts = [(i, prose(80)) for i in range(10)]
    texts += [(10, base), (11, base + " more"), (12, f"{prose(50)} {passage}"), (13, f"{passage} {prose(50)}"),
              (14, f"{prose(30)} {item} {prose(30)}"), (15, None), (16, ""), (17, "12 ?!")]
    docs = spark.createDataFrame([(i, t, "xx" if i % 2 else None, "own", "own", 7, i) for i, t in texts], DDL)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    stages = dict(corpus_pipeline.STAGES)
    left = set(before)
    for name, gone in (("language", {15, 16, 17}), ("near copies", {11}), ("repeated passages", set()),
                       ("benchmark leaks", {14})):
        docs = stages[name](spark, docs, folder)
        assert docs.schema.simpleString() == spark.createDataFrame([], DDL).schema.simpleString()
        docs = spark.createDataFrame(docs.collect(), DDL)
        left -= gone
        rows = {r.doc_id: r for r in docs.collect()}
        assert set(rows) == left, name
        assert all(r[2:] == before[i][2:] for i, r in rows.items())  # a table's own columns keep their values
    assert len(rows[13].text.split()) == 50 and rows[12].text == before[12].text
    pieces = stages["packing"](spark, docs, folder)
    assert {r.doc_id for r in pieces.collect()} == left


def test_run(spark, folder):
    done = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in done} == set(range(14)) - {11}
    assert all(r.length > 0 for r in done)
