"""Near copies among documents that share most of a passage, made up for this test."""

from __future__ import annotations

import random

from dimforge.llm.near_copies import near_copy_groups

rng = random.Random(21)


def names(n: int) -> list[str]:
    return [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]


def test_one_passage_in_many_groups(spark):
    """Pairs of copies with 60 to 98 per cent of one passage: some link by it, most don't."""
    passage, rows = names(200), []
    for group in range(40):
        own = names(rng.randint(4, 130))
        cut = rng.randint(0, 12)
        for copy in range(2):
            words = passage[cut:] + own + names(copy)
            rows.append((len(rows), " ".join(words if group % 2 else own + passage[cut:] + names(copy))))
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    first = {i: i for i in sets}

    def find(i):
        while first[i] != i:
            i = first[i]
        return i

    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                first[b] = a
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_copy_groups(docs).collect()}
    assert got == {i: find(i) for i in sets}
    assert 10 < len(set(got.values())) < 40
