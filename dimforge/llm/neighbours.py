"""Approximate nearest neighbours from robust-pruned directed graphs.

Vectors are dealt to shards by their content.  In each shard a graph grows in
batches: a beam search over the graph so far proposes neighbours for the new
vectors, and pruning keeps the ones that are not much closer to a kept
neighbour than to the vector itself, so that edges lead in diverse directions.
Queries then run a beam search in every shard, and the best of all are kept.

The largest inner product is a nearest-neighbour search once every vector has
an extra component that brings all of them to one length.  Equal vectors are one
node with the smallest of their ids, as no answer can hold more of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.texts import saved

#: Most vectors of a shard, and queries that search it in one task.
SHARD_ROWS = 100_000
QUERY_ROWS = 50_000
#: Fewest shards, so that small tables use several cores too.
SHARDS = 8
DEGREE = 32
BEAM = 64
#: How much closer a kept neighbour must be to make an edge superfluous.
RELAXED = 1.2
BATCH = 256


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int,
                wide: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``beam`` best points found for each query,
    best first; -1 where there are fewer.  ``wide`` points are expanded at a time."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, [start, -1]] = True  # -1, the missing edge, counts as seen
    ids = np.full((len(queries), beam), -1)
    near = np.full((len(queries), beam), -np.inf, np.float32)
    done = np.ones((len(queries), beam), bool)
    ids[:, 0], near[:, 0], done[:, 0] = start, queries @ points[start], False
    while True:
        waiting = np.where(done, -np.inf, near)
        active = np.flatnonzero(np.isfinite(waiting).any(axis=1))
        if not len(active):
            return ids, near
        pick = np.argpartition(-waiting[active], wide - 1, axis=1)[:, :wide]
        own = active[:, None]
        chosen = np.where(np.isfinite(waiting[own, pick]), ids[own, pick], -1)
        done[own, pick] = True
        more = np.where(chosen[:, :, None] >= 0, edges[chosen], -1).reshape(len(active), -1)
        more = np.where(seen[own, more], -1, more)
        # A point can be the neighbour of several that were expanded: keep one.
        more = np.sort(more, axis=1)
        more[:, 1:][more[:, 1:] == more[:, :-1]] = -1
        seen[own, more] = True
        score = np.einsum("qd,qnd->qn", queries[active], points[more])
        score[more < 0] = -np.inf
        all_ids, all_near = np.c_[ids[active], more], np.c_[near[active], score]
        all_done = np.c_[done[active], more < 0]
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        own = rows[:len(active)]
        ids[active], near[active], done[active] = all_ids[own, best], all_near[own, best], all_done[own, best]


def pruned(points: np.ndarray, own: np.ndarray, found: np.ndarray, degree: int = DEGREE,
           relaxed: float = RELAXED) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each point out of those found (-1: none)."""
    found = np.where(found == own[:, None], -1, found)
    found = -np.sort(-found, axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    near = points[found]
    square = float(points[0] @ points[0])
    away = 2 * (square - np.einsum("pd,pnd->pn", points[own], near))
    between = 2 * (square - near @ near.transpose(0, 2, 1))
    alive, rows = found >= 0, np.arange(len(own))
    out = np.full((len(own), degree), -1)
    for i in range(degree):
        if not alive.any():
            break
        best = np.where(alive, away, np.inf).argmin(axis=1)
        some = alive[rows, best]
        out[some, i] = found[rows, best][some]
        alive &= relaxed ** 2 * between[rows, best] > away
        alive[rows, best] = False
    return out


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges (``DEGREE`` for each point, -1: none) and the point to start from.

    All points have one length.
    """
    n = len(points)
    edges = np.full((n + 1, DEGREE), -1)
    start = int((points @ points.mean(axis=0)).argmax())
    order = np.random.default_rng(0).permutation(n)
    order = np.r_[start, order[order != start]]
    at = 1
    while at < n:
        own = order[at:at + min(BATCH, at)]
        ids, _ = beam_search(points, edges, start, points[own], BEAM)
        # The batch's own points may be neighbours too.
        near = points[own] @ points[own].T
        np.fill_diagonal(near, -np.inf)
        ids = np.c_[ids, own[np.argsort(-near, axis=1)[:, :min(DEGREE, len(own))]]]
        edges[own] = pruned(points, own, ids)
        # Edges back; a point with too many is pruned again.
        source, target = np.repeat(own, DEGREE), edges[own].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        heads = np.flatnonzero(np.r_[True, target[1:] != target[:-1]][:len(target)])
        sizes = np.diff(np.r_[heads, len(target)])
        back = np.full((len(heads), int(sizes.max(initial=1))), -1)
        back[np.repeat(np.arange(len(heads)), sizes), np.arange(len(target)) - np.repeat(heads, sizes)] = source
        touched = target[heads]
        for part in range(0, len(touched), BATCH):
            some = slice(part, part + BATCH)
            edges[touched[some]] = pruned(points, touched[some], np.c_[edges[touched[some]], back[some]])
        at += len(own)
    return edges[:n], start


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy()
    return flat.reshape(len(column), -1)


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.maximum(longest ** 2 - np.einsum("ij,ij->i", vectors, vectors), 0)
    return np.c_[vectors, np.sqrt(rest)].astype(np.float32)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = BEAM, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    ``queries`` has the same columns; a row with the query's own id is no
    answer.  Returns ``query_id``, ``rank`` (from 1, ties to the smaller id),
    the id column and ``score``, the inner product in double precision.

    Vectors that are NULL, zero or of another length than most, or that hold
    NULL, NaN or infinite components, take no part, nor do rows without an id.
    Repeated rows count once.  With no vectors the result is empty.
    """
    def valid(df: DataFrame) -> DataFrame:
        column = F.col("vector")
        whole = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
                .where(whole & F.exists(column, lambda x: x != 0) & F.col("id").isNotNull()))

    points, asked = valid(vectors), valid(queries)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    facts = points.agg(F.count(F.lit(1)), F.max(F.sqrt(square)), F.mode(F.size("vector"))).first()
    rows, longest, size = facts[0], facts[1] or 0.0, facts[2] or 0
    shards = max(SHARDS, -(-rows // SHARD_ROWS))
    points, asked = points.where(F.size("vector") == size), asked.where(F.size("vector") == size)

    same = Window.partitionBy("vector").orderBy("id")
    nodes = (points.distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
             .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
             .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")))

    def index(shard: pa.Table) -> pa.Table:
        edges, start = build_graph(_lengthened(_matrix(shard.column("vector")), longest))
        return pa.table({"shard": shard.column("shard"), "node": pa.array(np.arange(len(edges), dtype=np.int32)),
                         "first": pa.array(np.full(len(edges), start, np.int32)),
                         "vector": shard.column("vector").cast(pa.list_(pa.float64())),
                         "ids": shard.column("ids").cast(pa.list_(shard.schema.field("ids").type.value_type)),
                         "edges": pa.array(list(edges.astype(np.int32)))})

    kind = dict(vectors.dtypes)[id_column]
    graph = saved(nodes.groupBy("shard").applyInArrow(
        index, f"shard int, node int, first int, vector array<double>, ids array<{kind}>, edges array<int>"), "graph")

    # Equal queries are searched once; every query block meets every shard.
    distinct = saved(asked.groupBy("vector").agg(F.min("id").alias("asked")), "queries")
    parts = max(1, -(-distinct.count() // QUERY_ROWS))
    blocks = distinct.withColumn("part", F.pmod(F.xxhash64("asked"), F.lit(parts)).cast("int"))
    blocks = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    held = graph.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        def answers() -> Iterator[tuple]:
            if not shard.num_rows or not block.num_rows:
                return
            shard_rows = shard.sort_by("node")
            own = _matrix(shard_rows.column("vector"))
            points = _lengthened(own, longest)
            edges = np.r_[np.array(shard_rows.column("edges").to_pylist()), np.full((1, DEGREE), -1)]
            ids, start = shard_rows.column("ids").to_pylist(), shard_rows.column("first")[0].as_py()
            vectors, asked = _matrix(block.column("vector")), block.column("asked").to_pylist()
            for at in range(0, len(vectors), BATCH):
                some = vectors[at:at + BATCH]
                found, _ = beam_search(points, edges, start, np.c_[some, np.zeros(len(some))].astype(np.float32), beam)
                for query, vector, nodes in zip(asked[at:at + BATCH], some, found):
                    nodes = nodes[nodes >= 0]
                    score = own[nodes] @ vector
                    best = np.argsort(-score, kind="stable")[:k + 1].tolist()
                    hits = sorted((-score[i], x) for i in best for x in ids[nodes[i]])[:k + 1]
                    yield from ((query, x, -s) for s, x in hits)

        rows = list(zip(*answers())) or [[], [], []]
        ident = shard.schema.field("ids").type.value_type if shard.num_columns else pa.int64()
        return pa.table({"asked": pa.array(rows[0], ident), "id": pa.array(rows[1], ident),
                         "score": pa.array(rows[2], pa.float64())})

    found = (held.groupBy("shard", "part").cogroup(blocks.groupBy("shard", "part"))
             .applyInArrow(search, f"asked {kind}, id {kind}, score double"))
    by_score = [F.desc("score"), F.asc("id")]
    top = (found.withColumn("place", F.row_number().over(Window.partitionBy("asked").orderBy(*by_score)))
           .where(F.col("place") <= k + 1))
    named = asked.select("id", "vector").distinct().join(distinct, "vector").select(F.col("id").alias("query_id"), "asked")
    ranked = (named.join(top.select("asked", "id", "score"), "asked").where("id != query_id")
              .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*by_score))))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
