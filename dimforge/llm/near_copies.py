"""Groups of near copies: an exact Jaccard join over word shingles.

Two sets with a Jaccard similarity of at least ``t`` agree within any fixed
order of shingles on one of the first ``n - ceil(t n) + 1``, their *prefixes*.

1. Every document gives a quarter of its shingles, the smallest names.  A near
   copy shares a known part of those with its partner, so documents that don't
   are settled after one light pass, most of the corpus.
2. The others are ordered by how many of them hold a shingle, rarest first.
   Shingles held once fill up the prefix without matching anything, and
   passages that many documents share stand last, outside of it.
3. Documents with the same size and prefix form one group.  Groups are paired
   by shared prefix shingles, then expanded and their members verified on the
   whole sets.  Each shingle's best-connected group is compared with all its
   others first; after that only documents still in different components are
   compared, so thousands of copies need about as many comparisons, not their
   square, and no link between components is lost.  Documents that share a
   passage but too little else are told by its place in their order: what
   comes before it in either set is missing from the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.components import connected
from dimforge.llm.texts import Rolling, Texts, blocks, keyed, mixed, restored, saved, words

#: Part of a set that the light pass exchanges, in percent.
LIGHT = 25


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle names of each document of a block."""
    found = words(texts, lower=True)
    rolling = Rolling(mixed(found.names))
    first = found.first
    n = len(found.start)
    whole = rolling.name(slice(0, max(n - size + 1, 0)), slice(min(size, n + 1), None))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            yield np.unique(whole[a:b - size + 1])
        else:  # fewer words than a shingle: all of them are the only one
            yield rolling.name(np.array([a]), np.array([b])) if b > a else np.zeros(0, np.uint64)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.r_[0, np.cumsum([len(v) for v in values])].astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _light(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Size and digest of each set, its smallest names and how many of them a
    near copy must share."""
    def task(batches) -> Iterator[pa.RecordBatch]:
        for texts in blocks(batches):
            sets = list(shingle_sets(texts, size))
            n = np.array([len(s) for s in sets], np.int64)
            spare = n - -(-n * percent // 100)  # shingles that a near copy can lack
            taken = np.minimum(n, spare + 1 + n * max(LIGHT - 100 + percent, 0) // 100)
            digest = [int(Rolling(s).name(np.array([0]), np.array([len(s)]))[0]) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("key"), pa.array(n), pa.array(np.array(digest, np.uint64).view(np.int64)),
                 pa.array(taken - spare), _lists([s[:k] for s, k in zip(sets, taken.tolist())])],
                ["key", "n", "digest", "needed", "light"])

    return docs.select("key", "text").mapInArrow(task, "key long, n long, digest long, needed long, light array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def task(batches) -> Iterator[pa.RecordBatch]:
        for texts in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("key"), _lists(list(shingle_sets(texts, size)))], ["key", "shingles"])

    return docs.select("key", "text").mapInArrow(task, "key long, shingles array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def near_copy_links(rows: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``key, n, first`` of every document, where ``first`` is the first one with
    an equal set, and ``key, component`` of those firsts that have links."""
    light = _light(rows, size, percent)
    sized = saved(light.select("key", "n", "digest", "needed"), "set-sizes")
    names = light.select("key", F.explode("light").alias("name"))
    # Written, so that the join can split names that very many documents hold.
    held = saved(names.groupBy("name").count().where("count > 1").select("name"), "shared-names")
    hits = names.join(held, "name").groupBy("key").agg(F.count(F.lit(1)).alias("hits"))
    close = saved(hits.join(sized, "key").where("hits >= needed").select("key"), "candidates")
    classes = sized.where("n > 0").groupBy("n", "digest").agg(F.min("key").alias("first"))
    firsts = close.join(classes.select(F.col("first").alias("key")), "key", "left_semi")
    sets = saved(_sets(rows.join(firsts, "key", "left_semi"), size), "shingle-sets")

    single = sets.select("key", F.size("shingles").alias("n"), F.explode("shingles").alias("name"))
    held = single.groupBy("name").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    # Ordered by frequency; `shared` of the n shingles occur in another set.
    ordered = (single.join(held, "name").groupBy("key", "n")
               .agg(F.sort_array(F.collect_list(F.struct("df", "name"))).alias("ordered"))
               .withColumn("shared", F.size("ordered")).where(100 * F.col("shared") >= percent * F.col("n")))
    prefix = F.expr(f"slice(ordered.name, 1, shared - CAST(ceil({percent} * n / 100) AS INT) + 1)")
    members = saved(ordered.select("key", "n", "shared", prefix.alias("prefix")), "prefixes")

    groups = members.groupBy("n", "prefix").agg(F.max("shared").alias("shared"),
                                                F.max_by("key", F.struct("shared", "key")).alias("lead"))
    buckets = groups.select("lead", (F.col("shared") / F.col("n")).alias("part"), F.explode("prefix").alias("name"))
    centres = buckets.groupBy("name").agg(F.max_by("lead", F.struct("part", "lead")).alias("centre"))
    stars = buckets.join(centres, "name").select("centre", "lead").distinct()
    grouped = members.join(groups.select("n", "prefix", "lead"), ["n", "prefix"])
    pairs = grouped.join(stars, "lead").select(F.col("centre").alias("a"), F.col("key").alias("b")).unionByName(
        grouped.select(F.col("lead").alias("a"), F.col("key").alias("b")))
    links = saved(_verified(pairs.where("a != b").distinct(), sets, percent), "near-links")

    # What the stars left apart: groups now also agree on the component.
    part = members.join(connected(links, "a", "b"), "key", "left")
    part = saved(part.withColumn("component", F.coalesce("component", "key")), "near-parts")
    groups = part.groupBy("n", "prefix", "component").agg(
        F.max("shared").alias("shared"), F.min("key").alias("lead"), (F.count("*") > 1).alias("many"))
    groups = saved(groups, "near-groups")
    buckets = groups.select("lead", "n", "shared", "component", "many", F.posexplode("prefix").alias("place", "name"))
    # At the first shingle that two sets share, both have at least their overlap left.  One of
    # the two must then have enough left for a partner of its own size; names without any go.
    buckets = buckets.withColumn("rest", F.col("shared") - F.col("place")).drop("shared", "place")
    enough = F.max((100 + percent) * F.col("rest") >= 2 * percent * F.col("n"))
    main = buckets.groupBy("name").agg(F.min("component").alias("main"), F.max("component").alias("other"),
                                       enough.alias("enough"))
    apart = buckets.join(main.where("main != other and enough"), "name")
    left, right = apart.where("component != main").alias("l"), apart.alias("r")
    possible = (100 + percent) * F.least("l.rest", "r.rest") >= percent * (F.col("l.n") + F.col("r.n"))
    crossing = (left.join(right, (F.col("l.name") == F.col("r.name")) & (F.col("l.component") != F.col("r.component"))
                          & possible)
                .select(F.col("l.lead").alias("left"), F.col("r.lead").alias("right"),
                        (F.col("l.many") & F.col("r.many")).alias("many")).distinct())
    crossing = saved(crossing, "crossing-groups")
    member = part.join(groups.select("n", "prefix", "component", "lead"), ["n", "prefix", "component"])
    left = member.select(F.col("lead").alias("left"), F.col("key").alias("a"))
    right = member.select(F.col("lead").alias("right"), F.col("key").alias("b"))

    def checked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        return saved(_verified(pairs.distinct(), sets, percent), "near-links")

    # One link joins two groups.  The first of each meets all of the other; only groups that
    # are apart after that meet member by member.
    near = checked(crossing.join(left, "left").select("a", F.col("right").alias("b")).unionByName(
        crossing.join(right, "right").select(F.col("left").alias("a"), "b")))
    links, crossing = links.unionByName(near), crossing.where("many")
    if crossing.isEmpty():
        return sized.join(classes, ["n", "digest"], "left"), connected(links, "a", "b")
    joined = saved(connected(links, "a", "b"), "near-parts")
    for side in ("left", "right"):
        named = joined.select(F.col("key").alias(side), F.col("component").alias(f"{side}_part"))
        crossing = crossing.join(named, side, "left")
    crossing = crossing.where(~F.col("left_part").eqNullSafe(F.col("right_part")) | F.col("left_part").isNull())
    links = links.unionByName(checked(crossing.join(left, "left").join(right, "right")))
    return sized.join(classes, ["n", "digest"], "left"), connected(links, "a", "b")


def near_copy_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``docs`` with the group of near copies that each document belongs to.

    A document's set holds the distinct sequences of ``size`` words, with A-Z
    in lower case; a shorter document has its whole sequence as the only
    element.  Documents link when their sets' intersection is at least
    ``percent`` per cent of their union, and groups are what links connect.

    Returns the columns of ``docs``, then ``n_shingles`` (long),
    ``component_id`` (the smallest id of the group) and ``is_first`` (true for
    one document of each group, that with the smallest id).  A document that
    is NULL or has no words has 0 shingles and a group of its own.  Rows that
    share an id are documents of their own.  An empty table gives an empty one.
    """
    rows = keyed(docs, id_column, text_column)
    sized, components = near_copy_links(rows, size, percent)
    placed = sized.join(components.withColumnRenamed("key", "first"), "first", "left").select(
        "key", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "key").alias("component"))
    idents = rows.select(F.col("key").alias("component"), F.col(f"row.`{id_column}`").alias("component_id"))
    placed = placed.join(idents, "component").withColumn("is_first", F.col("key") == F.col("component"))
    made = ["n_shingles", "component_id", "is_first"]
    named = [c for c in docs.columns if c not in made]
    return rows.join(placed.drop("component"), "key").select(*restored(rows, named, text_column), *made)
