"""Mixing the sources of a corpus to target weights, by capped water-filling.

Each source is to give words in proportion to its weight, but no more than its
own words times a highest number of repetitions.  What capped sources can't
give is shared among the others, again by weight, until no source is above its
cap.  Documents are then repeated as often as their source needs: all of them
for every whole repetition, and a seeded selection for the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.texts import saved
from dimforge.operators.numbering import number_rows

WORD = r"[^\x20\x09-\x0D]+"

#: Places in the selection order are 64-bit numbers.  These shifts cut the order into
#: 1,024 spans, the span that matters into 1,024 again, and the rest into single places.
SPANS = (54, 44, 0)


def n_words(text: Column) -> Column:
    """Number of words in a text (NULL: 0), without an array of them."""
    marks = F.translate(F.regexp_replace(text, WORD, "x"), " \t\n\x0b\x0c\r", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, source_column: str = "source", cycle: Sequence[int] = (5, 2, 1)) -> DataFrame:
    """``source`` and ``weight`` of every source of ``docs``: the sources in the
    order of their code points, NULL last, get the weights of ``cycle`` in turn."""
    sources = docs.select(F.col(f"`{source_column}`").alias("source")).distinct()
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "place", first=0)
    weights = F.array(*map(F.lit, cycle))
    return numbered.select("source", F.get(weights, (F.col("place") % len(cycle)).cast("int")).alias("weight"))


def water_level(sources: DataFrame, total: int) -> float:
    """Words for each unit of weight, so that sources of the given ``weight``
    and ``cap`` share ``total`` words as far as their caps allow."""
    level, known = 0.0, -1
    while True:
        over = F.col("cap") < F.col("weight") * F.lit(level)
        state = sources.agg(F.count_if(over).alias("capped"), F.sum(F.when(over, F.col("cap"))).alias("words"),
                            F.sum(F.when(~over, F.col("weight"))).alias("weight")).first()
        if state.capped == known or not state.weight:
            return level
        known, level = state.capped, float((total - (state.words or 0)) / state.weight)


def mix_sources(docs: DataFrame, weights: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", most_repeats: int = 3, seed: int = 11) -> DataFrame:
    """How often each document goes into a mix that is as long as the corpus.

    ``weights`` has one row for each ``source`` (NULL being one) with its
    ``weight``, a number of 0 or more; sources that aren't in it weigh nothing.
    Returns ``row`` (all columns of ``docs``, as a struct, so no names clash),
    ``size`` (words), ``source_size``, ``target`` (words that the source is to
    give), ``repeats`` (whole repetitions), ``extra`` (words of one more) and
    ``taken`` (all words that the mix takes).

    The last repetition of a source takes documents in an order that depends on
    ``seed`` and their ids alone, until its target is reached; the document at
    that point is cut, so a source gives its target to the word.  Rows with
    equal ids share that cut, each rounding down.  NULL and empty texts have
    size 0 and give nothing; an empty table gives no rows.

    Only numbers by source are gathered, and no task needs all documents of a
    source: they are added up by ranges of the selection order first.
    """
    source, text = F.col(f"`{source_column}`"), F.col(f"`{text_column}`")
    turn = F.xxhash64(F.lit(seed), F.col(f"`{id_column}`"))
    sizes = saved(docs.select(source.alias("source"), turn.alias("turn"), n_words(text).alias("size")), "sizes")
    span = F.shiftright("turn", SPANS[0]).alias("span")
    spans = saved(sizes.groupBy("source", span).agg(F.sum("size").alias("size")), "spans")

    weights = weights.select(F.col("source").alias("name"), "weight")
    sources = spans.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight"),
        (F.col("source_size") * most_repeats).alias("cap"))
    sources = saved(sources, "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(water_level(sources, total)))
    words = F.least(F.round(target).cast("long"), "cap")
    sources = sources.select("source", "source_size", target.alias("target"),
                             F.expr("nullif(source_size, 0)").alias("whole"), words.alias("words"))
    sources = sources.select("source", "source_size", "target",
                             F.coalesce(F.expr("words div whole"), F.lit(0)).alias("repeats"),
                             F.coalesce(F.expr("words % whole"), F.lit(0)).alias("rest"))

    def crossing(parts: DataFrame) -> DataFrame:
        """The span of each source in which its running size passes ``rest``;
        ``rest`` becomes what is left for that span."""
        before = F.sum("size").over(Window.partitionBy("source").orderBy("span")) - F.col("size")
        parts = parts.withColumn("before", before).where("before <= rest and before + size > rest")
        return saved(parts.select("source", "span", "size", (F.col("rest") - F.col("before")).alias("rest")), "cut")

    def beside(left: DataFrame, right: DataFrame, how: str = "inner", *also: str) -> DataFrame:
        right = right.select(*[F.col(c).alias(f"_{c}" if c in ("source", *also) else c) for c in right.columns])
        same = F.col("source").eqNullSafe(F.col("_source"))
        for c in also:
            same = same & (F.col(c) == F.col(f"_{c}"))
        return left.join(right, same, how).drop("_source", *[f"_{c}" for c in also])

    cut = crossing(beside(spans, sources.select("source", "rest")))
    for coarse, fine in zip(SPANS, SPANS[1:]):
        inside = beside(sizes.withColumn("span", F.shiftright("turn", coarse)), cut.drop("size"), "inner", "span")
        inside = inside.groupBy("source", F.shiftright("turn", fine).alias("span")).agg(
            F.sum("size").alias("size"), F.first("rest").alias("rest"))
        cut = crossing(inside)
    cut = cut.select("source", F.struct(F.col("span").alias("turn"), "size", "rest").alias("cut"))
    plan = beside(sources.drop("rest"), cut, "left")
    plan = saved(plan.select(F.struct(*plan.columns).alias("__plan")), "mix")  # a row for each source

    mixed = docs.join(plan, source.eqNullSafe(F.col("__plan.source"))).select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), turn.alias("turn"),
        n_words(text).alias("size"), "__plan.source_size", "__plan.target", "__plan.repeats", "__plan.cut")
    extra = (F.when(F.col("turn") < F.col("cut.turn"), F.col("size"))
             .when(F.col("turn") == F.col("cut.turn"), F.expr("size * cut.rest div cut.size")).otherwise(0))
    return mixed.withColumn("extra", extra).select(
        "row", "size", "source_size", "target", "repeats", "extra",
        (F.col("size") * F.col("repeats") + F.col("extra")).alias("taken"))


def repetitions(mixed: DataFrame, text_column: str = "text") -> DataFrame:
    """The texts of a mix: ``row`` once for each repetition, its number from 1,
    and ``text``.  A cut text is its first words, joined by one space."""
    copies = F.col("repeats") + (F.col("extra") > 0).cast("long")
    text = F.col(f"row.`{text_column}`")
    start = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), 1, F.col("extra").cast("int")), " ")
    cut = (F.col("repetition") > F.col("repeats")) & (F.col("extra") < F.col("size"))
    return (mixed.where((copies > 0) & (F.col("size") > 0))
            .withColumn("repetition", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
            .select("row", "repetition", F.when(cut, start).otherwise(text).alias("text")))
