"""Property graphs as two DataFrames: vertices (identifier, type, properties)
and edges (subject, subject type, object, object type, edge type,
properties).  Identifiers are text; properties are JSON objects that keep
NULL fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions import props_json

VERTEX_COLUMNS = ("identifier", "type", "properties")
EDGE_COLUMNS = ("subject_identifier", "subject_type", "object_identifier", "object_type",
                "edge_type", "properties")


def enforce_domain(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Fail the job, when it runs, on any value of ``col`` outside ``values``.

    A lazy projection with ``raise_error``: no extra pass over the data.
    """
    allowed = F.col(col).isin(list(values))
    checked = F.when(allowed, F.col(col)).otherwise(
        F.raise_error(F.concat(F.lit(f"{col} outside the allowed domain: "),
                               F.coalesce(F.col(col), F.lit("NULL")))))
    return df.withColumn(col, checked.cast("string"))


def vertices_from_rows(df: DataFrame, id_col: str, vertex_type: str,
                       props: dict[str, Column]) -> DataFrame:
    """One vertex per row (rows must already be one per identifier)."""
    return df.select(F.col(id_col).cast("string").alias("identifier"),
                     F.lit(vertex_type).alias("type"), props_json(**props).alias("properties"))


def vertices_from_aggregate(df: DataFrame, id_col: str, vertex_type: str,
                            aggs: dict[str, Column]) -> DataFrame:
    """One vertex per identifier with aggregated properties (map-side combined)."""
    per = df.groupBy(id_col).agg(*[a.alias(n) for n, a in aggs.items()])
    return vertices_from_rows(per, id_col, vertex_type, {n: F.col(n) for n in aggs})


def vertices_from_dimension(df: DataFrame, id_col: str, vertex_type: str,
                            props: dict[str, str], order_by: Sequence[str]) -> DataFrame:
    """One vertex per identifier of a lookup that holds repeated rows: the
    copy that sorts first on ``order_by`` (then the property values) wins."""
    fields = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)]
    fields += [F.col(src).alias(name) for name, src in props.items()]
    first = df.groupBy(id_col).agg(F.min(F.struct(*fields)).alias("__r"))
    return vertices_from_rows(first, id_col, vertex_type,
                              {name: F.col(f"__r.{name}") for name in props})


def edges_from_facts(df: DataFrame, subject: str, subject_type: str, obj: str,
                     object_type: str, edge_type: str, props: dict[str, Column]) -> DataFrame:
    """One edge per row (rows must already be one per subject and object)."""
    return df.select(F.col(subject).cast("string").alias("subject_identifier"),
                     F.lit(subject_type).alias("subject_type"),
                     F.col(obj).cast("string").alias("object_identifier"),
                     F.lit(object_type).alias("object_type"),
                     F.lit(edge_type).alias("edge_type"),
                     props_json(**props).alias("properties"))


def cooccurrence_totals(df: DataFrame, group: str, member: str, side: str, measure: str,
                        same_type: str, other_type: str, orient_by: str | None = None) -> DataFrame:
    """Pair the members of each group once and aggregate per pair and type.

    ``df`` must hold one row per (group, member).  The greater ``orient_by``
    (the member id by default) is the subject.  Members on the same ``side``
    give ``same_type`` edges, others ``other_type``.  Per pair and type:
    groups together and each side's summed measure, as columns.

    The pairs come from a self equi-join on ``group`` with an inequality
    residual; the output is the pairs themselves, so their number is the
    result's size.  A group with very many members is split across tasks by
    adaptive skew-join handling rather than landing on one task.
    """
    orient_by = orient_by or member
    left = df.select(F.col(group), F.col(member).alias("__s"), F.col(side).alias("__s_side"),
                     F.col(measure).alias("__s_m"), F.col(orient_by).alias("__s_o"))
    right = df.select(F.col(group), F.col(member).alias("__o"), F.col(side).alias("__o_side"),
                      F.col(measure).alias("__o_m"), F.col(orient_by).alias("__o_o"))
    pairs = left.join(right, [group], "inner").where(
        (F.col("__s_o") > F.col("__o_o")) & (F.col("__s") != F.col("__o")))
    typed = pairs.withColumn(
        "edge_type", F.when(F.col("__s_side") == F.col("__o_side"), F.lit(same_type))
        .otherwise(F.lit(other_type)))
    agg = typed.groupBy("__s", "__o", "edge_type").agg(
        F.count("*").alias("num_games"), F.sum("__s_m").alias("subject_points"),
        F.sum("__o_m").alias("object_points"))
    return agg.select(F.col("__s").cast("string").alias("subject_identifier"),
                      F.col("__o").cast("string").alias("object_identifier"), "edge_type",
                      "num_games", "subject_points", "object_points")


def edges_cooccurrence(df: DataFrame, group: str, member: str, side: str, measure: str,
                       member_type: str, same_type: str, other_type: str,
                       orient_by: str | None = None) -> DataFrame:
    """Edges between members of the same group, with the totals of
    ``cooccurrence_totals`` as their properties."""
    totals = cooccurrence_totals(df, group, member, side, measure, same_type, other_type, orient_by)
    return totals.select(
        "subject_identifier", F.lit(member_type).alias("subject_type"),
        "object_identifier", F.lit(member_type).alias("object_type"), "edge_type",
        props_json(num_games=F.col("num_games"), subject_points=F.col("subject_points"),
                   object_points=F.col("object_points")).alias("properties"))


PAIR_TOTALS = "num_games bigint, subject_points bigint, object_points bigint"


def pair_totals(edges: DataFrame) -> DataFrame:
    """The totals in the properties of pair edges as columns."""
    return edges.select(*[c for c in edges.columns if c != "properties"],
                        F.from_json("properties", PAIR_TOTALS).alias("__p")).select("*", "__p.*").drop("__p")


def merge_pair_edges(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Pair edges of two disjoint sets of groups as those of all groups: totals
    of the same edge are added, missing ones counting as nothing."""
    both = pair_totals(stored.unionByName(new))
    keys = [c for c in stored.columns if c != "properties"]
    merged = both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("num_games", "subject_points", "object_points")])
    return merged.select(*keys, props_json(**{c: F.col(c) for c in (
        "num_games", "subject_points", "object_points")}).alias("properties"))


def edges_membership(df: DataFrame, subject: str, subject_type: str, obj: str,
                     object_type: str, edge_type: str, aggs: dict[str, Column]) -> DataFrame:
    """One edge per (subject, object) with aggregated columns."""
    per = df.groupBy(subject, obj).agg(*[a.alias(n) for n, a in aggs.items()])
    return per.select(F.col(subject).cast("string").alias("subject_identifier"),
                      F.lit(subject_type).alias("subject_type"),
                      F.col(obj).cast("string").alias("object_identifier"),
                      F.lit(object_type).alias("object_type"),
                      F.lit(edge_type).alias("edge_type"), *aggs.keys())


def edge_property_aggregate(vertices: DataFrame, edges: DataFrame, vertex_type: str,
                            group_prop: str, edge_prop: str, cast: str = "int") -> DataFrame:
    """Max of an edge property over each vertex's outgoing edges, grouped by a
    vertex property.  Edges lacking the property are ignored.

    Edges are reduced to one row per subject before the join, so the join
    sees one row per vertex instead of every edge.
    """
    per_subject = (edges.where(F.col("subject_type") == vertex_type)
                   .select("subject_identifier", "subject_type",
                           F.get_json_object("properties", f"$.{edge_prop}").cast(cast)
                           .alias("__v"))
                   .groupBy("subject_identifier", "subject_type").agg(F.max("__v").alias("__v")))
    v = vertices.where(F.col("type") == vertex_type).select(
        "identifier", "type", F.get_json_object("properties", f"$.{group_prop}").alias(group_prop))
    j = v.join(per_subject, (v.identifier == per_subject.subject_identifier)
               & (v.type == per_subject.subject_type), "left")
    return j.groupBy(group_prop).agg(F.max("__v").alias(f"max_{edge_prop}"))


def union_shared_schema(sources: dict[str, DataFrame], source_values: Sequence[str]
                        ) -> DataFrame:
    """Stack unlike sources mapped to (identifier, name, other_properties),
    labelled by an enumerated source column."""
    parts = [df.select(F.lit(label).alias("source"), "identifier", "name", "other_properties")
             for label, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return enforce_domain(out, "source", source_values)


def text_map(entries: dict[str, Column]) -> Column:
    """A string map of the given entries, leaving out NULL values."""
    pairs = []
    for k, v in entries.items():
        pairs += [F.lit(k), v.cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
