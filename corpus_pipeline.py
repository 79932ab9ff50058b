"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, documents, data folder) and works on all
documents that the stage before has kept.  ``run`` writes every stage's result
to the session's shared folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.contamination import without_leaks
from dimforge.llm.language import label_languages, learn
from dimforge.llm.near_copies import near_copy_groups
from dimforge.llm.packing import pack_documents
from dimforge.llm.substrings import remove_repeated_sequences
from dimforge.llm.texts import saved
from dimforge.sources.readers import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in one, so that an operator's columns can't replace them."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("own"))


def _unpacked(done: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns that ``docs`` has, from rows made of ``_packed`` ones."""
    return done.select(*[c if c in ("doc_id", "text") else F.col(f"own.`{c}`") for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; those without letters go.  Texts that mix
    languages stay.  In a table without labels all texts count as one language."""
    model = learn(docs)
    if not model.languages:
        model = learn(docs.withColumn("lang", F.lit("any")))
    return _unpacked(label_languages(_packed(docs), model).where("lang_pred != 'und'"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return _unpacked(near_copy_groups(_packed(docs)).where("is_first"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; empty ones go."""
    return _unpacked(remove_repeated_sequences(_packed(docs)).where("text != ''"), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
