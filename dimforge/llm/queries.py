"""The operators over the tables of a data folder, with production parameters.

Each job is a function of (spark, data folder) that reads whole tables
(``<name>.parquet``) and returns a small row for each result, with digests in
place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.byte_repeats import remove_repeated_bytes
from dimforge.llm.contamination import leaked_items
from dimforge.llm.extraction import learn_field, main_text
from dimforge.llm.language import label_languages, learn
from dimforge.llm.licenses import licence_notices
from dimforge.llm.mixing import cycled_weights, mix_sources
from dimforge.llm.near_copies import near_copy_groups
from dimforge.llm.neighbours import nearest
from dimforge.llm.packing import pack_documents
from dimforge.llm.ranked_search import ranked_documents
from dimforge.llm.suffix_model import score_texts
from dimforge.llm.substrings import remove_repeated_sequences
from dimforge.llm.texts import saved
from dimforge.llm.vector_codes import compress_vectors
from dimforge.sources.readers import read_table


def repeated_sequence_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 20-word sequences that occur earlier in the corpus."""
    done = remove_repeated_sequences(read_table(spark, data_dir, "documents"), window=20)
    return done.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that occur anywhere else."""
    done = remove_repeated_bytes(read_table(spark, data_dir, "documents"), window=200)
    return done.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    done = pack_documents(read_table(spark, data_dir, "documents"), path)
    return done.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                       "sequence_id", "offset", "tier", "step_id")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    model = learn(docs.where(fold != 2))
    done = label_languages(docs.select("doc_id", "text"), model)
    return done.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "lang_pred",
                       F.col("lang_score").alias("score"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document: five-word shingles, similarity 0.8."""
    done = near_copy_groups(read_table(spark, data_dir, "documents"), size=5, percent=80)
    return done.select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 10
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(fold == 0, F.lit(False)).alias("held_out"))
    done = score_texts(docs.withColumn("train", ~F.col("held_out")), "train")
    return done.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    done = main_text(pages, learn_field(pages))
    return done.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(read_table(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte codes of all vectors, with their errors by vector and label."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"), parts=16, entries=64, rounds=2)
    coded = coded.select("row.vec_id", "row.label", "codes", "error")
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return coded.join(saved(labels, "label-errors"), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(books.sha256()).alias("codebooks_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from every document."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, cycled_weights(docs, cycle=(5, 2, 1)), most_repeats=3)
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "repeats", "extra")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)
