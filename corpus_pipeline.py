"""Prepares a document table for training: from raw texts to packed token windows.

``run(spark, tables_dir)`` applies the stages in order to ``documents.parquet``.
Every stage's result is written as Parquet under ``spark.checkpoint.dir`` and
read again by the next one, so a lost executor never repeats earlier stages.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import decontamination, jaccard_join, language, packing, quality
from lakeshore.session import cut_lineage, read_table, scratch_dir

#: A document stays if its language is at least this sure, and its quality at least this likely.
LEAST_LANGUAGE_SCORE, LEAST_QUALITY_SCORE = 0.5, 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters, and those whose words fit no language clearly."""
    found = language.identify_languages(docs, language.train_languages(docs))
    clear = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(clear).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are more likely of low quality."""
    labels = quality.training_labels(read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, labels).where(F.col("quality_score") >= LEAST_QUALITY_SCORE).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    ``doc_id`` identifies a document, so one of its repeated rows stays.  Rows
    without a ``doc_id`` are not compared and all stay.
    """
    named = docs.where("doc_id is not null")
    found = jaccard_join.join_similar(named).groupBy("doc_id").agg(F.count("*").alias("n"), F.bool_or(F.expr("doc_id = component_id")).alias("first"))
    kept = cut_lineage(found.where("first").select("doc_id", "n"))
    single = named.join(kept.where("n = 1"), "doc_id", "left_semi")
    repeated = named.join(kept.where("n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(repeated).select(docs.columns).unionByName(docs.where("doc_id is null"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts and drops documents that are mostly benchmark."""
    return decontamination.remove_overlap(docs, read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training windows."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all kept documents; see ``packing.pack_documents`` for the columns."""
    docs = read_table(spark, tables_dir, "documents")
    root = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
