"""Bounded training samples, and the split into training and held-out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import cut_lineage

#: Most texts of one label in a sample by label.
TEXTS_OF_A_LABEL = 1000


def remainder(doc_id: str, parts: int) -> Column:
    """CRC-32 of a document's id as text, modulo ``parts``: a split that never changes."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``label, text`` of at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, label``.  Only ids are ordered and sent around, and never more than ``rows``.
    """
    chosen = labels.where("label is not null").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text"))


def sample_by_label(docs: DataFrame, label: str, rows: int) -> DataFrame:
    """``label, text`` of at most ``rows`` documents with different texts, in equal shares for all labels.

    A label with fewer texts than its share is there with all of them, so rare
    labels are not lost beside common ones, nor other texts beside many copies of one.
    Rows without a label or a ``doc_id`` take no part.
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    texts = labelled.groupBy(F.col(label).alias("label"), F.xxhash64("text").alias("hash")).agg(F.min("doc_id").alias("doc_id"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    texts = texts.withColumn("place", place).where(F.col("place") <= TEXTS_OF_A_LABEL)
    chosen = texts.orderBy("place", "hash", "label").limit(rows).select("doc_id", "label")
    return cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text"))
