"""Removes lines that many documents share, such as notices and boilerplate.

A line is known by a hash of its key: the line without white space at its ends
and with A to Z in lower case.  The hashes of all lines are range-partitioned
and sorted by document and position, so each partition streams over its lines
and marks where a document first shows one.  The hash range is refined by a
group of documents, which spreads a line that a third of all documents hold
over many tasks.  What returns to the documents is not text but one compressed
bitmap each: 64-line words, and only those with a line to drop.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.session import cut_lineage, read_table

#: Shorter lines are headings and refrains rather than boilerplate, and stay.
LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5
BLANKS = " \t\n\x0b\f\r"
#: Groups of documents that one line's hash may be spread over.
GROUPS = 1024
#: Two hashes together, so that different lines do not meet by chance in very large collections.
LINE = ["hash", "check"]


def lines_of(text: Column) -> Column:
    """The text cut at every line feed; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What two lines must share to count as equal."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def shared_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Bitmaps of the lines to drop: ``doc_id, text_hash, n_dropped, bits``.

    A key of at least ``least_length`` characters in at least
    ``least_documents`` documents keeps its lines in the document with the
    largest id only.  ``bits`` is a map from a 64-line word's number to the
    bits of the lines to drop; documents that keep all lines have no row.
    Rows with the same ``doc_id`` are one document, though each of its texts
    has its own bitmap; rows without a ``doc_id`` take no part.
    """
    lines = docs.where("doc_id is not null").select("doc_id", _text_hash(F.col("text")).alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
    keys = lines.select("doc_id", "text_hash", "at", line_key(F.col("line")).alias("key")).where(F.length("key") >= least_length)
    part = F.pmod(F.hash("doc_id"), F.lit(GROUPS)).alias("part")
    hashed = cut_lineage(keys.select(F.xxhash64("key").alias("hash"), F.hash("key").alias("check"), part, "doc_id", "text_hash", "at"))
    run = Window.partitionBy(*LINE, "part").orderBy(F.desc("doc_id"), "at")
    marked = hashed.repartitionByRange("hash", "part").withColumn("first", ~F.lag("doc_id").over(run).eqNullSafe(F.col("doc_id")))

    # One row per line and group of documents, then one per line: no task gathers the lines themselves.
    runs = marked.groupBy(*LINE, "part").agg(F.count_if("first").alias("documents"), F.max("doc_id").alias("last"))
    shared = runs.groupBy(*LINE).agg(F.sum("documents").alias("documents"), F.max("last").alias("keeper"), F.collect_set("part").alias("parts"))
    keepers = shared.where(F.col("documents") >= least_documents).select(*LINE, "keeper", F.explode("parts").alias("part"))
    dropped = hashed.join(keepers, [*LINE, "part"]).where("doc_id <> keeper")

    word = dropped.groupBy("doc_id", "text_hash", F.floor(F.col("at") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits")
    )
    return word.groupBy("doc_id", "text_hash").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"), F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits")
    )


def drop_shared_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per row: ``doc_id, text, n_lines, n_dropped``; the lines left in ``text`` keep their order.

    A null text is empty; a text whose lines all go is empty too.  Repeated
    rows come back each, and rows without a ``doc_id`` lose nothing.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _text_hash(F.col("text")).alias("text_hash"))
    found = own.join(shared_lines(docs, least_length, least_documents), ["doc_id", "text_hash"], "left")
    lines = lines_of(F.col("text"))
    words = F.transform(F.sequence(F.lit(0), F.floor((F.size("lines") - 1) / 64).cast("int")), lambda word: F.coalesce(F.col("bits")[word], F.lit(0).cast("long")))
    cut = found.select("doc_id", "text", "n_dropped", lines.alias("lines"), "bits").withColumn("words", F.when(F.col("n_dropped") > 0, words))
    # ``words`` is read twice so that it stays a column of its own and is not built again for every line.
    kept = F.expr("array_join(filter(lines, (line, i) -> shiftright(words[cast(floor(i / 64) as int)], i % 64) & 1 = 0), '\n')")
    return cut.select(
        "doc_id",
        F.when(F.col("words").isNotNull(), kept).otherwise(F.col("text")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many others share and it loses, and a digest of what stays."""
    kept = drop_shared_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
