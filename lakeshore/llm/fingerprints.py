"""Document fingerprints from closed syncmers, built from DataFrame functions only.

The letters of a text are short runs of characters.  A run ends after a byte
whose value is one more than a multiple of five, about every fourth or fifth, so
after a change the same runs begin again, with or without spaces.  Of all
sequences of ``RUN`` letters, a closed syncmer is one whose smallest letter hash
stands at an edge.  Whether a sequence is chosen depends on its own letters
only, so equal passages choose equal sequences wherever they stand, in texts of
any length.  The smallest hashes of the chosen ones are a text's fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.session import cut_lineage, read_table

RUN = 3
#: Bytes up to one that ends a letter; where none comes, a letter has 16 bytes.
LETTER = "(?s)[^" + "".join(f"\\x{byte:02x}" for byte in range(1, 256, 5)) + "]{0,15}."
SKETCH_SIZE = 64


def syncmers(letters: str, run: int) -> Column:
    """Hashes of the closed syncmers of an array column of letter hashes.

    Fewer letters than ``run`` make one sequence; no letters make none.
    """

    def chosen(at: Column) -> Column:
        inner = [F.get(F.col(letters), at + i) for i in range(run)]
        return F.when(F.coalesce(F.least(inner[0], inner[-1]) <= F.least(*inner), F.lit(True)), F.hash(*inner))

    starts = F.sequence(F.lit(0), F.greatest(F.size(letters) - run, F.lit(0)))
    return F.when(F.size(letters) > 0, F.array_compact(F.transform(starts, chosen))).otherwise(F.array().cast("array<int>"))


def with_sketch(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``, the ``SKETCH_SIZE`` smallest distinct syncmer hashes of column ``text``, ascending; a null text has none."""
    one_byte_each = F.decode(F.col(text).cast("binary"), "ISO-8859-1")
    letters = F.transform(F.regexp_extract_all(one_byte_each, F.lit(LETTER), F.lit(0)), lambda letter: F.hash(letter))
    hashed = docs.withColumn("letter_hashes", F.coalesce(letters, F.array().cast("array<int>")))
    return hashed.withColumn(name, F.slice(F.sort_array(F.array_distinct(syncmers("letter_hashes", RUN))), 1, SKETCH_SIZE)).drop("letter_hashes")


def as_text(sketch: Column) -> Column:
    """A sketch as one string of 8 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of syncmers that two sketches have in common; 1 if both are empty."""
    both = F.slice(F.sort_array(F.array_union(one, other)), 1, SKETCH_SIZE)
    common = F.size(F.array_intersect(F.array_intersect(both, one), other))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def following(ids: DataFrame, key: str) -> DataFrame:
    """Adds ``next_key``: the next key in ascending order, after the last one the first.

    Rows are range-partitioned; a partition's last row takes its successor from a
    table with one row per partition.
    """
    ranged = cut_lineage(ids.repartitionByRange(key).withColumn("part", F.spark_partition_id()))
    firsts = ranged.groupBy("part").agg(F.min(key).alias("first_key"))
    order = Window.orderBy("part")
    later = F.coalesce(F.lead("first_key").over(order), F.min("first_key").over(order))
    firsts = firsts.select("part", later.alias("later_key"))
    within = F.lead(key).over(Window.partitionBy("part").orderBy(key))
    return ranged.withColumn("within", within).join(F.broadcast(firsts), "part").select(*ids.columns, F.coalesce("within", "later_key").alias("next_key"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint``: equal texts have equal fingerprints, a null or empty text has an empty one."""
    return with_sketch(docs.select("doc_id", "text"), "text", "sketch").select("doc_id", as_text(F.col("sketch")).alias("fingerprint"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited version ends in the beginning of the next document instead of its
    own last quarter.  ``doc_id`` identifies a document.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = following(docs.select("doc_id", F.char_length("text").alias("n_chars")), "doc_id")
    placed = with_sketch(docs, "text", "sketch").repartition("doc_id")
    moved = F.floor(F.col("n_chars") / 4).cast("int")
    order = order.select(F.col("doc_id").alias("before"), F.col("next_key").alias("doc_id"), "n_chars", moved.alias("moved"))
    heads = placed.join(order, "doc_id").select(
        F.col("before").alias("doc_id"), "n_chars", "moved",
        F.substring("text", F.lit(1), F.col("moved")).alias("head"), F.col("sketch").alias("next_sketch"),
    )
    kept = F.substring("text", F.lit(1), F.col("n_chars") - F.col("moved"))
    edited = placed.join(heads, "doc_id").withColumn("edited", F.concat(kept, F.col("head"))).drop("text", "head")
    compared = with_sketch(edited, "edited", "edited_sketch")
    return compared.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
