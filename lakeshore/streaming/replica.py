"""A current copy of a keyed table, kept from its change stream as numbered versions.

Changes may arrive late, twice or out of order.  Per key the last change by
commit time counts, and a deleted key stays known with the time of its
deletion, so that an older change arriving later does not bring it back.

Every micro-batch writes one folder named by its id: ``latest`` with the last
change of every key, ``changed`` with the rows that became different, and at
the end ``_meta`` with the version number.  A micro-batch that runs again starts
from the same earlier folder and writes the same files, so it makes no version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.cdc import finite, with_envelope
from lakeshore.streaming.monitor import latest_batch_before

PRODUCT_TYPE = T.StructType([T.StructField("Name", T.StringType()), T.StructField("List_Price", T.DoubleType())])
_SOURCE_TYPE = T.StructType([T.StructField("ts_ms", T.LongType())])
_PAYLOAD_TYPE = T.StructType([T.StructField("after", PRODUCT_TYPE), T.StructField("source", _SOURCE_TYPE), T.StructField("op", T.StringType())])
PRODUCT_ENVELOPE = T.StructType([T.StructField("payload", _PAYLOAD_TYPE)])

VALUES = ["Name", "List_Price"]
ORDER = ["ts_ms", "broker_ts", "kafka_partition", "msg_offset"]
LATEST_SCHEMA = "Product_ID long, ts_ms long, broker_ts timestamp, kafka_partition int, msg_offset long, op string, Name string, List_Price double"
CHANGED_SCHEMA = "version int, day date, Product_ID long, change string, Name string, List_Price double"
META_SCHEMA = "version int"


class VersionNotKeptError(ValueError):
    """Raised when a version is asked for that the copy never had."""


def product_changes(messages: DataFrame) -> DataFrame:
    """The changes among ``messages``: key, order, operation and new values; all other messages are left out."""
    key = F.from_json(F.col("msg_key").cast("string"), "Product_ID long")["Product_ID"]
    payload = F.col("envelope.payload")
    changes = with_envelope(messages, envelope_type=PRODUCT_ENVELOPE).select(
        key.alias("Product_ID"), payload["source"]["ts_ms"].alias("ts_ms"), *ORDER[1:], payload["op"].alias("op"),
        payload["after"]["Name"].alias("Name"), finite(payload["after"]["List_Price"]).alias("List_Price"),
    )
    return changes.filter(F.col("op").isin("r", "c", "u", "d") & F.col("ts_ms").isNotNull() & F.col("Product_ID").isNotNull())


def with_changes(known: DataFrame, changes: DataFrame) -> DataFrame:
    """The last change of every key after ``changes``, with what became of its row in ``change``.

    Of a key that a large share of all changes belongs to, one row per task is moved.
    """
    row = F.struct(*ORDER, "op", *VALUES)
    both = known.withColumn("known", F.lit(True)).unionByName(changes.withColumn("known", F.lit(False)))
    merged = both.groupBy("Product_ID").agg(F.max_by(row, F.struct(*ORDER, ~F.col("known"))).alias("now"), F.max(F.when(F.col("known"), row)).alias("before"))
    there, was_there = F.col("now.op") != "d", F.coalesce(F.col("before.op") != "d", F.lit(False))
    same = F.struct(*[F.col(f"now.{c}") for c in VALUES]).eqNullSafe(F.struct(*[F.col(f"before.{c}") for c in VALUES]))
    change = F.when(there & ~was_there, "insert").when(~there & was_there, "delete").when(there & was_there & ~same, "update")
    return merged.select("Product_ID", "now.*", change.alias("change"))


@dataclass
class ReplicaWriter:
    """``foreachBatch`` sink that keeps the copy under ``path``."""

    path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = latest_batch_before(spark, self.path, batch_id)
        known, version = spark.createDataFrame([], LATEST_SCHEMA), 0
        if previous is not None:
            known = spark.read.schema(LATEST_SCHEMA).parquet(f"{self.path}/batch={previous}/latest")
            version = spark.read.schema(META_SCHEMA).parquet(f"{self.path}/batch={previous}/_meta").first()["version"]
        folder = f"{self.path}/batch={batch_id}"
        with_changes(known, product_changes(batch)).write.mode("overwrite").parquet(f"{folder}/latest")
        first = batch.agg(F.floor(F.unix_seconds(F.min("broker_ts")) / 86400).cast("int").alias("day")).first()["day"]
        changed = spark.read.parquet(f"{folder}/latest").filter("change is not null")
        numbers = {"version": F.lit(version + 1), "day": F.date_from_unix_date(F.lit(first).cast("int"))}
        values = [F.when(F.col("change") != "delete", F.col(c)).alias(c) for c in VALUES]
        changed.withColumns(numbers).select("version", "day", "Product_ID", "change", *values).write.mode("overwrite").parquet(f"{folder}/changed")
        made = not spark.read.schema(CHANGED_SCHEMA).parquet(f"{folder}/changed").isEmpty()
        spark.createDataFrame([(version + made,)], META_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_meta")


def run_replica(messages: DataFrame, root: str) -> None:
    """Bring the copy under ``root`` up to date with everything available; continues from its checkpoint."""
    writer = messages.writeStream.foreachBatch(ReplicaWriter(f"{root}/copy")).option("checkpointLocation", f"{root}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def read_replica_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per version, the rows it inserted, updated or deleted."""
    return spark.read.schema(CHANGED_SCHEMA).parquet(f"{root}/copy/batch=*/changed")


def read_replica(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The table (Product_ID, Name, List_Price) as it was after ``version``, or as it is now."""
    kept = spark.read.schema(META_SCHEMA).parquet(f"{root}/copy/batch=*/_meta")
    batch = F.regexp_extract(F.input_file_name(), r"batch=(\d+)/", 1).cast("long")
    found = kept.select("version", batch.alias("batch")).filter(F.lit(version is None) | (F.col("version") == (version or 0))).agg(F.max("batch")).first()[0]
    if found is None:
        raise VersionNotKeptError(f"the copy has no version {version}")
    return spark.read.schema(LATEST_SCHEMA).parquet(f"{root}/copy/batch={found}/latest").filter("op <> 'd'").select("Product_ID", *VALUES)
