"""Window totals of the change topic with Spark's built-in watermark.

The state store holds the open windows, and the watermark moves once per
micro-batch: a message counts unless its window ended at or before the
watermark its micro-batch started with.  ``monitor`` judges every message by
itself instead, so it may drop some that count here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions.cdc import decode_messages
from lakeshore.plans.watermark import DELAY_SECONDS, WINDOW_SECONDS


def native_window_totals(messages: DataFrame) -> DataFrame:
    """Sum of prices per window and product, as a streaming aggregate in append mode."""
    decoded = decode_messages(messages, keep=[]).filter(F.col("event_time").isNotNull())
    return (
        decoded.withWatermark("event_time", f"{DELAY_SECONDS} seconds")
        .groupBy(F.window("event_time", f"{WINDOW_SECONDS} seconds").alias("window"), "Product_ID")
        .agg(F.sum(F.col("Price_Sold").cast("double")).alias("Total_Price_Sold_Per_5_Minutes"))
    )


def start_native_totals(messages: DataFrame, root: str, available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Append each window to ``root``/totals once it is closed; continues from the checkpoint beside it."""
    writer = native_window_totals(messages).writeStream.outputMode("append").format("parquet")
    writer = writer.option("path", f"{root}/totals").option("checkpointLocation", f"{root}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def run_native_totals(messages: DataFrame, root: str) -> None:
    """Read everything available and stop; a failure of the query is raised."""
    start_native_totals(messages, root).awaitTermination()


def read_native_totals(spark: SparkSession, root: str) -> DataFrame:
    """All windows written so far."""
    return spark.read.parquet(f"{root}/totals")
