"""Sales monitor over the order-items change topic, with Structured Streaming.

One decoded message stream feeds two queries that run together, each with its
own checkpoint:

* window totals: 5-minute product totals, each window appended once to a
  Parquet folder when a 30-second watermark closes it;
* margin alerts: messages selling below a 10% margin, written per micro-batch.

Both sinks are ``foreachBatch`` writers keyed by the micro-batch id: batch ``b``
writes only the folder ``batch=b`` (overwritten on a replay), so a batch that
Spark re-runs after a failure or restart writes the same rows again instead of
extra ones.

The window query applies the watermark message by message in arrival order
(broker_ts, kafka_partition, msg_offset), not once per micro-batch as Spark's
built-in ``withWatermark`` does, so its output does not depend on how the
topic is cut into micro-batches.  It carries the running maximum event time
and the still-open windows from batch to batch in a small state folder
(``state/batch=<b>``).  ``native_totals`` writes the same totals with the
built-in per-micro-batch watermark and Spark's own state store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions.cdc import decode_messages
from lakeshore.plans.changes import low_margin_rows
from lakeshore.plans.watermark import (
    DELAY_SECONDS,
    MICROS,
    WINDOW_SECONDS,
    as_window_rows,
    judge_lateness,
)

# Message schema of the change topic, declared up front for the stream source.
MESSAGE_SCHEMA = (
    "topic string, kafka_partition int, msg_offset long, msg_key binary, "
    "value binary, broker_ts timestamp"
)
STATE_SCHEMA = (
    "window_start timestamp, window_end timestamp, Product_ID int, "
    "total double, priced long"
)
META_SCHEMA = "max_micros long"


def read_topic_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The change topic as a stream from its earliest offset.

    ``fmt='kafka'`` subscribes to the topic named by ``source`` (where the Kafka
    connector is deployed); any file format reads a landing folder of message
    files with the declared message schema.
    """
    options = dict(options or {})
    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("subscribe", source)
            .option("startingOffsets", "earliest")
            .options(**options)
            .load()
        )
        return raw.select(
            "topic",
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("key").alias("msg_key"),
            "value",
            F.col("timestamp").alias("broker_ts"),
        )
    return spark.readStream.schema(MESSAGE_SCHEMA).format(fmt).options(**options).load(source)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def latest_batch_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """Highest ``batch=<n>`` folder under ``root`` with n < batch_id."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return None
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            n = int(name[6:])
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_meta/_SUCCESS")
            if n < batch_id and fs.exists(done):
                found.append(n)
    return max(found) if found else None


@dataclass
class WindowTotalsWriter:
    """``foreachBatch`` sink appending closed windows, exact per-message watermark."""

    output_path: str
    state_path: str
    window_seconds: int = WINDOW_SECONDS
    delay_seconds: int = DELAY_SECONDS

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = latest_batch_before(spark, self.state_path, batch_id)
        if previous is None:
            open_windows = spark.createDataFrame([], STATE_SCHEMA)
            prior_max = None
        else:
            base = f"{self.state_path}/batch={previous}"
            open_windows = spark.read.schema(STATE_SCHEMA).parquet(f"{base}/open")
            prior_max = spark.read.schema(META_SCHEMA).parquet(f"{base}/_meta").first()["max_micros"]

        decoded = decode_messages(batch, keep=["topic", "kafka_partition", "msg_offset", "broker_ts"])
        judged = judge_lateness(
            decoded, self.window_seconds, self.delay_seconds, seed_max_micros=prior_max
        )
        batch_max = judged.agg(F.max("_t").alias("m")).first()["m"]
        maxima = [m for m in (prior_max, batch_max) if m is not None]
        new_max = max(maxima) if maxima else None

        partial = (
            judged.filter(~F.col("late"))
            .groupBy("window_start", "window_end", "Product_ID")
            .agg(
                F.coalesce(F.sum(F.col("Price_Sold").cast("double")), F.lit(0.0)).alias("total"),
                F.count("Price_Sold").alias("priced"),
            )
        )
        merged = (
            open_windows.unionByName(partial)
            .groupBy("window_start", "window_end", "Product_ID")
            .agg(F.sum("total").alias("total"), F.sum("priced").alias("priced"))
        )
        if new_max is None:
            closed_cond = F.lit(False)
        else:
            final_wm = F.timestamp_micros(F.lit(new_max - self.delay_seconds * MICROS))
            closed_cond = F.col("window_end") <= final_wm
        merged = merged.cache()
        closed = merged.filter(closed_cond).select(
            "window_start",
            "window_end",
            "Product_ID",
            F.when(F.col("priced") > 0, F.col("total")).alias("Total_Price_Sold_Per_5_Minutes"),
        )
        closed.write.mode("overwrite").parquet(f"{self.output_path}/batch={batch_id}")
        state = f"{self.state_path}/batch={batch_id}"
        merged.filter(~closed_cond).write.mode("overwrite").parquet(f"{state}/open")
        spark.createDataFrame([(new_max,)], META_SCHEMA).write.mode("overwrite").parquet(f"{state}/_meta")
        merged.unpersist()


@dataclass
class AlertWriter:
    """``foreachBatch`` sink writing the batch's low-margin alerts to ``batch=<id>``."""

    output_path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch)
        alerts = low_margin_rows(decoded)
        alerts.write.mode("overwrite").parquet(f"{self.output_path}/batch={batch_id}")


@dataclass(frozen=True)
class MonitorPaths:
    """Output and checkpoint folders of the sales monitor."""

    root: str

    @property
    def totals(self) -> str:
        return f"{self.root}/window_totals"

    @property
    def totals_state(self) -> str:
        return f"{self.root}/window_state"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def totals_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/window_totals"

    @property
    def alerts_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/alerts"


def start_sales_monitor(
    messages: DataFrame, paths: MonitorPaths, available_now: bool = True, interval: str = "10 seconds"
) -> list[StreamingQuery]:
    """Start the window-totals and alert queries on one message stream."""

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)

    totals = trigger(
        messages.writeStream.foreachBatch(WindowTotalsWriter(paths.totals, paths.totals_state))
        .option("checkpointLocation", paths.totals_checkpoint)
    ).start()
    alerts = trigger(
        messages.writeStream.foreachBatch(AlertWriter(paths.alerts)).option(
            "checkpointLocation", paths.alerts_checkpoint
        )
    ).start()
    return [totals, alerts]


def run_sales_monitor(messages: DataFrame, paths: MonitorPaths, timeout_seconds: float | None = None) -> None:
    """Start both queries, wait for them to finish and re-raise failures.

    Raises ``TimeoutError`` if a query is still running after ``timeout_seconds``,
    because its output would be incomplete; the next run continues from the checkpoints.
    """
    queries = start_sales_monitor(messages, paths, available_now=True)
    try:
        for query in queries:
            if query.awaitTermination(timeout_seconds) is False:
                raise TimeoutError(f"the monitor did not finish within {timeout_seconds} seconds")
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def read_window_totals(spark: SparkSession, paths: MonitorPaths) -> DataFrame:
    """Final contents of the totals folder."""
    totals = spark.read.parquet(paths.totals)
    return as_window_rows(totals.drop("batch"))


def read_alerts(spark: SparkSession, paths: MonitorPaths) -> DataFrame:
    """All alerts written so far."""
    return spark.read.parquet(paths.alerts).drop("batch")
