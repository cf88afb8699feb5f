"""Event-time watermark semantics evaluated exactly, message by message.

Messages are taken in arrival order (broker_ts, kafka_partition, msg_offset).
The watermark after a message is the largest event time so far minus the
delay.  A message is late when its tumbling window ends at or before the
watermark in force just before it.  Closed windows are those ending at or
before the final watermark.

The running maximum is an ordered prefix scan over the whole topic, run as a
range-partitioned two-pass scan (``exclusive_running_max``) rather than a
single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.cdc import ARRIVAL_ORDER, DECODED_MESSAGES_SQL, decode_messages
from lakeshore.operators.scan import exclusive_running_max
from lakeshore.session import read_table

WINDOW_SECONDS = 300
DELAY_SECONDS = 30
MICROS = 1_000_000


def window_start_micros(event_micros: Column, window_seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned tumbling window holding the instant, in microseconds."""
    size = window_seconds * MICROS
    return event_micros - F.pmod(event_micros, F.lit(size))


def judge_lateness(
    decoded: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
    seed_max_micros: int | None = None,
) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``watermark`` and ``late`` to decoded messages.

    Rows with a null event_time are dropped.  ``seed_max_micros`` is the
    largest event time of messages that arrived before this frame.
    """
    timed = decoded.filter(F.col("event_time").isNotNull()).withColumn(
        "_t", F.unix_micros("event_time")
    )
    scanned = exclusive_running_max(timed, ARRIVAL_ORDER, "_t", "_max_before", seed=seed_max_micros)
    start = window_start_micros(F.col("_t"), window_seconds)
    end = start + F.lit(window_seconds * MICROS)
    wm = F.col("_max_before") - F.lit(delay_seconds * MICROS)
    return scanned.select(
        "*",
        F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(end).alias("window_end"),
        F.timestamp_micros(wm).alias("watermark"),
        F.coalesce(end <= wm, F.lit(False)).alias("late"),
    ).drop("_max_before")


def window_totals(judged: DataFrame) -> DataFrame:
    """Totals of Price_Sold over kept (not late) messages per window and product."""
    return (
        judged.filter(~F.col("late"))
        .groupBy("window_start", "window_end", "Product_ID")
        .agg(F.sum(F.col("Price_Sold").cast("double")).alias("Total_Price_Sold_Per_5_Minutes"))
    )


def as_window_rows(totals: DataFrame) -> DataFrame:
    """Output shape: window struct, Product_ID, total."""
    return totals.select(
        F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("window"),
        "Product_ID",
        "Total_Price_Sold_Per_5_Minutes",
    )


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = read_table(spark, tables_dir, "change_messages")
    return decode_messages(messages, keep=["topic", "kafka_partition", "msg_offset", "broker_ts"])


def stream_window_totals_of(decoded: DataFrame) -> DataFrame:
    """Closed 5-minute product totals with a 30-second watermark, exact per message."""
    judged = judge_lateness(decoded)
    final = judged.agg(
        F.timestamp_micros(F.max("_t") - F.lit(DELAY_SECONDS * MICROS)).alias("_final")
    )
    closed = (
        window_totals(judged)
        .crossJoin(F.broadcast(final))
        .filter(F.col("window_end") <= F.col("_final"))
    )
    return as_window_rows(closed)


def stream_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute product totals as a 30-second watermark closes their windows."""
    return stream_window_totals_of(_decoded(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change messages a 30-second watermark drops as too late for their window."""
    judged = judge_lateness(_decoded(spark, tables_dir))
    return judged.filter("late").select(
        "topic", "kafka_partition", "msg_offset", "Product_ID", "event_time", "window_end", "watermark"
    )


# DuckDB statements of the same results, used to test the jobs above: the
# watermark before each message is a running maximum over earlier arrivals.
JUDGED_MESSAGES_SQL = f"""
{DECODED_MESSAGES_SQL},
scanned AS (
    SELECT *, epoch_us(event_time) AS t,
           max(epoch_us(event_time)) OVER (
               ORDER BY broker_ts, kafka_partition, msg_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM timed WHERE event_time IS NOT NULL
),
judged AS (
    SELECT *, t - (((t % 300000000) + 300000000) % 300000000) AS ws,
           COALESCE(t - (((t % 300000000) + 300000000) % 300000000) + 300000000
                    <= max_before - 30000000, false) AS late
    FROM scanned
)
"""

LATE_MESSAGES_SQL = f"""
WITH {JUDGED_MESSAGES_SQL}
SELECT topic, kafka_partition, msg_offset, Product_ID, event_time,
       make_timestamp(ws + 300000000) AS window_end, make_timestamp(max_before - 30000000) AS watermark
FROM judged WHERE late
"""

CLOSED_WINDOW_TOTALS_SQL = f"""
WITH {JUDGED_MESSAGES_SQL},
totals AS (
    SELECT ws, Product_ID, SUM(CAST(Price_Sold AS DOUBLE)) AS total
    FROM judged WHERE NOT late GROUP BY ws, Product_ID
)
SELECT {{'start': make_timestamp(ws), 'end': make_timestamp(ws + 300000000)}} AS window,
       Product_ID, total AS Total_Price_Sold_Per_5_Minutes
FROM totals
WHERE ws + 300000000 <= (SELECT max(t) FROM judged) - 30000000
"""
