"""Batch jobs over the order-items change topic and its snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.cdc import (
    DECODED_MESSAGES_SQL,
    ORDER_ITEM_FIELDS,
    decode_changes,
    decode_messages,
    event_time_from_millis,
    latest_change_per_key,
)
from lakeshore.operators.merge import match_counts
from lakeshore.operators.scan import with_next
from lakeshore.session import read_table, scratch_dir

WINDOW_DURATION = "5 minutes"
LOW_MARGIN = 0.10


def cdc_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change message flattened into order-item fields and an event time."""
    return decode_messages(read_table(spark, tables_dir, "change_messages"))


def window_totals_of(decoded: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Sum of Price_Sold per tumbling event-time window and product (no watermark)."""
    return (
        decoded.filter(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", duration).alias("window"), "Product_ID")
        .agg(F.sum(F.col("Price_Sold").cast("double")).alias("Total_Price_Sold_Per_5_Minutes"))
    )


def product_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute product totals over the whole topic, late messages included."""
    decoded = decode_messages(read_table(spark, tables_dir, "change_messages"), keep=[])
    return window_totals_of(decoded)


def low_margin_rows(decoded: DataFrame, threshold: float = LOW_MARGIN) -> DataFrame:
    """Decoded messages selling below the margin threshold (null margins never alert)."""
    return decoded.filter(F.col("Margin") < F.lit(threshold)).select(
        "topic", "kafka_partition", "msg_offset", "Order_ID", "Product_ID", "Margin", "event_time"
    )


def margin_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per change message with a margin below 10%."""
    return low_margin_rows(decode_messages(read_table(spark, tables_dir, "change_messages")))


def apply_changes(snapshot: DataFrame, messages: DataFrame) -> DataFrame:
    """Current order-items table: the snapshot with the last change per key applied.

    Keys whose last change is a delete disappear; created or updated keys hold
    exactly one row from the key and the after-image; untouched keys keep their
    snapshot rows, repeats included.  Snapshot rows with a null Product_ID never
    match a change (SQL equality).
    """
    last = latest_change_per_key(decode_changes(messages))
    kept = snapshot.join(
        last.select("Order_ID", "Product_ID"), on=["Order_ID", "Product_ID"], how="left_anti"
    )
    upserted = last.filter(F.col("op") != "d").select(*ORDER_ITEM_FIELDS)
    return kept.select(*ORDER_ITEM_FIELDS).unionByName(upserted)


def order_items_cdc_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the change topic to the snapshot, write the merged table, read it back."""
    merged = apply_changes(
        read_table(spark, tables_dir, "order_item_snapshot"),
        read_table(spark, tables_dir, "change_messages"),
    )
    path = scratch_dir(spark, "order-items-current")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


DAY_MS = 86_400_000


def change_periods(messages: DataFrame) -> DataFrame:
    """Which values each order item had from when to when, from its change messages.

    Of several changes of a key at one time the last to arrive counts.  A
    deletion ends the period before it and starts none; the last period of a
    key that still exists is open.
    """
    arrival = F.struct("broker_ts", "kafka_partition", "msg_offset")
    changes = decode_changes(messages).filter("ts_ms is not null")
    settled = changes.groupBy("Order_ID", "Product_ID", "ts_ms").agg(F.max_by(F.struct("op", "Amount", "Price_Sold", "Margin"), arrival).alias("last"))
    ended = with_next(settled, ["Order_ID", "Product_ID"], "ts_ms", "next_ms", DAY_MS)
    return ended.filter("last.op <> 'd'").select(
        "Order_ID",
        "Product_ID",
        event_time_from_millis(F.col("ts_ms")).alias("valid_from"),
        event_time_from_millis(F.col("next_ms")).alias("valid_to"),
        "last.Amount",
        "last.Price_Sold",
        "last.Margin",
    )


def order_item_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table of all order items, written and read back."""
    path = scratch_dir(spark, "order-item-periods")
    change_periods(read_table(spark, tables_dir, "change_messages")).write.parquet(path)
    return spark.read.parquet(path)


# Product references across the snapshot and the decoded topic, as one SQL statement.
PRODUCT_REFERENCE_SQL = """
WITH snapshot_products AS (
    SELECT Product_ID FROM {snapshot}
),
topic_products AS (
    SELECT Product_ID FROM {decoded}
),
all_products AS (
    SELECT Product_ID FROM snapshot_products
    UNION ALL
    SELECT Product_ID FROM topic_products
)
SELECT Product_ID, COUNT(*) AS rows
FROM all_products
GROUP BY Product_ID
"""

# Every product id known to either side, once.
PRODUCT_UNION_SQL = """
SELECT Product_ID FROM {snapshot}
UNION
SELECT Product_ID FROM {decoded}
"""


def sql_cte_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count product references across snapshot and topic with WITH and UNION ALL."""
    snapshot = read_table(spark, tables_dir, "order_item_snapshot")
    decoded = decode_messages(read_table(spark, tables_dir, "change_messages"), keep=[])
    return spark.sql(PRODUCT_REFERENCE_SQL, snapshot=snapshot, decoded=decoded)


def union_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All product ids of the snapshot or the topic, each once."""
    snapshot = read_table(spark, tables_dir, "order_item_snapshot")
    decoded = decode_messages(read_table(spark, tables_dir, "change_messages"), keep=[])
    return spark.sql(PRODUCT_UNION_SQL, snapshot=snapshot, decoded=decoded)


def update_source(messages: DataFrame) -> DataFrame:
    """After-images of every parsed update message, ids taken from the key."""
    return (
        decode_changes(messages, require_key=False)
        .filter(F.col("op") == "u")
        .select(*ORDER_ITEM_FIELDS)
    )


def match_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-item keys classed as in the snapshot, in the updates, or both."""
    target = read_table(spark, tables_dir, "order_item_snapshot")
    source = update_source(read_table(spark, tables_dir, "change_messages"))
    return match_counts(target, source, ["Order_ID", "Product_ID"])


# DuckDB statements of the same results, used to test the jobs above.

DECODED_CHANGES_SQL = f"""
WITH {DECODED_MESSAGES_SQL}
SELECT topic, kafka_partition, msg_offset, Order_ID, Product_ID, Amount, Price_Sold, Margin,
       version, ts_ms, event_time
FROM timed
"""

PRODUCT_WINDOW_TOTALS_SQL = f"""
WITH {DECODED_MESSAGES_SQL},
bucketed AS (
    SELECT Product_ID, Price_Sold, ts_ms - (((ts_ms % 300000) + 300000) % 300000) AS w
    FROM timed WHERE ts_ms IS NOT NULL
)
SELECT {{'start': epoch_ms(w), 'end': epoch_ms(w + 300000)}} AS window, Product_ID,
       SUM(CAST(Price_Sold AS DOUBLE)) AS Total_Price_Sold_Per_5_Minutes
FROM bucketed GROUP BY w, Product_ID
"""

LOW_MARGIN_ALERTS_SQL = f"""
WITH {DECODED_MESSAGES_SQL}
SELECT topic, kafka_partition, msg_offset, Order_ID, Product_ID, Margin, event_time
FROM timed WHERE CAST(Margin AS DOUBLE) < 0.1
"""

# Changes: parsed value, both key ids, op c/u/d; the last per key wins.
LAST_CHANGE_PER_KEY_SQL = """
changes AS (
    SELECT key_order, key_product, op, Amount, Price_Sold, Margin, ts_ms, broker_ts,
           kafka_partition, msg_offset
    FROM decoded
    WHERE j IS NOT NULL AND key_order IS NOT NULL AND key_product IS NOT NULL
      AND op IN ('c', 'u', 'd')
),
last_change AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY key_order, key_product
        ORDER BY ts_ms DESC NULLS LAST, broker_ts DESC, kafka_partition DESC, msg_offset DESC) = 1
)
"""

CURRENT_ORDER_ITEMS_SQL = f"""
WITH {DECODED_MESSAGES_SQL}, {LAST_CHANGE_PER_KEY_SQL}
SELECT s.Order_ID, s.Product_ID, s.Amount, s.Price_Sold, s.Margin
FROM order_item_snapshot s
WHERE NOT EXISTS (
    SELECT 1 FROM last_change c WHERE c.key_order = s.Order_ID AND c.key_product = s.Product_ID)
UNION ALL
SELECT key_order, key_product, Amount, Price_Sold, Margin FROM last_change WHERE op <> 'd'
"""

PRODUCT_REFERENCE_COUNT_SQL = f"""
WITH {DECODED_MESSAGES_SQL},
all_products AS (
    SELECT Product_ID FROM order_item_snapshot
    UNION ALL
    SELECT Product_ID FROM timed
)
SELECT Product_ID, COUNT(*) AS rows FROM all_products GROUP BY Product_ID
"""

KNOWN_PRODUCTS_SQL = f"""
WITH {DECODED_MESSAGES_SQL}
SELECT Product_ID FROM order_item_snapshot
UNION
SELECT Product_ID FROM timed
"""

KEY_PRESENCE_SQL = f"""
WITH {DECODED_MESSAGES_SQL},
t AS (SELECT Order_ID, Product_ID, COUNT(*) AS n FROM order_item_snapshot GROUP BY ALL),
s AS (
    SELECT key_order AS Order_ID, key_product AS Product_ID, COUNT(*) AS n
    FROM decoded WHERE j IS NOT NULL AND op = 'u' GROUP BY ALL
)
SELECT CASE WHEN t.n IS NOT NULL THEN t.Order_ID ELSE s.Order_ID END AS Order_ID,
       CASE WHEN t.n IS NOT NULL THEN t.Product_ID ELSE s.Product_ID END AS Product_ID,
       CASE WHEN t.n IS NOT NULL AND s.n IS NOT NULL THEN 'both'
            WHEN t.n IS NOT NULL THEN 'target_only' ELSE 'source_only' END AS side,
       COALESCE(t.n, 0) AS target_rows, COALESCE(s.n, 0) AS source_rows
FROM t FULL OUTER JOIN s ON t.Order_ID = s.Order_ID AND t.Product_ID = s.Product_ID
"""

CHANGE_PERIODS_SQL = f"""
WITH {DECODED_MESSAGES_SQL},
settled AS (
    SELECT key_order, key_product, op, ts_ms, Amount, Price_Sold, Margin FROM decoded
    WHERE j IS NOT NULL AND key_order IS NOT NULL AND key_product IS NOT NULL AND op IN ('c', 'u', 'd') AND ts_ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY key_order, key_product, ts_ms ORDER BY broker_ts DESC, kafka_partition DESC, msg_offset DESC) = 1
),
ended AS (
    SELECT *, lead(ts_ms) OVER (PARTITION BY key_order, key_product ORDER BY ts_ms) AS next_ms FROM settled
)
SELECT key_order AS Order_ID, key_product AS Product_ID, epoch_ms(ts_ms) AS valid_from, epoch_ms(next_ms) AS valid_to,
       Amount, Price_Sold, Margin
FROM ended WHERE op <> 'd'
"""
