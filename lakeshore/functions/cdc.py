"""Decoding of change-capture messages for the order-items table.

A message value is a UTF-8 JSON envelope ``{"schema": …, "payload": {"before",
"after", "source", "op", "ts_ms"}}``; the key is ``{"Order_ID", "Product_ID"}``.
Decoding is a single ``from_json`` with a declared schema, so it runs in the
JVM, prunes unused fields and works identically on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_ITEM_FIELDS = ["Order_ID", "Product_ID", "Amount", "Price_Sold", "Margin"]

ORDER_ITEM_TYPE = T.StructType(
    [
        T.StructField("Order_ID", T.IntegerType()),
        T.StructField("Product_ID", T.IntegerType()),
        T.StructField("Amount", T.IntegerType()),
        T.StructField("Price_Sold", T.FloatType()),
        T.StructField("Margin", T.FloatType()),
    ]
)

ENVELOPE_TYPE = T.StructType(
    [
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("after", ORDER_ITEM_TYPE),
                    T.StructField(
                        "source",
                        T.StructType(
                            [
                                T.StructField("version", T.StringType()),
                                T.StructField("ts_ms", T.LongType()),
                            ]
                        ),
                    ),
                    T.StructField("op", T.StringType()),
                ]
            ),
        )
    ]
)

KEY_TYPE = T.StructType(
    [T.StructField("Order_ID", T.IntegerType()), T.StructField("Product_ID", T.IntegerType())]
)

# Epoch milliseconds of 0001-01-01 and 9999-12-31T23:59:59.999 UTC: the timestamp range.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999

MESSAGE_ID = ["topic", "kafka_partition", "msg_offset"]
ARRIVAL_ORDER = ["broker_ts", "kafka_partition", "msg_offset"]

DECODED_COLUMNS = MESSAGE_ID + ORDER_ITEM_FIELDS + ["version", "ts_ms", "event_time"]


def finite(c: Column) -> Column:
    """Null out NaN and infinities, which no JSON number within float range yields."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def with_envelope(messages: DataFrame, value: str = "value", envelope_type: T.StructType = ENVELOPE_TYPE) -> DataFrame:
    """Add ``envelope``, the parsed message; null when the value is null or not one JSON value.

    ``from_json`` ignores what follows the first value.  The text is therefore
    read as the first field of an object, whose second field is only reached
    when the text ends where its value does.  ``inline`` makes the result a row of
    its own: neither a filter nor several fields taken from it repeat the parse.
    """
    framed = F.concat(F.lit('{"_message": '), F.col(value).cast("string"), F.lit(', "_message_end": 1}'))
    whole = T.StructType([T.StructField("_message", envelope_type), T.StructField("_message_end", T.IntegerType())])
    parsed = messages.select("*", F.inline(F.array(F.from_json(framed, whole))))
    return parsed.withColumn("envelope", F.when(F.col("_message_end") == 1, F.col("_message"))).drop("_message", "_message_end")


def message_key(key: Column | str = "msg_key") -> Column:
    """The parsed message key struct (Order_ID, Product_ID)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.from_json(k.cast("string"), KEY_TYPE)


def event_time_from_millis(ms: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp, milliseconds kept; null when out of range."""
    return F.when(ms.between(_MIN_MS, _MAX_MS), F.timestamp_millis(ms))


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten every message into order-item fields, version, ts_ms and event_time.

    Tombstones and unparseable values decode to nulls; a null ``after`` nulls
    the five order-item fields.  ``keep`` lists extra input columns to carry.
    """
    keep = keep if keep is not None else MESSAGE_ID
    payload = F.col("envelope.payload")
    after, source = payload["after"], payload["source"]
    ts_ms = source["ts_ms"]
    return with_envelope(messages).select(
        *[F.col(c) for c in keep],
        after["Order_ID"].alias("Order_ID"),
        after["Product_ID"].alias("Product_ID"),
        after["Amount"].alias("Amount"),
        finite(after["Price_Sold"]).alias("Price_Sold"),
        finite(after["Margin"]).alias("Margin"),
        source["version"].alias("version"),
        ts_ms.alias("ts_ms"),
        event_time_from_millis(ts_ms).alias("event_time"),
    )


def decode_changes(messages: DataFrame, require_key: bool = True) -> DataFrame:
    """Messages that are changes: parsed value, key with both ids, op c/u/d.

    With ``require_key=False`` messages whose key lacks an id are kept too.

    Returns the key ids, op, the after-image fields and the ordering columns
    (ts_ms, broker_ts, kafka_partition, msg_offset).
    """
    payload = F.col("envelope.payload")
    key, after = F.col("_key"), payload["after"]
    parsed = with_envelope(messages.withColumn("_key", message_key("msg_key"))).select(
        key["Order_ID"].alias("Order_ID"),
        key["Product_ID"].alias("Product_ID"),
        payload["op"].alias("op"),
        after["Amount"].alias("Amount"),
        finite(after["Price_Sold"]).alias("Price_Sold"),
        finite(after["Margin"]).alias("Margin"),
        payload["source"]["ts_ms"].alias("ts_ms"),
        "broker_ts",
        "kafka_partition",
        "msg_offset",
        F.col("envelope").isNotNull().alias("_parsed"),
    )
    keep = F.col("_parsed") & F.col("op").isin("c", "u", "d")
    if require_key:
        keep = keep & F.col("Order_ID").isNotNull() & F.col("Product_ID").isNotNull()
    return parsed.filter(keep).drop("_parsed")


def change_order() -> Column:
    """Sort key of a change: commit time, then arrival time, partition and offset."""
    return F.struct("ts_ms", "broker_ts", "kafka_partition", "msg_offset")


def latest_change_per_key(changes: DataFrame, ops: list[str] | None = None) -> DataFrame:
    """The last change per (Order_ID, Product_ID), optionally among ``ops`` only.

    ``max_by`` over a struct sort key is a plain aggregate, so Spark combines
    partially on the map side and a hot product never becomes one huge group.
    """
    if ops is not None:
        changes = changes.filter(F.col("op").isin(*ops))
    last = F.max_by(
        F.struct("op", "Amount", "Price_Sold", "Margin"),
        change_order(),
    )
    return (
        changes.groupBy("Order_ID", "Product_ID")
        .agg(last.alias("_last"))
        .select("Order_ID", "Product_ID", "_last.*")
    )


def _sql_int(path: str, dtype: str = "INTEGER") -> str:
    return (
        f"CASE WHEN json_type(j, '{path}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract_string(j, '{path}') AS {dtype}) END"
    )


def _sql_float(path: str) -> str:
    return (
        f"CASE WHEN json_type(j, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(json_extract_string(j, '{path}') AS FLOAT) END"
    )


def _sql_key_int(path: str) -> str:
    return (
        f"CASE WHEN json_type(k, '{path}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract_string(k, '{path}') AS INTEGER) END"
    )


# DuckDB: the change topic decoded into typed fields (a CTE named ``decoded``).
# A field of the wrong JSON type, out of range, missing or null reads as null.
DECODED_MESSAGES_SQL = f"""
raw_messages AS (
    SELECT topic, kafka_partition, msg_offset, broker_ts,
           CASE WHEN json_valid(try(decode(value))) THEN json(try(decode(value))) END AS j,
           CASE WHEN json_valid(try(decode(msg_key))) THEN json(try(decode(msg_key))) END AS k
    FROM change_messages
),
decoded AS (
    SELECT topic, kafka_partition, msg_offset, broker_ts, j,
           {_sql_int('$.payload.after.Order_ID')} AS Order_ID,
           {_sql_int('$.payload.after.Product_ID')} AS Product_ID,
           {_sql_int('$.payload.after.Amount')} AS Amount,
           {_sql_float('$.payload.after.Price_Sold')} AS Price_Sold,
           {_sql_float('$.payload.after.Margin')} AS Margin,
           CASE WHEN json_type(j, '$.payload.source.version') = 'VARCHAR'
                THEN json_extract_string(j, '$.payload.source.version') END AS version,
           {_sql_int('$.payload.source.ts_ms', 'BIGINT')} AS ts_ms,
           CASE WHEN json_type(j, '$.payload.op') = 'VARCHAR'
                THEN json_extract_string(j, '$.payload.op') END AS op,
           {_sql_key_int('$.Order_ID')} AS key_order,
           {_sql_key_int('$.Product_ID')} AS key_product
    FROM raw_messages
),
timed AS (
    SELECT *, CASE WHEN ts_ms IS NOT NULL THEN epoch_ms(ts_ms) END AS event_time FROM decoded
)
"""
