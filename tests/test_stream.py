"""The sales monitor over a landing folder of change messages built here.

The messages are made up for the test: a few order-item updates with chosen
event times, margins and arrival order.
"""

from __future__ import annotations

import datetime as dt
import json

from lakeshore.plans.changes import low_margin_rows
from lakeshore.functions.cdc import decode_messages
from lakeshore.plans.watermark import judge_lateness
from lakeshore.streaming.monitor import (
    MonitorPaths,
    read_alerts,
    read_topic_stream,
    read_window_totals,
    run_sales_monitor,
)

EPOCH = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
BASE_MS = int(EPOCH.timestamp() * 1000)


def message(offset: int, event_second: int, price: float, margin, arrival_second: int):
    after = {"Order_ID": offset, "Product_ID": 7, "Amount": 1, "Price_Sold": price, "Margin": margin}
    value = {"schema": None, "payload": {"after": after, "source": {"version": "1", "ts_ms": BASE_MS + event_second * 1000}, "op": "u"}}
    key = {"Order_ID": offset, "Product_ID": 7}
    return (
        "topic.items",
        0,
        offset,
        bytearray(json.dumps(key).encode()),
        bytearray(json.dumps(value).encode()),
        EPOCH + dt.timedelta(seconds=arrival_second),
    )


SCHEMA = "topic string, kafka_partition int, msg_offset long, msg_key binary, value binary, broker_ts timestamp"


def test_late_messages_across_restarts(spark, workdir):
    landing = f"{workdir}/landing"
    paths = MonitorPaths(f"{workdir}/monitor")
    drops = [
        [message(0, 10, 1.0, 0.5, 1), message(1, 329, 2.0, 0.1, 2)],
        [message(2, 20, 4.0, None, 3), message(3, 330, 8.0, 0.05, 4)],
        [message(4, 30, 16.0, -0.2, 5), message(5, 700, 32.0, 0.3, 6)],
    ]
    written = []
    for drop in drops:
        spark.createDataFrame(drop, SCHEMA).write.mode("append").parquet(landing)
        run_sales_monitor(read_topic_stream(spark, landing), paths, timeout_seconds=300)
        try:
            rows = read_window_totals(spark, paths).collect()
        except Exception:
            rows = []
        written.append(sorted((r["window"]["start"].replace(tzinfo=None), r["Total_Price_Sold_Per_5_Minutes"]) for r in rows))
    start = EPOCH.replace(tzinfo=None)
    assert written[0] == []
    assert written[1] == [(start, 5.0)]
    assert written[2] == [(start, 5.0), (start + dt.timedelta(seconds=300), 10.0)]

    # A restart with nothing new writes nothing more.
    run_sales_monitor(read_topic_stream(spark, landing), paths, timeout_seconds=300)
    assert len(read_window_totals(spark, paths).collect()) == 2

    alerts = sorted(r["msg_offset"] for r in read_alerts(spark, paths).collect())
    assert alerts == [3, 4]  # 0.05 and a negative margin; exactly 0.1 and null do not alert

    batch = spark.createDataFrame([m for d in drops for m in d], SCHEMA)
    assert sorted(r["msg_offset"] for r in low_margin_rows(decode_messages(batch)).collect()) == alerts


def test_text_after_the_envelope_makes_it_unparseable(spark):
    good = message(1, 10, 5.0, 0.2, 1)
    values = [good[4], good[4] + b" junk", good[4] + b", " + good[4], bytearray(b"{"), None]  # damaged on purpose
    rows = [(*good[:2], offset, good[3], value, good[5]) for offset, value in enumerate(values)]
    decoded = decode_messages(spark.createDataFrame(rows, SCHEMA)).orderBy("msg_offset").collect()
    assert [r["Order_ID"] for r in decoded] == [1, None, None, None, None]


def test_event_time_far_in_the_future_is_judged(spark):
    far = 1000 * 365 * 86400
    rows = [message(1, 10, 5.0, 0.2, 1), message(2, far, 5.0, 0.2, 2), message(3, 20, 5.0, 0.2, 3)]
    decoded = decode_messages(spark.createDataFrame(rows, SCHEMA), keep=["topic", "kafka_partition", "msg_offset", "broker_ts"])
    judged = judge_lateness(decoded).select("msg_offset", "late").collect()
    assert sorted(map(tuple, judged)) == [(1, False), (2, False), (3, True)]
