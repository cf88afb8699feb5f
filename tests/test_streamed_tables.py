"""Streamed totals with the built-in watermark, and the copy of a table kept from its changes; all messages are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from lakeshore.streaming.monitor import MESSAGE_SCHEMA, read_topic_stream
from lakeshore.streaming.native_totals import read_native_totals, run_native_totals
from lakeshore.streaming.replica import ReplicaWriter, VersionNotKeptError, read_replica, read_replica_changes, run_replica

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
COUNTER = iter(range(10**6))


def message(spark_key: dict, payload: dict | None, arrival: int, offset: int | None = None) -> tuple:
    value = None if payload is None else bytearray(json.dumps({"schema": None, "payload": payload}).encode())
    return ("t", 0, next(COUNTER) if offset is None else offset, bytearray(json.dumps(spark_key).encode()), value, START + dt.timedelta(seconds=arrival))


def sale(second: int, price: float | None, arrival: int = 0) -> tuple:
    at = int(START.timestamp() + second) * 1000
    after = {"Order_ID": 1, "Product_ID": 7, "Amount": 1, "Price_Sold": price, "Margin": 0.5}
    return message({"Order_ID": 1, "Product_ID": 7}, {"after": after, "source": {"ts_ms": at}, "op": "c"}, arrival)


def test_windows_are_written_once_and_late_messages_dropped_per_batch(spark, workdir):
    drops = [
        [sale(10, 1.0), sale(700, 2.0), sale(20, 4.0)],  # out of order within a batch: all count
        [sale(30, 8.0), sale(620, 16.0), sale(299, None)],  # the first window is closed by now, the third is not
        [sale(1000, 32.0)],
    ]
    totals = []
    for drop in drops:
        spark.createDataFrame(drop, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        run_native_totals(read_topic_stream(spark, f"{workdir}/in"), f"{workdir}/out")
        rows = read_native_totals(spark, f"{workdir}/out").selectExpr("unix_seconds(window.start) as start", "Product_ID", "Total_Price_Sold_Per_5_Minutes as total").collect()
        totals.append(sorted((r["start"] - int(START.timestamp()), r["Product_ID"], r["total"]) for r in rows))
    assert totals == [[(0, 7, 5.0)], [(0, 7, 5.0)], [(0, 7, 5.0), (600, 7, 18.0)]]


def change(product: int | None, op: str, ms: int | None, name: str | None = None, price: float | None = None, arrival: int = 0, offset: int | None = None) -> tuple:
    after = None if op == "d" else {"Product_ID": product, "Name": name, "List_Price": price}
    return message({"Product_ID": product}, {"before": None, "after": after, "source": {"ts_ms": ms}, "op": op}, arrival, offset)


def test_copy_of_a_table_follows_late_repeated_and_unordered_changes(spark, workdir):
    big = 2**40
    days = [
        [change(1, "r", 10, "a", 1.0), change(big, "c", 10, "b", None), change(1, "u", 20, "a2", 1.0), change(3, "d", 50), change(4, "c", None, "no time"), message({"Product_ID": 1}, None, 0)],
        [change(1, "u", 15, "late", 9.0), change(3, "c", 40, "late too", 1.0), change(big, "u", 30, "b", None)],  # alters nothing
        [change(1, "d", 60), change(big, "u", 60, "b", 2.0), change(5, "c", 60, "new", 1.0), change(5, "d", 61), change(6, "c", 60, "first", 1.0, 1), change(6, "u", 60, "last", 1.0, 2)],
        [change(1, "c", 70, "again", 3.0)],
    ]
    for number, rows in enumerate(days):
        arrived = [(*row[:5], row[5] + dt.timedelta(days=number)) for row in rows]
        spark.createDataFrame(arrived, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        run_replica(read_topic_stream(spark, f"{workdir}/in"), workdir)
    day = lambda n: dt.date(2024, 3, n)
    wanted = [
        (1, day(1), 1, "insert", "a2", 1.0), (1, day(1), big, "insert", "b", None),
        (2, day(3), 1, "delete", None, None), (2, day(3), 6, "insert", "last", 1.0), (2, day(3), big, "update", "b", 2.0),
        (3, day(4), 1, "insert", "again", 3.0),
    ]
    found = lambda: sorted((tuple(r) for r in read_replica_changes(spark, workdir).collect()), key=lambda r: r[:3])
    assert found() == wanted
    # The last micro-batch runs again.
    ReplicaWriter(f"{workdir}/copy")(spark.createDataFrame([(*row[:5], row[5] + dt.timedelta(days=3)) for row in days[3]], MESSAGE_SCHEMA), 3)
    assert found() == wanted
    state = lambda version=None: sorted(map(tuple, read_replica(spark, workdir, version).collect()))
    assert state(1) == [(1, "a2", 1.0), (big, "b", None)] and state(2) == [(6, "last", 1.0), (big, "b", 2.0)]
    assert state() == state(3) == [(1, "again", 3.0), (6, "last", 1.0), (big, "b", 2.0)]
    with pytest.raises(VersionNotKeptError):
        read_replica(spark, workdir, 4)
