"""Web-log parsing and claim jobs on small rows built here.

Log lines, addresses, user names and staff claims are made up for the tests;
some lines are deliberately malformed.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from lakeshore.plans import claims, weblogs
from lakeshore.plans.user_functions import allowable_totals_of

LINES = [
    '192.0.2.7 - u42 [03/Jan/2024:10:15:00 +0000] "GET /view HTTP/1.1" 200 512 "-" "agent/1.0"',
    '192.0.2.7 - u42 [03/Jan/2024:10:59:59 +0000] "GET /view HTTP/1.1" 200 109 "-" "agent/1.0" extra',
    '192.0.2.8 - "u 9" [03/Jan/2024:05:30:00 -0500] "POST /cart HTTP/1.1" 304 - "https://x" "a"',
    '2001:db8::1 - u1 [03/Jan/2024:10:15:00 +0000] "GET / HTTP/1.1" 200 5 "-" "a"',
    '192.0.2.9 - u3 [03/Jan/2024:10:15:00 +0000] "GET / HTTP/1.1" 200 5 "" "a"',
    '192.0.2.9 - u3 [31/Feb/2024:10:15:00 +0000] "GET /bad-date HTTP/1.1" 500 7 "-" "a"',
    "",
    "   ",
    "junk\x00line",
]


def _lines(spark):
    return spark.createDataFrame([("web/access.log-20240103", v) for v in LINES], "log_file string, value string")


def test_report_groups_and_unmatched_lines(spark):
    got = {(r["user"], r["uri"]): (r["TotalBytesPerUser"], r["RequestsPerUser"]) for r in weblogs.access_log_report_of(_lines(spark)).collect()}
    assert got[("u42", "GET /view HTTP/1.1")] == (621, 2)
    # a user with a space, IPv6, an empty referrer and three junk lines
    assert got[("", "")] == (None, 6)


def test_hourly_traffic_in_utc(spark):
    rows = {r["hour"].replace(tzinfo=None): r for r in weblogs.log_hourly_traffic_of(_lines(spark)).collect()}
    assert set(rows) == {dt.datetime(2024, 1, 3, 10)}
    assert rows[dt.datetime(2024, 1, 3, 10)]["requests"] == 2
    assert rows[dt.datetime(2024, 1, 3, 10)]["total_bytes"] == 621


def test_status_counts_and_rejects(spark):
    status = {r["status"]: (r["lines"], r["bytes"]) for r in weblogs.log_status_counts_of(_lines(spark)).collect()}
    assert status[200] == (2, 621) and status[500] == (1, 7) and status[None] == (6, None)
    rejected = {r["value"]: r["lines"] for r in weblogs.unparsed_lines_of(_lines(spark)).collect()}
    assert len(rejected) == 6 and "" in rejected


def test_row_ids_are_unique(spark):
    df = weblogs.with_row_ids(_lines(spark).repartition(3))
    assert df.select("row_id").distinct().count() == len(LINES)


def _claims(spark):
    rows = [
        ("E1", "Drink", 3.5, dt.date(2024, 1, 5)),
        ("E1", "drink", 2.0, dt.date(2024, 1, 5)),
        ("E1", "Drink ", 1.25, dt.date(2024, 2, 1)),
        ("E1", None, 4.0, dt.date(2024, 2, 2)),
        ("E1", "Taxi", None, dt.date(2024, 2, 2)),
        ("E2", "Drink", 9.0, dt.date(2024, 2, 3)),
        ("E3", " Food", 5.5, dt.date(2024, 2, 3)),
        ("E3", " Food", 5.5, dt.date(2024, 2, 3)),
        ("E3", "", 1.0, dt.date(2024, 2, 4)),
    ]
    return spark.createDataFrame(rows, "name string, purchase string, cost float, claimed_on date")


def test_allowable_totals(spark):
    got = {r["name"]: r["TotalCostOfAllowableExpenses"] for r in allowable_totals_of(_claims(spark)).collect()}
    assert got == {"E1": 7.25, "E2": 0.0, "E3": 12.0}


def test_text_round_trips_keep_spaces_and_nulls(spark, workdir):
    df = _claims(spark)
    claims.write_csv(df, f"{workdir}/psv", header=True, sep="|")
    back = claims.read_csv_text(spark, f"{workdir}/psv", header=True, sep="|").collect()
    purchases = sorted((r["purchase"] for r in back), key=str)
    assert purchases == sorted(["Drink", "drink", "Drink ", None, "Taxi", "Drink", " Food", " Food", ""], key=str)
    assert "1.25" in {r["cost"] for r in back} and None in {r["cost"] for r in back}
    typed_path = f"{workdir}/csv"
    claims.write_csv(df, typed_path, header=False)
    typed = claims.read_csv_typed(spark, typed_path, claims.CLAIM_SCHEMA)
    assert typed.exceptAll(df).count() == 0 and df.exceptAll(typed).count() == 0
    assert "E3,\"\",1.0" in {r["value"][:9] for r in spark.read.text(typed_path).collect()}


def test_partitioned_write_keeps_case_and_spaces(spark, workdir):
    out = f"{workdir}/by_purchase"
    claims.write_partitioned(_claims(spark).filter(F.col("purchase") != ""), out, ["purchase"])
    back = spark.read.schema("name string, cost float, claimed_on date, purchase string").parquet(out)
    assert sorted(r["purchase"] for r in back.select("purchase").distinct().collect()) == [" Food", "Drink", "Drink ", "Taxi", "drink"]


def test_random_column_is_uniform_and_repeatable(spark):
    df = spark.range(20000).repartition(4)
    first = df.withColumn("r", F.rand(11))
    stats = first.agg(F.avg("r").alias("m"), F.avg((F.col("r") < 0.5).cast("double")).alias("h"), F.min("r"), F.max("r")).first()
    n = 20000
    assert abs(stats["m"] - 0.5) <= 3 / math.sqrt(12 * n)
    assert abs(stats["h"] - 0.5) <= 3 / (2 * math.sqrt(n))
    assert stats[2] >= 0 and stats[3] < 1
    again = df.withColumn("r", F.rand(11))
    assert first.exceptAll(again).count() == 0
