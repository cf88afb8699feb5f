"""Jobs over staff expense claims: file round trips, partitioned writes, save
modes, and row-level checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.quality import assert_rows_satisfy
from lakeshore.session import read_table, scratch_dir
from lakeshore.sources.files import (
    overwrite_partitions,
    read_csv_inferred,
    read_csv_text,
    read_csv_typed,
    read_json_lines,
    read_text_lines,
    split_records,
    write_csv,
    write_json_lines,
    write_partitioned,
    write_text_lines,
)

# Texts may hold line breaks.  The files come from Spark's own tasks, so none is too large for one task to read.
ANY_TEXT = {"line_breaks": True, "line_sep": "\n"}
CLAIM_SCHEMA = "name string, purchase string, cost float, claimed_on date"


def claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff claims table."""
    return read_table(spark, tables_dir, "claim_lines")


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims written as '|'-separated CSV with a header, read back as text columns."""
    path = scratch_dir(spark, "claims-psv")
    write_csv(claims(spark, tables_dir), path, header=True, sep="|")
    return read_csv_text(spark, path, header=True, sep="|", **ANY_TEXT)


def csv_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headerless CSV read back with a declared schema, fields bound by position."""
    path = scratch_dir(spark, "claims-csv")
    write_csv(claims(spark, tables_dir), path, header=False)
    return read_csv_typed(spark, path, CLAIM_SCHEMA, header=False, **ANY_TEXT)


def csv_inferred_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headered CSV read back with types inferred from the data."""
    path = scratch_dir(spark, "claims-csv")
    write_csv(claims(spark, tables_dir), path, header=True)
    return read_csv_inferred(spark, path, header=True, **ANY_TEXT)


def json_lines_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items written as JSON lines and read back with an inferred schema."""
    path = scratch_dir(spark, "order-items-json")
    write_json_lines(read_table(spark, tables_dir, "order_item_snapshot"), path)
    return read_json_lines(spark, path)


def claim_text_lines(claim_rows: DataFrame) -> DataFrame:
    """Each claim as one 'name, purchase, cost' line; nulls as empty text."""
    fields = [
        F.coalesce(F.col("name"), F.lit("")),
        F.coalesce(F.col("purchase"), F.lit("")),
        F.coalesce(F.col("cost").cast("string"), F.lit("")),
    ]
    return claim_rows.select(F.concat_ws(", ", *fields).alias("value"))


def delimited_text_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines of 'name, purchase, cost' parsed into typed records."""
    path = scratch_dir(spark, "claims-text")
    write_text_lines(claim_text_lines(claims(spark, tables_dir)), path)
    return split_records(
        read_text_lines(spark, path), ["name", "purchase", "cost"], types={"cost": "float"}
    )


def partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims written one folder per purchase value, read back with the partition column."""
    path = scratch_dir(spark, "claims-by-purchase")
    write_partitioned(claims(spark, tables_dir), path, ["purchase"])
    # Declaring the partition column as a string keeps values such as '007'
    # or 'true' from being re-typed by partition discovery.
    return spark.read.schema("name string, cost float, claimed_on date, purchase string").parquet(path)


def partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly partitions of claims; a batch replaces only its own latest month."""
    path = scratch_dir(spark, "claims-by-month")
    monthly = claims(spark, tables_dir).withColumn("claim_month", F.trunc("claimed_on", "month"))
    write_partitioned(monthly, path, ["claim_month"])
    latest = monthly.agg(F.max("claim_month").alias("claim_month"))
    batch = monthly.join(latest, "claim_month").select(
        "name", "purchase", (F.col("cost") * 2).cast("float").alias("cost"), "claimed_on", "claim_month"
    )
    overwrite_partitions(batch, path, ["claim_month"])
    return spark.read.schema(
        "name string, purchase string, cost float, claimed_on date, claim_month date"
    ).parquet(path)


SAVE_MODE_STEPS = ["overwrite", "ignore", "append", "error", "overwrite"]


def save_mode_steps(df: DataFrame, path: str, modes: list[str] = SAVE_MODE_STEPS) -> DataFrame:
    """Save ``df`` to ``path`` once per mode; report whether each raised and the rows after."""
    spark = df.sparkSession
    results = []
    for step, mode in enumerate(modes, start=1):
        raised = False
        try:
            df.write.mode(mode).parquet(path)
        except Exception:
            raised = True
        rows_after = spark.read.parquet(path).count()
        results.append((step, mode, raised, rows_after))
    return spark.createDataFrame(results, "step int, mode string, raised boolean, rows_after long")


def save_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What overwrite, ignore, append and error do to a folder that holds data."""
    return save_mode_steps(claims(spark, tables_dir), scratch_dir(spark, "save-modes"))


def claim_condition() -> F.Column:
    """The stated claim condition: a name, and no negative cost."""
    return F.col("name").isNotNull() & (F.col("cost").isNull() | (F.col("cost") >= 0))


def assert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims passed through unchanged only if every row satisfies the condition."""
    return assert_rows_satisfy(
        claims(spark, tables_dir), claim_condition(), "name is not null and (cost is null or cost >= 0)"
    )


def random_column(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Claims with an independent uniform number in [0, 1), repeatable by seed."""
    return claims(spark, tables_dir).withColumn("r", F.rand(seed))


# DuckDB statements of the same results, used to test the jobs above.

CLAIMS_AS_TEXT_SQL = """
SELECT name, purchase, CAST(cost AS VARCHAR) AS cost, strftime(claimed_on, '%Y-%m-%d') AS claimed_on
FROM claim_lines
"""

CLAIMS_SQL = """
SELECT name, purchase, cost, claimed_on FROM claim_lines
"""

CLAIMS_INFERRED_SQL = """
SELECT name, purchase, CAST(CAST(cost AS VARCHAR) AS DOUBLE) AS cost, claimed_on FROM claim_lines
"""

ORDER_ITEMS_FROM_JSON_SQL = """
SELECT CAST(Amount AS BIGINT) AS Amount, CAST(CAST(Margin AS VARCHAR) AS DOUBLE) AS Margin,
       CAST(Order_ID AS BIGINT) AS Order_ID, CAST(CAST(Price_Sold AS VARCHAR) AS DOUBLE) AS Price_Sold,
       CAST(Product_ID AS BIGINT) AS Product_ID
FROM order_item_snapshot
"""

CLAIM_TEXT_RECORDS_SQL = """
WITH lines AS (
    SELECT string_split(concat_ws(', ', COALESCE(name, ''), COALESCE(purchase, ''),
                                  COALESCE(CAST(cost AS VARCHAR), '')), ',') AS f
    FROM claim_lines
)
SELECT NULLIF(trim(f[1]), '') AS name, NULLIF(trim(f[2]), '') AS purchase,
       TRY_CAST(NULLIF(trim(f[3]), '') AS FLOAT) AS cost
FROM lines
"""

CLAIMS_BY_PURCHASE_FOLDER_SQL = """
SELECT name, cost, claimed_on, NULLIF(purchase, '') AS purchase FROM claim_lines
"""

LATEST_MONTH_DOUBLED_SQL = """
WITH m AS (SELECT *, CAST(date_trunc('month', claimed_on) AS DATE) AS claim_month FROM claim_lines),
latest AS (SELECT max(claim_month) AS lm FROM m)
SELECT name, purchase,
       CASE WHEN claim_month = (SELECT lm FROM latest) THEN CAST(cost * 2 AS FLOAT) ELSE cost END AS cost,
       claimed_on, claim_month
FROM m
"""

SAVE_MODE_OUTCOMES_SQL = """
WITH n AS (SELECT COUNT(*) AS n FROM claim_lines)
SELECT CAST(step AS INTEGER) AS step, mode, raised, CAST(factor * n AS BIGINT) AS rows_after
FROM (VALUES (1, 'overwrite', false, 1), (2, 'ignore', false, 1), (3, 'append', false, 2),
             (4, 'error', true, 2), (5, 'overwrite', false, 1)) AS v(step, mode, raised, factor), n
"""
