"""Jobs that run caller-written functions over order items and staff claims."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.udfs import (
    arrow_batch_udf,
    batch_udf,
    bound_offset_udf,
    grouped_batches,
    register_aggregate,
    row_udf,
)
from lakeshore.session import read_table

EXCLUDED_PURCHASE = "Drink"


def allowable_total(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Caller's function over one person's rows: total cost of allowable purchases.

    A purchase is allowable unless it is exactly 'Drink' (a null purchase is
    allowable); null costs are skipped; a person with nothing allowable gets 0.
    """
    total = 0.0
    for batch in batches:
        purchase = batch.column("purchase")
        cost = pc.cast(batch.column("cost"), pa.float64())
        allowed = pc.fill_null(pc.not_equal(purchase, pa.scalar(EXCLUDED_PURCHASE)), True)
        picked = pc.filter(cost, allowed)
        total += pc.sum(picked).as_py() or 0.0
    yield pa.RecordBatch.from_pydict(
        {
            "name": pa.array([key[0].as_py()], pa.string()),
            "TotalCostOfAllowableExpenses": pa.array([total], pa.float32()),
        }
    )


def allowable_totals_of(claim_rows: DataFrame) -> DataFrame:
    """Per staff member, the caller's allowable total over all their rows."""
    return grouped_batches(
        claim_rows.select("name", "purchase", "cost"),
        ["name"],
        allowable_total,
        "name string, TotalCostOfAllowableExpenses float",
    )


def claim_allowable_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total allowable claim cost per staff member via a grouped user function."""
    return allowable_totals_of(read_table(spark, tables_dir, "claim_lines"))


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_item_snapshot")


def udf_scalar_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order item labelled by a row function of its id."""
    label = row_udf(lambda i: None if i is None else f"The id is {i}", "string")
    return _snapshot(spark, tables_dir).select("Order_ID", label("Order_ID").alias("label"))


def udf_null_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product id plus 100 by a row function that receives nulls as zero."""
    plus_100 = row_udf(lambda v: (v or 0) + 100, "int")
    return _snapshot(spark, tables_dir).select("Product_ID", plus_100("Product_ID").alias("plus_100"))


def udf_bound_parameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order id plus an amount fixed when the function is defined."""
    amount = 100
    add = bound_offset_udf(amount)
    amount = 991923  # the caller changes its variable; the bound function keeps 100
    return _snapshot(spark, tables_dir).select("Order_ID", add("Order_ID").alias("added"))


def _plus_100(amount: pd.Series) -> pd.Series:
    return amount.astype("Int64") + 100


def _half_of_hundredfold(amount: pd.Series) -> pd.Series:
    # A hundredfold is even, so halving it is exact and rounds toward zero.
    return amount.astype("Int64") * 100 // 2


def _pair_sum(a: pd.Series, b: pd.Series) -> pd.Series:
    return a.astype("Int64") + b.astype("Int64")


def vector_udf_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch functions of one and two integer columns over every order item."""
    plus_100 = batch_udf(_plus_100, "long")
    half = batch_udf(_half_of_hundredfold, "long")
    pair_sum = batch_udf(_pair_sum, "long")
    return _snapshot(spark, tables_dir).select(
        "Amount",
        "Product_ID",
        plus_100("Amount").alias("plus_100"),
        half("Amount").alias("half_of_hundredfold"),
        pair_sum("Amount", "Product_ID").alias("pair_sum"),
    )


def mean_of_values(values: pd.Series) -> float:
    """Caller's aggregate: mean of the non-null values, None when there are none."""
    present = values.astype("float64").dropna()
    return float(present.mean()) if len(present) else None


MEAN_AGGREGATE_NAME = "mean_of_values"


def named_aggregate_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per product by a registered aggregate, called from SQL and the API."""
    register_aggregate(spark, MEAN_AGGREGATE_NAME, mean_of_values, "double")
    snapshot = _snapshot(spark, tables_dir)
    by_sql = spark.sql(
        f"SELECT Product_ID, {MEAN_AGGREGATE_NAME}(Price_Sold) AS mean_price "
        "FROM {snapshot} GROUP BY Product_ID",
        snapshot=snapshot,
    )
    by_api = snapshot.groupBy("Product_ID").agg(
        F.call_udf(MEAN_AGGREGATE_NAME, F.col("Price_Sold")).alias("mean_price_api")
    )
    cond = by_sql["Product_ID"].eqNullSafe(by_api["Product_ID"])
    return by_sql.join(by_api, cond).select(by_sql["Product_ID"], "mean_price", "mean_price_api")


def row_to_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order item as a map from column name to value text."""
    snapshot = _snapshot(spark, tables_dir)
    entries = []
    for c in snapshot.columns:
        entries += [F.lit(c), F.col(c).cast("string")]
    return snapshot.select(F.create_map(*entries).alias("fields"))


def _entries(vectors: pa.StructArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries of a batch of vectors as ``row * width + position`` with their values; a null value is 0."""
    positions, values = vectors.field("positions"), vectors.field("values")
    rows = np.repeat(np.arange(len(vectors)), pc.fill_null(pc.list_value_length(positions), 0).to_numpy())
    return rows * width + pc.list_flatten(positions).to_numpy(), pc.fill_null(pc.list_flatten(values), 0.0).to_numpy()


def cosine_of_structures(a: pa.Array, b: pa.Array, norm_a: pa.Array, norm_b: pa.Array) -> pa.Array:
    """Caller's function: cosine of two sparse vectors, each a structure of ``positions`` and ``values``.

    The sum over shared positions of the products of values, divided by the
    product of the norms; 0 where that product is 0, null where an argument is.
    """
    ends = [pc.max(pc.list_flatten(v.field("positions"))).as_py() or 0 for v in (a, b)]
    width = max(ends) + 1
    (keys_a, values_a), (keys_b, values_b) = _entries(a, width), _entries(b, width)
    order = np.argsort(keys_b, kind="stable")
    keys_b, values_b = np.append(keys_b[order], -1), np.append(values_b[order], 0.0)
    at = np.searchsorted(keys_b[:-1], keys_a)
    shared = keys_b[at] == keys_a
    with np.errstate(invalid="ignore", over="ignore"):
        dots = np.bincount(keys_a[shared] // width, values_a[shared] * values_b[at[shared]], len(a))
        norms = pc.fill_null(pc.multiply(norm_a, norm_b), 0.0).to_numpy(zero_copy_only=False)
        cosine = np.divide(dots, norms, out=np.zeros(len(a)), where=norms != 0)
    missing = np.logical_or.reduce([x.is_null().to_numpy(zero_copy_only=False) for x in (a, b, norm_a, norm_b)])
    return pa.array(cosine, mask=missing)


def as_vector(values: Column) -> Column:
    """A list of numbers as the structure of positions and values that callers' vector functions take; null stays null."""
    numbers = F.transform(values, lambda x: x.cast("double"))
    positions = F.transform(values, lambda _, i: i)
    return F.when(values.isNotNull(), F.struct(positions.alias("positions"), numbers.alias("values")))


def vector_length(values: Column) -> Column:
    """Euclidean length of a list of numbers; null elements count as 0."""
    square = lambda total, x: total + F.coalesce(x.cast("double") * x.cast("double"), F.lit(0.0))
    return F.sqrt(F.aggregate(values, F.lit(0.0), square))


def similarity_to_first(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key, similarity``: every vector scored against the non-null one with the smallest key.

    That one vector is a single broadcast row.  Without any vector all scores are null.
    """
    first = vectors.where(F.col(vector).isNotNull()).agg(F.min_by(vector, key).alias("_first"))
    query = first.select(as_vector(F.col("_first")).alias("_query"), vector_length(F.col("_first")).alias("_query_length"))
    similarity = arrow_batch_udf(cosine_of_structures, "double")
    scored = similarity(as_vector(F.col(vector)), F.col("_query"), vector_length(F.col(vector)), F.col("_query_length"))
    return vectors.select(key, vector).crossJoin(F.broadcast(query)).select(key, scored.alias("similarity"))


def udf_struct_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cosine to the first one, by a caller's function over vector structures."""
    return similarity_to_first(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")


# DuckDB statements of the same results, used to test the jobs above.

ALLOWABLE_TOTALS_SQL = """
SELECT name,
       CAST(COALESCE(SUM(CASE WHEN purchase IS DISTINCT FROM 'Drink' THEN CAST(cost AS DOUBLE) END), 0)
            AS FLOAT) AS TotalCostOfAllowableExpenses
FROM claim_lines GROUP BY name
"""

ORDER_ID_LABELS_SQL = """
SELECT Order_ID, 'The id is ' || CAST(Order_ID AS VARCHAR) AS label FROM order_item_snapshot
"""

PRODUCT_PLUS_100_SQL = """
SELECT Product_ID, COALESCE(Product_ID, 0) + 100 AS plus_100 FROM order_item_snapshot
"""

ORDER_PLUS_100_SQL = """
SELECT Order_ID, CAST(Order_ID AS BIGINT) + 100 AS added FROM order_item_snapshot
"""

AMOUNT_ARITHMETIC_SQL = """
SELECT Amount, Product_ID, CAST(Amount AS BIGINT) + 100 AS plus_100,
       CAST(Amount AS BIGINT) * 100 // 2 AS half_of_hundredfold,
       CAST(Amount AS BIGINT) + CAST(Product_ID AS BIGINT) AS pair_sum
FROM order_item_snapshot
"""

MEAN_PRICE_PER_PRODUCT_SQL = """
SELECT Product_ID, AVG(CAST(Price_Sold AS DOUBLE)) AS mean_price,
       AVG(CAST(Price_Sold AS DOUBLE)) AS mean_price_api
FROM order_item_snapshot GROUP BY Product_ID
"""
