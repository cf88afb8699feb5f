"""Wrappers that run caller-written Python logic across a DataFrame.

These are the deliberate slow paths: row-at-a-time UDFs, Arrow/pandas batch
UDFs, grouped maps and named aggregates.  Functions are built as closures
(factories) so every value they use is bound when they are defined and
shipped with the function to the workers; nothing is read from driver-side
globals at run time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def row_udf(fn: Callable, return_type: str) -> Callable[..., Column]:
    """A row-at-a-time Python UDF; ``fn`` receives None for null inputs."""
    return F.udf(fn, return_type)


def bound_offset_udf(amount: int) -> Callable[..., Column]:
    """A UDF adding ``amount``, fixed now: later changes to the caller's variable do not matter."""

    def add(value):
        return None if value is None else int(value) + amount

    return F.udf(add, "long")


def batch_udf(fn: Callable[..., pd.Series], return_type: str) -> Callable[..., Column]:
    """A vectorised UDF over pandas Series batches (Arrow transfer)."""
    return F.pandas_udf(fn, return_type)


def arrow_batch_udf(fn: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """A vectorised UDF over Arrow arrays; structures and lists arrive as they are, without a Python object per row."""
    return F.arrow_udf(fn, return_type)


def grouped_batches(
    df: DataFrame,
    keys: list[str],
    fn: Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``fn`` to all rows of each group at once, as a stream of Arrow batches.

    Spark shuffles each group to one task; the function consumes the group as
    an iterator of record batches, so a very large group is processed in
    bounded memory rather than materialised as one table.
    """
    return df.groupBy(*keys).applyInArrow(fn, schema)


def register_aggregate(spark: SparkSession, name: str, fn: Callable[[pd.Series], float], return_type: str = "double"):
    """Register a Series→scalar aggregate under ``name`` for SQL and ``call_udf``."""
    udaf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udaf)
    return udaf
