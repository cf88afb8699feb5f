"""Row-level data checks that fail the job instead of silently passing data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assert_rows_satisfy(df: DataFrame, condition: Column, description: str) -> DataFrame:
    """Pass ``df`` through unchanged only if ``condition`` is TRUE on every row.

    ``assert_true`` yields null when its argument is true and raises otherwise
    (false or null).  It is placed in a filter that keeps every row, so the
    optimizer cannot prune it as an unused projection: any action over the
    result evaluates the check on every row, and the job fails with a message
    naming the condition.
    """
    check = F.assert_true(condition, F.lit(f"row check failed: {description}"))
    return df.filter(check.isNull())
