"""Ordered prefix scans over a whole table, without a single-partition window.

``Window.orderBy`` with no partitioning moves every row into one task.  The
scan here is the classic two-pass parallel prefix: rows are range-partitioned
on the order key (Spark samples the key, so partitions stay balanced however
skewed the data is), each partition's maximum is aggregated (one small row per
partition), the exclusive carry of earlier partitions is computed from those
few rows, and a vectorised pass over each sorted partition finishes the scan.
The range-partitioned rows are checkpointed between the passes so both see
the same partitions in the same order, and a lost executor does not reshuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.session import cut_lineage

_PART = "__scan_part"


def exclusive_running_max(
    df: DataFrame,
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
    seed: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over all rows strictly before
    each row in ``order_cols`` order (null for the first row).

    ``value_col`` must be a non-null long.  ``seed`` is a maximum carried in
    from rows before the whole frame (for example earlier micro-batches).
    Rows are returned in scan order within each range partition.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(_PART, F.spark_partition_id())
    )
    ranged = cut_lineage(ranged)
    # One row per range partition reaches the driver: a bounded, tiny table.
    part_max = {
        r[_PART]: r["m"]
        for r in ranged.groupBy(_PART).agg(F.max(value_col).alias("m")).collect()
    }
    carry: dict[int, int | None] = {}
    running = seed
    for p in sorted(part_max):
        carry[p] = running
        m = part_max[p]
        if m is not None:
            running = m if running is None else max(running, m)

    schema = T.StructType(ranged.schema.fields + [T.StructField(out_col, T.LongType())])
    none = np.iinfo(np.int64).min

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_part = None
        prev = none
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = batch.column(_PART).to_numpy()
            values = batch.column(value_col).to_numpy()
            out = np.empty(batch.num_rows, dtype="int64")
            # Runs of one range partition; each run continues that partition's scan.
            for run in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(parts)) + 1):
                part = int(parts[run[0]])
                if part != current_part:
                    current_part = part
                    start = carry.get(part)
                    prev = none if start is None else int(start)
                inclusive = np.maximum.accumulate(values[run])
                out[run[0]] = prev
                out[run[1:]] = np.maximum(prev, inclusive[:-1])
                prev = max(prev, int(inclusive[-1]))
            column = pa.array(out, mask=out == none)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, out_col])

    return ranged.mapInArrow(scan, schema).drop(_PART)


def with_next(df: DataFrame, keys: Sequence[str], at: str, out_col: str, slice_size: int) -> DataFrame:
    """Add ``out_col``: the next larger value of ``at`` (a long) among the rows of the same keys, null for the last.

    A key's rows are put in order by slices of ``slice_size`` only, so a key with
    a large share of all rows is spread over many tasks.  What follows a slice's last row
    is the first row of the key's next slice, taken from one row per slice.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(at) / slice_size))
    firsts = sliced.groupBy(*keys, "_slice").agg(F.min(at).alias("_first"))
    following = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_slice"))
    later = firsts.select(*keys, "_slice", following.alias("_later"))
    inside = F.lead(at).over(Window.partitionBy(*keys, "_slice").orderBy(at))
    joined = sliced.withColumn("_inside", inside).join(later, [*keys, "_slice"])
    return joined.select(*df.columns, F.coalesce("_inside", "_later").alias(out_col))
