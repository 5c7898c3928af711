"""Running totals over a whole table in a given order, without a window over all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriberlens.llm.common import stored


def with_running_total(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with the column ``name``: the sum of ``value`` over all earlier rows.

    Rows are ordered by the columns of ``order``, nulls first; rows that are equal
    in all of them stand together in any order. ``value`` holds whole numbers and no
    nulls. The table is dealt into ranges of the order, summed within each range, and
    the sums of earlier ranges are added, so no task sees more than its range. ``df``
    is read twice (once to place the ranges), so pass a stored table.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = df.withColumns({name: F.lit(0).cast("long"), "_range": F.lit(0)}).schema

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            values = batch.column(batch.schema.get_field_index(value)).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = total + np.cumsum(values)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sums - values), pa.array(np.full(len(values), part, np.int32))],
                [*batch.schema.names, name, "_range"])
            total = int(sums[-1]) if len(sums) else total

    summed = stored(df.repartitionByRange(ranges, *order).sortWithinPartitions(*order).mapInArrow(add_up, schema),
                    "running-total")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(summed.groupBy("_range").agg(F.sum(value).alias("_sum"))
                     .select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")), "range-totals")
    # One row per range, so this side is small at any size of the table.
    return (summed.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before"))
