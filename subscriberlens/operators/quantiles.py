"""Exact grouped medians that never hold a whole group in one aggregation buffer.

``percentile_disc`` merges, per group, a map of every distinct value into one
in-memory buffer; a group holding a third of all rows with many distinct values
would have to fit in one task's memory. Here the exact lower median is found
from counts instead:

1. every measured column becomes rows of ``(group, measure, value)``, and rows
   are counted per distinct value. That is a partial aggregate shuffled by
   the value as well, so a hot group spreads over many tasks;
2. per group and measure, running sums over the distinct values, in value
   order, find the first value whose running count reaches half of the
   group's count. This window sorts (and can spill) the distinct values of one
   group, never its rows;
3. one row per group carries the medians back.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURE, VALUE, COUNT, IS_MEDIAN = "_m", "_v", "_cnt", "_is_median"


def measure_rows(cols: Sequence[str | Column]) -> Column:
    """An array of ``(measure index, value as double)`` structs to explode, one per column."""
    return F.array(*[F.struct(F.lit(i).alias(MEASURE), (F.col(c) if isinstance(c, str) else c)
                              .cast("double").alias(VALUE)) for i, c in enumerate(cols)])


def mark_lower_median(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``_is_median`` to value counts ``(keys, _m, _v, _cnt)`` with one row per distinct value.

    True on exactly one row per group and measure: the smallest value whose
    running count reaches half of the group's count.
    """
    in_order = Window.partitionBy(*keys, MEASURE).orderBy(VALUE)
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto, total = F.sum(COUNT).over(running), F.sum(COUNT).over(whole)
    return counts.withColumn(IS_MEDIAN, (upto * 2 >= total) & ((upto - F.col(COUNT)) * 2 < total))


def lower_medians(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                  names: Sequence[str] | None = None) -> DataFrame:
    """Per group of ``keys``: the exact lower median of each of ``cols``, ignoring NULL.

    The lower median is the smallest value with at least half of the group's
    non-NULL values at or below it (1, 2, 3, 10 gives 2), the value
    ``percentile_disc(0.5)`` returns. A group appears when any of its columns
    has a value; a column without values has a NULL median. The result has
    ``keys`` and one column per entry of ``names`` (default ``cols``), as
    doubles. NULL keys form a group of their own.
    """
    keys, cols = list(keys), list(cols)
    names = list(names) if names is not None else cols
    values = (df.select(*keys, F.explode(measure_rows(cols)).alias("_mv")).select(*keys, "_mv.*")
              .filter(F.col(VALUE).isNotNull()))
    counts = values.groupBy(*keys, MEASURE, VALUE).agg(F.count(F.lit(1)).alias(COUNT))
    median = mark_lower_median(counts, keys).filter(F.col(IS_MEDIAN))
    return median.groupBy(*keys).agg(*[F.max(F.when(F.col(MEASURE) == i, F.col(VALUE))).alias(n)
                                       for i, n in enumerate(names)])
