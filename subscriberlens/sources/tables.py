"""Reading the raw tables and the partition-aware scans built on them."""

from __future__ import annotations

import os
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_utc
from .schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy read of a named table with its declared schema.

    Nothing is read until an action runs; Catalyst prunes the columns and pushes
    filters into the Parquet scan.
    """
    ensure_utc(spark)
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def scan_tables(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Several named tables at once, keyed by name."""
    return {n: scan_table(spark, tables_dir, n) for n in names}


def scan_partition_range(df: DataFrame, start, end=None, col: str = "partition_date") -> DataFrame:
    """Rows of a closed, or with ``end=None`` open-ended, range of ingestion days.

    Both ends are inclusive. On a source partitioned by ``col`` the predicate
    prunes whole partitions; on a flat file it becomes a pushed Parquet filter.
    """
    cond = F.col(col) >= F.lit(start).cast("date")
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return df.filter(cond)


def scan_snapshot(df: DataFrame, date_col: str, on) -> DataFrame:
    """One day (or month) of a snapshot table: exact match, no nearest-day fallback."""
    return df.filter(F.col(date_col) == F.lit(on).cast("date"))


def date_in_range(col: str | Column, start, end, whole_days: bool = True) -> Column:
    """Inclusive date range on a timestamp.

    With ``whole_days`` the calendar date of the timestamp is compared, so the
    end day counts in full. Without it the raw timestamp is compared with the
    first instants of ``start`` and ``end``, which cuts the end day off at
    00:00:00. Both forms are pushed to the Parquet scan as timestamp bounds.
    """
    c = F.col(col) if isinstance(col, str) else col
    if whole_days:
        return F.to_date(c).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return c.between(F.lit(start).cast("date").cast("timestamp"),
                     F.lit(end).cast("date").cast("timestamp"))


def calendar(spark: SparkSession, start: str, end: str, name: str) -> DataFrame:
    """Every day from ``start`` to ``end``, both included, as the column ``name``."""
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    return spark.range(1).select(F.explode(F.sequence(first, last)).alias(name))
