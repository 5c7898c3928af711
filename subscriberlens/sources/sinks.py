"""Writing tables so that reruns replace instead of duplicating.

Tables are Parquet folders. Writes overwrite whole tables or, for partitioned
tables, only the partitions present in the new data (dynamic partition
overwrite), so reloading a day replaces that day. Key merges rewrite only the
partitions their batch touches: the touched partitions are read, merged with
the batch and written back. Spark stages the new files and replaces the old ones
only when all tasks are done, so a merge may read the partitions it replaces.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_BUCKET = "key_bucket"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                replace_partitions: bool = False) -> None:
    """Writes ``df`` to ``path``.

    Without ``replace_partitions`` the whole table is replaced. With it, only
    the partitions that ``df`` holds rows for are replaced and others stay.
    Before a partitioned write, rows are rebalanced by partition value: rows
    of one partition value meet in one task, so each table partition gets few
    files, yet adaptive execution splits a partition value too large for one
    task (a day of a 100 TB table) over several tasks and merges small ones.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic" if replace_partitions else "static")
    writer.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Writes ``df`` (replacing any earlier output) and returns the table read back."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or ``None`` when it is absent or was written without rows.

    A table that cannot be read is an error, never taken for an absent one.
    """
    files, location = _file_system(spark, path)
    if not files.exists(location):
        return None
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def _file_system(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def newest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The largest numbered subfolder of ``path`` that was written completely, below ``before`` if given."""
    files, location = _file_system(spark, path)
    if not files.exists(location):
        return None
    versions = [int(status.getPath().getName()) for status in files.listStatus(location)
                if status.getPath().getName().isdigit() and files.exists(status.getPath().suffix("/_SUCCESS"))]
    return max((version for version in versions if before is None or version < before), default=None)


def key_bucket(key: Sequence[str], buckets: int):
    """A stable bucket of the key columns, used to partition keyed tables."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def merge_into(spark: SparkSession, path: str, batch: DataFrame, partition_col: str,
               combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merges ``batch`` into the partitioned table at ``path``.

    ``batch`` must carry ``partition_col``. The rows of the partitions it
    touches are unioned with it, reduced by ``combine`` (which must give the
    same result when a batch is applied twice) and written back over those
    partitions only. Stored partitions outside the batch's smallest and largest
    value are not read. Returns the whole table read back.
    """
    existing = read_if_exists(spark, path)
    rows = batch
    if existing is not None:
        touched = batch.select(partition_col).distinct()
        low, high = touched.agg(F.min(partition_col), F.max(partition_col)).first()
        if low is not None and not touched.filter(F.col(partition_col).isNull()).head(1):
            existing = existing.filter(F.col(partition_col).between(F.lit(low), F.lit(high)))
        current = existing.join(touched, partition_col, "left_semi")
        current = current.select(*[c for c in batch.columns if c in existing.columns])
        rows = current.unionByName(batch, allowMissingColumns=True)
    write_table(combine(rows), path, [partition_col], replace_partitions=True)
    return spark.read.parquet(path)


def keep_stored_partition(spark: SparkSession, path: str, incoming: DataFrame, key: Sequence[str],
                          partition_col: str) -> DataFrame:
    """Gives rows of keys already stored at ``path`` their stored ``partition_col`` value.

    ``incoming`` must hold one row per key. The stored side reads only the key
    and partition columns and is first reduced to the batch's keys by a semi
    join (whose small batch side Spark may broadcast), so the lookup shuffles
    in proportion to the batch, not the table. Other rows keep their own value.
    """
    existing = read_if_exists(spark, path)
    if existing is None:
        return incoming
    keys = list(key)
    stored = (existing.select(*keys, F.col(partition_col).alias("_stored"))
              .join(incoming.select(*keys), keys, "left_semi").dropDuplicates(keys))
    return (incoming.join(stored, keys, "left")
            .withColumn(partition_col, F.coalesce(F.col("_stored"), F.col(partition_col))).drop("_stored"))


def upsert_by_key(spark: SparkSession, path: str, batch: DataFrame, key: Sequence[str],
                  partition_col: str | None = None, buckets: int = 16, sticky: bool = False) -> DataFrame:
    """Inserts or replaces rows by ``key``: the batch's row wins over the stored one.

    Rows of one key within a batch are expected to be copies; one is kept.
    Without ``partition_col`` the table is partitioned by a hash bucket of the
    key, so a batch rewrites only the buckets it touches. With it, a batch
    rewrites the partitions of its rows. With ``sticky`` a key keeps the
    partition it was first stored in: an incoming row of a stored key takes
    the stored partition value (found by a join that reads only the key and
    partition columns), so a replaced row never stays behind in a partition
    the batch does not rewrite. Applying the same batch twice leaves the same
    table.
    """
    key = list(key)
    part = partition_col or KEY_BUCKET
    incoming = batch.dropDuplicates(key)
    if partition_col is None:
        incoming = incoming.withColumn(KEY_BUCKET, key_bucket(key, buckets))
    if sticky and partition_col is not None:
        incoming = keep_stored_partition(spark, path, incoming, key, part)
    incoming = incoming.withColumn("_incoming", F.lit(True))

    def combine(rows: DataFrame) -> DataFrame:
        is_new = F.coalesce(F.col("_incoming"), F.lit(False))
        newest = rows.filter(is_new)
        older = rows.filter(~is_new).join(newest.select(*key), key, "left_anti")
        return older.unionByName(newest).drop("_incoming")

    return merge_into(spark, path, incoming, part, combine)
