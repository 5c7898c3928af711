"""Building blocks for micro-batch jobs that keep exact results current."""

from __future__ import annotations

import os
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.relational import null_safe_semi_join
from ..sources.schemas import SCHEMAS
from ..sources.sinks import newest_version, read_if_exists, write_table

BATCH = "_batch"
SOURCE = "_source"


def landing_stream(spark: SparkSession, landing_dir: str, table: str, max_files: int = 100) -> DataFrame:
    """A stream of the files arriving under ``landing_dir/table`` (partitioned by ingestion day)."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", max_files)
            .parquet(os.path.join(landing_dir, table)))


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of several sources, each row tagged with its source name."""
    tagged = [df.withColumn(SOURCE, F.lit(name)) for name, df in streams.items()]
    out = tagged[0]
    for other in tagged[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def accumulate(batch: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Adds a micro-batch to an accumulated table; writing the same batch again replaces it."""
    write_table(batch.withColumn(BATCH, F.lit(batch_id)), path, [*partition_by, BATCH], replace_partitions=True)


def accumulated(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """All accumulated rows with the columns of ``like``; empty before any row arrived."""
    df = read_if_exists(spark, path)
    if df is None or not set(like.columns) <= set(df.columns):
        return spark.createDataFrame([], like.schema)
    return df.select(*like.columns)


def current_result(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a stream's result, of a batch earlier than ``before`` if given."""
    version = newest_version(spark, path, before)
    return None if version is None else spark.read.parquet(f"{path}/{version}")


def replace_rows(spark: SparkSession, path: str, fresh: DataFrame, keys: Sequence[str], affected: DataFrame,
                 batch_id: int) -> None:
    """Replaces the result rows of the ``affected`` keys by ``fresh`` rows.

    Rows of affected keys that no longer have a result disappear. Each batch
    writes a version of its own from the one before it, so a batch that stops
    while writing leaves the last result whole and is repeated from there.
    """
    old = current_result(spark, path, batch_id)
    if old is None:
        merged = fresh
    else:
        kept = null_safe_semi_join(old, affected, keys, "left_anti")
        merged = kept.select(*fresh.columns).unionByName(fresh)
    write_table(merged, f"{path}/{batch_id}")


def run_until_caught_up(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Processes everything that has arrived, batch by batch, then stops."""
    def guarded(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(guarded).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
