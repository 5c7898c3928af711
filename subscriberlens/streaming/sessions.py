"""Visitors' reading sessions, kept current from arriving page views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.sessions import PAUSE, SESSION_COLUMNS, merge_sessions, visitor_sessions
from ..sources.sinks import read_if_exists, write_table
from .incremental import BATCH, accumulate, landing_stream, run_until_caught_up

LATE_DAYS = 8
VERSIONS = 3
_OPEN = "visitor_id long, session_start timestamp, session_end timestamp, views long"


def visitor_session_stream(spark: SparkSession, landing_dir: str, state_dir: str, late_days: int = LATE_DAYS,
                           pause: str = PAUSE, max_files: int = 100) -> DataFrame:
    """Sessions of all page views that arrive at most ``late_days`` after their day.

    Files must arrive in the order of their ingestion day. A view of a later file is thus at most
    ``late_days`` older than the last ingestion day, and sessions that ended before
    that, and more than a pause ago, are closed: they are written once, by batch, and
    never read again. Each batch joins its views with the open sessions only. Copies of a view
    have its ingestion day, so the event ids of the last day are enough to know them.

    Open sessions and event ids take turns in ``VERSIONS`` folders. A batch reads those of the batch
    before and writes its own, so a batch that stops half-way is repeated without loss or
    double counting.
    """
    state, closed = f"{state_dir}/open", f"{state_dir}/closed"

    def folder(batch_id: int) -> str:
        return f"{state}/{batch_id % VERSIONS}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        known, sessions = None, spark.createDataFrame([], _OPEN)
        if batch_id > 0:
            known = read_if_exists(spark, f"{folder(batch_id - 1)}/events")
            sessions = read_if_exists(spark, f"{folder(batch_id - 1)}/sessions", _OPEN)
        late = F.datediff("partition_date", F.to_date("view_ts"))
        views = (batch.filter(F.col("visitor_id").isNotNull() & late.between(0, late_days))
                 .select("event_id", "visitor_id", "view_ts", "partition_date").dropDuplicates(["event_id"]))
        last_day = batch.agg(F.max("partition_date")).first()[0]
        events = views.filter(F.col("partition_date") == F.lit(last_day)).select("event_id", "partition_date")
        if known is not None:
            views = views.join(known, ["event_id", "partition_date"], "left_anti")
            events = events.unionByName(known.filter(F.col("partition_date") == F.lit(last_day))).distinct()
        write_table(events, f"{folder(batch_id)}/events")

        oldest = F.date_sub(F.lit(last_day), late_days).cast("timestamp") - F.expr(f"INTERVAL {pause}")
        merged = (merge_sessions(sessions.unionByName(visitor_sessions(views, pause)), pause)
                  .withColumn("is_open", F.coalesce(F.col("session_end") >= oldest, F.lit(True))).persist())
        accumulate(merged.filter(~F.col("is_open")).select(*SESSION_COLUMNS), closed, batch_id)
        write_table(merged.filter("is_open").select(*SESSION_COLUMNS), f"{folder(batch_id)}/sessions")
        merged.unpersist()
        write_table(spark.range(batch_id, batch_id + 1), f"{state}/last/{batch_id % VERSIONS}")

    run_until_caught_up(landing_stream(spark, landing_dir, "pageviews", max_files), f"{state_dir}/checkpoint", handle)
    return current_sessions(spark, state_dir)


def current_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """All sessions as of the last complete batch."""
    batches = [table.first()[0] for place in range(VERSIONS)
               for table in [read_if_exists(spark, f"{state_dir}/open/last/{place}", "id long")] if table is not None]
    if not batches:
        return spark.createDataFrame([], _OPEN)
    last = max(batches)
    sessions = spark.read.schema(_OPEN).parquet(f"{state_dir}/open/{last % VERSIONS}/sessions")
    closed = read_if_exists(spark, f"{state_dir}/closed")
    if closed is None:
        return sessions
    return sessions.unionByName(closed.filter(F.col(BATCH) <= last).select(*SESSION_COLUMNS))
