"""Reading sessions: views of one visitor without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE = "30 minutes"
SESSION_COLUMNS = ["visitor_id", "session_start", "session_end", "views"]


def merge_sessions(parts: DataFrame, pause: str = PAUSE, within: tuple[str, ...] = ()) -> DataFrame:
    """Joins sessions, or parts of them, of a visitor that are at most ``pause`` apart.

    ``parts`` has visitor_id, session_start, session_end and views. Parts that differ in a column
    of ``within`` are not joined.
    """
    by_start = Window.partitionBy("visitor_id", *within).orderBy("session_start", "session_end")
    end_so_far = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("session_start") > end_so_far + F.expr(f"INTERVAL {pause}"), F.lit(True))
    return (parts.withColumn("_begins", begins.cast("long"))
            .withColumn("_session", F.sum("_begins").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("visitor_id", *within, "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("views").alias("views")).select(*SESSION_COLUMNS))


def visitor_sessions(views: DataFrame, pause: str = PAUSE) -> DataFrame:
    """Sessions of distinct views (visitor_id, view_ts).

    Views are first joined within each hour, so a visitor that never pauses for
    months costs one row per hour, not a sort of all its views.
    """
    single = views.select("visitor_id", F.col("view_ts").alias("session_start"), F.col("view_ts").alias("session_end"),
                          F.lit(1).cast("long").alias("views"), F.date_trunc("hour", "view_ts").alias("hour"))
    return merge_sessions(merge_sessions(single, pause, ("hour",)), pause)


VISITOR_SESSIONS_SQL = f"""
WITH views AS (SELECT DISTINCT event_id, visitor_id, view_ts FROM pageviews
               WHERE visitor_id IS NOT NULL
                 AND partition_date - timezone('UTC', view_ts)::DATE BETWEEN 0 AND 8),
starts AS (
  SELECT visitor_id, view_ts, coalesce(view_ts - lag(view_ts) OVER w > INTERVAL '{PAUSE}', true)::INT AS starts
  FROM views WINDOW w AS (PARTITION BY visitor_id ORDER BY view_ts)),
sessions AS (
  SELECT visitor_id, view_ts,
         sum(starts) OVER (PARTITION BY visitor_id ORDER BY view_ts ROWS UNBOUNDED PRECEDING) AS session
  FROM starts)
SELECT visitor_id, min(view_ts) AS session_start, max(view_ts) AS session_end, count(*) AS views
FROM sessions GROUP BY visitor_id, session
"""
