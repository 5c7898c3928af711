"""Data-quality and arrival reports over the raw event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import is_blank_trimmed
from ..sources.tables import scan_snapshot, scan_table

STATUS_DAY = "2023-01-04"
SNAPSHOT_COLUMNS = ["user_id", "status_date", "product_type", "arrangement_type", "product_start", "primary_cohort",
                    "industry", "responsibility", "position", "segment", "visitor_id"]


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def pageview_quality_report(pageviews: DataFrame) -> DataFrame:
    """Per ingestion day: rows, distinct events and counts of known defects.

    Defect counts include repeated rows: NULL visitor or root event, cohort or
    barrier NULL or blank after trimming, and rows ingested after their view day.
    """
    return pageviews.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("distinct_events"),
        _count_if(F.col("visitor_id").isNull()).alias("null_visitor"),
        _count_if(F.col("root_event_id").isNull()).alias("null_root_event"),
        _count_if(is_blank_trimmed("cohort")).alias("missing_cohort"),
        _count_if(is_blank_trimmed("barrier")).alias("missing_barrier"),
        _count_if(F.col("partition_date") > F.col("view_day")).alias("late_rows"))


def partition_lag(pageviews: DataFrame, exposures: DataFrame) -> DataFrame:
    """Rows per source, event day and days between the event and its ingestion."""
    views = pageviews.select(F.lit("pageviews").alias("source"), F.col("view_day").alias("event_day"),
                             "partition_date")
    decisions = exposures.select(F.lit("exposures").alias("source"), F.to_date("decision_ts").alias("event_day"),
                                 "partition_date")
    both = views.unionByName(decisions)
    return (both.groupBy("source", "event_day",
                         F.datediff("partition_date", "event_day").cast("int").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("rows")))


def approx_daily_visitors(pageviews: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per view day: approximate distinct non-NULL visitors (HLL sketch) and exact row count."""
    return pageviews.groupBy("view_day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", lg_config_k)).cast("long").alias("visitors"),
        F.count(F.lit(1)).alias("views"))


def run_pageview_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pageview_quality_report(scan_table(spark, tables_dir, "pageviews"))


def run_partition_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_lag(scan_table(spark, tables_dir, "pageviews"), scan_table(spark, tables_dir, "exposures"))


def run_approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_visitors(scan_table(spark, tables_dir, "pageviews"))


def run_status_snapshot_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All status rows of the standard snapshot day, repeated rows kept."""
    return scan_snapshot(scan_table(spark, tables_dir, "user_daily_status"), "status_date", STATUS_DAY) \
        .select(*SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the same results, used by the tests.

PAGEVIEW_QUALITY_REPORT_SQL = """
SELECT partition_date, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT event_id) AS BIGINT) AS distinct_events,
  CAST(SUM(CASE WHEN visitor_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_visitor,
  CAST(SUM(CASE WHEN root_event_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_root_event,
  CAST(SUM(CASE WHEN cohort IS NULL OR trim(cohort, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_cohort,
  CAST(SUM(CASE WHEN barrier IS NULL OR trim(barrier, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_barrier,
  CAST(SUM(CASE WHEN partition_date > view_day THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
FROM pageviews GROUP BY partition_date
"""

PARTITION_LAG_SQL = """
SELECT source, event_day, CAST(partition_date - event_day AS INTEGER) AS lag_days, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT 'pageviews' AS source, view_day AS event_day, partition_date FROM pageviews
      UNION ALL
      SELECT 'exposures', CAST(timezone('UTC', decision_ts) AS DATE), partition_date FROM exposures)
GROUP BY ALL
"""

STATUS_SNAPSHOT_DAY_SQL = """
SELECT user_id, status_date, product_type, arrangement_type, product_start, primary_cohort, industry,
       responsibility, position, segment, visitor_id
FROM user_daily_status WHERE status_date = DATE '2023-01-04'
"""
