"""Billing's daily status list as periods of unchanged status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import scan_table

STATUS_KEY = ["user_id", "arrangement_type", "product_start", "product_status"]


def status_periods(status: DataFrame, key: list[str] = STATUS_KEY, day: str = "status_date") -> DataFrame:
    """One row per longest unbroken run of days on which the values of ``key`` are listed together.

    A missing day ends a run. Within a run, the day minus its place in the user's list
    stays the same, which names the run. NULL equals NULL, and repeated rows are combined
    before they are shuffled.
    """
    days = status.select(*key, day).distinct()
    place = F.row_number().over(Window.partitionBy(*key).orderBy(day))
    return (days.withColumn("_run", F.date_sub(day, place))
            .groupBy(*key, "_run").agg(F.min(day).alias("valid_from"), F.max(day).alias("valid_to")).drop("_run"))


def run_user_status_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_periods(scan_table(spark, tables_dir, "subscriber_daily_status"))


USER_STATUS_PERIODS_SQL = """
WITH days AS (SELECT DISTINCT user_id, arrangement_type, product_start, product_status, status_date
              FROM subscriber_daily_status),
starts AS (
  SELECT *, coalesce(status_date - lag(status_date) OVER w > 1, true) AS starts FROM days
  WINDOW w AS (PARTITION BY user_id, arrangement_type, product_start, product_status ORDER BY status_date)),
runs AS (
  SELECT *, sum(starts::INT) OVER w AS run FROM starts
  WINDOW w AS (PARTITION BY user_id, arrangement_type, product_start, product_status ORDER BY status_date))
SELECT user_id, arrangement_type, product_start, product_status, min(status_date) AS valid_from,
       max(status_date) AS valid_to
FROM runs GROUP BY user_id, arrangement_type, product_start, product_status, run
"""
