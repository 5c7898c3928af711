"""Readers to whom a trial can be offered by e-mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import is_blank
from ..sources.runs import new_run
from ..sources.sinks import materialize
from ..sources.tables import scan_snapshot, scan_table

DAY = "2023-09-04"
LOOK_BACK_DAYS = 29
TRIAL_BARRIER = "trial"
EMAIL_PERMISSION = "Email Marketing"
ENABLED = "Enabled"
ACTIVE = "Active"


def email_consent(preferences: DataFrame, day: str = DAY, permission: str = EMAIL_PERMISSION) -> DataFrame:
    """Users whose latest month up to ``day`` holds the permission as enabled and nothing else.

    Month and refusal go into one number, the refusal as its last bit. Its largest value
    belongs to the latest month and is odd if any row of that month refuses.
    """
    refused = F.when(F.col("status") == ENABLED, 0).otherwise(1)
    asked = preferences.filter((F.col("permission") == permission) & (F.col("month_start") <= F.lit(day).cast("date")))
    return (asked.groupBy("user_id").agg(F.max(F.unix_date("month_start") * 2 + refused).alias("_latest"))
            .filter(F.col("_latest") % 2 == 0).select("user_id"))


def trial_audience(pageviews: DataFrame, preferences: DataFrame, subscribers: DataFrame, day: str = DAY,
                   look_back_days: int = LOOK_BACK_DAYS) -> DataFrame:
    """Logged-in readers who lately met the trial paywall, allow marketing e-mail and have no active product.

    Returns their distinct views of the paywall and the time of the last. Views are
    reduced to one row per user before the other tables are asked.
    """
    last = F.lit(day).cast("date")
    recent = ((F.col("view_ts") >= F.date_sub(last, look_back_days).cast("timestamp"))
              & (F.col("view_ts") < F.date_add(last, 1).cast("timestamp")))
    readers = (pageviews.filter((F.col("barrier") == TRIAL_BARRIER) & recent & ~is_blank("user_id"))
               .groupBy("user_id").agg(F.count_distinct("event_id").alias("trial_views"),
                                       F.max("view_ts").alias("last_trial_view")))
    active = scan_snapshot(subscribers, "status_date", day).filter(F.col("product_status") == ACTIVE)
    return (readers.join(email_consent(preferences, day), "user_id", "left_semi")
            .join(active.select("user_id"), "user_id", "left_anti"))


def run_trial_audience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the audience."""
    tables = [scan_table(spark, tables_dir, n) for n in ("pageviews", "preferences", "subscriber_daily_status")]
    with new_run(spark, tables_dir, "trial_audience") as folder:
        return materialize(trial_audience(*tables), f"{folder}/trial_audience")


TRIAL_AUDIENCE_SQL = f"""
WITH consent AS (
  SELECT user_id, status FROM preferences
  WHERE permission = '{EMAIL_PERMISSION}' AND month_start <= DATE '{DAY}'
  QUALIFY month_start = max(month_start) OVER (PARTITION BY user_id)),
allowed AS (SELECT user_id FROM consent GROUP BY 1 HAVING count(*) = count(*) FILTER (status = '{ENABLED}'))
SELECT user_id, count(DISTINCT event_id) AS trial_views, max(view_ts) AS last_trial_view
FROM pageviews
WHERE barrier = '{TRIAL_BARRIER}' AND trim(user_id) <> ''
  AND timezone('UTC', view_ts)::DATE BETWEEN DATE '{DAY}' - {LOOK_BACK_DAYS} AND DATE '{DAY}'
  AND user_id IN (FROM allowed)
  AND user_id NOT IN (SELECT user_id FROM subscriber_daily_status
                      WHERE status_date = DATE '{DAY}' AND product_status = '{ACTIVE}')
GROUP BY user_id
"""
