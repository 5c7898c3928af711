"""From the registration barrier over the trial paywall to an order."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import date_in_range, scan_table

START = "2022-07-15"
END = "2022-11-06"
LIMIT_HOURS = 168
BARRIERS = ("registration", "trial")
ORDER_STEP = len(BARRIERS)


def order_funnel(pageviews: DataFrame, conversions: DataFrame, start: str = START, end: str = END,
                 limit_hours: int = LIMIT_HOURS) -> DataFrame:
    """Per day: visitors stopped by the registration barrier, and those who went on to the trial paywall and to an order.

    The later steps follow in this order, at most ``limit_hours`` after the registration view.
    The earliest paywall view behind it, with the earliest order behind that, tells
    whether any would do. Time is cut into spans of the limit's length, and a later step
    also belongs to the span before its own. So each span can be read alone, and no task
    sorts more than two spans of a busy visitor.
    """
    last = (date.fromisoformat(end) + timedelta(hours=limit_hours + 23)).isoformat()
    barrier_step = F.when(F.col("barrier") == BARRIERS[0], 0).when(F.col("barrier") == BARRIERS[1], 1)
    views = (pageviews.filter(F.col("barrier").isin(*BARRIERS) & date_in_range("view_ts", start, last))
             .select("visitor_id", F.col("view_ts").alias("ts"), barrier_step.alias("step")))
    orders = (conversions.filter((F.col("is_b2c") == F.lit(True)) & date_in_range("order_ts", start, last))
              .select("visitor_id", F.col("order_ts").alias("ts"), F.lit(ORDER_STEP).alias("step")))
    own = F.floor(F.unix_seconds("ts") / (limit_hours * 3600))
    steps = (views.filter((F.col("step") == 1) | date_in_range("ts", start, end)).unionByName(orders)
             .filter(F.col("visitor_id").isNotNull()).distinct()
             .withColumn("span", F.explode(F.when(F.col("step") == 0, F.array(own)).otherwise(F.array(own - 1, own)))))

    # Backwards in time, steps of one instant in reverse: a running minimum is the nearest later step.
    later = (Window.partitionBy("visitor_id", "span").orderBy(F.desc("ts"), F.desc("step"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ordered = steps.withColumn("order_ts", F.min(F.when(F.col("step") == ORDER_STEP, F.col("ts"))).over(later))
    trial = F.min(F.when(F.col("step") == 1, F.struct("ts", "order_ts"))).over(later)
    deadline = F.col("ts") + F.make_dt_interval(hours=F.lit(limit_hours))
    reached = ordered.withColumn("trial", trial).filter(F.col("step") == 0).select(
        F.to_date("ts").alias("day"), "visitor_id",
        F.coalesce(F.col("trial.ts") <= deadline, F.lit(False)).cast("int").alias("trial"),
        F.coalesce(F.col("trial.order_ts") <= deadline, F.lit(False)).cast("int").alias("ordered"))
    visitors = reached.groupBy("day", "visitor_id").agg(F.max("trial").alias("trial"), F.max("ordered").alias("ordered"))
    return visitors.groupBy("day").agg(F.count("*").alias("registration_visitors"), F.sum("trial").alias("trial_visitors"),
                                       F.sum("ordered").alias("order_visitors"))


def run_paywall_order_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_funnel(scan_table(spark, tables_dir, "pageviews"), scan_table(spark, tables_dir, "conversions"))


PAYWALL_ORDER_FUNNEL_SQL = f"""
WITH registration AS (
  SELECT DISTINCT visitor_id, view_ts FROM pageviews
  WHERE barrier = 'registration' AND visitor_id IS NOT NULL
    AND timezone('UTC', view_ts)::DATE BETWEEN DATE '{START}' AND DATE '{END}'),
reached AS (
  SELECT r.visitor_id, r.view_ts, min(t.view_ts) AS trial_ts
  FROM registration r LEFT JOIN pageviews t
    ON t.visitor_id = r.visitor_id AND t.barrier = 'trial'
   AND t.view_ts BETWEEN r.view_ts AND r.view_ts + INTERVAL {LIMIT_HOURS} HOUR
  GROUP BY ALL),
outcomes AS (
  SELECT timezone('UTC', view_ts)::DATE AS day, visitor_id, trial_ts IS NOT NULL AS trial,
         EXISTS (SELECT 1 FROM conversions o WHERE o.visitor_id = r.visitor_id AND o.is_b2c
                 AND o.order_ts BETWEEN r.trial_ts AND r.view_ts + INTERVAL {LIMIT_HOURS} HOUR) AS ordered
  FROM reached r)
SELECT day, count(DISTINCT visitor_id) AS registration_visitors,
       count(DISTINCT visitor_id) FILTER (trial) AS trial_visitors,
       count(DISTINCT visitor_id) FILTER (ordered) AS order_visitors
FROM outcomes GROUP BY day
"""
