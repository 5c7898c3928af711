"""Expected daily orders while some orders are still on their way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.runs import new_run
from ..sources.sinks import materialize
from ..sources.tables import calendar, date_in_range, scan_table

START = "2023-08-04"
TODAY = "2023-09-04"
COMPLETE_AFTER_DAYS = 8


def order_nowcast(conversions: DataFrame, arrivals: DataFrame, start: str = START, today: str = TODAY,
                  complete_after: int = COMPLETE_AFTER_DAYS) -> DataFrame:
    """Per day: B2C orders that have arrived, the share that arrives this soon, and the orders to expect.

    The share is taken from days old enough to be complete. Orders are reduced to counts
    by day and delay at once; all later steps work on those few rows.
    """
    last = F.lit(today).cast("date")
    orders = (conversions.filter((F.col("is_b2c") == F.lit(True)) & date_in_range("order_ts", start, today))
              .select("order_id", F.to_date("order_ts").alias("order_day")).distinct())
    arrived = (arrivals.filter(F.col("partition_date") <= last).groupBy("order_id")
               .agg(F.min("partition_date").alias("arrival_day")))
    delay = F.datediff("arrival_day", "order_day")
    counts = orders.join(arrived, "order_id").groupBy("order_day", delay.alias("delay")).agg(F.count("*").alias("orders"))

    age = F.datediff(last, "order_day")
    complete = counts.filter(age >= complete_after)
    within = [F.sum(F.when(F.col("delay") <= k, F.col("orders")).otherwise(0)) / F.sum("orders") for k in range(complete_after)]
    shares = complete.agg(F.array(*within).alias("shares")).select(F.posexplode("shares").alias("age", "known_share"))
    per_day = counts.groupBy("order_day").agg(F.sum("orders").alias("arrived"))
    days = (calendar(conversions.sparkSession, start, today, "order_day").withColumn("age", age)
            .join(per_day, "order_day", "left").join(shares, "age", "left"))
    share = F.when(F.col("age") >= complete_after, F.lit(1.0)).otherwise(F.col("known_share"))
    return days.select("order_day", F.coalesce("arrived", F.lit(0)).alias("arrived"), share.alias("arrived_share")).withColumn(
        "expected_orders", F.try_divide(F.col("arrived").cast("double"), "arrived_share"))


def run_order_nowcast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the expected orders of each day."""
    with new_run(spark, tables_dir, "order_nowcast") as folder:
        return materialize(order_nowcast(scan_table(spark, tables_dir, "conversions"),
                                         scan_table(spark, tables_dir, "order_arrivals")), f"{folder}/order_nowcast")


ORDER_NOWCAST_SQL = f"""
WITH first_arrivals AS (SELECT order_id, min(partition_date) AS arrival FROM order_arrivals GROUP BY order_id),
known AS (
  SELECT DISTINCT order_id, timezone('UTC', order_ts)::DATE AS day, arrival - timezone('UTC', order_ts)::DATE AS delay
  FROM conversions JOIN first_arrivals USING (order_id) WHERE is_b2c AND arrival <= DATE '{TODAY}'),
days AS (SELECT unnest(generate_series(DATE '{START}', DATE '{TODAY}', INTERVAL 1 DAY))::DATE AS order_day),
counts AS (SELECT order_day, count(order_id) AS arrived FROM days LEFT JOIN known ON day = order_day GROUP BY order_day),
soon AS (
  SELECT order_day, avg((delay <= DATE '{TODAY}' - order_day)::INT) AS share
  FROM days JOIN known ON day BETWEEN DATE '{START}' AND DATE '{TODAY}' - {COMPLETE_AFTER_DAYS} GROUP BY order_day),
shares AS (
  SELECT order_day, arrived,
         CASE WHEN DATE '{TODAY}' - order_day >= {COMPLETE_AFTER_DAYS} THEN 1.0::DOUBLE ELSE share END AS arrived_share
  FROM counts LEFT JOIN soon USING (order_day))
SELECT *, arrived / nullif(arrived_share, 0) AS expected_orders FROM shares
"""
