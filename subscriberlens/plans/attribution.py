"""Marketing attribution: which traffic sources brought the visitor behind each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import is_blank
from ..sources.runs import new_run
from ..sources.sinks import materialize
from ..sources.tables import scan_table


def order_sources(pageviews: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per B2C order: the views of its visitor up to the order, and the sources of the first and last.

    Views without a traffic source are counted but credit no source; orders without
    a view keep their row. Views are never paired with orders: a running window
    walks the views and orders of one visitor and hour, and a second one carries
    the totals of earlier hours forward. So no task sorts more than an hour of a busy
    visitor's views, whatever the length of the history.
    """
    orders = (conversions.filter(F.col("is_b2c")).select("order_id", "visitor_id", F.col("order_ts").alias("ts"))
              .dropDuplicates(["order_id"]))
    touch = F.struct("ts", "event_id", "traffic_source", "traffic_group")
    views = (pageviews.join(orders.select("visitor_id").distinct(), "visitor_id", "left_semi")
             .select("visitor_id", F.col("view_ts").alias("ts"), "event_id", "traffic_source", "traffic_group")
             .dropDuplicates(["event_id"])
             .select("visitor_id", "ts", F.lit(1).alias("n"),
                     F.when(~is_blank("traffic_source"), touch).alias("touch")))
    steps = (views.unionByName(orders.withColumn("n", F.lit(0)), allowMissingColumns=True)
             .withColumn("hour", F.date_trunc("hour", "ts")))

    hours = steps.groupBy("visitor_id", "hour").agg(
        F.sum("n").alias("n"), F.min("touch").alias("first"), F.max("touch").alias("last"))
    earlier = Window.partitionBy("visitor_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("visitor_id", "hour", F.sum("n").over(earlier).alias("n_before"),
                          F.min("first").over(earlier).alias("first_before"),
                          F.max("last").over(earlier).alias("last_before"))

    # Orders sort behind views of the same instant, which count as touches.
    so_far = (Window.partitionBy("visitor_id", "hour").orderBy("ts", F.col("n").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (steps.select("order_id", "visitor_id", "hour", F.col("ts").alias("order_ts"),
                           F.sum("n").over(so_far).alias("n_within"), F.min("touch").over(so_far).alias("first_within"),
                           F.max("touch").over(so_far).alias("last_within"))
              .filter(F.col("order_id").isNotNull()))
    first, last = F.coalesce("first_before", "first_within"), F.coalesce("last_within", "last_before")
    return placed.join(before, ["visitor_id", "hour"]).select(
        "order_id", "visitor_id", "order_ts", (F.coalesce("n_before", F.lit(0)) + F.col("n_within")).alias("touches"),
        first["traffic_source"].alias("first_source"), last["traffic_source"].alias("last_source"),
        last["traffic_group"].alias("last_group"))


def run_order_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the credited sources of every B2C order."""
    credited = order_sources(scan_table(spark, tables_dir, "pageviews"), scan_table(spark, tables_dir, "conversions"))
    with new_run(spark, tables_dir, "order_sources") as folder:
        return materialize(credited, f"{folder}/order_sources")


ORDER_SOURCES_SQL = """
WITH orders_b2c AS (SELECT DISTINCT order_id, visitor_id, order_ts FROM conversions WHERE is_b2c),
views AS (SELECT DISTINCT event_id, visitor_id, view_ts, traffic_source, traffic_group FROM pageviews),
credited AS (
  SELECT o.order_id, o.visitor_id, o.order_ts, count(v.event_id) AS touches,
         min({'t': v.view_ts, 'e': v.event_id, 's': v.traffic_source})
           FILTER (trim(v.traffic_source) <> '') AS first_touch,
         max({'t': v.view_ts, 'e': v.event_id, 's': v.traffic_source, 'g': v.traffic_group})
           FILTER (trim(v.traffic_source) <> '') AS last_touch
  FROM orders_b2c o LEFT JOIN views v ON v.visitor_id = o.visitor_id AND v.view_ts <= o.order_ts
  GROUP BY ALL)
SELECT order_id, visitor_id, order_ts, touches, first_touch.s AS first_source, last_touch.s AS last_source,
       last_touch.g AS last_group
FROM credited
"""
