"""Daily paywall conversion: who saw a paywall, and who ordered in that visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import date_in_range, scan_table

PAYWALL_START = "2022-07-15"
PAYWALL_END = "2022-11-06"
PAYWALL_BARRIER = "trial"


def barrier_views(pageviews: DataFrame, start=PAYWALL_START, end=PAYWALL_END, barrier: str = PAYWALL_BARRIER) -> DataFrame:
    """Day, visitor and visit of each view of ``barrier`` on the whole calendar days from ``start`` to ``end``."""
    return (pageviews
            .filter(date_in_range("view_ts", start, end, whole_days=True) & (F.col("barrier") == barrier))
            .select(F.to_date("view_ts").alias("day"), "visitor_id", "visit_id"))


def visit_orders(conversions: DataFrame, start=PAYWALL_START, end=PAYWALL_END) -> DataFrame:
    """Visit and user of each B2C order with a user on the whole calendar days from ``start`` to ``end``."""
    return (conversions
            .filter((F.col("is_b2c") == F.lit(True)) & date_in_range("order_ts", start, end, whole_days=True)
                    & F.col("user_id").isNotNull())
            .select("conversion_visit_id", "user_id"))


def daily_counts(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day: distinct visitors of ``barrier_views`` and distinct users of ``visit_orders`` in the same visit."""
    orders = orders.select(F.col("conversion_visit_id").alias("visit_id"), "user_id").distinct()
    users = views.groupBy("day").agg(F.count_distinct("visitor_id").alias("users"))
    converters = (views.select("day", "visit_id").distinct()
                  .join(orders, "visit_id", "inner")
                  .groupBy("day").agg(F.count_distinct("user_id").alias("converters")))
    return (users.join(converters, "day", "left")
            .select("day", "users", F.coalesce("converters", F.lit(0)).cast("long").alias("converters")))


def daily_barrier_conversion(pageviews: DataFrame, conversions: DataFrame, start=PAYWALL_START,
                             end=PAYWALL_END, barrier: str = PAYWALL_BARRIER) -> DataFrame:
    """Per view day: distinct visitors shown ``barrier`` and distinct users who
    placed a B2C order in the same visit.

    Views and orders are both restricted to whole calendar days from ``start``
    to ``end``; the barrier is compared exactly. Event order inside the visit
    is not checked. NULL visitors or users are not counted, a blank user id is.
    A day with views and no order has ``converters = 0``. Sorted by day.

    The two counts are computed as separate one-column distinct aggregates and
    joined on the day, so no row is expanded per distinct column, and orders
    are reduced to distinct (visit, user) pairs before the join so replayed
    rows do not multiply.
    """
    return daily_counts(barrier_views(pageviews, start, end, barrier), visit_orders(conversions, start, end)).orderBy("day")


def run_paywall_daily_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trial-paywall visitors and same-visit B2C converters over the standard range."""
    return daily_barrier_conversion(scan_table(spark, tables_dir, "pageviews"),
                                    scan_table(spark, tables_dir, "conversions"))


PAYWALL_DAILY_CONVERSION_SQL = """
WITH v AS (
  SELECT CAST(timezone('UTC', view_ts) AS DATE) AS day, visitor_id, visit_id
  FROM pageviews
  WHERE CAST(timezone('UTC', view_ts) AS DATE) BETWEEN DATE '2022-07-15' AND DATE '2022-11-06'
    AND barrier = 'trial'
), o AS (
  SELECT conversion_visit_id, user_id FROM conversions
  WHERE is_b2c AND CAST(timezone('UTC', order_ts) AS DATE) BETWEEN DATE '2022-07-15' AND DATE '2022-11-06'
)
SELECT v.day, CAST(COUNT(DISTINCT v.visitor_id) AS BIGINT) AS users,
       CAST(COUNT(DISTINCT o.user_id) AS BIGINT) AS converters
FROM v LEFT JOIN o ON o.conversion_visit_id = v.visit_id
GROUP BY v.day ORDER BY v.day
"""
