"""A test of the experiment that may be read every day.

Each converter comes from one of two variants. If the variants do not differ and
visitors are split evenly, it is a fair coin. The evidence against that, averaged over
all other coins alike, stays below 1 / p at all times with a chance of at least 1 - p.
So its inverse is a p-value that holds however often one looks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import log_gamma
from ..operators.relational import join_with_suffixes, null_safe_semi_join
from ..sources.tables import calendar, scan_table
from . import experiment as X

CONTROL = "Control"
TESTS = ("any_order", "trial")


def first_orders(exposed: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per clean visitor with an order: its variant, test and the day on which it first converted.

    An order that follows any of a visitor's views follows the first, so each visitor
    meets its orders with one row.
    """
    first = X.first_exposures(exposed)
    clean = null_safe_semi_join(first, X.clean_visitors(first, conversions), ["visitor_id", "variant"])
    orders = X.attribute_conversions(clean, conversions)
    per_visitor = orders.groupBy("variant", "visitor_id").agg(
        F.min("order_ts").alias(TESTS[0]), F.min(F.when(X.trial_condition(), F.col("order_ts"))).alias(TESTS[1]))
    return (per_visitor.unpivot(["variant", "visitor_id"], list(TESTS), "test", "order_ts").filter("order_ts IS NOT NULL")
            .select("test", "variant", "visitor_id", F.to_date("order_ts").alias("day")))


def sequential_test(converters: DataFrame, start: str = X.TEST_START, end: str = X.TEST_END, control: str = CONTROL,
                    treatment: str = X.TREATMENT_VARIANT) -> DataFrame:
    """Per test and day: converters of both variants so far and the p-value up to that day.

    ``converters`` has one row per test and converting visitor with variant and day.
    """
    spark = converters.sparkSession
    days = calendar(spark, start, end, "day").select(F.explode(F.array(*map(F.lit, TESTS))).alias("test"), "day")
    per_day = converters.groupBy("test", "variant", "day").agg(F.count("*").alias("new"))
    so_far = Window.partitionBy("test").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def running(variant: str) -> DataFrame:
        own = per_day.filter(F.col("variant") == variant).drop("variant")
        return days.join(own, ["test", "day"], "left").select(
            "test", "day", F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("converters"))

    both = join_with_suffixes(running(control), running(treatment), ["test", "day"], suffixes=("_control", "_variant"))
    x, y = F.col("converters_control"), F.col("converters_variant")
    log_bound = F.log(x + y + 1) + log_gamma(x + y + 1) - log_gamma(x + 1) - log_gamma(y + 1) - (x + y) * math.log(2)
    return both.select("test", "day", x.alias("control_converters"), y.alias("variant_converters"),
                       F.least(F.lit(1.0), F.min(F.exp(log_bound)).over(so_far)).alias("p_value"))


def run_sequential_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, exposures, conversions = (scan_table(spark, tables_dir, n) for n in ("pageviews", "exposures", "conversions"))
    return sequential_test(first_orders(X.exposed_views(views, exposures), conversions))


SEQUENTIAL_TEST_SQL = X.CLEAN_VIEWS_CTE + f"""
, first_orders AS (
  SELECT 'any_order' AS test, variant, visitor_id, min(order_ts) AS order_ts FROM clean
  WHERE order_ts IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'trial', variant, visitor_id, min(order_ts) FROM clean
  WHERE product_type = 'Digital' AND arrangement_type = 'B2C Trial'
    AND product_name IN ('Premium Digital', 'Standard Digital') GROUP BY ALL),
days AS (
  SELECT test, day::DATE AS day
  FROM (VALUES ('any_order'), ('trial')) t(test),
       generate_series(DATE '{X.TEST_START}', DATE '{X.TEST_END}', INTERVAL 1 DAY) d(day)),
counts AS (
  SELECT test, day,
    count(*) FILTER (variant = '{CONTROL}') AS x, count(*) FILTER (variant = '{X.TREATMENT_VARIANT}') AS y
  FROM days LEFT JOIN first_orders USING (test)
  WHERE timezone('UTC', order_ts)::DATE <= day GROUP BY test, day),
filled AS (SELECT test, day, coalesce(x, 0) AS x, coalesce(y, 0) AS y FROM days LEFT JOIN counts USING (test, day))
SELECT test, day, x AS control_converters, y AS variant_converters,
  least(1, min(exp(ln(x + y + 1) + lgamma(x + y + 1) - lgamma(x + 1) - lgamma(y + 1) - (x + y) * ln(2)))
    OVER (PARTITION BY test ORDER BY day)) AS p_value
FROM filled
"""
