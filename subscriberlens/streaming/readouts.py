"""Streaming daily readouts kept equal to their batch definitions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import WHITESPACE
from ..operators.relational import null_safe_semi_join
from ..plans import experiment as X
from ..plans import paywall as P
from ..plans import recognition as G
from ..sources.schemas import CONVERSIONS, PAGEVIEWS, SITE_MESSAGES
from ..sources.sinks import key_bucket, write_table
from ..sources.tables import date_in_range
from .incremental import SOURCE, accumulate, accumulated, current_result, landing_stream, replace_rows, run_until_caught_up, \
    tagged_union

DAY_KEYS = ["view_day"]


def _week(day_col: str) -> F.Column:
    """The week holding a day: accumulated rows are partitioned by week, so a batch that touches a
    few days reads only their weeks without writing one folder per day."""
    return F.date_trunc("week", F.col(day_col)).cast("date")


def _paths(state_dir: str) -> dict[str, str]:
    return {n: os.path.join(state_dir, n) for n in ("checkpoint", "views", "decisions", "orders", "messages", "result")}


def _rows(batch: DataFrame, source: str, columns) -> DataFrame:
    return batch.filter(F.col(SOURCE) == source).select(*columns)


# ---------------------------------------------------------------------------
# Daily page views

def daily_pageview_counts(views: DataFrame) -> DataFrame:
    """Per view day: distinct views, non-NULL visitors and logged-in users.

    A logged-in user id is neither NULL nor blank after trimming; ids are
    otherwise compared exactly.
    """
    user = F.when(F.trim(F.col("user_id"), F.lit(WHITESPACE)) != "", F.col("user_id"))
    return views.groupBy("view_day").agg(F.count_distinct("event_id").alias("views"),
                                         F.count_distinct("visitor_id").alias("visitors"),
                                         F.count_distinct(user).alias("logged_in_users"))


def daily_pageview_stream(spark: SparkSession, landing_dir: str, state_dir: str, max_files: int = 100) -> DataFrame:
    """Keeps per-day view, visitor and logged-in user counts current from arriving page views.

    Replayed copies are dropped by event id; rows of any lateness count on
    their view day. Accumulated views are partitioned by week, so a batch
    reads and recounts only the days it touched.
    """
    p = _paths(state_dir)
    cols = ["view_day", "event_id", "visitor_id", "user_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*cols).dropDuplicates(["event_id"]).withColumn("view_week", _week("view_day"))
        accumulate(rows, p["views"], batch_id, partition_by=["view_week"])
        touched = rows.select("view_week", "view_day").distinct()
        seen = accumulated(spark, p["views"], rows).join(touched, ["view_week", "view_day"], "left_semi")
        days = touched.select("view_day")
        replace_rows(spark, p["result"], daily_pageview_counts(seen), DAY_KEYS, days, batch_id)

    run_until_caught_up(landing_stream(spark, landing_dir, "pageviews", max_files), p["checkpoint"], handle)
    return current_result(spark, p["result"]).select("view_day", "views", "visitors", "logged_in_users")


# ---------------------------------------------------------------------------
# Daily paywall conversion

def paywall_daily_conversion_stream(spark: SparkSession, landing_dir: str, state_dir: str, start=P.PAYWALL_START,
                                    end=P.PAYWALL_END, barrier: str = P.PAYWALL_BARRIER,
                                    max_files: int = 100) -> DataFrame:
    """Keeps daily paywall visitors and same-visit converters current as views and orders arrive.

    An order arriving before its views counts once the views arrive; an order
    arriving later recounts the days of its visit's views. Only views of the
    barrier and range and B2C orders of the range with a user are kept, each once
    a batch, with no more than the day, visit, visitor and user that are counted.
    """
    p = _paths(state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        views = (_rows(batch, "pageviews", ["day", "visitor_id", "visit_id"]).distinct()
                 .withColumn("week", _week("day")))
        orders = _rows(batch, "conversions", ["conversion_visit_id", "user_id"]).distinct()
        accumulate(views, p["views"], batch_id, partition_by=["week"])
        accumulate(orders, p["orders"], batch_id)
        all_views = accumulated(spark, p["views"], views)
        days_of_orders = (all_views.join(orders.select(F.col("conversion_visit_id").alias("visit_id")),
                                         "visit_id", "left_semi").select("day"))
        # Finding the days reads all views, and they are needed several times. There is one row for each day of the range at most.
        days = views.select("day").unionByName(days_of_orders).distinct().persist()
        try:
            touched = F.broadcast(days.withColumn("week", _week("day")))
            day_views = all_views.join(touched, ["week", "day"], "left_semi")
            fresh = P.daily_counts(day_views, accumulated(spark, p["orders"], orders))
            replace_rows(spark, p["result"], fresh, ["day"], days, batch_id)
        finally:
            days.unpersist()

    views_stream = P.barrier_views(landing_stream(spark, landing_dir, "pageviews", max_files), start, end, barrier)
    orders_stream = P.visit_orders(landing_stream(spark, landing_dir, "conversions", max_files), start, end)
    stream = tagged_union({"pageviews": views_stream, "conversions": orders_stream})
    run_until_caught_up(stream, p["checkpoint"], handle)
    return current_result(spark, p["result"]).select("day", "users", "converters").orderBy("day")


# ---------------------------------------------------------------------------
# Daily visitors of the experiment

def experiment_daily_visitors_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                                     campaign: str = X.TRIAL_CAMPAIGN, start=X.TEST_START, end=X.TEST_END,
                                     max_files: int = 100) -> DataFrame:
    """Keeps daily distinct visitors per variant current as views, decisions and orders arrive.

    A new row can change a visitor's attribution or contamination, and so
    every day that visitor was exposed on. Each batch finds the visitors it
    touches, the days they were exposed on and every visitor of those days,
    and recomputes those days from the accumulated rows of just those visitors,
    whose one-variant check only needs their own history. Only rows that can
    matter are kept: views of the test window, decisions of the campaign and
    its ingestion range, and B2C orders (of any date, since an earlier order
    decides whether a view is dropped).
    """
    p = _paths(state_dir)
    vcols = PAGEVIEWS.fieldNames()
    dcols = ["root_event_id", "campaign", "variant", "partition_date"]
    ocols = CONVERSIONS.fieldNames()

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = {"views": _rows(batch, "pageviews", vcols).filter(date_in_range("view_ts", start, end, whole_days=False)),
               "decisions": _rows(batch, "exposures", dcols).filter(
                   (F.col("campaign") == campaign)
                   & F.col("partition_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))),
               "orders": _rows(batch, "conversions", ocols).filter(F.col("is_b2c") == F.lit(True))}
        for name, rows in new.items():
            accumulate(rows, p[name], batch_id)
        views, decisions, orders = (accumulated(spark, p[n], new[n]) for n in ("views", "decisions", "orders"))
        exposed = X.exposed_views(views, decisions, campaign, start, end)
        touched = (new["views"].select("visitor_id")
                   .unionByName(views.join(new["decisions"].select("root_event_id"), "root_event_id", "left_semi")
                                .select("visitor_id"))
                   .unionByName(new["orders"].select("visitor_id")).distinct())
        days = null_safe_semi_join(exposed, touched, ["visitor_id"]).select("view_day").distinct()
        day_visitors = exposed.join(days, "view_day", "left_semi").select("visitor_id")
        scoped = null_safe_semi_join(exposed, day_visitors, ["visitor_id"])
        clean = X.clean_views(scoped, orders)
        fresh = X.daily_visitors(clean).join(days, "view_day", "left_semi").select("variant", "view_day", "visitors")
        replace_rows(spark, p["result"], fresh, ["view_day"], days, batch_id)

    stream = tagged_union({"pageviews": landing_stream(spark, landing_dir, "pageviews", max_files),
                           "exposures": landing_stream(spark, landing_dir, "exposures", max_files),
                           "conversions": landing_stream(spark, landing_dir, "conversions", max_files)})
    run_until_caught_up(stream, p["checkpoint"], handle)
    return current_result(spark, p["result"]).select("variant", "view_day", "visitors").orderBy("variant", "view_day")


# ---------------------------------------------------------------------------
# Banner interactions of the consent experiment

def banner_interactions_stream(spark: SparkSession, devices: DataFrame, landing_dir: str, state_dir: str,
                               since=G.SINCE, keyword: str = G.COOKIE_KEYWORD, accept_action: str = G.ACCEPT_ACTION,
                               buckets: int = 16, max_files: int = 100) -> DataFrame:
    """Keeps each device's cookie banners and acceptance current as messages arrive.

    The result is partitioned by a hash bucket of the device; a batch
    recomputes the buckets of the devices it touched, so a late acceptance
    updates every row of its device. The first batch writes every bucket,
    so devices without any banner are present from the start.
    """
    p = _paths(state_dir)
    cols = SITE_MESSAGES.fieldNames()
    devs = devices.select(*G.DEVICE_COLUMNS).withColumn("_bucket", key_bucket(["device_id"], buckets))

    def handle(batch: DataFrame, batch_id: int) -> None:
        cookie = G.cookie_messages(batch.select(*cols), since, keyword)
        accumulate(cookie, p["messages"], batch_id)
        messages = accumulated(spark, p["messages"], cookie)
        touched = devs.select("_bucket").distinct() if batch_id == 0 else \
            cookie.select(key_bucket(["device_id"], buckets).alias("_bucket")).distinct()
        scope = devs.join(touched, "_bucket", "left_semi")
        msgs = messages.join(scope.select("device_id"), "device_id", "left_semi")
        fresh = G.banner_interactions(scope.drop("_bucket"), msgs, since, keyword, accept_action)
        fresh = fresh.withColumn("_bucket", key_bucket(["device_id"], buckets))
        write_table(fresh, p["result"], ["_bucket"], replace_partitions=True)

    run_until_caught_up(landing_stream(spark, landing_dir, "site_messages", max_files), p["checkpoint"], handle)
    return spark.read.parquet(p["result"]).select(*G.DEVICE_COLUMNS, "shown_banner", "banner_action")
