"""Loading raw files into clean, keyed and partitioned tables.

Every load can be repeated: key merges replace rows by key, snapshot loads
replace whole days, and quarantined rows are stored per source file, so
loading the same files again leaves the tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_path, source_tag
from ..sources.schemas import CONVERSIONS, EXPOSURES, PAGEVIEWS, SUBSCRIPTIONS, USER_DAILY_STATUS
from ..sources.sinks import keep_stored_partition, merge_into, upsert_by_key, write_table
from ..sources.tables import scan_table

DECISION_KEY = ["root_event_id", "campaign", "variant", "decision_ts"]


def ingest_pageviews(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Loads page views into a table partitioned by view day, one row per event id.

    Replayed copies are dropped; a late row lands in its view-day partition
    and merges with the rows already stored there. Values are kept as read.
    """
    out = upsert_by_key(spark, path, batch, ["event_id"], partition_col="view_day")
    return out.select(*PAGEVIEWS.fieldNames())


def ingest_daily_status(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Loads status snapshot files into a table partitioned by status day.

    Rows are a bag: repeated rows stay. Each day present in the batch replaces
    that day's partition, so reloading a day gives the same table.
    """
    write_table(batch, path, ["status_date"], replace_partitions=True)
    return spark.read.parquet(path).select(*USER_DAILY_STATUS.fieldNames())


def upsert_subscriptions(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Keeps the licence table current: one row per subscription key, latest batch wins."""
    return upsert_by_key(spark, path, batch, ["subscription_key"]).select(*SUBSCRIPTIONS.fieldNames())


FIRST_ORDER_DAY = "first_order_day"


def upsert_conversions(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Keeps the order table current: one row per order id, latest batch wins.

    Orders are stored by the order day of their first load, so a batch of new
    orders rewrites only the days it holds; a later version of a stored order
    replaces it in the day it was first stored under, even if its time moved.
    """
    dated = batch.withColumn(FIRST_ORDER_DAY, F.to_date("order_ts"))
    out = upsert_by_key(spark, path, dated, ["order_id"], partition_col=FIRST_ORDER_DAY, sticky=True)
    return out.select(*CONVERSIONS.fieldNames())


FIRST_INGEST_DAY = "first_ingest_day"


def merge_exposures(spark: SparkSession, batch: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Merges decision files into one table of distinct decisions.

    A decision is (root event, campaign, variant, decision time), compared
    exactly; it keeps the earliest ingestion day it arrived on. Decisions are
    stored by the ingestion day of their first load, so a day's new decisions
    rewrite only that day; a re-delivered decision is merged into the day it
    was first stored under. Rows without a root event id go to the
    quarantine, one row per input row, stored per ingestion day and source file, so
    that reloading a day of a file replaces just the rows quarantined from it.
    """
    tagged = batch.withColumn("source_file", F.input_file_name())
    bad = tagged.filter(F.col("root_event_id").isNull())
    write_table(bad, quarantine_path, ["partition_date", "source_file"], replace_partitions=True)
    good = (tagged.filter(F.col("root_event_id").isNotNull())
            .groupBy(*DECISION_KEY).agg(F.min("partition_date").alias("partition_date"))
            .withColumn(FIRST_INGEST_DAY, F.col("partition_date")))
    good = keep_stored_partition(spark, path, good, DECISION_KEY, FIRST_INGEST_DAY)

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*DECISION_KEY, FIRST_INGEST_DAY).agg(F.min("partition_date").alias("partition_date"))

    return merge_into(spark, path, good, FIRST_INGEST_DAY, combine).select(*EXPOSURES.fieldNames())


# ---------------------------------------------------------------------------
# Loading the standard tables into tables under the shared folder

def _target(spark: SparkSession, tables_dir: str, name: str) -> str:
    return output_path(spark, "tables", source_tag(tables_dir), name)


def run_pageviews_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_pageviews(spark, scan_table(spark, tables_dir, "pageviews"), _target(spark, tables_dir, "pageviews"))


def run_user_daily_status_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_daily_status(spark, scan_table(spark, tables_dir, "user_daily_status"),
                               _target(spark, tables_dir, "user_daily_status"))


def run_subscriptions_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_subscriptions(spark, scan_table(spark, tables_dir, "subscriptions"),
                                _target(spark, tables_dir, "subscriptions"))


def run_conversions_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_conversions(spark, scan_table(spark, tables_dir, "conversions"),
                              _target(spark, tables_dir, "orders_by_day"))


def run_exposures_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_exposures(spark, scan_table(spark, tables_dir, "exposures"),
                           _target(spark, tables_dir, "decisions_by_day"), _target(spark, tables_dir, "exposures_quarantine"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the same results, used by the tests.

PAGEVIEWS_INGEST_SQL = "SELECT DISTINCT * FROM pageviews"
USER_DAILY_STATUS_INGEST_SQL = "SELECT * FROM user_daily_status"
SUBSCRIPTIONS_UPSERT_SQL = "SELECT DISTINCT * FROM subscriptions"
CONVERSIONS_UPSERT_SQL = "SELECT DISTINCT * FROM conversions"
EXPOSURES_MERGE_SQL = """
SELECT root_event_id, campaign, variant, decision_ts, MIN(partition_date) AS partition_date
FROM exposures WHERE root_event_id IS NOT NULL GROUP BY root_event_id, campaign, variant, decision_ts
"""
