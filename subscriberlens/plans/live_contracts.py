"""Running licence contracts set against the engagement of finished ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.quantiles import lower_medians
from ..sources.runs import new_run
from ..sources.sinks import materialize
from ..sources.tables import scan_table
from . import contracts as B

DAY = "2022-06-01"
OUTCOMES = ("renewed", "cancelled")


def running_contracts(subscriptions: DataFrame, seats: DataFrame, users: DataFrame, day=DAY) -> tuple[DataFrame, DataFrame]:
    """Digital licence contracts running on ``day`` with their start, and their distinct readers."""
    on = F.lit(day).cast("date")
    rows = subscriptions.filter(
        F.col("contract_id").isNotNull() & (F.col("licence_solution") == B.DIGITAL_LICENCE)
        & (F.to_date("start_ts") <= on) & (F.col("end_ts").isNull() | (F.to_date("end_ts") >= on)))
    contracts = rows.groupBy("contract_id").agg(F.min(F.to_date("start_ts")).alias("started"))
    readers = (rows.select("contract_id", "subscription_key").join(seats, "subscription_key").join(users, "user_key")
               .select("contract_id", "user_id").distinct())
    return contracts, readers


def shares_at_or_below(values: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per distinct ``value``: the share of each outcome's benchmark medians at or below it.

    Both sides are counted per value and summed in value order, first within one
    whole score and then over the scores, so values never meet medians in pairs.
    A share is NULL for an outcome without a benchmark.
    """
    counted = benchmark.groupBy(F.col("median_rfv_score").alias("value")).agg(
        *[F.count(F.when(F.col("next_actions") == o, F.lit(1))).alias(o) for o in OUTCOMES])
    steps = (counted.unionByName(values.select("value").distinct()
                                 .withColumns({o: F.lit(0).cast("long") for o in OUTCOMES}))
             .groupBy("value").agg(*[F.sum(o).alias(o) for o in OUTCOMES]).withColumn("score", F.floor("value")))
    scores = steps.groupBy("score").agg(*[F.sum(o).alias(o) for o in OUTCOMES])
    lower = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scores = scores.select("score", *[F.coalesce(F.sum(o).over(lower), F.lit(0)).alias(f"{o}_lower") for o in OUTCOMES],
                           *[F.sum(o).over(everything).alias(f"{o}_all") for o in OUTCOMES])
    within = Window.partitionBy("score").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (steps.select("score", "value", *[F.sum(o).over(within).alias(o) for o in OUTCOMES]).join(scores, "score")
            .select("value", *[F.try_divide((F.col(o) + F.col(f"{o}_lower")).cast("double"), F.col(f"{o}_all"))
                               .alias(f"{o}_at_or_below") for o in OUTCOMES]))


def live_contracts(contracts: DataFrame, readers: DataFrame, status: DataFrame, benchmark: DataFrame,
                   day=DAY) -> DataFrame:
    """Per running contract: readers, their median RFV score so far, and its place in the benchmark.

    The median is the exact lower one over the readers' B2B days since the contract
    started. ``benchmark`` has ``next_actions`` and ``median_rfv_score`` per finished contract.
    """
    active = (status.filter((F.col("segment") == B.B2B_SEGMENT) & F.col("visitor_id").isNotNull()
                            & F.col("rfv_score").isNotNull() & (F.col("status_date") <= F.lit(day).cast("date")))
              .select("user_id", "status_date", "rfv_score"))
    days = (readers.join(contracts, "contract_id").join(active, "user_id")
            .filter(F.col("status_date") >= F.col("started")))
    medians = lower_medians(days, ["contract_id"], ["rfv_score"], ["median_rfv_score"])
    counts = readers.groupBy("contract_id").agg(F.count(F.lit(1)).alias("readers"))
    known = benchmark.filter(F.col("median_rfv_score").isNotNull())
    places = shares_at_or_below(medians.select(F.col("median_rfv_score").alias("value")), known)
    return (contracts.join(counts, "contract_id", "left").join(medians, "contract_id", "left")
            .join(places, F.col("median_rfv_score") == F.col("value"), "left")
            .select("contract_id", "started", F.coalesce("readers", F.lit(0)).alias("readers"), "median_rfv_score",
                    *[f"{o}_at_or_below" for o in OUTCOMES]))


def run_live_contracts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the engagement of running contracts against the benchmark."""
    subscriptions, seats, users, status = (scan_table(spark, tables_dir, n) for n in (
        "subscriptions", "subscription_users", "users", "user_daily_status"))
    contracts, readers = running_contracts(subscriptions, seats, users)
    with new_run(spark, tables_dir, "live_contracts") as folder:
        benchmark = materialize(B.run_contract_engagement_exact(spark, tables_dir)
                                .select("next_actions", "median_rfv_score"), f"{folder}/benchmark")
        return materialize(live_contracts(contracts, readers, status, benchmark), f"{folder}/contracts")


LIVE_CONTRACTS_SQL = f"""
WITH benchmark AS (SELECT next_actions, median_rfv_score AS score FROM ({B.CONTRACT_ENGAGEMENT_EXACT_SQL})
                   WHERE median_rfv_score IS NOT NULL),
running AS (
  SELECT * FROM subscriptions
  WHERE contract_id IS NOT NULL AND licence_solution = 'Digital Licence'
    AND start_ts::DATE <= DATE '{DAY}' AND (end_ts IS NULL OR end_ts::DATE >= DATE '{DAY}')),
contracts AS (SELECT contract_id, min(start_ts::DATE) AS started FROM running GROUP BY 1),
readers AS (SELECT DISTINCT contract_id, user_id FROM running
            JOIN subscription_users USING (subscription_key) JOIN users USING (user_key)),
medians AS (
  SELECT contract_id, quantile_disc(rfv_score, 0.5) AS median
  FROM readers JOIN contracts USING (contract_id) JOIN user_daily_status d USING (user_id)
  WHERE d.segment = 'B2B' AND d.visitor_id IS NOT NULL AND d.status_date BETWEEN started AND DATE '{DAY}'
  GROUP BY 1)
SELECT c.contract_id, c.started, (SELECT count(*) FROM readers r WHERE r.contract_id = c.contract_id) AS readers,
       m.median AS median_rfv_score,
       CASE WHEN m.median IS NOT NULL THEN
         (SELECT avg((b.score <= m.median)::INT) FROM benchmark b WHERE next_actions = 'renewed') END AS renewed_at_or_below,
       CASE WHEN m.median IS NOT NULL THEN
         (SELECT avg((b.score <= m.median)::INT) FROM benchmark b WHERE next_actions = 'cancelled') END AS cancelled_at_or_below
FROM contracts c LEFT JOIN medians m USING (contract_id)
"""
