"""How long trial takers stay subscribed."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import chi_square_upper_p
from ..sources.tables import scan_table
from . import experiment as X

START = "2023-08-04"
END = "2024-03-31"
ACTIVE = "Active"


def subscription_lengths(takers: DataFrame, status: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Per offer and number of days: users followed that long, and how many of them left then.

    ``takers`` has trial_name and order_user_id. A user leaves on the last day with an
    active product if that is before ``end``; all others are still there when the
    observation ends.
    """
    active = (status.filter((F.col("product_status") == ACTIVE) & (F.col("status_date") >= F.lit(start).cast("date")))
              .groupBy(F.col("user_id").alias("order_user_id"))
              .agg(F.min("status_date").alias("first"), F.max("status_date").alias("last")))
    last_day = F.lit(end).cast("date")
    followed = (takers.select("trial_name", "order_user_id").distinct().join(active, "order_user_id")
                .filter(F.col("first") <= last_day))
    days = F.datediff(F.least("last", last_day), "first") + 1
    return followed.groupBy("trial_name", days.alias("days")).agg(
        F.count("*").alias("users"), F.sum((F.col("last") < last_day).cast("long")).alias("lost"))


def log_rank(lengths: Iterable[tuple[str, int, int, int]]) -> tuple[float, int] | None:
    """Chi-square statistic and degrees of freedom of the test that all groups last equally long.

    ``lengths`` has group, days, users and lost. Returns None where the test is undefined:
    fewer than two groups, or a group that never was at risk when someone left.
    """
    rows = list(lengths)
    groups, days = sorted({row[0] for row in rows}), sorted({row[1] for row in rows})
    users, lost = np.zeros((2, len(groups), len(days)))
    for group, day, n, gone in rows:
        users[groups.index(group), days.index(day)] = n
        lost[groups.index(group), days.index(day)] = gone
    at_risk = users[:, ::-1].cumsum(axis=1)[:, ::-1]
    total, gone = at_risk.sum(axis=0), lost.sum(axis=0)
    share = at_risk / total
    difference = (lost - share * gone).sum(axis=1)[1:]
    spread = gone * (total - gone) / np.maximum(total - 1, 1)
    covariance = (np.diag((share * spread).sum(axis=1)) - (share * spread) @ share.T)[1:, 1:]
    if len(groups) < 2 or np.linalg.matrix_rank(covariance, hermitian=True) < len(groups) - 1:
        return None
    return float(difference @ np.linalg.solve(covariance, difference)), len(groups) - 1


def subscription_survival(lengths: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of every offer, with the p-value of equal curves on each row.

    ``lengths`` has one row per offer and day of the observation, which is all that the
    caller's memory holds for the test.
    """
    lengths = lengths.orderBy("trial_name", "days")
    test = log_rank(map(tuple, lengths.collect()))
    p_value = F.lit(None).cast("double") if test is None else chi_square_upper_p(*map(F.lit, test))
    longest_first = Window.partitionBy("trial_name").orderBy(F.desc("days"))
    so_far = Window.partitionBy("trial_name").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lengths.withColumn("at_risk", F.sum("users").over(longest_first)).filter(F.col("lost") > 0)
            .withColumn("subscribed_share", F.product(1 - F.col("lost") / F.col("at_risk")).over(so_far))
            .select("trial_name", "days", "at_risk", "lost", "subscribed_share", p_value.alias("p_value")))


def run_subscription_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    takers = X.run_trial_offers(spark, tables_dir)
    return subscription_survival(subscription_lengths(takers, scan_table(spark, tables_dir, "subscriber_daily_status")))
