"""Trial renewal: what trial takers of each variant and offer did after the trial.

The chain starts from the attributed views (before the per-visitor check),
joins the buyers to their daily product status, keeps users seen in one
variant, and follows each user's first trial to the arrangement that came next.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import percent_label, round_half_even, safe_ratio
from ..functions.stats import STATS_COLUMNS, welch_t_test
from ..operators.relational import top_n_with_ties
from ..sources.tables import scan_table
from . import experiment as X

TRIAL_ARRANGEMENT = "B2C Trial"
RENEWED_ARRANGEMENT = "B2C Trial Conversion"
NO_CONVERSION = "No Conversion"
ACTIVE = "Active"
PAID_ARRANGEMENTS = (RENEWED_ARRANGEMENT, "B2C Subscription")
CURVE_DAYS = (30, 60, 90)

STATUS_COLUMNS = ["status_date", "product_type", "arrangement_type", "product_name", "product_status",
                  "product_start", "product_term", "days_to_renewal", "payment_failures", "has_cancelled"]
HISTORY_COLUMNS = ["variant", "user_id", "order_ts", *STATUS_COLUMNS]


def converter_history(attributed: DataFrame, status: DataFrame, start=X.TEST_START) -> DataFrame:
    """Daily product status of buyers from ``start`` on, for users seen in one variant.

    Distinct orders (variant, user, order time, product) are joined to status
    rows of the same user whose status date and product start are both on or
    after ``start``. The variant check counts every joined row, including
    those later dropped for a NULL or blank status product type. The check runs
    on distinct (user, variant) pairs that have a status row, so it never
    materialises the order-by-day product; an inner join is used because a
    NULL user never matches.
    """
    orders = (attributed.filter(F.col("order_user_id").isNotNull())
              .select("variant", F.col("order_user_id").alias("user_id"), "order_ts", "arrangement_type",
                      "product_type", "product_name")
              .distinct())
    st = status.filter((F.col("status_date") >= F.lit(start).cast("date"))
                       & (F.col("product_start") >= F.lit(start).cast("date"))).select("user_id", *STATUS_COLUMNS)
    users_with_status = st.select("user_id").distinct()
    single = (orders.select("user_id", "variant").distinct()
              .join(users_with_status, "user_id", "left_semi")
              .groupBy("user_id").agg(F.count_distinct("variant").alias("_variants"))
              .filter(F.col("_variants") == 1).select("user_id"))
    kept = orders.select("variant", "user_id", "order_ts").join(single, "user_id", "left_semi")
    st = st.filter(F.col("product_type").isNotNull() & (F.col("product_type") != ""))
    return kept.join(st, "user_id", "inner").select(*HISTORY_COLUMNS).distinct()


def trial_transitions(history: DataFrame) -> DataFrame:
    """Per trial user: the arrangement after their first trial, and their number of trials.

    Each user's distinct (product start, arrangement) rows are ordered by
    start, with the trial first on equal starts and then by arrangement name.
    The next arrangement is taken before filtering, so it may be another
    trial; no successor gives ``No Conversion``. Windows are per user over
    distinct product rows, which stay small.
    """
    rows = history.select("variant", "user_id", "product_start", "arrangement_type").distinct()
    is_trial = F.coalesce(F.col("arrangement_type") == TRIAL_ARRANGEMENT, F.lit(False))
    order = [F.col("product_start").asc_nulls_first(), is_trial.desc(), F.col("arrangement_type").asc_nulls_first()]
    w = Window.partitionBy("user_id").orderBy(*order)
    rows = rows.withColumn("next_product", F.lead("arrangement_type").over(w))
    trials = rows.filter(F.col("arrangement_type") == TRIAL_ARRANGEMENT)
    per_user = Window.partitionBy("user_id")
    trials = (trials.withColumn("trial_count", F.count(F.lit(1)).over(per_user))
              .withColumn("_rn", F.row_number().over(per_user.orderBy(*order))))
    return (trials.filter(F.col("_rn") == 1)
            .select("variant", "user_id", "product_start", "arrangement_type",
                    F.coalesce("next_product", F.lit(NO_CONVERSION)).alias("next_product"), "trial_count"))


def renewal_distribution(transitions: DataFrame) -> DataFrame:
    """Per variant, arrangement and next product: users, the variant's total, and the share in percent."""
    per = (transitions.groupBy("variant", "arrangement_type", "next_product")
           .agg(F.count_distinct("user_id").alias("users")))
    totals = per.groupBy("variant").agg(F.sum("users").alias("total_users"))
    out = per.join(totals, "variant").withColumn(
        "perc_conversion", round_half_even(safe_ratio("users", "total_users") * 100, 1))
    return (out.select("variant", "arrangement_type", "next_product", "users", "total_users", "perc_conversion")
            .orderBy("variant", F.col("users").desc()))


def top_renewal_outcomes(distribution: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` most common outcomes per variant by rounded share, ties kept, with a label."""
    return (top_n_with_ties(distribution, ["variant"], "perc_conversion", n)
            .withColumn("label", percent_label("perc_conversion")))


def _offer_outcomes(transitions: DataFrame, trials: DataFrame) -> DataFrame:
    """Users per variant, arrangement, next product and offer, with the offer's trial total."""
    offers = trials.select(F.col("order_user_id").alias("user_id"), "trial_name").distinct()
    per = (transitions.join(offers, "user_id", "inner")
           .groupBy("variant", "arrangement_type", "next_product", "trial_name")
           .agg(F.count_distinct("user_id").alias("users")))
    totals = per.groupBy("variant", "trial_name").agg(F.sum("users").alias("trials"))
    return per.join(totals, ["variant", "trial_name"])


def renewal_by_offer(transitions: DataFrame, trials: DataFrame, renewed: str = RENEWED_ARRANGEMENT) -> DataFrame:
    """Per variant and trial offer: renewing users, trials, and the renewal percentage.

    ``trials`` sums users over all outcomes of the variant and offer; a user
    with two offers counts under both. An offer with no renewal has no row.
    """
    out = _offer_outcomes(transitions, trials).filter(F.col("next_product") == renewed)
    out = out.withColumn("perc_renewal", round_half_even(safe_ratio("users", "trials") * 100, 0))
    return out.select("variant", "trial_name", "arrangement_type", "next_product", "users", "trials", "perc_renewal")


def renewal_matrix(transitions: DataFrame, trials: DataFrame, renewed: str = RENEWED_ARRANGEMENT,
                   not_renewed: str = NO_CONVERSION) -> DataFrame:
    """One row per variant and offer with the renewed and not-renewed percentages side by side.

    Percentages share the denominator taken before other outcomes are
    dropped, so the two need not total 100. An absent cell is 0.
    """
    out = (_offer_outcomes(transitions, trials)
           .filter(F.col("next_product").isin(renewed, not_renewed))
           .withColumn("perc", round_half_even(safe_ratio("users", "trials") * 100, 0)))
    return out.groupBy("variant", "trial_name").agg(
        F.coalesce(F.sum(F.when(F.col("next_product") == renewed, F.col("perc"))), F.lit(0.0))
        .alias("b2c_trial_conversion_rate"),
        F.coalesce(F.sum(F.when(F.col("next_product") == not_renewed, F.col("perc"))), F.lit(0.0))
        .alias("no_conversion_rate"))


def renewal_curve(transitions: DataFrame, trials: DataFrame, daily: DataFrame,
                  days_after: Sequence[int] = CURVE_DAYS) -> DataFrame:
    """Per variant, offer and number of days after the trial: the share of trial users subscribed on that day.

    A trial ends one calendar month after it started. ``daily`` lists subscribers'
    products per day; a user without an active paid product on the day itself is not
    subscribed then, but may be later. A user with two offers counts under both.
    """
    offers = trials.select(F.col("order_user_id").alias("user_id"), "trial_name").distinct()
    due = (transitions.join(offers, "user_id")
           .select("variant", "trial_name", "user_id", F.add_months("product_start", 1).alias("trial_end"),
                   F.explode(F.array(*[F.lit(d) for d in days_after])).alias("days_after"))
           .withColumn("status_date", F.date_add("trial_end", F.col("days_after"))))
    subscribed = (daily.filter((F.col("product_status") == ACTIVE) & F.col("arrangement_type").isin(*PAID_ARRANGEMENTS))
                  .select("user_id", "status_date").distinct().withColumn("subscribed", F.lit(True)))
    return (due.join(subscribed, ["user_id", "status_date"], "left")
            .groupBy("variant", "trial_name", "days_after")
            .agg(F.count_distinct("user_id").alias("trial_users"),
                 F.count_distinct(F.when(F.col("subscribed"), F.col("user_id"))).alias("subscribed_users"))
            .withColumn("subscribed_share", safe_ratio("subscribed_users", "trial_users")))


def renewal_welch_test(transitions: DataFrame, renewed: str = RENEWED_ARRANGEMENT) -> DataFrame:
    """Welch's t-test of the share of first trials that renewed, between the variants."""
    obs = transitions.select("variant", F.when(F.col("next_product") == renewed, F.lit(1)).otherwise(F.lit(0))
                             .alias("renewed"))
    return welch_t_test(obs, "renewed", "variant").select(*STATS_COLUMNS)


# ---------------------------------------------------------------------------
# Reading the standard tables

def run_converter_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    exposed = X.first_exposures(X.run_exposed_views(spark, tables_dir))
    return converter_history(X.attribute_conversions(exposed, scan_table(spark, tables_dir, "conversions")),
                             scan_table(spark, tables_dir, "user_daily_status"))


def run_trial_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trial_transitions(run_converter_history(spark, tables_dir))


def run_renewal_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renewal_distribution(run_trial_transitions(spark, tables_dir))


def run_top_renewal_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_renewal_outcomes(run_renewal_distribution(spark, tables_dir))


def run_renewal_by_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renewal_by_offer(run_trial_transitions(spark, tables_dir), X.run_trial_offers(spark, tables_dir))


def run_renewal_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renewal_matrix(run_trial_transitions(spark, tables_dir), X.run_trial_offers(spark, tables_dir))


def run_renewal_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renewal_curve(run_trial_transitions(spark, tables_dir), X.run_trial_offers(spark, tables_dir),
                         scan_table(spark, tables_dir, "subscriber_daily_status"))


def run_renewal_welch_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renewal_welch_test(run_trial_transitions(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the same results, used by the tests.

RENEWAL_CTE = X.CLEAN_VIEWS_CTE + """
, ord AS (
  SELECT DISTINCT variant, order_user_id, order_ts, arrangement_type, product_type, product_name
  FROM attributed
), joined AS (
  SELECT o.variant, s.user_id, o.order_ts, s.status_date, s.product_type, s.arrangement_type, s.product_name,
         s.product_status, s.product_start, s.product_term, s.days_to_renewal, s.payment_failures, s.has_cancelled
  FROM ord o JOIN user_daily_status s ON s.user_id = o.order_user_id
  WHERE s.status_date >= DATE '2023-08-04' AND s.product_start >= DATE '2023-08-04'
), one_variant AS (
  SELECT user_id FROM joined GROUP BY user_id HAVING COUNT(DISTINCT variant) = 1
), history AS (
  SELECT DISTINCT j.* FROM joined j JOIN one_variant u USING (user_id)
  WHERE j.product_type IS NOT NULL AND j.product_type <> ''
), prod AS (
  SELECT *, lead(arrangement_type) OVER (PARTITION BY user_id ORDER BY product_start NULLS FIRST,
           (arrangement_type IS NOT DISTINCT FROM 'B2C Trial') DESC, arrangement_type NULLS FIRST) AS nxt,
         (arrangement_type IS NOT DISTINCT FROM 'B2C Trial') AS is_trial
  FROM (SELECT DISTINCT variant, user_id, product_start, arrangement_type FROM history)
), trials AS (
  SELECT *, COUNT(*) OVER (PARTITION BY user_id) AS trial_count,
         row_number() OVER (PARTITION BY user_id ORDER BY product_start NULLS FIRST, arrangement_type NULLS FIRST) AS rn
  FROM prod WHERE arrangement_type = 'B2C Trial'
), transitions AS (
  SELECT variant, user_id, product_start, arrangement_type, COALESCE(nxt, 'No Conversion') AS next_product,
         CAST(trial_count AS BIGINT) AS trial_count
  FROM trials WHERE rn = 1
), dist AS (
  SELECT variant, arrangement_type, next_product, users, total_users,
         round_even(users * 100.0 / total_users, 1) AS perc_conversion
  FROM (SELECT *, CAST(SUM(users) OVER (PARTITION BY variant) AS BIGINT) AS total_users
        FROM (SELECT variant, arrangement_type, next_product, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
              FROM transitions GROUP BY ALL))
), by_offer AS (
  SELECT *, CAST(SUM(users) OVER (PARTITION BY variant, trial_name) AS BIGINT) AS trials
  FROM (SELECT t.variant, t.arrangement_type, t.next_product, o.trial_name,
               CAST(COUNT(DISTINCT t.user_id) AS BIGINT) AS users
        FROM transitions t JOIN trial_offers o ON t.user_id = o.order_user_id
        GROUP BY ALL)
)
"""

CONVERTER_HISTORY_SQL = RENEWAL_CTE + "SELECT * FROM history"
TRIAL_TRANSITIONS_SQL = RENEWAL_CTE + "SELECT * FROM transitions"
RENEWAL_DISTRIBUTION_SQL = RENEWAL_CTE + "SELECT * FROM dist ORDER BY variant, users DESC"
TOP_RENEWAL_OUTCOMES_SQL = RENEWAL_CTE + """
SELECT variant, arrangement_type, next_product, users, total_users, perc_conversion,
  (CASE WHEN perc_conversion = round(perc_conversion) THEN CAST(CAST(perc_conversion AS BIGINT) AS VARCHAR)
        ELSE CAST(perc_conversion AS VARCHAR) END) || '%' AS label
FROM (SELECT *, rank() OVER (PARTITION BY variant ORDER BY perc_conversion DESC) AS rk FROM dist)
WHERE rk <= 2
"""
RENEWAL_BY_OFFER_SQL = RENEWAL_CTE + """
SELECT variant, trial_name, arrangement_type, next_product, users, trials,
       round_even(users * 100.0 / trials, 0) AS perc_renewal
FROM by_offer WHERE next_product = 'B2C Trial Conversion'
"""
RENEWAL_MATRIX_SQL = RENEWAL_CTE + """
SELECT variant, trial_name,
  COALESCE(SUM(CASE WHEN next_product = 'B2C Trial Conversion' THEN round_even(users * 100.0 / trials, 0) END), 0)
    AS b2c_trial_conversion_rate,
  COALESCE(SUM(CASE WHEN next_product = 'No Conversion' THEN round_even(users * 100.0 / trials, 0) END), 0)
    AS no_conversion_rate
FROM by_offer WHERE next_product IN ('B2C Trial Conversion', 'No Conversion')
GROUP BY variant, trial_name
"""
RENEWAL_CURVE_SQL = RENEWAL_CTE + """
, due AS (
  SELECT DISTINCT t.variant, o.trial_name, t.user_id, d.days_after,
         CAST(t.product_start + INTERVAL 1 MONTH AS DATE) + d.days_after AS due_day
  FROM transitions t JOIN trial_offers o ON t.user_id = o.order_user_id, (VALUES (30), (60), (90)) d(days_after)
)
SELECT variant, trial_name, days_after, count(*) AS trial_users, count(*) FILTER (subscribed) AS subscribed_users,
       count(*) FILTER (subscribed) / count(*) AS subscribed_share
FROM (SELECT due.*, EXISTS (SELECT 1 FROM subscriber_daily_status s
                            WHERE s.user_id = due.user_id AND s.status_date = due.due_day
                              AND s.product_status = 'Active'
                              AND s.arrangement_type IN ('B2C Trial Conversion', 'B2C Subscription')) AS subscribed
      FROM due)
GROUP BY ALL
"""
