"""A/B experiment readout: exposure, attribution, contamination and the summaries.

The chain is

    exposed_views -> attribute_conversions -> drop_contaminated (= clean views)

and every summary reads the clean views. Distinct counts follow the notebook
the readout was first written in: after the data is downloaded, a missing
value counts as one more distinct value (``count_null=True``), which makes
``conversions`` one higher in any variant that has a non-buyer. Pass
``count_null=False`` for the plain SQL count.

``scope`` names extra grouping columns carried through the whole chain; with
``scope=["campaign"]`` every campaign of the window is read out at once.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import (count_distinct_with_null, if_else_strict, recode,
                                     round_half_even, safe_ratio)
from ..functions.stats import sample_ratio_test, welch_t_test
from ..operators.relational import null_safe_semi_join
from ..sources.tables import date_in_range, scan_partition_range, scan_table

TRIAL_CAMPAIGN = "EXP-512: Trial roll-on test"
TEST_START = "2023-08-04"
TEST_END = "2023-09-04"
TREATMENT_VARIANT = "Variant 1"
EXCLUDED_COHORT = "weekend"

# Pairing views with orders: a visitor's views are dealt into one share for so many of its orders, up to a number
# of shares that keeps many tasks busy.
ORDERS_PER_SHARE = 8
MOST_SHARES = 512

# The digital-trial rule: product type, arrangement and the two trial products.
TRIAL_PRODUCT_TYPE = "Digital"
TRIAL_ARRANGEMENT = "B2C Trial"
TRIAL_PRODUCTS = ("Premium Digital", "Standard Digital")

# Named trial offers by offer id; any other offer id is the default name.
OFFER_NAMES = {
    "5c1f0a7e-2b9d-4e61-a0c3-7d84e2f91b06": "Premium Monthly",
    "a93e6d42-81c5-4f0b-9e27-3b50c8d1f7a4": "Standard Monthly",
    "0e7b4c19-d6a2-4358-b1f9-62ca05e83d7b": "Premium Annual",
}
DEFAULT_OFFER_NAME = "Standard Annual"
UNKNOWN_OFFER = "Unknown"

VIEW_COLUMNS = ["event_id", "root_event_id", "view_ts", "view_day", "visitor_id", "visit_id",
                "cohort", "barrier"]
ORDER_COLUMNS = ["order_user_id", "order_ts", "product_type", "arrangement_type", "product_name", "offer_id"]


def _distinct_count(c: str, count_null: bool) -> Column:
    return count_distinct_with_null(c) if count_null else F.count_distinct(c)


def exposed_views(pageviews: DataFrame, exposures: DataFrame, campaign: str | None = TRIAL_CAMPAIGN,
                  start=TEST_START, end=TEST_END, whole_days: bool = False) -> DataFrame:
    """Page views of the test window tagged with the variant shown, matched on root event id.

    Views are taken from ``start`` 00:00 UTC to ``end``; by default the end is
    its first instant (``whole_days=False``), as the original readout compared
    the timestamp with a date. Decisions come from ingestion days ``start`` to
    ``end`` inclusive and must name ``campaign`` exactly; with ``campaign=None``
    all campaigns are kept and a ``campaign`` column is added. Bag semantics:
    a replayed view and a re-delivered decision multiply.
    """
    views = pageviews.filter(date_in_range("view_ts", start, end, whole_days)).select(*VIEW_COLUMNS)
    decisions = scan_partition_range(exposures, start, end)
    if campaign is not None:
        decisions = decisions.filter(F.col("campaign") == campaign).select("root_event_id", "variant")
        extra = []
    else:
        decisions = decisions.select("root_event_id", "campaign", "variant")
        extra = ["campaign"]
    joined = views.join(decisions, "root_event_id", "inner")
    return joined.select(*VIEW_COLUMNS, *extra, "variant")


def b2c_orders(conversions: DataFrame) -> DataFrame:
    """B2C orders (``is_b2c`` true; NULL is not true) with the columns attribution carries."""
    return (conversions.filter(F.col("is_b2c") == F.lit(True))
            .select("visitor_id", F.col("user_id").alias("order_user_id"), "order_ts", "product_type",
                    "arrangement_type", "product_name", "offer_id"))


def first_exposures(exposed: DataFrame) -> DataFrame:
    """Each visitor's earliest exposed view per variant.

    An order follows some view of a variant exactly when it follows the earliest,
    so this is enough to find a variant's orders without pairing every view with them.
    """
    return exposed.groupBy("visitor_id", "variant").agg(F.min("view_ts").alias("view_ts"))


def _spread_by_orders(views: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``_share``, so that views and orders of a visitor with many orders can meet in many tasks.

    Each view of such a visitor takes one share by its hash, and its orders are repeated for every share. The pairs
    stay the same, and each task makes about ``ORDERS_PER_SHARE`` of them for every view that the visitor has.
    """
    many = (orders.groupBy("visitor_id").agg(F.count("*").alias("_orders")).filter(F.col("_orders") > ORDERS_PER_SHARE)
            .select("visitor_id", F.least(F.ceil(F.col("_orders") / ORDERS_PER_SHARE), F.lit(MOST_SHARES)).alias("_shares")))
    shares = F.coalesce("_shares", F.lit(1))
    share = F.pmod(F.xxhash64(*[F.col(c) for c in views.columns]), shares)
    return (views.join(many, "visitor_id", "left").select(*views.columns, share.alias("_share")),
            orders.join(many, "visitor_id", "left").select(
                *orders.columns, F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)).alias("_share")))


def attribute_conversions(views: DataFrame, conversions: DataFrame, keep_prior_buyers: bool = False) -> DataFrame:
    """Attaches every B2C order of the same visitor placed at or after the view.

    There is no end date for orders. A view whose visitor never ordered is kept
    once with NULL order columns. By default a view whose visitor only ordered
    before it is dropped, because the time test runs after the join; with
    ``keep_prior_buyers=True`` the test moves into the join and such a view is
    kept as unconverted. NULL visitor ids never match.
    """
    spread_views, spread_orders = _spread_by_orders(views, b2c_orders(conversions))
    v, o = spread_views.alias("_v"), spread_orders.alias("_o")
    cond = (F.col("_v.visitor_id") == F.col("_o.visitor_id")) & (F.col("_v._share") == F.col("_o._share"))
    if keep_prior_buyers:
        joined = v.join(o, cond & (F.col("_o.order_ts") >= F.col("_v.view_ts")), "left")
    else:
        joined = v.join(o, cond, "left").filter(
            F.col("_o.order_ts").isNull() | (F.col("_o.order_ts") >= F.col("_v.view_ts")))
    return joined.select(*[F.col(f"_v.{c}") for c in views.columns], *[F.col(f"_o.{c}") for c in ORDER_COLUMNS])


def drop_contaminated(df: DataFrame, unit: str = "visitor_id", variant: str = "variant",
                      scope: Sequence[str] = ()) -> DataFrame:
    """Keeps the rows of units seen in exactly one variant (NULL units form one unit).

    The per-unit variant count is a partial aggregate, so a unit with a third of
    all rows is reduced map-side; rows are then restricted by a null-safe semi
    join, which keeps their multiplicity.
    """
    keys = [*scope, unit]
    single = (df.groupBy(*keys).agg(count_distinct_with_null(variant).alias("_variants"))
              .filter(F.col("_variants") == 1).select(*keys))
    return null_safe_semi_join(df, single, keys)


def clean_visitors(exposed: DataFrame, conversions: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Units with views of exactly one variant that attribution keeps, and that ``variant``.

    A view survives attribution exactly when its visitor has no B2C order or a
    latest order at or after the view, so a variant survives exactly when its
    earliest view does, and one row per visitor and variant is enough.
    """
    latest = b2c_orders(conversions).groupBy("visitor_id").agg(F.max("order_ts").alias("_latest"))
    keys = [*scope, "visitor_id"]
    surviving = (exposed.groupBy(*keys, "variant").agg(F.min("view_ts").alias("_earliest"))
                 .join(latest, "visitor_id", "left")
                 .filter(F.col("_latest").isNull() | (F.col("_latest") >= F.col("_earliest"))))
    return (surviving.groupBy(*keys).agg(F.count("*").alias("_variants"), F.min("variant").alias("variant"))
            .filter(F.col("_variants") == 1).drop("_variants"))


def clean_views(exposed: DataFrame, conversions: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Attributed views of units seen in exactly one variant.

    Equal to ``drop_contaminated(attribute_conversions(exposed, conversions))``
    but planned so that views are never multiplied by orders before the check:
    only views of clean visitors are paired with their orders.
    """
    kept = null_safe_semi_join(exposed, clean_visitors(exposed, conversions, scope), [*scope, "visitor_id"])
    return attribute_conversions(kept, conversions)


def variant_summary(clean: DataFrame, count_null: bool = True, scope: Sequence[str] = ()) -> DataFrame:
    """Per variant: distinct visitors, root events and converting users, and the rate in percent.

    ``conversion_rate = conversions / visitors * 100`` rounded to one decimal,
    halves to even.
    """
    out = clean.groupBy(*scope, "variant").agg(
        _distinct_count("visitor_id", count_null).alias("visitors"),
        _distinct_count("root_event_id", count_null).alias("events"),
        _distinct_count("order_user_id", count_null).alias("conversions"))
    return out.withColumn("conversion_rate", round_half_even(safe_ratio("conversions", "visitors") * 100, 1))


def daily_visitors(clean: DataFrame, count_null: bool = True) -> DataFrame:
    """Distinct visitors per variant and view day, sorted by variant and day."""
    return (clean.groupBy("variant", "view_day")
            .agg(_distinct_count("visitor_id", count_null).alias("visitors"))
            .orderBy("variant", "view_day"))


def first_views_by_cohort(views: DataFrame) -> DataFrame:
    """Per visitor, variant and cohort: time of the first view, and its place among all views.

    ``first_seen`` puts view time and event id into one number. Numbers are
    combined in place while rows are hashed, so no task sorts the views, and a
    visitor with a tenth of them leaves each task as a few rows.
    """
    place = (F.unix_micros("view_ts").cast("decimal(17,0)") * F.lit(Decimal(2 ** 64)) + F.col("event_id")).cast("decimal(38,0)")
    return views.groupBy("visitor_id", "variant", "cohort").agg(
        F.min("view_ts").alias("view_ts"), F.min(place).alias("first_seen"))


def first_touch_cohorts(first_views: DataFrame, exclude: str = EXCLUDED_COHORT) -> DataFrame:
    """Visitors per variant by the cohort of their first exposed view.

    ``first_views`` are the ``first_views_by_cohort`` of clean visitors; the first
    view is the earliest, then the one with the smallest event id. The excluded
    cohort and NULL are dropped after counting; case and space variants are their own
    cohorts.
    """
    first = first_views.groupBy("variant", "visitor_id").agg(F.min(F.struct("first_seen", "cohort")).alias("_first"))
    counts = (first.groupBy("variant", F.col("_first.cohort").alias("cohort"))
              .agg(F.count(F.lit(1)).alias("visitors")))
    return counts.filter(F.col("cohort").isNotNull() & (F.col("cohort") != exclude))


def daily_conversion_rate(clean: DataFrame, count_null: bool = True) -> DataFrame:
    """Per variant and view day: visitors, converting users and their unrounded ratio.

    A buyer counts on every day they had an exposed view at or before an order.
    """
    out = clean.groupBy("variant", "view_day").agg(
        _distinct_count("visitor_id", count_null).alias("visitors"),
        _distinct_count("order_user_id", count_null).alias("conversions"))
    return out.withColumn("conversion_rate", safe_ratio("conversions", "visitors"))


def trial_condition(product_type: str = "product_type", arrangement: str = "arrangement_type",
                    product_name: str = "product_name") -> Column:
    """The digital-trial rule under three-valued logic (NULL when undecided)."""
    return ((F.col(product_type) == TRIAL_PRODUCT_TYPE) & (F.col(arrangement) == TRIAL_ARRANGEMENT)
            & F.col(product_name).isin(list(TRIAL_PRODUCTS)))


def conversion_type(trial: Column, strict_nulls: bool = True) -> Column:
    """``Digital Trial``, ``Other Conversion`` (has a user) or ``No Conversion``.

    With ``strict_nulls`` an undecided trial rule gives NULL, as ``ifelse``
    does, so viewers without an order get no type; otherwise it counts as false.
    """
    other = F.when(F.col("order_user_id").isNotNull(), F.lit("Other Conversion")).otherwise(F.lit("No Conversion"))
    if strict_nulls:
        return if_else_strict(trial, F.lit("Digital Trial"), other)
    return F.when(F.coalesce(trial, F.lit(False)), F.lit("Digital Trial")).otherwise(other)


def classify_conversions(clean: DataFrame, with_offer: bool = True, strict_nulls: bool = True) -> DataFrame:
    """Distinct visitor-order rows labelled with their conversion type."""
    cols = ["variant", "visitor_id", "arrangement_type", "product_type", "product_name", "order_user_id"]
    if with_offer:
        cols.append("offer_id")
    rows = clean.select(*cols).distinct()
    return rows.withColumn("conversion_type", conversion_type(trial_condition(), strict_nulls))


def trial_offers(classified: DataFrame) -> DataFrame:
    """Digital-trial buyers with the named offer they took (``Unknown`` and NULL offers dropped)."""
    kept = classified.filter((F.col("conversion_type") == "Digital Trial") & F.col("offer_id").isNotNull()
                             & (F.col("offer_id") != UNKNOWN_OFFER))
    return kept.select("variant", "visitor_id", "order_user_id", "offer_id",
                       recode("offer_id", OFFER_NAMES, DEFAULT_OFFER_NAME).alias("trial_name"))


def offer_mix(trials: DataFrame, variant: str = TREATMENT_VARIANT) -> DataFrame:
    """Within one variant: buyers per offer and each offer's share of their sum, largest first.

    A user with two offers counts under both and twice in the total.
    """
    per_offer = (trials.filter(F.col("variant") == variant)
                 .groupBy("variant", "trial_name")
                 .agg(count_distinct_with_null("order_user_id").alias("conversions")))
    total = per_offer.groupBy("variant").agg(F.sum("conversions").alias("_total"))
    out = per_offer.join(total, "variant").withColumn(
        "perc_total", round_half_even(safe_ratio("conversions", "_total") * 100, 2))
    return out.select("variant", "trial_name", "conversions", "perc_total").orderBy(F.col("conversions").desc())


def conversions_by_type(classified: DataFrame) -> DataFrame:
    """Distinct converting users per variant and non-NULL conversion type (NULL user counts once)."""
    return (classified.filter(F.col("conversion_type").isNotNull())
            .groupBy("variant", "conversion_type")
            .agg(count_distinct_with_null("order_user_id").alias("conversions")))


def conversion_rate_by_type(clean: DataFrame, strict_nulls: bool = True) -> DataFrame:
    """Buyers of each type over all visitors of the variant.

    ``cvr`` is the ratio rounded to four decimals (halves to even), times 100.
    """
    classified = classify_conversions(clean, with_offer=False, strict_nulls=strict_nulls)
    visitors = clean.groupBy("variant").agg(count_distinct_with_null("visitor_id").alias("visitors"))
    by_type = (classified.filter(F.col("conversion_type").isNotNull())
               .groupBy("variant", "conversion_type")
               .agg(count_distinct_with_null("order_user_id").alias("conversions_by_type")))
    out = by_type.join(visitors, "variant")
    out = out.withColumn("cvr", round_half_even(safe_ratio("conversions_by_type", "visitors"), 4) * 100)
    return (out.select("variant", "conversion_type", "visitors", "conversions_by_type", "cvr")
            .orderBy("variant", "conversion_type"))


def conversion_outcomes(clean: DataFrame, strict_nulls: bool = True) -> DataFrame:
    """0/1 outcomes per distinct variant, visitor and user for two tests.

    ``any_order``: 1 when the row has an order user. ``trial``: 1 when the
    digital-trial rule holds, 0 when it fails, NULL when undecided (viewers
    without an order), so a buyer with a trial and another order yields both
    a 0 and a 1.
    """
    any_order = (clean.select("variant", "visitor_id", "order_user_id").distinct()
                 .select(F.lit("any_order").alias("test"), "variant", "visitor_id", "order_user_id",
                         F.when(F.col("order_user_id").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("outcome")))
    rule = trial_condition()
    if not strict_nulls:
        rule = F.coalesce(rule, F.lit(False))
    trial = (clean.select("variant", "visitor_id", "order_user_id", "arrangement_type", "product_type",
                          "product_name").distinct()
             .select(F.lit("trial").alias("test"), "variant", "visitor_id", "order_user_id",
                     if_else_strict(rule, F.lit(1), F.lit(0)).alias("outcome"))
             .distinct())
    return any_order.unionByName(trial)


def welch_tests(outcomes: DataFrame) -> DataFrame:
    """Welch's t-test between the two variants for each outcome test."""
    return welch_t_test(outcomes, "outcome", "variant", by=["test"])


def sample_ratio_check(clean: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Tests whether clean visitors split evenly between the variants.

    A small p-value (a sample ratio mismatch) means assignment or logging is
    broken and conversion differences should not be trusted. Visitors are
    counted per variant, a NULL visitor counting once, as in the summary.
    """
    counts = clean.groupBy(*scope, "variant").agg(count_distinct_with_null("visitor_id").alias("visitors"))
    return sample_ratio_test(counts, "variant", "visitors", by=scope)


def visitor_variant_counts(exposed: DataFrame) -> DataFrame:
    """Per visitor (NULL as one): exposed views, distinct variants seen, and whether more than one."""
    out = exposed.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("views"),
                                            count_distinct_with_null("variant").alias("variants"))
    return out.withColumn("contaminated", F.col("variants") > 1)


def approx_variant_visitors(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct visitors and root events per variant, NULL counted as one value.

    Uses mergeable HLL sketches, which are exact while a group's distinct count
    is small and within about 1% beyond.
    """
    def approx(c: str) -> Column:
        return (F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k))
                + F.max(F.when(F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0)))).cast("long")

    return clean.groupBy("variant").agg(approx("visitor_id").alias("visitors"), approx("root_event_id").alias("events"))


# ---------------------------------------------------------------------------
# Reading the standard tables

def _inputs(spark: SparkSession, tables_dir: str):
    return (scan_table(spark, tables_dir, "pageviews"), scan_table(spark, tables_dir, "exposures"),
            scan_table(spark, tables_dir, "conversions"))


def run_exposed_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    pv, ex, _ = _inputs(spark, tables_dir)
    return exposed_views(pv, ex)


def run_attributed_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    pv, ex, cv = _inputs(spark, tables_dir)
    return attribute_conversions(exposed_views(pv, ex), cv)


def run_clean_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    pv, ex, cv = _inputs(spark, tables_dir)
    return clean_views(exposed_views(pv, ex), cv)


def run_variant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variant_summary(run_clean_views(spark, tables_dir))


def run_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_visitors(run_clean_views(spark, tables_dir))


def run_first_touch_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pv, ex, cv = _inputs(spark, tables_dir)
    first = first_views_by_cohort(exposed_views(pv, ex))
    return first_touch_cohorts(null_safe_semi_join(first, clean_visitors(first, cv), ["visitor_id", "variant"]))


def run_daily_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_conversion_rate(run_clean_views(spark, tables_dir))


def run_conversion_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_conversions(run_clean_views(spark, tables_dir))


def run_conversions_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversions_by_type(run_conversion_classification(spark, tables_dir))


def run_conversion_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion_rate_by_type(run_clean_views(spark, tables_dir))


def run_trial_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trial_offers(run_conversion_classification(spark, tables_dir))


def run_trial_offer_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offer_mix(run_trial_offers(spark, tables_dir))


def run_conversion_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion_outcomes(run_clean_views(spark, tables_dir))


def run_welch_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return welch_tests(run_conversion_outcomes(spark, tables_dir))


def run_sample_ratio_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_ratio_check(run_clean_views(spark, tables_dir))


def run_campaign_variant_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    pv, ex, cv = _inputs(spark, tables_dir)
    scope = ["campaign"]
    clean = clean_views(exposed_views(pv, ex, campaign=None), cv, scope=scope)
    return variant_summary(clean, scope=scope)


def run_visitor_variant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pv, ex, _ = _inputs(spark, tables_dir)
    return visitor_variant_counts(exposed_views(pv, ex))


def run_approx_variant_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_variant_visitors(run_clean_views(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the same results, used by the tests.

CLEAN_VIEWS_CTE = """
WITH views AS (
  SELECT event_id, root_event_id, view_ts, view_day, visitor_id, visit_id, cohort, barrier
  FROM pageviews
  WHERE view_ts >= TIMESTAMPTZ '2023-08-04 00:00:00+00' AND view_ts <= TIMESTAMPTZ '2023-09-04 00:00:00+00'
), decisions AS (
  SELECT root_event_id, variant FROM exposures
  WHERE campaign = 'EXP-512: Trial roll-on test'
    AND partition_date BETWEEN DATE '2023-08-04' AND DATE '2023-09-04'
), exposed AS (
  SELECT v.*, d.variant FROM views v JOIN decisions d ON v.root_event_id = d.root_event_id
), orders AS (
  SELECT visitor_id, user_id AS order_user_id, order_ts, product_type, arrangement_type, product_name, offer_id
  FROM conversions WHERE is_b2c
), attributed AS (
  SELECT e.*, o.order_user_id, o.order_ts, o.product_type, o.arrangement_type, o.product_name, o.offer_id
  FROM exposed e LEFT JOIN orders o ON e.visitor_id = o.visitor_id
  WHERE o.order_ts IS NULL OR o.order_ts >= e.view_ts
), single AS (
  SELECT visitor_id FROM attributed GROUP BY visitor_id HAVING COUNT(DISTINCT variant) = 1
), clean AS (
  SELECT a.* FROM attributed a JOIN single s ON a.visitor_id IS NOT DISTINCT FROM s.visitor_id
), classified AS (
  SELECT *,
    CASE WHEN trial THEN 'Digital Trial'
         WHEN NOT trial THEN CASE WHEN order_user_id IS NOT NULL THEN 'Other Conversion' ELSE 'No Conversion' END
    END AS conversion_type
  FROM (
    SELECT DISTINCT variant, visitor_id, arrangement_type, product_type, product_name, order_user_id, offer_id,
      (product_type = 'Digital' AND arrangement_type = 'B2C Trial'
       AND product_name IN ('Premium Digital', 'Standard Digital')) AS trial
    FROM clean)
), trial_offers AS (
  SELECT variant, visitor_id, order_user_id, offer_id,
    CASE offer_id WHEN '5c1f0a7e-2b9d-4e61-a0c3-7d84e2f91b06' THEN 'Premium Monthly'
                  WHEN 'a93e6d42-81c5-4f0b-9e27-3b50c8d1f7a4' THEN 'Standard Monthly'
                  WHEN '0e7b4c19-d6a2-4358-b1f9-62ca05e83d7b' THEN 'Premium Annual'
                  ELSE 'Standard Annual' END AS trial_name
  FROM classified
  WHERE conversion_type = 'Digital Trial' AND offer_id IS NOT NULL AND offer_id <> 'Unknown'
)
"""


def _ndv(c: str) -> str:
    return f"CAST(COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT)"


EXPOSED_VIEWS_SQL = CLEAN_VIEWS_CTE + "SELECT * FROM exposed"
ATTRIBUTED_VIEWS_SQL = CLEAN_VIEWS_CTE + "SELECT * FROM attributed"
CLEAN_VIEWS_SQL = CLEAN_VIEWS_CTE + "SELECT * FROM clean"

VARIANT_SUMMARY_SQL = CLEAN_VIEWS_CTE + f"""
SELECT variant, visitors, events, conversions, round_even(conversions * 100.0 / visitors, 1) AS conversion_rate
FROM (SELECT variant, {_ndv('visitor_id')} AS visitors, {_ndv('root_event_id')} AS events,
             {_ndv('order_user_id')} AS conversions
      FROM clean GROUP BY variant)
"""

DAILY_VISITORS_SQL = CLEAN_VIEWS_CTE + f"""
SELECT variant, view_day, {_ndv('visitor_id')} AS visitors FROM clean GROUP BY variant, view_day
ORDER BY variant, view_day
"""

FIRST_TOUCH_COHORTS_SQL = CLEAN_VIEWS_CTE + """
SELECT variant, cohort, CAST(COUNT(*) AS BIGINT) AS visitors
FROM (SELECT variant, visitor_id, cohort,
             row_number() OVER (PARTITION BY variant, visitor_id ORDER BY view_day, view_ts, event_id) AS rn
      FROM clean)
WHERE rn = 1 AND cohort IS NOT NULL AND cohort <> 'weekend'
GROUP BY variant, cohort
"""

DAILY_CONVERSION_RATE_SQL = CLEAN_VIEWS_CTE + f"""
SELECT variant, view_day, visitors, conversions, conversions * 1.0 / visitors AS conversion_rate
FROM (SELECT variant, view_day, {_ndv('visitor_id')} AS visitors, {_ndv('order_user_id')} AS conversions
      FROM clean GROUP BY variant, view_day)
"""

CONVERSION_CLASSIFICATION_SQL = CLEAN_VIEWS_CTE + """
SELECT variant, visitor_id, arrangement_type, product_type, product_name, order_user_id, offer_id, conversion_type
FROM classified
"""

CONVERSIONS_BY_TYPE_SQL = CLEAN_VIEWS_CTE + f"""
SELECT variant, conversion_type, {_ndv('order_user_id')} AS conversions
FROM classified WHERE conversion_type IS NOT NULL GROUP BY variant, conversion_type
"""

CONVERSION_RATE_BY_TYPE_SQL = CLEAN_VIEWS_CTE + f"""
, vis AS (SELECT variant, {_ndv('visitor_id')} AS visitors FROM clean GROUP BY variant)
, bt AS (SELECT variant, conversion_type, {_ndv('order_user_id')} AS conversions_by_type
         FROM classified WHERE conversion_type IS NOT NULL GROUP BY variant, conversion_type)
SELECT bt.variant, bt.conversion_type, vis.visitors, bt.conversions_by_type,
       round_even(bt.conversions_by_type * 1.0 / vis.visitors, 4) * 100 AS cvr
FROM bt JOIN vis USING (variant) ORDER BY 1, 2
"""

TRIAL_OFFERS_SQL = CLEAN_VIEWS_CTE + "SELECT * FROM trial_offers"

TRIAL_OFFER_MIX_SQL = CLEAN_VIEWS_CTE + f"""
, per AS (SELECT variant, trial_name, {_ndv('order_user_id')} AS conversions
          FROM trial_offers WHERE variant = 'Variant 1' GROUP BY variant, trial_name)
SELECT variant, trial_name, conversions,
       round_even(conversions * 100.0 / SUM(conversions) OVER (), 2) AS perc_total
FROM per ORDER BY conversions DESC
"""

CONVERSION_OUTCOMES_SQL = CLEAN_VIEWS_CTE + """
SELECT 'any_order' AS test, variant, visitor_id, order_user_id,
       CAST(CASE WHEN order_user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS outcome
FROM (SELECT DISTINCT variant, visitor_id, order_user_id FROM clean)
UNION ALL
SELECT DISTINCT 'trial' AS test, variant, visitor_id, order_user_id,
       CAST(CASE WHEN t THEN 1 WHEN NOT t THEN 0 END AS INTEGER) AS outcome
FROM (SELECT DISTINCT variant, visitor_id, order_user_id, arrangement_type, product_type, product_name,
        (product_type = 'Digital' AND arrangement_type = 'B2C Trial'
         AND product_name IN ('Premium Digital', 'Standard Digital')) AS t
      FROM clean)
"""

VISITOR_VARIANT_COUNTS_SQL = CLEAN_VIEWS_CTE + f"""
SELECT visitor_id, CAST(COUNT(*) AS BIGINT) AS views, {_ndv('variant')} AS variants,
       {_ndv('variant')} > 1 AS contaminated
FROM exposed GROUP BY visitor_id
"""

CAMPAIGN_VARIANT_SUMMARIES_SQL = f"""
WITH views AS (
  SELECT event_id, root_event_id, view_ts, visitor_id FROM pageviews
  WHERE view_ts >= TIMESTAMPTZ '2023-08-04 00:00:00+00' AND view_ts <= TIMESTAMPTZ '2023-09-04 00:00:00+00'
), exposed AS (
  SELECT v.*, d.campaign, d.variant FROM views v JOIN exposures d ON v.root_event_id = d.root_event_id
  WHERE d.partition_date BETWEEN DATE '2023-08-04' AND DATE '2023-09-04'
), attributed AS (
  SELECT e.*, o.user_id AS order_user_id FROM exposed e
  LEFT JOIN (SELECT * FROM conversions WHERE is_b2c) o ON e.visitor_id = o.visitor_id
  WHERE o.order_ts IS NULL OR o.order_ts >= e.view_ts
), single AS (
  SELECT campaign, visitor_id FROM attributed GROUP BY campaign, visitor_id HAVING COUNT(DISTINCT variant) = 1
), clean AS (
  SELECT a.* FROM attributed a JOIN single s
    ON a.campaign = s.campaign AND a.visitor_id IS NOT DISTINCT FROM s.visitor_id
)
SELECT campaign, variant, visitors, events, conversions,
       round_even(conversions * 100.0 / visitors, 1) AS conversion_rate
FROM (SELECT campaign, variant, {_ndv('visitor_id')} AS visitors, {_ndv('root_event_id')} AS events,
             {_ndv('order_user_id')} AS conversions
      FROM clean GROUP BY campaign, variant)
"""
