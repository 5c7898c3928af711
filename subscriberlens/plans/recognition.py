"""Consent experiment: banner consent, stored consent, profile points and recognition.

Every device row of the experiment is kept. Several cookie banners or
conflicting stored preferences give a device several rows, so a device can be
both ``Recognised`` and ``Unrecognised``; rows are never collapsed. Each right
side is reduced to distinct keys before it is joined, so raw message and
preference rows never multiply the devices.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import fill_default, is_missing
from ..sources.tables import scan_partition_range, scan_snapshot, scan_table

SINCE = "2022-12-05"
COOKIE_KEYWORD = "cookie"
ACCEPT_ACTION = "accept_all"
CONSENT_MONTH = "2023-01-01"
PROFILE_DAY = "2023-01-04"
NAMED_BANNER = "Cookie banner v3"
ENABLED = "Enabled"
MIN_PROFILE_POINTS = 3

# Preference permission -> output column.
PERMISSION_COLUMNS = {
    "Cookies": "cookies_consent",
    "Email Marketing": "email_marketing_consent",
    "Enhancement Marketing": "enhancement_marketing_consent",
}

# Lower-cased profile values that mean "not filled in"; position also rejects 'other'.
PLACEHOLDERS = ("n/a", "", "unknown", "not specified")
PROFILE_PLACEHOLDERS = {
    "industry": PLACEHOLDERS,
    "responsibility": PLACEHOLDERS,
    "position": PLACEHOLDERS + ("other",),
}

DEVICE_COLUMNS = ["variant", "device_id", "device_type", "user_id"]
RECOGNITION_COLUMNS = ["variant", "device_id", "device_type", "user_id", "stored_cookie_consent_status",
                       "banner_cookie_consent_status", "cookie_consent", "banner_action", "email_marketing_consent",
                       "enhancement_marketing_consent", "primary_cohort", "demo_data_points", "user_recognised"]


def cookie_messages(messages: DataFrame, since=SINCE, keyword: str = COOKIE_KEYWORD, end=None) -> DataFrame:
    """Messages of ingestion days from ``since`` (open-ended unless ``end``) whose
    lower-cased text contains ``keyword``; NULL messages never match."""
    return scan_partition_range(messages, since, end).filter(F.lower(F.col("message")).contains(keyword))


def banner_interactions(devices: DataFrame, messages: DataFrame, since=SINCE, keyword: str = COOKIE_KEYWORD,
                        accept_action: str = ACCEPT_ACTION) -> DataFrame:
    """One row per distinct device row and distinct cookie banner shown since a date.

    A device with no cookie banner keeps one row with a NULL banner.
    ``banner_action`` is the accept action when the device accepted any cookie
    banner (exact match), whatever banner the row shows.
    """
    cookie = cookie_messages(messages, since, keyword)
    shown = cookie.select("device_id", F.col("message").alias("shown_banner")).distinct()
    accepted = (cookie.filter(F.col("action") == accept_action).select("device_id").distinct()
                .withColumn("banner_action", F.lit(accept_action)))
    devs = devices.select(*DEVICE_COLUMNS).distinct()
    out = devs.join(shown, "device_id", "left").join(accepted, "device_id", "left")
    return out.select(*DEVICE_COLUMNS, "shown_banner", "banner_action").distinct()


def consent_snapshot(df: DataFrame, preferences: DataFrame, month=CONSENT_MONTH,
                     permissions: Mapping[str, str] = PERMISSION_COLUMNS) -> DataFrame:
    """Adds the month's stored status of each permission as its own column.

    A NULL or blank user id never matches. Each distinct status of a
    permission gives its own row (conflicting rows multiply); an unmatched row
    keeps one row with NULL. The month is read once and gathered to one row per
    user, which holds no more than the few distinct statuses of each permission.
    """
    stored = (scan_snapshot(preferences, "month_start", month)
              .filter(F.col("permission").isin(list(permissions)) & ~is_missing("user_id"))
              .groupBy(_user_key().alias("_user"))
              .agg(*[F.collect_set(F.when(F.col("permission") == p, F.struct("status"))).alias(f"_{column}")
                     for p, column in permissions.items()]))
    out = df.withColumn("_user", _user_key("device_id")).join(stored, "_user", "left")
    for column in permissions.values():
        out = (out.withColumn(column, F.explode_outer(f"_{column}")).withColumn(column, F.col(column)["status"]))
    return out.select(*df.columns, *permissions.values()).distinct()


def _user_key(otherwise: str | None = None) -> Column:
    """A join key of the user id. Rows without one take a key from ``otherwise``, which
    matches no user, so that they spread over tasks instead of meeting in one."""
    known = F.when(~is_missing("user_id"), F.concat(F.lit("user:"), "user_id"))
    return known if otherwise is None else known.otherwise(F.concat(F.lit("none:"), otherwise))


def profile_snapshot(df: DataFrame, status: DataFrame, day=PROFILE_DAY) -> DataFrame:
    """Adds cohort and profile fields from one status day.

    A blank user id can match a blank id; NULL never matches. A NULL or blank
    cohort, including no match, becomes ``anonymous``. Output rows are distinct.
    """
    def key(missing: Column) -> Column:
        return F.when(F.col("user_id").isNotNull(), F.concat(F.lit("user:"), "user_id")).otherwise(missing)

    profile = (scan_snapshot(status, "status_date", day).filter(F.col("user_id").isNotNull())
               .select(key(F.lit(None)).alias("_user"), "primary_cohort", "industry", "responsibility", "position")
               .distinct())
    out = df.withColumn("_user", key(F.concat(F.lit("none:"), "device_id"))).join(profile, "_user", "left")
    return out.select(*df.columns, fill_default("primary_cohort", "anonymous", blank=True).alias("primary_cohort"),
                      "industry", "responsibility", "position").distinct()


def _specified(c: str, placeholders: Sequence[str]) -> Column:
    missing = F.col(c).isNull() | F.lower(F.col(c)).isin(list(placeholders))
    return F.when(missing, F.lit(0)).otherwise(F.lit(1))


def profile_completeness(df: DataFrame, placeholders: Mapping[str, Sequence[str]] = PROFILE_PLACEHOLDERS) -> DataFrame:
    """A 0/1 flag per profile field and their sum ``demo_data_points``.

    A field scores 0 when NULL or when its lower-cased, untrimmed text is a
    placeholder, so ``' Unknown'`` counts as filled in.
    """
    out = df
    for c, values in placeholders.items():
        out = out.withColumn(f"{c}_specified", _specified(c, values))
    return out.withColumn("demo_data_points", sum((F.col(f"{c}_specified") for c in placeholders), F.lit(0)))


def resolve_cookie_consent(df: DataFrame, banner: str = NAMED_BANNER, accept_action: str = ACCEPT_ACTION) -> DataFrame:
    """Where cookie consent came from: stored preference, the named banner, or neither."""
    stored = F.when(F.col("cookies_consent") == ENABLED, F.lit("cookie_consent")).otherwise(F.lit("no_cookie_consent"))
    shown = F.when((F.col("shown_banner") == banner) & (F.col("banner_action") == accept_action),
                   F.lit("cookie_consent")).otherwise(F.lit("no_cookie_consent"))
    return (df.withColumn("stored_cookie_consent_status", stored)
            .withColumn("banner_cookie_consent_status", shown)
            .withColumn("cookie_consent",
                        F.when((F.col("stored_cookie_consent_status") == "cookie_consent")
                               | (F.col("banner_cookie_consent_status") == "cookie_consent"),
                               F.lit("consented_to_cookies")).otherwise(F.lit("not_consented_to_cookies"))))


def recognise_users(df: DataFrame, min_points: int = MIN_PROFILE_POINTS) -> DataFrame:
    """``Recognised`` needs cookie consent, email marketing enabled and enough profile points.

    Returns the distinct rows of the thirteen reporting columns; enhancement
    consent is carried, not tested.
    """
    label = F.when((F.col("cookie_consent") == "consented_to_cookies")
                   & (F.col("email_marketing_consent") == ENABLED)
                   & (F.col("demo_data_points") >= min_points), F.lit("Recognised")).otherwise(F.lit("Unrecognised"))
    return df.withColumn("user_recognised", label).select(*RECOGNITION_COLUMNS).distinct()


def recognition_rate_by_variant(recognised: DataFrame) -> DataFrame:
    """Per variant: devices, devices with a recognised row, devices with an
    unrecognised row (a device can count in both) and the recognised share."""
    out = recognised.groupBy("variant").agg(
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct(F.when(F.col("user_recognised") == "Recognised", F.col("device_id"))).alias("recognised_devices"),
        F.count_distinct(F.when(F.col("user_recognised") == "Unrecognised", F.col("device_id")))
        .alias("unrecognised_devices"))
    return out.withColumn("recognition_rate", F.try_divide(F.col("recognised_devices").cast("double"), F.col("devices")))


def recognition_chain(devices: DataFrame, messages: DataFrame, preferences: DataFrame, status: DataFrame) -> DataFrame:
    """Every step from devices to the completeness and consent columns."""
    banners = banner_interactions(devices, messages)
    consent = consent_snapshot(banners, preferences)
    profile = profile_snapshot(consent, status)
    return resolve_cookie_consent(profile_completeness(profile))


# ---------------------------------------------------------------------------
# Reading the standard tables

def _read(spark: SparkSession, tables_dir: str, *names: str):
    return [scan_table(spark, tables_dir, n) for n in names]


def run_cookie_message_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    (messages,) = _read(spark, tables_dir, "site_messages")
    return cookie_messages(messages)


def run_banner_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return banner_interactions(*_read(spark, tables_dir, "experiment_devices", "site_messages"))


def run_consent_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    (prefs,) = _read(spark, tables_dir, "preferences")
    return consent_snapshot(run_banner_interactions(spark, tables_dir), prefs)


def run_profile_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    (status,) = _read(spark, tables_dir, "user_daily_status")
    return profile_snapshot(run_consent_snapshot(spark, tables_dir), status)


def run_profile_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_completeness(run_profile_snapshot(spark, tables_dir)).select(
        "device_id", "user_id", "industry", "responsibility", "position", "industry_specified",
        "responsibility_specified", "position_specified", "demo_data_points")


def _chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recognition_chain(*_read(spark, tables_dir, "experiment_devices", "site_messages", "preferences",
                                    "user_daily_status"))


def run_cookie_consent_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir).select(
        "device_id", "shown_banner", "banner_action", "cookies_consent", "stored_cookie_consent_status",
        "banner_cookie_consent_status", "cookie_consent")


def run_user_recognition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recognise_users(_chain(spark, tables_dir))


def run_recognition_rate_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recognition_rate_by_variant(run_user_recognition(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the same results, used by the tests.

RECOGNITION_CTE = """
WITH cookie AS (
  SELECT * FROM site_messages WHERE partition_date >= DATE '2022-12-05' AND lower(message) LIKE '%cookie%'
), banners AS (
  SELECT DISTINCT d.variant, d.device_id, d.device_type, d.user_id, c.message AS shown_banner,
    CASE WHEN EXISTS (SELECT 1 FROM cookie a WHERE a.device_id = d.device_id AND a.action = 'accept_all')
         THEN 'accept_all' END AS banner_action
  FROM (SELECT DISTINCT variant, device_id, device_type, user_id FROM experiment_devices) d
  LEFT JOIN cookie c ON c.device_id = d.device_id
), prefs AS (
  SELECT DISTINCT user_id, permission, status FROM preferences
  WHERE month_start = DATE '2023-01-01' AND user_id IS NOT NULL AND user_id <> ''
), consent AS (
  SELECT DISTINCT b.*, p1.status AS cookies_consent, p2.status AS email_marketing_consent,
         p3.status AS enhancement_marketing_consent
  FROM banners b
  LEFT JOIN (SELECT * FROM prefs WHERE permission = 'Cookies') p1 ON p1.user_id = b.user_id
  LEFT JOIN (SELECT * FROM prefs WHERE permission = 'Email Marketing') p2 ON p2.user_id = b.user_id
  LEFT JOIN (SELECT * FROM prefs WHERE permission = 'Enhancement Marketing') p3 ON p3.user_id = b.user_id
), profile AS (
  SELECT DISTINCT c.*, CASE WHEN s.primary_cohort IS NULL OR s.primary_cohort = '' THEN 'anonymous'
                            ELSE s.primary_cohort END AS primary_cohort,
         s.industry, s.responsibility, s.position
  FROM consent c LEFT JOIN (SELECT * FROM user_daily_status WHERE status_date = DATE '2023-01-04') s
    ON s.user_id = c.user_id
), points AS (
  SELECT *, industry_specified + responsibility_specified + position_specified AS demo_data_points
  FROM (SELECT *,
    CASE WHEN industry IS NULL OR lower(industry) IN ('n/a', '', 'unknown', 'not specified') THEN 0 ELSE 1 END
      AS industry_specified,
    CASE WHEN responsibility IS NULL OR lower(responsibility) IN ('n/a', '', 'unknown', 'not specified') THEN 0 ELSE 1 END
      AS responsibility_specified,
    CASE WHEN position IS NULL OR lower(position) IN ('n/a', '', 'unknown', 'not specified', 'other') THEN 0 ELSE 1 END
      AS position_specified
    FROM profile)
), resolved AS (
  SELECT *, CASE WHEN stored_cookie_consent_status = 'cookie_consent' OR banner_cookie_consent_status = 'cookie_consent'
                 THEN 'consented_to_cookies' ELSE 'not_consented_to_cookies' END AS cookie_consent
  FROM (SELECT *,
    CASE WHEN cookies_consent = 'Enabled' THEN 'cookie_consent' ELSE 'no_cookie_consent' END
      AS stored_cookie_consent_status,
    CASE WHEN shown_banner = 'Cookie banner v3' AND banner_action = 'accept_all' THEN 'cookie_consent'
         ELSE 'no_cookie_consent' END AS banner_cookie_consent_status
    FROM points)
), recognised AS (
  SELECT DISTINCT variant, device_id, device_type, user_id, stored_cookie_consent_status,
    banner_cookie_consent_status, cookie_consent, banner_action, email_marketing_consent,
    enhancement_marketing_consent, primary_cohort, CAST(demo_data_points AS INTEGER) AS demo_data_points,
    CASE WHEN cookie_consent = 'consented_to_cookies' AND email_marketing_consent = 'Enabled'
              AND demo_data_points >= 3 THEN 'Recognised' ELSE 'Unrecognised' END AS user_recognised
  FROM resolved
)
"""

COOKIE_MESSAGE_RANGE_SQL = RECOGNITION_CTE + "SELECT * FROM cookie"
BANNER_INTERACTIONS_SQL = RECOGNITION_CTE + "SELECT * FROM banners"
CONSENT_SNAPSHOT_SQL = RECOGNITION_CTE + "SELECT * FROM consent"
PROFILE_SNAPSHOT_SQL = RECOGNITION_CTE + "SELECT * FROM profile"
PROFILE_COMPLETENESS_SQL = RECOGNITION_CTE + """
SELECT device_id, user_id, industry, responsibility, position, CAST(industry_specified AS INTEGER) AS industry_specified,
  CAST(responsibility_specified AS INTEGER) AS responsibility_specified,
  CAST(position_specified AS INTEGER) AS position_specified, CAST(demo_data_points AS INTEGER) AS demo_data_points
FROM points
"""
COOKIE_CONSENT_RESOLUTION_SQL = RECOGNITION_CTE + """
SELECT device_id, shown_banner, banner_action, cookies_consent, stored_cookie_consent_status,
       banner_cookie_consent_status, cookie_consent
FROM resolved
"""
USER_RECOGNITION_SQL = RECOGNITION_CTE + "SELECT * FROM recognised"
RECOGNITION_RATE_BY_VARIANT_SQL = RECOGNITION_CTE + """
SELECT variant, devices, recognised_devices, unrecognised_devices, recognised_devices * 1.0 / devices AS recognition_rate
FROM (SELECT variant, CAST(COUNT(DISTINCT device_id) AS BIGINT) AS devices,
        CAST(COUNT(DISTINCT CASE WHEN user_recognised = 'Recognised' THEN device_id END) AS BIGINT) AS recognised_devices,
        CAST(COUNT(DISTINCT CASE WHEN user_recognised = 'Unrecognised' THEN device_id END) AS BIGINT)
          AS unrecognised_devices
      FROM recognised GROUP BY variant)
"""
