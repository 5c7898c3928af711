"""Declared schemas of the raw sources.

Reading with a declared schema keeps jobs independent of file footers, lets the
scan prune columns, and fails loudly if a producer changes a type. Timestamps
are instants in UTC (``TimestampType``) read with a UTC session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAGEVIEWS = _schema(
    ("event_id", L), ("root_event_id", L), ("view_ts", TS), ("view_day", DT),
    ("visitor_id", L), ("visit_id", L), ("user_id", S), ("cohort", S), ("barrier", S),
    ("url", S), ("traffic_source", S), ("traffic_group", S), ("device_type", S),
    ("partition_date", DT))

EXPOSURES = _schema(
    ("root_event_id", L), ("campaign", S), ("variant", S), ("decision_ts", TS),
    ("partition_date", DT))

CONVERSIONS = _schema(
    ("order_id", L), ("visitor_id", L), ("conversion_visit_id", L), ("user_id", S),
    ("order_ts", TS), ("is_b2c", B), ("product_type", S), ("arrangement_type", S),
    ("product_name", S), ("offer_id", S), ("subscription_id", L),
    ("subscription_start", DT), ("cancelled_same_day", B), ("number_of_periods", I))

ORDER_ARRIVALS = _schema(("order_id", L), ("partition_date", DT))

USER_DAILY_STATUS = _schema(
    ("user_id", S), ("status_date", DT), ("product_type", S), ("arrangement_type", S),
    ("product_start", DT), ("product_name", S), ("product_status", S), ("product_term", S),
    ("days_to_renewal", I), ("payment_failures", I), ("has_cancelled", B),
    ("primary_cohort", S), ("industry", S), ("responsibility", S), ("position", S),
    ("segment", S), ("visitor_id", L), ("last_visit_ts", TS), ("is_engaged", B),
    ("rfv_score", D), ("onsite_volume", D), ("onsite_frequency", D),
    ("email_volume", D), ("email_frequency", D))

SUBSCRIBER_DAILY_STATUS = _schema(
    ("user_id", S), ("status_date", DT), ("arrangement_type", S), ("product_start", DT),
    ("product_status", S))

EXPERIMENT_DEVICES = _schema(
    ("device_id", S), ("variant", S), ("device_type", S), ("user_id", S))

SITE_MESSAGES = _schema(
    ("message_id", L), ("device_id", S), ("message", S), ("action", S),
    ("message_ts", TS), ("partition_date", DT))

PREFERENCES = _schema(
    ("user_id", S), ("month_start", DT), ("permission", S), ("status", S),
    ("updated_ts", TS))

SUBSCRIPTIONS = _schema(
    ("subscription_key", L), ("account_id", S), ("account_name", S), ("contract_id", S),
    ("status", S), ("business_type", S), ("start_ts", TS), ("end_ts", TS),
    ("licence_type", S), ("licence_solution", S), ("client_type", S),
    ("customer_category", S))

SUBSCRIPTION_METRICS = _schema(
    ("subscription_key", L), ("core_readers", L), ("licensed_readers", L),
    ("assigned_readers", L), ("active_readers", L), ("engaged_readers", L),
    ("actual_core_readers", L), ("snapshot_date", DT))

SUBSCRIPTION_USERS = _schema(("subscription_key", L), ("user_key", L))

USERS = _schema(
    ("user_key", L), ("user_id", S), ("registered_ts", TS), ("email_domain", S))

SCHEMAS: dict[str, T.StructType] = {
    "pageviews": PAGEVIEWS,
    "exposures": EXPOSURES,
    "conversions": CONVERSIONS,
    "order_arrivals": ORDER_ARRIVALS,
    "user_daily_status": USER_DAILY_STATUS,
    "subscriber_daily_status": SUBSCRIBER_DAILY_STATUS,
    "experiment_devices": EXPERIMENT_DEVICES,
    "site_messages": SITE_MESSAGES,
    "preferences": PREFERENCES,
    "subscriptions": SUBSCRIPTIONS,
    "subscription_metrics": SUBSCRIPTION_METRICS,
    "subscription_users": SUBSCRIPTION_USERS,
    "users": USERS,
}
