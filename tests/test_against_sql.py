"""Every query with a reference SQL statement returns the same rows as DuckDB,
on the smallest tables and on a copy with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from subscriberlens.plans import (attribution, audience, contracts, experiment, funnel, history, ingest, jobs,
                                  live_contracts, nowcast, paywall, quality, recognition, renewal, sequential)

from .conftest import assert_same_rows, tables_dir

CASES = [
    (paywall.run_paywall_daily_conversion, paywall.PAYWALL_DAILY_CONVERSION_SQL),
    (experiment.run_exposed_views, experiment.EXPOSED_VIEWS_SQL),
    (experiment.run_attributed_views, experiment.ATTRIBUTED_VIEWS_SQL),
    (experiment.run_clean_views, experiment.CLEAN_VIEWS_SQL),
    (experiment.run_variant_summary, experiment.VARIANT_SUMMARY_SQL),
    (experiment.run_daily_visitors, experiment.DAILY_VISITORS_SQL),
    (experiment.run_first_touch_cohorts, experiment.FIRST_TOUCH_COHORTS_SQL),
    (experiment.run_daily_conversion_rate, experiment.DAILY_CONVERSION_RATE_SQL),
    (experiment.run_conversion_classification, experiment.CONVERSION_CLASSIFICATION_SQL),
    (experiment.run_conversions_by_type, experiment.CONVERSIONS_BY_TYPE_SQL),
    (experiment.run_conversion_rate_by_type, experiment.CONVERSION_RATE_BY_TYPE_SQL),
    (experiment.run_trial_offers, experiment.TRIAL_OFFERS_SQL),
    (experiment.run_trial_offer_mix, experiment.TRIAL_OFFER_MIX_SQL),
    (experiment.run_conversion_outcomes, experiment.CONVERSION_OUTCOMES_SQL),
    (experiment.run_campaign_variant_summaries, experiment.CAMPAIGN_VARIANT_SUMMARIES_SQL),
    (experiment.run_visitor_variant_counts, experiment.VISITOR_VARIANT_COUNTS_SQL),
    (renewal.run_converter_history, renewal.CONVERTER_HISTORY_SQL),
    (renewal.run_trial_transitions, renewal.TRIAL_TRANSITIONS_SQL),
    (renewal.run_renewal_distribution, renewal.RENEWAL_DISTRIBUTION_SQL),
    (renewal.run_top_renewal_outcomes, renewal.TOP_RENEWAL_OUTCOMES_SQL),
    (renewal.run_renewal_by_offer, renewal.RENEWAL_BY_OFFER_SQL),
    (renewal.run_renewal_matrix, renewal.RENEWAL_MATRIX_SQL),
    (recognition.run_cookie_message_range, recognition.COOKIE_MESSAGE_RANGE_SQL),
    (recognition.run_banner_interactions, recognition.BANNER_INTERACTIONS_SQL),
    (recognition.run_consent_snapshot, recognition.CONSENT_SNAPSHOT_SQL),
    (recognition.run_profile_snapshot, recognition.PROFILE_SNAPSHOT_SQL),
    (recognition.run_profile_completeness, recognition.PROFILE_COMPLETENESS_SQL),
    (recognition.run_cookie_consent_resolution, recognition.COOKIE_CONSENT_RESOLUTION_SQL),
    (recognition.run_user_recognition, recognition.USER_RECOGNITION_SQL),
    (recognition.run_recognition_rate_by_variant, recognition.RECOGNITION_RATE_BY_VARIANT_SQL),
    (contracts.run_excluded_accounts, contracts.EXCLUDED_ACCOUNTS_SQL),
    (contracts.run_contract_base, contracts.CONTRACT_BASE_SQL),
    (contracts.run_contract_sequence, contracts.CONTRACT_SEQUENCE_SQL),
    (contracts.run_concurrent_contracts, contracts.CONCURRENT_CONTRACTS_SQL),
    (contracts.run_first_contract_cohort, contracts.FIRST_CONTRACT_COHORT_SQL),
    (contracts.run_contract_engagement_exact, contracts.CONTRACT_ENGAGEMENT_EXACT_SQL),
    (contracts.run_daily_engagement_curve_exact, contracts.DAILY_ENGAGEMENT_CURVE_EXACT_SQL),
    (quality.run_pageview_quality_report, quality.PAGEVIEW_QUALITY_REPORT_SQL),
    (quality.run_partition_lag, quality.PARTITION_LAG_SQL),
    (quality.run_status_snapshot_day, quality.STATUS_SNAPSHOT_DAY_SQL),
    (ingest.run_pageviews_ingest, ingest.PAGEVIEWS_INGEST_SQL),
    (ingest.run_user_daily_status_ingest, ingest.USER_DAILY_STATUS_INGEST_SQL),
    (ingest.run_subscriptions_upsert, ingest.SUBSCRIPTIONS_UPSERT_SQL),
    (ingest.run_conversions_upsert, ingest.CONVERSIONS_UPSERT_SQL),
    (ingest.run_exposures_merge, ingest.EXPOSURES_MERGE_SQL),
    (jobs.run_experiment_readout_job, experiment.VARIANT_SUMMARY_SQL),
    (jobs.run_trial_renewal_job, renewal.RENEWAL_MATRIX_SQL),
    (jobs.run_recognition_job, recognition.USER_RECOGNITION_SQL),
    (renewal.run_renewal_curve, renewal.RENEWAL_CURVE_SQL),
    (attribution.run_order_source_job, attribution.ORDER_SOURCES_SQL),
    (live_contracts.run_live_contracts_job, live_contracts.LIVE_CONTRACTS_SQL),
    (history.run_user_status_periods, history.USER_STATUS_PERIODS_SQL),
    (audience.run_trial_audience_job, audience.TRIAL_AUDIENCE_SQL),
    (nowcast.run_order_nowcast_job, nowcast.ORDER_NOWCAST_SQL),
    (funnel.run_paywall_order_funnel, funnel.PAYWALL_ORDER_FUNNEL_SQL),
    (sequential.run_sequential_test, sequential.SEQUENTIAL_TEST_SQL),
    (jobs.run_paywall_conversion_job, paywall.PAYWALL_DAILY_CONVERSION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_sql(spark, query, sql, folder):
    d = tables_dir(folder)
    assert_same_rows(query(spark, d), sql, d)
