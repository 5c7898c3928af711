"""End-to-end jobs: each reads the raw tables, writes its result tables and
returns the headline table. A rerun replaces the tables; ``sources.runs.job_table``
reads those of the current run.

Shared intermediate results (the clean exposure table, the benchmark sample)
are written once and read back, which cuts the lineage and lets every later
step scan a compact, already-filtered table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.runs import new_run
from ..sources.sinks import materialize, write_table
from ..sources.tables import scan_table
from . import contracts as B
from . import experiment as X
from . import paywall as P
from . import recognition as G
from . import renewal as N


def experiment_readout(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Trial-test readout: writes the clean exposure table once, the chart tables
    and the Welch test, and returns the variant summary."""
    pv, ex, cv = (scan_table(spark, tables_dir, n) for n in ("pageviews", "exposures", "conversions"))
    clean = materialize(X.clean_views(X.exposed_views(pv, ex), cv), f"{out_dir}/clean_views")
    classified = X.classify_conversions(clean)
    write_table(X.daily_visitors(clean), f"{out_dir}/daily_visitors")
    write_table(X.first_touch_cohorts(X.first_views_by_cohort(clean)), f"{out_dir}/first_touch_cohorts")
    write_table(X.daily_conversion_rate(clean), f"{out_dir}/daily_conversion_rate")
    write_table(X.conversions_by_type(classified), f"{out_dir}/conversions_by_type")
    write_table(X.conversion_rate_by_type(clean), f"{out_dir}/conversion_rate_by_type")
    write_table(X.welch_tests(X.conversion_outcomes(clean)), f"{out_dir}/welch_test")
    return materialize(X.variant_summary(clean), f"{out_dir}/variant_summary")


def trial_renewal(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Trial renewal readout: writes converter history, the renewal distribution,
    its top outcomes and renewal by offer, and returns the renewal matrix."""
    pv, ex, cv, st = (scan_table(spark, tables_dir, n)
                      for n in ("pageviews", "exposures", "conversions", "user_daily_status"))
    exposed = X.exposed_views(pv, ex)
    history = materialize(N.converter_history(X.attribute_conversions(X.first_exposures(exposed), cv), st),
                          f"{out_dir}/converter_history")
    transitions = N.trial_transitions(history)
    distribution = materialize(N.renewal_distribution(transitions), f"{out_dir}/renewal_distribution")
    write_table(N.top_renewal_outcomes(distribution), f"{out_dir}/top_renewal_outcomes")
    trials = materialize(X.trial_offers(X.classify_conversions(X.clean_views(exposed, cv))), f"{out_dir}/trial_offers")
    write_table(N.renewal_by_offer(transitions, trials), f"{out_dir}/renewal_by_offer")
    return materialize(N.renewal_matrix(transitions, trials), f"{out_dir}/renewal_matrix")


def recognition(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Consent experiment: writes and returns each device's recognition rows."""
    tables = [scan_table(spark, tables_dir, n)
              for n in ("experiment_devices", "site_messages", "preferences", "user_daily_status")]
    return materialize(G.recognise_users(G.recognition_chain(*tables)), f"{out_dir}/user_recognition")


def paywall_conversion(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Paywall script: writes and returns the daily table, sorted by day."""
    daily = P.daily_barrier_conversion(scan_table(spark, tables_dir, "pageviews"),
                                       scan_table(spark, tables_dir, "conversions"))
    return materialize(daily.coalesce(1).sortWithinPartitions("day"), f"{out_dir}/daily_conversion")


def b2b_benchmark(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Benchmark chain: writes the sample, the tiled contract table and the daily
    curve, and returns the tiled contract table."""
    subs, metrics, seats, users, status = (scan_table(spark, tables_dir, n) for n in (
        "subscriptions", "subscription_metrics", "subscription_users", "users", "user_daily_status"))
    sample = materialize(B.build_cohort(subs, metrics, seats, users), f"{out_dir}/benchmark_sample")
    days = B.engagement_days(sample, status)
    # Tiling reads its input twice (boundaries, then positions), so the engagement table is stored first.
    engagement = materialize(B.contract_engagement(days), f"{out_dir}/contract_engagement")
    write_table(B.daily_engagement_curve(days), f"{out_dir}/daily_engagement_curve")
    return materialize(B.engagement_tiles(engagement), f"{out_dir}/contract_engagement_tiles")


def run_experiment_readout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    with new_run(spark, tables_dir, "experiment_readout") as folder:
        return experiment_readout(spark, tables_dir, folder)


def run_trial_renewal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    with new_run(spark, tables_dir, "trial_renewal") as folder:
        return trial_renewal(spark, tables_dir, folder)


def run_recognition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    with new_run(spark, tables_dir, "recognition") as folder:
        return recognition(spark, tables_dir, folder)


def run_paywall_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    with new_run(spark, tables_dir, "paywall_conversion") as folder:
        return paywall_conversion(spark, tables_dir, folder)


def run_b2b_benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    with new_run(spark, tables_dir, "b2b_benchmark") as folder:
        return b2b_benchmark(spark, tables_dir, folder)
