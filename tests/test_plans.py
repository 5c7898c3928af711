"""Physical plans: filters reach the scan, partitions are pruned, and no plan
has Python evaluation, a Cartesian product or a nested-loop join."""

from __future__ import annotations

import pytest

from subscriberlens.plans import contracts, experiment, paywall, quality, recognition, renewal
from subscriberlens.sources.tables import scan_partition_range, scan_table

from .conftest import tables_dir

BANNED = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
          "BroadcastNestedLoopJoin"]

QUERIES = [paywall.run_paywall_daily_conversion, experiment.run_variant_summary, experiment.run_first_touch_cohorts,
           experiment.run_welch_test, experiment.run_campaign_variant_summaries, renewal.run_renewal_matrix,
           renewal.run_top_renewal_outcomes, recognition.run_user_recognition,
           contracts.run_contract_engagement_exact, contracts.run_daily_engagement_curve_exact,
           quality.run_pageview_quality_report]


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plans_stay_in_the_jvm_without_pair_explosions(spark, query):
    text = plan_text(query(spark, tables_dir("sf0.001")))
    for op in BANNED:
        assert op not in text, op


def test_view_window_and_campaign_reach_the_scan(spark):
    text = plan_text(experiment.run_exposed_views(spark, tables_dir("sf0.001")))
    assert "GreaterThanOrEqual(view_ts,2023-08-04" in text
    assert "EqualTo(campaign,EXP-512: Trial roll-on test)" in text
    assert "GreaterThanOrEqual(partition_date,2023-08-04)" in text


def test_scan_prunes_columns(spark):
    text = plan_text(paywall.run_paywall_daily_conversion(spark, tables_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("url" not in s and "traffic_source" not in s for s in schemas)


def test_partition_range_prunes_partitions(spark, tmp_path):
    target = str(tmp_path / "messages")
    scan_table(spark, tables_dir("sf0.001"), "site_messages").write.partitionBy("partition_date").parquet(target)
    df = scan_partition_range(spark.read.parquet(target), "2022-12-05")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(partition_date" in text and "2022-12-05" in text
    assert df.count() == scan_partition_range(scan_table(spark, tables_dir("sf0.001"), "site_messages"),
                                              "2022-12-05").count()


@pytest.mark.parametrize("query", [contracts.run_contract_engagement_exact, contracts.run_daily_engagement_curve_exact],
                         ids=["contract", "daily"])
def test_exact_engagement_scans_status_once(spark, query):
    text = plan_text(query(spark, tables_dir("sf0.001")))
    scans = [line for line in text.splitlines() if "Scan parquet" in line and "user_daily_status" in line]
    locations = [line for line in text.splitlines() if line.startswith("Location") and "user_daily_status" in line]
    assert len(scans) + len(locations) >= 1
    assert len(locations) == 1, locations
    assert "percentile_disc" not in text
