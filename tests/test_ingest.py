"""Loads are repeatable: any split into batches, in any order, applied any
number of times, gives the table that one load of everything gives."""

from __future__ import annotations

from pyspark.sql import functions as F

from subscriberlens.plans import ingest
from subscriberlens.sources.tables import scan_table

from .conftest import tables_dir


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_pageviews_batches_in_any_order(spark, tmp_path):
    pv = scan_table(spark, tables_dir("odd"), "pageviews")
    early = pv.filter(F.col("partition_date") < "2023-01-01")
    late = pv.filter(F.col("partition_date") >= "2023-01-01")
    one = ingest.ingest_pageviews(spark, pv, str(tmp_path / "one"))
    path = str(tmp_path / "split")
    for batch in (late, early, late):
        split = ingest.ingest_pageviews(spark, batch, path)
    assert _bag(split) == _bag(one)
    assert split.count() == pv.select("event_id").distinct().count()
    # a late view lands in its own view-day partition
    stored = spark.read.parquet(path)
    assert stored.filter(F.col("partition_date") > F.col("view_day")).count() > 0


def test_conversions_and_subscriptions_upserts(spark, tmp_path):
    for name, load in (("conversions", ingest.upsert_conversions), ("subscriptions", ingest.upsert_subscriptions)):
        df = scan_table(spark, tables_dir("odd"), name)
        key = df.columns[0]
        a, b = df.filter(F.col(key) % 2 == 0), df.filter(F.col(key) % 2 == 1)
        path = str(tmp_path / name)
        for batch in (b, a, b, a):
            out = load(spark, batch, path)
        assert _bag(out) == _bag(df.distinct())


def test_order_moved_to_another_day_is_replaced(spark, tmp_path):
    orders = scan_table(spark, tables_dir("odd"), "conversions").dropDuplicates(["order_id"])
    path = str(tmp_path / "orders")
    ingest.upsert_conversions(spark, orders, path)
    first = orders.orderBy("order_id").limit(1)
    moved = first.withColumn("order_ts", F.col("order_ts") + F.expr("INTERVAL 3 DAYS"))
    out = ingest.upsert_conversions(spark, moved, path)
    oid = first.first()["order_id"]
    assert _bag(out.filter(F.col("order_id") == oid)) == _bag(moved)
    assert out.count() == orders.count()
    assert spark.read.parquet(path).filter(F.col("order_id") == oid).count() == 1


def test_exposures_merge_keeps_first_delivery_and_quarantines_once(spark, tmp_path):
    ex = scan_table(spark, tables_dir("odd"), "exposures")
    path, quarantine = str(tmp_path / "decisions"), str(tmp_path / "quarantine")
    first = _bag(ingest.merge_exposures(spark, ex, path, quarantine))
    again = ingest.merge_exposures(spark, ex, path, quarantine)
    assert first == _bag(again)
    expected = (ex.filter(F.col("root_event_id").isNotNull())
                .groupBy("root_event_id", "campaign", "variant", "decision_ts")
                .agg(F.min("partition_date").alias("partition_date")))
    assert _bag(again) == _bag(expected)
    assert spark.read.parquet(quarantine).count() == ex.filter(F.col("root_event_id").isNull()).count()


def test_exposures_batches_in_any_order(spark, tmp_path):
    ex = scan_table(spark, tables_dir("odd"), "exposures")
    days = sorted(r[0] for r in ex.select("partition_date").distinct().collect())
    cut = days[len(days) // 2]
    early, late = ex.filter(F.col("partition_date") < cut), ex.filter(F.col("partition_date") >= cut)
    one = ingest.merge_exposures(spark, ex, str(tmp_path / "one"), str(tmp_path / "q1"))
    path, quarantine = str(tmp_path / "split"), str(tmp_path / "q2")
    for batch in (late, early, late):
        split = ingest.merge_exposures(spark, batch, path, quarantine)
    assert _bag(split) == _bag(one)


def test_daily_status_reload_replaces_days(spark, tmp_path):
    st = scan_table(spark, tables_dir("sf0.001"), "user_daily_status")
    path = str(tmp_path / "status")
    ingest.ingest_daily_status(spark, st, path).count()
    one_day = st.filter(F.col("status_date") == "2023-01-04")
    out = ingest.ingest_daily_status(spark, one_day, path)
    assert _bag(out) == _bag(st)
