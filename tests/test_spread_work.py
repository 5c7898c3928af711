"""Work on very active visitors spreads over tasks, and streams keep no more than they count."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from subscriberlens.plans import contracts, experiment
from subscriberlens.sources.schemas import SCHEMAS
from subscriberlens.streaming import readouts

NOON = datetime.datetime(2022, 8, 1, 12, tzinfo=datetime.timezone.utc)


def test_a_visitor_with_many_orders_is_paired_in_many_tasks(spark):
    noon = F.lit("2023-08-10 12:00:00").cast("timestamp")
    views = spark.range(60).select("id", F.when(F.col("id") < 50, 1).otherwise(F.col("id")).alias("visitor_id"), noon.alias("view_ts"))
    orders = spark.range(101).select(
        F.when(F.col("id") < 100, 1).otherwise(55).cast("long").alias("visitor_id"), F.lit(True).alias("is_b2c"),
        F.col("id").cast("string").alias("user_id"), noon.alias("order_ts"),
        *[F.lit("x").alias(name) for name in ("product_type", "arrangement_type", "product_name", "offer_id")])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = experiment.attribute_conversions(views, orders).select(
            "id", "visitor_id", "order_user_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    pairs = [(row.id, row.order_user_id) for row in rows]
    assert sorted(pairs, key=str) == sorted(
        [*((view, str(order)) for view in range(50) for order in range(100)), (55, "100"),
         *((view, None) for view in range(50, 60) if view != 55)], key=str)
    assert len({row.task for row in rows if row.visitor_id == 1}) > 1


def test_paywall_stream_keeps_each_visit_once_and_only_what_it_counts(spark, tmp_path):
    def land(table, rows):
        schema = SCHEMAS[table]
        spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema).coalesce(1).write.parquet(
            str(tmp_path / "landing" / table))

    view = {"event_id": 1, "view_ts": NOON, "view_day": NOON.date(), "visitor_id": 7, "visit_id": 70, "barrier": "trial",
            "url": "/a", "partition_date": NOON.date()}
    land("pageviews", [view, view, view | {"event_id": 2}, view | {"event_id": 3, "visitor_id": 8, "visit_id": 80},
                       view | {"event_id": 4, "visitor_id": 9, "barrier": "none"}])
    order = {"order_id": 1, "conversion_visit_id": 70, "visitor_id": 7, "user_id": "u", "order_ts": NOON, "is_b2c": True}
    land("conversions", [order, order, order | {"user_id": None}, order | {"user_id": "v", "is_b2c": False}])
    state = str(tmp_path / "state")
    result = readouts.paywall_daily_conversion_stream(spark, str(tmp_path / "landing"), state)
    assert [tuple(row) for row in result.collect()] == [(NOON.date(), 2, 1)]
    kept = spark.read.parquet(f"{state}/views")
    assert set(kept.columns) == {"day", "visitor_id", "visit_id", "week", "_batch"}
    assert kept.count() == 2
    assert spark.read.parquet(f"{state}/orders").count() == 1


def test_readers_of_contracts_are_told_apart_by_ids_alone(spark):
    def table(columns):
        return spark.createDataFrame([], ", ".join(f"{name} string" for name in columns))

    base = table(contracts.BASE_KEYS).withColumns({name: F.lit(1).cast("long") for name in contracts.READER_COLUMNS})
    sequence = table(["account_id", "contract_id"]).withColumn("rank_number", F.lit(1))
    cohort = contracts.first_contract_cohort(
        base, sequence, contracts.concurrent_contracts(base, sequence), table(["contract_id", "subscription_key"]),
        table(["subscription_key", "user_key"]), table(["user_key", "user_id", "registered_ts"]))
    steps = cohort._jdf.queryExecution().analyzed().toString().splitlines()
    assert not [step for step in steps if "Aggregate [" in step and "user_id" in step and "account_name" in step]
