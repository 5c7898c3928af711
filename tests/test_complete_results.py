"""Results that must not lose rows: missing outcomes, quarantined decisions, stopped stream batches."""

from pyspark.sql import functions as F

from subscriberlens.functions.stats import welch_t_test
from subscriberlens.operators.components import connected_components
from subscriberlens.plans.ingest import merge_exposures
from subscriberlens.streaming.incremental import current_result, replace_rows

from .conftest import tables_dir


def test_welch_gives_one_row_per_test(spark):
    rows = [("none", "a", None), ("none", "b", None), ("one", "a", 1), ("one", "b", None), ("three", "a", 1), ("three", "b", 2),
            ("three", "c", 3), *[("two", group, value) for group in "ab" for value in (1, 2, 4)]]
    found = {row.test: row for row in welch_t_test(
        spark.createDataFrame(rows, "test string, arm string, value int"), "value", "arm", ["test"]).collect()}
    assert {test: row.status for test, row in found.items()} == {
        "none": "invalid", "one": "invalid", "three": "invalid", "two": "ok"}
    assert all(found[test].group_first is None and found[test].n_first is None for test in ("none", "one", "three"))


def test_quarantine_keeps_every_day_of_a_file(spark, tmp_path):
    source = spark.read.parquet(f"{tables_dir('sf0.001')}/exposures.parquet")
    middle = source.agg(F.percentile_approx("partition_date", 0.5)).first()[0]
    target, quarantine = str(tmp_path / "decisions"), str(tmp_path / "quarantine")
    early, late = source.where(F.col("partition_date") < middle), source.where(F.col("partition_date") >= middle)
    for batch in (late, early, late):
        merge_exposures(spark, batch, target, quarantine)
    assert spark.read.parquet(quarantine).count() == source.where("root_event_id is null").count() > 0


def test_a_batch_that_stopped_while_writing_is_repeated_from_the_last_whole_result(spark, tmp_path):
    path = str(tmp_path / "result")
    day = lambda *rows: spark.createDataFrame(rows, "day int, n int")
    replace_rows(spark, path, day((1, 10), (2, 20)), ["day"], day((1, 0), (2, 0)).select("day"), 0)
    half = tmp_path / "result" / "1"
    half.mkdir()
    (half / "part-0.parquet").write_bytes(b"cut off")
    replace_rows(spark, path, day((2, 21)), ["day"], day((2, 0)).select("day"), 1)
    assert {tuple(row) for row in current_result(spark, path).collect()} == {(1, 10), (2, 21)}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, x) for x in range(101, 140)] + [(7, 7), (200, None), (105, 104)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 140)}
