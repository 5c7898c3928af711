"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriberlens.session import output_path


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Per node that has an edge to another: ``node`` and ``root``, the smallest node it can reach.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; loops, repeats and
    rows with a missing end are ignored. Each round hangs the larger neighbours of
    a node, then the smaller ones, under its smallest neighbour, until every edge
    leads straight to a root: about log(n) rounds, each written to the shared
    folder. Neighbours are never gathered; a node with many only meets its minimum.
    """
    spark = edges.sparkSession
    folder = output_path(spark, "components", uuid.uuid4().hex)
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")

    def written(df: DataFrame, step: int) -> DataFrame:
        df.write.parquet(f"{folder}/{step}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{step}")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars = written(edges.where("a != b").select(larger, smaller).distinct(), 0)
    before = state(stars)
    for step in range(1, max_rounds + 1):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        parent = hung.groupBy("a").agg(F.min("b").alias("m"))
        stars = written(hung.join(parent, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .unionByName(parent.select("a", F.col("m").alias("b")))
                        .where("a != b").distinct(), step)
        now = state(stars)
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
