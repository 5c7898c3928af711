"""Credit for orders by what would be lost without each traffic source.

Visitors move from source to source until they order or stop. The moves, counted
over all visitors, make an absorbing Markov chain. A source's removal effect is the share
of orders that the chain loses if every move to that source ends without one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import is_blank
from ..sources.tables import scan_table


def journey_views(pageviews: DataFrame, conversions: DataFrame) -> DataFrame:
    """Views that name a source, up to the visitor's first B2C order, with ``ordered`` (has one).

    Copies of a view stay; they are told from each other where views are put in order.
    """
    first = (conversions.filter((F.col("is_b2c") == F.lit(True)) & F.col("visitor_id").isNotNull())
             .groupBy("visitor_id").agg(F.min("order_ts").alias("first_order")))
    return (pageviews.filter(F.col("visitor_id").isNotNull() & ~is_blank("traffic_source"))
            .select("visitor_id", "view_ts", "event_id", "traffic_source").join(first, "visitor_id", "left")
            .filter(F.col("first_order").isNull() | (F.col("view_ts") <= F.col("first_order")))
            .select("visitor_id", "view_ts", "event_id", "traffic_source", F.col("first_order").isNotNull().alias("ordered")))


def count_moves(views: DataFrame) -> DataFrame:
    """How often a journey moves between two sources: source, next_source, ordered, moves and journeys.

    A missing source is the start. A missing next source is the end, in an order or
    not by ``ordered``. Moves are found within each hour of a visitor and then between the
    hours' first and last views, so a busy visitor's history is never sorted in one
    task. Rows with ``journeys`` count the visitors that met ``source`` instead.
    """
    hours = ["visitor_id", "ordered", "hour"]
    views = views.withColumn("hour", F.date_trunc("hour", "view_ts"))
    in_hour = Window.partitionBy(*hours).orderBy("view_ts", "event_id")
    views = (views.withColumn("copy_of", F.lag("event_id").over(in_hour))
             .filter(F.col("copy_of").isNull() | (F.col("copy_of") != F.col("event_id"))))
    moves = (views.withColumn("next_source", F.lead("traffic_source").over(in_hour))
             .filter(F.col("next_source").isNotNull()).select(F.col("traffic_source").alias("source"), "next_source"))

    place = F.struct("view_ts", "event_id", "traffic_source")
    ends = views.groupBy(*hours).agg(F.min(place)["traffic_source"].alias("first"), F.max(place)["traffic_source"].alias("last"))
    by_hour = Window.partitionBy("visitor_id", "ordered").orderBy("hour")
    entered = ends.select(F.lag("last").over(by_hour).alias("source"), F.col("first").alias("next_source"))
    left = (ends.withColumn("next_source", F.lead("first").over(by_hour)).filter(F.col("next_source").isNull())
            .select(F.col("last").alias("source"), "next_source", "ordered"))
    counted = (moves.unionByName(entered).withColumn("ordered", F.lit(None).cast("boolean")).unionByName(left)
               .groupBy("source", "next_source", "ordered").agg(F.count("*").alias("moves")))
    met = (views.select("visitor_id", F.col("traffic_source").alias("source")).distinct()
           .groupBy("source").agg(F.count("*").alias("journeys")))
    return counted.unionByName(met, allowMissingColumns=True)


def removal_effects(moves: dict[tuple[str | None, str | None, bool | None], int]) -> dict[str, float | None]:
    """Share of orders lost without each source, from the number of moves by source, next source and outcome.

    Without orders the effects are undefined. The inverse of the chain's inner part holds
    how often each source is visited; the chance to visit one at all, times its own
    chance of an order, is what its removal takes away.
    """
    sources = sorted({name for source, following, _ in moves for name in (source, following) if name is not None})
    place = {None: len(sources), **{name: i for i, name in enumerate(sources)}}
    inner, ordering = np.zeros((len(sources) + 1,) * 2), np.zeros(len(sources) + 1)
    total = np.zeros(len(sources) + 1)
    for (source, following, ordered), count in moves.items():
        total[place[source]] += count
        if following is not None:
            inner[place[source], place[following]] += count
        elif ordered:
            ordering[place[source]] += count
    visits = np.linalg.inv(np.eye(len(total)) - inner / total[:, None])
    reach = visits @ (ordering / total)
    met = visits[-1] / np.diag(visits)
    return {name: float(met[i] * reach[i] / reach[-1]) if reach[-1] > 0 else None for name, i in place.items() if name is not None}


def order_source_removal(pageviews: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per source: journeys that met it, its removal effect, and its share of all removal effects.

    Only the numbers of moves between sources leave Spark: one row for each pair of sources.
    """
    moves, journeys = {}, {}
    for row in count_moves(journey_views(pageviews, conversions)).collect():
        if row["journeys"] is None:
            moves[row["source"], row["next_source"], row["ordered"]] = row["moves"]
        else:
            journeys[row["source"]] = row["journeys"]
    effects = removal_effects(moves) if moves else {}
    total = sum(effect or 0 for effect in effects.values())
    rows = [(source, journeys[source], effect, effect / total if total else None) for source, effect in effects.items()]
    return pageviews.sparkSession.createDataFrame(
        rows, "traffic_source string, journeys long, removal_effect double, credit double")


def run_order_source_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_source_removal(scan_table(spark, tables_dir, "pageviews"), scan_table(spark, tables_dir, "conversions"))
