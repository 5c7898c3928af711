"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a number of words to contribute. It gives all of its documents
as many times as they fit in (complete epochs), and fills the rest with a sample:
each document draws an exponential key, divided by its quality weight, and the
documents with the smallest keys go in until the words are used up. Good
documents thus come first more often, yet every document has a chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriberlens.llm.common import read_table, stored
from subscriberlens.llm.quality_classifier import score_documents
from subscriberlens.llm.running_totals import with_running_total

WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_EPOCHS = 2
LEAST_QUALITY = 0.05
WORD = r"[^\x20\x09-\x0D]+"
_PIECE = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Words that each source contributes.

    ``sizes`` has one row per source with ``source`` and ``source_size``. Sources in
    order of their names, null last, take ``weights`` in turn. Together they
    contribute ``share`` times all words, split by weight, but none more than
    ``most_epochs`` times its own size; what it can't give goes to the others by weight.
    Adds ``target``, ``number`` (from 0, in that order) and ``start`` (words of earlier sources).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    earlier = by_name.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # Sources reach their limit in the order of limit / weight. Once no later source is
    # past its limit, the words left are split by weight among the later ones.
    by_limit = Window.orderBy("reached", "number")
    up_to_here = by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = sizes.select(
        "source", "source_size", (F.row_number().over(by_name) - 1).alias("number"),
        F.coalesce(F.sum("source_size").over(earlier), F.lit(0)).alias("start"),
    ).withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                        (F.col("number") % len(weights) + 1).cast("int")))
    limits = (numbered.withColumn("limit", F.col("source_size") * float(most_epochs))
              .withColumn("reached", F.col("limit") / F.col("weight")))
    full_before = F.sum("limit").over(up_to_here) - F.col("limit")
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(up_to_here) + F.col("weight")
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - full_before) / weight_left
    levels = limits.withColumn("level", level)
    shared = F.max(F.when(F.col("level") < F.col("reached"), F.col("level"))).over(everything)
    return levels.withColumn("shared", shared).select(
        "source", "source_size", "number", "start",
        F.when(F.col("level") < F.col("reached"), F.col("weight") * F.col("shared"))
        .otherwise(F.col("limit")).alias("target"))


def sampling_key(weight: Column, draw: Column) -> Column:
    """Exponential key of a document: the larger its weight, the smaller the key tends to be.

    ``draw`` is a random long. Documents without a positive weight come last.
    """
    uniform = (F.shiftrightunsigned(draw, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.when(weight > 0, -F.log(uniform) / weight).otherwise(F.lit(float("inf")))


def plan_mix(documents: DataFrame, seed: int = 0, **shares: object) -> DataFrame:
    """Words that the mix takes from each document.

    ``documents`` has doc_id, source, size (words), weight and draw (a random long
    that stays the same in reruns). Returns doc_id, size, source_size, target and
    taken. ``taken`` is a multiple of ``size``, except in one document of a source,
    of which only the first words complete the source's target. Rows that share an
    id are planned one by one; empty documents take nothing. ``shares`` goes to
    ``source_targets``.
    """
    documents = stored(documents.select(
        "doc_id", "source", "size", sampling_key(F.col("weight"), F.xxhash64(F.lit(seed), "draw")).alias("key"), "draw"),
        "mix-sizes")
    sources = stored(source_targets(documents.groupBy("source").agg(F.sum("size").alias("source_size")), **shares),
                     "mix-sources")
    numbered = documents.join(sources.select(F.col("source").alias("_source"), "number"),
                              F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    placed = with_running_total(numbered, ["number", "key", "draw", "size"], "size", "before")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    words_left = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    sampled = F.greatest(F.lit(0), F.least("size", F.col("words_left") - (F.col("before") - F.col("start"))))
    return (placed.join(sources.withColumn("epochs", epochs).withColumn("words_left", words_left), "number")
            .select("doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + sampled).alias("taken")))


def mixed_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The texts of a mix: ``documents`` repeated as planned, with the column ``epoch`` from 0.

    Where only some words of a document are taken, its text ends after them. Ids must be
    unique; documents without an id or that the plan leaves out are not returned.
    """
    kept = plan.where("taken > 0").select("doc_id", F.col("taken").alias("_taken"), F.col("size").alias("_size"))
    words = F.least("_size", F.col("_taken") - F.col("epoch") * F.col("_size"))
    start = F.array_join(F.slice(F.split("text", _PIECE), F.lit(1), words.cast("int")), "")
    last = F.ceil(F.col("_taken") / F.col("_size")).cast("int") - 1
    return (documents.drop("epoch").join(kept, "doc_id")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("text", F.when(words < F.col("_size"), start).otherwise(F.col("text")))
            .select(*[c for c in documents.columns if c != "epoch"], "epoch"))


def weighted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The columns that ``plan_mix`` needs, weighted by the quality classifier's scores.

    Scores are rounded to hundredths, so that the last digits of a model fitted
    again do not change the order of documents. Documents without an id weigh least.
    """
    quality = score_documents(documents, labels).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.greatest(F.lit(LEAST_QUALITY), F.round(F.min("score"), 2)).alias("weight"))
    sized = documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("draw"))
    return sized.join(quality, "doc_id", "left").withColumn("weight", F.coalesce("weight", F.lit(LEAST_QUALITY)))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document of the folder."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return plan_mix(weighted_documents(documents, labels))
