"""Quality rules for documents: two fixed limits, then boosted trees over text statistics.

The fixed limits reject texts of fewer than ten words and texts in which more than
a fifth of the words lie in repeated five-word windows. What passes is judged by
gradient-boosted trees whose score can only fall as symbols, digits, stutters or
capitals increase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriberlens.llm.boosting import Forest, fit_forest
from subscriberlens.llm.common import label_per_document, read_table, stored, utf8
from subscriberlens.llm.statistics import FEATURES, count_text, features

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: How the score may move as a feature grows: +1 only up, -1 only down, 0 freely.
SIGNS = {"symbols": -1, "digits": -1, "stutters": -1, "upper_case": -1}


def with_counts(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, the five counts and the transformed statistics; a null text has no words."""
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{name} double" for name in FEATURES)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [count_text(text) for text in utf8(batch.column(1))]
            rows = np.array([features(counts) for counts in counted]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([getattr(x, c) for x in counted], pa.int64()) for c in COUNTS),
                 *map(pa.array, rows.T.copy())], ["doc_id", *COUNTS, *FEATURES])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, schema)


def fit_rules(measured: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> Forest:
    """Trees learnt from at most ``max_rows`` labelled documents, those with the lowest id hashes."""
    rows = (measured.join(label_per_document(labels, "quality"), "doc_id")
            .orderBy(F.xxhash64("doc_id"), *FEATURES).limit(max_rows).select("label", *FEATURES).toPandas())
    return fit_forest(rows[list(FEATURES)].to_numpy(float), rows["label"].to_numpy(float),
                      [SIGNS.get(name, 0) for name in FEATURES])


def apply_rules(documents: DataFrame, labels: DataFrame, min_words: int = 10, max_repeat_percent: int = 20,
                keep_from: float = 0.5, max_training_rows: int = 50_000) -> DataFrame:
    """Per document: doc_id, the five counts, base_failed, score and kept.

    Every row of ``documents`` gets a row, also without an id or with a repeated
    one. Null and empty texts have no words and fail. Without labels of both
    classes the trees give all documents one score, and the fixed limits decide
    unless good labels are absent.
    """
    measured = stored(with_counts(documents), "quality-rules")
    forest = fit_rules(measured, labels, max_training_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in FEATURES])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", *COUNTS)] + [pa.array(forest.probability(rows))],
                ["doc_id", *COUNTS, "score"])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "score double"])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measured.mapInArrow(score, schema).select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("score") >= keep_from)).alias("kept"), "score")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document of the folder."""
    return apply_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
