"""Quality score of documents by regularised quadratic discriminant analysis.

Each class, good and poor, is a normal distribution over seven transformed text
statistics. Its covariance is shrunk towards the pooled covariance and then
towards a diagonal, so a class with few or nearly constant rows stays invertible. The
score is the posterior probability of the good class, from the difference of the
two log densities and the class shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriberlens.llm.common import fold, label_per_document, read_table, stored, utf8
from subscriberlens.llm.statistics import FEATURES, count_text, features

KEEP_FROM = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2


@dataclass(frozen=True)
class ClassDensity:
    """A normal density with the Cholesky factor of its covariance."""

    mean: np.ndarray
    factor: np.ndarray
    log_weight: float

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Log of class share times density, without the constant both classes share."""
        scaled = np.linalg.solve(self.factor, (rows - self.mean).T)
        return self.log_weight - np.log(np.diag(self.factor)).sum() - 0.5 * (scaled ** 2).sum(axis=0)


def with_features(documents: DataFrame) -> DataFrame:
    """Columns doc_id and one column per statistic for every document; a null text counts as empty."""
    schema = "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(count_text(text)) for text in utf8(batch.column(1))]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], ["doc_id", *FEATURES])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, schema)


def fit(labelled: DataFrame, shrink: float = 0.1, ridge: float = 0.02) -> list[ClassDensity]:
    """Densities of classes 0 and 1 from rows with the statistics and ``label``.

    Counts, sums and sums of products are Spark aggregates, so all labelled rows
    take part and 2 x 36 numbers reach the caller. Without rows of both classes
    the list is empty.
    """
    pairs = [(a, b) for a in range(len(FEATURES)) for b in range(a + 1)]
    rows = labelled.groupBy("label").agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(name) for name in FEATURES]).alias("sums"),
        F.array(*[F.sum(F.col(FEATURES[a]) * F.col(FEATURES[b])) for a, b in pairs]).alias("products"),
    ).collect()
    if len(rows) < 2:
        return []
    total, own = sum(row["n"] for row in rows), {}
    for row in rows:
        mean, second = np.array(row["sums"]) / row["n"], np.zeros((len(FEATURES), len(FEATURES)))
        for (a, b), value in zip(pairs, row["products"], strict=True):
            second[a, b] = second[b, a] = value / row["n"]
        own[row["label"]] = (row["n"], mean, second - np.outer(mean, mean))
    pooled = sum(n * covariance for n, _, covariance in own.values()) / total
    classes = []
    for label in (0, 1):
        n, mean, covariance = own[label]
        weight = max(shrink, len(FEATURES) / (n + len(FEATURES)))
        covariance = (1 - weight) * covariance + weight * pooled
        covariance = (1 - shrink) * covariance + shrink * np.diag(np.diag(covariance)) + ridge * np.eye(len(FEATURES))
        classes.append(ClassDensity(mean, np.linalg.cholesky(covariance), float(np.log(n / total))))
    return classes


def score_documents(documents: DataFrame, labels: DataFrame, folds: int = FOLDS,
                    held_out_fold: int = HELD_OUT_FOLD, keep_from: float = KEEP_FROM) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is better) and predicted.

    Learns from labelled documents outside the held-out fold and reads only the
    text. Empty and null texts get a score like any other; rows without an id are
    scored and never learnt from; rows that share an id each get one. If the
    labels lack one of the classes, every score is 0.5 with no labels, else the
    share of the class that is there.
    """
    measured = stored(with_features(documents), "quality-features")
    in_training = fold("doc_id", folds) != held_out_fold
    labelled = (measured.where(in_training)
                .join(label_per_document(labels.where(in_training), "quality"), "doc_id"))
    classes = fit(labelled)
    constant = None
    if not classes:
        share = labelled.agg(F.avg("label")).first()[0]
        constant = 0.5 if share is None else float(share)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]])
            if constant is None:
                difference = classes[1].log_density(rows) - classes[0].log_density(rows)
                scores = 1 / (1 + np.exp(-np.clip(difference, -50, 50)))
            else:
                scores = np.full(len(rows), constant)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double").select(
        "doc_id",
        F.coalesce(fold("doc_id", folds) == held_out_fold, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= keep_from).cast("int").alias("predicted"),
    )


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose predicted label is good, with all their columns.

    Ids decide, so rows that share an id stay or go together: they go if any of
    them is rejected. Rows without an id stay.
    """
    rejected = score_documents(documents, labels).where("predicted = 0").select("doc_id").distinct()
    return documents.join(rejected, "doc_id", "left_anti").select(documents.columns)


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document of the folder, learnt from its labels table."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
