"""Toxicity score of documents from two class-conditional Kneser-Ney models.

The toxic and the ordinary log-likelihood of a text are compared per word: on
average, over the three words that speak most for the toxic model, and by how many
words speak for it strongly, since a few insults must not drown in a long text. A
logistic curve, fitted on labelled documents that the models have not seen, turns
these into a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriberlens.llm.common import fold, label_per_document, read_table, stored, utf8
from subscriberlens.llm.kneser_ney import PLAIN, Contrast, contrast, spell

FOLDS, HELD_OUT_FOLD, CALIBRATION_FOLD = 5, 0, 4
EVIDENCE = ("log_words", "average", "strongest", "strong_words")
STRONG = 4.0
#: Constant and weights of the curve when the calibration fold lacks one of the labels.
WITHOUT_LABELS = (-4.0, -1.0, 0.0, 0.7, 1.0)
_MAX_WORDS = 500_000


def count_grams(labelled: DataFrame) -> DataFrame:
    """Counts of five-symbol grams in the text of documents labelled 1 and 0: gram, toxic, ordinary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter[bytes], Counter[bytes]] = (Counter(), Counter())

        def rows() -> Iterator[pa.RecordBatch]:
            for label, words in enumerate(seen):
                if words:
                    gram, word = spell(list(words))
                    gram, at = np.unique(gram, return_inverse=True)
                    n = np.bincount(at, np.fromiter(words.values(), np.int64)[word]).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(gram), pa.array(n * label), pa.array(n * (1 - label))], ["gram", "toxic", "ordinary"])
                words.clear()

        for batch in batches:
            for text, label in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                seen[label].update(text.translate(PLAIN).split())
            if len(seen[0]) + len(seen[1]) > _MAX_WORDS:
                yield from rows()
        yield from rows()

    return (labelled.select(F.col("text").cast("string"), "label")
            .mapInArrow(count, "gram long, toxic long, ordinary long")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def weigh(documents: DataFrame, model: Contrast) -> DataFrame:
    """Per document: doc_id and the evidence that the models' difference in log-likelihood gives."""
    # Plain arrays, since executors need not have this package to read a broadcast.
    broadcast = documents.sparkSession.sparkContext.broadcast((model.gram, model.value, model.context, model.unseen))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = Contrast(*broadcast.value), {}
        for batch in batches:
            texts = [text.translate(PLAIN).split() for text in utf8(batch.column(1))]
            if len(known) > _MAX_WORDS:
                known = {}
            new = [word for word in set().union(*texts) if word not in known]
            known.update(zip(new, model.of_words(new).tolist(), strict=True))
            rows = np.zeros((len(texts), len(EVIDENCE)))
            for row, words in zip(rows, texts, strict=True):
                if words:
                    n, each = len(words), np.fromiter(map(known.__getitem__, words), float, len(words))
                    top = np.partition(each, n - 3)[-3:] if n > 3 else each
                    row[:] = np.log(n), each.mean(), top.mean(), (each > STRONG).sum() / np.sqrt(n)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], ["doc_id", *EVIDENCE])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{name} double" for name in EVIDENCE))


def fit_curve(rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights of a logistic curve, the constant first, by Newton's method with a small ridge penalty."""
    rows = np.column_stack([np.ones(len(rows)), rows])
    weights, ridge = np.zeros(rows.shape[1]), penalty * max(len(rows), 1) * np.diag([1e-3, *[1.0] * (rows.shape[1] - 1)])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) + ridge @ weights
        weights = weights - np.linalg.solve((rows.T * (chance * (1 - chance))) @ rows + ridge, slope)
    return weights


def score_documents(documents: DataFrame, labels: DataFrame, calibration_rows: int = 50_000) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is more toxic) and predicted.

    The gram counts cover all labelled documents outside the held-out and the
    calibration fold; the curve is fitted on at most ``calibration_rows`` documents
    of the latter. The model has at most 32^5 grams whatever the corpus. Empty and
    null texts score like one without evidence; rows without an id are scored and
    never learnt from. Without labels every score is below one half.
    """
    toxic = label_per_document(labels, "toxic").withColumn("fold", fold("doc_id", FOLDS)).where(
        F.col("fold") != HELD_OUT_FOLD)
    # The labels grow with the documents, so they are joined by key at every size and never sent to all executors.
    training = documents.select("doc_id", "text").join(
        toxic.where(F.col("fold") != CALIBRATION_FOLD).hint("merge"), "doc_id")
    grams = count_grams(training).orderBy("gram").toArrow()
    weighed = stored(weigh(documents, contrast(*(column.to_numpy() for column in grams.columns))), "toxicity")
    curve_rows = (weighed.join(toxic.where(F.col("fold") == CALIBRATION_FOLD), "doc_id")
                  .orderBy(F.xxhash64("doc_id"), *EVIDENCE).limit(calibration_rows).select("label", *EVIDENCE).toPandas())
    known = curve_rows["label"].nunique() == 2
    constant, *weights = (fit_curve(curve_rows[list(EVIDENCE)].to_numpy(), curve_rows["label"].to_numpy())
                          if known else WITHOUT_LABELS)
    total = F.lit(float(constant))
    for name, weight in zip(EVIDENCE, weights, strict=True):
        total += F.col(name) * float(weight)
    scored = weighed.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
    return scored.select("doc_id", F.coalesce(fold("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document of the folder, learnt from its labels table."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
