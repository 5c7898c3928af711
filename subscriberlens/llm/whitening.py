"""Whitening of embeddings: uncorrelated components of variance one.

Entries are first rounded down to steps of 1/256. The covariance is taken over the
distinct rounded vectors, so copies of a text do not bend it, from centred values.
Spark sums it up; the small matrix is then split into eigenvectors on the driver, and
each task whitens its rows with them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriberlens.llm.common import read_table, stored
from subscriberlens.llm.spectral import eigenvectors

STEPS = 256
COMPONENTS = 4
_LARGEST = float(1 << 62)
_WIDTHS = ("<i2", "<i4", "<i8")


def _rounded(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can be used, and their entries in whole steps."""
    lengths = np.asarray(pc.fill_null(pc.list_value_length(vectors), 0))
    rows = np.flatnonzero(lengths == size)
    entries = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size) * STEPS
    usable = (np.abs(entries) < _LARGEST).all(axis=1)  # false for nan, which also stands for null
    return rows[usable], np.floor(entries[usable]).astype(np.int64)


def _packed(row: np.ndarray) -> bytes:
    """The entries in the narrowest width that holds them all."""
    return next(row.astype(width) for width in _WIDTHS if (row.astype(width) == row).all()).tobytes()


def _unpacked(column: pa.Array, size: int) -> np.ndarray:
    rows = [np.frombuffer(row, f"<i{len(row) // size}") for row in column.to_pylist()]
    return np.array(rows, np.int64).reshape(-1, size)


def _summed(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` (a fixed number of values) over all batches of the packed vectors."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                values = measure(_unpacked(batch.column(0), size))
                total = values if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.mapInArrow(add_up, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.orderBy("at").toPandas()["value"].to_numpy()


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per usable row of ``embeddings`` (vec_id, embedding) and component: the whitened value.

    Returns vec_id, component (from 1, by falling variance), n (distinct rounded vectors),
    deviation (sum over dimensions of (n * x - sum)^2, null if a long can't hold it), whitened,
    explained (share of the variance) and identity_error (largest distance of the
    whitened covariance from the identity).

    Rows are left out if the vector is null, empty, holds a null or an entry that is not
    finite (or beyond 2^54), or has another length than most vectors. Components without
    variance are left out too, so equal vectors alone give no rows. Rows that
    share an id are returned each.
    """
    embeddings = embeddings.select(F.col("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    length = (embeddings.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    if length is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    size = length["length"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = {_packed(row) for row in _rounded(batch.column(0), size)[1]}
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["x"])

    fitted = stored(embeddings.select("embedding").mapInArrow(pack, "x binary").distinct(), "distinct-vectors")
    n = fitted.count()
    if not n:
        return embeddings.sparkSession.createDataFrame([], schema)
    sums = _summed(fitted, size, lambda x: x.sum(axis=0), "long")
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(fitted, size, products, "double").reshape(size, size) / n
    values, vectors = eigenvectors(covariance)
    kept = int((values[:components] > size * np.finfo(float).eps * values[0]).sum()) if values[0] > 0 else 0
    if not kept:
        return embeddings.sparkSession.createDataFrame([], schema)
    explained = values[:kept] / np.trace(covariance)
    matrix = vectors[:, :kept] / np.sqrt(values[:kept])

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ matrix
        return white.T @ white

    error = float(np.abs(_summed(fitted, size, whitened_products, "double").reshape(kept, kept) / n - np.eye(kept)).max())
    exact_sums = [int(total) for total in sums]

    def deviations(x: np.ndarray) -> list[int | None]:
        largest = n * float(np.abs(x).max(initial=0)) + max(map(abs, exact_sums))
        if largest ** 2 * size < _LARGEST:
            return ((n * x - np.array(exact_sums)) ** 2).sum(axis=1).tolist()
        exact = ((n * x.astype(object) - np.array(exact_sums, object)) ** 2).sum(axis=1)
        return [value if value < 1 << 63 else None for value in exact]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = _rounded(batch.column(1), size)
            each = np.repeat(np.arange(len(rows)), kept)
            count = len(each)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows[each])),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(count, n)), pa.array(deviations(x), pa.int64()).take(pa.array(each)),
                pa.array(((x - mean) @ matrix).ravel()), pa.array(np.tile(explained, len(rows))),
                pa.array(np.full(count, error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return embeddings.mapInArrow(apply, schema)


def run_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first components of every embedding of the folder."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
