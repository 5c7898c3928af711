"""Helpers shared by the text operations."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriberlens.session import output_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A location under the shared folder that no other run uses."""
    return output_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps start from the files, so a lost executor costs no earlier work
    and a table with several readers is computed once.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id: str | Column, folds: int) -> Column:
    """Stable fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def label_per_document(labels: DataFrame, label: str) -> DataFrame:
    """One 0/1 label per document id; rows without id or label are left out.

    An id that is labelled more than once takes its largest label.
    """
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))


def utf8(column: pa.Array) -> list[bytes]:
    """The values of an Arrow string column as UTF-8 bytes; null becomes empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]
