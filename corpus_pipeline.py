"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on what the stage before it
kept. ``run`` writes each stage's result as Parquet and hands the reread table on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from subscriberlens.llm.common import read_table, stored
from subscriberlens.llm.decontamination import drop_leaks
from subscriberlens.llm.line_dedup import drop_repeated_lines
from subscriberlens.llm.near_duplicates import keep_one_of_each_group
from subscriberlens.llm.packing import pack_documents
from subscriberlens.llm.quality_classifier import keep_good_documents
from subscriberlens.llm.tokenization import read_vocabulary, tokenizer_file


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has."""
    return drop_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document with their places in training sequences."""
    return pack_documents(docs, read_vocabulary(tokenizer_file("byte_bpe_50k.json")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("line_dedup", unrepeated_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", no_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
