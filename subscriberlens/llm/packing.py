"""Packing tokenised documents into training sequences of fixed length with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriberlens.llm.common import read_table, stored
from subscriberlens.llm.packing_plan import look_up, plan
from subscriberlens.llm.tokenization import read_vocabulary, task_encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
_PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, part int, nth long")


def cut_documents(documents: DataFrame, vocabulary: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` ids: the ids of each document, then ``end_id``.

    A document that fits is one piece. A longer one is cut into full pieces behind
    a first piece that takes the remainder. A null text is empty, so its only id is
    ``end_id``. ``nth`` numbers the pieces of one length within the task ``part``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = task_encoder(vocabulary, False), TaskContext.get().partitionId(), np.zeros(capacity + 1, int)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                block, rows = batch.slice(at, 1000), []
                coded = encoder.encode([text or "" for text in block.column(1).to_pylist()])
                for doc_id, ids in zip(block.column(0).to_pylist(), coded, strict=True):
                    ids = np.append(ids, np.array(end_id, ids.dtype)).astype("<u4")
                    bounds = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                    for piece, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                        raw = ids[a:b].tobytes()
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(raw), raw, part, seen[b - a]))
                        seen[b - a] += 1
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(columns, _TYPES, strict=True)], _NAMES)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)


_NAMES = [column.split()[0] for column in _PIECES.split(", ")]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to stored pieces; the pieces of a sequence leave no gap.

    The driver holds one count per length and a plan of at most some thousand
    patterns. Pieces are numbered within their length from the counts of each
    task, so no length is gathered in one place.
    """
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    rows = plan(histogram)
    names = [name for name in pieces.columns if name not in ("part", "nth")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(name).to_numpy() for name in ("length", "rank"))
            found = look_up(rows, lengths, ranks) if len(batch) else (lengths, ranks)
            kept = [name for name in batch.schema.names if name != "rank"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, found)],
                                             [*kept, "sequence_id", "offset"])

    ranked = pieces.join(first, ["length", "part"]).select(*names, (F.col("first") + F.col("nth")).alias("rank"))
    schema = ", ".join(f"{name} {kind}" for name, kind in ranked.drop("rank").dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS,
                   with_ids: bool = True) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset, and the ids if wanted.

    Every row of ``documents`` is packed, also without an id or with a repeated one.
    Ids are little-endian unsigned 32-bit integers.
    """
    pieces = cut_documents(documents, vocabulary, end_id, capacity)
    return pack_pieces(stored(pieces if with_ids else pieces.drop("ids"), "pieces"), capacity)


def run_packing(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Place of every piece of every document of the folder, with a digest of its ids."""
    vocabulary = read_vocabulary(vocabulary_file or tokenizer_file("byte_bpe_50k.json"))
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary, with_ids=False)
