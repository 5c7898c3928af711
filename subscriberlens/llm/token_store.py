"""Token ids of a corpus on disk: Huffman-coded blocks in document order.

A store is a folder with three Parquet tables, written by Spark so that a failed
task leaves nothing behind:

* ``codes``: each id that occurs, its count and its code length. The canonical code follows from it.
* ``blocks``: consecutive documents with their ids packed into one payload, the bit
  offset of every 128th id, and the number of ids before the block in its part.
* ``parts``: the number of ids before each part. Parts are ranges of doc_id.

Blocks can be read and decoded on their own, in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriberlens.llm.common import new_folder, read_table, stored
from subscriberlens.llm.huffman import code_lengths, codebook, pack, unpack
from subscriberlens.llm.tokenization import read_vocabulary, task_encoder, tokenizer_file

LONGEST_CODE = 18
BLOCK_TOKENS = 1 << 18
_BLOCK = ("part int, start long, first_doc long, doc_ids array<long>, n_tokens array<int>, checkpoints binary, "
          "payload binary")


def tokenize(documents: DataFrame, vocabulary: str, end_id: int, spaces_dropped: bool = True) -> DataFrame:
    """Per document: doc_id and its ids with ``end_id`` appended, compressed; a null text is empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, press = task_encoder(vocabulary, spaces_dropped), zstandard.ZstdCompressor(1)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                coded = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                ids = [press.compress(np.append(x, np.array(end_id, x.dtype)).astype(encoder.id_type).tobytes())
                       for x in coded]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()),
                     pa.array([encoder.id_type.itemsize] * len(ids), pa.int32())], ["doc_id", "ids", "width"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary, width int")


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    open_up = zstandard.ZstdDecompressor()
    return [np.frombuffer(open_up.decompress(ids), f"<u{width}")
            for ids, width in zip(batch.column("ids").to_pylist(), batch.column("width").to_pylist(), strict=True)]


def count_ids(tokens: DataFrame) -> DataFrame:
    """How often each id occurs in all documents: id, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.concatenate([np.zeros(0, np.uint32), *_ids(batch)]).astype(np.int64))
            total, found = (total, found) if len(total) >= len(found) else (found, total)
            total[:len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    return tokens.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_store(tokens: DataFrame, path: str, longest_code: int = LONGEST_CODE, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write the rows of ``tokenize`` as a store at ``path``, in ascending doc_id order.

    ``tokens`` is read twice, so pass a stored table. Rows without an id come
    first and rows with equal ids stand together. The code table has at most one
    row per vocabulary entry and is the only thing the driver holds.
    """
    spark = tokens.sparkSession
    counts = count_ids(tokens).orderBy("id").toPandas()
    ids, lengths = counts["id"].to_numpy(), code_lengths(counts["n"].to_numpy(), longest_code)
    counts["length"] = lengths.astype("int32")
    spark.createDataFrame(counts, "id long, n long, length int").coalesce(1).write.parquet(f"{path}/codes")
    code = codebook(ids, lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, docs, waiting, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            payload, checkpoints = pack(np.concatenate(waiting), code)
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "first_doc": docs[0], "doc_ids": docs, "n_tokens": [len(x) for x in waiting],
                "checkpoints": checkpoints.tobytes(), "payload": payload}], _ARROW_BLOCK)

        for batch in batches:
            for doc, ids_of_doc in zip(batch.column("doc_id").to_pylist(), _ids(batch), strict=True):
                docs.append(doc)
                waiting.append(ids_of_doc)
                size += len(ids_of_doc)
                if size >= block_tokens:
                    yield block()
                    start, docs, waiting, size = start + size, [], [], 0
        if docs:
            yield block()

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    (tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("ids"))
     .mapInArrow(encode, _BLOCK).write.parquet(f"{path}/blocks"))
    in_order = Window.orderBy(F.col("first_doc").asc_nulls_first(), "part")
    (spark.read.parquet(f"{path}/blocks").select("part", "first_doc", F.aggregate("n_tokens", F.lit(0).cast("long"),
                                                                                  lambda a, b: a + b).alias("n"))
     .groupBy("part").agg(F.min("first_doc").alias("first_doc"), F.sum("n").alias("n"))
     .select("part", (F.sum("n").over(in_order) - F.col("n")).alias("part_start"))
     .write.parquet(f"{path}/parts"))


_ARROW_BLOCK = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("first_doc", pa.int64()),
                          ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())),
                          ("checkpoints", pa.binary()), ("payload", pa.binary())])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    code = codebook(codes["id"].to_numpy(), codes["length"].to_numpy())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                n_tokens = np.array(block["n_tokens"], np.int64)
                ends = np.cumsum(n_tokens)
                raw = unpack(block["payload"], np.frombuffer(block["checkpoints"], np.uint32), int(ends[-1]), code).tobytes()
                starts = ends - n_tokens
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["start"] + block["part_start"]),
                     pa.array(n_tokens),
                     pa.array([raw[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/parts"), "part")
    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def run_token_store(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Tokenise all documents, write them as a store, and return a digest of each document read back."""
    vocabulary = read_vocabulary(vocabulary_file or tokenizer_file("word_bpe_49k.json"))
    path = new_folder(spark, "token-store")
    write_store(stored(tokenize(read_table(spark, tables_dir, "documents"), vocabulary, end_id), "token-ids"), path)
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
