"""Finding benchmark items in training documents.

Every passage of every document is a query against a BM25 index of the items, with
bounds per block of items that skip most of the work. Retrieved items are then
compared word by word: the passage must hold the item's question and its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriberlens.llm.bm25 import ItemIndex, plain_words
from subscriberlens.llm.common import read_table, utf8

SHINGLE_WORDS = 5


def question_and_answer(text: bytes) -> list[list[bytes]]:
    """Words of an item's question and of its answer, which is its last sentence; one sentence is both."""
    words = plain_words(text)
    last = [part for part in re.split(rb"(?<=[.?!])\s+", text) if plain_words(part)][-1:]
    answer = plain_words(last[0]) if last else []
    return [words[:len(words) - len(answer)] or words, answer]


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Distinct runs of five words; fewer words are one run."""
    return {tuple(words[i:i + SHINGLE_WORDS]) for i in range(max(len(words) - SHINGLE_WORDS + 1, 1))}


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the part's shingles that the passage holds."""
    wanted, n = shingles(part), min(SHINGLE_WORDS, len(part))
    return len(wanted & {tuple(passage[i:i + n]) for i in range(len(passage) - n + 1)}) / len(wanted)


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_score: float = 0.6, min_overlap: float = 0.8,
               group_items: int = 20_000) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: doc_id, item_id, score, question_overlap, answer_overlap.

    ``score`` is the best share of the item's BM25 weight that a passage has. A
    passage is twice as long as the longest item, and passages overlap by half, so
    no item is cut. The index is sent to the executors; a benchmark of more
    than ``group_items`` items is searched in several passes of that size. Null and empty
    texts match nothing; a document row without an id is reported without one.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", F.col("text").cast("string"))
    groups = max(-(-items.count() // group_items), 1)
    found = None
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text").collect()
        leaks = _search(documents, [(row[0], row[1].encode()) for row in rows], min_score, min_overlap)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _search(documents: DataFrame, items: list[tuple[int, bytes]], min_score: float, min_overlap: float) -> DataFrame:
    items = [(item_id, text) for item_id, text in items if plain_words(text)]
    texts = [plain_words(text) for _, text in items]
    parts = [question_and_answer(text) for _, text in items]
    half = max(map(len, texts), default=1)
    # Plain values, since executors need not have this package to read a broadcast.
    state = documents.sparkSession.sparkContext.broadcast(vars(ItemIndex(texts)))

    def leaks_of(words: list[bytes], index: ItemIndex) -> dict[int, tuple[float, float, float]]:
        best: dict[int, tuple[float, float, float]] = {}
        blocks, hits = index.search(set(words), min_score)
        for start in range(0, max(len(words) - half, 1), half) if hits else ():
            passage = words[start:start + 2 * half]
            for item, score in index.search(set(passage), min_score, blocks)[1].items():
                overlaps = [overlap(part, passage) for part in parts[item]]
                if min(overlaps) >= min_overlap:
                    best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (score, *overlaps))
        return best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex.from_state(state.value)
        for batch in batches:
            rows = [(doc_id, items[item][0], *values)
                    for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True)
                    for item, values in leaks_of(plain_words(text), index).items()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)],
                                             ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows without an id stay."""
    return documents.join(find_leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(
        documents.columns)


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document of the folder."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
