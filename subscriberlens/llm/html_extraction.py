"""Main text of web pages by deducing the templates that the pages of a host share.

Tokens of a page are its frames (named or main elements, by their path) and its text
blocks, each in its place. Tokens that occur on the same pages of a host form an
equivalence class. A class is valid as part of the template if it holds a frame together
with texts inside it: wherever the frame is, those texts are. Classes nest as their frames
do, so a notice within an article, or one of several layouts, has a class of its own. The slots
between template texts hold what pages fill in; those of the article are the main text.
Slots for menus, footers, adverts, forms and comments are told by element and by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriberlens.llm.common import read_table
from subscriberlens.llm.html_blocks import AROUND, ARTICLE, Block, blocks

MIN_PAGES, MIN_SHARE = 5, 0.2
#: Parts into which the pages of each host are dealt, so that no task holds a whole host.
PARTS = 64


def slots(html: str | None) -> list[Block]:
    """Blocks that may be main text: those of the article, or without one all that no menu or the like holds."""
    found = [block for block in blocks(html or "") if block.area != AROUND]
    return [block for block in found if block.area == ARTICLE] or found


def _signed(value: int) -> int:
    return value - (1 << 63)


def deduce_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Template texts of each host: host, template (block tokens).

    A class counts from ``min_pages`` pages and ``min_share`` of the host's pages on. Pages with equal
    slots are copies and count as one, so a copied article is no template. Occurrence vectors are
    never gathered: each is summed up as the number of pages and a combined hash of them.
    """

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[str, int, int, int]] = []
            for host, html in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = slots(html)
                if found:
                    page = _signed(xxhash.xxh3_64_intdigest("\n".join(block.text for block in found)))
                    tokens = {(block.frame, block.token) for block in found} | {(block.frame, 0) for block in found}
                    rows += [(host, _signed(frame), _signed(token), page) for frame, token in tokens | {(0, 0)}]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)],
                                             ["host", "frame", "token", "page"])

    vectors = (pages.select("host", "html").mapInArrow(occurrences, "host string, frame long, token long, page long")
               .distinct().groupBy("host", "frame", "token")
               .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("page")).alias("vector")).where(F.col("n") >= min_pages))
    whole = F.lit(_signed(0))
    classes = (vectors.groupBy("host", "frame", "n", "vector")
               .agg(F.max(F.col("token") == whole).alias("has_frame"),
                    F.collect_list(F.when(F.col("token") != whole, F.col("token"))).alias("texts"))
               .where(F.col("has_frame") & ((F.size("texts") > 0) | (F.col("frame") == whole))))
    # The frame of the page itself is on all pages of the host, so the largest count is theirs.
    return (classes.groupBy("host").agg(F.max("n").alias("pages"), F.collect_list(F.struct("n", "texts")).alias("classes"))
            .select("host", F.flatten(F.transform(
                F.filter("classes", lambda x: x["n"] >= min_share * F.col("pages")), lambda x: x["texts"])).alias("template"))
            .where(F.size("template") > 0))


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Per page: page_id, url and text, the blocks of the main text in page order, one per line.

    Every row gets a row; null or empty html gives an empty text. A paragraph that several
    pages repeat stays, unless all pages with its frame have it. Pages without an
    article or main element keep all slots outside menus and the like. Rows without a url are one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))
    templates = deduce_templates(rows, min_pages, min_share).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)).cast("int")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True):
                fixed = set(template or ())
                texts.append("\n".join(block.text for block in slots(html) if _signed(block.token) not in fixed))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return rows.withColumn("part", part).join(templates, ["host", "part"], "left").select(
        "page_id", "url", "html", "template").mapInArrow(extract, "page_id long, url string, text string")


def run_html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the folder, with its length in characters."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
