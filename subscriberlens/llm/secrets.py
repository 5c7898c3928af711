"""Secrets in documents: three fixed patterns, and strings that compression cannot explain.

The fixed patterns are assignments to password-like names, access key ids and long
hexadecimal strings. Beyond them, a value next to a sensitive word is measured by
what it adds to the zstandard-compressed size of its surroundings, with a
dictionary of identifiers primed from the whole corpus. Names, paths and repeated
values cost a few bytes; a random credential costs nearly its full length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriberlens.llm.common import read_table, stored, utf8

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
KINDS = ("assign", "access", "hex")
#: Words before a value on its line that make it worth measuring.
SENSITIVE = re.compile(rb"auth|bearer|credential|private|key|pwd|session|signature|passw|secret|token", re.IGNORECASE)
SENSITIVE_BYTES = 60
#: 16 or more characters that do not name what follows them.
VALUE = re.compile(rb"""(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:==?(?![A-Za-z0-9+/_=-]))?+(?!["']?\x20*=)""")
LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Parts of ordinary names in code, known to the dictionary whatever the corpus.
NAME_PARTS = (
    "access account action address admin application archive auth backup base block branch bucket buffer build "
    "button cache callback category channel class client cluster code column command comment common component config "
    "connection console container content context controller cookie count create current custom data database date default "
    "delete device directory document domain download element email encoding environment error event "
    "example export field file filter format function global group handler header history home host http "
    "identifier image import index info input interface internal intl invoice item java json language "
    "library license link list local location logger main manager master message method model module name network node "
    "number object option order output package page parameter parent password path payment permission platform private "
    "process product profile project property provider public query queue record region release remote report request resource "
    "response result role root script search secret server service session setting share source status "
    "string system table target template test text time title token type update user value version view window").split()
#: Blank space ahead of what is measured. Without it, zstandard stores short inputs as they are.
LEAD, LEVEL = b" " * 400, 12
_IS_HEX = np.zeros(256, bool)
_IS_HEX[np.frombuffer(b"0123456789abcdef", np.uint8)] = True


def _may_hold_hex(text: bytes) -> bool:
    """False if no run of 24 hexadecimal digits is possible: it would cover eight successive third characters."""
    hit = _IS_HEX[np.frombuffer(text, np.uint8)[::3]]
    for step in (1, 2, 4):
        hit = hit[:-step] & hit[step:]
    return bool(hit.any())


def base_spans(text: bytes, lower: bytes) -> list[tuple[int, int, int]]:
    """Start, kind (index in KINDS) and end of each match of the fixed patterns, in bytes, in order."""
    spans = []
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if _may_hold_hex(text):
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def candidates(text: bytes, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Values of letters for the most part behind a sensitive word on their line, clear of the spans already taken."""
    found, reach, place = [], 0, 0
    for match in VALUE.finditer(text):
        start, end = match.span()
        while place < len(taken) and taken[place][0] < end:
            reach, place = max(reach, taken[place][2]), place + 1
        before = text[max(start - SENSITIVE_BYTES, 0):start].rpartition(b"\n")[2]
        if reach <= start and SENSITIVE.search(before) and 2 * len(match[0].translate(None, LETTERS)) <= end - start:
            found.append((start, end))
    return found


def code_points(text: bytes, places: set[int]) -> dict[int, int]:
    """The number of characters before each of some places in a UTF-8 text."""
    found, at, total = {}, 0, 0
    for place in sorted(places):
        total += len(text[at:place].decode("utf-8", "replace"))
        found[place], at = total, place
    return found


def scan(documents: DataFrame, context_bytes: int = 50) -> DataFrame:
    """One pass over the texts: doc_id, base spans, and candidates with what surrounds them.

    Positions count code points. A null text is empty.
    """
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    candidate = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.binary()), ("around", pa.binary())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, maybe = [], []
            for text in utf8(batch.column(1)):
                base = base_spans(text, text.lower())
                near = candidates(text, base)
                points = code_points(text, {x for start, _, end in base for x in (start, end)} | {x for pair in near for x in pair})
                spans.append([{"start": points[a], "kind": kind, "end": points[b]} for a, kind, b in base])
                maybe.append([{"start": points[a], "end": points[b], "value": text[a:b],
                               "around": text[max(a - context_bytes, 0):a] + b" " + text[b:b + context_bytes]}
                              for a, b in near])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, pa.list_(span)), pa.array(maybe, pa.list_(candidate))],
                ["doc_id", "base", "candidates"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, base array<struct<start:long,kind:int,end:long>>, "
              "candidates array<struct<start:long,end:long,value:binary,around:binary>>")


def identifier_dictionary(documents: DataFrame, size: int = 1 << 16, min_share: float = 1e-4) -> bytes:
    """Ordinary parts of names, then the words that most documents hold, alone or in identifiers, most common last, up to ``size`` bytes.

    Only words that a share of ``min_share`` of the documents hold are ranked, so few reach the driver.
    Words of one document and letters of mixed case are left out, or secrets would explain themselves.
    """
    words = documents.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.col("text").cast("string"), F.lit("[A-Z]?[a-z]{3,64}"), F.lit(0)))).alias("word"))
    least = max(2, min_share * documents.count())
    rows = words.groupBy("word").count().where(F.col("count") >= least).orderBy(F.desc("count"), "word").limit(size // 5).collect()
    found, total = [], len(" ".join(NAME_PARTS)) + 1
    for row in rows:
        total += len(row["word"]) + 1
        if total > size:
            break
        found.append(row["word"])
    return f"{'_'.join(NAME_PARTS)} {' '.join(reversed(found))}".encode()


def find_secrets(documents: DataFrame, novelty: float = 0.9) -> DataFrame:
    """Per document: doc_id and ``spans``, an array of start, kind and end in order of start.

    Kinds are those of the fixed patterns and ``novel``: a candidate that adds at
    least ``novelty`` compressed bytes per character. Every row of ``documents``
    gets a row; without secrets its array is empty.
    """
    scanned = stored(scan(documents), "secrets")
    dictionary = identifier_dictionary(documents)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.precompute_compress(level=LEVEL)
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=primed)
        for batch in batches:
            novel = [[{"start": x["start"], "kind": len(KINDS), "end": x["end"]} for x in row or []
                      if len(press.compress(LEAD + x["around"] + x["value"])) - len(press.compress(LEAD + x["around"]))
                      >= novelty * len(x["value"])] for row in batch.column("candidates").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("base"), pa.array(novel, batch.column("base").type)],
                ["doc_id", "base", "novel"])

    span = "array<struct<start:long,kind:int,end:long>>"
    kinds = F.array(*map(F.lit, (*KINDS, "novel")))
    return scanned.mapInArrow(measure, f"doc_id long, base {span}, novel {span}").select("doc_id", F.transform(
        F.array_sort(F.concat("base", "novel")),
        lambda x: F.struct(x["start"].alias("start"), F.get(kinds, x["kind"]).alias("kind"), x["end"].alias("end"))
    ).alias("spans"))


def run_secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each fixed pattern, a digest of their spans, and all spans, for every document of the folder."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda x: x["kind"] != "novel")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id", *map(number, KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
