"""Near-duplicate documents: a multi-index Hamming join of b-bit MinHash signatures.

Equal shingle sets are one class from the start, so copies cost nothing later. The
class representatives get 30-byte signatures; all pairs within a distance of 14
meet under at least one key. Candidates are confirmed on the full shingle sets in
three rounds. First each document is tried against the most popular one under each of
its keys, which in a group of edited copies is the one the others come from. Then,
only under keys where documents still belong to different components, each is tried
against the closest one, and at last every pair within the distance, unless finer signatures of
512 bytes or fingerprints of the shingles rule it out. The signatures do so for one in
30,000 pairs of exactly 80% similarity, and for most below 70%; fingerprints, which
sets of up to 1,024 shingles have, never for a pair that reaches 80%.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriberlens.llm.common import read_table, stored, utf8
from subscriberlens.llm.shingles import (
    FINE_SIZE,
    MAX_DISTANCE,
    Shingler,
    chunk_keys,
    fine_signature,
    fingerprints,
    most_shared,
    signature,
)
from subscriberlens.operators.components import connected_components

MIN_PERCENT = 80
#: Equal values of the fine signatures, four standard deviations below what 80% similarity gives.
MIN_FINE = int(FINE_SIZE * 0.8 - 4 * (FINE_SIZE * 0.8 * 0.2) ** 0.5)


def with_signatures(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit digest of the shingle set, and the signature (null if empty)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        shingler = Shingler()
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in utf8(batch.column(1)):
                found = shingler.shingles(text)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                signatures.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "digest", "signature"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, signature binary")


def contested_keys(classes: DataFrame) -> DataFrame:
    """Rows of all keys that two or more classes share: key, doc_id, n_shingles, signature, sharers.

    Keys meet with ids alone, and only the rows that stay get their signatures back.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8)
            keys = chunk_keys(signatures.reshape(len(batch), -1))
            offsets = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, keys.ravel())], ["doc_id", "keys"])

    keyed = classes.select("doc_id", "signature").mapInArrow(index, "doc_id long, keys array<long>")
    shared = (keyed.select(F.explode("keys").alias("key"), "doc_id")
              .withColumn("sharers", F.count("*").over(Window.partitionBy("key"))).where("sharers > 1"))
    return stored(shared, "shared-keys").join(classes, "doc_id").select("key", "doc_id", "n_shingles", "signature", "sharers")


def popular_partners(keys: DataFrame) -> DataFrame:
    """Pairs of each document, ``a``, and the one under each of its keys that shares keys with most others, ``b``."""
    popularity = keys.groupBy("doc_id").agg(F.sum("sharers").alias("popularity"))
    ranked = keys.select("key", "doc_id").join(popularity, "doc_id")
    most = ranked.groupBy("key").agg(F.max_by("doc_id", F.struct("popularity", "doc_id")).alias("b"))
    return ranked.select("key", F.col("doc_id").alias("a")).join(most, "key").where("a != b").select("a", "b").distinct()


def pairs_across(rows: DataFrame, nearest: bool) -> DataFrame:
    """Pairs a < b of different roots under one key, of similar size and within both signature distances.

    ``rows`` has key, doc_id, n_shingles, signature, fine (signature, then fingerprints) and root. With ``nearest``, each
    document is paired only with the closest other one under the key. Otherwise each
    pair is given once, under the first key that it shares.
    """

    def under_first_key(key: np.ndarray, signatures: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
        one, other = both = np.concatenate([np.zeros((2, 0), np.int64), *rows], axis=1)
        keys = chunk_keys(signatures[one])
        first = keys[np.arange(len(one)), (keys == chunk_keys(signatures[other])).argmax(axis=1)]
        return both[:, first == key[one]]

    def may_be_linked(one: int, other: int, size: np.ndarray, prints: list[np.ndarray]) -> bool:
        if not len(prints[one]) or not len(prints[other]):
            return True
        shared = most_shared(prints[one], size[one], prints[other])
        return 100 * shared >= MIN_PERCENT * (size[one] + size[other] - shared)

    def pairs(table: pa.Table) -> pa.RecordBatch:
        key, doc, size, root = (table.column(name).to_numpy() for name in ("key", "doc_id", "n_shingles", "root"))
        details = table.column("fine").to_pylist()
        signatures, fine = (np.frombuffer(b"".join(values), np.uint8).reshape(len(key), -1)
                            for values in (table.column("signature").to_pylist(), [x[:FINE_SIZE] for x in details]))
        prints = [np.frombuffer(x, np.uint16, offset=FINE_SIZE) if len(x) > FINE_SIZE else () for x in details]

        def linkable(rows: list[np.ndarray]) -> np.ndarray:
            both = under_first_key(key, signatures, rows)
            return doc[both[:, np.array([may_be_linked(one, other, size, prints) for one, other in both.T], bool)]]

        best, partner = np.zeros(len(key), np.int64), np.full(len(key), -1)
        found, waiting, at, step = [], [], np.arange(len(key) - 1), 1
        while len(at := at[at + step < len(key)]) and len(at := at[key[at] == key[at + step]]):
            small, large = np.minimum(size[at], size[at + step]), np.maximum(size[at], size[at + step])
            near = at[(root[at] != root[at + step]) & (100 * small >= MIN_PERCENT * large)]
            near = near[(signatures[near] != signatures[near + step]).sum(axis=1) <= MAX_DISTANCE]
            equal = (fine[near] == fine[near + step]).sum(axis=1)
            near, equal = near[equal >= MIN_FINE], equal[equal >= MIN_FINE]
            if nearest:
                for one, other in ((near, near + step), (near + step, near)):
                    closer = equal > best[one]
                    best[one[closer]], partner[one[closer]] = equal[closer], other[closer]
            else:
                waiting.append(np.stack([near, near + step]))
                if sum(x.shape[1] for x in waiting) > 100_000:
                    found.append(linkable(waiting))
                    waiting = []
            step += 1
        found.append(linkable(waiting))
        paired = np.flatnonzero(partner >= 0)
        found.append(np.stack([doc[paired], doc[partner[paired]]]))
        both = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
        return pa.RecordBatch.from_arrays([*map(pa.array, both)], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            key = batch.column("key").to_numpy()
            last = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if last or (len(key) and waiting and waiting[-1].column("key")[-1].as_py() != key[0]):
                yield pairs(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            if len(key):
                waiting.append(batch.slice(last))
        if waiting:
            yield pairs(pa.Table.from_batches(waiting))

    # The closest one is found by signatures alone, so fingerprints need not move for it.
    fine = F.substring("fine", 1, FINE_SIZE).alias("fine") if nearest else F.col("fine")
    return (rows.select("key", "doc_id", "n_shingles", "signature", fine, "root")
            .repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(compare, "a long, b long").distinct())


def shingle_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and the shingle set, as bytes, of the documents in ``wanted``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = [shingler.shingles(text).tobytes() for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(wanted, "doc_id", "left_semi")
            .mapInArrow(gather, "doc_id long, shingles binary"))


def fine_details(sets: DataFrame) -> DataFrame:
    """doc_id and fine: the fine signature of each shingle set and, behind it, the fingerprints, as bytes."""

    def condense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(1)]
            fine = [np.concatenate([fine_signature(x), fingerprints(x).view(np.uint8)]).tobytes() for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fine, pa.binary())], ["doc_id", "fine"])

    return sets.mapInArrow(condense, "doc_id long, fine binary")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets share at least 80% of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= MIN_PERCENT * (len(one) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
            .mapInArrow(compare, "a long, b long"))


def find_groups(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest id reachable over links) and kept.

    Documents without words are linked with nothing. A row without an id is its own
    component, without a component_id, and is kept. Rows that share an id are
    grouped by their own texts.
    """
    sketched = stored(with_signatures(documents), "signatures")
    classes = (sketched.where("signature is not null and doc_id is not null").groupBy("digest")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                    F.first("signature").alias("signature")))
    classes = stored(classes, "classes")
    keys = stored(contested_keys(classes.select("doc_id", "n_shingles", "signature")), "contested")
    # Texts move once; from here on only the sets of documents that share a key do.
    sets = stored(shingle_sets(documents, keys.select("doc_id").distinct()), "shingle-sets")
    links = stored(confirmed(popular_partners(keys), sets), "links")
    fine = None
    for nearest in (True, False):
        rooted = (keys.join(connected_components(links), F.col("doc_id") == F.col("node"), "left")
                  .withColumn("root", F.coalesce("root", "doc_id")))
        mixed = stored(rooted.join(rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                                   .where("low != high"), "key", "left_semi"), "mixed")
        if fine is None:  # the second round needs no others
            fine = stored(fine_details(sets.join(mixed.select("doc_id").distinct(), "doc_id", "left_semi")), "fine")
        across = stored(pairs_across(mixed.join(fine, "doc_id"), nearest), "pairs")
        links = links.unionByName(stored(confirmed(across, sets), "links"))
    roots = connected_components(links)
    component = (classes.select("digest", F.col("doc_id").alias("node")).join(roots, "node", "left")
                 .select("digest", F.coalesce("root", "node").alias("root")))
    return sketched.join(component, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("root", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents with the smallest id of their group, with all their columns; rows without an id stay."""
    dropped = find_groups(documents).where("not kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the folder."""
    return find_groups(read_table(spark, tables_dir, "documents"))
