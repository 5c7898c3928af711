"""Merkle manifest of a dataset, with a proof for every row.

Rows are hashed to leaves. The leaves of each group (such as a language) form a tree in
which up to eight neighbours share a parent, and the groups' top nodes form the top
tree, whose root stands for the whole dataset. A row's proof is the list of its
siblings on the way up: with it and the root, anyone can check the row alone.

Proofs are made per partition of neighbouring leaves. A partition first lists the
nodes that all of its proofs need and that its own leaves do not determine (an
octopus proof), fetches each of them once, derives the nodes in between by
itself, and spreads the result to single proofs.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriberlens.llm.common import read_table, stored
from subscriberlens.llm.running_totals import with_running_total

FANOUT = 8
PARTITION_LEAVES = FANOUT ** 4
TOP = 0
RECORD = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """``trees``: one row per group with tree (from 1), its number, and size, its leaves.
    ``leaves``: each row's columns as the struct row, with tree, at (place in the tree), size and digest.
    ``nodes``: every node's tree, level (0: leaves), at, size (nodes of that level) and digest.
    ``root``: digest of the whole dataset, None if it is empty.
    """

    trees: DataFrame
    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and its text; null as a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _grow(leaves: DataFrame, widest: int, fanout: int) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, at, size, digest); ``widest`` is the largest size."""
    levels = [leaves.select("tree", F.lit(0).alias("level"), "at", "size", "digest")]
    while widest > 1:
        run = F.array_sort(F.collect_list(F.struct("at", "digest")))
        parents = (levels[-1].where("size > 1")
                   .groupBy("tree", (F.col("level") + 1).alias("level"), F.floor(F.col("at") / fanout).alias("at"),
                            F.ceil(F.col("size") / fanout).alias("size"))
                   .agg(F.sha2(F.array_join(F.transform(run, lambda node: node.digest), ""), 256).alias("digest")))
        levels.append(stored(parents, "merkle-nodes"))
        widest = -(-widest // fanout)
    return reduce(DataFrame.unionByName, levels)


def build_manifest(rows: DataFrame, group: str, order: str, fanout: int = FANOUT) -> Manifest:
    """The trees over ``rows``, which hold the columns ``group`` and ``order``, digest and any others.

    Groups stand in ascending order, null first, and so do the rows of a group; rows
    with an equal ``order`` follow their digests. Only a group's lone leaf is its top node
    itself; a node left over at the end of a level gets a parent of its own.
    """
    rows = stored(rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"),
                              "digest"), "merkle-rows")
    by_group = Window.orderBy(F.col("group").asc_nulls_first())
    trees = stored(rows.groupBy("group").agg(F.count("*").alias("size")).select(
        F.col("group").alias("of_group"), "size", F.row_number().over(by_group).cast("long").alias("tree"),
        (F.sum("size").over(by_group) - F.col("size")).alias("start")), "merkle-trees")
    numbered = rows.join(trees, F.col("group").eqNullSafe(F.col("of_group"))).withColumn("one", F.lit(1))
    leaves = with_running_total(numbered, ["tree", "order", "digest"], "one", "place").select(
        "row", "tree", (F.col("place") - F.col("start")).alias("at"), "size", "digest")
    groups, widest = trees.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    nodes = _grow(leaves, widest, fanout)
    tops = nodes.where("size = 1").select(F.lit(TOP).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"),
                                          F.lit(groups).cast("long").alias("size"), "digest")
    top_nodes = _grow(stored(tops, "merkle-tops"), groups, fanout)
    root = top_nodes.where("size = 1").first()
    return Manifest(trees.select("tree", "size"), leaves, nodes.unionByName(top_nodes), root and root["digest"])


def missing_nodes(spans: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The fewest nodes that complete the proofs of neighbouring leaves.

    ``spans`` has a tree, the places ``first`` and ``last`` of its leaves, the tree's ``size``
    and any other columns. On each level, the parents of the span's nodes have other
    children only left of its first and right of its last node. Adds level and at.
    """
    levels = F.sequence(F.lit(0), F.floor(F.log2("size") / log2(fanout)).cast("int") + 1)
    width = F.pow(F.lit(float(fanout)), F.col("level")).cast("long")
    first, last, size = (F.floor(F.col("first") / width), F.floor(F.col("last") / width), F.ceil(F.col("size") / width))

    def places(start: Column, end: Column) -> Column:
        return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<bigint>"))

    left = places(first - first % fanout, first - 1)
    right = places(last + 1, F.least(last - last % fanout + fanout, size) - 1)
    return (spans.withColumn("level", F.explode(levels)).where(size > 1)
            .withColumn("at", F.explode(F.concat(left, right))))


def _climb(digests: list[str], first: int, size: int, fetched: dict[tuple[int, int], str], fanout: int):
    """Per level: each node's siblings before and after it, joined, and the place of the first of these nodes.

    Ends with the tree's top node.
    """
    levels, level = [], 0
    while size > 1:
        last = first + len(digests) - 1
        start, end = first - first % fanout, min(last - last % fanout + fanout, size)
        run = ([fetched[level, at] for at in range(start, first)] + digests
               + [fetched[level, at] for at in range(last + 1, end)])
        before, after, parents = [], [], []
        for at in range(0, len(run), fanout):
            joined = "".join(run[at:at + fanout])
            parents.append(sha256(joined.encode()).hexdigest())
            before += [joined[:end] for end in range(0, len(joined), 64)]
            after += [joined[end:] for end in range(64, len(joined) + 64, 64)]
        own = slice(first - start, last + 1 - start)
        levels.append((before[own], after[own], first))
        digests, first, size, level = parents, start // fanout, -(-size // fanout), level + 1
    return levels, digests[0]


def prove(manifest: Manifest, partition_leaves: int = PARTITION_LEAVES, fanout: int = FANOUT) -> DataFrame:
    """The manifest's leaves with ``proof`` and ``subroot``, the top node of their tree.

    A proof has one entry per level, up to the root: the digests of the siblings before
    and after the row's own node, each joined to one text.
    """
    nodes, leaves = manifest.nodes, manifest.leaves
    top_size = manifest.trees.count()
    blocks = manifest.trees.withColumn("block", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("size") - 1) / partition_leaves))))
    first = F.col("block") * partition_leaves
    own = blocks.select("tree", "block", F.col("tree").alias("of"), first.alias("first"),
                        (F.least(first + partition_leaves, "size") - 1).alias("last"), "size")
    top = blocks.select("tree", "block", F.lit(TOP).cast("long").alias("of"), (F.col("tree") - 1).alias("first"),
                        (F.col("tree") - 1).alias("last"), F.lit(top_size).cast("long").alias("size"))
    needed = missing_nodes(own.unionByName(top), fanout).select("tree", "block", "of", "level", "at")
    fetched = needed.join(nodes.select(F.col("tree").alias("of"), "level", "at", "digest"), ["of", "level", "at"]).select(
        F.col("tree").alias("for_tree"), F.col("block").alias("for_block"), F.col("of").alias("in_tree"), "level",
        F.col("at").alias("place"), F.col("digest").alias("sibling"))
    schema = leaves.withColumns({"subroot": F.lit(""), "proof": F.lit(None).cast(PROOF)}).schema

    def expand(own_leaves: pa.Table, found: pa.Table) -> pa.Table:
        own_leaves = own_leaves.drop_columns("block").sort_by("at").combine_chunks()
        count, siblings = len(own_leaves), ({}, {})
        columns = [found[name].to_pylist() for name in ("in_tree", "level", "place", "sibling")]
        for in_tree, level, at, digest in zip(*columns, strict=True):
            siblings[in_tree == TOP][level, at] = digest
        if not count:
            return pa.table({name: [] for name in schema.names})
        place, size, tree = (own_leaves[name][0].as_py() for name in ("at", "size", "tree"))
        inner, subroot = _climb(own_leaves["digest"].to_pylist(), place, size, siblings[0], fanout)
        outer, _ = _climb([subroot], tree - 1, top_size, siblings[1], fanout)
        places, before, after = np.arange(place, place + count), [], []
        for level, (left, right, start) in enumerate(inner):
            ancestors = pa.array(places // fanout ** level - start)
            before.append(pa.array(left, pa.string()).take(ancestors))
            after.append(pa.array(right, pa.string()).take(ancestors))
        for left, right, _ in outer:
            before.append(pa.array(left * count, pa.string()))
            after.append(pa.array(right * count, pa.string()))
        height = len(before)
        by_leaf = pa.array(np.arange(height * count).reshape(height, count).T.ravel())
        entries = pa.StructArray.from_arrays(
            [pa.concat_arrays(side or [pa.array([], pa.string())]).take(by_leaf) for side in (before, after)],
            ["before", "after"])
        proof = pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * height), entries)
        return own_leaves.append_column("subroot", pa.array([subroot] * count)).append_column("proof", proof)

    blocked = leaves.withColumn("block", F.floor(F.col("at") / partition_leaves))
    return (blocked.groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "for_block"))
            .applyInArrow(expand, schema))


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.before, level.after)), ""), 256)


def run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root, proof and check of every document of the folder, one third of them tampered with.

    The tampered copies (chosen by a checksum of the id) have A to Z in lower case;
    ``verified`` tells which documents still lead to the manifest's root.
    """
    documents = read_table(spark, tables_dir, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    others = [F.col(name) for name in RECORD[:-1]]
    manifest = build_manifest(documents.select(
        "doc_id", "lang", record_digest(*others, F.col("text")).alias("digest"),
        F.when(tampered, record_digest(*others, lowered)).alias("tampered")), "lang", "doc_id")
    return prove(manifest).select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).cast("string").alias("root"),
        proof_digest(F.col("proof")).alias("proof_sha256"),
        folded_root(F.coalesce("row.tampered", "digest"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
