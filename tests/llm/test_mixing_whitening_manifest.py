"""Source mixes, whitened embeddings and dataset manifests against plain Python versions, on built rows."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriberlens.llm import merkle, source_mixing, whitening
from subscriberlens.llm.common import stored
from subscriberlens.llm.running_totals import with_running_total
from subscriberlens.llm.spectral import eigenvectors


def test_running_total_equals_a_loop(spark):
    rng = random.Random(0)
    rows = [(rng.choice([None, 1, 2, 3]), i, rng.randint(0, 9)) for i in range(500)]
    df = stored(spark.createDataFrame(rows, "a int, b int, _value long"), "rows")
    found = {row.b: row.total for row in with_running_total(df, ["a", "b"], "_value", "total").collect()}
    total = 0
    for _, b, value in sorted(rows, key=lambda row: (row[0] or 0, row[1])):
        assert found[b] == total
        total += value
    assert len(found) == 500 and not with_running_total(df.where("a = 9"), ["a"], "_value", "total").count()


# ---------------------------------------------------------------------------
# Source mixes

def water_fill(sizes, weights, share, most):
    """Split by weight, cut at the limits and share the excess again until nobody is above."""
    target, full = {}, set()
    while len(full) < len(sizes):
        left = share * sum(sizes.values()) - sum(most * sizes[name] for name in full)
        open_weight = sum(weights[name] for name in sizes if name not in full)
        target = {name: most * size if name in full else left * weights[name] / open_weight for name, size in sizes.items()}
        above = {name for name in sizes if name not in full and target[name] > most * sizes[name]}
        if not above:
            break
        full |= above
    return {name: min(target[name], most * size) for name, size in sizes.items()}


@pytest.mark.parametrize("seed", range(6))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    names = ["", "B", "a", "é", "\U0001f600", "￿", None][:rng.randint(1, 7)]
    sizes = {name: rng.choice([0, 1, 10, 50, 1000]) for name in names}
    in_order = sorted(names, key=lambda name: (name is None, (name or "").encode()))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(in_order)}
    found = source_mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    wanted = water_fill(sizes, weights, 1.5, 2)
    assert {row.source: pytest.approx(row.target, rel=1e-12) for row in found.collect()} == wanted


def sized(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, weight double").select(
        "*", F.coalesce(F.regexp_count("text", F.lit(source_mixing.WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("draw"))


def test_mix_meets_its_targets_and_prefers_good_documents(spark):
    rng = random.Random(1)
    rows = [(None, "a", "no id", 1.0), (1, "a", None, 1.0), (2, None, "", None), (3, "c", " \n  x\t", -1.0), (4, "b", "twice", 1.0),
            (4, "b", "twice", 1.0)]
    rows += [(i, rng.choice(["a", "a", "b", None]), " ".join("word" for _ in range(rng.choice([0, 3, 20, 200]))),
              0.9 if i % 2 else 0.1) for i in range(10, 1500)]
    documents = stored(sized(spark, rows), "documents")
    plan = source_mixing.plan_mix(documents)
    found = plan.collect()
    assert len(found) == len(rows)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, source_mixing.plan_mix(documents).collect()), key=str)
    by_source, cut = {}, {}
    for row in found:
        assert 0 <= row.taken <= 2 * row.size
        by_source[row.source_size, row.target] = by_source.get((row.source_size, row.target), 0) + row.taken
        if row.size and row.taken % row.size:
            cut[row.source_size] = cut.get(row.source_size, 0) + 1
    assert all(abs(taken - target) <= 0.5 for (_, target), taken in by_source.items())
    assert all(count == 1 for count in cut.values())
    once = [row for row in source_mixing.plan_mix(documents, share=0.4).collect() if row.size and (row.doc_id or 0) >= 10]
    share = [np.mean([row.taken > 0 for row in once if row.doc_id % 2 == odd]) for odd in (0, 1)]
    assert share[1] > 1.5 * share[0] > 0


def test_mixed_texts_hold_the_planned_words(spark):
    texts = {1: "one two  three", 2: "\nfour\tfive ", 3: "six", 4: "seven eight", 5: None}
    documents = spark.createDataFrame([(i, text, "e") for i, text in texts.items()], "doc_id long, text string, epoch string")
    plan = spark.createDataFrame([(1, 3, 2), (2, 2, 4), (3, 1, 0), (4, 2, 3), (5, 0, 0)], "doc_id long, size long, taken long")
    found = source_mixing.mixed_documents(documents, plan).select("doc_id", "epoch", "text").collect()
    assert sorted(map(tuple, found)) == [(1, 0, "one two"), (2, 0, texts[2]), (2, 1, texts[2]), (4, 0, texts[4]), (4, 1, "seven")]


# ---------------------------------------------------------------------------
# Whitening

@pytest.mark.parametrize("values", [[1.0], [3, 3, 3], [5, 1, 0, 0], [1e6, 1, 1e-6], [2, 2, 1, 1, 1, -4], list(range(40)),
                                    [4, 2, 2, 0], np.geomspace(1, 1e-12, 30)])
def test_eigenvectors_of_known_matrices(values):
    values = np.sort(np.asarray(values, float))[::-1]
    q = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values), len(values))))[0]
    matrix = q * values @ q.T
    found, vectors = eigenvectors(matrix)
    scale = np.abs(values).max() * len(values)
    assert np.abs(found - values).max() <= 1e-14 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() <= 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-14 * scale


def ordered(values):
    """The values in order, with the sign that makes the one farthest from zero positive."""
    return np.sort(values * np.sign(values[np.argmax(np.abs(values))]))


def test_whitening_equals_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 6)) * [5, 3, 2, 1, 0.5, 0.1]
    rows = [(i, row.tolist()) for i, row in enumerate(base)] + [(7, base[3].tolist()), (None, base[4].tolist())]
    bad = [(100, None), (101, []), (102, [1.0] * 5), (103, [1.0] * 5 + [None]), (104, [1.0] * 5 + [math.nan]),
           (105, [1.0] * 5 + [math.inf])]
    df = spark.createDataFrame([(*row, "x") for row in rows + bad], "vec_id long, embedding array<double>, n string")
    found = whitening.whiten(df, components=3).toPandas()
    x = np.floor(256 * np.array([row[1] for row in rows])).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    white = (x - sums / n) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(found) == 3 * len(rows) and (found["n"] == n).all() and found["identity_error"].max() < 1e-12
    assert found["vec_id"].isna().sum() == 3
    for component, part in found.groupby("component"):
        wanted, got = white[:, component - 1], part["whitened"].to_numpy()
        assert np.allclose(ordered(got), ordered(wanted), atol=1e-10)
        assert np.allclose(part["explained"], values[::-1][component - 1] / values.sum())
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert sorted(found.loc[found["component"] == 1, "deviation"]) == sorted(deviation)


def test_whitening_without_variance_or_rows_is_empty(spark):
    schema = "vec_id long, embedding array<float>"
    assert not whitening.whiten(spark.createDataFrame([], schema)).count()
    assert not whitening.whiten(spark.createDataFrame([(1, None), (2, [None])], schema)).count()
    assert not whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).count()
    large = spark.createDataFrame([(1, [1e12, 0.0]), (2, [0.0, 0.0]), (3, [1.0, 1.0])], schema)
    assert {row.deviation for row in whitening.whiten(large).where("vec_id = 1").collect()} == {None}


# ---------------------------------------------------------------------------
# Manifests

def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves, fanout):
    """The top node, and each leaf's siblings level by level."""
    nodes, proofs, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for proof, place in zip(proofs, at, strict=True):
            start = place - place % fanout
            proof.append((nodes[start:place], nodes[place + 1:start + fanout]))
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
        at = [place // fanout for place in at]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout,partition_leaves", [(8, 4096), (8, 10), (2, 3), (3, 1)])
def test_manifest_equals_plain_trees(spark, fanout, partition_leaves):
    groups = {None: 3, "": 1, "B": 65, "a": 10, "é": 9, "z": 64, "\U0001f600": 2, "y": 8, "x": 1, "w": 1}
    rows = [(i, group, digest(f"{group} {i}"), "extra") for group, size in groups.items() for i in range(size)]
    rows.append((None, "a", digest("no id"), None))
    df = spark.createDataFrame(random.Random(3).sample(rows, len(rows)), "doc_id long, lang string, digest string, block string")
    manifest = merkle.build_manifest(df, "lang", "doc_id", fanout)
    subroots, proofs = [], []
    for group in sorted(groups, key=lambda name: (name is not None, (name or "").encode())):
        leaves = [row[2] for row in sorted((row for row in rows if row[1] == group), key=lambda row: -1 if row[0] is None else row[0])]
        top, own = plain_tree(leaves, fanout)
        subroots.append(top)
        proofs.append((leaves, own))
    root, upper = plain_tree(subroots, fanout)
    wanted = {leaf: (top, [("".join(a), "".join(b)) for a, b in proof + above])
              for (leaves, own), top, above in zip(proofs, subroots, upper, strict=True) for leaf, proof in zip(leaves, own, strict=True)}
    found = merkle.prove(manifest, partition_leaves, fanout).withColumn(
        "folded", merkle.folded_root(F.col("digest"), F.col("proof"))).collect()
    assert manifest.root == root and len(found) == len(rows)
    for row in found:
        assert (row.subroot, [tuple(level) for level in row.proof]) == wanted[row.digest]
        assert row.folded == root


def test_manifest_of_one_row_and_of_none(spark):
    rows = spark.createDataFrame([(1, "en", digest("1"))], "doc_id long, lang string, digest string")
    one = merkle.prove(merkle.build_manifest(rows, "lang", "doc_id")).first()
    assert (one.subroot, one.proof) == (digest("1"), [])
    none = merkle.build_manifest(rows.where("doc_id > 1"), "lang", "doc_id")
    assert none.root is None and not merkle.prove(none).count()


def test_missing_nodes_are_the_fewest(spark):
    spans = spark.createDataFrame([(first, last, 70) for first in range(0, 70, 7) for last in range(first, 70, 9)],
                                  "first long, last long, size long")
    found = {}
    for row in merkle.missing_nodes(spans).collect():
        found.setdefault((row.first, row.last), set()).add((row.level, row.at))
    for first, last in {(row.first, row.last) for row in spans.collect()}:
        known, needed, size, level = set(range(first, last + 1)), set(), 70, 0
        while size > 1:
            for node in known:
                run = range(node - node % 8, min(node - node % 8 + 8, size))
                needed |= {(level, other) for other in run if other not in known}
            known, size, level = {node // 8 for node in known}, -(-size // 8), level + 1
        assert found.get((first, last), set()) == needed


def test_record_digest_tells_values_apart(spark):
    df = spark.createDataFrame([(1, "é", None), (1, None, "é"), (None, "-", "1:1")], "a int, b string, c string")
    found = [row[0] for row in df.select(merkle.record_digest(*map(F.col, df.columns))).collect()]
    assert found == [digest("1:12:é-"), digest("1:1-2:é"), digest("-1:-3:1:1")]
