"""Properties over generated rows: tiles, exact medians, distinct counts and
the one-variant check do not depend on row order or partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from subscriberlens.functions.expressions import count_distinct_with_null
from subscriberlens.operators.ordering import global_ntile
from subscriberlens.operators.quantiles import lower_medians
from subscriberlens.plans import experiment as X

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 5))),
                min_size=1, max_size=60))
def test_exact_medians_equal_brute_force(spark, rows):
    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in rows], "g string, v double")
    got = {r.g: r.v for r in lower_medians(df.repartition(3), ["g"], ["v"]).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        values = sorted(v for h, v in rows if h == g and v is not None)
        if values:
            want[g] = float(values[(len(values) + 1) // 2 - 1])
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=70), st.integers(1, 25))
def test_tiles_have_equal_counts_in_key_order(spark, keys, n):
    df = spark.createDataFrame([(i, None if k is None else float(k)) for i, k in enumerate(keys)], "id int, m double")
    rows = global_ntile(df.repartition(3), n, "m", name="t", ranges=4, salts=3).collect()
    total = len(keys)
    sizes = {}
    for r in rows:
        sizes[r.t] = sizes.get(r.t, 0) + 1
    tiles = min(n, total)
    expected = {t: total // n + (1 if t <= total % n else 0) for t in range(1, tiles + 1)}
    assert sizes == expected
    # Tiles never decrease along the key order (NULL first): every key of a tile is at most every key
    # of a later tile.
    lowest, highest = {}, {}
    for r in rows:
        k = -1.0 if r.m is None else r.m
        lowest[r.t] = min(lowest.get(r.t, k), k)
        highest[r.t] = max(highest.get(r.t, k), k)
    for t in range(1, tiles):
        assert highest[t] <= lowest[t + 1]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 4))), min_size=1, max_size=40))
def test_null_counting_distinct_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "g int, x int")
    got = dict(df.repartition(4).groupBy("g").agg(count_distinct_with_null("x")).collect())
    want = {}
    for g, x in pairs:
        want.setdefault(g, set()).add(x)
    assert got == {g: len(v) for g, v in want.items()}


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["A", "B"])), min_size=1,
                max_size=40), st.integers(1, 5))
def test_one_variant_check_is_idempotent_and_partition_free(spark, rows, parts):
    df = spark.createDataFrame(rows, "visitor_id long, variant string")
    once = X.drop_contaminated(df.repartition(parts))
    twice = X.drop_contaminated(once)
    a = sorted(map(tuple, once.collect()), key=repr)
    assert a == sorted(map(tuple, twice.collect()), key=repr)
    assert a == sorted(map(tuple, X.drop_contaminated(df.coalesce(1)).collect()), key=repr)
    variants = {}
    for v, var in rows:
        variants.setdefault(v, set()).add(var)
    assert a == sorted([r for r in rows if len(variants[r[0]]) == 1], key=repr)


def test_readouts_do_not_depend_on_partitioning(spark):
    from subscriberlens.sources.tables import scan_table

    from .conftest import tables_dir

    d = tables_dir("odd")
    pv, ex, cv = (scan_table(spark, d, n) for n in ("pageviews", "exposures", "conversions"))
    base = X.variant_summary(X.clean_views(X.exposed_views(pv, ex), cv)).collect()
    shuffled = X.variant_summary(X.clean_views(X.exposed_views(pv.repartition(7), ex.repartition(3)),
                                               cv.repartition(5))).collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, shuffled))


def test_recognition_never_loses_a_device(spark):
    from subscriberlens.plans import recognition
    from subscriberlens.sources.tables import scan_table

    from .conftest import tables_dir

    d = tables_dir("odd")
    devices = scan_table(spark, d, "experiment_devices").select("variant", "device_id", "device_type",
                                                                "user_id").distinct()
    out = recognition.run_user_recognition(spark, d).select("variant", "device_id", "device_type",
                                                            "user_id").distinct()
    assert devices.exceptAll(out).count() == 0 and out.exceptAll(devices).count() == 0
