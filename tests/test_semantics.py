"""Worked cases on small rows built here, including odd ones (NULL keys,
ties, repeated rows), checked against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subscriberlens.functions.expressions import (count_distinct_with_null, if_else_strict, lower_median,
                                                  percent_label, recode, round_half_even, round_half_up)
from subscriberlens.functions.stats import welch_t_test
from subscriberlens.operators.ordering import global_ntile, global_positions
from subscriberlens.operators.quantiles import lower_medians
from subscriberlens.operators import relational as R
from subscriberlens.plans import contracts as B
from subscriberlens.plans import experiment as X
from subscriberlens.plans import recognition as G
from subscriberlens.plans import renewal as N


def day(d: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2023, 8, d, hour, tzinfo=dt.timezone.utc)


def test_distinct_counts_with_and_without_null(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 7), (1, None)], "g int, x int")
    row = df.groupBy("g").agg(F.count_distinct("x").alias("sql"), count_distinct_with_null("x").alias("r")).first()
    assert (row.sql, row.r) == (2, 3)


def test_strict_if_else_and_case(spark):
    df = spark.createDataFrame([(None,), (True,), (False,)], "c boolean")
    rows = df.select(F.when(F.col("c"), 1).otherwise(0).alias("sql"),
                     if_else_strict(F.col("c"), F.lit(1), F.lit(0)).alias("r")).collect()
    assert [(r.sql, r.r) for r in rows] == [(0, None), (1, 1), (0, 0)]


def test_rounding_and_labels(spark):
    row = spark.range(1).select(round_half_up(F.lit(12.5)).alias("up"), round_half_even(F.lit(12.5)).alias("even"),
                                percent_label(F.lit(45.0)).alias("a"), percent_label(F.lit(33.3)).alias("b")).first()
    assert (row.up, row.even, row.a, row.b) == (13.0, 12.0, "45%", "33.3%")


def test_recode_keeps_null(spark):
    df = spark.createDataFrame([("a",), ("z",), (None,)], "k string")
    out = [r[0] for r in df.select(recode("k", {"a": "A"}, "other")).collect()]
    assert out == ["A", "other", None]


@pytest.mark.parametrize("exact", [True, False])
def test_lower_median(spark, exact):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0), (1, None), (2, None)], "g int, x double")
    got = dict(df.groupBy("g").agg(lower_median("x", exact).alias("m")).collect())
    assert got == {1: 2.0, 2: None}


def test_lower_median_sketch_rank_error(spark):
    df = spark.range(0, 5000).select((F.col("id") % 4999).cast("double").alias("x"))
    exact = df.agg(lower_median("x", True)).first()[0]
    approx = df.agg(lower_median("x", False)).first()[0]
    assert abs(exact - approx) <= 0.01 * 5000


def _brute_lower_median(values):
    vals = sorted(v for v in values if v is not None)
    return vals[(len(vals) + 1) // 2 - 1] if vals else None


def test_lower_medians_match_brute_force(spark):
    # Groups with ties, repeated rows, NULL values, a NULL key, a column that is
    # NULL throughout one group, and a group with only NULL values.
    rows = [("a", 1.0, 5.0), ("a", 2.0, 5.0), ("a", 3.0, None), ("a", 10.0, 1.0), ("a", 10.0, 1.0),
            ("b", 4.0, None), ("b", 4.0, None), ("b", 4.0, None),
            (None, 7.0, 2.0), (None, -1.0, 9.0),
            ("c", None, None)]
    rows += [("d", float(i % 7), float((i * 13) % 11)) for i in range(101)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r.g: (r.mx, r.my) for r in lower_medians(df, ["g"], ["x", "y"], ["mx", "my"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        xs, ys = [r[1] for r in rows if r[0] == g], [r[2] for r in rows if r[0] == g]
        if any(v is not None for v in xs + ys):
            want[g] = (_brute_lower_median(xs), _brute_lower_median(ys))
    assert got == want
    spark_exact = dict(df.groupBy("g").agg(lower_median("x", True).alias("m")).collect())
    assert {g: m[0] for g, m in got.items()} == {g: m for g, m in spark_exact.items() if g in got}


def test_welch_worked_example(spark):
    rows = [("A", float(x)) for x in [1, 0, 0, 0, 0]] + [("B", float(x)) for x in [1, 1, 1, 0]]
    r = welch_t_test(spark.createDataFrame(rows, "g string, x double"), "x", "g").first()
    assert r.status == "ok" and (r.group_first, r.group_second) == ("A", "B")
    assert r.t == pytest.approx(-1.717911, abs=1e-6)
    assert r.df == pytest.approx(6.172583, abs=1e-6)
    assert r.p_value == pytest.approx(0.135232, abs=1e-6)
    assert r.p_value_2dp == 0.14


def test_welch_interval_uses_t_quantile(spark):
    # Two groups of five with equal variance give df = 8, whose 0.975 quantile is 2.306004.
    rows = [("A", float(x)) for x in [0, 2, 4, 6, 8]] + [("B", float(x)) for x in [1, 3, 5, 7, 9]]
    r = welch_t_test(spark.createDataFrame(rows, "g string, x double"), "x", "g").first()
    assert r.df == pytest.approx(8.0) and r.t == pytest.approx(-0.5)
    assert r.ci_low == pytest.approx(-1 - 2.306004 * 2, abs=1e-5)
    assert r.ci_high == pytest.approx(-1 + 2.306004 * 2, abs=1e-5)


def test_welch_swapped_groups_negate_t(spark):
    rows = [("B", float(x)) for x in [1, 0, 0, 0, 0]] + [("A", float(x)) for x in [1, 1, 1, 0]]
    r = welch_t_test(spark.createDataFrame(rows, "g string, x double"), "x", "g").first()
    assert r.t == pytest.approx(1.717911, abs=1e-6) and r.p_value == pytest.approx(0.135232, abs=1e-6)


def test_welch_invalid_inputs(spark):
    one_group = spark.createDataFrame([("A", 1.0), ("A", 0.0)], "g string, x double")
    assert welch_t_test(one_group, "x", "g").first().status == "invalid"
    single = spark.createDataFrame([("A", 1.0), ("B", 0.0), ("B", 1.0)], "g string, x double")
    r = welch_t_test(single, "x", "g").first()
    assert r.status == "invalid" and r.p_value is None
    constant = spark.createDataFrame([("A", 1.0), ("A", 1.0), ("B", 1.0), ("B", 1.0)], "g string, x double")
    assert welch_t_test(constant, "x", "g").first().status == "invalid"


def test_tiles_43_rows_in_20(spark):
    df = spark.createDataFrame([(i, float(i % 7) if i % 11 else None) for i in range(43)], "id int, m double")
    tiles = global_ntile(df, 20, "m", name="t")
    sizes = dict(tiles.groupBy("t").count().collect())
    assert sizes == {t: (3 if t <= 3 else 2) for t in range(1, 21)}
    rows = sorted(tiles.collect(), key=lambda r: r.t)
    keys = [(-1.0 if r.m is None else r.m) for r in rows]
    assert keys == sorted(keys)  # NULL first, tiles never decrease along the order


def test_tiles_fewer_rows_than_tiles_and_duplicates(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "m double")
    assert sorted(r.t for r in global_ntile(df, 20, "m", name="t").collect()) == [1, 2, 3]


def test_positions_with_a_hot_key(spark):
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, F.lit(5.0)).otherwise(F.col("id").cast("double"))
                                     .alias("m"))
    pos = global_positions(df, "m", "p", ranges=8, salts=4)
    got = pos.select("p", "m").collect()
    assert sorted(r.p for r in got) == list(range(1, 3001))
    ordered = [r.m for r in sorted(got, key=lambda r: r.p)]
    assert ordered == sorted(ordered)


# --- experiment readout: the nine-visitor case --------------------------------

VIEWS = [  # visitor, view day, variant
    (1, 1, "A"), (2, 1, "A"), (3, 3, "A"), (4, 1, "A"), (4, 2, "B"), (5, 1, "B"), (6, 1, "B"),
    (7, 1, "B"), (7, 5, "A"), (8, 1, "B"), (8, 2, "B"), (9, 2, "A")]
ORDERS = [  # visitor, order day, arrangement, product
    (1, 2, "B2C Trial", "Premium Digital"), (3, 2, "B2C Trial", "Premium Digital"),
    (5, 1, "B2C Subscription", "Standard Digital"), (7, 3, "B2C Trial", "Standard Digital"),
    (8, 4, "B2C Trial", "Premium Digital")]


@pytest.fixture()
def experiment_frames(spark):
    pv = spark.createDataFrame(
        [(100 + i, 100 + i, day(d), day(d).date(), v, v * 10 + d, "anonymous", "trial", "2023-08-01")
         for i, (v, d, _) in enumerate(VIEWS)],
        "event_id long, root_event_id long, view_ts timestamp, view_day date, visitor_id long, visit_id long, "
        "cohort string, barrier string, pd string").withColumn("partition_date", F.to_date("pd")).drop("pd")
    ex = spark.createDataFrame([(100 + i, "camp", var, day(d)) for i, (_, d, var) in enumerate(VIEWS)],
                               "root_event_id long, campaign string, variant string, decision_ts timestamp") \
        .withColumn("partition_date", F.to_date(F.lit("2023-08-02")))
    cv = spark.createDataFrame(
        [(v, f"u{v}", day(d), True, "Digital", arr, prod, "offer") for v, d, arr, prod in ORDERS],
        "visitor_id long, user_id string, order_ts timestamp, is_b2c boolean, product_type string, "
        "arrangement_type string, product_name string, offer_id string")
    exposed = X.exposed_views(pv, ex, "camp", "2023-08-01", "2023-08-10")
    return exposed, cv


def test_clean_views_plan_equals_definition(experiment_frames):
    exposed, cv = experiment_frames
    direct = X.drop_contaminated(X.attribute_conversions(exposed, cv))
    planned = X.clean_views(exposed, cv)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, planned.collect()))


def test_variant_summary_worked_case(experiment_frames):
    exposed, cv = experiment_frames
    clean = X.clean_views(exposed, cv)
    got = {r.variant: (r.visitors, r.events, r.conversions, r.conversion_rate)
           for r in X.variant_summary(clean).collect()}
    assert got == {"A": (3, 3, 2, 66.7), "B": (4, 5, 4, 100.0)}
    plain = {r.variant: (r.conversions, r.conversion_rate) for r in X.variant_summary(clean, count_null=False).collect()}
    assert plain == {"A": (1, 33.3), "B": (3, 75.0)}


def test_outcomes_worked_case(experiment_frames):
    exposed, cv = experiment_frames
    out = X.conversion_outcomes(X.clean_views(exposed, cv)).collect()
    trial = sorted((r.variant, r.visitor_id, r.outcome) for r in out if r.test == "trial")
    assert trial == [("A", 1, 1), ("A", 2, None), ("A", 9, None),
                     ("B", 5, 0), ("B", 6, None), ("B", 7, 1), ("B", 8, 1)]
    any_order = sorted((r.variant, r.visitor_id, r.outcome) for r in out if r.test == "any_order")
    assert [o for _, _, o in any_order] == [1, 0, 0, 1, 0, 1, 1]


def test_visitor_counts_and_first_touch(spark, experiment_frames):
    exposed, cv = experiment_frames
    counts = {r.visitor_id: (r.views, r.variants, r.contaminated) for r in X.visitor_variant_counts(exposed).collect()}
    assert counts[4] == (2, 2, True) and counts[8] == (2, 1, False)
    cohorts = X.first_touch_cohorts(X.first_views_by_cohort(X.clean_views(exposed, cv))).collect()
    assert {(r.variant, r.cohort): r.visitors for r in cohorts} == {("A", "anonymous"): 3, ("B", "anonymous"): 4}


# --- trial renewal: four users ------------------------------------------------

def test_renewal_worked_case(spark):
    rows = [("V", "u1", "2023-09-01", "B2C Trial"), ("V", "u1", "2023-10-01", "B2C Trial Conversion"),
            ("V", "u2", "2023-09-01", "B2C Trial"),
            ("V", "u3", "2023-09-01", "B2C Trial"), ("V", "u3", "2023-09-05", "B2C Trial"),
            ("V", "u3", "2023-10-01", "B2C Trial Conversion"),
            ("V", "u4", "2023-09-01", "B2C Subscription"),
            ("V", "u4", "2023-09-01", "B2C Subscription")]
    history = spark.createDataFrame(rows, "variant string, user_id string, d string, arrangement_type string") \
        .withColumn("product_start", F.to_date("d")).drop("d")
    tr = N.trial_transitions(history)
    got = {r.user_id: (r.next_product, r.trial_count) for r in tr.collect()}
    assert got == {"u1": ("B2C Trial Conversion", 1), "u2": ("No Conversion", 1), "u3": ("B2C Trial", 2)}
    dist = N.renewal_distribution(tr).collect()
    assert sorted(r.perc_conversion for r in dist) == [33.3, 33.3, 33.3]
    assert len(N.top_renewal_outcomes(N.renewal_distribution(tr), 2).collect()) == 3
    trials = spark.createDataFrame([("V", 1, u, "o", "Premium Monthly") for u in ["u1", "u2", "u3"]],
                                   "variant string, visitor_id long, order_user_id string, offer_id string, "
                                   "trial_name string")
    by_offer = N.renewal_by_offer(tr, trials).collect()
    assert [(r.users, r.trials, r.perc_renewal) for r in by_offer] == [(1, 3, 33.0)]
    matrix = N.renewal_matrix(tr, trials).first()
    assert (matrix.b2c_trial_conversion_rate, matrix.no_conversion_rate) == (33.0, 33.0)


def test_trial_on_equal_start_sorts_first(spark):
    rows = [("V", "u", "2023-09-01", "B2C Subscription"), ("V", "u", "2023-09-01", "B2C Trial")]
    history = spark.createDataFrame(rows, "variant string, user_id string, d string, arrangement_type string") \
        .withColumn("product_start", F.to_date("d")).drop("d")
    assert N.trial_transitions(history).first().next_product == "B2C Subscription"


# --- recognition ----------------------------------------------------------------

def test_recognition_multiplicity_and_blank_ids(spark):
    devices = spark.createDataFrame([("C", "d1", "web", "u1"), ("C", "d2", "web", ""), ("C", "d3", "app", None)],
                                    "variant string, device_id string, device_type string, user_id string")
    msgs = spark.createDataFrame(
        [(1, "d1", "Cookie banner v3", "view"), (2, "d1", "cookie-consent-eu", "accept_all"),
         (3, "d2", "Cookie banner v3", "Accept_All"), (4, "d3", "newsletter", "accept_all")],
        "message_id long, device_id string, message string, action string") \
        .withColumn("message_ts", F.lit(day(10))).withColumn("partition_date", F.to_date(F.lit("2022-12-10")))
    prefs = spark.createDataFrame(
        # made-up consent rows for the test: a conflicting cookie status and a blank-id row
        [("u1", "Cookies", "Disabled"), ("u1", "Cookies", "Disabled"), ("u1", "Email Marketing", "Enabled"),
         ("", "Cookies", "Enabled")], "user_id string, permission string, status string") \
        .withColumn("month_start", F.to_date(F.lit("2023-01-01")))
    status = spark.createDataFrame(
        [("u1", "registered", "Media", "Editor", "Chief"), ("", "", "n/a", "Other", "Other")],
        "user_id string, primary_cohort string, industry string, responsibility string, position string") \
        .withColumn("status_date", F.to_date(F.lit("2023-01-04")))
    chain = G.recognition_chain(devices, msgs, prefs, status)
    out = G.recognise_users(chain).collect()
    d1 = sorted(r.user_recognised for r in out if r.device_id == "d1")
    assert d1 == ["Recognised", "Unrecognised"]  # named banner shown + another accepted: two rows
    d2 = [r for r in out if r.device_id == "d2"]
    assert len(d2) == 1 and d2[0].cookie_consent == "not_consented_to_cookies" and d2[0].primary_cohort == "anonymous"
    d3 = [r for r in out if r.device_id == "d3"]
    assert len(d3) == 1 and d3[0].banner_action is None
    points = {r.device_id: r.demo_data_points for r in out}
    assert points == {"d1": 3, "d2": 1, "d3": 0}


def test_profile_placeholders(spark):
    df = spark.createDataFrame([("Other", "x", "Other"), (" Unknown", "NOT SPECIFIED", "b")],
                               "industry string, responsibility string, position string")
    got = [r.demo_data_points for r in G.profile_completeness(df).collect()]
    assert got == [2, 2]


# --- contracts ----------------------------------------------------------------

def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def test_contract_cohort_rules(spark):
    subs = spark.createDataFrame([
        (1, "a1", "Acme", "CORE-1", "New Business", _ts("2020-07-01"), _ts("2020-08-15"), "Digital Licence", "Education", "Direct"),
        (2, "a1", "Acme", "STD-2", "Renewal", _ts("2021-07-01"), _ts("2022-07-01"), "Print", "Corporate", "Direct"),
        (3, "a2", "Beta", "Trial-3", "New Business", _ts("2020-07-01"), None, "Digital Licence", None, "Direct"),
        (4, "a3", "Gam", "CORE-4", "New Business", _ts("2020-07-01"), _ts("2021-07-01"), "Digital Licence", None, "Direct"),
        (5, "a3", "Gam", "CORE-5", "New Business", _ts("2020-07-01"), _ts("2021-07-01"), "Digital Licence", None, "Direct"),
        (6, "", "Blank", "CORE-6", "New Business", _ts("2020-07-01"), _ts("2021-07-01"), "Digital Licence", None, "Direct"),
        (7, "", "Blank", "X-7", "New Business", _ts("2020-05-01"), _ts("2021-07-01"), "Digital Licence", None, "Agency")],
        "subscription_key long, account_id string, account_name string, contract_id string, business_type string, "
        "start_ts timestamp, end_ts timestamp, licence_solution string, client_type string, customer_category string") \
        .withColumn("status", F.lit("Active")).withColumn("licence_type", F.lit("Site"))
    metrics = spark.createDataFrame([(k, 5, 5, 5, a, 5, 5) for k, a in [(1, 5), (1, 5), (1, 7), (2, 1), (3, 1), (4, 1),
                                                                        (5, 1), (6, 1), (7, 1)]],
                                    "subscription_key long, core_readers long, licensed_readers long, "
                                    "assigned_readers long, active_readers long, engaged_readers long, "
                                    "actual_core_readers long")
    excluded = B.excluded_accounts(subs, "Agency", "2020-04-01")
    assert [r.account_id for r in excluded.collect()] == [""]
    base = B.contract_base(subs, metrics, excluded)
    rows = {r.contract_id: r for r in base.collect()}
    assert rows["CORE-1"].active_readers == 12 and rows["CORE-1"].month_duration == 2
    assert rows["CORE-1"].is_education == "Education" and rows["Trial-3"].is_education == "no-Education"
    assert rows["Trial-3"].month_duration is None and rows["Trial-3"].contract_type == "Trial"
    assert "CORE-6" in rows  # a blank agency account id is not excluded
    seq = B.contract_sequence(subs, base)
    assert {(r.account_id, r.contract_id, r.rank_number) for r in seq.collect() if r.account_id == "a1"} == \
        {("a1", "CORE-1", 1), ("a1", "STD-2", 2)}
    seats = spark.createDataFrame([(1, 10), (1, 10), (3, 11), (4, 12), (6, 13)], "subscription_key long, user_key long")
    users = spark.createDataFrame([(10, "x", _ts("2019-01-01")), (11, "y", None), (12, "z", None), (13, "w", None)],
                                  "user_key long, user_id string, registered_ts timestamp")
    cohort = B.first_contract_cohort(base, seq, B.concurrent_contracts(base, seq), subs, seats, users)
    got = {r.contract_id: r.next_actions for r in cohort.collect()}
    # a3 has two contracts sharing the earliest start and is left out; a blank account with an earlier
    # contract ranks CORE-6 second.
    assert got == {"CORE-1": "renewed", "Trial-3": "cancelled"}


def test_daily_rank_counts_observed_days(spark):
    cohort = spark.createDataFrame([("c", "u", _ts("2020-07-01"), _ts("2021-08-31"), _ts("2020-07-02"))],
                                   "contract_id string, user_id string, start_ts timestamp, end_ts timestamp, "
                                   "registered_ts timestamp")
    for c in B.CONTRACT_KEYS:
        if c not in cohort.columns:
            cohort = cohort.withColumn(c, F.lit(None).cast("string"))
    days = [dt.date(2020, 7, 1) + dt.timedelta(days=i) for i in [0, 1, 9]] + \
           [dt.date(2020, 7, 20) + dt.timedelta(days=i) for i in range(363)]
    status = spark.createDataFrame([("u", d, "B2B", 1, d, _ts("2021-01-01"), True, 1.0, 1.0, 1.0, 1.0, 1.0)
                                    for d in days],
                                   "user_id string, status_date date, segment string, visitor_id long, "
                                   "product_start date, last_visit_ts timestamp, is_engaged boolean, rfv_score double, "
                                   "onsite_volume double, onsite_frequency double, email_volume double, "
                                   "email_frequency double")
    joined = B.engagement_days(cohort, status)
    curve = B.daily_engagement_curve(joined).collect()
    assert len(curve) == 365
    ranks = {r.status_date: r.rank_day for r in curve}
    assert [ranks[d] for d in days[:3]] == [1, 2, 3]
    # registration day itself is out of the contract summary but in the daily curve
    summary = B.contract_engagement(joined).first()
    assert summary.count_users == 1
    assert joined.filter(~F.col("after_registration")).count() == 2


# --- primitives -------------------------------------------------------------------

def test_join_primitives(spark):
    left = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "c", 30)], "k int, v string, ts int")
    right = spark.createDataFrame([(1, "x", 5), (1, "y", 15), (2, "z", 25)], "k int, v string, ts int")
    suffixed = R.join_with_suffixes(left, right, ["k"], "inner")
    assert set(suffixed.columns) == {"k", "v_x", "ts_x", "v_y", "ts_y"}
    after = R.join_after(left.alias("l"), right.alias("r"), "k", "ts", "ts")
    assert sorted((r[0], r[1]) for r in after.select(F.col("l.k"), F.col("r.v")).collect()
                  if r[0] is not None) == [(1, "y"), (2, "z")]
    flagged = {r.k: r.has for r in R.exists_flag(left, right, ["k"], "has").collect()}
    assert flagged == {1: True, 2: True, None: False}
    guarded = R.guarded_left_join(left, right.select("k", F.col("v").alias("rv")), ["k"], F.col("rv") != "x")
    assert sorted((r.k or 0, r.rv or "") for r in guarded.collect()) == [(0, ""), (1, "y"), (2, "z")]
    assert R.anti_join(left, right, ["k"]).count() == 1
    assert R.semi_join(left, right, ["k"]).count() == 2
    assert R.null_safe_semi_join(left, spark.createDataFrame([(None,)], "k int"), ["k"]).count() == 1


def test_reshaping_primitives(spark):
    df = spark.createDataFrame([("A", "x", 1.0), ("A", "y", None), ("B", "x", 2.0)], "g string, n string, v double")
    wide = {r.g: (r.x, r.y, r.z) for r in R.pivot_wider(df, ["g"], "n", "v", ["x", "y", "z"]).collect()}
    assert wide == {"A": (1.0, None, None), "B": (2.0, None, None)}
    summed = {r.g: r.v for r in R.sum_all(df.drop("n"), ["g"]).collect()}
    assert summed == {"A": 1.0, "B": 2.0}
    nulls = spark.createDataFrame([("A", None)], "g string, v double")
    assert R.sum_all(nulls, ["g"]).first().v == 0
    top = R.top_n_with_ties(spark.createDataFrame([("g", 3), ("g", 2), ("g", 2), ("g", 1)], "g string, v int"),
                            ["g"], "v", 2)
    assert sorted(r.v for r in top.collect()) == [2, 2, 3]
    first = R.first_per_group(spark.createDataFrame([("g", None, "a"), ("g", 2, "b"), ("h", None, "c")],
                                                    "g string, d int, c string"), ["g"], ["d"])
    assert [(r.g, r.c) for r in first.collect()] == [("g", "b")]
    limited = R.limit_by_rank(spark.createDataFrame([("g", d) for d in [1, 1, 2, 3]], "g string, d int"),
                              ["g"], ["d"], 2)
    assert sorted(r.d for r in limited.collect()) == [1, 1, 2]
    share = {r.k: r.p for r in R.share_of_total(spark.createDataFrame([("a", 1), ("b", 3)], "k string, n long"),
                                                "n", "p").collect()}
    assert share == {"a": 25.0, "b": 75.0}
    attached = R.attach_group_count_distinct(
        spark.createDataFrame([(None, 1), (None, None), ("g", 2)], "g string, x int"), ["g"], "x", "n")
    assert sorted((r.g or "", r.n) for r in attached.collect()) == [("", 2), ("", 2), ("g", 1)]
    assert R.select_columns(df, ["g", "g", "v"]).columns == ["g", "v"]


def test_sample_ratio_check_against_brute_force(spark):
    import math

    rows = [(v, "A") for v in range(60)] + [(v, "B") for v in range(100, 140)] + [(None, "B")]
    clean = spark.createDataFrame(rows, "visitor_id long, variant string")
    r = X.sample_ratio_check(clean).first()
    counts = [60, 41]
    n = sum(counts)
    chi = sum((c - n / 2) ** 2 / (n / 2) for c in counts)
    assert (r.groups, r.units, r.df, r.status) == (2, n, 1, "ok")
    assert r.chi_square == pytest.approx(chi)
    assert r.p_value == pytest.approx(math.erfc(math.sqrt(chi / 2)), rel=1e-9)
    assert X.sample_ratio_check(clean.filter("variant = 'A'")).first().status == "invalid"
