"""Survival curves, removal effects, funnels and sessions against plain Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from subscriberlens.plans import funnel, journeys, sequential, sessions, survival
from subscriberlens.sources.schemas import PAGEVIEWS
from subscriberlens.streaming.sessions import current_sessions, visitor_session_stream

from .conftest import assert_same_rows, tables_dir

NOON = dt.datetime(2022, 8, 1, 12, tzinfo=dt.timezone.utc)


def naive(rows):
    return sorted(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row) for row in rows)


# ---------------------------------------------------------------------------
# Survival

def test_survival_of_hand_worked_users(spark):
    takers = spark.createDataFrame([("A", f"a{i}") for i in range(5)] + [("B", f"b{i}") for i in range(3)]
                                   + [("A", "a0"), ("A", None), ("B", "never"), ("B", "late")],
                                   "trial_name string, order_user_id string")
    day = dt.date(2023, 8, 10)
    last = {"a0": 3, "a1": 3, "a2": 5, "a3": 400, "a4": 8, "b0": 5, "b1": 8, "b2": 400}
    rows = [(user, day + dt.timedelta(days=d), "Active") for user, length in last.items() for d in (0, length - 1)]
    rows += [("a0", day + dt.timedelta(days=50), "active"), ("late", dt.date(2024, 4, 1), "Active"), ("a4", day, "Active")]
    status = spark.createDataFrame(rows, "user_id string, status_date date, product_status string")
    found = survival.subscription_survival(survival.subscription_lengths(takers, status)).collect()
    assert [tuple(row)[:4] for row in sorted(found)] == [("A", 3, 5, 2), ("A", 5, 3, 1), ("A", 8, 2, 1), ("B", 5, 3, 1), ("B", 8, 2, 1)]
    assert [row.subscribed_share for row in sorted(found)] == pytest.approx([0.6, 0.4, 0.2, 2 / 3, 1 / 3])
    # Expected losses of A by day: 2 * 5/8, 2 * 3/6, 2 * 2/4; variance from the hypergeometric distribution.
    variance = 2 * 5 / 8 * 3 / 8 * 6 / 7 + 2 * 3 / 6 * 3 / 6 * 4 / 5 + 2 * 2 / 4 * 2 / 4 * 2 / 3
    wanted = math.erfc(math.sqrt((4 - (10 / 8 + 1 + 1)) ** 2 / variance / 2))
    assert {round(row.p_value, 12) for row in found} == {round(wanted, 12)}


def test_log_rank_of_groups():
    assert survival.log_rank([]) is None and survival.log_rank([("A", 3, 5, 2)]) is None
    assert survival.log_rank([("A", 3, 5, 0), ("B", 4, 5, 0)]) is None
    alike = [(group, days, 4, 2) for group in "ABC" for days in (1, 5, 9)]
    assert survival.log_rank(alike) == (pytest.approx(0), 2)
    assert survival.log_rank([*alike, ("D", 1, 400, 390), ("D", 9, 10, 0)])[0] > 50


# ---------------------------------------------------------------------------
# Journeys

def test_removal_effects_equal_chains_solved_one_by_one(spark):
    rng = random.Random(5)
    views, orders, event = [], [], 0
    for visitor in range(200):
        ts = NOON
        for _ in range(rng.randint(0, 12)):
            event += 1
            ts += dt.timedelta(minutes=rng.choice([0, 5, 50, 3000]))
            row = (event, visitor if visitor else None, ts, rng.choice(["search", "mail", "mail ", "social", " ", None]))
            views += [row] * rng.choice([1, 1, 2])
        if rng.random() < 0.4:
            orders += [(visitor, ts - dt.timedelta(minutes=rng.choice([0, 60])), rng.choice([True, None]))] * 2
    pageviews = spark.createDataFrame(views, "event_id long, visitor_id long, view_ts timestamp, traffic_source string")
    conversions = spark.createDataFrame(orders, "visitor_id long, order_ts timestamp, is_b2c boolean")

    first_order = {}
    for visitor, ts, b2c in orders:
        if b2c:
            first_order[visitor] = min(ts, first_order.get(visitor, ts))
    paths = defaultdict(list)
    for _, visitor, ts, source in sorted(set(views), key=lambda row: (row[2], row[0])):
        if visitor is not None and source and source.strip() and ts <= first_order.get(visitor, ts):
            paths[visitor].append(source)
    moves = Counter()
    for visitor, path in paths.items():
        moves.update(itertools.pairwise(["start", *path, "order" if visitor in first_order else "none"]))

    def reach(removed=None):
        chance = Counter({"order": 1.0})
        for _ in range(3000):
            chance = Counter({"order": 1.0} | {
                state: sum(n * chance[to] for (of, to), n in moves.items() if of == state and to != removed)
                / sum(n for (of, _), n in moves.items() if of == state) for state in {of for of, _ in moves}})
        return chance["start"]

    found = {row.traffic_source: row for row in journeys.order_source_removal(pageviews, conversions).collect()}
    effects = {source: 1 - reach(source) / reach() for source in {s for path in paths.values() for s in path}}
    assert {s: row.journeys for s, row in found.items()} == {s: sum(s in path for path in paths.values()) for s in effects}
    assert {s: row.removal_effect for s, row in found.items()} == pytest.approx(effects)
    assert {s: row.credit for s, row in found.items()} == pytest.approx({s: e / sum(effects.values()) for s, e in effects.items()})

    without = journeys.order_source_removal(pageviews, conversions.limit(0)).collect()
    assert without and {(row.removal_effect, row.credit) for row in without} == {(None, None)}
    assert not journeys.order_source_removal(pageviews.limit(0), conversions).count()


# ---------------------------------------------------------------------------
# Funnel

def test_funnel_equals_brute_force_on_ties_and_limits(spark):
    rng = random.Random(6)
    moments = [NOON + dt.timedelta(hours=h) for h in (0, 1, 12, 83, 84, 167, 168, 169, 252, 336, 500)]
    views = [(rng.randint(1, 60), rng.choice(moments), rng.choice(["registration", "trial", "trial ", "none", None])) for _ in range(700)]
    views += [(None, NOON, "registration")] + views[:50]
    orders = [(rng.randint(1, 60), rng.choice(moments), rng.choice([True, True, None, False])) for _ in range(80)]
    found = funnel.order_funnel(spark.createDataFrame(views, "visitor_id long, view_ts timestamp, barrier string"),
                                spark.createDataFrame(orders, "visitor_id long, order_ts timestamp, is_b2c boolean"), end="2022-08-12")
    wanted = defaultdict(lambda: (set(), set(), set()))
    for visitor, ts, barrier in views:
        if barrier != "registration" or visitor is None or ts.date() > dt.date(2022, 8, 12):
            continue
        end, day = ts + dt.timedelta(hours=168), wanted[ts.date()]
        day[0].add(visitor)
        for v, trial, b in views:
            if v == visitor and b == "trial" and ts <= trial <= end:
                day[1].add(visitor)
                if any(o == visitor and b2c and trial <= at <= end for o, at, b2c in orders):
                    day[2].add(visitor)
    assert {row.day: tuple(row)[1:] for row in found.collect()} == {day: tuple(map(len, sets)) for day, sets in wanted.items()}


# ---------------------------------------------------------------------------
# Sequential test

def test_sequential_p_value_of_ten_against_none(spark):
    rows = [("any_order", "Control", i, dt.date(2023, 8, 4)) for i in range(10)] + [("any_order", "Other", 99, dt.date(2023, 8, 4))]
    rows += [("any_order", "Variant 1", i, dt.date(2023, 8, 6)) for i in range(20, 30)]
    found = sequential.sequential_test(spark.createDataFrame(rows, "test string, variant string, visitor_id long, day date"))
    found = {(row.test, row.day.day, row.day.month): tuple(row)[2:] for row in found.collect()}
    assert found["any_order", 4, 8] == (10, 0, pytest.approx(0.0107421875))
    assert found["any_order", 4, 9] == (10, 10, pytest.approx(0.0107421875))
    assert found["trial", 4, 8] == (0, 0, 1.0) and len(found) == 64


def test_sequential_test_rarely_alarms_for_equal_variants():
    rng, alarms = random.Random(7), 0
    for _ in range(400):
        x = y = 0
        for _ in range(300):
            x, y = (x + 1, y) if rng.random() < 0.5 else (x, y + 1)
            bound = math.log(x + y + 1) + math.lgamma(x + y + 1) - math.lgamma(x + 1) - math.lgamma(y + 1) - (x + y) * math.log(2)
            if bound <= math.log(0.05):
                alarms += 1
                break
    assert alarms <= 0.05 * 400


# ---------------------------------------------------------------------------
# Sessions

def test_sessions_join_across_hours_and_split_at_pauses(spark):
    minutes = {1: [0, 30, 60, 90.1, 91], 2: [45, 45, 44], 3: [0, 31, 62], 4: list(range(0, 6000, 29))}
    rows = [(visitor, NOON + dt.timedelta(minutes=m)) for visitor, at in minutes.items() for m in at]
    found = sessions.visitor_sessions(spark.createDataFrame(rows, "visitor_id long, view_ts timestamp"))
    assert sorted((row.visitor_id, row.views) for row in found.collect()) == [
        (1, 2), (1, 3), (2, 3), (3, 1), (3, 1), (3, 1), (4, len(minutes[4]))]


def arrive(spark, landing, rows, day):
    """Files of one ingestion day, the view of each row so many minutes after noon of an earlier day."""
    views = [(event, visitor, NOON + dt.timedelta(days=day - late, minutes=minute)) for event, visitor, late, minute in rows]
    df = spark.createDataFrame(views, "event_id long, visitor_id long, view_ts timestamp")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in PAGEVIEWS if f.name not in (*df.columns, "partition_date")]
    date = (NOON + dt.timedelta(days=day)).date()
    df.select("*", *others).coalesce(1).write.mode("append").parquet(f"{landing}/pageviews/partition_date={date}")


def test_session_stream_joins_late_views_and_survives_restarts(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    rng, event, arrived = random.Random(8), 0, set()
    assert not current_sessions(spark, state).count()
    for day in range(0, 30, 3):
        for _ in range(2):
            rows = []
            for _ in range(25):
                event += 1
                rows.append((event, rng.choice([None, 1, 2, 3]), rng.choice([-1, 0, 0, 1, 8, 9]), rng.choice(range(0, 700, 10))))
            rows += rows[:5]
            copies = [row for row in rng.sample(sorted(arrived, key=str), min(5, len(arrived))) if row[4] == day]
            arrive(spark, landing, rows + [row[:4] for row in copies], day)
            arrived |= {(*row, day) for row in rows}
        found = visitor_session_stream(spark, landing, state, max_files=1)
    assert naive(found.collect()) == naive(visitor_session_stream(spark, landing, state).collect())
    wanted = []
    kept = [(v, NOON + dt.timedelta(days=day - late, minutes=m)) for _, v, late, m, day in arrived if v and 0 <= late <= 8]
    for visitor, at in itertools.groupby(sorted(kept), key=lambda row: row[0]):
        for _, ts in at:
            if wanted and wanted[-1][0] == visitor and ts - wanted[-1][2] <= dt.timedelta(minutes=30):
                wanted[-1] = (visitor, wanted[-1][1], ts, wanted[-1][3] + 1)
            else:
                wanted.append((visitor, ts, ts, 1))
    assert naive(found.collect()) == naive(wanted)


def test_given_views_make_the_same_sessions(spark):
    d = tables_dir("sf0.001")
    views = spark.read.schema(PAGEVIEWS).parquet(f"{d}/pageviews.parquet")
    late = F.datediff("partition_date", F.to_date("view_ts"))
    kept = views.filter(F.col("visitor_id").isNotNull() & late.between(0, 8)).dropDuplicates(["event_id"])
    assert_same_rows(sessions.visitor_sessions(kept), sessions.VISITOR_SESSIONS_SQL, d)
