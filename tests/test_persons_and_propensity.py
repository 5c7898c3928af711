"""Persons from chains of shared ids, credited sources of busy visitors, and order probabilities of visits."""

from __future__ import annotations

import datetime
import math

import pytest

from subscriberlens.plans import attribution, identity, propensity
from subscriberlens.sources.tables import scan_table

from .conftest import tables_dir


def brute_force_persons(links):
    """Person and size per identifier, by merging groups one link at a time."""
    group = {}
    for link in links:
        merged = set().union(*[group.get(x, {x}) for x in link]) if link else set()
        for x in merged:
            group[x] = merged
    return {x: (min(members), len(members)) for x, members in group.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_persons_equal_merged_links(spark, folder):
    links = []
    for table, kind, column in [("pageviews", "visitor", "visitor_id"), ("conversions", "visitor", "visitor_id"),
                                ("experiment_devices", "device", "device_id")]:
        for own, user in scan_table(spark, tables_dir(folder), table).select(column, "user_id").collect():
            links.append([f"{kind}:{own}"] * (own is not None) + [f"user:{user}"] * bool(user and user.strip(" ")))
    found = identity.run_person_identity_job(spark, tables_dir(folder)).collect()
    assert {f"{r.kind}:{r.id}": (r.person_id, r.identifiers) for r in found} == brute_force_persons(links)
    assert len(found) == len({(r.kind, r.id) for r in found})


def test_long_chain_is_one_person(spark, tmp_path):
    n = 40
    views = spark.createDataFrame([(i, f"u:{i + d}") for i in range(n) for d in (0, 1)] + [(None, " "), (None, None)],
                                  "visitor_id long, user_id string")
    none = spark.createDataFrame([], "visitor_id long, user_id string")
    devices = spark.createDataFrame([("d", "")], "device_id string, user_id string")
    rows = identity.persons(views, none, devices, str(tmp_path)).collect()
    assert {(r.person_id, r.identifiers) for r in rows} == {("device:d", 1), ("user:u:0", 2 * n + 1)}
    assert {r.id for r in rows if r.kind == "user"} == {f"u:{i}" for i in range(n + 1)}


def test_sources_across_hours_and_ties(spark):
    at = lambda hour, minute: datetime.datetime(2023, 8, 4, hour, minute)
    views = spark.createDataFrame([
        (1, 7, at(1, 0), " ", "blank"), (3, 7, at(1, 5), "email", "owned"), (2, 7, at(1, 5), "search", "organic"),
        (2, 7, at(1, 5), "search", "organic"), (4, 7, at(9, 30), "social ", None), (5, 7, at(9, 31), "app", "owned"),
        (6, None, at(1, 0), "email", "owned"),
    ], "event_id long, visitor_id long, view_ts timestamp, traffic_source string, traffic_group string")
    orders = spark.createDataFrame([
        (10, 7, at(9, 30), True), (10, 7, at(9, 30), True), (11, 7, at(5, 0), True), (12, 7, at(0, 59), True),
        (13, 8, at(9, 0), True), (14, 7, at(9, 0), None), (15, 7, at(1, 0), True),
    ], "order_id long, visitor_id long, order_ts timestamp, is_b2c boolean")
    rows = attribution.order_sources(views, orders).drop("visitor_id", "order_ts").collect()
    assert sorted(map(tuple, rows)) == [
        (10, 4, "search", "social ", None), (11, 3, "search", "email", "owned"), (12, 0, None, None, None),
        (13, 0, None, None, None), (15, 1, None, None, None)]


def test_order_probabilities_beat_the_order_share(spark):
    d = tables_dir("sf0.1")
    views, orders = scan_table(spark, d, "pageviews"), scan_table(spark, d, "conversions")
    scores = {r.visit_id: r.order_probability for r in propensity.run_paywall_propensity_job(spark, d).collect()}
    buyers = {r[0] for r in orders.filter("is_b2c").select("conversion_visit_id").distinct().collect()}
    days = views.groupBy("visit_id").agg({"view_day": "min"}).filter("min(view_day) >= '2023-08-04'").collect()
    assert {r.visit_id for r in days} == set(scores)
    share = len(buyers & set(scores)) / len(scores)
    loss = -sum(math.log(p if v in buyers else 1 - p) for v, p in scores.items()) / len(scores)
    assert loss <= 0.99 * -(share * math.log(share) + (1 - share) * math.log(1 - share))


def test_without_earlier_orders_all_visits_score_alike(spark, tmp_path):
    views = scan_table(spark, tables_dir("sf0.001"), "pageviews")
    orders = scan_table(spark, tables_dir("sf0.001"), "conversions").limit(0)
    scores = propensity.order_probabilities(views, orders, str(tmp_path))
    assert scores.select("order_probability").distinct().count() == 1
    assert 0 < scores.first().order_probability < 0.01
