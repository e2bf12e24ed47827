"""Recent history, robot screening, bid planning and landing delays on small made-up rows."""

import json
import math
import random
from datetime import date

import numpy as np
import pytest

from clickcast.operators.bidding import priced_requests, spend_budget
from clickcast.operators.history import recent_history
from clickcast.operators.robots import improbable_clickers, tail_below, without_users
from clickcast.plans.ingest import landing_delays
from clickcast.plans.traffic import plan_bids
from clickcast.sources.tables import read_table

REQUEST = "impid string, bidFloor double, timestamp bigint, os string"


def test_history_counts_the_window_before_each_event(spark):
    random.seed(5)
    past = [(random.choice(["a", "b", None]), random.choice([*range(40), None]), random.random() < 0.3) for _ in range(400)]
    events = [(i, random.choice(["a", "b", "new", None]), random.choice([*range(50), None])) for i in range(300)] + [(300, "a", 10)] * 3
    got = recent_history(spark.createDataFrame(events, "id int, user string, time bigint").repartition(5),
                         spark.createDataFrame(past, "user string, time bigint, clicked boolean").repartition(3), ["user"], 10).collect()
    assert sorted((r.id for r in got)) == sorted(e[0] for e in events)
    for r in got:
        if r.user is None or r.time is None:
            assert r.user_impressions is None and r.user_clicks is None
            continue
        near = [c for u, t, c in past if u == r.user and t is not None and r.time - 10 <= t < r.time]
        assert (r.user_impressions, r.user_clicks) == (len(near), sum(near))


def test_tail_agrees_with_adding_up_all_chances():
    for n, rate in ((1, 0.3), (40, 0.12), (300, 0.12), (300, 0.9), (900, 0.5)):
        chance = [math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(n + 1)]
        want = [sum(chance[: k + 1]) < 1e-6 for k in range(n + 1)]
        assert tail_below(np.full(n + 1, n), np.arange(n + 1), rate, 1e-6).tolist() == want
    assert tail_below(np.array([10**10]), np.array([10**9]), 0.12, 1e-6).tolist() == [True]


def test_robots_are_named_and_left_out(spark):
    rows = [(f"u{i % 50}", f"i{i}", i % 8 == 0) for i in range(2000)]
    rows += [("never", f"n{i}", None) for i in range(400)] + [("always", f"y{i}", True) for i in range(30)]
    rows += [("u1", "i1", False)] * 500 + [(None, "x", True), ("u2", None, True), ("no impression", None, True)]
    imp = spark.createDataFrame(rows, "user string, impid string, label boolean").repartition(4)
    users = improbable_clickers(imp)
    got = {r.user: r for r in users.collect()}
    assert {u: r.reason for u, r in got.items() if r.reason} == {"never": "few_clicks", "always": "many_clicks"}
    assert got["u1"].exposures == 40 and "no impression" not in got
    assert sum(r.expected_clicks for r in got.values()) == pytest.approx(sum(r.clicks for r in got.values()))
    kept = without_users(imp, users)
    assert kept.columns == imp.columns and kept.count() == len(rows) - 430
    assert improbable_clickers(imp.limit(0)).count() == 0
    assert {r.reason for r in improbable_clickers(imp.where("user = 'never'")).collect()} == {None}
    with pytest.raises(ValueError):
        improbable_clickers(imp, 0.6)


def test_the_earliest_then_cheapest_request_counts(spark):
    rows = [("a", 2.0, 1_772_500_000, "x"), ("a", 1.0, 1_772_500_000, "y"), ("a", 0.1, 1_772_500_001_000, "z"),
            ("b", None, 5, "x"), ("b", float("nan"), 5, "x"), ("b", float("inf"), 5, "x"), ("b", -0.5, 5, "x"), ("c", 1.0, None, "x"), (None, 1.0, 5, "x"),
            ("d", 0.0, 7, None), ("d", 0.0, 7, None), ("e", 1.0, 2**62, "beyond all dates")]
    got = priced_requests(spark.createDataFrame(rows, REQUEST))
    assert got.columns == ["impid", "bidFloor", "timestamp", "os"]
    assert sorted(map(tuple, got.collect())) == [("a", 1.0, 1_772_500_000, "y"), ("d", 0.0, 7, None)]


def check_plan(rows, budget):
    """Each day bought in order, in plain Python."""
    for day in {r.bid_day for r in rows}:
        own = sorted((r for r in rows if r.bid_day == day), key=lambda r: (r.price > 0, -r.probability / r.price if r.price else 0, r.impid))
        assert [r.bid_rank for r in own] == list(range(1, len(own) + 1))
        spent, total = 0.0, sum(r.price for r in own)
        for r in own:
            spent += r.price
            assert r.spent == pytest.approx(spent)
            assert r.bid == (r.spent <= budget * total + 1e-9) or r.spent == pytest.approx(budget * total)
        bids = [r.bid for r in own]
        assert bids == sorted(bids, reverse=True) and all(r.bid for r in own if r.price == 0)


@pytest.mark.parametrize("budget", [0.0, 0.2, 1.0])
def test_budget_is_spent_best_first(spark, budget):
    random.seed(8)
    rows = [(f"i{i}", date(2026, 3, 2 + i % 3), random.choice([0.0, 0.1, 0.3, 2.5, 40.0]), random.choice([0.1, 0.2, 0.0])) for i in range(300)]
    offers = spark.createDataFrame(rows, "impid string, bid_day date, price double, probability double").repartition(6)
    got = spend_budget(offers, budget).collect()
    assert len(got) == 300
    check_plan(got, budget)
    if budget == 1.0:
        assert all(r.bid for r in got)


def test_bids_are_planned_for_every_priced_request(spark, sf0001):
    rows = plan_bids(spark, sf0001).collect()
    assert len(rows) == priced_requests(read_table(spark, sf0001, "bid_requests")).count() > 0
    check_plan(rows, 0.2)


def test_delays_count_each_impression_once(spark):
    day = 1_772_409_600  # 2026-03-02
    lines = [("dt=2026-03-02/a", "x", day), ("dt=2026-03-04/a", "x", day + 90_000), ("dt=2026-03-03/a", "y", (day + 5) * 1000),
             ("dt=2026-03-01/a", "z", day + 86_399), ("dt=2026-03-05/a", "w", day + 86_400), ("nowhere", "v", day), ("dt=2026-02-31/a", "v", day),
             ("dt=2026-03-02/a", None, day), ("dt=2026-03-02/a", "u", None)]
    rows = [(i, f"landing/{file}.jsonl", json.dumps({"impid": k, "timestamp": t})) for i, (file, k, t) in enumerate(lines)] + [(99, "landing/dt=2026-03-02/a", "{broken")]
    got = landing_delays(spark.createDataFrame(rows, "line_no bigint, file string, line string")).orderBy("event_day", "days_late").collect()
    assert [tuple(r) for r in got] == [(date(2026, 3, 2), -1, 1, 1 / 3), (date(2026, 3, 2), 0, 1, 2 / 3), (date(2026, 3, 2), 1, 1, 1.0), (date(2026, 3, 3), 2, 1, 1.0)]
