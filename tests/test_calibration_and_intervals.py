"""Calibrated probabilities and bootstrap intervals against brute-force versions, on made-up scores."""

import random
import tempfile

import numpy as np
import pytest

from clickcast.operators.bootstrap import roc_auc_interval
from clickcast.operators.calibration import calibrate, fit_calibration
from clickcast.plans.training import score_calibrated, train_calibrated_model
from clickcast.sources.tables import read_table


def rising_rates(rows):
    """Each score's rate by the textbook formula: the highest of the lowest average around it."""
    scores = sorted({s for s, _ in rows})
    n, k = [[sum(1 if what else label for s, label in rows if s == x) for x in scores] for what in (1, 0)]
    rate = lambda i, j: sum(k[i: j + 1]) / sum(n[i: j + 1])
    return {x: max(min(rate(i, j) for j in range(at, len(scores))) for i in range(at + 1)) for at, x in enumerate(scores)}


def test_calibration_is_the_closest_rising_function(spark):
    random.seed(3)
    rows = [(round(random.random(), 2), 0.0) for _ in range(300)]
    rows = [(s, float(random.random() < s * 0.4)) for s, _ in rows]
    frame = spark.createDataFrame(rows + [(None, 1.0)], "score double, label double").repartition(6)
    fitted, want = fit_calibration(frame), rising_rates(rows)
    asked = spark.createDataFrame([(s,) for s in [*want, -1.0, 0.005, 0.505, 2.0]], "score double")
    got = {r.score: r for r in calibrate(asked, fitted).collect()}
    assert {s: got[s].probability for s in want} == pytest.approx(want)
    at = lambda x: want[max((s for s in want if s <= x), default=min(want))]
    assert [got[x].probability for x in (-1.0, 0.005, 0.505, 2.0)] == pytest.approx([at(x) for x in (-1.0, 0.005, 0.505, 2.0)])
    groups = {r.probability: (r.group_rows, r.group_clicks) for r in got.values()}
    assert sum(n for n, _ in groups.values()) == 300 and all(k / n == p for p, (n, k) in groups.items())
    with pytest.raises(ValueError):
        fit_calibration(frame.limit(0))


def test_model_folder_holds_its_calibration(spark, sf0001):
    path = tempfile.mkdtemp(prefix="clickcast-test-") + "/model"
    imp, requests = read_table(spark, sf0001, "impressions"), read_table(spark, sf0001, "bid_requests")
    for _ in range(2):  # the second run replaces the first
        train_calibrated_model(imp, path)
    rows = score_calibrated(requests, path).orderBy("raw_probability").collect()
    assert len(rows) == requests.count() and all(a.probability <= b.probability for a, b in zip(rows, rows[1:]))
    mean = lambda name: sum(r[name] for r in rows) / len(rows)
    assert mean("raw_probability") > 0.3 and 0.05 < mean("probability") < 0.25  # about an eighth of impressions are clicked


def area(score, clicked, weight):
    order = (score[clicked][:, None] > score[~clicked]) + (score[clicked][:, None] == score[~clicked]) / 2
    return weight[clicked] @ order @ weight[~clicked] / (weight[clicked].sum() * weight[~clicked].sum())


def test_interval_agrees_with_drawing_impressions(spark):
    rng = np.random.default_rng(4)
    ids = np.concatenate([np.arange(260), rng.integers(0, 260, 140)])  # some are scored several times
    clicked = (ids % 4 == 0)
    score = np.round(rng.normal(clicked * 0.8, 1), 1)
    rows = [("m", str(i), float(s), float(c)) for i, s, c in zip(ids, score, clicked)] + [("one class", "1", 0.5, 0.0), ("one class", "2", 0.6, 0.0)]
    frame = spark.createDataFrame(rows, "model string, impid string, score double, label double")
    got = {r.model: r for r in roc_auc_interval(frame.repartition(5)).collect()}
    drawn = []
    for _ in range(3000):
        times = np.bincount(rng.integers(0, 260, 260), minlength=260)
        drawn.append(area(score, clicked, times[ids].astype(float)))
    low, high = np.quantile(drawn, [0.025, 0.975])
    m = got["m"]
    assert m.pairs == 400 and m.auc == pytest.approx(area(score, clicked, np.ones(400)))
    assert abs(m.lower - low) < (high - low) / 10 and abs(m.upper - high) < (high - low) / 10
    assert tuple(got["one class"])[1:] == (2, None, None, None)
    assert {tuple(r) for r in roc_auc_interval(frame.coalesce(1)).collect()} == {tuple(r) for r in got.values()}
