"""Challenging stored models and retraining week by week, on made-up scores and the smallest tables."""

import datetime
import tempfile

from pyspark.sql import functions as F

from clickcast.operators.rate_encoding import out_of_fold_rates, training_rates
from clickcast.plans import comparison
from clickcast.plans.comparison import backtest, candidate_scores, challenge, compare_rates_with_codes
from clickcast.sources.score_store import store_scores, stored_scores
from clickcast.sources.tables import read_table

UTC = datetime.timezone.utc
SCORES = "impid string, model string, score double, prediction double, scored_at timestamp"


def at(hour):
    return datetime.datetime(2026, 3, 2, hour, tzinfo=UTC)


def area(pairs):
    """The share of click and non-click pairs in the right order, ties half."""
    clicks, others = [s for s, clicked in pairs if clicked], [s for s, clicked in pairs if not clicked]
    if not clicks or not others:
        return None
    return sum((c > o) + (c == o) / 2 for c in clicks for o in others) / len(clicks) / len(others)


def test_a_rerun_replaces_one_model_s_scores_only(spark):
    path = tempfile.mkdtemp(prefix="clickcast-test-") + "/scores"
    first = [("a", "old v1", 0.1, 0.0, at(1)), ("a", "new", 0.2, 0.0, at(2)), ("b", "new", 0.3, 0.0, at(2))]
    store_scores(spark.createDataFrame(first, SCORES), path)
    for _ in range(2):
        store_scores(spark.createDataFrame([("c", "new", 0.4, 0.0, at(3))], SCORES), path)
        assert {(r.impid, r.model, r.score) for r in stored_scores(spark, path).collect()} == {("a", "old v1", 0.1), ("c", "new", 0.4)}
        assert stored_scores(spark, path).count() == 2


def test_both_areas_come_from_the_same_latest_scores(spark):
    labels = {"a": True, "b": False, "c": False, "d": True, "e": True}
    old = {"a": 0.9, "b": 0.5, "c": 0.5, "d": 0.5, "f": 0.1}
    new = {"a": 0.2, "b": 0.3, "c": 0.1, "d": 0.4, "e": 0.9, "f": 0.5}
    rows = [(i, "old", s, 0.0, at(5)) for i, s in old.items()] + [(i, "candidate", s, 0.0, at(5)) for i, s in new.items()]
    rows += [("a", "old", 0.0, 0.0, at(4)), ("b", "old", 0.4, 0.0, at(5)), ("b", "old", None, 0.0, at(9)), ("e", "old", None, 0.0, at(5)),
             (None, "old", 0.3, 0.0, at(5)), ("e", "clicks only", 0.5, 1.0, at(5)), ("f", "no pairs", 0.5, 1.0, at(5))]
    views = [(i, clicked) for i, clicked in labels.items()] + [("a", False), ("d", None), (None, True)]
    got = {r.model: tuple(r)[1:] for r in challenge(spark.createDataFrame(rows, SCORES), spark.createDataFrame(views, "impid string, label boolean")).collect()}
    shared = [i for i in old if i in labels]
    assert got == {"old": (4, 2, area([(old[i], labels[i]) for i in shared]), area([(new[i], labels[i]) for i in shared])),
                   "clicks only": (1, 1, None, None)}


def test_candidate_scores_only_what_it_was_not_trained_on(spark, sf0001):
    imp = read_table(spark, sf0001, "impressions")
    cutoff = datetime.datetime(2026, 3, 23, tzinfo=UTC)
    got = candidate_scores(imp, tempfile.mkdtemp(prefix="clickcast-test-") + "/model", cutoff)
    times = {}
    for r in imp.where("impid IS NOT NULL AND timestamp IS NOT NULL").collect():
        times.setdefault(r.impid, []).append(r.timestamp / 1000 if r.timestamp >= 10**11 else r.timestamp)
    rows = got.collect()
    assert sorted(r.impid for r in rows) == sorted(i for i, t in times.items() if min(t) >= cutoff.timestamp())
    assert all(r.model == "candidate" and 0 <= r.score <= 1 and r.prediction == (r.score > 0.5) for r in rows)
    assert got.columns == spark.createDataFrame([], SCORES).columns


def test_backtest_weeks(spark, sf0001):
    imp = read_table(spark, sf0001, "impressions").where(~F.col("timestamp").between(1773100800 + 604800, 1773100800 + 2 * 604800))
    start = datetime.datetime(2026, 3, 3, tzinfo=UTC)
    weeks = {}
    for r in imp.where("timestamp IS NOT NULL").collect():
        seconds = r.timestamp // 1000 if r.timestamp >= 10**11 else r.timestamp
        weeks.setdefault(max(0, int((seconds - start.timestamp()) // 604800)), []).append(r.label is True)
    got = backtest(imp, tempfile.mkdtemp(prefix="clickcast-test-"), start).orderBy("week_start").collect()
    later = sorted(w for w in weeks if w)
    assert [(r.week_start, r.train_rows, r.test_rows, r.test_clicks) for r in got] == [
        (start.date() + datetime.timedelta(weeks=w), sum(len(weeks[k]) for k in weeks if k < w), len(weeks[w]), sum(weeks[w])) for w in later]
    assert got[0].fresh_auc == got[0].stale_auc and all(0 <= r.fresh_auc <= 1 and 0 <= r.stale_auc <= 1 for r in got)
    assert any(r.fresh_auc != r.stale_auc for r in got[1:])


def test_rates_come_from_other_folds_only(spark):
    # Made-up impressions: re-sends with other labels, nulls, and a publisher seen once.
    rows = [(None if i % 9 == 0 else str(i % 40), None if i % 7 == 0 else f"p{i % 3}", i, i % 5 == 0) for i in range(200)] + [("x", "once", 1, True)]
    frame = spark.createDataFrame(rows, "impid string, publisher string, timestamp int, label boolean")
    got = out_of_fold_rates(frame.repartition(4), ["publisher"], folds=3, prior_rows=10).collect()
    assert len(got) == len(rows) and {r.fold for r in got} == {0, 1, 2}
    assert all(len({r.fold for r in got if r.impid == i}) == 1 for i in {r.impid for r in got} - {None})
    for r in got:
        others = [o for o in got if o.fold != r.fold]
        same = [o.label for o in others if o.publisher == r.publisher]
        overall = sum(o.label for o in others) / len(others)
        assert abs(r.publisher_rate - (sum(same) + 10 * overall) / (len(same) + 10)) < 1e-12
    flipped = out_of_fold_rates(frame.withColumn("label", F.col("label") != F.col("impid").eqNullSafe("4")), ["publisher"], folds=3, prior_rows=10)
    fold = next(r.fold for r in got if r.impid == "4")
    rates = lambda rs: sorted((str(r.impid), r.timestamp, r.publisher_rate) for r in rs if r.fold == fold)
    assert rates(flipped.collect()) == rates(got)
    alone = out_of_fold_rates(frame.where("impid = 'x'"), ["publisher"]).first()
    assert alone.publisher_rate is None


def test_held_out_rates_come_from_training_rows(spark):
    schema = "impid string, publisher string, label boolean"
    training = spark.createDataFrame([("a", "p", True), ("b", "p", False), ("c", None, False), ("d", "q", False)], schema)
    rows = spark.createDataFrame([("e", "p", True), ("f", None, None), ("g", "new", False)], schema)
    got = {r.impid: r.publisher_rate for r in training_rates(rows, training, ["publisher"], prior_rows=2).collect()}
    assert got == {"e": (1 + 0.5) / 4, "f": 0.5 / 3, "g": 0.25}


def test_both_encodings_are_reported(spark, sf001):
    got = {r.features: r.auc for r in compare_rates_with_codes(read_table(spark, sf001, "impressions")).collect()}
    assert set(got) == {"click rates", "category codes"} and all(0.5 < a < 1 for a in got.values())


def test_rates_are_joined_once_before_balancing(spark, sf0001, monkeypatch):
    plans, balance = [], comparison.balance_classes
    monkeypatch.setattr(comparison, "balance_classes", lambda rows: plans.append(rows._jdf.queryExecution().toString()) or balance(rows))
    compare_rates_with_codes(read_table(spark, sf0001, "impressions"))
    assert len(plans) == 1 and "Join" not in plans[0]
