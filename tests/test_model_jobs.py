"""Laws of the jobs that train and compare models, over the smallest tables."""

import csv
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from clickcast.plans import scores, streams, training
from clickcast.sources.tables import read_table


def test_cross_validation_folds_add_up(spark, sf0001):
    got = training.cross_validate(spark, sf0001, folds=4).collect()
    total = {r.train_rows + r.test_rows for r in got}
    imp = read_table(spark, sf0001, "impressions")
    clicks = imp.where("label").count()
    assert [r.fold for r in got] == [0, 1, 2, 3] and total == {sum(r.test_rows for r in got)} == {2 * clicks}
    assert all(r.auc is None or 0 <= r.auc <= 1 for r in got)
    assert training.cross_validate(spark, sf0001, folds=4).collect() == got


def test_tuning_finds_one_best_setting(spark, sf0001):
    got = training.tune_hyperparameters(spark, sf0001, folds=2).collect()
    assert {(r.num_trees, r.max_depth) for r in got} == {(t, d) for t in (20, 50) for d in (5, 10)}
    (best,) = [r for r in got if r.best]
    assert best.mean_auc == max(r.mean_auc for r in got) and all(0 <= r.mean_auc <= 1 for r in got)


def test_holdout_comparison_counts_the_same_rows(spark, sf0001):
    got = {r.model_type: r for r in training.holdout_evaluation(spark, sf0001).collect()}
    assert set(got) == {"RANDOM_FOREST", "LOGISTIC_REGRESSION", "DECISION_TREE"}
    test = training.split_sides(read_table(spark, sf0001, "impressions"), training.TRAIN_SHARE)[1]
    assert {r.test_rows for r in got.values()} == {test.count()}
    clicks = test.where("label").count()
    for r in got.values():  # accuracy follows from the clicks found, and can't exceed what their number allows
        assert 0 <= r.auc <= 1 and r.accuracy <= 1 - abs(r.predicted_clicks - clicks) / r.test_rows + 1e-12


def test_importances_sum_to_one(spark, sf0001):
    got = training.feature_importance(spark, sf0001).collect()
    assert [r.slot for r in got] == list(range(20)) and sum(r.importance for r in got) == pytest.approx(1)
    assert min(r.importance for r in got) >= 0


@pytest.mark.parametrize("job", [training.one_hot_logistic_regression, training.weighted_training])
def test_held_out_rows_are_scored_once_each(spark, sf0001, job):
    test = training.split_sides(read_table(spark, sf0001, "impressions"), training.TRAIN_SHARE)[1]
    got = job(spark, sf0001).cache()
    want = test.select("impid", F.when(F.col("label"), 1.0).otherwise(0.0).alias("label"))
    assert got.select("impid", "label").exceptAll(want).count() == 0 and got.count() == want.count()
    assert got.where("probability BETWEEN 0 AND 1 AND prediction = CAST(probability > 0.5 AS DOUBLE)").count() == got.count()
    assert got.select("probability").distinct().count() > 20


def test_named_model(spark, sf0001):
    (row,) = training.train_named_model(spark, sf0001, "LOGISTIC_REGRESSION").collect()
    assert tuple(row) == ("LOGISTIC_REGRESSION", 2 * read_table(spark, sf0001, "impressions").where("label").count(), 20)
    with pytest.raises(ValueError):
        training.train_named_model(spark, sf0001, "NEAREST")


def test_latest_scores(spark, sf0001):
    latest = {}
    for r in read_table(spark, sf0001, "model_scores").collect():
        if r.impid is not None:
            latest.setdefault((r.impid, r.model), []).append(r.scored_at)
    got = scores.latest_scores(spark, sf0001).where("impid IS NOT NULL").collect()
    assert {(r.impid, r.model): r.scored_at for r in got} == {k: max(v) for k, v in latest.items()} and len(got) == len(latest)


def test_streamed_requests_are_scored_once_each(spark, sf0001):
    requests = read_table(spark, sf0001, "bid_requests").drop("size")
    got = streams.stream_score_impressions(spark, sf0001)
    assert got.where("label").count() > 0 and got.where("NOT label").count() > 0
    same = got.select(*requests.columns)
    assert same.exceptAll(requests).count() == 0 and requests.exceptAll(same).count() == 0


def test_three_commands(spark, sf0001):
    rows = training.run_command_job(spark, sf0001).collect()
    sizes = {t: read_table(spark, sf0001, t).count() for t in ("impressions", "bid_requests")}
    assert [(r.command, r.rows_in) for r in rows] == [("train", sizes["impressions"]), ("test", sizes["impressions"]),
                                                     ("predict", sizes["bid_requests"])]
    assert len({r.output for r in rows}) == 3 and all(r.elapsed_ms > 0 for r in rows)


def test_feed_evaluation_keeps_every_field(spark, sf0001):
    base = tempfile.mkdtemp(prefix="clickcast-test-")
    training.train_click_model(read_table(spark, sf0001, "impressions"), f"{base}/model")
    # Made-up feed lines: keys that differ by case, a price under both spellings, nested and null values.
    lines = ['{"impid":"a","label":true,"size":[320,480],"City":"X","city":"x","ext":{ "b" : [1, 2], "a": null }}',
             '{"impid":"b","label":"0","bidFloor":null,"bidfloor":3,"note":null,"z":"null"}', '{"impid":"c","bidfloor":"2.5"}', "{broken", ""]
    feed = spark.createDataFrame([(i, "f", x) for i, x in enumerate(lines)], "line_no bigint, file string, line string")
    rows, report = training.evaluate_on_feed(feed, f"{base}/model", f"{base}/out")
    a, b, c = rows.orderBy("line_no").collect()
    assert "size" not in rows.columns and rows.columns[:3] == ["line_no", "sizeReset", "prediction"] and a.sizeReset == "320*480"
    assert [tuple(e) for e in a.extra] == [("City", "X"), ("ext", '{"b":[1,2],"a":null}')]
    assert [tuple(e) for e in b.extra] == [("bidfloor", "3"), ("note", None), ("z", "null")] and (c.extra, c.bidFloor) == ([], 2.5)
    (total,) = report.collect()
    assert total.pairs == 3 and total.tp + total.fn == 1
    written = [r for f in glob.glob(f"{base}/out/*.csv") for r in csv.DictReader(open(f, newline=""))]
    assert {(r["impid"], r["city"], r["City"], r["ext"], r["z"]) for r in written} == {
        ("a", "x", "X", '{"b":[1,2],"a":null}', ""), ("b", "", "", "", "null"), ("c", "", "", "", "")}
    broken = [r for f in glob.glob(f"{base}/out/_corrupt/*.csv") for r in csv.DictReader(open(f, newline=""))]
    assert {(r["line_no"], r["corrupt"]) for r in broken} == {("3", "{broken"), ("4", "")}
    with pytest.raises(ValueError, match="label"):
        training.evaluate_on_feed(feed.where("line_no > 1"), "/no/model", f"{base}/none")
