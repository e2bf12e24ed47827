"""Model properties: learning, both classes, save/load, batch independence and guards."""

import tempfile

import pytest
from pyspark.sql import functions as F

from clickcast.operators import evaluation as ev
from clickcast.operators.cleaning import clean_impressions
from clickcast.operators.encoding import encode_with_dictionary, fit_category_dictionary
from clickcast.operators.models import (
    ClassifierSettings,
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    encoded_training_rows,
    fit_click_model,
    make_classifier,
    scored_rows,
)
from clickcast.operators.sampling import balance_classes, split_sides
from clickcast.plans.training import predict_click_model, evaluate_click_model, train_click_model, validate_command
from clickcast.sources.model_store import load_model, save_model
from clickcast.sources.tables import read_table


@pytest.fixture(scope="module")
def split(spark, sf001):
    train, test = split_sides(read_table(spark, sf001, "impressions"))
    return balance_classes(train), test


@pytest.fixture(scope="module")
def forest(split):
    return fit_click_model(split[0], RANDOM_FOREST)


def test_forest_learns_and_predicts_both_classes(forest, split):
    scored = scored_rows(forest.pipeline, split[1]).withColumn("model", F.lit("rf"))
    auc = ev.roc_auc(scored, score="probability").first().auc
    assert auc > 0.55
    classes = {r.prediction for r in scored.select("prediction").distinct().collect()}
    assert classes == {0.0, 1.0}
    assert scored.where((F.col("prediction") == 1.0) != (F.col("probability") > 0.5)).count() == 0


def test_saved_model_scores_the_same(spark, forest, sf001):
    path = tempfile.mkdtemp(prefix="clickcast-test-") + "/model"
    save_model(forest.pipeline, path)
    save_model(forest.pipeline, path)
    loaded = load_model(path)
    requests = read_table(spark, sf001, "bid_requests")
    first = scored_rows(forest.pipeline, requests.withColumn("label", F.lit(None).cast("boolean")))
    second = scored_rows(loaded, requests.withColumn("label", F.lit(None).cast("boolean")))
    assert sorted(first.collect(), key=repr) == sorted(second.collect(), key=repr)


def test_loaded_model_cannot_replace_its_own_folder(forest):
    path = tempfile.mkdtemp(prefix="clickcast-test-") + "/model"
    save_model(forest.pipeline, path)
    loaded = load_model(path)
    with pytest.raises(ValueError):
        save_model(loaded, path)
    save_model(loaded, path + "-copy")
    assert load_model(path + "-copy").stages[1].dictionary.count() == loaded.stages[1].dictionary.count()


def test_codes_are_the_same_with_and_without_broadcast(spark, sf0001):
    cleaned = clean_impressions(read_table(spark, sf0001, "impressions"))
    dictionary = fit_category_dictionary(cleaned)
    small, large = (encode_with_dictionary(cleaned, dictionary, broadcast_codes=n) for n in (100_000, 0))
    assert sorted(map(repr, small.collect())) == sorted(map(repr, large.collect()))


def test_trees_see_open_features_as_numbers_and_the_others_as_categories(spark, sf0001):
    kinds = encoded_training_rows(read_table(spark, sf0001, "impressions")).rows.schema["features"].metadata["ml_attr"]["attrs"]
    assert {a["name"] for a in kinds["numeric"]} == {"publisher_indexed", "media_indexed", "appOrSite_indexed"}
    assert len(kinds["nominal"]) == 17


def test_encoded_rows_of_a_scattered_table_have_few_partitions(spark, sf0001):
    imp = read_table(spark, sf0001, "impressions")
    encoded = encoded_training_rows(imp.repartition(50)).rows
    assert encoded.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert encoded.count() == 2 * imp.where("label").count()


def test_forest_keeps_node_ids_and_grows_the_same_trees(spark, sf0001):
    encoded = encoded_training_rows(read_table(spark, sf0001, "impressions"))
    learner = make_classifier(RANDOM_FOREST, encoded.max_codes, ClassifierSettings(num_trees=5, forest_depth=8))
    assert learner.getCacheNodeIds()
    trees = [learner.copy({learner.cacheNodeIds: keep}).fit(encoded.rows).toDebugString.split("\n", 1)[1] for keep in (True, False)]
    assert trees[0] == trees[1]


def test_row_scores_the_same_alone_and_in_a_batch(spark, forest, sf001):
    requests = read_table(spark, sf001, "bid_requests").withColumn("label", F.lit(None).cast("boolean"))
    batch = {r.impid: r.probability for r in scored_rows(forest.pipeline, requests).collect() if r.impid}
    some = requests.where(F.col("impid").isNotNull()).limit(5).collect()
    for row in some:
        alone = spark.createDataFrame([row], requests.schema)
        assert scored_rows(forest.pipeline, alone).first().probability == pytest.approx(batch[row.impid])


def test_unseen_values_take_the_unseen_code(spark, forest, sf001):
    # A made-up request whose values never occur in training.
    requests = read_table(spark, sf001, "bid_requests")
    row = requests.first().asDict()
    row.update(publisher="never-seen", os="HarmonyOS", media=None, size=[640, 360])
    one = spark.createDataFrame([row], requests.schema).withColumn("label", F.lit(None).cast("boolean"))
    result = scored_rows(forest.pipeline, one).first()
    assert 0.0 <= result.probability <= 1.0


def test_default_logistic_regression_learns_nothing(split):
    fitted = fit_click_model(split[0], LOGISTIC_REGRESSION)
    probs = {round(r.probability, 9) for r in scored_rows(fitted.pipeline, split[1]).select("probability").distinct().collect()}
    assert len(probs) == 1


def test_tree_with_cross_validation(split):
    settings = ClassifierSettings(tree_depth=5, tree_folds=3)
    fitted = fit_click_model(split[0], DECISION_TREE, settings)
    assert fitted.cv_metrics is not None and len(fitted.cv_metrics) == 1
    assert 0.0 <= fitted.cv_metrics[0] <= 1.0


def test_guards(spark, sf001):
    imp = read_table(spark, sf001, "impressions")
    out = tempfile.mkdtemp(prefix="clickcast-test-")
    with pytest.raises(ValueError):
        train_click_model(imp.drop("label"), out + "/m")
    with pytest.raises(ValueError):
        train_click_model(imp.where(~F.coalesce(F.col("label"), F.lit(False))), out + "/m")
    with pytest.raises(ValueError):
        fit_click_model(imp, "GRADIENT_BOOSTING")
    with pytest.raises(ValueError):
        validate_command("train", None, out, None)
    with pytest.raises(ValueError):
        validate_command("predict", "in", out, None)
    with pytest.raises(ValueError):
        validate_command("serve", "in", out, "m")


def test_workflow_train_test_predict(spark, sf0001):
    base = tempfile.mkdtemp(prefix="clickcast-test-")
    imp = read_table(spark, sf0001, "impressions")
    summary = train_click_model(imp, base + "/model")
    assert summary["training_rows"] == summary["positives"] + summary["negatives_kept"]
    with pytest.raises(ValueError):
        evaluate_click_model(imp.drop("label"), base + "/model", base + "/test")
    export, report = evaluate_click_model(imp, base + "/model", base + "/test")
    assert export.columns[:2] == ["sizeReset", "prediction"] and "size" not in export.columns
    assert report.first().pairs == imp.count()
    requests = read_table(spark, sf0001, "bid_requests")
    predicted = predict_click_model(requests, base + "/model", base + "/predict")
    assert predicted.columns[-1] == "label" and predicted.count() == requests.count()
    back = spark.read.option("header", "true").csv(base + "/predict")
    assert back.count() == requests.count()
