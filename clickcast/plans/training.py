"""Training, scoring and evaluation workflows, and the command-line dispatcher they share.

Models are fitted on balanced rows (every click, as many non-clicks) from the training side of a
seeded split; codes are fitted on exactly the rows the classifier sees and saved with it. Scoring a
batch is a projection: no shuffle, no refit, so a row scores the same alone or in any batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions import features as fx
from clickcast.functions.layout import FEATURE_COLUMNS, export_columns
from clickcast.operators import evaluation as ev
from clickcast.operators.calibration import calibrate, fit_calibration, load_calibration, save_calibration
from clickcast.operators.models import (
    DECISION_TREE,
    LABEL,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    ClassifierSettings,
    check_model_type,
    encoded_training_rows,
    feature_importances,
    fit_click_model,
    make_classifier,
    score,
    scored_rows,
)
from clickcast.operators.sampling import (
    DEFAULT_SEED,
    assign_folds,
    balance_classes,
    balance_with_counts,
    class_weights,
    split_sides,
)
from clickcast.sources.csv import write_csv
from clickcast.sources.json_lines import CORRUPT, column_names, distinct_keys, has_key, parse_impression_lines
from clickcast.sources.model_store import load_model, save_model
from clickcast.sources.schema import IMPRESSION_SCHEMA, require_label
from clickcast.sources.tables import materialize, read_table, scratch_path, table_path

TRAIN_SHARE = 0.7
REPORT_FOLDER = "_report"
CORRUPT_FOLDER = "_corrupt"


def _impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "impressions")


# ---------------------------------------------------------------------------------------------
# Workflows: train, test, predict.


def train_click_model(rows: DataFrame, model_path: str, model_type: str = RANDOM_FOREST,
                      settings: ClassifierSettings | None = None, seed: int = DEFAULT_SEED) -> dict:
    """Balance labelled rows, fit codes and classifier on the kept rows, save the model folder.

    Raises before writing anything when the label column is missing or a class is absent.
    """
    check_model_type(model_type)
    require_label(rows)
    balanced, positives, negatives = balance_with_counts(rows, seed=seed)
    if positives == 0 or negatives == 0:
        raise ValueError(f"training needs clicks and non-clicks; got {positives} and {negatives}")
    fitted = fit_click_model(balanced, model_type, settings)
    save_model(fitted.pipeline, model_path)
    kept = min(positives, negatives)
    return {
        "rows_read": positives + negatives,
        "positives": positives,
        "negatives_kept": kept,
        "training_rows": positives + kept,
        "model_path": model_path,
    }


def labelled_export(scored: DataFrame, raw_columns) -> DataFrame:
    """Banner class, prediction, then the raw input columns in alphabetical order without size."""
    return scored.select(
        fx.banner_size_class("size").alias("sizeReset"),
        F.col("predicted").alias("prediction"),
        *export_columns(raw_columns),
    )


def unlabelled_export(scored: DataFrame, raw_columns) -> DataFrame:
    """Banner class, the raw columns without size (and without any label), then the predicted
    label as a boolean."""
    return scored.select(
        fx.banner_size_class("size").alias("sizeReset"),
        *export_columns(raw_columns, drop=("size", "label")),
        (F.col("predicted") == F.lit(1.0)).alias("label"),
    )


def _report(scored: DataFrame) -> DataFrame:
    """The evaluation report of rows with ``label``, ``predicted`` and ``click_probability``."""
    pairs = scored.select(
        F.lit("model").alias("model"),
        fx.encode_label("label").alias("label"),
        F.col("predicted").alias("prediction"),
        F.col("click_probability").alias("score"),
    )
    return ev.evaluation_report(pairs).drop("model")


def _scored_once(model: PipelineModel, rows: DataFrame) -> tuple[DataFrame, str]:
    """The rows with their scores, written to the shared folder, as exports and reports each read them;
    and that folder."""
    scored = score(model, rows).select(*rows.columns, "click_probability", "predicted")
    path = scratch_path(rows.sparkSession, "scored")
    scored.write.parquet(path)
    return rows.sparkSession.read.schema(scored.schema).parquet(path), path


def evaluate_click_model(rows: DataFrame, model_path: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Score labelled rows with a saved model, write the labelled export as CSV to ``output`` and
    the evaluation report to ``output/_report``. Returns (export rows, report)."""
    require_label(rows)
    scored, _ = _scored_once(load_model(model_path), rows)
    export = labelled_export(scored, rows.columns)
    write_csv(export, output)
    report = _report(scored)
    write_csv(report, f"{output}/{REPORT_FOLDER}")
    return export, report


def evaluate_on_feed(lines: DataFrame, model_path: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Score the labelled JSON lines of a landing feed with a saved model.

    Writes one CSV row per line that is a JSON object to ``output``: the banner class, the prediction, the
    impression fields without ``size``, and a column for every other key found anywhere in the feed, named
    exactly as written. The evaluation report goes to ``output/_report`` and the other lines, with their
    text, to ``output/_corrupt``. Raises before scoring when no line has a label.

    Returns (rows, report). The rows keep ``line_no`` and list the other keys of each line in ``extra``.
    """
    spark = lines.sparkSession
    if not has_key(lines, "label"):
        raise ValueError("no line has a 'label'; evaluation needs labels")
    parsed = parse_impression_lines(lines, keep=("line_no",), others="others")
    scored, written = _scored_once(load_model(model_path), parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT))
    fields = [fx.banner_size_class("size").alias("sizeReset"), F.col("predicted").alias("prediction"),
              *export_columns(f.name for f in IMPRESSION_SCHEMA.fields)]
    # Keys that differ only in case are columns of their own, which takes a session that tells them apart.
    own = spark.newSession()
    own.conf.set("spark.sql.caseSensitive", "true")
    names = column_names(distinct_keys(scored, "others"), ["sizeReset", "prediction", *(f.name for f in IMPRESSION_SCHEMA.fields)], case_sensitive=True)
    write_csv(own.read.schema(scored.schema).parquet(written).select(*fields, *[F.try_element_at("others", F.lit(k)).alias(n) for k, n in names.items()]), output)
    report = _report(scored)
    write_csv(report, f"{output}/{REPORT_FOLDER}")
    write_csv(parsed.where(F.col(CORRUPT).isNotNull()).select("line_no", CORRUPT), f"{output}/{CORRUPT_FOLDER}")
    extra = F.array_sort(F.map_entries("others")).cast("array<struct<key:string,value:string>>")
    return scored.select("line_no", *fields, extra.alias("extra")), report


def predict_click_model(rows: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score unlabelled rows with a saved model and write each with its predicted label as CSV."""
    model = load_model(model_path)
    export = unlabelled_export(score(model, rows.drop("label") if "label" in rows.columns else rows), rows.columns)
    write_csv(export, output)
    return export


def _trained_model_path(spark: SparkSession, table_dir: str, job: str) -> str:
    path = scratch_path(spark, job) + "/model"
    train_click_model(_impressions(spark, table_dir), path)
    return path


def train_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train the default forest on all labelled impressions and save it as one model folder."""
    summary = train_click_model(_impressions(spark, table_dir), scratch_path(spark, "train_model") + "/model")
    return spark.createDataFrame(
        [summary],
        "rows_read bigint, positives bigint, negatives_kept bigint, training_rows bigint, model_path string",
    )


def test_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score labelled impressions with a freshly trained saved model, write the CSV and report."""
    path = _trained_model_path(spark, table_dir, "test_model")
    export, _ = evaluate_click_model(_impressions(spark, table_dir), path, scratch_path(spark, "test_model") + "/out")
    return export


def test_landing_feed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Test a freshly trained saved model on the landing feed: each line's prediction with every field
    that the line carries."""
    path = _trained_model_path(spark, table_dir, "test_landing_feed")
    lines = read_table(spark, table_dir, "impression_lines")
    return evaluate_on_feed(lines, path, scratch_path(spark, "test_landing_feed") + "/out")[0]


def predict_batch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score bid requests with a saved model and write them with their predicted click as CSV."""
    path = _trained_model_path(spark, table_dir, "predict_batch")
    requests = read_table(spark, table_dir, "bid_requests")
    return predict_click_model(requests, path, scratch_path(spark, "predict_batch") + "/out")


def score_impressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Click probability and predicted class for every bid request, from a saved model."""
    model = load_model(_trained_model_path(spark, table_dir, "score_impressions"))
    scored = score(model, read_table(spark, table_dir, "bid_requests"))
    return scored.select("impid", F.col("click_probability").alias("probability"), F.col("predicted").alias("prediction"))


def train_calibrated_model(rows: DataFrame, model_path: str, seed: int = DEFAULT_SEED) -> dict:
    """Train on one side of the seeded split and calibrate on the other.

    Balanced training makes a click look as likely as not, so plain probabilities are far too high. The
    calibration is saved in the model's folder, beside codes and classifier.
    """
    train, held_out = split_sides(rows, TRAIN_SHARE, seed)
    summary = train_click_model(train, model_path, seed=seed)
    scored = scored_rows(load_model(model_path), held_out)
    save_calibration(fit_calibration(scored, "probability"), model_path)
    return summary


def score_calibrated(rows: DataFrame, model_path: str) -> DataFrame:
    """Add ``raw_probability`` of the model at ``model_path`` to each row, and its calibrated ``probability``
    with the held-out rows and clicks that it rests on."""
    scored = score(load_model(model_path), rows).select(*rows.columns, F.col("click_probability").alias("raw_probability"))
    return calibrate(scored, load_calibration(rows.sparkSession, model_path), "raw_probability")


def calibrate_click_probability(spark: SparkSession, table_dir: str) -> DataFrame:
    """Click probabilities of all bid requests that match the click rates of held-out impressions."""
    path = scratch_path(spark, "calibrate_click_probability") + "/model"
    train_calibrated_model(_impressions(spark, table_dir), path)
    return score_calibrated(read_table(spark, table_dir, "bid_requests"), path).select(
        "impid", "raw_probability", "probability", "group_rows", "group_clicks")


def model_roundtrip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train, save, load, and score every bid request with both the in-memory and loaded model."""
    imp = _impressions(spark, table_dir)
    balanced = balance_classes(imp)
    fitted = fit_click_model(balanced, RANDOM_FOREST)
    path = save_model(fitted.pipeline, scratch_path(spark, "model_roundtrip") + "/model")
    loaded = load_model(path)
    requests = read_table(spark, table_dir, "bid_requests")
    first = score(fitted.pipeline, requests).select(
        *requests.columns, F.col("click_probability").alias("__first_probability"),
        F.col("predicted").alias("__first_prediction"),
    )
    both = score(loaded, first).select(
        "impid", F.col("__first_prediction").alias("prediction"), F.col("predicted").alias("reloaded_prediction"),
        F.col("__first_probability").alias("probability"), F.col("click_probability").alias("reloaded_probability"),
    )
    return both


# ---------------------------------------------------------------------------------------------
# Classifier comparisons on the seeded split.


def _split_and_balance(spark: SparkSession, table_dir: str, seed: int = DEFAULT_SEED):
    train, test = split_sides(_impressions(spark, table_dir), TRAIN_SHARE, seed)
    return balance_classes(train, seed=seed), test


def _fit_and_score_holdout(spark: SparkSession, table_dir: str, model_type: str,
                           settings: ClassifierSettings | None = None) -> DataFrame:
    balanced, test = _split_and_balance(spark, table_dir)
    fitted = fit_click_model(balanced, model_type, settings)
    return scored_rows(fitted.pipeline, test)


def train_random_forest(spark: SparkSession, table_dir: str) -> DataFrame:
    """50-tree forest on balanced training rows; click probability for every held-out row."""
    return _fit_and_score_holdout(spark, table_dir, RANDOM_FOREST)


def train_logistic_regression(spark: SparkSession, table_dir: str) -> DataFrame:
    """Logistic regression on balanced training rows; click probability for every held-out row."""
    return _fit_and_score_holdout(spark, table_dir, LOGISTIC_REGRESSION)


def train_decision_tree(spark: SparkSession, table_dir: str) -> DataFrame:
    """Depth-30 tree after 10-fold cross-validation on balanced training rows; held-out scores."""
    return _fit_and_score_holdout(spark, table_dir, DECISION_TREE)


def one_hot_logistic_regression(spark: SparkSession, table_dir: str, reg_param: float = 0.01) -> DataFrame:
    """Logistic regression on one-hot encoded codes; held-out scores."""
    settings = ClassifierSettings(one_hot=True, reg_param=reg_param)
    return _fit_and_score_holdout(spark, table_dir, LOGISTIC_REGRESSION, settings)


def weighted_training(spark: SparkSession, table_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Forest on all training-side rows with class weights instead of undersampling."""
    train, test = split_sides(_impressions(spark, table_dir), TRAIN_SHARE, seed)
    weighted = class_weights(train, weight="class_weight")
    fitted = fit_click_model(weighted, RANDOM_FOREST, ClassifierSettings(weight_col="class_weight"))
    return scored_rows(fitted.pipeline, test)


def feature_importance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impurity importance of each of the 20 features in the default forest."""
    balanced, _ = _split_and_balance(spark, table_dir)
    fitted = fit_click_model(balanced, RANDOM_FOREST)
    return spark.createDataFrame(feature_importances(fitted.pipeline), "feature string, slot int, importance double")


def holdout_evaluation(spark: SparkSession, table_dir: str) -> DataFrame:
    """The three classifiers trained on the same balanced training rows, compared on held-out rows."""
    balanced, test = _split_and_balance(spark, table_dir)
    balanced = materialize(balanced)  # each classifier reads it
    results = []
    for model_type in (RANDOM_FOREST, LOGISTIC_REGRESSION, DECISION_TREE):
        fitted = fit_click_model(balanced, model_type)
        rows = scored_rows(fitted.pipeline, test).select(
            F.lit(model_type).alias("model_type"), "label", "probability", "prediction"
        )
        results.append(rows)
    # The scores are read twice below.
    pairs = materialize(results[0].unionByName(results[1]).unionByName(results[2]))
    counts = pairs.groupBy("model_type").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.try_divide(F.count_if(F.col("label") == F.col("prediction")).cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("accuracy"),
        F.count_if(F.col("prediction") == 1.0).alias("predicted_clicks"),
    )
    auc = ev.roc_auc(pairs, ["model_type"], score="probability")
    return counts.join(auc, "model_type", "left").select("model_type", "test_rows", "auc", "accuracy", "predicted_clicks")


def cross_validate(spark: SparkSession, table_dir: str, folds: int = 10, seed: int = DEFAULT_SEED,
                   model_type: str = DECISION_TREE) -> DataFrame:
    """Per-fold ROC area of a classifier over the encoded, balanced training rows.

    Folds come from each row's impid (whole row when null) and the seed. A few folds are fitted side by
    side, each by distributed jobs of its own.
    """
    encoded = encoded_training_rows(_impressions(spark, table_dir), seed=seed, folds=folds)
    folded = assign_folds(encoded.rows, folds, seed, out="__fold").persist()
    try:
        settings = ClassifierSettings(tree_folds=0)
        evaluator = BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol="rawPrediction",
                                                  metricName="areaUnderROC", numBins=0)
        total = folded.count()

        def tested(k: int) -> tuple:
            train = folded.where(F.col("__fold") != k)
            test = folded.where(F.col("__fold") == k)
            model = make_classifier(model_type, encoded.max_codes, settings).fit(train)
            n_test = test.count()
            auc = evaluator.evaluate(model.transform(test)) if n_test else None
            return k, total - n_test, n_test, float(auc) if auc is not None else None

        with ThreadPoolExecutor(settings.cv_parallelism) as pool:
            out = [f.result() for f in [pool.submit(inheritable_thread_target(spark)(tested), k) for k in range(folds)]]
    finally:
        folded.unpersist()
    return spark.createDataFrame(out, "fold int, train_rows bigint, test_rows bigint, auc double")


def tune_hyperparameters(spark: SparkSession, table_dir: str, folds: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mean cross-validated ROC area of forests with 20 or 50 trees and depth 5 or 10."""
    encoded = encoded_training_rows(_impressions(spark, table_dir), seed=seed, folds=folds)
    folded = assign_folds(encoded.rows, folds, seed, out="__fold")
    forest = make_classifier(RANDOM_FOREST, encoded.max_codes, ClassifierSettings())
    grid = ParamGridBuilder().addGrid(forest.numTrees, [20, 50]).addGrid(forest.maxDepth, [5, 10]).build()
    cv = CrossValidator(
        estimator=forest, estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(labelCol=LABEL, metricName="areaUnderROC", numBins=0),
        foldCol="__fold", numFolds=folds, parallelism=4,
    )
    model = cv.fit(folded)
    rows = []
    for params, metric in zip(grid, model.avgMetrics):
        rows.append((int(params[forest.numTrees]), int(params[forest.maxDepth]), float(metric)))
    best = max(rows, key=lambda r: (r[2], -r[0], -r[1]))
    return spark.createDataFrame(
        [(t, d, m, (t, d, m) == best) for t, d, m in rows],
        "num_trees int, max_depth int, mean_auc double, best boolean",
    )


def train_named_model(spark: SparkSession, table_dir: str, model_type: str = RANDOM_FOREST) -> DataFrame:
    """Train the classifier named by the caller on balanced rows and save it with its codes."""
    check_model_type(model_type)
    imp = _impressions(spark, table_dir)
    fitted = fit_click_model(balance_classes(imp), model_type)
    save_model(fitted.pipeline, scratch_path(spark, "train_named_model") + "/model")
    return spark.createDataFrame(
        [(model_type, fitted.training_rows, len(FEATURE_COLUMNS))],
        "model_type string, training_rows bigint, num_features int",
    )


# ---------------------------------------------------------------------------------------------
# Command dispatch shared by the command line and the jobs.

COMMANDS = ("train", "test", "predict")


def validate_command(command: str | None, input_path: str | None, output: str | None,
                     model: str | None) -> None:
    """Reject incomplete or unknown commands before any data is read."""
    if command not in COMMANDS:
        raise ValueError(f"unknown command {command!r}; use one of {', '.join(COMMANDS)}")
    if not input_path:
        raise ValueError("--input is required")
    if not output:
        raise ValueError("--output is required")
    if command in ("test", "predict") and not model:
        raise ValueError(f"--model is required for {command}")


def run_command(command: str, read_input: Callable[[], DataFrame], input_path: str, output: str,
                model: str | None = None, model_type: str = RANDOM_FOREST) -> dict:
    """Validate, then run train (output = model folder), test or predict; report rows and time."""
    validate_command(command, input_path, output, model)
    check_model_type(model_type)
    start = time.monotonic()
    rows = read_input()
    rows_in = rows.count()
    if command == "train":
        train_click_model(rows, output, model_type)
    elif command == "test":
        evaluate_click_model(rows, model, output)
    else:
        predict_click_model(rows, model, output)
    elapsed = int((time.monotonic() - start) * 1000)
    return {"command": command, "rows_in": rows_in, "output": output, "elapsed_ms": elapsed}


def run_command_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """``train`` on the impressions, then ``test`` on them and ``predict`` on the bid requests with the
    model that it wrote; one report row for each command."""
    base = scratch_path(spark, "run_command")
    rows = []
    for command, table in (("train", "impressions"), ("test", "impressions"), ("predict", "bid_requests")):
        path = table_path(table_dir, table)
        model = None if command == "train" else f"{base}/train"
        rows.append(run_command(command, lambda: spark.read.parquet(path), path, f"{base}/{command}", model=model))
    return spark.createDataFrame(rows, "command string, rows_in bigint, output string, elapsed_ms bigint")
