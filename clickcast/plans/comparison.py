"""Whether another model would do better: challengers of stored models, and retraining over time."""

from __future__ import annotations

import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions import features as fx
from clickcast.functions.layout import FEATURE_COLUMNS, indexed_name
from clickcast.operators import evaluation as ev
from clickcast.operators.models import FEATURES, RANDOM_FOREST, ClassifierSettings, fit_click_model, make_classifier, score, scored_rows
from clickcast.operators.rate_encoding import out_of_fold_rates, training_rates
from clickcast.operators.sampling import DEFAULT_SEED, balance_classes, content_hash, split_sides
from clickcast.plans.training import TRAIN_SHARE, train_click_model
from clickcast.sources.csv import write_csv
from clickcast.sources.model_store import load_model
from clickcast.sources.score_store import store_scores, stored_scores
from clickcast.sources.tables import materialize, read_table, scratch_path

CANDIDATE = "candidate"
CUTOFF = datetime.datetime(2026, 3, 23, tzinfo=datetime.timezone.utc)
START = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
WEEK = 7 * 24 * 3600


RATED_COLUMNS = ("publisher", "media")


def compare_rates_with_codes(impressions: DataFrame) -> DataFrame:
    """``features, auc``: the held-out ROC area of a forest that gets publisher and media as click rates, and of
    one that gets them as category codes. Both see the same rows and otherwise the same features."""
    train, held_out = split_sides(impressions.withColumn("media", fx.fill_media("media")), TRAIN_SHARE)
    # Rates come from all training rows, as balanced ones would make clicks look too frequent. Balancing, both
    # models and the ranking of scores read their rows several times, so these are written first.
    balanced = materialize(balance_classes(materialize(out_of_fold_rates(train, RATED_COLUMNS).drop("fold"))))
    tested = materialize(training_rates(held_out, train, RATED_COLUMNS))
    with_codes = fit_click_model(balanced).pipeline
    cleaner, codes, _, _ = with_codes.stages
    coded = PipelineModel(stages=[cleaner, codes])
    others = [indexed_name(c) for c in FEATURE_COLUMNS if c not in RATED_COLUMNS]
    inputs = VectorAssembler(inputCols=others + [f"{c}_rate" for c in RATED_COLUMNS], outputCol=FEATURES)
    forest = make_classifier(RANDOM_FOREST, max(codes.getOrDefault("known")) + 1, ClassifierSettings())
    with_rates = PipelineModel(stages=[coded, inputs, forest.fit(inputs.transform(coded.transform(balanced)))])
    scored = [scored_rows(model, tested).withColumn("features", F.lit(name))
              for name, model in (("click rates", with_rates), ("category codes", with_codes))]
    pairs = materialize(scored[0].unionByName(scored[1]).select("features", "label", "probability"))
    return ev.roc_auc(pairs, ["features"], score="probability")


def click_rate_encoding(spark: SparkSession, table_dir: str) -> DataFrame:
    """Publisher and media of every impression as click rates that don't know the row's own label. Whether a
    forest gains by them is written beside, as comma-separated text."""
    impressions = read_table(spark, table_dir, "impressions")
    write_csv(compare_rates_with_codes(impressions), scratch_path(spark, "click_rate_encoding") + "/report")
    encoded = out_of_fold_rates(impressions.withColumn("media", fx.fill_media("media")), RATED_COLUMNS)
    return encoded.select("impid", "publisher", "media", fx.encode_label("label").alias("label"), "fold", "publisher_rate", "media_rate")


def candidate_scores(impressions: DataFrame, model_path: str, cutoff: datetime.datetime, name: str = CANDIDATE) -> DataFrame:
    """Train a model on the impressions before ``cutoff`` and score the impids that only occur from then on.

    The model is saved to ``model_path``. Each impid gets one score, from the same one of its rows in every
    run. The result has the layout of stored scores.
    """
    before = fx.epoch_seconds_lenient("timestamp") < F.lit(int(cutoff.timestamp()))
    older, newer = impressions.where(before), impressions.where(~before & F.col("impid").isNotNull())
    train_click_model(older, model_path)
    fresh = newer.join(older.select("impid"), "impid", "left_anti").select(*impressions.columns)
    others = [c for c in impressions.columns if c not in ("impid", "label")]
    one_each = fresh.groupBy("impid").agg(F.min_by(F.struct(*others), content_hash(fresh, DEFAULT_SEED, "pick", others)).alias("row"))
    return score(load_model(model_path), one_each.select("impid", "row.*")).select(
        "impid", F.lit(name).alias("model"), F.col("click_probability").alias("score"), F.col("predicted").alias("prediction"),
        F.current_timestamp().alias("scored_at"))


def challenge(scores: DataFrame, impressions: DataFrame, name: str = CANDIDATE) -> DataFrame:
    """Compare the stored scores of model ``name`` with those of every other model, on the impressions that
    both scored.

    ``model, pairs, clicks, stored_auc, candidate_auc``. A model's latest score of an impression counts, at
    equal times the highest. Both areas come from the same pairs, and are null without clicks or non-clicks.
    """
    latest = scores.where("impid IS NOT NULL AND score IS NOT NULL").groupBy("model", "impid").agg(
        F.max(F.struct("scored_at", "score"))["score"].alias("score"))
    new = latest.where(F.col("model") == name).select("impid", F.col("score").alias("new_score"))
    pairs = latest.where(F.col("model") != name).join(new, "impid").join(ev.impression_labels(impressions), "impid")
    both = F.explode(F.array(*[F.struct(F.lit(of).alias("of"), F.col(c).alias("score")) for of, c in (("stored", "score"), ("new", "new_score"))]))
    pairs = materialize(pairs.select("model", "label", both.alias("s")).select("model", "label", "s.of", "s.score"))
    counts = pairs.where("of = 'new'").groupBy("model").agg(F.count("*").alias("pairs"), F.count_if(F.col("label") == 1.0).alias("clicks"))
    areas = ev.roc_auc(pairs, ["model", "of"]).groupBy("model").agg(
        F.max(F.when(F.col("of") == "stored", F.col("auc"))).alias("stored_auc"),
        F.max(F.when(F.col("of") == "new", F.col("auc"))).alias("candidate_auc"))
    return counts.join(areas, "model").select("model", "pairs", "clicks", "stored_auc", "candidate_auc")


def challenge_stored_models(spark: SparkSession, table_dir: str, cutoff: datetime.datetime = CUTOFF) -> DataFrame:
    """Train a candidate on older impressions, store its scores of newer ones beside those of the stored
    models, and compare it with each of them."""
    base = scratch_path(spark, "challenge_stored_models")
    impressions = read_table(spark, table_dir, "impressions")
    store = store_scores(read_table(spark, table_dir, "model_scores"), f"{base}/scores")
    store_scores(candidate_scores(impressions, f"{base}/model", cutoff), store)
    return challenge(stored_scores(spark, store), impressions)


def backtest(impressions: DataFrame, folder: str, start: datetime.datetime) -> DataFrame:
    """Test each week on a model trained on all weeks before it, and on one trained on the first week only.

    ``week_start, train_rows, test_rows, test_clicks, fresh_auc, stale_auc`` for each week after the first
    that has rows. The first week also holds all earlier rows; rows without a time are left out. ``folder``
    takes the rows, sorted into weeks once so that each model reads only its own, and the models.
    """
    spark = impressions.sparkSession
    week = F.floor((fx.epoch_seconds_lenient("timestamp") - F.lit(int(start.timestamp()))) / F.lit(WEEK))
    dated = impressions.where(F.col("timestamp").isNotNull()).withColumn("week", F.greatest(week, F.lit(0)).cast("int"))
    dated.write.partitionBy("week").parquet(f"{folder}/weeks")
    rows = spark.read.schema(dated.schema).parquet(f"{folder}/weeks")
    counts = rows.groupBy("week").agg(F.count("*").alias("n"), F.count_if(fx.is_click("label")).alias("clicks")).orderBy("week").collect()
    trained: dict[int, str] = {}  # rows before a week's model was trained on, to the model
    tested, report, before = [], [], 0
    first = sum(r["n"] for r in counts if r["week"] == 0)
    for r in counts:
        if r["week"] > 0:
            for name, upto, n in (("stale", 1, first), ("fresh", r["week"], before)):
                if n not in trained:  # the first week alone, or more rows than any model before had
                    trained[n] = f"{folder}/model-{n}"
                    train_click_model(rows.where(F.col("week") < upto).drop("week"), trained[n])
                scored = score(load_model(trained[n]), rows.where(F.col("week") == r["week"]))
                tested.append(scored.select("week", F.lit(name).alias("of"), fx.encode_label("label").alias("label"),
                                            F.col("click_probability").alias("score")))
            day = (start + datetime.timedelta(weeks=r["week"])).date()
            report.append((r["week"], day, before, r["n"], r["clicks"]))
        before += r["n"]
    report = spark.createDataFrame(report, "week int, week_start date, train_rows bigint, test_rows bigint, test_clicks bigint")
    if not tested:
        return report.drop("week").withColumns({c: F.lit(None).cast("double") for c in ("fresh_auc", "stale_auc")})
    pairs = tested[0]
    for more in tested[1:]:
        pairs = pairs.unionByName(more)
    areas = ev.roc_auc(pairs, ["week", "of"]).groupBy("week").agg(
        *[F.max(F.when(F.col("of") == name, F.col("auc"))).alias(f"{name}_auc") for name in ("fresh", "stale")])
    return report.join(areas, "week").drop("week")


def retraining_backtest(spark: SparkSession, table_dir: str, start: datetime.datetime = START) -> DataFrame:
    """Whether weekly retraining pays, over all weeks of the impressions."""
    return backtest(read_table(spark, table_dir, "impressions"), scratch_path(spark, "retraining_backtest"), start)
