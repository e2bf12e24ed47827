"""Click models: one ``PipelineModel`` holding cleaning, category codes, vector and classifier.

Everything a model learned lives in the saved pipeline, so scoring never refits codes on a batch
and a row scores the same alone or in any batch. Balancing and splitting happen before fitting
because they apply only to training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions import features as fx
from clickcast.functions.layout import FEATURE_COLUMNS, indexed_name
from clickcast.operators.cleaning import cleaned_columns
from clickcast.operators.deep_tree import DeepTreeClassifier
from clickcast.operators.encoding import (
    OPEN_COLUMNS,
    CategoryCodes,
    fit_category_dictionary,
    known_values,
)
from clickcast.operators.sampling import DEFAULT_SEED, assign_folds, balance_with_counts, class_counts
from clickcast.sources.tables import materialize

RANDOM_FOREST = "RANDOM_FOREST"
LOGISTIC_REGRESSION = "LOGISTIC_REGRESSION"
DECISION_TREE = "DECISION_TREE"
MODEL_TYPES = (RANDOM_FOREST, LOGISTIC_REGRESSION, DECISION_TREE)

FEATURE_PREFIX = "feat_"
LABEL = "label_value"
LABEL_RAW = "label"
FEATURES = "features"

# Default classifier settings.
FOREST_TREES = 50
FOREST_DEPTH = 5
FOREST_MIN_BINS = 350
TREE_DEPTH = 30
TREE_MIN_BINS = 15000
TREE_FOLDS = 10
LOGISTIC_MAX_ITER = 10
LOGISTIC_REG = 0.3
LOGISTIC_ELASTIC_NET = 0.8
THRESHOLD = 0.5
TREE_MEMORY_MB = 64
PART_ROWS = 250_000  # encoded rows in a partition of a large table


def check_model_type(model_type: str) -> str:
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}; use one of {', '.join(MODEL_TYPES)}")
    return model_type


class ImpressionCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that adds the cleaned feature columns (``feat_<name>``) and, when the input
    has a label, the numeric label; raw columns are left untouched for export.

    It holds only its options, so it saves and loads with the pipeline.
    """

    interestMatch = Param(
        Params._dummy(), "interestMatch", "interest matching: substring or token",
        typeConverter=TypeConverters.toString,
    )

    @keyword_only
    def __init__(self, interestMatch: str = "substring"):
        super().__init__()
        self._setDefault(interestMatch="substring")
        self._set(**self._input_kwargs)

    def getInterestMatch(self) -> str:
        return self.getOrDefault(self.interestMatch)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        named = dict(zip(_cleaned_names(dataset), cleaned_columns(dataset, self.getInterestMatch(), keep=())))
        extra = [named["label"].alias(LABEL)] if "label" in named else []
        feats = [named[c].alias(FEATURE_PREFIX + c) for c in FEATURE_COLUMNS]
        return dataset.select("*", *extra, *feats)


def _cleaned_names(dataset: DataFrame) -> list[str]:
    """Names of :func:`cleaned_columns` (without kept columns), in the same order."""
    names = ["label"] if "label" in dataset.columns else []
    names += ["os", "appOrSite", "bidFloor", "publisher", "hour", "sizeReset", "media"]
    names += fx.interest_flag_names()
    return names


def feature_inputs(columns: Sequence[str] = FEATURE_COLUMNS) -> list[str]:
    return [FEATURE_PREFIX + c for c in columns]


@dataclass
class ClassifierSettings:
    """Settings of the three classifiers and their defaults."""

    num_trees: int = FOREST_TREES
    forest_depth: int = FOREST_DEPTH
    forest_min_bins: int = FOREST_MIN_BINS
    tree_depth: int = TREE_DEPTH
    tree_min_bins: int = TREE_MIN_BINS
    tree_folds: int = TREE_FOLDS
    max_iter: int = LOGISTIC_MAX_ITER
    reg_param: float = LOGISTIC_REG
    elastic_net: float = LOGISTIC_ELASTIC_NET
    threshold: float = THRESHOLD
    seed: int = DEFAULT_SEED
    one_hot: bool = False
    weight_col: str | None = None
    cv_parallelism: int = 4
    # Memory for one task's split statistics; tasks run side by side, so keep it modest.
    tree_memory_mb: int = TREE_MEMORY_MB


def make_classifier(model_type: str, max_codes: int, settings: ClassifierSettings):
    """The estimator for ``model_type`` with enough bins for every code."""
    check_model_type(model_type)
    common = dict(featuresCol=FEATURES, labelCol=LABEL)
    if settings.weight_col:
        common["weightCol"] = settings.weight_col
    if model_type == RANDOM_FOREST:
        return RandomForestClassifier(
            numTrees=settings.num_trees, maxDepth=settings.forest_depth, impurity="gini",
            maxBins=max(settings.forest_min_bins, max_codes), seed=settings.seed,
            maxMemoryInMB=settings.tree_memory_mb,
            cacheNodeIds=True,  # the same trees, without leading every row down from the root at each step
            **common,
        )
    if model_type == DECISION_TREE:
        tree = DecisionTreeClassifier(
            maxDepth=settings.tree_depth, impurity="gini",
            maxBins=max(settings.tree_min_bins, max_codes), seed=settings.seed,
            maxMemoryInMB=settings.tree_memory_mb, **common,
        )
        return tree if settings.weight_col else DeepTreeClassifier(tree)
    return LogisticRegression(
        maxIter=settings.max_iter, regParam=settings.reg_param, elasticNetParam=settings.elastic_net,
        threshold=settings.threshold, family="binomial", **common,
    )


def _tree_inputs(known: list[int], training_rows: int, folds: int = 0) -> VectorAssembler:
    """The assembler of the feature vector, after a check that trees can be grown on it.

    :data:`OPEN_COLUMNS` enter as numbers and the other features as categories: trees search splits
    over them ordered by click share. A tree needs at least as many rows as its largest category has
    codes.
    """
    most = max(n + 1 for c, n in zip(FEATURE_COLUMNS, known) if c not in OPEN_COLUMNS)
    rows = training_rows * (folds - 1) // folds if folds > 1 else training_rows
    if rows < most:
        raise ValueError(f"training needs at least {most} rows for its {most} category codes; got {rows}")
    return VectorAssembler(inputCols=[indexed_name(c) for c in FEATURE_COLUMNS], outputCol=FEATURES)


def _fit_codes(cleaned: DataFrame, max_categories: int | None = None) -> CategoryCodes:
    """Fit the category codes on the prefixed feature columns of ``cleaned``."""
    features = cleaned.select(*[F.col(FEATURE_PREFIX + c).alias(c) for c in FEATURE_COLUMNS])
    dictionary = materialize(fit_category_dictionary(features, FEATURE_COLUMNS, max_categories))
    return CategoryCodes(dictionary, inputCols=feature_inputs(), columns=list(FEATURE_COLUMNS), known=known_values(dictionary))


def require_both_classes(rows: DataFrame, label: str = "label") -> tuple[int, int]:
    positives, negatives = class_counts(rows, label)
    if positives == 0 or negatives == 0:
        raise ValueError(
            f"training needs clicks and non-clicks; got {positives} clicks and {negatives} non-clicks"
        )
    return positives, negatives


@dataclass
class FittedModel:
    """A fitted pipeline plus what the fit learned about the data."""

    pipeline: PipelineModel
    training_rows: int
    cv_metrics: list[float] | None = None


def fit_click_model(
    training: DataFrame,
    model_type: str = RANDOM_FOREST,
    settings: ClassifierSettings | None = None,
    interest_match: str = "substring",
    max_categories: int | None = None,
    fold_seed: int | None = None,
) -> FittedModel:
    """Fit cleaning, codes and classifier on ``training`` (raw impressions with a label).

    Codes are fitted on exactly these rows. The training rows are persisted for the duration of
    the fit (the dictionary, the class check and the learner each read them) and released after.
    """
    settings = settings or ClassifierSettings()
    check_model_type(model_type)
    if "label" not in training.columns:
        raise ValueError("training input has no 'label' column")
    cleaner = ImpressionCleaner(interestMatch=interest_match)
    cleaned = cleaner.transform(training)
    narrow = [c for c in ("impid", LABEL_RAW, LABEL) if c in cleaned.columns] + feature_inputs()
    if settings.weight_col:
        narrow.append(settings.weight_col)
    folds = settings.tree_folds if model_type == DECISION_TREE else 0
    narrowed = cleaned.select(*narrow)
    if folds and folds > 1:
        narrowed = assign_folds(narrowed, folds, settings.seed if fold_seed is None else fold_seed,
                                out="__fold")
    persisted = narrowed.persist()
    try:
        positives, negatives = require_both_classes(persisted, LABEL_RAW)
        indexer = _fit_codes(persisted, max_categories)
        known = indexer.getOrDefault("known")
        stages = [indexer]
        coded = indexer.transform(persisted)
        if settings.one_hot:
            # Plain numeric copies of the codes carry no category metadata, so the encoder treats all alike.
            plain = SQLTransformer(
                statement="SELECT *, "
                + ", ".join(f"`{indexed_name(c)}` + 0.0 AS `{indexed_name(c)}_code`" for c in FEATURE_COLUMNS)
                + " FROM __THIS__"
            )
            coded = plain.transform(coded)
            stages.append(plain)
            encoder = OneHotEncoder(
                inputCols=[indexed_name(c) + "_code" for c in FEATURE_COLUMNS],
                outputCols=[indexed_name(c) + "_onehot" for c in FEATURE_COLUMNS],
                dropLast=False, handleInvalid="keep",
            ).fit(coded)
            coded = encoder.transform(coded)
            assembler = VectorAssembler(
                inputCols=[indexed_name(c) + "_onehot" for c in FEATURE_COLUMNS], outputCol=FEATURES
            )
            stages.append(encoder)
        else:
            assembler = _tree_inputs(known, positives + negatives, folds)
        stages.append(assembler)
        assembled = assembler.transform(coded)
        estimator = make_classifier(model_type, max(known) + 1, settings)
        cv_metrics = None
        if folds and folds > 1:
            cv = CrossValidator(
                estimator=estimator,
                estimatorParamMaps=ParamGridBuilder().build(),
                evaluator=BinaryClassificationEvaluator(
                    labelCol=LABEL, rawPredictionCol="rawPrediction", metricName="areaUnderROC", numBins=0
                ),
                foldCol="__fold",
                numFolds=folds,
                parallelism=settings.cv_parallelism,
            )
            cv_model = cv.fit(assembled)
            classifier = cv_model.bestModel
            cv_metrics = list(cv_model.avgMetrics)
        else:
            classifier = estimator.fit(assembled)
        stages.append(classifier)
        pipeline = PipelineModel(stages=[cleaner, *stages])
        return FittedModel(pipeline, positives + negatives, cv_metrics)
    finally:
        persisted.unpersist()


def click_probability(probability: str = "probability"):
    """Probability of a click (class 1.0) from the model's probability vector."""
    return F.get(vector_to_array(F.col(probability)), 1)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score raw impressions; adds ``click_probability`` and ``predicted`` (1.0 when > 0.5).

    No refit, and every row on its own; only a large dictionary of codes adds a shuffle.
    """
    scored = model.transform(rows)
    prob = click_probability()
    return scored.withColumn("click_probability", prob).withColumn(
        "predicted", F.when(F.col("click_probability") > F.lit(THRESHOLD), F.lit(1.0)).otherwise(F.lit(0.0))
    )


def scored_rows(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("impid",)) -> DataFrame:
    """(keep..., label, probability, prediction) for labelled rows."""
    s = score(model, rows)
    return s.select(
        *[c for c in keep if c in rows.columns],
        fx.encode_label("label").alias("label"),
        F.col("click_probability").alias("probability"),
        F.col("predicted").alias("prediction"),
    )


def feature_importances(model: PipelineModel, columns: Sequence[str] = FEATURE_COLUMNS) -> list[tuple[str, int, float]]:
    """(feature, slot, importance) from the pipeline's tree classifier."""
    classifier = model.stages[-1]
    imp = classifier.featureImportances.toArray()
    return [(c, i, float(imp[i])) for i, c in enumerate(columns)]


@dataclass
class EncodedRows:
    """Balanced rows encoded for a learner: ``impid``, the numeric label and the feature vector."""

    rows: DataFrame
    max_codes: int


def encoded_training_rows(impressions: DataFrame, seed: int = DEFAULT_SEED,
                          interest_match: str = "substring", folds: int = 0) -> EncodedRows:
    """Balance, clean and encode labelled impressions with codes fitted on the kept rows.

    The encoded rows are written once to the shared checkpoint folder, because learners and
    cross-validation read them many times. They get few partitions: at each step, a tree learner makes
    and merges statistics for every one of them.
    """
    balanced, positives, negatives = balance_with_counts(impressions, seed=seed)
    cleaned = ImpressionCleaner(interestMatch=interest_match).transform(balanced).select(
        *[c for c in ("impid",) if c in balanced.columns], LABEL, *feature_inputs()
    )
    cleaned = materialize(cleaned)
    indexer = _fit_codes(cleaned)
    known = indexer.getOrDefault("known")
    kept = positives + min(positives, negatives)
    assembler = _tree_inputs(known, kept, folds)
    assembled = assembler.transform(indexer.transform(cleaned))
    rows = assembled.select(*[c for c in ("impid",) if c in cleaned.columns], LABEL, FEATURES)
    parts = max(4 * rows.sparkSession.sparkContext.defaultParallelism, kept // PART_ROWS)
    return EncodedRows(materialize(rows.coalesce(parts)), max(known) + 1)
