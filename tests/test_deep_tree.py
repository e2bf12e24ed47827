import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from clickcast.operators.deep_tree import DeepTreeClassifier
from clickcast.operators.models import DECISION_TREE, ClassifierSettings, make_classifier


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose labels are close to chance, so that the tree gets deep."""
    draw = [F.pmod(F.xxhash64("id", F.lit(k)), F.lit(n)).cast("double") for k, n in enumerate((150, 7, 2, 10))]
    about = [{}, *({"ml_attr": {"type": "nominal", "num_vals": n}} for n in (8, 2))]
    made = spark.range(1500).select(*[d.alias(f"x{k}", metadata=about[k]) for k, d in enumerate(draw[:3])],
                                    (draw[3] < 3 + draw[2] * 3).cast("double").alias("y"))
    return VectorAssembler(inputCols=["x0", "x1", "x2"], outputCol="f").transform(made).select("f", "y").persist()


@pytest.mark.parametrize("max_depth, leaf_rows", [(30, 1500), (6, 1500), (30, 400)])
def test_deep_tree_is_the_one_that_mllib_grows(rows, max_depth, leaf_rows):
    tree = DecisionTreeClassifier(featuresCol="f", labelCol="y", maxDepth=max_depth, maxBins=1000, seed=1)
    alone, deep = tree.fit(rows), DeepTreeClassifier(tree, leaf_rows, upper_depths=(2, 4), alone_rows=0).fit(rows)
    assert alone.depth > 4 and deep.getMaxDepth() == max_depth
    assert deep.toDebugString.split("\n")[1:] == alone.toDebugString.split("\n")[1:]
    assert deep.featureImportances == alone.featureImportances
    assert deep.transform(rows).select("probability").collect() == alone.transform(rows).select("probability").collect()


def test_mllib_grows_only_the_upper_levels_of_a_click_tree(rows, monkeypatch):
    grown, fit = [], DecisionTreeClassifier.fit
    monkeypatch.setattr(DecisionTreeClassifier, "fit", lambda self, *a: grown.append(self.getMaxDepth()) or fit(self, *a))
    tree = make_classifier(DECISION_TREE, 150, ClassifierSettings())
    tree.alone_rows = 0
    model = tree.fit(rows.withColumnsRenamed({"f": "features", "y": "label_value"}))
    assert model.depth > 8 and grown == [8]
