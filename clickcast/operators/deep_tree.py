"""Deep decision trees in time that grows with the rows, not with nodes times bins.

MLlib collects statistics for every bin of every feature at each node. That suits the upper nodes, but a deep
tree has mostly nodes of a few rows, each with statistics for thousands of bins. So MLlib grows the upper levels,
and the rows under each of their leaves are then brought together and split further by the same rule, looking
only at the values that occur. The result is the tree that MLlib would have grown alone, as its own kind of model.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.sources.tables import materialize, scratch_path

UPPER_DEPTHS = (8, 12, 16, 20, 24)
LEAF_ROWS = 500_000  # most rows under one leaf of the upper levels; beyond that they get deeper
ALONE_ROWS = 10_000  # fewer rows than this MLlib grows to the end itself, as the steps in between would take longer
PACK_ROWS = 50_000  # rows that a task takes on average
PURE = 2.0**-52  # impurity under which a node is not split
NODE = ("id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double, leftChild int, "
        "rightChild int, split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>")
NODE_COLUMNS = ("id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild", "split")
NO_SPLIT = (-1, [], -1)


def _gini(rows: np.ndarray, clicks: np.ndarray) -> np.ndarray:
    return 1.0 - ((rows - clicks) / rows) ** 2 - (clicks / rows) ** 2


def _best_splits(node: np.ndarray, bins: np.ndarray, label: np.ndarray, widths: Sequence[int], nominal: Sequence[bool],
                 rows: np.ndarray, clicks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gain and feature of each node's best split (0 and -1 without one), and the rows that go left by it."""
    best, feature, left = np.zeros(len(rows)), np.full(len(rows), -1), np.zeros(len(node), bool)
    impurity = _gini(rows, clicks)
    for f, width in enumerate(widths):
        key = node * width + bins[f]
        if len(rows) * width <= 4 * len(node):
            cells = np.flatnonzero(np.bincount(key))
            place = np.zeros(len(rows) * width, np.int64)
            place[cells] = np.arange(len(cells))
            cell = place[key]
        else:
            cells, cell = np.unique(key, return_inverse=True)
        n, n1, owner = np.bincount(cell), np.bincount(cell, label), cells // width
        if nominal[f]:  # categories in the order of their clicks
            order = np.lexsort((cells, n1, owner))
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            n, n1, cell = n[order], n1[order], rank[cell]
        start = np.searchsorted(owner, np.arange(len(rows)))
        n, n1 = np.cumsum(n), np.cumsum(n1)
        n, n1 = n - np.append(0, n)[start][owner], n1 - np.append(0.0, n1)[start][owner]
        rest, rest1 = rows[owner] - n, clicks[owner] - n1
        inner = np.flatnonzero(rest)
        gain = np.full(len(n), -1.0)
        a, b, total = n[inner], rest[inner], rows[owner[inner]]
        gain[inner] = impurity[owner[inner]] - a / total * _gini(a, n1[inner]) - b / total * _gini(b, rest1[inner])
        most = np.maximum.reduceat(gain, start)
        top = np.flatnonzero(gain == most[owner])[::-1]
        cut = np.empty(len(rows), np.int64)
        cut[owner[top]] = top  # the first of equal ones
        better = most > best
        best[better], feature[better] = most[better], f
        moved = better[node]
        left[moved] = cell[moved] <= cut[node[moved]]
    return best, feature, left


def grow(leaf: np.ndarray, depth: np.ndarray, x: np.ndarray, label: np.ndarray, max_depth: int, values: dict[int, np.ndarray],
         categories: Sequence[int]) -> pd.DataFrame:
    """The subtree under each of ``leaf``, its nodes numbered from 0 in preorder.

    ``depth`` is that of each row's leaf. ``values`` has the sorted training values of each numeric feature, and
    ``categories`` the number of categories of the others.
    """
    nominal = [f not in values for f in range(x.shape[1])]
    bins = np.stack([x[:, f].astype(np.int64) if nominal[f] else np.searchsorted(values[f], x[:, f]) for f in range(x.shape[1])])
    widths = [categories[f] if nominal[f] else len(values[f]) for f in range(x.shape[1])]
    tops, first, node = np.unique(leaf, return_index=True, return_inverse=True)
    level, levels = pd.DataFrame({"leaf": tops, "depth": depth[first]}), []
    while len(level):
        rows, clicks = np.bincount(node), np.bincount(node, label)
        level["rows"], level["clicks"], level["impurity"] = rows, clicks, _gini(rows, clicks)
        open_nodes = (level["impurity"].to_numpy() >= PURE) & (level["depth"].to_numpy() < max_depth)
        number = np.cumsum(open_nodes) - 1
        kept = open_nodes[node]
        node, bins, label = number[node[kept]], bins[:, kept], label[kept]
        gain, feature, value = np.full(len(level), -1.0), np.full(len(level), -1), np.full(len(level), None, object)
        if len(node):
            best, by, left = _best_splits(node, bins, label, widths, nominal, rows[open_nodes], clicks[open_nodes])
            split = by >= 0
            gain[open_nodes], feature[open_nodes] = np.where(split, best, -1.0), by
            kept = split[node]
            node, bins, label, left, by = (np.cumsum(split) - 1)[node[kept]], bins[:, kept], label[kept], left[kept], by[split]
            # What went left tells the split: its categories, or its largest value.
            seen = np.unique(np.stack([node[left], bins[by[node[left]], np.flatnonzero(left)]]), axis=1)
            for at, f, found in zip(np.flatnonzero(feature >= 0), by, np.split(seen[1], np.flatnonzero(np.diff(seen[0])) + 1)):
                value[at] = found.astype(float) if nominal[f] else values[f][found[-1]:found[-1] + 2].mean(keepdims=True)
            node = 2 * node + ~left
        level["gain"], level["feature"], level["value"] = gain, feature, value
        levels.append(level)
        parents = level[feature >= 0]
        level = pd.DataFrame({"leaf": np.repeat(parents["leaf"].to_numpy(), 2), "depth": np.repeat(parents["depth"].to_numpy() + 1, 2)})
    return _numbered(levels)


def _numbered(levels: list[pd.DataFrame]) -> pd.DataFrame:
    """Merge sibling leaves that predict the same, and number each subtree's nodes in preorder."""
    below = None
    for level in reversed(levels):
        level["prediction"] = (level["clicks"] > level["rows"] - level["clicks"]).astype(float)
        level["size"], inner = 1, np.flatnonzero(level["feature"] >= 0)
        if len(inner):
            size, says = below["size"].to_numpy().reshape(-1, 2), below["prediction"].to_numpy().reshape(-1, 2)
            merged = (size.sum(1) == 2) & (says[:, 0] == says[:, 1])
            sizes, features = level["size"].to_numpy().copy(), level["feature"].to_numpy().copy()
            sizes[inner] = np.where(merged, 1, 1 + size.sum(1))
            level["parent_of"] = -1
            level.loc[level.index[inner], "parent_of"] = np.arange(len(inner))
            features[inner[merged]] = -1
            level["size"], level["feature"] = sizes, features
        below = level
    levels[0]["id"] = 0
    for level, lower in zip(levels, levels[1:]):
        inner = level[level["parent_of"] >= 0]
        kept, left = (inner["feature"] >= 0).to_numpy(), lower["size"].to_numpy()[::2]
        first = np.where(kept & (inner["id"] >= 0), inner["id"] + 1, -1)
        lower["id"] = np.stack([first, np.where(first >= 0, first + left, -1)], axis=1).ravel()
        level["right"] = -1
        level.loc[inner.index, "right"] = lower["id"].to_numpy()[1::2]
    nodes = pd.concat(levels, ignore_index=True)
    return nodes[nodes["id"] >= 0]


def _saved(nodes: pd.DataFrame, categories: Sequence[int]) -> Iterator[tuple]:
    """The nodes in the layout of a saved tree."""
    for r in nodes.itertuples():
        about = (r.leaf, r.size, r.id, r.prediction, r.impurity, [float(r.rows - r.clicks), float(r.clicks)], r.rows)
        if r.feature < 0:
            yield *about, -1.0, -1, -1, NO_SPLIT
        else:
            yield *about, r.gain, r.id + 1, int(r.right), (r.feature, r.value, categories[r.feature] or -1)


def _assemble(top: list, roots: dict[int, tuple[int, float]]) -> tuple[list[tuple], list[tuple[int, int]]]:
    """The upper nodes with their final numbers, and the number of each subtree's root."""
    leaves = {r["id"]: k for k, r in enumerate(r for r in top if r["leftChild"] < 0)}
    size, says = {}, {}
    for r in reversed(top):  # children have larger numbers than their parents
        i, a, b = r["id"], r["leftChild"], r["rightChild"]
        if i in leaves:
            size[i], says[i] = roots[leaves[i]]
        else:
            merged = size[a] == size[b] == 1 and says[a] == says[b]
            size[i], says[i] = 1 if merged else 1 + size[a] + size[b], r["prediction"]
    number, upper, starts = {0: 0}, [], []
    for r in top:
        i, a, b = r["id"], r["leftChild"], r["rightChild"]
        if i not in number:
            continue
        if i in leaves:
            starts.append((leaves[i], number[i]))
            continue
        about = (number[i], r["prediction"], r["impurity"], r["impurityStats"], r["rawCount"])
        if size[i] == 1:
            upper.append((*about, -1.0, -1, -1, NO_SPLIT))
        else:
            number[a], number[b] = number[i] + 1, number[i] + 1 + size[a]
            upper.append((*about, r["gain"], number[a], number[b], tuple(r["split"])))
    return upper, starts


class DeepTreeClassifier(Estimator):
    """Grows the tree that ``tree`` describes, for labels 0 and 1 and rows of equal weight.

    Features without category metadata are numbers. ``tree`` must allow a bin for each of their values.
    """

    def __init__(self, tree: DecisionTreeClassifier, leaf_rows: int = LEAF_ROWS, upper_depths: Sequence[int] = UPPER_DEPTHS,
                 alone_rows: int = ALONE_ROWS):
        super().__init__()
        self.tree, self.leaf_rows, self.upper_depths, self.alone_rows = tree, leaf_rows, tuple(upper_depths), alone_rows

    def _fit(self, dataset: DataFrame) -> DecisionTreeClassificationModel:
        tree, spark = self.tree, dataset.sparkSession
        max_depth, features, label = tree.getMaxDepth(), tree.getFeaturesCol(), tree.getLabelCol()
        if dataset.count() < self.alone_rows:
            return tree.fit(dataset)
        folder = scratch_path(spark, "deep_tree")
        for k, upper_depth in enumerate([d for d in self.upper_depths if d < max_depth] + [max_depth]):
            upper = tree.copy({tree.maxDepth: upper_depth}).fit(dataset)
            if upper_depth == max_depth:
                return upper
            upper.save(f"{folder}/upper-{k}")
            top = spark.read.parquet(f"{folder}/upper-{k}/data").orderBy("id").collect()
            if max(r["rawCount"] for r in top if r["leftChild"] < 0) <= self.leaf_rows:
                break

        categories = [0] * upper.numFeatures
        for a in dataset.schema[features].metadata.get("ml_attr", {}).get("attrs", {}).get("nominal", []):
            categories[a["idx"]] = a["num_vals"]
        rows = upper.setLeafCol("leaf").transform(dataset.select(features, label)).select(
            F.col("leaf").cast("int").alias("leaf"), vector_to_array(features).alias("x"), F.col(label).alias("y"))
        numeric = [f for f, n in enumerate(categories) if not n]
        found = dataset.select(vector_to_array(features).alias("x")).agg(F.count("*"), *[F.collect_set(F.col("x")[f]) for f in numeric]).first()
        values = {f: np.sort(v) for f, v in zip(numeric, found[1:])}
        depths, of_leaf = {0: 0}, []
        for r in top:
            if r["leftChild"] < 0:
                of_leaf.append(depths[r["id"]])
            else:
                depths[r["leftChild"]] = depths[r["rightChild"]] = depths[r["id"]] + 1

        def subtrees(pack: pd.DataFrame) -> pd.DataFrame:
            leaf = pack["leaf"].to_numpy()
            nodes = grow(leaf, np.array(of_leaf)[leaf], np.stack(pack["x"].to_numpy()), pack["y"].to_numpy(), max_depth, values, categories)
            return pd.DataFrame(list(_saved(nodes, categories)), columns=["leaf", "size", *NODE_COLUMNS])

        packs = max(top[0]["rawCount"] // PACK_ROWS, 4 * spark.sparkContext.defaultParallelism)
        grown = materialize(rows.groupBy(F.pmod("leaf", F.lit(packs))).applyInPandas(subtrees, f"leaf int, size int, {NODE}"))
        roots = {r["leaf"]: (r["size"], r["prediction"]) for r in grown.where("id = 0").select("leaf", "size", "prediction").collect()}
        placed, starts = _assemble(top, roots)
        moved = [(F.col(c) + F.when(F.col(c) >= 0, F.col("start")).otherwise(0)).alias(c) if c in ("id", "leftChild", "rightChild") else F.col(c)
                 for c in NODE_COLUMNS]
        lower = grown.join(F.broadcast(spark.createDataFrame(starts, "leaf int, start int")), "leaf").select(*moved)
        lower.unionByName(spark.createDataFrame(placed, NODE)).write.parquet(f"{folder}/tree/data")
        metadata = json.loads(spark.read.text(f"{folder}/upper-{k}/metadata").first()[0])
        metadata["paramMap"]["maxDepth"] = max_depth
        spark.createDataFrame([(json.dumps(metadata),)], "value string").coalesce(1).write.text(f"{folder}/tree/metadata")
        return DecisionTreeClassificationModel.load(f"{folder}/tree")
