"""Shapley explanations of a boosted-tree model (path-dependent TreeSHAP).

The trees are read from the saved model (a few thousand nodes at most – bounded by the model,
not by the data) and broadcast. What a leaf contributes depends only on which features of its path
the row follows, at most 2**depth patterns. These values are worked out once per leaf; explaining
a row then is a look-up per leaf, done for whole batches in ``mapInPandas``. Each batch emits its
per-feature sums of |contribution|, and Spark adds them up.

Contributions are on the log-odds scale of the classifier: a boosted classifier's margin is the
weighted sum of its trees, and its log-odds are twice that margin.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.session import fresh_dir


class Tree:
    """Arrays of one regression tree, indexed by node id."""

    def __init__(self, feature, threshold, left, right, value, cover):
        self.feature = np.asarray(feature, dtype=np.int64)
        self.threshold = np.asarray(threshold, dtype=np.float64)
        self.left = np.asarray(left, dtype=np.int64)
        self.right = np.asarray(right, dtype=np.int64)
        self.value = np.asarray(value, dtype=np.float64)
        self.cover = np.asarray(cover, dtype=np.float64)
        self.tables = None  # filled by the first rows explained

    def predict(self, x: np.ndarray) -> np.ndarray:
        out = np.empty(x.shape[0])
        for r in range(x.shape[0]):
            j = 0
            while self.left[j] >= 0:
                j = self.left[j] if x[r, self.feature[j]] <= self.threshold[j] else self.right[j]
            out[r] = self.value[j]
        return out

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float(np.sum(self.value[leaves] * self.cover[leaves]) / self.cover[0])


def _leaf_paths(tree: Tree) -> list[tuple[int, list[int], list[float]]]:
    """Each leaf with the features on its path and the share of the training rows that their splits let through."""
    found = []

    def descend(j: int, shares: dict[int, float]) -> None:
        if tree.left[j] < 0:
            found.append((j, list(shares), list(shares.values())))
            return
        d = int(tree.feature[j])
        for child in (tree.left[j], tree.right[j]):
            descend(child, shares | {d: shares.get(d, 1.0) * tree.cover[child] / tree.cover[j]})

    descend(0, {})
    return found


def _contributions(shares: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Shapley values of leaves with ``k`` features each: leaf x feature x pattern.

    Bit ``i`` of a pattern says that the row follows the path at the splits of its feature ``i``.
    """
    k = shares.shape[1]
    follows = (np.arange(1 << k) >> np.arange(k)[:, None] & 1).astype(np.float64)
    out = np.empty((len(values), k, 1 << k))
    for i in range(k):
        sums = [np.ones((len(values), 1 << k))]  # over the sets of other features, by their size
        for j in range(k):
            if j != i:
                absent, present = [s * shares[:, j, None] for s in sums], [s * follows[j] for s in sums]
                sums = [absent[0], *(a + p for a, p in zip(absent[1:], present)), present[-1]]
        weight = sum(s / (k * comb(k - 1, size)) for size, s in enumerate(sums))
        out[:, i] = (follows[i] - shares[:, i, None]) * weight * values[:, None]
    return out


def _leaf_tables(tree: Tree) -> dict[int, tuple[list[int], np.ndarray]]:
    """Per leaf: the features on its path and their Shapley values for every pattern."""
    paths, tables = _leaf_paths(tree), {}
    for k in {len(features) for _, features, _ in paths} - {0}:
        same = [path for path in paths if len(path[1]) == k]
        leaves = [leaf for leaf, _, _ in same]
        found = _contributions(np.array([shares for _, _, shares in same]), tree.value[leaves])
        tables |= {leaf: (features, table) for (leaf, features, _), table in zip(same, found)}
    return tables


def tree_shap(tree: Tree, x: np.ndarray, phi: np.ndarray, scale: float = 1.0) -> None:
    """Add ``scale`` times the path-dependent TreeSHAP values of ``tree`` for rows ``x`` to ``phi``."""
    if tree.tables is None:
        tree.tables = _leaf_tables(tree)
    columns, sums = np.ascontiguousarray(x.T), np.zeros(x.shape[::-1])

    def descend(j: int, follows: dict[int, np.ndarray]) -> None:
        if tree.left[j] < 0:
            if follows:
                features, table = tree.tables[j]
                pattern = np.zeros(len(x), np.intp)
                for i, d in enumerate(features):
                    pattern |= follows[d].astype(np.intp) << i
                for d, values in zip(features, table):
                    sums[d] += values[pattern]
            return
        d = int(tree.feature[j])
        goes_left = columns[d] <= tree.threshold[j]
        for child, goes in ((tree.left[j], goes_left), (tree.right[j], ~goes_left)):
            descend(child, follows | {d: follows[d] & goes if d in follows else goes})

    descend(0, {})
    phi += scale * sums.T


def model_trees(spark: SparkSession, model: PipelineModel) -> tuple[list[Tree], list[float], bool]:
    """The trees, tree weights and whether it is a classifier, read from the saved model."""
    gbt = model.stages[-1]
    where = fresh_dir(spark, "tree-dump")
    gbt.write().save(where)
    nodes = spark.read.parquet(f"{where}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold",
    ).toPandas()
    trees = []
    for _, t in nodes.groupby("treeID", sort=True):
        t = t.sort_values("id")
        size = int(t["id"].max()) + 1
        feature, threshold = np.full(size, -1), np.zeros(size)
        left, right = np.full(size, -1), np.full(size, -1)
        value, cover = np.zeros(size), np.zeros(size)
        for r in t.itertuples(index=False):
            value[r.id] = r.prediction
            cover[r.id] = float(r.impurityStats[0])
            if r.leftChild >= 0:
                left[r.id], right[r.id] = r.leftChild, r.rightChild
                feature[r.id] = r.featureIndex
                threshold[r.id] = float(r.leftCategoriesOrThreshold[0])
        trees.append(Tree(feature, threshold, left, right, value, cover))
    classifier = "Classif" in type(gbt).__name__
    return trees, list(gbt.treeWeights), classifier


def shap_values(trees: list[Tree], weights: list[float], x: np.ndarray, margin_scale: float = 1.0) -> np.ndarray:
    phi = np.zeros_like(x, dtype=np.float64)
    for tree, w in zip(trees, weights):
        tree_shap(tree, x, phi, w * margin_scale)
    return phi


def mean_abs_shap(spark: SparkSession, model: PipelineModel, rows: DataFrame, features: list[str]) -> DataFrame:
    """Mean |Shapley contribution| per feature over all ``rows``, ranked, with the top driver."""
    trees, weights, classifier = model_trees(spark, model)
    scale = 2.0 if classifier else 1.0
    shared = spark.sparkContext.broadcast((trees, weights, scale))
    names = list(features)

    def explain_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees_, weights_, scale_ = shared.value
        for b in batches:
            if b.empty:
                continue
            x = b[names].to_numpy(dtype=np.float64)
            phi = shap_values(trees_, weights_, x, scale_)
            yield pd.DataFrame({"feature": names, "abs_sum": np.abs(phi).sum(axis=0), "rows": len(b)})

    sums = rows.select(*[F.col(c).cast("double") for c in names]).mapInPandas(
        explain_batches, "feature string, abs_sum double, rows long"
    )
    per = sums.groupBy("feature").agg((F.sum("abs_sum") / F.sum("rows")).alias("mean_abs_shap"))
    ranked = per.withColumn(
        "importance_rank", F.row_number().over(Window.orderBy(F.col("mean_abs_shap").desc(), "feature")).cast("int")
    )  # one row per feature
    return ranked.select("importance_rank", "feature", "mean_abs_shap", (F.col("importance_rank") == 1).alias("is_top_driver"))
