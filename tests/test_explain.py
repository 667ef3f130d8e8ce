import itertools
import math
import time

import numpy as np
from pyspark.ml.functions import vector_to_array


from gamepulse.operators import explain
from gamepulse.operators import features as fops
from gamepulse.operators import models
from gamepulse.plans import features


def _small_tree():
    # node 0 splits feature 0 at 0.5; node 1 splits feature 1 at 2; node 2 splits feature 0 again at 0.8
    return explain.Tree(
        feature=[0, 1, 0, -1, -1, -1, -1],
        threshold=[0.5, 2.0, 0.8, 0, 0, 0, 0],
        left=[1, 3, 5, -1, -1, -1, -1],
        right=[2, 4, 6, -1, -1, -1, -1],
        value=[0, 0, 0, 1.0, 3.0, -2.0, 5.0],
        cover=[10, 6, 4, 2, 4, 1, 3],
    )


def _conditional(tree, x, subset, j=0):
    if tree.left[j] < 0:
        return tree.value[j]
    d = tree.feature[j]
    if d in subset:
        nxt = tree.left[j] if x[d] <= tree.threshold[j] else tree.right[j]
        return _conditional(tree, x, subset, nxt)
    l, r = tree.left[j], tree.right[j]
    return (tree.cover[l] * _conditional(tree, x, subset, l) + tree.cover[r] * _conditional(tree, x, subset, r)) / tree.cover[j]


def _brute_force(tree, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [k for k in range(m) if k != i]
        for size in range(m):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += w * (_conditional(tree, x, set(s) | {i}) - _conditional(tree, x, set(s)))
    return phi


def test_tree_shap_matches_brute_force():
    tree = _small_tree()
    xs = np.array([[0.2, 1.0, 7.0], [0.6, 3.0, 0.0], [0.9, 2.0, 1.0], [0.5, 2.5, 3.0]])
    phi = np.zeros_like(xs)
    explain.tree_shap(tree, xs, phi)
    for r in range(len(xs)):
        assert np.allclose(phi[r], _brute_force(tree, xs[r], 3), atol=1e-12)
        assert math.isclose(phi[r].sum() + tree.expected_value(), tree.predict(xs[r:r + 1])[0], abs_tol=1e-12)


def test_rows_are_explained_by_look_up():
    # a made-up full tree of depth 6: working every row out anew takes several times as long as allowed here
    inner, size = 63, 127
    nodes, rng = np.arange(size), np.random.default_rng(3)
    left = np.where(nodes < inner, 2 * nodes + 1, -1)
    cover = 64.0 / 2 ** np.floor(np.log2(nodes + 1))
    tree = explain.Tree(nodes % 8, rng.random(size), left, np.where(left < 0, -1, left + 1), rng.normal(size=size), cover)
    x = rng.random((200_000, 8))
    phi, started = np.zeros_like(x), time.process_time()
    explain.tree_shap(tree, x, phi)
    assert time.process_time() - started < 3
    assert np.allclose(phi[:50].sum(axis=1) + tree.expected_value(), tree.predict(x[:50]))


def test_shap_adds_up_to_model_log_odds(spark, sf):
    feats = fops.complete_rows(features.churn_features(spark, sf), fops.CHURN_FEATURES).cache()
    model = models.fit_classifier(feats, fops.CHURN_FEATURES, "is_churned", dict(maxIter=5, maxDepth=3, seed=1))
    trees, weights, classifier = explain.model_trees(spark, model)
    assert classifier and len(trees) == 5
    sample = feats.limit(20).toPandas()
    x = sample[fops.CHURN_FEATURES].to_numpy(dtype=float)
    phi = explain.shap_values(trees, weights, x, 2.0)
    base = 2.0 * sum(w * t.expected_value() for t, w in zip(trees, weights))
    scored = model.transform(spark.createDataFrame(sample)).select(vector_to_array("probability")[1].alias("p")).toPandas()
    log_odds = np.log(scored["p"] / (1 - scored["p"]))
    assert np.allclose(phi.sum(axis=1) + base, log_odds, atol=1e-6)
    imp = explain.mean_abs_shap(spark, model, feats, fops.CHURN_FEATURES).collect()
    assert sorted(r.feature for r in imp) == sorted(fops.CHURN_FEATURES)
    assert sum(r.is_top_driver for r in imp) == 1
    assert [r.importance_rank for r in sorted(imp, key=lambda r: -r.mean_abs_shap)] == list(range(1, 9))
    feats.unpersist()

