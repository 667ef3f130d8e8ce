"""Model jobs end to end with a small number of trees: artefacts, champion, scores, write-back."""

import os
import tempfile
import threading

from pyspark.sql import functions as F

from gamepulse.operators import models
from gamepulse.plans import training
from gamepulse.sources import store


def test_churn_train_score_and_explain(spark, sf):
    work = os.path.join(tempfile.mkdtemp(prefix="models-"), "m")
    scores = training.churn_train_and_score(spark, sf, n_trees=15, work=work)
    rows = scores.collect()
    assert rows and all(0.0 <= r.churn_risk_score <= 1.0 for r in rows)
    assert all(round(r.churn_risk_score, 4) == r.churn_risk_score for r in rows)
    assert len({r.user_id for r in rows}) == len(rows)
    runs = training.runs_table(spark, work).where("experiment = 'churn'").collect()
    assert sorted(r.candidate for r in runs) == [1, 2]
    assert all("auc" in r.metrics and r.train_rows > 0 for r in runs)
    assert training.champion_path(spark, f"{work}/champions", "churn") in {r.model_path for r in runs}
    snap = store.read_current(spark, f"{work}/user_daily_snapshot")
    scored = snap.where(F.col("churn_risk_score").isNotNull()).select("user_id").distinct().count()
    assert scored == len(rows)
    imp = training.shap_importance(spark, sf, n_trees=15, work=work).collect()
    assert len(imp) == 8 and sum(r.is_top_driver for r in imp) == 1
    # explanations reuse the recorded champion: no new runs were logged
    assert training.runs_table(spark, work).where("experiment = 'churn'").count() == 2


def test_ltv_train_and_select(spark, sf):
    work = os.path.join(tempfile.mkdtemp(prefix="models-"), "m")
    out = training.ltv_train_and_select(spark, sf, n_trees=15, work=work).collect()
    assert sorted(r.candidate for r in out) == [1, 2]
    assert sum(r.is_champion for r in out) == 1
    best = min(out, key=lambda r: (r.rmse, r.candidate))
    assert best.is_champion


def test_candidates_are_fitted_at_the_same_time(spark):
    together = threading.Barrier(2, timeout=30)

    def fit(params):
        together.wait()  # passes only while both candidates are being fitted
        return params["n"] * 10

    assert models.fit_candidates(spark, fit, [{"n": 1}, {"n": 2}]) == [10, 20]
