"""Weekly model jobs: churn training, selection, scoring and write-back; lifetime-value
training and selection; and Shapley explanations of the churn champion.

Every job keeps its artefacts under one work folder (the session's shared checkpoint folder by
default): the feature table, the runs table, saved models, the champion record and the scores.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import backtest, explain
from gamepulse.operators import features as fops
from gamepulse.operators import models, risk
from gamepulse.plans import features as fplans
from gamepulse.plans import inputs
from gamepulse.plans import players as pplans
from gamepulse.session import work_dir
from gamepulse.sources import store
from gamepulse.sources.tables import as_date

AS_OF = "2026-05-01"


def _paths(spark: SparkSession, work: str | None, *key) -> dict[str, str]:
    """Artefact folders. Without ``work`` they live in a models folder of the shared work
    folder named after the inputs and settings, so later jobs over the same inputs (scoring,
    explanations) find the champion trained earlier."""
    digest = hashlib.sha1("|".join(str(k) for k in key).encode()).hexdigest()[:12]
    base = work or f"{work_dir(spark)}/models-{digest}"
    return {
        "base": base,
        "churn_features": f"{base}/churn_features",
        "ltv_features": f"{base}/ltv_features",
        "runs": f"{base}/model_runs",
        "models": f"{base}/saved_models",
        "champions": f"{base}/champions",
        "scores": f"{base}/churn_scores",
        "snapshot": f"{base}/user_daily_snapshot",
    }


def _shared_snapshot(spark: SparkSession, paths: dict, work: str | None, root: str) -> str:
    """Where the scored snapshot lives: one place for all weekly runs, so that each finds the scores
    of those before."""
    if work:
        return paths["snapshot"]
    return f"{work_dir(spark)}/scored-{hashlib.sha1(root.encode()).hexdigest()[:12]}/user_daily_snapshot"


#: Training rows in a partition, and the fewest partitions.
PART_ROWS, LEAST_PARTS = 200_000, 8


def _dealt(train: DataFrame, rows: int) -> DataFrame:
    """Partitions by player, as many as the number of rows asks for: boosting draws its samples per
    partition, so the model must not depend on files or on settings of the cluster."""
    return train.repartition(max(LEAST_PARTS, -(-rows // PART_ROWS)), "user_id")


def _record_champion(spark: SparkSession, path: str, experiment: str, model_path: str, metric: str, value) -> None:
    row = [(experiment, model_path, metric, None if value is None else float(value))]
    store.replace_table(spark.createDataFrame(row, "experiment string, model_path string, metric string, value double"),
                        f"{path}/{experiment}")


def champion_path(spark: SparkSession, champions: str, experiment: str) -> str | None:
    rec = store.read_current(spark, f"{champions}/{experiment}")
    if rec is None:
        return None
    rows = rec.select("model_path").limit(1).collect()
    return rows[0]["model_path"] if rows else None


def first_candidate_path(spark: SparkSession, runs: str, experiment: str) -> str | None:
    """The newest saved model of the first candidate, or None if no run was logged."""
    if not store.exists(spark, runs):
        return None
    logged = spark.read.schema(models.RUN_SCHEMA).parquet(runs)
    rows = logged.where((F.col("experiment") == experiment) & (F.col("candidate") == 1))
    newest = rows.orderBy(F.desc("logged_at")).select("model_path").limit(1).collect()
    return newest[0]["model_path"] if newest else None


def train_churn(spark: SparkSession, feats: DataFrame, paths: dict, n_trees: int = 300, seed: int = 42) -> dict:
    """Train both churn candidates on the stratified 80% (positives weighted), evaluate on the
    held-out 20%, log both runs and record the champion (higher AUC; first on a tie)."""
    rows = fops.complete_rows(feats, fops.CHURN_FEATURES)
    weighted = fops.class_weights(rows, "is_churned", "weight")
    split = fops.stratified_split(weighted, "is_churned", "user_id", 0.2, seed).cache()
    train = split.where(F.col("split") == "train")
    train_rows = train.count()
    train = _dealt(train, train_rows).cache()
    test = split.where(F.col("split") == "test")
    results, candidates = [], models.churn_candidates(n_trees, seed)
    fitted = models.fit_candidates(
        spark, lambda params: models.fit_classifier(train, fops.CHURN_FEATURES, "is_churned", params, "weight"), candidates)
    for i, (params, model) in enumerate(zip(candidates, fitted), start=1):
        scored = models.positive_probability(model, test)
        m = models.classification_metrics(scored, "score", "is_churned").collect()[0].asDict()
        path = models.log_run(spark, paths["runs"], "churn", i, params, m, train_rows, model, paths["models"])
        results.append((i, m["auc"], path))
    best = sorted(results, key=lambda r: (-(r[1] if r[1] is not None else float("-inf")), r[0]))[0]
    _record_champion(spark, paths["champions"], "churn", best[2], "auc", best[1])
    split.unpersist()
    train.unpersist()
    return {"candidates": results, "champion": best}


def score_churn(spark: SparkSession, feats: DataFrame, champions: str, runs: str | None = None) -> DataFrame | None:
    """Scores (probability, 4 places) of complete feature rows by the recorded champion, or by the
    first candidate in ``runs`` while none is recorded; None when no model has been trained yet."""
    path = champion_path(spark, champions, "churn") or (runs and first_candidate_path(spark, runs, "churn"))
    if path is None:
        return None
    model = PipelineModel.load(path)
    rows = fops.complete_rows(feats, fops.CHURN_FEATURES)
    scored = models.positive_probability(model, rows)
    return scored.select("user_id", F.bround("score", 4).alias("churn_risk_score"))


def churn_train_and_score(spark: SparkSession, root: str, as_of=AS_OF, n_trees: int = 300, seed: int = 42,
                          work: str | None = None, database: str | None = None) -> DataFrame:
    """Weekly churn model: features and labels, two boosted-tree candidates, champion by AUC,
    scores for every player with complete features, written back onto the player snapshot.

    Players that this run does not score keep their last score. With ``database`` the scored
    snapshot is also published there."""
    paths = _paths(spark, work, root, as_of, n_trees, seed)
    store.replace_table(fplans.churn_features(spark, root, as_of), paths["churn_features"])
    feats = store.read_current(spark, paths["churn_features"])
    train_churn(spark, feats, paths, n_trees, seed)
    scores = score_churn(spark, feats, paths["champions"], paths["runs"])
    if scores is None:
        return spark.createDataFrame([], "user_id string, churn_risk_score double")
    store.replace_table(scores, paths["scores"])
    scores = store.read_current(spark, paths["scores"])
    _write_back_and_publish(spark, root, as_of, scores, _shared_snapshot(spark, paths, work, root), database)
    return scores


def _write_back_and_publish(spark: SparkSession, root: str, as_of, scores: DataFrame, path: str, database: str | None) -> None:
    write_back(spark, pplans.user_daily_snapshot(spark, root, as_of), scores, path)
    if database is not None:
        store.publish_tables(spark, {"user_daily_snapshot": store.read_current(spark, path)}, database, f"{path}-catalog")


def rescore_players(spark: SparkSession, root: str, as_of=AS_OF, trained_as_of="2026-04-24", n_trees: int = 300, seed: int = 42,
                    work: str | None = None, database: str | None = None) -> DataFrame:
    """Score the players of ``as_of`` with the champion saved by the training run of ``trained_as_of``.

    Nothing is trained: new scores come between the weekly trainings. They are written back onto the
    snapshot, where players without complete features keep their last score, and published with
    ``database``. While no model is saved, there are no rows and stored scores stay."""
    paths = _paths(spark, work, root, trained_as_of, n_trees, seed)
    scores = score_churn(spark, fplans.churn_features(spark, root, as_of), paths["champions"], paths["runs"])
    if scores is None:
        return spark.createDataFrame([], "user_id string, churn_risk_score double")
    store.replace_table(scores, f"{paths['base']}/rescored")
    scores = store.read_current(spark, f"{paths['base']}/rescored")
    _write_back_and_publish(spark, root, as_of, scores, _shared_snapshot(spark, paths, work, root), database)
    return scores


def churn_backtest(spark: SparkSession, root: str, as_of=AS_OF, inactive_days: int = 14, periods: int = 4, n_trees: int = 40,
                   seed: int = 42, work: str | None = None) -> DataFrame:
    """Forecast which players active before a past day stayed away after it, beside what they did.

    That day lies ``inactive_days`` before ``as_of``. The model learns from ``periods`` still earlier days,
    whose outcomes were all known by then, so nothing dated later takes part in the forecast."""
    paths = _paths(spark, work, root, as_of, inactive_days, periods, n_trees, seed)
    act = inputs.activity(spark, root, as_of, ["user_id", "event_date", "playtime_minutes", "gacha_try_count", "session_count"])
    paid = inputs.payments(spark, root, as_of, ["user_id", "purchase_date", "purchase_amount"])
    day = as_date(as_of) - dt.timedelta(days=inactive_days)
    days = [day - dt.timedelta(days=inactive_days * i) for i in range(periods + 1)]
    store.replace_table(backtest.examples(act, paid, days, inactive_days), f"{paths['base']}/backtest_examples")
    rows = store.read_current(spark, f"{paths['base']}/backtest_examples")
    train, now = rows.where(F.col("cutoff") < F.lit(day)), rows.where(F.col("cutoff") == F.lit(day))
    seen, churned = train.agg(F.count("*"), F.coalesce(F.sum("is_churned"), F.lit(0))).first()
    if not 0 < churned < seen:  # one outcome only: there is nothing to tell players apart by
        return now.select("user_id", F.lit(churned / seen if seen else 0.5).alias("churn_probability"), "is_churned")
    params = dict(maxIter=n_trees, maxDepth=4, stepSize=0.1, seed=seed)
    model = models.fit_classifier(_dealt(train, seen).cache(), backtest.FEATURES, "is_churned", params)
    store.replace_table(models.positive_probability(model, now, "churn_probability"), f"{paths['base']}/backtest")
    out = store.read_current(spark, f"{paths['base']}/backtest").select("user_id", "churn_probability", "is_churned")
    metrics = models.roc_auc(out, "churn_probability", "is_churned").first().asDict()
    models.log_run(spark, paths["runs"], "churn_backtest", 1, params | {"periods": periods, "inactive_days": inactive_days},
                   metrics, seen, model, paths["models"])
    return out


def spend_forecast(spark: SparkSession, root: str, cutoff="2026-04-01", horizon: int = 30, periods: int = 4, n_trees: int = 40,
                   seed: int = 42, work: str | None = None) -> DataFrame:
    """Forecast what each player active before ``cutoff`` spends in the ``horizon`` days from it on, beside what they did spend.

    The model learns from ``periods`` earlier days, whose following ``horizon`` days had all passed by ``cutoff``."""
    paths = _paths(spark, work, root, cutoff, horizon, periods, n_trees, seed)
    day = as_date(cutoff)
    act = inputs.activity(spark, root, day, ["user_id", "event_date", "playtime_minutes", "gacha_try_count", "session_count"])
    paid = inputs.payments(spark, root, day + dt.timedelta(days=horizon), ["user_id", "purchase_date", "purchase_amount"])
    days = [day - dt.timedelta(days=horizon * i) for i in range(periods + 1)]
    store.replace_table(backtest.spend_examples(act, paid, days, horizon), f"{paths['base']}/spend_examples")
    rows = store.read_current(spark, f"{paths['base']}/spend_examples")
    train, now = rows.where(F.col("cutoff") < F.lit(day)), rows.where(F.col("cutoff") == F.lit(day))
    seen = train.count()
    if not seen:  # nothing is known of earlier spending
        return now.select("user_id", F.lit(0.0).alias("predicted_spend"), F.col("spent").alias("actual_spend"))
    params = dict(maxIter=n_trees, maxDepth=4, stepSize=0.1, seed=seed, minInstancesPerNode=5)
    train = _dealt(train, seen).cache()
    model = models.fit_regressor(train, backtest.SPEND_FEATURES, "spent", params)
    train.unpersist()
    forecast = model.transform(now).select("user_id", F.greatest("prediction", F.lit(0.0)).alias("predicted_spend"),
                                           F.col("spent").alias("actual_spend"))
    store.replace_table(forecast, f"{paths['base']}/spend_forecast")
    out = store.read_current(spark, f"{paths['base']}/spend_forecast")
    metrics = models.regression_metrics(out, "predicted_spend", "actual_spend").first().asDict()
    models.log_run(spark, paths["runs"], "spend_forecast", 1, params | {"periods": periods, "horizon": horizon}, metrics, seen, model,
                   paths["models"])
    return out


def write_back(spark: SparkSession, snapshot: DataFrame, scores: DataFrame, path: str) -> None:
    """Store ``snapshot`` with the new scores; a player without one keeps that of the stored version."""
    earlier = store.read_current(spark, path)
    if earlier is not None:
        held = earlier.where("churn_risk_score is not null").groupBy("user_id").agg(
            F.max_by("churn_risk_score", "snapshot_date").alias("churn_risk_score"))
        snapshot = risk.apply_scores(snapshot, held)
    store.replace_table(risk.apply_scores(snapshot, scores), path)


def ltv_train_and_select(spark: SparkSession, root: str, as_of=AS_OF, n_trees: int = 300, seed: int = 42,
                         work: str | None = None) -> DataFrame:
    """Weekly lifetime-value model on paying players: two boosted-tree regressors on a seeded
    80/20 split, held-out RMSE and MAE, champion by lowest RMSE (first on a tie)."""
    paths = _paths(spark, work, root, as_of, n_trees, seed)
    store.replace_table(fplans.ltv_features(spark, root, as_of), paths["ltv_features"])
    feats = store.read_current(spark, paths["ltv_features"])
    rows = fops.complete_rows(feats.where(F.col("ltv_30d") > 0), fops.LTV_FEATURES)
    split = fops.random_split(rows, "user_id", 0.2, seed).cache()
    train = split.where(F.col("split") == "train")
    train_rows = train.count()
    train = _dealt(train, train_rows).cache()
    test = split.where(F.col("split") == "test")
    results, candidates = [], models.ltv_candidates(n_trees, seed)
    fitted = models.fit_candidates(spark, lambda params: models.fit_regressor(train, fops.LTV_FEATURES, "ltv_30d", params), candidates)
    for i, (params, model) in enumerate(zip(candidates, fitted), start=1):
        pred = model.transform(test)
        m = models.regression_metrics(pred, "prediction", "ltv_30d").collect()[0].asDict()
        path = models.log_run(spark, paths["runs"], "ltv", i, params, m, train_rows, model, paths["models"])
        results.append((i, m["rmse"], m["mae"], path))
    runs = spark.createDataFrame([(i, r, a) for i, r, a, _ in results], "candidate int, rmse double, mae double")
    chosen = models.select_champion(runs, "rmse", higher_is_better=False)
    best = chosen.where("is_champion").select("candidate").collect()[0][0]
    path = [p for i, _, _, p in results if i == best][0]
    _record_champion(spark, paths["champions"], "ltv", path, "rmse", [r for i, r, _, _ in results if i == best][0])
    split.unpersist()
    train.unpersist()
    return chosen.select("candidate", "rmse", "mae", "is_champion")


def shap_importance(spark: SparkSession, root: str, as_of=AS_OF, n_trees: int = 300, seed: int = 42,
                    work: str | None = None) -> DataFrame:
    """Mean absolute Shapley contribution (log-odds) of each churn feature to the champion's
    scores over every player with complete features, ranked, with the top driver flagged."""
    paths = _paths(spark, work, root, as_of, n_trees, seed)
    if champion_path(spark, paths["champions"], "churn") is None:
        store.replace_table(fplans.churn_features(spark, root, as_of), paths["churn_features"])
        train_churn(spark, store.read_current(spark, paths["churn_features"]), paths, n_trees, seed)
    feats = store.read_current(spark, paths["churn_features"])
    model = PipelineModel.load(champion_path(spark, paths["champions"], "churn"))
    rows = fops.complete_rows(feats, fops.CHURN_FEATURES)
    return explain.mean_abs_shap(spark, model, rows, fops.CHURN_FEATURES)


def runs_table(spark: SparkSession, work: str) -> DataFrame:
    """The logged runs, with parameters and metrics as maps."""
    runs = spark.read.parquet(f"{work}/model_runs")
    return runs.withColumn("params", F.from_json("params", "map<string,string>")).withColumn(
        "metrics", F.from_json("metrics", "map<string,double>")
    )

