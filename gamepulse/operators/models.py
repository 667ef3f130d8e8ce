"""Model evaluation, training, selection, run logging and scoring with Spark MLlib.

Metrics are plain aggregates. ROC AUC is the rank-sum statistic with ties counted one half:
scores are grouped into distinct values, and the running count of negatives below each value is
taken with the bucketed running sum, so no single task sorts all scores.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.ranking import running_sum


def roc_auc(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: ``auc`` (null if a class is empty), ``positives``, ``negatives``."""
    per = df.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    # atan maps every double into a bounded range while keeping the order, so any score scale
    # gets a usable bucket
    bucket = F.floor(F.atan(F.col("s")) * F.lit(float(1 << 20)))
    cum = running_sum(per, [], bucket, [F.col("s")], F.col("neg"), "neg_upto")
    out = cum.agg(
        F.sum(F.col("pos") * (F.col("neg_upto") - F.col("neg") + F.col("neg") * F.lit(0.5))).alias("u"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    pos, neg = F.coalesce("positives", F.lit(0)), F.coalesce("negatives", F.lit(0))
    return out.select(
        F.when((pos > 0) & (neg > 0), F.col("u") / (pos.cast("double") * neg.cast("double"))).alias("auc"),
        pos.cast("long").alias("positives"),
        neg.cast("long").alias("negatives"),
    )


def f1_positive(df: DataFrame, score: str = "score", label: str = "label", threshold: float = 0.5) -> DataFrame:
    """F1 of the positive class, predicting positive when ``score > threshold``; 0 without true
    positives."""
    pred = F.col(score) > F.lit(threshold)
    c = df.agg(
        F.count_if(pred & (F.col(label) == 1)).alias("tp"),
        F.count_if(pred & (F.col(label) == 0)).alias("fp"),
        F.count_if(~pred & (F.col(label) == 1)).alias("fn"),
    )
    return c.select(
        F.when(F.col("tp") > 0, 2.0 * F.col("tp") / (2.0 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(0.0).alias("f1")
    )


def classification_metrics(df: DataFrame, score: str = "score", label: str = "label", threshold: float = 0.5) -> DataFrame:
    """ROC AUC, positive-class F1 and class counts in one row."""
    f1 = f1_positive(df, score, label, threshold).scalar()
    return roc_auc(df, score, label).select("auc", f1.alias("f1"), "positives", "negatives")


def regression_metrics(df: DataFrame, prediction: str = "prediction", target: str = "target") -> DataFrame:
    """Rows, RMSE and MAE (null metrics without rows)."""
    err = F.col(prediction).cast("double") - F.col(target).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def churn_candidates(n_trees: int = 300, seed: int = 42) -> list[dict]:
    """Two boosted-tree settings: the standard setting (depth 6, rate 0.05, row and feature
    sampling 0.8) and a histogram-style one (255 bins, at least 20 rows per leaf, no row sampling)."""
    base = dict(maxIter=n_trees, maxDepth=6, stepSize=0.05, seed=seed)
    return [
        dict(base, subsamplingRate=0.8, featureSubsetStrategy="0.8"),
        dict(base, subsamplingRate=1.0, featureSubsetStrategy="0.8", maxBins=255, minInstancesPerNode=20),
    ]


def ltv_candidates(n_trees: int = 300, seed: int = 42) -> list[dict]:
    base = dict(maxIter=n_trees, maxDepth=5, stepSize=0.05, seed=seed, lossType="squared")
    return [
        dict(base, subsamplingRate=0.8, featureSubsetStrategy="0.8"),
        dict(base, subsamplingRate=1.0, featureSubsetStrategy="0.8", maxBins=255, minInstancesPerNode=20),
    ]


def fit_classifier(train: DataFrame, features: list[str], label: str, params: dict, weight: str | None = None) -> PipelineModel:
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol=label, **params)
    if weight:
        gbt.setWeightCol(weight)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def fit_regressor(train: DataFrame, features: list[str], label: str, params: dict) -> PipelineModel:
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol=label, **params)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def fit_candidates(spark: SparkSession, fit: Callable[[dict], PipelineModel], candidates: list[dict]) -> list[PipelineModel]:
    """Fit all candidates at the same time: the many small jobs of a single boosting run leave cores idle."""
    fits = [inheritable_thread_target(spark)(partial(fit, params)) for params in candidates]
    with ThreadPool(len(fits)) as pool:
        return pool.map(lambda run: run(), fits)


def positive_probability(model: PipelineModel, df: DataFrame, name: str = "score") -> DataFrame:
    """Model probability of the positive class as a column."""
    out = model.transform(df)
    return out.withColumn(name, vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def select_champion(runs: DataFrame, metric: str, higher_is_better: bool) -> DataFrame:
    """Mark the best candidate by ``metric``; a tie goes to the first candidate."""
    order = F.col(metric).desc_nulls_last() if higher_is_better else F.col(metric).asc_nulls_last()
    best = runs.orderBy(order, F.col("candidate")).limit(1).select(F.col("candidate").alias("__best"))
    return runs.join(best, runs.candidate == best.__best, "left").withColumn(
        "is_champion", F.col("__best").isNotNull()
    ).drop("__best")


RUN_SCHEMA = (
    "run_id string, experiment string, candidate int, params string, metrics string, "
    "train_rows bigint, model_path string, logged_at timestamp"
)


def log_run(spark: SparkSession, runs_path: str, experiment: str, candidate: int, params: dict,
            metrics: dict, train_rows: int, model: PipelineModel, models_root: str) -> str:
    """Save ``model`` and append one row describing the run to the runs table; return the path."""
    run_id = uuid.uuid4().hex
    model_path = f"{models_root}/{experiment}/{run_id}"
    model.save(model_path)
    row = [(run_id, experiment, candidate, json.dumps(params, sort_keys=True), json.dumps(metrics, sort_keys=True),
            int(train_rows), model_path, dt.datetime.now())]
    spark.createDataFrame(row, RUN_SCHEMA).write.mode("append").parquet(runs_path)
    return model_path
