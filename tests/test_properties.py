"""Laws that hold whatever the data: DAU never exceeds MAU, results do not depend on how the
input is partitioned, and a model learns a signal planted in made-up rows."""

from pyspark.sql import functions as F

from gamepulse.operators import features, kpi, models
from gamepulse.plans import inputs


def test_dau_never_exceeds_mau(spark, sf):
    rows = kpi.daily_metrics(
        inputs.activity(spark, sf, "2026-05-01"), inputs.payments(spark, sf, "2026-05-01"),
        inputs.players(spark, sf), "2026-05-01",
    ).collect()
    assert rows and all(r.DAU <= r.MAU for r in rows)


def test_results_do_not_depend_on_partitioning(spark, sf):
    act = inputs.activity(spark, sf, "2026-05-01")
    pur = inputs.payments(spark, sf, "2026-05-01")
    people = inputs.players(spark, sf)
    a = kpi.daily_metrics(act.repartition(3), pur.repartition(5), people, "2026-05-01").collect()
    b = kpi.daily_metrics(act.repartition(17), pur.coalesce(1), people, "2026-05-01").collect()
    assert sorted(a) == sorted(b)
    fa = features.churn_features(act.repartition(2), pur, "2026-05-01").collect()
    fb = features.churn_features(act.repartition(11), pur.repartition(7), "2026-05-01").collect()
    assert sorted(fa) == sorted(fb)


def test_planted_signal_is_learned(spark):
    # made-up rows: the label is 1 exactly when the first feature is above 50
    rows = spark.range(2000).select(
        (F.col("id") % 100).cast("double").alias("x1"),
        ((F.col("id") * 7919) % 97).cast("double").alias("x2"),
        F.col("id").cast("string").alias("user_id"),
    ).withColumn("y", (F.col("x1") > 50).cast("int"))
    split = features.stratified_split(rows, "y", "user_id")
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    model = models.fit_classifier(train, ["x1", "x2"], "y", dict(maxIter=10, maxDepth=3, seed=1))
    scored = models.positive_probability(model, test)
    m = models.classification_metrics(scored, "score", "y").collect()[0]
    assert m.auc > 0.99 and m.f1 > 0.95
