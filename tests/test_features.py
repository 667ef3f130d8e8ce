from row_checks import assert_same_rows

from gamepulse.operators import models
from gamepulse.plans import features


def test_features_and_label(spark, sf):
    assert_same_rows(features.churn_features(spark, sf), features.CHURN_FEATURES_SQL, sf)
    assert_same_rows(features.ltv_features(spark, sf), features.LTV_FEATURES_SQL, sf)
    assert_same_rows(features.churn_label(spark, sf), features.CHURN_LABEL_SQL, sf)


def test_compat_features(spark, sf):
    plain = {r.user_id: r for r in features.churn_features(spark, sf).collect()}
    compat = {r.user_id: r for r in features.churn_features(spark, sf, compat=True).collect()}
    assert all(compat[u].active_days == plain[u].active_days ** 2 for u in plain)
    lp = {r.user_id: r for r in features.ltv_features(spark, sf).collect()}
    lc = {r.user_id: r for r in features.ltv_features(spark, sf, compat=True).collect()}
    assert all(lc[u].purchase_count == lp[u].purchase_count * plain[u].active_days for u in lp)
    assert all(lc[u].ltv_30d <= lp[u].ltv_30d for u in lp)


def test_metrics(spark, sf):
    assert_same_rows(features.classification_metrics(spark, sf), features.CLASSIFICATION_METRICS_SQL, sf)
    assert_same_rows(features.regression_metrics(spark, sf), features.REGRESSION_METRICS_SQL, sf)


def test_auc_ties_and_empty_class(spark):
    df = spark.createDataFrame([(0.1, 0), (0.5, 1), (0.5, 0), (0.9, 1)], "score double, label int")
    r = models.classification_metrics(df).collect()[0]
    assert r.auc == (1 + 1 + 1 + 0.5) / 4 and r.positives == 2 and r.negatives == 2
    assert abs(r.f1 - 2 / 3) < 1e-12
    one = models.classification_metrics(df.where("label = 1")).collect()[0]
    assert one.auc is None and one.negatives == 0


def test_risk_views(spark, sf):
    assert_same_rows(features.risk_overview(spark, sf), features.RISK_OVERVIEW_SQL, sf)
    assert_same_rows(features.risk_segments(spark, sf), features.RISK_SEGMENTS_SQL, sf)
    assert_same_rows(features.score_histogram(spark, sf), features.SCORE_HISTOGRAM_SQL, sf)
    assert_same_rows(features.top_at_risk(spark, sf), features.TOP_AT_RISK_SQL, sf, ordered=True)


def test_split_is_stratified_and_repeatable(spark, sf):
    split = features.stratified_split(spark, sf)
    rows = split.collect()
    counts = {}
    for r in rows:
        counts.setdefault(r.is_churned, [0, 0])[r.split == "test"] += 1
    for label, (train, test) in counts.items():
        assert test == int((train + test) * 0.2 + 0.5)
    again = features.stratified_split(spark, sf).repartition(3).collect()
    assert sorted(rows) == sorted(again)


def test_sample_players(spark, sf):
    small = features.sample_players(spark, sf, n=50).collect()
    big = features.sample_players(spark, sf, n=120).collect()
    assert len(small) == 50 and len({r.user_id for r in small}) == 50
    assert {r.user_id for r in small} <= {r.user_id for r in big}
    everyone = features.sample_players(spark, sf, n=10**6).count()
    assert everyone == features.risk_overview(spark, sf).collect()[0].users


def test_score_edges(spark):
    from gamepulse.operators import risk
    latest = spark.createDataFrame(
        [("a", 0.4, 1.0, 3, 10), ("b", 0.7, 2.0, None, 20), ("c", 1.0, 0.0, 5, 30), ("d", None, 0.0, 1, 1),
         ("e", 0.39999, 0.0, 1, 1)],
        "user_id string, churn_risk_score double, total_spent double, level long, total_playtime long",
    )
    seg = {r.risk_level: r.users for r in risk.risk_segments(latest).collect()}
    assert seg == {"Medium": 1, "High": 2, "Low": 2}
    hist = {(r.bin, r.risk_level): r.players for r in risk.score_histogram(latest).collect()}
    assert hist[(40, "High")] == 1 and hist[(17, "Medium")] == 1 and hist[(29, "High")] == 1
    assert sum(hist.values()) == 4
    top = risk.top_at_risk(latest, 2).collect()
    assert [r.user_id for r in top] == ["c", "b"]
