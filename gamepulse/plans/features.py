"""Feature, label, split, metric and risk-view jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.expr import days_idle_score
from gamepulse.operators import features as ops
from gamepulse.operators import models, risk, segments
from gamepulse.plans import inputs
from gamepulse.plans.players import scored_latest
from gamepulse.session import materialize
from gamepulse.sources.tables import read_table

AS_OF = "2026-05-01"
FEATURE_ACTIVITY = ["user_id", "event_date", "level", "playtime_minutes", "gacha_try_count", "session_count"]
FEATURE_PAYMENTS = ["purchase_id", "user_id", "purchase_date", "purchase_amount"]


def churn_features(spark: SparkSession, root: str, as_of=AS_OF, inactive_days: int = 14, compat: bool = False) -> DataFrame:
    """Per-player churn features and the churn label."""
    act = inputs.player_days(spark, root, as_of, FEATURE_ACTIVITY)
    pur = inputs.payments(spark, root, as_of, FEATURE_PAYMENTS)
    return ops.churn_features(act, pur, as_of, inactive_days, compat)


def ltv_features(spark: SparkSession, root: str, as_of=AS_OF, compat: bool = False) -> DataFrame:
    """Per-player lifetime-value features and target."""
    act = inputs.player_days(spark, root, as_of, FEATURE_ACTIVITY)
    pur = inputs.payments(spark, root, as_of, FEATURE_PAYMENTS)
    return ops.ltv_features(act, pur, compat)


def player_segments(spark: SparkSession, root: str, as_of=AS_OF, k: int = 5) -> DataFrame:
    """Up to ``k`` behaviour segments of all players with activity, for targeting offers."""
    per_day = lambda total: F.try_divide(F.col(total).cast("double"), F.col("active_days"))
    players = churn_features(spark, root, as_of).select(
        "user_id", "active_days", per_day("total_playtime").alias("playtime_per_day"), per_day("total_gacha").alias("draws_per_day"), "total_spent")
    return segments.player_segments(materialize(players), k)


def churn_label(spark: SparkSession, root: str, as_of=AS_OF, inactive_days: int = 14) -> DataFrame:
    """Last active day and churn flag per player."""
    act = read_table(spark, root, "daily_activity", ["user_id", "event_date"]).where(
        F.col("event_date") < F.lit(as_of).cast("date")
    )
    return ops.churn_label(act, as_of, inactive_days)


def stratified_split(spark: SparkSession, root: str, as_of=AS_OF, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable 80/20 split of the complete churn feature rows, stratified by the label."""
    feats = materialize(ops.complete_rows(churn_features(spark, root, as_of), ops.CHURN_FEATURES))
    return ops.stratified_split(feats, "is_churned", "user_id", test, seed).select("user_id", "is_churned", "split")


def classification_metrics(spark: SparkSession, root: str, as_of=AS_OF, threshold: float = 0.5) -> DataFrame:
    """AUC and F1 of a transparent stand-in score (days idle / 100, at most 1) against the
    churn label; the same evaluation the trained model gets."""
    labels = churn_label(spark, root, as_of).withColumn(
        "score", days_idle_score("last_active_date", F.lit(as_of).cast("date"))
    )
    return models.classification_metrics(labels, "score", "is_churned", threshold)


def regression_metrics(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """RMSE and MAE of a stand-in prediction (100 x max level) against the LTV target of payers."""
    f = ltv_features(spark, root, as_of).where(F.col("ltv_30d") > 0)
    f = f.withColumn("prediction", F.coalesce(F.col("max_level"), F.lit(0)) * F.lit(100.0))
    return models.regression_metrics(f, "prediction", "ltv_30d")


def risk_overview(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Headline churn-risk figures over each player's latest snapshot."""
    return risk.risk_overview(scored_latest(spark, root, as_of))


def risk_segments(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Players and means per churn-risk level."""
    return risk.risk_segments(scored_latest(spark, root, as_of))


def score_histogram(spark: SparkSession, root: str, as_of=AS_OF, bins: int = 40) -> DataFrame:
    """Players per score bin and risk level."""
    return risk.score_histogram(scored_latest(spark, root, as_of), bins)


def top_at_risk(spark: SparkSession, root: str, as_of=AS_OF, k: int = 20) -> DataFrame:
    """The ``k`` players most at risk of churning."""
    return risk.top_at_risk(scored_latest(spark, root, as_of), k)


def sample_players(spark: SparkSession, root: str, as_of=AS_OF, n: int = 3000, seed: int = 42) -> DataFrame:
    """Repeatable seeded sample of latest snapshot rows for the spend-against-risk scatter."""
    latest = scored_latest(spark, root, as_of).select(
        "user_id", "snapshot_date", "level", "total_playtime", "total_spent", "churn_risk_score"
    )
    return risk.sample_rows(latest, n, seed)


_ACT = "(SELECT DISTINCT * FROM daily_activity WHERE event_date < DATE '2026-05-01')"
_PUR = "(SELECT DISTINCT * FROM purchases WHERE purchase_date < DATE '2026-05-01')"

_PROFILE = f"""
d AS (SELECT DISTINCT user_id, event_date FROM {_ACT} a),
i AS (SELECT user_id, event_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_date) AS INTEGER) AS g FROM d),
s AS (SELECT user_id, max(n) AS streak FROM (SELECT user_id, g, count(*) AS n FROM i GROUP BY 1, 2) x GROUP BY 1),
p AS (SELECT user_id, max(level) AS max_level, coalesce(sum(playtime_minutes), 0) AS tp, coalesce(sum(gacha_try_count), 0) AS tg,
             count(DISTINCT event_date) AS ad, avg(playtime_minutes) AS ap, avg(session_count) AS asess,
             max(event_date) AS last_day
      FROM {_ACT} a GROUP BY 1)
"""

CHURN_FEATURES_SQL = f"""
WITH {_PROFILE}
SELECT p.user_id, p.max_level, p.tp::BIGINT AS total_playtime, p.tg::BIGINT AS total_gacha,
       coalesce((SELECT sum(purchase_amount) FROM {_PUR} u WHERE u.user_id = p.user_id AND u.purchase_date <= p.last_day), 0)::DOUBLE AS total_spent,
       NULL::DOUBLE AS churn_risk_score, p.ad::BIGINT AS active_days, p.ap AS avg_daily_playtime,
       p.asess AS avg_sessions, s.streak::BIGINT AS max_consec_login,
       CASE WHEN p.last_day < DATE '2026-05-01' - INTERVAL 14 DAY THEN 1 ELSE 0 END::INTEGER AS is_churned
FROM p JOIN s USING (user_id)
"""

LTV_FEATURES_SQL = f"""
WITH {_PROFILE}
SELECT p.user_id, p.max_level, p.tp::BIGINT AS total_playtime, p.tg::BIGINT AS total_gacha,
       coalesce((SELECT sum(purchase_amount) FROM {_PUR} u WHERE u.user_id = p.user_id AND u.purchase_date <= p.last_day), 0)::DOUBLE AS total_spent,
       (SELECT count(*) FROM {_PUR} u WHERE u.user_id = p.user_id)::BIGINT AS purchase_count,
       (SELECT avg(purchase_amount) FROM {_PUR} u WHERE u.user_id = p.user_id) AS avg_purchase_amount,
       coalesce((SELECT sum(purchase_amount) FROM {_PUR} u WHERE u.user_id = p.user_id), 0)::DOUBLE AS ltv_30d
FROM p
"""

CHURN_LABEL_SQL = """
SELECT user_id, max(event_date) AS last_active_date,
       CASE WHEN max(event_date) < DATE '2026-05-01' - INTERVAL 14 DAY THEN 1 ELSE 0 END::INTEGER AS is_churned
FROM daily_activity WHERE event_date < DATE '2026-05-01' GROUP BY 1
"""

_LATEST = f"""
WITH ud AS (SELECT user_id, event_date AS d, max(level) AS lvl, sum(coalesce(playtime_minutes, 0)) AS p
            FROM {_ACT} a GROUP BY 1, 2),
snap AS (SELECT user_id, d AS snapshot_date, lvl AS level,
                sum(p) OVER (PARTITION BY user_id ORDER BY d) AS total_playtime,
                coalesce((SELECT sum(purchase_amount) FROM {_PUR} x WHERE x.user_id = ud.user_id AND x.purchase_date <= ud.d), 0)::DOUBLE AS total_spent,
                row_number() OVER (PARTITION BY user_id ORDER BY d DESC) AS rn FROM ud),
l AS (SELECT user_id, snapshot_date, level, total_playtime::BIGINT AS total_playtime, total_spent,
             least((DATE '2026-05-01' - snapshot_date) / 100.0, 1.0) AS score FROM snap WHERE rn = 1)
"""

RISK_OVERVIEW_SQL = _LATEST + """
SELECT count(*)::BIGINT AS users, count(*) FILTER (WHERE score >= 0.7)::BIGINT AS high_risk_users,
       count(*) FILTER (WHERE score >= 0.7) / count(*) AS high_risk_share, avg(score) AS avg_score,
       avg(total_spent) AS avg_spent
FROM l
"""

RISK_SEGMENTS_SQL = _LATEST + """
SELECT CASE WHEN score >= 0.7 THEN 'High' WHEN score >= 0.4 THEN 'Medium' ELSE 'Low' END AS risk_level,
       count(*)::BIGINT AS users, round_even(avg(total_spent), 1) AS avg_spent, round_even(avg(level), 1) AS avg_level,
       round_even(avg(total_playtime), 1) AS avg_playtime
FROM l GROUP BY 1
"""

SCORE_HISTOGRAM_SQL = _LATEST + """
SELECT least(floor(score * 40) + 1, 40)::INTEGER AS bin, (least(floor(score * 40) + 1, 40) - 1) / 40.0 AS bin_low,
       CASE WHEN score >= 0.7 THEN 'High' WHEN score >= 0.4 THEN 'Medium' ELSE 'Low' END AS risk_level,
       count(*)::BIGINT AS players
FROM l WHERE score IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_AT_RISK_SQL = _LATEST + """
SELECT row_number() OVER (ORDER BY score DESC, user_id)::INTEGER AS risk_rank, user_id, score AS churn_risk_score,
       total_spent, level, total_playtime
FROM l ORDER BY risk_rank LIMIT 20
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH l AS ({CHURN_LABEL_SQL}),
s AS (SELECT is_churned AS y, least((DATE '2026-05-01' - last_active_date) / 100.0, 1.0) AS score FROM l),
pairs AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS u
          FROM s p JOIN s n ON p.y = 1 AND n.y = 0),
c AS (SELECT count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg,
             count(*) FILTER (WHERE y = 1 AND score > 0.5) AS tp, count(*) FILTER (WHERE y = 0 AND score > 0.5) AS fp,
             count(*) FILTER (WHERE y = 1 AND score <= 0.5) AS fn FROM s)
SELECT CASE WHEN pos > 0 AND neg > 0 THEN u / (pos * neg) END AS auc,
       CASE WHEN tp > 0 THEN 2.0 * tp / (2.0 * tp + fp + fn) ELSE 0.0 END AS f1,
       pos::BIGINT AS positives, neg::BIGINT AS negatives
FROM c, pairs
"""

REGRESSION_METRICS_SQL = f"""
WITH f AS ({LTV_FEATURES_SQL})
SELECT count(*)::BIGINT AS rows, sqrt(avg(pow(coalesce(max_level, 0) * 100.0 - ltv_30d, 2))) AS rmse,
       avg(abs(coalesce(max_level, 0) * 100.0 - ltv_30d)) AS mae
FROM f WHERE ltv_30d > 0
"""
