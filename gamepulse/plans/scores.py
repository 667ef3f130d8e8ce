"""Jobs on the churn scores that the weekly model runs wrote back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import risk
from gamepulse.operators import scores as ops
from gamepulse.plans import inputs, players
from gamepulse.session import fresh_dir
from gamepulse.sources import store
from gamepulse.sources.tables import as_date, once, read_table

AS_OF = "2026-05-01"


def stored_scores(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One row per player and run that scored them, of runs before ``as_of`` (if given)."""
    scores = read_table(spark, root, "churn_score_log").where("churn_risk_score is not null")
    if as_of is not None:
        scores = scores.where(F.col("score_date") < F.lit(as_date(as_of)))
    return once(scores, "churn_score_log")


def scored_snapshot(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The player snapshot with each player's latest score before ``as_of`` on all of their rows."""
    latest = stored_scores(spark, root, as_of).groupBy("user_id").agg(F.max_by("churn_risk_score", "score_date").alias("churn_risk_score"))
    return risk.apply_scores(players.user_daily_snapshot(spark, root, as_of), latest)


def publish_scored_snapshot(spark: SparkSession, root: str, as_of=AS_OF, database: str = "game_analytics",
                            work: str | None = None) -> DataFrame:
    """Put the stored scores on the snapshot, publish it in ``database``, and return what is published.

    The new rows are complete in ``work`` before the published table is replaced whole; without any,
    the published table stays as it is."""
    work = work or fresh_dir(spark, "scored-snapshot")
    store.replace_table(scored_snapshot(spark, root, as_of), f"{work}/user_daily_snapshot")
    rows = store.read_current(spark, f"{work}/user_daily_snapshot")
    name = f"{database}.user_daily_snapshot"
    if not (rows.isEmpty() and spark.catalog.tableExists(name)):
        store.publish_tables(spark, {"user_daily_snapshot": rows}, database, f"{work}/catalog")
    return spark.table(name)


def churn_score_drift(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week shift of the churn scores' distribution."""
    return ops.churn_score_drift(stored_scores(spark, root))


def risk_migration(spark: SparkSession, root: str) -> DataFrame:
    """Players moving between risk levels from one run to the next, with their spend."""
    return ops.risk_migration(stored_scores(spark, root), inputs.payments(spark, root, None, ["user_id", "purchase_date", "purchase_amount"]))


CHURN_SCORE_DRIFT_SQL = """
WITH s AS (SELECT DISTINCT * FROM churn_score_log WHERE churn_risk_score IS NOT NULL),
r AS (SELECT score_date, count(*) AS players, avg(churn_risk_score) AS avg_score, avg((churn_risk_score >= 0.7)::INT) AS high FROM s GROUP BY 1),
p AS (SELECT *, lag(score_date) OVER (ORDER BY score_date) AS previous_date, lag(avg_score) OVER (ORDER BY score_date) AS a,
             lag(high) OVER (ORDER BY score_date) AS h, lag(players) OVER (ORDER BY score_date) AS n FROM r),
x AS (SELECT score_date, churn_risk_score AS v FROM s UNION
      SELECT p.score_date, s.churn_risk_score FROM p JOIN s ON s.score_date = p.previous_date),
c AS (SELECT score_date, churn_risk_score AS v, count(*) AS k FROM s GROUP BY 1, 2),
g AS (SELECT x.score_date, x.v,
             sum(coalesce(now.k, 0)) OVER (PARTITION BY x.score_date ORDER BY x.v) / any_value(p.players) OVER (PARTITION BY x.score_date)
             - sum(coalesce(old.k, 0)) OVER (PARTITION BY x.score_date ORDER BY x.v) / any_value(p.n) OVER (PARTITION BY x.score_date) AS gap
      FROM x JOIN p USING (score_date) LEFT JOIN c now ON now.score_date = x.score_date AND now.v = x.v
      LEFT JOIN c old ON old.score_date = p.previous_date AND old.v = x.v)
SELECT score_date, previous_date, players::BIGINT AS players, avg_score, high AS high_risk_share, avg_score - a AS avg_change,
       high - h AS high_risk_change, (SELECT max(abs(gap)) FROM g WHERE g.score_date = p.score_date AND previous_date IS NOT NULL) AS shift
FROM p
"""

RISK_MIGRATION_SQL = """
WITH s AS (SELECT DISTINCT *, CASE WHEN churn_risk_score >= 0.7 THEN 'High' WHEN churn_risk_score >= 0.4 THEN 'Medium' ELSE 'Low' END AS l
           FROM churn_score_log WHERE churn_risk_score IS NOT NULL),
r AS (SELECT score_date, lag(score_date) OVER (ORDER BY score_date) AS before FROM (SELECT DISTINCT score_date FROM s)),
u AS (SELECT r.score_date, r.before, s.user_id FROM r JOIN s ON s.score_date IN (r.score_date, r.before) WHERE r.before IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT * FROM purchases)
SELECT u.score_date, coalesce(a.l, 'none') AS from_level, coalesce(b.l, 'none') AS to_level, count(*)::BIGINT AS players,
       coalesce(sum((SELECT sum(purchase_amount) FROM p WHERE p.user_id = u.user_id AND p.purchase_date < u.score_date)), 0)::DOUBLE AS spent
FROM u LEFT JOIN s a ON a.user_id = u.user_id AND a.score_date = u.before
LEFT JOIN s b ON b.user_id = u.user_id AND b.score_date = u.score_date
GROUP BY 1, 2, 3
"""
