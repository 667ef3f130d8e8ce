"""Churn-risk views over each player's latest snapshot: overview, segments, score histogram,
top at-risk players and a repeatable sample, plus writing model scores back to snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.expr import ratio, risk_level
from gamepulse.functions.ranking import seeded_hash


def risk_overview(latest: DataFrame, medium: float = 0.4, high: float = 0.7) -> DataFrame:
    """Players, high-risk players and share, mean score and mean spend."""
    lvl = risk_level("churn_risk_score", medium, high)
    out = latest.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(lvl == "High").alias("high_risk_users"),
        F.avg("churn_risk_score").alias("avg_score"),
        F.avg("total_spent").alias("avg_spent"),
    )
    return out.select("users", "high_risk_users", ratio("high_risk_users", "users").alias("high_risk_share"),
                      "avg_score", "avg_spent")


def risk_segments(latest: DataFrame, medium: float = 0.4, high: float = 0.7) -> DataFrame:
    """Per risk level: players and mean spend, level and playtime (1 place, half to even)."""
    return latest.groupBy(risk_level("churn_risk_score", medium, high).alias("risk_level")).agg(
        F.count(F.lit(1)).alias("users"),
        F.bround(F.avg("total_spent"), 1).alias("avg_spent"),
        F.bround(F.avg("level"), 1).alias("avg_level"),
        F.bround(F.avg("total_playtime"), 1).alias("avg_playtime"),
    )


def score_histogram(latest: DataFrame, bins: int = 40, medium: float = 0.4, high: float = 0.7) -> DataFrame:
    """Players per equal-width score bin on [0, 1] and risk level; a score of 1 falls in the
    last bin, null scores are left out."""
    s = F.col("churn_risk_score")
    b = F.least(F.floor(s * F.lit(bins)) + 1, F.lit(bins)).cast("int")
    return latest.where(s.isNotNull()).groupBy(b.alias("bin"), risk_level(s, medium, high).alias("risk_level")).agg(
        F.count(F.lit(1)).alias("players")
    ).select("bin", ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_low"), "risk_level", "players")


def top_at_risk(latest: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest scores (ties by smaller user id) with spend, level and playtime."""
    order = [F.col("churn_risk_score").desc_nulls_last(), F.col("user_id")]
    top = latest.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("risk_rank"),  # over k rows
        "user_id", "churn_risk_score", "total_spent", "level", "total_playtime",
    )


def sample_rows(df: DataFrame, n: int, seed: int = 42, key: str = "user_id") -> DataFrame:
    """The ``n`` rows with the smallest hash(seed, key): repeatable whatever the partitioning,
    and a larger ``n`` returns a superset. Only the top ``n`` per partition are kept before the
    final merge, so the cost is bounded by ``n``."""
    return df.withColumn("__h", seeded_hash(seed, key)).orderBy("__h", key).limit(n).drop("__h")


def apply_scores(snapshot: DataFrame, scores: DataFrame) -> DataFrame:
    """Set the new score on every snapshot row of a scored player; others keep theirs."""
    s = scores.select("user_id", F.col("churn_risk_score").alias("__new"))
    return snapshot.join(s, "user_id", "left").withColumn(
        "churn_risk_score", F.coalesce("__new", "churn_risk_score")
    ).drop("__new").select(*snapshot.columns)
