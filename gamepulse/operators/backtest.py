"""What was known about players on past days, and whether they then stayed away or what they then spent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENT = (3, 7, 14, 28)
FEATURES = ["idle_days", "known_days", *[f"days_{n}" for n in RECENT], "active_days", "playtime", "recent_playtime", "draws",
            "recent_draws", "sessions", "spend", "payments"]


def examples(activity: DataFrame, purchases: DataFrame, cutoffs: list[dt.date], days: int) -> DataFrame:
    """Per cut-off day and player active in the ``days`` before it: features and ``is_churned``.

    The features come from rows before the cut-off only. ``is_churned`` is 1 if the player has no
    activity in the ``days`` from it on. Each row is read once and counts for every cut-off in its
    own task, so what is moved is a row per player and cut-off. Missing figures count as 0.
    """
    cuts = F.explode(F.array(*[F.lit(day) for day in cutoffs]))
    known = activity.select("*", cuts.alias("cutoff")).withColumn("age", F.datediff("cutoff", "event_date"))
    before, recent = F.col("age") > 0, F.col("age").between(1, 14)
    total = lambda name, when: F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0)).cast("double")
    players = known.where(F.col("age") > -days).groupBy("cutoff", "user_id").agg(
        F.min(F.when(before, F.col("age"))).cast("double").alias("idle_days"),
        F.max(F.when(before, F.col("age"))).cast("double").alias("known_days"),
        *[F.count_if(F.col("age").between(1, n)).cast("double").alias(f"days_{n}") for n in RECENT],
        F.count_if(before).cast("double").alias("active_days"),
        total("playtime_minutes", before).alias("playtime"), total("playtime_minutes", recent).alias("recent_playtime"),
        total("gacha_try_count", before).alias("draws"), total("gacha_try_count", recent).alias("recent_draws"),
        total("session_count", recent).alias("sessions"),
        (F.count_if(~before) == 0).cast("int").alias("is_churned"),
    ).where(F.col("idle_days") <= days)
    spend = purchases.select("*", cuts.alias("cutoff")).where(F.col("purchase_date") < F.col("cutoff")).groupBy("cutoff", "user_id").agg(
        F.sum(F.col("purchase_amount").cast("decimal(38,4)")).cast("double").alias("spend"), F.count("*").cast("double").alias("payments"))
    return players.join(spend, ["cutoff", "user_id"], "left").fillna(0.0, ["spend", "payments"])


SPEND_FEATURES = [*FEATURES, "recent_spend", "last_payment_age", "payment_mean"]
NEVER_PAID = 10_000.0


def spend_examples(activity: DataFrame, purchases: DataFrame, cutoffs: list[dt.date], days: int) -> DataFrame:
    """Per cut-off day and player active in the ``days`` before it: features, and ``spent`` in the ``days`` from it on.

    All features come from rows before the cut-off. Players who never paid have a last payment ``NEVER_PAID`` days ago.
    """
    cuts = F.explode(F.array(*[F.lit(day) for day in cutoffs]))
    age, amount = F.datediff("cutoff", "purchase_date"), F.col("purchase_amount").cast("decimal(38,4)")
    paid = purchases.select("*", cuts.alias("cutoff")).where(age > -days).groupBy("cutoff", "user_id").agg(
        F.sum(F.when(age <= 0, amount)).cast("double").alias("spent"),
        F.sum(F.when(age.between(1, days), amount)).cast("double").alias("recent_spend"),
        F.min(F.when(age > 0, age)).cast("double").alias("last_payment_age"))
    known = examples(activity, purchases, cutoffs, days).drop("is_churned").join(paid, ["cutoff", "user_id"], "left")
    return known.fillna({"spent": 0.0, "recent_spend": 0.0, "last_payment_age": NEVER_PAID}).withColumn(
        "payment_mean", F.coalesce(F.try_divide("spend", "payments"), F.lit(0.0)))
