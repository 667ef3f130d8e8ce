"""Per-player features and labels for the churn and lifetime-value models, the repeatable
stratified split and class weights.

Everything is computed from one pass over the player-day activity: one window numbers each
player's active days (to find login streaks), and two group-bys on the player key – which reuse
the window's partitioning – fold the days into features. Purchases are summed per player-day
before they meet the activity, so nothing fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.ranking import exact_rank, hash_bucket, seeded_hash
from gamepulse.sources.tables import as_date

CHURN_FEATURES = [
    "max_level", "total_playtime", "total_gacha", "total_spent", "active_days", "avg_daily_playtime",
    "avg_sessions", "max_consec_login",
]
LTV_FEATURES = ["max_level", "total_playtime", "total_gacha", "purchase_count", "avg_purchase_amount"]


def activity_profile(activity: DataFrame) -> DataFrame:
    """Per player: last active day, level, totals, means, active days and longest streak."""
    days = activity.withColumn(
        "island", F.date_sub("event_date", F.row_number().over(Window.partitionBy("user_id").orderBy("event_date")))
    )
    runs = days.groupBy("user_id", "island").agg(
        F.count(F.lit(1)).alias("run"),
        F.max("event_date").alias("last_day"),
        F.max("level").alias("max_level"),
        F.sum("playtime_minutes").alias("play_sum"),
        F.count("playtime_minutes").alias("play_n"),
        F.sum("gacha_try_count").alias("gacha_sum"),
        F.sum("session_count").alias("sess_sum"),
        F.count("session_count").alias("sess_n"),
    )
    return runs.groupBy("user_id").agg(
        F.max("last_day").alias("last_active_date"),
        F.max("max_level").alias("max_level"),
        F.coalesce(F.sum("play_sum"), F.lit(0)).cast("long").alias("total_playtime"),
        F.coalesce(F.sum("gacha_sum"), F.lit(0)).cast("long").alias("total_gacha"),
        F.sum("run").cast("long").alias("active_days"),
        F.try_divide(F.sum("play_sum").cast("double"), F.sum("play_n").cast("double")).alias("avg_daily_playtime"),
        F.try_divide(F.sum("sess_sum").cast("double"), F.sum("sess_n").cast("double")).alias("avg_sessions"),
        F.max("run").cast("long").alias("max_consec_login"),
    )


def with_spent_until(rows: DataFrame, purchases: DataFrame, day: str, same_day_only: bool = False) -> DataFrame:
    """Add ``total_spent``: what the row's player had spent up to ``day``, 0 if nothing.

    A player's purchases, summed per day, are joined as one list, so ``rows`` are used only once. With
    ``same_day_only`` the total is 0 on days without a purchase.
    """
    spend = F.sum(F.col("purchase_amount").cast("decimal(38,4)")).alias("spend")
    per_day = purchases.groupBy("user_id", F.col("purchase_date").alias("day")).agg(spend)
    lists = per_day.groupBy("user_id").agg(F.collect_list(F.struct("day", "spend")).alias("_paid"))
    zero = F.lit(0).cast("decimal(38,4)")
    until = F.filter("_paid", lambda paid: paid["day"] <= F.col(day))
    total = F.aggregate(until, zero, lambda sum_, paid: (sum_ + F.coalesce(paid["spend"], zero)).cast("decimal(38,4)")).cast("double")
    if same_day_only:
        total = F.when(F.exists("_paid", lambda paid: (paid["day"] == F.col(day)) & paid["spend"].isNotNull()), total)
    return rows.join(lists, "user_id", "left").withColumn("total_spent", F.coalesce(total, F.lit(0.0))).drop("_paid")


def churn_label(activity: DataFrame, as_of, inactive_days: int = 14) -> DataFrame:
    """1 when the player's last active day is strictly before ``as_of - inactive_days``."""
    last = activity.groupBy("user_id").agg(F.max("event_date").alias("last_active_date"))
    cutoff = F.date_sub(F.lit(as_date(as_of)), inactive_days)
    return last.select("user_id", "last_active_date", (F.col("last_active_date") < cutoff).cast("int").alias("is_churned"))


def churn_features(activity: DataFrame, purchases: DataFrame, as_of, inactive_days: int = 14,
                   compat: bool = False) -> DataFrame:
    """Eight churn features and the label per player with activity (inputs already cut at
    ``as_of``). ``compat=True`` squares ``active_days`` as a fan-out join of the player's days
    with themselves does."""
    prof = with_spent_until(activity_profile(activity), purchases, "last_active_date")
    cutoff = F.date_sub(F.lit(as_date(as_of)), inactive_days)
    active_days = F.col("active_days") * F.col("active_days") if compat else F.col("active_days")
    return prof.select(
        "user_id",
        "max_level",
        "total_playtime",
        "total_gacha",
        "total_spent",
        F.lit(None).cast("double").alias("churn_risk_score"),
        active_days.cast("long").alias("active_days"),
        "avg_daily_playtime",
        "avg_sessions",
        "max_consec_login",
        (F.col("last_active_date") < cutoff).cast("int").alias("is_churned"),
    )


def ltv_features(activity: DataFrame, purchases: DataFrame, compat: bool = False) -> DataFrame:
    """Five lifetime-value features, spend until the last active day, and the target ``ltv_30d``
    (lifetime purchase total). ``compat=True`` multiplies the purchase count by the player's
    active days and takes the largest single-day purchase total as the target."""
    prof = with_spent_until(activity_profile(activity), purchases, "last_active_date")
    per_day = purchases.groupBy("user_id", "purchase_date").agg(
        F.sum(F.col("purchase_amount").cast("decimal(38,4)")).alias("day_total"),
        F.count(F.lit(1)).alias("n"),
    )
    pay = per_day.groupBy("user_id").agg(
        F.sum("n").alias("purchase_count"),
        (F.sum("day_total").cast("double") / F.sum("n")).alias("avg_purchase_amount"),
        F.sum("day_total").cast("double").alias("lifetime"),
        F.max("day_total").cast("double").alias("best_day"),
    )
    out = prof.join(pay, "user_id", "left")
    count = F.coalesce("purchase_count", F.lit(0))
    if compat:
        count = count * F.col("active_days")
    target = F.col("best_day") if compat else F.col("lifetime")
    return out.select(
        "user_id", "max_level", "total_playtime", "total_gacha",
        "total_spent",
        count.cast("long").alias("purchase_count"),
        "avg_purchase_amount",
        F.coalesce(target, F.lit(0.0)).alias("ltv_30d"),
    )


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no null among ``columns``."""
    return df.dropna(subset=columns)


def stratified_split(df: DataFrame, label: str, key: str = "user_id", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable train/test assignment stratified by ``label``.

    Within each label value with c rows, the round(c * test) (halves up) rows with the smallest
    hash(seed, key) go to test. Ranks are exact and bucketed, so a class is never ranked in one
    task and the split does not depend on partitioning or row order.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__c")).withColumn(
        "__n_test", F.floor(F.col("__c") * F.lit(test) + F.lit(0.5)).cast("long")
    )
    h = df.withColumn("__h", seeded_hash(seed, key))
    ranked = exact_rank(h, [label], hash_bucket("__h"), [F.col("__h"), F.col(key)], "__r")
    joined = ranked.join(counts.select(label, "__n_test"), label)
    return joined.withColumn("split", F.when(F.col("__r") <= F.col("__n_test"), "test").otherwise("train")).drop(
        "__h", "__r", "__n_test"
    )


def random_split(df: DataFrame, key: str = "user_id", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable unstratified split: the round(n * test) rows with the smallest hash are test."""
    return stratified_split(df.withColumn("__all", F.lit(0)), "__all", key, test, seed).drop("__all")


def class_weights(df: DataFrame, label: str = "is_churned", weight: str = "weight") -> DataFrame:
    """Weight positives by negatives / max(positives, 1), counted over all rows; negatives 1."""
    counts = df.agg(
        F.count_if(F.col(label) == 1).alias("__pos"), F.count_if(F.col(label) == 0).alias("__neg")
    )
    pos_weight = counts.select((F.col("__neg") / F.greatest(F.col("__pos"), F.lit(1))).cast("double")).scalar()
    return df.withColumn(weight, F.when(F.col(label) == 1, pos_weight).otherwise(F.lit(1.0)))
