"""Checks of stored data against what it should be: draws against their odds, activity against the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.expr import chi2_3df_pvalue, lower_code, upper_code

#: Advertised share of the grades N, R, SR and SSR per draw type.
ODDS = {"normal": (0.60, 0.25, 0.12, 0.03), "premium": (0.40, 0.30, 0.20, 0.10), "event": (0.30, 0.30, 0.25, 0.15)}
GRADES = ("N", "R", "SR", "SSR")
#: Columns compared by the activity audit, and the names of their counts.
AUDITED = {"playtime_minutes": "playtime_differs", "session_count": "sessions_differ", "stage_clear_yn": "clear_differs",
           "item_use_count": "items_differ", "gacha_try_count": "draws_differ"}


def gacha_odds_audit(draws: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Chi-square test of each draw type and month against the advertised odds.

    Draws of other types or grades are left out. Months with ``p_value`` below ``alpha`` deviate.
    """
    kind, grade = lower_code("gacha_type"), upper_code("result_grade")
    known = draws.select(kind.alias("gacha_type"), grade.alias("grade"), F.date_format("gacha_date", "yyyy-MM").alias("month"))
    counts = known.where(F.col("gacha_type").isin(*ODDS) & F.col("grade").isin(*GRADES)).groupBy("gacha_type", "month").agg(
        F.count("*").alias("draws"), *(F.count_if(F.col("grade") == g).alias(g) for g in GRADES))
    chi2 = F.lit(0.0)
    for i, g in enumerate(GRADES):
        odds = F.coalesce(*(F.when(F.col("gacha_type") == k, F.lit(shares[i])) for k, shares in ODDS.items()))
        chi2 = chi2 + F.pow(F.col(g) - F.col("draws") * odds, F.lit(2.0)) / (F.col("draws") * odds)
    tested = counts.withColumn("chi2", chi2).withColumn("p_value", chi2_3df_pvalue("chi2"))
    return tested.select("gacha_type", "month", "draws", (F.col("SSR") / F.col("draws")).alias("ssr_rate"), "chi2", "p_value",
                         (F.col("p_value") < alpha).alias("deviates"))


def activity_audit(stored: DataFrame, derived: DataFrame) -> DataFrame:
    """Per day: player-days found on both sides or on one, and those whose figures differ.

    Both sides have one row per player and day. A null differs from every value, but not from a null.
    """
    def side(df: DataFrame, mine: str) -> DataFrame:
        alone = F.when(F.col("user_id").isNull() | F.col("event_date").isNull(), mine)  # matches nothing
        figures = (F.when(F.lit(name == mine), F.col(c)).alias(f"{name}_{c}") for name in "sd" for c in AUDITED)
        return df.select("user_id", "event_date", alone.alias("alone"), *(F.lit(name == mine).alias(name) for name in "sd"), *figures)

    # both sides are grouped together: where each has a player's days in one task, no row is moved for it
    pairs = side(stored, "s").unionByName(side(derived, "d")).groupBy("user_id", "event_date", "alone").agg(
        *(F.max(c).alias(c) for c in ["s", "d", *(f"{name}_{c}" for name in "sd" for c in AUDITED)]))
    both = F.col("s") & F.col("d")
    gap = F.coalesce("s_playtime_minutes", F.lit(0)) - F.coalesce("d_playtime_minutes", F.lit(0))
    return pairs.groupBy("event_date").agg(
        F.count_if(both).alias("matched"), F.count_if(~F.col("d")).alias("stored_only"), F.count_if(~F.col("s")).alias("logged_only"),
        *(F.count_if(both & ~F.col(f"s_{c}").eqNullSafe(F.col(f"d_{c}"))).alias(name) for c, name in AUDITED.items()),
        F.sum(gap).alias("playtime_gap"))
