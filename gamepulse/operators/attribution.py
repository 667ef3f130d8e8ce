"""Credit purchases to the campaign click before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.expr import arm, ratio


def campaign_attribution(impressions: DataFrame, purchases: DataFrame, window: int = 7) -> DataFrame:
    """Per arm: clicks, and the purchases whose latest click, at most ``window`` days old, was of that arm.

    Clicks and days with purchases form one timeline per player, along which the latest click is carried
    forward; a click counts for purchases of its own day. A player has at most a click and a sum of
    purchases a day there, so even one with very many payments is a short timeline. Purchases without
    such a click are credited to ``none``, so every purchase counts once.
    """
    clicks = impressions.where("click_yn").select(
        "user_id", F.col("campaign_date").alias("day"), F.struct(F.col("campaign_date").alias("day"), arm().alias("arm")).alias("click"),
        F.lit(0).cast("long").alias("purchases"), F.lit(None).cast("decimal(38,4)").alias("spend"))
    paid = purchases.groupBy("user_id", F.col("purchase_date").alias("day")).agg(
        F.count("*").alias("purchases"), F.sum(F.col("purchase_amount").cast("decimal(38,4)")).alias("spend"))
    timeline = clicks.unionByName(paid, allowMissingColumns=True)
    # of one day, the click comes first: only it has no purchases
    so_far = Window.partitionBy("user_id").orderBy("day", "purchases").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last("click", ignorenulls=True).over(so_far)
    age = F.datediff("day", "latest.day")
    credited = timeline.withColumn("latest", latest).select(
        "user_id", "purchases", "spend", F.col("click").isNotNull().alias("clicked"), F.when(age <= window, age).alias("age"),
        F.when(age <= window, F.col("latest.arm")).otherwise("none").alias("arm"))
    return credited.groupBy("arm").agg(
        F.count_if("clicked").alias("clicks"), F.sum("purchases").alias("purchases"),
        F.countDistinct(F.when(~F.col("clicked"), F.col("user_id"))).alias("payers"),
        F.coalesce(F.sum("spend").cast("double"), F.lit(0.0)).alias("revenue"),
        ratio(F.sum(F.col("age") * F.col("purchases")), F.sum("purchases")).alias("days"),
    ).select("arm", "clicks", "purchases", "payers", "revenue", F.when(F.col("arm") != "none", F.col("days")).alias("avg_days"))
