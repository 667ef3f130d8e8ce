"""How churn scores change from one weekly scoring run to the next.

``scores`` holds one row per player and run with ``user_id``, ``score_date`` and a ``churn_risk_score``
that is not null. A run can hold every player, so none is ever sorted or held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.expr import risk_level
from gamepulse.functions.ranking import running_sums
from gamepulse.session import materialize

#: Parts of the score range that are summed up on their own.
PARTS = 4096


def scoring_runs(scores: DataFrame) -> DataFrame:
    """One row per run with its size, the dates and sizes of its neighbours, and its mean figures."""
    runs = scores.groupBy("score_date").agg(
        F.count("*").alias("players"), F.avg("churn_risk_score").alias("avg_score"),
        F.avg((F.col("churn_risk_score") >= 0.7).cast("double")).alias("high_risk_share"))
    by_date = Window.orderBy("score_date")  # over a row per run
    before = {name: F.lag(name).over(by_date) for name in runs.columns}
    return runs.select("*", before["score_date"].alias("previous_date"), before["players"].alias("previous_players"),
                       (F.col("avg_score") - before["avg_score"]).alias("avg_change"),
                       (F.col("high_risk_share") - before["high_risk_share"]).alias("high_risk_change"),
                       F.lead("score_date").over(by_date).alias("next_date"))


def churn_score_drift(scores: DataFrame) -> DataFrame:
    """Per run: players, mean score and high-risk share, their changes, and the shift of the distribution.

    The shift is the largest gap between the cumulative distributions of this run and the one before.
    Each score value counts for its own run and for the next; sums along the values then give both
    distributions at once. Gaps are compared as whole numbers, so equal distributions give exactly 0.
    """
    runs = materialize(scoring_runs(scores))
    values = scores.groupBy("score_date", F.col("churn_risk_score").alias("score")).agg(F.count("*").alias("n"))
    values = values.join(runs.select("score_date", "next_date"), "score_date")
    sides = F.array(F.struct(F.col("score_date").alias("run"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
                    F.struct(F.col("next_date").alias("run"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")))
    both = values.select("score", F.explode(sides).alias("side")).select("score", "side.*").where("run is not null")
    both = both.groupBy("run", "score").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    sums = running_sums(both, ["run"], F.floor(F.col("score") * PARTS), ["score"], {"upto": F.col("now"), "upto_before": F.col("before")})
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    sums = sums.withColumnRenamed("run", "score_date").select("score_date", "upto", "upto_before").join(
        runs.where("previous_date is not null").select("score_date", "players", "previous_players"), "score_date")
    gap = F.abs(whole("upto") * whole("previous_players") - whole("upto_before") * whole("players"))
    shifts = sums.groupBy("score_date").agg(F.max(gap).cast("double").alias("gap"))
    return runs.join(shifts, "score_date", "left").select(
        "score_date", "previous_date", "players", "avg_score", "high_risk_share", "avg_change", "high_risk_change",
        (F.col("gap") / (F.col("players").cast("double") * F.col("previous_players"))).alias("shift"))


def risk_migration(scores: DataFrame, purchases: DataFrame) -> DataFrame:
    """Players per risk level in the run before and in this run, and what they had spent by then.

    A player counts in each run that scored them and in the next one, so a row per player and run
    matches both levels without joining the runs; ``none`` stands for a run that did not score them.
    """
    runs = materialize(scoring_runs(scores).select("score_date", "previous_date", "next_date"))
    levels = scores.select("user_id", "score_date", risk_level("churn_risk_score").alias("level")).join(runs, "score_date")
    nothing = F.lit(None).cast("string")
    sides = F.array(F.struct(F.when(F.col("previous_date").isNotNull(), F.col("score_date")).alias("day"), nothing.alias("before"), F.col("level").alias("now")),
                    F.struct(F.col("next_date").alias("day"), F.col("level").alias("before"), nothing.alias("now")))
    moves = levels.select("user_id", F.explode(sides).alias("side")).select("user_id", "side.*").where("day is not null")
    moves = moves.groupBy("user_id", "day").agg(F.max("before").alias("before"), F.max("now").alias("now"), F.lit(None).cast("decimal(38,4)").alias("spend"))
    paid = purchases.groupBy("user_id", F.col("purchase_date").alias("day")).agg(F.sum(F.col("purchase_amount").cast("decimal(38,4)")).alias("spend"))
    timeline = moves.unionByName(paid, allowMissingColumns=True).withColumn("day_number", F.unix_date("day"))
    earlier = Window.partitionBy("user_id").orderBy("day_number").rangeBetween(Window.unboundedPreceding, -1)
    spent = timeline.withColumn("spent", F.sum("spend").over(earlier)).where("before is not null or now is not null")
    return spent.groupBy(F.col("day").alias("score_date"), F.coalesce("before", F.lit("none")).alias("from_level"),
                         F.coalesce("now", F.lit("none")).alias("to_level")).agg(
        F.count("*").alias("players"), F.coalesce(F.sum("spent").cast("double"), F.lit(0.0)).alias("spent"))
