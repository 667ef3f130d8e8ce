"""How long players stay, what they spend by then, and where in the game they stop.

Players are first folded to one row each; everything ordered runs over lifetimes, ages or stages, of which
there are as many as days or stages, however many players there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.expr import count_true, ratio
from gamepulse.operators.features import churn_label
from gamepulse.sources.tables import as_date


def lifetime_survival(activity: DataFrame, players: DataFrame, as_of, inactive_days: int = 14) -> DataFrame:
    """Share of each acquisition channel's players who play on after a number of days (Kaplan-Meier).

    A lifetime runs from a player's first to last active day and has ended for churned players only. The
    others count as long as they have been seen, so channels with many new players are judged fairly.
    """
    first = activity.groupBy("user_id").agg(F.min("event_date").alias("first_day"))
    lives = churn_label(activity, as_of, inactive_days).join(first, "user_id").join(
        players.select("user_id", "acquisition_channel"), "user_id", "left")
    days = lives.groupBy("acquisition_channel", F.datediff("last_active_date", "first_day").alias("day")).agg(
        F.count("*").alias("players"), F.sum("is_churned").alias("ended"))
    order = Window.partitionBy("acquisition_channel").orderBy("day")
    known = days.withColumn("at_risk", F.sum("players").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    stay = F.sum(F.when(F.col("ended") < F.col("at_risk"), F.log1p(-F.col("ended") / F.col("at_risk")))).over(order)
    survival = F.when(F.col("ended") < F.col("at_risk"), F.exp(stay)).otherwise(0.0)
    return known.withColumn("survival", survival).where("ended > 0").select(
        "acquisition_channel", "day", "at_risk", "ended", "survival")


def cohort_value_curve(players: DataFrame, purchases: DataFrame, as_of, ages: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Mean spend of each sign-up month and channel after ``ages`` days, and the day that repaid the acquisition.

    A value is null until the cohort's youngest player has reached the age.
    """
    until = F.lit(as_date(as_of))
    cohort = ["signup_month", "acquisition_channel"]
    money = lambda c: F.coalesce(F.sum(F.col(c).cast("decimal(38,4)")), F.lit(0).cast("decimal(38,4)"))
    joined = players.where(F.col("signup_date") < until).withColumn("signup_month", F.date_format("signup_date", "yyyy-MM"))
    sizes = joined.groupBy(*cohort).agg(F.count("*").alias("players"), money("acquisition_cost").alias("cost"),
                                        F.max("signup_date").alias("youngest"))
    paid = purchases.where(F.col("purchase_date") < until).groupBy("user_id", "purchase_date").agg(money("purchase_amount").alias("spend"))
    age = F.greatest(F.datediff("purchase_date", "signup_date"), F.lit(0))
    by_age = paid.join(joined.select("user_id", "signup_date", *cohort), "user_id").groupBy(*cohort, age.alias("age")).agg(
        money("spend").alias("spend"))
    so_far = by_age.withColumn("total", F.sum("spend").over(Window.partitionBy(*cohort).orderBy("age")))
    same = F.col("s.signup_month").eqNullSafe(F.col("a.signup_month")) & F.col("s.acquisition_channel").eqNullSafe(F.col("a.acquisition_channel"))
    curve = sizes.alias("s").join(so_far.alias("a"), same, "left").groupBy("s.signup_month", "s.acquisition_channel", "players", "cost", "youngest").agg(
        *(F.sum(F.when(F.col("age") <= n, F.col("spend"))).cast("double").alias(f"spent_{n}") for n in ages),
        F.min(F.when((F.col("cost") > 0) & (F.col("total") >= F.col("cost")), F.col("age"))).alias("payback_day"))
    value = lambda n: F.when(F.date_add("youngest", n) < until, F.coalesce(ratio(f"spent_{n}", "players"), F.lit(0.0)))
    return curve.select(*cohort, "players", F.col("cost").cast("double").alias("acquisition_cost"),
                        *(value(n).alias(f"value_d{n}") for n in ages), "payback_day")


def stage_dropoff(battles: DataFrame, activity: DataFrame, as_of, inactive_days: int = 14) -> DataFrame:
    """Per stage: players who got there, who stopped there, who never cleared it and who left the game.

    Players without activity never count as having left.
    """
    fought = battles.groupBy("user_id", "stage_id").agg(F.coalesce(F.bool_or("clear_yn"), F.lit(False)).alias("cleared"))
    top = fought.groupBy("user_id").agg(F.max("stage_id").alias("stage_id"), F.max_by("cleared", "stage_id").alias("cleared"))
    ends = top.join(churn_label(activity, as_of, inactive_days), "user_id", "left").select(
        "stage_id", F.lit(1).alias("stopped"), (~F.col("cleared")).alias("stuck"), (F.col("is_churned") == 1).alias("gone"))
    stages = battles.select("stage_id").distinct().select(
        "stage_id", F.lit(0).alias("stopped"), F.lit(False).alias("stuck"), F.lit(False).alias("gone"))
    counts = ends.unionByName(stages).groupBy("stage_id").agg(
        F.sum("stopped").alias("stopped"), count_true("stuck").alias("stuck"), count_true("gone").alias("left_game"),
        count_true(F.col("stuck") & F.col("gone")).alias("stuck_left"))
    higher = Window.orderBy(F.desc("stage_id"))  # one row per stage of the game
    return counts.withColumn("reached", F.sum("stopped").over(higher)).select(
        "stage_id", "reached", "stopped", "stuck", "left_game", "stuck_left", ratio("left_game", "reached").alias("loss_rate"))
