"""Daily game KPIs: active, new and monthly players, concurrency estimates, revenue and ratios.

Every daily figure is an aggregate keyed by day, so each input is scanned and aggregated once
(with map-side partial aggregation) and the small per-day results are joined to a calendar spine.
Distinct monthly and rolling counts never use a distinct window: each player contributes +1 on
the day they enter the count and -1 on the day they leave it, and a running sum over the (small)
calendar finishes the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions.expr import count_true, money_sum, ratio_or_zero
from gamepulse.sources.tables import as_date

DATA_START = dt.date(2025, 7, 1)


def date_spine(spark: SparkSession, start, end, name: str = "metric_date") -> DataFrame:
    """Every calendar day from ``start`` to ``end``, both included; empty when start > end."""
    start, end = as_date(start), as_date(end)
    if start > end:
        return spark.createDataFrame([], f"{name} date")
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def daily_active(activity: DataFrame) -> DataFrame:
    """DAU (rows with the login flag, one row per player-day) and draws per day."""
    return activity.groupBy(F.col("event_date").alias("metric_date")).agg(
        count_true("login_yn").alias("DAU"),
        F.sum("gacha_try_count").alias("total_gacha_count"),
    )


def daily_new_users(players: DataFrame) -> DataFrame:
    """DNU: players whose sign-up falls on the day."""
    return players.groupBy(F.col("signup_date").alias("metric_date")).agg(F.count(F.lit(1)).alias("DNU"))


def daily_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue and distinct paying players per purchase day (payers need not be active)."""
    return purchases.groupBy(F.col("purchase_date").alias("metric_date")).agg(
        money_sum("purchase_amount").alias("revenue"),
        F.countDistinct("user_id").alias("payers"),
    )


def month_to_date_entries(activity: DataFrame) -> DataFrame:
    """Players entering the month-to-date active count per day: each player's first active
    day of each month."""
    firsts = activity.groupBy("user_id", F.trunc("event_date", "month").alias("m")).agg(
        F.min("event_date").alias("metric_date")
    )
    return firsts.groupBy("metric_date").agg(F.count(F.lit(1)).alias("mtd_new"))


def rolling_entries(activity: DataFrame, window_days: int = 30) -> DataFrame:
    """+1/-1 changes of the rolling ``window_days`` distinct active count.

    A player active on day d is counted on d .. d + window - 1. Over the player's sorted distinct
    days, that is +1 on d and -1 on the earlier of d + window and the next active day (when the
    next active day comes first, the player simply stays counted from that day on).
    """
    days = activity.select("user_id", "event_date").distinct()
    w = Window.partitionBy("user_id").orderBy("event_date")
    with_next = days.withColumn("next_day", F.lead("event_date").over(w))
    leave = F.date_add("event_date", window_days)
    leave = F.when(F.col("next_day").isNotNull() & (F.col("next_day") < leave), F.col("next_day")).otherwise(leave)
    changes = with_next.select(F.col("event_date").alias("metric_date"), F.lit(1).alias("delta")).unionByName(
        with_next.select(leave.alias("metric_date"), F.lit(-1).alias("delta"))
    )
    return changes.groupBy("metric_date").agg(F.sum("delta").alias("delta"))


def monthly_active(activity: DataFrame, spine: DataFrame, window: str = "mtd", start=DATA_START) -> DataFrame:
    """MAU for every spine day (the spine starts at ``start``): month-to-date (``mtd``, resets on
    the 1st) or ``rolling30``. Changes dated before ``start`` fold into its first day."""
    start = as_date(start)
    if window == "mtd":
        act = activity.where(F.col("event_date") >= F.trunc(F.lit(start), "month"))
        changes = month_to_date_entries(act).withColumnRenamed("mtd_new", "delta")
        part = [F.trunc("metric_date", "month")]
    elif window == "rolling30":
        changes = rolling_entries(activity, 30)
        part = []
    else:
        raise ValueError(f"unknown MAU window {window!r}")
    folded = changes.withColumn("metric_date", F.greatest(F.col("metric_date"), F.lit(start))).groupBy(
        "metric_date"
    ).agg(F.sum("delta").alias("delta"))
    # a running sum over the calendar: one row per day, so this window stays small
    w = Window.partitionBy(*part).orderBy("metric_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spine.join(folded, "metric_date", "left")
        .withColumn("MAU", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("long"))
        .drop("delta")
    )


def estimated_concurrency(daily: DataFrame, peak: float = 0.12, average: float = 0.06) -> DataFrame:
    """PCU and ACU as fixed fractions of DAU (an estimate; sessions give the measured values)."""
    return daily.withColumn("PCU", F.floor(F.col("DAU") * F.lit(peak)).cast("long")).withColumn(
        "ACU", F.bround(F.col("DAU") * F.lit(average), 1)
    )


def monetization_ratios(daily: DataFrame) -> DataFrame:
    """PUR = payers / DAU (4 places), ARPU = revenue / DAU (4), ARPPU = revenue / payers (2);
    0 on a zero denominator. Half-to-even rounding."""
    return (
        daily.withColumn("PUR", F.bround(ratio_or_zero("payers", "DAU"), 4))
        .withColumn("ARPU", F.bround(ratio_or_zero("revenue", "DAU"), 4))
        .withColumn("ARPPU", F.bround(ratio_or_zero("revenue", "payers"), 2))
    )


KPI_COLUMNS = [
    "metric_date", "DAU", "DNU", "MAU", "PCU", "ACU", "total_revenue", "total_gacha_count",
    "PUR", "ARPU", "ARPPU",
]


def daily_metrics(
    activity: DataFrame,
    purchases: DataFrame,
    players: DataFrame,
    as_of,
    start=DATA_START,
    quiet: bool = False,
) -> DataFrame:
    """The daily KPI table for every calendar day from ``start`` to ``as_of - 1``.

    ``activity`` holds one row per player-day and ``purchases`` one row per payment (callers
    drop re-delivered copies). Quiet days appear with zeros; no activity at all gives no
    rows, unless ``quiet`` asks for zeros then too.
    """
    spark = activity.sparkSession
    as_of = as_date(as_of)
    end = as_of - dt.timedelta(days=1)
    act = activity.where(F.col("event_date") <= F.lit(end))
    pur = purchases.where(F.col("purchase_date") <= F.lit(end))

    # no activity at all means no KPI rows: the spine is gated by a scalar subquery
    spine = date_spine(spark, start, end)
    if not quiet:
        spine = spine.where(act.agg(F.max("event_date")).scalar().isNotNull())

    day = (
        spine.join(daily_active(act), "metric_date", "left")
        .join(daily_new_users(players), "metric_date", "left")
        .join(daily_revenue(pur), "metric_date", "left")
    )
    mau = monthly_active(act, spine.select("metric_date"), "mtd", start)
    out = (
        day.join(mau, "metric_date", "left")
        .select(
            "metric_date",
            F.coalesce("DAU", F.lit(0)).cast("long").alias("DAU"),
            F.coalesce("DNU", F.lit(0)).cast("long").alias("DNU"),
            F.coalesce("MAU", F.lit(0)).cast("long").alias("MAU"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
            F.coalesce("payers", F.lit(0)).cast("long").alias("payers"),
            F.coalesce("total_gacha_count", F.lit(0)).cast("long").alias("total_gacha_count"),
        )
    )
    out = monetization_ratios(estimated_concurrency(out))
    return out.withColumn("total_revenue", F.bround("revenue", 2)).select(*KPI_COLUMNS)


def kpi_window(metrics: DataFrame, as_of, n: int = 90) -> DataFrame:
    """KPI rows with ``metric_date >= as_of - n`` (no upper bound)."""
    return metrics.where(F.col("metric_date") >= F.date_sub(F.lit(as_date(as_of)), n))


def kpi_series(metrics: DataFrame, as_of, n: int = 90) -> DataFrame:
    """Recent KPI rows in date order, for trend charts. ``n`` is 7 to 270."""
    if not 7 <= n <= 270:
        raise ValueError("look-back must be between 7 and 270 days")
    return kpi_window(metrics, as_of, n).orderBy("metric_date")


def kpi_summary(metrics: DataFrame, as_of, n: int = 90, tail: int = 7) -> DataFrame:
    """Means over the last ``tail`` KPI rows of the window: DAU (truncated), ARPU, ARPPU, PUR,
    plus the latest MAU. No rows when the window is empty."""
    last = kpi_window(metrics, as_of, n).orderBy(F.col("metric_date").desc()).limit(tail)
    return last.agg(
        F.floor(F.avg("DAU")).cast("long").alias("avg_dau"),
        F.avg("ARPU").alias("avg_arpu"),
        F.avg("ARPPU").alias("avg_arppu"),
        F.avg("PUR").alias("avg_pur"),
        F.max_by("MAU", "metric_date").cast("long").alias("last_mau"),
        F.count(F.lit(1)).alias("__rows"),
    ).where(F.col("__rows") > 0).drop("__rows")


def best_period(df: DataFrame, metric: str, period: str) -> DataFrame:
    """The one row with the largest ``metric``; a tie goes to the earliest ``period``."""
    return df.orderBy(F.col(metric).desc_nulls_last(), F.col(period).asc()).limit(1)


def rolling_mau(activity: DataFrame, as_of, start=DATA_START) -> DataFrame:
    """Rolling 30-day and month-to-date distinct active players for every calendar day."""
    spark = activity.sparkSession
    as_of = as_date(as_of)
    end = as_of - dt.timedelta(days=1)
    act = activity.where(F.col("event_date") <= F.lit(end)).select("user_id", "event_date")
    spine = date_spine(spark, start, end)
    rolling = monthly_active(act, spine, "rolling30", start).withColumnRenamed("MAU", "mau_30d")
    mtd = monthly_active(act, spine, "mtd", start).withColumnRenamed("MAU", "mau_mtd")
    return rolling.join(mtd, "metric_date").select("metric_date", "mau_30d", "mau_mtd")
