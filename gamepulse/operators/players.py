"""Per-player history: daily snapshots, purchase numbering, lifecycles, streaks and eligibility.

Per-player windows only ever run over one row per player and *day* (activity is one row per
player-day; purchases are first summed per player-day), so a single very active player never
puts an unbounded number of rows into one task. Where raw rows must be numbered (purchases),
the numbering is bucketed by day (see ``gamepulse.functions.ranking``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.ranking import running_sum, running_sums
from gamepulse.operators.features import with_spent_until
from gamepulse.sources.tables import as_date

SNAPSHOT_COLUMNS = [
    "user_id", "snapshot_date", "level", "total_playtime", "total_gacha", "total_spent",
    "last_login_date", "churn_risk_score",
]


def user_day_totals(activity: DataFrame) -> DataFrame:
    """Per player and day: maximum level, playtime and draws (nulls as 0)."""
    return activity.groupBy("user_id", F.col("event_date").alias("day")).agg(
        F.max("level").alias("level"),
        F.coalesce(F.sum("playtime_minutes"), F.lit(0)).alias("playtime"),
        F.coalesce(F.sum("gacha_try_count"), F.lit(0)).alias("gacha"),
    )


def user_daily_snapshot(activity: DataFrame, purchases: DataFrame, compat: bool = False) -> DataFrame:
    """Cumulative snapshot on each active day of each player.

    ``total_spent`` carries spend forward over days without purchases, including purchases made
    on inactive days. ``compat=True`` keeps the running total only on days that also have a
    purchase (0 otherwise), which is what a same-date join of the two daily tables gives.
    """
    upto = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = user_day_totals(activity).select(
        "user_id", "day", "level", F.sum("playtime").over(upto).cast("long").alias("total_playtime"),
        F.sum("gacha").over(upto).cast("long").alias("total_gacha"))
    return with_spent_until(days, purchases, "day", same_day_only=compat).select(
        "user_id", F.col("day").alias("snapshot_date"), "level", "total_playtime", "total_gacha", "total_spent",
        F.col("day").alias("last_login_date"), F.lit(None).cast("double").alias("churn_risk_score"))


def last_snapshots(activity: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each player's last row of ``user_daily_snapshot``, from plain sums per player instead of running totals."""
    totals = user_day_totals(activity).groupBy("user_id").agg(
        F.max("day").alias("last_active_date"), F.max_by("level", "day").alias("level"),
        F.sum("playtime").cast("long").alias("total_playtime"), F.sum("gacha").cast("long").alias("total_gacha"))
    return with_spent_until(totals, purchases, "last_active_date").select(
        "user_id", F.col("last_active_date").alias("snapshot_date"), "level", "total_playtime", "total_gacha",
        "total_spent", F.col("last_active_date").alias("last_login_date"),
        F.lit(None).cast("double").alias("churn_risk_score"))


def purchase_sequence(purchases: DataFrame, compat: bool = False) -> DataFrame:
    """Number each player's purchases over all history (by date, then purchase id), flag the
    first, and attach the running amount. ``compat=True`` restarts the running amount daily.
    """
    day_num = F.datediff(F.col("purchase_date"), F.lit(dt.date(1970, 1, 1)))
    order = [F.col("purchase_date"), F.col("purchase_id")]
    amount = F.col("purchase_amount").cast("decimal(38,4)")
    if compat:
        seq = running_sum(purchases, ["user_id"], day_num, order, None, "payment_count")
        w = (
            Window.partitionBy("user_id", "purchase_date")
            .orderBy("purchase_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        seq = seq.withColumn("cumulative_amount", F.sum(amount).over(w))
    else:
        seq = running_sums(purchases, ["user_id"], day_num, order, {"payment_count": None, "cumulative_amount": amount})
    return seq.select(
        *purchases.columns,
        F.col("payment_count").cast("long").alias("payment_count"),
        (F.col("payment_count") == 1).alias("is_first_purchase"),
        F.col("cumulative_amount").cast("double").alias("cumulative_amount"),
    )


def latest_snapshot(snapshot: DataFrame, per_user: bool = False) -> DataFrame:
    """Rows on the table-wide last snapshot day, or (``per_user``) each player's latest row."""
    if not per_user:
        last = snapshot.agg(F.max("snapshot_date")).scalar()
        return snapshot.where(F.col("snapshot_date") == last)
    cols = [c for c in snapshot.columns if c != "user_id"]
    latest = snapshot.groupBy("user_id").agg(F.max_by(F.struct(*cols), F.col("snapshot_date")).alias("r"))
    return latest.select("user_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def user_lifecycle(activity: DataFrame) -> DataFrame:
    """First and last activity date and number of active days per player."""
    return activity.groupBy("user_id").agg(
        F.min("event_date").alias("first_login_date"),
        F.max("event_date").alias("last_login_date"),
        F.countDistinct("event_date").alias("active_days"),
    )


def login_streaks(activity: DataFrame) -> DataFrame:
    """Consecutive active days ending on each active day (gaps and islands over player-days)."""
    days = activity.select("user_id", "event_date").distinct()
    by_user = Window.partitionBy("user_id").orderBy("event_date")
    islands = days.withColumn("island", F.date_sub("event_date", F.row_number().over(by_user)))
    by_island = Window.partitionBy("user_id", "island").orderBy("event_date")
    return islands.select(
        "user_id", "event_date", F.row_number().over(by_island).cast("long").alias("consecutive_login_days")
    )


def update_last_login(players: DataFrame, activity: DataFrame, as_of) -> DataFrame:
    """Move each player's recorded last login forward to their latest activity before ``as_of``."""
    latest = (
        activity.where(F.col("event_date") < F.lit(as_date(as_of)))
        .groupBy("user_id")
        .agg(F.max("event_date").alias("__latest"))
    )
    return (
        players.join(latest, "user_id", "left")
        .withColumn("last_login_date", F.greatest("last_login_date", "__latest"))
        .select(*players.columns)
    )


def eligible_users(players: DataFrame, start, end, payers: DataFrame | None = None) -> DataFrame:
    """Player-days with ``signup_date <= day <= last_login_date`` inside ``start..end``.

    Each player expands only to their own eligible days (an interval join done by generating
    the days), and ``payers`` (any frame with ``user_id``) restricts it by a semi join.
    """
    start, end = as_date(start), as_date(end)
    lo = F.greatest(F.col("signup_date"), F.lit(start))
    hi = F.least(F.col("last_login_date"), F.lit(end))
    base = players.where(F.col("last_login_date").isNotNull() & F.col("signup_date").isNotNull())
    if payers is not None:
        base = base.join(payers.select("user_id").distinct(), "user_id", "left_semi")
    return base.where(lo <= hi).select("user_id", F.explode(F.sequence(lo, hi)).alias("day"))
