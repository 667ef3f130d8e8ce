"""Engagement and monetization reports: conversion, categories, funnels, retention, country
KPIs, payer conversion, channel ROI, revenue concentration, top spenders and player profiles.

Facts are aggregated to the player (or player-day) grain before any join to the player table,
so the dimension join never multiplies raw rows; distinct counts become plain counts over
de-duplicated keys wherever the grain allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.expr import count_true, lower_code, money_sum, ratio, upper_code
from gamepulse.functions.ranking import running_sum
from gamepulse.sources.tables import as_date


def since(df: DataFrame, day_col: str, as_of, n: int) -> DataFrame:
    """Rows dated on or after ``as_of - n`` days (no upper bound)."""
    return df.where(F.col(day_col) >= F.date_sub(F.lit(as_date(as_of)), n))


def daily_conversion(activity: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per active day: active players, those of them who paid that day, and the ratio."""
    act = activity.select("user_id", F.col("event_date").alias("day")).distinct()
    paid = purchases.select("user_id", F.col("purchase_date").alias("day")).distinct().withColumn("paid", F.lit(True))
    joined = act.join(paid, ["user_id", "day"], "left")
    out = joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"), count_true("paid").alias("paying_users")
    )
    return out.select(
        F.col("day").alias("event_date"), "active_users", "paying_users",
        ratio("paying_users", "active_users").alias("conversion_rate"),
    )


def category_revenue(purchases: DataFrame) -> DataFrame:
    """Purchase count, revenue (0 places) and unrounded revenue share per normalised category."""
    per = purchases.groupBy(lower_code("item_category").alias("item_category")).agg(
        F.count(F.lit(1)).alias("purchase_count"), money_sum("purchase_amount").alias("raw")
    )
    total = F.sum("raw").over(Window.partitionBy())  # over the handful of categories only
    return per.select(
        "item_category", "purchase_count", F.round("raw", 0).alias("revenue"), (F.col("raw") / total).alias("revenue_share")
    )


def player_funnel(every: DataFrame, active: DataFrame, paying: DataFrame, nested: bool = False) -> DataFrame:
    """Three-stage funnel from frames of ``user_id``: all players, active, paying.

    Stages are independent unless ``nested``, where each stage keeps only the previous stage's
    players. Each stage's share is relative to the first.
    """
    a = every.select("user_id").distinct()
    b = active.select("user_id").distinct()
    c = paying.select("user_id").distinct()
    if nested:
        b = b.join(a, "user_id", "left_semi")
        c = c.join(b, "user_id", "left_semi")
    counts = [
        a.agg(F.count(F.lit(1)).alias("users")).select(F.lit(1).alias("stage_order"), F.lit("all").alias("stage"), "users"),
        b.agg(F.count(F.lit(1)).alias("users")).select(F.lit(2).alias("stage_order"), F.lit("active").alias("stage"), "users"),
        c.agg(F.count(F.lit(1)).alias("users")).select(F.lit(3).alias("stage_order"), F.lit("paying").alias("stage"), "users"),
    ]
    out = counts[0].unionByName(counts[1]).unionByName(counts[2])
    first = F.max(F.when(F.col("stage_order") == 1, F.col("users"))).over(Window.partitionBy())  # three rows
    return out.select(F.col("stage_order").cast("int"), "stage", "users", ratio("users", first).alias("share"))


DEFAULT_BANDS = (("d1", 1, 2), ("d7", 6, 8), ("d30", 28, 32))


def retention_flags(activity: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Per player: first active day and, per band, whether they were active at an offset inside
    it. The window runs over one player's active days only."""
    days = activity.select("user_id", "event_date")
    first = days.withColumn("first_day", F.min("event_date").over(Window.partitionBy("user_id")))
    offset = F.datediff("event_date", "first_day")
    aggs = [F.min("first_day").alias("first_day")]
    for name, lo, hi in bands:
        aggs.append(F.max(offset.between(lo, hi).cast("int")).alias(name))
    return first.groupBy("user_id").agg(*aggs)


def _retention(flags: DataFrame, group, group_name: str, size_name: str, bands=DEFAULT_BANDS) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(size_name)]
    for name, _, _ in bands:
        aggs.append(F.sum(name).alias(f"__{name}"))
    out = flags.groupBy(group.alias(group_name)).agg(*aggs)
    return out.select(
        group_name, size_name,
        *[F.round(F.col(f"__{name}") / F.col(size_name) * F.lit(100.0), 1).alias(f"{name}_retention") for name, _, _ in bands],
    )


def cohort_retention(activity: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Monthly cohorts by first activity with the percent retained in each day band."""
    flags = retention_flags(activity, bands)
    return _retention(flags, F.date_format("first_day", "yyyy-MM"), "cohort_month", "cohort_size", bands)


def retention_by_channel(activity: DataFrame, players: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """The same band retention per acquisition channel (null for players missing from players)."""
    flags = retention_flags(activity, bands).join(players.select("user_id", "acquisition_channel"), "user_id", "left")
    return _retention(flags, F.col("acquisition_channel"), "acquisition_channel", "players", bands)


def country_of(players: DataFrame) -> DataFrame:
    """Player to normalised country (trimmed, upper case)."""
    return players.select("user_id", upper_code("country").alias("country"))


def country_daily_kpis(activity: DataFrame, purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Per day and country: active players, payers and revenue."""
    countries = country_of(players)
    act = activity.groupBy("user_id", F.col("event_date").alias("day")).agg(F.max("login_yn").alias("login"))
    pay = purchases.groupBy("user_id", F.col("purchase_date").alias("day")).agg(
        F.sum(F.col("purchase_amount").cast("decimal(38,4)")).alias("spend")
    )
    a = act.join(countries, "user_id", "left").groupBy("day", "country").agg(
        count_true("login").alias("dau"), F.lit(0).cast("long").alias("payers"),
        F.lit(None).cast("decimal(38,4)").alias("revenue"),
    )
    p = pay.join(countries, "user_id", "left").groupBy("day", "country").agg(
        F.lit(0).cast("long").alias("dau"), F.count(F.lit(1)).alias("payers"), F.sum("spend").alias("revenue"),
    )
    return a.unionByName(p).groupBy("day", "country").agg(
        F.sum("dau").cast("long").alias("dau"),
        F.sum("payers").cast("long").alias("payers"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def payer_conversion(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per sign-up month: players, payers, payer share and mean days to the first purchase."""
    first = purchases.groupBy("user_id").agg(F.min("purchase_date").alias("first_purchase"))
    p = players.select("user_id", "signup_date").join(first, "user_id", "left")
    out = p.groupBy(F.date_format("signup_date", "yyyy-MM").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("players"),
        F.count("first_purchase").alias("payers"),
        F.avg(F.datediff("first_purchase", "signup_date")).alias("avg_days_to_first_purchase"),
    )
    return out.select("signup_month", "players", "payers", ratio("payers", "players").alias("payer_share"),
                      "avg_days_to_first_purchase")


def acquisition_channel_roi(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per acquisition channel: players, acquisition spend, lifetime revenue, revenue per player
    and return on acquisition spend (null when that spend is 0)."""
    spend = purchases.groupBy("user_id").agg(F.sum(F.col("purchase_amount").cast("decimal(38,4)")).alias("spent"))
    p = players.select("user_id", "acquisition_channel", "acquisition_cost").join(spend, "user_id", "left")
    out = p.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("players"),
        F.coalesce(money_sum("acquisition_cost"), F.lit(0.0)).alias("acquisition_cost"),
        F.coalesce(F.sum("spent").cast("double"), F.lit(0.0)).alias("revenue"),
    )
    return out.select(
        "acquisition_channel", "players", "acquisition_cost", "revenue",
        ratio("revenue", "players").alias("revenue_per_player"),
        ratio("revenue", "acquisition_cost").alias("roas"),
    )


def revenue_concentration(purchases: DataFrame, top_fraction: float = 0.01) -> DataFrame:
    """Per month: revenue, payers, and the share of revenue from the top ``top_fraction`` of
    that month's payers (at least one).

    Payers with equal spend count alike, so a month is ordered by its distinct amounts only.
    """
    per = purchases.groupBy(F.date_format("purchase_date", "yyyy-MM").alias("month"), "user_id").agg(
        F.sum(F.col("purchase_amount").cast("decimal(38,4)")).alias("spend")
    )
    amounts = per.groupBy("month", "spend").agg(F.count(F.lit(1)).alias("n"))
    months = amounts.groupBy("month").agg(
        F.sum(F.col("spend") * F.col("n")).cast("double").alias("revenue"), F.sum("n").alias("payers")
    ).withColumn("top_payers", F.greatest(F.ceil(F.col("payers") * F.lit(top_fraction)), F.lit(1)).cast("long"))
    bucket = F.floor(-F.log2(F.greatest(F.col("spend").cast("double"), F.lit(0.0)) + F.lit(1.0)) * F.lit(16.0))
    ordered = running_sum(amounts, ["month"], bucket, [F.col("spend").desc_nulls_last()], F.col("n"), "upto")
    taken = F.least(F.col("n"), F.greatest(F.col("top_payers") - (F.col("upto") - F.col("n")), F.lit(0)))
    top = ordered.join(months.select("month", "top_payers"), "month").groupBy("month").agg(
        F.sum(F.col("spend").cast("double") * taken).alias("top_spend"))
    return months.join(top, "month", "left").select(
        "month", "revenue", "payers", "top_payers", ratio("top_spend", "revenue").alias("top_share")
    )


def top_spenders(purchases: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` players with the largest lifetime spend (ties by smaller user id)."""
    per = purchases.groupBy("user_id").agg(
        money_sum("purchase_amount").alias("total_spent"), F.count(F.lit(1)).alias("purchase_count")
    )
    order = [F.col("total_spent").desc(), F.col("user_id")]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("spend_rank"),  # over k rows
        "user_id", "total_spent", "purchase_count",
    )


def player_profile(players: DataFrame, activity: DataFrame, purchases: DataFrame, draws: DataFrame,
                   marketing: DataFrame) -> DataFrame:
    """One wide row per player: attributes plus lifetime activity, spend, draws and campaign
    response. Each fact table is aggregated per player before the joins."""
    act = activity.groupBy("user_id").agg(
        F.countDistinct("event_date").alias("active_days"),
        F.coalesce(F.sum("playtime_minutes"), F.lit(0)).alias("total_playtime"),
        F.max("event_date").alias("last_active_date"),
    )
    pay = purchases.groupBy("user_id").agg(money_sum("purchase_amount").alias("total_spent"))
    drw = draws.groupBy("user_id").agg(F.count(F.lit(1)).alias("draws"))
    mkt = marketing.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("impressions"), count_true("click_yn").alias("clicks")
    )
    p = players.select(
        "user_id", "signup_date", upper_code("country").alias("country"), lower_code("device_type").alias("device_type"),
        "acquisition_channel", "ab_group",
    )
    out = p.join(act, "user_id", "left").join(pay, "user_id", "left").join(drw, "user_id", "left").join(mkt, "user_id", "left")
    return out.select(
        "user_id", "signup_date", "country", "device_type", "acquisition_channel", "ab_group",
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        F.coalesce("total_playtime", F.lit(0)).cast("long").alias("total_playtime"),
        "last_active_date",
        F.coalesce("total_spent", F.lit(0.0)).alias("total_spent"),
        F.coalesce("draws", F.lit(0)).cast("long").alias("draws"),
        F.coalesce("impressions", F.lit(0)).cast("long").alias("impressions"),
        F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
    )


def churn_rate_by_segment(labels: DataFrame, players: DataFrame) -> DataFrame:
    """Churn rate per normalised acquisition channel and device type."""
    seg = players.select("user_id", lower_code("acquisition_channel").alias("acquisition_channel"),
                         lower_code("device_type").alias("device_type"))
    out = labels.join(seg, "user_id", "left").groupBy("acquisition_channel", "device_type").agg(
        F.count(F.lit(1)).alias("players"), F.count_if(F.col("is_churned") == 1).alias("churned")
    )
    return out.select("acquisition_channel", "device_type", "players", "churned",
                      ratio("churned", "players").alias("churn_rate"))


def approx_daily_players(activity: DataFrame, players: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active players per day and country (HyperLogLog++)."""
    a = activity.select("user_id", "event_date").join(country_of(players), "user_id", "left")
    return a.groupBy("event_date", "country").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_players")
    )


def approx_playtime_quantiles(activity: DataFrame, players: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily playtime per country."""
    a = activity.where(F.col("playtime_minutes").isNotNull()).select("user_id", "playtime_minutes").join(
        country_of(players), "user_id", "left"
    )
    q = a.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("playtime_minutes", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("country", "rows", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
