"""Paid draws (gacha): unit inventories, banners, grade rates, spend and unit popularity.

Draw logs are the largest table, and one automation account can hold a large share of them.
Every job here is therefore a keyed aggregation (partial aggregation runs map-side before the
shuffle, so a hot player is pre-summed in each task), and dimension tables are joined only to
aggregated results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.expr import lower_code, ratio, upper_code
from gamepulse.sources.tables import as_date

INVENTORY_COLUMNS = ["user_id", "unit_id", "acquired_date"]


def build_inventory(draws: DataFrame, end=None) -> DataFrame:
    """Each (player, unit) ever drawn up to ``end`` with the day it was first drawn."""
    d = draws.where(F.col("result_unit_id").isNotNull())
    if end is not None:
        d = d.where(F.col("gacha_date") <= F.lit(as_date(end)))
    return d.groupBy("user_id", F.col("result_unit_id").alias("unit_id")).agg(
        F.min("gacha_date").alias("acquired_date")
    )


def new_acquisitions(day_draws: DataFrame, inventory: DataFrame, day) -> DataFrame:
    """Pairs drawn on ``day`` that the inventory does not hold yet, acquired that day."""
    today = (
        day_draws.where((F.col("gacha_date") == F.lit(as_date(day))) & F.col("result_unit_id").isNotNull())
        .select("user_id", F.col("result_unit_id").alias("unit_id"))
        .distinct()
    )
    return today.join(inventory.select("user_id", "unit_id"), ["user_id", "unit_id"], "left_anti").select(
        "user_id", "unit_id", F.lit(as_date(day)).alias("acquired_date")
    )


def merge_inventory(inventory: DataFrame, draws: DataFrame, start, end) -> DataFrame:
    """Add the pairs first drawn in ``start..end`` to an existing inventory; existing rows never
    change, so merging the same range twice changes nothing."""
    in_range = draws.where(F.col("gacha_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    fresh = build_inventory(in_range).join(inventory.select("user_id", "unit_id"), ["user_id", "unit_id"], "left_anti")
    return inventory.select(*INVENTORY_COLUMNS).unionByName(fresh.select(*INVENTORY_COLUMNS))


def refresh_inventory(inventory: DataFrame, draws: DataFrame) -> DataFrame:
    """The inventory after further ``draws`` of any day: new pairs are added, and a late draw from
    before a pair's date moves that date back, as if all draws had been there from the start."""
    return inventory.select(*INVENTORY_COLUMNS).unionByName(build_inventory(draws)).groupBy("user_id", "unit_id").agg(
        F.min("acquired_date").alias("acquired_date"))


def banner_days(banners: DataFrame) -> DataFrame:
    """One row per banner and calendar day it runs (start..end, both included)."""
    ok = banners.where(F.col("event_start_date") <= F.col("event_end_date"))
    return ok.select(
        "event_id",
        F.explode(F.sequence("event_start_date", "event_end_date")).alias("day"),
        "unit_id",
    )


def banner_totals(banners: DataFrame, draws: DataFrame) -> DataFrame:
    """Per banner: event-type draws during it, distinct drawing players and featured-unit draws.

    Banners are expanded to their days and joined to the draws by day (an equi join instead of
    a per-day interval test); a draw inside two overlapping banners counts for both.
    """
    event = draws.where(lower_code("gacha_type") == "event").select(
        "user_id", F.col("gacha_date").alias("day"), "result_unit_id"
    )
    per_banner = (
        event.join(banner_days(banners).withColumnRenamed("unit_id", "featured"), "day")
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("total_gacha_count"),
            F.countDistinct("user_id").alias("unique_user_count"),
            F.count_if(F.col("result_unit_id") == F.col("featured")).alias("featured_draws"),
        )
    )
    return banners.join(per_banner, "event_id", "left").select(
        "event_id", "unit_id", "event_start_date", "event_end_date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total_gacha_count", "unique_user_count", "featured_draws")],
    )


def grade_rates(draws: DataFrame) -> DataFrame:
    """Observed share of each grade among the draws of each draw type."""
    counts = draws.groupBy(lower_code("gacha_type").alias("gacha_type"), upper_code("result_grade").alias("result_grade")).agg(
        F.count(F.lit(1)).alias("draws")
    )
    per_type = Window.partitionBy("gacha_type")
    return counts.withColumn("rate", F.col("draws") / F.sum("draws").over(per_type))


def spend_monthly(draws: DataFrame) -> DataFrame:
    """Draws, currency spent, draws missing a cost and SSR draws per player and month."""
    return draws.groupBy("user_id", F.date_format("gacha_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("draws"),
        F.sum("cost_amount").cast("long").alias("spend"),
        F.count_if(F.col("cost_amount").isNull()).alias("draws_missing_cost"),
        F.count_if(upper_code("result_grade") == "SSR").alias("ssr_draws"),
    )


def collection_completion(draws: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct catalogue units each player owns, how many are SSR, and the owned share."""
    catalogue = units.select("unit_id", (upper_code("unit_grade") == "SSR").alias("is_ssr"))
    owned = draws.where(F.col("result_unit_id").isNotNull()).select(
        "user_id", F.col("result_unit_id").alias("unit_id")
    ).distinct()
    size = units.agg(F.count(F.lit(1))).scalar()
    return (
        owned.join(catalogue, "unit_id")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("owned_units"), F.count_if("is_ssr").alias("owned_ssr"))
        .withColumn("completion", F.col("owned_units") / size.cast("double"))
    )


def unit_draws(draws: DataFrame, rsd: float | None = None) -> DataFrame:
    """Draws and distinct players per drawn unit (exact, or approximate with ``rsd``)."""
    players = F.countDistinct("user_id") if rsd is None else F.approx_count_distinct("user_id", rsd)
    return draws.where(F.col("result_unit_id").isNotNull()).groupBy("result_unit_id").agg(
        F.count(F.lit(1)).alias("draws"), players.alias("players")
    )


def top_drawn_units(draws: DataFrame, units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most drawn units (ties to the smaller id) with name and grade."""
    top = unit_draws(draws).orderBy(F.col("draws").desc(), F.col("result_unit_id")).limit(k)
    ranked = top.withColumn(
        "draw_rank", F.row_number().over(Window.orderBy(F.col("draws").desc(), F.col("result_unit_id"))).cast("int")
    )
    names = units.select("unit_id", F.trim("unit_name").alias("unit_name"), "unit_grade")
    return ranked.join(names, ranked.result_unit_id == names.unit_id, "left").select(
        "draw_rank", F.col("result_unit_id").alias("unit_id"), "unit_name", "unit_grade", "draws",
        F.col("players").cast("long").alias("players"),
    )


def draws_per_day(draws: DataFrame) -> DataFrame:
    """Daily draws per draw type with distinct players, spend, and the busiest player's share."""
    per_player = draws.groupBy("gacha_date", lower_code("gacha_type").alias("gacha_type"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cost_amount").alias("spend")
    )
    return per_player.groupBy("gacha_date", "gacha_type").agg(
        F.sum("n").cast("long").alias("draws"),
        F.count(F.lit(1)).alias("players"),
        F.sum("spend").cast("long").alias("spend"),
        (F.max("n") / F.sum("n")).alias("top_player_share"),
    )


def day_before(day) -> dt.date:
    return as_date(day) - dt.timedelta(days=1)


def banner_uplift(banners: DataFrame, draws: DataFrame, purchases: DataFrame, first, as_of, base_days: int = 14) -> DataFrame:
    """Daily draws, spend and revenue during each banner relative to the ``base_days`` before it, per draw type.

    Both periods are cut to ``first`` up to the day before ``as_of``. Logs are summed per day before they meet
    the banners, so overlapping banners never multiply their rows. Uplifts are null without a base.
    """
    low, high = F.lit(as_date(first)), F.date_sub(F.lit(as_date(as_of)), 1)
    start, end = F.col("event_start_date"), F.col("event_end_date")

    def days(begin, until):
        begin, until = F.greatest(begin, low), F.least(until, high)
        return F.when(begin <= until, F.sequence(begin, until)).otherwise(F.array().cast("array<date>"))

    periods = banners.select("event_id", days(start, end).alias("now"), days(F.date_sub(start, base_days), F.date_sub(start, 1)).alias("base"))
    periods = periods.where(F.size("now") > 0).withColumn("days", F.size("now")).withColumn("base_days", F.size("base"))
    listed = lambda c: periods.select("event_id", "days", "base_days", F.lit(c == "base").alias("before"), F.explode(c).alias("day"))
    each = listed("now").unionByName(listed("base"))
    total = lambda c, before: F.coalesce(F.sum(F.when(F.col("before") == before, F.col(c))), F.lit(0))

    drawn = draws.groupBy(F.col("gacha_date").alias("day"), lower_code("gacha_type").alias("gacha_type")).agg(
        F.count("*").alias("draws"), F.coalesce(F.sum("cost_amount"), F.lit(0)).alias("spend"))
    paid = purchases.groupBy(F.col("purchase_date").alias("day")).agg(F.sum(F.col("purchase_amount").cast("decimal(38,4)")).alias("revenue"))
    by_type = each.join(drawn, "day").groupBy("event_id", "days", "base_days", "gacha_type").agg(
        *(total(c, before).alias(name) for c in ("draws", "spend") for before, name in ((False, c), (True, f"base_{c}"))))
    money = each.join(paid, "day").groupBy("event_id").agg(
        total("revenue", False).cast("double").alias("revenue"), total("revenue", True).cast("double").alias("base_revenue"))
    uplift = lambda c: F.when(F.col(f"base_{c}") != 0, ratio(ratio(c, "days"), ratio(f"base_{c}", "base_days")) - 1)
    return by_type.join(money, "event_id", "left").fillna(0.0, ["revenue", "base_revenue"]).select(
        "event_id", "gacha_type", "days", "base_days", "draws", "base_draws", "spend", "base_spend", "revenue", "base_revenue",
        uplift("draws").alias("draw_uplift"), uplift("spend").alias("spend_uplift"), uplift("revenue").alias("revenue_uplift"))
