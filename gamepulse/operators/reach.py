"""Exact numbers of active players in any range of days, from one bitmap per day.

Each player has a number, and a day is a row per block of 32,768 numbers with a bit for every player
active in it. Days are merged with a bitwise or, so a player counts once however long the range is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.expr import ratio
from gamepulse.functions.ranking import exact_rank, hash_bucket, seeded_hash


def number_players(known: DataFrame, players: DataFrame) -> DataFrame:
    """``known`` numbers (``user_id``, ``number``) and the next free ones for further ``players``."""
    new = players.select("user_id").distinct().join(known, "user_id", "left_anti").withColumn("draw", seeded_hash(0, "user_id"))
    used = known.agg(F.coalesce(F.max("number"), F.lit(0))).scalar()
    ranked = exact_rank(new, [], hash_bucket("draw"), ["draw", "user_id"], "place")
    return known.select("user_id", "number").unionByName(ranked.select("user_id", (F.col("place") + used).cast("long").alias("number")))


def day_bitmaps(activity: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per day and block of player numbers: a bitmap of the players with activity."""
    seen = activity.select("user_id", "event_date").join(numbers, "user_id")
    return seen.groupBy("event_date", F.bitmap_bucket_number("number").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("players"))


def range_active_players(bitmaps: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per row of ``ranges`` (``start_date``, ``end_date``): players active in it, their daily mean and the
    ratio of both. Quiet days count as 0 in the mean; without players the ratio is null."""
    days = ranges.select("start_date", "end_date", F.explode(F.sequence("start_date", "end_date")).alias("event_date"))
    blocks = days.join(bitmaps, "event_date").groupBy("start_date", "end_date", "block").agg(
        F.bitmap_count(F.bitmap_or_agg("players")).alias("players"), F.sum(F.bitmap_count("players")).alias("player_days"))
    totals = blocks.groupBy("start_date", "end_date").agg(F.sum("players").alias("players"), F.sum("player_days").alias("player_days"))
    found = ranges.join(totals, ["start_date", "end_date"], "left").fillna(0, ["players", "player_days"])
    daily = F.col("player_days") / (F.datediff("end_date", "start_date") + 1)
    return found.select("start_date", "end_date", F.col("players").alias("active_players"), daily.alias("avg_daily_players"),
                        ratio(daily, "players").alias("stickiness"))
