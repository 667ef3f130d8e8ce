"""Active players of any range of days, answered from stored daily bitmaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import reach as ops
from gamepulse.operators.kpi import DATA_START
from gamepulse.session import fresh_dir
from gamepulse.sources import store
from gamepulse.sources.tables import as_date, read_days, read_table

AS_OF = "2026-05-01"
NUMBERS, BITMAPS = "player_numbers", "active_players"


def update_days(activity: DataFrame, work: str, start, end) -> None:
    """Store the bitmaps of the days ``start..end`` anew from ``activity``; all other days stay."""
    spark = activity.sparkSession
    days = activity.where(F.col("event_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    known = store.read_current(spark, f"{work}/{NUMBERS}")
    if known is None:
        known = spark.createDataFrame([], "user_id string, number long")
    store.replace_table(ops.number_players(known, days), f"{work}/{NUMBERS}")
    bitmaps = ops.day_bitmaps(days, store.read_current(spark, f"{work}/{NUMBERS}"))
    store.replace_range(bitmaps, f"{work}/{BITMAPS}", "event_date", as_date(start), as_date(end))


def has_bitmaps(spark: SparkSession, work: str) -> bool:
    return store.current_version(spark, f"{work}/{NUMBERS}") is not None


def without_names(numbers: DataFrame, gone: DataFrame) -> DataFrame:
    """``numbers`` with no name for the players ``gone``, whose numbers stay taken since stored days hold them."""
    marked = numbers.join(gone.select("user_id", F.lit(True).alias("gone")), "user_id", "left")
    return marked.select(F.when(F.col("gone").isNull(), F.col("user_id")).alias("user_id"), "number")


def default_ranges(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Every calendar month, every banner and the whole history before ``as_of``."""
    last = F.lit(as_date(as_of) - dt.timedelta(days=1))
    months = spark.range(1).select(F.explode(F.sequence(F.lit(DATA_START), last, F.expr("interval 1 month"))).alias("start_date"))
    banners = read_table(spark, root, "gacha_event_log").select(F.col("event_start_date").alias("start_date"), F.col("event_end_date").alias("end_date"))
    whole = spark.range(1).select(F.lit(DATA_START).alias("start_date"), last.alias("end_date"))
    return months.select("start_date", F.last_day("start_date").alias("end_date")).unionByName(banners).unionByName(whole)


def range_active_players(spark: SparkSession, root: str, as_of=AS_OF, ranges: list[tuple] | None = None, work: str | None = None) -> DataFrame:
    """Exact active players, their daily mean and stickiness for each of ``ranges`` (pairs of dates).

    The activity is only read if ``work`` holds no daily bitmaps yet; the daily refresh and the repair
    of past days keep those up to date. Ranges are cut to the days with data before ``as_of``."""
    work = work or fresh_dir(spark, "reach")
    last = as_date(as_of) - dt.timedelta(days=1)
    if not has_bitmaps(spark, work):
        update_days(read_days(spark, root, "daily_activity", DATA_START, last, ["user_id", "event_date"]), work, DATA_START, last)
    if ranges is None:
        wanted = default_ranges(spark, root, as_of)
    else:
        wanted = spark.createDataFrame([(as_date(a), as_date(b)) for a, b in ranges], "start_date date, end_date date")
    wanted = wanted.select(F.greatest("start_date", F.lit(DATA_START)).alias("start_date"), F.least("end_date", F.lit(last)).alias("end_date"))
    bitmaps = spark.read.schema("event_date date, block long, players binary").parquet(f"{work}/{BITMAPS}")
    return ops.range_active_players(bitmaps, wanted.where("start_date <= end_date").distinct())


RANGE_ACTIVE_PLAYERS_SQL = """
WITH r AS (
  SELECT CAST(m AS DATE) AS a, last_day(CAST(m AS DATE)) AS b FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-04-30', INTERVAL 1 MONTH) g(m)
  UNION SELECT event_start_date, event_end_date FROM gacha_event_log
  UNION SELECT DATE '2025-07-01', DATE '2026-04-30'),
c AS (SELECT DISTINCT greatest(a, DATE '2025-07-01') AS start_date, least(b, DATE '2026-04-30') AS end_date FROM r),
d AS (SELECT DISTINCT user_id, event_date FROM daily_activity)
SELECT start_date, end_date, count(DISTINCT user_id)::BIGINT AS active_players,
       count(user_id) / (end_date - start_date + 1) AS avg_daily_players,
       count(user_id) / (end_date - start_date + 1) / nullif(count(DISTINCT user_id), 0) AS stickiness
FROM c LEFT JOIN d ON event_date BETWEEN start_date AND end_date
WHERE start_date <= end_date GROUP BY 1, 2
"""
