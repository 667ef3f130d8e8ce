"""Sessions: cutting event streams into sessions, concurrency, daily session figures, and the
roll-up of the raw logs into one activity row per player and day.

Ordered per-user work (session cuts, concurrency sweeps) is done inside small time buckets –
one user-hour, or one day-hour – with the bucket boundaries stitched by windows over bucket
summaries. A very active account therefore never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.expr import grade_from_rank, grade_rank

MICROS_PER_DAY = 86_400_000_000


#: Items kept in a sketch of session lengths; ranks are then off by well under 1%.
LENGTH_SKETCH_SIZE = 1000


def _micros(c) -> F.Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, independent of the session
    time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c.cast("timestamp_ntz"))


def _from_micros(c) -> F.Column:
    return F.timestamp_add("MICROSECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def sessionize(events: DataFrame, gap_minutes: int = 30, user: str = "user_id", ts: str = "ts") -> DataFrame:
    """Cut each user's events into sessions at pauses of at least ``gap_minutes``.

    An event opens a session when the previous event of the same user is at least the gap
    earlier; events with equal timestamps stay together. Work is done per user-hour bucket: one
    window finds each event's predecessor inside its bucket, a summary per bucket (first and
    last event, openings inside) is stitched across the user's buckets by a small window, and the
    summary is joined back to number the sessions. The events are shuffled once, by (user, hour).
    """
    gap = gap_minutes * 60 * 1_000_000
    rows = (
        events.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
        .select(F.col(user).alias("u"), _micros(ts).alias("us"))
        .withColumn("b", F.floor(F.col("us") / F.lit(3_600_000_000)))
        .withColumn("prev", F.lag("us").over(Window.partitionBy("u", "b").orderBy("us")))
    )
    inner_open = F.col("prev").isNotNull() & (F.col("us") - F.col("prev") >= gap)
    buckets = rows.groupBy("u", "b").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.count_if(inner_open).alias("inner_opens")
    )
    by_bucket = Window.partitionBy("u").orderBy("b")
    prev_last = F.lag("last_us").over(by_bucket)
    buckets = buckets.withColumn(
        "first_opens", F.when(prev_last.isNull() | (F.col("first_us") - prev_last >= gap), 1).otherwise(0)
    ).withColumn("opens_here", F.col("inner_opens") + F.col("first_opens"))
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("offset", F.coalesce(F.sum("opens_here").over(before), F.lit(0)))

    opens = F.when(F.col("prev").isNull(), F.col("first_opens")).otherwise(F.when(inner_open, 1).otherwise(0))
    # a left join adds no inferred filters, so both uses of `rows` share one shuffle
    numbered = rows.join(buckets.select("u", "b", "first_opens", "offset"), ["u", "b"], "left").withColumn("opens", opens)
    # among equal timestamps the opening event goes first, so they all share its session
    running = (
        Window.partitionBy("u", "b").orderBy("us", F.col("opens").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = numbered.withColumn("session_number", (F.col("offset") + F.sum("opens").over(running)).cast("int"))
    s = numbered.groupBy("u", "session_number").agg(
        F.min("us").alias("a"), F.max("us").alias("z"), F.count(F.lit(1)).alias("event_count")
    )
    minutes = F.floor((F.col("z") - F.col("a")) / F.lit(60_000_000)).cast("long")
    return s.select(
        F.col("u").alias(user), "session_number", _from_micros(F.col("a")).alias("session_start"),
        _from_micros(F.col("z")).alias("session_end"), "event_count",
        F.greatest(minutes, F.lit(1)).alias("session_duration"),
    )


def session_stats_daily(sessions: DataFrame) -> DataFrame:
    """Per login day: sessions, players, mean duration, unclosed and midnight-crossing sessions."""
    day = F.to_date("login_time")
    return sessions.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_id").alias("players"),
        F.avg("session_duration").alias("avg_duration"),
        F.count_if(F.col("logout_time").isNull()).alias("open_sessions"),
        F.count_if(F.to_date("logout_time") > day).alias("cross_midnight"),
    )


def measured_concurrency(sessions: DataFrame) -> DataFrame:
    """True daily peak (pcu) and time-weighted average (acu) of open sessions.

    Each closed session is open on [login, logout); it is split at midnight into per-day pieces.
    Opens (+1) and closes (-1) are netted per instant, so a session ending when another starts
    never overlaps it; times count from the day's midnight. The open count is a running sum within the day, computed per day-hour and
    offset by the earlier hours of the day.
    """
    s = sessions.where(F.col("logout_time").isNotNull() & (F.col("logout_time") > F.col("login_time"))).select(
        _micros("login_time").alias("a"), _micros("logout_time").alias("z")
    )
    first_day = F.floor(F.col("a") / F.lit(MICROS_PER_DAY))
    last_day = F.floor((F.col("z") - F.lit(1)) / F.lit(MICROS_PER_DAY))
    midnight = F.col("d") * F.lit(MICROS_PER_DAY)
    opened = F.greatest(F.col("a") - midnight, F.lit(0)).alias("t")
    closed = F.least(F.col("z") - midnight, F.lit(MICROS_PER_DAY)).alias("t")
    changes = s.select("a", "z", F.explode(F.sequence(first_day, last_day)).alias("d")).select(
        "d", F.inline(F.array(F.struct(opened, F.lit(1).alias("delta")), F.struct(closed, F.lit(-1).alias("delta"))))
    )
    net = changes.groupBy("d", "t").agg(F.sum("delta").alias("delta")).withColumn(
        "h", F.floor(F.col("t") / F.lit(3_600_000_000))
    )
    hours = net.groupBy("d", "h").agg(F.sum("delta").alias("hour_delta"))
    before = Window.partitionBy("d").orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("offset", F.coalesce(F.sum("hour_delta").over(before), F.lit(0)))
    running = Window.partitionBy("d", "h").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = net.join(hours.select("d", "h", "offset"), ["d", "h"]).withColumn(
        "open", F.col("offset") + F.sum("delta").over(running)
    )
    # closing times less opening times are the time spent open; a decimal cannot overflow on the way
    open_us = F.sum((-F.col("t") * F.col("delta")).cast("decimal(20,0)"))
    return level.groupBy("d").agg(F.max("open").alias("pcu"), open_us.cast("double").alias("open_us")).select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("d").cast("int")).alias("day"),
        F.col("pcu").cast("long").alias("pcu"),
        (F.col("open_us") / F.lit(float(MICROS_PER_DAY))).alias("acu"),
    )


def session_length_sketches(sessions: DataFrame, long_minutes: int = 120) -> DataFrame:
    """Per day: closed sessions, those longer than ``long_minutes``, and a mergeable sketch of their lengths."""
    closed = sessions.where("logout_time is not null and session_duration is not null")
    return closed.groupBy(F.to_date("login_time").alias("day")).agg(
        F.count("*").alias("sessions"), F.count_if(F.col("session_duration") > long_minutes).alias("long_sessions"),
        F.kll_sketch_agg_bigint("session_duration", F.lit(LENGTH_SKETCH_SIZE)).alias("lengths"))


def session_length_distribution(sketches: DataFrame, period=None) -> DataFrame:
    """Quartiles of the session length and the share of long sessions per day, or per any ``period``.

    ``period`` is an expression of ``day``, such as its month; the days' sketches are merged, so no
    session is read again. The quartiles are lengths that occur, within 1% of their exact rank.
    """
    if period is not None:
        sketches = sketches.groupBy(period.alias("day")).agg(
            F.sum("sessions").alias("sessions"), F.sum("long_sessions").alias("long_sessions"), F.kll_merge_agg_bigint("lengths").alias("lengths"))
    quartile = lambda share: F.kll_sketch_get_quantile_bigint("lengths", F.lit(share))
    return sketches.select("day", "sessions", quartile(0.25).alias("p25"), quartile(0.5).alias("p50"), quartile(0.75).alias("p75"),
                           (F.col("long_sessions") / F.col("sessions")).alias("long_share"))


ACTIVITY_COLUMNS = [
    "user_id", "event_date", "login_yn", "playtime_minutes", "level", "stage_clear_yn", "gacha_result",
    "gacha_try_count", "item_use_count", "session_count",
]


def build_activity(sessions: DataFrame, battles: DataFrame, draws: DataFrame) -> DataFrame:
    """Roll the session, battle and draw logs up to one activity row per player and day.

    The three logs are projected to a common shape and aggregated in a single group-by.
    ``level`` is null: none of the logs records it.
    """
    zero = F.lit(0).cast("long")
    s = sessions.select(
        "user_id", F.to_date("login_time").alias("event_date"),
        F.lit(1).cast("long").alias("n_sessions"), F.coalesce("session_duration", zero).alias("minutes"),
        zero.alias("cleared"), zero.alias("items"), zero.alias("draws"), F.lit(None).cast("int").alias("grade"),
    )
    b = battles.select(
        "user_id", "event_date", zero.alias("n_sessions"), zero.alias("minutes"),
        F.when(F.col("clear_yn"), 1).otherwise(0).cast("long").alias("cleared"),
        F.when(F.col("used_item_yn"), 1).otherwise(0).cast("long").alias("items"),
        zero.alias("draws"), F.lit(None).cast("int").alias("grade"),
    )
    d = draws.select(
        "user_id", F.col("gacha_date").alias("event_date"), zero.alias("n_sessions"), zero.alias("minutes"),
        zero.alias("cleared"), zero.alias("items"), F.lit(1).cast("long").alias("draws"),
        grade_rank("result_grade").alias("grade"),
    )
    day = s.unionByName(b).unionByName(d).groupBy("user_id", "event_date").agg(
        F.sum("n_sessions").alias("session_count"),
        F.sum("minutes").alias("playtime_minutes"),
        F.sum("cleared").alias("cleared"),
        F.sum("items").alias("item_use_count"),
        F.sum("draws").alias("gacha_try_count"),
        F.max("grade").alias("grade"),
    )
    return day.select(
        "user_id", "event_date",
        (F.col("session_count") > 0).alias("login_yn"),
        F.col("playtime_minutes").cast("long").alias("playtime_minutes"),
        F.lit(None).cast("long").alias("level"),
        (F.col("cleared") > 0).alias("stage_clear_yn"),
        grade_from_rank("grade").alias("gacha_result"),
        F.col("gacha_try_count").cast("long").alias("gacha_try_count"),
        F.col("item_use_count").cast("long").alias("item_use_count"),
        F.col("session_count").cast("long").alias("session_count"),
    )


def late_rows(df: DataFrame, table_name: str, event_day) -> DataFrame:
    """Per load day of one table: rows loaded, rows that arrived after their event day, and
    the largest delay in days."""
    lateness = F.datediff(F.col("ingest_date"), event_day)
    return df.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lateness > 0).alias("late_rows"),
        F.coalesce(F.max(F.when(lateness > 0, lateness)), F.lit(0)).cast("int").alias("max_days_late"),
    ).select(F.lit(table_name).alias("table_name"), "ingest_date", "rows", "late_rows", "max_days_late")

