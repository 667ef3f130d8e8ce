"""Live dashboard counters with Structured Streaming.

Raw logs arrive as files in a folder, in any order and however late. Each counter is one streaming
query that

1. keeps the first sighting of every record key per event day: the keys of earlier micro-batches
   are stored by day, and a batch reads only the days that it touches;
2. turns each micro-batch into per-day partial counts. Keys and counts go to folders named for the
   batch, so a batch replayed after a restart overwrites its own output and counts exactly once;
3. is read back by summing the partial counts per key.

Distinct counts (sessions, players, payments, payers) are counts of first sightings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.functions.expr import arm, count_true, lower_code, upper_code
from gamepulse.schemas import TABLES
from gamepulse.session import materialize
from gamepulse.sources.tables import once

def read_arrivals(spark: SparkSession, source: str, table: str, files_per_batch: int = 32) -> DataFrame:
    """Stream the files of ``table`` under ``source`` as they arrive."""
    return (
        spark.readStream.schema(TABLES[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def first_sightings(rows: DataFrame, sink: str, batch_id: int) -> DataFrame:
    """The rows whose (``day``, ``kind``, ``key``) no earlier batch held, one per key.

    They are stored under the batch's own folder and returned from there.
    """
    seen = f"{sink}/seen"
    new = rows.dropDuplicates(["day", "kind", "key"])
    if batch_id > 0:
        days = [r[0] for r in rows.select("day").distinct().collect()]
        stored = rows.sparkSession.read.schema(T.StructType([*rows.schema, T.StructField("batch_id", T.IntegerType())])).parquet(seen)
        stored = stored.where((F.col("batch_id") < batch_id) & F.col("day").isin(days))
        new = new.join(stored.select("day", "kind", "key"), ["day", "kind", "key"], "left_anti")
    path = f"{seen}/batch_id={batch_id}"
    new.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_to_sink(stream: DataFrame, per_batch: Callable[[DataFrame], DataFrame], checkpoint: str, sink: str,
                keyed: Callable[[DataFrame], DataFrame] | None = None):
    """Run ``stream`` over everything available now, writing ``per_batch(batch)`` of every
    micro-batch to ``<sink>/counts/batch_id=<id>``. Restarts resume from ``checkpoint``.

    With ``keyed``, which gives a batch's rows their ``day``, ``kind`` and ``key``, only first
    sightings are counted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if keyed is None else first_sightings(keyed(batch), sink, batch_id)
        per_batch(rows).write.mode("overwrite").parquet(f"{sink}/counts/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _keyed(rows: DataFrame, day, kinds: dict[str, str], carry: list[str]) -> DataFrame:
    """A row per record and kind of key."""
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), F.coalesce(F.col(c).cast("string"), F.lit("")).alias("key"))
                     for kind, c in kinds.items()])
    return rows.select(day.alias("day"), F.inline(keys), *carry)


def _read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{sink}/counts")


# --- daily active players and sessions ------------------------------------------------------

def session_keys(sessions: DataFrame) -> DataFrame:
    return _keyed(sessions, F.to_date("login_time"), {"session": "session_id", "player": "user_id"}, ["session_duration"])


def daily_active_batch(batch: DataFrame) -> DataFrame:
    s = F.col("kind") == "session"
    return batch.groupBy("day").agg(
        F.count_if(s).alias("sessions"),
        F.count_if(F.col("kind") == "player").alias("active_players"),
        F.sum(F.when(s, F.coalesce("session_duration", F.lit(0)))).cast("long").alias("playtime"),
    )


def daily_active_result(spark: SparkSession, sink: str) -> DataFrame:
    parts = _read_sink(spark, sink, "day date, sessions bigint, active_players bigint, playtime bigint, batch_id int")
    return parts.groupBy("day").agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("active_players").cast("long").alias("active_players"),
        F.coalesce(F.sum("playtime"), F.lit(0)).cast("long").alias("playtime"),
    )


def run_daily_active(spark: SparkSession, source: str, checkpoint: str, sink: str, files_per_batch: int = 32) -> DataFrame:
    """Daily sessions, active players and playtime from the session log stream."""
    arrivals = read_arrivals(spark, source, "session_log", files_per_batch)
    run_to_sink(arrivals, daily_active_batch, checkpoint, sink, session_keys)
    return daily_active_result(spark, sink)


# --- daily revenue ---------------------------------------------------------------------------

def payment_keys(payments: DataFrame) -> DataFrame:
    return _keyed(payments, F.col("purchase_date"), {"payment": "purchase_id", "payer": "user_id"}, ["purchase_amount"])


def revenue_batch(batch: DataFrame) -> DataFrame:
    p = F.col("kind") == "payment"
    return batch.groupBy("day").agg(
        F.count_if(p).alias("purchases"),
        F.count_if(F.col("kind") == "payer").alias("payers"),
        F.sum(F.when(p, F.col("purchase_amount").cast("decimal(38,4)"))).alias("revenue"),
    )


def revenue_result(spark: SparkSession, sink: str) -> DataFrame:
    parts = _read_sink(spark, sink, "day date, purchases bigint, payers bigint, revenue decimal(38,4), batch_id int")
    return parts.groupBy(F.col("day").alias("purchase_date")).agg(
        F.sum("purchases").cast("long").alias("purchases"),
        F.sum("payers").cast("long").alias("payers"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def run_revenue(spark: SparkSession, source: str, checkpoint: str, sink: str, files_per_batch: int = 32) -> DataFrame:
    """Daily payments, payers and revenue from the payment feed, re-deliveries counted once."""
    arrivals = read_arrivals(spark, source, "purchases", files_per_batch)
    run_to_sink(arrivals, revenue_batch, checkpoint, sink, payment_keys)
    return revenue_result(spark, sink)


# --- draw counts ------------------------------------------------------------------------------

def gacha_batch(batch: DataFrame) -> DataFrame:
    """Draws and spend per day, type and grade of one micro-batch (identical draws all count)."""
    return batch.groupBy(
        "gacha_date", lower_code("gacha_type").alias("gacha_type"), upper_code("result_grade").alias("result_grade")
    ).agg(F.count(F.lit(1)).alias("draws"), F.sum("cost_amount").alias("spend"))


def gacha_result(spark: SparkSession, sink: str) -> DataFrame:
    parts = _read_sink(spark, sink, "gacha_date date, gacha_type string, result_grade string, draws bigint, spend bigint, batch_id int")
    return parts.groupBy("gacha_date", "gacha_type", "result_grade").agg(
        F.sum("draws").cast("long").alias("draws"), F.sum("spend").cast("long").alias("spend")
    )


def run_gacha_counts(spark: SparkSession, source: str, checkpoint: str, sink: str, files_per_batch: int = 32) -> DataFrame:
    """Draw counts per day, type and grade from the draw log stream."""
    run_to_sink(read_arrivals(spark, source, "gacha_history", files_per_batch), gacha_batch, checkpoint, sink)
    return gacha_result(spark, sink)


# --- campaign funnel --------------------------------------------------------------------------

def impression_keys(impressions: DataFrame) -> DataFrame:
    """A player has one impression a day at most: rows equal in both are copies."""
    carry = ["campaign_date", "reward_amount", "click_yn", "conversion_yn", "ad_revenue", "ad_cost"]
    return _keyed(impressions, F.col("campaign_date"), {"player": "user_id"}, carry)


def campaign_batch(batch: DataFrame) -> DataFrame:
    return batch.groupBy(F.col("campaign_date"), arm().alias("arm")).agg(
        F.count(F.lit(1)).alias("impressions"),
        count_true("click_yn").alias("clicks"),
        count_true("conversion_yn").alias("conversions"),
        F.sum(F.col("ad_revenue").cast("decimal(38,4)")).alias("ad_revenue"),
        F.sum(F.col("ad_cost").cast("decimal(38,6)")).alias("ad_cost"),
    )


def campaign_result(spark: SparkSession, sink: str) -> DataFrame:
    parts = _read_sink(
        spark, sink,
        "campaign_date date, arm string, impressions bigint, clicks bigint, conversions bigint, "
        "ad_revenue decimal(38,4), ad_cost decimal(38,6), batch_id int",
    )
    return parts.groupBy("campaign_date", "arm").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("conversions").cast("long").alias("conversions"),
        F.sum("ad_revenue").cast("double").alias("ad_revenue"),
        F.sum("ad_cost").cast("double").alias("ad_cost"),
    )


def run_campaign_funnel(spark: SparkSession, source: str, checkpoint: str, sink: str, files_per_batch: int = 32) -> DataFrame:
    """Daily impressions, clicks, conversions, ad revenue and ad cost per campaign arm."""
    arrivals = read_arrivals(spark, source, "marketing_events", files_per_batch)
    run_to_sink(arrivals, campaign_batch, checkpoint, sink, impression_keys)
    return campaign_result(spark, sink)


# --- risk alerts ------------------------------------------------------------------------------

def risk_periods(scores: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Scores of at least ``threshold`` with the days they are in force: from the day after ``score_date``
    until the day of the player's next score (``until``, null for the latest)."""
    known = once(scores.where("churn_risk_score is not null"), "churn_score_log")
    following = F.lead("score_date").over(Window.partitionBy("user_id").orderBy("score_date"))
    return known.withColumn("until", following).where(F.col("churn_risk_score") >= threshold)


def login_keys(sessions: DataFrame) -> DataFrame:
    return _keyed(sessions, F.to_date("login_time"), {"session": "session_id"}, ["user_id", "login_time"])


def risk_alert_batch(logins: DataFrame, periods: DataFrame) -> DataFrame:
    """Per player and score in force: the first login of a micro-batch and its number of sessions."""
    in_force = (F.col("day") > F.col("score_date")) & (F.col("until").isNull() | (F.col("day") <= F.col("until")))
    return logins.join(periods, "user_id").where(in_force).groupBy("user_id", "score_date", "churn_risk_score").agg(
        F.min("login_time").alias("first_login"), F.count("*").alias("sessions"))


def risk_alert_result(spark: SparkSession, sink: str) -> DataFrame:
    parts = _read_sink(spark, sink, "user_id string, score_date date, churn_risk_score double, first_login timestamp_ntz, "
                                    "sessions bigint, batch_id int")
    return parts.groupBy("user_id", "score_date", "churn_risk_score").agg(
        F.min("first_login").alias("first_login"), F.sum("sessions").alias("sessions"))


def run_risk_alerts(spark: SparkSession, source: str, checkpoint: str, sink: str, scores: DataFrame, threshold: float = 0.7,
                    files_per_batch: int = 32) -> DataFrame:
    """Players at high churn risk who log in again, each with their score, first login and sessions under it.

    Every micro-batch stores its alerts at once. A late login corrects the first one when the alerts are read."""
    periods = materialize(risk_periods(scores, threshold))
    arrivals = read_arrivals(spark, source, "session_log", files_per_batch)
    run_to_sink(arrivals, lambda logins: risk_alert_batch(logins, periods), checkpoint, sink, login_keys)
    return risk_alert_result(spark, sink).select("user_id", "score_date", "churn_risk_score", "first_login", "sessions")
