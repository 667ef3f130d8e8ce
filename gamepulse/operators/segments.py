"""Behaviour segments: players grouped by loyalty, playtime, draws and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["active_days", "playtime_per_day", "draws_per_day", "total_spent"]


def standardized(players: DataFrame) -> DataFrame:
    """``players`` with ``z_<measure>``: the logarithm of one plus each measure, in standard deviations from its mean."""
    logs = players.select("*", *[F.log1p(F.greatest(F.coalesce(m, F.lit(0)), F.lit(0)).cast("double")).alias(f"z_{m}") for m in MEASURES])
    figures = logs.agg(*[f(f"z_{m}").alias(f"{f.__name__}_{m}") for m in MEASURES for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()

    def scaled(m: str):
        mean, spread = figures[f"avg_{m}"], figures[f"stddev_pop_{m}"]
        if not spread or figures[f"min_{m}"] == figures[f"max_{m}"]:
            return F.lit(0.0)
        return (F.col(f"z_{m}") - F.lit(mean)) / F.lit(spread)

    return logs.withColumns({f"z_{m}": scaled(m) for m in MEASURES})


def player_segments(players: DataFrame, k: int = 5, starts: int = 4, seed: int = 42) -> DataFrame:
    """Players (``user_id`` and ``MEASURES``) with their ``segment``, 1 being the one that spends most.

    Equal players count as one weighted point, so they share a segment and there are never more segments
    than different players. Of several starts the tightest solution is kept. ``players`` is read many
    times: store it first.
    """
    coordinates = [f"z_{m}" for m in MEASURES]
    placed = VectorAssembler(inputCols=coordinates, outputCol="place").transform(standardized(players))
    points = placed.groupBy("place").agg(F.count("*").cast("double").alias("weight")).cache()
    groups = min(k, points.count())
    if groups < 2:
        return players.select("user_id", F.lit(1).alias("segment"), *MEASURES)
    fits = [KMeans(featuresCol="place", predictionCol="cluster", weightCol="weight", k=groups, seed=seed + i, maxIter=200, tol=1e-6).fit(points)
            for i in range(starts)]
    points.unpersist()
    found = min(fits, key=lambda fit: fit.summary.trainingCost).transform(placed)
    spend = found.groupBy("cluster").agg(F.avg("total_spent").alias("spent"), F.avg("active_days").alias("days")).collect()  # k rows
    order = sorted(spend, key=lambda row: (-row.spent, -row.days, row.cluster))
    segment = F.create_map(*[F.lit(x) for i, row in enumerate(order, start=1) for x in (row.cluster, i)])
    return found.select("user_id", segment[F.col("cluster")].alias("segment"), *MEASURES)
