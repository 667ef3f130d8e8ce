"""Reading corpus tables and keeping intermediate results in the shared work folder."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.session import fresh_dir

#: Rows of ids or keys (some 16 bytes each) that may be broadcast.
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into the shared work folder and read it from there.

    Later jobs neither repeat its work nor depend on executors that may have gone meanwhile.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """Mark a stored table of keys for a broadcast join if its counted rows allow that.

    A larger one is left to a shuffle join, with the same result.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_bounds(df: DataFrame, column: str, ranges: int) -> list:
    """Values of ``column`` that cut the rows into about equal ranges; each is the last of its range."""
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = df.agg(F.percentile_approx(column, shares, max(10_000, 100 * ranges))).first()[0]
    return sorted(set(cuts or []))


def range_number(value: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` lie below ``value``; looks at two short lists only."""
    if not bounds:
        return F.lit(0)
    step = isqrt(len(bounds)) + 1
    blocks = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    below = lambda values: F.size(F.filter(values, lambda b: b < value))
    block = below(F.lit([b[-1] for b in blocks]))
    inner = F.get(F.array(*(F.lit(b) for b in blocks)), block)
    return F.when(block < len(blocks), block * step + below(inner)).otherwise(len(bounds))
