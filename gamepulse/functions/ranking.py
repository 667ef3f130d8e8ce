"""Exact ranks and running sums over very large groups, and repeatable pseudo-random orders.

A window ``partitionBy(g).orderBy(o)`` sends every row of a group to one task. When a group can
hold a large share of a table (one campaign run, one churn class, one month of payers), we
instead cut the order into coarse buckets:

1. count (or sum) the rows of each (group, bucket) – a small table;
2. a window over those bucket totals gives each bucket its offset – bounded by the bucket count;
3. a window partitioned by (group, bucket) finishes the order inside each bucket.

The result is identical to the plain window, but no task sees more than one bucket of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 16


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of the seed and the given columns: a repeatable random order that depends
    only on the seed and the row's content, never on partitioning or arrival order."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_bucket(h, bits: int = HASH_BUCKET_BITS) -> Column:
    """Coarse bucket of a 64-bit hash that preserves its order."""
    h = F.col(h) if isinstance(h, str) else h
    return F.shiftright(h, 64 - bits)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = e if cond is None else cond & e
    return left.join(r, cond, "inner").drop(*[f"__r_{k}" for k in keys])


def running_sums(
    df: DataFrame,
    part_cols: list[str],
    bucket: Column,
    order_cols: list,
    values: dict[str, Column | None],
) -> DataFrame:
    """Add one inclusive running sum per entry of ``values`` (name -> value; None counts rows)
    over ``partitionBy(part_cols).orderBy(order_cols)``, all in the same pass.

    ``bucket`` must be non-decreasing along ``order_cols`` within a group.
    """
    names = list(values)
    tmp = df.withColumn("__bucket", bucket)
    for i, n in enumerate(names):
        tmp = tmp.withColumn(f"__v{i}", F.lit(1) if values[n] is None else values[n])
    totals = tmp.groupBy(*part_cols, "__bucket").agg(*[F.sum(f"__v{i}").alias(f"__t{i}") for i in range(len(names))])
    before = Window.partitionBy(*part_cols).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part_cols, "__bucket",
        *[F.coalesce(F.sum(f"__t{i}").over(before), F.lit(0)).alias(f"__o{i}") for i in range(len(names))],
    )
    inner = (
        Window.partitionBy(*part_cols, "__bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = _null_safe_join(tmp, offsets, [*part_cols, "__bucket"])
    for i, n in enumerate(names):
        joined = joined.withColumn(n, F.col(f"__o{i}") + F.sum(f"__v{i}").over(inner))
    return joined.drop("__bucket", *[f"__v{i}" for i in range(len(names))], *[f"__o{i}" for i in range(len(names))])


def running_sum(
    df: DataFrame,
    part_cols: list[str],
    bucket: Column,
    order_cols: list,
    value: Column | None = None,
    name: str = "running",
) -> DataFrame:
    """Add ``name`` = inclusive running sum of ``value`` (default 1, i.e. the row number) over
    ``partitionBy(part_cols).orderBy(order_cols)``, bucketed (see module doc)."""
    return running_sums(df, part_cols, bucket, order_cols, {name: value})


def exact_rank(df: DataFrame, part_cols: list[str], bucket: Column, order_cols: list, name: str = "rank") -> DataFrame:
    """``row_number()`` over ``partitionBy(part_cols).orderBy(order_cols)``, bucketed (see module doc)."""
    return running_sum(df, part_cols, bucket, order_cols, None, name)


def sum_of_lowest(
    df: DataFrame,
    part_cols: list[str],
    bucket: Column,
    order_cols: list,
    value: Column,
    quota: DataFrame,
    name: str = "total",
) -> DataFrame:
    """Per group of ``quota`` (``part_cols`` plus ``k``): the sum of ``value`` over the ``k`` rows
    that come first in ``order_cols`` within the group.

    Only a histogram of (group, bucket) counts and sums is shuffled, plus the rows of the one
    bucket per group that straddles the k-th row; every other row is settled by its bucket alone.
    ``bucket`` must be non-decreasing along ``order_cols``. The straddling buckets, at most one
    per row of ``quota``, are broadcast, so ``quota`` must be small (a row per run, not per user).
    """
    tmp = df.withColumn("__b", bucket).withColumn("__v", value)
    hist = tmp.groupBy(*part_cols, "__b").agg(F.count(F.lit(1)).alias("__n"), F.sum("__v").alias("__s"))
    before = Window.partitionBy(*part_cols).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0))).join(quota, part_cols)
    full = hist.where(F.col("__before") + F.col("__n") <= F.col("k")).groupBy(*part_cols).agg(
        F.sum("__s").alias("__full")
    )
    straddle = hist.where((F.col("__before") < F.col("k")) & (F.col("__before") + F.col("__n") > F.col("k"))).select(
        *part_cols, "__b", (F.col("k") - F.col("__before")).alias("__left")
    )
    inner = Window.partitionBy(*part_cols).orderBy(*order_cols)
    partial = (
        tmp.join(F.broadcast(straddle), [*part_cols, "__b"])
        .withColumn("__r", F.row_number().over(inner))
        .where(F.col("__r") <= F.col("__left"))
        .groupBy(*part_cols)
        .agg(F.sum("__v").alias("__part"))
    )
    return quota.join(full, part_cols, "left").join(partial, part_cols, "left").select(
        *part_cols, (F.coalesce("__full", F.lit(0)) + F.coalesce("__part", F.lit(0))).alias(name)
    )
