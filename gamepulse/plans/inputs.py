"""Cleaned inputs shared by the jobs: each table read with its schema, re-delivered copies
dropped, and optionally cut at ``as_of`` (exclusive). Only the columns a job uses are kept, so
the Parquet scan reads just those."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.schemas import EVENT_DAY
from gamepulse.sources.tables import as_date, dealt, once, read_table


def table(spark: SparkSession, root: str, name: str, as_of=None, columns: list[str] | None = None,
          together: list[str] | None = None, rows: int | None = None) -> DataFrame:
    """One row per delivered record of ``name`` with event day before ``as_of`` (if given).

    ``together`` names columns that copies of a record share and that the job groups by: rows equal
    in them meet in one task, and are moved once for both purposes. Tables dealt for the same number of
    ``rows`` (by default their own) are joined without another move."""
    df = read_table(spark, root, name)
    if together and rows is None:
        rows = df.count()
    if as_of is not None and name in EVENT_DAY:
        df = df.where(F.expr(EVENT_DAY[name]) < F.lit(as_date(as_of)))
    df = once(dealt(df, rows, *together) if together else df, name, together)
    return df.select(*columns) if columns else df


def activity(spark, root, as_of=None, columns=None) -> DataFrame:
    return table(spark, root, "daily_activity", as_of, columns)


def player_days(spark, root, as_of=None, columns=None, rows=None) -> DataFrame:
    """The activity with all days of a player in one task."""
    return table(spark, root, "daily_activity", as_of, columns, ["user_id"], rows)


def payments(spark, root, as_of=None, columns=None) -> DataFrame:
    return table(spark, root, "purchases", as_of, columns)


def impressions(spark, root, as_of=None, columns=None) -> DataFrame:
    return table(spark, root, "marketing_events", as_of, columns)


def players(spark, root, columns=None) -> DataFrame:
    return read_table(spark, root, "players", columns)
