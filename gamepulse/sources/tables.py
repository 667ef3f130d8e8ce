"""Typed readers for the game tables.

A table lives under a root folder either as one Parquet file ``<root>/<name>.parquet`` or as a
folder ``<root>/<name>/`` (possibly partitioned by day). Reads apply the declared schema and fail
at once if a column is missing, which would otherwise read as nulls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.schemas import COPY_KEYS, EVENT_DAY, TABLES


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Where table ``name`` is stored under ``root``, or None when it is absent."""
    root = root.rstrip("/")
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if _fs_exists(spark, candidate):
            return candidate
    return None


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table with its declared schema; a missing table reads as an empty typed frame."""
    schema = TABLES[name]
    path = table_path(spark, root, name)
    if path is None:
        df = spark.createDataFrame([], schema)
    else:
        held = {c.lower() for c in spark.read.parquet(path).columns}
        missing = [c for c in schema.fieldNames() if c.lower() not in held]
        if missing:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


def read_days(spark: SparkSession, root: str, name: str, start, end, columns: list[str] | None = None) -> DataFrame:
    """Rows of a daily table whose event day lies in ``start..end``; the filter reaches the scan."""
    day = F.expr(EVENT_DAY[name])
    df = read_table(spark, root, name).where(day.between(F.lit(as_date(start)), F.lit(as_date(end))))
    return df.select(*columns) if columns else df


def once(df: DataFrame, table: str, shared: list[str] | None = None) -> DataFrame:
    """Keep one row per delivered record: re-delivered copies of a record count once.

    Copies also agree in the ``shared`` columns; rows dealt by those are not moved again."""
    keys = COPY_KEYS.get(table)
    return df if keys is None else df.dropDuplicates([*dict.fromkeys([*(shared or []), *keys])])


#: Rows of a table that one task groups or sorts at a time; bounds its memory.
TASK_ROWS = 500_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in more partitions than usual if ``rows`` ask for them.

    What follows groups, joins and orders by these keys without moving the rows again.
    """
    parts = -(-rows // TASK_ROWS)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys) if parts > usual else df.repartition(*keys)


def as_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
