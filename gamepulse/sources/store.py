"""Writers for derived tables.

* Day-partitioned tables (``<path>/<day_col>=YYYY-MM-DD/``): ``write_new_days`` adds only days
  not yet present (so a stopped backfill resumes without writing a day twice) and
  ``overwrite_days`` replaces exactly the days present in the input, leaving the others.
  Empty days are never written.
* Whole tables are versioned: ``replace_table`` writes a new version folder next to the old
  ones and readers take the newest complete one. A job can therefore read version N and
  write version N + 1 of the same table in one plan without reading files it is overwriting.
* ``publish_tables`` truncates and loads catalog tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "_versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory()]


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _complete(spark: SparkSession, path: str) -> bool:
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")))


def existing_days(spark: SparkSession, path: str, day_col: str) -> list[str]:
    """Days already written (completed partitions) of a day-partitioned table."""
    prefix = f"{day_col}="
    return sorted(c[len(prefix):] for c in _children(spark, path) if c.startswith(prefix))


def stored_day(day_col: str) -> F.Column:
    """The name under which a row's day is stored, as ``existing_days`` lists it."""
    return F.coalesce(F.col(day_col).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))


def write_new_days(df: DataFrame, path: str, day_col: str) -> DataFrame:
    """Write the days of ``df`` that ``path`` does not hold yet; return the rows written."""
    spark = df.sparkSession
    done = existing_days(spark, path, day_col)
    todo = df.where(~F.col(day_col).cast("string").isin(done)) if done else df
    (
        todo.hint("rebalance", F.col(day_col)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )
    return todo


def overwrite_days(df: DataFrame, path: str, day_col: str) -> None:
    """Replace the days present in ``df`` and keep every other day (idempotent reruns)."""
    (
        df.hint("rebalance", F.col(day_col)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )


def replace_days(df: DataFrame, path: str, day_col: str, days: list[str]) -> None:
    """Make ``df`` the rows of the stored ``days``; those that it has no rows for become empty."""
    overwrite_days(df, path, day_col)
    held = {day for (day,) in df.select(stored_day(day_col)).distinct().collect()}  # at most these days
    for day in days:
        if day not in held:
            df.where(F.lit(False)).drop(day_col).write.mode("overwrite").parquet(f"{path}/{day_col}={day}")


def replace_range(df: DataFrame, path: str, day_col: str, start, end) -> None:
    """Make ``df`` the rows of all days ``start..end``; stored days that it has no rows for become empty."""
    stored = existing_days(df.sparkSession, path, day_col)
    replace_days(df, path, day_col, [day for day in stored if str(start) <= day <= str(end)])


def versions(spark: SparkSession, path: str) -> list[str]:
    """Complete versions of a versioned table, oldest first."""
    base = f"{path}/{VERSIONS}"
    return [v for v in sorted(_children(spark, base)) if _complete(spark, f"{base}/{v}")]


def current_version(spark: SparkSession, path: str) -> str | None:
    v = versions(spark, path)
    return f"{path}/{VERSIONS}/{v[-1]}" if v else None


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest complete version of a versioned table, or None if it has none."""
    where = current_version(spark, path)
    if where is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(where)


def replace_table(df: DataFrame, path: str, keep_if_empty: bool = False, partition_by: str | None = None) -> str | None:
    """Write ``df`` as the next version of the table at ``path`` and return its folder.

    With ``keep_if_empty`` an empty result leaves the current version, if there is one, in place. With
    ``partition_by`` the version is laid out by that (day) column; a large day takes several files.
    """
    spark = df.sparkSession
    if keep_if_empty and current_version(spark, path) is not None and df.isEmpty():
        return None
    existing = sorted(_children(spark, f"{path}/{VERSIONS}"))
    nxt = int(existing[-1]) + 1 if existing else 1
    target = f"{path}/{VERSIONS}/{nxt:08d}"
    writer = (df.hint("rebalance", F.col(partition_by)) if partition_by else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    return target


def empty_versions(spark: SparkSession, path: str, keep_current: bool = True) -> None:
    """Replace the rows of a versioned table's older versions, or of all, by none."""
    stored = [f"{path}/{VERSIONS}/{v}" for v in versions(spark, path)]
    for version in stored[:-1] if keep_current else stored:
        spark.createDataFrame([], spark.read.parquet(version).schema).write.mode("overwrite").parquet(version)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame | None], database: str, location: str) -> DataFrame:
    """Truncate-and-load each table into ``database`` (created at ``location`` if missing).

    A missing input (None) is skipped. Returns one row per published table with the number of
    rows the catalog table now holds.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    counts = []
    for name, df in tables.items():
        if df is None:
            continue
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{database}.{name}")
        counts.append(
            spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    if not counts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
