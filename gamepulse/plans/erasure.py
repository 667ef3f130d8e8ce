"""Deletion requests: remove players from every stored table, raw and derived.

The work folder is that of the refresh and repair jobs: raw tables lie under ``sync``, by delivery day
or as versions, and derived tables beside it. Totals that name no player stay as they are.

A request is written down before anything is removed, and for each table first what is found and then
what remains. The next run therefore finishes one that stopped part way, with nothing lost.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.plans import operations, reach
from gamepulse.sources import store
from gamepulse.sources.tables import as_date

REQUESTS = "erasure_requests"
#: Raw tables that name players, with the day column of those stored by day.
RAW = {"players": None, "churn_score_log": None, **operations.SYNC_DAY_COLUMN}
#: Derived tables that name players: those stored by day, and versions with the day column they are laid out by.
DERIVED_DAYS = {name: day for name, (_, day) in operations.FACTS.items()}
DERIVED_VERSIONS = {"players": None, "inventory": None, "user_daily_snapshot": "snapshot_date", "churn_features": None,
                    "ltv_features": None, "churn_scores": None}


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    return rows.join(gone, "user_id", "left_anti")


def _erase_days(spark: SparkSession, path: str, day: str, gone: DataFrame, notes: str) -> None:
    """Rewrite the days on which ``gone`` has rows, and no others."""
    if not store.existing_days(spark, path, day):
        return
    stored, name = spark.read.parquet(path), store.stored_day(day)
    if store.current_version(spark, f"{notes}/found") is None:
        store.replace_table(stored.join(gone, "user_id", "left_semi").groupBy(name.alias("day")).count(), f"{notes}/found")
    days = [row.day for row in store.read_current(spark, f"{notes}/found").collect()]  # at most one a calendar day
    if days and store.current_version(spark, f"{notes}/done") is None:
        if store.current_version(spark, f"{notes}/left") is None:
            store.replace_table(_without(stored.where(name.isin(days)), gone), f"{notes}/left")
        store.replace_days(store.read_current(spark, f"{notes}/left"), path, day, days)
        store.replace_table(spark.range(1), f"{notes}/done")
    store.empty_versions(spark, f"{notes}/left", keep_current=False)


def _erase_versions(spark: SparkSession, path: str, day: str | None, gone: DataFrame, notes: str, without=_without) -> None:
    """Store a version without ``gone``, then empty those before it, which may still hold them."""
    stored = store.read_current(spark, path)
    if stored is None:
        return
    if store.current_version(spark, f"{notes}/found") is None:
        store.replace_table(stored.join(gone, "user_id", "left_semi").agg(F.count("*").alias("count")), f"{notes}/found")
    if store.read_current(spark, f"{notes}/found").first()["count"]:
        store.replace_table(without(stored, gone), path, partition_by=day)
    store.empty_versions(spark, path)


def _carry_out(spark: SparkSession, work: str) -> str:
    """Carry out the request written down last and return the folder of its notes."""
    request = store.current_version(spark, f"{work}/{REQUESTS}")
    gone, notes = spark.read.parquet(request), f"{work}/erasures/{request.rsplit('/', 1)[1]}"
    for table, day in RAW.items():
        if day is None:
            _erase_versions(spark, f"{work}/sync/{table}", None, gone, f"{notes}/raw/{table}")
        else:
            _erase_days(spark, f"{work}/sync/{table}", day, gone, f"{notes}/raw/{table}")
    for table, day in DERIVED_DAYS.items():
        _erase_days(spark, f"{work}/{table}", day, gone, f"{notes}/derived/{table}")
    for table, day in DERIVED_VERSIONS.items():
        _erase_versions(spark, f"{work}/{table}", day, gone, f"{notes}/derived/{table}")
    _erase_versions(spark, f"{work}/{reach.NUMBERS}", None, gone, f"{notes}/derived/{reach.NUMBERS}", reach.without_names)
    store.replace_table(gone.where(F.lit(False)), f"{work}/{REQUESTS}")  # no names are left: the request is closed
    store.empty_versions(spark, f"{work}/{REQUESTS}")
    return notes


def erase_players(spark: SparkSession, work: str, user_ids: Iterable[str] | DataFrame | None = None,
                  last_seen_before="2025-10-01") -> DataFrame:
    """Remove players from all tables stored in ``work``; return each raw table's removed and remaining rows.

    ``user_ids`` is a list or a table with that column; by default it is all players whose recorded last login
    lies before ``last_seen_before``. Removed rows include those of an earlier request that this run had to finish.
    """
    done = []
    earlier = store.read_current(spark, f"{work}/{REQUESTS}")
    if earlier is not None and not earlier.isEmpty():
        done.append(_carry_out(spark, work))
    if user_ids is None:
        user_ids = store.read_current(spark, f"{work}/sync/players").where(F.col("last_login_date") < F.lit(as_date(last_seen_before)))
    elif not isinstance(user_ids, DataFrame):
        user_ids = spark.createDataFrame([(user,) for user in user_ids], "user_id string")
    store.replace_table(user_ids.select("user_id").distinct(), f"{work}/{REQUESTS}")
    done.append(_carry_out(spark, work))
    return reduce(DataFrame.unionByName, [_report(spark, work, table, day, done) for table, day in RAW.items()])


def _report(spark: SparkSession, work: str, table: str, day: str | None, done: list[str]) -> DataFrame:
    found = [store.read_current(spark, f"{notes}/raw/{table}/found") for notes in done]
    counts = [rows.select("count", F.lit(0).alias("left")) for rows in found if rows is not None]
    path = f"{work}/sync/{table}"
    held = store.read_current(spark, path) if day is None else spark.read.parquet(path) if store.existing_days(spark, path, day) else None
    if held is not None:
        counts.append(held.agg(F.lit(0).alias("count"), F.count("*").alias("left")))
    if not counts:
        return spark.createDataFrame([(table, 0, 0)], "table_name string, rows_erased long, rows_left long")
    return reduce(DataFrame.unionByName, counts).agg(F.lit(table).alias("table_name"), F.coalesce(F.sum("count"), F.lit(0)).alias("rows_erased"),
                                                     F.sum("left").alias("rows_left")).select("table_name", "rows_erased", "rows_left")
