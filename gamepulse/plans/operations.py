"""Operational jobs: full backfill, daily incremental refresh, weekly rebuild-and-publish,
raw-log ingestion with quarantine, and raw-table sync.

Storage layout under a work folder (the session's shared checkpoint folder by default):

* day-partitioned fact tables – ``activity`` (by ``event_date``), ``purchases`` (by
  ``purchase_date``, with sequence columns), ``marketing_events`` (by ``campaign_date``);
* versioned whole tables – ``players``, ``inventory``, ``user_daily_snapshot``,
  ``daily_game_metrics`` (see ``gamepulse.sources.store``).

A job never overwrites files it is reading in the same step: merged day partitions are cut
from their lineage with a reliable ``checkpoint()`` before they replace the old partitions, and
whole tables move to a new version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import gacha, kpi, players, quality, sessions
from gamepulse.plans import reach
from gamepulse.schemas import DAILY_TABLES, DIMENSION_TABLES, EVENT_DAY, TABLES
from gamepulse.session import fresh_dir, work_dir
from gamepulse.sources import store
from gamepulse.sources.tables import as_date, once, read_days, read_table, table_path

AS_OF = "2026-05-01"
FACTS = {"activity": ("daily_activity", "event_date"), "purchases": ("purchases", "purchase_date"),
         "marketing_events": ("marketing_events", "campaign_date")}


def load_day(table: str) -> F.Column:
    """The day a row was delivered: its ``ingest_date``, or its event day when it has none."""
    day = F.expr(EVENT_DAY[table])
    return F.coalesce(F.col("ingest_date"), day) if "ingest_date" in TABLES[table].fieldNames() else day


def _stored(spark: SparkSession, path: str, table: str) -> DataFrame:
    schema = TABLES[table]
    if not store.existing_days(spark, path, FACTS_DAY[table]):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


FACTS_DAY = {"daily_activity": "event_date", "purchases": "purchase_date", "marketing_events": "campaign_date"}
PURCHASE_SCHEMA = (
    "purchase_id bigint, user_id string, purchase_date date, purchase_amount double, item_category string, "
    "ingest_date date, payment_count bigint, is_first_purchase boolean, cumulative_amount double"
)


def _purchases_stored(spark: SparkSession, path: str) -> DataFrame:
    if not store.existing_days(spark, path, "purchase_date"):
        return spark.createDataFrame([], PURCHASE_SCHEMA)
    return spark.read.schema(PURCHASE_SCHEMA).parquet(path)


def _derived(spark: SparkSession, work: str, as_of) -> DataFrame:
    """Rebuild the snapshot, KPI and inventory tables whole from the stored facts and return
    the KPI table as stored."""
    act = _stored(spark, f"{work}/activity", "daily_activity")
    pur = _purchases_stored(spark, f"{work}/purchases").select(*TABLES["purchases"].fieldNames())
    people = store.read_current(spark, f"{work}/players", TABLES["players"])
    snap = players.user_daily_snapshot(act, pur)
    store.replace_table(snap, f"{work}/user_daily_snapshot", keep_if_empty=True, partition_by="snapshot_date")
    metrics = kpi.daily_metrics(act, pur, people, as_of)
    store.replace_table(metrics, f"{work}/daily_game_metrics", keep_if_empty=True, partition_by="metric_date")
    return store.read_current(spark, f"{work}/daily_game_metrics").select(*kpi.KPI_COLUMNS)


def _rows(spark: SparkSession, root: str, table: str, keep) -> DataFrame:
    return read_table(spark, root, table).where(keep(table))


def history_backfill(spark: SparkSession, root: str, as_of=AS_OF, work: str | None = None) -> DataFrame:
    """Build every analytic and derived table from all raw rows with an event day before
    ``as_of`` and return the daily KPI table.

    Fact days already present are skipped (a stopped run resumes without writing a day twice);
    empty days are never written; snapshot, KPI and inventory tables are written whole.
    """
    work = work or fresh_dir(spark, "warehouse")
    cut = F.lit(as_date(as_of))

    def before(table):
        return F.expr(EVENT_DAY[table]) < cut

    return _build_state(spark, root, work, before, as_of)


def _build_state(spark: SparkSession, root: str, work: str, keep, as_of) -> DataFrame:
    act = once(_rows(spark, root, "daily_activity", keep), "daily_activity")
    store.write_new_days(act, f"{work}/activity", "event_date")
    pur = players.purchase_sequence(once(_rows(spark, root, "purchases", keep), "purchases"))
    store.write_new_days(pur, f"{work}/purchases", "purchase_date")
    mkt = once(_rows(spark, root, "marketing_events", keep), "marketing_events")
    store.write_new_days(mkt, f"{work}/marketing_events", "campaign_date")
    people = players.update_last_login(read_table(spark, root, "players"), act, as_of)
    store.replace_table(people, f"{work}/players", keep_if_empty=True)
    draws = _rows(spark, root, "gacha_history", keep).select("user_id", "gacha_date", "result_unit_id")
    store.replace_table(gacha.build_inventory(draws), f"{work}/inventory", keep_if_empty=True)
    return _derived(spark, work, as_of)


def _merge_days(spark: SparkSession, path: str, table: str, day_col: str, new: DataFrame, resequence: bool = False) -> None:
    """Union the new rows into the stored partitions of the days they touch, drop copies, and
    overwrite exactly those days."""
    fresh = new.select(*TABLES[table].fieldNames())
    if resequence:
        # A late payment renumbers its player's later payments. Only the players with new
        # payments are renumbered (over their whole history); every day holding one of their
        # renumbered payments is rewritten, keeping the other players' rows as stored.
        stored_seq = _purchases_stored(spark, path)
        touched = fresh.groupBy("user_id").agg(F.min("purchase_date").alias("__from"))
        history = stored_seq.select(*TABLES[table].fieldNames()).join(touched.select("user_id"), "user_id", "left_semi")
        seq = players.purchase_sequence(once(history.unionByName(fresh), table))
        days = seq.join(touched, "user_id").where(F.col("purchase_date") >= F.col("__from")).select(day_col).distinct()
        others = stored_seq.join(days, day_col, "left_semi").join(touched.select("user_id"), "user_id", "left_anti")
        merged = seq.join(days, day_col, "left_semi").unionByName(others.select(*seq.columns))
    else:
        stored = _stored(spark, path, table)
        days = fresh.select(day_col).distinct()
        merged = once(stored.join(days, day_col, "left_semi").unionByName(fresh), table)
    # cut the lineage to the partitions being replaced before overwriting them
    merged = merged.checkpoint(eager=True)
    store.overwrite_days(merged, path, day_col)


def daily_refresh(spark: SparkSession, root: str, day="2026-04-30", work: str | None = None,
                  sync_to: str | None = None) -> DataFrame:
    """Incremental refresh for load day ``day`` (D).

    When the work folder holds no state yet, it is first built from every row delivered before
    D. Then only rows delivered on D are read: their event days are merged and overwritten, the
    players' last login moves forward, the day's draws enter the inventory, the snapshot and KPI
    tables are rebuilt, and D's raw rows are copied to ``sync_to``. Rerunning D changes nothing.
    Returns the KPI table through D.
    """
    d = as_date(day)
    work_dir(spark)  # make sure a reliable checkpoint folder is set
    work = work or fresh_dir(spark, "warehouse")
    as_of = d + dt.timedelta(days=1)
    if store.current_version(spark, f"{work}/daily_game_metrics") is None:
        _build_state(spark, root, work, lambda t: load_day(t) < F.lit(d), as_of)

    def on_day(table):
        event = F.expr(EVENT_DAY[table]) == F.lit(d)
        if "ingest_date" not in TABLES[table].fieldNames():
            return event
        return (F.col("ingest_date") == F.lit(d)) | (F.col("ingest_date").isNull() & event)

    for name, (table, day_col) in FACTS.items():
        new = once(_rows(spark, root, table, on_day), table)
        _merge_days(spark, f"{work}/{name}", table, day_col, new, resequence=(name == "purchases"))

    act_today = _rows(spark, root, "daily_activity", on_day).select("user_id", "event_date")
    current_players = store.read_current(spark, f"{work}/players", TABLES["players"])
    store.replace_table(players.update_last_login(current_players, act_today, as_of), f"{work}/players")

    draws_today = _rows(spark, root, "gacha_history", on_day).select("user_id", "gacha_date", "result_unit_id")
    inventory = store.read_current(spark, f"{work}/inventory")
    store.replace_table(gacha.refresh_inventory(inventory, draws_today), f"{work}/inventory")

    if reach.has_bitmaps(spark, work):
        stored = _stored(spark, f"{work}/activity", "daily_activity")
        for (day,) in act_today.select("event_date").distinct().collect():  # the day and those of its late rows
            reach.update_days(stored, work, day, day)

    raw_sync(spark, root, d, sync_to or f"{work}/sync")
    return _derived(spark, work, as_of)


def repair_days(spark: SparkSession, root: str, start="2026-04-01", end="2026-04-07", as_of=AS_OF,
                work: str | None = None) -> DataFrame:
    """Derive the activity of the days ``start..end`` anew from the raw logs and return the KPI table.

    Only these days are read from the logs and replaced in the stored activity, which is built first if
    ``work`` holds none. KPI rows from ``start`` to the end of ``end``'s month depend on them and are
    computed from the activity of those months; the others stay as stored. The snapshot carries sums
    forward and is rebuilt. Repairing again, or in several pieces, gives the same tables.
    """
    start, end, as_of = as_date(start), as_date(end), as_date(as_of)
    work = work or fresh_dir(spark, "warehouse")
    if store.current_version(spark, f"{work}/daily_game_metrics") is None:
        history_backfill(spark, root, as_of, work)
    logs = [once(read_days(spark, root, table, start, end), table) for table in ("session_log", "stage_clear_log", "gacha_history")]
    derived = sessions.build_activity(*logs).withColumn("ingest_date", F.lit(None).cast("date"))
    derived = derived.select(*TABLES["daily_activity"].fieldNames())
    store.replace_range(derived, f"{work}/activity", "event_date", start, end)

    act = _stored(spark, f"{work}/activity", "daily_activity")
    if reach.has_bitmaps(spark, work):
        reach.update_days(act, work, start, end)
    pur = _purchases_stored(spark, f"{work}/purchases").select(*TABLES["purchases"].fieldNames())
    store.replace_table(players.user_daily_snapshot(act, pur), f"{work}/user_daily_snapshot", partition_by="snapshot_date")
    first, after = start.replace(day=1), min(as_of, (end.replace(day=1) + dt.timedelta(days=32)).replace(day=1))
    people = store.read_current(spark, f"{work}/players", TABLES["players"])
    # a month may be left without activity: its days then still have rows, as long as any other has
    quiet = not act.isEmpty()
    changed = kpi.daily_metrics(act.where(F.col("event_date") >= F.lit(first)), pur.where(F.col("purchase_date") >= F.lit(first)),
                                people, after, max(first, as_date(kpi.DATA_START)), quiet)
    held = store.read_current(spark, f"{work}/daily_game_metrics").select(*kpi.KPI_COLUMNS)
    inside = F.col("metric_date").between(F.lit(start), F.lit(after - dt.timedelta(days=1)))
    store.replace_table(held.where(~inside).unionByName(changed.where(inside)), f"{work}/daily_game_metrics", partition_by="metric_date")
    return store.read_current(spark, f"{work}/daily_game_metrics").select(*kpi.KPI_COLUMNS)


PUBLISHED = ["activity", "purchases", "marketing_events", "user_daily_snapshot", "daily_game_metrics"]


def rebuild_and_publish(spark: SparkSession, root: str, as_of=AS_OF, database: str = "game_analytics",
                        work: str | None = None) -> DataFrame:
    """Weekly full rebuild of the five analytic tables in dependency order (facts, then the
    snapshot, then the KPI table), then truncate-and-load into ``database``. Missing inputs are
    skipped. Returns the row count of each published table."""
    work = work or fresh_dir(spark, "publish")
    cut = F.lit(as_date(as_of))
    present = {t: table_path(spark, root, t) is not None for t in ("daily_activity", "purchases", "marketing_events", "players")}
    built: dict[str, DataFrame | None] = {name: None for name in PUBLISHED}

    def rebuilt(name: str, df: DataFrame) -> DataFrame:
        store.replace_table(df, f"{work}/{name}")
        return store.read_current(spark, f"{work}/{name}")

    if present["daily_activity"]:
        act = once(read_table(spark, root, "daily_activity").where(F.col("event_date") < cut), "daily_activity")
        built["activity"] = rebuilt("activity", act)
    pur_raw = once(read_table(spark, root, "purchases").where(F.col("purchase_date") < cut), "purchases")
    if present["purchases"]:
        built["purchases"] = rebuilt("purchases", players.purchase_sequence(pur_raw))
    if present["marketing_events"]:
        mkt = once(read_table(spark, root, "marketing_events").where(F.col("campaign_date") < cut), "marketing_events")
        built["marketing_events"] = rebuilt("marketing_events", mkt)
    if built["activity"] is not None:
        pur = built["purchases"].select(*TABLES["purchases"].fieldNames()) if built["purchases"] is not None else pur_raw
        built["user_daily_snapshot"] = rebuilt("user_daily_snapshot", players.user_daily_snapshot(built["activity"], pur))
        people = read_table(spark, root, "players")
        built["daily_game_metrics"] = rebuilt("daily_game_metrics", kpi.daily_metrics(built["activity"], pur, people, as_of))
    return store.publish_tables(spark, built, database, f"{work}/catalog")


INGESTED = ["daily_activity", "session_log", "gacha_history", "stage_clear_log", "purchases", "marketing_events"]


def raw_log_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Validate the raw daily logs, write valid rows (coded values repaired, copies dropped)
    partitioned by event day and quarantined rows with their reason, and return counts per
    table and load day."""
    work = work or fresh_dir(spark, "ingest")
    counts = None
    for table in INGESTED:
        raw = read_table(spark, root, table)
        cols = raw.columns
        classified = quality.classify(raw, table)
        day = F.expr(EVENT_DAY[table])
        good = quality.valid_rows(classified, table, cols).withColumn("event_day", day)
        store.overwrite_days(good, f"{work}/clean/{table}", "event_day")
        store.overwrite_days(classified.where(F.col("reason").isNotNull()), f"{work}/quarantine/{table}", "load_date")
        c = quality.ingest_counts(classified, table, cols)
        counts = c if counts is None else counts.unionByName(c)
    return counts


SYNC_DAY_COLUMN = {
    "daily_activity": "ingest_date", "session_log": "ingest_date", "gacha_history": "ingest_date",
    "stage_clear_log": "ingest_date", "purchases": "ingest_date", "stage_unit_log": "event_date",
    "party_composition_log": "event_date", "marketing_events": "campaign_date",
}


def raw_sync(spark: SparkSession, root: str, day=None, dest: str | None = None) -> DataFrame:
    """Copy the raw tables to ``dest``: everything, or (with ``day``) the daily tables' rows
    delivered that day plus every dimension table whole. Daily tables are laid out by their
    delivery day and only the copied days are replaced, so reruns are idempotent. Returns the
    rows the destination now holds per table for that day (or in total)."""
    dest = dest or fresh_dir(spark, "sync")
    counts = []
    for table in DAILY_TABLES:
        if table_path(spark, root, table) is None:
            continue
        col = SYNC_DAY_COLUMN[table]
        rows = read_table(spark, root, table)
        if day is not None:
            rows = rows.where(F.col(col) == F.lit(as_date(day)))
        store.overwrite_days(rows, f"{dest}/{table}", col)
        if store.existing_days(spark, f"{dest}/{table}", col):
            copied = spark.read.schema(TABLES[table]).parquet(f"{dest}/{table}")
            if day is not None:
                copied = copied.where(F.col(col) == F.lit(as_date(day)))
            counts.append(copied.agg(F.count(F.lit(1)).alias("rows_copied")).select(F.lit(table).alias("table_name"), "rows_copied"))
        else:
            counts.append(spark.createDataFrame([(table, 0)], "table_name string, rows_copied bigint"))
    for table in DIMENSION_TABLES:
        if table_path(spark, root, table) is None:
            continue
        store.replace_table(read_table(spark, root, table), f"{dest}/{table}")
        copied = store.read_current(spark, f"{dest}/{table}")
        counts.append(copied.agg(F.count(F.lit(1)).alias("rows_copied")).select(F.lit(table).alias("table_name"), "rows_copied"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh(spark: SparkSession, root: str, as_of=AS_OF, mode: str = "incremental", work: str | None = None,
            sync_to: str | None = None) -> DataFrame:
    """Scheduled refresh: ``backfill`` builds everything with event days before ``as_of``;
    ``incremental`` applies the rows delivered on the day before ``as_of``. Returns the KPI table."""
    if mode == "backfill":
        work = work or fresh_dir(spark, "warehouse")
        out = history_backfill(spark, root, as_of, work)
        raw_sync(spark, root, None, sync_to or f"{work}/sync")
        return out
    if mode == "incremental":
        return daily_refresh(spark, root, as_date(as_of) - dt.timedelta(days=1), work, sync_to)
    raise ValueError(f"unknown refresh mode {mode!r}")
