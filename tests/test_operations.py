import datetime as dt
import os
import tempfile

from row_checks import assert_same_rows, duck

from pyspark.sql import functions as F

from gamepulse.operators import players
from gamepulse.plans import kpi, operations
from gamepulse.sources.tables import once, read_table
from gamepulse.sources import store

KPI_UNTIL = kpi.DAILY_GAME_METRICS_SQL.replace(
    "SELECT DISTINCT * FROM daily_activity WHERE event_date < DATE '2026-05-01'",
    "SELECT DISTINCT * FROM daily_activity WHERE event_date < DATE '{as_of}' AND coalesce(ingest_date, event_date) <= DATE '{d}'",
).replace(
    "SELECT DISTINCT * FROM purchases WHERE purchase_date < DATE '2026-05-01'",
    "SELECT DISTINCT * FROM purchases WHERE purchase_date < DATE '{as_of}' AND coalesce(ingest_date, purchase_date) <= DATE '{d}'",
).replace("TIMESTAMP '2026-04-30'", "TIMESTAMP '{d}'")


def _work():
    return tempfile.mkdtemp(prefix="ops-")


def test_history_backfill_resumes(spark, sf):
    work = os.path.join(_work(), "wh")
    first = operations.history_backfill(spark, sf, work=work)
    assert_same_rows(first, kpi.DAILY_GAME_METRICS_SQL, sf)
    days = store.existing_days(spark, f"{work}/activity", "event_date")
    again = operations.history_backfill(spark, sf, work=work)
    assert_same_rows(again, kpi.DAILY_GAME_METRICS_SQL, sf)
    assert store.existing_days(spark, f"{work}/activity", "event_date") == days
    stored = spark.read.parquet(f"{work}/activity").count()
    expected = duck(sf).execute(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM daily_activity WHERE event_date < DATE '2026-05-01')"
    ).fetchall()[0][0]
    assert stored == expected


def test_daily_refresh_matches_backfill_and_reruns(spark, sf):
    work = os.path.join(_work(), "wh")
    d1, d2 = dt.date(2026, 4, 29), dt.date(2026, 4, 30)
    r1 = operations.daily_refresh(spark, sf, d1, work=work)
    assert_same_rows(r1, KPI_UNTIL.format(as_of="2026-04-30", d="2026-04-29"), sf)
    r2 = operations.daily_refresh(spark, sf, d2, work=work)
    assert_same_rows(r2, KPI_UNTIL.format(as_of="2026-05-01", d="2026-04-30"), sf)
    rows = sorted(spark.read.parquet(f"{work}/purchases").collect())
    delivered = read_table(spark, sf, "purchases").where(F.coalesce("ingest_date", "purchase_date") <= F.lit(d2))
    direct = players.purchase_sequence(once(delivered, "purchases"))
    stored = spark.read.parquet(f"{work}/purchases").select(*direct.columns)
    assert sorted(stored.collect()) == sorted(direct.collect())
    again = operations.daily_refresh(spark, sf, d2, work=work)
    assert_same_rows(again, KPI_UNTIL.format(as_of="2026-05-01", d="2026-04-30"), sf)
    assert sorted(spark.read.parquet(f"{work}/purchases").collect()) == rows
    one_shot = operations.daily_refresh(spark, sf, d2, work=os.path.join(_work(), "wh"))
    assert sorted(one_shot.collect()) == sorted(r2.collect())


def test_rebuild_and_publish(spark, sf):
    out = {r.table_name: r.row_count for r in operations.rebuild_and_publish(spark, sf, work=_work()).collect()}
    con = duck(sf)
    assert out["activity"] == con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM daily_activity WHERE event_date < DATE '2026-05-01')").fetchall()[0][0]
    assert out["daily_game_metrics"] == 304
    assert set(out) == set(operations.PUBLISHED)
    assert spark.table("game_analytics.purchases").count() == out["purchases"]


def test_raw_sync(spark, sf):
    dest = _work()
    day = dt.date(2026, 4, 30)
    first = {r.table_name: r.rows_copied for r in operations.raw_sync(spark, sf, day, dest).collect()}
    again = {r.table_name: r.rows_copied for r in operations.raw_sync(spark, sf, day, dest).collect()}
    assert first == again
    con = duck(sf)
    assert first["purchases"] == con.execute(
        "SELECT count(*) FROM purchases WHERE ingest_date = DATE '2026-04-30'").fetchall()[0][0]
    assert first["marketing_events"] == con.execute(
        "SELECT count(*) FROM marketing_events WHERE campaign_date = DATE '2026-04-30'").fetchall()[0][0]
    assert first["unit_stats"] == 200


def test_raw_log_ingest(spark, sf):
    counts = operations.raw_log_ingest(spark, sf, _work()).collect()
    con = duck(sf)
    for table in operations.INGESTED:
        mine = [r for r in counts if r.table_name == table]
        load = "campaign_date" if table == "marketing_events" else "ingest_date"
        total = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        assert sum(r.rows_read for r in mine) == total
        assert all(r.rows_read == r.rows_valid + r.rows_quarantined + r.duplicates_dropped for r in mine)
        days = con.execute(f"SELECT count(DISTINCT {load}) FROM {table}").fetchall()[0][0]
        assert len(mine) == days
    gacha = [r for r in counts if r.table_name == "gacha_history"]
    assert sum(r.duplicates_dropped for r in gacha) == 0


def test_later_backfill_and_refreshes_give_the_same_tables(spark, data_dir):
    root, short, whole, daily = os.path.join(data_dir, "sf0.001"), _work(), _work(), _work()
    operations.history_backfill(spark, root, "2026-02-01", short)
    operations.history_backfill(spark, root, "2026-05-01", short)
    operations.history_backfill(spark, root, "2026-05-01", whole)
    operations.daily_refresh(spark, root, "2026-04-30", daily)
    for name in ("players", "inventory", "user_daily_snapshot", "daily_game_metrics"):
        one, two, three = (sorted(map(str, store.read_current(spark, f"{w}/{name}").collect())) for w in (short, whole, daily))
        assert one == two, name
        if name == "players":  # rows delivered after the refreshed day are not in its tables
            assert two == three, name


def test_large_day_is_written_as_several_files(spark, tmp_path):
    day = spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("s"), F.lit("2026-01-01").cast("date").alias("day"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        store.overwrite_days(day, f"{tmp_path}/t", "day")
    finally:
        spark.conf.set(size, before)
    assert len([f for f in os.listdir(f"{tmp_path}/t/day=2026-01-01") if f.endswith(".parquet")]) > 1
    assert spark.read.parquet(f"{tmp_path}/t").count() == 200_000
