"""Live counters: whatever the order, delay and repeats of arrivals, they equal one batch over all rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gamepulse.schemas import TABLES
from gamepulse.sources.tables import read_table
from gamepulse.streaming import live

COUNTERS = {
    "session_log": (live.run_daily_active, "ingest_date"),
    "purchases": (live.run_revenue, "ingest_date"),
    "gacha_history": (live.run_gacha_counts, "ingest_date"),
    "marketing_events": (live.run_campaign_funnel, "campaign_date"),
}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("table", COUNTERS)
def test_restarts_and_order_do_not_matter(spark, data_dir, tmp_path, table):
    run, day = COUNTERS[table]
    raw = read_table(spark, f"{data_dir}/sf0.001", table)
    raw.coalesce(1).write.parquet(f"{tmp_path}/whole")
    expected = rows(run(spark, f"{tmp_path}/whole", f"{tmp_path}/c1", f"{tmp_path}/s1"))
    # newest days first, each delivery read by a new run from the same checkpoint
    for low, high in (("2026-02-01", "2027-01-01"), ("2025-10-01", "2026-02-01"), ("2025-01-01", "2025-10-01")):
        part = raw.where((F.col(day) >= F.lit(low).cast("date")) & (F.col(day) < F.lit(high).cast("date")))
        part.repartition(2).write.mode("append").parquet(f"{tmp_path}/parts")
        got = run(spark, f"{tmp_path}/parts", f"{tmp_path}/c2", f"{tmp_path}/s2")
    assert rows(got) == expected


def test_late_session_counts_once(spark, tmp_path):
    def session(key, user, day):
        start = dt.datetime(2026, 3, day, 12)
        return key, user, start, start + dt.timedelta(minutes=5), 5, start.date()

    # made up for this test: the second file holds a session 30 days late, the third repeats it
    for batch in ([session("a", "u1", 31)], [session("b", "u1", 1)], [session("b", "u1", 1), session("c", "u2", 1)]):
        spark.createDataFrame(batch, TABLES["session_log"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        out = live.run_daily_active(spark, f"{tmp_path}/in", f"{tmp_path}/ckpt", f"{tmp_path}/sink")
    assert rows(out) == [(dt.date(2026, 3, 1), 2, 2, 10), (dt.date(2026, 3, 31), 1, 1, 5)]
