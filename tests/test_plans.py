"""Physical plans: no Cartesian products or nested-loop joins, no Python evaluation, and
filters and column lists reach the Parquet scan."""

import pytest

from gamepulse.plans import audits, battles, engagement, experiments, features, gacha, kpi, players, sessions
from gamepulse.sources import tables
from gamepulse.sources.tables import read_days

JOBS = [
    kpi.daily_game_metrics, kpi.rolling_mau, players.user_daily_snapshot, players.purchase_sequence,
    engagement.cohort_retention, engagement.country_daily_kpis, engagement.player_profile,
    engagement.revenue_concentration, experiments.ab_test_report, experiments.placebo_test,
    gacha.banner_totals, gacha.draws_per_day, sessions.sessionize, sessions.measured_concurrency,
    sessions.build_activity, battles.unit_usage, features.churn_features, features.stratified_split,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python(spark, sf, job):
    plan = _plan(job(spark, sf))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_day_filter_and_columns_reach_scan(spark, sf):
    df = read_days(spark, sf, "gacha_history", "2026-04-01", "2026-04-30", ["user_id", "gacha_date"])
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(gacha_date), GreaterThanOrEqual(gacha_date" in plan
    assert "ReadSchema: struct<user_id:string,gacha_date:date>" in plan


def test_kpi_scan_reads_only_needed_columns(spark, sf):
    plan = _plan(kpi.daily_game_metrics(spark, sf))
    assert "ReadSchema: struct<user_id:string,event_date:date,login_yn:boolean,gacha_try_count:bigint>" in plan


def test_sum_of_lowest_matches_brute_force(spark):
    from pyspark.sql import functions as F

    from gamepulse.functions.ranking import hash_bucket, seeded_hash, sum_of_lowest

    rows = spark.range(5000).select(
        (F.col("id") % 3).alias("g"), F.col("id").alias("key"), (F.col("id") % 7).alias("v")
    ).withColumn("h", seeded_hash(42, "key"))
    quota = spark.createDataFrame([(0, 10), (1, 1000), (2, 5000)], "g long, k long")
    got = {r.g: r.total for r in sum_of_lowest(rows, ["g"], hash_bucket("h", 6), [F.col("h"), F.col("key")], F.col("v"), quota).collect()}
    data = sorted(rows.collect(), key=lambda r: (r.h, r.key))
    for g, k in ((0, 10), (1, 1000), (2, 5000)):
        assert got[g] == sum(r.v for r in [r for r in data if r.g == g][:k])


def test_placebo_broadcasts_only_the_straddling_buckets(spark, sf):
    joins = [line for line in _plan(experiments.placebo_test(spark, sf)).splitlines() if "Join" in line and "__b" in line]
    assert joins and all("BroadcastHashJoin" in line and "BuildRight" in line for line in joins)


@pytest.mark.parametrize("job", [features.churn_features, players.user_daily_snapshot], ids=lambda j: j.__name__)
def test_activity_is_moved_and_read_once(spark, sf, job):
    """The activity is read once, and its deal by player serves all that follows."""
    plan = _plan(job(spark, sf)).split("Initial Plan")[-1]
    assert plan.count("ReadSchema: struct<user_id:string,event_date:date") == 1
    assert "hashpartitioning(user_id#" in plan and ", event_date#" not in "".join(
        line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(" in line)


def test_large_logs_take_more_tasks_and_are_moved_once(spark, sf, monkeypatch):
    """A task's share of the audited rows does not grow with the tables."""
    monkeypatch.setattr(tables, "TASK_ROWS", 1000)
    rows = sessions.largest_log(spark, sf)
    plan = _plan(audits.activity_audit(spark, sf)).split("Initial Plan")[-1]
    moves = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(" in line]
    by_player = [move for move in moves if move.startswith("user_id#")]
    assert len(by_player) == 4 and len(moves) == 5  # each table by player, then the sums of the days
    assert all(f", {-(-rows // 1000)})" in move for move in by_player)
