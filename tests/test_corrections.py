"""Late and repaired rows, and scores that outlive the run that gave them."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from row_checks import duck

from gamepulse.operators import backtest, gacha, kpi, models, sessions
from gamepulse.plans import adhoc, inputs, operations, players, scores, training
from gamepulse.schemas import TABLES
from gamepulse.sources import store
from gamepulse.sources.tables import once, read_days, read_table


@pytest.fixture
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df):
    return sorted(map(str, df.collect()))


def test_repair_equals_metrics_on_the_repaired_activity(spark, small, tmp_path):
    once_, pieces = f"{tmp_path}/once", f"{tmp_path}/pieces"
    start, end = dt.date(2026, 2, 20), dt.date(2026, 3, 5)
    got = operations.repair_days(spark, small, start, end, work=once_)
    stored = inputs.activity(spark, small, "2026-05-01")
    derived = sessions.build_activity(*(once(read_days(spark, small, t, start, end), t) for t in ("session_log", "stage_clear_log", "gacha_history")))
    inside = F.col("event_date").between(F.lit(start), F.lit(end))
    expected = stored.where(~inside).unionByName(derived, allowMissingColumns=True)
    people = read_table(spark, small, "players")
    metrics = kpi.daily_metrics(expected, inputs.payments(spark, small, "2026-05-01"), people, "2026-05-01")
    assert rows(got) == rows(metrics)
    activity = spark.read.schema(TABLES["daily_activity"]).parquet(f"{once_}/activity")
    assert rows(activity.drop("ingest_date")) == rows(expected.drop("ingest_date").select(*activity.drop("ingest_date").columns))
    assert rows(operations.repair_days(spark, small, start, end, work=once_)) == rows(metrics)
    for first, last in ((start, dt.date(2026, 2, 25)), (dt.date(2026, 2, 26), end)):
        again = operations.repair_days(spark, small, first, last, work=pieces)
    assert rows(again) == rows(metrics)
    assert rows(store.read_current(spark, f"{pieces}/user_daily_snapshot")) == rows(store.read_current(spark, f"{once_}/user_daily_snapshot"))


def test_days_without_rows_become_empty(spark, tmp_path):
    day = lambda n: dt.date(2026, 1, n)
    table = spark.createDataFrame([(i, day(i)) for i in range(1, 6)], "x int, day date")
    store.overwrite_days(table, f"{tmp_path}/t", "day")
    store.replace_range(table.where("x = 3").withColumn("x", F.lit(30)), f"{tmp_path}/t", "day", day(2), day(4))
    assert sorted(r.x for r in spark.read.parquet(f"{tmp_path}/t").collect()) == [1, 5, 30]


def test_late_draws_move_dates_back(spark):
    day = lambda n: dt.date(2026, 1, n)
    draws = [("a", day(5), 1), ("a", day(3), 1), ("a", day(9), 1), ("b", day(2), 1), ("b", day(2), None), ("b", day(4), 2)]
    frame = lambda found: spark.createDataFrame(found, "user_id string, gacha_date date, result_unit_id long")
    refreshed = gacha.build_inventory(frame(draws[:1]))
    for draw in draws[1:]:
        refreshed = gacha.refresh_inventory(refreshed, frame([draw]))
    assert rows(refreshed) == rows(gacha.build_inventory(frame(draws)))


def test_refreshed_inventory_equals_all_draws_so_far(spark, small, tmp_path):
    for day in ("2026-04-28", "2026-04-29"):
        operations.daily_refresh(spark, small, day, work=str(tmp_path))
    delivered = read_table(spark, small, "gacha_history").where(F.coalesce("ingest_date", "gacha_date") <= "2026-04-29")
    assert rows(store.read_current(spark, f"{tmp_path}/inventory")) == rows(gacha.build_inventory(delivered))


def test_players_table_moves_to_a_new_version(spark, small, tmp_path):
    first = rows(players.update_last_login(spark, small, "2026-03-01", str(tmp_path)))
    second = rows(players.update_last_login(spark, small, work=str(tmp_path)))
    assert len(store.versions(spark, f"{tmp_path}/players")) == 2 and first != second
    assert second == rows(players.update_last_login(spark, small))


def test_scores_outlive_a_run_that_skips_a_player(spark, small, tmp_path):
    snapshot = players.user_daily_snapshot(spark, small)
    (one, two) = [r.user_id for r in snapshot.select("user_id").distinct().orderBy("user_id").limit(2).collect()]
    frame = lambda found: spark.createDataFrame(found, "user_id string, churn_risk_score double")
    training.write_back(spark, snapshot, frame([(one, 0.25), (two, 0.5)]), f"{tmp_path}/s")
    training.write_back(spark, snapshot, frame([(one, 0.75)]), f"{tmp_path}/s")
    held = store.read_current(spark, f"{tmp_path}/s").where("churn_risk_score is not null").select("user_id", "churn_risk_score").distinct()
    assert {tuple(r) for r in held.collect()} == {(one, 0.75), (two, 0.5)}
    paths = [training._shared_snapshot(spark, training._paths(spark, None, small, day), None, small) for day in ("2026-04-24", "2026-05-01")]
    assert paths[0] == paths[1]


def test_published_snapshot_holds_the_latest_scores(spark, sf):
    got = rows(scores.publish_scored_snapshot(spark, sf))
    latest = dict(duck(sf).execute("""SELECT user_id, arg_max(churn_risk_score, score_date) FROM churn_score_log
        WHERE churn_risk_score IS NOT NULL AND score_date < DATE '2026-05-01' GROUP BY 1""").fetchall())
    plain = [r.asDict() | {"churn_risk_score": latest.get(r.user_id)} for r in players.user_daily_snapshot(spark, sf).collect()]
    published = spark.table("game_analytics.user_daily_snapshot").collect()
    order = lambda r: (r["user_id"], r["snapshot_date"])
    assert sorted(plain, key=order) == sorted((r.asDict() for r in published), key=order)
    assert rows(scores.publish_scored_snapshot(spark, sf)) == got
    assert len(rows(scores.publish_scored_snapshot(spark, sf, "2020-01-01"))) == len(got)  # no rows: the table stays


def test_weekly_report(spark, sf):
    report = {r.week_start: r for r in adhoc.weekly_report(spark, sf).collect()}
    con = duck(sf)
    assert len(report) == 44 and all(day.weekday() == 0 for day in report)
    weeks = con.execute("""SELECT CAST(date_trunc('week', purchase_date) AS DATE), count(DISTINCT user_id), sum(purchase_amount)
        FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1""").fetchall()
    for week, payers, revenue in weeks:
        assert (report[week].payers, report[week].revenue) == (payers, pytest.approx(revenue))
    assert sum(r.first_payers for r in report.values()) == con.execute("SELECT count(DISTINCT user_id) FROM purchases").fetchone()[0]
    assert sum(r.new_players for r in report.values()) == con.execute("SELECT count(*) FROM players WHERE signup_date BETWEEN DATE '2025-07-01' AND DATE '2026-04-30'").fetchone()[0]
    assert sum(r.impressions for r in report.values()) == con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM marketing_events)").fetchone()[0]
    risky = con.execute("""WITH s AS (SELECT user_id, arg_max(churn_risk_score, score_date) AS c FROM churn_score_log WHERE churn_risk_score IS NOT NULL GROUP BY 1)
        SELECT CAST(date_trunc('week', event_date) AS DATE), count(DISTINCT user_id), count(DISTINCT CASE WHEN c >= 0.7 THEN user_id END)
        FROM daily_activity LEFT JOIN s USING (user_id) GROUP BY 1""").fetchall()
    for week, active, high in risky:
        assert (report[week].active_players, report[week].high_risk_players) == (active, high)


def test_examples_look_only_back(spark):
    day = lambda n: dt.date(2026, 1, n)
    seen = [("a", 1), ("a", 9), ("b", 2), ("b", 12), ("c", 11), ("d", 5)]
    activity = spark.createDataFrame([(u, day(n), 10, 1, 1) for u, n in seen],
                                     "user_id string, event_date date, playtime_minutes long, gacha_try_count long, session_count long")
    paid = spark.createDataFrame([("a", day(1), 5.0), ("a", day(10), 7.0)], "user_id string, purchase_date date, purchase_amount double")
    found = {(r.cutoff.day, r.user_id): (r.idle_days, r.active_days, r.spend, r.is_churned) for r in backtest.examples(activity, paid, [day(10), day(5)], 5).collect()}
    assert found == {(10, "a"): (1, 2, 5, 1), (10, "d"): (5, 1, 0, 1), (5, "a"): (4, 1, 5, 0), (5, "b"): (3, 1, 0, 1)}


def test_backtest_ranks_players_by_what_they_then_did(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.1")
    out = training.churn_backtest(spark, root, work=str(tmp_path))
    auc, churned, stayed = models.roc_auc(out, "churn_probability", "is_churned").first()
    assert auc >= 0.65 and churned + stayed == out.count() == out.where("churn_probability between 0 and 1").count()
    active = duck(root).execute("SELECT count(DISTINCT user_id) FROM daily_activity WHERE event_date BETWEEN DATE '2026-04-03' AND DATE '2026-04-16'").fetchone()[0]
    assert out.count() == active
    (run,) = training.runs_table(spark, str(tmp_path)).collect()
    assert run.train_rows > 0 and run.metrics["auc"] == pytest.approx(auc)


def test_players_are_scored_again_without_training(spark, sf, tmp_path):
    work = str(tmp_path)
    assert training.rescore_players(spark, sf, work=work).count() == 0
    trained = rows(training.churn_train_and_score(spark, sf, "2026-04-24", n_trees=10, work=work))
    runs = training.runs_table(spark, work).count()
    assert rows(training.rescore_players(spark, sf, "2026-04-24", work=work)) == trained
    now = training.rescore_players(spark, sf, work=work)
    assert rows(now) == rows(training.rescore_players(spark, sf, work=work)) and now.count() >= len(trained)
    assert training.runs_table(spark, work).count() == runs
