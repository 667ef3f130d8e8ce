"""Segments are a k-means solution, spend forecasts know nothing later, and alerts equal a search over all logins."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse.operators import segments
from gamepulse.plans import features, training
from gamepulse.schemas import TABLES
from gamepulse.streaming import live


def test_segments_are_a_tight_stable_solution(spark, sf):
    got = features.player_segments(spark, sf).toPandas()
    x = np.log1p(got[segments.MEASURES].to_numpy(float).clip(0))
    x = (x - x.mean(0)) / x.std(0)
    own = got.segment.to_numpy() - 1
    assert sorted(set(own)) == [0, 1, 2, 3, 4]
    means = np.array([x[own == i].mean(0) for i in range(5)])
    distance = ((x[:, None] - means) ** 2).sum(2)
    assert (distance.argmin(1) != own).mean() <= 0.005
    assert distance[np.arange(len(x)), own].sum() <= 0.4 * (x ** 2).sum()
    spent = got.groupby("segment").total_spent.mean()
    assert list(spent) == sorted(spent, reverse=True)
    assert (got.groupby(segments.MEASURES).segment.nunique() == 1).all()


@pytest.mark.parametrize("rows, expected", [
    ([], {}),
    ([("a", 3, 1.0, 0.0, 5.0), ("b", 3, 1.0, 0.0, 5.0)], {"a": 1, "b": 1}),
    ([("a", 3, 1.0, 0.0, 5.0), ("b", 3, -1.0, 0.0, 9.0), ("c", 3, 1.0, 0.0, 5.0)], {"a": 2, "b": 1, "c": 2}),
])
def test_fewer_different_players_than_segments(spark, rows, expected):
    players = spark.createDataFrame(rows, "user_id string, active_days long, playtime_per_day double, draws_per_day double, total_spent double")
    assert {r.user_id: r.segment for r in segments.player_segments(players).collect()} == expected


def test_forecast_finds_spenders_and_knows_nothing_later(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.1")
    got = training.spend_forecast(spark, root, work=f"{tmp_path}/a").toPandas()
    assert len(got) == got.user_id.nunique() >= 1000 and (got.predicted_spend >= 0).all()
    top = got.nlargest(len(got) // 10, "predicted_spend")
    assert top.actual_spend.sum() >= got.actual_spend.sum() / 2
    assert got.actual_spend.sum() / 5 <= got.predicted_spend.sum() <= got.actual_spend.sum() * 5
    run = training.runs_table(spark, f"{tmp_path}/a").first()
    assert run.train_rows > 0 and run.metrics["rmse"] > 0

    for table, day in (("daily_activity", "event_date"), ("purchases", "purchase_date")):
        past = spark.read.schema(TABLES[table]).parquet(f"{root}/{table}.parquet").where(F.col(day) < F.lit(dt.date(2026, 4, 1)))
        past.write.parquet(f"{tmp_path}/past/{table}")
    blind = training.spend_forecast(spark, f"{tmp_path}/past", work=f"{tmp_path}/b").toPandas()
    assert (blind.actual_spend == 0).all()
    both = got.merge(blind, on="user_id")
    assert len(both) == len(got) == len(blind)
    assert np.corrcoef(both.predicted_spend_x, both.predicted_spend_y)[0, 1] > 0.95


def test_alerts_are_corrected_by_late_logins(spark, tmp_path):
    # made up for this test: scores and logins of three players, one session sent twice, another three days late
    day = lambda n: dt.date(2026, 3, n)
    scores = spark.createDataFrame([("a", day(1), 0.9), ("a", day(1), 0.9), ("a", day(8), 0.2), ("a", day(15), 0.7), ("b", day(1), 0.69),
                                    ("c", day(1), 0.8), ("c", day(8), None)], TABLES["churn_score_log"])
    login = lambda key, user, n, hour, sent: (key, user, dt.datetime(2026, 3, n, hour), None, None, day(sent))
    first = [login("1", "a", 5, 9, 5), login("2", "a", 8, 9, 8), login("3", "a", 9, 9, 9), login("4", "b", 5, 9, 5), login("5", "a", 1, 9, 1)]
    second = [login("1", "a", 5, 9, 5), login("6", "a", 2, 7, 5), login("7", "a", 20, 1, 20), login("8", "c", 9, 1, 9)]
    for batch in (first, second):
        spark.createDataFrame(batch, TABLES["session_log"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        out = live.run_risk_alerts(spark, f"{tmp_path}/in", f"{tmp_path}/ckpt", f"{tmp_path}/sink", scores)
    assert sorted(map(tuple, out.collect())) == [
        ("a", day(1), 0.9, dt.datetime(2026, 3, 2, 7), 3), ("a", day(15), 0.7, dt.datetime(2026, 3, 20, 1), 1),
        ("c", day(1), 0.8, dt.datetime(2026, 3, 9, 1), 1)]
