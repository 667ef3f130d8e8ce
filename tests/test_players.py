import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows

from gamepulse.operators.players import latest_snapshot
from gamepulse.plans import players


def test_user_daily_snapshot(spark, sf):
    assert_same_rows(players.user_daily_snapshot(spark, sf), players.USER_DAILY_SNAPSHOT_SQL, sf)


def test_purchase_sequence(spark, sf):
    assert_same_rows(players.purchase_sequence(spark, sf), players.PURCHASE_SEQUENCE_SQL, sf)


def test_latest_and_lifecycle(spark, sf):
    assert_same_rows(players.latest_snapshot(spark, sf), players.LATEST_SNAPSHOT_SQL, sf)
    assert_same_rows(players.user_lifecycle(spark, sf), players.USER_LIFECYCLE_SQL, sf)
    per_user = players.latest_snapshot(spark, sf, per_user=True)
    assert per_user.count() == per_user.select("user_id").distinct().count()


def test_update_last_login(spark, sf):
    assert_same_rows(players.update_last_login(spark, sf), players.UPDATE_LAST_LOGIN_SQL, sf)


def test_login_streaks(spark, sf):
    assert_same_rows(players.login_streaks(spark, sf), players.LOGIN_STREAKS_SQL, sf)


def test_eligible_player_days(spark, sf):
    assert_same_rows(players.eligible_player_days(spark, sf), players.ELIGIBLE_PLAYER_DAYS_SQL, sf)
    payers = players.eligible_player_days(spark, sf, payers_only=True)
    assert payers.count() <= players.eligible_player_days(spark, sf).count()


def test_snapshot_totals_never_fall(spark, sf):
    snap = players.user_daily_snapshot(spark, sf)
    from pyspark.sql import Window
    w = Window.partitionBy("user_id").orderBy("snapshot_date")
    bad = snap.select(
        (F.col("total_spent") < F.lag("total_spent").over(w)).alias("spent_fell"),
        (F.col("total_playtime") < F.lag("total_playtime").over(w)).alias("play_fell"),
    ).where("spent_fell OR play_fell")
    assert bad.count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_snapshots_equal_the_last_running_totals(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    running = latest_snapshot(players.user_daily_snapshot(spark, root), per_user=True)
    plain = players.latest_snapshot(spark, root, per_user=True)
    assert plain.columns == running.columns and "Window" not in plain._jdf.queryExecution().executedPlan().toString()
    assert sorted(plain.collect(), key=str) == sorted(running.collect(), key=str)
