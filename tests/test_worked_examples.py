"""A small hand-made history of three players (made up for the test) with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gamepulse.operators import engagement, features, kpi, players


def d(month, day):
    return dt.date(2025, month, day)


AS_OF = d(8, 2)


@pytest.fixture(scope="module")
def activity(spark):
    rows = [
        ("U1", d(7, 1), 30, 1, 2, 1), ("U1", d(7, 2), 10, 3, 0, 2), ("U1", d(7, 8), 20, 2, 1, 1),
        ("U1", d(8, 1), 40, 5, 0, 2), ("U2", d(7, 1), 15, 1, 0, 1), ("U2", d(7, 4), 25, 2, 3, 3),
        ("U3", d(7, 31), 5, 1, 0, 1), ("U3", d(8, 1), 50, 4, 1, 1),
    ]
    return spark.createDataFrame(
        rows, "user_id string, event_date date, playtime_minutes long, level long, gacha_try_count long, session_count long"
    ).withColumn("login_yn", F.lit(True))


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [
        (1, "U1", d(7, 1), 990.0, "gacha"), (2, "U1", d(7, 1), 1900.0, "stamina"), (3, "U1", d(7, 5), 4900.0, "package"),
        (4, "U1", d(7, 8), 990.0, "gacha"), (5, "U3", d(8, 1), 9900.0, "costume"), (6, "U2", d(8, 1), 1900.0, "gacha"),
    ]
    return spark.createDataFrame(rows, "purchase_id long, user_id string, purchase_date date, purchase_amount double, item_category string")


@pytest.fixture(scope="module")
def signups(spark):
    return spark.createDataFrame(
        [("U1", d(7, 1)), ("U2", d(7, 1)), ("U3", d(7, 31)), ("U4", d(8, 1))], "user_id string, signup_date date"
    )


def test_snapshot_both_modes(activity, purchases):
    default = {(r.user_id, r.snapshot_date): r for r in players.user_daily_snapshot(activity, purchases).collect()}
    compat = {(r.user_id, r.snapshot_date): r for r in players.user_daily_snapshot(activity, purchases, compat=True).collect()}
    expected = {
        ("U1", d(7, 1)): (30, 2, 2890, 2890), ("U1", d(7, 2)): (40, 2, 2890, 0), ("U1", d(7, 8)): (60, 3, 8780, 8780),
        ("U1", d(8, 1)): (100, 3, 8780, 0), ("U2", d(7, 1)): (15, 0, 0, 0), ("U2", d(7, 4)): (40, 3, 0, 0),
        ("U3", d(7, 31)): (5, 0, 0, 0), ("U3", d(8, 1)): (55, 1, 9900, 9900),
    }
    assert set(default) == set(expected)
    for k, (play, gacha, spent, spent_compat) in expected.items():
        assert (default[k].total_playtime, default[k].total_gacha, default[k].total_spent) == (play, gacha, spent)
        assert compat[k].total_spent == spent_compat
        assert default[k].last_login_date == k[1] and default[k].churn_risk_score is None


def test_purchase_sequence_both_modes(purchases):
    default = {r.purchase_id: r for r in players.purchase_sequence(purchases).collect()}
    compat = {r.purchase_id: r for r in players.purchase_sequence(purchases, compat=True).collect()}
    assert [default[i].payment_count for i in range(1, 7)] == [1, 2, 3, 4, 1, 1]
    assert [default[i].cumulative_amount for i in range(1, 7)] == [990, 2890, 7790, 8780, 9900, 1900]
    assert [compat[i].cumulative_amount for i in range(1, 7)] == [990, 2890, 4900, 990, 9900, 1900]
    assert [default[i].is_first_purchase for i in range(1, 7)] == [True, False, False, False, True, True]


def test_kpi_rows(activity, purchases, signups):
    rows = {r.metric_date: r for r in kpi.daily_metrics(activity, purchases, signups, AS_OF).collect()}
    assert len(rows) == 32
    got = {k: (r.DAU, r.DNU, r.MAU, r.total_revenue, r.total_gacha_count, r.PUR, r.ARPU, r.ARPPU) for k, r in rows.items()}
    assert got[d(7, 1)] == (2, 2, 2, 2890, 2, 0.5, 1445, 2890)
    assert got[d(7, 3)] == (0, 0, 2, 0, 0, 0, 0, 0)
    assert got[d(7, 5)] == (0, 0, 2, 4900, 0, 0, 0, 4900)
    assert got[d(7, 8)] == (1, 0, 2, 990, 1, 1.0, 990, 990)
    assert got[d(7, 31)] == (1, 1, 3, 0, 0, 0, 0, 0)
    assert got[d(8, 1)] == (2, 1, 2, 11800, 1, 1.0, 5900, 5900)
    rolling = {r.metric_date: r.mau_30d for r in kpi.rolling_mau(activity, AS_OF).collect()}
    assert rolling[d(7, 1)] == 2 and rolling[d(8, 1)] == 3


def test_features_both_modes(activity, purchases):
    churn = {r.user_id: r for r in features.churn_features(activity, purchases, AS_OF).collect()}
    churn_c = {r.user_id: r for r in features.churn_features(activity, purchases, AS_OF, compat=True).collect()}
    ltv = {r.user_id: r for r in features.ltv_features(activity, purchases).collect()}
    ltv_c = {r.user_id: r for r in features.ltv_features(activity, purchases, compat=True).collect()}
    expected = {"U1": (4, 16, 25.0, 0, 4, 16, 2195, 8780, 4900), "U2": (2, 4, 20.0, 1, 1, 2, 1900, 1900, 1900),
                "U3": (2, 4, 27.5, 0, 1, 2, 9900, 9900, 9900)}
    for u, (ad, ad_c, avg_play, churned, pc, pc_c, avg_amt, ltv_v, ltv_cv) in expected.items():
        assert (churn[u].active_days, churn_c[u].active_days) == (ad, ad_c)
        assert churn[u].avg_daily_playtime == avg_play and churn[u].is_churned == churned
        assert (ltv[u].purchase_count, ltv_c[u].purchase_count) == (pc, pc_c)
        assert ltv[u].avg_purchase_amount == avg_amt
        assert (ltv[u].ltv_30d, ltv_c[u].ltv_30d) == (ltv_v, ltv_cv)
    assert churn["U1"].max_consec_login == 2 and churn["U1"].total_spent == 8780


def test_retention_and_conversion(activity, purchases):
    cohorts = engagement.cohort_retention(activity).collect()
    assert [(r.cohort_month, r.cohort_size, r.d1_retention, r.d7_retention, r.d30_retention) for r in cohorts] == [
        ("2025-07", 3, 66.7, 33.3, 33.3)
    ]
    conv = {r.event_date: r for r in engagement.daily_conversion(activity, purchases).collect()}
    assert (conv[d(8, 1)].active_users, conv[d(8, 1)].paying_users, conv[d(8, 1)].conversion_rate) == (2, 1, 0.5)


def test_no_purchases_and_no_activity(activity, purchases, signups):
    none = purchases.limit(0)
    snap = players.user_daily_snapshot(activity, none).collect()
    assert all(r.total_spent == 0 for r in snap)
    assert kpi.daily_metrics(activity.limit(0), purchases, signups, AS_OF).count() == 0
