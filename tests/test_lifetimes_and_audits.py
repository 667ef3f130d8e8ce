"""Survival, cohort value, stages that lose players, audits of draws and activity, and the use of banners and pilots."""

import datetime as dt
import math

import pytest
from row_checks import assert_same_rows, duck

from pyspark.sql import functions as F

from gamepulse.operators import audits, lifetimes
from gamepulse.plans import audits as audit_plans
from gamepulse.plans import battles, gacha
from gamepulse.plans import lifetimes as plans

AS_OF = dt.date(2026, 5, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (plans.lifetime_survival, plans.LIFETIME_SURVIVAL_SQL),
    (plans.cohort_value_curve, plans.COHORT_VALUE_CURVE_SQL),
    (plans.stage_dropoff, plans.STAGE_DROPOFF_SQL),
    (audit_plans.activity_audit, audit_plans.ACTIVITY_AUDIT_SQL),
    (gacha.banner_uplift, gacha.BANNER_UPLIFT_SQL),
    (battles.pilot_usage, battles.PILOT_USAGE_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_equals_plain_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, root), sql, root, rel=1e-9, abs_=1e-9)


def test_players_still_playing_are_only_known_up_to_now(spark):
    day = lambda n: AS_OF - dt.timedelta(days=n)
    seen = [("a", day(40)), ("b", day(6)), ("b", day(1)), ("c", day(50)), ("c", day(41)), ("c", day(41))]
    activity = spark.createDataFrame(seen, "user_id string, event_date date")
    players = spark.createDataFrame([(u, "ads") for u in "abcd"], "user_id string, acquisition_channel string")
    got = lifetimes.lifetime_survival(activity, players, AS_OF).orderBy("day").collect()
    assert [tuple(r) for r in got] == [("ads", 0, 3, 1, pytest.approx(2 / 3)), ("ads", 9, 1, 1, 0.0)]
    assert lifetimes.lifetime_survival(activity.limit(0), players, AS_OF).collect() == []


def test_payback_is_the_first_age_that_covers_the_cost(spark):
    signup = dt.date(2026, 1, 10)
    players = spark.createDataFrame([("a", signup, None, 5.0), ("b", signup, None, None), ("c", signup, "ads", 0.0)],
                                    "user_id string, signup_date date, acquisition_channel string, acquisition_cost double")
    paid = [("a", -3, 1.0), ("b", 7, 1.5), ("b", 8, 2.5), ("a", 100, 9.0), ("x", 1, 50.0), ("c", 120, 1.0)]
    purchases = spark.createDataFrame([(u, signup + dt.timedelta(days=n), v) for u, n, v in paid],
                                      "user_id string, purchase_date date, purchase_amount double")
    got = {r.acquisition_channel: tuple(r)[2:] for r in lifetimes.cohort_value_curve(players, purchases, AS_OF).collect()}
    assert got == {None: (2, 5.0, 1.25, 2.5, 2.5, 8), "ads": (1, 0.0, 0.0, 0.0, 0.0, None)}
    young = lifetimes.cohort_value_curve(players, purchases, signup + dt.timedelta(days=30)).where("acquisition_channel is null").first()
    assert (young.value_d7, young.value_d30, young.value_d90) == (1.25, None, None)


def test_every_player_stops_at_one_stage(spark, sf):
    rows = plans.stage_dropoff(spark, sf).orderBy("stage_id").collect()
    assert sum(r.stopped for r in rows) == duck(sf).execute("SELECT count(DISTINCT user_id) FROM stage_clear_log WHERE event_date < DATE '2026-05-01'").fetchone()[0]
    assert all(a.reached >= b.reached for a, b in zip(rows, rows[1:]))


def test_odds(spark, sf):
    counts = {"N": 580, "R": 260, " sr": 125, "SSR": 35, "UR": 7}
    rows = [("Normal ", dt.date(2026, 1, 5), g) for g, n in counts.items() for _ in range(n)] + [("event", dt.date(2026, 2, 1), "SSR")] * 20
    draws = spark.createDataFrame(rows, "gacha_type string, gacha_date date, result_grade string")
    normal, event = audits.gacha_odds_audit(draws).orderBy("month").collect()
    assert (normal.draws, normal.ssr_rate, normal.deviates) == (1000, 0.035, False)
    assert normal.chi2 == pytest.approx(2.1083, abs=1e-4) and normal.p_value == pytest.approx(0.5502, abs=1e-4)
    assert event.deviates and event.chi2 == pytest.approx(20 * (1 / 0.15 - 1))
    found = audit_plans.gacha_odds_audit(spark, sf).collect()
    assert found
    for r in found:
        assert r.p_value == pytest.approx(math.erfc(math.sqrt(r.chi2 / 2)) + math.sqrt(2 * r.chi2 / math.pi) * math.exp(-r.chi2 / 2), abs=1e-6)
    known = duck(sf).execute("""SELECT count(*) FROM gacha_history WHERE lower(trim(gacha_type)) IN ('normal', 'premium', 'event')
                                AND upper(trim(result_grade)) IN ('N', 'R', 'SR', 'SSR')""").fetchone()[0]
    assert sum(r.draws for r in found) == known


def test_activity_agrees_with_itself(spark, sf):
    logged = audit_plans.sessions.build_activity(spark, sf)
    out = audits.activity_audit(logged, logged).agg(*(F.sum(c).alias(c) for c in ("matched", "stored_only", "logged_only", *audits.AUDITED.values())))
    assert tuple(out.first()) == (logged.count(), 0, 0, 0, 0, 0, 0, 0)
