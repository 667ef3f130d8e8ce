"""Clicks matched with purchases, scoring runs with each other, and units with those beside them."""

import datetime as dt

import pytest
from row_checks import assert_same_rows, duck

from pyspark.sql import functions as F

from gamepulse.operators import attribution, scores, sessions
from gamepulse.plans import battles, experiments, inputs
from gamepulse.plans import scores as score_plans
from gamepulse.plans import sessions as session_plans


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (experiments.campaign_attribution, experiments.CAMPAIGN_ATTRIBUTION_SQL),
    (battles.unit_pairs, battles.UNIT_PAIRS_SQL),
    (score_plans.churn_score_drift, score_plans.CHURN_SCORE_DRIFT_SQL),
    (score_plans.risk_migration, score_plans.RISK_MIGRATION_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_equals_plain_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, root), sql, root, rel=1e-9, abs_=1e-9)


def test_a_click_counts_on_its_day_and_for_seven_more(spark):
    day = lambda n: dt.date(2026, 1, n)
    clicks = spark.createDataFrame([("a", day(1), True, 1500.0), ("a", day(5), True, None), ("b", day(9), True, 1500.0), ("c", day(1), False, 1500.0)],
                                   "user_id string, campaign_date date, click_yn boolean, reward_amount double")
    bought = [("a", 1), ("a", 4), ("a", 5), ("a", 5), ("a", 12), ("a", 13), ("b", 8), ("c", 1)]
    paid = spark.createDataFrame([(u, day(n), 10.0) for u, n in bought], "user_id string, purchase_date date, purchase_amount double")
    got = {r.arm: tuple(r)[1:] for r in attribution.campaign_attribution(clicks, paid).collect()}
    assert got == {"A": (1, 3, 1, 30.0, 7 / 3), "B": (2, 2, 1, 20.0, 1.5), "none": (0, 3, 3, 30.0, None)}
    assert [r.arm for r in attribution.campaign_attribution(clicks.limit(0), paid).collect()] == ["none"]


def test_pairs_of_units_sum_to_the_pairs_of_all_battles(spark, sf):
    slots = duck(sf).execute("""SELECT sum(k * (k - 1) / 2) FROM (SELECT battle_id, count(DISTINCT unit_id) AS k FROM stage_unit_log GROUP BY 1)""").fetchone()[0]
    parties = duck(sf).execute("SELECT 10 * count(DISTINCT battle_id) FROM party_composition_log").fetchone()[0]
    assert battles.unit_pairs(spark, sf).agg(F.sum("battles")).first()[0] == slots + parties


def test_shift_is_zero_only_for_equal_distributions(spark):
    runs = {1: [0.1, 0.2, 0.7], 8: [0.7, 0.7, 0.1, 0.1, 0.2, 0.2], 15: [0.1, 0.2, 0.7001], 22: [0.9]}
    rows = [(f"u{i}", dt.date(2026, 1, d), s) for d, found in runs.items() for i, s in enumerate(found)]
    out = scores.churn_score_drift(spark.createDataFrame(rows, "user_id string, score_date date, churn_risk_score double"))
    assert [r["shift"] for r in out.orderBy("score_date").collect()] == [None, 0.0, pytest.approx(1 / 3), 1.0]


def test_session_lengths_stay_within_their_rank(spark, sf):
    lengths = {}
    for day, minutes in duck(sf).execute("""SELECT CAST(login_time AS DATE), session_duration FROM (SELECT DISTINCT * FROM session_log)
            WHERE logout_time IS NOT NULL AND session_duration IS NOT NULL""").fetchall():
        lengths.setdefault(day, []).append(minutes)

    def check(row, found):
        found = sorted(found)
        assert row.sessions == len(found) and row.long_share == pytest.approx(sum(m > 120 for m in found) / len(found))
        for share, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            at = [i for i, m in enumerate(found, 1) if m == value]
            slack = max(1, len(found) / 100)
            assert at and at[0] - slack <= share * len(found) <= at[-1] + slack

    rows = session_plans.session_length_distribution(spark, sf).collect()
    assert {r.day for r in rows} == set(lengths)
    for row in rows:
        check(row, lengths[row.day])
    daily = sessions.session_length_sketches(inputs.table(spark, sf, "session_log"))
    (whole,) = sessions.session_length_distribution(daily, F.lit("all")).collect()
    check(whole, [m for found in lengths.values() for m in found])
