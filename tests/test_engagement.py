import math

from row_checks import assert_same_rows, duck

from gamepulse.plans import engagement as eng


def test_conversion_category_funnel(spark, sf):
    assert_same_rows(eng.daily_conversion(spark, sf), eng.DAILY_CONVERSION_SQL, sf)
    assert_same_rows(eng.category_revenue(spark, sf), eng.CATEGORY_REVENUE_SQL, sf)
    assert_same_rows(eng.player_funnel(spark, sf), eng.PLAYER_FUNNEL_SQL, sf)
    shares = [r.revenue_share for r in eng.category_revenue(spark, sf).collect()]
    assert math.isclose(sum(shares), 1.0)
    nested = {r.stage: r.users for r in eng.player_funnel(spark, sf, nested=True).collect()}
    assert nested["all"] >= nested["active"] >= nested["paying"]


def test_retention(spark, sf):
    assert_same_rows(eng.cohort_retention(spark, sf), eng.COHORT_RETENTION_SQL, sf)
    assert_same_rows(eng.best_retention_cohort(spark, sf), eng.BEST_RETENTION_COHORT_SQL, sf)
    assert_same_rows(eng.retention_by_channel(spark, sf), eng.RETENTION_BY_CHANNEL_SQL, sf)


def test_player_reports(spark, sf):
    assert_same_rows(eng.country_daily_kpis(spark, sf), eng.COUNTRY_DAILY_KPIS_SQL, sf)
    assert_same_rows(eng.payer_conversion(spark, sf), eng.PAYER_CONVERSION_SQL, sf)
    assert_same_rows(eng.acquisition_channel_roi(spark, sf), eng.ACQUISITION_CHANNEL_ROI_SQL, sf)
    assert_same_rows(eng.revenue_concentration(spark, sf), eng.REVENUE_CONCENTRATION_SQL, sf)
    assert_same_rows(eng.top_spenders(spark, sf), eng.TOP_SPENDERS_SQL, sf, ordered=True)
    assert_same_rows(eng.player_profile(spark, sf), eng.PLAYER_PROFILE_SQL, sf)
    assert_same_rows(eng.churn_rate_by_segment(spark, sf), eng.CHURN_RATE_BY_SEGMENT_SQL, sf)


def test_approximations(spark, sf):
    con = duck(sf)
    exact = {
        (d, c): n for d, c, n in con.execute(
            "SELECT event_date, upper(trim(p.country)), count(DISTINCT a.user_id) FROM daily_activity a "
            "LEFT JOIN players p USING (user_id) GROUP BY 1, 2"
        ).fetchall()
    }
    got = eng.approx_daily_players_by_country(spark, sf).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r.event_date, r.country)]
        assert abs(r.approx_players - n) <= (2 if n < 100 else 0.05 * n)
    values = {}
    for c, v in con.execute(
        "SELECT upper(trim(p.country)), a.playtime_minutes FROM (SELECT DISTINCT * FROM daily_activity) a "
        "LEFT JOIN players p USING (user_id) WHERE a.playtime_minutes IS NOT NULL"
    ).fetchall():
        values.setdefault(c, []).append(v)
    for r in eng.approx_playtime_quantiles(spark, sf).collect():
        vals = sorted(values[r.country])
        assert r.rows == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = vals.index(v) + 1
            hi = len(vals) - vals[::-1].index(v)
            tol = max(1, 0.01 * len(vals))
            assert lo - tol <= q * len(vals) <= hi + tol
