import math

from row_checks import assert_same_rows

from gamepulse.operators import experiments as ops
from gamepulse.plans import experiments


def test_ab_sql(spark, sf):
    assert_same_rows(experiments.ab_summary(spark, sf), experiments.AB_SUMMARY_SQL, sf)
    assert_same_rows(experiments.ab_rates(spark, sf), experiments.AB_RATES_SQL, sf)
    assert_same_rows(experiments.ab_rates_long(spark, sf), experiments.AB_RATES_LONG_SQL, sf)
    assert_same_rows(experiments.ab_significance(spark, sf), experiments.AB_SIGNIFICANCE_SQL, sf)
    assert_same_rows(experiments.revenue_impact(spark, sf), experiments.REVENUE_IMPACT_SQL, sf)
    assert_same_rows(experiments.treatment_effect(spark, sf), experiments.TREATMENT_EFFECT_SQL, sf)


def _example(spark):
    return spark.createDataFrame(
        [("A", 10000, 1500, 45, 123750.0), ("B", 10000, 1700, 76, 209000.0)],
        "arm string, impressions long, clicks long, conversions long, ad_revenue double",
    )


def test_worked_example(spark):
    sig = {r.metric: r for r in ops.ab_significance(_example(spark)).collect()}
    assert math.isclose(sig["ctr"].chi2, 14.7325, abs_tol=1e-4)
    assert math.isclose(sig["ctr"].p_value, 0.000124, abs_tol=1e-6)
    assert math.isclose(sig["cvr"].chi2, 4.3411, abs_tol=1e-4)
    assert math.isclose(sig["cvr"].p_value, 0.037202, abs_tol=1e-6)
    imp = ops.revenue_impact(_example(spark), 30).collect()[0]
    assert imp.daily_impressions == 666
    assert math.isclose(imp.daily_revenue_a, 8241.75, abs_tol=1e-6)
    assert math.isclose(imp.daily_revenue_b, 13919.40, abs_tol=1e-6)
    assert math.isclose(imp.uplift, 170329.50, abs_tol=1e-6)
    assert round(imp.uplift_pct, 1) == 68.9
    rep = {r.arm: r for r in ops.ab_test_report(_example(spark), 30).collect()}
    assert rep["A"].daily_revenue == imp.daily_revenue_a and rep["B"].daily_revenue == imp.daily_revenue_b
    assert rep["A"].ctr_chi2 == rep["B"].ctr_chi2


def test_one_arm_only(spark):
    one = _example(spark).where("arm = 'A'")
    assert ops.revenue_impact(one, 30).count() == 0
    rates = ops.ab_rates(one).collect()
    assert len(rates) == 1 and rates[0].ctr_b is None and rates[0].ctr_lift_pct is None
    sig = ops.ab_significance(one).collect()
    assert all(r.chi2 is None and r.p_value is None for r in sig)
    rep = ops.ab_test_report(one, 30).collect()
    assert len(rep) == 1 and rep[0].uplift_30d is None


def test_placebo_and_causal(spark, sf):
    te = experiments.treatment_effect(spark, sf).collect()[0]
    placebo = experiments.placebo_test(spark, sf).orderBy("run").collect()
    assert [r.run for r in placebo] == list(range(1, 21))
    assert all(r.treated == te.treated for r in placebo)
    mean = sum(r.placebo_effect for r in placebo) / len(placebo)
    assert abs(mean) <= 4 * te.std_error / math.sqrt(20)
    again = experiments.placebo_test(spark, sf).orderBy("run").collect()
    assert again == placebo
    check = experiments.causal_effect_check(spark, sf).collect()[0]
    assert math.isclose(check.ate, te.ate) and math.isclose(check.placebo_mean, mean, abs_tol=1e-12)
