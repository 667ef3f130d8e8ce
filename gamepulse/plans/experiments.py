"""A/B campaign jobs over the look-back window of the marketing impressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import attribution, regression
from gamepulse.operators import experiments as ops
from gamepulse.plans import inputs
from gamepulse.session import materialize
from gamepulse.sources.tables import as_date

AS_OF = "2026-05-01"
IMPRESSION_COLUMNS = ["user_id", "campaign_date", "click_yn", "conversion_yn", "reward_amount", "ad_revenue"]


def impressions_in_window(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90) -> DataFrame:
    """Impressions of the window, one per player and campaign day."""
    return ops.campaign_window(inputs.impressions(spark, root, None, IMPRESSION_COLUMNS), as_of, n)


def ab_summary(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90) -> DataFrame:
    """Per arm: impressions, clicks, conversions and ad revenue."""
    return ops.ab_summary(impressions_in_window(spark, root, as_of, n))


def ab_rates(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90) -> DataFrame:
    """CTR and CVR per arm and the lift of B over A."""
    return ops.ab_rates(ab_summary(spark, root, as_of, n))


def ab_rates_long(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90) -> DataFrame:
    """CTR and CVR of each arm as (arm, metric, value) rows."""
    return ops.rates_long(ab_summary(spark, root, as_of, n))


def ab_significance(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90, alpha: float = 0.05) -> DataFrame:
    """Yates-corrected chi-square tests of the CTR and CVR differences."""
    return ops.ab_significance(ab_summary(spark, root, as_of, n), alpha)


def revenue_impact(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90, horizon: int = 30) -> DataFrame:
    """Projected daily revenue per arm and the uplift of rolling out B."""
    return ops.revenue_impact(ab_summary(spark, root, as_of, n), n, horizon)


def ab_test_report(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90) -> DataFrame:
    """The full campaign report, one row per arm."""
    return ops.ab_test_report(ab_summary(spark, root, as_of, n), n)


def treatment_effect(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90) -> DataFrame:
    """Average effect of arm B on conversion per impression, with standard error and p-value."""
    return ops.treatment_effect(ops.treatment_frame(impressions_in_window(spark, root, as_of, n)))


def adjusted_treatment_effect(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90, prior: int = 28) -> DataFrame:
    """Effect of arm B on conversion, adjusted for players' activity and spend in the ``prior`` days
    before the window, with an error that allows for repeated impressions per player."""
    start = as_date(as_of) - dt.timedelta(days=n)
    first = start - dt.timedelta(days=prior)
    act = inputs.activity(spark, root, start, ["user_id", "event_date", "playtime_minutes"]).where(F.col("event_date") >= F.lit(first))
    paid = inputs.payments(spark, root, start, ["user_id", "purchase_date", "purchase_amount"]).where(F.col("purchase_date") >= F.lit(first))
    nothing = F.lit(0.0)
    before = act.select("user_id", F.lit(1.0).alias("active_days"), F.coalesce("playtime_minutes", F.lit(0)).cast("double").alias("playtime"), nothing.alias("spend"))
    before = before.unionByName(paid.select("user_id", nothing.alias("active_days"), nothing.alias("playtime"), F.col("purchase_amount").alias("spend")))
    before = before.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in ("active_days", "playtime", "spend")])
    return regression.adjusted_effect(ops.treatment_frame(impressions_in_window(spark, root, as_of, n)), before)


def campaign_attribution(spark: SparkSession, root: str, window: int = 7) -> DataFrame:
    """Real purchases, payers and revenue credited to each arm's clicks of the last ``window`` days."""
    clicks = inputs.impressions(spark, root, None, ["user_id", "campaign_date", "click_yn", "reward_amount"])
    payments = inputs.payments(spark, root, None, ["user_id", "purchase_date", "purchase_amount"])
    return attribution.campaign_attribution(clicks, payments, window)


def placebo_test(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90, runs: int = 20, seed: int = 42) -> DataFrame:
    """Placebo effects under ``runs`` seeded reassignments of the treatment."""
    frame = materialize(ops.treatment_frame(impressions_in_window(spark, root, as_of, n)).select(
        "user_id", "campaign_date", "treatment", "outcome"
    ))
    return ops.placebo_effects(frame, runs, seed, key_cols=["user_id", "campaign_date"])


def causal_effect_check(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90, runs: int = 20, seed: int = 42) -> DataFrame:
    """ATE, its significance and the placebo robustness verdict in one row."""
    frame = materialize(ops.treatment_frame(impressions_in_window(spark, root, as_of, n)).select(
        "user_id", "campaign_date", "treatment", "outcome"
    ))
    te = ops.treatment_effect(frame)
    placebo = ops.placebo_effects(frame, runs, seed, key_cols=["user_id", "campaign_date"])
    return ops.combine_causal(te, placebo)


_WINDOW = "(SELECT DISTINCT * FROM marketing_events WHERE campaign_date >= DATE '2026-05-01' - INTERVAL 90 DAY)"

AB_SUMMARY_SQL = f"""
SELECT CASE WHEN reward_amount = 1500 THEN 'B' ELSE 'A' END AS arm,
       count(*)::BIGINT AS impressions,
       count(*) FILTER (WHERE click_yn)::BIGINT AS clicks,
       count(*) FILTER (WHERE conversion_yn)::BIGINT AS conversions,
       round(sum(ad_revenue), 2) AS ad_revenue
FROM {_WINDOW} m GROUP BY 1
"""

_WIDE = f"""
(SELECT max(impressions) FILTER (WHERE arm = 'A') AS ia, max(clicks) FILTER (WHERE arm = 'A') AS ca,
        max(conversions) FILTER (WHERE arm = 'A') AS va, max(ad_revenue) FILTER (WHERE arm = 'A') AS ra,
        max(impressions) FILTER (WHERE arm = 'B') AS ib, max(clicks) FILTER (WHERE arm = 'B') AS cb,
        max(conversions) FILTER (WHERE arm = 'B') AS vb, max(ad_revenue) FILTER (WHERE arm = 'B') AS rb
 FROM ({AB_SUMMARY_SQL}) s)
"""

AB_RATES_LONG_SQL = f"""
SELECT arm, 'ctr' AS metric, clicks::DOUBLE / impressions AS value FROM ({AB_SUMMARY_SQL}) s
UNION ALL
SELECT arm, 'cvr', CASE WHEN clicks > 0 THEN conversions::DOUBLE / clicks END FROM ({AB_SUMMARY_SQL}) s
"""

AB_RATES_SQL = f"""
WITH w AS (SELECT ca::DOUBLE / ia AS ctr_a, cb::DOUBLE / ib AS ctr_b,
                  CASE WHEN ca > 0 THEN va::DOUBLE / ca END AS cvr_a,
                  CASE WHEN cb > 0 THEN vb::DOUBLE / cb END AS cvr_b, ib FROM {_WIDE} x)
SELECT ctr_a, ctr_b, cvr_a, cvr_b,
       CASE WHEN ctr_a <> 0 AND ib IS NOT NULL THEN (ctr_b - ctr_a) / ctr_a * 100 END AS ctr_lift_pct,
       CASE WHEN cvr_a <> 0 AND ib IS NOT NULL THEN (cvr_b - cvr_a) / cvr_a * 100 END AS cvr_lift_pct
FROM w
"""


def _pvalue_sql(chi2: str) -> str:
    """Upper chi-square tail (1 df) by the same erfc approximation the jobs use."""
    x = f"sqrt({chi2} / 2.0)"
    t = f"(1.0 / (1.0 + 0.3275911 * {x}))"
    poly = f"({t} * (0.254829592 + {t} * (-0.284496736 + {t} * (1.421413741 + {t} * (-1.453152027 + {t} * 1.061405429)))))"
    return f"({poly} * exp(-({x}) * ({x})))"


_CHI = """
CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) > 0
     THEN (a + b + c + d) * pow(greatest(abs(a * d - b * c) - (a + b + c + d) / 2.0, 0), 2)
          / ((a + b) * (c + d) * (a + c) * (b + d)) END
"""

AB_SIGNIFICANCE_SQL = f"""
WITH t AS (
  SELECT 'ctr' AS metric, ca::DOUBLE AS a, (ia - ca)::DOUBLE AS b, cb::DOUBLE AS c, (ib - cb)::DOUBLE AS d FROM {_WIDE} x
  UNION ALL
  SELECT 'cvr', va::DOUBLE, (ca - va)::DOUBLE, vb::DOUBLE, (cb - vb)::DOUBLE FROM {_WIDE} y),
c AS (SELECT metric, {_CHI} AS chi2 FROM t)
SELECT metric, chi2, {_pvalue_sql('chi2')} AS p_value, {_pvalue_sql('chi2')} < 0.05 AS significant FROM c
"""

REVENUE_IMPACT_SQL = f"""
WITH w AS (SELECT *, floor((ia + ib) / 90.0)::BIGINT AS di FROM {_WIDE} x WHERE ia IS NOT NULL AND ib IS NOT NULL),
r AS (SELECT di,
        coalesce(di * (ca::DOUBLE / ia) * (CASE WHEN ca > 0 THEN va::DOUBLE / ca END) * ra / greatest(va, 1), 0) AS ra_,
        coalesce(di * (cb::DOUBLE / ib) * (CASE WHEN cb > 0 THEN vb::DOUBLE / cb END) * rb / greatest(vb, 1), 0) AS rb_
      FROM w)
SELECT di AS daily_impressions, ra_ AS daily_revenue_a, rb_ AS daily_revenue_b,
       (rb_ - ra_) * 30 AS uplift, (rb_ - ra_) / greatest(ra_, 1) * 100 AS uplift_pct
FROM r
"""

TREATMENT_EFFECT_SQL = f"""
WITH x AS (SELECT CASE WHEN reward_amount = 1500 THEN 1 ELSE 0 END AS t,
                  CASE WHEN conversion_yn THEN 1 ELSE 0 END AS y FROM {_WINDOW} m),
f AS (SELECT count(*) AS n, sum(t) AS n1, avg(y) FILTER (WHERE t = 1) AS m1, avg(y) FILTER (WHERE t = 0) AS m0,
             regr_slope(y, t) AS slope, regr_sxx(y, t) AS sxx, regr_syy(y, t) AS syy, regr_sxy(y, t) AS sxy FROM x),
g AS (SELECT n::BIGINT AS rows, n1::BIGINT AS treated,
             CASE WHEN n1 > 0 AND n1 < n THEN m1 - m0 END AS ate,
             CASE WHEN n1 > 0 AND n1 < n THEN sqrt((syy - sxy * sxy / sxx) / (n - 2) / sxx) END AS std_error FROM f)
SELECT rows, treated, ate, std_error, {_pvalue_sql('pow(ate / std_error, 2)')} AS p_value FROM g
"""

CAMPAIGN_ATTRIBUTION_SQL = """
WITH c AS (SELECT DISTINCT user_id, campaign_date, CASE WHEN reward_amount = 1500 THEN 'B' ELSE 'A' END AS arm
           FROM marketing_events WHERE click_yn),
p AS (SELECT DISTINCT * FROM purchases),
l AS (SELECT p.purchase_id, p.user_id, p.purchase_date, p.purchase_amount, max(c.campaign_date) AS clicked
      FROM p LEFT JOIN c ON c.user_id = p.user_id AND c.campaign_date BETWEEN p.purchase_date - 7 AND p.purchase_date
      GROUP BY ALL),
a AS (SELECT coalesce(c.arm, 'none') AS arm, l.* FROM l LEFT JOIN c ON c.user_id = l.user_id AND c.campaign_date = l.clicked),
s AS (SELECT arm, count(*) AS purchases, count(DISTINCT user_id) AS payers, sum(purchase_amount) AS revenue,
             avg(purchase_date - clicked) AS avg_days FROM a GROUP BY 1),
k AS (SELECT arm, count(*) AS clicks FROM c GROUP BY 1)
SELECT arm, coalesce(clicks, 0)::BIGINT AS clicks, coalesce(purchases, 0)::BIGINT AS purchases,
       coalesce(payers, 0)::BIGINT AS payers, coalesce(revenue, 0)::DOUBLE AS revenue, avg_days
FROM k FULL JOIN s USING (arm)
"""
