"""Engagement and monetization report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import engagement as ops
from gamepulse.operators import features as fops
from gamepulse.plans import inputs
from gamepulse.sources.tables import once, read_table

AS_OF = "2026-05-01"


def daily_conversion(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90) -> DataFrame:
    """Per active day of the window: active players, players who also paid that day, ratio."""
    act = ops.since(read_table(spark, root, "daily_activity", ["user_id", "event_date"]), "event_date", as_of, n)
    pur = ops.since(read_table(spark, root, "purchases", ["user_id", "purchase_date"]), "purchase_date", as_of, n)
    return ops.daily_conversion(act, pur)


def category_revenue(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90) -> DataFrame:
    """Purchase count, revenue and revenue share per item category in the window."""
    recent = ops.since(read_table(spark, root, "purchases"), "purchase_date", as_of, n)  # before copies are dropped
    return ops.category_revenue(once(recent, "purchases"))


def player_funnel(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90, nested: bool = False) -> DataFrame:
    """All players, players active in the window, and players paying in the window."""
    act = read_table(spark, root, "daily_activity", ["user_id", "event_date"])
    every = act.where(F.col("event_date") < F.lit(as_of).cast("date"))
    active = ops.since(act, "event_date", as_of, n)
    paying = ops.since(read_table(spark, root, "purchases", ["user_id", "purchase_date"]), "purchase_date", as_of, n)
    return ops.player_funnel(every, active, paying, nested)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly first-activity cohorts with day-1, day-7 and day-30 band retention."""
    return ops.cohort_retention(read_table(spark, root, "daily_activity", ["user_id", "event_date"]))


def best_retention_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The cohort with the highest day-1 retention (earliest on a tie)."""
    return cohort_retention(spark, root).orderBy(F.col("d1_retention").desc_nulls_last(), "cohort_month").limit(1)


def retention_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Band retention per acquisition channel."""
    return ops.retention_by_channel(
        read_table(spark, root, "daily_activity", ["user_id", "event_date"]),
        inputs.players(spark, root, ["user_id", "acquisition_channel"]),
    )


def country_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily active players, payers and revenue per country."""
    return ops.country_daily_kpis(
        inputs.activity(spark, root, None, ["user_id", "event_date", "login_yn"]),
        inputs.payments(spark, root, None, ["purchase_id", "user_id", "purchase_date", "purchase_amount"]),
        inputs.players(spark, root, ["user_id", "country"]),
    )


def payer_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per sign-up month: players, payers, payer share, mean days to the first purchase."""
    return ops.payer_conversion(
        inputs.players(spark, root, ["user_id", "signup_date"]),
        read_table(spark, root, "purchases", ["user_id", "purchase_date"]),
    )


def acquisition_channel_roi(spark: SparkSession, root: str) -> DataFrame:
    """Per acquisition channel: players, acquisition spend, revenue and return on spend."""
    return ops.acquisition_channel_roi(
        inputs.players(spark, root, ["user_id", "acquisition_channel", "acquisition_cost"]),
        inputs.payments(spark, root, None, ["purchase_id", "user_id", "purchase_amount"]),
    )


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per month: revenue, payers and the revenue share of the top 1% of payers."""
    return ops.revenue_concentration(
        inputs.payments(spark, root, None, ["purchase_id", "user_id", "purchase_date", "purchase_amount"])
    )


def top_spenders(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` players with the highest lifetime spend."""
    return ops.top_spenders(inputs.payments(spark, root, None, ["purchase_id", "user_id", "purchase_amount"]), k)


def player_profile(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per player with attributes and lifetime activity, spend, draws and campaigns."""
    return ops.player_profile(
        inputs.players(spark, root),
        inputs.activity(spark, root, None, ["user_id", "event_date", "playtime_minutes"]),
        inputs.payments(spark, root, None, ["purchase_id", "user_id", "purchase_amount"]),
        read_table(spark, root, "gacha_history", ["user_id"]),
        inputs.impressions(spark, root, None, ["user_id", "campaign_date", "click_yn"]),
    )


def churn_rate_by_segment(spark: SparkSession, root: str, as_of=AS_OF, inactive_days: int = 14) -> DataFrame:
    """Churn rate per acquisition channel and device type."""
    act = read_table(spark, root, "daily_activity", ["user_id", "event_date"]).where(
        F.col("event_date") < F.lit(as_of).cast("date")
    )
    return ops.churn_rate_by_segment(
        fops.churn_label(act, as_of, inactive_days),
        inputs.players(spark, root, ["user_id", "acquisition_channel", "device_type"]),
    )


def approx_daily_players_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active players per day and country."""
    return ops.approx_daily_players(
        read_table(spark, root, "daily_activity", ["user_id", "event_date"]),
        inputs.players(spark, root, ["user_id", "country"]),
    )


def approx_playtime_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of daily playtime per country."""
    return ops.approx_playtime_quantiles(
        inputs.activity(spark, root, None, ["user_id", "event_date", "playtime_minutes"]),
        inputs.players(spark, root, ["user_id", "country"]),
    )


DAILY_CONVERSION_SQL = """
WITH a AS (SELECT DISTINCT user_id, event_date FROM daily_activity WHERE event_date >= DATE '2026-05-01' - INTERVAL 90 DAY),
p AS (SELECT DISTINCT user_id, purchase_date FROM purchases)
SELECT a.event_date, count(*)::BIGINT AS active_users, count(p.user_id)::BIGINT AS paying_users,
       count(p.user_id) / count(*) AS conversion_rate
FROM a LEFT JOIN p ON p.user_id = a.user_id AND p.purchase_date = a.event_date
GROUP BY 1
"""

CATEGORY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases WHERE purchase_date >= DATE '2026-05-01' - INTERVAL 90 DAY),
c AS (SELECT lower(trim(item_category)) AS item_category, count(*) AS n, sum(purchase_amount) AS r FROM p GROUP BY 1)
SELECT item_category, n::BIGINT AS purchase_count, round(r, 0) AS revenue, r / sum(r) OVER () AS revenue_share FROM c
"""

PLAYER_FUNNEL_SQL = """
SELECT 1 AS stage_order, 'all' AS stage, count(DISTINCT user_id)::BIGINT AS users, 1.0 AS share
FROM daily_activity WHERE event_date < DATE '2026-05-01'
UNION ALL
SELECT 2, 'active', count(DISTINCT user_id),
       count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM daily_activity WHERE event_date < DATE '2026-05-01')
FROM daily_activity WHERE event_date >= DATE '2026-05-01' - INTERVAL 90 DAY
UNION ALL
SELECT 3, 'paying', count(DISTINCT user_id),
       count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM daily_activity WHERE event_date < DATE '2026-05-01')
FROM purchases WHERE purchase_date >= DATE '2026-05-01' - INTERVAL 90 DAY
"""

_FLAGS = """
WITH f AS (SELECT user_id, min(event_date) AS first_day FROM daily_activity GROUP BY 1),
r AS (SELECT f.user_id, f.first_day,
             bool_or(a.event_date - f.first_day BETWEEN 1 AND 2) AS d1,
             bool_or(a.event_date - f.first_day BETWEEN 6 AND 8) AS d7,
             bool_or(a.event_date - f.first_day BETWEEN 28 AND 32) AS d30
      FROM f JOIN daily_activity a USING (user_id) GROUP BY 1, 2)
"""

COHORT_RETENTION_SQL = _FLAGS + """
SELECT strftime(first_day, '%Y-%m') AS cohort_month, count(*)::BIGINT AS cohort_size,
       round(100.0 * count(*) FILTER (WHERE d1) / count(*), 1) AS d1_retention,
       round(100.0 * count(*) FILTER (WHERE d7) / count(*), 1) AS d7_retention,
       round(100.0 * count(*) FILTER (WHERE d30) / count(*), 1) AS d30_retention
FROM r GROUP BY 1
"""

BEST_RETENTION_COHORT_SQL = f"""
SELECT * FROM ({COHORT_RETENTION_SQL}) c ORDER BY d1_retention DESC, cohort_month LIMIT 1
"""

RETENTION_BY_CHANNEL_SQL = _FLAGS + """
SELECT p.acquisition_channel, count(*)::BIGINT AS players,
       round(100.0 * count(*) FILTER (WHERE d1) / count(*), 1) AS d1_retention,
       round(100.0 * count(*) FILTER (WHERE d7) / count(*), 1) AS d7_retention,
       round(100.0 * count(*) FILTER (WHERE d30) / count(*), 1) AS d30_retention
FROM r LEFT JOIN players p USING (user_id) GROUP BY 1
"""

COUNTRY_DAILY_KPIS_SQL = """
WITH a AS (SELECT DISTINCT a.user_id, a.event_date AS day, a.login_yn, upper(trim(p.country)) AS country
           FROM (SELECT DISTINCT * FROM daily_activity) a LEFT JOIN players p USING (user_id)),
b AS (SELECT u.user_id, u.purchase_date AS day, u.purchase_amount, upper(trim(p.country)) AS country
      FROM (SELECT DISTINCT * FROM purchases) u LEFT JOIN players p USING (user_id)),
k AS (SELECT day, country FROM a UNION SELECT day, country FROM b)
SELECT k.day, k.country,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.day = k.day AND a.country IS NOT DISTINCT FROM k.country AND a.login_yn)::BIGINT AS dau,
       (SELECT count(DISTINCT user_id) FROM b WHERE b.day = k.day AND b.country IS NOT DISTINCT FROM k.country)::BIGINT AS payers,
       coalesce((SELECT sum(purchase_amount) FROM b WHERE b.day = k.day AND b.country IS NOT DISTINCT FROM k.country), 0) AS revenue
FROM k
"""

PAYER_CONVERSION_SQL = """
WITH f AS (SELECT user_id, min(purchase_date) AS fp FROM purchases GROUP BY 1)
SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(*)::BIGINT AS players, count(fp)::BIGINT AS payers,
       count(fp) / count(*) AS payer_share, avg(fp - signup_date) AS avg_days_to_first_purchase
FROM players LEFT JOIN f USING (user_id) GROUP BY 1
"""

ACQUISITION_CHANNEL_ROI_SQL = """
WITH s AS (SELECT user_id, sum(purchase_amount) AS spent FROM (SELECT DISTINCT * FROM purchases) u GROUP BY 1)
SELECT acquisition_channel, count(*)::BIGINT AS players, coalesce(sum(acquisition_cost), 0) AS acquisition_cost,
       coalesce(sum(spent), 0) AS revenue, coalesce(sum(spent), 0) / count(*) AS revenue_per_player,
       CASE WHEN coalesce(sum(acquisition_cost), 0) <> 0 THEN coalesce(sum(spent), 0) / sum(acquisition_cost) END AS roas
FROM players LEFT JOIN s USING (user_id) GROUP BY 1
"""

REVENUE_CONCENTRATION_SQL = """
WITH m AS (SELECT strftime(purchase_date, '%Y-%m') AS month, user_id, sum(purchase_amount) AS spend
           FROM (SELECT DISTINCT * FROM purchases) u GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY spend DESC, user_id) AS rk,
             count(*) OVER (PARTITION BY month) AS payers, sum(spend) OVER (PARTITION BY month) AS revenue FROM m)
SELECT month, any_value(revenue) AS revenue, any_value(payers)::BIGINT AS payers,
       greatest(ceil(any_value(payers) * 0.01), 1)::BIGINT AS top_payers,
       sum(spend) FILTER (WHERE rk <= greatest(ceil(payers * 0.01), 1)) / any_value(revenue) AS top_share
FROM r GROUP BY 1
"""

TOP_SPENDERS_SQL = """
WITH s AS (SELECT user_id, sum(purchase_amount) AS total_spent, count(*) AS purchase_count
           FROM (SELECT DISTINCT * FROM purchases) u GROUP BY 1)
SELECT row_number() OVER (ORDER BY total_spent DESC, user_id)::INTEGER AS spend_rank, user_id, total_spent,
       purchase_count::BIGINT AS purchase_count
FROM s ORDER BY spend_rank LIMIT 100
"""

PLAYER_PROFILE_SQL = """
WITH a AS (SELECT user_id, count(DISTINCT event_date) AS d, sum(playtime_minutes) AS p, max(event_date) AS l
           FROM (SELECT DISTINCT * FROM daily_activity) x GROUP BY 1),
s AS (SELECT user_id, sum(purchase_amount) AS t FROM (SELECT DISTINCT * FROM purchases) x GROUP BY 1),
g AS (SELECT user_id, count(*) AS n FROM gacha_history GROUP BY 1),
m AS (SELECT user_id, count(*) AS i, count(*) FILTER (WHERE click_yn) AS c
      FROM (SELECT DISTINCT * FROM marketing_events) x GROUP BY 1)
SELECT p.user_id, p.signup_date, upper(trim(p.country)) AS country, lower(trim(p.device_type)) AS device_type,
       p.acquisition_channel, p.ab_group, coalesce(a.d, 0)::BIGINT AS active_days,
       coalesce(a.p, 0)::BIGINT AS total_playtime, a.l AS last_active_date, coalesce(s.t, 0) AS total_spent,
       coalesce(g.n, 0)::BIGINT AS draws, coalesce(m.i, 0)::BIGINT AS impressions, coalesce(m.c, 0)::BIGINT AS clicks
FROM players p LEFT JOIN a USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN g USING (user_id)
LEFT JOIN m USING (user_id)
"""

CHURN_RATE_BY_SEGMENT_SQL = """
WITH l AS (SELECT user_id, CASE WHEN max(event_date) < DATE '2026-05-01' - INTERVAL 14 DAY THEN 1 ELSE 0 END AS c
           FROM daily_activity WHERE event_date < DATE '2026-05-01' GROUP BY 1)
SELECT lower(trim(p.acquisition_channel)) AS acquisition_channel, lower(trim(p.device_type)) AS device_type,
       count(*)::BIGINT AS players, sum(c)::BIGINT AS churned, sum(c) / count(*) AS churn_rate
FROM l LEFT JOIN players p USING (user_id) GROUP BY 1, 2
"""
