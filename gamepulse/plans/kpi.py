"""KPI jobs: the daily KPI table and the dashboard views built on it.

Each job reads the tables under ``root`` and returns a DataFrame. The ``*_SQL`` constants state
the same results as plain SQL over the raw tables (written the naive way, e.g. a distinct count
per calendar day by a range join), and the tests check the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.operators import kpi
from gamepulse.plans import inputs

AS_OF = "2026-05-01"


def daily_game_metrics(spark: SparkSession, root: str, as_of=AS_OF, start=kpi.DATA_START) -> DataFrame:
    """Daily KPI table (DAU, DNU, MAU, PCU, ACU, revenue, draws, PUR, ARPU, ARPPU) per calendar day."""
    act = inputs.activity(spark, root, as_of, ["user_id", "event_date", "login_yn", "gacha_try_count"])
    pur = inputs.payments(spark, root, as_of, ["purchase_id", "user_id", "purchase_date", "purchase_amount"])
    players = inputs.players(spark, root, ["user_id", "signup_date"])
    return kpi.daily_metrics(act, pur, players, as_of, start)


def rolling_mau(spark: SparkSession, root: str, as_of=AS_OF, start=kpi.DATA_START) -> DataFrame:
    """Rolling 30-day and month-to-date distinct active players per calendar day."""
    act = inputs.activity(spark, root, as_of, ["user_id", "event_date"])
    return kpi.rolling_mau(act, as_of, start)


def kpi_series(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90) -> DataFrame:
    """KPI rows of the last ``n`` days (7 to 270) in date order."""
    return kpi.kpi_series(daily_game_metrics(spark, root, as_of), as_of, n)


def kpi_summary(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90) -> DataFrame:
    """Headline tiles: means over the last seven KPI days and the latest MAU."""
    return kpi.kpi_summary(daily_game_metrics(spark, root, as_of), as_of, n)


def best_arpu_day(spark: SparkSession, root: str, as_of=AS_OF, n: int = 90) -> DataFrame:
    """The day of the look-back window with the highest ARPU (earliest on a tie)."""
    window = kpi.kpi_window(daily_game_metrics(spark, root, as_of), as_of, n)
    return kpi.best_period(window, "ARPU", "metric_date").select("metric_date", "ARPU", "DAU", "total_revenue")


DAILY_GAME_METRICS_SQL = """
WITH act AS (SELECT DISTINCT * FROM daily_activity WHERE event_date < DATE '2026-05-01'),
pur AS (SELECT DISTINCT * FROM purchases WHERE purchase_date < DATE '2026-05-01'),
days AS (
  SELECT CAST(d AS DATE) AS metric_date
  FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-04-30', INTERVAL 1 DAY) t(d)
  WHERE EXISTS (SELECT 1 FROM act)),
dau AS (SELECT event_date AS d, count(*) FILTER (WHERE login_yn) AS dau, sum(gacha_try_count) AS g
        FROM act GROUP BY 1),
dnu AS (SELECT signup_date AS d, count(*) AS n FROM players GROUP BY 1),
rev AS (SELECT purchase_date AS d, sum(purchase_amount) AS r, count(DISTINCT user_id) AS p FROM pur GROUP BY 1),
mau AS (SELECT s.metric_date AS d, count(DISTINCT a.user_id) AS m
        FROM days s LEFT JOIN act a
          ON a.event_date BETWEEN date_trunc('month', s.metric_date) AND s.metric_date
        GROUP BY 1)
SELECT s.metric_date,
       coalesce(dau, 0)::BIGINT AS DAU,
       coalesce(n, 0)::BIGINT AS DNU,
       coalesce(m, 0)::BIGINT AS MAU,
       floor(coalesce(dau, 0) * 0.12)::BIGINT AS PCU,
       round_even(coalesce(dau, 0) * 0.06, 1) AS ACU,
       round_even(coalesce(r, 0), 2) AS total_revenue,
       coalesce(g, 0)::BIGINT AS total_gacha_count,
       round_even(CASE WHEN coalesce(dau, 0) = 0 THEN 0 ELSE coalesce(p, 0) / dau END, 4) AS PUR,
       round_even(CASE WHEN coalesce(dau, 0) = 0 THEN 0 ELSE coalesce(r, 0) / dau END, 4) AS ARPU,
       round_even(CASE WHEN coalesce(p, 0) = 0 THEN 0 ELSE r / p END, 2) AS ARPPU
FROM days s
LEFT JOIN dau ON dau.d = s.metric_date
LEFT JOIN dnu ON dnu.d = s.metric_date
LEFT JOIN rev ON rev.d = s.metric_date
LEFT JOIN mau ON mau.d = s.metric_date
"""

ROLLING_MAU_SQL = """
WITH act AS (SELECT DISTINCT user_id, event_date FROM daily_activity WHERE event_date < DATE '2026-05-01'),
days AS (SELECT CAST(d AS DATE) AS metric_date
         FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-04-30', INTERVAL 1 DAY) t(d))
SELECT s.metric_date,
       count(DISTINCT a.user_id) FILTER (WHERE a.event_date >= s.metric_date - INTERVAL 29 DAY)::BIGINT AS mau_30d,
       count(DISTINCT a.user_id) FILTER (WHERE a.event_date >= date_trunc('month', s.metric_date))::BIGINT AS mau_mtd
FROM days s LEFT JOIN act a
  ON a.event_date <= s.metric_date AND a.event_date >= least(s.metric_date - INTERVAL 29 DAY, date_trunc('month', s.metric_date))
GROUP BY 1
"""

KPI_SERIES_SQL = f"""
SELECT * FROM ({DAILY_GAME_METRICS_SQL}) k WHERE metric_date >= DATE '2026-05-01' - INTERVAL 90 DAY
ORDER BY metric_date
"""

KPI_SUMMARY_SQL = f"""
WITH last7 AS (SELECT * FROM ({KPI_SERIES_SQL}) s ORDER BY metric_date DESC LIMIT 7)
SELECT floor(avg(DAU))::BIGINT AS avg_dau, avg(ARPU) AS avg_arpu, avg(ARPPU) AS avg_arppu,
       avg(PUR) AS avg_pur, arg_max(MAU, metric_date)::BIGINT AS last_mau
FROM last7 HAVING count(*) > 0
"""

BEST_ARPU_DAY_SQL = f"""
SELECT metric_date, ARPU, DAU, total_revenue FROM ({KPI_SERIES_SQL}) s
ORDER BY ARPU DESC, metric_date LIMIT 1
"""
