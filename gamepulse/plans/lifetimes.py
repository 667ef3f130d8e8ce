"""Jobs on players' lifetimes: survival per channel, cohort value and payback, and stages that lose players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import lifetimes as ops
from gamepulse.plans import inputs
from gamepulse.sources.tables import as_date, read_table

AS_OF = "2026-05-01"


def _before(spark: SparkSession, root: str, name: str, as_of, columns: list[str]) -> DataFrame:
    """Rows dated before ``as_of``, copies included: for figures that repeated rows don't change."""
    return read_table(spark, root, name, columns).where(F.col("event_date") < F.lit(as_date(as_of)))


def lifetime_survival(spark: SparkSession, root: str, as_of=AS_OF, inactive_days: int = 14) -> DataFrame:
    """How long players of each acquisition channel keep playing, new players counted fairly."""
    activity = _before(spark, root, "daily_activity", as_of, ["user_id", "event_date"])
    return ops.lifetime_survival(activity, inputs.players(spark, root), as_of, inactive_days)


def cohort_value_curve(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """What players of each sign-up month and channel spent by day 7, 30 and 90, and when they repaid their acquisition."""
    return ops.cohort_value_curve(inputs.players(spark, root), inputs.payments(spark, root, as_of), as_of)


def stage_dropoff(spark: SparkSession, root: str, as_of=AS_OF, inactive_days: int = 14) -> DataFrame:
    """At which stages players stop, get stuck and leave the game."""
    battles = _before(spark, root, "stage_clear_log", as_of, ["user_id", "stage_id", "clear_yn", "event_date"])
    return ops.stage_dropoff(battles, _before(spark, root, "daily_activity", as_of, ["user_id", "event_date"]), as_of, inactive_days)


LIFETIME_SURVIVAL_SQL = """
WITH l AS (SELECT user_id, max(event_date) - min(event_date) AS day, max(event_date) < DATE '2026-04-17' AS gone
           FROM daily_activity WHERE event_date < DATE '2026-05-01' GROUP BY 1),
p AS (SELECT l.*, acquisition_channel AS c FROM l LEFT JOIN players USING (user_id)),
d AS (SELECT c, day, count(*) FILTER (gone) AS ended FROM p GROUP BY 1, 2),
r AS (SELECT d.*, (SELECT count(*) FROM p WHERE p.c IS NOT DISTINCT FROM d.c AND p.day >= d.day) AS at_risk FROM d WHERE ended > 0)
SELECT c AS acquisition_channel, day::INTEGER AS day, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY c ORDER BY day) AS survival FROM r
"""

COHORT_VALUE_CURVE_SQL = """
WITH p AS (SELECT user_id, signup_date, strftime(signup_date, '%Y-%m') AS m, acquisition_channel AS c, acquisition_cost::DECIMAL(38,4) AS cost
           FROM players WHERE signup_date < DATE '2026-05-01'),
b AS (SELECT m, c, greatest(purchase_date - signup_date, 0) AS age, purchase_amount::DECIMAL(38,4) AS paid
      FROM (SELECT DISTINCT ON (purchase_id) * FROM purchases WHERE purchase_date < DATE '2026-05-01') JOIN p USING (user_id)),
g AS (SELECT m, c, count(*) AS players, coalesce(sum(cost), 0) AS cost, max(signup_date) AS youngest FROM p GROUP BY 1, 2),
v AS (SELECT g.*, n, (SELECT coalesce(sum(paid), 0) FROM b WHERE b.m = g.m AND b.c IS NOT DISTINCT FROM g.c AND age <= n) AS total
      FROM g, (SELECT unnest(range(0, 1500)) AS n))
SELECT m AS signup_month, c AS acquisition_channel, players, cost::DOUBLE AS acquisition_cost,
       max(total::DOUBLE / players) FILTER (n = 7 AND youngest + 7 < DATE '2026-05-01') AS value_d7,
       max(total::DOUBLE / players) FILTER (n = 30 AND youngest + 30 < DATE '2026-05-01') AS value_d30,
       max(total::DOUBLE / players) FILTER (n = 90 AND youngest + 90 < DATE '2026-05-01') AS value_d90,
       min(n) FILTER (cost > 0 AND total >= cost)::INTEGER AS payback_day
FROM v GROUP BY 1, 2, 3, 4
"""

STAGE_DROPOFF_SQL = """
WITH b AS (SELECT * FROM stage_clear_log WHERE event_date < DATE '2026-05-01'),
t AS (SELECT user_id, max(stage_id) AS top FROM b GROUP BY 1),
p AS (SELECT t.*, NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = t.user_id AND b.stage_id = top AND clear_yn) AS stuck,
             coalesce((SELECT max(event_date) FROM daily_activity a WHERE a.user_id = t.user_id AND event_date < DATE '2026-05-01')
                      < DATE '2026-04-17', FALSE) AS gone FROM t)
SELECT s.stage_id, count(*) FILTER (top >= s.stage_id) AS reached, count(*) FILTER (top = s.stage_id) AS stopped,
       count(*) FILTER (top = s.stage_id AND stuck) AS stuck, count(*) FILTER (top = s.stage_id AND gone) AS left_game,
       count(*) FILTER (top = s.stage_id AND stuck AND gone) AS stuck_left,
       count(*) FILTER (top = s.stage_id AND gone) / count(*) FILTER (top >= s.stage_id) AS loss_rate
FROM (SELECT DISTINCT stage_id FROM b) s, p GROUP BY 1
"""
