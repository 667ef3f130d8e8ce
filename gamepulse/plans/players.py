"""Player-history jobs: snapshots, purchase numbering, lifecycles, streaks and eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.expr import days_idle_score
from gamepulse.operators import players as ops
from gamepulse.plans import inputs
from gamepulse.schemas import TABLES
from gamepulse.session import fresh_dir
from gamepulse.sources import store

AS_OF = "2026-05-01"

SNAPSHOT_INPUT = ["user_id", "event_date", "level", "playtime_minutes", "gacha_try_count"]
PAYMENT_INPUT = ["purchase_id", "user_id", "purchase_date", "purchase_amount"]


def user_daily_snapshot(spark: SparkSession, root: str, as_of=AS_OF, compat: bool = False) -> DataFrame:
    """Cumulative per-player snapshot on every active day: level, running playtime, draws, spend."""
    act = inputs.player_days(spark, root, as_of, SNAPSHOT_INPUT)
    pur = inputs.payments(spark, root, as_of, PAYMENT_INPUT)
    return ops.user_daily_snapshot(act, pur, compat)


def purchase_sequence(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    """All purchases, numbered per player over their whole history with a running amount."""
    return ops.purchase_sequence(inputs.payments(spark, root), compat)


def latest_snapshot(spark: SparkSession, root: str, as_of=AS_OF, per_user: bool = False) -> DataFrame:
    """Snapshot rows of the table-wide last day, or each player's latest row."""
    latest = ops.last_snapshots(inputs.player_days(spark, root, as_of, SNAPSHOT_INPUT), inputs.payments(spark, root, as_of, PAYMENT_INPUT))
    return latest if per_user else ops.latest_snapshot(latest)


def scored_latest(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Each player's latest snapshot with a transparent stand-in churn score (days idle / 100,
    at most 1), for the risk views when no trained model has scored the players yet."""
    latest = latest_snapshot(spark, root, as_of, per_user=True)
    return latest.withColumn("churn_risk_score", days_idle_score("snapshot_date", F.lit(as_of).cast("date")))


def user_lifecycle(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """First and last activity day and active-day count per player."""
    return ops.user_lifecycle(inputs.activity(spark, root, as_of, ["user_id", "event_date"]))


def update_last_login(spark: SparkSession, root: str, as_of=AS_OF, work: str | None = None) -> DataFrame:
    """Move ``last_login_date`` forward to the latest real activity and return the stored players table.

    The table in ``work`` is the starting point if there is one, else that under ``root``. The result
    becomes its next version, so the files that are read are never overwritten."""
    path = f"{work or fresh_dir(spark, 'players')}/players"
    act = inputs.activity(spark, root, as_of, ["user_id", "event_date"])
    people = store.read_current(spark, path, TABLES["players"]) or inputs.players(spark, root)
    store.replace_table(ops.update_last_login(people, act, as_of), path)
    return store.read_current(spark, path, TABLES["players"])


def login_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive login days ending on each active day of each player."""
    return ops.login_streaks(inputs.activity(spark, root, None, ["user_id", "event_date"]))


def eligible_player_days(
    spark: SparkSession, root: str, start="2025-07-01", end="2026-04-30", payers_only: bool = False
) -> DataFrame:
    """Player-days on which each player was signed up and not past their recorded last login."""
    players = inputs.players(spark, root, ["user_id", "signup_date", "last_login_date"])
    payers = inputs.payments(spark, root, None, ["user_id"]) if payers_only else None
    return ops.eligible_users(players, start, end, payers)


_ACT = "(SELECT DISTINCT * FROM daily_activity WHERE event_date < DATE '2026-05-01')"
_PUR = "(SELECT DISTINCT * FROM purchases WHERE purchase_date < DATE '2026-05-01')"

USER_DAILY_SNAPSHOT_SQL = f"""
WITH ud AS (
  SELECT user_id, event_date AS d, max(level) AS lvl,
         sum(coalesce(playtime_minutes, 0)) AS p, sum(coalesce(gacha_try_count, 0)) AS g
  FROM {_ACT} a GROUP BY 1, 2)
SELECT u.user_id, u.d AS snapshot_date, u.lvl AS level,
       sum(p) OVER (PARTITION BY user_id ORDER BY d)::BIGINT AS total_playtime,
       sum(g) OVER (PARTITION BY user_id ORDER BY d)::BIGINT AS total_gacha,
       coalesce((SELECT sum(purchase_amount) FROM {_PUR} x
                 WHERE x.user_id = u.user_id AND x.purchase_date <= u.d), 0)::DOUBLE AS total_spent,
       u.d AS last_login_date, NULL::DOUBLE AS churn_risk_score
FROM ud u
"""

PURCHASE_SEQUENCE_SQL = """
SELECT *,
  row_number() OVER (PARTITION BY user_id ORDER BY purchase_date, purchase_id)::BIGINT AS payment_count,
  row_number() OVER (PARTITION BY user_id ORDER BY purchase_date, purchase_id) = 1 AS is_first_purchase,
  sum(purchase_amount) OVER (PARTITION BY user_id ORDER BY purchase_date, purchase_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_amount
FROM (SELECT DISTINCT * FROM purchases) p
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT * FROM ({USER_DAILY_SNAPSHOT_SQL}) s
WHERE snapshot_date = (SELECT max(event_date) FROM {_ACT} a)
"""

USER_LIFECYCLE_SQL = f"""
SELECT user_id, min(event_date) AS first_login_date, max(event_date) AS last_login_date,
       count(DISTINCT event_date)::BIGINT AS active_days
FROM {_ACT} a GROUP BY 1
"""

UPDATE_LAST_LOGIN_SQL = f"""
SELECT p.user_id, p.signup_date, p.first_login_date,
       CASE WHEN l.m IS NULL THEN p.last_login_date
            WHEN p.last_login_date IS NULL OR l.m > p.last_login_date THEN l.m
            ELSE p.last_login_date END AS last_login_date,
       p.country, p.device_type, p.acquisition_channel, p.acquisition_cost, p.ab_group
FROM players p LEFT JOIN (SELECT user_id, max(event_date) AS m FROM {_ACT} a GROUP BY 1) l USING (user_id)
"""

LOGIN_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, event_date FROM daily_activity),
i AS (SELECT *, event_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_date) AS INTEGER) AS island FROM d)
SELECT user_id, event_date,
       row_number() OVER (PARTITION BY user_id, island ORDER BY event_date)::BIGINT AS consecutive_login_days
FROM i
"""

ELIGIBLE_PLAYER_DAYS_SQL = """
SELECT p.user_id, CAST(g.d AS DATE) AS day
FROM players p,
     generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-04-30', INTERVAL 1 DAY) g(d)
WHERE CAST(g.d AS DATE) BETWEEN p.signup_date AND p.last_login_date
"""
