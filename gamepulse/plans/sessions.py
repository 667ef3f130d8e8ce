"""Session and log jobs: sessionizing events, session figures, concurrency, the activity roll-up
and the late-arrival report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import sessions as ops
from gamepulse.plans import inputs
from gamepulse.schemas import EVENT_DAY
from gamepulse.sources.tables import read_table


def sessionize(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions cut from the timestamped ``events`` table at pauses of ``gap_minutes``."""
    events = read_table(spark, root, "events").distinct()
    return ops.sessionize(events, gap_minutes)


def session_stats_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: sessions, players, mean length, unclosed and midnight-crossing sessions."""
    return ops.session_stats_daily(
        inputs.table(spark, root, "session_log", None, ["session_id", "user_id", "login_time", "logout_time", "session_duration"])
    )


def session_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per day: closed sessions, quartiles of their length and the share of those over two hours."""
    sessions = inputs.table(spark, root, "session_log", None, ["login_time", "logout_time", "session_duration"])
    return ops.session_length_distribution(ops.session_length_sketches(sessions))


def measured_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """True daily peak and time-weighted average of concurrent sessions."""
    return ops.measured_concurrency(
        inputs.table(spark, root, "session_log", None, ["session_id", "login_time", "logout_time"])
    )


ACTIVITY_LOGS = {
    "session_log": ["session_id", "user_id", "login_time", "session_duration"],
    "stage_clear_log": ["battle_id", "user_id", "event_date", "clear_yn", "used_item_yn"],
    "gacha_history": ["user_id", "gacha_date", "result_grade"],
}


def largest_log(spark: SparkSession, root: str) -> int:
    """Rows of the largest log that the activity is rolled up from."""
    return max(read_table(spark, root, name).count() for name in ACTIVITY_LOGS)


def build_activity(spark: SparkSession, root: str, rows: int | None = None) -> DataFrame:
    """One activity row per player and day, rolled up from the session, battle and draw logs.

    The logs are dealt by player for their largest number of ``rows``, so a task's share stays the same
    however large they are."""
    rows = largest_log(spark, root) if rows is None else rows
    return ops.build_activity(*(inputs.table(spark, root, name, None, columns, ["user_id"], rows) for name, columns in ACTIVITY_LOGS.items()))


LATE_ROW_TABLES = ["daily_activity", "session_log", "gacha_history", "stage_clear_log", "purchases"]


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table and load day: rows loaded, late rows and the largest delay in days."""
    parts = [
        ops.late_rows(read_table(spark, root, name), name, F.expr(EVENT_DAY[name])) for name in LATE_ROW_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SESSIONIZE_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
t AS (SELECT DISTINCT user_id, ts FROM e),
o AS (SELECT user_id, ts,
             CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                    OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
      FROM t),
n AS (SELECT user_id, ts, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS sn FROM o)
SELECT e.user_id, n.sn::INTEGER AS session_number, min(e.ts) AS session_start, max(e.ts) AS session_end,
       count(*)::BIGINT AS event_count,
       greatest(floor(date_diff('microsecond', min(e.ts), max(e.ts)) / 60000000.0), 1)::BIGINT AS session_duration
FROM e JOIN n ON n.user_id = e.user_id AND n.ts = e.ts
GROUP BY 1, 2
"""

SESSION_STATS_DAILY_SQL = """
WITH s AS (SELECT DISTINCT * FROM session_log)
SELECT CAST(login_time AS DATE) AS day, count(*)::BIGINT AS sessions, count(DISTINCT user_id)::BIGINT AS players,
       avg(session_duration) AS avg_duration,
       count(*) FILTER (WHERE logout_time IS NULL)::BIGINT AS open_sessions,
       count(*) FILTER (WHERE CAST(logout_time AS DATE) > CAST(login_time AS DATE))::BIGINT AS cross_midnight
FROM s GROUP BY 1
"""

MEASURED_CONCURRENCY_SQL = """
WITH s AS (SELECT DISTINCT session_id, login_time AS a, logout_time AS z FROM session_log
           WHERE logout_time IS NOT NULL AND logout_time > login_time),
p AS (SELECT CAST(d AS DATE) AS day, greatest(a, d) AS a, least(z, d + INTERVAL 1 DAY) AS z
      FROM s, generate_series(date_trunc('day', a), date_trunc('day', z - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY) g(d)),
starts AS (SELECT DISTINCT day, a AS t FROM p),
c AS (SELECT st.day, st.t, count(*) AS n FROM starts st JOIN p ON p.day = st.day AND p.a <= st.t AND p.z > st.t
      GROUP BY 1, 2),
o AS (SELECT day, sum(date_diff('microsecond', a, z)) / 86400000000.0 AS acu FROM p GROUP BY 1)
SELECT c.day, max(n)::BIGINT AS pcu, o.acu FROM c JOIN o USING (day) GROUP BY c.day, o.acu
"""

LATE_ROW_REPORT_SQL = """
SELECT 'daily_activity' AS table_name, ingest_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE event_date < ingest_date)::BIGINT AS late_rows,
       coalesce(max(ingest_date - event_date) FILTER (WHERE event_date < ingest_date), 0)::INTEGER AS max_days_late
FROM daily_activity GROUP BY 2
UNION ALL
SELECT 'session_log', ingest_date, count(*), count(*) FILTER (WHERE CAST(login_time AS DATE) < ingest_date),
       coalesce(max(ingest_date - CAST(login_time AS DATE)) FILTER (WHERE CAST(login_time AS DATE) < ingest_date), 0)
FROM session_log GROUP BY 2
UNION ALL
SELECT 'gacha_history', ingest_date, count(*), count(*) FILTER (WHERE gacha_date < ingest_date),
       coalesce(max(ingest_date - gacha_date) FILTER (WHERE gacha_date < ingest_date), 0)
FROM gacha_history GROUP BY 2
UNION ALL
SELECT 'stage_clear_log', ingest_date, count(*), count(*) FILTER (WHERE event_date < ingest_date),
       coalesce(max(ingest_date - event_date) FILTER (WHERE event_date < ingest_date), 0)
FROM stage_clear_log GROUP BY 2
UNION ALL
SELECT 'purchases', ingest_date, count(*), count(*) FILTER (WHERE purchase_date < ingest_date),
       coalesce(max(ingest_date - purchase_date) FILTER (WHERE purchase_date < ingest_date), 0)
FROM purchases GROUP BY 2
"""

BUILD_ACTIVITY_SQL = """
WITH s AS (SELECT DISTINCT ON (session_id) * FROM session_log),
b AS (SELECT DISTINCT ON (battle_id) * FROM stage_clear_log),
u AS (
  SELECT user_id, CAST(login_time AS DATE) AS d, 1 AS ns, coalesce(session_duration, 0) AS m, 0 AS c, 0 AS i, 0 AS g, NULL::INTEGER AS r FROM s
  UNION ALL
  SELECT user_id, event_date, 0, 0, CASE WHEN clear_yn THEN 1 ELSE 0 END, CASE WHEN used_item_yn THEN 1 ELSE 0 END, 0, NULL FROM b
  UNION ALL
  SELECT user_id, gacha_date, 0, 0, 0, 0, 1,
         CASE upper(trim(result_grade)) WHEN 'N' THEN 1 WHEN 'R' THEN 2 WHEN 'SR' THEN 3 WHEN 'SSR' THEN 4 END
  FROM gacha_history)
SELECT user_id, d AS event_date, sum(ns) > 0 AS login_yn, sum(m)::BIGINT AS playtime_minutes, NULL::BIGINT AS level,
       sum(c) > 0 AS stage_clear_yn,
       CASE max(r) WHEN 1 THEN 'N' WHEN 2 THEN 'R' WHEN 3 THEN 'SR' WHEN 4 THEN 'SSR' END AS gacha_result,
       sum(g)::BIGINT AS gacha_try_count, sum(i)::BIGINT AS item_use_count, sum(ns)::BIGINT AS session_count
FROM u GROUP BY 1, 2
"""
