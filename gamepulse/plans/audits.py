"""Audit jobs: draws against their advertised odds, and stored activity against the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.operators import audits as ops
from gamepulse.plans import gacha, inputs, sessions


def gacha_odds_audit(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Whether the draws of each type and month kept to their advertised odds."""
    return ops.gacha_odds_audit(gacha.draws(spark, root, ["gacha_type", "gacha_date", "result_grade"]), alpha)


def activity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Days on which the stored activity disagrees with the raw logs and may need ``repair_days``."""
    rows = sessions.largest_log(spark, root)
    return ops.activity_audit(inputs.player_days(spark, root, rows=rows), sessions.build_activity(spark, root, rows))


ACTIVITY_AUDIT_SQL = f"""
WITH s AS (SELECT DISTINCT ON (event_date, user_id) * FROM daily_activity), d AS ({sessions.BUILD_ACTIVITY_SQL}),
p AS (SELECT coalesce(s.event_date, d.event_date) AS event_date, s.user_id IS NOT NULL AS stored, d.user_id IS NOT NULL AS logged,
             stored AND logged AS paired,
             s.playtime_minutes IS DISTINCT FROM d.playtime_minutes AS t, s.session_count IS DISTINCT FROM d.session_count AS n,
             s.stage_clear_yn IS DISTINCT FROM d.stage_clear_yn AS c, s.item_use_count IS DISTINCT FROM d.item_use_count AS i,
             s.gacha_try_count IS DISTINCT FROM d.gacha_try_count AS g,
             coalesce(s.playtime_minutes, 0) - coalesce(d.playtime_minutes, 0) AS gap
      FROM s FULL JOIN d ON s.user_id = d.user_id AND s.event_date = d.event_date)
SELECT event_date, count(*) FILTER (paired) AS matched, count(*) FILTER (NOT logged) AS stored_only, count(*) FILTER (NOT stored) AS logged_only,
       count(*) FILTER (paired AND t) AS playtime_differs, count(*) FILTER (paired AND n) AS sessions_differ,
       count(*) FILTER (paired AND c) AS clear_differs, count(*) FILTER (paired AND i) AS items_differ,
       count(*) FILTER (paired AND g) AS draws_differ, sum(gap)::BIGINT AS playtime_gap
FROM p GROUP BY 1
"""
