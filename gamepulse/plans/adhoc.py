"""Ad hoc, read-only SQL over the published analytic tables, capped at a number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.operators import players as player_ops
from gamepulse.plans import inputs, kpi, players, scores

EXAMPLE_QUESTION = """
SELECT date_format(p.purchase_date, 'yyyy-MM') AS month, lower(trim(p.item_category)) AS category,
       count(*) AS purchases, sum(p.purchase_amount) AS revenue, count(DISTINCT p.user_id) AS payers,
       count(DISTINCT a.user_id) AS payers_active_that_day
FROM purchases p LEFT JOIN activity a ON a.user_id = p.user_id AND a.event_date = p.purchase_date
GROUP BY 1, 2 ORDER BY month, category
"""


WEEKLY_REPORT = """
WITH kpi AS (
  SELECT date_trunc('WEEK', metric_date)::date AS week_start, avg(DAU) AS avg_dau, sum(DNU) AS new_players, sum(total_revenue) AS revenue
  FROM daily_game_metrics GROUP BY 1),
pay AS (
  SELECT date_trunc('WEEK', purchase_date)::date AS week_start, count(DISTINCT user_id) AS payers, count_if(is_first_purchase) AS first_payers
  FROM purchases GROUP BY 1),
campaign AS (
  SELECT date_trunc('WEEK', campaign_date)::date AS week_start, count(*) AS impressions, count_if(conversion_yn) AS conversions,
         sum(ad_revenue) AS ad_revenue
  FROM marketing_events GROUP BY 1),
risk AS (
  SELECT date_trunc('WEEK', snapshot_date)::date AS week_start, count(DISTINCT user_id) AS active_players,
         count(DISTINCT CASE WHEN churn_risk_score >= 0.7 THEN user_id END) AS high_risk_players
  FROM user_daily_snapshot GROUP BY 1)
SELECT week_start, avg_dau, new_players, revenue, coalesce(payers, 0) AS payers, coalesce(first_payers, 0) AS first_payers,
       coalesce(impressions, 0) AS impressions, coalesce(conversions, 0) AS conversions, coalesce(ad_revenue, 0D) AS ad_revenue,
       coalesce(active_players, 0) AS active_players, coalesce(high_risk_players, 0) AS high_risk_players
FROM kpi LEFT JOIN pay USING (week_start) LEFT JOIN campaign USING (week_start) LEFT JOIN risk USING (week_start)
"""


def register_views(spark: SparkSession, root: str, as_of=None) -> list[str]:
    """Expose the analytic tables (one row per record, before ``as_of`` if given) as temporary views."""
    until = as_of or players.AS_OF
    views = {
        "activity": inputs.activity(spark, root, as_of),
        "purchases": player_ops.purchase_sequence(inputs.payments(spark, root, as_of)),
        "marketing_events": inputs.impressions(spark, root, as_of),
        "user_daily_snapshot": scores.scored_snapshot(spark, root, until),
        "daily_game_metrics": kpi.daily_game_metrics(spark, root, until),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql(spark: SparkSession, sql: str, max_rows: int = 500) -> DataFrame:
    """Run one read-only query and return at most ``max_rows`` rows.

    The text is parsed as a subquery, where statements that change data or the catalog do not
    parse, so only queries get through.
    """
    text = sql.strip().rstrip(";")
    # the line end closes a trailing comment; a second statement does not parse in brackets
    return spark.sql(f"SELECT * FROM ({text}\n) AS ad_hoc").limit(max_rows)


def ad_hoc_sql(spark: SparkSession, root: str, sql: str = EXAMPLE_QUESTION, max_rows: int = 500) -> DataFrame:
    """Answer a caller's question (by default: monthly revenue per category with active payers)."""
    register_views(spark, root)
    return run_sql(spark, sql, max_rows)


def weekly_report(spark: SparkSession, root: str, as_of=players.AS_OF) -> DataFrame:
    """Activity, revenue, campaign and churn risk of each week, asked of all five analytic tables."""
    register_views(spark, root, as_of)
    return run_sql(spark, WEEKLY_REPORT, max_rows=100_000)  # a row per week
