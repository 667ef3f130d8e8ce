"""Draw (gacha) jobs: inventories, banners, grade rates, spend and unit popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import gacha as ops
from gamepulse.operators.kpi import DATA_START
from gamepulse.plans import inputs
from gamepulse.session import fresh_dir
from gamepulse.sources import store
from gamepulse.sources.tables import read_table


def draws(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "gacha_history", columns)


def build_inventory(spark: SparkSession, root: str, end="2026-04-30") -> DataFrame:
    """Each unit a player owns and the day it was first drawn, from all draws up to ``end``."""
    return ops.build_inventory(draws(spark, root, ["user_id", "gacha_date", "result_unit_id"]), end)


def new_acquisitions(spark: SparkSession, root: str, day="2026-04-30") -> DataFrame:
    """Units drawn on ``day`` that the player did not own from earlier days."""
    d = draws(spark, root, ["user_id", "gacha_date", "result_unit_id"])
    owned = ops.build_inventory(d, ops.day_before(day))
    return ops.new_acquisitions(d, owned, day)


def merge_inventory(spark: SparkSession, root: str, start="2026-04-01", end="2026-04-30", work: str | None = None) -> DataFrame:
    """Incremental inventory update over ``start..end``.

    The inventory up to the day before ``start`` is stored as a versioned table; the merge reads
    that version and writes the next one, so it never overwrites the files it is reading.
    Returns the new version as read back from storage.
    """
    d = draws(spark, root, ["user_id", "gacha_date", "result_unit_id"])
    path = work or fresh_dir(spark, "inventory")
    if store.current_version(spark, path) is None:
        store.replace_table(ops.build_inventory(d, ops.day_before(start)), path)
    current = store.read_current(spark, path)
    store.replace_table(ops.merge_inventory(current, d, start, end), path)
    return store.read_current(spark, path)


def banner_days(spark: SparkSession, root: str) -> DataFrame:
    """Each banner expanded to the calendar days it runs."""
    return ops.banner_days(read_table(spark, root, "gacha_event_log"))


def banner_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per banner: event draws during it, distinct players and featured-unit draws."""
    return ops.banner_totals(
        read_table(spark, root, "gacha_event_log"),
        draws(spark, root, ["user_id", "gacha_date", "gacha_type", "result_unit_id"]),
    )


def banner_uplift(spark: SparkSession, root: str, as_of="2026-05-01") -> DataFrame:
    """Draws, spend and revenue of each banner's days against the 14 days before it, per draw type."""
    return ops.banner_uplift(
        read_table(spark, root, "gacha_event_log"), draws(spark, root, ["gacha_date", "gacha_type", "cost_amount"]),
        inputs.payments(spark, root, as_of), DATA_START, as_of)


def gacha_grade_rates(spark: SparkSession, root: str) -> DataFrame:
    """Observed grade rates per draw type."""
    return ops.grade_rates(draws(spark, root, ["gacha_type", "result_grade"]))


def gacha_spend_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Draws and currency spent per player and month."""
    return ops.spend_monthly(draws(spark, root, ["user_id", "gacha_date", "cost_amount", "result_grade"]))


def collection_completion(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue completion per player, overall and for SSR units."""
    return ops.collection_completion(
        draws(spark, root, ["user_id", "result_unit_id"]), read_table(spark, root, "unit_stats")
    )


def top_drawn_units(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most drawn units with their names and grades."""
    return ops.top_drawn_units(draws(spark, root, ["user_id", "result_unit_id"]), read_table(spark, root, "unit_stats"), k)


def draws_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily draws per type with players, spend and the busiest player's share."""
    return ops.draws_per_day(draws(spark, root, ["user_id", "gacha_date", "gacha_type", "cost_amount"]))


def approx_unit_reach(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact draws and approximate distinct players (HyperLogLog++) for every drawn unit."""
    out = ops.unit_draws(draws(spark, root, ["user_id", "result_unit_id"]), rsd)
    return out.select("result_unit_id", "draws", F.col("players").cast("double").alias("approx_players"))


BUILD_INVENTORY_SQL = """
SELECT user_id, result_unit_id AS unit_id, min(gacha_date) AS acquired_date
FROM gacha_history WHERE gacha_date <= DATE '2026-04-30' AND result_unit_id IS NOT NULL
GROUP BY 1, 2
"""

NEW_ACQUISITIONS_SQL = """
SELECT DISTINCT user_id, result_unit_id AS unit_id, DATE '2026-04-30' AS acquired_date
FROM gacha_history g
WHERE gacha_date = DATE '2026-04-30' AND result_unit_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM gacha_history o WHERE o.user_id = g.user_id
                  AND o.result_unit_id = g.result_unit_id AND o.gacha_date < DATE '2026-04-30')
"""

MERGE_INVENTORY_SQL = BUILD_INVENTORY_SQL

BANNER_DAYS_SQL = """
SELECT event_id, CAST(d AS DATE) AS day, unit_id
FROM gacha_event_log, generate_series(CAST(event_start_date AS TIMESTAMP), CAST(event_end_date AS TIMESTAMP), INTERVAL 1 DAY) t(d)
WHERE event_start_date <= event_end_date
"""

BANNER_TOTALS_SQL = """
SELECT b.event_id, b.unit_id, b.event_start_date, b.event_end_date,
       count(g.user_id)::BIGINT AS total_gacha_count,
       count(DISTINCT g.user_id)::BIGINT AS unique_user_count,
       count(g.user_id) FILTER (WHERE g.result_unit_id = b.unit_id)::BIGINT AS featured_draws
FROM gacha_event_log b LEFT JOIN gacha_history g
  ON lower(trim(g.gacha_type)) = 'event' AND g.gacha_date BETWEEN b.event_start_date AND b.event_end_date
GROUP BY 1, 2, 3, 4
"""

GACHA_GRADE_RATES_SQL = """
WITH c AS (SELECT lower(trim(gacha_type)) AS gacha_type, upper(trim(result_grade)) AS result_grade, count(*) AS draws
           FROM gacha_history GROUP BY 1, 2)
SELECT gacha_type, result_grade, draws::BIGINT AS draws, draws / sum(draws) OVER (PARTITION BY gacha_type) AS rate FROM c
"""

GACHA_SPEND_MONTHLY_SQL = """
SELECT user_id, strftime(gacha_date, '%Y-%m') AS month, count(*)::BIGINT AS draws,
       sum(cost_amount)::BIGINT AS spend,
       count(*) FILTER (WHERE cost_amount IS NULL)::BIGINT AS draws_missing_cost,
       count(*) FILTER (WHERE upper(trim(result_grade)) = 'SSR')::BIGINT AS ssr_draws
FROM gacha_history GROUP BY 1, 2
"""

COLLECTION_COMPLETION_SQL = """
WITH o AS (SELECT DISTINCT g.user_id, g.result_unit_id AS unit_id, upper(trim(u.unit_grade)) = 'SSR' AS ssr
           FROM gacha_history g JOIN unit_stats u ON u.unit_id = g.result_unit_id)
SELECT user_id, count(*)::BIGINT AS owned_units, count(*) FILTER (WHERE ssr)::BIGINT AS owned_ssr,
       count(*) / (SELECT count(*) FROM unit_stats) AS completion
FROM o GROUP BY 1
"""

TOP_DRAWN_UNITS_SQL = """
WITH c AS (SELECT result_unit_id AS unit_id, count(*) AS draws, count(DISTINCT user_id) AS players
           FROM gacha_history WHERE result_unit_id IS NOT NULL GROUP BY 1
           ORDER BY draws DESC, unit_id LIMIT 10)
SELECT row_number() OVER (ORDER BY draws DESC, c.unit_id)::INTEGER AS draw_rank, c.unit_id,
       trim(u.unit_name) AS unit_name, u.unit_grade, draws::BIGINT AS draws, players::BIGINT AS players
FROM c LEFT JOIN unit_stats u ON u.unit_id = c.unit_id
"""

DRAWS_PER_DAY_SQL = """
WITH p AS (SELECT gacha_date, lower(trim(gacha_type)) AS gacha_type, user_id, count(*) AS n, sum(cost_amount) AS s
           FROM gacha_history GROUP BY 1, 2, 3)
SELECT gacha_date, gacha_type, sum(n)::BIGINT AS draws, count(*)::BIGINT AS players, sum(s)::BIGINT AS spend,
       max(n) / sum(n) AS top_player_share
FROM p GROUP BY 1, 2
"""

BANNER_UPLIFT_SQL = """
WITH b AS (SELECT event_id, greatest(event_start_date, DATE '2025-07-01') AS s, least(event_end_date, DATE '2026-04-30') AS e,
                  greatest(event_start_date - 14, DATE '2025-07-01') AS bs, least(event_start_date - 1, DATE '2026-04-30') AS be
           FROM gacha_event_log),
d AS (SELECT b.*, e - s + 1 AS days, greatest(be - bs + 1, 0) AS base_days FROM b WHERE s <= e),
p AS (SELECT DISTINCT ON (purchase_id) purchase_date, purchase_amount FROM purchases),
r AS (SELECT event_id, coalesce(sum(purchase_amount) FILTER (purchase_date BETWEEN s AND e), 0) AS revenue,
             coalesce(sum(purchase_amount) FILTER (purchase_date BETWEEN bs AND be), 0) AS base_revenue FROM d, p GROUP BY 1),
g AS (SELECT event_id, lower(trim(gacha_type)) AS gacha_type, days, base_days,
             count(*) FILTER (gacha_date BETWEEN s AND e) AS draws, count(*) FILTER (gacha_date BETWEEN bs AND be) AS base_draws,
             coalesce(sum(cost_amount) FILTER (gacha_date BETWEEN s AND e), 0)::BIGINT AS spend,
             coalesce(sum(cost_amount) FILTER (gacha_date BETWEEN bs AND be), 0)::BIGINT AS base_spend
      FROM d JOIN gacha_history ON gacha_date BETWEEN s AND e OR gacha_date BETWEEN bs AND be GROUP BY 1, 2, 3, 4)
SELECT event_id, gacha_type, days::INTEGER AS days, base_days::INTEGER AS base_days, draws, base_draws, spend, base_spend, revenue, base_revenue,
       CASE WHEN base_draws > 0 THEN (draws / days) / (base_draws / base_days) - 1 END AS draw_uplift,
       CASE WHEN base_spend <> 0 THEN (spend / days) / (base_spend / base_days) - 1 END AS spend_uplift,
       CASE WHEN base_revenue <> 0 THEN (revenue / days) / (base_revenue / base_days) - 1 END AS revenue_uplift
FROM g JOIN r USING (event_id)
"""
