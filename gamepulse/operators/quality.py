"""Validation of the raw daily logs: declared domains, quarantine reasons and copy detection.

Each rule is a column expression that is true for a broken row; the first broken rule names the
quarantine reason. Coded values are repaired (trimmed, case-normalised) before the domain check,
and the repaired values are what a valid row carries forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.expr import lower_code, upper_code
from gamepulse.schemas import COPY_KEYS, EVENT_DAY, GACHA_TYPES, GRADES, ITEM_CATEGORIES, PRICE_POINTS

# Columns that must never be null in each raw table.
REQUIRED = {
    "daily_activity": ["event_date", "gacha_try_count", "ingest_date", "item_use_count", "login_yn", "session_count",
                       "stage_clear_yn", "user_id"],
    "session_log": ["ingest_date", "login_time", "session_id", "user_id"],
    "gacha_history": ["gacha_date", "gacha_type", "ingest_date", "result_grade", "user_id"],
    "stage_clear_log": ["attempt_count", "battle_id", "clear_yn", "event_date", "ingest_date", "stage_id", "used_item_yn",
                        "user_id"],
    "purchases": ["ingest_date", "purchase_amount", "purchase_date", "purchase_id", "user_id"],
    "marketing_events": ["ad_cost", "campaign_date", "click_yn", "conversion_yn", "impression_yn", "user_id"],
}

# Load day of each table: the day its rows are delivered.
LOAD_DAY = {
    "daily_activity": "ingest_date",
    "session_log": "ingest_date",
    "gacha_history": "ingest_date",
    "stage_clear_log": "ingest_date",
    "purchases": "ingest_date",
    "marketing_events": "campaign_date",
}


def repaired(df: DataFrame, table: str) -> DataFrame:
    """Trim and case-normalise the coded columns of ``table``."""
    fixes = {
        "daily_activity": {"gacha_result": upper_code},
        "gacha_history": {"gacha_type": lower_code, "result_grade": upper_code},
        "purchases": {"item_category": lower_code},
        "players": {"country": upper_code, "device_type": lower_code, "acquisition_channel": lower_code,
                    "ab_group": upper_code},
        "party_composition_log": {"synergy_type": lower_code},
    }.get(table, {})
    for c, fn in fixes.items():
        df = df.withColumn(c, fn(c))
    return df


def _outside(c: str, lo, hi) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).between(lo, hi)


def _not_in(c: str, values) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(list(values))


def domain_rules(table: str) -> list[tuple[str, Column]]:
    """(reason, broken) pairs of value-domain rules, applied to repaired rows."""
    rules = {
        "daily_activity": [
            ("login_yn not true", ~F.col("login_yn")),
            ("playtime_minutes out of range", _outside("playtime_minutes", 1, 300)),
            ("level out of range", _outside("level", 1, 200)),
            ("gacha_result unknown", _not_in("gacha_result", GRADES)),
            ("gacha_try_count out of range", _outside("gacha_try_count", 0, 20)),
            ("session_count out of range", _outside("session_count", 1, 8)),
        ],
        "session_log": [
            ("session_duration out of range", _outside("session_duration", 1, 240)),
        ],
        "gacha_history": [
            ("gacha_type unknown", _not_in("gacha_type", GACHA_TYPES)),
            ("result_grade unknown", _not_in("result_grade", GRADES)),
            ("cost_amount unknown", _not_in("cost_amount", [100, 200, 300])),
        ],
        "stage_clear_log": [
            ("stage_id out of range", _outside("stage_id", 1, 200)),
        ],
        "purchases": [
            ("purchase_amount unknown", _not_in("purchase_amount", PRICE_POINTS)),
            ("item_category unknown", _not_in("item_category", ITEM_CATEGORIES)),
        ],
        "marketing_events": [
            ("impression_yn not true", ~F.col("impression_yn")),
            ("reward_amount unknown", _not_in("reward_amount", [1000.0, 1500.0])),
            ("ad_cost out of range", _outside("ad_cost", 0.01, 0.05)),
            ("ad_revenue out of range", _outside("ad_revenue", 500, 5000) & (F.col("ad_revenue") != 0)),
        ],
    }
    return rules.get(table, [])


def classify(df: DataFrame, table: str) -> DataFrame:
    """Add ``load_date`` and ``reason`` (null for a valid row) to the repaired rows of ``table``."""
    fixed = repaired(df, table).withColumn("load_date", F.col(LOAD_DAY[table]))
    checks = [(f"missing {c}", F.col(c).isNull()) for c in REQUIRED[table]]
    checks.append(("event date after load day", F.expr(EVENT_DAY[table]) > F.col("load_date")))
    checks.extend(domain_rules(table))
    reason = F.coalesce(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return fixed.withColumn("reason", reason)


def ingest_counts(classified: DataFrame, table: str, original_columns: list[str]) -> DataFrame:
    """Per load day: rows read, valid, quarantined and dropped as copies.

    Rows are grouped by their content (or by ``purchase_id`` for payments); every valid group
    keeps one row and drops the rest as copies. Draws are never copies of each other.
    """
    if table == "gacha_history":
        per_group = classified.select("load_date", "reason", F.lit(1).alias("n"))
    else:
        keys = ["purchase_id"] if table == "purchases" else original_columns
        per_group = classified.groupBy("load_date", *[k for k in keys if k != "load_date"]).agg(
            F.count(F.lit(1)).alias("n"), F.max("reason").alias("reason")
        )
    valid = F.col("reason").isNull()
    return per_group.groupBy("load_date").agg(
        F.sum("n").cast("long").alias("rows_read"),
        F.sum(F.when(valid, 1).otherwise(0)).cast("long").alias("rows_valid"),
        F.sum(F.when(~valid, F.col("n")).otherwise(0)).cast("long").alias("rows_quarantined"),
        F.sum(F.when(valid, F.col("n") - 1).otherwise(0)).cast("long").alias("duplicates_dropped"),
    ).select(F.lit(table).alias("table_name"), "load_date", "rows_read", "rows_valid", "rows_quarantined",
             "duplicates_dropped")


def valid_rows(classified: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Valid rows, one per record (copies dropped), with repaired coded values."""
    ok = classified.where(F.col("reason").isNull()).select(*columns)
    keys = COPY_KEYS.get(table)
    if table == "gacha_history" or keys is None:
        return ok
    return ok.dropDuplicates(["purchase_id"]) if table == "purchases" else ok.distinct()

