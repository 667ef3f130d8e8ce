"""Declared schemas of the raw tables, their copy keys, and the coded value domains."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, D, L, B, F, TS = StringType(), DateType(), LongType(), BooleanType(), DoubleType(), TimestampNTZType()

TABLES: dict[str, StructType] = {
    "players": _schema(
        ("user_id", S), ("signup_date", D), ("first_login_date", D), ("last_login_date", D),
        ("country", S), ("device_type", S), ("acquisition_channel", S),
        ("acquisition_cost", F), ("ab_group", S),
    ),
    "daily_activity": _schema(
        ("user_id", S), ("event_date", D), ("login_yn", B), ("playtime_minutes", L), ("level", L),
        ("stage_clear_yn", B), ("gacha_result", S), ("gacha_try_count", L),
        ("item_use_count", L), ("session_count", L), ("ingest_date", D),
    ),
    "session_log": _schema(
        ("session_id", S), ("user_id", S), ("login_time", TS), ("logout_time", TS),
        ("session_duration", L), ("ingest_date", D),
    ),
    "gacha_history": _schema(
        ("user_id", S), ("gacha_date", D), ("gacha_type", S), ("result_grade", S),
        ("result_unit_id", L), ("cost_amount", L), ("ingest_date", D),
    ),
    "stage_clear_log": _schema(
        ("battle_id", L), ("user_id", S), ("stage_id", L), ("attempt_count", L), ("clear_yn", B),
        ("clear_time_sec", L), ("used_item_yn", B), ("event_date", D), ("ingest_date", D),
    ),
    "stage_unit_log": _schema(
        ("battle_id", L), ("user_id", S), ("stage_id", L), ("unit_id", L), ("pilot_id", L),
        ("slot_position", L), ("clear_yn", B), ("event_date", D),
    ),
    "party_composition_log": _schema(
        ("battle_id", L), ("user_id", S), ("stage_id", L), ("unit_ids", S), ("synergy_type", S),
        ("clear_yn", B), ("event_date", D),
    ),
    "purchases": _schema(
        ("purchase_id", L), ("user_id", S), ("purchase_date", D), ("purchase_amount", F),
        ("item_category", S), ("ingest_date", D),
    ),
    "marketing_events": _schema(
        ("user_id", S), ("campaign_date", D), ("impression_yn", B), ("click_yn", B),
        ("conversion_yn", B), ("reward_amount", F), ("ad_cost", F), ("ad_revenue", F),
    ),
    "churn_score_log": _schema(("user_id", S), ("score_date", D), ("churn_risk_score", F)),
    "unit_stats": _schema(
        ("unit_id", L), ("unit_name", S), ("unit_grade", S), ("unit_type", S), ("unit_series", S),
        ("strong_stage_type", S),
    ),
    "pilot_unit_synergy": _schema(
        ("pilot_id", L), ("unit_id", L), ("synergy_grade", S), ("bonus_rate", F),
    ),
    "gacha_event_log": _schema(
        ("event_id", L), ("unit_id", L), ("event_start_date", D), ("event_end_date", D),
    ),
    "events": _schema(
        ("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", F), ("props", S),
    ),
}

# Columns that identify a delivered row: rows equal in these columns are copies of one record.
# gacha_history has none, since identical draws are separate draws.
COPY_KEYS: dict[str, list[str] | None] = {
    "daily_activity": ["user_id", "event_date"],
    "session_log": ["session_id"],
    "gacha_history": None,
    "stage_clear_log": ["battle_id"],
    "stage_unit_log": ["battle_id", "slot_position"],
    "party_composition_log": ["battle_id"],
    "purchases": ["purchase_id"],
    "marketing_events": ["user_id", "campaign_date"],
    "churn_score_log": ["user_id", "score_date"],
}

# Day on which each daily table's record happened (the event date), as a SQL expression.
EVENT_DAY: dict[str, str] = {
    "daily_activity": "event_date",
    "session_log": "to_date(login_time)",
    "gacha_history": "gacha_date",
    "stage_clear_log": "event_date",
    "stage_unit_log": "event_date",
    "party_composition_log": "event_date",
    "purchases": "purchase_date",
    "marketing_events": "campaign_date",
    "churn_score_log": "score_date",
}

DAILY_TABLES = [
    "daily_activity", "session_log", "gacha_history", "stage_clear_log", "stage_unit_log",
    "party_composition_log", "purchases", "marketing_events",
]
DIMENSION_TABLES = ["players", "unit_stats", "pilot_unit_synergy", "gacha_event_log"]

# Coded value domains of the game tables.
GRADES = ["N", "R", "SR", "SSR"]
GACHA_TYPES = ["normal", "premium", "event"]
ITEM_CATEGORIES = ["gacha", "costume", "stamina", "package"]
PRICE_POINTS = [990.0, 1900.0, 4900.0, 9900.0, 29900.0, 49900.0, 99900.0]
ARM_B_REWARD = 1500.0
