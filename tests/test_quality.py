"""Every rule of the raw-log validation rejects the row that breaks it. All rows are made up for the test."""

import datetime as dt

import pytest

from gamepulse.operators import quality
from gamepulse.schemas import TABLES

DAY, NEXT = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
NOON, ONE = dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 13)
VALID = {
    "daily_activity": dict(user_id="u", event_date=DAY, login_yn=True, playtime_minutes=5, level=3, stage_clear_yn=True,
                           gacha_result=" ssr", gacha_try_count=1, item_use_count=0, session_count=1, ingest_date=DAY),
    "session_log": dict(session_id="s", user_id="u", login_time=NOON, logout_time=ONE, session_duration=60, ingest_date=DAY),
    "gacha_history": dict(user_id="u", gacha_date=DAY, gacha_type="normal", result_grade="sr ", result_unit_id=7,
                          cost_amount=100, ingest_date=DAY),
    "stage_clear_log": dict(battle_id=1, user_id="u", stage_id=1, attempt_count=1, clear_yn=True, clear_time_sec=9,
                            used_item_yn=False, event_date=DAY, ingest_date=DAY),
    "purchases": dict(purchase_id=1, user_id="u", purchase_date=DAY, purchase_amount=990.0, item_category=" Gacha",
                      ingest_date=DAY),
    "marketing_events": dict(user_id="u", campaign_date=DAY, impression_yn=True, click_yn=True, conversion_yn=True,
                             reward_amount=1000.0, ad_cost=0.02, ad_revenue=700.0),
}
BROKEN = {
    "daily_activity": {
        "event date after load day": dict(event_date=NEXT), "login_yn not true": dict(login_yn=False),
        "playtime_minutes out of range": dict(playtime_minutes=301), "level out of range": dict(level=0),
        "gacha_result unknown": dict(gacha_result="X"), "gacha_try_count out of range": dict(gacha_try_count=21),
        "session_count out of range": dict(session_count=9),
    },
    "session_log": {
        "session_duration out of range": dict(session_duration=241),
    },
    "gacha_history": {
        "gacha_type unknown": dict(gacha_type="free"), "result_grade unknown": dict(result_grade="UR"),
        "cost_amount unknown": dict(cost_amount=150),
    },
    "stage_clear_log": {"stage_id out of range": dict(stage_id=201)},
    "purchases": {"purchase_amount unknown": dict(purchase_amount=1.0), "item_category unknown": dict(item_category="car")},
    "marketing_events": {
        "impression_yn not true": dict(impression_yn=False), "reward_amount unknown": dict(reward_amount=1.0),
        "ad_cost out of range": dict(ad_cost=0.5),
        "ad_revenue out of range": dict(ad_revenue=1.0),
    },
}


@pytest.mark.parametrize("table", VALID)
def test_each_rule_names_its_reason(spark, table):
    valid = VALID[table]
    missing = {f"missing {c}": {c: None} for c in quality.REQUIRED[table]}
    cases = {None: {}} | missing | BROKEN[table]
    assert {reason for reason, _ in quality.domain_rules(table)} <= set(cases)
    names = TABLES[table].fieldNames()
    rows = [tuple((valid | change)[c] for c in names) for change in cases.values()]
    found = quality.classify(spark.createDataFrame(rows, TABLES[table]).coalesce(1), table).collect()
    assert [r.reason for r in found] == list(cases)
    counts = quality.ingest_counts(quality.classify(spark.createDataFrame([rows[0], *rows], TABLES[table]), table), table, names)
    total = counts.groupBy().sum("rows_read").first()[0]
    assert total == len(rows) + 1


def test_codes_are_repaired(spark):
    for table, column, value in (("gacha_history", "result_grade", "SR"), ("purchases", "item_category", "gacha"),
                                 ("daily_activity", "gacha_result", "SSR")):
        row = tuple(VALID[table][c] for c in TABLES[table].fieldNames())
        kept = quality.valid_rows(quality.classify(spark.createDataFrame([row], TABLES[table]), table), table, TABLES[table].fieldNames())
        assert [r[column] for r in kept.collect()] == [value]
