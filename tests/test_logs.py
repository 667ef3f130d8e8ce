import datetime as dt

from row_checks import assert_same_rows

from gamepulse.operators import battles as bops
from gamepulse.operators import sessions as sops
from gamepulse.plans import battles, sessions


def test_sessions(spark, sf):
    assert_same_rows(sessions.sessionize(spark, sf), sessions.SESSIONIZE_SQL, sf)
    assert_same_rows(sessions.session_stats_daily(spark, sf), sessions.SESSION_STATS_DAILY_SQL, sf)
    assert_same_rows(sessions.measured_concurrency(spark, sf), sessions.MEASURED_CONCURRENCY_SQL, sf)


def test_activity_rollup_and_lateness(spark, sf):
    assert_same_rows(sessions.build_activity(spark, sf), sessions.BUILD_ACTIVITY_SQL, sf)
    assert_same_rows(sessions.late_row_report(spark, sf), sessions.LATE_ROW_REPORT_SQL, sf)


def test_sessionize_edges(spark):
    t = dt.datetime
    rows = [
        (1, t(2024, 1, 1, 0, 0)), (1, t(2024, 1, 1, 0, 0)), (1, t(2024, 1, 1, 0, 29)),
        (1, t(2024, 1, 1, 0, 59)), (1, t(2024, 1, 1, 1, 28, 59)), (1, t(2024, 1, 1, 23, 50)),
        (1, t(2024, 1, 2, 0, 10)), (2, t(2024, 1, 1, 5, 0)), (None, t(2024, 1, 1, 5, 0)),
    ]
    ev = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz")
    got = {(r.user_id, r.session_number): (r.event_count, r.session_duration) for r in sops.sessionize(ev).collect()}
    # 00:00 x2, 00:29: session 1; 00:59 is 30 minutes after 00:29: session 2 with 01:28:59;
    # 23:50 and 00:10 next day share session 3
    assert got == {(1, 1): (3, 29), (1, 2): (2, 29), (1, 3): (2, 20), (2, 1): (1, 1)}


def test_concurrency_edges(spark):
    t = dt.datetime
    rows = [
        ("a", t(2024, 1, 1, 10), t(2024, 1, 1, 11)),
        ("b", t(2024, 1, 1, 11), t(2024, 1, 1, 12)),   # starts when a ends: no overlap
        ("c", t(2024, 1, 1, 23), t(2024, 1, 2, 1)),    # crosses midnight
        ("d", t(2024, 1, 2, 0, 30), t(2024, 1, 2, 0, 45)),
        ("e", t(2024, 1, 2, 3), None),                 # never closed
    ]
    s = spark.createDataFrame(rows, "session_id string, login_time timestamp_ntz, logout_time timestamp_ntz")
    got = {r.day: (r.pcu, round(r.acu, 6)) for r in sops.measured_concurrency(s).collect()}
    assert got == {dt.date(2024, 1, 1): (1, round(3 / 24, 6)), dt.date(2024, 1, 2): (2, round(1.25 / 24, 6))}


def test_battles(spark, sf):
    assert_same_rows(battles.party_lists_from_slots(spark, sf), battles.PARTY_LISTS_FROM_SLOTS_SQL, sf)
    assert_same_rows(battles.party_slots_from_lists(spark, sf), battles.PARTY_SLOTS_FROM_LISTS_SQL, sf)
    assert_same_rows(battles.stage_difficulty(spark, sf), battles.STAGE_DIFFICULTY_SQL, sf)
    assert_same_rows(battles.unit_usage(spark, sf), battles.UNIT_USAGE_SQL, sf)
    assert_same_rows(battles.pilot_synergy_effect(spark, sf), battles.PILOT_SYNERGY_EFFECT_SQL, sf)
    assert_same_rows(battles.party_synergy_clear_rate(spark, sf), battles.PARTY_SYNERGY_CLEAR_RATE_SQL, sf)


def test_party_round_trip(spark, sf):
    lists = battles.party_lists_from_slots(spark, sf).withColumn("synergy_type", bops.F.lit("none"))
    back = bops.party_slots_from_lists(lists).select("battle_id", "slot_position", "unit_id")
    orig = battles.slots(spark, sf).select("battle_id", "slot_position", "unit_id")
    assert sorted(back.collect()) == sorted(orig.collect())
