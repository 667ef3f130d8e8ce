"""Edge cases with small made-up rows: band boundaries, repeated draws, eligibility bounds,
churn cut-off, odd unit lists, and de-duplication of re-delivered rows."""

import datetime as dt


from gamepulse.operators import battles, engagement, features, gacha, players
from gamepulse.sources.tables import once


def test_retention_band_edges(spark):
    first = dt.date(2025, 7, 1)
    offsets = [2, 3, 5, 6, 8, 9, 28, 32, 33]
    rows = [(f"u{o}", first) for o in offsets] + [(f"u{o}", first + dt.timedelta(days=o)) for o in offsets]
    act = spark.createDataFrame(rows, "user_id string, event_date date")
    flags = {r.user_id: (r.d1, r.d7, r.d30) for r in engagement.retention_flags(act).collect()}
    assert flags["u2"] == (1, 0, 0) and flags["u3"] == (0, 0, 0) and flags["u5"] == (0, 0, 0)
    assert flags["u6"] == (0, 1, 0) and flags["u8"] == (0, 1, 0) and flags["u9"] == (0, 0, 0)
    assert flags["u28"] == (0, 0, 1) and flags["u32"] == (0, 0, 1) and flags["u33"] == (0, 0, 0)


def test_unit_drawn_twice_in_a_day(spark):
    d = spark.createDataFrame(
        [("p", dt.date(2026, 4, 1), 5), ("p", dt.date(2026, 4, 1), 5), ("p", dt.date(2026, 4, 2), 5),
         ("p", dt.date(2026, 4, 2), 6), ("p", dt.date(2026, 4, 2), None)],
        "user_id string, gacha_date date, result_unit_id long",
    )
    inv = {(r.user_id, r.unit_id): r.acquired_date for r in gacha.build_inventory(d).collect()}
    assert inv == {("p", 5): dt.date(2026, 4, 1), ("p", 6): dt.date(2026, 4, 2)}
    owned = gacha.build_inventory(d, dt.date(2026, 4, 1))
    new = gacha.new_acquisitions(d, owned, dt.date(2026, 4, 2)).collect()
    assert [(r.unit_id, r.acquired_date) for r in new] == [(6, dt.date(2026, 4, 2))]


def test_eligibility_bounds(spark):
    p = spark.createDataFrame(
        [("a", dt.date(2025, 6, 20), dt.date(2025, 7, 3)), ("b", dt.date(2025, 7, 5), None),
         ("c", dt.date(2025, 7, 9), dt.date(2025, 7, 8))],
        "user_id string, signup_date date, last_login_date date",
    )
    days = sorted((r.user_id, r.day) for r in players.eligible_users(p, "2025-07-01", "2025-07-31").collect())
    assert days == [("a", dt.date(2025, 7, d)) for d in (1, 2, 3)]


def test_churn_cutoff(spark):
    as_of = dt.date(2026, 5, 1)
    act = spark.createDataFrame(
        [("edge", as_of - dt.timedelta(days=14)), ("gone", as_of - dt.timedelta(days=15))],
        "user_id string, event_date date",
    )
    labels = {r.user_id: r.is_churned for r in features.churn_label(act, as_of).collect()}
    assert labels == {"edge": 0, "gone": 1}


def test_unit_lists_with_spaces_and_gaps(spark):
    parties = spark.createDataFrame(
        [(1, "u", 3, "7, 8,,9 ", "none", True, dt.date(2026, 1, 1))],
        "battle_id long, user_id string, stage_id long, unit_ids string, synergy_type string, clear_yn boolean, event_date date",
    )
    slots = [(r.slot_position, r.unit_id) for r in battles.party_slots_from_lists(parties).orderBy("slot_position").collect()]
    assert slots == [(1, 7), (2, 8), (3, 9)]


def test_redelivered_rows_count_once(spark):
    rows = [(1, "u", dt.date(2026, 1, 1), 990.0, "gacha", dt.date(2026, 1, 1))] * 2 + [
        (2, "u", dt.date(2026, 1, 1), 1900.0, "Gacha ", dt.date(2026, 1, 2))]
    pur = spark.createDataFrame(
        rows, "purchase_id long, user_id string, purchase_date date, purchase_amount double, item_category string, ingest_date date"
    )
    cats = {r.item_category: (r.purchase_count, r.revenue) for r in engagement.category_revenue(once(pur, "purchases")).collect()}
    assert cats == {"gacha": (2, 2890.0)}
    assert once(pur, "purchases").count() == 2
    seq = players.purchase_sequence(once(pur, "purchases")).orderBy("purchase_id").collect()
    assert [(r.payment_count, r.cumulative_amount) for r in seq] == [(1, 990.0), (2, 2890.0)]
