import datetime as dt
import os
import tempfile

from row_checks import assert_same_rows, duck

from gamepulse.operators import gacha as ops
from gamepulse.plans import gacha


def test_inventory(spark, sf):
    assert_same_rows(gacha.build_inventory(spark, sf), gacha.BUILD_INVENTORY_SQL, sf)
    assert_same_rows(gacha.new_acquisitions(spark, sf), gacha.NEW_ACQUISITIONS_SQL, sf)


def test_merge_inventory_equals_backfill_and_is_idempotent(spark, sf):
    work = os.path.join(tempfile.mkdtemp(prefix="inv-"), "inventory")
    merged = gacha.merge_inventory(spark, sf, work=work)
    assert_same_rows(merged, gacha.MERGE_INVENTORY_SQL, sf)
    again = gacha.merge_inventory(spark, sf, work=work)
    assert_same_rows(again, gacha.MERGE_INVENTORY_SQL, sf)


def test_inventory_split_law(spark, sf):
    d = gacha.draws(spark, sf)
    whole = ops.build_inventory(d, "2026-04-30")
    early = ops.build_inventory(d, "2025-12-31")
    merged = ops.merge_inventory(early, d, "2026-01-01", "2026-04-30")
    assert whole.exceptAll(merged).count() == 0 and merged.exceptAll(whole).count() == 0


def test_banners(spark, sf):
    assert_same_rows(gacha.banner_days(spark, sf), gacha.BANNER_DAYS_SQL, sf)
    assert_same_rows(gacha.banner_totals(spark, sf), gacha.BANNER_TOTALS_SQL, sf)


def test_overlapping_banners_count_twice(spark):
    banners = spark.createDataFrame(
        [(1, 7, dt.date(2025, 7, 1), dt.date(2025, 7, 14)), (2, 8, dt.date(2025, 7, 13), dt.date(2025, 7, 26)),
         (3, 9, dt.date(2025, 8, 5), dt.date(2025, 8, 1))],
        "event_id long, unit_id long, event_start_date date, event_end_date date",
    )
    d = spark.createDataFrame(
        [("u1", dt.date(2025, 7, 13), "Event ", 7), ("u1", dt.date(2025, 7, 13), "event", 7),
         ("u2", dt.date(2025, 7, 20), "normal", 8)],
        "user_id string, gacha_date date, gacha_type string, result_unit_id long",
    )
    rows = {r.event_id: r for r in ops.banner_totals(banners, d).collect()}
    assert (rows[1].total_gacha_count, rows[1].unique_user_count, rows[1].featured_draws) == (2, 1, 2)
    assert (rows[2].total_gacha_count, rows[2].featured_draws) == (2, 0)
    assert rows[3].total_gacha_count == 0
    assert ops.banner_days(banners).where("event_id = 3").count() == 0


def test_draw_reports(spark, sf):
    assert_same_rows(gacha.gacha_grade_rates(spark, sf), gacha.GACHA_GRADE_RATES_SQL, sf)
    assert_same_rows(gacha.gacha_spend_monthly(spark, sf), gacha.GACHA_SPEND_MONTHLY_SQL, sf)
    assert_same_rows(gacha.collection_completion(spark, sf), gacha.COLLECTION_COMPLETION_SQL, sf)
    assert_same_rows(gacha.top_drawn_units(spark, sf), gacha.TOP_DRAWN_UNITS_SQL, sf, ordered=True)
    assert_same_rows(gacha.draws_per_day(spark, sf), gacha.DRAWS_PER_DAY_SQL, sf)


def test_approx_unit_reach(spark, sf):
    exact = dict(duck(sf).execute(
        "SELECT result_unit_id, count(DISTINCT user_id) FROM gacha_history WHERE result_unit_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = gacha.approx_unit_reach(spark, sf).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.approx_players - exact[r.result_unit_id]) <= 0.05 * exact[r.result_unit_id]
