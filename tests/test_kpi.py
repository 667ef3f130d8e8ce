from row_checks import assert_same_rows

from gamepulse.plans import kpi


def test_daily_game_metrics(spark, sf):
    assert_same_rows(kpi.daily_game_metrics(spark, sf), kpi.DAILY_GAME_METRICS_SQL, sf)


def test_rolling_mau(spark, sf):
    assert_same_rows(kpi.rolling_mau(spark, sf), kpi.ROLLING_MAU_SQL, sf)


def test_kpi_views(spark, sf):
    assert_same_rows(kpi.kpi_series(spark, sf), kpi.KPI_SERIES_SQL, sf, ordered=True)
    assert_same_rows(kpi.kpi_summary(spark, sf), kpi.KPI_SUMMARY_SQL, sf)
    assert_same_rows(kpi.best_arpu_day(spark, sf), kpi.BEST_ARPU_DAY_SQL, sf)
