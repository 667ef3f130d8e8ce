import pytest

from gamepulse.plans import adhoc, operations


def test_ad_hoc_queries_only_and_capped(spark, sf):
    out = adhoc.ad_hoc_sql(spark, sf).collect()
    assert 0 < len(out) <= 500
    assert adhoc.run_sql(spark, "SELECT * FROM activity", max_rows=500).count() == 500
    for bad in ("DROP TABLE activity", "INSERT INTO activity SELECT * FROM activity",
                "SELECT 1; SELECT 2", "CREATE TABLE t AS SELECT 1"):
        with pytest.raises(Exception):
            adhoc.run_sql(spark, bad).collect()


def test_refresh_rejects_unknown_mode(spark, sf):
    with pytest.raises(ValueError):
        operations.refresh(spark, sf, mode="sometimes")
