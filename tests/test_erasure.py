"""Erased players leave every stored table, whatever stops on the way, and nobody else's rows change."""

import datetime as dt
import pathlib

import pytest

from gamepulse.plans import erasure, reach
from gamepulse.sources import store

DAY = dt.date(2026, 1, 1)


@pytest.fixture
def work(spark, tmp_path):
    """Made up for this test: three days of draws, one of them only by player b, and tables derived from them."""
    draws = [("a", 1, 0), ("a", 1, 0), ("b", 2, 0), ("b", 3, 1), ("c", 4, 2), ("A", 5, 2), (None, 6, 2)]
    draws = spark.createDataFrame([(u, n, DAY + dt.timedelta(days=d)) for u, n, d in draws], "user_id string, result_unit_id long, ingest_date date")
    store.overwrite_days(draws, f"{tmp_path}/sync/gacha_history", "ingest_date")
    people = spark.createDataFrame([("a", DAY), ("b", dt.date(2025, 9, 1)), ("c", None)], "user_id string, last_login_date date")
    for path in ("sync/players", "players"):
        store.replace_table(people, f"{tmp_path}/{path}")
    for _ in range(2):  # an older version holds the players as well
        store.replace_table(draws.select("user_id", "result_unit_id").distinct(), f"{tmp_path}/inventory")
    numbers = spark.createDataFrame([("a", 1), ("c", 2), ("b", 3)], "user_id string, number long")
    store.replace_table(numbers, f"{tmp_path}/{reach.NUMBERS}")
    return str(tmp_path)


def held(spark, work):
    """All stored rows, old versions and notes included."""
    inventory = [spark.read.parquet(f"{work}/inventory/{store.VERSIONS}/{v}") for v in store.versions(spark, f"{work}/inventory")]
    frames = {"draws": [spark.read.parquet(f"{work}/sync/gacha_history")], "players": [store.read_current(spark, f"{work}/players")],
              "inventory": inventory, "numbers": [store.read_current(spark, f"{work}/{reach.NUMBERS}")]}
    return {name: sorted(str(tuple(row)) for frame in found for row in frame.collect()) for name, found in frames.items()}


def counts(report):
    return {r.table_name: (r.rows_erased, r.rows_left) for r in report.collect()}


def files(work, day):
    return sorted(p.name for p in pathlib.Path(f"{work}/sync/gacha_history/ingest_date={day}").glob("*.parquet"))


def test_only_listed_players_go(spark, work):
    untouched = files(work, "2026-01-03")
    report = counts(erasure.erase_players(spark, work, ["b", "nobody"]))
    assert set(report) == set(erasure.RAW)
    assert report["gacha_history"] == (2, 5) and report["players"] == (1, 2) and report["purchases"] == (0, 0)
    now = held(spark, work)
    assert not any("'b'" in row for rows in now.values() for row in rows)
    assert now["numbers"] == ["('a', 1)", "('c', 2)", "(None, 3)"]
    assert len(now["inventory"]) == 4
    assert files(work, "2026-01-03") == untouched
    assert counts(erasure.erase_players(spark, work, ["b"]))["gacha_history"] == (0, 5)
    erasure.erase_players(spark, work, ["a"])
    assert held(spark, work)["draws"] == sorted(["('c', 4, datetime.date(2026, 1, 3))", "('A', 5, datetime.date(2026, 1, 3))",
                                                 "(None, 6, datetime.date(2026, 1, 3))"])


@pytest.mark.parametrize("step", ["replace_days", "overwrite_days", "empty_versions"])
def test_a_stopped_run_is_finished(spark, work, monkeypatch, step):
    done = getattr(store, step)

    def stops(*args, **kwargs):
        done(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, step, stops)
        with pytest.raises(RuntimeError, match="stopped"):
            erasure.erase_players(spark, work)
    report = counts(erasure.erase_players(spark, work))  # by default b, whom the players table may no longer hold
    assert report["gacha_history"] == (2, 5) and report["players"] == (1, 2)
    assert not any("'b'" in row for rows in held(spark, work).values() for row in rows)
    notes = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/erasures/00000001/raw/gacha_history/left/{store.VERSIONS}")
    assert notes.isEmpty() and store.read_current(spark, f"{work}/{erasure.REQUESTS}").isEmpty()
