"""Compare a Spark result with SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = [
    "players", "daily_activity", "session_log", "gacha_history", "stage_clear_log",
    "stage_unit_log", "party_composition_log", "purchases", "marketing_events", "unit_stats",
    "pilot_unit_synergy", "gacha_event_log", "churn_score_log", "events",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _same(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return _norm(a) == _norm(b)


def _key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def assert_same_rows(df, sql: str, root: str, ordered: bool = False, rel=1e-6, abs_=1e-6):
    """The Spark result and the DuckDB result hold the same rows (and column names)."""
    con = duck(root)
    expect = con.execute(sql)
    names = [d[0] for d in expect.description]
    expected = [tuple(_norm(v) for v in r) for r in expect.fetchall()]
    got_rows = df.collect()
    assert [c.lower() for c in df.columns] == [c.lower() for c in names], (df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for gv, ev, name in zip(g, e, names):
            assert _same(gv, ev, rel, abs_), f"{name}: got {gv!r}, expected {ev!r} in {g} vs {e}"
