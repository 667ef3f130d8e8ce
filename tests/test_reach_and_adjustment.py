"""Players of any range from daily bitmaps, and effects adjusted for earlier activity."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from row_checks import assert_same_rows, duck

from gamepulse.operators import regression
from gamepulse.plans import experiments, operations, reach


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_default_ranges_equal_distinct_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(reach.range_active_players(spark, root), reach.RANGE_ACTIVE_PLAYERS_SQL, root)


def test_new_ranges_need_no_activity_and_follow_a_refresh(spark, data_dir, tmp_path):
    root, work = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    operations.history_backfill(spark, root, "2026-04-29", work)
    stored = lambda: spark.read.parquet(f"{work}/activity")
    reach.update_days(stored(), work, "2025-07-01", "2026-04-28")
    operations.daily_refresh(spark, root, "2026-04-29", work)
    ranges = [("2026-04-20", "2026-04-29"), ("2025-12-25", "2026-01-02"), ("2020-01-01", "2020-02-01"), ("2026-04-29", "2026-04-29")]
    got = {(str(r.start_date), str(r.end_date)): r.active_players for r in reach.range_active_players(spark, "/nowhere", "2026-04-30", ranges, work).collect()}
    assert got == {(a, b): stored().where(F.col("event_date").between(a, b)).select("user_id").distinct().count() for a, b in ranges if a > "2021"}


def fitted(rows, covariates):
    """Effect and clustered error by least squares on the rows themselves."""
    x = np.array([[1, t, *covariates.get(u, [0] * 3)] for u, t, _ in rows], float)
    y = np.array([o for _, _, o in rows], float)
    inverse = np.linalg.pinv(x.T @ x, rcond=1e-13)
    beta = inverse @ x.T @ y
    sums = {}
    for (u, _, _), row, e in zip(rows, x, y - x @ beta):
        sums[u] = sums.get(u, 0) + row * e
    middle = sum(np.outer(s, s) for s in sums.values())
    return beta[1], math.sqrt((inverse @ middle @ inverse)[1, 1])


@pytest.mark.parametrize("kind", ["plain", "redundant", "constant"])
def test_effect_equals_least_squares_on_the_rows(spark, kind):
    rng = random.Random(2)
    third = {"plain": lambda a, b: rng.random() * 1e5, "redundant": lambda a, b: 2 * a - b, "constant": lambda a, b: 0.0}[kind]
    before = {f"u{i}": [a := rng.randrange(28), b := rng.randrange(3000), third(a, b)] for i in range(150)}
    rows = [(u := f"u{rng.randrange(200)}", t := int(rng.random() < 0.4), int(rng.random() < 0.1 + 0.1 * t + before.get(u, [0])[0] / 60)) for _ in range(3000)]
    frame = spark.createDataFrame(rows, "user_id string, treatment int, outcome int")
    covariates = spark.createDataFrame([(u, *map(float, v)) for u, v in before.items()], "user_id string, a double, b double, c double")
    out = regression.adjusted_effect(frame, covariates).first()
    effect, error = fitted(rows, before)
    assert (out.rows, out.players) == (3000, len({r[0] for r in rows}))
    assert (out.ate, out.std_error) == (pytest.approx(effect, rel=1e-7), pytest.approx(error, rel=1e-7))
    assert out.p_value == pytest.approx(math.erfc(abs(effect / error) / math.sqrt(2)), abs=1e-9)
    for part in (frame.where("treatment = 1"), frame.limit(0)):
        assert tuple(regression.adjusted_effect(part, covariates).first())[2:] == (None, None, None)


def test_adjusted_effect_over_the_campaign(spark, sf):
    out = experiments.adjusted_treatment_effect(spark, sf).first()
    plain = experiments.treatment_effect(spark, sf).first()
    shown = duck(sf).execute("SELECT count(*), count(DISTINCT user_id) FROM (SELECT DISTINCT * FROM marketing_events) WHERE campaign_date >= DATE '2026-01-31'").fetchone()
    assert (out.rows, out.players) == shown
    assert abs(out.ate - plain.ate) < 0.01 and out.std_error > 0
