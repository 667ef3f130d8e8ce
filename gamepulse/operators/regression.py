"""A treatment effect adjusted for what players did before, from sums over players."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.session import materialize

#: A treatment that the covariates explain but for this share of its variation has no effect of its own.
EXPLAINED = 1e-9


def adjusted_effect(frame: DataFrame, covariates: DataFrame) -> DataFrame:
    """One row: impressions, players, effect ``ate``, its ``std_error`` and ``p_value``.

    ``frame`` has ``user_id``, ``treatment`` and ``outcome`` (0 or 1) per impression, ``covariates`` one
    row of numbers per player; players missing there count as 0. The effect is that of a least-squares
    fit on the treatment and all covariates. Its error allows for repeated impressions of a player.

    Covariates belong to players, so one row of sums per player holds all that the fit needs, and only
    sums over these rows, a few numbers, leave Spark. All figures of the fit are null if the covariates
    or a missing arm leave the effect open.
    """
    names = [c for c in covariates.columns if c != "user_id"]
    per_player = frame.groupBy("user_id").agg(
        F.count("*").cast("double").alias("n"), F.sum("treatment").cast("double").alias("t"), F.sum("outcome").cast("double").alias("y"),
        F.sum(F.col("treatment") * F.col("outcome")).cast("double").alias("ty"))
    per_player = per_player.join(covariates, "user_id", "left").fillna(0, names)
    per_player = materialize(per_player.select("n", "t", "y", "ty", *[F.col(c).cast("double").alias(c) for c in names]))

    ranges = [x for c in names for x in (F.min(c), F.max(c), F.sum(F.col("n") * F.col(c)) / F.sum("n"))]
    players, rows, *found = per_player.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0.0)), *ranges).first()
    varied = [(c, low, high, mean) for c, low, high, mean in zip(names, *[found[i::3] for i in range(3)]) if rows and low < high]
    # the constant and the covariates around their means, in units of their range
    known = [F.lit(1.0), *[(F.col(c) - mean) / (high - low) for c, low, high, mean in varied]]

    effect = error = p_value = None
    if rows:
        weighted = [F.sum(a * b * F.col("n")) for a in known for b in known]
        sums = per_player.agg(*weighted, *[F.sum(a * F.col("t")) for a in known], *[F.sum(a * F.col("y")) for a in known],
                              F.sum("t"), F.sum("ty")).first()
        k = len(known)
        inverse = np.linalg.pinv(np.array(sums[: k * k]).reshape(k, k) / rows, rcond=1e-11, hermitian=True) / rows
        with_t, with_y, (t, ty) = np.array(sums[k * k : k * k + k]), np.array(sums[k * k + k : k * k + 2 * k]), sums[-2:]
        of_t = inverse @ with_t
        own = float(t - with_t @ of_t)  # what of the treatment the others do not explain
        if own > EXPLAINED * max(t, 1.0):
            effect = float((ty - with_y @ of_t) / own)
            of_y = inverse @ (with_y - effect * with_t)
            fitted = lambda weights: sum((F.lit(float(w)) * column for w, column in zip(weights, known)), F.lit(0.0))
            a, b = fitted(of_t), fitted(of_y)
            score = F.col("ty") - F.lit(effect) * F.col("t") - b * F.col("t") - a * (F.col("y") - F.lit(effect) * F.col("t") - b * F.col("n"))
            error = math.sqrt(per_player.agg(F.sum(score * score)).first()[0]) / own
            error = error if error > 1e-12 else 0.0
            p_value = math.erfc(abs(effect / error) / math.sqrt(2)) if error else None
    schema = "rows bigint, players bigint, ate double, std_error double, p_value double"
    return frame.sparkSession.createDataFrame([(int(rows), players, effect, error, p_value)], schema)
