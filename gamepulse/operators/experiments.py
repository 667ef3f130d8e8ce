"""A/B campaign analysis: per-arm counts, rates, chi-square tests, revenue impact, the average
treatment effect and a placebo check.

All figures come from one aggregation of the impressions into per-arm sums (a tiny table); the
statistics are column expressions over that one row, so nothing leaves Spark and nothing is
sampled. The placebo runs rank every impression by a seeded hash per run, using the bucketed
exact rank so that no run ever sits in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.expr import (
    arm,
    chi2_1df_pvalue,
    count_true,
    normal_two_sided_pvalue,
    ratio,
    yates_chi2,
)
from gamepulse.functions.ranking import hash_bucket, seeded_hash, sum_of_lowest
from gamepulse.sources.tables import as_date


def campaign_window(marketing: DataFrame, as_of, n: int = 90) -> DataFrame:
    """Impressions with ``campaign_date >= as_of - n`` (no upper bound)."""
    return marketing.where(F.col("campaign_date") >= F.date_sub(F.lit(as_date(as_of)), n))


def ab_summary(marketing: DataFrame) -> DataFrame:
    """Per arm: impressions (every row), clicks, conversions and ad revenue (2 places)."""
    return marketing.groupBy(arm().alias("arm")).agg(
        F.count(F.lit(1)).alias("impressions"),
        count_true("click_yn").alias("clicks"),
        count_true("conversion_yn").alias("conversions"),
        F.round(F.sum(F.col("ad_revenue").cast("decimal(38,4)")), 2).cast("double").alias("ad_revenue"),
    )


def arms_wide(summary: DataFrame) -> DataFrame:
    """The per-arm summary as one row with ``_a`` and ``_b`` columns (nulls for a missing arm).
    A global aggregate, so it always has exactly one row."""
    cols = []
    for a in ("A", "B"):
        for c in ("impressions", "clicks", "conversions", "ad_revenue"):
            cols.append(F.max(F.when(F.col("arm") == a, F.col(c))).alias(f"{c}_{a.lower()}"))
    return summary.agg(*cols)


def _rates(wide: DataFrame) -> DataFrame:
    out = wide
    for a in ("a", "b"):
        out = out.withColumn(f"ctr_{a}", ratio(f"clicks_{a}", f"impressions_{a}")).withColumn(
            f"cvr_{a}", ratio(f"conversions_{a}", f"clicks_{a}")
        )
    for m in ("ctr", "cvr"):
        lift = F.when(
            (F.col(f"{m}_a") != 0) & F.col(f"impressions_b").isNotNull(),
            (F.col(f"{m}_b") - F.col(f"{m}_a")) / F.col(f"{m}_a") * F.lit(100.0),
        )
        out = out.withColumn(f"{m}_lift_pct", lift)
    return out


def ab_rates(summary: DataFrame) -> DataFrame:
    """CTR and CVR of each arm and the relative lift of B over A (percent)."""
    return _rates(arms_wide(summary)).select("ctr_a", "ctr_b", "cvr_a", "cvr_b", "ctr_lift_pct", "cvr_lift_pct")


def rates_long(summary: DataFrame) -> DataFrame:
    """Per-arm CTR and CVR melted into (arm, metric, value) rows, the shape a grouped bar chart
    of the two rates wants."""
    rates = summary.select(
        "arm", ratio("clicks", "impressions").alias("ctr"), ratio("conversions", "clicks").alias("cvr")
    )
    return rates.unpivot("arm", ["ctr", "cvr"], "metric", "value")


def _tests(wide: DataFrame, alpha: float = 0.05) -> DataFrame:
    w = wide
    both = F.col("impressions_a").isNotNull() & F.col("impressions_b").isNotNull()
    ctr = yates_chi2(
        "clicks_a", F.col("impressions_a") - F.col("clicks_a"), "clicks_b", F.col("impressions_b") - F.col("clicks_b")
    )
    cvr = yates_chi2(
        "conversions_a", F.col("clicks_a") - F.col("conversions_a"),
        "conversions_b", F.col("clicks_b") - F.col("conversions_b"),
    )
    w = w.withColumn("ctr_chi2", F.when(both, ctr)).withColumn("cvr_chi2", F.when(both, cvr))
    for m in ("ctr", "cvr"):
        w = w.withColumn(f"{m}_p_value", chi2_1df_pvalue(f"{m}_chi2"))
        w = w.withColumn(f"{m}_significant", F.col(f"{m}_p_value") < F.lit(alpha))
    return w


def ab_significance(summary: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Yates-corrected 2x2 chi-square tests of CTR and CVR: one row per metric."""
    t = _tests(arms_wide(summary), alpha)
    return t.select(
        F.explode(
            F.array(
                F.struct(F.lit("ctr").alias("metric"), F.col("ctr_chi2").alias("chi2"),
                         F.col("ctr_p_value").alias("p_value"), F.col("ctr_significant").alias("significant")),
                F.struct(F.lit("cvr").alias("metric"), F.col("cvr_chi2").alias("chi2"),
                         F.col("cvr_p_value").alias("p_value"), F.col("cvr_significant").alias("significant")),
            )
        ).alias("t")
    ).select("t.*")


def _impact(wide: DataFrame, n: int, horizon: int = 30) -> DataFrame:
    r = _rates(wide)
    r = r.withColumn(
        "daily_impressions",
        F.floor((F.col("impressions_a") + F.col("impressions_b")).cast("double") / F.lit(float(n))).cast("long"),
    )
    for a in ("a", "b"):
        per_conversion = F.col(f"ad_revenue_{a}") / F.greatest(F.col(f"conversions_{a}"), F.lit(1)).cast("double")
        rev = F.col("daily_impressions") * F.col(f"ctr_{a}") * F.col(f"cvr_{a}") * per_conversion
        r = r.withColumn(f"daily_revenue_{a}", F.coalesce(rev, F.lit(0.0)))
    diff = F.col("daily_revenue_b") - F.col("daily_revenue_a")
    return r.withColumn("uplift", diff * F.lit(float(horizon))).withColumn(
        "uplift_pct", diff / F.greatest(F.col("daily_revenue_a"), F.lit(1.0)) * F.lit(100.0)
    )


def revenue_impact(summary: DataFrame, n: int, horizon: int = 30) -> DataFrame:
    """Projected daily ad revenue of each arm and the uplift of rolling out B over ``horizon``
    days. No rows when an arm is missing."""
    w = arms_wide(summary).where(F.col("impressions_a").isNotNull() & F.col("impressions_b").isNotNull())
    return _impact(w, n, horizon).select(
        "daily_impressions", "daily_revenue_a", "daily_revenue_b", "uplift", "uplift_pct"
    )


def ab_test_report(summary: DataFrame, n: int, horizon: int = 30, alpha: float = 0.05) -> DataFrame:
    """One row per arm with its counts, rates and revenue, plus the report-wide lifts, tests and
    impact repeated on both rows (null when an arm is missing or a margin is zero)."""
    both_arms = Window.partitionBy()  # spans the two arm rows only
    wide = summary
    for a in ("A", "B"):
        for c in ("impressions", "clicks", "conversions", "ad_revenue"):
            wide = wide.withColumn(f"{c}_{a.lower()}", F.max(F.when(F.col("arm") == a, F.col(c))).over(both_arms))
    wide = _tests(_impact(wide, n, horizon), alpha)
    both = F.col("impressions_a").isNotNull() & F.col("impressions_b").isNotNull()
    return wide.select(
        "arm", "impressions", "clicks", "conversions", "ad_revenue",
        ratio("clicks", "impressions").alias("ctr"), ratio("conversions", "clicks").alias("cvr"),
        *[F.when(both, F.col(c)).alias(c) for c in (
            "ctr_lift_pct", "cvr_lift_pct", "ctr_chi2", "ctr_p_value", "cvr_chi2", "cvr_p_value")],
        F.when(both, F.when(F.col("arm") == "A", F.col("daily_revenue_a")).otherwise(F.col("daily_revenue_b"))).alias(
            "daily_revenue"),
        F.when(both, F.col("uplift")).alias("uplift_30d"),
        F.when(both, F.col("uplift_pct")).alias("uplift_pct"),
    )


def treatment_frame(marketing: DataFrame) -> DataFrame:
    """Treatment (1 for arm B) and outcome (1 for a conversion) per impression."""
    return marketing.select(
        "*",
        F.when(arm() == "B", 1).otherwise(0).alias("treatment"),
        F.when(F.coalesce(F.col("conversion_yn"), F.lit(False)), 1).otherwise(0).alias("outcome"),
    )


def treatment_effect(df: DataFrame, treatment: str = "treatment", outcome: str = "outcome") -> DataFrame:
    """Least-squares slope of outcome on a 0/1 treatment (the difference in means), its ordinary
    least-squares standard error and the two-sided normal p-value, over all rows."""
    t, y = F.col(treatment).cast("double"), F.col(outcome).cast("double")
    s = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(treatment)).cast("long").alias("treated"),
        F.sum(t * y).alias("sy1"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
        F.sum(t * y * y).alias("syy1"),
    )
    n, n1 = F.col("rows").cast("double"), F.col("treated").cast("double")
    n0 = n - n1
    m1 = F.col("sy1") / n1
    m0 = (F.col("sy") - F.col("sy1")) / n0
    # residual sum of squares around each group's mean
    ssr = (F.col("syy1") - n1 * m1 * m1) + ((F.col("syy") - F.col("syy1")) - n0 * m0 * m0)
    sxx = n1 * n0 / n
    se = F.sqrt(F.greatest(ssr, F.lit(0.0)) / (n - F.lit(2.0)) / sxx)
    valid = (n1 > 0) & (n0 > 0)
    out = s.select(
        "rows", "treated",
        F.when(valid, m1 - m0).alias("ate"),
        F.when(valid & (n > 2), se).alias("std_error"),
    )
    return out.withColumn("p_value", normal_two_sided_pvalue(F.try_divide(F.col("ate"), F.col("std_error"))))


def placebo_effects(df: DataFrame, runs: int = 20, seed: int = 42, treatment: str = "treatment",
                    outcome: str = "outcome", key_cols: list[str] | None = None) -> DataFrame:
    """Re-estimate the effect under ``runs`` random reassignments that keep the treated count.

    In run r, the rows with the ``treated`` smallest values of hash(seed, r, row content) are
    treated. Per run, only a histogram over hash buckets and the rows of the single bucket that
    holds the cut-off are shuffled (``sum_of_lowest``), so the cost stays close to one scan.
    """
    key_cols = key_cols or [c for c in df.columns if c not in (treatment, outcome)]
    totals = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(treatment)).cast("long").alias("treated"),
        F.sum(F.col(outcome)).cast("long").alias("outcomes"),
    )
    runs_df = totals.select(F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run"), "rows", "treated", "outcomes")
    per_run = df.select(
        F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run"),
        F.col(outcome).alias("y"),
        *[F.col(c) for c in key_cols],
    ).withColumn("h", seeded_hash(seed, F.col("run"), *key_cols))
    sums = sum_of_lowest(
        per_run, ["run"], hash_bucket("h"), [F.col("h"), *[F.col(c) for c in key_cols]], F.col("y").cast("long"),
        runs_df.select("run", F.col("treated").alias("k")), "y1",
    )
    res = runs_df.join(sums, "run", "left")
    n1 = F.col("treated").cast("double")
    n0 = (F.col("rows") - F.col("treated")).cast("double")
    y1 = F.coalesce(F.col("y1"), F.lit(0)).cast("double")
    effect = F.when((n1 > 0) & (n0 > 0), y1 / n1 - (F.col("outcomes") - y1) / n0)
    return res.select(F.col("run").cast("int").alias("run"), F.col("treated").cast("long").alias("treated"),
                      effect.alias("placebo_effect"))


def combine_causal(effect: DataFrame, placebo: DataFrame) -> DataFrame:
    """ATE with its significance, plus the mean placebo effect and the robustness verdict
    (|placebo| < 0.2 |ATE|; null when the ATE is 0)."""
    out = effect.withColumn("placebo_mean", placebo.agg(F.avg("placebo_effect")).scalar())
    robust = F.when(F.col("ate") != 0, F.abs(F.col("placebo_mean")) < F.lit(0.2) * F.abs(F.col("ate")))
    return out.select("ate", "std_error", "p_value", "placebo_mean", robust.alias("robust"))
