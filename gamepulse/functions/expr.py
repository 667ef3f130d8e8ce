"""Column expressions shared by the operators. All of them stay inside Spark's generated code."""

from __future__ import annotations

from math import pi

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamepulse.schemas import ARM_B_REWARD


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_code(c) -> Column:
    """Coded value compared without case or surrounding spaces, in upper case (grades, countries)."""
    return F.upper(F.trim(col(c)))


def lower_code(c) -> Column:
    """Coded value compared without case or surrounding spaces, in lower case (types, categories)."""
    return F.lower(F.trim(col(c)))


def ratio(num, den) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """``num / den``, 0 when the denominator is 0 (the KPI table's convention)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def money_sum(c) -> Column:
    """Order-independent sum of a money column: added as decimals, returned as a double."""
    return F.sum(col(c).cast("decimal(38,4)")).cast("double")


def count_true(c) -> Column:
    return F.count_if(F.coalesce(col(c), F.lit(False)))


def arm(reward="reward_amount") -> Column:
    """Campaign arm: B for the larger reward, A otherwise (null included)."""
    return F.when(col(reward) == F.lit(ARM_B_REWARD), F.lit("B")).otherwise(F.lit("A"))


def risk_level(score, medium: float = 0.4, high: float = 0.7) -> Column:
    """High at or above ``high``, Medium at or above ``medium``, otherwise Low (null included)."""
    s = col(score)
    return F.when(s >= high, F.lit("High")).when(s >= medium, F.lit("Medium")).otherwise(F.lit("Low"))


def days_idle_score(last_day, as_of, scale_days: float = 100.0) -> Column:
    """A transparent churn-risk score: days since the last activity over ``scale_days``, at most 1."""
    return F.least(F.datediff(F.lit(as_of), col(last_day)) / F.lit(scale_days), F.lit(1.0))


# Abramowitz and Stegun 7.1.26 for erfc(x), x >= 0: t = 1 / (1 + p x),
# erfc(x) ~ (a1 t + a2 t^2 + a3 t^3 + a4 t^4 + a5 t^5) exp(-x^2), absolute error below 1.5e-7.
_ERFC_P = 0.3275911
_ERFC_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def erfc(x) -> Column:
    """Complementary error function of a non-negative column."""
    x = col(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_ERFC_P) * x)
    poly = F.lit(0.0)
    for a in reversed(_ERFC_A):
        poly = (poly + F.lit(a)) * t
    return poly * F.exp(-x * x)


def chi2_1df_pvalue(chi2) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return erfc(F.sqrt(col(chi2) / F.lit(2.0)))


def chi2_3df_pvalue(chi2) -> Column:
    """Upper tail of the chi-square distribution with three degrees of freedom."""
    half = col(chi2) / F.lit(2.0)
    return erfc(F.sqrt(half)) + F.sqrt(half * F.lit(4.0 / pi)) * F.exp(-half)


def normal_two_sided_pvalue(z) -> Column:
    """Two-sided standard normal tail probability of ``z``."""
    return erfc(F.abs(col(z)) / F.lit(2.0 ** 0.5))


def yates_chi2(a, b, c, d) -> Column:
    """Yates-corrected chi-square of the 2x2 table [[a, b], [c, d]]; null when a margin is 0.

    Computed in doubles so the products of large counts cannot overflow.
    """
    a, b, c, d = (col(x).cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    num = n * F.pow(F.greatest(F.abs(a * d - b * c) - n / F.lit(2.0), F.lit(0.0)), F.lit(2.0))
    den = (a + b) * (c + d) * (a + c) * (b + d)
    return F.when(den > 0, num / den)


GRADE_RANK = {"N": 1, "R": 2, "SR": 3, "SSR": 4}


def grade_rank(c) -> Column:
    """Rank of a draw grade (N < R < SR < SSR) after trimming and upper-casing; null if unknown."""
    g = upper_code(c)
    expr = None
    for name, rank in GRADE_RANK.items():
        expr = F.when(g == name, F.lit(rank)) if expr is None else expr.when(g == name, F.lit(rank))
    return expr


def grade_from_rank(c) -> Column:
    r = col(c)
    expr = None
    for name, rank in GRADE_RANK.items():
        expr = F.when(r == rank, F.lit(name)) if expr is None else expr.when(r == rank, F.lit(name))
    return expr
