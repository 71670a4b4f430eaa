"""Column expressions shared by the operators.  All are Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def finite_or_null(c: Column | str) -> Column:
    """NaN, +inf and -inf become NULL; other values pass unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (c == F.lit(INF)) | (c == F.lit(-INF)), F.lit(None)).otherwise(c)


def signed_log(c: Column | str) -> Column:
    """sign(x) * ln(1 + |x|); NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.signum(c) * F.log1p(F.abs(c))


def clip(c: Column | str, lower: Column, upper: Column) -> Column:
    """Clip to [lower, upper] with NULL kept NULL (``greatest`` would skip NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c < lower, lower)
        .when(c > upper, upper)
        .otherwise(c)
    )


def guarded_corr(n: Column, sxx: Column, syy: Column, sxy: Column, min_n: int = 2) -> Column:
    """Pearson correlation from centred co-moments.

    NULL when fewer than ``min_n`` rows or when either side is constant.
    """
    return F.when(
        (n >= min_n) & (sxx > 0) & (syy > 0),
        F.try_divide(sxy, F.sqrt(sxx * syy)),
    )


def bias_corrected_skewness(n: Column, g1: Column, sd_pop: Column) -> Column:
    """Adjusted Fisher-Pearson skewness ``g1 * sqrt(n(n-1)) / (n-2)``.

    ``g1`` is Spark's population ``skewness``.  The result is NULL below three
    values and 0 when all values are equal.
    """
    n = n.cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(sd_pop.isNull() | (sd_pop == 0), F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )
