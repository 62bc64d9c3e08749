"""Numeric helpers: half-to-even rounding, safe ratios and NaN handling."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: Column | str) -> Column:
    """Round a double to two places with ties to even: rint(v * 100) / 100."""
    return F.rint(_col(c).cast("double") * F.lit(100.0)) / F.lit(100.0)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator in double precision; null when either is null or the divisor is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """round2(numerator / denominator * 100), dividing first as the stored measures do."""
    return round2(ratio(numerator, denominator) * F.lit(100.0))


def nan_to_null(c: Column | str) -> Column:
    """Null for NaN; other values unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str) -> Column:
    """True for null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


# Room for 26 digits before the point and 12 after it.
WIDE = "decimal(38,12)"


def _wide_sum(c: Column) -> Column:
    """Decimal sum of a double column; null if a value or the sum does not fit, such as an infinite one."""
    wide = F.when(F.abs(c) < 1e25, c).try_cast(WIDE)
    return F.when(F.count(c) == F.count(wide), F.try_sum(wide).cast("double"))


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column for figures that are rounded afterwards; null when there are no values.

    A decimal sum does not depend on the order in which tasks add their parts, so a total on a rounding tie rounds alike on
    every run. Columns with values too large for it, infinite ones included, are summed as doubles.
    """
    c = _col(c)
    return F.coalesce(_wide_sum(c), F.sum(c))


def exact_avg(c: Column | str) -> Column:
    """Mean of a double column from exact_sum; null when there are no values."""
    c = _col(c)
    return F.try_divide(exact_sum(c), F.count(c))


_DOUBLE_COLUMNS = ("UPTIME_HOURS", "DOWNTIME_HOURS", "COST_USD", "LABOR_HOURS", "REWORK_HOURS",
                   "CYCLE_TIME_MIN", "EFFICIENCY_PCT", "PASS_RATE_PCT")


def exact_sql(sql: str) -> str:
    """Reference SQL with the compensated sums and means of DuckDB for the stored double columns."""
    names = "|".join(_DOUBLE_COLUMNS)
    return re.sub(rf"\bavg\(({names})\)", r"favg(\1)", re.sub(rf"\bsum\(({names})\)", r"fsum(\1)", sql))
