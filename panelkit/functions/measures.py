"""Measures on the debt range, the quarterly time axis and growth rates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.parsing import as_column, finite, nan_to_null

# Quadrant labels of the debt-versus-population growth classification.
BOTH_UP = "Debt ↑ | Pop ↑"
DEBT_UP_ONLY = "Debt ↑ | Pop ↓/flat"
POP_UP_ONLY = "Debt ↓/flat | Pop ↑"
NEITHER_UP = "Debt ↓/flat | Pop ↓/flat"
BUCKETS = (BOTH_UP, DEBT_UP_ONLY, POP_UP_ONLY, NEITHER_UP)

# Years for which the panel carries a population estimate column.
POPULATION_YEARS = (2020, 2021, 2022)


def population_column(year: int) -> str:
    return f"POPESTIMATE{year}"


def midpoint(low: Column | str, high: Column | str) -> Column:
    """Mean of the bounds that are present; one bound gives that bound, none gives null."""
    lo, hi = as_column(low), as_column(high)
    both = (lo + hi) / F.lit(2.0)
    return nan_to_null(F.coalesce(both, lo, hi))


def period_label(year: Column | str, qtr: Column | str) -> Column:
    """'2020-Q1'; null when either part is null (concat, unlike concat_ws, keeps nulls)."""
    return F.concat(as_column(year).cast("string"), F.lit("-Q"), as_column(qtr).cast("string"))


def time_order(year: Column | str, qtr: Column | str) -> Column:
    """Sort key year*10 + qtr used to order a series."""
    return as_column(year) * F.lit(10) + as_column(qtr)


def quarter_number(year: Column | str, qtr: Column | str) -> Column:
    """Consecutive quarter count year*4 + qtr, for measuring gaps."""
    return as_column(year) * F.lit(4) + as_column(qtr)


def fractional_year(year: Column | str, qtr: Column | str) -> Column:
    """year + (qtr - 1) / 4, the time axis for growth rates."""
    return as_column(year).cast("double") + (as_column(qtr).cast("double") - F.lit(1.0)) / F.lit(4.0)


def cagr(start: Column | str, end: Column | str, years: Column | str) -> Column:
    """Compound annual growth rate (end/start)^(1/years) - 1.

    Null unless all three inputs are finite and above zero.  The division only
    happens under that guard, so ANSI mode never sees a zero divisor.
    """
    s, e, t = as_column(start), as_column(end), as_column(years)
    valid = finite(s) & finite(e) & finite(t) & (s > 0) & (e > 0) & (t > 0)
    return F.when(valid, F.pow(e / s, F.lit(1.0) / t) - F.lit(1.0))


def is_up(rate: Column | str) -> Column:
    """Growth strictly above zero; a missing rate counts as down or flat."""
    return F.coalesce(as_column(rate) > 0, F.lit(False))


def growth_bucket(debt_rate: Column | str, pop_rate: Column | str) -> Column:
    debt_up, pop_up = is_up(debt_rate), is_up(pop_rate)
    return (
        F.when(debt_up & pop_up, F.lit(BOTH_UP))
        .when(debt_up, F.lit(DEBT_UP_ONLY))
        .when(pop_up, F.lit(POP_UP_ONLY))
        .otherwise(F.lit(NEITHER_UP))
    )


def growth_gap(debt_rate: Column | str, pop_rate: Column | str) -> Column:
    """Debt rate minus population rate; null if either is null."""
    return as_column(debt_rate) - as_column(pop_rate)


def percent(rate: Column | str) -> Column:
    return as_column(rate) * F.lit(100.0)


def round_half_even(value: Column | str, places: int = 2) -> Column:
    """Scale, round half to even, scale back: the way NumPy rounds a float column.

    Spark's bround rounds the shortest decimal form instead, which differs on
    values such as 1.015 whose binary value lies just below the half.
    """
    scale = F.lit(float(10**places))
    return F.rint(as_column(value) * scale) / scale


def ratio_to_positive(value: Column | str, base: Column | str) -> Column:
    """value / base, null unless base is finite and above zero (and value present)."""
    v, b = as_column(value), as_column(base)
    return F.when(finite(b) & (b > 0) & v.isNotNull(), v / b)


def rebased(value: Column | str, base: Column | str) -> Column:
    """value / base * 100 when the base is present and non-zero, else the value unchanged."""
    v, b = as_column(value), as_column(base)
    return F.when(b.isNotNull() & (b != 0), v / b * F.lit(100.0)).otherwise(v)


def population_for_year(
    year: Column | str, columns: Iterable[str], years: Iterable[int] = POPULATION_YEARS
) -> Column:
    """The population estimate of the row's own year, null for other years.

    Only estimate columns present in `columns` are used; no interpolation.
    """
    present = set(columns)
    y = as_column(year)
    expr = None
    for yr in years:
        name = population_column(yr)
        if name not in present:
            continue
        branch = F.col(name).cast("double")
        expr = F.when(y == yr, branch) if expr is None else expr.when(y == yr, branch)
    return F.lit(None).cast("double") if expr is None else expr
