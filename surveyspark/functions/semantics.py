"""Column helpers with survey-analysis NULL semantics.

* A flag built from a NULL condition stays NULL (so ``avg`` over the flag skips it).
* Division by zero gives NULL instead of failing under ANSI mode.
* Coded values that are not numbers parse to NULL (``try_cast``), never to an error.
* Medians are exact: mean of the two middle values for an even count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Text without leading and trailing white space (blanks, tabs, line breaks)."""
    return F.btrim(col(c), F.lit(" \t\n\r\f\v"))


def to_int(c: str | Column) -> Column:
    """Lenient integer parse of a code: 'bb', '' or junk -> NULL, '09' -> 9."""
    return col(c).try_cast("int")


def to_double(c: str | Column) -> Column:
    return col(c).try_cast("double")


def flag(cond: Column) -> Column:
    """1 when cond is true, 0 when false, NULL when cond is NULL."""
    return F.when(cond, F.lit(1)).when(~cond, F.lit(0))


def flag_or_zero(cond: Column) -> Column:
    """1 when cond is true, else 0 (a NULL condition counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def in_set(c: str | Column, values: Sequence) -> Column:
    """Membership that is FALSE (not NULL) for a NULL value."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.when(den != 0, num / den)


def pct(num: Column, den: Column) -> Column:
    return safe_div(num * 100.0, den)


def rate_pct(c: str | Column) -> Column:
    """100 x mean of a 0/1 flag over its non-NULL rows (aggregate)."""
    return F.avg(col(c)) * 100.0


def median(c: str | Column) -> Column:
    """Exact median (mean of the middle two values for an even count)."""
    return F.median(col(c))


def range_of(c: str | Column) -> Column:
    """max - min (aggregate)."""
    return F.max(col(c)) - F.min(col(c))


def right_closed_band(c: str | Column, breaks: Sequence[float], labels: Sequence[str] | None = None) -> Column:
    """Interval label of ``(b[i], b[i+1]]``; values at or below the first break or above the last
    get NULL."""
    x = col(c)
    out = None
    for i in range(len(breaks) - 1):
        lo, hi = breaks[i], breaks[i + 1]
        lab = labels[i] if labels else f"({_fmt(lo)},{_fmt(hi)}]"
        cond = (x > lo) & (x <= hi)
        out = F.when(cond, F.lit(lab)) if out is None else out.when(cond, F.lit(lab))
    return out


def _fmt(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else str(v)


def first_match(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """Ordered first-match recode: the label of the first true condition, else ``default``.

    A NULL condition is not true, so evaluation falls through to the next rule.
    """
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default)) if default is not None else out


def band_by_thresholds(x: Column, bands: Sequence[tuple[float, str]], default: str | None) -> Column:
    """``x > t`` bands checked in order (highest threshold first)."""
    return first_match([(x > t, lab) for t, lab in bands], default)
