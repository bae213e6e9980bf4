"""Upper-tail probabilities of the F and chi-square distributions as vectorised pandas UDFs.

Test statistics are computed by Spark aggregations; only the tail probability of the few resulting
rows is evaluated here. On a logarithmic scale both densities have one smooth peak, also for billions
of degrees of freedom, so plain quadrature of the density gives the tail.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(20)
_NEGLIGIBLE = 45.0  # e^-45 of the largest density adds nothing to a double


def _log_area(height: Callable, start: float, direction: int, width: float) -> float:
    """Log of the area under ``exp(height)`` from ``start`` on in one direction.

    ``height`` is concave with its maximum 0 at 0, and ``width`` is about the peak's.
    """
    top = 0.0 if start * direction < 0 else start
    far = width
    while height(top + direction * far) > height(top) - _NEGLIGIBLE:
        far *= 1.5
    near = max(-far - 20 * width, (start - top) * direction)
    edges = np.linspace(near, far, 65)
    half = (edges[1] - edges[0]) / 2
    at = top + direction * ((edges[:-1] + half)[:, None] + half * _NODES)
    return float(height(top) + np.log((np.exp(height(at) - height(top)) * _WEIGHTS).sum() * half))


def _upper(height: Callable, at: float, width: float) -> float:
    """Share of the area under ``exp(height)`` that lies above ``at``."""
    odds = _log_area(height, at, -1, width) - _log_area(height, at, 1, width)
    return math.exp(-odds) / (1 + math.exp(-odds)) if odds > 0 else 1 / (1 + math.exp(odds))


def f_upper_tail(f: float, d1: float, d2: float) -> float | None:
    """P(F > f). With x = log F, the log density is d1/2 x - (d1 + d2)/2 log(1 + w (e^x - 1)), w = d1/(d1 + d2)."""
    if any(map(_bad, (f, d1, d2))) or d1 <= 0 or d2 <= 0:
        return None
    if f <= 0 or math.isinf(f):
        return 1.0 if f <= 0 else 0.0
    total = d1 + d2
    return _upper(lambda x: (d1 * x - total * np.log1p(d1 / total * np.expm1(x))) / 2, math.log(f),
                  math.sqrt(2 * total / d1 / d2))


def chi2_upper_tail(x: float, df: float) -> float | None:
    """P(X > x). With y = log(X / df), the log density is df/2 (y - (e^y - 1))."""
    if _bad(x) or _bad(df) or df <= 0:
        return None
    if x <= 0 or math.isinf(x):
        return 1.0 if x <= 0 else 0.0
    return _upper(lambda y: df / 2 * (y - np.expm1(y)), math.log(x / df), math.sqrt(2 / df))


def _bad(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


@pandas_udf(DoubleType())
def f_test_p(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series([f_upper_tail(a, b, c) for a, b, c in zip(f, d1, d2)], dtype="float64")


@pandas_udf(DoubleType())
def chi2_test_p(x: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([chi2_upper_tail(a, b) for a, b in zip(x, df)], dtype="float64")
