"""Exact medians and quantiles of cells of any size, with or without weights.

A cell (say, one group in one year) may hold a third of all rows, so its values are never gathered in
one task. Equal values are added up first, before anything is shuffled. Every value belongs to a narrow
bucket about 0.1 % wide; running totals over the buckets of a cell tell which one or two of them hold
its middle, and only their values are then put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.semantics import col

BUCKETS_PER_E = 1024


def value_bucket(v: Column) -> Column:
    """Number that never falls when ``v`` grows: 1024 buckets for each factor of e."""
    return F.signum(v) * F.floor(F.log1p(F.abs(v)) * BUCKETS_PER_E)


def _same(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [a[k].eqNullSafe(b[f"_{k}"]) for k in keys]


def exact_medians(df: DataFrame, keys: Sequence[str], value: str | Column, out: str = "med",
                  count_col: str = "n", p: float | Column = 0.5, weight: str | Column | None = None) -> DataFrame:
    """(keys, n, med) per cell: its rows and the exact median of its known values, null if it has none.

    The median of an even count is the mean of the middle two; another ``p`` gives the linearly
    interpolated quantile, and may be a column made of ``keys``. With ``weight`` (above 0) the median is
    the least value with more than half of the total weight at or below it, or its mean with the value
    before it where that one reaches exactly half.
    """
    keys = list(keys)
    p = p if isinstance(p, Column) else F.lit(float(p))

    def reaches(below: Column, upper: bool) -> Column:
        """Whether the lower or upper middle value is among those that weigh ``below`` together."""
        if weight is not None:
            return below * 2 > F.col("_total") if upper else below * 2 >= F.col("_total")
        at = (F.col("_total") - 1) * p
        return below > (F.ceil(at) if upper else F.floor(at))

    # Without weights, both uses of ``values`` below need the same columns, so Spark computes it once.
    amount = "_n" if weight is None else "_w"
    values = df.select(*keys, col(value).cast("double").alias("_v"), *([] if weight is None else [col(weight).alias("_w")])) \
        .groupBy(*keys, value_bucket(F.col("_v")).alias("_b"), "_v") \
        .agg(F.count(F.lit(1)).alias("_n"), *([] if weight is None else [F.sum("_w").alias("_w")]))
    cell = Window.partitionBy(*keys)
    before = F.col("_before")
    after = before + F.col("_in")
    middle = values.groupBy(*keys, "_b").agg(
        F.sum("_n").alias("_n"), F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col(amount))), F.lit(0)).alias("_in")) \
        .withColumns({"_rows": F.sum("_n").over(cell), "_total": F.sum("_in").over(cell),
                      "_before": F.coalesce(F.sum("_in").over(cell.orderBy("_b").rowsBetween(
                          Window.unboundedPreceding, -1)), F.lit(0))}) \
        .where((reaches(after, False) & ~reaches(before, False)) | (reaches(after, True) & ~reaches(before, True))
               | ((F.col("_total") == 0) & F.col("_b").isNull())) \
        .select(*[F.col(k).alias(f"_{k}") for k in [*keys, "_b"]], "_rows", "_total", "_before")
    inside = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    found = values.join(middle, _same(values, middle, [*keys, "_b"])) \
        .withColumn("_upto", F.col("_before") + F.sum(amount).over(inside)) \
        .groupBy(*keys, "_rows", "_total").agg(
            F.min(F.when(reaches(F.col("_upto"), False), F.col("_v"))).alias("_lo"),
            F.min(F.when(reaches(F.col("_upto"), True), F.col("_v"))).alias("_hi"))
    at = (F.col("_total") - 1) * p
    share = F.lit(0.5) if weight is not None else at - F.floor(at)
    return found.select(*keys, F.col("_rows").alias(count_col),
                        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * share).alias(out))


def medians_by_weights(df: DataFrame, keys: Sequence[str], value: str, weights: str, sets: int) -> DataFrame:
    """(keys, weight_set, med) per cell: the weighted median of ``value`` under each of ``sets`` sets of weights.

    ``weights`` is an array with one weight (above 0, or null) for each set, numbered from 0. The running totals of
    all sets stand side by side, so that only rows of the few buckets that hold a median are repeated for each set.
    """
    keys = list(keys)
    values = df.select(*keys, value_bucket(F.col(value)).alias("_b"), F.col(value).cast("double").alias("_v"),
                       F.col(weights).alias("_ws")).where(F.col("_v").isNotNull())
    cell = Window.partitionBy(*keys)
    earlier = cell.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0.0)
    buckets = values.groupBy(*keys, "_b").agg(
        *[F.coalesce(F.sum(F.get("_ws", F.lit(i))), none).alias(f"_in{i}") for i in range(sets)])
    totals = buckets.select(*keys, "_b", F.array(*[F.struct(
        F.lit(i).alias("set"), F.col(f"_in{i}").alias("own"), F.sum(f"_in{i}").over(cell).alias("total"),
        F.coalesce(F.sum(f"_in{i}").over(earlier), none).alias("before")) for i in range(sets)]).alias("_sums"))

    def holds_middle(x: Column) -> Column:
        before, after, total = x["before"] * 2, (x["before"] + x["own"]) * 2, x["total"]
        return ((after >= total) & (before < total)) | ((after > total) & (before <= total))

    middle = totals.select(*[F.col(k).alias(f"_{k}") for k in [*keys, "_b"]],
                           F.explode(F.filter("_sums", holds_middle)).alias("_sum"))
    inside = Window.partitionBy(*keys, "weight_set", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    # one or two buckets for each cell and set of weights
    found = values.join(F.broadcast(middle), _same(values, middle, [*keys, "_b"])) \
        .select(*keys, "_b", "_v", F.col("_sum.set").alias("weight_set"), F.col("_sum.total").alias("_total"),
                F.col("_sum.before").alias("_before"), F.get("_ws", F.col("_sum.set")).alias("_w")).where("_w > 0") \
        .withColumn("_upto", (F.col("_before") + F.sum("_w").over(inside)) * 2) \
        .groupBy(*keys, "weight_set").agg(F.min(F.when(F.col("_upto") >= F.col("_total"), F.col("_v"))).alias("_lo"),
                                          F.min(F.when(F.col("_upto") > F.col("_total"), F.col("_v"))).alias("_hi"))
    return found.select(*keys, "weight_set", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * 0.5).alias("med"))


class MedianOf:
    """An exact median (or ``p`` quantile) among the columns of ``agg_with_medians``."""

    def __init__(self, value: str | Column, name: str, p: float = 0.5):
        self.value = col(value)
        self.name = name
        self.p = p


def agg_with_medians(df: DataFrame, keys: Sequence[str], *cols: Column | MedianOf,
                     weight: str | Column | None = None) -> DataFrame:
    """``df.groupBy(keys).agg(cols)`` where ``cols`` may include ``MedianOf``, weighted by ``weight``.

    All medians come from one pass over ``df``, the other aggregates from a second one.
    """
    keys = list(keys)
    medians = [c for c in cols if isinstance(c, MedianOf)]
    plain = df.groupBy(*keys).agg(*[c for c in cols if not isinstance(c, MedianOf)])
    tall = df.select(*keys, (F.lit(1) if weight is None else col(weight)).alias("_weight"), F.inline(F.array(*[
        F.struct(F.lit(i).alias("_which"), F.lit(m.p).alias("_p"), m.value.cast("double").alias("_value"))
        for i, m in enumerate(medians)])))
    found = exact_medians(tall, [*keys, "_which", "_p"], "_value", p=F.col("_p"),
                          weight=None if weight is None else "_weight")
    wide = found.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        *[F.max(F.when(F.col("_which") == i, F.col("med"))).alias(m.name) for i, m in enumerate(medians)])
    rest = iter(plain.columns[len(keys):])
    names = [c.name if isinstance(c, MedianOf) else next(rest) for c in cols]
    return plain.join(wide, _same(plain, wide, keys), "left").select(*keys, *names)
