"""Bootstrap confidence intervals of any statistic that is a function of sums over rows.

A replicate draws as many rows as its cell has, with replacement. No row is copied: a large cell is cut into blocks, the
draws are dealt to the blocks as random draws would fall on them, and each block returns its sums for every replicate.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.semantics import col

BLOCK_ROWS = 50_000


@dataclass(frozen=True)
class Statistic:
    """``value`` turns an array with one column for each of ``sums`` into one value for each row, NaN if undefined.

    A row in which one of ``sums`` is null doesn't count for this statistic.
    """

    name: str
    sums: tuple[Column, ...]
    value: Callable[[np.ndarray], np.ndarray]


def weighted_mean(name: str, y: str | Column, weight: str | Column) -> Statistic:
    w = col(weight)
    return Statistic(name, (w, w * col(y)), lambda s: s[:, 1] / s[:, 0])


def _slope(s: np.ndarray) -> np.ndarray:
    w, x, y, xx, xy = s.T
    spread = w * xx - x * x
    return np.where(spread > 1e-12 * w * xx, w * xy - x * y, np.nan) / np.where(spread > 0, spread, 1)


def weighted_slope(name: str, y: str | Column, x: str | Column, weight: str | Column) -> Statistic:
    """Least-squares slope of ``y`` on ``x``."""
    w, x, y = col(weight), col(x), col(y)
    return Statistic(name, (w, w * x, w * y, w * x * x, w * x * y), _slope)


def bootstrap(rows: DataFrame, by: Sequence[str], ids: Sequence[str], statistics: Sequence[Statistic],
              replicates: int = 1000, conf: float = 0.95, seed: int = 42) -> DataFrame:
    """(by, statistic, n_rows, value, valid_replicates, boot_se, ci_low, ci_high) of every cell of ``by``.

    ``value`` comes from all rows. ``ids`` tell rows apart, so that one ``seed`` always draws the same rows. Rows with
    a null in ``by`` take no part.
    """
    by, ids = list(by), list(ids)
    names, owners, columns = [], [], []
    for i, statistic in enumerate(statistics):
        known = F.lit(True)
        for c in statistic.sums:
            known = known & c.isNotNull()
        for c in statistic.sums:
            names.append(f"_s{len(names)}")
            owners.append(i)
            columns.append(F.when(known, c).otherwise(0.0).cast("double").alias(names[-1]))
    values = [(s.name, s.value) for s in statistics]
    owners = np.array(owners)
    rows = rows.dropna(subset=by).select(*by, *ids, *columns)
    sizes = rows.groupBy(*by).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("_blocks"))
    rows = rows.join(sizes, by).withColumn("_block", F.pmod(F.xxhash64(*ids), "_blocks").cast("int")).drop("_blocks")
    cell = [*rows.select(*by).schema]

    def random(key: tuple, *more: int) -> np.random.Generator:
        return np.random.default_rng([seed, zlib.crc32(repr([str(k) for k in key]).encode()), *more])

    def deal(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("_block", ignore_index=True)
        share = blocks["_n"] / blocks["_n"].sum()
        draws = random(key).multinomial(blocks["_n"].sum(), share, size=replicates)
        return blocks.drop(columns="_n").assign(_draws=list(draws.T))

    def draw(key: tuple, part: pd.DataFrame, dealt: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(ids, ignore_index=True)
        data, rng = part[names].to_numpy(), random(key[:-1], 1 + int(key[-1]))
        sums = [data.sum(0)]  # replicate 0 takes every row once
        for m in dealt["_draws"].iloc[0]:
            sums.append(np.bincount(rng.integers(0, len(data), m), minlength=len(data)) @ data)
        out = pd.DataFrame(np.array(sums), columns=names)
        out["_replicate"], out["_n"] = range(len(out)), len(data)
        return out.assign(**dict(zip(by, key)))[[*by, "_replicate", "_n", *names]]

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_replicate")
        sums, out = pdf[names].to_numpy(), []
        for i, (name, value) in enumerate(values):
            with np.errstate(all="ignore"):
                found = np.asarray(value(sums[:, owners == i]), float)
            exact, valid = found[0], found[1:][np.isfinite(found[1:])]
            low, high = np.quantile(valid, [(1 - conf) / 2, (1 + conf) / 2]) if len(valid) else (None, None)
            out.append((name, int(pdf["_n"].iloc[0]), exact if np.isfinite(exact) else None, len(valid),
                        valid.std(ddof=1) if len(valid) > 1 else None, low, high))
        out = pd.DataFrame(out, columns=["statistic", "n_rows", "value", "valid_replicates", "boot_se", "ci_low", "ci_high"])
        return out.assign(**pdf[by].iloc[0].to_dict())[[*by, *out.columns]]

    number = lambda name, kind: T.StructField(name, kind)
    blocks = rows.groupBy(*by, "_block").agg(F.count("*").alias("_n"))
    dealt = blocks.groupBy(*by).applyInPandas(deal, T.StructType(
        [*cell, number("_block", T.IntegerType()), number("_draws", T.ArrayType(T.LongType()))]))
    sums = rows.groupBy(*by, "_block").cogroup(dealt.groupBy(*by, "_block")).applyInPandas(draw, T.StructType(
        [*cell, number("_replicate", T.IntegerType()), number("_n", T.LongType()), *[number(n, T.DoubleType()) for n in names]]))
    merged = sums.groupBy(*by, "_replicate").agg(F.sum("_n").alias("_n"), *[F.sum(n).alias(n) for n in names])
    return merged.groupBy(*by).applyInPandas(summarise, T.StructType([
        *cell, number("statistic", T.StringType()), number("n_rows", T.LongType()), number("value", T.DoubleType()),
        number("valid_replicates", T.IntegerType()), *[number(n, T.DoubleType()) for n in ("boot_se", "ci_low", "ci_high")]]))
