"""Propensity-score matching inside occupation blocks, then the ratio on the matched set.

Treatment and covariates are parameters. Covariates have few values (flags, groups, whole years of age),
so people with the same values form a cell and share one score. Both steps then work on cells, not people:

* logistic regression per year and block on the counts of each cell, by Newton's method;
* nearest-neighbour matching without replacement, one to one and from the highest score down, which
  says how many treated and untreated people of each cell are matched;
* the matched people of a cell are its first ones in a hash order, found with the distributed rank.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.recode import GROUP_LABELS, occupation_group
from .frame import add_deciles, classify
from .gaps import OUTCOME, gap_ratio
from .ranking import rank_within
from .resample import hash_uniform

COVARIATES = ["has_bachelors", "is_married", "children_at_home", "full_time", "age"]
# penalty on the coefficients: keeps scores inside (0, 1) in blocks that the covariates separate fully
RIDGE = 0.01


def _scores(cells: pd.DataFrame, covariates: Sequence[str]) -> np.ndarray:
    """Probability of treatment of every cell."""
    x = pd.get_dummies(cells[list(covariates)], drop_first=True).to_numpy(float)
    x = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1.0)
    x = np.column_stack([np.ones(len(x)), x])
    n, t = cells["n"].to_numpy(float), cells["n_t"].to_numpy(float)
    beta = np.zeros(x.shape[1])
    step = np.ones_like(beta)
    while np.abs(step).max() > 1e-8:
        p = 1.0 / (1.0 + np.exp(-(x @ beta)))
        hess = x.T @ (x * (n * p * (1 - p))[:, None]) + RIDGE * np.eye(len(beta))
        step = np.linalg.solve(hess, x.T @ (t - n * p) - RIDGE * beta)
        step /= max(1.0, np.abs(step).max())
        beta += step
    return 1.0 / (1.0 + np.exp(-(x @ beta)))


def _match_block(pdf: pd.DataFrame, covariates: Sequence[str]) -> pd.DataFrame:
    pdf = pdf.reset_index(drop=True)
    score = _scores(pdf, covariates)
    n_t = pdf["n_t"].to_numpy(np.int64)
    avail = (pdf["n"] - pdf["n_t"]).to_numpy(np.int64).copy()
    t_take = np.zeros(len(pdf), np.int64)
    c_take = np.zeros(len(pdf), np.int64)
    max_d = 0.0
    for i in np.argsort(-score, kind="stable"):
        need = int(n_t[i])
        while need > 0 and avail.sum() > 0:
            d = np.where(avail > 0, np.abs(score - score[i]), np.inf)
            j = int(np.argmin(d))
            k = int(min(need, avail[j]))
            avail[j] -= k
            need -= k
            t_take[i] += k
            c_take[j] += k
            max_d = max(max_d, float(d[j]))
    out = pdf[["year", "block", *covariates]].copy()
    out["score"] = score
    out["t_take"] = t_take
    out["c_take"] = c_take
    out["max_distance"] = max_d
    out["block_rows"] = pdf["n"].sum()
    return out


def matched_set(frame: DataFrame, seed: int = 5, treatment: Column | None = None,
                covariates: Sequence[str] = COVARIATES) -> DataFrame:
    """People matched one to one within their year and occupation block.

    ``treatment`` is a condition on frame columns; by default, belonging to any but the first group.
    Every block with people on both sides is matched, however small; ``block_rows`` is its size. People
    with an unknown covariate or occupation take no part.
    """
    treatment = F.col("group_label") != GROUP_LABELS[0] if treatment is None else treatment
    cell = ["year", "block", *covariates]
    rows = frame.where(F.col("agep").between(30, 50) & F.col("occp").isNotNull()) \
        .withColumns({"block": occupation_group("occp"), "age": F.col("agep").cast("int"),
                      "treated": treatment.cast("int")}).dropna(subset=[*cell, "treated"])
    ranked = rank_within(rows.withColumn("_u", hash_uniform(seed, "serialno", "sporder")), [*cell, "treated"],
                         ["_u", "serialno", "sporder"], rank_col="_k", count_col=None)
    counts = ranked.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), F.sum("treated").alias("n_t"))
    types = ", ".join(f"{c} {counts.schema[c].dataType.simpleString()}" for c in cell)
    plan = counts.groupBy("year", "block").applyInPandas(
        lambda pdf: _match_block(pdf, covariates),
        f"{types}, score double, t_take long, c_take long, max_distance double, block_rows long")
    take = F.when(F.col("treated") == 1, F.col("t_take")).otherwise(F.col("c_take"))
    return ranked.join(plan, cell).where(F.col("_k") < take).drop("_k", "_u")


def matched_ratio(frame: DataFrame, seed: int = 5, treatment: Column | None = None,
                  covariates: Sequence[str] = COVARIATES) -> DataFrame:
    """The ratio per year among matched people, with income deciles formed among them."""
    m = matched_set(frame, seed, treatment, covariates).drop("income_decile", "income_quintile")
    m = add_deciles(m, OUTCOME, decile_col="income_decile")
    summary = m.groupBy("year").agg(
        F.countDistinct("block").cast("int").alias("blocks"), F.min("block_rows").alias("smallest_block"),
        F.sum("treated").alias("matched_pairs"), F.max("max_distance").alias("max_distance"))
    r = gap_ratio(classify(m, ages=None), ["year"])
    return summary.join(r, "year", "left").select(
        "year", "blocks", "smallest_block", "matched_pairs", "max_distance", "n_high", "n_low", "between_range",
        "avg_within_gap", "ratio")
