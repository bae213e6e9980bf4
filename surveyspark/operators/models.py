"""Significance tests, effect sizes and least-squares models.

Everything data-sized happens in Spark aggregations:

* ANOVA / effect sizes: per-(year, group) sums, then squared deviations from the group means
  (a second pass against a broadcast table of group means, bounded by years x groups).
* Chi-square: the contingency table is a grouped count.
* OLS with categorical predictors: every predictor set here is a function of a few categorical
  cells plus one numeric column, so X'X and X'y are exact sums of per-cell sufficient statistics
  (n, sum t, sum t^2, sum y, sum t*y, sum y^2). Spark aggregates those per cell; the per-year
  solve of a small system runs in ``applyInPandas`` over the cell table (one small group per
  year), never on row-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.distributions import chi2_test_p, f_test_p
from .frame import classify

OUTCOME = "per_capita_income"


def anova_sums(rows: DataFrame, keys: Sequence[str], group: str, y: str) -> DataFrame:
    """Per key: k, n, ss_between, ss_within of ``y`` across ``group``."""
    keys = list(keys)
    g = rows.groupBy(*keys, group).agg(F.count(F.lit(1)).alias("n_g"), F.avg(y).alias("mean_g"))
    # group means: bounded by keys x groups, broadcast for the deviation pass
    dev = rows.join(F.broadcast(g.select(*keys, group, "mean_g")), [*keys, group]) \
        .groupBy(*keys).agg(F.sum((F.col(y) - F.col("mean_g")) ** 2).alias("ss_within"))
    tot = g.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("k"), F.sum("n_g").alias("n"),
        (F.sum(F.col("n_g") * F.col("mean_g")) / F.sum("n_g")).alias("mean"))
    gb = g.join(tot, keys).groupBy(*keys).agg(
        F.sum(F.col("n_g") * (F.col("mean_g") - F.col("mean")) ** 2).alias("ss_between"))
    return tot.join(gb, keys).join(dev, keys).select(*keys, "k", "n", "ss_between", "ss_within")


def anova_oneway(frame: DataFrame) -> DataFrame:
    from .profiles import high_achievers
    s = anova_sums(high_achievers(frame), ["year"], "group_label", OUTCOME)
    dfb = (F.col("k") - 1).cast("int")
    dfw = (F.col("n") - F.col("k")).cast("long")
    f = F.when((F.col("k") >= 2) & (dfw > 0) & (F.col("ss_within") > 0),
               (F.col("ss_between") / dfb) / (F.col("ss_within") / dfw))
    out = s.select("year", "k", "n", "ss_between", "ss_within", dfb.alias("df_between"),
                   dfw.alias("df_within"), f.alias("f"))
    out = out.withColumn("p_value", F.when(F.col("f").isNotNull(),
                                           f_test_p(F.col("f"), F.col("df_between").cast("double"),
                                                    F.col("df_within").cast("double"))))
    return out.withColumn("significant", F.col("p_value") < 0.05)


def chi_square_independence(frame: DataFrame) -> DataFrame:
    cells = classify(frame).groupBy("year", "group_label", "level").agg(F.count(F.lit(1)).alias("obs"))
    rows_t = cells.groupBy("year", "group_label").agg(F.sum("obs").alias("rt"))
    cols_t = cells.groupBy("year", "level").agg(F.sum("obs").alias("ct"))
    dims = cells.groupBy("year").agg(F.sum("obs").alias("n"), F.countDistinct("group_label").alias("r"),
                                     F.countDistinct("level").alias("c"))
    # full table including zero cells
    grid = rows_t.join(cols_t, "year").join(dims, "year") \
        .join(cells, ["year", "group_label", "level"], "left").fillna(0, ["obs"])
    exp = F.col("rt") * F.col("ct") / F.col("n")
    yates = (F.col("r") == 2) & (F.col("c") == 2)
    diff = F.when(yates, F.greatest(F.abs(F.col("obs") - exp) - 0.5, F.lit(0.0))).otherwise(F.abs(F.col("obs") - exp))
    stat = grid.groupBy("year", "n", "r", "c").agg(F.sum(diff ** 2 / exp).alias("chi2"))
    df = ((F.col("r") - 1) * (F.col("c") - 1)).cast("int")
    out = stat.select("year", "n", df.alias("df"), F.when(df > 0, F.col("chi2")).alias("chi2"))
    out = out.withColumn("p_value", F.when(F.col("df") > 0, chi2_test_p(F.col("chi2"), F.col("df").cast("double"))))
    return out.select("year", "n", "chi2", "df", "p_value")


def effect_sizes(frame: DataFrame) -> DataFrame:
    rows = classify(frame)
    high = rows.where(F.col("level") == "high")
    eta = anova_sums(high, ["year"], "group_label", OUTCOME).select(
        "year", F.try_divide(F.col("ss_between"), F.col("ss_between") + F.col("ss_within")).alias("eta_squared"))
    st = rows.groupBy("year", "group_label").agg(
        F.count(F.when(F.col("level") == "high", True)).alias("n_high"),
        F.count(F.when(F.col("level") == "low", True)).alias("n_low"),
        F.avg(F.when(F.col("level") == "high", F.col(OUTCOME))).alias("m_h"),
        F.avg(F.when(F.col("level") == "low", F.col(OUTCOME))).alias("m_l"),
        F.var_samp(F.when(F.col("level") == "high", F.col(OUTCOME))).alias("v_h"),
        F.var_samp(F.when(F.col("level") == "low", F.col(OUTCOME))).alias("v_l"))
    st = st.where((F.col("n_high") >= 2) & (F.col("n_low") >= 2))
    pooled = F.sqrt(((F.col("n_high") - 1) * F.col("v_h") + (F.col("n_low") - 1) * F.col("v_l"))
                    / (F.col("n_high") + F.col("n_low") - 2))
    st = st.withColumn("cohen_d", F.when(pooled > 0, (F.col("m_h") - F.col("m_l")) / pooled))
    return st.join(eta, "year", "left").select("year", "group_label", "n_high", "n_low", "cohen_d", "eta_squared")


# ---------------------------------------------------------------------------------------------
# least squares from per-cell sufficient statistics

def cell_moments(rows: DataFrame, keys: Sequence[str], cats: Sequence[str], t: str, y: str) -> DataFrame:
    tt, yy = F.col(t).cast("double"), F.col(y).cast("double")
    return rows.groupBy(*keys, *cats).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(tt).alias("st"), F.sum(tt * tt).alias("stt"),
        F.sum(yy).alias("sy"), F.sum(tt * yy).alias("sty"), F.sum(yy * yy).alias("syy"))


def _dummies(values: pd.Series, levels: list) -> np.ndarray:
    return np.stack([(values == lv).to_numpy(dtype=float) for lv in levels[1:]], axis=1) \
        if len(levels) > 1 else np.zeros((len(values), 0))


def _solve(xtx: np.ndarray, xty: np.ndarray, yty: float, sy: float, n: float):
    beta, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    ssr = float(yty - beta @ xty)
    sst = float(yty - sy * sy / n)
    return beta, max(ssr, 0.0), sst


def _xtx_from_cells(a: np.ndarray, cells: pd.DataFrame, t_cols: str):
    """Build X'X and X'y for rows x = [a_c, t*b_c] where b_c = a_c ('full'), [1] ('t'), or none."""
    n, st, stt = cells["n"].to_numpy(), cells["st"].to_numpy(), cells["stt"].to_numpy()
    sy, sty = cells["sy"].to_numpy(), cells["sty"].to_numpy()
    if t_cols == "none":
        b = np.zeros((len(cells), 0))
    elif t_cols == "t":
        b = np.ones((len(cells), 1))
    else:
        b = a
    aa = np.einsum("c,ci,cj->ij", n, a, a)
    ab = np.einsum("c,ci,cj->ij", st, a, b)
    bb = np.einsum("c,ci,cj->ij", stt, b, b)
    xtx = np.block([[aa, ab], [ab.T, bb]])
    xty = np.concatenate([np.einsum("c,ci->i", sy, a), np.einsum("c,ci->i", sty, b)])
    return xtx, xty


def ols_compare_cells(pdf: pd.DataFrame) -> pd.DataFrame:
    year = pdf["year"].iloc[0]
    g_levels = sorted(pdf["group_label"].unique())
    a_levels = sorted(pdf["age_group"].unique())
    gd, ad = _dummies(pdf["group_label"], g_levels), _dummies(pdf["age_group"], a_levels)
    n = float(pdf["n"].sum())
    sy, syy = float(pdf["sy"].sum()), float(pdf["syy"].sum())
    out = []
    specs = [("score", [], "t"), ("demographics", [gd, ad], "none"), ("full", [gd, ad], "t")]
    for name, blocks, tcols in specs:
        a = np.concatenate([np.ones((len(pdf), 1))] + blocks, axis=1)
        xtx, xty = _xtx_from_cells(a, pdf, tcols)
        p = xtx.shape[0] - 1
        _, ssr, sst = _solve(xtx, xty, syy, sy, n)
        r2 = 1.0 - ssr / sst if sst > 0 else None
        adj = 1.0 - (1.0 - r2) * (n - 1) / (n - p - 1) if r2 is not None and n - p - 1 > 0 else None
        out.append((year, name, int(n), p, r2, adj))
    return pd.DataFrame(out, columns=["year", "model", "n", "p", "r2", "adj_r2"])


OLS_COMPARE_SCHEMA = "year int, model string, n long, p int, r2 double, adj_r2 double"


def age_group(agep: str = "agep") -> F.Column:
    a = F.col(agep)
    return F.when(a.between(25, 34), "25-34").when(a.between(35, 44), "35-44") \
        .when(a.between(45, 54), "45-54").when(a.between(55, 65), "55-65")


def ols_compare(scored_adults: DataFrame) -> DataFrame:
    rows = scored_adults.where(F.col("total").isNotNull() & F.col("pincp").isNotNull()) \
        .withColumn("age_group", age_group())
    cells = cell_moments(rows, ["year"], ["group_label", "age_group"], "total", "pincp")
    return cells.groupBy("year").applyInPandas(ols_compare_cells, OLS_COMPARE_SCHEMA)


OLS_INTERACTION_SCHEMA = ("year int, position int, term string, estimate double, std_error double, "
                          "t_value double, n long")


def estimable(xtx: np.ndarray, order: list[int], tol: float = 1e-9) -> list[int]:
    """The terms, taken in ``order``, that are no linear combination of earlier ones."""
    scale = np.sqrt(np.where(np.diag(xtx) > 0, np.diag(xtx), 1.0))
    rest = xtx / np.outer(scale, scale)
    kept = []
    for i in order:
        if rest[i, i] > tol:
            kept.append(i)
            rest = rest - np.outer(rest[:, i], rest[i]) / rest[i, i]
    return kept


def ols_interaction_cells(pdf: pd.DataFrame) -> pd.DataFrame:
    """pincp ~ total * group * poverty_band, terms in the usual model-formula order.

    A term that the year's people cannot tell from earlier terms (say, of a group and poverty band that
    nobody is in) is left out of the model and reported with nulls.
    """
    year = pdf["year"].iloc[0]
    g_levels = sorted(pdf["group_label"].unique())
    p_levels = sorted(pdf["poverty_band"].unique())
    gd, pd_ = _dummies(pdf["group_label"], g_levels), _dummies(pdf["poverty_band"], p_levels)
    gp = np.concatenate([gd[:, [i]] * pd_[:, [j]] for i in range(gd.shape[1]) for j in range(pd_.shape[1])],
                        axis=1) if gd.shape[1] and pd_.shape[1] else np.zeros((len(pdf), 0))
    a = np.concatenate([np.ones((len(pdf), 1)), gd, pd_, gp], axis=1)
    g_names = [f"group_label{lv}" for lv in g_levels[1:]]
    p_names = [f"poverty_band{lv}" for lv in p_levels[1:]]
    gp_names = [f"{g}:{p}" for g in g_names for p in p_names]
    a_names = ["(Intercept)"] + g_names + p_names + gp_names
    b_names = ["total"] + [f"total:{x}" for x in g_names + p_names + gp_names]
    xtx, xty = _xtx_from_cells(a, pdf, "full")
    n = float(pdf["n"].sum())
    # formula order: intercept, total, group, band, total:group, total:band, group:band, total:group:band
    ng, npb = len(g_names), len(p_names)
    a_idx = list(range(a.shape[1]))
    b_off = a.shape[1]
    order = [0, b_off] + a_idx[1:1 + ng + npb] + [b_off + i for i in range(1, 1 + ng + npb)] \
        + a_idx[1 + ng + npb:] + [b_off + i for i in range(1 + ng + npb, a.shape[1])]
    names = a_names + b_names
    kept = estimable(xtx, order)
    inner = xtx[np.ix_(kept, kept)]
    beta, ssr, _ = _solve(inner, xty[kept], float(pdf["syy"].sum()), float(pdf["sy"].sum()), n)
    sigma2 = ssr / (n - len(kept)) if n > len(kept) else np.nan
    se = np.sqrt(np.diag(np.linalg.inv(inner)) * sigma2)
    found = pd.DataFrame({"estimate": beta, "std_error": se, "t_value": beta / np.where(se > 0, se, np.nan)}, index=kept)
    out = found.reindex(order).reset_index(drop=True)
    out.insert(0, "term", [names[i] for i in order])
    return out.assign(year=year, position=range(1, len(out) + 1), n=int(n))[
        ["year", "position", "term", "estimate", "std_error", "t_value", "n"]]


def ols_interaction(scored_adults: DataFrame) -> DataFrame:
    rows = scored_adults.where(F.col("total").isNotNull() & F.col("pincp").isNotNull())
    cells = cell_moments(rows, ["year"], ["group_label", "poverty_band"], "total", "pincp")
    return cells.groupBy("year").applyInPandas(ols_interaction_cells, OLS_INTERACTION_SCHEMA)
