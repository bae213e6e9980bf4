"""Missing-value injection, chained-equation imputation with predictive mean matching, and the
within/between ratio pooled over imputed copies.

Imputed copies are a column (``imputation`` = 1..m), so every step runs once for all copies.

One PMM step for a target column:

1. fit least squares of the target on the predictors over rows where it is observed, from
   per-(year, imputation, group) sufficient statistics (a small table), then draw perturbed
   coefficients (normal draw around the estimate, residual variance from a chi-square draw);
2. predict with the estimate for observed rows and with the draw for missing rows;
3. order predictions per (year, imputation) with the distributed exact rank, once;
4. each missing row takes the observed value of one of the ``donors`` observed rows around its
   position (chosen by a hash of the seed and the row key), or of any row with the same prediction as
   that one. Ordered rows pass by in blocks, and nearly all find their donor in their own block. Rows at
   the edges of blocks find it through an equi-join on the observed rank.

Observed cells are never changed, and only rows with a filled cell are written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frame import MAX_YEARS, TIE_BREAK, classify
from .gaps import gap_ratio
from .ranking import rank_within, tiles_within
from ..session import Workspace, ensure_checkpoint_dir
from .resample import hash_uniform


def inject_missing(frame: DataFrame, seed: int = 7, p_income: float = 0.10, p_degree: float = 0.05,
                   p_degree_low: float = 0.15, low_deciles: int = 3) -> DataFrame:
    """Mask income completely at random and degree more often in low-income deciles."""
    u_inc = hash_uniform(seed, F.lit(1), *TIE_BREAK)
    u_deg = hash_uniform(seed, F.lit(2), *TIE_BREAK)
    p_deg = F.when(F.col("income_decile") <= low_deciles, p_degree + p_degree_low).otherwise(p_degree)
    return frame.select(
        "serialno", "sporder", "year", "group_label", "income_decile",
        F.when(u_inc >= p_income, F.col("per_capita_income")).alias("income_masked"),
        F.when(u_deg >= p_deg, F.col("has_bachelors")).alias("degree_masked"),
        *[c for c in ("agep",) if c in frame.columns])


FIT_SCHEMA = ("year int, imputation int, group_label string, b0 double, b1 double, b2 double, "
              "d0 double, d1 double, d2 double")


def _fit_and_draw(seed: int, salt: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        year, imp = int(pdf["year"].iloc[0]), int(pdf["imputation"].iloc[0])
        levels = sorted(pdf["group_label"].unique())
        g = len(levels)
        k = g + 2
        xtx, xty = np.zeros((k, k)), np.zeros(k)
        yty, n = 0.0, 0.0
        for _, r in pdf.iterrows():
            gi = levels.index(r["group_label"])
            a = np.zeros(g)
            a[gi] = 1.0
            # columns: one indicator per group (no separate intercept), x1, x2
            s1, s2 = r["s1"], r["s2"]
            block = np.zeros((k, k))
            block[:g, :g] = np.outer(a, a) * r["n"]
            block[:g, g] = a * s1
            block[:g, g + 1] = a * s2
            block[g, :g] = a * s1
            block[g + 1, :g] = a * s2
            block[g, g] = r["s11"]
            block[g + 1, g + 1] = r["s22"]
            block[g, g + 1] = block[g + 1, g] = r["s12"]
            xtx += block
            xty += np.concatenate([a * r["sy"], [r["s1y"], r["s2y"]]])
            yty += r["syy"]
            n += r["n"]
        beta, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
        df = max(n - np.linalg.matrix_rank(xtx), 1.0)
        ssr = max(yty - beta @ xty, 0.0)
        rng = np.random.default_rng([seed, salt, year, imp])
        sigma = np.sqrt(ssr / rng.chisquare(df))
        cov = np.linalg.pinv(xtx)
        try:
            chol = np.linalg.cholesky(cov + np.eye(k) * 1e-12 * np.trace(cov))
        except np.linalg.LinAlgError:
            chol = np.zeros((k, k))
        draw = beta + sigma * chol @ rng.standard_normal(k)
        rows = [(year, imp, lv, float(beta[i]), float(beta[g]), float(beta[g + 1]),
                 float(draw[i]), float(draw[g]), float(draw[g + 1])) for i, lv in enumerate(levels)]
        return pd.DataFrame(rows, columns=["year", "imputation", "group_label", "b0", "b1", "b2", "d0", "d1", "d2"])
    return fit


BLOCK_ROWS = 1_000_000  # ordered rows that a task holds at once
DONOR_FIELDS = [T.StructField("_donor", T.DoubleType()), T.StructField("_open", T.BooleanType())]


def _block_donors(block: pa.Table, donors: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(donor values, whether a row has one, whether it is open) for consecutive rows of the order.

    A row with a gap is open if its donors may lie outside the block; an observed row is open if rows of other
    blocks may need it. Rows with the same prediction are open together.
    """
    column = lambda name: block.column(name).to_numpy()
    rows, obs, pred = len(block), column("_obs").astype(bool), column("_pred")
    begins = np.ones(rows, bool)
    begins[1:] = np.any([column(k)[1:] != column(k)[:-1] for k in ("year", "imputation", "_known")], axis=0)
    part = np.cumsum(begins) - 1  # number of the year and copy within the block
    value, found, is_open = np.zeros(rows), np.zeros(rows, bool), ~column("_known").astype(bool)
    at_obs, at_gap = np.flatnonzero(obs), np.flatnonzero(~obs)
    if not len(at_obs):
        is_open |= (part == 0) | (part == part[-1])
        return value, found, is_open
    known, of = pred[at_obs], part[at_obs]
    first, end = np.searchsorted(of, np.arange(part[-1] + 1)), np.searchsorted(of, np.arange(part[-1] + 1), "right")
    new = np.ones(len(at_obs), bool)
    new[1:] = (known[1:] != known[:-1]) | (of[1:] != of[:-1])
    run = np.cumsum(new) - 1
    low = np.flatnonzero(new)
    high = np.append(low[1:], len(at_obs)) - 1
    # the first part may have begun in an earlier block, the last one may go on in a later block
    if end[0]:
        is_open[at_obs[run <= run[min(donors, end[0] - 1)]]] = True
    if first[-1] < end[-1]:
        is_open[at_obs[run >= run[max(len(at_obs) - 1 - donors, first[-1])]]] = True

    mine = part[at_gap]
    start, stop = first[mine], end[mine]
    want = np.cumsum(obs)[at_gap] + block.column("_step").to_numpy()[at_gap].astype(np.int64)
    some = stop > start
    at = np.where(some, np.clip(want, start, stop - 1), 0)
    lowest, highest = low[run[at]], high[run[at]]
    outside = ((mine == 0) & (~some | (want < start) | (lowest == start))) \
        | ((mine == part[-1]) & (~some | (want >= stop) | (highest == stop - 1)))
    pick = lowest + np.floor(column("_again")[at_gap] * (highest - lowest + 1)).astype(np.int64)
    is_open[at_gap] |= outside
    value[at_gap], found[at_gap] = column("_value")[at_obs[pick]], some & ~is_open[at_gap]
    return value, found, is_open


def _near_donors(donors: int, block_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the value that each row with a gap takes, where the block at hand is enough to tell, and ``_open``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while True:
            held, size = [], 0
            for batch in batches:
                held.append(batch)
                size += len(batch)
                if size >= block_rows:
                    break
            if not size:
                return
            block = pa.Table.from_batches(held)
            value, found, is_open = _block_donors(block, donors)
            yield from block.append_column("_donor", pa.array(value, mask=~found)) \
                .append_column("_open", pa.array(is_open)).to_batches()
    return scan


def pmm_step(rows: DataFrame, target: str, filled: str, x1: str, x2: str, seed: int, salt: int,
             donors: int = 5, copies: int = 5) -> DataFrame:
    """Replace ``filled`` for rows whose ``target`` is NULL by a PMM donor value."""
    keys = ["year", "imputation"]
    obs = rows.where(F.col(target).isNotNull())
    y, a, b = F.col(target).cast("double"), F.col(x1).cast("double"), F.col(x2).cast("double")
    moments = obs.groupBy(*keys, "group_label").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(a).alias("s1"), F.sum(b).alias("s2"),
        F.sum(a * a).alias("s11"), F.sum(b * b).alias("s22"), F.sum(a * b).alias("s12"),
        F.sum(y).alias("sy"), F.sum(a * y).alias("s1y"), F.sum(b * y).alias("s2y"), F.sum(y * y).alias("syy"))
    # coefficients: years x imputations x groups rows, checkpointed to the shared folder so the
    # rank passes below reuse them instead of refitting
    ensure_checkpoint_dir(rows.sparkSession)
    coefs = moments.groupBy(*keys).applyInPandas(_fit_and_draw(seed, salt), FIT_SCHEMA).checkpoint(eager=True)
    is_obs = F.col(target).isNotNull()
    pred = F.when(is_obs, F.col("b0") + F.col("b1") * a + F.col("b2") * b) \
        .otherwise(F.col("d0") + F.col("d1") * a + F.col("d2") * b)
    u = hash_uniform(seed, F.lit(salt), "imputation", *TIE_BREAK)
    again = hash_uniform(seed + 1, F.lit(salt), "imputation", *TIE_BREAK)
    # only rows with a gap take their columns along, the others just offer a value
    carried = [c for c in rows.columns if c not in (*keys, target)]
    scored = rows.join(F.broadcast(coefs), [*keys, "group_label"], "left").select(
        *keys, *TIE_BREAK, F.coalesce(pred, F.lit(0.0)).alias("_pred"), is_obs.alias("_obs"), y.alias("_value"),
        F.when(~is_obs, F.floor(u * donors).cast("int") - donors // 2).alias("_step"),
        F.when(~is_obs, again).alias("_again"), F.when(~is_obs, F.struct(*carried)).alias("_row"))
    ranked = rank_within(scored, keys, ["_pred", *TIE_BREAK], rank_col=None, count_col=None, max_groups=MAX_YEARS * copies,
                         counted="_obs", only_order=TIE_BREAK, scan=(_near_donors(donors, BLOCK_ROWS), DONOR_FIELDS))
    found = ranked.where("not _obs and not _open").select(*keys, "_row", "_donor")
    # the few rows whose donors may lie in another block look them up by their place in the whole order
    o_r, m_r = ranked.where("_obs and _open"), ranked.where("not _obs and _open")
    # a key without observed rows keeps its current fill
    missing = m_r.select(*keys, "_row", "_again", F.greatest(F.lit(0), F.least(
        F.col("_before") + F.col("_step"), F.col("_total") - 1)).alias("_at"))
    nearest = o_r.select(*keys, F.col("_before").alias("_at"), "_pred")
    tied = o_r.groupBy(*keys, "_pred").agg(F.min("_before").alias("_low"), F.max("_before").alias("_high"))
    missing = missing.join(nearest, [*keys, "_at"], "left").join(tied, [*keys, "_pred"], "left").withColumn(
        "_at", F.col("_low") + F.floor(F.col("_again") * (F.col("_high") - F.col("_low") + 1)).cast("long"))
    donor_vals = o_r.select(*keys, F.col("_before").alias("_at"), F.col("_value").alias("_donor"))
    looked_up = missing.join(donor_vals, [*keys, "_at"], "left").select(*keys, "_row", "_donor")
    filled_rows = found.unionByName(looked_up).select(*keys, "_row.*", "_donor").withColumns({
        filled: F.coalesce("_donor", filled), target: F.lit(None).cast(rows.schema[target].dataType)}).select(*rows.columns)
    # observed rows stay where they are: only filled ones are written
    return rows.where(is_obs).withColumn(filled, F.col(target)).unionByName(Workspace(rows.sparkSession).result(filled_rows))


def impute_chained_pmm(masked: DataFrame, m: int = 5, iterations: int = 2, donors: int = 5,
                       seed: int = 11) -> DataFrame:
    """``m`` completed copies: income_filled and degree_filled, with flags of what was imputed.

    ``masked`` carries serialno, sporder, year, group_label, agep, income_masked, degree_masked.
    """
    # the rows are written once; every step reads them and makes the copies anew
    masked = Workspace(masked.sparkSession).result(masked.select(
        "serialno", "sporder", "year", "group_label", "agep", "income_masked", "degree_masked"))
    rows = masked.withColumn("imputation", F.explode(F.sequence(F.lit(1), F.lit(int(m)))))
    init = masked.groupBy("year").agg(F.avg("income_masked").alias("_mi"), F.avg("degree_masked").alias("_md"))
    rows = rows.join(F.broadcast(init), "year").withColumns({
        "income_filled": F.coalesce(F.col("income_masked"), F.col("_mi")),
        "degree_filled": F.coalesce(F.col("degree_masked").cast("double"), F.round("_md"))}).drop("_mi", "_md")
    for it in range(iterations):
        rows = pmm_step(rows, "income_masked", "income_filled", "agep", "degree_filled", seed, 2 * it, donors, m)
        rows = pmm_step(rows, "degree_masked", "degree_filled", "agep", "income_filled", seed, 2 * it + 1, donors, m)
    return rows.select("imputation", "serialno", "sporder", "year", "group_label", "agep", "income_masked",
                       "degree_masked", "income_filled", F.col("degree_filled").cast("int").alias("degree_filled"),
                       F.col("income_masked").isNull().alias("income_imputed"),
                       F.col("degree_masked").isNull().alias("degree_imputed"))


def pooled_imputation_ratio(completed: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Ratio per imputed copy (deciles re-ranked on the completed income), pooled per year."""
    r = completed.select("imputation", "serialno", "sporder", "year", "group_label", "agep",
                         F.col("income_filled").alias("per_capita_income"),
                         F.col("degree_filled").alias("has_bachelors"))
    r = tiles_within(r, ["year", "imputation"], "per_capita_income", TIE_BREAK, 10, "income_decile")
    per_copy = gap_ratio(classify(r), ["year", "imputation"])
    return per_copy.groupBy("year").agg(
        F.count(F.lit(1)).cast("int").alias("imputations"), F.avg("ratio").alias("mean_ratio"),
        F.stddev_samp("ratio").alias("sd_ratio"), F.min("ratio").alias("min_ratio"), F.max("ratio").alias("max_ratio"),
        F.count(F.when(F.col("ratio") > threshold, True)).cast("int").alias("copies_passing"))
