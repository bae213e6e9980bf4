"""Reports without a SQL statement of their result, checked against brute-force pandas/numpy
versions, exact properties and known distribution values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from surveyspark.functions.distributions import chi2_upper_tail, f_upper_tail
from surveyspark.operators import impute, models, profiles
from surveyspark.plans import person


@pytest.fixture(scope="module")
def frame_pdf(spark, sf001):
    return person.person_frame(spark, sf001).toPandas()


def test_distribution_tails_at_known_critical_values():
    # 5% critical values of the chi-square and F distributions
    assert math.isclose(chi2_upper_tail(3.841459, 1), 0.05, abs_tol=1e-6)
    assert math.isclose(chi2_upper_tail(18.307038, 10), 0.05, abs_tol=1e-6)
    assert math.isclose(f_upper_tail(3.315830, 2, 30), 0.05, abs_tol=1e-6)
    assert math.isclose(f_upper_tail(2.042272 ** 2, 1, 30), 0.05, abs_tol=1e-6)
    assert math.isclose(chi2_upper_tail(2.0, 2), math.exp(-1.0), rel_tol=1e-9)
    assert chi2_upper_tail(0.0, 3) == pytest.approx(1.0)
    assert math.isclose(chi2_upper_tail(400.0, 2), math.exp(-200.0), rel_tol=1e-9)
    # F(2, n) has the tail (1 + 2 f / n) ^ (-n / 2); with many degrees of freedom chi-square is nearly normal
    assert all(math.isclose(f_upper_tail(f, 2, n), (1 + 2 * f / n) ** (-n / 2), rel_tol=1e-7)
               for f in (0.01, 1.0, 30.0) for n in (1, 7, 4000))
    assert math.isclose(f_upper_tail(1.0, 1e10, 1e10), 0.5, abs_tol=1e-7)
    assert math.isclose(chi2_upper_tail(1e10 + 1.644854 * math.sqrt(2e10), 1e10), 0.05, abs_tol=1e-5)


def test_anova_matches_brute_force(spark, sf001, frame_pdf):
    got = {r["year"]: r for r in person.anova_oneway(spark, sf001).collect()}
    h = frame_pdf[frame_pdf.agep.between(30, 50) & (frame_pdf.has_bachelors == 1) & (frame_pdf.income_decile >= 7)]
    assert set(got) == set(h.year.unique())
    for year, g in h.groupby("year"):
        y, grand = g.per_capita_income, g.per_capita_income.mean()
        by = g.groupby("group_label").per_capita_income
        ssb = float((by.count() * (by.mean() - grand) ** 2).sum())
        ssw = float(((y - by.transform("mean")) ** 2).sum())
        k, n = by.ngroups, len(g)
        r = got[year]
        assert (r["k"], r["n"]) == (k, n)
        assert r["ss_between"] == pytest.approx(ssb, rel=1e-9, abs=1e-6)
        assert r["ss_within"] == pytest.approx(ssw, rel=1e-9, abs=1e-6)
        if k >= 2 and n > k and ssw > 0:
            f = (ssb / (k - 1)) / (ssw / (n - k))
            assert r["f"] == pytest.approx(f, rel=1e-9)
            assert r["p_value"] == pytest.approx(f_upper_tail(f, k - 1, n - k), rel=1e-9)
            assert r["significant"] == (r["p_value"] < 0.05)
        elif k < 2:
            assert r["f"] is None and r["p_value"] is None


def test_chi_square_matches_brute_force(spark, sf001, frame_pdf):
    got = {r["year"]: r for r in person.chi_square_independence(spark, sf001).collect()}
    c = frame_pdf[frame_pdf.agep.between(30, 50)].copy()
    c["level"] = np.where((c.has_bachelors == 1) & (c.income_decile >= 7), "high",
                          np.where((c.has_bachelors == 0) & (c.income_decile <= 4), "low", None))
    c = c[c.level.notna()]
    assert set(got) == set(c.year.unique())
    for year, g in c.groupby("year"):
        obs = pd.crosstab(g.group_label, g.level).to_numpy(dtype=float)
        n = obs.sum()
        exp = obs.sum(axis=1, keepdims=True) * obs.sum(axis=0, keepdims=True) / n
        dev = np.abs(obs - exp)
        if obs.shape == (2, 2):
            dev = np.maximum(dev - 0.5, 0.0)
        df = (obs.shape[0] - 1) * (obs.shape[1] - 1)
        r = got[year]
        assert r["n"] == n and r["df"] == df
        if df == 0:
            assert r["chi2"] is None and r["p_value"] is None
        else:
            chi2 = float((dev ** 2 / exp).sum())
            assert r["chi2"] == pytest.approx(chi2, rel=1e-9)
            assert r["p_value"] == pytest.approx(chi2_upper_tail(chi2, df), rel=1e-7, abs=1e-12)


def _age_group(a):
    return np.select([a.between(25, 34), a.between(35, 44), a.between(45, 54), a.between(55, 65)],
                     ["25-34", "35-44", "45-54", "55-65"], None)


def test_ols_compare_matches_least_squares(spark, sf001):
    rows = person._scored_adults(spark, sf001).toPandas()
    rows = rows[rows.agep.between(25, 65) & rows.total.notna() & rows.pincp.notna()].copy()
    rows["age_group"] = _age_group(rows.agep)
    got = {(r["year"], r["model"]): r for r in person.ols_compare(spark, sf001).collect()}
    for year, g in rows.groupby("year"):
        y = g.pincp.to_numpy(dtype=float)
        score = g[["total"]].to_numpy(dtype=float)
        demo = pd.get_dummies(g[["group_label", "age_group"]], drop_first=True).to_numpy(dtype=float)
        for model, x in [("score", score), ("demographics", demo), ("full", np.hstack([score, demo]))]:
            key = (year, model)
            if key not in got:
                continue
            xx = np.hstack([np.ones((len(y), 1)), x])
            beta, *_ = np.linalg.lstsq(xx, y, rcond=None)
            sst = float(((y - y.mean()) ** 2).sum())
            r2 = 1 - float(((y - xx @ beta) ** 2).sum()) / sst
            n, p = len(y), x.shape[1]
            r = got[key]
            assert (r["n"], r["p"]) == (n, p)
            assert r["r2"] == pytest.approx(r2, rel=1e-6, abs=1e-9)
            assert r["adj_r2"] == pytest.approx(1 - (1 - r2) * (n - 1) / (n - p - 1), rel=1e-6, abs=1e-9)
    assert {m for _, m in got} == {"score", "demographics", "full"}


def test_ols_interaction_reports_terms(spark, sf001):
    out = person.ols_interaction(spark, sf001).toPandas()
    assert len(out) > 0
    assert out.groupby("year").position.apply(lambda s: list(s.sort_values()) == list(range(1, len(s) + 1))).all()
    finite = out.dropna(subset=["std_error"])
    assert (finite.std_error >= 0).all()


def test_ols_interaction_with_an_empty_cell(spark):
    """Made-up people, none of group b in band y: its terms are null, the others are least squares."""
    rng = np.random.default_rng(4)
    rows = [(2020, g, p, int(t), float(1000 * t + 50 * (g == "b") * t + rng.normal()))
            for g, p in [("a", "x"), ("a", "y"), ("b", "x")] for t in rng.integers(0, 4, 40)]
    df = spark.createDataFrame(rows, "year int, group_label string, poverty_band string, total int, pincp double")
    out = models.ols_interaction(df).toPandas().set_index("term")
    missing = ["group_labelb:poverty_bandy", "total:group_labelb:poverty_bandy"]
    assert sorted(out.index[out.estimate.isna()]) == sorted(missing)
    pdf = df.toPandas()
    b, y = (pdf.group_label == "b").to_numpy(float), (pdf.poverty_band == "y").to_numpy(float)
    t = pdf.total.to_numpy(float)
    x = np.column_stack([np.ones(len(pdf)), t, b, y, t * b, t * y])
    beta, *_ = np.linalg.lstsq(x, pdf.pincp.to_numpy(), rcond=None)
    terms = ["(Intercept)", "total", "group_labelb", "poverty_bandy", "total:group_labelb", "total:poverty_bandy"]
    assert np.allclose(out.estimate[terms], beta, atol=1e-6)


def test_approx_deciles_within_rank_bound(spark, sf001, frame_pdf):
    got = person.approx_income_deciles(spark, sf001).toPandas()
    for year, g in frame_pdf.groupby("year"):
        vals = np.sort(g.per_capita_income.to_numpy())
        n = len(vals)
        cuts = got[got.year == year].sort_values("k")
        assert list(cuts.k) == list(range(1, 10)) and (cuts.n_rows == n).all()
        assert (np.diff(cuts.cut_point.to_numpy()) >= 0).all()
        for k, v in zip(cuts.k, cuts.cut_point):
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            assert hi >= lo, (year, k, v)
            target, tol = k * n / 10, 0.01 * n
            assert lo - tol <= target <= hi + tol, (year, k, lo, hi, target)


def test_bootstrap_is_seeded_and_brackets(spark, sf0001):
    a = person.bootstrap_ratio_ci(spark, sf0001, replicates=60, seed=3).orderBy("year").collect()
    b = person.bootstrap_ratio_ci(spark, sf0001, replicates=60, seed=3).orderBy("year").collect()
    assert a == b
    exact = {r["year"]: r["ratio"] for r in person.within_between_ratio(spark, sf0001).collect()}
    assert {r["year"] for r in a} == set(exact)
    for r in a:
        assert r["ratio"] == exact[r["year"]]
        assert 0 <= r["valid_replicates"] <= 60
        if r["valid_replicates"]:
            assert r["ci_low"] <= r["ci_high"]
            assert 0.0 <= r["share_at_most"] <= 1.0


def test_inject_missing_rates_and_values(spark):
    # invented frame: 2 years x 30000 rows, income = row number, degree alternating
    base = spark.range(60000).select(
        F.format_string("S%07d", "id").alias("serialno"), F.lit("01").alias("sporder"),
        (2018 + F.col("id") % 2).cast("int").alias("year"), F.lit("G").alias("group_label"),
        (F.col("id") % 10 + 1).cast("int").alias("income_decile"),
        F.col("id").cast("double").alias("per_capita_income"),
        (F.col("id") % 2).cast("int").alias("has_bachelors"), F.lit(40.0).alias("agep"))
    out = impute.inject_missing(base, seed=9).join(base, ["serialno", "sporder", "year", "group_label",
                                                         "income_decile", "agep"]).toPandas()
    again = impute.inject_missing(base, seed=9).orderBy("serialno").toPandas()
    assert again.equals(impute.inject_missing(base, seed=9).orderBy("serialno").toPandas())
    kept_i = out.income_masked.notna()
    assert (out.income_masked[kept_i] == out.per_capita_income[kept_i]).all()
    kept_d = out.degree_masked.notna()
    assert (out.degree_masked[kept_d] == out.has_bachelors[kept_d]).all()
    for _, g in out.groupby("year"):
        assert abs(g.income_masked.isna().mean() - 0.10) <= 0.01
        low = g.income_decile <= 3
        assert abs(g.degree_masked[low].isna().mean() - 0.20) <= 0.02
        assert abs(g.degree_masked[~low].isna().mean() - 0.05) <= 0.01


def test_chained_pmm_keeps_observed_and_draws_donors(spark, sf0001):
    frame = person.person_frame(spark, sf0001)
    masked = impute.inject_missing(frame)
    done = impute.impute_chained_pmm(masked, m=3).toPandas()
    n = frame.count()
    assert sorted(done.imputation.unique()) == [1, 2, 3]
    assert (done.groupby("imputation").size() == n).all()
    assert done.income_filled.notna().all() and done.degree_filled.isin([0, 1]).all()
    obs = done.income_masked.notna()
    assert (done.income_filled[obs] == done.income_masked[obs]).all()
    assert (done.degree_filled[done.degree_masked.notna()] == done.degree_masked.dropna()).all()
    assert (done.income_imputed == ~obs).all()
    # every imputed income is an observed income of the same year (predictive mean matching)
    observed = done[obs].groupby("year").income_masked.apply(set)
    for year, g in done[~obs].groupby("year"):
        assert set(g.income_filled) <= observed[year]
    pooled = impute.pooled_imputation_ratio(impute.impute_chained_pmm(masked, m=3)).toPandas()
    assert (pooled.imputations <= 3).all() and (pooled.copies_passing.between(0, 3)).all()
    ok = pooled.dropna(subset=["mean_ratio"])
    assert ((ok.min_ratio <= ok.mean_ratio + 1e-12) & (ok.mean_ratio <= ok.max_ratio + 1e-12)).all()


def test_matching_pairs_treated_and_controls_one_to_one(spark, sf001):
    from surveyspark.operators.match import matched_set
    frame = person.person_frame(spark, sf001, ["occp"])
    m = matched_set(frame).toPandas()
    assert len(m) > 0
    assert not m.duplicated(["serialno", "sporder"]).any()
    per_block = m.groupby(["year", "block"]).treated.agg(["sum", "count"])
    assert (per_block["sum"] * 2 == per_block["count"]).all()
    assert (m.max_distance >= 0).all() and (m.score.between(0, 1)).all()


def test_profiles_group_profile_median_brute_force(spark, sf0001):
    pdf = person.person_frame(spark, sf0001).toPandas()
    got = {(r["year"], r["group_label"]): r["median_income"]
           for r in profiles.group_profile(person.person_frame(spark, sf0001)).collect()}
    exp = pdf.groupby(["year", "group_label"]).per_capita_income.median().to_dict()
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k] == pytest.approx(exp[k])


def test_models_eta_squared_is_a_share(spark, sf001):
    out = models.effect_sizes(person.person_frame(spark, sf001)).toPandas().dropna(subset=["eta_squared"])
    assert ((out.eta_squared >= 0) & (out.eta_squared <= 1)).all()


def test_imputed_values_spread_like_observed_ones(spark):
    # made-up rows: all people of a group share age and degree, so their predictions are tied
    rng = np.random.default_rng(3)
    rows = [(f"2019HU{i:07d}", "01", 2019, f"g{i % 2}", 40.0, None if i % 5 == 0 else float(v), 1)
            for i, v in enumerate(rng.normal(50_000, 12_000, 3000).round(2))]
    masked = spark.createDataFrame(rows, "serialno string, sporder string, year int, group_label string, agep double, "
                                         "income_masked double, degree_masked int")
    done = impute.impute_chained_pmm(masked, m=1, iterations=1).toPandas()
    for _, g in done.groupby("group_label"):
        imputed, observed = g.income_filled[g.income_imputed], g.income_filled[~g.income_imputed]
        assert imputed.nunique() > 0.7 * len(imputed)
        assert 0.85 < imputed.std() / observed.std() < 1.15


def test_rank_reads_its_input_once(spark, sf0001):
    plan = person.person_frame(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "person_records" not in plan
