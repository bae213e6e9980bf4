"""Bootstrap intervals and one-to-one matching against plain numpy versions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from surveyspark.operators import bootstrap as boot
from surveyspark.operators.pairs import logistic_models, match_pairs, nearest_pairs


def plain_bootstrap(part, value, replicates=1500):
    rng = np.random.default_rng(9)
    return np.array([value(part.iloc[rng.integers(0, len(part), len(part))]) for _ in range(replicates)])


def test_intervals_agree_with_a_plain_bootstrap(spark, monkeypatch):
    rng = np.random.default_rng(2)
    n = 900
    data = pd.DataFrame({"id": range(n), "cell": rng.choice(["big", "big", "small"], n), "x": rng.integers(0, 9, n) * 1.0,
                         "w": rng.uniform(1, 5, n)})
    data["y"] = 3 * data["x"] + rng.normal(0, 4, n)
    data["hole"] = data["y"].where(rng.random(n) > 0.3)
    data = pd.concat([data, pd.DataFrame({"id": [n], "cell": ["one"], "x": [1.0], "w": [1.0], "y": [2.0], "hole": [np.nan]})])
    rows = spark.createDataFrame(data).withColumn("hole", F.when(~F.isnan("hole"), F.col("hole")))
    monkeypatch.setattr(boot, "BLOCK_ROWS", 150)  # several blocks in each cell
    wanted = [boot.weighted_mean("mean", "hole", "w"), boot.weighted_slope("slope", "y", "x", "w"),
              boot.Statistic("ratio", (F.col("y"), F.col("x")), lambda s: s[:, 0] / s[:, 1])]
    got = boot.bootstrap(rows.repartition(5), ["cell"], ["id"], wanted, 1500).toPandas().set_index(["cell", "statistic"])
    again = boot.bootstrap(rows.repartition(2), ["cell"], ["id"], wanted, 1500).toPandas().set_index(["cell", "statistic"])
    assert np.allclose(got.sort_index().astype(float), again.sort_index().astype(float), rtol=1e-9, equal_nan=True)
    plain = {"mean": lambda d: np.average(d["hole"].dropna(), weights=d["w"][d["hole"].notna()]),
             "slope": lambda d: np.polyfit(d["x"], d["y"], 1, w=np.sqrt(d["w"]))[0],
             "ratio": lambda d: d["y"].sum() / d["x"].sum()}
    for cell in ("big", "small"):
        part = data[data["cell"] == cell]
        for name, value in plain.items():
            r, draws = got.loc[cell, name], plain_bootstrap(part, value)
            assert r["n_rows"] == len(part) and r["valid_replicates"] == 1500
            assert r["value"] == pytest.approx(value(part))
            assert r["boot_se"] == pytest.approx(draws.std(ddof=1), rel=0.1)
            assert np.allclose([r["ci_low"], r["ci_high"]], np.quantile(draws, [0.025, 0.975]), atol=0.35 * r["boot_se"])
    assert got.loc["one", "ratio"]["boot_se"] == 0 and np.isnan(got.loc["one", "slope"]["value"])
    assert got.loc["one", "mean"]["valid_replicates"] == 0 and np.isnan(got.loc["one", "mean"]["ci_low"])


def unstable(treated, controls, partner_t, partner_c, slack=1e-6):
    """Whether a treated person and a control are nearer to each other than both are to their partners."""
    gap = np.abs(treated[:, None] - controls)
    return (gap < np.minimum(partner_t[:, None], partner_c) - slack).any()


def test_nobody_has_a_nearer_partner():
    rng = np.random.default_rng(6)
    for size in (1, 2, 7, 60, 400):
        score = np.sort(rng.choice(size * 3, size, replace=False)).astype(float)
        treated, controls = rng.integers(0, 4, (2, size))
        made = nearest_pairs(score, treated, controls)
        assert (np.bincount(made[:, 0], made[:, 2], size) <= treated).all()
        assert (np.bincount(made[:, 1], made[:, 2], size) <= controls).all()
        assert made[:, 2].sum() == min(treated.sum(), controls.sum())
        # people one by one, with the distance to their partner; infinite without one
        gap = np.repeat(np.abs(score[made[:, 0]] - score[made[:, 1]]), made[:, 2])
        sides = []
        for people, at in ((treated, made[:, 0]), (controls, made[:, 1])):
            at = np.repeat(at, made[:, 2])
            alone = np.repeat(np.arange(size), people - np.bincount(at, minlength=size))
            sides += [np.r_[score[at], score[alone]], np.r_[gap, np.full(len(alone), np.inf)]]
        assert not unstable(sides[0], sides[2], sides[1], sides[3], 0)


def test_pairs_of_made_up_people(spark):
    rng = np.random.default_rng(7)
    n = 1500
    data = pd.DataFrame({"id": range(n), "block": rng.choice(["x", "y", "tiny", "split"], n, p=[0.5, 0.35, 0.05, 0.1]),
                         "age": rng.integers(25, 60, n) * 1.0, "hours": rng.normal(40, 9, n).round(1)})
    data["treated"] = rng.random(n) < 1 / (1 + np.exp(-(data["age"] - 45) / 8 - (data["hours"] - 42) / 20))
    data.loc[data["block"] == "split", "treated"] = data["age"] > 40  # no finite best fit
    data["same"], data["double"] = 1.0, data["age"] * 2
    names = {c: F.col(c) for c in ["age", "hours", "same", "double"]}
    pairs, balance = match_pairs(spark.createDataFrame(data), names, ["id"], ["hours"])
    pairs = pairs.toPandas()
    assert set(pairs["block"]) == {"x", "y"}
    for block, part in pairs.groupby("block"):
        people = data[data["block"] == block].set_index("id")
        # a plain fit by Newton's method
        x = np.column_stack([np.ones(len(people)), people["age"] - 45, people["hours"] - 40])
        b = np.zeros(3)
        for _ in range(20):
            p = 1 / (1 + np.exp(-x @ b))
            b += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (people["treated"] - p))
        people["score"] = 1 / (1 + np.exp(-x @ b))
        assert part["treated_id"].is_unique and part["control_id"].is_unique
        assert people.loc[part["treated_id"], "treated"].all() and not people.loc[part["control_id"], "treated"].any()
        assert np.allclose(people.loc[part["treated_id"], "score"], part["treated_score"], atol=1e-7)
        assert np.allclose(people.loc[part["control_id"], "score"], part["control_score"], atol=1e-7)
        people["partner"] = np.inf
        gap = (part["treated_score"] - part["control_score"]).abs().to_numpy()
        people.loc[part["treated_id"], "partner"] = gap
        people.loc[part["control_id"], "partner"] = gap
        t, c = people[people["treated"]], people[~people["treated"]]
        assert len(part) == min(len(t), len(c))
        assert not unstable(*[s[k].to_numpy() for k in ("score", "partner") for s in (t, c)])
    balance = balance.toPandas().set_index(["block", "covariate"])
    assert balance.loc[("x", "age"), "before"] > balance.loc[("x", "age"), "after"]


def test_blocks_without_people(spark):
    assert logistic_models(spark.createDataFrame([], "block string, a double, n long, treated long"), ["a"]) == {}
