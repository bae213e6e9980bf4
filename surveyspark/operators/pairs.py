"""One-to-one matching on a propensity score with any numeric covariates.

The score is fitted by logistic regression, one pass over all different covariate values for each step. People are then
counted by steps of the score, of which a block has at most ``1 / STEP``. Pairs are formed between these counts, always
from the nearest on, and handed out to people by their rank within a step. So the people of a block are never together
in one task, however many they are.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import Workspace
from .linear import fit, triangular_factors
from .ranking import rank_within
from .resample import hash_uniform

STEP = 2.5e-7
MAX_STEPS = 30


def logistic_models(cells: DataFrame, covariates: list[str]) -> dict[str, list[float]]:
    """Intercept and coefficients of each block by maximum likelihood; a block without a finite best fit has none.

    ``cells`` has ``block``, ``covariates``, ``n`` (people) and ``treated`` (how many of them are). Each step is a
    weighted least-squares fit. A covariate that others determine gets the coefficient 0.
    """
    spark = cells.sparkSession
    now = {r["block"]: [0.0] * (len(covariates) + 1) for r in cells.select("block").distinct().collect()}
    done = {}
    terms = [F.lit(1.0), *[F.col(c).cast("double") for c in covariates]]
    for _ in range(MAX_STEPS):
        if not now:
            break
        models = spark.createDataFrame(list(now.items()), "block string, _b array<double>")
        rows = cells.join(F.broadcast(models), "block") \
            .withColumn("_eta", sum((F.col("_b")[i] * t for i, t in enumerate(terms)), F.lit(0.0))) \
            .withColumn("_p", 1 / (1 + F.exp(-F.col("_eta")))) \
            .withColumn("_w", F.sqrt(F.col("n") * F.greatest(F.col("_p") * (1 - F.col("_p")), F.lit(1e-12))))
        outcome = F.col("_w") * F.col("_eta") + (F.col("treated") - F.col("n") * F.col("_p")) / F.col("_w")
        before, now = now, {}
        for block, n, factor in triangular_factors(rows, ["block"], [*[F.col("_w") * t for t in terms], outcome]).collect():
            model = fit(factor, n)
            b = np.zeros(len(terms))
            b[model.kept] = model.coefficients
            # a step counts by how far it moves the linear predictor of people, not by the size of coefficients
            r = np.asarray(factor).reshape(len(terms) + 1, -1)[:, :-1]
            moved = np.linalg.norm(r @ (b - before[block])) / max(np.linalg.norm(r[:, 0]), 1e-300)
            if np.isfinite(b).all():
                (done if moved < 1e-9 else now)[block] = b.tolist()
    return done


def nearest_pairs(score: np.ndarray, treated: np.ndarray, controls: np.ndarray) -> np.ndarray:
    """Rows (treated at, control at, pairs) that pair everybody with the nearest person left, nearest first.

    ``score`` ascends; the other two count people at each place. Every round pairs all neighbours that are each
    other's nearest, so no pair that is left could be nearer than those made.
    """
    same = np.minimum(treated, controls)
    at = np.flatnonzero(same)
    out = [np.column_stack([at, at, same[at]])]
    left = treated - controls
    at = np.flatnonzero(left)
    left = left[at]
    while len(at) and left.min() < 0 < left.max():
        place, side = score[at], left > 0
        gap = np.diff(place)
        turn = side[1:] != side[:-1]
        # distance to the nearest person of the other side, below and above each place
        last = np.maximum.accumulate(np.where(np.r_[False, turn], np.arange(len(at)), 0))
        below = np.where(last > 0, place - place[np.maximum(last - 1, 0)], np.inf)
        ends = np.minimum.accumulate(np.where(np.r_[turn, False], np.arange(len(at)), len(at))[::-1])[::-1]
        above = np.where(ends < len(at), place[np.minimum(ends + 1, len(at) - 1)] - place, np.inf)
        i = np.flatnonzero(turn & (gap < below[:-1]) & (gap <= above[1:]))
        pairs = np.minimum(np.abs(left[i]), np.abs(left[i + 1]))
        out.append(np.column_stack([np.where(side[i], at[i], at[i + 1]), np.where(side[i], at[i + 1], at[i]), pairs]))
        left[i] -= np.sign(left[i]) * pairs
        left[i + 1] -= np.sign(left[i + 1]) * pairs
        at, left = at[left != 0], left[left != 0]
    return np.concatenate(out)


def _pair_steps(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("step")
    steps = pdf["step"].to_numpy()
    made = nearest_pairs(steps.astype(float), pdf["treated"].to_numpy(), pdf["controls"].to_numpy())
    out = pd.DataFrame({"block": pdf["block"].iloc[0], "pairs": made[:, 2]})
    for side, at in (("treated", made[:, 0]), ("control", made[:, 1])):
        out[f"{side}_step"] = steps[at]
        # people of a step are used in the order of their ranks
        out[f"{side}_from"] = out.groupby(f"{side}_step")["pairs"].cumsum() - out["pairs"]
    return out


def match_pairs(people: DataFrame, covariates: Mapping[str, Column], ids: list[str], keep: list[str], seed: int = 5,
                min_rows: int = 100, min_treated: int = 20) -> tuple[DataFrame, DataFrame]:
    """Pairs of a treated person and a control of one ``block``, and how alike both sides are before and after.

    ``people`` has ``block`` (text), ``treated`` (true or false) and what ``covariates`` are made of; rows with a null
    in any of these take no part. No two people are nearer in score, by more than a millionth, than each is to their own partner.
    The pairs have ``block`` and, for either side, ``ids``, ``score`` and ``keep``. The balance has the standardised mean
    difference of every covariate. Left out are blocks with fewer than ``min_rows`` people or ``min_treated`` treated ones, and those
    that have no finite best fit.
    """
    names = list(covariates)
    x = [f"x_{name}" for name in names]
    with Workspace(people.sparkSession) as ws:
        rows = ws.table(people.select("block", "treated", *ids, *keep, *[
            c.cast("double").alias(n) for n, c in zip(x, covariates.values())]).dropna(subset=["block", "treated", *x]))
        cells = ws.table(rows.groupBy("block", *x).agg(F.count("*").alias("n"), F.count_if("treated").alias("treated")))
        large = cells.groupBy("block").agg(F.sum("n").alias("n"), F.sum("treated").alias("t")) \
            .where((F.col("n") >= min_rows) & (F.col("t") >= min_treated) & (F.col("t") < F.col("n"))).select("block")
        models = logistic_models(cells.join(large, "block"), x)
        models = people.sparkSession.createDataFrame(list(models.items()), "block string, _b array<double>")
        eta = sum((F.col("_b")[i + 1] * F.col(c) for i, c in enumerate(x)), F.col("_b")[0])
        scored = rows.join(F.broadcast(models), "block").withColumn("score", 1 / (1 + F.exp(-eta))).drop("_b") \
            .withColumns({"step": F.round(F.col("score") / STEP).cast("long"), "_u": hash_uniform(seed, *ids)})
        ranked = rank_within(scored, ["block", "step", "treated"], ["_u", *ids], rank_col="_at", count_col=None).drop("_u")
        steps = ranked.groupBy("block", "step").agg(F.count_if("treated").alias("treated"), F.count_if(~F.col("treated")).alias("controls"))
        made = steps.groupBy("block").applyInPandas(
            _pair_steps, "block string, pairs long, treated_step long, treated_from long, control_step long, control_from long")
        made = ws.table(made).withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pairs") - 1)))
        pairs = made.select("block", *[c for side in ("treated", "control") for c in (
            f"{side}_step", (F.col(f"{side}_from") + F.col("_i")).alias(f"{side}_at"))])
        for side, chosen in (("treated", F.col("treated")), ("control", ~F.col("treated"))):
            who = ranked.where(chosen).select("block", F.col("step").alias(f"{side}_step"), F.col("_at").alias(f"{side}_at"),
                                              *[F.col(c).alias(f"{side}_{c}") for c in [*ids, "score", *keep, *x]])
            pairs = pairs.join(who, ["block", f"{side}_step", f"{side}_at"])
        pairs = ws.result(pairs.drop("treated_step", "treated_at", "control_step", "control_at"))
        balance = ws.result(_differences(scored, names).join(_differences(pairs.select(
            "block", F.inline(F.array(*[F.struct(F.lit(side == "treated").alias("treated"), *[
                F.col(f"{side}_{c}").alias(c) for c in x]) for side in ("treated", "control")]))), names)
            .withColumnRenamed("difference", "after"), ["block", "covariate"], "left").withColumnRenamed("difference", "before"))
        return pairs.drop(*[f"{side}_{c}" for side in ("treated", "control") for c in x]), balance


def _differences(rows: DataFrame, names: list[str]) -> DataFrame:
    """Standardised mean difference of treated people and controls in every covariate of every block."""
    tall = rows.select("block", "treated", F.inline(F.array(*[
        F.struct(F.lit(n).alias("covariate"), F.col(f"x_{n}").alias("x")) for n in names])))
    t, c = (F.when(side, F.col("x")) for side in (F.col("treated"), ~F.col("treated")))
    spread = F.sqrt((F.var_samp(t) + F.var_samp(c)) / 2)
    return tall.groupBy("block", "covariate").agg(F.when(spread > 0, (F.avg(t) - F.avg(c)) / spread).alias("difference"))
