"""Exact cell medians, quantiles and ranks agree with brute-force versions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from surveyspark.operators.quantiles import exact_medians, medians_by_weights

# small invented rows: ties, even and odd cells, NULL values, a NULL key and an all-NULL cell
ROWS = [("a", 1, 5.0), ("a", 1, 1.0), ("a", 1, 3.0), ("a", 1, 3.0),
        ("a", 2, 7.0), ("a", 2, None), ("a", 2, 2.0), ("a", 2, 9.0),
        ("b", 1, 4.0), ("b", 1, 4.0), ("b", 1, 4.0),
        ("b", 2, None), ("b", 2, None),
        (None, 1, 10.0), (None, 1, 20.0)]


def brute(rows):
    df = pd.DataFrame(rows, columns=["k", "j", "v"])
    out = {}
    for (k, j), g in df.groupby(["k", "j"], dropna=False):
        vals = sorted(x for x in g["v"] if x is not None and not math.isnan(x))
        k = None if isinstance(k, float) and math.isnan(k) else k
        if not vals:
            med = None
        elif len(vals) % 2:
            med = vals[len(vals) // 2]
        else:
            med = (vals[len(vals) // 2 - 1] + vals[len(vals) // 2]) / 2
        out[(k, int(j))] = (len(g), med)
    return out


def test_exact_medians_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, "k string, j int, v double")
    got = {(r["k"], r["j"]): (r["n"], r["med"]) for r in exact_medians(df, ["k", "j"], "v").collect()}
    assert got == brute(ROWS)


@pytest.mark.parametrize("p", [0.0, 0.1, 0.75, 1.0])
def test_quantiles_of_values_of_every_magnitude(spark, p):
    """Negative, tiny and huge made-up values."""
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(size=300) * 10.0 ** rng.integers(-9, 12, 300), [0.0, -0.0, 5.0, 5.0]])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = exact_medians(df, [], "v", p=p).collect()
    assert [r["n"] for r in got] == [len(values)]
    assert got[0]["med"] == pytest.approx(np.quantile(values, p), rel=1e-12)


def test_weighted_medians(spark):
    """Made-up weights: half of the total is reached exactly in cell a and passed in cell b."""
    rows = [("a", 1.0, 2.0), ("a", 3.0, 1.0), ("a", 9.0, 1.0), ("b", 1.0, 2.0), ("b", 3.0, 1.0), ("b", 9.0, 2.0),
            ("c", None, 4.0)]
    df = spark.createDataFrame(rows, "k string, v double, w double")
    got = {r["k"]: (r["n"], r["med"]) for r in exact_medians(df, ["k"], "v", weight="w").collect()}
    assert got == {"a": (3, 2.0), "b": (3, 3.0), "c": (1, None)}
    same = exact_medians(df.withColumn("w", F.lit(7.0)), ["k"], "v", weight="w")
    assert sorted(same.collect(), key=str) == sorted(exact_medians(df, ["k"], "v").collect(), key=str)


def test_hot_key_median_and_ntile_match_pandas(spark):
    """One key holds a third of the rows (made-up values); it is split over tasks."""
    from surveyspark.operators.ranking import rank_within
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .alias("k"), ((F.col("id") * 7919) % 10007).cast("double").alias("v"), F.col("id"))
    pdf = df.toPandas()
    got = {r["k"]: r["med"] for r in exact_medians(df, ["k"], "v").collect()}
    exp = pdf.groupby("k").v.median().to_dict()
    assert got.keys() == exp.keys()
    assert all(got[k] == pytest.approx(exp[k]) for k in exp)
    ranked = rank_within(df, ["k"], ["v", "id"], tiles={"dec": 10}, num_partitions=8).toPandas()
    pdf = pdf.sort_values(["k", "v", "id"])
    pdf["rank"] = pdf.groupby("k").cumcount()
    n = pdf.groupby("k").v.transform("size")
    q, m = n // 10, n % 10
    pdf["dec"] = np.where(pdf["rank"] < m * (q + 1), pdf["rank"] // (q + 1) + 1,
                          m + (pdf["rank"] - m * (q + 1)) // q + 1)
    merged = ranked.merge(pdf, on=["k", "id"], suffixes=("", "_exp"))
    assert len(merged) == 30000
    assert (merged["_rank"] == merged["rank"]).all() and (merged["dec"] == merged["dec_exp"]).all()


def test_medians_under_many_weights_repeat_only_middle_rows(spark, capsys):
    rng = np.random.default_rng(3)
    rows = [(None if i % 3 else "a", float(v), [float(w) or None for w in rng.integers(0, 4, 5)] + [None])
            for i, v in enumerate(rng.integers(-50, 90_000, 300))]
    df = spark.createDataFrame(rows, "k string, v double, w array<double>")
    found = medians_by_weights(df, ["k"], "v", "w", 6)
    want = {(r["k"], i): r["med"] for i in range(6) for r in exact_medians(
        df.withColumn("x", F.col("w")[i]).where("x > 0"), ["k"], "v", weight="x").collect()}
    assert len(want) == 10
    assert {(r["k"], r["weight_set"]): r["med"] for r in found.collect()} == want
    found.explain()
    generated = [line for line in capsys.readouterr().out.splitlines() if "Generate explode" in line]
    assert generated and all("filter(" in line for line in generated)


def test_rank_counts_marked_rows_before_each_row(spark):
    from surveyspark.operators.ranking import rank_within
    df = spark.range(5000).selectExpr("id % 3 k", "hash(id) v", "id", "id % 7 < 4 marked").repartition(6)
    got = rank_within(df, ["k"], ["v", "id"], counted="marked", num_partitions=5).toPandas()
    got = got.sort_values(["k", "v", "id"], ignore_index=True)
    marks = got["marked"].astype(int).groupby(got["k"])
    assert (got["_before"] == marks.cumsum() - got["marked"]).all()
    assert (got["_total"] == marks.transform("sum")).all()


def test_imputation_orders_rows_once_a_step(spark, monkeypatch):
    from surveyspark.operators import impute
    calls = []
    rank = impute.rank_within
    monkeypatch.setattr(impute, "rank_within", lambda *a, **k: calls.append(a) or rank(*a, **k))
    rows = spark.range(60).selectExpr(
        "string(id) serialno", "'1' sporder", "2015 year", "1 imputation", "'a' group_label", "double(id % 9) x", "1.0 z",
        "if(id % 5 = 0, null, double(id)) y", "0.0 filled")
    done = impute.pmm_step(rows, "y", "filled", "x", "z", seed=1, salt=0).collect()
    assert len(calls) == 1
    known = {r["y"] for r in done if r["y"] is not None}
    assert len(done) == 60 and all(r["filled"] == r["y"] if r["y"] is not None else r["filled"] in known for r in done)


def test_imputation_writes_only_filled_rows(spark, monkeypatch):
    from surveyspark.operators import impute
    written = []
    result = impute.Workspace.result
    monkeypatch.setattr(impute.Workspace, "result", lambda ws, df: written.append(result(ws, df)) or written[-1])
    rows = spark.range(60).selectExpr(
        "string(id) serialno", "'1' sporder", "2015 year", "1 imputation", "'a' group_label", "double(id % 9) x", "1.0 z",
        "if(id % 5 = 0, null, double(id)) y", "0.0 filled")
    assert impute.pmm_step(rows, "y", "filled", "x", "z", seed=1, salt=0).count() == 60
    assert [df.count() for df in written] == [12]


@pytest.mark.parametrize("x", ["double(id % 4)", "double(hash(id) % 1000)", "1.0D"])
def test_donors_do_not_depend_on_blocks(spark, monkeypatch, x):
    from surveyspark.operators import impute
    # made-up rows with few, many and no different predictions; one year has no known value
    rows = spark.range(600).selectExpr(
        "string(id) serialno", "'1' sporder", "int(2015 + id % 3) year", "int(id % 2) imputation", "'a' group_label",
        f"{x} x", "double(id % 2) z", "if(id % 5 = 0 or id % 3 = 2, null, double(id)) y", "-1.0D filled")

    def filled():
        done = impute.pmm_step(rows, "y", "filled", "x", "z", seed=1, salt=0)
        return {r["serialno"]: r["filled"] for r in done.collect()}

    whole = filled()
    assert len(whole) == 600 and all((v == -1) == (int(k) % 3 == 2) for k, v in whole.items())
    monkeypatch.setattr(impute, "BLOCK_ROWS", 1)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    try:
        for size in (1, 7, 40):
            spark.conf.set(batch, size)
            assert filled() == whole
    finally:
        spark.conf.set(batch, before)


def test_tiles_from_their_first_rows_match_ntile(spark):
    from surveyspark.operators.ranking import tiles_within
    df = spark.range(3000).selectExpr(
        "if(id < 7, 9, id % 3) k", "if(id % 50 = 0, null, double(hash(id) % if(id % 3 = 0, 3, 500))) v", "string(id) id")
    got = {r["id"]: r["tile"] for r in tiles_within(df, ["k"], "v", ["id"], 10, "tile").collect()}
    want = df.where("v is not null").selectExpr("id", "ntile(10) over (partition by k order by v, id) tile").collect()
    assert len(got) == 3000 and {i: t for i, t in got.items() if t is not None} == {r["id"]: r["tile"] for r in want}
