"""Strata recodes, wave readers, area lookup, per-key export, before/after adjustment, strata
ratio and growth summary, against brute-force versions on small or given rows."""

import os

import numpy as np
import pandas as pd
import pytest

from surveyspark.functions.recode import entry_decade, hours_band, short_place_name, wealth_indicators
from surveyspark.operators import catalog, gaps, longitudinal as L
from surveyspark.plans import longitudinal, person
from surveyspark.sinks.writers import write_per_key
from surveyspark.sources.tables import read_present, read_table, read_waves


def test_strata_recodes_first_match_with_nulls(spark):
    # invented rows: year of entry, citizenship, tenure, vehicles, hours (NULLs included)
    rows = [(None, "4", "1", 2.0, 40.0), (2015.0, "4", "2", None, 25.0), (2005.0, "5", "3", 3.0, 10.0),
            (1990.0, "1", "3", 0.0, 0.0), (1990.0, "4", None, 5.0, None), (2000.0, None, "4", 1.0, 35.0)]
    df = spark.createDataFrame(rows, "yoep double, cit string, ten string, veh double, wkhp double")
    got = df.select(entry_decade().alias("era"), wealth_indicators().alias("wealth"), hours_band().alias("work")).collect()
    assert [r["era"] for r in got] == ["native", "2010s", "2000s", "native", "1990s", "2000s"]
    assert [r["wealth"] for r in got] == ["2 of 2", "1 of 2", "1 of 2", "0 of 2", None, "0 of 2"]
    assert [r["work"] for r in got] == ["35+", "20-34", "1-19", "none", "none", "35+"]


def test_short_place_name_keeps_unmatched(spark):
    df = spark.createDataFrame([("Alpha city, North",), ("Beta town, South",), (None,), ("Gamma",)], "name string")
    got = [r[0] for r in df.select(short_place_name("name", ["Alpha", "Beta"])).collect()]
    assert got == ["Alpha", "Beta", None, "Gamma"]


def test_read_waves_and_present_years(spark, tmp_path):
    a, b = str(tmp_path / "w2019"), str(tmp_path / "w2021")
    spark.createDataFrame([("x", 1.0)], "id string, v double").write.parquet(a)
    spark.createDataFrame([("y", 2.0, "new")], "id string, v double, extra string").write.parquet(b)
    waves = read_waves(spark, {2021: b, 2019: a}).orderBy("year").collect()
    assert [(r["id"], r["year"], r["extra"]) for r in waves] == [("x", 2019, None), ("y", 2021, "new")]
    got = read_present(spark, [a, str(tmp_path / "w2020"), b], "id string, v double").orderBy("id").collect()
    assert [r["id"] for r in got] == ["x", "y"]
    assert read_present(spark, [str(tmp_path / "none")], "id string, v double").count() == 0


def test_find_areas_matches_brute_force(spark, sf0001):
    areas = read_table(spark, sf0001, "area_catalog")
    pdf = areas.toPandas()
    term = pdf.area_name.dropna().str.strip().iloc[0].split()[0]
    got = sorted(tuple(r) for r in catalog.find_areas(areas, [f"  {term.upper()} "]).select(
        "vintage", "state", "puma").collect())
    hit = pdf[pdf.area_name.fillna("").str.strip().str.lower().str.contains(term.lower(), regex=False)]
    assert got == sorted(zip(hit.vintage, hit.state, hit.puma)) and got


def test_write_per_key_round_trip(spark, sf0001, tmp_path):
    s = longitudinal.series(spark, sf0001)
    path = write_per_key(s, str(tmp_path / "per_place"), "geoid", ["variable", "year"])
    back = spark.read.parquet(path)
    assert back.count() == s.count()
    folders = sorted(d for d in os.listdir(path) if d.startswith("geoid="))
    assert folders == sorted(f"geoid={r[0]}" for r in s.select("geoid").distinct().collect())


def test_before_after_matches_ratio_reports(spark, sf001):
    ba = person.adjustment_before_after(spark, sf001)
    ratios = {(r["year"], r["analysis_type"]): r["ratio"]
              for r in ba.select("year", "analysis_type", "ratio").distinct().collect()}
    for r in person.within_between_ratio(spark, sf001).collect():
        assert ratios.get((r["year"], "Original")) == pytest.approx(r["ratio"], nan_ok=True) or \
            (r["ratio"] is None and ratios.get((r["year"], "Original")) is None)
    for r in person.sector_adjusted_ratio(spark, sf001).collect():
        v = ratios.get((r["year"], "Industry-Adjusted"))
        assert (v is None and r["ratio"] is None) or v == pytest.approx(r["ratio"])


def test_selection_strata_ratio_matches_brute_force(spark, sf001):
    extra = ["yoep", "cit", "ten", "veh", "wkhp"]
    frame = person.person_frame(spark, sf001, extra)
    got = {(r["year"], r["stratifier"], r["stratum"]): r for r in
           gaps.selection_strata_ratio(frame, min_cell=2).collect()}
    pdf = gaps.classify(frame).select(
        "year", "group_label", "level", "per_capita_income",
        entry_decade().alias("entry_decade"), wealth_indicators().alias("wealth"),
        hours_band().alias("weekly_hours")).toPandas()
    exp = {}
    for strat in ["entry_decade", "wealth", "weekly_hours"]:
        for (year, stratum), g in pdf.groupby(["year", strat]):
            cells = g.groupby(["group_label", "level"]).per_capita_income.agg(["count", "median"])
            cells = cells[cells["count"] >= 2]["median"].unstack()
            high = cells["high"].dropna() if "high" in cells else pd.Series(dtype=float)
            if len(high) < 3:
                continue
            rng = high.max() - high.min()
            gap = (cells["high"] - cells["low"]).dropna() if "low" in cells else pd.Series(dtype=float)
            ratio = gap.mean() / rng if rng != 0 and len(gap) else None
            exp[(year, strat, stratum)] = (len(high), rng, ratio)
    assert set(got) == set(exp)
    for k, (groups, rng, ratio) in exp.items():
        r = got[k]
        assert r["groups_present"] == groups and r["between_range"] == pytest.approx(rng)
        assert (ratio is None and r["ratio"] is None) or r["ratio"] == pytest.approx(ratio)
    assert len(got) > 0


def test_growth_summary_selects_key_indicators(spark, sf001):
    s = longitudinal.series(spark, sf001)
    keys = L.key_indicators(s).toPandas()
    assert (keys.groupby("category").size() <= 2).all()
    pdf = s.groupBy("category", "variable").count().toPandas()
    for cat, g in pdf.groupby("category", dropna=False):
        top = g.sort_values(["count", "variable"], ascending=[False, True]).variable.head(2)
        mine = keys[keys.category.isna()] if pd.isna(cat) else keys[keys.category == cat]
        assert sorted(mine.variable) == sorted(top)
    out = longitudinal.growth_summary(spark, sf001).toPandas()
    trend = longitudinal.trend_analysis(spark, sf001).toPandas().set_index(["geoid", "variable"])
    assert set(out.variable) <= set(keys.variable)
    for _, r in out.iterrows():
        t = trend.loc[(r.geoid, r.variable)]
        assert r.start_value == t.first_value and r.end_value == t.last_value
        assert (np.isnan(r.total_growth_pct) and np.isnan(t.total_growth_pct)) or \
            r.total_growth_pct == pytest.approx(t.total_growth_pct)
    assert len(out) == len(trend.reset_index().merge(keys[["variable"]], on="variable"))


def test_highlight_summary_is_a_subset(spark, sf001):
    h = longitudinal.highlight_summary(spark, sf001)
    full = longitudinal.yearly_comparison(spark, sf001)
    assert h.count() > 0
    assert h.exceptAll(full).count() == 0
