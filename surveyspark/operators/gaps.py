"""Within-group versus between-group gap ratios and their robustness sweeps.

The statistic: among classified rows (level 'high' / 'low'), per scenario key

* between_range  = max - min over groups of the median outcome of high rows,
* avg_within_gap = mean over groups having both levels of (median high - median low),
* ratio          = avg_within_gap / between_range (NULL when the range is 0 or nothing pairs).

Every sweep (thresholds, segments, subpopulations, strata, trims, metrics, sectors, bootstrap
replicates) is one extra key column, so a whole sweep is a single grouped aggregation: partial
aggregation on the executors, then a cell table of (key, group, level) rows that is tiny.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.semantics import band_by_thresholds, first_match
from ..functions.recode import education_pathway, generation_cohort
from .frame import add_deciles, classify, level_of
from .quantiles import exact_medians
from .ranking import ntile_bucket, value_at_ranks

OUTCOME = "per_capita_income"


def group_level_medians(rows: DataFrame, keys: Sequence[str], outcome: str = OUTCOME,
                        min_cell: int | str | None = None) -> DataFrame:
    """(keys, group_label) -> n and median outcome of its high and low rows; a level with fewer
    than ``min_cell`` rows counts as absent, and a group with neither level kept is dropped.

    ``min_cell`` is a constant or the name of a column constant within each key. The medians
    are exact cell medians from ``exact_medians``; the cell table
    has one row per (key, group, level), so folding it per group is a small aggregation.
    """
    keys = list(keys)
    extra = [min_cell] if isinstance(min_cell, str) else []
    cells = exact_medians(rows.where(F.col("level").isin("high", "low")),
                          [*keys, *extra, "group_label", "level"], outcome)
    hi, lo = F.col("level") == "high", F.col("level") == "low"
    aggs = [F.sum(F.when(hi, F.col("n"))).alias("n_h"), F.sum(F.when(lo, F.col("n"))).alias("n_l"),
            F.max(F.when(hi, F.col("med"))).alias("mh"), F.max(F.when(lo, F.col("med"))).alias("ml")]
    if extra:
        aggs.append(F.first(min_cell).alias("_min_cell"))
    g = cells.groupBy(*keys, "group_label").agg(*aggs) \
        .withColumns({"n_h": F.coalesce("n_h", F.lit(0)), "n_l": F.coalesce("n_l", F.lit(0))})
    if min_cell is None:
        return g.select(*keys, "group_label", "n_h", "n_l", "mh", "ml")
    m = F.col("_min_cell") if extra else F.lit(int(min_cell))
    keep_h, keep_l = F.col("n_h") >= m, F.col("n_l") >= m
    # a group with no kept cell is gone, and a key with no kept cell has no row
    g = g.where(keep_h | keep_l)
    return g.select(*keys, "group_label", F.when(keep_h, F.col("n_h")).otherwise(F.lit(0)).alias("n_h"),
                    F.when(keep_l, F.col("n_l")).otherwise(F.lit(0)).alias("n_l"),
                    F.when(keep_h, F.col("mh")).alias("mh"), F.when(keep_l, F.col("ml")).alias("ml"))


def ratio_from_groups(per_group: DataFrame, keys: Sequence[str], min_high_groups: int = 0) -> DataFrame:
    """Collapse per-(key, group) high/low medians into the ratio per key."""
    gap = F.col("mh") - F.col("ml")
    out = per_group.groupBy(*keys).agg(
        F.coalesce(F.sum("n_h"), F.lit(0)).cast("long").alias("n_high"),
        F.coalesce(F.sum("n_l"), F.lit(0)).cast("long").alias("n_low"),
        F.count("mh").cast("int").alias("groups_high"),
        F.count(gap).cast("int").alias("groups_paired"),
        (F.max("mh") - F.min("mh")).alias("between_range"),
        F.avg(gap).alias("avg_within_gap"))
    ok = (F.col("between_range") != 0) & (F.col("groups_paired") > 0)
    if min_high_groups:
        ok = ok & (F.col("groups_high") >= min_high_groups)
    return out.withColumn("ratio", F.when(ok, F.col("avg_within_gap") / F.col("between_range")))


def ratio_from_cells(cells: DataFrame, keys: Sequence[str], min_high_groups: int = 0) -> DataFrame:
    """Same collapse from a (keys, group_label, level, n, med) cell table."""
    per_group = cells.groupBy(*keys, "group_label").agg(
        F.max(F.when(F.col("level") == "high", F.col("med"))).alias("mh"),
        F.max(F.when(F.col("level") == "low", F.col("med"))).alias("ml"),
        F.sum(F.when(F.col("level") == "high", F.col("n"))).alias("n_h"),
        F.sum(F.when(F.col("level") == "low", F.col("n"))).alias("n_l"))
    return ratio_from_groups(per_group, keys, min_high_groups)


def gap_ratio(rows: DataFrame, keys: Sequence[str], outcome: str = OUTCOME,
              min_cell: int | str | None = None, min_high_groups: int = 0) -> DataFrame:
    return ratio_from_groups(group_level_medians(rows, keys, outcome, min_cell), keys, min_high_groups)


def core_strength(ratio: Column) -> Column:
    return band_by_thresholds(ratio, [(2, "Strong"), (1.5, "Moderate")], "Weak")


def within_between_ratio(frame: DataFrame) -> DataFrame:
    """Per year: high/low at deciles >=7 / <=4, no minimum cell size."""
    r = gap_ratio(classify(frame), ["year"])
    return r.select("year", "n_high", "n_low", "groups_high", "groups_paired", "between_range",
                    "avg_within_gap", "ratio", core_strength(F.col("ratio")).alias("pattern_strength"))


# threshold name, high decile >=, low decile <=
THRESHOLDS = [("top40", 7, 4), ("top30", 8, 3), ("top20", 9, 2), ("top10", 10, 1)]


def threshold_sweep(frame: DataFrame, thresholds=THRESHOLDS, min_cell: int = 3) -> DataFrame:
    core = frame.where(F.col("agep").between(30, 50))
    options = F.array(*[F.struct(F.lit(name).alias("threshold"),
                                 level_of(F.col("has_bachelors"), F.col("income_decile"), hi, lo).alias("level"))
                        for name, hi, lo in thresholds])
    rows = core.select("year", "group_label", OUTCOME, F.inline(options)).where(F.col("level").isNotNull())
    r = gap_ratio(rows, ["year", "threshold"], min_cell=min_cell, min_high_groups=2)
    strength = F.when(F.col("ratio").isNotNull(),
                      band_by_thresholds(F.col("ratio"), [(4, "Very Strong"), (2, "Strong")], "Moderate"))
    return r.select("year", "threshold", "n_high", "between_range", "avg_within_gap", "ratio",
                    strength.alias("pattern_strength"))


# pair name, lower quintile, upper quintile
SEGMENT_PAIRS = [("bottom_vs_lower_middle", 1, 2), ("middle_vs_upper_middle", 3, 4)]


def adjacent_segment_ratio(frame: DataFrame, pairs=SEGMENT_PAIRS) -> DataFrame:
    q = F.col("income_quintile")
    pair = first_match([(q.isin(lo, hi), name) for name, lo, hi in pairs], None)
    side = first_match([(q == lo, "lower") for _, lo, _ in pairs] +
                       [(q == hi, "upper") for _, _, hi in pairs], None)
    rows = frame.where(F.col("agep").between(30, 50)) \
        .select("year", "group_label", OUTCOME, pair.alias("segment_pair"), side.alias("side")) \
        .where(F.col("segment_pair").isNotNull())
    cells = exact_medians(rows, ["year", "segment_pair", "group_label", "side"], OUTCOME)
    per_group = cells.groupBy("year", "segment_pair", "group_label").agg(
        F.max(F.when(F.col("side") == "lower", F.col("med"))).alias("m_lo"),
        F.max(F.when(F.col("side") == "upper", F.col("med"))).alias("m_hi"))
    out = per_group.groupBy("year", "segment_pair").agg(
        (F.max("m_lo") - F.min("m_lo")).alias("range_lower"),
        (F.max("m_hi") - F.min("m_hi")).alias("range_upper"),
        F.avg(F.col("m_hi") - F.col("m_lo")).alias("avg_within_gap"))
    out = out.withColumn("denominator", F.greatest("range_lower", "range_upper"))
    return out.select("year", "segment_pair", "range_lower", "range_upper", "denominator",
                      "avg_within_gap",
                      F.when(F.col("denominator") != 0, F.col("avg_within_gap") / F.col("denominator"))
                      .alias("ratio"))


# subpopulation name, frame column, value that selects it
SUBPOPULATIONS = [("childless", "children_at_home", 0),
                  ("never_married", "never_married", 1)]


def subpopulation_ratio(frame: DataFrame, subpops=SUBPOPULATIONS, min_cell: int = 3) -> DataFrame:
    rows = classify(frame)
    tags = F.filter(F.array(*[F.when(F.col(c) == v, F.lit(name)) for name, c, v in subpops]),
                    lambda x: x.isNotNull())
    rows = rows.select("year", "group_label", "level", OUTCOME, F.explode(tags).alias("subpopulation"))
    r = gap_ratio(rows, ["year", "subpopulation"], min_cell=min_cell)
    return r.select("year", "subpopulation", (F.col("n_high") + F.col("n_low")).alias("n"),
                    "between_range", "avg_within_gap", "ratio")


SCENARIOS = ["top30", "top20", "top10", "bottom_vs_lower_middle", "middle_vs_upper_middle",
             "childless", "never_married"]


def robustness_scoreboard(frame: DataFrame) -> DataFrame:
    """One row per (year, scenario) over every year of the frame; a missing ratio scores 0."""
    t = threshold_sweep(frame).select("year", F.col("threshold").alias("scenario"), "ratio")
    a = adjacent_segment_ratio(frame).select("year", F.col("segment_pair").alias("scenario"), "ratio")
    s = subpopulation_ratio(frame).select("year", F.col("subpopulation").alias("scenario"), "ratio")
    ratios = t.unionByName(a).unionByName(s)
    grid = frame.select("year").distinct() \
        .withColumn("scenario", F.explode(F.array(*[F.lit(x) for x in SCENARIOS])))
    out = grid.join(ratios, ["year", "scenario"], "left") \
        .withColumn("score", F.coalesce(F.col("ratio"), F.lit(0.0)))
    out = out.withColumn("supports", F.col("score") > 1.5)
    from pyspark.sql import Window
    w = Window.partitionBy("year")
    return out.select("year", "scenario", "score", core_strength(F.col("score")).alias("pattern_strength"),
                      "supports",
                      (F.avg(F.col("supports").cast("double")).over(w) * 100.0).alias("pct_supporting"))


def compare_outcome_metrics(frame: DataFrame, wagp_col: str = "wagp") -> DataFrame:
    """Ratio on per-capita income (frame deciles) and on individual earnings (own deciles)."""
    earn = frame.withColumn("earnings", F.when(F.col(wagp_col) > 0, F.col(wagp_col)).otherwise(F.lit(0.0)))
    earn = add_deciles(earn, "earnings", ["year"], decile_col="earn_decile")
    pc = frame.select("year", "agep", "group_label", "has_bachelors",
                      F.col("income_decile").alias("dec"), F.col(OUTCOME).alias("y"),
                      F.lit("per_capita").alias("metric"))
    ind = earn.select("year", "agep", "group_label", "has_bachelors",
                      F.col("earn_decile").alias("dec"), F.col("earnings").alias("y"),
                      F.lit("individual").alias("metric"))
    rows = classify(pc.unionByName(ind), decile_col="dec")
    r = gap_ratio(rows, ["year", "metric"], outcome="y")
    return r.select("year", "metric", "between_range", "avg_within_gap", "ratio")


def stratified_rows(frame: DataFrame, areas_2012: DataFrame) -> DataFrame:
    """Classified rows, one copy per stratifier, with the stratum and its minimum cell size.

    ``areas_2012`` holds (state, puma, area_type) of the 2012 boundary set, one row per area.
    """
    rows = classify(frame).join(areas_2012, ["state", "puma"], "left")
    birth = F.col("year") - F.col("agep")
    strata = F.array(
        F.struct(F.lit("generation").alias("stratifier"), generation_cohort(birth).alias("stratum"),
                 F.lit(15).alias("min_cell")),
        F.struct(F.lit("area_type").alias("stratifier"),
                 F.coalesce(F.trim(F.col("area_type")), F.lit("Other_Geographic_Area")).alias("stratum"),
                 F.lit(10).alias("min_cell")),
        F.struct(F.lit("education_pathway").alias("stratifier"), education_pathway("edu").alias("stratum"),
                 F.lit(10).alias("min_cell")))
    return rows.select("year", "group_label", "level", OUTCOME, F.inline(strata))


def stratified_ratio(frame: DataFrame, areas_2012: DataFrame) -> DataFrame:
    rows = stratified_rows(frame, areas_2012)
    keys = ["year", "stratifier", "stratum"]
    r = gap_ratio(rows, keys, min_cell="min_cell").where(F.col("groups_high") >= 3)
    band = band_by_thresholds(F.col("ratio"), [(3, "Very Strong"), (2, "Strong"), (1.5, "Moderate")], "Weak")
    return r.select("year", "stratifier", "stratum", F.col("groups_high").alias("groups_present"),
                    "between_range", "avg_within_gap", "ratio", band.alias("band"))


def stratum_verdict(strat: DataFrame) -> DataFrame:
    consistent = F.col("ratio") > 1.5
    names = F.array_sort(F.collect_list(F.when(consistent, F.col("stratum"))))
    out = strat.groupBy("year", "stratifier").agg(
        F.count(F.lit(1)).cast("int").alias("strata"),
        F.count(F.when(consistent, True)).cast("int").alias("consistent"),
        F.concat_ws(", ", names).alias("consistent_list"))
    return out.select("year", "stratifier", "strata", "consistent",
                      (F.col("consistent") * 100.0 / F.col("strata")).alias("pct_consistent"),
                      "consistent_list")


# kept share of the income distribution, percent
TRIM_LEVELS = [100, 99, 95, 90]


def trim_sweep(ranked_frame: DataFrame, levels: Sequence[int] = TRIM_LEVELS) -> DataFrame:
    """Symmetric outlier trims of per-capita income, re-ranked deciles, ratio per (year, keep).

    ``ranked_frame`` is the frame built with ``keep_rank=True``: trim bounds are exact type-7
    quantiles read off the per-year income rank (no per-year value map).
    """
    probs = sorted({round((1 - k / 100) / 2, 6) for k in levels} | {round(1 - (1 - k / 100) / 2, 6) for k in levels})
    qs = value_at_ranks(ranked_frame, ["year"], OUTCOME, probs)
    lv = F.inline(F.array(*[F.struct(F.lit(int(k)).alias("keep_pct"),
                                     F.lit(round((1 - k / 100) / 2, 6)).alias("p_lo"),
                                     F.lit(round(1 - (1 - k / 100) / 2, 6)).alias("p_hi")) for k in levels]))
    bounds = qs.select("year").distinct().select("year", lv) \
        .join(qs.select("year", F.col("p").alias("p_lo"), F.col("q").alias("lo")), ["year", "p_lo"]) \
        .join(qs.select("year", F.col("p").alias("p_hi"), F.col("q").alias("hi")), ["year", "p_hi"]) \
        .select("year", "keep_pct", "lo", "hi")
    # the kept rows of a level are one stretch of the income order, so their places in it follow from
    # the number of rows below; bounds has years x levels rows, so its broadcast is bounded
    income = F.col(OUTCOME)
    rows = ranked_frame.join(F.broadcast(bounds), "year")
    sizes = rows.groupBy("year", "keep_pct").agg(
        F.count_if(income < F.col("lo")).alias("_below"),
        F.count_if(income.between(F.col("lo"), F.col("hi"))).alias("n_kept"))
    kept = rows.where(income.between(F.col("lo"), F.col("hi"))).join(F.broadcast(sizes), ["year", "keep_pct"]) \
        .withColumn("income_decile", ntile_bucket(F.col("_rank") - F.col("_below"), F.col("n_kept"), 10))
    r = gap_ratio(classify(kept), ["year", "keep_pct"])
    out = bounds.join(sizes, ["year", "keep_pct"], "left").join(r, ["year", "keep_pct"], "left")
    return out.select("year", "keep_pct", "lo", "hi", F.coalesce("n_kept", F.lit(0)).alias("n_kept"),
                      "between_range", "avg_within_gap", "ratio")


def sector_adjusted_frame(frame: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Frame rows with ``adjusted`` income (sector median differences removed) and deciles
    re-ranked on it, plus the per-year overall medians."""
    from ..functions.recode import industry_sector
    rows = frame.withColumn("sector", industry_sector("indp", "None"))
    overall = exact_medians(rows, ["year"], OUTCOME, out="overall_median").drop("n")
    sect = exact_medians(rows, ["year", "sector"], OUTCOME, out="sector_median").drop("n")
    # per-year and per-(year, sector) medians: small tables bounded by years x sectors
    adj = rows.join(F.broadcast(overall), "year").join(F.broadcast(sect), ["year", "sector"]) \
        .withColumn("adjusted", F.col(OUTCOME) - (F.col("sector_median") - F.col("overall_median")))
    adj = add_deciles(adj.drop("income_decile", "income_quintile"), "adjusted", ["year"],
                      decile_col="income_decile")
    return adj, overall


def sector_adjusted_ratio(frame: DataFrame) -> DataFrame:
    """Remove industry-sector median differences, re-rank, ratio on the adjusted income."""
    adj, overall = sector_adjusted_frame(frame)
    r = gap_ratio(classify(adj), ["year"], outcome="adjusted")
    return overall.join(r, "year", "left").select("year", "overall_median", "between_range",
                                                 "avg_within_gap", "ratio")


def ratio_per_sector(frame: DataFrame, min_rows: int = 100) -> DataFrame:
    """Ratio inside each industry sector with deciles formed within the sector."""
    from ..functions.recode import industry_sector
    from .ranking import rank_within
    from .frame import MAX_YEARS, TIE_BREAK
    rows = frame.where(F.col("indp").isNotNull()).withColumn("sector", industry_sector("indp", None)) \
        .drop("income_decile", "income_quintile")
    # a sector is one character of the code: at most 256 per year
    ranked = rank_within(rows, ["year", "sector"], [OUTCOME, *TIE_BREAK], tiles={"income_decile": 10},
                         rank_col=None, count_col="n", max_groups=MAX_YEARS * 256)
    ranked = ranked.where(F.col("n") >= min_rows)
    sizes = ranked.groupBy("year", "sector").agg(F.max("n").alias("n"))
    r = gap_ratio(classify(ranked), ["year", "sector"])
    return sizes.join(r, ["year", "sector"], "left").select("year", "sector", "n", "between_range",
                                                            "avg_within_gap", "ratio")


def adjustment_before_after(frame: DataFrame) -> DataFrame:
    """Per year and group, the high and low medians and within-group gap before and after the
    industry-sector adjustment, with the between-group range and ratio of each version."""
    adj, _ = sector_adjusted_frame(frame)
    before = classify(frame).select("year", "group_label", "level", F.col(OUTCOME).alias("y"),
                                    F.lit("Original").alias("analysis_type"))
    after = classify(adj).select("year", "group_label", "level", F.col("adjusted").alias("y"),
                                 F.lit("Industry-Adjusted").alias("analysis_type"))
    keys = ["year", "analysis_type"]
    per_group = group_level_medians(before.unionByName(after), keys, outcome="y")
    r = ratio_from_groups(per_group, keys)
    return per_group.join(r, keys).select(
        *keys, "group_label", F.col("mh").alias("high_median"), F.col("ml").alias("low_median"),
        (F.col("mh") - F.col("ml")).alias("within_gap"), "between_range", "avg_within_gap", "ratio")


# stratifier name -> recode of frame columns; every stratum keeps cells of at least 10 rows
SELECTION_STRATA_MIN_CELL = 10


def selection_strata_ratio(frame: DataFrame, min_cell: int = SELECTION_STRATA_MIN_CELL) -> DataFrame:
    """The ratio inside strata of entry decade, wealth indicators and weekly hours, to
    test whether selection on entry timing, wealth or work hours explains the pattern."""
    from ..functions.recode import entry_decade, hours_band, wealth_indicators
    strata = F.array(
        F.struct(F.lit("entry_decade").alias("stratifier"), entry_decade("yoep", "cit").alias("stratum")),
        F.struct(F.lit("wealth").alias("stratifier"), wealth_indicators("ten", "veh").alias("stratum")),
        F.struct(F.lit("weekly_hours").alias("stratifier"), hours_band("wkhp").alias("stratum")))
    rows = classify(frame).select("year", "group_label", "level", OUTCOME, F.inline(strata)).where("stratum is not null")
    keys = ["year", "stratifier", "stratum"]
    r = gap_ratio(rows, keys, min_cell=min_cell).where(F.col("groups_high") >= 3)
    band = band_by_thresholds(F.col("ratio"), [(3, "Very Strong"), (2, "Strong"), (1.5, "Moderate")], "Weak")
    return r.select(*keys, F.col("groups_high").alias("groups_present"), "n_high", "n_low",
                    "between_range", "avg_within_gap", "ratio", band.alias("band"))
