"""Group profiles, shares and cell summaries over the analysis frame.

All are grouped aggregations over small key sets (year x group x a band or level): Spark does a
partial aggregation per partition and shuffles only the per-partition cell states. Shares of a
parent total come from a second aggregation of the tiny cell table, never a window over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.recode import (FIELD_BASELINE, GROUP_LABELS, STEM_FIELDS, adequacy_band,
                                degree_field, immigrant_generation, is_owner, language_band,
                                occupation_group, property_value_band, work_intensity)
from ..functions.semantics import rate_pct
from .frame import classify
from .quantiles import MedianOf, agg_with_medians

OUTCOME = "per_capita_income"


def _share_of_parent(cells: DataFrame, parent: list[str], n_col: str = "n", out: str = "pct") -> DataFrame:
    """100 * n / sum(n) within ``parent``; the cell table is small so the window is cheap."""
    return cells.withColumn(out, F.col(n_col) * 100.0 / F.sum(n_col).over(Window.partitionBy(*parent)))


def group_profile(frame: DataFrame) -> DataFrame:
    return agg_with_medians(
        frame, ["year", "group_label"], F.count(F.lit(1)).alias("n"), MedianOf(OUTCOME, "median_income"),
        F.avg(OUTCOME).alias("mean_income"), rate_pct("has_bachelors").alias("pct_bachelors"),
        rate_pct("has_graduate").alias("pct_graduate"), rate_pct("is_married").alias("pct_married"),
        rate_pct("full_time").alias("pct_full_time"), rate_pct("children_at_home").alias("pct_children"))


def level_by_group_counts(frame: DataFrame) -> DataFrame:
    rows = classify(frame)
    out = rows.groupBy("year", "group_label").agg(
        F.count(F.when(F.col("level") == "high", True)).alias("n_high"),
        F.count(F.when(F.col("level") == "low", True)).alias("n_low"))
    out = out.withColumn("total", F.col("n_high") + F.col("n_low"))
    return out.withColumn("pct_high", F.col("n_high") * 100.0 / F.col("total"))


def high_achievers(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("agep").between(30, 50) & (F.col("has_bachelors") == 1)
                       & (F.col("income_decile") >= 7))


def high_achiever_comparison(frame: DataFrame) -> DataFrame:
    cells = agg_with_medians(
        high_achievers(frame), ["year", "group_label"],
        F.count(F.lit(1)).alias("n"), MedianOf(OUTCOME, "median_income"),
        F.avg(OUTCOME).alias("mean_income"), rate_pct("has_graduate").alias("pct_graduate"),
        rate_pct("is_married").alias("pct_married"), rate_pct("full_time").alias("pct_full_time"),
        rate_pct("children_at_home").alias("pct_children"))
    w = Window.partitionBy("year")
    return cells.withColumn("range_across_groups",
                            F.max("median_income").over(w) - F.min("median_income").over(w))


def approx_income_deciles(frame: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate decile cut points per year from a bounded-memory quantile sketch.

    ``percentile_approx`` with accuracy a has rank error at most n/a, here n/10000, well inside
    the 0.01 n tolerance; cut points from one sketch are non-decreasing.
    """
    probs = [k / 10 for k in range(1, 10)]
    agg = frame.groupBy("year").agg(
        F.percentile_approx(OUTCOME, probs, accuracy).alias("cuts"), F.count(F.lit(1)).alias("n_rows"))
    return agg.select("year", F.posexplode("cuts").alias("pos", "cut_point"), "n_rows") \
        .select("year", (F.col("pos") + 1).cast("int").alias("k"), "cut_point", "n_rows")


def intensity_distribution(frame: DataFrame) -> DataFrame:
    rows = classify(frame).withColumn("band", work_intensity("wkhp"))
    cells = rows.groupBy("year", "group_label", "level", "band").agg(F.count(F.lit(1)).alias("n"))
    return _share_of_parent(cells, ["year", "group_label", "level"])


def _degree_holders(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("agep").between(30, 50) & (F.col("has_bachelors") == 1)) \
        .withColumn("field", degree_field("fod1p"))


def degree_field_premium(frame: DataFrame, min_cell: int = 10) -> DataFrame:
    cells = agg_with_medians(
        _degree_holders(frame), ["year", "group_label", "field"], F.count(F.lit(1)).alias("n"),
        MedianOf(OUTCOME, "median_income")).where(F.col("n") >= min_cell)
    base = cells.where(F.col("field") == FIELD_BASELINE) \
        .select("year", "group_label", F.col("median_income").alias("baseline"))
    out = cells.where(F.col("field") != FIELD_BASELINE).join(base, ["year", "group_label"], "left")
    premium = F.col("median_income") - F.col("baseline")
    return out.select("year", "group_label", "field", "n", "median_income", premium.alias("premium"),
                      F.when(F.col("baseline") != 0, premium * 100.0 / F.col("baseline")).alias("premium_pct"))


def stem_field_share(frame: DataFrame) -> DataFrame:
    cells = _degree_holders(frame).groupBy("year", "group_label", "field").agg(F.count(F.lit(1)).alias("n"))
    cells = _share_of_parent(cells, ["year", "group_label"])
    w = Window.partitionBy("year", "group_label")
    stem = F.coalesce(F.sum(F.when(F.col("field").isin(STEM_FIELDS), F.col("pct"))).over(w), F.lit(0.0))
    return cells.withColumn("stem_pct", stem)


def disability_rate_and_gap(frame: DataFrame) -> DataFrame:
    rows = classify(frame).withColumn("disabled", F.when(F.col("dis") == "1", 1).otherwise(0))
    out = agg_with_medians(
        rows, ["year", "group_label", "level"], F.count(F.lit(1)).alias("n"),
        (F.avg("disabled") * 100.0).alias("disability_rate"),
        MedianOf(F.when(F.col("disabled") == 1, F.col(OUTCOME)), "median_disabled"),
        MedianOf(F.when(F.col("disabled") == 0, F.col(OUTCOME)), "median_not_disabled"))
    return out.withColumn("gap", F.col("median_not_disabled") - F.col("median_disabled"))


def immigrant_generation_gap(frame: DataFrame, min_cell: int = 20) -> DataFrame:
    rows = classify(frame).withColumn("generation", immigrant_generation("cit"))
    cells = agg_with_medians(
        rows, ["year", "group_label", "generation"],
        F.count(F.lit(1)).alias("total"),
        (F.avg((F.col("level") == "high").cast("double")) * 100.0).alias("success_rate"),
        MedianOf(OUTCOME, "median_income")).where(F.col("total") >= min_cell)
    nat = F.col("generation") == "Native_Born"
    imm = F.col("generation") == "First_Generation_Immigrant"
    out = cells.groupBy("year", "group_label").agg(
        F.max(F.when(nat, F.col("success_rate"))).alias("native_rate"),
        F.max(F.when(imm, F.col("success_rate"))).alias("immigrant_rate"),
        F.max(F.when(nat, F.col("median_income"))).alias("native_median"),
        F.max(F.when(imm, F.col("median_income"))).alias("immigrant_median"),
        F.count(F.when(nat, True)).alias("_nat"), F.count(F.when(imm, True)).alias("_imm"))
    out = out.where((F.col("_nat") > 0) & (F.col("_imm") > 0))
    return out.select("year", "group_label", "native_rate", "immigrant_rate",
                      (F.col("native_rate") - F.col("immigrant_rate")).alias("rate_gap"),
                      "native_median", "immigrant_median",
                      (F.col("native_median") - F.col("immigrant_median")).alias("income_gap"))


def language_band_medians(frame: DataFrame, min_cell: int = 10) -> DataFrame:
    rows = frame.withColumn("band", language_band("lanx", "eng"))
    return agg_with_medians(
        rows, ["year", "group_label", "band"],
        F.count(F.lit(1)).alias("n"), MedianOf(OUTCOME, "median_income"),
        rate_pct("has_bachelors").alias("pct_bachelors")).where(F.col("n") >= min_cell)


def ownership_and_value_bands(frame: DataFrame) -> DataFrame:
    rows = classify(frame).withColumns({"owner": is_owner("ten").cast("int"),
                                        "value_band": property_value_band("valp")})
    cells = rows.groupBy("year", "group_label", "level", "value_band").agg(
        F.count(F.lit(1)).alias("n"), F.sum("owner").alias("_owners"))
    w = Window.partitionBy("year", "group_label", "level")
    return cells.select("year", "group_label", "level", "value_band", "n",
                        (F.col("n") * 100.0 / F.sum("n").over(w)).alias("pct"),
                        (F.sum("_owners").over(w) * 100.0 / F.sum("n").over(w)).alias("ownership_rate"))


def same_occupation_range(frame: DataFrame, min_cell: int = 5, large_gap: float = 15000) -> DataFrame:
    rows = frame.where(F.col("agep").between(30, 50) & (F.col("wagp") > 0) & (F.col("wkhp") >= 35)
                       & (F.col("never_married") == 1)).withColumn("occupation", occupation_group("occp"))
    cells = agg_with_medians(
        rows, ["year", "occupation", "group_label"],
        F.count(F.lit(1)).alias("n"), MedianOf(OUTCOME, "mi"), MedianOf("wagp", "mw"),
        F.avg("wkhp").alias("mh")).where(F.col("n") >= min_cell)
    out = cells.groupBy("year", "occupation").agg(
        F.count(F.lit(1)).cast("int").alias("groups"),
        (F.max("mi") - F.min("mi")).alias("income_range"), (F.max("mw") - F.min("mw")).alias("wage_range"),
        (F.max("mh") - F.min("mh")).alias("hours_range")).where(F.col("groups") >= 2)
    return out.withColumn("large_gap", F.col("income_range") > large_gap)


def indicator_profile(frame: DataFrame) -> DataFrame:
    def r(cond):
        return (F.avg(F.when(cond, 1.0).when(~cond, 0.0)) * 100.0)
    c = F.col
    return frame.groupBy("year", "group_label").agg(
        F.count(F.lit(1)).alias("n"),
        r(c("has_bachelors") == 1).alias("pct_bachelors"), r(c("has_graduate") == 1).alias("pct_graduate"),
        r(c("is_married") == 1).alias("pct_married"), r(c("never_married") == 1).alias("pct_never_married"),
        r(c("full_time") == 1).alias("pct_full_time"), r(c("children_at_home") == 1).alias("pct_children"),
        r((c("is_married") == 1) & (c("children_at_home") == 1)).alias("pct_married_children"),
        r((c("has_bachelors") == 1) & (c("is_married") == 1)).alias("pct_degree_married"),
        r(c("income_quintile") == 5).alias("pct_top_quintile"))


def cells_by_family_structure(frame: DataFrame, min_cell: int = 100) -> DataFrame:
    return agg_with_medians(
        frame, ["year", "group_label", "is_married", "children_at_home"],
        F.count(F.lit(1)).alias("n"), MedianOf(OUTCOME, "median_income"),
        rate_pct("has_bachelors").alias("pct_bachelors")).where(F.col("n") >= min_cell)


def frame_summary(frame: DataFrame) -> DataFrame:
    return frame.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.min("agep").alias("min_age"), F.max("agep").alias("max_age"),
        F.min(OUTCOME).alias("min_income"), F.max(OUTCOME).alias("max_income"),
        F.countDistinct("group_label").alias("groups"), F.countDistinct("state", "puma").alias("areas"))


def sample_adequacy(frame: DataFrame) -> DataFrame:
    cells = classify(frame).groupBy("year", "group_label", "level").agg(F.count(F.lit(1)).alias("n"))
    return cells.withColumn("adequacy", adequacy_band(F.col("n")))


def _weighted_rows(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("agep").between(30, 40)).withColumn("w", F.col("pwgtp"))


def weighted_trend_cells(frame: DataFrame, min_weight: float = 30) -> DataFrame:
    w = F.col("w")

    def wrate(c):
        return F.sum(F.col(c) * w) / F.sum(F.when(F.col(c).isNotNull(), w))
    keys = ["year", "group_label", "income_quintile", "children_at_home", "is_married"]
    return _weighted_rows(frame).groupBy(*keys).agg(
        wrate("has_bachelors").alias("college_rate"), wrate("has_graduate").alias("graduate_rate"),
        F.sum(w).alias("n_weighted"), F.count(F.lit(1)).alias("n_rows")).where(F.col("n_weighted") >= min_weight)


# pair name, first group, second group
GROUP_PAIRS = [
    ("white_minus_black", GROUP_LABELS[0], GROUP_LABELS[1]),
    ("white_minus_hispanic", GROUP_LABELS[0], GROUP_LABELS[3]),
    ("asian_minus_white", GROUP_LABELS[2], GROUP_LABELS[0]),
]


def named_group_gaps(frame: DataFrame, pairs=GROUP_PAIRS) -> DataFrame:
    w = F.col("w")
    rates = _weighted_rows(frame).groupBy("year", "income_quintile", "group_label").agg(
        (F.sum(F.col("has_bachelors") * w) / F.sum(w)).alias("rate"))
    wide = rates.groupBy("year", "income_quintile").pivot("group_label", GROUP_LABELS).agg(F.first("rate"))
    cols = {g: f"_g{i}" for i, g in enumerate(GROUP_LABELS)}
    wide = wide.select("year", "income_quintile", *[F.col(f"`{g}`").alias(a) for g, a in cols.items()])
    pair_rows = F.array(*[F.struct(F.lit(name).alias("pair"),
                                   (F.col(cols[a]) - F.col(cols[b])).alias("gap"),
                                   (F.col(cols[a]).isNotNull() & F.col(cols[b]).isNotNull()).alias("_both"))
                          for name, a, b in pairs])
    return wide.select("year", "income_quintile", F.inline(pair_rows)).where("_both").drop("_both")
