"""Wages by industry sector, and income and wage gaps among people of the same occupation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.recode import GROUP_DEFAULT, group_label
from ..functions.semantics import first_match, safe_div
from .gaps import group_level_medians
from .profiles import GROUP_PAIRS
from .quantiles import exact_medians

# industry sectors by the first three characters of the industry code
SECTORS = {
    "Agriculture_Forestry": "111 112 113 114 115",
    "Mining_Oil_Gas_Extraction": "211 212 213",
    "Utilities": "221 222",
    "Construction": "230 231 232 233 237 238",
    "Manufacturing": "311 312 313 314 315 316 321 322 323 324 325 326 327 331 332 333 334 335 336 337 339",
    "Finance_Insurance": "521 522 523 524 525",
    "Professional_Scientific_Technical": "541 542",
    "Healthcare_Social_Assistance": "621 622 623 624",
    "Government_Public_Administration": "921 922 923 924 925 926 927 928",
}
# major occupations by the first two characters of the occupation code
OCCUPATIONS = {
    "Management_Professional_STEM": "11 13 15 17 19",
    "Professional_Social_Services": "21 23 25 27 29",
    "Service_Occupations": "31 33 35 37 39",
    "Sales_Office_Construction": "41 43 45 47 49",
    "Production_Transportation": "51 53",
}


def by_prefix(code: str, groups: Mapping[str, str], length: int, other: str | None = None) -> Column:
    """Name of the group that lists the first ``length`` characters of ``code``."""
    return first_match([(F.substring(code, 1, length).isin(codes.split()), name) for name, codes in groups.items()], other)


def industry_wage_premium(persons: DataFrame, min_rows: int = 30) -> DataFrame:
    """Median wage of each sector against the median of all sectors of the year."""
    rows = persons.withColumns({"_group": group_label(), "sector": by_prefix("indp", SECTORS, 3)}) \
        .where(F.col("agep").between(30, 50) & (F.col("wagp") > 0) & (F.col("_group") != GROUP_DEFAULT)
               & F.col("sector").isNotNull()).select("year", "sector", "wagp")
    overall = exact_medians(rows, ["year"], "wagp", out="overall_median").drop("n")
    sectors = exact_medians(rows, ["year", "sector"], "wagp", out="median_wage").where(F.col("n") >= min_rows)
    premium = F.col("median_wage") - F.col("overall_median")
    return sectors.join(overall, "year").select(
        "year", "sector", "n", "median_wage", "overall_median", premium.alias("premium"),
        (100 * premium / F.col("overall_median")).alias("premium_pct"))


def occupation() -> Column:
    jobless = F.col("occp").isNull() | (F.col("occp") == "")
    return F.when(jobless, "Not_Working_No_Occupation").otherwise(by_prefix("occp", OCCUPATIONS, 2, "Other_Occupation_Categories"))


def occupation_controlled_ratio(classified: DataFrame) -> DataFrame:
    """The within/between ratio inside each major occupation, from groups whose high achievers earn more
    than their low achievers; it needs at least two of them."""
    groups = group_level_medians(classified.withColumn("occupation", occupation()), ["year", "occupation"])
    gap = F.when(F.col("mh") > F.col("ml"), F.col("mh") - F.col("ml"))
    out = groups.groupBy("year", "occupation").agg(
        F.count("mh").cast("int").alias("groups_high"), F.count(gap).cast("int").alias("groups_paired"),
        (F.max("mh") - F.min("mh")).alias("between_range"), F.when(F.count(gap) >= 2, F.avg(gap)).alias("avg_within_gap"))
    return out.where("groups_high >= 2").withColumn("ratio", safe_div(F.col("avg_within_gap"), F.col("between_range")))


def wage_gap_decomposition(frame: DataFrame, pairs: Sequence[tuple[str, str, str]] = GROUP_PAIRS) -> DataFrame:
    """The gap in mean wages of each (name, first group, second group), split into a part due to how both spread over
    cells of occupation, age and schooling, and a part inside equal cells.

    Only cells that hold people of both groups can be split; ``covered_first`` and ``covered_second`` say how much of
    each group they hold. Wages are added up by cell first, so everything after that is small.
    """
    cell = ["year", "occupation", "age_band", "has_bachelors", "has_graduate"]
    w = F.col("pwgtp")
    sums = frame.where((F.col("wagp") > 0) & (w > 0)).withColumn("occupation", occupation()) \
        .groupBy(*cell, "group_label").agg(F.sum(w).alias("w"), F.sum(w * F.col("wagp")).alias("wages"))
    sides = F.array_compact(F.array(*[
        F.when(F.col("group_label") == group, F.struct(F.lit(name).alias("pair"), F.lit(side).alias("side")))
        for name, *groups in pairs for side, group in enumerate(groups, 1)]))
    cells = sums.select(*cell, "w", "wages", F.inline(sides)).groupBy("pair", *cell).agg(*[
        F.sum(F.when(F.col("side") == side, F.col(c))).alias(f"{c}{side}") for side in (1, 2) for c in ("w", "wages")])
    w1, w2 = F.col("w1"), F.col("w2")
    mean1, mean2 = F.col("wages1") / w1, F.col("wages2") / w2  # null unless the cell holds people of that group
    common = w1.isNotNull() & w2.isNotNull()

    def weighted(value: Column, name: str) -> list[Column]:
        return [F.sum(weight * value).alias(f"{name}{side}") for side, weight in ((1, w1), (2, w2))]
    total = cells.groupBy("year", "pair").agg(
        *[F.sum(f"{c}{side}").alias(f"all_{c}{side}") for side in (1, 2) for c in ("w", "wages")],
        *[F.coalesce(F.sum(F.when(common, weight)), F.lit(0.0)).alias(f"common{side}") for side, weight in ((1, w1), (2, w2))],
        *weighted((mean1 + mean2) / 2, "middle"), *weighted((mean1 - mean2) / 2, "apart")) \
        .where(F.col("all_w1").isNotNull() & F.col("all_w2").isNotNull())
    part = lambda name, side: safe_div(F.col(f"{name}{side}"), F.col(f"common{side}"))
    return total.select(
        "year", "pair", (F.col("all_wages1") / F.col("all_w1") - F.col("all_wages2") / F.col("all_w2")).alias("raw_gap"),
        (F.col("common1") / F.col("all_w1")).alias("covered_first"), (F.col("common2") / F.col("all_w2")).alias("covered_second"),
        (part("middle", 1) - part("middle", 2)).alias("composition"), (part("apart", 1) + part("apart", 2)).alias("within")) \
        .withColumn("gap", F.col("composition") + F.col("within")) \
        .select("year", "pair", "raw_gap", "covered_first", "covered_second", "gap", "composition", "within")
