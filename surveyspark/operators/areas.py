"""Survey areas compared: income inequality, industry specialisation, and one table of key indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.semantics import safe_div, strip
from .jobs import HOME, WORK
from .quantiles import MedianOf, agg_with_medians, value_bucket

AREA = ["year", "state", "puma"]


def area_income_inequality(households: DataFrame) -> DataFrame:
    """Gini coefficient, income share of the top tenth and 90/10 ratio of each area, and of each state as area 'all'.

    Each needs the weight of all households with less income. An area may hold a third of all rows, so
    equal incomes are added up first, and running totals go over narrow buckets of incomes, then inside each.
    """
    w, income = F.col("wgtp"), F.greatest(F.col("hincp"), F.lit(0.0))
    incomes = households.where((F.col("np") > 0) & (w > 0) & F.col("hincp").isNotNull()) \
        .groupBy(*AREA, income.alias("x")).agg(F.sum(w).alias("w")) \
        .select("year", "state", F.explode(F.array("puma", F.lit("all"))).alias("puma"), "x", "w") \
        .groupBy(*AREA, value_bucket(F.col("x")).alias("bucket"), "x").agg(F.sum("w").alias("w"))
    area = Window.partitionBy(*AREA)
    earlier = Window.unboundedPreceding, -1
    buckets = incomes.groupBy(*AREA, "bucket").agg(F.sum("w").alias("w"), F.sum(F.col("w") * F.col("x")).alias("wx")).select(
        *AREA, "bucket", F.sum("w").over(area).alias("total"), F.sum("wx").over(area).alias("earned"),
        F.coalesce(F.sum("w").over(area.orderBy("bucket").rowsBetween(*earlier)), F.lit(0.0)).alias("poorer_buckets"))
    inside = Window.partitionBy(*AREA, "bucket").orderBy("x").rowsBetween(*earlier)
    below = F.col("poorer_buckets") + F.coalesce(F.sum("w").over(inside), F.lit(0.0))
    x, w, total, earned = (F.col(c) for c in ("x", "w", "total", "earned"))
    upto = F.col("below") + w
    above = total - upto
    in_top = F.least(w, F.greatest(total / 10 - above, F.lit(0.0)))
    # tenths of the weight are compared as ten times the running weight, which is exact for whole weights
    reaches = lambda tenths: F.min(F.when(upto * 10 >= total * tenths, x))
    return incomes.join(buckets, [*AREA, "bucket"]).withColumn("below", below).groupBy(*AREA, "total", "earned").agg(
        F.sum(w * x * (F.col("below") - above)).alias("spread"), F.sum(x * in_top).alias("top"),
        reaches(9).alias("p90"), reaches(1).alias("p10")).select(
        *AREA, total.alias("households"), safe_div(F.col("spread"), total * earned).alias("gini"),
        (100 * safe_div(F.col("top"), earned)).alias("top10_share"), safe_div(F.col("p90"), F.col("p10")).alias("p90_p10"))


def industry_specialization(jobs: DataFrame) -> DataFrame:
    """Location quotient of each industry in each work area, and the change of its jobs since the year before
    split into national growth, growth of the industry and the area's own part. First quarters are compared."""
    first = jobs.where(F.col("quarter") == 1).dropna(subset=WORK)
    counts = first.groupBy("year", F.col("work_state").alias("state"), F.col("work_puma").alias("puma"), "industry") \
        .agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    both_years = F.array(F.struct(F.col("year"), F.col("n").alias("jobs"), none.alias("jobs_before")),
                         F.struct((F.col("year") + 1).alias("year"), none.alias("jobs"), F.col("n").alias("jobs_before")))
    cells = counts.select("state", "puma", "industry", F.inline(both_years)).groupBy(*AREA, "industry") \
        .agg(F.sum("jobs").alias("jobs"), F.sum("jobs_before").alias("jobs_before"))
    # one row per year and industry, so a year's total fits into one task
    year = Window.partitionBy("year")
    nation = cells.groupBy("year", "industry").agg(F.sum("jobs").alias("of_industry"), F.sum("jobs_before").alias("industry_before")) \
        .withColumns({"of_year": F.sum("of_industry").over(year), "year_before": F.sum("industry_before").over(year)}) \
        .where("of_year > 0")
    n, before = F.col("jobs"), F.col("jobs_before")
    growth = safe_div(F.col("of_year"), F.col("year_before")) - 1
    industry_growth = safe_div(F.col("of_industry"), F.col("industry_before")) - 1
    compared = lambda effect: F.when(F.col("year_before") > 0, effect)
    share = safe_div(n, F.sum("jobs").over(Window.partitionBy(*AREA)))
    return cells.withColumn("share", share).join(nation, ["year", "industry"]).select(
        *AREA, "industry", "jobs", compared(before).alias("jobs_before"),
        F.when(n == 0, 0.0).otherwise(safe_div(F.col("share"), F.col("of_industry") / F.col("of_year"))).alias("location_quotient"),
        compared(before * growth).alias("national_effect"),
        compared(F.when(before == 0, 0.0).otherwise(before * (industry_growth - growth))).alias("industry_effect"),
        compared(F.when(before == 0, n.cast("double")).otherwise(n - before * (1 + industry_growth))).alias("local_effect"))


def _with_state(rows: DataFrame) -> DataFrame:
    """Every row twice: for its area, and for its whole state, whose ``puma`` is null."""
    return rows.withColumn("puma", F.explode(F.array(F.col("puma"), F.lit(None))))


def _tall(figures: DataFrame, names: list[str]) -> DataFrame:
    return figures.select(*AREA, F.inline(F.array(*[
        F.struct(F.lit(c).alias("indicator"), F.col(c).cast("double").alias("value")) for c in names]))).dropna(subset=["value"])


def person_indicators(persons: DataFrame) -> DataFrame:
    """Population and share of adults from 25 with a bachelor's degree, for areas and states."""
    w, schl = F.col("pwgtp"), F.col("schl").try_cast("int")
    adults = F.when((F.col("agep") >= 25) & (w > 0) & schl.isNotNull(), w)
    sums = persons.groupBy(*AREA).agg(F.sum(w).alias("population"), F.sum(adults).alias("adults"),
                                      F.sum(F.when(schl >= 21, adults)).alias("graduates"))
    both = _with_state(sums).groupBy(*AREA).agg(*[F.sum(c).alias(c) for c in ("population", "adults", "graduates")])
    share = 100 * safe_div(F.coalesce("graduates", F.lit(0.0)), F.col("adults"))
    return _tall(both.withColumn("pct_bachelors", share), ["population", "pct_bachelors"])


def household_indicators(households: DataFrame) -> DataFrame:
    """Weighted medians of household income and of owned homes' values, for areas and states."""
    w = F.col("wgtp")
    rows = _with_state(households.where((F.col("np") > 0) & (w > 0)))
    return _tall(agg_with_medians(
        rows, AREA, F.count(F.lit(1)).alias("n"), MedianOf("hincp", "median_income"),
        MedianOf(F.when(F.col("ten").isin("1", "2"), F.col("valp")), "median_value"), weight=w), ["median_income", "median_value"])


def job_indicators(flows: DataFrame, quarters: DataFrame) -> DataFrame:
    """Mean jobs of a quarter and share of residents' jobs that lie in the same area, for areas and states.

    ``flows`` counts jobs by home and work area, ``quarters`` the quarters of each year.
    """
    n, none = F.col("jobs"), F.lit(0).cast("long")
    same_state = F.col("home_state") == F.col("work_state")
    same_area = same_state & (F.col("home_puma") == F.col("work_puma"))

    def side(state: str, puma, resident, local, both):
        return F.struct(F.col(state).alias("state"), puma.alias("puma"), resident.alias("resident"), local.alias("local"),
                        F.when(both, n).otherwise(none).alias("both"))
    whole, nowhere = F.lit(None).cast("string"), F.lit(False)
    sides = F.array(side(HOME[0], F.col(HOME[1]), n, none, same_area), side(WORK[0], F.col(WORK[1]), none, n, nowhere),
                    side(HOME[0], whole, n, none, same_state), side(WORK[0], whole, none, n, nowhere))
    areas = flows.select("year", F.inline(sides)).groupBy(*AREA).agg(*[F.sum(c).alias(c) for c in ("resident", "local", "both")])
    return _tall(areas.join(quarters, "year").withColumns({
        "jobs": F.col("local") / F.col("quarters"), "self_containment": safe_div(F.col("both"), F.col("resident"))}),
        ["jobs", "self_containment"])


def compare_areas(indicators: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each area's indicators beside its state's (rows without ``puma``) and its own last earlier value,
    with the area's latest name."""
    state = F.max(F.when(F.col("puma").isNull(), F.col("value"))).over(Window.partitionBy("year", "state", "indicator"))
    earlier = F.lag("value").over(Window.partitionBy("state", "puma", "indicator").orderBy("year"))
    names = catalog.groupBy("state", "puma").agg(F.max(F.struct("vintage", strip("area_name").alias("area_name"))).alias("latest")) \
        .select("state", "puma", "latest.area_name")
    return indicators.withColumn("state_value", state).where(F.col("puma").isNotNull()) \
        .withColumn("change_pct", (safe_div(F.col("value"), earlier) - 1) * 100).join(names, ["state", "puma"], "left") \
        .select(*AREA, "indicator", "area_name", "value", "state_value", "change_pct")
