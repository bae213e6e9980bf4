"""Figures that describe the population: person and household weights, with sampling error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.semantics import safe_div
from .gaps import OUTCOME, ratio_from_cells
from .households import N_REPLICATES, REPLICATE_FACTOR, Z90
from .quantiles import MedianOf, agg_with_medians, medians_by_weights


def weighted_group_rates(frame: DataFrame) -> DataFrame:
    """Size, income centre and rates of each group and year, weighted by ``pwgtp``."""
    w = F.col("pwgtp")

    def rate(flag: str, name: str) -> Column:
        return (100 * F.sum(F.col(flag) * w) / F.sum(F.when(F.col(flag).isNotNull(), w))).alias(name)
    return agg_with_medians(
        frame.where(w > 0), ["year", "group_label"], F.count(F.lit(1)).alias("n_rows"), F.sum(w).alias("population"),
        MedianOf(OUTCOME, "median_income"), (F.sum(F.col(OUTCOME) * w) / F.sum(w)).alias("mean_income"),
        rate("has_bachelors", "pct_bachelors"), rate("has_graduate", "pct_graduate"), rate("is_married", "pct_married"),
        rate("full_time", "pct_full_time"), rate("children_at_home", "pct_children"), weight=w)


def replicate_weight_ratio_se(rows: DataFrame, households: DataFrame, n_rep: int = N_REPLICATES) -> DataFrame:
    """The within/between ratio of classified ``rows`` under household weights, with its standard error
    from the replicate weights.

    People of a cell with equal incomes are added up under all weights at once, and the
    medians of all sets of weights are found side by side.
    """
    h = households.select("serialno", "wgtp", "rep_weights")
    weight = F.col("wgtp")
    sets = [weight, *[F.coalesce(F.get("rep_weights", F.lit(i)).cast("double"), weight) for i in range(n_rep)]]
    sums = rows.select("serialno", "year", "group_label", "level", OUTCOME).join(h, "serialno") \
        .groupBy("year", "group_label", "level", OUTCOME).agg(
            F.count_if(weight > 0).alias("people"), *[F.sum(F.when(x > 0, x)).alias(f"w{i}") for i, x in enumerate(sets)])
    tagged = sums.withColumn("weights", F.array(*[f"w{i}" for i in range(n_rep + 1)]))
    cells = medians_by_weights(tagged, ["year", "group_label", "level"], OUTCOME, "weights", n_rep + 1) \
        .withColumnRenamed("weight_set", "replicate").withColumn("n", F.lit(None).cast("long"))
    ratios = ratio_from_cells(cells, ["year", "replicate"])
    full = ratios.where("replicate = 0").select("year", "between_range", "avg_within_gap", "ratio")
    people = sums.groupBy("year").agg(F.sum("people").alias("n_rows"))
    off = F.col("_x") - F.col("ratio")
    se = ratios.where("replicate > 0").select("year", F.col("ratio").alias("_x")).join(full, "year").groupBy("year").agg(
        F.when(F.count(off) == n_rep, F.sqrt(REPLICATE_FACTOR * F.sum(off * off))).alias("se"))
    return full.join(people, "year").join(se, "year", "left").select(
        "year", "n_rows", "between_range", "avg_within_gap", "ratio", "se", (F.col("se") * Z90).alias("moe90"))


def housing_affordability(households: DataFrame) -> DataFrame:
    """Renting, home values and incomes of each area and year, and how home values grew since the last
    year that has one."""
    w, tenure = F.col("wgtp"), F.col("ten")
    renters = F.coalesce(F.sum(F.when(tenure == "3", w)), F.lit(0.0))
    areas = agg_with_medians(
        households.where((F.col("np") > 0) & (w > 0)), ["year", "state", "puma"], F.sum(w).alias("households"),
        (100 * renters / F.sum(F.when(tenure.isNotNull(), w))).alias("pct_renter"),
        MedianOf(F.when(tenure.isin("1", "2"), F.col("valp")), "median_value"), MedianOf("hincp", "median_income"), weight=w)
    value, income = F.col("median_value"), F.col("median_income")
    past = Window.partitionBy("state", "puma").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.last("median_value", ignorenulls=True).over(past)
    return areas.withColumns({"value_to_income": F.when(income > 0, value / income),
                              "value_growth_pct": (safe_div(value, earlier) - 1) * 100})
