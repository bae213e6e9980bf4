"""Household-level operators: replicate-weight standard errors and the person-household merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_REPLICATES = 80
# successive-difference replicate variance factor for 80 replicates
REPLICATE_FACTOR = 4.0 / 80.0
Z90 = 1.645


def replicate_weight_estimates(households: DataFrame, n_rep: int = N_REPLICATES) -> DataFrame:
    """Occupied households by (year, state, tenure) with replicate-weight standard errors.

    The 80 replicate totals are 80 ``sum`` expressions in one aggregation (no explode), so the
    aggregation stays partial on the map side: hot states shrink to one buffer per partition.
    """
    occ = households.where((F.col("np") > 0) & (F.col("wgtp") > 0)) \
        .withColumn("tenure", F.coalesce(F.col("ten"), F.lit("Unknown")))
    rep = [F.sum(F.coalesce(F.col("rep_weights")[i].cast("double"), F.col("wgtp"))).alias(f"_x{i}")
           for i in range(n_rep)]
    agg = occ.groupBy("year", "state", "tenure").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("wgtp").alias("estimate"), *rep)
    sq = sum((F.col(f"_x{i}") - F.col("estimate")) ** 2 for i in range(n_rep))
    se = F.sqrt(F.lit(REPLICATE_FACTOR) * sq)
    return agg.select("year", "state", "tenure", "n_rows", "estimate", se.alias("se")) \
        .withColumn("moe90", F.col("se") * Z90)


def person_household_merge(persons: DataFrame, households: DataFrame) -> DataFrame:
    """Current persons with their current household's attributes (left join on serialno).

    Both sides are keyed by serialno (one household row, a handful of persons), so the
    sort-merge join has no hot key; AQE splits any skewed partition it measures.
    """
    h = households.select("serialno", F.col("wgtp").alias("h_wgtp"), F.col("hincp").alias("h_hincp"),
                          F.col("ten").alias("h_ten"), F.col("valp").alias("h_valp"),
                          F.col("veh").alias("h_veh"), F.col("rep_weights").alias("h_rep_weights"))
    p = persons.select("serialno", "sporder", "year", "state", "puma", "pwgtp", "agep")
    return p.join(h, "serialno", "left").select(
        "serialno", "sporder", "year", "state", "puma", "pwgtp", "agep", "h_wgtp", "h_hincp", "h_ten",
        "h_valp", "h_veh", "h_rep_weights")
