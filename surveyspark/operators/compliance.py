"""Life-sequence compliance score (school completion, marriage before children, employment) and
its summaries by population group and poverty band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.recode import group_label, is_owner, poverty_band
from ..functions.semantics import to_int
from .quantiles import MedianOf, agg_with_medians

COMPLIANCE_INPUTS = ["year", "agep", "schl", "msp", "fer", "esr", "wkhp", "rac1p", "hisp", "povpip",
                     "pincp", "ten"]
HIGH_BAND = "High Compliance (2.5-3.0)"


def compliance_components(persons: DataFrame) -> DataFrame:
    schl, msp, fer, esr = to_int("schl"), to_int("msp"), to_int("fer"), to_int("esr")
    wkhp = F.col("wkhp")
    hs = F.when(schl >= 16, 1.0).when(schl < 16, 0.0)
    mf = F.when(msp == 1, 1.0).when(msp.isNotNull() & (msp != 1) & (fer > 0), 0.0)
    emp = F.when((esr == 1) & (wkhp >= 35), 1.0).when((esr == 1) & (wkhp < 35), 0.5) \
        .when(esr.isNotNull() & (esr != 1), 0.0)
    out = persons.withColumns({"hs": hs, "marriage_first": mf, "employed": emp})
    out = out.withColumn("total", F.col("hs") + F.col("marriage_first") + F.col("employed"))
    t = F.col("total")
    cat = F.when(t >= 2.5, HIGH_BAND).when(t >= 1.5, "Moderate Compliance (1.5-2.4)") \
        .when(t >= 0.5, "Low Compliance (0.5-1.4)").when(t >= 0, "Minimal Compliance (0-0.4)") \
        .otherwise("Insufficient Data")
    return out.withColumn("category", cat)


def compliance_score(persons: DataFrame) -> DataFrame:
    return compliance_components(persons).select(
        "serialno", "sporder", "year", "hs", "marriage_first", "employed", "total", "category")


def adult_compliance(persons: DataFrame) -> DataFrame:
    """Scored persons aged 25-65 with group label (incl. 'Other') and poverty band."""
    return compliance_components(persons).where(F.col("agep").between(25, 65)) \
        .withColumns({"group_label": group_label(), "poverty_band": poverty_band("povpip")})


def compliance_by_demographics(persons: DataFrame, min_cell: int = 30) -> DataFrame:
    out = agg_with_medians(
        adult_compliance(persons), ["year", "group_label", "poverty_band"],
        F.count(F.lit(1)).alias("n"), F.count("total").alias("scored"), MedianOf("total", "median_total"),
        (F.count(F.when(F.col("category").startswith("High"), True)) * 100.0 / F.count(F.lit(1))).alias("pct_high"))
    return out.where(F.col("n") >= min_cell)


def composite_success(persons: DataFrame) -> DataFrame:
    rows = adult_compliance(persons).where(F.col("category") == HIGH_BAND)
    out = agg_with_medians(
        rows, ["year", "group_label", "poverty_band"],
        F.count(F.lit(1)).alias("n"), MedianOf("pincp", "median_income"), MedianOf("pincp", "p75_income", 0.75),
        (F.avg(F.when(to_int("schl") >= 21, 1.0).otherwise(0.0)) * 100.0).alias("pct_bachelor"),
        (F.avg(is_owner("ten").cast("double")) * 100.0).alias("pct_homeowner"))
    bonus = F.when(F.col("median_income") > 50000, 30.0).otherwise(0.0)
    return out.withColumn("composite", F.col("pct_bachelor") * 0.4 + F.col("pct_homeowner") * 0.3 + bonus)
