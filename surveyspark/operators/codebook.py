"""Codebook checks over the yearly variable dictionary and the coded-value dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.semantics import strip

DICTIONARY_ATTRIBUTES = ["label", "concept", "geography"]


def wide_codebook(dictionary: DataFrame, wanted: DataFrame, years: Sequence[int]) -> DataFrame:
    """``wanted`` has (id, name, position); one row per wanted entry ordered by position, with
    label_YEAR / concept_YEAR for every year (names matched exactly)."""
    years = sorted(int(y) for y in years)
    names = wanted.select("name").distinct()
    rows = dictionary.where(F.col("year").isin(years)).join(names, "name", "left_semi")
    wide = rows.groupBy("name").pivot("year", years).agg(F.first("label").alias("label"),
                                                         F.first("concept").alias("concept"))
    cols = []
    for y in years:
        cols += [F.col(f"`{y}_label`").alias(f"label_{y}"), F.col(f"`{y}_concept`").alias(f"concept_{y}")]
    return wanted.join(wide, "name", "left").orderBy("position") \
        .select("id", "name", F.col("position").cast("int").alias("position"), *cols)


def column_consistency(dictionary: DataFrame, attributes: Sequence[str] = DICTIONARY_ATTRIBUTES) -> DataFrame:
    per_year = dictionary.groupBy("year").agg(
        *[F.max(F.col(a).isNotNull().cast("int")).alias(f"_p_{a}") for a in attributes])
    items = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(f"_p_{a}").alias("present")) for a in attributes])
    long = per_year.select("year", F.inline(items))
    return long.groupBy("attribute").agg(
        F.sum("present").cast("int").alias("years_present"),
        F.min(F.when(F.col("present") == 1, F.col("year"))).alias("first_year"),
        F.max(F.when(F.col("present") == 1, F.col("year"))).alias("last_year"),
        F.countDistinct("year").cast("int").alias("years_total"))


def missing_variables(dictionary: DataFrame, wanted_names: DataFrame, years: Sequence[int]) -> DataFrame:
    """(year, name) pairs requested but absent from that year's dictionary (exact names)."""
    req = wanted_names.select("name").distinct() \
        .withColumn("year", F.explode(F.array(*[F.lit(int(y)) for y in years])))
    return req.join(dictionary.select("year", "name"), ["year", "name"], "left_anti").select("year", "name")


def keyword_search(code_values: DataFrame, terms: Sequence[str]) -> DataFrame:
    hit = F.lit(False)
    for t in terms:
        u = t.upper()
        hit = hit | F.coalesce(F.upper("var_code").contains(u), F.lit(False)) \
            | F.coalesce(F.upper("var_label").contains(u), F.lit(False))
    return code_values.where(hit).groupBy("var_code", "var_label").agg(F.countDistinct("year").alias("years"))


def code_values_for_variable(code_values: DataFrame, var_code: str, year) -> DataFrame:
    """Codes and trimmed labels of one variable in one year; ``year`` is an int or a one-row
    DataFrame holding ``year`` (e.g. the latest year listing the variable)."""
    rows = code_values.where(F.col("var_code") == var_code)
    if isinstance(year, DataFrame):
        rows = rows.join(F.broadcast(year.select("year")), "year", "left_semi")
    else:
        rows = rows.where(F.col("year") == int(year))
    return rows.select("code", strip("val_label").alias("label"), "val_min", "val_max")


def latest_year_of(code_values: DataFrame, var_code: str) -> DataFrame:
    return code_values.where(F.col("var_code") == var_code).agg(F.max("year").alias("year"))


def label_drift(dictionary: DataFrame) -> DataFrame:
    w = Window.partitionBy("name").orderBy("year")
    rows = dictionary.select("name", "year", strip("label").alias("label")) \
        .withColumns({"previous_year": F.lag("year").over(w), "previous_label": F.lag("label").over(w)})
    return rows.where(F.col("previous_year").isNotNull() & (F.col("label") != F.col("previous_label"))) \
        .select("name", "year", "previous_year", "previous_label", "label")


def code_label_drift(code_values: DataFrame) -> DataFrame:
    w = Window.partitionBy("var_code", "code").orderBy("year")
    rows = code_values.where(F.col("data_type") == "C").select(
        "var_code", "code", "year", strip("val_label").alias("label")) \
        .withColumn("_cmp", F.lower("label"))
    rows = rows.withColumns({"previous_year": F.lag("year").over(w), "previous_label": F.lag("label").over(w),
                             "_pcmp": F.lag("_cmp").over(w),
                             "first_seen": F.min("year").over(Window.partitionBy("var_code", "code"))})
    return rows.where(F.col("previous_year").isNotNull() & (F.col("_cmp") != F.col("_pcmp"))) \
        .select("var_code", "code", "year", "previous_year", "previous_label", "label", "first_seen")
