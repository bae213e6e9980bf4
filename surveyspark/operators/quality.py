"""Data-quality reports over current person records: code validation against the coded-value
dictionary, recode coverage, missingness and value frequencies, and code decoding.

Wide-to-long steps use ``stack``-style ``inline`` over an array of structs inside one projection,
so each person row is scanned once and the long rows are aggregated map-side before any shuffle.
The dictionary (fixed size, per year x variable x code) is joined on equality keys; AQE turns the
join into a broadcast when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.recode import (FIELD_DEFAULT, GROUP_DEFAULT, OCCUPATION_DEFAULT, degree_field,
                                group_label, occupation_group)
from ..functions.semantics import strip, to_int
from ..sources.schemas import PERSON_FIELDS

NOT_PROFILED = {"serialno", "sporder", "year", "landed_at", "batch_id"}
FREQUENCY_VARIABLES = ["sex", "rac1p", "hisp", "mar", "esr", "schl", "cit", "ten", "hht", "eng"]
DECODED_VARIABLES = ["sex", "rac1p", "hisp", "mar", "esr", "schl", "cit", "ten"]


def _as_text(name: str, dtype) -> F.Column:
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return c
    # whole numbers without a trailing .0
    return F.when(c == F.floor(c), F.floor(c).cast("long").cast("string")).otherwise(c.cast("string"))


def long_values(persons: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """(keys..., variable, value, num) rows, one per person and listed column."""
    types = dict((f.name, f.dataType) for f in persons.schema.fields)
    items = F.array(*[F.struct(F.lit(c.upper()).alias("variable"), _as_text(c, types[c]).alias("value"),
                               (F.col(c).cast("double") if not isinstance(types[c], T.StringType)
                                else F.lit(None).cast("double")).alias("num"))
                      for c in columns])
    return persons.select(*keys, F.inline(items))


def validate_person_codes(persons: DataFrame, code_values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current persons into (invalid values, valid rows).

    A coded (C) value is invalid when no code of that variable and year equals it; a numeric (N)
    value when it lies outside [val_min, val_max]. NULLs are valid. Only columns whose upper-cased
    name is a var_code of the dictionary are checked.
    """
    checked = [f.name for f in persons.schema.fields if f.name not in NOT_PROFILED
               and f.name in {n for n, _ in PERSON_FIELDS}]
    long = long_values(persons, checked, ["serialno", "sporder", "year"]).where(F.col("value").isNotNull())
    kinds = code_values.groupBy("year", "var_code").agg(
        F.max(F.when(F.col("data_type") == "C", 1).otherwise(0)).alias("is_coded"),
        F.min(F.when(F.col("data_type") == "N", F.col("val_min"))).alias("vmin"),
        F.max(F.when(F.col("data_type") == "N", F.col("val_max"))).alias("vmax"),
        F.max(F.when(F.col("data_type") == "N", 1).otherwise(0)).alias("is_numeric"))
    codes = code_values.where(F.col("data_type") == "C").select(
        "year", F.col("var_code").alias("variable"), F.col("code").alias("value")).distinct() \
        .withColumn("_known", F.lit(True))
    j = long.join(kinds.withColumnRenamed("var_code", "variable"), ["year", "variable"], "inner") \
        .join(codes, ["year", "variable", "value"], "left")
    bad_coded = (F.col("is_coded") == 1) & F.col("_known").isNull()
    numv = F.coalesce(F.col("num"), F.col("value").try_cast("double"))
    bad_num = (F.col("is_numeric") == 1) & (F.col("is_coded") == 0) & (
        (numv < F.col("vmin")) | (numv > F.col("vmax")))
    invalid = j.where(bad_coded | bad_num).select("serialno", "sporder", "year", "variable", "value")
    valid = persons.join(invalid.select("serialno", "sporder").distinct(), ["serialno", "sporder"], "left_anti")
    return invalid, valid


def recode_defaults(persons: DataFrame) -> DataFrame:
    """Share of current persons aged 25-65 that fall to each main recode's default branch."""
    rows = persons.where(F.col("agep").between(25, 65))
    items = F.array(
        F.struct(F.lit("group").alias("recode"), F.lit(True).alias("considered"),
                 (group_label() == GROUP_DEFAULT).alias("defaulted")),
        F.struct(F.lit("field").alias("recode"), F.col("fod1p").isNotNull().alias("considered"),
                 (degree_field("fod1p") == FIELD_DEFAULT).alias("defaulted")),
        F.struct(F.lit("occupation").alias("recode"), F.col("occp").isNotNull().alias("considered"),
                 (occupation_group("occp") == OCCUPATION_DEFAULT).alias("defaulted")),
        F.struct(F.lit("education").alias("recode"), F.lit(True).alias("considered"),
                 to_int("schl").isNull().alias("defaulted")))
    long = rows.select("year", F.inline(items)).where("considered")
    out = long.groupBy("year", "recode").agg(F.count(F.lit(1)).alias("n"),
                                             F.count(F.when(F.col("defaulted"), True)).alias("defaulted"))
    return out.withColumn("pct_defaulted", F.col("defaulted") * 100.0 / F.col("n"))


def missingness_profile(persons: DataFrame) -> DataFrame:
    cols = [c for c in persons.columns if c not in NOT_PROFILED]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.count(F.when(F.col(c).isNull(), True)).alias(f"_m_{c}") for c in cols]
    wide = persons.groupBy("year").agg(*aggs)
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m_{c}").alias("nulls")) for c in cols])
    long = wide.select("year", "n", F.inline(items))
    return long.select("year", "column_name", "n", "nulls", (F.col("nulls") * 100.0 / F.col("n")).alias("pct_null"))


def code_frequency(persons: DataFrame, variables: Sequence[str] = FREQUENCY_VARIABLES) -> DataFrame:
    items = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value")) for v in variables])
    long = persons.select("year", "pwgtp", F.inline(items))
    cells = long.groupBy("year", "variable", "value").agg(F.count(F.lit(1)).alias("n"),
                                                         F.sum("pwgtp").alias("weighted_n"))
    # every person gives one row per variable (NULL included), so a variable's cells add up to
    # the year's persons: the denominator comes from the small cell table, not a second scan
    from pyspark.sql import Window
    rows_of_year = F.sum("n").over(Window.partitionBy("year", "variable"))
    return cells.select("year", "variable", "value", "n", "weighted_n",
                        (F.col("n") * 100.0 / rows_of_year).alias("pct"))


def decode_person_codes(persons: DataFrame, code_values: DataFrame,
                        variables: Sequence[str] = DECODED_VARIABLES) -> DataFrame:
    items = F.array(*[F.struct(F.lit(v.upper()).alias("variable"), F.col(v).alias("code")) for v in variables])
    long = persons.select("serialno", "sporder", "year", F.inline(items)).where(F.col("code").isNotNull())
    labels = code_values.where(F.col("code").isNotNull()).groupBy(
        "year", F.col("var_code").alias("variable"), "code").agg(F.first(strip("val_label")).alias("label"))
    return long.join(labels, ["year", "variable", "code"], "left") \
        .select("serialno", "sporder", "year", "variable", "code", "label")
