"""Survey-area catalogue lookups: places per area and boundary-set changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.semantics import strip


def area_places(areas: DataFrame) -> DataFrame:
    """One row per (vintage, state, puma, place); names trimmed, repeats in a list collapsed."""
    places = F.array_distinct(F.filter(F.transform(F.coalesce("places", F.array().cast("array<string>")),
                                                   lambda x: strip(x)), lambda x: x.isNotNull()))
    rows = areas.select("vintage", "state", "puma", strip("area_name").alias("area_name"),
                        F.explode(places).alias("place"))
    return rows.groupBy("vintage", "state", "puma", "place").agg(F.first("area_name").alias("area_name")) \
        .select("vintage", "state", "puma", "place", F.lower("place").alias("place_key"), "area_name")


def area_boundary_changes(areas: DataFrame, old: int = 2012, new: int = 2022) -> DataFrame:
    a = areas.where(F.col("vintage").isin(old, new))
    g = a.groupBy("state", "puma").agg(
        F.max(F.when(F.col("vintage") == old, 1).otherwise(0)).alias("_old"),
        F.max(F.when(F.col("vintage") == new, 1).otherwise(0)).alias("_new"),
        F.first(strip("area_name")).alias("area_name"))
    return g.where(F.col("_old") + F.col("_new") == 1).select(
        "state", "puma", F.when(F.col("_old") == 1, "retired").otherwise("added").alias("change"), "area_name")


def find_areas(areas: DataFrame, name_terms, vintage: int | None = None) -> DataFrame:
    """(vintage, state, puma, area_name) of areas whose trimmed name contains any of the terms,
    ignoring case: the lookup from a place or county name to the area codes to read."""
    name = F.lower(strip("area_name"))
    hit = F.lit(False)
    for t in name_terms:
        hit = hit | name.contains(str(t).strip().lower())
    rows = areas if vintage is None else areas.where(F.col("vintage") == int(vintage))
    return rows.where(hit).select("vintage", "state", "puma", strip("area_name").alias("area_name"))
