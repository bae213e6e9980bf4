"""Writers: CSV with header, Parquet, and named table bundles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def year_range(df: DataFrame, year_col: str = "year") -> tuple[int, int]:
    r = df.agg(F.min(year_col).alias("a"), F.max(year_col).alias("b")).first()
    return r["a"], r["b"]


def write_bundle(spark: SparkSession, root: str, name: str, tables: Mapping[str, DataFrame],
                 partition_by: Mapping[str, Sequence[str]] | None = None) -> tuple[str, DataFrame]:
    """Write each table to ``root/name/<table>``; returns the bundle path and a manifest of
    (output, n_rows) counted from what was written."""
    partition_by = partition_by or {}
    path = f"{root.rstrip('/')}/{name}"
    rows = []
    for out, df in tables.items():
        p = write_parquet(df, f"{path}/{out}", partition_by.get(out, ()))
        rows.append((out, spark.read.parquet(p).count()))
    return path, spark.createDataFrame(rows, "output string, n_rows long")


def export_standard_long(spark: SparkSession, df: DataFrame, root: str, stem: str = "standard_long") -> dict:
    """Write the long export as CSV (header) and Parquet, named with its first and last year."""
    first, last = year_range(df.select(F.year("date").alias("year")))
    name = f"{stem}_{first}_{last}"
    return {"csv": write_csv(df, f"{root}/{name}_csv"), "parquet": write_parquet(df, f"{root}/{name}_parquet"),
            "first_year": first, "last_year": last}


def write_per_key(df: DataFrame, path: str, key: str, order: Sequence[str] = ()) -> str:
    """One output folder per value of ``key`` (e.g. one series per place), rows sorted by
    ``order`` within each file. Range partitioning on (key, order) keeps the files of a key in
    order and splits a large key over several tasks."""
    out = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order) if order else df
    return write_parquet(out, path, [key])


def slug(text: Column) -> Column:
    """A short name for files: readable, and different for different texts (also null and empty ones)."""
    words = F.substring(F.regexp_replace(F.lower(text), "[^a-z0-9]+", "_"), 1, 60)
    return F.coalesce(F.concat(words, F.lit("-"), F.lower(F.hex(F.xxhash64(text)))), F.lit("none"))


def write_datasets(df: DataFrame, path: str, keys: Sequence[str], order: Sequence[str] = ()) -> str:
    """One folder per combination of ``keys``, each readable on its own with all columns of ``df``."""
    rows = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return write_parquet(rows.withColumns({f"by_{k}": slug(F.col(k)) for k in keys}), path, [f"by_{k}" for k in keys])
