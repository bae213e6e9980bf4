"""Readers for the landed tables and the "current row" rule shared by every report.

A landed table keeps every delivery: corrections arrive later with a later landing time, and
exact repeats occur. The current table keeps, per key, the row with the greatest ordering tuple
(e.g. ``(landed_at, batch_id)``). The rule is a single aggregation on the key, so Spark reduces
repeated deliveries before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.semantics import strip
from .schemas import (ESTIMATE_KEY, ESTIMATE_ORDER, HOUSEHOLD_KEY, HOUSEHOLD_ORDER, JOB_KEY, JOB_ORDER,
                      PERSON_KEY, PERSON_ORDER, SCHEMAS)

# estimate / moe codes the publisher uses for "not available"
NOT_AVAILABLE_CODES = [-222222222.0, -333333333.0, -555555555.0, -666666666.0, -888888888.0,
                       -999999999.0]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def latest_rows(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple; exact repeats count once.

    The row travels as one struct that starts with the order columns, so the greatest struct is the
    current row and every column is shuffled once.
    """
    rest = [*order, *[c for c in df.columns if c not in key and c not in order]]
    return df.groupBy(*key).agg(F.max(F.struct(*rest)).alias("_row")).select(*key, "_row.*").select(*df.columns)


def current_persons(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current person rows (greatest landed_at per serialno, sporder; ties by greater batch_id).

    ``columns`` restricts what is carried through the shuffle; key and ordering columns are
    always read.
    """
    df = read_table(spark, base_dir, "person_records")
    if columns is not None:
        keep = list(dict.fromkeys([*PERSON_KEY, *columns, *PERSON_ORDER]))
        df = df.select(*keep)
    return latest_rows(df, PERSON_KEY, PERSON_ORDER)


def current_households(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = read_table(spark, base_dir, "household_records")
    if columns is not None:
        keep = list(dict.fromkeys([*HOUSEHOLD_KEY, *columns, *HOUSEHOLD_ORDER]))
        df = df.select(*keep)
    return latest_rows(df, HOUSEHOLD_KEY, HOUSEHOLD_ORDER)


def current_jobs(spark: SparkSession, base_dir: str, together: Sequence[str] = JOB_KEY) -> DataFrame:
    """Current job rows with ``q``, a number that grows by one each calendar quarter.

    Rows with equal ``together`` columns (part of the key) stay in one partition, so that windows and
    groups over them need no further shuffle.
    """
    df = read_table(spark, base_dir, "job_records")
    if set(together) != set(JOB_KEY):
        df = df.repartition(*together)
    return latest_rows(df, JOB_KEY, JOB_ORDER).withColumn("q", F.col("year") * 4 + F.col("quarter") - 1)


def null_not_available(c: Column) -> Column:
    """Publisher sentinels for "not available" become NULL; other values are unchanged."""
    return F.when(~c.isin(NOT_AVAILABLE_CODES) | c.isNull(), c)


def clean_estimates(df: DataFrame) -> DataFrame:
    """Current estimate rows with sentinels nulled and the place name trimmed."""
    cur = latest_rows(df, ESTIMATE_KEY, ESTIMATE_ORDER)
    return cur.select(
        "geoid", strip("name").alias("name"), "year", "survey", "variable",
        null_not_available(F.col("estimate")).alias("estimate"),
        null_not_available(F.col("moe")).alias("moe"), "fetched_at")


def current_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_estimates(read_table(spark, base_dir, "estimates"))


def read_waves(spark: SparkSession, paths_by_year: Mapping[int, str], schema=None,
               year_col: str = "year") -> DataFrame:
    """One file set per survey wave, tagged with its year and stacked by column name.

    Waves may differ in columns (a variable added in a later year); missing columns are NULL.
    Each wave keeps its own file splits, so the stack reads in parallel like one table.
    """
    frames = []
    for year, path in sorted(paths_by_year.items()):
        r = spark.read.schema(schema) if schema is not None else spark.read
        df = r.parquet(path)
        frames.append(df.withColumn(year_col, F.lit(int(year)).cast("int")))
    if not frames:
        raise ValueError("no waves given")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def read_present(spark: SparkSession, paths: Sequence[str], schema) -> DataFrame:
    """Read the paths that exist; a missing one (a year that failed to load) contributes no rows
    instead of failing the read. With none present the result is empty with ``schema``."""
    from .store import path_exists
    present = [p for p in paths if path_exists(spark, p)]
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*present)
