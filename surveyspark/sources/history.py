"""Every state that a record has had, kept up to date by merges of deliveries in any order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import merge_into, read_current
from .tables import latest_rows

# ``version`` is taken by the folders of the stored table
ADDED = {"version_number": "int", "valid_to": "timestamp", "changed": "array<string>"}


def number_versions(landings: DataFrame, key: Sequence[str], order: Sequence[str], fixed: Sequence[str] = (),
                    place: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Landings with the version that each opens, when that ends, and what it changed; ``order`` starts with the time.

    A landing opens a version unless all its values equal those of the landing before. Others keep no version, but stay:
    a delivery that arrives late can still set them apart.

    ``place`` may deal out the landings, without their repetitions, by the key and by columns that are ``fixed`` for a key.
    """
    key, order = list(key), list(order)
    values = sorted(c for c in landings.columns if c not in (*key, *order, *ADDED))
    rows = place(latest_rows(landings.drop(*ADDED), [*key, order[1]], [order[0]]))
    record = Window.partitionBy(*fixed, *key).orderBy(*order)
    # one lag for each column: a struct of them all would be sorted beside the columns and double the memory of the sort
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(record)), F.lit(c)) for c in values]))
    rows = rows.withColumns({"_first": F.row_number().over(record) == 1, "changed": changed})
    rows = rows.withColumn("changed", F.when(F.col("_first"), F.array().cast("array<string>")).otherwise(F.col("changed"))) \
        .withColumn("_opens", F.col("_first") | (F.size("changed") > 0))
    later = F.min(F.when(F.col("_opens"), F.col(order[0]))).over(record.rowsBetween(1, Window.unboundedFollowing))
    return rows.withColumns({
        "version_number": F.when(F.col("_opens"), F.count_if("_opens").over(record)).cast("int"),
        "valid_to": F.when(F.col("_opens"), later)}).select(*[c for c in landings.columns if c not in ADDED], *ADDED)


def merge_history(spark: SparkSession, table_path: str, batch: DataFrame, key: Sequence[str], order: Sequence[str],
                  partition_cols: Sequence[str], from_files: bool = False) -> None:
    """Add deliveries to the history at ``table_path``; any order, split or repetition gives the same rows.

    ``from_files`` says that the batch is read straight from files, see ``merge_into``.
    """
    merge_into(spark, table_path, batch, key, order, partition_cols,
               lambda rows, **layout: number_versions(rows, key, order, **layout), from_files)


def read_history(spark: SparkSession, table_path: str, schema: T.StructType, partition_cols: Sequence[str],
                 as_of: datetime | Column | None = None, time: str = "landed_at") -> DataFrame:
    """All versions, or with ``as_of`` those that were current at that time; ``schema`` is that of the deliveries."""
    whole = T.StructType([*schema, *T.StructType.fromDDL(", ".join(f"{n} {t}" for n, t in ADDED.items()))])
    rows = read_current(spark, table_path, whole, partition_cols).where("version_number is not null") \
        .withColumnRenamed("version_number", "version")
    if as_of is None:
        return rows
    at = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return rows.where((F.col(time) <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
