"""Running totals over a whole table in a given order, without a task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.session import Workspace


def running_totals(rows: DataFrame, order: list[str], amount: str, ws: Workspace,
                   by: list[str] | None = None) -> DataFrame:
    """Add ``before`` (sum of ``amount`` over all earlier rows) and ``place`` (how many they are).

    Rows are sorted into ranges, every range adds up its own rows, and the prefix sums of the range
    totals shift them. With ``by``, totals start again for each of its values, while one value may
    still spread over many ranges. ``order`` should tell rows apart; equal ones are numbered as stored.
    """
    by = by or []
    ranges = ws.table(rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
                      .withColumn("range", F.spark_partition_id()))
    totals = ranges.groupBy("range", *by).agg(F.sum(amount).alias("range_amount"), F.count("*").alias("range_rows"))
    earlier = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("range", *by, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                           for c in ("range_amount", "range_rows")])
    inside = Window.partitionBy("range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("before", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .withColumn("place", F.count("*").over(inside))
            .join(shifts, ["range", *by])
            .withColumn("before", F.col("before") + F.col("range_amount_before"))
            .withColumn("place", F.col("place") + F.col("range_rows_before"))
            .select(*rows.columns, "before", "place"))
