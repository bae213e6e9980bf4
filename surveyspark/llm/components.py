"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.session import Workspace


def _stars(links: DataFrame, ws: Workspace) -> DataFrame:
    """One large-star and one small-star step over links (node, to) with to < node."""
    both = links.union(links.select("to", "node"))
    least = ws.table(both.groupBy("node").agg(F.min("to").alias("least"))
                     .select("node", F.least("node", "least").alias("least")))
    large = (both.join(least, "node").where("to > node")
             .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
    large = ws.table(large)
    least = large.groupBy("node").agg(F.min("to").alias("least"))
    small = large.join(least, "node").where("to <> least").select(F.col("to").alias("node"), "least")
    return ws.table(small.union(least).distinct().toDF("node", "to"))


def connected_components(links: DataFrame, ws: Workspace) -> DataFrame:
    """Give every linked id the smallest id it is connected with: columns ``node``, ``to``.

    ``links`` has two id columns. Each step only joins and aggregates link rows, and is written to
    the workspace, so no component is ever held by one task or by Spark's driver. A component's
    smallest id itself has no row. Links with a null end are ignored.
    """
    a, b = links.columns
    now = ws.table(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    digest = [F.count("*"), F.bit_xor(F.xxhash64("node", "to"))]
    before, after = None, now.agg(*digest).first()
    while after[0] and before != after:
        now = _stars(now, ws)
        before, after = after, now.agg(*digest).first()
    return now
