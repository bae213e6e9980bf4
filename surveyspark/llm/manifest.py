"""Merkle manifest of a table: digests by which any single row can be checked against one root.

Rows are leaves of one tree per group, and the trees' roots are leaves of a last tree. A level is climbed by
spreading the children of each parent into one column per slot: all columns in a row hash to the parent, and
those of the other slots are the siblings that a proof needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.llm.running import running_totals
from surveyspark.session import Workspace

LEVELS = 8  # climbed without moving rows between tasks


def digest(*values: str | Column) -> Column:
    """Hexadecimal SHA-256 of the concatenated values."""
    return F.sha2(F.concat(*values), 256)


def framed(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows give the same text; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _climb(nodes: DataFrame, fanout: int, ws: Workspace) -> DataFrame:
    """Root of each tree and the siblings on each node's way to it.

    ``nodes`` has ``tree``, ``place`` (from 0), ``width`` (the tree's number of nodes) and ``node``. In the result,
    ``root`` takes the place of the last two, and ``path`` lists what stands before and after the own digest at each
    level. Other columns are kept.
    """
    size = fanout ** LEVELS
    kept = [c for c in nodes.columns if c not in ("width", "node")]
    now = nodes.withColumn("chunk", F.floor(F.col("place") / size)).repartition("tree", "chunk") \
        .withColumn("path", F.array().cast("array<struct<before:string,after:string>>"))
    for level in range(LEVELS):
        parent = F.floor(F.col("place") / fanout ** (level + 1))
        slot = F.floor(F.col("place") / fanout ** level) % fanout
        family = Window.partitionBy("tree", "chunk", parent)
        slots = [f"slot{i}" for i in range(fanout)]
        now = now.withColumns({"slot": slot, "more": F.col("width") > fanout ** level, **{
            s: F.coalesce(F.max(F.when(slot == i, F.col("node"))).over(family), F.lit("")) for i, s in enumerate(slots)}})
        side = lambda keep: F.concat(*[F.when(keep(i), F.col(s)).otherwise("") for i, s in enumerate(slots)])
        siblings = F.struct(side(lambda i: F.col("slot") > i).alias("before"), side(lambda i: F.col("slot") < i).alias("after"))
        now = now.withColumns({"path": F.when(F.col("more"), F.array_append("path", siblings)).otherwise(F.col("path")),
                               "node": F.when(F.col("more"), digest(*slots)).otherwise(F.col("node"))}).drop(*slots, "slot", "more")
    now = ws.table(now)
    widest = now.agg(F.max("width")).first()[0] or 0
    if widest <= size:
        return now.select(*kept, F.col("node").alias("root"), "path")
    tops = now.where(F.col("place") % size == 0).select(
        "tree", F.col("chunk").alias("place"), F.ceil(F.col("width") / size).alias("width"), "node")
    above = _climb(tops, fanout, ws).select("tree", F.col("place").alias("chunk"), "root", F.col("path").alias("rest"))
    return now.join(above, ["tree", "chunk"]).select(*kept, "root", F.concat("path", "rest").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """Root that a leaf and the siblings on its way lead to."""
    return F.aggregate(path, leaf, lambda node, x: digest(x["before"], node, x["after"]))


def merkle_manifest(rows: DataFrame, fields: list[str], id_col: str = "doc_id", tree_col: str = "lang",
                    fanout: int = 2, carry: dict[str, Column] | None = None) -> DataFrame:
    """Leaf, roots and proof of every row: ``id_col``, ``leaf``, ``subroot``, ``root`` and ``path``.

    A leaf is the digest of ``fields``. The rows of one ``tree_col`` value (null is one too) form a tree in order of
    their ids; every ``fanout`` consecutive nodes become their digest until one is left, the ``subroot``. The subroots
    in order of ``tree_col``, null first, form the last tree. ``fold(leaf, path)`` gives ``root`` again.

    Rows that share an id follow in order of their leaves; a null id comes first. ``carry`` names further columns,
    made of the input's, to return with each row. Values are read once; only digests are moved.
    """
    with Workspace(rows.sparkSession) as ws:
        # the tree column's type may be any that can be ordered; texts are ordered by their bytes
        leaves = ws.table(rows.select(F.col(id_col).alias("id"), F.col(tree_col).alias("group"), F.lit(1).alias("one"),
                                      digest(*[framed(F.col(c)) for c in fields]).alias("leaf"),
                                      *[c.alias(f"with_{name}") for name, c in (carry or {}).items()]))
        # one row for each group
        groups = leaves.groupBy("group").agg(F.count("*").alias("width")) \
            .withColumn("tree", F.row_number().over(Window.orderBy("group")) - 1)
        groups = ws.table(groups)
        leaves = leaves.join(groups, leaves["group"].eqNullSafe(groups["group"])).drop("group")
        placed = running_totals(leaves, ["id", "leaf"], "one", ws, by=["tree"]).drop("before", "one")
        below = ws.table(_climb(placed.withColumn("node", F.col("leaf")), fanout, ws).withColumnRenamed("root", "subroot"))
        subroots = below.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("place"),
                                                   F.lit(groups.count()).alias("width"), F.col("subroot").alias("node"))
        above = ws.table(_climb(subroots, fanout, ws).select(F.col("place").cast("int").alias("tree"), "root",
                                                             F.col("path").alias("rest")))
        return ws.result(below.join(above, "tree").select(
            F.col("id").alias(id_col), "leaf", "subroot", "root", F.concat("path", "rest").alias("path"),
            *[F.col(f"with_{name}").alias(name) for name in carry or {}]))
