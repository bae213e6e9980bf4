"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees its nearest pivots. Each index block keeps, for
every pivot, an inverted file of the vectors that have it among their nearest, with its place. Vectors
that see the pivots in nearly the same order (a small footrule distance) are near each other; the best
of them are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.session import Workspace


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T


@dataclass
class PermutationIndex:
    """Blocks of about ``block_rows`` different vectors each: their ids, values and inverted files."""

    blocks: DataFrame
    pivots: np.ndarray
    count: int
    prefix: int
    copies: int


def build_index(vectors: DataFrame, ws: Workspace, id_col: str = "vec_id", vector_col: str = "embedding",
                pivots: int = 512, prefix: int = 64, block_rows: int = 4096, copies: int = 11) -> PermutationIndex:
    """Index every usable vector.

    The ``pivots`` pivots are the vectors with the smallest id hashes, the only sample that is taken.
    Equal vectors are indexed once, with their ``copies`` smallest ids: a search for fewer
    neighbours can never return more of them. Vectors whose length differs from the most common one
    are left out.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull())
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (common["size"] if common else 0))
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = ws.table(rows.withColumn("nth", nth).where(F.col("nth") <= copies)
                        .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    count = -(-distinct.count() // block_rows)
    order = [F.xxhash64(F.col("ids")[0]), F.col("ids")[0]]
    # written first: a collected top list brings this many vectors from every task to the driver
    chosen = ws.table(distinct.orderBy(*order).limit(pivots)).orderBy(*order).toPandas()["vector"]
    points = np.stack(chosen) if len(chosen) else np.zeros((0, 0))
    depth = min(prefix, len(points))

    def block(group: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(group["vector"])
        nearest = np.argsort(_squares(values, points), axis=1, kind="stable")[:, :depth].ravel()
        order = np.argsort(nearest, kind="stable")
        files = np.searchsorted(nearest[order], np.arange(len(points) + 1))
        return pd.DataFrame({"block": [group["block"].iloc[0]], "ids": [list(group["ids"])],
                             "values": [values.ravel()], "rows": [order // depth], "places": [order % depth],
                             "files": [files]})

    number = F.pmod(F.xxhash64("vector"), F.lit(max(count, 1))).cast("int")
    blocks = distinct.withColumn("block", number).groupBy("block").applyInPandas(
        block, "block int, ids array<array<long>>, values array<double>, rows array<int>, places array<int>, "
               "files array<int>")
    return PermutationIndex(ws.table(blocks), points, count, depth, copies)


def search(index: PermutationIndex, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
           vector_col: str = "embedding", candidates: int = 1200, query_rows: int = 1024) -> DataFrame:
    """The ``k`` nearest vectors of every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id; a query never
    finds its own id. In every block the ``candidates`` vectors with the smallest footrule distance are
    compared exactly. Queries meet the index in blocks, so that neither side is held as a whole.
    Unusable queries and an empty index give no rows.
    """
    if k >= index.copies:
        raise ValueError(f"the index keeps {index.copies} copies of a vector, enough for k < {index.copies}")
    points, depth = index.pivots, index.prefix
    rows = queries.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull()
                      & (F.size("vector") == (points.shape[1] if len(points) else 0)))
    groups = -(-rows.count() // query_rows)
    packed = (rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(max(groups, 1))).alias("group"))
              .agg(F.collect_list("id").alias("queries"), F.flatten(F.collect_list("vector")).alias("wanted")))
    pairs = (packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(index.count - 1, 0)))))
             .hint("merge").join(index.blocks, "block"))  # a broadcast would hold the queries once for every block

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in batch.itertuples(index=False):
                ids, files = x.ids, x.files
                values = np.asarray(x.values).reshape(len(ids), -1)
                wanted = np.asarray(x.wanted).reshape(len(x.queries), -1)
                seen = np.argsort(_squares(wanted, points), axis=1, kind="stable")[:, :depth]
                out = []
                for query, point, order in zip(x.queries, wanted, seen):
                    posted = np.concatenate([np.arange(files[p], files[p + 1]) for p in order])
                    place = np.repeat(np.arange(depth), files[order + 1] - files[order])
                    gain = depth - place - np.abs(x.places[posted] - place)
                    footrule = -np.bincount(x.rows[posted], gain, len(ids))
                    if len(ids) > candidates:
                        near = np.argpartition(footrule, candidates - 1)[:candidates]
                    else:
                        near = np.arange(len(ids))
                    distance = np.sqrt(((values[near] - point) ** 2).sum(1))
                    best = near[distance <= np.partition(distance, min(k, len(near) - 1))[min(k, len(near) - 1)]]
                    score = dict(zip(near.tolist(), distance.tolist()))
                    hits = sorted((score[i], v) for i in best.tolist() for v in ids[i] if v != query)[:k]
                    out += [(query, v, s) for s, v in hits]
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    hits = pairs.select("queries", "wanted", "ids", "values", "rows", "places", "files").mapInPandas(
        found, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
