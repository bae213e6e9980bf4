"""Ranks of places among the places that are most like them.

A place is described by all its indicators of a year, scaled by their spread over places. Profiles may have gaps. They are
compared in blocks, each of which returns only the nearest places it holds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .quantiles import MedianOf, agg_with_medians

BLOCK_PLACES = 2000


def scaled_profiles(series: DataFrame) -> DataFrame:
    """(year, geoid, profile, variables): the scaled indicators of each place, and how many count in its year.

    An indicator that doesn't vary between its quartiles doesn't count.
    """
    spread = agg_with_medians(series, ["year", "variable"], F.count("*").alias("places"), MedianOf("estimate", "middle"),
                              MedianOf("estimate", "low", 0.25), MedianOf("estimate", "high", 0.75)).where("high > low")
    # one row for each year and variable
    order = Window.partitionBy("year")
    spread = spread.withColumn("place", F.row_number().over(order.orderBy("variable")) - 1) \
        .withColumn("variables", F.count("*").over(order))
    scaled = (F.col("estimate") - F.col("middle")) / (F.col("high") - F.col("low"))
    return series.join(spread, ["year", "variable"]).groupBy("year", "geoid", "variables").agg(
        F.collect_list(F.struct("place", scaled.alias("value"))).alias("profile"))


def _matrix(profiles: pd.Series, variables: int) -> np.ndarray:
    out = np.full((len(profiles), variables), np.nan)
    for row, profile in zip(out, profiles):
        for x in profile:
            row[x["place"]] = x["value"]
    return out


def nearest_places(profiles: DataFrame, k: int = 10) -> DataFrame:
    """(year, geoid, peer, distance): the ``k`` most similar places of each place and year, ties by smaller id.

    Two places are comparable if they share at least half of the year's indicators; their distance is the root of the mean
    squared difference over the shared ones.
    """
    blocks = profiles.groupBy("year").agg(F.ceil(F.count("*") / BLOCK_PLACES).cast("int").alias("blocks"))
    rows = profiles.join(blocks, "year").withColumn("own", F.pmod(F.xxhash64("geoid"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["year", "geoid", "variables", "profile", "a", "b"]
    here = rows.withColumn("a", F.col("own")).withColumn("b", every).select(*columns).toDF(*columns)
    there = rows.withColumn("b", F.col("own")).withColumn("a", every).select(*columns).toDF(*columns)

    def nearest(key: tuple, here: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"year": [], "geoid": [], "peer": [], "distance": []})]
        if len(here) and len(there):
            there = there.sort_values("geoid", ignore_index=True)
            variables = int(there["variables"].iloc[0])
            x, y = _matrix(here["profile"], variables), _matrix(there["profile"], variables)
            squares, shared = np.zeros((len(x), len(y))), np.zeros((len(x), len(y)), int)
            for a, b in zip(x.T, y.T):
                square = (a[:, None] - b) ** 2
                shared += ~np.isnan(square)
                squares += np.nan_to_num(square)
            fits = (shared * 2 >= variables) & (shared > 0) & (here["geoid"].to_numpy()[:, None] != there["geoid"].to_numpy())
            distance = np.where(fits, np.sqrt(squares / np.maximum(shared, 1)), np.inf)
            best = np.argsort(distance, axis=1, kind="stable")[:, :k]
            found = np.take_along_axis(distance, best, 1)
            row, column = np.nonzero(np.isfinite(found))
            out.append(pd.DataFrame({"year": key[0], "geoid": here["geoid"].to_numpy()[row],
                                     "peer": there["geoid"].to_numpy()[best[row, column]], "distance": found[row, column]}))
        return pd.concat(out)

    keys = ["year", "a", "b"]
    found = here.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInPandas(
        nearest, "year int, geoid string, peer string, distance double")
    rank = F.row_number().over(Window.partitionBy("year", "geoid").orderBy("distance", "peer"))
    return found.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")


def rank_among_peers(series: DataFrame, peers: DataFrame) -> DataFrame:
    """Rank of each place on every indicator among its peers, and its gap to their median."""
    theirs = series.select("year", F.col("geoid").alias("peer"), "variable", F.col("estimate").alias("theirs"))
    # a place has few peers, so their values fit in a row
    values = peers.join(theirs, ["year", "peer"]).groupBy("year", "geoid", "variable").agg(
        F.collect_list("theirs").alias("values"), F.median("theirs").alias("peer_median"))
    n = F.coalesce(F.size("values"), F.lit(0))
    greater = F.size(F.filter(F.coalesce("values", F.array().cast("array<double>")), lambda v: v > F.col("estimate")))
    gap = F.when(F.col("peer_median") != 0, (F.col("estimate") - F.col("peer_median")) * 100 / F.abs("peer_median"))
    return series.join(values, ["year", "geoid", "variable"], "left").select(
        "year", "geoid", "variable", "estimate", F.greatest(n, F.lit(0)).alias("n_peers"), (greater + 1).alias("rank"),
        "peer_median", gap.alias("gap_pct"))
