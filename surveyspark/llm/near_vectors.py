"""Groups of nearly parallel vectors within each label, found with product quantisation.

Vectors of length 1 are close exactly if their cosine is high. Each one belongs to the inverted list of its
nearest centre, and its offset from there is stored as one code for each part of the vector. Codes travel to
every list that can hold a close vector, and distances to them are looked up in tables. Both bounds are safe:
a vector reaches a list unless it lies farther from the list's cell than close vectors can, and a coded
distance is given the coding error as slack. Only vectors that pass are compared exactly, so no pair is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.components import connected_components
from surveyspark.llm.neighbours import usable
from surveyspark.session import Workspace

PLACE = ["label", "list"]


def _units(vectors: pd.Series) -> np.ndarray:
    values = np.stack(vectors).astype(float)
    values /= np.abs(values).max(1, keepdims=True)  # squares of very large or small components stay finite
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _centres(points: np.ndarray, count: int, steps: int = 10) -> np.ndarray:
    """At most ``count`` different centres of ``points``, which come in random order."""
    centres = np.unique(points[:count], axis=0)
    for _ in range(steps):
        home = _squares(points, centres).argmin(1)
        size = np.bincount(home, minlength=len(centres))[:, None]
        sums = np.stack([np.bincount(home, column, len(centres)) for column in points.T], axis=1)
        centres = np.where(size > 0, sums / np.maximum(size, 1), centres)
    return np.unique(centres, axis=0)


@dataclass
class Quantiser:
    """Centres of the inverted lists, and up to 256 code words for each part of an offset from a centre."""

    centres: np.ndarray
    parts: list[np.ndarray]
    words: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, parts: int = 8) -> Quantiser:
        centres = _centres(sample, lists)
        offsets = sample - centres[_squares(sample, centres).argmin(1)]
        columns = np.array_split(np.arange(sample.shape[1]), min(parts, sample.shape[1]))
        return cls(centres, columns, [_centres(offsets[:, c], 256) for c in columns])

    def encode(self, units: np.ndarray, reach: float) -> pd.DataFrame:
        """Home list, lists to visit, codes, and the product with another vector from which both can be close.

        A list before the home list is visited if its cell is at most ``reach`` away; of two close vectors with
        different homes, the one with the later home thus meets the other.
        """
        squares = _squares(units, self.centres)
        home = squares.argmin(1)
        apart = np.sqrt(_squares(self.centres, self.centres))[home]
        near = squares - squares[np.arange(len(units)), home][:, None] <= 2 * (reach + 1e-9) * apart
        near &= np.arange(len(self.centres)) <= home[:, None]
        coded = self.centres[home].copy()
        codes = np.empty((len(units), len(self.parts)), np.uint8)
        for i, (columns, words) in enumerate(zip(self.parts, self.words)):
            codes[:, i] = _squares((units - self.centres[home])[:, columns], words).argmin(1)
            coded[:, columns] += words[codes[:, i]]
        error = np.linalg.norm(units - coded, axis=1)
        need = (1 + (coded * coded).sum(1) - (reach + error) ** 2) / 2
        return pd.DataFrame({"home": home, "lists": [np.flatnonzero(x) for x in near],
                             "code": [x.tobytes() for x in codes], "need": need - 1e-9})

    def products(self, units: np.ndarray, home: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Product of every vector with every coded one, added up from tables of one entry for each code word."""
        out = (units @ self.centres.T)[:, home]
        for i, (columns, words) in enumerate(zip(self.parts, self.words)):
            out += (units[:, columns] @ words.T)[:, codes[:, i]]
        return out


def _meet(here: DataFrame, there: DataFrame, rows: int, compare: Callable, schema: str) -> DataFrame:
    """Apply ``compare`` to all residents and visitors of each list, at most about ``rows`` of both at a time.

    A list with more is cut into blocks on both sides, and every block of one side meets all of the other.
    """
    sizes = (here.groupBy(*PLACE).agg(F.ceil(F.count("*") / rows).alias("blocks"))
             .join(there.groupBy(*PLACE).agg(F.ceil(F.count("*") / rows).alias("chunks")), PLACE))
    number = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1))
    here = here.join(sizes, PLACE).withColumn("block", number("blocks")).withColumn("chunk", every("chunks"))
    there = there.join(sizes, PLACE).withColumn("chunk", number("chunks")).withColumn("block", every("blocks"))
    # both sides may come from one table: new columns tell them apart
    here, there = (side.drop("blocks", "chunks").toDF(*[c for c in side.columns if c not in ("blocks", "chunks")])
                   for side in (here, there))
    keys = [*PLACE, "block", "chunk"]
    return here.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInPandas(compare, schema)


def _once(key: tuple, here: pd.DataFrame, there: pd.DataFrame) -> np.ndarray:
    """Marks each pair of two vectors once: those with the same home meet twice."""
    return (there["home"].to_numpy() != key[1]) | (there["id"].to_numpy() > here["id"].to_numpy()[:, None])


def _least_linked(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest of ``count`` numbers that each is connected with by the links (a, b)."""
    least = np.arange(count)
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (least == before).all():
            return least


def near_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", sample: int = 20_000, rows: int = 2048) -> DataFrame:
    """Links and group of every row: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Two rows of the same label are linked if the cosine of their vectors is at least ``least`` (above 0), in
    double precision. ``n_links`` counts the rows linked with a row, ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the row with that id. Equal vectors are compared once, whatever their number.

    Rows with a null label, and vectors that are null, empty, zero, hold a null or non-finite component or differ
    in length from most others have no links. A row with a null id has none either, and no group. Rows that share an
    id share their links. The quantiser learns from at most ``sample`` vectors, chosen by a hash; its lists grow with
    the square root of the table.
    """
    reach = float(np.sqrt(2 - 2 * least))
    rows_in = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    fine = usable(F.col("vector")) & F.col("id").isNotNull() & F.col("label").isNotNull()
    prints = {"print": F.xxhash64("vector"), "print2": F.xxhash64(F.lit(1), "vector")}
    same = ["label", *prints]
    with Workspace(vectors.sparkSession) as ws:
        sizes = rows_in.where(fine).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
        everyone = rows_in.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
        if sizes is None:
            return _report(everyone, id_col)
        fine &= F.size("vector") == sizes["size"]
        chosen = (rows_in.where(fine).orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toPandas())
        quantiser = Quantiser.fit(_units(chosen["vector"]), int(np.clip(sizes["count"] ** 0.5 / 8, 16, 2500)))
        different = (rows_in.where(fine).withColumns(prints).groupBy(*same)
                     .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))

        def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield pd.concat([batch, quantiser.encode(_units(batch["vector"]), reach)], axis=1)

        fields = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in different.schema)
        coded = ws.table(different.mapInPandas(encode, f"{fields}, home int, lists array<int>, code binary, need double"))

        def suspects(key: tuple, here: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
            if len(here) and len(there):
                codes = np.frombuffer(b"".join(there["code"]), np.uint8).reshape(len(there), -1)
                found = quantiser.products(_units(here["vector"]), there["home"].to_numpy(), codes)
                found = (found >= there["need"].to_numpy()) & _once(key, here, there)
                here, there = here[found.any(1)], there[found.any(0)]
            else:
                here, there = here[:0], there[:0]
            return pd.DataFrame({"label": key[0], "list": key[1], "id": np.r_[here["id"], there["id"]].astype(np.int64),
                                 "visits": np.arange(len(here) + len(there)) >= len(here)})

        kind = different.schema["label"].dataType.simpleString()
        residents = coded.select("label", F.col("home").alias("list"), "id", "vector")
        visitors = coded.select("label", F.explode("lists").alias("list"), "id", "home", "code", "need")
        passed = ws.table(_meet(residents, visitors, rows, suspects, f"label {kind}, list int, id long, visits boolean")
                          .distinct())
        passed = passed.join(coded.select("label", "id", "home", "copies", "vector"), ["label", "id"])

        def links(key: tuple, here: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
            nodes, at = np.unique(np.r_[here["id"], there["id"]].astype(np.int64), return_inverse=True)
            count = np.zeros(len(nodes), np.int64)
            to = np.arange(len(nodes))
            if len(here) and len(there):
                close = (_units(here["vector"]) @ _units(there["vector"]).T >= least) & _once(key, here, there)
                np.add.at(count, at[:len(here)], close @ there["copies"].to_numpy())
                np.add.at(count, at[len(here):], here["copies"].to_numpy() @ close)
                a, b = np.nonzero(close)
                to = _least_linked(at[a], at[len(here) + b], len(nodes))
            linked = count > 0
            return pd.DataFrame({"id": nodes[linked], "linked": count[linked], "to": nodes[to[linked]]})

        found = ws.table(_meet(passed.where("not visits"), passed.where("visits"), rows, links, "id long, linked long, to long"))
        groups = connected_components(found.select("id", "to"), ws).toDF("id", "to")
        each = (coded.select(*same, "id", "copies").join(found.groupBy("id").agg(F.sum("linked").alias("linked")), "id", "left")
                .join(groups, "id", "left")
                .select(*same, (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("links"),
                        F.coalesce("to", "id").alias("group")))
        marked = rows_in.select("id", F.when(fine, F.col("label")).alias("label"), *[c.alias(n) for n, c in prints.items()])
        return ws.result(_report(marked.join(ws.table(each), same, "left").select(
            "id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("group", "id").alias("component_id")), id_col))


def _report(rows: DataFrame, id_col: str) -> DataFrame:
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
    return rows.select(F.col("id").alias(id_col), "n_links", "component_id", kept.alias("kept"))
