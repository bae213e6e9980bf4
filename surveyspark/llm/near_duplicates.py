"""Near-duplicate texts by Order MinHash.

Plain MinHash sees a text as a set of shingles. Order MinHash keeps, for every hash function, the
shingles with the smallest hash values *in the order in which they stand in the text*, so that texts
agree only if they share wording in the same order. A shingle's second, fourth, eighth .. occurrence
counts as another shingle: repeats tell texts apart, but a line that stands hundreds of times does not
drown the rest of a text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyspark.llm.components import connected_components
from surveyspark.llm.words import WORD, hashed_words, keep_values, mix, occurrences, ramp, slices, windows
from surveyspark.session import Workspace


def order_min_hashes(shingles: np.ndarray, counts: np.ndarray, functions: int) -> np.ndarray:
    """Values per text: one for each hash function, from its two smallest shingles in text order, and one
    for each function together with the next.

    Texts that only share a common passage agree in single values now and then. The joint ones split
    such crowds, so that close texts still meet in a small group. ``shingles`` are occurrence-labelled;
    every count is at least 1.
    """
    starts = np.cumsum(counts) - counts
    out = np.empty((len(counts), functions), np.uint64)
    rng = np.random.default_rng(20)
    for f in range(functions):
        factor, shift = (np.uint64(x) for x in rng.integers(1, 2**63, 2))
        value = mix(shingles * (factor | np.uint64(1)) + shift)
        found = []
        for _ in range(2):
            least = np.minimum.reduceat(value, starts)
            at = np.flatnonzero(value == np.repeat(least, counts))
            at = at[np.searchsorted(at, starts)]
            value[at] = np.iinfo(np.uint64).max
            found.append((least, at))
        (first, i), (second, j) = found
        pair = np.where(i <= j, first * np.uint64(3) + second, second * np.uint64(3) + first)
        out[:, f] = mix(pair + np.uint64(f))
    return np.c_[out, mix(out + np.roll(out, 1, axis=1) * np.uint64(5))]


def _sketch(batches: Iterator[pa.RecordBatch], words: int, functions: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for a, b in slices(texts):
            part = texts[a:b]
            prints = []
            for text in part:
                plain = " ".join(WORD.findall((text or "").lower())) or text
                prints.append(None if plain is None else blake2b(plain.encode("utf-8", "replace"), digest_size=16).digest())
            shingles, counts = windows(*hashed_words(part), words)
            seen = occurrences(shingles, counts)
            labelled = np.where(seen > 0, mix(shingles + seen), shingles)
            labelled, counts = keep_values(labelled, counts, (seen & (seen + np.uint64(1))) == 0)
            has = counts > 0
            keys: list = [None] * len(part)
            if has.any():
                rows = order_min_hashes(labelled, counts[has], functions)
                for i, row in zip(np.flatnonzero(has), rows.view(np.int64).tolist()):
                    keys[i] = row
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "print", "keys"])


def _longest_chain(values: np.ndarray) -> np.ndarray:
    """Places of a longest increasing chain of different ``values``."""
    if np.all(np.diff(values) > 0):
        return np.arange(len(values))
    tails: list[int] = []  # smallest end of a chain of each length, and where it stands
    ends: list[int] = []
    before = np.empty(len(values), np.int64)
    for i, x in enumerate(values.tolist()):
        at = bisect_left(tails, x)
        before[i] = ends[at - 1] if at else -1
        tails[at:at + 1] = [x]
        ends[at:at + 1] = [i]
    chain, i = [], ends[-1]
    while i >= 0:
        chain.append(i)
        i = before[i]
    return np.array(chain[::-1])


def aligned_similarity(a: tuple, b: tuple, least: float) -> float:
    """Words that align in order, as a share of all words of both texts.

    Each text is given as its words, its different shingles in order of their first occurrence, and where these start. Shared
    shingles inside a diagonal band as wide as ``least`` allows are chained in order; between them, words are compared
    along the same diagonals, so that a changed word costs one word and not all shingles it is in. Words count where a
    shingle starts for the first time: repeated lines don't make texts alike.
    """
    (words, shingles, starts), (other_words, other_shingles, other_starts) = a, b
    _, i, j = np.intersect1d(shingles, other_shingles, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= np.ceil((1 - least) * (len(starts) + len(other_starts)))
    order = np.argsort(i[near])
    i, j = i[near][order], j[near][order]
    if not len(i):
        return 0.0
    chain = _longest_chain(j)
    anchors, shifts = starts[i[chain]], other_starts[j[chain]] - starts[i[chain]]
    last = np.searchsorted(anchors, starts, "right") - 1
    same = np.zeros(len(starts), bool)
    for anchor in (np.maximum(last, 0), np.minimum(last + 1, len(anchors) - 1)):
        at = starts + shifts[anchor]
        inside = (at >= 0) & (at < len(other_words))
        same |= inside & (words[starts] == other_words[np.where(inside, at, 0)])
    n = min(int(same.sum()), len(other_starts))
    return n / (len(starts) + len(other_starts) - n)


def _runs(texts: list[str | None], words: int) -> list[tuple]:
    """Words, different shingles and their first places of each text."""
    hashes, ends = hashed_words(texts)
    shingles, counts = windows(hashes, ends, words)
    first = occurrences(shingles, counts) == 0
    starts, cuts = ramp(counts)[first], np.cumsum(keep_values(shingles, counts, first)[1])[:-1]
    return list(zip(np.split(hashes, ends[1:-1]), np.split(shingles[first], cuts), np.split(starts, cuts)))


def _align(batches: Iterator[pa.RecordBatch], words: int, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        score = []
        for a, b in slices([(x or "") + (y or "") for x, y in zip(left, right)]):
            score += [aligned_similarity(x, y, least) for x, y in zip(_runs(left[a:b], words), _runs(right[a:b], words))]
        keep = pa.array([s >= least for s in score], pa.bool_())
        yield batch.select([0, 1]).filter(keep)


def _candidates(texts: DataFrame, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Pairs (id, hub) of texts that share an Order MinHash value, and the ids of texts in crowds.

    A group of copies would give a quadratic number of pairs. Instead, each value's texts are
    compared with two of them: the one that shares most values with other texts, which is the
    original that copies were edited from, and one that differs from value to value, which
    connects texts whose common original is missing. Where more than two texts share a value, some
    pairs are not compared: these texts are a crowd, see ``_crowd_pairs``.
    """
    posts = texts.select("id", F.posexplode("keys").alias("function", "key"))
    shared = posts.groupBy("key").agg(F.count("*").alias("sharers")).where("sharers > 1")
    posts = ws.table(posts.join(ws.table(shared), "key"))
    known = ws.table(posts.groupBy("id").agg(F.sum("sharers").alias("known"), F.max("sharers").alias("most")))
    hubs = (posts.join(known.select("id", "known"), "id").groupBy("key")
            .agg(F.min_by("id", F.struct(-F.col("known"), "id")).alias("central"),
                 F.min_by("id", F.xxhash64("id", "key")).alias("other")))
    pairs = (posts.select("id", "key").join(ws.table(hubs), "key")
             .select("id", F.explode(F.array_distinct(F.array("central", "other"))).alias("hub"))
             .where("id <> hub").select(F.greatest("id", "hub").alias("id"), F.least("id", "hub").alias("hub"))
             .distinct())
    return pairs, known.where("most > 2").select("id")


def _distinct_shingles(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, counts = windows(*hashed_words(texts), words)
    return keep_values(shingles, counts, occurrences(shingles, counts) == 0)


def _shingle_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for a, b in slices(texts):
            yield pa.RecordBatch.from_arrays([pa.array(_distinct_shingles(texts[a:b], words)[0].view(np.int64))], ["shingle"])


def _rarest(batches: Iterator[pa.RecordBatch], words: int, least: float, common: np.ndarray,
            often: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows (id, class, shingle, rest) of the rarest shingles of each text, as many as two similar texts need to meet.

    ``rest`` counts the text's shingles from this one on, ``size`` all of them.
    """
    for batch in batches:
        texts = batch.column(2).to_pylist()
        for a, b in slices(texts):
            shingles, counts = _distinct_shingles(texts[a:b], words)
            text = np.repeat(np.arange(b - a), counts)
            seen = np.zeros(len(shingles), np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                seen = np.where(common[at] == shingles, often[at], 0)
            shingles = shingles[np.lexsort((shingles, seen, text))]
            place, size = ramp(counts), np.repeat(counts, counts)
            keep = place <= size - np.ceil(least * size - 1e-6)
            row = pa.array(text[keep] + a)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(shingles[keep].view(np.int64)),
                 pa.array((size - place)[keep].astype(np.int32)), pa.array(size[keep].astype(np.int32))],
                names=["id", "class", "shingle", "rest", "size"])


def _crowd_pairs(crowd: DataFrame, ws: Workspace, words: int, least: float, sample: int = 4_000) -> DataFrame:
    """All pairs (id, hub) of texts from different classes that can be similar: ``crowd`` has id, class and text.

    Two texts share at least ``least`` of the shingles of either. With all shingles in one order, they
    therefore share one of the first ``1 - least`` of them (and one more). Any order finds every pair; the
    rarest first, as counted in ``sample`` texts, keeps passages that many texts share out of the way.
    At the first shared shingle, what is left of both texts bounds what else they can share.
    """
    parts = max(1, crowd.count() // sample)
    seen = (crowd.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == 0).select("text")
            .mapInArrow(partial(_shingle_rows, words=words), "shingle long")
            .groupBy("shingle").count().where("count > 1").orderBy(F.desc("count"), "shingle").limit(1_000_000).toPandas())
    common = seen["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    schema = T.StructType([*crowd.schema.fields[:2], T.StructField("shingle", T.LongType()),
                           T.StructField("rest", T.IntegerType()), T.StructField("size", T.IntegerType())])
    posts = ws.table(crowd.mapInArrow(partial(_rarest, words=words, least=least, common=common[order],
                                              often=seen["count"].to_numpy(np.int64)[order]), schema))
    several = (posts.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high"))
               .where("low <> high").select("shingle"))
    posts = ws.table(posts.join(ws.table(several), "shingle"))
    a, b = posts.alias("a"), posts.alias("b")
    enough = (F.least("a.rest", "b.rest") + 1e-6 >= (F.col("a.size") + F.col("b.size")) * (least / (1 + least)))
    return (a.join(b.hint("merge"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") > F.col("b.id"))
                   & (F.col("a.class") != F.col("b.class")) & enough)
            .select(F.col("a.id").alias("id"), F.col("b.id").alias("hub")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = 0.8, words: int = 5, functions: int = 16) -> DataFrame:
    """Class of near-equal texts of every row: columns ``id_col`` and ``class_id``.

    Two texts are linked if at least ``similarity`` of the words of both align in the same order, found along shared
    runs of ``words`` words; a class is everything connected by links, named by its smallest id. Case and
    punctuation do not count. Texts that differ in neither form one class before any comparison, so
    thousands of copies cost as much as one.

    Texts of fewer than ``words`` words, and texts without a word, only match equal ones. A null text
    is alone in its class. Rows that share an id share a class. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([docs.schema["id"], T.StructField("print", T.BinaryType()),
                           T.StructField("keys", T.ArrayType(T.LongType()))])
    with Workspace(spark) as ws:
        sketches = ws.table(docs.mapInArrow(partial(_sketch, words=words, functions=functions), schema))
        texts = ws.table(sketches.where("print is not null").groupBy("print")
                         .agg(F.min("id").alias("id"), F.first("keys").alias("keys")))
        pairs, crowd = _candidates(texts.where("id is not null"), ws)
        pairs = ws.table(pairs)
        paired = pairs.select("id").union(pairs.select("hub")).distinct()
        # Ids and texts of pairs grow with the corpus, so these joins never turn into broadcasts.
        paired = ws.table(docs.join(paired.hint("merge"), "id", "left_semi"))

        def links(pairs: DataFrame) -> DataFrame:
            both = (pairs.join(paired.toDF("id", "text").hint("merge"), "id")
                    .join(paired.toDF("hub", "hub_text").hint("merge"), "hub").select("id", "hub", "text", "hub_text"))
            return ws.table(both.mapInArrow(partial(_align, words=words, least=similarity), pairs.schema))

        found = connected_components(links(pairs), ws)
        crowd = (paired.join(crowd.hint("merge"), "id", "left_semi")
                 .join(found.withColumnRenamed("node", "id").hint("merge"), "id", "left")
                 .select("id", F.coalesce("to", "id").alias("class"), "text"))
        missed = links(ws.table(_crowd_pairs(ws.table(crowd), ws, words, similarity)))
        if not missed.isEmpty():
            found = connected_components(found.union(missed), ws)
        classes = (texts.select("print", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
                   .select("print", F.coalesce("to", "id").alias("class_id")))
        return ws.result(sketches.select("id", "print").join(ws.table(classes), "print", "left")
                         .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id")))
