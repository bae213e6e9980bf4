"""What each text filter removes, in every order in which the filters can be applied.

A document is described by one 32-bit word: bit S is set if it survives the set S of the five filters. How many
documents survive each set follows from counting the set bits of all words at each position. That is done with
carry-save adders, which add up three words at a time in two logical operations for all positions at once. The
counts of the 32 sets answer every question about any order.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.session import Workspace

FILTERS = "ABCDE"  # short, repetitive, capitals, symbols, copy
COPY = 1 << FILTERS.index("E")
SETS = 1 << len(FILTERS)
SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ["kept", "good", "toxic"]


def failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails; a null text counts as empty.

    A: under 100 words. B: under 80 % different words. C: more than 10 % capitals from A to Z. D: a symbol of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    fails = [F.size(words) < 100, F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
             F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 10, text.rlike("[#$%&*|]")]
    return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))


def survival_words(failed: np.ndarray) -> np.ndarray:
    """32-bit words whose bit S tells whether a document survives the filter set S, from the filters it fails."""
    sets = np.arange(SETS)
    table = (((sets[:, None] & sets) == 0) * (1 << sets)).sum(1).astype(np.uint32)
    return table[failed]


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many ``words`` have each of the 32 bits set."""
    counts = np.zeros(32, np.int64)
    weight = 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.r_[odd ^ c, words[3 * third:]]
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def _survivors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (part, set, kept, good, toxic): documents that survive each set, all and by label."""
    for batch in batches:
        # a document counts for the sets without the copy filter, and the first of equal texts for those with it
        words = survival_words(batch["failed"].to_numpy())
        with_copy = np.uint32(sum(1 << s for s in range(SETS) if s & COPY))
        words &= np.where(batch["first"], with_copy, ~with_copy)
        for part, at in batch.groupby("part").indices.items():
            chosen = [at, at[batch["good"].to_numpy()[at]], at[batch["toxic"].to_numpy()[at]]]
            yield pd.DataFrame({"part": part, "set": np.arange(SETS)}
                               | {name: positional_counts(words[x]) for name, x in zip(MEASURES, chosen)})


def _orders(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part."""
    kept, good, toxic = counts.sort_values("set")[MEASURES].to_numpy(np.int64).T
    bits = [1 << i for i in range(len(FILTERS))]
    others = [[s for s in range(SETS) if not s & bit] for bit in bits]
    # orders in which exactly the filters of a set come before a given one
    def ways(s: int) -> int:
        return math.factorial(s.bit_count()) * math.factorial(len(FILTERS) - 1 - s.bit_count())
    shapley = [sum(ways(s) * int(kept[s] - kept[s | bit]) for s in sets) for bit, sets in zip(bits, others)]
    out = []
    for order in itertools.permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | bits[i]
            removed = kept[before] - kept[after]
            out.append(("".join(FILTERS[x] for x in order), step, kept[after], removed, kept[0] - kept[bits[i]] - removed,
                        kept[SETS - 1 - bits[i]] - kept[SETS - 1], good[before] - good[after], toxic[before] - toxic[after],
                        shapley[i]))
            before = after
    out = pd.DataFrame(out, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                                     "toxic_lost", "shapley"])
    out.insert(0, "part", counts["part"].iloc[0])
    return out


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """Removals of five filters for each part, order and step.

    The filters are those of ``failures`` and E, which removes every text that a row with a smaller id has too, in any
    part. ``labels`` marks documents with ``quality`` and ``toxic`` 1. For each ``part`` (null: empty), ``filter_order``
    and ``step``: documents ``kept`` after the step and ``removed`` by it; ``redundant`` ones, which its filter would
    remove had they not gone before; ``unique_fails``, which only its filter removes; removed good and toxic ones; and
    ``shapley``, what its filter removes over all 120 orders.

    Of rows that share id and text, one counts as the first. A null id comes after all others and has no label; of
    several labels for an id, any 1 counts. No documents give no rows.
    """
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"),
                                                           F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       failures(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("print"))
    with Workspace(docs.sparkSession) as ws:
        rows = ws.table(rows.join(marks, "id", "left").withColumns(
            {name: F.coalesce(name, F.lit(False)) for name in ("good", "toxic")}))
        # the smallest struct is the first row of equal texts; the others never survive the copy filter
        firsts = rows.groupBy("print").agg(F.min(F.struct(F.col("id").isNull(), "id", "part", "failed", "good", "toxic")).alias("row"))
        columns = ["part", "failed", "good", "toxic"]
        words = rows.select(*columns, F.lit(False).alias("first")).union(
            firsts.select(*[f"row.{c}" for c in columns], F.lit(True)))
        counts = (words.mapInPandas(_survivors, "part string, set int, kept long, good long, toxic long")
                  .groupBy("part", "set").agg(*[F.sum(m).alias(m) for m in MEASURES]))
        return ws.result(counts.groupBy("part").applyInPandas(
            _orders, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                     "unique_fails long, good_lost long, toxic_lost long, shapley long"))
