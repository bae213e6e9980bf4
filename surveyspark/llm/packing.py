"""Training batches with little padding.

Sequences of similar length share a bucket and are padded to its longest. Dynamic programming over the
lengths of the whole corpus finds the bucket bounds with the least padding of all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.rows import map_by_id
from surveyspark.llm.running import running_totals
from surveyspark.session import Workspace

TOKEN = re.compile(r"\w+|[^\w\s]")


def best_bounds(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges that minimise padding.

    ``counts[n]`` is the number of sequences of length n; the last bound is the longest length.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    rows = np.r_[0, np.cumsum(counts[lengths])].astype(float)
    n = len(lengths)
    cost = np.r_[0, np.full(n, np.inf)]  # padded tokens of the shortest i lengths
    cuts = []
    for _ in range(min(buckets, n)):
        after, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for i in range(1, n + 1):
            options = cost[:i] + (rows[i] - rows[:i]) * lengths[i - 1]
            cut[i] = np.argmin(options)
            after[i] = options[cut[i]]
        cost = after
        cuts.append(cut)
    bounds, i = [], n
    for cut in reversed(cuts):
        bounds.append(int(lengths[i - 1]))
        i = cut[i]
    return bounds[::-1]


def sequences(docs: DataFrame, context: int, id_col: str, text_col: str) -> DataFrame:
    """Cut every whole text into pieces of at most ``context`` tokens, with their character spans."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text in zip(batch["id"], batch["text"]):
                n = len(TOKEN.findall(text))
                starts = [0] if n <= context else [m.start() for i, m in enumerate(TOKEN.finditer(text)) if i % context == 0]
                ends = [*starts[1:], len(text)]
                out += [(doc, i, a, b, min(context, n - i * context)) for i, (a, b) in enumerate(zip(starts, ends)) if n]
            yield pd.DataFrame(out, columns=["id", "piece", "start", "end", "tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    return map_by_id(rows, cut, "piece int, start int, end int, tokens int")


def pack(docs: DataFrame, context: int = 2048, batch_tokens: int = 65_536, buckets: int = 16,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every piece of every text to a batch.

    Returns ``id_col``, ``piece``, its span ``start`` to ``end`` in characters, ``tokens``, the
    ``padded`` length of its bucket, ``batch`` (from 0 in each bucket) and ``slot`` in the batch. A
    batch holds as many sequences as fit into ``batch_tokens`` at the padded length; only the last of
    a bucket may hold fewer. Tokens are words and single marks. Texts longer than ``context`` tokens
    give several pieces, so no text is cut off; null texts and texts without a token give none.
    Pieces are dealt to batches by a hash, which mixes sources.
    """
    if batch_tokens < context:
        raise ValueError("a batch must hold at least one sequence of the longest length")
    with Workspace(docs.sparkSession) as ws:
        pieces = ws.table(sequences(docs, context, id_col, text_col))
        counts = np.zeros(context + 1, np.int64)
        for length, n in pieces.groupBy("tokens").count().collect():  # at most `context` rows
            counts[length] = n
        bounds = best_bounds(counts, buckets)
        if not bounds:
            padded = F.lit(None).cast("int")
        else:
            padded = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("tokens")), 1)
        pieces = pieces.withColumn("padded", padded).withColumn("mixed", F.xxhash64("id", "piece"))
        placed = running_totals(pieces, ["mixed", "id", "piece"], "tokens", ws, by=["padded"])
        room = F.floor(F.lit(batch_tokens) / F.col("padded"))
        return ws.result(placed.select(
            F.col("id").alias(id_col), "piece", "start", "end", "tokens", "padded",
            F.floor(F.col("place") / room).alias("batch"), (F.col("place") % room).cast("int").alias("slot")))
