"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur in a language's sample. The language that needs the
fewest phrases describes the text best. A suffix automaton of each sample finds these phrases in one
pass; tasks run it over thousands of text segments at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.llm.rows import map_by_id
from surveyspark.llm.words import ramp, slices

_OTHER = re.compile(r"[\W\d_]+")
SEGMENT = 512  # bytes; every language starts a new phrase at the same places


def letters(text: str | None) -> bytes:
    """Lower-case letters of a text with one blank between words."""
    plain = _OTHER.sub(" ", (text or "").lower()).strip()
    # signs such as ½ pass the pattern, but no text consists of them
    return plain.encode("utf-8", "ignore") if any(c.isalpha() for c in plain) else b""


def suffix_automaton(sample: bytes, symbols: np.ndarray, width: int) -> np.ndarray:
    """Transitions (state, symbol) -> state, 0 where no phrase goes on; state 1 is the start."""
    moves, link, length = [[0] * width, [0] * width], [0, 0], [0, 0]
    last = 1
    for c in symbols[np.frombuffer(sample, np.uint8)].tolist():
        now, p = len(moves), last
        moves.append([0] * width)
        link.append(1)
        length.append(length[last] + 1)
        while p and not moves[p][c]:
            moves[p][c] = now
            p = link[p]
        if p:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[now] = q
            else:
                copy = len(moves)
                moves.append(moves[q][:])
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = link[now] = copy
                while p and moves[p][c] == q:
                    moves[p][c] = copy
                    p = link[p]
        last = now
    return np.array(moves, np.int32)


def phrase_counts(texts: list[bytes], automaton: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Phrases that each text needs under one language."""
    size = np.array([len(t) for t in texts])
    parts = -(-size // SEGMENT)
    text = np.repeat(np.arange(len(texts)), parts)
    start = np.repeat(np.cumsum(size) - size, parts) + ramp(parts) * SEGMENT
    length = np.minimum(SEGMENT, np.repeat(np.cumsum(size), parts) - start)
    order = np.argsort(-length, kind="stable")
    text, start, length = text[order], start[order], length[order]
    read = symbols[np.frombuffer(b"".join(texts), np.uint8)]
    width = automaton.shape[1]
    moves, first = automaton.ravel(), automaton[1]
    state = np.ones(len(text), np.int64)
    phrases = np.ones(len(text), np.int64)
    running = np.searchsorted(-length, -np.arange(SEGMENT), side="left")
    for step, n in enumerate(running):
        if not n:
            break
        symbol = read[start[:n] + step]
        after = moves[state[:n] * width + symbol]
        ends = np.flatnonzero(after == 0)
        phrases[ends] += 1
        after[ends] = np.maximum(first[symbol[ends]], 1)
        state[:n] = after
    return np.bincount(text, phrases, len(texts))


def fair_part(sizes: list[int], total: int) -> int:
    """The most to take of each text so that all together give ``total``, or everything if they are shorter."""
    sizes = np.sort(sizes)
    return int(np.ceil(np.max((total - np.cumsum(sizes) + sizes) / np.arange(len(sizes), 0, -1))))


def language_samples(docs: DataFrame, id_col: str, text_col: str, lang_col: str,
                     texts: int = 64, chars: int = 32_768) -> dict[str, bytes]:
    """``chars`` bytes of text per language, or less where it has less, from at most ``texts`` documents.

    The documents are chosen by a hash of their id and give equal parts; what short ones lack comes from the others.
    """
    spot = F.row_number().over(Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col))
    chosen = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col, lang_col)
              .withColumn("spot", spot).where(F.col("spot") <= texts).select(id_col).distinct())
    # The same share as in fair_part, so that no more text than needed leaves the executors.
    size = F.length(F.regexp_replace("text", r"[^\p{L}]+", " "))
    each = Window.partitionBy("lang")
    before = F.sum("size").over(each.orderBy("size", "text")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    left = F.count("*").over(each) - F.row_number().over(each.orderBy("size", "text")) + 1
    rows = (docs.where(F.col(lang_col).isNotNull()).join(F.broadcast(chosen), id_col, "left_semi")
            .select(F.col(lang_col).alias("lang"), F.substring(text_col, 1, chars * 4).alias("text"))
            .distinct().withColumn("size", size).withColumn("part", (F.lit(chars) - before) / left)
            .withColumn("part", F.ceil(F.max("part").over(each)).cast("int") * 4)
            .select("lang", F.col("text").substr(F.lit(1), F.col("part")).alias("text"))
            .orderBy("lang", F.xxhash64("text")).toPandas())
    out = {}
    for lang, group in rows.groupby("lang"):
        pieces = [p for p in map(letters, group["text"]) if p]
        part = fair_part([len(p) for p in pieces], chars) if pieces else 0
        sample = b" ".join(p[:part] for p in pieces)[:chars]
        if sample:
            out[lang] = sample
    return out


def identify_language(docs: DataFrame, samples: dict[str, bytes], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Language of every whole text: ``id_col``, ``lang_pred`` and ``score``.

    ``score`` is the weight of the best language if a phrase costs as many bits as it takes to point
    into a sample. Ties go to the name that sorts first. Texts that are null or have no letter, and all
    texts if there are no samples, are ``und`` with score 0.
    """
    langs = sorted(samples)
    used = sorted(set(b"".join(samples.values())))
    symbols = np.zeros(256, np.int64)
    symbols[used] = np.arange(1, len(used) + 1)
    tables = docs.sparkSession.sparkContext.broadcast(
        [suffix_automaton(samples[x], symbols, len(used) + 1) for x in langs])
    bits = np.log(max([2, *map(len, samples.values())]))

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                known = [letters(t) for t in texts[a:b]]
                out = pd.DataFrame({"id": batch["id"].iloc[a:b], "lang": "und", "score": 0.0})
                if langs and any(known):
                    cost = np.stack([phrase_counts(known, t, symbols) for t in tables.value])
                    weight = np.exp(-bits * np.minimum(cost - cost.min(0), 500))
                    has = np.array([bool(t) for t in known])
                    out.loc[has, "lang"] = np.array(langs, object)[cost.argmin(0)][has]
                    out.loc[has, "score"] = (weight.max(0) / weight.sum(0))[has]
                yield out

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_by_id(rows, predicted, "lang string, score double").toDF(id_col, "lang_pred", "score")
