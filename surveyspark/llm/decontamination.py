"""Benchmark questions that leaked into documents, also with other numbers and names.

Numbers, units and names become typed placeholders. Windows of the remaining template are looked up in
a hash table of all benchmark windows. Where enough of an item is found in a row, its placeholders are
compared: a re-used question replaces every name by the same other one throughout. Numbers may become
equal or different by chance, and what is copied word for word counts whatever stands around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.rows import map_by_id
from surveyspark.llm.words import mix, ramp, slices, windows

TOKEN = re.compile(r"\d+(?:[.,:/]\d+)*|[^\W\d_]+|[.!?\n]|[%$€£°]")
NUMBER, NAME, UNIT, LITERAL, STOP = range(1, 6)
# Words and signs that are units where they stand beside a number.
UNITS = frozenset("% $ € £ ° mm cm m km in ft mi miles mile inches feet mg g kg t lb lbs oz ml l s sec min h hr "
                  "hours hour minutes seconds days day weeks week months month years year usd eur gbp dollars "
                  "dollar euros euro cents mph kmh kw kwh w v a hz gb mb".split())


class Template(NamedTuple):
    """Tokens of many texts: their lower-case words, hashes, kinds, which ones start a sentence, and where texts end."""

    words: np.ndarray
    hashes: np.ndarray
    kinds: np.ndarray
    first: np.ndarray
    ends: np.ndarray

    def windows(self, size: int, views: int = 3) -> tuple[list[np.ndarray], np.ndarray]:
        """Hashes of all windows as they stand, with open numbers and units, and with open names too.

        Only the first ``views`` of these; and the number of windows of each text. All placeholders of one kind share a hash.
        """
        slot = mix(self.kinds.astype(np.uint64))
        numbers = np.where((self.kinds == NUMBER) | (self.kinds == UNIT), slot, self.hashes)
        found = [windows(x, self.ends, size)
                 for x in (self.hashes, numbers, np.where(self.kinds == NAME, slot, numbers))[:views]]
        return [f[0] for f in found], found[0][1]


def template(texts: list[str | None]) -> Template:
    """Tokens of texts with their kinds. Every capitalised word can be a name; a run of names is one for each word."""
    tokens = ["\n"]
    ends = [1]
    for text in texts:
        tokens += TOKEN.findall(text or "")
        tokens.append("\n")
        ends.append(len(tokens))
    codes, distinct = pd.factorize(np.array(tokens, dtype=object))
    lower = np.array([t.lower() for t in distinct], dtype=object)
    plain = np.array([STOP if t in ".!?\n" else NUMBER if t[0].isdigit() else LITERAL for t in distinct])
    capital = np.array([t[0].isupper() and not t.isupper() for t in distinct])
    unit = np.array([t in UNITS for t in lower])
    kinds, capital, unit = plain[codes], capital[codes], unit[codes]
    before, after = np.r_[STOP, kinds[:-1]], np.r_[kinds[1:], STOP]
    kinds = np.where(unit & ((before == NUMBER) | (after == NUMBER)), UNIT,
                     np.where(capital & (kinds == LITERAL), NAME, kinds))
    keep = kinds != STOP
    hashes = pd.util.hash_array(lower, categorize=False)[codes]
    return Template(lower[codes][keep], hashes[keep], kinds[keep], (before == STOP)[keep], np.r_[0, np.cumsum(keep)][ends])


def consistent(pairs: list[tuple[str, str]]) -> bool:
    """Whether names of one text map one to one onto those of the other: (there, here)."""
    forth: dict = {}
    back: dict = {}
    return all(forth.setdefault(a, b) == b and back.setdefault(b, a) == a for a, b in pairs)


def _new(views: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, hashes) of the windows of each view that differ from those of the view before."""
    yield np.arange(len(views[0])), views[0]
    for last, view in zip(views, views[1:]):
        at = np.flatnonzero(view != last)
        yield at, view[at]


class _Items:
    """Templates of benchmark items with a hash table of their windows, and one for each length of shorter items."""

    def __init__(self, ids: list, texts: list[str], size: int):
        self.ids, self.size = ids, size
        self.text = template(texts)
        ends = self.text.ends
        views, counts = self.text.windows(size)
        item = np.repeat(np.arange(len(ids)), counts)
        start = ramp(counts)
        literal = np.r_[0, np.cumsum((self.text.kinds == LITERAL) | (self.text.kinds == NAME) & self.text.first)]
        at = ends[item] + start
        telling = literal[at + size] - literal[at] >= size // 2  # a window of placeholders says little
        rows = [(h, item[i], start[i]) if not n else (h[telling[i]], item[i][telling[i]], start[i][telling[i]])
                for n, (i, h) in enumerate(_new(views))]
        self.tables = {size: _sorted(*(np.concatenate(x) for x in zip(*rows)))}
        lengths = np.diff(ends)
        for short in np.unique(lengths[(lengths > 0) & (lengths < size)]).tolist():
            views, counts = self.text.windows(short, 1)
            item = np.repeat(np.arange(len(ids)), counts)
            whole = lengths[item] == short
            self.tables[short] = _sorted(views[0][whole], item[whole], np.zeros(whole.sum(), np.int64))

    def found(self, text: Template) -> np.ndarray:
        """Rows (text, item, distance of their starts) that share a window, each once."""
        out = [np.empty((0, 3), np.int64)]
        for size, (table, item, start) in self.tables.items():
            if not len(table):
                continue
            views, counts = text.windows(size, 3 if size == self.size else 1)
            owner, place = np.repeat(np.arange(len(counts)), counts), ramp(counts)
            for at, hashes in _new(views):
                low = np.searchsorted(table, hashes)
                hit = np.flatnonzero(table[np.minimum(low, len(table) - 1)] == hashes)
                many = np.searchsorted(table, hashes[hit], side="right") - low[hit]
                rows, at = np.repeat(low[hit], many) + ramp(many), np.repeat(at[hit], many)
                out.append(np.c_[owner[at], item[rows], place[at] - start[rows]])
        return np.unique(np.concatenate(out), axis=0)


def _sorted(hashes: np.ndarray, item: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(hashes, kind="stable")
    return hashes[order], item[order], start[order]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", size: int = 8, run: int = 13,
               block_rows: int = 20_000) -> DataFrame:
    """Benchmark items found in documents: one row per document and item.

    An item is found if ``run`` template tokens in a row (or the whole item, if it is shorter) stand in
    the document, found by windows of ``size``, and are copied word for word or have consistent names. Returns ``id_col``,
    ``item_id``, ``tokens`` (longest run), ``share`` of the item and ``reworded`` (some slot
    has another value). Items with fewer than ``size`` tokens are found where they stand word for word;
    with open slots they would be met by chance. Null texts match nothing. The benchmark is taken in blocks of
    ``block_rows`` items, each a table small enough for every task; more items take more passes.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    blocks = max(1, -(-items.count() // block_rows))
    out = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toPandas()
        known = _Items(part["id"].tolist(), part["text"].tolist(), size)

        def leaks(batches: Iterator[pd.DataFrame], known: _Items = known) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts, found = batch["text"].tolist(), []
                for a, b in slices(texts) if known.ids else ():
                    found += [(batch["id"].iloc[a + i], *leak) for i, *leak in _compare(texts[a:b], known, run)]
                yield pd.DataFrame(found, columns=["id", "item", "tokens", "share", "reworded"])

        found = map_by_id(rows, leaks, "item string, tokens int, share double, reworded boolean")
        out = found if out is None else out.union(found)
    return out.withColumn("item", F.col("item").cast(benchmark.schema[item_col].dataType)).toDF(id_col, "item_id", "tokens", "share", "reworded")


def _stretches(marks: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of every run of true values."""
    return np.flatnonzero(np.diff(np.r_[False, marks, False])).reshape(-1, 2).tolist()


def _compare(texts: list[str], known: _Items, run: int) -> Iterator[tuple]:
    text, items = template(texts), known.text
    best: dict = {}
    for t, item, shift in known.found(text).tolist():
        length = int(items.ends[item + 1] - items.ends[item])
        need = min(run, length)
        open_slots = length >= known.size
        a, b = max(0, -shift), min(length, int(text.ends[t + 1] - text.ends[t]) - shift)
        here = slice(text.ends[t] + shift + a, text.ends[t] + shift + b)
        there = slice(items.ends[item] + a, items.ends[item] + b)
        kinds, x, y = text.kinds[here], items.words[there], text.words[here]
        same = x == y
        fits = same | open_slots & (kinds == items.kinds[there]) & (kinds != LITERAL)
        start = text.first[here] | items.first[there]
        for a, b in _stretches(same):
            if b - a >= need and b - a > best.get((t, item), (0,))[0]:
                best[t, item] = b - a, (b - a) / length, False
        for a, b in _stretches(fits):
            if b - a < need:
                continue
            # A sentence may start with a name or with another word, so a run can also end there.
            cuts = [a - 1, *(a + np.flatnonzero(~same[a:b] & start[a:b] & (kinds[a:b] == NAME))).tolist(), b]
            for low, high in sorted(combinations(cuts, 2), key=lambda c: c[0] - c[1]):
                n = high - low - 1
                if n < need or n <= best.get((t, item), (0,))[0]:
                    break
                part = slice(low + 1, high)
                if consistent([(v, w) for k, v, w in zip(kinds[part], x[part], y[part]) if k == NAME]):
                    best[t, item] = n, n / length, not same[part].all()
                    break
    for (t, item), leak in best.items():
        yield t, known.ids[item], *leak
