"""Text quality by kernel regression on document statistics.

Random Fourier features turn a ridge regression into an approximation of one with a Gaussian
kernel. Its normal equations are sums over rows, so every partition adds up its own and only these
small sums are combined. Isotonic regression then turns scores into probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.labelled import labelled_texts

_KINDS = np.full(256, 5)  # of a UTF-8 byte: 0 lower, 1 upper, 2 digit, 3 space, 4 sentence mark, 5 symbol, 6 non-ASCII
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                b" \t\r\n", b".,;:?'\"-()")):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 6


def statistics(text: str | None) -> list[float]:
    """Sixteen statistics of a whole text; all zero without a word."""
    words = (text or "").split()
    if not words:
        return [0.0] * 16
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    by_byte = np.bincount(raw, minlength=256)
    share = np.bincount(_KINDS, by_byte, 7) / len(raw)
    used = by_byte[by_byte > 0] / len(raw)
    lines = [x for x in text.split("\n") if x.strip()]
    n, distinct = len(words), len(set(words))
    return [*share, float(-(used * np.log(used)).sum()), np.log1p(n), min(len(raw) / n, 50.0),
            np.log(distinct) / np.log(n + 1), sum(map(str.__eq__, words, words[1:])) / n,
            len(set(lines)) / len(lines), np.log1p(n / len(lines)), by_byte[33] / n,
            max(by_byte[33], *by_byte[35:39], by_byte[42], by_byte[124]) / n]


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(x) for x in texts], float).reshape(-1, 16)


@dataclass
class QualityModel:
    """Fitted weights; ``score`` gives the probability of label 1 for a matrix of statistics."""

    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, table: np.ndarray) -> np.ndarray:
        x = np.clip((table - self.centre) / self.scale, -5, 5)
        return np.c_[np.cos(x @ self.waves + self.phases), np.ones(len(x))]

    def score(self, table: np.ndarray) -> np.ndarray:
        return np.interp(self.features(table) @ self.weights, self.steps, self.levels)

    def column(self, text: Column) -> Column:
        """Probability that a text has label 1. Null and empty texts get one too."""
        score = F.pandas_udf(lambda texts: pd.Series(self.score(_table(texts))), "double")
        return score(text)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing label rates over scores, by pooling neighbours that are out of order.

    Each pool counts one more row with the overall rate, which keeps small pools from certainty.
    """
    order = np.argsort(scores, kind="stable")
    base = labels.mean()
    pools: list[list[float]] = []  # label sum, rows, lowest and highest score
    for s, y in zip(scores[order], labels[order]):
        pools.append([y, 1, s, s])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            y1, n1, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + y1, pools[-1][1] + n1, pools[-1][2], high]
    levels = np.maximum.accumulate([(y + base) / (n + 1) for y, n, _, _ in pools])
    return np.array([x for p in pools for x in p[2:]]), np.repeat(levels, 2)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000,
                waves: int = 256, ridge: float = 1e-2, width: float = 4.0) -> QualityModel:
    """Learn from at most ``max_rows`` labelled documents; only their texts are used.

    A quarter of them is kept from the regression and calibrates it. With one label only, every
    text scores that label; without any, 0.5.
    """
    rows = labelled_texts(docs, labels, label, max_rows)
    part = F.when(F.crc32(F.concat(F.lit("part "), F.col("id").cast("string"))) % 4 == 0, 1.0).otherwise(0.0)
    size = 16

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            yield pd.DataFrame({"part": x["part"], "label": x["label"], "x": list(_table(x["text"]))})

    table = rows.select("text", "label", part.alias("part")).mapInPandas(
        measured, "part double, label double, x array<double>").cache()
    moments = table.agg(F.count("*"), F.sum("label"),
                        *[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    n, positive = moments[0], moments[1] or 0.0
    rng = np.random.default_rng(zlib.crc32(label.encode()))
    centre, spread = (np.array([v or 0.0 for v in moments[i:i + size]], float) for i in (2, 2 + size))
    model = QualityModel(centre, np.maximum(spread, 1e-3), rng.normal(0, 1 / width, (size, waves)),
                         rng.uniform(0, 2 * np.pi, waves), np.zeros(waves + 1), np.zeros(1),
                         np.array([positive / n if n else 0.5]))
    if n and 0 < positive < n:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((waves + 1, waves + 2))
            for x in batches:
                x = x[x["part"] == 0]
                if len(x):
                    z = model.features(np.stack(x["x"]))
                    total += z.T @ np.c_[z, x["label"]]
            yield pd.DataFrame({"row": np.arange(waves + 1), "sums": list(total)})

        equations = np.zeros((waves + 1, waves + 2))
        for row, part_sums in table.coalesce(16).mapInPandas(sums, "row int, sums array<double>").toLocalIterator():
            equations[row] += part_sums
        model.weights = np.linalg.solve(equations[:, :-1] + ridge * np.eye(waves + 1), equations[:, -1])
        held = table.where("part = 1").toPandas()
        if len(held):
            raw = model.features(np.stack(held["x"])) @ model.weights
            model.steps, model.levels = isotonic(raw, held["label"].to_numpy())
        else:
            model.steps = model.levels = np.array([0.0, 1.0])
    table.unpersist()
    return model
