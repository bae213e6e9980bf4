"""Toxic clauses by a weighted grammar of finite-state transducers.

Words are read as kinds (insult, threat, target, negation, reported speech, other). A chain of small
transducers rewrites each clause: negation and reported speech soften the insults and threats in
their reach, a target nearby sharpens them. What is left of a clause are the events that it matched;
their weights add up to the document's score, so an isolated word counts only by the clause it is in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.labelled import labelled_texts

TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")

# Words that open each kind, in English, German, French and Spanish. Insults are learned in addition.
KINDS = {
    "I": "idiot idiots moron morons stupid worthless pathetic disgusting scum loser losers trash "
         "dumm dummkopf abschaum imbécile crétin ordure estúpido imbécil basura",
    "T": "kill hurt destroy beat shoot stab töten verletzen umbringen tuer frapper matar golpear",
    "P": "you your you're they them he she him her du dich ihr euch sie tu toi vous ils elles tú usted ustedes ellos",
    "N": "not never no isn't aren't don't nicht kein keine nie pas jamais aucun nunca jamás ningún",
    "R": "said says called calls wrote claimed quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
# What a clause can end up with: i, t plain; J, U aimed at a target; n negated; r reported.
EVENTS = "itJUnr"
PRIOR = np.array([2.5, 2.0, 3.5, 4.0, 0.3, 0.7])

Machine = dict[tuple[str, str], tuple[str, str]]  # (state, read) -> (next state, written)


def dense(count: int, words: int) -> bool:
    """Whether ambiguous insults are so frequent in a text that they count: twice, and one word in a hundred."""
    return count >= max(2, words / 100)


def within(opener: str, changes: dict[str, str], reach: int, alphabet: str) -> Machine:
    """A transducer that rewrites symbols standing at most ``reach`` symbols after ``opener``."""
    out: Machine = {}
    for left in range(reach + 1):
        for symbol in alphabet:
            after = reach if symbol == opener else max(left - 1, 0)
            out[str(left), symbol] = str(after), changes.get(symbol, symbol) if left else symbol
    return out


def compose(first: Machine, second: Machine) -> Machine:
    """The transducer that reads as ``first`` does and writes what ``second`` makes of it."""
    out: Machine = {}
    todo = ["0|0"]
    while todo:
        state = todo.pop()
        a, b = state.rsplit("|", 1)
        for (at, symbol), (a2, middle) in first.items():
            if at == a and (b, middle) in second and (state, symbol) not in out:
                b2, written = second[b, middle]
                out[state, symbol] = f"{a2}|{b2}", written
                todo.append(f"{a2}|{b2}")
    return out


def grammar() -> tuple[Machine, Machine]:
    """The clause grammar: one pass from left to right, then one from right to left for later targets."""
    kinds = "ITPNRo"
    softened = compose(within("N", {"I": "n", "T": "n"}, 3, kinds), within("R", {"I": "r", "T": "r"}, 8, kinds + "n"))
    aimed = {"I": "J", "T": "U"}
    flat = {state: f"{i}" for i, state in enumerate(dict.fromkeys(["0|0", *(s for s, _ in softened)]))}
    softened = {(flat[s], x): (flat[t], y) for (s, x), (t, y) in softened.items()}
    forward = compose(softened, within("P", aimed, 4, kinds + "nr"))
    return forward, within("P", aimed, 2, kinds + "nrJU")


def rewrite(machine: Machine, clause: str, state: str) -> str:
    out = []
    for symbol in clause:
        state, written = machine[state, symbol]
        out.append(written)
    return "".join(out)


@dataclass
class ToxicityModel:
    """Learned insults (as word openings, ``$`` marks a word's end) and a weight for each event.

    Openings with a ``*`` also stand in harmless words. These words count as insults only in texts where
    they are ``dense``.
    """

    stems: frozenset[str]
    weights: np.ndarray = field(default_factory=lambda: PRIOR.copy())
    bias: float = -2.5

    def __post_init__(self):
        self.known = {w: k for k, words in KINDS.items() for w in words.split()}
        self.sizes = sorted({len(s.rstrip("*")) for s in self.stems})
        self.forward, self.backward = grammar()

    def kind(self, word: str) -> str:
        found = self.known.get(word)
        if found is None:
            found = "o"
            if word[0] in ".!?;:\n":
                found = "."
            elif any(f"{word}$"[:n] in self.stems for n in self.sizes):
                found = "I"
            elif any(f"{word}$"[:n] + "*" in self.stems for n in self.sizes):
                found = "?"
            if len(self.known) > 500_000:  # a memory of word kinds, not of texts
                self.__post_init__()
            self.known[word] = found
        return found

    def events(self, text: str | None) -> list[int]:
        """How often a whole text matches each event of ``EVENTS``."""
        kinds = "".join(map(self.kind, TOKEN.findall((text or "").lower())))
        kinds = kinds.replace("?", "I" if dense(kinds.count("?"), len(kinds) - kinds.count(".")) else "o")
        found: Counter = Counter()
        for clause in kinds.split("."):
            if "I" in clause or "T" in clause:
                ahead = rewrite(self.forward, clause, "0|0")
                found.update(rewrite(self.backward, ahead[::-1], "0"))
        found["i"], found["t"] = found["I"], found["T"]
        return [found[e] for e in EVENTS]

    def score(self, events: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.minimum(events, 3) @ self.weights + self.bias)))

    def column(self, text: Column) -> Column:
        """Probability that a text is toxic; null, empty and clean texts get the lowest score."""
        score = F.pandas_udf(lambda texts: pd.Series(
            self.score(np.array([self.events(x) for x in texts], float).reshape(-1, len(EVENTS)))), "double")
        return score(text)


def _openings(text: str) -> set[str]:
    """Every word of a text with its end marked, and its openings of 3 to 8 letters; once more with a
    ``*`` if they are ``dense``."""
    words = [f"{w}$" for w in TOKEN.findall(text.lower()) if w[0] not in ".!?;:\n"]
    distinct = set(words)
    found = {w[:n] for w in distinct for n in range(3, 9)} | distinct
    for n in (*range(3, 9), None):
        found |= {f"{s}*" for s, count in Counter([w[:n] for w in words]).items() if count > 1 and dense(count, len(words))}
    return found


def learn_stems(rows: DataFrame, per_text: int = 3, purity: float = 0.9) -> frozenset[str]:
    """Word openings that mark toxic texts.

    An opening must occur nearly only in toxic texts, and more often than chance would give any of
    all openings. Of these, the one that explains most texts is taken first, where a clean text that
    has it outweighs three toxic ones; a text counts until ``per_text`` openings explain it. So thousands
    of copies of one text do not add its other words. An opening that is common in clean texts too can
    still mark those where it is dense (``*``).
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(x["text"], x["label"]):
                (toxic if label else clean).update(_openings(text))
            names = list(toxic | clean)
            yield pd.DataFrame({"stem": names, "toxic": [toxic[s] for s in names], "clean": [clean[s] for s in names]})

    totals = {r["label"] > 0: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(totals) < 2:
        return frozenset()
    base = totals[True] / sum(totals.values())
    stems = (rows.select("text", "label").mapInPandas(counted, "stem string, toxic long, clean long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(share / base) + F.col("clean") * F.log((1 - share + 1e-12) / (1 - base))
    chance = np.log(1e4)
    found = (stems.where((share >= purity) & (surprise > chance))
             .orderBy(F.desc("toxic"), F.desc(F.length("stem")), "stem").limit(5_000).toPandas())
    kept, clean = found["stem"].tolist(), found["clean"].to_numpy()
    names = set(kept)

    def explained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            yield pd.DataFrame({"stems": [sorted(names & _openings(t)) for t in x["text"]]})

    texts = rows.where("label > 0").select("text").mapInPandas(explained, "stems array<string>").toPandas()["stems"]
    at = {s: i for i, s in enumerate(kept)}
    has = np.zeros((len(kept), len(texts)), bool)
    for j, found in enumerate(texts):
        has[[at[s] for s in found], j] = True
    plain = [s.rstrip("*") for s in kept]
    length = np.array([len(s) - 2 * s.endswith("*") for s in kept])  # of equals, the longer, and rather everywhere
    open_, wanted, taken = np.ones(len(kept), bool), np.full(len(texts), per_text), []
    least = max(2.0, chance / -np.log(base))
    while open_.any():
        gain = (has[:, wanted > 0].sum(1) - 3 * clean + length / 1000) * open_
        best = int(np.argmax(gain))
        if gain[best] < least:
            break
        taken.append(kept[best])
        wanted = wanted - has[best]
        open_ &= np.array([not (s.startswith(plain[best]) or plain[best].startswith(s)) for s in plain])
    return frozenset(taken)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000) -> ToxicityModel:
    """Learn insults and event weights from at most ``max_rows`` labelled documents.

    Weights start at ``PRIOR`` and move as far as the labels speak against it; without labels the
    prior grammar is used as it is.
    """
    rows = labelled_texts(docs, labels, label, max_rows).select("text", "label").cache()
    model = ToxicityModel(learn_stems(rows))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            yield pd.DataFrame({"label": x["label"], "events": [model.events(t) for t in x["text"]]})

    found = rows.mapInPandas(counted, "label double, events array<int>").groupBy("label", "events").count().toPandas()
    rows.unpersist()
    if found["label"].nunique() == 2:
        x = np.c_[np.minimum(np.stack(found["events"]), 3), np.ones(len(found))].astype(float)
        y, n = found["label"].to_numpy(), found["count"].to_numpy(float)
        prior = np.r_[PRIOR, model.bias]
        w = prior.copy()
        for _ in range(30):  # Newton steps of a logistic regression that is pulled towards the prior
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (n * (p - y)) + (w - prior)
            curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(w))
            w -= np.clip(np.linalg.solve(curve, slope), -2, 2)
        model.weights, model.bias = w[:-1], float(w[-1])
    return model
