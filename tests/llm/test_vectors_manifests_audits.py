"""Vector groups, Merkle manifests and the filter audit against brute force, on small made-up rows."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.llm import filter_audit, manifest, near_vectors


def plain_groups(rows, least):
    """Number of links and smallest connected id of (id, label, vector) rows, pair by pair."""
    def fine(v):
        return v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    links, parent = Counter(), {i: i for i, _, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    usual = Counter(len(v) for _, label, v in rows if fine(v) and label is not None).most_common(1)[0][0]
    able = [(i, label, np.array(v, float)) for i, label, v in rows if fine(v) and len(v) == usual and label is not None]
    for (i, la, a), (j, lb, b) in itertools.combinations(able, 2):
        if la == lb and a @ b / np.sqrt((a @ a) * (b @ b)) >= least:
            links.update([i, j])
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    return {(i, links[i], root(i), root(i) == i) for i in parent}


@pytest.mark.parametrize("least", [0.98, 0.6])
def test_vector_groups_match_brute_force(spark, least):
    rng = np.random.default_rng(5)
    rows = []
    for seed in range(60):  # one group of near copies for each seed, and vectors far from all others
        base = rng.normal(size=24)
        for _ in range(rng.integers(1, 12)):
            rows.append((int(rng.integers(3)), [float(x) for x in base + rng.normal(size=24) * rng.choice([0.01, 0.03, 0.2])]))
    rows += [rows[0]] * 30 + [(rows[1][0], [x * 1000 for x in rows[1][1]])]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    rows += [(0, v) for v in odd] + [(None, rows[0][1])]
    rows = [(i * 3 + 1, label, vector) for i, (label, vector) in enumerate(rows)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                  "vec_id long, label int, embedding array<double>, id string, list int")
    # small blocks, so that every list is cut on both sides
    found = near_vectors.near_vectors(table.repartition(5), least, rows=7)
    assert {tuple(r) for r in found.collect()} == plain_groups(rows, least)


def test_vector_groups_of_nothing(spark):
    table = spark.createDataFrame([(1, None, [1.0]), (2, 3, None)], "vec_id long, label int, embedding array<float>")
    assert near_vectors.near_vectors(table.where("vec_id > 5")).count() == 0
    assert {tuple(r) for r in near_vectors.near_vectors(table).collect()} == {(1, 0, 1, True), (2, 0, 2, True)}
    alone = spark.createDataFrame([(7, 1, [1.0, 0.0]), (None, 1, [1.0, 0.0])], "vec_id long, label int, embedding array<float>")
    assert sorted(near_vectors.near_vectors(alone).collect(), key=str)[0][:3] == (7, 0, 7)


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, fanout):
    """Root of a list of digests, and the siblings on the way of each."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf, place in enumerate(at):
            run, own = runs[place // fanout], place % fanout
            paths[leaf].append(("".join(run[:own]), "".join(run[own + 1:])))
        nodes, at = [H(*run) for run in runs], [place // fanout for place in at]
    return nodes[0], paths


@pytest.mark.parametrize("fanout,levels", [(2, 2), (3, 1), (2, 8)])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rng = random.Random(2)
    rows = [(i, rng.choice(["de", "de", "de", "en", "é"]), rng.choice(["", None, "ü:1", "text\n" * 50]), "x") for i in range(70)]
    rows += [(100, None, "no language", "x"), (101, None, "no language", "x"), (102, "single", "one", "x")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, leaf string")
    out = manifest.merkle_manifest(table.repartition(4), ["doc_id", "text"], fanout=fanout)
    found = {r["doc_id"]: r for r in out.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()}

    def framed(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    members = [[r for r in rows if r[1] == tree] for tree in trees]
    built = [plain_tree([H(framed(r[0]), framed(r[2])) for r in m], fanout) for m in members]
    root, tops = plain_tree([b[0] for b in built], fanout)
    assert len(found) == len(rows)
    for m, (subroot, paths), top in zip(members, built, tops):
        for r, path in zip(m, paths):
            got = found[r[0]]
            assert (got["leaf"], got["subroot"], got["root"]) == (H(framed(r[0]), framed(r[2])), subroot, root)
            assert [(x["before"], x["after"]) for x in got["path"]] == path + top
            assert got["folded"] == root


def test_manifest_of_odd_rows(spark):
    schema = "doc_id long, lang string, text string"
    assert manifest.merkle_manifest(spark.createDataFrame([], schema), ["text"]).count() == 0
    rows = manifest.merkle_manifest(spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (None, "en", None)], schema), ["text"])
    leaves = [H("-"), H("1:a"), H("1:a")]
    assert {r["root"] for r in rows.collect()} == {plain_tree(leaves, 2)[0]} and rows.count() == 3


def plain_audit(docs, labels):
    seen, fails, out = {}, {}, {}
    for i, lang, text in docs:
        seen[text or ""] = min(i, seen.get(text or "", i))
    for i, lang, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {name for name, bad in zip("ABCDE", [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)), seen[text] < i]) if bad}
    for part in {lang or "" for _, lang, _ in docs}:
        ids = [i for i, lang, _ in docs if (lang or "") == part]
        total = Counter()
        for order in itertools.permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in fails[i] for i in ids) - len(gone), sum(fails[i] == {f} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone), f]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = total[row[-1]]
    return {(*key, *row) for key, row in out.items()}


def test_filter_audit_matches_every_order_applied_in_turn(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]

    def text():
        body = rng.sample(words, rng.choice([60, 120, 150])) + ["same"] * rng.choice([0, 0, 60])
        return rng.choice([" ", "\t", " \n\v"]).join(body) + rng.choice(["", "", " A#", "LOUD " * 80, " é "])
    docs = [(i, rng.choice(["de", "en", "en", None, ""]), text()) for i in range(150)]
    docs += [(200 + i, lang, docs[i % 9][2]) for i, lang in enumerate(["de", "en", None] * 9)] + [(300, "en", None), (301, "fr", "")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in docs if i % 3}
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, lang string, text string, part string, first int")
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in filter_audit.audit_filters(table.repartition(6), marks).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(docs, labels)
    assert filter_audit.audit_filters(table.where("doc_id < 0"), marks).count() == 0


def test_positional_counts():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 4, 1000, 4099):
        words = rng.integers(0, 2 ** 32, n, dtype=np.uint32)
        assert (filter_audit.positional_counts(words) == [(words >> i & 1).sum() for i in range(32)]).all()
