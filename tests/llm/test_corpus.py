"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up texts."""

import base64
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.llm import (decontamination, language, licenses, near_duplicates, neighbours, packing, quality, sharding,
                             toxicity, warc)
from surveyspark.session import Workspace

# Made-up vocabulary; texts are random draws from it.
SYLLABLES = ["ka", "lo", "mi", "ru", "ten", "sol", "var", "ne", "pi", "dur", "as", "el"]
WORDS = ["".join(p) for p in itertools.product(SYLLABLES, SYLLABLES, SYLLABLES[:3])]


def prose(rng, n, words=WORDS):
    return " ".join(rng.choice(words) + ("." if i % 9 == 8 else "") for i in range(n))


def documents(spark, texts):
    rows = [(i, t, "extra", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score double")


def run_starts(text):
    """The words at which a run of five words stands for the first time."""
    w = re.findall(r"\w+", text.lower())
    first = {}
    for i in range(len(w) - 4):
        first.setdefault(tuple(w[i:i + 5]), w[i])
    return list(first.values())


def longest_common(a, b):
    """Length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts = [prose(rng, 120) for _ in range(25)]
    for i in range(0, 20):  # edited copies: 1 to 12 words replaced
        words = texts[i].split()
        for at in rng.sample(range(len(words)), 1 + i % 12):
            words[at] = rng.choice(WORDS)
        texts.append(" ".join(words))
    tail = " is here." * 300  # a frequent line must not merge unrelated texts
    texts += [texts[0].upper(), texts[0], prose(rng, 60) + tail, prose(rng, 60) + tail, "", "", "one two", "One, two!", None, None]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        if texts[i] is None or texts[j] is None:
            continue
        a, b = run_starts(texts[i]), run_starts(texts[j])
        plain = [re.findall(r"\w+", t.lower()) or t for t in (texts[i], texts[j])]
        alike = len(set(a) & set(b)) > 0.5 * len(set(a)) and (n := longest_common(a, b)) >= 0.8 * (len(a) + len(b) - n)
        if plain[0] == plain[1] or alike:
            x, y = sorted((root(i), root(j)))
            parent[y] = x
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: root(i) for i in range(len(texts))}


def test_near_duplicates_that_hold_a_common_passage(spark):
    rng = random.Random(11)
    passage = prose(rng, 225)
    texts = []
    for _ in range(150):  # pairs of close texts, three quarters of each the same passage
        own = prose(rng, 75).split()
        texts.append(" ".join(own) + " " + passage)
        for at in (5, 20, 35, 50, 65):
            own[at] = "other" + rng.choice(WORDS)
        texts.append(" ".join(own) + " " + passage)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 12)).round(3).tolist()
    vectors[7] = vectors[3]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [1.0], [None] * 12]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    with Workspace(spark) as ws:
        index = neighbours.build_index(table, ws, pivots=64, prefix=32, block_rows=200)
        got = neighbours.search(index, table.where("vec_id % 20 = 3 or vec_id >= 600"), candidates=100).collect()
    exact = np.array(vectors, np.float32).astype(float)
    hits = 0
    for query in range(3, 600, 20):
        found = sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(600), distance))[:10]
        assert [r["rank"] for r in found] == list(range(1, 11))
        assert np.allclose([r["score"] for r in found], distance[[r["vec_id"] for r in found]], rtol=1e-12)
        hits += len(set(best) & {r["vec_id"] for r in found})
    assert hits / 300 >= 0.9
    assert {r["query_id"] for r in got} == set(range(3, 600, 20))


def test_vector_queries_are_not_gathered_on_the_driver(spark, capsys):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(40)], "vec_id long, embedding array<float>")
    with Workspace(spark) as ws:
        index = neighbours.build_index(table, ws, pivots=4, block_rows=10)
        found = neighbours.search(index, table)
        found.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert found.count() == 400


def test_leaks_of_copied_and_reworded_questions(spark):
    rng = random.Random(3)
    item = "Each week Alice buys 12 apples and Bob buys 7 pears, so how many more apples than pears has Alice after 5 weeks?"
    again = item.replace("Alice", "Carol").replace("Bob", "David").replace("12", "40").replace("7", "31")
    mixed = again.replace("has Carol", "has David")  # one slot now contradicts the others
    texts = [prose(rng, 50) + ". " + item + " " + prose(rng, 50), prose(rng, 30) + ".\n" + again, mixed, prose(rng, 400), "", None]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "too short"), (8, prose(rng, 40))], "item_id long, text string")
    got = {r["doc_id"]: (r["item_id"], r["reworded"]) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert got == {0: (5, False), 1: (5, True)}
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def found_tokens(spark, item, text):
    """Tokens of a made-up question that are found in a text."""
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    return [r["tokens"] for r in decontamination.find_leaks(documents(spark, [text]), benchmark).collect()]


APPLES = "Tom has 3 apples. Tom buys 5 more. How many apples does Tom have?"


def test_leaks_whose_sentences_start_with_names(spark):
    assert found_tokens(spark, APPLES, APPLES.replace("Tom", "Anna")) == [14]
    planet = "What is the largest planet in our solar system?"
    assert found_tokens(spark, planet, "Question: " + planet) == [9]


def test_leaks_of_short_questions(spark):
    capital = "What is the capital of France?"
    assert found_tokens(spark, capital, "Question: " + capital + " It is Paris.") == [6]
    assert found_tokens(spark, capital, capital.replace("France", "Spain")) == []


def test_leaks_with_numbers_that_become_equal(spark):
    assert found_tokens(spark, APPLES, APPLES.replace("3", "5")) == [14]
    copied = "Alice and Bob share all of the red, green and blue marbles that were left in the box, says Alice."
    assert found_tokens(spark, copied, copied.replace("says Alice", "says Bob")) == [19]


def test_bounds_have_least_padding():
    rng = np.random.default_rng(4)
    for _ in range(20):
        counts = rng.integers(0, 5, 12)
        counts[0] = 0
        lengths = np.flatnonzero(counts)
        if len(lengths) < 3:
            continue

        def padding(bounds):
            return sum(counts[n] * (min(b for b in bounds if b >= n) - n) for n in lengths)

        best = min(padding([*x, lengths[-1]]) for x in itertools.combinations(lengths[:-1], 2))
        assert padding(packing.best_bounds(counts, 3)) == best


def test_packing_holds_every_token_once(spark):
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 90)) for _ in range(200)] + ["", None, "   ", prose(rng, 700)]
    rows = packing.pack(documents(spark, texts), context=64, batch_tokens=256, buckets=4).collect()
    for i, text in enumerate(texts):
        parts = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        tokens = [t for r in parts for t in packing.TOKEN.findall(text[r["start"]:r["end"]])]
        assert tokens == packing.TOKEN.findall(text or "")
    seen = {}
    for r in rows:
        assert r["tokens"] <= r["padded"]
        seen.setdefault((r["padded"], r["batch"]), []).append(r["slot"])
    for (padded, _), slots in seen.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * padded <= 256
    full = sum(len(s) == 256 // p for (p, _), s in seen.items())
    assert full >= len(seen) - len({p for p, _ in seen})


def test_shards_are_contiguous_and_even(spark):
    rng = random.Random(6)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(400)] + ["é" * 10, "", None] + ["same text"] * 150
    rows = sharding.assign_shards(documents(spark, texts), shards=7).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes = {}
    for r in rows:
        text = texts[r["doc_id"]]
        assert r["size"] == 16 + len((text or "").encode())
        sizes.setdefault(r["shard"], []).append((r["slot"], r["size"]))
    assert sorted(sizes) == list(range(7))
    total = [sum(s for _, s in x) for x in sizes.values()]
    assert max(total) - min(total) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(s for s, _ in x) == list(range(len(x))) for x in sizes.values())


def test_archives_round_trip(spark):
    pages = [(1, "http://a/1", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (3, None, None), (4, "http://a/4", ""),
             (5, "http://a/5", "<p>ünlike</p>" * 9000), (6, "http://b/6\r\nX: y", "a\r\n\r\nb")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = Workspace(spark).folder()
    warc.archive_pages(table.repartition(3), path)
    records = spark.read.format("warc").load(path)
    got = {int(r["record_id"].split(":")[-1]): r for r in records.collect()}
    for page, _, html in pages:
        body = (html or "").encode()
        assert got[page]["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert got[page]["payload_bytes"] == len(body)
        assert got[page]["payload"] == (None if page in (1, 3) else body)
    assert {k: r["refers_to"] for k, r in got.items() if r["record_type"] == "revisit"} == {1: "urn:page:2", 3: "urn:page:4"}
    responses = records.where("record_type = 'response' and target_uri like 'http://a/%'")
    assert {r["record_id"] for r in responses.collect()} == {"urn:page:2", "urn:page:4", "urn:page:5"}


def test_archives_of_two_writes_are_all_read(spark, tmp_path):
    for ids in ([(1, "a"), (2, "b" * 3_000_000)], [(3, "c"), (4, None)]):
        warc.archive_pages(spark.createDataFrame([(i, "u", x) for i, x in ids], "page_id long, url string, html string"), str(tmp_path))
    rows = spark.read.format("warc").load(str(tmp_path)).collect()
    assert {r["record_id"].split(":")[-1]: len(r["payload"]) for r in rows} == {"1": 1, "2": 3_000_000, "3": 1, "4": 0}


def test_signs_are_no_letters():
    assert language.letters("½ ② 7") == b"" and language.letters("½ Ä") != b""


def test_license_notices(spark):
    rng = random.Random(7)
    texts = [prose(rng, 40) + ".\nReleased under the MIT License.\n" + prose(rng, 20), "Licensed under CC BY-NC 4.0.",
             "This work is licensed under the GNU General Public License, version 2.", "My driving license is new.", "", None]
    got = {r["doc_id"]: (r["license"], texts[r["doc_id"]][r["start"]:r["end"]])
           for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert {k: v[0] for k, v in got.items()} == {0: "MIT", 1: "CC-BY-NC-4.0", 2: "GPL-2.0"}
    assert got[0][1] == "Released under the MIT License."


def test_license_names_tags_and_notices_in_sentences(spark):
    notices = {
        "SPDX-License-Identifier: MIT": ["MIT"],
        "// SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": ["BSD", "GPL-2.0"],
        "MIT License": ["MIT"],
        "Copyright 2021 Acme Corp. All rights reserved.": ["all-rights-reserved"],
        "Text and images on this site are licensed under CC BY 4.0 unless noted otherwise": ["CC-BY-4.0"],
        "As the authors say, permission is hereby granted, free of charge, to any person obtaining a copy of it": ["MIT"],
        "This work is licensed under the terms that my employer sets.": [],
        "She got her driving license in May.": [],
    }
    rows = licenses.scan_licenses(documents(spark, list(notices))).collect()
    got = {text: sorted(r["license"] for r in rows if r["doc_id"] == i) for i, text in enumerate(notices)}
    assert got == notices
    assert all(r["differences"] == [] for r in rows)


def test_compression_chooses_the_license():
    block = "Available under the MIT License or the Apache License, Version 2.0"
    judge = lambda size: [x[0] for x in licenses.judge(block, licenses.TEMPLATES, 0.75, size)]
    assert sorted(judge(licenses.packed_size)) == ["Apache-2.0", "MIT"]
    assert judge(lambda data, template="": 100) == []  # a reader who gains nothing knows no license
    only_mit = lambda data, template="": 100 - ("MIT License" in template and b"MIT" in data)
    assert judge(only_mit) == ["MIT"]


def test_license_versions_and_wording():
    found = lambda block: [(x[0], x[2]) for x in licenses.judge(block, licenses.TEMPLATES, 0.75)]
    notice = licenses.TEMPLATES["GPL-3.0"].notice
    assert found(notice) == [("GPL-3.0", [])]
    assert found(notice.replace("version 3", "version 2")) == [("GPL-2.0", [])]
    assert found(notice.replace("redistribute it", "share it")) == [("GPL-3.0", ["-redistribute", "+share"])]
    assert found("GPL") == [("GPL", [])] and found("licensed GPLv3") == [("GPL-3.0", [])]
    assert found("CC BY-NC-SA 4.0") == [("CC-BY-NC-SA-4.0", [])]


def test_licenses_in_long_sentences_and_beside_null_ids(spark):
    long = "word " * 20_000 + "under the MIT License " + "word " * 20_000 + "and CC BY 4.0 " + "word " * 900
    rows = [(None, "MIT License"), (2**53 + 1, "MIT License"), (1, long), (1, "MIT License")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r["doc_id"] or 0, r["license"]) for r in got) == [
        (0, "MIT"), (1, "CC-BY-4.0"), (1, "MIT"), (1, "MIT"), (2**53 + 1, "MIT")]
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: junk repeats words or marks, toxic ones hold insults, one of them invented."""
    rng = random.Random(8)
    rows = []
    for i in range(700):
        good, toxic = i % 4 != 0, i % 5 == 0
        words = prose(rng, 60).split()
        if not good:
            words = [w + "$$$" for w in words] if i % 8 else [words[0]] * 60
        if toxic:
            for at in (10, 30):
                words.insert(at, rng.choice(["idiot", "zorgle", "scum"]))
        rows.append((i, " ".join(words), int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "word " * 50_000)], "doc_id long, text string")
    return table.select("doc_id", "text").union(odd), table.select("doc_id", "quality", "toxic")


@pytest.mark.parametrize("name, fit", [("quality", quality.fit_quality), ("toxic", toxicity.fit_toxicity)])
def test_classifiers_on_held_out_texts(labelled, name, fit):
    docs, labels = labelled
    scores = docs.select("doc_id", fit(docs, labels).column(F.col("text")).alias("p")).cache()
    assert scores.where("p is null or p < 0 or p > 1").count() == 0 and scores.count() == 703
    held = scores.join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    right = held.where((F.col("p") >= 0.5) == (F.col(name) == 1)).count()
    assert right >= 0.95 * held.count()
    assert 0 <= docs.select(fit(docs, labels.limit(0)).column(F.col("text")).alias("p")).first()["p"] <= 1


def test_clauses_are_scored_by_context():
    model = toxicity.ToxicityModel(frozenset())
    score = [model.score(np.array([model.events(t)], float))[0] for t in
             ("You are a pathetic idiot.", "He said that someone called it stupid.", "You are not stupid.", "A fine day.")]
    assert score[0] > 0.5 > max(score[1:]) and score[3] == min(score)


def test_insults_that_clean_texts_hold_by_chance(spark):
    """Made-up texts: toxic ones repeat an invented insult, in long clean ones it stands once."""
    rng = random.Random(10)
    texts = []
    for i in range(400):
        words = prose(rng, 60 if i % 4 == 0 else 300).split()
        for _ in range(3 if i % 4 == 0 else i % 2):
            words.insert(rng.randrange(len(words)), "zorgle" + rng.choice(SYLLABLES))
        texts.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    wrong = table.where((model.column(F.col("text")) >= 0.5) != (F.col("toxic") == 1))
    assert wrong.count() == 0


def test_large_ids_beside_null_ids_stay_exact(spark):
    large = 2**53 + 1
    item = "Each week Tom buys three red apples and two green pears at the old market hall"
    docs = spark.createDataFrame([(None, item), (large, item)], "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([(None, "short one"), (large, item)], "item_id long, text string").coalesce(1)
    leaks = decontamination.find_leaks(docs, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in leaks} == {(None, large), (large, large)}
    assert {r["doc_id"] for r in packing.pack(docs).collect()} == {None, large}
    assert {r["doc_id"] for r in language.identify_language(docs, {"en": item.encode()}).collect()} == {None, large}


def test_language_of_held_out_texts(spark):
    rng = random.Random(9)
    vocabulary = {"xa": WORDS[:140], "xb": WORDS[140:280], "xc": WORDS[280:]}  # made-up languages
    rows = [(i, prose(rng, 40, vocabulary[x]), x) for i, x in enumerate(["xa", "xb", "xc"] * 60)]
    rows += [(900, None, "xa"), (901, "12 $$ 3", "xb"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language.language_samples(docs.where("doc_id % 4 <> 2"), "doc_id", "text", "lang")
    got = {r["doc_id"]: r for r in language.identify_language(docs, samples).collect()}
    held = [r for r in rows if r[0] % 4 == 2 and r[0] < 900]
    assert sum(got[i]["lang_pred"] == x for i, _, x in held) >= 0.97 * len(held)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (900, 901, 902))
    assert {r["lang_pred"] for r in language.identify_language(docs, {}).collect()} == {"und"}


def test_samples_are_full_where_a_language_has_the_text(spark):
    rng = random.Random(12)
    rows = [(i, prose(rng, n), x) for i, (n, x) in enumerate([(9000, "xa"), (9000, "xa"), (5, "xa")] + [(300, "xb")] * 80 + [(9, "xc")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sizes = {x: len(s) for x, s in language.language_samples(docs, "doc_id", "text", "lang").items()}
    assert sizes == {"xa": 32_768, "xb": 32_768, "xc": len(language.letters(rows[-1][1]))}


def test_phrases_match_brute_force():
    sample, text = b"abracadabra", b"abrabraxcadab"
    used = np.zeros(256, np.int64)
    used[list(set(sample))] = np.arange(1, len(set(sample)) + 1)
    phrases, now = 1, b""
    for c in text:
        if now + bytes([c]) in sample:
            now += bytes([c])
        else:
            phrases, now = phrases + 1, bytes([c]) if bytes([c]) in sample else b""
    assert language.phrase_counts([text], language.suffix_automaton(sample, used, 8), used)[0] == phrases
