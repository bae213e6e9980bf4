"""Commuting regions and similar places against plain versions, on small made-up rows."""

import random
from collections import Counter

import pytest

from surveyspark.operators import careers, peers
from surveyspark.plans import jobs


def plain_regions(flows):
    """Regions of one year from {(home, work): jobs}, merged step by step."""
    region = {a: a for pair in flows for a in pair}
    while True:
        picks, sums = {}, {}
        for r in set(region.values()):
            residents = sum(n for (h, _), n in flows.items() if region[h] == r)
            inside = sum(n for (h, w), n in flows.items() if region[h] == region[w] == r)
            sums[r] = residents, inside
            shared = Counter()
            for (h, w), n in flows.items():
                ends = {region[h], region[w]}
                if len(ends) == 2 and r in ends:
                    shared[(ends - {r}).pop()] += n
            if shared and (not residents or 3 * inside < 2 * residents):
                picks[r] = min(shared, key=lambda o: (-shared[o], o))
        if not picks:
            return {a: (r, sum(x == r for x in region.values()), sums[r][0], sums[r][1] / sums[r][0] if sums[r][0] else 0)
                    for a, r in region.items()}
        group = {r: {r} for r in region.values()}
        for a, b in picks.items():
            both = group[a] | group[b]
            for r in both:
                group[r] = both
        region = {a: min(group[r]) for a, r in region.items()}


@pytest.mark.parametrize("seed", range(4))
def test_regions_match_step_by_step_merging(spark, seed):
    rng = random.Random(seed)
    areas = [(f"{rng.randint(1, 3):02d}", f"{i:05d}") for i in range(30)]
    rows = []
    for year in (2020, 2021):
        for h in areas[:-2]:
            rows += [(year, *h, *h, rng.randint(1, 90))] if rng.random() < 0.9 else []
            rows += [(year, *h, *w, rng.randint(1, 30)) for w in rng.sample(areas, 3) if w != h]
    flows = spark.createDataFrame(rows, "year int, home_state string, home_puma string, work_state string, work_puma string, jobs long")
    got = {(r["year"], r["state"] + r["puma"]): (r["region"], r["region_areas"], r["region_jobs"], pytest.approx(r["self_containment"]))
           for r in careers.commuting_regions(flows).collect()}
    plain = {}
    for year in (2020, 2021):
        plain |= {(year, a): x for a, x in plain_regions({(r[1] + r[2], r[3] + r[4]): r[5] for r in rows if r[0] == year}).items()}
    assert got == plain


def test_regions_of_the_job_records(spark, sf0001, tmp_path):
    found = jobs.commuting_regions(spark, sf0001, root=str(tmp_path)).toPandas()
    shared = spark.read.parquet(f"{tmp_path}/shared_jobs").toPandas()
    assert (shared["home_region"] != shared["work_region"]).all()
    for year, part in found.groupby("year"):
        regions = part.drop_duplicates("region").set_index("region")
        out = shared[shared["year"] == year].groupby("home_region")["jobs"].sum()
        outside = (regions["region_jobs"] * (1 - regions["self_containment"])).round()
        assert outside[outside > 0].astype(int).to_dict() == out.to_dict()


def test_blocks_of_places_find_the_same_peers(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(2020 + i % 2, f"{i // 2:04d}", v, rng.gauss(0, 5)) for i in range(120) for v in "abcd" if rng.random() < 0.8]
    profiles = peers.scaled_profiles(spark.createDataFrame(rows, "year int, geoid string, variable string, estimate double"))
    whole = {tuple(r) for r in peers.nearest_places(profiles, 4).collect()}
    monkeypatch.setattr(peers, "BLOCK_PLACES", 9)
    assert {tuple(r) for r in peers.nearest_places(profiles, 4).collect()} == whole and len(whole) > 400
