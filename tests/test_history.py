"""Record histories against a plain version, in any order of deliveries."""

import random
from datetime import datetime

import pytest

from surveyspark.plans import records
from surveyspark.sources.history import merge_history, number_versions, read_history

SCHEMA = "k string, year int, v double, w string, landed_at timestamp, batch_id long"


def plain_history(rows):
    out = []
    for k in {r[0] for r in rows}:
        landings = sorted({r for r in rows if r[0] == k}, key=lambda r: r[4:])
        versions = []
        for i, r in enumerate(landings):
            changed = [n for n, a, b in zip("vw", r[2:4], landings[i - 1][2:4]) if a != b] if i else []
            if not i or changed:
                versions.append((r, changed))
        for n, (r, changed) in enumerate(versions):
            out.append((*r, n + 1, versions[n + 1][0][4] if n + 1 < len(versions) else None, tuple(changed)))
    return sorted(out, key=str)


def test_history_of_deliveries_in_any_order(spark, tmp_path):
    rng = random.Random(3)
    # made-up deliveries with few values, so that states return and landings repeat
    rows = [(f"p{rng.randrange(9)}", 0, rng.choice([1.0, 2.0, None]), rng.choice(["x", "y"]), datetime(2020, 1, rng.randint(1, 28)), b)
            for b in range(90)]
    rows = [(r[0], 2019 + int(r[0][1]) % 2, *r[2:]) for r in rows]
    rows += rows[:7]
    schema = spark.createDataFrame([], SCHEMA).schema
    expected = plain_history(rows)
    for name, parts in (("once", 1), ("split", 4)):
        path = str(tmp_path / name)
        shuffled = rng.sample(rows, len(rows))
        batches = [shuffled[i::parts] for i in range(parts)]
        for batch in [*batches, batches[0]]:
            merge_history(spark, path, spark.createDataFrame(batch, SCHEMA), ["k"], ["landed_at", "batch_id"], ["year"])
        got = [(*r[:-1], tuple(r[-1])) for r in read_history(spark, path, schema, ["year"]).collect()]
        assert sorted(got, key=str) == expected
    day = datetime(2020, 1, 15)
    then = sorted(r["k"] + str(r["version"]) for r in read_history(spark, path, schema, ["year"], as_of=day).collect())
    assert then == sorted(r[0] + str(r[6]) for r in expected if r[4] <= day and (r[7] is None or r[7] > day))


@pytest.mark.parametrize("moves", [False, True])
def test_deliveries_from_files_give_the_same_history(spark, tmp_path, moves):
    # made-up deliveries: a missing key, a missing year, a repeated landing and, in the second case, a key that changes its year
    at = [datetime(2020, 1, day) for day in range(1, 6)]
    rows = [("a", 2019, 1.0, "x", at[0], 1), ("a", 2019, 2.0, "x", at[3], 4), ("a", 2019, 2.0, "x", at[3], 4),
            ("a", 2019, 2.0, "x", at[4], 5), (None, 2019, 1.0, None, at[0], 1), (None, 2019, None, None, at[1], 2),
            ("b", None, 1.0, "y", at[0], 1), ("b", 2020 if moves else None, 1.0, "z", at[2], 3), ("c", 2020, None, None, at[0], 1)]
    schema, found = spark.createDataFrame([], SCHEMA).schema, []
    for from_files in (False, True):
        path = str(tmp_path / str(from_files))
        for batch in (rows[:6], rows[2:]):
            merge_history(spark, path, spark.createDataFrame(batch, SCHEMA), ["k"], ["landed_at", "batch_id"], ["year"], from_files)
        found.append(sorted(map(str, read_history(spark, path, schema, ["year"]).collect())))
    assert found[0] == found[1] and len(found[0]) == 7


def test_versions_are_numbered_where_they_are_stored(spark):
    landings = spark.createDataFrame([("a", 2019, 1.0, "x", datetime(2020, 1, 1), 1)], SCHEMA)
    versions = number_versions(landings, ["k"], ["landed_at", "batch_id"], ["year"], lambda rows: rows.repartitionByRange("year", "k"))
    plan = versions.sortWithinPartitions("year")._jdf.queryExecution().executedPlan().toString()
    # one shuffle drops the repeated landings, the other puts the rest in place; no struct of all columns is sorted beside them
    assert plan.count("Exchange ") == 2 and plan.count("Exchange rangepartitioning") == 1 and "lag(_w" not in plan


def test_last_version_is_the_current_person(spark, odd):
    history = records.person_record_history(spark, odd)
    last = history.where("valid_to is null").select("serialno", "sporder", "wagp")
    current = records.ingest_person_records(spark, odd).select("serialno", "sporder", "wagp")
    assert last.count() == current.count() and last.exceptAll(current).isEmpty()
