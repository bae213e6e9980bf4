"""Upsert merges are idempotent, order-free and safe to stop; streams resume; snapshots are reused."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from surveyspark.plans import records
from surveyspark.sources import store
from surveyspark.sources.schemas import CODE_VALUES_SCHEMA
from surveyspark.sources.store import merge_into, read_current, snapshot, unused_folders
from surveyspark.sources.tables import read_table

SCHEMA = "k string, year int, v double, landed long"


def _table(spark, path):
    return sorted(map(tuple, read_current(spark, path, spark.createDataFrame([], SCHEMA).schema, ["year"]).collect()))


def _rows(df):
    return sorted(map(str, df.collect()))


def test_merge_replay_order_and_stop(spark, tmp_path):
    # made-up deliveries: a correction of key a arrives later, an exact repeat of key b
    first = spark.createDataFrame([("a", 2020, 1.0, 1), ("b", 2020, 2.0, 1), ("c", 2021, 3.0, 1)], SCHEMA)
    second = spark.createDataFrame([("a", 2020, 9.0, 2), ("b", 2020, 2.0, 1), ("d", 2022, 4.0, 2)], SCHEMA)
    expected = [("a", 2020, 9.0, 2), ("b", 2020, 2.0, 1), ("c", 2021, 3.0, 1), ("d", 2022, 4.0, 2)]
    for name, batches in [("t1", [first, second, second]), ("t2", [second, first])]:
        path = str(tmp_path / name)
        for batch in batches:
            merge_into(spark, path, batch, ["k"], ["landed"], ["year"])
        assert _table(spark, path) == expected
    # a merge that stopped midway has written some rows, but no marker
    broken = tmp_path / "t1" / "version=4"
    first.write.partitionBy("year").parquet(str(broken))
    (broken / "_SUCCESS").unlink()
    assert _table(spark, str(tmp_path / "t1")) == expected
    merge_into(spark, str(tmp_path / "t1"), second, ["k"], ["landed"], ["year"])
    assert _table(spark, str(tmp_path / "t1")) == expected


@pytest.mark.parametrize("case, shuffle", [("usual", "range"), ("a key changes its year", "hash"), ("a key with many rows", "hash")])
def test_current_rows_from_files(spark, tmp_path, monkeypatch, case, shuffle):
    # made-up deliveries: corrected, repeated, without a key, without a year
    rows = [("a", 2020, 1.0, 1), ("a", 2020, 9.0, 2), ("a", 2020, 9.0, 2), ("b", 2021, None, 1), ("b", 2021, 2.0, 1),
            (None, 2020, 3.0, 1), (None, 2020, 4.0, 2), ("c", None, 5.0, 1)]
    expected = {("a", 2020, 9.0, 2), ("b", 2021, 2.0, 1), (None, 2020, 4.0, 2), ("c", None, 5.0, 1)}
    if case == "a key changes its year":
        rows, expected = [*rows, ("c", 2022, 6.0, 2)], expected - {("c", None, 5.0, 1)} | {("c", 2022, 6.0, 2)}
    if case == "a key with many rows":
        rows, expected = [*rows, *[("d", 2020, 1.0, i) for i in range(store.FEW + 1)]], expected | {("d", 2020, 1.0, store.FEW)}
    plans, latest = [], store.latest_rows

    def watched(*args):
        found = latest(*args)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found
    monkeypatch.setattr(store, "latest_rows", watched)
    path = str(tmp_path / "t")
    merge_into(spark, path, spark.createDataFrame(rows, SCHEMA), ["k"], ["landed"], ["year"], from_files=True)
    found = read_current(spark, path, spark.createDataFrame([], SCHEMA).schema, ["year"]).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    # usually, the shuffle that lays out the files is the only one
    assert plans[-1].count("Exchange ") == 1 and f"Exchange {shuffle}partitioning" in plans[-1]


def test_many_small_batches_keep_few_versions(spark, tmp_path):
    path, schema = str(tmp_path / "t"), spark.createDataFrame([], SCHEMA).schema
    merge_into(spark, path, spark.createDataFrame([("z", 1999, 0.0, 0), (None, None, 0.5, 0)], SCHEMA), ["k"], ["landed"], ["year"])
    untouched = sorted((tmp_path / "t").glob("version=1/year=1999/*.parquet"))
    for i in range(20):
        batch = spark.createDataFrame([(f"k{i % 3}", 2020 + i % 2, float(i), i)], SCHEMA)
        merge_into(spark, path, batch, ["k", "year"], ["landed"], ["year"])
        before = read_current(spark, path, schema, ["year"]) if i == 18 else None or (before if i > 18 else None)
    assert len(list((tmp_path / "t").glob("version=*/year=202*"))) <= 4
    assert sorted((tmp_path / "t").glob("version=1/year=1999/*.parquet")) == untouched != []
    assert before.count() == 8 and read_current(spark, path, schema, ["year"]).count() == 8
    assert set(unused_folders(spark, path, ["year"])) == set()
    # a manifest that was being written when its process stopped, and a table from before there were manifests
    (tmp_path / "t" / "_manifests" / "99.json").write_text('{"year=2020": "ver')
    assert read_current(spark, path, schema, ["year"]).count() == 8
    old = tmp_path / "old"
    for version, rows in enumerate([[("a", 2020, 1.0, 1), ("b", 2021, 1.0, 1)], [("a", 2020, 2.0, 2)]], 1):
        spark.createDataFrame(rows, SCHEMA).write.partitionBy("year").parquet(str(old / f"version={version}"))
    assert _table(spark, str(old)) == [("a", 2020, 2.0, 2), ("b", 2021, 1.0, 1)]
    merge_into(spark, str(old), spark.createDataFrame([("a", 2020, 3.0, 3)], SCHEMA), ["k"], ["landed"], ["year"])
    assert _table(spark, str(old)) == [("a", 2020, 3.0, 3), ("b", 2021, 1.0, 1)]
    assert (old / "version=1" / "year=2020").exists()  # written by someone else
    assert unused_folders(spark, str(old), ["year"]) == ["version=1/year=2020", "version=2/year=2020"]


def test_snapshot_reuse_and_refresh(spark, tmp_path):
    calls = []

    def produce():
        calls.append(1)
        return spark.createDataFrame([("x", len(calls))], "id string, build int")
    root = str(tmp_path / "snap")
    a = snapshot(spark, root, {"year": 2020, "cols": ["b", "a"]}, produce).collect()
    b = snapshot(spark, root, {"cols": ["a", "b"], "year": 2020}, produce).collect()
    c = snapshot(spark, root, {"year": 2020, "cols": ["a", "b"]}, produce, force_refresh=True).collect()
    assert len(calls) == 2 and a == b and c[0]["build"] == 2


@pytest.mark.parametrize("name, report, order", [
    ("estimates", records.estimates_stream_upsert, "fetched_at"), ("person_records", records.person_stream_upsert, "landed_at")])
def test_stream_goes_on_after_a_stop(spark, sf0001, tmp_path, name, report, order):
    """Two of three files have arrived when the stream first runs; the second run takes only the third."""
    landed = read_table(spark, sf0001, name)
    cuts = landed.select(F.percentile(F.unix_timestamp(order), F.array(F.lit(0.3), F.lit(0.6)))).first()[0]
    part = sum((F.unix_timestamp(order) > c).cast("int") for c in cuts)
    source = str(tmp_path / f"{name}.parquet")
    landed.where(part < 2).repartition(2).write.parquet(source)
    report(spark, str(tmp_path), str(tmp_path / "kept"), max_files_per_trigger=1)
    landed.where(part == 2).coalesce(1).write.mode("append").parquet(source)
    assert _rows(report(spark, str(tmp_path), str(tmp_path / "kept"))) == _rows(report(spark, sf0001))
    # one merge for each file, none repeated
    assert max(int(p.name.split("=")[1]) for p in (tmp_path / "kept" / "table").glob("version=*")) == 3


def test_second_delivery_merges_into_the_same_table(spark, sf0001, tmp_path):
    landed = read_table(spark, sf0001, "household_records")
    for i, rows in enumerate([landed.where("batch_id % 2 = 0"), landed.where("batch_id % 2 = 1")]):
        rows.write.parquet(str(tmp_path / f"delivery{i}" / "household_records.parquet"))
        current = records.ingest_household_records(spark, str(tmp_path / f"delivery{i}"), str(tmp_path / "current"))
    assert _rows(current) == _rows(records.ingest_household_records(spark, sf0001))


def test_valid_and_wrong_persons_are_all_written(spark, sf0001, tmp_path):
    wrong = records.validate_person_codes(spark, sf0001, str(tmp_path)).select("serialno", "sporder").distinct()
    valid = spark.read.parquet(str(tmp_path / "valid"))
    everybody = records.ingest_person_records(spark, sf0001)
    assert _rows(valid.select(everybody.columns)) == _rows(everybody.join(wrong, ["serialno", "sporder"], "left_anti")
                                                          .select(everybody.columns))


def test_persons_are_brought_together_once_for_both_tables(spark, tmp_path, monkeypatch):
    # made-up persons: b has a wrong code, c a corrected one and a repeated landing, the last one lacks a part of its key
    columns = "serialno string, sporder string, year int, sex string, agep double, landed_at timestamp, batch_id long"
    day, later = datetime(2021, 1, 1), datetime(2021, 2, 1)
    landed = [("a", "1", 2020, "1", 40.0, day, 1), ("b", "1", 2020, "7", 120.0, day, 1), ("c", "1", 2020, "7", 30.0, day, 1),
              ("c", "1", 2020, "2", 30.0, later, 2), ("c", "1", 2020, "2", 30.0, later, 2), ("d", None, 2020, "7", None, day, 1)]
    spark.createDataFrame(landed, columns).write.parquet(str(tmp_path / "person_records.parquet"))
    codes = [(2020, "SEX", "", "C", "1", None, None, ""), (2020, "SEX", "", "C", "2", None, None, ""),
             (2020, "AGEP", "", "N", None, 0.0, 99.0, "")]
    spark.createDataFrame(codes, CODE_VALUES_SCHEMA).write.parquet(str(tmp_path / "code_values.parquet"))
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(sex):
        made.add(1)
        return sex
    plain = records.current_persons
    monkeypatch.setattr(records, "current_persons", lambda *args: plain(*args).withColumn("sex", counted("sex")))
    wrong = records.validate_person_codes(spark, str(tmp_path), str(tmp_path / "out"))
    assert _rows(wrong.select("serialno", "variable", "value")) == [
        "Row(serialno='b', variable='AGEP', value='120')", "Row(serialno='b', variable='SEX', value='7')",
        "Row(serialno='d', variable='SEX', value='7')"]
    # no person is lost: one without a whole key can't be found again from its wrong values, so its row stays
    assert sorted(r["serialno"] for r in spark.read.parquet(str(tmp_path / "out" / "valid")).collect()) == ["a", "c", "d"]
    assert made.value == 4


def test_microdata_snapshot_is_stored_once(spark, sf0001, tmp_path):
    a = records.microdata_snapshot(spark, sf0001, str(tmp_path))
    b = records.microdata_snapshot(spark, sf0001, str(tmp_path))
    assert a.inputFiles() == b.inputFiles() and a.count() > 0
    c = records.microdata_snapshot(spark, sf0001, str(tmp_path), force_refresh=True)
    assert c.inputFiles() != a.inputFiles() and _rows(c) == _rows(a)


def test_snapshot_ignores_incomplete_extract(spark, tmp_path):
    """A version folder without its completion marker (a build stopped midway) is never reused."""
    from surveyspark.sources.store import snapshot_key
    params = {"year": 2021, "cols": ["a"]}
    root = tmp_path / "snap"
    broken = root / snapshot_key(params) / "v999999999999999"
    spark.createDataFrame([("stale", 0)], "id string, build int").write.parquet(str(broken))
    (broken / "_SUCCESS").unlink()
    got = snapshot(spark, str(root), params,
                   lambda: spark.createDataFrame([("fresh", 1)], "id string, build int")).collect()
    assert [r["id"] for r in got] == ["fresh"]
