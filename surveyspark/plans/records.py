"""Landing, current tables, data-quality and dictionary reports.

Reports that keep a table take its location, so that later calls go on with it. By default they use a new
one below the session's shared folder (``spark.checkpoint.dir``); nothing written earlier is overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import functions as F

from ..operators import catalog, codebook, households, quality, weighted
from ..session import scratch_path
from ..sources import schemas as S
from ..sources.history import merge_history, read_history
from ..sources.store import merge_into, read_current, snapshot
from ..sources.tables import (clean_estimates, current_estimates as _current_estimates, current_households,
                              current_persons, latest_rows, null_not_available, read_table, table_path)
from ..streaming.upserts import stream_upsert

PERSON_STREAM_COLUMNS = ["serialno", "sporder", "year", "state", "puma", "pwgtp", "agep", "wagp", "landed_at",
                         "batch_id"]


def land(spark, landed, table, key, order, partition_cols, from_files=False):
    merge_into(spark, table, landed, key, order, partition_cols, from_files=from_files)
    return read_current(spark, table, landed.schema, partition_cols)


def ingest_person_records(spark, base_dir, table=None):
    """Merge the landed person records into the current table at ``table`` (default: a new one)."""
    return land(spark, read_table(spark, base_dir, "person_records"),
                table or scratch_path(spark, "current", "person_records"), S.PERSON_KEY, S.PERSON_ORDER, ["year", "state"],
                from_files=True)


def ingest_household_records(spark, base_dir, table=None):
    """Merge the landed household records into the current table at ``table`` (default: a new one)."""
    return land(spark, read_table(spark, base_dir, "household_records"),
                table or scratch_path(spark, "current", "household_records"), S.HOUSEHOLD_KEY, S.HOUSEHOLD_ORDER,
                ["year", "state"])


def current_estimates(spark, base_dir, table=None):
    """Merge the fetched estimates into the current table at ``table`` (default: a new one)."""
    return land(spark, clean_estimates(read_table(spark, base_dir, "estimates")),
                table or scratch_path(spark, "current", "estimates"), S.ESTIMATE_KEY, S.ESTIMATE_ORDER, ["survey", "year"])


def person_record_history(spark, base_dir, table=None):
    """Add the landed person records to the history at ``table`` (default: a new one); returns every version."""
    table = table or scratch_path(spark, "history", "person_records")
    landed, part = read_table(spark, base_dir, "person_records"), ["year", "state"]
    merge_history(spark, table, landed, S.PERSON_KEY, S.PERSON_ORDER, part, from_files=True)
    return read_history(spark, table, landed.schema, part).select(
        "serialno", "sporder", "version", "year", "batch_id", F.col("landed_at").alias("valid_from"), "valid_to", "changed", "wagp")


def person_household_merge(spark, base_dir):
    p = current_persons(spark, base_dir, ["year", "state", "puma", "pwgtp", "agep"])
    h = current_households(spark, base_dir, ["wgtp", "hincp", "ten", "valp", "veh", "rep_weights"])
    return households.person_household_merge(p, h)


def microdata_extract(spark, base_dir, root, year: int, state: str, pumas: Sequence[str], columns: Sequence[str],
                      force_refresh: bool = False):
    """Column- and area-restricted current persons, stored once per request under ``root``."""
    fixed = ["serialno", "sporder", "year", "state", "puma"]
    landed_order = [n for n, _ in S.PERSON_FIELDS]
    cols = sorted({c for c in columns if c not in fixed}, key=landed_order.index)
    params = {"base": base_dir, "year": int(year), "state": state, "pumas": sorted(set(pumas)),
              "columns": sorted(cols)}

    def produce():
        # the year and state of a person are the same in every landing, so other rows are never read
        landed = read_table(spark, base_dir, "person_records").where(F.col("year") == int(year)) \
            .where(F.col("state") == state).select(*fixed, *cols, *S.PERSON_ORDER)
        cur = latest_rows(landed, S.PERSON_KEY, S.PERSON_ORDER)
        if pumas:
            cur = cur.where(F.col("puma").isin(sorted(set(pumas))))
        return cur.select(*fixed, *cols)
    return snapshot(spark, root, params, produce, force_refresh).select(*fixed, *cols)


EXTRACT_COLUMNS = ["schl", "fod1p", "fod2p", "rac1p", "hisp", "agep", "sex", "hincp", "povpip", "np", "hht", "mar",
                   "wagp", "wkhp", "esr"]


def multi_year_extract(spark, base_dir, years: Sequence[int] = range(2017, 2023),
                       columns: Sequence[str] = EXTRACT_COLUMNS, path: str | None = None):
    """Write the current persons of several years to one table at ``path``; returns what each year has.

    A year without persons is reported as missing, and a column that the records lack is left out.
    """
    years = sorted(set(years))
    known = set(spark.read.parquet(table_path(base_dir, "person_records")).columns)
    fixed = ["serialno", "sporder", "year", "state", "puma", "pwgtp"]
    wanted = [*fixed, *[c for c in dict.fromkeys(columns) if c in known and c not in fixed]]
    path = path or scratch_path(spark, "extracts", "persons")
    current_persons(spark, base_dir, wanted).where(F.col("year").isin(years)).select(*wanted).write.parquet(path)
    found = spark.read.parquet(path).groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.sum("pwgtp").alias("w"))
    return spark.createDataFrame([(y,) for y in years], "year int").join(found, "year", "left").select(
        "year", F.when(F.col("n") > 0, "loaded").otherwise("missing").alias("status"),
        F.coalesce("n", F.lit(0)).alias("n_rows"), F.coalesce("w", F.lit(0.0)).alias("population"))


def housing_affordability(spark, base_dir):
    """Home values, incomes and renting of each survey area over the years."""
    return weighted.housing_affordability(
        current_households(spark, base_dir, ["year", "state", "puma", "np", "wgtp", "ten", "valp", "hincp"]))


SNAPSHOT_COLUMNS = ["agep", "sex", "schl", "wagp", "pwgtp"]


def microdata_snapshot(spark, base_dir, root=None, force_refresh=False):
    """People of the latest survey year in its largest state, stored below ``root`` (default: a new
    folder); a later call with the same ``root`` reads the stored rows unless ``force_refresh`` is set."""
    pr = read_table(spark, base_dir, "person_records")
    latest = pr.agg(F.max("year")).first()[0]
    state = pr.where(F.col("year") == latest).groupBy("state").count() \
        .orderBy(F.desc("count"), "state").first()["state"]
    return microdata_extract(spark, base_dir, root or scratch_path(spark, "snapshots"), latest, state, [],
                             SNAPSHOT_COLUMNS, force_refresh)


def validate_person_codes(spark, base_dir, root=None):
    """Write valid person records to ``root``/valid and every wrong value of the others to
    ``root``/quarantine (default: a new folder); returns the wrong values."""
    root = root or scratch_path(spark, "validated", "person_records")
    # kept on the executors' disks until both tables are written, still dealt out by person: neither the second table
    # nor the search for persons without a wrong value shuffles them again
    persons = current_persons(spark, base_dir).persist(StorageLevel.DISK_ONLY)
    try:
        invalid, valid = quality.validate_person_codes(persons, read_table(spark, base_dir, "code_values"))
        invalid.write.parquet(f"{root}/quarantine")
        valid.write.parquet(f"{root}/valid")
    finally:
        persons.unpersist()
    return spark.read.schema(invalid.schema).parquet(f"{root}/quarantine") \
        .select("serialno", "sporder", "year", "variable", "value")


def estimates_stream_upsert(spark, base_dir, root=None, max_files_per_trigger=None):
    """Bring the current estimates below ``root`` up to date with the fetches that have arrived; a later
    call with the same ``root`` takes only new files."""
    def clean(rows):
        return rows.select("geoid", "year", "survey", "variable", null_not_available(F.col("estimate")).alias("estimate"),
                           null_not_available(F.col("moe")).alias("moe"), "fetched_at")
    return stream_upsert(spark, table_path(base_dir, "estimates"), S.ESTIMATE_SCHEMA,
                         root or scratch_path(spark, "streams", "estimates"), S.ESTIMATE_KEY, S.ESTIMATE_ORDER,
                         ["survey", "year"], clean, max_files_per_trigger)


def person_stream_upsert(spark, base_dir, root=None, max_files_per_trigger=None):
    """Bring the current persons below ``root`` up to date with the deliveries that have arrived; a later
    call with the same ``root`` takes only new files."""
    return stream_upsert(spark, table_path(base_dir, "person_records"), S.PERSON_SCHEMA,
                         root or scratch_path(spark, "streams", "person_records"), S.PERSON_KEY, S.PERSON_ORDER,
                         ["year", "state"], lambda rows: rows.select(*PERSON_STREAM_COLUMNS), max_files_per_trigger)


def probe_availability(spark, base_dir, first_year: int = 2009, last_year: int = 2023, survey: str = "acs5"):
    cur = _current_estimates(spark, base_dir).where(F.col("survey") == survey)
    have = cur.groupBy("geoid", "variable").agg(
        F.collect_set(F.when(F.col("estimate").isNotNull(), F.col("year"))).alias("_years"))
    out = have.select("geoid", "variable", "_years",
                      F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    return out.select("geoid", "variable", "year", F.array_contains("_years", F.col("year")).alias("available"))


def recode_unmatched_share(spark, base_dir):
    return quality.recode_defaults(current_persons(spark, base_dir, ["year", "agep", "rac1p", "hisp", "fod1p",
                                                                     "occp", "schl"]))


def missingness_profile(spark, base_dir):
    return quality.missingness_profile(current_persons(spark, base_dir))


def code_frequency(spark, base_dir):
    return quality.code_frequency(current_persons(spark, base_dir, ["year", "pwgtp", *quality.FREQUENCY_VARIABLES]))


def replicate_weight_estimates(spark, base_dir):
    return households.replicate_weight_estimates(
        current_households(spark, base_dir, ["year", "state", "np", "wgtp", "ten", "rep_weights"]))


def decode_person_codes(spark, base_dir):
    return quality.decode_person_codes(current_persons(spark, base_dir, ["year", *quality.DECODED_VARIABLES]),
                                       read_table(spark, base_dir, "code_values"))


def area_places(spark, base_dir):
    return catalog.area_places(read_table(spark, base_dir, "area_catalog"))


def area_boundary_changes(spark, base_dir):
    return catalog.area_boundary_changes(read_table(spark, base_dir, "area_catalog"))


# --- dictionaries ------------------------------------------------------------------------------

def _estimate_variables(spark, base_dir):
    """Every variable of the landed estimates, as the wanted list (id = name, position by name)."""
    from pyspark.sql import Window
    v = read_table(spark, base_dir, "estimates").select(F.col("variable").alias("name")).distinct()
    return v.select(F.col("name").alias("id"), "name",
                    F.row_number().over(Window.orderBy("name")).cast("int").alias("position"))


def _dictionary_years(spark, base_dir):
    # the year list names output columns, so it is needed on the driver (at most a few dozen)
    d = read_table(spark, base_dir, "variable_dictionary")
    return [r["year"] for r in d.select("year").distinct().orderBy("year").collect()]


def wide_codebook(spark, base_dir):
    d = read_table(spark, base_dir, "variable_dictionary")
    return codebook.wide_codebook(d, _estimate_variables(spark, base_dir), _dictionary_years(spark, base_dir))


def column_consistency(spark, base_dir):
    return codebook.column_consistency(read_table(spark, base_dir, "variable_dictionary"))


def missing_variables(spark, base_dir):
    d = read_table(spark, base_dir, "variable_dictionary")
    return codebook.missing_variables(d, _estimate_variables(spark, base_dir), _dictionary_years(spark, base_dir))


SEARCH_TERMS = ["EDUC", "SCHOOL", "DEGREE"]


def keyword_search(spark, base_dir):
    return codebook.keyword_search(read_table(spark, base_dir, "code_values"), SEARCH_TERMS)


def code_values_for_variable(spark, base_dir, var_code: str = "SCHL"):
    cv = read_table(spark, base_dir, "code_values")
    return codebook.code_values_for_variable(cv, var_code, codebook.latest_year_of(cv, var_code))


def label_drift(spark, base_dir):
    return codebook.label_drift(read_table(spark, base_dir, "variable_dictionary"))


def code_label_drift(spark, base_dir):
    return codebook.code_label_drift(read_table(spark, base_dir, "code_values"))

