"""Declared schemas of the landed tables. Nothing is inferred: codes stay strings (leading zeros
matter), measures are doubles, landing metadata keeps its types."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# person columns in landed order: (name, type)
PERSON_FIELDS = [
    ("serialno", S), ("sporder", S), ("year", I), ("state", S), ("puma", S), ("pwgtp", D),
    ("agep", D), ("sex", S), ("rac1p", S), ("hisp", S), ("mar", S), ("esr", S), ("schl", S),
    ("sch", S), ("wkhp", D), ("wkw", S), ("wagp", D), ("semp", D), ("pincp", D), ("povpip", D),
    ("cow", S), ("occp", S), ("indp", S), ("fod1p", S), ("fod2p", S), ("dis", S), ("ddrs", S),
    ("cit", S), ("nativity", S), ("yoep", D), ("lanx", S), ("eng", S), ("msp", S), ("fer", S),
    ("anc", S), ("hincp", D), ("np", D), ("hht", S), ("ten", S), ("valp", D), ("veh", D),
    ("noc", D), ("npf", D), ("wgtp", D), ("landed_at", TS), ("batch_id", L),
]
PERSON_SCHEMA = _struct(PERSON_FIELDS)

HOUSEHOLD_FIELDS = [
    ("serialno", S), ("year", I), ("state", S), ("puma", S), ("wgtp", D), ("np", D), ("hht", S),
    ("hincp", D), ("fincp", D), ("ten", S), ("valp", D), ("veh", D), ("noc", D), ("npf", D),
    ("rep_weights", T.ArrayType(I, True)), ("landed_at", TS), ("batch_id", L),
]
HOUSEHOLD_SCHEMA = _struct(HOUSEHOLD_FIELDS)

ESTIMATE_FIELDS = [
    ("geoid", S), ("name", S), ("year", I), ("survey", S), ("variable", S), ("estimate", D),
    ("moe", D), ("fetched_at", TS),
]
ESTIMATE_SCHEMA = _struct(ESTIMATE_FIELDS)

VARIABLE_DICTIONARY_SCHEMA = _struct([
    ("year", I), ("name", S), ("label", S), ("concept", S), ("geography", S)])

CODE_VALUES_SCHEMA = _struct([
    ("year", I), ("var_code", S), ("var_label", S), ("data_type", S), ("code", S),
    ("val_min", D), ("val_max", D), ("val_label", S)])

AREA_CATALOG_SCHEMA = _struct([
    ("state", S), ("puma", S), ("area_name", S), ("area_type", S),
    ("places", T.ArrayType(S, True)), ("vintage", I)])

JOB_SCHEMA = _struct([
    ("worker_id", L), ("employer_id", L), ("year", I), ("quarter", I), ("home_state", S), ("home_puma", S),
    ("work_state", S), ("work_puma", S), ("industry", S), ("age_band", S), ("education", S), ("earnings", D),
    ("landed_at", TS), ("batch_id", L)])

SCHEMAS = {
    "person_records": PERSON_SCHEMA,
    "household_records": HOUSEHOLD_SCHEMA,
    "estimates": ESTIMATE_SCHEMA,
    "variable_dictionary": VARIABLE_DICTIONARY_SCHEMA,
    "code_values": CODE_VALUES_SCHEMA,
    "area_catalog": AREA_CATALOG_SCHEMA,
    "job_records": JOB_SCHEMA,
}

# (key columns, ordering that picks the current landing) per landed table
PERSON_KEY = ("serialno", "sporder")
PERSON_ORDER = ("landed_at", "batch_id")
HOUSEHOLD_KEY = ("serialno",)
HOUSEHOLD_ORDER = ("landed_at", "batch_id")
ESTIMATE_KEY = ("geoid", "year", "survey", "variable")
ESTIMATE_ORDER = ("fetched_at",)
JOB_KEY = ("worker_id", "employer_id", "year", "quarter")
JOB_ORDER = ("landed_at", "batch_id")
