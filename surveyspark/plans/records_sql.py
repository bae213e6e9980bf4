"""SQL restatements (DuckDB dialect) of the landing, quality and dictionary reports."""

from __future__ import annotations

from ..sources.schemas import PERSON_FIELDS
from .person_sql import CURRENT_PERSONS, FIELD_CASE, GROUP_LABEL

_CURRENT_HOUSEHOLDS = """
curh AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY serialno ORDER BY landed_at DESC, batch_id DESC) AS rn
    FROM household_records) t WHERE rn = 1
)"""

_NA = "(-222222222, -333333333, -555555555, -666666666, -888888888, -999999999)"

_CURRENT_ESTIMATES = f"""
cure AS (
  SELECT geoid, trim(name) AS name, year, survey, variable,
    CASE WHEN estimate IN {_NA} THEN NULL ELSE estimate END AS estimate,
    CASE WHEN moe IN {_NA} THEN NULL ELSE moe END AS moe, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY geoid, year, survey, variable ORDER BY fetched_at DESC) AS rn
        FROM estimates) t WHERE rn = 1
)"""

_PERSON_COLUMNS = ", ".join(n for n, _ in PERSON_FIELDS)

INGEST_PERSON_RECORDS = f"WITH {CURRENT_PERSONS.strip()}\nSELECT {_PERSON_COLUMNS} FROM cur"

INGEST_HOUSEHOLD_RECORDS = f"""WITH {_CURRENT_HOUSEHOLDS.strip()}
SELECT serialno, year, state, puma, wgtp, np, hht, hincp, fincp, ten, valp, veh, noc, npf, rep_weights, landed_at,
  batch_id FROM curh"""

CURRENT_ESTIMATES = f"WITH {_CURRENT_ESTIMATES.strip()}\nSELECT * FROM cure"

ESTIMATES_STREAM_UPSERT = f"""WITH {_CURRENT_ESTIMATES.strip()}
SELECT geoid, year, survey, variable, estimate, moe, fetched_at FROM cure"""

PERSON_STREAM_UPSERT = f"""WITH {CURRENT_PERSONS.strip()}
SELECT serialno, sporder, year, state, puma, pwgtp, agep, wagp, landed_at, batch_id FROM cur"""

PERSON_HOUSEHOLD_MERGE = f"""WITH {CURRENT_PERSONS.strip()}, {_CURRENT_HOUSEHOLDS.strip()}
SELECT p.serialno, p.sporder, p.year, p.state, p.puma, p.pwgtp, p.agep, h.wgtp AS h_wgtp, h.hincp AS h_hincp,
  h.ten AS h_ten, h.valp AS h_valp, h.veh AS h_veh, h.rep_weights AS h_rep_weights
FROM cur p LEFT JOIN curh h ON h.serialno = p.serialno"""

_CHECKED = [n for n, t in PERSON_FIELDS if n not in ("serialno", "sporder", "year", "landed_at", "batch_id")]


def _as_text(name: str, typ) -> str:
    from pyspark.sql import types as T
    if isinstance(typ, T.StringType):
        return name
    return (f"CASE WHEN {name} = floor({name}) THEN CAST(CAST({name} AS BIGINT) AS VARCHAR) "
            f"ELSE CAST({name} AS VARCHAR) END")


def _validate_sql() -> str:
    types = dict(PERSON_FIELDS)
    parts = []
    for c in _CHECKED:
        num = "NULL::DOUBLE" if types[c].typeName() == "string" else f"{c}::DOUBLE"
        parts.append(f"SELECT serialno, sporder, year, '{c.upper()}' AS variable, {_as_text(c, types[c])} AS value, "
                     f"{num} AS num FROM cur WHERE {c} IS NOT NULL")
    long = "\n  UNION ALL\n  ".join(parts)
    return f"""WITH {CURRENT_PERSONS.strip()},
long AS (
  {long}
),
kinds AS (
  SELECT year, var_code, max(CASE WHEN data_type = 'C' THEN 1 ELSE 0 END) AS is_coded,
    max(CASE WHEN data_type = 'N' THEN 1 ELSE 0 END) AS is_numeric,
    min(CASE WHEN data_type = 'N' THEN val_min END) AS vmin, max(CASE WHEN data_type = 'N' THEN val_max END) AS vmax
  FROM code_values GROUP BY ALL
),
codes AS (SELECT DISTINCT year, var_code, code FROM code_values WHERE data_type = 'C')
SELECT l.serialno, l.sporder, l.year, l.variable, l.value
FROM long l JOIN kinds k ON k.year = l.year AND k.var_code = l.variable
LEFT JOIN codes c ON c.year = l.year AND c.var_code = l.variable AND c.code = l.value
WHERE (k.is_coded = 1 AND c.code IS NULL)
   OR (k.is_numeric = 1 AND k.is_coded = 0 AND (coalesce(l.num, TRY_CAST(l.value AS DOUBLE)) < k.vmin
       OR coalesce(l.num, TRY_CAST(l.value AS DOUBLE)) > k.vmax))"""


VALIDATE_PERSON_CODES = _validate_sql()

PROBE_AVAILABILITY = f"""WITH {_CURRENT_ESTIMATES.strip()},
series AS (SELECT DISTINCT geoid, variable FROM cure WHERE survey = 'acs5'),
yrs AS (SELECT range::INTEGER AS year FROM range(2009, 2024))
SELECT s.geoid, s.variable, y.year,
  EXISTS (SELECT 1 FROM cure c WHERE c.geoid = s.geoid AND c.variable = s.variable AND c.year = y.year
          AND c.survey = 'acs5' AND c.estimate IS NOT NULL) AS available
FROM series s CROSS JOIN yrs y"""

_OCC = """CASE substr(occp, 1, 1) WHEN '1' THEN 'Management_Professional' WHEN '2' THEN 'Professional_Services'
  WHEN '3' THEN 'Service_Occupations' WHEN '4' THEN 'Sales_Office_Admin' WHEN '5' THEN 'Production_Transportation'
  ELSE 'Other_Occupations' END"""

RECODE_UNMATCHED_SHARE = f"""WITH {CURRENT_PERSONS.strip()},
a AS (SELECT * FROM cur WHERE agep BETWEEN 25 AND 65),
long AS (
  SELECT year, 'group' AS recode, ({GROUP_LABEL}) = 'Other' AS defaulted FROM a
  UNION ALL SELECT year, 'field', ({FIELD_CASE}) = 'Other_College_Field' FROM a WHERE fod1p IS NOT NULL
  UNION ALL SELECT year, 'occupation', ({_OCC}) = 'Other_Occupations' FROM a WHERE occp IS NOT NULL
  UNION ALL SELECT year, 'education', TRY_CAST(schl AS INTEGER) IS NULL FROM a
)
SELECT year, recode, count(*) AS n, count(*) FILTER (WHERE defaulted) AS defaulted,
  100.0 * count(*) FILTER (WHERE defaulted) / count(*) AS pct_defaulted
FROM long GROUP BY year, recode"""


def _missingness_sql() -> str:
    cols = [n for n, _ in PERSON_FIELDS if n not in ("serialno", "sporder", "year", "landed_at", "batch_id")]
    parts = "\n  UNION ALL\n  ".join(
        f"SELECT year, '{c}' AS column_name, count(*) AS n, count(*) FILTER (WHERE {c} IS NULL) AS nulls "
        f"FROM cur GROUP BY year" for c in cols)
    return f"""WITH {CURRENT_PERSONS.strip()},
m AS (
  {parts}
)
SELECT year, column_name, n, nulls, 100.0 * nulls / n AS pct_null FROM m"""


MISSINGNESS_PROFILE = _missingness_sql()

_FREQ_VARS = ["sex", "rac1p", "hisp", "mar", "esr", "schl", "cit", "ten", "hht", "eng"]

CODE_FREQUENCY = f"""WITH {CURRENT_PERSONS.strip()},
long AS (
  {chr(10).join(("  UNION ALL " if i else "") + f"SELECT year, pwgtp, '{v}' AS variable, {v} AS value FROM cur"
                for i, v in enumerate(_FREQ_VARS))}
),
c AS (SELECT year, variable, value, count(*) AS n, sum(pwgtp) AS weighted_n FROM long GROUP BY ALL),
y AS (SELECT year, count(*) AS rows FROM cur GROUP BY year)
SELECT c.year, c.variable, c.value, c.n, c.weighted_n, 100.0 * c.n / y.rows AS pct FROM c JOIN y USING (year)"""


def _replicate_sql() -> str:
    xs = ",\n    ".join(f"sum(coalesce(rep_weights[{i + 1}]::DOUBLE, wgtp)) AS x{i}" for i in range(80))
    sq = " + ".join(f"(x{i} - estimate) ^ 2" for i in range(80))
    return f"""WITH {_CURRENT_HOUSEHOLDS.strip()},
agg AS (
  SELECT year, state, coalesce(ten, 'Unknown') AS tenure, count(*) AS n_rows, sum(wgtp) AS estimate,
    {xs}
  FROM curh WHERE np > 0 AND wgtp > 0 GROUP BY ALL
)
SELECT year, state, tenure, n_rows, estimate, sqrt(4.0 / 80.0 * ({sq})) AS se,
  1.645 * sqrt(4.0 / 80.0 * ({sq})) AS moe90
FROM agg"""


REPLICATE_WEIGHT_ESTIMATES = _replicate_sql()

_DECODE_VARS = ["sex", "rac1p", "hisp", "mar", "esr", "schl", "cit", "ten"]

DECODE_PERSON_CODES = f"""WITH {CURRENT_PERSONS.strip()},
long AS (
  {chr(10).join(("  UNION ALL " if i else "") + f"SELECT serialno, sporder, year, '{v.upper()}' AS variable, {v} AS code FROM cur WHERE {v} IS NOT NULL"
                for i, v in enumerate(_DECODE_VARS))}
),
lab AS (SELECT year, var_code, code, min(trim(val_label)) AS label FROM code_values WHERE code IS NOT NULL GROUP BY ALL)
SELECT l.serialno, l.sporder, l.year, l.variable, l.code, lab.label
FROM long l LEFT JOIN lab ON lab.year = l.year AND lab.var_code = l.variable AND lab.code = l.code"""

AREA_PLACES = """WITH p AS (
  SELECT vintage, state, puma, trim(area_name) AS area_name, trim(unnest(places)) AS place FROM area_catalog
)
SELECT vintage, state, puma, place, lower(place) AS place_key, min(area_name) AS area_name
FROM p WHERE place IS NOT NULL GROUP BY vintage, state, puma, place"""

AREA_BOUNDARY_CHANGES = """WITH a AS (SELECT * FROM area_catalog WHERE vintage IN (2012, 2022)),
g AS (SELECT state, puma, max(CASE WHEN vintage = 2012 THEN 1 ELSE 0 END) AS o,
        max(CASE WHEN vintage = 2022 THEN 1 ELSE 0 END) AS nw, min(trim(area_name)) AS area_name
      FROM a GROUP BY state, puma)
SELECT state, puma, CASE WHEN o = 1 THEN 'retired' ELSE 'added' END AS change, area_name FROM g WHERE o + nw = 1"""

COLUMN_CONSISTENCY = """WITH y AS (
  SELECT year, max(CASE WHEN label IS NOT NULL THEN 1 ELSE 0 END) AS l,
    max(CASE WHEN concept IS NOT NULL THEN 1 ELSE 0 END) AS c, max(CASE WHEN geography IS NOT NULL THEN 1 ELSE 0 END) AS g
  FROM variable_dictionary GROUP BY year
),
long AS (SELECT year, 'label' AS attribute, l AS present FROM y UNION ALL SELECT year, 'concept', c FROM y
         UNION ALL SELECT year, 'geography', g FROM y)
SELECT attribute, sum(present)::INTEGER AS years_present, min(CASE WHEN present = 1 THEN year END) AS first_year,
  max(CASE WHEN present = 1 THEN year END) AS last_year, count(DISTINCT year)::INTEGER AS years_total
FROM long GROUP BY attribute"""

MISSING_VARIABLES = """WITH w AS (SELECT DISTINCT variable AS name FROM estimates),
y AS (SELECT DISTINCT year FROM variable_dictionary)
SELECT y.year, w.name FROM y CROSS JOIN w
WHERE NOT EXISTS (SELECT 1 FROM variable_dictionary d WHERE d.year = y.year AND d.name = w.name)"""

KEYWORD_SEARCH = """SELECT var_code, var_label, count(DISTINCT year) AS years FROM code_values
WHERE upper(var_code) LIKE '%EDUC%' OR upper(var_label) LIKE '%EDUC%'
   OR upper(var_code) LIKE '%SCHOOL%' OR upper(var_label) LIKE '%SCHOOL%'
   OR upper(var_code) LIKE '%DEGREE%' OR upper(var_label) LIKE '%DEGREE%'
GROUP BY var_code, var_label"""

CODE_VALUES_FOR_VARIABLE = """SELECT code, trim(val_label) AS label, val_min, val_max FROM code_values
WHERE var_code = 'SCHL' AND year = (SELECT max(year) FROM code_values WHERE var_code = 'SCHL')"""

LABEL_DRIFT = """WITH d AS (
  SELECT name, year, trim(label) AS label, lag(year) OVER (PARTITION BY name ORDER BY year) AS previous_year,
    lag(trim(label)) OVER (PARTITION BY name ORDER BY year) AS previous_label
  FROM variable_dictionary
)
SELECT name, year, previous_year, previous_label, label FROM d
WHERE previous_year IS NOT NULL AND label <> previous_label"""

CODE_LABEL_DRIFT = """WITH d AS (
  SELECT var_code, code, year, trim(val_label) AS label,
    lag(year) OVER w AS previous_year, lag(trim(val_label)) OVER w AS previous_label,
    min(year) OVER (PARTITION BY var_code, code) AS first_seen
  FROM code_values WHERE data_type = 'C' WINDOW w AS (PARTITION BY var_code, code ORDER BY year)
)
SELECT var_code, code, year, previous_year, previous_label, label, first_seen FROM d
WHERE previous_year IS NOT NULL AND lower(label) <> lower(previous_label)"""


RECORDS_ORACLES = {
    "ingest_person_records": INGEST_PERSON_RECORDS,
    "ingest_household_records": INGEST_HOUSEHOLD_RECORDS,
    "current_estimates": CURRENT_ESTIMATES,
    "estimates_stream_upsert": ESTIMATES_STREAM_UPSERT,
    "person_stream_upsert": PERSON_STREAM_UPSERT,
    "person_household_merge": PERSON_HOUSEHOLD_MERGE,
    "validate_person_codes": VALIDATE_PERSON_CODES,
    "probe_availability": PROBE_AVAILABILITY,
    "recode_unmatched_share": RECODE_UNMATCHED_SHARE,
    "missingness_profile": MISSINGNESS_PROFILE,
    "code_frequency": CODE_FREQUENCY,
    "replicate_weight_estimates": REPLICATE_WEIGHT_ESTIMATES,
    "decode_person_codes": DECODE_PERSON_CODES,
    "area_places": AREA_PLACES,
    "area_boundary_changes": AREA_BOUNDARY_CHANGES,
    "column_consistency": COLUMN_CONSISTENCY,
    "missing_variables": MISSING_VARIABLES,
    "keyword_search": KEYWORD_SEARCH,
    "code_values_for_variable": CODE_VALUES_FOR_VARIABLE,
    "label_drift": LABEL_DRIFT,
    "code_label_drift": CODE_LABEL_DRIFT,
}
