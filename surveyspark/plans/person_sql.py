"""SQL restatements (DuckDB dialect) of the person reports, over views named after the landed
tables. They state the same results independently of the Spark plans and serve as test oracles.
"""

from __future__ import annotations

CURRENT_PERSONS = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY serialno, sporder ORDER BY landed_at DESC, batch_id DESC) AS rn
    FROM person_records) t WHERE rn = 1
)"""

GROUP_LABEL = """CASE WHEN rac1p = '1' AND hisp = '01' THEN 'White (Non-Hispanic)'
         WHEN rac1p = '2' AND hisp = '01' THEN 'Black (Non-Hispanic)'
         WHEN rac1p = '6' AND hisp = '01' THEN 'Asian (Non-Hispanic)'
         WHEN hisp = '02' THEN 'Hispanic (Any Race)' ELSE 'Other' END"""

ANALYSIS_FRAME_CTES = f"""WITH {CURRENT_PERSONS.strip()},
rec AS (
  SELECT *, {GROUP_LABEL} AS group_label,
    TRY_CAST(schl AS INTEGER) AS edu,
    CASE WHEN np <> 0 THEN hincp / np END AS per_capita_income
  FROM cur
),
elig AS (
  SELECT * EXCLUDE (wkhp_flag),
    wkhp_flag AS full_time
  FROM (
    SELECT *,
      CASE WHEN edu >= 21 THEN 1 ELSE 0 END AS has_bachelors,
      CASE WHEN edu >= 22 THEN 1 ELSE 0 END AS has_graduate,
      CASE WHEN agep > 0 AND agep <= 25 THEN '(0,25]' WHEN agep > 25 AND agep <= 35 THEN '(25,35]'
           WHEN agep > 35 AND agep <= 45 THEN '(35,45]' WHEN agep > 45 AND agep <= 55 THEN '(45,55]'
           WHEN agep > 55 AND agep <= 65 THEN '(55,65]' END AS age_band,
      CASE WHEN mar = '1' THEN 1 WHEN mar IS NOT NULL THEN 0 END AS is_married,
      CASE WHEN mar = '5' THEN 1 WHEN mar IS NOT NULL THEN 0 END AS never_married,
      CASE WHEN wkhp >= 35 THEN 1 WHEN wkhp < 35 THEN 0 END AS wkhp_flag,
      CASE WHEN (hht IN ('1', '2') AND np >= 3) OR (hht IN ('3', '4') AND np >= 2) THEN 1 ELSE 0 END
        AS children_at_home
    FROM rec
    WHERE agep BETWEEN 25 AND 65 AND group_label <> 'Other' AND edu IS NOT NULL
      AND per_capita_income > 0 AND per_capita_income < 500000) e
),
frame AS (
  SELECT *,
    ntile(10) OVER (PARTITION BY year ORDER BY per_capita_income, serialno, sporder) AS income_decile,
    ntile(5) OVER (PARTITION BY year ORDER BY per_capita_income, serialno, sporder) AS income_quintile
  FROM elig
),
cls AS (
  SELECT *, CASE WHEN has_bachelors = 1 AND income_decile >= 7 THEN 'high'
                 WHEN has_bachelors = 0 AND income_decile <= 4 THEN 'low' END AS level
  FROM frame WHERE agep BETWEEN 30 AND 50
),
classified AS (SELECT * FROM cls WHERE level IS NOT NULL)"""

ANALYSIS_FRAME = ANALYSIS_FRAME_CTES + """
SELECT serialno, sporder, year, state, puma, agep, group_label, edu, has_bachelors, has_graduate, age_band,
       is_married, never_married, full_time, children_at_home, per_capita_income, income_decile, income_quintile
FROM frame"""


def ratio_ctes(cells: str, keys: str, prefix: str = "r") -> str:
    """CTEs collapsing a cell table (keys, group_label, level, n, med) into the ratio per key."""
    return f"""
{prefix}_pg AS (
  SELECT {keys}, group_label,
    max(CASE WHEN level = 'high' THEN med END) AS mh, max(CASE WHEN level = 'low' THEN med END) AS ml,
    sum(CASE WHEN level = 'high' THEN n END) AS nh, sum(CASE WHEN level = 'low' THEN n END) AS nl
  FROM {cells} GROUP BY {keys}, group_label
),
{prefix} AS (
  SELECT {keys}, coalesce(sum(nh), 0)::BIGINT AS n_high, coalesce(sum(nl), 0)::BIGINT AS n_low,
    count(mh)::INTEGER AS groups_high, count(mh - ml)::INTEGER AS groups_paired,
    max(mh) - min(mh) AS between_range, avg(mh - ml) AS avg_within_gap
  FROM {prefix}_pg GROUP BY {keys}
)"""


RATIO_EXPR = "CASE WHEN between_range <> 0 AND groups_paired > 0 THEN avg_within_gap / between_range END"

WITHIN_BETWEEN_RATIO = ANALYSIS_FRAME_CTES + """,
cells AS (SELECT year, group_label, level, count(*) AS n, median(per_capita_income) AS med
          FROM classified GROUP BY ALL),""" + ratio_ctes("cells", "year").lstrip(",") + f"""
SELECT year, n_high, n_low, groups_high, groups_paired, between_range, avg_within_gap, {RATIO_EXPR} AS ratio,
  CASE WHEN {RATIO_EXPR} > 2 THEN 'Strong' WHEN {RATIO_EXPR} > 1.5 THEN 'Moderate' ELSE 'Weak' END
    AS pattern_strength
FROM r"""

_THRESHOLD_ROWS = """
thr AS (SELECT * FROM (VALUES ('top40', 7, 4), ('top30', 8, 3), ('top20', 9, 2), ('top10', 10, 1)) t(threshold, h, l)),
trows AS (
  SELECT f.year, f.group_label, f.per_capita_income, t.threshold,
    CASE WHEN f.has_bachelors = 1 AND f.income_decile >= t.h THEN 'high'
         WHEN f.has_bachelors = 0 AND f.income_decile <= t.l THEN 'low' END AS level
  FROM frame f CROSS JOIN thr t WHERE f.agep BETWEEN 30 AND 50
),
tcells AS (
  SELECT year, threshold, group_label, level, count(*) AS n, median(per_capita_income) AS med
  FROM trows WHERE level IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
),"""

_T_RATIO = "CASE WHEN groups_high >= 2 AND between_range <> 0 AND groups_paired > 0 THEN avg_within_gap / between_range END"

THRESHOLD_SWEEP = ANALYSIS_FRAME_CTES + "," + _THRESHOLD_ROWS + ratio_ctes("tcells", "year, threshold", "t").lstrip(",") + f"""
SELECT year, threshold, n_high, between_range, avg_within_gap, {_T_RATIO} AS ratio,
  CASE WHEN {_T_RATIO} IS NULL THEN NULL WHEN {_T_RATIO} > 4 THEN 'Very Strong' WHEN {_T_RATIO} > 2 THEN 'Strong'
       ELSE 'Moderate' END AS pattern_strength
FROM t"""

_SEGMENTS = """
seg AS (
  SELECT year, group_label, per_capita_income,
    CASE WHEN income_quintile IN (1, 2) THEN 'bottom_vs_lower_middle'
         WHEN income_quintile IN (3, 4) THEN 'middle_vs_upper_middle' END AS segment_pair,
    CASE WHEN income_quintile IN (1, 3) THEN 'lower' WHEN income_quintile IN (2, 4) THEN 'upper' END AS side
  FROM frame WHERE agep BETWEEN 30 AND 50 AND income_quintile <= 4
),
scells AS (SELECT year, segment_pair, group_label, side, median(per_capita_income) AS med FROM seg GROUP BY ALL),
spg AS (
  SELECT year, segment_pair, group_label, max(CASE WHEN side = 'lower' THEN med END) AS m_lo,
    max(CASE WHEN side = 'upper' THEN med END) AS m_hi
  FROM scells GROUP BY ALL
),
s AS (
  SELECT year, segment_pair, max(m_lo) - min(m_lo) AS range_lower, max(m_hi) - min(m_hi) AS range_upper,
    avg(m_hi - m_lo) AS avg_within_gap
  FROM spg GROUP BY ALL
),
s2 AS (SELECT *, greatest(range_lower, range_upper) AS denominator FROM s)"""

ADJACENT_SEGMENT_RATIO = ANALYSIS_FRAME_CTES + "," + _SEGMENTS + """
SELECT year, segment_pair, range_lower, range_upper, denominator, avg_within_gap,
  CASE WHEN denominator <> 0 THEN avg_within_gap / denominator END AS ratio
FROM s2"""

_SUBPOP = """
sub AS (
  SELECT year, group_label, level, per_capita_income, 'childless' AS subpopulation FROM classified
  WHERE children_at_home = 0
  UNION ALL
  SELECT year, group_label, level, per_capita_income, 'never_married' FROM classified WHERE never_married = 1
),
pcells AS (
  SELECT year, subpopulation, group_label, level, count(*) AS n, median(per_capita_income) AS med
  FROM sub GROUP BY ALL HAVING count(*) >= 3
),"""

SUBPOPULATION_RATIO = ANALYSIS_FRAME_CTES + "," + _SUBPOP + ratio_ctes("pcells", "year, subpopulation", "p").lstrip(",") + f"""
SELECT year, subpopulation, n_high + n_low AS n, between_range, avg_within_gap, {RATIO_EXPR} AS ratio FROM p"""

ROBUSTNESS_SCOREBOARD = ANALYSIS_FRAME_CTES + "," + _THRESHOLD_ROWS + ratio_ctes("tcells", "year, threshold", "t").lstrip(",") \
    + "," + _SEGMENTS + "," + _SUBPOP + ratio_ctes("pcells", "year, subpopulation", "p").lstrip(",") + f""",
ratios AS (
  SELECT year, threshold AS scenario, {_T_RATIO} AS ratio FROM t WHERE threshold <> 'top40'
  UNION ALL SELECT year, segment_pair, CASE WHEN denominator <> 0 THEN avg_within_gap / denominator END FROM s2
  UNION ALL SELECT year, subpopulation, {RATIO_EXPR} FROM p
),
scen AS (SELECT * FROM (VALUES ('top30'), ('top20'), ('top10'), ('bottom_vs_lower_middle'),
  ('middle_vs_upper_middle'), ('childless'), ('never_married')) v(scenario)),
grid AS (SELECT y.year, scen.scenario FROM (SELECT DISTINCT year FROM frame) y CROSS JOIN scen),
sc AS (SELECT g.year, g.scenario, coalesce(r.ratio, 0.0) AS score FROM grid g
       LEFT JOIN ratios r ON r.year = g.year AND r.scenario = g.scenario)
SELECT year, scenario, score,
  CASE WHEN score > 2 THEN 'Strong' WHEN score > 1.5 THEN 'Moderate' ELSE 'Weak' END AS pattern_strength,
  score > 1.5 AS supports,
  100.0 * avg(CASE WHEN score > 1.5 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY year) AS pct_supporting
FROM sc"""

GROUP_PROFILE = ANALYSIS_FRAME_CTES + """
SELECT year, group_label, count(*) AS n, median(per_capita_income) AS median_income,
  avg(per_capita_income) AS mean_income, 100.0 * avg(has_bachelors) AS pct_bachelors,
  100.0 * avg(has_graduate) AS pct_graduate, 100.0 * avg(is_married) AS pct_married,
  100.0 * avg(full_time) AS pct_full_time, 100.0 * avg(children_at_home) AS pct_children
FROM frame GROUP BY year, group_label"""

LEVEL_BY_GROUP_COUNTS = ANALYSIS_FRAME_CTES + """
SELECT year, group_label, count(*) FILTER (WHERE level = 'high') AS n_high,
  count(*) FILTER (WHERE level = 'low') AS n_low, count(*) AS total,
  100.0 * count(*) FILTER (WHERE level = 'high') / count(*) AS pct_high
FROM classified GROUP BY year, group_label"""

HIGH_ACHIEVER_COMPARISON = ANALYSIS_FRAME_CTES + """,
h AS (
  SELECT year, group_label, count(*) AS n, median(per_capita_income) AS median_income,
    avg(per_capita_income) AS mean_income, 100.0 * avg(has_graduate) AS pct_graduate,
    100.0 * avg(is_married) AS pct_married, 100.0 * avg(full_time) AS pct_full_time,
    100.0 * avg(children_at_home) AS pct_children
  FROM frame WHERE agep BETWEEN 30 AND 50 AND has_bachelors = 1 AND income_decile >= 7
  GROUP BY year, group_label
)
SELECT *, max(median_income) OVER (PARTITION BY year) - min(median_income) OVER (PARTITION BY year)
  AS range_across_groups FROM h"""

INTENSITY_DISTRIBUTION = ANALYSIS_FRAME_CTES + """,
b AS (
  SELECT year, group_label, level,
    CASE WHEN wkhp IS NULL OR wkhp = 0 THEN 'Not_Working' WHEN wkhp < 20 THEN 'Part_Time_Low'
         WHEN wkhp < 35 THEN 'Part_Time_High' WHEN wkhp < 50 THEN 'Full_Time_Standard'
         ELSE 'Full_Time_Intensive' END AS band
  FROM classified
),
c AS (SELECT year, group_label, level, band, count(*) AS n FROM b GROUP BY ALL)
SELECT *, 100.0 * n / sum(n) OVER (PARTITION BY year, group_label, level) AS pct FROM c"""


def _in(lo: int, hi: int) -> str:
    return ", ".join(f"'{c:04d}'" for c in range(lo, hi + 1))


FIELD_CASE = f"""CASE WHEN fod1p IS NULL OR fod1p = '' THEN 'No_College_Degree'
  WHEN fod1p IN ({_in(2100, 2102)}, {_in(2105, 2107)}, '2400', '2401', {_in(2408, 2410)}) THEN 'Engineering_Technology'
  WHEN fod1p IN ({_in(1100, 1106)}) THEN 'Computer_Information_Systems'
  WHEN fod1p IN ({_in(5200, 5208)}) THEN 'Business_Management'
  WHEN fod1p IN ('2300', '2301', {_in(2303, 2310)}) THEN 'Medical_Health_Sciences'
  WHEN fod1p IN ({_in(2200, 2209)}) THEN 'Biological_Physical_Sciences'
  WHEN fod1p IN ({_in(1300, 1303)}, {_in(1501, 1503)}, {_in(1901, 1903)}) THEN 'Liberal_Arts_Humanities'
  WHEN fod1p IN ('1400', '1401', {_in(1403, 1410)}) THEN 'Social_Sciences'
  WHEN fod1p IN ({_in(1200, 1209)}) THEN 'Education_Teaching'
  ELSE 'Other_College_Field' END"""

DEGREE_FIELD_PREMIUM = ANALYSIS_FRAME_CTES + f""",
d AS (SELECT year, group_label, {FIELD_CASE} AS field, per_capita_income FROM frame
      WHERE agep BETWEEN 30 AND 50 AND has_bachelors = 1),
c AS (SELECT year, group_label, field, count(*) AS n, median(per_capita_income) AS median_income
      FROM d GROUP BY ALL HAVING count(*) >= 10),
base AS (SELECT year, group_label, median_income AS baseline FROM c WHERE field = 'Liberal_Arts_Humanities')
SELECT c.year, c.group_label, c.field, c.n, c.median_income, c.median_income - b.baseline AS premium,
  CASE WHEN b.baseline <> 0 THEN 100.0 * (c.median_income - b.baseline) / b.baseline END AS premium_pct
FROM c LEFT JOIN base b ON b.year = c.year AND b.group_label = c.group_label
WHERE c.field <> 'Liberal_Arts_Humanities'"""

STEM_FIELD_SHARE = ANALYSIS_FRAME_CTES + f""",
d AS (SELECT year, group_label, {FIELD_CASE} AS field FROM frame WHERE agep BETWEEN 30 AND 50 AND has_bachelors = 1),
c AS (SELECT year, group_label, field, count(*) AS n FROM d GROUP BY ALL),
p AS (SELECT *, 100.0 * n / sum(n) OVER (PARTITION BY year, group_label) AS pct FROM c)
SELECT *, coalesce(sum(CASE WHEN field IN ('Engineering_Technology', 'Computer_Information_Systems') THEN pct END)
  OVER (PARTITION BY year, group_label), 0.0) AS stem_pct FROM p"""

DISABILITY_RATE_AND_GAP = ANALYSIS_FRAME_CTES + """,
d AS (SELECT *, CASE WHEN dis = '1' THEN 1 ELSE 0 END AS disabled FROM classified)
SELECT year, group_label, level, count(*) AS n, 100.0 * avg(disabled) AS disability_rate,
  median(per_capita_income) FILTER (WHERE disabled = 1) AS median_disabled,
  median(per_capita_income) FILTER (WHERE disabled = 0) AS median_not_disabled,
  median(per_capita_income) FILTER (WHERE disabled = 0) - median(per_capita_income) FILTER (WHERE disabled = 1) AS gap
FROM d GROUP BY year, group_label, level"""

IMMIGRANT_GENERATION_GAP = ANALYSIS_FRAME_CTES + """,
g AS (SELECT *, CASE WHEN cit IN ('1', '2') THEN 'Native_Born' WHEN cit = '4' THEN 'First_Generation_Immigrant'
                     WHEN cit = '5' THEN 'First_Generation_Non_Citizen' ELSE 'Other_Immigration_Status' END AS generation
      FROM classified),
c AS (SELECT year, group_label, generation, count(*) AS total,
        100.0 * avg(CASE WHEN level = 'high' THEN 1.0 ELSE 0.0 END) AS success_rate,
        median(per_capita_income) AS median_income
      FROM g GROUP BY ALL HAVING count(*) >= 20)
SELECT n.year, n.group_label, n.success_rate AS native_rate, i.success_rate AS immigrant_rate,
  n.success_rate - i.success_rate AS rate_gap, n.median_income AS native_median, i.median_income AS immigrant_median,
  n.median_income - i.median_income AS income_gap
FROM c n JOIN c i ON n.year = i.year AND n.group_label = i.group_label
WHERE n.generation = 'Native_Born' AND i.generation = 'First_Generation_Immigrant'"""

LANGUAGE_BAND_MEDIANS = ANALYSIS_FRAME_CTES + """,
b AS (SELECT *, CASE WHEN coalesce(lanx = '2', false) AND (eng IS NULL OR eng = '1') THEN 'High_Assimilation'
                     WHEN NOT coalesce(lanx = '2', false) AND eng IN ('1', '2') THEN 'Medium_Assimilation'
                     WHEN NOT coalesce(lanx = '2', false) AND eng IN ('3', '4') THEN 'Low_Assimilation'
                     ELSE 'Unknown_Assimilation' END AS band FROM frame)
SELECT year, group_label, band, count(*) AS n, median(per_capita_income) AS median_income,
  100.0 * avg(has_bachelors) AS pct_bachelors
FROM b GROUP BY ALL HAVING count(*) >= 10"""

OWNERSHIP_AND_VALUE_BANDS = ANALYSIS_FRAME_CTES + """,
b AS (SELECT *, CASE WHEN ten IN ('1', '2') THEN 1 ELSE 0 END AS owner,
        CASE WHEN valp IS NULL OR valp = 0 THEN 'No_Property_Value' WHEN valp < 150000 THEN 'Low_Value_Property'
             WHEN valp < 300000 THEN 'Medium_Value_Property' WHEN valp < 500000 THEN 'High_Value_Property'
             ELSE 'Very_High_Value_Property' END AS value_band FROM classified),
c AS (SELECT year, group_label, level, value_band, count(*) AS n, sum(owner) AS owners FROM b GROUP BY ALL)
SELECT year, group_label, level, value_band, n, 100.0 * n / sum(n) OVER w AS pct,
  100.0 * sum(owners) OVER w / sum(n) OVER w AS ownership_rate
FROM c WINDOW w AS (PARTITION BY year, group_label, level)"""

_OCCUPATION = """CASE substr(occp, 1, 1) WHEN '1' THEN 'Management_Professional' WHEN '2' THEN 'Professional_Services'
  WHEN '3' THEN 'Service_Occupations' WHEN '4' THEN 'Sales_Office_Admin' WHEN '5' THEN 'Production_Transportation'
  ELSE 'Other_Occupations' END"""

SAME_OCCUPATION_RANGE = ANALYSIS_FRAME_CTES + f""",
o AS (SELECT *, {_OCCUPATION} AS occupation FROM frame
      WHERE agep BETWEEN 30 AND 50 AND wagp > 0 AND wkhp >= 35 AND never_married = 1),
c AS (SELECT year, occupation, group_label, count(*) AS n, median(per_capita_income) AS mi, median(wagp) AS mw,
        avg(wkhp) AS mh FROM o GROUP BY ALL HAVING count(*) >= 5)
SELECT year, occupation, count(*)::INTEGER AS groups, max(mi) - min(mi) AS income_range,
  max(mw) - min(mw) AS wage_range, max(mh) - min(mh) AS hours_range, max(mi) - min(mi) > 15000 AS large_gap
FROM c GROUP BY year, occupation HAVING count(*) >= 2"""

INDICATOR_PROFILE = ANALYSIS_FRAME_CTES + """
SELECT year, group_label, count(*) AS n,
  100.0 * avg(CASE WHEN has_bachelors = 1 THEN 1.0 WHEN has_bachelors IS NOT NULL THEN 0.0 END) AS pct_bachelors,
  100.0 * avg(CASE WHEN has_graduate = 1 THEN 1.0 WHEN has_graduate IS NOT NULL THEN 0.0 END) AS pct_graduate,
  100.0 * avg(CASE WHEN is_married = 1 THEN 1.0 WHEN is_married IS NOT NULL THEN 0.0 END) AS pct_married,
  100.0 * avg(CASE WHEN never_married = 1 THEN 1.0 WHEN never_married IS NOT NULL THEN 0.0 END) AS pct_never_married,
  100.0 * avg(CASE WHEN full_time = 1 THEN 1.0 WHEN full_time IS NOT NULL THEN 0.0 END) AS pct_full_time,
  100.0 * avg(CASE WHEN children_at_home = 1 THEN 1.0 WHEN children_at_home IS NOT NULL THEN 0.0 END) AS pct_children,
  100.0 * avg(CASE WHEN is_married = 1 AND children_at_home = 1 THEN 1.0
                   WHEN is_married IS NOT NULL AND children_at_home IS NOT NULL THEN 0.0
                   WHEN is_married = 0 OR children_at_home = 0 THEN 0.0 END) AS pct_married_children,
  100.0 * avg(CASE WHEN has_bachelors = 1 AND is_married = 1 THEN 1.0
                   WHEN has_bachelors IS NOT NULL AND is_married IS NOT NULL THEN 0.0
                   WHEN has_bachelors = 0 OR is_married = 0 THEN 0.0 END) AS pct_degree_married,
  100.0 * avg(CASE WHEN income_quintile = 5 THEN 1.0 ELSE 0.0 END) AS pct_top_quintile
FROM frame GROUP BY year, group_label"""

CELLS_BY_FAMILY_STRUCTURE = ANALYSIS_FRAME_CTES + """
SELECT year, group_label, is_married, children_at_home, count(*) AS n, median(per_capita_income) AS median_income,
  100.0 * avg(has_bachelors) AS pct_bachelors
FROM frame GROUP BY ALL HAVING count(*) >= 100"""

FRAME_SUMMARY = ANALYSIS_FRAME_CTES + """
SELECT year, count(*) AS n, min(agep) AS min_age, max(agep) AS max_age, min(per_capita_income) AS min_income,
  max(per_capita_income) AS max_income, count(DISTINCT group_label) AS groups,
  count(DISTINCT (state, puma)) AS areas
FROM frame GROUP BY year"""

SAMPLE_ADEQUACY = ANALYSIS_FRAME_CTES + """,
c AS (SELECT year, group_label, level, count(*) AS n FROM classified GROUP BY ALL)
SELECT *, CASE WHEN n >= 50 THEN 'Excellent - Large sample size' WHEN n >= 30 THEN 'Good - Adequate sample size'
               WHEN n >= 15 THEN 'Fair - Minimum acceptable size' ELSE 'Poor - Small sample size' END AS adequacy
FROM c"""

COMPARE_OUTCOME_METRICS = ANALYSIS_FRAME_CTES + """,
e AS (SELECT *, CASE WHEN wagp > 0 THEN wagp ELSE 0.0 END AS earnings FROM frame),
e2 AS (SELECT *, ntile(10) OVER (PARTITION BY year ORDER BY earnings, serialno, sporder) AS earn_decile FROM e),
m AS (
  SELECT year, agep, group_label, has_bachelors, income_decile AS dec, per_capita_income AS y, 'per_capita' AS metric FROM e2
  UNION ALL
  SELECT year, agep, group_label, has_bachelors, earn_decile, earnings, 'individual' FROM e2
),
mc AS (SELECT *, CASE WHEN has_bachelors = 1 AND dec >= 7 THEN 'high' WHEN has_bachelors = 0 AND dec <= 4 THEN 'low' END
         AS level FROM m WHERE agep BETWEEN 30 AND 50),
cells AS (SELECT year, metric, group_label, level, count(*) AS n, median(y) AS med FROM mc WHERE level IS NOT NULL
          GROUP BY ALL),""" + ratio_ctes("cells", "year, metric").lstrip(",") + f"""
SELECT year, metric, between_range, avg_within_gap, {RATIO_EXPR} AS ratio FROM r"""

_STRATA = """
strat AS (
  SELECT c.year, c.group_label, c.level, c.per_capita_income, 'generation' AS stratifier,
    CASE WHEN c.year - c.agep >= 1997 THEN 'Gen_Z_1997_Plus' WHEN c.year - c.agep >= 1981 THEN 'Millennials_1981_1996'
         WHEN c.year - c.agep >= 1965 THEN 'Gen_X_1965_1980' WHEN c.year - c.agep >= 1946 THEN 'Boomers_1946_1964'
         ELSE 'Silent_Generation_Pre_1946' END AS stratum, 15 AS min_cell
  FROM classified c
  UNION ALL
  SELECT c.year, c.group_label, c.level, c.per_capita_income, 'area_type',
    coalesce(trim(a.area_type), 'Other_Geographic_Area'), 10
  FROM classified c LEFT JOIN (SELECT state, puma, area_type FROM area_catalog WHERE vintage = 2012) a
    ON a.state = c.state AND a.puma = c.puma
  UNION ALL
  SELECT year, group_label, level, per_capita_income, 'education_pathway',
    CASE WHEN edu = 21 THEN 'Bachelors_Degree_Standard' WHEN edu >= 22 THEN 'Graduate_Professional_Degree'
         ELSE 'Other' END, 10
  FROM classified
),
stcells AS (
  SELECT year, stratifier, stratum, group_label, level, count(*) AS n, median(per_capita_income) AS med
  FROM strat GROUP BY year, stratifier, stratum, group_label, level HAVING count(*) >= min(min_cell)
),""" + ratio_ctes("stcells", "year, stratifier, stratum", "st").lstrip(",") + f""",
strat_ratio AS (
  SELECT year, stratifier, stratum, groups_high AS groups_present, between_range, avg_within_gap,
    {RATIO_EXPR} AS ratio
  FROM st WHERE groups_high >= 3
)"""

STRATIFIED_RATIO = ANALYSIS_FRAME_CTES + "," + _STRATA + """
SELECT *, CASE WHEN ratio > 3 THEN 'Very Strong' WHEN ratio > 2 THEN 'Strong' WHEN ratio > 1.5 THEN 'Moderate'
               ELSE 'Weak' END AS band
FROM strat_ratio"""

STRATUM_VERDICT = ANALYSIS_FRAME_CTES + "," + _STRATA + """
SELECT year, stratifier, count(*)::INTEGER AS strata, count(*) FILTER (WHERE ratio > 1.5)::INTEGER AS consistent,
  100.0 * count(*) FILTER (WHERE ratio > 1.5) / count(*) AS pct_consistent,
  coalesce(string_agg(stratum, ', ' ORDER BY stratum) FILTER (WHERE ratio > 1.5), '') AS consistent_list
FROM strat_ratio GROUP BY year, stratifier"""

TRIM_SWEEP = ANALYSIS_FRAME_CTES + """,
bounds AS (
  SELECT year, 100 AS keep_pct, quantile_cont(per_capita_income, 0.0) AS lo,
    quantile_cont(per_capita_income, 1.0) AS hi FROM frame GROUP BY year
  UNION ALL
  SELECT year, 99 AS keep_pct, quantile_cont(per_capita_income, 0.005) AS lo,
    quantile_cont(per_capita_income, 0.995) AS hi FROM frame GROUP BY year
  UNION ALL
  SELECT year, 95 AS keep_pct, quantile_cont(per_capita_income, 0.025) AS lo,
    quantile_cont(per_capita_income, 0.975) AS hi FROM frame GROUP BY year
  UNION ALL
  SELECT year, 90 AS keep_pct, quantile_cont(per_capita_income, 0.05) AS lo,
    quantile_cont(per_capita_income, 0.95) AS hi FROM frame GROUP BY year
),
kept AS (
  SELECT f.*, b.keep_pct FROM frame f JOIN bounds b ON b.year = f.year
  WHERE f.per_capita_income >= b.lo AND f.per_capita_income <= b.hi
),
kd AS (SELECT * EXCLUDE (income_decile),
         ntile(10) OVER (PARTITION BY year, keep_pct ORDER BY per_capita_income, serialno, sporder) AS income_decile
       FROM kept),
kc AS (SELECT *, CASE WHEN has_bachelors = 1 AND income_decile >= 7 THEN 'high'
                      WHEN has_bachelors = 0 AND income_decile <= 4 THEN 'low' END AS level
       FROM kd WHERE agep BETWEEN 30 AND 50),
cells AS (SELECT year, keep_pct, group_label, level, count(*) AS n, median(per_capita_income) AS med
          FROM kc WHERE level IS NOT NULL GROUP BY ALL),""" + ratio_ctes("cells", "year, keep_pct").lstrip(",") + f""",
nk AS (SELECT year, keep_pct, count(*) AS n_kept FROM kept GROUP BY ALL)
SELECT b.year, b.keep_pct, b.lo, b.hi, coalesce(nk.n_kept, 0) AS n_kept, r.between_range, r.avg_within_gap,
  CASE WHEN r.between_range <> 0 AND r.groups_paired > 0 THEN r.avg_within_gap / r.between_range END AS ratio
FROM bounds b LEFT JOIN nk USING (year, keep_pct) LEFT JOIN r USING (year, keep_pct)"""

SECTOR_ADJUSTED_RATIO = ANALYSIS_FRAME_CTES + """,
s AS (SELECT *, CASE WHEN indp IS NULL THEN 'None' ELSE substr(indp, 1, 1) END AS sector FROM frame),
ov AS (SELECT year, median(per_capita_income) AS overall_median FROM s GROUP BY year),
sm AS (SELECT year, sector, median(per_capita_income) AS sector_median FROM s GROUP BY ALL),
a AS (SELECT s.*, s.per_capita_income - (sm.sector_median - ov.overall_median) AS adjusted
      FROM s JOIN ov USING (year) JOIN sm USING (year, sector)),
ad AS (SELECT *, ntile(10) OVER (PARTITION BY year ORDER BY adjusted, serialno, sporder) AS adj_decile FROM a),
ac AS (SELECT *, CASE WHEN has_bachelors = 1 AND adj_decile >= 7 THEN 'high'
                      WHEN has_bachelors = 0 AND adj_decile <= 4 THEN 'low' END AS lvl
       FROM ad WHERE agep BETWEEN 30 AND 50),
cells AS (SELECT year, group_label, lvl AS level, count(*) AS n, median(adjusted) AS med FROM ac
          WHERE lvl IS NOT NULL GROUP BY ALL),""" + ratio_ctes("cells", "year").lstrip(",") + f"""
SELECT ov.year, ov.overall_median, r.between_range, r.avg_within_gap,
  CASE WHEN r.between_range <> 0 AND r.groups_paired > 0 THEN r.avg_within_gap / r.between_range END AS ratio
FROM ov LEFT JOIN r USING (year)"""

RATIO_PER_SECTOR = ANALYSIS_FRAME_CTES + """,
s AS (SELECT *, substr(indp, 1, 1) AS sector, count(*) OVER (PARTITION BY year, substr(indp, 1, 1)) AS n_sector
      FROM frame WHERE indp IS NOT NULL),
sd AS (SELECT *, ntile(10) OVER (PARTITION BY year, sector ORDER BY per_capita_income, serialno, sporder) AS sdec
       FROM s WHERE n_sector >= 100),
sc AS (SELECT *, CASE WHEN has_bachelors = 1 AND sdec >= 7 THEN 'high' WHEN has_bachelors = 0 AND sdec <= 4 THEN 'low'
                 END AS lvl FROM sd WHERE agep BETWEEN 30 AND 50),
cells AS (SELECT year, sector, group_label, lvl AS level, count(*) AS n, median(per_capita_income) AS med
          FROM sc WHERE lvl IS NOT NULL GROUP BY ALL),""" + ratio_ctes("cells", "year, sector").lstrip(",") + f""",
sizes AS (SELECT year, sector, count(*) AS n FROM sd GROUP BY ALL)
SELECT z.year, z.sector, z.n, r.between_range, r.avg_within_gap,
  CASE WHEN r.between_range <> 0 AND r.groups_paired > 0 THEN r.avg_within_gap / r.between_range END AS ratio
FROM sizes z LEFT JOIN r USING (year, sector)"""

COMPLIANCE_CTES = f"""WITH {CURRENT_PERSONS.strip()},
parsed AS (
  SELECT *, TRY_CAST(schl AS INTEGER) AS schl_i, TRY_CAST(msp AS INTEGER) AS msp_i, TRY_CAST(fer AS INTEGER) AS fer_i,
    TRY_CAST(esr AS INTEGER) AS esr_i FROM cur
),
comp AS (
  SELECT *,
    CASE WHEN schl_i >= 16 THEN 1.0 WHEN schl_i < 16 THEN 0.0 END::DOUBLE AS hs,
    CASE WHEN msp_i = 1 THEN 1.0 WHEN msp_i IS NOT NULL AND msp_i <> 1 AND fer_i > 0 THEN 0.0 END::DOUBLE
      AS marriage_first,
    CASE WHEN esr_i = 1 AND wkhp >= 35 THEN 1.0 WHEN esr_i = 1 AND wkhp < 35 THEN 0.5
         WHEN esr_i IS NOT NULL AND esr_i <> 1 THEN 0.0 END::DOUBLE AS employed
  FROM parsed
),
scored AS (
  SELECT *, hs + marriage_first + employed AS total,
    CASE WHEN hs + marriage_first + employed >= 2.5 THEN 'High Compliance (2.5-3.0)'
         WHEN hs + marriage_first + employed >= 1.5 THEN 'Moderate Compliance (1.5-2.4)'
         WHEN hs + marriage_first + employed >= 0.5 THEN 'Low Compliance (0.5-1.4)'
         WHEN hs + marriage_first + employed >= 0 THEN 'Minimal Compliance (0-0.4)'
         ELSE 'Insufficient Data' END AS category
  FROM comp
),
adults AS (
  SELECT *, {GROUP_LABEL} AS group_label,
    CASE WHEN povpip IS NULL THEN 'Unknown' WHEN povpip < 100 THEN 'Below_100' WHEN povpip < 200 THEN 'From_100_to_199'
         WHEN povpip < 400 THEN 'From_200_to_399' ELSE '400_Plus' END AS poverty_band
  FROM scored WHERE agep BETWEEN 25 AND 65
)"""

COMPLIANCE_SCORE = COMPLIANCE_CTES + """
SELECT serialno, sporder, year, hs, marriage_first, employed, total, category FROM scored"""

COMPLIANCE_BY_DEMOGRAPHICS = COMPLIANCE_CTES + """
SELECT year, group_label, poverty_band, count(*) AS n, count(total) AS scored, median(total) AS median_total,
  100.0 * count(*) FILTER (WHERE category LIKE 'High%') / count(*) AS pct_high
FROM adults GROUP BY ALL HAVING count(*) >= 30"""

COMPOSITE_SUCCESS = COMPLIANCE_CTES + """,
c AS (
  SELECT year, group_label, poverty_band, count(*) AS n, median(pincp) AS median_income,
    quantile_cont(pincp, 0.75) AS p75_income,
    100.0 * avg(CASE WHEN schl_i >= 21 THEN 1.0 ELSE 0.0 END) AS pct_bachelor,
    100.0 * avg(CASE WHEN ten IN ('1', '2') THEN 1.0 ELSE 0.0 END) AS pct_homeowner
  FROM adults WHERE category = 'High Compliance (2.5-3.0)' GROUP BY ALL
)
SELECT *, 0.4 * pct_bachelor + 0.3 * pct_homeowner + CASE WHEN median_income > 50000 THEN 30.0 ELSE 0.0 END
  AS composite FROM c"""

EFFECT_SIZES = ANALYSIS_FRAME_CTES + """,
hg AS (SELECT year, group_label, count(*) AS n_g, avg(per_capita_income) AS mean_g FROM classified
       WHERE level = 'high' GROUP BY ALL),
hy AS (SELECT year, sum(n_g * mean_g) / sum(n_g) AS mean FROM hg GROUP BY year),
ssb AS (SELECT hg.year, sum(n_g * (mean_g - hy.mean) ^ 2) AS ss_between FROM hg JOIN hy USING (year) GROUP BY hg.year),
ssw AS (SELECT c.year, sum((c.per_capita_income - hg.mean_g) ^ 2) AS ss_within FROM classified c
        JOIN hg ON hg.year = c.year AND hg.group_label = c.group_label WHERE c.level = 'high' GROUP BY c.year),
eta AS (SELECT year, ss_between / (ss_between + ss_within) AS eta_squared FROM ssb JOIN ssw USING (year)),
g AS (
  SELECT year, group_label, count(*) FILTER (WHERE level = 'high') AS n_high, count(*) FILTER (WHERE level = 'low') AS n_low,
    avg(per_capita_income) FILTER (WHERE level = 'high') AS m_h, avg(per_capita_income) FILTER (WHERE level = 'low') AS m_l,
    var_samp(per_capita_income) FILTER (WHERE level = 'high') AS v_h,
    var_samp(per_capita_income) FILTER (WHERE level = 'low') AS v_l
  FROM classified GROUP BY ALL HAVING count(*) FILTER (WHERE level = 'high') >= 2 AND count(*) FILTER (WHERE level = 'low') >= 2
),
d AS (SELECT *, sqrt(((n_high - 1) * v_h + (n_low - 1) * v_l) / (n_high + n_low - 2)) AS pooled FROM g)
SELECT d.year, d.group_label, d.n_high, d.n_low, CASE WHEN pooled > 0 THEN (m_h - m_l) / pooled END AS cohen_d,
  eta.eta_squared
FROM d LEFT JOIN eta USING (year)"""

WEIGHTED_TREND_CELLS = ANALYSIS_FRAME_CTES + """
SELECT year, group_label, income_quintile, children_at_home, is_married,
  sum(has_bachelors * pwgtp) / sum(CASE WHEN has_bachelors IS NOT NULL THEN pwgtp END) AS college_rate,
  sum(has_graduate * pwgtp) / sum(CASE WHEN has_graduate IS NOT NULL THEN pwgtp END) AS graduate_rate,
  sum(pwgtp) AS n_weighted, count(*) AS n_rows
FROM frame WHERE agep BETWEEN 30 AND 40
GROUP BY ALL HAVING sum(pwgtp) >= 30"""

NAMED_GROUP_GAPS = ANALYSIS_FRAME_CTES + """,
rt AS (SELECT year, income_quintile, group_label, sum(has_bachelors * pwgtp) / sum(pwgtp) AS rate
       FROM frame WHERE agep BETWEEN 30 AND 40 GROUP BY ALL),
pairs AS (SELECT * FROM (VALUES ('white_minus_black', 'White (Non-Hispanic)', 'Black (Non-Hispanic)'),
  ('white_minus_hispanic', 'White (Non-Hispanic)', 'Hispanic (Any Race)'),
  ('asian_minus_white', 'Asian (Non-Hispanic)', 'White (Non-Hispanic)')) v(pair, g1, g2))
SELECT a.year, a.income_quintile, p.pair, a.rate - b.rate AS gap
FROM pairs p JOIN rt a ON a.group_label = p.g1
JOIN rt b ON b.group_label = p.g2 AND b.year = a.year AND b.income_quintile = a.income_quintile"""

_SECTOR_ADJUSTED_ROWS = """
s AS (SELECT *, CASE WHEN indp IS NULL THEN 'None' ELSE substr(indp, 1, 1) END AS sector FROM frame),
ov AS (SELECT year, median(per_capita_income) AS overall_median FROM s GROUP BY year),
sm AS (SELECT year, sector, median(per_capita_income) AS sector_median FROM s GROUP BY ALL),
a AS (SELECT s.*, s.per_capita_income - (sm.sector_median - ov.overall_median) AS adjusted
      FROM s JOIN ov USING (year) JOIN sm USING (year, sector)),
ad AS (SELECT *, ntile(10) OVER (PARTITION BY year ORDER BY adjusted, serialno, sporder) AS adj_decile FROM a),
ac AS (SELECT *, CASE WHEN has_bachelors = 1 AND adj_decile >= 7 THEN 'high'
                      WHEN has_bachelors = 0 AND adj_decile <= 4 THEN 'low' END AS lvl
       FROM ad WHERE agep BETWEEN 30 AND 50)"""

ADJUSTMENT_BEFORE_AFTER = ANALYSIS_FRAME_CTES + "," + _SECTOR_ADJUSTED_ROWS + """,
ba_cells AS (
  SELECT year, 'Original' AS analysis_type, group_label, level, count(*) AS n, median(per_capita_income) AS med
  FROM classified GROUP BY ALL
  UNION ALL
  SELECT year, 'Industry-Adjusted', group_label, lvl, count(*), median(adjusted) FROM ac
  WHERE lvl IS NOT NULL GROUP BY ALL
),""" + ratio_ctes("ba_cells", "year, analysis_type", "ba").lstrip(",") + f"""
SELECT p.year, p.analysis_type, p.group_label, p.mh AS high_median, p.ml AS low_median, p.mh - p.ml AS within_gap,
  ba.between_range, ba.avg_within_gap, {RATIO_EXPR.replace("between_range", "ba.between_range").replace(
      "groups_paired", "ba.groups_paired").replace("avg_within_gap", "ba.avg_within_gap")} AS ratio
FROM ba_pg p JOIN ba USING (year, analysis_type)"""

SELECTION_STRATA_RATIO = ANALYSIS_FRAME_CTES + """,
srows AS (
  SELECT year, group_label, level, per_capita_income, 'entry_decade' AS stratifier,
    CASE WHEN yoep IS NULL OR coalesce(cit IN ('1', '2', '3'), false) THEN 'native'
         ELSE CAST(CAST(floor(yoep / 10) * 10 AS INT) AS VARCHAR) || 's' END AS stratum
  FROM classified
  UNION ALL
  SELECT year, group_label, level, per_capita_income, 'wealth',
    CAST(CAST(ten IN ('1', '2') AS INT) + coalesce(CAST(veh >= 2 AS INT), 0) AS VARCHAR) || ' of 2'
  FROM classified WHERE ten IS NOT NULL
  UNION ALL
  SELECT year, group_label, level, per_capita_income, 'weekly_hours',
    CASE WHEN wkhp >= 35 THEN '35+' WHEN wkhp >= 20 THEN '20-34' WHEN wkhp >= 1 THEN '1-19' ELSE 'none' END
  FROM classified
),
scells AS (
  SELECT year, stratifier, stratum, group_label, level, count(*) AS n, median(per_capita_income) AS med
  FROM srows GROUP BY ALL HAVING count(*) >= 10
),""" + ratio_ctes("scells", "year, stratifier, stratum", "sr").lstrip(",") + f"""
SELECT year, stratifier, stratum, groups_high AS groups_present, n_high, n_low, between_range, avg_within_gap,
  {RATIO_EXPR} AS ratio,
  CASE WHEN {RATIO_EXPR} > 3 THEN 'Very Strong' WHEN {RATIO_EXPR} > 2 THEN 'Strong'
       WHEN {RATIO_EXPR} > 1.5 THEN 'Moderate' ELSE 'Weak' END AS band
FROM sr WHERE groups_high >= 3"""

PERSON_ORACLES = {
    "analysis_frame": ANALYSIS_FRAME,
    "within_between_ratio": WITHIN_BETWEEN_RATIO,
    "threshold_sweep": THRESHOLD_SWEEP,
    "adjacent_segment_ratio": ADJACENT_SEGMENT_RATIO,
    "subpopulation_ratio": SUBPOPULATION_RATIO,
    "robustness_scoreboard": ROBUSTNESS_SCOREBOARD,
    "group_profile": GROUP_PROFILE,
    "level_by_group_counts": LEVEL_BY_GROUP_COUNTS,
    "high_achiever_comparison": HIGH_ACHIEVER_COMPARISON,
    "intensity_distribution": INTENSITY_DISTRIBUTION,
    "degree_field_premium": DEGREE_FIELD_PREMIUM,
    "stem_field_share": STEM_FIELD_SHARE,
    "disability_rate_and_gap": DISABILITY_RATE_AND_GAP,
    "immigrant_generation_gap": IMMIGRANT_GENERATION_GAP,
    "language_band_medians": LANGUAGE_BAND_MEDIANS,
    "ownership_and_value_bands": OWNERSHIP_AND_VALUE_BANDS,
    "same_occupation_range": SAME_OCCUPATION_RANGE,
    "indicator_profile": INDICATOR_PROFILE,
    "cells_by_family_structure": CELLS_BY_FAMILY_STRUCTURE,
    "frame_summary": FRAME_SUMMARY,
    "sample_adequacy": SAMPLE_ADEQUACY,
    "compare_outcome_metrics": COMPARE_OUTCOME_METRICS,
    "stratified_ratio": STRATIFIED_RATIO,
    "stratum_verdict": STRATUM_VERDICT,
    "trim_sweep": TRIM_SWEEP,
    "sector_adjusted_ratio": SECTOR_ADJUSTED_RATIO,
    "ratio_per_sector": RATIO_PER_SECTOR,
    "compliance_score": COMPLIANCE_SCORE,
    "compliance_by_demographics": COMPLIANCE_BY_DEMOGRAPHICS,
    "composite_success": COMPOSITE_SUCCESS,
    "effect_sizes": EFFECT_SIZES,
    "weighted_trend_cells": WEIGHTED_TREND_CELLS,
    "named_group_gaps": NAMED_GROUP_GAPS,
    "adjustment_before_after": ADJUSTMENT_BEFORE_AFTER,
    "selection_strata_ratio": SELECTION_STRATA_RATIO,
}
