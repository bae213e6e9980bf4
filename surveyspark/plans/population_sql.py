"""SQL restatements (DuckDB dialect) of the weighted, occupation and export reports."""

from __future__ import annotations

from .longitudinal_sql import SERIES_CTES
from .person_sql import ANALYSIS_FRAME_CTES, CURRENT_PERSONS, GROUP_LABEL
from .records_sql import _CURRENT_HOUSEHOLDS


def weighted_median(source: str, keys: str, value: str, weight: str) -> str:
    """Query for (keys, med): the value that half of the weight lies below."""
    return f"""SELECT {keys}, (min(v) FILTER (WHERE 2 * c >= t) + min(v) FILTER (WHERE 2 * c > t)) / 2 AS med
  FROM (SELECT {keys}, {value} AS v, sum({weight}) OVER (PARTITION BY {keys} ORDER BY {value}) AS c,
          sum({weight}) OVER (PARTITION BY {keys}) AS t FROM {source} WHERE {value} IS NOT NULL) x
  GROUP BY {keys}"""


def _rate(flag: str) -> str:
    return f"100 * sum({flag} * pwgtp) / sum(pwgtp) FILTER (WHERE {flag} IS NOT NULL)"


WEIGHTED_GROUP_RATES = f"""{ANALYSIS_FRAME_CTES},
rows_ AS (SELECT * FROM frame WHERE pwgtp > 0),
med AS ({weighted_median("rows_", "year, group_label", "per_capita_income", "pwgtp")})
SELECT year, group_label, count(*) AS n_rows, sum(pwgtp) AS population, any_value(med) AS median_income,
  sum(per_capita_income * pwgtp) / sum(pwgtp) AS mean_income, {_rate("has_bachelors")} AS pct_bachelors,
  {_rate("has_graduate")} AS pct_graduate, {_rate("is_married")} AS pct_married, {_rate("full_time")} AS pct_full_time,
  {_rate("children_at_home")} AS pct_children
FROM rows_ JOIN med USING (year, group_label) GROUP BY year, group_label"""

REPLICATE_WEIGHT_RATIO_SE = f"""{ANALYSIS_FRAME_CTES}, {_CURRENT_HOUSEHOLDS.strip()},
joined AS (SELECT c.year, c.group_label, c.level, c.per_capita_income AS v, h.wgtp AS hw, h.rep_weights AS reps
           FROM classified c JOIN curh h USING (serialno)),
sets AS (SELECT year, group_label, level, v, r, CASE WHEN r = 0 THEN hw ELSE coalesce(reps[r], hw) END AS w
         FROM joined, range(81) t(r)),
pos AS (SELECT * FROM sets WHERE w > 0),
med AS ({weighted_median("pos", "year, r, group_label, level", "v", "w")}),
grp AS (SELECT year, r, group_label, max(med) FILTER (WHERE level = 'high') AS h,
          max(med) FILTER (WHERE level = 'low') AS l FROM med GROUP BY ALL),
ratios AS (SELECT year, r, max(h) - min(h) AS between_range, avg(h - l) AS avg_within_gap,
             avg(h - l) / nullif(max(h) - min(h), 0) AS ratio FROM grp GROUP BY ALL),
base AS (SELECT * FROM ratios WHERE r = 0),
err AS (SELECT x.year, CASE WHEN count(x.ratio - b.ratio) = 80 THEN sqrt(4 / 80 * sum((x.ratio - b.ratio) ** 2)) END AS se
        FROM ratios x JOIN base b USING (year) WHERE x.r > 0 GROUP BY ALL)
SELECT year, (SELECT count(*) FROM joined j WHERE j.year = b.year AND hw > 0) AS n_rows, between_range, avg_within_gap,
  ratio, se, 1.645 * se AS moe90
FROM base b LEFT JOIN err USING (year)"""

INDUSTRY_WAGE_PREMIUM = f"""WITH {CURRENT_PERSONS.strip()},
sec AS (SELECT year, wagp, TRY_CAST(substr(indp, 1, 3) AS INTEGER) AS p FROM cur
        WHERE agep BETWEEN 30 AND 50 AND wagp > 0 AND {GROUP_LABEL} <> 'Other'),
rows_ AS (SELECT year, wagp, CASE WHEN p BETWEEN 111 AND 115 THEN 'Agriculture_Forestry'
    WHEN p BETWEEN 211 AND 213 THEN 'Mining_Oil_Gas_Extraction' WHEN p IN (221, 222) THEN 'Utilities'
    WHEN p BETWEEN 230 AND 233 OR p IN (237, 238) THEN 'Construction'
    WHEN p BETWEEN 311 AND 316 OR p BETWEEN 321 AND 327 OR p BETWEEN 331 AND 337 OR p = 339 THEN 'Manufacturing'
    WHEN p BETWEEN 521 AND 525 THEN 'Finance_Insurance' WHEN p IN (541, 542) THEN 'Professional_Scientific_Technical'
    WHEN p BETWEEN 621 AND 624 THEN 'Healthcare_Social_Assistance'
    WHEN p BETWEEN 921 AND 928 THEN 'Government_Public_Administration' END AS sector FROM sec),
overall AS (SELECT year, median(wagp) AS m FROM rows_ WHERE sector IS NOT NULL GROUP BY year)
SELECT year, sector, count(*) AS n, median(wagp) AS median_wage, any_value(m) AS overall_median,
  median(wagp) - any_value(m) AS premium, 100 * (median(wagp) - any_value(m)) / any_value(m) AS premium_pct
FROM rows_ JOIN overall USING (year) WHERE sector IS NOT NULL GROUP BY year, sector HAVING count(*) >= 30"""

OCCUPATION = """CASE WHEN occp IS NULL OR occp = '' THEN 'Not_Working_No_Occupation'
    WHEN substr(occp, 1, 2) IN ('11', '13', '15', '17', '19') THEN 'Management_Professional_STEM'
    WHEN substr(occp, 1, 2) IN ('21', '23', '25', '27', '29') THEN 'Professional_Social_Services'
    WHEN substr(occp, 1, 2) IN ('31', '33', '35', '37', '39') THEN 'Service_Occupations'
    WHEN substr(occp, 1, 2) IN ('41', '43', '45', '47', '49') THEN 'Sales_Office_Construction'
    WHEN substr(occp, 1, 2) IN ('51', '53') THEN 'Production_Transportation'
    ELSE 'Other_Occupation_Categories' END"""

OCCUPATION_CONTROLLED_RATIO = f"""{ANALYSIS_FRAME_CTES},
occ AS (SELECT *, {OCCUPATION} AS occupation FROM classified),
grp AS (SELECT year, occupation, group_label, median(per_capita_income) FILTER (WHERE level = 'high') AS h,
          median(per_capita_income) FILTER (WHERE level = 'low') AS l FROM occ GROUP BY ALL),
res AS (SELECT year, occupation, count(h)::INTEGER AS groups_high, (count(*) FILTER (WHERE h > l))::INTEGER AS groups_paired,
          max(h) - min(h) AS between_range, avg(h - l) FILTER (WHERE h > l) AS g FROM grp GROUP BY ALL)
SELECT year, occupation, groups_high, groups_paired, between_range, CASE WHEN groups_paired >= 2 THEN g END AS avg_within_gap,
  CASE WHEN groups_paired >= 2 THEN g / nullif(between_range, 0) END AS ratio
FROM res WHERE groups_high >= 2"""

WAGE_GAP_DECOMPOSITION = f"""{ANALYSIS_FRAME_CTES},
cells AS (SELECT year, group_label, {OCCUPATION} AS o, age_band AS a, has_bachelors AS b, has_graduate AS g,
            sum(pwgtp) AS w, sum(pwgtp * wagp) / sum(pwgtp) AS m
          FROM frame WHERE wagp > 0 AND pwgtp > 0 GROUP BY ALL),
pairs AS (SELECT * FROM (VALUES ('white_minus_black', 'White (Non-Hispanic)', 'Black (Non-Hispanic)'),
  ('white_minus_hispanic', 'White (Non-Hispanic)', 'Hispanic (Any Race)'),
  ('asian_minus_white', 'Asian (Non-Hispanic)', 'White (Non-Hispanic)')) v(pair, g1, g2)),
whole AS (SELECT year, group_label, sum(w) AS t, sum(w * m) / sum(w) AS mean FROM cells GROUP BY ALL),
both_ AS (SELECT c.year, pair, c.w AS w1, d.w AS w2, c.m AS m1, d.m AS m2 FROM pairs JOIN cells c ON c.group_label = g1
          JOIN cells d ON d.group_label = g2 AND (d.year, d.o, d.a, d.b, d.g) = (c.year, c.o, c.a, c.b, c.g)),
shares AS (SELECT *, w1 / sum(w1) OVER (PARTITION BY year, pair) AS s1, w2 / sum(w2) OVER (PARTITION BY year, pair) AS s2
           FROM both_),
split AS (SELECT year, pair, sum(w1) AS c1, sum(w2) AS c2, sum(s1 * m1) - sum(s2 * m2) AS gap,
            sum((s1 - s2) * (m1 + m2) / 2) AS composition, sum((m1 - m2) * (s1 + s2) / 2) AS within_ FROM shares GROUP BY ALL)
SELECT x.year, p.pair, x.mean - y.mean AS raw_gap, coalesce(c1 / x.t, 0) AS covered_first, coalesce(c2 / y.t, 0) AS covered_second,
  gap, composition, within_ AS "within"
FROM pairs p JOIN whole x ON x.group_label = g1 JOIN whole y ON y.group_label = g2 AND y.year = x.year
LEFT JOIN split s ON s.year = x.year AND s.pair = p.pair"""

DEMOGRAPHIC_CONTROLS = f"""WITH {CURRENT_PERSONS.strip()},
num AS (SELECT *, TRY_CAST(hisp AS INTEGER) AS h, TRY_CAST(rac1p AS INTEGER) AS r, TRY_CAST(lanx AS INTEGER) AS x,
          TRY_CAST(eng AS INTEGER) AS e FROM cur)
SELECT serialno, sporder, year,
  CASE WHEN h BETWEEN 2 AND 24 THEN 'Hispanic/Latino' WHEN h = 1 AND r = 1 THEN 'Non-Hispanic White'
    WHEN h = 1 AND r = 2 THEN 'Non-Hispanic Black' WHEN h = 1 AND r = 6 THEN 'Non-Hispanic Asian'
    ELSE 'Other/Multiple Race' END AS race_ethnicity,
  CASE WHEN povpip IS NULL THEN 'Income Not Determined' WHEN povpip < 100 THEN 'Below Poverty Line (<100%)'
    WHEN povpip < 200 THEN 'Low Income (100-199%)' WHEN povpip < 400 THEN 'Middle Income (200-399%)'
    ELSE 'High Income (400%+)' END AS poverty_status,
  CASE WHEN x = 2 THEN 'English Only' WHEN e = 1 THEN 'English Very Well' WHEN e = 2 THEN 'English Well'
    WHEN e IN (3, 4) THEN 'English Not Well/Not at All' ELSE 'Not Applicable/Unknown' END AS english_proficiency,
  CASE WHEN agep IS NULL THEN 'Age Unknown' WHEN agep < 18 THEN 'Under 18 (Minors)' WHEN agep < 25 THEN 'Young Adults (18-24)'
    WHEN agep < 35 THEN 'Adults (25-34)' WHEN agep < 50 THEN 'Middle Age (35-49)'
    WHEN agep < 65 THEN 'Older Adults (50-64)' ELSE 'Seniors (65+)' END AS age_category
FROM num"""

MULTI_YEAR_EXTRACT = f"""WITH {CURRENT_PERSONS.strip()}
SELECT y::INTEGER AS year, CASE WHEN count(serialno) > 0 THEN 'loaded' ELSE 'missing' END AS status,
  count(serialno) AS n_rows, coalesce(sum(pwgtp), 0.0) AS population
FROM range(2017, 2023) t(y) LEFT JOIN cur ON cur.year = y GROUP BY y"""

HOUSING_AFFORDABILITY = f"""WITH {_CURRENT_HOUSEHOLDS.strip()},
occ AS (SELECT *, CASE WHEN ten IN ('1', '2') THEN valp END AS owned FROM curh WHERE np > 0 AND wgtp > 0),
val AS ({weighted_median("occ", "year, state, puma", "owned", "wgtp")}),
inc AS ({weighted_median("occ", "year, state, puma", "hincp", "wgtp")}),
area AS (SELECT year, state, puma, sum(wgtp) AS households,
    100 * coalesce(sum(wgtp) FILTER (WHERE ten = '3'), 0) / sum(wgtp) FILTER (WHERE ten IS NOT NULL) AS pct_renter,
    any_value(val.med) AS median_value, any_value(inc.med) AS median_income
  FROM occ LEFT JOIN val USING (year, state, puma) LEFT JOIN inc USING (year, state, puma) GROUP BY year, state, puma)
SELECT a.*, CASE WHEN median_income > 0 THEN median_value / median_income END AS value_to_income,
  (median_value / nullif((SELECT arg_max(b.median_value, b.year) FROM area b WHERE b.state = a.state AND b.puma = a.puma
    AND b.year < a.year AND b.median_value IS NOT NULL), 0) - 1) * 100 AS value_growth_pct
FROM area a"""

ESTIMATE_CHANGE_SIGNIFICANCE = SERIES_CTES.rsplit("roles AS (", 1)[0].rstrip().rstrip(",") + """,
chg AS (SELECT e.geoid, e.variable, e.year AS end_year, s.estimate AS start_value, e.estimate AS end_value,
          e.estimate - s.estimate AS change, sqrt((s.moe / 1.645) ** 2 + (e.moe / 1.645) ** 2) AS se
        FROM series e JOIN series s ON s.geoid = e.geoid AND s.variable = e.variable AND s.year = e.year - 5)
SELECT *, change / nullif(se, 0) AS z, abs(change / nullif(se, 0)) > 1.645 AS significant FROM chg"""

PLACE_SERIES_EXPORT = SERIES_CTES.rsplit("roles AS (", 1)[0].rstrip().rstrip(",") + """
SELECT geoid, category, count(*) AS n_rows, count(DISTINCT variable) AS n_variables, min(year) AS first_year,
  max(year) AS last_year
FROM series GROUP BY geoid, category"""

POPULATION_ORACLES = {
    "weighted_group_rates": WEIGHTED_GROUP_RATES,
    "replicate_weight_ratio_se": REPLICATE_WEIGHT_RATIO_SE,
    "industry_wage_premium": INDUSTRY_WAGE_PREMIUM,
    "occupation_controlled_ratio": OCCUPATION_CONTROLLED_RATIO,
    "wage_gap_decomposition": WAGE_GAP_DECOMPOSITION,
    "demographic_controls": DEMOGRAPHIC_CONTROLS,
    "multi_year_extract": MULTI_YEAR_EXTRACT,
    "housing_affordability": HOUSING_AFFORDABILITY,
    "estimate_change_significance": ESTIMATE_CHANGE_SIGNIFICANCE,
    "place_series_export": PLACE_SERIES_EXPORT,
}
