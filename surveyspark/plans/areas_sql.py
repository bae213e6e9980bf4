"""SQL restatements (DuckDB dialect) of the reports that compare survey areas."""

from __future__ import annotations

from .jobs_sql import JOBS
from .person_sql import CURRENT_PERSONS
from .population_sql import weighted_median
from .records_sql import _CURRENT_HOUSEHOLDS

AREA_INCOME_INEQUALITY = f"""WITH {_CURRENT_HOUSEHOLDS.strip()},
hh AS (SELECT year, state, puma, wgtp AS w, greatest(hincp, 0) AS x FROM curh WHERE np > 0 AND wgtp > 0 AND hincp IS NOT NULL),
both_ AS (SELECT * FROM hh UNION ALL SELECT year, state, 'all', w, x FROM hh),
inc AS (SELECT year, state, puma, x, sum(w) AS w FROM both_ GROUP BY ALL),
run AS (SELECT *, sum(w) OVER (PARTITION BY year, state, puma ORDER BY x) AS upto,
          sum(w) OVER (PARTITION BY year, state, puma) AS t, sum(w * x) OVER (PARTITION BY year, state, puma) AS earned FROM inc),
pairs AS (SELECT a.year, a.state, a.puma, sum(a.w * b.w * abs(a.x - b.x)) AS d
          FROM inc a JOIN inc b USING (year, state, puma) GROUP BY ALL)
SELECT year, state, puma, any_value(t) AS households, any_value(d) / nullif(2 * any_value(t) * any_value(earned), 0) AS gini,
  100 * sum(x * least(w, greatest(t / 10 - (t - upto), 0))) / nullif(any_value(earned), 0) AS top10_share,
  min(x) FILTER (WHERE upto * 10 >= t * 9) / nullif(min(x) FILTER (WHERE upto * 10 >= t), 0) AS p90_p10
FROM run JOIN pairs USING (year, state, puma) GROUP BY year, state, puma"""

INDUSTRY_SPECIALIZATION = JOBS + """,
n AS (SELECT year, work_state AS state, work_puma AS puma, industry, count(*) AS n FROM jobs
      WHERE quarter = 1 AND work_state IS NOT NULL AND work_puma IS NOT NULL GROUP BY ALL),
cells AS (SELECT coalesce(a.year, b.year + 1) AS year, coalesce(a.state, b.state) AS state, coalesce(a.puma, b.puma) AS puma,
            coalesce(a.industry, b.industry) AS industry, coalesce(a.n, 0) AS j, coalesce(b.n, 0) AS p
          FROM n a FULL JOIN n b ON a.year = b.year + 1 AND a.state = b.state AND a.puma = b.puma AND a.industry = b.industry),
ind AS (SELECT year, industry, sum(j) AS ij, sum(p) AS ip FROM cells GROUP BY ALL),
yr AS (SELECT year, sum(j) AS yj, sum(p) AS yp FROM cells GROUP BY ALL),
area AS (SELECT year, state, puma, sum(j) AS aj FROM cells GROUP BY ALL)
SELECT year, state, puma, industry, j AS jobs, CASE WHEN yp > 0 THEN p END AS jobs_before,
  CASE WHEN j = 0 THEN 0 ELSE (j / aj) / (ij / yj) END AS location_quotient,
  CASE WHEN yp > 0 THEN p * (yj / yp - 1) END AS national_effect,
  CASE WHEN yp > 0 THEN CASE WHEN p = 0 THEN 0 ELSE p * (ij / ip - yj / yp) END END AS industry_effect,
  CASE WHEN yp > 0 THEN CASE WHEN p = 0 THEN j ELSE j - p * ij / ip END END AS local_effect
FROM cells JOIN ind USING (year, industry) JOIN yr USING (year) JOIN area USING (year, state, puma) WHERE yj > 0"""


def _indicators(area: str) -> str:
    """Query for (year, state, puma, indicator, value) with ``area`` as the third key: ``puma``, or '' for whole states."""
    home, work = (area.replace("puma", f"{side}_puma") for side in ("home", "work"))
    return f"""
  SELECT year, state, {area} AS puma, 'population' AS indicator, sum(pwgtp) AS value FROM cur GROUP BY ALL
  UNION ALL SELECT year, state, {area}, 'pct_bachelors', 100 * sum(CASE WHEN TRY_CAST(schl AS INTEGER) >= 21 THEN pwgtp ELSE 0 END)
    / sum(pwgtp) FROM cur WHERE agep >= 25 AND pwgtp > 0 AND TRY_CAST(schl AS INTEGER) IS NOT NULL GROUP BY ALL
  UNION ALL SELECT year, state, area, 'median_income', med
    FROM ({weighted_median(f"(SELECT *, {area} AS area FROM occ)", "year, state, area", "hincp", "wgtp")})
  UNION ALL SELECT year, state, area, 'median_value', med
    FROM ({weighted_median(f"(SELECT *, {area} AS area FROM occ)", "year, state, area", "owned", "wgtp")})
  UNION ALL SELECT year, state, area, 'jobs', sum(l) / any_value(quarters) FROM (
      SELECT year, work_state AS state, {work} AS area, 1 AS l FROM known
      UNION ALL SELECT year, home_state, {home}, 0 FROM known) JOIN quarters USING (year) GROUP BY ALL
  UNION ALL SELECT year, home_state, {home}, 'self_containment',
    count(*) FILTER (WHERE home_state = work_state AND {home} = {work}) / count(*) FROM known GROUP BY ALL"""


AREA_MASTER_DATASET = JOBS + f""",
{CURRENT_PERSONS.strip()}, {_CURRENT_HOUSEHOLDS.strip()},
occ AS (SELECT *, CASE WHEN ten IN ('1', '2') THEN valp END AS owned FROM curh WHERE np > 0 AND wgtp > 0),
known AS (SELECT * FROM jobs WHERE home_state IS NOT NULL AND home_puma IS NOT NULL AND work_state IS NOT NULL
          AND work_puma IS NOT NULL),
quarters AS (SELECT year, count(DISTINCT quarter) AS quarters FROM job_records GROUP BY year),
area AS (SELECT * FROM ({_indicators("puma")}) WHERE value IS NOT NULL),
whole AS ({_indicators("''")}),
names AS (SELECT state, puma, arg_max(trim(area_name), vintage) AS area_name FROM area_catalog GROUP BY ALL),
past AS (SELECT *, lag(value) OVER (PARTITION BY state, puma, indicator ORDER BY year) AS earlier FROM area)
SELECT a.year, a.state, a.puma, a.indicator, n.area_name, a.value, w.value AS state_value,
  (a.value / nullif(a.earlier, 0) - 1) * 100 AS change_pct
FROM past a LEFT JOIN whole w ON (w.year, w.state, w.indicator) = (a.year, a.state, a.indicator)
LEFT JOIN names n ON n.state = a.state AND n.puma = a.puma"""

AREA_ORACLES = {
    "area_income_inequality": AREA_INCOME_INEQUALITY,
    "industry_specialization": INDUSTRY_SPECIALIZATION,
    "area_master_dataset": AREA_MASTER_DATASET,
}
