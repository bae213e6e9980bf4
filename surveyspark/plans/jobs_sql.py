"""SQL restatements (DuckDB dialect) of the job reports."""

from __future__ import annotations

JOBS = """WITH jobs AS (
  SELECT *, year * 4 + quarter - 1 AS q FROM job_records
  QUALIFY row_number() OVER (PARTITION BY worker_id, employer_id, year, quarter
                             ORDER BY landed_at DESC, batch_id DESC) = 1
)"""

COMMUTING_FLOWS = JOBS + """,
known AS (SELECT * FROM jobs WHERE home_state IS NOT NULL AND home_puma IS NOT NULL
          AND work_state IS NOT NULL AND work_puma IS NOT NULL),
home AS (SELECT year, quarter, home_state AS state, home_puma AS puma, count(*) AS r,
           count(*) FILTER (WHERE home_state = work_state AND home_puma = work_puma) AS b FROM known GROUP BY ALL),
work AS (SELECT year, quarter, work_state AS state, work_puma AS puma, count(*) AS l FROM known GROUP BY ALL)
SELECT year, quarter, state, puma, coalesce(r, 0) AS resident_jobs, coalesce(l, 0) AS local_jobs,
  coalesce(b, 0) AS live_and_work, coalesce(l, 0) - coalesce(b, 0) AS inflow, coalesce(r, 0) - coalesce(b, 0) AS outflow,
  b / r AS self_containment
FROM home FULL JOIN work USING (year, quarter, state, puma)"""

JOB_TO_JOB_FLOWS = JOBS + """,
main AS (SELECT * FROM jobs QUALIFY row_number() OVER (PARTITION BY worker_id, q
           ORDER BY earnings DESC NULLS LAST, employer_id) = 1),
pool AS (SELECT q, industry, count(*) AS workers FROM main GROUP BY ALL)
SELECT n.year, n.quarter, o.industry AS from_industry, n.industry AS to_industry, count(*) AS moves,
  count(*) / any_value(p.workers) AS move_rate,
  count(*) FILTER (WHERE (o.work_state, o.work_puma) <> (n.work_state, n.work_puma) AND o.work_state IS NOT NULL
    AND o.work_puma IS NOT NULL AND n.work_state IS NOT NULL AND n.work_puma IS NOT NULL) AS area_changes,
  median(CASE WHEN o.earnings > 0 THEN (l.earnings / o.earnings - 1) * 100 END) AS pay_change_pct
FROM main n JOIN main o ON o.worker_id = n.worker_id AND o.q = n.q - 1 AND o.employer_id <> n.employer_id
JOIN pool p ON p.q = o.q AND p.industry = o.industry
LEFT JOIN jobs l ON l.worker_id = n.worker_id AND l.employer_id = n.employer_id AND l.q = n.q + 1
GROUP BY ALL"""

ESTABLISHMENT_DYNAMICS = JOBS + """,
est AS (SELECT year, industry, count(*) AS size FROM jobs
        WHERE quarter = 1 AND work_state IS NOT NULL AND work_puma IS NOT NULL
        GROUP BY year, employer_id, industry, work_state, work_puma),
ind AS (SELECT year, industry, sum(size) AS n FROM est GROUP BY ALL),
cls AS (SELECT year, industry, CASE WHEN size < 5 THEN '1-4' WHEN size < 10 THEN '5-9' WHEN size < 20 THEN '10-19'
          WHEN size < 50 THEN '20-49' WHEN size < 100 THEN '50-99' WHEN size < 250 THEN '100-249'
          WHEN size < 500 THEN '250-499' WHEN size < 1000 THEN '500-999' ELSE '1000+' END AS size_class,
          count(*) AS establishments, CAST(sum(size) AS BIGINT) AS jobs FROM est GROUP BY ALL)
SELECT c.*, CAST(i.n AS BIGINT) AS industry_jobs, (i.n / b.n - 1) * 100 AS change_pct,
  CASE WHEN i.n > b.n THEN 'growing' WHEN i.n < b.n THEN 'declining' WHEN i.n = b.n THEN 'flat' END AS trend
FROM cls c JOIN ind i USING (year, industry) LEFT JOIN ind b ON b.industry = c.industry AND b.year = c.year - 1"""

WORKFORCE_INDICATORS = JOBS + """,
held AS (SELECT j.*, b.q IS NOT NULL AS before, a.q IS NOT NULL AS after FROM jobs j
  LEFT JOIN jobs b ON b.worker_id = j.worker_id AND b.employer_id = j.employer_id AND b.q = j.q - 1
  LEFT JOIN jobs a ON a.worker_id = j.worker_id AND a.employer_id = j.employer_id AND a.q = j.q + 1
  WHERE j.q - 1 IN (SELECT q FROM jobs) AND j.q + 1 IN (SELECT q FROM jobs)),
tall AS (
  SELECT *, 'all' AS breakdown, 'all' AS category FROM held
  UNION ALL SELECT *, 'industry', coalesce(industry, 'Unknown') FROM held
  UNION ALL SELECT *, 'age_band', coalesce(age_band, 'Unknown') FROM held
  UNION ALL SELECT *, 'education', coalesce(education, 'Unknown') FROM held),
emp AS (SELECT year, quarter, coalesce(work_state, 'Unknown') AS state, breakdown, category, employer_id,
    count(*) FILTER (WHERE before) AS b, count(*) FILTER (WHERE after) AS a, count(*) AS n,
    sum(earnings / 3) FILTER (WHERE before AND after) AS pay, count(earnings) FILTER (WHERE before AND after) AS paid
  FROM tall GROUP BY ALL)
SELECT year, quarter, state, breakdown, category, CAST(sum(b) AS BIGINT) AS employment, CAST(sum(n - b) AS BIGINT) AS hires,
  CAST(sum(n - a) AS BIGINT) AS separations, CAST(sum(greatest(a - b, 0)) AS BIGINT) AS job_creation,
  CAST(sum(greatest(b - a, 0)) AS BIGINT) AS job_destruction,
  CASE WHEN sum(paid) > 0 THEN sum(pay) / sum(paid) END AS monthly_earnings
FROM emp GROUP BY ALL"""

JOBLESS_SPELLS = JOBS + """,
main AS (SELECT worker_id, q, industry FROM jobs QUALIFY row_number() OVER (PARTITION BY worker_id, q
           ORDER BY earnings DESC NULLS LAST, employer_id) = 1),
spells AS (SELECT m.industry, m.q, (SELECT min(b.q) FROM main b WHERE b.worker_id = m.worker_id AND b.q > m.q) AS back
           FROM main m WHERE m.q < (SELECT max(q) FROM jobs)
             AND NOT EXISTS (SELECT 1 FROM main b WHERE b.worker_id = m.worker_id AND b.q = m.q + 1)),
grouped AS (SELECT * FROM spells UNION ALL SELECT 'all', q, back FROM spells),
risk AS (SELECT industry, k AS quarters, count(*) AS at_risk, count(*) FILTER (WHERE back = q + k + 1) AS rehired
         FROM grouped, range(1, 9) t(k)
         WHERE q + k + 1 <= (SELECT max(q) FROM jobs) AND (back IS NULL OR back > q + k) GROUP BY ALL)
SELECT industry, CAST(quarters AS INTEGER) AS quarters, at_risk, rehired,
  (SELECT product(1 - e.rehired / e.at_risk) FROM risk e WHERE e.industry = r.industry AND e.quarters <= r.quarters) AS still_jobless
FROM risk r"""

NEW_HIRE_EARNINGS = JOBS + """,
hires AS (SELECT j.year, j.quarter, j.industry, a.earnings / 3 AS pay,
    CASE WHEN EXISTS (SELECT 1 FROM jobs o WHERE o.worker_id = j.worker_id AND o.q = j.q - 1) THEN 'other_job'
         WHEN EXISTS (SELECT 1 FROM jobs o WHERE o.worker_id = j.worker_id AND o.q < j.q) THEN 'jobless'
         ELSE 'first_job' END AS origin
  FROM jobs j JOIN jobs a ON a.worker_id = j.worker_id AND a.employer_id = j.employer_id AND a.q = j.q + 1
  JOIN jobs b ON b.worker_id = j.worker_id AND b.employer_id = j.employer_id AND b.q = j.q + 2
  WHERE a.earnings > 0 AND j.q - 1 IN (SELECT q FROM jobs)
    AND NOT EXISTS (SELECT 1 FROM jobs o WHERE o.worker_id = j.worker_id AND o.employer_id = j.employer_id AND o.q = j.q - 1)),
pay AS (SELECT year, quarter, industry, origin, count(*) AS hires, median(pay) AS median_pay FROM hires GROUP BY ALL)
SELECT p.*, p.median_pay / o.median_pay AS pay_ratio
FROM pay p LEFT JOIN pay o ON o.year = p.year AND o.quarter = p.quarter AND o.industry = p.industry AND o.origin = 'other_job'"""

JOB_ORACLES = {
    "commuting_flows": COMMUTING_FLOWS,
    "job_to_job_flows": JOB_TO_JOB_FLOWS,
    "establishment_dynamics": ESTABLISHMENT_DYNAMICS,
    "workforce_indicators": WORKFORCE_INDICATORS,
    "jobless_spells": JOBLESS_SPELLS,
    "new_hire_earnings": NEW_HIRE_EARNINGS,
}
