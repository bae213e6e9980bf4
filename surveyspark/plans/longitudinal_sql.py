"""SQL restatements (DuckDB dialect) of the place-indicator reports."""

from __future__ import annotations

from .records_sql import _CURRENT_ESTIMATES

SERIES_CTES = f"""WITH {_CURRENT_ESTIMATES.strip()},
lab AS (
  SELECT name AS variable, trim(list_extract(string_split(label, '!!'), -1)) AS variable_label,
    trim(concept) AS category
  FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY year DESC) AS rn FROM variable_dictionary) d
  WHERE rn = 1
),
series AS (
  SELECT c.geoid, c.year,
    CASE WHEN c.survey = 'acs5' THEN CAST(c.year - 4 AS VARCHAR) || '-' || CAST(c.year AS VARCHAR)
         ELSE CAST(c.year AS VARCHAR) END AS period,
    c.variable, c.estimate, c.moe, lab.variable_label, lab.category
  FROM cure c LEFT JOIN lab USING (variable)
  WHERE c.survey = 'acs5' AND c.estimate IS NOT NULL
),
roles AS (
  SELECT geoid, CASE WHEN rn = 1 THEN 'a' ELSE 'b' END AS role
  FROM (SELECT geoid, row_number() OVER (ORDER BY count(*) DESC, geoid) AS rn FROM series GROUP BY geoid) r
  WHERE rn <= 2
),
two AS (SELECT s.*, r.role FROM series s JOIN roles r USING (geoid)),
wide AS (
  SELECT year, variable, min(variable_label) AS variable_label,
    max(CASE WHEN role = 'a' THEN estimate END) AS value_a, max(CASE WHEN role = 'b' THEN estimate END) AS value_b
  FROM two GROUP BY year, variable
),
both_ AS (SELECT * FROM wide WHERE value_a IS NOT NULL AND value_b IS NOT NULL),
trend AS (
  SELECT geoid, variable, min(variable_label) AS variable_label, count(*) AS years_available,
    min(year) AS first_year, max(year) AS last_year, arg_min(estimate, year) AS first_value,
    arg_max(estimate, year) AS last_value
  FROM series GROUP BY geoid, variable
),
trend2 AS (
  SELECT *, last_value - first_value AS total_change,
    CASE WHEN first_value <> 0 THEN (last_value / first_value - 1) * 100 END AS total_growth_pct,
    CASE WHEN last_year > first_year AND first_value <> 0 AND last_value / first_value >= 0
         THEN (pow(last_value / first_value, 1.0 / (last_year - first_year)) - 1) * 100 END AS cagr
  FROM trend
),
latest AS (
  SELECT variable, arg_max(variable_label, year) AS variable_label, max(year) AS year,
    arg_max(value_a, year) AS value_a, arg_max(value_b, year) AS value_b
  FROM both_ GROUP BY variable
),
latest2 AS (
  SELECT *, value_b - value_a AS difference,
    CASE WHEN least(value_a, value_b) > 0 THEN 100 * abs(value_b - value_a) / least(value_a, value_b) END AS gap_pct
  FROM latest
)"""

LONGITUDINAL_SERIES = SERIES_CTES + "\nSELECT geoid, year, period, variable, estimate, moe, variable_label, category FROM series"

YEARLY_COMPARISON = SERIES_CTES + """
SELECT year, variable, variable_label, value_a, value_b, value_b - value_a AS difference,
  CASE WHEN value_a <> 0 THEN value_b / value_a END AS ratio
FROM both_"""

TREND_ANALYSIS = SERIES_CTES + """
SELECT geoid, variable, variable_label, years_available, first_year, last_year, first_value, last_value,
  total_change, total_growth_pct, cagr FROM trend2"""

YOY_GROWTH_WIDE = SERIES_CTES + """,
g AS (
  SELECT t.*, p.estimate AS prev FROM two t
  LEFT JOIN two p ON p.geoid = t.geoid AND p.variable = t.variable AND p.year = t.year - 1
),
g2 AS (SELECT *, CASE WHEN prev IS NOT NULL AND prev <> 0 THEN (estimate / prev - 1) * 100 END AS growth FROM g)
SELECT variable, year, max(CASE WHEN role = 'a' THEN estimate END) AS value_a,
  max(CASE WHEN role = 'b' THEN estimate END) AS value_b,
  max(CASE WHEN role = 'b' THEN estimate END) - max(CASE WHEN role = 'a' THEN estimate END) AS difference,
  max(CASE WHEN role = 'a' THEN growth END) AS growth_a, max(CASE WHEN role = 'b' THEN growth END) AS growth_b
FROM g2 GROUP BY variable, year"""

LEADER_GAP = SERIES_CTES + """
SELECT b.variable, b.year, b.value_a, b.value_b,
  CASE WHEN b.value_b > b.value_a THEN (SELECT geoid FROM roles WHERE role = 'b')
       ELSE (SELECT geoid FROM roles WHERE role = 'a') END AS leader,
  CASE WHEN least(b.value_a, b.value_b) > 0 THEN 100 * abs(b.value_b - b.value_a) / least(b.value_a, b.value_b) END
    AS gap_pct
FROM both_ b"""

LATEST_COMPARISON = SERIES_CTES + """
SELECT variable, variable_label, year, value_a, value_b, difference, gap_pct FROM latest2"""

TOP_GROWTH = SERIES_CTES + """,
r AS (SELECT geoid, variable, total_growth_pct,
        row_number() OVER (PARTITION BY geoid ORDER BY total_growth_pct DESC, variable) AS rank
      FROM trend2 WHERE total_growth_pct IS NOT NULL)
SELECT geoid, rank::INTEGER AS rank, variable, total_growth_pct FROM r WHERE rank <= 10"""

LARGEST_GAPS = SERIES_CTES + """,
r AS (SELECT *, row_number() OVER (ORDER BY gap_pct DESC, variable) AS rank FROM latest2 WHERE gap_pct IS NOT NULL)
SELECT rank::INTEGER AS rank, variable, year, value_a, value_b, gap_pct FROM r WHERE rank <= 10"""

STANDARD_LONG_EXPORT = SERIES_CTES + """
SELECT make_date(year, 1, 1) AS date, estimate AS value, geoid, variable, variable_label, category FROM series
ORDER BY geoid, variable, date"""

AVAILABLE_VARIABLES = SERIES_CTES + """
SELECT category, count(DISTINCT variable) AS n_variables,
  list_sort(list_distinct(list(variable_label) FILTER (WHERE variable_label IS NOT NULL))) AS labels
FROM series GROUP BY category"""

PERIOD_GROWTH = SERIES_CTES + """,
periods AS (SELECT * FROM (VALUES (2009, 2014), (2014, 2019), (2019, 2023)) v(p0, p1)),
gv AS (SELECT DISTINCT geoid, variable FROM series),
pg AS (
  SELECT gv.geoid, gv.variable, CAST(p.p0 AS VARCHAR) || '-' || CAST(p.p1 AS VARCHAR) AS period,
    (SELECT estimate FROM series s WHERE s.geoid = gv.geoid AND s.variable = gv.variable AND s.year = p.p0) AS start_value,
    (SELECT estimate FROM series s WHERE s.geoid = gv.geoid AND s.variable = gv.variable AND s.year = p.p1) AS end_value
  FROM gv CROSS JOIN periods p
)
SELECT *, CASE WHEN start_value IS NOT NULL AND end_value IS NOT NULL AND start_value <> 0
               THEN (end_value / start_value - 1) * 100 END AS growth_pct
FROM pg"""

PEER_RANKING = SERIES_CTES + """
SELECT year, variable, geoid, estimate,
  (rank() OVER (PARTITION BY year, variable ORDER BY estimate DESC))::INTEGER AS rank,
  (count(*) OVER (PARTITION BY year, variable))::INTEGER AS n_places,
  CASE WHEN count(*) OVER (PARTITION BY year, variable) > 1
       THEN (rank() OVER (PARTITION BY year, variable ORDER BY estimate DESC) - 1)
            / (count(*) OVER (PARTITION BY year, variable) - 1)
       ELSE 0.0 END AS pct_rank
FROM series"""

GROWTH_PHASES = SERIES_CTES + """,
ch AS (
  SELECT s.geoid, s.variable, s.year, s.estimate, p.estimate AS prev,
    CASE WHEN p.estimate IS NULL THEN NULL WHEN s.estimate > p.estimate THEN 'up'
         WHEN s.estimate < p.estimate THEN 'down' ELSE 'flat' END AS direction
  FROM series s LEFT JOIN series p ON p.geoid = s.geoid AND p.variable = s.variable AND p.year = s.year - 1
),
ch2 AS (SELECT *, lag(direction) OVER (PARTITION BY geoid, variable ORDER BY year) AS prev_dir FROM ch),
ch3 AS (SELECT *, sum(CASE WHEN direction IS NOT NULL AND (prev_dir IS NULL OR prev_dir <> direction) THEN 1 ELSE 0 END)
          OVER (PARTITION BY geoid, variable ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
        FROM ch2)
SELECT geoid, variable, phase::INTEGER AS phase, (min(year) - 1)::INTEGER AS start_year, max(year)::INTEGER AS end_year,
  min(direction) AS direction, arg_max(estimate, year) - arg_min(prev, year) AS change
FROM ch3 WHERE direction IS NOT NULL GROUP BY geoid, variable, phase"""

LONGITUDINAL_REPORT_BUNDLE = SERIES_CTES + """,
yr AS (SELECT CAST(min(year) AS VARCHAR) || '-' || CAST(max(year) AS VARCHAR) AS year_range FROM series),
yo AS (SELECT count(*) AS n FROM (SELECT DISTINCT variable, year FROM two) t)
SELECT o.output, yr.year_range, o.n_rows FROM (
  SELECT 'longitudinal_series' AS output, (SELECT count(*) FROM series) AS n_rows
  UNION ALL SELECT 'trend_analysis', (SELECT count(*) FROM trend2)
  UNION ALL SELECT 'yearly_comparison', (SELECT count(*) FROM both_)
  UNION ALL SELECT 'latest_comparison', (SELECT count(*) FROM latest2)
  UNION ALL SELECT 'yoy_growth_wide', (SELECT n FROM yo)
) o CROSS JOIN yr"""

_KEY_INDICATORS = """
keyv AS (
  SELECT variable FROM (
    SELECT category, variable,
      row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, variable) AS k
    FROM series GROUP BY category, variable) t
  WHERE k <= 2
)"""

GROWTH_SUMMARY = SERIES_CTES + "," + _KEY_INDICATORS + """
SELECT geoid, variable, variable_label, first_value AS start_value, last_value AS end_value, total_growth_pct,
  cagr AS annual_growth_rate
FROM trend2 WHERE variable IN (SELECT variable FROM keyv)"""

HIGHLIGHT_SUMMARY = SERIES_CTES + "," + _KEY_INDICATORS + """
SELECT year, variable, variable_label, value_a, value_b, value_b - value_a AS difference,
  CASE WHEN value_a <> 0 THEN value_b / value_a END AS ratio
FROM both_ WHERE variable IN (SELECT variable FROM keyv)"""

SIMILAR_PLACE_RANKING = SERIES_CTES + """,
spread AS (SELECT year, variable, median(estimate) AS m, quantile_cont(estimate, 0.25) AS lo, quantile_cont(estimate, 0.75) AS hi
  FROM series GROUP BY ALL HAVING lo < hi),
counting AS (SELECT year, count(*) AS n FROM spread GROUP BY ALL),
scaled AS (SELECT year, geoid, variable, (estimate - m) / (hi - lo) AS x FROM series JOIN spread USING (year, variable)),
near AS (SELECT a.year, a.geoid, b.geoid AS peer, sqrt(avg((a.x - b.x) ** 2)) AS distance
  FROM scaled a JOIN scaled b ON a.year = b.year AND a.variable = b.variable AND a.geoid <> b.geoid
  JOIN counting c ON c.year = a.year GROUP BY ALL HAVING count(*) * 2 >= max(c.n)),
peers AS (SELECT * FROM near QUALIFY row_number() OVER (PARTITION BY year, geoid ORDER BY round(distance, 12), peer) <= 10),
ranked AS (SELECT s.year, s.geoid, s.variable, s.estimate, count(t.estimate) AS n_peers,
    1 + count(*) FILTER (WHERE t.estimate > s.estimate) AS rank, median(t.estimate) AS peer_median
  FROM series s LEFT JOIN peers p ON p.year = s.year AND p.geoid = s.geoid
  LEFT JOIN series t ON t.year = p.year AND t.geoid = p.peer AND t.variable = s.variable GROUP BY ALL)
SELECT *, CASE WHEN peer_median <> 0 THEN 100 * (estimate - peer_median) / abs(peer_median) END AS gap_pct FROM ranked"""

LONGITUDINAL_ORACLES = {
    "similar_place_ranking": SIMILAR_PLACE_RANKING,
    "longitudinal_series": LONGITUDINAL_SERIES,
    "yearly_comparison": YEARLY_COMPARISON,
    "trend_analysis": TREND_ANALYSIS,
    "yoy_growth_wide": YOY_GROWTH_WIDE,
    "leader_gap": LEADER_GAP,
    "latest_comparison": LATEST_COMPARISON,
    "top_growth": TOP_GROWTH,
    "largest_gaps": LARGEST_GAPS,
    "standard_long_export": STANDARD_LONG_EXPORT,
    "available_variables": AVAILABLE_VARIABLES,
    "period_growth": PERIOD_GROWTH,
    "peer_ranking": PEER_RANKING,
    "growth_phases": GROWTH_PHASES,
    "longitudinal_report_bundle": LONGITUDINAL_REPORT_BUNDLE,
    "growth_summary": GROWTH_SUMMARY,
    "highlight_summary": HIGHLIGHT_SUMMARY,
}
