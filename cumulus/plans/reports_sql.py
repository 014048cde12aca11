"""DuckDB SQL stating what the history reports return, used to test them.

The statements read the raw history as a view named ``snapshot_history``.
Where the Spark report avoids a dense area-by-day grid, the SQL here builds
it directly, as an independent statement of the result.
"""

from __future__ import annotations

from cumulus.plans.warehouse_sql import (
    DIM_DATE_CTE, FACT_CTE, FACT_ORDER, MART_COUNTRY_DAILY_CTE, STAGED_CTE, r2, r4,
)

_COUNTS = ("cases, deaths, recovered, active, critical, tests, population, "
           "one_case_per_people, one_death_per_people, one_test_per_people")

_UNPIVOTED = f"""counts AS (
  UNPIVOT (SELECT snapshot_date, country, {_COUNTS} FROM snapshot_history)
  ON {_COUNTS} INTO NAME column_name VALUE raw_value
)"""

FRACTIONAL_COUNT_REPORT_SQL = f"""WITH {_UNPIVOTED}
SELECT snapshot_date, country, column_name, raw_value, CAST(round(raw_value, 0) AS BIGINT) AS staged_value
FROM counts WHERE raw_value IS NOT NULL AND raw_value <> floor(raw_value)"""

ACTIVE_CONSISTENCY_REPORT_SQL = """SELECT * FROM (
  SELECT snapshot_date, country, CAST(round(cases, 0) AS BIGINT) AS cases,
    CAST(round(deaths, 0) AS BIGINT) AS deaths, CAST(round(recovered, 0) AS BIGINT) AS recovered,
    CAST(round(active, 0) AS BIGINT) AS active,
    CAST(round(cases, 0) AS BIGINT) - CAST(round(deaths, 0) AS BIGINT) - CAST(round(recovered, 0) AS BIGINT)
      AS expected_active
  FROM snapshot_history
  WHERE cases IS NOT NULL AND deaths IS NOT NULL AND recovered IS NOT NULL AND active IS NOT NULL
) WHERE active <> expected_active OR active < 0"""

RATE_CONSISTENCY_REPORT_SQL = """SELECT snapshot_date, country, cases_per_one_million,
  CAST(cases AS DOUBLE) * 1e6 / CAST(population AS DOUBLE) AS expected,
  CAST(cases_per_one_million AS DOUBLE) - CAST(cases AS DOUBLE) * 1e6 / CAST(population AS DOUBLE) AS difference
FROM snapshot_history
WHERE cases IS NOT NULL AND cases_per_one_million IS NOT NULL AND population > 0
  AND abs(CAST(cases_per_one_million AS DOUBLE) - CAST(cases AS DOUBLE) * 1e6 / CAST(population AS DOUBLE)) > 0.005"""

STAGING_OVERFLOW_GUARD_SQL = f"""WITH {_UNPIVOTED}
SELECT snapshot_date, country, column_name, raw_value FROM counts
WHERE raw_value IS NOT NULL AND (
  (column_name IN ('one_case_per_people', 'one_death_per_people', 'one_test_per_people')
     AND (round(raw_value, 0) < -2147483648 OR round(raw_value, 0) > 2147483647))
  OR (column_name NOT IN ('one_case_per_people', 'one_death_per_people', 'one_test_per_people')
     AND (round(raw_value, 0) < -9223372036854775808 OR round(raw_value, 0) > 9223372036854775807)))"""

RAW_DEDUP_COMPACTION_SQL = "SELECT *, count(*) AS copies FROM snapshot_history GROUP BY ALL"

DAILY_ROW_COUNTS_SQL = """SELECT snapshot_date, count(*) AS rows, count(DISTINCT country) AS areas
FROM snapshot_history GROUP BY snapshot_date"""

REVISION_REPORT_SQL = f"""WITH {STAGED_CTE}, {FACT_CTE}
SELECT date_id, country_id, 'cases' AS counter, cases - new_cases AS previous_value, cases AS value,
  new_cases AS delta FROM fct WHERE new_cases < 0
UNION ALL SELECT date_id, country_id, 'deaths', deaths - new_deaths, deaths, new_deaths FROM fct WHERE new_deaths < 0
UNION ALL SELECT date_id, country_id, 'recovered', recovered - new_recovered, recovered, new_recovered
  FROM fct WHERE new_recovered < 0
UNION ALL SELECT date_id, country_id, 'tests', tests - new_tests, tests, new_tests FROM fct WHERE new_tests < 0"""

DAILY_AREA_RATIOS_SQL = f"""WITH {STAGED_CTE}, {FACT_CTE}
SELECT date_id, country_id, {r4('deaths', 'cases')} AS case_fatality_rate,
  {r4('recovered', 'cases')} AS recovery_rate, {r4('cases', 'tests')} AS test_positivity_rate
FROM fct"""

DAILY_CASE_RANK_SQL = f"""WITH {STAGED_CTE}, {FACT_CTE}
SELECT date_id, country_id, cases,
  CAST(rank() OVER (PARTITION BY date_id ORDER BY cases DESC NULLS FIRST) AS BIGINT) AS rank_cases,
  count(*) OVER (PARTITION BY date_id) AS areas_that_day
FROM fct"""

WEEKLY_AREA_SUMMARY_SQL = f"""WITH {STAGED_CTE}, {FACT_CTE},
wk AS (SELECT *, CAST(date_trunc('week', date_id) AS DATE) AS week_start FROM fct),
agg AS (SELECT country_id, week_start, count(*) AS snapshots, CAST(sum(new_cases) AS BIGINT) AS new_cases,
  CAST(sum(new_deaths) AS BIGINT) AS new_deaths, max(date_id) AS last_date FROM wk GROUP BY ALL),
lastrow AS (SELECT country_id, week_start, cases AS cases_at_end, deaths AS deaths_at_end FROM wk
  QUALIFY row_number() OVER (PARTITION BY country_id, week_start
    ORDER BY date_id DESC, cases DESC NULLS LAST, deaths DESC NULLS LAST) = 1)
SELECT a.country_id, a.week_start, snapshots, new_cases, new_deaths, last_date, cases_at_end, deaths_at_end
FROM agg a JOIN lastrow l ON a.country_id IS NOT DISTINCT FROM l.country_id AND a.week_start = l.week_start"""

MONTHLY_GLOBAL_SUMMARY_SQL = f"""WITH {STAGED_CTE}, {FACT_CTE}, {DIM_DATE_CTE},
agg AS (SELECT year_month, count(DISTINCT date_id) AS snapshot_days, count(DISTINCT country_id) AS areas_reporting,
  sum(new_cases) AS s_cases, sum(new_deaths) AS s_deaths FROM fct JOIN dim_date USING (date_id) GROUP BY year_month)
SELECT year_month, snapshot_days, areas_reporting, CAST(s_cases AS BIGINT) AS new_cases,
  CAST(s_deaths AS BIGINT) AS new_deaths, {r2('s_cases', 'snapshot_days', 'DECIMAL(24,2)')} AS avg_daily_new_cases
FROM agg"""

STALE_SERIES_REPORT_SQL = f"""WITH {STAGED_CTE}, {FACT_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY country_id ORDER BY {FACT_ORDER}) AS rn,
  count(*) OVER (PARTITION BY country_id) AS n FROM fct WHERE country_id IS NOT NULL),
brk AS (SELECT country_id, max(rn) AS brk_rn FROM numbered WHERE new_cases IS NULL OR new_cases <> 0
  GROUP BY country_id)
SELECT l.country_id, l.date_id AS last_snapshot_date, l.cases, CAST(l.n - b.brk_rn AS INTEGER) AS unchanged_rows,
  s.date_id AS stale_since
FROM numbered l JOIN brk b ON l.country_id = b.country_id
JOIN numbered s ON s.country_id = l.country_id AND s.rn = b.brk_rn
WHERE l.rn = l.n AND l.n - b.brk_rn >= 7"""

_DAILY = f"WITH {STAGED_CTE}, {FACT_CTE}, {DIM_DATE_CTE}, {MART_COUNTRY_DAILY_CTE}"
_DAILY_ORDER = ("snapshot_date, cases ASC NULLS FIRST, deaths ASC NULLS FIRST, new_cases ASC NULLS FIRST, "
                "new_deaths ASC NULLS FIRST, new_tests ASC NULLS FIRST")

TREND_DIRECTION_SQL = f"""{_DAILY},
numbered AS (SELECT *, row_number() OVER (PARTITION BY country_id ORDER BY {_DAILY_ORDER}) AS rn,
  count(*) OVER (PARTITION BY country_id) AS n FROM daily WHERE country_id IS NOT NULL)
SELECT a.country_id, a.snapshot_date, a.new_cases_7d_avg AS avg_now, b.new_cases_7d_avg AS avg_before,
  CASE WHEN a.new_cases_7d_avg IS NULL OR b.new_cases_7d_avg IS NULL THEN NULL
       WHEN a.new_cases_7d_avg > b.new_cases_7d_avg THEN 'rising'
       WHEN a.new_cases_7d_avg < b.new_cases_7d_avg THEN 'falling' ELSE 'flat' END AS trend
FROM numbered a JOIN numbered b ON a.country_id = b.country_id AND b.rn = a.rn - 7
WHERE a.rn = a.n AND a.n >= 8"""

TOP_AREAS_NEW_CASES_SQL = f"""{_DAILY},
lastrow AS (SELECT country_id, snapshot_date, new_cases_7d_avg FROM daily WHERE country_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country_id ORDER BY snapshot_date DESC, cases DESC NULLS LAST,
    deaths DESC NULLS LAST, new_cases DESC NULLS LAST, new_deaths DESC NULLS LAST, new_tests DESC NULLS LAST) = 1)
SELECT CAST(row_number() OVER (ORDER BY new_cases_7d_avg DESC, country_id) AS INTEGER) AS position,
  country_id, snapshot_date, new_cases_7d_avg
FROM lastrow WHERE new_cases_7d_avg IS NOT NULL ORDER BY new_cases_7d_avg DESC, country_id LIMIT 10"""

GAP_REPORT_SQL = """WITH d AS (SELECT DISTINCT country, snapshot_date FROM snapshot_history WHERE country IS NOT NULL),
p AS (SELECT country, snapshot_date, lag(snapshot_date) OVER (PARTITION BY country ORDER BY snapshot_date) AS prev FROM d)
SELECT country, CAST(prev + 1 AS DATE) AS gap_start, CAST(snapshot_date - 1 AS DATE) AS gap_end,
  CAST(snapshot_date - prev - 1 AS INTEGER) AS days_missing
FROM p WHERE snapshot_date - prev > 1"""

AREA_CHURN_DAILY_SQL = """WITH d AS (SELECT DISTINCT country, snapshot_date FROM snapshot_history WHERE country IS NOT NULL),
s AS (SELECT country, min(snapshot_date) AS f, max(snapshot_date) AS l FROM d GROUP BY country),
days AS (SELECT DISTINCT snapshot_date FROM snapshot_history)
SELECT snapshot_date,
  (SELECT count(*) FROM d WHERE d.snapshot_date = days.snapshot_date) AS areas,
  (SELECT count(*) FROM s WHERE s.f = days.snapshot_date) AS first_seen,
  (SELECT count(*) FROM s WHERE s.l = days.snapshot_date) AS last_seen
FROM days"""

POPULATION_CHANGE_LOG_SQL = f"""WITH {STAGED_CTE},
p AS (SELECT country, snapshot_date, population,
  lag(population) OVER w AS previous_population, lag(snapshot_date) OVER w AS previous_date
  FROM stg WHERE country IS NOT NULL AND population IS NOT NULL
  WINDOW w AS (PARTITION BY country ORDER BY snapshot_date, population))
SELECT * FROM p WHERE previous_population IS NOT NULL AND population <> previous_population"""

AREA_STATE_ASOF_SQL = f"""WITH {STAGED_CTE}
SELECT country, snapshot_date, cases, deaths, recovered, tests, population,
  CAST(DATE '1970-02-15' - snapshot_date AS INTEGER) AS days_stale
FROM stg WHERE country IS NOT NULL AND snapshot_date <= DATE '1970-02-15'
QUALIFY row_number() OVER (PARTITION BY country ORDER BY snapshot_date DESC, cases DESC NULLS LAST,
  deaths DESC NULLS LAST, recovered DESC NULLS LAST, tests DESC NULLS LAST, population DESC NULLS LAST) = 1"""

GLOBAL_TOTALS_CARRY_FORWARD_SQL = f"""WITH {STAGED_CTE},
per_day AS (SELECT country, snapshot_date, cases, deaths, tests FROM stg WHERE country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country, snapshot_date
    ORDER BY cases DESC NULLS LAST, deaths DESC NULLS LAST, tests DESC NULLS LAST) = 1),
cal AS (SELECT CAST(d AS DATE) AS day FROM (SELECT min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM per_day),
  generate_series(lo, hi, INTERVAL 1 DAY) g(d)),
areas AS (SELECT country, min(snapshot_date) AS f FROM per_day GROUP BY country),
grid AS (SELECT c.day, a.country FROM cal c JOIN areas a ON a.f <= c.day),
filled AS (SELECT g.day, g.country, p.snapshot_date, p.cases, p.deaths, p.tests
  FROM grid g ASOF JOIN per_day p ON g.country = p.country AND g.day >= p.snapshot_date)
SELECT day AS snapshot_date, count(*) AS areas_counted,
  count(*) FILTER (WHERE snapshot_date <> day) AS carried_areas,
  CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(deaths) AS BIGINT) AS total_deaths,
  CAST(sum(tests) AS BIGINT) AS total_tests
FROM filled GROUP BY day"""
