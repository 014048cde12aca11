"""DuckDB SQL stating what the check reports return, used to test them."""

from __future__ import annotations

from cumulus.plans.warehouse_sql import DIM_COUNTRY_CTE, DIM_DATE_CTE, FACT_CTE, STAGED_CTE

_BUILT = f"WITH {STAGED_CTE}, {FACT_CTE}, {DIM_COUNTRY_CTE}, {DIM_DATE_CTE}"

CHECK_SUITE_SQL = f"""{_BUILT}
SELECT model, "check", "column", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 'int_dim_country' AS model, 'unique' AS "check", 'country_id' AS "column",
    (SELECT count(*) FROM (SELECT country_id FROM dim_country WHERE country_id IS NOT NULL
       GROUP BY country_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'int_dim_country', 'not_null', 'country_id',
    (SELECT count(*) FROM dim_country WHERE country_id IS NULL)
  UNION ALL SELECT 'int_dim_date', 'unique', 'date_id',
    (SELECT count(*) FROM (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL
       GROUP BY date_id HAVING count(*) > 1))
  UNION ALL SELECT 'int_dim_date', 'not_null', 'date_id',
    (SELECT count(*) FROM dim_date WHERE date_id IS NULL)
  UNION ALL SELECT 'int_fct_covid_daily', 'unique_combination', 'date_id,country_id',
    (SELECT count(*) FROM (SELECT date_id, country_id FROM fct GROUP BY date_id, country_id
       HAVING count(*) > 1))
  UNION ALL SELECT 'int_fct_covid_daily', 'not_null', 'country_id',
    (SELECT count(*) FROM fct WHERE country_id IS NULL)
  UNION ALL SELECT 'int_fct_covid_daily', 'relationships', 'country_id',
    (SELECT count(*) FROM fct WHERE country_id IS NOT NULL
       AND country_id NOT IN (SELECT country_id FROM dim_country WHERE country_id IS NOT NULL))
  UNION ALL SELECT 'int_fct_covid_daily', 'not_null', 'date_id',
    (SELECT count(*) FROM fct WHERE date_id IS NULL)
  UNION ALL SELECT 'int_fct_covid_daily', 'relationships', 'date_id',
    (SELECT count(*) FROM fct WHERE date_id IS NOT NULL
       AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL))
) t"""

NULL_KEY_VIOLATIONS_SQL = f"""{_BUILT}
SELECT model, "column", snapshot_date, count(*) AS rows FROM (
  SELECT 'int_dim_country' AS model, 'country_id' AS "column", last_snapshot_date AS snapshot_date
    FROM dim_country WHERE country_id IS NULL
  UNION ALL SELECT 'int_dim_date', 'date_id', CAST(NULL AS DATE) FROM dim_date WHERE date_id IS NULL
  UNION ALL SELECT 'int_fct_covid_daily', 'country_id', date_id FROM fct WHERE country_id IS NULL
  UNION ALL SELECT 'int_fct_covid_daily', 'date_id', date_id FROM fct WHERE date_id IS NULL
) GROUP BY ALL"""

UNIQUE_KEY_VIOLATIONS_SQL = f"""{_BUILT}
SELECT 'int_dim_country' AS model, country_id AS key_value, count(*) AS occurrences
  FROM dim_country WHERE country_id IS NOT NULL GROUP BY country_id HAVING count(*) > 1
UNION ALL
SELECT 'int_dim_date', strftime(date_id, '%Y-%m-%d'), count(*)
  FROM dim_date WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1"""

FACT_GRAIN_DUPLICATES_SQL = f"""WITH {STAGED_CTE}, {FACT_CTE}
SELECT date_id, country_id, count(*) AS occurrences FROM fct
GROUP BY date_id, country_id HAVING count(*) > 1"""

ORPHAN_FACT_ROWS_SQL = f"""{_BUILT}
SELECT 'country_id' AS "column", date_id, country_id FROM fct
  WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM dim_country WHERE country_id IS NOT NULL)
UNION ALL
SELECT 'date_id', date_id, country_id FROM fct
  WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)"""
