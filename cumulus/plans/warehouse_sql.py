"""DuckDB SQL stating what the warehouse models return, used to test them.

The statements read the raw history as a view named ``snapshot_history``.
DuckDB divides decimals as doubles, so quotients are computed on 128-bit
integers: ``round(a / b, 4)`` half away from zero is
``sign(a)·sign(b)·((|a|·20000 + |b|) div (2·|b|)) / 10^4``.
"""

from __future__ import annotations


def exact_ratio(a: str, b: str, places: int, out: str) -> str:
    """Quotient with exact decimal output (divides an exact integer by 10^places)."""
    scale = 10 ** places
    q = (f"sign({a}) * sign({b}) * ((abs(CAST({a} AS HUGEINT)) * {2 * scale} + abs(CAST({b} AS HUGEINT)))"
         f" // (2 * abs(CAST({b} AS HUGEINT))))")
    return (f"(CASE WHEN ({b}) = 0 OR ({a}) IS NULL OR ({b}) IS NULL THEN NULL ELSE "
            f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST('1e-{places}' AS DECIMAL(38,{places})) AS {out}) END)")


def r4(a: str, b: str) -> str:
    return exact_ratio(a, b, 4, "DECIMAL(24,4)")


def r2(a: str, b: str, out: str = "DECIMAL(22,2)") -> str:
    return exact_ratio(a, b, 2, out)


def _long(c: str) -> str:
    return f"CAST(round({c}, 0) AS BIGINT) AS {c}"


def _int(c: str) -> str:
    return f"CAST(round({c}, 0) AS INTEGER) AS {c}"


STAGED_CTE = f"""stg AS (
  SELECT snapshot_date, country,
    {_long('cases')}, {_long('deaths')}, {_long('recovered')}, {_long('active')},
    {_long('critical')}, {_long('tests')}, {_long('population')},
    cases_per_one_million, deaths_per_one_million, tests_per_one_million,
    active_per_one_million, recovered_per_one_million,
    {_int('one_case_per_people')}, {_int('one_death_per_people')}, {_int('one_test_per_people')}
  FROM snapshot_history
)"""

FACT_ORDER = ("date_id, cases ASC NULLS FIRST, deaths ASC NULLS FIRST, recovered ASC NULLS FIRST, "
              "tests ASC NULLS FIRST, active ASC NULLS FIRST, critical ASC NULLS FIRST, "
              "cases_per_one_million ASC NULLS FIRST, deaths_per_one_million ASC NULLS FIRST, "
              "tests_per_one_million ASC NULLS FIRST, active_per_one_million ASC NULLS FIRST, "
              "recovered_per_one_million ASC NULLS FIRST")

FACT_CTE = f"""fct AS (
  SELECT date_id, country_id, cases, deaths, recovered, active, critical, tests,
    cases - lag(cases) OVER w AS new_cases,
    deaths - lag(deaths) OVER w AS new_deaths,
    recovered - lag(recovered) OVER w AS new_recovered,
    tests - lag(tests) OVER w AS new_tests,
    cases_per_one_million, deaths_per_one_million, tests_per_one_million,
    active_per_one_million, recovered_per_one_million
  FROM (SELECT snapshot_date AS date_id, country AS country_id, * EXCLUDE (snapshot_date, country) FROM stg)
  WINDOW w AS (PARTITION BY country_id ORDER BY {FACT_ORDER})
)"""

DIM_COUNTRY_CTE = """dim_country AS (
  SELECT country AS country_id,
    max(population) FILTER (WHERE snapshot_date = last_date) AS population,
    max(last_date) AS last_snapshot_date
  FROM (SELECT *, max(snapshot_date) OVER (PARTITION BY country) AS last_date FROM stg)
  GROUP BY country
)"""

DIM_DATE_CTE = """dim_date AS (
  SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
    CAST(day(date_id) AS INTEGER) AS day, CAST(isodow(date_id) AS INTEGER) AS day_of_week,
    strftime(date_id, '%Y-%m') AS year_month
  FROM (SELECT DISTINCT snapshot_date AS date_id FROM stg)
)"""

STG_COVID_COUNTRIES_SQL = f"WITH {STAGED_CTE} SELECT * FROM stg"

INT_DIM_COUNTRY_SQL = f"WITH {STAGED_CTE}, {DIM_COUNTRY_CTE} SELECT * FROM dim_country"

INT_DIM_DATE_SQL = f"WITH {STAGED_CTE}, {DIM_DATE_CTE} SELECT * FROM dim_date"

INT_FCT_COVID_DAILY_SQL = f"WITH {STAGED_CTE}, {FACT_CTE} SELECT * FROM fct"

MART_COUNTRY_LATEST_CTE = f"""latest AS (
  SELECT f.country_id, f.date_id AS snapshot_date, c.population, f.cases, f.deaths, f.recovered,
    f.active, f.critical, f.tests,
    {r4('f.deaths', 'f.cases')} AS case_fatality_rate,
    {r4('f.recovered', 'f.cases')} AS recovery_rate,
    {r4('f.cases', 'f.tests')} AS test_positivity_rate,
    {r4('f.cases', 'c.population')} AS pct_population_infected,
    f.cases_per_one_million, f.deaths_per_one_million, f.tests_per_one_million
  FROM fct f JOIN dim_country c ON f.country_id = c.country_id AND f.date_id = c.last_snapshot_date
),
mart AS (
  SELECT *, CAST(rank() OVER (ORDER BY cases DESC NULLS FIRST) AS BIGINT) AS rank_cases,
    CAST(rank() OVER (ORDER BY deaths_per_one_million DESC NULLS FIRST) AS BIGINT) AS rank_deaths_per_million
  FROM latest
)"""

MART_COUNTRY_LATEST_SQL = (f"WITH {STAGED_CTE}, {FACT_CTE}, {DIM_COUNTRY_CTE}, {MART_COUNTRY_LATEST_CTE} "
                           "SELECT * FROM mart")

LATEST_BY_DEATHS_RANK_SQL = (f"WITH {STAGED_CTE}, {FACT_CTE}, {DIM_COUNTRY_CTE}, {MART_COUNTRY_LATEST_CTE} "
                             "SELECT * FROM mart ORDER BY rank_deaths_per_million, country_id")

MART_PREVIEW_SQL = (f"WITH {STAGED_CTE}, {FACT_CTE}, {DIM_COUNTRY_CTE}, {MART_COUNTRY_LATEST_CTE} "
                    "SELECT * FROM mart ORDER BY rank_deaths_per_million, country_id LIMIT 5")

MART_COUNTRY_DAILY_CTE = f"""daily AS (
  SELECT date_id AS snapshot_date, year, month, year_month, country_id, cases, deaths,
    new_cases, new_deaths, new_tests,
    {r2('sum(new_cases) OVER w7', 'count(new_cases) OVER w7')} AS new_cases_7d_avg,
    {r2('sum(new_deaths) OVER w7', 'count(new_deaths) OVER w7')} AS new_deaths_7d_avg
  FROM fct JOIN dim_date USING (date_id)
  WINDOW w7 AS (PARTITION BY country_id ORDER BY date_id, cases ASC NULLS FIRST, deaths ASC NULLS FIRST,
    new_cases ASC NULLS FIRST, new_deaths ASC NULLS FIRST, new_tests ASC NULLS FIRST
    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)"""

MART_COUNTRY_DAILY_SQL = (f"WITH {STAGED_CTE}, {FACT_CTE}, {DIM_DATE_CTE}, {MART_COUNTRY_DAILY_CTE} "
                          "SELECT * FROM daily")

KPI_CTE = f"""kpis AS (
  SELECT date_id AS snapshot_date, count(DISTINCT country_id) AS countries_reporting,
    CAST(sum(cases) AS BIGINT) AS total_cases, CAST(sum(deaths) AS BIGINT) AS total_deaths,
    CAST(sum(recovered) AS BIGINT) AS total_recovered, CAST(sum(active) AS BIGINT) AS total_active,
    CAST(sum(tests) AS BIGINT) AS total_tests, CAST(sum(new_cases) AS BIGINT) AS new_cases,
    CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
    {r4('sum(deaths)', 'sum(cases)')} AS case_fatality_rate,
    {r4('sum(cases)', 'sum(tests)')} AS test_positivity_rate
  FROM fct GROUP BY date_id
)"""

MART_GLOBAL_DAILY_KPIS_SQL = f"WITH {STAGED_CTE}, {FACT_CTE}, {KPI_CTE} SELECT * FROM kpis"

MART_GLOBAL_TEST_SQL = MART_GLOBAL_DAILY_KPIS_SQL

RAW_SORTED_EXPORT_SQL = "SELECT * FROM snapshot_history ORDER BY snapshot_date, country NULLS LAST"
