"""DuckDB SQL stating what the fetch-log reports return, used to test them.

DuckDB's own JSON functions parse the payloads here, independently of
Spark's JSON reader. The statements read views named ``fetch_runs`` and
``api_responses``.
"""

from __future__ import annotations

from cumulus.schemas import FIELD_TO_COLUMN, MEASURE_FIELDS, REQUIRED_FIELDS

_REQUIRED_LIST = "[" + ", ".join(f"'{f}'" for f in REQUIRED_FIELDS) + "]"

_BAD = " + ".join(
    f"(CASE WHEN json_type(body, '$.{f}') IN ('VARCHAR') AND TRY_CAST(json_extract_string(body, '$.{f}') "
    f"AS DECIMAL(38,10)) IS NULL THEN 1 WHEN json_type(body, '$.{f}') IN ('OBJECT', 'ARRAY', 'BOOLEAN') "
    f"THEN 1 ELSE 0 END)" for f in MEASURE_FIELDS)

_VALUES = ", ".join(
    f"TRY_CAST(json_extract_string(body, '$.{f}') AS DECIMAL(38,10)) AS {FIELD_TO_COLUMN[f]}"
    for f in MEASURE_FIELDS)

PARSED_CTE = f"""resp AS (
  SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY requested_at) = 1
),
typed AS (
  SELECT *, coalesce(http_status = 200, false) AS ok_status,
    coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS is_object
  FROM resp
),
parsed AS (
  SELECT *,
    CASE WHEN is_object THEN list_filter({_REQUIRED_LIST}, lambda k: NOT list_contains(json_keys(body), k))
         ELSE {_REQUIRED_LIST} END AS missing,
    CASE WHEN is_object THEN {_BAD} ELSE 0 END AS bad_measures
  FROM typed
),
checked AS (
  SELECT *, ok_status AND is_object AND len(missing) = 0 AND bad_measures = 0 AS valid FROM parsed
),
runs AS (
  SELECT *, CAST(timezone('UTC', started_at) AS DATE) AS snapshot_date FROM fetch_runs
),
wanted AS (SELECT DISTINCT run_id, unnest(list_distinct(requested_keys)) AS requested_key FROM runs),
per_key AS (SELECT run_id, requested_key, max(CAST(valid AS INTEGER)) AS has_valid FROM checked GROUP BY ALL),
keyed AS (
  SELECT w.run_id, count(*) AS n_req, count(p.has_valid) AS answered,
    count(*) FILTER (WHERE p.has_valid = 1) AS valid_keys
  FROM wanted w LEFT JOIN per_key p ON w.run_id = p.run_id AND w.requested_key = p.requested_key
  GROUP BY w.run_id
),
per_run AS (
  SELECT run_id, count(*) AS responses, count(*) FILTER (WHERE NOT ok_status) AS failed_status,
    count(*) FILTER (WHERE ok_status AND NOT is_object) AS invalid_body,
    count(*) FILTER (WHERE ok_status AND is_object AND len(missing) > 0) AS missing_fields
  FROM checked GROUP BY run_id
),
validated AS (
  SELECT r.run_id, r.feed, r.snapshot_date, r.started_at, r.finished_at, r.attempt, r.requested_keys,
    CAST(len(r.requested_keys) AS BIGINT) AS requested, coalesce(k.answered, 0) AS answered,
    coalesce(p.failed_status, 0) AS failed_status, coalesce(p.invalid_body, 0) AS invalid_body,
    coalesce(p.missing_fields, 0) AS missing_fields,
    coalesce(p.responses, 0) > 0 AND coalesce(k.valid_keys, 0) = coalesce(k.n_req, 0) AS accepted
  FROM runs r LEFT JOIN keyed k ON r.run_id = k.run_id LEFT JOIN per_run p ON r.run_id = p.run_id
),
cands AS (
  SELECT v.snapshot_date, json_extract_string(c.body, '$.country') AS country, {_VALUES},
    c.run_id, v.started_at, c.requested_at, c.response_id
  FROM checked c JOIN validated v ON c.run_id = v.run_id WHERE c.valid AND v.accepted
)"""

API_RUN_VALIDATION_SQL = f"""WITH {PARSED_CTE}
SELECT run_id, feed, snapshot_date, requested, answered, failed_status, invalid_body, missing_fields, accepted
FROM validated"""

API_SNAPSHOT_EXTRACT_SQL = f"""WITH {PARSED_CTE}
SELECT snapshot_date, country, {", ".join(FIELD_TO_COLUMN[f] for f in MEASURE_FIELDS)} FROM cands
QUALIFY row_number() OVER (PARTITION BY snapshot_date, country
  ORDER BY started_at DESC, run_id DESC, requested_at DESC, response_id DESC) = 1"""

API_MISSING_KEYS_SQL = f"""WITH {PARSED_CTE}
SELECT response_id, run_id, requested_key, missing FROM checked WHERE ok_status AND len(missing) > 0"""

API_STATUS_DAILY_SQL = f"""WITH {PARSED_CTE}
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, http_status, count(*) AS responses,
  count(DISTINCT requested_key) AS keys FROM resp GROUP BY ALL"""

RUN_RETRY_SUMMARY_SQL = f"""WITH {PARSED_CTE}
SELECT feed, snapshot_date, count(*) AS runs, max(attempt) AS max_attempt,
  count(*) FILTER (WHERE accepted) AS accepted_runs, min(started_at) FILTER (WHERE accepted) AS first_accepted_at,
  count(*) FILTER (WHERE finished_at IS NULL) AS unfinished
FROM validated GROUP BY feed, snapshot_date"""

FEED_MISSING_DAYS_SQL = f"""WITH {PARSED_CTE},
days AS (SELECT feed, snapshot_date, count(*) AS attempts FROM validated GROUP BY ALL
  HAVING count(*) FILTER (WHERE accepted) = 0),
names AS (SELECT v.feed, v.snapshot_date, v.run_id, unnest(v.requested_keys) AS requested_key FROM validated v),
ok AS (SELECT DISTINCT run_id, requested_key FROM checked WHERE ok_status),
never AS (SELECT n.feed, n.snapshot_date, n.requested_key FROM names n
  LEFT JOIN ok o ON n.run_id = o.run_id AND n.requested_key = o.requested_key
  GROUP BY ALL HAVING count(o.run_id) = 0)
SELECT d.feed, d.snapshot_date, d.attempts,
  (SELECT count(*) FROM never x WHERE x.feed = d.feed AND x.snapshot_date = d.snapshot_date) AS never_answered
FROM days d"""

RERUN_VALUE_CHANGES_SQL = f"""WITH {PARSED_CTE},
ranked AS (SELECT *,
  row_number() OVER (PARTITION BY snapshot_date, country ORDER BY started_at, run_id, requested_at, response_id) AS rf,
  row_number() OVER (PARTITION BY snapshot_date, country
    ORDER BY started_at DESC, run_id DESC, requested_at DESC, response_id DESC) AS rl,
  count(DISTINCT run_id) OVER (PARTITION BY snapshot_date, country) AS runs
  FROM cands),
f AS (SELECT * FROM ranked WHERE rf = 1 AND runs >= 2), l AS (SELECT * FROM ranked WHERE rl = 1 AND runs >= 2)
SELECT f.snapshot_date, f.country, f.runs,
  CAST(round(f.cases, 0) AS BIGINT) AS first_cases, CAST(round(l.cases, 0) AS BIGINT) AS last_cases,
  CAST(round(l.cases, 0) AS BIGINT) - CAST(round(f.cases, 0) AS BIGINT) AS cases_change,
  CAST(round(f.deaths, 0) AS BIGINT) AS first_deaths, CAST(round(l.deaths, 0) AS BIGINT) AS last_deaths,
  CAST(round(l.deaths, 0) AS BIGINT) - CAST(round(f.deaths, 0) AS BIGINT) AS deaths_change
FROM f JOIN l ON f.snapshot_date = l.snapshot_date AND f.country IS NOT DISTINCT FROM l.country"""

INTRADAY_SNAPSHOTS_SQL = f"""WITH {PARSED_CTE},
pairs AS (SELECT snapshot_date, country FROM cands GROUP BY ALL HAVING count(DISTINCT run_id) >= 3),
kept AS (SELECT c.* FROM cands c JOIN pairs p ON c.snapshot_date = p.snapshot_date
  AND c.country IS NOT DISTINCT FROM p.country)
SELECT snapshot_date, country, run_id, requested_at, CAST(round(cases, 0) AS BIGINT) AS cases,
  CAST(round(cases, 0) AS BIGINT) - lag(CAST(round(cases, 0) AS BIGINT)) OVER (
    PARTITION BY snapshot_date, country ORDER BY requested_at, run_id, response_id) AS new_since_previous
FROM kept"""

DAILY_SNAPSHOT_LOAD_SQL = f"""WITH {PARSED_CTE},
extracted AS ({API_SNAPSHOT_EXTRACT_SQL[len("WITH " + PARSED_CTE):]})
SELECT snapshot_date, count(*) AS rows_loaded FROM extracted GROUP BY snapshot_date"""
