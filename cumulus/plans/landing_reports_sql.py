"""DuckDB SQL stating what the landing reports return, used to test them.

The statements read a view named ``landed_csv``.
"""

from __future__ import annotations

LATE_LANDING_REPORT_SQL = r"""WITH v AS (
  SELECT DISTINCT file_name, landed_at FROM landed_csv
), d AS (
  SELECT file_name, landed_at,
    CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE) AS snapshot_date,
    CAST(row_number() OVER (PARTITION BY file_name ORDER BY landed_at) AS INTEGER) AS version
  FROM v
)
SELECT file_name, landed_at, snapshot_date,
  CAST(CAST(timezone('UTC', landed_at) AS DATE) - snapshot_date AS INTEGER) AS days_late, version
FROM d WHERE CAST(timezone('UTC', landed_at) AS DATE) - snapshot_date >= 2"""
