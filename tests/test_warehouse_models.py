"""The warehouse models against SQL statements of their results, on stored tables."""

import pytest

from cumulus.plans import checks, checks_sql, jobs, reports, reports_sql, warehouse, warehouse_sql
from tests.compare import assert_same

CASES = [
    (warehouse.stg_covid_countries, warehouse_sql.STG_COVID_COUNTRIES_SQL, None),
    (warehouse.int_dim_country, warehouse_sql.INT_DIM_COUNTRY_SQL, None),
    (warehouse.int_dim_date, warehouse_sql.INT_DIM_DATE_SQL, None),
    (warehouse.int_fct_covid_daily, warehouse_sql.INT_FCT_COVID_DAILY_SQL, None),
    (warehouse.mart_country_latest, warehouse_sql.MART_COUNTRY_LATEST_SQL, None),
    (warehouse.mart_country_daily, warehouse_sql.MART_COUNTRY_DAILY_SQL, None),
    (warehouse.mart_global_daily_kpis, warehouse_sql.MART_GLOBAL_DAILY_KPIS_SQL, None),
    (warehouse.mart_global_test, warehouse_sql.MART_GLOBAL_TEST_SQL, None),
    (warehouse.latest_by_deaths_rank, warehouse_sql.LATEST_BY_DEATHS_RANK_SQL,
     ["rank_deaths_per_million", "country_id"]),
    (warehouse.mart_preview, warehouse_sql.MART_PREVIEW_SQL, ["rank_deaths_per_million", "country_id"]),
    (warehouse.raw_sorted_export, warehouse_sql.RAW_SORTED_EXPORT_SQL, ["snapshot_date", "country"]),
    (checks.check_suite_report, checks_sql.CHECK_SUITE_SQL, None),
    (checks.null_key_report, checks_sql.NULL_KEY_VIOLATIONS_SQL, None),
    (checks.unique_key_report, checks_sql.UNIQUE_KEY_VIOLATIONS_SQL, None),
    (checks.fact_grain_duplicates, checks_sql.FACT_GRAIN_DUPLICATES_SQL, None),
    (checks.orphan_fact_report, checks_sql.ORPHAN_FACT_ROWS_SQL, None),
    (reports.fractional_count_report, reports_sql.FRACTIONAL_COUNT_REPORT_SQL, None),
    (reports.active_consistency_report, reports_sql.ACTIVE_CONSISTENCY_REPORT_SQL, None),
    (reports.rate_consistency_report, reports_sql.RATE_CONSISTENCY_REPORT_SQL, None),
    (reports.staging_overflow_guard, reports_sql.STAGING_OVERFLOW_GUARD_SQL, None),
    (jobs.raw_dedup_compaction, reports_sql.RAW_DEDUP_COMPACTION_SQL, None),
    (reports.daily_row_counts, reports_sql.DAILY_ROW_COUNTS_SQL, None),
    (reports.revision_report, reports_sql.REVISION_REPORT_SQL, None),
    (reports.daily_area_ratios, reports_sql.DAILY_AREA_RATIOS_SQL, None),
    (reports.daily_case_rank, reports_sql.DAILY_CASE_RANK_SQL, None),
    (reports.weekly_area_summary, reports_sql.WEEKLY_AREA_SUMMARY_SQL, None),
    (reports.monthly_global_summary, reports_sql.MONTHLY_GLOBAL_SUMMARY_SQL, None),
    (reports.stale_series_report, reports_sql.STALE_SERIES_REPORT_SQL, None),
    (reports.trend_direction, reports_sql.TREND_DIRECTION_SQL, None),
    (reports.top_areas_new_cases, reports_sql.TOP_AREAS_NEW_CASES_SQL, ["position"]),
    (reports.gap_report, reports_sql.GAP_REPORT_SQL, None),
    (reports.area_churn_daily, reports_sql.AREA_CHURN_DAILY_SQL, None),
    (reports.population_change_log, reports_sql.POPULATION_CHANGE_LOG_SQL, None),
    (reports.area_state_asof, reports_sql.AREA_STATE_ASOF_SQL, None),
    (reports.global_totals_carry_forward, reports_sql.GLOBAL_TOTALS_CARRY_FORWARD_SQL, None),
]


@pytest.mark.parametrize("query,sql,order_by", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, query, sql, order_by):
    assert_same(query(spark, odd_root), sql, odd_root, order_by)


@pytest.mark.parametrize("query,sql,order_by", CASES[:11], ids=[c[0].__name__ for c in CASES[:11]])
def test_matches_sql_at_small_scale(spark, sf_small, query, sql, order_by):
    assert_same(query(spark, sf_small), sql, sf_small, order_by)
