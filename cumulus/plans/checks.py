"""The nine declared checks on the dimensions and the fact, and their reports.

Checks: area and date keys unique and not NULL in their dimensions; the
fact's (date, area) grain unique; the fact's keys not NULL and present in
their dimensions. Each report is a DataFrame of violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.quality import (
    check_row, combination_violations, not_null_violations, relationship_violations,
    unique_violations,
)
from cumulus.plans import models
from cumulus.plans.warehouse import stg_covid_countries

DIM_COUNTRY = "int_dim_country"
DIM_DATE = "int_dim_date"
FACT = "int_fct_covid_daily"


def check_suite(countries: DataFrame, dates: DataFrame, fct: DataFrame) -> DataFrame:
    """One report row per declared check: failures and whether it passed."""
    rows = [
        check_row(DIM_COUNTRY, "unique", "country_id", unique_violations(countries, "country_id")),
        check_row(DIM_COUNTRY, "not_null", "country_id", not_null_violations(countries, "country_id")),
        check_row(DIM_DATE, "unique", "date_id", unique_violations(dates, "date_id")),
        check_row(DIM_DATE, "not_null", "date_id", not_null_violations(dates, "date_id")),
        check_row(FACT, "unique_combination", "date_id,country_id",
                  combination_violations(fct, ["date_id", "country_id"])),
        check_row(FACT, "not_null", "country_id", not_null_violations(fct, "country_id")),
        check_row(FACT, "relationships", "country_id",
                  relationship_violations(fct, "country_id", countries, "country_id")),
        check_row(FACT, "not_null", "date_id", not_null_violations(fct, "date_id")),
        check_row(FACT, "relationships", "date_id",
                  relationship_violations(fct, "date_id", dates, "date_id")),
    ]
    return reduce(DataFrame.unionByName, rows)


def _built(spark: SparkSession, root: str):
    """Both dimensions and the fact's rows; no check looks at the deltas."""
    stg = stg_covid_countries(spark, root)
    return models.dim_country(stg), models.dim_date(stg), models.daily_totals(stg)


def check_suite_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the nine checks on the models built from the stored raw history."""
    return check_suite(*_built(spark, root))


def null_key_violations(countries: DataFrame, dates: DataFrame, fct: DataFrame) -> DataFrame:
    """Rows with a NULL key in the four not-NULL checked columns, counted per day."""
    parts = [
        not_null_violations(countries, "country_id").select(
            F.lit(DIM_COUNTRY).alias("model"), F.lit("country_id").alias("column"),
            F.col("last_snapshot_date").alias("snapshot_date")),
        not_null_violations(dates, "date_id").select(
            F.lit(DIM_DATE).alias("model"), F.lit("date_id").alias("column"),
            F.lit(None).cast("date").alias("snapshot_date")),
        not_null_violations(fct, "country_id").select(
            F.lit(FACT).alias("model"), F.lit("country_id").alias("column"),
            F.col("date_id").alias("snapshot_date")),
        not_null_violations(fct, "date_id").select(
            F.lit(FACT).alias("model"), F.lit("date_id").alias("column"),
            F.col("date_id").alias("snapshot_date")),
    ]
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("model", "column", "snapshot_date").agg(F.count(F.lit(1)).alias("rows"))


def null_key_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL-key violations of the models built from the stored raw history."""
    return null_key_violations(*_built(spark, root))


def unique_key_violations(countries: DataFrame, dates: DataFrame) -> DataFrame:
    """Dimension keys occurring more than once (NULL keys are never reported)."""
    c = unique_violations(countries, "country_id").select(
        F.lit(DIM_COUNTRY).alias("model"), F.col("country_id").alias("key_value"), "occurrences")
    d = unique_violations(dates, "date_id").select(
        F.lit(DIM_DATE).alias("model"), F.date_format("date_id", "yyyy-MM-dd").alias("key_value"),
        "occurrences")
    return c.unionByName(d)


def unique_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate dimension keys of the models built from the stored raw history."""
    countries, dates, _ = _built(spark, root)
    return unique_key_violations(countries, dates)


def fact_grain_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """(date, area) pairs occurring more than once in the fact; NULL areas group together."""
    fct = models.daily_totals(stg_covid_countries(spark, root))
    return combination_violations(fct, ["date_id", "country_id"])


def orphan_fact_rows(countries: DataFrame, dates: DataFrame, fct: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL area or date key is missing from its dimension."""
    by_country = relationship_violations(fct, "country_id", countries, "country_id").select(
        F.lit("country_id").alias("column"), "date_id", "country_id")
    by_date = relationship_violations(fct, "date_id", dates, "date_id").select(
        F.lit("date_id").alias("column"), "date_id", "country_id")
    return by_country.unionByName(by_date)


def orphan_fact_report(spark: SparkSession, root: str) -> DataFrame:
    """Orphan fact rows of the models built from the stored raw history."""
    return orphan_fact_rows(*_built(spark, root))
