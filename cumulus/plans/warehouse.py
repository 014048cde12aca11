"""Warehouse tables built from the stored raw history.

Each function takes a Spark session and the folder holding the stored
tables and returns the lazily planned model; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.plans import models
from cumulus.sources.tables import read_table

RAW_TABLE = "snapshot_history"


def raw_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored raw history table."""
    return read_table(spark, root, RAW_TABLE)


def stg_covid_countries(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging of the raw history."""
    return models.stage(raw_history(spark, root))


def int_dim_country(spark: SparkSession, root: str) -> DataFrame:
    """Area dimension from the staged history."""
    return models.dim_country(stg_covid_countries(spark, root))


def int_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension of the observed snapshot days."""
    return models.dim_date(stg_covid_countries(spark, root))


def int_fct_covid_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily fact with deltas."""
    return models.fact(stg_covid_countries(spark, root))


def mart_country_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest state per area with ratios and ranks."""
    stg = stg_covid_countries(spark, root)
    return models.mart_country_latest(models.daily_totals(stg), models.dim_country(stg))


def mart_country_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily series per area with 7-row moving averages."""
    stg = stg_covid_countries(spark, root)
    return models.mart_country_daily(models.fact(stg), models.dim_date(stg))


def mart_global_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily group KPIs."""
    return models.mart_global_daily_kpis(int_fct_covid_daily(spark, root))


def mart_global_test(spark: SparkSession, root: str) -> DataFrame:
    """The second, identically defined KPI mart."""
    return models.mart_global_test(int_fct_covid_daily(spark, root))


def latest_by_deaths_rank(spark: SparkSession, root: str) -> DataFrame:
    """The latest-state mart ordered by deaths-per-million rank, then area.

    A global sort: Spark range-partitions the rows, so no task sorts them all.
    """
    m = mart_country_latest(spark, root)
    return m.orderBy(m["rank_deaths_per_million"].asc_nulls_last(), m["country_id"].asc_nulls_last())


def mart_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the latest-state mart in a repeatable order (a top-k)."""
    return latest_by_deaths_rank(spark, root).limit(n)


def raw_sorted_export(spark: SparkSession, root: str) -> DataFrame:
    """The whole raw history ordered by snapshot day, then area (NULL last)."""
    raw = raw_history(spark, root)
    return raw.orderBy(raw["snapshot_date"].asc_nulls_last(), raw["country"].asc_nulls_last())
