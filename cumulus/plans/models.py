"""The warehouse models: staging, two dimensions, the daily fact and four marts.

Each model is a plain function of DataFrames, so one Spark plan covers the
whole lineage and Catalyst prunes and pushes down across model boundaries.

    raw history -> stg_covid_countries -> int_dim_country, int_dim_date, int_fct_covid_daily
    fact + area dimension -> mart_country_latest
    fact + date dimension -> mart_country_daily
    fact -> mart_global_daily_kpis, mart_global_test
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions import (
    iso_weekday, round_to_int, round_to_long, safe_ratio, year_month_label,
)
from cumulus.operators.ranking import rank_desc
from cumulus.operators.windows import (
    cumulative_to_delta, latest_per_key, moving_average,
)
from cumulus.schemas import (
    CUMULATIVE_COUNTERS, FACT_COLUMNS, INT_COUNTS, LONG_COUNTS, RATE_COLUMNS, RAW_DECIMAL,
    STAGED_COLUMNS,
)

# Columns that break ties between fact rows of one area and day, so that the
# row order (and so every delta) is the same on every run.
FACT_TIEBREAK = ["cases", "deaths", "recovered", "tests", "active", "critical"] + RATE_COLUMNS


def stage(raw: DataFrame, *keep: str) -> DataFrame:
    """Typed staging at the raw grain: counts rounded to whole numbers.

    No row is filtered or de-duplicated and area names are kept as given.
    Columns named in ``keep`` are passed on.
    A people-per-event figure beyond 32 bits raises rather than turning NULL.
    """
    exprs = {"snapshot_date": F.col("snapshot_date").cast("date"),
             "country": F.col("country").cast("string")}
    exprs.update({c: round_to_long(c) for c in LONG_COUNTS})
    exprs.update({c: F.col(c).cast(RAW_DECIMAL) for c in RATE_COLUMNS})
    exprs.update({c: round_to_int(c) for c in INT_COUNTS})
    return raw.select(*[exprs[c].alias(c) for c in STAGED_COLUMNS], *keep)


def dim_country(stg: DataFrame) -> DataFrame:
    """One row per exact area name with the population of its newest snapshot."""
    latest = latest_per_key(stg, ["country"], "snapshot_date", ["population"])
    return latest.select(F.col("country").alias("country_id"), "population",
                         F.col("snapshot_date").alias("last_snapshot_date"))


def dim_date(stg: DataFrame) -> DataFrame:
    """One row per observed snapshot day with calendar parts."""
    days = stg.select(F.col("snapshot_date").alias("date_id")).distinct()
    d = F.col("date_id")
    return days.select(
        d, F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        iso_weekday(d).alias("day_of_week"), year_month_label(d).alias("year_month"))


def daily_totals(stg: DataFrame, *keep: str) -> DataFrame:
    """The fact's rows without deltas, for models that need no other row of an area, and the columns in ``keep``."""
    return stg.select(
        F.col("snapshot_date").alias("date_id"), F.col("country").alias("country_id"),
        "cases", "deaths", "recovered", "active", "critical", "tests", *RATE_COLUMNS, *keep)


def unnamed_blocks(day: str) -> dict[str, Column]:
    """How area series are split for windows ordered by ``day``, then ``cases``.

    An area has about one row a day, so its series stays whole. Rows without an
    area name form one series that grows with the data: it is split by day and
    by the magnitude of its cases.
    """
    magnitude = F.floor(32 * F.log2(1 + F.greatest(F.col("cases"), F.lit(0)).cast("double"))) + 1
    magnitude = F.when(F.col("cases").isNull(), 0).otherwise(magnitude)
    return {"block": F.unix_date(day).cast("long") * 4096 + magnitude, "split": F.col("country_id").isNull()}


def fact(stg: DataFrame) -> DataFrame:
    """Daily fact: totals, source rates and deltas from the area's previous row."""
    out = cumulative_to_delta(daily_totals(stg), ["country_id"], "date_id", CUMULATIVE_COUNTERS,
                              FACT_TIEBREAK, **unnamed_blocks("date_id"))
    return out.select(*FACT_COLUMNS)


def area_ratios(df: DataFrame, population_col: str | None = None) -> list:
    """The four ratio columns of the latest-state mart."""
    cols = [
        safe_ratio("deaths", "cases").alias("case_fatality_rate"),
        safe_ratio("recovered", "cases").alias("recovery_rate"),
        safe_ratio("cases", "tests").alias("test_positivity_rate"),
    ]
    if population_col:
        cols.append(safe_ratio("cases", population_col).alias("pct_population_infected"))
    return cols


MART_COUNTRY_LATEST_COLUMNS = [
    "country_id", "snapshot_date", "population", "cases", "deaths", "recovered", "active",
    "critical", "tests", "case_fatality_rate", "recovery_rate", "test_positivity_rate",
    "pct_population_infected", "cases_per_one_million", "deaths_per_one_million",
    "tests_per_one_million", "rank_cases", "rank_deaths_per_million",
]


def mart_country_latest(fct: DataFrame, countries: DataFrame) -> DataFrame:
    """Each area's newest fact rows with ratios, source rates and global ranks.

    The fact is joined once to the area dimension on the area and its last
    snapshot date. Ranks are taken over all output rows, largest first, with
    NULLs ahead of every number.
    """
    f = fct.alias("f")
    c = countries.alias("c")
    latest = f.join(c, (F.col("f.country_id") == F.col("c.country_id"))
                    & (F.col("f.date_id") == F.col("c.last_snapshot_date")), "inner")
    latest = latest.select(
        F.col("f.country_id").alias("country_id"), F.col("f.date_id").alias("snapshot_date"),
        F.col("c.population").alias("population"),
        *[F.col(f"f.{x}").alias(x) for x in ["cases", "deaths", "recovered", "active", "critical", "tests",
                                              "cases_per_one_million", "deaths_per_one_million",
                                              "tests_per_one_million"]])
    latest = latest.select("*", *area_ratios(latest, "population"))
    ranked = rank_desc(latest, "cases", "rank_cases")
    ranked = rank_desc(ranked, "deaths_per_one_million", "rank_deaths_per_million")
    return ranked.select(*MART_COUNTRY_LATEST_COLUMNS)


def mart_country_daily(fct: DataFrame, dates: DataFrame) -> DataFrame:
    """Daily series per area with calendar fields and 7-row moving averages."""
    joined = fct.join(dates.select("date_id", "year", "month", "year_month"), "date_id", "inner")
    base = joined.select(
        F.col("date_id").alias("snapshot_date"), "year", "month", "year_month", "country_id",
        "cases", "deaths", "new_cases", "new_deaths", "new_tests")
    tiebreak = ["cases", "deaths", "new_cases", "new_deaths", "new_tests"]
    out = moving_average(base, ["country_id"], "snapshot_date",
                         {"new_cases": "new_cases_7d_avg", "new_deaths": "new_deaths_7d_avg"},
                         tiebreak, rows=7, scale=2, **unnamed_blocks("snapshot_date"))
    return out.select("snapshot_date", "year", "month", "year_month", "country_id", "cases", "deaths",
                      "new_cases", "new_deaths", "new_tests", "new_cases_7d_avg", "new_deaths_7d_avg")


KPI_COLUMNS = [
    "snapshot_date", "countries_reporting", "total_cases", "total_deaths", "total_recovered",
    "total_active", "total_tests", "new_cases", "new_deaths", "case_fatality_rate",
    "test_positivity_rate",
]


def daily_kpis(fct: DataFrame) -> DataFrame:
    """Per day: areas reporting, summed totals and deltas, pooled rates.

    Only rows dated that day count. Sums skip NULLs and an all-NULL group
    gives NULL. The rates are exact quotients of the sums, not means of rates.
    """
    agg = fct.groupBy("date_id").agg(
        F.count_distinct("country_id").cast("long").alias("countries_reporting"),
        F.sum("cases").alias("total_cases"),
        F.sum("deaths").alias("total_deaths"),
        F.sum("recovered").alias("total_recovered"),
        F.sum("active").alias("total_active"),
        F.sum("tests").alias("total_tests"),
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
    )
    return agg.select(
        F.col("date_id").alias("snapshot_date"), "countries_reporting", "total_cases", "total_deaths",
        "total_recovered", "total_active", "total_tests", "new_cases", "new_deaths",
        safe_ratio("total_deaths", "total_cases").alias("case_fatality_rate"),
        safe_ratio("total_cases", "total_tests").alias("test_positivity_rate"))


def mart_global_daily_kpis(fct: DataFrame) -> DataFrame:
    """The daily group KPI mart."""
    return daily_kpis(fct)


def mart_global_test(fct: DataFrame) -> DataFrame:
    """A second mart with the same definition as the daily KPIs, built on its own."""
    return daily_kpis(fct)
