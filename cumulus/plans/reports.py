"""Reports over the raw history and the models built from it.

Every report reads the stored raw history (through staging, the fact or a
mart where the report is defined on them) and returns a lazy DataFrame.
Per-area series work goes through the block-split window operators, and
per-area "latest row" lookups through map-side combined aggregates, so a
hot area never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions import is_whole, iso_week_start, mean_of, round_to_long
from cumulus.operators.ranking import rank_desc
from cumulus.operators.text import normal_key
from cumulus.operators.windows import latest_per_key, order_columns, previous_values
from cumulus.plans import models
from cumulus.plans.models import FACT_TIEBREAK
from cumulus.plans.warehouse import raw_history, stg_covid_countries
from cumulus.schemas import COUNT_COLUMNS, INT_COUNTS

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _unpivot(df: DataFrame, ids: list[str], cols: list[str], name: str, value: str) -> DataFrame:
    return df.unpivot(ids, cols, name, value)


# ---------------------------------------------------------------- raw-row quality

def fractional_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw counts that are not whole numbers, with the whole number staging makes of them."""
    raw = raw_history(spark, root)
    long_ = _unpivot(raw.select("snapshot_date", "country", *COUNT_COLUMNS),
                     ["snapshot_date", "country"], COUNT_COLUMNS, "column_name", "raw_value")
    bad = long_.where(F.col("raw_value").isNotNull() & ~is_whole("raw_value"))
    return bad.select("snapshot_date", "country", "column_name", "raw_value",
                      round_to_long("raw_value").alias("staged_value"))


def key_variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Area names differing only in case, surrounding white space or Unicode form.

    Names are first reduced to one row per exact string (map-side combined),
    so the Python normalisation runs once per distinct name, not per row.
    """
    raw = raw_history(spark, root).where(F.col("country").isNotNull())
    names = raw.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"), F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"))
    names = names.withColumn("normal_key", normal_key(F.col("country")))
    shared = (names.groupBy("normal_key").agg(F.count(F.lit(1)).alias("__variants"))
              .where(F.col("__variants") > 1).select("normal_key"))
    return names.join(shared, "normal_key", "left_semi").select(
        "normal_key", "country", "rows", "first_date", "last_date")


def active_consistency_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose active count disagrees with cases - deaths - recovered, or is negative."""
    raw = raw_history(spark, root)
    r = raw.select("snapshot_date", "country", *[round_to_long(c).alias(c)
                                                  for c in ["cases", "deaths", "recovered", "active"]])
    r = r.where(F.col("cases").isNotNull() & F.col("deaths").isNotNull()
                & F.col("recovered").isNotNull() & F.col("active").isNotNull())
    r = r.withColumn("expected_active", F.col("cases") - F.col("deaths") - F.col("recovered"))
    return r.where((F.col("active") != F.col("expected_active")) | (F.col("active") < 0))


def rate_consistency_report(spark: SparkSession, root: str, tolerance: str = "0.005") -> DataFrame:
    """Raw rows whose per-million case rate strays from cases per million people.

    The test is exact: |rate - cases * 10^6 / population| > tolerance is
    evaluated as |rate * population - cases * 10^6| > tolerance * population.
    """
    raw = raw_history(spark, root).where(
        F.col("cases").isNotNull() & F.col("cases_per_one_million").isNotNull()
        & (F.col("population") > 0))
    lhs = F.col("cases_per_one_million") * F.col("population")
    rhs = F.col("cases") * F.lit(Decimal(1_000_000))
    tol = F.lit(Decimal(tolerance)) * F.col("population")
    expected = F.col("cases").cast("double") * F.lit(1e6) / F.col("population").cast("double")
    flagged = raw.where(F.abs(lhs - rhs) > tol)
    return flagged.select(
        "snapshot_date", "country", "cases_per_one_million", expected.alias("expected"),
        (F.col("cases_per_one_million").cast("double") - expected).alias("difference"))


def staging_overflow_guard(spark: SparkSession, root: str) -> DataFrame:
    """Raw values that staging cannot narrow to 64 or 32 bits after rounding."""
    raw = raw_history(spark, root)
    long_ = _unpivot(raw.select("snapshot_date", "country", *COUNT_COLUMNS),
                     ["snapshot_date", "country"], COUNT_COLUMNS, "column_name", "raw_value")
    rounded = F.round(F.col("raw_value"), 0)
    is_int = F.col("column_name").isin(*INT_COUNTS)
    lo = F.when(is_int, F.lit(Decimal(INT_MIN))).otherwise(F.lit(Decimal(LONG_MIN)))
    hi = F.when(is_int, F.lit(Decimal(INT_MAX))).otherwise(F.lit(Decimal(LONG_MAX)))
    return long_.where(F.col("raw_value").isNotNull() & ((rounded < lo) | (rounded > hi))).select(
        "snapshot_date", "country", "column_name", "raw_value")


def daily_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored raw rows and distinct non-NULL areas per snapshot day."""
    raw = raw_history(spark, root)
    return raw.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("country").alias("areas"))


# ---------------------------------------------------------------- fact-based reports

def revision_report(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows where a cumulative counter fell below the area's previous snapshot."""
    fct = models.fact(stg_covid_countries(spark, root))
    parts = []
    for counter, delta in [("cases", "new_cases"), ("deaths", "new_deaths"),
                           ("recovered", "new_recovered"), ("tests", "new_tests")]:
        parts.append(fct.where(F.col(delta) < 0).select(
            "date_id", "country_id", F.lit(counter).alias("counter"),
            (F.col(counter) - F.col(delta)).alias("previous_value"),
            F.col(counter).alias("value"), F.col(delta).alias("delta")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_area_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Per fact row: fatality, recovery and test positivity ratios."""
    fct = models.daily_totals(stg_covid_countries(spark, root))
    return fct.select("date_id", "country_id", *models.area_ratios(fct))


def daily_case_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row ranked by cumulative cases within its day (NULLs first)."""
    fct = models.daily_totals(stg_covid_countries(spark, root)).select("date_id", "country_id", "cases")
    per_day = fct.groupBy("date_id").agg(F.count(F.lit(1)).alias("areas_that_day"))
    ranked = rank_desc(fct, "cases", "rank_cases", partition_cols=["date_id"])
    return ranked.join(per_day, "date_id", "inner").select(
        "date_id", "country_id", "cases", "rank_cases", "areas_that_day")


def weekly_area_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per area and ISO week: summed changes and the totals at the week's last snapshot."""
    fct = models.fact(stg_covid_countries(spark, root)).withColumn("week_start", iso_week_start("date_id"))
    last = F.max(F.struct(F.col("date_id").alias("d"), F.col("cases").alias("c"), F.col("deaths").alias("x")))
    agg = fct.groupBy("country_id", "week_start").agg(
        F.count(F.lit(1)).alias("snapshots"), F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"), last.alias("__last"))
    return agg.select("country_id", "week_start", "snapshots", "new_cases", "new_deaths",
                      F.col("__last.d").alias("last_date"), F.col("__last.c").alias("cases_at_end"),
                      F.col("__last.x").alias("deaths_at_end"))


def monthly_global_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month: summed deltas, days and areas reporting, mean daily new cases."""
    stg = stg_covid_countries(spark, root)
    fct = models.fact(stg).join(models.dim_date(stg).select("date_id", "year_month"), "date_id", "inner")
    agg = fct.groupBy("year_month").agg(
        F.count_distinct("date_id").alias("snapshot_days"),
        F.count_distinct("country_id").alias("areas_reporting"),
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    return agg.select("year_month", "snapshot_days", "areas_reporting", "new_cases", "new_deaths",
                      mean_of("new_cases", "snapshot_days", 2, "decimal(24,2)").alias("avg_daily_new_cases"))


def stale_series_report(spark: SparkSession, root: str, min_rows: int = 7) -> DataFrame:
    """Areas whose cumulative cases did not change over at least their last ``min_rows`` rows.

    Two aggregates instead of a per-area window: the last row that changed
    (a NULL delta counts as a change) and the rows after it.
    """
    fct = models.fact(stg_covid_countries(spark, root)).where(F.col("country_id").isNotNull())
    order = F.struct(F.col("date_id"), *[F.col(c) for c in FACT_TIEBREAK])
    fct = fct.withColumn("__o", order)
    changed = F.col("new_cases").isNull() | (F.col("new_cases") != 0)
    per_area = fct.groupBy("country_id").agg(
        F.max(F.when(changed, F.col("__o"))).alias("__break"),
        F.max(F.struct(F.col("__o").alias("o"), F.col("cases").alias("cases"))).alias("__last"))
    joined = fct.join(per_area, "country_id", "inner")
    # A repeat of the last changed row follows it and has a delta of 0.
    after = (F.col("__o") > F.col("__break")) | ((F.col("__o") == F.col("__break")) & (F.col("new_cases") == 0))
    run = joined.groupBy("country_id").agg(
        F.count(F.when(after, 1)).cast("int").alias("unchanged_rows"),
        F.first("__break", ignorenulls=True).alias("__break"),
        F.first("__last", ignorenulls=True).alias("__last"))
    return run.where(F.col("unchanged_rows") >= min_rows).select(
        "country_id", F.col("__last.o.date_id").alias("last_snapshot_date"),
        F.col("__last.cases").alias("cases"), "unchanged_rows",
        F.col("__break.date_id").alias("stale_since"))


def trend_direction(spark: SparkSession, root: str, span: int = 7) -> DataFrame:
    """Per area: the latest 7-row average of new cases against the one ``span`` rows earlier."""
    daily = mart_country_daily_rows(spark, root).where(F.col("country_id").isNotNull())
    tiebreak = ["cases", "deaths", "new_cases", "new_deaths", "new_tests"]

    def compute(frame, w):
        return frame.withColumns({
            "__before": F.lag("new_cases_7d_avg", span).over(w),
            "__has_before": F.lag(F.lit(1), span).over(w).isNotNull(),
        })

    lagged = compute(daily, Window.partitionBy("country_id").orderBy(*order_columns("snapshot_date", tiebreak)))
    last = latest_per_key(
        lagged.withColumn("__o", F.struct(F.col("snapshot_date"), *[F.col(c) for c in tiebreak])),
        ["country_id"], "__o", ["new_cases_7d_avg", "__before", "__has_before"])
    last = last.where(F.col("__has_before"))
    now, before = F.col("new_cases_7d_avg"), F.col("__before")
    trend = (F.when(now.isNull() | before.isNull(), F.lit(None).cast("string"))
             .when(now > before, "rising").when(now < before, "falling").otherwise("flat"))
    return last.select("country_id", F.col("__o.snapshot_date").alias("snapshot_date"),
                       now.alias("avg_now"), before.alias("avg_before"), trend.alias("trend"))


def mart_country_daily_rows(spark: SparkSession, root: str) -> DataFrame:
    stg = stg_covid_countries(spark, root)
    return models.mart_country_daily(models.fact(stg), models.dim_date(stg))


def top_areas_new_cases(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` areas with the highest 7-row average of new cases on their latest snapshot."""
    daily = mart_country_daily_rows(spark, root).where(F.col("country_id").isNotNull())
    tiebreak = ["cases", "deaths", "new_cases", "new_deaths", "new_tests"]
    daily = daily.withColumn("__o", F.struct(F.col("snapshot_date"), *[F.col(c) for c in tiebreak]))
    last = latest_per_key(daily, ["country_id"], "__o", ["new_cases_7d_avg"])
    last = last.where(F.col("new_cases_7d_avg").isNotNull()).select(
        "country_id", F.col("__o.snapshot_date").alias("snapshot_date"), "new_cases_7d_avg")
    order = [F.col("new_cases_7d_avg").desc(), F.col("country_id").asc()]
    top = last.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "country_id", "snapshot_date", "new_cases_7d_avg")


# ---------------------------------------------------------------- series reports on raw names

def gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing days inside each area's span of reporting."""
    days = (raw_history(spark, root).where(F.col("country").isNotNull())
            .select("country", "snapshot_date").distinct())
    prev = previous_values(days, ["country"], "snapshot_date", {"snapshot_date": "__prev"}, [])
    gaps = prev.where(F.datediff("snapshot_date", "__prev") > 1)
    return gaps.select("country", F.date_add("__prev", 1).alias("gap_start"),
                       F.date_sub("snapshot_date", 1).alias("gap_end"),
                       (F.datediff("snapshot_date", "__prev") - 1).cast("int").alias("days_missing"))


def area_churn_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: areas reporting, reporting for the first time, and for the last time."""
    days = (raw_history(spark, root).where(F.col("country").isNotNull())
            .select("country", "snapshot_date").distinct())
    span = days.groupBy("country").agg(F.min("snapshot_date").alias("first_date"),
                                       F.max("snapshot_date").alias("last_date"))
    reporting = days.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("areas"))
    first = span.groupBy(F.col("first_date").alias("snapshot_date")).agg(F.count(F.lit(1)).alias("first_seen"))
    last = span.groupBy(F.col("last_date").alias("snapshot_date")).agg(F.count(F.lit(1)).alias("last_seen"))
    all_days = raw_history(spark, root).select("snapshot_date").distinct()
    out = all_days.join(reporting, "snapshot_date", "left").join(first, "snapshot_date", "left") \
        .join(last, "snapshot_date", "left")
    return out.select("snapshot_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                         for c in ["areas", "first_seen", "last_seen"]])


def population_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every change of an area's population between consecutive snapshots."""
    stg = stg_covid_countries(spark, root).where(
        F.col("country").isNotNull() & F.col("population").isNotNull()).select(
        "country", "snapshot_date", "population")
    prev = previous_values(stg, ["country"], "snapshot_date",
                           {"population": "previous_population", "snapshot_date": "previous_date"},
                           ["population"])
    return prev.where(F.col("previous_population").isNotNull()
                      & (F.col("population") != F.col("previous_population"))).select(
        "country", "snapshot_date", "population", "previous_population", "previous_date")


def area_state_asof(spark: SparkSession, root: str, as_of: dt.date | str = "1970-02-15") -> DataFrame:
    """Each area's latest known totals on or before ``as_of``."""
    as_of = F.lit(as_of).cast("date")
    stg = stg_covid_countries(spark, root).where(
        F.col("country").isNotNull() & (F.col("snapshot_date") <= as_of))
    vals = ["cases", "deaths", "recovered", "tests", "population"]
    last = latest_per_key(stg, ["country"], "snapshot_date", vals)
    return last.select("country", "snapshot_date", *vals,
                       F.datediff(as_of, F.col("snapshot_date")).cast("int").alias("days_stale"))


def global_totals_carry_forward(spark: SparkSession, root: str) -> DataFrame:
    """Daily group totals that carry each area's last known totals over days it did not report.

    Instead of expanding every area over every day, each area-day emits the
    change it makes to the running totals (new value minus the value it
    replaces); a running sum of the per-day changes over the calendar gives
    the totals. Work grows with the rows, not with areas times days.
    """
    stg = stg_covid_countries(spark, root).where(F.col("country").isNotNull())
    vals = ["cases", "deaths", "tests"]
    # One row per area and day (tied rows are identical; otherwise any).
    per_day = latest_per_key(
        stg.withColumn("__v", F.struct(*[F.col(c) for c in vals])),
        ["country", "snapshot_date"], "__v", [])
    per_day = per_day.select("country", "snapshot_date", *[F.col(f"__v.{c}").alias(c) for c in vals])
    prev = previous_values(per_day, ["country"], "snapshot_date",
                           {**{c: f"__prev_{c}" for c in vals}, "snapshot_date": "__prev_date"}, vals)
    first = F.col("__prev_date").isNull()
    changes = prev.select(
        "snapshot_date",
        F.when(first, 1).otherwise(0).alias("d_areas"),
        *[(F.coalesce(F.col(c), F.lit(0)) - F.coalesce(F.col(f"__prev_{c}"), F.lit(0))).alias(f"d_{c}")
          for c in vals],
        *[(F.col(c).isNotNull().cast("int") - F.when(first, 0).otherwise(
            F.col(f"__prev_{c}").isNotNull().cast("int"))).alias(f"dn_{c}") for c in vals])
    per_date = changes.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("reported"), F.sum("d_areas").alias("d_areas"),
        *[F.sum(f"d_{c}").alias(f"d_{c}") for c in vals], *[F.sum(f"dn_{c}").alias(f"dn_{c}") for c in vals])
    bounds = per_date.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("snapshot_date"))
    days = calendar.join(per_date, "snapshot_date", "left")
    # The calendar has one row per day, so a running sum over it is small.
    w = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = days.select(
        "snapshot_date", F.coalesce(F.col("reported"), F.lit(0)).alias("reported"),
        F.sum(F.coalesce(F.col("d_areas"), F.lit(0))).over(w).alias("areas_counted"),
        *[F.sum(F.coalesce(F.col(f"d_{c}"), F.lit(0))).over(w).alias(f"t_{c}") for c in vals],
        *[F.sum(F.coalesce(F.col(f"dn_{c}"), F.lit(0))).over(w).alias(f"n_{c}") for c in vals])
    return run.select(
        "snapshot_date", F.col("areas_counted").cast("long").alias("areas_counted"),
        (F.col("areas_counted") - F.col("reported")).cast("long").alias("carried_areas"),
        *[F.when(F.col(f"n_{c}") > 0, F.col(f"t_{c}")).cast("long").alias(f"total_{c}") for c in vals])
