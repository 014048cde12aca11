"""By how many days an area's deaths trail its cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.operators.windows import latest_per_key
from cumulus.plans import models
from cumulus.plans.landing_reports import refreshed_raw_rows

MAX_LAG, MIN_DAYS, TIE = 28, 28, 1e-9
INTEGER = "decimal(19,0)"


def calendar_changes(stg: DataFrame) -> DataFrame:
    """Changes of cases and deaths from one calendar day to the next: ``country_id``, ``day``, ``new_cases``, ``new_deaths``.

    Repeated rows of an area and day count once. A change is null where the day
    before has no row or no value.
    """
    named = stg.where(F.col("country").isNotNull())
    once = named.groupBy("country", "snapshot_date").agg(F.max(F.struct("cases", "deaths")).alias("x"))
    w = Window.partitionBy("country").orderBy("snapshot_date")
    follows = F.lag("snapshot_date").over(w) == F.date_sub("snapshot_date", 1)
    change = lambda c: F.when(follows, F.col(f"x.{c}") - F.lag(f"x.{c}").over(w)).alias(f"new_{c}")
    return once.select(F.col("country").alias("country_id"), F.unix_date("snapshot_date").alias("day"),
                       change("cases"), change("deaths"))


def _whole(x: Column) -> Column:
    return x.cast(INTEGER)


def lag_correlations(changes: DataFrame, max_lag: int = MAX_LAG, min_days: int = MIN_DAYS) -> DataFrame:
    """Pearson's ``correlation`` of new cases on a day and new deaths ``lag_days`` later, with the ``days`` behind it.

    Each day looks ahead in its area's own series, so the pairs of days are made
    and summed where the series lies. The sums of products are exact; lags with
    fewer than ``min_days`` days or a constant side are left out.
    """
    ahead = Window.partitionBy("country_id").orderBy("day").rangeBetween(0, max_lag)
    deaths = F.when(F.col("new_deaths").isNotNull(), F.struct(F.col("day").alias("later"), "new_deaths"))
    pairs = changes.withColumn("ahead", F.collect_list(deaths).over(ahead)).where("new_cases IS NOT NULL") \
        .select("country_id", "day", "new_cases", F.explode("ahead").alias("d")).select("*", "d.*")
    lag = F.col("later") - F.col("day")
    x, y = _whole(F.col("new_cases")), _whole(F.col("new_deaths"))
    sums = pairs.groupBy("country_id", lag.alias("lag_days")).agg(
        F.count("*").alias("days"), F.sum(x).alias("x"), F.sum(y).alias("y"),
        F.sum(x * y).alias("xy"), F.sum(x * x).alias("xx"), F.sum(y * y).alias("yy"))
    n = F.col("days").cast("decimal(10,0)")
    about = lambda product, a, b: n * F.col(product) - F.col(a).cast(INTEGER) * F.col(b).cast(INTEGER)
    spread = sums.where(F.col("days") >= min_days).select(
        "country_id", "lag_days", "days", about("xy", "x", "y").cast("double").alias("together"),
        about("xx", "x", "x").cast("double").alias("of_x"), about("yy", "y", "y").cast("double").alias("of_y"))
    return spread.where("of_x > 0 AND of_y > 0").select(
        "country_id", "lag_days", (F.col("together") / F.sqrt("of_x") / F.sqrt("of_y")).alias("correlation"), "days")


def best_lags(correlations: DataFrame) -> DataFrame:
    """Each area's lag of greatest correlation; of those equal to within 1e-9, the smallest."""
    best = F.max("correlation").over(Window.partitionBy("country_id"))
    tied = correlations.withColumn("best", best).where(F.col("correlation") >= F.col("best") - TIE)
    first = latest_per_key(tied.withColumn("o", -F.col("lag_days")), ["country_id"], "o", ["correlation", "days"])
    return first.select("country_id", (-F.col("o")).cast("int").alias("lag_days"), "correlation", "days")


def death_lag_by_area(spark: SparkSession, root: str) -> DataFrame:
    """The lag of each area over the whole raw history, fetched and landed days included."""
    return best_lags(lag_correlations(calendar_changes(models.stage(refreshed_raw_rows(spark, root)))))
