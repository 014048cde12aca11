"""Daily case changes far from what an area usually reports on that weekday, for review before publication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.plans import models
from cumulus.plans.landing_reports import refreshed_raw_rows

WEEKS, MIN_COMPARED, FACTOR = 8, 5, 8.0


def _median(values: Column) -> Column:
    """The median of an array without nulls; of an even number of values, the mean of the middle two."""
    ordered, n = F.sort_array(values), F.size(values)
    middle = lambda at: F.get(ordered, F.floor(at / 2).cast("int")).cast("double")
    return (middle(n - 1) + middle(n)) / 2


def implausible_changes(stg: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Days of staged rows whose change in cases is over ``factor`` spreads from the usual one.

    A change is compared with the area's changes on the same weekday of the eight
    weeks before, so later days never affect it. Fewer than five of them don't
    judge a day. A day whose rows disagree on the cases has no value. Each area's
    rows are reduced to one a day before they meet in a window.
    """
    known = stg.where(F.col("country").isNotNull() & F.col("cases").isNotNull())
    daily = known.groupBy("country", "snapshot_date").agg(F.min("cases").alias("cases"), F.max("cases").alias("most")) \
        .where(F.col("cases") == F.col("most")).withColumn("day", F.unix_date("snapshot_date"))
    series = Window.partitionBy("country").orderBy("day")
    changes = daily.withColumn("change", F.when(
        F.lag("day").over(series) == F.col("day") - 1, F.col("cases") - F.lag("cases").over(series)))
    earlier = F.collect_list(F.when(F.col("change").isNotNull(), F.struct("day", "change"))) \
        .over(series.rangeBetween(-7 * WEEKS, -7))
    same_weekday = F.filter("earlier", lambda e: (F.col("day") - e["day"]) % 7 == 0)
    compared = changes.withColumn("earlier", earlier) \
        .withColumn("values", F.transform(same_weekday, lambda e: e["change"])) \
        .withColumn("usual", _median(F.col("values"))) \
        .withColumn("spread", _median(F.transform("values", lambda v: F.abs(v - F.col("usual")))))
    far = F.abs(F.col("change") - F.col("usual")) > factor * F.greatest("spread", F.lit(1.0))
    return compared.where((F.size("values") >= MIN_COMPARED) & far).select(
        F.col("country").alias("country_id"), "snapshot_date", "change", "usual", "spread",
        F.size("values").alias("compared"))


def implausible_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Implausible daily changes in the full raw table: stored history, fetched and landed days."""
    return implausible_changes(models.stage(refreshed_raw_rows(spark, root)))
