"""Publish the warehouse from dirty raw rows: one name for each area, one row for each area and day.

Rows that can't be used are set aside with the reason, so that nothing vanishes
silently and the checks on the models can pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.joins import if_small, small_side
from cumulus.operators.text import normal_key
from cumulus.plans import models
from cumulus.plans.jobs import publish_models
from cumulus.plans.landing_reports import refreshed_raw_rows
from cumulus.schemas import MEASURE_COLUMNS, RAW_COLUMNS
from cumulus.session import new_work_dir
from cumulus.sinks.tables import publish, read_published

NAMES, RAW, QUARANTINE = "area_names", "clean_raw", "quarantined_rows"
NO_NAME, SEVERAL_ROWS = "no area name", "several rows for one area and day"


def area_names(raw: DataFrame) -> DataFrame:
    """For each exact spelling in ``country`` the ``area`` it belongs to, and its number of ``rows``.

    Spellings that differ only in case, outer white space or Unicode form are one
    area, named by the spelling with the most rows; ties go to the first by code point.
    """
    spellings = raw.where(F.col("country").isNotNull()).groupBy("country").agg(F.count("*").alias("rows"))
    keyed = spellings.withColumn("key", normal_key("country"))
    names = keyed.groupBy("key").agg(F.min(F.struct((-F.col("rows")).alias("n"), "country")).alias("best"))
    return keyed.join(names, "key").select("country", F.col("best.country").alias("area"), "rows")


def named_rows(raw: DataFrame, names: DataFrame) -> DataFrame:
    """The raw rows under their areas' names; rows without a name stay without."""
    areas = if_small(names.select(F.col("country").alias("spelling"), "area"))
    return raw.join(areas, raw["country"] == areas["spelling"], "left").select(
        "snapshot_date", F.col("area").alias("country"), *MEASURE_COLUMNS)


def one_row_a_day(named: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The usable rows, and those set aside with their ``reason``.

    A row that is the only one of its area and day is usable as it stands, so only
    the others are grouped. Of these, repeated rows count once. Two different rows
    for an area and day show in the least and the greatest of them, so no group of
    rows is ever held in one place.
    """
    rows = named.where(F.col("country").isNotNull())
    shared = small_side(rows.groupBy("snapshot_date", "country").agg(F.count("*").alias("n")).where("n > 1")
                        .select(F.col("snapshot_date").alias("day"), F.col("country").alias("area")))
    among = rows["snapshot_date"].eqNullSafe(shared["day"]) & (rows["country"] == shared["area"])
    values = F.struct(*MEASURE_COLUMNS)
    grouped = rows.join(shared, among, "left_semi")
    days = grouped.groupBy("snapshot_date", "country").agg(
        F.min(values).alias("least"), F.max(values).alias("greatest"))
    once = days.where(F.col("least").eqNullSafe(F.col("greatest"))).select("snapshot_date", "country", "least.*")
    torn = days.where(~F.col("least").eqNullSafe(F.col("greatest"))).select("snapshot_date", "country")
    usable = rows.join(shared, among, "left_anti").select(*RAW_COLUMNS).unionByName(once.select(*RAW_COLUMNS))
    several = grouped.join(torn, ["snapshot_date", "country"], "left_semi").select(*RAW_COLUMNS).distinct()
    nameless = named.where(F.col("country").isNull()).select(*RAW_COLUMNS)
    aside = nameless.withColumn("reason", F.lit(NO_NAME)).unionByName(several.withColumn("reason", F.lit(SEVERAL_ROWS)))
    return usable, aside


def publish_clean_warehouse(raw: DataFrame, tables: str) -> DataFrame:
    """Publish names, usable and quarantined rows, then the models and, if all checks pass, the marts.

    Returns the check report; failed checks leave the marts as they were.
    """
    spark = raw.sparkSession
    publish(area_names(raw), tables, NAMES)
    usable, aside = one_row_a_day(named_rows(raw, read_published(spark, tables, NAMES)))
    publish(usable, tables, RAW)
    publish(aside, tables, QUARANTINE)
    return publish_models(models.stage(read_published(spark, tables, RAW)), tables)


def clean_warehouse_publish(spark: SparkSession, root: str) -> DataFrame:
    """The daily mart published from the cleaned raw history, fetched and landed days included."""
    work = new_work_dir(spark, "clean-warehouse")
    refreshed_raw_rows(spark, root).write.parquet(f"{work}/raw")
    report = publish_clean_warehouse(spark.read.parquet(f"{work}/raw"), f"{work}/tables")
    failed = report.where("NOT passed").collect()
    if failed:
        raise RuntimeError(f"the marts are not published: {failed}")
    return read_published(spark, f"{work}/tables", "mart_country_daily")
