"""Landed-file loads and reports, and the assembled raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.plans import models
from cumulus.plans.warehouse import raw_history
from cumulus.sources.api_log import accepted_snapshot_rows
from cumulus.sources.landing import landed_snapshot_rows, late_versions, rejected_versions


def csv_landing_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of each landed file's latest valid version."""
    return landed_snapshot_rows(spark, root)


def landing_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed versions that fail parsing (quarantined, never loaded)."""
    return rejected_versions(spark, root)


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed versions arriving two or more days after their snapshot day."""
    return late_versions(spark, root)


def refreshed_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored history plus the days loaded from the fetch logs and the landed files.

    A union that keeps every row: nothing is de-duplicated across sources,
    and a day from one source never removes another source's rows.
    """
    return (raw_history(spark, root)
            .unionByName(accepted_snapshot_rows(spark, root))
            .unionByName(landed_snapshot_rows(spark, root)))


def approx_areas_reporting(spark: SparkSession, root: str, rsd: float = 0.01,
                           exact_below: int = 100) -> DataFrame:
    """Approximate distinct areas per day over the refreshed raw rows.

    HyperLogLog++ sketches (relative standard deviation ``rsd``) are merged
    map-side, so per-day work does not depend on how rows spread over days.
    Days whose estimate could be under ``exact_below`` are recounted exactly;
    those days hold few areas by construction, so the recount is cheap.
    """
    raw = refreshed_raw_rows(spark, root).select("snapshot_date", "country")
    est = raw.groupBy("snapshot_date").agg(F.approx_count_distinct("country", rsd).alias("__est"))
    small = est.where(F.col("__est") < F.lit(int(exact_below * 1.5) + 10)).select("snapshot_date")
    exact = (raw.join(small, "snapshot_date", "left_semi").groupBy("snapshot_date")
             .agg(F.count_distinct("country").alias("__exact")))
    out = est.join(exact, "snapshot_date", "left")
    return out.select("snapshot_date",
                      F.coalesce(F.col("__exact"), F.col("__est")).cast("double").alias("approx_areas"))


def approx_cfr_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per day, approximate median and 90th percentile of per-area fatality rates.

    ``percentile_approx`` keeps a mergeable quantile summary per day with
    rank error at most rows / ``accuracy``.
    """
    stg = models.stage(refreshed_raw_rows(spark, root)).where(
        F.col("country").isNotNull() & (F.col("cases") > 0) & F.col("deaths").isNotNull())
    rate = F.col("deaths").cast("double") / F.col("cases").cast("double")
    agg = stg.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("areas"),
        F.percentile_approx(rate, [0.5, 0.9], accuracy).alias("__q"))
    return agg.select("snapshot_date", "areas", F.col("__q")[0].alias("p50_rate"),
                      F.col("__q")[1].alias("p90_rate"))
