"""Stream landed CSV file versions into the date-partitioned raw table.

The source is a stream of landed lines (``file_name, landed_at, line_no,
line``) in which every file version arrives whole. All tables only ever gain
rows: each micro-batch writes partitions of its own, and then a log of what now
counts. Readers take the newest entry of the log for each key:

* a file's rows are those of its newest valid version, so a file that lands
  again replaces its earlier rows, whatever the batches and their order;
* an area's fact rows are those of the last batch that touched the area;
* a day's KPIs are those of the last batch that changed the day.

A batch that is stopped halfway has no log entry and changes nothing; when it is
repeated it rewrites its own partitions. So restarts lose and repeat nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.plans import models
from cumulus.schemas import LANDED_CSV_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from cumulus.sinks.tables import path_exists
from cumulus.sinks.versions import BATCH, append_batch, current_rows, newest, same
from cumulus.sources.landing import parse_lines, version_verdicts

FILE, VERSION = "landing_file", "landed_version"


class LandingPaths:
    """Folders of one streaming ingestion: raw table, facts, KPIs, their logs and the quarantine."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.raw = f"{root}/raw"
        self.versions = f"{root}/loaded_versions"
        self.quarantine = f"{root}/quarantine"
        self.fact = f"{root}/fact"
        self.areas = f"{root}/fact_areas"
        self.kpis = f"{root}/kpis"
        self.changed = f"{root}/changed_days"
        self.days = f"{root}/kpi_days"


def apply_batch(batch: DataFrame, batch_id: int, paths: LandingPaths, with_kpis: bool = False) -> None:
    """Load one micro-batch of landed lines (see the module description)."""
    parsed = parse_lines(batch)
    verdicts = version_verdicts(parsed, batch).persist()
    try:
        append_batch(verdicts.where(~F.col("valid")).select("file_name", "landed_at", "bad_lines", "first_bad_line"),
                paths.quarantine, batch_id)
        valid = newest(verdicts.where("valid"), "file_name", "landed_at")
        if valid.isEmpty():
            return
        rows = parsed.join(valid, ["file_name", "landed_at"], "left_semi").select(
            *RAW_COLUMNS, F.col("file_name").alias(FILE), F.col("landed_at").alias(VERSION))
        append_batch(rows, paths.raw, batch_id, ("snapshot_date",))
        append_batch(valid.select(F.col("file_name").alias(FILE), F.col("landed_at").alias(VERSION)), paths.versions, batch_id)
    finally:
        verdicts.unpersist()
    if with_kpis:
        _update_kpis(batch.sparkSession, paths, batch_id)


def _update_kpis(spark: SparkSession, paths: LandingPaths, batch_id: int) -> None:
    """Recomputes the facts of the areas in this batch's files, then the KPIs of days on which these differ."""
    stored = spark.read.parquet(paths.raw)
    files = spark.read.parquet(paths.versions).where(F.col(BATCH) == batch_id).select(FILE)
    areas = stored.join(files, FILE, "left_semi").select("country").distinct()
    raw = loaded_raw_rows(spark, paths)
    columns = models.FACT_COLUMNS
    fact = models.fact(models.stage(raw.join(areas, same(raw, areas, "country"), "left_semi")))
    touched = areas.withColumnRenamed("country", "country_id")
    earlier = spark.read.parquet(paths.areas).where(F.col(BATCH) < batch_id) if path_exists(spark, paths.areas) else None
    append_batch(fact.select(*columns), paths.fact, batch_id)
    written = spark.read.parquet(paths.fact).where(F.col(BATCH) == batch_id)
    signed = written.select(*columns, F.lit(1).alias("sign"))
    if earlier is not None:
        latest = newest(earlier.join(touched, same(earlier, touched, "country_id"), "left_semi"), "country_id", BATCH)
        old = spark.read.parquet(paths.fact)
        before = old.join(latest, same(old, latest, "country_id", BATCH), "left_semi")
        signed = signed.unionByName(before.select(*columns, F.lit(-1).alias("sign")))
    changed = signed.groupBy(*columns).agg(F.sum("sign").alias("sign")).where("sign <> 0").select("date_id").distinct()
    append_batch(changed, paths.changed, batch_id)
    append_batch(touched, paths.areas, batch_id)
    days = spark.read.parquet(paths.changed).where(F.col(BATCH) == batch_id).select("date_id")
    current = current_rows(spark, paths.fact, paths.areas, "country_id", BATCH, fact.schema)
    append_batch(models.daily_kpis(current.join(days, "date_id", "left_semi")), paths.kpis, batch_id)
    append_batch(days.withColumnRenamed("date_id", "snapshot_date"), paths.days, batch_id)


def run_landing_ingest(spark: SparkSession, source: str, paths: LandingPaths, checkpoint: str,
                       files_per_batch: int = 20, with_kpis: bool = False) -> None:
    """Ingests all files in ``source`` that no earlier run with this ``checkpoint`` has; raises if a batch fails."""
    stream = spark.readStream.schema(LANDED_CSV_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True) \
        .foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, paths, with_kpis)).start()
    query.awaitTermination()


def loaded_raw_rows(spark: SparkSession, paths: LandingPaths) -> DataFrame:
    """The raw rows loaded so far (17 raw columns); none before the first valid version."""
    return current_rows(spark, paths.raw, paths.versions, FILE, VERSION, RAW_SCHEMA)


def maintained_kpis(spark: SparkSession, paths: LandingPaths) -> DataFrame:
    """The daily KPIs maintained over the loaded landed rows; none before the first valid version."""
    empty = models.daily_kpis(models.fact(models.stage(spark.createDataFrame([], RAW_SCHEMA))))
    return current_rows(spark, paths.kpis, paths.days, "snapshot_date", BATCH, empty.schema)
