"""Warehouse jobs that write: the daily load, the full refresh, incremental merges.

Each job writes under a work folder on shared storage (``spark.checkpoint.dir``)
and returns a lazy DataFrame over
what it wrote. The raw table is partitioned by snapshot day and by source
(``history``, ``api``, ``landing``), so a load replaces only its own source's
days and never another source's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from cumulus.operators.joins import if_small
from cumulus.operators.quality import CHECK_REPORT_SCHEMA
from cumulus.operators.windows import latest_per_key, null_safe_on
from cumulus.plans import checks, models
from cumulus.plans.warehouse import raw_history
from cumulus.schemas import RAW_COLUMNS, RAW_SCHEMA
from cumulus.session import new_work_dir
from cumulus.sinks.tables import ensure_table, path_exists, publish, read_published, replace_partitions
from cumulus.sinks.versions import BATCH, append_batch, current_rows, next_batch, write_batch
from cumulus.sources.api_log import accepted_snapshot_rows
from cumulus.sources.landing import landed_snapshot_rows

SOURCE, LOAD = "source", "load"
BUCKET = "area_bucket"
BUCKETS = 64
COPIES = "copies"
#: Catalog name under which the full refresh publishes staging.
STAGING_VIEW = "stg_covid_countries"
#: Stands for a quoted empty string while a CSV file is read.
EMPTY = "\x00"


# ---------------------------------------------------------------- raw table

def ensure_raw_table(spark: SparkSession, path: str, history: DataFrame) -> None:
    """Create the date-partitioned raw table from the stored history unless it exists."""
    ensure_table(history.select(*RAW_COLUMNS, F.lit("history").alias(SOURCE)), path,
                 ["snapshot_date", SOURCE])


def load_source_days(rows: DataFrame, path: str, source: str) -> None:
    """Replace the given source's rows for each day present in ``rows``; keep all else."""
    replace_partitions(rows.select(*RAW_COLUMNS, F.lit(source).alias(SOURCE)), path, ["snapshot_date", SOURCE])


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def raw_history_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The raw table after loading the fetched and the landed days beside the stored history."""
    raw_path = f"{new_work_dir(spark, 'raw-refresh')}/raw"
    refresh_raw_table(spark, root, raw_path)
    return read_raw(spark, raw_path)


def compact_repeats(spark: SparkSession, path: str) -> DataFrame:
    """Leave one of each set of equal rows in a raw table that counts ``copies``.

    NULL matches NULL. Only days that hold repeats are rewritten, so a second
    run changes nothing. Returns the table.
    """
    table = spark.read.schema(StructType([*RAW_SCHEMA.fields, StructField(COPIES, LongType())])).parquet(path)
    once = table.groupBy(*RAW_COLUMNS).agg(F.sum(COPIES).alias(COPIES), F.count(F.lit(1)).alias("stored"))
    days = once.where("stored > 1").select(F.col("snapshot_date").alias("day")).distinct()
    staged = f"{new_work_dir(spark, 'compaction')}/days"
    once.join(days, once["snapshot_date"].eqNullSafe(days["day"]), "left_semi").drop("stored").write.parquet(staged)
    replace_partitions(spark.read.parquet(staged), path, ["snapshot_date"])
    return spark.read.schema(table.schema).parquet(path).select(*RAW_COLUMNS, COPIES)


def raw_dedup_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The stored history as a table without repeated rows, with the number of copies of each."""
    path = f"{new_work_dir(spark, 'compacted')}/raw"
    ensure_table(raw_history(spark, root).select(*RAW_COLUMNS, F.lit(1).cast("long").alias(COPIES)), path, ["snapshot_date"])
    return compact_repeats(spark, path)


# ---------------------------------------------------------------- daily load

def land_daily_csv(rows: DataFrame, landing: str) -> None:
    """Write one CSV file per snapshot day (UTF-8, header, 17 raw columns), values exactly as given."""
    (rows.select(*RAW_COLUMNS, F.col("snapshot_date").alias("day")).repartition("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day")
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(landing))


def read_landed_csv(spark: SparkSession, landing: str) -> DataFrame:
    """Read the dated CSV folders back, binding columns by position to the raw schema.

    A quoted empty name stays an empty string; an empty field is NULL. ``day`` names the folder.
    """
    schema = StructType([*RAW_SCHEMA.fields, StructField("day", DateType())])
    df = (spark.read.schema(schema).option("header", True).option("escape", '"').option("emptyValue", EMPTY)
          .option("multiLine", True).option("mode", "FAILFAST").csv(landing))
    return df.withColumn("country", F.when(F.col("country") == EMPTY, F.lit("")).otherwise(F.col("country")))


def replace_days(rows: DataFrame, raw_path: str) -> None:
    """Replace all stored rows of the days in ``rows`` in one step; all other days stay.

    The rows are added beside the old ones and count from their days' entry in
    the log on. A load that fails before it leaves every day as it was.
    """
    spark, log = rows.sparkSession, f"{raw_path}_days"
    batch = next_batch(spark, log)
    append_batch(rows.select(*RAW_COLUMNS), raw_path, batch, ("snapshot_date",))
    written = spark.read.parquet(raw_path).where(F.col(BATCH) == batch)
    append_batch(written.select("snapshot_date").distinct(), log, batch)


def read_days(spark: SparkSession, raw_path: str) -> DataFrame:
    """The current rows of a raw table kept by ``replace_days``."""
    return current_rows(spark, raw_path, f"{raw_path}_days", "snapshot_date", BATCH, RAW_SCHEMA)


def load_fetched_days(spark: SparkSession, root: str, raw_path: str, landing: str) -> DataFrame:
    """Fetch logs -> accepted rows -> dated CSVs -> day replacement in the raw table.

    The raw table starts as the stored history. Returns the stored row count of
    each loaded day, read back from the table.
    """
    if not path_exists(spark, f"{raw_path}_days"):
        replace_days(raw_history(spark, root), raw_path)
    fetched = accepted_snapshot_rows(spark, root)
    land_daily_csv(fetched, landing)
    fetched_days = fetched.select(F.col("snapshot_date").alias("day")).distinct()
    day_rows = read_landed_csv(spark, landing).join(fetched_days, "day", "left_semi").select(*RAW_COLUMNS)
    replace_days(day_rows, raw_path)
    days = day_rows.select("snapshot_date").distinct()
    return (read_days(spark, raw_path).join(days, "snapshot_date", "left_semi").groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("rows_loaded")))


def daily_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """The daily load into a fresh raw table that starts as the stored history."""
    work = new_work_dir(spark, "daily-load")
    return load_fetched_days(spark, root, f"{work}/raw", f"{work}/landing")


# ---------------------------------------------------------------- full refresh

def staging_view_sql(raw_path: str) -> str:
    """SQL of the staging view; a SQL view re-reads the raw table on every use."""
    longs = ", ".join(f"CAST(round({c}, 0) AS BIGINT) AS {c}" for c in
                      ["cases", "deaths", "recovered", "active", "critical", "tests", "population"])
    rates = ", ".join(f"CAST({c} AS DECIMAL(38,10)) AS {c}" for c in
                      ["cases_per_one_million", "deaths_per_one_million", "tests_per_one_million",
                       "active_per_one_million", "recovered_per_one_million"])
    ints = ", ".join(f"CAST(round({c}, 0) AS INT) AS {c}" for c in
                     ["one_case_per_people", "one_death_per_people", "one_test_per_people"])
    return (f"SELECT CAST(snapshot_date AS DATE) AS snapshot_date, CAST(country AS STRING) AS country, "
            f"{longs}, {rates}, {ints} FROM parquet.`{raw_path}`")


def refresh_raw_table(spark: SparkSession, root: str, raw_path: str) -> None:
    """Load the fetched and the landed days into the raw table, each under its own source."""
    ensure_raw_table(spark, raw_path, raw_history(spark, root))
    load_source_days(accepted_snapshot_rows(spark, root), raw_path, "api")
    load_source_days(landed_snapshot_rows(spark, root), raw_path, "landing")


def refresh_warehouse(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Refresh raw, rebuild staging, dimensions and fact, check them, then the marts.

    Staging is the catalog view ``STAGING_VIEW``, which shows later loads too.
    The marts are published only when all nine checks pass; otherwise their
    previous versions stay. Returns the check report.
    """
    raw_path = f"{work}/raw"
    refresh_raw_table(spark, root, raw_path)
    publish_staging_view(spark, raw_path, STAGING_VIEW)
    return publish_models(spark.table(STAGING_VIEW), f"{work}/tables")


def publish_models(stg: DataFrame, tables: str) -> DataFrame:
    """Build both dimensions and the fact from staging, check them, then publish the marts.

    The marts keep their previous versions unless all nine checks pass. Returns the check report.
    """
    spark = stg.sparkSession
    publish(models.dim_country(stg), tables, "int_dim_country")
    publish(models.dim_date(stg), tables, "int_dim_date")
    publish(models.fact(stg), tables, "int_fct_covid_daily")
    countries = read_published(spark, tables, "int_dim_country")
    dates = read_published(spark, tables, "int_dim_date")
    fct = read_published(spark, tables, "int_fct_covid_daily")
    report_rows = checks.check_suite(countries, dates, fct).collect()  # nine rows
    if all(r.passed for r in report_rows):
        publish(models.mart_country_latest(fct, countries), tables, "mart_country_latest")
        publish(models.mart_country_daily(fct, dates), tables, "mart_country_daily")
        publish(models.mart_global_daily_kpis(fct), tables, "mart_global_daily_kpis")
        publish(models.mart_global_test(fct), tables, "mart_global_test")
    return spark.createDataFrame(report_rows, CHECK_REPORT_SCHEMA)


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole job on a fresh warehouse folder; returns the check report."""
    return refresh_warehouse(spark, root, new_work_dir(spark, "warehouse"))


def publish_staging_view(spark: SparkSession, raw_path: str, name: str) -> None:
    """Publish staging over the raw table as a view that stores nothing.

    Every session of the application can query it. The view lists the table's
    days at each read, so later loads and replaced days show without defining it again.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {staging_view_sql(raw_path)}")


def staging_view_reload(spark: SparkSession, root: str) -> DataFrame:
    """What the view shows that was published over the stored history, after the fetched and landed days were loaded."""
    work = new_work_dir(spark, "staging-view")
    raw_path, name = f"{work}/raw", f"{STAGING_VIEW}_{work.rsplit('-', 1)[-1]}"
    ensure_raw_table(spark, raw_path, raw_history(spark, root))
    publish_staging_view(spark, raw_path, name)
    refresh_raw_table(spark, root, raw_path)
    return spark.table(name)


# ---------------------------------------------------------------- incremental merges

def area_bucket(col: str = "country_id"):
    """Stable bucket of an area name; NULL names have their own bucket."""
    return F.coalesce(F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)), F.lit(-1)).cast("int")


def new_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows arriving from the fetch logs and the landed files."""
    return accepted_snapshot_rows(spark, root).unionByName(landed_snapshot_rows(spark, root))


class MergedTables:
    """Raw rows, facts and KPIs that only change where the loaded rows do.

    All three only gain rows under a batch of their own (see ``sinks.versions``).
    The log of the raw table is written last, so a merge that stops halfway is
    simply done again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _rows(self, table: str, key: str, columns: StructType) -> DataFrame:
        path = f"{self.folder}/{table}"
        return current_rows(self.spark, path, f"{path}_log", key, BATCH, columns)

    def raw(self) -> DataFrame:
        """The raw rows with the day and source that they were loaded as."""
        return self._rows("raw", LOAD, StructType([*RAW_SCHEMA.fields, StructField(LOAD, StringType())]))

    def fact(self) -> DataFrame:
        return self._rows("fact", "country_id", self._models()[0].schema)

    def kpis(self) -> DataFrame:
        return self._rows("kpis", "snapshot_date", self._models()[1].schema)

    def _models(self) -> tuple[DataFrame, DataFrame]:
        fct = models.fact(models.stage(self.spark.createDataFrame([], RAW_SCHEMA)))
        return fct, models.daily_kpis(fct)

    def _staged(self, df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.folder}/staged/{name}")
        return self.spark.read.parquet(f"{self.folder}/staged/{name}")

    def merge(self, rows: DataFrame, sources: list[str]) -> DataFrame:
        """Make ``rows`` all that the given sources hold; returns the areas that this touched.

        Stored rows and new ones are compared, so unchanged input touches nothing,
        and an area or day that is no longer there leaves all tables. All facts of a
        touched area are computed anew, as a day also changes the next one's deltas.
        Rows are written once, into their tables; only those that the logs name count.
        """
        path, log = f"{self.folder}/raw", f"{self.folder}/raw_log"
        batch = next_batch(self.spark, log)
        load = F.concat_ws("/", SOURCE, "snapshot_date").alias(LOAD)
        # Tables are read after the batch is written, as this replaces files of an attempt that came to nothing.
        new = write_batch(rows.select(*RAW_COLUMNS, load), path, batch)
        stored = self.raw()
        old = stored.where(F.substring_index(LOAD, "/", 1).isin(sources))
        loads = if_small(self._staged(_differing(new, old, LOAD), f"{batch}-loads"))
        changed = new.join(loads, LOAD, "left_semi").select(*new.columns)
        replaced = old.join(loads, LOAD, "left_semi").select(*new.columns)
        areas = self._staged(_differing(changed, replaced, "country").withColumnRenamed("country", "country_id"), f"{batch}-areas")
        if loads.isEmpty():
            return areas
        few = if_small(areas)
        after = models.stage(stored.join(loads, LOAD, "left_anti").select(*new.columns).unionByName(changed))
        touched = after.join(few, after["country"].eqNullSafe(few["country_id"]), "left_semi")
        facts = write_batch(models.fact(touched), f"{self.folder}/fact", batch)
        before = self.fact()
        own = null_safe_on(before, few, ["country_id"])
        days = if_small(self._staged(_differing(facts, before.join(few, own, "left_semi"), "date_id"), f"{batch}-days"))
        current = before.join(few, own, "left_anti").unionByName(facts)
        append_batch(models.daily_kpis(current.join(days, "date_id", "left_semi")), f"{self.folder}/kpis", batch)
        append_batch(days.withColumnRenamed("date_id", "snapshot_date"), f"{self.folder}/kpis_log", batch)
        append_batch(areas, f"{self.folder}/fact_log", batch)
        append_batch(loads, log, batch)
        return areas


def _differing(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` for which two tables of the same columns don't hold each row equally often.

    Each row stands for 128 bits of hashes, added for one table and taken off for
    the other, so only sums for each key are shuffled and not the rows.
    """
    both = a.withColumn("sign", F.lit(1)).unionByName(b.select(*a.columns).withColumn("sign", F.lit(-1)))
    # Hashing passes over nulls, so where they stand is hashed too.
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in a.columns))
    sums = [F.sum(F.col("sign") * F.xxhash64(F.lit(seed), nulls, *a.columns).cast("decimal(20,0)")).alias(f"s{seed}")
            for seed in (1, 2)]
    return both.groupBy(key).agg(*sums).where("s1 <> 0 OR s2 <> 0").select(key)


def merge_new_days(spark: SparkSession, root: str, folder: str) -> MergedTables:
    """Tables that start as the stored history and take in the fetched and the landed days."""
    tables = MergedTables(spark, folder)
    if not path_exists(spark, f"{folder}/raw_log"):
        tables.merge(raw_history(spark, root).withColumn(SOURCE, F.lit("history")), ["history"])
    fetched = accepted_snapshot_rows(spark, root).withColumn(SOURCE, F.lit("api"))
    landed = landed_snapshot_rows(spark, root).withColumn(SOURCE, F.lit("landing"))
    tables.merge(fetched.unionByName(landed), ["api", "landing"])
    return tables


def fact_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """The fact after merging the fetched and landed days into the history's fact."""
    return merge_new_days(spark, root, new_work_dir(spark, "fact-merge")).fact()


def upsert_dim_country(stored: DataFrame, arriving_staged: DataFrame) -> DataFrame:
    """Merge new rows into the area dimension: a newer (or same-day) row wins."""
    old = stored.select(F.col("country_id").alias("country"), F.col("last_snapshot_date").alias("snapshot_date"),
                        "population")
    new = arriving_staged.select("country", "snapshot_date", "population")
    merged = latest_per_key(old.unionByName(new), ["country"], "snapshot_date", ["population"])
    return merged.select(F.col("country").alias("country_id"), "population",
                         F.col("snapshot_date").alias("last_snapshot_date"))


def dim_country_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The area dimension built from the history, then upserted with the new rows."""
    work = new_work_dir(spark, "dim-upsert")
    dim_path = f"{work}/int_dim_country"
    ensure_table(models.dim_country(models.stage(raw_history(spark, root))).withColumn(
        BUCKET, area_bucket()), dim_path, [BUCKET])
    arriving = models.stage(new_rows(spark, root))
    touched = arriving.select(area_bucket("country").alias(BUCKET)).distinct()
    stored = spark.read.parquet(dim_path).join(touched, BUCKET, "left_semi")
    merged = upsert_dim_country(stored, arriving).withColumn(BUCKET, area_bucket())
    staged = f"{work}/dim_staged"
    merged.write.mode("overwrite").partitionBy(BUCKET).parquet(staged)
    replace_partitions(spark.read.parquet(staged), dim_path, [BUCKET])
    return spark.read.parquet(dim_path).select("country_id", "population", "last_snapshot_date")


def kpi_incremental_update(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs from the history, recomputed only for days whose fact rows changed."""
    return merge_new_days(spark, root, new_work_dir(spark, "kpi-update")).kpis()
