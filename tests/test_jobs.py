"""Writing jobs: equal to full rebuilds, idempotent on rerun, marts only after passing checks."""

import collections
import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from cumulus.plans import checks, jobs, models
from cumulus.plans.landing_reports import refreshed_raw_rows
from cumulus.plans.warehouse import raw_history
from cumulus.schemas import RAW_COLUMNS, RAW_SCHEMA
from cumulus.session import new_work_dir
from cumulus.sinks.tables import ensure_table, latest_version


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


def test_refresh_reports_checks_and_gates_marts(spark, sf_small):
    work = new_work_dir(spark, "test-refresh")
    report = jobs.refresh_warehouse(spark, sf_small, work)
    stg = models.stage(refreshed_raw_rows(spark, sf_small))
    expected = checks.check_suite(models.dim_country(stg), models.dim_date(stg), models.fact(stg))
    assert _bag(report) == _bag(expected)
    passed = all(r.passed for r in report.collect())
    assert (latest_version(spark, f"{work}/tables", "mart_global_daily_kpis") is not None) == passed
    assert latest_version(spark, f"{work}/tables", "int_fct_covid_daily") is not None


def test_merge_equals_rebuild_and_touches_only_what_changed(spark, sf_small):
    folder = new_work_dir(spark, "test-merge")
    tables = jobs.merge_new_days(spark, sf_small, folder)
    raw = refreshed_raw_rows(spark, sf_small)
    assert _bag(tables.fact()) == _bag(models.fact(models.stage(raw)))
    tables.raw().withColumn("source", F.substring_index("load", "/", 1)).drop("load").write.parquet(f"{folder}/as_it_was")
    stored = spark.read.parquet(f"{folder}/as_it_was")
    landed = stored.where("source = 'landing'")
    assert tables.merge(landed, ["landing"]).count() == 0
    gone, day = (landed.where("country IS NOT NULL").agg(F.min(c)).first()[0] for c in ("country", "snapshot_date"))
    fewer = landed.where((F.col("country") != gone) & (F.col("snapshot_date") != day))
    touched = {r.country_id for r in tables.merge(fewer, ["landing"]).collect()}
    lost = landed.select("country").exceptAll(fewer.select("country")).distinct()
    assert touched == {r.country for r in lost.collect()}
    left = stored.where("source <> 'landing'").unionByName(fewer)
    want = models.fact(models.stage(left))
    assert _bag(tables.fact()) == _bag(want)
    assert _bag(tables.kpis()) == _bag(models.daily_kpis(want))
    assert _bag(tables.raw().drop("load")) == _bag(left.drop("source"))


def test_merge_writes_each_row_once(spark, sf_small):
    """Beside the tables themselves, a merge writes only the keys of what changed."""
    folder = new_work_dir(spark, "test-merge-once")
    tables = jobs.merge_new_days(spark, sf_small, folder)
    staged = [spark.read.parquet(str(p)).columns for p in pathlib.Path(folder.removeprefix("file:"), "staged").iterdir()]
    assert staged and all(len(columns) == 1 for columns in staged)
    assert spark.read.parquet(f"{folder}/raw").count() == tables.raw().count()


def test_moved_nulls_and_repeated_rows_differ(spark):
    rows = lambda *r: spark.createDataFrame(r, "k string, a int, b int")
    was = rows(("same", 1, None), ("same", 2, 2), ("null moved", 5, None), ("again", 1, 1), (None, 1, 1))
    now = rows(("same", 2, 2), ("same", 1, None), ("null moved", None, 5), ("again", 1, 1), ("again", 1, 1))
    assert {r.k for r in jobs._differing(now, was, "k").collect()} == {"null moved", "again", None}


def test_dimension_upsert_and_kpi_update_equal_rebuilds(spark, sf_small):
    stg = models.stage(refreshed_raw_rows(spark, sf_small))
    assert _bag(jobs.dim_country_upsert(spark, sf_small)) == _bag(models.dim_country(stg))
    assert _bag(jobs.kpi_incremental_update(spark, sf_small)) == _bag(models.daily_kpis(models.fact(stg)))


def test_daily_load_replaces_days_and_is_idempotent(spark, sf_small):
    work = new_work_dir(spark, "test-daily")
    raw, landing = f"{work}/raw", f"{work}/landing"
    counts = jobs.load_fetched_days(spark, sf_small, raw, landing).collect()
    table1 = _bag(jobs.read_days(spark, raw))
    jobs.load_fetched_days(spark, sf_small, raw, landing).collect()
    assert _bag(jobs.read_days(spark, raw)) == table1
    history_days = raw_history(spark, sf_small).groupBy("snapshot_date").count()
    stored = jobs.read_days(spark, raw).groupBy("snapshot_date").count()
    assert _bag(stored.join(history_days.select("snapshot_date"), "snapshot_date", "left_semi")) == _bag(history_days)
    loaded = {r.snapshot_date: r.rows_loaded for r in counts}
    assert loaded and all(v > 0 for v in loaded.values())
    assert stored.where(F.col("snapshot_date").isin(list(loaded))).count() == len(loaded)


def test_a_load_that_stops_halfway_leaves_the_old_day(spark, monkeypatch):
    raw = f"{new_work_dir(spark, 'test-days')}/raw"
    rows = lambda day, *names: spark.createDataFrame([(dt.date(2025, 1, day), n, *[None] * 15) for n in names], RAW_SCHEMA)
    jobs.replace_days(rows(1, "a", "b").unionByName(rows(2, "c", "c", None)), raw)
    before, append = _bag(jobs.read_days(spark, raw)), jobs.append_batch

    def stop_at_log(df, path, *rest):
        if path != raw:
            raise OSError("stopped")
        append(df, path, *rest)

    monkeypatch.setattr(jobs, "append_batch", stop_at_log)
    with pytest.raises(OSError):
        jobs.replace_days(rows(1, "new", "other", "third"), raw)
    assert _bag(jobs.read_days(spark, raw)) == before
    monkeypatch.undo()
    jobs.replace_days(rows(1, "new"), raw)
    assert sorted((r.snapshot_date.day, r.country or "") for r in jobs.read_days(spark, raw).collect()) \
        == [(1, "new"), (2, ""), (2, "c"), (2, "c")]


def test_landed_csv_keeps_names_and_one_file_a_day(spark):
    names = ["Aa ", " Bb", "", None, 'C "c", d']
    days = [dt.date(2025, 3, 2), dt.date(2025, 3, 3)]
    rows = spark.createDataFrame([(d, n, *[None] * 15) for d in days for n in names], RAW_SCHEMA).repartition(4)
    landing = new_work_dir(spark, "test-csv")
    jobs.land_daily_csv(rows, landing)
    back = jobs.read_landed_csv(spark, landing)
    assert _bag(back.select(*RAW_COLUMNS)) == _bag(rows)
    assert len(back.inputFiles()) == len(days)
    assert len(RAW_SCHEMA.fields) == 17


def test_compaction_rewrites_only_days_with_repeats(spark):
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    rows = [(days[0], "a", *[None] * 15), (days[0], None, *[None] * 15), (days[1], None, *[None] * 15)]
    stored = spark.createDataFrame(rows + rows[1:2], RAW_SCHEMA).withColumn("copies", F.lit(1).cast("long"))
    path = f"{new_work_dir(spark, 'test-compaction')}/raw"
    ensure_table(stored, path, ["snapshot_date"])
    files = lambda: {f for f in spark.read.parquet(path).inputFiles()}
    before = files()
    for _ in range(2):
        got = jobs.compact_repeats(spark, path).select("snapshot_date", "country", "copies")
        assert _bag(got) == collections.Counter([(days[0], "a", 1), (days[0], None, 2), (days[1], None, 1)])
    assert {f for f in before if "2025-01-02" in f} == {f for f in files() if "2025-01-02" in f}


def test_refreshed_table_holds_every_source_and_the_view_shows_later_loads(spark, sf_small):
    assert _bag(jobs.raw_history_refresh(spark, sf_small)) == _bag(refreshed_raw_rows(spark, sf_small))
    work = new_work_dir(spark, "test-view")
    jobs.refresh_warehouse(spark, sf_small, work)
    before = spark.table(jobs.STAGING_VIEW).count()
    late = spark.createDataFrame([(dt.date(2031, 1, 1), "late", *[None] * 15)], RAW_SCHEMA)
    jobs.load_source_days(late, f"{work}/raw", "api")
    assert spark.table(jobs.STAGING_VIEW).count() == before + 1


def test_another_session_reads_later_days_through_the_unchanged_view(spark, sf_small):
    path = f"{new_work_dir(spark, 'test-view')}/raw"
    jobs.ensure_raw_table(spark, path, raw_history(spark, sf_small))
    jobs.publish_staging_view(spark, path, "staging_for_test")
    other = spark.newSession()
    assert other.table("staging_for_test").count() == raw_history(spark, sf_small).count()
    jobs.refresh_raw_table(spark, sf_small, path)
    want = _bag(models.stage(refreshed_raw_rows(spark, sf_small)))
    assert _bag(other.table("staging_for_test")) == want == _bag(jobs.staging_view_reload(spark, sf_small))
    spark.sql("DROP VIEW staging_for_test")
