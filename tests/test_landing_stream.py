"""The landing stream against the batch load, over batches and stops that tear files and days apart."""

import collections
import datetime as dt

from cumulus.schemas import LANDED_CSV_SCHEMA, RAW_COLUMNS
from cumulus.plans import models
from cumulus.session import new_work_dir
from cumulus.streaming import landing_stream as ls


def _version(feed, day, hour, areas):
    """Made-up lines of one landed file version."""
    name = f"landing/{feed}/covid_countries_{day}.csv"
    lines = [",".join(RAW_COLUMNS)] + [f"{day},{a},{n}" + ",1" * 14 for a, n in areas]
    landed = dt.datetime(2025, 3, 10, hour)
    return [(name, landed, i, line) for i, line in enumerate(lines, 1)]


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


def test_files_of_one_day_and_relanded_files_in_separate_batches(spark):
    paths = ls.LandingPaths(new_work_dir(spark, "test-stream"))
    batches = [
        _version("a", "2025-03-02", 1, [("X", 10), ("Y", 5)]),
        _version("b", "2025-03-02", 2, [("Z", 7)]),
        _version("a", "2025-03-03", 3, [("X", 12)]),
        _version("a", "2025-03-02", 5, [("X", 11)]),
        _version("a", "2025-03-02", 4, [("X", 999)]),
        _version("b", "2025-03-03", 6, [("Z", "oops")]),
    ]
    for number, lines in enumerate(batches):
        for _ in range(1 + number % 2):  # every second batch is repeated, as after a stop
            ls.apply_batch(spark.createDataFrame(lines, LANDED_CSV_SCHEMA), number, paths, with_kpis=True)
    rows = ls.loaded_raw_rows(spark, paths)
    assert sorted((r.snapshot_date.day, r.country, int(r.cases)) for r in rows.collect()) == [(2, "X", 11), (2, "Z", 7), (3, "X", 12)]
    assert _bag(ls.maintained_kpis(spark, paths)) == _bag(models.daily_kpis(models.fact(models.stage(rows))))
    assert spark.read.parquet(paths.quarantine).count() == 1


def test_nothing_is_loaded_before_the_first_valid_version(spark):
    paths = ls.LandingPaths(new_work_dir(spark, "test-empty-stream"))
    for _ in range(2):
        assert ls.loaded_raw_rows(spark, paths).count() == 0
        assert ls.maintained_kpis(spark, paths).count() == 0
        ls.apply_batch(spark.createDataFrame(_version("a", "2025-03-02", 1, [("X", "oops")]), LANDED_CSV_SCHEMA), 0, paths, True)
