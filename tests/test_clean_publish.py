import collections
import datetime as dt
import unicodedata
from decimal import Decimal

import pytest

from cumulus.operators.text import fold_name
from cumulus.plans import clean_publish, models
from cumulus.plans.landing_reports import refreshed_raw_rows
from cumulus.schemas import RAW_SCHEMA
from cumulus.session import new_work_dir
from cumulus.sinks.tables import latest_version, read_published

MARTS = ["mart_country_latest", "mart_country_daily", "mart_global_daily_kpis", "mart_global_test"]


def _row(day, country, cases):
    return dt.date(2025, 1, day), country, None if cases is None else Decimal(cases), *[None] * 14


def _plain(rows):
    """Usable and quarantined rows by plain counting."""
    spellings = collections.Counter(r[1] for r in rows if r[1] is not None)
    best = {}
    for name in sorted(spellings, key=lambda s: (-spellings[s], s)):
        best.setdefault(fold_name(name), name)
    named = [(r[0], best.get(fold_name(r[1])), *r[2:]) for r in rows]
    days = collections.defaultdict(set)
    for r in named:
        days[r[:2]].add(r)
    usable = {r for (_, area), of_day in days.items() if area is not None and len(of_day) == 1 for r in of_day}
    several = {r for (_, area), of_day in days.items() if area is not None and len(of_day) > 1 for r in of_day}
    aside = collections.Counter(several) + collections.Counter(r for r in named if r[1] is None)
    return usable, aside


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("table", ["made up", "stored"])
def test_dirty_rows_are_set_aside_and_all_marts_published(spark, sf_small, table):
    if table == "made up":
        e, longer = "Réunion", unicodedata.normalize("NFD", "Réunion")
        rows = [_row(1, "Aa", 1), _row(1, "AA ", 1), _row(2, "AA ", 3), _row(2, "aa", 4), _row(3, "AA ", 5), _row(3, "Aa", 5),
                _row(1, "b", 1), _row(2, "B", 2), _row(1, None, 7), _row(1, None, 7), _row(3, "b", None), _row(3, "b", 0),
                _row(1, e, 2), _row(2, longer, 2), _row(3, longer, 9), _row(4, "STRASSE", 1), _row(5, "straße", 1)]
        raw = spark.createDataFrame(rows, RAW_SCHEMA)
    else:
        raw = refreshed_raw_rows(spark, sf_small)
    tables = new_work_dir(spark, "test-clean")
    report = clean_publish.publish_clean_warehouse(raw, tables)
    assert report.count() == 9 and report.where("NOT passed").count() == 0
    usable, aside = _plain([tuple(r) for r in raw.collect()])
    assert _bag(read_published(spark, tables, clean_publish.RAW)) == collections.Counter(usable)
    assert _bag(read_published(spark, tables, clean_publish.QUARANTINE).drop("reason")) == aside
    stg = models.stage(spark.createDataFrame(list(usable), RAW_SCHEMA))
    fct, countries, dates = models.fact(stg), models.dim_country(stg), models.dim_date(stg)
    built = [models.mart_country_latest(fct, countries), models.mart_country_daily(fct, dates),
             models.daily_kpis(fct), models.daily_kpis(fct)]
    for name, mart in zip(MARTS, built):
        assert _bag(read_published(spark, tables, name)) == _bag(mart)


def test_loading_a_row_twice_changes_nothing(spark, sf_small):
    raw = refreshed_raw_rows(spark, sf_small)
    twice = raw.unionByName(raw)
    names = clean_publish.area_names(raw)
    once = clean_publish.one_row_a_day(clean_publish.named_rows(raw, names))[0]
    assert _bag(once) == _bag(clean_publish.one_row_a_day(clean_publish.named_rows(twice, names))[0])


def test_failed_checks_leave_the_marts_as_they_were(spark):
    good = spark.createDataFrame([_row(1, "A", None), _row(2, "A", None)], RAW_SCHEMA)
    bad = good.unionByName(good)
    tables = new_work_dir(spark, "test-gate")
    clean_publish.publish_models(models.stage(good), tables)
    before = [latest_version(spark, tables, m) for m in MARTS]
    report = clean_publish.publish_models(models.stage(bad), tables)
    assert report.where("NOT passed").count() == 1 and None not in before
    assert [latest_version(spark, tables, m) for m in MARTS] == before


def test_single_rows_are_not_grouped(spark):
    rows = [_row(d, f"area{a}", a) for d in range(1, 9) for a in range(5)]
    usable, aside = clean_publish.one_row_a_day(spark.createDataFrame([*rows, rows[0], _row(1, "area1", 7)], RAW_SCHEMA))
    assert _bag(usable) == collections.Counter(r for r in rows if r[:2] != rows[1][:2]) and aside.count() == 2
    plan = usable._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan and "SortMergeJoin" not in plan
