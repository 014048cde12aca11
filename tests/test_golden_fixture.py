"""A 15-row fixture with hand-computed results: rounding, gaps, ties, zero divisors.

Area A has a missing day, a downward revision and a changing population; B
stops reporting, has zero tests and ties A on cases; C appears on the last
day with zero divisors and a NULL rate; D has a NULL counter, a half count
and values beyond 32 bits. The area names are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from cumulus.functions import safe_ratio
from cumulus.plans import checks, models
from cumulus.schemas import RAW_SCHEMA

D = dt.date
RAW = [
    # country, date, cases, deaths, recovered, active, tests, population, deaths_per_one_million
    ("A", D(2023, 12, 30), 100, 1, 50, 49, 1000, 10000, "100"),
    ("A", D(2023, 12, 31), 110, 1, 60, 49, 1100, 10000, "100"),
    ("A", D(2024, 1, 1), 130, 2, 70, 58, 1300, 10000, "200"),
    ("A", D(2024, 1, 2), 125, 2, 80, 43, 1400, 10000, "200"),
    ("A", D(2024, 1, 4), 165, 4, 90, 71, 1800, 10000, "400"),
    ("A", D(2024, 1, 5), 165, 4, 90, 71, 1800, 10000, "400"),
    ("A", D(2024, 1, 6), 180, 5, 100, 75, 2000, 10000, "500"),
    ("A", D(2024, 1, 7), 200, 5, 120, 75, 2200, 10000, "500"),
    ("A", D(2024, 1, 8), 800, 57, 400, 343, 6400, 10008, "5695.44"),
    ("B", D(2023, 12, 30), 700, 20, 600, 80, 0, 5000, "4000"),
    ("B", D(2023, 12, 31), 800, 25, 700, 75, 0, 5000, "5000"),
    ("C", D(2024, 1, 8), 0, 0, 0, 0, 10, 0, None),
    ("D", D(2024, 1, 6), 10, 0, 0, 10, 3000000000, 1400000000, "0"),
    ("D", D(2024, 1, 7), None, 1, 0, None, 3000000000, 1400000000, "0"),
    ("D", D(2024, 1, 8), "30.5", 1, 10, 20, 3000000100, 1400000000, "0"),
]


def _dec(v):
    return None if v is None else Decimal(str(v))


@pytest.fixture(scope="module")
def stg(spark):
    rows = []
    for c, d, cases, deaths, rec, act, tests, pop, dpm in RAW:
        rows.append((d, c, _dec(cases), _dec(deaths), _dec(rec), _dec(act), Decimal(0),
                     Decimal("1.25"), _dec(dpm), _dec(tests), Decimal("1.25"), _dec(pop),
                     Decimal("2.5"), Decimal("2.5"), Decimal("2.5"), Decimal("1.25"), Decimal("1.25")))
    return models.stage(spark.createDataFrame(rows, RAW_SCHEMA))


def test_staging_rounds_half_away_from_zero(stg):
    d = {(r.country, r.snapshot_date): r for r in stg.collect()}
    assert d[("D", D(2024, 1, 8))].cases == 31
    assert d[("A", D(2024, 1, 1))].one_case_per_people == 3


def test_deltas_and_moving_averages(spark, stg):
    fct = models.fact(stg)
    daily = models.mart_country_daily(fct, models.dim_date(stg))
    got = {(r.country_id, r.snapshot_date): (r.new_cases, r.new_deaths, r.new_cases_7d_avg, r.new_deaths_7d_avg)
           for r in daily.collect()}
    n = None
    expected = {
        ("A", D(2023, 12, 30)): (n, n, n, n),
        ("A", D(2023, 12, 31)): (10, 0, "10.00", "0.00"),
        ("A", D(2024, 1, 1)): (20, 1, "15.00", "0.50"),
        ("A", D(2024, 1, 2)): (-5, 0, "8.33", "0.33"),
        ("A", D(2024, 1, 4)): (40, 2, "16.25", "0.75"),
        ("A", D(2024, 1, 5)): (0, 0, "13.00", "0.60"),
        ("A", D(2024, 1, 6)): (15, 1, "13.33", "0.67"),
        ("A", D(2024, 1, 7)): (20, 0, "14.29", "0.57"),
        ("A", D(2024, 1, 8)): (600, 52, "98.57", "8.00"),
        ("B", D(2023, 12, 30)): (n, n, n, n),
        ("B", D(2023, 12, 31)): (100, 5, "100.00", "5.00"),
        ("C", D(2024, 1, 8)): (n, n, n, n),
        ("D", D(2024, 1, 6)): (n, n, n, n),
        ("D", D(2024, 1, 7)): (n, 1, n, "1.00"),
        ("D", D(2024, 1, 8)): (n, 0, n, "0.50"),
    }
    for k, (nc, nd, a, b) in expected.items():
        assert got[k] == (nc, nd, _dec(a), _dec(b)), k


def test_latest_state_mart(stg):
    fct = models.fact(stg)
    m = models.mart_country_latest(fct, models.dim_country(stg))
    got = {r.country_id: r for r in m.collect()}
    exp = {
        "A": (D(2024, 1, 8), 10008, "0.0713", "0.5000", "0.1250", "0.0799", 1, 2),
        "B": (D(2023, 12, 31), 5000, "0.0313", "0.8750", None, "0.1600", 1, 3),
        "C": (D(2024, 1, 8), 0, None, None, "0.0000", None, 4, 1),
        "D": (D(2024, 1, 8), 1400000000, "0.0323", "0.3226", "0.0000", "0.0000", 3, 4),
    }
    for k, (d, pop, cfr, rr, tpr, ppi, rc, rd) in exp.items():
        r = got[k]
        assert (r.snapshot_date, r.population) == (d, pop)
        assert (r.case_fatality_rate, r.recovery_rate, r.test_positivity_rate, r.pct_population_infected) == \
            (_dec(cfr), _dec(rr), _dec(tpr), _dec(ppi))
        assert (r.rank_cases, r.rank_deaths_per_million) == (rc, rd), k


def test_daily_kpis(stg):
    k = {r.snapshot_date: r for r in models.mart_global_daily_kpis(models.fact(stg)).collect()}
    assert len(k) == 9
    r = k[D(2024, 1, 8)]
    assert (r.countries_reporting, r.total_cases, r.total_tests, r.new_cases, r.new_deaths) == \
        (3, 831, 3000006510, 600, 52)
    assert (r.case_fatality_rate, r.test_positivity_rate) == (Decimal("0.0698"), Decimal("0.0000"))
    r = k[D(2023, 12, 30)]
    assert (r.new_cases, r.case_fatality_rate, r.test_positivity_rate) == (None, Decimal("0.0263"), Decimal("0.8000"))


def test_date_dimension(stg):
    d = {r.date_id: r for r in models.dim_date(stg).collect()}
    assert len(d) == 9 and D(2024, 1, 3) not in d
    assert (d[D(2023, 12, 31)].day_of_week, d[D(2023, 12, 31)].year_month) == (7, "2023-12")
    assert (d[D(2024, 1, 1)].day_of_week, d[D(2024, 1, 1)].year_month) == (1, "2024-01")


def test_checks_pass_then_fail_on_a_duplicate(spark, stg):
    report = checks.check_suite(models.dim_country(stg), models.dim_date(stg), models.fact(stg))
    assert all(r.passed for r in report.collect())
    dup = stg.unionByName(stg.where("country = 'A' AND snapshot_date = DATE'2024-01-01'"))
    report = {(r.model, r.check, r.column): r.failures
              for r in checks.check_suite(models.dim_country(dup), models.dim_date(dup), models.fact(dup)).collect()}
    assert report[("int_fct_covid_daily", "unique_combination", "date_id,country_id")] == 1
    assert sum(report.values()) == 1


def test_safe_ratio_does_not_round_twice(spark):
    r = spark.range(1).select(safe_ratio(__import__("pyspark.sql.functions", fromlist=["lit"]).lit(1234496),
                                         __import__("pyspark.sql.functions", fromlist=["lit"]).lit(10000000))
                              .alias("r")).first().r
    assert r == Decimal("0.1234")
