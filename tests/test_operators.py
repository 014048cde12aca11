"""Operators against plain single-window and brute-force versions of themselves."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from cumulus.operators import keep_rows
from cumulus.operators.ranking import rank_desc
from cumulus.operators.series_models import isotonic_fit
from cumulus.operators.windows import cumulative_to_delta, moving_average
from cumulus.plans import models
from cumulus.schemas import RAW_COLUMNS


def _series(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    base = dt.date(2024, 1, 1)
    # One hot key with most rows, some sparse keys, a NULL key, repeated days and NULL values.
    for key, n in [("hot", 300), ("b", 12), ("c", 3), (None, 9)]:
        day = 0
        for _ in range(n):
            day += rnd.choice([1, 1, 1, 2, 5, 0])
            v = rnd.choice([None] + list(range(-5, 40)))
            rows.append((key, base + dt.timedelta(days=day), v))
    return spark.createDataFrame(rows, "k string, d date, v long")


def test_block_split_delta_equals_single_window(spark):
    df = _series(spark)
    w = Window.partitionBy("k").orderBy(F.col("d").asc_nulls_first(), F.col("v").asc_nulls_first())
    plain = df.withColumn("dv", F.col("v") - F.lag("v").over(w))
    for block in [1, 2, 3, 64]:
        blocked = cumulative_to_delta(df, ["k"], "d", {"v": "dv"}, ["v"], block_days=block)
        assert sorted(blocked.collect(), key=str) == sorted(plain.collect(), key=str), block


def test_many_unnamed_rows_of_a_day_equal_single_window(spark):
    rnd = random.Random(5)
    rows = [(dt.date(2025, 1, 1 + i % 2), rnd.choice([None, None, "a"]), rnd.choice([None, *range(-3, 5000, 7)]))
            for i in range(600)]
    raw = spark.createDataFrame(rows, "snapshot_date date, country string, cases long")
    raw = raw.withColumn("cases", F.col("cases").cast("decimal(38,10)"))
    stg = models.stage(raw.select("*", *[F.lit(None).cast("decimal(38,10)").alias(c) for c in RAW_COLUMNS[3:]]))
    w = Window.partitionBy("country").orderBy("snapshot_date", "cases")
    plain = stg.select("snapshot_date", "country", "cases", F.col("cases") - F.lag("cases").over(w))
    got = models.fact(stg).select("date_id", "country_id", "cases", "new_cases")
    assert sorted(got.collect(), key=str) == sorted(plain.collect(), key=str)
    averages = models.mart_country_daily(models.fact(stg), models.dim_date(stg)).select("cases", "new_cases", "new_cases_7d_avg")
    daily = models.fact(stg).select("country_id", "date_id", "cases", "new_cases")
    last = Window.partitionBy("country_id").orderBy("date_id", "cases", F.col("new_cases").asc_nulls_first()).rowsBetween(-6, 0)
    want = daily.select("cases", "new_cases", F.round(F.avg(F.col("new_cases").cast("decimal(19,0)")).over(last), 2).cast("decimal(38,2)"))
    assert sorted(map(str, map(tuple, averages.collect()))) == sorted(map(str, map(tuple, want.collect())))


def test_block_split_moving_average_equals_single_window(spark):
    df = _series(spark, seed=11)
    w = (Window.partitionBy("k").orderBy(F.col("d").asc_nulls_first(), F.col("v").asc_nulls_first())
         .rowsBetween(-6, 0))
    plain = df.withColumn("m", F.round(F.avg(F.col("v").cast("decimal(19,0)")).over(w), 2).cast("decimal(22,2)"))
    for block in [1, 2, 5, 64]:
        blocked = moving_average(df, ["k"], "d", {"v": "m"}, ["v"], rows=7, block_days=block)
        assert sorted(blocked.collect(), key=str) == sorted(plain.collect(), key=str), block


def test_distributed_rank_equals_sql_rank(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y", None]), rnd.choice([None] + list(range(50)))) for _ in range(400)]
    df = spark.createDataFrame(rows, "p string, v long")
    for parts in [[], ["p"]]:
        w = Window.partitionBy(*parts).orderBy(F.col("v").desc_nulls_first())
        plain = df.withColumn("r", F.rank().over(w).cast("long"))
        got = rank_desc(df, "v", "r", partition_cols=parts, ranges=5)
        assert sorted(got.collect(), key=str) == sorted(plain.collect(), key=str)


def test_keep_rows_keeps_flagged_rows(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "a int, f boolean")
    assert [r.a for r in keep_rows(df, "f").collect()] == [1]


def _isotonic_brute(y):
    n = len(y)
    return np.array([max(min(np.mean(y[j:k + 1]) for k in range(i, n)) for j in range(0, i + 1))
                     for i in range(n)])


def test_isotonic_fit_equals_min_max_formula():
    rnd = np.random.default_rng(5)
    for _ in range(200):
        y = rnd.integers(-5, 6, size=rnd.integers(1, 12)).astype(float)
        assert np.allclose(isotonic_fit(y), _isotonic_brute(y))


def test_forecast_scores_the_whole_history():
    from cumulus.operators.series_models import CANDIDATES, forecast_series
    cuts = set()
    plain = CANDIDATES["mean_all"]
    CANDIDATES["mean_all"] = lambda y, h: cuts.add(len(y)) or plain(y, h)
    try:
        out = forecast_series(np.arange(100), np.full(100, 3.0), np.arange(1, 8))
    finally:
        CANDIDATES["mean_all"] = plain
    assert cuts == set(range(93, 6, -7)) and (out == 3).all()
