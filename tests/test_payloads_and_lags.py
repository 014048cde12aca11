import collections
import datetime as dt
import json
import os
import random

import numpy as np
import pytest

from cumulus.plans import lags, models, payloads
from cumulus.plans.landing_reports import refreshed_raw_rows
from cumulus.plans.warehouse import raw_history
from cumulus.schemas import API_RESPONSES_SCHEMA, REQUIRED_FIELDS


def _json_type(value):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    return kinds.get(type(value), "number")


def _plain_profile(rows):
    seen = collections.defaultdict(dict)
    for r in rows:
        try:
            body = json.loads(r.body) if r.http_status == 200 and r.body else None
        except ValueError:
            continue
        for field, value in (body.items() if isinstance(body, dict) else ()):
            seen[field, _json_type(value)][r.response_id] = r.requested_at
    return sorted((*k, len(v), min(v.values()), max(v.values()), k[0] in REQUIRED_FIELDS) for k, v in seen.items())


@pytest.mark.parametrize("table", ["odd", "small", "made up"])
def test_profile_equals_a_plain_parse(spark, odd_root, sf_small, table):
    if table == "made up":
        bodies = ['{"a": "1", "A ": 1}', '{"a": 1.5e3, "b": null}', '{"a": [1, {"x": 2}], "b": {}}', '{"\\u0061": true}',
                  "[1]", '"a"', "{}", '{"a": 1', "", None, '{"a": 123456789012345678901234567890123456789012}']
        rows = [(i, 1, "k", dt.datetime(2025, 1, 1 + i), 200, b) for i, b in enumerate(bodies)]
        rows += [rows[0], (99, 1, "k", dt.datetime(2025, 2, 1), 500, '{"a": 1}')]
        log = spark.createDataFrame(rows, API_RESPONSES_SCHEMA)
    else:
        log = spark.read.parquet(os.path.join(odd_root if table == "odd" else sf_small, "api_responses.parquet"))
    assert sorted(map(tuple, payloads.field_profile(log).collect())) == _plain_profile(log.collect())


def _plain_lag(values):
    """The best lag of one area from its cases and deaths by day."""
    change = lambda k: {d: v[k] - values[d - 1][k] for d, v in values.items()
                        if d - 1 in values and None not in (v[k], values[d - 1][k])}
    cases, deaths, found = change(0), change(1), []
    for lag in range(29):
        days = [d for d in cases if d + lag in deaths]
        x, y = np.array([cases[d] for d in days], float), np.array([deaths[d + lag] for d in days], float)
        if len(days) >= 28 and len(set(x)) > 1 and len(set(y)) > 1:
            found.append((np.corrcoef(x, y)[0, 1], lag, len(days)))
    if found:
        return next((lag, r, n) for r, lag, n in found if r >= max(found)[0] - 1e-9)


def _check(stg):
    series = collections.defaultdict(dict)
    for r in stg.where("country IS NOT NULL").collect():
        series[r.country][r.snapshot_date.toordinal()] = r.cases, r.deaths
    want = {area: best for area, values in series.items() if (best := _plain_lag(values))}
    got = {r.country_id: (r.lag_days, r.correlation, r.days)
           for r in lags.best_lags(lags.lag_correlations(lags.calendar_changes(stg))).collect()}
    assert got.keys() == want.keys() and want
    for area, (lag, r, n) in want.items():
        assert got[area][::2] == (lag, n) and got[area][1] == pytest.approx(r, abs=1e-9)


def test_lags_equal_plain_correlations(spark):
    rng, rows = random.Random(7), []
    for area in range(12):
        cases = [0] * area + [rng.randrange(1, 10 ** rng.randrange(1, 8)) for _ in range(90)]
        deaths = [0] * (len(cases) + 28)
        for day, n in enumerate(cases):
            deaths[day + 2 * area] = n // 3 if area % 4 else 0
        total = np.cumsum([cases, deaths[:len(cases)]], axis=1).tolist()
        for day, (c, d) in enumerate(zip(*total)):
            if rng.random() > 0.03:
                row = (dt.date(2025, 1, 1) + dt.timedelta(day), f"area{area}", c if rng.random() > 0.02 else None, d)
                rows += [row] * rng.choice([1, 1, 1, 2])
    week = [(dt.date(2025, 1, 1) + dt.timedelta(d), "weekly", (d // 7) * 9 + min(d % 7, 1) * 9, (d // 7) * 3 + min(d % 7, 1) * 3)
            for d in range(100)]
    _check(spark.createDataFrame(rows + week, "snapshot_date date, country string, cases bigint, deaths bigint"))


def test_lags_of_the_stored_tables(spark, sf_small):
    _check(models.stage(refreshed_raw_rows(spark, sf_small)))


def test_lags_need_no_join(spark, sf_small):
    """Days meet later days inside their area's series; rows are not copied and shuffled to meet."""
    stg = models.stage(raw_history(spark, sf_small))
    found = lags.best_lags(lags.lag_correlations(lags.calendar_changes(stg)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan and "Join" not in plan
