"""Landed-file parsing, text keys, approximate and model queries against brute force."""

import collections
import datetime as dt
import decimal
import os
import re
import unicodedata

import numpy as np
import pyarrow.parquet as pq

from cumulus.plans import analytics, landing_reports, reports
from cumulus.plans.warehouse import stg_covid_countries

FIELD = r'"(?:[^"]|"")*"|[^,"]*'


def _parse(line):
    line = line.lstrip("﻿")
    if line.endswith("\r"):
        line = line[:-1]
    if not re.fullmatch(f"(?:{FIELD})(?:,(?:{FIELD})){{16}}", line):
        return None
    vals = []
    for f in re.findall(f"(?:^|,)({FIELD})", line):
        vals.append(f[1:-1].replace('""', '"') if f.startswith('"') else (None if f == "" else f))
    d = vals[0]
    if d is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", d):
        return None
    try:
        out = [dt.date.fromisoformat(d), vals[1]]
    except ValueError:
        return None
    for v in vals[2:]:
        if v in (None, ""):
            out.append(None)
            continue
        try:
            x = decimal.Decimal(v.strip())
        except decimal.InvalidOperation:
            return None
        if not x.is_finite():
            return None
        out.append(x.quantize(decimal.Decimal("1e-10")))
    return tuple(out)


def _expected_landing(root):
    versions = collections.defaultdict(list)
    for r in pq.read_table(os.path.join(root, "landed_csv.parquet")).to_pylist():
        versions[(r["file_name"], r["landed_at"])].append(r)
    parsed, bad = {}, {}
    for k, rows in versions.items():
        ps = [(r["line_no"], _parse(r["line"])) for r in sorted(rows, key=lambda r: r["line_no"]) if r["line_no"] > 1]
        bad[k] = [n for n, p in ps if p is None]
        parsed[k] = [p for _, p in ps]
    latest = {}
    for (f, ts), b in bad.items():
        if not b and (f not in latest or ts > latest[f]):
            latest[f] = ts
    rows = collections.Counter(p for f, ts in latest.items() for p in parsed[(f, ts)])
    rejects = {(f, ts.replace(tzinfo=None)): (len(b), min(b), f in latest and latest[f] > ts)
               for (f, ts), b in bad.items() if b}
    return rows, rejects


def test_landing_load_and_rejects_equal_brute_force(spark, odd_root):
    rows, rejects = _expected_landing(odd_root)
    got = collections.Counter(tuple(r) for r in landing_reports.csv_landing_load(spark, odd_root).collect())
    assert got == rows
    got_rej = {(r.file_name, r.landed_at): (r.bad_lines, r.first_bad_line, r.superseded)
               for r in landing_reports.landing_file_rejects(spark, odd_root).collect()}
    assert got_rej == rejects


def test_key_variants_equal_brute_force(spark, odd_root):
    names = collections.Counter(
        c for c in pq.read_table(os.path.join(odd_root, "snapshot_history.parquet")).column("country").to_pylist()
        if c is not None)
    folded = collections.defaultdict(set)
    for c in names:
        folded[unicodedata.normalize("NFC", c).strip().casefold()].add(c)
    expected = {c: (k, names[c]) for k, cs in folded.items() if len(cs) > 1 for c in cs}
    got = {r.country: (r.normal_key, r.rows) for r in reports.key_variant_report(spark, odd_root).collect()}
    assert got == expected and len(got) > 0


def test_approx_areas_within_error(spark, odd_root):
    raw = landing_reports.refreshed_raw_rows(spark, odd_root)
    exact = {r.snapshot_date: r.n for r in raw.groupBy("snapshot_date").agg(
        __import__("pyspark.sql.functions", fromlist=["x"]).count_distinct("country").alias("n")).collect()}
    got = {r.snapshot_date: r.approx_areas for r in landing_reports.approx_areas_reporting(spark, odd_root).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        if n < 100:
            assert got[d] == n
        else:
            assert abs(got[d] - n) <= 0.05 * n


def test_cfr_quantile_ranks_within_tolerance(spark, odd_root):
    from pyspark.sql import functions as F
    from cumulus.plans import models
    stg = models.stage(landing_reports.refreshed_raw_rows(spark, odd_root)).where(
        "country IS NOT NULL AND cases > 0 AND deaths IS NOT NULL")
    rates = collections.defaultdict(list)
    for r in stg.select("snapshot_date", (F.col("deaths") / F.col("cases")).alias("x")).collect():
        rates[r.snapshot_date].append(r.x)
    for r in landing_reports.approx_cfr_quantiles(spark, odd_root).collect():
        xs = sorted(rates[r.snapshot_date])
        n = len(xs)
        assert r.areas == n
        tol = max(1, int(0.01 * n))
        for q, v in [(0.5, r.p50_rate), (0.9, r.p90_rate)]:
            target = int(np.ceil(q * n))
            lo, hi = max(1, target - tol), min(n, target + tol)
            assert xs[lo - 1] <= v <= xs[hi - 1]


def test_monotone_repair_is_non_decreasing_and_identity_without_drops(spark, odd_root):
    rows = analytics.monotone_cases_repair(spark, odd_root).collect()
    series = collections.defaultdict(list)
    for r in rows:
        series[r.country].append((r.snapshot_date, r.cases, r.fitted_cases))
    for s in series.values():
        s.sort()
        fitted = [f for _, _, f in s]
        assert all(a <= b + 1e-9 for a, b in zip(fitted, fitted[1:]))
        cases = [c for _, c, _ in s]
        if all(a <= b for a, b in zip(cases, cases[1:])):
            assert np.allclose(fitted, cases)


def test_forecast_beats_seven_row_mean_on_held_out_rows(spark, sf_mid):
    from pyspark.sql import functions as F
    from cumulus.plans import models
    fct = models.fact(stg_covid_countries(spark, sf_mid))
    daily = analytics.series_for_forecast(fct).toPandas()
    daily["date_id"] = daily["date_id"].astype("datetime64[ns]")
    train_parts, held = [], []
    for key, g in daily.groupby("country_id"):
        g = g.sort_values("date_id")
        if len(g) < 35:
            continue
        train_parts.append(g.iloc[:-7])
        held.append(g.iloc[-7:])
    import pandas as pd
    train = spark.createDataFrame(pd.concat(train_parts).assign(date_id=lambda x: x["date_id"].dt.date))
    fc = analytics.forecast_groups(train, horizons=60).toPandas()
    fc["target_date"] = fc["target_date"].astype("datetime64[ns]")
    err_model, err_base = [], []
    for tr, ho in zip(train_parts, held):
        key = tr["country_id"].iloc[0]
        base = tr["new_cases"].tail(7).dropna().mean()
        f = fc[fc.country_id == key].set_index("target_date")["forecast"]
        for _, row in ho.iterrows():
            if np.isnan(row["new_cases"]):
                continue
            err_model.append(abs(f.loc[row["date_id"]] - row["new_cases"]))
            err_base.append(abs(base - row["new_cases"]))
    assert len(err_model) > 0
    assert np.mean(err_model) <= np.mean(err_base) * (1 + 1e-12)
