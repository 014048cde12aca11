"""First and final KPIs against a recount for every single day."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from cumulus.plans import revisions
from cumulus.plans.landing_reports import refreshed_raw_rows
from cumulus.schemas import RAW_SCHEMA

COUNTS = ["cases", "deaths"]


def _kpis(rows, day):
    """The compared KPIs of one day over the rows known in one state."""
    today, series = [r for r in rows if r["date"] == day], {}
    for r in sorted(rows, key=lambda r: (r["date"], *((v is not None, v or 0) for v in r["order"]))):
        series.setdefault(r["area"], []).append(r)
    change = {c: [] for c in COUNTS}
    for of_area in series.values():
        for before, r in zip([None, *of_area], of_area):
            if r["date"] == day:
                for c in COUNTS:
                    if before and None not in (before[c], r[c]):
                        change[c].append(r[c] - before[c])
    total = lambda values: sum(values) if values else None
    totals = [total([r[c] for r in today if r[c] is not None]) for c in COUNTS]
    return (len({r["area"] for r in today} - {None}), *totals, *(total(change[c]) for c in COUNTS)) if today else (None,) * 5


def _check(known):
    order = ["cases", "deaths", "recovered", "tests", "active", "critical", "cases_per_one_million", "deaths_per_one_million",
             "tests_per_one_million", "active_per_one_million", "recovered_per_one_million"]
    whole = lambda v: None if v is None else int(abs(v) + type(v)("0.5")) * (1 if v >= 0 else -1)
    rows = [{"date": r.snapshot_date, "area": r.country, "from": r.known_from or dt.date.min, "until": r.known_until or dt.date.max,
             "order": [whole(r[c]) if i < 6 else r[c] for i, c in enumerate(order)], "cases": whole(r.cases), "deaths": whole(r.deaths)}
            for r in known.collect()]
    want = {}
    for day in {r["date"] for r in rows}:
        first = _kpis([r for r in rows if r["date"] <= day and r["from"] <= day < r["until"]], day)
        final = _kpis([r for r in rows if r["until"] == dt.date.max], day)
        if first[0] is not None or final[0] is not None:
            want[day] = (*(x for pair in zip(first, final) for x in pair), first != final)
    got = {r.snapshot_date: tuple(r)[1:] for r in revisions.kpi_revisions(known).collect()}
    assert got == want
    return want


def test_made_up_versions(spark):
    rng, rows = random.Random(8), []
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA) + ", known_from date, known_until date"
    for _ in range(900):
        day = dt.date(2025, 3, 1) + dt.timedelta(rng.randrange(40) if rng.random() < 0.9 else -9000)
        since = None if rng.random() < 0.4 else day + dt.timedelta(rng.choice([0, 0, 1, 2, 9]))
        until = None if since is None or rng.random() < 0.6 else since + dt.timedelta(rng.choice([0, 1, 3, 20]))
        count = lambda: None if rng.random() < 0.05 else Decimal(rng.randrange(10**6)) / 2
        rows.append((day, rng.choice("abcdefgh") if rng.random() < 0.9 else None, count(), count(), *[None] * 13, since, until))
    want = _check(spark.createDataFrame(rows, schema).repartition(4))
    assert any(w[-1] for w in want.values())


@pytest.mark.parametrize("table", ["small", "odd"])
def test_stored_tables(spark, sf_small, odd_root, table):
    root = sf_small if table == "small" else odd_root
    known = revisions.known_rows(spark, root)
    _check(known)
    assert known.where("known_until IS NULL").count() == refreshed_raw_rows(spark, root).count()
