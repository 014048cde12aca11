"""Implausible changes and name suggestions against plain versions on small rows."""

import datetime as dt
import random
from statistics import median

from cumulus.plans.implausible import implausible_change_report, implausible_changes
from cumulus.plans.name_suggestions import suggest_names, unknown_name_suggestions

DAY = dt.date(2024, 1, 1)


def _plain_changes(rows, factor):
    seen = {}
    for country, day, cases in rows:
        if country is not None and cases is not None:
            seen.setdefault((country, day), set()).add(cases)
    value = {k: min(v) for k, v in seen.items() if len(v) == 1}
    back = lambda k, n: (k[0], k[1] - dt.timedelta(n))
    change = {k: v - value[back(k, 1)] for k, v in value.items() if back(k, 1) in value}
    out = []
    for k, c in change.items():
        earlier = [change[back(k, 7 * w)] for w in range(1, 9) if back(k, 7 * w) in change]
        if len(earlier) >= 5:
            usual = median(earlier)
            spread = median(abs(x - usual) for x in earlier)
            if abs(c - usual) > factor * max(spread, 1):
                out.append((*k, c, float(usual), float(spread), len(earlier)))
    return sorted(out)


def test_implausible_changes_equal_a_plain_count(spark):
    rng, rows = random.Random(2), []
    for country in ("A", "b", "B ", None):
        total = 0
        for i in range(120):
            total += rng.choice([0, 1, 3, 5, 9, 200, -40]) if country != "b" else 5
            if rng.random() < 0.93:
                rows.append((country, DAY + dt.timedelta(i), total if rng.random() < 0.98 else None))
    rows += rows[:9] + [("A", DAY + dt.timedelta(80), 7), ("once", DAY, 1)]
    df = spark.createDataFrame(rows, "country string, snapshot_date date, cases bigint")
    for factor in (8.0, 1.0):
        expected = _plain_changes(rows, factor)
        assert expected and sorted(map(tuple, implausible_changes(df, factor).collect())) == expected
    assert implausible_changes(df.limit(0)).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain_suggestions(rows, max_edits):
    known = {k for k, s, _ in rows if s == 200}
    out = []
    for name in {k for k, s, _ in rows if s == 404} - known:
        runs = len({r for k, s, r in rows if k == name and s == 404})
        edits = {k: _edits(name, k) for k in known}
        least = min(edits.values(), default=max_edits + 1)
        best = [(name, k, e, runs) for k, e in edits.items() if e == least <= max_edits]
        out += best or [(name, None, None, runs)]
    return sorted(out, key=str)


def test_suggestions_equal_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abé ") for _ in range(rng.randrange(9)))
    rows = [(word(), rng.choice([200, 404, 404, 500, None]), f"r{rng.randrange(5)}") for _ in range(250)]
    rows += [("", 404, "r1"), ("😀land", 200, "r1"), ("land", 404, "r2"), ("nothing like it", 404, "r3")]
    df = spark.createDataFrame(rows, "requested_key string, http_status int, run_id string")
    for max_edits in (0, 1, 2, 3):
        found = sorted(map(tuple, suggest_names(df, max_edits).collect()), key=str)
        assert found == _plain_suggestions(rows, max_edits)
    assert suggest_names(df.limit(0)).count() == 0


def test_reports_read_the_stored_tables(spark, odd_root):
    changes = implausible_change_report(spark, odd_root)
    assert [t for _, t in changes.dtypes] == ["string", "date", "bigint", "double", "double", "int"]
    rows = changes.collect()
    assert len({r[:2] for r in rows}) == len(rows)
    names = unknown_name_suggestions(spark, odd_root)
    assert [t for _, t in names.dtypes] == ["string", "string", "int", "bigint"]
    rows = names.collect()
    assert len({r[:2] for r in rows}) == len(rows)
