"""The response stream: runs torn apart by batches, repeated answers, and a batch that runs twice."""

import collections
import datetime as dt
import json

import pytest

from cumulus.functions import utc_date
from cumulus.schemas import API_RESPONSES_SCHEMA, FETCH_RUNS_SCHEMA, REQUIRED_FIELDS
from cumulus.session import new_work_dir
from cumulus.sources.api_log import accepted_snapshot_rows
from cumulus.streaming import response_stream as rs

DAY = dt.datetime(2025, 3, 2, 8)


def _answer(number, run, key, cases, status=200, **changes):
    """A made-up response; ``changes`` replace fields of its body."""
    body = {f: 1 for f in REQUIRED_FIELDS} | {"country": key.strip(), "cases": cases} | changes
    return number, run, key, DAY + dt.timedelta(minutes=number), status, json.dumps(body)


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.fixture()
def log(spark):
    """Runs 1 and 2 complete late, run 3 never does, run 4 asks for nothing that is answered; and their batches."""
    runs = [(1, "f", DAY, None, 1, ["A", "B ", "A"]), (2, "f", DAY + dt.timedelta(hours=1), None, 2, ["A", "B "]),
            (3, "f", DAY + dt.timedelta(hours=2), None, 3, ["A", "C"]), (4, "f", DAY + dt.timedelta(days=1), None, 1, ["D"])]
    batches = [
        [_answer(1, 1, "A", 10), _answer(5, 2, "B ", 21), _answer(6, 3, "A", 99)],
        [_answer(1, 1, "A", 10), _answer(3, 1, "B ", "11.5"), _answer(7, 3, "C", 5, 500)],
        [_answer(4, 2, "A", 0, 503), _answer(8, 3, "C", "many"), (9, 4, "D", DAY, 200, '{"country": ')],
        [_answer(10, 2, "A", 12), _answer(5, 2, "B ", 21), _answer(11, 9, "A", 7)],
        [_answer(12, 1, "A", 8), _answer(13, 2, "A", 13)],
    ]
    root = new_work_dir(spark, "test-log")
    spark.createDataFrame(runs, FETCH_RUNS_SCHEMA).write.parquet(f"{root}/fetch_runs.parquet")
    spark.createDataFrame(sum(batches, []), API_RESPONSES_SCHEMA).write.parquet(f"{root}/api_responses.parquet")
    return root, batches


@pytest.mark.parametrize("deliveries, files_per_batch", [([1, 3, 1], 1), ([4, 1], 2), ([5], 5)])
def test_stream_equals_batch_however_the_log_is_cut(spark, log, deliveries, files_per_batch):
    root, batches = log
    work = new_work_dir(spark, "test-response-stream")
    paths, rest = rs.ResponsePaths(work), list(batches)
    runs = spark.read.parquet(f"{root}/fetch_runs.parquet").withColumn("snapshot_date", utc_date("started_at"))
    assert rs.published_rows(spark, paths).count() == 0
    for size in deliveries:  # each delivery is a restart
        for rows in rest[:size]:
            spark.createDataFrame(rows, API_RESPONSES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/source")
        rest = rest[size:]
        rs.run_response_ingest(spark, f"{work}/source", runs, paths, f"{work}/checkpoint", files_per_batch)
    found = rs.published_rows(spark, paths)
    assert _bag(found) == _bag(accepted_snapshot_rows(spark, root))
    assert {r.country: int(r.cases) for r in found.collect()} == {"A": 13, "B": 21}


def test_a_repeated_batch_changes_nothing(spark):
    paths = rs.ResponsePaths(new_work_dir(spark, "test-merge-rows"))
    row = lambda cases, run: json.dumps({"snapshot_date": "2025-03-02", "country": "A", "cases": str(cases), "run_id": str(run),
                                         "started_at": str(run), "requested_at": "1", "response_id": "1"})
    for number, rows in enumerate([[row(1, 1)], [row(3, 3), row(2, 2)], [row(0, 0)]]):
        for _ in range(2):
            rs.merge_rows(spark.createDataFrame([(r,) for r in rows], "row string"), number, paths)
    assert [int(r.cases) for r in rs.published_rows(spark, paths).collect()] == [3]


def test_incomplete_runs_wait_and_a_repeated_batch_releases_the_same(spark):
    paths = rs.ResponsePaths(new_work_dir(spark, "test-release"))
    # Run 1 is complete with the third batch, run 2 with the first, and run 3 never got what it asked for.
    batches = [[(1, 1, 2, "a"), (2, 1, 1, "x"), (3, 0, 1, "no")], [(1, 1, 2, "a")], [(1, 2, 2, "b"), (2, 1, 1, "y")], []]
    for number, (rows, want) in enumerate(zip(batches, ["x", "", "aby", ""])):
        for _ in range(2):
            answers = spark.createDataFrame(rows, "run_id long, place long, wanted long, row string")
            released = rs.release(answers, number, paths)
            assert "Pandas" not in released._jdf.queryExecution().toString()  # a call for each run would take most of the time
            assert "".join(sorted({r.row for r in released.collect()})) == want
