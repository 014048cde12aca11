"""Fetch-log queries against SQL using DuckDB's own JSON parser."""

import pytest
from cumulus.sources.api_log import accepted_snapshot_rows


def test_snapshot_rows_are_not_shuffled_to_remove_copies(spark, sf_small):
    plan = accepted_snapshot_rows(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(run_id" in plan and "hashpartitioning(response_id" not in plan
