"""The fetch with a stub transport: every key fetched once, any persistent failure fails the batch."""

import pytest

from cumulus.sources.fetch import fetch_by_key


def _stub(fail=()):
    def transport(url, timeout):
        key = url.rsplit("/", 1)[1].split("?")[0]
        if key in fail:
            return 503, ""
        return 200, '{"country": "%s"}' % key
    return transport


def test_every_key_fetched(spark):
    # Made-up area names for the test.
    keys = spark.createDataFrame([("Aa",), ("Bb",), ("Aa",)], "k string")
    rows = fetch_by_key(keys, "k", "http://service.invalid/v1", transport=_stub(), concurrency=2).collect()
    assert sorted(r.k for r in rows) == ["Aa", "Bb"]
    assert all(r.http_status == 200 for r in rows)


def test_one_failing_key_fails_the_batch(spark):
    keys = spark.createDataFrame([("Aa",), ("Bb",)], "k string")
    with pytest.raises(Exception):
        fetch_by_key(keys, "k", "http://service.invalid/v1", transport=_stub(fail={"Bb"}), retries=1).collect()
