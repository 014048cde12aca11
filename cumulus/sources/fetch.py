"""Fetching each tracked area's current totals from the JSON service.

One request per key, spread over Spark tasks with ``mapInPandas`` so the
number of concurrent requests is the number of partitions. Any failed
request (after ``retries`` further attempts) fails the whole batch, as the
daily fetch is all-or-nothing. Bodies are returned as text: callers write
them once (so a re-evaluated plan never fetches twice) and then validate
them with ``sources.api_log``.
"""

from __future__ import annotations

import time
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[str, float], tuple[int, str]]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; returns (status, body text)."""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return resp.status, resp.read().decode("utf-8")


def fetch_by_key(keys: DataFrame, key_col: str, base_url: str, transport: Transport = http_get,
                 timeout: float = 30.0, retries: int = 2, concurrency: int = 8) -> DataFrame:
    """Fetch ``{base_url}/{key}?strict=true`` for every key; returns (key, http_status, body).

    A null key is not fetched. Raises (failing the Spark job) when any key still
    fails after the retries.
    """
    def fetch(batches):
        for pdf in batches:
            out = []
            for key in pdf[key_col]:
                url = f"{base_url.rstrip('/')}/{urllib.parse.quote(str(key), safe='')}?strict=true"
                last_error = None
                for attempt in range(retries + 1):
                    try:
                        status, body = transport(url, timeout)
                        if status == 200:
                            out.append((key, status, body))
                            break
                        last_error = RuntimeError(f"{key}: HTTP {status}")
                    except OSError as e:
                        last_error = e
                    time.sleep(min(2 ** attempt, 10) * 0.1)
                else:
                    raise RuntimeError(f"fetch failed for {key!r}") from last_error
            yield pd.DataFrame(out, columns=[key_col, "http_status", "body"])

    spread = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct().repartition(concurrency)
    return spread.mapInPandas(fetch, f"{key_col} string, http_status int, body string")

