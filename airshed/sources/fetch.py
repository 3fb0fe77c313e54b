"""Distributed, paged fetching from the web service.

Requests are rows of a DataFrame (one per country, station or sensor and
time range); executors fetch them in parallel with ``mapInPandas``, so the
partition count caps the number of concurrent requests. Each request is read
page by page until a page comes back not exactly full; every page gets a
number of attempts with growing waits. A request whose page finally fails
yields one error row and no pages (all or nothing), so a partial response
never reaches the landing. The transport is injected: a callable
``(path, params) -> (status, body)`` that must be importable on executors.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The service's page size, attempts per page, and the waits (seconds) between attempts.
PAGE_SIZE = 200
ATTEMPTS = 5
WAITS = (1.0, 2.0, 4.0, 8.0)

PAGES = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def pages_needed(rows: int, page_size: int = PAGE_SIZE) -> int:
    """Requests paging makes for ``rows`` results: a full last page needs one more."""
    return rows // page_size + 1


def _count(body: str) -> int:
    try:
        results = json.loads(body).get("results") or []
    except (ValueError, AttributeError):
        return -1
    return len(results)


def fetch_request(transport: Callable, path: str, params: dict, page_size: int = PAGE_SIZE,
                  attempts: int = ATTEMPTS, waits=WAITS, sleep=time.sleep):
    """All pages of one request as ``(page, status, body)``, or raises the last error."""
    out, page = [], 1
    while True:
        last = None
        for attempt in range(attempts):
            try:
                status, body = transport(path, {**params, "page": page, "limit": page_size})
                results = _count(body) if status == 200 else -1
                if results >= 0:
                    break
                last = RuntimeError(f"status {status}")
            except Exception as exc:  # any transport failure is retried
                last = exc
            if attempt < attempts - 1:
                sleep(waits[min(attempt, len(waits) - 1)])
        else:
            raise RuntimeError(f"page {page} of {path} failed: {last}")
        out.append((page, status, body))
        if results != page_size:
            return out
        page += 1


def fetch_pages(requests: DataFrame, transport: Callable, page_size: int = PAGE_SIZE,
                attempts: int = ATTEMPTS, waits=WAITS, sleep=time.sleep,
                parallelism: int | None = None) -> DataFrame:
    """Fetch every request row (``request_id``, ``path``, ``params`` as JSON text).

    Returns one row per fetched page, or one error row per failed request.
    Land the result (write it) before using it twice: fetching has side
    effects and Spark may recompute a lineage.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rid, path, params in zip(batch["request_id"], batch["path"], batch["params"]):
                try:
                    pages = fetch_request(transport, path, json.loads(params or "{}"),
                                          page_size, attempts, waits, sleep)
                    rows = [(rid, path, p, s, b, None) for p, s, b in pages]
                except Exception as exc:
                    rows = [(rid, path, None, None, None, str(exc))]
                # One request at a time, so that a task holds the pages of one only.
                yield pd.DataFrame(rows, columns=PAGES.fieldNames())

    if parallelism:
        requests = requests.repartition(parallelism)
    return requests.select("request_id", "path", "params").mapInPandas(run, PAGES)
