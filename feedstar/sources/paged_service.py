"""Fetch a dataset from the remote paged JSON service, in parallel, with Spark.

The service pages a dataset by ``offset`` and ``length`` and wraps each page
in ``{"response": {"total": T, "data": [...]}}`` (or ``{"error": {...}}``).
``PagedFeedSource`` is a Spark Python data source: planning, on the driver,
fetches page 0 to learn the advertised total and cuts the page numbers into
ranges; each task then fetches its range.  A request is retried once on a
connection error or a 500, 502, 503 or 504 answer, after a back-off; every
response lands as one row (run, page, request, final status, attempts, fetch
time, body), exactly the saved page table the bronze jobs read.

The API key is read from the executor's environment (option ``api_key_env``)
and never stored in options, plans, rows or error text.  ``max_records``
reproduces a safety cap that stops at whole pages.

Usage::

    spark.dataSource.register(PagedFeedSource)
    pages = (spark.read.format("feedstar_paged")
             .option("url", "https://service.example/v2/outages/{dataset}/data")
             .option("dataset", "facility-nuclear-outages")
             .option("run_id", "42").load())
"""

from __future__ import annotations

import datetime as dt
import http.client
import importlib
import math
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = ("run_id bigint, dataset string, page int, page_offset bigint, page_length int, status int, "
          "attempts int, fetched_at timestamp, body string")
RETRY_STATUSES = (500, 502, 503, 504)
#: Environment variable that holds the API key.
DEFAULT_KEY_ENV = "API_KEY"


def http_get(url: str, params: dict, timeout: float) -> tuple[int | None, str | None]:
    """GET ``url`` with query ``params``; (status, body), or (None, None) on a connection error."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):      # also a body cut off while it was read
        return None, None


def load_transport(path: str):
    """Resolve 'module:function' to the callable that performs one request."""
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


@dataclass
class PageRange(InputPartition):
    first: int
    last: int
    prefetched: tuple | None = None


class _Options:
    def __init__(self, options: dict):
        self.url = options["url"]
        self.dataset = options["dataset"]
        self.run_id = int(options.get("run_id", "0"))
        self.length = int(options.get("length", "1000"))
        self.offset = int(options.get("offset", "0"))
        self.frequency = options.get("frequency", "daily")
        self.key_env = options.get("api_key_env", DEFAULT_KEY_ENV)
        self.max_records = int(options["max_records"]) if options.get("max_records") else None
        self.pages_per_task = int(options.get("pages_per_task", "8"))
        self.timeout = float(options.get("timeout", "10"))
        self.retries = int(options.get("retries", "1"))
        self.backoff = float(options.get("backoff", "1.0"))


def fetch_page(opts: _Options, page: int, send) -> tuple:
    """Fetch one page with the retry policy; the row saved for it."""
    params = {"api_key": os.environ.get(opts.key_env, ""), "frequency": opts.frequency,
              "data[0]": "outage", "offset": opts.offset + page * opts.length, "length": opts.length}
    url = opts.url.format(dataset=opts.dataset)
    attempts, status, body = 0, None, None
    while True:
        attempts += 1
        status, body = send(url, params, opts.timeout)
        if (status is not None and status not in RETRY_STATUSES) or attempts > opts.retries:
            break
        time.sleep(opts.backoff * (2 ** (attempts - 1)))
    fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return (opts.run_id, opts.dataset, page, opts.offset + page * opts.length, opts.length,
            status if status is not None else 0, attempts, fetched, body)


def _advertised_total(body: str | None) -> int:
    import json
    try:
        total = json.loads(body or "{}").get("response", {}).get("total", 0)
        return int(float(total)) if total not in (None, "") else 0
    except (ValueError, TypeError, AttributeError):
        return 0


class PagedFeedReader(DataSourceReader):
    """Plans page ranges on the driver; each task fetches one range.

    The transport callable is resolved here, on the driver, and travels with
    the reader to the executors.
    """

    def __init__(self, options: dict, send):
        self.opts = _Options(options)
        self.send = send

    def partitions(self):
        """Plan page ranges from page 0's advertised total (at least page 0).

        Page 0's response is kept and emitted by the first task, so the total
        the plan used is the one saved.
        """
        first = fetch_page(self.opts, 0, self.send)
        total = _advertised_total(first[-1]) if first[5] == 200 else 0
        pages = max(1, math.ceil(total / self.opts.length)) if self.opts.length > 0 else 1
        if self.opts.max_records is not None:
            pages = min(pages, max(1, math.ceil(self.opts.max_records / self.opts.length)))
        step = max(1, self.opts.pages_per_task)
        return [PageRange(a, min(a + step, pages) - 1, first if a == 0 else None)
                for a in range(0, pages, step)]

    def read(self, partition: PageRange):
        for page in range(partition.first, partition.last + 1):
            if page == 0 and partition.prefetched is not None:
                yield partition.prefetched
            else:
                yield fetch_page(self.opts, page, self.send)


class PagedFeedSource(DataSource):
    """Spark data source ``feedstar_paged``: one row per fetched page.

    ``transport`` performs one request; subclasses may return another
    callable of (url, params, timeout) -> (status, body), such as a client
    with its own authentication.
    """

    @classmethod
    def name(cls):
        return "feedstar_paged"

    def schema(self):
        return SCHEMA

    def transport(self):
        return load_transport(self.options.get("transport", "feedstar.sources.paged_service:http_get"))

    def reader(self, schema):
        return PagedFeedReader(self.options, self.transport())
