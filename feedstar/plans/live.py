"""Fetch a dataset from the paged service and refresh its tables from the saved pages.

The responses are saved once, as one run, before anything is decided.  The
refresh then works from the saved copy, so it can be repeated without asking the
service again.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession

from feedstar import datasets as ds
from feedstar.plans.refresh import Refresh
from feedstar.sources.paged_service import DEFAULT_KEY_ENV, PagedFeedSource


def fetch_run(spark: SparkSession, root: str, dataset: str, url: str, source: type[PagedFeedSource] = PagedFeedSource,
              run_id: int | None = None, **options: str) -> int:
    """Save every page of ``dataset`` under ``root`` as a new run and return the run's id (by default, the time).

    ``options`` are those of ``source``.  An unknown dataset or a missing API key
    raises ValueError before anything is requested.
    """
    ds.spec(dataset)
    key_env = options.get("api_key_env", DEFAULT_KEY_ENV)
    if not os.environ.get(key_env):
        raise ValueError(f"set the API key in the environment variable {key_env}")
    run_id = time.time_ns() // 1_000_000 if run_id is None else run_id
    spark.dataSource.register(source)
    pages = spark.read.format(source.name()).options(url=url, dataset=dataset, run_id=str(run_id), **options).load()
    pages.write.parquet(f"{root}/pages/run={run_id}")
    return run_id


def refresh_from_service(spark: SparkSession, root: str, dataset: str, url: str, plants: DataFrame,
                         allow_partial: bool = False, **fetch) -> Refresh:
    """Fetch one run of ``dataset``, merge it into the tables under ``root`` and return their refresh.

    ``plants`` is the plant dimension before the first load.  ``fetch`` goes to
    ``fetch_run``.  A run that fails its checks leaves the tables as they were.
    """
    fetch_run(spark, root, dataset, url, **fetch)
    refresh = Refresh(spark, spark.read.parquet(f"{root}/pages").drop("run"), plants, root=root, allow_partial=allow_partial)
    refresh.run()
    return refresh
