"""Lasting facts kept current while page responses of refresh runs stream in.

A short fetch would erase history if it replaced its dataset's fact, so accepted
runs are merged: a key keeps the figure of the last run that holds it.  Pages
arrive in any order, and a late one can show that a run was aborted.  Each
micro-batch saves its pages and refreshes the tables: only runs with new pages
are judged, and whatever a withdrawn run had brought goes back to what the
remaining runs give.  Dimension and facts are published by one commit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedstar.plans.refresh import Refresh
from feedstar.sources.pages import PAGE_COLUMNS


class RunMergeSink:
    """foreachBatch sink that merges the runs received so far under ``root``.

    ``plants`` is the plant dimension to start from.  A batch delivered again
    saves repeated pages, which count once.
    """

    def __init__(self, root: str, plants: DataFrame):
        self.root = root.rstrip("/")
        self.plants = plants

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*PAGE_COLUMNS).write.parquet(f"{self.root}/pages/delivery={batch_id:010d}-{uuid.uuid4().hex[:8]}")
        merged_runs(batch.sparkSession, self.root, self.plants).run()


def merged_runs(spark: SparkSession, root: str, plants: DataFrame) -> Refresh:
    """The refresh over all pages received under ``root``; its ``lasting_facts`` are the merged facts."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages").select(*PAGE_COLUMNS)
    return Refresh(spark, pages, plants, root=f"{root.rstrip('/')}/tables", lasting=True)


def start(pages: DataFrame, root: str, plants: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = pages.writeStream.foreachBatch(RunMergeSink(root, plants)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
