"""Keep the typed records of every run current while page responses stream in.

Pages of a run can arrive in any order and batch split, and a late page can
change its run's cutoff: it may show that the run stopped earlier, or was
aborted.  So nothing is decided when a page arrives.  Each micro-batch parses
and judges its own pages and appends them, and readers apply the cutoff: they
read a few narrow columns of every page, then the records of the kept ones.

Work per batch is proportional to the batch, however long its runs are.  A batch
delivered again changes nothing, because a page delivered twice counts once, like
a page fetched twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedstar.plans.pages import PageSet, judged_records
from feedstar.sinks.publish import exists, list_names
from feedstar.sources.pages import PAGE_COLUMNS, latest_fetches, parse_envelopes

#: Bytes of landed files that one batch takes.
BATCH_BYTES = 1 << 30
PAGE_SCHEMA = ("run_id bigint, dataset string, page int, page_offset bigint, page_length int, status int, "
               "attempts int, fetched_at timestamp, body string")
RECORD_COLUMNS = ["run_id", "page", "pos", "period", "facility", "facility_name", "generator", "outage",
                  "outage_units"]
RECORD_SCHEMA = ("run_id bigint, page int, pos int, period string, facility string, facility_name string, "
                 "generator string, outage double, outage_units string")

OVERDUE_SCHEMA = "run_id bigint, page int, dataset string, due_at timestamp, arrived_at timestamp, records bigint"


class RunRecordsSink:
    """foreachBatch sink that appends parsed pages under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Deliveries are numbered by themselves: a stream with a new checkpoint counts its batches from 0 again.
        earlier = [int(n.removeprefix("delivery="))
                   for n in list_names(batch.sparkSession, f"{self.root}/pages") if n.startswith("delivery=")]
        judged = judged_records(parse_envelopes(batch.select(*PAGE_COLUMNS)))
        judged.write.parquet(f"{self.root}/pages/delivery={max(earlier, default=0) + 1:010d}")


def start(pages: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = pages.writeStream.foreachBatch(RunRecordsSink(root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_landing(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream page rows from Parquet files as they land in a folder.

    A batch takes up to ``BATCH_BYTES`` of files, so that many small files need few
    batches and all cores; ``files_per_batch`` bounds their number instead.
    """
    reader = spark.readStream.schema(PAGE_SCHEMA)
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option(*limit).parquet(landing)


def received_pages(spark: SparkSession, root: str) -> PageSet | None:
    """The pages received so far, each counted once; None before the first."""
    path = f"{root.rstrip('/')}/pages"
    if not exists(spark, path):
        return None
    return PageSet.from_judged(spark, latest_fetches(spark.read.parquet(path).drop("delivery")))


def current_records(spark: SparkSession, root: str) -> DataFrame:
    """The records that a sequential fetch of the pages received so far would keep."""
    pages = received_pages(spark, root)
    return pages.run_records().select(*RECORD_COLUMNS) if pages else spark.createDataFrame([], RECORD_SCHEMA)


def overdue_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages that are late or missing, as far as the pages received so far tell."""
    pages = received_pages(spark, root)
    return pages.overdue_pages() if pages else spark.createDataFrame([], OVERDUE_SCHEMA)
