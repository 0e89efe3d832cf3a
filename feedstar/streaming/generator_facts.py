"""Keep the generator outage fact current while generator records keep landing.

Records arrive as a stream, in any batch sizes, late ones and revisions
included.  Each micro-batch is reduced to one row per (period, facility_id,
generator) with its greatest outage and appended to a plain table, partitioned
by year.  Readers take the greatest outage per key (NaN above numbers), so a late
or smaller revision never lowers a figure, and rows appended twice, by a restart
or a stream with a new checkpoint, change nothing.  Work per batch follows the
batch, not the fact.  ``compact`` writes the fact anew with one row per key, for
a stream that goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstar.operators.dealing import deal
from feedstar.operators.facts import generator_fact, keep_greatest
from feedstar.sinks.publish import exists

FACT_TABLE = "fact_generator_outages"
#: Bytes of landed files that one batch takes.
BATCH_BYTES = 1 << 30
KEYS = ["period", "facility_id", "generator"]
FEED_SCHEMA = ("period string, facility string, facility_name string, generator string, outage string, "
               "outage_units string, fetched_at timestamp")
FACT_SCHEMA = "period date, facility_id string, generator string, outage double"


def append_rows(fact: DataFrame, root: str) -> None:
    """Append fact rows to the folders of their years."""
    (fact.withColumn("year", F.year("period")).repartitionByRange("period", "facility_id")
     .write.mode("append").partitionBy("year").parquet(f"{root.rstrip('/')}/{FACT_TABLE}"))


class GeneratorFactSink:
    """foreachBatch sink: append the greatest outage per key of each batch."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        append_rows(generator_fact(batch), self.root)


def start(records: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the maintenance query on a streaming DataFrame of generator feed rows."""
    writer = (records.writeStream.foreachBatch(GeneratorFactSink(root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_landing(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream generator feed rows from Parquet files as they land in a folder.

    A batch takes up to ``BATCH_BYTES`` of files, so that many small files need few
    batches and all cores; ``files_per_batch`` bounds their number instead.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option(*limit).parquet(landing)


def current_fact(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """The fact as received so far (empty before the first batch); with ``year``, only that year's folder is read."""
    path = f"{root.rstrip('/')}/{FACT_TABLE}"
    if not exists(spark, path):
        return spark.createDataFrame([], FACT_SCHEMA)
    rows = spark.read.schema(f"{FACT_SCHEMA}, year int").parquet(path)
    return keep_greatest(deal(rows if year is None else rows.where(F.col("year") == year), KEYS), KEYS)


def compact(spark: SparkSession, root: str, new_root: str) -> None:
    """Write the fact under ``root`` to the new folder ``new_root`` with one row per key."""
    append_rows(current_fact(spark, root), new_root)
