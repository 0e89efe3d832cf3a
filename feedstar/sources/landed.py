"""Readers for the landed tables, each with its declared columns only.

Selecting the columns up front lets the Parquet scan prune everything else;
later filters reach the scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_COLUMNS = {
    "facility_feed": ["period", "facility", "facility_name", "outage", "outage_units", "fetched_at"],
    "generator_feed": ["period", "facility", "facility_name", "generator", "outage",
                       "outage_units", "fetched_at"],
    "national_feed": ["period", "outage", "outage_units", "fetched_at"],
    "published_plants": ["facility_id", "plant_name", "updated_at"],
    "data_requests": ["request_id", "requested_at", "dataset", "page_limit", "page_offset",
                      "period", "facility_id"],
    "feed_pages": ["run_id", "dataset", "page", "page_offset", "page_length", "status",
                   "attempts", "fetched_at", "body"],
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    cols = FEED_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def facility_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "facility_feed")


def generator_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "generator_feed")


def national_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "national_feed")


def published_plants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "published_plants")


def data_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "data_requests")


def feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_pages")
