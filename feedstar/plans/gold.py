"""Gold tables built from the landed feeds: candidate facts and the dimension.

``Gold`` reads the landed tables of one folder once and derives the three
candidate facts, their gold forms (no NULL key parts) and the upserted plant
dimension.  The dimension is written to a fresh folder and read back before it
is joined, which both honours "never write over what is being read" and lets
the join check its real size before broadcasting it.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.operators import dimension, facts
from feedstar.operators.joins import join_small
from feedstar.session import new_work_dir
from feedstar.sources import landed


class Gold:
    """Gold tables of one folder; with ``day``, the facts hold that day only."""

    def __init__(self, spark: SparkSession, folder: str, day: date | None = None):
        self.spark = spark
        self.folder = folder
        self.day = day

    @cached_property
    def facility_feed(self) -> DataFrame:
        return landed.facility_feed(self.spark, self.folder)

    @cached_property
    def generator_feed(self) -> DataFrame:
        return landed.generator_feed(self.spark, self.folder)

    @cached_property
    def national_feed(self) -> DataFrame:
        return landed.national_feed(self.spark, self.folder)

    @cached_property
    def published_plants(self) -> DataFrame:
        return landed.published_plants(self.spark, self.folder)

    @cached_property
    def feed_rows(self) -> int:
        """Rows of the three feeds together: no series or fact made of them has more."""
        return self.facility_feed.count() + self.generator_feed.count() + self.national_feed.count()

    def upserted_dimension(self) -> DataFrame:
        """published_plants, upserted with the facility feed, then the generator feed."""
        return dimension.upsert_plants(
            self.published_plants,
            [dimension.plant_names(self.facility_feed), dimension.plant_names(self.generator_feed)])

    @cached_property
    def dimension(self) -> DataFrame:
        """The upserted dimension, written to a new folder and read back."""
        path = new_work_dir(self.spark, "dim_facilities")
        self.upserted_dimension().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _asked(self, feed: DataFrame) -> DataFrame:
        """The feed's rows of the asked day.  Only one text parses to a day, so the scan can filter on it."""
        return feed if self.day is None else feed.where(F.col("period") == self.day.isoformat())

    def facility_fact(self) -> DataFrame:
        return facts.gold_facility_fact(self._asked(self.facility_feed))

    def generator_fact(self) -> DataFrame:
        return facts.gold_generator_fact(self._asked(self.generator_feed))

    def national_fact(self) -> DataFrame:
        return facts.gold_national_fact(self._asked(self.national_feed))

    def with_names(self, fact: DataFrame) -> DataFrame:
        """Inner join to the dimension on exact facility_id: adds plant_name."""
        return join_small(fact, self.dimension, "facility_id", "inner")

    def facility_rows(self) -> DataFrame:
        return self.with_names(self.facility_fact())

    def generator_rows(self) -> DataFrame:
        return self.with_names(self.generator_fact())


def facility_order() -> list:
    """Newest first, then plant id (binary order): a total order of the facility fact."""
    return [F.col("period").desc(), F.col("facility_id").asc()]


def generator_order() -> list:
    return [F.col("period").desc(), F.col("facility_id").asc(), F.col("generator").asc()]


def national_order() -> list:
    return [F.col("period").desc()]


def dimension_order() -> list:
    return [F.col("facility_id").asc()]


class PublishedGold(Gold):
    """Gold read from the tables a star-schema load published, not rebuilt from feeds.

    This is how the query service runs in production: the load job publishes
    the dimension and the facts (sorted by day inside each file, so day filters
    skip row groups), and queries read the committed versions.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, str]):
        super().__init__(spark, "")
        self.tables = tables

    def _table(self, name: str) -> DataFrame:
        path = self.tables.get(name)
        if path is None:
            raise ValueError(f"no published version of {name}")
        return self.spark.read.parquet(path)

    @cached_property
    def dimension(self) -> DataFrame:
        return self._table("dim_facilities")

    def facility_fact(self) -> DataFrame:
        return facts.without_null_keys(self._table("fact_facility_outages"), ["period", "facility_id"])

    def generator_fact(self) -> DataFrame:
        return facts.without_null_keys(self._table("fact_generator_outages"),
                                       ["period", "facility_id", "generator"])

    def national_fact(self) -> DataFrame:
        return facts.keep_greatest(self._table("fact_us_outages").where(F.col("period").isNotNull()),
                                   ["period"])
