"""Facts stored in one folder per month.

A query that joins such a fact to the months it needs reads only their folders,
even if those months are themselves the result of a query: Spark finds them
first and prunes the others while it runs (dynamic partition pruning).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType


def month_of(period: str = "period") -> Column:
    """The month of a day as a number such as 202603."""
    return F.year(period) * 100 + F.month(period)


def write_by_month(fact: DataFrame, path: str) -> None:
    """Write ``fact`` to the new folder ``path``, sorted by day and plant.  Large months are spread over several files."""
    (fact.withColumn("month", month_of()).repartitionByRange("period", "facility_id")
     .sortWithinPartitions("period", "facility_id").write.partitionBy("month").parquet(path))


def read_by_month(spark: SparkSession, path: str, fact_schema: StructType) -> DataFrame:
    """The fact with its ``month``.  The schema is given, since a fact without rows has no files to take it from."""
    return spark.read.schema(StructType([*fact_schema.fields]).add("month", IntegerType())).parquet(path)
