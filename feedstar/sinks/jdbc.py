"""Load a fact into a relational database: parallel staging, then one swap.

``stage`` bulk-writes a DataFrame to a staging table from every task in
parallel batches (``numPartitions`` connections, ``batchsize`` rows per
round trip), replacing the table.  ``swap_fact`` then replaces the live table
in one transaction, on the driver: delete its rows, insert from staging by
column name, drop staging; any error rolls the whole swap back and re-raises,
so readers see the old fact or the new one, never a mix.  Staging names are
per run (``staging_name``) so that concurrent loads do not collide.

Both need a reachable database and its JDBC driver on the Spark classpath.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def staging_name(table: str) -> str:
    return f"stg_{table}_{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, url: str, table: str, properties: dict, num_partitions: int = 8,
          batch_size: int = 10_000) -> None:
    """Replace ``table`` with the rows of ``df``, written by parallel tasks in batches."""
    (df.write.mode("overwrite")
     .option("numPartitions", str(num_partitions))
     .option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties))


def read_back(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def swap_fact(spark: SparkSession, url: str, properties: dict, table: str, staging: str,
              columns: list[str]) -> None:
    """In one transaction: empty ``table``, insert from ``staging`` by column name, drop ``staging``."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    cols = ", ".join(_quote(c) for c in columns)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(f"DELETE FROM {_quote(table)}")
        stmt.executeUpdate(f"INSERT INTO {_quote(table)} ({cols}) SELECT {cols} FROM {_quote(staging)}")
        stmt.executeUpdate(f"DROP TABLE {_quote(staging)}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
