"""Deal rows by key into as many partitions as their number calls for.

Spark sizes shuffle partitions by their compressed bytes.  Days, plant ids and
repeated figures compress so well that a partition of common size needs
gigabytes once its rows are grouped or sorted.  Rows that were dealt by (some
of) the keys of a grouping or window are not shuffled again for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task groups or sorts at a time; a tenth of a gigabyte or two for outage rows.
ROWS_PER_TASK = 500_000


def deal(df: DataFrame, keys: list[str], rows: int | None = None) -> DataFrame:
    """``df`` dealt by ``keys``, about ``ROWS_PER_TASK`` rows to a partition; a small table stays as it is.

    ``rows`` is a known bound of its row count.  Without it the rows are counted,
    which is cheap for a projection of a stored table.
    """
    rows = df.count() if rows is None else rows
    if rows <= ROWS_PER_TASK:
        return df
    parts = max(-(-rows // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(parts, *keys)
