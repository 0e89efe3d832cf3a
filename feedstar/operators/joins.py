"""Joins of a large table to a per-key table, safe against hot keys.

A small right side is broadcast, which avoids shuffling the large side at all
and keeps a hot key's rows spread over the large side's own partitions.  The
side is broadcast only after its row count has been checked against a bound.

Beyond that bound the join shuffles, and hot keys are split: keys holding at
least ``HOT_KEY_ROWS`` left rows are found with a map-side-combined count
(there can be at most left_rows / HOT_KEY_ROWS of them, so that list is
bounded and broadcast), their left rows are spread over ``SALT_BUCKETS``
salts, and only their right rows are copied once per salt.  Every other key
joins as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest right side, in rows, shipped whole to every executor.
BROADCAST_MAX_ROWS = 500_000
#: Left rows from which a key counts as hot when the join must shuffle.
HOT_KEY_ROWS = 1_000_000
#: Tasks a hot key's rows are spread over.
SALT_BUCKETS = 64


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has no more than ``rows`` rows (reads at most rows+1)."""
    return df.limit(rows + 1).count() <= rows


def join_small(left: DataFrame, right: DataFrame, on: list[str] | str, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, hot_rows: int = HOT_KEY_ROWS,
               salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """``left.join(right, on, how)`` for a right side with one row per key.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.  Call it on a
    materialised (written) right side: the size check reads it.
    """
    on = [on] if isinstance(on, str) else list(on)
    if has_at_most(right, max_rows):
        return left.join(F.broadcast(right), on, how)
    hot = (left.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
           .where(F.col("_rows") >= hot_rows).select(*on, F.lit(True).alias("_hot")))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salt_buckets)).cast("int")
    salted_left = (left.join(F.broadcast(hot), on, "left")
                   .withColumn("_salt", F.when(F.col("_hot"), spread).otherwise(F.lit(0))).drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_right = (right.join(F.broadcast(hot), on, "left")
                    .withColumn("_salt", F.explode(copies)).drop("_hot"))
    return salted_left.join(salted_right, on + ["_salt"], how).drop("_salt")
