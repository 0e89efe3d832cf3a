"""Ordering, paging and row numbering that stay distributed.

``number_rows`` numbers a whole table in a total order without moving it into
one task: a range-partitioned sort is checkpointed (so partitions are stable),
each partition counts its rows, and the small table of partition counts gives
every partition its starting offset.  ``running_sums`` computes per-group
prefix sums over an integer position in bounded windows, so a group holding a
large share of the rows is still split over many tasks.  Pages of a result
(``page_rows``) are a top-k: each task keeps at most offset+limit rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstar.session import materialize

_LOCAL_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """Add ``name`` = 1, 2, ... (a 64-bit number) following ``order``, a total order.

    The range-partitioned sort is written once with each row's partition and
    position inside it, so later reads can be split any way; partition counts
    (one row per partition) then give each partition its starting offset.
    """
    ordered = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)).alias("_local"))
    located = materialize(ordered, "sorted")
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, numbered in a single window.
    starts = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    numbered = located.join(F.broadcast(starts), "_part")
    return numbered.select(
        (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_local") + 1).cast("long").alias(name),
        *[F.col(c) for c in df.columns])


def running_sums(df: DataFrame, group: list[str], position: str, values: list[str],
                 block: int = 1024) -> DataFrame:
    """Add ``<value>_through``: the sum of ``value`` over rows of the group up to
    and including this row's integer ``position``.

    Positions are cut into blocks of ``block``; block totals get a running sum
    per group (one row per block), rows get a running sum inside their block,
    and the two are added.  No window ever holds more than one block of rows or
    one group's block totals.
    """
    blk = F.floor(F.col(position) / F.lit(block)).cast("long")
    with_block = df.withColumn("_blk", blk)
    totals = with_block.groupBy(*group, "_blk").agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    by_block = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_blk",
                            *[F.coalesce(F.sum(f"_bt_{v}").over(by_block), F.lit(0)).alias(f"_off_{v}")
                              for v in values])
    in_block = Window.partitionBy(*group, "_blk").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    local = with_block.select("*", *[F.sum(v).over(in_block).alias(f"_loc_{v}") for v in values])
    joined = local.join(offsets, [*group, "_blk"])
    out = joined.select(*df.columns,
                        *[(F.col(f"_off_{v}") + F.col(f"_loc_{v}")).alias(f"{v}_through") for v in values])
    return out


def check_page_args(limit: int | None, offset: int | None) -> tuple[int, int]:
    """Validate paging arguments: limit 1 to 1000 (default 100), offset >= 0 (default 0)."""
    limit = 100 if limit is None else limit
    offset = 0 if offset is None else offset
    if not isinstance(limit, int) or not 1 <= limit <= 1000:
        raise ValueError(f"limit must be between 1 and 1000, got {limit!r}")
    if not isinstance(offset, int) or offset < 0:
        raise ValueError(f"offset must be 0 or more, got {offset!r}")
    return limit, offset


def page_rows(df: DataFrame, order: list[Column], limit: int, offset: int = 0,
              name: str = "row_no") -> DataFrame:
    """Rows offset+1 .. offset+limit of ``df`` in ``order``, numbered 1..limit.

    ``order`` must be a total order so that pages never overlap.  The sort and
    cut plan as a top-k; the numbering window sees at most ``limit`` rows.
    """
    limit, offset = check_page_args(limit, offset)
    page = df.orderBy(*order)
    if offset:
        page = page.offset(offset)
    page = page.limit(limit)
    return page.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *df.columns)
