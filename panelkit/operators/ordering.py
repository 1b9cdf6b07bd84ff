"""Positions and top-k without funnelling whole tables through one task.

A plain `row_number()` over a window without partitions moves every row into
a single task.  `with_position` numbers rows in a total order the way
`zipWithIndex` does, but with DataFrame operations only: a range-partitioned
sort, a per-partition row count (one row per partition, so its size is bounded
by the partition count and it is safe to broadcast) and a running offset.

The counts and the numbering must see the very same partitioning.  Two
evaluations of a sort need not agree (range bounds are sampled, shuffle reads
arrive in any order, adaptive execution coalesces each exchange by its own
byte size), so the tagged rows are checkpointed to the shared folder once and
both consumers read that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.sources.store import ensure_checkpoint_dir

# monotonically_increasing_id keeps the record number in its lower 33 bits.
_RECORD_BITS = (1 << 33) - 1


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "position", dtype: str = "bigint"
) -> DataFrame:
    """Add `name` = 1..n following `order_by`, which must be a total order.

    The sorted rows are tagged with their partition and record number and
    checkpointed, so the counts and the numbers come from one materialised
    copy (this also cuts the lineage of whatever produced `df`).
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_seq"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = F.col("_offset") + F.col("_seq").bitwiseAND(F.lit(_RECORD_BITS)) + F.lit(1)
    return numbered.select(position.cast(dtype).alias(name), *[F.col(c) for c in df.columns])


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, name: str = "position", dtype: str = "int"
) -> DataFrame:
    """The first k rows in `order_by` order with positions 1..k.

    Plans as TakeOrderedAndProject: each task keeps its own best k rows, so at
    most k rows per task are exchanged and only k rows are numbered.
    """
    best = df.orderBy(*order_by).limit(int(k))
    numbered = best.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast(dtype))
    return numbered.select(name, *df.columns)


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    name: str = "position",
    dtype: str = "int",
) -> DataFrame:
    """The first k rows of every group, numbered 1..k within the group.

    The `row_number() <= k` filter lets Spark plan a partial group limit before
    the exchange, so a very large group sends at most k rows per task.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.where(F.col(name) <= int(k)).withColumn(name, F.col(name).cast(dtype))
