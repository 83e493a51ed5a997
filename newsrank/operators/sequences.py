"""Ordered computations within groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(group).orderBy(...)`` sends a whole group to one task.
When one key may hold a third of all rows (a live blog in the feed, or a single global
order), that task does all the work.  These helpers instead range-partition on the
group *and* the order columns, so a hot group is split into contiguous chunks, and write
the rows with their chunk number as a table.  The rows are then worked on chunk by chunk
(a second shuffle, on chunk and group), and a small table with one row per (chunk, group)
carries what crosses chunk boundaries (counts, last values, running maxima).  Both are
read from the written table: range boundaries are sampled anew each time a plan runs, so
chunk numbers only agree between two readers if they are stored once.  The chunk table has at most one row per group plus one per
partition boundary, and a hot group contributes at most one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank.session import materialize

_PID = "_chunk"


def _chunked(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *[F.col(g) for g in group], *order)
    return materialize(ranged.withColumn(_PID, F.spark_partition_id()), "chunks")


def running_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    value: Column,
    name: str,
    how: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``name``: the running ``sum`` or ``max`` of ``value`` within each group in ``order``.

    With ``inclusive=False`` the current row is left out (null for a group's first row
    under ``max``, 0 under ``sum``).  ``order`` should be a total order within a group.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    group = list(group)
    chunks = _chunked(df.withColumn("_v", value), group, order)
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(_PID, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = chunks.withColumn("_local", agg("_v").over(w))
    totals = local.groupBy(_PID, *group).agg(agg("_v").alias("_total"))
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumn("_carry", agg("_total").over(earlier)).drop("_total")
    joined = local.join(carry, [_PID, *group])
    if how == "sum":
        combined = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        combined = F.greatest(F.col("_carry"), F.col("_local"))
    return joined.withColumn(name, combined).drop(_PID, "_v", "_local", "_carry")


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "n") -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order`` (like ``row_number``)."""
    out = running_within(df, group, order, F.lit(1).cast("long"), name, "sum", True)
    return out.withColumn(name, F.col(name).cast("long"))


def previous_value(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], value: str, name: str
) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same group in ``order`` (null for the first)."""
    group = list(group)
    chunks = _chunked(df, group, order)
    w = Window.partitionBy(_PID, *group).orderBy(*order)
    local = chunks.withColumn("_lagged", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
    lasts = local.groupBy(_PID, *group).agg(F.max_by(F.col(value), F.col("_rn")).alias("_last"))
    before = Window.partitionBy(*group).orderBy(_PID)
    carry = lasts.withColumn("_carry", F.lag("_last").over(before)).drop("_last")
    joined = local.join(carry, [_PID, *group])
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lagged"))
    return joined.withColumn(name, prev).drop(_PID, "_lagged", "_rn", "_carry")


def max_before(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` over all rows strictly earlier in a global ``order``."""
    return running_within(df, [], order, F.col(value), name, "max", inclusive=False)


def counted_with_next(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    counts: Column,
    number: str,
    value: str,
    following: str,
    previous: tuple[str, str] | None = None,
) -> DataFrame:
    """Add ``number``, the running sum of ``counts`` within each group in ``order``
    (current row included), and ``following``, ``value`` of the next row of the same
    group (null for the last row).  With ``previous=(column, name)`` also add ``name``,
    ``column`` of the previous row of the same group (null for the first row).

    All come from one range-partitioned table: each chunk reports its row count, its sum of
    ``counts``, its first ``value`` and its last ``column``; a chunk's rows then add the
    sums of earlier chunks, its last row takes the first ``value`` of the next chunk and
    its first row the last ``column`` of the chunk before.
    """
    group = list(group)
    chunks = _chunked(df.withColumn("_c", counts), group, order)
    w = Window.partitionBy(_PID, *group).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (
        chunks.withColumn("_rn", F.row_number().over(w))
        .withColumn("_lead", F.lead(value).over(w))
        .withColumn("_local", F.sum("_c").over(running))
    )
    edges = [
        F.count(F.lit(1)).alias("_n"),
        F.sum("_c").alias("_total"),
        F.min_by(F.col(value), F.col("_rn")).alias("_first"),
    ]
    if previous is not None:
        local = local.withColumn("_lag", F.lag(previous[0]).over(w))
        edges.append(F.max_by(F.col(previous[0]), F.col("_rn")).alias("_last"))
    per_chunk = local.groupBy(_PID, *group).agg(*edges)
    by_chunk = Window.partitionBy(*group).orderBy(_PID)
    carried = [
        F.sum("_total").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
        F.lead("_first").over(by_chunk).alias("_next_first"),
    ]
    if previous is not None:
        carried.append(F.lag("_last").over(by_chunk).alias("_prev_last"))
    carry = per_chunk.select(_PID, *group, "_n", *carried)
    joined = local.join(carry, [_PID, *group])
    nxt = F.when(F.col("_rn") == F.col("_n"), F.col("_next_first")).otherwise(F.col("_lead"))
    total = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    out = joined.withColumn(number, total.cast("long")).withColumn(following, nxt)
    if previous is not None:
        prev = F.when(F.col("_rn") == 1, F.col("_prev_last")).otherwise(F.col("_lag"))
        out = out.withColumn(previous[1], prev).drop("_lag", "_prev_last")
    return out.drop(_PID, "_c", "_rn", "_lead", "_local", "_n", "_carry", "_next_first")
