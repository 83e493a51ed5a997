"""Joins rows whose time intervals overlap, without comparing every pair.

Two intervals overlap when one of them starts within the other.  So each interval is filed twice:
whole, under the few blocks of growing size that it is made of (an hour, two hours, four, and so
on), and by its start, under every block that holds it.  A start and an interval meet in at most one
block, so every overlap is found once, and a long interval costs a few dozen rows, not one per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOUR = 3_600_000_000
#: Sizes of blocks: powers of two from one hour to about 120 years.  Times beyond count as its ends.
_LEVELS = 20
_ALWAYS = 1 << 62


def _hour(micros: Column) -> Column:
    return F.least(F.greatest(F.floor(micros / _HOUR), F.lit(0)), F.lit((1 << _LEVELS) - 1)).cast("long")


def _block(level: Column, number: Column) -> Column:
    return F.struct(level.alias("level"), number.alias("number"))


def _around(start: Column) -> Column:
    """The block of every size that holds a moment."""
    levels = F.sequence(F.lit(0), F.lit(_LEVELS))
    return F.transform(levels, lambda k: _block(k, F.floor(_hour(start) / F.pow(F.lit(2), k)).cast("long")))


def _made_of(start: Column, end: Column) -> Column:
    """The largest blocks that an interval's hours are made of: at most two of each size."""

    def of_size(k: Column) -> Column:
        size = F.pow(F.lit(2), k)
        low, high = F.ceil(_hour(start) / size).cast("long"), F.floor((_hour(end - 1) + 1) / size).cast("long")
        first, last = F.when(low % 2 == 1, _block(k, low)), F.when(high % 2 == 1, _block(k, high - 1))
        return F.when(low < high, F.array(first, last))

    found = F.flatten(F.filter(F.transform(F.sequence(F.lit(0), F.lit(_LEVELS)), of_size), lambda x: x.isNotNull()))
    return F.filter(found, lambda x: x.isNotNull())


def overlapping(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose intervals have some time in common.

    Each side has the timestamps ``start`` (null: always before) and ``end`` (not included; null:
    no end).  The result has ``keys``, each side's other columns in the structs ``left`` and
    ``right``, and ``start`` and ``end`` of the common time, null again where it is unbounded.
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        others = [c for c in rows.columns if c not in (*keys, "start", "end")]
        begin, end = F.coalesce(F.unix_micros("start"), F.lit(-_ALWAYS)), F.coalesce(F.unix_micros("end"), F.lit(_ALWAYS))
        return rows.select(*keys, F.struct(*others).alias(name), begin.alias(f"{name}_start"), end.alias(f"{name}_end")).where(
            F.col(f"{name}_start") < F.col(f"{name}_end")
        )

    def met(starting: DataFrame, a: str, lasting: DataFrame, b: str) -> DataFrame:
        starts = starting.withColumn("block", F.explode(_around(F.col(f"{a}_start"))))
        spans = lasting.withColumn("block", F.explode(_made_of(F.col(f"{b}_start"), F.col(f"{b}_end"))))
        return starts.join(spans, [*keys, "block"]).where(F.col(f"{a}_start") < F.col(f"{b}_end"))

    one, two = side(left, "left"), side(right, "right")
    # Intervals that start together are met on the first way only.
    pairs = met(one, "left", two, "right").where("left_start >= right_start").unionByName(
        met(two, "right", one, "left").where("right_start > left_start")
    )
    start, end = F.greatest("left_start", "right_start"), F.least("left_end", "right_end")
    return pairs.select(
        *keys, "left", "right",
        F.when(start > -_ALWAYS, F.timestamp_micros(start)).alias("start"),
        F.when(end < _ALWAYS, F.timestamp_micros(end)).alias("end"),
    )
