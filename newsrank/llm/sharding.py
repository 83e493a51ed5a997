"""Range-partitions records into shards of nearly equal size.

Keys are sampled with a chance that follows record size, and quantiles of the sample cut the
key range into many more ranges than shards.  The ranges are then measured exactly; one that
holds far more than its share (a frequent key, an unlucky sample) is subdivided by a hash of the
row's place, whatever its keys.  With the sizes before each range known, every record's place in
the order of all bytes follows from a running sum inside its range, and the shard from that
place.  Shards therefore differ by about one record, and no task handles more than a few shares.

Null texts have no bytes but still count as records of size 1; null keys form the first range;
rows that repeat a key may be split between shards.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank.session import materialize

#: Ranges per shard, and sampled keys per range.
RANGES, SAMPLED = 16, 100


def _splitters(rows: DataFrame, key: str, size: str, total: int, ranges: int) -> list:
    """Keys that cut the records into ranges of about equal size, from a size-weighted sample."""
    chance = F.col(size) * F.lit(min(1.0, ranges * SAMPLED / total))
    sample = rows.where(F.col(key).isNotNull() & (F.rand(7) < chance)).select(F.col(key).alias("k"))
    keys = sample.agg(F.array_sort(F.collect_list("k")).alias("keys"))
    places = F.sequence(F.lit(1), F.lit(ranges - 1))
    chosen = F.transform(places, lambda i: F.get("keys", F.floor(i * F.size("keys") / ranges).cast("int")))
    return keys.select(F.array_distinct(F.array_compact(chosen))).first()[0]


def shard(docs: DataFrame, shards: int, key: str, size: Column, carry: dict[str, Column]) -> DataFrame:
    """The columns ``carry``, ``size``, each record's ``shard`` and its ``slot`` there, from 0."""
    rows = materialize(
        docs.select(
            F.struct(*[c.alias(n) for n, c in carry.items()]).alias("row"),
            F.col(key).alias("key"),
            size.cast("long").alias("size"),
            F.monotonically_increasing_id().alias("n"),
        ),
        "shard-rows",
    )
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES
    splitters = F.array(*map(F.lit, _splitters(rows, "key", "size", total, ranges)))
    ranged = rows.withColumn(
        "range", F.when(F.col("key").isNull(), -1).otherwise(F.size(F.filter(splitters, lambda s: s <= F.col("key"))))
    )
    # At most one row per range comes here, and as many more as their shares are exceeded.
    measured = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    parts = measured.select(
        F.col("range").alias("r"), F.ceil(F.col("bytes") / F.lit(2.0 * total / ranges)).cast("int").alias("parts")
    )
    divided = materialize(
        ranged.join(F.broadcast(parts), F.col("range") == F.col("r")).select(
            "row", "key", "size", "n", "range", F.pmod(F.xxhash64("n"), F.col("parts")).alias("part")
        ),
        "shard-ranges",
    )
    order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = divided.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).select(
        F.col("range").alias("r"),
        F.col("part").alias("p"),
        F.coalesce(F.sum("bytes").over(order), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(order), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range", "part").orderBy("key", "n").rowsBetween(Window.unboundedPreceding, -1)
    numbered = divided.select(
        "*",
        F.coalesce(F.sum("size").over(inside), F.lit(0)).alias("bytes_inside"),
        F.count(F.lit(1)).over(inside).alias("rows_inside"),
    ).join(F.broadcast(before), (F.col("range") == F.col("r")) & (F.col("part") == F.col("p")))
    # A record belongs where its middle lies.
    middle = F.col("bytes_before") + F.col("bytes_inside") + F.col("size") / 2
    placed = materialize(
        numbered.select(
            "row",
            "size",
            F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("rows_inside")).alias("place"),
        ),
        "shard-places",
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first")).withColumnRenamed("shard", "s")
    return placed.join(F.broadcast(firsts), F.col("shard") == F.col("s")).select(
        "row.*", "size", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def sharding_report(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Each document's size, checksum, shard by equal bytes, and slot in its shard."""
    text = F.coalesce("text", F.lit(""))
    carry = {"doc_id": F.col("doc_id"), "text_crc32": F.crc32(text.cast("binary"))}
    placed = shard(docs, shards, "doc_id", F.octet_length(text) + 1, carry)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
