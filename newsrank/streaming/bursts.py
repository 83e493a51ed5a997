"""Reports of editing bursts while the feed streams in, corrected when late messages change them.

A burst is over once the stream has seen an event later than its end plus the gap.  What is known
so far is kept per batch: the offsets that were new, the bursts of every key that the batch touched
(as start, end and number of messages, which is all that a late message needs to join or merge them),
and the reports that followed.  Each batch compares the bursts that are over with those reported
before; the difference is its part of the log.

All this is written as one table per batch, so it counts either whole or not at all: a batch that is
run again after a stop finds its own result and repeats no report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.operators.sequences import running_within
from newsrank.session import materialize
from newsrank.streaming.feed import BURST_GAP_SECONDS, read_epochs, run_stream, write_epoch

BURST = ["article_key", "burst_start", "burst_end", "n_messages"]
_STORED = "article_key string, burst_start timestamp, burst_end timestamp, n_messages bigint, feed_offset bigint, change int, part string"


def merge_bursts(parts: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Bursts from smaller ones of the same key that lie at most the gap apart, overlap or touch."""
    order = [F.col("burst_start").asc(), F.col("burst_end").asc()]
    ended = running_within(parts, ["article_key"], order, F.col("burst_end"), "_before", "max", inclusive=False)
    quiet = F.unix_micros("burst_start") - F.unix_micros("_before") > gap_seconds * 1_000_000
    begun = ended.withColumn("_begin", F.when(F.col("_before").isNull() | quiet, F.col("burst_start")))
    labelled = running_within(begun, ["article_key"], order, F.col("_begin"), "_first", "max")
    return labelled.groupBy("article_key", "_first").agg(
        F.max("burst_end").alias("burst_end"), F.sum("n_messages").alias("n_messages")
    ).withColumnRenamed("_first", "burst_start").select(*BURST)


def _current(stored: DataFrame) -> DataFrame:
    """The bursts of each key as of the last batch that touched it."""
    bursts = stored.where("part = 'burst'")
    last = bursts.groupBy(F.col("article_key").alias("key")).agg(F.max("epoch").alias("last"))
    return bursts.join(last, (F.col("article_key") == F.col("key")) & (F.col("epoch") == F.col("last"))).select(*BURST)


def _reported(stored: DataFrame) -> DataFrame:
    """Reports that have not been taken back."""
    return stored.where("part = 'report'").groupBy(*BURST).agg(F.sum("change").alias("n")).where("n > 0").select(*BURST)


def _changes(over: DataFrame, reported: DataFrame) -> DataFrame:
    """Reports to add (change 1) and to take back (-1), so that exactly the bursts in ``over`` are reported."""
    both = over.withColumn("change", F.lit(1)).unionByName(reported.withColumn("change", F.lit(-1)))
    return both.groupBy(*BURST).agg(F.sum("change").cast("int").alias("change")).where("change != 0")


def burst_changes(stream: DataFrame, work: str, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """The log of reports over the whole stream: article_key, burst_start, burst_end, n_messages and
    change, 1 for a report and -1 for taking an earlier one back.

    Bursts that are still open when the stream ends are reported at the end of the returned log.
    """
    spark, out = stream.sparkSession, f"{work}/bursts"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        def parts() -> DataFrame:
            before = read_epochs(spark, out, _STORED).where(F.col("epoch") < epoch_id)
            seen = before.where("part = 'offset'").select("feed_offset")
            keyed = batch.where("article_key is not null").select("article_key", "feed_offset", "event_time")
            new = materialize(keyed.dropDuplicates(["feed_offset"]).join(seen, "feed_offset", "left_anti"), "new-messages")
            points = new.groupBy("article_key", F.col("event_time").alias("burst_start")).agg(F.count(F.lit(1)).alias("n_messages"))
            known, touched = _current(before), new.select("article_key").distinct()
            joined = known.join(touched, "article_key", "left_semi").unionByName(points.withColumn("burst_end", F.col("burst_start")))
            merged = materialize(merge_bursts(joined, gap_seconds), "merged-bursts")
            every = known.join(touched, "article_key", "left_anti").unionByName(merged)
            clock = every.agg(F.max("burst_end")).first()[0]
            over = every.where(F.unix_micros("burst_end") + gap_seconds * 1_000_000 < F.unix_micros(F.lit(clock)))
            return (
                merged.withColumn("part", F.lit("burst"))
                .unionByName(new.select("feed_offset", F.lit("offset").alias("part")), allowMissingColumns=True)
                .unionByName(_changes(over, _reported(before)).withColumn("part", F.lit("report")), allowMissingColumns=True)
            )

        write_epoch(spark, out, epoch_id, parts)

    run_stream(stream.writeStream.foreachBatch(handle), f"{work}/checkpoint")
    stored = read_epochs(spark, out, _STORED)
    log = stored.where("part = 'report'").select(*BURST, "change")
    return log.unionByName(_changes(_current(stored), _reported(stored)))
