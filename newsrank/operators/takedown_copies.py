"""Copies of taken-down articles that readers could still open under another id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.operators.analysis import paragraphs_column
from newsrank.operators.intervals import overlapping
from newsrank.operators.sequences import running_within
from newsrank.operators.versions import version_history


def copies_of_takedowns(articles: DataFrame, feed: DataFrame) -> DataFrame:
    """feed_offset, id, copy_id, copy_version, live_from, live_to for each version of another article
    that had the text of a taken-down one while that was down.

    The text taken down is that of the id's last version that wasn't a take-down; texts are equal
    if all their paragraphs are.  Texts without any non-empty paragraph have no copies.
    """
    text = paragraphs_column(None)
    # Two texts are compared by a digest, so whole articles aren't shuffled.
    digest = F.when(F.exists(text, lambda p: F.coalesce(p != "", F.lit(False))), F.sha2(F.to_json(text), 256))
    versions = version_history(articles, feed, keep=[digest.alias("text")]).select(
        "id", "version", "feed_offset", "is_deleted", F.col("valid_from").alias("start"), F.col("valid_to").alias("end"), "text",
    )
    shown = F.when(~F.col("is_deleted"), F.struct("version", "text"))
    known = running_within(versions, ["id"], [F.col("version").asc()], shown, "shown", "max")
    down = known.where("is_deleted").select("feed_offset", "id", "start", "end", F.col("shown.text").alias("text"))
    live = known.where("not is_deleted").select(F.col("id").alias("copy_id"), F.col("version").alias("copy_version"), "start", "end", "text")
    pairs = overlapping(down.where("text is not null"), live.where("text is not null"), ["text"])
    return pairs.where("left.id != right.copy_id").select(
        "left.feed_offset", "left.id", "right.copy_id", "right.copy_version",
        F.col("start").alias("live_from"), F.col("end").alias("live_to"),
    )
