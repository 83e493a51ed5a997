"""The raw article feed: redelivered copies, decoding and message kinds.

A feed message carries an article as a JSON object (``payload``), or a null payload
for a take-down.  A payload is valid when it is one JSON object whose values fit the
article schema; Spark's JSON reader decodes it, which rules out
truncated text, HTML error pages, wrongly typed fields (a quoted ``published_date``,
``contents`` that is not a list, a number as ``title``) and other non-objects.  Messages that share a
``feed_offset`` are redelivered copies of one message.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, VariantType

from newsrank.schemas import ARTICLE, ARTICLE_COLUMNS, BLOCK_FIELDS

FEED_COLUMNS = ("feed_offset", "article_key", "payload", "event_time", "received_at")
_CORRUPT = "_corrupt_record"
_WRAPPED = StructType([StructField("article", ARTICLE), StructField(_CORRUPT, StringType())])
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}


_TEXT_FIELDS = [f.name for f in ARTICLE.fields if isinstance(f.dataType, StringType)]
_LOOSE_BLOCK = StructType([StructField(name, VariantType()) for name in BLOCK_FIELDS])
_LOOSE = StructType([StructField(name, VariantType()) for name in _TEXT_FIELDS] + [StructField("contents", ArrayType(_LOOSE_BLOCK))])
# A text field's key followed by something other than a string or null, or a key that may hide
# behind escaped letters.  Quotes inside a JSON string are escaped, so only keys can match.
_MAYBE_NOT_TEXT = (
    r'"(?:' + "|".join(sorted({*_TEXT_FIELDS, *BLOCK_FIELDS})) + r')"\s*:\s*(?!["\sn])' + r"|\\u00[4-7][0-9a-fA-F]"
)


def text_fields_hold_text(payload: Column, numbers_in_blocks: bool = False) -> Column:
    """No text field of the article or its blocks holds a number, a boolean, a list or an object;
    with ``numbers_in_blocks`` a block's may hold a number.

    The reader turns such values into text, so payloads that may hold one are decoded once
    more with their types kept.
    """
    loose = F.from_json(payload, _LOOSE)

    def is_text(value: Column, also: str = "") -> Column:
        return F.coalesce(F.schema_of_variant(value).rlike(f"^(STRING|VOID{also})"), F.lit(True))

    also = "|BIGINT|DECIMAL|DOUBLE" if numbers_in_blocks else ""
    own = [is_text(loose[name]) for name in _TEXT_FIELDS]
    blocks = F.forall(loose["contents"], lambda b: reduce(and_, [is_text(b[name], also) for name in BLOCK_FIELDS]))
    checked = reduce(and_, own) & F.coalesce(blocks, F.lit(True))
    return F.when(payload.rlike(_MAYBE_NOT_TEXT), checked).otherwise(F.lit(True))


def with_article(rows: DataFrame, payload: str = "payload", numbers_in_blocks: bool = False) -> DataFrame:
    """``rows`` with ``article``: the payload decoded, or null unless it is one JSON object that
    fits the article schema.

    The reader stops behind the first value, so text after it would go unseen.  The payload is
    therefore read twice, as the field of an object and as the item of a list.  They end with
    different brackets, so no payload can close both early.
    """
    text = F.col(payload)
    wrapped = F.from_json(F.concat(F.lit('{"article":'), text, F.lit("}")), _WRAPPED, _OPTIONS)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    decoded = F.col("_decoded")
    fits = decoded[_CORRUPT].isNull() & decoded["article"].isNotNull()
    article = F.when(fits, F.when(alone, F.when(text_fields_hold_text(text, numbers_in_blocks), decoded["article"])))
    return rows.withColumn("_decoded", wrapped).withColumn("article", article).drop("_decoded")


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per feed_offset with its columns and ``n_copies``.

    Copies are identical, so any one serves; the grouped aggregate is partial before
    the shuffle, so an offset redelivered many times costs one row per map task.
    """
    others = [c for c in FEED_COLUMNS if c != "feed_offset"]
    return feed.groupBy("feed_offset").agg(
        *[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("n_copies")
    ).select(*FEED_COLUMNS, "n_copies")


def classify_feed(messages: DataFrame) -> DataFrame:
    """Messages plus ``article`` (decoded struct, null unless valid) and ``kind``."""
    kind = F.when(F.col("payload").isNull(), "takedown").when(F.col("article").isNotNull(), "upsert").otherwise("invalid")
    return with_article(messages).withColumn("kind", kind)


def ingest_feed(feed: DataFrame) -> DataFrame:
    """Valid upsert messages, one per feed_offset, with the decoded article columns."""
    classified = classify_feed(dedupe_feed(feed)).where(F.col("kind") == "upsert")
    return classified.select(
        "feed_offset", "article_key", "event_time", "received_at",
        *[F.col(f"article.{c}").alias(c) for c in ARTICLE_COLUMNS],
    )


def quarantine_feed(feed: DataFrame) -> DataFrame:
    """feed_offset, article_key, payload, received_at of non-null payloads that do not decode."""
    invalid = classify_feed(feed.select(*FEED_COLUMNS)).where(F.col("kind") == "invalid")
    # Few messages are left here, so only their payloads cross the shuffle.
    return invalid.select("feed_offset", "article_key", "payload", "received_at").dropDuplicates(["feed_offset"])


def feed_kinds(feed: DataFrame) -> DataFrame:
    """feed_offset, article_key, kind, payload_id: one narrow row per message.

    Payloads are decoded where they are read; only the narrow rows are shuffled.
    """
    rows = classify_feed(feed.select(*FEED_COLUMNS)).select(
        "feed_offset", "article_key", "kind", F.col("article.id").alias("payload_id")
    )
    return rows.groupBy("feed_offset").agg(*[F.any_value(c).alias(c) for c in ("article_key", "kind", "payload_id")])


def takedowns(feed: DataFrame) -> DataFrame:
    """Take-down messages with a key, one per feed_offset."""
    return dedupe_feed(feed).where(F.col("payload").isNull() & F.col("article_key").isNotNull()).select(
        "feed_offset", "article_key", "event_time", "received_at"
    )
