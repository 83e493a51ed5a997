"""Schemas of the article corpus, the feed, queries and results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BLOCK_FIELDS = (
    "content", "subtype", "type", "mime", "fullcaption", "imageURL", "imageHeight",
    "imageWidth", "blurb", "role", "name", "bio", "kicker",
)

CONTENT_BLOCK = StructType([StructField(name, StringType(), True) for name in BLOCK_FIELDS])

ARTICLE = StructType(
    [
        StructField("id", StringType(), True),
        StructField("article_url", StringType(), True),
        StructField("title", StringType(), True),
        StructField("author", StringType(), True),
        StructField("published_date", LongType(), True),
        StructField("contents", ArrayType(CONTENT_BLOCK, True), True),
        StructField("type", StringType(), True),
        StructField("source", StringType(), True),
    ]
)

ARTICLE_COLUMNS = [f.name for f in ARTICLE.fields]


def with_block_values(articles: DataFrame) -> DataFrame:
    """Articles with each content block as the plain list of its values; a null block stays null."""
    values = F.transform("contents", lambda b: F.when(b.isNotNull(), F.array(*[b[name] for name in BLOCK_FIELDS])))
    return articles.withColumn("contents", values)


RESULT = StructType(
    [
        StructField("query_id", LongType(), True),
        StructField("query", StringType(), True),
        StructField("rank", IntegerType(), True),
        StructField("doc_id", StringType(), True),
        StructField("score", DoubleType(), True),
        StructField("title", StringType(), True),
    ]
)
