"""Article and query sources: JSON lines of articles, text lines of queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from newsrank.sources.feed import with_article

_MODES = ("FAILFAST", "PERMISSIVE", "DROPMALFORMED")


def read_articles(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Articles stored one JSON object per line, decoded into the article schema.

    A line is an article under the same rule as a payload of the feed: exactly one JSON object
    whose fields have the right types; unknown keys are ignored.  Numbers in content blocks, as which
    some corpora store dates and image sizes, are kept as text.  ``FAILFAST`` (the default)
    stops at the first other line, ``PERMISSIVE`` keeps such lines as rows of nulls, and
    ``DROPMALFORMED`` leaves them out.
    """
    if mode not in _MODES:
        raise ValueError(f"mode must be one of {_MODES}")
    lines = with_article(spark.read.option("lineSep", "\n").text(path), "value", numbers_in_blocks=True)
    found = F.col("article").isNotNull()
    if mode == "FAILFAST":
        message = F.concat(F.lit("line is not one JSON article: "), F.substring("value", 1, 200))
        lines = lines.where(F.when(found, True).otherwise(F.raise_error(message).cast("boolean")))
    elif mode == "DROPMALFORMED":
        lines = lines.where(found)
    return lines.select("article.*")


_QUERY_LINES = StructType([StructField("query", StringType(), True)])


def read_queries(spark: SparkSession, path: str) -> DataFrame:
    """Queries stored one per line of text, kept exactly as written (no trimming)."""
    return spark.read.schema(_QUERY_LINES).option("lineSep", "\n").text(path)
