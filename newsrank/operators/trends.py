"""Terms that the newsroom uses more often than in the weeks before.

A report is one article id on one day, so an article revised all day counts once.  Each
message adds its distinct terms and one marker to its report; counting reports per day and
term then gives every term's number of reports, and by the marker that of all reports.
Earlier days are summed over calendar ranges, so days without messages need no rows.  A
term has one row a day at most, which bounds every window, however common the term is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrank.operators.analysis import Analyzer, document_text, paragraphs_column
from newsrank.session import materialize
from newsrank.sources.feed import FEED_COLUMNS, classify_feed

BASE_DAYS = 28
_ANY = ""  # stands for the whole report; no analyzed term is empty
_DAY_MICROS = 86_400_000_000


def feed_reports(feed: DataFrame, analyzer: Analyzer) -> DataFrame:
    """day (days since 1970 in UTC), id and terms of every valid message with an id and a title.

    Redelivered copies add nothing to a report, so the feed needs no de-duplication here.
    """
    articles = classify_feed(feed.select(*FEED_COLUMNS)).where(
        (F.col("kind") == "upsert") & F.col("article.id").isNotNull() & F.col("article.title").isNotNull()
    )
    text = document_text(paragraphs_column(contents="article.contents"), "article.title")
    day = F.floor(F.unix_micros("event_time") / F.lit(_DAY_MICROS)).cast("int")
    return articles.select(day.alias("day"), "article.id", analyzer.terms(text).alias("terms"))


def trending_terms(reports: DataFrame, base_days: int = BASE_DAYS) -> DataFrame:
    """Each day's terms with their share of its reports, and how that compares to ``base_days`` before.

    ``reports`` holds day, id and terms.  Shares of a time without reports are null, and so
    is the lift over a share that is null or 0.
    """
    held = reports.select("day", "id", F.explode(F.array_append(F.array_distinct("terms"), F.lit(_ANY))).alias("term"))
    before = Window.partitionBy("term").orderBy("day").rangeBetween(-base_days, -1)
    daily = materialize(
        held.distinct().groupBy("day", "term").agg(F.count(F.lit(1)).alias("n_reports")).select(
            "day", "term", "n_reports", F.sum("n_reports").over(before).alias("base_reports")
        ),
        "daily_terms",
    )
    totals = daily.where(F.col("term") == _ANY).select(
        "day", F.col("n_reports").alias("n_day"), F.col("base_reports").alias("n_base")
    )
    base = F.coalesce("base_reports", F.lit(0).cast("long"))
    rated = daily.where(F.col("term") != _ANY).join(totals, "day").select(
        F.date_from_unix_date("day").alias("day"), "term", "n_reports", (F.col("n_reports") / F.col("n_day")).alias("rate"),
        base.alias("base_reports"), F.try_divide(base, F.col("n_base")).alias("base_rate"),
    )
    return rated.withColumn("lift", F.try_divide("rate", "base_rate"))
