"""Corpus, feed and query profiles: grouped counts that explain what reaches the index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank.sources.feed import feed_kinds

VALIDATION_RULES = ("null_title", "empty_title", "null_contents", "no_paragraphs", "null_block", "missing_date", "duplicate_id")


def publication_month(published_date: Column | str = "published_date") -> Column:
    """First day of the UTC month of an epoch-millisecond date; null for null or 0."""
    ms = F.col(published_date) if isinstance(published_date, str) else published_date
    # Day arithmetic on the epoch keeps the month in UTC whatever the session time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ms / F.lit(86_400_000)).cast("int"))
    return F.when(ms.isNull() | (ms == 0), F.lit(None).cast("date")).otherwise(F.trunc(day, "month"))


def validate_articles(articles: DataFrame) -> DataFrame:
    """id, rule for every rule an article row breaks (repeated rows give repeated findings)."""
    def is_para(b: Column) -> Column:
        return F.lower(b["subtype"]) == F.lit("paragraph")

    checks = {
        "null_title": F.col("title").isNull(),
        "empty_title": F.col("title").isNotNull() & (F.regexp_replace("title", r"^\s+|\s+$", "") == F.lit("")),
        "null_contents": F.col("contents").isNull(),
        "no_paragraphs": F.col("contents").isNotNull() & ~F.exists("contents", lambda b: F.coalesce(is_para(b), F.lit(False))),
        "null_block": F.coalesce(F.exists("contents", lambda b: b.isNull()), F.lit(False)),
        "missing_date": F.col("published_date").isNull() | (F.col("published_date") == 0),
    }
    found = F.filter(
        F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks.items()]), lambda r: r.isNotNull()
    )
    own = articles.select("id", F.explode(found).alias("rule"))
    # Each row of a repeated id gets the finding; only ids are shuffled for it.
    repeated = articles.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    again = articles.select("id").join(repeated, "id", "left_semi").withColumn("rule", F.lit("duplicate_id"))
    return own.unionByName(again)


def content_block_profile(articles: DataFrame) -> DataFrame:
    """Blocks grouped by (type, subtype), plus one row for null elements."""
    blocks = articles.select("id", F.explode("contents").alias("b"))
    shaped = blocks.select(
        "id",
        F.col("b.type").alias("block_type"),
        F.col("b.subtype").alias("subtype"),
        F.col("b").isNull().alias("is_null_block"),
        F.col("b.content").alias("content"),
    )
    return shaped.groupBy("block_type", "subtype", "is_null_block").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.countDistinct("id").alias("n_articles"),
        F.sum(F.when(~F.col("is_null_block") & F.col("content").isNull(), 1).otherwise(0)).cast("long").alias("n_null_content"),
        F.avg(F.length("content").cast("double")).alias("avg_content_length"),
    )


def articles_per_month(corpus: DataFrame) -> DataFrame:
    """month, type, n_articles, n_titled, n_authors over one row per article id."""
    return corpus.groupBy(publication_month().alias("month"), "type").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count("title").alias("n_titled"),
        F.countDistinct("author").alias("n_authors"),
    )


def articles_per_author(corpus: DataFrame) -> DataFrame:
    """author, n_articles, n_solo, first_published, last_published, splitting joint bylines."""
    names = F.filter(
        F.transform(F.split(F.col("author"), ";"), lambda p: F.regexp_replace(p, r"^\s+|\s+$", "")),
        lambda p: p != F.lit(""),
    )
    credited = corpus.where(F.col("author").isNotNull()).select(
        "id", "published_date", names.alias("names")
    ).select("id", "published_date", F.size(F.array_distinct("names")).alias("n_names"), F.explode(F.array_distinct("names")).alias("author"))
    dated = F.when(F.col("published_date") != 0, F.col("published_date"))
    return credited.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count(F.when(F.col("n_names") == 1, 1)).alias("n_solo"),
        F.min(dated).alias("first_published"),
        F.max(dated).alias("last_published"),
    )


def doc_length_histogram(docs: DataFrame, width: int = 50) -> DataFrame:
    """bucket_start, n_docs, cum_share of analyzed document lengths in buckets of ``width``."""
    buckets = docs.groupBy((F.floor(F.col("doc_length") / width) * width).cast("long").alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("n_docs")
    )
    # One row per non-empty bucket: bounded by the longest document, so a global
    # running sum over it is cheap.
    w = Window.orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy()
    return buckets.select(
        "bucket_start", "n_docs", (F.sum("n_docs").over(w) / F.sum("n_docs").over(total)).alias("cum_share")
    )


def feed_key_mismatches(feed: DataFrame) -> DataFrame:
    """feed_offset, article_key, payload_id, problem for upserts whose key is missing or differs."""
    upserts = feed_kinds(feed).where(F.col("kind") == "upsert")
    differs = F.col("article_key").isNull() | ~F.col("article_key").eqNullSafe(F.col("payload_id"))
    problem = (
        F.when(F.col("article_key").isNull(), F.lit("null_key"))
        .when(F.lower("article_key") == F.lower("payload_id"), F.lit("case_only"))
        .otherwise(F.lit("different"))
    )
    return upserts.where(differs).select("feed_offset", "article_key", "payload_id", problem.alias("problem"))


def feed_hot_keys(feed: DataFrame, k: int = 20) -> DataFrame:
    """rank, article_key, n_messages, share, n_upserts, n_takedowns, n_invalid for the top ``k`` keys."""
    kinds = feed_kinds(feed)
    total = feed.select("feed_offset").distinct().count()
    per_key = kinds.where(F.col("article_key").isNotNull()).groupBy("article_key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.when(F.col("kind") == "upsert", 1).otherwise(0)).cast("long").alias("n_upserts"),
        F.sum(F.when(F.col("kind") == "takedown", 1).otherwise(0)).cast("long").alias("n_takedowns"),
        F.sum(F.when(F.col("kind") == "invalid", 1).otherwise(0)).cast("long").alias("n_invalid"),
    )
    w = Window.orderBy(F.col("n_messages").desc(), F.col("article_key").asc())
    # The window limit keeps only k rows per partition before the single final sort.
    top = per_key.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.select(
        "rank", "article_key", "n_messages", (F.col("n_messages") / F.lit(float(max(total, 1)))).alias("share"),
        "n_upserts", "n_takedowns", "n_invalid",
    )
