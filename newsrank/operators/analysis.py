"""Article and query analysis: paragraphs, corpus rows, terms and lengths.

A document is an article's first ``n`` paragraph blocks followed by its title.  Its
terms are the analyzer's tokens minus stopwords, each replaced by its Porter stem, in
text order with repeats; its length is the number of terms.  Queries go through the
same analyzer, so a query term and a document term match exactly when they are equal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.functions.stemming import stem_list, stem_token
from newsrank.functions.text import remove_stopwords, stopword_list, tokenize

DEFAULT_PARAGRAPHS = 5


@dataclass(frozen=True)
class Analyzer:
    """Tokenizer, stopword list and stemmer shared by documents and queries."""

    stopwords: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, stopwords: DataFrame, column: str = "word") -> "Analyzer":
        return cls(tuple(stopword_list(stopwords, column)))

    def tokens(self, text: Column | str) -> Column:
        return tokenize(text)

    def unstemmed(self, text: Column | str) -> Column:
        return remove_stopwords(tokenize(text), list(self.stopwords))

    def terms(self, text: Column | str) -> Column:
        return stem_list(self.unstemmed(text))


def filter_titled(articles: DataFrame) -> DataFrame:
    """Articles whose title is not null; an empty title stays."""
    return articles.where(F.col("title").isNotNull())


def paragraphs_column(n: int | None = DEFAULT_PARAGRAPHS, contents: str = "contents") -> Column:
    """Contents of the first ``n`` paragraph blocks (subtype ``paragraph``, any case).

    Null blocks and null subtypes are skipped; the cut comes after the filter, so a null
    or empty paragraph still takes a slot.  ``n=None`` keeps every paragraph.  Only the
    ``subtype`` and ``content`` fields are read, so Parquet scans prune the others.
    """
    pairs = F.zip_with(
        F.col(f"{contents}.subtype"),
        F.col(f"{contents}.content"),
        lambda s, c: F.struct(s.alias("s"), c.alias("c")),
    )
    paras = F.filter(pairs, lambda p: F.lower(p["s"]) == F.lit("paragraph"))
    if n is not None:
        paras = F.slice(paras, 1, int(n))
    return F.coalesce(F.transform(paras, lambda p: p["c"]), F.array().cast("array<string>"))


def select_paragraphs(articles: DataFrame, n: int | None = DEFAULT_PARAGRAPHS) -> DataFrame:
    """One row per article row: id, title and its first ``n`` paragraph texts."""
    return articles.select("id", "title", paragraphs_column(n).alias("paragraphs"))


def latest_per_id(rows: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key``: the latest ``published_date`` (null oldest), then the greatest title.

    The choice is one grouped ``max`` over a struct that leads with the ordering
    columns, so it is partially aggregated before the shuffle and a hot id collapses on
    the map side.  Remaining columns break exact ties deterministically.
    """
    rest = [c for c in rows.columns if c not in (key, "published_date", "title")]
    best = F.max(F.struct("published_date", "title", *rest)).alias("_best")
    return rows.groupBy(key).agg(best).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in ("published_date", "title", *rest)]
    ).select(*rows.columns)


def dedupe_articles(articles: DataFrame) -> DataFrame:
    """The stored corpus with one row per article id, titled or not."""
    return latest_per_id(articles)


def corpus_articles(articles: DataFrame, n: int | None = DEFAULT_PARAGRAPHS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Searchable corpus rows: titled articles, one per id, with their paragraphs."""
    titled = filter_titled(articles).select(
        "id", "published_date", "title", paragraphs_column(n).alias("paragraphs"), *extra
    )
    return latest_per_id(titled)


def document_text(paragraphs: Column | str = "paragraphs", title: Column | str = "title") -> Column:
    """Paragraphs joined by spaces, then a space and the title (nulls contribute no text)."""
    return F.concat_ws(" ", F.col(paragraphs) if isinstance(paragraphs, str) else paragraphs,
                       F.col(title) if isinstance(title, str) else title)


def analyze_corpus(
    articles: DataFrame,
    analyzer: Analyzer,
    n: int | None = DEFAULT_PARAGRAPHS,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """doc_id, title, terms, doc_length (plus ``extra`` article columns) per corpus document."""
    corpus = corpus_articles(articles, n, extra)
    return corpus.select(
        F.col("id").alias("doc_id"),
        "title",
        analyzer.terms(document_text()).alias("terms"),
        *extra,
    ).withColumn("doc_length", F.size("terms").cast("long"))


def analyze_documents(articles: DataFrame, analyzer: Analyzer, n: int | None = DEFAULT_PARAGRAPHS) -> DataFrame:
    """One row per corpus document: doc_id, title, terms, doc_length."""
    return analyze_corpus(articles, analyzer, n).select("doc_id", "title", "terms", "doc_length")


def analyze_queries(queries: DataFrame, analyzer: Analyzer) -> DataFrame:
    """One row per query row: query_id, query, terms, term_counts (always 1 per term)."""
    terms = analyzer.terms("query")
    return queries.select("query_id", "query", terms.alias("terms")).withColumn(
        "term_counts", F.transform("terms", lambda t: F.lit(1).cast("smallint"))
    )


def vocabulary(articles: DataFrame, analyzer: Analyzer, n: int | None = DEFAULT_PARAGRAPHS) -> DataFrame:
    """token, stem for every distinct non-stopword token of the titled articles' text."""
    titled = filter_titled(articles).select(
        analyzer.unstemmed(document_text(paragraphs_column(n), F.col("title"))).alias("tokens")
    )
    tokens = titled.select(F.explode("tokens").alias("token")).distinct()
    return tokens.select("token", stem_token("token").alias("stem"))
