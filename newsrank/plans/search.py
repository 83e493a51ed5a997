"""End-to-end search: corpus to index, queries to diversified rankings.

``build_index`` analyzes the corpus once and derives postings, lexicon and statistics
from that one analysis; ``search`` answers a whole table of queries against an index.
Queries with the same text are answered once and the answer is copied to every id.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.operators.analysis import DEFAULT_PARAGRAPHS, Analyzer, analyze_corpus, analyze_queries
from newsrank.operators.block_scores import all_hits, best_hits, next_hits
from newsrank.operators.index import CorpusStats, corpus_stats, in_term_ranges, lexicon, ordered_by_term, term_frequencies
from newsrank.operators.ranking import DEFAULT_BATCH, DEFAULT_K, DEFAULT_THRESHOLD, diversify_best
from newsrank.operators.scoring import query_terms
from newsrank.schemas import RESULT
from newsrank.session import materialize as materialize_table


@dataclass(frozen=True)
class SearchIndex:
    """docs (doc_id, title, doc_length), postings (doc_id, term, tf, doc_length),
    lexicon (term, cf, df) and stats (one row of corpus scalars).

    ``by_term`` tells that postings are stored in the order of their terms."""

    docs: DataFrame
    postings: DataFrame
    lexicon: DataFrame
    stats: DataFrame
    by_term: bool = False

    def corpus_stats(self) -> CorpusStats | None:
        return CorpusStats.of(self.stats)


def index_from_documents(analyzed: DataFrame, materialize: bool = True, path: str | None = None) -> SearchIndex:
    """Index tables from analyzed documents (doc_id, title, terms, doc_length).

    With ``materialize`` the analyzed documents, postings and lexicon are written once
    and read back, so the stemmer runs once however many tables derive from them.
    With ``path`` they are written there instead, together with ``docs`` and ``stats``
    (last), which is the layout ``load_index`` reads; nothing is copied afterwards.
    """
    spark = analyzed.sparkSession

    def put(df: DataFrame, name: str) -> DataFrame:
        if path is not None:
            df.write.parquet(f"{path}/{name}")
            return spark.read.parquet(f"{path}/{name}")
        return materialize_table(df, name) if materialize else df

    analyzed = put(analyzed, "analyzed")
    postings = term_frequencies(analyzed)
    postings = put(postings if path is None else ordered_by_term(postings), "postings")
    lex = put(lexicon(postings), "lexicon")
    docs = analyzed.select("doc_id", "title", "doc_length")
    stats = corpus_stats(analyzed)
    if path is not None:
        docs = put(docs, "docs")
        stats = put(stats, "stats")
    return SearchIndex(docs=docs, postings=postings, lexicon=lex, stats=stats, by_term=path is not None)


def build_index(
    articles: DataFrame,
    analyzer: Analyzer,
    paragraphs: int | None = DEFAULT_PARAGRAPHS,
    materialize: bool = True,
    path: str | None = None,
) -> SearchIndex:
    """Analyze the corpus once and build every index table from that analysis (stored at ``path`` if given)."""
    return index_from_documents(analyze_corpus(articles, analyzer, paragraphs), materialize, path)


def distinct_query_texts(queries: DataFrame) -> DataFrame:
    """One representative id (the smallest) per distinct raw query text."""
    return queries.groupBy("query").agg(F.min("query_id").alias("query_id"))


def _postings(index: SearchIndex, analyzed_queries: DataFrame) -> DataFrame:
    """The index's postings, without row groups that hold no term of the queries if it is in term order."""
    return index.postings.where(in_term_ranges(query_terms(analyzed_queries))) if index.by_term else index.postings


def score_queries(
    index: SearchIndex, analyzed_queries: DataFrame, stats: CorpusStats, arithmetic: str = "truncated"
) -> DataFrame:
    """query_id, doc_id, score for every candidate of every analyzed query."""
    return all_hits(_postings(index, analyzed_queries), index.lexicon, analyzed_queries, stats, arithmetic)


def best_of_queries(
    index: SearchIndex, analyzed_queries: DataFrame, stats: CorpusStats, most: int | None, arithmetic: str = "truncated",
    by_title: bool = False,
) -> DataFrame:
    """query_id, doc_id, score for the ``most`` best candidates of every analyzed query.

    With ``by_title`` only the best candidate of each title counts, and ``most`` may be None for all titles.
    """
    titles = index.docs.select("doc_id", "title") if by_title else None
    return best_hits(
        _postings(index, analyzed_queries), index.lexicon, analyzed_queries, stats, most, arithmetic, titles=titles
    )


def drops_equal_titles(threshold: float) -> bool:
    """True if the title filter keeps one hit of each title at most, so that its others need not be looked at."""
    return threshold > 0


def next_of_queries(
    index: SearchIndex, analyzed_queries: DataFrame, stats: CorpusStats, titles: DataFrame, arithmetic: str = "truncated",
    threshold: float | str = DEFAULT_THRESHOLD, batch: int = DEFAULT_BATCH,
) -> Callable[[DataFrame], DataFrame]:
    """A function of the title filter's unfinished groups that stores the best hits with which each can go on.

    ``threshold`` is a number or the name of a column that belongs to the groups' keys.
    """
    keys = ["query_id"] + [threshold] * isinstance(threshold, str)
    limit = F.col(threshold) if isinstance(threshold, str) else F.lit(threshold)

    def hits(pending: DataFrame) -> DataFrame:
        unfinished = analyzed_queries.select("query_id", "terms").join(pending, "query_id").select(
            F.struct(*keys).alias("query_id"), "terms", "last_score", "last_doc_id", F.col("kept.title").alias("kept"),
            limit.cast("double").alias("threshold"),
        )
        found = next_hits(_postings(index, unfinished), index.lexicon, unfinished, stats, titles, batch + 1, arithmetic)
        return materialize_table(found.select("query_id.*", "doc_id", "score"), "next-hits")

    return hits


def empty_results(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RESULT)


def search(
    index: SearchIndex,
    queries: DataFrame,
    analyzer: Analyzer,
    k: int = DEFAULT_K,
    threshold: float = DEFAULT_THRESHOLD,
    arithmetic: str = "truncated",
    batch: int = DEFAULT_BATCH,
) -> DataFrame:
    """query_id, query, rank, doc_id, score, title: up to ``k`` diverse hits per query."""
    stats = index.corpus_stats()
    if stats is None:
        return empty_results(queries.sparkSession)
    canon = distinct_query_texts(queries.select("query_id", "query"))
    analyzed = materialize_table(analyze_queries(canon, analyzer), "analyzed-queries")
    by_title = drops_equal_titles(threshold)
    best = best_of_queries(index, analyzed, stats, batch + 1, arithmetic, by_title)
    rest = next_of_queries(index, analyzed, stats, index.docs, arithmetic, threshold, batch)
    kept = diversify_best(best, rest, index.docs, k, threshold, batch)
    by_text = kept.join(canon, "query_id").select("query", "rank", "doc_id", "score", "title")
    return queries.select("query_id", "query").join(by_text, "query").select(*RESULT.fieldNames())


def search_articles(
    articles: DataFrame,
    queries: DataFrame,
    stopwords: DataFrame,
    k: int = DEFAULT_K,
    threshold: float = DEFAULT_THRESHOLD,
    paragraphs: int | None = DEFAULT_PARAGRAPHS,
    arithmetic: str = "truncated",
) -> DataFrame:
    """The whole job: analyze, index, score and diversify in one call."""
    analyzer = Analyzer.from_table(stopwords)
    index = build_index(articles, analyzer, paragraphs)
    return search(index, queries, analyzer, k, threshold, arithmetic)
